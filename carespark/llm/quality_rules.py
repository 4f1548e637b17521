"""Accept or reject documents by a table of text statistics.

Each rule names a statistic and the range it may lie in.  The table compiles
into one projection of built-in functions over the text, so that all rules
cost one pass and no shuffle.  Null and empty texts have no words and fail.  Texts
count whole, however long, and repeated rows get the same verdict.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carespark.llm.text import SPACE_CLASS

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in a is that it for on was as with be by are this at from or an not have but "
    "der die und den von zu das mit sich des auf für ist im dem nicht ein eine "
    "de la le et les en un une que dans pour qui par sur pas du au ce il est "
    "el los las del se por con para su al lo como más y"
).split()


STOP_WORD_LANGUAGES = ("en", "de", "fr", "es")


@dataclass(frozen=True)
class Rule:
    """A statistic that must lie between two values, either of which may be open.

    A rule holds for texts that do not have the statistic.
    """

    statistic: str
    low: float | None = None
    high: float | None = None

    def holds(self) -> Column:
        value = F.col(self.statistic)
        within = (F.lit(True) if self.low is None else value >= self.low) & (F.lit(True) if self.high is None else value <= self.high)
        return F.coalesce(within, F.lit(True))


RULES = (
    Rule("n_words", low=50),
    Rule("repeated_share", high=0.5),
    Rule("mean_word_length", low=2, high=30),
    Rule("symbols_per_word", high=0.3),
    Rule("stop_word_share", low=0.02),
    Rule("duplicate_line_share", high=0.5),
    Rule("shouted_share", high=0.5),
)


def _repeated_words(words: str) -> Column:
    """Words inside three-word windows that occur at least twice in the text.

    Sorting the hashes of all windows shows which ones repeat.  Their places,
    in order, then each add the words up to the next place, three at most.
    While few hashes repeat, a look-up in their list finds the places; else
    windows are sorted together with their places.
    """
    at = lambda k: F.get(F.col(words), k)
    bind = lambda value, use: F.get(F.transform(F.array(value), use), F.lit(0))
    windows = F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.xxhash64(at(i), at(i + 1), at(i + 2)))

    def equals_next(ordered: Column) -> Column:
        return F.filter(ordered, lambda h, k: F.coalesce(h == F.get(ordered, k + 1), F.lit(False)))

    def looked_up(hashes: Column, twice: Column) -> Column:
        return F.filter(F.transform(hashes, lambda h, i: F.when(F.array_contains(twice, h), i)), lambda i: i.isNotNull())

    def sorted_out(hashes: Column) -> Column:
        same = lambda grams, g, k: F.coalesce((g["h"] == F.get(grams, k + 1)["h"]) | (g["h"] == F.get(grams, k - 1)["h"]), F.lit(False))
        pairs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return bind(pairs, lambda grams: F.sort_array(F.transform(F.filter(grams, lambda g, k: same(grams, g, k)), lambda g: g["i"])))

    def covered(places: Column) -> Column:
        steps = F.transform(places, lambda i, k: F.least(F.lit(3), F.coalesce(F.get(places, k + 1) - i, F.lit(3))))
        return F.aggregate(steps, F.lit(0), lambda total, n: total + n)

    def counted(hashes: Column) -> Column:
        places = lambda twice: F.when(F.size(twice) <= 40, looked_up(hashes, twice)).otherwise(sorted_out(hashes))
        return bind(bind(F.sort_array(hashes), equals_next), lambda twice: F.when(F.size(twice) == 0, 0).otherwise(bind(places(twice), covered)))

    return F.when(F.size(words) > 3, bind(windows, counted)).otherwise(0).cast("long")


def with_statistics(documents: DataFrame, text: str = "text", language: str | None = None) -> DataFrame:
    """Add the counts and ratios that rules refer to; columns of those names are replaced.

    ``language`` may name a column with language codes.  Texts in a language
    without a list of stop words then have no ``stop_word_share``.
    """
    filled = F.coalesce(F.col(text), F.lit(""))
    has_word = "[^\\x20\\x09-\\x0D]"
    per_word = lambda value: F.when(F.col("n_words") > 0, value / F.col("n_words")).otherwise(0.0)
    unlisted = ~F.substring_index(F.lower(language), "-", 1).isin(*STOP_WORD_LANGUAGES) if language else F.lit(False)
    counts = (
        documents.withColumn("_words", F.filter(F.split(filled, f"{SPACE_CLASS}+"), lambda w: w != ""))
        .withColumn("_lines", F.filter(F.split(filled, "\n"), lambda line: line.rlike(has_word)))
        .withColumns(
            {
                "n_words": F.size("_words").cast("long"),
                "word_chars": F.length(F.array_join("_words", "")).cast("long"),
                "n_symbols": F.length(F.regexp_replace(filled, r"[^#*$%&|<>]+", "")).cast("long"),
                "n_lines": F.size("_lines").cast("long"),
                "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
                "n_repeat_words": _repeated_words("_words"),
                "n_stop_words": F.size(F.filter("_words", lambda w: F.lower(w).isin(STOP_WORDS))).cast("long"),
                "n_upper": F.length(F.regexp_replace(filled, r"[^A-Z]+", "")).cast("long"),
            }
        )
        .drop("_words", "_lines")
    )
    return counts.withColumns(
        {
            "repeated_share": per_word(F.col("n_repeat_words")),
            "mean_word_length": per_word(F.col("word_chars")),
            "symbols_per_word": per_word(F.col("n_symbols")),
            "stop_word_share": F.when(unlisted, None).otherwise(per_word(F.col("n_stop_words"))),
            "duplicate_line_share": F.when(F.col("n_lines") > 0, F.col("n_dup_lines") / F.col("n_lines")).otherwise(0.0),
            "shouted_share": F.when(F.col("word_chars") > 0, F.col("n_upper") / F.col("word_chars")).otherwise(0.0),
        }
    )


def judged(documents: DataFrame, rules: tuple[Rule, ...] = RULES, language: str | None = None) -> DataFrame:
    """Add the statistics and ``kept``: whether every rule holds."""
    verdict = F.lit(True)
    for rule in rules:
        verdict = verdict & rule.holds()
    return with_statistics(documents, language=language).withColumn("kept", verdict)


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of every document; ``base_failed`` tells the length and repetition limits apart."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (
        judged(documents, language="lang")
        .withColumn("base_failed", failed)
        .select(
            "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
            (F.col("kept") & ~F.col("base_failed")).alias("kept"),
            "mean_word_length", "symbols_per_word", "stop_word_share", "duplicate_line_share", "shouted_share",
        )
    )
