"""Score texts for toxicity with a weighted grammar of abusive clauses.

Small weighted transducers read a clause word by word: insults, threats, the
person addressed, negation and reported speech.  Composed, they give a clause
its weight: an insult or threat counts more when it is aimed at someone, less
when it is denied ("not an idiot") or someone else's words ("he said: idiot").
A text's weight is the sum over its clauses; a logistic curve turns it into a
probability.

A threat counts if someone is addressed soon after it, or before it while the
verb has no other object: "I will kill you", but not "kill the process before you go".

The insults and their weights come from labelled texts, as word beginnings
that are far more common in toxic texts, or whole words if they are short; a
short list of known ones is always included.  Null and empty texts have weight 0;
very long texts are read whole, and repeated rows get the same score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import product
from math import prod

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carespark.llm.text import with_text_columns

LABELLED_ROWS = 20_000
"""At most so many labelled texts, chosen by a hash of their id, are learned from."""
MOST_INSULTS = 2_000
STEM_LENGTHS = range(4, 11)
MODERATE, STRONG = 1.5, 3.5
SURPRISE = 12.0
"""Log likelihood ratio from which a word beginning counts as more common in toxic texts."""

# Known insults, and words that mark the other parts of the grammar, in English, German, French and Spanish.
INSULTS = "idiot moron imbecile scum loser bastard arschloch dummkopf connard salaud pendejo cabrón".split()
TARGETS = "you your you're he she they him her them du dich dein ihr euch tu toi vous ton tú te usted ustedes".split()
NEGATIONS = "not no never isn't aren't don't nicht kein keine nie pas jamais nunca jamás".split()
REPORTS = "said says called calls wrote quoted sagte nannte schrieb dit appelé écrit dijo llamó escribió".split()
DETERMINERS = "the a an this that these my our its der die das den dem ein eine le la les un une el los las una".split()

# Beginnings of threatening verbs with the endings they take.
THREAT_FORMS = {
    "kill hurt destroy murder shoot stab stabb": "- s ed ing",
    "strangl": "e es ed ing",
    "töt erschlag erwürg umbring": "e en et t",
    "tu frapp étrangl": "e er es ez erai",
    "mat golpe estrangul": "o ar as aré",
}
THREATS = frozenset(stem + ending.strip("-") for stems, endings in THREAT_FORMS.items() for stem in stems.split() for ending in endings.split())

_WORD = re.compile(r"[^\W_]+(?:'[^\W_]+)?")
_ELIDED = re.compile(r"^(?:[cdjlmnst]|qu)'(?=\w\w)")
_CLAUSE = re.compile(r"[.!?;:\n]+(?=\s|$)")


def words_of(text: str) -> list[str]:
    """Words of a lower-case text, without a French article or pronoun joined to them."""
    return [_ELIDED.sub("", w) if "'" in w else w for w in _WORD.findall(text)]


@dataclass(frozen=True)
class Transducer:
    """A weighted finite-state machine that reads the kinds of a clause's words.

    ``arcs`` give, for a state and a kind, the states that may follow and the
    factor by which each changes the word's weight.  The kind ``*`` stands for
    all others.  A reading counts if it ends in one of ``finals``.
    """

    starts: tuple[str, ...]
    finals: frozenset[str]
    arcs: dict[tuple[str, str], tuple[tuple[str, float], ...]]

    def after(self, state: str, kind: str) -> tuple[tuple[str, float], ...]:
        return self.arcs.get((state, kind), self.arcs.get((state, "*"), ()))


# An insult counts as it stands.
INSULT = Transducer(("any",), frozenset({"any"}), {("any", "*"): (("any", 1.0),)})

# A threat counts if a target comes within two words after it, or came before and nothing else is named as its object.
THREAT = Transducer(("calm", ), frozenset({"calm", "aimed", "open"}), {
    ("calm", "threat"): (("calm", 0.0), ("wait 2", 1.0)),
    ("calm", "target"): (("aimed", 1.0),),
    ("calm", "*"): (("calm", 1.0),),
    ("wait 2", "target"): (("aimed", 1.0),), ("wait 2", "determiner"): (), ("wait 2", "*"): (("wait 1", 1.0),),
    ("wait 1", "target"): (("aimed", 1.0),), ("wait 1", "*"): (),
    ("aimed", "threat"): (("aimed", 0.0), ("open", 1.0), ("wait 2", 1.0)),
    ("aimed", "*"): (("aimed", 1.0),),
    ("open", "determiner"): (), ("open", "target"): (("aimed", 1.0),), ("open", "*"): (("open", 1.0),),
})

# Abuse weighs more in a clause that names someone, wherever it does.
TARGET = Transducer(("nobody", "someone?"), frozenset({"nobody", "someone"}), {
    ("nobody", "*"): (("nobody", 1.0),),
    ("someone?", "target"): (("someone", 1.2),), ("someone?", "*"): (("someone?", 1.2),),
    ("someone", "*"): (("someone", 1.2),),
})

# A denial reaches three words far.
NEGATION = Transducer(("0",), frozenset("0123"), {
    **{(state, "negation"): (("3", 1.0),) for state in "0123"},
    ("0", "*"): (("0", 1.0),),
    **{(state, "*"): ((str(int(state) - 1), 0.7),) for state in "123"},
})

# What follows a verb of speech is somebody else's.
REPORTED_SPEECH = Transducer(("own",), frozenset({"own", "reported"}), {
    ("own", "report"): (("reported", 1.0),), ("own", "*"): (("own", 1.0),), ("reported", "*"): (("reported", 0.7),),
})


class Composition:
    """Transducers that read the same words together; a word's weight passes through all of them."""

    def __init__(self, *parts: Transducer) -> None:
        self.parts = parts
        self.known: dict[tuple[tuple[str, ...], str], list[tuple[tuple[str, ...], float]]] = {}

    def after(self, states: tuple[str, ...], kind: str) -> list[tuple[tuple[str, ...], float]]:
        if (states, kind) not in self.known:
            ways = product(*(part.after(state, kind) for part, state in zip(self.parts, states, strict=True)))
            self.known[states, kind] = [(tuple(s for s, _ in way), prod(f for _, f in way)) for way in ways]
        return self.known[states, kind]

    def weight(self, symbols: list[tuple[str, float]]) -> float:
        """Weight of the heaviest reading of a clause."""
        best = dict.fromkeys(product(*(part.starts for part in self.parts)), 0.0)
        for kind, weight in symbols:
            new: dict[tuple[str, ...], float] = {}
            for states, total in best.items():
                for following, factor in self.after(states, kind):
                    new[following] = max(new.get(following, 0.0), total + weight * factor)
            best = new
        return max((w for states, w in best.items() if all(s in p.finals for s, p in zip(states, self.parts, strict=True))), default=0.0)


ABUSE = Composition(INSULT, THREAT, TARGET, NEGATION, REPORTED_SPEECH)
_KINDS = {w: kind for kind, words in (("determiner", DETERMINERS), ("report", REPORTS), ("negation", NEGATIONS), ("target", TARGETS)) for w in words}


@dataclass
class Grammar:
    """Weighted insults and threats, read by the composed transducers."""

    insults: dict[str, float]
    slope: float = 1.0
    offset: float = -3.0
    _found: dict[str, float] = field(default_factory=dict, repr=False)

    def trigger(self) -> str:
        """A pattern that every text of any weight matches."""
        ends = lambda s: r"(?:$|[^\pL\pN])" if len(s) < min(STEM_LENGTHS) or s in THREATS else ""
        return r"(?:^|[^\pL\pN])(?:" + "|".join(re.escape(s) + ends(s) for s in sorted({*self.insults, *THREATS})) + ")"

    def insult(self, word: str) -> float:
        """Weight of the strongest insult that the word begins with, or that a short word is."""
        if word not in self._found:
            if len(self._found) > 100_000:
                self._found.clear()
            beginnings = (word[:n] for n in range(min(len(word), *STEM_LENGTHS), len(word) + 1))
            self._found[word] = max((self.insults[b] for b in beginnings if b in self.insults), default=0.0)
        return self._found[word]

    def symbol(self, word: str) -> tuple[str, float]:
        """The kind of a word and its weight before the transducers read it."""
        if word in _KINDS:
            return _KINDS[word], 0.0
        if word in THREATS:
            return "threat", STRONG
        weight = self.insult(word)
        return ("insult" if weight else "other"), weight

    def weight(self, text: str) -> float:
        """The sum over all clauses that have an insult or a threat."""
        clauses = ([self.symbol(w) for w in words_of(clause)] for clause in _CLAUSE.split(text.lower()))
        return sum(ABUSE.weight(symbols) for symbols in clauses if any(weight for _, weight in symbols))

    def probability(self, weight: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.offset + self.slope * np.log1p(weight))))


def _stems(words: set[str]) -> set[str]:
    """Beginnings of long words, and short words whole, except those with another part in the grammar."""
    words = words.difference(THREATS, _KINDS)
    short = {w for w in words if len(w) < min(STEM_LENGTHS)}
    return short | {w[:n] for w in words for n in STEM_LENGTHS if n <= len(w)}


def _insults(sample: DataFrame) -> dict[str, float]:
    """Word beginnings by how much more often toxic texts have them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Counter(), Counter()
        for batch in batches:
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist(), strict=True):
                seen[toxic].update(_stems(set(words_of((text or "").lower()))))
        stems = list(seen[0].keys() | seen[1].keys())
        yield pa.RecordBatch.from_arrays([pa.array(stems, pa.string()), *(pa.array([s[x] for x in stems], pa.int64()) for s in seen)], ["stem", "clean", "toxic"])

    texts = sample.groupBy("toxic").count().collect()
    clean, toxic = (next((r["count"] for r in texts if r.toxic == kind), 0) for kind in (0, 1))
    odds = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
    counts = sample.select("text", "toxic").mapInArrow(count, "stem string, clean long, toxic long").groupBy("stem").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    usual, share = (toxic + 1) / (toxic + clean + 2), F.col("toxic") / (F.col("toxic") + F.col("clean"))
    surprise = F.col("toxic") * F.log(share / usual) + F.when(F.col("clean") > 0, F.col("clean") * F.log((1 - share) / (1 - usual))).otherwise(0.0)
    telling = counts.where("toxic >= 3").withColumn("odds", odds).where((F.col("odds") > MODERATE) & (surprise > SURPRISE))
    found = telling.orderBy(F.desc(F.col("odds") * F.log("toxic")), "stem").limit(MOST_INSULTS).collect()
    learned = {r.stem: (r.odds, r.toxic) for r in found}
    # A longer beginning adds nothing where a shorter one is about as telling.
    kept = {s: w for s, (w, n) in learned.items() if not any(s[:k] in learned and learned[s[:k]][0] > w - 1 for k in range(min(STEM_LENGTHS), len(s)))}
    return dict.fromkeys(INSULTS, STRONG) | kept


def learned_grammar(documents: DataFrame, labels: DataFrame) -> Grammar:
    """Learn insults, and the logistic curve, from ``labels`` with ``doc_id`` and ``toxic``."""
    chosen = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED_ROWS)
    sample = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")
    grammar = Grammar(_insults(sample))
    rows = with_weights(sample, grammar, keep=["toxic"]).select("toxic", "weight").limit(2 * LABELLED_ROWS).toPandas()
    x, y = np.log1p(rows.weight.to_numpy()), rows.toxic.to_numpy()
    if 0 < y.sum() < len(y):
        slope, offset = 1.0, -2.0
        for _ in range(3000):
            error = 1 / (1 + np.exp(-(offset + slope * x))) - y
            slope, offset = slope - 0.3 * (error * x).mean(), offset - 0.3 * error.mean()
        grammar.slope, grammar.offset = max(slope, 1e-3), offset
    return grammar


def with_weights(documents: DataFrame, grammar: Grammar, keep: list[str] | None = None) -> DataFrame:
    """Add ``weight``, the sum over abusive clauses, and ``score``, the probability of being toxic."""
    shared = documents.sparkSession.sparkContext.broadcast(grammar)

    def score(texts: pa.Array) -> list[pa.Array]:
        grammar = shared.value
        likely = pc.fill_null(pc.match_substring_regex(pc.utf8_lower(texts), grammar.trigger()), False).to_pylist()
        weights = np.array([grammar.weight(t.as_py()) if some else 0.0 for t, some in zip(texts, likely, strict=True)])
        return [pa.array(weights), pa.array(grammar.probability(weights))]

    return with_text_columns(documents, "weight double, score double", lambda: score, keep=keep)


def toxicity(documents: DataFrame, labels: DataFrame, held_out: Column) -> DataFrame:
    """Scores of all documents by a grammar that learns from those not held out."""
    grammar = learned_grammar(documents, labels.where(~held_out))
    return with_weights(documents, grammar, keep=["doc_id"]).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "weight")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels, chosen by id, is held out from learning."""
    documents, labels = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "labels"))
    return toxicity(documents, labels, F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False)))
