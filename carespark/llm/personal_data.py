"""Find personal data with built-in functions alone.

Patterns propose spans.  Checks then confirm them: number ranges, digit
counts, the Luhn sum of payment cards, the mod-97 remainder of bank accounts.
Words shortly before a span raise its score.  Positions count code points and
ends are exclusive.  A null text has no findings.

Spark returns the matches of a pattern and, by splitting at it, the text
between them; their lengths add up to the positions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_SPAN = "array<struct<start:int,end:int,value:string>>"
_CONTEXT_CHARS = 40


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _octets(value: Column) -> Column:
    return F.forall(F.split(value, "\\."), lambda part: (F.length(F.ltrim(part, F.lit("0"))) <= 3) & (F.ltrim(part, F.lit("0")).try_cast("int").isNull() | (F.ltrim(part, F.lit("0")).try_cast("int") <= 255)))


def luhn(digits: Column) -> Column:
    """Whether the last digit completes the Luhn sum."""
    place = lambda k: F.substring(digits, -1 - k, 1).cast("int") * (1 + k % 2)
    total = F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), lambda s, k: s + F.when(place(k) > 9, place(k) - 9).otherwise(place(k)))
    return total % 10 == 0


def mod_97(account: Column) -> Column:
    """Whether an account number leaves 1 when its rotated digits are divided by 97."""
    compact = F.regexp_replace(account, " ", "")
    rotated = F.concat(F.substring(compact, 5, 64), F.substring(compact, 1, 4))
    add = lambda rest, c: F.when(F.ascii(c) >= 65, (rest * 100 + F.ascii(c) - 55) % 97).otherwise((rest * 10 + F.ascii(c) - 48) % 97)
    return F.aggregate(F.split(rotated, "(?!^)(?!$)"), F.lit(0), add) == 1


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    ``needs`` is a character that every match contains, or None.  Patterns
    never begin inside a run they could have begun earlier and never give
    characters back, so that long runs cost linear time.
    """

    name: str
    pattern: str
    needs: str | None
    confirmed: Callable[[Column], Column]
    score: float
    context: str


_LOCAL = "[A-Za-z0-9._%+-]"
# Countries by the length of their account numbers, which tells where a number ends and the next word begins.
_ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}
_ACCOUNT = "|".join(rf"(?:{'|'.join(countries.split())})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}}+" for length, countries in _ACCOUNT_LENGTHS.items())
KINDS = (
    Kind("email", rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@", lambda v: F.lit(True), 0.9, r"mail|contact|write|schreib|correo"),
    Kind("ip", r"[0-9](?<![0-9][0-9])[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++", ".", _octets, 0.6, r"\bip\b|address|host|server"),
    Kind("card", r"[0-9](?<![0-9][0-9])(?:[\x20-]?[0-9]){15,}+", None, lambda v: F.length(_digits(v)).between(16, 19) & luhn(_digits(v)), 0.8, r"card|visa|credit|karte|carte|tarjeta"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "+", lambda v: F.length(_digits(v)).between(8, 15), 0.6, r"call|phone|tel|mobile|ruf|appel|llama"),
    Kind("iban", rf"(?<![A-Z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{_ACCOUNT})(?![A-Z0-9])", None, mod_97, 0.9, r"iban|account|bank|konto|compte|cuenta"),
)


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def spans(text: Column, kind: Kind) -> Column:
    """Confirmed spans of one kind: start, end and value, in order."""
    none = F.array().cast(_SPAN)

    def placed(found: Column) -> Column:
        def step(state: Column, k: Column) -> Column:
            value = F.get(found, k)
            start = (state["at"] + F.length(F.get(state["gaps"], k))).cast("int")
            end = (start + F.length(value)).cast("int")
            span = F.struct(start.alias("start"), end.alias("end"), value.alias("value"))
            return F.struct(end.alias("at"), state["gaps"].alias("gaps"), F.concat(state["out"], F.when(kind.confirmed(value), F.array(span)).otherwise(none)).alias("out"))

        state = F.struct(F.lit(0).alias("at"), F.split(text, kind.pattern, -1).alias("gaps"), none.alias("out"))
        state = state.cast(f"struct<at:int,gaps:array<string>,out:{_SPAN}>")
        walked = F.aggregate(F.sequence(F.lit(0), F.size(found) - 1), state, step, lambda s: s["out"])
        return F.when(F.size(found) == 0, none).otherwise(walked)

    found = _bind(F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)), placed)
    return found if kind.needs is None else F.when(F.contains(text, F.lit(kind.needs)), found).otherwise(none)


def with_findings(documents: DataFrame, text: str = "text", kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """Add ``findings``: kind, start, end, value and score of each span, by kind and start."""
    filled = F.coalesce(F.col(text), F.lit(""))

    def scored(kind: Kind) -> Column:
        def near(s: Column) -> Column:
            since = F.greatest(s["start"] - _CONTEXT_CHARS, F.lit(0))
            return F.lower(F.substring(filled, since + 1, s["start"] - since)).rlike(kind.context)

        return F.transform(
            spans(filled, kind),
            lambda s: F.struct(F.lit(kind.name).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value"), F.least(F.lit(1.0), kind.score + F.when(near(s), 0.2).otherwise(0.0)).alias("score")),
        )

    return documents.withColumn("findings", F.concat(*[scored(k) for k in kinds]))


def span_list(findings: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")


def document_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts, spans, their digest and scores."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    plain = [k.name for k in KINDS[:4]]
    count = lambda kind: F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return with_findings(documents).select(
        "doc_id",
        *[count(k) for k in plain],
        F.sha2(span_list(F.filter("findings", lambda f: f["kind"].isin(plain))), 256).alias("base_sha256"),
        span_list(F.col("findings")).alias("spans"),
        F.array_join(F.transform("findings", lambda f: F.round(f["score"], 2).cast("string")), ",").alias("scores"),
    )
