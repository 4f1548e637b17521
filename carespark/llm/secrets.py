"""Find secrets in texts and cut them out.

Three patterns find assigned passwords and keys, access key ids and long hex
strings.  Beside them, a token-efficiency test finds random strings of any
form: a byte-pair vocabulary learned from prose needs many tokens for them, so
few characters fall to each token.  Plain digests, UUIDs, and names and paths
made of real words are left out of that test.

Positions count code points and ends are exclusive.  Null and empty texts
have no secrets.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carespark.llm.text import free_name, with_text_columns

KINDS = ("assign", "access", "hex", "random")
MASK = "[secret]"
CHARS_PER_TOKEN = 2.0
"""Strings with fewer characters to a token count as random."""

_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
_DIGEST = re.compile(r"(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128})", re.IGNORECASE)
_UUID = re.compile(r"[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}", re.IGNORECASE)
_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|[0-9]+")
_ANY = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]|[0-9a-f]{24}|[A-Za-z0-9+/_=-]{20}"""
"""True of every text that holds a secret; one scan without backtracking."""


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines())
    return tiktoken.Encoding("prose", pat_str=_SPLIT, mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs}, special_tokens={})


def _is_name(value: str, encoding: tiktoken.Encoding) -> bool:
    """Names made of a few long parts, such as ``report_2024_final-version``, with half of the letters in words of the vocabulary."""
    parts = _PART.findall(value)
    if len(value) < 4 * len(parts):
        return False
    words = [p for p in parts if len(p) >= 3 and p.isalpha() and any(len(encoding.encode_ordinary(f" {form}")) == 1 for form in (p.lower(), p.capitalize()))]
    return 2 * sum(map(len, words)) >= sum(c.isalpha() for c in value)


def _random_strings(text: str, ranks: Callable[[], bytes]) -> Iterator[tuple[str, int, int]]:
    for match in _CANDIDATE.finditer(text):
        value = match[0]
        if not any(c.isalpha() for c in value) or _DIGEST.fullmatch(value) or _UUID.fullmatch(value):
            continue
        encoding = _encoding(ranks())
        if len(value) < CHARS_PER_TOKEN * len(encoding.encode_ordinary(value)) and not _is_name(value, encoding):
            yield "random", match.start(), match.end()


def secrets_of(text: str, ranks: Callable[[], bytes]) -> list[tuple[str, int, int]]:
    """Kind, start and end of each secret, by start and then kind."""
    found = [("assign", m.start(), m.end()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    found += [(kind, m.start(), m.end()) for kind, pattern in (("access", _ACCESS), ("hex", _HEX)) for m in pattern.finditer(text)]
    found += [new for new in _random_strings(text, ranks) if not any(new[1] < end and start < new[2] for _, start, end in found)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def masked(text: str, found: list[tuple[str, int, int]], mask: str = MASK) -> str:
    """The text with each secret, or run of overlapping ones, replaced by the mask."""
    out, at = [], 0
    for _, start, end in found:
        if start >= at:
            out += [text[at:start], mask]
        at = max(at, end)
    return "".join([*out, text[at:]])


def _ranks(spark: SparkSession, vocabulary: str | None) -> Callable[[], bytes]:
    """The vocabulary file, read once and shared with all tasks; it has a fixed size."""
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        shared = spark.sparkContext.broadcast(file.read())
    return lambda: shared.value


def with_secrets(documents: DataFrame, vocabulary: str | None = None, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``secrets``: kind, start and end of each secret of the text.

    ``vocabulary`` is a tiktoken rank file, by default ``byte_bpe_50k.tiktoken``
    in the folder that ``TOKENIZER_DIR`` names.
    """
    ranks = _ranks(documents.sparkSession, vocabulary)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def found(texts: pa.Array) -> list[pa.Array]:
        likely = pc.fill_null(pc.match_substring_regex(texts, _ANY), False).to_pylist()
        rows = (secrets_of(t.as_py(), ranks) if some else [] for t, some in zip(texts, likely, strict=True))
        return [pa.array([[dict(zip(("kind", "start", "end"), s, strict=True)) for s in row] for row in rows], kind)]

    return with_text_columns(documents, "secrets array<struct<kind:string,start:int,end:int>>", lambda: found, text, keep)


def without_secrets(documents: DataFrame, vocabulary: str | None = None, mask: str = MASK) -> DataFrame:
    """The documents with every secret in their ``text`` replaced by the mask.

    Other texts stay as they are.  ``n_chars``, if there, counts the new text.
    """
    ranks = _ranks(documents.sparkSession, vocabulary)

    def clean(texts: pa.Array) -> list[pa.Array]:
        likely = pc.fill_null(pc.match_substring_regex(texts, _ANY), False).to_pylist()
        return [pa.array([masked(t, secrets_of(t, ranks), mask) if some else t for t, some in zip(texts.to_pylist(), likely, strict=True)], pa.string())]

    raw = free_name(documents, "_raw_text")
    masked_texts = with_text_columns(documents.withColumnRenamed("text", raw), "text string", lambda: clean, raw)
    if "n_chars" in documents.columns:
        changed = ~F.col("text").eqNullSafe(F.col(raw))
        masked_texts = masked_texts.withColumn("n_chars", F.when(changed, F.length("text")).otherwise(F.col("n_chars")).cast(documents.schema["n_chars"].dataType))
    return masked_texts.select(documents.columns)


def span_list(secrets: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts per pattern, their digest, and all spans."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return with_secrets(documents, keep=["doc_id"]).select(
        "doc_id",
        *[count(k) for k in KINDS[:3]],
        F.sha2(span_list(F.filter("secrets", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        span_list(F.col("secrets")).alias("spans"),
        count("random"),
    )
