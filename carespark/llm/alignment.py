"""Align the tokens that two tokenizers make of the same texts.

Both tokenizers cut the same bytes, a space and the text, so their tokens can be
compared by where they end.  Merging the two ordered lists of ends shows which
tokens overlap; wherever tokens of both end together, a group is complete.

The merge is cut into pieces of equal work, whatever the lengths of the texts: a
binary search along each diagonal of the merge finds how many ends of either
list come before the piece.  The pieces are independent and advance side by
side.  Each gives its overlapping tokens; a group that a piece leaves open ends at
the first common end of the pieces after it.

Two tokens that end together end with the same bytes, so one is the ending of
the other.  The different linked pairs are therefore at most as many as the
tokens of both vocabularies have endings, about a million, however large the
collection is.  This bounds the table of their counts that every task gets.

Null and empty texts have no tokens.  Neither have texts that a tokenizer does not
give back byte for byte.  Very long texts are encoded whole, each by one task.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from carespark.llm.tables import stored
from carespark.llm.text import with_text_columns

BYTE_TOKENS, PIECE_TOKENS = "byte_bpe_50k.json", "piece_bpe_32k.model"
WORK = 64
"""Ends that one piece of a merge passes."""
LONG_TEXT = 400_000
"""From this many characters on, a text could hold more white space than the faster encoder's stack does."""

LINKS_AT_ONCE = 200_000
"""Links whose counts are looked up together; one text with more is looked up by itself."""

# How the byte-level vocabulary cuts a text into words before it joins bytes.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# What can be added to a text, and its type.
OUTPUTS = {
    "n_a": "long", "n_b": "long", "n_overlaps": "long", "groups": "string", "groups_sha256": "string",
    "linked_a": "array<int>", "linked_b": "array<int>",
}


def byte_of_letter() -> dict[str, int]:
    """The byte for each letter of a byte-level vocabulary: printable ones stand for themselves, the rest for 256 and up."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class ByteEncoder:
    """A byte-level vocabulary file.

    Its merges are numbered like the tokens they make, so the ids rank them and
    a faster encoder gives the same tokens.
    """

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        special, letters = {t["content"] for t in spec["added_tokens"]}, byte_of_letter()
        ranks = {bytes(letters[c] for c in token): number for token, number in spec["model"]["vocab"].items() if token not in special}
        self.tokens = [b""] * (max(spec["model"]["vocab"].values()) + 1)
        for token, number in ranks.items():
            self.tokens[number] = token
        self.fast = tiktoken.Encoding("byte-level", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.path = path

    @cached_property
    def slow(self) -> Tokenizer:
        """Read only when a very long text comes."""
        slow = Tokenizer.from_file(self.path)
        slow.encode_special_tokens = True
        return slow

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.fast.encode_ordinary(t) if len(t) < LONG_TEXT else self.slow.encode(t, add_special_tokens=False).ids for t in texts]


class PieceEncoder:
    """A vocabulary of pieces, which adds a space before the text itself."""

    def __init__(self, path: str) -> None:
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.tokens = [
            bytes([int(self.model.id_to_piece(k)[3:-1], 16)]) if self.model.is_byte(k) else self.model.id_to_piece(k).replace("▁", " ").encode()
            for k in range(self.model.get_piece_size())
        ]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


@lru_cache(maxsize=2)
def encoders(a_path: str, b_path: str) -> tuple[ByteEncoder, PieceEncoder]:
    return ByteEncoder(a_path), PieceEncoder(b_path)


def ends_before(a: np.ndarray, b: np.ndarray, diagonals: np.ndarray) -> np.ndarray:
    """How many of the first ``d`` merged ends come from ``a``, for each diagonal ``d``; equal ends of ``a`` come first."""
    low, high = np.maximum(0, diagonals - len(b)), np.minimum(diagonals, len(a))
    while (searching := low < high).any():
        middle = (low + high) // 2
        other = np.clip(diagonals - 1 - middle, 0, len(b) - 1)
        before = a[np.minimum(middle, len(a) - 1)] <= b[other]
        low, high = np.where(searching & before, middle + 1, low), np.where(searching & ~before, middle, high)
    return low


def overlaps(a: np.ndarray, b: np.ndarray, work: int = WORK) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions in ``a`` and ``b`` of all tokens that share bytes, in order, and whether they end together.

    ``a`` and ``b`` are rising ends with the same last one.
    """
    if not len(a):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)
    begins = np.arange(0, len(a) + len(b), work)
    i = ends_before(a, b, begins)
    j = begins - i
    edged_a, edged_b = np.concatenate(([-1], a, [a[-1] + 1])), np.append(b, b[-1] + 1)
    found = np.empty((3, len(begins), work), np.int64)
    for step in range(work):
        end_a, end_b = edged_a[i + 1], edged_b[j]
        # After a common end, the token of b is still to be passed and overlaps nothing more.
        found[:, :, step] = i, j, np.where(edged_a[i] == end_b, -1, end_a == end_b)
        from_a = end_a <= end_b
        i, j = np.minimum(i + from_a, len(a)), np.minimum(j + ~from_a, len(b))
    i, j, together = found.reshape(3, -1)[:, : len(a) + len(b)]
    real = together >= 0
    return i[real], j[real], together[real] > 0


def _joined(tokens: list[bytes], ids: list[int]) -> bytes:
    return b"".join(map(tokens.__getitem__, ids))


class Aligner:
    """Tokens, overlaps and groups of many texts at once."""

    def __init__(self, a: ByteEncoder, b: PieceEncoder, outputs: Sequence[str]) -> None:
        self.a, self.b, self.outputs = a, b, outputs
        self.lengths = [np.array([len(t) for t in v.tokens]) for v in (a, b)]
        self.numbers = max(len(a.tokens), len(b.tokens))
        self.parts = np.array([f"{n}{mark}".encode() for mark in ",|;" for n in range(self.numbers)])

    def _group_codes(self, a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray) -> np.ndarray:
        """The tokens of each group, first those of ``a``, as places in the list of numbers with their marks."""
        ends_a, ends_b = last_a + 1, last_b + 1
        counts_a, counts_b = np.diff(ends_a, prepend=0), np.diff(ends_b, prepend=0)
        codes = np.empty(len(a) + len(b), np.int64)
        marked_a, marked_b = a.copy(), b.copy()
        marked_a[last_a] += self.numbers
        marked_b[last_b] += 2 * self.numbers
        codes[np.arange(len(a)) + np.repeat(ends_b - counts_b, counts_a)] = marked_a
        codes[np.arange(len(b)) + np.repeat(ends_a, counts_b)] = marked_b
        return codes

    def __call__(self, column: pa.Array) -> list[pa.Array]:
        texts = [t or "" for t in column.to_pylist()]
        spaced = [f" {t}" for t in texts]
        ids = list(zip(self.a.encode(spaced), self.b.encode(texts), strict=True))
        for row, text in enumerate(spaced):
            plain = text.encode()
            if len(plain) == 1 or any(_joined(v.tokens, own) != plain for v, own in zip((self.a, self.b), ids[row], strict=True)):
                ids[row] = [], []
        sizes = [np.array([len(own[side]) for own in ids], np.int64) for side in (0, 1)]
        a, b = (np.concatenate([np.array(own[side], np.int64) for own in ids] or [np.zeros(0, np.int64)]) for side in (0, 1))
        # The texts follow one another, so one merge serves them all.
        i, j, together = overlaps(np.cumsum(self.lengths[0][a]), np.cumsum(self.lengths[1][b]))
        last_a, last_b = i[together], j[together]
        codes = self._group_codes(a, b, last_a, last_b)
        text_ends = np.cumsum(sizes[0])
        token_ends = np.append(0, text_ends + np.cumsum(sizes[1]))
        groups = [self.parts[codes[begin:end]].tobytes().replace(b"\0", b"")[:-1] for begin, end in zip(token_ends, token_ends[1:], strict=False)]
        group_ends = np.append(0, np.searchsorted(last_a, text_ends)).astype(np.int32)
        found = {
            "n_a": lambda: pa.array(sizes[0]),
            "n_b": lambda: pa.array(sizes[1]),
            "n_overlaps": lambda: pa.array(np.diff(np.searchsorted(i, text_ends), prepend=0)),
            "groups": lambda: pa.array([g.decode() for g in groups], pa.string()),
            "groups_sha256": lambda: pa.array([hashlib.sha256(g).hexdigest() if g else "" for g in groups], pa.string()),
            "linked_a": lambda: pa.ListArray.from_arrays(pa.array(group_ends), pa.array(a[last_a].astype(np.int32))),
            "linked_b": lambda: pa.ListArray.from_arrays(pa.array(group_ends), pa.array(b[last_b].astype(np.int32))),
        }
        return [found[name]() for name in self.outputs]


def aligned(documents: DataFrame, a_path: str, b_path: str, text: str = "text", keep: Sequence[str] | None = None, outputs: Sequence[str] = tuple(OUTPUTS)) -> DataFrame:
    """Add the aligned tokens of each text, or those of the ``outputs`` that are named.

    ``n_a`` and ``n_b`` count tokens, ``n_overlaps`` the pairs of tokens that
    share bytes.  ``groups`` lists the token ids between common ends, as in
    ``5,6|7;8|9,10``, and ``groups_sha256`` is its digest, empty without tokens.
    ``linked_a`` and ``linked_b`` hold the ids of the tokens that end together,
    one pair a group.  Columns of the same names are replaced.
    """

    def compute() -> Callable[[pa.Array], list[pa.Array]]:
        return Aligner(*encoders(a_path, b_path), outputs)

    return with_text_columns(documents, ", ".join(f"{name} {OUTPUTS[name]}" for name in outputs), compute, text, keep)


class LinkCounts:
    """How often each pair of tokens is linked in a whole collection, and the highest count of each token of ``b``."""

    def __init__(self, texts: DataFrame) -> None:
        pairs = texts.select(F.explode(F.arrays_zip("linked_a", "linked_b")).alias("link")).groupBy("link.linked_a", "link.linked_b").agg(F.count("*").alias("n"))
        found = pairs.toArrow()
        a, b, n = (found.column(c).to_numpy().astype(np.int64) for c in found.column_names)
        self.width = int(b.max(initial=0)) + 1
        order = np.argsort(a * self.width + b)
        self.pairs, self.counts = (a * self.width + b)[order], n[order]
        highest = np.zeros(self.width, np.int64)
        np.maximum.at(highest, b, n)
        self.best = self.counts == highest[b[order]]

    def of(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The count of each given pair, and whether no other token of ``a`` is linked to this ``b`` more often."""
        at = np.searchsorted(self.pairs, a.astype(np.int64) * self.width + b)
        return self.counts[at], self.best[at]


def link_parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of a batch with a bounded number of links, so that memory does not follow the length of texts."""
    ends = np.cumsum(batch.column("linked_a").value_lengths().to_numpy(zero_copy_only=False))
    begin = 0
    while begin < len(ends):
        before = ends[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(ends, before + LINKS_AT_ONCE, "right")))
        yield batch.slice(begin, end - begin)
        begin = end


def with_link_counts(texts: DataFrame) -> DataFrame:
    """Add ``n_groups``, ``n_best`` and ``count_sum`` to aligned texts, and drop their links.

    ``n_groups`` is also the number of links.  A link counts as often as its pair
    of tokens is linked in all texts.  ``count_sum`` adds these counts up;
    ``n_best`` is the number of links whose count is the highest of their ``b``
    token, ties included.
    """
    added = ["n_groups", "n_best", "count_sum"]
    shared = texts.sparkSession.sparkContext.broadcast(LinkCounts(texts))
    kept = [c for c in texts.columns if c not in ("linked_a", "linked_b", *added)]
    schema = texts.select(kept).schema
    for name in added:
        schema = schema.add(name, "long")

    def add(batches):
        for batch in (part for whole in batches for part in link_parts(whole)):
            links = batch.column("linked_a")
            counts, best = shared.value.of(links.flatten().to_numpy(), batch.column("linked_b").flatten().to_numpy())
            ends = np.append(0, np.cumsum(links.value_lengths().to_numpy(zero_copy_only=False)))
            sums = [np.diff(ends), *(np.diff(np.append(0, np.cumsum(v, dtype=np.int64))[ends]) for v in (best, counts))]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *(pa.array(v, pa.int64()) for v in sums)], schema.names)

    return texts.mapInArrow(add, schema)


def document_alignments(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Both tokenizations of every document compared, with a digest of its groups."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    outputs = [name for name in OUTPUTS if name != "groups"]
    texts = aligned(documents, os.path.join(folder, BYTE_TOKENS), os.path.join(folder, PIECE_TOKENS), keep=["doc_id"], outputs=outputs)
    return with_link_counts(stored(texts, "aligned")).select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256", "n_overlaps"
    )
