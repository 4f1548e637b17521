"""Tokens and hashes of whole Arrow text columns, computed with numpy.

Words are runs of characters other than the six ASCII white-space characters.
UTF-8 keeps those bytes out of longer characters, so words are found on the
bytes of many texts at once.  Work proceeds in slices of about a megabyte of
text; one longer text is a slice of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SPACE_CLASS = r"[\x20\x09-\x0D]"
WORD_CLASS = r"[^\x20\x09-\x0D]"

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_IN_WORD = (~_IS_SPACE).astype(np.uint8)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15 | 1
_MULTIPLIERS = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB], np.uint64)
_SLICE_BYTES = 1 << 20


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    out = values ^ (values >> np.uint64(32))
    out *= _MULTIPLIERS[2]
    out ^= out >> np.uint64(29)
    out *= _MULTIPLIERS[0]
    out ^= out >> np.uint64(32)
    return out


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts and the offsets where each text begins; null is empty."""
    column = pc.fill_null(column, "")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, at - at[0]


def slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Consecutive rows of a batch, about a megabyte of text at a time."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    begin = 0
    while begin < len(sizes):
        before = sizes[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(sizes, before + _SLICE_BYTES, "right")))
        yield batch.slice(begin, end - begin)
        begin = end


class Words:
    """Words of a column of texts: byte spans, the row of each, and 64-bit hashes.

    ``kinds`` may give each byte a kind, 0 between words; words then also end
    where the kind changes.
    """

    def __init__(self, column: pa.Array, lower: bool = True, kinds: np.ndarray = _IN_WORD) -> None:
        raw, self.offsets = utf8(column)
        self.bytes = _LOWER[raw] if lower else raw
        kind = kinds[self.bytes]
        edge = np.ones(len(raw) + 1, bool)
        edge[1:-1] = kind[1:] != kind[:-1]
        edge[self.offsets] = True
        self.starts = np.flatnonzero((kind > 0) & edge[:-1])
        self.ends = np.flatnonzero((kind > 0) & edge[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.offsets)
        """Row r has the words bounds[r] to bounds[r + 1]."""

    @property
    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def hashes(self) -> np.ndarray:
        return span_hashes(self.bytes, self.starts, self.ends)


_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span, from one running polynomial over all bytes."""
    global _powers
    if len(_powers[0]) <= len(data):
        size = max(len(data) + 1, _SLICE_BYTES + 1)
        _powers = tuple(np.multiply.accumulate(np.append(np.ones(1, np.uint64), np.full(size, p, np.uint64))) for p in (_BASE, pow(_BASE, -1, 1 << 64)))
    forward, back = _powers
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * forward[: len(data)], out=total[1:])
    return mixed((total[ends] - total[starts]) * back[starts])


def gram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all windows of ``size`` consecutive words."""
    count = max(0, len(hashes) - size + 1)
    total = np.zeros(count, np.uint64)
    for k in range(size):
        total = (total + hashes[k : k + count]) * _MULTIPLIERS[k % len(_MULTIPLIERS)]
    return mixed(total)


def free_name(table: DataFrame, name: str) -> str:
    """The name, or a longer one if the table has such a column already."""
    taken = {c.lower() for c in table.columns}
    while name.lower() in taken:
        name += "_"
    return name


def with_text_columns(documents: DataFrame, columns: str, compute: Callable[[], Callable[[pa.Array], list[pa.Array]]], text: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """Add columns that a function computes from whole texts.

    ``compute()`` runs once per task and returns the function, which gets the
    texts of some rows and returns one array per added column.  ``columns`` is
    their schema, as in ``"score double"``; columns of the same names are
    replaced.  ``keep`` names the columns to return beside them, by default all.
    """
    added = StructType.fromDDL(columns)
    kept = [c for c in (documents.columns if keep is None else keep) if c not in added.names]
    needed = list(dict.fromkeys([*kept, text]))
    source = documents.select(*[F.col(f"`{c}`") for c in needed])
    schema = StructType([f for f in source.schema.fields if f.name in kept] + added.fields)
    names, place = schema.names, [needed.index(c) for c in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = compute()
        for batch in batches:
            for part in slices(batch, text):
                yield pa.RecordBatch.from_arrays([*(part.column(i) for i in place), *function(part.column(text))], names)

    return source.mapInArrow(run, schema)
