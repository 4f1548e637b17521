"""Score texts by the probability that language models give them.

The plain model counts words over all training texts.  The recurrent model
(:mod:`carespark.llm.recurrent`) reads the most frequent words as symbols of
their own and all others by a class that their last letters choose; within a
class, words keep their smoothed frequencies, so every text has a probability,
also one with new words.  The state runs through the whole text.

Texts are dealt to blocks of bounded size by a hash.  Each block lists its
distinct words once, gets their counts over the whole collection back, and is
then scored by itself: words travel between machines per block, not per text.
Every training text is cut into stretches that cover it whole, and the recurrent
weights learn from each of them once.  The stretches are dealt to several
rounds; in each, tasks train on their own stretches and the weights are averaged.

Words are lower-cased (A to Z) and every text ends with an end token.  Null
and empty texts consist of that token alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carespark.llm import recurrent
from carespark.llm.tables import VECTOR_SCHEMA, stored, summed, vector_rows
from carespark.llm.text import Words, mixed, slices

BLOCK_BYTES = 16 << 20
RARE_CLASSES = 64
FREQUENT_WORDS = recurrent.SYMBOLS - RARE_CLASSES
STRETCH = 2 * recurrent.WINDOW
ROUNDS = 3
ROWS = 10_000
END = 0
"""The end token's hash."""


def _rare_class(words: Words) -> np.ndarray:
    """A class for each word, by its last three bytes."""
    tail = np.zeros(len(words.ends), np.uint64)
    for back in (1, 2, 3):
        at = np.maximum(words.ends - back, 0)
        tail = tail * np.uint64(257) + np.where(words.ends - back >= words.starts, words.bytes[at], 0).astype(np.uint64)
    return (mixed(tail) % np.uint64(RARE_CLASSES)).astype(np.int64)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes and rare classes of all texts with an end token each, and where each text begins."""
    words = Words(texts)
    ends = words.bounds[1:]
    bounds = words.bounds + np.arange(len(words.bounds))
    return np.insert(words.hashes().view(np.int64), ends, END), np.insert(_rare_class(words), ends, 0), bounds


def _block_words(documents: DataFrame) -> DataFrame:
    """Each block's distinct words with their count in its training texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, list[np.ndarray]] = {}
        for batch in batches:
            for part in slices(batch):
                words, classes, bounds = _tokens(part.column("text"))
                blocks = part.column("block").to_numpy()
                learned = np.repeat(~part.column("held_out").to_numpy(zero_copy_only=False), np.diff(bounds))
                rows = np.repeat(blocks, np.diff(bounds))
                for block in np.unique(blocks):
                    own = rows == block
                    distinct, first, at = np.unique(words[own], return_index=True, return_inverse=True)
                    new = np.stack((distinct, classes[own][first], np.bincount(at, learned[own]).astype(np.int64)))
                    found.setdefault(int(block), []).append(new)
                    if len(found[int(block)]) >= 8:
                        found[int(block)] = [_merged(found[int(block)])]
        for block, parts in found.items():
            distinct, kind, amount = _merged(parts)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(distinct), block)), pa.array(distinct), pa.array(kind), pa.array(amount)], ["block", "word", "class", "n"])

    return documents.mapInArrow(count, "block long, word long, class long, n long")


def _merged(parts: list[np.ndarray]) -> np.ndarray:
    """Counts of the same words added up; rows are word, class and count."""
    every = np.concatenate(parts, axis=1)
    distinct, first, at = np.unique(every[0], return_index=True, return_inverse=True)
    return np.stack((distinct, every[1][first], np.bincount(at, every[2]).astype(np.int64)))


class Lexicon:
    """Counts over the whole collection, all of fixed size: the frequent words and the sums of each rare class."""

    def __init__(self, counts: DataFrame) -> None:
        top = counts.where(f"word <> {END} and n > 0").orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS - 1).select("word", "n").collect()
        self.frequent = np.array([END, *(r.word for r in top)], np.int64)
        self.order = np.argsort(self.frequent)
        least = top[-1] if top else None
        rare = counts.where(F.lit(True) if least is None else (F.col("n") < least.n) | ((F.col("n") == least.n) & (F.col("word") > least.word)))
        sums = rare.where(f"word <> {END} and n > 0").groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect()
        total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count_if(F.col("n") > 0).alias("words"), F.coalesce(F.sum(F.when(F.col("word") == END, F.col("n"))), F.lit(0)).alias("ends")).first()
        self.tokens, self.words = total.n, total.words
        self.rare = np.zeros((2, RARE_CLASSES))
        for r in sums:
            self.rare[:, r["class"]] = r.n, r.words
        self.symbol_counts = np.zeros(recurrent.SYMBOLS)
        self.symbol_counts[: len(top) + 1] = [total.ends, *(r.n for r in top)]
        self.symbol_counts[FREQUENT_WORDS:] = self.rare[0]

    def symbols(self, words: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """The symbol of each word: its own if frequent, else that of its rare class."""
        ordered = self.frequent[self.order]
        at = np.minimum(np.searchsorted(ordered, words), len(ordered) - 1)
        return np.where(ordered[at] == words, self.order[at], FREQUENT_WORDS + classes)


def cut(symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Consecutive stretches that cover every text, one a row.

    A row begins with the symbol before the stretch, the end token at the
    beginning of a text; the last stretch of a text is padded.
    """
    lengths = np.diff(bounds)
    counts = -(-lengths // STRETCH)
    text = np.repeat(np.arange(len(lengths)), counts)
    offsets = (np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)) * STRETCH
    places = offsets[:, None] + np.arange(-1, STRETCH)
    rows = symbols[np.clip(bounds[text][:, None] + places, 0, len(symbols) - 1)]
    rows[places < 0] = 0
    rows[places >= lengths[text][:, None]] = recurrent.PADDING
    return rows


def _stretches(documents: DataFrame, lexicon: Lexicon) -> DataFrame:
    """All stretches of the training texts, dealt to rounds by a hash of their words."""
    shared = documents.sparkSession.sparkContext.broadcast(lexicon)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words, classes, bounds = _tokens(part.column("text"))
                rows = cut(shared.value.symbols(words, classes).astype(np.int16), bounds)
                sums = np.add.reduceat(words.view(np.uint64), np.concatenate([np.arange(b, e, STRETCH) for b, e in zip(bounds, bounds[1:], strict=False)]))
                turn = (mixed(sums) % np.uint64(ROUNDS)).astype(np.int32)
                for at in range(0, len(rows), ROWS):
                    some = rows[at : at + ROWS]
                    lists = pa.ListArray.from_arrays(np.arange(len(some) + 1, dtype=np.int32) * (STRETCH + 1), some.ravel())
                    yield pa.RecordBatch.from_arrays([pa.array(turn[at : at + ROWS]), lists], ["round", "symbols"])

    return stored(documents.where("not held_out").select("text").mapInArrow(deal, "round int, symbols array<short>"), "stretches")


def train(stretches: DataFrame, lexicon: Lexicon) -> np.ndarray:
    """Recurrent weights: tasks train on their own stretches, then the weights are averaged."""
    weights = recurrent.initial(lexicon.symbol_counts)
    for turn in range(ROUNDS):
        start = stretches.sparkSession.sparkContext.broadcast(weights)

        def learn(batches: Iterator[pa.RecordBatch], start=start) -> Iterator[pa.RecordBatch]:
            own, seen = start.value, 0
            for batch in batches:
                rows = batch.column("symbols").flatten().to_numpy().reshape(-1, STRETCH + 1).astype(np.int64)
                if len(rows):
                    own, seen = recurrent.trained(own, rows), seen + len(rows)
            if seen:
                yield vector_rows(np.append(own.astype(np.float64), 1.0) * seen)

        total = summed(stretches.where(F.col("round") == turn).select("symbols").mapInArrow(learn, VECTOR_SCHEMA), recurrent.SIZE + 1)
        if total[-1]:
            weights = (total[:-1] / total[-1]).astype(np.float32)
    return weights


def text_scores(documents: DataFrame, held_out: Column, key: str = "doc_id") -> DataFrame:
    """Scores of all texts by models that learn from those not held out.

    Returns ``key``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, and the log10 probabilities ``base_score`` of
    the plain and ``score`` of the recurrent model.
    """
    texts = documents.select(F.col(key).alias("id"), F.coalesce("text", F.lit("")).alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    blocks = max(1, -(-(texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES))
    texts = texts.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(blocks)))
    listed = stored(_block_words(texts.repartition(blocks, "block")), "block-words")
    counts = stored(listed.groupBy("word").agg(F.first("class").alias("class"), F.sum("n").alias("n")), "word-counts")
    lexicon = Lexicon(counts)
    weights = train(_stretches(texts, lexicon), lexicon)
    shared = documents.sparkSession.sparkContext.broadcast((lexicon, weights))
    known = listed.select("block", "word").join(counts, "word")

    def score(block: pa.Table, words: pa.Table) -> pa.Table:
        lexicon, weights = shared.value
        order = np.argsort(words.column("word").to_numpy())
        own, amounts, classes = (words.column(c).to_numpy()[order] for c in ("word", "n", "class"))
        own_symbols = lexicon.symbols(own, classes).astype(np.int16)
        spread = np.where(own_symbols < FREQUENT_WORDS, 0.0, np.log10(amounts + 0.5) - np.log10(lexicon.rare[0] + 0.5 * (lexicon.rare[1] + 1))[classes])
        plain = np.log10(amounts + 0.5) - np.log10(lexicon.tokens + 0.5 * (lexicon.words + 1))
        parts = []
        for batch in block.combine_chunks().to_batches():
            for part in slices(batch):
                hashes, _, bounds = _tokens(part.column("text"))
                at = np.searchsorted(own, hashes)
                sums = [np.add.reduceat(v[at], bounds[:-1]) for v in ((amounts > 0).astype(np.int64), plain, spread)]
                parts.append((np.diff(bounds), own_symbols[at], *sums))
        lengths, symbols, n_known, base, rare = (np.concatenate(p) for p in zip(*parts, strict=True))
        scores = recurrent.text_scores(weights, symbols.astype(np.int64), np.concatenate(([0], np.cumsum(lengths)))) / np.log(10) + rare
        return pa.table({
            "id": block.column("id"), "held_out": block.column("held_out"), "n_tokens": lengths.astype(np.int64), "n_known": n_known.astype(np.int64),
            "train_tokens": np.full(len(lengths), lexicon.tokens, np.int64), "base_score": base, "score": scores,
        })

    schema = f"id {texts.schema['id'].dataType.simpleString()}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return texts.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(score, schema).withColumnRenamed("id", key)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document; a fifth, chosen by id, is held out from learning."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return text_scores(documents, F.crc32(F.col("doc_id").cast("string")) % 5 == 1)
