"""Exact Jaccard join of texts as a metric-space join.

A text is the set of its word shingles, and ``1 - |x & y| / |x | y|`` is a
metric.  Texts within a radius of each other are linked, and every text gets
the smallest id that links reach.

1. Texts with the same set become one node.
2. Two linked sets differ in few shingles.  Dealt to more buckets than that, at
   least one bucket holds the same shingles in both.  Nodes with an equal
   bucket, directly or through others, form a region.  Very common shingles,
   known from a fixed-size table of counts over all texts, are not dealt, so
   that a passage which many texts share does not tie them.
3. A large region is dealt anew, in another way, which parts nodes that met by
   chance.  What stays large is dealt to nearest pivots.  By the triangle
   inequality, a node can only have links into the cell of another pivot if
   that pivot is at most two radii farther than its own.  Such boundary nodes
   visit that cell as well.  Cells with many nodes are joined block by block.
4. Within a block, pivots divide the nodes in the same way, again and again,
   until cells are small or hold only near copies of each other.  Distances in
   a cell are exact.  A block returns one link per node, to the smallest node
   it reaches there, not all pairs.

Null and empty texts have an empty set and no links.  Texts of fewer words than
a shingle count as one shingle.  Nodes are told apart by 64-bit digests.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from carespark.llm.tables import VECTOR_SCHEMA, components, shuffled, stored, summed, vector_rows
from carespark.llm.text import Words, gram_hashes, mixed, slices, with_text_columns

COUNT_SLOTS = 1 << 20
BLOCK_NODES = 400
BLOCK_SHINGLES = 500_000
MOST_PIVOTS = 16
CELL_PAIRS = 64
"""Cells with at most so many pairs are compared without pivots of their own."""
FAR = 0.5
"""Sets farther than this from every pivot go on to pivots of their own."""
_FILTER_BITS = 1 << 24
_SIZE_STEP = 1.6


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text."""
    found = Words(texts)
    hashes = found.hashes()
    sets = []
    for begin, end in zip(found.bounds[:-1], found.bounds[1:], strict=True):
        own = hashes[begin:end]
        sets.append(np.unique(gram_hashes(own, min(words, len(own)))) if len(own) else own)
    return sets


def _node(shingles: np.ndarray) -> int:
    total = mixed(shingles ^ np.uint64(len(shingles))).sum(dtype=np.uint64)
    return int(mixed(np.array([total]))[0].view(np.int64))


def _common_slots(documents: DataFrame, words: int) -> np.ndarray:
    """Slots of the table of shingle counts that stand out from the rest."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = np.zeros(COUNT_SLOTS, np.int64)
        for batch in batches:
            for part in slices(batch):
                found = np.concatenate([np.zeros(0, np.uint64), *shingle_sets(part.column("text"), words)])
                slots += np.bincount((found % np.uint64(COUNT_SLOTS)).astype(np.int64), minlength=COUNT_SLOTS)
        yield vector_rows(slots)

    counts = summed(documents.select("text").mapInArrow(count, VECTOR_SCHEMA), COUNT_SLOTS)
    usual = np.median(counts)
    return counts > usual + 8 * math.sqrt(usual) + 16


def equal_marks(shingles: np.ndarray, dealt: np.ndarray, percent: int, seed: int = 0) -> np.ndarray:
    """Marks of a set such that any two linked sets have one in common.

    Sets of similar size use the same number of buckets; one close to the next
    size class also gives the marks of that class.  Linked sets of ``n`` and
    ``m`` shingles differ in ``(n + m) * (100 - percent) / (100 + percent)`` at
    most, so fewer buckets than there are can differ.  ``dealt`` are the
    shingles without very common ones.  A set whose dealt shingles fill more
    buckets than can differ has a filled one in common with each linked set.
    Other sets deal all their shingles a second time, and if even those fill
    few buckets, the empty ones give marks too.  ``seed`` picks the dealing.
    """
    size = len(shingles)
    level = lambda n: int(math.log(n + 0.5) / math.log(_SIZE_STEP))
    marks = [np.zeros(0, np.uint64)]
    for size_class in range(level(size), level(100 * size // percent) + 1):
        largest = int(_SIZE_STEP ** (size_class + 1))
        most = (size + min(largest, 100 * size // percent)) * (100 - percent) // (100 + percent)
        if not most:
            continue
        differing = 2 * largest * (100 - percent) // (100 + percent)
        buckets = differing + differing // 20 + 2
        for turn, some in enumerate((dealt, shingles)):
            hashes = mixed(some + np.uint64(seed % (1 << 64)))
            at = ((hashes >> np.uint64(20)) % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(at)
            used, first = np.unique(at[order], return_index=True)
            content = np.add.reduceat(hashes[order], first) if len(order) else hashes
            few = len(used) <= most
            if few and turn:
                content, used = np.append(content, np.zeros(buckets - len(used), np.uint64)), np.append(used, np.setdiff1d(np.arange(buckets), used))
            place = mixed(used.astype(np.uint64) + np.uint64((2 * size_class + turn << 40) + 1) + np.uint64(seed % (1 << 64)))
            marks.append(mixed(content + place))
            if not few:
                break
    return np.concatenate(marks).view(np.int64)


def _signatures(documents: DataFrame, words: int, key: str) -> DataFrame:
    """Per row: id, number of shingles and node."""

    def sign(texts: pa.Array) -> list[pa.Array]:
        sets = shingle_sets(texts, words)
        return [pa.array([len(s) for s in sets], pa.int64()), pa.array([_node(s) if len(s) else None for s in sets], pa.int64())]

    return with_text_columns(documents, "n_shingles long, node long", lambda: sign, keep=[key])


def _ties(sets: dict[int, np.ndarray], seeds: Iterable[int], skipped: np.ndarray, percent: int) -> pa.RecordBatch:
    """``mark`` and ``node`` of some nodes.

    Nodes that share a mark here are tied at once, by a mark of their own, and
    only one of them goes on with the shared one.  So a mark of very many texts
    reaches the shuffle a few times only.
    """
    each = [equal_marks(s, s[~skipped[(s % np.uint64(COUNT_SLOTS)).astype(np.int64)]], percent, seed) for s, seed in zip(sets.values(), seeds, strict=True)]
    nodes = np.repeat(np.fromiter(sets, np.int64, len(sets)), [len(m) for m in each])
    marks, first, at = np.unique(np.concatenate([np.zeros(0, np.int64), *each]), return_index=True, return_inverse=True)
    ties = np.stack((nodes[first][at], nodes), axis=1)
    ties = np.unique(ties[ties[:, 0] != ties[:, 1]], axis=0)
    own = mixed(ties[:, 0].view(np.uint64) + mixed(ties[:, 1].copy().view(np.uint64))).view(np.int64) if len(ties) else ties[:, 0]
    by_node = np.argsort(first)  # equal nodes in a row compress well
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate((marks[by_node], own, own))), pa.array(np.concatenate((nodes[first[by_node]], ties[:, 0], ties[:, 1])))], ["mark", "node"])


def _marks(documents: DataFrame, words: int, percent: int, common: Broadcast) -> DataFrame:
    """``mark`` and ``node``: nodes with a mark in common may have links."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        skipped = np.unpackbits(common.value).astype(bool)
        for batch in batches:
            for part in slices(batch):
                found = {_node(s): s for s in shingle_sets(part.column("text"), words) if len(s)}
                yield _ties(found, [0] * len(found), skipped, percent)

    return documents.select("text").mapInArrow(run, "mark long, node long")


def _marks_within(large: DataFrame, percent: int, common: Broadcast) -> DataFrame:
    """Marks of a new dealing for each region: only its own nodes can have one in common."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        skipped = np.unpackbits(common.value).astype(bool)
        for batch in batches:
            for begin in range(0, len(batch), BLOCK_NODES):
                part = batch.slice(begin, BLOCK_NODES)
                sets = [s.values.to_numpy().view(np.uint64) for s in part.column("shingles")]
                yield _ties(dict(zip(part.column("node").to_pylist(), sets, strict=True)), part.column("seed").to_pylist(), skipped, percent)

    return large.select("node", "shingles", F.xxhash64("region", "nodes").alias("seed")).mapInArrow(run, "mark long, node long")


def _regions(marks: DataFrame, signatures: DataFrame) -> DataFrame:
    """``node``, ``region`` and ``n_shingles`` of the nodes that may have links, with the region's ``nodes`` and ``total`` shingles."""
    tied = components(marks.withColumn("low", F.min("node").over(W.partitionBy("mark"))).select(F.col("node").alias("a"), F.col("low").alias("b")))
    members = tied.select("node", F.col("root").alias("region")).unionByName(tied.select(F.col("root").alias("node"), F.col("root").alias("region")).distinct())
    sizes = signatures.where("node is not null").groupBy("node").agg(F.first("n_shingles").alias("n_shingles"))
    sized = stored(members.join(shuffled(sizes), "node"), "members")
    return stored(sized.join(sized.groupBy("region").agg(F.count("*").alias("nodes"), F.sum("n_shingles").alias("total")), "region"), "regions")


def _sets_of(documents: DataFrame, regions: DataFrame, words: int) -> DataFrame:
    """Shingle sets of the nodes in regions, each once per task at most.

    A bitmap of fixed size keeps most other texts out of the shuffle.
    """
    slot = F.pmod("node", F.lit(_FILTER_BITS))
    rows = regions.groupBy(F.shiftrightunsigned(slot, 6).alias("at")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(node, {_FILTER_BITS}) & 63 as int))")).alias("bits")).toArrow()
    bitmap = np.zeros(_FILTER_BITS // 64, np.int64)
    bitmap[rows.column("at").to_numpy()] = rows.column("bits").to_numpy()
    wanted = documents.sparkSession.sparkContext.broadcast(bitmap)

    def some(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for part in slices(batch):
                new = {}
                for found in shingle_sets(part.column("text"), words):
                    node = _node(found) if len(found) else None
                    if node is not None and node not in seen and wanted.value[node % _FILTER_BITS // 64] >> (node % 64) & 1:
                        seen.add(node)
                        new[node] = found.view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(list(new), pa.int64()), pa.array(list(new.values()), pa.list_(pa.int64()))], ["node", "shingles"])

    found = documents.select("text").mapInArrow(some, "node long, shingles array<long>")
    return found.join(shuffled(regions), "node").dropDuplicates(["node"])


def _blocks(documents: DataFrame, regions: DataFrame, words: int, percent: int, common: Broadcast) -> DataFrame:
    """A row for each block that a node takes part in, with its shingles.

    A small region is one block.  A large one is dealt anew, which parts nodes
    that met by chance, for as long as that makes the large regions smaller.
    Pivots divide what is left.  ``home`` and ``guest`` tell the two sides of a block.
    """
    small = f"nodes <= {BLOCK_NODES} and total <= {BLOCK_SHINGLES}"
    whole = lambda sets: sets.select(
        "region", F.lit(0).cast("long").alias("cell"), F.lit(0).alias("home_block"), F.lit(0).alias("guest_block"), F.lit(True).alias("home"), F.lit(True).alias("guest"), "node", "n_shingles", "shingles"
    )
    blocks = whole(_sets_of(documents, regions.where(small), words))
    rest = regions.where(f"not ({small})")
    amount = lambda of: of.agg(F.coalesce(F.sum("n_shingles"), F.lit(0))).first()[0]
    left = amount(rest)
    if not left:
        return blocks
    large = stored(_sets_of(documents, rest, words), "large-regions")
    while left:
        before = left
        regions = _regions(_marks_within(large, percent, common), large)
        sets = large.select("node", "shingles")
        blocks = blocks.unionByName(whole(sets.join(shuffled(regions.where(small)), "node")))
        rest = regions.where(f"not ({small})")
        left = amount(rest)
        large = stored(sets.join(shuffled(rest), "node"), "large-regions")
        if 10 * left > 9 * before:
            return blocks.unionByName(_cells(large, 1 - percent / 100))
    return blocks


def _cells(large: DataFrame, radius: float) -> DataFrame:
    """Deal nodes of large regions to pivots and let boundary nodes visit other cells."""
    chosen = F.least(F.lit(MOST_PIVOTS), F.ceil(F.col("nodes") / BLOCK_NODES) * 2)
    is_pivot = (F.col("node") == F.col("region")) | (F.pmod(F.xxhash64("node"), F.col("nodes")) < chosen)
    pivots = large.where(is_pivot).select("region", F.col("node").alias("pivot"), F.col("shingles").alias("pivot_shingles"))
    shared = F.size(F.array_intersect("shingles", "pivot_shingles"))
    distance = 1 - shared / (F.size("shingles") + F.size("pivot_shingles") - shared)
    near = (
        large.select("region", "node", "shingles")
        .join(pivots, "region")
        .select("region", "node", F.struct(distance.alias("distance"), F.col("pivot").alias("pivot")).alias("to"))
        .groupBy("region", "node")
        .agg(F.sort_array(F.collect_list("to")).alias("to"))
    )
    visits = near.select("region", "node", F.get("to", F.lit(0))["pivot"].alias("own"), F.explode(F.filter("to", lambda t: t["distance"] <= F.get("to", F.lit(0))["distance"] + 2 * radius + 1e-9)).alias("to"))
    visits = visits.select("node", "region", F.col("to.pivot").alias("cell"), (F.col("to.pivot") == F.col("own")).alias("home")).join(large.select("node", "n_shingles"), "node")
    visits = stored(visits, "visits")
    parts = lambda count, total: F.greatest(F.ceil(count / BLOCK_NODES), F.ceil(total / BLOCK_SHINGLES)).cast("int")
    blocks = visits.groupBy("region", "cell").agg(
        parts(F.count_if("home"), F.coalesce(F.sum(F.when(F.col("home"), F.col("n_shingles"))), F.lit(0))).alias("homes"), parts(F.count("*"), F.sum("n_shingles")).alias("guests")
    ).where("homes > 0")
    dealt = visits.join(blocks, ["region", "cell"])
    number = lambda n, seed: F.pmod(F.xxhash64("node", F.lit(seed)), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    at_home = dealt.where("home").select("region", "cell", number("homes", 1).alias("home_block"), every("guests").alias("guest_block"), F.lit(True).alias("home"), F.lit(False).alias("guest"), "node")
    visiting = dealt.select("region", "cell", every("homes").alias("home_block"), number("guests", 2).alias("guest_block"), F.lit(False).alias("home"), F.lit(True).alias("guest"), "node")
    return at_home.unionByName(visiting).join(large.select("node", "n_shingles", "shingles"), "node")


def overlaps(first: list[np.ndarray], second: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of every set of one list with every set of another."""
    values, at = np.unique(np.concatenate([*first, *second]), return_inverse=True)
    rows = np.repeat(np.arange(len(first) + len(second)), [len(s) for s in [*first, *second]])
    split = sum(len(s) for s in first)
    common = np.zeros(len(values), bool)
    common[at[:split]] = True
    in_both = np.zeros(len(values), bool)
    in_both[at[split:]] = True
    in_both &= common
    place = np.cumsum(in_both) - 1
    use = in_both[at]
    rows, columns = rows[use], place[at[use]]
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    total, width = np.zeros((len(first), len(second)), np.float32), 4096
    for begin in range(0, int(in_both.sum()), width):
        low, high = np.searchsorted(columns, [begin, begin + width])
        marks = np.zeros((len(first) + len(second), width), np.float32)
        marks[rows[low:high], columns[low:high] - begin] = 1
        total += marks[: len(first)] @ marks[len(first) :].T
    return total.astype(np.int64)


def close_pairs(sets: list[np.ndarray], home: np.ndarray, guest: np.ndarray, percent: int) -> np.ndarray:
    """Which home sets are linked to which guest sets, given by their places in ``sets``.

    Pivots deal home sets to the cell of the nearest one, and sets far from all
    pivots to one more cell.  By the triangle inequality a guest has links only
    into cells whose pivot is at most two radii farther than its nearest, and
    at most one radius farther than the cell reaches; and into the far cell
    only if it is at most one radius closer to a pivot than ``FAR``.  Such
    guests visit.  Cells are joined in the same way while that saves pairs.
    """
    linked = np.zeros((len(home), len(guest)), bool)
    sizes = np.array([len(s) for s in sets], np.int64)
    radius = 1 - percent / 100 + 1e-9
    waiting = [(np.arange(len(home)), np.arange(len(guest)))]
    while waiting:
        rows, columns = waiting.pop()
        if len(rows) * len(columns) > CELL_PAIRS:
            members, at = np.unique(np.concatenate((home[rows], guest[columns])), return_inverse=True)
            pivots = members[:: -(-len(members) // min(MOST_PIVOTS, math.isqrt(len(members))))]
            shared = overlaps([sets[i] for i in members], [sets[i] for i in pivots])
            distance = 1 - shared / (sizes[members][:, None] + sizes[pivots][None, :] - shared)
            from_home, from_guest = distance[at[: len(rows)]], distance[at[len(rows) :]]
            own, nearest, nearest_to_guest = from_home.argmin(axis=1), from_home.min(axis=1), from_guest.min(axis=1)
            cells = [(rows[nearest > FAR], columns[nearest_to_guest > FAR - radius])]
            for k in range(len(pivots)):
                inside = (own == k) & (nearest <= FAR)
                reach = nearest[inside].max(initial=0)
                cells.append((rows[inside], columns[from_guest[:, k] <= np.minimum(nearest_to_guest + 2 * radius, reach + radius)]))
            if sum(len(r) * len(c) for r, c in cells) <= 0.8 * len(rows) * len(columns):
                waiting += [(r, c) for r, c in cells if len(r) and len(c)]
                continue
        shared = overlaps([sets[i] for i in home[rows]], [sets[i] for i in guest[columns]])
        linked[np.ix_(rows, columns)] = 100 * shared >= percent * (sizes[home[rows]][:, None] + sizes[guest[columns]][None, :] - shared)
    return linked


def _linked(percent: int) -> Callable[[pa.Table], pa.Table]:
    def join(block: pa.Table) -> pa.Table:
        nodes = block.column("node").to_numpy()
        sizes = block.column("n_shingles").to_numpy()
        shingles = block.column("shingles").combine_chunks()
        values, at = shingles.flatten().to_numpy(), np.concatenate(([0], np.cumsum(sizes)))
        home, guest = (np.flatnonzero(block.column(c).to_numpy()) for c in ("home", "guest"))
        if not len(home) or not len(guest):
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
        sets = [values[at[i] : at[i + 1]] for i in range(len(nodes))]
        close = close_pairs(sets, home, guest, percent)
        left, right, top = nodes[home].copy(), nodes[guest].copy(), np.iinfo(np.int64).max
        while True:
            new_left = np.minimum(left, np.where(close, right[None, :], top).min(axis=1))
            new_right = np.minimum(right, np.where(close, new_left[:, None], top).min(axis=0))
            if (new_left == left).all() and (new_right == right).all():
                break
            left, right = new_left, new_right
        return pa.table({"a": np.concatenate((nodes[home], nodes[guest])), "b": np.concatenate((left, right))}).filter(np.concatenate((nodes[home] != left, nodes[guest] != right)))

    return join


def linked_documents(documents: DataFrame, words: int = 5, percent: int = 80, key: str = "doc_id") -> DataFrame:
    """``key``, ``n_shingles``, ``component_id``, ``node`` and ``root`` of every row.

    Two texts are linked when their sets of ``words``-word shingles overlap by
    at least ``percent`` per cent of their union.  ``component_id`` is the
    smallest key that links reach.  ``node`` is the same for equal sets, and
    ``root`` for linked ones, whatever their keys.
    """
    texts = documents.select(key, "text")
    signatures = stored(_signatures(texts, words, key), "signatures")
    common = documents.sparkSession.sparkContext.broadcast(np.packbits(_common_slots(texts, words)))
    regions = _regions(_marks(texts, words, percent, common), signatures)
    links = _blocks(texts, regions, words, percent, common).groupBy("region", "cell", "home_block", "guest_block").applyInArrow(_linked(percent), "a long, b long")
    roots = components(links)
    ids = signatures.where("node is not null").groupBy("node").agg(F.min(key).alias("id")).join(shuffled(roots), "node", "left").withColumn("root", F.coalesce("root", "node"))
    ids = stored(ids, "ids")
    several = ids.join(roots.select("root").distinct(), "root", "left_semi").groupBy("root").agg(F.min("id").alias("least"))
    named = ids.join(several, "root", "left").select("node", "root", F.coalesce("least", "id").alias("component_id"))
    return signatures.join(shuffled(named), "node", "left").select(key, "n_shingles", F.coalesce("component_id", key).alias("component_id"), "node", "root")


def one_of_each_group(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Drop all documents but one from each group of linked texts.

    The one with the smallest ``doc_id`` stays.  Ids normally belong to one row,
    so a join by id settles them; rows that share an id, or have none, are told
    apart by their text.  Documents without words all stay.
    """
    linked = stored(linked_documents(documents, words, percent), "linked")
    rows = linked.groupBy("doc_id").agg(F.count("*").alias("rows"))
    several = stored(rows.where("rows > 1 or doc_id is null").select(F.col("doc_id").alias("_id")), "repeated-ids")
    dropped = linked.where("node is not null and doc_id <> component_id").select(F.col("doc_id").alias("_id"))
    if several.isEmpty():
        return documents.join(dropped, documents["doc_id"] == dropped["_id"], "left_anti")
    plain = documents.join(several.unionByName(dropped), F.col("doc_id").eqNullSafe(F.col("_id")), "left_anti")
    clashing = documents.join(several, F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi")

    def nodes(texts: pa.Array) -> list[pa.Array]:
        return [pa.array([_node(s) if len(s) else None for s in shingle_sets(texts, words)], pa.int64())]

    least = F.min(F.struct(F.col("doc_id").isNull(), F.col("doc_id").alias("_id"), F.col("node").alias("_first"))).alias("least")
    first = linked.where("node is not null").groupBy("root").agg(least).select("least._id", "least._first")
    own = with_text_columns(clashing, "_node long", lambda: nodes)
    stays = own.join(first, (F.col("_node") == F.col("_first")) & F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi")
    return plain.unionByName(stays.dropDuplicates(["doc_id", "_node"]).select(documents.columns)).unionByName(own.where("_node is null").select(documents.columns))


def text_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles overlap by 90 per cent or more."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return linked_documents(documents, words=3, percent=90).select("doc_id", "n_shingles", "component_id")
