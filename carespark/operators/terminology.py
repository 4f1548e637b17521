"""Terminology: code hierarchies and value sets as Spark joins.

Hierarchies arrive as is-a edges (system, child, parent).  A coding is *at or
below* a concept when it has the concept's system and its code is the concept
itself or reaches it through one or more edges of that system.  Value sets
arrive as member rows (url, system, code).

Reachability is computed by iterating joins until nothing new appears: each
round joins the newly found pairs with the edges and removes pairs already
known with an anti-join, so cycles end and diamonds are found once.  Each
round's new pairs are checkpointed to the shared checkpoint folder, which
keeps the plan small and makes every round restartable.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from carespark.operators.joins import file_state, small_side
from carespark.session import cut_lineage


def edges_of(edges: DataFrame) -> DataFrame:
    """Distinct (system, child, parent) edges; repeated rows count once."""
    return edges.select("system", "child", "parent").where(
        F.col("system").isNotNull() & F.col("child").isNotNull() & F.col("parent").isNotNull()
    ).distinct()


def concepts_of(edges: DataFrame) -> DataFrame:
    """Every (system, code) that appears as child or parent."""
    e = edges_of(edges)
    return (
        e.select("system", F.col("child").alias("code"))
        .union(e.select("system", F.col("parent").alias("code")))
        .distinct()
    )


def _reach(start: DataFrame, edges: DataFrame, upward: bool) -> tuple[DataFrame, int]:
    """Iterate ``start`` (system, origin, code) along the edges until closed.

    Upward rounds replace ``code`` with its parents, downward rounds with its
    children.  Returns every (system, origin, code) reached in one or more
    steps (``start`` itself is included only where it is reached again) and
    the number of rows found.

    Each round is one Spark job: a map-side join of the frontier with the
    size-checked, broadcast edges, an anti-join with the pairs found so far
    (broadcast while their checked count is small, a shuffle join beyond)
    and one deduplicating shuffle.  The new pairs are checkpointed and
    counted in the same job; the search ends when a round finds nothing new.
    """
    e = edges_of(edges)
    step_from, step_to = ("child", "parent") if upward else ("parent", "child")
    e = e.select(F.col("system").alias("_s"), F.col(step_from).alias("_from"), F.col(step_to).alias("_to"))
    e_join = small_side(e)

    parts: list[DataFrame] = []
    total = 0
    frontier = start
    while True:
        step = frontier.join(e_join, (frontier.system == e_join._s) & (frontier.code == e_join._from)).select(
            "system", "origin", F.col("_to").alias("code")
        )
        if parts:
            step = step.join(small_side(_union_all(parts), total), ["system", "origin", "code"], "left_anti")
        new, n = counted_checkpoint(step.distinct())
        if n == 0:
            break
        parts.append(new)
        total += n
        frontier = new
    if not parts:
        return start.limit(0), 0
    return _union_all(parts), total


def counted_checkpoint(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint ``df`` and return it with its row count, in one job."""
    obs = Observation()
    out = cut_lineage(df.observe(obs, F.count(F.lit(1)).alias("rows")))
    return out, int(obs.get["rows"])


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def concept_closure(edges: DataFrame) -> DataFrame:
    """All (system, ancestor, descendant) pairs, self pairs included.

    Descendant reaches ancestor through one or more edges of its system;
    every code of a system is also its own ancestor.  Concepts on a cycle are
    each other's ancestors.
    """
    pairs = strict_reach(edges, upward=True).select(
        "system", F.col("code").alias("ancestor"), F.col("origin").alias("descendant")
    )
    selves = concepts_of(edges).select("system", F.col("code").alias("ancestor"), F.col("code").alias("descendant"))
    return pairs.unionByName(selves).distinct()


def strict_reach(edges: DataFrame, upward: bool) -> DataFrame:
    """(system, origin, code) for codes reached from origin in one or more steps.

    Upward, ``code`` is an ancestor of ``origin``; downward, a descendant.
    Computed once per application and edge content (see :func:`all_pairs`).
    """
    spark = edges.sparkSession
    key = (spark.sparkContext.applicationId, "all-pairs", edges_fingerprint(edges))
    if key not in _EXPANSIONS:
        _EXPANSIONS[key] = all_pairs(edges)
    up, _ = _EXPANSIONS[key]
    if upward:
        return up
    return up.select("system", F.col("code").alias("origin"), F.col("origin").alias("code"))


def all_pairs(edges: DataFrame) -> tuple[DataFrame, int]:
    """Every (system, origin, code) with ``code`` above ``origin``, by path doubling.

    Starting from the edges, each round composes the pairs found in the
    previous round with all known pairs on either side, so after round k
    every path of up to 2^k edges is known; the search ends when a round
    finds nothing new (cycles included).  Each round is one checkpointed,
    counted job; the known pairs are broadcast while their checked count is
    small and shuffled beyond.
    """
    e = edges_of(edges).select("system", F.col("child").alias("origin"), F.col("parent").alias("code"))
    delta, total = counted_checkpoint(e)
    parts = [delta]
    while True:
        known = _union_all(parts)
        k = small_side(known.select(F.col("system").alias("ks"), F.col("origin").alias("ko"), F.col("code").alias("kc")), total)
        d = delta.select(F.col("system").alias("ds"), F.col("origin").alias("do"), F.col("code").alias("dc"))
        after = d.join(k, (d.ds == k.ks) & (d.dc == k.ko)).select(
            F.col("ds").alias("system"), F.col("do").alias("origin"), F.col("kc").alias("code")
        )
        before = d.join(k, (d.ds == k.ks) & (d.do == k.kc)).select(
            F.col("ds").alias("system"), F.col("ko").alias("origin"), F.col("dc").alias("code")
        )
        composed = after.unionByName(before)
        fresh = composed.distinct()
        new = fresh.join(
            k, (fresh.system == k.ks) & (fresh.origin == k.ko) & (fresh.code == k.kc), "left_anti"
        )
        delta, n = counted_checkpoint(new)
        if n == 0:
            break
        parts.append(delta)
        total += n
    return _union_all(parts), total


@dataclass(frozen=True)
class Concept:
    """A target concept and the label its matches carry."""

    system: str
    code: str
    label: str


# Expansions already computed in this application, keyed by the content of
# the edges and the targets.  Terminology is reference data that many queries
# expand the same way; the fingerprint (row count and an order-independent
# hash of every edge) makes a changed table a different key.
_EXPANSIONS: dict[tuple, tuple[DataFrame, int]] = {}


_FINGERPRINTS: dict[tuple, tuple[int, int]] = {}


def edges_fingerprint(edges: DataFrame) -> tuple[int, int]:
    """(rows, order-independent hash) of the distinct edges.

    For a file scan the result is kept per plan and file state, so an
    unchanged table is not rescanned; a rewritten file changes the state.
    """
    state = file_state(edges)
    key = (edges.sparkSession.sparkContext.applicationId, state)
    if state is not None and key in _FINGERPRINTS:
        return _FINGERPRINTS[key]
    result = _scan_fingerprint(edges)
    if state is not None:
        _FINGERPRINTS[key] = result
    return result


def _scan_fingerprint(edges: DataFrame) -> tuple[int, int]:
    e = edges_of(edges)
    h = F.xxhash64("system", "child", "parent")
    row = e.agg(F.count(F.lit(1)).alias("n"), F.sum(h.cast("decimal(38,0)")).alias("h")).first()
    return int(row["n"]), int(row["h"] or 0)


def _expand(edges: DataFrame, concepts: list[Concept], upward: bool) -> tuple[DataFrame, int]:
    """Codes at or below (above) each concept, labelled; cached per concept.

    Searches from the concepts along the edges, so the cost follows their own
    branches and not the whole hierarchy.  Each concept includes itself.
    """
    spark = edges.sparkSession
    base = (spark.sparkContext.applicationId, upward, edges_fingerprint(edges))
    missing = [c for c in concepts if base + (c.system, c.code) not in _EXPANSIONS]
    if missing:
        tokens = [Concept(c.system, c.code, f"{c.system}|{c.code}") for c in missing]
        start = _concept_frame(edges, tokens)
        reached, _ = _reach(_as_start(start), edges, upward)
        found, _ = counted_checkpoint(_with_targets(start, reached))
        rows = {r.label: r["count"] for r in found.groupBy("label").count().collect()}
        for c in tokens:
            codes = found.where(F.col("label") == F.lit(c.label)).select("system", "code")
            _EXPANSIONS[base + (c.system, c.code)] = (codes, rows[c.label])
    parts = []
    total = 0
    for c in concepts:
        codes, n = _EXPANSIONS[base + (c.system, c.code)]
        parts.append(codes.withColumn("label", F.lit(c.label)))
        total += n
    return _union_all(parts).distinct() if len(parts) > 1 else parts[0], total


def at_or_below(edges: DataFrame, concepts: list[Concept]) -> tuple[DataFrame, int]:
    """Codes at or below each target concept: (system, code, label).

    Searches downward from the targets only, so the cost follows the size of
    the targeted branches, not of the whole hierarchy.  Each target includes
    itself even when it has no edges.  The returned count bounds the rows.
    """
    return _expand(edges, concepts, upward=False)


def at_or_above(edges: DataFrame, concepts: list[Concept]) -> tuple[DataFrame, int]:
    """Codes at or above each target concept: (system, code, label)."""
    return _expand(edges, concepts, upward=True)


def at_or_below_frame(edges: DataFrame, targets: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`at_or_below` for targets given as a (system, code, label) frame.

    The returned count is an upper bound of the rows (targets plus found).
    """
    targets, n_targets = counted_checkpoint(targets.select("system", "code", "label"))
    reached, n = _reach(_as_start(targets), edges, upward=False)
    return _with_targets(targets, reached), n + n_targets


def _concept_frame(edges: DataFrame, concepts: list[Concept]) -> DataFrame:
    return edges.sparkSession.createDataFrame(
        [(c.system, c.code, c.label) for c in concepts], "system string, code string, label string"
    )


def _as_start(targets: DataFrame) -> DataFrame:
    return targets.select("system", F.col("label").alias("origin"), "code")


def _with_targets(targets: DataFrame, reached: DataFrame) -> DataFrame:
    found = reached.select("system", "code", F.col("origin").alias("label"))
    return targets.select("system", "code", "label").unionByName(found).distinct()


def levels_from_roots(edges: DataFrame) -> DataFrame:
    """Least number of edges from each code up to a code without parent.

    Returns (system, code, depth) for codes that reach a root; codes whose
    every upward path ends in a cycle are absent.  Breadth-first from the
    roots, one checkpointed Spark job per level.
    """
    e = edges_of(edges)
    concepts = concepts_of(edges)
    children = small_side(e.select(F.col("system").alias("_s"), F.col("parent").alias("_p"), F.col("child").alias("_c")))
    roots = concepts.join(e.select("system", F.col("child").alias("code")), ["system", "code"], "left_anti")
    level, n = counted_checkpoint(roots.withColumn("depth", F.lit(0)))
    parts = [level]
    total = n
    depth = 0
    while n:
        depth += 1
        step = (
            level.join(children, (level.system == children._s) & (level.code == children._p))
            .select("system", F.col("_c").alias("code"))
            .distinct()
            .join(small_side(_union_all(parts).select("system", "code"), total), ["system", "code"], "left_anti")
            .withColumn("depth", F.lit(depth))
        )
        level, n = counted_checkpoint(step)
        if n:
            parts.append(level)
            total += n
    return _union_all(parts)


def value_set(members: DataFrame, url: str, label: str | None = None) -> DataFrame:
    """Distinct (system, code, label) members of one value set."""
    return (
        members.where(F.col("url") == F.lit(url))
        .select("system", "code")
        .distinct()
        .withColumn("label", F.lit(label or url))
    )


def expand_value_sets(members: DataFrame) -> DataFrame:
    """One row per distinct (url, system, code) with one of its displays."""
    return members.groupBy("url", "system", "code").agg(F.min("display").alias("display"))


def matching_codings(
    df: DataFrame,
    codings: Column,
    matches: DataFrame,
    keep: list[str],
    match_rows: int | None = None,
) -> DataFrame:
    """Rows of ``df`` per coding that matches a (system, code, label) row.

    Explodes the coding array, joins it with ``matches`` (broadcast when its
    size is checked small) and returns the ``keep`` columns plus ``label``.
    A resource with several matching codings yields several rows; callers
    aggregate.  NULL or empty coding arrays yield no rows.
    """
    # explode_outer keeps Spark from inferring a not-null filter on the whole
    # coding array, which would stop the scan from reading only the fields used.
    exploded = df.select(*keep, F.explode_outer(codings).alias("_c")).select(
        *keep, F.col("_c.system").alias("_sys"), F.col("_c.code").alias("_code")
    ).where(F.col("_sys").isNotNull() & F.col("_code").isNotNull())
    m = small_side(
        matches.select(F.col("system").alias("_msys"), F.col("code").alias("_mcode"), "label"), match_rows
    )
    return exploded.join(m, (exploded._sys == m._msys) & (exploded._code == m._mcode)).select(*keep, "label")


# Up to this many codes are held as a set by every task and tested within the row.
ROW_TEST_CODES = 10_000


def flag_coded(df: DataFrame, codings: str, matches: DataFrame, flag: str, key: str = "id", most_in_row: int = ROW_TEST_CODES) -> DataFrame:
    """Replace the coding column by ``flag``: whether some coding is one of the (system, code) ``matches``.

    A checked small set of codes is tested within the row, so nothing is
    shuffled.  For more codes, the keys of matching rows are found by a join.
    """
    codes = matches.select("system", "code").where("system is not null and code is not null").distinct()
    few = codes.limit(most_in_row + 1).collect()
    if len(few) <= most_in_row:
        by_system: dict[str, list[str]] = {}
        for row in few:
            by_system.setdefault(row.system, []).append(row.code)

        def is_match(c: Column) -> Column:
            found = F.lit(False)
            for system, own in by_system.items():
                found = found | ((c.system == system) & c.code.isin(own))
            return found

        return df.withColumn(flag, F.coalesce(F.exists(codings, is_match), F.lit(False))).drop(codings)
    hits = matching_codings(df, F.col(codings), codes.withColumn("label", F.lit(flag)), [key]).select(F.col(key).alias("_key")).distinct()
    return df.join(hits, df[key] == hits._key, "left").withColumn(flag, F.col("_key").isNotNull()).drop("_key", codings)
