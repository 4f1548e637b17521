"""Join helpers that broadcast a side only after checking its size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A lookup side is broadcast only when it has at most this many rows; larger
# sides go through an ordinary shuffle join.  Lookup rows here are a few short
# strings, so the limit keeps a broadcast well below 100 MB.
BROADCAST_ROW_LIMIT = 500_000


# Checked row counts of file-based frames, per plan and input file state.
_CHECKED: dict[tuple, int] = {}


def file_state(df: DataFrame) -> tuple | None:
    """Plan hash plus (path, length, modification time) of every input file.

    None when the frame reads no files (in-memory or checkpointed data), or
    when the session has no JVM gateway (Spark Connect); nothing is then kept.
    """
    files = df.inputFiles()
    if not files:
        return None
    spark = df.sparkSession
    jvm = getattr(spark, "_jvm", None)
    if jvm is None:
        return None
    conf = spark._jsc.hadoopConfiguration()
    state = []
    for f in sorted(files):
        path = jvm.org.apache.hadoop.fs.Path(f)
        st = path.getFileSystem(conf).getFileStatus(path)
        state.append((f, st.getLen(), st.getModificationTime()))
    return (df.semanticHash(), tuple(state))


def checked_rows(df: DataFrame, limit: int) -> int:
    """Rows of ``df``, counted up to ``limit + 1``; kept while its files are unchanged."""
    state = file_state(df)
    key = (df.sparkSession.sparkContext.applicationId, limit, state)
    if state is not None and key in _CHECKED:
        return _CHECKED[key]
    rows = df.limit(limit + 1).count()
    if state is not None:
        _CHECKED[key] = rows
    return rows


def small_side(df: DataFrame, rows: int | None = None, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast when it holds at most ``limit`` rows.

    ``rows`` may pass an already known count; otherwise the rows are counted
    (at most ``limit + 1`` of them are read).
    """
    if rows is None:
        rows = checked_rows(df, limit)
    return F.broadcast(df) if rows <= limit else df


# A key on more rows than this is spread over several tasks.
HOT_KEY_ROWS = 1_000_000
SPREAD = 64


def spread_left_join(many: DataFrame, one: DataFrame, key: str, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Left join of many rows with at most one row per ``key``, safe against hot and NULL keys.

    Keys are counted first, within each task before the shuffle.  Rows with a
    hot key, or with none, are dealt to ``SPREAD`` groups; the one row of a
    hot key goes to each of them.
    """
    hot = small_side(many.where(F.col(key).isNotNull()).groupBy(key).count().where(F.col("count") > hot_rows).select(key, F.lit(SPREAD).alias("_groups")))
    left = many.join(hot, key, "left").withColumn("_group", F.when(F.col(key).isNull() | F.col("_groups").isNotNull(), F.floor(F.rand(7) * SPREAD).cast("int")).otherwise(0))
    right = one.join(hot, key, "left").withColumn("_group", F.explode(F.sequence(F.lit(0), F.coalesce("_groups", F.lit(1)) - 1)))
    return left.drop("_groups").join(right.drop("_groups"), [key, "_group"], "left").drop("_group")
