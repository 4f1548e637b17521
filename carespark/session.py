"""Session-level helpers: shared scratch locations and lineage cuts.

Jobs that write intermediate or landing data never use a machine-local
temporary folder.  They write below the shared folder the cluster names in
``spark.checkpoint.dir``; only when a session has none (a bare local
session) do they fall back to the session's warehouse folder, which is where
its tables live anyway.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """Root of the shared scratch area for this session."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir") + "/_carespark"
    return base.rstrip("/")


def run_id() -> str:
    """Sortable unique id for one run of a job."""
    return time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + "-" + uuid.uuid4().hex[:12]


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared scratch area."""
    return f"{shared_root(spark)}/carespark/{purpose}/{run_id()}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable, keeping any folder already set."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(fresh_dir(spark, "checkpoints"))


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared scratch area and read it back.

    For results that several later steps read column by column.
    """
    folder = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` reliably in the shared checkpoint folder.

    Used by iterative jobs (closure, descendant search) so that the plan does
    not grow with the number of rounds and a lost executor does not replay
    every earlier round.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
