"""Catalog tables written as immutable versions.

A table is replaced by writing the new content to a fresh version folder and
then pointing the catalog table at it (``ALTER TABLE ... SET LOCATION``), so
readers see either the old or the new content, never a half-written one, and
a table may be rebuilt from itself.  Earlier versions are left in place for
rollback; nothing is deleted.  One writer per table at a time is enforced
with lock files in the location of the table's schema, which all jobs share
whatever folder they write to.
"""

from __future__ import annotations

import threading
import time
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from carespark.session import run_id


def ensure_schema(spark: SparkSession, schema: str, root: str) -> None:
    """Create a catalog schema (namespace) if absent, located under ``root``."""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{schema}` LOCATION '{root.rstrip('/')}/{schema}.db'")


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def table_location(spark: SparkSession, name: str) -> str:
    """The folder that holds the current version of a table."""
    return spark.sql(f"DESCRIBE FORMATTED {name}").where("col_name = 'Location'").first()["data_type"]


# A writer renews its lock this often, and loses it after so many seconds without renewal.
RENEWED_EVERY, EXPIRES_AFTER = 60, 900


@contextmanager
def writer_lock(spark: SparkSession, table: str):
    """Hold the exclusive lock of ``table`` (schema.table, schema present) while writing.

    Locks are numbered.  A writer that was killed leaves its lock behind; once
    that has expired, the next writer creates the lock after it.
    """
    schema, name = table.split(".")
    folder = f"{spark.catalog.getDatabase(schema).locationUri.rstrip('/')}/_locks/{name}"
    path_of = spark._jvm.org.apache.hadoop.fs.Path
    fs = path_of(folder).getFileSystem(spark._jsc.hadoopConfiguration())
    fs.mkdirs(path_of(folder))
    present = [(int(f.getPath().getName()), f.getModificationTime()) for f in fs.listStatus(path_of(folder)) if f.getPath().getName().isdigit()]
    if any(changed / 1000 > time.time() - EXPIRES_AFTER for _, changed in present):
        raise RuntimeError(f"another writer holds {table}")
    own = path_of(f"{folder}/{max((n for n, _ in present), default=0) + 1}")
    try:
        fs.create(own, False).close()
    except Exception as err:
        raise RuntimeError(f"another writer holds {table}") from err
    done = threading.Event()

    def renew() -> None:
        while not done.wait(RENEWED_EVERY):
            fs.create(own, True).close()

    renewal = threading.Thread(target=renew, daemon=True)
    renewal.start()
    try:
        yield
    finally:
        done.set()
        renewal.join()
        fs.delete(own, False)


def table_folder(name: str, root: str) -> str:
    """Folder below ``root`` with the versions of table ``name`` (schema.table)."""
    return f"{root.rstrip('/')}/{name.replace('.', '/')}"


def replace_table(df: DataFrame, name: str, root: str) -> str:
    """Write ``df`` as a new version of table ``name`` (schema.table) and switch to it.

    Creates the table when absent.  Returns the version folder.
    """
    with writer_lock(df.sparkSession, name):
        return write_version(df, name, root)


def write_version(df: DataFrame, name: str, root: str) -> str:
    """As :func:`replace_table`, for a caller that holds the writer lock since it read the table."""
    spark = df.sparkSession
    version = f"{table_folder(name, root)}/v-{run_id()}"
    df.write.mode("errorifexists").parquet(version)
    if table_exists(spark, name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{version}'")
        spark.catalog.refreshTable(name)
    else:
        spark.catalog.createTable(name, path=version, source="parquet")
    return version
