"""Access to the typed resource tables and lookup tables of a data folder.

A data folder holds one Parquet table per name (``patients.parquet``,
``concept_edges.parquet``, ...).  Reads are lazy; Catalyst prunes columns and
pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carespark.schemas import CONDITION_READ, IMMUNIZATION_READ, OBSERVATION_READ, RESOURCE_TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, schema: str | None = None) -> DataFrame:
    """Lazily scan one table of a data folder.

    ``schema`` (DDL) narrows the read to the named, possibly nested, fields.
    """
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(table_path(data_dir, name))


def read_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conditions with only id, subject and the (system, code) of codings."""
    return read_table(spark, data_dir, "conditions", CONDITION_READ)


def read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations with id, subject, coding keys, quantity and effective time."""
    return read_table(spark, data_dir, "observations", OBSERVATION_READ)


def read_immunizations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Immunizations with id, patient and the (system, code) of vaccine codings."""
    return read_table(spark, data_dir, "immunizations", IMMUNIZATION_READ)


def resource_table(spark: SparkSession, data_dir: str, resource_type: str) -> DataFrame:
    """The typed table of one resource type (``Patient`` -> ``patients``)."""
    return read_table(spark, data_dir, RESOURCE_TABLES[resource_type])


class DataSource:
    """Map from resource type to its lazy frame, bound to one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def read(self, resource_type: str) -> DataFrame:
        return resource_table(self.spark, self.data_dir, resource_type)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def resource_types(self) -> list[str]:
        return list(RESOURCE_TABLES)


def catalog_source(spark: SparkSession, schema: str) -> dict[str, DataFrame]:
    """Open the resource tables saved in a catalog schema, keyed by type."""
    present = {t.name.lower() for t in spark.catalog.listTables(schema)}
    return {
        rtype: spark.table(f"{schema}.{name}")
        for rtype, name in RESOURCE_TABLES.items()
        if name.lower() in present
    }
