"""Complete patient records as Bundle documents that other systems can load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carespark.functions.references import patient_key
from carespark.operators.joins import small_side
from carespark.operators.ordering import numbered_within
from carespark.schemas import RESOURCE_TABLES
from carespark.session import staged
from carespark.sources.tables import read_table

# Resource types of a record after its Patient, in their order, with the field that names the patient.
LINKED_TYPES = {"Condition": "subject", "Immunization": "patient", "Observation": "subject", "QuestionnaireResponse": "subject"}
PAGE_SIZE = 1000


def _documents(rows: DataFrame, resource_type: str, patient) -> DataFrame:
    resource = F.to_json(F.struct(F.lit(resource_type).alias("resourceType"), *[F.col(f"`{c}`") for c in rows.columns]))
    place = 0 if resource_type == "Patient" else 1 + list(LINKED_TYPES).index(resource_type)
    return rows.select(patient.alias("patient_id"), F.lit(place).alias("place"), "id", resource.alias("resource"))


def record_bundles(patients: DataFrame, linked: dict[str, DataFrame], page_size: int = PAGE_SIZE) -> DataFrame:
    """The record of each patient in pages of at most ``page_size`` resources.

    The Patient comes first, then the resources that name it, by type and id.
    Fields that are NULL are left out, and decimals keep all their digits.  A
    record that fits one page is put in order there, so its resources move
    once.  Longer ones are numbered first; no task holds more of such a patient
    than its share of rows and single pages.
    """
    children = None
    for rtype, link in LINKED_TYPES.items():
        rows = _documents(linked[rtype], rtype, patient_key(F.col(f"{link}.reference")))
        children = rows if children is None else children.unionByName(rows)
    record = _documents(patients, "Patient", F.col("id")).unionByName(children.where(F.col("patient_id").isNotNull()))
    sizes = record.groupBy("patient_id").agg(F.count("*").alias("resources"), F.bool_or(F.col("place") == 0).alias("known"))
    others = staged(sizes.where(~F.col("known") | (F.col("resources") > page_size)), "record-sizes")
    long = small_side(others.where("known").select("patient_id"))
    single = record.join(small_side(others.select("patient_id")), "patient_id", "left_anti").withColumn("page", F.lit(1)).repartition("patient_id")
    numbered = numbered_within(record.join(long, "patient_id", "left_semi"), ["patient_id"], ["place", "id"])
    several = numbered.withColumn("page", (F.floor((F.col("number") - 1) / page_size) + 1).cast("int"))
    return _bundles(single, ["place", "id"]).unionByName(_bundles(several, ["number"]))


def _bundles(pages: DataFrame, order: list[str]) -> DataFrame:
    """One Bundle document for each page of a patient."""
    entries = F.sort_array(F.collect_list(F.struct(*order, "resource")))
    entry = F.array_join(F.transform("entries", lambda e: F.concat(F.lit('{"resource":'), e["resource"], F.lit("}"))), ",")
    return pages.groupBy("patient_id", "page").agg(entries.alias("entries")).select(
        "patient_id", "page", F.size("entries").alias("resources"),
        F.concat(F.lit('{"resourceType":"Bundle","type":"collection","entry":['), entry, F.lit("]}")).alias("value"),
    )


def patient_record_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every patient's complete record as Bundle documents of up to 1,000 resources."""
    linked = {t: read_table(spark, data_dir, RESOURCE_TABLES[t]) for t in LINKED_TYPES}
    return record_bundles(read_table(spark, data_dir, "patients"), linked)
