"""FHIR Bundles: one JSON document holding entries of mixed resource types.

A Bundle is parsed once, each entry into a VARIANT, which keeps every digit of
its numbers (a 23-digit decimal survives) and needs no schema.  Entries are
exploded and read as whole typed resources or field by field.  Links inside a
Bundle may use ``urn:uuid:`` references matching an entry's ``fullUrl``;
those pointing at a Patient entry are rewritten to ``Patient/<id>`` within
the row, so decoding is stateless and works the same on batch and stream
frames.  Documents that do not parse, or have no ``entry``, yield no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carespark.functions.documents import is_one_value, one_object, with_parsed
from carespark.schemas import resource_schema


def _get(v: Column, path: str, dtype: str = "string") -> Column:
    return F.try_variant_get(v, path, dtype)


def bundle_entries(docs: DataFrame, value: str = "value", keep: list[str] | None = None, outer: bool = False) -> DataFrame:
    """One row per entry: ``keep`` columns, ``entry`` (its place), ``resource_type``, ``resource``, ``patient_links``.

    With ``outer``, documents without entries give one row with NULLs, and
    ``readable`` tells whether the document is one JSON object.

    ``patient_links`` is the document's (fullUrl, 'Patient/<id>') pairs,
    used to resolve references of the entry.
    """
    keep = keep if keep is not None else [c for c in docs.columns if c != value]
    parsed = with_parsed(docs.select(*keep, value), one_object(F.col(value), "entry array<variant>"), "_doc")
    links = F.filter(
        F.transform(
            F.col("_doc.entry"),
            lambda e: F.named_struct(
                F.lit("fullUrl"), _get(e, "$.fullUrl"),
                F.lit("rt"), _get(e, "$.resource.resourceType"),
                F.lit("target"), F.concat(F.lit("Patient/"), _get(e, "$.resource.id")),
            ),
        ),
        lambda x: (x.rt == F.lit("Patient")) & x.fullUrl.isNotNull() & x.target.isNotNull(),
    )
    # Found once a document, before its entries become rows.
    state = [F.col("_doc").isNotNull().alias("readable")] if outer else []
    linked = parsed.select(*keep, *state, F.col("_doc.entry").alias("_entries"), links.alias("patient_links"))
    keep = [*keep, "readable"] if outer else keep
    explode = F.posexplode_outer if outer else F.posexplode
    exploded = linked.select(*keep, explode("_entries").alias("entry", "_e"), "patient_links")
    return exploded.select(
        *keep,
        "entry",
        _get(F.col("_e"), "$.resource.resourceType").alias("resource_type"),
        _get(F.col("_e"), "$.resource", "variant").alias("resource"),
        "patient_links",
    )


def resolve(reference: Column, links: Column) -> Column:
    """``Patient/<id>`` when the reference is a Patient entry's fullUrl, else unchanged."""
    hit = F.get(F.filter(links, lambda x: x.fullUrl == reference), 0).getField("target")
    return F.coalesce(hit, reference)


def parseable(docs: DataFrame, value: str = "value") -> Column:
    """True when the document is exactly one JSON value."""
    return is_one_value(F.col(value))


def typed_resource(resource_type: str) -> Column:
    """The whole resource of an entry in the fixed schema of its type, with its patient link resolved.

    NULL unless the entry has that type and a non-empty string id.
    """
    r = F.col("resource")
    has_id = (F.schema_of_variant(_get(r, "$.id", "variant")) == "STRING") & (_get(r, "$.id") != "")
    typed = _get(r, "$", resource_schema(resource_type).simpleString())
    link = {"Condition": "subject", "Observation": "subject", "Immunization": "patient", "QuestionnaireResponse": "subject"}.get(resource_type)
    if link:
        reference = resolve(typed.getField(link).getField("reference"), F.col("patient_links"))
        typed = typed.withField(link, F.when(typed.getField(link).isNotNull(), F.struct(reference.alias("reference"))))
    return F.when((F.col("resource_type") == resource_type) & has_id, typed)


def conditions(entries: DataFrame, keep: list[str]) -> DataFrame:
    """Condition entries: id, subject (resolved), first coding's system and code."""
    r = F.col("resource")
    return entries.where(F.col("resource_type") == "Condition").select(
        *keep,
        _get(r, "$.id").alias("id"),
        resolve(_get(r, "$.subject.reference"), F.col("patient_links")).alias("subject"),
        _get(r, "$.code.coding[0].system").alias("code_system"),
        _get(r, "$.code.coding[0].code").alias("code"),
    )


def observations(entries: DataFrame, keep: list[str]) -> DataFrame:
    """Observation entries with exact quantity values and their codings."""
    r = F.col("resource")
    return entries.where(F.col("resource_type") == "Observation").select(
        *keep,
        _get(r, "$.id").alias("id"),
        resolve(_get(r, "$.subject.reference"), F.col("patient_links")).alias("subject"),
        _get(r, "$.valueQuantity.value", "decimal(32,6)").alias("value"),
        _get(r, "$.valueQuantity.code").alias("unit"),
        _get(r, "$.code.coding", "array<struct<system:string,code:string>>").alias("coding"),
    )


def immunizations(entries: DataFrame, keep: list[str]) -> DataFrame:
    r = F.col("resource")
    return entries.where(F.col("resource_type") == "Immunization").select(
        *keep,
        _get(r, "$.id").alias("id"),
        resolve(_get(r, "$.patient.reference"), F.col("patient_links")).alias("subject"),
        _get(r, "$.vaccineCode.coding", "array<struct<system:string,code:string>>").alias("coding"),
    )


def patients(entries: DataFrame, keep: list[str]) -> DataFrame:
    """Patient entries: id, gender and birthDate as written, lastUpdated, first address fields."""
    r = F.col("resource")
    addresses = _get(r, "$.address", "array<struct<postalCode:string,country:string>>")
    return entries.where(F.col("resource_type") == "Patient").select(
        *keep,
        _get(r, "$.id").alias("id"),
        _get(r, "$.gender").alias("gender"),
        _get(r, "$.birthDate").alias("birthDate"),
        _get(r, "$.meta.lastUpdated").alias("last_updated"),
        addresses.alias("address"),
    )
