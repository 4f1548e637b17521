"""Fixed Spark schemas of the FHIR resource types this package reads.

Schemas are stated, never inferred from data, so that every file of a type
decodes to the same columns.  Numbers are decimals (no float round trip) and
dates stay strings, since FHIR dates may be partial (``1985``).
"""

from __future__ import annotations

from pyspark.sql.types import DataType, StructType

META = "struct<versionId:string,lastUpdated:string>"
CODING = "struct<id:string,system:string,version:string,code:string,display:string,userSelected:boolean>"
CONCEPT = f"struct<coding:array<{CODING}>,text:string>"
REFERENCE = "struct<reference:string>"
QUANTITY = "struct<value:decimal(32,6),unit:string,system:string,code:string>"
PLACE = "struct<city:string,postalCode:string,country:string>"
SUB_EXTENSION = f"struct<url:string,valueString:string,valueDecimal:decimal(32,6),valueAddress:{PLACE}>"
EXTENSION = (
    f"struct<url:string,valueString:string,valueDecimal:decimal(32,6),valueAddress:{PLACE},"
    f"extension:array<{SUB_EXTENSION}>>"
)
ADDRESS = (
    f"struct<use:string,line:array<string>,city:string,postalCode:string,country:string,"
    f"extension:array<{EXTENSION}>>"
)
HUMAN_NAME = "struct<use:string,family:string,given:array<string>>"
ANSWER = "struct<valueString:string,valueBoolean:boolean,valueDecimal:decimal(32,6)>"

# Questionnaire items nest recursively; stored tables keep levels 0 to 6.
QUESTIONNAIRE_LEVELS = 7
# QuestionnaireResponse items are stored three levels deep.
RESPONSE_LEVELS = 3


def item_type(levels: int, leaf_fields: str) -> str:
    """``array<struct<...>>`` of recursive items, ``levels`` deep (level 0 first)."""
    inner = f"array<struct<{leaf_fields}>>"
    for _ in range(levels - 1):
        inner = f"array<struct<{leaf_fields},item:{inner}>>"
    return inner


def questionnaire_item_type(levels: int = QUESTIONNAIRE_LEVELS) -> str:
    return item_type(levels, "linkId:string,text:string,type:string")


def response_item_type(levels: int = RESPONSE_LEVELS) -> str:
    return item_type(levels, f"linkId:string,text:string,answer:array<{ANSWER}>")


RESOURCE_DDL = {
    "Patient": (
        f"id string, meta {META}, active boolean, name array<{HUMAN_NAME}>, gender string, "
        f"birthDate string, deceasedDateTime string, address array<{ADDRESS}>, extension array<{EXTENSION}>"
    ),
    "Condition": (
        f"id string, meta {META}, clinicalStatus string, subject {REFERENCE}, code {CONCEPT}, onsetDateTime string"
    ),
    "Observation": (
        f"id string, meta {META}, status string, subject {REFERENCE}, code {CONCEPT}, "
        f"valueQuantity {QUANTITY}, effectiveDateTime string"
    ),
    "Immunization": (
        f"id string, meta {META}, status string, patient {REFERENCE}, vaccineCode {CONCEPT}, occurrenceDateTime string"
    ),
    "Questionnaire": (
        f"id string, meta {META}, url string, status string, title string, item {questionnaire_item_type()}"
    ),
    "QuestionnaireResponse": (
        f"id string, meta {META}, questionnaire string, status string, subject {REFERENCE}, "
        f"authored string, item {response_item_type()}"
    ),
}

# Resource type -> name of its typed table.
RESOURCE_TABLES = {
    "Patient": "patients",
    "Condition": "conditions",
    "Observation": "observations",
    "Immunization": "immunizations",
    "Questionnaire": "questionnaires",
    "QuestionnaireResponse": "responses",
}


def resource_schema(resource_type: str, max_nesting_level: int | None = None) -> StructType:
    """The fixed schema of one resource type.

    ``max_nesting_level`` keeps recursive items down to that level (0 is the
    top item list); deeper items are not decoded.
    """
    try:
        ddl = RESOURCE_DDL[resource_type]
    except KeyError:
        raise ValueError(f"unsupported resource type: {resource_type}") from None
    if max_nesting_level is not None:
        levels = max_nesting_level + 1
        if resource_type == "Questionnaire":
            ddl = ddl.replace(questionnaire_item_type(), questionnaire_item_type(levels))
        elif resource_type == "QuestionnaireResponse":
            ddl = ddl.replace(response_item_type(), response_item_type(levels))
    return StructType.fromDDL(ddl)


def data_type(ddl: str) -> DataType:
    """Parse a nested type such as ``struct<...>`` (fromDDL wants fields)."""
    return StructType.fromDDL(f"x {ddl}")["x"].dataType


# Narrow read schemas: the fields the analyses use.  Reading a Parquet table
# with one of these reads only those nested leaves (e.g. the system and code
# of each coding), whatever the shape of the expressions above the scan.
CODING_KEYS = "struct<coding:array<struct<system:string,code:string>>,text:string>"
CONDITION_READ = f"id string, subject {REFERENCE}, code {CODING_KEYS}, onsetDateTime string"
OBSERVATION_READ = (
    f"id string, subject {REFERENCE}, code {CODING_KEYS}, "
    "valueQuantity struct<value:decimal(32,6),unit:string,code:string>, effectiveDateTime string"
)
IMMUNIZATION_READ = f"id string, patient {REFERENCE}, vaccineCode {CODING_KEYS}"

# Narrowest reads for per-patient flags: links, coding keys and quantities only.
CODING_KEYS_ONLY = "struct<coding:array<struct<system:string,code:string>>>"
CONDITION_FLAGS_READ = f"subject {REFERENCE}, code {CODING_KEYS_ONLY}"
OBSERVATION_FLAGS_READ = f"subject {REFERENCE}, code {CODING_KEYS_ONLY}, valueQuantity struct<value:decimal(32,6),code:string>"
IMMUNIZATION_FLAGS_READ = f"patient {REFERENCE}, vaccineCode {CODING_KEYS_ONLY}"
PATIENT_VIEW_READ = "id string, gender string, birthDate string, address array<struct<postalCode:string,country:string>>"
