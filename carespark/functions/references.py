"""Reference strings and the join key between a child and its Patient.

A child points at its patient through a reference string.  Exports spell it
as ``Patient/<id>``, as an absolute URL ending in ``/Patient/<id>``, and
either form may carry a version suffix ``/_history/<n>``.  The patient key of
a reference is the ``<id>`` part; references of any other shape have none.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches 'Patient/<id>' or '<anything>/Patient/<id>', optionally followed by
# '/_history/<version>'; group 1 is the patient id.
PATIENT_REFERENCE_PATTERN = r"^(?:.*/)?Patient/([^/]+)(?:/_history/[^/]+)?$"


def patient_key(reference: Column) -> Column:
    """Patient id named by a reference string, NULL when it names none."""
    return F.nullif(F.regexp_extract(F.trim(reference), PATIENT_REFERENCE_PATTERN, 1), F.lit(""))


def versioned_id(resource_type: Column | str, resource_id: Column) -> Column:
    """The ``Type/id`` key that references of children are compared with."""
    rtype = F.lit(resource_type) if isinstance(resource_type, str) else resource_type
    return F.concat(rtype, F.lit("/"), resource_id)


def register_patient_key(spark, name: str = "patient_key") -> None:
    """SQL function ``patient_key(reference)``: the patient id a reference names."""
    pattern = PATIENT_REFERENCE_PATTERN.replace("\\", "\\\\")
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(reference STRING) RETURNS STRING "
        f"RETURN nullif(regexp_extract(trim(reference), '{pattern}', 1), '')"
    )
