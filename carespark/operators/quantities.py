"""Unit-aware quantities through a unit-factor table.

``unit_factors`` rows say that a value in ``code`` times ``factor`` is the
value in ``canonical_code`` (``kg/m2`` -> ``g/m2`` x 1000).  Units are looked up
by the UCUM ``code`` of a quantity, never by its display ``unit``; case
matters.  Quantities in unknown units get no canonical value.

Arithmetic stays exact: the value is narrowed to ``decimal(18,6)`` (values of
1e12 or more have no canonical value) so that multiplying by a
``decimal(19,9)`` factor gives an exact ``decimal(38,15)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carespark.operators.joins import small_side

# Magnitude from which a value is treated as an extreme with no canonical form.
MAGNITUDE_LIMIT = 10**12

CANONICAL_TYPE = "decimal(38,15)"


def in_range(value: Column) -> Column:
    return F.abs(value) < F.lit(MAGNITUDE_LIMIT)


def canonicalize(df: DataFrame, quantity: str, unit_factors: DataFrame, prefix: str = "canonical") -> DataFrame:
    """Add ``<prefix>_code`` and ``<prefix>_value`` for the quantity column.

    ``quantity`` names a struct with ``value`` and ``code``.  The unit table
    is a fixed lookup and is broadcast after a size check.
    """
    units = small_side(
        unit_factors.select(
            F.col("code").alias("_unit_code"),
            F.col("canonical_code").alias("_unit_canonical"),
            F.col("factor").cast("decimal(19,9)").alias("_unit_factor"),
        )
    )
    q = F.col(quantity)
    joined = df.join(units, q.getField("code") == units._unit_code, "left")
    value = q.getField("value")
    ok = F.col("_unit_factor").isNotNull() & value.isNotNull() & in_range(value)
    narrow = value.try_cast("decimal(18,6)")
    return joined.withColumns(
        {
            f"{prefix}_code": F.when(ok, F.col("_unit_canonical")),
            f"{prefix}_value": F.when(ok, (narrow * F.col("_unit_factor")).cast(CANONICAL_TYPE)),
        }
    ).drop("_unit_code", "_unit_canonical", "_unit_factor")


def exceeds(canonical_code: Column, canonical_value: Column, unit: str, threshold) -> Column:
    """Canonical comparison with a quantity literal already in canonical units.

    NULL when the unit is unknown or of another dimension; callers coalesce.
    """
    return F.when(canonical_code == F.lit(unit), canonical_value > F.lit(threshold))


# Values are cut at this power of ten, so that both parts times a factor fit a decimal.
_PART = 10**9


def compared_exactly(value: Column, factor: Column, bound: Column) -> Column:
    """Sign (-1, 0 or 1) of ``value * factor - bound``, exact for values of any size.

    ``value`` is a ``decimal(32,6)``; ``factor`` and ``bound`` are
    ``decimal(19,9)``.  The whole product can have more digits than a decimal
    holds, so the value is cut in two.  Where the upper part's product is too
    large for the bound and the lower part to matter, its sign decides.
    """
    upper = F.floor(value / F.lit(_PART)).cast("decimal(18,0)")
    lower = (value - upper * F.lit(_PART).cast("decimal(10,0)")).cast("decimal(15,6)")
    high, low = upper * factor, lower * factor
    near = high.try_cast("decimal(20,9)")
    rest = near * F.lit(_PART).cast("decimal(10,0)") + (low - bound)
    return F.sign(F.when(near.isNull(), high.cast("double")).otherwise(rest.cast("double"))).cast("int")
