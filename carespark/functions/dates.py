"""FHIR dates, which may be partial and carry any offset."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def calendar_day(text: Column) -> Column:
    """The day a date or time names as written, whatever its offset; NULL unless its first ten characters are one."""
    day = F.substring(text, 1, 10)
    return F.when(day.rlike(r"^\d{4}-\d{2}-\d{2}$"), day.try_cast("date"))
