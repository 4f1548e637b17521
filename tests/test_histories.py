"""Histories of patients with very many records, late versions, and comparisons of very large values."""

from __future__ import annotations

import datetime
import json
from decimal import Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from carespark.operators.quantities import compared_exactly
from carespark.sources.ndjson import decode


def test_products_of_any_size_compare_exactly(spark):
    digits = st.decimals(-10**26 + 1, 10**26 - 1, places=6, allow_nan=False), st.decimals(0, 10**10 - 1, places=9), st.decimals(-10**10 + 1, 10**10 - 1, places=9)
    rows = [(Decimal("12.5"), Decimal("1000"), Decimal("12500")), (Decimal("99999999999999999999999999.999999"), Decimal("0.000000001"), Decimal("9999999999")),
            (Decimal("999999999.999999"), Decimal("1"), Decimal("999999999.999999")), (Decimal("-5e20"), Decimal("0"), Decimal("0"))]

    @settings(max_examples=300, deadline=None, database=None)
    @given(*digits)
    def add(value, factor, bound):
        rows.append((value, factor, bound))

    add()
    frame = spark.createDataFrame(rows, "v decimal(32,6), f decimal(19,9), b decimal(19,9)")
    for r in frame.withColumn("sign", compared_exactly(F.col("v"), F.col("f"), F.col("b"))).collect():
        exact = Fraction(r.v) * Fraction(r.f) - Fraction(r.b)
        assert r.sign == (exact > 0) - (exact < 0), r
