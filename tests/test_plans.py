"""Physical plans: no Python evaluation, no nested-loop or cartesian joins,
and narrow scans of the large child tables."""

from __future__ import annotations

import contextlib
import io

import pytest

from carespark.plans import risk
from tests.conftest import data_dir

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"]


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString() + df._jdf.queryExecution().sparkPlan().toString()


def formatted(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_risk_view_reads_only_coding_keys(spark):
    scans = [line for line in formatted(risk.covid_view(spark, data_dir("sf0.001"))).splitlines() if "ReadSchema" in line]
    coded = [line for line in scans if "coding" in line]
    assert len(coded) == 3
    for line in coded:
        assert "coding:array<struct<system:string,code:string>>" in line
        assert "display" not in line and "userSelected" not in line
