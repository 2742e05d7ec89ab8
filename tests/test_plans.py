"""Plan shape of every job: no Python UDF, no Cartesian product, and scans that
read only the columns they need."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from taxaflow import jobs, sql
from tests.conftest import data_dir

PLAN_JOBS = [n for n in sql.names() if not n.startswith(("export_", "convert_"))]


def plan_text(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="formatted")
    return buffer.getvalue()


@pytest.mark.parametrize("name", PLAN_JOBS)
def test_no_python_and_no_cartesian(spark, name):
    df = getattr(jobs, name)(spark, os.path.join(data_dir(), "sf0.001"))
    text = plan_text(df)
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in text, f"{name} plans {bad}"


def test_scan_prunes_columns(spark):
    df = jobs.flag_provisional(spark, os.path.join(data_dir(), "sf0.001"))
    text = plan_text(df)
    assert "ReadSchema: struct<tsn:bigint,uncertain_prnt_ind:string>" in text


def test_references_are_checked_in_one_join(spark):
    """With a join per field, one task could hold the rows of all fields at once."""
    text = plan_text(jobs.checklist_reference_integrity(spark, os.path.join(data_dir(), "sf0.001")))
    assert text.count("Join type: LeftAnti") == 1
