"""Reports over all columns of the wide data do no more work than they need."""

from __future__ import annotations

from rescon.plans import raw
from tests.conftest import tables


def plan_of(df) -> list[str]:
    return df._jdf.queryExecution().executedPlan().toString().splitlines()


def test_type_audit_counts_values_without_sorting_them(spark):
    plan = plan_of(raw.column_type_audit(spark, tables("sf0.001")))
    fields = next(k for k, line in enumerate(plan) if "Generate posexplode" in line)
    above = [line for line in plan[:fields] if "Aggregate" in line or "Sort" in line]
    assert "HashAggregate" in above[-1]


def test_drift_parses_lines_once(spark):
    plan = plan_of(raw.feature_drift(spark, tables("sf0.001")))
    # What is left to scan is the list of deliveries, without the text.
    scans = [line for line in plan if "FileScan parquet" in line or "Scan parquet" in line]
    assert len(scans) == 1 and "line_no" not in scans[0]
