"""Physical plans of the read-only jobs: built-in expressions only, pushdown and pruning."""

from __future__ import annotations

import pytest

from feedforge import runs
from tests.conftest import scale_dir

READ_ONLY = [
    "parse_timestamp", "derive_event_date", "cast_int", "cast_amount", "trim_labels",
    "normalize_status", "standardize_and_cast", "project_silver", "dedup_latest", "to_silver",
    "silver_with_expectations", "dedup_discards", "flag_missing_key", "flag_negative_amount",
    "error_reason", "quarantine_rows", "valid_rows", "expect_or_drop", "expectation_metrics",
    "error_report", "quarantine_reason_counts", "gate_accounting", "rejects_by_file",
    "revenue_by_category", "units_by_region", "approx_customers_by_region",
    "approx_amount_median_by_category", "revenue_from_raw_feed", "units_from_raw_feed",
    "imperative_vs_declarative_diff", "stale_overrides", "revenue_by_event_date",
    "late_arrivals_by_file", "revenue_by_region_and_category",
]
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", READ_ONLY)
def test_no_python_evaluation(spark, job):
    plan = plan_text(getattr(runs, job)(spark, scale_dir("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_flagship_pushes_the_null_check_and_prunes_columns(spark):
    df = runs.revenue_from_raw_feed(spark, scale_dir("sf0.001"))
    plan = plan_text(df)
    assert "PushedFilters: [IsNotNull(transaction_id)]" in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "source_file" not in scan and "landed_at" not in scan
    assert "WindowGroupLimit" in plan


@pytest.mark.parametrize("job", ["revenue_by_category", "units_by_region", "rejects_by_file"])
def test_summaries_combine_map_side(spark, job):
    plan = plan_text(getattr(runs, job)(spark, scale_dir("sf0.001")))
    assert "HashAggregate" in plan and "partial_" in plan
    assert "SortAggregate" not in plan
