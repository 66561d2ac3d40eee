"""Every value of the jobs that stamp rows with a run's path or time, against DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt

import pytest

from feedforge import runs
from feedforge.expected_sql import MISSING, NEGATIVE, REASON, SILVER_VALUES, TYPED_FEED
from feedforge.plans.incremental import run_bronze_stage
from feedforge.schema import RAW_FIELDS
from feedforge.workspace import fresh_layers
from tests.conftest import scale_dir
from tests.rows import diff, duck, duck_bag, spark_bag

RAW = ", ".join(f'"{c}"' for c in RAW_FIELDS)


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request):
    return scale_dir(request.param)


def check(got, folder, sql, stamps):
    """All columns but ``stamps`` hold what ``sql`` gives; each stamp is one value for all rows."""
    plain = [c for c in got.columns if c not in stamps]
    have, want = spark_bag(got, plain), duck_bag(duck(folder), sql, plain)
    assert have and have == want, diff(have, want)
    (only,) = got.select(*stamps).distinct().collect()
    return only


def just_now(time: dt.datetime) -> bool:
    """Within the last two minutes; the session's times are UTC."""
    return dt.timedelta(0) <= dt.datetime.now(dt.timezone.utc).replace(tzinfo=None) - time < dt.timedelta(minutes=2)


def test_bronze_snapshot_holds_the_raw_fields_one_path_and_one_time(spark, folder):
    path, time = check(runs.bronze_snapshot(spark, folder), folder, f"SELECT {RAW} FROM txn_feed", ["_source_file", "_ingested_at"])
    assert path == f"{folder}/txn_feed.parquet" and just_now(time)


def test_audit_columns_add_one_path_and_one_time(spark, folder):
    sql = f"SELECT {RAW}, source_file, timezone('UTC', landed_at) AS landed_at FROM txn_feed"
    path, time = check(runs.audit_columns(spark, folder), folder, sql, ["_source_file", "_ingested_at"])
    assert path == f"{folder}/txn_feed.parquet" and just_now(time)


def test_project_silver_types_every_row(spark, folder):
    sql = f"WITH {TYPED_FEED} SELECT transaction_id, {SILVER_VALUES} FROM typed"
    got = runs.project_silver(spark, folder)
    assert got.columns == ["transaction_id", *SILVER_VALUES.split(", "), "processed_at"]
    assert just_now(check(got, folder, sql, ["processed_at"])[0])


def test_error_report_lists_every_reject_with_its_reason(spark, folder):
    sql = f"SELECT transaction_id, amount, {REASON} AS error_reason FROM txn_feed WHERE {MISSING} OR {NEGATIVE}"
    assert just_now(check(runs.error_report(spark, folder), folder, sql, ["quarantined_at"])[0])


def test_bronze_takes_a_new_schema_and_keeps_repeated_rows(spark):
    layers = fresh_layers(spark, "bronze_again")
    first = spark.createDataFrame([("a", "1"), ("a", "1")], "transaction_id string, amount string")
    assert run_bronze_stage(spark, layers, first, "first").count() == 2
    other = run_bronze_stage(spark, layers, spark.createDataFrame([(1,)], "amount int"), "second")
    assert other.columns == ["amount", "_source_file", "_ingested_at"]
    assert [tuple(r)[:2] for r in other.collect()] == [(1, "second")]
