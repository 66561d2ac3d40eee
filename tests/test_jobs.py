"""End-to-end jobs over the project tables: incremental, repeat, stages, replay, refresh."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedforge import runs, tables
from feedforge.plans.declarative import EXPECTATION_TABLE_SUFFIX, run_full_refresh
from feedforge.plans.incremental import (
    StopBeforeGold,
    run_incremental_load,
    run_incremental_load_from_files,
    run_metrics,
)
from feedforge.plans.replay import run_replay
from feedforge.expected_sql import GATED_SILVER, LOADED_SILVER, SILVER_VALUES
from feedforge.schema import RAW_SCHEMA, SILVER_COLUMNS, SILVER_SCHEMA
from feedforge.workspace import fresh_layers
from tests.conftest import scale_dir
from tests.rows import duck, duck_bag, spark_bag

BUSINESS = SILVER_COLUMNS[:-1]
SCALE = "sf0.001"


@pytest.fixture(scope="module")
def folder():
    return scale_dir(SCALE)


def seeded(spark, folder, label):
    layers = fresh_layers(spark, label)
    tables.ensure_namespace(spark, layers)
    tables.overwrite_table(spark, runs.load(spark, folder, "silver_prior"), layers, layers.silver)
    return layers


def test_incremental_load_matches_expected_sql(spark, folder):
    layers = seeded(spark, folder, "inc")
    start = dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    metrics = run_incremental_load(spark, layers, runs.load(spark, folder, "txn_feed"), "feed")
    silver = spark.table(layers.name(layers.silver))
    con = duck(folder)
    want = duck_bag(con, f"WITH {LOADED_SILVER} SELECT transaction_id, {SILVER_VALUES} FROM loaded", BUSINESS)
    assert spark_bag(silver, BUSINESS) == want
    # Rows of the batch carry this run's time; untouched rows keep their stored time.
    batch_ids = {r[0] for r in con.sql(f"WITH {GATED_SILVER} SELECT transaction_id FROM gated").fetchall()}
    times = {r.transaction_id: r.processed_at for r in silver.select("transaction_id", "processed_at").collect()}
    run_times = {times[i] for i in batch_ids}
    assert len(run_times) == 1 and next(iter(run_times)) >= start.replace(tzinfo=None)
    prior = {r.transaction_id: r.processed_at for r in runs.load(spark, folder, "silver_prior").collect()}
    assert all(times[i] == t for i, t in prior.items() if i not in batch_ids)
    assert metrics["silver_rows"] == silver.count()
    assert metrics["bronze_rows"] == runs.load(spark, folder, "txn_feed").count()


def test_repeat_load_changes_nothing_but_audit_times(spark, folder):
    layers = seeded(spark, folder, "repeat")
    feed = runs.load(spark, folder, "txn_feed")
    first = run_incremental_load(spark, layers, feed, "feed")
    once = spark_bag(spark.table(layers.name(layers.silver)), BUSINESS)
    gold = spark_bag(spark.table(layers.name(layers.gold_revenue)))
    second = run_incremental_load(spark, layers, feed, "feed")
    assert first == second
    assert spark_bag(spark.table(layers.name(layers.silver)), BUSINESS) == once
    assert spark_bag(spark.table(layers.name(layers.gold_revenue))) == gold


def test_stop_before_gold_then_rerun(spark, folder):
    layers = seeded(spark, folder, "restart")
    feed = runs.load(spark, folder, "txn_feed")
    with pytest.raises(StopBeforeGold):
        run_incremental_load(spark, layers, feed, "feed", stop_before_gold=True)
    assert not tables.table_exists(spark, layers.name(layers.gold_revenue))
    assert spark.table(layers.name(layers.silver)).count() > 0
    run_incremental_load(spark, layers, feed, "feed")
    clean = seeded(spark, folder, "clean")
    run_incremental_load(spark, clean, feed, "feed")
    for t in (layers.silver, layers.gold_revenue, layers.gold_units):
        cols = BUSINESS if t == layers.silver else None
        assert spark_bag(spark.table(layers.name(t)), cols) == spark_bag(spark.table(clean.name(t)), cols)


def test_first_run_on_empty_input_writes_five_empty_tables(spark):
    layers = fresh_layers(spark, "empty")
    raw = spark.createDataFrame([], RAW_SCHEMA)
    metrics = run_incremental_load(spark, layers, raw, "nothing")
    assert metrics == {"bronze_rows": 0, "error_rows": 0, "silver_rows": 0, "revenue_categories": 0, "regions": 0}
    assert spark.table(layers.name(layers.silver)).schema == SILVER_SCHEMA
    assert spark.table(layers.name(layers.gold_revenue)).columns == ["category", "total_revenue", "transaction_count"]


def test_unknown_format_fails_before_any_write(spark):
    layers = fresh_layers(spark, "badfmt")
    with pytest.raises(ValueError):
        run_incremental_load_from_files(spark, layers, "/nowhere", "xml")
    assert not spark.catalog.databaseExists(layers.schema)


def test_staged_run_equals_one_call(spark, folder):
    staged = runs.stage_silver(spark, folder)
    one = runs.incremental_load(spark, folder)
    assert spark_bag(staged, BUSINESS) == spark_bag(one, BUSINESS)


def brute_force_replay(con, start_rows):
    """Apply the feed's files one at a time in landing order, with DuckDB per file."""
    state = {r[0]: r[1:] for r in start_rows}
    batches = con.sql("SELECT DISTINCT landed_at, source_file FROM txn_feed ORDER BY 1, 2").fetchall()
    for landed_at, source_file in batches:
        file_text = source_file.replace("'", "''")
        con.execute(
            "CREATE OR REPLACE TEMP VIEW one_batch AS SELECT * FROM txn_feed_all "
            f"WHERE landed_at = TIMESTAMPTZ '{landed_at.isoformat()}' AND source_file = '{file_text}'")
        sql = GATED_SILVER.replace("FROM txn_feed)", "FROM one_batch)")
        for row in con.sql(f"WITH {sql} SELECT transaction_id, {SILVER_VALUES} FROM gated").fetchall():
            state[row[0]] = row[1:]
    return state


def test_batched_replay_equals_file_by_file(spark, folder):
    con = duck(folder)
    con.sql(f"CREATE VIEW txn_feed_all AS SELECT * FROM read_parquet('{folder}/txn_feed.parquet')")
    prior = con.sql(f"SELECT transaction_id, timezone('UTC', event_timestamp), {SILVER_VALUES.split(', ', 1)[1]} "
                    "FROM silver_prior").fetchall()
    want = brute_force_replay(con, prior)
    got = runs.batched_history_load(spark, folder)
    assert spark_bag(got, BUSINESS) == spark_bag_from_state(want)


def spark_bag_from_state(state):
    from tests.rows import bag
    return bag([(k, *v) for k, v in state.items()])


def test_replay_resumes_at_first_unapplied_batch(spark, folder):
    feed = runs.load(spark, folder, "txn_feed")
    cut = feed.select("landed_at").distinct().orderBy("landed_at").collect()[15].landed_at
    layers = seeded(spark, folder, "resume")
    run_replay(spark, layers, feed.filter(F.col("landed_at") <= F.lit(cut)), "feed")
    ledger = spark.table(layers.name(layers.silver + "_applied_batches"))
    assert ledger.count() == feed.filter(F.col("landed_at") <= F.lit(cut)).select("landed_at", "source_file").distinct().count()
    run_replay(spark, layers, feed, "feed")
    whole = seeded(spark, folder, "whole")
    run_replay(spark, whole, feed, "feed")
    assert spark_bag(spark.table(layers.name(layers.silver)), BUSINESS) == spark_bag(
        spark.table(whole.name(whole.silver)), BUSINESS)
    last = feed.agg(F.max(F.struct("landed_at", "source_file")).alias("b")).first().b
    bronze = spark.table(layers.name(layers.bronze))
    assert bronze.select("source_file", "landed_at").distinct().count() == 1
    assert bronze.first().source_file == last.source_file

    before = {t: spark_bag(spark.table(layers.name(t))) for t in layers.all_tables()}
    tables.overwrite_table(spark, spark.table(layers.name(layers.gold_units)).limit(0), layers, layers.gold_units)
    run_replay(spark, layers, feed, "feed")  # nothing is pending; Gold had not been finished
    assert {t: spark_bag(spark.table(layers.name(t))) for t in layers.all_tables()} == before


def test_full_refresh_tags_and_expectations(spark, folder):
    layers = fresh_layers(spark, "refresh")
    feed = runs.load(spark, folder, "txn_feed")
    result = run_full_refresh(spark, layers, feed)
    tags = {t: tables.table_properties(spark, layers.name(t))["quality"] for t in layers.all_tables()}
    assert tags == {layers.bronze: "bronze", layers.errors: "quarantine", layers.silver: "silver",
                    layers.gold_revenue: "gold", layers.gold_units: "gold"}
    assert all(tables.table_comment(spark, layers.name(t)) for t in layers.all_tables())
    bronze = spark.table(layers.name(layers.bronze))
    assert "_source_file" not in bronze.columns and "_ingested_at" in bronze.columns
    metrics = {r.rule_name: (r.passed_rows, r.failed_rows)
               for r in spark.table(layers.name(layers.silver + EXPECTATION_TABLE_SUFFIX)).collect()}
    assert metrics == {r.rule_name: (r.passed_rows, r.failed_rows) for r in runs.expectation_metrics(spark, folder).collect()}
    assert result["silver_rows"] == spark.table(layers.name(layers.silver)).count()
    assert result["error_rows"] == runs.quarantine_rows(spark, folder).count()
    run_full_refresh(spark, layers, feed.limit(10))
    assert spark.table(layers.name(layers.bronze)).count() == 10


def test_metrics_follow_stored_tables(spark, folder):
    layers = seeded(spark, folder, "metrics")
    run_incremental_load(spark, layers, runs.load(spark, folder, "txn_feed"), "feed")
    row = run_metrics(spark, layers).first()
    assert row.revenue_categories == spark.table(layers.name(layers.gold_revenue)).count()
    assert row.error_rows == spark.table(layers.name(layers.errors)).count()
