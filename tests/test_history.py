"""Histories and account reports on small rows made up for the test, with known answers."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedforge import runs
from feedforge.operators.cleanse import standardize_and_cast
from feedforge.operators.customers import customer_concentration, customer_retention
from feedforge.operators.history import status_transitions, transaction_history
from feedforge.operators.quality import valid_rows
from feedforge.plans.erasure import erase_customers, known_size, without_accounts
from feedforge.plans.errors_log import rejects_so_far, run_load_with_history
from feedforge.plans.undo import undo_last_load
from feedforge.schema import SILVER_SCHEMA
from feedforge.tables import ensure_namespace, keep_latest, loads, overwrite_table, stored, table_at
from feedforge.workspace import fresh_layers
from tests.conftest import scale_dir
from tests.rows import spark_bag

FEED = (
    "transaction_id string, timestamp string, customer_id string, region string, amount string, "
    "quantity string, category string, status string, source_file string, landed_at timestamp"
)
DAY = [dt.datetime(2026, 7, d) for d in range(1, 10)]


def feed_rows(spark, rows):
    """Rows of (id, event time, amount, status, file, landing day)."""
    full = [(i, t, "7", "Oslo", a, "1", "Tea", s, f, DAY[d]) for i, t, a, s, f, d in rows]
    return spark.createDataFrame(full, FEED)


def silver_rows(spark, rows):
    """Rows of (id, event time, account, amount, status)."""
    full = [(i, t, t and t.date(), c, "Oslo", a, 1, "Tea", s, DAY[0]) for i, t, c, a, s in rows]
    return spark.createDataFrame(full, SILVER_SCHEMA)


def test_versions_start_only_where_a_value_changes(spark):
    silver = silver_rows(spark, [("A", DAY[1], 7, 5.0, "pending"), ("Z", None, 7, float("nan"), None)])
    feed = feed_rows(spark, [
        ("A", "2026-07-02", "5", "pending", "f1", 2),
        ("A", "2026-07-02", "5", "completed", "f1", 3),
        ("A", "2026-07-02", "5", "completed", "f2", 3),
        ("A", "2026-07-02", "-5", "refunded", "f3", 4),
        ("A", "2026-07-02", "5", "pending", "f3", 5),
        ("B", "2026-07-03", "1", "pending", "f1", 2),
        ("B", "2026-07-04", "2", "pending", "f1", 2),
        (" ", "2026-07-04", "2", "pending", "f1", 2),
    ])
    got = transaction_history(standardize_and_cast(valid_rows(feed)), silver)
    rows = {(r.transaction_id, r.version): (r.valid_from, r.valid_to, r.status, r.amount) for r in got.collect()}
    assert rows.pop(("Z", 1))[:3] == (None, None, None)
    assert rows == {
        ("A", 1): (None, DAY[3], "pending", 5.0),
        ("A", 2): (DAY[3], DAY[5], "completed", 5.0),
        ("A", 3): (DAY[5], None, "pending", 5.0),
        ("B", 1): (DAY[2], None, "pending", 2.0),
    }


def test_last_versions_are_the_replayed_silver(spark):
    folder = scale_dir("sf0.001")
    got = runs.transaction_history(spark, folder).filter("valid_to IS NULL")
    assert spark_bag(got, runs.SILVER_NO_AUDIT) == spark_bag(
        runs.batched_history_load(spark, folder), runs.SILVER_NO_AUDIT
    )


def test_statuses_follow_the_batches(spark):
    silver = silver_rows(spark, [("A", DAY[1], 7, 5.0, "pending"), ("C", DAY[1], 7, 5.0, None), ("D", None, 7, 1.0, "x")])
    feed = feed_rows(spark, [
        ("A", "2026-07-02", "5", " Completed ", "f1", 2),
        ("A", "2026-07-01", "5", "on_hold", "f1", 2),  # an older event of the same batch
        ("A", "2026-07-02", "5", "", "f2", 2),
        ("A", "2026-07-02", "5", "COMPLETED", "f2", 3),
        ("A", "2026-07-02", "-5", "pending", "f2", 4),
        ("B", "2026-07-02", "5", "pending", "f1", 2),
        ("B", "2026-07-02", "5", "refunded", "f1", 2),  # the same batch, a tie
        ("C", "2026-07-02", "5", None, "f1", 2),
        ("", "2026-07-02", "5", "pending", "f1", 2),
        ("", "2026-07-02", "5", "pending", "f1", 3),
    ])
    got = {r.transaction_id: (r.batches, r.statuses) for r in status_transitions(feed, silver).collect()}
    assert got == {"A": (5, ["pending", "completed", "pending"]), "C": (2, [])}


def test_concentration_ranks_and_adds_up(spark):
    inf, nan = float("inf"), float("nan")
    amounts = [(7, 60.0), (7, nan), (8, 20.0), (9, 20.0), (5, None), (None, 1000.0), (5, inf), (7, -0.0)]
    silver = silver_rows(spark, [(str(i), DAY[0], c, a, "x") for i, (c, a) in enumerate(amounts)])
    got = sorted(customer_concentration(silver).collect(), key=lambda r: r.revenue_rank)
    assert [(r.customer_id, r.revenue_rank, r.transaction_count, r.total_revenue) for r in got] == [
        (7, 1, 3, 60.0), (8, 2, 1, 20.0), (9, 3, 1, 20.0), (5, 4, 2, 0.0)
    ]
    assert [r.revenue_share for r in got] == pytest.approx([0.6, 0.2, 0.2, 0.0])
    assert [r.cumulative_revenue_share for r in got] == pytest.approx([0.6, 0.8, 1.0, 1.0])
    assert [r.cumulative_row_share for r in got] == pytest.approx([3 / 7, 4 / 7, 5 / 7, 1.0])
    unpaid = customer_concentration(silver.filter("customer_id = 5")).first()
    assert unpaid.revenue_share is None and unpaid.cumulative_revenue_share is None
    assert customer_concentration(silver.filter("false")).count() == 0


def test_retention_counts_each_account_once_a_month(spark):
    days = [(1, (2026, 1, 5)), (1, (2026, 1, 9)), (1, (2026, 3, 1)), (2, (2026, 1, 31)), (3, (2025, 12, 31)), (3, (2026, 1, 1))]
    rows = [(str(i), dt.datetime(*d), c, 1.0, "x") for i, (c, d) in enumerate(days)]
    silver = silver_rows(spark, rows + [("n", None, 1, 1.0, "x"), ("m", DAY[0], None, 1.0, "x")])
    jan, dec = dt.date(2026, 1, 1), dt.date(2025, 12, 1)
    assert {tuple(r) for r in customer_retention(silver).collect()} == {
        (jan, 0, 2, 2, 1.0), (jan, 2, 2, 1, 0.5), (dec, 0, 1, 1, 1.0), (dec, 1, 1, 1, 1.0)
    }


def test_a_repeated_batch_replaces_its_rejects(spark):
    layers = fresh_layers(spark, "rejects")
    first = feed_rows(spark, [("", None, "1", "x", "f1", 1), ("A", None, "-1", "x", "f1", 1)])
    second = feed_rows(spark, [("B", None, "-2", "x", "f2", 2), ("B", None, "-2", "x", "f2", 2)])
    run_load_with_history(spark, layers, first, "first")
    run_load_with_history(spark, layers, second, "second")
    run_load_with_history(spark, layers, first.filter("transaction_id = 'A'"), "first")
    got = rejects_so_far(spark, layers).select("transaction_id", "quarantined_at").collect()
    assert sorted(r.transaction_id for r in got) == ["A", "B", "B"]
    assert len({r.quarantined_at for r in got}) == 2
    assert spark.table(layers.name(layers.errors)).count() == 1


def test_undo_returns_all_tables_and_the_load_can_run_again(spark):
    from feedforge.plans.incremental import run_incremental_load

    layers = fresh_layers(spark, "undo")
    ensure_namespace(spark, layers)
    overwrite_table(spark, silver_rows(spark, [("A", DAY[1], 7, 5.0, "pending")]), layers, layers.silver)
    first = feed_rows(spark, [("B", "2026-07-02", "5", "x", "f1", 1), ("", None, "1", "x", "f1", 1)])
    second = feed_rows(spark, [("A", "2026-07-02", "9", "x", "f2", 2), ("C", None, "-1", "x", "f2", 2)])

    def contents():
        return {t: spark_bag(spark.table(layers.name(t))) for t in layers.all_tables()}

    run_incremental_load(spark, layers, first, "first")
    before = contents()
    run_incremental_load(spark, layers, second, "second")
    after = spark_bag(spark.table(layers.name(layers.silver)).drop("processed_at"))
    undo_last_load(spark, layers)
    assert contents() == before
    run_incremental_load(spark, layers, second, "second")
    assert spark_bag(spark.table(layers.name(layers.silver)).drop("processed_at")) == after
    undo_last_load(spark, layers)
    undo_last_load(spark, layers)  # the first load too: only the stored Silver is left
    assert [r.transaction_id for r in spark.table(layers.name(layers.silver)).collect()] == ["A"]
    assert spark.table(layers.name(layers.bronze)).count() == 0
    with pytest.raises(ValueError):
        undo_last_load(spark, layers)


def test_clean_up_keeps_the_latest_states(spark):
    from feedforge.plans.incremental import run_incremental_load

    layers = fresh_layers(spark, "clean_up")

    def kept(table):
        known = loads(spark, stored(spark, layers.name(table)))
        return [table_at(spark, layers, table, load).count() for load in reversed(known)]

    for day in (1, 2, 3):
        rows = [(f"{day}-{n}", "2026-07-02", "5", "x", f"f{day}", day) for n in range(day)]
        run_incremental_load(spark, layers, feed_rows(spark, rows), "landed")
    for table in layers.all_tables():
        keep_latest(spark, layers, table, keep=2)
    assert [kept(t) for t in layers.all_tables()] == [[3, 2], [0, 0], [6, 3], [1, 1], [1, 1]]
    assert spark.table(layers.name(layers.silver)).count() == 6
    undo_last_load(spark, layers)
    assert spark.table(layers.name(layers.silver)).count() == 3


def test_many_small_loads_are_written_together(spark, monkeypatch):
    from feedforge.plans import incremental

    monkeypatch.setattr(incremental, "MOST_LOADS", 3)
    layers = fresh_layers(spark, "many_loads")
    for day in range(1, 7):
        rows = [(f"{day}", "2026-07-02", "5", "x", "f", day), ("same", "2026-07-02", str(day), "x", "f", day)]
        incremental.run_incremental_load(spark, layers, feed_rows(spark, rows), "landed")
        assert len(loads(spark, stored(spark, layers.name(layers.silver)))) <= 3
    silver = {r.transaction_id: r.amount for r in spark.table(layers.name(layers.silver)).collect()}
    assert silver == {str(day): 5.0 for day in range(1, 7)} | {"same": 6.0}


def test_erased_accounts_leave_every_table(spark):
    layers = fresh_layers(spark, "erase")
    ensure_namespace(spark, layers)
    # Made up for the test: accounts written in several ways.
    texts = {"A": " 20 ", "B": "20.0", "C": "21", "D": None, "E": "guest", "F": "020"}
    feed = feed_rows(spark, [(i, "2026-07-02", "5", "x", "f", 1) for i in texts] + [("R", None, "-1", "x", "f", 1)])
    account = F.coalesce(*[F.when(F.col("transaction_id") == i, F.lit(t)) for i, t in texts.items() if t])
    feed = feed.withColumn("customer_id", F.when(F.col("transaction_id") == "R", "20").otherwise(account))
    old = silver_rows(spark, [("A", DAY[1], 21, 5.0, "pending"), ("Y", DAY[1], 20, 5.0, "x"), ("Z", DAY[1], None, 5.0, "x")])
    overwrite_table(spark, old, layers, layers.silver)
    run_load_with_history(spark, layers, feed, "first")
    for _ in range(2):
        left = erase_customers(spark, layers, spark.createDataFrame([(20,), (20,), (None,)], "customer_id int"))
        assert sorted(r.transaction_id for r in left.collect()) == ["C", "D", "E", "Z"]
        assert spark.table(layers.name(layers.bronze)).count() == 3
        assert spark.table(layers.name(layers.errors)).count() == 0 == rejects_so_far(spark, layers).count()
        assert spark.table(layers.name(layers.gold_revenue)).first().transaction_count == 4
    rows = spark.table(stored(spark, layers.name(layers.silver)).table)
    assert rows.filter("transaction_id IN ('A', 'Y')").count() == 0


def test_few_accounts_from_a_large_table_do_not_shuffle_the_rows_they_are_erased_from(spark):
    few = known_size(spark.range(20_000_000).filter("id % 5000000 = 0").select(F.col("id").cast("int").alias("customer_id")))
    rows = spark.range(20_000_000).select(F.col("id").cast("int").alias("customer_id"))
    assert "BroadcastHashJoin" in without_accounts(rows, few)._jdf.queryExecution().sparkPlan().toString()
    few.unpersist()
