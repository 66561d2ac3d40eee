"""Gate, dedup and summary operators on small rows built here, with odd values."""

from __future__ import annotations

import datetime as dt
import math

from feedforge import tables
from feedforge.operators import audits, cleanse, quality, summaries
from feedforge.plans import incremental
from feedforge.schema import RAW_FIELDS
from feedforge.workspace import fresh_layers
from tests.rows import spark_bag

RAW = ", ".join(f"{c} string" for c in RAW_FIELDS)


def raw_rows(spark, rows):
    return spark.createDataFrame(rows, RAW)


def test_split_is_exact_complement(spark):
    df = raw_rows(spark, [
        ("A", "2026-01-01", "1", "r", "5", "1", "c", "x"),
        (None, "2026-01-01", "1", "r", "-5", "1", "c", "x"),
        ("", None, None, None, None, None, None, None),
        ("\t", "bad", "n/a", " r ", "NaN", "two", None, " Y "),
        ("B", "x", "1", "r", "-0.004", "1", "c", "x"),
        ("B", "x", "1", "r", "-0.004", "1", "c", "x"),
    ])
    valid, rejected = quality.split_valid_invalid(df)
    assert valid.count() + rejected.count() == df.count()
    assert {r.transaction_id for r in valid.collect()} == {"A", "\t"}
    assert rejected.filter("transaction_id = 'B'").count() == 2
    acct = quality.gate_accounting(df).first()
    assert (acct.input_rows, acct.valid_rows, acct.error_rows, acct.both_rows) == (6, 2, 4, 1)
    assert acct.balanced


def typed(spark, rows):
    return cleanse.standardize_and_cast(raw_rows(spark, rows))


def test_dedup_prefers_known_latest_event(spark):
    df = typed(spark, [
        ("A", None, "1", "r", "9", "1", "c", "x"),
        ("A", "2026-01-01T00:00:00Z", "1", "r", "1", "1", "c", "x"),
        ("A", "2025-01-01T00:00:00Z", "1", "r", "2", "1", "c", "x"),
        ("a", "2020-01-01T00:00:00Z", "1", "r", "3", "1", "c", "x"),
        (" A", None, "1", "r", "4", "1", "c", "x"),
    ])
    got = {r.transaction_id: r.amount for r in cleanse.dedup_latest(df).collect()}
    assert got == {"A": 1.0, "a": 3.0, " A": 4.0}


def test_dedup_ties_do_not_depend_on_partitioning(spark):
    rows = [("T", "2026-03-05T03:30:00Z", str(i % 7), "r", str(i), "1", "c", "x") for i in range(40)]
    rows += [("T", "2026-03-04T22:30:00-05:00", "3", "r", "100", "1", "c", "x")]
    picks = set()
    for n in (1, 3, 8, 17):
        df = typed(spark, rows).repartition(n)
        row = cleanse.dedup_latest(df).first()
        picks.add((row.customer_id, row.amount))
    assert len(picks) == 1


def test_dedup_plan_limits_before_shuffle(spark):
    df = typed(spark, [("A", "2026-01-01", "1", "r", "1", "1", "c", "x")])
    plan = cleanse.dedup_latest(df)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_revenue_groups_nulls_and_nan(spark):
    silver = spark.createDataFrame(
        [("x", 1.10), ("x", 2.20), (None, 3.0), ("n", None), ("n", None), ("bad", float("nan")),
         ("bad", 1.0), ("Eye Care", 0.1), ("eye care", 0.2)],
        "category string, amount double",
    )
    got = {r.category: (r.total_revenue, r.transaction_count) for r in summaries.revenue_by_category(silver).collect()}
    assert got["x"] == (3.3, 2)
    assert got[None] == (3.0, 1)
    assert got["n"] == (None, 2)
    assert math.isnan(got["bad"][0]) and got["bad"][1] == 2
    assert got["Eye Care"] == (0.1, 1) and got["eye care"] == (0.2, 1)


def test_revenue_exact_under_any_partitioning(spark):
    rows = [("c", 0.01 * (i % 997)) for i in range(20000)]
    silver = spark.createDataFrame(rows, "category string, amount double")
    want = sum(round(a * 100) for _, a in rows) / 100
    totals = {summaries.revenue_by_category(silver.repartition(n)).first().total_revenue for n in (1, 7, 64)}
    assert totals == {want}


def test_gold_from_one_pass_equals_both_summaries(spark):
    rows = [("x", "r", 1.105, 2), ("x", "q", 2.204, None), (None, "r", 3.0, 2147483647), ("n", None, None, 2147483647),
            ("n", None, None, 1), ("bad", "r", float("nan"), 1), ("bad", "q", 1.0, 1), ("huge", "q", 1e19, 1), ("huge", "r", 1.0, 1)]
    silver = spark.createDataFrame(rows, "category string, region string, amount double, quantity int")
    cells = summaries.gold_cells(silver)
    for got, want in (
        (summaries.revenue_from_cells(cells), summaries.revenue_by_category(silver)),
        (summaries.units_from_cells(cells), summaries.units_by_region(silver)),
    ):
        assert got.dtypes == want.dtypes and spark_bag(got) == spark_bag(want)


def test_gold_stage_finds_the_current_silver_rows_once(spark, monkeypatch):
    layers = fresh_layers(spark, "gold_once")
    tables.ensure_namespace(spark, layers)
    silver = cleanse.project_silver(typed(spark, [("A", "2026-01-01", "1", "r", "1", "1", "c", "x")]))
    tables.overwrite_table(spark, silver, layers, layers.silver)
    plans = []

    def overwrite(spark, df, *rest):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return tables.overwrite_table(spark, df, *rest)

    monkeypatch.setattr(incremental, "overwrite_table", overwrite)
    assert incremental.run_gold_stage(spark, layers).count() == 2
    assert len(plans) == 2 and all("InMemoryTableScan" in plan for plan in plans)


def test_units_are_64_bit_and_nulls(spark):
    silver = spark.createDataFrame(
        [("r", 2147483647), ("r", 2147483647), ("q", None), ("n", -1)], "region string, quantity int"
    )
    got = {r.region: (r.total_units_sold, r.transaction_count) for r in summaries.units_by_region(silver).collect()}
    assert got == {"r": (4294967294, 2), "q": (None, 1), "n": (-1, 1)}


def test_positions_follow_measure_order(spark):
    revenue = spark.createDataFrame(
        [("a", 5.0, 1), ("b", None, 1), ("c", float("nan"), 1), ("d", 5.0, 1), (None, 5.0, 1), ("e", 9.0, 1)],
        "category string, total_revenue double, transaction_count long",
    ).repartition(4)
    got = [(r.position, r.category) for r in summaries.ranked_revenue(revenue).orderBy("position").collect()]
    assert got == [(1, "c"), (2, "e"), (3, "a"), (4, "d"), (5, None), (6, "b")]


def test_expectations_count_after_dedup(spark):
    raw = raw_rows(spark, [
        (None, "2026-01-01", "1", "r", "1", "1", "c", "x"),
        (None, "2026-01-02", "1", "r", "1", "1", "c", "x"),
        (None, "2026-01-03", "1", "r", "1", "1", "c", "x"),
        ("A", "2026-01-01", "1", "r", "-0.004", "1", "c", "x"),
        ("B", "2026-01-01", "1", "r", "1", "1", "c", "x"),
        ("B", "2026-01-02", "1", "r", "-2", "1", "c", "x"),
    ])
    deduped = cleanse.dedup_latest(cleanse.standardize_and_cast(raw))
    got = {r.rule_name: (r.passed_rows, r.failed_rows) for r in quality.expectation_metrics(deduped).collect()}
    assert got == {"valid_transaction_id": (2, 1), "non_negative_amount": (2, 1)}
    declared = {r.transaction_id: r.amount for r in cleanse.silver_with_expectations(raw).collect()}
    assert declared == {"A": 0.0}
    imperative = {r.transaction_id: r.amount for r in cleanse.to_silver(quality.valid_rows(raw)).collect()}
    assert imperative == {"B": 1.0}
    sides = {r.transaction_id: r.side for r in audits.silver_diff(
        cleanse.to_silver(quality.valid_rows(raw)), cleanse.silver_with_expectations(raw),
        "imperative", "declarative").collect()}
    assert sides == {"A": "declarative_only", "B": "imperative_only"}


def test_dedup_discards_counts_versions(spark):
    df = typed(spark, [
        ("A", "2026-01-01", "1", "r", "1", "1", "c", "x"),
        ("A", "2026-01-01", "1", "r", "1", "1", "c", "x"),
        ("A", "2026-01-02", "1", "r", "1", "1", "c", "x"),
        ("B", "2026-01-01", None, None, None, None, None, None),
        ("B", "2026-01-01", None, None, None, None, None, None),
        ("C", "2026-01-01", "1", "r", "1", "1", "c", "x"),
    ])
    got = {r.transaction_id: (r.valid_rows, r.discarded_rows, r.versions) for r in cleanse.dedup_discards(df).collect()}
    assert got == {"A": (3, 2, 2), "B": (2, 1, 1)}


def test_stale_overrides(spark):
    t = dt.datetime
    stored = spark.createDataFrame(
        [("A", t(2026, 5, 1)), ("B", t(2026, 5, 1)), ("C", None), ("D", t(2026, 5, 1))],
        "transaction_id string, event_timestamp timestamp",
    )
    batch = spark.createDataFrame(
        [("A", t(2026, 4, 1)), ("B", t(2026, 6, 1)), ("C", t(2026, 1, 1)), ("D", None), ("E", t(2020, 1, 1))],
        "transaction_id string, event_timestamp timestamp",
    )
    got = {r.transaction_id for r in audits.stale_overrides(batch, stored).collect()}
    assert got == {"A", "D"}


def test_key_audit_flags_repeats_and_blanks(spark):
    silver = spark.createDataFrame([("A",), ("A",), (" ",), ("B",)], "transaction_id string")
    row = audits.silver_key_audit(silver).first()
    assert (row.silver_rows, row.distinct_ids, row.blank_ids, row.keys_ok) == (4, 3, 1, False)


def test_approximate_monitors(spark):
    rows = [("r", i) for i in range(5000)] + [("s", None)] * 3 + [("t", 7)] * 10
    silver = spark.createDataFrame(rows, "region string, customer_id int")
    got = {r.region: (r.approx_customers, r.transaction_count) for r in summaries.approx_customers_by_region(silver).collect()}
    assert abs(got["r"][0] - 5000) <= 250 and got["r"][1] == 5000
    assert got["s"] == (0, 3) and got["t"] == (1, 10)
    amounts = spark.createDataFrame([("c", float(i)) for i in range(1, 1002)] + [("z", None)], "category string, amount double")
    med = {r.category: (r.median_amount, r.amount_rows) for r in summaries.approx_amount_median_by_category(amounts).collect()}
    assert abs(med["c"][0] - 501) <= 10 and med["c"][1] == 1001
    assert med["z"] == (None, 0)


def test_money_totals_round_once_and_ignore_partitioning(spark):
    from pyspark.sql import functions as F

    from feedforge.operators.summaries import revenue_by_category

    small = spark.createDataFrame([("a", 0.004)] * 3 + [("b", None), ("c", float("nan"))], "category string, amount double")
    found = {r.category: r.total_revenue for r in revenue_by_category(small).collect()}
    assert found["a"] == 0.01 and found["b"] is None and found["c"] != found["c"]
    large = spark.range(200_000).select(F.lit("a").alias("category"), (F.col("id") * 12345.67 + 1e9 + 0.01).alias("amount"))
    totals = {revenue_by_category(large.repartition(n)).first().total_revenue for n in (1, 3, 7)}
    assert len(totals) == 1 and totals.pop() > 9e13
