"""Refund matching, buyer counts, affinities and restatements against plain Python over the test tables."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from feedforge import runs
from feedforge.functions.rules import negative_amount
from feedforge.operators.cleanse import standardize_and_cast
from feedforge.operators.refunds import match_refunds
from tests.conftest import scale_dir


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return scale_dir(request.param)


@pytest.fixture(scope="module")
def silver(spark, folder):
    return runs.merge_upsert(spark, folder).collect()


def test_refunds_match_the_latest_sale(spark, folder, silver):
    own, lines = {r.transaction_id: r for r in silver}, defaultdict(list)
    for r in silver:
        if None not in (r.customer_id, r.category, r.event_timestamp):
            lines[r.customer_id, r.category].append((r.event_timestamp, r.transaction_id.encode(), r.amount))
    got = runs.match_refunds(spark, folder).collect()
    feed = standardize_and_cast(runs.load(spark, folder, "txn_feed").filter(negative_amount()))
    assert len(got) == feed.select("transaction_id", "event_timestamp", "customer_id", "category", "amount").distinct().count() > 0
    kinds = set()
    for r in got:
        sale, by = None, None
        if r.transaction_id in own:
            s, by = own[r.transaction_id], "transaction_id"
            sale = s.event_timestamp, s.transaction_id.encode(), s.amount
        elif r.refund_timestamp is not None:
            before = [s for s in lines[r.customer_id, r.category] if s[0] <= r.refund_timestamp]
            sale, by = (max(before, key=lambda s: s[:2]), "account") if before else (None, None)
        assert (r.matched_by, r.sale_timestamp, (r.sale_transaction_id or "").encode(), r.sale_amount) == (
            by, *((sale[0], sale[1], sale[2]) if sale else (None, b"", None)))
        kinds.add(by)
    assert kinds == {"transaction_id", "account", None}


def test_refunds_at_the_edges(spark):
    def rows(*values):
        full = [(i, dt.datetime(2026, 7, *t) if t else None, c, k, a) for i, t, c, k, a in values]
        return spark.createDataFrame(full, "transaction_id string, event_timestamp timestamp, customer_id int, category string, amount double")

    sales = rows(("a", (1, 9, 0), 1, "Tea", 5.0), ("b", (1, 9, 30), 1, "Tea", 6.0), ("c", (1, 9, 30), 1, "Tea", 7.0), ("d", (3, 0), 1, "Tea", None))
    asked = [(None, (1, 8), 1, "Tea", -1.0), ("x", (1, 9, 29), 1, "Tea", -2.0), ("x", (1, 9, 30), 1, "Tea", -3.0), ("x", (2, 1), 1, "Tea", -4.0),
             ("x", (4, 1), 1, "Tea", -5.0), ("x", (4, 1), None, "Tea", -6.0), ("x", None, 1, "Tea", -7.0), ("a", None, 2, None, -8.0)]
    got = {r.refund_amount: r.sale_transaction_id for r in match_refunds(rows(*asked, asked[0]), sales).collect()}
    assert got == {-1.0: None, -2.0: "a", -3.0: "c", -4.0: "c", -5.0: "d", -6.0: None, -7.0: None, -8.0: "a"}


def test_buyers_of_any_period(spark, folder, silver):
    days, counts = defaultdict(set), defaultdict(int)
    for r in silver:
        if r.event_date and r.customer_id is not None:
            days[r.event_date].add(r.customer_id)
            counts[r.event_date] += 1
    got = runs.buyers_in_any_period(spark, folder).collect()
    assert {r.event_date: r.transaction_count for r in got} == counts
    for r in got:
        since = r.event_date - dt.timedelta(days=29)
        month = set().union(*[who for day, who in days.items() if since <= day <= r.event_date])
        ever = set().union(*[who for day, who in days.items() if day <= r.event_date])
        for estimate, exact in ((r.buyers_1_day, days[r.event_date]), (r.buyers_30_days, month), (r.buyers_to_date, ever)):
            assert abs(estimate - len(exact)) <= max(1, 0.05 * len(exact))


def test_affinity_counts_accounts(spark, folder):
    bought = defaultdict(set)
    for r in runs.load(spark, folder, "silver_prior").select("customer_id", "category").collect():
        if None not in tuple(r):
            bought[r.category].add(r.customer_id)
    everyone = set().union(*bought.values())
    want = {}
    for a, ours in bought.items():
        for b, theirs in bought.items():
            if a != b and ours & theirs:
                both = len(ours & theirs)
                want[a, b] = (len(ours), both, both / len(ours), both / len(ours) / (len(theirs) / len(everyone)))
    got = {(r.category, r.other_category): tuple(r)[2:] for r in runs.category_affinity(spark, folder).collect()}
    assert got.keys() == want.keys() and all(got[k] == pytest.approx(want[k]) for k in want)


def test_restatements_equal_the_state_after_each_month(spark, folder):
    versions = runs.transaction_history(spark, folder).collect()
    feed = runs.load(spark, folder, "txn_feed")
    ends = [None, *sorted({r[0].replace(day=1) for r in feed.select(F.to_date("landed_at")).distinct().collect()})]
    want, last = {}, {}
    for month in ends:
        now = defaultdict(lambda: [0.0, 0])
        for v in versions:
            began = v.valid_from is None or month is not None and v.valid_from.date().replace(day=1) <= month
            ended = v.valid_to is not None and month is not None and v.valid_to.date().replace(day=1) <= month
            if began and not ended:
                cell = now[v.event_date and v.event_date.replace(day=1)]
                cell[0] += v.amount if v.amount is not None and abs(v.amount) < float("inf") else 0
                cell[1] += 1
        for sales, (revenue, rows) in now.items():
            want[month, sales] = (revenue, rows, revenue - last[sales][0] if sales in last else None)
        last = dict(now)
    got = {(r.report_month, r.sales_month): tuple(r)[2:] for r in runs.revenue_restatements(spark, folder).collect()}
    assert got.keys() == want.keys()
    for k, (revenue, rows, change) in want.items():
        assert got[k][1] == rows and got[k][0] == pytest.approx(revenue, abs=0.005)
        assert got[k][2] is None if change is None else got[k][2] == pytest.approx(change, abs=0.01)
