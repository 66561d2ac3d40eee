"""Edge cases of the scalar parsers and rules, under ANSI mode on and off.

Inputs are small rows built here, including deliberately malformed text.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from feedforge.functions import (
    cast_amount,
    cast_int,
    error_reason,
    missing_key,
    negative_amount,
    normalize_status,
    parse_timestamp,
    trim_label,
    utc_date,
)


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def session(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield spark
    spark.conf.set("spark.sql.ansi.enabled", before)


def one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_cast_int(session):
    values = [" 2 ", "2.7", "-2.7", ".5", "+3", "00012", "3.0", "1e2", "2147483648", "4294967296",
              "98765432109", "2.x", "", "two", "n/a", "guest", None, "-2147483648", "\t7\n", "1.", "-.5"]
    want = [2, 2, -2, 0, 3, 12, 3, None, None, None, None, None, None, None, None, None, None,
            -2147483648, 7, 1, 0]
    assert one_column(session, values, cast_int) == want


def test_cast_amount(session):
    values = ["1.005", "12.345", "-0.005", "1e2", " 12.30 ", "-0.004", "NaN", "-Infinity", "",
              "oops", "$5", "1,200.50", None, "19.50", "-0.0", "2.675", "1E-2", "+7"]
    got = one_column(session, values, cast_amount)
    want = [1.01, 12.35, -0.01, 100.0, 12.3, 0.0, math.nan, -math.inf, None, None, None, None,
            None, 19.5, 0.0, 2.68, 0.01, 7.0]
    for g, w in zip(got, want):
        if w is None:
            assert g is None
        elif math.isnan(w):
            assert math.isnan(g)
        else:
            assert g == w and math.copysign(1, g) == math.copysign(1, w)


def test_negative_amount(session):
    values = ["-0.004", "-Infinity", "-0.0", "NaN", "$5", None, "", "1,200.50", "oops", " -3 ",
              "-1e-2", "0", "-$5"]
    want = [True, True, False, False, False, False, False, False, False, True, True, False, False]
    assert one_column(session, values, negative_amount) == want


def test_missing_key(session):
    values = [None, "", "  ", "\t", " TXN-1", "a", " "]
    want = [True, True, True, False, False, False, False]
    assert one_column(session, values, missing_key) == want


def test_error_reason(session):
    df = session.createDataFrame(
        [(None, "-1"), ("", "5"), ("A", "-0.004"), ("B", "3"), (None, None)], "transaction_id string, amount string"
    )
    got = [r[0] for r in df.select(error_reason(missing_key(), negative_amount())).collect()]
    assert got == [
        "missing_transaction_id; negative_amount",
        "missing_transaction_id",
        "negative_amount",
        "",
        "missing_transaction_id",
    ]


def test_parse_timestamp_any_session_zone(session):
    values = ["2030-03-04T22:30:00-05:00", "2030-03-04", "2030-03-04 01:02:03",
              "2026-05-01T04:50:32.145559Z", "2026-05-01T04:39:59.1+05:30", "03/04/2030",
              "2030-02-30T00:00:00Z", "1900000000", "", None, "not-a-date", "2030"]
    want = [dt.datetime(2030, 3, 5, 3, 30), dt.datetime(2030, 3, 4), dt.datetime(2030, 3, 4, 1, 2, 3),
            dt.datetime(2026, 5, 1, 4, 50, 32, 145559), dt.datetime(2026, 4, 30, 23, 9, 59, 100000),
            None, None, None, None, None, None, None]
    before = session.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
            session.conf.set("spark.sql.session.timeZone", zone)
            df = session.createDataFrame([(v,) for v in values], "x string")
            epoch = df.select(F.unix_micros(parse_timestamp("x"))).collect()
            got = [None if r[0] is None else dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=r[0])
                   for r in epoch]
            assert got == want, zone
            dates = [r[0] for r in df.select(utc_date(parse_timestamp("x"))).collect()]
            assert dates[0] == dt.date(2030, 3, 5)
            assert dates[4] == dt.date(2026, 4, 30)
    finally:
        session.conf.set("spark.sql.session.timeZone", before)


def test_same_instant_any_offset(session):
    values = ["2026-03-05T03:30:00Z", "2026-03-04T22:30:00-05:00", "2026-03-05T09:00:00+05:30",
              "2026-03-05 03:30:00", "2026-03-05T03:30:00+00:00"]
    got = set(one_column(session, values, lambda c: F.unix_micros(parse_timestamp(c))))
    assert len(got) == 1


def test_labels_and_status(session):
    labels = ["  Nordics ", "Nordics\t", "nordics", "   ", "", " Eye  Care"]
    assert one_column(session, labels, trim_label) == ["Nordics", "Nordics\t", "nordics", "", "", "Eye  Care"]
    statuses = [" PENDING ", "Cancelled", "COMPLETED", "on_hold", "", "ÉTAT"]
    assert one_column(session, statuses, normalize_status) == ["pending", "cancelled", "completed", "on_hold", "", "état"]


def test_parsers_at_the_edges_of_their_shapes(spark):
    from pyspark.sql import functions as F

    from feedforge.functions import cast_amount, cast_int, utc_date

    row = spark.range(1).select(
        cast_int(F.lit("12.5\u0085")).alias("int"),
        cast_amount(F.lit("1.00499999999999999999999")).alias("amount"),
        utc_date(F.lit("2400-01-01T23:59:59.999999Z").cast("timestamp")).cast("string").alias("date"),
    ).first()
    assert tuple(row) == (None, 1.0, "2400-01-01")
