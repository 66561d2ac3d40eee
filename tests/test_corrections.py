"""Corrected rejects against a run whose batch was right from the start."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from feedforge.plans.corrections import reload_corrected
from feedforge.plans.incremental import run_incremental_load
from feedforge.schema import RAW_FIELDS, SILVER_COLUMNS
from feedforge.tables import ensure_namespace, overwrite_table
from feedforge.workspace import fresh_layers
from tests.rows import spark_bag


def record(key, day, amount, status="paid"):
    return (key, f"2026-07-{day:02}T09:00:00Z", "7", "North", amount, "1", "Tea", status)


def test_corrected_rejects_load_as_if_they_had_been_right(spark):
    feed = [
        record("later", 1, "-5"), record("later", 2, "6"),  # the valid record is the later one
        record("earlier", 2, "-5"), record("earlier", 1, "6"),
        record("stored", 1, "-7"), record("alone", 1, "-8"), record("alone", 2, "-9"),
        record(None, 1, "-3"), record("other", 1, "4"), record("wrong", 1, "-1", "refund"),
    ]
    feed = spark.createDataFrame(feed, ", ".join(f"{c} string" for c in RAW_FIELDS))

    def corrected(rows):
        return rows.withColumn("amount", F.when(F.col("status") == "refund", F.col("amount")).otherwise(F.ltrim("amount", F.lit("-"))))

    results = []
    for batch in (feed, corrected(feed)):
        layers = fresh_layers(spark, "corrections")
        ensure_namespace(spark, layers)
        old = ("stored", dt.datetime(2026, 7, 9), dt.date(2026, 7, 9), 1, "South", 1.0, 1, "Tea", "paid", dt.datetime(2026, 7, 10))
        kinds = "string, timestamp, date, int, string, double, int, string, string, timestamp".split(", ")
        prior = spark.createDataFrame([old], ", ".join(f"{c} {k}" for c, k in zip(SILVER_COLUMNS, kinds)))
        overwrite_table(spark, prior, layers, layers.silver)
        run_incremental_load(spark, layers, batch, "feed")
        results.append(layers)
    late, right = results
    tables = {late.silver: SILVER_COLUMNS[:-1], late.errors: [*RAW_FIELDS, "error_reason"], late.gold_revenue: None, late.gold_units: None}
    for _ in range(2):
        reload_corrected(spark, late, corrected(spark.table(late.name(late.errors))))
        for table, columns in tables.items():
            assert spark_bag(spark.table(late.name(table)), columns) == spark_bag(spark.table(right.name(table)), columns), table
    assert spark.table(late.name(late.errors)).count() == 2
