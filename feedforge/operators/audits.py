"""Checks and diffs over stored layers, each one aggregation or one keyed join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedforge.functions.rules import missing_key
from feedforge.schema import KEY, SILVER_VALUE_COLUMNS


def silver_key_audit(silver: DataFrame, key: str = KEY) -> DataFrame:
    """One row: Silver rows, distinct ids, blank ids, and ``keys_ok`` when ids are unique and set.

    Distinct ids are counted by grouping on the id (combined map-side), never by
    gathering ids in one place.
    """
    per_id = silver.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    counts = per_id.agg(
        F.sum("n").cast("long").alias("silver_rows"),
        F.count(F.lit(1)).alias("distinct_ids"),
        F.sum(F.when(missing_key(key), F.col("n")).otherwise(0)).cast("long").alias("blank_ids"),
    ).select(
        F.coalesce("silver_rows", F.lit(0)).cast("long").alias("silver_rows"),
        "distinct_ids",
        F.coalesce("blank_ids", F.lit(0)).cast("long").alias("blank_ids"),
    )
    return counts.withColumn(
        "keys_ok", (F.col("silver_rows") == F.col("distinct_ids")) & (F.col("blank_ids") == 0)
    )


def gold_silver_reconciliation(silver: DataFrame, revenue: DataFrame, units: DataFrame) -> DataFrame:
    """One row checking that both Gold tables account for every Silver row and unit.

    The three inputs are stacked into one narrow table and summed in a single aggregation.
    """
    zero = F.lit(None).cast("long")
    parts = [
        silver.select(
            F.lit(1).cast("long").alias("s_rows"),
            F.col("quantity").cast("long").alias("s_units"),
            zero.alias("r_count"),
            zero.alias("u_count"),
            zero.alias("g_units"),
        ),
        revenue.select(zero.alias("s_rows"), zero.alias("s_units"),
                       F.col("transaction_count").cast("long").alias("r_count"),
                       zero.alias("u_count"), zero.alias("g_units")),
        units.select(zero.alias("s_rows"), zero.alias("s_units"), zero.alias("r_count"),
                     F.col("transaction_count").cast("long").alias("u_count"),
                     F.col("total_units_sold").cast("long").alias("g_units")),
    ]
    stacked = parts[0].unionByName(parts[1]).unionByName(parts[2])
    totals = stacked.agg(
        F.coalesce(F.sum("s_rows"), F.lit(0)).cast("long").alias("silver_rows"),
        F.coalesce(F.sum("r_count"), F.lit(0)).cast("long").alias("revenue_count_total"),
        F.coalesce(F.sum("u_count"), F.lit(0)).cast("long").alias("units_count_total"),
        F.sum("s_units").cast("long").alias("silver_units"),
        F.sum("g_units").cast("long").alias("gold_units"),
    )
    same_units = F.col("gold_units").eqNullSafe(F.col("silver_units"))
    ok = (
        (F.col("revenue_count_total") == F.col("silver_rows"))
        & (F.col("units_count_total") == F.col("silver_rows"))
        & same_units
    )
    return totals.withColumn("reconciled", ok)


def stale_overrides(batch: DataFrame, stored: DataFrame, key: str = KEY) -> DataFrame:
    """Stored rows an upsert of ``batch`` replaces with an older or unknown event time."""
    old = stored.select(key, F.col("event_timestamp").alias("stored_event_timestamp"))
    new = batch.select(key, F.col("event_timestamp").alias("new_event_timestamp"))
    joined = old.join(new, key, "inner")
    older = F.col("new_event_timestamp").isNull() | (
        F.col("new_event_timestamp") < F.col("stored_event_timestamp")
    )
    return joined.filter(F.col("stored_event_timestamp").isNotNull() & older)


def _same_values(values: list[str]) -> Column:
    same = F.lit(True)
    for c in values:
        same = same & F.col(f"l.{c}").eqNullSafe(F.col(f"r.{c}"))
    return same


def silver_diff(
    left: DataFrame,
    right: DataFrame,
    left_label: str,
    right_label: str,
    key: str = KEY,
    values: tuple[str, ...] = SILVER_VALUE_COLUMNS,
) -> DataFrame:
    """Ids present on one side only, or on both with any differing value (NULL = NULL, NaN = NaN).

    One full outer join on the id; NULL ids never match, so each is reported on its side.

    Columns: the key and ``side`` (``<left>_only``, ``<right>_only`` or ``different``).
    """
    l = left.select(key, *values, F.lit(True).alias("_in")).alias("l")
    r = right.select(key, *values, F.lit(True).alias("_in")).alias("r")
    joined = l.join(r, F.col(f"l.{key}") == F.col(f"r.{key}"), "full_outer")
    side = (
        F.when(F.col("r._in").isNull(), F.lit(f"{left_label}_only"))
        .when(F.col("l._in").isNull(), F.lit(f"{right_label}_only"))
        .when(~_same_values(list(values)), F.lit("different"))
    )
    return joined.select(
        F.coalesce(F.col(f"l.{key}"), F.col(f"r.{key}")).alias(key), side.alias("side")
    ).filter(F.col("side").isNotNull())


def late_arrivals_by_file(typed_valid: DataFrame, late_after_days: int = 1) -> DataFrame:
    """Per landed file: valid rows, rows whose event is older than the landing by more than
    ``late_after_days`` days, rows whose event time does not read, and the largest lag.

    Late rows matter because the last batch always wins: a late file can replace a newer
    stored event with an older one. One hash aggregation keyed on the file.
    """
    lag_seconds = F.unix_seconds("landed_at") - F.unix_seconds("event_timestamp")
    late = lag_seconds > F.lit(late_after_days * 86_400)
    return typed_valid.groupBy("source_file", "landed_at").agg(
        F.count(F.lit(1)).alias("valid_rows"),
        F.count_if(F.coalesce(late, F.lit(False))).alias("late_rows"),
        F.count_if(F.col("event_timestamp").isNull()).alias("unreadable_time_rows"),
        F.floor(F.max(lag_seconds) / F.lit(86_400)).cast("long").alias("max_lag_days"),
    )
