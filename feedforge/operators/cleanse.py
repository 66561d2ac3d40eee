"""Typing, deduplication and the Silver projection.

``standardize_and_cast`` is one projection of built-in expressions. ``dedup_latest`` is a
``row_number() == 1`` filter over a window keyed on the id, which Spark plans with a
partial ``WindowGroupLimit`` before the shuffle: each map task keeps at most one row per id,
so even an id holding a large share of all rows sends only one row per task downstream.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedforge.functions.parsing import (
    amount_from_text,
    int_from_text,
    normalize_status,
    strip_blank,
    timestamp_from_text,
    trim_label,
    utc_date,
)
from feedforge.operators.clock import run_time_column
from feedforge.operators.quality import EXPECTATIONS, expect_or_drop
from feedforge.schema import KEY, SILVER_COLUMNS, SILVER_VALUE_COLUMNS

# Raw fields read from their text stripped of surrounding blanks, and how each is typed.
_FROM_STRIPPED = {
    "customer_id": int_from_text,
    "amount": amount_from_text,
    "quantity": int_from_text,
}
_LABELS = {"region": trim_label, "category": trim_label, "status": normalize_status}


def standardize_and_cast(df: DataFrame, run_time: datetime | Column | None = None) -> DataFrame:
    """Type and standardize every raw record in one pass; no row is dropped.

    ``timestamp`` is kept as text and followed by ``event_timestamp`` and ``event_date``;
    ids, amounts, quantities and labels are typed in place; ``processed_at`` is appended.
    Columns not named here pass through unchanged. Each text is stripped once, in a
    projection of its own, and every parser reads the stripped value.
    """
    stripped = [c for c in ("timestamp", *_FROM_STRIPPED) if c in df.columns]
    kept = [c for c in df.columns if c not in ("event_timestamp", "event_date", "processed_at")]
    staged = df.select(*kept, *[strip_blank(c).alias(f"_text_{c}") for c in stripped])
    out: list[Column] = []
    for name in kept:
        if name == "timestamp":
            ts = timestamp_from_text(F.col("_text_timestamp"))
            out += [F.col("timestamp"), ts.alias("event_timestamp"), utc_date(ts).alias("event_date")]
        elif name in _FROM_STRIPPED:
            out.append(_FROM_STRIPPED[name](F.col(f"_text_{name}")).alias(name))
        elif name in _LABELS:
            out.append(_LABELS[name](name).alias(name))
        else:
            out.append(F.col(name))
    out.append(run_time_column(run_time).alias("processed_at"))
    return staged.select(*out)


def latest_first(priority: Sequence[str] = ()) -> list[Column]:
    """Total order that picks a row per id: priority columns, then event time, newest first.

    Unknown event times lose. Remaining ties break on the other Silver values, descending,
    so the winner never depends on partitioning or input order; exact repeats tie harmlessly.
    """
    order = [F.col(c).desc_nulls_last() for c in priority]
    order.append(F.col("event_timestamp").desc_nulls_last())
    order += [F.col(c).desc_nulls_last() for c in SILVER_VALUE_COLUMNS if c != "event_timestamp"]
    return order


def dedup_latest(df: DataFrame, key: str | list[str] = KEY, priority: Sequence[str] = ()) -> DataFrame:
    """Keep one whole row per exact key value: the latest event, unknown times last.

    Keys are compared as stored: no trimming or case folding. NULL keys form one group.
    ``priority`` columns, when given, rank before the event time (for example the landing
    order of the batch each row came from).
    """
    window = Window.partitionBy(key).orderBy(*latest_first(priority))
    return df.withColumn("_pick", F.row_number().over(window)).filter("_pick = 1").drop("_pick")


def project_silver(df: DataFrame) -> DataFrame:
    """The Silver columns in Silver order; raw timestamp text and lineage are dropped."""
    return df.select(*SILVER_COLUMNS)


def to_silver(valid: DataFrame, run_time: datetime | Column | None = None) -> DataFrame:
    """Gated raw records to Silver rows: typed, one per id, in Silver column order."""
    return project_silver(dedup_latest(standardize_and_cast(valid, run_time)))


def silver_with_expectations(
    raw: DataFrame,
    run_time: datetime | Column | None = None,
    expectations=EXPECTATIONS,
) -> DataFrame:
    """Declarative Silver: type and deduplicate every raw record, then apply the expectations.

    Unlike ``to_silver`` the rules see the deduplicated row, so an id whose newest record
    has a negative amount disappears, and a winning ``-0.004`` is kept as 0.0.
    """
    typed = dedup_latest(standardize_and_cast(raw, run_time))
    return project_silver(expect_or_drop(typed, expectations))


def dedup_discards(typed_valid: DataFrame, key: str = KEY) -> DataFrame:
    """Per id with two or more valid records: rows seen, rows discarded, distinct versions.

    Versions compare the eight typed Silver values with NULL equal to NULL. Two hash
    aggregations, (id, values) then id, both combine map-side before their shuffle.
    """
    values = [c for c in SILVER_VALUE_COLUMNS]
    per_version = typed_valid.groupBy(key, *values).agg(F.count(F.lit(1)).alias("n"))
    per_id = per_version.groupBy(key).agg(
        F.sum("n").cast("long").alias("valid_rows"),
        F.count(F.lit(1)).alias("versions"),
    )
    return per_id.filter(F.col("valid_rows") >= 2).select(
        key,
        "valid_rows",
        (F.col("valid_rows") - 1).alias("discarded_rows"),
        "versions",
    )
