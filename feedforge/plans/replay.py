"""Replay of the landing history: each landed file is one incremental batch, in landing order.

Applying batches one by one would take one upsert per file. Because the last batch
always wins, the same end state comes from one pass over all pending batches: per id,
the winner is the newest event among its valid rows in the last batch that holds any,
which is ``dedup_latest`` with the batch's landing order ranked before the event time.
That winner set is upserted once. A ledger table records the batches applied, so a
stopped replay, run again, applies exactly the batches not yet recorded; replaying an
applied batch changes no business value either, since it upserts the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedforge.operators.clock import run_started, run_time_column
from feedforge.operators.cleanse import dedup_latest, project_silver, standardize_and_cast
from feedforge.operators.quality import valid_rows
from feedforge.plans.incremental import run_bronze_stage, run_gold_stage, run_metrics
from feedforge.operators.quality import quarantine_rows
from feedforge.schema import KEY
from feedforge.tables import (
    Layers,
    append_table,
    ensure_namespace,
    merge_upsert,
    overwrite_table,
    table_exists,
)

BATCH_COLUMNS = ("landed_at", "source_file")
LEDGER_SUFFIX = "_applied_batches"


def ledger_name(layers: Layers) -> str:
    return layers.name(layers.silver + LEDGER_SUFFIX)


def pending_rows(
    spark: SparkSession, layers: Layers, feed: DataFrame, batch_columns: Sequence[str]
) -> DataFrame:
    """Feed rows whose batch the ledger does not list yet."""
    name = ledger_name(layers)
    if not table_exists(spark, name):
        return feed
    applied = spark.table(name).select(*batch_columns)
    return feed.join(applied, list(batch_columns), "left_anti")


def last_batch(rows: DataFrame, batch_columns: Sequence[str]) -> DataFrame:
    """The rows of the latest batch in landing order, found by a one-row aggregate."""
    latest = rows.agg(F.max(F.struct(*batch_columns)).alias("_b")).select("_b.*")
    return rows.join(latest, list(batch_columns), "left_semi")


def run_replay(
    spark: SparkSession,
    layers: Layers,
    feed: DataFrame,
    source_path: str | None = None,
    run_time: datetime | None = None,
    batch_columns: Sequence[str] = BATCH_COLUMNS,
) -> dict[str, int]:
    """Apply every pending batch of ``feed`` in landing order on top of stored Silver.

    Creates the schema and Silver when absent. Afterwards Bronze and Errors
    hold the last batch only, Silver holds every id's winner from the last batch with a
    valid row for it, Gold reflects the final Silver, and the ledger lists every batch.
    With no batch pending, only Gold is rebuilt. Returns the five row counts.
    """
    run_time = run_time or run_started()
    ensure_namespace(spark, layers)
    pending = pending_rows(spark, layers, feed, batch_columns)
    if table_exists(spark, layers.name(layers.errors)) and pending.isEmpty():
        run_gold_stage(spark, layers)  # the run before may have stopped just short of it
        return run_metrics(spark, layers).first().asDict()

    typed = standardize_and_cast(valid_rows(pending), run_time)
    winners = project_silver(dedup_latest(typed, KEY, priority=batch_columns))
    merge_upsert(spark, winners, layers, layers.silver, KEY, check_keys=False)

    newest = last_batch(pending, batch_columns)
    bronze = run_bronze_stage(spark, layers, newest, source_path, run_time)
    overwrite_table(spark, quarantine_rows(bronze, run_time), layers, layers.errors)

    applied = pending.select(*batch_columns).distinct().withColumn(
        "applied_at", run_time_column(run_time)
    )
    append_table(spark, applied, layers, layers.silver + LEDGER_SUFFIX)
    run_gold_stage(spark, layers)
    return run_metrics(spark, layers).first().asDict()
