"""The incremental flow: Bronze snapshot, quality gate, Silver upsert, Gold rebuild.

Each stage reads only stored tables and writes its own, so the stages can run as one call
or as separately scheduled jobs, and every stage can be repeated: Bronze, Errors and Gold
are replaced, and Silver is upserted on ``transaction_id``, so re-running a batch adds no
duplicate and changes no business value. A run that stops between stages leaves every
table it wrote readable; running the same batch again repairs the rest.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from feedforge.operators.clock import run_started
from feedforge.operators.cleanse import to_silver
from feedforge.operators.quality import quarantine_rows, valid_rows
from feedforge.operators.summaries import gold_cells, revenue_from_cells, stack_gold, units_from_cells
from feedforge.schema import KEY, RAW_FIELDS
from feedforge.sources.lineage import audit_columns
from feedforge.sources.readers import read_raw
from feedforge.tables import Layers, ensure_namespace, keep_latest, loads, merge_upsert, overwrite_table, row_counts, stored

#: Upserts that Silver holds side by side before they are written together.
MOST_LOADS = 20

LANDED = "landed_transactions"


def run_setup_stage(spark: SparkSession, layers: Layers, raw: DataFrame) -> DataFrame:
    """Create the schema when absent and land the raw input for the Bronze stage.

    The input replaces what was landed before in one step, so a failed setup can be repeated.
    """
    ensure_namespace(spark, layers)
    return overwrite_table(spark, raw.select(*RAW_FIELDS), layers, LANDED)


def run_bronze_stage_from_landed(spark: SparkSession, layers: Layers) -> DataFrame:
    """Replace Bronze with the input that the setup stage landed."""
    ensure_namespace(spark, layers)
    return run_bronze_stage(spark, layers, spark.table(layers.name(LANDED)), layers.data_dir(LANDED))


def run_bronze_stage(
    spark: SparkSession,
    layers: Layers,
    batch: DataFrame,
    source_path: str | None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Replace Bronze with the batch plus ``_source_file`` and ``_ingested_at``.

    The batch's columns are stored untouched. Returns Bronze as read back from storage.
    """
    ensure_namespace(spark, layers)
    return overwrite_table(spark, audit_columns(batch, source_path, run_time or run_started()), layers, layers.bronze)


def run_bronze_stage_from_files(
    spark: SparkSession,
    layers: Layers,
    source_path: str,
    fmt: str = "json",
    run_time: datetime | None = None,
) -> DataFrame:
    """Read landed files of one format under the raw schema and replace Bronze."""
    batch = read_raw(spark, source_path, fmt, multi_line_csv=(fmt == "csv"))
    return run_bronze_stage(spark, layers, batch, source_path, run_time)


def run_silver_stage(spark: SparkSession, layers: Layers, run_time: datetime | None = None) -> DataFrame:
    """Gate stored Bronze into Errors and upsert its typed, deduplicated valid rows.

    Returns Silver after the upsert. Bronze and Gold are not touched. Only the batch is written to
    Silver; after ``MOST_LOADS`` upserts, all but the latest are written together.
    """
    run_time = run_time or run_started()
    ensure_namespace(spark, layers)
    bronze = spark.table(layers.name(layers.bronze))
    overwrite_table(spark, quarantine_rows(bronze, run_time), layers, layers.errors)
    batch = to_silver(valid_rows(bronze), run_time)
    # The batch is one row per valid id by construction, so the key check is not needed.
    merge_upsert(spark, batch, layers, layers.silver, KEY, check_keys=False)
    if len(loads(spark, stored(spark, layers.name(layers.silver)))) > MOST_LOADS:
        keep_latest(spark, layers, layers.silver)
    return spark.table(layers.name(layers.silver))


def run_gold_stage(spark: SparkSession, layers: Layers) -> DataFrame:
    """Rebuild both Gold summaries from one pass over all of stored Silver; return them stacked."""
    ensure_namespace(spark, layers)
    cells = gold_cells(spark.table(layers.name(layers.silver))).persist()
    try:
        revenue = overwrite_table(spark, revenue_from_cells(cells), layers, layers.gold_revenue)
        units = overwrite_table(spark, units_from_cells(cells), layers, layers.gold_units)
    finally:
        cells.unpersist()
    return stack_gold(revenue, units)


def run_metrics(spark: SparkSession, layers: Layers) -> DataFrame:
    """The five counts a run reports, computed from the stored tables in one job."""
    return row_counts(
        spark,
        {
            "bronze_rows": layers.name(layers.bronze),
            "error_rows": layers.name(layers.errors),
            "silver_rows": layers.name(layers.silver),
            "revenue_categories": layers.name(layers.gold_revenue),
            "regions": layers.name(layers.gold_units),
        },
    )


class StopBeforeGold(RuntimeError):
    """Raised by a run told to stop after the Silver upsert, as a failure would."""


def run_incremental_load(
    spark: SparkSession,
    layers: Layers,
    batch: DataFrame,
    source_path: str | None = None,
    run_time: datetime | None = None,
    stop_before_gold: bool = False,
) -> dict[str, int]:
    """One incremental run over a batch of raw records; returns the five row counts.

    Creates the schema and Silver when absent, replaces Bronze and Errors, upserts
    Silver and rebuilds both Gold tables from all of Silver. Rejected rows never fail the
    run. ``stop_before_gold`` ends the run after the upsert by raising ``StopBeforeGold``.
    """
    run_time = run_time or run_started()
    run_bronze_stage(spark, layers, batch, source_path, run_time)
    run_silver_stage(spark, layers, run_time)
    if stop_before_gold:
        raise StopBeforeGold("run stopped after the Silver upsert")
    run_gold_stage(spark, layers)
    return run_metrics(spark, layers).first().asDict()


def run_incremental_load_from_files(
    spark: SparkSession,
    layers: Layers,
    source_path: str,
    fmt: str = "json",
    run_time: datetime | None = None,
) -> dict[str, int]:
    """The incremental run fed landed files; an unknown format fails before any write."""
    batch = read_raw(spark, source_path, fmt, multi_line_csv=(fmt == "csv"))
    return run_incremental_load(spark, layers, batch, source_path, run_time)
