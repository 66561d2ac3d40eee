"""A lasting history of rejected records, since every run replaces the Errors table.

After a run, its Errors are appended to the history under the name of the run's batch, and
then the run itself is listed. Readers take, for each batch, the rejects of its latest listed
run. So a batch that runs again replaces its earlier entries without rewriting them, a batch
without rejects left shows none, and entries of a run that stopped half-way are never seen.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedforge.operators.clock import run_started
from feedforge.plans.incremental import run_incremental_load
from feedforge.tables import Layers, append_table

ENTRIES_SUFFIX = "_history"
RUNS_SUFFIX = "_history_runs"


def enter_rejects(spark: SparkSession, layers: Layers, batch: str, run_time: datetime) -> None:
    """Enter the rejects that the run of ``run_time`` left in Errors under the batch's name."""
    errors = spark.table(layers.name(layers.errors)).withColumn("_batch", F.lit(batch))
    append_table(spark, errors, layers, layers.errors + ENTRIES_SUFFIX)
    run = spark.createDataFrame([(batch, run_time)], "_batch string, quarantined_at timestamp")
    append_table(spark, run, layers, layers.errors + RUNS_SUFFIX)


def run_load_with_history(
    spark: SparkSession, layers: Layers, batch: DataFrame, batch_name: str, source_path: str | None = None
) -> dict[str, int]:
    """One incremental run whose rejects also enter the history."""
    run_time = run_started()
    counts = run_incremental_load(spark, layers, batch, source_path, run_time)
    enter_rejects(spark, layers, batch_name, run_time)
    return counts


def rejects_so_far(spark: SparkSession, layers: Layers) -> DataFrame:
    """The rejects of every batch, each as its latest run left them, with that run's time."""
    runs = spark.table(layers.name(layers.errors + RUNS_SUFFIX))
    latest = runs.groupBy("_batch").agg(F.max("quarantined_at").alias("quarantined_at"))
    entries = spark.table(layers.name(layers.errors + ENTRIES_SUFFIX))
    return entries.join(latest, ["_batch", "quarantined_at"], "left_semi").drop("_batch")
