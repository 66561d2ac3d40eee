"""Rejected records loaded again after they were corrected, as if the batch had been right."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedforge.operators.clock import run_started
from feedforge.operators.cleanse import dedup_latest, project_silver, standardize_and_cast
from feedforge.operators.quality import quarantine_rows, valid_rows
from feedforge.plans.incremental import run_gold_stage
from feedforge.schema import KEY
from feedforge.tables import Layers, merge_upsert, overwrite_table


def reload_corrected(spark: SparkSession, layers: Layers, corrected: DataFrame, run_time: datetime | None = None) -> DataFrame:
    """Load those rows of ``corrected`` that pass the quality rules now; return Silver.

    ``corrected`` is all of Errors after the latest run, with corrections made. What still fails stays in
    Errors, with its time of rejection and the reasons that are left, and both Gold tables are rebuilt.

    A corrected record competes with what the same run loaded under its id, and the latest event wins, as
    in the run itself; it replaces rows of earlier runs whatever their event time. The run's own
    rows are those processed since its Bronze was written. Only ids of corrected records are
    written to Silver, and the same corrections can be loaded again without effect.
    """
    run_time = run_time or run_started()
    records = standardize_and_cast(valid_rows(corrected), run_time)
    silver = spark.table(layers.name(layers.silver))
    started = spark.table(layers.name(layers.bronze)).agg(F.min("_ingested_at")).first()[0]
    rivals = silver.filter(F.col("processed_at") >= F.lit(started)).join(records.select(KEY).distinct(), KEY, "left_semi")
    batch = dedup_latest(project_silver(records).unionByName(project_silver(rivals)))
    merge_upsert(spark, batch, layers, layers.silver, KEY, check_keys=False)
    overwrite_table(spark, quarantine_rows(corrected, F.col("quarantined_at")), layers, layers.errors)
    run_gold_stage(spark, layers)
    return spark.table(layers.name(layers.silver))
