"""Lineage and audit columns stamped on the rows of one run."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedforge.operators.clock import run_time_column
from feedforge.schema import RAW_FIELDS


def audit_columns(
    df: DataFrame, source_path: str | None, run_time: datetime | Column | None = None
) -> DataFrame:
    """Add ``_source_file`` (the path the run was given) and ``_ingested_at`` (the run time).

    Both are one value for every row of the run: the path is the argument, not each row's
    own file. With ``source_path`` None only ``_ingested_at`` is added.
    """
    if source_path is not None:
        df = df.withColumn("_source_file", F.lit(source_path))
    return df.withColumn("_ingested_at", run_time_column(run_time))


def bronze_rows(
    df: DataFrame, source_path: str | None, run_time: datetime | Column | None = None
) -> DataFrame:
    """The eight raw fields, untouched, plus the two lineage columns."""
    return audit_columns(df.select(*RAW_FIELDS), source_path, run_time)
