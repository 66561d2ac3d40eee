"""Intermediate results written once to shared storage, so later steps never recompute them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedforge.workspace import fresh_dir


def staged(df: DataFrame, label: str) -> DataFrame:
    """The same rows, written as Parquet to a new folder under the shared root and read back.

    This cuts the lineage in a way that survives lost executors, and gives Spark exact sizes
    for its choice of joins.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def without_ids(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is not among those of ``dropped``; columns unchanged.

    Only the ids to drop travel to the documents, which are usually the smaller part. They are
    written first, so that Spark knows their size and shuffles no texts to drop a few.
    """
    ids = staged(dropped.selectExpr("doc_id AS _dropped_id").distinct(), "dropped-ids")
    return docs.join(ids, docs["doc_id"] == ids["_dropped_id"], "left_anti")


def is_key(rows: DataFrame, name: str) -> bool:
    """Whether every row has a value of its own in the column ``name``."""
    counts = rows.groupBy(name).agg(F.count(F.lit(1)).alias("_n"))
    return counts.filter((F.col("_n") > 1) | F.col(name).isNull()).isEmpty()


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """The rows with a ``_number`` of their own that rises with ``order``; nulls come last."""
    ranked = rows.orderBy(*[F.col(c).asc_nulls_last() for c in order])
    return staged(ranked.withColumn("_number", F.monotonically_increasing_id()), "numbered-rows")
