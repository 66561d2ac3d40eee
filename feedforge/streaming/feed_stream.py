"""The feed as a stream of landed files, kept flowing into Bronze, Errors, Silver and Gold.

* Bronze and Errors are appended through Spark's Parquet file sink. Its commit log in the
  checkpoint makes every micro-batch land exactly once, across stops and restarts.
* Silver is upserted per micro-batch with ``foreachBatch``, which writes only the micro-batch. A row
  carries the landing order of the file it came from, and of the rows of an id the one from the
  latest file counts, then the one with the newest event. So the end state is that of applying the
  files in landing order, however files are grouped into micro-batches or in whatever order they
  arrive. Of rows that rank equal, the first written one stays, so a micro-batch that is applied
  twice changes nothing.
* Gold is rebuilt from Silver after each Silver upsert.
* ``drop_repeats`` keeps repeated records and redelivered files out of any of them.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from feedforge.operators.cleanse import dedup_latest, standardize_and_cast
from feedforge.operators.quality import quarantine_rows, valid_rows
from feedforge.plans.incremental import MOST_LOADS, run_gold_stage
from feedforge.schema import KEY, RAW_SCHEMA, SILVER_COLUMNS
from feedforge.tables import LOAD, Layers, ensure_namespace, keep_latest, loads, merge_upsert, overwrite_table, stored

# Landed feed records: the raw text fields plus the file each came from and its landing time.
FEED_SCHEMA = T.StructType(
    [
        *RAW_SCHEMA.fields,
        T.StructField("source_file", T.StringType(), True),
        T.StructField("landed_at", T.TimestampType(), True),
    ]
)

BATCH_LANDED = "_batch_landed_at"
BATCH_FILE = "_batch_source_file"
#: What decides between the stored rows of one id.
LATER_FILE_FIRST = (
    f"{BATCH_LANDED} DESC NULLS LAST, {BATCH_FILE} DESC NULLS LAST, event_timestamp DESC NULLS LAST, {LOAD}"
)


def read_feed_stream(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    schema: T.StructType = FEED_SCHEMA,
    max_files_per_trigger: int = 1,
) -> DataFrame:
    """Stream the files landing under ``path`` under a fixed schema, oldest files first."""
    reader = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("recursiveFileLookup", True)
    )
    if fmt == "json":
        reader = reader.option("multiLine", True)
    return reader.format(fmt).load(path)


def files_per_batch(spark: SparkSession, path: str, batches: int) -> int:
    """How many files each micro-batch takes to catch up with all files under ``path`` in ``batches``.

    A micro-batch has costs of its own, and Gold is rebuilt from all of Silver after it. With a fixed
    number of files each, a long backlog pays them so often that its time grows with its square.
    """
    landed = spark.read.schema(FEED_SCHEMA).option("recursiveFileLookup", True).parquet(path)
    return max(1, math.ceil(len(landed.inputFiles()) / batches))


def _run(query: StreamingQuery) -> StreamingQuery:
    query.awaitTermination()
    return query


def drop_repeats(stream: DataFrame, delay: str = "1 day") -> DataFrame:
    """The stream without rows that equal an earlier one in every column, NULL equal to NULL.

    Repeats share their landing time, so rows are only remembered until files that landed ``delay``
    later have come. What the stream remembers depends on how much lands in that time, not on its length.
    Files must come in about the order they landed: rows that come later than ``delay`` are left out.
    """
    return stream.withWatermark("landed_at", delay).dropDuplicates(FEED_SCHEMA.fieldNames())


def start_bronze_append(
    stream: DataFrame, path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append every micro-batch to Bronze at ``path`` with ``_ingested_at``, its batch time."""
    writer = (
        stream.withColumn("_ingested_at", F.current_timestamp())
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if available_now:
        return _run(writer.trigger(availableNow=True).start(path))
    return writer.start(path)


def start_quarantine_append(stream: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Append each micro-batch's rejected records to Errors at ``path`` with their reason."""
    rejected = quarantine_rows(stream, F.current_timestamp())
    writer = (
        rejected.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
    )
    return _run(writer.start(path))


def seed_stream_silver(spark: SparkSession, layers: Layers, silver: DataFrame) -> DataFrame:
    """Store ``silver`` as the streamed Silver, ranked before every landed file."""
    ensure_namespace(spark, layers)
    seeded = silver.select(*SILVER_COLUMNS).withColumn(
        BATCH_LANDED, F.lit(None).cast("timestamp")
    ).withColumn(BATCH_FILE, F.lit(None).cast("string"))
    return overwrite_table(spark, seeded, layers, layers.silver)


def upsert_later_files(spark: SparkSession, layers: Layers, batch: DataFrame) -> DataFrame:
    """Upsert one micro-batch of feed rows into Silver, the later-landed row winning.

    Per id, the newest valid row from the latest file of the batch is written. Whether it or a
    stored row counts is decided on reading, so nothing stored is read here.
    """
    typed = standardize_and_cast(valid_rows(batch), F.current_timestamp())
    picked = dedup_latest(typed, KEY, priority=("landed_at", "source_file"))
    order = [F.col("landed_at").alias(BATCH_LANDED), F.col("source_file").alias(BATCH_FILE)]
    rows = picked.select(*SILVER_COLUMNS, *order)
    return merge_upsert(spark, rows, layers, layers.silver, KEY, check_keys=False, order=LATER_FILE_FIRST)


def start_silver_upsert(
    spark: SparkSession,
    stream: DataFrame,
    layers: Layers,
    checkpoint: str,
    after_batch: Callable[[SparkSession, Layers], None] | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep Silver current from the stream: gate, type, dedup and upsert each micro-batch.

    ``after_batch`` runs after each micro-batch, for example to rebuild Gold. After ``MOST_LOADS``
    micro-batches their rows are written together, so neither storage nor reads grow with the
    number of micro-batches.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        upsert_later_files(spark, layers, batch)
        if len(loads(spark, stored(spark, layers.name(layers.silver)))) > MOST_LOADS:
            keep_latest(spark, layers, layers.silver)
        if after_batch is not None:
            after_batch(spark, layers)

    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    if available_now:
        return _run(writer.trigger(availableNow=True).start())
    return writer.start()


def rebuild_gold(spark: SparkSession, layers: Layers) -> None:
    """Replace both Gold tables from the streamed Silver, keeping one earlier state for readers."""
    run_gold_stage(spark, layers)
    for table in (layers.gold_revenue, layers.gold_units):
        keep_latest(spark, layers, table)


def stored_silver(spark: SparkSession, layers: Layers) -> DataFrame:
    """The streamed Silver without its landing-order columns."""
    return spark.table(layers.name(layers.silver)).select(*SILVER_COLUMNS)


def register_sink(spark: SparkSession, layers: Layers, table: str, path: str) -> DataFrame:
    """Name a file sink's folder as a table; reads see only committed micro-batches."""
    ensure_namespace(spark, layers)
    spark.sql(f"CREATE OR REPLACE VIEW {layers.name(table)} AS SELECT * FROM parquet.`{path}`")
    return spark.table(layers.name(table))
