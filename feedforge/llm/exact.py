"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest. A new batch is reduced to one row per
digest, anti-joined with the index bucket by bucket (only the batch is shuffled), and what is
new is appended. Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedforge.llm.staging import is_key, staged, without_ids
from feedforge.workspace import fresh_dir

#: The white-space characters that don't count when texts are compared.
WHITE_SPACE = " \t\n\x0b\f\r"


def text_digest(text: Column) -> Column:
    """SHA-256 of the text in UTF-8 without white space, as 32 bytes; null counts as empty."""
    bare = F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "")
    return F.unhex(F.sha2(bare.cast("binary"), 256))


class DigestIndex:
    """The digests of all texts kept so far, each with the id of the document that was kept.

    ``folder`` must be a path that all executors share. Opening a folder that holds an index
    continues it; ``buckets`` must then be the count it was created with.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int):
        self.spark = spark
        self.table = f"digests_{uuid.uuid4().hex[:12]}"
        spark.sql(
            f"CREATE TABLE {self.table} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {int(buckets)} BUCKETS LOCATION '{folder}'"
        )
        self.buckets = int(buckets)

    def rows(self) -> DataFrame:
        return self.spark.table(self.table)

    def append_new(self, groups: DataFrame) -> None:
        """Append those rows of ``groups`` (digest, keep_id; no digest twice) not in the index."""
        fresh = groups.select("digest", "keep_id").join(
            self.rows().select("digest").hint("merge"), "digest", "left_anti"
        )
        fresh = staged(fresh, "new-digests")  # the table can't be read and appended to at once
        (
            fresh.repartition(self.buckets, "digest")
            .write.mode("append").format("parquet")
            .bucketBy(self.buckets, "digest").sortBy("digest").saveAsTable(self.table)
        )


def deduplicate(docs: DataFrame, index: DigestIndex | None = None) -> DataFrame:
    """Per document: doc_id, keep_id, group_size, kept and text_sha256, its digest in hex.

    Texts are equal when they are identical without white space. Of equal texts the one with
    most code points stays, then the smallest doc_id; a text that the index already holds is
    never kept again and keep_id names the earlier document. group_size counts the batch's
    rows of that text. Rows that repeat a doc_id count as that document and share its fate.
    An empty table gives no rows. Without an index a new one is made for this call.
    """
    spark = docs.sparkSession
    own = index is None
    if own:
        index = DigestIndex(spark, fresh_dir(spark, "digest-index"), int(spark.conf.get("spark.sql.shuffle.partitions")))
    rows = staged(
        docs.select("doc_id", text_digest(F.col("text")).alias("digest"), F.coalesce(F.length("text"), F.lit(0)).alias("size")),
        "digests",
    )
    best = F.min(F.struct((-F.col("size")).alias("shortness"), F.col("doc_id").isNull().alias("unnamed"), "doc_id"))
    groups = staged(
        rows.groupBy("digest").agg(best["doc_id"].alias("keep_id"), F.count(F.lit(1)).alias("group_size")), "digest-groups"
    )
    index.append_new(groups)
    decided = staged(groups.drop("keep_id").join(index.rows(), "digest"), "digest-decisions")
    if own:
        spark.sql(f"DROP TABLE {index.table}")  # only its name in the catalog; nothing opens this index again
    return rows.join(decided, "digest").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def without_copies(docs: DataFrame) -> DataFrame:
    """One row of each set of equal texts, the one that ``deduplicate`` keeps; columns unchanged.

    Where every row has a doc_id of its own, the ids to drop are enough. Otherwise rows that share one
    are told apart by their texts, and rows that repeat both are reduced to one of them; only such rows
    are shuffled with their texts.
    """
    if is_key(docs, "doc_id"):
        return without_ids(docs, deduplicate(docs).filter("NOT kept"))
    decided = deduplicate(docs).select("doc_id", "text_sha256", "kept", "group_size").filter("group_size > 1")
    counted = staged(decided.groupBy("doc_id", "text_sha256", "kept").agg(F.count(F.lit(1)).alias("times")), "copies")
    digest = F.lower(F.hex(text_digest(docs["text"])))

    def of(rows: DataFrame) -> tuple[DataFrame, Column]:
        own = rows.select(F.col("doc_id").alias("_copy_id"), F.col("text_sha256").alias("_copy_digest"))
        return own, docs["doc_id"].eqNullSafe(own["_copy_id"]) & (digest == own["_copy_digest"])

    repeated = counted.filter("kept AND times > 1")
    if repeated.isEmpty():
        return docs.join(*of(counted.filter("NOT kept")), "left_anti")
    once = docs.join(*of(counted.filter("NOT kept OR times > 1")), "left_anti")
    again = docs.join(*of(repeated), "left_semi").withColumn("_copy_digest", digest)
    return once.unionByName(again.dropDuplicates(["doc_id", "_copy_digest"]).drop("_copy_digest"))
