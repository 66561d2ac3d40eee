"""Erasing the records of given accounts from every stored layer, as privacy requests demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedforge.functions.parsing import cast_int
from feedforge.plans.errors_log import ENTRIES_SUFFIX
from feedforge.plans.incremental import run_gold_stage
from feedforge.tables import Layers, keep_latest, overwrite_table, table_exists


def without_accounts(rows: DataFrame, accounts: DataFrame) -> DataFrame:
    """``rows`` without those of ``accounts`` (customer_id), which may also be written as text.

    Rows whose account is null or can't be read as a number stay.
    """
    as_text = dict(rows.dtypes)["customer_id"] == "string"
    own = cast_int(F.col("customer_id")) if as_text else F.col("customer_id")
    erased = accounts.select(F.col("customer_id").cast("int").alias("_erased")).distinct()
    return rows.withColumn("_account", own).join(erased, F.col("_account") == F.col("_erased"), "left_anti").drop("_account")


def known_size(accounts: DataFrame) -> DataFrame:
    """The distinct ``accounts``, cached, so that Spark knows how few they are.

    It then sends them to the rows of each table, instead of shuffling whole tables by account.
    """
    distinct = accounts.select("customer_id").distinct().persist()
    distinct.count()
    return distinct


def erase_customers(spark: SparkSession, layers: Layers, accounts: DataFrame) -> DataFrame:
    """Erase all records of ``accounts`` (customer_id) and correct the summaries; return Silver.

    Bronze, Errors, Silver and, where it is kept, the history of rejects lose the accounts' rows. All
    earlier states of the tables are dropped too, so no load can be taken back afterwards. Erasing
    the same accounts again changes nothing, so a run that stopped half-way is simply repeated.
    """
    tables = [layers.bronze, layers.errors, layers.silver, layers.errors + ENTRIES_SUFFIX]
    accounts = known_size(accounts)
    for table in [t for t in tables if table_exists(spark, layers.name(t))]:
        overwrite_table(spark, without_accounts(spark.table(layers.name(table)), accounts), layers, table)
        keep_latest(spark, layers, table, keep=1)
    accounts.unpersist()
    run_gold_stage(spark, layers)
    for table in (layers.gold_revenue, layers.gold_units):
        keep_latest(spark, layers, table, keep=1)
    return spark.table(layers.name(layers.silver))
