"""Reports on the buying accounts in Silver: how concentrated they are and how many return."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedforge.operators.summaries import exact_money_sum
from feedforge.workspace import shared_root


def customer_concentration(silver: DataFrame) -> DataFrame:
    """Each account's share of rows and revenue, largest revenue first, with running shares.

    Amounts that are NULL, NaN or infinite count as 0; rows without an account are left out.
    Accounts are range-sorted and checkpointed, then ranks and running sums are taken inside
    each partition and shifted by the totals of the partitions before it, so no task sees all
    accounts. Only one row of totals per partition is broadcast.
    """
    finite = F.when(F.abs("amount") < float("inf"), F.col("amount"))  # NaN sorts above infinity
    accounts = (
        silver.filter(F.col("customer_id").isNotNull())
        .select("customer_id", finite.alias("amount"))
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("transaction_count"),
            F.coalesce(exact_money_sum("amount"), F.lit(0.0)).alias("total_revenue"),
        )
    )
    shared_root(silver.sparkSession)  # all passes below must see the same partitions
    ranked = accounts.orderBy(F.desc("total_revenue"), "customer_id").checkpoint(eager=True)
    tagged = ranked.withColumns({"_part": F.spark_partition_id(), "_row": F.monotonically_increasing_id()})

    measures = {"accounts": F.lit(1), "rows": F.col("transaction_count"), "revenue": F.col("total_revenue")}
    sizes = tagged.groupBy("_part").agg(*[F.sum(c).alias(m) for m, c in measures.items()])
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_part",
        *[F.coalesce(F.sum(m).over(before), F.lit(0)).alias(f"{m}_before") for m in measures],
        *[F.sum(m).over(Window.partitionBy()).alias(f"{m}_in_all") for m in measures],
    )
    so_far = Window.partitionBy("_part").orderBy("_row").rowsBetween(Window.unboundedPreceding, 0)
    running = {f"{m}_so_far": F.sum(c).over(so_far) + F.col(f"{m}_before") for m, c in measures.items()}
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumns(running)
        .select(
            "customer_id",
            F.col("accounts_so_far").alias("revenue_rank"),
            "transaction_count",
            "total_revenue",
            (F.col("transaction_count") / F.col("rows_in_all")).alias("row_share"),
            F.try_divide("total_revenue", "revenue_in_all").alias("revenue_share"),
            (F.col("rows_so_far") / F.col("rows_in_all")).alias("cumulative_row_share"),
            F.try_divide("revenue_so_far", "revenue_in_all").alias("cumulative_revenue_share"),
        )
    )


def customer_retention(silver: DataFrame) -> DataFrame:
    """Per month of first purchase and months since: accounts active then, and their share.

    Rows are cut to one per account and month before anything else is compared. Rows without
    an account or an event date are left out; every status counts.
    """
    months = (
        silver.filter("customer_id IS NOT NULL AND event_date IS NOT NULL")
        .select("customer_id", F.trunc("event_date", "month").alias("month"))
        .distinct()
    )
    first = F.min("month").over(Window.partitionBy("customer_id"))
    since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    active = (
        months.withColumn("cohort_month", first)
        .groupBy("cohort_month", since.alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    # Every account of a cohort is active in the cohort's own month.
    joined = F.max(F.when(F.col("months_since") == 0, F.col("active_customers")))
    return active.withColumn("cohort_customers", joined.over(Window.partitionBy("cohort_month"))).select(
        "cohort_month",
        "months_since",
        "cohort_customers",
        "active_customers",
        (F.col("active_customers") / F.col("cohort_customers")).alias("retention"),
    )


def category_affinity(silver: DataFrame) -> DataFrame:
    """Which categories the same accounts buy, and how much more often than by chance.

    One row per ordered pair of different categories that some account bought both of. Accounts with the
    same set of categories are counted together before any pairs are formed, so the pairs depend on the
    number of different sets, not of accounts. Rows without an account or category are left out.
    """
    bought = silver.filter("customer_id IS NOT NULL AND category IS NOT NULL").groupBy("customer_id")
    sets = bought.agg(F.array_sort(F.collect_set("category")).alias("_set")).groupBy("_set").agg(F.count(F.lit(1)).alias("accounts"))
    single = sets.select(F.explode("_set").alias("category"), "accounts").groupBy("category").agg(F.sum("accounts").alias("category_accounts"))
    pairs = (
        sets.select(F.explode("_set").alias("category"), "_set", "accounts")
        .select("category", F.explode("_set").alias("other_category"), "accounts")
        .filter("category <> other_category")
        .groupBy("category", "other_category")
        .agg(F.sum("accounts").alias("both_accounts"))
    )
    other = single.toDF("other_category", "other_accounts")
    everyone = sets.agg(F.sum("accounts").alias("everyone"))  # one row
    confidence = F.col("both_accounts") / F.col("category_accounts")
    return pairs.join(single, "category").join(other, "other_category").join(F.broadcast(everyone)).select(
        "category", "other_category", "category_accounts", "both_accounts", confidence.alias("confidence"),
        (confidence * F.col("everyone") / F.col("other_accounts")).alias("lift"),
    )


def daily_buyers(silver: DataFrame) -> DataFrame:
    """A summary per event date: rows, and a sketch of the accounts that bought, of at most 16 KB.

    Sketches of any dates can be merged, so summaries can be stored as days close and be combined later.
    """
    known = silver.filter("event_date IS NOT NULL AND customer_id IS NOT NULL")
    return known.groupBy("event_date").agg(
        F.hll_sketch_agg("customer_id", 14).alias("buyers"), F.count(F.lit(1)).alias("transaction_count")
    )


def buyers_in_periods(daily: DataFrame) -> DataFrame:
    """Different accounts on each date, in the 30 days that end with it, and up to it, from ``daily_buyers``.

    The counts are estimates, usually within 1 %. The window sees one small row per calendar date.
    """
    day = F.unix_date("event_date")
    month = Window.orderBy(day).rangeBetween(-29, 0)
    so_far = Window.orderBy(day).rangeBetween(Window.unboundedPreceding, 0)
    return daily.select(
        "event_date",
        F.hll_sketch_estimate("buyers").alias("buyers_1_day"),
        F.hll_sketch_estimate(F.hll_union_agg("buyers").over(month)).alias("buyers_30_days"),
        F.hll_sketch_estimate(F.hll_union_agg("buyers").over(so_far)).alias("buyers_to_date"),
        "transaction_count",
    )
