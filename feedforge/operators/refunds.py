"""Matching refunds to the sales they belong to."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedforge.schema import KEY

_SALE = ("event_timestamp", KEY, "amount")


def latest_sale_before(refunds: DataFrame, sales: DataFrame) -> DataFrame:
    """``refunds`` with ``sale``: the account's latest sale in the category at or before the refund.

    Both have customer_id, category and event_timestamp. Among sales of one time the greatest id
    counts; rows with a null in any of the three match nothing. The time line of an account and
    category is cut into hours. Each hour's latest sale is carried on to later hours first, so that only
    the rows within one hour meet in a task, even where one account holds a third of all rows.
    """
    place = ["customer_id", "category", "_hour"]
    hour = F.date_trunc("hour", "event_timestamp").alias("_hour")
    known = F.col("customer_id").isNotNull() & F.col("category").isNotNull() & F.col("event_timestamp").isNotNull()
    sold = sales.filter(known).select("*", hour, F.struct(*_SALE).alias("sale"))
    asked = refunds.filter(known).select("*", hour)

    hourly = sold.groupBy(*place).agg(F.max("sale").alias("sale"))
    hours = hourly.unionByName(asked.select(*place).distinct(), allowMissingColumns=True).groupBy(*place).agg(F.max("sale").alias("sale"))
    earlier = Window.partitionBy("customer_id", "category").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.withColumn("_carried", F.max("sale").over(earlier)).drop("sale")

    both = asked.withColumn("_refund", F.lit(True)).unionByName(sold.select(*place, "event_timestamp", "sale"), allowMissingColumns=True)
    so_far = Window.partitionBy(*place).orderBy("event_timestamp").rangeBetween(Window.unboundedPreceding, 0)
    within = both.withColumn("sale", F.max("sale").over(so_far)).filter("_refund").drop("_refund")
    found = within.join(carried, place, "left").withColumn("sale", F.coalesce("sale", "_carried")).drop("_carried", "_hour")
    return found.unionByName(refunds.filter(~known), allowMissingColumns=True)


def match_refunds(refunds: DataFrame, sales: DataFrame) -> DataFrame:
    """The sale each refund belongs to: that of its own transaction id, else of its account and category.

    ``refunds`` are typed feed rows and ``sales`` Silver rows. Equal refunds are one. ``matched_by`` is
    'transaction_id', 'account', or null where no sale is found.
    """
    columns = [KEY, "event_timestamp", "customer_id", "category", "amount"]
    asked = refunds.select(*columns).distinct()
    own = sales.select(F.col(KEY).alias("_own_id"), F.struct(*_SALE).alias("_own"))
    named = asked.join(own, F.col(KEY) == F.col("_own_id"), "left").drop("_own_id")
    others = latest_sale_before(named.filter("_own IS NULL").drop("_own"), sales)
    matched = named.filter("_own IS NOT NULL").select(*columns, F.col("_own").alias("sale"), F.lit("transaction_id").alias("matched_by"))
    by_account = F.when(F.col("sale").isNotNull(), "account").alias("matched_by")
    return matched.unionByName(others.select(*columns, "sale", by_account)).select(
        KEY,
        F.col("event_timestamp").alias("refund_timestamp"),
        "customer_id",
        "category",
        F.col("amount").alias("refund_amount"),
        "matched_by",
        F.col(f"sale.{KEY}").alias("sale_transaction_id"),
        F.col("sale.event_timestamp").alias("sale_timestamp"),
        F.col("sale.amount").alias("sale_amount"),
    )
