"""Gold summaries over Silver, their ranked presentation and approximate monitors.

Totals are exact: amounts are summed as decimals, so a total does not drift with the
number of rows or the order in which partial sums meet. Only NaN and the infinities, which
a decimal cannot hold, fall back to the double sum, where they propagate as Spark's sum does.
All summaries are hash aggregations with map-side partial aggregation, so a category or
region holding a large share of the rows costs one partial row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedforge.workspace import shared_root


def exact_money_sum(c: str) -> Column:
    """Sum of a double measure, rounded to 2 places once all values are added.

    Values are added as decimals with 10 places, so the total is the same under any
    partitioning. NaN, the infinities and values of 10^18 and more don't fit a decimal; a total
    that holds one is the double sum instead. NULL when every value is NULL.
    """
    col = F.col(c)
    decimals = F.when(~F.isnan(col), col.try_cast("decimal(28,10)"))
    total = F.try_sum(decimals)
    fits = (F.count(col) == F.count(decimals)) & total.isNotNull()
    return F.when(fits, F.round(total, 2).cast("double")).otherwise(F.round(F.sum(col), 2))


def revenue_by_category(silver: DataFrame) -> DataFrame:
    """Per category (NULL its own group): total_revenue of amount and transaction_count.

    Revenue is the sum of amount, not amount times quantity; every status counts, and rows
    with a NULL amount still count as transactions.
    """
    return silver.groupBy("category").agg(
        exact_money_sum("amount").alias("total_revenue"),
        F.count(F.lit(1)).alias("transaction_count"),
    )


def units_by_region(silver: DataFrame) -> DataFrame:
    """Per region (NULL its own group): total_units_sold as a 64-bit sum and transaction_count."""
    return silver.groupBy("region").agg(
        F.sum(F.col("quantity").cast("long")).alias("total_units_sold"),
        F.count(F.lit(1)).alias("transaction_count"),
    )


def gold_cells(silver: DataFrame) -> DataFrame:
    """Per (category, region), NULLs their own values: the parts that both Gold summaries add up.

    Silver's current rows are costly to find, so both summaries take them from one pass. Totals
    that ``exact_money_sum`` keeps exact stay so: money is added as decimals here too, not rounded.
    """
    amount = F.col("amount")
    decimals = F.when(~F.isnan(amount), amount.try_cast("decimal(28,10)"))
    return silver.groupBy("category", "region").agg(
        F.try_sum(decimals).alias("decimal_total"),
        F.sum("amount").alias("double_total"),
        (F.count("amount") - F.count(decimals)).alias("unfit_amounts"),
        F.sum(F.col("quantity").cast("long")).alias("units"),
        F.count(F.lit(1)).alias("transactions"),
    )


def revenue_from_cells(cells: DataFrame) -> DataFrame:
    """``revenue_by_category`` of the Silver rows that ``gold_cells`` added up."""
    total = F.try_sum("decimal_total")
    # A part that outgrew its decimal is NULL, as is one without amounts; only the first has a double total.
    outgrown = F.count_if(F.col("decimal_total").isNull() & F.col("double_total").isNotNull())
    fits = (F.sum("unfit_amounts") == 0) & (outgrown == 0) & total.isNotNull()
    return cells.groupBy("category").agg(
        F.when(fits, F.round(total, 2).cast("double")).otherwise(F.round(F.sum("double_total"), 2)).alias("total_revenue"),
        F.sum("transactions").alias("transaction_count"),
    )


def units_from_cells(cells: DataFrame) -> DataFrame:
    """``units_by_region`` of the Silver rows that ``gold_cells`` added up."""
    return cells.groupBy("region").agg(
        F.sum("units").alias("total_units_sold"),
        F.sum("transactions").alias("transaction_count"),
    )


def measure_order(measure: str, key: str) -> list[Column]:
    """Measure descending (NaN above every number, NULL last), then key ascending, NULL last."""
    return [F.col(measure).desc_nulls_last(), F.col(key).asc_nulls_last()]


def order_by_measure(summary: DataFrame, measure: str, key: str) -> DataFrame:
    """The summary sorted by its measure, highest first; the key breaks ties."""
    return summary.orderBy(*measure_order(measure, key))


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Number the rows 1..n in the given total order without gathering them in one task.

    The rows are range-partitioned and sorted by Spark, written once to the checkpoint
    folder so both passes below see the same partitions, then each row's position is its
    index inside its partition plus the row count of the partitions before it. Only one
    count per partition crosses to the offsets table, which is broadcast.
    """
    shared_root(df.sparkSession)  # both passes must see the same partitions
    ranked = df.orderBy(*order).checkpoint(eager=True)
    tagged = ranked.withColumn("_part", F.spark_partition_id()).withColumn(
        "_row", F.monotonically_increasing_id()
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    within = F.col("_row") - F.shiftleft(F.col("_part").cast("long"), 33)
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + within + 1).cast("int"))
        .drop("_part", "_row", "_offset")
    )


def ranked_revenue(revenue: DataFrame) -> DataFrame:
    """Revenue per category with its 1-based position, highest revenue first."""
    positioned = with_position(revenue, measure_order("total_revenue", "category"))
    return positioned.select("position", "category", "total_revenue", "transaction_count")


def approx_customers_by_region(silver: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct buying accounts per region, and exact row counts."""
    return silver.groupBy("region").agg(
        F.approx_count_distinct("customer_id", rsd=relative_error).alias("approx_customers"),
        F.count(F.lit(1)).alias("transaction_count"),
    )


def approx_amount_median_by_category(silver: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median amount per category (rank error at most n / accuracy), exact n."""
    return silver.groupBy("category").agg(
        F.percentile_approx("amount", 0.5, accuracy).alias("median_amount"),
        F.count("amount").alias("amount_rows"),
    )


def stack_gold(revenue: DataFrame, units: DataFrame) -> DataFrame:
    """Both Gold summaries as one table: summary name, label, and each summary's measures."""
    left = revenue.select(
        F.lit("revenue_by_category").alias("summary"),
        F.col("category").alias("label"),
        "total_revenue",
        F.lit(None).cast("long").alias("total_units_sold"),
        "transaction_count",
    )
    right = units.select(
        F.lit("units_by_region").alias("summary"),
        F.col("region").alias("label"),
        F.lit(None).cast("double").alias("total_revenue"),
        "total_units_sold",
        "transaction_count",
    )
    return left.unionByName(right)


def revenue_by_event_date(silver: DataFrame) -> DataFrame:
    """Daily trend per UTC event date (NULL its own row): revenue, units and transactions."""
    return silver.groupBy("event_date").agg(
        exact_money_sum("amount").alias("total_revenue"),
        F.sum(F.col("quantity").cast("long")).alias("total_units_sold"),
        F.count(F.lit(1)).alias("transaction_count"),
    )


def revenue_by_region_and_category(silver: DataFrame) -> DataFrame:
    """Per (region, category), NULLs their own values: revenue, units and transactions.

    Both Gold summaries are cuts of this table: summing it over regions gives revenue by
    category, and over categories units by region.
    """
    return silver.groupBy("region", "category").agg(
        exact_money_sum("amount").alias("total_revenue"),
        F.sum(F.col("quantity").cast("long")).alias("total_units_sold"),
        F.count(F.lit(1)).alias("transaction_count"),
    )
