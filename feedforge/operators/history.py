"""How transactions changed from one landed batch to the next.

Stored Silver holds only the latest state of a transaction. The reports here put the earlier
states back together from stored Silver, which counts as the first batch, and the landed
feed, whose batches are its (landed_at, source_file) pairs in ascending order. Rows are cut
to one per transaction and batch before they are compared, and the comparison is a sorted
window per transaction, which Spark spills to disk when one id comes back very often.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedforge.functions.parsing import normalize_status, parse_timestamp, utc_date
from feedforge.functions.rules import missing_key
from feedforge.operators.cleanse import dedup_latest
from feedforge.schema import KEY, SILVER_VALUE_COLUMNS

BATCH = ("landed_at", "source_file")


def _in_batch_order(key: str = KEY):
    """A transaction's batches, oldest first; stored Silver has no landing time and leads."""
    return Window.partitionBy(key).orderBy(*[F.col(c).asc_nulls_first() for c in BATCH])


def _as_first_batch(silver: DataFrame, feed: DataFrame) -> DataFrame:
    types = {f.name: f.dataType for f in feed.schema}
    return silver.withColumns({c: F.lit(None).cast(types[c]) for c in BATCH})


def transaction_history(typed_valid: DataFrame, silver: DataFrame) -> DataFrame:
    """Every version a transaction had in Silver, counted from 1, and when it held.

    ``typed_valid`` holds the feed's valid rows after typing, with their batch columns. A
    version starts with the batch that changed any business value and ends where the next
    one starts; ``valid_from`` is NULL for a version that was stored before the first batch,
    ``valid_to`` for the current one. NULL equals NULL and NaN equals NaN.
    """
    columns = [KEY, *BATCH, *SILVER_VALUE_COLUMNS]
    loaded = dedup_latest(typed_valid, [KEY, *BATCH]).select(*columns)
    states = _as_first_batch(silver, typed_valid).select(*columns).unionByName(loaded)
    order = _in_batch_order()
    state = F.struct(*SILVER_VALUE_COLUMNS)
    # The state before the first one is NULL, which no struct equals.
    changes = states.withColumn("_before", F.lag(state).over(order)).filter(~state.eqNullSafe(F.col("_before")))
    return changes.select(
        KEY,
        F.row_number().over(order).cast("long").alias("version"),
        F.col("landed_at").alias("valid_from"),
        F.lead("landed_at").over(order).alias("valid_to"),
        *SILVER_VALUE_COLUMNS,
    )


def status_transitions(feed: DataFrame, silver: DataFrame) -> DataFrame:
    """The statuses of every transaction seen in two or more batches, in batch order.

    A transaction's status in a batch is that of its latest event there. Raw rows with a
    negative amount count, as they may be refunds; rows without an id don't. Missing
    statuses are left out, then equal neighbours are listed once.
    """
    columns = [KEY, *BATCH, "event_timestamp", "status"]
    landed = feed.withColumn("event_timestamp", parse_timestamp("timestamp")).select(*columns)
    rows = _as_first_batch(silver, feed).select(*columns).unionByName(landed)
    latest = F.max(F.struct("event_timestamp", normalize_status("status").alias("status")))
    per_batch = rows.filter(~missing_key()).groupBy(KEY, *BATCH).agg(latest["status"].alias("status"))
    known = F.when(F.col("status") != "", F.col("status"))
    earlier = _in_batch_order().rowsBetween(Window.unboundedPreceding, -1)
    changed = known.isNotNull() & ~known.eqNullSafe(F.last(known, ignorenulls=True).over(earlier))
    steps = per_batch.withColumn("_step", F.when(changed, F.struct(*BATCH, "status")))
    return (
        steps.groupBy(KEY)
        .agg(F.count(F.lit(1)).alias("batches"), F.array_sort(F.collect_list("_step")).alias("_steps"))
        .filter("batches >= 2")
        .select(KEY, "batches", F.col("_steps.status").alias("statuses"))
    )


def revenue_restatements(history: DataFrame, landing_months: list[date]) -> DataFrame:
    """How each month's revenue changed from report to report, as late and changed transactions came in.

    ``history`` is a ``transaction_history``. The first report (null) covers what was stored before the
    feed, and one follows for each of the ``landing_months``. A version of a transaction adds its amount to
    the report of the month it began in and takes it off in the month it ended in; running sums of these
    changes give every report, so no state is put together again. Amounts that are null, NaN or infinite
    count as 0.
    """
    before = F.lit(date(1000, 1, 1))
    finite = F.when(F.abs("amount") < float("inf"), F.col("amount")).try_cast("decimal(30,2)")
    held = history.select(
        F.trunc("event_date", "month").alias("sales_month"),
        F.coalesce(finite, F.lit(0).cast("decimal(30,2)")).alias("amount"),
        F.coalesce(F.trunc(utc_date(F.col("valid_from")), "month"), before).alias("start"),
        F.trunc(utc_date(F.col("valid_to")), "month").alias("end"),
    )
    changes = held.selectExpr("sales_month", "start AS report", "amount", "1 AS rows").union(
        held.filter("end IS NOT NULL").selectExpr("sales_month", "end", "-amount", "-1")
    )
    sums = changes.groupBy("sales_month", "report").agg(F.sum("amount").alias("amount"), F.sum("rows").alias("rows"))
    reports = F.explode(F.array(before, *[F.lit(m) for m in landing_months])).alias("report")
    grid = sums.select("sales_month").distinct().select("sales_month", reports)
    same = F.col("sales_month").eqNullSafe(F.col("_month")) & (F.col("report") == F.col("_report"))
    cells = grid.join(sums.toDF("_month", "_report", "amount", "rows"), same, "left")

    order = Window.partitionBy("sales_month").orderBy("report")
    running = cells.select("sales_month", "report", *[F.coalesce(F.sum(c).over(order), F.lit(0)).alias(c) for c in ("amount", "rows")])
    change = F.col("amount") - F.lag(F.when(F.col("rows") > 0, F.col("amount"))).over(order)
    return running.withColumn("change", change).filter("rows > 0").select(
        F.nullif("report", before).alias("report_month"),
        "sales_month",
        F.col("amount").cast("double").alias("total_revenue"),
        F.col("rows").alias("transaction_count"),
        F.col("change").cast("double").alias("revenue_change"),
    )
