"""Every job of the library bound to a folder of Parquet tables.

Each function takes a session and the folder that holds ``txn_feed.parquet`` (the landed
feed), ``silver_prior.parquet`` (stored Silver from earlier runs) and
``landing_files.parquet`` (whole landed files), runs one job over the whole tables and
returns its result as a DataFrame. Jobs that store tables do so in a fresh schema under
the session's shared checkpoint folder and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedforge.functions.parsing import (
    cast_amount as amount_value,
    cast_int as int_value,
    normalize_status as status_value,
    parse_timestamp as parse_instant,
    trim_label,
    utc_date,
)
from feedforge.functions.rules import error_reason as reason_of, missing_key, negative_amount
from feedforge.operators import audits, cleanse, customers, history, quality, refunds, summaries
from feedforge.operators.clock import run_started
from feedforge.plans.declarative import run_full_refresh
from feedforge.plans.erasure import erase_customers as erase
from feedforge.plans.errors_log import rejects_so_far, run_load_with_history
from feedforge.plans.incremental import (
    StopBeforeGold,
    run_bronze_stage_from_landed,
    run_gold_stage,
    run_incremental_load,
    run_metrics as stored_run_metrics,
    run_setup_stage,
    run_silver_stage,
)
from feedforge.plans.replay import run_replay
from feedforge.plans.undo import undo_last_load as take_back
from feedforge.schema import KEY, SILVER_COLUMNS
from feedforge.sources.lineage import audit_columns as stamp_audit, bronze_rows
from feedforge.tables import (
    Layers,
    append_table,
    ensure_namespace,
    ensure_target as ensure_table,
    keep_latest,
    loads,
    materialize_table as store_with_tags,
    merge_upsert as upsert,
    overwrite_table as replace_table,
    qualified_name,
    stored,
    table_at,
)
from feedforge.workspace import fresh_layers

FEED = "txn_feed"
PRIOR = "silver_prior"
LANDING = "landing_files"

SILVER_NO_AUDIT = [c for c in SILVER_COLUMNS if c != "processed_at"]

STANDARDIZED_COLUMNS = [
    "transaction_id", "timestamp", "event_timestamp", "event_date", "customer_id", "region",
    "amount", "quantity", "category", "status", "source_file", "landed_at", "processed_at",
]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, FEED)


def _prior(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, PRIOR)


# --- scalar functions over the feed's distinct texts ---------------------------------------


def parse_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct event-time text (NULL included) with the UTC instant it reads as."""
    texts = _feed(spark, tables_dir).select("timestamp").distinct()
    return texts.select("timestamp", parse_instant("timestamp").alias("event_timestamp"))


def derive_event_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct event-time text with the UTC calendar date of its instant."""
    texts = _feed(spark, tables_dir).select("timestamp").distinct()
    return texts.select("timestamp", utc_date(parse_instant("timestamp")).alias("event_date"))


def _distinct_texts(df: DataFrame, columns: list[str]) -> DataFrame:
    parts = [df.select(F.col(c).alias("raw_text")) for c in columns]
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part)
    return stacked.filter(F.col("raw_text").isNotNull()).distinct()


def cast_int(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct account-number or quantity text with its 32-bit integer reading."""
    texts = _distinct_texts(_feed(spark, tables_dir), ["customer_id", "quantity"])
    return texts.select("raw_text", int_value("raw_text").alias("int_value"))


def cast_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct amount text with its value rounded half away from zero to 2 places."""
    texts = _feed(spark, tables_dir).select(F.col("amount").alias("amount_text"))
    texts = texts.filter(F.col("amount_text").isNotNull()).distinct()
    return texts.select("amount_text", amount_value("amount_text").alias("amount"))


def trim_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct region or category text with its space-trimmed label."""
    texts = _distinct_texts(_feed(spark, tables_dir), ["region", "category"])
    return texts.select("raw_text", trim_label("raw_text").alias("trimmed"))


def normalize_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct status text with its trimmed, lower-cased form."""
    texts = _feed(spark, tables_dir).select(F.col("status").alias("raw_text"))
    texts = texts.filter(F.col("raw_text").isNotNull()).distinct()
    return texts.select("raw_text", status_value("raw_text").alias("status"))


def audit_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed stamped with the run's source path and ingestion time."""
    return stamp_audit(_feed(spark, tables_dir), table_path(tables_dir, FEED), run_started())


# --- row-level transforms ------------------------------------------------------------------


def standardize_and_cast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed row typed and standardized, none dropped."""
    typed = cleanse.standardize_and_cast(_feed(spark, tables_dir), run_started())
    return typed.select(*STANDARDIZED_COLUMNS)


def project_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every typed feed row projected to the Silver columns."""
    typed = cleanse.standardize_and_cast(_feed(spark, tables_dir), run_started())
    return cleanse.project_silver(typed)


def dedup_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed valid row per exact transaction id: the latest event."""
    typed = cleanse.standardize_and_cast(quality.valid_rows(_feed(spark, tables_dir)))
    return cleanse.dedup_latest(typed).select(*SILVER_NO_AUDIT)


def to_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed's valid rows as Silver rows, with nothing stored."""
    return cleanse.to_silver(quality.valid_rows(_feed(spark, tables_dir)), run_started())


def silver_with_expectations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declarative Silver over the whole feed, with nothing stored."""
    silver = cleanse.silver_with_expectations(_feed(spark, tables_dir), run_started())
    return silver.select(*SILVER_NO_AUDIT)


def dedup_discards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per id with several valid records: rows discarded by dedup and distinct versions."""
    typed = cleanse.standardize_and_cast(quality.valid_rows(_feed(spark, tables_dir)))
    return cleanse.dedup_discards(typed)


# --- the quality gate ----------------------------------------------------------------------


def flag_missing_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each feed row's id and whether it is missing."""
    return _feed(spark, tables_dir).select("transaction_id", missing_key().alias("missing"))


def flag_negative_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each feed row's raw amount and whether it reads as a number below zero."""
    return _feed(spark, tables_dir).select("amount", negative_amount().alias("negative"))


def error_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each feed row's id, raw amount and the names of the rules it fails."""
    reason = reason_of(missing_key(), negative_amount())
    return _feed(spark, tables_dir).select("transaction_id", "amount", reason.alias("error_reason"))


def quarantine_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed's rejected rows with reason and quarantine time."""
    return quality.quarantine_rows(_feed(spark, tables_dir), run_started())


def valid_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed's rows that pass both rules, unchanged."""
    return quality.valid_rows(_feed(spark, tables_dir))


def expect_or_drop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every typed feed row that meets both named expectations, repeats kept."""
    typed = cleanse.standardize_and_cast(_feed(spark, tables_dir))
    return quality.expect_or_drop(typed).select(*SILVER_NO_AUDIT)


def expectation_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passed and failed counts per expectation over the deduplicated typed feed."""
    deduped = cleanse.dedup_latest(cleanse.standardize_and_cast(_feed(spark, tables_dir)))
    return quality.expectation_metrics(deduped)


def error_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review view of the rejected rows: id, raw amount, reason and quarantine time."""
    rejected = quality.quarantine_rows(_feed(spark, tables_dir), run_started())
    return rejected.select("transaction_id", "amount", "error_reason", "quarantined_at")


def quarantine_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected rows and source files per reason."""
    return quality.quarantine_reason_counts(quality.quarantine_rows(_feed(spark, tables_dir)))


def gate_accounting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The one-row balance of the feed's quality split."""
    return quality.gate_accounting(_feed(spark, tables_dir))


def rejects_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Input and rejected row counts per landed file."""
    return quality.rejects_by_file(_feed(spark, tables_dir))


# --- summaries -----------------------------------------------------------------------------


def revenue_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold revenue per category over stored Silver."""
    return summaries.revenue_by_category(_prior(spark, tables_dir))


def units_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold units per region over stored Silver."""
    return summaries.units_by_region(_prior(spark, tables_dir))


def order_by_measure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per category ranked highest first, with positions."""
    return summaries.ranked_revenue(summaries.revenue_by_category(_prior(spark, tables_dir)))


def approx_customers_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct accounts per region over stored Silver."""
    return summaries.approx_customers_by_region(_prior(spark, tables_dir))


def approx_amount_median_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median amount per category over stored Silver."""
    return summaries.approx_amount_median_by_category(_prior(spark, tables_dir))


def revenue_by_event_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily revenue, units and transactions per UTC event date over stored Silver."""
    return summaries.revenue_by_event_date(_prior(spark, tables_dir))


def revenue_by_region_and_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, units and transactions per (region, category) over stored Silver."""
    return summaries.revenue_by_region_and_category(_prior(spark, tables_dir))


def late_arrivals_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: valid rows, rows landing more than a day after their event, lag."""
    typed = cleanse.standardize_and_cast(quality.valid_rows(_feed(spark, tables_dir)))
    return audits.late_arrivals_by_file(typed)


def revenue_from_raw_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per category straight from the raw feed, with nothing stored."""
    silver = cleanse.to_silver(quality.valid_rows(_feed(spark, tables_dir)))
    return summaries.revenue_by_category(silver)


def units_from_raw_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units per region straight from the raw feed, with nothing stored."""
    silver = cleanse.to_silver(quality.valid_rows(_feed(spark, tables_dir)))
    return summaries.units_by_region(silver)


def imperative_vs_declarative_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids whose Silver row differs between the incremental and the declarative paths."""
    feed = _feed(spark, tables_dir)
    imperative = cleanse.to_silver(quality.valid_rows(feed))
    declarative = cleanse.silver_with_expectations(feed)
    return audits.silver_diff(imperative, declarative, "imperative", "declarative")


def stale_overrides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored Silver rows an incremental run would replace with an older event."""
    batch = cleanse.to_silver(quality.valid_rows(_feed(spark, tables_dir)))
    return audits.stale_overrides(batch, _prior(spark, tables_dir))


def transaction_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version a transaction had in Silver over the landing history, and when it held."""
    typed = cleanse.standardize_and_cast(quality.valid_rows(_feed(spark, tables_dir)))
    return history.transaction_history(typed, _prior(spark, tables_dir))


def status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The changing statuses of every transaction seen in several batches."""
    return history.status_transitions(_feed(spark, tables_dir), _prior(spark, tables_dir))


def customer_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each account's share of the rows and revenue in stored Silver, largest revenue first."""
    return customers.customer_concentration(_prior(spark, tables_dir))


# --- stored tables -------------------------------------------------------------------------


def _seeded(spark: SparkSession, label: str, tables_dir: str) -> Layers:
    """Fresh layers whose stored Silver is ``silver_prior``."""
    layers = fresh_layers(spark, label)
    ensure_namespace(spark, layers)
    replace_table(spark, _prior(spark, tables_dir), layers, layers.silver)
    return layers


def read_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored Silver read back by a name built from an empty catalog, a schema and a table."""
    layers = _seeded(spark, "read_table", tables_dir)
    return spark.table(qualified_name("", layers.schema, "silver_transactions"))


def ensure_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ensure a table shaped like stored Silver, append Silver to it, ensure again, read back."""
    layers = fresh_layers(spark, "ensure_target")
    prior = _prior(spark, tables_dir)
    ensure_table(spark, prior, layers, "target")
    append_table(spark, prior, layers, "target")
    return ensure_table(spark, prior, layers, "target")


def overwrite_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write stored Silver to a table, replace it twice by the revenue summary, read back."""
    layers = fresh_layers(spark, "overwrite_table")
    ensure_namespace(spark, layers)
    prior = _prior(spark, tables_dir)
    replace_table(spark, prior, layers, "target")
    summary = summaries.revenue_by_category(prior)
    replace_table(spark, summary, layers, "target")
    return replace_table(spark, summary, layers, "target")


def materialize_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per category recomputed and stored with a comment and quality = gold."""
    layers = fresh_layers(spark, "materialize")
    ensure_namespace(spark, layers)
    return store_with_tags(
        spark,
        summaries.revenue_by_category(_prior(spark, tables_dir)),
        layers,
        layers.gold_revenue,
        "Total revenue and transaction count per product category.",
        "gold",
    )


def bronze_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the feed's raw fields into Bronze with lineage; return Bronze as stored."""
    layers = fresh_layers(spark, "bronze")
    ensure_namespace(spark, layers)
    source = table_path(tables_dir, FEED)
    return replace_table(
        spark, bronze_rows(_feed(spark, tables_dir), source, run_started()), layers, layers.bronze
    )


def merge_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the feed's Silver rows into stored Silver; return the merged table."""
    layers = _seeded(spark, "merge", tables_dir)
    batch = cleanse.to_silver(quality.valid_rows(_feed(spark, tables_dir)), run_started())
    return upsert(spark, batch, layers, layers.silver, KEY)


def customer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts that come back after their first month, over Silver with the feed merged in."""
    return customers.customer_retention(merge_upsert(spark, tables_dir))


def match_refunds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sale that each negative amount of the feed refunds, over Silver with the feed merged in."""
    negative = cleanse.standardize_and_cast(_feed(spark, tables_dir).filter(negative_amount()))
    return refunds.match_refunds(negative, merge_upsert(spark, tables_dir))


def buyers_in_any_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Different buyers per day, in 30 days and to date, from one stored summary per date."""
    layers = fresh_layers(spark, "buyers")
    ensure_namespace(spark, layers)
    daily = customers.daily_buyers(merge_upsert(spark, tables_dir))
    return customers.buyers_in_periods(replace_table(spark, daily, layers, "buyers_by_date"))


def category_affinity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categories bought by the same accounts in stored Silver."""
    return customers.category_affinity(_prior(spark, tables_dir))


def revenue_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month's revenue in the reports after every landing month, and how it changed."""
    months = _feed(spark, tables_dir).select(_landing_month()).distinct().collect()
    return history.revenue_restatements(transaction_history(spark, tables_dir), sorted(m for (m,) in months))


def _landing_month() -> Column:
    return F.trunc(utc_date(F.col("landed_at")), "month")


def errors_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejects of all runs, after one run for each landing month and a repeat of the last."""
    layers = fresh_layers(spark, "errors_history")
    feed = _feed(spark, tables_dir)
    months = sorted(r[0] for r in feed.select(_landing_month()).distinct().collect()) or [None]
    for month in [*months, months[-1]]:
        batch = feed.filter(_landing_month().eqNullSafe(F.lit(month)))
        run_load_with_history(spark, layers, batch, str(month), table_path(tables_dir, FEED))
    return rejects_so_far(spark, layers).select(*feed.columns, "error_reason", "quarantined_at")


def remove_old_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each table's past states after a load per landing month and a clean-up."""
    layers = fresh_layers(spark, "remove_old_versions")
    feed = _feed(spark, tables_dir)
    for month in sorted(r[0] for r in feed.select(_landing_month()).distinct().collect()) or [None]:
        batch = feed.filter(_landing_month().eqNullSafe(F.lit(month)))
        run_incremental_load(spark, layers, batch, table_path(tables_dir, FEED))
    found = spark.createDataFrame([], "table_name string, version_age int, row_count long")
    for table in layers.all_tables():
        keep_latest(spark, layers, table, keep=2)
        for age, load in enumerate(reversed(loads(spark, stored(spark, layers.name(table))))):
            rows = table_at(spark, layers, table, load).agg(F.count(F.lit(1)))
            found = found.union(rows.select(F.lit(table), F.lit(age), "*"))
    return found


def undo_last_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver after the load of the latest landing month was taken back."""
    layers = _seeded(spark, "undo", tables_dir)
    feed = _feed(spark, tables_dir)
    latest = feed.agg(F.max(_landing_month())).first()[0]
    for batch in (feed.filter(_landing_month() < F.lit(latest)), feed.filter(_landing_month() == F.lit(latest))):
        run_incremental_load(spark, layers, batch, table_path(tables_dir, FEED))
    take_back(spark, layers)
    return spark.table(layers.name(layers.silver))


def _loaded(spark: SparkSession, tables_dir: str, label: str, runs: int = 1) -> Layers:
    layers = _seeded(spark, label, tables_dir)
    feed = _feed(spark, tables_dir)
    for _ in range(runs):
        run_incremental_load(spark, layers, feed, table_path(tables_dir, FEED))
    return layers


def incremental_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored Silver after one incremental run of the whole feed on top of stored Silver."""
    layers = _loaded(spark, tables_dir, "incremental")
    return spark.table(layers.name(layers.silver))


def repeat_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored Silver after the same incremental batch ran twice."""
    layers = _loaded(spark, tables_dir, "repeat", runs=2)
    return spark.table(layers.name(layers.silver))


def restart_after_failure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold revenue after a run stopped before Gold is rerun on the same batch."""
    layers = _seeded(spark, "restart", tables_dir)
    feed = _feed(spark, tables_dir)
    source = table_path(tables_dir, FEED)
    try:
        run_incremental_load(spark, layers, feed, source, stop_before_gold=True)
    except StopBeforeGold:
        pass
    run_incremental_load(spark, layers, feed, source)
    return spark.table(layers.name(layers.gold_revenue))


def run_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five row counts of one incremental run."""
    return stored_run_metrics(spark, _loaded(spark, tables_dir, "metrics"))


def silver_key_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key audit of stored Silver after one incremental run."""
    layers = _loaded(spark, tables_dir, "key_audit")
    return audits.silver_key_audit(spark.table(layers.name(layers.silver)))


def gold_silver_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconciliation of both Gold tables with Silver after one incremental run."""
    layers = _loaded(spark, tables_dir, "reconcile")
    return audits.gold_silver_reconciliation(
        spark.table(layers.name(layers.silver)),
        spark.table(layers.name(layers.gold_revenue)),
        spark.table(layers.name(layers.gold_units)),
    )


def erase_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver after one incremental run and the erasure of every twentieth account stored before it."""
    layers = _loaded(spark, tables_dir, "erase")
    accounts = _prior(spark, tables_dir).select("customer_id").filter("customer_id % 20 = 0")
    return erase(spark, layers, accounts)


def scheduled_stages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver after setup, Bronze, Silver and Gold ran as four jobs that share only stored tables."""
    layers = _seeded(spark, "scheduled", tables_dir)
    run_setup_stage(spark, layers, _feed(spark, tables_dir))
    for stage in (run_bronze_stage_from_landed, run_silver_stage, run_gold_stage):
        stage(spark, layers)
    return spark.table(layers.name(layers.silver))


def stage_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Silver stage alone, from the feed stored as Bronze and stored Silver."""
    layers = _seeded(spark, "stage_silver", tables_dir)
    replace_table(spark, _feed(spark, tables_dir), layers, layers.bronze)
    return run_silver_stage(spark, layers)


def stage_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Gold stage alone over stored Silver; both summaries stacked."""
    return run_gold_stage(spark, _seeded(spark, "stage_gold", tables_dir))


def full_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declarative Silver after a full refresh of all five tables from the feed alone."""
    layers = fresh_layers(spark, "full_refresh")
    run_full_refresh(spark, layers, _feed(spark, tables_dir))
    return spark.table(layers.name(layers.silver))


def batched_history_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored Silver after replaying every landed file, in landing order, on stored Silver."""
    layers = _seeded(spark, "history", tables_dir)
    run_replay(spark, layers, _feed(spark, tables_dir), table_path(tables_dir, FEED))
    return spark.table(layers.name(layers.silver))


def backfill_from_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rebuilt from nothing by replaying every landed file in landing order."""
    layers = fresh_layers(spark, "backfill")
    run_replay(spark, layers, _feed(spark, tables_dir), table_path(tables_dir, FEED))
    return spark.table(layers.name(layers.silver))
