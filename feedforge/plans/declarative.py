"""The declarative flow: all five tables recomputed in full from the current feed.

Nothing stored before is read. Bronze keeps the raw fields and ``_ingested_at``; Errors is
the gate's rejected side; Silver types and deduplicates every record first and then drops
rows that break its named expectations; Gold summarizes that Silver. Each table is stored
with a comment and a ``quality`` tag. The expectation counters are observed during the
Silver write itself rather than by a second pass, and stored next to Silver.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from feedforge.functions.rules import EXPECTATIONS, expectation
from feedforge.operators.clock import run_started
from feedforge.operators.cleanse import dedup_latest, standardize_and_cast
from feedforge.operators.quality import quarantine_rows
from feedforge.operators.summaries import revenue_by_category, units_by_region
from feedforge.schema import RAW_FIELDS, SILVER_COLUMNS
from feedforge.sources.lineage import audit_columns
from feedforge.tables import Layers, ensure_namespace, materialize_table

EXPECTATION_TABLE_SUFFIX = "_expectations"

COMMENTS = {
    "bronze": "Raw transaction records as landed, all fields as text, with ingestion time.",
    "quarantine": "Records rejected by the quality gate, raw values intact, with the reason.",
    "silver": "Typed transactions, one row per transaction id, passing the named expectations.",
    "revenue": "Total revenue and transaction count per product category.",
    "units": "Units sold and transaction count per sales region.",
    "expectations": "Passed and failed row counts of each Silver expectation in the last refresh.",
}


def observed_silver(
    raw: DataFrame, run_time: datetime, expectations: Mapping[str, str] = EXPECTATIONS
) -> tuple[DataFrame, Observation]:
    """Declarative Silver with an observation that counts each rule on the deduplicated rows."""
    deduped = dedup_latest(standardize_and_cast(raw, run_time))
    observation = Observation("silver_expectations")
    counters = []
    keep = F.lit(True)
    for i, sql in enumerate(expectations.values()):
        rule = expectation(sql)
        keep = keep & rule
        counters += [F.count_if(rule).alias(f"passed_{i}"), F.count_if(~rule).alias(f"failed_{i}")]
    watched = deduped.observe(observation, *counters)
    silver = watched.filter(keep).select(*[c for c in SILVER_COLUMNS if c != "processed_at"])
    return silver, observation


def run_full_refresh(
    spark: SparkSession,
    layers: Layers,
    feed: DataFrame,
    run_time: datetime | None = None,
    expectations: Mapping[str, str] = EXPECTATIONS,
) -> dict[str, object]:
    """Rebuild Bronze, Errors, Silver and both Gold tables from ``feed`` alone.

    Tables are written in dependency order, each read back from storage by the next.
    Returns the row counts and the expectation counters of the refresh.
    """
    run_time = run_time or run_started()
    ensure_namespace(spark, layers)
    bronze = materialize_table(
        spark,
        audit_columns(feed.select(*RAW_FIELDS), None, run_time),
        layers,
        layers.bronze,
        COMMENTS["bronze"],
        "bronze",
    )
    raw = bronze.drop("_ingested_at")
    errors = materialize_table(
        spark, quarantine_rows(raw, run_time), layers, layers.errors, COMMENTS["quarantine"], "quarantine"
    )
    silver_rows, observation = observed_silver(raw, run_time, expectations)
    silver = materialize_table(spark, silver_rows, layers, layers.silver, COMMENTS["silver"], "silver")
    counts = observation.get
    metrics = [
        (name, int(counts[f"passed_{i}"]), int(counts[f"failed_{i}"]))
        for i, name in enumerate(expectations)
    ]
    materialize_table(
        spark,
        spark.createDataFrame(metrics, "rule_name string, passed_rows long, failed_rows long"),
        layers,
        layers.silver + EXPECTATION_TABLE_SUFFIX,
        COMMENTS["expectations"],
        "silver",
    )
    revenue = materialize_table(
        spark, revenue_by_category(silver), layers, layers.gold_revenue, COMMENTS["revenue"], "gold"
    )
    units = materialize_table(
        spark, units_by_region(silver), layers, layers.gold_units, COMMENTS["units"], "gold"
    )
    return {
        "bronze_rows": bronze.count(),
        "error_rows": errors.count(),
        "silver_rows": silver.count(),
        "revenue_categories": revenue.count(),
        "regions": units.count(),
        "expectations": {name: {"passed": p, "failed": f} for name, p, f in metrics},
    }
