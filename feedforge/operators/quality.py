"""The quality gate: reject rules, the valid/rejected split and the named expectations.

Every raw record lands in exactly one of the rejected and the valid side, because both
reject predicates are never NULL. The split is two filters over the same input, so Spark
pushes nothing through casts but needs no shuffle either.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedforge.functions.rules import (
    EXPECTATIONS,
    MISSING_ID,
    NEGATIVE_AMOUNT,
    REASON_SEPARATOR,
    error_reason,
    expectation,
    missing_key,
    negative_amount,
)
from feedforge.operators.clock import run_time_column


def flag_missing_key(df: DataFrame, key: str = "transaction_id") -> DataFrame:
    """Add ``missing``: the key is NULL, empty or only spaces."""
    return df.withColumn("missing", missing_key(key))


def flag_negative_amount(df: DataFrame, amount: str = "amount") -> DataFrame:
    """Add ``negative``: the raw amount reads as a number below zero."""
    return df.withColumn("negative", negative_amount(amount))


def is_rejected() -> Column:
    """The gate: a record is rejected when its id is missing or its amount is negative."""
    return missing_key() | negative_amount()


def quarantine_rows(df: DataFrame, run_time: datetime | Column | None = None) -> DataFrame:
    """Rejected records with raw values intact, plus ``error_reason`` and ``quarantined_at``."""
    return (
        df.filter(is_rejected())
        .withColumn("error_reason", error_reason(missing_key(), negative_amount()))
        .withColumn("quarantined_at", run_time_column(run_time))
    )


def valid_rows(df: DataFrame) -> DataFrame:
    """Records passing both rules, unchanged: the exact complement of ``quarantine_rows``."""
    return df.filter(~is_rejected())


def split_valid_invalid(
    df: DataFrame, run_time: datetime | Column | None = None
) -> tuple[DataFrame, DataFrame]:
    """The (valid, rejected) pair of one batch."""
    return valid_rows(df), quarantine_rows(df, run_time)


def expect_or_drop(df: DataFrame, expectations: Mapping[str, str] = EXPECTATIONS) -> DataFrame:
    """Keep the rows for which every named SQL rule holds; a NULL outcome drops the row."""
    keep = F.lit(True)
    for sql in expectations.values():
        keep = keep & expectation(sql)
    return df.filter(keep)


def expectation_metrics(
    df: DataFrame, expectations: Mapping[str, str] = EXPECTATIONS
) -> DataFrame:
    """Passed and failed row counts per named rule, in one aggregation pass.

    Columns: rule_name, passed_rows, failed_rows. A row failing two rules counts in both.
    """
    counters = []
    for i, sql in enumerate(expectations.values()):
        rule = expectation(sql)
        counters.append(F.count_if(rule).alias(f"p{i}"))
        counters.append(F.count_if(~rule).alias(f"f{i}"))
    totals = df.agg(*counters)
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("rule_name"),
                F.col(f"p{i}").alias("passed_rows"),
                F.col(f"f{i}").alias("failed_rows"),
            )
            for i, name in enumerate(expectations)
        ]
    )
    return totals.select(F.inline(rows))


def gate_accounting(df: DataFrame) -> DataFrame:
    """One-row balance sheet of a batch's split; ``balanced`` when valid + errors = input."""
    missing, negative = missing_key(), negative_amount()
    counts = df.agg(
        F.count(F.lit(1)).alias("input_rows"),
        F.count_if(~(missing | negative)).alias("valid_rows"),
        F.count_if(missing | negative).alias("error_rows"),
        F.count_if(missing).alias("missing_id_rows"),
        F.count_if(negative).alias("negative_amount_rows"),
        F.count_if(missing & negative).alias("both_rows"),
    )
    return counts.withColumn(
        "balanced", (F.col("valid_rows") + F.col("error_rows")) == F.col("input_rows")
    )


def quarantine_reason_counts(rejected: DataFrame) -> DataFrame:
    """Rejected rows and distinct source files per reason.

    The distinct count is done as two hash aggregations, (reason, file) then reason, each
    with map-side partial aggregation, so a hot file or reason never gathers raw rows.
    """
    per_file = rejected.groupBy("error_reason", "source_file").agg(F.count(F.lit(1)).alias("n"))
    return per_file.groupBy("error_reason").agg(
        F.sum("n").cast("long").alias("rejected_rows"),
        F.count("source_file").cast("long").alias("files"),
    )


def rejects_by_file(df: DataFrame) -> DataFrame:
    """Input and rejected row counts per landed (source_file, landed_at); zero rejects listed."""
    return df.groupBy("source_file", "landed_at").agg(
        F.count(F.lit(1)).alias("input_rows"),
        F.count_if(is_rejected()).alias("rejected_rows"),
    )

