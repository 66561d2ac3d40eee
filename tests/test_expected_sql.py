"""Each deterministic job against the DuckDB SQL that states its result, on every scale."""

from __future__ import annotations

import pytest

from feedforge import runs
from feedforge.expected_sql import BY_JOB
from tests.conftest import scale_dir
from tests.rows import diff, duck, duck_bag, spark_bag

SCALES = ["sf0.001", "sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("job", sorted(BY_JOB))
def test_job_matches_expected_sql(spark, job, scale):
    folder = scale_dir(scale)
    got = getattr(runs, job)(spark, folder)
    con = duck(folder)
    want = duck_bag(con, BY_JOB[job], got.columns)
    have = spark_bag(got)
    assert have == want, diff(have, want)


@pytest.mark.parametrize("job", ["revenue_from_raw_feed", "cast_amount", "parse_timestamp", "silver_with_expectations"])
def test_job_ignores_ansi_mode(spark, job):
    folder = scale_dir("sf0.001")
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        got = getattr(runs, job)(spark, folder)
        have = spark_bag(got)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    want = duck_bag(duck(folder), BY_JOB[job], got.columns)
    assert have == want, diff(have, want)
