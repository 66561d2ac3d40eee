"""Stored tables: replace, append, ensure, upsert, past states, tags and failure safety."""

from __future__ import annotations

import pathlib
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from feedforge import tables
from feedforge.workspace import fresh_layers


@pytest.fixture
def layers(spark):
    layers = fresh_layers(spark, "tables_test")
    tables.ensure_namespace(spark, layers)
    return layers


def test_qualified_name_drops_empty_parts():
    assert tables.qualified_name("", "s", "t") == "s.t"
    assert tables.qualified_name(None, "s", "t") == "s.t"
    assert tables.qualified_name("c", "s", "t") == "c.s.t"


def test_overwrite_replaces_rows_and_schema(spark, layers):
    tables.overwrite_table(spark, spark.range(5).withColumn("b", F.lit("x")), layers, "t")
    out = tables.overwrite_table(spark, spark.createDataFrame([("k", 1.5)], "c string, d double"), layers, "t")
    assert out.columns == ["c", "d"]
    assert [tuple(r) for r in out.collect()] == [("k", 1.5)]


def test_table_can_be_replaced_by_a_query_reading_it(spark, layers):
    tables.overwrite_table(spark, spark.range(3), layers, "t")
    current = spark.table(layers.name("t"))
    out = tables.overwrite_table(spark, current.withColumn("id", F.col("id") * 10), layers, "t")
    assert sorted(r.id for r in out.collect()) == [0, 10, 20]


def test_failed_replace_leaves_previous_contents(spark, layers):
    tables.overwrite_table(spark, spark.range(3), layers, "t")
    spark.conf.set("spark.sql.ansi.enabled", "true")
    # Made up for the test: a cast that fails while the new version is being written.
    broken = spark.range(3).select(F.col("id"), F.lit("not a number").cast("int").alias("boom"))
    with pytest.raises(Exception):
        tables.overwrite_table(spark, broken, layers, "t")
    assert sorted(r.id for r in spark.table(layers.name("t")).collect()) == [0, 1, 2]
    assert spark.table(layers.name("t")).columns == ["id"]


def test_ensure_target_is_idempotent_and_append_adds(spark, layers):
    like = spark.createDataFrame([("a", 1)], "k string, v int")
    first = tables.ensure_target(spark, like, layers, "t")
    assert first.count() == 0 and first.schema == like.schema
    tables.append_table(spark, like, layers, "t")
    again = tables.ensure_target(spark, like, layers, "t")
    assert [tuple(r) for r in again.collect()] == [("a", 1)]


def test_merge_upsert_replaces_inserts_keeps(spark, layers):
    target = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], "k string, v int")
    tables.overwrite_table(spark, target, layers, "t")
    source = spark.createDataFrame([("b", 20), ("d", 40)], "k string, v int")
    merged = tables.merge_upsert(spark, source, layers, "t", key="k")
    assert sorted(tuple(r) for r in merged.collect()) == [("a", 1), ("b", 20), ("c", 3), ("d", 40)]
    again = tables.merge_upsert(spark, source, layers, "t", key="k")
    assert sorted(tuple(r) for r in again.collect()) == [("a", 1), ("b", 20), ("c", 3), ("d", 40)]


@pytest.mark.parametrize("bad", [[("b", 1), ("b", 2)], [(None, 1)]], ids=["repeated", "null"])
def test_merge_refuses_bad_keys_without_writing(spark, layers, bad):
    tables.overwrite_table(spark, spark.createDataFrame([("a", 1)], "k string, v int"), layers, "t")
    before = tables.stored(spark, layers.name("t"))
    with pytest.raises(ValueError):
        tables.merge_upsert(spark, spark.createDataFrame(bad, "k string, v int"), layers, "t", key="k")
    assert tables.stored(spark, layers.name("t")) == before
    assert [tuple(r) for r in spark.table(layers.name("t")).collect()] == [("a", 1)]


def test_merge_creates_missing_target(spark, layers):
    source = spark.createDataFrame([("x", 1)], "k string, v int")
    out = tables.merge_upsert(spark, source, layers, "fresh", key="k")
    assert [tuple(r) for r in out.collect()] == [("x", 1)]


def test_materialize_stores_comment_and_quality(spark, layers):
    tables.materialize_table(spark, spark.range(2), layers, "g", "Two rows.", "gold")
    tables.materialize_table(spark, spark.range(4), layers, "g", "Four rows.", "gold")
    name = layers.name("g")
    assert spark.table(name).count() == 4
    assert tables.table_comment(spark, name) == "Four rows."
    assert tables.table_properties(spark, name)["quality"] == "gold"


def test_row_counts_in_one_job(spark, layers):
    tables.overwrite_table(spark, spark.range(3), layers, "a")
    tables.overwrite_table(spark, spark.range(0), layers, "b")
    row = tables.row_counts(spark, {"x": layers.name("a"), "y": layers.name("b")}).first()
    assert (row.x, row.y) == (3, 0)


def files(spark, layers, table: str) -> list[str]:
    """The Parquet files of a table's loads, as load/whole/file."""
    place = spark.sql(f"DESCRIBE EXTENDED {tables.stored(spark, layers.name(table)).table}").filter("col_name = 'Location'").first()
    root = pathlib.Path(place.data_type.removeprefix("file:"))
    return [str(p.relative_to(root)) for p in root.rglob("*.parquet")]


def test_an_upsert_writes_only_its_batch(spark, layers):
    tables.overwrite_table(spark, spark.range(1000).select("id", F.lit("old").alias("v")), layers, "t")
    before = files(spark, layers, "t")
    merged = tables.merge_upsert(spark, spark.createDataFrame([(5, "new"), (5000, "new")], "id long, v string"), layers, "t", key="id")
    assert merged.count() == 1001 and {r.id for r in merged.filter("v = 'new'").collect()} == {5, 5000}
    added = set(files(spark, layers, "t")) - set(before)
    assert set(before) < set(files(spark, layers, "t"))
    rows = tables.stored(spark, layers.name("t"))
    assert all(f.startswith(f"_load={rows.load}/_whole=false") for f in added)
    assert spark.table(rows.table).filter(F.col("_load") == rows.load).count() == 2


def test_a_load_that_stopped_before_it_was_shown_never_counts(spark, layers):
    tables.overwrite_table(spark, spark.createDataFrame([("a", 1)], "k string, v int"), layers, "t")
    rows = tables.stored(spark, layers.name("t"))
    half = spark.createDataFrame([("a", 99), ("b", 99)], "k string, v int")
    tables._add_rows(half, rows, rows.load + 1, False, "k")  # as if the process ended here
    assert [tuple(r) for r in spark.table(layers.name("t")).collect()] == [("a", 1)]
    out = tables.merge_upsert(spark, spark.createDataFrame([("c", 3)], "k string, v int"), layers, "t", key="k")
    assert sorted(tuple(r) for r in out.collect()) == [("a", 1), ("c", 3)]


def test_past_states_and_clean_up(spark, layers):
    def state(load):
        return {r.k: r.v for r in tables.table_at(spark, layers, "t", load).collect()}

    tables.overwrite_table(spark, spark.createDataFrame([("a", 1)], "k string, v int"), layers, "t")
    for batch in ([("b", 2)], [("a", 3)], [("c", 4), ("b", 5)]):
        tables.merge_upsert(spark, spark.createDataFrame(batch, "k string, v int"), layers, "t", key="k")
    name = layers.name("t")
    known = list(tables.loads(spark, tables.stored(spark, name)))
    states = [{"a": 1}, {"a": 1, "b": 2}, {"a": 3, "b": 2}, {"a": 3, "b": 5, "c": 4}]
    assert [state(load) for load in known] == states
    for _ in range(2):  # the second clean-up finds nothing
        tables.keep_latest(spark, layers, "t", keep=2)
        assert list(tables.loads(spark, tables.stored(spark, name))) == known[2:]
        assert [state(load) for load in known[2:]] == states[2:]
    assert {r.k: r.v for r in spark.table(name).collect()} == states[-1]
    tables.take_back_loads(spark, layers, "t", known[-1])
    assert {r.k: r.v for r in spark.table(name).collect()} == states[2]
    tables.keep_latest(spark, layers, "t", keep=1)
    tables.merge_upsert(spark, spark.createDataFrame([("d", 6)], "k string, v int"), layers, "t", key="k")
    assert {r.k: r.v for r in spark.table(name).collect()} == states[2] | {"d": 6}


def test_reading_a_bucketed_table_needs_no_shuffle(spark):
    base = fresh_layers(spark, "bucketed")
    layers = tables.Layers(root=base.root, schema=base.schema, silver="keyed", silver_buckets=4, key="k")
    tables.ensure_namespace(spark, layers)
    rows = spark.range(0, 2000, 1, 16).select(F.concat(F.lit("K"), F.col("id").cast("string")).alias("k"), F.col("id").alias("v"))
    tables.overwrite_table(spark, rows, layers, "keyed")
    assert len(files(spark, layers, "keyed")) == 4
    batch = rows.filter("v >= 1500").withColumn("v", F.lit(-1).cast("long"))
    merged = tables.merge_upsert(spark, batch, layers, "keyed", key="k")
    assert merged.count() == 2000 and merged.filter("v = -1").count() == 500
    assert "Exchange" not in merged._jdf.queryExecution().executedPlan().toString()
    more = replace(layers, silver_buckets=6)
    assert tables.overwrite_table(spark, merged, more, "keyed").count() == 2000
    assert len(files(spark, layers, "keyed")) == 6


def test_upsert_checks_keys_without_computing_the_batch_twice(spark, layers):
    computed = spark.sparkContext.accumulator(0)

    def seen(key):
        computed.add(1)
        return key

    tables.overwrite_table(spark, spark.createDataFrame([("a", 1)], "transaction_id string, n int"), layers, "t")
    batch = spark.createDataFrame([("a", 2), ("b", 3)], "transaction_id string, n int")
    out = tables.merge_upsert(spark, batch.withColumn("transaction_id", F.udf(seen)("transaction_id")), layers, "t")
    assert computed.value == 2
    assert sorted(map(tuple, out.collect())) == [("a", 2), ("b", 3)]
