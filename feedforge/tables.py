"""Stored tables: replace, append, and upserts that write only their batch.

Rows lie in ordinary catalog tables, partitioned by the load that wrote them. A table's name is a
view of its current rows: those of one load that replaced everything, and of the upserts since, of
which the latest row of each key counts. A write adds a load and then switches the view, in one
catalog change. So a write that fails leaves the old rows readable, a table can be replaced by a
query that reads it, and a load can be taken back by dropping its partition.

Upserts pile up loads that every read has to compare, so ``keep_latest`` folds them into one now and
then. A keyed table can be bucketed by its key (``Layers.silver_buckets``), which spares reads the shuffle.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Partition columns: the load's number, and whether it holds all rows of the table or only an upsert's.
LOAD, WHOLE = "_load", "_whole"
#: Prefix of the view properties that say how a table is stored.
_OWN = "rows."


def qualified_name(*parts: str | None) -> str:
    """Join catalog, schema and table parts with dots, leaving out empty parts."""
    return ".".join(p for p in parts if p)


@dataclass(frozen=True)
class Layers:
    """Where the five tables of a flow live: a shared data folder and a catalog namespace."""

    root: str
    schema: str
    catalog: str = ""
    bronze: str = "bronze_transactions"
    errors: str = "errors_transactions"
    silver: str = "silver_transactions"
    gold_revenue: str = "gold_revenue_by_category"
    gold_units: str = "gold_units_by_region"
    silver_buckets: int = 0
    key: str = "transaction_id"

    def name(self, table: str) -> str:
        """The qualified name of one of this flow's tables."""
        return qualified_name(self.catalog, self.schema, table)

    def data_dir(self, table: str) -> str:
        """A folder for files that belong to a table but are written outside it."""
        return f"{self.root.rstrip('/')}/{self.schema}/{table}"

    def all_tables(self) -> tuple[str, ...]:
        return (self.bronze, self.errors, self.silver, self.gold_revenue, self.gold_units)


@dataclass(frozen=True)
class Stored:
    """How a named table is stored: the catalog table with its rows, and the load it shows.

    ``order`` is what decides between rows of one ``key``, as SQL; the latest load by default.
    """

    table: str
    load: int = 0
    buckets: int = 0
    key: str = ""
    order: str = f"{LOAD} DESC"

    def properties(self) -> dict[str, str]:
        return {f"{_OWN}{k}": str(v) for k, v in vars(self).items()}


def ensure_namespace(spark: SparkSession, layers: Layers) -> None:
    """Create the flow's schema, with its location under the data folder, if absent."""
    namespace = qualified_name(layers.catalog, layers.schema)
    location = f"{layers.root.rstrip('/')}/{layers.schema}.db"
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {namespace} LOCATION '{location}'")


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Scan a stored layer by its qualified name."""
    return spark.table(name)


def table_comment(spark: SparkSession, name: str) -> str | None:
    return spark.catalog.getTable(name).description


def table_properties(spark: SparkSession, name: str) -> dict[str, str]:
    """The properties that a table was stored with."""
    return {k: v for k, v in _all_properties(spark, name).items() if not k.startswith(_OWN)}


def _all_properties(spark: SparkSession, name: str) -> dict[str, str]:
    return {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}


def stored(spark: SparkSession, name: str) -> Stored | None:
    """How ``name`` is stored, or None if there is no such table."""
    if not table_exists(spark, name):
        return None
    own = {k.removeprefix(_OWN): v for k, v in _all_properties(spark, name).items() if k.startswith(_OWN)}
    return Stored(own["table"], int(own["load"]), int(own["buckets"]), own["key"], own["order"])


def loads(spark: SparkSession, rows: Stored) -> dict[int, bool]:
    """The stored loads in ascending order, and whether each holds a whole state of the table."""
    found: dict[int, bool] = {}
    for (text,) in spark.sql(f"SHOW PARTITIONS {rows.table}").collect():
        load, whole = (part.partition("=")[2] for part in text.split("/"))
        found[int(load)] = found.get(int(load), False) or whole == "true"
    return dict(sorted(found.items()))


def state_sql(spark: SparkSession, rows: Stored) -> str:
    """SQL for the table's rows as of ``rows.load``."""
    whole = max((load for load, all_rows in loads(spark, rows).items() if all_rows and load <= rows.load), default=0)
    columns = ", ".join(f"`{c}`" for c in spark.table(rows.table).columns if c not in (LOAD, WHOLE))
    if whole == rows.load:
        return f"SELECT {columns} FROM {rows.table} WHERE {LOAD} = {whole} AND {WHOLE}"
    latest = f"row_number() OVER (PARTITION BY `{rows.key}` ORDER BY {rows.order}, {WHOLE} DESC)"
    return (
        f"SELECT {columns} FROM (SELECT *, {latest} AS _rank FROM {rows.table} "
        f"WHERE {LOAD} BETWEEN {whole} AND {rows.load}) WHERE _rank = 1"
    )


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _show(spark: SparkSession, name: str, rows: Stored, comment: str | None, properties: Mapping[str, str]) -> None:
    """Make ``name`` show the rows as of ``rows.load``: one atomic catalog change."""
    pairs = ", ".join(f"{_sql_text(k)} = {_sql_text(v)}" for k, v in {**properties, **rows.properties()}.items())
    note = f"COMMENT {_sql_text(comment)} " if comment is not None else ""
    spark.sql(f"CREATE OR REPLACE VIEW {name} {note}TBLPROPERTIES ({pairs}) AS {state_sql(spark, rows)}")


def _show_again(spark: SparkSession, name: str, rows: Stored) -> None:
    _show(spark, name, rows, table_comment(spark, name), table_properties(spark, name))


def _add_rows(df: DataFrame, rows: Stored, load: int, whole: bool, key: str) -> None:
    """Write ``df`` as a load of the stored table, which is created with the first one."""
    if rows.buckets:
        df = df.repartition(rows.buckets, key)  # one file for each bucket
    writer = df.withColumn(LOAD, F.lit(load).cast("long")).withColumn(WHOLE, F.lit(whole)).write.mode("append").partitionBy(LOAD, WHOLE)
    if rows.buckets:
        writer = writer.bucketBy(rows.buckets, key).sortBy(key)
    writer.saveAsTable(rows.table)
    partition = f"{LOAD} = {load}, {WHOLE} = {str(whole).lower()}"
    df.sparkSession.sql(f"ALTER TABLE {rows.table} ADD IF NOT EXISTS PARTITION ({partition})")  # even without rows


def _drop_loads(spark: SparkSession, rows: Stored, dropped: Iterable[int]) -> None:
    for load in dropped:
        both = ", ".join(f"PARTITION ({LOAD} = {load}, {WHOLE} = {whole})" for whole in ("true", "false"))
        spark.sql(f"ALTER TABLE {rows.table} DROP IF EXISTS {both}")


def _new_load(spark: SparkSession, rows: Stored | None) -> int:
    """The number of a new load: the time in milliseconds, so that loads of different tables compare.

    What a stopped write left behind, and the name never showed, is dropped first.
    """
    if rows is None:
        return int(time.time() * 1000)
    _drop_loads(spark, rows, [load for load in loads(spark, rows) if load > rows.load])
    return max(int(time.time() * 1000), rows.load + 1)


def _columns(df: DataFrame) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in df.schema if f.name not in (LOAD, WHOLE)]


def overwrite_table(
    spark: SparkSession,
    df: DataFrame,
    layers: Layers,
    table: str,
    comment: str | None = None,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Replace a table's rows and schema; return the table as stored.

    The name shows the new rows only when all are written, so a failure leaves the old contents in
    place. Rows with other columns than before start a new stored table; the old one is then dropped.
    """
    name, key = layers.name(table), layers.key
    before = stored(spark, name)
    buckets = layers.silver_buckets if table == layers.silver and key in df.columns else 0
    load = _new_load(spark, before)
    fits = before is not None and before.buckets == buckets and _columns(spark.table(before.table)) == _columns(df)
    rows = before if fits else Stored(layers.name(f"{table}_rows_{uuid.uuid4().hex[:8]}"), buckets=buckets)
    _add_rows(df, rows, load, True, key)
    _show(spark, name, replace(rows, load=load), comment, properties or {})
    if before is not None and not fits:
        spark.sql(f"DROP TABLE IF EXISTS {before.table}")
    return spark.table(name)


def materialize_table(spark: SparkSession, df: DataFrame, layers: Layers, table: str, comment: str, quality: str) -> DataFrame:
    """Recompute a named query in full and store it with a comment and a ``quality`` tag."""
    return overwrite_table(spark, df, layers, table, comment=comment, properties={"quality": quality})


def append_table(spark: SparkSession, df: DataFrame, layers: Layers, table: str) -> DataFrame:
    """Add rows to a stored table (created from ``df`` when absent)."""
    name = layers.name(table)
    rows = stored(spark, name)
    if rows is None:
        return overwrite_table(spark, df, layers, table)
    _add_rows(df, rows, rows.load, loads(spark, rows)[rows.load], layers.key)
    spark.catalog.refreshTable(name)
    return spark.table(name)


def ensure_target(spark: SparkSession, like: DataFrame, layers: Layers, table: str) -> DataFrame:
    """Create the schema, and an empty table shaped like ``like``, only when absent."""
    ensure_namespace(spark, layers)
    name = layers.name(table)
    if not table_exists(spark, name):
        overwrite_table(spark, like.limit(0), layers, table)
    return spark.table(name)


def check_unique_keys(df: DataFrame, key: str) -> None:
    """Raise ``ValueError`` when a batch holds a NULL or repeated key.

    One aggregation with map-side combine; only offending keys, at most one, reach the
    driver.
    """
    bad = (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col(key).isNull() | (F.col("n") > 1))
        .limit(1)
        .collect()
    )
    if bad:
        raise ValueError(f"upsert source has a NULL or repeated {key}: {bad[0][key]!r}")


def merge_upsert(
    spark: SparkSession,
    source: DataFrame,
    layers: Layers,
    table: str,
    key: str = "transaction_id",
    check_keys: bool = True,
    order: str = f"{LOAD} DESC",
) -> DataFrame:
    """Upsert a keyed batch: matched rows are replaced whole, new keys added, others kept.

    Only the batch is written. The match is plain equality of the key, and the batch wins even with
    an older event, unless ``order`` ranks the rows of a key otherwise. Upserts with another order than
    those before first write the table's rows together. Nothing is deleted. A batch
    with a NULL or repeated key is refused before the table shows any of it. Columns that only the
    table has are NULL in new rows. An absent table is created with the batch as its rows.
    """
    name = layers.name(table)
    rows = stored(spark, name)
    if rows is None:
        if check_keys:
            check_unique_keys(source, key)
        ensure_namespace(spark, layers)
        overwrite_table(spark, source, layers, table)
        rows = stored(spark, name)
    else:
        if rows.order != order and not loads(spark, rows)[rows.load]:
            _fold(spark, layers, name, rows, rows.load)
        own = [F.col(c) if c in source.columns else F.lit(None).cast(kind).alias(c) for c, kind in _columns(spark.table(rows.table))]
        rows = replace(rows, load=_new_load(spark, rows))
        _add_rows(source.select(*own), rows, rows.load, False, layers.key)
        if check_keys:  # as written, so that the batch is computed only once
            try:
                check_unique_keys(spark.table(rows.table).filter(F.col(LOAD) == rows.load), key)
            except ValueError:
                _drop_loads(spark, rows, [rows.load])
                raise
    _show_again(spark, name, replace(rows, key=key, order=order))
    return spark.table(name)


def table_at(spark: SparkSession, layers: Layers, table: str, load: int) -> DataFrame:
    """A table's rows as an earlier load left them."""
    return spark.sql(state_sql(spark, replace(stored(spark, layers.name(table)), load=load)))


def _fold(spark: SparkSession, layers: Layers, name: str, rows: Stored, load: int) -> None:
    """Write the table's rows as of ``load`` together, in place of that load's own rows."""
    _add_rows(spark.sql(state_sql(spark, replace(rows, load=load))), rows, load, True, layers.key)
    _show_again(spark, name, rows)
    spark.sql(f"ALTER TABLE {rows.table} DROP IF EXISTS PARTITION ({LOAD} = {load}, {WHOLE} = false)")


def keep_latest(spark: SparkSession, layers: Layers, table: str, keep: int = 2) -> None:
    """Keep what a table's ``keep`` latest loads left, and drop what only older loads need.

    If the oldest state to keep rests on several loads, its rows are first written together. The
    table stays readable, also if this stops half-way, and a second call finds nothing to drop.
    """
    if keep < 1:
        raise ValueError("keep must be 1 or more")
    name = layers.name(table)
    rows = stored(spark, name)
    known = {load: whole for load, whole in loads(spark, rows).items() if load <= rows.load}
    oldest = list(known)[-keep:][0]
    if not known[oldest]:
        _fold(spark, layers, name, rows, oldest)
    _drop_loads(spark, rows, [load for load in known if load < oldest])


def take_back_loads(spark: SparkSession, layers: Layers, table: str, since: int) -> None:
    """Return a table to its rows before the load ``since``; a table created by it is left empty."""
    name = layers.name(table)
    rows = stored(spark, name)
    known = loads(spark, rows)
    _show_again(spark, name, replace(rows, load=max((load for load in known if load < since), default=0)))
    _drop_loads(spark, rows, [load for load in known if load >= since])


def row_counts(spark: SparkSession, names: Mapping[str, str]) -> DataFrame:
    """One row with the row count of each named table, in a single Spark job.

    ``names`` maps an output column to a table name.
    """
    parts = []
    labels = list(names)
    for label, name in names.items():
        part = spark.table(name).select(
            *[F.lit(1 if other == label else 0).cast("long").alias(other) for other in labels]
        )
        parts.append(part)
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part)
    return stacked.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in labels])
