"""Run one job of the flow from the command line, for a scheduler to call.

    python -m feedforge incremental --root s3://bucket/warehouse --schema sales \
        --source s3://bucket/landing/2026/05/08/ --format json
    python -m feedforge setup|bronze|silver|gold|refresh|replay|clean ...

``setup`` creates the schema and lands the raw input, which ``bronze`` then takes when it is given
no ``--source``. ``bronze``, ``silver`` and ``gold`` are the three stages of the incremental flow, each
reading only the stored layer before it; ``incremental`` runs all three; ``refresh``
rebuilds every table from the given files alone; ``replay`` applies landed files in
landing order (the source must carry ``source_file`` and ``landed_at``, as a Parquet
landing table does); ``clean`` drops all but each table's two latest states. Stages started as
separate processes share the tables through the session's catalog, which must then be a lasting
one, such as a Hive metastore. The run's row counts are printed as one JSON line.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import SparkSession

from feedforge.plans.declarative import run_full_refresh
from feedforge.plans.incremental import (
    run_bronze_stage_from_files,
    run_bronze_stage_from_landed,
    run_gold_stage,
    run_incremental_load_from_files,
    run_metrics,
    run_setup_stage,
    run_silver_stage,
)
from feedforge.plans.replay import run_replay
from feedforge.sources.readers import read_raw
from feedforge.tables import Layers, keep_latest

JOBS = ("incremental", "setup", "bronze", "silver", "gold", "refresh", "replay", "clean")


def main(argv: list[str] | None = None) -> dict:
    parser = argparse.ArgumentParser(prog="feedforge", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("--root", required=True, help="shared folder holding the table data")
    parser.add_argument("--schema", required=True, help="catalog schema of the five tables")
    parser.add_argument("--catalog", default="", help="catalog name, empty for the session's")
    parser.add_argument("--source", help="landed files (a folder or a file) to read")
    parser.add_argument("--format", default="json", help="json, jsonl, csv, or parquet for setup and replay")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"feedforge-{args.job}").getOrCreate()
    layers = Layers(root=args.root, schema=args.schema, catalog=args.catalog)
    if args.job in ("incremental", "setup", "refresh", "replay") and not args.source:
        parser.error(f"{args.job} needs --source")

    if args.job == "incremental":
        result = run_incremental_load_from_files(spark, layers, args.source, args.format)
    elif args.job == "setup":
        stored = args.format == "parquet"
        raw = spark.read.parquet(args.source) if stored else read_raw(spark, args.source, args.format, multi_line_csv=True)
        run_setup_stage(spark, layers, raw)
        result = {}
    elif args.job == "bronze":
        if args.source:
            run_bronze_stage_from_files(spark, layers, args.source, args.format)
        else:
            run_bronze_stage_from_landed(spark, layers)
        result = run_metrics(spark, layers).first().asDict() if _all_exist(spark, layers) else {}
    elif args.job == "silver":
        run_silver_stage(spark, layers)
        result = {}
    elif args.job == "gold":
        run_gold_stage(spark, layers)
        result = run_metrics(spark, layers).first().asDict()
    elif args.job == "refresh":
        result = run_full_refresh(spark, layers, read_raw(spark, args.source, args.format, multi_line_csv=True))
    elif args.job == "clean":
        for table in layers.all_tables():
            keep_latest(spark, layers, table)
        result = {}
    else:
        feed = spark.read.format(args.format).load(args.source)
        result = run_replay(spark, layers, feed, args.source)
    print(json.dumps(result, default=str))
    return result


def _all_exist(spark: SparkSession, layers: Layers) -> bool:
    return all(spark.catalog.tableExists(layers.name(t)) for t in layers.all_tables())


if __name__ == "__main__":
    main()
