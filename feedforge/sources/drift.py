"""Fields and value types of uploaded JSON files, since the readers drop or convert new ones unnoticed."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedforge.schema import RAW_FIELDS
from feedforge.sources.readers import relative_path
from feedforge.sources.recovery import json_objects, storable

TYPES = {str: "string", float: "number", bool: "boolean", type(None): "null", dict: "object", list: "array"}


def fields_per_file(spark: SparkSession, folders: Mapping[str, str]) -> DataFrame:
    """Per file below ``folders`` (format: folder), field and JSON type: how many records hold it so.

    Columns: file_path, relative to its folder; field_name; value_type; record_count. Records are those
    that recovery finds, so damaged and mislabelled files count too. Only the top level of a record
    counts. A file must fit into its task's memory; what leaves the task is one row per field and type.
    """

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for path, content in zip(batch["file_path"].to_pylist(), batch["content"]):
                text, met = content.as_py().decode("utf-8-sig", "replace"), Counter()
                for _, start, end in json_objects(text):
                    values = json.loads(text[start:end], parse_int=float)
                    met.update((storable(name), TYPES[type(value)]) for name, value in values.items())
                names, types = ([key[i] for key in met] for i in (0, 1))
                columns = [pa.array([path] * len(met), pa.string()), pa.array(names, pa.string()), pa.array(types, pa.string()), pa.array(met.values(), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["file_path", "field_name", "value_type", "record_count"])

    schema = "file_path string, field_name string, value_type string, record_count long"
    found = spark.createDataFrame([], schema)
    for folder in folders.values():
        files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
        own = files.select(relative_path(F.col("_metadata.file_path"), folder).alias("file_path"), "content")
        found = found.union(own.mapInArrow(batches, schema))
    return found


def field_drift(fields: DataFrame, landings: DataFrame) -> DataFrame:
    """The rows of ``fields_per_file`` with ``known`` and ``first_seen``.

    ``known`` marks the raw fields that the readers keep. ``first_seen`` marks the earliest file that holds the
    field with that type, by ``landed_at`` and then ``file_path`` of ``landings``, which has one row per file.
    """
    dated = fields.join(landings.select("file_path", "landed_at"), "file_path")
    first = dated.groupBy("field_name", "value_type").agg(F.min(F.struct("landed_at", "file_path"))["file_path"].alias("first"))
    return dated.join(first, ["field_name", "value_type"]).select(
        "file_path",
        "field_name",
        "value_type",
        "record_count",
        F.col("field_name").isin(*RAW_FIELDS).alias("known"),
        (F.col("file_path") == F.col("first")).alias("first_seen"),
    )
