"""Reading damaged or mislabelled uploads: every record that can still be read is saved.

The plain readers turn a truncated JSON array into one all-NULL row, read only the first record
of JSON Lines named as an array, and lose the first record of a CSV file without a header. Here
each file is searched for records instead, by one task per file.
"""

from __future__ import annotations

import csv
import io
import json
import re
from collections.abc import Iterator, Mapping
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from feedforge.schema import RAW_FIELDS, RAW_SCHEMA

#: Records per batch handed back to Spark.
BATCH = 10_000
SPACE = re.compile(r"[ \t\n\r]*")
#: White space and control characters; a CSV line of nothing else is blank.
BLANKS = "".join(map(chr, range(33)))


def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} is not valid JSON")


_value_at = json.JSONDecoder(parse_int=str, parse_float=str, parse_constant=_refuse).raw_decode


def object_at(text: str, start: int) -> tuple[dict[str, str | None], int]:
    """The members of the JSON object whose brace is at ``start``, and the position behind it.

    Strings are decoded; numbers, booleans and nested values keep their text as written. Raises
    ``ValueError`` when no valid object begins there.
    """
    members: dict[str, str | None] = {}
    at = SPACE.match(text, start + 1).end()
    if text[at : at + 1] == "}":
        return members, at + 1
    while text[at : at + 1] == '"':
        name, at = _value_at(text, at)
        at = SPACE.match(text, at).end()
        if text[at : at + 1] != ":":
            break
        first = SPACE.match(text, at + 1).end()
        value, at = _value_at(text, first)
        members[name] = value if value is None or text[first] == '"' else text[first:at]
        at = SPACE.match(text, at).end()
        if text[at : at + 1] == "}":
            return members, at + 1
        if text[at : at + 1] != ",":
            break
        at = SPACE.match(text, at + 1).end()
    raise ValueError(f"no JSON object at {start}")


def json_objects(text: str) -> Iterator[tuple[dict[str, str | None], int, int]]:
    """The members of each JSON object in a text, and where it begins and ends.

    Reading goes on behind each object; a brace that begins no valid object is skipped, and so are
    objects with none of the raw fields.
    """
    at = text.find("{")
    while at >= 0:
        try:
            members, behind = object_at(text, at)
        except (ValueError, RecursionError):
            behind = at + 1
        else:
            if not members.keys().isdisjoint(RAW_FIELDS):
                yield members, at, behind
        at = text.find("{", behind)


def json_records(text: str) -> Iterator[list[str | None]]:
    """The raw fields of each JSON object in a text, whatever stands between the objects."""
    for members, _, _ in json_objects(text):
        yield [members.get(field) for field in RAW_FIELDS]


def csv_records(text: str) -> Iterator[list[str | None]]:
    """The raw fields of each line of a CSV text that isn't blank; empty fields are NULL.

    A first line that holds exactly the raw fields' names, in any order, says which field is which.
    Any other first line is a record, and fields bind by position.
    """
    order = range(len(RAW_FIELDS))
    for number, line in enumerate(io.StringIO(text, newline=None)):
        if not line.strip(BLANKS):
            continue
        fields = next(csv.reader([line.removesuffix("\n")]))
        if number == 0 and sorted(fields) == sorted(RAW_FIELDS):
            order = [fields.index(name) for name in RAW_FIELDS]
            continue
        yield [fields[i] or None if i < len(fields) else None for i in order]


RECORDS = {"json": json_records, "jsonl": json_records, "csv": csv_records}


def recovered_records(spark: SparkSession, folders: Mapping[str, str]) -> DataFrame:
    """Every readable record of the files below ``folders`` (format: folder), as raw text columns.

    Formats are json, jsonl and csv. Byte-order marks are dropped, and bytes that aren't UTF-8 are
    replaced. A file must fit into its task's memory; folders without files give no rows.
    """
    found = spark.createDataFrame([], RAW_SCHEMA)
    for fmt, folder in folders.items():
        records = RECORDS[fmt]

        def batches(rows: Iterator[pa.RecordBatch], records=records) -> Iterator[pa.RecordBatch]:
            csv.field_size_limit((1 << 31) - 1)
            for batch in rows:
                for content in batch["content"]:
                    each = records(content.as_py().decode("utf-8-sig", "replace"))
                    while chunk := list(islice(each, BATCH)):
                        yield pa.RecordBatch.from_arrays([pa.array(map(storable, c), pa.string()) for c in zip(*chunk)], RAW_FIELDS)

        files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
        found = found.union(files.select("content").mapInArrow(batches, RAW_SCHEMA))
    return found


def storable(value: str | None) -> str | None:
    """A text without the lone surrogates that JSON escapes can write and UTF-8 can't."""
    return value if value is None or value.isascii() else value.encode("utf-8", "replace").decode()
