"""Fingerprints that stay alike when a text is changed in places, by context-triggered piecewise hashing.

A rolling hash over the last eight bytes decides where a text is cut, so an insertion moves the cuts with
the text. Each piece gives one character of the signature. A fingerprint holds the signatures at two
neighbouring block sizes, and two fingerprints are compared by edit distance where they share a size.
"""

from __future__ import annotations

import hashlib
import string
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedforge.llm.staging import staged

#: A text is cut at the smallest block size that gives no more cuts than this.
CUTS = 64
#: Bytes that came this often before are told apart by their count.
OFTEN = 8
DIGITS = string.ascii_letters + string.digits + "+/"


def rolling_hashes(data: bytes) -> np.ndarray:
    """A 32-bit hash of the last eight bytes at every position.

    Where the same bytes come back for the ``OFTEN``-th time or later, their hash also depends on how many
    times they came before. So a run of equal lines is cut like any other text, not everywhere or nowhere.
    """
    found = np.zeros(len(data) + 7, np.uint32)
    found[7:] = np.frombuffer(data, np.uint8)
    factor, reach = 0x9E3779B1, 1
    for _ in range(3):
        found = found[reach:] + found[:-reach] * np.uint32(factor)
        factor, reach = factor * factor % 2**32, reach * 2
    found *= np.uint32(0x85EBCA6B)
    slots = found >> np.uint32(32 - len(data).bit_length())
    places = np.flatnonzero(np.bincount(slots)[slots] > OFTEN)
    if len(places):
        places = places[np.argsort(found[places], kind="stable")]
        hashes = found[places]
        first = np.flatnonzero(np.concatenate(([True], hashes[1:] != hashes[:-1])))
        earlier = np.arange(len(places)) - np.repeat(first, np.diff([*first, len(places)]))
        often = earlier >= OFTEN
        found[places[often]] += earlier[often].astype(np.uint32) * np.uint32(0x9E3779B1)
    return found


def fingerprint(text: str) -> str:
    """``size:signature:signature at twice the size``; the block size is 2**size bytes on average."""
    data = text.encode("utf-8", "surrogatepass")
    if not data:
        return "0::"
    hashes, size = rolling_hashes(data), 0
    if len(data) > CUTS:
        size = 33 - int(np.partition(hashes, CUTS)[CUTS]).bit_length()
    signatures = []
    for limit in (2**32 >> size, 2**32 >> size + 1):
        ends = [*(np.flatnonzero(hashes[:-1] < limit) + 1).tolist(), len(data)]
        starts = [0, *ends]
        signatures.append("".join([DIGITS[zlib.crc32(data[a:b]) & 63] for a, b in zip(starts, ends)]))
    return f"{size}:{signatures[0]}:{signatures[1]}"


def likeness(first: Column, second: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1: one less the edit distance's share of the longer signature.

    Fingerprints with the same block size are compared at both sizes and the better match counts, those
    whose sizes differ by a factor of two at the size they share. Others have likeness 0.
    """

    def part(value: Column, i: int) -> Column:
        return F.split_part(value, F.lit(":"), F.lit(i))

    def match(a: Column, b: Column) -> Column:
        longer = F.greatest(F.length(a), F.length(b))
        return F.when(longer == 0, 1.0).otherwise(1 - F.levenshtein(a, b) / longer)

    step = part(first, 1).cast("int") - part(second, 1).cast("int")
    same = F.greatest(match(part(first, 2), part(second, 2)), match(part(first, 3), part(second, 3)))
    return (
        F.when(step == 0, same)
        .when(step == 1, match(part(first, 2), part(second, 3)))
        .when(step == -1, match(part(first, 3), part(second, 2)))
        .otherwise(0.0)
    )


def fingerprints(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id and fingerprint; a null text counts as empty."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text.as_py() or "") for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.string())], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(hashed, "doc_id long, fingerprint string")


def with_end_replaced(text: str, other: str) -> str:
    """``text`` whose last quarter gave way to as many characters from the start of ``other``, or all it has."""
    cut = len(text) // 4
    return text[: len(text) - cut] + other[:cut]


_PAIR = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, next_fingerprint string"


def _pair(doc_id: int | None, text: str, own: str, following: str, next_own: str) -> tuple:
    edited = with_end_replaced(text, following)
    digest = hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest()
    return doc_id, len(text), digest, own, fingerprint(edited), next_own


def edited_likeness(docs: DataFrame) -> DataFrame:
    """How alike each document's fingerprint is to that of an edited copy and to the next document's.

    Per row of ``docs`` (doc_id, text): doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited and near_next. The copy ends with text of the next document, in ascending order of
    doc_id; the first follows the last. Rows without an id come first, rows that repeat an id follow each
    other, and a single document follows itself. A null text counts as empty; an empty table gives no rows.

    The texts are sorted over all tasks and read in order, so each is moved once. A task's last document
    has its successor in a later task; those few pairs, one for each task, are joined afterwards.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    order = ["doc_id", F.xxhash64("text")]

    def in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, held, opening = TaskContext.get().partitionId(), None, None
        for batch in batches:
            found = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                text = text.as_py()
                own = fingerprint(text)
                if held is None:
                    opening = text
                else:
                    found.append((*_pair(*held, text, own), task, opening, None))
                    opening = None
                held = (doc_id, text, own)
            yield _batch(found, schema)
        if held is not None:
            doc_id, text, own = held
            yield _batch([(doc_id, len(text), None, own, None, None, task, opening, text)], schema)

    schema = f"{_PAIR}, task int, opening string, closing string"
    read = rows.repartitionByRange(*order).sortWithinPartitions(*order, "text").mapInArrow(in_order, schema)
    read = staged(_compared(read), "piecewise-pairs")

    openings = read.filter("opening IS NOT NULL").select("task", "opening")
    tasks = openings.select("task", F.lead("task").over(Window.orderBy("task")).alias("following"))
    tasks = tasks.select("task", F.coalesce("following", F.min("task").over(Window.partitionBy())).alias("following"))
    last = read.filter("closing IS NOT NULL").join(tasks, "task").select("doc_id", "closing", "fingerprint", "following")
    ends = last.join(openings.withColumnRenamed("task", "following"), "following").select("doc_id", "closing", "fingerprint", "opening")

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_pair(*row[:3], row[3], fingerprint(row[3])) for row in zip(*[c.to_pylist() for c in batch.columns])]
            yield _batch(found, _PAIR)

    return read.filter("closing IS NULL").drop("task", "opening", "closing").union(_compared(ends.mapInArrow(joined, _PAIR)))


def _compared(pairs: DataFrame) -> DataFrame:
    own = F.col("fingerprint")
    near = [likeness(own, F.col("edited_fingerprint")).alias("near_edited"), likeness(own, F.col("next_fingerprint")).alias("near_next")]
    known = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint"]
    return pairs.select(*known, *near, *[c for c in pairs.columns if c not in known and c != "next_fingerprint"])


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    types = {"long": pa.int64(), "int": pa.int32(), "string": pa.string()}
    fields = [field.split() for field in schema.split(", ")]
    columns = list(zip(*rows)) if rows else [[] for _ in fields]
    return pa.RecordBatch.from_arrays([pa.array(c, types[kind]) for c, (_, kind) in zip(columns, fields)], [name for name, _ in fields])
