"""Vectors as whole numbers, so that sums and distances over them are exact in any order."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedforge.llm.staging import staged

#: Components are held within this distance of zero, so that sums of squares fit 64 bits.
LARGEST = 2**25


def integer_vectors(embeddings: DataFrame, scale: int, kept: tuple[str, ...] = ("vec_id",), multiple: int = 1) -> DataFrame:
    """The ``kept`` columns and ``x``: per component floor(scale * component), as 32-bit integers in bytes.

    Rows whose vector is null or holds null or non-finite components are left out. Vectors shorter
    than the longest one, or than a ``multiple``, are filled up with zeros.
    """
    rows = embeddings.select(*kept, "embedding")

    def converted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("embedding")
            lengths = vectors.value_lengths().fill_null(0).to_numpy()
            values = vectors.flatten().to_numpy(zero_copy_only=False).astype(float)  # nulls become NaN
            owner = np.repeat(np.arange(len(vectors)), lengths)
            usable = np.asarray(vectors.is_valid())
            usable[owner[~np.isfinite(values)]] = False
            whole = np.floor(np.nan_to_num(values, posinf=0, neginf=0) * scale).clip(-LARGEST, LARGEST).astype("<i4")
            ends = np.concatenate(([0], np.cumsum(lengths) * 4)).astype(np.int32)
            packed = pa.Array.from_buffers(pa.binary(), len(vectors), [None, pa.py_buffer(ends), pa.py_buffer(whole)])
            columns = [batch.column(name) for name in kept]
            yield pa.RecordBatch.from_arrays([*columns, packed], [*kept, "x"]).filter(pa.array(usable))

    schema = T.StructType([rows.schema[name] for name in kept] + [T.StructField("x", T.BinaryType())])
    found = staged(rows.mapInArrow(converted, schema), "integer-vectors")
    longest = found.agg(F.max(F.length("x"))).first()[0] or 0
    width = max(-(-longest // (4 * multiple)), 1) * 4 * multiple
    return found.withColumn("x", F.expr(f"rpad(x, {width}, X'00')"))


def width_of(vectors: DataFrame) -> int:
    """The number of components of ``integer_vectors``, which all its rows share; 0 without rows."""
    row = vectors.select(F.length("x")).first()
    return row[0] // 4 if row else 0


def as_matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long byte strings as a matrix of 32-bit integers, one row for each."""
    ends = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2], np.uint8)[ends[0] : ends[-1]]
    return data.view("<i4").reshape(len(column), -1)
