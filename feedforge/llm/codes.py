"""Short codes for vectors: each part of a vector is replaced by its nearest codebook entry.

The nearest entries are found with a trie over the distinct parts in lexicographic order. Parts that
begin with the same components share a path, and a path's distances to all entries are added up once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedforge.llm.integers import as_matrix, integer_vectors, width_of
from feedforge.llm.staging import staged

#: Nodes of the trie that are visited together; bounds the memory held for each level.
TOGETHER = 512


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per row of ``parts`` its nearest entry (ties: the lower index) and the squared distance.

    ``parts`` are distinct and sorted so that equal beginnings stand together. The traversal goes
    depth first; on the way down each node adds one component's distances to those of its parent.
    """
    count, width = parts.shape
    new = np.ones((count, width), bool)
    new[1:] = np.logical_or.accumulate(parts[1:] != parts[:-1], axis=1)
    longest = sum(np.sqrt((rows.astype(float) ** 2).sum(axis=1).max()) for rows in (parts, entries))
    exact = np.float32 if longest**2 < 2**23 else np.float64 if longest**2 < 2**52 else np.int64
    values, targets = parts.astype(exact), np.ascontiguousarray(entries.T).astype(exact)
    index, distance = np.empty(count, np.int64), np.empty(count, np.int64)

    def visit(start: int, end: int, depth: int, sums: np.ndarray) -> None:
        if depth == width:
            index[start:end] = sums.argmin(axis=1)
            distance[start:end] = sums[np.arange(end - start), index[start:end]]
            return
        children = start + np.flatnonzero(new[start:end, depth])
        parents = np.cumsum(new[start:end, depth - 1])[children - start] - 1 if depth else np.zeros(len(children), int)
        groups = np.array_split(np.arange(len(children)), -(-len(children) // TOGETHER))
        for group in groups:
            after = group[-1] + 1
            step = values[children[group], depth, None] - targets[depth]
            step *= step
            step += sums[parents[group]]
            visit(children[group[0]], children[after] if after < len(children) else end, depth + 1, step)

    if count:
        visit(0, count, 0, np.zeros((1, len(entries)), exact))
    return index, distance


def fit_codebooks(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> np.ndarray:
    """Codebooks [part, entry, position] learnt from all of ``integer_vectors``.

    They start as the parts of the vectors with the smallest ids. In each round every part goes to its
    nearest entry, and each entry becomes the mean of its parts, rounded down; unused entries stay.
    Equal parts are reduced to one with a count first, and only sums per entry leave the tasks.
    """
    width = width_of(vectors) // parts
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "x").limit(entries).select("x").collect()
    books = np.array([np.frombuffer(r[0], "<i4") for r in first], np.int64).reshape(len(first), parts, width).transpose(1, 0, 2)
    if not len(first):
        return books
    cut = F.array(*[F.struct(F.lit(p).alias("part"), F.substring("x", p * width * 4 + 1, width * 4).alias("x")) for p in range(parts)])
    counted = vectors.select(F.explode(cut).alias("cut")).groupBy("cut.part", "cut.x").agg(F.count(F.lit(1)).alias("n"))
    counted = staged(counted.repartitionByRange("part", "x").sortWithinPartitions("part", "x"), "vector-parts")

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((parts, len(first), width + 1), np.int64)  # last position: how many
        for batch in batches:
            places, n = batch["part"].to_numpy(), batch["n"].to_numpy()
            found = as_matrix(batch["x"]) if len(n) else np.empty((0, width), "<i4")
            for p in np.unique(places):
                own = places == p
                index, _ = nearest_entries(found[own], books[p])
                weighted = np.column_stack((found[own], np.ones(own.sum(), np.int64))) * n[own, None]
                np.add.at(totals[p], index, weighted)
        cells = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(totals.ravel()[cells])], ["cell", "total"])

    for _ in range(rounds):
        sums = counted.mapInArrow(summed, "cell long, total long").groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
        totals = np.zeros((parts, len(first), width + 1), np.int64)
        totals.ravel()[sums["cell"].to_numpy()] = sums["total"].to_numpy()
        used = totals[:, :, -1:]
        books = np.where(used > 0, totals[:, :, :-1] // np.maximum(used, 1), books)
    return books


def encode(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """``vectors`` with ``code``, the index of each part's nearest entry, and ``error``, the squared distance.

    ``code`` holds two hexadecimal digits for each part.
    """
    parts, _, width = books.shape

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            index, error = np.zeros((len(batch), parts), np.uint8), np.zeros(len(batch), np.int64)
            for p in range(parts) if len(batch) else ():
                distinct, back = np.unique(as_matrix(batch["x"])[:, p * width : (p + 1) * width], axis=0, return_inverse=True)
                found, distance = nearest_entries(distinct, books[p])
                index[:, p] = found[back]
                error += distance[back]
            digits, kept = index.tobytes().hex(), [c for c in batch.schema.names if c != "x"]
            codes = [digits[i * 2 * parts : (i + 1) * 2 * parts] for i in range(len(batch))]
            columns = [batch[c] for c in kept]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(codes, pa.string()), pa.array(error)], [*kept, "code", "error"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in vectors.schema if f.name != "x")
    return vectors.mapInArrow(encoded, f"{fields}, code string, error long")


def compress_vectors(embeddings: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Four-byte codes of the rows of ``embeddings`` (vec_id, embedding, label), and their codebooks.

    The codes come with vec_id, label and the squared error, in units of 1/1024. Rows whose vector is null
    or holds null or non-finite components are left out, shorter vectors are filled up with zeros, and rows
    that repeat a vec_id are coded one by one. An empty table gives no rows.
    """
    vectors = integer_vectors(embeddings, 1024, ("vec_id", "label"), multiple=4)
    books = fit_codebooks(vectors)
    return encode(vectors, books), books
