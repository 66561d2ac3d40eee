"""Whitened vectors: centred, turned to their main directions and scaled to variance one.

The directions are found by Chebyshev-filtered subspace iteration. A few trial directions are multiplied
by the covariance again and again, in a recurrence whose polynomial is small on the unwanted part of the
spectrum. The covariance itself is never formed: each product is one pass over the distributed vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedforge.llm.integers import as_matrix, integer_vectors, width_of
from feedforge.llm.staging import staged

#: Degree of the filter, and trial directions beyond the wanted ones.
DEGREE, SPARE = 8, 16
#: Largest residual of a direction that counts as found, as a share of the largest variance.
PRECISION = 1e-11


@dataclass(frozen=True)
class Spread:
    """Distinct vectors in blocks, with their number, sums and main directions (columns, by falling variance)."""

    blocks: DataFrame
    count: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float


def in_blocks(vectors: DataFrame) -> DataFrame:
    """Each distinct vector once, many to a row: count, sums and the vectors' bytes."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                rows = as_matrix(batch["x"])
                columns = [pa.array([len(rows)]), pa.array([rows.sum(axis=0, dtype=np.int64)]), pa.array([rows.tobytes()], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["count", "sums", "x"])

    return staged(vectors.select("x").distinct().mapInArrow(packed, "count long, sums array<long>, x binary"), "vector-blocks")


def total(blocks: DataFrame, centre: np.ndarray, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``part`` over all blocks of centred vectors; tasks send one matrix each."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = 0.0
        for batch in batches:
            for block in batch["x"]:
                found = found + part(np.frombuffer(block.as_buffer(), "<i4").reshape(-1, len(centre)) - centre)
        values = np.ravel(found)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(values)], ["cell", "value"])

    cells = blocks.select("x").mapInArrow(summed, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    found = cells.toArrow()
    return found["value"].to_numpy()[np.argsort(found["cell"].to_numpy())]


def _lowest_variance(covariance: Callable[[np.ndarray], np.ndarray], width: int, steps: int = 8) -> float:
    """A low estimate of the smallest variance in any direction, by a short Lanczos run."""
    basis, images = [np.ones(width) / width**0.5 + np.random.default_rng(3).standard_normal(width)], []
    basis[0] /= np.linalg.norm(basis[0])
    while True:
        images.append(covariance(basis[-1][:, None])[:, 0])
        known = np.array(basis).T
        rest = images[-1] - known @ (known.T @ images[-1])
        rest -= known @ (known.T @ rest)
        left = np.linalg.norm(rest)
        if len(basis) == min(steps, width) or left <= 1e-9 * np.linalg.norm(images[0]):
            break
        basis.append(rest / left)
    inner = known.T @ np.array(images).T
    values, turned = np.linalg.eigh((inner + inner.T) / 2)
    return max(0.0, values[0] - left * abs(turned[-1, 0]))


def main_directions(covariance: Callable[[np.ndarray], np.ndarray], width: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` eigenvectors (columns) of largest eigenvalue, and those, largest first.

    ``covariance`` multiplies a matrix of columns by the covariance. Each round filters the trial
    directions, makes them orthonormal and solves the small problem within them, until every wanted
    direction's residual is at most ``PRECISION``.
    """
    size = min(width, wanted + SPARE)
    low = _lowest_variance(covariance, width) if size < width else 0.0
    trial = np.linalg.qr(np.random.default_rng(5).standard_normal((width, size)))[0]
    while True:
        image = covariance(trial)
        inner = trial.T @ image
        values, turned = np.linalg.eigh((inner + inner.T) / 2)
        values, turned = values[::-1], turned[:, ::-1]
        trial, image = trial @ turned, image @ turned
        residuals = np.linalg.norm(image - trial * values, axis=0)[:wanted]
        if (residuals <= PRECISION * values[0]).all():
            return trial[:, :wanted], values[:wanted]
        high = values[-1]
        if high <= PRECISION * values[0]:  # the directions without variance are among the trial ones
            trial = np.linalg.qr(image)[0]
            continue
        middle, half = (high + min(low, 0.99 * high)) / 2, (high - min(low, 0.99 * high)) / 2
        before, now = trial, (image - middle * trial) / half
        for _ in range(DEGREE - 1):
            before, now = now, 2 * (covariance(now) - middle * now) / half - before
            sizes = np.linalg.norm(now, axis=0)
            before, now = before / sizes, now / sizes
        trial = np.linalg.qr(now)[0]


def measure_spread(vectors: DataFrame, components: int = 16) -> Spread:
    """Number, sums and main directions of the distinct ``integer_vectors``.

    Directions without variance are left out, so there are fewer than ``components`` if the vectors
    are few, short or span fewer dimensions.
    """
    width, blocks = width_of(vectors), in_blocks(vectors)
    count = blocks.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
    parts = blocks.select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col").alias("total")).orderBy("pos").collect()
    sums = np.array([r["total"] for r in parts], np.int64)
    if count < 2:
        return Spread(blocks, count, sums, np.empty((width, 0)), np.empty(0), 0.0)
    centre = sums / count
    whole = float(total(blocks, centre, lambda rows: np.array([(rows * rows).sum()]))[0]) / count

    def covariance(columns: np.ndarray) -> np.ndarray:
        return total(blocks, centre, lambda rows: rows.T @ (rows @ columns)).reshape(columns.shape) / count

    directions, variances = main_directions(covariance, width, min(components, width))
    real = variances > 1e-12 * variances[0]
    return Spread(blocks, count, sums, directions[:, real], variances[real], whole)


def whiten(embeddings: DataFrame, components: int = 16, scale: int = 64) -> DataFrame:
    """Per row of ``embeddings`` (vec_id, embedding) and component, counted from 1: the whitened value.

    Vectors are taken in whole steps of 1/``scale``, and mean and covariance cover each distinct one once.
    Columns: vec_id, component, n (distinct vectors), deviation (sum over dimensions of (n * x - sum of
    x)^2, null beyond 64 bits), whitened, explained (the component's share of all variance) and
    identity_error (how far the whitened vectors' covariance is from the identity, at most).

    Rows whose vector is null or holds null or non-finite components are left out, shorter vectors are
    filled up with zeros, and rows that repeat a vec_id are whitened one by one. Components without
    variance are left out, so a table whose vectors are all equal, or an empty one, gives no rows.
    """
    vectors = integer_vectors(embeddings, scale)
    spread = measure_spread(vectors, components)
    turn = spread.directions / np.sqrt(spread.variances)
    count, sums, found = spread.count, spread.sums, len(spread.variances)
    explained, error = spread.variances / (spread.total_variance or 1), 0.0
    if found:
        spans = total(spread.blocks, sums / count, lambda rows: (rows @ turn).T @ (rows @ turn)).reshape(found, found)
        error = float(np.abs(spans / count - np.eye(found)).max())

    def whitened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch) and found:
                rows = as_matrix(batch["x"])
                apart = rows.astype(np.int64) * count - sums
                fits = (apart.astype(float) ** 2).sum(axis=1) < 2**63 * (1 - 1e-9)
                deviation = pa.array((apart * apart).sum(axis=1), mask=~fits)
                owner = pa.array(np.repeat(np.arange(len(rows)), found))
                columns = {
                    "vec_id": batch["vec_id"].take(owner),
                    "component": pa.array(np.tile(np.arange(1, found + 1, dtype=np.int32), len(rows))),
                    "n": pa.array(np.full(len(owner), count)),
                    "deviation": deviation.take(owner),
                    "whitened": pa.array(((rows - sums / count) @ turn).ravel()),
                    "explained": pa.array(np.tile(explained, len(rows))),
                    "identity_error": pa.array(np.full(len(owner), error)),
                }
                yield pa.RecordBatch.from_pydict(columns)

    return vectors.select(F.col("vec_id").cast("long"), "x").mapInArrow(
        whitened, "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    )
