"""Near-duplicate vectors by cross-polytope hashing with several probes and exact verification."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedforge.llm.components import connected_components
from feedforge.llm.staging import is_key, numbered, staged

#: Hash tables, rotated copies hashed together in each, and coordinates probed per copy.
TABLES, FUNCTIONS, PROBES = 12, 2, 2
#: Vectors per block when the members of a crowded bucket are compared.
BLOCK = 4000


def hadamard_rotated(vectors: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Rows rotated by three rounds of random signs and a fast Walsh-Hadamard transform."""
    rows, width = vectors.shape
    size = 1 << max(1, (width - 1).bit_length())
    turned = np.zeros((rows, size))
    turned[:, :width] = vectors
    for _ in range(3):
        turned *= rng.choice([-1.0, 1.0], size)
        step = 1
        while step < size:
            halves = turned.reshape(rows, -1, 2, step)
            turned = np.stack((halves[:, :, 0] + halves[:, :, 1], halves[:, :, 0] - halves[:, :, 1]), 2).reshape(rows, size)
            step *= 2
        turned /= size**0.5
    return turned


def buckets(vectors: np.ndarray, tables: int = TABLES, functions: int = FUNCTIONS, probes: int = PROBES) -> np.ndarray:
    """Per row the buckets it is put in: ``probes ** functions`` for each table, in table order.

    A function's value is the axis, with its sign, nearest to the rotated vector. Further probes
    take the next nearest axes, where close vectors are likely to have gone instead.
    """
    rng, found = np.random.default_rng(11), []
    for table in range(tables):
        keys = np.full((len(vectors), 1), table, np.int64)
        for _ in range(functions):
            turned = hadamard_rotated(vectors, rng)
            axes = np.argsort(-np.abs(turned), axis=1)[:, :probes]
            values = 2 * axes + (np.take_along_axis(turned, axes, 1) < 0)
            keys = (keys[:, :, None] * (2 * turned.shape[1]) + values[:, None, :]).reshape(len(vectors), -1)
        found.append(keys)
    return np.concatenate(found, axis=1)


def _meeting_places(a: np.ndarray, b: np.ndarray, homes: np.ndarray, at_home: np.ndarray, home: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The one bucket in which each pair of rows (a, b) is counted.

    This is the home of one of them if the other is there too, and otherwise the smallest bucket
    that they share. ``at_home[i, j]`` says whether row i is in bucket ``homes[j]``, and ``home``
    is each row's place in ``homes``.
    """
    none = np.iinfo(np.int64).max
    place = np.minimum(np.where(at_home[b, home[a]], homes[home[a]], none), np.where(at_home[a, home[b]], homes[home[b]], none))
    strangers = np.flatnonzero(place == none)
    for part in np.split(strangers, range(20_000, len(strangers), 20_000)):
        ours, theirs = (keys[side[part]].reshape(len(part), TABLES, keys.shape[1] // TABLES) for side in (a, b))
        same = ours[:, :, :, None] == theirs[:, :, None, :]
        place[part] = np.where(same, ours[:, :, :, None], none).min(axis=(1, 2, 3))
    return place


def _links(ids: np.ndarray, weights: np.ndarray, own_homes: np.ndarray, units: np.ndarray, keys: np.ndarray, first: int, bucket: int, cosine: float):
    """Links between two blocks of a bucket: per vector the weight of those counted here, and its local root.

    The first ``first`` rows are compared with the others, or all rows with each other if there are no others.
    """
    counted, roots = np.zeros(len(ids), np.int64), ids.copy()
    homes, home = np.unique(own_homes, return_inverse=True)
    at_home = None
    start = first if first < len(ids) else 0
    step = max(1, 1_000_000 // (len(ids) - start))
    for low in range(0, first, step):
        close = units[low : min(low + step, first)] @ units[start:].T >= cosine
        a, b = np.nonzero(close if start else np.triu(close, low + 1))
        if not len(a):
            continue
        a, b = a + low, b + start
        if at_home is None:
            at_home = np.zeros((len(ids), len(homes)), bool)
            spots = np.minimum(np.searchsorted(homes, keys), len(homes) - 1)
            row, column = np.nonzero(homes[spots] == keys)
            at_home[row, spots[row, column]] = True
        here = _meeting_places(a, b, homes, at_home, home, keys) == bucket
        np.add.at(counted, a[here], weights[b[here]])
        np.add.at(counted, b[here], weights[a[here]])
        for near in np.split(np.arange(len(a)), np.flatnonzero(np.diff(a)) + 1):  # by row of the first block
            met = np.append(roots[b[near]], roots[a[near[0]]])
            if met.min() != met.max():
                roots[np.isin(roots, met)] = met.min()
    return counted, roots


def near_duplicate_vectors(embeddings: DataFrame, cosine: float = 0.95) -> DataFrame:
    """Per row of ``embeddings`` (vec_id, embedding): vec_id, n_links, component_id and kept.

    Two vectors are linked when they share a bucket and their cosine, in double precision, is at
    least ``cosine``. n_links counts the others linked directly, component_id is the smallest
    vec_id reachable over links, the vector's own included, and kept marks the rows that equal it.
    Vectors that are null, zero or hold null or non-finite components, and vectors of different
    lengths, are never linked. Rows that repeat a vec_id, or have none, count as separate vectors. An empty table
    gives no rows.

    Equal vectors are compared once. A bucket with many different vectors is cut into blocks that
    are compared pair by pair in separate tasks, and each task returns sums and roots, not pairs.
    Close vectors share most of their buckets, so each calls the fullest of them its home: vectors
    of one home are compared there only, and other buckets leave out blocks of the same home.
    """
    if not is_key(embeddings, "vec_id"):
        vectors = numbered(embeddings.select("vec_id", "embedding"), "vec_id")
        found = near_duplicate_vectors(vectors.select(F.col("_number").alias("vec_id"), "embedding"), cosine)
        own, first = vectors.select("_number", "vec_id"), vectors.select(F.col("_number").alias("component_id"), F.col("vec_id").alias("_first"))
        named = found.withColumnRenamed("vec_id", "_number").join(own, "_number").join(first, "component_id")
        return named.select("vec_id", "n_links", F.col("_first").alias("component_id"), F.col("vec_id").eqNullSafe(F.col("_first")).alias("kept"))
    size = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    usable = F.coalesce((size > 0) & (size < float("inf")), F.lit(False))  # null and NaN are not
    same = [F.xxhash64("embedding").alias("h1"), F.xxhash64(F.lit("again"), "embedding").alias("h2")]
    rows = embeddings.select(F.col("vec_id").cast("long"), "embedding", *same, (usable & ~F.isnan(size)).alias("usable"))
    groups = rows.filter("usable").groupBy("h1", "h2").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("embedding").alias("embedding"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = [np.array(v, float) for v in batch["embedding"].to_pylist()]
            units = [v / np.linalg.norm(v) for v in vectors]
            keys: list = [[]] * len(units)
            for width in {len(u) for u in units}:
                own = [i for i, u in enumerate(units) if len(u) == width]
                for i, k in zip(own, buckets(np.array([units[i] for i in own]))):
                    keys[i] = (k * 4096 + width % 4096).tolist()
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["copies"], pa.array([np.array(k).tobytes() + u.tobytes() for k, u in zip(keys, units)], pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                ["id", "copies", "packed", "keys"],
            )

    points = staged(groups.select("id", "copies", "embedding").mapInArrow(hashed, "id long, copies long, packed binary, keys array<long>"), "vector-points")
    postings = points.select("id", F.explode("keys").alias("bucket"))
    sizes = staged(postings.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).filter("n > 1"), "vector-buckets")
    shared = postings.join(sizes, "bucket").groupBy("id").agg(F.collect_list(F.struct("n", (-F.col("bucket")).alias("minus"))).alias("buckets"))
    homes = staged(shared.select("id", (-F.array_max("buckets")["minus"]).alias("home"), "buckets"), "vector-homes")
    members = homes.select("id", "home", F.explode(F.transform("buckets", lambda b: -b["minus"])).alias("bucket"))

    classes = members.groupBy("bucket", "home").agg(F.count(F.lit(1)).alias("n"))
    large = F.col("n") >= BLOCK  # the vectors of smaller classes share blocks, whose home is -1
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    rest = F.ceil(F.coalesce(F.sum(F.when(~large, F.col("n"))), F.lit(0)) / BLOCK).cast("int")
    parts = classes.groupBy("bucket").agg(
        F.concat(F.flatten(F.collect_list(F.when(large, F.array_repeat("home", blocks)))), F.array_repeat(F.lit(-1).cast("long"), rest)).alias("parts"),
        ((F.count(F.lit(1)) > 1) | (F.max("home") == F.col("bucket"))).alias("needed"),
    )
    parts = staged(parts.filter("needed").drop("needed"), "vector-blocks")  # the home of every block
    placed = members.join(parts, "bucket").withColumn("kind", F.when(F.array_contains("parts", F.col("home")), F.col("home")).otherwise(-1))
    alike = F.size(F.filter("parts", lambda p: p == F.col("kind")))
    own = (F.array_position("parts", F.col("kind")) - 1 + F.pmod(F.xxhash64("id"), alike)).cast("int")
    pairs = placed.select("id", "bucket", "kind", own.alias("own"), F.posexplode("parts").alias("other", "other_kind"))
    pairs = pairs.filter("other_kind <> kind OR kind = -1 OR kind = bucket")
    place = F.struct("bucket", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), (F.col("own") > F.col("other")).alias("second"))
    places = pairs.groupBy("id").agg(F.collect_list(place).alias("places")).join(homes.select("id", "home"), "id")

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns]))
        for (bucket, _, _), group in groupby(rows, key=lambda row: (row[0], row[1], row[2])):
            held = list(group)
            first = sum(not row[3] for row in held)  # rows of the second block come last
            if len(held) == 1 or first == 0 or first == len(held) and held[0][1] != held[0][2]:
                continue
            ids, weights, own_homes = (np.array([row[i] for row in held]) for i in (4, 5, 6))
            packed = np.frombuffer(b"".join(row[7] for row in held), np.int64).reshape(len(held), -1)
            hashes = TABLES * PROBES**FUNCTIONS
            counted, roots = _links(ids, weights, own_homes, packed[:, hashes:].view(float), packed[:, :hashes], first, bucket, cosine)
            linked = (counted > 0) | (roots != ids)
            out = [ids[linked], counted[linked], roots[linked]]
            yield pa.RecordBatch.from_arrays([pa.array(o, pa.int64()) for o in out], ["id", "links", "root"])

    block = ["bucket", "low", "high"]
    ready = places.join(points.drop("keys"), "id").select(F.inline("places"), "id", "copies", "home", "packed")
    partitions = int(embeddings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = ready.repartition(partitions, *block).sortWithinPartitions(*block, "second").mapInArrow(compared, "id long, links long, root long")
    found = staged(found, "vector-links")
    edges = found.filter("id <> root").select(F.col("id").alias("a"), F.col("root").alias("b")).distinct()
    linked = connected_components(edges).withColumnRenamed("node", "id")
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    known = groups.select("h1", "h2", "id", "copies").join(counts, "id", "left").join(linked, "id", "left")
    known = staged(known.withColumn("usable", F.lit(True)), "vector-groups")
    component = F.coalesce("component", "id", "vec_id")
    return rows.drop("embedding").join(known, ["h1", "h2", "usable"], "left").select(
        "vec_id",
        F.coalesce(F.col("links") + F.col("copies") - 1, F.col("copies") - 1, F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )
