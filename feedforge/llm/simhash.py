"""Near-duplicate documents by SimHash fingerprints and an inverted index on their bytes."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedforge.llm.components import connected_components
from feedforge.llm.staging import staged


def fingerprint(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """64-bit SimHash of a text's word shingles, repeats included; 0 for a text without words.

    Letters A-Z are lower-cased and words are split at ASCII white space. A bit is set when it
    is set in over half of the shingles' XXH64 hashes.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    line, digest = b" ".join(words), xxhash.xxh64_intdigest
    if len(words) <= shingle:
        return digest(line, seed)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[: len(words) - shingle + 1].tolist()
    hashes = np.array([digest(line[i:j], seed) for i, j in zip(starts, ends[shingle - 1 :].tolist())], "<u8")
    ones = np.zeros(64, np.int64)
    for block in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[block : block + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """Per row of ``docs``: doc_id and simhash, the fingerprint as a signed 64-bit integer."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            found = np.array([fingerprint(t.as_py(), shingle) for t in batch["text"]], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found)], ["doc_id", "simhash"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(batches, "doc_id long, simhash long")


def _mask(positions: tuple[int, ...]) -> int:
    """The 64-bit mask, as a signed integer, that keeps the bytes at these positions."""
    mask = sum(0xFF << 8 * p for p in positions)
    return mask - (1 << 64) if mask >> 63 else mask


def _posting_masks(differing: int) -> list[int]:
    """Masks of byte positions such that fingerprints differing in so many bytes agree under one.

    The eight positions are cut into differing + 2 runs; as each differing byte spoils one run,
    at least two runs agree whole, so each list is keyed by the bytes of two runs.
    """
    runs = [tuple(int(p) for p in r) for r in np.array_split(np.arange(8), differing + 2)]
    return [_mask(a + b) for a, b in combinations(runs, 2)]


def similar_fingerprints(simhashes: DataFrame, bits: int = 2, longest: int = 100) -> DataFrame:
    """Edges (a, b) that connect all of ``simhashes`` (simhash; distinct) at most 2 bits apart.

    Fingerprints that differ in at most 2 bits share at least 6 of their 8 positional bytes. They
    are posted in lists keyed by bytes at fixed positions, so chosen that each such pair meets in
    one. Per pair that meets, the shared positional bytes are counted, pairs below the minimum are
    dropped, and the rest are verified bit by bit.

    A list of more than ``longest`` entries is not paired. Its members are connected exactly by
    way of the values one bit away: two fingerprints are at most 2 bits apart if and only if they
    are the same as, or one bit from, some common value. No value has over 65 such neighbours, so
    no group is large however many fingerprints crowd together.
    """
    if not 0 <= bits <= 2:
        raise ValueError("bits must be 0, 1 or 2")
    masks = F.array(*[F.struct(F.lit(i).alias("slot"), F.col("simhash").bitwiseAND(F.lit(m)).alias("bytes")) for i, m in enumerate(_posting_masks(bits))])
    postings = simhashes.select("simhash", F.explode(masks).alias("list")).select("simhash", "list.*")
    lengths = staged(postings.groupBy("slot", "bytes").agg(F.count(F.lit(1)).alias("entries")).filter("entries > 1"), "posting-lengths")
    met = staged(postings.join(lengths, ["slot", "bytes"]), "postings")

    short = met.filter(F.col("entries") <= longest).drop("entries")
    differing = F.col("a").bitwiseXOR(F.col("b"))
    shared = reduce(Column.__add__, [(differing.bitwiseAND(F.lit(_mask((p,)))) == 0).cast("int") for p in range(8)])
    pairs = (
        short.withColumnRenamed("simhash", "a").join(short.withColumnRenamed("simhash", "b"), ["slot", "bytes"])
        .filter("a < b").filter(shared >= 8 - bits).filter(F.bit_count(differing) <= bits).select("a", "b")
    )

    crowded = met.filter(F.col("entries") > longest).select("simhash").distinct()
    if bits == 2:
        flips = [0] + [1 << i if i < 63 else -(1 << 63) for i in range(64)]
        near = F.explode(F.array(*[F.col("simhash").bitwiseXOR(F.lit(f)) for f in flips]))
        groups = crowded.select("simhash", near.alias("middle")).groupBy("middle").agg(F.collect_set("simhash").alias("all"))
        hubs = groups.filter(F.size("all") > 1).select(F.array_min("all").alias("a"), F.explode("all").alias("b"))
    else:  # one bit apart at most: the neighbours themselves
        flips = [1 << i if i < 63 else -(1 << 63) for i in range(64)][: 64 * bits]
        near = crowded.select(F.col("simhash").alias("a"), F.explode(F.array(*[F.col("simhash").bitwiseXOR(F.lit(f)) for f in flips]) if flips else F.array().cast("array<bigint>")).alias("b"))
        hubs = near.join(crowded.select(F.col("simhash").alias("b")), "b").select("a", "b")
    return pairs.union(hubs.filter("a <> b")).distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, bits: int = 2) -> DataFrame:
    """Per row of ``docs``: doc_id, fingerprint (16 hex digits) and component_id.

    Documents whose fingerprints differ in at most ``bits`` bits are linked; component_id is the
    smallest doc_id reachable over links, the document's own included. Null, empty and blank
    texts have fingerprint zero and are linked like any others; rows that repeat a doc_id are one
    document; an empty table gives no rows. Equal fingerprints are reduced to one before the
    search, so a text copied a million times costs one row there.
    """
    rows = staged(fingerprints(docs, shingle), "simhash-rows")
    distinct = staged(rows.groupBy("simhash").agg(F.min("doc_id").alias("first_id")), "simhash-distinct")
    edges = staged(similar_fingerprints(distinct.select("simhash"), bits), "simhash-links")
    linked = connected_components(edges).withColumnRenamed("node", "simhash")
    placed = distinct.join(linked, "simhash", "left").select("simhash", "first_id", F.coalesce("component", "simhash").alias("component"))
    placed = staged(placed, "simhash-groups")
    smallest = staged(placed.groupBy("component").agg(F.min("first_id").alias("component_id")), "simhash-smallest")
    named = staged(placed.join(smallest, "component").select("simhash", "component_id"), "simhash-components")
    return rows.join(named, "simhash").select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")
