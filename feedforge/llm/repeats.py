"""Removal of long byte strings that occur earlier in a corpus.

A string of LENGTH bytes ("window") is found again through its anchor: the ANCHOR-byte substring
with the smallest hash in it, which depends on the window's bytes alone. Neighbouring windows
mostly share their anchor, so a document is a sequence of stretches, each the union of the windows
of one anchor. Only stretches whose anchor occurs more than once can hold repeats. Of those,

* a stretch that occurs earlier as a whole is a repeat in full, found by its hash;
* the first occurrences of different stretches around one anchor are compared byte by byte, in a
  run-length compressed suffix index (:class:`RunLengthIndex`) of the stretches of many anchors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedforge.llm.staging import is_key, numbered, staged

#: Length of the shortest repeat, and of the substrings that anchor it.
LENGTH, ANCHOR = 100, 32
#: Windows per block when a long text is scanned; a bound on memory alone.
BLOCK = 1 << 21
#: Bytes of stretches per index, and the most stretches of one anchor that are indexed.
INDEX_BYTES, INDEX_GROUP = 3_000_000, 5_000


def anchored_stretches(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, first window and number of windows of each stretch of a text, in order."""
    anchors, starts, counts = [], [], []
    windows, choices = len(text) - LENGTH + 1, LENGTH - ANCHOR + 1
    for base in range(0, windows, BLOCK):
        size = min(BLOCK, windows - base)
        rolled = np.frombuffer(text, np.uint8, size + LENGTH - 1, base).astype(np.uint64) + np.uint64(1)
        width, factor = 1, 0x9E3779B97F4A7C15
        while width < ANCHOR:  # hashes of substrings twice as long from two neighbours
            rolled = rolled[: len(rolled) - width] * np.uint64(factor) + rolled[width:]
            width, factor = 2 * width, factor * factor % (1 << 64)
        mixed = (rolled ^ (rolled >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        mixed ^= mixed >> np.uint64(32)
        place = np.uint64(BLOCK * 2 - 1)
        least = (mixed & ~place) | np.arange(len(mixed), dtype=np.uint64)  # of equal hashes the first
        width = 1
        while 2 * width <= choices:
            least = np.minimum(least[: len(least) - width], least[width:])
            width *= 2
        least = np.minimum(least[: len(least) - (choices - width)], least[choices - width :])
        first = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
        anchors.append(mixed[(least[first] & place).astype(np.int64)])
        starts.append(first + base)
        counts.append(np.diff(np.append(first, size)))
    if not anchors:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    return np.concatenate(anchors).view(np.int64), np.concatenate(starts), np.concatenate(counts)


class RunLengthIndex:
    """A run-length compressed Burrows-Wheeler transform of many short strings.

    ``samples`` are the text positions at the starts of its runs and ``overlaps`` how much the
    suffix there has in common with the one before it in sorted order. Inside a run that figure
    falls by one with each position of the text, so the samples give it for every position.
    """

    def __init__(self, pieces: list[bytes]):
        ends = np.cumsum([len(p) + 1 for p in pieces])
        symbols = np.frombuffer(b"\0".join(pieces) + b"\0", np.uint8).astype(np.int64) + 1
        symbols[ends - 1] = 0
        n = len(symbols)
        padded = self._symbols = np.concatenate((symbols, np.zeros(7, np.int64)))
        keys = np.zeros(n, np.int64)
        for j in range(7):
            keys = keys << 9 | padded[j : n + j]
        width, self._levels = 7, []
        while True:
            self.order = np.argsort(keys, kind="stable")
            ordered = keys[self.order]
            ranks = np.zeros(n + 1, np.int64)  # the last stands for all that lies beyond the end
            ranks[self.order] = 1 + np.cumsum(np.concatenate(([0], ordered[1:] != ordered[:-1])))
            self._levels.append((width, ranks.astype(np.int32)))
            if ranks.max() == n:  # no two suffixes are equal this far; a tie would leave their order open
                break
            keys = ranks[:n] << 32 | ranks[np.minimum(np.arange(n) + width, n)]
            width *= 2
        before = np.concatenate(([0], symbols[:-1]))
        before[before == 0] = -np.arange(len(pieces))  # each string has an end of its own
        transform = before[self.order]
        heads = np.flatnonzero(np.concatenate(([True], transform[1:] != transform[:-1])))
        self.samples = self.order[heads]
        self.overlaps = self._common(self.order[heads - 1], self.samples)
        self.overlaps[0] = 0

    def _common(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Length of the common prefix of the suffixes at each pair of positions."""
        n, shared = len(self.order), np.zeros(len(left), np.int64)
        for width, ranks in reversed(self._levels):
            same = ranks[np.minimum(left + shared, n)] == ranks[np.minimum(right + shared, n)]
            shared += width * same
        for _ in range(6):  # the shortest rank covers 7 symbols
            shared += self._symbols[np.minimum(left + shared, n)] == self._symbols[np.minimum(right + shared, n)]
        return shared

    def matching_statistics(self) -> np.ndarray:
        """Per text position, how long a prefix its suffix shares with the one sorted before it."""
        last = np.zeros(len(self.order), np.int64)
        values = np.zeros(len(self.order), np.int64)
        last[self.samples], values[self.samples] = self.samples, self.overlaps
        last = np.maximum.accumulate(last)
        return values[last] - (np.arange(len(last)) - last)

    def repeated(self, length: int) -> np.ndarray:
        """Per text position, whether the ``length`` bytes from there also start further left."""
        follows = self.matching_statistics()[self.order] >= length
        groups = np.flatnonzero(~follows)
        earliest = np.minimum.reduceat(self.order, groups)
        found = np.zeros(len(self.order), bool)
        found[self.order] = self.order > np.repeat(earliest, np.diff(np.append(groups, len(self.order))))
        return found


def _packed(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A first window and a number of windows (under 256) as one whole number."""
    return starts.astype(np.int64) << 8 | counts


def _cut(text: bytes, marks: list[int]) -> tuple[int, int, str, bytes]:
    """Bytes removed, maximal removed runs, SHA-256 of the rest and the rest, given packed repeats."""
    change = np.zeros(len(text) + 1, np.int64)
    at = np.array(marks, np.int64)
    np.add.at(change, at >> 8, 1)
    np.add.at(change, (at >> 8) + (at & 255) + LENGTH - 1, -1)
    gone = np.cumsum(change[:-1]) > 0
    spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
    kept = np.frombuffer(text, np.uint8)[~gone].tobytes() if spans else text
    return int(gone.sum()), spans, hashlib.sha256(kept).hexdigest(), kept


def _stretches(docs: DataFrame, located: bool) -> DataFrame:
    """Anchors of all stretches; if ``located``, also the hash, document and place of each."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                text = text.as_py()
                anchors, starts, counts = anchored_stretches(text)
                columns = [anchors]
                if located:
                    hashes = [xxhash.xxh3_64_intdigest(text[a:b]) for a, b in zip(starts.tolist(), (starts + counts + LENGTH - 1).tolist())]
                    columns += [np.array(hashes, np.uint64).view(np.int64), np.full(len(starts), doc_id), _packed(starts, counts)]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    names = ["anchor", "stretch", "doc_id", "place"][: 4 if located else 1]
    return docs.mapInArrow(batches, ", ".join(f"{n} long" for n in names))


def _compared(pieces: DataFrame) -> DataFrame:
    """Repeats (doc_id, place) among ``pieces`` (anchor, doc_id, place, bytes) of equal anchors."""

    def repeats(held: list[tuple]) -> pa.RecordBatch:
        held.sort(key=lambda r: r[1:3])
        doc_ids, places = [], []
        if held:
            found, at = RunLengthIndex([r[3] for r in held]).repeated(LENGTH), 0
            for _, doc_id, place, piece in held:
                windows = np.concatenate(([False], found[at : at + len(piece) - LENGTH + 1], [False]))
                edges = np.flatnonzero(windows[1:] != windows[:-1])
                places += _packed((place >> 8) + edges[::2], edges[1::2] - edges[::2]).tolist()
                doc_ids += [doc_id] * (len(edges) // 2)
                at += len(piece) + 1
        return pa.RecordBatch.from_arrays([pa.array(doc_ids, pa.int64()), pa.array(places, pa.int64())], ["doc_id", "place"])

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in rows:
            for row in zip(*[c.to_pylist() for c in batch.columns]):
                if size > INDEX_BYTES and row[0] != held[-1][0]:
                    yield repeats(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[3])
        yield repeats(held)

    ready = pieces.repartition("anchor").sortWithinPartitions("anchor")
    return ready.mapInArrow(batches, "doc_id long, place long")


def _counted(pieces: DataFrame) -> DataFrame:
    """As :func:`_compared`, for anchors with very many pieces: window by window, spread by hash."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            out = []
            for anchor, doc_id, place, piece in zip(*[c.to_pylist() for c in batch.columns]):
                for i in range(len(piece) - LENGTH + 1):
                    out.append((anchor, xxhash.xxh3_64_intdigest(piece[i : i + LENGTH]) - (1 << 63), doc_id, place // 256 + i))
            columns = list(zip(*out)) or [()] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["anchor", "window", "doc_id", "start"])

    windows = staged(pieces.mapInArrow(batches, "anchor long, window long, doc_id long, start long"), "repeat-windows")
    first = windows.groupBy("anchor", "window").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count(F.lit(1)).alias("n"))
    first = staged(first.filter("n > 1").drop("n"), "repeat-first-windows")
    later = windows.join(first, ["anchor", "window"]).filter(F.struct("doc_id", "start") != F.col("first"))
    return later.select("doc_id", (F.col("start") * 256 + 1).alias("place"))


RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"


def remove_repeats(docs: DataFrame, with_text: bool = False) -> DataFrame:
    """Remove every byte covered by a 100-byte string that also starts earlier in the corpus.

    Earlier means in a document of smaller doc_id, or further left in the same one. Strings are
    judged on the input, may overlap, and never cross documents. Per row of ``docs``: doc_id,
    n_bytes, n_removed, n_spans (maximal removed runs) and kept_sha256, the digest of the bytes
    left; with ``with_text`` also kept, those bytes. Null texts count as empty; texts under 100
    bytes lose nothing; an empty table gives no rows. Rows that repeat a doc_id are documents of their
    own that follow each other in the order of their texts; rows without one come last.
    """
    if not is_key(docs, "doc_id"):
        rows = numbered(docs.select("doc_id", "text"), "doc_id", "text")
        found = remove_repeats(rows.select(F.col("_number").alias("doc_id"), "text"), with_text)
        ids = rows.select(F.col("doc_id").cast("long").alias("_id"), "_number")
        return found.join(ids, found["doc_id"] == ids["_number"]).select(F.col("_id").alias("doc_id"), *found.columns[1:])
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    again = _stretches(texts, located=False).groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("anchor")
    seen = staged(_stretches(texts, located=True).join(staged(again, "repeat-anchors"), "anchor"), "repeat-stretches")

    firsts = seen.groupBy("anchor", "stretch").agg(F.min(F.struct("doc_id", "place")).alias("first"), F.count(F.lit(1)).alias("n"))
    firsts = staged(firsts, "repeat-firsts")
    whole = seen.join(firsts.filter("n > 1").drop("n"), ["anchor", "stretch"]).filter(F.struct("doc_id", "place") != F.col("first"))
    several = staged(firsts.groupBy("anchor").agg(F.count(F.lit(1)).alias("pieces")).filter("pieces > 1"), "repeat-groups")
    unsure = firsts.join(several, "anchor").select("first.*", "anchor", (F.col("pieces") > INDEX_GROUP).alias("crowded"))

    known = whole.select("doc_id", "place", F.lit(None).cast("long").alias("anchor"), F.lit(False).alias("crowded")).union(
        unsure.select("doc_id", "place", "anchor", "crowded")
    )
    spots = known.groupBy("doc_id").agg(F.collect_list(F.struct("place", "anchor", "crowded")).alias("spots"))
    located = texts.join(staged(spots, "repeat-spots"), "doc_id", "left").select(
        "doc_id",
        "text",
        F.expr("transform(filter(spots, s -> s.anchor IS NULL), s -> s.place)").alias("marks"),
        F.expr(
            f"transform(filter(spots, s -> s.anchor IS NOT NULL), s -> struct(s.anchor, s.place, s.crowded, "
            f"substring(text, int(s.place DIV 256) + 1, int(s.place % 256) + {LENGTH - 1}) AS bytes))"
        ).alias("pieces"),
    )
    located = staged(located, "repeat-located")

    pieces = located.select("doc_id", F.explode("pieces").alias("p")).select("p.anchor", "doc_id", "p.place", "p.bytes", "p.crowded")
    found = _compared(pieces.filter("NOT crowded").drop("crowded")).union(_counted(pieces.filter("crowded").drop("crowded")))
    found = staged(found.groupBy("doc_id").agg(F.collect_list("place").alias("more")), "repeat-found")

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            ids, texts = batch["doc_id"], [t.as_py() for t in batch["text"]]
            cuts = [_cut(t, m) for t, m in zip(texts, batch["marks"].to_pylist())]
            columns = [ids, pa.array(map(len, texts), pa.int64()), *[pa.array(c) for c in list(zip(*cuts))[: 4 if with_text else 3]]]
            yield pa.RecordBatch.from_arrays(columns, names)

    schema = RESULT + ", kept binary" * with_text
    names = [c.split()[0] for c in schema.split(", ")]
    empty = F.array().cast("array<bigint>")
    marked = located.drop("pieces").join(found, "doc_id", "left")
    marks = F.concat(F.coalesce("marks", empty), F.coalesce("more", empty)).alias("marks")
    return marked.select("doc_id", "text", marks).mapInArrow(batches, schema)
