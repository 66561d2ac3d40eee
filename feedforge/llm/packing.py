"""Packing documents into fixed-length training sequences, similar documents side by side."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedforge.llm.staging import staged
from feedforge.llm.tokens import TextEncoder

#: Dimensions of a document's vector, and bits of each along the curve.
DIMENSIONS, BITS = 4, 8

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def hilbert_key(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position along the Hilbert curve of each row of ``cells`` (whole numbers below 2**bits)."""
    x = [c.astype(np.int64) for c in cells.T]
    for step in (1 << b for b in range(bits - 1, 0, -1)):
        for i in range(len(x)):
            high, low = (x[i] & step) != 0, step - 1
            swap = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] = np.where(high, x[0] ^ low, x[0] ^ swap)
            x[i] = x[i] ^ swap if i else x[0]
    for i in range(1, len(x)):
        x[i] = x[i] ^ x[i - 1]
    turn = np.zeros_like(x[0])
    for step in (1 << b for b in range(bits - 1, 0, -1)):
        turn = np.where((x[-1] & step) != 0, turn ^ (step - 1), turn)
    key = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for axis in x:
            key = key << 1 | ((axis ^ turn) >> b & 1)
    return key


def tokenised(docs: DataFrame, tokenizer_dir: str, end_id: int = 1) -> DataFrame:
    """Per row of ``docs``: doc_id, curve, tokens and ids, its token ids and ``end_id`` as bytes.

    Each token id has a fixed random direction; a document's vector is their mean, scaled so that
    unrelated documents spread over the cells. ``curve`` is the vector's place on the Hilbert
    curve. Null texts count as empty and hold the end id alone.
    """

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(tokenizer_dir)
        directions = np.random.default_rng(0).standard_normal((1 << 16, DIMENSIONS)).astype(np.float32)
        end = np.array([end_id], "<u2").tobytes()
        for batch in rows:
            ids = [encoder.encode(t.as_py() or "") + end for t in batch["text"]]
            sums = np.array([directions[np.frombuffer(i, "<u2")].sum(axis=0) / (len(i) / 2) ** 0.5 for i in ids])
            cells = np.clip((sums.reshape(-1, DIMENSIONS) / 8 + 0.5) * (1 << BITS), 0, (1 << BITS) - 1)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(hilbert_key(cells)), pa.array([len(i) // 2 for i in ids], pa.int64()), pa.array(ids, pa.binary())],
                ["doc_id", "curve", "tokens", "ids"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(batches, "doc_id long, curve long, tokens long, ids binary")


def lengths_without_padding(tokens: int, length: int) -> list[int]:
    """Sequence lengths for the last tokens of a partition: whole ones, then powers of two."""
    rest = tokens % length
    return [length] * (tokens // length) + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def pack(docs: DataFrame, tokenizer_dir: str | None = None, length: int = 2048, with_ids: bool = False) -> DataFrame:
    """Cut all documents into pieces and lay them gaplessly into sequences of ``length`` tokens.

    Per piece: doc_id, start (the document's tokens before it), length, ids_crc32 (of its ids as
    little-endian 32-bit integers), doc_tokens, sequence_id and offset (its place there); with
    ``with_ids`` also ids, the token ids as little-endian 16-bit integers.

    Documents are range-sorted along the Hilbert curve, ties by a hash of their id, so that any
    number of copies is spread over partitions. Each partition streams its documents into
    sequences, holding one sequence at a time. Its last tokens fill sequences whose lengths are
    powers of two, so nothing is padded. An empty table gives no rows; repeated rows are packed as
    often as they occur. ``tokenizer_dir`` defaults to the environment's TOKENIZER_DIR.
    """
    ready = staged(tokenised(docs, tokenizer_dir or os.environ["TOKENIZER_DIR"]), "token-ids")
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    place = [F.col("curve"), F.xxhash64("doc_id"), F.col("doc_id")]
    along = ready.repartitionByRange(partitions, *place).sortWithinPartitions(*place)

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence, waiting, filled = TaskContext.get().partitionId() << 32, [], 0

        def laid(pieces: list, size: int) -> list:
            """The waiting pieces as output rows of one sequence."""
            nonlocal sequence
            rows, at = [], 0
            for doc, start, total, ids in pieces:
                count = len(ids) // 2
                crc = zlib.crc32(np.frombuffer(ids, "<u2").astype("<u4").tobytes())
                rows.append((doc, start, count, crc, total, sequence, at, ids))
                at += count
            assert at == size
            sequence += 1
            return rows

        def table(rows: list) -> pa.RecordBatch:
            columns = list(zip(*rows)) or [()] * 8
            arrays = [pa.array(c, pa.int64()) for c in columns[:7]] + [pa.array(columns[7], pa.binary())] * with_ids
            return pa.RecordBatch.from_arrays(arrays, names)

        for batch in rows:
            out = []
            for doc, total, ids in zip(batch["doc_id"].to_pylist(), batch["tokens"].to_pylist(), batch["ids"].to_pylist()):
                start = 0
                while start < total:
                    take = min(length - filled, total - start)
                    waiting.append((doc, start, total, ids[2 * start : 2 * (start + take)]))
                    start, filled = start + take, filled + take
                    if filled == length:
                        out += laid(waiting, length)
                        waiting, filled = [], 0
            yield table(out)
        out = []
        for size in lengths_without_padding(filled, length):
            chosen, room = [], size
            while room:
                doc, start, total, ids = waiting.pop(0)
                take = min(room, len(ids) // 2)
                chosen.append((doc, start, total, ids[: 2 * take]))
                if take < len(ids) // 2:
                    waiting.insert(0, (doc, start + take, total, ids[2 * take :]))
                room -= take
            out += laid(chosen, size)
        yield table(out)

    schema = PIECES + ", ids binary" * with_ids
    names = [c.split()[0] for c in schema.split(", ")]
    return along.select("doc_id", "tokens", "ids").mapInArrow(batches, schema)
