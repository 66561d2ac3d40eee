"""Piecewise fingerprints: the order of documents, likeness of edited texts, and odd texts."""

from __future__ import annotations

import hashlib
import random

import pytest

from feedforge.llm import piecewise
from tests.llm.test_documents import SCHEMA, sentence


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def made_up_texts() -> list[str | None]:
    rng = random.Random(8)
    lines = "the same line again\n" * 300
    odd = [None, "", "a", "é" * 7, "x" * 3000, lines, "  \n", "😀 word " * 40]
    return odd + [sentence(rng, n) for n in range(20, 420, 10)]


@pytest.mark.parametrize("tasks", [1, 5])
def test_edited_texts_and_neighbours(spark, tasks, monkeypatch):
    texts = made_up_texts()
    plain = [t or "" for t in texts]
    ids = [3 * i - 50 for i in range(len(texts))]
    table = spark.createDataFrame([(i, t, "", "", 0) for i, t in zip(ids, texts)], SCHEMA).repartition(tasks)
    rows = {r["doc_id"]: r for r in piecewise.edited_likeness(table).collect()}
    assert sorted(rows) == ids
    for at, (i, text) in enumerate(zip(ids, plain)):
        following, cut, row = plain[(at + 1) % len(plain)], len(text) // 4, rows[i]
        edited = text[: len(text) - cut] + following[:cut]
        assert row["n_chars"] == len(text) and row["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert row["fingerprint"] == piecewise.fingerprint(text) and row["edited_fingerprint"] == piecewise.fingerprint(edited)
        if len(text) > 100:
            assert row["near_edited"] >= 0.45 and row["near_next"] <= 0.35
        if row["fingerprint"].split(":")[0] == row["edited_fingerprint"].split(":")[0]:
            pairs = [(a, b) for a, b in zip(row["fingerprint"].split(":")[1:], row["edited_fingerprint"].split(":")[1:])]
            expected = max(1 - distance(a, b) / max(len(a), len(b), 1) for a, b in pairs)
            assert row["near_edited"] == pytest.approx(expected)


def test_a_change_anywhere_keeps_most_of_the_fingerprint(spark):
    text = sentence(random.Random(5), 900)
    changed = [text, text[:3000] + " a few new words " + text[3000:], "new start " + text, text[:-200], text.upper()]
    table = spark.createDataFrame([(i, t, "", "", 0) for i, t in enumerate(changed)], SCHEMA)
    found = piecewise.fingerprints(table)
    first = found.filter("doc_id = 0").selectExpr("fingerprint AS first")
    near = found.crossJoin(first).select("doc_id", piecewise.likeness(first["first"], found["fingerprint"]).alias("near"))
    near = [r["near"] for r in near.orderBy("doc_id").collect()]
    assert near[0] == 1 and min(near[1:4]) > 0.85 and near[4] < 0.3


def test_single_repeated_and_missing_documents(spark):
    def rows(*values):
        return piecewise.edited_likeness(spark.createDataFrame([(i, t, "", "", 0) for i, t in values], SCHEMA)).collect()

    assert rows() == []
    (alone,) = rows((7, "one two three four"))
    assert alone["near_next"] == 1 and alone["edited_sha256"] == hashlib.sha256(b"one two three one ").hexdigest()
    assert [r["near_next"] for r in rows((None, "same"), (1, "same"), (1, "same"))] == [1, 1, 1]
