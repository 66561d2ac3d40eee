"""Removal of repeated strings against a scan of every window, on made-up texts."""

from __future__ import annotations

import hashlib
import random

import pytest

from feedforge.llm import repeats


def made_up_corpus(rng: random.Random) -> list[str | None]:
    def noise(n: int) -> str:
        return "".join(rng.choice("abcdeé ") for _ in range(n))

    passage, line = noise(400), noise(130)
    texts: list[str | None] = [None, "", noise(99), "a" * 500, "ab" * 300, "a" * 150]
    for _ in range(25):
        texts.append(noise(rng.randrange(300)) + passage[rng.randrange(200) :] + noise(rng.randrange(200)) + line)
    long = noise(3000)
    texts += [long, long, long[:1500] + "?" + long[1500:], long + long[:120], noise(50) + line + line + noise(20)]
    rng.shuffle(texts)
    return texts


def expected(texts: list[str | None]) -> list[tuple]:
    seen, rows = set(), []
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            window = data[at : at + 100]
            if window in seen:
                gone[at : at + 100] = b"\1" * 100
            seen.add(window)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(g and not (at and gone[at - 1]) for at, g in enumerate(gone))
        rows.append((i, len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return rows


@pytest.mark.parametrize("most", [repeats.INDEX_GROUP, 1])
def test_repeats_match_a_scan_of_every_window(spark, monkeypatch, most):
    monkeypatch.setattr(repeats, "INDEX_GROUP", most)
    texts = made_up_corpus(random.Random(4))
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, anchor long")
    found = sorted(map(tuple, repeats.remove_repeats(docs.repartition(4)).collect()))
    assert found == expected(texts)


def test_index_of_stretches_that_share_most_of_their_bytes():
    rng = random.Random(1586)
    text = bytes(rng.choices(b"ab", k=400))
    cuts = [(at, at + rng.randrange(100, 169)) for at in (rng.randrange(230) for _ in range(30))]
    pieces = list(dict.fromkeys(text[a:b] for a, b in cuts))
    found, seen, at = repeats.RunLengthIndex(pieces).repeated(100), set(), 0
    for piece in pieces:
        for i in range(len(piece) - 99):
            assert found[at + i] == (piece[i : i + 100] in seen)
            seen.add(piece[i : i + 100])
        at += len(piece) + 1


def test_long_texts_are_scanned_in_blocks(monkeypatch):
    text = "".join(random.Random(1).choice("abcd") for _ in range(3000)).encode()
    whole = repeats.anchored_stretches(text)
    monkeypatch.setattr(repeats, "BLOCK", 256)
    blocks = repeats.anchored_stretches(text)
    assert set(whole[0]) == set(blocks[0]) and whole[2].sum() == blocks[2].sum() == 2901


def test_rows_that_repeat_an_id_or_have_none(spark):
    texts = sorted("".join(random.Random(i).choices("abcd", k=300)) for i in range(3))
    rows = [(7, texts[2]), (7, texts[0]), (7, texts[0]), (8, texts[0] + texts[1]), (None, texts[1]), (None, texts[2] + "!")]
    found = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    removed = sorted((r["doc_id"] is None, r["doc_id"] or 0, r["n_bytes"], r["n_removed"]) for r in found)
    assert removed == [(False, 7, 300, 0), (False, 7, 300, 0), (False, 7, 300, 300), (False, 8, 600, 300), (True, 0, 300, 300), (True, 0, 301, 300)]


def test_no_documents(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []
