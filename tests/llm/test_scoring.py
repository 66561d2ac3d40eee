"""Text scores: frequencies against plain counting, probabilities that add up, held-out gain."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from feedforge.llm import scoring

STYLES = ["north ice wolf snow bear pine frost".split(), "reef palm crab sand shell gull tide".split()]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Made-up texts, each in one of two vocabularies, with rare words among them."""
    rng, found = random.Random(3), [None, "", " \n", "NORTH north ünseen", "x" * 3000, " a\x0b\x0cb\u00a0c\x1cd\u2003É \t"]
    for _ in range(1500):
        words = rng.choice(STYLES)
        found.append(" ".join(rng.choice(words) if rng.random() < 0.9 else f"{rng.choice(words)}{rng.randrange(900)}" for _ in range(rng.randrange(5, 60))))
    return found


def test_scores_beat_word_frequency_and_match_plain_counts(spark, monkeypatch, texts):
    monkeypatch.setattr(scoring, "LOOKED_UP", 200)
    monkeypatch.setattr(scoring, "FREQUENT", 12)
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n long").repartition(4)
    found = {r["doc_id"]: r for r in scoring.score_texts(docs, docs.filter("doc_id % 5 <> 1")).collect()}
    split = [[w.decode() for w in (t or "").encode().lower().split()] + [""] for t in texts]
    counts = Counter(w for i, words in enumerate(split) if i % 5 != 1 for w in words)
    total = counts.total()
    for i, words in enumerate(split):
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in words)
        r = found[i]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(words), sum(w in counts for w in words), total)
        assert r["base_score"] == pytest.approx(base, abs=1e-6) and r["score"] < 0
    held_out = [r for i, r in found.items() if i % 5 == 1]
    gain = sum(r["score"] - r["base_score"] for r in held_out) / sum(r["n_tokens"] for r in held_out)
    assert gain > 0.15  # two vocabularies of equal size are worth log10(2) = 0.3 at most


def test_probabilities_of_all_next_words_add_up(spark, monkeypatch):
    monkeypatch.setattr(scoring, "FREQUENT", 3)
    training = spark.createDataFrame([(i, "a b c a b d e f a") for i in range(20)], "doc_id long, text string")
    vocabulary = scoring.build_vocabulary(scoring.count_words(training))
    model = scoring.train_model(training, vocabulary)
    chances = [10 ** model.log_chances([np.array([0, s])])[1] for s in range(len(vocabulary.symbol_counts))]
    assert sum(chances) == pytest.approx(1, abs=1e-4)
    rare = [(s, n) for s, n in zip(vocabulary.symbols, vocabulary.counts) if s >= vocabulary.frequent]
    shares = Counter()
    for symbol, n in rare:
        shares[symbol] += (n + 0.5) / vocabulary.class_mass[symbol - vocabulary.frequent]
    for symbol, share in shares.items():  # what is left goes to an unseen word
        assert share + 0.5 / vocabulary.class_mass[symbol - vocabulary.frequent] == pytest.approx(1)


def test_words_of_one_class_are_told_apart(spark, monkeypatch):
    monkeypatch.setattr(scoring, "FREQUENT", 1)
    rng = random.Random(4)
    styles = [[f"{side}{i}ing" for i in range(30)] for side in ("north", "south")]  # made-up words with one ending
    rows = [(i, " ".join(rng.choices(styles[i % 2], k=40))) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(2)
    found = scoring.score_texts(docs.filter("doc_id % 5 = 1"), docs.filter("doc_id % 5 <> 1")).collect()
    assert sum(r["score"] - r["base_score"] for r in found) / sum(r["n_tokens"] for r in found) > 0.2


def test_no_training_texts_and_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    one = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    r = scoring.score_texts(one, none).first()
    assert (r["n_tokens"], r["n_known"], r["train_tokens"], r["base_score"]) == (3, 0, 0, 0.0)
    assert scoring.score_texts(none, one).collect() == []
