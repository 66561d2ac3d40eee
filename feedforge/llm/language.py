"""Language identification by logistic regression on character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedforge.llm.staging import staged

#: N-grams of 1 to LONGEST characters are hashed to 2**FEATURE_BITS features.
LONGEST, FEATURE_BITS = 3, 15
UNDETERMINED = "und"


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The features of a whole text and how often each occurs."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), "<u4")
    counts = np.zeros(1 << FEATURE_BITS, np.int64)
    rolled = np.zeros(len(points), np.uint32)
    for n in range(1, min(LONGEST, len(points)) + 1):
        rolled = rolled[: len(points) - n + 1] * np.uint32(0x01000193) + points[n - 1 :] + np.uint32(n)
        mixed = (rolled ^ (rolled >> np.uint32(15))) * np.uint32(0x9E3779B1)
        counts += np.bincount(mixed >> np.uint32(32 - FEATURE_BITS), minlength=len(counts))
    features = np.flatnonzero(counts)
    return features, counts[features]


def weighted(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """TF-IDF values of a text's features, with damped counts, scaled to length 1."""
    features, counts = ngram_counts(text)
    values = np.log1p(counts) * idf[features]
    return features, values / max(np.linalg.norm(values), 1e-12)


def softmax(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return raised / raised.sum(axis=-1, keepdims=True)


@dataclass
class LanguageModel:
    """Languages, one sparse column of weights for each, and the temperature of their scores."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` and 0 for a text without letters."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        features, values = weighted(text, self.idf)
        chances = softmax(values @ self.weights[features] / self.temperature)
        return self.languages[int(chances.argmax())], float(chances.max())


def follow_the_leader(
    rows: list[tuple[np.ndarray, np.ndarray, int]], classes: int, passes: int = 4, rate: float = 1.0, l1: float = 0.02, l2: float = 0.02
) -> np.ndarray:
    """Weights of a multinomial logistic regression, by follow-the-regularised-leader.

    Each row is (features, values, class). The elastic net's ``l1`` part leaves weights at exactly
    zero until their gradients add up to more than that.
    """
    z = np.zeros((1 << FEATURE_BITS, classes))
    squares = np.zeros_like(z)

    def leader(features) -> np.ndarray:
        pull = z[features]
        free = np.sign(pull) * np.maximum(np.abs(pull) - l1, 0)
        return -free / ((1 + np.sqrt(squares[features])) / rate + l2)

    order = np.random.default_rng(0)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            features, values, label = rows[i]
            now = leader(features)
            error = softmax(values @ now)
            error[label] -= 1
            slope = values[:, None] * error
            after = squares[features] + slope**2
            z[features] += slope - (np.sqrt(after) - np.sqrt(squares[features])) / rate * now
            squares[features] = after
    return leader(slice(None)).astype(np.float32)


def calibrated_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The temperature under which the true classes of rows not trained on are likeliest."""
    grid = np.geomspace(0.05, 5, 60)
    losses = [-np.log(softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in grid]
    return float(grid[int(np.argmin(losses))])


def fit(labelled: DataFrame, per_language: int = 1500) -> LanguageModel:
    """Learn from ``labelled`` (doc_id, text, lang), whose texts and languages may be null.

    Document frequencies count every text. The weights are fitted on a bounded sample: about
    ``per_language`` documents for each language, those whose hashed ids are lowest, of which a
    fifth only sets the temperature. Without labelled text the model knows no language.
    """
    texts = labelled.select(F.col("doc_id").cast("long"), "text", "lang").filter("text IS NOT NULL AND lang IS NOT NULL")
    sizes = {r["lang"]: r["count"] for r in texts.groupBy("lang").count().collect()}
    languages = sorted(sizes)

    def frequencies(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, documents = np.zeros(1 << FEATURE_BITS, np.int64), 0
        for batch in rows:
            for text in batch["text"]:
                seen[ngram_counts(text.as_py())[0]] += 1
                documents += 1
        used = np.append(np.flatnonzero(seen), -1)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(np.append(seen[used[:-1]], documents))], ["feature", "documents"])

    held = texts.select("text").mapInArrow(frequencies, "feature long, documents long").groupBy("feature").agg(F.sum("documents"))
    held = dict(map(tuple, held.collect()))  # at most one row per feature
    total = held.pop(-1, 0)
    idf = np.full(1 << FEATURE_BITS, np.log(1.0 + total), np.float32)
    idf[list(held)] = np.log((1.0 + total) / (1.0 + np.array(list(held.values()), float))) + 1e-3
    if not languages:
        return LanguageModel([], idf, np.zeros((1 << FEATURE_BITS, 0), np.float32))

    part = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, per_language / sizes[lang]))])
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)

    def vectors(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            found = [weighted(t.as_py(), idf) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["lang"], pa.array([f.astype("<i4").tobytes() for f, _ in found], pa.binary()), pa.array([v.astype("<f4").tobytes() for _, v in found], pa.binary())],
                ["doc_id", "lang", "features", "values"],
            )

    chosen = texts.filter(place < part[F.col("lang")]).mapInArrow(vectors, "doc_id long, lang string, features binary, values binary")
    sample = sorted(chosen.collect(), key=lambda r: (r["doc_id"] is None, r["doc_id"], r["lang"]))
    rows = [(np.frombuffer(r["features"], "<i4"), np.frombuffer(r["values"], "<f4"), languages.index(r["lang"])) for r in sample]
    held_back = rows[::5] if len(rows) >= 50 else []
    trained = [r for i, r in enumerate(rows) if i % 5 or not held_back]
    model = LanguageModel(languages, idf, follow_the_leader(trained, len(languages)))
    if held_back:
        scores = np.array([v @ model.weights[f] for f, v, _ in held_back])
        model.temperature = calibrated_temperature(scores, np.array([c for _, _, c in held_back]))
    return model


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, lang_pred and score, judged by the whole text alone."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a fixed number of features per language

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            found = [shared.value.predict(t.as_py()) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                ["doc_id", "lang_pred", "score"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(batches, "doc_id long, lang_pred string, score double")


def without_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The doc_ids of documents in which no language was found: null, or without any letter."""
    return staged(identify(docs, model).filter(F.col("lang_pred") == UNDETERMINED).select("doc_id"), "no-language")
