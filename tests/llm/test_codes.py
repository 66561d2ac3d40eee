"""Vector codes and whitening against plain computations over small made-up sets, odd rows among them."""

from __future__ import annotations

import numpy as np
import pytest

from feedforge.llm import codes, queries, whitening
from feedforge.llm.integers import LARGEST, integer_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, x int"
WIDTH = 8


def made_up_vectors(n: int = 700) -> list[list[float | None] | None]:
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((5, WIDTH))
    good = np.float32(centres[rng.integers(0, 5, n)] * 0.1 + rng.standard_normal((n, WIDTH)) * 0.05).tolist()
    odd = [None, [None] + good[0][1:], [float("nan")] * WIDTH, [float("inf")] + good[0][1:], good[3], good[3], [0.0] * WIDTH]
    return odd + good


def usable(vectors):
    return {i: np.array(v, float) for i, v in enumerate(vectors) if v is not None and None not in v and np.isfinite(v).all()}


def stored(spark, vectors, folder):
    rows = [(i, v, None if i % 5 == 0 else i % 3, 0) for i, v in enumerate(vectors)]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/embeddings.parquet")
    return str(folder)


def plain_codes(vectors: dict[int, np.ndarray]):
    """Codebooks and codes by comparing every part with every entry."""
    x = np.floor(1024 * np.array(list(vectors.values()))).astype(np.int64).reshape(len(vectors), 4, -1)
    books = x[:256].transpose(1, 0, 2).copy()

    def nearest(p):
        apart = ((x[:, p, None] - books[p]) ** 2).sum(axis=2)
        return apart.argmin(axis=1), apart.min(axis=1)

    for _ in range(4):
        for p in range(4):
            index, _ = nearest(p)
            for e in set(index):
                own = x[index == e, p]
                books[p][e] = own.sum(axis=0) // len(own)
    found = [nearest(p) for p in range(4)]
    return books, ["".join(f"{found[p][0][i]:02x}" for p in range(4)) for i in range(len(x))], sum(f[1] for f in found)


def test_codes_match_a_full_comparison(spark, tmp_path):
    vectors = made_up_vectors()
    good = usable(vectors)
    books, expected, error = plain_codes(good)
    rows = {r["vec_id"]: r for r in queries.vector_codes(spark, stored(spark, vectors, tmp_path)).collect()}
    assert sorted(rows) == list(good)
    labels = [None if i % 5 == 0 else i % 3 for i in good]
    for at, i in enumerate(good):
        of_label = sum(int(e) for e, other in zip(error, labels) if other == labels[at])
        assert (rows[i]["code"], rows[i]["error"], rows[i]["label_error"]) == (expected[at], error[at], of_label)
    _, found = codes.compress_vectors(spark.read.parquet(f"{tmp_path}/embeddings.parquet"))
    assert (found == books).all()


@pytest.mark.parametrize("size, together", [(3, 512), (900, 512), (2_000_000, 7), (LARGEST, 512)])
def test_nearest_entries_at_any_size_of_numbers(monkeypatch, size, together):
    monkeypatch.setattr(codes, "TOGETHER", together)
    rng = np.random.default_rng(size)
    parts = np.unique(rng.integers(-size, size, (300, 3)) // (size // 3) * (size // 3), axis=0)
    entries = rng.integers(-size, size, (40, 3))
    apart = ((parts[:, None].astype(object) - entries) ** 2).sum(axis=2)
    index, distance = codes.nearest_entries(parts, entries)
    assert [apart[i].tolist().index(min(apart[i])) for i in range(len(parts))] == index.tolist()
    assert [min(row) for row in apart] == distance.tolist()


def test_vectors_of_several_lengths_are_filled_up(spark):
    table = spark.createDataFrame([(1, [1.0, -0.5, 0.25], 0, 0), (2, [], 0, 0), (3, [9e30], 0, 0)], SCHEMA)
    rows = {r["vec_id"]: np.frombuffer(r["x"], "<i4").tolist() for r in integer_vectors(table, 10, multiple=4).collect()}
    assert rows == {1: [10, -5, 2, 0], 2: [0] * 4, 3: [LARGEST, 0, 0, 0]}
    coded, _ = codes.compress_vectors(table)
    assert {r["vec_id"]: r["error"] for r in coded.collect()} == {1: 0, 2: 0, 3: 0}


def test_whitening_matches_a_full_decomposition(spark, monkeypatch):
    monkeypatch.setattr(whitening, "SPARE", 1)  # fewer trial directions than dimensions, so the filter works
    vectors = made_up_vectors()
    good = usable(vectors)
    table = spark.createDataFrame([(i, v, 0, 0) for i, v in enumerate(vectors)], SCHEMA).repartition(3)
    rows = whitening.whiten(table, components=4).toPandas()
    assert len(rows) == 4 * len(good)
    x = np.floor(64 * np.array(list(good.values())))
    fit = np.unique(x, axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    found = rows.pivot(index="vec_id", columns="component", values="whitened").loc[list(good)].to_numpy()
    for c in range(4):
        truth = (x - fit.mean(axis=0)) @ axes[:, -1 - c] / values[-1 - c] ** 0.5
        assert min(np.abs(found[:, c] - truth).max(), np.abs(found[:, c] + truth).max()) < 1e-8
    shares = rows.groupby("component")["explained"].first().to_numpy()
    assert np.allclose(shares, values[::-1][:4] / values.sum())
    assert rows["identity_error"].max() < 1e-9 and set(rows["n"]) == {len(fit)}
    exact = ((len(fit) * x - fit.sum(axis=0)) ** 2).sum(axis=1).astype(int)
    assert rows.groupby("vec_id")["deviation"].first().loc[list(good)].tolist() == exact.tolist()


def test_whitening_leaves_out_directions_without_variance(spark):
    rng = np.random.default_rng(2)
    flat = [np.float32([*rng.standard_normal(2), *[0.5] * 30]).tolist() for _ in range(50)]
    table = spark.createDataFrame([(i, v, 0, 0) for i, v in enumerate(flat)], SCHEMA)
    assert {r["component"] for r in whitening.whiten(table).collect()} == {1, 2}


def test_no_usable_vectors(spark):
    for rows in ([], [(1, None, 0, 0), (2, [None], 0, 0)]):
        table = spark.createDataFrame(rows, SCHEMA)
        assert codes.compress_vectors(table)[0].collect() == [] == whitening.whiten(table).collect()
    same = spark.createDataFrame([(1, [0.5, 1.0], 0, 0), (2, [0.5, 1.0], 0, 0)], SCHEMA)
    assert whitening.whiten(same).collect() == []
