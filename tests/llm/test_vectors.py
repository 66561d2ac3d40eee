"""Near-duplicate vectors against all cosines of a small made-up set."""

from __future__ import annotations

import numpy as np
import pytest

from feedforge.llm import vectors


def made_up_vectors() -> list[list[float | None] | None]:
    rng, found = np.random.default_rng(9), []
    for _ in range(60):
        centre = rng.standard_normal(48)
        found += [centre + rng.standard_normal(48) * 0.15 for _ in range(5)]
    crowd = rng.standard_normal(48)
    found += [crowd + rng.standard_normal(48) * 0.02 for _ in range(40)] + [crowd] * 30
    plain = [np.float32(v).tolist() for v in found]
    odd = [None, [], [0.0] * 48, [None] + plain[0][1:], [float("nan")] + plain[0][1:], [float("inf")] * 48, plain[0][:20], [x * 3 for x in plain[-1]]]
    return plain + odd


@pytest.mark.parametrize("block", [vectors.BLOCK, 16])
def test_links_and_groups_match_all_cosines(spark, monkeypatch, block):
    monkeypatch.setattr(vectors, "BLOCK", block)
    rows = made_up_vectors()
    good = [i for i, v in enumerate(rows) if v and len(v) == 48 and None not in v and np.isfinite(v).all() and any(v)]
    units = np.array([rows[i] for i in good], float)
    units /= np.linalg.norm(units, axis=1)[:, None]
    close = units @ units.T >= 0.95
    np.fill_diagonal(close, False)
    table = spark.createDataFrame([(i, v, 0) for i, v in enumerate(rows)], "vec_id long, embedding array<float>, copies int")
    found = {r["vec_id"]: r for r in vectors.near_duplicate_vectors(table).collect()}
    assert sorted(found) == list(range(len(rows)))
    truth = dict(zip(good, close.sum(axis=1)))
    assert all(found[i]["n_links"] <= truth.get(i, 0) for i in found)
    assert sum(r["n_links"] for r in found.values()) >= 0.97 * close.sum()
    for i, r in found.items():
        assert r["component_id"] <= i and r["kept"] == (r["component_id"] == i)
    assert len({found[i]["component_id"] for i in range(300, 370)}) == 1
    if sum(r["n_links"] for r in found.values()) == close.sum():  # every link found, so the groups must be those of all cosines
        groups = np.arange(len(good))
        for _ in good:
            groups = np.minimum(groups, np.where(close, groups, len(good)).min(axis=1))
        assert {i: found[i]["component_id"] for i in good} == {i: good[g] for i, g in zip(good, groups)}


def test_crowd_of_close_vectors_is_counted_in_full(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK", 100)
    rng = np.random.default_rng(4)
    crowd = rng.standard_normal(48) + rng.standard_normal((1500, 48)) * 0.1
    table = spark.createDataFrame([(i, np.float32(v).tolist()) for i, v in enumerate(crowd)], "vec_id long, embedding array<float>")
    units = np.float32(crowd).astype(float)
    units /= np.linalg.norm(units, axis=1)[:, None]
    keys = vectors.buckets(units)
    links = [sum(bool(set(keys[i]) & set(keys[j])) for j in np.flatnonzero(units @ units[i] >= 0.95) if j != i) for i in range(0, 1500, 50)]
    found = vectors.near_duplicate_vectors(table).filter("vec_id % 50 = 0").orderBy("vec_id").collect()
    assert [r["n_links"] for r in found] == links and {r["component_id"] for r in found} == {0}


def test_vectors_that_share_an_id_are_told_apart(spark):
    rng = np.random.default_rng(1)
    one, two = (np.float32(rng.standard_normal(48)).tolist() for _ in range(2))
    rows = [(5, one), (5, two), (6, one), (7, two), (8, two), (None, one)]
    found = vectors.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    links = sorted((r["vec_id"] is None, r["vec_id"] or 0, r["n_links"], r["component_id"], r["kept"]) for r in found)
    assert links == [(False, 5, 2, 5, True), (False, 5, 2, 5, True), (False, 6, 2, 5, False), (False, 7, 2, 5, False), (False, 8, 2, 5, False), (True, 0, 2, 5, False)]


def test_no_vectors(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert vectors.near_duplicate_vectors(empty).collect() == []
