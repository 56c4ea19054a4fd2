"""Vector search and near-duplicate vectors against all pairs. The vectors are made up for the tests."""

import tracemalloc

import numpy as np
import pytest

from salesmart.llm import near_vectors, nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


@pytest.fixture(scope="module")
def vectors():
    draw = np.random.default_rng(4)
    base = draw.normal(size=(300, 16)) * draw.uniform(0.5, 2, (300, 1))
    near = base[:40] + draw.normal(size=(40, 16)) * 0.05
    return np.concatenate([base, near, base[:10]]).astype(np.float32)


@pytest.fixture(scope="module")
def table(spark, vectors):
    odd = [None, [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [float("inf")] * 16]
    rows = [(i, row.tolist(), 1, "x") for i, row in enumerate(vectors)]
    rows += [(1000 + i, row, None, None) for i, row in enumerate(odd)]
    return spark.createDataFrame([*rows, (None, vectors[0].tolist(), 1, "x")], SCHEMA)


def test_nearest_vectors_are_found(table, vectors):
    found = {}
    for row in nearest_vectors.nearest(table.where("vec_id % 5 = 0"), table, 10).collect():
        found.setdefault(row.query_id, {})[row.rank] = (row.vec_id, row.score)
    exact, hits = vectors.astype(float), 0
    assert set(found) == set(range(0, len(vectors), 5))
    for query, ranked in found.items():
        scores = (exact * exact[query]).sum(1)
        scores[query] = -np.inf
        best = np.lexsort((np.arange(len(scores)), -scores))[:10]
        got = [ranked[i] for i in range(1, 11)]
        assert got == sorted(got, key=lambda x: (-x[1], x[0]))
        assert all(abs(scores[i] - score) < 1e-9 for i, score in got)
        hits += len({i for i, _ in got} & set(best.tolist()))
    assert hits >= 0.9 * 10 * len(found)


def test_nearest_vectors_are_found_where_few_blocks_hold_them(spark, monkeypatch):
    monkeypatch.setattr(nearest_vectors, "BLOCK_ROWS", 1000)
    draw = np.random.default_rng(8)
    unit = draw.normal(size=(21_000, 64))
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    unit[20_500:20_540] = unit[20_000:20_040] + draw.normal(size=(40, 64)) * 0.01  # one close copy of each query
    rows = unit * np.where(np.arange(len(unit)) < 20_000, 1, 16)[:, None]
    table = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(rows)], "vec_id long, embedding array<double>")
    asked = range(20_000, 20_040)
    found = nearest_vectors.nearest(table.where("vec_id between 20000 and 20039"), table).collect()
    scores = rows[asked] @ rows.T
    scores[np.arange(40), asked] = -np.inf
    best = {(i, int(j)) for i, row in zip(asked, scores, strict=True) for j in np.argsort(-row)[:20]}
    assert len(best & {(row.query_id, row.vec_id) for row in found}) >= 0.9 * len(best)


def test_near_vectors_are_all_linked(table, vectors, monkeypatch):
    monkeypatch.setattr(near_vectors, "TILE_ROWS", 60)
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    linked = unit @ unit.T >= 0.95
    found = {row.vec_id: row for row in near_vectors.near_duplicates(table).where("vec_id is not null").collect()}
    for i, row in enumerate(linked):
        assert found[i].n_links == row.sum() - 1
        assert {found[int(j)].component_id for j in np.flatnonzero(row)} == {found[i].component_id}
        assert found[i].kept == (found[i].component_id == i) and found[i].component_id <= i
    assert all(found[i].n_links == 0 and found[i].kept for i in range(1000, 1005))


def test_many_near_copies_are_compared_in_little_memory():
    draw = np.random.default_rng(6)
    rows = 1 + draw.normal(size=(1500, 64)) * 0.05
    rows /= np.linalg.norm(rows, axis=1)[:, None]
    tracemalloc.start()
    pairs = sum(len(left) for left, _ in near_vectors.close_pairs(rows, rows, np.eye(64), 0.95))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert pairs == (rows @ rows.T >= 0.95).sum() > 2_000_000
    assert peak < 300 << 20


def test_empty_tables(table):
    none = table.limit(0)
    assert nearest_vectors.nearest(none, none).count() == 0 and near_vectors.near_duplicates(none).count() == 0
    assert nearest_vectors.nearest(none, table).count() == 0
