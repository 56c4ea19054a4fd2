"""Hard negatives against a plain ranking of all vectors. The vectors are made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesmart.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, score string, rank int"


def plain_negatives(ids, labels, rows, anchors):
    found = []
    for anchor in anchors:
        score = rows @ rows[anchor]
        order = np.lexsort((ids, -score))
        for positive in [i for i in order if labels[i] == labels[anchor] and i != anchor][:5]:
            top = score[positive]
            hard = [i for i in order if labels[i] != labels[anchor] and 50 * top <= 100 * score[i] <= 95 * top][:3]
            found += [(ids[anchor], ids[positive], n, ids[i], top, score[i]) for n, i in enumerate(hard, 1)]
    return sorted(tuple(int(x) for x in row) for row in found)


@pytest.fixture(scope="module")
def vectors():
    """Vectors with ties, a label that most have and one that a single vector has."""
    draw = np.random.default_rng(2)
    rows = draw.normal(size=(500, 8)) + 0.5
    rows[100:160] = rows[50]
    rows[200:230] = np.round(rows[200:230])
    labels = np.where(draw.random(500) < 0.6, 0, draw.integers(1, 5, 500))
    labels[20] = 9
    return rows, labels


def test_negatives_equal_a_plain_ranking(spark, vectors, monkeypatch):
    monkeypatch.setattr(hard_negatives, "SCORES_AT_ONCE", 300)
    rows, labels = vectors
    odd = [(1000, None, 1), (1010, [float("nan")] * 8, 1), (1020, [None] * 8, 1), (1030, [1.0] * 8, None), (None, [1.0] * 8, 1)]
    table = [(i, row.tolist(), int(label)) for i, (row, label) in enumerate(zip(rows, labels, strict=True))]
    table = spark.createDataFrame([(*row, "x", 7) for row in [*table, *table[:60], *odd]], SCHEMA)
    found = hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    whole = np.floor(rows * 256).astype(np.int64)
    want = plain_negatives(np.arange(500), labels, whole, range(0, 500, 10))
    assert len(want) > 300 and sorted(map(tuple, found.collect())) == want


def test_tables_without_negatives(spark):
    table = spark.createDataFrame([(i, [1.0, 2.0], 1, "x", 1) for i in range(5)], SCHEMA)
    assert hard_negatives.hard_negatives(table, F.lit(True)).count() == 0
    assert hard_negatives.hard_negatives(table.limit(0), F.lit(True)).count() == 0


def test_scores_are_exact_beyond_doubles():
    big = np.array([[2.0**31, 1.0]])
    assert hard_negatives.scores(big, big).item() == 2**62 + 1
