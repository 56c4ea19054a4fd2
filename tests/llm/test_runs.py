"""Runs of repeated words against a plain search. All texts are made up for the tests."""

import random

import numpy as np
import pytest

from salesmart.llm import periodic_runs
from salesmart.llm.periodic_runs import collapse_runs


def plain_runs(words):
    """Every run by trying all periods at all places."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end - start + period >= max(6, 4 * period):
                found.setdefault((start, end - start + period), period)
            start = max(end, start + 1)
    return sorted((start, period, length) for (start, length), period in found.items())


@pytest.mark.parametrize("at_once", [40, 1 << 19])
def test_runs_equal_a_plain_search(monkeypatch, at_once):
    monkeypatch.setattr(periodic_runs, "GRID_PLACES", at_once)
    draw = random.Random(3)
    for _ in range(80):
        texts = []
        for size in draw.choices([0, 1, 6, 40, 300], k=5):
            kinds, words = draw.choice([1, 2, 3, 60]), []
            while len(words) < size:
                words += [draw.randrange(kinds) for _ in range(draw.randint(1, 30))] * draw.randint(1, 9)
            texts.append(words)
        bounds = np.cumsum([0, *map(len, texts)])
        start, length, period = periodic_runs.periodic_runs(np.array(sum(texts, []), np.uint64), bounds)
        want = [(bounds[i] + at, p, n) for i, words in enumerate(texts) for at, p, n in plain_runs(words)]
        assert list(zip(start, period, length, strict=True)) == want


def test_long_runs_take_few_steps():
    words = np.tile(np.arange(777, dtype=np.uint64), 300)
    assert [x.tolist() for x in periodic_runs.periodic_runs(words, np.array([0, len(words)]))] == [[0], [len(words)], [777]]
    assert [x.tolist() for x in periodic_runs.periodic_runs(words * 0, np.array([0, len(words)]))] == [[0], [len(words)], [1]]


def test_collapsed_texts(spark):
    line = "so it\tgoes,  à la mode\n"
    texts = [None, "", " \n ", "a b c", "x " * 5, "x " * 6, "start " + line * 4 + "end", line * 30, line * 30]
    schema = "doc_id long, text string, runs string, collapsed int, start long"
    table = spark.createDataFrame([(i or None, t, "old", 1, i) for i, t in enumerate(texts)], schema)
    found = {row.start: row for row in collapse_runs(table).collect()}
    assert [found[i].text for i in range(9)] == texts
    assert [found[i].collapsed for i in range(9)] == [
        "", "", "", "a b c", "x x x x x", "x", "start so it goes, à la mode end", *["so it goes, à la mode"] * 2,
    ]
    assert [tuple(run) for run in found[6].runs] == [(1, 24, 6)] and found[3].runs == []
    assert collapse_runs(table.limit(0)).count() == 0
