"""Words that a text repeats over and over, such as a line pasted many times in a row.

A run is a stretch of words in which each equals the one a period earlier. Runs are found on a grid: a run of four
periods or more holds two neighbouring multiples of twice its period, so only those places are looked at. From a
place where the words agree, the stretch is followed in both directions by asking how many words two places have in
common. That takes few steps however long the stretch is: only suffixes at the places of a difference cover are sorted, two places
reach such suffixes together after a few words, and the least shared length between them answers the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from salesmart.llm.texts import hand_over_few, slices, text_bytes, with_fields, word_hashes, words

CYCLE, COVER = 13, (0, 1, 3, 9)
"""Places at these remainders are sorted. Every distance between two places is a difference of two of them."""
GRID_PLACES = 1 << 19
"""Places that are looked at together."""
LEAST_PERIODS, LEAST_WORDS = 4, 6

_SLOT = np.full(CYCLE, -1)
_SLOT[list(COVER)] = np.arange(len(COVER))
_STEPS = np.array([[min(d for d in range(CYCLE) if {(a + d) % CYCLE, (b + d) % CYCLE} <= {*COVER}) for b in range(CYCLE)] for a in range(CYCLE)])
"""Words from places with two remainders until both are at sorted places."""


class CommonWords:
    """Tells how many words two places of one text have in common. ``bounds`` are the texts' bounds in ``symbols``."""

    def __init__(self, symbols: np.ndarray, bounds: np.ndarray) -> None:
        self._symbols = np.unique(symbols, return_inverse=True)[1]
        self._ends = np.repeat(bounds[1:], np.diff(bounds))
        places = np.flatnonzero(_SLOT[np.arange(len(symbols)) % CYCLE] >= 0)
        left = self._ends[places] - places
        levels = self._sorted(places, left, np.searchsorted(places, bounds))
        self._rank = levels[-1]
        self._least = self._shared(places, left, levels)
        largest = int(np.diff(np.searchsorted(places, bounds)).max(initial=1))
        self._tables = [self._least]
        for level in range(largest.bit_length() - 1):
            before, half = self._tables[-1], 1 << level
            self._tables.append(np.minimum(before, np.append(before[half:], np.zeros(half, np.int32))[: len(before)]))

    def _sorted(self, places: np.ndarray, left: np.ndarray, groups: np.ndarray) -> list[np.ndarray]:
        """Ranks of the suffixes within their text by the first 13, 26, 52 and so on words, until none are equal."""
        rank = np.repeat(groups[:-1], np.diff(groups))
        tied = np.arange(len(places))

        def refine(following: np.ndarray) -> None:
            nonlocal tied
            key = rank[tied] << 32 | following
            order = np.argsort(key, kind="stable")
            key, tied = key[order], tied[order]
            at = np.arange(len(tied))
            new = np.diff(key, prepend=-1) != 0
            first = np.maximum.accumulate(np.where(new, at, 0))
            group = np.maximum.accumulate(np.where(np.diff(key >> 32, prepend=-1) != 0, at, 0))
            rank[tied] += first - group
            tied = tied[~(new & np.append(new[1:], True))]

        for step in range(CYCLE):
            if len(tied):
                inside = left[tied] > step
                refine(np.where(inside, self._symbols[np.where(inside, places[tied] + step, 0)] + 1, 0))
        levels, cycles = [rank.copy()], 1
        while len(tied):
            inside = left[tied] > cycles * CYCLE
            refine(np.where(inside, levels[-1][np.where(inside, tied + cycles * len(COVER), 0)] + 1, 0))
            levels.append(rank.copy())
            cycles *= 2
        return levels

    def _shared(self, places: np.ndarray, left: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
        """Words that each suffix shares with the one before it in order."""
        order = np.empty(len(places), np.int64)
        order[levels[-1]] = np.arange(len(places))
        one, other = order, np.roll(order, 1)
        most = np.where(self._ends[places[one]] == self._ends[places[other]], np.minimum(left[one], left[other]), 0)
        most[:1] = 0
        cycles = np.zeros(len(order), np.int64)
        for level in range(len(levels) - 2, -1, -1):
            open_ = np.flatnonzero(most > cycles * CYCLE)
            step = cycles[open_] * len(COVER)
            same = levels[level][one[open_] + step] == levels[level][other[open_] + step]
            cycles[open_[same]] += 1 << level
        shared = np.minimum(cycles * CYCLE, most)
        return self._compared(places[one], places[other], shared, np.minimum(most, shared + CYCLE)).astype(np.int32)

    def _compared(self, one: np.ndarray, other: np.ndarray, shared: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Go on from ``shared`` words, word by word, as long as they agree and there are fewer than ``most``."""
        shared = shared.copy()
        open_ = np.flatnonzero(shared < most)
        while len(open_):
            open_ = open_[self._symbols[one[open_] + shared[open_]] == self._symbols[other[open_] + shared[open_]]]
            shared[open_] += 1
            open_ = open_[shared[open_] < most[open_]]
        return shared

    def __call__(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Words in common from each pair of different places on."""
        left = self._ends[one] - np.maximum(one, other)
        steps = _STEPS[one % CYCLE, other % CYCLE]
        shared = self._compared(one, other, np.zeros(len(one), np.int64), np.minimum(steps, left))
        far = np.flatnonzero((shared == steps) & (steps < left))
        a, b = (self._rank[x // CYCLE * len(COVER) + _SLOT[x % CYCLE]] for x in (one[far] + steps[far], other[far] + steps[far]))
        low, high = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = np.frexp((high - low).astype(float))[1] - 1
        for number in np.unique(level):
            at = np.flatnonzero(level == number)
            table = self._tables[number]
            shared[far[at]] += np.minimum(table[low[at]], table[high[at] - (1 << int(number))])
        return shared


def grid(symbols: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods where a run may be: every run holds one of them at least."""
    sizes = np.diff(bounds)
    most = sizes // LEAST_PERIODS
    text = np.repeat(np.arange(len(sizes)), most)
    period = np.arange(1, len(text) + 1) - np.repeat(most.cumsum() - most, most)
    counts = (sizes[text] - 1) // (2 * period)
    total = np.append(0, counts.cumsum())
    first = 0
    while first < len(text):
        end = max(first + 1, int(np.searchsorted(total, total[first] + GRID_PLACES, side="right")) - 1)
        n = counts[first:end]
        step = np.repeat(period[first:end], n)
        place = np.repeat(bounds[text[first:end]] - 2 * period[first:end] * (total[first:end] - total[first]), n)
        place += 2 * step * np.arange(len(step))
        near = np.flatnonzero(symbols[place] == symbols[place + step])
        near = near[symbols[place[near]] == symbols[place[near] + 2 * step[near]]]
        if len(near):
            yield place[near], step[near]
        first = end


def periodic_runs(symbols: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of every run of all texts, by start and then period."""
    found = np.zeros((3, 0), np.int64)
    onward = backward = None
    last = len(symbols) - 1
    for place, period in grid(symbols, bounds):
        if onward is None:
            onward = CommonWords(symbols, bounds)
            backward = CommonWords(symbols[::-1], last + 1 - bounds[::-1])
        before = backward(last - place, last - place - period) - 1
        length = before + onward(place, place + period) + period
        long = np.flatnonzero(length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period))
        found = np.append(found, [place[long] - before[long], length[long], period[long]], 1)
        # A stretch also repeats at multiples of its smallest period.
        found = found[:, np.lexsort((found[2], found[1], found[0]))]
        found = found[:, (np.diff(found[:2], axis=1, prepend=-1) != 0).any(0)]
    return tuple(found[:, np.lexsort((found[2], found[0]))])


def collapsed(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, text: np.ndarray, kept: np.ndarray, n_texts: int) -> pa.Array:
    """The kept words of each text, with one blank between them."""
    starts, ends, text = starts[kept], ends[kept], text[kept]
    more = np.diff(text, append=-1) == 0
    data = np.append(data, np.uint8(32))
    data[ends[more]] = 32
    change = np.zeros(len(data) + 1, np.int8)
    change[starts] += 1
    change[ends + more] -= 1
    size = np.bincount(text, ends - starts + more, n_texts).astype(np.int64)
    bounds = np.append(0, size.cumsum())
    kept_bytes = data[change[:-1].cumsum(dtype=np.int8) > 0]
    return pa.LargeStringArray.from_buffers(n_texts, pa.py_buffer(bounds), pa.py_buffer(kept_bytes)).cast(pa.string())


def collapse_runs(documents: DataFrame) -> DataFrame:
    """Find every run of repeated words, and the text with each run cut down to its first period.

    Adds ``runs``, with the start (a word's number from 0), length and smallest period of each stretch of at least
    four periods and six words that no neighbouring word continues, and ``collapsed``, the other words with one blank
    between them. A null or blank text has no runs and an empty ``collapsed``. Every row is worked out on its own, so repeated
    rows and null ids are no matter. Earlier columns named runs and collapsed are replaced.
    """
    hand_over_few(documents)
    rows = documents.drop("runs", "collapsed").withColumn("text", documents["text"].cast("string"))
    run = StructType().add("start", LongType()).add("length", LongType()).add("period", LongType())

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, bounds = text_bytes(batch.column("text"))
            starts, ends, bounds = words(data, bounds)
            start, length, period = periodic_runs(word_hashes(data, starts, ends), bounds)
            change = np.zeros(len(starts) + 1, np.int64)
            np.add.at(change, start + period, 1)
            np.add.at(change, start + length, -1)
            text = np.repeat(np.arange(batch.num_rows), np.diff(bounds))
            left = collapsed(data, starts, ends, text, change[:-1].cumsum() == 0, batch.num_rows)
            inside = start - bounds[text[start]]
            runs = pa.StructArray.from_arrays([pa.array(x) for x in (inside, length, period)], ["start", "length", "period"])
            runs = pa.ListArray.from_arrays(pa.array(np.searchsorted(start, bounds), pa.int32()), runs)
            yield pa.record_batch([*batch.columns, runs, left], names=[*batch.schema.names, "runs", "collapsed"])

    return rows.mapInArrow(find, with_fields(rows.schema, runs=ArrayType(run), collapsed=StringType()))
