"""Removing strings of bytes that occur earlier in the corpus, with longest-previous-factor arrays.

In suffix order, the suffixes that share most with a suffix lie next to it. So the longest string at a
place that also starts earlier is shared with the nearest suffix above or below that starts earlier.
Where it reaches the length of a window, the later copy goes and the first one stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from salesmart.llm.repeats import Units, covered, with_spans
from salesmart.llm.texts import byte_codes, slices, text_bytes

FIRST_BYTES = 7
"""Bytes that are compared at once, at nine bits each: one value is left for a string's end."""
BYTES_AT_ONCE = 1 << 20
"""Bytes whose suffixes are sorted together, about."""


def suffix_ranks(symbols: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The suffixes in order, and their ranks by the first 7, 14, 28 and so on bytes; ``left`` are their lengths."""
    n, length = len(symbols), FIRST_BYTES
    padded = np.append(symbols.astype(np.int64) + 1, np.zeros(length, np.int64))
    key = np.zeros(n, np.int64)
    for i in range(length):
        key = key << 9 | np.where(left > i, padded[i : i + n], 0)
    ranks = []
    while True:
        order = np.argsort(key, kind="stable")
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(np.diff(key[order], prepend=key[order[:1]]) != 0) + 1
        ranks.append(rank.astype(np.int32))
        if length >= left.max():
            return order, ranks
        further = np.append(rank, np.zeros(length, np.int64))[length : length + n]
        key = rank << 32 | np.where(left > length, further, 0)
        length *= 2


def shared_length(a: np.ndarray, b: np.ndarray, symbols: np.ndarray, left: np.ndarray, ranks: list[np.ndarray]) -> np.ndarray:
    """How many bytes the suffixes at ``a`` and ``b`` have in common."""
    most = np.minimum(left[a], left[b])
    shared = np.zeros(len(a), np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        open_ = np.flatnonzero(shared < most)
        same = open_[ranks[level][a[open_] + shared[open_]] == ranks[level][b[open_] + shared[open_]]]
        shared[same] += FIRST_BYTES << level
    for _ in range(FIRST_BYTES):
        open_ = np.flatnonzero(shared < most)
        same = open_[symbols[a[open_] + shared[open_]] == symbols[b[open_] + shared[open_]]]
        shared[same] += 1
        if len(same) == 0:
            break
    return np.minimum(shared, most)


def previous_smaller(values: np.ndarray) -> np.ndarray:
    """For each place the nearest one before it with a smaller value, or -1."""
    found = np.arange(-1, len(values) - 1)
    active = np.arange(len(values))
    while len(active):
        at = found[active]
        active = active[(at >= 0) & (values[at] >= values[active])]
        found[active] = found[found[active]]
    return found


def earlier_windows(symbols: np.ndarray, bounds: np.ndarray, docs: np.ndarray, starts: np.ndarray, window: int) -> np.ndarray:
    """Marks where a window starts that also starts earlier, from the longest previous factor of each place."""
    sizes = np.diff(bounds)
    part = np.repeat(np.arange(len(sizes)), sizes)
    inside = np.arange(len(symbols)) - bounds[part]
    left = sizes[part] - inside
    when = np.unique(docs, return_inverse=True)[1][part] << 32 | starts[part] + inside
    order, ranks = suffix_ranks(symbols, left)
    above = previous_smaller(when[order])
    below = len(order) - 1 - previous_smaller(when[order[::-1]])[::-1]
    hit = np.zeros(len(symbols), bool)
    for near in (above, below):
        have = np.flatnonzero((near >= 0) & (near < len(order)) & (left[order] >= window))
        here, there = order[have], order[near[have]]
        hit[here[shared_length(here, there, symbols, left, ranks) >= window]] = True
    return hit


def remove_repeated_bytes(documents: DataFrame, window: int = 100) -> DataFrame:
    """Remove each byte within ``window`` bytes that also start earlier: doc_id, data, n_bytes, n_removed, n_spans.

    Texts are taken as UTF-8. Earlier is a smaller doc_id, or further up in the same document, and strings are judged on
    the texts as given. ``data`` has the bytes left, which may cut a character, and ``n_spans`` counts the runs removed. A null text is
    empty. Rows with a null doc_id stay whole, repeated rows do not count against each other, and other columns are dropped.
    Different texts under one doc_id are documents of their own, after all others.
    """
    units = Units(window, max(1, window // 3), text_bytes, byte_codes, earlier_windows, BYTES_AT_ONCE)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, bounds = text_bytes(batch.column("text"))
            kept, removed, runs = [], [], []
            for spans, start, end in zip(batch.column("_spans").to_pylist(), bounds, bounds[1:], strict=False):
                gone = covered(spans, end - start, window)
                kept.append(data[start:end][~gone].tobytes())
                removed.append(int(gone.sum()))
                runs.append(int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()))
            columns = [pa.array(kept, pa.binary()), *(pa.array(x, pa.int64()) for x in (np.diff(bounds), removed, runs))]
            names = ["doc_id", "data", "n_bytes", "n_removed", "n_spans"]
            yield pa.record_batch([batch.column("doc_id"), *columns], names=names)

    schema = "doc_id long, data binary, n_bytes long, n_removed long, n_spans long"
    return with_spans(documents.select("doc_id", "text"), units).mapInArrow(remove, schema)
