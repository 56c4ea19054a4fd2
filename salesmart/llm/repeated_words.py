"""Removing passages of words that occur earlier in the corpus, with suffix automata.

An automaton of everything read so far has a state for each set of places where a run of words ends. When the next word
is added, the state's link leads to the longest run that ends here and has ended before: the
matching statistics of the text so far. Where these reach the length of a window, the window repeats.

Automata of a whole corpus would not fit any machine, so they are not sent to the documents. Each shard of
reference passages has its own, and the passages that could match come to it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructType

from salesmart.llm.repeats import Units, covered, with_spans
from salesmart.llm.texts import slices, text_bytes, with_fields, word_hashes, words

WORDS_AT_ONCE = 1 << 16
"""Words of one automaton, about. Each takes some 400 bytes."""


def earlier_windows(symbols: np.ndarray, bounds: np.ndarray, docs: np.ndarray, starts: np.ndarray, window: int) -> np.ndarray:
    """Marks where a window starts that also starts earlier, in an automaton that grows document by document."""
    hit = np.zeros(len(symbols), bool)
    length, link, following = [0], [-1], [{}]
    for part in np.lexsort((starts, docs)).tolist():
        last, at = 0, int(bounds[part])
        for end, symbol in enumerate(symbols[at : bounds[part + 1]].tolist(), at + 1):
            known = following[last].get(symbol)
            if known is None:
                state, before = len(length), last
                length.append(length[last] + 1)
                link.append(0)
                following.append({})
                while before >= 0 and symbol not in following[before]:
                    following[before][symbol] = state
                    before = link[before]
                last = state
            else:
                state, before = -1, last
            if before >= 0:
                target = following[before][symbol]
                if length[target] != length[before] + 1:
                    split = len(length)
                    length.append(length[before] + 1)
                    link.append(link[target])
                    following.append(following[target].copy())
                    link[target] = split
                    while before >= 0 and following[before].get(symbol) == target:
                        following[before][symbol] = split
                        before = link[before]
                    target = split
                if state < 0:
                    last = target
                else:
                    link[state] = target
            if length[last if state < 0 else link[state]] >= window:
                hit[end - window] = True
    return hit


def read_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words, and the bounds of each text among them."""
    data, bounds = text_bytes(column)
    starts, ends, bounds = words(data, bounds)
    return word_hashes(data, starts, ends), bounds


def without_words(column: pa.Array, spans: list[list[dict] | None], window: int) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Texts without the words of repeated windows, and how many words each had and lost.

    With a run of words goes the white space up to the next one; the rest of a text stays as it is.
    """
    data, places = text_bytes(column)
    starts, _, bounds = words(data, places)
    sizes = np.diff(bounds)
    gone = np.concatenate([np.zeros(0, bool), *map(covered, spans, sizes.tolist(), [window] * len(sizes))])
    text = np.repeat(np.arange(len(sizes)), sizes)
    run = np.where(gone, text + 1, 0)
    first = np.flatnonzero(gone & (np.diff(run, prepend=0) != 0))
    last = np.flatnonzero(gone & (np.diff(run, append=0) != 0))
    following = np.append(starts, len(data))[last + 1]
    change = np.zeros(len(data) + 1, np.int32)
    change[starts[first]] += 1
    np.add.at(change, np.minimum(following, places[text[last] + 1]), -1)
    left = change[:-1].cumsum() == 0
    bounds_left = np.concatenate([[0], left.cumsum()])[places]
    texts = pa.LargeStringArray.from_buffers(len(sizes), pa.py_buffer(bounds_left), pa.py_buffer(data[left]))
    texts = pc.if_else(column.is_valid(), texts, pa.scalar(None, pa.large_string()))
    return texts.cast(pa.string()), sizes, np.bincount(text[gone], minlength=len(sizes))


def remove_repeated_words(documents: DataFrame, window: int = 20) -> DataFrame:
    """Remove each word within ``window`` words that also start earlier; adds n_words and n_removed.

    Earlier is a smaller doc_id, or further up in the same document. Windows are judged on the texts as given. Texts
    without repeated words are unchanged and null ones stay null. Rows with a null doc_id keep all their words, repeated rows
    do not count against each other, and different texts under one doc_id are documents of their own, after all others. Other columns pass through, but earlier ones named n_words and n_removed are replaced.
    """
    units = Units(window, max(1, window // 4), read_words, lambda hashes: hashes, earlier_windows, WORDS_AT_ONCE)
    rows = documents.drop("n_words", "n_removed")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            columns = dict(zip(batch.schema.names, batch.columns, strict=True))
            spans = columns.pop("_spans").to_pylist()
            columns["text"], columns["n_words"], columns["n_removed"] = without_words(columns["text"], spans, window)
            yield pa.RecordBatch.from_pydict(columns)

    spanned = with_spans(rows, units)
    schema = StructType([field for field in spanned.schema if field.name != "_spans"])
    return spanned.mapInArrow(remove, with_fields(schema, n_words=LongType(), n_removed=LongType()))
