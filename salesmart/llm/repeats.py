"""Passages that repeat anywhere in a corpus, found without comparing documents with each other.

A window is a run of so many units (words or bytes). Within every window the short run of units with the smallest
hash is its anchor. Equal windows have equal anchors, and neighbouring windows mostly share theirs, so a text
turns into few segments, each covering all windows of one anchor. Segments that are equal as a whole
are settled by their hashes, first within each slice of texts, then between slices. Only the first of each, and only where an anchor has several different
segments, go with their content to the task of their anchor, where ``matches`` compares them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.texts import as_given, hand_over_few, mixed, prefix_hashes, slices, span_hashes, told_apart
from salesmart.sources.storage import shared_dir

LARGEST_GROUP = 4_000
"""Different segments of one anchor beyond which its windows are compared by their hashes, wherever they lie."""
PLACES = 28
"""Bits for a place within a slice of texts."""


@dataclass(frozen=True)
class Units:
    """What texts consist of, how many units make a window, and how many an anchor.

    ``read`` gives the units of all texts of a column end to end, and the bounds of each text among them. ``codes``
    turns units into 64-bit values. ``matches`` takes segments (units end to end, their bounds, documents and places)
    and marks each place where a window starts that also starts earlier. It gets about ``at_once`` units, which bounds its
    memory; only the segments of one anchor stay together.
    """

    window: int
    anchor: int
    read: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
    codes: Callable[[np.ndarray], np.ndarray]
    matches: Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int], np.ndarray]
    at_once: int


def segments(codes: np.ndarray, bounds: np.ndarray, units: Units) -> tuple[np.ndarray, ...]:
    """Anchor, content hash, text, first window and number of windows of every segment."""
    n_windows = np.maximum(np.diff(bounds) - units.window + 1, 0)
    if not n_windows.any():
        return tuple(np.zeros(0, kind) for kind in (np.uint64, np.uint64, np.int64, np.int64, np.int64))
    sums = prefix_hashes(codes)
    grams = np.arange(len(codes) - units.anchor + 1)
    hashes = span_hashes(sums, grams, grams + units.anchor)
    least = hashes >> np.uint64(PLACES) << np.uint64(PLACES) | grams.astype(np.uint64)
    width, have = units.window - units.anchor + 1, 1
    while have < width:
        step = min(have, width - have)
        least = np.minimum(least[:-step], least[step:])
        have += step
    text = np.repeat(np.arange(len(n_windows)), n_windows)
    window = np.arange(len(text)) + np.repeat(bounds[:-1] - n_windows.cumsum() + n_windows, n_windows)
    place = (least[window] & np.uint64((1 << PLACES) - 1)).astype(np.int64)
    first = np.flatnonzero((np.diff(place, prepend=-1) != 0) | (np.diff(text, prepend=-1) != 0))
    count = np.diff(first, append=len(place))
    start = window[first]
    content = span_hashes(sums, start, start + count + units.window - 1)
    return hashes[place[first]], content, text[first], start - bounds[text[first]], count


def copies_within(anchor: np.ndarray, content: np.ndarray, ids: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Which segments equal one that starts earlier among those given.

    They need no comparison with the rest of the corpus. So of a passage that very many documents share, only one
    segment from each slice of texts goes to the task of its anchor.
    """
    order = np.lexsort((place, ids, content, anchor))
    anchor, content, ids, place = (x[order] for x in (anchor, content, ids, place))
    head = np.ones(len(order), bool)
    head[1:] = (anchor[1:] != anchor[:-1]) | (content[1:] != content[:-1])
    first = np.flatnonzero(head)[head.cumsum() - 1]
    again = np.zeros(len(order), bool)
    again[order] = (ids != ids[first]) | (place != place[first])  # repeated rows are one document
    return again


def repeated_spans(documents: DataFrame, units: Units) -> DataFrame:
    """Every run of window starts that repeat earlier ones: doc_id, start and n, in units.

    A window repeats if the same units also start earlier: in a document with a smaller doc_id, or further up in the
    same one. ``documents`` has doc_id and text. Rows with a null doc_id take no part, and repeated rows count as one.
    """
    hand_over_few(documents)
    shared_dir(documents.sparkSession)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            symbols, bounds = units.read(batch.column("text"))
            anchor, content, text, start, n = segments(units.codes(symbols), bounds, units)
            known = batch.column("doc_id").is_valid().to_numpy(zero_copy_only=False)[text]
            ids = batch.column("doc_id").fill_null(0).to_numpy()[text]
            anchor, content, ids, place = (x[known] for x in (anchor, content, ids, start << 32 | n))
            again = copies_within(anchor, content, ids, place)
            anchor = np.where(again, mixed(ids.view(np.uint64) + (place >> 44).astype(np.uint64)), anchor)
            columns = [pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64), mask=again), pa.array(ids), pa.array(place)]
            yield pa.record_batch(columns, names=["anchor", "content", "doc_id", "place"])

    found = documents.select("doc_id", "text").mapInArrow(cut, "anchor long, content long, doc_id long, place long")
    alike, same = Window.partitionBy("anchor"), Window.partitionBy("anchor", "content")
    here = F.struct("doc_id", "place")
    found = (
        found.withColumn("first", F.col("content").isNotNull() & (F.min(here).over(same) == here))
        .withColumn("mixed", F.min("content").over(alike) != F.max("content").over(alike))
        .where("mixed or not first")
        .withColumn("kinds", F.sum(F.col("first").cast("int")).over(alike))
        .select("anchor", "doc_id", "place", "first", "kinds")
        .checkpoint()
    )
    start, n = F.shiftright("place", 32).alias("start"), F.col("place").bitwiseAND(0xFFFFFFFF).alias("n")
    copies = found.where("not first").select("doc_id", start, n)
    unsure = found.where("first").groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "place", "kinds")).alias("_parts"))

    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The units of unsure segments; of too frequent anchors, each window on its own with its hash as the anchor."""
        for batch in slices(batches, "text"):
            wanted = batch.filter(batch.column("_parts").is_valid())
            symbols, bounds = units.read(wanted.column("text"))
            rows = []
            for doc, begin, parts in zip(wanted.column("doc_id").to_pylist(), bounds, wanted.column("_parts").to_pylist(), strict=False):
                for part in parts:
                    start, n = part["place"] >> 32, part["place"] & 0xFFFFFFFF
                    data = symbols[begin + start : begin + start + n + units.window - 1]
                    if part["kinds"] <= LARGEST_GROUP:
                        rows.append((part["anchor"], doc, start, data.tobytes()))
                        continue
                    at = np.arange(n)
                    hashes = span_hashes(prefix_hashes(units.codes(data)), at, at + units.window)
                    rows += [(x, doc, start + i, None) for i, x in enumerate(hashes.view(np.int64).tolist())]
            if rows:
                kinds = pa.int64(), pa.int64(), pa.int64(), pa.binary()
                columns = [pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
                yield pa.record_batch(columns, names=["anchor", "doc_id", "start", "units"])

    # Texts are dealt by doc_id here and once more by whoever removes the spans; Spark shuffles them once for both.
    segment = "anchor long, doc_id long, start long, units binary"
    opened = documents.join(unsure, "doc_id", "left").mapInArrow(contents, segment)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            if not batch.num_rows:
                continue
            held.append(batch)
            size += batch.column("units").nbytes
            if size >= units.at_once * kind.itemsize:
                table = pa.Table.from_batches(held).combine_chunks()
                anchors = table["anchor"].to_numpy()
                whole = int(np.searchsorted(anchors, anchors[-1]))  # the last anchor may go on
                yield from compared(table.slice(0, whole))
                held = table.slice(whole).to_batches()
                size = sum(part.column("units").nbytes for part in held) if whole else 0
        if held:
            yield from compared(pa.Table.from_batches(held))

    kind = units.read(pa.array([""]))[0].dtype

    def compared(table: pa.Table) -> Iterator[pa.RecordBatch]:
        anchors, docs, starts = (table[name].to_numpy() for name in ("anchor", "doc_id", "start"))
        single = table["units"].is_null().to_numpy()
        later = single & (np.diff(anchors, prepend=~anchors[:1]) == 0) if len(anchors) else single
        rows, n = np.flatnonzero(later), np.ones(int(later.sum()), np.int64)
        begin = starts[rows]
        if not single.all():
            whole = np.flatnonzero(~single)
            parts = [np.frombuffer(x, kind) for x in table["units"].take(pa.array(whole)).to_pylist()]
            bounds = np.cumsum([0, *map(len, parts)])
            hit = np.append(units.matches(np.concatenate(parts), bounds, docs[whole], starts[whole], units.window), False)
            edge = np.diff(hit.astype(np.int8), prepend=0)
            up, down = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
            part = np.searchsorted(bounds, up, side="right") - 1
            rows = np.concatenate([rows, whole[part]])
            begin = np.concatenate([begin, starts[whole[part]] + up - bounds[part]])
            n = np.concatenate([n, down - up])
        if len(rows):
            yield pa.record_batch([pa.array(x) for x in (docs[rows], begin, n)], names=["doc_id", "start", "n"])

    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["anchor", "doc_id", "start"]
    shards = opened.repartition(parts, "anchor").sortWithinPartitions(*order)
    return copies.union(shards.mapInArrow(compare, "doc_id long, start long, n long"))


def with_spans(documents: DataFrame, units: Units) -> DataFrame:
    """All columns of every row, with ``_spans``: the runs of repeated windows, or null.

    Different texts under one doc_id count as different documents, which come after all others.
    """
    documents = documents.withColumns({"doc_id": F.col("doc_id").cast("long"), "text": F.col("text").cast("string")})
    texts = told_apart(documents)
    spans = repeated_spans(texts, units).groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("_spans"))
    return as_given(texts.join(spans, "doc_id", "left")).select(*documents.columns, "_spans")


def covered(spans: list[dict] | None, size: int, window: int) -> np.ndarray:
    """Which of a text's ``size`` units lie in a repeated window."""
    change = np.zeros(size + 1, np.int32)
    if spans:
        start = np.array([span["start"] for span in spans])
        np.add.at(change, start, 1)
        np.add.at(change, np.minimum(start + [span["n"] + window - 1 for span in spans], size), -1)
    return change[:-1].cumsum() > 0
