"""Near-duplicate texts: every pair whose sets of word n-grams have a Jaccard similarity above a threshold.

MinHash signatures are cut into bands. Texts that agree in a whole band are candidates, and the number of bands and
of rows in each is chosen so that a pair at the threshold agrees somewhere with a stated chance. Candidates
are then compared by their whole n-gram sets. Texts with equal sets count as one until the end. Large groups
of candidates are cut into tiles, and each pair of tiles is a task's work, which
returns counts and a few links rather than pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.components import LINKS, components, link_table, with_groups
from salesmart.llm.texts import (
    hand_over_few,
    mixed,
    prefix_hashes,
    slices,
    span_hashes,
    text_bytes,
    word_hashes,
    words,
)
from salesmart.sources.storage import shared_dir

MOST_HASHES = 64
TILE_ROWS = 512
SHINGLES_AT_ONCE = 8192


def bands_and_rows(threshold: float, recall: float) -> tuple[int, int]:
    """The most selective bands with which a pair at the threshold is a candidate with a chance of ``recall``."""
    found = (ceil(log(1 - recall)), 1)
    for rows in range(1, MOST_HASHES + 1):
        bands = max(1, ceil(log(1 - recall) / log(1 - threshold**rows))) if threshold < 1 else 1
        if bands * rows > MOST_HASHES and rows > 1:
            break
        found = bands, rows
    return found


def shingles(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashes of each text's runs of ``size`` words, and the bounds of each text among them.

    A text of fewer words has one shingle, all of its words; a text without words has none.
    """
    data, bounds = text_bytes(column)
    starts, ends, bounds = words(data, bounds)
    n = np.diff(bounds)
    count = np.where(n > 0, np.maximum(n - size + 1, 1), 0)
    text = np.repeat(np.arange(len(n)), count)
    first = np.arange(len(text)) + np.repeat(bounds[:-1] - count.cumsum() + count, count)
    last = np.minimum(first + size, bounds[1:][text])
    hashes = span_hashes(prefix_hashes(word_hashes(data, starts, ends)), first, last)
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    once = (np.diff(text, prepend=-1) != 0) | (np.diff(hashes.view(np.int64), prepend=0) != 0)
    return hashes[once], np.searchsorted(text[once], np.arange(len(n) + 1))


def signatures(hashes: np.ndarray, bounds: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """The band hashes of texts that all have shingles."""
    factors = mixed(np.arange(1, bands * rows + 1, dtype=np.uint64)) | np.uint64(1)
    out = np.zeros((len(bounds) - 1, bands), np.uint64)
    for i, factor in enumerate(factors):
        least = np.minimum.reduceat(hashes * factor, bounds[:-1])
        out[:, i // rows] = mixed(out[:, i // rows] + least)
    return out


def similar(sets: list[np.ndarray], bands: np.ndarray, a: np.ndarray, b: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs between the sets at places ``a`` and ``b`` that share a band and reach the threshold."""
    candidate = np.zeros((len(a), len(b)), bool)
    for band in bands.T:
        candidate |= band[a, None] == band[b]
    candidate &= a[:, None] != b
    if not candidate.any():
        return a[:0], b[:0]
    every = np.unique(np.concatenate([a, b]))
    values, column, times = np.unique(np.concatenate([sets[i] for i in every]), return_inverse=True, return_counts=True)
    row = np.repeat(every, [len(sets[i]) for i in every])
    shared = times[column] > 1  # others are in no intersection
    new = np.cumsum(times > 1) - 1
    row, column = row[shared], new[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(a), len(b)), np.float32)
    place = np.full((2, len(sets)), -1)
    place[0, a], place[1, b] = np.arange(len(a)), np.arange(len(b))
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, SHINGLES_AT_ONCE):
        part = slice(*np.searchsorted(column, [start, start + SHINGLES_AT_ONCE]))
        width = min(SHINGLES_AT_ONCE, int(column[-1]) + 1 - start)
        sides = []
        for at, n in zip(place, (len(a), len(b)), strict=True):
            side = np.zeros((n, width), np.float32)
            own = at[row[part]] >= 0
            side[at[row[part]][own], column[part][own] - start] = 1
            sides.append(side)
        common += sides[0] @ sides[1].T
    size = np.array([len(x) for x in sets], np.float64)
    near = candidate & (common / (size[a, None] + size[b] - common) >= threshold)
    left, right = np.nonzero(near)
    return a[left], b[right]


def near_duplicates(documents: DataFrame, threshold: float = 0.8, size: int = 5, recall: float = 0.995) -> DataFrame:
    """Link texts by the Jaccard similarity of their runs of ``size`` words: doc_id, n_links, class_id, kept.

    ``n_links`` counts the other rows linked to a row, equal texts and repeated rows included. ``class_id`` is the smallest
    doc_id that links lead to, and ``kept`` marks that row. Words are taken as they are; texts of fewer than ``size``
    words are one run. Null texts and texts without words link with nothing, nor do rows with a null
    doc_id. Columns other than doc_id and text are ignored.
    """
    hand_over_few(documents)
    shared_dir(documents.sparkSession)
    bands, rows = bands_and_rows(threshold, recall)
    documents = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            hashes, bounds = shingles(batch.column("text"), size)
            full = np.diff(bounds) > 0
            usable = full & batch.column("doc_id").is_valid().to_numpy(zero_copy_only=False)
            keys, signed = np.zeros(len(full), np.int64), [None] * len(full)
            if full.any():
                starts = bounds[:-1][full]
                total = np.add.reduceat(mixed(hashes), starts) + np.diff(bounds)[full].astype(np.uint64)
                keys[full] = mixed(total).view(np.int64)
                some = signatures(hashes, np.append(starts, len(hashes)), bands, rows).view(np.int64).tolist()
                for i, bands_of in zip(np.flatnonzero(full).tolist(), some, strict=True):
                    signed[i] = bands_of
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array(keys, mask=~usable), pa.array(signed, pa.list_(pa.int64()))],
                names=["doc_id", "set", "bands"],
            )

    signed = documents.mapInArrow(sign, "doc_id long, set long, bands array<long>").checkpoint()
    classes = signed.where("set is not null").groupBy("set")
    classes = classes.agg(F.min("doc_id").alias("id"), F.count("*").alias("copies"), F.first("bands").alias("bands")).checkpoint()
    banded = classes.select("id", F.posexplode("bands").alias("band", "value"))
    shared = banded.groupBy("band", "value").agg(F.min("id").alias("low"), F.count("*").alias("n")).where("n > 1")
    candidates = components(banded.join(shared, ["band", "value"]).select(F.col("id").alias("a"), F.col("low").alias("b")))

    # Small groups of candidates share tasks; a large one is cut into tiles, and each pair of tiles is a task's work.
    members = candidates.join(candidates.groupBy("component").count(), "component").checkpoint()
    jobs = members.count() // TILE_ROWS + 1
    tiles = F.ceil(F.col("count") / TILE_ROWS)
    dealt = (
        classes.join(members, "id")
        .withColumn("tile", F.pmod(F.xxhash64("id"), tiles))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), tiles - 1)))
        .select(
            F.col("id").alias("doc_id"),
            "copies",
            "bands",
            "component",
            "tile",
            F.when(tiles == 1, F.pmod(F.xxhash64("component"), F.lit(jobs))).otherwise(-1 - F.col("component")).alias("job"),
            F.least("tile", "other").alias("tile_a"),
            F.greatest("tile", "other").alias("tile_b"),
        )
    )

    def compare(group: pa.Table) -> pa.Table:
        ids, copies, tile = (group[name].to_numpy() for name in ("doc_id", "copies", "tile"))
        bands_of = group["bands"].combine_chunks().flatten().to_numpy().view(np.uint64).reshape(len(ids), -1)
        column = group["text"].combine_chunks()
        hashes, bounds = shingles(column, size)
        sets = [hashes[start:end] for start, end in zip(bounds, bounds[1:], strict=False)]
        component = group["component"].to_numpy()
        order = np.argsort(component, kind="stable")
        cuts = np.flatnonzero(np.diff(component[order], prepend=-1, append=-1))
        found = []
        a_tile, b_tile = group["tile_a"][0].as_py(), group["tile_b"][0].as_py()
        for start, end in zip(cuts, cuts[1:], strict=False):
            own = order[start:end]
            left, right = similar(sets, bands_of, own[tile[own] == a_tile], own[tile[own] == b_tile], threshold)
            if a_tile == b_tile:
                left, right = left[left < right], right[left < right]
            found.append((left, right))
        return link_table(ids, copies, *(np.concatenate(x) for x in zip(*found, strict=True)))

    links = dealt.join(documents, "doc_id").groupBy("job", "tile_a", "tile_b").applyInArrow(compare, LINKS).checkpoint()
    marked = with_groups(classes.drop("bands"), links).select("set", "n_links", "component_id")
    return (
        signed.select("doc_id", "set")
        .join(marked, "set", "left")
        .select(
            "doc_id",
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            F.coalesce("component_id", "doc_id").alias("class_id"),
            F.coalesce(F.col("component_id") == F.col("doc_id"), F.lit(True)).alias("kept"),
        )
    )
