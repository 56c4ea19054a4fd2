"""Near-duplicate embeddings: every pair of vectors whose cosine reaches a threshold.

Vectors are turned so that their first dimensions carry the most variance, put in order of the first one and cut
into tiles. Two tiles are compared by their leading dimensions first. What the other dimensions can still
add is at most the product of the two remaining lengths, so almost all pairs are given up after a
few dimensions, and tiles too far apart in the first dimension are never compared at all. Equal vectors count as one until
the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.components import LINKS, brief_table, forest, linked_rows, with_groups
from salesmart.llm.vectors import directions, matrix, sampled_directions, with_vectors
from salesmart.sources.storage import shared_dir

TILE_ROWS = 8192
STRIP_ROWS = 512
LEADING = 16
"""Dimensions that are added to a pair's product at once."""
NUMBERS_AT_ONCE = 1 << 22
"""Coordinates of candidate pairs that are held at once."""
MARGIN = 1e-5
"""Allowed for rounding before the exact comparison."""


def close_pairs(
    a: np.ndarray, b: np.ndarray, turn: np.ndarray, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of two sets of unit vectors whose product reaches the threshold, with ``turn`` leading to the PCA order.

    They come in portions, since a large group of near copies has too many pairs to hold.
    """
    turned = [(x @ turn).astype(np.float32) for x in (a, b)]
    rest = [np.sqrt(np.maximum((x * x)[:, ::-1].cumsum(1)[:, ::-1], 0)) for x in turned]  # from each dimension on
    rest = [np.append(x, np.zeros((len(x), 1), np.float32), 1) for x in rest]
    at_once = max(1, NUMBERS_AT_ONCE // max(1, a.shape[1]))
    for top in range(0, len(a), STRIP_ROWS):
        strip = slice(top, top + STRIP_ROWS)
        product = turned[0][strip, :LEADING] @ turned[1][:, :LEADING].T
        end = min(LEADING, a.shape[1])
        rows, columns = np.nonzero(product + rest[0][strip, end, None] * rest[1][:, end] >= threshold - MARGIN)
        for start in range(0, len(rows), at_once):
            left, right = rows[start : start + at_once], columns[start : start + at_once]
            yield _reaching(a, b, turned, rest, left + top, right, product[left, right], threshold)


def _reaching(
    a: np.ndarray,
    b: np.ndarray,
    turned: list[np.ndarray],
    rest: list[np.ndarray],
    left: np.ndarray,
    right: np.ndarray,
    product: np.ndarray,
    threshold: float,
) -> tuple[np.ndarray, np.ndarray]:
    """The candidate pairs that reach the threshold, given their products over the first dimensions."""
    end = min(LEADING, a.shape[1])
    while end < a.shape[1]:
        dims = slice(end, end + LEADING)
        product = product + np.einsum("ij,ij->i", turned[0][left, dims], turned[1][right, dims])
        end = min(end + LEADING, a.shape[1])
        near = product + rest[0][left, end] * rest[1][right, end] >= threshold - MARGIN
        left, right, product = left[near], right[near], product[near]
    exact = (a[left] * b[right]).sum(1) >= threshold
    return left[exact], right[exact]


def near_duplicates(embeddings: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Link all pairs with a cosine of at least ``threshold`` (above 0): vec_id, n_links, component_id, kept.

    ``n_links`` counts the other rows linked to a row, equal vectors and repeated rows included. ``component_id`` is the
    smallest vec_id that links lead to, and ``kept`` marks that row. Null, zero and non-finite vectors link
    with nothing, nor do rows with a null vec_id. Columns other than vec_id and embedding are ignored.
    """
    shared_dir(embeddings.sparkSession)
    rows = with_vectors(embeddings)
    known = rows.where("vec_id is not null and vector is not null")
    distinct = known.groupBy("vector").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")).checkpoint()
    sample = sampled_directions(distinct)
    turn = np.linalg.eigh(sample.T @ sample)[1][:, ::-1] if len(sample) else np.zeros((0, 0))
    reach = np.sqrt(max(0.0, 2 - 2 * threshold)) + MARGIN

    def first_dimension(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                first = directions(matrix(batch.column("vector"))) @ turn[:, 0]
                yield pa.record_batch([*batch.columns, pa.array(first)], names=[*batch.schema.names, "first"])

    placed = distinct.mapInArrow(first_dimension, "vector array<double>, vec_id long, copies long, first double")
    tiles = max(1, round(distinct.count() / TILE_ROWS))
    cuts = placed.approxQuantile("first", [i / tiles for i in range(1, tiles)], 0.1 / tiles) if tiles > 1 else []

    def to_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each row once for every pair of tiles that it takes part in."""
        low, high = np.array([-np.inf, *cuts]), np.array([*cuts, np.inf])
        for batch in batches:
            first = batch.column("first").to_numpy()
            own = np.searchsorted(np.array(cuts), first, side="right")
            for other in range(len(low)):
                near = np.flatnonzero((first >= low[other] - reach) & (first <= high[other] + reach))
                if len(near):
                    part = batch.take(pa.array(near))
                    pair = [np.minimum(own[near], other), np.maximum(own[near], other), own[near]]
                    yield pa.record_batch(
                        [*(part.column(i) for i in range(3)), *map(pa.array, pair)],
                        names=["vector", "vec_id", "copies", "tile_a", "tile_b", "tile"],
                    )

    def compare(group: pa.Table) -> pa.Table:
        own, a_tile = group["tile"].to_numpy(), group["tile_a"][0].as_py()
        ids, copies, unit = group["vec_id"].to_numpy(), group["copies"].to_numpy(), directions(matrix(group["vector"]))
        a, b = np.flatnonzero(own == a_tile), np.flatnonzero(own == group["tile_b"][0].as_py())
        counts, high, low = np.zeros(len(ids)), a[:0], a[:0]
        for left, right in close_pairs(unit[a], unit[b], turn, threshold):
            left, right = a[left], b[right]
            if a_tile == group["tile_b"][0].as_py():
                once = left < right
                left, right = left[once], right[once]
            if len(left):
                counts += linked_rows(copies, left, right)
                high, low = forest(np.concatenate([high, left]), np.concatenate([low, right]))
        return brief_table(ids, counts, high, low)

    dealt = placed.mapInArrow(
        to_pairs, "vector array<double>, vec_id long, copies long, tile_a long, tile_b long, tile long"
    )
    links = dealt.groupBy("tile_a", "tile_b").applyInArrow(compare, LINKS).checkpoint()
    marked = with_groups(distinct.withColumnRenamed("vec_id", "id"), links).drop("id", "copies")
    vector = F.when(F.col("vec_id").isNotNull(), F.col("vector")).alias("vector")
    return (
        rows.select("vec_id", vector)
        .join(marked, "vector", "left")
        .select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            F.coalesce("component_id", "vec_id").alias("component_id"),
            F.coalesce(F.col("component_id") == F.col("vec_id"), F.lit(True)).alias("kept"),
        )
    )
