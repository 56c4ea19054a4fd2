"""Approximate nearest neighbours by inner product, with multi-index hashing.

Vectors get binary codes: the signs of their coordinates after rotations learned from a sample. The
codes are cut into substrings of 16 bits, and each substring has an index from its values to the
vectors. Two codes of ``m`` substrings that differ in fewer than ``m * (radius + 1)`` bits must agree in some
substring up to ``radius`` bits. So looking up all values that near a query's substrings finds every
such code. What is found is ranked by exact inner products. The radius grows until vectors as near as
the last one wanted are likely to be found.

The index is built in blocks of vectors of similar length. Each block of vectors meets each block of
queries in one task, so neither has to fit a machine.
"""

from __future__ import annotations

from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.vectors import directions, matrix, sampled_directions, with_vectors

BLOCK_ROWS = 16_384
SUBSTRINGS = 24
BITS = 16
FIRST_RADIUS = 2
LIKELY = 0.9
"""Chance to find a vector as near as the last one wanted, from which a search is wide enough."""
LOOKUPS_A_ROW = 8
"""Values looked up for each row of a block, from which comparing the whole block costs less."""
ROUNDS = 10
"""Steps in which a rotation is fitted."""


def learned_rotations(sample: np.ndarray, bits: int, seed: int = 7) -> np.ndarray:
    """Columns whose signs give a code: as many rotations as ``bits`` asks for, each fitted to the sample.

    A rotation is fitted by turns: take the signs of the rotated sample, then the rotation that comes closest to them.
    """
    width, random = sample.shape[1], np.random.default_rng(seed)
    rotations = []
    for _ in range(-(-bits // width)):
        turn = np.linalg.qr(random.normal(size=(width, width)))[0]
        for _ in range(ROUNDS):
            left, _, right = np.linalg.svd(sample.T @ np.sign(sample @ turn))
            turn = left @ right
        rotations.append(turn)
    return np.concatenate(rotations, 1)[:, :bits]


def codes(rows: np.ndarray, rotations: np.ndarray) -> np.ndarray:
    """The substrings of each row's code."""
    signs = rows.astype(np.float32) @ rotations.astype(np.float32) > 0
    return np.packbits(signs, axis=1).view(np.uint16)


def enough(radius: int) -> float:
    """The smallest cosine at which a vector is ``LIKELY`` to share a substring up to ``radius`` bits.

    A bit differs with a chance of the vectors' angle over pi.
    """
    for angle in np.linspace(1, 0, 201):
        near = sum(comb(BITS, n) * angle**n * (1 - angle) ** (BITS - n) for n in range(radius + 1))
        if 1 - (1 - near) ** SUBSTRINGS >= LIKELY:
            return float(np.cos(np.pi * angle))
    return 1.0


class SubstringIndex:
    """For each substring of a code, which rows have which value."""

    def __init__(self, stored: np.ndarray) -> None:
        self._n, m = stored.shape
        self._rows = np.argsort(stored, axis=0, kind="stable").T.ravel()
        counts = [np.bincount(column, minlength=1 << BITS) for column in stored.T]
        self._starts = np.concatenate([[0], np.concatenate(counts).cumsum()])
        values = np.arange(1 << BITS)
        self._flips = values[np.argsort(np.bitwise_count(values), kind="stable")]
        self._shift = np.arange(m)[:, None] << BITS

    def near(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Rows with a substring that differs from the code's in ``radius`` bits at most.

        These are all rows if there are far fewer of them than values to look up.
        """
        flips = self._flips[: sum(comb(BITS, n) for n in range(radius + 1))]
        if len(flips) * len(code) > LOOKUPS_A_ROW * self._n:
            return np.arange(self._n)
        cells = ((code[:, None] ^ flips) + self._shift).ravel()
        starts = self._starts[cells]
        sizes = self._starts[cells + 1] - starts
        full = np.flatnonzero(sizes)
        starts, sizes = starts[full], sizes[full]
        found = np.zeros(self._n, bool)
        found[self._rows[np.arange(sizes.sum()) + np.repeat(starts - sizes.cumsum() + sizes, sizes)]] = True
        return np.flatnonzero(found)


def nearest(queries: DataFrame, embeddings: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` vectors with the largest inner product found for each query: query_id, rank, vec_id, score.

    Both tables have vec_id and embedding; other columns are ignored. A query never finds its own vec_id. Ties go to the
    smaller vec_id, and there are fewer than ``k`` rows only if fewer were found. Null, zero and non-finite vectors and
    those with a null vec_id take no part; repeated rows count once.
    """
    vectors = with_vectors(embeddings).where("vec_id is not null and vector is not null").dropDuplicates(["vec_id"])
    queries = with_vectors(queries).where("vec_id is not null and vector is not null").dropDuplicates(["vec_id"])
    sample = sampled_directions(vectors)
    if not len(sample):
        return queries.limit(0).selectExpr("vec_id query_id", "0 rank", "vec_id", "0D score")
    # One more dimension evens out the lengths within a block, so that codes follow inner products.
    rotations = learned_rotations(np.append(sample, np.zeros((len(sample), 1)), 1), SUBSTRINGS * BITS)
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    sized = vectors.withColumn("size", F.round(F.log2(length)))
    counts = {row["size"]: row["count"] for row in sized.groupBy("size").count().collect()}  # one for each doubling
    first, blocks = 0, []
    for size, count in sorted(counts.items()):
        n = -(-count // BLOCK_ROWS)
        blocks.append((size, first, n))
        first += n
    of_size = queries.sparkSession.createDataFrame(blocks, "size double, first long, n long")
    chunks = -(-queries.count() // BLOCK_ROWS) or 1
    own = F.xxhash64("vec_id")
    stored = sized.join(F.broadcast(of_size), "size").select(
        "vec_id",
        "vector",
        (F.col("first") + F.pmod(own, "n")).alias("block"),
        F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))).alias("chunk"),
    )
    asked = queries.select(
        "vec_id",
        "vector",
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(first - 1).cast("long"))).alias("block"),
        F.pmod(own, F.lit(chunks)).cast("int").alias("chunk"),
    )

    wide_enough = [enough(radius) for radius in range(BITS)] + [-1.0]

    def search(asked: pa.Table, stored: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(asked) and len(stored):
            rows, ids, wanted = matrix(stored["vector"]), stored["vec_id"].to_numpy(), matrix(asked["vector"])
            longest = np.sqrt((rows * rows).sum(1).max())
            even = np.sqrt(np.maximum(0, 1 - ((rows / longest) ** 2).sum(1, keepdims=True)))
            index = SubstringIndex(codes(np.append(rows / longest, even, 1), rotations))
            turned = codes(np.append(directions(wanted), np.zeros((len(wanted), 1)), 1), rotations)
            for query, vector, code in zip(asked["vec_id"].to_numpy(), wanted, turned, strict=True):
                reach = longest * np.sqrt((vector * vector).sum())
                for radius in range(FIRST_RADIUS, BITS + 1):
                    near = index.near(code, radius)
                    near = near[ids[near] != query]
                    score = rows[near] @ vector
                    # All of the nearest may lie in this block.
                    if len(near) >= k and np.partition(score, -k)[-k] >= wide_enough[radius] * reach:
                        break
                if len(near) > k:
                    least = np.partition(score, -k)[-k]
                    near = near[score >= least - 1e-9 * max(1.0, abs(least))]
                score = (rows[near] * vector).sum(1)  # equal vectors have equal sums
                best = np.lexsort((ids[near], -score))[:k]
                found.append((np.full(len(best), query), ids[near[best]], score[best]))
        return pa.table([np.concatenate(x) for x in zip(*found, strict=True)], names=["query_id", "vec_id", "score"])

    keys = ["block", "chunk"]
    found = asked.groupBy(*keys).cogroup(stored.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
