"""Hard negatives for contrastive training: vectors of another label that score close below an anchor's positives.

A positive admits negatives up to a share of its own score, and down to another share. The upper limits of an anchor's positives
cut the scores into slots that do not overlap, from one positive's limit down to the next one's. Every block of vectors keeps the
best few of each slot, and blocks are combined slot by slot. What a positive admits are then the best of its own
slot and all lower ones, so no vector is looked at once for every positive.

All vectors meet all anchors, in blocks of vectors: a task holds one block and the anchors stream past it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.texts import hand_over_few
from salesmart.llm.vectors import matrix
from salesmart.sources.storage import shared_dir

BLOCK_ROWS = 1 << 17
"""Vectors that a task holds, at most about so many."""
SCORES_AT_ONCE = 1 << 20
EXACT = 1 << 53
"""Whole numbers below this are exact as doubles."""
UPPER, LOWER = 95, 50
"""Percent of a positive's score between which its negatives' scores lie."""


def whole_vectors(embeddings: DataFrame, scale: int) -> DataFrame:
    """vec_id, label and ``vector``: components times ``scale``, rounded down to whole numbers.

    Rows with a null vec_id or label, or with null or non-finite components, are left out. Of several rows with one vec_id the smallest
    counts. Shorter vectors are filled up with zeros.
    """
    rows = embeddings.select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").cast("array<double>")
    ).where("vec_id is not null and label is not null")
    rows = rows.where(F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    width = rows.agg(F.max(F.size("embedding"))).first()[0] or 0
    whole = F.transform("embedding", lambda x: F.floor(x * scale).cast("double"))
    filled = F.concat(whole, F.array_repeat(F.lit(0.0), F.lit(width) - F.size("embedding")))
    rows = rows.select("vec_id", F.struct("label", filled.alias("vector")).alias("row"))
    return rows.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*")


def scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers, exactly as long as they fit 64 bits."""
    largest = np.abs(anchors).max(initial=0) * np.abs(rows).max(initial=0) * rows.shape[1]
    if largest < EXACT:
        return (anchors @ rows.T).astype(np.int64)
    return anchors.astype(np.int64) @ rows.astype(np.int64).T


def best(score: np.ndarray, wanted: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` highest wanted scores of each row; ties go to the smaller column."""
    least = np.iinfo(np.int64).min
    score = np.where(wanted, score, least)
    if score.shape[1] > k:
        wanted = wanted & (score >= np.partition(score, -k, axis=1)[:, -k:].min(1, keepdims=True))
    row, column = np.nonzero(wanted)
    order = np.lexsort((column, -score[row, column], row))
    row, column = row[order], column[order]
    first = np.maximum.accumulate(np.where(np.diff(row, prepend=-1) != 0, np.arange(len(row)), 0))
    top = np.arange(len(row)) - first < k
    return row[top], column[top]


Choose = Callable[[np.ndarray, np.ndarray, pa.RecordBatch], Iterator[tuple[np.ndarray, np.ndarray, int]]]
"""From scores, which pairs have equal labels, and the anchors: (row, column, slot) of the pairs to keep."""


def against_all(anchors: DataFrame, vectors: DataFrame, blocks: int, choose: Choose) -> DataFrame:
    """Score every anchor with every vector but its own: anchor_id, slot, vec_id and score of the pairs chosen."""
    limits = "limits" if "limits" in anchors.columns else F.lit(None).cast("array<long>").alias("limits")
    held = vectors.select(
        F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"),
        F.lit(False).alias("asks"), "vec_id", "label", "vector", F.lit(None).cast("array<long>").alias("limits"),
    )
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")
    asking = anchors.select(every, F.lit(True).alias("asks"), "vec_id", "label", "vector", limits)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, block, open_ = [], None, False
        for batch in batches:
            edges = np.flatnonzero(np.diff(batch.column("block").to_numpy() * 2 + batch.column("asks").to_numpy(zero_copy_only=False))) + 1
            for start, end in zip([0, *edges], [*edges, batch.num_rows], strict=True):
                if start == end:
                    continue
                part = batch.slice(start, end - start)
                number = part.column("block")[0].as_py()
                if number != block:
                    parts, block, open_ = [], number, True
                if not part.column("asks")[0].as_py():
                    parts.append(part.select(["vec_id", "label", "vector"]))
                    continue
                if open_ and parts:
                    table = pa.Table.from_batches(parts).combine_chunks()
                    ids, labels, rows = table["vec_id"].to_numpy(), table["label"].to_numpy(), matrix(table["vector"])
                    parts, open_ = [table], False
                if parts:
                    yield from chosen(part, ids, labels, rows)

    def chosen(asked: pa.RecordBatch, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        step = max(1, SCORES_AT_ONCE // len(ids))
        for start in range(0, asked.num_rows, step):
            some = asked.slice(start, step)
            who = some.column("vec_id").to_numpy()
            score = scores(matrix(some.column("vector")), rows)
            alike = some.column("label").to_numpy()[:, None] == labels
            alike_others = alike & (who[:, None] != ids)
            for row, column, slot in choose(score, alike_others, ~alike, some):
                values = who[row], np.full(len(row), slot, np.int32), ids[column], score[row, column]
                yield pa.record_batch([pa.array(x) for x in values], names=["anchor_id", "slot", "vec_id", "score"])

    dealt = held.union(asking).repartition(blocks, "block").sortWithinPartitions("block", "asks", "vec_id")
    return dealt.mapInArrow(compare, "anchor_id long, slot int, vec_id long, score long")


def top(found: DataFrame, keys: list[str], k: int) -> DataFrame:
    """The ``k`` highest scores of each key with their ``rank`` from 1; ties go to the smaller vec_id."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def hard_negatives(
    embeddings: DataFrame, asks: Column, positives: int = 5, negatives: int = 3, scale: int = 256
) -> DataFrame:
    """The hardest negatives of each positive of each anchor: anchor_id, positive_id, rank, negative_id and both scores.

    ``embeddings`` has vec_id, embedding and label; other columns are ignored. Anchors are the rows for which ``asks``, a condition on
    vec_id, holds. Components are multiplied by ``scale`` and rounded down, and a score is the inner product of such whole vectors, so
    that it does not depend on the order of adding up; it has to fit 64 bits. An anchor's positives are its
    ``positives`` highest scores among the other vectors of its label, and theirs are the ``negatives`` highest scores of other
    labels from LOWER to UPPER percent of the positive's. Ties go to the smaller vec_id. A positive without such
    negatives gives no row. Rows with a null vec_id, label or vector or with null or non-finite components take no part, and of
    several rows with one vec_id only the smallest does.
    """
    hand_over_few(embeddings)
    shared_dir(embeddings.sparkSession)
    vectors = whole_vectors(embeddings, scale)
    anchors = vectors.where(asks)
    blocks = max(embeddings.sparkSession.sparkContext.defaultParallelism, -(-embeddings.count() // BLOCK_ROWS))

    def nearest_alike(score: np.ndarray, alike: np.ndarray, other: np.ndarray, asked: pa.RecordBatch):
        yield *best(score, alike, positives), 0

    def per_slot(score: np.ndarray, alike: np.ndarray, other: np.ndarray, asked: pa.RecordBatch):
        limits = asked.column("limits").to_pylist()
        limits = np.array([row + row[-1:] * (positives - len(row)) for row in limits])
        for slot in range(positives):
            inside = other & (score <= limits[:, slot, None])
            if slot + 1 < positives:
                inside &= score > limits[:, slot + 1, None]
            yield *best(score, inside, negatives), slot

    found = top(against_all(anchors, vectors, blocks, nearest_alike), ["anchor_id"], positives)
    hundredfold = F.col("score").cast("decimal(20,0)") * UPPER
    limit = ((hundredfold - F.pmod(hundredfold, F.lit(100))) / 100).cast("long")
    near = F.struct("rank", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"), limit.alias("limit"))
    found = found.groupBy("anchor_id").agg(F.array_sort(F.collect_list(near)).alias("near")).checkpoint()
    limited = anchors.join(found.select(F.col("anchor_id").alias("vec_id"), F.col("near.limit").alias("limits")), "vec_id")
    far = top(against_all(limited, vectors, blocks, per_slot), ["anchor_id", "slot"], negatives)
    far = far.groupBy("anchor_id").agg(
        F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("order"), "vec_id", "score", "slot"))).alias("far")
    )
    pairs = found.join(far, "anchor_id").select("anchor_id", "far", F.inline("near"))
    admitted = F.slice(F.filter("far", lambda x: x["slot"] >= F.col("rank") - 1), 1, negatives)
    share = F.col("positive_score").cast("decimal(20,0)") * LOWER
    close = F.filter(admitted, lambda x: x["score"].cast("decimal(20,0)") * 100 >= share)
    rows = pairs.select("anchor_id", "positive_id", "positive_score", F.posexplode(close).alias("place", "found"))
    return rows.select(
        "anchor_id",
        "positive_id",
        (F.col("place") + 1).alias("rank"),
        F.col("found.vec_id").alias("negative_id"),
        "positive_score",
        F.col("found.score").alias("negative_score"),
    )
