"""Reading embeddings into arrays of doubles."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


SAMPLED_VECTORS = 10_000
"""Vectors from which rotations are learned. They steer the search; every vector is searched."""


def with_vectors(embeddings: DataFrame) -> DataFrame:
    """vec_id and ``vector``: the embedding as doubles, filled up with zeros to the longest one's length.

    ``vector`` is null where the embedding is null, zero or holds null or non-finite parts. Other columns are dropped.
    """
    rows = embeddings.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    width = rows.agg(F.max(F.size("embedding"))).first()[0] or 0
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = finite & F.exists("embedding", lambda x: x != 0)
    filled = F.concat("embedding", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("embedding")))
    return rows.select("vec_id", F.when(usable, filled).alias("vector"))


def sampled_directions(vectors: DataFrame) -> np.ndarray:
    """Unit vectors of a sample that is the same for the same rows; an empty matrix if there are none."""
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLED_VECTORS).select("vector").toArrow()
    return directions(matrix(sample["vector"])) if len(sample) else np.zeros((0, 0))


def directions(rows: np.ndarray) -> np.ndarray:
    """Each row at length one."""
    rows = rows / np.abs(rows).max(1, keepdims=True)  # squares stay in range
    return rows / np.sqrt((rows * rows).sum(1, keepdims=True))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists of doubles as the rows of a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy().reshape(len(column), -1)
