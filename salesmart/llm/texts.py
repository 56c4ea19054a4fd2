"""Arrow columns of texts as byte arrays, cut into slices that fit a worker's memory.

Every operator of this package reads whole texts. A null text counts as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

SLICE_BYTES = (1 << 20) - 1
"""Bytes of text that are worked on at once; a longer text forms a slice of its own."""
ENCODED_BYTES = (1 << 21) - 1
"""The same for tokenisers, which work out each distinct word of a slice once."""

MULTIPLIER = 0x9E3779B97F4A7C15
"""Odd 64-bit constant (2^64 over the golden ratio) that spreads hash values."""


BATCH_ROWS = 1000
"""Rows that Spark hands to a Python worker at once. Texts are much longer than the values it reckons with."""


def hand_over_few(rows: DataFrame) -> None:
    """Have the session send at most BATCH_ROWS rows at once to Python workers, which bounds their memory."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(rows.sparkSession.conf.get(setting)) <= BATCH_ROWS:
        rows.sparkSession.conf.set(setting, str(BATCH_ROWS))


def told_apart(documents: DataFrame) -> DataFrame:
    """The documents with one doc_id for each text.

    Where texts differ under one doc_id, each gets a number of its own, which comes after all usual ones, and
    ``_doc_id`` keeps the old one. ``as_given`` brings it back. Repeated rows of a text still share their number.
    """
    text = F.xxhash64("text")
    shared = documents.where("doc_id is not null").groupBy("doc_id").agg(F.min(text).alias("low"), F.max(text).alias("high"))
    shared = shared.where("low != high").select("doc_id", F.lit(True).alias("_shared"))
    if shared.isEmpty():
        return documents
    own = F.xxhash64("doc_id", "text").bitwiseAND((1 << 61) - 1) + (1 << 62)
    marked = documents.join(shared, "doc_id", "left").withColumn("_doc_id", F.col("doc_id"))
    return marked.withColumn("doc_id", F.when(F.col("_shared"), own).otherwise(F.col("doc_id"))).drop("_shared")


def as_given(documents: DataFrame) -> DataFrame:
    """Undo ``told_apart``."""
    if "_doc_id" not in documents.columns:
        return documents
    return documents.withColumn("doc_id", F.col("_doc_id")).drop("_doc_id")


def with_fields(schema: StructType, **types: DataType) -> StructType:
    """The schema with more fields at its end."""
    return StructType([*schema.fields, *(StructField(name, kind) for name, kind in types.items())])


def slices(batches: Iterator[pa.RecordBatch], column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Split record batches so that the texts of ``column`` in each hold about ``size`` bytes."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy()
        bounds = np.concatenate([[0], lengths.cumsum(dtype=np.int64)])
        row = 0
        while row < batch.num_rows:
            end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + size, side="right")) - 1)
            yield batch.slice(row, end - row)
            row = end


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, end to end, and the ``n + 1`` bounds between them."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    if len(column) == 0 or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every input bit reaches every output bit."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of MULTIPLIER modulo 2^64, and of its inverse."""
    global _powers
    if len(_powers[0]) < n:
        size = 1 << (n - 1).bit_length()
        factors = np.full((2, size), MULTIPLIER, np.uint64)
        factors[1] = pow(MULTIPLIER, -1, 1 << 64)
        factors[:, 0] = 1
        up, down = np.multiply.accumulate(factors, axis=1)
        if size > 4 * SLICE_BYTES:  # one very long text; not worth keeping
            return up[:n], down[:n]
        _powers = up, down
    return _powers[0][:n], _powers[1][:n]


def prefix_hashes(values: np.ndarray) -> np.ndarray:
    """Sums from which ``span_hashes`` takes the hash of any span of ``values``."""
    up, _ = powers(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(np.multiply(values, up[:-1], out=sums[1:], dtype=np.uint64, casting="unsafe"), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of spans; equal spans have equal hashes wherever they lie."""
    _, down = powers(len(sums))
    return mixed((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


_BYTE_CODES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(MULTIPLIER))


def byte_codes(data: np.ndarray) -> np.ndarray:
    """A fixed random-looking 64-bit value for each byte."""
    return _BYTE_CODES[data]


def words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the ``n + 1`` bounds of each text among the words.

    Words are runs of bytes other than blank, tab, line feed, vertical tab, form feed and
    carriage return. They never cross from one text into the next.
    """
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = (data != 32) & ((data < 9) | (data > 13))
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside[:-1]
    before[bounds] = False
    starts = np.flatnonzero(inside & ~before)
    after = inside.copy()
    after[bounds] = False
    ends = np.flatnonzero(inside[:-1] & ~after[1:]) + 1
    return starts, ends, np.searchsorted(starts, bounds)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of every word."""
    return span_hashes(prefix_hashes(byte_codes(data)), starts, ends)
