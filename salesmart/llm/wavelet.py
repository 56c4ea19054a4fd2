"""Token ids of a corpus on disk, as one wavelet matrix per shard of documents.

A shard's file holds one bit-plane for each bit of its largest id, from the highest bit down. Each
plane lists that bit of every token, in the order that results from moving the tokens with a 0
before those with a 1, plane after plane. With counts of the ones before every block, a few
lookups per plane give the token at a place, how often a token occurs in a range, or where its
n-th copy lies, without unpacking the file. The file takes about two bytes a token.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.llm.texts import ENCODED_BYTES, hand_over_few, slices
from salesmart.llm.tokens import tokenizer

SHARD_TOKENS = 4 << 20
"""A shard is closed after the document that brings it to this many tokens."""
BLOCK = 512
"""Bits between two stored counts."""
SHARD_FILES = "task long, shard long, file string, n_docs long, n_tokens long"


class WaveletMatrix:
    """A sequence of unsigned integers in bit-planes, with access, rank and select."""

    def __init__(self, length: int, planes: np.ndarray) -> None:
        self.length = length
        self.planes = planes
        ones = np.bitwise_count(planes.reshape(len(planes), -1, BLOCK // 8).view(np.uint64)).sum(2, dtype=np.int64)
        self._ones = np.concatenate([np.zeros((len(planes), 1), np.int64), ones.cumsum(1)], 1)
        self.zeros = length - self._ones[:, -1]

    @classmethod
    def of(cls, values: np.ndarray) -> WaveletMatrix:
        """Build the planes of a sequence."""
        bits = max(1, int(values.max(initial=0)).bit_length())
        planes = np.zeros((bits, -(-max(len(values), 1) // BLOCK) * BLOCK // 8), np.uint8)
        left = values.astype(np.uint16 if bits <= 16 else np.uint32)
        for plane, bit in zip(planes, range(bits - 1, -1, -1), strict=True):
            one = (left >> bit & 1).astype(bool)
            packed = np.packbits(one, bitorder="little")
            plane[: len(packed)] = packed
            left = np.concatenate([left[~one], left[one]])
        return cls(len(values), planes)

    def values(self) -> np.ndarray:
        """The whole sequence, put back in order from the lowest plane up."""
        left = np.zeros(self.length, np.uint32)
        for bit, (plane, zeros) in enumerate(zip(self.planes[::-1], self.zeros[::-1], strict=True)):
            one = np.unpackbits(plane, count=self.length, bitorder="little").view(bool)
            before = np.empty_like(left)
            before[~one] = left[:zeros]
            before[one] = left[zeros:] | np.uint32(1 << bit)
            left = before
        return left

    def _ones_before(self, k: int, at: int) -> int:
        block, rest = divmod(at, BLOCK)
        start = block * BLOCK // 8
        bits = int.from_bytes(self.planes[k, start : start + BLOCK // 8].tobytes(), "little")
        return int(self._ones[k, block]) + (bits & ((1 << rest) - 1)).bit_count()

    def access(self, at: int) -> int:
        """The value at a place."""
        value = 0
        for k, plane in enumerate(self.planes):
            one = int(plane[at >> 3]) >> (at & 7) & 1
            ones = self._ones_before(k, at)
            at = int(self.zeros[k]) + ones if one else at - ones
            value = value << 1 | one
        return value

    def _range(self, value: int, start: int, end: int) -> tuple[int, int]:
        """Where the copies of ``value`` between two places lie after the last plane."""
        if value >> len(self.planes):
            return 0, 0
        for k in range(len(self.planes)):
            ones = self._ones_before(k, start), self._ones_before(k, end)
            if value >> (len(self.planes) - 1 - k) & 1:
                start, end = (int(self.zeros[k]) + n for n in ones)
            else:
                start, end = start - ones[0], end - ones[1]
        return start, end

    def count(self, value: int, start: int = 0, end: int | None = None) -> int:
        """How often ``value`` occurs from ``start`` up to ``end``."""
        first, last = self._range(value, start, self.length if end is None else end)
        return last - first

    def select(self, value: int, n: int) -> int:
        """The place of the ``n``-th copy of ``value``, from 0; IndexError if there are fewer."""
        first, last = self._range(value, 0, self.length)
        if not 0 <= n < last - first:
            raise IndexError(n)
        at = first + n
        for k in range(len(self.planes) - 1, -1, -1):
            one = at >= self.zeros[k]
            at = self._place_of(k, at - int(self.zeros[k]) if one else at, bool(one))
        return at

    def _place_of(self, k: int, n: int, one: bool) -> int:
        """The place of the ``n``-th one or zero of a plane."""
        counts = self._ones[k] if one else np.arange(len(self._ones[k])) * BLOCK - self._ones[k]
        block = int(np.searchsorted(counts, n, side="right")) - 1
        bits = np.unpackbits(self.planes[k, block * BLOCK // 8 : (block + 1) * BLOCK // 8], bitorder="little")
        return block * BLOCK + int(np.flatnonzero(bits == one)[n - int(counts[block])])


def shard_bytes(doc_ids: list[int | None], lengths: list[int], ids: np.ndarray) -> bytes:
    """A shard's file: documents, their lengths in tokens, and the planes of all their ids."""
    matrix, out = WaveletMatrix.of(ids), io.BytesIO()
    known = np.array([doc is not None for doc in doc_ids], bool)
    np.savez(
        out,
        doc_ids=np.array([doc or 0 for doc in doc_ids], np.int64),
        known=known,
        lengths=np.array(lengths, np.int64),
        n_tokens=np.int64(matrix.length),
        planes=matrix.planes,
    )
    return out.getvalue()


def open_shard(data: bytes) -> tuple[list[int | None], np.ndarray, WaveletMatrix]:
    """Documents of a shard, their lengths in tokens, and the wavelet matrix of all their ids."""
    with np.load(io.BytesIO(data)) as shard:
        docs = [doc if known else None for doc, known in zip(shard["doc_ids"].tolist(), shard["known"], strict=True)]
        return docs, shard["lengths"], WaveletMatrix(int(shard["n_tokens"]), shard["planes"])


def write_shards(
    documents: DataFrame, tokenizer_file: str, folder: str, end_id: int = 1, shard_tokens: int = SHARD_TOKENS
) -> DataFrame:
    """Encode whole texts, each ended by ``end_id``, and write them to ``folder`` in doc_id order.

    ``folder`` is a path or URI that all executors reach. Returns the list of files, which is also stored
    there; a file left by a lost task is not on it. Null texts are just the end id; null doc_ids come first; repeated
    doc_ids lie side by side; no documents give no files. Columns other than doc_id and text are ignored.
    """
    hand_over_few(documents)
    spark = documents.sparkSession
    definition, end = Path(tokenizer_file).read_text(encoding="utf-8"), np.uint32(end_id).tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        encoder, task, shard = tokenizer(definition), TaskContext.get().partitionId(), 0
        docs: list[int | None] = []
        texts: list[bytes] = []

        def close() -> pa.RecordBatch:
            nonlocal shard
            ids = np.frombuffer(b"".join(texts), np.uint32)
            name = f"{task:06d}-{shard:06d}-{uuid.uuid4().hex}.npz"
            with store.open_output_stream(f"{path}/{name}") as out:
                out.write(shard_bytes(docs, [len(x) // 4 for x in texts], ids))
            row = [task, shard, name, len(docs), len(ids)]
            docs.clear()
            texts.clear()
            shard += 1
            return pa.record_batch([pa.array([x]) for x in row], names=["task", "shard", "file", "n_docs", "n_tokens"])

        store.create_dir(path, recursive=True)
        size = 0
        for batch in slices(batches, "text", ENCODED_BYTES):
            encoded = encoder.encode(batch.column("text").to_pylist())
            for doc, ids in zip(batch.column("doc_id").to_pylist(), encoded, strict=True):
                docs.append(doc)
                texts.append(ids + end)
                size += len(ids) // 4 + 1
                if size >= shard_tokens:
                    yield close()
                    size = 0
        if docs:
            yield close()

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .repartitionByRange(parts, "doc_id")
        .sortWithinPartitions("doc_id")
    )
    ordered.mapInArrow(write, SHARD_FILES).write.parquet(f"{folder}/files")
    return spark.read.schema(SHARD_FILES).parquet(f"{folder}/files")


def read_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a folder of shards: doc_id, start, n_tokens and its ids.

    ``start`` counts the ids of all documents before it; ``ids`` are little-endian unsigned 32-bit integers.
    """
    files = spark.read.schema(SHARD_FILES).parquet(f"{folder}/files")
    earlier = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = files.groupBy("task").agg(F.sum("n_tokens").alias("_n"))  # one row for each writing task
    tasks = tasks.select("task", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_task_start"))
    within = Window.partitionBy("task").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.withColumn("_start", F.coalesce(F.sum("n_tokens").over(within), F.lit(0))).join(tasks, "task")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name, start in zip(batch.column("file").to_pylist(), batch.column("start").to_pylist(), strict=True):
                with store.open_input_stream(f"{path}/{name}") as data:
                    docs, lengths, matrix = open_shard(data.read())
                bounds = np.concatenate([[0], lengths.cumsum()])
                ids = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(docs), [None, pa.py_buffer(bounds * 4), pa.py_buffer(matrix.values())]
                )
                yield pa.record_batch(
                    [pa.array(docs, pa.int64()), pa.array(start + bounds[:-1]), pa.array(lengths), ids.cast(pa.binary())],
                    names=["doc_id", "start", "n_tokens", "ids"],
                )

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    located = placed.select("file", (F.col("_task_start") + F.col("_start")).alias("start"))
    return located.repartition(parts, "file").mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")
