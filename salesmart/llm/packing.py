"""Packing documents into training sequences of a fixed length with the least slack.

Long documents are cut at multiples of the capacity, which leaves at most one shorter piece each.
How many pieces there are of each length is a table of at most ``capacity`` rows, however large
the corpus is. From it the driver plans how sequences are filled: a bitset subset-sum search finds
the multiset of remaining lengths that comes closest to filling a sequence, and the plan repeats
it as often as the counts allow. Tasks then place every piece by its rank among those of its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from salesmart.llm.texts import ENCODED_BYTES, hand_over_few, slices, with_fields
from salesmart.llm.tokens import tokenizer
from salesmart.sources.storage import shared_dir

PIECES = "doc_id long, start long, length long, doc_tokens long, ids binary"


def token_pieces(documents: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """Encode whole texts, end each with ``end_id`` and cut the ids every ``capacity`` tokens.

    A null or empty text is just the end id. Repeated rows are documents of their own. ``ids``
    are little-endian unsigned 32-bit integers; columns other than doc_id and text are ignored.
    """
    hand_over_few(documents)
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    end, step = end_id.to_bytes(4, "little"), 4 * capacity

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer(definition)
        for batch in slices(batches, "text", ENCODED_BYTES):
            rows = [
                (doc, at // 4, len(ids[at : at + step]) // 4, len(ids) // 4, ids[at : at + step])
                for doc, ids in zip(
                    batch.column("doc_id").to_pylist(),
                    (x + end for x in encoder.encode(batch.column("text").to_pylist())),
                    strict=True,
                )
                for at in range(0, len(ids), step)
            ]
            doc, start, length, total, ids = zip(*rows, strict=True)
            yield pa.record_batch(
                [pa.array(x, pa.int64()) for x in (doc, start, length, total)] + [pa.array(ids, pa.binary())],
                names=["doc_id", "start", "length", "doc_tokens", "ids"],
            )

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, PIECES)


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """The lengths, each with how often it is used, whose sum is the largest within ``room``."""
    reach, steps = 1, []
    within = (1 << (room + 1)) - 1
    for length in sorted((x for x in counts if x <= room), reverse=True):
        left, times = min(counts[length], room // length), 1
        while left and not reach >> room & 1:
            take = min(times, left)
            steps.append((length, take, reach))
            reach |= reach << (length * take) & within
            left -= take
            times *= 2
    total, used = reach.bit_length() - 1, {}
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            total -= length * take
            used[length] = used.get(length, 0) + take
    return used


def fill_plan(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where the pieces of each length go, as rows of runs sorted by length and rank.

    A row is (length, first rank, pieces per sequence, first sequence, first offset): the run's
    pieces fill one sequence after the other. Each multiset uses up a length, so the number of
    rows depends on the capacity only.
    """
    counts = {length: n for length, n in counts.items() if n}
    placed, runs, sequence = dict.fromkeys(counts, 0), [], 0
    while counts:
        longest = max(counts)
        rest = {**counts, longest: counts[longest] - 1}
        used = fullest({k: n for k, n in rest.items() if n}, capacity - longest)
        used[longest] = used.get(longest, 0) + 1
        times = min(counts[length] // n for length, n in used.items())
        offset = 0
        for length, n in sorted(used.items(), reverse=True):
            runs.append((length, placed[length], n, sequence, offset))
            offset += length * n
            placed[length] += times * n
            counts[length] -= times * n
            if not counts[length]:
                del counts[length]
        sequence += times
    return np.array(sorted(runs), np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces whose ``length`` is from 1 to ``capacity``.

    The other columns pass through unchanged. Pieces of equal length are interchangeable, so ties and
    repeated rows only decide which of them comes first. No pieces give no sequences.
    """
    shared_dir(pieces.sparkSession)
    names = pieces.columns
    numbered_schema = pa.schema([("_task", pa.int64()), ("_nth", pa.int64())])

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, task = np.zeros(capacity + 1, np.int64), TaskContext.get().partitionId()
        for batch in batches:
            lengths = batch.column("length").to_numpy()
            order = np.argsort(lengths, kind="stable")
            ordered = lengths[order]
            nth = np.empty(len(lengths), np.int64)
            nth[order] = seen[ordered] + np.arange(len(ordered)) - np.searchsorted(ordered, ordered)
            seen += np.bincount(lengths, minlength=capacity + 1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.full(len(nth), task)), pa.array(nth)],
                schema=pa.schema([*batch.schema, *numbered_schema]),
            )

    schema = with_fields(pieces.schema, _task=LongType(), _nth=LongType())
    # Storing the pieces first ends the tasks that made them, so no worker numbers pieces while another still cuts texts.
    numbered = pieces.checkpoint().mapInArrow(number, schema).checkpoint()
    by_task = numbered.groupBy("_task", "length").agg(F.count("*").alias("_n"))
    counts = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    runs = fill_plan(counts, capacity)
    keys = runs[:, 0] << 44 | runs[:, 1]
    earlier = Window.partitionBy("length").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    before = by_task.select("_task", "length", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, ranks = batch.column("length").to_numpy(), batch.column("_rank").to_numpy()
            _, first, n, sequence, offset = runs[np.searchsorted(keys, lengths << 44 | ranks, side="right") - 1].T
            placed = [sequence + (ranks - first) // n, offset + (ranks - first) % n * lengths]
            kept = [batch.column(name) for name in names]
            yield pa.record_batch([*kept, *map(pa.array, placed)], names=[*names, "sequence_id", "offset"])

    ranked = numbered.join(before, ["_task", "length"]).select(*names, (F.col("_before") + F.col("_nth")).alias("_rank"))
    return ranked.mapInArrow(place, with_fields(pieces.schema, sequence_id=LongType(), offset=LongType()))
