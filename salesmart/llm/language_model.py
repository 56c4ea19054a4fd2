"""An interpolated modified Kneser-Ney language model of word n-grams, counted and applied by Spark.

An n-gram's probability is its discounted share among what follows its context, plus the
discounted mass times the probability after a context one word shorter. Shorter n-grams count by how many
different words precede them, or by how often they occur if they begin a text. Single words give the last part of their mass
to unknown words, so that all probabilities after a context sum to one.

Tasks count n-grams of 64-bit word hashes. The counts are dealt to buckets by context, each
stored as sorted arrays in one file of the shared folder, and passed on to those of the next shorter n-grams. Scoring
tasks map these files into memory, where all workers of a machine share them. N-grams of very frequent contexts are
spread over all buckets. The number of buckets follows the length of the corpus.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salesmart.llm.texts import MULTIPLIER, hand_over_few, mixed, slices, text_bytes, word_hashes, words
from salesmart.sources.storage import new_run_dir

START, END = np.uint64(1), np.uint64(2)
"""What stands before a text's first word and after its last one."""
ORDER = 3
BUCKET_CHARACTERS = 12 << 20
GRAMS_AT_ONCE = 1_500_000
COUNTED = "bucket long, words binary, n binary, times binary"
INFORMED = {"level": pa.int32(), "file": pa.string(), "totals": pa.list_(pa.int64()), "frequent": pa.binary()}
STORED = f"{COUNTED}, level int, file string, totals array<long>, frequent binary"


SCORES = (
    StructType()
    .add("doc_id", "long")
    .add("n_tokens", "long")
    .add("n_known", "long")
    .add("train_tokens", "long")
    .add("base_score", "double")
    .add("score", "double")
)


def tokens_of(batch: pa.RecordBatch, order: int = ORDER) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """The hashes of each token and of the ``order - 1`` before it, nearest first, and where each text starts among them.

    Tokens are the words, with A to Z in lower case, and one end for each text.
    """
    data, bounds = text_bytes(batch.column("text"))
    data = data + np.uint8(32) * ((data >= 65) & (data <= 90))
    starts, ends, bounds = words(data, bounds)
    texts = np.arange(len(bounds) - 1)
    tokens = np.full(len(starts) + len(texts), END)
    tokens[np.arange(len(starts)) + np.repeat(texts, np.diff(bounds))] = word_hashes(data, starts, ends)
    first = bounds[:-1] + texts
    place = np.arange(len(tokens)) - np.repeat(first, np.diff(bounds) + 1)
    return tokens, [np.where(place < n, START, np.roll(tokens, n)) for n in range(1, order)], first


def pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One hash for each pair of hashes."""
    return mixed(first * np.uint64(MULTIPLIER) + second)


def _contexts(grams: np.ndarray | list[np.ndarray]) -> np.ndarray:
    """One hash for each run of words, whose first, second and further words are the rows of ``grams``."""
    return reduce(pair_keys, grams)


def _home(words_: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each word or context."""
    return (mixed(words_) % np.uint64(buckets)).astype(np.int64)


def _bucket(contexts: np.ndarray, keys: np.ndarray, frequent: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each n-gram: by context, or by the n-gram if the context is frequent."""
    spread = (keys % np.uint64(buckets)).astype(np.int64)
    return np.where(np.isin(contexts, frequent), spread, _home(contexts, buckets))


def _dealt(grams: np.ndarray, counts: list[np.ndarray], frequent: np.ndarray, buckets: int) -> list[pa.Array]:
    """The n-grams and their counts for each bucket."""
    if len(grams) > 1:
        contexts = _contexts(grams[:-1])
        bucket = _bucket(contexts, pair_keys(contexts, grams[-1]), frequent, buckets)
    else:
        bucket = _home(grams[0], buckets)
    order = np.lexsort((*grams[::-1], bucket))  # equal words in a row take less space
    cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
    rows = [order[start:end] for start, end in zip(cuts, cuts[1:], strict=False)]
    columns = [[grams[:, at].tobytes() for at in rows]]
    columns += [[x[at].astype(np.uint32).tobytes() for at in rows] for x in counts]
    return [pa.array(np.arange(buckets)), *(pa.array(x, pa.binary()) for x in columns)]


def _summed(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys in order, and the sums of each of ``values`` over equal keys."""
    if not len(keys):
        return keys, *values
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[starts], *(np.add.reduceat(x[order], starts) for x in values)


def _joined(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(x for x in column.to_pylist() if x), np.uint32).astype(np.int64)


def _save(folder: str, *arrays: np.ndarray) -> str:
    """Write arrays one after the other into a new file of the folder; its name tells their types and lengths.

    Counts take as few bytes as the largest one needs, and each array starts at a multiple of eight.
    """
    arrays = [x if x.dtype == np.uint64 else x.astype(np.min_scalar_type(x.max(initial=0))) for x in arrays]
    shape = "-".join(f"{x.dtype.char}{len(x)}" for x in arrays)
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    name = f"{uuid.uuid4().hex}-{shape}"
    with store.open_output_stream(f"{path}/{name}") as out:
        for x in arrays:
            out.write(x.tobytes() + bytes(-x.nbytes % 8))
    return name


@lru_cache(maxsize=4096)
def _mapped(folder: str, name: str) -> list[np.ndarray]:
    """A stored file's arrays, mapped into memory; from a remote store the file is copied first."""
    store, path = fs.FileSystem.from_uri(folder)
    file = f"{path}/{name}"
    if not isinstance(store, fs.LocalFileSystem):
        copy = tempfile.NamedTemporaryFile(delete_on_close=False)  # goes with the worker
        with store.open_input_stream(file) as data:
            while part := data.read(1 << 24):
                copy.write(part)
        copy.flush()
        file = copy.name
    arrays, at = [], 0
    for part in name.split("-")[1:]:
        kind, n = np.dtype(part[0]), int(part[1:])
        arrays.append(np.memmap(file, kind, "r", at, (n,)) if n else np.zeros(0, kind))
        at += -(-n * kind.itemsize // 8) * 8
    return arrays


def _discounts(counts: np.ndarray) -> np.ndarray:
    """Discounts for counts of 0, 1, 2, and 3 or more, from how many n-grams have a count of 1, 2, 3 and 4."""
    n1, n2, n3, n4 = (max(float(n), 0.0) for n in counts)
    if not (n1 and n2 and n3):  # too few n-grams to estimate them
        return np.array([0.0, 0.5, 0.75, 0.9])
    y = n1 / (n1 + 2 * n2)
    found = np.array([0.0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3])
    return np.clip(found, [0, 0.1, 0.1, 0.1], [0, 0.95, 1.9, 2.9])


def _histogram(counts: np.ndarray) -> list[int]:
    return np.bincount(np.minimum(counts, 5), minlength=6)[1:5].tolist()


@dataclass
class LanguageModel:
    """Where a model's files are, and its totals."""

    folder: str
    files: list[list[str]]
    """By the length of n-grams, from 1, and by bucket."""
    frequent: tuple[np.ndarray, ...]
    tokens: int
    distinct: int
    kinds: int
    discounts: list[np.ndarray]
    word_rest: float

    def _find(self, files: list[str], arrays: slice, buckets: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """The stored values of each key, from the key's bucket; zeros where a key is unknown."""
        found = np.zeros((arrays.stop - arrays.start - 1, len(keys)), np.int64)
        order = np.argsort(buckets, kind="stable")
        cuts = np.searchsorted(buckets[order], np.arange(len(files) + 1))
        for file, start, end in zip(files, cuts, cuts[1:], strict=False):
            if end == start:
                continue
            stored, *values = _mapped(self.folder, file)[arrays]
            if len(stored):
                rows = order[start:end]
                place = np.minimum(np.searchsorted(stored, keys[rows]), len(stored) - 1)
                hit = stored[place] == keys[rows]
                for out, value in zip(found, values, strict=True):
                    out[rows[hit]] = value[place[hit]]
        return found

    def score(self, tokens: np.ndarray, *before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """log10 probability of each token after the ones before it, nearest first, and how often training has it."""
        buckets = len(self.files[0])
        known, which = np.unique(tokens, return_inverse=True)
        preceding, times = self._find(self.files[0], slice(0, 3), _home(known, buckets), known)
        own = preceding - self.discounts[0][np.minimum(preceding, 3)]
        chance = (own / max(self.kinds, 1) + self.word_rest / (self.distinct + 1))[which]
        often, *values = self.frequent
        for length, (files, discounts) in enumerate(zip(self.files[1:], self.discounts[1:], strict=True), 1):
            if length > len(before):
                break
            contexts = _contexts(before[:length][::-1])
            some, earlier = np.unique(contexts, return_inverse=True)
            total, *types = self._find(files, slice(2, 7), _home(some, buckets), some)
            if len(often):
                place = np.minimum(np.searchsorted(often, some), len(often) - 1)
                hit = often[place] == some
                for out, value in zip((total, *types), values, strict=True):
                    out[hit] = value[place[hit]]
            keys, first, gram = np.unique(pair_keys(contexts, tokens), return_index=True, return_inverse=True)
            (count,) = self._find(files, slice(0, 2), _bucket(contexts[first], keys, often, buckets), keys)
            share = (count - discounts[np.minimum(count, 3)])[gram]
            mass = sum(d * x for d, x in zip(discounts[1:], types, strict=True))
            rest = np.where(total > 0, mass / np.maximum(total, 1), 1.0)
            chance = share / np.maximum(total, 1)[earlier] + rest[earlier] * chance
        return np.log10(chance), times[which]


def _frequent_contexts(texts: DataFrame, order: int, buckets: int) -> np.ndarray:
    """The contexts that would take up a quarter of a bucket or more, over all texts."""

    def common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            tokens, before, _ = tokens_of(batch, order)
            found, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for length in range(1, order):
                keys, n = np.unique(_contexts(before[:length][::-1]), return_counts=True)
                often = n * 32 * buckets > len(tokens)  # what is rare in a part of the texts adds little
                found.append(keys[often])
                counts.append(n[often])
            keys = pa.array([None, *np.concatenate(found).view(np.int64).tolist()], pa.int64())
            yield pa.record_batch([keys, pa.array([len(tokens), *np.concatenate(counts).tolist()], pa.int64())], names=["word", "n"])

    counted = texts.mapInArrow(common, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    most = counted.orderBy(F.desc("n")).limit(4 * buckets * order + 1).collect()  # no more can be as frequent
    total = max((row["n"] for row in most if row["word"] is None), default=0)
    often = [row["word"] for row in most if row["word"] is not None and row["n"] * 4 * buckets > total]
    return np.sort(np.array(often, np.int64).view(np.uint64))


def train(texts: DataFrame, order: int = ORDER) -> LanguageModel:
    """Count all whole texts of the column ``text``; null texts are empty, and repeated rows count again.

    ``order`` is the length of the longest n-grams: a word is told from the ``order - 1`` before it.
    """
    hand_over_few(texts)
    folder = new_run_dir(texts.sparkSession, "language-model")
    texts = texts.select(F.col("text").cast("string"))
    size = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    buckets = size // BUCKET_CHARACTERS + 1
    frequent = _frequent_contexts(texts, order, buckets) if buckets > 1 and order > 1 else np.zeros(0, np.uint64)

    def dealt(held: list[np.ndarray]) -> pa.RecordBatch:
        grams = np.concatenate(held, 1)
        _, at, n = np.unique(_contexts(grams), return_index=True, return_counts=True)
        columns = _dealt(grams[:, at], [n], frequent, buckets)
        return pa.record_batch([*columns, pa.nulls(buckets, pa.binary())], names=["bucket", "words", "n", "times"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in slices(batches, "text"):
            tokens, before, _ = tokens_of(batch, order)
            held.append(np.stack([*before[::-1], tokens]))
            size += len(tokens)
            if size >= GRAMS_AT_ONCE:
                yield dealt(held)
                held, size = [], 0
        if size:
            yield dealt(held)

    def store(group: pa.Table, level: int) -> pa.Table:
        """Save a bucket's n-grams of ``level`` words, and pass them on without their first words."""
        parts = [np.frombuffer(x, np.uint64).reshape(level, -1) for x in group["words"].to_pylist() if x]
        grams = np.concatenate([np.zeros((level, 0), np.uint64), *parts], 1)
        n = _joined(group["n"])
        times = n if level == order else _joined(group["times"])  # how often the longest n-grams have them
        keys, at, which = np.unique(_contexts(grams), return_index=True, return_inverse=True)
        n, times = (np.bincount(which, x, len(keys)).astype(np.int64) for x in (n, times))
        grams = grams[:, at]
        own, spread = group["bucket"][0].as_py(), b""
        if level > 1:
            types = ((n == k if k < 3 else n >= 3).astype(np.int64) for k in (1, 2, 3))
            contexts = _summed(_contexts(grams[:-1]), n, *types)
            often = np.isin(contexts[0], frequent)
            spread = np.concatenate([x[often].view(np.int64) for x in contexts]).tobytes()
            file = _save(folder, keys, n, *(x[~often] for x in contexts))
            shorter = grams[1:]
            _, at, which = np.unique(_contexts(shorter), return_index=True, return_inverse=True)
            # Nothing else can precede the start of a text.
            preceding = np.where(shorter[0] == START, n, 1)
            passed = [np.bincount(which, x, len(at)).astype(np.int64) for x in (preceding, times)]
            columns = _dealt(shorter[:, at], passed, frequent, buckets)
        else:
            file = _save(folder, keys, n, times)
            columns = [pa.array([], pa.int64()), *[pa.array([], pa.binary())] * 3]
        told = group.select(["bucket", *INFORMED]).filter(pc.is_valid(group["file"])).to_pylist() if level < order else []
        totals = [int(times.sum()), len(keys), int(n.sum()), *_histogram(n)]
        told.append({"bucket": own, "level": level, "file": file, "totals": totals, "frequent": spread})
        passed_on = pa.table(columns, names=["bucket", "words", "n", "times"])
        rows = pa.Table.from_pylist(told, pa.schema([("bucket", pa.int64()), *INFORMED.items()]))
        return pa.concat_tables([passed_on, rows], promote_options="default").select(["bucket", "words", "n", "times", *INFORMED])

    def storing(level: int) -> Callable[[pa.Table], pa.Table]:
        return lambda group: store(group, level)

    stored = texts.mapInArrow(count, COUNTED)
    for level in range(order, 0, -1):
        stored = stored.groupBy("bucket").applyInArrow(storing(level), STORED)
    rows = stored.select("bucket", *INFORMED).collect()
    nothing = _save(folder, *(np.zeros(0, np.uint64) for _ in range(7)))
    files = [[nothing] * buckets for _ in range(order)]
    totals = np.zeros((order, 7), np.int64)
    for row in rows:
        files[row["level"] - 1][row["bucket"]] = row["file"]
        totals[row["level"] - 1] += row["totals"]
    parts = [np.frombuffer(row["frequent"], np.int64).reshape(5, -1) for row in rows]
    spread = np.concatenate([np.zeros((5, 0), np.int64), *parts], 1)
    tokens, distinct, kinds, once, twice = (int(x) for x in totals[0, :5])
    discounts = [_discounts(x[3:]) for x in totals]
    rest = discounts[0][1:] @ [once, twice, distinct - once - twice]
    return LanguageModel(
        folder=folder,
        files=files,
        frequent=_summed(spread[0].view(np.uint64), *spread[1:]),
        tokens=tokens,
        distinct=distinct,
        kinds=kinds,
        discounts=discounts,
        word_rest=float(rest / kinds) if kinds else 1.0,
    )


def score(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Score whole texts: doc_id, n_tokens, n_known, train_tokens, base_score and score.

    ``score`` is the log10 probability of the text and its end; perplexity is ``10 ** (-score / n_tokens)``.
    ``base_score`` is that of single tokens with 0.1 added to each count, and ``n_known`` counts the tokens that
    training has. A null or empty text is just its end. Columns other than doc_id and text are ignored.
    """

    hand_over_few(documents)
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            tokens, before, first = tokens_of(batch, len(model.files))
            chance, count = model.score(tokens, *before)
            base = np.log10((count + 0.1) / (model.tokens + 0.1 * (model.distinct + 1)))
            columns = [
                np.diff(first, append=len(tokens)),
                np.add.reduceat((count > 0).astype(np.int64), first),
                np.full(len(first), model.tokens),
                np.add.reduceat(base, first),
                np.add.reduceat(chance, first),
            ]
            yield pa.record_batch([batch.column("doc_id"), *map(pa.array, columns)], names=SCORES.names)

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(scored, SCORES)
