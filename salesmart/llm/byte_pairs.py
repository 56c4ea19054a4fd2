"""Byte-level byte-pair encoding and decoding of whole texts, without regular expressions.

Texts are first cut into pieces: contractions such as ``'re``, letters, numbers and other signs,
each with the blank before it, and white space. Each character gets a class that already sees the
characters after it, and each class is a function from the state before it to the state after it.
Composing functions is associative, so the state at every character comes from a scan over
blocks of characters that are all worked on at once. Pieces are then merged pair by pair, in order of
rank; a worker merges each distinct piece once.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import cache, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from salesmart.llm.merging import PairMerger
from salesmart.llm.pieces import PieceEncoder
from salesmart.llm.texts import ENCODED_BYTES, hand_over_few, slices, with_fields

# Classes of characters: what a character is and, where it matters, what follows it.
LETTER, NUMBER, SIGN, SHORT, LONG, BLANK, SPACE, INNER = range(8)
"""SHORT and LONG are apostrophes before a one-letter and a two-letter contraction's letters; BLANK
is a blank before something else than white space, SPACE other white space there, and INNER is white
space before more of it or at a text's end."""
FIRST = 8
"""Added to the class of a text's first character."""

# States after a character: the kind of piece it belongs to.
IN_LETTERS, IN_NUMBERS, IN_SIGNS, IN_SPACE, AFTER_BLANK, TWO_LEFT, ONE_LEFT, ENDED = range(8)
STARTS = 8
"""Added to the state after a character that starts a piece."""


def _step(state: int, kind: int) -> int:
    """The state after a character of class ``kind``, plus STARTS if it starts a piece."""
    state = ENDED if kind >= FIRST else state % STARTS
    kind %= FIRST
    if state in (TWO_LEFT, ONE_LEFT):
        return ONE_LEFT if state == TWO_LEFT else ENDED
    if kind in (SHORT, LONG) and state not in (IN_SIGNS, AFTER_BLANK):
        return STARTS + (TWO_LEFT if kind == LONG else ONE_LEFT)
    run = {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS, BLANK: AFTER_BLANK, SPACE: ENDED, INNER: IN_SPACE}.get(kind, IN_SIGNS)
    joined = state == AFTER_BLANK or state == run and run in (IN_LETTERS, IN_NUMBERS, IN_SIGNS, IN_SPACE)
    return run if joined else STARTS + run


#: The state after each class (row) from each state (column).
TRANSITIONS = np.array([[_step(state, kind) for state in range(16)] for kind in range(16)], np.uint8)


@cache
def _kinds() -> np.ndarray:
    """The class of every code point on its own; white space counts as INNER."""
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    kinds = np.full(0x110000, SIGN, np.uint8)
    for pattern, kind in ((r"\p{L}+", LETTER), (r"\p{N}+", NUMBER), (r"\s+", INNER)):
        for run in regex.finditer(pattern, every):
            start, end = (x + 0x800 * (x >= 0xD800) for x in run.span())
            kinds[start:end] = kind
    return kinds


def classes(points: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The class of each character of texts laid end to end; ``first`` are the places where texts start."""
    kinds = np.append(_kinds()[points], np.full(3, INNER, np.uint8))
    ends = np.zeros(len(kinds), bool)
    ends[first] = True
    ends[len(points)] = True
    space = kinds[:-3] == INNER
    last = np.flatnonzero(space & ~ends[1:-2] & (kinds[1:-2] != INNER))
    kinds[last] = np.where(points[last] == 32, BLANK, SPACE)
    at = np.flatnonzero(points == 39)
    at = at[~ends[at + 1]]
    follow = np.append(points, np.zeros(2, points.dtype))
    one = np.isin(follow[at + 1], list(map(ord, "stmd")))
    two = ~ends[at + 2] & np.isin(follow[at + 1] << 8 | follow[at + 2], [ord(a) << 8 | ord(b) for a, b in ("re", "ve", "ll")])
    kinds[at[one]] = SHORT
    kinds[at[two]] = LONG
    kinds = kinds[: len(points)]
    kinds[first[first < len(points)]] += FIRST
    return kinds


def states(kinds: np.ndarray) -> np.ndarray:
    """The state after every character, from a scan that composes the classes' functions."""
    n = len(kinds)
    width = max(1, int(n**0.5) // 4)
    blocks = np.full(-(-n // width) * width, LETTER, np.uint8)
    blocks[:n] = kinds
    columns = np.ascontiguousarray(blocks.reshape(-1, width).T)
    table = TRANSITIONS.ravel()
    composed = np.tile(np.arange(8, dtype=np.uint8), (columns.shape[1], 1))
    for column in columns:  # what each block as a whole does to every state
        composed = table[(column.astype(np.intp) << 4)[:, None] | composed]
    before, state = np.empty(columns.shape[1], np.uint8), ENDED
    for block, function in enumerate(composed.tolist()):
        before[block] = state
        state = function[state % STARTS]
    after = np.empty_like(columns)
    for column, out in zip(columns, after, strict=True):
        before = table[column.astype(np.intp) << 4 | before]
        out[:] = before
    return after.T.ravel()[:n]


def split(texts: list[str]) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """All texts in UTF-8, where each piece starts and ends in it, and each text's bounds among the pieces."""
    joined = "".join(texts)
    points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    first = np.cumsum([0, *map(len, texts)])
    starts = np.flatnonzero(states(classes(points, first)) >= STARTS) if len(points) else np.zeros(0, np.int64)
    width = 1 + (points >= 0x80).astype(np.uint8) + (points >= 0x800) + (points >= 0x10000)
    place = np.concatenate([[0], width.cumsum(dtype=np.int64)])
    places = np.append(place[starts], place[-1])
    return joined.encode(), places[:-1], places[1:], np.searchsorted(starts, first)


def split_words(texts: list[str]) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """As ``split``, but the pieces are contractions, letters, single numbers and other signs.

    White space only separates. A contraction's apostrophe counts wherever other signs do not precede it.
    """
    joined = "".join(texts)
    points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    first = np.cumsum([0, *map(len, texts)])
    kinds = classes(points, first)
    space = kinds % FIRST >= BLANK
    kinds[space] = INNER + (kinds[space] & FIRST)  # no blank belongs to the piece after it
    start = states(kinds) >= STARTS if len(points) else np.zeros(0, bool)
    start |= kinds % FIRST == NUMBER
    starts = np.flatnonzero(start)
    width = 1 + (points >= 0x80).astype(np.uint8) + (points >= 0x800) + (points >= 0x10000)
    places = np.append(np.concatenate([[0], width.cumsum(dtype=np.int64)])[starts], width.sum(dtype=np.int64))
    worded = np.flatnonzero(~space[starts])
    return joined.encode(), places[worded], places[worded + 1], np.searchsorted(starts[worded], first)


class BytePairs:
    """Encoder and decoder for a table of ranks, given as the text of a ``.tiktoken`` file."""

    def __init__(self, ranks: str) -> None:
        pairs = (line.split() for line in ranks.splitlines() if line)
        known = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self._tokens = {rank: token for token, rank in known.items()}
        single = np.array([known[bytes([byte])] for byte in range(256)], np.int32)
        halves = (
            (left, right, rank, rank)
            for token, rank in known.items()
            for i in range(1, len(token))
            if (left := known.get(token[:i])) is not None and (right := known.get(token[i:])) is not None
        )
        merger = PairMerger(np.array(list(halves), np.int64).reshape(-1, 4))
        self._pieces = PieceEncoder(merger, lambda data, _: single[data])

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        return self._pieces.encode(*split(texts))

    def token(self, rank: int) -> bytes:
        """The bytes of a token."""
        return self._tokens[rank]

    def decode(self, ids: list[int]) -> bytes:
        """The bytes of a text from its ids."""
        return b"".join(map(self._tokens.__getitem__, ids))

    def lengths(self) -> np.ndarray:
        """Bytes of each token by id."""
        sizes = np.zeros(max(self._tokens) + 1, np.int32)
        for rank, token in self._tokens.items():
            sizes[rank] = len(token)
        return sizes


@lru_cache(maxsize=2)
def byte_pairs(ranks: str) -> BytePairs:
    """The worker's encoder for a table of ranks, kept from task to task."""
    return BytePairs(ranks)


def encode(documents: DataFrame, ranks_file: str) -> DataFrame:
    """Ids of every whole text, and the byte where each token starts: doc_id, ids, offsets.

    A null or empty text has no ids. Repeated rows are encoded each for itself, and columns other than
    doc_id and text are ignored.
    """
    hand_over_few(documents)
    ranks = Path(ranks_file).read_text(encoding="ascii")

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_pairs(ranks)
        sizes = encoder.lengths()
        for batch in slices(batches, "text", ENCODED_BYTES):
            encoded = encoder.encode([text or "" for text in batch.column("text").to_pylist()])
            ids = [np.frombuffer(x, "<u4") for x in encoded]
            flat = np.concatenate(ids).astype(np.int32)
            bounds = pa.array(np.cumsum([0, *map(len, ids)]), pa.int32())
            starts = [np.cumsum(sizes[x]) - sizes[x] for x in ids]
            lists = [pa.ListArray.from_arrays(bounds, pa.array(x, pa.int32())) for x in (flat, np.concatenate(starts))]
            yield pa.record_batch([batch.column("doc_id"), *lists], names=["doc_id", "ids", "offsets"])

    columns = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return columns.mapInArrow(encode_batches, "doc_id long, ids array<int>, offsets array<int>")


def decode(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """Add ``text``, the UTF-8 bytes that ``ids`` stand for; null ids give empty bytes.

    The other columns pass through unchanged, except that an earlier ``text`` is replaced.
    """
    ranks = Path(ranks_file).read_text(encoding="ascii")
    rest = encoded.drop("text")

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_pairs(ranks)
        for batch in batches:
            texts = pa.array([encoder.decode(ids.tolist()) if ids is not None else b"" for ids in _lists(batch.column("ids"))], pa.binary())
            yield pa.record_batch([*batch.columns, texts], names=[*batch.schema.names, "text"])

    return rest.mapInArrow(decoded, with_fields(rest.schema, text=BinaryType()))


def _lists(column: pa.ListArray) -> Iterator[np.ndarray | None]:
    """The items of each list, as arrays."""
    values, offsets = column.values.to_numpy(zero_copy_only=False), column.offsets.to_numpy()
    for valid, start, end in zip(column.is_valid().to_pylist(), offsets, offsets[1:], strict=False):
        yield values[start:end] if valid else None
