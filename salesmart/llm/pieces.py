"""Encoding pieces of text, each distinct piece once."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from salesmart.llm.merging import PairMerger
from salesmart.llm.texts import byte_codes, prefix_hashes, span_hashes

REMEMBERED = 250_000
LONGEST_REMEMBERED = 64


class PieceEncoder:
    """Merges pieces and keeps their ids while they stay in use, for ``2 * REMEMBERED`` pieces at most.

    ``symbols`` gives the first symbols of pieces laid end to end, from their bytes and bounds.
    """

    def __init__(self, merger: PairMerger, symbols: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> None:
        self._merger, self._symbols = merger, symbols
        self._recent: dict[bytes, bytes] = {}
        self._older: dict[bytes, bytes] = {}

    def encode(self, data: bytes, starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray) -> list[bytes]:
        """Ids of each text, whose pieces lie between two ``bounds``, as little-endian unsigned 32-bit integers."""
        sums = prefix_hashes(byte_codes(np.frombuffer(data, np.uint8)))
        _, first, which = np.unique(span_hashes(sums, starts, ends), return_index=True, return_inverse=True)
        pieces = [data[start:end] for start, end in zip(starts[first].tolist(), ends[first].tolist(), strict=True)]
        ids = self._ids(pieces)
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        at, size = (sizes.cumsum() - sizes)[which], sizes[which]
        place = np.concatenate([[0], size.cumsum()])
        flat = np.frombuffer(b"".join(ids), "<u4")[np.arange(place[-1]) + np.repeat(at - place[:-1], size)].tobytes()
        cuts = (4 * place[bounds]).tolist()
        return [flat[start:end] for start, end in zip(cuts, cuts[1:], strict=False)]

    def _ids(self, pieces: list[bytes]) -> list[bytes]:
        if len(self._recent) > REMEMBERED:
            self._recent, self._older = {}, self._recent
        ids = [self._recent.get(piece) or self._older.get(piece) for piece in pieces]
        new = [i for i, known in enumerate(ids) if known is None]
        for i, merged in zip(new, self._merged([pieces[i] for i in new]), strict=True):
            ids[i] = merged
        self._recent.update((piece, x) for piece, x in zip(pieces, ids, strict=True) if len(piece) <= LONGEST_REMEMBERED)
        return ids

    def _merged(self, pieces: list[bytes]) -> list[bytes]:
        bounds = np.cumsum([0, *map(len, pieces)])
        symbols = self._symbols(np.frombuffer(b"".join(pieces), np.uint8), bounds)
        ids, bounds = self._merger.merge(symbols, bounds)
        data, cuts = ids.astype("<u4").tobytes(), (4 * bounds).tolist()
        return [data[start:end] for start, end in zip(cuts, cuts[1:], strict=False)]
