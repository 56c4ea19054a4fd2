"""Byte-pair merging of many pieces of text at once."""

from __future__ import annotations

import heapq

import numpy as np

NEVER = np.iinfo(np.int32).max
LONG_PIECE = 64
"""Symbols from which a piece is merged on its own, since pieces merged together take as many
rounds as the one that takes the most."""


class PairMerger:
    """Merges neighbouring symbols in order of rank until no known pair is left.

    ``pairs`` has a row for each pair: left symbol, right symbol, rank, merged symbol. A symbol's own
    pairs rank after the pair that made it, as in any trained table.
    """

    def __init__(self, pairs: np.ndarray) -> None:
        keys = pairs[:, 0].astype(np.int64) << 32 | pairs[:, 1]
        order = np.argsort(keys)
        self._keys = np.append(keys[order], -1)
        self._ranks = np.append(pairs[order, 2], NEVER).astype(np.int32)
        self._merged = np.zeros(int(pairs[:, 2].max(initial=0)) + 1, np.int32)
        self._merged[pairs[:, 2]] = pairs[:, 3]

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        at = np.searchsorted(self._keys[:-1], keys)
        return np.where(self._keys[at] == keys, self._ranks[at], NEVER)

    def merge(self, symbols: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the symbols of each piece; ``bounds`` are the n + 1 bounds of n pieces, none empty."""
        sizes = np.diff(bounds)
        out = [None] * len(sizes)
        for i in np.flatnonzero(sizes > LONG_PIECE):
            out[i] = self._merge_long(symbols[bounds[i] : bounds[i + 1]])
        piece = np.repeat(np.arange(len(sizes)), np.where(sizes > LONG_PIECE, 0, sizes))
        left = symbols[np.repeat(sizes <= LONG_PIECE, sizes)].astype(np.int32)
        done_piece, done = [], []
        rank = np.full(len(left), NEVER, np.int32)
        same = np.flatnonzero(piece[:-1] == piece[1:])
        rank[same] = self._rank(left[same], left[same + 1])
        while len(left):
            starts = np.flatnonzero(np.diff(piece, prepend=-1))
            least = np.repeat(np.minimum.reduceat(rank, starts), np.diff(starts, append=len(left)))
            over = least == NEVER
            if over.any():
                done_piece.append(piece[over])
                done.append(left[over])
                piece, left, rank, least = (x[~over] for x in (piece, left, rank, least))
                if not len(left):
                    break
            hit = np.flatnonzero(rank == least)
            if (np.diff(hit) == 1).any():  # a run of equal symbols pairs up from the left
                run = np.flatnonzero(np.diff(hit, prepend=-2) != 1)
                hit = hit[(np.arange(len(hit)) - np.repeat(run, np.diff(run, append=len(hit)))) % 2 == 0]
            left[hit] = self._merged[rank[hit]]
            keep = np.ones(len(left), bool)
            keep[hit + 1] = False
            piece, left, rank = piece[keep], left[keep], rank[keep]
            hit -= np.arange(len(hit))
            touched = np.zeros(len(left) + 1, bool)
            touched[hit] = touched[hit - 1] = True
            changed = np.flatnonzero(touched[:-1])
            follows = changed[changed + 1 < len(left)]
            follows = follows[piece[follows] == piece[follows + 1]]
            rank[changed] = NEVER
            rank[follows] = self._rank(left[follows], left[follows + 1])
        for i, symbols_of in enumerate(out):
            if symbols_of is not None:
                done_piece.append(np.full(len(symbols_of), i))
                done.append(symbols_of)
        if not done:
            return np.zeros(0, np.int32), np.zeros(len(sizes) + 1, np.int64)
        pieces = np.concatenate(done_piece)
        merged = np.concatenate(done)[np.argsort(pieces, kind="stable")]
        return merged, np.concatenate([[0], np.bincount(pieces, minlength=len(sizes)).cumsum()])

    def _merge_long(self, symbols: np.ndarray) -> np.ndarray:
        """One long piece, with a queue of its pairs by rank."""
        symbols, n = symbols.tolist(), len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        ranks = self._rank(np.array(symbols[:-1]), np.array(symbols[1:])).tolist()
        known = {}
        queue = [(rank, i, symbols[i], symbols[i + 1]) for i, rank in enumerate(ranks) if rank != NEVER]
        heapq.heapify(queue)

        def push(i: int, j: int) -> None:
            pair = symbols[i], symbols[j]
            if pair not in known:
                known[pair] = int(self._rank(np.array(pair[:1]), np.array(pair[1:]))[0])
            if known[pair] != NEVER:
                heapq.heappush(queue, (known[pair], i, *pair))

        while queue:
            rank, i, a, b = heapq.heappop(queue)
            j = after[i]
            if symbols[i] != a or j >= n or symbols[j] != b:
                continue  # one of the two has merged with another since
            symbols[i], symbols[j] = int(self._merged[rank]), -1
            after[i] = after[j]
            if after[i] < n:
                before[after[i]] = i
                push(i, after[i])
            if before[i] >= 0:
                push(before[i], i)
        return np.array([s for s in symbols if s >= 0], np.int32)
