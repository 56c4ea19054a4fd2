"""Token ids of whole texts by a stored byte-pair tokenizer, without encoding the same piece twice.

Reads the JSON files of the ``tokenizers`` library and gives the library's ids. Two kinds of byte-pair tokenizer are
merged here, many new pieces at once: plain byte-level ones, and lower-casing ones that mark the ends
of words. Any other kind is handed to the library itself, which is several times slower.
"""

from __future__ import annotations

import json
import os
import unicodedata
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from salesmart.llm.byte_pairs import split, split_words
from salesmart.llm.merging import PairMerger
from salesmart.llm.pieces import PieceEncoder


def _byte_signs() -> list[str]:
    """The printable sign that stands for each byte in a byte-level vocabulary."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(byte if byte in printable else next(others)) for byte in range(256)]


class TextTokenizer:
    """Encodes texts with a tokenizer given as its JSON text; special tokens in a text are ordinary text."""

    def __init__(self, definition: str) -> None:
        parts = json.loads(definition)
        model, before, normal = parts["model"], parts["pre_tokenizer"] or {}, parts["normalizer"] or {}
        steps = [step["type"] for step in normal.get("normalizers", [])]
        self._end = model.get("end_of_word_suffix") or ""
        plain = before.get("type") == "ByteLevel" and before["use_regex"] and not before["add_prefix_space"]
        worded = self._end and steps == ["NFC", "Replace", "Lowercase"] and before.get("type") == "Sequence"
        self._library = None
        if model["type"] != "BPE" or model.get("ignore_merges") or not (worded or plain and not normal and not self._end):
            os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task on each core
            self._library = Tokenizer.from_str(definition)
            self._library.encode_special_tokens = True
            return
        ids, signs = model["vocab"], _byte_signs()
        inner = np.array([ids[sign] for sign in signs], np.int32)
        last = np.array([ids[sign + self._end] for sign in signs], np.int32)
        merges = (pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"])
        pairs = [(ids[a], ids[b], rank, ids[a + b]) for rank, (a, b) in enumerate(merges)]

        def symbols(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
            first = inner[data]
            first[bounds[1:] - 1] = last[data[bounds[1:] - 1]]
            return first

        self._pieces = PieceEncoder(PairMerger(np.array(pairs, np.int64).reshape(-1, 4)), symbols)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers; none for null."""
        texts = [text or "" for text in texts]
        if self._library:
            encoded = self._library.encode_batch_fast(texts, add_special_tokens=False)
            return [np.array(x.ids, "<u4").tobytes() for x in encoded]
        if self._end:
            # Letters are lower-cased one by one, so a sigma that ends a word is like any other.
            texts = [unicodedata.normalize("NFC", text).replace("Σ", "σ").lower() for text in texts]
            return self._pieces.encode(*split_words(texts))
        return self._pieces.encode(*split(texts))


@lru_cache(maxsize=2)
def tokenizer(definition: str) -> TextTokenizer:
    """The worker's tokenizer for a definition, kept from task to task."""
    return TextTokenizer(definition)
