"""Telling the language of a text: first its family, then the language within it.

Texts become vectors of how often each run of three bytes occurs, hashed to a fixed number of places. Languages whose mean
vectors lie close form a family. Linear support vector machines tell one family from the rest, and one
language from one other within a family; the language that wins most of those is the answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from salesmart.llm.texts import hand_over_few, slices, text_bytes, with_fields

PLACES = 4096
TEXTS_AT_ONCE = 512
SAMPLED_TEXTS = 500
"""Labelled texts of each language that are learned from, at most."""
STEPS = 400
PENALTY = 1e-4
UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")


def features(column: pa.Array) -> np.ndarray:
    """A row of length one for each text: square roots of how often its runs of three bytes occur, in lower case."""
    data, bounds = text_bytes(pc.utf8_lower(column.cast(pa.large_string())))
    sizes = np.diff(bounds)
    runs = np.maximum(sizes - 2, 0)
    text = np.repeat(np.arange(len(sizes)), runs)
    at = np.arange(len(text)) + np.repeat(bounds[:-1] - runs.cumsum() + runs, runs)
    wide = data.astype(np.uint32)
    value = wide[at] << np.uint32(16) | wide[at + 1] << np.uint32(8) | wide[at + 2]
    place = value * np.uint32(0x9E3779B1) >> np.uint32(32 - PLACES.bit_length() + 1)
    counts = np.bincount(text * PLACES + place, minlength=len(sizes) * PLACES).reshape(-1, PLACES)
    rows = np.sqrt(counts, dtype=np.float32)
    return rows / np.maximum(np.sqrt(runs, dtype=np.float32), 1)[:, None]


def separator(rows: np.ndarray, positive: np.ndarray) -> np.ndarray:
    """Weights and offset of a linear support vector machine with squared hinge loss, by accelerated descent."""
    rows = np.append(rows, np.ones((len(rows), 1), np.float32), 1)
    sign = np.where(positive, 1.0, -1.0).astype(np.float32)
    share = np.where(positive, 0.5 / max(positive.sum(), 1), 0.5 / max((~positive).sum(), 1)).astype(np.float32)
    weights = before = np.zeros(rows.shape[1], np.float32)
    for step in range(STEPS):
        ahead = weights + step / (step + 3) * (weights - before)
        slack = np.maximum(0, 1 - sign * (rows @ ahead))
        before, weights = weights, ahead - 0.25 * (PENALTY * ahead - 2 * rows.T @ (share * sign * slack))
    return weights


def families(means: np.ndarray) -> list[list[int]]:
    """Join the closest groups of languages until there are about as many families as languages in each."""
    groups = [[i] for i in range(len(means))]
    near = means @ means.T
    while len(groups) > max(1, round(len(means) ** 0.5)):
        a, b = max(combinations(range(len(groups)), 2), key=lambda ab: near[np.ix_(groups[ab[0]], groups[ab[1]])].mean())
        groups[a] += groups.pop(b)
    return groups


@dataclass
class LanguageTeller:
    """Languages by family, and the machines that tell them apart."""

    names: list[str]
    groups: list[list[int]]
    between: np.ndarray
    within: dict[tuple[int, int], np.ndarray]

    def tell(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each row's language, and how sure the weakest step towards it is, from 0 to 1."""
        rows = np.append(rows, np.ones((len(rows), 1), np.float32), 1)
        margins = rows @ self.between.T
        family = margins.argmax(1)
        sure = margins.max(1) if len(self.groups) > 1 else np.full(len(rows), 3.0)
        answer = np.zeros(len(rows), np.int64)
        for number, group in enumerate(self.groups):
            own = np.flatnonzero(family == number)
            wins, least = np.zeros((2, len(own), len(self.names)))
            least += 3.0
            for a, b in combinations(group, 2):
                margin = rows[own] @ self.within[a, b]
                for language, for_it in ((a, margin), (b, -margin)):
                    wins[:, language] += (for_it > 0) + np.tanh(for_it) / 100  # margins settle ties
                    least[:, language] = np.minimum(least[:, language], for_it)
            group = np.array(group)
            answer[own] = group[wins[:, group].argmax(1)]
            sure[own] = np.minimum(sure[own], least[np.arange(len(own)), answer[own]])
        return answer, 1 / (1 + np.exp(-2 * sure.astype(np.float64)))


def learn(labelled: DataFrame, per_language: int = SAMPLED_TEXTS) -> LanguageTeller:
    """Learn from the columns text and lang, and from ``per_language`` texts of each language at most.

    Which texts these are depends on doc_id alone. Rows with a null text or lang are left out.
    """
    hand_over_few(labelled)
    labelled = labelled.select("doc_id", F.col("text").cast("string"), F.col("lang").cast("string")).where("lang is not null")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = labelled.where("text is not null").select("doc_id", "lang", F.row_number().over(order).alias("n"))
    chosen = F.broadcast(chosen.where(F.col("n") <= per_language).select("doc_id", "lang"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(start, TEXTS_AT_ONCE)
                rows = [row.tobytes() for row in features(part.column("text")).astype(np.float16)]
                yield pa.record_batch([part.column("lang"), pa.array(rows, pa.binary())], names=["lang", "row"])

    sample = labelled.join(chosen, ["doc_id", "lang"]).mapInArrow(read, "lang string, row binary").toArrow()
    languages = np.array(sample["lang"].to_pylist(), object)
    rows = np.frombuffer(b"".join(sample["row"].to_pylist()), np.float16).reshape(-1, PLACES).astype(np.float32)
    names = sorted(set(languages))
    which = np.array([names.index(name) for name in languages], np.int64)
    groups = families(np.array([rows[which == i].mean(0) for i in range(len(names))])) if names else []
    pairs = [pair for group in groups for pair in combinations(group, 2)]
    return LanguageTeller(
        names,
        groups,
        np.array([separator(rows, np.isin(which, group)) for group in groups]),
        {(a, b): separator(rows[(which == a) | (which == b)], which[(which == a) | (which == b)] == a) for a, b in pairs},
    )


def _lettered(part: pa.RecordBatch) -> np.ndarray:
    """Which texts have a letter."""
    return np.array([bool(text and LETTER.search(text)) for text in part.column("text").to_pylist()], bool)


def _told(batches: Iterator[pa.RecordBatch], teller: LanguageTeller) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Parts of the batches, the number of each text's language, or -1, and how sure it is."""
    for batch in slices(batches, "text"):
        for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
            part = batch.slice(start, TEXTS_AT_ONCE)
            known = _lettered(part) & bool(teller.names)
            if known.any():
                languages, sure = teller.tell(features(part.column("text")))
                yield part, np.where(known, languages, -1), np.where(known, sure, 0)
            else:
                yield part, np.full(len(known), -1), np.zeros(len(known))


def tell_languages(documents: DataFrame, teller: LanguageTeller) -> DataFrame:
    """The language of every whole text, from the text alone: all columns, with lang_pred and score.

    Texts that are null or have no letter are ``und`` with a score of 0, as all are if nothing was learned. Earlier columns named
    lang_pred and score are replaced.
    """
    hand_over_few(documents)
    rows = documents.drop("lang_pred", "score")
    names = np.array([*teller.names, UNKNOWN], object)

    def tell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, languages, sure in _told(batches, teller):
            columns = [*part.columns, pa.array(names[languages], pa.string()), pa.array(sure)]
            yield pa.record_batch(columns, names=[*part.schema.names, "lang_pred", "score"])

    return rows.mapInArrow(tell, with_fields(rows.schema, lang_pred=StringType(), score=DoubleType()))


def in_known_languages(documents: DataFrame, teller: LanguageTeller) -> DataFrame:
    """The documents whose text has a language, with all their columns; null texts and those without a letter go.

    A null ``lang`` becomes the language told. If nothing was learned, every text with a letter stays as it is.
    """
    hand_over_few(documents)
    names = np.array([*teller.names, None], object)

    def known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, languages, _ in _told(batches, teller):
            columns = dict(zip(part.schema.names, part.columns, strict=True))
            if "lang" in columns:
                columns["lang"] = pc.coalesce(columns["lang"], pa.array(names[languages], columns["lang"].type))
            yield pa.RecordBatch.from_pydict(columns).filter(pa.array(languages >= 0 if teller.names else _lettered(part)))

    return documents.mapInArrow(known, documents.schema)
