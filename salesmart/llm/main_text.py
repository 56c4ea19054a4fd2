"""The main text of web pages, without menus, adverts, comments and the like, by a graphical model of the page's tree.

Each node of the tree is main text or not. What speaks for it is what the element is called and how its text reads; how
well a node goes with its parent is a further weight. Messages are summed from the leaves up to
the root and from there down again, which gives each block's exact chance to be main text, given the whole
page. The weights are learned from labelled pages by making their labels as likely as possible.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType

from salesmart.llm.labelled_pages import labelled_pages
from salesmart.llm.page_trees import PLACES, Tree, read_page
from salesmart.llm.texts import hand_over_few, slices, with_fields

STEPS, RATE, PENALTY = 150, 0.15, 2e-4
LABELLED_PAGES = 600
SHAPES = 2 * (16 + 5 + 4)
"""Places for how many words a node has, what share of them are links and what share of its blocks are sentences."""


@dataclass
class Forest:
    """The nodes of several pages by depth. ``levels`` are the bounds of each depth among them."""

    parents: np.ndarray
    leaves: np.ndarray
    levels: np.ndarray
    order: np.ndarray
    cues: np.ndarray
    starts: np.ndarray
    """Numbers of what speaks for or against each node, end to end, and where each node's begin."""


def forest(trees: Sequence[Tree]) -> Forest:
    """Bring trees together, with all that the model knows of a node."""
    sizes = np.array([len(tree.parents) for tree in trees])
    first = np.repeat(sizes.cumsum() - sizes, sizes)
    parents = np.concatenate([tree.parents for tree in trees])
    parents = np.where(parents < 0, -1, parents + first)
    depth = np.zeros(len(parents), np.int32)
    for node, parent in enumerate(parents.tolist()):  # parents come first
        if parent >= 0:
            depth[node] = depth[parent] + 1
    order = np.argsort(depth, kind="stable")
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    parents = np.where(parents[order] < 0, -1, place[parents[order]])
    levels = np.append(0, np.bincount(depth).cumsum())
    columns = [[x for tree in trees for x in getattr(tree, name)] for name in ("words", "linked", "sentences")]
    words, linked, sentences = (np.array(x, float)[order] for x in columns)
    blocks = (words > 0).astype(float)
    leaves = blocks > 0
    for start, end in zip(levels[-2:0:-1], levels[:1:-1], strict=True):
        for sums in (words, linked, sentences, blocks):
            np.add.at(sums, parents[start:end], sums[start:end])
    shapes = np.stack([
        np.minimum(np.log2(words + 1), 15).astype(int),
        16 + np.ceil(4 * linked / np.maximum(words, 1)).astype(int),
        21 + np.ceil(3 * sentences / np.maximum(blocks, 1)).astype(int),
    ], 1) + PLACES + SHAPES // 2 * leaves[:, None]
    named = [found for tree in trees for found in tree.cues]
    named = [named[node] for node in order.tolist()]
    counts = np.array([len(found) + 3 for found in named])
    ends = counts.cumsum()
    cues = np.zeros(ends[-1], np.int64)
    shaped = (ends[:, None] - [3, 2, 1]).ravel()
    cues[shaped] = shapes.ravel()
    free = np.ones(len(cues), bool)
    free[shaped] = False
    cues[free] = [x for found in named for x in found]
    return Forest(parents, leaves, levels, order, cues, ends - counts)


@dataclass
class MainTextModel:
    """``names`` weigh what speaks for a node; ``bonds`` weigh labels of parent and child, for elements and for texts."""

    names: np.ndarray
    bonds: np.ndarray

    def chances(self, pages: Forest) -> tuple[np.ndarray, np.ndarray]:
        """Each node's chance to be main text, and that of each pair of labels of its parent and itself."""
        own = np.zeros((len(pages.parents), 2))
        own[:, 1] = np.add.reduceat(self.names[pages.cues], pages.starts)
        bond = self.bonds[pages.leaves.astype(int)]
        up, down = np.zeros_like(own), np.zeros_like(own)
        spans = list(zip(pages.levels[1:-1], pages.levels[2:], strict=True))
        for start, end in reversed(spans):  # what the children say has been added to ``own`` by then
            both = own[start:end, None, :] + bond[start:end]
            up[start:end] = np.logaddexp(both[..., 0], both[..., 1])
            np.add.at(own, pages.parents[start:end], up[start:end])
        pairs = np.zeros((len(own), 2, 2))
        for start, end in spans:
            parent = pages.parents[start:end]
            rest = own[parent] + down[parent] - up[start:end]
            both = rest[..., None] + bond[start:end]
            down[start:end] = np.logaddexp(both[:, 0], both[:, 1])
            pairs[start:end] = both + own[start:end, None, :]
        total = own + down
        pairs -= pairs.max((1, 2), keepdims=True)
        pairs = np.exp(pairs)
        pairs /= pairs.sum((1, 2), keepdims=True)
        return 1 / (1 + np.exp(np.clip(total[:, 0] - total[:, 1], -500, 500))), pairs


def learn(pages: Sequence[str]) -> MainTextModel:
    """Learn from pages whose elements are marked as main text or not, by the attribute ``data-main``."""
    trees = [read_page(page) for page in pages]
    known = forest(trees)
    labels = np.array([x for tree in trees for x in tree.labels])[known.order]
    counts = np.diff(known.starts, append=len(known.cues))
    below = np.flatnonzero(known.parents >= 0)
    kind = known.leaves[below].astype(int)
    seen = np.zeros((2, 2, 2))
    np.add.at(seen, (kind, labels[known.parents[below]].astype(int), labels[below].astype(int)), 1)
    model = MainTextModel(np.zeros(PLACES + SHAPES), np.zeros((2, 2, 2)))
    weights = np.zeros(PLACES + SHAPES + 8)
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, STEPS + 1):
        chance, pairs = model.chances(known)
        names = np.bincount(known.cues, np.repeat(labels - chance, counts), PLACES + SHAPES)
        bonds = seen - np.stack([pairs[below][kind == k].sum(0) for k in (0, 1)])
        slope = np.append(names, bonds.ravel()) / len(pages) - PENALTY * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights += RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
        model = MainTextModel(weights[:-8], weights[-8:].reshape(2, 2, 2))
    return model


@lru_cache(1)
def common_layouts() -> MainTextModel:
    """A model of how pages are commonly laid out, learned from made-up ones."""
    return learn(labelled_pages(LABELLED_PAGES))


def main_texts(pages: Sequence[str | None], model: MainTextModel) -> list[str]:
    """The main text of each page: its blocks in page order, one a line."""
    trees = [read_page(page or "") for page in pages]
    if not trees:
        return []
    known = forest(trees)
    chance = np.empty(len(known.order))
    chance[known.order] = model.chances(known)[0]
    texts, first = [], 0
    for tree in trees:
        kept = chance[first : first + len(tree.texts)] > 0.5
        texts.append("\n".join(text for text, keep in zip(tree.texts, kept.tolist(), strict=True) if text and keep))
        first += len(tree.texts)
    return texts


def extract_main_text(pages: DataFrame, model: MainTextModel | None = None) -> DataFrame:
    """Add ``text``, the main text of the whole page in ``html``; all other columns and rows stay as they are.

    References are decoded, white space within a block becomes one blank, and blocks are joined by line feeds. A null or empty
    page, or one without main text, has an empty text. Each row is worked out on its own. An earlier column named text is replaced.
    """
    hand_over_few(pages)
    rows = pages.drop("text").withColumn("html", pages["html"].cast("string"))
    model = model or common_layouts()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            texts = main_texts(batch.column("html").to_pylist(), model)
            yield pa.record_batch([*batch.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, "text"])

    return rows.mapInArrow(extract, with_fields(rows.schema, text=StringType()))
