"""Connected components of links between rows, by repeated joins."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.sources.storage import shared_dir


def components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach: id, component.

    ``links`` has two long columns, ``a`` and ``b``, in any order and with any repeats; links with a null or
    to the row itself are ignored, and ids without links are not returned. Each round points every
    id and its neighbours at the smallest of them, which at least halves the remaining paths. Minimums
    are combined before the shuffle, so an id with very many links is no burden to one task.
    """
    shared_dir(links.sparkSession)
    links = links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
    links = links.where("high > low").distinct().checkpoint()
    state = None
    while True:
        # Larger neighbours move to the smallest one around, then smaller ones do.
        around = links.union(links.select("low", "high")).toDF("id", "other")
        least = around.groupBy("id").agg(F.min("other").alias("least"))
        least = least.select("id", F.least("id", "least").alias("least"))
        moved = around.where("other > id").join(least, "id").select(F.col("other").alias("high"), F.col("least").alias("low"))
        moved = moved.distinct()
        least = moved.groupBy("high").agg(F.min("low").alias("least"))
        passed = moved.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        links = passed.union(least.toDF("high", "low")).distinct().checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(20,0)"))).first()
        if now == state:
            break
        state = now
    found = links.toDF("id", "component")
    return found.union(found.select(F.col("component").alias("id"), "component").distinct())


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same items as the links ``a``-``b`` between places of an array, one an item at most.

    Each item in the result points at the smallest place that it can reach.
    """
    places, which = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = which[: len(a)], which[len(a) :]
    root = np.arange(len(places))
    while True:
        before = root.copy()
        np.minimum.at(root, root[a], before[b])
        np.minimum.at(root, root[b], root[a])
        root = root[root]
        if (root[a] == root[b]).all() and (root == root[root]).all():
            break
    moved = np.flatnonzero(root != np.arange(len(root)))
    return places[moved], places[root[moved]]


LINKS = "a long, b long, n long"


def link_table(ids: np.ndarray, copies: np.ndarray, left: np.ndarray, right: np.ndarray) -> pa.Table:
    """Links between places of ``ids`` in brief: how many rows each id is linked to, and links that join the same ids.

    Counts are rows of (id, null, count), links rows of (id, smaller id, 0). There are two rows an id at most, however
    many links there are. ``copies`` tells how many rows each id stands for.
    """
    return brief_table(ids, linked_rows(copies, left, right), left, right)


def linked_rows(copies: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many rows each place is linked to, where a place stands for ``copies`` rows."""
    return np.bincount(left, copies[right], len(copies)) + np.bincount(right, copies[left], len(copies))


def brief_table(ids: np.ndarray, counts: np.ndarray, left: np.ndarray, right: np.ndarray) -> pa.Table:
    """The rows of ``link_table`` from ready counts and any links that join the same places."""
    linked, order = np.flatnonzero(counts), np.argsort(ids)
    place = np.empty_like(order)
    place[order] = np.arange(len(ids))
    high, low = forest(place[left], place[right])
    return pa.table(
        {
            "a": np.concatenate([ids[linked], ids[order[high]]]),
            "b": pa.array([*[None] * len(linked), *ids[order[low]].tolist()], pa.int64()),
            "n": np.concatenate([counts[linked].astype(np.int64), np.zeros(len(high), np.int64)]),
        }
    )


def with_groups(classes: DataFrame, links: DataFrame) -> DataFrame:
    """Add n_links and component_id to classes of equal rows, which have ``id`` (the smallest) and ``copies``."""
    groups = components(links.where("b is not null").select("a", "b"))
    counts = links.where("b is null").groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n"))
    return classes.join(counts, "id", "left").join(groups, "id", "left").select(
        *classes.columns,
        (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
    )
