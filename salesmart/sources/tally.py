"""Counts of a table's rows taken while they are written."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


class Tally:
    """How many rows a write stores, and how many of them meet each named condition.

    The write itself counts, so that nobody has to read the table again. ``watch`` has to come after any shuffle:
    a range shuffle first reads its input for a sample, and would count it twice.
    """

    def __init__(self, conditions: dict[str, Column] | None = None):
        self._seen = Observation()
        self._counts = [F.count(F.lit(1)).alias("rows")]
        self._counts += [F.count_if(condition).alias(name) for name, condition in (conditions or {}).items()]

    def watch(self, rows: DataFrame) -> DataFrame:
        """The same rows, counted when they are written."""
        return rows.observe(self._seen, *self._counts)

    def counts(self) -> dict[str, int]:
        """``rows`` and the rows per condition. Waits for the write."""
        return self._seen.get
