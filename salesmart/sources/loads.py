"""Loading the raw tables: full replace, upserts by key, cursor-based incremental load, change history.

A full load replaces each raw table. Changes go to a ``LayeredTable`` of
sales lines instead, stored in slices of neighbouring row_ids: an upsert
reads only the slices of its own keys and writes one small piece, with each
changed line as it was and as it is. Tables derived from the lines are kept
current from these pieces alone. The newest ``source_batch`` wins whatever
order batches arrive in, and every upsert is tagged so that a replayed batch
changes nothing.
"""

from __future__ import annotations

import datetime
import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, StructField, StructType

from salesmart.functions.calendar import month_start
from salesmart.operators.staging import distinct_sales, split_repeated
from salesmart.sources.layers import FOLD_AFTER, LayeredTable, LayeredTotals
from salesmart.sources.schemas import ECOM_SALES, SALES_COLUMNS, SOURCE_SCHEMAS
from salesmart.sources.store import TableStore
from salesmart.sources.tally import Tally

RAW_SALES = StructType(
    list(ECOM_SALES.fields)
    + [StructField("source_batch", IntegerType()), StructField("order_month", DateType())]
)
"""Stored form of the raw sales table: the eleven columns plus version and partition columns."""

INITIAL_CURSOR = "2018-01-01"
"""Cursor of the first incremental run, when the target holds no dated line."""


def raw_sales_store(spark: SparkSession, root: str) -> TableStore:
    return TableStore(spark, root, RAW_SALES, "order_month")


def as_raw_sales(df: DataFrame, source_batch: Column | int) -> DataFrame:
    """Sales rows in stored form, tagged with the batch that produced them."""
    batch = F.lit(source_batch) if isinstance(source_batch, int) else source_batch
    return df.select(
        *SALES_COLUMNS,
        batch.cast("int").alias("source_batch"),
        month_start("order_date").alias("order_month"),
    )


def sales_columns(raw: DataFrame) -> DataFrame:
    """The eleven sales columns of a stored raw sales table."""
    return raw.select(SALES_COLUMNS)


# Full load ----------------------------------------------------------------------


def full_load(
    spark: SparkSession, sources: dict[str, DataFrame], target: str, tallies: dict[str, Tally] | None = None
) -> DataFrame:
    """Replace each raw table under ``target`` with its source; returns (table, rows written).

    Exact repeated sales rows (a replayed extraction) are written once.
    Values are copied unchanged. A rerun on the same source writes identical
    tables; each replace is atomic, so readers see the old or the new copy.
    Rows are counted as they are written, by ``tallies`` if given.
    """
    tallies = tallies or {name: Tally() for name in SOURCE_SCHEMAS}
    for name in SOURCE_SCHEMAS:
        if name == "ecom_sales":
            store = raw_sales_store(spark, f"{target}/{name}")
            store.replace(as_raw_sales(distinct_sales(sources[name]), 0), tally=tallies[name])
        else:
            store = TableStore(spark, f"{target}/{name}", SOURCE_SCHEMAS[name])
            store.replace(sources[name].select(SOURCE_SCHEMAS[name].fieldNames()), tally=tallies[name])
    written = [(name, tallies[name].counts()["rows"]) for name in SOURCE_SCHEMAS]
    return spark.createDataFrame(written, "table string, rows long")


def read_raw(spark: SparkSession, target: str) -> dict[str, DataFrame]:
    """The raw tables written by ``full_load``, in their source form."""
    out = {}
    for name, schema in SOURCE_SCHEMAS.items():
        if name == "ecom_sales":
            out[name] = sales_columns(raw_sales_store(spark, f"{target}/{name}").read())
        else:
            out[name] = TableStore(spark, f"{target}/{name}", schema).read()
    return out


# Upsert -------------------------------------------------------------------------

LINES_PER_SLICE, SLICES = 10_000_000, 4096
"""Neighbouring row_ids that lie in one slice, and after how many slices their numbers start again."""

LINES = StructType([*ECOM_SALES.fields, StructField("source_batch", IntegerType()), StructField("slice", IntegerType())])
"""Stored form of sales lines that take changes."""

BEFORE = StructType([*ECOM_SALES.fields, StructField("source_batch", IntegerType())])


def sales_lines(spark: SparkSession, root: str, fold_after: int = FOLD_AFTER) -> LayeredTable:
    """The table of sales lines at ``root``. Its pieces tell what each changed line was ``before``, null for a new one."""
    return LayeredTable(spark, root, LINES, ["row_id"], "slice", StructType().add("before", BEFORE), fold_after)


def stored_lines(df: DataFrame, source_batch: Column | int) -> DataFrame:
    """One stored row per row_id: the one of the highest batch (ties are copies; chosen deterministically)."""
    batch = F.lit(source_batch) if isinstance(source_batch, int) else source_batch
    values = [name for name in SALES_COLUMNS if name != "row_id"]
    newest = df.groupBy("row_id").agg(F.max(F.struct(batch.cast("int").alias("source_batch"), *values)).alias("row"))
    return as_stored(newest.select("row_id", "row.*"))


def as_stored(lines: DataFrame) -> DataFrame:
    """Lines that each occur once, with their slice."""
    part = F.pmod(F.floor(F.col("row_id") / LINES_PER_SLICE), F.lit(SLICES)).cast("int").alias("slice")
    return lines.select("*", part).select(LINES.names)


def upsert(lines: LayeredTable, arrived: DataFrame, tag: str, note: str | None = None) -> DataFrame:
    """Upsert stored-form rows on row_id and return the piece that holds what changed.

    The newest source_batch wins and nothing is deleted. Only the slices that
    hold keys of ``arrived`` are read. A tag that was committed before changes
    nothing and returns the same piece again.
    """
    if not lines.committed(tag):
        arrived = arrived.persist()
        before = lines.rows_of(arrived.select("row_id", "slice")).select(
            F.col("row_id").alias("old_id"), F.struct(BEFORE.names).alias("before")
        )
        changed = arrived.join(before, F.col("row_id") == F.col("old_id"), "left")
        newer = F.col("before").isNull() | (F.col("source_batch") >= F.col("before.source_batch"))
        lines.add(changed.where(newer), tag, note)
        arrived.unpersist()
    return lines.changes(tag)


def signed_lines(changes: DataFrame) -> DataFrame:
    """Every changed line as it was, with sign -1, and as it is, with sign 1."""
    old = changes.where(F.col("before").isNotNull()).select(F.lit(-1).alias("sign"), "before.*")
    return old.unionByName(changes.select(F.lit(1).alias("sign"), *BEFORE.names))


def stored_snapshot(df: DataFrame) -> DataFrame:
    """A whole sales table in stored form, as batch 0. Only lines with a repeated row_id are shuffled to find one of each."""
    single, repeated = split_repeated(df.select(SALES_COLUMNS), "row_id")
    return as_stored(single.withColumn("source_batch", F.lit(0))).unionByName(stored_lines(repeated, 0))


# Incremental load ------------------------------------------------------------------


def extract_since(df: DataFrame, cursor_col: str, cursor: str) -> DataFrame:
    """Rows whose cursor column is on or after ``cursor`` (a date literal, pushed into the scan)."""
    return df.where(F.col(cursor_col) >= F.to_date(F.lit(cursor)))


def lines_by_day(spark: SparkSession, root: str) -> LayeredTotals:
    """How many stored lines each order_date has: a row a day, however many lines there are."""
    return LayeredTotals(spark, root, StructType().add("order_date", DateType()).add("lines", LongType()), ["order_date"])


def cursor_of(days: LayeredTotals, extracted_on: datetime.date) -> str:
    """Latest order_date in the target not later than the extraction date, else the initial cursor.

    A mistyped future date can never push the cursor past real data.
    """
    latest = days.read().where(F.col("order_date") <= F.lit(extracted_on)).agg(F.max("order_date")).first()[0]
    return latest.isoformat() if latest else INITIAL_CURSOR


RUN_NOTE = "struct<extracted_on:date,cursor_date:date>"
"""Note each incremental run commits with: its extraction date and the cursor it used."""


def incremental_load(
    spark: SparkSession,
    runs: list[tuple[int, datetime.date, DataFrame]],
    target: str,
) -> LayeredTable:
    """Apply cursor-based runs in order: take rows on or after the cursor, upsert them on row_id.

    ``runs`` holds (run number, extraction date, rows); the first run starts
    the table. Each run's cursor is published in the note of its commit,
    atomically with its rows; a run already committed is skipped, so rerunning
    a run changes nothing. The counts of lines by day, from which the next cursor
    comes, are brought up to date after each run, also if it stopped in between.
    """
    lines, days = sales_lines(spark, target), lines_by_day(spark, f"{target}_days")
    for run, extracted_on, rows in runs:
        tag = f"run={run}"
        if not lines.committed(tag):
            cursor = cursor_of(days, extracted_on)
            note = json.dumps({"extracted_on": extracted_on.isoformat(), "cursor_date": cursor})
            taken = stored_lines(extract_since(rows, "order_date", cursor), run)
            if lines.version():
                upsert(lines, taken, tag, note)
            else:
                lines.start(taken, tag, note)
        if not days.committed(tag):
            if days.version():
                counts = signed_lines(lines.changes(tag)).groupBy("order_date").agg(F.sum("sign").alias("lines"))
                days.add(counts.where("lines != 0"), tag)
            else:
                days.start(lines.read().groupBy("order_date").agg(F.count("*").alias("lines")), tag)
        for table in (lines, days):
            table.fold_if_due()
    return lines


def run_cursors(lines: LayeredTable) -> DataFrame:
    """(run, extracted_on, cursor_date) of every committed incremental run, from the commit log."""
    runs = lines.commits().where(F.col("tag").startswith("run="))
    parsed = runs.select(
        F.substring_index("tag", "=", -1).cast("int").alias("run"),
        F.from_json("note", RUN_NOTE).alias("n"),
    )
    return parsed.select("run", "n.extracted_on", "n.cursor_date")


def delta_runs(snapshot: DataFrame, delta: DataFrame, snapshot_extracted_on: datetime.date):
    """Run list for ``incremental_load``: the snapshot as run 0, then each batch by batch_id.

    Only the batch ids and extraction dates (one row per batch) reach the driver.
    """
    # The UTC calendar day of the extraction instant, whatever the session time zone.
    utc_day = F.date_from_unix_date(F.floor(F.unix_seconds(F.min("extracted_at")) / 86400).cast("int"))
    batches = delta.groupBy("batch_id").agg(utc_day.alias("day")).orderBy("batch_id").collect()
    runs = [(0, snapshot_extracted_on, snapshot)]
    for b in batches:
        runs.append((int(b["batch_id"]), b["day"], delta.where(F.col("batch_id") == b["batch_id"])))
    return runs


def late_rows(delta: DataFrame, cursors: DataFrame) -> DataFrame:
    """Change rows the cursor never takes: order_date null or before the batch's cursor.

    ``cursors`` has one row per batch (run, cursor_date) and is broadcast.
    """
    rows = delta.select("batch_id", "row_id", "order_date").distinct()
    c = cursors.select(F.col("run").alias("batch_id"), "cursor_date")
    joined = rows.join(F.broadcast(c), "batch_id")
    return joined.where(
        F.col("order_date").isNull() | (F.col("order_date") < F.col("cursor_date"))
    ).select("batch_id", "row_id", "order_date", "cursor_date")


# Change history --------------------------------------------------------------------


def version_history(snapshot: DataFrame, delta: DataFrame) -> DataFrame:
    """Each distinct (batch_id, row_id) of the changes with the version it supersedes.

    The current version before batch b is the row in the highest earlier
    batch, else the snapshot row. Only snapshot rows whose row_id occurs in
    the changes take part; the window is per row_id, so every group is bounded
    by the number of batches.
    """
    changes = delta.select("batch_id", *SALES_COLUMNS).dropDuplicates(["batch_id", "row_id"])
    keys = changes.select("row_id").distinct()
    base = (
        distinct_sales(snapshot.select(SALES_COLUMNS))
        .join(keys, "row_id", "left_semi")
        .dropDuplicates(["row_id"])
        .select(F.lit(0).alias("batch_id"), *SALES_COLUMNS)
    )
    versions = base.unionByName(changes)
    w = Window.partitionBy("row_id").orderBy("batch_id")
    prev = versions.select(
        "*",
        F.lag(F.struct(*SALES_COLUMNS)).over(w).alias("prev"),
    )
    return prev.where(F.col("batch_id") > 0)


def changed(prev: str = "prev") -> Column:
    """True when a version differs from the one before it in any sales column (null equals null)."""
    diffs = [~F.col(c).eqNullSafe(F.col(f"{prev}.{c}")) for c in SALES_COLUMNS]
    out = diffs[0]
    for d in diffs[1:]:
        out = out | d
    return out


def load_report(snapshot: DataFrame, delta: DataFrame) -> DataFrame:
    """Per change batch: rows, distinct row_ids, new / changed / unchanged row_ids, date range."""
    hist = version_history(snapshot, delta)
    kinds = hist.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("row_ids"),
        F.count_if(F.col("prev").isNull()).alias("new_row_ids"),
        F.count_if(F.col("prev").isNotNull() & changed()).alias("changed_row_ids"),
        F.count_if(F.col("prev").isNotNull() & ~changed()).alias("unchanged_row_ids"),
    )
    sizes = delta.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("order_date").alias("min_order_date"),
        F.max("order_date").alias("max_order_date"),
    )
    return sizes.join(kinds, "batch_id").select(
        "batch_id",
        "rows",
        "row_ids",
        "new_row_ids",
        "changed_row_ids",
        "unchanged_row_ids",
        "min_order_date",
        "max_order_date",
    )


def changed_months(snapshot: DataFrame, delta: DataFrame) -> DataFrame:
    """Per batch, the order months whose stored partitions its upsert must rewrite.

    The months of its rows plus the months of the versions they supersede;
    a null order_date gives a null month.
    """
    hist = version_history(snapshot, delta)
    new = hist.select("batch_id", month_start("order_date").alias("month"))
    old = hist.where(F.col("prev").isNotNull()).select(
        "batch_id", month_start("prev.order_date").alias("month")
    )
    return new.unionByName(old).distinct()
