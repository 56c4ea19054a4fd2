"""The raw sales table kept equal to the source by streaming its change log, deletions included.

The stored table has one row per line that was ever seen: its newest change, ordered by
(updated_at, change_id), or its snapshot row. Deleted lines stay in it as marked rows, so that an
older change that arrives late cannot bring them back. Taking the newest of stored and arriving
rows gives the same table in whatever order, and however often, changes arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from salesmart.operators.staging import split_repeated
from salesmart.sources.schemas import ECOM_SALES_LOG, SALES_COLUMNS
from salesmart.sources.store import TableStore

LINES_PER_SLICE = 10_000_000
"""Width of the row_id ranges in which the table is stored; a micro-batch rewrites those it touches."""

STORED = StructType(sorted(ECOM_SALES_LOG.fields, key=lambda field: field.name != "row_id"))
"""The columns of the log with row_id first, by which rows within a slice are dealt to files."""

ORDER = ["updated_at", "change_id", "is_deleted"]


def log_stream(spark: SparkSession, folder: str, pattern: str = "ecom_sales_log*.parquet") -> DataFrame:
    """The change logs in ``folder`` matching ``pattern`` (files or folders of parts) as a stream."""
    return spark.readStream.schema(ECOM_SALES_LOG).parquet(f"{folder}/{pattern}")


def newest(rows: DataFrame) -> DataFrame:
    """One row per row_id: its newest change; a row without a change time is older than any other.

    Only rows with a repeated row_id are shuffled.
    """
    values = [c for c in SALES_COLUMNS if c != "row_id"]
    single, repeated = split_repeated(rows.select(ECOM_SALES_LOG.names), "row_id")
    best = repeated.groupBy("row_id").agg(F.max(F.struct(*ORDER, *values)).alias("_v")).select("row_id", "_v.*")
    return single.unionByName(best).withColumn("slice", F.floor(F.col("row_id") / LINES_PER_SLICE))


class ChangeLogMerger:
    """``foreachBatch`` body that merges arriving changes into the stored table."""

    def __init__(self, spark: SparkSession, root: str, snapshot: DataFrame):
        schema = StructType([*STORED.fields, StructField("slice", LongType())])
        self.table = TableStore(spark, root, schema, "slice")
        if not self.table.committed("snapshot"):
            first = snapshot.withColumns(
                {
                    "updated_at": F.lit(None).cast("timestamp"),
                    "change_id": F.lit(None).cast("bigint"),
                    "is_deleted": F.lit(False),
                }
            )
            self.table.replace(newest(first), "snapshot")

    def __call__(self, micro_batch: DataFrame, epoch_id: int) -> None:
        tag = f"e{epoch_id}"
        if self.table.committed(tag):
            return
        arrived = micro_batch.select(ECOM_SALES_LOG.names)
        slices = [r[0] for r in arrived.select(F.floor(F.col("row_id") / LINES_PER_SLICE)).distinct().collect()]
        merged = newest(self.table.read(slices).select(ECOM_SALES_LOG.names).unionByName(arrived))
        self.table.rewrite_partitions(merged, slices, tag)

    def lines(self) -> DataFrame:
        """The sales lines that exist at the source, in source form."""
        return self.table.read().where(~F.col("is_deleted")).select(SALES_COLUMNS)
