"""Every version of each sales line, with the time it was in force, kept from the streamed change log.

The stored table has one row per line and instant of change, no-change updates and deletions included, so that a
late change finds its place between those already there. Which of them open a version, and when it ends,
follows from their neighbours and is stored with them. The same changes give the same table in whatever order,
and however often, they arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType, TimestampType

from salesmart.operators.staging import split_repeated
from salesmart.sources.schemas import ECOM_SALES_LOG, SALES_COLUMNS
from salesmart.sources.store import TableStore
from salesmart.streaming.change_log import LINES_PER_SLICE, STORED

DERIVED = [StructField("opens", BooleanType()), StructField("valid_to", TimestampType()), StructField("slice", LongType())]


def versions(changes: DataFrame) -> DataFrame:
    """One row per line and instant, the highest change_id there; whether it opens a version, and when that ends.

    A line with one row has at most one version, which has not ended, so only the rows of other lines are shuffled.
    """
    single, changes = split_repeated(changes.select(ECOM_SALES_LOG.names), "row_id")
    part = F.floor(F.col("row_id") / LINES_PER_SLICE)
    single = single.withColumns({"opens": ~F.col("is_deleted"), "valid_to": F.lit(None).cast("timestamp"), "slice": part})
    others = [name for name in ECOM_SALES_LOG.names if name not in ("row_id", "updated_at", "change_id")]
    last = changes.groupBy("row_id", "updated_at").agg(F.max(F.struct("change_id", *others)).alias("last"))
    in_order = Window.partitionBy("row_id").orderBy(F.col("updated_at").asc_nulls_first())
    later = in_order.rowsBetween(1, Window.unboundedFollowing)
    values = F.struct(*[name for name in SALES_COLUMNS if name != "row_id"])
    was_there = ~F.coalesce(F.lag("is_deleted").over(in_order), F.lit(True))
    same = values.eqNullSafe(F.lag(values).over(in_order))
    marked = last.select("row_id", "updated_at", "last.*").withColumns(
        {"opens": ~F.col("is_deleted") & ~(was_there & same), "ends": F.col("is_deleted") & was_there}
    )
    end = F.first(F.when(F.col("opens") | F.col("ends"), F.col("updated_at")), ignorenulls=True).over(later)
    marked = marked.withColumns({"valid_to": end, "slice": part})
    return single.unionByName(marked.drop("ends"))


class LineHistory:
    """``foreachBatch`` body that fits arriving changes into the stored history."""

    def __init__(self, spark: SparkSession, root: str, snapshot: DataFrame):
        self.table = TableStore(spark, root, StructType([*STORED.fields, *DERIVED]), "slice")
        if not self.table.committed("snapshot"):
            unchanged = {
                "updated_at": F.lit(None).cast("timestamp"),
                "change_id": F.lit(None).cast("bigint"),
                "is_deleted": F.lit(False),
            }
            self.table.replace(versions(snapshot.withColumns(unchanged)), "snapshot")

    def __call__(self, micro_batch: DataFrame, epoch_id: int) -> None:
        tag = f"e{epoch_id}"
        if self.table.committed(tag):
            return
        arrived = micro_batch.withColumn("slice", F.floor(F.col("row_id") / LINES_PER_SLICE))
        slices = [row[0] for row in arrived.select("slice").distinct().collect()]
        known = self.table.read(slices).select(ECOM_SALES_LOG.names)
        self.table.rewrite_partitions(versions(known.unionByName(micro_batch.select(ECOM_SALES_LOG.names))), slices, tag)

    def lines(self) -> DataFrame:
        """One row per version: the sales columns, valid_from (null for the first load) and valid_to (null while in force)."""
        return self.table.read().where("opens").select(*SALES_COLUMNS, F.col("updated_at").alias("valid_from"), "valid_to")
