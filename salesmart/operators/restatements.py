"""How reported revenue moves after the snapshot, from the source's log of changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.calendar import month_start
from salesmart.functions.measures import net_sales
from salesmart.operators.reports import REVENUE_TYPE


def _utc_day(at: str) -> Column:
    return F.to_date(F.to_utc_timestamp(at, F.current_timezone()))


def revenue_restatements(raw_sales: DataFrame, change_log: DataFrame) -> DataFrame:
    """Per day of changes and order month: revenue added, deleted, corrected, and the month's new total.

    Each line is reduced to its last state per day, the snapshot being the state before the
    first day. Comparing a state with the one before it gives the moves of the day. The total is
    the running sum of the moves, in which the snapshot's lines count as the opening ones.
    """
    state = F.struct(
        F.col("updated_at"),
        F.col("change_id"),
        (~F.col("is_deleted")).alias("present"),
        month_start("order_date").alias("month"),
        F.coalesce(net_sales(), F.lit(0)).alias("revenue"),
    )
    snapshot = raw_sales.withColumns(
        {
            "updated_at": F.lit(None).cast("timestamp"),
            "change_id": F.lit(None).cast("bigint"),
            "is_deleted": F.lit(False),
        }
    )
    per_day = (
        snapshot.select("row_id", state.alias("now"))
        .unionByName(change_log.select("row_id", state.alias("now")))
        .withColumn("day", _utc_day("now.updated_at"))
        .repartition("row_id")
        .groupBy("row_id", "day")
        .agg(F.max("now").alias("now"))
    )
    line = Window.partitionBy("row_id").orderBy(F.asc_nulls_first("day"))
    compared = per_day.withColumn("before", F.lag("now").over(line))
    was = F.coalesce("before.present", F.lit(False))
    now = F.col("now.present")
    none = F.lit(0).cast("decimal(24,4)")

    def move(month: str, applies: Column, added: Column, deleted: Column, corrected: Column) -> Column:
        amounts = (added.alias("added"), deleted.alias("deleted"), corrected.alias("corrected"))
        return F.when(applies, F.struct(F.col(month).alias("month"), *amounts))

    revenue_now, revenue_before = F.col("now.revenue"), F.col("before.revenue")
    moves = F.array_compact(
        F.array(
            move("now.month", now & ~was, revenue_now, none, none),
            move("before.month", was & ~now, none, revenue_before, none),
            move("now.month", was & now, none, none, revenue_now),
            move("before.month", was & now, none, none, (-revenue_before).cast("decimal(24,4)")),
        )
    )
    per_month = (
        compared.select("day", F.inline(moves))
        .groupBy("day", "month")
        .agg(*(F.sum(c).cast(REVENUE_TYPE).alias(c) for c in ("added", "deleted", "corrected")))
    )
    so_far = Window.partitionBy("month").orderBy(F.asc_nulls_first("day")).rowsBetween(Window.unboundedPreceding, 0)
    change = F.col("added") - F.col("deleted") + F.col("corrected")
    closing = F.sum(change).over(so_far).cast(REVENUE_TYPE)
    return per_month.withColumn("closing", closing).where(F.col("day").isNotNull())
