"""Exact global ranks without pulling every row into one task.

A window with ``orderBy`` and no ``partitionBy`` moves the whole input to
one partition. Instead the rows are range-partitioned on the sort key (a
sampled, balanced split), sorted within each partition and numbered by
position. The numbered rows are checkpointed to the shared folder so that the
partition numbers are fixed, and a tiny table of per-partition row counts
gives each partition's offset. The result equals a global ``row_number``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.sources.storage import shared_dir


def global_row_number(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Add a 1-based row number over the total order ``order`` (which must break all ties)."""
    spark = df.sparkSession
    shared_dir(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    # Within a partition monotonically_increasing_id is (partition << 33) + position.
    numbered = ranged.select(
        "*",
        F.spark_partition_id().alias("_part"),
        (
            F.monotonically_increasing_id()
            - F.shiftleft(F.spark_partition_id().cast("long"), 33)
        ).alias("_pos"),
    ).checkpoint(eager=True)
    counts = numbered.groupBy("_part").agg(F.count("*").alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per shuffle partition: small by construction, so it is broadcast.
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    ranked = numbered.join(F.broadcast(offsets), "_part")
    return ranked.withColumn(name, (F.col("_offset") + F.col("_pos") + 1).cast("long")).drop(
        "_part", "_pos", "_offset"
    )
