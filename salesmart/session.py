"""A SparkSession configured for the mart's workloads.

Adaptive execution re-plans joins from measured sizes, coalesces small
shuffle partitions and splits skewed ones (one reseller account holds a large
share of all lines, so skew handling is not optional). Session time is UTC
because every timestamp in the sources is UTC.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

SESSION_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    app_name: str = "salesmart",
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the mart's settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = {**SESSION_CONF, "spark.sql.shuffle.partitions": str(shuffle_partitions), **(extra or {})}
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
