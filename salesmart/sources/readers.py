"""Reading the source tables with their declared schemas.

Parquet is the default: Spark prunes columns and pushes filters into the
scan. A JDBC reader is provided for reading the operational database
directly, split into parallel key ranges so that no single task reads a
whole table.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from salesmart.sources.schemas import ALL_SCHEMAS, SOURCE_SCHEMAS


def table_path(folder: str, name: str) -> str:
    """Location of one source table inside a folder of Parquet tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read one table with its declared schema (columns outside it are ignored)."""
    schema = schema or ALL_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(folder, name))


def read_sources(
    spark: SparkSession, folder: str, tables: Iterable[str] = tuple(SOURCE_SCHEMAS)
) -> dict[str, DataFrame]:
    """Read an allow-list of source tables; any other table in the folder is ignored."""
    unknown = [t for t in tables if t not in ALL_SCHEMAS]
    if unknown:
        raise KeyError(f"no declared schema for {unknown}")
    return {name: read_table(spark, folder, name) for name in tables}


def parts_of(table: DataFrame) -> int:
    """Into how many tasks to deal a stored table's rows by key, so that a task's share does not grow with the table."""
    return 4 * table.rdd.getNumPartitions()


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    schema: StructType,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int = 1,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read a database table as a DataFrame, in parallel key ranges when a numeric key is given.

    Only the declared columns are selected, so extra source columns go no
    further. Filters on the result (such as a load cursor given as a literal)
    are pushed into the database query by Spark.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        if lower_bound is None or upper_bound is None:
            raise ValueError("a partition column needs lower and upper bounds")
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    df = reader.load()
    lower = {c.lower(): c for c in df.columns}
    return df.select([df[lower[f.name.lower()]].cast(f.dataType).alias(f.name) for f in schema.fields])
