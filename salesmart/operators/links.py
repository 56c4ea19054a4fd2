"""Finding which columns refer to which keys, from the values that tables hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def column_values(tables: dict[str, DataFrame]) -> DataFrame:
    """Each distinct value of every column, as text, with its number of rows: table, column, type, value, n."""
    parts, names = [], []
    for table, rows in tables.items():
        cells = []
        for field in rows.schema:
            # A number stands for the names until the values are counted, as each row gives one cell a column.
            cells.append(F.struct(F.lit(len(names)).alias("place"), F.col(field.name).cast("string").alias("value")))
            labels = {"table": table, "column": field.name, "type": field.dataType.simpleString()}
            names.append(F.struct(*(F.lit(label).alias(name) for name, label in labels.items())))
        parts.append(rows.select(F.inline(F.array(*cells))))
    values = parts[0]
    for part in parts[1:]:
        values = values.unionByName(part)
    counted = values.groupBy("place", "value").agg(F.count(F.lit(1)).alias("n"))
    return counted.select(F.array(*names)[F.col("place")].alias("names"), "value", "n").select("names.*", "value", "n")


def links(tables: dict[str, DataFrame]) -> DataFrame:
    """Every column that shares values with a key column of the same type in another table, and how many of its rows do.

    A key column has no null and no value twice. Values are counted before they are compared, so a
    frequent one costs no more than a rare one, and all pairs of columns are compared in one join.
    """
    values = column_values(tables)
    columns = values.groupBy("table", "column").agg(
        F.sum(F.when(F.col("value").isNotNull(), F.col("n"))).alias("rows"),
        F.count("value").alias("distinct_values"),
        (F.max("n") == 1).alias("single"),
        F.count_if(F.col("value").isNull()).alias("nulls"),
    )
    keys = columns.where("single and nulls = 0").select("table", "column")
    of_keys = values.join(F.broadcast(keys), ["table", "column"])  # a row a column
    of_keys = of_keys.select(F.col("table").alias("key_table"), F.col("column").alias("key_column"), "type", "value")
    shared = values.join(of_keys, ["type", "value"]).where("`table` != key_table")
    matched = shared.groupBy("table", "column", "key_table", "key_column").agg(
        F.sum("n").alias("matched_rows"), F.count(F.lit(1)).alias("matched_values")
    )
    return matched.join(columns, ["table", "column"]).select(
        "table",
        "column",
        "key_table",
        "key_column",
        "rows",
        "matched_rows",
        "distinct_values",
        "matched_values",
        (F.col("matched_rows") / F.col("rows")).alias("match_share"),
    )
