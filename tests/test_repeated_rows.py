"""Removing repeated rows without shuffling whole tables."""

from pyspark.sql import functions as F

from salesmart.operators.staging import distinct_sales, repeated_keys, split_repeated
from salesmart.sources.schemas import ECOM_SALES


def test_only_repeated_keys_are_compared_as_whole_rows(spark):
    ids = spark.range(2000).select(F.when(F.col("id") > 0, F.col("id")).alias("row_id"))
    copies = ids.where("row_id % 100 = 7 or row_id is null")
    rows = ids.unionByName(copies).unionByName(copies).withColumn("note", F.lit("x"))
    single, repeated = split_repeated(rows, "row_id")
    assert single.where("row_id % 100 = 7 or row_id is null").count() == 0
    assert single.count() > 1900
    assert repeated.distinct().count() + single.count() == 2000


def test_rows_that_differ_under_one_id_are_all_kept(spark):
    line = dict.fromkeys(ECOM_SALES.names)
    rows = [{**line, "row_id": i, "quantity": q} for i, q in ((1, 1), (1, 1), (1, 2), (2, 5), (None, 3), (None, 3))]
    nullable = "row_id long, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ECOM_SALES.fields[1:])
    kept = distinct_sales(spark.createDataFrame([tuple(r.values()) for r in rows], nullable))
    assert sorted((r.row_id or 0, r.quantity) for r in kept.collect()) == [(0, 3), (1, 1), (1, 2), (2, 5)]


def test_neighbouring_keys_are_counted_together(spark):
    ids = spark.range(-500, 500).selectExpr("id as row_id")
    copies = ids.where("pmod(row_id, 50) = 3")
    many = spark.range(300).selectExpr("16L as row_id")
    found = repeated_keys(ids.unionByName(copies).unionByName(copies).unionByName(many), "row_id")
    expected = {i for i in range(-500, 500) if i % 50 == 3}
    assert {r.row_id for r in found.collect()} == expected | set(range(16, 24))
