"""Rows that fail checks in the daily job, the names of failed checks, and counts of stored tables."""

import pytest
from pyspark.sql import functions as F

from salesmart.operators.staging import split_by_keys
from salesmart.plans import loading, refresh
from salesmart.sources.readers import read_sources
from salesmart.sources.store import TableStore
from salesmart.sources.tally import Tally
from tests.compare import assert_same_rows


@pytest.mark.parametrize("scale", ["sf0001", "odd"])
def test_register_equals_its_statement(spark, scale, request):
    folder = request.getfixturevalue(scale)
    assert assert_same_rows(refresh.failed_rows_register(spark, folder), folder, refresh.FAILED_ROWS_REGISTER_SQL) > 0


def test_a_repeated_product_key_is_named_and_multiplies_lines(spark, sf0001, tmp_path):
    sources = read_sources(spark, sf0001)
    code = sources["ecom_sales"].where("product_code is not null").agg(F.min("product_code")).first()[0]
    products = sources["ecom_product"].dropDuplicates(["product_code"])
    known = products.where(F.col("product_code") == code)
    sources["ecom_product"] = products.unionByName(known.withColumn("product", F.lit("made up for the test")))
    report = refresh.refresh(spark, sources, str(tmp_path / "warehouse"), stop_on_error=False)
    report = {row.name: row for row in report.collect()}
    assert "unique product_code" in report["ecom_product"].failed
    assert report["ecom_product"].failed_checks == len(report["ecom_product"].failed)
    failed = refresh.failed_rows(spark, str(tmp_path / "warehouse")).where("`table` = 'ecom_product' and `check` = 'unique'")
    assert [row.row_key for row in failed.collect()] == [code]
    counts = {row.pair: row for row in loading.stored_counts(spark, sources, sources, str(tmp_path / "counted")).collect()}
    assert counts["enriched_to_fact"].equal
    assert counts["staged_to_enriched"].right_rows > counts["staged_to_enriched"].left_rows


@pytest.mark.parametrize("partition_by", [None, "part"])
def test_a_write_counts_its_rows_once(spark, tmp_path, partition_by):
    rows = spark.range(1000).select("id", (F.col("id") % 3).cast("int").alias("part"))
    for name, df in {"some": rows, "none": rows.where("id < 0"), "empty": rows.limit(0)}.items():
        tally = Tally({"even": F.col("id") % 2 == 0})
        store = TableStore(spark, str(tmp_path / name), rows.schema, partition_by)
        store.replace(df.repartition(7), tally=tally)
        assert tally.counts() == {"rows": store.read().count(), "even": store.read().where("id % 2 = 0").count()}


def test_the_report_equals_checks_of_the_stored_tables(spark, odd, tmp_path):
    report = refresh.refresh(spark, read_sources(spark, odd), str(tmp_path), stop_on_error=False).collect()
    failed = {(row.name, name) for row in report for name in [*(row.failed or []), *(row.warned or [])]}
    stored = refresh.failed_rows(spark, str(tmp_path)).select("table", "check", "column").distinct().collect()
    assert failed == {(row.table, f"{row.check} {row.column}") for row in stored} and failed
    built = {row.name: row.rows for row in report}
    assert built["sales_enriched"] == built["fct_sales"] == built["stg_sales"]


def test_lines_are_told_apart_by_a_bitmap_of_keys(spark):
    rows = spark.range(1000).select("id", F.when(F.col("id") > 0, F.concat(F.lit("C"), "id")).alias("customer"))
    keys = rows.where("id in (5, 77)").select("customer").unionByName(spark.sql("select 'unknown' customer"))
    others, found = split_by_keys(rows, "customer", keys)
    found = {row.id for row in found.collect()}
    assert {0, 5, 77} <= found and len(found) < 10  # the null key is among them
    assert {row.id for row in others.collect()} == set(range(1000)) - found
