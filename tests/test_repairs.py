"""Layouts of the change table, writes that stop half-way, batch order, and what scans read."""

import re

import pytest

from salesmart.plans import checks, dashboards
from salesmart.sources import loads
from salesmart.sources.readers import read_table
from salesmart.sources.store import TableStore
from tests.compare import assert_same_rows


def _with_change_parts(spark, source, target, parts):
    for name in ("ecom_sales", "ecom_product", "ecom_region", "ecom_customer"):
        read_table(spark, source, name).coalesce(1).write.parquet(f"{target}/{name}.parquet")
    read_table(spark, source, "ecom_sales_delta").repartition(parts).write.parquet(f"{target}/ecom_sales_delta.parquet")


def test_a_stopped_write_can_be_repeated(spark, tmp_path, monkeypatch):
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "id long, part string")
    TableStore(spark, str(tmp_path), rows.schema, "part").replace(rows, "first")
    more = spark.createDataFrame([(3, "b")], rows.schema)
    with monkeypatch.context() as patch:
        patch.setattr(TableStore, "_publish", lambda *a, **k: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            TableStore(spark, str(tmp_path), rows.schema, "part").rewrite_partitions(more, ["b"], "second")
    store = TableStore(spark, str(tmp_path), rows.schema, "part")
    with pytest.raises(ValueError):
        store.rewrite_partitions(more, ["a"], "refused")
    store.rewrite_partitions(more, ["b"], "second")
    again = TableStore(spark, str(tmp_path), rows.schema, "part")
    assert sorted(again.read().collect()) == [(1, "a"), (3, "b")]


def test_month_partitions_have_few_files(spark, sf001, tmp_path):
    raw = loads.raw_sales_store(spark, str(tmp_path))
    raw.replace(loads.as_raw_sales(read_table(spark, sf001, "ecom_sales").distinct(), 0))
    assert len(raw.read().inputFiles()) <= len(raw.partitions()) + 8


@pytest.mark.parametrize(
    "job,columns",
    [
        (dashboards.sales_by_segment, {"row_id", "segment", "sales", "discount"}),
        (dashboards.kpi_overview, {"row_id", "order_id", "sales", "discount", "profit"}),
        (checks.check_quantity_positive, {"row_id", "quantity"}),
    ],
)
def test_scans_read_only_what_a_query_needs(spark, sf0001, job, columns):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")  # else the plan's text is cut short
    plan = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    scans = [set(re.findall(r"(\w+):", schema)) for schema in re.findall(r"ReadSchema: struct<([^>]*)>", plan)]
    assert columns in scans and all(scan <= columns for scan in scans if "row_id" in scan)


def test_revenue_types(spark, sf0001):
    for job in (dashboards.new_vs_returning, dashboards.customer_revenue_concentration):
        assert dict(job(spark, sf0001).dtypes)["revenue"] == "decimal(34,4)"
