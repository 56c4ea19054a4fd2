"""Model jobs against their DuckDB statements, on the regular and the odd tables."""

import pytest

from salesmart.operators import marts
from salesmart.operators.staging import repair_codes
from salesmart.plans.star import build_star
from salesmart.plans import models as m
from tests.compare import assert_same_rows, data_dir

MODELS = [
    ("stg_sales", m.stg_sales, m.STG_SALES_SQL),
    ("stg_customer", m.stg_customer, m.STG_CUSTOMER_SQL),
    ("stg_product", m.stg_product, m.STG_PRODUCT_SQL),
    ("stg_region", m.stg_region, m.STG_REGION_SQL),
    ("sales_enriched", m.sales_enriched, m.SALES_ENRICHED_SQL),
    ("customer_order_summary", m.customer_order_summary, m.CUSTOMER_ORDER_SUMMARY_SQL),
    ("reference_date", m.reference_date, m.REFERENCE_DATE_SQL),
    ("date_spine", m.date_spine, m.DATE_SPINE_SQL),
    ("dim_customer", m.dim_customer, m.DIM_CUSTOMER_SQL),
    ("dim_product", m.dim_product, m.DIM_PRODUCT_SQL),
    ("dim_region", m.dim_region, m.DIM_REGION_SQL),
    ("dim_date", m.dim_date, m.DIM_DATE_SQL),
    ("fct_sales", m.fct_sales, m.FCT_SALES_SQL),
    ("fct_customer_summary", m.fct_customer_summary, m.FCT_CUSTOMER_SUMMARY_SQL),
    ("sales_star", m.sales_star, m.SALES_STAR_SQL),
    ("customer_profile", m.customer_profile, m.CUSTOMER_PROFILE_SQL),
]


@pytest.mark.parametrize("name,job,sql", MODELS, ids=[e[0] for e in MODELS])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_model_matches_sql(spark, name, job, sql, scale):
    folder = data_dir(scale)
    assert assert_same_rows(job(spark, folder), folder, sql) > 0


def test_stage_views_are_registered(spark, sf0001):
    m.stg_sales(spark, sf0001)
    assert spark.catalog.tableExists("stg_sales")


def shuffles(df):
    """What the plan of ``df`` shuffles when no table counts as small by itself."""
    spark, setting = df.sparkSession, "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        plan = df.select("*")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(setting, before)
    return [line for line in plan.splitlines() if "Exchange hashpartitioning" in line or "Exchange rangepartitioning" in line]


def test_lines_are_not_shuffled_to_find_their_product_and_location(spark, sf0001):
    star = build_star(spark, sf0001)
    lines = repair_codes(star.sources["ecom_sales"])
    assert shuffles(marts.enrich_sales(lines, star.stg_product, star.stg_region)) == []


def test_the_star_shuffles_lines_for_their_customers_only(spark, sf0001):
    found = "".join(shuffles(m.star_join(build_star(spark, sf0001))))
    assert "hashpartitioning(customer_id" in found
    assert not any(f"hashpartitioning({key}" in found for key in ("region_id", "product_id", "order_date"))
