"""Each dashboard job against its DuckDB statement, on the regular and the odd tables."""

from datetime import date

import pytest

from salesmart.operators import reports
from salesmart.plans import dashboards as d
from tests.compare import assert_same_rows

EXACT = [
    ("kpi_overview", d.kpi_overview, d.KPI_OVERVIEW_SQL),
    ("monthly_sales_trend", d.monthly_sales_trend, d.MONTHLY_SALES_TREND_SQL),
    ("calendar_drilldown", d.calendar_drilldown, d.CALENDAR_DRILLDOWN_SQL),
    ("quantity_over_time", d.quantity_over_time, d.QUANTITY_OVER_TIME_SQL),
    ("monthly_category_revenue", d.monthly_category_revenue, d.MONTHLY_CATEGORY_REVENUE_SQL),
    ("revenue_yoy_by_month", d.revenue_yoy_by_month, d.REVENUE_YOY_BY_MONTH_SQL),
    ("sales_by_market_region", d.sales_by_market_region, d.SALES_BY_MARKET_REGION_SQL),
    ("sales_by_country", d.sales_by_country, d.SALES_BY_COUNTRY_SQL),
    ("sales_by_segment", d.sales_by_segment, d.SALES_BY_SEGMENT_SQL),
    ("market_segment_matrix", d.market_segment_matrix, d.MARKET_SEGMENT_MATRIX_SQL),
    ("category_performance", d.category_performance, d.CATEGORY_PERFORMANCE_SQL),
    ("top_products", d.top_products, d.TOP_PRODUCTS_SQL),
    ("top_products_per_category", d.top_products_per_category, d.TOP_PRODUCTS_PER_CATEGORY_SQL),
    ("discount_by_category", d.discount_by_category, d.DISCOUNT_BY_CATEGORY_SQL),
    ("discount_vs_margin", d.discount_vs_margin, d.DISCOUNT_VS_MARGIN_SQL),
    ("unit_price_comparison", d.unit_price_comparison, d.UNIT_PRICE_COMPARISON_SQL),
    ("loss_share_by_category", d.loss_share_by_category, d.LOSS_SHARE_BY_CATEGORY_SQL),
    ("order_totals", d.order_totals, d.ORDER_TOTALS_SQL),
    ("avg_order_value_by_segment", d.avg_order_value_by_segment, d.AVG_ORDER_VALUE_BY_SEGMENT_SQL),
    ("customer_demographics", d.customer_demographics, d.CUSTOMER_DEMOGRAPHICS_SQL),
    ("top_customers", d.top_customers, d.TOP_CUSTOMERS_SQL),
    ("new_vs_returning", d.new_vs_returning, d.NEW_VS_RETURNING_SQL),
    ("recency_distribution", d.recency_distribution, d.RECENCY_DISTRIBUTION_SQL),
    ("order_count_distribution", d.order_count_distribution, d.ORDER_COUNT_DISTRIBUTION_SQL),
    ("customer_cohort_retention", d.customer_cohort_retention, d.CUSTOMER_COHORT_RETENTION_SQL),
    ("monthly_new_customers", d.monthly_new_customers, d.MONTHLY_NEW_CUSTOMERS_SQL),
    (
        "customer_revenue_concentration",
        d.customer_revenue_concentration,
        d.CUSTOMER_REVENUE_CONCENTRATION_SQL,
    ),
]


@pytest.mark.parametrize("name,job,sql", EXACT, ids=[e[0] for e in EXACT])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_dashboard_matches_sql(spark, name, job, sql, scale):
    from tests.compare import data_dir

    folder = data_dir(scale)
    assert assert_same_rows(job(spark, folder), folder, sql) > 0


LINES = "row_id long, order_id string, customer_id string, order_date date, net_sales decimal(24,4), profit decimal(10,2)"


def test_orders_are_counted_in_as_many_tasks_as_asked_for(spark, capsys):
    rows = [(i, None if i % 2 else f"O{i % 3}", "C1", date(2026, 1, 1), None, None) for i in range(60)]
    found = reports.kpi_overview(spark.createDataFrame(rows, LINES), spark.range(5), parts=37)
    found.explain()
    assert "hashpartitioning(_order#" in (plan := capsys.readouterr().out) and ", 37)" in plan
    assert [tuple(row) for row in found.collect()] == [(None, None, 3, 5)]


def test_first_months_are_found_in_as_many_tasks_as_asked_for(spark, capsys):
    rows = [(i, "O1", f"C{i % 2}", date(2026, 1 + i % 4, 1), None, None) for i in range(60)]
    found = reports.monthly_new_customers(spark.createDataFrame(rows, LINES), parts=37)
    found.explain()
    assert ", 37)" in capsys.readouterr().out
    assert sorted(map(tuple, found.collect())) == [(date(2026, 1, 1), 1, None), (date(2026, 2, 1), 1, None)]
