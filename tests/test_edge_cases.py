"""Hand-worked edge cases, properties of the measures, estimate bounds and plan shapes."""

import datetime
from decimal import Decimal as D

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from salesmart.functions.measures import collapse_prefix
from salesmart.operators import quality, reports
from salesmart.plans import dashboards, refresh
from salesmart.plans.star import star_from_sources
from salesmart.sources.schemas import ECOM_CUSTOMER, ECOM_PRODUCT, ECOM_REGION, ECOM_SALES
from tests.compare import data_dir, duckdb_rows

day = datetime.date


def _fixture(spark):
    # Made-up rows for this test: two products, one location, three customers (C3 never buys).
    sales = [
        (1, "O1", day(2020, 2, 27), "C1", "Consumer", "R1", "P1", 2, D("100.00"), D("0.10"), D("20.00")),
        (2, "O1", day(2020, 2, 27), "C1", "Consumer", "RR1", "PPP2", 2, D("10.05"), D("0.10"), D("-1.00")),
        (3, "O2", day(2020, 3, 2), "C1", "Consumer", "R1", "P1", 1, D("50.00"), None, D("0.00")),
        (4, "O3", day(2020, 2, 28), "C2", "Consumer", "R9", "P1", 0, D("0.00"), D("0.00"), D("5.00")),
        (5, "O3", day(2020, 2, 28), "C2", "Consumer", "R1", "P9", 1, D("10.00"), D("-0.10"), D("-25.00")),
        (6, "O4", day(2020, 3, 1), "C9", "Consumer", "rr1", "P2", 3, D("30.00"), D("1.20"), None),
    ]
    customers = [
        ("C1", "Ana", "Le", day(2000, 12, 31), "S", "F", "a@x", 1000, "E", "O", "Y"),
        ("C2", "Bo", None, None, "M", "M", None, 2000, "E", "O", "N"),
        ("C3", "Cy", "Do", day(1990, 1, 1), "M", "M", None, 3000, "E", "O", "N"),
    ]
    products = [("P1", "Pen", "Office", "Pens"), ("P2", "Pad", "Office", "Paper")]
    regions = [("R1", "Town", "S", "Land", D("1.000000"), D("2.000000"), "North", "EU")]
    return star_from_sources(
        {
            "ecom_sales": spark.createDataFrame(sales, ECOM_SALES),
            "ecom_customer": spark.createDataFrame(customers, ECOM_CUSTOMER),
            "ecom_product": spark.createDataFrame(products, ECOM_PRODUCT),
            "ecom_region": spark.createDataFrame(regions, ECOM_REGION),
        },
        as_of="2021-01-01",
    )


def test_fact_measures_by_hand(spark):
    star = _fixture(spark)
    got = {
        r["row_id"]: (r["region_id"], r["product_id"], r["net_sales"], r["profit_margin"], r["unit_price"],
                      r["discount_amount"], r["is_profitable"])
        for r in star.fct_sales.collect()
    }
    assert got == {
        1: ("R1", "P1", D("90.0000"), D("0.20000000"), D("50.00"), D("10.00"), True),
        2: ("R1", "P2", D("9.0450"), D("-0.09950249"), D("5.03"), D("1.01"), False),
        3: ("R1", "P1", D("50.0000"), D("0E-8"), D("50.00"), D("0.00"), False),
        4: ("R9", "P1", D("0.0000"), None, None, D("0.00"), True),
        5: ("R1", "P9", D("11.0000"), D("-2.50000000"), D("10.00"), D("-1.00"), False),
        6: ("rr1", "P2", D("-6.0000"), None, D("10.00"), D("36.00"), False),
    }


def test_summary_and_dimensions_by_hand(spark):
    star = _fixture(spark)
    summary = {r["customer_id"]: tuple(r)[1:] for r in star.fct_customer_summary.collect()}
    assert summary == {
        "C1": (day(2020, 2, 27), day(2020, 3, 2), 0, 2, D("149.0450"), D("19.00"), True),
        "C2": (day(2020, 2, 28), day(2020, 2, 28), 3, 1, D("11.0000"), D("-20.00"), False),
        "C9": (day(2020, 3, 1), day(2020, 3, 1), 1, 1, D("-6.0000"), None, False),
    }
    days = [r["date_day"] for r in star.dim_date.orderBy("date_day").collect()]
    assert days == [day(2020, 2, 27), day(2020, 2, 28), day(2020, 2, 29), day(2020, 3, 1), day(2020, 3, 2)]
    cust = {r["id"]: (r["full_name"], r["age"]) for r in star.dim_customer.collect()}
    assert cust["C1"] == ("Ana Le", 21) and cust["C2"] == (None, None)


def test_checks_fire_by_hand(spark):
    star = _fixture(spark)
    fct = star.fct_sales
    orphans = {(r["row_id"], r["relation"]) for r in quality.orphans(fct, {
        "dim_customer": star.dim_customer, "dim_product": star.dim_product, "dim_region": star.dim_region
    }).collect()}
    assert orphans == {(6, "customer"), (5, "product"), (4, "region"), (6, "region")}
    assert [r[0] for r in quality.bad_quantity(fct).collect()] == [4]
    assert sorted(r[0] for r in quality.bad_discount(fct).collect()) == [5, 6]
    assert [r[0] for r in quality.net_above_gross(fct).collect()] == [5]
    assert [r[0] for r in quality.margin_outliers(fct).collect()] == [5]
    assert [r[0] for r in quality.future_orders(fct, "2020-03-01").collect()] == [3]


def test_empty_sales_give_empty_calendar(spark):
    star = _fixture(spark)
    empty = star.stg_sales.limit(0)
    from salesmart.operators.marts import dim_date

    assert dim_date(empty).count() == 0


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet="RrP0123 ", max_size=8)), min_size=1, max_size=8))
def test_prefix_repair_is_idempotent(spark, codes):
    df = spark.createDataFrame([(c,) for c in codes], "code string")
    once = df.select(collapse_prefix("code", "R").alias("c"))
    twice = once.select(collapse_prefix("c", "R").alias("c"))
    assert once.collect() == twice.collect()
    for raw, (fixed,) in zip(codes, once.collect()):
        if raw is None:
            assert fixed is None
        elif not raw.startswith("RR"):
            assert fixed == raw


def test_estimates_within_stated_error(spark):
    folder = data_dir("sf0.01")
    est = {(r["year"], r["month"]): r["customers_estimate"]
           for r in dashboards.approx_distinct_customers_by_month(spark, folder).collect()}
    _, exact = duckdb_rows(folder, dashboards.EXACT_DISTINCT_CUSTOMERS_BY_MONTH_SQL)
    assert set(est) == {(y, m) for y, m, _ in exact}
    assert all(abs(est[(y, m)] - n) <= 0.05 * n for y, m, n in exact)

    reach = {r["country"]: r for r in dashboards.approx_customer_reach_by_country(spark, folder).collect()}
    _, exact = duckdb_rows(folder, dashboards.EXACT_CUSTOMER_REACH_BY_COUNTRY_SQL)
    assert set(reach) == {c for c, _, _ in exact}
    for c, orders, customers in exact:
        assert abs(reach[c]["orders_estimate"] - orders) <= 0.05 * orders
        assert abs(reach[c]["customers_estimate"] - customers) <= 0.05 * customers


def test_percentiles_within_rank_bounds(spark):
    folder = data_dir("sf0.01")
    got = {r["market"]: r for r in dashboards.approx_order_value_percentiles(spark, folder).collect()}
    _, rows = duckdb_rows(folder, dashboards.ORDER_VALUES_BY_MARKET_SQL)
    by_market: dict = {}
    for market, _, value in rows:
        by_market.setdefault(market, []).append(float(value))
    assert set(got) == set(by_market)

    def exact(values, q):
        q = min(max(q, 0.0), 1.0)
        k = max(1, -(-int(round(q * len(values) * 1e9)) // int(1e9)))
        return values[min(k, len(values)) - 1]

    for market, values in by_market.items():
        values.sort()
        assert got[market]["orders"] == len(values)
        for col, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert exact(values, q - 0.01) <= got[market][col] <= exact(values, q + 0.01)


def test_refresh_stops_dependants_on_failed_checks(spark, odd, tmp_path):
    from salesmart.sources.readers import read_sources

    rows = refresh.refresh(spark, read_sources(spark, odd), str(tmp_path / "wh"), stop_on_error=True).collect()
    report = {r["name"]: r for r in rows}
    # The odd tables repeat sales rows, so the raw sales unique check fails and blocks its dependants.
    assert report["ecom_sales"]["failed_checks"] > 0
    assert report["stg_sales"]["status"] == "skipped" and report["fct_sales"]["status"] == "skipped"
    passed = {n: r["failed_checks"] == 0 for n, r in report.items() if r["kind"] == "raw"}
    for name, kind, inputs in refresh.MODELS:
        if kind == "view":
            expected = "built" if passed[inputs[0]] else "skipped"
            assert report[name]["status"] == expected, name


def test_plans_stay_in_the_jvm_and_push_filters(spark):
    folder = data_dir("sf0.001")
    star_plan = dashboards.top_products(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in star_plan
    from salesmart.sources import loads
    from salesmart.sources.readers import read_table

    cursor = loads.extract_since(read_table(spark, folder, "ecom_sales"), "order_date", "2026-01-01")
    plan = cursor._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(order_date), GreaterThanOrEqual(order_date," in plan
    for job in (dashboards.customer_cohort_retention, dashboards.kpi_overview):
        text = job(spark, folder)._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_concentration_ranks_are_global(spark):
    df = spark.createDataFrame(
        [(f"C{i:03d}", D(str(i % 7))) for i in range(57)], "customer_id string, total_net_sales decimal(34,4)"
    )
    ranked = reports.global_row_number(df, [F.col("total_net_sales").desc(), F.col("customer_id").asc()])
    got = [r["customer_id"] for r in ranked.orderBy("rank").collect()]
    want = [c for c, _ in sorted(((r[0], r[1]) for r in df.collect()), key=lambda t: (-t[1], t[0]))]
    assert got == want
    assert [r["rank"] for r in ranked.orderBy("rank").collect()] == list(range(1, 58))
