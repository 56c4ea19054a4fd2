"""Star-schema models: enriched sales, customer summary, dimensions and facts.

Every function is a pure DataFrame -> DataFrame transform. Dimension joins
are left equi-joins. The product and location tables are small next to the
sales lines, so they are broadcast and no line is shuffled to find its row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions import measures as m
from salesmart.functions.calendar import with_calendar

ENRICHED_COLUMNS = [
    "row_id",
    "order_id",
    "order_date",
    "customer_id",
    "customer_segment",
    "region_id",
    "region",
    "market",
    "country",
    "product_id",
    "category",
    "sub_category",
    "quantity",
    "sales",
    "discount",
    "profit",
    "net_sales",
    "profit_margin",
    "unit_price",
    "discount_amount",
    "is_profitable",
]

FCT_SALES_COLUMNS = [
    "row_id",
    "order_id",
    "order_date",
    "customer_id",
    "product_id",
    "region_id",
    "customer_segment",
    "quantity",
    "sales",
    "discount",
    "profit",
    "net_sales",
    "profit_margin",
    "unit_price",
    "discount_amount",
    "is_profitable",
]

SUMMARY_COLUMNS = [
    "customer_id",
    "first_order_date",
    "last_order_date",
    "total_orders",
    "total_net_sales",
    "total_profit",
]

FCT_CUSTOMER_SUMMARY_COLUMNS = [
    "customer_id",
    "first_order_date",
    "last_order_date",
    "days_since_last_order",
    "total_orders",
    "total_net_sales",
    "total_profit",
    "is_returning_customer",
]

DIM_CUSTOMER_COLUMNS = [
    "id",
    "first_name",
    "last_name",
    "full_name",
    "birth_date",
    "age",
    "marital_status",
    "gender",
    "email",
    "annual_income",
    "edu_level",
    "occupation",
    "home_owner",
]


def with_measures(sales: DataFrame) -> DataFrame:
    """Add net_sales, profit_margin, unit_price, discount_amount and is_profitable to sales lines."""
    return sales.withColumns(
        {
            "net_sales": m.net_sales("sales", "discount"),
            "profit_margin": m.profit_margin("profit", "sales"),
            "unit_price": m.unit_price("sales", "quantity"),
            "discount_amount": m.discount_amount("sales", "discount"),
            "is_profitable": m.is_profitable("profit"),
        }
    )


def with_product(sales: DataFrame, product: DataFrame) -> DataFrame:
    """Left-join staged products on the repaired code; unmatched lines keep null attributes."""
    p = product.select(
        F.col("id").alias("_product_key"), "category", "sub_category"
    )
    return sales.join(F.broadcast(p), sales["product_id"] == p["_product_key"], "left").drop("_product_key")


def with_region(sales: DataFrame, region: DataFrame) -> DataFrame:
    """Left-join staged locations on the repaired code; adds region, market and country."""
    r = region.select(F.col("id").alias("_region_key"), "region", "market", "country")
    return sales.join(F.broadcast(r), sales["region_id"] == r["_region_key"], "left").drop("_region_key")


def enrich_sales(stg_sales: DataFrame, stg_product: DataFrame, stg_region: DataFrame) -> DataFrame:
    """Staged sales joined to product and location attributes, with the five derived measures."""
    joined = with_product(with_region(stg_sales, stg_region), stg_product)
    return with_measures(joined.withColumnRenamed("segment", "customer_segment")).select(
        ENRICHED_COLUMNS
    )


def customer_order_summary(enriched: DataFrame) -> DataFrame:
    """All-time summary per customer id (null ids form one group).

    min/max/sum are combined map-side; the distinct order count is planned
    as a partial aggregation on (customer, order) first, so a customer with a
    huge share of the lines never lands whole in one task.
    """
    return enriched.groupBy("customer_id").agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.count_distinct("order_id").alias("total_orders"),
        F.sum("net_sales").alias("total_net_sales"),
        F.sum("profit").alias("total_profit"),
    )


def reference_date(summary: DataFrame) -> DataFrame:
    """One row: the latest last_order_date over all customers (the data's 'today')."""
    return summary.agg(F.max("last_order_date").alias("ref_date"))


def date_spine(df: DataFrame, date_col: str = "order_date") -> DataFrame:
    """Every day from the earliest to the latest non-null date, both included, each once.

    The span is bounded by the calendar (at most a few million days), so the
    one-row generator is cheap; no rows when no line has a date.
    """
    bounds = df.agg(F.min(date_col).alias("lo"), F.max(date_col).alias("hi"))
    return bounds.select(F.explode(F.sequence("lo", "hi")).alias("date_day"))


def dim_customer(stg_customer: DataFrame, as_of: str) -> DataFrame:
    """Staged customers plus full_name and age (calendar years crossed up to ``as_of``)."""
    return stg_customer.withColumns(
        {
            "full_name": m.full_name("first_name", "last_name"),
            "age": m.age_in_years("birth_date", as_of),
        }
    ).select(DIM_CUSTOMER_COLUMNS)


def dim_product(stg_product: DataFrame) -> DataFrame:
    """The four staged product columns, unchanged."""
    return stg_product.select("id", "product_name", "category", "sub_category")


def dim_region(stg_region: DataFrame) -> DataFrame:
    """All staged location columns, unchanged."""
    return stg_region.select(
        "id", "city", "state", "country", "country_latitude", "country_longitude", "region", "market"
    )


def dim_date(stg_sales: DataFrame) -> DataFrame:
    """Calendar over the span of order dates, with year, quarter and month labels."""
    return with_calendar(date_spine(stg_sales, "order_date"), "date_day")


def fct_sales(enriched: DataFrame) -> DataFrame:
    """Sixteen columns of the enriched lines; the joined attributes are dropped."""
    return enriched.select(FCT_SALES_COLUMNS)


def fct_customer_summary(summary: DataFrame, ref: DataFrame | None = None) -> DataFrame:
    """Customer summary plus recency against the data's latest date and a returning flag.

    The reference date is a one-row table, broadcast to every partition.
    """
    ref = reference_date(summary) if ref is None else ref
    joined = summary.crossJoin(F.broadcast(ref))
    return joined.select(
        "customer_id",
        "first_order_date",
        "last_order_date",
        m.days_between("last_order_date", "ref_date").alias("days_since_last_order"),
        "total_orders",
        "total_net_sales",
        "total_profit",
        m.is_returning("total_orders").alias("is_returning_customer"),
    )
