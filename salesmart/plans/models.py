"""Model jobs: staged views, the enriched lines, dimensions and facts.

Staged models are registered as temporary views and never stored. The
enriched lines are stored once and both models that read them (the sales
fact and the customer summary) read the stored copy. Dimensions and facts
are written as tables through ``TableStore`` (a full, atomic rebuild each
run); the sales fact is partitioned by order month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart import RUN_DATE
from salesmart.operators import marts
from salesmart.plans.star import STAR_SQL, Star, build_star, materialize, month_column
from salesmart.sources.storage import new_run_dir
from salesmart.sources.store import TableStore
from salesmart.sources.tally import Tally


def expose_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` under ``name`` as a temporary view and return the view."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def store_table(spark: SparkSession, df: DataFrame, root: str, tally: Tally | None = None) -> DataFrame:
    """Rebuild the table at ``root`` in full from ``df`` and return the stored copy."""
    store = TableStore(spark, root, df.schema)
    store.replace(df, tally=tally)
    return store.read()


def store_fct_sales(spark: SparkSession, fct: DataFrame, root: str, tally: Tally | None = None) -> TableStore:
    """Write the sales fact partitioned by order month (``order_month`` = first day of month).

    ``fct`` comes from the stored enriched lines, whose files cover few months each, so it is not shuffled again.
    """
    with_month = fct.select("*", month_column())
    store = TableStore(spark, root, with_month.schema, "order_month")
    store.replace(with_month, tally=tally, in_order=True)
    return store


# Staged views ------------------------------------------------------------------


def stg_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Staged sales lines with repaired codes, exposed as the view ``stg_sales``."""
    return expose_view(build_star(spark, folder).stg_sales, "stg_sales")


def stg_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Staged customers, exposed as the view ``stg_customer``."""
    return expose_view(build_star(spark, folder).stg_customer, "stg_customer")


def stg_product(spark: SparkSession, folder: str) -> DataFrame:
    """Staged products, exposed as the view ``stg_product``."""
    return expose_view(build_star(spark, folder).stg_product, "stg_product")


def stg_region(spark: SparkSession, folder: str) -> DataFrame:
    """Staged locations, exposed as the view ``stg_region``."""
    return expose_view(build_star(spark, folder).stg_region, "stg_region")


STG_SALES_SQL = STAR_SQL + "select * from stg_sales"
STG_CUSTOMER_SQL = STAR_SQL + "select * from stg_customer"
STG_PRODUCT_SQL = STAR_SQL + "select * from stg_product"
STG_REGION_SQL = STAR_SQL + "select * from stg_region"

# Intermediate models -------------------------------------------------------------


def sales_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched sales lines, stored once and returned from the stored copy."""
    return materialize(spark, build_star(spark, folder)).sales_enriched


SALES_ENRICHED_SQL = STAR_SQL + "select * from sales_enriched"


def customer_order_summary(spark: SparkSession, folder: str) -> DataFrame:
    """All-time order summary per customer, rebuilt in full as a table."""
    star = materialize(spark, build_star(spark, folder))
    return store_table(spark, star.customer_order_summary, new_run_dir(spark, "customer_order_summary"))


CUSTOMER_ORDER_SUMMARY_SQL = STAR_SQL + "select * from customer_order_summary"


def reference_date(spark: SparkSession, folder: str) -> DataFrame:
    """The latest order date in the data, used as its 'today' for recency."""
    return marts.reference_date(build_star(spark, folder).customer_order_summary)


REFERENCE_DATE_SQL = STAR_SQL + "select * from reference_date"


def date_spine(spark: SparkSession, folder: str) -> DataFrame:
    """Every day from the first to the last order date."""
    return marts.date_spine(build_star(spark, folder).stg_sales, "order_date")


DATE_SPINE_SQL = STAR_SQL + "select * from date_spine"

# Dimensions ----------------------------------------------------------------------


def _dim(spark: SparkSession, folder: str, name: str) -> DataFrame:
    star = build_star(spark, folder, RUN_DATE)
    return store_table(spark, getattr(star, name), new_run_dir(spark, name))


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Customer dimension with full name and age at the run date, written as a table."""
    return _dim(spark, folder, "dim_customer")


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """Product dimension, written as a table."""
    return _dim(spark, folder, "dim_product")


def dim_region(spark: SparkSession, folder: str) -> DataFrame:
    """Location dimension, written as a table."""
    return _dim(spark, folder, "dim_region")


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar dimension over the span of order dates, written as a table."""
    return _dim(spark, folder, "dim_date")


DIM_CUSTOMER_SQL = STAR_SQL + "select * from dim_customer"
DIM_PRODUCT_SQL = STAR_SQL + "select * from dim_product"
DIM_REGION_SQL = STAR_SQL + "select * from dim_region"
DIM_DATE_SQL = STAR_SQL + "select * from dim_date"

# Facts ---------------------------------------------------------------------------


def fct_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sales fact, written partitioned by order month from the stored enriched lines."""
    star = materialize(spark, build_star(spark, folder))
    store = store_fct_sales(spark, star.fct_sales, new_run_dir(spark, "fct_sales"))
    return store.read().drop("order_month")


FCT_SALES_SQL = STAR_SQL + "select * from fct_sales"


def fct_customer_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Customer fact with recency and the returning flag, written as a table."""
    star = materialize(spark, build_star(spark, folder))
    return store_table(spark, star.fct_customer_summary, new_run_dir(spark, "fct_customer_summary"))


FCT_CUSTOMER_SUMMARY_SQL = STAR_SQL + "select * from fct_customer_summary"

# Star views ------------------------------------------------------------------------


def star_join(star: Star) -> DataFrame:
    """Sales fact lines with customer, product, location and calendar attributes.

    Every link is many-to-one on a unique dimension key, so a line is never
    repeated or dropped. Product, location and calendar are small next to the
    lines and broadcast; the customer dimension grows with the data
    and is sort-merge joined when it is large, with adaptive execution splitting the hot
    customer's partition.
    """
    fct = star.fct_sales
    cust = star.dim_customer.select(F.col("id").alias("_c"), "full_name", "gender", "age")
    prod = star.dim_product.select(F.col("id").alias("_p"), "product_name", "category", "sub_category")
    reg = star.dim_region.select(F.col("id").alias("_r"), "city", "country", "region", "market")
    cal = star.dim_date.select(F.col("date_day").alias("_d"), "year", "quarter", "month")
    out = (
        fct.join(cust, fct["customer_id"] == cust["_c"], "left")
        .join(F.broadcast(prod), fct["product_id"] == prod["_p"], "left")
        .join(F.broadcast(reg), fct["region_id"] == reg["_r"], "left")
        .join(F.broadcast(cal), fct["order_date"] == cal["_d"], "left")
    )
    return out.drop("_c", "_p", "_r", "_d")


def sales_star(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboards' star model: each sales line with its dimension attributes."""
    return star_join(build_star(spark, folder))


SALES_STAR_SQL = STAR_SQL + """
select f.*, c.full_name, c.gender, c.age, p.product_name, p.category, p.sub_category,
       r.city, r.country, r.region, r.market, d.year, d.quarter, d.month
from fct_sales f
left join dim_customer c on f.customer_id = c.id
left join dim_product p on f.product_id = p.id
left join dim_region r on f.region_id = r.id
left join dim_date d on f.order_date = d.date_day
"""


def customer_profile_of(star: Star) -> DataFrame:
    """Every customer with attributes and purchase summary (null for non-buyers)."""
    cust = star.dim_customer.select("id", "full_name", "age", "gender", "annual_income")
    summary = star.fct_customer_summary.withColumnRenamed("customer_id", "_cid")
    joined = cust.join(summary, cust["id"] == summary["_cid"], "left")
    return joined.select(
        "id",
        "full_name",
        "age",
        "gender",
        "annual_income",
        "first_order_date",
        "last_order_date",
        "days_since_last_order",
        "total_orders",
        "total_net_sales",
        "total_profit",
        "is_returning_customer",
    )


def customer_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer with attributes and all-time purchase summary."""
    return customer_profile_of(build_star(spark, folder))


CUSTOMER_PROFILE_SQL = STAR_SQL + """
select c.id, c.full_name, c.age, c.gender, c.annual_income, s.first_order_date, s.last_order_date,
       s.days_since_last_order, s.total_orders, s.total_net_sales, s.total_profit,
       s.is_returning_customer
from dim_customer c left join fct_customer_summary s on c.id = s.customer_id
"""
