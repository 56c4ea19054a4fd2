"""The star schema as lazy DataFrames over a folder of source tables.

``build_star`` composes staging, enrichment, the four dimensions and the two
facts without running anything. A query names the sales columns it reads, so
that the removal of repeated rows scans and shuffles no others.
``materialize`` stores the enriched lines once and rebuilds the facts from
the stored copy, so that the two models that read them do not recompute the
dedup shuffle and joins.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, replace
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart import RUN_DATE
from salesmart.functions.calendar import month_start
from salesmart.operators import marts, staging
from salesmart.sources.readers import read_sources
from salesmart.sources.storage import new_run_dir
from salesmart.sources.store import COMPRESSION
from salesmart.sources.tally import Tally


@dataclass(frozen=True)
class Star:
    """Source, staged and mart DataFrames of one run."""

    sources: dict[str, DataFrame]
    stg_sales: DataFrame
    stg_customer: DataFrame
    stg_product: DataFrame
    stg_region: DataFrame
    sales_enriched: DataFrame
    customer_order_summary: DataFrame
    dim_customer: DataFrame
    dim_product: DataFrame
    dim_region: DataFrame
    dim_date: DataFrame
    fct_sales: DataFrame
    fct_customer_summary: DataFrame


def star_from_sources(
    sources: dict[str, DataFrame], as_of: str = RUN_DATE, reads: Collection[str] | None = None
) -> Star:
    """Compose every model from the four source DataFrames (lazily).

    With ``reads``, sales lines carry only these source columns, and the facts
    are built without the product and location joins, whose attributes they drop.
    """
    stg_sales = staging.stage_sales(sources["ecom_sales"], reads)
    stg_customer = staging.stage_customer(sources["ecom_customer"])
    stg_product = staging.stage_product(sources["ecom_product"])
    stg_region = staging.stage_region(sources["ecom_region"])
    if reads is None:
        enriched = marts.enrich_sales(stg_sales, stg_product, stg_region)
    else:
        enriched = marts.with_measures(stg_sales.withColumnRenamed("segment", "customer_segment"))
    return _with_enriched(
        Star(
            sources=sources,
            stg_sales=stg_sales,
            stg_customer=stg_customer,
            stg_product=stg_product,
            stg_region=stg_region,
            sales_enriched=enriched,
            customer_order_summary=enriched,
            dim_customer=marts.dim_customer(stg_customer, as_of),
            dim_product=marts.dim_product(stg_product),
            dim_region=marts.dim_region(stg_region),
            dim_date=marts.dim_date(stg_sales),
            fct_sales=enriched,
            fct_customer_summary=enriched,
        ),
        enriched,
    )


def _with_enriched(star: Star, enriched: DataFrame) -> Star:
    summary = marts.customer_order_summary(enriched)
    return replace(
        star,
        sales_enriched=enriched,
        customer_order_summary=summary,
        fct_sales=marts.fct_sales(enriched),
        fct_customer_summary=marts.fct_customer_summary(summary),
    )


def build_star(
    spark: SparkSession, folder: str, as_of: str = RUN_DATE, reads: Collection[str] | None = None
) -> Star:
    """Lazy star over the source tables stored in ``folder``; ``reads`` as in ``star_from_sources``."""
    return star_from_sources(read_sources(spark, folder), as_of, reads)


def store_enriched(spark: SparkSession, enriched: DataFrame, path: str, tally: Tally | None = None) -> DataFrame:
    """Write the enriched lines once, in the order they come in, to a new folder under ``path``, and return the stored copy."""
    target = f"{path}/{uuid4().hex}"
    (tally.watch(enriched) if tally else enriched).write.parquet(target, compression=COMPRESSION)
    return spark.read.parquet(target)


def materialize(spark: SparkSession, star: Star, path: str | None = None) -> Star:
    """Store the enriched lines in order of their months and rebuild the facts from the stored copy."""
    path = path or new_run_dir(spark, "sales_enriched")
    enriched = marts.enrich_sales(staging.in_month_order(star.stg_sales), star.stg_product, star.stg_region)
    return _with_enriched(star, store_enriched(spark, enriched, path))


def month_column() -> F.Column:
    """The partition column of month-partitioned facts: first day of the order month."""
    return month_start("order_date").alias("order_month")


STAR_SQL = """
with stg_sales as (
    select row_id, order_id, order_date, customer_id, segment,
           regexp_replace(region_code, '^R+', 'R') as region_id,
           regexp_replace(product_code, '^P+', 'P') as product_id,
           quantity, sales, discount, profit
    from (select distinct * from ecom_sales)
),
stg_customer as (
    select customer_id as id, first_name, last_name, birth_date, marital_status, gender,
           email_address as email, annual_income, education_level as edu_level, occupation, home_owner
    from ecom_customer
),
stg_product as (
    select product_code as id, product as product_name, category, subcategory as sub_category
    from ecom_product
),
stg_region as (
    select region_code as id, city, state, country, country_latitude, country_longitude, region, market
    from ecom_region
),
cents as (
    select *,
           cast(sales * 100 as hugeint) as s_c,
           cast(profit * 100 as hugeint) as p_c,
           cast(coalesce(discount, 0) * 100 as hugeint) as d_c
    from stg_sales
),
sales_enriched as (
    select c.row_id, c.order_id, c.order_date, c.customer_id, c.segment as customer_segment,
           c.region_id, r.region, r.market, r.country,
           c.product_id, p.category, p.sub_category,
           c.quantity, c.sales, c.discount, c.profit,
           cast(c.sales * (1 - coalesce(c.discount, 0)) as decimal(24,4)) as net_sales,
           case when c.s_c <> 0 then cast(
               sign(c.p_c) * sign(c.s_c) * ((2 * abs(c.p_c) * 100000000 + abs(c.s_c)) // (2 * abs(c.s_c)))
               * 0.00000001 as decimal(20,8)) end as profit_margin,
           case when c.quantity <> 0 then cast(
               sign(c.s_c) * sign(c.quantity) * ((2 * abs(c.s_c) + abs(c.quantity)) // (2 * abs(c.quantity)))
               * 0.01 as decimal(11,2)) end as unit_price,
           cast(sign(c.s_c) * sign(c.d_c) * ((2 * abs(c.s_c * c.d_c) + 100) // 200) * 0.01
                as decimal(20,2)) as discount_amount,
           coalesce(c.profit > 0, false) as is_profitable
    from cents c
    left join stg_region r on c.region_id = r.id
    left join stg_product p on c.product_id = p.id
),
customer_order_summary as (
    select customer_id,
           min(order_date) as first_order_date,
           max(order_date) as last_order_date,
           count(distinct order_id) as total_orders,
           cast(sum(net_sales) as decimal(34,4)) as total_net_sales,
           cast(sum(profit) as decimal(20,2)) as total_profit
    from sales_enriched
    group by customer_id
),
reference_date as (
    select max(last_order_date) as ref_date from customer_order_summary
),
date_spine as (
    select cast(d as date) as date_day
    from (select min(order_date) as lo, max(order_date) as hi from stg_sales) b,
         generate_series(cast(b.lo as timestamp), cast(b.hi as timestamp), interval 1 day) t(d)
),
dim_customer as (
    select id, first_name, last_name, first_name || ' ' || last_name as full_name, birth_date,
           cast(year(date '2026-08-01') - year(birth_date) as integer) as age,
           marital_status, gender, email, annual_income, edu_level, occupation, home_owner
    from stg_customer
),
dim_product as (select id, product_name, category, sub_category from stg_product),
dim_region as (
    select id, city, state, country, country_latitude, country_longitude, region, market from stg_region
),
dim_date as (
    select date_day,
           cast(year(date_day) as integer) as year,
           cast(quarter(date_day) as integer) as quarter,
           'Q' || cast(quarter(date_day) as varchar) as quarter_name,
           cast(month(date_day) as integer) as month,
           strftime(date_day, '%b') as month_name
    from date_spine
),
fct_sales as (
    select row_id, order_id, order_date, customer_id, product_id, region_id, customer_segment,
           quantity, sales, discount, profit, net_sales, profit_margin, unit_price, discount_amount,
           is_profitable
    from sales_enriched
),
fct_customer_summary as (
    select s.customer_id, s.first_order_date, s.last_order_date,
           cast(date_diff('day', s.last_order_date, r.ref_date) as integer) as days_since_last_order,
           s.total_orders, s.total_net_sales, s.total_profit,
           coalesce(s.total_orders > 1, false) as is_returning_customer
    from customer_order_summary s cross join reference_date r
)
"""
"""DuckDB definitions of every star model, as CTEs, over views named after the source tables.

Rounded measures use integer arithmetic on cents because DuckDB divides
decimals as doubles; the forms round half away from zero exactly.
"""
