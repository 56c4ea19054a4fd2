"""Dashboard and analysis jobs: each takes (spark, folder of source tables).

Each job builds the lazy star over the sources and runs one report; the
constant beside it (``<NAME>_SQL``) states the same result in DuckDB SQL over
views named after the source tables, and is used by the tests as an
independent statement of what the job returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.operators import reports
from salesmart.plans.star import STAR_SQL, build_star
from salesmart.sources.readers import parts_of

# Headline figures ------------------------------------------------------------


def kpi_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, profit, distinct orders and number of customers, in one row."""
    s = build_star(spark, folder, reads=("order_id", "sales", "discount", "profit"))
    return reports.kpi_overview(s.fct_sales, s.dim_customer, parts_of(s.sources["ecom_sales"]))


KPI_OVERVIEW_SQL = STAR_SQL + """
select cast(f.revenue as decimal(34,4)) as revenue, cast(f.profit as decimal(20,2)) as profit,
       f.orders, c.customers
from (select sum(net_sales) as revenue, sum(profit) as profit, count(distinct order_id) as orders
      from fct_sales) f,
     (select count(*) as customers from dim_customer) c
"""

# Time ------------------------------------------------------------------------


def monthly_sales_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per month of the whole calendar, zero for months without lines."""
    s = build_star(spark, folder, reads=("order_date", "sales", "discount"))
    return reports.monthly_sales_trend(s.fct_sales, s.dim_date)


MONTHLY_SALES_TREND_SQL = STAR_SQL + """
, months as (select distinct year, month from dim_date),
sales as (
    select cast(year(order_date) as integer) as year, cast(month(order_date) as integer) as month,
           sum(net_sales) as revenue, count(*) as lines
    from fct_sales where order_date is not null group by 1, 2
)
select m.year, m.month,
       cast(case when s.lines is null then 0 else s.revenue end as decimal(34,4)) as revenue
from months m left join sales s on m.year = s.year and m.month = s.month
order by m.year, m.month
"""


def calendar_drilldown(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue by year, quarter and month with subtotals and a grand total."""
    s = build_star(spark, folder, reads=("order_date", "sales", "discount"))
    return reports.calendar_drilldown(s.fct_sales)


CALENDAR_DRILLDOWN_SQL = STAR_SQL + """
, dated as (
    select cast(year(order_date) as integer) as year, cast(quarter(order_date) as integer) as quarter,
           cast(month(order_date) as integer) as month, net_sales
    from fct_sales where order_date is not null
)
select 'month' as level, year, quarter, month, cast(sum(net_sales) as decimal(34,4)) as revenue
from dated group by year, quarter, month
union all
select 'quarter', year, quarter, cast(null as integer), cast(sum(net_sales) as decimal(34,4))
from dated group by year, quarter
union all
select 'year', year, cast(null as integer), cast(null as integer), cast(sum(net_sales) as decimal(34,4))
from dated group by year
union all
select 'total', cast(null as integer), cast(null as integer), cast(null as integer),
       cast(sum(net_sales) as decimal(34,4))
from dated
"""


def quantity_over_time(spark: SparkSession, folder: str) -> DataFrame:
    """Units sold per calendar month."""
    s = build_star(spark, folder, reads=("order_date", "quantity"))
    return reports.quantity_over_time(s.fct_sales)


QUANTITY_OVER_TIME_SQL = STAR_SQL + """
select cast(year(order_date) as integer) as year, cast(month(order_date) as integer) as month,
       cast(sum(quantity) as bigint) as units
from fct_sales where order_date is not null group by 1, 2
"""


def monthly_category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, profit and lines per month and product category."""
    s = build_star(spark, folder, reads=("order_date", "product_code", "profit", "sales", "discount"))
    return reports.monthly_category_revenue(s.fct_sales, s.dim_product)


MONTHLY_CATEGORY_REVENUE_SQL = STAR_SQL + """
select cast(year(f.order_date) as integer) as year, cast(month(f.order_date) as integer) as month,
       p.category, cast(sum(f.net_sales) as decimal(34,4)) as revenue,
       cast(sum(f.profit) as decimal(20,2)) as profit, count(*) as lines
from fct_sales f left join dim_product p on f.product_id = p.id
where f.order_date is not null
group by 1, 2, 3
"""


def revenue_yoy_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue beside the same month a year earlier, with growth."""
    s = build_star(spark, folder, reads=("order_date", "sales", "discount"))
    return reports.revenue_yoy_by_month(s.fct_sales)


REVENUE_YOY_BY_MONTH_SQL = STAR_SQL + """
, monthly as (
    select cast(year(order_date) as integer) as year, cast(month(order_date) as integer) as month,
           cast(sum(net_sales) as decimal(34,4)) as revenue
    from fct_sales where order_date is not null group by 1, 2
)
select m.year, m.month, m.revenue, p.revenue as prior_revenue,
       case when p.revenue is null or p.revenue = 0 then null
            else cast(m.revenue as double) / cast(p.revenue as double) - 1 end as growth
from monthly m left join monthly p on p.year = m.year - 1 and p.month = m.month
"""

# Location and segment --------------------------------------------------------


def sales_by_market_region(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and lines per market and sub-region."""
    s = build_star(spark, folder, reads=("region_code", "sales", "discount"))
    return reports.sales_by_market_region(s.fct_sales, s.dim_region)


SALES_BY_MARKET_REGION_SQL = STAR_SQL + """
select r.market, r.region, cast(sum(f.net_sales) as decimal(34,4)) as revenue, count(*) as lines
from fct_sales f left join dim_region r on f.region_id = r.id
group by 1, 2
"""


def sales_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and lines per country."""
    s = build_star(spark, folder, reads=("region_code", "sales", "discount"))
    return reports.sales_by_country(s.fct_sales, s.dim_region)


SALES_BY_COUNTRY_SQL = STAR_SQL + """
select r.country, cast(sum(f.net_sales) as decimal(34,4)) as revenue, count(*) as lines
from fct_sales f left join dim_region r on f.region_id = r.id
group by 1
"""


def sales_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and lines per customer segment of the line."""
    s = build_star(spark, folder, reads=("segment", "sales", "discount"))
    return reports.sales_by_segment(s.fct_sales)


SALES_BY_SEGMENT_SQL = STAR_SQL + """
select customer_segment, cast(sum(net_sales) as decimal(34,4)) as revenue, count(*) as lines
from fct_sales group by 1
"""


def market_segment_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, profit and distinct orders per market and segment."""
    s = build_star(spark, folder, reads=("order_id", "segment", "region_code", "profit", "sales", "discount"))
    return reports.market_segment_matrix(s.fct_sales, s.dim_region)


MARKET_SEGMENT_MATRIX_SQL = STAR_SQL + """
select r.market, f.customer_segment, cast(sum(f.net_sales) as decimal(34,4)) as revenue,
       cast(sum(f.profit) as decimal(20,2)) as profit, count(distinct f.order_id) as orders
from fct_sales f left join dim_region r on f.region_id = r.id
group by 1, 2
"""

# Products --------------------------------------------------------------------


def category_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and profit per product category and sub-category."""
    s = build_star(spark, folder, reads=("product_code", "profit", "sales", "discount"))
    return reports.category_performance(s.fct_sales, s.dim_product)


CATEGORY_PERFORMANCE_SQL = STAR_SQL + """
select p.category, p.sub_category, cast(sum(f.net_sales) as decimal(34,4)) as revenue,
       cast(sum(f.profit) as decimal(20,2)) as profit
from fct_sales f left join dim_product p on f.product_id = p.id
group by 1, 2
"""


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """The ten products with the highest revenue."""
    s = build_star(spark, folder, reads=("product_code", "sales", "discount"))
    return reports.top_products(s.fct_sales, s.dim_product, 10)


TOP_PRODUCTS_SQL = STAR_SQL + """
, per_product as (
    select product_id, cast(sum(net_sales) as decimal(34,4)) as revenue
    from fct_sales where product_id is not null group by 1
),
ranked as (
    select cast(row_number() over (order by revenue desc nulls last, product_id) as integer) as rank,
           product_id, revenue
    from per_product
)
select r.rank, r.product_id, p.product_name, r.revenue
from ranked r left join dim_product p on r.product_id = p.id
where r.rank <= 10
"""


def top_products_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """The five best-selling products within each category."""
    s = build_star(spark, folder, reads=("product_code", "sales", "discount"))
    return reports.top_products_per_category(s.fct_sales, s.dim_product, 5)


TOP_PRODUCTS_PER_CATEGORY_SQL = STAR_SQL + """
, per_product as (
    select p.category, f.product_id, cast(sum(f.net_sales) as decimal(34,4)) as revenue
    from fct_sales f join dim_product p on f.product_id = p.id
    where p.category is not null group by 1, 2
),
ranked as (
    select category,
           cast(row_number() over (partition by category
                                   order by revenue desc nulls last, product_id) as integer) as rank,
           product_id, revenue
    from per_product
)
select category, rank, product_id, revenue from ranked where rank <= 5
"""


def discount_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Money given away as discount per category."""
    s = build_star(spark, folder, reads=("product_code", "sales", "discount"))
    return reports.discount_by_category(s.fct_sales, s.dim_product)


DISCOUNT_BY_CATEGORY_SQL = STAR_SQL + """
select p.category, cast(sum(f.discount_amount) as decimal(30,2)) as discount_given
from fct_sales f left join dim_product p on f.product_id = p.id
group by 1
"""


def discount_vs_margin(spark: SparkSession, folder: str) -> DataFrame:
    """Line count and margin range per discount level."""
    s = build_star(spark, folder, reads=("profit", "sales", "discount"))
    return reports.discount_vs_margin(s.fct_sales)


DISCOUNT_VS_MARGIN_SQL = STAR_SQL + """
select discount, count(*) as lines, min(profit_margin) as min_margin,
       cast(sum(profit_margin) as double) / count(profit_margin) as avg_margin,
       max(profit_margin) as max_margin
from fct_sales group by 1
"""


def unit_price_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Minimum, mean and maximum unit price per category."""
    s = build_star(spark, folder, reads=("product_code", "quantity", "sales"))
    return reports.unit_price_comparison(s.fct_sales, s.dim_product)


UNIT_PRICE_COMPARISON_SQL = STAR_SQL + """
select p.category, count(f.unit_price) as priced_lines, min(f.unit_price) as min_price,
       cast(sum(f.unit_price) as double) / count(f.unit_price) as avg_price,
       max(f.unit_price) as max_price
from fct_sales f left join dim_product p on f.product_id = p.id
group by 1
"""


def loss_share_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Share of lines that are not profitable, per category."""
    s = build_star(spark, folder, reads=("product_code", "profit"))
    return reports.loss_share_by_category(s.fct_sales, s.dim_product)


LOSS_SHARE_BY_CATEGORY_SQL = STAR_SQL + """
select p.category, count(*) as lines, count(*) filter (where not f.is_profitable) as loss_lines,
       cast(count(*) filter (where not f.is_profitable) as double) / count(*) as loss_share
from fct_sales f left join dim_product p on f.product_id = p.id
group by 1
"""

# Orders ----------------------------------------------------------------------


def order_totals(spark: SparkSession, folder: str) -> DataFrame:
    """One summary row per order."""
    s = build_star(spark, folder, reads=("order_id", "order_date", "customer_id", "quantity", "profit", "sales", "discount"))
    return reports.order_totals(s.fct_sales)


ORDER_TOTALS_SQL = STAR_SQL + """
select order_id, count(*) as lines, cast(sum(quantity) as bigint) as units,
       cast(sum(sales) as decimal(20,2)) as gross, cast(sum(net_sales) as decimal(34,4)) as revenue,
       cast(sum(discount_amount) as decimal(30,2)) as discount_given,
       cast(sum(profit) as decimal(20,2)) as profit, min(order_date) as order_date,
       min(customer_id) as customer_id
from fct_sales where order_id is not null group by 1
"""


def avg_order_value_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Average order value per year and segment."""
    s = build_star(spark, folder, reads=("order_id", "order_date", "segment", "sales", "discount"))
    return reports.avg_order_value_by_segment(s.fct_sales)


AVG_ORDER_VALUE_BY_SEGMENT_SQL = STAR_SQL + """
select cast(year(order_date) as integer) as year, customer_segment,
       count(distinct order_id) as orders, cast(sum(net_sales) as decimal(34,4)) as revenue,
       cast(sum(net_sales) as double) / count(distinct order_id) as avg_order_value
from fct_sales where order_date is not null and order_id is not null
group by 1, 2
"""

# Customers -------------------------------------------------------------------


def customer_demographics(spark: SparkSession, folder: str) -> DataFrame:
    """Customer counts by age band, gender, income band and education."""
    return reports.customer_demographics(build_star(spark, folder).dim_customer)


CUSTOMER_DEMOGRAPHICS_SQL = STAR_SQL + """
select 'age' as attribute, cast(cast(floor(age / 10) * 10 as bigint) as varchar) as bucket,
       count(*) as customers
from dim_customer group by 2
union all
select 'gender', gender, count(*) from dim_customer group by 2
union all
select 'income', cast(cast(floor(annual_income / 25000) * 25000 as bigint) as varchar), count(*)
from dim_customer group by 2
union all
select 'edu_level', edu_level, count(*) from dim_customer group by 2
"""


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The ten customers with the highest all-time net sales."""
    s = build_star(spark, folder, reads=("order_id", "customer_id", "sales", "discount"))
    return reports.top_customers(s.fct_customer_summary, s.dim_customer, 10)


TOP_CUSTOMERS_SQL = STAR_SQL + """
, ranked as (
    select cast(row_number() over (order by total_net_sales desc nulls last, customer_id)
                as integer) as rank,
           customer_id, total_net_sales, total_orders
    from fct_customer_summary where customer_id is not null
)
select r.rank, r.customer_id, c.full_name, r.total_net_sales, r.total_orders
from ranked r left join dim_customer c on r.customer_id = c.id
where r.rank <= 10
"""


def new_vs_returning(spark: SparkSession, folder: str) -> DataFrame:
    """Customers and revenue of one-time versus returning buyers, with shares."""
    s = build_star(spark, folder, reads=("order_id", "customer_id", "sales", "discount"))
    return reports.new_vs_returning(s.fct_customer_summary)


NEW_VS_RETURNING_SQL = STAR_SQL + """
, g as (
    select is_returning_customer, count(*) as customers,
           cast(sum(total_net_sales) as decimal(34,4)) as revenue
    from fct_customer_summary where customer_id is not null group by 1
)
select is_returning_customer, customers, revenue,
       cast(customers as double) / sum(customers) over () as customer_share,
       cast(revenue as double) / cast(sum(revenue) over () as double) as revenue_share
from g
"""


def recency_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Customers per 30-day bucket of days since their last order."""
    s = build_star(spark, folder, reads=("order_date", "customer_id"))
    return reports.recency_distribution(s.fct_customer_summary, 30)


RECENCY_DISTRIBUTION_SQL = STAR_SQL + """
select cast(floor(days_since_last_order / 30) as integer) as bucket,
       cast(floor(days_since_last_order / 30) * 30 as integer) as from_days,
       count(*) as customers
from fct_customer_summary
where customer_id is not null and days_since_last_order is not null
group by 1, 2
"""


def order_count_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Customers and their share per number of distinct orders."""
    s = build_star(spark, folder, reads=("order_id", "customer_id"))
    return reports.order_count_distribution(s.fct_customer_summary)


ORDER_COUNT_DISTRIBUTION_SQL = STAR_SQL + """
select total_orders, count(*) as customers,
       cast(count(*) as double) / sum(count(*)) over () as share
from fct_customer_summary where customer_id is not null group by 1
"""


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly retention per cohort of first-order month."""
    s = build_star(spark, folder, reads=("order_date", "customer_id"))
    return reports.customer_cohort_retention(s.fct_sales)


CUSTOMER_COHORT_RETENTION_SQL = STAR_SQL + """
, active as (
    select distinct customer_id, cast(date_trunc('month', order_date) as date) as month
    from fct_sales where customer_id is not null and order_date is not null
),
cohorts as (select customer_id, min(month) as cohort_month from active group by 1),
counted as (
    select c.cohort_month,
           cast((year(a.month) - year(c.cohort_month)) * 12 + month(a.month) - month(c.cohort_month)
                as integer) as months_since,
           count(*) as active_customers
    from active a join cohorts c using (customer_id)
    group by 1, 2
),
sizes as (select cohort_month, count(*) as cohort_size from cohorts group by 1)
select k.cohort_month, k.months_since, k.active_customers, s.cohort_size,
       cast(k.active_customers as double) / s.cohort_size as retention
from counted k join sizes s using (cohort_month)
"""


def monthly_new_customers(spark: SparkSession, folder: str) -> DataFrame:
    """New customers per first-order month, with their first-month revenue."""
    s = build_star(spark, folder, reads=("order_date", "customer_id", "sales", "discount"))
    return reports.monthly_new_customers(s.fct_sales, parts_of(s.sources["ecom_sales"]))


MONTHLY_NEW_CUSTOMERS_SQL = STAR_SQL + """
, per_month as (
    select customer_id, cast(date_trunc('month', order_date) as date) as month,
           sum(net_sales) as revenue
    from fct_sales where customer_id is not null and order_date is not null group by 1, 2
),
firsts as (
    select *, min(month) over (partition by customer_id) as first_month from per_month
)
select month, count(*) as new_customers, cast(sum(revenue) as decimal(34,4)) as first_month_revenue
from firsts where month = first_month group by 1
"""


def customer_revenue_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per customer decile, biggest buyers first."""
    s = build_star(spark, folder, reads=("customer_id", "sales", "discount"))
    return reports.customer_revenue_concentration(s.fct_customer_summary)


CUSTOMER_REVENUE_CONCENTRATION_SQL = STAR_SQL + """
, known as (
    select customer_id, coalesce(total_net_sales, 0) as value
    from fct_customer_summary where customer_id is not null
),
ranked as (
    select value, row_number() over (order by value desc, customer_id) as r, count(*) over () as n
    from known
),
deciles as (
    select cast(ceil(10.0 * r / n) as integer) as decile, count(*) as customers,
           cast(sum(value) as decimal(34,4)) as revenue
    from ranked group by 1
)
select decile, customers, revenue,
       cast(revenue as double) / cast(sum(revenue) over () as double) as revenue_share
from deciles
"""

# Estimates -------------------------------------------------------------------


def approx_distinct_customers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct buying customers per month (HyperLogLog++)."""
    s = build_star(spark, folder, reads=("order_date", "customer_id"))
    return reports.approx_distinct_customers_by_month(s.fct_sales)


def approx_customer_reach_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct orders and customers per country (HyperLogLog++)."""
    s = build_star(spark, folder, reads=("order_id", "customer_id", "region_code"))
    return reports.approx_customer_reach_by_country(s.fct_sales, s.dim_region)


def approx_order_value_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of order value per market."""
    s = build_star(spark, folder, reads=("order_id", "region_code", "sales", "discount"))
    return reports.approx_order_value_percentiles(s.fct_sales, s.dim_region)


EXACT_DISTINCT_CUSTOMERS_BY_MONTH_SQL = STAR_SQL + """
select cast(year(order_date) as integer) as year, cast(month(order_date) as integer) as month,
       count(distinct customer_id) as customers
from fct_sales where order_date is not null and customer_id is not null group by 1, 2
"""
"""Exact counts the estimates are held against (each within 5%)."""

EXACT_CUSTOMER_REACH_BY_COUNTRY_SQL = STAR_SQL + """
select r.country, count(distinct f.order_id) as orders, count(distinct f.customer_id) as customers
from fct_sales f left join dim_region r on f.region_id = r.id
group by 1
"""
"""Exact counts the estimates are held against (each within 5%)."""

ORDER_VALUES_BY_MARKET_SQL = STAR_SQL + """
select r.market, f.order_id, sum(f.net_sales) as value
from fct_sales f left join dim_region r on f.region_id = r.id
group by 1, 2 having sum(f.net_sales) is not null
"""
"""Every order value per market, to rank the percentile estimates against."""
