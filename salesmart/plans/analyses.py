"""Deeper analysis jobs: each takes (spark, folder of source tables).

As with the dashboard jobs, the constant beside each (``<NAME>_SQL``) states the same
result in DuckDB SQL over views named after the source tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart import RUN_DATE
from salesmart.operators import analyses, restatements
from salesmart.plans.star import STAR_SQL, build_star
from salesmart.sources.readers import read_table
from salesmart.sources.storage import new_run_dir
from salesmart.streaming.change_log import ChangeLogMerger, log_stream
from salesmart.streaming.changes import run_stream
from salesmart.streaming.line_history import LineHistory


def customer_year_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases per customer and year, telling returning buyers as of the end of each year."""
    s = build_star(spark, folder, reads=("customer_id", "order_id", "order_date", "sales", "discount", "profit"))
    return analyses.customer_year_summary(s.fct_sales)


CUSTOMER_YEAR_SUMMARY_SQL = STAR_SQL + """
, dated as (
    select *, cast(year(order_date) as integer) as year
    from fct_sales where customer_id is not null and order_date is not null
),
yearly as (
    select customer_id, year, min(order_date) as first_order_date, max(order_date) as last_order_date,
           count(distinct order_id) as orders, cast(sum(net_sales) as decimal(34,4)) as total_net_sales,
           cast(sum(profit) as decimal(20,2)) as total_profit
    from dated group by all
),
to_date as (
    select y.customer_id, y.year, count(distinct d.order_id) as orders_to_date
    from yearly y join dated d on d.customer_id = y.customer_id and d.year <= y.year
    group by all
)
select y.*, t.orders_to_date, t.orders_to_date > 1 as is_returning_customer
from yearly y join to_date t using (customer_id, year)
"""


def segment_mix_by_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue of each customer per line segment, with its share."""
    s = build_star(spark, folder, reads=("customer_id", "segment", "sales", "discount"))
    return analyses.segment_mix_by_customer(s.fct_sales)


SEGMENT_MIX_BY_CUSTOMER_SQL = STAR_SQL + """
, totals as (
    select customer_id, count(distinct customer_segment) as segments, sum(net_sales) as total
    from fct_sales group by 1
)
select f.customer_id, f.customer_segment, t.segments, cast(sum(f.net_sales) as decimal(34,4)) as revenue,
       cast(sum(f.net_sales) as double) / nullif(cast(t.total as double), 0) as revenue_share
from fct_sales f join totals t on f.customer_id = t.customer_id
group by f.customer_id, f.customer_segment, t.segments, t.total
"""


def frequently_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """The five products that share the most orders with each product."""
    s = build_star(spark, folder, reads=("order_id", "product_code"))
    return analyses.frequently_bought_together(s.fct_sales)


FREQUENTLY_BOUGHT_TOGETHER_SQL = STAR_SQL + """
, items as (
    select distinct order_id, product_id from fct_sales where order_id is not null and product_id is not null
),
bought as (select product_id, count(*) as orders from items group by 1),
together as (
    select a.product_id, b.product_id as companion_id, count(*) as orders_together
    from items a join items b on a.order_id = b.order_id and a.product_id <> b.product_id
    group by 1, 2
)
select product_id,
       cast(row_number() over (partition by product_id order by orders_together desc, companion_id) as integer) as rank,
       companion_id, orders_together, cast(orders_together as double) / orders as share
from together join bought using (product_id)
qualify rank <= 5
"""


def kpis_by_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Headline figures for every selection of year, market, category and customer gender."""
    s = build_star(
        spark,
        folder,
        reads=("customer_id", "order_id", "order_date", "region_code", "product_code", "sales", "discount", "profit"),
    )
    return analyses.kpis_by_filter(s.fct_sales, s.fct_customer_summary, s.dim_customer, s.dim_product, s.dim_region)


KPIS_BY_FILTER_SQL = STAR_SQL + """
, star as (
    select cast(year(f.order_date) as integer) as year, r.market, p.category, c.gender, f.*
    from fct_sales f
    left join dim_region r on f.region_id = r.id
    left join dim_product p on f.product_id = p.id
    left join dim_customer c on f.customer_id = c.id
),
returning_buyers as (
    select c.gender from fct_customer_summary s left join dim_customer c on s.customer_id = c.id
    where s.customer_id is not null and s.is_returning_customer
),
figures as (
    select grouping(gender) as any_gender,
           concat_ws(',', case when grouping(year) = 0 then 'year' end,
                          case when grouping(market) = 0 then 'market' end,
                          case when grouping(category) = 0 then 'category' end,
                          case when grouping(gender) = 0 then 'gender' end) as filters,
           year, market, category, gender,
           cast(sum(net_sales) as decimal(34,4)) as revenue, cast(sum(profit) as decimal(20,2)) as profit,
           count(distinct order_id) as orders, count(distinct customer_id) as buyers
    from star group by cube (year, market, category, gender)
)
select f.* exclude (any_gender),
       case when any_gender = 1 then (select count(*) from returning_buyers)
            else (select count(*) from returning_buyers b where b.gender is not distinct from f.gender)
       end as returning_customers
from figures f
"""


def code_repair_impact(spark: SparkSession, folder: str) -> DataFrame:
    """What repairing the region and product codes of sales lines changes."""
    s = build_star(spark, folder)
    return analyses.code_repair_impact(s.sources["ecom_sales"], s.dim_product, s.dim_region)


CODE_REPAIR_IMPACT_SQL = STAR_SQL + """
, lines as (
    select f.net_sales, f.region_id, f.product_id, s.region_code, s.product_code
    from fct_sales f join (select distinct row_id, region_code, product_code from ecom_sales) s using (row_id)
)
select 'ecom_region' as "table", count(*) as repaired_lines, cast(sum(net_sales) as decimal(34,4)) as repaired_revenue,
       count(*) filter (region_id not in (select id from dim_region)) as unmatched_lines,
       count(*) filter (region_code in (select id from dim_region)) as redirected_lines
from lines where region_id <> region_code
union all
select 'ecom_product', count(*), cast(sum(net_sales) as decimal(34,4)),
       count(*) filter (product_id not in (select id from dim_product)),
       count(*) filter (product_code in (select id from dim_product))
from lines where product_id <> product_code
"""


def change_log_merge(spark: SparkSession, folder: str) -> DataFrame:
    """The raw sales table after streaming the source's change log into it, deletions included."""
    root = new_run_dir(spark, "change_log_merge")
    merger = ChangeLogMerger(spark, f"{root}/ecom_sales", read_table(spark, folder, "ecom_sales"))
    run_stream(log_stream(spark, folder), merger, f"{root}/_checkpoint")
    return merger.lines()


CHANGE_LOG_MERGE_SQL = """
with newest as (
    select * from ecom_sales_log
    qualify row_number() over (partition by row_id order by updated_at desc, change_id desc) = 1
)
select * exclude (change_id, updated_at, is_deleted) from newest where not is_deleted
union all
select distinct * from ecom_sales where row_id not in (select row_id from ecom_sales_log)
"""


def sales_line_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each sales line with the time it was in force, so that any past report can be rebuilt."""
    root = new_run_dir(spark, "sales_line_history")
    history = LineHistory(spark, f"{root}/ecom_sales", read_table(spark, folder, "ecom_sales"))
    run_stream(log_stream(spark, folder), history, f"{root}/_checkpoint")
    return history.lines()


SALES_LINE_HISTORY_SQL = """
with changes as (
    select * from ecom_sales_log
    qualify row_number() over (partition by row_id, updated_at order by change_id desc) = 1
    union all by name
    select distinct *, false as is_deleted from ecom_sales
),
states as (
    select * exclude (change_id, updated_at, is_deleted), updated_at as valid_from, is_deleted,
           case when not is_deleted then
               row(order_id, order_date, customer_id, segment, region_code, product_code, quantity, sales, discount, profit)::varchar
           end as state
    from changes
),
moves as (
    select * from states
    qualify state is distinct from lag(state) over (partition by row_id order by valid_from nulls first)
),
spans as (
    select *, lead(valid_from) over (partition by row_id order by valid_from nulls first) as valid_to from moves
)
select * exclude (is_deleted, state) from spans where not is_deleted
"""


def revenue_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """How each month's revenue moved on each day after the snapshot."""
    return restatements.revenue_restatements(
        read_table(spark, folder, "ecom_sales"), read_table(spark, folder, "ecom_sales_log")
    )


REVENUE_RESTATEMENTS_SQL = """
with versions as (
    select row_id, date '1900-01-01' as day, 0 as change_id, null as updated_at, false as is_deleted,
           cast(date_trunc('month', order_date) as date) as month,
           coalesce(sales * (1 - coalesce(discount, 0)), 0) as revenue
    from (select distinct * from ecom_sales)
    union all
    select row_id, cast(updated_at as date), change_id, updated_at, is_deleted,
           cast(date_trunc('month', order_date) as date),
           coalesce(sales * (1 - coalesce(discount, 0)), 0)
    from (select distinct * from ecom_sales_log)
),
days as (select distinct day from versions where day > date '1900-01-01'),
closing_state as (
    select d.day, v.row_id, v.is_deleted, v.month, v.revenue from days d join versions v on v.day <= d.day
    qualify row_number() over (partition by d.day, v.row_id order by v.updated_at desc nulls last, v.change_id desc) = 1
),
opening_state as (
    select d.day, v.row_id, v.is_deleted, v.month, v.revenue from days d join versions v on v.day < d.day
    qualify row_number() over (partition by d.day, v.row_id order by v.updated_at desc nulls last, v.change_id desc) = 1
),
after as (select * from closing_state where not is_deleted),
before as (select * from opening_state where not is_deleted),
touched as (select distinct day, row_id from versions where day > date '1900-01-01'),
moves as (
    select t.day, a.month, case when b.row_id is null then a.revenue else 0 end as added, 0 as deleted,
           case when b.row_id is null then 0 else a.revenue end as corrected
    from touched t join after a using (day, row_id) left join before b using (day, row_id)
    union all
    select t.day, b.month, 0, case when a.row_id is null then b.revenue else 0 end,
           case when a.row_id is null then 0 else -b.revenue end
    from touched t join before b using (day, row_id) left join after a using (day, row_id)
),
closings as (select day, month, sum(revenue) as closing from after group by all)
select m.day, m.month, cast(sum(m.added) as decimal(34,4)) as added, cast(sum(m.deleted) as decimal(34,4)) as deleted,
       cast(sum(m.corrected) as decimal(34,4)) as corrected,
       cast(coalesce(any_value(c.closing), 0) as decimal(34,4)) as closing
from moves m left join closings c on m.day = c.day and m.month is not distinct from c.month
group by m.day, m.month
"""


def time_to_second_order(spark: SparkSession, folder: str) -> DataFrame:
    """How soon customers order again, with recent buyers counted only for as long as they were observed."""
    s = build_star(spark, folder, reads=("customer_id", "order_id", "order_date"))
    return analyses.time_to_second_order(s.fct_sales, RUN_DATE)


TIME_TO_SECOND_ORDER_SQL = STAR_SQL + f"""
, orders as (
    select customer_id, order_id, min(order_date) as day from fct_sales
    where customer_id is not null and order_id is not null and order_date <= date '{RUN_DATE}' group by all
),
waits as (
    select customer_id, count(*) > 1 as again,
           case when count(*) > 1 then list_sort(list(day))[2] else date '{RUN_DATE}' end - min(day) as days
    from orders group by 1
),
steps as (
    select days, (select count(*) from waits o where o.days >= w.days) as at_risk, count(*) as reordered
    from waits w where again group by days
)
select cast(days as int) as days, at_risk, reordered,
       1 - product(1 - reordered / at_risk) over (order by days) as repeat_share
from steps
"""


def discount_effect_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Whether discounts eat the profit: the change of margin and units with the discount, per category."""
    s = build_star(spark, folder, reads=("product_code", "order_date", "quantity", "sales", "discount", "profit"))
    return analyses.discount_effect_by_category(s.fct_sales, s.dim_product, RUN_DATE)


DISCOUNT_EFFECT_BY_CATEGORY_SQL = STAR_SQL + f"""
, lines as (
    select product_id, cast(coalesce(discount, 0) as double) as x, cast(profit_margin as double) as m, cast(quantity as double) as q
    from fct_sales
    where product_id is not null and quantity > 0 and profit_margin between -1 and 1
      and coalesce(discount, 0) between 0 and 1 and coalesce(net_sales <= sales, true)
      and coalesce(order_date <= date '{RUN_DATE}', true)
),
apart as (
    select product_id, x - avg(x) over p as dx, m - avg(m) over p as dm, q - avg(q) over p as dq,
           min(x) over p < max(x) over p as varied
    from lines window p as (partition by product_id)
)
select category, count(*) as lines, count(distinct product_id) as products,
       sum(dx * dm) filter (where varied) / sum(dx * dx) filter (where varied) as margin_slope,
       sum(dx * dq) filter (where varied) / sum(dx * dx) filter (where varied) as units_slope
from apart left join dim_product on id = product_id group by 1
"""
