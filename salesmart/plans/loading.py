"""Load jobs: full load, incremental load and the reports about change batches.

Each job takes (spark, folder of source tables) and writes under a fresh
folder of the session's shared checkpoint folder. The snapshot table is
treated as extracted on ``SNAPSHOT_EXTRACTED_ON``; each change batch as
extracted on the date of its ``extracted_at``.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators import marts
from salesmart.plans.models import store_table
from salesmart.plans.star import STAR_SQL, star_from_sources
from salesmart.sources import loads
from salesmart.sources.layers import LayeredTable
from salesmart.sources.readers import read_sources, read_table
from salesmart.sources.storage import new_run_dir

SNAPSHOT_EXTRACTED_ON = datetime.date(2026, 6, 30)


def full_load(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the four source tables into raw tables, replacing the previous copy."""
    return loads.full_load(spark, read_sources(spark, folder), new_run_dir(spark, "raw"))


FULL_LOAD_SQL = """
select 'ecom_sales' as "table", count(*) as rows from (select distinct * from ecom_sales)
union all select 'ecom_customer', count(*) from ecom_customer
union all select 'ecom_product', count(*) from ecom_product
union all select 'ecom_region', count(*) from ecom_region
"""


def _incremental(spark: SparkSession, folder: str) -> LayeredTable:
    snapshot = read_table(spark, folder, "ecom_sales")
    delta = read_table(spark, folder, "ecom_sales_delta")
    runs = loads.delta_runs(snapshot, delta, SNAPSHOT_EXTRACTED_ON)
    return loads.incremental_load(spark, runs, f"{new_run_dir(spark, 'incremental')}/ecom_sales")


def incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """The raw sales table after the snapshot run and every change batch, loaded by cursor."""
    return loads.sales_columns(_incremental(spark, folder).read())


def late_rows_missed_by_cursor(spark: SparkSession, folder: str) -> DataFrame:
    """Change rows that the incremental load's cursor never takes."""
    store = _incremental(spark, folder)
    delta = read_table(spark, folder, "ecom_sales_delta")
    return loads.late_rows(delta, loads.run_cursors(store))


def load_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per change batch: new, changed, unchanged and repeated lines, and its date range."""
    return loads.load_report(
        read_table(spark, folder, "ecom_sales"), read_table(spark, folder, "ecom_sales_delta")
    )


_HISTORY_SQL = """
with changes as (
    select distinct on (batch_id, row_id) batch_id, row_id, order_id, order_date, customer_id,
           segment, region_code, product_code, quantity, sales, discount, profit
    from ecom_sales_delta
),
base as (
    select distinct on (row_id) 0 as batch_id, row_id, order_id, order_date, customer_id, segment,
           region_code, product_code, quantity, sales, discount, profit
    from ecom_sales where row_id in (select row_id from changes)
),
versions as (select * from base union all select * from changes),
hist as (
    select *,
           lag(batch_id) over w as p_batch,
           lag(order_id) over w as p_order_id, lag(order_date) over w as p_order_date,
           lag(customer_id) over w as p_customer_id, lag(segment) over w as p_segment,
           lag(region_code) over w as p_region_code, lag(product_code) over w as p_product_code,
           lag(quantity) over w as p_quantity, lag(sales) over w as p_sales,
           lag(discount) over w as p_discount, lag(profit) over w as p_profit
    from versions
    window w as (partition by row_id order by batch_id)
),
delta_hist as (
    select *,
           p_batch is not null and (
               order_id is distinct from p_order_id or order_date is distinct from p_order_date
               or customer_id is distinct from p_customer_id or segment is distinct from p_segment
               or region_code is distinct from p_region_code
               or product_code is distinct from p_product_code
               or quantity is distinct from p_quantity or sales is distinct from p_sales
               or discount is distinct from p_discount or profit is distinct from p_profit
           ) as is_changed
    from hist where batch_id > 0
)
"""

LOAD_REPORT_SQL = _HISTORY_SQL + """
, kinds as (
    select batch_id, count(*) as row_ids,
           count(*) filter (where p_batch is null) as new_row_ids,
           count(*) filter (where is_changed) as changed_row_ids,
           count(*) filter (where p_batch is not null and not is_changed) as unchanged_row_ids
    from delta_hist group by 1
),
sizes as (
    select batch_id, count(*) as rows, min(order_date) as min_order_date,
           max(order_date) as max_order_date
    from ecom_sales_delta group by 1
)
select s.batch_id, s.rows, k.row_ids, k.new_row_ids, k.changed_row_ids, k.unchanged_row_ids,
       s.min_order_date, s.max_order_date
from sizes s join kinds k using (batch_id)
"""


def stream_changed_months(spark: SparkSession, folder: str) -> DataFrame:
    """Per change batch, the order months whose stored partitions must be rewritten."""
    return loads.changed_months(
        read_table(spark, folder, "ecom_sales"), read_table(spark, folder, "ecom_sales_delta")
    )


STREAM_CHANGED_MONTHS_SQL = _HISTORY_SQL + """
select distinct batch_id, cast(date_trunc('month', order_date) as date) as month from delta_hist
union
select distinct batch_id, cast(date_trunc('month', p_order_date) as date) from delta_hist
where p_batch is not null
"""


def reconcile_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts compared across the load and the model steps (five pairs), as the tables were stored."""
    sources, target = read_sources(spark, folder), new_run_dir(spark, "reconciled")
    loads.full_load(spark, sources, f"{target}/raw")
    return stored_counts(spark, sources, loads.read_raw(spark, f"{target}/raw"), target)


def stored_counts(spark: SparkSession, sources: dict[str, DataFrame], raw: dict[str, DataFrame], target: str) -> DataFrame:
    """Store the models over the ``raw`` tables under ``target``, each from the stored one before it, and compare row counts."""
    star = star_from_sources(raw)
    enriched = store_table(spark, star.sales_enriched, f"{target}/sales_enriched")
    summary = store_table(spark, marts.customer_order_summary(enriched), f"{target}/customer_order_summary")
    fact = store_table(spark, marts.fct_sales(enriched), f"{target}/fct_sales")
    customers = store_table(spark, star.dim_customer, f"{target}/dim_customer")
    customer_facts = store_table(spark, marts.fct_customer_summary(summary), f"{target}/fct_customer_summary")
    return reconcile(
        [
            ("source_to_raw", sources["ecom_sales"], raw["ecom_sales"]),
            ("staged_to_enriched", star.stg_sales, enriched),
            ("enriched_to_fact", enriched, fact),
            ("customers_to_dim", sources["ecom_customer"], customers),
            ("summary_to_fact", summary, customer_facts),
        ]
    )


def reconcile(pairs: list[tuple[str, DataFrame, DataFrame]]) -> DataFrame:
    """One row per named pair: left_rows, right_rows and whether they are equal."""
    parts = []
    for name, left, right in pairs:
        lc = left.agg(F.count(F.lit(1)).alias("left_rows"))
        rc = right.agg(F.count(F.lit(1)).alias("right_rows"))
        parts.append(lc.crossJoin(rc).select(F.lit(name).alias("pair"), "left_rows", "right_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("equal", F.col("left_rows") == F.col("right_rows"))


RECONCILE_ROW_COUNTS_SQL = STAR_SQL + """
, c as (
    select 'source_to_raw' as pair, (select count(*) from ecom_sales) as left_rows,
           (select count(*) from (select distinct * from ecom_sales)) as right_rows
    union all select 'staged_to_enriched', (select count(*) from stg_sales),
           (select count(*) from sales_enriched)
    union all select 'enriched_to_fact', (select count(*) from sales_enriched),
           (select count(*) from fct_sales)
    union all select 'customers_to_dim', (select count(*) from ecom_customer),
           (select count(*) from dim_customer)
    union all select 'summary_to_fact', (select count(*) from customer_order_summary),
           (select count(*) from fct_customer_summary)
)
select pair, left_rows, right_rows, left_rows = right_rows as equal from c
"""
