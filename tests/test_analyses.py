"""Each deeper analysis against its DuckDB statement, and the change log replayed in parts."""

import datetime

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from salesmart.operators import analyses
from salesmart.plans import analyses as a
from salesmart.sources.readers import read_table
from salesmart.streaming.change_log import ChangeLogMerger
from salesmart.streaming.line_history import LineHistory
from tests.compare import assert_same_rows, data_dir

JOBS = [
    (a.customer_year_summary, a.CUSTOMER_YEAR_SUMMARY_SQL),
    (a.segment_mix_by_customer, a.SEGMENT_MIX_BY_CUSTOMER_SQL),
    (a.frequently_bought_together, a.FREQUENTLY_BOUGHT_TOGETHER_SQL),
    (a.kpis_by_filter, a.KPIS_BY_FILTER_SQL),
    (a.code_repair_impact, a.CODE_REPAIR_IMPACT_SQL),
    (a.change_log_merge, a.CHANGE_LOG_MERGE_SQL),
    (a.revenue_restatements, a.REVENUE_RESTATEMENTS_SQL),
    (a.sales_line_history, a.SALES_LINE_HISTORY_SQL),
    (a.time_to_second_order, a.TIME_TO_SECOND_ORDER_SQL),
    (a.discount_effect_by_category, a.DISCOUNT_EFFECT_BY_CATEGORY_SQL),
]

TYPES = {
    "customer_year_summary": "customer_id string, year int, first_order_date date, last_order_date date, "
    "orders bigint, total_net_sales decimal(34,4), total_profit decimal(20,2), orders_to_date bigint, "
    "is_returning_customer boolean",
    "segment_mix_by_customer": "customer_id string, customer_segment string, segments bigint, "
    "revenue decimal(34,4), revenue_share double",
    "frequently_bought_together": "product_id string, rank int, companion_id string, orders_together bigint, "
    "share double",
    "kpis_by_filter": "filters string, year int, market string, category string, gender string, "
    "revenue decimal(34,4), profit decimal(20,2), orders bigint, buyers bigint, returning_customers bigint",
    "code_repair_impact": "table string, repaired_lines bigint, repaired_revenue decimal(34,4), "
    "unmatched_lines bigint, redirected_lines bigint",
    "change_log_merge": "row_id bigint, order_id string, order_date date, customer_id string, segment string, "
    "region_code string, product_code string, quantity int, sales decimal(10,2), discount decimal(10,2), "
    "profit decimal(10,2)",
    "revenue_restatements": "day date, month date, added decimal(34,4), deleted decimal(34,4), "
    "corrected decimal(34,4), closing decimal(34,4)",
    "sales_line_history": "row_id bigint, order_id string, order_date date, customer_id string, segment string, "
    "region_code string, product_code string, quantity int, sales decimal(10,2), discount decimal(10,2), "
    "profit decimal(10,2), valid_from timestamp, valid_to timestamp",
    "time_to_second_order": "days int, at_risk bigint, reordered bigint, repeat_share double",
    "discount_effect_by_category": "category string, lines bigint, products bigint, margin_slope double, units_slope double",
}


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_analysis_matches_sql(spark, job, sql, scale):
    folder = data_dir(scale)
    result = job(spark, folder)
    assert ", ".join(f"{name} {kind}" for name, kind in result.dtypes) == TYPES[job.__name__]
    assert assert_same_rows(result, folder, sql) > 0


def test_change_log_in_any_order_and_again(spark, odd, tmp_path):
    """Newest changes first, then all of them again: late changes never override newer ones."""
    log = read_table(spark, odd, "ecom_sales_log")
    merger = ChangeLogMerger(spark, str(tmp_path / "sales"), read_table(spark, odd, "ecom_sales"))
    middle = F.lit(datetime.date(2026, 7, 15))
    merger(log.where(F.col("updated_at") >= middle), 0)
    merger(log.where(F.col("updated_at") < middle), 1)
    merger(log, 2)
    assert assert_same_rows(merger.lines(), odd, a.CHANGE_LOG_MERGE_SQL) > 0


def test_third_orders_and_later_lines_change_no_waiting_time(spark):
    """Made-up orders: one customer back after 3 days, one on the same day, one not yet, one whose second order lies ahead."""
    rows = [
        ("back", "1", "2024-01-01"),
        ("back", "2", "2024-01-04"),
        ("back", "2", "2024-01-09"),
        ("back", "3", "2024-01-06"),
        ("same day", "4", "2024-01-01"),
        ("same day", "5", "2024-01-01"),
        ("not yet", "6", "2024-01-09"),
        ("ahead", "7", "2024-01-05"),
        ("ahead", "8", "2024-02-01"),
        (None, "9", "2024-01-01"),
        ("back", None, "2024-01-01"),
    ]
    lines = spark.createDataFrame(rows, "customer_id string, order_id string, day string")
    lines = lines.withColumn("order_date", F.col("day").cast("date"))
    found = [tuple(row) for row in analyses.time_to_second_order(lines, "2024-01-10").orderBy("days").collect()]
    assert found == [(0, 4, 1, 0.25), (3, 2, 1, 0.625)]


def test_late_and_repeated_changes_fit_into_the_history(spark, odd, tmp_path):
    """The log arrives in five parts, newest changes first, and one part twice."""
    log = read_table(spark, odd, "ecom_sales_log")
    part = F.ntile(5).over(Window.orderBy(F.desc("updated_at")))
    log = log.withColumn("part", part).persist()
    for epoch, number in enumerate([1, 2, 3, 2, 4, 5]):
        history = LineHistory(spark, str(tmp_path / "history"), read_table(spark, odd, "ecom_sales"))
        history(log.where(F.col("part") == number).drop("part"), epoch)
    history(log.where("part = 1").drop("part").limit(0), 5)  # a batch that was committed before
    assert assert_same_rows(history.lines(), odd, a.SALES_LINE_HISTORY_SQL) > 0
    now = history.lines().where("valid_to is null").drop("valid_from", "valid_to")
    assert_same_rows(now, odd, a.CHANGE_LOG_MERGE_SQL)


def test_selections_do_not_multiply_orders_in_a_shuffle(spark, sf0001):
    plan = a.kpis_by_filter(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    expanded = [line for line in plan.splitlines() if " Expand " in line]
    assert expanded and not any("order_id" in line or "customer_id" in line for line in expanded)


@pytest.mark.parametrize("job", [ChangeLogMerger, LineHistory])
def test_a_slice_of_the_first_load_is_written_by_several_tasks(spark, sf0001, tmp_path, job):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        job(spark, str(tmp_path), read_table(spark, sf0001, "ecom_sales"))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(list(tmp_path.glob("data/*/slice=0/*.parquet"))) > 1
