"""The daily batch job: full load, models in dependency order, checks before dependants.

``refresh`` loads the four raw tables, checks them, then builds the twelve
models (four staged views, the enriched lines, the customer summary, four
dimensions and two facts). Each model is checked right after it is built; a
model whose inputs failed an error-level check is skipped, as are its
dependants. Warn-level checks (the margin outlier rule) are reported without
stopping anything. The report has one row per raw table and model.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from salesmart import RUN_DATE
from salesmart.operators import marts, quality, staging
from salesmart.plans.models import expose_view, store_fct_sales, store_table
from salesmart.plans.star import STAR_SQL, store_enriched
from salesmart.sources import loads
from salesmart.sources.readers import read_sources
from salesmart.sources.storage import new_run_dir
from salesmart.sources.store import TableStore
from salesmart.sources.tally import Tally

REPORT = StructType(
    [
        StructField("step", LongType()),
        StructField("name", StringType()),
        StructField("kind", StringType()),
        StructField("status", StringType()),
        StructField("rows", LongType()),
        StructField("checks", LongType()),
        StructField("failed_checks", LongType()),
        StructField("warned_checks", LongType()),
        StructField("failed", ArrayType(StringType())),
        StructField("warned", ArrayType(StringType())),
    ]
)

FAILED_ROWS = StructType([StructField(name, StringType()) for name in ("table", "check", "column", "row_key", "value")])

MODELS: list[tuple[str, str, list[str]]] = [
    ("stg_customer", "view", ["ecom_customer"]),
    ("stg_product", "view", ["ecom_product"]),
    ("stg_region", "view", ["ecom_region"]),
    ("stg_sales", "view", ["ecom_sales"]),
    ("sales_enriched", "table", ["stg_sales", "stg_product", "stg_region"]),
    ("customer_order_summary", "table", ["sales_enriched"]),
    ("dim_customer", "table", ["stg_customer"]),
    ("dim_product", "table", ["stg_product"]),
    ("dim_region", "table", ["stg_region"]),
    ("dim_date", "table", ["stg_sales"]),
    ("fct_sales", "table", ["sales_enriched", "dim_customer", "dim_product", "dim_region"]),
    ("fct_customer_summary", "table", ["customer_order_summary"]),
]
"""The twelve models in dependency order: name, materialization, inputs."""


def _check_table(
    spark: SparkSession, name: str, tables: dict[str, DataFrame], tallies: dict[str, Tally], warehouse: str, as_of: str
) -> tuple[int, int, list[str], list[str]]:
    """Store the rows of a table that fail its checks.

    Returns its rows, how many checks it has, and which failed or only warned. Views have no checks.
    """
    if name not in tallies:
        return tables[name].count(), 0, [], []
    counts = tallies[name].counts()
    failing = quality.failing_rows(name, tables[name], tables, as_of, counts)
    failing = store_table(spark, failing, f"{warehouse}/failed_rows/{name}")
    failed = sorted(failing.select("check", "column").distinct().collect())
    checks = sum(check.table == name for check in quality.declared_checks())
    return (
        counts["rows"],
        checks,
        [f"{check} {column}" for check, column in failed if check not in quality.WARN_ONLY],
        [f"{check} {column}" for check, column in failed if check in quality.WARN_ONLY],
    )


def refresh(
    spark: SparkSession,
    sources: dict[str, DataFrame],
    warehouse: str,
    as_of: str = RUN_DATE,
    stop_on_error: bool = True,
) -> DataFrame:
    """Run the daily job into ``warehouse``; returns the per-table report.

    The report counts the rows stored per table and names the checks that failed, as check and column. The rows that
    failed them are stored too; ``failed_rows`` reads them. Rows, nulls and broken rules are counted while a table is
    written, so it is searched only for what the counts say is there, for repeated keys and for missing dimension rows.
    """
    report: list[tuple] = []
    tallies = {
        name: Tally({" ".join(test): broken for test, broken in quality.row_tests(name, as_of).items()})
        for name in quality.UNIQUE
    }
    loads.full_load(spark, sources, f"{warehouse}/raw", tallies)
    tables: dict[str, DataFrame] = dict(loads.read_raw(spark, f"{warehouse}/raw"))
    ok: dict[str, bool] = {}
    step = 0
    for name in quality.RAW_KEYS:
        step += 1
        rows, checks, failed, warned = _check_table(spark, name, tables, tallies, warehouse, as_of)
        ok[name] = not failed or not stop_on_error
        report.append((step, name, "raw", "loaded", rows, checks, len(failed), len(warned), failed, warned))

    def stored(name: str, model: DataFrame) -> DataFrame:
        return store_table(spark, model, f"{warehouse}/{name}", tallies[name])

    builders = {
        "stg_customer": lambda name: expose_view(staging.stage_customer(tables["ecom_customer"]), name),
        "stg_product": lambda name: expose_view(staging.stage_product(tables["ecom_product"]), name),
        "stg_region": lambda name: expose_view(staging.stage_region(tables["ecom_region"]), name),
        "stg_sales": lambda name: expose_view(staging.stage_sales(tables["ecom_sales"]), name),
        "sales_enriched": lambda name: store_enriched(
            spark,
            marts.enrich_sales(tables["stg_sales"], tables["stg_product"], tables["stg_region"]),
            f"{warehouse}/{name}",
            tallies[name],
        ),
        "customer_order_summary": lambda name: stored(name, marts.customer_order_summary(tables["sales_enriched"])),
        "dim_customer": lambda name: stored(name, marts.dim_customer(tables["stg_customer"], as_of)),
        "dim_product": lambda name: stored(name, marts.dim_product(tables["stg_product"])),
        "dim_region": lambda name: stored(name, marts.dim_region(tables["stg_region"])),
        "dim_date": lambda name: stored(name, marts.dim_date(tables["stg_sales"])),
        "fct_sales": lambda name: store_fct_sales(
            spark, marts.fct_sales(tables["sales_enriched"]), f"{warehouse}/{name}", tallies[name]
        ).read().drop("order_month"),
        "fct_customer_summary": lambda name: stored(name, marts.fct_customer_summary(tables["customer_order_summary"])),
    }
    for name, kind, inputs in MODELS:
        step += 1
        if not all(ok.get(i, False) for i in inputs):
            ok[name] = False
            report.append((step, name, kind, "skipped", None, None, None, None, None, None))
            continue
        tables[name] = builders[name](name)
        rows, checks, failed, warned = _check_table(spark, name, tables, tallies, warehouse, as_of)
        ok[name] = not failed or not stop_on_error
        report.append((step, name, kind, "built", rows, checks, len(failed), len(warned), failed, warned))
    return spark.createDataFrame(report, REPORT)


def failed_rows(spark: SparkSession, warehouse: str) -> DataFrame:
    """Every row that failed a check in the last daily job: table, check, column, row_key and value."""
    stores = [TableStore(spark, f"{warehouse}/failed_rows/{name}", FAILED_ROWS) for name in quality.UNIQUE]
    return reduce(DataFrame.unionByName, [store.read() for store in stores if store.exists()])


def full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily job over the source tables into a fresh warehouse folder.

    Failed error-level checks are reported but do not stop the dependants,
    so that one run shows the state of every model over dirty sources.
    """
    return refresh(spark, read_sources(spark, folder), new_run_dir(spark, "warehouse"), stop_on_error=False)


def failed_rows_register(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily job, and list each stored row that fails a declared check, to tell faults in data from faults in code."""
    warehouse = new_run_dir(spark, "warehouse")
    refresh(spark, read_sources(spark, folder), warehouse, stop_on_error=False)
    return failed_rows(spark, warehouse)


def _register_sql() -> str:
    rules = {
        "quantity_positive": "quantity <= 0",
        "discount_range": "discount not between 0 and 1",
        "net_not_above_gross": "net_sales > sales",
        "margin_range": "abs(profit_margin) > 1",
        "not_future": f"order_date > date '{RUN_DATE}'",
    }
    failing = [(table, "not_null", column, f"{column} is null") for table, columns in quality.NOT_NULL.items() for column in columns]
    failing += [
        (table, "unique", key, f"{key} in (select {key} from {table} group by 1 having count(*) > 1)")
        for table, key in quality.UNIQUE.items()
    ]
    failing += [
        ("fct_sales", "relationships", key, f"{key} not in (select id from {dimension} where id is not null)")
        for key, dimension in quality.RELATIONSHIPS.values()
    ]
    failing += [("fct_sales", rule, quality.RULES[rule][0], broken) for rule, broken in rules.items()]
    rows = "\nunion all\n".join(
        f"select '{table}' as \"table\", '{check}' as \"check\", '{column}' as \"column\", "
        f"cast({quality.UNIQUE[table]} as varchar) as row_key, cast({column} as varchar) as value from {table} where {broken}"
        for table, check, column, broken in failing
    ).replace("from ecom_sales ", "from (select distinct * from ecom_sales) ")
    return STAR_SQL + f"""
, failing as (
{rows}
)
select "table", "check", "column", row_key, min(value) as value from failing group by all
"""


FAILED_ROWS_REGISTER_SQL = _register_sql()
