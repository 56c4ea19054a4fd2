"""Data-quality jobs: each takes (spark, folder of source tables).

The raw checks read the source tables as given (repeated rows included); the
fact checks read the sales fact. ``check_suite`` evaluates all sixty
declared checks together. The ``<NAME>_SQL`` constants state the same
results in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart import RUN_DATE
from salesmart.operators import links, quality
from salesmart.operators.staging import distinct_sales
from salesmart.plans.star import STAR_SQL, Star, build_star
from salesmart.sources.readers import read_sources


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Null counts of every raw column declared not null (17 rows)."""
    return quality.null_counts(read_sources(spark, folder))


CHECK_NOT_NULL_SQL = "\nunion all\n".join(
    f"select '{t}' as \"table\", '{c}' as \"column\", count(*) filter (where {c} is null) as null_rows, "
    f"count(*) filter (where {c} is null) = 0 as passed from {t}"
    for t, cols in quality.RAW_NOT_NULL.items()
    for c in cols
)


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Raw key values that occur more than once."""
    return quality.duplicate_keys(read_sources(spark, folder))


CHECK_UNIQUE_SQL = "\nunion all\n".join(
    f"select '{t}' as \"table\", cast({k} as varchar) as key_value, count(*) as occurrences "
    f"from {t} where {k} is not null group by {k} having count(*) > 1"
    for t, k in quality.RAW_KEYS.items()
)


def _dims(star: Star) -> dict[str, DataFrame]:
    return {
        "dim_customer": star.dim_customer,
        "dim_product": star.dim_product,
        "dim_region": star.dim_region,
    }


def check_relationships(spark: SparkSession, folder: str) -> DataFrame:
    """Sales fact lines whose customer, product or location has no dimension row."""
    star = build_star(spark, folder, reads=("customer_id", "product_code", "region_code"))
    return quality.orphans(star.fct_sales, _dims(star))


CHECK_RELATIONSHIPS_SQL = STAR_SQL + """
select f.row_id, 'customer' as relation, f.customer_id as key_value from fct_sales f
where f.customer_id is not null and not exists (select 1 from dim_customer d where d.id = f.customer_id)
union all
select f.row_id, 'product', f.product_id from fct_sales f
where f.product_id is not null and not exists (select 1 from dim_product d where d.id = f.product_id)
union all
select f.row_id, 'region', f.region_id from fct_sales f
where f.region_id is not null and not exists (select 1 from dim_region d where d.id = f.region_id)
"""


def check_quantity_positive(spark: SparkSession, folder: str) -> DataFrame:
    """Lines with a quantity of zero or less."""
    s = build_star(spark, folder, reads=("quantity",))
    return quality.bad_quantity(s.fct_sales)


CHECK_QUANTITY_POSITIVE_SQL = STAR_SQL + "select row_id, quantity from fct_sales where quantity <= 0"


def check_discount_range(spark: SparkSession, folder: str) -> DataFrame:
    """Lines with a discount outside 0 to 1."""
    s = build_star(spark, folder, reads=("discount",))
    return quality.bad_discount(s.fct_sales)


CHECK_DISCOUNT_RANGE_SQL = STAR_SQL + (
    "select row_id, discount from fct_sales where discount < 0 or discount > 1"
)


def check_net_not_above_gross(spark: SparkSession, folder: str) -> DataFrame:
    """Lines whose net sales exceed gross sales."""
    s = build_star(spark, folder, reads=("sales", "discount"))
    return quality.net_above_gross(s.fct_sales)


CHECK_NET_NOT_ABOVE_GROSS_SQL = STAR_SQL + (
    "select row_id, sales, net_sales from fct_sales where net_sales > sales"
)


def check_margin_range(spark: SparkSession, folder: str) -> DataFrame:
    """Lines with a margin beyond plus or minus 100 percent (warn only)."""
    s = build_star(spark, folder, reads=("sales", "profit"))
    return quality.margin_outliers(s.fct_sales)


CHECK_MARGIN_RANGE_SQL = STAR_SQL + (
    "select row_id, profit_margin from fct_sales where profit_margin < -1 or profit_margin > 1"
)


def check_not_future(spark: SparkSession, folder: str) -> DataFrame:
    """Lines dated after the run date."""
    s = build_star(spark, folder, reads=("order_date",))
    return quality.future_orders(s.fct_sales, RUN_DATE)


CHECK_NOT_FUTURE_SQL = STAR_SQL + (
    f"select row_id, order_date from fct_sales where order_date > date '{RUN_DATE}'"
)


def audit_price_by_discount(spark: SparkSession, folder: str) -> DataFrame:
    """Per product, whether the unit price is the same at every discount level."""
    s = build_star(spark, folder, reads=("product_code", "quantity", "sales", "discount"))
    return quality.price_invariance(s.fct_sales)


AUDIT_PRICE_BY_DISCOUNT_SQL = STAR_SQL + """
select product_id, count(distinct discount) as discount_levels, min(unit_price) as min_price,
       max(unit_price) as max_price, min(unit_price) = max(unit_price) as is_constant
from fct_sales where product_id is not null and unit_price is not null
group by 1
"""


def audit_code_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Product and location codes that merge into one key once the prefix is repaired."""
    src = read_sources(spark, folder, ["ecom_product", "ecom_region"])
    return quality.code_collisions(
        {
            "ecom_product": (src["ecom_product"], "product_code", "P"),
            "ecom_region": (src["ecom_region"], "region_code", "R"),
        }
    )


AUDIT_CODE_COLLISIONS_SQL = """
select 'ecom_product' as "table", regexp_replace(product_code, '^P+', 'P') as clean_key,
       count(distinct product_code) as codes
from ecom_product where product_code is not null group by 2 having count(distinct product_code) > 1
union all
select 'ecom_region', regexp_replace(region_code, '^R+', 'R'), count(distinct region_code)
from ecom_region where region_code is not null group by 2 having count(distinct region_code) > 1
"""


def suite_tables(star: Star) -> dict[str, DataFrame]:
    """The twelve tables the declared checks cover, by name."""
    return {
        **{t: star.sources[t] for t in quality.RAW_KEYS},
        "sales_enriched": star.sales_enriched,
        "customer_order_summary": star.customer_order_summary,
        "dim_customer": star.dim_customer,
        "dim_product": star.dim_product,
        "dim_region": star.dim_region,
        "dim_date": star.dim_date,
        "fct_sales": star.fct_sales,
        "fct_customer_summary": star.fct_customer_summary,
    }


def check_suite(spark: SparkSession, folder: str) -> DataFrame:
    """All sixty declared checks: failures and pass or fail per check."""
    return quality.run_checks(suite_tables(build_star(spark, folder)), RUN_DATE)


def source_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Type, rows, nulls, distinct values and key candidacy of every source column."""
    names = ["ecom_sales", "ecom_sales_delta", "ecom_customer", "ecom_product", "ecom_region"]
    return quality.profile(read_sources(spark, folder, names))


def _suite_sql() -> str:
    rules = {
        "quantity_positive": "quantity <= 0",
        "discount_range": "discount < 0 or discount > 1",
        "net_not_above_gross": "net_sales > sales",
        "margin_range": "profit_margin < -1 or profit_margin > 1",
        "not_future": f"order_date > date '{RUN_DATE}'",
    }
    parts = []
    for t, cols in quality.NOT_NULL.items():
        for c in cols:
            parts.append(
                f"select '{t}' as \"table\", 'not_null' as \"check\", '{c}' as \"column\", "
                f"count(*) filter (where {c} is null) as failures from {t}"
            )
    for t, k in quality.UNIQUE.items():
        parts.append(
            f"select '{t}', 'unique', '{k}', (select count(*) from (select {k} from {t} "
            f"where {k} is not null group by {k} having count(*) > 1))"
        )
    for rel, (k, dim) in quality.RELATIONSHIPS.items():
        parts.append(
            f"select 'fct_sales', 'relationship_{rel}', '{k}', count(*) from fct_sales f "
            f"where f.{k} is not null and not exists (select 1 from {dim} d where d.id = f.{k})"
        )
    for rule, cond in rules.items():
        col = quality.RULES[rule][0]
        parts.append(
            f"select 'fct_sales', '{rule}', '{col}', count(*) filter (where {cond}) from fct_sales"
        )
    body = "\nunion all\n".join(parts)
    return STAR_SQL + f"""
, counts as (
{body}
)
select "table", "check", "column",
       case when "check" = 'margin_range' then 'warn' else 'error' end as severity,
       cast(failures as bigint) as failures, failures = 0 as passed
from counts
"""


CHECK_SUITE_SQL = _suite_sql()
"""The sixty declared checks stated one query each, for comparison with the one-pass suite."""


def _profile_sql() -> str:
    from salesmart.sources.schemas import ALL_SCHEMAS

    parts = []
    for t in ["ecom_sales", "ecom_sales_delta", "ecom_customer", "ecom_product", "ecom_region"]:
        for f in ALL_SCHEMAS[t].fields:
            c = f.name
            parts.append(
                f"select '{t}' as \"table\", '{c}' as \"column\", '{f.dataType.simpleString()}' as type, "
                f"count(*) as rows, count(*) filter (where {c} is null) as nulls, "
                f"count(distinct {c}) as distinct_values, "
                f"count(*) filter (where {c} is null) = 0 and count(distinct {c}) = count(*) as is_key "
                f"from {t}"
            )
    return "\nunion all\n".join(parts)


SOURCE_PROFILE_SQL = _profile_sql()


def source_links(spark: SparkSession, folder: str) -> DataFrame:
    """Which source columns refer to which keys of other tables, and how many of their rows find one."""
    sources = read_sources(spark, folder)
    return links.links({**sources, "ecom_sales": distinct_sales(sources["ecom_sales"])})


def _links_sql() -> str:
    from salesmart.sources.schemas import SOURCE_SCHEMAS

    cells = "\nunion all\n".join(
        f"select '{table}' as \"table\", '{field.name}' as \"column\", '{field.dataType.simpleString()}' as type, "
        f"cast({field.name} as varchar) as value from (select {'distinct' if table == 'ecom_sales' else ''} * from {table})"
        for table, schema in SOURCE_SCHEMAS.items()
        for field in schema
    )
    return f"""
with cells as (
{cells}
),
keys as (
    select "table" as key_table, "column" as key_column, type from cells
    group by all having count(*) = count(value) and count(*) = count(distinct value)
),
key_values as (
    select k.*, value from keys k join cells c on c."table" = key_table and c."column" = key_column
)
select c."table", c."column", k.key_table, k.key_column, count(c.value) as rows, count(v.value) as matched_rows,
       count(distinct c.value) as distinct_values, count(distinct v.value) as matched_values,
       count(v.value) / count(c.value) as match_share
from cells c join keys k on k.type = c.type and k.key_table != c."table"
left join key_values v on v.key_table = k.key_table and v.key_column = k.key_column and v.value = c.value
group by all having count(v.value) > 0
"""


SOURCE_LINKS_SQL = _links_sql()
