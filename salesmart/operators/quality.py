"""Data-quality checks, audits and column profiles.

A check returns the violating rows (or counts them); an empty result means it
passes. A null makes a comparison unknown, so nulls pass the range rules.
``run_checks`` evaluates every declared check with one grouped aggregation
per table (not-null counts, duplicate keys and row rules together) plus one
anti join per relationship, instead of one query per check.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from salesmart.functions.measures import collapse_prefix
from salesmart.operators.staging import split_by_keys, split_repeated

# Row rules on the sales fact ---------------------------------------------------


def bad_quantity(fct: DataFrame) -> DataFrame:
    """Lines with quantity 0 or less (zero fails)."""
    return fct.where(F.col("quantity") <= 0).select("row_id", "quantity")


def bad_discount(fct: DataFrame) -> DataFrame:
    """Lines whose discount lies outside 0 to 1 (both ends pass)."""
    return fct.where((F.col("discount") < 0) | (F.col("discount") > 1)).select("row_id", "discount")


def net_above_gross(fct: DataFrame) -> DataFrame:
    """Lines whose net sales exceed gross sales (a negative discount)."""
    return fct.where(F.col("net_sales") > F.col("sales")).select("row_id", "sales", "net_sales")


def margin_outliers(fct: DataFrame) -> DataFrame:
    """Lines with a margin below -1 or above 1, flagged for review."""
    cond = (F.col("profit_margin") < -1) | (F.col("profit_margin") > 1)
    return fct.where(cond).select("row_id", "profit_margin")


def future_orders(fct: DataFrame, as_of: str) -> DataFrame:
    """Lines dated after the run date ``as_of``."""
    return fct.where(F.col("order_date") > F.to_date(F.lit(as_of))).select("row_id", "order_date")


RULES: dict[str, tuple[str, callable]] = {
    "quantity_positive": ("quantity", lambda as_of: F.col("quantity") <= 0),
    "discount_range": ("discount", lambda as_of: (F.col("discount") < 0) | (F.col("discount") > 1)),
    "net_not_above_gross": ("net_sales", lambda as_of: F.col("net_sales") > F.col("sales")),
    "margin_range": (
        "profit_margin",
        lambda as_of: (F.col("profit_margin") < -1) | (F.col("profit_margin") > 1),
    ),
    "not_future": ("order_date", lambda as_of: F.col("order_date") > F.to_date(F.lit(as_of))),
}
"""The five business rules on the sales fact: tested column and violation condition."""

WARN_ONLY = {"margin_range"}
"""Rules that report without failing the run."""

# Declared checks ---------------------------------------------------------------

NOT_NULL: dict[str, list[str]] = {
    "ecom_customer": ["customer_id", "first_name", "last_name", "annual_income"],
    "ecom_sales": ["row_id", "order_id", "order_date", "customer_id", "region_code", "product_code"],
    "ecom_product": ["product_code", "product", "category"],
    "ecom_region": ["region_code", "region", "city", "market"],
    "sales_enriched": [
        "row_id",
        "order_id",
        "order_date",
        "customer_id",
        "customer_segment",
        "region_id",
        "product_id",
        "sales",
        "profit",
        "net_sales",
    ],
    "customer_order_summary": [
        "customer_id",
        "first_order_date",
        "last_order_date",
        "total_orders",
        "total_net_sales",
        "total_profit",
    ],
    "dim_customer": ["id"],
    "dim_product": ["id", "product_name"],
    "dim_region": ["id"],
    "dim_date": ["date_day"],
    "fct_sales": ["row_id"],
    "fct_customer_summary": ["customer_id"],
}
"""Columns declared not null, per table (40 checks)."""

UNIQUE: dict[str, str] = {
    "ecom_customer": "customer_id",
    "ecom_sales": "row_id",
    "ecom_product": "product_code",
    "ecom_region": "region_code",
    "sales_enriched": "row_id",
    "customer_order_summary": "customer_id",
    "dim_customer": "id",
    "dim_product": "id",
    "dim_region": "id",
    "dim_date": "date_day",
    "fct_sales": "row_id",
    "fct_customer_summary": "customer_id",
}
"""Columns declared unique, per table (12 checks)."""

RELATIONSHIPS: dict[str, tuple[str, str]] = {
    "customer": ("customer_id", "dim_customer"),
    "product": ("product_id", "dim_product"),
    "region": ("region_id", "dim_region"),
}
"""Sales fact key -> dimension it must find (3 checks)."""

RAW_NOT_NULL = {t: NOT_NULL[t] for t in ("ecom_customer", "ecom_sales", "ecom_product", "ecom_region")}
RAW_KEYS = {t: UNIQUE[t] for t in ("ecom_sales", "ecom_customer", "ecom_product", "ecom_region")}


def null_counts(tables: dict[str, DataFrame], declared: dict[str, list[str]] = RAW_NOT_NULL) -> DataFrame:
    """One row per declared (table, column): rows where it is null, and whether that is zero."""
    parts = []
    for table, columns in declared.items():
        counts = tables[table].agg(
            *[F.count_if(F.col(c).isNull()).alias(c) for c in columns]
        )
        parts.append(
            counts.unpivot([], columns, "column", "null_rows").select(
                F.lit(table).alias("table"), "column", "null_rows"
            )
        )
    out = _union(parts)
    return out.withColumn("passed", F.col("null_rows") == 0)


def duplicate_keys(tables: dict[str, DataFrame], keys: dict[str, str] = RAW_KEYS) -> DataFrame:
    """Non-null key values occurring in two or more rows: table, key_value (text), occurrences."""
    parts = []
    for table, key in keys.items():
        counted = (
            tables[table]
            .where(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1)
        )
        parts.append(
            counted.select(
                F.lit(table).alias("table"), F.col(key).cast("string").alias("key_value"), "occurrences"
            )
        )
    return _union(parts)


def orphans(fct: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Fact lines whose non-null key finds no dimension row: row_id, relation, key_value."""
    parts = []
    for relation, (key, dim_name) in RELATIONSHIPS.items():
        ids = dims[dim_name].select(F.col("id").alias("_id"))
        missing = fct.where(F.col(key).isNotNull()).join(
            ids, F.col(key) == F.col("_id"), "left_anti"
        )
        parts.append(
            missing.select("row_id", F.lit(relation).alias("relation"), F.col(key).alias("key_value"))
        )
    return _union(parts)


def price_invariance(fct: DataFrame) -> DataFrame:
    """Per product: distinct discount levels, min and max unit price, whether the price is constant."""
    priced = fct.where(F.col("product_id").isNotNull() & F.col("unit_price").isNotNull())
    agg = priced.groupBy("product_id").agg(
        F.count_distinct("discount").alias("discount_levels"),
        F.min("unit_price").alias("min_price"),
        F.max("unit_price").alias("max_price"),
    )
    return agg.withColumn("is_constant", F.col("min_price") == F.col("max_price"))


def code_collisions(dims: dict[str, tuple[DataFrame, str, str]]) -> DataFrame:
    """Codes that become one key once a repeated prefix is collapsed.

    ``dims`` maps a table name to (DataFrame, code column, prefix letter).
    """
    parts = []
    for table, (df, column, letter) in dims.items():
        clean = (
            df.where(F.col(column).isNotNull())
            .groupBy(collapse_prefix(column, letter).alias("clean_key"))
            .agg(F.count_distinct(column).alias("codes"))
            .where(F.col("codes") > 1)
        )
        parts.append(clean.select(F.lit(table).alias("table"), "clean_key", "codes"))
    return _union(parts)


# The whole suite in one pass per table -------------------------------------------


@dataclass(frozen=True)
class Check:
    table: str
    check: str
    column: str
    severity: str = "error"


def declared_checks() -> list[Check]:
    """All 60 declared checks: 40 not-null, 12 unique, 3 relationships, 5 rules."""
    checks = [Check(t, "not_null", c) for t, cols in NOT_NULL.items() for c in cols]
    checks += [Check(t, "unique", c) for t, c in UNIQUE.items()]
    checks += [Check("fct_sales", f"relationship_{r}", k) for r, (k, _) in RELATIONSHIPS.items()]
    checks += [
        Check("fct_sales", rule, col, "warn" if rule in WARN_ONLY else "error")
        for rule, (col, _) in RULES.items()
    ]
    return checks


def table_counts(table: str, df: DataFrame, as_of: str) -> DataFrame:
    """One row of (check, column, failures) for every not-null, unique and rule check of a table.

    Rows are grouped by the unique key once; null counts and rule violations
    are summed from the per-key groups, and keys with more than one row are
    the unique check's failures.
    """
    key = UNIQUE[table]
    flags: dict[str, Column] = {f"not_null:{c}": F.count_if(F.col(c).isNull()) for c in NOT_NULL[table]}
    if table == "fct_sales":
        flags.update({f"{r}:{col}": F.count_if(cond(as_of)) for r, (col, cond) in RULES.items()})
    names = list(flags)
    safe = {n: f"_f{i}" for i, n in enumerate(names)}
    per_key = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("_rows"), *[flags[n].alias(safe[n]) for n in names]
    )
    totals = per_key.agg(
        *[F.sum(safe[n]).cast("bigint").alias(safe[n]) for n in names],
        F.count_if(F.col(key).isNotNull() & (F.col("_rows") > 1)).alias("_dups"),
    )
    stacked = [
        F.struct(F.lit(n.split(":")[0]).alias("check"), F.lit(n.split(":")[1]).alias("column"),
                 F.coalesce(F.col(safe[n]), F.lit(0)).cast("bigint").alias("failures"))
        for n in names
    ]
    stacked.append(
        F.struct(F.lit("unique").alias("check"), F.lit(key).alias("column"),
                 F.col("_dups").cast("bigint").alias("failures"))
    )
    return totals.select(F.explode(F.array(*stacked)).alias("c")).select(
        F.lit(table).alias("table"), "c.check", "c.column", "c.failures"
    )


def row_tests(table: str, as_of: str) -> dict[tuple[str, str], Column]:
    """The checks that a row of the table can fail on its own: (check, column) and when it does."""
    tests = {("not_null", column): F.col(column).isNull() for column in NOT_NULL[table]}
    if table == "fct_sales":
        tests |= {(rule, column): broken(as_of) for rule, (column, broken) in RULES.items()}
    return tests


def failing_rows(
    table: str, df: DataFrame, tables: dict[str, DataFrame], as_of: str, counts: dict[str, int] | None = None
) -> DataFrame:
    """The rows of a table that fail its declared checks: table, check, column, row_key and value, as text.

    Rows that share their key and fail the same check show once, with the smallest value. A repeated key fails
    ``unique`` once. ``tables`` holds the dimensions that the sales fact must find. ``counts`` may tell how many
    rows fail each of ``row_tests``, named "check column"; those that no row fails are not looked for.
    """
    key = UNIQUE[table]
    tests = {test: broken for test, broken in row_tests(table, as_of).items() if not counts or counts[" ".join(test)]}

    def failure(check: str, column: str) -> list[Column]:
        return [F.lit(check).alias("check"), F.lit(column).alias("column"), F.col(column).cast("string").alias("value")]

    row_key = F.col(key).cast("string").alias("row_key")
    # Of whole-number keys, only those that may be repeated are counted one by one.
    suspects = split_repeated(df, key)[1] if df.schema[key].dataType == LongType() else df
    repeated = suspects.where(F.col(key).isNotNull()).groupBy(key).count().where("count > 1")
    parts = [repeated.select(row_key, *failure("unique", key))]
    if tests:
        failures = F.array(*[F.when(broken, F.struct(*failure(*test))) for test, broken in tests.items()])
        parts.append(df.select(row_key, F.inline(F.array_compact(failures))))
    if table == "fct_sales":
        for column, dimension in RELATIONSHIPS.values():
            ids = tables[dimension].select(F.col("id").alias("_id"))
            # Each key is looked up once; only lines whose key may be missing are looked up themselves.
            missing = df.select(column).distinct().join(ids, F.col(column) == F.col("_id"), "left_anti")
            suspects = split_by_keys(df, column, missing)[1].where(F.col(column).isNotNull())
            orphaned = suspects.join(ids, F.col(column) == F.col("_id"), "left_anti")
            parts.append(orphaned.select(row_key, *failure("relationships", column)))
    found = _union(parts).groupBy("check", "column", "row_key").agg(F.min("value").alias("value"))
    return found.select(F.lit(table).alias("table"), "check", "column", "row_key", "value")


def run_checks(tables: dict[str, DataFrame], as_of: str) -> DataFrame:
    """Evaluate all declared checks: table, check, column, severity, failures, passed."""
    parts = [table_counts(t, tables[t], as_of) for t in UNIQUE]
    for relation, (key, dim_name) in RELATIONSHIPS.items():
        ids = tables[dim_name].select(F.col("id").alias("_id"))
        missing = (
            tables["fct_sales"]
            .where(F.col(key).isNotNull())
            .join(ids, F.col(key) == F.col("_id"), "left_anti")
            .agg(F.count(F.lit(1)).alias("failures"))
        )
        parts.append(
            missing.select(
                F.lit("fct_sales").alias("table"),
                F.lit(f"relationship_{relation}").alias("check"),
                F.lit(key).alias("column"),
                "failures",
            )
        )
    counts = _union(parts)
    severity = F.when(F.col("check").isin(list(WARN_ONLY)), "warn").otherwise("error")
    return counts.select(
        "table", "check", "column", severity.alias("severity"), "failures",
        (F.col("failures") == 0).alias("passed"),
    )


# Profiles ------------------------------------------------------------------------


def profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per (table, column): type, rows, nulls, distinct non-null values, and whether it could be a key.

    Each column is profiled by its own aggregation, so each reads one column
    from the Parquet scan and needs one distinct-count shuffle of that column;
    all of them run as one job.
    """
    parts = []
    for table, df in tables.items():
        for field in df.schema.fields:
            c = F.col(field.name)
            stats = df.agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_if(c.isNull()).alias("nulls"),
                F.count_distinct(c).alias("distinct_values"),
            )
            parts.append(
                stats.select(
                    F.lit(table).alias("table"),
                    F.lit(field.name).alias("column"),
                    F.lit(field.dataType.simpleString()).alias("type"),
                    "rows",
                    "nulls",
                    "distinct_values",
                    ((F.col("nulls") == 0) & (F.col("distinct_values") == F.col("rows"))).alias("is_key"),
                )
            )
    return _union(parts)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
