"""Deeper analyses of the star: yearly customer summaries, segment mix, baskets, filters, code repair, repeat orders, discounts.

Each first reduces the sales lines to the grain that the question needs (orders,
order and product, code), so that windows and joins only see that smaller table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions import measures as m
from salesmart.operators import staging
from salesmart.operators.quality import RULES
from salesmart.operators.reports import REVENUE_TYPE, profit, revenue, share, with_dim

PROFIT_TYPE = "decimal(20,2)"


def customer_year_summary(fct_sales: DataFrame) -> DataFrame:
    """Purchases per customer and year, with the distinct orders up to the end of that year.

    An order with lines in several years counts in each of them, but only once to date.
    """
    dated = fct_sales.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    per_order = dated.groupBy("customer_id", "order_id", F.year("order_date").alias("year")).agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        revenue(),
        profit(),
    )
    first_year = F.min("year").over(Window.partitionBy("customer_id", "order_id"))
    per_year = (
        per_order.withColumn("_new", F.col("order_id").isNotNull() & (F.col("year") == first_year))
        .groupBy("customer_id", "year")
        .agg(
            F.min("first_order_date").alias("first_order_date"),
            F.max("last_order_date").alias("last_order_date"),
            F.count("order_id").alias("orders"),
            F.sum("revenue").cast(REVENUE_TYPE).alias("total_net_sales"),
            F.sum("profit").cast(PROFIT_TYPE).alias("total_profit"),
            F.count_if("_new").alias("_new_orders"),
        )
    )
    so_far = Window.partitionBy("customer_id").orderBy("year").rowsBetween(Window.unboundedPreceding, 0)
    return (
        per_year.withColumn("orders_to_date", F.sum("_new_orders").over(so_far))
        .drop("_new_orders")
        .withColumn("is_returning_customer", m.is_returning("orders_to_date"))
    )


def segment_mix_by_customer(fct_sales: DataFrame) -> DataFrame:
    """Revenue per customer and line segment, with its share of all the customer's revenue."""
    known = fct_sales.where(F.col("customer_id").isNotNull())
    mix = known.groupBy("customer_id", "customer_segment").agg(revenue())
    customer = Window.partitionBy("customer_id")
    return mix.select(
        "customer_id",
        "customer_segment",
        F.count("customer_segment").over(customer).alias("segments"),
        "revenue",
        share("revenue", F.sum("revenue").over(customer)).alias("revenue_share"),
    )


def frequently_bought_together(fct_sales: DataFrame, n: int = 5) -> DataFrame:
    """For each product, the ``n`` others that share the most orders with it.

    Orders are joined with themselves on distinct (order, product) rows. Each pair is
    counted in one direction only and mirrored after counting.
    """
    items = (
        fct_sales.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
        .select("order_id", "product_id")
        .distinct()
    )
    others = items.select("order_id", F.col("product_id").alias("companion_id"))
    pairs = (
        items.join(others, "order_id")
        .where(F.col("product_id") < F.col("companion_id"))
        .groupBy("product_id", "companion_id")
        .agg(F.count(F.lit(1)).alias("orders_together"))
    )
    directions = F.array(
        F.struct("product_id", "companion_id"),
        F.struct(F.col("companion_id").alias("product_id"), F.col("product_id").alias("companion_id")),
    )
    both = pairs.select("orders_together", F.inline(directions))
    best = Window.partitionBy("product_id").orderBy(F.desc("orders_together"), "companion_id")
    top = both.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)
    bought = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("_orders"))
    return top.join(bought, "product_id").select(
        "product_id",
        "rank",
        "companion_id",
        "orders_together",
        share("orders_together", F.col("_orders")).alias("share"),
    )


FILTERS = ["year", "market", "category", "gender"]
"""Dashboard filters, in the order in which a selection names them."""
CODE_BITS = 15
"""Bits that the value of each filter takes in a row's code."""


def _with_code(rows: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Rows with the values of all filters in one number, in which a null is 1 and leaving a filter out would be 0."""
    numbers = [F.coalesce(F.col("year") + 1, F.lit(1))]
    for name in FILTERS[1:]:
        values = dims[name].select(F.col(name).alias(f"_{name}")).dropna().distinct()
        in_order = Window.orderBy(f"_{name}")  # a row a value
        values = values.withColumn(f"_{name}_no", F.row_number().over(in_order) + 1)
        rows = rows.join(F.broadcast(values), F.col(name) == F.col(f"_{name}"), "left")
        numbers.append(F.coalesce(f"_{name}_no", F.lit(1)))
    parts = [F.shiftleft(number.cast("long"), CODE_BITS * place) for place, number in enumerate(numbers)]
    return rows.withColumn("code", reduce(Column.__add__, parts))


def _distinct_by_selection(rows: DataFrame, key: str, name: str) -> DataFrame:
    """How many different keys each selection has.

    The codes of a key are brought together first, so that it counts once per selection without a shuffle of every
    key for every selection.
    """
    kept = [
        sum(((1 << CODE_BITS) - 1) << CODE_BITS * place for place in range(len(FILTERS)) if chosen >> place & 1)
        for chosen in range(1 << len(FILTERS))
    ]
    codes = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.collect_set("code").alias("codes"))
    selections = F.transform("codes", lambda code: F.array(*[code.bitwiseAND(F.lit(bits).cast("long")) for bits in kept]))
    each = codes.select(F.explode(F.array_distinct(F.flatten(selections))).alias("selection"))
    return each.groupBy("selection").agg(F.count(F.lit(1)).alias(name))


def kpis_by_filter(
    fct_sales: DataFrame,
    fct_customer_summary: DataFrame,
    dim_customer: DataFrame,
    dim_product: DataFrame,
    dim_region: DataFrame,
) -> DataFrame:
    """Headline figures for every choice of set filters and combination of their values.

    Returning customers are counted over all time, so only the gender filter reaches them.
    Lines are first summed per order, customer and filter values; the sixteen selections
    are formed from those sums.
    """
    lines = fct_sales.withColumn("year", F.year("order_date"))
    lines = with_dim(lines, dim_region, "region_id", ["market"])
    lines = with_dim(lines, dim_product, "product_id", ["category"])
    per_order = lines.groupBy("year", "market", "category", "order_id", "customer_id").agg(revenue(), profit())
    per_order = with_dim(per_order, dim_customer, "customer_id", ["gender"])
    per_order = _with_code(per_order, {"market": dim_region, "category": dim_product, "gender": dim_customer})
    per_value = per_order.groupBy(*FILTERS, "code").agg(F.sum("revenue").alias("revenue"), F.sum("profit").alias("profit"))
    bits = [
        F.when(F.grouping(f) == 0, F.lit(((1 << CODE_BITS) - 1) << CODE_BITS * place)).otherwise(0).cast("long")
        for place, f in enumerate(FILTERS)
    ]
    figures = per_value.cube(*FILTERS).agg(
        F.concat_ws(",", *(F.when(F.grouping(f) == 0, f) for f in FILTERS)).alias("filters"),
        (F.grouping("gender") == 0).alias("_by_gender"),
        F.min("code").bitwiseAND(reduce(Column.__add__, bits)).alias("selection"),
        F.sum("revenue").cast(REVENUE_TYPE).alias("revenue"),
        F.sum("profit").cast(PROFIT_TYPE).alias("profit"),
    )
    for key, name in (("order_id", "orders"), ("customer_id", "buyers")):
        figures = figures.join(_distinct_by_selection(per_order, key, name), "selection", "left").fillna(0, [name])
    returning = (
        with_dim(
            fct_customer_summary.where(F.col("customer_id").isNotNull() & F.col("is_returning_customer")),
            dim_customer,
            "customer_id",
            ["gender"],
        )
        .cube("gender")
        .agg((F.grouping("gender") == 0).alias("_r_by_gender"), F.count(F.lit(1)).alias("_returning"))
        .withColumnRenamed("gender", "_r_gender")
    )
    same = (F.col("_by_gender") == F.col("_r_by_gender")) & F.col("gender").eqNullSafe(F.col("_r_gender"))
    return figures.join(returning, same, "left").select(
        "filters",
        *FILTERS,
        "revenue",
        "profit",
        "orders",
        "buyers",
        F.coalesce("_returning", F.lit(0)).alias("returning_customers"),
    )


def code_repair_impact(raw_sales: DataFrame, dim_product: DataFrame, dim_region: DataFrame) -> DataFrame:
    """Per code column: lines and revenue whose code was repaired, and what the repair did to them.

    ``unmatched_lines`` still find no dimension row; ``redirected_lines`` had one under
    their original code and now point to another.
    """
    lines = staging.distinct_sales(raw_sales.select("row_id", "region_code", "product_code", "sales", "discount"))
    codes = F.array(
        F.struct(
            F.lit("ecom_region").alias("table"),
            F.col("region_code").alias("code"),
            m.collapse_prefix("region_code", "R").alias("repaired"),
        ),
        F.struct(
            F.lit("ecom_product").alias("table"),
            F.col("product_code").alias("code"),
            m.collapse_prefix("product_code", "P").alias("repaired"),
        ),
    )
    per_code = (
        lines.select(m.net_sales().alias("net_sales"), F.inline(codes))
        .where(F.col("code") != F.col("repaired"))
        .groupBy("table", "code", "repaired")
        .agg(F.count(F.lit(1)).alias("lines"), revenue())
    )
    keys = dim_region.select(F.lit("ecom_region").alias("table"), "id").unionByName(
        dim_product.select(F.lit("ecom_product").alias("table"), "id")
    )
    found = keys.select("table", F.col("id").alias("repaired"), F.lit(True).alias("_found"))
    had = keys.select("table", F.col("id").alias("code"), F.lit(True).alias("_had"))
    matched = per_code.join(found, ["table", "repaired"], "left").join(had, ["table", "code"], "left")

    def row(table: str) -> F.Column:
        here = F.col("table") == table

        def count(which: F.Column) -> F.Column:
            return F.coalesce(F.sum(F.when(which, F.col("lines"))), F.lit(0))

        return F.struct(
            F.lit(table).alias("table"),
            count(here).alias("repaired_lines"),
            F.sum(F.when(here, F.col("revenue"))).cast(REVENUE_TYPE).alias("repaired_revenue"),
            count(here & F.col("_found").isNull()).alias("unmatched_lines"),
            count(here & F.col("_had").isNotNull()).alias("redirected_lines"),
        )

    return matched.agg(F.array(row("ecom_region"), row("ecom_product")).alias("_rows")).select(F.inline("_rows"))


def time_to_second_order(fct_sales: DataFrame, as_of: str) -> DataFrame:
    """Share of customers who have ordered again within so many days of their first order.

    Customers with one order count as at risk until ``as_of`` only, so that new customers do not pass for lost ones
    (the Kaplan-Meier estimate). Lines without customer, order or date, and later ones than ``as_of``, are left out.
    """
    end = F.to_date(F.lit(as_of))
    lines = fct_sales.where(F.col("customer_id").isNotNull() & F.col("order_id").isNotNull() & (F.col("order_date") <= end))
    orders = lines.groupBy("customer_id", "order_id").agg(F.min("order_date").alias("day"))
    by_date = Window.partitionBy("customer_id").orderBy("day", "order_id")
    first_two = orders.withColumn("place", F.row_number().over(by_date)).where("place <= 2")
    again = F.count(F.lit(1)) == 2
    waits = first_two.groupBy("customer_id").agg(
        F.date_diff(F.when(again, F.max("day")).otherwise(end), F.min("day")).alias("days"), again.alias("again")
    )
    per_day = waits.groupBy("days").agg(F.count(F.lit(1)).alias("customers"), F.count_if("again").alias("reordered"))
    # From here on there is one row per number of days.
    left = F.sum("customers").over(Window.orderBy(F.desc("days"))).alias("at_risk")
    steps = per_day.select("days", left, "reordered").where("reordered > 0")
    stayed = F.product(1 - F.col("reordered") / F.col("at_risk")).over(Window.orderBy("days"))
    return steps.withColumn("repeat_share", 1 - stayed)


def discount_effect_by_category(fct_sales: DataFrame, dim_product: DataFrame, as_of: str) -> DataFrame:
    """How margin and units move with the discount, per category, each product compared only with itself.

    The slopes come from within-product covariances, so dear and cheap products do not mix. Lines that
    fail a rule, or lack product, quantity or margin, are left out; no discount counts as 0.
    """
    fails = [F.coalesce(broken(as_of), F.lit(False)) for _, broken in RULES.values()]
    lines = fct_sales.dropna(subset=["product_id", "quantity", "profit_margin"]).where(~reduce(Column.__or__, fails))
    discount = F.coalesce("discount", F.lit(0)).cast("double")
    n = F.count(F.lit(1))
    products = lines.groupBy("product_id").agg(
        n.alias("lines"),
        (n * F.var_pop(discount)).alias("spread"),
        (n * F.covar_pop(discount, F.col("profit_margin").cast("double"))).alias("margin"),
        (n * F.covar_pop(discount, F.col("quantity").cast("double"))).alias("units"),
        (F.min(discount) < F.max(discount)).alias("varied"),
    )
    categories = dim_product.select(F.col("id").alias("product_id"), "category")
    varied = [F.sum(F.when(F.col("varied"), F.col(name))) for name in ("spread", "margin", "units")]
    return products.join(categories, "product_id", "left").groupBy("category").agg(
        F.sum("lines").alias("lines"),
        F.count_distinct("product_id").alias("products"),
        (varied[1] / varied[0]).alias("margin_slope"),
        (varied[2] / varied[0]).alias("units_slope"),
    )
