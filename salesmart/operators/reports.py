"""Dashboard and analysis queries over the star schema.

Revenue always means the sum of ``net_sales`` (sales after discount). Every
query aggregates with built-in functions, so Spark combines partial results
map-side before each shuffle; joins to the product and location dimensions
are broadcast when their measured size allows. Result-sized steps (ranks,
shares, year-over-year lookups) run on the small aggregated output only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.calendar import month_start
from salesmart.operators.ranking import global_row_number

REVENUE_TYPE = "decimal(34,4)"


def revenue() -> Column:
    """Sum of net sales; null when every input is null."""
    return F.sum("net_sales").alias("revenue")


def profit() -> Column:
    return F.sum("profit").alias("profit")


def lines() -> Column:
    return F.count(F.lit(1)).alias("lines")


def _year_month(df: DataFrame, date_col: str = "order_date") -> DataFrame:
    return df.withColumns(
        {"year": F.year(date_col).cast("int"), "month": F.month(date_col).cast("int")}
    )


def mean(c: str) -> Column:
    """Arithmetic mean as a double: the exact decimal sum divided by the count."""
    return F.try_divide(F.sum(c).cast("double"), F.count(c).cast("double"))


def with_dim(fct: DataFrame, dim: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Left-join selected dimension columns on ``fct[key] == dim.id`` (exact text match)."""
    d = dim.select(F.col("id").alias("_dim_id"), *columns)
    return fct.join(d, fct[key] == d["_dim_id"], "left").drop("_dim_id")


def share(numerator: str, total: Column) -> Column:
    return F.try_divide(F.col(numerator).cast("double"), total.cast("double"))


# Headline figures -----------------------------------------------------------


def kpi_overview(fct_sales: DataFrame, dim_customer: DataFrame, parts: int = 8) -> DataFrame:
    """One row: revenue, profit, distinct orders and the number of customers in the dimension.

    Lines are summed per order in ``parts`` tasks. Those without an order_id are dealt by their row_id.
    """
    order = F.coalesce(F.col("order_id"), F.col("row_id").cast("string")).alias("_order")
    lines_ = fct_sales.select(order, F.col("order_id").isNotNull().alias("_known"), "net_sales", "profit")
    orders = lines_.repartition(parts, "_order").groupBy("_order").agg(
        F.sum("net_sales").alias("net_sales"), F.sum("profit").alias("profit"), F.max("_known").alias("_known")
    )
    # Summing sums widens their types.
    totals = [total.cast(orders.schema[name].dataType).alias(new) for total, name, new in ((revenue(), "net_sales", "revenue"), (profit(), "profit", "profit"))]
    facts = orders.agg(*totals, F.count_if("_known").alias("orders"))
    customers = dim_customer.agg(F.count(F.lit(1)).alias("customers"))
    return facts.crossJoin(customers)


# Time ------------------------------------------------------------------------


def monthly_sales_trend(fct_sales: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Revenue per calendar month of the whole calendar; months without lines show 0."""
    months = dim_date.select("year", "month").distinct()
    sales = (
        _year_month(fct_sales.where(F.col("order_date").isNotNull()))
        .groupBy("year", "month")
        .agg(revenue(), lines())
    )
    joined = months.join(sales, ["year", "month"], "left")
    rev = F.when(F.col("lines").isNull(), F.lit(0).cast(REVENUE_TYPE)).otherwise(F.col("revenue"))
    return joined.select("year", "month", rev.alias("revenue")).orderBy("year", "month")


def calendar_drilldown(fct_sales: DataFrame) -> DataFrame:
    """Revenue per month, quarter and year with subtotals and a grand total (rollup)."""
    dated = fct_sales.where(F.col("order_date").isNotNull()).withColumns(
        {
            "year": F.year("order_date").cast("int"),
            "quarter": F.quarter("order_date").cast("int"),
            "month": F.month("order_date").cast("int"),
        }
    )
    rolled = dated.rollup("year", "quarter", "month").agg(revenue(), F.grouping_id().alias("_g"))
    level = (
        F.when(F.col("_g") == 0, "month")
        .when(F.col("_g") == 1, "quarter")
        .when(F.col("_g") == 3, "year")
        .otherwise("total")
    )
    return rolled.select(level.alias("level"), "year", "quarter", "month", "revenue")


def quantity_over_time(fct_sales: DataFrame) -> DataFrame:
    """Units sold per (year, month) of order_date that has lines."""
    dated = _year_month(fct_sales.where(F.col("order_date").isNotNull()))
    return dated.groupBy("year", "month").agg(F.sum("quantity").cast("bigint").alias("units"))


def monthly_category_revenue(fct_sales: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Revenue, profit and lines per (year, month, category); null category is one group."""
    dated = _year_month(fct_sales.where(F.col("order_date").isNotNull()))
    joined = with_dim(dated, dim_product, "product_id", ["category"])
    return joined.groupBy("year", "month", "category").agg(revenue(), profit(), lines())


def revenue_yoy_by_month(fct_sales: DataFrame) -> DataFrame:
    """Monthly revenue beside the same month a year earlier, with growth as a double."""
    monthly = (
        _year_month(fct_sales.where(F.col("order_date").isNotNull()))
        .groupBy("year", "month")
        .agg(revenue())
    )
    prior = monthly.select(
        (F.col("year") + 1).alias("year"), "month", F.col("revenue").alias("prior_revenue")
    )
    joined = monthly.join(prior, ["year", "month"], "left")
    growth = F.when(
        F.col("prior_revenue").isNull() | (F.col("prior_revenue") == 0), F.lit(None)
    ).otherwise(F.col("revenue").cast("double") / F.col("prior_revenue").cast("double") - 1)
    return joined.select("year", "month", "revenue", "prior_revenue", growth.alias("growth"))


# Location and segment --------------------------------------------------------


def sales_by_market_region(fct_sales: DataFrame, dim_region: DataFrame) -> DataFrame:
    joined = with_dim(fct_sales, dim_region, "region_id", ["market", "region"])
    return joined.groupBy("market", "region").agg(revenue(), lines())


def sales_by_country(fct_sales: DataFrame, dim_region: DataFrame) -> DataFrame:
    joined = with_dim(fct_sales, dim_region, "region_id", ["country"])
    return joined.groupBy("country").agg(revenue(), lines())


def sales_by_segment(fct_sales: DataFrame) -> DataFrame:
    """Revenue and lines per segment of the line, compared exactly (no case folding)."""
    return fct_sales.groupBy("customer_segment").agg(revenue(), lines())


def market_segment_matrix(fct_sales: DataFrame, dim_region: DataFrame) -> DataFrame:
    joined = with_dim(fct_sales, dim_region, "region_id", ["market"])
    return joined.groupBy("market", "customer_segment").agg(
        revenue(), profit(), F.count_distinct("order_id").alias("orders")
    )


# Products --------------------------------------------------------------------


def category_performance(fct_sales: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Revenue and profit per (category, sub_category); unmatched lines form (null, null)."""
    joined = with_dim(fct_sales, dim_product, "product_id", ["category", "sub_category"])
    return joined.groupBy("category", "sub_category").agg(revenue(), profit())


def _ranked_top(df: DataFrame, value: str, key: str, n: int) -> DataFrame:
    """The ``n`` rows with the highest ``value`` (nulls last), ties by ``key``; adds rank 1..n."""
    order = [F.col(value).desc_nulls_last(), F.col(key).asc()]
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_products(fct_sales: DataFrame, dim_product: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with the highest revenue (unknown codes included)."""
    per_product = (
        fct_sales.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(revenue())
    )
    top = _ranked_top(per_product, "revenue", "product_id", n)
    named = with_dim(top, dim_product, "product_id", ["product_name"])
    return named.select("rank", "product_id", "product_name", "revenue")


def top_products_per_category(
    fct_sales: DataFrame, dim_product: DataFrame, n: int = 5
) -> DataFrame:
    """Per category, the ``n`` products with the highest revenue; lines without a category left out.

    The window runs over one row per (category, product), bounded by the
    product count, never over sales lines.
    """
    d = dim_product.select(F.col("id").alias("_dim_id"), "category")
    joined = fct_sales.join(d, fct_sales["product_id"] == d["_dim_id"], "inner").where(
        F.col("category").isNotNull()
    )
    per_product = joined.groupBy("category", "product_id").agg(revenue())
    w = Window.partitionBy("category").orderBy(
        F.col("revenue").desc_nulls_last(), F.col("product_id").asc()
    )
    ranked = per_product.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= n).select("category", "rank", "product_id", "revenue")


def discount_by_category(fct_sales: DataFrame, dim_product: DataFrame) -> DataFrame:
    joined = with_dim(fct_sales, dim_product, "product_id", ["category"])
    return joined.groupBy("category").agg(
        F.sum("discount_amount").cast("decimal(30,2)").alias("discount_given")
    )


def discount_vs_margin(fct_sales: DataFrame) -> DataFrame:
    """Per discount level: line count and min, mean (double) and max margin."""
    return fct_sales.groupBy("discount").agg(
        lines(),
        F.min("profit_margin").alias("min_margin"),
        mean("profit_margin").alias("avg_margin"),
        F.max("profit_margin").alias("max_margin"),
    )


def unit_price_comparison(
    fct_sales: DataFrame, dim_product: DataFrame, by: str = "category"
) -> DataFrame:
    """Priced lines and min, mean (double) and max unit price per category, or per product."""
    if by not in ("category", "product"):
        raise ValueError("by must be 'category' or 'product'")
    keys = ["category"] if by == "category" else ["product_id", "product_name"]
    joined = with_dim(fct_sales, dim_product, "product_id", ["category", "product_name"])
    return joined.groupBy(*keys).agg(
        F.count("unit_price").alias("priced_lines"),
        F.min("unit_price").alias("min_price"),
        mean("unit_price").alias("avg_price"),
        F.max("unit_price").alias("max_price"),
    )


def loss_share_by_category(fct_sales: DataFrame, dim_product: DataFrame) -> DataFrame:
    joined = with_dim(fct_sales, dim_product, "product_id", ["category"])
    agg = joined.groupBy("category").agg(
        lines(), F.count_if(~F.col("is_profitable")).alias("loss_lines")
    )
    return agg.withColumn("loss_share", F.col("loss_lines").cast("double") / F.col("lines"))


# Orders ----------------------------------------------------------------------


def order_totals(fct_sales: DataFrame) -> DataFrame:
    """One row per non-null order_id: lines, units, gross, net, discount, profit, date, customer."""
    return (
        fct_sales.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            lines(),
            F.sum("quantity").cast("bigint").alias("units"),
            F.sum("sales").alias("gross"),
            revenue(),
            F.sum("discount_amount").cast("decimal(30,2)").alias("discount_given"),
            profit(),
            F.min("order_date").alias("order_date"),
            F.min("customer_id").alias("customer_id"),
        )
    )


def avg_order_value_by_segment(fct_sales: DataFrame) -> DataFrame:
    """Distinct orders, revenue and mean order value per (year, segment)."""
    lines_ = fct_sales.where(F.col("order_date").isNotNull() & F.col("order_id").isNotNull())
    agg = lines_.withColumn("year", F.year("order_date").cast("int")).groupBy(
        "year", "customer_segment"
    ).agg(F.count_distinct("order_id").alias("orders"), revenue())
    return agg.withColumn(
        "avg_order_value", F.col("revenue").cast("double") / F.col("orders").cast("double")
    )


# Customers -------------------------------------------------------------------


def customer_demographics(dim_customer: DataFrame) -> DataFrame:
    """Customer counts per age band (10 years), gender, income band (25,000) and education."""
    bands = dim_customer.select(
        (F.floor(F.col("age") / 10) * 10).cast("string").alias("age"),
        F.col("gender").alias("gender"),
        (F.floor(F.col("annual_income") / 25000) * 25000).cast("string").alias("income"),
        F.col("edu_level").alias("edu_level"),
    )
    long = bands.unpivot([], ["age", "gender", "income", "edu_level"], "attribute", "bucket")
    return long.groupBy("attribute", "bucket").agg(F.count(F.lit(1)).alias("customers"))


def top_customers(
    fct_customer_summary: DataFrame, dim_customer: DataFrame, n: int = 10
) -> DataFrame:
    """The ``n`` customers with the highest all-time net sales, with their full name."""
    known = fct_customer_summary.where(F.col("customer_id").isNotNull())
    top = _ranked_top(known, "total_net_sales", "customer_id", n)
    named = with_dim(top, dim_customer, "customer_id", ["full_name"])
    return named.select("rank", "customer_id", "full_name", "total_net_sales", "total_orders")


def new_vs_returning(fct_customer_summary: DataFrame) -> DataFrame:
    """Customers and revenue of one-time versus returning buyers, with shares of the total."""
    known = fct_customer_summary.where(F.col("customer_id").isNotNull())
    agg = known.groupBy("is_returning_customer").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("total_net_sales").cast(REVENUE_TYPE).alias("revenue")
    )
    everything = Window.partitionBy()
    return agg.select(
        "is_returning_customer",
        "customers",
        "revenue",
        share("customers", F.sum("customers").over(everything)).alias("customer_share"),
        share("revenue", F.sum("revenue").over(everything)).alias("revenue_share"),
    )


def recency_distribution(fct_customer_summary: DataFrame, width: int = 30) -> DataFrame:
    """Customers per ``width``-day bucket of days since their last order."""
    known = fct_customer_summary.where(
        F.col("customer_id").isNotNull() & F.col("days_since_last_order").isNotNull()
    )
    bucket = F.floor(F.col("days_since_last_order") / width).cast("int")
    agg = known.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("customers"))
    return agg.select("bucket", (F.col("bucket") * width).cast("int").alias("from_days"), "customers")


def order_count_distribution(fct_customer_summary: DataFrame) -> DataFrame:
    """Customers and their share per number of distinct orders."""
    known = fct_customer_summary.where(F.col("customer_id").isNotNull())
    agg = known.groupBy("total_orders").agg(F.count(F.lit(1)).alias("customers"))
    return agg.withColumn(
        "share", share("customers", F.sum("customers").over(Window.partitionBy()))
    )


def customer_cohort_retention(fct_sales: DataFrame) -> DataFrame:
    """Monthly retention per first-order-month cohort.

    Lines are first reduced to distinct (customer, month) pairs, which bounds
    every customer (however many lines they have) by the number of months;
    only that reduced table is windowed by customer.
    """
    active = (
        fct_sales.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .select("customer_id", month_start("order_date").alias("month"))
        .distinct()
    )
    with_cohort = active.withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
    )
    since = F.months_between("month", "cohort_month").cast("int")
    agg = with_cohort.groupBy("cohort_month", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_month")
    )
    return agg.withColumn("cohort_size", size).withColumn(
        "retention", F.col("active_customers").cast("double") / F.col("cohort_size")
    )


def monthly_new_customers(fct_sales: DataFrame, parts: int = 8) -> DataFrame:
    """Customers whose first order falls in each month, with the revenue of that first month.

    Lines are reduced to (customer, month) revenue first, in ``parts`` tasks, so that even a customer
    with very many lines is spread over them.
    """
    dated = fct_sales.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    lines_ = dated.select("customer_id", month_start("order_date").alias("month"), "net_sales")
    per_month = lines_.repartition(parts, "customer_id", "month").groupBy("customer_id", "month").agg(
        F.sum("net_sales").alias("revenue")
    )
    first = per_month.groupBy("customer_id").agg(F.min_by("revenue", "month").alias("revenue"), F.min("month").alias("month"))
    return first.groupBy("month").agg(
        F.count(F.lit(1)).alias("new_customers"), F.sum("revenue").cast(REVENUE_TYPE).alias("first_month_revenue")
    )


def customer_revenue_concentration(fct_customer_summary: DataFrame) -> DataFrame:
    """Revenue per customer decile, biggest buyers first, with each decile's share."""
    known = fct_customer_summary.where(F.col("customer_id").isNotNull()).select(
        "customer_id",
        F.coalesce(F.col("total_net_sales"), F.lit(0).cast(REVENUE_TYPE)).alias("value"),
    )
    ranked = global_row_number(known, [F.col("value").desc(), F.col("customer_id").asc()])
    total = known.agg(F.count(F.lit(1)).alias("_n"))
    decile = F.ceil(F.lit(10) * F.col("rank") / F.col("_n")).cast("int")
    per_decile = (
        ranked.crossJoin(F.broadcast(total))
        .groupBy(decile.alias("decile"))
        .agg(F.count(F.lit(1)).alias("customers"), F.sum("value").cast(REVENUE_TYPE).alias("revenue"))
    )
    return per_decile.withColumn(
        "revenue_share", share("revenue", F.sum("revenue").over(Window.partitionBy()))
    )


# Estimates -------------------------------------------------------------------

APPROX_RSD = 0.01
"""Relative standard deviation asked of the HyperLogLog++ sketches (5% is five sigmas)."""

PERCENTILE_ACCURACY = 10000
"""Rank accuracy of the quantile sketch: rank error about 1/10000 of the values."""


def approx_distinct_customers_by_month(fct_sales: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    dated = _year_month(
        fct_sales.where(F.col("order_date").isNotNull() & F.col("customer_id").isNotNull())
    )
    return dated.groupBy("year", "month").agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("customers_estimate")
    )


def approx_customer_reach_by_country(
    fct_sales: DataFrame, dim_region: DataFrame, rsd: float = APPROX_RSD
) -> DataFrame:
    joined = with_dim(fct_sales, dim_region, "region_id", ["country"])
    return joined.groupBy("country").agg(
        F.approx_count_distinct("order_id", rsd).cast("double").alias("orders_estimate"),
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("customers_estimate"),
    )


def approx_order_value_percentiles(
    fct_sales: DataFrame, dim_region: DataFrame, accuracy: int = PERCENTILE_ACCURACY
) -> DataFrame:
    """Exact order count and estimated p50/p90/p99 of order value per market."""
    joined = with_dim(fct_sales, dim_region, "region_id", ["market"])
    orders = (
        joined.groupBy("order_id", "market")
        .agg(F.sum("net_sales").alias("value"))
        .where(F.col("value").isNotNull())
    )
    agg = orders.groupBy("market").agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx(F.col("value").cast("double"), [0.5, 0.9, 0.99], accuracy).alias("_p"),
    )
    return agg.select(
        "market",
        "orders",
        F.col("_p")[0].alias("p50"),
        F.col("_p")[1].alias("p90"),
        F.col("_p")[2].alias("p99"),
    )
