"""Declared schemas of the source tables.

The loader reads every source with these schemas, so extra source columns
are ignored and a type change at the source fails loudly instead of
propagating. Every column is nullable on purpose: bad rows must reach the
checks rather than fail the read.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(10, 2)
COORD = DecimalType(10, 6)

SALES_COLUMNS = [
    "row_id",
    "order_id",
    "order_date",
    "customer_id",
    "segment",
    "region_code",
    "product_code",
    "quantity",
    "sales",
    "discount",
    "profit",
]

ECOM_SALES = StructType(
    [
        StructField("row_id", LongType()),
        StructField("order_id", StringType()),
        StructField("order_date", DateType()),
        StructField("customer_id", StringType()),
        StructField("segment", StringType()),
        StructField("region_code", StringType()),
        StructField("product_code", StringType()),
        StructField("quantity", IntegerType()),
        StructField("sales", MONEY),
        StructField("discount", MONEY),
        StructField("profit", MONEY),
    ]
)

ECOM_SALES_DELTA = StructType(
    [StructField("batch_id", IntegerType()), StructField("extracted_at", TimestampType())]
    + list(ECOM_SALES.fields)
)

ECOM_SALES_LOG = StructType(
    [
        StructField("change_id", LongType()),
        StructField("updated_at", TimestampType()),
        StructField("is_deleted", BooleanType()),
    ]
    + list(ECOM_SALES.fields)
)

ECOM_CUSTOMER = StructType(
    [
        StructField("customer_id", StringType()),
        StructField("first_name", StringType()),
        StructField("last_name", StringType()),
        StructField("birth_date", DateType()),
        StructField("marital_status", StringType()),
        StructField("gender", StringType()),
        StructField("email_address", StringType()),
        StructField("annual_income", IntegerType()),
        StructField("education_level", StringType()),
        StructField("occupation", StringType()),
        StructField("home_owner", StringType()),
    ]
)

ECOM_PRODUCT = StructType(
    [
        StructField("product_code", StringType()),
        StructField("product", StringType()),
        StructField("category", StringType()),
        StructField("subcategory", StringType()),
    ]
)

ECOM_REGION = StructType(
    [
        StructField("region_code", StringType()),
        StructField("city", StringType()),
        StructField("state", StringType()),
        StructField("country", StringType()),
        StructField("country_latitude", COORD),
        StructField("country_longitude", COORD),
        StructField("region", StringType()),
        StructField("market", StringType()),
    ]
)

SOURCE_SCHEMAS: dict[str, StructType] = {
    "ecom_sales": ECOM_SALES,
    "ecom_customer": ECOM_CUSTOMER,
    "ecom_product": ECOM_PRODUCT,
    "ecom_region": ECOM_REGION,
}
"""The four tables of the daily full load."""

ALL_SCHEMAS: dict[str, StructType] = {
    **SOURCE_SCHEMAS,
    "ecom_sales_delta": ECOM_SALES_DELTA,
    "ecom_sales_log": ECOM_SALES_LOG,
}

KEYS: dict[str, str] = {
    "ecom_sales": "row_id",
    "ecom_customer": "customer_id",
    "ecom_product": "product_code",
    "ecom_region": "region_code",
}
"""Declared primary key of each source table."""
