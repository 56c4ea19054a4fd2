"""Staging: rename the raw columns to project names and repair sales codes.

Staged tables are lazy DataFrames (views): nothing is stored, and later
models read them through Catalyst, which inlines and prunes them.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.calendar import month_start
from salesmart.functions.measures import collapse_prefix


def stage_customer(raw: DataFrame) -> DataFrame:
    """Customers with project column names; every value copied unchanged."""
    return raw.select(
        F.col("customer_id").alias("id"),
        "first_name",
        "last_name",
        "birth_date",
        "marital_status",
        "gender",
        F.col("email_address").alias("email"),
        "annual_income",
        F.col("education_level").alias("edu_level"),
        "occupation",
        "home_owner",
    )


def stage_product(raw: DataFrame) -> DataFrame:
    """Products renamed; the key is not repaired, so legacy codes stay separate rows."""
    return raw.select(
        F.col("product_code").alias("id"),
        F.col("product").alias("product_name"),
        "category",
        F.col("subcategory").alias("sub_category"),
    )


def stage_region(raw: DataFrame) -> DataFrame:
    """Locations with the key renamed; nothing else changes."""
    return raw.select(
        F.col("region_code").alias("id"),
        "city",
        "state",
        "country",
        "country_latitude",
        "country_longitude",
        "region",
        "market",
    )


BITMAP_WORDS = 1 << 20
"""Size, in words of 64 bits, of the bitmap that tells which keys may be repeated."""


def repeated_keys(rows: DataFrame, key: str) -> DataFrame:
    """The values of a whole-number ``key`` that occur more than once, null aside.

    Eight neighbouring keys are counted in one number, seven bits each, so keys that were given out one after the other take an
    eighth of the groups. If more than 127 rows share such a number, all its eight keys are returned.
    """
    step = F.call_function("shiftleft", F.lit(1).cast("long"), (F.col(key).bitwiseAND(F.lit(7)) * 7).cast("int"))
    counted = rows.where(F.col(key).isNotNull()).groupBy(F.shiftright(key, 3).alias("_eight")).agg(
        F.count(F.lit(1)).alias("_n"), F.try_sum(step).alias("_counts")
    )
    # Only where a key is repeated does a count use more than its lowest bit.
    more = F.lit(sum(126 << 7 * place for place in range(8)))
    some = counted.where((F.col("_n") > 127) | (F.col("_counts").bitwiseAND(more) != 0))
    each = some.select("*", F.explode(F.array(*map(F.lit, range(8)))).alias("_place"))
    count = F.call_function("shiftright", F.col("_counts"), F.col("_place") * 7).bitwiseAND(F.lit(127))
    found = each.where((F.col("_n") > 127) | (count > 1))
    return found.select(F.call_function("shiftleft", F.col("_eight"), F.lit(3)).bitwiseOR(F.col("_place").cast("long")).alias(key))


def split_by_keys(rows: DataFrame, key: str, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Two parts of ``rows``: those whose ``key`` is surely not in the column ``key`` of ``keys``, and the others.

    Each of ``keys`` sets a bit in a bitmap of bounded size, by which rows are told apart where they are read, so none is
    shuffled. Keys that share a bit with one of ``keys`` go with it to the second part, as do null keys.
    """
    place = F.xxhash64(key)
    word, bit = F.pmod(F.shiftright(place, 6), F.lit(BITMAP_WORDS)), place.bitwiseAND(F.lit(63)).cast("int")
    keys = keys.select(F.col(key).cast(rows.schema[key].dataType))
    bitmap = keys.groupBy(word.alias("_word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("_bits"))
    marked = rows.join(F.broadcast(bitmap), word == F.col("_word"), "left")
    found = F.col(key).isNull() | F.coalesce(F.getbit("_bits", bit) == 1, F.lit(False))
    return marked.where(~found).select(rows.columns), marked.where(found).select(rows.columns)


def split_repeated(rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Two parts of ``rows``: those whose ``key``, a long, occurs once, and the others, by ``split_by_keys``.

    Only counts of keys are shuffled to find the repeated ones.
    """
    return split_by_keys(rows, key, repeated_keys(rows, key))


def distinct_sales(raw: DataFrame) -> DataFrame:
    """Sales lines with exact repeated rows (a replayed extraction) kept once.

    Equal rows share their row_id, so only lines with a repeated row_id are compared as a whole.
    """
    single, repeated = split_repeated(raw, "row_id")
    return single.unionByName(repeated.distinct())


def stage_sales(raw: DataFrame, reads: Collection[str] | None = None) -> DataFrame:
    """Sales lines, repeated rows once, with repeated R/P code prefixes collapsed.

    ``region_id`` and ``product_id`` are the repaired codes; the repair is
    case-sensitive and keeps nulls and unknown codes as they are. Rows with
    equal row_id are copies, so a caller that needs only some source columns
    names them in ``reads``: the others are null and are neither scanned nor
    shuffled.
    """
    if reads is None:
        lines = distinct_sales(raw)
    else:
        kept = {"row_id", *reads}
        lines = distinct_sales(raw.select(*(f.name for f in raw.schema if f.name in kept))).select(
            *(F.col(f.name) if f.name in kept else F.lit(None).cast(f.dataType).alias(f.name) for f in raw.schema)
        )
    return repair_codes(lines)


def repair_codes(lines: DataFrame) -> DataFrame:
    """Sales lines that hold no repeated rows, staged one by one."""
    return lines.select(
        "row_id",
        "order_id",
        "order_date",
        "customer_id",
        "segment",
        collapse_prefix("region_code", "R").alias("region_id"),
        collapse_prefix("product_code", "P").alias("product_id"),
        "quantity",
        "sales",
        "discount",
        "profit",
    )


def in_month_order(lines: DataFrame) -> DataFrame:
    """Lines range-partitioned on (order month, row_id), so that files written from them cover few months and keys.

    Later scans then skip row groups by their order_date and row_id statistics. Done before a join or
    a derived column widens the lines, it shuffles the least.
    """
    return lines.repartitionByRange(month_start("order_date"), "row_id")
