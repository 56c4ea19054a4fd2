"""Column expressions for the mart: code repair, derived measures, flags.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
Money stays exact decimal; every result type is fixed explicitly so that a
change of input precision cannot silently change an output schema.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NET_SALES_TYPE = "decimal(24,4)"
PROFIT_MARGIN_TYPE = "decimal(20,8)"
UNIT_PRICE_TYPE = "decimal(11,2)"
DISCOUNT_AMOUNT_TYPE = "decimal(20,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def collapse_prefix(code: Column | str, letter: str) -> Column:
    """Collapse a leading run of the upper-case ``letter`` to one.

    'RR0012' and 'RRR0012' become 'R0012'. Case-sensitive, no trimming,
    null stays null, and a repaired code is left unchanged (idempotent).
    """
    if len(letter) != 1 or not letter.isupper():
        raise ValueError(f"prefix letter must be one upper-case letter, got {letter!r}")
    return F.regexp_replace(_col(code), f"^{letter}+", letter)


def net_sales(sales: Column | str = "sales", discount: Column | str = "discount") -> Column:
    """Gross sales less the discount fraction; a null discount counts as 0. Unrounded."""
    value = _col(sales) * (F.lit(1) - F.coalesce(_col(discount), F.lit(0)))
    return value.cast(NET_SALES_TYPE)


def profit_margin(profit: Column | str = "profit", sales: Column | str = "sales") -> Column:
    """Profit over gross sales, rounded half away from zero to 8 places.

    Null when sales is 0 or either input is null. Profit is widened to 12
    decimals before dividing so that the quotient carries enough digits for
    the final rounding to be exact (no double rounding at 8 places).
    """
    quotient = F.try_divide(_col(profit).cast("decimal(20,12)"), _col(sales))
    return F.round(quotient, 8).cast(PROFIT_MARGIN_TYPE)


def unit_price(sales: Column | str = "sales", quantity: Column | str = "quantity") -> Column:
    """Gross sales per unit, rounded half away from zero to 2 places; null when quantity is 0."""
    return F.round(F.try_divide(_col(sales), _col(quantity)), 2).cast(UNIT_PRICE_TYPE)


def discount_amount(sales: Column | str = "sales", discount: Column | str = "discount") -> Column:
    """Money given away: sales times the discount fraction (null as 0), rounded to 2 places."""
    amount = _col(sales) * F.coalesce(_col(discount), F.lit(0))
    return F.round(amount, 2).cast(DISCOUNT_AMOUNT_TYPE)


def is_profitable(profit: Column | str = "profit") -> Column:
    """True when profit is above 0; zero and null profit give false (never null)."""
    return F.coalesce(_col(profit) > 0, F.lit(False))


def full_name(first: Column | str = "first_name", last: Column | str = "last_name") -> Column:
    """First name, one space, last name; null if either part is null."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def age_in_years(birth_date: Column | str, as_of: Column | str) -> Column:
    """Calendar years crossed between birth date and ``as_of`` (not birthdays).

    Born 2000-12-31 gives 26 on 2026-08-01. ``as_of`` is a date literal or column.
    """
    as_of_col = F.to_date(F.lit(as_of)) if isinstance(as_of, str) else as_of
    return (F.year(as_of_col) - F.year(_col(birth_date))).cast("int")


def days_between(start: Column | str, end: Column | str) -> Column:
    """Whole days from ``start`` to ``end`` (positive when end is later)."""
    return F.datediff(_col(end), _col(start)).cast("int")


def is_returning(total_orders: Column | str = "total_orders") -> Column:
    """True when a customer has more than one distinct order; never null."""
    return F.coalesce(_col(total_orders) > 1, F.lit(False))
