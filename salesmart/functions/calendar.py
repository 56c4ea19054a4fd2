"""Calendar columns: year, quarter and month labels, month truncation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# English three-letter month abbreviations, January to December, as the
# calendar labels them.
MONTH_NAMES = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def month_start(day: Column | str) -> Column:
    """First day of the day's month, as a date; null stays null."""
    c = F.col(day) if isinstance(day, str) else day
    return F.trunc(c, "month")


def month_name(day: Column | str) -> Column:
    """Three-letter English month abbreviation ('Jan' to 'Dec'), locale independent."""
    c = F.col(day) if isinstance(day, str) else day
    names = F.array(*[F.lit(n) for n in MONTH_NAMES])
    return F.element_at(names, F.month(c))


def with_calendar(df: DataFrame, date_col: str = "date_day") -> DataFrame:
    """Add year, quarter, quarter_name ('Q1'), month and month_name to a day column."""
    d = F.col(date_col)
    return df.select(
        "*",
        F.year(d).cast("int").alias("year"),
        F.quarter(d).cast("int").alias("quarter"),
        F.concat(F.lit("Q"), F.quarter(d).cast("string")).alias("quarter_name"),
        F.month(d).cast("int").alias("month"),
        month_name(d).alias("month_name"),
    )
