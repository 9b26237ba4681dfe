"""Calendar expressions for the date dimension and the monthly layout."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(d: str | Column) -> Column:
    """First day of the date's month: the fact's partition value."""
    return F.trunc(F.col(d) if isinstance(d, str) else d, "month")


def iso_day_of_week(d: Column) -> Column:
    """Monday 1 ... Sunday 7."""
    return F.weekday(d) + 1


def calendar_parts(d: Column) -> list[Column]:
    """Day, month, names, quarter, year and weekday parts of a date column."""
    dow = iso_day_of_week(d)
    return [
        F.dayofmonth(d).cast("smallint").alias("day"),
        F.month(d).cast("smallint").alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.quarter(d).cast("smallint").alias("quarter"),
        F.year(d).cast("smallint").alias("year"),
        dow.cast("smallint").alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        dow.isin(6, 7).alias("is_weekend"),
    ]


def yyyymm(d: Column) -> Column:
    """The date's year x 100 + month, as the dashboard names months."""
    return F.year(d) * 100 + F.month(d)
