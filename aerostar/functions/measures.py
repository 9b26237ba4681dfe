"""Aggregate expressions shared by the reports.

Means are always the exact decimal sum divided by the row count, so a mean
re-aggregated from saved sums and counts equals the mean over the fact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_mean(c: str) -> Column:
    """Exact sum of a decimal column, as a double, over the number of rows; null on no rows."""
    return F.try_divide(F.sum(c).cast("double"), F.count(F.lit(1)).cast("double"))


def mean_of_sums(total: str, rows: str) -> Column:
    """Re-aggregate a mean from saved exact sums and counts."""
    return F.try_divide(F.sum(total).cast("double"), F.sum(rows).cast("double"))


def share_pct(flag_col: str) -> Column:
    """100 x the share of rows whose 0/1 flag is 1; null on no rows."""
    return F.try_divide(
        (F.sum(F.col(flag_col).cast("long")) * 100).cast("double"),
        F.count(F.lit(1)).cast("double"),
    )


def count_flag(flag_col: str) -> Column:
    """Rows whose 0/1 flag is 1."""
    return F.count_if(F.col(flag_col) == 1)
