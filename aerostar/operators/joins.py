"""Joins of a large table to a small lookup table.

A lookup side is broadcast only behind a size check; a larger one is joined
by shuffle, where adaptive execution can still split skewed keys. When the
lookup side is a plain scan of stored files (only filters and projections on
top), Spark's statistics bound its size by the bytes of those files, and that
bound is checked against Spark's broadcast threshold without running a job.
Anything else (aggregates, joins, staged data) has its rows counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerostar.config import broadcast_row_limit


# Plan nodes whose size estimate is not bounded by the files they read.
_UNBOUNDED_NODES = ("Aggregate", "Join", "Generate", "Window", "Expand", "LogicalRDD", "Union", "LocalRelation",
                    "Range", "Sample", "Repartition", "Sort")


def scanned_bytes(df: DataFrame) -> int | None:
    """Bytes of the stored files a plain file scan reads, or None for any other plan."""
    plan = df._jdf.queryExecution().optimizedPlan()
    text = plan.toString()
    if "Relation" not in text or any(node in text for node in _UNBOUNDED_NODES):
        return None
    return int(str(plan.stats().sizeInBytes()))


def broadcast_byte_limit(spark) -> int:
    """Spark's own broadcast threshold in bytes (-1 when broadcasting is switched off)."""
    return int(spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold())


def fits_broadcast(small: DataFrame, limit: int | None = None) -> bool:
    """True when the table is small enough to broadcast.

    A plain file scan is judged by the bytes it reads against Spark's broadcast
    threshold; any other table must have at most ``limit`` rows (the session's
    limit by default), which a small counting job checks. Nothing is broadcast
    when the session switches broadcasting off.
    """
    spark = small.sparkSession
    scanned = scanned_bytes(small)
    threshold = broadcast_byte_limit(spark)
    if threshold < 0:
        return False
    if scanned is not None and scanned <= threshold:
        return True
    limit = broadcast_row_limit(spark) if limit is None else limit
    return small.limit(limit + 1).count() <= limit


def lookup_join(
    large: DataFrame,
    small: DataFrame,
    on: str | list[str] | Column,
    how: str = "inner",
    limit: int | None = None,
) -> DataFrame:
    """Join ``large`` to ``small``, broadcasting ``small`` when its size is within the limit."""
    side = F.broadcast(small) if fits_broadcast(small, limit) else small
    return large.join(side, on, how)
