"""Derived tables that serve one question each without scanning the whole fact.

* ``airline_delay_summary``: exact delay sums and counts per month and
  airline key; per-airline means re-aggregate from it as sum / count.
* ``clustered_fact``: the fact sorted by date and airline inside each month,
  so a one-day, one-airline lookup reads few row groups.
* ``cancelled_flights_table``: the few cancelled flights, narrow, for the
  most-cancelled-origins question.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostar.config import range_partitions
from aerostar.functions.measures import mean_of_sums
from aerostar.operators.filters import filter_cancelled

# Storage order of the clustered fact; the trailing key splits a very busy day and airline over tasks.
CLUSTER_ORDER = ("flight_month", "flight_date", "airline_key", "flight_key")


def airline_delay_summary(fact: DataFrame) -> DataFrame:
    """Exact arr_delay sum and fact count per (flight_month, airline_key)."""
    return fact.groupBy("flight_month", "airline_key").agg(
        F.sum("arr_delay").cast("decimal(17,2)").alias("arr_delay_sum"),
        F.count(F.lit(1)).alias("flights"),
    )


def avg_delay_from_summary(summary: DataFrame) -> DataFrame:
    """Mean arrival delay per airline key re-aggregated from the summary (sum / count, not a mean of means)."""
    return summary.groupBy("airline_key").agg(mean_of_sums("arr_delay_sum", "flights").alias("avg_arr_delay")).orderBy(
        F.desc("avg_arr_delay"), F.asc("airline_key")
    )


def clustered_fact(fact: DataFrame, partitions: int | None = None) -> DataFrame:
    """The fact range-partitioned and sorted by flight_month, flight_date, airline_key.

    Written partitioned by flight_month, each month's files then hold its rows
    in date and airline order, and each task holds one contiguous range, so a
    hot month, or even a hot day and airline, spreads over several tasks.
    """
    n = partitions or range_partitions(fact)
    return fact.repartitionByRange(n, *CLUSTER_ORDER).sortWithinPartitions(*CLUSTER_ORDER)


def write_clustered_fact(fact: DataFrame, path: str) -> None:
    clustered_fact(fact).write.mode("overwrite").partitionBy("flight_month").parquet(path)


def cancelled_flights_table(fact: DataFrame) -> DataFrame:
    """Cancelled facts, narrow: flight_key, origin_key, flight_date, flight_month."""
    return filter_cancelled(fact).select("flight_key", "origin_key", "flight_date", "flight_month")


def top_cancelled_origin_keys_from_table(cancelled: DataFrame, k: int = 20) -> DataFrame:
    """The k origin keys with most cancellations, answered from the cancelled-flights table."""
    counts = cancelled.groupBy("origin_key").agg(F.count(F.lit(1)).alias("cancellations"))
    return counts.orderBy(F.desc("cancellations"), F.asc("origin_key")).limit(k)
