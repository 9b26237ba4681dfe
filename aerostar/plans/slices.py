"""Fact slices the dashboard's filters produce, over the stored star.

Every slice states its month range on the partition column, so the scan
reads only the month folders the slice touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostar.operators import filters
from aerostar.plans.landing import STAR_SQL, warehouse_star
from aerostar.plans.reports import DRILL_AIRLINE, DRILL_DAY, RANGE_END, RANGE_START

# The dashboard's saved month selection: July 2023.
SAVED_SELECTION = ((2023, 7),)
# The airline codes of the airline-and-origin slice.
SLICE_AIRLINES = ("Q7", "KX")
# How many of the busiest origins the airline-and-origin slice keeps.
SLICE_TOP_ORIGINS = 3


def filter_date_range(spark: SparkSession, input_dir: str) -> DataFrame:
    """Facts of 2024 Q1, both ends inclusive, reading only those month partitions."""
    fact = filters.filter_date_range(warehouse_star(spark, input_dir).fact, RANGE_START, RANGE_END)
    return fact.select("flight_key", "flight_date", "airline_key", "origin_key", "dest_key", "arr_delay",
                       "cancelled", "flight_month")


def filter_day_airline(spark: SparkSession, input_dir: str) -> DataFrame:
    """Facts of airline Q7 on 2024-01-15, reading only the January 2024 partition."""
    star = warehouse_star(spark, input_dir)
    fact = filters.filter_day_airline(star.fact, star.dim_airline, DRILL_DAY, DRILL_AIRLINE)
    return fact.select("flight_key", "flight_date", "airline_key", "origin_key", "dest_key", "arr_delay", "cancelled")


def filter_cancelled(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cancelled flights only."""
    return filters.filter_cancelled(warehouse_star(spark, input_dir).fact).select(
        "flight_key", "flight_date", "origin_key", "cancellation_code", "arr_delay"
    )


def filter_selected_months(spark: SparkSession, input_dir: str) -> DataFrame:
    """Facts of the saved selection (July 2023), reading only that partition."""
    fact = filters.filter_selected_months(warehouse_star(spark, input_dir).fact, SAVED_SELECTION)
    return fact.select("flight_key", "flight_date", "airline_key", "arr_delay", "cancelled", "flight_month")


def busiest_origins(fact: DataFrame, dim_airport: DataFrame, k: int) -> DataFrame:
    """The k airport codes with the most facts as origin; ties by code."""
    per_key = fact.groupBy("origin_key").agg(F.count(F.lit(1)).alias("flights"))
    codes = per_key.join(
        dim_airport.select(F.col("airport_key").alias("origin_key"), "airport_code"), "origin_key"
    )
    return codes.orderBy(F.desc("flights"), F.asc("airport_code")).limit(k).select("airport_code")


def filter_airline_origin(spark: SparkSession, input_dir: str) -> DataFrame:
    """Facts of airlines Q7 and KX from the three busiest origins in 2024 Q1."""
    star = warehouse_star(spark, input_dir)
    # Three codes: fetched once, then plain filter values.
    origins = [row[0] for row in busiest_origins(star.fact, star.dim_airport, SLICE_TOP_ORIGINS).collect()]
    return filters.filter_airline_origin(
        star.fact, star.dim_airline, star.dim_airport, SLICE_AIRLINES, origins, RANGE_START, RANGE_END
    )


_Q1 = f"flight_date BETWEEN DATE '{RANGE_START}' AND DATE '{RANGE_END}'"

FILTER_DATE_RANGE_SQL = STAR_SQL + f"""
SELECT flight_key, flight_date, airline_key, origin_key, dest_key, arr_delay, cancelled, flight_month
FROM fact WHERE {_Q1}"""

FILTER_DAY_AIRLINE_SQL = STAR_SQL + f"""
SELECT flight_key, flight_date, airline_key, origin_key, dest_key, arr_delay, cancelled
FROM fact JOIN dim_airline USING (airline_key)
WHERE flight_date = DATE '{DRILL_DAY}' AND airline_code = '{DRILL_AIRLINE}'"""

FILTER_CANCELLED_SQL = STAR_SQL + """
SELECT flight_key, flight_date, origin_key, cancellation_code, arr_delay FROM fact WHERE cancelled = 1"""

FILTER_SELECTED_MONTHS_SQL = STAR_SQL + """
SELECT flight_key, flight_date, airline_key, arr_delay, cancelled, flight_month
FROM fact WHERE year(flight_date) = 2023 AND month(flight_date) = 7"""

FILTER_AIRLINE_ORIGIN_SQL = STAR_SQL + f""",
busiest AS (
  SELECT a.airport_code FROM fact f JOIN dim_airport a ON f.origin_key = a.airport_key
  GROUP BY a.airport_code ORDER BY COUNT(*) DESC, a.airport_code LIMIT {SLICE_TOP_ORIGINS}
)
SELECT f.flight_key, f.flight_date, l.airline_code, o.airport_code AS origin_code, f.arr_delay, f.cancelled
FROM fact f JOIN dim_airline l ON f.airline_key = l.airline_key
JOIN dim_airport o ON f.origin_key = o.airport_key
WHERE l.airline_code IN ('Q7', 'KX') AND o.airport_code IN (SELECT airport_code FROM busiest) AND {_Q1}"""
