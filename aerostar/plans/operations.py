"""Jobs about how delay arises: over an aircraft's day, and between take-off and arrival."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerostar.config import range_partitions
from aerostar.functions.measures import exact_mean
from aerostar.functions.values import flag, is_missing, number_or_zero, parse_date
from aerostar.operators.joins import lookup_join
from aerostar.operators.star import Star
from aerostar.plans.landing import STAR_SQL, landed_cleaned, warehouse_star
from aerostar.plans.modeling import missing_sql
from aerostar.sources.landed import counted_lines, read_landed

# Flights before this day teach the forecast; it is made for those from this day on.
FORECAST_START = "2024-01-01"
# What is known of a flight when it takes off.
TAKE_OFF_FEATURES = {"dep_delay": "DepDelay", "taxi_out": "TaxiOut", "distance": "Distance"}

# An aircraft's day, and the order of its flights.
AIRCRAFT_DAY = ("Tail_Number", "FlightDate")
LEG_ORDER = ("CRSDepTime", "member_id", "line_no")
# Stored bytes of landed lines whose flights one task sorts: some hundred thousand lines.
STORED_BYTES_PER_PART = 16 << 20


def flights_by_leg(cleaned: DataFrame, minutes: tuple[str, ...], carried: tuple[str, ...] = ()) -> DataFrame:
    """Completed flights, numbered by their turn in their aircraft's day as ``leg``.

    ``cleaned`` carries Tail_Number and CRSDepTime as text. The rows are dealt
    out once, by aircraft and day, in parts that stay small however much has
    landed. One sort of each part gives the turns and brings the copies of a
    line together, of which one is kept. ``minutes`` are kept as decimals and
    ``carried`` as they are.
    """
    flown = cleaned.where(
        (F.col("Cancelled") == 0) & (F.col("Diverted") == 0)
        & F.col("Tail_Number").isNotNull() & F.col("CRSDepTime").isNotNull()
    ).select(*AIRCRAFT_DAY, *LEG_ORDER, *carried, *[F.col(c).cast("decimal(9,2)").alias(c) for c in minutes])
    parts = range_partitions(flown, STORED_BYTES_PER_PART)
    turns = Window.partitionBy(*AIRCRAFT_DAY).orderBy(*LEG_ORDER)
    legs = flown.repartition(parts, *AIRCRAFT_DAY).select(
        "*", F.dense_rank().over(turns).alias("leg"), F.lag(F.struct(*LEG_ORDER)).over(turns).alias("before"))
    return legs.where(~F.struct(*LEG_ORDER).eqNullSafe(F.col("before"))).drop("before")


def delay_by_leg(cleaned: DataFrame) -> DataFrame:
    """Mean delays by a flight's turn in its aircraft's day."""
    delays = {"avg_dep_delay": "DepDelay", "avg_arr_delay": "ArrDelay", "avg_late_aircraft_delay": "LateAircraftDelay"}
    return flights_by_leg(cleaned, tuple(delays.values())).groupBy("leg").agg(
        F.count(F.lit(1)).alias("flights"), *[exact_mean(c).alias(name) for name, c in delays.items()])


def delay_build_up_by_leg(spark: SparkSession, input_dir: str) -> DataFrame:
    """Mean delays of an aircraft's first, second and later flights of the day."""
    return delay_by_leg(landed_cleaned(spark, input_dir, extra_text=("Tail_Number", "CRSDepTime")))


def disruption_by_day(star: Star, days: int = 28) -> DataFrame:
    """Disrupted departures of each airport and day, and how many its previous ``days`` days let expect.

    A flight is disrupted when it is cancelled or diverted. The facts are summed up
    by airport and day first, so the window runs over one row for each.
    """
    disrupted = (F.col("cancelled") == 1) | (F.col("diverted") == 1)
    daily = star.fact.groupBy("origin_key", "flight_date").agg(
        F.count(F.lit(1)).alias("flights"), F.count_if(disrupted).alias("disrupted"))
    before = Window.partitionBy("origin_key").orderBy(F.unix_date("flight_date")).rangeBetween(-days, -1)
    expected = F.col("flights") * F.sum("disrupted").over(before) / F.sum("flights").over(before)
    codes = star.dim_airport.select(F.col("airport_key").alias("origin_key"), F.col("airport_code").alias("origin_code"))
    return lookup_join(daily.withColumn("expected_disrupted", expected), codes, "origin_key").select(
        "origin_code", "flight_date", "flights", "disrupted", "expected_disrupted")


def daily_disruption_by_airport(spark: SparkSession, input_dir: str) -> DataFrame:
    """The days on which an airport's operations broke down, measured by its own previous four weeks."""
    return disruption_by_day(warehouse_star(spark, input_dir))


def flights_for_forecast(lines: DataFrame) -> DataFrame:
    """Completed flights with both delays recorded, copies of a line once, and what was known at take-off."""
    return lines.where(
        parse_date("FlightDate").isNotNull() & (flag("Cancelled") == 0) & (flag("Diverted") == 0)
        & ~is_missing("ArrDelay") & ~is_missing("DepDelay")
    ).select(
        "member_id", "line_no", parse_date("FlightDate").alias("flight_date"),
        number_or_zero("ArrDelay").alias("arr_delay"),
        *[number_or_zero(source).alias(name) for name, source in TAKE_OFF_FEATURES.items()],
    ).dropDuplicates(["member_id", "line_no"])


def forecast_delays(flights: DataFrame, start: str = FORECAST_START) -> DataFrame:
    """Arrival delay of flights from ``start`` on, by a linear model of the flights before it.

    Without earlier flights the departure delay is the forecast.
    """
    starts = F.lit(start).cast("date")
    past, coming = flights.where(F.col("flight_date") < starts), flights.where(F.col("flight_date") >= starts)
    if past.isEmpty():
        predicted = coming.withColumn("predicted_arr_delay", F.col("dep_delay"))
    else:
        # The normal equations need one pass over the flights, summed up in the tasks.
        model = Pipeline(stages=[
            VectorAssembler(inputCols=list(TAKE_OFF_FEATURES), outputCol="features"),
            LinearRegression(labelCol="arr_delay", predictionCol="predicted_arr_delay", solver="normal"),
        ]).fit(past)
        predicted = model.transform(coming)
    return predicted.select("member_id", "line_no", "arr_delay", "predicted_arr_delay")


def arrival_delay_forecast(spark: SparkSession, input_dir: str) -> DataFrame:
    """Forecast the arrival delay of every flight from 2024 on at its take-off, learning from 2023."""
    return forecast_delays(flights_for_forecast(counted_lines(*read_landed(spark, input_dir))))


# ---------------------------------------------------------------------------
# Reference SQL over the landing tables.

DELAY_BUILD_UP_BY_LEG_SQL = STAR_SQL + f""",
norm_times AS (
  SELECT member_id, line_no, CASE WHEN NOT {missing_sql('CRSDepTime')} THEN CRSDepTime END AS CRSDepTime FROM lines
),
flown AS (
  SELECT DISTINCT c.Tail_Number, c.FlightDate, f.CRSDepTime, c.member_id, c.line_no, c.DepDelay, c.ArrDelay,
    c.LateAircraftDelay
  FROM cleaned c JOIN norm_times f ON c.member_id = f.member_id AND c.line_no = f.line_no
  WHERE c.Cancelled = 0 AND c.Diverted = 0 AND c.Tail_Number IS NOT NULL AND f.CRSDepTime IS NOT NULL
),
legs AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY Tail_Number, FlightDate ORDER BY CRSDepTime, member_id, line_no)
    AS INTEGER) AS leg FROM flown
)
SELECT leg, COUNT(*) AS flights, CAST(SUM(CAST(DepDelay AS DECIMAL(9,2))) AS DOUBLE) / COUNT(*) AS avg_dep_delay,
  CAST(SUM(CAST(ArrDelay AS DECIMAL(9,2))) AS DOUBLE) / COUNT(*) AS avg_arr_delay,
  CAST(SUM(CAST(LateAircraftDelay AS DECIMAL(9,2))) AS DOUBLE) / COUNT(*) AS avg_late_aircraft_delay
FROM legs GROUP BY leg"""

DAILY_DISRUPTION_BY_AIRPORT_SQL = STAR_SQL + """
, daily AS (
  SELECT a.airport_code AS origin_code, f.flight_date, COUNT(*) AS flights,
    COUNT(*) FILTER (WHERE f.cancelled = 1 OR f.diverted = 1) AS disrupted
  FROM fact f JOIN dim_airport a ON f.origin_key = a.airport_key GROUP BY ALL)
SELECT d.origin_code, d.flight_date, d.flights, d.disrupted,
  d.flights * SUM(e.disrupted) / SUM(e.flights) AS expected_disrupted
FROM daily d LEFT JOIN daily e ON e.origin_code = d.origin_code
  AND e.flight_date BETWEEN d.flight_date - 28 AND d.flight_date - 1
GROUP BY d.origin_code, d.flight_date, d.flights, d.disrupted"""
