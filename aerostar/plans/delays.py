"""Jobs that question the delay figures: whether they agree, what caused them and what they broke."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerostar.functions.values import flag, is_missing, number_or_null, parse_date
from aerostar.operators.star import Star
from aerostar.plans.landing import STAR_SQL, landed_cleaned, warehouse_star
from aerostar.plans.modeling import missing_sql
from aerostar.plans.operations import AIRCRAFT_DAY, LEG_ORDER, flights_by_leg
from aerostar.schema import DELAY_CAUSE_COLUMNS
from aerostar.sources.landed import counted_lines, read_landed

DAY_MINUTES = 24 * 60
# Delay causes are reported for flights that arrive at least this late.
CAUSES_FROM_MINUTES = 15
# The causes that can start a chain of late flights.
ROOT_CAUSES = {"carrier": "CarrierDelay", "weather": "WeatherDelay", "nas": "NASDelay", "security": "SecurityDelay"}
# Passengers can change planes when they have this many minutes, and a connection is planned with at most so many.
LEAST_CONNECTION, LONGEST_CONNECTION = 30, 180


def clock_minutes(c: str) -> Column:
    """Minutes since midnight of an hhmm clock time from 0000 to 2400; null for anything else."""
    time = number_or_null(c).try_cast("int")
    return F.when(time.between(0, 2400) & (time % 100 < 60), F.floor(time / 100) * 60 + time % 100).cast("int")


def contradictions(lines: DataFrame) -> DataFrame:
    """By member and rule, how many completed flights have all fields of the rule, and how many break it.

    ``lines`` are landed lines with their text as delivered. Clock times are
    compared around the clock. One pass with one row per member and task shuffled.
    """
    minutes = lambda c: number_or_null(c).cast("decimal(12,2)")
    late = lambda planned, delay, actual: (clock_minutes(planned) + minutes(delay) - clock_minutes(actual)) % DAY_MINUTES
    causes = sum((F.coalesce(minutes(c), F.lit(0)) for c in DELAY_CAUSE_COLUMNS), F.lit(0))
    # What is left over where the fields of a rule agree is 0; it is null where the rule has nothing to check.
    left_over = {
        "departure": late("CRSDepTime", "DepDelay", "DepTime"),
        "arrival": late("CRSArrTime", "ArrDelay", "ArrTime"),
        "duration": minutes("TaxiOut") + minutes("AirTime") + minutes("TaxiIn") - minutes("ActualElapsedTime"),
        "causes": F.when(minutes("ArrDelay") >= CAUSES_FROM_MINUTES, causes - minutes("ArrDelay")),
    }
    completed = lines.where(parse_date("FlightDate").isNotNull() & (flag("Cancelled") == 0) & (flag("Diverted") == 0))
    counts = completed.select("member_id", *[x.alias(rule) for rule, x in left_over.items()]).groupBy("member_id").agg(
        *[F.struct(F.lit(rule).alias("rule"), F.count(rule).alias("checked"),
                   F.count_if(F.col(rule) != 0).alias("contradictory")).alias(rule) for rule in left_over])
    return counts.select("member_id", F.inline(F.array(*left_over))).where("checked > 0")


def contradictory_delay_fields(spark: SparkSession, input_dir: str) -> DataFrame:
    """Deliveries whose delay fields contradict each other, so that figures built on them are not trusted blindly."""
    return contradictions(counted_lines(*read_landed(spark, input_dir)))


def root_causes(cleaned: DataFrame) -> DataFrame:
    """Each airline's late-aircraft minutes, charged to the causes of the flight that began the chain.

    A flight carries on a chain when it waited for its aircraft and the flight
    before it arrived late. What no flight explains is charged to ``unknown``.
    Minutes are summed as decimals, so the order of the rows does not matter.
    """
    airline, waited = "IATA_Code_Marketing_Airline", "LateAircraftDelay"
    legs = flights_by_leg(cleaned, ("ArrDelay", waited, *ROOT_CAUSES.values()), (airline,))
    own = {c: F.greatest(F.col(c), F.lit(0)).alias(c) for c in (waited, *ROOT_CAUSES.values())}
    day = Window.partitionBy(*AIRCRAFT_DAY).orderBy(*LEG_ORDER)
    carries_on = (F.col(waited) > 0) & (F.coalesce(F.lag("ArrDelay").over(day), F.lit(0)) > 0)
    flights = legs.select(*AIRCRAFT_DAY, *LEG_ORDER, airline, *own.values(), carries_on.alias("carries_on"))
    first = F.last(F.when(~F.col("carries_on"), F.struct(*ROOT_CAUSES.values())), ignorenulls=True).over(day)
    begun = sum((F.col(f"first.{c}") for c in ROOT_CAUSES.values()), F.lit(0)).cast("double")
    known = F.col("carries_on") & (begun > 0)

    def charged(share: Column) -> Column:
        return F.sum((F.col(waited).cast("double") * share).cast("decimal(28,12)")).cast("double")

    rows = [F.struct(F.lit(cause).alias("cause"), F.sum(c).cast("double").alias("direct_minutes"),
                     charged(F.when(known, F.col(f"first.{c}").cast("double") / begun).otherwise(0.0)).alias("late_aircraft_minutes"))
            for cause, c in ROOT_CAUSES.items()]
    rows.append(F.struct(F.lit("unknown").alias("cause"), F.lit(0.0).alias("direct_minutes"),
                         charged(F.when(known, 0.0).otherwise(1.0)).alias("late_aircraft_minutes")))
    return flights.withColumn("first", first).groupBy(F.col(airline).alias("airline_code")).agg(
        F.array(*rows).alias("causes")).select("airline_code", F.inline("causes"))


def late_aircraft_root_causes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Charge late-aircraft minutes to what delayed the first flight of the chain, not to the aircraft."""
    return root_causes(landed_cleaned(spark, input_dir, extra_text=("Tail_Number", "CRSDepTime")))


def broken_connections(cleaned: DataFrame) -> DataFrame:
    """Planned connections by airline and airport, and how many of them the delays made impossible.

    ``cleaned`` carries CRSDepTime and CRSArrTime as text. Arrivals and
    departures with equal times and places are counted together first. They meet
    by airline, airport and a span of time as long as a connection can be, so a
    busy airport's flights are only compared with those of the same hours.
    """
    airline = F.col("IATA_Code_Marketing_Airline")
    leaves, lands = clock_minutes("CRSDepTime"), clock_minutes("CRSArrTime")
    midnight = F.unix_date("FlightDate").cast("long") * DAY_MINUTES
    # Incomplete flights are dropped after the copies: a filter on the clock times before them would
    # repeat their parsing many times over, in more code than the JVM compiles.
    flights = cleaned.where((F.col("Cancelled") == 0) & (F.col("Diverted") == 0)).select(
        "member_id", "line_no", airline.alias("airline_code"), "Origin", "Dest", "DepDelay", "ArrDelay",
        (midnight + leaves).alias("departure"),
        (midnight + lands + F.when(lands < leaves, DAY_MINUTES).otherwise(0)).alias("arrival"),
    ).dropDuplicates(["member_id", "line_no"]).dropna()
    span = LONGEST_CONNECTION - LEAST_CONNECTION + 1
    slot = F.floor((F.col("arrival") + LEAST_CONNECTION) / span)
    arrivals = flights.groupBy(
        "airline_code", F.col("Dest").alias("airport_code"), F.col("Origin").alias("came_from"), "arrival",
        F.col("ArrDelay").alias("arrived_late")).agg(F.count(F.lit(1)).alias("arrivals"))
    departures = flights.groupBy(
        "airline_code", F.col("Origin").alias("airport_code"), F.col("Dest").alias("goes_to"), "departure",
        F.col("DepDelay").alias("left_late")).agg(F.count(F.lit(1)).alias("departures"))
    pairs = arrivals.withColumn("slot", F.explode(F.array(slot, slot + 1))).join(
        departures.withColumn("slot", F.floor(F.col("departure") / span)), ["airline_code", "airport_code", "slot"]
    ).where((F.col("departure") - F.col("arrival")).between(LEAST_CONNECTION, LONGEST_CONNECTION)
            & (F.col("came_from") != F.col("goes_to")))
    many = F.col("arrivals") * F.col("departures")
    left = F.col("departure") + F.col("left_late") - F.col("arrival") - F.col("arrived_late")
    return pairs.groupBy("airline_code", "airport_code").agg(
        F.sum(many).alias("connections"), F.sum(F.when(left < LEAST_CONNECTION, many).otherwise(0)).alias("missed"))


def missed_connections(spark: SparkSession, input_dir: str) -> DataFrame:
    """Where late flights break connections, by airline and connecting airport."""
    return broken_connections(landed_cleaned(spark, input_dir, extra_text=("CRSDepTime", "CRSArrTime")))


def like_for_like(star: Star) -> DataFrame:
    """Mean arrival delay of each airline, as flown and as if it had flown every flight.

    A linear model gives each airline, origin, destination and month an effect,
    with the squared effects as penalty. It needs only the flights and minutes of
    every pair of those values. Spark sums these up, and the equations have one row for
    each airline, month and airport role, however many flights there are.
    """
    factors = ("airline_key", "origin_key", "dest_key", "flight_month")
    cells = star.fact.groupBy(*factors).agg(F.count(F.lit(1)).alias("flights"), F.sum("arr_delay").alias("minutes"))
    value = lambda c: (F.unix_date(c) if c == "flight_month" else F.col(c)).cast("int")
    pairs = [F.struct(F.lit(i).alias("a"), value(x).alias("a_value"), F.lit(j).alias("b"), value(y).alias("b_value"))
             for i, x in enumerate(factors) for j, y in enumerate(factors) if i <= j]
    sums = cells.select("flights", "minutes", F.inline(F.array(*pairs))).groupBy("a", "a_value", "b", "b_value").agg(
        F.sum("flights").alias("flights"), F.sum("minutes").cast("double").alias("minutes")).toPandas()
    schema = "airline_key int, flights long, avg_arr_delay double, adjusted_arr_delay double"
    own = sums[(sums.a == sums.b) & (sums.a_value == sums.b_value)].sort_values(["a", "a_value"])
    place = {key: i for i, key in enumerate(zip(own.a, own.a_value), start=1)}
    flights, airlines = own.flights.to_numpy(float), int((own.a == 0).sum())
    total = flights[:airlines].sum()
    equations = np.zeros((len(own) + 1, len(own) + 1))
    rows, columns = ([place[key] for key in zip(sums[x], sums[f"{x}_value"])] for x in "ab")
    equations[rows, columns] = equations[columns, rows] = sums.flights
    equations[0, 1:] = equations[1:, 0] = flights
    equations[0, 0] = total
    equations[np.arange(1, len(equations)), np.arange(1, len(equations))] += 1
    result = []
    if total:
        minutes = own.minutes.to_numpy(float)
        constant, *effects = np.linalg.solve(equations, np.append(minutes[:airlines].sum(), minutes))
        others = np.dot(flights[airlines:], effects[airlines:]) / total
        result = [(int(key), int(n), float(m / n), float(constant + effect + others)) for key, n, m, effect in
                  zip(own.a_value, flights[:airlines], minutes, effects)]
    spark = star.fact.sparkSession
    return F.broadcast(spark.createDataFrame(result, schema)).join(star.dim_airline, "airline_key").select(
        "airline_code", "flights", "avg_arr_delay", "adjusted_arr_delay")


def airline_delay_like_for_like(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare airlines as if all flew the same airports in the same months."""
    return like_for_like(warehouse_star(spark, input_dir))


# ---------------------------------------------------------------------------
# Reference SQL over the landing tables.

def _clock_sql(c: str) -> str:
    number = f"TRY_CAST(TRUNC(TRY_CAST({c} AS DOUBLE)) AS INTEGER)"
    return f"CASE WHEN {number} BETWEEN 0 AND 2400 AND {number} % 100 < 60 THEN {number} // 100 * 60 + {number} % 100 END"


def _raw_sql(*columns: str) -> str:
    return ", ".join(f"CASE WHEN NOT {missing_sql(c)} THEN {c} END AS {c}" for c in columns)


_MINUTES_SQL = {c: f"TRY_CAST({c} AS DECIMAL(12,2))" for c in (
    "DepDelay", "ArrDelay", "TaxiOut", "AirTime", "TaxiIn", "ActualElapsedTime", *DELAY_CAUSE_COLUMNS)}

CONTRADICTORY_DELAY_FIELDS_SQL = STAR_SQL + f""",
raw AS (
  SELECT l.member_id, {_raw_sql("CRSDepTime", "DepTime", "CRSArrTime", "ArrTime", *_MINUTES_SQL)}
  FROM lines l JOIN (SELECT DISTINCT member_id, line_no FROM cleaned WHERE Cancelled = 0 AND Diverted = 0) c
    ON l.member_id = c.member_id AND l.line_no = c.line_no
),
rules AS (
  SELECT member_id, 'departure' AS rule,
    ({_clock_sql("CRSDepTime")} + {_MINUTES_SQL["DepDelay"]} - ({_clock_sql("DepTime")})) % 1440 AS off FROM raw
  UNION ALL SELECT member_id, 'arrival',
    ({_clock_sql("CRSArrTime")} + {_MINUTES_SQL["ArrDelay"]} - ({_clock_sql("ArrTime")})) % 1440 FROM raw
  UNION ALL SELECT member_id, 'duration', {_MINUTES_SQL["TaxiOut"]} + {_MINUTES_SQL["AirTime"]}
    + {_MINUTES_SQL["TaxiIn"]} - {_MINUTES_SQL["ActualElapsedTime"]} FROM raw
  UNION ALL SELECT member_id, 'causes', {" + ".join(f"COALESCE({_MINUTES_SQL[c]}, 0)" for c in DELAY_CAUSE_COLUMNS)}
    - {_MINUTES_SQL["ArrDelay"]} FROM raw WHERE {_MINUTES_SQL["ArrDelay"]} >= 15
)
SELECT member_id, rule, COUNT(*) AS checked, COUNT(*) FILTER (WHERE off <> 0) AS contradictory
FROM rules WHERE off IS NOT NULL GROUP BY ALL"""

MISSED_CONNECTIONS_SQL = STAR_SQL + f""",
raw AS (SELECT DISTINCT member_id, line_no, {_raw_sql("CRSDepTime", "CRSArrTime")} FROM lines),
clocks AS (SELECT member_id, line_no, {_clock_sql("CRSDepTime")} AS leaves, {_clock_sql("CRSArrTime")} AS lands FROM raw),
flights AS (
  SELECT DISTINCT c.member_id, c.line_no, IATA_Code_Marketing_Airline AS airline_code, Origin, Dest, DepDelay, ArrDelay,
    epoch(FlightDate) // 60 + leaves AS departure,
    epoch(FlightDate) // 60 + lands + CASE WHEN lands < leaves THEN 1440 ELSE 0 END AS arrival
  FROM cleaned c JOIN clocks k ON c.member_id = k.member_id AND c.line_no = k.line_no
  WHERE Cancelled = 0 AND Diverted = 0 AND leaves IS NOT NULL AND lands IS NOT NULL
)
SELECT a.airline_code, a.Dest AS airport_code, COUNT(*) AS connections,
  COUNT(*) FILTER (WHERE b.departure + b.DepDelay - a.arrival - a.ArrDelay < 30) AS missed
FROM flights a JOIN flights b ON a.airline_code = b.airline_code AND a.Dest = b.Origin AND a.Origin <> b.Dest
  AND b.departure BETWEEN a.arrival + 30 AND a.arrival + 180
GROUP BY ALL"""
