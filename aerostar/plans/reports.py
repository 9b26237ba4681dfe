"""Delay and cancellation reports over the stored star of a landing folder.

Each job takes the session and the landing folder, makes sure the warehouse
holds the star of that landing (see ``landing.warehouse_star``) and runs one
report over the month-partitioned Parquet tables. Date-bounded reports read
only the month folders their range touches.

Each ``*_SQL`` constant states the same report in plain SQL over the landing
tables, for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerostar.operators import analytics
from aerostar.plans.landing import STAR_SQL, landed_cleaned, warehouse_star

# The first quarter of 2024: the range the dashboard's date filter and the range reports use.
RANGE_START = "2024-01-01"
RANGE_END = "2024-03-31"
# The drill-down's saved day and airline code.
DRILL_DAY = "2024-01-15"
DRILL_AIRLINE = "Q7"


def avg_delay_by_airline_key(spark: SparkSession, input_dir: str) -> DataFrame:
    """Mean arrival delay per airline key over all facts, worst first."""
    return analytics.avg_delay_by_airline_key(warehouse_star(spark, input_dir).fact)


def avg_delay_by_airline_key_range(spark: SparkSession, input_dir: str) -> DataFrame:
    """Mean arrival delay per airline key in 2024 Q1, reading only those three months."""
    return analytics.avg_delay_by_airline_key_range(warehouse_star(spark, input_dir).fact, RANGE_START, RANGE_END)


def avg_delay_by_airline(spark: SparkSession, input_dir: str) -> DataFrame:
    """Mean arrival delay per airline name, worst first: which airline arrives latest."""
    return analytics.avg_delay_by_airline(warehouse_star(spark, input_dir))


def avg_delay_by_airline_range(spark: SparkSession, input_dir: str) -> DataFrame:
    """Mean arrival delay per airline name in 2024 Q1, worst first."""
    return analytics.avg_delay_by_airline_range(warehouse_star(spark, input_dir), RANGE_START, RANGE_END)


def top_delayed_airlines(spark: SparkSession, input_dir: str) -> DataFrame:
    """The ten airlines with the highest mean arrival delay, rounded to two places."""
    return analytics.top_delayed_airlines(warehouse_star(spark, input_dir), 10)


def daily_delay_by_airline(spark: SparkSession, input_dir: str) -> DataFrame:
    """Mean arrival delay per day and airline name in 2024 Q1, for the delay line chart."""
    return analytics.daily_delay_by_airline(warehouse_star(spark, input_dir), RANGE_START, RANGE_END)


def day_airline_drilldown(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flights and mean arrival delay of airline Q7 on 2024-01-15, the dashboard drill-down."""
    return analytics.day_airline_drilldown(warehouse_star(spark, input_dir), DRILL_DAY, DRILL_AIRLINE)


def monthly_delay_trend(spark: SparkSession, input_dir: str) -> DataFrame:
    """Mean arrival delay per calendar year and month."""
    return analytics.monthly_delay_trend(warehouse_star(spark, input_dir).fact)


def monthly_delay_trend_by_origin_state(spark: SparkSession, input_dir: str) -> DataFrame:
    """Mean arrival delay per month and origin state."""
    return analytics.monthly_delay_trend_by_origin_state(warehouse_star(spark, input_dir))


def delay_causes_by_quarter(spark: SparkSession, input_dir: str) -> DataFrame:
    """Mean minutes of four delay causes per quarter number, long form."""
    return analytics.delay_causes_by_quarter(warehouse_star(spark, input_dir).fact)


def delay_cause_minutes_by_quarter(spark: SparkSession, input_dir: str) -> DataFrame:
    """Total minutes of the five delay causes per quarter number, long form."""
    return analytics.delay_cause_minutes_by_quarter(warehouse_star(spark, input_dir).fact)


def arrival_delay_distribution(spark: SparkSession, input_dir: str) -> DataFrame:
    """Facts per 15-minute bin of arrival delay."""
    return analytics.arrival_delay_distribution(warehouse_star(spark, input_dir).fact, 15)


def top_cancelled_origin_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    """The 20 origin keys with the most cancelled flights."""
    return analytics.top_cancelled_origin_keys(warehouse_star(spark, input_dir).fact, 20)


def top_cancelled_airports(spark: SparkSession, input_dir: str) -> DataFrame:
    """The 20 origin airports (code, state name) with the most cancelled flights."""
    return analytics.top_cancelled_airports(warehouse_star(spark, input_dir), 20)


def kpi_total_flights(spark: SparkSession, input_dir: str) -> DataFrame:
    """Headline count of flights, cancelled ones included."""
    return analytics.kpi_total_flights(warehouse_star(spark, input_dir).fact)


def kpi_avg_delay(spark: SparkSession, input_dir: str) -> DataFrame:
    """Headline mean arrival delay."""
    return analytics.kpi_avg_delay(warehouse_star(spark, input_dir).fact)


def kpi_cancelled_pct(spark: SparkSession, input_dir: str) -> DataFrame:
    """Headline share of cancelled flights, 0-100."""
    return analytics.kpi_cancelled_pct(warehouse_star(spark, input_dir).fact)


def monthly_airline_scorecard(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per month and airline name: flights, mean arrival delay, cancelled share."""
    return analytics.monthly_airline_scorecard(warehouse_star(spark, input_dir))


def quarterly_airline_delay_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Mean arrival delay per year, quarter and airline name, ranked within the quarter."""
    return analytics.quarterly_airline_delay_report(warehouse_star(spark, input_dir))


def origin_cancellation_rate(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per origin airport: departures, cancellations, cancelled share."""
    return analytics.origin_cancellation_rate(warehouse_star(spark, input_dir))


def cancellation_reasons_by_month(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cancelled flights per month and cancellation code."""
    return analytics.cancellation_reasons_by_month(warehouse_star(spark, input_dir).fact)


def route_delay_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flights, mean arrival delay and cancellations per directed route."""
    return analytics.route_delay_summary(warehouse_star(spark, input_dir))


def arrival_delay_percentiles_approx(spark: SparkSession, input_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of arrival delay per airline name."""
    return analytics.arrival_delay_percentiles_approx(warehouse_star(spark, input_dir))


def distinct_aircraft_approx(spark: SparkSession, input_dir: str) -> DataFrame:
    """Approximate distinct tail numbers per airline code and month, from the cleaned lines."""
    return analytics.distinct_aircraft_approx(landed_cleaned(spark, input_dir, extra_text=("Tail_Number",)))


def on_time_performance(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per month and airline name: flights, on-time arrivals (under 15 minutes late) and their share."""
    return analytics.on_time_performance(warehouse_star(spark, input_dir))


def airport_taxi_times(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per airport: mean taxi-out of departures and mean taxi-in of arrivals."""
    return analytics.airport_taxi_times(warehouse_star(spark, input_dir))


def busiest_routes_by_month(spark: SparkSession, input_dir: str) -> DataFrame:
    """The five directed routes with the most flights in each month."""
    return analytics.busiest_routes_by_month(warehouse_star(spark, input_dir), 5)


def delay_cause_share_by_airline(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per airline name, the minutes of each delay cause and its share of the airline's cause minutes."""
    return analytics.delay_cause_share_by_airline(warehouse_star(spark, input_dir))


# ---------------------------------------------------------------------------
# Reference SQL over the landing tables.

def _mean(c: str) -> str:
    return f"CAST(SUM({c}) AS DOUBLE) / COUNT(*)"


_Q1 = f"flight_date BETWEEN DATE '{RANGE_START}' AND DATE '{RANGE_END}'"

AVG_DELAY_BY_AIRLINE_KEY_SQL = STAR_SQL + f"""
SELECT airline_key, {_mean('arr_delay')} AS avg_arr_delay
FROM fact GROUP BY airline_key ORDER BY avg_arr_delay DESC, airline_key"""

AVG_DELAY_BY_AIRLINE_KEY_RANGE_SQL = STAR_SQL + f"""
SELECT airline_key, {_mean('arr_delay')} AS avg_arr_delay
FROM fact WHERE {_Q1} GROUP BY airline_key"""

AVG_DELAY_BY_AIRLINE_SQL = STAR_SQL + f"""
SELECT airline_name, {_mean('arr_delay')} AS avg_arr_delay
FROM fact JOIN dim_airline USING (airline_key)
GROUP BY airline_name ORDER BY avg_arr_delay DESC, airline_name"""

AVG_DELAY_BY_AIRLINE_RANGE_SQL = STAR_SQL + f"""
SELECT airline_name, {_mean('arr_delay')} AS avg_arr_delay
FROM fact JOIN dim_airline USING (airline_key) WHERE {_Q1}
GROUP BY airline_name ORDER BY avg_arr_delay DESC, airline_name"""

# Rounded half away from zero on the exact mean: integer cents, no floating point.
TOP_DELAYED_AIRLINES_SQL = STAR_SQL + """,
sums AS (
  SELECT airline_name, CAST(SUM(arr_delay) * 100 AS HUGEINT) AS cents, COUNT(*) AS n
  FROM fact JOIN dim_airline USING (airline_key) GROUP BY airline_name
)
SELECT airline_name,
  CAST(CASE WHEN cents >= 0 THEN (2 * cents + n) // (2 * n) ELSE -((2 * (-cents) + n) // (2 * n)) END AS DOUBLE)
    / 100 AS avg_arr_delay
FROM sums ORDER BY avg_arr_delay DESC, airline_name LIMIT 10"""

DAILY_DELAY_BY_AIRLINE_SQL = STAR_SQL + f"""
SELECT flight_date, airline_name, {_mean('arr_delay')} AS avg_arr_delay
FROM fact JOIN dim_airline USING (airline_key) WHERE {_Q1}
GROUP BY flight_date, airline_name ORDER BY flight_date, airline_name"""

DAY_AIRLINE_DRILLDOWN_SQL = STAR_SQL + f"""
SELECT COUNT(*) AS flights, CASE WHEN COUNT(*) > 0 THEN {_mean('arr_delay')} END AS avg_arr_delay
FROM fact JOIN dim_airline USING (airline_key)
WHERE flight_date = DATE '{DRILL_DAY}' AND airline_code = '{DRILL_AIRLINE}'"""

MONTHLY_DELAY_TREND_SQL = STAR_SQL + f"""
SELECT CAST(year(flight_date) AS SMALLINT) AS year, CAST(month(flight_date) AS SMALLINT) AS month,
  {_mean('arr_delay')} AS avg_arr_delay
FROM fact GROUP BY 1, 2 ORDER BY 1, 2"""

MONTHLY_DELAY_TREND_BY_ORIGIN_STATE_SQL = STAR_SQL + f"""
SELECT CAST(year(flight_date) AS SMALLINT) AS year, CAST(month(flight_date) AS SMALLINT) AS month,
  state_code AS origin_state, {_mean('arr_delay')} AS avg_arr_delay
FROM fact JOIN dim_airport ON origin_key = airport_key GROUP BY 1, 2, 3 ORDER BY 1, 2, 3"""


def _long_causes(causes: tuple[str, ...], value: str, mean: bool) -> str:
    parts = []
    for i, c in enumerate(causes):
        agg = _mean(c) if mean else f"CAST(SUM({c}) AS DECIMAL(17,2))"
        parts.append(f"SELECT CAST(quarter(flight_date) AS SMALLINT) AS quarter, {i} AS cause_order, "
                     f"'{c}' AS cause, {agg} AS {value} FROM fact GROUP BY 1")
    union = "\n  UNION ALL\n  ".join(parts)
    return f""",
long AS (
  {union}
)
SELECT quarter, cause, {value} FROM long ORDER BY quarter, cause_order"""


DELAY_CAUSES_BY_QUARTER_SQL = STAR_SQL + _long_causes(analytics.SHEET_CAUSES, "avg_minutes", True)
DELAY_CAUSE_MINUTES_BY_QUARTER_SQL = STAR_SQL + _long_causes(analytics.ALL_CAUSES, "minutes", False)

ARRIVAL_DELAY_DISTRIBUTION_SQL = STAR_SQL + """
SELECT CAST(FLOOR(arr_delay / 15) * 15 AS BIGINT) AS bin_start, COUNT(*) AS flights
FROM fact GROUP BY 1 ORDER BY 1"""

TOP_CANCELLED_ORIGIN_KEYS_SQL = STAR_SQL + """
SELECT origin_key, COUNT(*) AS cancellations FROM fact WHERE cancelled = 1
GROUP BY origin_key ORDER BY cancellations DESC, origin_key LIMIT 20"""

TOP_CANCELLED_AIRPORTS_SQL = STAR_SQL + """
SELECT a.airport_code, a.state_name, COUNT(*) AS cancellations
FROM fact f JOIN dim_airport a ON f.origin_key = a.airport_key WHERE f.cancelled = 1
GROUP BY a.airport_code, a.state_name ORDER BY cancellations DESC, a.airport_code LIMIT 20"""

KPI_TOTAL_FLIGHTS_SQL = STAR_SQL + "SELECT COUNT(*) AS total_flights FROM fact"
KPI_AVG_DELAY_SQL = STAR_SQL + f"SELECT CASE WHEN COUNT(*) > 0 THEN {_mean('arr_delay')} END AS avg_arr_delay FROM fact"
KPI_CANCELLED_PCT_SQL = STAR_SQL + """
SELECT CASE WHEN COUNT(*) > 0 THEN CAST(100 * COUNT_IF(cancelled = 1) AS DOUBLE) / COUNT(*) END AS cancelled_pct
FROM fact"""

MONTHLY_AIRLINE_SCORECARD_SQL = STAR_SQL + f"""
SELECT flight_month, airline_name, COUNT(*) AS flights, {_mean('arr_delay')} AS avg_arr_delay,
  CAST(100 * COUNT_IF(cancelled = 1) AS DOUBLE) / COUNT(*) AS cancelled_pct
FROM fact JOIN dim_airline USING (airline_key)
GROUP BY flight_month, airline_name ORDER BY flight_month, airline_name"""

QUARTERLY_AIRLINE_DELAY_REPORT_SQL = STAR_SQL + f""",
means AS (
  SELECT CAST(year(flight_date) AS SMALLINT) AS year, CAST(quarter(flight_date) AS SMALLINT) AS quarter,
    airline_name, COUNT(*) AS flights, {_mean('arr_delay')} AS avg_arr_delay
  FROM fact JOIN dim_airline USING (airline_key) GROUP BY 1, 2, 3
)
SELECT year, quarter, airline_name, flights, avg_arr_delay,
  CAST(rank() OVER (PARTITION BY year, quarter ORDER BY avg_arr_delay DESC) AS INTEGER) AS rank
FROM means ORDER BY year, quarter, rank, airline_name"""

ORIGIN_CANCELLATION_RATE_SQL = STAR_SQL + """
SELECT a.airport_code, a.state_name, COUNT(*) AS flights, CAST(COUNT_IF(f.cancelled = 1) AS BIGINT) AS cancellations,
  CAST(100 * COUNT_IF(f.cancelled = 1) AS DOUBLE) / COUNT(*) AS cancelled_pct
FROM fact f JOIN dim_airport a ON f.origin_key = a.airport_key
GROUP BY a.airport_code, a.state_name ORDER BY a.airport_code"""

CANCELLATION_REASONS_BY_MONTH_SQL = STAR_SQL + """
SELECT flight_month, cancellation_code, COUNT(*) AS cancellations FROM fact WHERE cancelled = 1
GROUP BY 1, 2 ORDER BY 1, 2"""

ROUTE_DELAY_SUMMARY_SQL = STAR_SQL + f"""
SELECT o.airport_code AS origin_code, d.airport_code AS dest_code, COUNT(*) AS flights,
  {_mean('f.arr_delay')} AS avg_arr_delay, CAST(COUNT_IF(f.cancelled = 1) AS BIGINT) AS cancellations
FROM fact f JOIN dim_airport o ON f.origin_key = o.airport_key JOIN dim_airport d ON f.dest_key = d.airport_key
GROUP BY 1, 2 ORDER BY 1, 2"""


ON_TIME_PERFORMANCE_SQL = STAR_SQL + """
SELECT flight_month, airline_name, COUNT(*) AS flights,
  CAST(COUNT_IF(cancelled = 0 AND diverted = 0 AND arr_delay < 15) AS BIGINT) AS on_time_flights,
  CAST(100 * COUNT_IF(cancelled = 0 AND diverted = 0 AND arr_delay < 15) AS DOUBLE) / COUNT(*) AS on_time_pct
FROM fact JOIN dim_airline USING (airline_key)
GROUP BY flight_month, airline_name ORDER BY flight_month, airline_name"""

AIRPORT_TAXI_TIMES_SQL = STAR_SQL + f""",
dep AS (SELECT origin_key AS airport_key, COUNT(*) AS departures, {_mean('taxi_out')} AS avg_taxi_out
        FROM fact WHERE cancelled = 0 GROUP BY 1),
arr AS (SELECT dest_key AS airport_key, COUNT(*) AS arrivals, {_mean('taxi_in')} AS avg_taxi_in
        FROM fact WHERE cancelled = 0 AND diverted = 0 GROUP BY 1)
SELECT a.airport_code, CAST(COALESCE(dep.departures, 0) AS BIGINT) AS departures, dep.avg_taxi_out,
  CAST(COALESCE(arr.arrivals, 0) AS BIGINT) AS arrivals, arr.avg_taxi_in
FROM dep FULL OUTER JOIN arr USING (airport_key) JOIN dim_airport a USING (airport_key)
ORDER BY 1"""


BUSIEST_ROUTES_BY_MONTH_SQL = STAR_SQL + """,
per_route AS (
  SELECT flight_month, origin_key, dest_key, COUNT(*) AS flights FROM fact GROUP BY 1, 2, 3
),
ranked AS (
  SELECT *, CAST(rank() OVER (PARTITION BY flight_month ORDER BY flights DESC) AS INTEGER) AS rank FROM per_route
)
SELECT r.flight_month, r.rank, o.airport_code AS origin_code, d.airport_code AS dest_code, r.flights
FROM ranked r JOIN dim_airport o ON r.origin_key = o.airport_key JOIN dim_airport d ON r.dest_key = d.airport_key
WHERE r.rank <= 5 ORDER BY 1, 2, 3, 4"""


def _cause_share_sql() -> str:
    causes = analytics.ALL_CAUSES
    total = " + ".join(f"SUM({c})" for c in causes)
    parts = [
        f"SELECT airline_name, {i} AS cause_order, '{c}' AS cause, CAST(SUM({c}) AS DECIMAL(17,2)) AS minutes, "
        f"CASE WHEN {total} > 0 THEN CAST(SUM({c}) * 100 AS DOUBLE) / CAST({total} AS DOUBLE) END AS share_pct "
        f"FROM fact JOIN dim_airline USING (airline_key) GROUP BY airline_name"
        for i, c in enumerate(causes)
    ]
    return ",\nshares AS (\n  " + "\n  UNION ALL ".join(parts) + (
        "\n)\nSELECT airline_name, cause, minutes, share_pct FROM shares ORDER BY airline_name, cause_order")


DELAY_CAUSE_SHARE_BY_AIRLINE_SQL = STAR_SQL + _cause_share_sql()
