"""The individual steps of cleaning and star building, each as a job over a landing folder.

The full jobs chain these steps; exposing them one by one lets a data team
inspect what each step does to the landed lines: how dates parse, what the
imputations fill in, which keys the dimensions hand out and in what order
facts are numbered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostar.functions.values import parse_date
from aerostar.operators.clean import clean_lines, parse_kept_fields
from aerostar.operators.dimensions import build_dimensions
from aerostar.operators.star import build_fact as fact_with_keys
from aerostar.operators.star import conform_fact as conform
from aerostar.operators.star import number_facts
from aerostar.plans.landing import FACT_COLUMNS_SQL, STAR_SQL, landed_cleaned, warehouse_star
from aerostar.plans.modeling import INVALID_DATE_SQL
from aerostar.schema import DELAY_CAUSE_COLUMNS, MEASURE_NAMES, ZERO_IF_MISSING
from aerostar.sources.landed import counted_lines, read_landed


def _counted(spark: SparkSession, input_dir: str) -> DataFrame:
    return counted_lines(*read_landed(spark, input_dir))


def parse_flight_date(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each counted line's FlightDate text and the date it parses to (null when it is not yyyy-MM-dd)."""
    lines = _counted(spark, input_dir)
    return lines.select("member_id", "line_no", F.col("FlightDate").alias("flight_date_text"),
                        parse_date("FlightDate").alias("flight_date"))


def impute_timings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each counted line's departure and arrival delays, taxi and air times, missing ones as 0."""
    parsed = parse_kept_fields(_counted(spark, input_dir))
    return parsed.select("member_id", "line_no", *ZERO_IF_MISSING)


def impute_cancellation_code(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each counted line's cancellation code, 'N/A' when missing."""
    return parse_kept_fields(_counted(spark, input_dir)).select("member_id", "line_no", "CancellationCode")


def impute_delay_causes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each counted line's five delay causes, missing ones as 0."""
    return parse_kept_fields(_counted(spark, input_dir)).select("member_id", "line_no", *DELAY_CAUSE_COLUMNS)


def drop_invalid_dates(spark: SparkSession, input_dir: str) -> DataFrame:
    """The counted lines that keep a valid flight date."""
    return clean_lines(_counted(spark, input_dir)).select("member_id", "line_no", "FlightDate")


def project_measures(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cleaned lines' date and 14 measures under their warehouse names, before narrowing."""
    cleaned = landed_cleaned(spark, input_dir)
    return cleaned.select("member_id", "line_no", F.col("FlightDate").alias("flight_date"),
                          *[F.col(src).alias(dst) for src, dst in MEASURE_NAMES.items()])


def build_fact(spark: SparkSession, input_dir: str) -> DataFrame:
    """Facts with their date, airline, origin and destination keys looked up, before numbering."""
    cleaned = landed_cleaned(spark, input_dir)
    fact = fact_with_keys(cleaned, build_dimensions(cleaned))
    return conform(fact.withColumn("flight_key", F.lit(None).cast("long"))).drop("flight_key")


def conform_fact(spark: SparkSession, input_dir: str) -> DataFrame:
    """The numbered facts in warehouse column order and types, as stored."""
    return warehouse_star(spark, input_dir).fact


def surrogate_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every dimension's natural key and the surrogate key it was given, in long form."""
    star = warehouse_star(spark, input_dir)
    dates = star.dim_date.select(F.lit("dim_date").alias("table_name"),
                                 F.col("calendar_date").cast("string").alias("natural_key"),
                                 F.col("date_key").alias("surrogate_key"))
    airlines = star.dim_airline.select(F.lit("dim_airline").alias("table_name"),
                                       F.col("airline_code").alias("natural_key"),
                                       F.col("airline_key").alias("surrogate_key"))
    airports = star.dim_airport.select(F.lit("dim_airport").alias("table_name"),
                                       F.col("airport_code").alias("natural_key"),
                                       F.col("airport_key").alias("surrogate_key"))
    return dates.unionByName(airlines).unionByName(airports)


def fact_identity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each fact's key with the month and line it was numbered from."""
    cleaned = landed_cleaned(spark, input_dir)
    numbered = number_facts(fact_with_keys(cleaned, build_dimensions(cleaned), keep_lineage=True))
    return numbered.select("flight_key", "flight_month", "member_id", "line_no")


# ---------------------------------------------------------------------------
# Reference SQL over the landing tables.

PARSE_FLIGHT_DATE_SQL = STAR_SQL + f"""
SELECT member_id, line_no, FlightDate AS flight_date_text,
  CASE WHEN NOT {INVALID_DATE_SQL} THEN TRY_CAST(FlightDate AS DATE) END AS flight_date
FROM lines"""

IMPUTE_TIMINGS_SQL = STAR_SQL + f"SELECT member_id, line_no, {', '.join(ZERO_IF_MISSING)} FROM parsed"
IMPUTE_CANCELLATION_CODE_SQL = STAR_SQL + "SELECT member_id, line_no, CancellationCode FROM parsed"
IMPUTE_DELAY_CAUSES_SQL = STAR_SQL + f"SELECT member_id, line_no, {', '.join(DELAY_CAUSE_COLUMNS)} FROM parsed"
DROP_INVALID_DATES_SQL = STAR_SQL + "SELECT member_id, line_no, FlightDate FROM cleaned"

PROJECT_MEASURES_SQL = STAR_SQL + (
    "SELECT member_id, line_no, FlightDate AS flight_date, "
    + ", ".join(f"{src} AS {dst}" for src, dst in MEASURE_NAMES.items()) + " FROM cleaned"
)

BUILD_FACT_SQL = STAR_SQL + "SELECT " + FACT_COLUMNS_SQL.replace("flight_key, ", "") + " FROM fact"
CONFORM_FACT_SQL = STAR_SQL + f"SELECT {FACT_COLUMNS_SQL} FROM fact"

SURROGATE_KEYS_SQL = STAR_SQL + """
SELECT 'dim_date' AS table_name, CAST(calendar_date AS VARCHAR) AS natural_key, date_key AS surrogate_key FROM dim_date
UNION ALL SELECT 'dim_airline', airline_code, airline_key FROM dim_airline
UNION ALL SELECT 'dim_airport', airport_code, airport_key FROM dim_airport"""

FACT_IDENTITY_SQL = STAR_SQL + "SELECT flight_key, flight_month, member_id, line_no FROM fact"
