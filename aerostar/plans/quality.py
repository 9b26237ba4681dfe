"""Data-quality profile jobs over the counted landed lines.

The profile covers every counted line (latest deliveries, repeats counted,
before any row is dropped), not a sample.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostar.operators import profile
from aerostar.plans.landing import STAR_SQL
from aerostar.schema import NULL_TOKENS
from aerostar.sources.landed import counted_lines, latest_members, read_landed


def _lines(spark: SparkSession, input_dir: str) -> tuple[DataFrame, list[str]]:
    flight_rows, archive_members = read_landed(spark, input_dir)
    return counted_lines(flight_rows, archive_members), flight_rows.columns


def profile_null_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """The 15 landed columns with the most missing values."""
    lines, columns = _lines(spark, input_dir)
    return profile.profile_null_counts(lines, 15, columns)


def profile_group_null_pct(spark: SparkSession, input_dir: str) -> DataFrame:
    """How many Div1-Div5 diversion columns there are, and their mean missing percentage."""
    lines, columns = _lines(spark, input_dir)
    return profile.profile_group_null_pct(lines, profile.DIVERSION_PREFIXES, columns)


def profile_conditional_nulls(spark: SparkSession, input_dir: str) -> DataFrame:
    """Missing cancellation codes on flights not cancelled, and missing delays on cancelled ones."""
    lines, _ = _lines(spark, input_dir)
    return profile.profile_conditional_nulls(lines).select("column_name", "condition", "nulls", "rows", "pct")


def counted_csv_members(archive_members: DataFrame) -> DataFrame:
    """The latest delivery of each member path that has a CSV header."""
    latest = latest_members(archive_members).select("member_id")
    return archive_members.join(latest, "member_id", "left_semi").where(F.col("header_line").isNotNull())


def profile_raw_flights(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every quality finding of the landed input, one row each."""
    flight_rows, archive_members = read_landed(spark, input_dir)
    lines = counted_lines(flight_rows, archive_members)
    return profile.profile_raw_flights(lines, counted_csv_members(archive_members), flight_rows.columns)


# ---------------------------------------------------------------------------
# Reference SQL. The landed line columns the profile covers, as the feed names them.
LANDED_LINE_COLUMNS = (
    "FlightDate", "Marketing_Airline_Network", "IATA_Code_Marketing_Airline", "Operating_Airline",
    "Flight_Number_Marketing_Airline", "Tail_Number", "Origin", "OriginCityName", "OriginState",
    "OriginStateName", "Dest", "DestCityName", "DestState", "DestStateName", "CRSDepTime", "DepTime",
    "DepDelay", "TaxiOut", "WheelsOff", "WheelsOn", "TaxiIn", "CRSArrTime", "ArrTime", "ArrDelay", "Cancelled",
    "CancellationCode", "Diverted", "CRSElapsedTime", "ActualElapsedTime", "AirTime", "Distance", "CarrierDelay",
    "WeatherDelay", "NASDelay", "SecurityDelay", "LateAircraftDelay", "Div1Airport", "Div1TailNum",
    "Div2Airport", "Div3Airport", "Div4Airport", "Div5Airport",
)
_DIV = tuple(c for c in LANDED_LINE_COLUMNS if c.startswith(profile.DIVERSION_PREFIXES))


def _missing(c: str) -> str:
    tokens = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)
    return f"({c} IS NULL OR {c} IN ({tokens}))"


def _round_pct(part: str, whole: str) -> str:
    """100 x part / whole rounded half away from zero to 2 places, exactly, as a double."""
    return (f"CASE WHEN {whole} = 0 THEN 0.0 ELSE CAST((2 * 10000 * CAST({part} AS HUGEINT) + {whole}) "
            f"// (2 * CAST({whole} AS HUGEINT)) AS DOUBLE) / 100 END")


PROFILE_NULL_COUNTS_SQL = STAR_SQL + ",\ncounts AS (\n  " + "\n  UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(COUNT_IF({_missing(c)}) AS BIGINT) AS nulls FROM lines"
    for c in LANDED_LINE_COLUMNS
) + "\n)\nSELECT column_name, nulls FROM counts ORDER BY nulls DESC, column_name LIMIT 15"

PROFILE_GROUP_NULL_PCT_SQL = STAR_SQL + f""",
t AS (SELECT COUNT(*) AS n, {' + '.join(f'COUNT_IF({_missing(c)})' for c in _DIV)} AS m FROM lines)
SELECT CAST({len(_DIV)} AS INTEGER) AS columns, {_round_pct('m', f'n * {len(_DIV)}')} AS null_pct FROM t"""

_CONDITIONS = (
    ("CancellationCode", "Cancelled = 0", 0),
    ("ArrDelay", "Cancelled = 1", 1),
    ("DepDelay", "Cancelled = 1", 1),
)

PROFILE_CONDITIONAL_NULLS_SQL = STAR_SQL + ",\nc AS (\n  " + "\n  UNION ALL ".join(
    f"SELECT '{col}' AS column_name, '{cond}' AS condition, "
    f"CAST(COUNT_IF(TRY_CAST(Cancelled AS DOUBLE) = {v} AND {_missing(col)}) AS BIGINT) AS nulls, "
    f"CAST(COUNT_IF(TRY_CAST(Cancelled AS DOUBLE) = {v}) AS BIGINT) AS rows FROM lines"
    for col, cond, v in _CONDITIONS
) + f"\n)\nSELECT column_name, condition, nulls, rows, {_round_pct('nulls', 'rows')} AS pct FROM c"

PROFILE_RAW_FLIGHTS_SQL = STAR_SQL + r""",
csv_members AS (
  SELECT a.member_id, a.header_line FROM archive_members a JOIN latest l ON a.member_id = l.member_id
  WHERE a.header_line IS NOT NULL
),
names AS (
  SELECT member_id, generate_subscripts(string_split(header_line, ','), 1) AS position,
    unnest(string_split(header_line, ',')) AS raw_name
  FROM csv_members
),
total AS (SELECT COUNT(*) AS n FROM csv_members),
padded AS (
  SELECT 'padded_header' AS finding, raw_name AS column_name, COUNT(DISTINCT member_id) AS affected
  FROM names
  WHERE raw_name <> regexp_replace(raw_name, '^\s+|\s+$', '', 'g')
    AND regexp_replace(raw_name, '^\s+|\s+$', '', 'g') <> ''
  GROUP BY raw_name
),
last_names AS (SELECT member_id, arg_max(raw_name, position) AS last_name FROM names GROUP BY member_id),
unnamed AS (
  SELECT 'unnamed_column' AS finding, CAST(NULL AS VARCHAR) AS column_name,
    COUNT_IF(regexp_replace(last_name, '^\s+|\s+$', '', 'g') = '') AS affected FROM last_names
),
headers AS (
  SELECT finding, column_name, CAST(affected AS BIGINT) AS affected, CAST(n AS BIGINT) AS total
  FROM (SELECT * FROM padded UNION ALL SELECT * FROM unnamed), total
),
line_counts AS (
  SELECT COUNT(*) AS n, """ + " + ".join(f"COUNT_IF({_missing(c)})" for c in _DIV) + r""" AS div_missing,
    COUNT_IF(TRY_CAST(Cancelled AS DOUBLE) = 0) AS not_cancelled,
    COUNT_IF(TRY_CAST(Cancelled AS DOUBLE) = 1) AS cancelled,
    COUNT_IF(TRY_CAST(Cancelled AS DOUBLE) = 0 AND """ + _missing("CancellationCode") + r""") AS code_missing,
    COUNT_IF(TRY_CAST(Cancelled AS DOUBLE) = 1 AND """ + _missing("ArrDelay") + r""") AS arr_missing,
    COUNT_IF(TRY_CAST(Cancelled AS DOUBLE) = 1 AND """ + _missing("DepDelay") + r""") AS dep_missing,
    COUNT_IF(NOT (NOT """ + _missing("FlightDate") + r"""
                  AND regexp_full_match(FlightDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  AND TRY_CAST(FlightDate AS DATE) IS NOT NULL)) AS unparsed
  FROM lines
),
findings AS (
  SELECT finding, column_name, affected, total, """ + _round_pct("affected", "total") + r""" AS pct FROM headers
  UNION ALL SELECT 'diversion_group', 'Div1-Div5', """ + str(len(_DIV)) + r""", n,
    """ + _round_pct("div_missing", f"n * {len(_DIV)}") + r""" FROM line_counts
  UNION ALL SELECT 'cancellation_code_when_not_cancelled', 'CancellationCode', code_missing, not_cancelled,
    """ + _round_pct("code_missing", "not_cancelled") + r""" FROM line_counts
  UNION ALL SELECT 'arr_delay_when_cancelled', 'ArrDelay', arr_missing, cancelled,
    """ + _round_pct("arr_missing", "cancelled") + r""" FROM line_counts
  UNION ALL SELECT 'dep_delay_when_cancelled', 'DepDelay', dep_missing, cancelled,
    """ + _round_pct("dep_missing", "cancelled") + r""" FROM line_counts
  UNION ALL SELECT 'unparsed_flight_date', 'FlightDate', unparsed, n,
    """ + _round_pct("unparsed", "n") + r""" FROM line_counts
)
SELECT finding, column_name, CAST(affected AS BIGINT) AS affected, CAST(total AS BIGINT) AS total, pct
FROM findings ORDER BY finding, column_name"""
