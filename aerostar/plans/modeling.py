"""Jobs that clean the landing, build and check the star, and trace lines that do not become facts.

Each job takes the session and a landing folder. The star is read from the
warehouse built for that landing (``landing.warehouse_star``) except where a
job needs values the warehouse does not keep (unnarrowed measures, lineage).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostar.config import scratch_folder
from aerostar.functions.values import is_missing, parse_date
from aerostar.operators import checks, dimensions, headers
from aerostar.operators.analytics import with_airline_name, with_airport_codes
from aerostar.operators.clean import clean_flight_rows as clean_table
from aerostar.operators.joins import lookup_join
from aerostar.operators.star import fact_candidates
from aerostar.plans.landing import FACT_COLUMNS_SQL, STAR_SQL, landed_cleaned, lazy_star, warehouse_star
from aerostar.schema import (
    FACT_COLUMNS,
    FIRST_MONTH,
    FLAG_VALUES,
    KEPT_COLUMNS,
    LAST_MONTH,
    MAX_LENGTHS,
    MEASURE_NAMES,
    NOT_NULL,
    NULL_TOKENS,
    RANGES,
)
from aerostar.sources.landed import counted_lines, read_landed


def clean_flight_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cleaned flight lines of the latest deliveries: member_id, line_no and the 25 typed fields."""
    return clean_table(*read_landed(spark, input_dir))


def dim_date(spark: SparkSession, input_dir: str) -> DataFrame:
    """Calendar dimension of the dates observed in the cleaned lines."""
    return warehouse_star(spark, input_dir).dim_date


def dim_airline(spark: SparkSession, input_dir: str) -> DataFrame:
    """Airline dimension: one row per marketing airline code."""
    return warehouse_star(spark, input_dir).dim_airline


def dim_airport(spark: SparkSession, input_dir: str) -> DataFrame:
    """Airport dimension: one row per airport code seen as origin or destination."""
    return warehouse_star(spark, input_dir).dim_airport


def airline_pairs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Distinct airline code and name pairs, keyed by first appearance."""
    return dimensions.airline_pairs(landed_cleaned(spark, input_dir))


def airport_union(spark: SparkSession, input_dir: str) -> DataFrame:
    """Airports from all origins stacked before all destinations; the first row per code wins."""
    return dimensions.airport_union(landed_cleaned(spark, input_dir))


def build_star_schema(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build and write the star of a landing; returns the fact as written."""
    return warehouse_star(spark, input_dir).fact.select(*FACT_COLUMNS)


def star_join(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each fact with its date, airline name, origin and destination codes."""
    star = warehouse_star(spark, input_dir)
    dates = star.dim_date.select("date_key", F.col("calendar_date").alias("joined_date"))
    rows = lookup_join(star.fact, dates, "date_key")
    rows = with_airport_codes(with_airline_name(rows, star.dim_airline), star.dim_airport)
    return rows.select("flight_key", F.col("joined_date").alias("flight_date"), "airline_name", "origin_code",
                       "dest_code", "arr_delay", "cancelled")


def table_row_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Row count of each of the four warehouse tables."""
    return checks.table_row_counts(warehouse_star(spark, input_dir))


def partition_row_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rows per monthly fact partition, then the total."""
    return checks.partition_row_counts(warehouse_star(spark, input_dir).fact)


def check_foreign_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    """Facts whose keys have no dimension row, per foreign key."""
    return checks.check_foreign_keys(warehouse_star(spark, input_dir))


def check_unique_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    """Duplicates of the star's primary and natural keys."""
    return checks.check_unique_keys(warehouse_star(spark, input_dir))


def check_column_rules(spark: SparkSession, input_dir: str) -> DataFrame:
    """Not-null, length and range violations, on cleaned values before narrowing."""
    return checks.check_column_rules(lazy_star(spark, input_dir, with_flight_key=True))


def check_partition_range(spark: SparkSession, input_dir: str) -> DataFrame:
    """Facts per month outside the declared months 2023-01 to 2024-12."""
    return checks.check_partition_range(warehouse_star(spark, input_dir).fact, FIRST_MONTH, LAST_MONTH)


def missing_months(spark: SparkSession, input_dir: str) -> DataFrame:
    """Declared months 2023-01 to 2024-12 without any fact."""
    return checks.missing_months(warehouse_star(spark, input_dir).fact, FIRST_MONTH, LAST_MONTH)


REJECT_REASONS = ("invalid_date", "missing_airline_code", "missing_origin", "missing_dest")


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Counted lines that do not become facts, with the first reason that applies."""
    reason = (
        F.when(parse_date("FlightDate").isNull(), "invalid_date")
        .when(is_missing("IATA_Code_Marketing_Airline"), "missing_airline_code")
        .when(is_missing("Origin"), "missing_origin")
        .when(is_missing("Dest"), "missing_dest")
    )
    return lines.select("member_id", "line_no", F.col("FlightDate").alias("flight_date_text"),
                        reason.alias("reason")).where(F.col("reason").isNotNull())


def rejected_flight_rows(spark: SparkSession, input_dir: str, quarantine: str | None = None) -> DataFrame:
    """Write the counted lines that do not become facts to a quarantine table, and read it back."""
    lines = counted_lines(*read_landed(spark, input_dir))
    path = quarantine or scratch_folder(spark, "quarantine")
    rejected_lines(lines).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def repeated_lines(lines: DataFrame) -> DataFrame:
    """(member_id, line_no) pairs occurring more than once, with their number of copies."""
    return (
        lines.groupBy("member_id", "line_no")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .orderBy("member_id", "line_no")
    )


def repeated_flight_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Landed lines that occur more than once in the counted deliveries."""
    return repeated_lines(counted_lines(*read_landed(spark, input_dir)))


ARCHIVE_MONTH_PATTERN = r"ontime_(\d{4})_(\d{2})_"


def archive_month(archive_name: str = "archive_name"):
    """First day of the month an archive name declares, from ``ontime_<yyyy>_<MM>_``."""
    year = F.regexp_extract(archive_name, ARCHIVE_MONTH_PATTERN, 1)
    month = F.regexp_extract(archive_name, ARCHIVE_MONTH_PATTERN, 2)
    valid = (year != "") & month.cast("int").between(1, 12)
    return F.when(valid, F.make_date(year.cast("int"), month.cast("int"), F.lit(1)))


def misfiled_months(cleaned: DataFrame) -> DataFrame:
    """Facts per (archive month, flight month) pair where the two differ.

    Facts are the cleaned rows with airline, origin and destination present;
    their dimension lookups always match, so no join is needed here.
    """
    facts = fact_candidates(cleaned).select(
        archive_month().alias("file_month"), F.trunc("FlightDate", "month").alias("flight_month")
    )
    return (
        facts.where(F.col("file_month") != F.col("flight_month"))
        .groupBy("file_month", "flight_month")
        .agg(F.count(F.lit(1)).alias("rows"))
        .orderBy("file_month", "flight_month")
    )


def misfiled_month_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Facts filed in a monthly archive of another month."""
    return misfiled_months(landed_cleaned(spark, input_dir))


def archive_landing_lag(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per landed archive: its month, how many times it was delivered, and days from month end to first landing.

    A late or repeated delivery shows here before it shows as a missing or
    rewritten month; one grouped aggregation over the member list.
    """
    members = read_landed(spark, input_dir)[1]
    per_archive = members.groupBy("archive_name").agg(
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
        F.countDistinct("landed_at").alias("deliveries"),
    )
    month = archive_month()
    return per_archive.select(
        "archive_name",
        month.alias("file_month"),
        "deliveries",
        "first_landed_at",
        "last_landed_at",
        F.datediff(F.to_date("first_landed_at"), F.last_day(month)).alias("lag_days"),
    ).orderBy("archive_name")


def normalize_headers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each landed header split into the column names the reader binds."""
    return headers.normalize_headers(read_landed(spark, input_dir)[1])


def select_known_columns(spark: SparkSession, input_dir: str) -> DataFrame:
    """Where each of the 25 kept columns sits in each landed header."""
    return headers.select_known_columns(read_landed(spark, input_dir)[1])


# ---------------------------------------------------------------------------
# Reference SQL over the landing tables.

CLEAN_FLIGHT_ROWS_SQL = STAR_SQL + f"SELECT member_id, line_no, {', '.join(KEPT_COLUMNS)} FROM cleaned"

DIM_DATE_SQL = STAR_SQL + "SELECT * FROM dim_date"
DIM_AIRLINE_SQL = STAR_SQL + "SELECT * FROM dim_airline"
DIM_AIRPORT_SQL = STAR_SQL + "SELECT * FROM dim_airport"

AIRLINE_PAIRS_SQL = STAR_SQL + """,
pairs AS (
  SELECT IATA_Code_Marketing_Airline AS airline_code, Marketing_Airline_Network AS airline_name,
    member_path, line_no, member_id,
    row_number() OVER (PARTITION BY IATA_Code_Marketing_Airline, Marketing_Airline_Network
                       ORDER BY member_path, line_no, member_id) AS rk
  FROM cleaned WHERE IATA_Code_Marketing_Airline IS NOT NULL AND Marketing_Airline_Network IS NOT NULL
)
SELECT CAST(row_number() OVER (ORDER BY member_path, line_no, member_id) AS INTEGER) AS pair_key,
  airline_code, airline_name
FROM pairs WHERE rk = 1"""

AIRPORT_UNION_SQL = STAR_SQL + """,
firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY code ORDER BY role, member_path, line_no, member_id) AS rk
    FROM airport_occurrences) WHERE rk = 1
)
SELECT CAST(row_number() OVER (ORDER BY role, member_path, line_no, member_id) AS INTEGER) AS airport_key,
  code AS airport_code, city, state_code, state_name
FROM firsts"""

BUILD_STAR_SCHEMA_SQL = STAR_SQL + f"SELECT {FACT_COLUMNS_SQL} FROM fact"

STAR_JOIN_SQL = STAR_SQL + """
SELECT f.flight_key, d.calendar_date AS flight_date, l.airline_name, o.airport_code AS origin_code,
  t.airport_code AS dest_code, f.arr_delay, f.cancelled
FROM fact f JOIN dim_date d ON f.date_key = d.date_key JOIN dim_airline l ON f.airline_key = l.airline_key
JOIN dim_airport o ON f.origin_key = o.airport_key JOIN dim_airport t ON f.dest_key = t.airport_key"""

TABLE_ROW_COUNTS_SQL = STAR_SQL + """
SELECT 'dim_date' AS table_name, COUNT(*) AS rows FROM dim_date
UNION ALL SELECT 'dim_airline', COUNT(*) FROM dim_airline
UNION ALL SELECT 'dim_airport', COUNT(*) FROM dim_airport
UNION ALL SELECT 'fact_flight', COUNT(*) FROM fact"""

PARTITION_ROW_COUNTS_SQL = STAR_SQL + """
SELECT flight_month, rows FROM (
  SELECT flight_month, COUNT(*) AS rows, 0 AS g FROM fact GROUP BY flight_month
  UNION ALL SELECT NULL, COUNT(*), 1 FROM fact HAVING COUNT(*) > 0
) ORDER BY g, flight_month"""

CHECK_FOREIGN_KEYS_SQL = STAR_SQL + """
SELECT 'fk_date' AS constraint_name, COUNT(*) FILTER (WHERE date_key NOT IN (SELECT date_key FROM dim_date)
  OR date_key IS NULL) AS violations FROM fact
UNION ALL SELECT 'fk_airline', COUNT(*) FILTER (WHERE airline_key NOT IN (SELECT airline_key FROM dim_airline)
  OR airline_key IS NULL) FROM fact
UNION ALL SELECT 'fk_origin', COUNT(*) FILTER (WHERE origin_key NOT IN (SELECT airport_key FROM dim_airport)
  OR origin_key IS NULL) FROM fact
UNION ALL SELECT 'fk_dest', COUNT(*) FILTER (WHERE dest_key NOT IN (SELECT airport_key FROM dim_airport)
  OR dest_key IS NULL) FROM fact"""


def _dups(name: str, table: str, keys: str) -> str:
    return (f"SELECT '{name}' AS constraint_name, CAST(COALESCE(SUM(n) FILTER (WHERE n > 1), 0) AS BIGINT) "
            f"AS violations FROM (SELECT COUNT(*) AS n FROM {table} GROUP BY {keys})")


CHECK_UNIQUE_KEYS_SQL = STAR_SQL + "\nUNION ALL ".join([
    _dups("pk_dim_date", "dim_date", "date_key"),
    _dups("pk_dim_airline", "dim_airline", "airline_key"),
    _dups("pk_dim_airport", "dim_airport", "airport_key"),
    _dups("pk_fact_flight", "fact", "flight_key, flight_date"),
    _dups("uq_calendar_date", "dim_date", "calendar_date"),
    _dups("uq_airline_code", "dim_airline", "airline_code"),
    _dups("uq_airport_code", "dim_airport", "airport_code"),
])

CHECK_PARTITION_RANGE_SQL = STAR_SQL + f"""
SELECT flight_month, COUNT(*) AS violations FROM fact
WHERE flight_month NOT BETWEEN DATE '{FIRST_MONTH}' AND DATE '{LAST_MONTH}'
GROUP BY flight_month ORDER BY flight_month"""

MISSING_MONTHS_SQL = STAR_SQL + f"""
SELECT CAST(m AS DATE) AS month_start
FROM generate_series(DATE '{FIRST_MONTH}', DATE '{LAST_MONTH}', INTERVAL 1 MONTH) AS s(m)
WHERE CAST(m AS DATE) NOT IN (SELECT flight_month FROM fact) ORDER BY 1"""

def missing_sql(c: str) -> str:
    tokens = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)
    return f"({c} IS NULL OR {c} IN ({tokens}))"


INVALID_DATE_SQL = (f"({missing_sql('FlightDate')} OR NOT regexp_full_match(FlightDate, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')"
                     " OR TRY_CAST(FlightDate AS DATE) IS NULL)")

REJECTED_FLIGHT_ROWS_SQL = STAR_SQL + f"""
SELECT member_id, line_no, flight_date_text, reason FROM (
  SELECT member_id, line_no, FlightDate AS flight_date_text,
    CASE WHEN {INVALID_DATE_SQL} THEN 'invalid_date'
         WHEN {missing_sql('IATA_Code_Marketing_Airline')} THEN 'missing_airline_code'
         WHEN {missing_sql('Origin')} THEN 'missing_origin'
         WHEN {missing_sql('Dest')} THEN 'missing_dest' END AS reason
  FROM lines) WHERE reason IS NOT NULL"""

REPEATED_FLIGHT_LINES_SQL = STAR_SQL + """
SELECT member_id, line_no, COUNT(*) AS copies FROM lines GROUP BY member_id, line_no HAVING COUNT(*) > 1
ORDER BY member_id, line_no"""

MISFILED_MONTH_ROWS_SQL = STAR_SQL + r""",
filed AS (
  SELECT make_date(CAST(regexp_extract(archive_name, 'ontime_(\d{4})_(\d{2})_', 1) AS INTEGER),
                   CAST(regexp_extract(archive_name, 'ontime_(\d{4})_(\d{2})_', 2) AS INTEGER), 1) AS file_month,
    flight_month FROM fact
)
SELECT file_month, flight_month, COUNT(*) AS rows FROM filed WHERE file_month <> flight_month
GROUP BY 1, 2 ORDER BY 1, 2"""

NORMALIZE_HEADERS_SQL = r"""
WITH names AS (
  SELECT member_id, CAST(generate_subscripts(string_split(header_line, ','), 1) - 1 AS INTEGER) AS position,
    unnest(string_split(header_line, ',')) AS raw_name
  FROM archive_members WHERE header_line IS NOT NULL
)
SELECT member_id, position, raw_name,
  CASE WHEN regexp_replace(raw_name, '^\s+|\s+$', '', 'g') = '' THEN 'Unnamed: ' || position
       ELSE regexp_replace(raw_name, '^\s+|\s+$', '', 'g') END AS column_name
FROM names"""

_KEPT_VALUES = ", ".join(f"('{c}', {i})" for i, c in enumerate(KEPT_COLUMNS, start=1))

SELECT_KNOWN_COLUMNS_SQL = f"""
WITH named AS ({NORMALIZE_HEADERS_SQL}),
kept(column_name, list_position) AS (VALUES {_KEPT_VALUES}),
members AS (SELECT member_id FROM archive_members WHERE header_line IS NOT NULL),
wanted AS (SELECT m.member_id, k.column_name, k.list_position FROM members m CROSS JOIN kept k)
SELECT w.member_id, w.column_name, CAST(w.list_position AS INTEGER) AS list_position,
  CAST(MIN(n.position) AS INTEGER) AS header_position
FROM wanted w LEFT JOIN named n ON n.member_id = w.member_id AND n.column_name = w.column_name
GROUP BY w.member_id, w.column_name, w.list_position"""


def _column_rules_sql() -> str:
    tables = {"dim_date": "dim_date", "dim_airline": "dim_airline", "dim_airport": "dim_airport",
              "fact_flight": "fact_values"}
    parts = []
    for table, source in tables.items():
        for c in NOT_NULL[table]:
            parts.append(f"SELECT '{table}' AS table_name, '{c}' AS column_name, 'not_null' AS rule, "
                         f"COUNT_IF({c} IS NULL) AS violations FROM {source}")
        for (t, c), n in MAX_LENGTHS.items():
            if t == table:
                parts.append(f"SELECT '{t}', '{c}', 'max_length', COUNT_IF(length({c}) > {n}) FROM {source}")
    for c, (lo, hi) in RANGES.items():
        parts.append(f"SELECT 'fact_flight', '{c}', 'range', COUNT_IF(NOT ({c} BETWEEN {lo} AND {hi})) FROM fact_values")
    for c, allowed in FLAG_VALUES.items():
        values = ", ".join(str(v) for v in allowed)
        parts.append(f"SELECT 'fact_flight', '{c}', 'range', COUNT_IF(NOT ({c} IN ({values}))) FROM fact_values")
    renamed = ", ".join(f"{src} AS {dst}" for src, dst in MEASURE_NAMES.items())
    return f""",
fact_values AS (
  SELECT row_number() OVER () AS flight_key, date_key, airline_key, origin_key, dest_key,
    FlightDate AS flight_date, {renamed}
  FROM fact_rows
)
SELECT table_name, column_name, rule, CAST(violations AS BIGINT) AS violations FROM (
  {chr(10).join(('UNION ALL ' if i else '') + p for i, p in enumerate(parts))}
)"""


CHECK_COLUMN_RULES_SQL = STAR_SQL + _column_rules_sql()


ARCHIVE_LANDING_LAG_SQL = r"""
WITH per_archive AS (
  SELECT archive_name, MIN(landed_at) AS first_landed_at, MAX(landed_at) AS last_landed_at,
    COUNT(DISTINCT landed_at) AS deliveries
  FROM archive_members GROUP BY archive_name
),
dated AS (
  SELECT *, make_date(CAST(regexp_extract(archive_name, 'ontime_(\d{4})_(\d{2})_', 1) AS INTEGER),
                      CAST(regexp_extract(archive_name, 'ontime_(\d{4})_(\d{2})_', 2) AS INTEGER), 1) AS file_month
  FROM per_archive
)
SELECT archive_name, file_month, deliveries, first_landed_at, last_landed_at,
  CAST(date_diff('day', last_day(file_month), CAST(first_landed_at AS DATE)) AS INTEGER) AS lag_days
FROM dated ORDER BY archive_name"""
