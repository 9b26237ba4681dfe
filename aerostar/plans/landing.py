"""Jobs that turn a landing folder into cleaned rows and the star.

A landing folder holds ``flight_rows.parquet`` and ``archive_members.parquet``
(and, for the dashboard, ``panel_selections.parquet``). Every job here takes
the Spark session and that folder.

``warehouse_star`` builds the star once per landing state and code version
into a warehouse under the session's shared checkpoint folder and reads it
back, so reports run against month-partitioned Parquet as they would in
production, and a second report over the same landing reuses the build.

``STAR_SQL`` restates the cleaning and star rules in plain SQL over the two
landing tables (registered as views under their names); the tests compare the
jobs with it.
"""

from __future__ import annotations

import hashlib
import pathlib

from pyspark.sql import DataFrame, SparkSession

from aerostar.config import checkpoint_root
from aerostar.operators.clean import cleaned_rows
from aerostar.operators.star import Star, build_star
from aerostar.schema import DELAY_CAUSE_COLUMNS, KEPT_COLUMNS, NULL_TOKENS, TEXT_COLUMNS, ZERO_IF_MISSING
from aerostar.sources.landed import read_landed, read_table
from aerostar.sources.warehouse import committed_run, files_digest, landing_digest, read_star, write_star


def _code_version() -> str:
    """Digest of the source that builds and stores a star, so a warehouse built by other code is never reused."""
    h = hashlib.sha1()
    package = pathlib.Path(__file__).resolve().parents[1]
    for part in ("schema.py", "config.py", "functions/*.py", "operators/*.py", "sources/*.py"):
        for path in sorted(package.glob(part)):
            h.update(path.read_bytes())
    return h.hexdigest()[:10]


CODE_VERSION = _code_version()


def landed_cleaned(spark: SparkSession, input_dir: str, extra_text: tuple[str, ...] = ()) -> DataFrame:
    """Cleaned rows of a landing folder, with lineage columns for source order.

    ``extra_text`` carries further landed columns, such as Tail_Number, as text.
    """
    flight_rows, archive_members = read_landed(spark, input_dir)
    return cleaned_rows(flight_rows, archive_members, extra_text=extra_text)


def lazy_star(spark: SparkSession, input_dir: str, with_flight_key: bool = True) -> Star:
    """The star of a landing folder as DataFrames, built on demand and not stored."""
    return build_star(landed_cleaned(spark, input_dir), with_flight_key=with_flight_key)


def warehouse_root_for(spark: SparkSession, input_dir: str) -> str:
    """The warehouse folder for a landing folder, under the shared checkpoint folder."""
    key = hashlib.sha1(input_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark).rstrip('/')}/aerostar/warehouse/{key}"


def build_key_for(archive_members: DataFrame, flight_rows: DataFrame | None = None) -> str:
    """Names a landing state and code version: a star is reused only while neither has changed.

    With ``flight_rows``, a change of the lines alone gives another key too.
    """
    lines = "" if flight_rows is None else f"-{files_digest([archive_members, flight_rows])}"
    return f"{landing_digest(archive_members)}{lines}-{CODE_VERSION}"


def warehouse_star(spark: SparkSession, input_dir: str, root: str | None = None) -> Star:
    """The stored star of a landing folder, built and committed first if it is not there yet."""
    root = root or warehouse_root_for(spark, input_dir)
    flight_rows, archive_members = read_landed(spark, input_dir)
    build_key = build_key_for(archive_members, flight_rows)
    run = committed_run(spark, root, build_key)
    if run is None:
        star = build_star(cleaned_rows(flight_rows, archive_members), with_flight_key=True, strict=True, stored=False)
        run = write_star(star, root, build_key)
    return read_star(spark, root, run)


def panel_selections(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_table(spark, input_dir, "panel_selections")


# ---------------------------------------------------------------------------
# Reference SQL: the cleaning and star rules restated over the landing tables.

def _missing_to_null(c: str) -> str:
    tokens = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)
    return f"CASE WHEN {c} IS NULL OR {c} IN ({tokens}) THEN NULL ELSE {c} END AS {c}"


def _cleaned_select() -> str:
    cols = []
    for c in KEPT_COLUMNS:
        if c == "FlightDate":
            cols.append("CASE WHEN regexp_full_match(FlightDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
                        "THEN TRY_CAST(FlightDate AS DATE) END AS FlightDate")
        elif c in TEXT_COLUMNS:
            cols.append(c)
        elif c == "CancellationCode":
            cols.append("COALESCE(CancellationCode, 'N/A') AS CancellationCode")
        elif c in ZERO_IF_MISSING + DELAY_CAUSE_COLUMNS:
            cols.append(f"COALESCE(TRY_CAST({c} AS DOUBLE), 0.0) AS {c}")
        elif c == "Distance":
            cols.append("TRY_CAST(Distance AS DOUBLE) AS Distance")
        else:
            cols.append(f"TRY_CAST(TRUNC(TRY_CAST({c} AS DOUBLE)) AS INTEGER) AS {c}")
    return ",\n    ".join(cols)


_MINUTE_COLUMNS = {
    "dep_delay": "DepDelay", "arr_delay": "ArrDelay", "air_time": "AirTime",
    "carrier_delay": "CarrierDelay", "weather_delay": "WeatherDelay", "nas_delay": "NASDelay",
    "security_delay": "SecurityDelay", "late_aircraft_delay": "LateAircraftDelay",
    "taxi_out": "TaxiOut", "taxi_in": "TaxiIn",
}


def _fact_select() -> str:
    order = ["dep_delay", "arr_delay", "air_time"]
    cols = [f"TRY_CAST({_MINUTE_COLUMNS[c]} AS DECIMAL(7,2)) AS {c}" for c in order]
    cols.append("TRY_CAST(Distance AS DECIMAL(8,2)) AS distance")
    cols.append("CAST(Cancelled AS SMALLINT) AS cancelled")
    cols.append("CancellationCode AS cancellation_code")
    cols.append("CAST(Diverted AS SMALLINT) AS diverted")
    for c in ["carrier_delay", "weather_delay", "nas_delay", "security_delay", "late_aircraft_delay",
              "taxi_out", "taxi_in"]:
        cols.append(f"TRY_CAST({_MINUTE_COLUMNS[c]} AS DECIMAL(7,2)) AS {c}")
    return ",\n    ".join(cols)


# CTEs: latest, lines, norm, parsed, cleaned, dim_date, dim_airline, dim_airport, fact.
# ``fact`` keeps member_id, line_no, member_path and archive_name beside the warehouse columns.
STAR_SQL = f"""WITH latest AS (
  SELECT member_id, archive_name, member_path, landed_at FROM (
    SELECT *, row_number() OVER (PARTITION BY archive_name, member_path
                                 ORDER BY landed_at DESC, member_id DESC) AS rn
    FROM archive_members) WHERE rn = 1
),
lines AS (
  SELECT f.*, l.member_path, l.archive_name FROM flight_rows f JOIN latest l ON f.member_id = l.member_id
),
norm AS (
  SELECT member_id, line_no, member_path, archive_name, {_missing_to_null("Tail_Number")},
    {",\n    ".join(_missing_to_null(c) for c in KEPT_COLUMNS)}
  FROM lines
),
parsed AS (
  SELECT member_id, line_no, member_path, archive_name, Tail_Number,
    {_cleaned_select()}
  FROM norm
),
cleaned AS (SELECT * FROM parsed WHERE FlightDate IS NOT NULL),
dim_date AS (
  SELECT CAST(row_number() OVER (ORDER BY d) AS INTEGER) AS date_key, d AS calendar_date,
    CAST(day(d) AS SMALLINT) AS day, CAST(month(d) AS SMALLINT) AS month, strftime(d, '%B') AS month_name,
    CAST(quarter(d) AS SMALLINT) AS quarter, CAST(year(d) AS SMALLINT) AS year,
    CAST(isodow(d) AS SMALLINT) AS day_of_week, strftime(d, '%A') AS day_name, isodow(d) IN (6, 7) AS is_weekend
  FROM (SELECT DISTINCT FlightDate AS d FROM cleaned)
),
airline_rows AS (
  SELECT IATA_Code_Marketing_Airline AS code, Marketing_Airline_Network AS name, member_path, line_no, member_id,
    row_number() OVER (PARTITION BY IATA_Code_Marketing_Airline ORDER BY member_path, line_no, member_id) AS first_rank,
    row_number() OVER (PARTITION BY IATA_Code_Marketing_Airline
                       ORDER BY member_path DESC, line_no DESC, member_id DESC) AS last_rank
  FROM cleaned WHERE IATA_Code_Marketing_Airline IS NOT NULL
),
dim_airline AS (
  SELECT CAST(row_number() OVER (ORDER BY f.member_path, f.line_no, f.member_id) AS INTEGER) AS airline_key,
    f.code AS airline_code, l.name AS airline_name
  FROM airline_rows f JOIN airline_rows l ON f.code = l.code AND l.last_rank = 1
  WHERE f.first_rank = 1
),
airport_occurrences AS (
  SELECT Origin AS code, OriginCityName AS city, OriginState AS state_code, OriginStateName AS state_name,
    member_path, line_no, member_id, 0 AS role FROM cleaned WHERE Origin IS NOT NULL
  UNION ALL
  SELECT Dest, DestCityName, DestState, DestStateName, member_path, line_no, member_id, 1
  FROM cleaned WHERE Dest IS NOT NULL
),
airport_first AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY code ORDER BY member_path, line_no, member_id, role) AS rk
    FROM airport_occurrences) WHERE rk = 1
),
dim_airport AS (
  SELECT CAST(row_number() OVER (ORDER BY member_path, line_no, member_id, role) AS INTEGER) AS airport_key,
    code AS airport_code, city, state_code, state_name
  FROM airport_first
),
fact_rows AS (
  SELECT c.*, d.date_key, a.airline_key, o.airport_key AS origin_key, t.airport_key AS dest_key
  FROM cleaned c
  JOIN dim_date d ON c.FlightDate = d.calendar_date
  JOIN dim_airline a ON c.IATA_Code_Marketing_Airline = a.airline_code
  JOIN dim_airport o ON c.Origin = o.airport_code
  JOIN dim_airport t ON c.Dest = t.airport_code
),
fact AS (
  SELECT CAST(row_number() OVER (ORDER BY CAST(date_trunc('month', FlightDate) AS DATE), member_path, line_no, member_id)
              AS BIGINT) AS flight_key,
    date_key, airline_key, origin_key, dest_key, FlightDate AS flight_date,
    {_fact_select()},
    CAST(date_trunc('month', FlightDate) AS DATE) AS flight_month,
    member_id, line_no, member_path, archive_name
  FROM fact_rows
)
"""

FACT_COLUMNS_SQL = (
    "flight_key, date_key, airline_key, origin_key, dest_key, flight_date, dep_delay, arr_delay, air_time, "
    "distance, cancelled, cancellation_code, diverted, carrier_delay, weather_delay, nas_delay, security_delay, "
    "late_aircraft_delay, taxi_out, taxi_in, flight_month"
)
