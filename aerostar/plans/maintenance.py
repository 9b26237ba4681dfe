"""Warehouse maintenance jobs: checked loads, full refresh, stored tables and derived tables.

``load_warehouse`` runs every check on a freshly built star and writes the
four tables only when all pass; otherwise the previous tables stay as they
are. ``run_full_refresh`` does clean, build, check and load on one read of
the landing and reports counts per stage. The remaining jobs write one stored
table each and read it back.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostar.config import scratch_folder, staged
from aerostar.operators import checks, summaries
from aerostar.operators.clean import cleaned_rows, parse_kept_fields, require_kept_columns
from aerostar.operators.star import Star, build_star
from aerostar.plans.landing import STAR_SQL, build_key_for, warehouse_star
from aerostar.plans.modeling import CHECK_FOREIGN_KEYS_SQL, CHECK_UNIQUE_KEYS_SQL
from aerostar.schema import FIRST_MONTH, LAST_MONTH, MAX_LENGTHS, TABLE_COMMENTS, TABLE_NAMES
from aerostar.sources import warehouse as store
from aerostar.sources.landed import in_source_order, latest_members, lines_of, read_landed

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadResult:
    """A load's check report, whether every check passed, and the committed run when it did."""

    checks: DataFrame
    passed: bool
    run: str | None


class OversizedValuesError(ValueError):
    """Raised when every check passes but the tables cannot hold some values; ``checks`` is the report."""

    def __init__(self, columns: list[tuple[str, int]], checks: DataFrame):
        super().__init__("values outside the range of their type: " + ", ".join(f"{name} ({rows})" for name, rows in columns))
        self.checks = checks


def register_tables(spark: SparkSession, root: str, run: str, database: str) -> None:
    """Describe each stored table in the session catalog, with its comment, as an external table.

    Earlier descriptions are replaced. A table of that name that holds data of
    its own is left alone and stops the registration, since dropping it would
    delete that data.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name in TABLE_NAMES:
        qualified = f"{database}.{name}"
        if spark.catalog.tableExists(qualified) and spark.catalog.getTable(qualified).tableType != "EXTERNAL":
            raise ValueError(f"{qualified} is not an external table")
        spark.sql(f"DROP TABLE IF EXISTS {qualified}")
        spark.catalog.createTable(qualified, path=store.table_path(root, run, name), source="parquet",
                                  description=TABLE_COMMENTS[name])
        if name == "fact_flight":
            spark.catalog.recoverPartitions(qualified)


def oversized_values(star: Star) -> list[tuple[str, int]]:
    """Fact columns with values that their warehouse type cannot hold, and how many each has."""
    if star.fact_values is None:
        return []
    rules = checks.column_rule_violations("fact_flight", star.fact_values)
    broken = rules.where((F.col("rule") == "range") & (F.col("violations") > 0))
    return [(row["column_name"], row["violations"]) for row in broken.collect()]


def load_star(star: Star, root: str, build_key: str, first: str = FIRST_MONTH, last: str = LAST_MONTH,
              database: str | None = None) -> LoadResult:
    """Check a built star and write it only when every check passes.

    The checks run before anything is written. When one fails, nothing is
    written and readers keep seeing the previous build. When all pass, the
    dimensions are written, then the fact, then the build is committed. Values
    that a warehouse type cannot hold are no check of the report, so if nothing
    else fails they raise an error: a report without a failure means that the tables are written.
    """
    report = checks.load_checks(star, first, last).checkpoint(eager=True)
    failed = report.where(~F.col("passed")).count()
    if failed:
        return LoadResult(report, False, None)
    too_large = oversized_values(star)
    if too_large:
        raise OversizedValuesError(too_large, report)
    run = store.write_star(star, root, build_key)
    for name in TABLE_NAMES:
        store.mark(star.fact.sparkSession, f"{store.table_path(root, run, name)}/_comment", TABLE_COMMENTS[name])
    written = store.read_star(star.fact.sparkSession, root, run)
    for row in checks.table_row_counts(written).collect():
        log.info("table %s: %d rows", row["table_name"], row["rows"])
    for row in checks.partition_row_counts(written.fact).collect():
        log.info("flights of %s: %d rows", row["flight_month"] or "all months", row["rows"])
    if database:
        register_tables(star.fact.sparkSession, root, run, database)
    return LoadResult(report, True, run)


def load_warehouse(spark: SparkSession, input_dir: str, root: str | None = None) -> DataFrame:
    """Checked full load of a landing: every check's violations, and whether it passed.

    The tables are written only when all checks pass.
    """
    flight_rows, archive_members = read_landed(spark, input_dir)
    star = build_star(cleaned_rows(flight_rows, archive_members), with_flight_key=True)
    result = load_star(star, root or scratch_folder(spark, "warehouse"), build_key_for(archive_members, flight_rows))
    return result.checks


STAGES = ("counted_lines", "cleaned_rows", "rejected_rows", "dim_date", "dim_airline", "dim_airport",
          "fact_flight", "failed_checks")


def run_full_refresh(spark: SparkSession, input_dir: str, root: str, first: str = FIRST_MONTH,
                     last: str = LAST_MONTH, database: str | None = None) -> tuple[DataFrame, bool]:
    """Clean, build, check and load a landing folder in one run; returns per-stage counts and success."""
    flight_rows, archive_members = read_landed(spark, input_dir)
    return refresh_landing(flight_rows, archive_members, root, first, last, database)


def refresh_landing(flight_rows: DataFrame, archive_members: DataFrame, root: str, first: str = FIRST_MONTH,
                    last: str = LAST_MONTH, database: str | None = None) -> tuple[DataFrame, bool]:
    """Clean, build, check and load the given landing tables; returns per-stage counts and success.

    The landing is read once: the parsed lines are staged in the checkpoint
    folder, and every later stage reads that stage.
    """
    spark = flight_rows.sparkSession
    latest = in_source_order(latest_members(archive_members)).checkpoint(eager=True)
    require_kept_columns(flight_rows, archive_members, latest)
    parsed = staged(parse_kept_fields(lines_of(flight_rows, latest)), "parsed-lines")
    cleaned = parsed.where(F.col("FlightDate").isNotNull())
    star = build_star(cleaned, with_flight_key=True)
    try:
        result = load_star(star, root, build_key_for(archive_members, flight_rows), first, last, database)
    except OversizedValuesError as error:
        # The counts are still reported; that nothing was written shows in the second result.
        log.error("%s", error)
        result = LoadResult(error.checks, False, None)
    is_fact = (F.col("FlightDate").isNotNull() & F.col("IATA_Code_Marketing_Airline").isNotNull()
               & F.col("Origin").isNotNull() & F.col("Dest").isNotNull())
    # One pass over the staged lines for the three line counts.
    lines = parsed.agg(F.count(F.lit(1)).alias("counted"), F.count_if(F.col("FlightDate").isNotNull()).alias("cleaned"),
                       F.count_if(is_fact).alias("facts")).first()
    counted, cleaned_n, facts = lines["counted"], lines["cleaned"], lines["facts"]
    failed = result.checks.where(~F.col("passed")).count()
    counts = {
        "counted_lines": counted,
        "cleaned_rows": cleaned_n,
        "rejected_rows": counted - facts,
        "dim_date": star.dim_date.count(),
        "dim_airline": star.dim_airline.count(),
        "dim_airport": star.dim_airport.count(),
        "fact_flight": facts,
        "failed_checks": failed,
    }
    for stage in STAGES:
        log.info("stage %s: %d rows", stage, counts[stage])
    report = spark.createDataFrame([(s, int(counts[s])) for s in STAGES], "stage string, rows bigint")
    return report, result.passed


def full_refresh_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per-stage counts of a full refresh of a landing into a fresh warehouse folder."""
    report, _ = run_full_refresh(spark, input_dir, scratch_folder(spark, "warehouse"))
    return report


def scan_parquet(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the stored star back: rows per table and month partitions of the fact."""
    star = warehouse_star(spark, input_dir)
    return stored_table_counts(star)


def stored_table_counts(star: Star) -> DataFrame:
    """(table_name, rows, partitions): partitions are the fact's months, 1 for a dimension."""
    parts = []
    for name, df in star.tables().items():
        partitions = F.count_distinct("flight_month") if name == "fact_flight" else F.lit(1)
        parts.append(df.agg(F.count(F.lit(1)).alias("rows"), partitions.cast("int").alias("partitions"))
                     .select(F.lit(name).alias("table_name"), "rows", "partitions"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_dimensions(spark: SparkSession, input_dir: str, root: str | None = None) -> DataFrame:
    """Write each dimension as one Parquet file into its own folder; report files and rows read back."""
    star = warehouse_star(spark, input_dir)
    root = root or scratch_folder(spark, "dimensions")
    rows = []
    for name in ("dim_date", "dim_airline", "dim_airport"):
        path = f"{root}/{name}"
        store.write_dimension(star.tables()[name], path)
        rows.append(spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), F.lit(len(store.data_files(spark, path))).alias("files"), "rows"))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def monthly_partition_report(fact: DataFrame) -> DataFrame:
    """Per stored month partition: rows and the least and greatest flight date."""
    return fact.groupBy("flight_month").agg(
        F.count(F.lit(1)).alias("rows"), F.min("flight_date").alias("min_date"), F.max("flight_date").alias("max_date")
    ).orderBy("flight_month")


def write_monthly_partitions(spark: SparkSession, input_dir: str, path: str | None = None) -> DataFrame:
    """Write the fact partitioned by flight month, replacing the folder, and report each partition."""
    star = warehouse_star(spark, input_dir)
    path = path or scratch_folder(spark, "fact_flight")
    store.write_fact(star.fact, path)
    return monthly_partition_report(spark.read.parquet(path))


def airline_delay_summary(spark: SparkSession, input_dir: str, path: str | None = None) -> DataFrame:
    """Save the per-month, per-airline delay sums and counts as a table, and read it back."""
    star = warehouse_star(spark, input_dir)
    path = path or scratch_folder(spark, "airline_delay_summary")
    summaries.airline_delay_summary(star.fact).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def clustered_fact(spark: SparkSession, input_dir: str, path: str | None = None) -> DataFrame:
    """Rewrite the fact sorted by date and airline within each month, and read it back."""
    star = warehouse_star(spark, input_dir)
    path = path or scratch_folder(spark, "clustered_fact")
    summaries.write_clustered_fact(star.fact, path)
    return spark.read.parquet(path).select("flight_key", "flight_date", "airline_key", "arr_delay", "cancelled",
                                           "flight_month")


def cancelled_flights_table(spark: SparkSession, input_dir: str, path: str | None = None) -> DataFrame:
    """Save the narrow table of cancelled flights, and read it back."""
    star = warehouse_star(spark, input_dir)
    path = path or scratch_folder(spark, "cancelled_flights")
    summaries.cancelled_flights_table(star.fact).write.mode("overwrite").partitionBy("flight_month").parquet(path)
    return spark.read.parquet(path).select("flight_key", "origin_key", "flight_date", "flight_month")


# ---------------------------------------------------------------------------
# Reference SQL over the landing tables.

SCAN_PARQUET_SQL = STAR_SQL + """
SELECT 'dim_date' AS table_name, COUNT(*) AS rows, 1 AS partitions FROM dim_date
UNION ALL SELECT 'dim_airline', COUNT(*), 1 FROM dim_airline
UNION ALL SELECT 'dim_airport', COUNT(*), 1 FROM dim_airport
UNION ALL SELECT 'fact_flight', COUNT(*), CAST(COUNT(DISTINCT flight_month) AS INTEGER) FROM fact"""

WRITE_DIMENSIONS_SQL = STAR_SQL + """
SELECT 'dim_date' AS table_name, 1 AS files, COUNT(*) AS rows FROM dim_date
UNION ALL SELECT 'dim_airline', 1, COUNT(*) FROM dim_airline
UNION ALL SELECT 'dim_airport', 1, COUNT(*) FROM dim_airport"""

WRITE_MONTHLY_PARTITIONS_SQL = STAR_SQL + """
SELECT flight_month, COUNT(*) AS rows, MIN(flight_date) AS min_date, MAX(flight_date) AS max_date
FROM fact GROUP BY flight_month ORDER BY flight_month"""

AIRLINE_DELAY_SUMMARY_SQL = STAR_SQL + """
SELECT flight_month, airline_key, CAST(SUM(arr_delay) AS DECIMAL(17,2)) AS arr_delay_sum, COUNT(*) AS flights
FROM fact GROUP BY flight_month, airline_key"""

CLUSTERED_FACT_SQL = STAR_SQL + """
SELECT flight_key, flight_date, airline_key, arr_delay, cancelled, flight_month FROM fact"""

CANCELLED_FLIGHTS_TABLE_SQL = STAR_SQL + """
SELECT flight_key, origin_key, flight_date, flight_month FROM fact WHERE cancelled = 1"""


def _any_sql(conditions: list[str]) -> str:
    return "(" + " OR ".join(f"COALESCE({c}, FALSE)" for c in conditions) + ")"


_SQL_TABLES = {"dim_date": "dim_date", "dim_airline": "dim_airline", "dim_airport": "dim_airport",
               "fact_flight": "fact"}


def _row_rule_sql(kind: str) -> str:
    parts = []
    for name, sql_name in _SQL_TABLES.items():
        if kind == "not_null":
            conds = [f"{c} IS NULL" for c in checks.LOAD_REQUIRED[name]]
        else:
            conds = [f"length({c}) > {n}" for (t, c), n in MAX_LENGTHS.items() if t == name]
        parts.append(f"SELECT COUNT_IF({_any_sql(conds)}) AS v FROM {sql_name}" if conds
                     else f"SELECT 0 AS v")
    return " UNION ALL ".join(parts)


def _body(sql: str) -> str:
    """A reference query without the shared star prefix, to nest it in another."""
    return sql[len(STAR_SQL):]


LOAD_CHECKS_BODY_SQL = f""",
load_checks AS (
  {_body(CHECK_UNIQUE_KEYS_SQL).strip()}
  UNION ALL {_body(CHECK_FOREIGN_KEYS_SQL).strip()}
  UNION ALL SELECT 'not_null', CAST(SUM(v) AS BIGINT) FROM ({_row_rule_sql("not_null")})
  UNION ALL SELECT 'length', CAST(SUM(v) AS BIGINT) FROM ({_row_rule_sql("length")})
  UNION ALL SELECT 'partition_range', COUNT_IF(flight_month IS NULL OR flight_month NOT BETWEEN DATE '{FIRST_MONTH}'
    AND DATE '{LAST_MONTH}') FROM fact
)"""

LOAD_WAREHOUSE_SQL = STAR_SQL + LOAD_CHECKS_BODY_SQL + """
SELECT constraint_name AS check_name, CAST(violations AS BIGINT) AS violations, violations = 0 AS passed
FROM load_checks"""

RUN_FULL_REFRESH_SQL = STAR_SQL + LOAD_CHECKS_BODY_SQL + """,
stages AS (
SELECT 'counted_lines' AS stage, COUNT(*) AS rows FROM lines
UNION ALL SELECT 'cleaned_rows', COUNT(*) FROM cleaned
UNION ALL SELECT 'rejected_rows', (SELECT COUNT(*) FROM lines) - (SELECT COUNT(*) FROM fact)
UNION ALL SELECT 'dim_date', COUNT(*) FROM dim_date
UNION ALL SELECT 'dim_airline', COUNT(*) FROM dim_airline
UNION ALL SELECT 'dim_airport', COUNT(*) FROM dim_airport
UNION ALL SELECT 'fact_flight', COUNT(*) FROM fact
UNION ALL SELECT 'failed_checks', COUNT_IF(violations > 0) FROM load_checks
)
SELECT stage, CAST(rows AS BIGINT) AS rows FROM stages"""
