"""Continuous ingest of landed archive members.

Member rows (one per member of a landed archive) arrive as a stream in landing
order; the lines of each member are in the landing folder's flight-lines table,
which each micro-batch reads anew. One
Structured Streaming query keeps three logs under a state folder, each written
per micro-batch into its own ``batch_id`` partition:

* ``members``: every member seen, the registry that decides which delivery of
  a member path is current;
* ``facts``: the facts of every member that was current when it arrived,
  partitioned by flight month;
* ``kpi_deltas``: per month, the change in flights, delay sum and
  cancellations: plus the new members' facts, minus the facts of the members
  they supersede (rebuilt from those members' own lines).

Each batch reads only its own members' lines: their ids go into the scan as a
filter Parquet can push down, so no batch scans the whole line table or the
fact log.

A member can be announced before its lines are in that table. Its batch then
fails with ``LinesNotLandedError`` and nothing of it is recorded as seen, so the
restarted query takes the member up again.

A replayed batch (after a stop) rewrites exactly its own partitions, so with
the query's checkpoint a restart neither loses nor repeats anything. The
current facts are the fact log restricted to current members (a superseded
member's facts are retracted there), and the monthly figures are the sums of
the deltas, so late lines and redeliveries update months already reported.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostar.operators.clean import clean_lines
from aerostar.operators.joins import lookup_join
from aerostar.operators.star import fact_candidates
from aerostar.sources.landed import FLIGHT_ROWS, latest_members, lines_of, read_table
from aerostar.sources.warehouse import path_exists

MEMBER_SCHEMA = ("member_id bigint, archive_name string, member_path string, header_line string, "
                 "landed_at timestamp, byte_size bigint")

FACT_LOG_COLUMNS = ("member_id", "line_no", "flight_date", "airline_code", "origin_code", "dest_code",
                    "arr_delay", "cancelled", "flight_month")


class LinesNotLandedError(RuntimeError):
    """Raised when a member was announced but its lines have not reached the line table."""


@dataclass(frozen=True)
class StreamPaths:
    state: str

    @property
    def members(self) -> str:
        return f"{self.state}/members"

    @property
    def facts(self) -> str:
        return f"{self.state}/facts"

    @property
    def kpi_deltas(self) -> str:
        return f"{self.state}/kpi_deltas"

    @property
    def checkpoint(self) -> str:
        return f"{self.state}/_checkpoint"


def _read_log(spark: SparkSession, path: str, before_batch: int | None = None) -> DataFrame | None:
    if not path_exists(spark, path):
        return None
    df = spark.read.parquet(path)
    return df if before_batch is None else df.where(F.col("batch_id") < before_batch)


def member_facts(flight_rows: DataFrame, members: DataFrame) -> DataFrame:
    """Facts of the given members' lines, in fact-log form (codes, not surrogate keys).

    ``members`` is one micro-batch's worth of members, a short list, so its ids
    go into the scan as an ``IN`` filter that Parquet can use to skip row
    groups of other members, rather than joining the whole line table.
    """
    ids = [r["member_id"] for r in members.select("member_id").distinct().collect()]
    lines = flight_rows.where(F.col("member_id").isin(ids))
    facts = fact_candidates(clean_lines(lines_of(lines, members.select("member_id", "archive_name", "member_path"))))
    return facts.select(
        "member_id",
        "line_no",
        F.col("FlightDate").alias("flight_date"),
        F.col("IATA_Code_Marketing_Airline").alias("airline_code"),
        F.col("Origin").alias("origin_code"),
        F.col("Dest").alias("dest_code"),
        F.col("ArrDelay").try_cast("decimal(7,2)").alias("arr_delay"),
        F.col("Cancelled").try_cast("smallint").alias("cancelled"),
        F.trunc("FlightDate", "month").alias("flight_month"),
    )


def require_lines(flight_rows: DataFrame, members: DataFrame, facts: DataFrame) -> None:
    """Fail when a CSV member that is longer than its header line has no lines in the table yet.

    Only members without any fact are looked up in the table.
    """
    header_bytes = F.octet_length("header_line") + F.lit(len("\r\n"))
    with_facts = {r["member_id"] for r in facts.select("member_id").distinct().collect()}
    ids = {r["member_id"] for r in members.where(F.col("byte_size") > header_bytes).select("member_id").collect()} - with_facts
    landed = {r["member_id"] for r in flight_rows.where(F.col("member_id").isin(ids)).select("member_id")
              .distinct().collect()} if ids else set()
    absent = sorted(ids - landed)
    if absent:
        raise LinesNotLandedError("lines not landed yet for members: " + ", ".join(map(str, absent)))


def monthly_deltas(facts: DataFrame, sign: int) -> DataFrame:
    return facts.groupBy(
        F.year("flight_date").alias("year"), F.month("flight_date").alias("month")
    ).agg(
        (F.count(F.lit(1)) * sign).alias("flights"),
        (F.sum("arr_delay") * sign).alias("arr_delay_sum"),
        (F.count_if(F.col("cancelled") == 1) * sign).alias("cancelled_flights"),
    )


def _overwrite_batch(df: DataFrame, path: str, batch_id: int, by_month: bool = False) -> None:
    """Write one batch's rows into its own partitions, replacing them if the batch is replayed."""
    out = df.withColumn("batch_id", F.lit(batch_id).cast("long"))
    parts = ["flight_month", "batch_id"] if by_month else ["batch_id"]
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy(*parts).parquet(path))


def apply_batch(flight_rows: DataFrame, paths: StreamPaths, batch: DataFrame, batch_id: int) -> None:
    """Fold one micro-batch of landed members into the three logs."""
    spark = batch.sparkSession
    arrived = batch.select("member_id", "archive_name", "member_path", "header_line", "landed_at",
                           "byte_size").checkpoint(eager=True)
    earlier = _read_log(spark, paths.members, before_batch=batch_id)
    seen = arrived if earlier is None else earlier.select(*arrived.columns).unionByName(arrived)
    current_after = latest_members(seen).select("member_id")
    # The short member lists are settled once, and the lines are read once for both logs.
    counted = arrived.join(current_after, "member_id", "left_semi").checkpoint(eager=True)
    members, gone = counted, []
    if earlier is not None:
        current_before = latest_members(earlier).select("member_id")
        superseded = earlier.select(*arrived.columns).join(
            current_before.join(current_after, "member_id", "left_anti"), "member_id", "left_semi").checkpoint(eager=True)
        gone = [r["member_id"] for r in superseded.select("member_id").distinct().collect()]
        members = counted.unionByName(superseded) if gone else counted

    facts = member_facts(flight_rows, members).persist()
    require_lines(flight_rows, counted, facts)
    is_gone = F.col("member_id").isin(gone)
    new_facts = facts.where(~is_gone)
    deltas = monthly_deltas(new_facts, 1)
    # A superseded member's facts are rebuilt from its own lines, exactly as they were counted.
    if gone:
        deltas = deltas.unionByName(monthly_deltas(facts.where(is_gone), -1))
    _overwrite_batch(new_facts, paths.facts, batch_id, by_month=True)
    _overwrite_batch(deltas, paths.kpi_deltas, batch_id)
    _overwrite_batch(arrived, paths.members, batch_id)
    facts.unpersist()


def start_member_stream(
    spark: SparkSession,
    feed_dir: str,
    input_dir: str,
    state_dir: str,
    files_per_batch: int = 1,
    available_now: bool = True,
):
    """Start the ingest query over a folder of member rows; returns the StreamingQuery.

    ``input_dir`` is the landing folder with the flight lines; they may keep
    landing while the query runs.

    With ``available_now`` it processes what has landed and stops; otherwise it
    keeps running and picks up new files as they land.
    """
    paths = StreamPaths(state_dir.rstrip("/"))
    stream = (
        spark.readStream.schema(MEMBER_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(feed_dir)
    )
    writer = stream.writeStream.foreachBatch(
        lambda batch, batch_id: apply_batch(
            read_table(batch.sparkSession, input_dir, FLIGHT_ROWS), paths, batch, batch_id)
    ).option("checkpointLocation", paths.checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_facts(spark: SparkSession, state_dir: str) -> DataFrame:
    """The facts as they stand: the fact log of members that are still current."""
    paths = StreamPaths(state_dir.rstrip("/"))
    members = spark.read.parquet(paths.members)
    facts = spark.read.parquet(paths.facts)
    return lookup_join(facts, latest_members(members).select("member_id"), "member_id", "left_semi").select(
        *FACT_LOG_COLUMNS
    )


def monthly_kpis(spark: SparkSession, state_dir: str) -> DataFrame:
    """Monthly flights, mean arrival delay and cancellations as they stand: the sum of all deltas."""
    paths = StreamPaths(state_dir.rstrip("/"))
    sums = spark.read.parquet(paths.kpi_deltas).groupBy("year", "month").agg(
        F.sum("flights").alias("flights"),
        F.sum("arr_delay_sum").alias("arr_delay_sum"),
        F.sum("cancelled_flights").alias("cancelled_flights"),
    )
    return sums.where(F.col("flights") > 0).select(
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        F.col("flights").cast("long").alias("flights"),
        (F.col("arr_delay_sum").cast("double") / F.col("flights").cast("double")).alias("avg_arr_delay"),
        F.col("cancelled_flights").cast("long").alias("cancelled_flights"),
    ).orderBy("year", "month")
