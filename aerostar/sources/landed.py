"""The landed input: flight lines and the archive members they came from.

``flight_rows`` holds one row per data line of a landed CSV member, each field
already bound to its column by that member's header. ``archive_members`` lists
every member of every landed archive. An archive can land again later with
revised lines; only the latest delivery of each member path counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostar.operators.joins import lookup_join
from aerostar.operators.keys import number_large

FLIGHT_ROWS = "flight_rows"
ARCHIVE_MEMBERS = "archive_members"
PANEL_SELECTIONS = "panel_selections"


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{input_dir.rstrip('/')}/{name}.parquet")


def read_landed(spark: SparkSession, input_dir: str) -> tuple[DataFrame, DataFrame]:
    """The flight lines and archive members in a landing folder."""
    return read_table(spark, input_dir, FLIGHT_ROWS), read_table(spark, input_dir, ARCHIVE_MEMBERS)


# Lines a member can have before the positions of its neighbours would be reached.
MAX_LINE_NO = (1 << 32) - 1


def latest_members(archive_members: DataFrame) -> DataFrame:
    """The latest delivery of each (archive_name, member_path): greatest landed_at, then member_id.

    Two plain hash aggregations; no window, so any number of members will do.
    """
    newest = archive_members.groupBy("archive_name", "member_path").agg(F.max("landed_at").alias("landed_at"))
    at_newest = archive_members.select("member_id", "archive_name", "member_path", "landed_at").join(
        newest, ["archive_name", "member_path", "landed_at"])
    latest = at_newest.groupBy("archive_name", "member_path", "landed_at").agg(F.max("member_id").alias("member_id"))
    return latest.select("member_id", "archive_name", "member_path", "landed_at")


def in_source_order(members: DataFrame) -> DataFrame:
    """Say where each member's lines stand in source order: member path by code point, line number, member id.

    Archives may hold members of the same path; their lines interleave. The
    members of one path share a block of positions, in which line n of the
    i-th of them takes place n x (members of the path) + i. ``first_position``
    and ``line_step`` give that place as first_position + n x line_step; every
    place is even, which leaves room for two airports per line. The numbering
    is distributed and holds a billion members.
    """
    numbered = number_large(members, ["member_path", "member_id"], "member_no")
    paths = numbered.groupBy("member_path").agg(
        F.min("member_no").alias("path_start"), F.count(F.lit(1)).alias("path_members"))
    block = (F.col("path_start") - 1) * F.lit(2 * (MAX_LINE_NO + 1))
    return lookup_join(numbered, paths, "member_path").select(
        *members.columns,
        (block + (F.col("member_no") - F.col("path_start")) * 2).alias("first_position"),
        (F.col("path_members") * 2).alias("line_step"),
    )


def lines_of(flight_rows: DataFrame, members: DataFrame) -> DataFrame:
    """Lines of the given members, with each member's path and archive.

    Members placed by ``in_source_order`` give their lines a ``source_position``.
    The member list is joined by broadcast when its size is within the limit.
    """
    lines = lookup_join(flight_rows, members, "member_id", "inner")
    if "first_position" not in members.columns:
        return lines
    line_no = F.col("line_no").cast("long")
    known = F.when(line_no.between(0, MAX_LINE_NO), line_no).otherwise(
        F.raise_error(F.lit("line number out of range")).cast("long"))
    position = F.col("first_position") + known * F.col("line_step")
    return lines.withColumn("source_position", position).drop("first_position", "line_step")


def counted_lines(flight_rows: DataFrame, archive_members: DataFrame) -> DataFrame:
    """Lines of the latest delivery of each member; those of superseded or unknown members are dropped.

    Repeated lines stay.
    """
    return lines_of(flight_rows, latest_members(archive_members))


def source_order(role: int = 0) -> Column:
    """Source order of a line as one long; ``role`` puts its origin (0) before its destination (1)."""
    return F.col("source_position") + F.lit(role).cast("long")
