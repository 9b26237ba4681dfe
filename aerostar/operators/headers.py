"""Header lines of landed CSV members.

Each member's header is split into column names the way the reader binds
them. Everything is a projection of the member list, one row per member in,
so it runs in parallel with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerostar.schema import KEPT_COLUMNS

_EDGE_SPACE = r"^\s+|\s+$"


def stripped_name(raw: Column, position: Column) -> Column:
    """A header name without surrounding white space; an empty one becomes ``Unnamed: <position>``."""
    name = F.regexp_replace(raw, _EDGE_SPACE, "")
    return F.when(name == "", F.concat(F.lit("Unnamed: "), position.cast("string"))).otherwise(name)


def header_names(header_line: Column) -> Column:
    """The stripped column names of a header line, as an array in header order."""
    raw = F.split(header_line, ",", -1)
    return F.transform(raw, lambda x, i: stripped_name(x, i))


def normalize_headers(archive_members: DataFrame) -> DataFrame:
    """One row per member and header position: raw name and the name the reader binds.

    Every member with a header line is listed, superseded deliveries included.
    A trailing comma gives a last, empty, name.
    """
    with_header = archive_members.where(F.col("header_line").isNotNull())
    exploded = with_header.select(
        "member_id", F.posexplode(F.split("header_line", ",", -1)).alias("position", "raw_name")
    )
    return exploded.select(
        "member_id",
        F.col("position").cast("int").alias("position"),
        "raw_name",
        stripped_name(F.col("raw_name"), F.col("position")).alias("column_name"),
    )


def select_known_columns(archive_members: DataFrame) -> DataFrame:
    """Where each kept column sits in each member's header: one row per member and kept column.

    ``header_position`` is the first position with exactly that name, or null when absent.
    """
    with_header = archive_members.where(F.col("header_line").isNotNull()).select(
        "member_id", header_names(F.col("header_line")).alias("names")
    )
    located = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(i).alias("list_position"),
            F.array_position("names", F.lit(name)).cast("int").alias("found"),
        )
        for i, name in enumerate(KEPT_COLUMNS, start=1)
    ]
    return with_header.select("member_id", F.inline(F.array(*located))).select(
        "member_id",
        "column_name",
        "list_position",
        F.when(F.col("found") > 0, F.col("found") - 1).cast("int").alias("header_position"),
    )


def absent_kept_columns(members: DataFrame) -> list[str]:
    """Kept columns missing from the header of any of the given members, in list order.

    The result has at most one entry per kept column, so it is safe to collect.
    """
    located = select_known_columns(members)
    absent = (
        located.where(F.col("header_position").isNull())
        .groupBy("column_name", "list_position")
        .count()
        .orderBy("list_position")
        .collect()
    )
    return [row["column_name"] for row in absent]
