"""Builds small landing folders (flight_rows and archive_members) from hand-written rows."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import SparkSession

from aerostar.plans.quality import LANDED_LINE_COLUMNS
from aerostar.schema import KEPT_COLUMNS

# A header naming every kept column, with the padded and unnamed quirks of the feed.
FULL_HEADER = ",".join(["Year"] + list(KEPT_COLUMNS) + ["Operating_Airline ", "Tail_Number", "Div1Airport", ""])

MEMBER_SCHEMA = ("member_id bigint, archive_name string, member_path string, header_line string, "
                 "landed_at timestamp, byte_size bigint")
LINE_SCHEMA = "member_id bigint, line_no bigint, " + ", ".join(f"`{c}` string" for c in LANDED_LINE_COLUMNS)


def member(member_id, archive_name, member_path, landed_at, header=FULL_HEADER):
    return (member_id, archive_name, member_path, header, dt.datetime.fromisoformat(landed_at), 1000)


def line(member_id, line_no, **fields):
    """One landed line; unnamed fields are empty text, flags default to 0.00."""
    values = {"Cancelled": "0.00", "Diverted": "0.00"}
    values.update(fields)
    return (member_id, line_no, *[values.get(c, "") for c in LANDED_LINE_COLUMNS])


def write_landing(spark: SparkSession, members: list[tuple], lines: list[tuple], folder: str | None = None) -> str:
    folder = folder or tempfile.mkdtemp(prefix="aerostar-landing-")
    spark.createDataFrame(members, MEMBER_SCHEMA).write.mode("overwrite").parquet(f"{folder}/archive_members.parquet")
    spark.createDataFrame(lines, LINE_SCHEMA).write.mode("overwrite").parquet(f"{folder}/flight_rows.parquet")
    return folder


def small_landing(spark: SparkSession) -> str:
    """Two monthly files, one of them redelivered, with the usual dirty lines.

    All codes, places and values are made up for the tests.
    """
    members = [
        member(1, "ontime_2023_01_seg0000.zip", "OnTime_2023_1.csv", "2023-02-05 10:00:00"),
        member(2, "ontime_2023_02_seg0000.zip", "OnTime_2023_2.csv", "2023-03-05 10:00:00"),
        member(3, "ontime_2023_01_seg0000.zip", "OnTime_2023_1.csv", "2023-04-01 10:00:00"),
        member(4, "ontime_2023_01_seg0000.zip", "readme.html", "2023-04-01 10:00:00", header=None),
    ]

    def flight(mid, no, date, code, network, origin, dest, arr, **more):
        return line(mid, no, FlightDate=date, IATA_Code_Marketing_Airline=code, Marketing_Airline_Network=network,
                    Origin=origin, Dest=dest, ArrDelay=arr, **more)

    lines = [
        # Superseded first delivery: none of these lines count.
        flight(1, 2, "2023-01-01", "ZZ", "ZZ", "AAA", "BBB", "500.00"),
        # Redelivered January file.
        flight(3, 2, "2023-01-01", "AA", "AA", "JFK", "LAX", "10.00", OriginCityName="New York, NY"),
        flight(3, 3, "2023-01-01", "AA", "AA", "LAX", "JFK", "NA", Cancelled="1.00", CancellationCode="B",
               DestCityName="NYC"),
        flight(3, 4, "2023-01-31", "DL", "DL", "JFK", "SEA", "", Diverted="1.00"),
        flight(3, 5, "TBD", "UA", "UA", "ORD", "JFK", "99.00"),
        flight(3, 6, "2023-01-15", "", "", "BOS", "JFK", "50.00"),
        flight(3, 6, "2023-01-15", "", "", "BOS", "JFK", "50.00"),
        # February file, with one late January line.
        flight(2, 2, "2023-02-01", "AA", "AA2", "LAX", "JFK", "-4.00", Distance="NULL"),
        flight(2, 3, "2023-02-01", "DL", "DL", "SEA", "LAX", "30.00", CarrierDelay="20.00", NASDelay="10.00"),
        flight(2, 4, "2023-01-31", "DL", "DL", "SEA", "JFK", "5.00"),
    ]
    return write_landing(spark, members, lines)
