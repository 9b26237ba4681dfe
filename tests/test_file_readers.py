"""The CSV-folder and ZIP readers on small hand-written files."""

from __future__ import annotations

import os
import tempfile
import zipfile

import pytest

from aerostar.schema import KEPT_COLUMNS

COLUMNS = ("FlightDate", "Origin", "ArrDelay")


def write(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def made_up_archives() -> str:
    """Two deliveries of one monthly archive in two folders; the later one revises and adds a line."""
    import time

    root = tempfile.mkdtemp(prefix="aerostar-archives-")
    header = ",".join(KEPT_COLUMNS)

    def flight(date, code, origin, dest, arr):
        # Made-up flight lines in the kept-column order.
        values = {"FlightDate": date, "Marketing_Airline_Network": code, "IATA_Code_Marketing_Airline": code,
                  "Origin": origin, "Dest": dest, "ArrDelay": arr, "Cancelled": "0.00", "Diverted": "0.00"}
        return ",".join(values.get(c, "") for c in KEPT_COLUMNS)

    def archive(folder, name, lines):
        os.makedirs(f"{root}/{folder}", exist_ok=True)
        with zipfile.ZipFile(f"{root}/{folder}/{name}", "w") as z:
            z.writestr("readme.html", "<html>made-up notes</html>")
            z.writestr("OnTime_2023_1.csv", "\n".join([header, *lines]) + "\n")

    archive("a", "ontime_2023_01_seg0000.zip", [flight("2023-01-02", "AA", "JFK", "LAX", "10.00")])
    time.sleep(1.1)
    archive("b", "ontime_2023_01_seg0000.zip", [flight("2023-01-02", "AA", "JFK", "LAX", "12.00"),
                                                 flight("2023-01-03", "DL", "SEA", "JFK", "-1.00")])
    return root


def test_refresh_command_reads_archives(spark):
    from aerostar.cli import main
    from aerostar.sources import warehouse as store

    target = tempfile.mkdtemp(prefix="aerostar-wh-")
    assert main(["refresh", "--archives", made_up_archives(), "--warehouse", target]) == 0
    assert store.read_star(spark, target).fact.count() == 2


def widest_row(df) -> int:
    """The most columns that any step of a plan hands on."""
    nodes = [df._jdf.queryExecution().optimizedPlan()]
    for node in nodes:
        nodes.extend(node.children().apply(i) for i in range(node.children().size()))
    return max(node.output().size() for node in nodes)


# Spark generates no code for rows of more columns, and each column taken from them is slow.
MOST_COLUMNS = 100
# A made-up flight line under a header as wide as the feed's.
WIDE_CSV = ",".join([*KEPT_COLUMNS, *[f"Other{i}" for i in range(85)]]) + "\n2023-01-01,AA\n"
