"""Stored star: checked loads, commits, reruns, reading back and the command line."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from aerostar.operators.clean import cleaned_rows
from aerostar.operators.star import build_star
from aerostar.plans.landing import build_key_for
from aerostar.plans.maintenance import load_star, run_full_refresh
from aerostar.schema import TABLE_COMMENTS
from aerostar.sources import warehouse as store
from aerostar.sources.landed import read_landed
from landing import line, member, small_landing, write_landing


@pytest.fixture(scope="module")
def landing(spark):
    return small_landing(spark)


def test_full_refresh_writes_and_a_rerun_changes_nothing(spark, landing):
    root = tempfile.mkdtemp(prefix="aerostar-wh-")
    report, passed = run_full_refresh(spark, landing, root)
    counts = {r["stage"]: r["rows"] for r in report.collect()}
    assert passed
    assert counts == {"counted_lines": 9, "cleaned_rows": 8, "rejected_rows": 3, "dim_date": 4, "dim_airline": 2,
                      "dim_airport": 4, "fact_flight": 6, "failed_checks": 0}
    first = store.current_build(spark, root)
    star = store.read_star(spark, root)
    assert star.fact.count() == 6
    assert sorted(r[0] for r in star.fact.select("flight_month").distinct().collect())[0].isoformat() == "2023-01-01"
    run_full_refresh(spark, landing, root)
    assert store.current_build(spark, root) == first
    assert len(store.commits(spark, root)) == 1


def test_failed_checks_keep_the_previous_tables(spark, landing):
    root = tempfile.mkdtemp(prefix="aerostar-wh-")
    flight_rows, archive_members = read_landed(spark, landing)
    good = build_star(cleaned_rows(flight_rows, archive_members))
    loaded = load_star(good, root, build_key_for(archive_members))
    assert loaded.passed
    for name, comment in TABLE_COMMENTS.items():
        with open(f"{root}/{loaded.run}/{name}/_comment", encoding="utf-8") as stored:
            assert stored.read() == comment
    before = store.current_build(spark, root)
    # A fact dated outside the declared months, made up for this test.
    late = write_landing(spark, [member(9, "ontime_2025_01_seg0000.zip", "x.csv", "2025-02-01 00:00:00")],
                         [line(9, 2, FlightDate="2025-01-03", IATA_Code_Marketing_Airline="AA",
                               Marketing_Airline_Network="AA", Origin="JFK", Dest="LAX", ArrDelay="1.00")])
    bad_rows, bad_members = read_landed(spark, late)
    result = load_star(build_star(cleaned_rows(bad_rows, bad_members)), root, build_key_for(bad_members))
    checks = {r["check_name"]: (r["violations"], r["passed"]) for r in result.checks.collect()}
    assert not result.passed and checks["partition_range"] == (1, False)
    assert store.current_build(spark, root) == before


def test_a_load_that_cannot_write_raises(spark):
    # Made up for the test: every check passes, but the delay does not fit its column.
    folder = write_landing(spark, [member(9, "ontime_2023_01_seg0000.zip", "x.csv", "2023-02-01 00:00:00")],
                           [line(9, 2, FlightDate="2023-01-03", IATA_Code_Marketing_Airline="AA",
                                 Marketing_Airline_Network="AA", Origin="JFK", Dest="LAX", ArrDelay="123456789.00")])
    root = tempfile.mkdtemp(prefix="aerostar-wh-")
    flight_rows, archive_members = read_landed(spark, folder)
    with pytest.raises(ValueError, match="arr_delay"):
        load_star(build_star(cleaned_rows(flight_rows, archive_members)), root, build_key_for(archive_members))
    assert store.current_build(spark, root) is None


def test_missing_tables_are_named(spark):
    root = tempfile.mkdtemp(prefix="aerostar-wh-")
    with pytest.raises(store.MissingTablesError) as err:
        store.read_star(spark, root)
    assert "dim_date" in str(err.value) and "fact_flight" in str(err.value)


def test_uncommitted_run_is_invisible(spark, landing):
    root = tempfile.mkdtemp(prefix="aerostar-wh-")
    flight_rows, archive_members = read_landed(spark, landing)
    star = build_star(cleaned_rows(flight_rows, archive_members))
    store.write_tables(star, root, "00000000T000000000000-partial", tables=("dim_date",))
    assert store.current_build(spark, root) is None
    run = store.write_star(star, root, build_key_for(archive_members))
    assert store.current_build(spark, root) == run
    assert store.read_star(spark, root).fact.agg(F.max("flight_key")).first()[0] == 6


def test_command_line_exit_status(spark, landing):
    from aerostar.cli import main

    assert main(["refresh", "--input", landing, "--warehouse", tempfile.mkdtemp(prefix="aerostar-wh-")]) == 0


def test_tables_are_registered_with_comments(spark, landing):
    from aerostar.schema import TABLE_COMMENTS

    root = tempfile.mkdtemp(prefix="aerostar-wh-")
    _, passed = run_full_refresh(spark, landing, root, database="flight_warehouse_test")
    assert passed
    for name, comment in TABLE_COMMENTS.items():
        table = spark.catalog.getTable(f"flight_warehouse_test.{name}")
        assert table.description == comment
    assert spark.table("flight_warehouse_test.fact_flight").count() == 6


def test_clustered_fact_is_stored_in_date_and_airline_order(spark):
    import glob
    import os

    import pyarrow.parquet as pq

    from aerostar.operators.summaries import write_clustered_fact
    from aerostar.plans.landing import warehouse_star
    from support import data_dir

    fact = warehouse_star(spark, data_dir("sf0.01")).fact
    path = tempfile.mkdtemp(prefix="aerostar-clustered-")
    write_clustered_fact(fact, path)
    months = sorted(glob.glob(os.path.join(path, "flight_month=*")))
    assert len(months) == fact.select("flight_month").distinct().count()
    for month in months:
        keys = []
        for part in sorted(glob.glob(os.path.join(month, "*.parquet"))):
            table = pq.read_table(part, columns=["flight_date", "airline_key"])
            keys.extend(zip(table.column("flight_date").to_pylist(), table.column("airline_key").to_pylist()))
        assert keys == sorted(keys)
