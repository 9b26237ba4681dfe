"""Landings that change under the same member list, and values that do not fit.

All flights, codes and values are made up for the tests.
"""

from __future__ import annotations

import tempfile

from landing import line, member, write_landing

from aerostar.cli import main
from aerostar.operators.clean import cleaned_rows
from aerostar.operators.dimensions import airport_union
from aerostar.operators.star import build_star
from aerostar.plans.incremental import apply_redeliveries
from aerostar.plans.landing import build_key_for, warehouse_star
from aerostar.plans.maintenance import run_full_refresh
from aerostar.sources import warehouse as store
from aerostar.sources.landed import read_landed


def flight(member_id, line_no, date, delay="5.00"):
    return line(member_id, line_no, FlightDate=date, IATA_Code_Marketing_Airline="AA", Marketing_Airline_Network="AA",
                Origin="JFK", Dest="LAX", ArrDelay=delay)


JANUARY = member(1, "ontime_2023_01_seg0000.zip", "OnTime_2023_1.csv", "2023-02-05 10:00:00")


def test_new_lines_under_the_same_members_are_stored(spark):
    folder = write_landing(spark, [JANUARY], [flight(1, 2, "2023-01-01")])
    root = tempfile.mkdtemp(prefix="aerostar-wh-")
    assert run_full_refresh(spark, folder, root)[1]
    first = store.current_build(spark, root)
    assert warehouse_star(spark, folder).fact.count() == 1
    assert run_full_refresh(spark, folder, root)[1]
    assert store.current_build(spark, root) == first

    write_landing(spark, [JANUARY], [flight(1, i, "2023-01-01") for i in (2, 3, 4)], folder)
    assert run_full_refresh(spark, folder, root)[1]
    assert store.read_star(spark, root).fact.count() == 3
    assert warehouse_star(spark, folder).fact.count() == 3


def test_a_delay_too_large_for_its_column_stops_the_load(spark):
    folder = write_landing(spark, [JANUARY], [flight(1, 2, "2023-01-01")])
    root = tempfile.mkdtemp(prefix="aerostar-wh-")
    assert main(["refresh", "--input", folder, "--warehouse", root]) == 0
    before = store.current_build(spark, root)
    write_landing(spark, [JANUARY], [flight(1, 2, "2023-01-01", "100000.00")], folder)
    assert main(["refresh", "--input", folder, "--warehouse", root]) == 1
    assert store.current_build(spark, root) == before


def test_a_redelivery_can_empty_a_month(spark):
    february = member(2, "ontime_2023_02_seg0000.zip", "OnTime_2023_2.csv", "2023-03-05 10:00:00")
    again = member(3, "ontime_2023_02_seg0000.zip", "OnTime_2023_2.csv", "2023-05-05 10:00:00")
    lines = [flight(1, 2, "2023-01-01"), flight(2, 2, "2023-02-01"), flight(3, 2, "2023-01-02")]
    flight_rows, members = read_landed(spark, write_landing(spark, [JANUARY, february, again], lines))
    earlier = members.where("member_id < 3")
    root = tempfile.mkdtemp(prefix="aerostar-wh-")
    old_key = build_key_for(earlier, flight_rows)
    run = store.write_star(build_star(cleaned_rows(flight_rows, earlier)), root, old_key)
    report = apply_redeliveries(spark, root, flight_rows, members, "2023-04-01 00:00:00").collect()
    assert [(str(r.flight_month), r.rows_before, r.rows_after) for r in report] == [("2023-01-01", 1, 2), ("2023-02-01", 1, 0)]
    assert store.read_star(spark, root).fact.count() == 2
    # The earlier state is still there under its own name, with its own months.
    assert store.committed_run(spark, root, old_key) == run != store.current_build(spark, root)
    assert sorted(str(r[0]) for r in store.read_star(spark, root, run).fact.select("flight_month").collect()) == [
        "2023-01-01", "2023-02-01"]
    assert store.committed_run(spark, root, build_key_for(members, flight_rows)) == store.current_build(spark, root)


def test_archives_sharing_a_member_path_interleave_by_line_number(spark):
    members = [member(1, "ontime_2023_01_seg0000.zip", "OnTime.csv", "2023-02-05 10:00:00"),
               member(2, "ontime_2023_01_seg0001.zip", "OnTime.csv", "2023-02-05 10:00:00"),
               member(3, "ontime_2023_01_seg0002.zip", "Earlier.csv", "2023-02-05 10:00:00")]

    def of_airline(member_id, line_no, code):
        return line(member_id, line_no, FlightDate="2023-01-01", IATA_Code_Marketing_Airline=code, Origin=f"O{code}",
                    Dest=f"D{code}", ArrDelay=f"{line_no}.00")

    lines = [of_airline(1, 2, "A"), of_airline(1, 9, "B"), of_airline(2, 3, "C"), of_airline(2, 9, "D"),
             of_airline(3, 50, "E")]
    cleaned = cleaned_rows(*read_landed(spark, write_landing(spark, members, lines)))
    star = build_star(cleaned)
    assert [r.airline_code for r in star.dim_airline.orderBy("airline_key").collect()] == ["E", "A", "C", "B", "D"]
    assert [r.airport_code for r in star.dim_airport.orderBy("airport_key").collect()] == [
        "OE", "DE", "OA", "DA", "OC", "DC", "OB", "DB", "OD", "DD"]
    assert [int(r.arr_delay) for r in star.fact.orderBy("flight_key").collect()] == [50, 2, 3, 9, 9]
    union = [r.airport_code for r in airport_union(cleaned).orderBy("airport_key").collect()]
    assert union == ["OE", "OA", "OC", "OB", "OD", "DE", "DA", "DC", "DB", "DD"]


def test_conflicts_are_counted_by_whole_airlines_and_places_first(spark):
    from aerostar.plans.landing import landed_cleaned, lazy_star
    from aerostar.plans.reconciliation import conflicting_values
    from landing import small_landing

    folder = small_landing(spark)
    found = conflicting_values(landed_cleaned(spark, folder), lazy_star(spark, folder, with_flight_key=False))
    assert "keys=[kind" in found._jdf.queryExecution().executedPlan().toString()
    assert sorted(tuple(r) for r in found.where("attribute = 'airline_name'").collect()) == [
        ("airline_name", "AA", "AA", 2, False), ("airline_name", "AA", "AA2", 1, True)]
