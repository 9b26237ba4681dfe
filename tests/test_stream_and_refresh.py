"""The member stream and the incremental refresh on the small landing, against a full batch build."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from aerostar.operators.analytics import with_airline_name, with_airport_codes
from aerostar.operators.clean import cleaned_rows
from aerostar.operators.star import build_star
from aerostar.plans.incremental import apply_redeliveries, cutoff_literal
from aerostar.plans.landing import build_key_for
from aerostar.sources import warehouse as store
from aerostar.sources.landed import read_landed
from aerostar.streaming.landed_members import StreamPaths, apply_batch, current_facts, monthly_kpis, start_member_stream
from landing import MEMBER_SCHEMA, line, member, small_landing, write_landing

CUTOFF = "2023-03-10 00:00:00"
D = dt.date


@pytest.fixture(scope="module")
def landing(spark):
    return small_landing(spark)


def batch_facts(spark, landing):
    star = build_star(cleaned_rows(*read_landed(spark, landing)))
    rows = with_airport_codes(with_airline_name(star.fact, star.dim_airline.withColumnRenamed(
        "airline_name", "unused").withColumnRenamed("airline_code", "airline_name")), star.dim_airport)
    return sorted((r["flight_date"], r["airline_name"], r["origin_code"], r["dest_code"], float(r["arr_delay"]))
                  for r in rows.collect())


def test_stream_retracts_superseded_members_across_a_restart(spark, landing):
    members = read_landed(spark, landing)[1]
    feed = tempfile.mkdtemp(prefix="aerostar-feed-")
    state = tempfile.mkdtemp(prefix="aerostar-stream-")
    cutoff = cutoff_literal(members, CUTOFF)
    members.where(F.col("landed_at") <= cutoff).coalesce(1).write.mode("append").parquet(feed)
    start_member_stream(spark, feed, landing, state).awaitTermination()
    first = {(r["year"], r["month"]): r["flights"] for r in monthly_kpis(spark, state).collect()}
    # The first January delivery (one line) and the February file's late January line.
    assert first == {(2023, 1): 2, (2023, 2): 2}

    members.where(F.col("landed_at") > cutoff).coalesce(1).write.mode("append").parquet(feed)
    start_member_stream(spark, feed, landing, state).awaitTermination()
    kpis = {(r["year"], r["month"]): (r["flights"], r["avg_arr_delay"], r["cancelled_flights"])
            for r in monthly_kpis(spark, state).collect()}
    assert kpis == {(2023, 1): (4, pytest.approx(15 / 4), 1), (2023, 2): (2, pytest.approx(13.0), 0)}
    facts = sorted((r["flight_date"], r["airline_code"], r["origin_code"], r["dest_code"], float(r["arr_delay"]))
                   for r in current_facts(spark, state).collect())
    assert facts == batch_facts(spark, landing)

    # Starting again with nothing new changes nothing.
    start_member_stream(spark, feed, landing, state).awaitTermination()
    assert {(r["year"], r["month"]): r["flights"] for r in monthly_kpis(spark, state).collect()} == {
        (2023, 1): 4, (2023, 2): 2}


def test_stream_takes_lines_that_land_after_it_started(spark):
    # Made-up flights: the second member is announced before its lines have landed.
    def flight(member_id, date):
        return line(member_id, 2, FlightDate=date, IATA_Code_Marketing_Airline="AA", Origin="JFK", Dest="LAX")

    both = [member(1, "ontime_2023_01_seg0000.zip", "a.csv", "2023-02-05 10:00:00"),
            member(2, "ontime_2023_02_seg0000.zip", "b.csv", "2023-03-05 10:00:00")]
    folder = write_landing(spark, both, [flight(1, "2023-01-01")])
    members = spark.createDataFrame(both, MEMBER_SCHEMA)
    feed, state = tempfile.mkdtemp(prefix="aerostar-feed-"), tempfile.mkdtemp(prefix="aerostar-stream-")
    members.where("member_id = 1").coalesce(1).write.mode("append").parquet(feed)
    start_member_stream(spark, feed, folder, state).awaitTermination()
    members.where("member_id = 2").coalesce(1).write.mode("append").parquet(feed)
    with pytest.raises(StreamingQueryException, match="lines not landed yet for members: 2"):
        start_member_stream(spark, feed, folder, state).awaitTermination()
    write_landing(spark, both, [flight(1, "2023-01-01"), flight(2, "2023-02-01")], folder)
    start_member_stream(spark, feed, folder, state).awaitTermination()
    assert sorted(r["member_id"] for r in current_facts(spark, state).collect()) == [1, 2]


def test_a_batch_parses_its_lines_once(spark):
    """The fact log and the monthly changes come from one pass over the lines (made up here)."""
    lines = [line(1, n, FlightDate="2023-01-01", IATA_Code_Marketing_Airline="AA", Origin="JFK", Dest="LAX", ArrDelay="5.00")
             for n in range(2, 12)]
    folder = write_landing(spark, [member(1, "a.zip", "a.csv", "2023-02-05 10:00:00")], lines)
    flight_rows, members = read_landed(spark, folder)
    parsed = spark.sparkContext.accumulator(0)

    def seen(text):
        parsed.add(1)
        return text

    counted = flight_rows.withColumn("ArrDelay", F.udf(seen, "string").asNondeterministic()("ArrDelay"))
    state = tempfile.mkdtemp(prefix="aerostar-state-")
    apply_batch(counted, StreamPaths(state), members, 0)
    assert parsed.value == len(lines)
    assert [(r["flights"], r["avg_arr_delay"]) for r in monthly_kpis(spark, state).collect()] == [(10, 5.0)]


def test_refresh_rewrites_only_touched_months(spark, landing):
    flight_rows, members = read_landed(spark, landing)
    earlier = members.where(F.col("landed_at") <= cutoff_literal(members, CUTOFF))
    root = tempfile.mkdtemp(prefix="aerostar-refresh-")
    run = store.write_star(build_star(cleaned_rows(flight_rows, earlier)), root, build_key_for(earlier))
    february = store.data_files(spark, f"{store.table_path(root, run, 'fact_flight')}/flight_month=2023-02-01")
    report = [tuple(r) for r in apply_redeliveries(spark, root, flight_rows, members, CUTOFF).collect()]
    assert report == [(D(2023, 1, 1), 2, 4)]
    assert store.data_files(spark, f"{store.table_path(root, run, 'fact_flight')}/flight_month=2023-02-01") == february
    refreshed = store.read_star(spark, root)
    keys = [r[0] for r in refreshed.fact.select("flight_key").collect()]
    assert len(keys) == len(set(keys)) == 6
    codes = {r["airline_code"]: r["airline_key"] for r in refreshed.dim_airline.collect()}
    # Keys of the earlier build stay: its first line came from the superseded January file.
    assert codes["ZZ"] == 1 and codes["AA"] == 2 and codes["DL"] == 3


def test_refresh_renames_airlines_and_moves_airports(spark):
    # Made-up flights: a late February file renames an airline and an airport that January uses too.
    def flight(member_id, date, number, name, city):
        return line(member_id, number, FlightDate=date, IATA_Code_Marketing_Airline="AA", Marketing_Airline_Network=name,
                    Origin="JFK", OriginCityName=city, Dest="LAX", ArrDelay="1.00")

    members = [member(1, "ontime_2023_01_seg0000.zip", "a.csv", "2023-02-05 10:00:00"),
               member(2, "ontime_2023_02_seg0000.zip", "b.csv", "2023-03-05 10:00:00"),
               member(3, "ontime_2023_02_seg0000.zip", "0.csv", "2023-04-05 10:00:00"),
               member(4, "ontime_2023_02_seg0000.zip", "b.csv", "2023-04-05 10:00:00")]
    lines = [flight(1, "2023-01-01", 2, "Old", "Old City"), flight(2, "2023-02-01", 2, "Old", "Old City"),
             flight(3, "2023-02-02", 2, "Middle", "New City"), flight(4, "2023-02-01", 2, "New", "Other City")]
    flight_rows, archive_members = read_landed(spark, write_landing(spark, members, lines))
    earlier = archive_members.where(F.col("landed_at") <= cutoff_literal(archive_members, CUTOFF))
    root = tempfile.mkdtemp(prefix="aerostar-renamed-")
    store.write_star(build_star(cleaned_rows(flight_rows, earlier)), root, build_key_for(earlier))
    before = store.read_star(spark, root)
    old_rows, old_keys = before.fact.count(), {r["airport_code"]: r["airport_key"] for r in before.dim_airport.collect()}

    apply_redeliveries(spark, root, flight_rows, archive_members, CUTOFF)
    refreshed, rebuilt = store.read_star(spark, root), build_star(cleaned_rows(flight_rows, archive_members))

    def named(star):
        rows = star.fact.join(star.dim_airline, "airline_key").join(
            star.dim_airport, F.col("origin_key") == F.col("airport_key"))
        return sorted(tuple(r) for r in rows.select("flight_date", "airline_name", "airport_code", "city").collect())

    assert named(refreshed) == named(rebuilt) and named(refreshed)[0][1] == "New"
    assert {r["airport_code"]: r["airport_key"] for r in refreshed.dim_airport.collect()} == old_keys
    # A reader that began before the refresh still reads the old star.
    assert before.fact.count() == old_rows
    assert {r["airline_name"] for r in before.dim_airline.collect()} == {"Old"}


def test_a_batch_reads_the_lines_once(spark, tmp_path):
    from aerostar.streaming.landed_members import StreamPaths, apply_batch, monthly_kpis

    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    # The second batch redelivers a member of the first, whose figures it takes back.
    rows, members = read_landed(spark, small_landing(spark))
    lines = rows.mapInArrow(count, rows.schema)
    for number, ids in enumerate(([1, 2], [3, 4])):
        apply_batch(lines, StreamPaths(str(tmp_path)), members.where(members.member_id.isin(ids)), number)
        assert read.value == (number + 1) * rows.count()
    assert [tuple(r)[:3] for r in monthly_kpis(spark, str(tmp_path)).collect()] == [(2023, 1, 4), (2023, 2, 2)]
