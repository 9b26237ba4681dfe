"""Distributed key numbering against a brute-force numbering, and the shape of key physical plans."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from aerostar.operators.checks import check_foreign_keys, check_unique_keys, load_checks
from aerostar.operators.keys import number_large
from aerostar.operators.star import Star
from aerostar.plans import landing as landing_jobs
from aerostar.plans import slices
from support import data_dir


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_number_large_matches_a_global_row_number_with_a_hot_copy_group(spark):
    # One repeated row holds a third of all rows; the rest are distinct.
    rows = [(1, "m", 7)] * 3000 + [(i % 5, f"p{i % 37}", i) for i in range(6000)]
    df = spark.createDataFrame(rows, "month int, path string, line long").repartition(5)
    numbered = number_large(df, ["month", "path", "line"], "key", partitions=6)
    got = sorted((r["month"], r["path"], r["line"], r["key"]) for r in numbered.collect())
    expected_order = sorted(rows)
    assert [k for *_, k in got] == list(range(1, len(rows) + 1))
    assert [tuple(r[:3]) for r in got] == expected_order


def test_number_large_is_independent_of_input_partitioning(spark):
    rows = [(i % 3, f"x{i % 11}", i % 50) for i in range(2000)]
    base = spark.createDataFrame(rows, "a int, b string, c int")
    one = number_large(base.repartition(1), ["a", "b", "c"], "k", partitions=4)
    many = number_large(base.repartition(9), ["a", "b", "c"], "k", partitions=7)
    brute = base.withColumn("k", F.row_number().over(Window.orderBy("a", "b", "c")))
    as_set = lambda d: sorted((r["a"], r["b"], r["c"], r["k"]) for r in d.collect())
    assert as_set(one) == as_set(many) == as_set(brute)


@pytest.fixture(scope="module")
def stored(spark):
    return landing_jobs.warehouse_star(spark, data_dir("sf0.01"))


def test_date_slices_prune_month_partitions(spark):
    folder = data_dir("sf0.01")
    for job in (slices.filter_date_range, slices.filter_day_airline, slices.filter_selected_months):
        plan = plan_text(job(spark, folder))
        assert "PartitionFilters: [isnotnull(flight_month" in plan, plan


def test_fact_lookups_are_broadcast_and_stay_in_the_jvm(spark):
    star = landing_jobs.lazy_star(spark, data_dir("sf0.001"), with_flight_key=False)
    plan = plan_text(star.fact)
    # The latest-delivery member list, then the date, airline, origin and destination lookups.
    assert plan.count("BroadcastHashJoin") >= 5
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan
    assert "SortAggregate" not in plan
    assert "Python" not in plan and "ArrowEvalPython" not in plan


def test_scan_reads_only_needed_columns(spark, stored):
    from aerostar.operators.analytics import avg_delay_by_airline_key

    plan = plan_text(avg_delay_by_airline_key(stored.fact))
    assert "ReadSchema: struct<airline_key:int,arr_delay:decimal(7,2)>" in plan


def test_checks_find_corruption(spark, stored):
    # A duplicated fact, an orphan airline key and an over-long city, made up for this test.
    fact = stored.fact
    dup = fact.limit(1)
    orphan = fact.limit(1).withColumn("airline_key", F.lit(999_999)).withColumn("flight_key", F.lit(-1).cast("long"))
    bad_fact = fact.unionByName(dup).unionByName(orphan)
    long_city = stored.dim_airport.limit(1).withColumn("city", F.lit("x" * 101)).withColumn("airport_key", F.lit(-5))
    bad = Star(stored.dim_date, stored.dim_airline, stored.dim_airport.unionByName(long_city), bad_fact)
    unique = {r[0]: r[1] for r in check_unique_keys(bad).collect()}
    assert unique["pk_fact_flight"] == 2
    assert unique["uq_airport_code"] == 2
    foreign = {r[0]: r[1] for r in check_foreign_keys(bad).collect()}
    assert foreign["fk_airline"] == 1 and foreign["fk_date"] == 0
    report = {r["check_name"]: r["passed"] for r in load_checks(bad).collect()}
    assert report["length"] is False and report["fk_airline"] is False and report["pk_dim_airport"] is True


def test_star_join_broadcasts_every_dimension(spark, stored):
    from aerostar.plans.modeling import star_join

    plan = plan_text(star_join(spark, data_dir("sf0.01")))
    assert plan.count("BroadcastHashJoin") >= 4
    assert "SortMergeJoin" not in plan and "Python" not in plan


def test_star_does_not_depend_on_input_partitioning(spark):
    from aerostar.operators.clean import cleaned_rows
    from aerostar.operators.star import build_star
    from aerostar.sources.landed import read_landed

    flight_rows, members = read_landed(spark, data_dir("sf0.001"))
    one = build_star(cleaned_rows(flight_rows, members))
    # The same lines in another order and split.
    shuffled = build_star(cleaned_rows(flight_rows.repartition(7, "Origin"), members.repartition(3)))
    for name in ("dim_date", "dim_airline", "dim_airport", "fact_flight"):
        assert sorted(map(tuple, one.tables()[name].collect())) == sorted(map(tuple, shuffled.tables()[name].collect()))


def test_repeated_fact_keys_are_found_by_bitmaps(spark):
    from aerostar.operators.checks import duplicate_numbered_rows, duplicate_rows

    # Two copies of one key, three of another, one key on two dates, and rows that lack a part of their key.
    day = F.date_add(F.lit("2023-01-01").cast("date"), F.col("flight_key").cast("int") % 7)
    unique = spark.range(1, 100_001).select(F.col("id").alias("flight_key")).withColumn("flight_date", day)
    copies = spark.createDataFrame([(5,), (70_000,), (70_000,)], "flight_key long").withColumn("flight_date", day)
    other = spark.sql("SELECT 40000L AS flight_key, DATE'2030-01-01' AS flight_date UNION ALL SELECT NULL, DATE'2030-01-01' "
                      "UNION ALL SELECT NULL, DATE'2030-01-01' UNION ALL SELECT 9L, NULL UNION ALL SELECT 9L, NULL")
    keys = ["flight_key", "flight_date"]
    for rows, expected in ((unique, 0), (unique.unionByName(copies).unionByName(other), 5), (unique.limit(0), 0)):
        assert duplicate_numbered_rows(rows, "flight_key", ["flight_date"]).first()[0] == expected
        assert duplicate_rows(rows, keys).first()[0] == expected


def test_many_ranges_are_numbered_month_by_month(spark, monkeypatch):
    from aerostar.operators import keys

    rows = spark.range(5000).select((F.col("id") * 7919 % 5000).alias("place"), F.expr("date_add(DATE'2023-01-01', int(id % 3 * 31))").alias("month"))
    direct = keys.number_large(rows, ["month", "place"], "n", 40, leading="month").orderBy("n").collect()
    monkeypatch.setattr(keys, "MAX_RANGES", 20)
    by_month = keys.number_large(rows, ["month", "place"], "n", 40, leading="month").orderBy("n").select("place", "month", "n").collect()
    assert by_month == direct and [r.n for r in by_month] == list(range(1, 5001))
    assert keys.number_large(rows.limit(1), ["month", "place"], "n", 40, leading="month").first().n == 1


def test_numbering_by_position_takes_one_shuffle_and_spreads_masses_of_copies(spark, monkeypatch):
    from aerostar.operators import keys

    places = [(i % 3, i * 7919 % 5000 * 1000) for i in range(5000)] + [(1, 2000)] * 500
    rows = spark.createDataFrame(places, "month int, place long").repartition(5)
    numbered = keys.number_by_position(rows, "month", "place", "n")
    # The rows are dealt out as they come: nothing but the small table of counts was stored before.
    assert plan_text(numbered).count("LogicalRDD") == 0 and "Scan ExistingRDD" in plan_text(numbered)
    expected = [(*place, n) for n, place in enumerate(sorted(places), 1)]
    assert sorted(map(tuple, numbered.collect()), key=lambda r: r[2]) == expected
    monkeypatch.setattr(keys, "MAX_BLOCK_ROWS", 100)
    assert sorted(map(tuple, keys.number_by_position(rows, "month", "place", "n").collect()), key=lambda r: r[2]) == expected
    assert keys.number_by_position(rows.limit(0), "month", "place", "n").count() == 0


def test_dimensions_read_the_lines_once(spark, monkeypatch):
    from aerostar.operators import dimensions

    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    # Made-up lines: a code whose name and a place whose city change on the way.
    lines = spark.sql("SELECT id AS source_position, DATE'2023-01-01' AS FlightDate, 'AA' AS IATA_Code_Marketing_Airline, "
                      "concat('N', id) AS Marketing_Airline_Network, 'JFK' AS Origin, concat('C', id) AS OriginCityName, 'NY' AS OriginState, "
                      "'x' AS OriginStateName, 'LAX' AS Dest, 'L' AS DestCityName, 'CA' AS DestState, 'y' AS DestStateName FROM range(2, 42, 2)")
    dims = dimensions.build_dimensions(lines.mapInArrow(count, lines.schema))
    assert dims.dim_airline.collect() == [(1, "AA", "N40")]
    assert [tuple(r) for r in dims.dim_airport.collect()] == [(1, "JFK", "C2", "NY", "x"), (2, "LAX", "L", "CA", "y")]
    assert read.value == 20
