"""Jobs on delay chains and fair comparisons, against plain Python over small made-up flights."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import random
import re
from collections import defaultdict
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from aerostar.plans.delays import broken_connections, like_for_like, root_causes
from aerostar.plans.landing import landed_cleaned
from landing import small_landing

CAUSES = ("carrier", "weather", "nas", "security")
CLEANED = ("member_id long, line_no long, Tail_Number string, FlightDate date, CRSDepTime string, Cancelled int, Diverted int, "
           "IATA_Code_Marketing_Airline string, ArrDelay double, LateAircraftDelay double, CarrierDelay double, "
           "WeatherDelay double, NASDelay double, SecurityDelay double")


def test_late_aircraft_minutes_go_to_the_start_of_their_chain(spark):
    random.seed(3)
    day = dt.date(2023, 5, 1)
    flights = [(1, i, random.choice(["N1", "N2", "N3", None]), day, random.choice(["0600", "0900", "1200", None]),
                int(random.random() < 0.1), 0, random.choice(["AA", "DL", None]), float(random.randint(-20, 60)),
                float(random.choice([-3, 0, 10, 25])), *(float(random.choice([-5, 0, 0, 7, 20])) for _ in CAUSES))
               for i in range(80)]
    expected = defaultdict(lambda: [0.0, 0.0])
    by_day = defaultdict(list)
    for f in flights:
        if f[2] and f[4] and not f[5]:
            by_day[f[2]].append(f)
    for legs in by_day.values():
        before = first = None
        for f in sorted(legs, key=lambda x: (x[4], x[0], x[1])):
            own, waited = [max(x, 0) for x in f[10:]], max(f[9], 0)
            carries_on = waited > 0 and before is not None and before[8] > 0
            first = first if carries_on else own
            for cause, direct, start in zip(CAUSES, own, first):
                expected[f[7], cause][0] += direct
                expected[f[7], cause][1] += waited * start / sum(first) if carries_on and sum(first) else 0
            expected[f[7], "unknown"][1] += 0 if carries_on and sum(first) else waited
            before = f
    rows = root_causes(spark.createDataFrame(flights + flights[:9], CLEANED)).collect()
    assert len(rows) == len(expected) == 15
    for r in rows:
        assert [r.direct_minutes, r.late_aircraft_minutes] == pytest.approx(expected[r.airline_code, r.cause])


def test_like_for_like_solves_the_penalised_least_squares(spark):
    rng = np.random.default_rng(4)
    months = [dt.date(2023, 1, 1), dt.date(2023, 2, 1)]
    facts = [(int(a), int(o), int(d), months[m], float(y)) for a, o, d, m, y in zip(
        rng.integers(1, 4, 90), rng.integers(1, 6, 90), rng.integers(1, 6, 90), rng.integers(0, 2, 90), rng.integers(-20, 90, 90))]
    schema = "airline_key int, origin_key int, dest_key int, flight_month date, arr_delay double"
    fact = spark.createDataFrame(facts, schema).withColumn("arr_delay", F.col("arr_delay").cast("decimal(7,2)"))
    star = SimpleNamespace(fact=fact, dim_airline=spark.createDataFrame([(1, "AA"), (2, "DL"), (3, "UA")], "airline_key int, airline_code string"))
    levels = sorted({(i, f[i]) for f in facts for i in range(4)})
    design = np.array([[1] + [f[i] == v for i, v in levels] for f in facts], float)
    delay = np.array([f[4] for f in facts])
    # Each effect is also a row of its own whose target is 0; the constant has none.
    penalty = np.eye(len(levels) + 1)[1:]
    effects = np.linalg.lstsq(np.vstack([design, penalty]), np.append(delay, np.zeros(len(levels))), rcond=None)[0]
    rows = {r.airline_code: r for r in like_for_like(star).collect()}
    assert len(rows) == 3
    for key, code in ((1, "AA"), (2, "DL"), (3, "UA")):
        flown = design.copy()
        flown[:, 1:4] = np.arange(1, 4) == key
        own = delay[[f[0] == key for f in facts]]
        assert (rows[code].flights, rows[code].avg_arr_delay) == (len(own), pytest.approx(own.mean()))
        assert rows[code].adjusted_arr_delay == pytest.approx((flown @ effects).mean())
    assert like_for_like(SimpleNamespace(fact=fact.limit(0), dim_airline=star.dim_airline)).count() == 0


@pytest.mark.parametrize("job", [lambda cleaned: cleaned, broken_connections], ids=["cleaning", "connections"])
def test_lines_are_parsed_by_compiled_code(spark, job):
    """The JVM never compiles a method of over 8000 bytes, and interprets it for every line."""
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    # Generated code can only be listed for plans that do not adapt.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    out = io.StringIO()
    try:
        with contextlib.redirect_stdout(out):
            job(landed_cleaned(spark, small_landing(spark), extra_text=("CRSDepTime", "CRSArrTime"))).explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", out.getvalue())]
    assert sizes and max(sizes) <= 8000


def test_legs_are_numbered_in_parts_that_follow_the_stored_size(spark, monkeypatch, tmp_path):
    from aerostar.plans import operations

    # Made-up flights of one aircraft and day; one line was delivered in three copies.
    flights = [(1, i, "N1", dt.date(2023, 5, 1), f"{i % 24:02}00", 0, 0, "AA", *[1.0] * 6) for i in range(40)]
    spark.createDataFrame(flights + flights[5:6] * 2, CLEANED).write.parquet(f"{tmp_path}/flights")
    monkeypatch.setattr(operations, "STORED_BYTES_PER_PART", 50)
    legs = operations.flights_by_leg(spark.read.parquet(f"{tmp_path}/flights"), ("ArrDelay",))
    assert legs.rdd.getNumPartitions() > int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Copies are dropped where the turns are numbered, without a table of all lines in memory.
    assert "Aggregate" not in legs._jdf.queryExecution().executedPlan().toString()
    expected = sorted(flights, key=lambda f: (f[4], f[1]))
    assert [(r.leg, r.line_no) for r in legs.orderBy("leg").collect()] == [(n, f[1]) for n, f in enumerate(expected, 1)]
