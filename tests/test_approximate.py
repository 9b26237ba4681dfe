"""Approximate reports against exact brute-force answers computed by DuckDB."""

from __future__ import annotations

from collections import defaultdict

from aerostar.plans import reports
from aerostar.plans.landing import STAR_SQL
from support import data_dir, duck_over


def test_percentiles_fall_within_the_rank_tolerance(spark):
    folder = data_dir("sf0.01")
    got = {r["airline_name"]: r for r in reports.arrival_delay_percentiles_approx(spark, folder).collect()}
    values = defaultdict(list)
    for name, delay in duck_over(folder).sql(
        STAR_SQL + "SELECT airline_name, CAST(arr_delay AS DOUBLE) FROM fact JOIN dim_airline USING (airline_key)"
    ).fetchall():
        values[name].append(delay)
    assert set(got) == set(values)
    for name, delays in values.items():
        delays.sort()
        n = len(delays)
        assert got[name]["flights"] == n
        for q, column in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            value = got[name][column]
            ranks = [i + 1 for i, v in enumerate(delays) if v == value]
            assert ranks, (name, column, value)
            assert any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks), (name, column, value)


def test_distinct_aircraft_within_five_percent(spark):
    folder = data_dir("sf0.01")
    got = {(r["airline_code"], r["flight_month"]): (r["flights"], r["aircraft_estimate"])
           for r in reports.distinct_aircraft_approx(spark, folder).collect()}
    exact = {(code, month): (flights, tails) for code, month, flights, tails in duck_over(folder).sql(
        STAR_SQL + """SELECT IATA_Code_Marketing_Airline, CAST(date_trunc('month', FlightDate) AS DATE),
                        COUNT(*), COUNT(DISTINCT Tail_Number)
                      FROM cleaned WHERE IATA_Code_Marketing_Airline IS NOT NULL GROUP BY 1, 2""").fetchall()}
    assert set(got) == set(exact)
    close = 0
    for key, (flights, tails) in exact.items():
        assert got[key][0] == flights
        if abs(got[key][1] - tails) <= 0.05 * max(tails, 1):
            close += 1
    assert close >= 0.95 * len(exact)
