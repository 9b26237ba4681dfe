"""Hand-worked results on a small landing with redeliveries, junk dates, repeats and late lines."""

from __future__ import annotations

import datetime as dt

import pytest

from aerostar.operators import analytics, checks
from aerostar.operators.clean import MissingColumnsError, cleaned_rows
from aerostar.operators.star import build_star
from aerostar.plans import modeling
from aerostar.sources.landed import read_landed
from landing import line, member, small_landing, write_landing

D = dt.date


@pytest.fixture(scope="module")
def landing(spark):
    return small_landing(spark)


@pytest.fixture(scope="module")
def star(spark, landing):
    return build_star(cleaned_rows(*read_landed(spark, landing)), with_flight_key=True)


def test_cleaning_keeps_latest_delivery_and_drops_bad_dates(spark, landing):
    cleaned = modeling.clean_flight_rows(spark, landing)
    rows = cleaned.collect()
    assert len(rows) == 8
    assert {r["member_id"] for r in rows} == {2, 3}
    by_line = {(r["member_id"], r["line_no"]): r for r in rows}
    assert by_line[(3, 3)]["ArrDelay"] == 0.0 and by_line[(3, 3)]["Cancelled"] == 1
    assert by_line[(3, 4)]["ArrDelay"] == 0.0 and by_line[(3, 4)]["Diverted"] == 1
    assert by_line[(2, 2)]["Distance"] is None
    assert by_line[(3, 2)]["CancellationCode"] == "N/A"
    assert by_line[(3, 6)]["IATA_Code_Marketing_Airline"] is None


def test_dimensions(star):
    dates = {r["calendar_date"]: r for r in star.dim_date.collect()}
    assert sorted(dates) == [D(2023, 1, 1), D(2023, 1, 15), D(2023, 1, 31), D(2023, 2, 1)]
    first = dates[D(2023, 1, 1)]
    assert (first["date_key"], first["day_of_week"], first["day_name"], first["is_weekend"]) == (1, 7, "Sunday", True)
    assert first["month_name"] == "January" and first["quarter"] == 1
    airlines = [tuple(r) for r in star.dim_airline.orderBy("airline_key").collect()]
    assert airlines == [(1, "AA", "AA2"), (2, "DL", "DL")]
    airports = [tuple(r) for r in star.dim_airport.orderBy("airport_key").collect()]
    assert [a[1] for a in airports] == ["JFK", "LAX", "SEA", "BOS"]
    assert airports[0][2] == "New York, NY"


def test_fact_keys_follow_month_then_source_order(star):
    facts = star.fact.orderBy("flight_key").select("flight_key", "flight_date", "arr_delay", "flight_month").collect()
    assert [r["flight_key"] for r in facts] == [1, 2, 3, 4, 5, 6]
    assert [float(r["arr_delay"]) for r in facts] == [10.0, 0.0, 0.0, 5.0, -4.0, 30.0]
    assert [r["flight_month"] for r in facts] == [D(2023, 1, 1)] * 4 + [D(2023, 2, 1)] * 2


def test_reports(star):
    by_name = {r["airline_name"]: r["avg_arr_delay"] for r in analytics.avg_delay_by_airline(star).collect()}
    assert by_name == {"AA2": pytest.approx(2.0), "DL": pytest.approx(35 / 3)}
    assert [tuple(r) for r in analytics.top_cancelled_airports(star).collect()] == [("LAX", None, 1)]
    kpis = analytics.headline_kpis(star.fact).first()
    assert kpis["total_flights"] == 6
    assert kpis["avg_arr_delay"] == pytest.approx(41 / 6)
    assert kpis["cancelled_pct"] == pytest.approx(100 / 6)
    causes = {(r["quarter"], r["cause"]): r["avg_minutes"] for r in analytics.delay_causes_by_quarter(star.fact).collect()}
    assert causes[(1, "carrier_delay")] == pytest.approx(20 / 6)
    assert causes[(1, "nas_delay")] == pytest.approx(10 / 6)
    assert [r["cause"] for r in analytics.delay_causes_by_quarter(star.fact).collect()] == list(analytics.SHEET_CAUSES)


def test_rejected_repeated_and_misfiled(spark, landing):
    rejected = sorted((r["member_id"], r["line_no"], r["reason"])
                      for r in modeling.rejected_flight_rows(spark, landing).collect())
    assert rejected == [(3, 5, "invalid_date"), (3, 6, "missing_airline_code"), (3, 6, "missing_airline_code")]
    assert [tuple(r) for r in modeling.repeated_flight_lines(spark, landing).collect()] == [(3, 6, 2)]
    assert [tuple(r) for r in modeling.misfiled_month_rows(spark, landing).collect()] == [
        (D(2023, 2, 1), D(2023, 1, 1), 1)
    ]


def test_partition_counts_and_missing_months(star):
    counts = [tuple(r) for r in checks.partition_row_counts(star.fact).collect()]
    assert counts == [(D(2023, 1, 1), 4), (D(2023, 2, 1), 2), (None, 6)]
    missing = [r["month_start"] for r in checks.missing_months(star.fact).collect()]
    assert len(missing) == 22 and missing[0] == D(2023, 3, 1)


def test_load_checks_pass_on_a_clean_star(star):
    report = {r["check_name"]: r["violations"] for r in checks.load_checks(star).collect()}
    assert len(report) == 14 and set(report.values()) == {0}


def test_missing_kept_column_fails_naming_it(spark):
    header = "FlightDate,Origin,Dest"
    folder = write_landing(spark, [member(1, "ontime_2023_01_seg0000.zip", "x.csv", "2023-02-01 00:00:00", header)],
                           [line(1, 2, FlightDate="2023-01-05")])
    with pytest.raises(MissingColumnsError) as err:
        cleaned_rows(*read_landed(spark, folder))
    assert "Distance" in str(err.value) and "ArrDelay" in str(err.value)


def test_empty_landing_gives_empty_reports(spark):
    folder = write_landing(spark, [member(1, "ontime_2023_01_seg0000.zip", "x.csv", "2023-02-01 00:00:00")], [])
    star = build_star(cleaned_rows(*read_landed(spark, folder)), with_flight_key=True)
    assert star.fact.count() == 0
    assert checks.partition_row_counts(star.fact).count() == 0
    assert analytics.kpi_avg_delay(star.fact).first()["avg_arr_delay"] is None
    assert analytics.kpi_total_flights(star.fact).first()["total_flights"] == 0


def test_cross_filter_with_an_empty_selection_keeps_the_headline_rows(star):
    from aerostar.operators.dashboard import dashboard_cross_filter

    rows = {(r["panel"], r["label"]): r["value"] for r in dashboard_cross_filter(star, [(2030, 1)]).collect()}
    assert rows == {("total_flights", None): 0.0, ("avg_arr_delay", None): None, ("cancelled_pct", None): None}


def test_dashboard_selections(spark, star):
    from aerostar.operators.dashboard import dashboard_airline_panel, dashboard_refresh

    # Made-up saved selections: January, nothing (all months), a month without flights, and a repeat.
    selections = spark.createDataFrame(
        [(1, [202301]), (2, []), (3, None), (4, [202501]), (5, [202302, 202302])],
        "selection_id bigint, months array<int>")
    got = {r["selection_id"]: (r["total_flights"], r["avg_arr_delay"], r["cancelled_pct"])
           for r in dashboard_refresh(star.fact, selections).collect()}
    assert got[1] == (4, pytest.approx(15 / 4), pytest.approx(25.0))
    assert got[2] == got[3] == (6, pytest.approx(41 / 6), pytest.approx(100 / 6))
    assert got[4] == (0, None, None)
    assert got[5] == (2, pytest.approx(13.0), pytest.approx(0.0))
    panel = {(r["selection_id"], r["airline_name"]): r["flights"] for r in dashboard_airline_panel(star, selections).collect()}
    assert panel[(1, "AA2")] == 2 and panel[(1, "DL")] == 2 and (4, "DL") not in panel


def test_hostile_values_become_nulls_and_violations(spark):
    from aerostar.operators.checks import check_column_rules
    from aerostar.plans.modeling import archive_landing_lag, misfiled_month_rows

    # Made-up broken values: an overflowing flag, a delay too large for the warehouse, a month 13 archive.
    folder = write_landing(
        spark,
        [member(1, "ontime_2023_13_seg0000.zip", "x.csv", "2024-01-20 00:00:00")],
        [line(1, 2, FlightDate="2023-01-05", IATA_Code_Marketing_Airline="AA", Marketing_Airline_Network="AA",
              Origin="JFK", Dest="LAX", ArrDelay="100000.00", Cancelled="1e20", DestState="TOOLONG"),
         line(1, 3, FlightDate="2023-01-06", IATA_Code_Marketing_Airline="AA", Marketing_Airline_Network="AA",
              Origin="JFK", Dest="LAX", ArrDelay="5.00")],
    )
    star = build_star(cleaned_rows(*read_landed(spark, folder)))
    rules = {(r["table_name"], r["column_name"], r["rule"]): r["violations"]
             for r in check_column_rules(star).collect()}
    assert rules[("fact_flight", "arr_delay", "range")] == 1
    assert rules[("fact_flight", "cancelled", "not_null")] == 1
    assert rules[("dim_airport", "state_code", "max_length")] == 1
    assert star.fact.where("arr_delay IS NULL").count() == 1
    assert [r["file_month"] for r in archive_landing_lag(spark, folder).collect()] == [None]
    assert misfiled_month_rows(spark, folder).count() == 0


def test_line_table_without_a_kept_column_fails_naming_it(spark, landing):
    flight_rows, members = read_landed(spark, landing)
    with pytest.raises(MissingColumnsError) as err:
        cleaned_rows(flight_rows.drop("Distance", "TaxiIn"), members)
    assert "Distance" in str(err.value) and "TaxiIn" in str(err.value)


def test_raw_profile_findings(spark, landing):
    from aerostar.plans.quality import profile_raw_flights

    got = {(r["finding"], r["column_name"]): (r["affected"], r["total"], r["pct"])
           for r in profile_raw_flights(spark, landing).collect()}
    assert got == {
        ("padded_header", "Operating_Airline "): (2, 2, 100.0),
        ("unnamed_column", None): (2, 2, 100.0),
        ("diversion_group", "Div1-Div5"): (6, 9, 100.0),
        ("cancellation_code_when_not_cancelled", "CancellationCode"): (8, 8, 100.0),
        ("arr_delay_when_cancelled", "ArrDelay"): (1, 1, 100.0),
        ("dep_delay_when_cancelled", "DepDelay"): (1, 1, 100.0),
        ("unparsed_flight_date", "FlightDate"): (1, 9, 11.11),
    }
