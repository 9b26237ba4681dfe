"""The arrival-delay forecast on flights it has not learned from."""

from __future__ import annotations

from pyspark.sql import functions as F

from aerostar.plans.operations import flights_for_forecast, forecast_delays
from aerostar.sources.landed import counted_lines, read_landed
from support import data_dir


def test_forecast_beats_the_departure_delay_and_ignores_the_arrival(spark):
    flights = flights_for_forecast(counted_lines(*read_landed(spark, data_dir("sf0.01")))).cache()
    known = flights.select("member_id", "line_no", "dep_delay")
    forecast = forecast_delays(flights)
    error = forecast.join(known, ["member_id", "line_no"]).agg(
        F.avg(F.abs(F.col("predicted_arr_delay") - F.col("arr_delay"))).alias("model"),
        F.avg(F.abs(F.col("dep_delay") - F.col("arr_delay"))).alias("departure"),
        F.count_if(F.col("predicted_arr_delay").isNull()).alias("absent")).first()
    assert error["model"] < error["departure"] and error["absent"] == 0

    late = F.when(F.col("flight_date") >= "2024-01-01", F.lit(999.0)).otherwise(F.col("arr_delay"))
    changed = forecast_delays(flights.withColumn("arr_delay", late))
    both = forecast.join(changed.select("member_id", "line_no", F.col("predicted_arr_delay").alias("again")),
                         ["member_id", "line_no"])
    assert both.where(F.abs(F.col("again") - F.col("predicted_arr_delay")) > 1e-6).isEmpty()


def test_without_earlier_flights_the_departure_delay_is_the_forecast(spark):
    flights = spark.createDataFrame(
        [(1, 2, "2024-02-01", 9.0, 7.0, 10.0, 500.0)],
        "member_id long, line_no long, flight_date string, arr_delay double, dep_delay double, taxi_out double, "
        "distance double").withColumn("flight_date", F.col("flight_date").cast("date"))
    assert [tuple(r) for r in forecast_delays(flights).collect()] == [(1, 2, 9.0, 7.0)]
