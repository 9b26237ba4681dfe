"""Delay and cancellation reports over the star.

Every report is a grouped aggregation that Spark runs as partial (map-side)
plus final hash aggregation, so only one small row per group and task is
shuffled. Airline names and airport codes come from broadcast lookups of the
size-checked dimensions. Means are the exact decimal sum over the count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerostar.functions.measures import count_flag, exact_mean, mean_of_sums, share_pct
from aerostar.operators.filters import DateLike, filter_cancelled, filter_date_range, filter_day_airline
from aerostar.operators.joins import lookup_join
from aerostar.operators.star import Star

# Delay causes as the delay-cause sheet lists them.
SHEET_CAUSES = ("carrier_delay", "late_aircraft_delay", "nas_delay", "weather_delay")
# All five delay causes in their documented order.
ALL_CAUSES = ("carrier_delay", "weather_delay", "nas_delay", "security_delay", "late_aircraft_delay")


def with_airline_name(fact: DataFrame, dim_airline: DataFrame) -> DataFrame:
    return lookup_join(fact, dim_airline.select("airline_key", "airline_name"), "airline_key")


def with_airport_codes(fact: DataFrame, dim_airport: DataFrame) -> DataFrame:
    origins = dim_airport.select(F.col("airport_key").alias("origin_key"), F.col("airport_code").alias("origin_code"))
    dests = dim_airport.select(F.col("airport_key").alias("dest_key"), F.col("airport_code").alias("dest_code"))
    return lookup_join(lookup_join(fact, origins, "origin_key"), dests, "dest_key")


def _mean_delay(df: DataFrame, keys: list[str | Column]) -> DataFrame:
    return df.groupBy(*keys).agg(exact_mean("arr_delay").alias("avg_arr_delay"))


def avg_delay_by_airline_key(fact: DataFrame) -> DataFrame:
    """Mean arrival delay per airline key, worst first."""
    return _mean_delay(fact, ["airline_key"]).orderBy(F.desc("avg_arr_delay"), F.asc("airline_key"))


def avg_delay_by_airline_key_range(fact: DataFrame, lo: DateLike, hi: DateLike) -> DataFrame:
    """Mean arrival delay per airline key within a date range; reads only the months it touches."""
    return _mean_delay(filter_date_range(fact, lo, hi), ["airline_key"])


def avg_delay_by_airline(star: Star, fact: DataFrame | None = None) -> DataFrame:
    """Mean arrival delay per airline name, worst first; codes sharing a name merge."""
    rows = with_airline_name(star.fact if fact is None else fact, star.dim_airline)
    return _mean_delay(rows, ["airline_name"]).orderBy(F.desc("avg_arr_delay"), F.asc("airline_name"))


def avg_delay_by_airline_range(star: Star, lo: DateLike, hi: DateLike) -> DataFrame:
    """Mean arrival delay per airline name within a date range, worst first."""
    return avg_delay_by_airline(star, filter_date_range(star.fact, lo, hi))


def rounded_mean(c: str, places: int = 2) -> Column:
    """Exact decimal mean rounded half away from zero, as a double.

    The decimal division keeps enough scale that rounding it is exact.
    """
    return F.round(F.sum(c) / F.count(F.lit(1)), places).cast("double")


def top_delayed_airlines(star: Star, k: int = 10) -> DataFrame:
    """The k airlines with the highest mean arrival delay, rounded to 2 places."""
    rows = with_airline_name(star.fact, star.dim_airline)
    means = rows.groupBy("airline_name").agg(rounded_mean("arr_delay").alias("avg_arr_delay"))
    return means.orderBy(F.desc("avg_arr_delay"), F.asc("airline_name")).limit(k)


def daily_delay_by_airline(star: Star, lo: DateLike, hi: DateLike) -> DataFrame:
    """Mean arrival delay per day and airline name within a date range."""
    rows = with_airline_name(filter_date_range(star.fact, lo, hi), star.dim_airline)
    return _mean_delay(rows, ["flight_date", "airline_name"]).orderBy("flight_date", "airline_name")


def day_airline_drilldown(star: Star, day: DateLike, airline_code: str) -> DataFrame:
    """Flight count and mean arrival delay for one day and airline; always exactly one row."""
    rows = filter_day_airline(star.fact, star.dim_airline, day, airline_code)
    return rows.agg(F.count(F.lit(1)).alias("flights"), exact_mean("arr_delay").alias("avg_arr_delay"))


def top_cancelled_origin_keys(fact: DataFrame, k: int = 20) -> DataFrame:
    """The k origin keys with the most cancelled flights."""
    counts = filter_cancelled(fact).groupBy("origin_key").agg(F.count(F.lit(1)).alias("cancellations"))
    return counts.orderBy(F.desc("cancellations"), F.asc("origin_key")).limit(k)


def top_cancelled_airports(star: Star, k: int = 20) -> DataFrame:
    """The k origin airports, by code and state name, with the most cancelled flights.

    Cancellations are counted per origin key first, so only one row per
    airport meets the dimension lookup.
    """
    per_key = filter_cancelled(star.fact).groupBy("origin_key").agg(F.count(F.lit(1)).alias("cancellations"))
    airports = star.dim_airport.select(F.col("airport_key").alias("origin_key"), "airport_code", "state_name")
    named = lookup_join(per_key, airports, "origin_key")
    grouped = named.groupBy("airport_code", "state_name").agg(F.sum("cancellations").cast("long").alias("cancellations"))
    return grouped.orderBy(F.desc("cancellations"), F.asc("airport_code")).limit(k)


def monthly_delay_trend(fact: DataFrame) -> DataFrame:
    """Mean arrival delay per calendar year and month of the flight date."""
    return (
        fact.groupBy(F.year("flight_date").cast("smallint").alias("year"),
                     F.month("flight_date").cast("smallint").alias("month"))
        .agg(exact_mean("arr_delay").alias("avg_arr_delay"))
        .orderBy("year", "month")
    )


def monthly_delay_trend_by_origin_state(star: Star) -> DataFrame:
    """Mean arrival delay per month and state of the origin airport; null for airports without a state.

    Flights are summed per month and airport before airports are looked up.
    """
    by_airport = star.fact.groupBy(
        F.year("flight_date").cast("smallint").alias("year"), F.month("flight_date").cast("smallint").alias("month"),
        "origin_key").agg(F.sum("arr_delay").alias("minutes"), F.count(F.lit(1)).alias("flights"))
    states = star.dim_airport.select(F.col("airport_key").alias("origin_key"), F.col("state_code").alias("origin_state"))
    return (
        lookup_join(by_airport, states, "origin_key")
        .groupBy("year", "month", "origin_state")
        .agg(mean_of_sums("minutes", "flights").alias("avg_arr_delay"))
        .orderBy("year", "month", "origin_state")
    )


def kpi_total_flights(fact: DataFrame) -> DataFrame:
    return fact.agg(F.count(F.lit(1)).alias("total_flights"))


def kpi_avg_delay(fact: DataFrame) -> DataFrame:
    return fact.agg(exact_mean("arr_delay").alias("avg_arr_delay"))


def kpi_cancelled_pct(fact: DataFrame) -> DataFrame:
    return fact.agg(share_pct("cancelled").alias("cancelled_pct"))


def headline_kpis(fact: DataFrame) -> DataFrame:
    """The three headline figures in one aggregation."""
    return fact.agg(
        F.count(F.lit(1)).alias("total_flights"),
        exact_mean("arr_delay").alias("avg_arr_delay"),
        share_pct("cancelled").alias("cancelled_pct"),
    )


def _long_by_quarter(fact: DataFrame, causes: tuple[str, ...], value: str, mean: bool) -> DataFrame:
    quarter = F.quarter("flight_date").cast("smallint").alias("quarter")
    aggs = [(exact_mean(c) if mean else F.sum(c)).alias(c) for c in causes]
    wide = fact.groupBy(quarter).agg(*aggs)
    long = F.array(*[
        F.struct(F.lit(i).alias("cause_order"), F.lit(c).alias("cause"), F.col(c).alias(value))
        for i, c in enumerate(causes)
    ])
    return wide.select("quarter", F.inline(long)).orderBy("quarter", "cause_order").drop("cause_order")


def delay_causes_by_quarter(fact: DataFrame) -> DataFrame:
    """Mean minutes of four delay causes per quarter number (years merged), long form."""
    return _long_by_quarter(fact, SHEET_CAUSES, "avg_minutes", mean=True)


def delay_cause_minutes_by_quarter(fact: DataFrame) -> DataFrame:
    """Total minutes of each of the five delay causes per quarter number (years merged), long form."""
    return _long_by_quarter(fact, ALL_CAUSES, "minutes", mean=False)


def arrival_delay_distribution(fact: DataFrame, width: int = 15) -> DataFrame:
    """Facts per fixed-width bin of arrival delay; bin_start = floor(delay / width) * width."""
    bin_start = (F.floor(F.col("arr_delay") / F.lit(width)) * F.lit(width)).cast("long").alias("bin_start")
    return fact.groupBy(bin_start).agg(F.count(F.lit(1)).alias("flights")).orderBy("bin_start")


def monthly_airline_scorecard(star: Star) -> DataFrame:
    """Per month and airline name: flights, mean arrival delay and cancelled share."""
    per_key = star.fact.groupBy("flight_month", "airline_key").agg(
        F.count(F.lit(1)).alias("flights"),
        F.sum("arr_delay").alias("arr_delay_sum"),
        count_flag("cancelled").alias("cancellations"),
    )
    named = with_airline_name(per_key, star.dim_airline)
    return (
        named.groupBy("flight_month", "airline_name")
        .agg(
            F.sum("flights").cast("long").alias("flights"),
            F.try_divide(F.sum("arr_delay_sum").cast("double"), F.sum("flights").cast("double")).alias("avg_arr_delay"),
            F.try_divide((F.sum("cancellations") * 100).cast("double"), F.sum("flights").cast("double")).alias("cancelled_pct"),
        )
        .orderBy("flight_month", "airline_name")
    )


def quarterly_airline_delay_report(star: Star) -> DataFrame:
    """Mean arrival delay per year, quarter and airline name, ranked within each quarter."""
    rows = with_airline_name(star.fact, star.dim_airline)
    means = rows.groupBy(
        F.year("flight_date").cast("smallint").alias("year"),
        F.quarter("flight_date").cast("smallint").alias("quarter"),
        "airline_name",
    ).agg(F.count(F.lit(1)).alias("flights"), exact_mean("arr_delay").alias("avg_arr_delay"))
    # The window partitions the small aggregate (one row per quarter and airline), not the fact.
    within = Window.partitionBy("year", "quarter").orderBy(F.desc("avg_arr_delay"))
    return means.withColumn("rank", F.rank().over(within).cast("int")).orderBy("year", "quarter", "rank", "airline_name")


def origin_cancellation_rate(star: Star) -> DataFrame:
    """Per origin airport: departures, cancellations and cancelled share."""
    per_key = star.fact.groupBy("origin_key").agg(
        F.count(F.lit(1)).alias("flights"), count_flag("cancelled").alias("cancellations")
    )
    airports = star.dim_airport.select(F.col("airport_key").alias("origin_key"), "airport_code", "state_name")
    named = lookup_join(per_key, airports, "origin_key")
    return named.select(
        "airport_code",
        "state_name",
        F.col("flights").cast("long").alias("flights"),
        F.col("cancellations").cast("long").alias("cancellations"),
        F.try_divide((F.col("cancellations") * 100).cast("double"), F.col("flights").cast("double")).alias("cancelled_pct"),
    ).orderBy("airport_code")


def cancellation_reasons_by_month(fact: DataFrame) -> DataFrame:
    """Cancelled flights per month and cancellation code."""
    return (
        filter_cancelled(fact)
        .groupBy("flight_month", "cancellation_code")
        .agg(F.count(F.lit(1)).alias("cancellations"))
        .orderBy("flight_month", "cancellation_code")
    )


def route_delay_summary(star: Star) -> DataFrame:
    """Flights, mean arrival delay and cancellations per directed origin-destination route.

    Aggregated on the integer keys first; codes are looked up on the result.
    """
    per_route = star.fact.groupBy("origin_key", "dest_key").agg(
        F.count(F.lit(1)).alias("flights"),
        exact_mean("arr_delay").alias("avg_arr_delay"),
        count_flag("cancelled").alias("cancellations"),
    )
    named = with_airport_codes(per_route, star.dim_airport)
    # One row per route can be many rows; they are left unsorted rather than range-partitioned for order.
    return named.select(
        "origin_code", "dest_code", "flights", "avg_arr_delay", F.col("cancellations").cast("long").alias("cancellations")
    )


def arrival_delay_percentiles_approx(star: Star, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of arrival delay per airline name.

    ``percentile_approx`` keeps a bounded summary per group and merges partial
    summaries, so no group is ever gathered into one task; its rank error is at
    most 1/accuracy of the group size.
    """
    rows = with_airline_name(star.fact, star.dim_airline)
    q = F.percentile_approx(F.col("arr_delay").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (
        rows.groupBy("airline_name")
        .agg(F.count(F.lit(1)).alias("flights"), q.alias("q"))
        .select("airline_name", "flights", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                F.col("q")[2].alias("p99"))
        .orderBy("airline_name")
    )


def distinct_aircraft_approx(cleaned_with_tail: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Approximate distinct tail numbers per airline code and month, with exact flight counts.

    HyperLogLog++ sketches merge across tasks, so the estimate costs a fixed
    amount of memory per group however many flights it has.
    """
    rows = cleaned_with_tail.where(F.col("IATA_Code_Marketing_Airline").isNotNull())
    return (
        rows.groupBy(F.col("IATA_Code_Marketing_Airline").alias("airline_code"),
                     F.trunc("FlightDate", "month").alias("flight_month"))
        .agg(F.count(F.lit(1)).alias("flights"),
             F.approx_count_distinct("Tail_Number", relative_error).alias("aircraft_estimate"))
        .orderBy("airline_code", "flight_month")
    )


# Arrival within this many minutes of schedule counts as on time.
ON_TIME_MINUTES = 15


def on_time_performance(star: Star) -> DataFrame:
    """Per month and airline name: flights, on-time arrivals and on-time share.

    A flight is on time when it was neither cancelled nor diverted and arrived
    less than 15 minutes after schedule.
    """
    on_time = (F.col("cancelled") == 0) & (F.col("diverted") == 0) & (F.col("arr_delay") < ON_TIME_MINUTES)
    per_key = star.fact.groupBy("flight_month", "airline_key").agg(
        F.count(F.lit(1)).alias("flights"), F.count_if(on_time).alias("on_time_flights")
    )
    named = with_airline_name(per_key, star.dim_airline)
    return (
        named.groupBy("flight_month", "airline_name")
        .agg(F.sum("flights").cast("long").alias("flights"), F.sum("on_time_flights").cast("long").alias("on_time_flights"))
        .withColumn("on_time_pct", (F.col("on_time_flights") * 100).cast("double") / F.col("flights").cast("double"))
        .orderBy("flight_month", "airline_name")
    )


def airport_taxi_times(star: Star) -> DataFrame:
    """Per airport: mean taxi-out minutes of its departures and mean taxi-in minutes of its arrivals.

    Flights that did not complete the leg (cancelled for taxi-out and
    taxi-in, diverted for taxi-in) are left out, since their times were
    never measured.
    """
    departures = star.fact.where(F.col("cancelled") == 0).groupBy(F.col("origin_key").alias("airport_key")).agg(
        F.count(F.lit(1)).alias("departures"), exact_mean("taxi_out").alias("avg_taxi_out"))
    arrivals = star.fact.where((F.col("cancelled") == 0) & (F.col("diverted") == 0)).groupBy(
        F.col("dest_key").alias("airport_key")).agg(
        F.count(F.lit(1)).alias("arrivals"), exact_mean("taxi_in").alias("avg_taxi_in"))
    both = departures.join(arrivals, "airport_key", "full_outer")
    named = lookup_join(both, star.dim_airport.select("airport_key", "airport_code"), "airport_key")
    return named.select(
        "airport_code",
        F.coalesce("departures", F.lit(0)).cast("long").alias("departures"),
        "avg_taxi_out",
        F.coalesce("arrivals", F.lit(0)).cast("long").alias("arrivals"),
        "avg_taxi_in",
    ).orderBy("airport_code")


def busiest_routes_by_month(star: Star, k: int = 5) -> DataFrame:
    """The k directed routes with the most flights in each month, ranked within the month.

    Flights are counted per (month, origin key, destination key) first; the
    ranking window then partitions that aggregate by month, never the fact.
    Ties share a rank (standard competition ranking) and are all kept.
    """
    per_route = star.fact.groupBy("flight_month", "origin_key", "dest_key").agg(F.count(F.lit(1)).alias("flights"))
    ranked = per_route.withColumn(
        "rank", F.rank().over(Window.partitionBy("flight_month").orderBy(F.desc("flights"))).cast("int")
    ).where(F.col("rank") <= k)
    named = with_airport_codes(ranked, star.dim_airport)
    return named.select("flight_month", "rank", "origin_code", "dest_code", "flights").orderBy(
        "flight_month", "rank", "origin_code", "dest_code")


def delay_cause_share_by_airline(star: Star) -> DataFrame:
    """Per airline name and delay cause: total minutes and the cause's share of the airline's cause minutes."""
    per_key = star.fact.groupBy("airline_key").agg(*[F.sum(c).alias(c) for c in ALL_CAUSES])
    named = with_airline_name(per_key, star.dim_airline).groupBy("airline_name").agg(
        *[F.sum(c).alias(c) for c in ALL_CAUSES])
    total = sum((F.col(c) for c in ALL_CAUSES[1:]), F.col(ALL_CAUSES[0]))
    long = F.array(*[
        F.struct(F.lit(i).alias("cause_order"), F.lit(c).alias("cause"),
                 F.col(c).cast("decimal(17,2)").alias("minutes"),
                 F.when(total > 0, (F.col(c) * 100).cast("double") / total.cast("double")).alias("share_pct"))
        for i, c in enumerate(ALL_CAUSES)
    ])
    return named.select("airline_name", F.inline(long)).orderBy("airline_name", "cause_order").drop("cause_order")
