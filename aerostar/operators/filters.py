"""Fact filters.

Every date filter also states the month range on ``flight_month``, the
partition column of the stored fact, so a scan of the warehouse reads only the
month folders the filter touches (``PartitionFilters`` in the plan) on top of
row-group skipping on ``flight_date``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostar.operators.joins import lookup_join

DateLike = str | dt.date


def as_date(d: DateLike) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(d)


def first_of_month(d: DateLike) -> dt.date:
    return as_date(d).replace(day=1)


def filter_date_range(fact: DataFrame, lo: DateLike, hi: DateLike) -> DataFrame:
    """Facts with ``lo <= flight_date <= hi``, reading only the months the range touches."""
    lo, hi = as_date(lo), as_date(hi)
    return fact.where(
        F.col("flight_month").between(F.lit(first_of_month(lo)), F.lit(first_of_month(hi)))
        & F.col("flight_date").between(F.lit(lo), F.lit(hi))
    )


def airline_keys(dim_airline: DataFrame, codes: Iterable[str]) -> DataFrame:
    """Keys of the given airline codes, matched exactly."""
    return dim_airline.where(F.col("airline_code").isin(list(codes))).select("airline_key")


def filter_day_airline(fact: DataFrame, dim_airline: DataFrame, day: DateLike, airline_code: str) -> DataFrame:
    """Facts of one date and one airline code, reading only that date's month."""
    day = as_date(day)
    on_day = fact.where((F.col("flight_month") == F.lit(first_of_month(day))) & (F.col("flight_date") == F.lit(day)))
    return lookup_join(on_day, airline_keys(dim_airline, [airline_code]), "airline_key", "left_semi")


def filter_cancelled(fact: DataFrame) -> DataFrame:
    """Cancelled flights only."""
    return fact.where(F.col("cancelled") == 1)


def filter_selected_months(fact: DataFrame, months: Iterable[tuple[int, int]]) -> DataFrame:
    """Facts of the selected (year, month) pairs; an empty selection keeps everything.

    Pairs are matched as pairs, through the month partition column.
    """
    starts = sorted({dt.date(int(y), int(m), 1) for y, m in months})
    if not starts:
        return fact
    return fact.where(F.col("flight_month").isin(starts))


def filter_airline_origin(
    fact: DataFrame,
    dim_airline: DataFrame,
    dim_airport: DataFrame,
    airline_codes: Iterable[str],
    origin_codes: Iterable[str] | DataFrame,
    lo: DateLike,
    hi: DateLike,
) -> DataFrame:
    """Facts of the given airlines and origin airports within a date range, with their codes.

    ``origin_codes`` may be a list or a one-column DataFrame of airport codes.
    """
    airlines = dim_airline.where(F.col("airline_code").isin(list(airline_codes))).select("airline_key", "airline_code")
    if isinstance(origin_codes, DataFrame):
        wanted = origin_codes.select(F.col(origin_codes.columns[0]).alias("airport_code"))
        origins = lookup_join(dim_airport, wanted, "airport_code", "left_semi")
    else:
        origins = dim_airport.where(F.col("airport_code").isin(list(origin_codes)))
    origins = origins.select(F.col("airport_key").alias("origin_key"), F.col("airport_code").alias("origin_code"))
    in_range = filter_date_range(fact, lo, hi)
    joined = lookup_join(lookup_join(in_range, airlines, "airline_key"), origins, "origin_key")
    return joined.select("flight_key", "flight_date", "airline_code", "origin_code", "arr_delay", "cancelled")
