"""Date, airline and airport dimensions.

Each cleaned line offers its date, its airline and its two airports as
tagged occurrences, each with its source order packed into one long. One
hash aggregation over the lines reduces them to the distinct offers, with the
first and last source order of each (map-side partial aggregation ships only a
few rows per code and task). That small table then gives each date or code its
place in the order and the attributes that win: an airline's name from its last
line, an airport's place from its first occurrence.

Winners are chosen by explicit source order, never by arrival order, so the
result does not depend on how the input is split. The small table is
staged once in the checkpoint folder and numbered by small windows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostar.functions.calendar import calendar_parts
from aerostar.operators.joins import lookup_join
from aerostar.operators.keys import number_small
from aerostar.schema import DIM_AIRLINE_COLUMNS, DIM_AIRPORT_COLUMNS, DIM_DATE_COLUMNS
from aerostar.sources.landed import source_order


@dataclass(frozen=True)
class Dimensions:
    dim_date: DataFrame
    dim_airline: DataFrame
    dim_airport: DataFrame


def _occurrence(kind: str, code, calendar_date, name, city, state_code, state_name, seen):
    return F.struct(
        F.lit(kind).alias("kind"),
        code.alias("code"),
        calendar_date.alias("calendar_date"),
        name.alias("name"),
        city.alias("city"),
        state_code.alias("state_code"),
        state_name.alias("state_name"),
        seen.alias("seen"),
    )


def dimension_occurrences(cleaned: DataFrame) -> DataFrame:
    """Each cleaned row as four occurrences: its date, airline, origin and destination."""
    c = F.col
    no_text = F.lit(None).cast("string")
    no_date = F.lit(None).cast("date")
    occurrences = F.array(
        _occurrence("date", no_text, c("FlightDate"), no_text, no_text, no_text, no_text, source_order(0)),
        _occurrence("airline", c("IATA_Code_Marketing_Airline"), no_date, c("Marketing_Airline_Network"),
                    no_text, no_text, no_text, source_order(0)),
        _occurrence("airport", c("Origin"), no_date, no_text, c("OriginCityName"), c("OriginState"),
                    c("OriginStateName"), source_order(0)),
        _occurrence("airport", c("Dest"), no_date, no_text, c("DestCityName"), c("DestState"),
                    c("DestStateName"), source_order(1)),
    )
    return cleaned.select(F.inline(occurrences)).where((F.col("kind") == "date") | F.col("code").isNotNull())


def distinct_offers(occurrences: DataFrame) -> DataFrame:
    """One row per date, or code with its attributes: how often it occurs, and the source order of the first and last time."""
    return occurrences.groupBy("kind", "code", "calendar_date", "name", "city", "state_code", "state_name").agg(
        F.count(F.lit(1)).alias("occurrences"), F.min("seen").alias("first_seen"), F.max("seen").alias("last_seen"))


def winning_offers(offers: DataFrame) -> DataFrame:
    """One row per date or code: an airline's name on its last line, an airport's place at its first occurrence."""
    # Occurrences at one position are copies of one line, so any of them will do.
    return offers.groupBy("kind", "code", "calendar_date").agg(
        F.min("first_seen").alias("first_seen"), F.max_by("name", "last_seen").alias("name"),
        *[F.min_by(c, "first_seen").alias(c) for c in ("city", "state_code", "state_name")])


def dim_date_from(dates: DataFrame) -> DataFrame:
    """Date dimension from one row per distinct date in ``calendar_date``."""
    numbered = number_small(dates.select("calendar_date"), ["calendar_date"], "date_key")
    return numbered.select("date_key", "calendar_date", *calendar_parts(F.col("calendar_date"))).select(
        *DIM_DATE_COLUMNS)


def split_dimensions(winners: DataFrame) -> Dimensions:
    """The three numbered dimensions from the dates and codes with their winning attributes."""
    airlines = winners.where(F.col("kind") == "airline")
    airports = winners.where(F.col("kind") == "airport")
    dim_airline = number_small(airlines, ["first_seen"], "airline_key").select(
        "airline_key", F.col("code").alias("airline_code"), F.col("name").alias("airline_name")
    )
    dim_airport = number_small(airports, ["first_seen"], "airport_key").select(
        "airport_key", F.col("code").alias("airport_code"), "city", "state_code", "state_name"
    )
    return Dimensions(
        dim_date=dim_date_from(winners.where(F.col("kind") == "date")),
        dim_airline=dim_airline.select(*DIM_AIRLINE_COLUMNS),
        dim_airport=dim_airport.select(*DIM_AIRPORT_COLUMNS),
    )


def build_dimensions(cleaned: DataFrame, materialize: bool = True) -> Dimensions:
    """Date, airline and airport dimensions from cleaned rows.

    With ``materialize`` the small table of winners is staged in the
    checkpoint folder, so the dimensions are computed once however often they
    are joined, and their sizes can be checked cheaply.
    """
    winners = winning_offers(distinct_offers(dimension_occurrences(cleaned)))
    return split_dimensions(winners.checkpoint(eager=True) if materialize else winners)


def dim_date(cleaned: DataFrame) -> DataFrame:
    """One row per distinct flight date of the cleaned rows, numbered in date order."""
    return dim_date_from(cleaned.select(F.col("FlightDate").alias("calendar_date")).distinct())


def dim_airline(cleaned: DataFrame) -> DataFrame:
    """One row per airline code, keyed by first appearance, named by the last row's network code."""
    return build_dimensions(cleaned, materialize=False).dim_airline


def dim_airport(cleaned: DataFrame) -> DataFrame:
    """One row per airport code, keyed by first occurrence (origin before destination of a line)."""
    return build_dimensions(cleaned, materialize=False).dim_airport


def airline_pairs(cleaned: DataFrame) -> DataFrame:
    """Distinct (code, name) pairs with both present, keyed by first appearance of the pair."""
    pairs = (
        cleaned.where(F.col("IATA_Code_Marketing_Airline").isNotNull() & F.col("Marketing_Airline_Network").isNotNull())
        .groupBy(F.col("IATA_Code_Marketing_Airline").alias("airline_code"),
                 F.col("Marketing_Airline_Network").alias("airline_name"))
        .agg(F.min(source_order()).alias("first_seen"))
    )
    return number_small(pairs, ["first_seen"], "pair_key").select("pair_key", "airline_code", "airline_name")


def airport_union(cleaned: DataFrame) -> DataFrame:
    """Airports from all origins stacked before all destinations; the first row per code wins."""

    def place(role: int, side: str):
        return F.struct(
            F.lit(role).alias("role"), F.col(side).alias("airport_code"), F.col(f"{side}CityName").alias("city"),
            F.col(f"{side}State").alias("state_code"), F.col(f"{side}StateName").alias("state_name"),
            source_order().alias("seen"),
        )

    stack = cleaned.select(F.inline(F.array(place(0, "Origin"), place(1, "Dest")))).where(
        F.col("airport_code").isNotNull())
    # At most two rows per code, staged so that neither the size check nor the join reads the lines again.
    per_role = stack.groupBy("airport_code", "role").agg(F.min("seen").alias("seen"))
    firsts = per_role.groupBy("airport_code").agg(
        F.min("role").alias("role"), F.min_by("seen", "role").alias("seen")).checkpoint(eager=True)
    places = lookup_join(stack, firsts, ["airport_code", "role", "seen"], "left_semi").dropDuplicates(["airport_code"])
    return number_small(places, ["role", "seen"], "airport_key").select(
        "airport_key", "airport_code", "city", "state_code", "state_name"
    )
