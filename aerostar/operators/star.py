"""The star: dimensions plus the flight fact with surrogate keys.

Cleaned rows flow once into the dimensions (one aggregation) and once into the
fact, where four size-checked broadcast joins look up the keys. The dense
fact key is optional because most reports never read it, and numbering a
fact of any size costs a count and a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostar.config import staged
from aerostar.functions.calendar import month_start
from aerostar.operators.dimensions import Dimensions, build_dimensions
from aerostar.operators.joins import lookup_join
from aerostar.operators.keys import number_by_position
from aerostar.schema import FACT_TYPES, MEASURE_NAMES

# Order in which fact keys are numbered: month, then source order.
FACT_KEY_ORDER = ["flight_month", "source_position"]


@dataclass(frozen=True)
class Star:
    dim_date: DataFrame
    dim_airline: DataFrame
    dim_airport: DataFrame
    fact: DataFrame
    # The same facts before measures are narrowed to decimals, when they were built here.
    fact_values: DataFrame | None = None

    def tables(self) -> dict[str, DataFrame]:
        return {
            "dim_date": self.dim_date,
            "dim_airline": self.dim_airline,
            "dim_airport": self.dim_airport,
            "fact_flight": self.fact,
        }


def measures(cleaned: DataFrame) -> list:
    """The fact's measures: cleaned values under their warehouse names, not yet narrowed."""
    return [F.col(source).alias(name) for source, name in MEASURE_NAMES.items()]


def fact_candidates(cleaned: DataFrame) -> DataFrame:
    """Cleaned rows that become facts: airline code, origin and destination all present."""
    return cleaned.where(
        F.col("IATA_Code_Marketing_Airline").isNotNull() & F.col("Origin").isNotNull() & F.col("Dest").isNotNull()
    )


def build_fact(cleaned: DataFrame, dims: Dimensions, keep_lineage: bool = False) -> DataFrame:
    """Fact rows with date, airline, origin and destination keys; no flight_key yet.

    With ``keep_lineage`` each row keeps the line it came from and that line's
    position in source order, which numbering needs.
    """
    rows = fact_candidates(cleaned)
    dates = dims.dim_date.select(F.col("calendar_date").alias("FlightDate"), "date_key")
    airlines = dims.dim_airline.select(F.col("airline_code").alias("IATA_Code_Marketing_Airline"), "airline_key")
    origins = dims.dim_airport.select(F.col("airport_code").alias("Origin"), F.col("airport_key").alias("origin_key"))
    dests = dims.dim_airport.select(F.col("airport_code").alias("Dest"), F.col("airport_key").alias("dest_key"))
    keyed = rows
    for table, on in ((dates, "FlightDate"), (airlines, "IATA_Code_Marketing_Airline"),
                      (origins, "Origin"), (dests, "Dest")):
        keyed = lookup_join(keyed, table, on, "inner")
    lineage = ["member_id", "line_no", "source_position"] if keep_lineage else []
    return keyed.select(
        *lineage,
        "date_key",
        "airline_key",
        "origin_key",
        "dest_key",
        F.col("FlightDate").alias("flight_date"),
        *measures(keyed),
        month_start("FlightDate").alias("flight_month"),
    )


def number_facts(fact_with_lineage: DataFrame) -> DataFrame:
    """Add flight_key 1..n by flight month, then source order."""
    return number_by_position(fact_with_lineage, *FACT_KEY_ORDER, "flight_key")


def conform_fact(fact: DataFrame, strict: bool = False) -> DataFrame:
    """Fact columns in warehouse order, narrowed to warehouse types.

    A measure too large for its decimal type becomes null; a load finds such
    values beforehand, by the range rules on the unnarrowed values, and
    refuses to write. Where no such check runs, ``strict`` makes them stop the job.
    """
    lenient = set() if strict else set(MEASURE_NAMES.values())
    return fact.select(*[
        (F.col(name).try_cast(dtype) if name in lenient else F.col(name).cast(dtype)).alias(name)
        for name, dtype in FACT_TYPES
    ])


def build_star(cleaned: DataFrame, with_flight_key: bool = True, dims: Dimensions | None = None,
               strict: bool = False, stored: bool = True) -> Star:
    """Dimensions and fact from cleaned rows.

    The fact is numbered once, on unnarrowed values kept as ``fact_values``
    for the column-rule checks; ``fact`` is the same rows in warehouse types.
    Without ``with_flight_key`` flight_key stays null, which is all the
    aggregate reports need, and nothing is staged. Otherwise the numbered fact is
    staged, since checks and the write all read it; a caller that reads it only
    once turns that off with ``stored``.
    """
    dims = dims or build_dimensions(cleaned)
    values = build_fact(cleaned, dims, keep_lineage=with_flight_key)
    if with_flight_key:
        values = number_facts(values)
        values = staged(values, "numbered") if stored else values
    else:
        values = values.withColumn("flight_key", F.lit(None).cast("long"))
    return Star(dims.dim_date, dims.dim_airline, dims.dim_airport, conform_fact(values, strict), values)
