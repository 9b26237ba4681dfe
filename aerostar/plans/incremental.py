"""Incremental refresh: apply archives landed after a cutoff to a stored star.

Only the months that new deliveries touch are rebuilt: the months of the
facts of the new current members and of the members they supersede. They are
recomputed from the lines of every current member and written into a run folder
of their own. Its manifest takes all other months from where they lie, and
committing it swaps the whole star at once: readers see the old or the new one.

Airlines and airports keep their keys, and new ones are keyed after them. Their
names and places are taken anew from all current lines, since a late delivery
may rename an airline that flies in every month. Rebuilt facts are numbered
after the largest key of the untouched months, so running the same refresh
twice gives the same rows. A touched month may end up empty.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerostar.operators.clean import clean_lines
from aerostar.operators.dimensions import Dimensions, build_dimensions
from aerostar.operators.keys import number_large
from aerostar.operators.star import FACT_KEY_ORDER, Star, build_fact, conform_fact, fact_candidates
from aerostar.plans.landing import build_key_for
from aerostar.sources import warehouse as store
from aerostar.sources.landed import in_source_order, latest_members, lines_of


def cutoff_literal(archive_members: DataFrame, cutoff: str | dt.datetime):
    """The cutoff as a literal of the landing-time column's own type, so no time zone shifts it."""
    text = cutoff.isoformat(sep=" ") if isinstance(cutoff, dt.datetime) else cutoff
    return F.lit(text).cast(archive_members.schema["landed_at"].dataType)


def rekeyed_dimension(existing: DataFrame, current: DataFrame, code: str, key: str) -> DataFrame:
    """The current rows under the keys that their codes already had; new codes are keyed after the largest one.

    A code that no current line holds any more keeps its row as it was, so that a key never changes its meaning.
    """
    top = existing.agg(F.coalesce(F.max(key), F.lit(0)).alias("top")).first()["top"]
    known = current.drop(key).join(existing.select(code, key), code)
    gone = existing.join(current.select(code), code, "left_anti")
    fresh = current.join(existing.select(code), code, "left_anti")
    numbered = fresh.withColumn(key, (F.row_number().over(Window.orderBy(key)) + F.lit(top)).cast("int"))
    rows = known.select(*existing.columns).unionByName(gone).unionByName(numbered)
    return rows.checkpoint(eager=True)


def refreshed_dimensions(stored: Dimensions, current_lines: DataFrame) -> Dimensions:
    """The dimensions of all current lines, under the keys of the stored ones."""
    current = build_dimensions(current_lines)
    return Dimensions(rekeyed_dimension(stored.dim_date, current.dim_date, "calendar_date", "date_key"),
                      rekeyed_dimension(stored.dim_airline, current.dim_airline, "airline_code", "airline_key"),
                      rekeyed_dimension(stored.dim_airport, current.dim_airport, "airport_code", "airport_key"))


def apply_redeliveries(
    spark: SparkSession,
    root: str,
    flight_rows: DataFrame,
    archive_members: DataFrame,
    cutoff: str | dt.datetime,
) -> DataFrame:
    """Rebuild the months touched by members landed after ``cutoff``; report their rows before and after."""
    cutoff = cutoff_literal(archive_members, cutoff)
    run = store.current_build(spark, root)
    before = store.read_star(spark, root, run)
    latest_before = latest_members(archive_members.where(F.col("landed_at") <= cutoff))
    latest_after = in_source_order(latest_members(archive_members)).checkpoint(eager=True)
    arrived = latest_after.where(F.col("landed_at") > cutoff)
    superseded = latest_before.join(latest_after.select("member_id"), "member_id", "left_anti")
    movers = arrived.select("member_id").unionByName(superseded.select("member_id")).checkpoint(eager=True)
    touched_rows = fact_candidates(clean_lines(lines_of(flight_rows, movers)))
    touched = sorted(r[0] for r in touched_rows.select(F.trunc("FlightDate", "month")).distinct().collect())
    if not touched:
        return spark.createDataFrame([], "flight_month date, rows_before bigint, rows_after bigint")
    counted_before = (before.fact.where(F.col("flight_month").isin(touched)).groupBy("flight_month")
                      .agg(F.count(F.lit(1)).alias("rows_before")).checkpoint(eager=True))

    current_lines = clean_lines(lines_of(flight_rows, latest_after))
    in_touched = current_lines.where(F.trunc("FlightDate", "month").isin(touched))
    dims = refreshed_dimensions(Dimensions(before.dim_date, before.dim_airline, before.dim_airport), current_lines)
    untouched_top = before.fact.where(~F.col("flight_month").isin(touched)).agg(
        F.coalesce(F.max("flight_key"), F.lit(0))).first()[0]
    rebuilt = number_large(build_fact(in_touched, dims, keep_lineage=True), FACT_KEY_ORDER, "flight_key", leading="flight_month")
    rebuilt = conform_fact(rebuilt.withColumn("flight_key", F.col("flight_key") + F.lit(untouched_top)), strict=True)

    refreshed = store.write_revision(Star(dims.dim_date, dims.dim_airline, dims.dim_airport, rebuilt), root, run, touched,
                                     build_key_for(archive_members, flight_rows))
    after = store.read_star(spark, root, refreshed).fact.where(F.col("flight_month").isin(touched))
    counted_after = after.groupBy("flight_month").agg(F.count(F.lit(1)).alias("rows_after"))
    months = spark.createDataFrame([(m,) for m in touched], "flight_month date")
    return (months.join(counted_before, "flight_month", "left").join(counted_after, "flight_month", "left")
            .select("flight_month", F.coalesce("rows_before", F.lit(0)).cast("long").alias("rows_before"),
                    F.coalesce("rows_after", F.lit(0)).cast("long").alias("rows_after"))
            .orderBy("flight_month"))
