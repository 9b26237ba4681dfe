"""Dashboard panels under month selections.

Saved selections can be many, and each names a few months, so the fact is
never joined to the selections: it is first reduced to exact sums and counts
per month (and airline), a table bounded by the number of months and
airlines, and the selections are answered from that table.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostar.functions.calendar import yyyymm
from aerostar.functions.measures import count_flag
from aerostar.operators.analytics import SHEET_CAUSES, with_airline_name
from aerostar.operators.filters import filter_selected_months
from aerostar.operators.joins import lookup_join
from aerostar.operators.star import Star


def monthly_totals(fact: DataFrame, by: Iterable[str] = ()) -> DataFrame:
    """Exact sums and counts per yyyymm (and the given columns)."""
    return fact.groupBy(yyyymm(F.col("flight_date")).alias("yyyymm"), *by).agg(
        F.count(F.lit(1)).alias("flights"),
        F.sum("arr_delay").alias("arr_delay_sum"),
        count_flag("cancelled").alias("cancellations"),
    )


def selection_months(selections: DataFrame, all_months: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """(selection_id, yyyymm) for every selected month; an empty or null list selects every month.

    ``keep`` names further columns of the selection to carry along.
    ``all_months`` is the one-column table of months with data; it is small
    (one row per month), so it is collected and inlined for empty selections.
    """
    every = sorted(r[0] for r in all_months.collect())
    chosen = F.when(F.coalesce(F.size("months"), F.lit(0)) <= 0, F.array(*[F.lit(m) for m in every]) if every
                    else F.array().cast("array<int>")).otherwise(F.array_distinct("months"))
    return selections.select("selection_id", *keep, F.explode(chosen).alias("yyyymm")).distinct()


def dashboard_refresh(fact: DataFrame, selections: DataFrame) -> DataFrame:
    """Headline panels per saved selection: flights, mean arrival delay, cancelled percentage."""
    totals = monthly_totals(fact).checkpoint(eager=True)
    picked = lookup_join(selection_months(selections, totals.select("yyyymm")), totals, "yyyymm", "left")
    per_selection = picked.groupBy("selection_id").agg(
        F.coalesce(F.sum("flights"), F.lit(0)).cast("long").alias("total_flights"),
        F.sum("arr_delay_sum").alias("arr_delay_sum"),
        F.sum("cancellations").alias("cancellations"),
    )
    everyone = selections.select("selection_id").distinct()
    out = everyone.join(per_selection, "selection_id", "left")
    flights = F.coalesce(F.col("total_flights"), F.lit(0)).cast("long")
    return out.select(
        "selection_id",
        flights.alias("total_flights"),
        F.when(flights > 0, F.col("arr_delay_sum").cast("double") / flights.cast("double")).alias("avg_arr_delay"),
        F.when(flights > 0, (F.col("cancellations") * 100).cast("double") / flights.cast("double")).alias("cancelled_pct"),
    ).orderBy("selection_id")


def dashboard_airline_panel(star: Star, selections: DataFrame) -> DataFrame:
    """Airline delay ranking per saved selection: flights and mean arrival delay per airline name."""
    per_key = monthly_totals(star.fact, ["airline_key"])
    totals = with_airline_name(per_key, star.dim_airline).groupBy("yyyymm", "airline_name").agg(
        F.sum("flights").alias("flights"), F.sum("arr_delay_sum").alias("arr_delay_sum")
    ).checkpoint(eager=True)
    months = totals.select("yyyymm").distinct()
    picked = lookup_join(selection_months(selections, months), totals, "yyyymm")
    return (
        picked.groupBy("selection_id", "airline_name")
        .agg(F.sum("flights").cast("long").alias("flights"),
             (F.sum("arr_delay_sum").cast("double") / F.sum("flights").cast("double")).alias("avg_arr_delay"))
        .orderBy("selection_id", F.desc("avg_arr_delay"), "airline_name")
    )


def dashboard_cross_filter(star: Star, months: Iterable[tuple[int, int]] = ((2023, 7),)) -> DataFrame:
    """Every panel under one month selection, in long form (panel, label, value).

    The selection is applied once; one grouping-sets aggregation over the
    selected facts yields the headline figures (grand total), the airline
    ranking (per airline name) and the delay causes (per quarter).
    """
    selected = filter_selected_months(star.fact, months)
    rows = with_airline_name(selected, star.dim_airline).withColumn(
        "quarter", F.quarter("flight_date").cast("smallint")
    )
    grouped = rows.groupingSets([[], ["airline_name"], ["quarter"]], "airline_name", "quarter").agg(
        F.grouping_id("airline_name", "quarter").alias("g"),
        F.count(F.lit(1)).alias("flights"),
        F.sum("arr_delay").alias("arr_delay_sum"),
        count_flag("cancelled").alias("cancellations"),
        *[F.sum(c).alias(c) for c in SHEET_CAUSES],
    ).checkpoint(eager=True)
    # The grand total exists even when nothing is selected: 0 flights, no mean, no share.
    grand = rows.sparkSession.range(1).select(F.lit(3).alias("g"))
    total = grand.join(grouped.where(F.col("g") == 3), "g", "left")
    flights = F.col("flights").cast("double")
    kpis = total.select(F.inline(F.array(
        F.struct(F.lit("total_flights").alias("panel"), F.lit(None).cast("string").alias("label"),
                 F.coalesce(F.col("flights"), F.lit(0)).cast("double").alias("value")),
        F.struct(F.lit("avg_arr_delay").alias("panel"), F.lit(None).cast("string").alias("label"),
                 F.try_divide(F.col("arr_delay_sum").cast("double"), flights).alias("value")),
        F.struct(F.lit("cancelled_pct").alias("panel"), F.lit(None).cast("string").alias("label"),
                 F.try_divide((F.col("cancellations") * 100).cast("double"), flights).alias("value")),
    )))
    airlines = grouped.where(F.col("g") == 1).select(
        F.lit("airline_delay").alias("panel"), F.col("airline_name").alias("label"),
        (F.col("arr_delay_sum").cast("double") / flights).alias("value"))
    causes = grouped.where(F.col("g") == 2).select(F.inline(F.array(*[
        F.struct(F.lit("cause_delay").alias("panel"), F.lit(c).alias("label"),
                 (F.col(c).cast("double") / flights).alias("value"))
        for c in SHEET_CAUSES
    ])))
    return kpis.unionByName(airlines).unionByName(causes)
