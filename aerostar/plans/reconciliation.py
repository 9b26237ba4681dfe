"""Jobs that compare what landed with what the warehouse stores and what its users were shown.

They answer the questions that follow a redelivered or late archive: is every
landed line accounted for, which flights changed, which saved dashboard
figures no longer hold, and which codes arrive with conflicting names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerostar.config import staged
from aerostar.functions.calendar import month_start, yyyymm
from aerostar.functions.measures import count_flag
from aerostar.functions.values import is_missing, parse_date
from aerostar.operators.clean import clean_lines
from aerostar.operators.dashboard import selection_months
from aerostar.operators.dimensions import dimension_occurrences, distinct_offers
from aerostar.operators.joins import lookup_join
from aerostar.operators.star import Star, fact_candidates
from aerostar.plans.landing import STAR_SQL, landed_cleaned, panel_selections, warehouse_star
from aerostar.plans.modeling import INVALID_DATE_SQL, missing_sql
from aerostar.sources.landed import latest_members, lines_of, read_landed


class UnaccountedLinesError(RuntimeError):
    """Raised when the stored facts of some month do not match the lines that landed for it."""


def landed_against_stored(flight_rows: DataFrame, archive_members: DataFrame, fact: DataFrame) -> DataFrame:
    """Per month: landed lines, those left out and why, stored facts, and what remains unaccounted for."""
    counted_ids = latest_members(archive_members).select("member_id", F.lit(True).alias("is_counted"))
    lines = lookup_join(flight_rows, counted_ids, "member_id", "left")
    month = month_start(parse_date("FlightDate"))
    counted = F.col("is_counted").isNotNull()
    incomplete = is_missing("IATA_Code_Marketing_Airline") | is_missing("Origin") | is_missing("Dest")
    landed = lines.groupBy(month.alias("flight_month")).agg(
        F.count(F.lit(1)).alias("landed_lines"),
        F.count_if(~counted).alias("uncounted_lines"),
        F.count_if(counted & (parse_date("FlightDate").isNull() | incomplete)).alias("rejected_lines"),
    )
    stored = fact.groupBy("flight_month").agg(F.count(F.lit(1)).alias("stored_facts"))
    names = ("landed_lines", "uncounted_lines", "rejected_lines", "stored_facts")
    both = landed.join(stored, "flight_month", "full").select(
        "flight_month", *[F.coalesce(n, F.lit(0).cast("long")).alias(n) for n in names])
    left_over = F.col(names[0]) - F.col(names[1]) - F.col(names[2]) - F.col(names[3])
    return both.withColumn("unaccounted", left_over)


def reconcile_load(spark: SparkSession, input_dir: str) -> DataFrame:
    """Account for every landed line in the stored fact, month by month; fails when a month does not add up."""
    flight_rows, archive_members = read_landed(spark, input_dir)
    report = staged(landed_against_stored(flight_rows, archive_members, warehouse_star(spark, input_dir).fact),
                    "reconciliation")
    wrong = report.where(F.col("unaccounted") != 0).agg(
        F.count(F.lit(1)).alias("months"), F.sum("unaccounted").alias("lines")).first()
    if wrong["months"]:
        raise UnaccountedLinesError(f"{wrong['months']} months do not add up, by {wrong['lines']} lines in all")
    return report


def deliveries(archive_members: DataFrame) -> DataFrame:
    """Every delivery of each archive's members with the one just after it: its id and when it landed."""
    in_turn = Window.partitionBy("archive_name", "member_path").orderBy("landed_at", "member_id")
    return archive_members.select(
        "member_id", "landed_at",
        F.lead("member_id").over(in_turn).alias("next_id"), F.lead("landed_at").over(in_turn).alias("replaced_at"),
        (F.row_number().over(in_turn) > 1).alias("is_later"),
    )


FLIGHT_IDENTITY = {
    "FlightDate": "flight_date",
    "IATA_Code_Marketing_Airline": "airline_code",
    "Flight_Number_Marketing_Airline": "flight_number",
    "Origin": "origin_code",
    "Dest": "dest_code",
    "CRSDepTime": "crs_dep_time",
}


def flight_changes(flight_rows: DataFrame, archive_members: DataFrame) -> DataFrame:
    """Flights whose number of facts, total delay or cancellations differ between a delivery and the one before.

    Only lines of archives delivered more than once are read on. Each counts
    as "after" for its own delivery and as "before" for the next, so one
    aggregation compares all neighbouring deliveries.
    """
    turns = deliveries(archive_members).where(F.col("is_later") | F.col("next_id").isNotNull()).select(
        "member_id", "next_id", "is_later").checkpoint(eager=True)
    lines = lookup_join(flight_rows, turns.select("member_id"), "member_id", "left_semi")
    facts = fact_candidates(clean_lines(lines, ("Flight_Number_Marketing_Airline", "CRSDepTime")))
    sides = lookup_join(facts, turns, "member_id").select(
        *[F.col(source).alias(name) for source, name in FLIGHT_IDENTITY.items()],
        F.col("ArrDelay").cast("decimal(7,2)").alias("arr_delay"), (F.col("Cancelled") == 1).alias("cancelled"),
        F.explode(F.array(
            F.struct(F.when(F.col("is_later"), F.col("member_id")).alias("member_id"), F.lit(True).alias("after")),
            F.struct(F.col("next_id").alias("member_id"), F.lit(False).alias("after")),
        )).alias("side"),
    ).where(F.col("side.member_id").isNotNull())

    def totals(suffix: str, here):
        return [
            F.count_if(here).alias(f"flights_{suffix}"),
            F.coalesce(F.sum(F.when(here, F.col("arr_delay"))), F.lit(0)).cast("decimal(17,2)")
            .alias(f"arr_delay_{suffix}"),
            F.count_if(here & F.col("cancelled")).alias(f"cancelled_{suffix}"),
        ]

    after = F.col("side.after")
    compared = sides.groupBy(F.col("side.member_id").alias("member_id"), *FLIGHT_IDENTITY.values()).agg(
        *totals("before", ~after), *totals("after", after))
    figures = [f"{name}_{suffix}" for name in ("flights", "arr_delay", "cancelled") for suffix in ("before", "after")]
    return compared.where(
        (F.col("flights_before") != F.col("flights_after")) | (F.col("arr_delay_before") != F.col("arr_delay_after"))
        | (F.col("cancelled_before") != F.col("cancelled_after"))
    ).select("member_id", *FLIGHT_IDENTITY.values(), *figures)


def redelivered_flight_changes(spark: SparkSession, input_dir: str) -> DataFrame:
    """The flights that each redelivered archive adds, removes or revises."""
    return flight_changes(*read_landed(spark, input_dir))


def monthly_history(flight_rows: DataFrame, archive_members: DataFrame) -> DataFrame:
    """What each month's totals were over time: one row per month and landing that changed them.

    The totals of a row hold from ``since`` until ``until`` (null: still). The
    lines are reduced to one row per member and month before anything else.
    """
    turns = deliveries(archive_members).checkpoint(eager=True)
    facts = fact_candidates(clean_lines(lines_of(flight_rows, turns.select("member_id"))))
    per_member = facts.groupBy("member_id", yyyymm(F.col("FlightDate")).alias("yyyymm")).agg(
        F.count(F.lit(1)).alias("flights"), F.sum(F.col("ArrDelay").cast("decimal(7,2)")).alias("arr_delay_sum"),
        count_flag("Cancelled").alias("cancellations"))
    figures = ("flights", "arr_delay_sum", "cancellations")
    changes = lookup_join(per_member, turns, "member_id").select("yyyymm", F.inline(F.array(
        F.struct(F.col("landed_at").alias("since"), *[F.col(c).alias(c) for c in figures]),
        F.struct(F.col("replaced_at").alias("since"), *[(-F.col(c)).alias(c) for c in figures]),
    ))).where(F.col("since").isNotNull())
    per_landing = changes.groupBy("yyyymm", "since").agg(*[F.sum(c).alias(c) for c in figures])
    in_time = Window.partitionBy("yyyymm").orderBy("since")
    so_far = in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_landing.select("yyyymm", "since", F.lead("since").over(in_time).alias("until"),
                              *[F.sum(c).over(so_far).alias(c) for c in figures])


def shown_and_current(history: DataFrame, selections: DataFrame) -> DataFrame:
    """Per saved selection: the headline figures when it was made, and whether they have changed since."""
    months = selection_months(selections, history.select("yyyymm").distinct(), ("selected_at",))
    then = (F.col("since") <= F.col("selected_at")) & (F.col("until").isNull() | (F.col("until") > F.col("selected_at")))
    now = F.col("until").isNull()
    picked = lookup_join(months, history, "yyyymm").where(then | now)

    def total(name: str, when):
        return F.coalesce(F.sum(F.when(when, F.col(name))), F.lit(0))

    figures = ("flights", "arr_delay_sum", "cancellations")
    per_selection = picked.groupBy("selection_id").agg(
        *[total(c, then).alias(f"shown_{c}") for c in figures], *[total(c, now).alias(f"now_{c}") for c in figures])
    out = selections.select("selection_id").distinct().join(per_selection, "selection_id", "left")
    flights = F.coalesce(F.col("shown_flights"), F.lit(0)).cast("long")
    changed = F.lit(False)
    for c in figures:
        changed = changed | (F.col(f"shown_{c}") != F.col(f"now_{c}"))
    return out.select(
        "selection_id",
        flights.alias("shown_flights"),
        F.when(flights > 0, F.col("shown_arr_delay_sum").cast("double") / flights.cast("double"))
        .alias("shown_avg_arr_delay"),
        F.when(flights > 0, (F.col("shown_cancellations") * 100).cast("double") / flights.cast("double"))
        .alias("shown_cancelled_pct"),
        F.coalesce(changed, F.lit(False)).alias("restated"),
    )


def restated_dashboard_figures(spark: SparkSession, input_dir: str) -> DataFrame:
    """What each saved selection displayed when it was made, and whether later landings changed it."""
    history = staged(monthly_history(*read_landed(spark, input_dir)), "monthly-history")
    return shown_and_current(history, panel_selections(spark, input_dir))


def conflicting_values(cleaned: DataFrame, star: Star) -> DataFrame:
    """Every value of each airline or airport attribute that arrives with more than one, and which was kept."""

    # The few distinct airlines and places are counted first; only then are their attributes taken apart.
    whole = distinct_offers(dimension_occurrences(cleaned).where(F.col("kind") != "date"))

    def offer(attribute: str, value: str):
        return F.struct(F.lit(attribute).alias("attribute"), F.col("code"), F.col(value).alias("value"), F.col("occurrences"))

    places = F.array(*[offer(c, c) for c in ("city", "state_code", "state_name")])
    offers = F.when(F.col("kind") == "airline", F.array(offer("airline_name", "name"))).otherwise(places)
    counted = whole.select(F.inline(offers)).groupBy("attribute", "code", "value").agg(F.sum("occurrences").alias("occurrences"))
    values = F.count(F.lit(1)).over(Window.partitionBy("attribute", "code"))
    conflicting = counted.withColumn("values", values).where(F.col("values") > 1)
    kept = star.dim_airline.select(F.lit("airline_name").alias("attribute"), F.col("airline_code").alias("code"),
                                   F.col("airline_name").alias("kept_value"))
    for name in ("city", "state_code", "state_name"):
        kept = kept.unionByName(star.dim_airport.select(
            F.lit(name).alias("attribute"), F.col("airport_code").alias("code"), F.col(name).alias("kept_value")))
    return lookup_join(conflicting, kept, ["attribute", "code"]).select(
        "attribute", "code", "value", "occurrences", F.col("value").eqNullSafe(F.col("kept_value")).alias("kept"))


def conflicting_dimension_values(spark: SparkSession, input_dir: str) -> DataFrame:
    """Airline and airport codes that arrive with conflicting names, cities or states."""
    return conflicting_values(landed_cleaned(spark, input_dir), warehouse_star(spark, input_dir))


# ---------------------------------------------------------------------------
# Reference SQL over the landing tables.

_INCOMPLETE = " OR ".join(missing_sql(c) for c in ("IATA_Code_Marketing_Airline", "Origin", "Dest"))

RECONCILE_LOAD_SQL = STAR_SQL + f""",
landed AS (
  SELECT CASE WHEN NOT {INVALID_DATE_SQL} THEN CAST(date_trunc('month', TRY_CAST(FlightDate AS DATE)) AS DATE) END
      AS flight_month,
    COUNT(*) AS landed_lines, COUNT_IF(l.member_id IS NULL) AS uncounted_lines,
    COUNT_IF(l.member_id IS NOT NULL AND ({INVALID_DATE_SQL} OR {_INCOMPLETE})) AS rejected_lines
  FROM flight_rows f LEFT JOIN latest l ON f.member_id = l.member_id GROUP BY 1
),
stored AS (SELECT flight_month, COUNT(*) AS stored_facts FROM fact GROUP BY 1)
SELECT flight_month, CAST(landed_lines AS BIGINT) AS landed_lines, CAST(uncounted_lines AS BIGINT) AS uncounted_lines,
  CAST(rejected_lines AS BIGINT) AS rejected_lines, COALESCE(stored_facts, 0) AS stored_facts, CAST(0 AS BIGINT) AS unaccounted
FROM landed LEFT JOIN stored USING (flight_month)"""


def _text_sql(c: str) -> str:
    return f"CASE WHEN NOT {missing_sql(c)} THEN {c} END"


# The facts of every delivery, superseded ones included.
_DELIVERED_SQL = f"""WITH turns AS (
  SELECT member_id, landed_at, lag(member_id) OVER w AS earlier_id, lead(landed_at) OVER w AS replaced_at
  FROM archive_members WINDOW w AS (PARTITION BY archive_name, member_path ORDER BY landed_at, member_id)
),
delivered AS (
  SELECT member_id, CAST(FlightDate AS DATE) AS flight_date, IATA_Code_Marketing_Airline AS airline_code,
    {_text_sql('Flight_Number_Marketing_Airline')} AS flight_number, Origin AS origin_code, Dest AS dest_code,
    {_text_sql('CRSDepTime')} AS crs_dep_time,
    CAST(CASE WHEN {missing_sql('ArrDelay')} THEN '0' ELSE ArrDelay END AS DECIMAL(7,2)) AS arr_delay,
    CAST(TRY_CAST(Cancelled AS DOUBLE) = 1 AS INTEGER) AS cancelled
  FROM flight_rows WHERE NOT {INVALID_DATE_SQL} AND NOT ({_INCOMPLETE})
)"""

_IDENTITY = ", ".join(FLIGHT_IDENTITY.values())

REDELIVERED_FLIGHT_CHANGES_SQL = _DELIVERED_SQL + f""",
sides AS (
  SELECT t.member_id AS delivery, 1 AS later, d.* FROM turns t JOIN delivered d ON d.member_id = t.member_id
  WHERE t.earlier_id IS NOT NULL
  UNION ALL SELECT t.member_id, 0, d.* FROM turns t JOIN delivered d ON d.member_id = t.earlier_id
),
compared AS (
  SELECT delivery AS member_id, {_IDENTITY},
    CAST(SUM(1 - later) AS BIGINT) AS flights_before, CAST(SUM(later) AS BIGINT) AS flights_after,
    CAST(SUM(arr_delay * (1 - later)) AS DECIMAL(17,2)) AS arr_delay_before,
    CAST(SUM(arr_delay * later) AS DECIMAL(17,2)) AS arr_delay_after,
    CAST(SUM(cancelled * (1 - later)) AS BIGINT) AS cancelled_before,
    CAST(SUM(cancelled * later) AS BIGINT) AS cancelled_after
  FROM sides GROUP BY delivery, {_IDENTITY}
)
SELECT * FROM compared WHERE flights_before <> flights_after OR arr_delay_before <> arr_delay_after
  OR cancelled_before <> cancelled_after"""

RESTATED_DASHBOARD_FIGURES_SQL = _DELIVERED_SQL + """,
per_member AS (
  SELECT member_id, year(flight_date) * 100 + month(flight_date) AS yyyymm, COUNT(*) AS n, SUM(arr_delay) AS s,
    SUM(cancelled) AS c
  FROM delivered GROUP BY 1, 2
),
picked AS (
  SELECT p.selection_id, n, s, c, t.replaced_at IS NULL AS now,
    t.landed_at <= p.selected_at AND (t.replaced_at IS NULL OR t.replaced_at > p.selected_at) AS shown
  FROM panel_selections p JOIN per_member m ON COALESCE(len(p.months), 0) = 0 OR list_contains(p.months, m.yyyymm)
  JOIN turns t ON t.member_id = m.member_id
),
sums AS (
  SELECT selection_id, COALESCE(SUM(n) FILTER (shown), 0) AS n, COALESCE(SUM(s) FILTER (shown), 0) AS s,
    COALESCE(SUM(c) FILTER (shown), 0) AS c, COALESCE(SUM(n) FILTER (now), 0) AS n2,
    COALESCE(SUM(s) FILTER (now), 0) AS s2, COALESCE(SUM(c) FILTER (now), 0) AS c2
  FROM picked GROUP BY 1
)
SELECT p.selection_id, CAST(COALESCE(n, 0) AS BIGINT) AS shown_flights,
  CASE WHEN n > 0 THEN CAST(s AS DOUBLE) / n END AS shown_avg_arr_delay,
  CASE WHEN n > 0 THEN CAST(100 * c AS DOUBLE) / n END AS shown_cancelled_pct,
  COALESCE(n <> n2 OR s <> s2 OR c <> c2, FALSE) AS restated
FROM panel_selections p LEFT JOIN sums USING (selection_id)"""

CONFLICTING_DIMENSION_VALUES_SQL = STAR_SQL + """,
offers AS (
  SELECT 'airline_name' AS attribute, IATA_Code_Marketing_Airline AS code, Marketing_Airline_Network AS value FROM cleaned
  UNION ALL SELECT 'city', Origin, OriginCityName FROM cleaned
  UNION ALL SELECT 'city', Dest, DestCityName FROM cleaned
  UNION ALL SELECT 'state_code', Origin, OriginState FROM cleaned
  UNION ALL SELECT 'state_code', Dest, DestState FROM cleaned
  UNION ALL SELECT 'state_name', Origin, OriginStateName FROM cleaned
  UNION ALL SELECT 'state_name', Dest, DestStateName FROM cleaned
),
counted AS (
  SELECT attribute, code, value, COUNT(*) AS occurrences, COUNT(*) OVER (PARTITION BY attribute, code) AS n
  FROM offers WHERE code IS NOT NULL GROUP BY attribute, code, value
),
kept AS (
  SELECT 'airline_name' AS attribute, airline_code AS code, airline_name AS kept_value FROM dim_airline
  UNION ALL SELECT 'city', airport_code, city FROM dim_airport
  UNION ALL SELECT 'state_code', airport_code, state_code FROM dim_airport
  UNION ALL SELECT 'state_name', airport_code, state_name FROM dim_airport
)
SELECT attribute, code, value, occurrences, value IS NOT DISTINCT FROM kept_value AS kept
FROM counted JOIN kept USING (attribute, code) WHERE n > 1"""
