"""Dashboard jobs: headline panels and airline rankings for saved month selections.

Selections are read from ``panel_selections.parquet`` in the landing folder;
each lists months as yyyymm, and an empty or null list means every month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerostar.operators import dashboard
from aerostar.operators.analytics import SHEET_CAUSES
from aerostar.plans.landing import STAR_SQL, panel_selections, warehouse_star
from aerostar.plans.slices import SAVED_SELECTION


def dashboard_refresh(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flights, mean arrival delay and cancelled percentage for every saved selection."""
    return dashboard.dashboard_refresh(warehouse_star(spark, input_dir).fact, panel_selections(spark, input_dir))


def dashboard_airline_panel(spark: SparkSession, input_dir: str) -> DataFrame:
    """Airline delay ranking for every saved selection."""
    return dashboard.dashboard_airline_panel(warehouse_star(spark, input_dir), panel_selections(spark, input_dir))


def dashboard_cross_filter(spark: SparkSession, input_dir: str) -> DataFrame:
    """All panels under the saved July 2023 selection, in long form."""
    return dashboard.dashboard_cross_filter(warehouse_star(spark, input_dir), SAVED_SELECTION)


_SELECTIONS = """
sel AS (
  SELECT selection_id, CASE WHEN months IS NULL OR len(months) = 0 THEN NULL ELSE list_distinct(months) END AS months
  FROM panel_selections
)"""

DASHBOARD_REFRESH_SQL = STAR_SQL + f""",
monthly AS (
  SELECT year(flight_date) * 100 + month(flight_date) AS ym, COUNT(*) AS n, SUM(arr_delay) AS s,
    COUNT_IF(cancelled = 1) AS c
  FROM fact GROUP BY 1
),{_SELECTIONS},
picked AS (
  SELECT s.selection_id, m.n, m.s, m.c FROM sel s JOIN monthly m ON s.months IS NULL OR list_contains(s.months, m.ym)
)
SELECT s.selection_id, CAST(COALESCE(SUM(p.n), 0) AS BIGINT) AS total_flights,
  CASE WHEN SUM(p.n) > 0 THEN CAST(SUM(p.s) AS DOUBLE) / SUM(p.n) END AS avg_arr_delay,
  CASE WHEN SUM(p.n) > 0 THEN CAST(100 * SUM(p.c) AS DOUBLE) / SUM(p.n) END AS cancelled_pct
FROM (SELECT DISTINCT selection_id FROM panel_selections) s LEFT JOIN picked p USING (selection_id)
GROUP BY s.selection_id ORDER BY s.selection_id"""

DASHBOARD_AIRLINE_PANEL_SQL = STAR_SQL + f""",
monthly AS (
  SELECT year(flight_date) * 100 + month(flight_date) AS ym, airline_name, COUNT(*) AS n, SUM(arr_delay) AS s
  FROM fact JOIN dim_airline USING (airline_key) GROUP BY 1, 2
),{_SELECTIONS}
SELECT s.selection_id, m.airline_name, CAST(SUM(m.n) AS BIGINT) AS flights,
  CAST(SUM(m.s) AS DOUBLE) / SUM(m.n) AS avg_arr_delay
FROM sel s JOIN monthly m ON s.months IS NULL OR list_contains(s.months, m.ym)
GROUP BY 1, 2"""

_CAUSE_ROWS = "\n".join(
    f"UNION ALL SELECT 'cause_delay', '{c}', CAST(SUM({c}) AS DOUBLE) / COUNT(*) FROM sel GROUP BY quarter(flight_date)"
    for c in SHEET_CAUSES
)

DASHBOARD_CROSS_FILTER_SQL = STAR_SQL + f""",
sel AS (
  SELECT f.*, l.airline_name FROM fact f JOIN dim_airline l USING (airline_key)
  WHERE year(f.flight_date) = 2023 AND month(f.flight_date) = 7
)
SELECT 'total_flights' AS panel, CAST(NULL AS VARCHAR) AS label, CAST(COUNT(*) AS DOUBLE) AS value FROM sel
UNION ALL SELECT 'avg_arr_delay', NULL, CASE WHEN COUNT(*) > 0 THEN CAST(SUM(arr_delay) AS DOUBLE) / COUNT(*) END FROM sel
UNION ALL SELECT 'cancelled_pct', NULL,
  CASE WHEN COUNT(*) > 0 THEN CAST(100 * COUNT_IF(cancelled = 1) AS DOUBLE) / COUNT(*) END FROM sel
UNION ALL SELECT 'airline_delay', airline_name, CAST(SUM(arr_delay) AS DOUBLE) / COUNT(*) FROM sel GROUP BY airline_name
{_CAUSE_ROWS}"""
