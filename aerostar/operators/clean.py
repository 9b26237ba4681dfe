"""Cleaning of landed flight lines.

One narrow stage: null tokens become nulls, the 25 kept fields are parsed,
timings and delay causes that are missing count as zero minutes, and lines
without a valid flight date are dropped. No shuffle happens here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostar.functions.values import flag, number_or_null, number_or_zero, parse_date, text_or_null
from aerostar.operators.headers import absent_kept_columns
from aerostar.schema import (
    CANCELLATION_CODE_DEFAULT,
    DELAY_CAUSE_COLUMNS,
    FLAG_COLUMNS,
    KEPT_COLUMNS,
    TEXT_COLUMNS,
    ZERO_IF_MISSING,
)
from aerostar.sources.landed import in_source_order, latest_members, lines_of

# Columns that travel with each cleaned line to keep its source order and origin.
LINEAGE_COLUMNS = ("member_id", "line_no", "member_path", "archive_name", "source_position")


class MissingColumnsError(ValueError):
    """Raised when landed headers lack columns the warehouse needs."""


def require_kept_columns(flight_rows: DataFrame, archive_members: DataFrame, latest: DataFrame | None = None) -> None:
    """Fail, naming every kept column, when a counted member's header or the line table lacks it."""
    absent = [c for c in KEPT_COLUMNS if c not in flight_rows.columns]
    counted = (latest_members(archive_members) if latest is None else latest).select("member_id")
    headers = archive_members.join(counted, "member_id", "left_semi")
    for name in absent_kept_columns(headers):
        if name not in absent:
            absent.append(name)
    if absent:
        raise MissingColumnsError("landed input lacks kept columns: " + ", ".join(absent))


def parse_kept_fields(lines: DataFrame, extra_text: tuple[str, ...] = ()) -> DataFrame:
    """Parse and impute the 25 kept fields; lineage columns pass through. Drops no row.

    ``extra_text`` names further landed columns to carry as text, missing values nulled.
    """
    parsed = {
        "FlightDate": parse_date("FlightDate"),
        "CancellationCode": F.coalesce(text_or_null("CancellationCode"), F.lit(CANCELLATION_CODE_DEFAULT)),
        "Distance": number_or_null("Distance"),
    }
    parsed.update({c: text_or_null(c) for c in TEXT_COLUMNS})
    parsed.update({c: number_or_zero(c) for c in ZERO_IF_MISSING + DELAY_CAUSE_COLUMNS})
    parsed.update({c: flag(c) for c in FLAG_COLUMNS})
    lineage = [c for c in LINEAGE_COLUMNS if c in lines.columns]
    extra = [text_or_null(c).alias(c) for c in extra_text]
    return lines.select(*lineage, *[parsed[c].alias(c) for c in KEPT_COLUMNS], *extra)


def clean_lines(lines: DataFrame, extra_text: tuple[str, ...] = ()) -> DataFrame:
    """Counted lines to cleaned rows: parse, impute, drop rows without a valid date."""
    return parse_kept_fields(lines, extra_text).where(F.col("FlightDate").isNotNull())


def cleaned_rows(
    flight_rows: DataFrame,
    archive_members: DataFrame,
    check_headers: bool = True,
    extra_text: tuple[str, ...] = (),
) -> DataFrame:
    """Cleaned rows of the latest deliveries, with member path, archive name and source position.

    The latest-delivery list is small (one row per member file); it is staged
    once and serves both the header check and the line join.
    """
    latest = in_source_order(latest_members(archive_members)).checkpoint(eager=True)
    if check_headers:
        require_kept_columns(flight_rows, archive_members, latest)
    return clean_lines(lines_of(flight_rows, latest), extra_text)


def clean_flight_rows(flight_rows: DataFrame, archive_members: DataFrame) -> DataFrame:
    """The cleaned flight table: member_id, line_no and the 25 kept fields, typed."""
    return cleaned_rows(flight_rows, archive_members).select("member_id", "line_no", *KEPT_COLUMNS)
