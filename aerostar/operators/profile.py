"""Data-quality profile of the raw flight lines.

The whole counted input is profiled in one aggregation pass: every
missing-value count, conditional count and unparsed-date count is a
``count_if`` term of the same aggregate, and the findings are unpivoted from
that single row. Header findings come from the member list.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerostar.functions.values import is_missing, number_or_null, parse_date
from aerostar.operators.headers import normalize_headers

LINE_POSITION_COLUMNS = ("member_id", "line_no")
DIVERSION_PREFIXES = ("Div1", "Div2", "Div3", "Div4", "Div5")
# (column, condition text, required Cancelled value) for the conditional-null profile.
CONDITIONAL_NULLS = (
    ("CancellationCode", "Cancelled = 0", 0.0),
    ("ArrDelay", "Cancelled = 1", 1.0),
    ("DepDelay", "Cancelled = 1", 1.0),
)


def profiled_columns(lines: DataFrame, raw_columns: Iterable[str] | None = None) -> list[str]:
    """The landed columns a profile looks at: every line column but the line's position."""
    names = list(raw_columns) if raw_columns is not None else lines.columns
    return [c for c in names if c not in LINE_POSITION_COLUMNS and c not in ("member_path", "archive_name", "landed_at")]


def round_pct(part: Column, whole: Column, places: int = 2) -> Column:
    """100 x part / whole rounded half away from zero, 0.0 when whole is 0; exact decimal arithmetic."""
    ratio = (part.cast("decimal(20,0)") * 100) / whole.cast("decimal(20,0)")
    return F.when(whole == 0, F.lit(0.0)).otherwise(F.round(ratio, places).cast("double"))


def null_counts(lines: DataFrame, columns: list[str]) -> DataFrame:
    """One row: the number of lines, and missing values per column."""
    return lines.agg(F.count(F.lit(1)).alias("_lines"), *[F.count_if(is_missing(c)).alias(c) for c in columns])


def profile_null_counts(lines: DataFrame, k: int = 15, raw_columns: Iterable[str] | None = None) -> DataFrame:
    """The k columns with the most missing values, ties by name."""
    columns = profiled_columns(lines, raw_columns)
    counts = null_counts(lines, columns)
    long = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("nulls")) for c in columns])
    return counts.select(F.inline(long)).orderBy(F.desc("nulls"), F.asc("column_name")).limit(k)


def group_columns(lines: DataFrame, prefixes: Iterable[str] = DIVERSION_PREFIXES,
                  raw_columns: Iterable[str] | None = None) -> list[str]:
    prefixes = tuple(prefixes)
    return [c for c in profiled_columns(lines, raw_columns) if c.startswith(prefixes)]


def group_null_pct_of(counts: DataFrame, columns: list[str]) -> Column:
    """Mean missing percentage of the columns, exact, rounded to 2 places; null without columns."""
    if not columns:
        return F.lit(None).cast("double")
    total_missing = sum((F.col(c).cast("long") for c in columns), F.lit(0).cast("long"))
    return round_pct(total_missing, F.col("_lines") * len(columns))


def profile_group_null_pct(lines: DataFrame, prefixes: Iterable[str] = DIVERSION_PREFIXES,
                           raw_columns: Iterable[str] | None = None) -> DataFrame:
    """How many columns start with one of the prefixes, and their mean missing percentage."""
    columns = group_columns(lines, prefixes, raw_columns)
    counts = null_counts(lines, columns)
    return counts.select(F.lit(len(columns)).cast("int").alias("columns"),
                         group_null_pct_of(counts, columns).alias("null_pct"))


def _conditional_terms(columns: list[str]) -> list[Column]:
    cancelled = number_or_null("Cancelled")
    terms = []
    for i, (col, _, value) in enumerate(CONDITIONAL_NULLS):
        if col in columns and "Cancelled" in columns:
            terms.append(F.count_if(cancelled == value).alias(f"c{i}_rows"))
            terms.append(F.count_if((cancelled == value) & is_missing(col)).alias(f"c{i}_nulls"))
    return terms


def profile_conditional_nulls(lines: DataFrame) -> DataFrame:
    """Missing values of a column among lines meeting a condition on Cancelled."""
    counts = lines.agg(*_conditional_terms(lines.columns))
    rows = [
        F.struct(F.lit(col).alias("column_name"), F.lit(cond).alias("condition"),
                 F.col(f"c{i}_nulls").cast("long").alias("nulls"), F.col(f"c{i}_rows").cast("long").alias("rows"))
        for i, (col, cond, _) in enumerate(CONDITIONAL_NULLS)
        if col in lines.columns and "Cancelled" in lines.columns
    ]
    return counts.select(F.inline(F.array(*rows))).withColumn("pct", round_pct(F.col("nulls"), F.col("rows")))


def header_findings(csv_members: DataFrame) -> DataFrame:
    """Padded header names and unnamed last columns among the given CSV members.

    ``affected`` counts members; ``total`` is the number of CSV members.
    """
    names = normalize_headers(csv_members)
    # A single number, so it is fetched to the driver and used as a literal.
    total = csv_members.where(F.col("header_line").isNotNull()).count()
    padded = (
        names.where(F.col("raw_name") != F.regexp_replace("raw_name", r"^\s+|\s+$", ""))
        .where(F.regexp_replace("raw_name", r"^\s+|\s+$", "") != "")
        .groupBy(F.col("raw_name").alias("column_name"))
        .agg(F.countDistinct("member_id").alias("affected"))
        .select(F.lit("padded_header").alias("finding"), "column_name", "affected")
    )
    last = names.groupBy("member_id").agg(F.max_by("raw_name", "position").alias("last_name"))
    unnamed = last.agg(
        F.count_if(F.regexp_replace("last_name", r"^\s+|\s+$", "") == "").alias("affected")
    ).select(F.lit("unnamed_column").alias("finding"), F.lit(None).cast("string").alias("column_name"), "affected")
    return padded.unionByName(unnamed).withColumn("total", F.lit(total).cast("long"))


def line_findings(lines: DataFrame, raw_columns: Iterable[str] | None = None) -> DataFrame:
    """Findings on the lines: diversion columns, conditional nulls and unparsed dates, in one pass."""
    columns = profiled_columns(lines, raw_columns)
    diversion = group_columns(lines, DIVERSION_PREFIXES, raw_columns)
    aggs = [F.count(F.lit(1)).alias("_lines")]
    aggs += [F.count_if(is_missing(c)).alias(c) for c in diversion]
    aggs += _conditional_terms(columns)
    if "FlightDate" in columns:
        aggs.append(F.count_if(parse_date("FlightDate").isNull()).alias("_unparsed"))
    counts = lines.agg(*aggs)
    rows = []
    if diversion:
        rows.append(F.struct(
            F.lit("diversion_group").alias("finding"), F.lit("Div1-Div5").alias("column_name"),
            F.lit(len(diversion)).cast("long").alias("affected"), F.col("_lines").cast("long").alias("total"),
            group_null_pct_of(counts, diversion).alias("pct")))
    names = ("cancellation_code_when_not_cancelled", "arr_delay_when_cancelled", "dep_delay_when_cancelled")
    for i, (col, _, _) in enumerate(CONDITIONAL_NULLS):
        if col in columns and "Cancelled" in columns:
            rows.append(F.struct(
                F.lit(names[i]).alias("finding"), F.lit(col).alias("column_name"),
                F.col(f"c{i}_nulls").cast("long").alias("affected"), F.col(f"c{i}_rows").cast("long").alias("total"),
                round_pct(F.col(f"c{i}_nulls"), F.col(f"c{i}_rows")).alias("pct")))
    if "FlightDate" in columns:
        rows.append(F.struct(
            F.lit("unparsed_flight_date").alias("finding"), F.lit("FlightDate").alias("column_name"),
            F.col("_unparsed").cast("long").alias("affected"), F.col("_lines").cast("long").alias("total"),
            round_pct(F.col("_unparsed"), F.col("_lines")).alias("pct")))
    return counts.select(F.inline(F.array(*rows)))


def profile_raw_flights(lines: DataFrame, csv_members: DataFrame, raw_columns: Iterable[str] | None = None) -> DataFrame:
    """Every quality finding of the raw input: (finding, column_name, affected, total, pct)."""
    headers = header_findings(csv_members).select(
        "finding", "column_name", F.col("affected").cast("long").alias("affected"),
        F.col("total").cast("long").alias("total"),
        round_pct(F.col("affected"), F.col("total")).alias("pct"),
    )
    return headers.unionByName(line_findings(lines, raw_columns)).orderBy("finding", "column_name")
