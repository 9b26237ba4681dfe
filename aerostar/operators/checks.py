"""Constraint checks of the star, as queries that count violations.

Parquet enforces no keys or rules, so the warehouse's constraints are checked
before a load writes anything. Each table is scanned once per kind of check:
all column rules of a table are one aggregation of ``count_if`` terms, and the
four reference checks are one pass over the fact with broadcast lookups.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerostar.operators.joins import lookup_join
from aerostar.operators.star import Star
from aerostar.schema import FIRST_MONTH, FLAG_VALUES, LAST_MONTH, MAX_LENGTHS, NOT_NULL, RANGES


def _long(pairs: list[tuple[str, Column]], name_col: str = "constraint_name") -> Column:
    return F.inline(F.array(*[
        F.struct(F.lit(name).alias(name_col), value.cast("long").alias("violations")) for name, value in pairs
    ]))


FOREIGN_KEYS = (
    ("fk_date", "date_key", "dim_date", "date_key"),
    ("fk_airline", "airline_key", "dim_airline", "airline_key"),
    ("fk_origin", "origin_key", "dim_airport", "airport_key"),
    ("fk_dest", "dest_key", "dim_airport", "airport_key"),
)


def with_reference_markers(star: Star, fact: DataFrame | None = None) -> DataFrame:
    """The fact with one marker column per foreign key, null where the key has no dimension row.

    Each dimension is looked up by a size-checked broadcast join; repeated
    dimension keys are dropped first so the left joins stay one-to-one.
    """
    probe = star.fact if fact is None else fact
    tables = star.tables()
    for name, key, table, dim_key in FOREIGN_KEYS:
        keys = tables[table].select(F.col(dim_key).alias(key)).distinct().withColumn(f"_{name}", F.lit(True))
        probe = lookup_join(probe, keys, key, "left")
    return probe


def _missing_reference(name: str) -> Column:
    return F.count_if(F.col(f"_{name}").isNull())


def check_foreign_keys(star: Star) -> DataFrame:
    """Facts whose date, airline, origin or destination key is null or has no dimension row."""
    probe = with_reference_markers(star, star.fact.select("date_key", "airline_key", "origin_key", "dest_key"))
    names = [name for name, *_ in FOREIGN_KEYS]
    counts = probe.agg(*[_missing_reference(n).alias(n) for n in names])
    return counts.select(_long([(n, F.col(n)) for n in names]))


def duplicate_rows(df: DataFrame, keys: list[str]) -> DataFrame:
    """One-row table: rows that share their key with at least one other row (null keys never match)."""
    present = df
    for k in keys:
        present = present.where(F.col(k).isNotNull())
    groups = present.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return groups.agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).cast("long").alias("violations"))


def duplicate_numbered_rows(df: DataFrame, number: str, others: list[str]) -> DataFrame:
    """What ``duplicate_rows`` finds for ``number`` and ``others`` together, where the numbers are dense.

    The numbers become bitmaps, one bit each, so about four kilobytes travel for
    every 32,768 rows and no row does. Where a bitmap has fewer bits than rows went
    into it, a number repeats, and only the rows of that range are compared.
    """
    spans = df.where(F.col(number).isNotNull()).groupBy(F.bitmap_bucket_number(number).alias("_span")).agg(
        F.count(F.lit(1)).alias("rows"), F.bitmap_construct_agg(F.bitmap_bit_position(F.col(number))).alias("bits"))
    suspect = spans.where(F.col("rows") > F.bitmap_count("bits")).select("_span").checkpoint(eager=True)
    rows = df.select(number, *others, F.bitmap_bucket_number(number).alias("_span"))
    return duplicate_rows(lookup_join(rows, suspect, "_span", "left_semi"), [number, *others])


UNIQUE_KEYS = (
    ("pk_dim_date", "dim_date", ["date_key"]),
    ("pk_dim_airline", "dim_airline", ["airline_key"]),
    ("pk_dim_airport", "dim_airport", ["airport_key"]),
    ("pk_fact_flight", "fact_flight", ["flight_key", "flight_date"]),
    ("uq_calendar_date", "dim_date", ["calendar_date"]),
    ("uq_airline_code", "dim_airline", ["airline_code"]),
    ("uq_airport_code", "dim_airport", ["airport_code"]),
)


def check_unique_keys(star: Star) -> DataFrame:
    """Rows sharing a primary or natural key with another row, for the seven keys of the star."""
    tables = star.tables()

    def violations(table: str, keys: list[str]) -> DataFrame:
        if table == "fact_flight":
            return duplicate_numbered_rows(tables[table], keys[0], keys[1:])
        return duplicate_rows(tables[table], keys)

    parts = [
        violations(table, keys).select(F.lit(name).alias("constraint_name"), "violations")
        for name, table, keys in UNIQUE_KEYS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _rules(table: str, columns: list[str]) -> list[tuple[str, str, Column]]:
    rules = []
    for c in NOT_NULL.get(table, ()):
        rules.append((c, "not_null", F.count_if(F.col(c).isNull())))
    for (t, c), n in MAX_LENGTHS.items():
        if t == table:
            rules.append((c, "max_length", F.count_if(F.char_length(F.col(c)) > n)))
    if table == "fact_flight":
        for c, (lo, hi) in RANGES.items():
            rules.append((c, "range", F.count_if(~F.col(c).cast("double").between(lo, hi))))
        for c, allowed in FLAG_VALUES.items():
            rules.append((c, "range", F.count_if(~F.col(c).isin(*allowed))))
    return [r for r in rules if r[0] in columns]


def column_rule_violations(table_name: str, df: DataFrame) -> DataFrame:
    """Violations of every not-null, length and range rule of one table, in one aggregation."""
    rules = _rules(table_name, df.columns)
    wide = df.agg(*[value.alias(f"r{i}") for i, (_, _, value) in enumerate(rules)])
    long = F.array(*[
        F.struct(F.lit(table_name).alias("table_name"), F.lit(col).alias("column_name"), F.lit(rule).alias("rule"),
                 F.col(f"r{i}").cast("long").alias("violations"))
        for i, (col, rule, _) in enumerate(rules)
    ])
    return wide.select(F.inline(long))


def check_column_rules(star: Star) -> DataFrame:
    """Rule violations of all four tables; the fact is checked on its unnarrowed values."""
    tables = star.tables()
    if star.fact_values is not None:
        tables["fact_flight"] = star.fact_values
    out = None
    for name in ("dim_date", "dim_airline", "dim_airport", "fact_flight"):
        part = column_rule_violations(name, tables[name])
        out = part if out is None else out.unionByName(part)
    return out


def _month(d: str | dt.date) -> dt.date:
    return (d if isinstance(d, dt.date) else dt.date.fromisoformat(d)).replace(day=1)


def check_partition_range(fact: DataFrame, first: str | dt.date = FIRST_MONTH, last: str | dt.date = LAST_MONTH) -> DataFrame:
    """Facts per flight month outside the declared months."""
    outside = ~F.col("flight_month").between(F.lit(_month(first)), F.lit(_month(last)))
    return (
        fact.where(outside | F.col("flight_month").isNull())
        .groupBy("flight_month")
        .agg(F.count(F.lit(1)).alias("violations"))
        .orderBy("flight_month")
    )


def expected_months(spark, first: str | dt.date = FIRST_MONTH, last: str | dt.date = LAST_MONTH) -> DataFrame:
    """One row per declared month: month_start."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(_month(first)), F.lit(_month(last)), F.expr("INTERVAL 1 MONTH"))).alias("month_start")
    )


def missing_months(fact: DataFrame, first: str | dt.date = FIRST_MONTH, last: str | dt.date = LAST_MONTH) -> DataFrame:
    """Declared months without any fact."""
    present = fact.select(F.col("flight_month").alias("month_start")).distinct()
    expected = expected_months(fact.sparkSession, first, last)
    return expected.join(present, "month_start", "left_anti").orderBy("month_start")


def table_row_counts(star: Star) -> DataFrame:
    """Row count of each warehouse table."""
    out = None
    for name, df in star.tables().items():
        part = df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        out = part if out is None else out.unionByName(part)
    return out


def partition_row_counts(fact: DataFrame) -> DataFrame:
    """Rows per non-empty month, in month order, then a total row with a null month."""
    counts = fact.rollup("flight_month").agg(F.count(F.lit(1)).alias("rows"), F.grouping("flight_month").alias("g"))
    return counts.orderBy("g", "flight_month").drop("g")


# Columns a load requires to be present: every key and code, airline names and dates, and the flags.
LOAD_REQUIRED = {
    "dim_date": ("date_key", "calendar_date"),
    "dim_airline": ("airline_key", "airline_code", "airline_name"),
    "dim_airport": ("airport_key", "airport_code"),
    "fact_flight": ("flight_key", "date_key", "airline_key", "origin_key", "dest_key", "flight_date",
                    "cancelled", "diverted"),
}


def _any(conditions: list[Column]) -> Column:
    out = F.lit(False)
    for c in conditions:
        out = out | F.coalesce(c, F.lit(False))
    return out


def load_checks(star: Star, first: str | dt.date = FIRST_MONTH, last: str | dt.date = LAST_MONTH) -> DataFrame:
    """Every check a load runs, as (check_name, violations, passed); all rows always present.

    Keys, references, required columns, text lengths and the declared months;
    ``not_null`` and ``length`` count rows, however many of their columns break.
    The fact is read twice: once as bitmaps of its key for uniqueness, and once
    for everything else (references, required columns, lengths and months)
    in a single aggregation.
    """
    tables = star.tables()
    unique = check_unique_keys(star).withColumnRenamed("constraint_name", "check_name")

    def nulls(name: str) -> Column:
        return _any([F.col(c).isNull() for c in LOAD_REQUIRED[name]])

    def too_long(name: str) -> Column:
        return _any([F.char_length(F.col(c)) > n for (t, c), n in MAX_LENGTHS.items() if t == name])

    outside = ~F.col("flight_month").between(F.lit(_month(first)), F.lit(_month(last))) | F.col("flight_month").isNull()
    names = [name for name, *_ in FOREIGN_KEYS]
    fact_counts = with_reference_markers(star).agg(
        *[_missing_reference(n).alias(n) for n in names],
        F.count_if(nulls("fact_flight")).alias("not_null"),
        F.count_if(too_long("fact_flight")).alias("length"),
        F.count_if(outside).alias("partition_range"),
    )
    rows = fact_counts.select(_long(
        [(n, F.col(n)) for n in names + ["not_null", "length", "partition_range"]], "check_name"))
    for name in ("dim_date", "dim_airline", "dim_airport"):
        part = tables[name].agg(F.count_if(nulls(name)).alias("not_null"), F.count_if(too_long(name)).alias("length"))
        rows = rows.unionByName(part.select(_long([(c, F.col(c)) for c in ("not_null", "length")], "check_name")))
    order = {n: i for i, n in enumerate(names + ["not_null", "length", "partition_range"])}
    rest = rows.groupBy("check_name").agg(F.sum("violations").cast("long").alias("violations")).withColumn(
        "_order", F.coalesce(*[F.when(F.col("check_name") == n, F.lit(i)) for n, i in order.items()])
    ).orderBy("_order").drop("_order")
    return unique.unionByName(rest).withColumn("passed", F.col("violations") == 0)
