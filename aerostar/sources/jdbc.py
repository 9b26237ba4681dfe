"""Export of the star to a relational database over JDBC, and partitioned reads back.

Tables are created empty first (from each table's schema), then appended in
batches of ``batch_size`` rows, dimensions before the fact; nulls travel as
SQL NULL. Reads back are split on the table's integer key into parallel
range queries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostar.operators.star import Star

KEYS = {"dim_date": "date_key", "dim_airline": "airline_key", "dim_airport": "airport_key",
        "fact_flight": "flight_key"}
LOAD_ORDER = ("dim_date", "dim_airline", "dim_airport", "fact_flight")


def export_table(df: DataFrame, url: str, table: str, properties: dict, batch_size: int = 50_000) -> None:
    df.limit(0).write.jdbc(url, table, mode="overwrite", properties=properties)
    df.write.option("batchsize", batch_size).jdbc(url, table, mode="append", properties=properties)


def read_table_back(spark: SparkSession, url: str, table: str, key: str, properties: dict,
                    partitions: int = 8) -> DataFrame:
    bounds = spark.read.jdbc(url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) b",
                             properties=properties).first()
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(url, table, column=key, lowerBound=int(bounds["lo"]), upperBound=int(bounds["hi"]) + 1,
                           numPartitions=partitions, properties=properties)


def null_cells(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("rows"),
                  sum((F.count_if(F.col(c).isNull()) for c in df.columns), F.lit(0)).alias("null_cells"))


def export_star_jdbc(star: Star, url: str, properties: dict, batch_size: int = 50_000) -> DataFrame:
    """Export the four tables, then read them back: (table_name, rows, null_cells) per table."""
    spark = star.fact.sparkSession
    tables = star.tables()
    for name in LOAD_ORDER:
        export_table(tables[name], url, name, properties, batch_size)
    out = None
    for name in LOAD_ORDER:
        back = read_table_back(spark, url, name, KEYS[name], properties)
        part = null_cells(back).select(F.lit(name).alias("table_name"), F.col("rows").cast("long"),
                                       F.col("null_cells").cast("long"))
        out = part if out is None else out.unionByName(part)
    return out
