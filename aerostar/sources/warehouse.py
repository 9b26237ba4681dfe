"""Parquet storage of the star.

Layout under a warehouse root::

    <root>/<run>/dim_date/                 one Parquet file
    <root>/<run>/dim_airline/              one Parquet file
    <root>/<run>/dim_airport/              one Parquet file
    <root>/<run>/fact_flight/flight_month=YYYY-MM-01/...
    <root>/_commits/<run>@<build_key>      marker, created last

Every write attempt gets a fresh run folder (its name starts with a UTC time
stamp, so names sort by age) and becomes visible only when its marker exists.
Readers take the newest committed run, so they see the previous star or the
new one, never a mix. The build key names the landing state a star was built
from: writing a star whose key is already committed is a no-op, and an
attempt that stopped part-way is simply followed by a new attempt.

The marker is the star's manifest. That of a full build is empty: all months lie
in its own folder. A refresh writes the dimensions and the months that changed,
and its manifest names for every month the run that holds it. The
library never deletes anything; an interrupted attempt's folder stays behind,
unreferenced, for a retention job to remove.

All file-system calls go through Hadoop's ``FileSystem``, so the same code
works on local disk, HDFS or object stores.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostar.config import new_run_id, range_partitions
from aerostar.operators.star import Star
from aerostar.schema import TABLE_NAMES

COMMITS = "_commits"
DIMENSIONS = ("dim_date", "dim_airline", "dim_airport")


class MissingTablesError(FileNotFoundError):
    """Raised when a warehouse lacks some of its four tables."""


def hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = hadoop_fs(spark, path)
    return fs.exists(p)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under a folder; empty when it does not exist."""
    fs, p = hadoop_fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(p))


def data_files(spark: SparkSession, path: str) -> list[str]:
    """Parquet data files under a folder, at any depth; hidden and marker files excluded."""
    fs, p = hadoop_fs(spark, path)
    if not fs.exists(p):
        return []
    found = []
    it = fs.listFiles(p, True)
    while it.hasNext():
        name = it.next().getPath()
        if name.getName().endswith(".parquet") and not name.getName().startswith(("_", ".")):
            found.append(name.toString())
    return sorted(found)


def mark(spark: SparkSession, path: str, content: str = "") -> None:
    """Create a marker file that appears with all its content at once; an existing marker is left as it is."""
    fs, p = hadoop_fs(spark, path)
    if fs.exists(p):
        return
    part = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p.getParent(), f".{new_run_id()}")
    out = fs.create(part, False)
    out.write(bytearray(content.encode()))
    out.close()
    fs.rename(part, p)


def commits(spark: SparkSession, root: str) -> list[tuple[str, str]]:
    """Committed (run, build_key) pairs, oldest first."""
    names = list_names(spark, f"{root.rstrip('/')}/{COMMITS}")
    return [tuple(name.split("@", 1)) for name in names if not name.startswith(".")]


def months_by_run(spark: SparkSession, root: str, run: str) -> dict[str, list[str]]:
    """Which runs hold the months of a committed star; empty for a full build, which holds them all itself."""
    for name, key in commits(spark, root):
        if name == run:
            marker = spark.read.text(f"{root.rstrip('/')}/{COMMITS}/{run}@{key}", wholetext=True).first()
            return json.loads(marker[0]) if marker and marker[0] else {}
    return {}


def committed_run(spark: SparkSession, root: str, build_key: str | None = None) -> str | None:
    """The newest committed run (of one build key, if given), or None."""
    runs = [run for run, key in commits(spark, root) if build_key is None or key == build_key]
    return runs[-1] if runs else None


def current_build(spark: SparkSession, root: str) -> str | None:
    """The newest committed run, or None for an empty warehouse."""
    return committed_run(spark, root)


def table_path(root: str, run: str, table: str) -> str:
    return f"{root.rstrip('/')}/{run}/{table}"


def write_dimension(df: DataFrame, path: str) -> None:
    """Write one dimension as a single Parquet file, replacing what is there."""
    df.coalesce(1).write.mode("overwrite").parquet(path)


def write_fact(fact: DataFrame, path: str, arrange: bool = True, max_records_per_file: int = 5_000_000) -> None:
    """Write the fact partitioned by flight_month, replacing the whole folder.

    With ``arrange`` the rows are first range-partitioned on (flight_month,
    flight_date, airline_key, flight_key): each task then writes one
    contiguous slice of one or two months, so files stay few and large even
    when one month is hot, the trailing fact key lets even one very busy day
    and airline spread over several tasks, and each file is clustered by date
    and airline for row-group skipping. A fact that is already
    range-partitioned by month (a numbered fact) can skip this shuffle.
    """
    if arrange:
        order = ("flight_month", "flight_date", "airline_key", "flight_key")
        fact = fact.repartitionByRange(range_partitions(fact), *order).sortWithinPartitions(*order)
    (
        fact.write.mode("overwrite")
        .option("maxRecordsPerFile", max_records_per_file)
        .partitionBy("flight_month")
        .parquet(path)
    )


def write_tables(star: Star, root: str, run: str, tables: tuple[str, ...] = TABLE_NAMES) -> None:
    """Write some of a star's tables into a run folder, dimensions before the fact, without committing."""
    frames = star.tables()
    for name in DIMENSIONS:
        if name in tables:
            write_dimension(frames[name], table_path(root, run, name))
    if "fact_flight" in tables:
        write_fact(frames["fact_flight"], table_path(root, run, "fact_flight"), arrange=False)


def write_star(star: Star, root: str, build_key: str) -> str:
    """Write the four tables into a fresh run folder, dimensions first, then commit; returns the run.

    If a run of the same build key is already committed nothing is written and
    that run is returned, so rerunning a finished build changes nothing.
    """
    spark = star.fact.sparkSession
    done = committed_run(spark, root, build_key)
    if done is not None:
        return done
    run = new_run_id()
    write_tables(star, root, run)
    mark(spark, f"{root.rstrip('/')}/{COMMITS}/{run}@{build_key}")
    return run


def write_revision(changed: Star, root: str, base: str, months: list, build_key: str) -> str:
    """Commit a star made of new dimensions, the new facts of some months, and all other months of ``base``.

    Nothing of ``base`` is rewritten. A month without new facts is gone. Returns the new run.
    """
    spark = changed.fact.sparkSession
    run = new_run_id()
    write_tables(changed, root, run)
    held = months_by_run(spark, root, base) or {base: _stored_months(spark, root, base)}
    replaced = {str(month) for month in months}
    held = {name: [month for month in kept if month not in replaced] for name, kept in held.items()}
    held[run] = _stored_months(spark, root, run)
    # One run stays named even if no month is left: it tells the columns.
    manifest = {name: kept for name, kept in held.items() if kept} or {base: []}
    mark(spark, f"{root.rstrip('/')}/{COMMITS}/{run}@{build_key}", json.dumps(manifest))
    return run


def _stored_months(spark: SparkSession, root: str, run: str) -> list[str]:
    names = list_names(spark, table_path(root, run, "fact_flight"))
    return [name.split("=", 1)[1] for name in names if name.startswith("flight_month=")]


def read_star(spark: SparkSession, root: str, run: str | None = None) -> Star:
    """The committed star under ``root`` (the newest run unless one is named).

    Fails, naming every absent table, when any of the four is missing.
    """
    run = run or current_build(spark, root)
    absent = [t for t in TABLE_NAMES if run is None or not path_exists(spark, table_path(root, run, t))]
    if absent:
        raise MissingTablesError("warehouse lacks tables: " + ", ".join(absent))
    read = {t: spark.read.parquet(table_path(root, run, t)) for t in DIMENSIONS}

    def facts(holder: str) -> DataFrame:
        found = spark.read.parquet(table_path(root, holder, "fact_flight"))
        return found.withColumn("flight_month", F.col("flight_month").cast("date"))

    held = months_by_run(spark, root, run)
    parts = [facts(holder).where(F.col("flight_month").isin([dt.date.fromisoformat(month) for month in months]))
             for holder, months in held.items()]
    fact = reduce(DataFrame.unionByName, parts) if parts else facts(run)
    return Star(read["dim_date"], read["dim_airline"], read["dim_airport"], fact)


def files_digest(tables: list[DataFrame]) -> str:
    """A short id of the stored files that some tables read: their paths, sizes and modification times.

    A table that reads no files is identified by its rows instead.
    """
    digest = hashlib.sha1()
    for table in tables:
        files = sorted(table.inputFiles())
        for path in files:
            fs, p = hadoop_fs(table.sparkSession, path)
            status = fs.getFileStatus(p)
            digest.update(f"{path} {status.getLen()} {status.getModificationTime()}\n".encode())
        if not files:
            row = table.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*table.columns).cast("decimal(38,0)"))).first()
            digest.update(f"{row[0]} {row[1]}\n".encode())
    return digest.hexdigest()[:16]


def landing_digest(archive_members: DataFrame) -> str:
    """A short id of a landing state: which members landed when.

    One aggregation to a single row; equal landings give equal ids.
    """
    row = archive_members.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64("member_id", "archive_name", "member_path", "landed_at").cast("decimal(38,0)")).alias("h"),
        F.max("landed_at").alias("latest"),
    ).first()
    latest = row["latest"].strftime("%Y%m%dT%H%M%S") if row["latest"] is not None else "empty"
    return f"{latest}-{row['n']}-{abs(int(row['h'] or 0)) % (1 << 64):016x}"
