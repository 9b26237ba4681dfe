"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostar.config import scratch_folder


def stored(table: DataFrame, name: str) -> DataFrame:
    """The table, written to the shared checkpoint folder and read back: its lineage ends there."""
    folder = scratch_folder(table.sparkSession, name)
    table.write.parquet(folder)
    return table.sparkSession.read.schema(table.schema).parquet(folder)


def _to_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of every node, and the node itself, to the smallest of them."""
    pairs = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    if larger_only:
        pairs = pairs.unionAll(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = pairs.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    joined = pairs.join(smallest, "a")
    # Of a node's larger neighbours each is linked to the root; or its smaller ones and itself.
    if larger_only:
        found = joined.filter("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    else:
        found = joined.select(F.explode(F.array("a", "b")).alias("a"), F.col("root").alias("b"))
    return found.filter("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """For a table of links (a, b), every linked node and the smallest node it can reach.

    Alternates between linking larger and smaller neighbours to the smallest
    one, until every node is linked straight to its root. The table never
    holds more links than it began with, and no node's neighbours are gathered.
    """
    links = stored(links.filter("a != b"), "links")
    before = None
    while True:
        links = stored(_to_smallest(_to_smallest(links, True), False), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
