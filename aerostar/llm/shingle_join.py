"""Exact similarity join of documents by their word shingles.

Two documents link when their sets of four-word shingles share at least 85 %
of their union. Every set is ordered by one global order, rarest shingles
first. Sets that are similar enough then share a shingle among their first
ones, their prefixes, and each further place in the prefix makes one more shared
shingle certain. So a document may lengthen its prefix and ask for more
matches: it takes the length at which comparing postings and verifying what
they leave is estimated to cost least.

Groups of near copies do not meet pair by pair. Each shingle first links its
holders to one of them, and only holders that are still unconnected are then
compared with each other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerostar.config import scanned_file_bytes
from aerostar.llm.components import connected_components, stored
from aerostar.llm.near_duplicates import shingle_sets
from aerostar.llm.words import map_texts, mix, runs
from aerostar.operators.joins import lookup_join

SHINGLE_WORDS = 4
SIMILAR_PERCENT = 85
# The most shared shingles that a document may ask for.
MOST_MATCHES = 4
# Comparing so many shingles of two sets costs about as much as comparing two postings.
SHINGLES_PER_POSTING = 16
# Frequencies are counted in a cell for every 512 bytes of stored input, but in 2**25 cells at most:
# beyond 16 GB rare shingles are told apart less well, and more postings are compared.
BYTES_PER_CELL, MIN_CELL_BITS, MAX_CELL_BITS = 512, 16, 25
PARTS = 64


def _cells(codes: np.ndarray, count: int) -> np.ndarray:
    return codes >> np.uint64(65 - count.bit_length())


def shingle_frequencies(texts: DataFrame, size: int) -> np.ndarray:
    """For each cell of shingle codes, the logarithm of how often documents hold its shingles."""
    bits = (scanned_file_bytes(texts) // BYTES_PER_CELL).bit_length()
    size_of_table = 1 << min(max(bits, MIN_CELL_BITS), MAX_CELL_BITS)
    width = size_of_table // PARTS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(size_of_table, dtype=np.uint32)
        for batch in batches:
            for low, high in runs(batch.column(0)):
                codes, _ = shingle_sets(batch.column(0).slice(low, high - low), size)
                np.add.at(cells, _cells(codes, size_of_table), np.uint32(1))
        yield _parts(range(PARTS), cells.reshape(PARTS, width))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, cells in zip(batch.column(0).to_pylist(), batch.column(1)):
                total = sums.setdefault(part, np.zeros(width, dtype=np.int64))
                total += np.frombuffer(cells.as_buffer(), dtype=np.uint32)
        yield _parts(sums, [(4 * np.log2(total + 1)).astype(np.uint8) for total in sums.values()])

    schema = "part int, cells binary"
    merged = texts.mapInArrow(count, schema).repartition(PARTS, "part").mapInArrow(merge, schema)
    found = np.zeros((PARTS, width), dtype=np.uint8)
    for part, cells in merged.toLocalIterator():
        found[part] = np.frombuffer(cells, dtype=np.uint8)
    return found.ravel()


def _parts(numbers, cells) -> pa.RecordBatch:
    columns = [pa.array(list(numbers), pa.int32()), pa.array([x.tobytes() for x in cells], pa.binary())]
    return pa.RecordBatch.from_arrays(columns, names=["part", "cells"])


def _sketch(texts: pa.Array, size: int, frequencies: np.ndarray) -> list:
    """Set size, a 128-bit code of the set, and its longest prefix in the global order."""
    codes, offsets = shingle_sets(texts, size)
    sizes = np.diff(offsets)
    sums = [np.append(np.uint64(0), np.cumsum(mix(codes, seed))) for seed in (31, 32)]
    whole = [pa.array((x[offsets[1:]] - x[offsets[:-1]]).view(np.int64)) for x in sums]
    # The order is by frequency, then by code, as the sets come sorted by code.
    owner = np.repeat(np.arange(len(sizes)), sizes)
    ordered = codes[np.lexsort((frequencies[_cells(codes, len(frequencies))], owner))]
    lengths = np.minimum(sizes, sizes * (100 - SIMILAR_PERCENT) // 100 + MOST_MATCHES)
    within = np.arange(len(codes)) - offsets[owner] < lengths[owner]
    ends = np.append(0, np.cumsum(lengths)).astype(np.int32)
    return [sizes, *whole, pa.ListArray.from_arrays(pa.array(ends), pa.array(ordered[within].view(np.int64)))]


def _choose_matches(postings: DataFrame) -> DataFrame:
    """Cut each set's postings to the prefix, and add the number of ``matches``, that should cost it least.

    A prefix that asks for m matches leaves at most a candidate for every m
    postings it meets, and each is verified on whole sets. ``before`` counts
    the set's shared shingles ahead of each.
    """
    spare = F.floor(F.col("n") * (100 - SIMILAR_PERCENT) / 100)
    whole, earlier = Window.partitionBy("a"), Window.partitionBy("a").orderBy("place")
    options = []
    for matches in range(1, MOST_MATCHES + 1):
        met = F.sum(F.when(F.col("place") < spare + matches, F.col("holders") - 1).otherwise(0)).over(whole)
        cost = met * (1 + F.col("n") / (SHINGLES_PER_POSTING * matches))
        # No more matches than the shingles that any similar set must share.
        options.append(F.when(F.col("n") - spare >= matches, F.struct(cost.alias("cost"), F.lit(matches).alias("matches"))))
    chosen = F.array_min(F.array_compact(F.array(*options)))["matches"]
    numbered = postings.select("a", "n", "place", "token", chosen.alias("matches"), (F.row_number().over(earlier) - 1).alias("before"))
    return numbered.filter(F.col("place") < spare + F.col("matches"))


def _may_link(one: Callable[[str], Column], other: Callable[[str], Column]) -> Column:
    """Whether two sets with a common shingle can be similar enough, judged by its places in their orders.

    Of the shingles that both must share, the first ones stand here or before, the rest behind.
    """
    n, place, before, matches = ((one(name), other(name)) for name in ("n", "place", "before", "matches"))
    shared = F.least(*before, F.least(*matches) - 1) + 1 + F.least(*(size - at - 1 for size, at in zip(n, place)))
    return (F.least(*n) * 100 >= F.greatest(*n) * SIMILAR_PERCENT) & (
        shared * (100 + SIMILAR_PERCENT) >= (n[0] + n[1]) * SIMILAR_PERCENT)


def _similar(pairs: DataFrame, nodes: DataFrame, source: DataFrame, size: int) -> DataFrame:
    """The pairs (a, b) of nodes whose whole sets are similar enough."""
    pairs = stored(pairs, "candidates")
    members = nodes.join(pairs.select(F.explode(F.array("a", "b")).alias("a")).distinct(), "a", "left_semi")
    texts = lookup_join(source, stored(members.select("a", "document.*"), "compared-sets"), ["key", "code"])

    def whole_sets(texts: pa.Array) -> list:
        codes, offsets = shingle_sets(texts, size)
        return [pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(codes.view(np.int64)))]

    sets = stored(map_texts(texts, [F.col("a")], F.col("text"), whole_sets, "codes array<long>"), "whole-sets")
    # Pairs are far smaller than sets, so they go to the sets and not the other way round.
    others = lookup_join(sets.toDF("b", "right"), pairs.select("b").distinct(), "b")
    both = lookup_join(sets.toDF("a", "left"), pairs, "a").join(others, "b")
    shared = F.size(F.array_intersect("left", "right"))
    union = F.size("left") + F.size("right") - shared
    return both.filter(100 * shared >= SIMILAR_PERCENT * union).select("a", "b")


def _unconnected_candidates(postings: DataFrame, roots: DataFrame) -> DataFrame:
    """Pairs of sets in different components that share as many prefix shingles as they must."""
    placed = postings.join(roots, F.col("a") == F.col("node"), "left").withColumn("root", F.coalesce("root", "a")).drop("node")
    # Nothing is left to compare where all holders of a shingle are connected.
    open_ = placed.groupBy("token").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low != high")
    placed = placed.join(open_.select("token"), "token")
    one, other = (lambda name: F.col(f"one.{name}")), (lambda name: F.col(f"other.{name}"))
    found = placed.alias("one").join(placed.alias("other"), (one("token") == other("token")) & (one("a") < other("a"))
                                     & (one("root") != other("root")) & _may_link(one, other))
    counted = found.groupBy(one("a").alias("a"), other("a").alias("b")).agg(
        F.count("*").alias("shared"), F.first(F.least(one("matches"), other("matches"))).alias("matches"))
    return counted.filter("shared >= matches").select("a", "b")


def link_similar_documents(
    documents: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Group documents that links of at least 85 % shared shingles connect.

    Words stand between ASCII white space and ignore the case of A-Z. A text
    of fewer than ``shingle_words`` words is one shingle; one without words (or
    null) is linked with nothing. Returns for every input row the key column,
    ``n_shingles`` (distinct ones) and ``component_id``, the smallest key that
    links reach, itself included. Keys must be integers; a row without one
    is linked with nothing. Repeated rows are linked with each other. Other
    columns of the input are ignored, whatever their names.
    """
    spark = documents.sparkSession
    source = documents.select(documents[key].cast("long").alias("key"), documents[text].alias("text"))
    frequencies = spark.sparkContext.broadcast(shingle_frequencies(source.select("text"), shingle_words))
    code = F.xxhash64("text").alias("code")
    sketches = stored(map_texts(source, [F.col("key"), code], F.col("text"), lambda x: _sketch(x, shingle_words, frequencies.value),
                                "n long, a long, b long, prefix array<long>"), "prefix-sketches")

    # Documents with equal sets are one node, known by half its code; one of them stands for it.
    nodes = stored(sketches.filter("n > 0 AND key IS NOT NULL").groupBy("a", "b").agg(
        F.min(F.struct("key", "code")).alias("document"), F.first("n").alias("n"), F.first("prefix").alias("prefix")), "distinct-sets")
    postings = nodes.select("a", "n", F.posexplode("prefix").alias("place", "token"))
    common = postings.groupBy("token").agg(F.count("*").alias("holders")).filter("holders > 1")
    postings = stored(_choose_matches(postings.join(common, "token")), "prefix-postings")

    # The holder with the fewest shingles of its own is likeliest to be what the others were copied from.
    own = (F.col("place") - F.col("before")) / F.col("n")
    hubs = postings.groupBy("token").agg(F.min(F.struct(own.alias("own"), "a", "n", "place", "before", "matches")).alias("hub"))
    to_hubs = postings.join(hubs, "token").filter((F.col("a") != F.col("hub.a")) & _may_link(F.col, lambda name: F.col(f"hub.{name}")))
    source = source.select("key", "text", code)
    links = _similar(to_hubs.select("a", F.col("hub.a").alias("b")).distinct(), nodes, source, shingle_words)
    first = stored(connected_components(links), "first-components")
    rest = _similar(_unconnected_candidates(postings, first), nodes, source, shingle_words)
    groups = connected_components(first.toDF("a", "b").unionAll(rest))

    rooted = nodes.select("a", "b", "document.key").join(groups.withColumnRenamed("node", "a"), "a", "left")
    rooted = rooted.withColumn("root", F.coalesce("root", "a"))
    smallest = rooted.groupBy("root").agg(F.min("key").alias("component_id"))
    found = sketches.select("key", "n", "a", "b").join(rooted.join(smallest, "root").select("a", "b", "component_id"), ["a", "b"], "left")
    component = F.when((F.col("n") > 0) & F.col("key").isNotNull(), F.col("component_id")).otherwise(F.col("key"))
    return found.select(F.col("key").alias(key), F.col("n").alias("n_shingles"), component.alias("component_id"))


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of similar documents that each document belongs to."""
    return link_similar_documents(spark.read.parquet(f"{folder}/documents.parquet"))
