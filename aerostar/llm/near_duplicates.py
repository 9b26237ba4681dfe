"""Groups of near-duplicate documents.

Documents are linked when their sets of word shingles are similar enough, and a group is whatever links connect. Documents with equal sets are handled
as one. MinHash signatures are cut into bands; documents that share a band are
candidates, and families of candidates are brought together once. Within a
family, only sets that share one of their rarest shingles are compared, since
similar ones always do. Their signatures are compared in batches: after each
batch, a pair whose similarity is all but certainly too low is given up.
Survivors are verified on their full sets, unless they are connected already.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostar.llm.components import connected_components, stored
from aerostar.llm.words import is_member, map_texts, mix, runs, span_codes, split_words

SIMILAR_PERCENT = 80
# Shingles of two words also link texts with scattered edits; before training only texts
# that share longer passages are dropped.
SHINGLE_WORDS, TRAINING_SHINGLE_WORDS = 2, 5
BANDS, BAND_HASHES = 32, 6
# Signatures are compared this many hashes at a time.
BATCH_HASHES = 32
# A pair is given up when its chance of being similar enough falls below this.
MISS_PROBABILITY = 1e-5
# A family is compared in blocks of about this many shingles.
BLOCK_SHINGLES = 4_000_000

_HASHES = BANDS * BAND_HASHES
_FACTORS = mix(np.arange(_HASHES, dtype=np.uint64), seed=11) | np.uint64(1)


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes of the shingles of ``size`` words of all texts, in order within each, and the offsets between texts."""
    words = split_words(texts, lower=True)
    at, codes = words.windows(size)
    # A text of fewer words has their whole sequence as its one shingle.
    short = np.flatnonzero((words.counts > 0) & (words.counts < size))
    codes = np.concatenate([codes, span_codes(words.codes, words.first[short], words.first[short + 1])])
    owner = np.concatenate([np.searchsorted(words.first, at, side="right") - 1, short])
    order = np.lexsort((codes, owner))
    codes, owner = codes[order], owner[order]
    fresh = np.append(True, (codes[1:] != codes[:-1]) | (owner[1:] != owner[:-1]))[: len(codes)]
    return codes[fresh], np.searchsorted(owner[fresh], np.arange(len(texts) + 1))


def signatures(codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """MinHash signatures: for each hash function, the smallest hash in each set."""
    found = np.full((_HASHES, len(offsets) - 1), np.iinfo(np.uint32).max, dtype=np.uint32)
    filled = offsets[:-1] < offsets[1:]
    if filled.any():
        starts = offsets[:-1][filled]
        for i, factor in enumerate(_FACTORS):
            found[i, filled] = np.minimum.reduceat(((codes * factor) >> np.uint64(32)).astype(np.uint32), starts)
    return np.ascontiguousarray(found.T)


def _bands(signature: np.ndarray) -> np.ndarray:
    parts = signature.reshape(len(signature), BANDS, BAND_HASHES).astype(np.uint64)
    codes = np.zeros(parts.shape[:2], dtype=np.uint64)
    for i in range(BAND_HASHES):
        codes = mix(codes ^ parts[:, :, i])
    return mix(codes + np.arange(BANDS, dtype=np.uint64))


def _sketch(texts: pa.Array, size: int) -> list:
    """Set size, a 128-bit code of the set and its bands."""
    codes, offsets = shingle_sets(texts, size)
    sums = [np.append(np.uint64(0), np.cumsum(mix(codes, seed))) for seed in (21, 22)]
    whole = [pa.array((x[offsets[1:]] - x[offsets[:-1]]).view(np.int64)) for x in sums]
    bands = _bands(signatures(codes, offsets)).view(np.int64)
    steps = np.arange(0, (len(texts) + 1) * BANDS, BANDS, dtype=np.int32)
    return [np.diff(offsets), *whole, pa.ListArray.from_arrays(pa.array(steps), pa.array(bands.ravel()))]


def fewest_matches(hashes: int, percent: int, miss: float) -> int:
    """The fewest equal hashes, of so many, that leave a pair a chance of ``miss`` to be similar enough.

    With every similarity equally likely beforehand, the chance after ``m``
    matches of ``n`` is that of at most ``m`` successes in ``n + 1`` trials.
    """
    similar, chance = percent / 100, 0.0
    for matches in range(hashes + 1):
        chance += comb(hashes + 1, matches) * similar**matches * (1 - similar) ** (hashes + 1 - matches)
        if chance >= miss:
            return matches
    return hashes


_NEEDED = [(n, fewest_matches(n, SIMILAR_PERCENT, MISS_PROBABILITY)) for n in range(BATCH_HASHES, _HASHES + 1, BATCH_HASHES)]


def shared_prefixes(codes: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Which sets may be similar: for each set, smaller ones that share some of its rarest shingles.

    With shingles ordered from rare to frequent, the first one that two similar
    sets share stands early in both. So a set is found only by its first few, and
    texts of one template do not meet by what all of them have. No similar pair is
    missed. Yields a set and, for each shingle, the earlier sets in order of size.
    """
    sizes, count = np.diff(offsets), len(offsets) - 1
    by_size = np.argsort(sizes, kind="stable")
    turn = np.empty(count, dtype=np.int64)
    turn[by_size] = np.arange(count)
    _, shingle, often = np.unique(codes, return_inverse=True, return_counts=True)
    rarity = np.empty(len(often), dtype=np.int64)
    rarity[np.argsort(often, kind="stable")] = np.arange(len(often))
    # Each entry is a shingle of a set: sets by size, and within them the rarest first.
    entries = np.sort(np.repeat(turn, sizes) * len(often) + rarity[shingle])
    owner, shingle = np.divmod(entries, max(1, len(often)))
    sizes = sizes[by_size]
    depth = np.arange(len(owner)) - (np.cumsum(sizes) - sizes)[owner]
    # Of a set of n, a similar set shares 80 % at least, and 160/180 if it is no smaller.
    asks = depth <= (sizes - -(-SIMILAR_PERCENT * sizes // 100))[owner]
    held = depth <= (sizes - -(-2 * SIMILAR_PERCENT * sizes // (100 + SIMILAR_PERCENT)))[owner]
    places = np.sort(shingle[held] * count + owner[held])
    owner, shingle = owner[asks], shingle[asks]
    low, high = np.searchsorted(places, shingle * count), np.searchsorted(places, shingle * count + owner)
    owner, low, high = owner[low < high], low[low < high], high[low < high]
    holders = by_size[places % max(1, count)]
    cuts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1])) if len(owner) else []
    for first, last in zip(cuts, np.append(cuts[1:], len(owner))):
        yield int(by_size[owner[first]]), [holders[x:y] for x, y in zip(low[first:last], high[first:last])]


def links_within(codes: np.ndarray, offsets: np.ndarray, signature: np.ndarray, family: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect whatever is similar enough within each family of sets; none that others make needless."""
    sizes, links = np.diff(offsets), []
    group = np.arange(len(sizes))
    members = [[x] for x in range(len(sizes))]

    def compare(one: int, others: np.ndarray) -> None:
        small, large = np.minimum(sizes[others], sizes[one]), np.maximum(sizes[others], sizes[one])
        others = others[100 * small >= SIMILAR_PERCENT * large]
        matches = np.zeros(len(others), dtype=np.int64)
        for hashes, needed in _NEEDED:
            batch = slice(hashes - BATCH_HASHES, hashes)
            matches += (signature[others, batch] == signature[one, batch]).sum(axis=1)
            others, matches = others[matches >= needed], matches[matches >= needed]
        others = others[np.argsort(-matches, kind="stable")]
        own = codes[offsets[one] : offsets[one + 1]]
        # The likeliest are verified first, as a link spares all others of that group.
        step = 1
        while len(others):
            chosen, others = others[:step], others[step:]
            shared = np.array([is_member(own, codes[offsets[x] : offsets[x + 1]]).sum() for x in chosen])
            for other in chosen[100 * shared >= SIMILAR_PERCENT * (sizes[chosen] + sizes[one] - shared)]:
                if group[other] != group[one]:
                    links.append((one, int(other)))
                    fewer, more = sorted((group[one], group[other]), key=lambda x: len(members[x]))
                    group[members[fewer]] = more
                    members[more] += members[fewer]
            others = others[group[others] != group[one]]
            step = min(2 * step, 64)

    # A shingle counts as another one in every family.
    own_codes = mix(codes ^ np.repeat(mix(family.astype(np.uint64), seed=12), sizes))
    for one, holders in shared_prefixes(own_codes, offsets):
        # The sets nearest in size come first: in a group of many copies, one link spares the rest.
        nearest = np.unique([x[-1] for x in holders])
        compare(one, nearest)
        rest = np.concatenate([x[group[x] != group[one]] for x in holders])
        if len(rest):
            compare(one, np.setdiff1d(rest, nearest))
    return links


def _whole_units(rows: pa.Table) -> Iterator[pa.Table]:
    """Cut rows into runs of whole units, with about a megabyte of text each or one larger unit."""
    unit = rows.column(0).to_numpy()
    starts = np.flatnonzero(np.append(True, unit[1:] != unit[:-1]))
    before = np.append(0, np.cumsum(pc.binary_length(rows.column(2)).to_numpy(), dtype=np.int64))
    run = before[starts] >> 20
    cuts = starts[np.append(True, run[1:] != run[:-1])]
    for low, high in zip(cuts, np.append(cuts[1:], len(unit))):
        yield rows.slice(low, high - low)


def _compare(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Links within each unit; rows (unit, node, text) come sorted by unit."""

    def links(rows: pa.Table) -> pa.RecordBatch:
        unit, node, texts = (column.combine_chunks() for column in rows.columns)
        texts = texts.chunk(0) if isinstance(texts, pa.ChunkedArray) else texts
        sets = [shingle_sets(texts.slice(low, high - low), size) for low, high in runs(texts)]
        codes, signature = np.concatenate([x[0] for x in sets]), np.concatenate([signatures(*x) for x in sets])
        offsets = np.append(0, np.cumsum(np.concatenate([np.diff(x[1]) for x in sets])))
        node, unit = node.to_numpy(), unit.to_numpy(zero_copy_only=False)
        found = links_within(codes, offsets, signature, unit)
        ends = np.array(found, dtype=np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_arrays([pa.array(node[ends[:, 0]]), pa.array(node[ends[:, 1]])], names=["a", "b"])

    waiting: list[pa.RecordBatch] = []
    held = 0
    for batch in batches:
        unit = batch.column(0).to_numpy(zero_copy_only=False)
        last = int(np.flatnonzero(np.append(True, unit[1:] != unit[:-1]))[-1])
        # Whole units are compared once enough text has come; the last one may go on.
        whole = last > 0 or (waiting and waiting[-1].column(0)[-1].as_py() != unit[0])
        if whole and held + batch.nbytes > 4 << 20:
            rows = pa.Table.from_batches([*waiting, batch.slice(0, last)])
            if rows.num_rows:
                yield from map(links, _whole_units(rows))
            waiting, held = [], 0
            batch = batch.slice(last)
        waiting.append(batch)
        held += batch.nbytes
    if waiting:
        yield from map(links, _whole_units(pa.Table.from_batches(waiting)))


def group_near_duplicates(
    documents: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Put documents that are near duplicates into groups.

    Two documents are linked when their sets of shingles, runs of
    ``shingle_words`` words, share at least 80 % of their union. Words stand
    between ASCII white space and ignore the case of A-Z; a text of fewer
    words is one shingle, and one without words (or null) is linked with nothing. Returns for every
    input row the key column, ``n_shingles``, ``component_id`` (the smallest
    key its links reach, itself included) and ``kept``, true for the document
    with that key. Keys must be integers; a row without one belongs to no
    component and is not kept. Other columns of the input are ignored.
    """
    source = documents.select(documents[key].cast("long").alias("key"), documents[text].alias("text"))
    code = F.xxhash64("text")
    made = "n long, a long, b long, bands array<long>"
    sketches = stored(map_texts(source, [source["key"], code.alias("code")], source["text"], lambda x: _sketch(x, shingle_words), made), "shingle-sketches")

    # One node per distinct set, known by half its code, and one document to stand for it.
    nodes = sketches.filter("n > 0 AND key IS NOT NULL").groupBy("a", "b").agg(
        F.min(F.struct("key", "code")).alias("document"), F.first("n").alias("n"), F.first("bands").alias("bands"))
    nodes = stored(nodes, "shingle-sets")
    places = nodes.select("a", F.explode("bands").alias("band"))
    hubs = places.groupBy("band").agg(F.min("a").alias("hub"), F.max("a").alias("other")).filter("hub != other")
    shared = places.join(hubs, "band").filter("a != hub").select("a", F.col("hub").alias("b")).distinct()
    families = connected_components(shared)
    families = stored(families.unionAll(families.select("root", "root").distinct()), "families")

    # A family too large for one task is cut into blocks, and every pair of blocks is a unit.
    members = nodes.select("a", "n", "document.*").join(families, F.col("a") == F.col("node"))
    blocks = members.groupBy("root").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).alias("blocks"))
    members = members.join(blocks, "root").select("key", "code", "a", "root", "blocks")
    texts = source.select("key", "text", code.alias("code")).join(members, ["key", "code"]).select("root", "blocks", "a", "text")
    block = F.pmod(F.xxhash64("a"), F.col("blocks"))
    units = texts.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        F.xxhash64("root", F.least(block, "other"), F.greatest(block, "other")).alias("unit"), "a", "text")
    links = units.repartition("unit").sortWithinPartitions("unit").mapInArrow(
        lambda batches: _compare(batches, shingle_words), "a long, b long")
    groups = connected_components(links)

    # Every set gets the smallest key among its group's documents.
    rooted = nodes.select("a", "b", "document.key").join(groups.withColumnRenamed("node", "a"), "a", "left")
    rooted = rooted.withColumn("root", F.coalesce("root", "a"))
    smallest = rooted.groupBy("root").agg(F.min("key").alias("component_id"))
    component = rooted.join(smallest, "root").select("a", "b", "component_id")
    found = sketches.select("key", "n", "a", "b").join(component, ["a", "b"], "left")
    found = found.withColumn("component_id", F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("key")))
    return found.select(F.col("key").alias(key), F.col("n").alias("n_shingles"), "component_id",
                        F.coalesce(F.col("key") == F.col("component_id"), F.lit(False)).alias("kept"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, and which one of each group to keep."""
    return group_near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keep one row of every near-duplicate group: the one with the smallest ``doc_id``.

    Rows are told apart by a number of their own, since a ``doc_id`` may be
    missing or delivered twice. A row without one gives way to those with one.
    """
    # Whole rows stand in one column, so that their columns may have any names.
    rows = stored(documents.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document")), "numbered-documents")
    doc_id = F.col("document.doc_id").alias("doc_id")
    groups = group_near_duplicates(rows.select("row", "document.text"), key="row", shingle_words=TRAINING_SHINGLE_WORDS)
    ranked = rows.select("row", doc_id).join(groups.select("row", "component_id"), "row")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first")
    kept = ranked.groupBy("component_id").agg(first).select("first.row")
    return rows.join(kept, "row", "left_semi").select("document.*")
