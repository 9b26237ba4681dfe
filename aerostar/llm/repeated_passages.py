"""Removal of passages that stand in the corpus more than once.

A passage is a window of consecutive words. Counting every window of a corpus
exactly would shuffle as many rows as it has words, so a count-min sketch goes
first: each task hashes its windows into cells, the cells of all tasks are
merged, and a window whose cells were all hit at least twice is estimated to
be repeated. The sketch never underestimates, so every repeated window is
among those. A second pass groups only the estimated windows and finds the few
that really stand alone; everything else that was estimated is removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerostar.config import scanned_file_bytes
from aerostar.llm.words import RUN_BYTES, covered, is_member, mix, runs, span_sums, split_words, text_array

WINDOW_WORDS = 35
ROWS = 2
# Cells of each row of the sketch, as a power of two. The merged sketch holds a bit per
# cell, so it takes at most 64 MB. A larger corpus fills it more, and more windows are
# then counted exactly.
MAX_CELL_BITS = 28
MIN_CELL_BITS = 20
# The cells are merged in this many parts per row.
PARTS = 64
# A task hands on its cells whenever it has gathered this many windows.
GATHERED_WINDOWS = 1 << 22


def _cells(codes: np.ndarray, row: int, bits: int) -> np.ndarray:
    return ((codes >> np.uint64(32 * row)) & np.uint64((1 << bits) - 1)).astype(np.uint32)


def _pack(cells: np.ndarray) -> bytes:
    """Sorted cells as their differences, equal bytes side by side so that they compress well."""
    return np.diff(cells, prepend=np.uint32(0)).view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(packed, dtype=np.uint8).reshape(4, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.uint32).ravel(), dtype=np.uint32)


def build_sketch(texts: DataFrame, bits: int, window: int = WINDOW_WORDS) -> list[np.ndarray]:
    """For each row of the sketch, a bit array of the cells that were hit at least twice."""
    part_bits = bits - int(PARTS).bit_length() + 1

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush() -> pa.RecordBatch:
            codes = np.concatenate(waiting)
            parts, packed = [], []
            for row in range(ROWS):
                cells = np.sort(_cells(codes, row, bits))
                cuts = np.searchsorted(cells, np.arange(PARTS + 1, dtype=np.uint64) << np.uint64(part_bits))
                for part in np.flatnonzero(np.diff(cuts)):
                    inner = cells[cuts[part] : cuts[part + 1]] - np.uint32(part << part_bits)
                    parts.append(row * PARTS + part)
                    packed.append(_pack(inner))
            return pa.RecordBatch.from_arrays([pa.array(parts, pa.int32()), pa.array(packed, pa.binary())],
                                              names=["part", "cells"])

        waiting, held = [], 0
        for batch in batches:
            column = batch.column(0)
            for low, high in runs(column):
                _, codes = split_words(column.slice(low, high - low)).windows(window)
                waiting.append(codes)
                held += len(codes)
                if held >= GATHERED_WINDOWS:
                    yield flush()
                    waiting, held = [], 0
        if held:
            yield flush()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def bit_array() -> pa.RecordBatch:
            packed = np.packbits(twice, bitorder="little").tobytes()
            return pa.RecordBatch.from_arrays([pa.array([current], pa.int32()), pa.array([packed], pa.binary())],
                                              names=["part", "cells"])

        current, once, twice = None, None, None
        for batch in batches:
            for part, packed in zip(batch.column(0).to_pylist(), batch.column(1)):
                if part != current:
                    if current is not None:
                        yield bit_array()
                    current, once, twice = part, np.zeros(1 << part_bits, bool), np.zeros(1 << part_bits, bool)
                cells = _unpack(packed.as_buffer())
                twice[cells[1:][cells[1:] == cells[:-1]]] = True
                twice[cells[once[cells]]] = True
                once[cells] = True
        if current is not None:
            yield bit_array()

    merged = texts.mapInArrow(gather, "part int, cells binary").repartition("part").sortWithinPartitions("part")
    sketch = [np.zeros((1 << bits) // 8, dtype=np.uint8) for _ in range(ROWS)]
    width = (1 << part_bits) // 8
    for part, packed in merged.mapInArrow(merge, "part int, cells binary").toLocalIterator():
        at = (part % PARTS) * width
        sketch[part // PARTS][at : at + width] = np.frombuffer(packed, dtype=np.uint8)
    return sketch


def estimated_repeated(codes: np.ndarray, sketch: list[np.ndarray], bits: int) -> np.ndarray:
    """Which windows the sketch estimates to stand in the corpus at least twice."""
    hit = np.ones(len(codes), dtype=bool)
    for row, cells_hit in enumerate(sketch):
        cells = _cells(codes, row, bits)
        hit &= (cells_hit[cells >> np.uint32(3)] >> (cells & np.uint32(7)).astype(np.uint8)) & 1 > 0
    return hit


def remove_repeated_passages(
    documents: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW_WORDS
) -> DataFrame:
    """Remove every word inside a window of ``window`` words that also starts elsewhere.

    "Elsewhere" is anywhere in any text, the same one included; all copies of
    a repeated window go. Words stand between ASCII white space and compare as
    they are. Windows are judged on the input, not on what is left of it.
    Returns one row per input row: the key column, ``n_words``, ``n_removed``
    and ``kept_text``, the kept words joined by one space. A null or empty
    text has no words; a text shorter than a window loses nothing. Other
    columns of the input are ignored, whatever their names.
    """
    spark = documents.sparkSession
    source = documents.select(documents[key].alias(key), documents[text].alias("text"),
                              F.xxhash64(documents[text]).bitwiseAND(0xFFFFFFFF).alias("text code"))
    # Parquet takes about four bytes per window of prose, so this is two to four cells each.
    wanted = scanned_file_bytes(documents).bit_length() - 1
    bits = min(max(wanted, MIN_CELL_BITS), MAX_CELL_BITS) if wanted > 0 else MAX_CELL_BITS
    sketch = spark.sparkContext.broadcast(build_sketch(source.select("text"), bits, window))

    def estimate(texts: pa.Array) -> tuple:
        words = split_words(texts)
        at, codes = words.windows(window)
        hit = estimated_repeated(codes, sketch.value, bits)
        return words, at[hit], codes[hit], hit

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in runs(batch.column(0)):
                words, at, codes, hit = estimate(batch.column(0).slice(low, high - low))
                _, second = words.windows(window, which=1)
                _, first, count = np.unique(codes, return_index=True, return_counts=True)
                text_code = batch.column(1).to_numpy()[low:high]
                text_code = text_code[np.searchsorted(words.first, at[first], side="right") - 1]
                text_code[count > 1] = -1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(codes[first].view(np.int64)), pa.array(second[hit][first].astype(np.uint32).view(np.int32)),
                     pa.array(text_code)], names=["a", "b", "text code"])

    # A window is its 96-bit code. One that a run of texts holds twice names no text, so it
    # never counts as standing alone.
    alone = (
        source.select("text", "text code")
        .mapInArrow(candidates, "a long, b int, `text code` long")
        .groupBy("a", "b")
        .agg(F.count("*").alias("n"), F.min("text code").alias("text code"))
        .filter("n = 1 AND `text code` >= 0")
        .groupBy("text code")
        .agg(F.collect_list("a").alias("alone"))
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd")
        for batch in batches:
            keys, texts, codes = batch.columns
            data = texts.fill_null("").cast(pa.binary())
            packed = pa.array([codec.compress(x.as_buffer(), asbytes=True) for x in data], pa.binary())
            yield pa.RecordBatch.from_arrays([keys, packed, pc.binary_length(data), codes], names=names)

    # Texts meet their lone windows by a join, and travel there compressed. It is on the two
    # halves of the code: then both sides are shuffled for the join itself, and adaptive
    # execution can split the partition of a text with very many copies.
    names = [key, "packed", "size", "text code"]
    fields = source.schema.fields
    schema = T.StructType([fields[0], *T.StructType.fromDDL("packed binary, size int").fields, fields[2]])
    halves = lambda table: table.withColumns({
        "upper": F.shiftright("text code", 16), "lower": F.col("text code").bitwiseAND(0xFFFF)}).drop("text code")
    joined = halves(source.mapInArrow(pack, schema)).join(halves(alone), ["upper", "lower"], "left")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd")
        for batch in batches:
            sizes = np.append(0, np.cumsum(batch.column(2).to_numpy(), dtype=np.int64))
            low = 0
            while low < batch.num_rows:
                high = max(low + 1, int(np.searchsorted(sizes, sizes[low] + RUN_BYTES, side="right")) - 1)
                keys, packed, size, lone = (column.slice(low, high - low) for column in batch.columns)
                texts = pa.array([codec.decompress(x.as_buffer(), n, asbytes=True)
                                  for x, n in zip(packed, size.to_pylist())], pa.binary())
                words, at, codes, _ = estimate(texts)
                # Another text may share the half code; then these windows are not among its own.
                owner = np.searchsorted(words.first, at, side="right") - 1
                lone_owner = np.repeat(np.arange(len(lone)), lone.value_lengths().fill_null(0).to_numpy())
                lone_codes = lone.flatten().to_numpy().view(np.uint64)
                mine = codes + mix(owner.astype(np.uint64))
                at = at[~is_member(np.sort(lone_codes + mix(lone_owner.astype(np.uint64))), mine)]
                yield pa.RecordBatch.from_arrays([keys, *without_words(words, covered(len(words.starts), at, at + window))],
                                                 names=[key, "n_words", "n_removed", "kept_text"])
                low = high

    schema = source.select(key).schema.add("n_words", "long").add("n_removed", "long").add("kept_text", "string")
    return joined.select(key, "packed", "size", "alone").mapInArrow(remove, schema)


def without_words(words, gone: np.ndarray) -> list[pa.Array]:
    """Per text its word count, how many words are gone, and the others joined by one space."""
    kept = np.flatnonzero(~gone)
    ends = words.ends[kept]
    owner = np.searchsorted(words.first, kept, side="right") - 1
    # Each kept word takes the white space after it along, except a text's last kept one.
    inner = np.append(owner[1:] == owner[:-1], False)[: len(kept)]
    data = words.data.copy()
    data[ends[inner]] = 0x20
    picked = covered(len(data), words.starts[kept], ends + inner)
    lengths = span_sums(picked, words.offsets[:-1], words.offsets[1:])
    removed = span_sums(gone, words.first[:-1], words.first[1:])
    return [pa.array(words.counts), pa.array(removed), text_array(data[picked], lengths)]


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands elsewhere too, and a digest of what is left of it."""
    cleaned = remove_repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
