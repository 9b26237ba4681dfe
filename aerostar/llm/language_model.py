"""A word-pair language model whose counts stand in a log-frequency Bloom filter.

How often the training texts hold a word is counted exactly. A pair of words
has a level instead, the number of binary digits of its count, and the filter
holds the pair once for each level up to its own. To read a count back, a pair
is looked up level by level until one is missing. The filter never takes a
pair for rarer than it is, and about one unseen pair in 150 for one seen once.

Texts are packed into blocks, and words and pairs are dealt into parts by their
codes. Every part has a segment of the filter, as large as its own pairs need,
so no pair is left out, however many there are. Segments are broadcast in slices
of bounded size. A slice is asked only for the pairs that belong to it, so every
pair of a block is looked up in one slice, and the work grows in proportion to
the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerostar.config import scratch_folder
from aerostar.llm.components import stored
from aerostar.llm.words import mix, runs, span_sums, split_words

# Texts are packed into blocks of about this many bytes; a longer text is a block of its own.
BLOCK_BYTES = 1 << 23
# There are at least this many parts, and one for so many bytes of text.
LEAST_PARTS, PART_BYTES = 1 << 9, 1 << 25
# A task handles about this many bytes of text, or fewer where the session asks for more tasks.
TASK_BYTES = 1 << 28
# A pair's code within its part has this many bytes.
PRINT_BYTES = 5
# Bits of the filter for each level of each pair, and how many of them stand for it.
BITS_PER_ENTRY, PROBES = 12, 4
LEAST_SEGMENT_BYTES = 1 << 7
# As many segments are broadcast at once as fit into this many bytes.
SLICE_BYTES = 1 << 26
# The share of probability that goes by pairs; single words have the rest.
PAIR_SHARE = 0.3

_END = mix(np.zeros(1, dtype=np.uint64), seed=31)[0]


def tokens_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the words of all texts, each text closed by an end token, and the offsets between texts."""
    words = split_words(texts, lower=True)
    return np.insert(words.codes, words.first[1:], _END), words.first + np.arange(len(words.first))


def pair_codes(tokens: np.ndarray) -> np.ndarray:
    """A code for each token with the one before it; the first follows the end of another text."""
    return mix(np.append(_END, tokens[:-1]) * np.uint64(3) + tokens, seed=33)


def _planes(numbers: np.ndarray, width: int | None = None) -> bytes:
    """Numbers as all their first bytes, then all their second bytes and so on, which compresses well.

    With ``width``, only so many of the lowest bytes.
    """
    return numbers.view(np.uint8).reshape(len(numbers), numbers.itemsize)[:, :width].T.tobytes()


def _numbers(planes: pa.Scalar, kind: type, width: int | None = None) -> np.ndarray:
    data = np.frombuffer(planes.as_buffer(), dtype=np.uint8).reshape(width or np.dtype(kind).itemsize, -1)
    whole = np.zeros((data.shape[1], np.dtype(kind).itemsize), dtype=np.uint8)
    whole[:, : len(data)] = data.T
    return whole.view(kind).ravel()


def _places(pairs: np.ndarray, level: int, bits: int) -> np.ndarray:
    """The bits of a segment that stand for each pair at a level."""
    codes = mix(pairs, seed=40 + level)
    step = (codes >> np.uint64(32)) | np.uint64(1)
    return np.stack([((codes & np.uint64(0xFFFFFFFF)) + np.uint64(i) * step) % np.uint64(bits) for i in range(PROBES)])


def filter_segment(pairs: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A segment of the filter that holds distinct pairs with their counts, as large as they need."""
    levels = np.frexp(counts)[1]
    size = max(LEAST_SEGMENT_BYTES, -(-int(levels.sum()) * BITS_PER_ENTRY // 8))
    bits = np.zeros(size * 8, dtype=bool)
    for level in range(levels.max(initial=0)):
        bits[_places(pairs[levels > level], level, len(bits))] = True
    return np.packbits(bits, bitorder="little")


def filter_levels(pairs: np.ndarray, segment: np.ndarray) -> np.ndarray:
    """The level of each pair's count: it is looked up level by level until one is missing. 0 if unseen."""
    found, asked, level = np.zeros(len(pairs), dtype=np.uint8), np.arange(len(pairs)), 0
    while len(asked):
        at = _places(pairs[asked], level, len(segment) * 8)
        hit = (segment[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1
        asked, level = asked[hit.all(axis=0)], level + 1
        found[asked] = level
    return found


def level_means(levels: np.ndarray) -> np.ndarray:
    """The mean of all counts that have each level: 1, 2 to 3, 4 to 7 and so on; 0 for level 0."""
    return np.where(levels > 0, 0.75 * 2.0 ** levels - 0.5, 0)


def pack_texts(texts: DataFrame) -> DataFrame:
    """Blocks of whole rows as compressed Arrow streams, with the bytes of text in each; ``text`` is column 0."""

    def packed(rows: list[pa.RecordBatch], size: int) -> pa.RecordBatch:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, rows[0].schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
            for batch in rows:
                stream.write_batch(batch)
        return pa.RecordBatch.from_arrays([pa.array([size]), pa.array([sink.getvalue().to_pybytes()], pa.binary())],
                                          names=["size", "rows"])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, held = [], 0
        for batch in batches:
            for low, high in runs(batch.column(0)):
                waiting.append(batch.slice(low, high - low))
                held += waiting[-1].column(0).nbytes
                if held >= BLOCK_BYTES:
                    yield packed(waiting, held)
                    waiting, held = [], 0
        if waiting:
            yield packed(waiting, held)

    return texts.mapInArrow(work, "size long, rows binary").withColumn("block", F.monotonically_increasing_id())


def _opened(rows: pa.Scalar, parts: int) -> tuple[pa.Table, np.ndarray, tuple, tuple]:
    """A block's rows, the offsets between its texts in tokens, and its words and its pairs.

    Words and pairs are each given as the distinct codes in order, and which
    of those stands at each token.
    """
    batches = list(pa.ipc.open_stream(rows.as_buffer()))
    found = [tokens_of(batch.column(0)) for batch in batches]
    tokens = np.concatenate([x[0] for x in found])
    offsets = np.append(0, np.cumsum(np.concatenate([np.diff(x[1]) for x in found])))
    # The first bits of a pair's code name its part, the next ones tell it from others there.
    pairs = pair_codes(tokens) >> np.uint64(64 - 8 * PRINT_BYTES - _bits(parts))
    return (pa.Table.from_batches(batches), offsets,
            np.unique(tokens, return_inverse=True), np.unique(pairs, return_inverse=True))


def _bits(parts: int) -> int:
    return parts.bit_length() - 1


def count_codes(blocks: DataFrame, parts: int, tasks: int) -> DataFrame:
    """What the training texts of all blocks hold, by part and block.

    ``words`` has the exact totals of the block's distinct words in this part,
    in the order of their codes, and ``pairs`` the codes of its distinct pairs.
    A part's first row also has its ``segment`` of the filter, and its numbers
    of ``distinct`` words and of ``tokens`` in the training texts.
    ``parts`` is a power of two.
    """

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, rows in zip(batch.column(0).to_pylist(), batch.column(1)):
                table, offsets, *kinds = _opened(rows, parts)
                learned = np.repeat(table["learned"].to_numpy(), np.diff(offsets))
                pieces, sizes = [], []
                for (codes, where), bits in zip(kinds, (64 - _bits(parts), 8 * PRINT_BYTES)):
                    counts = np.bincount(where, weights=learned, minlength=len(codes)).astype(np.uint32)
                    cuts = np.searchsorted(codes, np.arange(1, parts, dtype=np.uint64) << np.uint64(bits))
                    pieces += [np.split(codes, cuts), np.split(counts, cuts)]
                    sizes.append(np.diff(cuts, prepend=0, append=len(codes)))
                held = np.flatnonzero(sum(sizes))
                widths = None, None, PRINT_BYTES, None
                yield pa.RecordBatch.from_arrays(
                    [pa.array(held.astype(np.int32)), pa.array(np.full(len(held), block)),
                     *(pa.array([_planes(x[i], width) for i in held], pa.binary()) for x, width in zip(pieces, widths))],
                    names=["part", "block", "words", "word_counts", "pairs", "pair_counts"])

    def total(codes: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        distinct, where = np.unique(np.concatenate(codes), return_inverse=True)
        return distinct, where, np.bincount(where, weights=np.concatenate(counts), minlength=len(distinct)).astype(np.int64)

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(batch.column(0).to_pylist(), *batch.columns[1:]))
        for part, asked in groupby(rows, itemgetter(0)):
            _, block, words, word_counts, pairs, pair_counts = zip(*asked)
            codes = [_numbers(x, np.uint64) for x in words]
            _, where, totals = total(codes, [_numbers(x, np.uint32) for x in word_counts])
            answers = np.split(totals[where], np.cumsum([len(x) for x in codes])[:-1])
            learned = []
            for x, n in zip(pairs, pair_counts):
                counts = _numbers(n, np.uint32)
                learned.append((_numbers(x, np.uint64, PRINT_BYTES)[counts > 0], counts[counts > 0]))
            distinct, _, counts = total(*zip(*learned))
            segment = filter_segment(distinct, counts).tobytes()
            figures = np.zeros((2, len(block)), dtype=np.int64)
            figures[:, 0] = np.count_nonzero(totals), totals.sum()
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(block), part, np.int32)), pa.array([x.as_py() for x in block]),
                 pa.array([_planes(x) for x in answers], pa.binary()), pa.array([x.as_py() for x in pairs], pa.binary()),
                 pa.array([segment] + [None] * (len(block) - 1), pa.binary()), *map(pa.array, figures)],
                names=["part", "block", "words", "pairs", "segment", "distinct", "tokens"])

    asked = blocks.select("block", "rows").mapInArrow(
        ask, "part int, block long, words binary, word_counts binary, pairs binary, pair_counts binary")
    # Neighbouring parts stay together, so that a slice of the filter is read from few files.
    task = F.floor(F.col("part").cast("long") * tasks / parts).cast("int")
    return asked.repartitionById(tasks, task).sortWithinPartitions("part").mapInArrow(
        answer, "part int, block long, words binary, pairs binary, segment binary, distinct long, tokens long")


def pair_levels(counts: DataFrame, parts: int) -> DataFrame:
    """The filter's level for every distinct pair of every block (part, block, levels), by broadcasting slice after slice."""
    spark = counts.sparkSession
    folder = scratch_folder(spark, "pair-levels")
    largest = counts.agg(F.max(F.length("segment"))).first()[0] or SLICE_BYTES
    width = max(1, SLICE_BYTES // largest)
    for low in range(0, parts, width):
        within = counts.filter(F.col("part").between(low, low + width - 1))
        held = within.filter("segment is not null").select("part", "segment").toArrow()
        segments = {part: np.frombuffer(x.as_buffer(), dtype=np.uint8)
                    for part, x in zip(held["part"].to_pylist(), held["segment"])}
        shared = spark.sparkContext.broadcast(segments)

        def look_up(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                levels = [filter_levels(_numbers(x, np.uint64, PRINT_BYTES), shared.value[part]).tobytes()
                          for part, x in zip(batch.column(0).to_pylist(), batch.column(2))]
                yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(levels, pa.binary())], names=["part", "block", "levels"])

        found = within.select("part", "block", "pairs").mapInArrow(look_up, "part int, block long, levels binary")
        found.write.mode("append").parquet(folder)
        shared.unpersist()
    return spark.read.schema("part int, block long, levels binary").parquet(folder)


def _score(texts: DataFrame) -> DataFrame:
    """Score the rows (text, key, learned, scored) that are ``scored`` by a model of those that are ``learned``."""
    blocks = stored(pack_texts(texts), "text-blocks")
    size = blocks.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    parts = max(LEAST_PARTS, 1 << (size // PART_BYTES).bit_length())
    tasks = max(int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // TASK_BYTES)
    counts = stored(count_codes(blocks, parts, tasks), "word-and-pair-counts")
    total, distinct = counts.agg(*(F.coalesce(F.sum(x), F.lit(0)) for x in ("tokens", "distinct"))).first()
    levels = pair_levels(counts, parts)
    scale = total + distinct + 1

    def scores(rows: pa.Scalar, totals: np.ndarray, levels: np.ndarray) -> pa.RecordBatch:
        table, offsets, (_, word), (_, pair) = _opened(rows, parts)
        counts = totals[word]
        # The first text follows the end of another one, as all others do.
        before = np.append(counts[-1], counts[:-1])
        # No pair is more frequent than its words.
        pairs = np.minimum(level_means(levels)[pair], np.minimum(counts, before))
        # How much likelier a token is after the one before it than on its own.
        ratio = PAIR_SHARE * pairs * float(scale) / (np.maximum(before, 1) * (counts + 1.0)) + 1 - PAIR_SHARE
        gain = np.where(before > 0, np.log10(ratio), 0)
        base = np.add.reduceat(np.log10((counts + 1.0) / scale), offsets[:-1])
        found = [np.diff(offsets), span_sums(counts > 0, offsets[:-1], offsets[1:]), base, base + np.add.reduceat(gain, offsets[:-1])]
        made = pa.RecordBatch.from_arrays([table["key"].combine_chunks(), *map(pa.array, found)], names=names)
        return made.filter(table["scored"].combine_chunks())

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(x.to_pylist() for x in batch.columns[:2]), batch.column(2)))
        for _, block in groupby(rows, itemgetter(0)):
            packed = next(block)[2]
            totals, levels = [], []
            for _, part, found in block:
                if part < parts:
                    totals.append(_numbers(found, np.int64))
                else:
                    levels.append(_numbers(found, np.uint8))
            yield scores(packed, np.concatenate(totals), np.concatenate(levels))

    schema = T.StructType([texts.schema["key"], *T.StructType.fromDDL("n_tokens long, n_known long, base_score double, score double")])
    names = schema.fieldNames()
    # Each block's texts come first, then the totals of its words and the levels of its pairs, both in the order of the parts.
    both = blocks.select("block", F.lit(-1).alias("part"), "rows").unionAll(
        counts.select("block", "part", "words")).unionAll(levels.select("block", F.col("part") + parts, "levels"))
    scored = both.repartition(tasks, "block").sortWithinPartitions("block", "part").mapInArrow(work, schema)
    return scored.withColumn("train_tokens", F.lit(total).cast("long"))


def score_texts(documents: DataFrame, training: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score whole texts with a model learned from the texts of ``training``.

    Tokens are the words between ASCII white space, the case of A-Z ignored,
    and one end token per text. Returns for every row the key column,
    ``n_tokens``, ``n_known`` (tokens that the training texts hold),
    ``train_tokens``, ``base_score`` (log10 probability by single words with
    one added to every count) and ``score`` (by word pairs and single words).
    A null or empty text is its end token. Other columns are ignored. Without
    training texts every token is unknown, with probability 1.
    """
    no_key = F.lit(None).cast(documents.schema[key].dataType)
    asked = documents.select(documents[text].alias("text"), documents[key].alias("key"), F.lit(False).alias("learned"), F.lit(True).alias("scored"))
    lessons = training.select(training[text].alias("text"), no_key.alias("key"), F.lit(True).alias("learned"), F.lit(False).alias("scored"))
    scored = _score(asked.unionAll(lessons))
    return scored.select(F.col("key").alias(key), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under a model learned from six sevenths of them."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    learned = F.coalesce(~held_out, F.lit(False))
    scored = _score(documents.select("text", F.col("doc_id").alias("key"), learned.alias("learned"), F.lit(True).alias("scored")))
    return scored.withColumnRenamed("key", "doc_id").select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
