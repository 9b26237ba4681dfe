"""Removal of benchmark text from training documents.

Each shard of documents gets a phrase index of its own, over those words that
the benchmark uses at all; any other word ends a passage, since no phrase can
run across it. All benchmark phrases are searched in the index together, and
the places found are merged into spans of words to remove.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerostar.llm.phrase_index import PhraseIndex
from aerostar.llm.words import ALPHANUMERIC, covered, runs, span_sums, split_words, text_array

WINDOW_WORDS = 13
# A document is contaminated when this share of its words, or more, is benchmark text.
CONTAMINATED_PERCENT = 5
# Benchmark text is broadcast in blocks of at most about this many bytes.
BLOCK_BYTES = 16 << 20
# A shard ends when its documents hold this much text.
SHARD_BYTES = 24 << 20


@dataclass
class Phrases:
    """All windows of a block of benchmark items, as numbers of the words they use."""

    vocabulary: np.ndarray
    symbols: np.ndarray
    lengths: np.ndarray
    # Pairs of a phrase and an item that holds it.
    phrase: np.ndarray
    item: np.ndarray
    item_ids: list


def make_phrases(items: pa.Table, window: int) -> Phrases:
    """Windows of ``window`` words; a shorter item that has words is one phrase."""
    texts = items.column(1).combine_chunks()
    words = split_words(texts if isinstance(texts, pa.Array) else texts.chunk(0), ALPHANUMERIC, lower=True)
    vocabulary, numbers = np.unique(words.codes, return_inverse=True)
    counts = words.counts
    at = words.windows(window)[0]
    short = np.flatnonzero((counts > 0) & (counts < window))
    at = np.concatenate([at, words.first[short]])
    item = np.searchsorted(words.first, at, side="right") - 1
    lengths = np.minimum(counts[item], window)
    place = np.minimum(at[:, None] + np.arange(window), max(len(numbers) - 1, 0))
    rows = np.where(np.arange(window) < lengths[:, None], numbers[place] + 1, 0) if len(at) else np.zeros((0, window), int)
    symbols, first, phrase = np.unique(rows, axis=0, return_index=True, return_inverse=True)
    pairs = np.unique(np.stack([phrase.ravel(), item]), axis=1)
    return Phrases(vocabulary, symbols, lengths[first], pairs[0], pairs[1], items.column(0).to_pylist())


class Shard:
    """The benchmark's words in some documents, gathered text by text and then searched."""

    def __init__(self, phrases: Phrases):
        self.phrases, self.texts, self.count = phrases, [], 0
        self.symbols, self.places = [], []

    def add(self, texts: pa.Array) -> None:
        phrases, words = self.phrases, split_words(texts, ALPHANUMERIC, lower=True)
        self.texts.append(words)
        base, self.count = self.count, self.count + len(words.starts)
        if not len(phrases.lengths):
            return
        found = np.minimum(np.searchsorted(phrases.vocabulary, words.codes), len(phrases.vocabulary) - 1)
        known = np.flatnonzero(phrases.vocabulary[found] == words.codes)
        # Passages: known words that follow each other within one text.
        text = np.searchsorted(words.first, known, side="right")
        begins = np.append(True, (np.diff(known) > 1) | (np.diff(text) > 0))[: len(known)]
        starts = np.flatnonzero(begins)
        sizes = np.diff(np.append(starts, len(known)))
        enough = np.repeat(sizes >= phrases.lengths.min(), sizes)
        known, begins = known[enough], begins[enough]
        cuts = np.flatnonzero(begins)
        self.symbols.append(np.insert(found[known] + 1, cuts, 0))
        self.places.append(np.insert(known + base, cuts, -1))

    def search(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Found phrases: their first word, the word after their last, and which phrase it is."""
        phrases = self.phrases
        if not sum(map(len, self.symbols)):
            return (np.zeros(0, np.int64),) * 3
        index = PhraseIndex(np.append(np.concatenate(self.symbols), 0), len(phrases.vocabulary) + 1)
        low, high = index.search(phrases.symbols, phrases.lengths)
        sizes = high - low
        which = np.repeat(np.arange(len(sizes)), sizes)
        rows = np.arange(len(which)) + np.repeat(low - np.cumsum(sizes) + sizes, sizes)
        starts = np.concatenate(self.places)[index.locate(rows)]
        return starts, starts + phrases.lengths[which], which

    def results(self) -> Iterator[tuple]:
        """For each added run of texts: its words, which are hit, and per text the items found."""
        starts, ends, which = self.search()
        hit = covered(self.count, starts, ends)
        bounds = np.cumsum([0] + [n for words in self.texts for n in words.counts])
        owner = np.searchsorted(bounds, starts, side="right") - 1
        seen = np.unique(np.stack([owner, which]), axis=1)
        order = np.searchsorted(self.phrases.phrase, seen[1])
        sizes = np.searchsorted(self.phrases.phrase, seen[1], side="right") - order
        pair = np.arange(sizes.sum()) + np.repeat(order - np.cumsum(sizes) + sizes, sizes)
        items = [set() for _ in range(len(bounds) - 1)]
        for text, item in zip(np.repeat(seen[0], sizes).tolist(), self.phrases.item[pair].tolist()):
            items[text].add(self.phrases.item_ids[item])
        text = word = 0
        for words in self.texts:
            yield words, hit[word : word + len(words.starts)], items[text : text + len(words.offsets) - 1]
            text, word = text + len(words.offsets) - 1, word + len(words.starts)


def _spans(words, hit: np.ndarray) -> pa.Array:
    """Per text, the runs of hit words as (first word, word after the last)."""
    edge = np.zeros(len(hit) + 1, dtype=bool)
    edge[words.first] = True
    begins = hit & np.append(True, ~hit[:-1] | edge[1:-1])[: len(hit)]
    ends = hit & np.append(~hit[1:] | edge[1:-1], True)[: len(hit)]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    owner = np.searchsorted(words.first, starts, side="right") - 1
    offsets = np.searchsorted(starts, words.first).astype(np.int32)
    spans = pa.StructArray.from_arrays(
        [pa.array((x - words.first[owner]).astype(np.int32)) for x in (starts, stops)], names=["start", "end"])
    return pa.ListArray.from_arrays(pa.array(offsets), spans)


def _screen(source: DataFrame, items: pa.Table, window: int, with_text: bool = False) -> DataFrame:
    """Add ``n_words``, ``spans`` and ``items`` to the columns of ``source``, whose last one is the text."""
    phrases = source.sparkSession.sparkContext.broadcast(make_phrases(items, window))
    made = "n_words long, spans array<struct<start:int,end:int>>, items array<string>"
    width = len(source.columns) - (not with_text)
    schema = T.StructType(source.schema.fields[:width] + T.StructType.fromDDL(made).fields)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def finish() -> Iterator[pa.RecordBatch]:
            for piece, (words, hit, found) in zip(pieces, shard.results()):
                named = [[str(x) for x in ids if x is not None] for ids in found]
                yield pa.RecordBatch.from_arrays(
                    [*piece.columns[:width], pa.array(words.counts), _spans(words, hit), pa.array(named, pa.list_(pa.string()))],
                    names=schema.names)

        shard, pieces, held = Shard(phrases.value), [], 0
        for batch in batches:
            for low, high in runs(batch.column(batch.num_columns - 1)):
                piece = batch.slice(low, high - low)
                shard.add(piece.column(batch.num_columns - 1))
                held += len(shard.texts[-1].data)
                pieces.append(piece)
                if held >= SHARD_BYTES:
                    yield from finish()
                    shard, pieces, held = Shard(phrases.value), [], 0
        yield from finish()

    return source.mapInArrow(work, schema)


def _merged(spans: str) -> str:
    """SQL for an array of spans in order, those that touch made one."""
    last = "element_at(done, -1)"
    return f"""aggregate(array_sort({spans}), slice({spans}, 1, 0), (done, next) ->
        CASE WHEN size(done) = 0 OR next.start > {last}.end THEN concat(done, array(next))
        ELSE concat(slice(done, 1, size(done) - 1),
                    array(named_struct('start', {last}.start, 'end', greatest({last}.end, next.end)))) END)"""


def _locate(source: DataFrame, benchmark: DataFrame, window: int, block_bytes: int, with_text: bool) -> DataFrame:
    items = benchmark.toDF("item", "item text")
    size = items.agg(F.sum(F.octet_length("item text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    if blocks == 1:
        return _screen(source, items.toArrow(), window, with_text)
    # Equal texts hold equal phrases, so what each block finds is joined by the text's code.
    text = source.columns[-1]
    code = F.xxhash64(text, F.reverse(text))
    found = None
    for block in range(blocks):
        part = items.filter(F.pmod(F.xxhash64("item text"), F.lit(blocks)) == block).toArrow()
        hits = _screen(source.select(code.alias("code"), text), part, window)
        hits = hits.filter("size(spans) > 0").dropDuplicates(["code"])
        found = hits if found is None else found.unionByName(hits)
    found = found.groupBy("code").agg(F.flatten(F.collect_list("spans")).alias("more spans"),
                                      F.flatten(F.collect_list("items")).alias("more items"))
    counted = _screen(source.select(code.alias("code"), *source.columns), part.slice(0, 0), window, with_text)
    joined = counted.join(found, "code", "left").withColumns({
        "spans": F.expr(_merged("coalesce(`more spans`, spans)")),
        "items": F.array_distinct(F.coalesce("more items", "items"))})
    return joined.drop("code", "more spans", "more items")


_N_HIT = "aggregate(spans, 0L, (n, span) -> n + span.end - span.start)"
_CONTAMINATED = f"{_N_HIT} > 0 AND {100 // CONTAMINATED_PERCENT} * {_N_HIT} >= n_words"


def find_benchmark_text(
    documents: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find where documents repeat ``window`` words in a row of a benchmark item.

    Words are runs of letters and digits (any non-ASCII character counts as
    one) and ignore the case of A-Z. An item of fewer words is searched
    whole; one without words is never found. Returns one row per document:
    the key column, ``n_words``, ``n_hit`` (words inside found text),
    ``spans`` (found text as first word and word after the last, merged),
    ``items`` (ids of the items found, as text in order; items without an id
    only count towards the words) and ``contaminated`` (at least 5 % of the
    words are benchmark text). A null or empty text has no words and no hits.
    A benchmark of more than ``block_bytes`` is searched block by block. Other
    columns of both tables are ignored.
    """
    source = documents.select(documents[key].alias("its key"), documents[text].alias("text"))
    found = _locate(source, benchmark.select(benchmark[item], benchmark[item_text]), window, block_bytes, False)
    return found.select(F.col("its key").alias(key), "n_words", F.expr(_N_HIT).alias("n_hit"), "spans",
                        F.array_sort("items").alias("items"), F.expr(_CONTAMINATED).alias("contaminated"))


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much benchmark text each document holds, and from which items."""
    found = find_benchmark_text(spark.read.parquet(f"{folder}/documents.parquet"),
                                spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the spans in the last column out of the texts in the first."""
    for batch in batches:
        texts, spans = batch.column(0), batch.column(batch.num_columns - 1)
        touched = pc.greater(spans.value_lengths(), 0)
        if pc.any(touched).as_py():
            own = spans.filter(touched)
            words = split_words(texts.filter(touched), ALPHANUMERIC, lower=True)
            shift = np.repeat(words.first[:-1], own.value_lengths().to_numpy())
            first, after = (own.flatten().field(x).to_numpy() + shift for x in ("start", "end"))
            stays = ~covered(len(words.data), words.starts[first], words.ends[after - 1])
            rest = text_array(words.data[stays], span_sums(stays, words.offsets[:-1], words.offsets[1:]))
            texts = pc.replace_with_mask(texts, touched, rest)
        yield pa.RecordBatch.from_arrays([texts, *batch.columns[1:-1]], names=batch.schema.names[:-1])


def drop_benchmark_text(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop contaminated documents, and cut what benchmark text the others hold."""
    others = [c for c in documents.columns if c != "text"]
    source = documents.select(*[documents[c].alias(f"its {c}") for c in others], documents["text"].alias("the text"))
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text")
    found = _locate(source, benchmark, WINDOW_WORDS, BLOCK_BYTES, True).filter(f"NOT ({_CONTAMINATED})")
    found = found.select("the text", *[f"its {c}" for c in others], "spans")
    clean = found.mapInArrow(_cut, T.StructType(found.schema.fields[:-1]))
    fresh = {"text": F.col("the text"), "n_chars": F.char_length("the text").cast("long")}
    return clean.select(*[fresh.get(c, F.col(f"`its {c}`")).alias(c) for c in documents.columns])
