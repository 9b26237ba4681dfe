"""Words of whole texts as flat numpy arrays.

The operators of this package look at every word of every text. Instead of
making a Python string per word, a batch of texts stays the byte buffer that
Arrow delivers: words are byte spans in it, and each word carries a 64-bit
code computed from its bytes. Codes depend on the bytes alone, so they are
equal on every executor and in every run.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import types as T

# Texts are handled in runs of about this many bytes; a longer text is a run of its own.
RUN_BYTES = 1 << 19

_BYTES = np.arange(256)
# Words are whatever stands between ASCII white space.
NOT_SPACE = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))
# Words are runs of ASCII letters and digits and of any non-ASCII characters.
ALPHANUMERIC = (
    (_BYTES >= 0x80)
    | ((_BYTES >= 0x30) & (_BYTES <= 0x39))
    | ((_BYTES >= 0x41) & (_BYTES <= 0x5A))
    | ((_BYTES >= 0x61) & (_BYTES <= 0x7A))
)

_WORD_FACTOR = 0x9E3779B97F4A7C15
_WINDOW_FACTORS = (0xD6E8FEB86659FD93, 0xA0761D6478BD642F)
_MODULUS = 1 << 64


def mix(codes: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit codes so that every output bit depends on every input bit."""
    x = codes + np.uint64((seed * 0x9E3779B97F4A7C15 + 0x2545F4914F6CDD1D) % _MODULUS)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@lru_cache(maxsize=None)
def _byte_values(lower: bool) -> np.ndarray:
    values = mix(np.arange(256, dtype=np.uint64), seed=1)
    if lower:
        values[0x41:0x5B] = values[0x61:0x7B]
    return values


_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(factor: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd factor and of its inverse modulo 2**64, at least ``size`` of each."""
    known = _powers.get(factor)
    if known is None or len(known[0]) < size:
        size = 1 << max(16, int(size - 1).bit_length())
        tables = []
        for base in (factor, pow(factor, -1, _MODULUS)):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            tables.append(np.cumprod(steps, dtype=np.uint64))
        known = _powers[factor] = (tables[0], tables[1])
    return known


def span_codes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, factor: int = _WORD_FACTOR) -> np.ndarray:
    """A code per span of ``values``, equal for equal sequences wherever they stand."""
    powers, inverses = _power_tables(factor, len(values) + 1)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * powers[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """The words of a run of texts.

    ``data`` holds the bytes of all texts and ``offsets`` where each text
    begins and the last ends. Word ``i`` is ``data[starts[i]:ends[i]]``; the
    words of text ``t`` are those from ``first[t]`` up to ``first[t + 1]``.
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    codes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def windows(self, size: int, which: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """First words and codes of all runs of ``size`` words within one text.

        ``which`` chooses one of two independent codes.
        """
        count = len(self.starts)
        if count < size:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        inside = np.ones(count - size + 1, dtype=bool)
        for back in range(1, size):
            cut = self.first[1:-1] - back
            inside[cut[(cut >= 0) & (cut < len(inside))]] = False
        at = np.flatnonzero(inside)
        return at, span_codes(self.codes, at, at + size, _WINDOW_FACTORS[which])


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, and the offsets between them; a null text is empty."""
    if texts.null_count:
        texts = texts.fill_null(b"" if pa.types.is_binary(texts.type) else "")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)
    bounds = bounds[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    everything = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return everything[bounds[0] : bounds[-1]], bounds - bounds[0]


def runs(texts: pa.Array, limit: int = RUN_BYTES) -> Iterator[tuple[int, int]]:
    """Cut a batch of texts into row ranges of about ``limit`` bytes."""
    if not len(texts):
        return
    _, offsets = text_buffer(texts)
    low = 0
    while low < len(texts):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + limit, side="right")) - 1)
        yield low, min(high, len(texts))
        low = min(high, len(texts))


def split_words(texts: pa.Array, letters: np.ndarray = NOT_SPACE, lower: bool = False) -> Words:
    """Find the words of every text; ``lower`` makes the codes ignore the case of A-Z.

    ``letters`` gives each byte its class: 0 for what separates words, and a
    word is a run of one other class.
    """
    data, offsets = text_buffer(texts)
    kinds = np.zeros(len(data) + 2, dtype=np.uint8)
    kinds[1:-1] = letters[data]
    inside = kinds[1:-1] > 0
    begins, ends = inside & (kinds[1:-1] != kinds[:-2]), inside & (kinds[1:-1] != kinds[2:])
    filled = offsets[:-1] < offsets[1:]
    edge = offsets[:-1][filled]
    begins[edge] = inside[edge]
    edge = offsets[1:][filled] - 1
    ends[edge] = inside[edge]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    codes = span_codes(_byte_values(lower)[data], starts, stops)
    return Words(data, offsets, starts, stops, np.searchsorted(starts, offsets), codes)


def span_sums(mask: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """How many entries of ``mask`` are set in each span."""
    total = np.zeros(len(mask) + 1, dtype=np.int64)
    np.cumsum(mask, out=total[1:])
    return total[ends] - total[starts]


def repeated(codes: np.ndarray) -> np.ndarray:
    """Which entries hold a code that stands in the array more than once."""
    ordered = np.sort(codes)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    return is_member(twice, codes)


def is_member(ordered: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Which codes stand in a sorted array."""
    if not len(ordered):
        return np.zeros(len(codes), dtype=bool)
    at = np.searchsorted(ordered, codes)
    at[at == len(ordered)] = 0
    return ordered[at] == codes


def covered(count: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``count`` positions lie in at least one of the spans."""
    steps = np.zeros(count + 1, dtype=np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, ends, -1)
    return np.cumsum(steps[:-1]) > 0


def text_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Texts of the given byte lengths that stand one after another in ``data``."""
    offsets = np.zeros(len(lengths) + 1, dtype=np.int64)
    np.cumsum(lengths, out=offsets[1:])
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.large_string(), len(lengths), buffers).cast(pa.string())


def map_texts(
    table: DataFrame,
    columns: list[Column],
    text: Column,
    compute: Callable[[pa.Array], list],
    made: str,
) -> DataFrame:
    """Add to ``columns`` what ``compute`` returns for a run of whole texts.

    ``made`` names and types the computed columns. Runs hold about half a megabyte
    of text, so memory stays bounded whatever the batch size.
    """
    source = table.select(*columns, text.alias("the text"))
    schema = T.StructType(source.schema.fields[:-1] + T.StructType.fromDDL(made).fields)
    names = schema.fieldNames()

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.num_columns - 1)
            for low, high in runs(texts):
                kept = [batch.column(i).slice(low, high - low) for i in range(batch.num_columns - 1)]
                found = [x if isinstance(x, pa.Array) else pa.array(x) for x in compute(texts.slice(low, high - low))]
                yield pa.RecordBatch.from_arrays(kept + found, names=names)

    return source.mapInArrow(work, schema)
