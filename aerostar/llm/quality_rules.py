"""Line-first cleaning of web text.

Every line of a text is judged on its own: by its punctuation, as navigation
and as boilerplate. Failing lines are removed, and a document that loses too
much of its text this way is rejected. Documents that are very short or mostly
repeat themselves are rejected whatever their lines look like.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostar.llm.words import (
    NOT_SPACE,
    covered,
    map_texts,
    mix,
    repeated,
    span_codes,
    span_sums,
    split_words,
    text_array,
)


@dataclass(frozen=True)
class LineRules:
    """Limits of the rules; shares are of a line's or a text's characters without white space."""

    # A document needs this many words, and at most this share of them may repeat.
    min_words: int = 10
    max_repeat_percent: int = 20
    # Punctuation: the largest share of ASCII marks and symbols in a line.
    max_mark_share: float = 0.3
    # Punctuation: marks that shout, such as "!!", per word of a line.
    max_shouts_per_word: float = 0.3
    # Navigation: separators such as "|" per word of a line.
    max_separators_per_word: float = 0.3
    # Boilerplate: the share of a line's words from which its boilerplate phrases fail it.
    min_boilerplate_share: float = 0.1
    # A document is rejected when its failing lines hold more than this share of it.
    max_lost_share: float = 0.5


# Phrases of lines that belong to a page's frame and not to its text.
BOILERPLATE = (
    "accept all cookies",
    "we use cookies",
    "cookie policy",
    "privacy policy",
    "terms of use",
    "terms of service",
    "all rights reserved",
    "enable javascript",
    "javascript is disabled",
    "click here to",
    "sign up for our newsletter",
    "lorem ipsum",
    "licensed under",
    "spdx-license-identifier",
)

_BYTES = np.arange(256)
_SYMBOLS = np.isin(_BYTES, np.frombuffer(b"#*$%&|<>", dtype=np.uint8))
_SEPARATORS = np.isin(_BYTES, np.frombuffer(b"|", dtype=np.uint8))
_MARKS = (_BYTES > 0x20) & (_BYTES < 0x7F) & np.array([not chr(b).isalnum() for b in range(256)])
_CHARACTER_STARTS = (_BYTES & 0xC0) != 0x80
_LINE_VALUES = mix(np.arange(256, dtype=np.uint64), seed=7)

COLUMNS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, lost_chars long, kept boolean, clean_text string"
)


def judge_texts(texts: pa.Array, rules: LineRules) -> list:
    """The columns of ``COLUMNS`` for a run of texts."""
    words = split_words(texts)
    data, offsets, count = words.data, words.offsets, len(texts)
    lows, highs = offsets[:-1], offsets[1:]
    solid = NOT_SPACE[data] & _CHARACTER_STARTS[data]
    word_chars = span_sums(solid, lows, highs)
    n_words = words.counts

    # Words covered by a five-word window that the same text holds more than once.
    at, codes = words.windows(5)
    again = at[repeated(codes + mix(words.text_of_word()[at].astype(np.uint64)))]
    repeats = span_sums(covered(len(words.starts), again, again + 5), words.first[:-1], words.first[1:])

    # Lines begin with their text and after its line feeds, and run to the next one or its end.
    feeds = np.flatnonzero(data == 0x0A)
    after = feeds[feeds + 1 < highs[np.searchsorted(highs, feeds, side="right")]] + 1
    line_lows = np.sort(np.concatenate([lows[lows < highs], after]))
    owner = np.searchsorted(highs, line_lows, side="right")
    line_highs = highs[owner]
    stops = np.searchsorted(feeds, line_lows)
    within = stops < len(feeds)
    line_highs[within] = np.minimum(line_highs[within], feeds[stops[within]])

    line_chars = span_sums(solid, line_lows, line_highs)
    spoken = line_chars > 0
    line_codes = span_codes(_LINE_VALUES[data], line_lows, line_highs) + mix(owner.astype(np.uint64))
    first_seen = np.unique(line_codes[spoken], return_index=True)[1]
    lines_with_words = np.bincount(owner[spoken], minlength=count)
    n_dup_lines = lines_with_words - np.bincount(owner[spoken][first_seen], minlength=count)

    first_word = np.searchsorted(words.starts, line_lows)
    line_words = np.maximum(np.searchsorted(words.starts, line_highs) - first_word, 1)
    marks = span_sums(_MARKS[data], line_lows, line_highs)
    shouts = np.zeros(len(data), dtype=bool)
    shouts[1:] = (data[1:] == 0x21) & (data[:-1] == 0x21)
    failed = marks > rules.max_mark_share * line_chars
    failed |= span_sums(shouts, line_lows, line_highs) > rules.max_shouts_per_word * line_words
    failed |= span_sums(_SEPARATORS[data], line_lows, line_highs) > rules.max_separators_per_word * line_words
    said = _boilerplate_words(data, line_lows, line_highs)
    failed |= (said > 0) & (said >= rules.min_boilerplate_share * line_words)
    failed &= spoken

    lost = np.bincount(owner[failed], weights=line_chars[failed], minlength=count).astype(np.int64)
    base_failed = (n_words < rules.min_words) | (100 * repeats > rules.max_repeat_percent * n_words)
    kept = ~base_failed & (lost <= rules.max_lost_share * word_chars)

    # A removed line takes its line feed with it.
    gone = covered(len(data), line_lows[failed], np.minimum(line_highs[failed] + 1, highs[owner[failed]]))
    clean = text_array(data[~gone], span_sums(~gone, lows, highs))
    return [n_words, word_chars, span_sums(_SYMBOLS[data], lows, highs), n_dup_lines, repeats,
            base_failed, lost, kept, clean]


def _boilerplate_words(data: np.ndarray, lows: np.ndarray, highs: np.ndarray) -> np.ndarray:
    """How many words of each line belong to boilerplate phrases."""
    said = np.zeros(len(lows), dtype=np.int64)
    if not len(lows):
        return said
    # Lines follow each other, so each one's end is the start of the next.
    offsets = np.append(lows, max(highs[-1], lows[-1])).astype(np.int64)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))]
    lines = pa.Array.from_buffers(pa.large_binary(), len(lows), buffers)
    held = pc.match_substring_regex(lines, "|".join(BOILERPLATE), ignore_case=True).to_numpy(zero_copy_only=False)
    if held.any():
        lines = lines.filter(pa.array(held))
        for phrase in BOILERPLATE:
            said[held] += len(phrase.split()) * pc.count_substring(lines, phrase, ignore_case=True).to_numpy()
    return said


def clean_lines(
    documents: DataFrame, key: str = "doc_id", text: str = "text", rules: LineRules = LineRules()
) -> DataFrame:
    """Judge and clean every document.

    Returns one row per input row: the key column, the figures in ``COLUMNS``
    and ``clean_text``, the text without its failing lines. Words stand
    between ASCII white space. A null text counts as an empty one, which has
    no words and is rejected. Other columns of the input are ignored, whatever
    their names. ``n_dup_lines`` counts lines with a word that equal an
    earlier line of the text; ``n_repeat_words`` counts words inside five-word
    windows that the text holds at least twice.
    """
    return map_texts(documents, [documents[key]], documents[text], lambda texts: judge_texts(texts, rules), COLUMNS)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality figures and verdict for every document of the corpus."""
    return clean_lines(spark.read.parquet(f"{folder}/documents.parquet")).drop("clean_text")


def drop_poor_documents(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that pass the quality rules, without their failing lines."""
    # The other columns travel as one, so that they may have any names.
    others = F.struct(*[documents[f"`{c}`"] for c in documents.columns if c != "text"]).alias("others")
    judged = map_texts(documents, [others], documents["text"], lambda texts: judge_texts(texts, LineRules())[-2:],
                       "is_kept boolean, clean_text string")
    fresh = {"text": F.col("clean_text"), "n_chars": F.char_length("clean_text").cast("long")}
    return judged.filter("is_kept").select(*[fresh.get(c, F.col(f"others.`{c}`")).alias(c) for c in documents.columns])
