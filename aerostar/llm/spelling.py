"""Spelling variants of words, grouped under the spelling that is used most.

Two words are near when one inserted, deleted or replaced character turns one
into the other. Their letter counts then differ by at most two in squared
distance. Words lie in cells of equal length and equal counts of some groups of
letters, so near words are in the same or in adjacent cells. A cell's words,
and those of its neighbours, become matrices of letter counts whose product
gives all distances at once; the few close pairs are compared letter by letter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostar.llm.components import stored

# Words are runs of these letters; only A-Z have a lower case here.
WORD_PATTERN = "[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LEAST_LETTERS = 6
LEAST_COUNT = 5
# A word is a variant of a near one that is used at least this many times as often.
VARIANT_RATIO = 5
# Letters that are about equally frequent together; all others are a fifth group.
LETTER_GROUPS = ("edw", "aimbq", "tofp", "nslyk")
# A cell is cut into parts of about this many letters, and a product has at most so many entries.
PART_LETTERS = 1 << 15
PRODUCT_ENTRIES = 1 << 21


def count_words(documents: DataFrame, word: Column) -> DataFrame:
    """How often each long enough ``word`` occurs; frequent ones only."""
    words = documents.select(word.alias("word")).filter(F.length("word") >= LEAST_LETTERS)
    return words.groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= LEAST_COUNT)


def _letter_counts(letters: np.ndarray) -> np.ndarray:
    """A row of 32 counts per word; an accented letter shares a column with a plain one.

    That can only bring words closer. The counts are exact in the type chosen.
    """
    rows, length = letters.shape
    column = np.arange(rows)[:, None] * 32 + letters % 32
    counts = np.bincount(column.ravel(), minlength=32 * rows).reshape(rows, 32)
    return counts.astype(np.float32 if length < 4000 else np.float64)


def near_pairs(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of two letter matrices that are one edit apart; ``right`` is as long or one letter shorter."""
    a, b = _letter_counts(left), _letter_counts(right)
    distances = (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * (a @ b.T)
    i, j = np.nonzero(distances <= 2)
    near = np.zeros(len(i), dtype=bool)
    step = max(1, PRODUCT_ENTRIES // left.shape[1])
    for low in range(0, len(i), step):
        x, y = left[i[low : low + step]], right[j[low : low + step]]
        if left.shape[1] == right.shape[1]:
            near[low : low + step] = (x != y).sum(axis=1) == 1
        else:
            # What is equal from the front and what is equal from the back must cover the shorter word.
            front = np.logical_and.accumulate(x[:, :-1] == y, axis=1).sum(axis=1)
            back = np.logical_and.accumulate((x[:, 1:] == y)[:, ::-1], axis=1).sum(axis=1)
            near[low : low + step] = front + back >= y.shape[1]
    return i[near], j[near]


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words of each unit; rows (unit, role, word, n) come sorted by unit, role and length.

    Role 0 holds the unit's part of a cell, role 1 all words of that cell and role 2 those of its neighbours.
    """
    own_unit, own_words, own_counts, own = None, [], [], None

    def matrix(words: list[str]) -> np.ndarray:
        return np.frombuffer("".join(words).encode("latin-1"), dtype=np.uint8).reshape(len(words), -1)

    for batch in batches:
        unit, role = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        words, counts = batch.column(2).to_pylist(), batch.column(3).to_numpy()
        length = np.fromiter(map(len, words), np.int64, len(words))
        changes = (np.diff(unit) != 0) | (np.diff(role) != 0) | (np.diff(length) != 0)
        cuts = np.concatenate([[0], np.flatnonzero(changes) + 1, [len(words)]])
        found = []
        for low, high in zip(cuts[:-1], cuts[1:]):
            if role[low] == 0:
                if unit[low] != own_unit:
                    own_unit, own_words, own_counts = unit[low], [], []
                own_words += words[low:high]
                own_counts += counts[low:high].tolist()
                own = None
                continue
            if unit[low] != own_unit:
                # No word of the cell fell into this part.
                continue
            own = matrix(own_words) if own is None else own
            step = max(1, PRODUCT_ENTRIES // max(len(own), own.shape[1]))
            for start in range(low, high, step):
                others = words[start : min(start + step, high)]
                for i, j in zip(*(x.tolist() for x in near_pairs(own, matrix(others)))):
                    # Words of the same cell meet twice.
                    if role[low] == 2 or own_words[i] < others[j]:
                        found.append((own_words[i], own_counts[i], others[j], int(counts[start + j])))
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*found)], names=["a", "a_n", "b", "b_n"])


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of near words of a table (word, n), each once, as (a, a_n, b, b_n)."""
    groups = [F.length("word") - F.length(F.translate("word", letters, "")) for letters in LETTER_GROUPS]
    words = words.select("word", "n", F.array(F.length("word"), *groups).alias("cell"))
    size = len(LETTER_GROUPS) + 1
    # The fifth group has no count of its own: it is what the length leaves over.
    unit = [[int(i == j) for j in range(1, size)] for i in range(1, size)] + [[0] * (size - 1)]
    moves = [[0, *(b - a for a, b in zip(unit[i], unit[j]))] for i in range(size) for j in range(i)]
    steps = F.array(*[F.array(*map(F.lit, step)) for step in moves + [[1, *x] for x in unit]])
    neighbours = F.transform(steps, lambda step: F.zip_with("cell", step, lambda a, b: a + b))

    cells = words.groupBy("cell").agg(F.ceil(F.sum(F.length("word")) / PART_LETTERS).alias("parts"))
    own = words.join(cells, "cell")
    part = F.pmod(F.xxhash64("word"), F.col("parts"))
    every = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    visits = words.select("word", "n", F.explode(neighbours).alias("cell")).join(cells, "cell")
    rows = (own.select("cell", part.alias("part"), F.lit(0).alias("role"), "word", "n")
            .unionAll(own.select("cell", every.alias("part"), F.lit(1).alias("role"), "word", "n"))
            .unionAll(visits.select("cell", every.alias("part"), F.lit(2).alias("role"), "word", "n")))
    units = rows.select(F.xxhash64("cell", "part").alias("unit"), "role", "word", "n")
    return units.repartition("unit").sortWithinPartitions("unit", "role", F.length("word")).mapInArrow(
        _compare, "a string, a_n long, b string, b_n long")


def _last_forms(forms: DataFrame) -> DataFrame:
    """From every word of a table (word, form), the last one that forms lead to."""
    # A form is so many times as frequent that no path has more than 32 steps.
    roots = stored(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = roots.join(further, "root", "left")
        if longer.filter("next IS NOT NULL").isEmpty():
            return roots
        roots = stored(longer.select("word", F.coalesce("next", "root").alias("root")), "forms")


def group_spellings(words: DataFrame) -> DataFrame:
    """Name for every word of a table (word, n) the form it is a variant of.

    A word's ``form`` is the most frequent of its near words (of equally
    frequent ones the first in code-point order), if that is at least five
    times as frequent; else null. ``root`` is where forms lead to in the end,
    the word itself if it has none. ``n_near`` counts the near words and
    ``form_n`` is the form's count. Words must be distinct, not null, and made
    of characters up to U+00FF. An empty table gives no rows.
    """
    words = stored(words, "words")
    near = near_words(words)
    near = near.unionAll(near.select("b", "b_n", "a", "a_n"))
    best = near.groupBy(F.col("a").alias("word")).agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("b_n")).alias("less"), "b")).alias("best"))
    found = stored(words.join(best, "word", "left"), "near-words")
    is_form = -F.col("best.less") >= VARIANT_RATIO * F.col("n")
    found = found.select("word", F.when(is_form, F.col("best.b")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                         F.when(is_form, -F.col("best.less")).alias("form_n"))
    roots = _last_forms(found.filter("form IS NOT NULL"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def misspelt_words(documents: DataFrame) -> DataFrame:
    """Every word of every text, lower-cased; one in 199 lacks a letter.

    The missing letters stand in for typing errors. Which ones they are depends
    on the document and the word alone. A null text has no words.
    """
    words = documents.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(WORD_PATTERN), F.lit(0))).alias("word"))
    words = words.select("doc_id", F.translate("word", UPPER, LOWER).alias("word"))
    chance = F.crc32(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(":"), "word"))
    at = F.pmod(F.col("chance"), F.length("word")).cast("int")
    shorter = F.concat(F.substring("word", F.lit(1), at), F.substring("word", at + 2, F.length("word")))
    return words.withColumn("chance", chance).select(F.when(F.col("chance") % 199 == 0, shorter).otherwise(F.col("word")).alias("word"))


def document_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """The frequent words of all documents, some of them misspelt on purpose, and what each is a variant of."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return group_spellings(count_words(misspelt_words(documents), F.col("word")))
