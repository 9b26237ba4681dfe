"""A quality classifier for whole texts: logistic regression over hashed word n-grams."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostar.llm.linear import Rows, Training, hashed_rows, sample_labels, score_texts, train
from aerostar.llm.words import ALPHANUMERIC, NOT_SPACE, mix, split_words

# Letters and digits make words; runs of other marks are words of their own.
_KINDS = np.where(ALPHANUMERIC, 1, np.where(NOT_SPACE, 2, 0)).astype(np.uint8)
_SEEN_BEFORE = np.uint64(0x5EED)
GOOD_SCORE = 0.3


def word_features(texts: pa.Array) -> Rows:
    """Single words and pairs of words.

    A word that equals one of the two before it becomes a mark for that, so
    repetition looks alike whatever is repeated.
    """
    words = split_words(texts, _KINDS, lower=True)
    codes, owner = words.codes.copy(), words.text_of_word()
    for back in (1, 2):
        same = (words.codes[back:] == words.codes[:-back]) & (owner[back:] == owner[:-back])
        codes[back:][same] = _SEEN_BEFORE + np.uint64(back)
    follows = owner[1:] == owner[:-1]
    pairs = mix(codes[:-1] * np.uint64(3) + codes[1:], seed=2)[follows]
    return hashed_rows(np.concatenate([owner, owner[1:][follows]]), np.concatenate([mix(codes), pairs]), len(texts))


def score_quality(
    documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
    settings: Training = Training(),
) -> DataFrame:
    """Score every document for quality, learning from the labelled ones.

    ``labels`` holds keys of documents and their label, 1 for good text and 0
    for poor; rows with a null in either are skipped, and at most
    ``settings.max_rows`` are used. Only texts are scored, so label, source or
    key never matter. Returns the key column and ``score``, the probability of
    label 1, for every input row; null and empty texts get the score of a
    text without words. Other columns of both tables are ignored.
    """
    chosen = labels.select(labels[key].alias("key"), labels[label].alias("label")).dropna().dropDuplicates(["key"])
    chosen = sample_labels(chosen, "key", settings)
    texts = documents.select(documents[key].alias("key"), documents[text].alias("text"))
    # The labelled sample is bounded by its limit, so it can be sent to every executor.
    weights = train(texts.join(F.broadcast(chosen), "key").select("key", "text", "label"), word_features, settings)
    return score_texts(documents, [documents[key]], documents[text], word_features, weights)


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labels of four fifths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter(~held_out)
    scores = score_quality(spark.read.parquet(f"{folder}/documents.parquet"), labels)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))
