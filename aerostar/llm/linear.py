"""Logistic regression over hashed features.

A row's features are hashed into a fixed number of buckets, so a model is one
array of weights whatever the vocabulary. Weights are learned with
follow-the-regularised-leader updates, which keep those of rare, uninformative
features at exactly zero, and a row is scored by one sparse dot product.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerostar.llm.words import map_texts

BUCKET_BITS = 18


@dataclass
class Rows:
    """Sparse rows: those of row ``i`` lie from ``offsets[i]`` up to ``offsets[i + 1]``."""

    offsets: np.ndarray
    buckets: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class Training:
    """Settings of the learner.

    At most ``max_rows`` labelled rows are used, chosen by a hash of their
    key, so learning stays one bounded task however many labels there are.
    """

    max_rows: int = 8000
    passes: int = 10
    rate: float = 0.5
    smoothing: float = 1.0
    l1: float = 0.02
    l2: float = 0.02


def hashed_rows(owner: np.ndarray, codes: np.ndarray, count: int) -> Rows:
    """Rows of unit length from feature codes, each feature weighted by the root of its share."""
    keys = (owner.astype(np.int64) << BUCKET_BITS) | (codes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
    keys, times = np.unique(keys, return_counts=True)
    rows = keys >> BUCKET_BITS
    total = np.maximum(np.bincount(rows, weights=times, minlength=count), 1)
    return Rows(np.searchsorted(rows, np.arange(count + 1)), keys & ((1 << BUCKET_BITS) - 1), np.sqrt(times / total[rows]))


def learn(rows: Iterator[tuple[np.ndarray, np.ndarray, int]], settings: Training) -> np.ndarray:
    """Weights of all buckets, the intercept last, from (buckets, values, label) rows.

    Without rows the weights are zero, and every score is one half.
    """
    rows = [(np.append(buckets, 1 << BUCKET_BITS), np.append(values, 1.0), label) for buckets, values, label in rows]
    gradient_sums = np.zeros((1 << BUCKET_BITS) + 1)
    squares = np.zeros_like(gradient_sums)

    def weights(at) -> np.ndarray:
        z = gradient_sums[at]
        strength = (settings.smoothing + np.sqrt(squares[at])) / settings.rate + settings.l2
        return -np.sign(z) * np.maximum(np.abs(z) - settings.l1, 0) / strength

    for _ in range(settings.passes):
        for at, values, label in rows:
            current = weights(at)
            gradient = (1 / (1 + np.exp(-np.clip(current @ values, -30, 30))) - label) * values
            change = (np.sqrt(squares[at] + gradient**2) - np.sqrt(squares[at])) / settings.rate
            gradient_sums[at] += gradient - change * current
            squares[at] += gradient**2
    return weights(slice(None)).astype(np.float32)


def score(rows: Rows, weights: np.ndarray) -> np.ndarray:
    """Each row's probability of label 1."""
    products = np.append(0.0, np.cumsum(weights[rows.buckets] * rows.values))
    return 1 / (1 + np.exp(-(products[rows.offsets[1:]] - products[rows.offsets[:-1]] + weights[-1])))


def train(labelled: DataFrame, featurise: Callable[[pa.Array], Rows], settings: Training = Training()) -> np.ndarray:
    """Learn from a table of (key, text, label); it must hold at most ``max_rows`` rows.

    Features are computed where the rows are; only they travel to the one
    task that learns, and only the weights to the caller.
    """

    def features(texts: pa.Array) -> list:
        rows = featurise(texts)
        offsets = pa.array(rows.offsets.astype(np.int32))
        return [pa.ListArray.from_arrays(offsets, pa.array(rows.buckets.astype(np.int32))),
                pa.ListArray.from_arrays(offsets, pa.array(rows.values.astype(np.float32)))]

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for batch in batches:
                label, buckets, values = batch.columns[-3:]
                for i in range(batch.num_rows):
                    yield buckets[i].values.to_numpy(), values[i].values.to_numpy().astype(float), label[i].as_py()

        yield pa.RecordBatch.from_arrays([pa.array([learn(rows(), settings).tobytes()])], names=["weights"])

    examples = labelled.toDF("key", "text", "label").select(
        F.xxhash64("key").alias("turn"), F.col("label").cast("int").alias("label"), "text")
    made = "buckets array<int>, `values` array<float>"
    rows = map_texts(examples, [examples["turn"], examples["label"]], examples["text"], features, made)
    fitted = rows.repartition(1).sortWithinPartitions("turn", "label").mapInArrow(fit, "weights binary").collect()
    return np.frombuffer(fitted[0][0], dtype=np.float32) if fitted else np.zeros((1 << BUCKET_BITS) + 1, np.float32)


def sample_labels(labels: DataFrame, key: str, settings: Training) -> DataFrame:
    """At most ``max_rows`` labelled rows, chosen by a hash of their key."""
    return labels.orderBy(F.xxhash64(key), key).limit(settings.max_rows)


def score_texts(
    table: DataFrame, columns: list[Column], text: Column, featurise: Callable[[pa.Array], Rows], weights: np.ndarray
) -> DataFrame:
    """Add ``score`` to ``columns``: the probability that a text has label 1."""
    shared = table.sparkSession.sparkContext.broadcast(weights)
    return map_texts(table, columns, text, lambda texts: [score(featurise(texts), shared.value)], "score double")
