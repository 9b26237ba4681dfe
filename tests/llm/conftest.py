"""Helpers of the training-data tests."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T


@pytest.fixture
def table(spark):
    """Make a documents table; every row is (doc_id, text) and gets clashing extra columns."""

    def make(rows):
        schema = T.StructType([
            T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()),
            T.StructField("n_words", T.StringType()), T.StructField("key", T.StringType()),
        ])
        return spark.createDataFrame([(*row, "x", None) for row in rows], schema)

    return make
