"""From raw documents to tokens for training a language model.

Each stage takes what the one before it kept. Stages are written as Parquet in
the session's checkpoint folder, so a failure costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerostar.llm.bpe import encode_corpus
from aerostar.llm.components import stored
from aerostar.llm.decontaminate import drop_benchmark_text
from aerostar.llm.near_duplicates import drop_near_duplicates
from aerostar.llm.pseudonyms import replace_personal_data
from aerostar.llm.quality_rules import drop_poor_documents

STAGES = [
    ("quality rules", drop_poor_documents),
    ("near duplicates", drop_near_duplicates),
    ("benchmark text", drop_benchmark_text),
    ("personal data", replace_personal_data),
    ("tokens", encode_corpus),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        documents = stored(stage(spark, documents, folder), name.replace(" ", "-"))
    return documents
