"""Prepare a training corpus from raw documents, in five stages.

Each stage takes the session, the documents that the stage before it kept, and the folder of
tables.  Its result is written as Parquet and read again as the next stage's documents.  All
stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reckon.llm import jaccard_join, mixing, phrase_index, quality, token_ids
from reckon.session import scratch_dir
from reckon.sources.tables import read_table

STAGES = [
    ("drop documents of low quality", quality.keep_good_documents),
    ("keep one of each group of near duplicates", jaccard_join.keep_one_of_each_group),
    ("drop documents contaminated by the benchmark", phrase_index.clean_documents),
    ("mix sources to their weights", mixing.mixed_corpus),
    ("encode to token-id files", token_ids.encoded_corpus),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; returns what the last one does."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        path = scratch_dir(spark, "corpus-stage")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
