"""Corpus pipeline: filter, deduplicate and tokenize raw documents for training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparecast.llm import stages
from sparecast.llm.storage import materialize_table
from sparecast.llm.tables import read_table

STAGES = [
    ("language_id", stages.keep_known_languages),
    ("line_dedup", stages.remove_repeated_lines),
    ("near_dedup", stages.remove_near_duplicates),
    ("decontamination", stages.remove_benchmark_leaks),
    ("bpe_encoding", stages.tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each output as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_table(stage(spark, docs, sf_dir))
    return docs
