"""Corpus preprocessing pipeline: quality filtering, deduplication, decontamination, tokenisation.

Each stage consumes the previous stage's output. All but the last preserve the input schema.
Null text is treated as an empty string throughout, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellgrid.llm import byte_bpe, decontamination, near_duplicates, quality
from wellgrid.llm.corpus import load
from wellgrid.storage import materialize


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality rows using a classifier trained on the labelled documents in ``sf_dir``."""
    model = quality.fit(load(spark, sf_dir, "documents"), load(spark, sf_dir, "labels"))
    return quality.drop_low_quality(docs, model)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest id per cluster."""
    return near_duplicates.drop_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows containing an exact or fuzzy match of a benchmark item from ``sf_dir``."""
    return decontamination.drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row with byte-level BPE, returning ``doc_id``, ``token_ids`` and ``n_tokens``."""
    encoded_df = byte_bpe.encode(docs, byte_bpe.Vocabulary.read(spark))
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("long"))


PIPELINE_STAGES = [
    ("quality", keep_good),
    ("near_dedup", keep_one_copy),
    ("decontamination", keep_uncontaminated),
    ("byte_bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the documents in ``sf_dir``, writing each stage's output to Parquet."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
