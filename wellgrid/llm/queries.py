"""Queries that run each corpus operator on a full table with its production parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wellgrid import storage
from wellgrid.llm import (
    byte_bpe,
    decontamination,
    kneser_ney,
    near_duplicates,
    page_differencing,
    quality,
    sharding,
    warc,
)
from wellgrid.llm.corpus import load, text_or_empty

SHARD_COUNT = 8


def _in_fold(n_folds: int, fold: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. Null ids belong to no fold."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % n_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot with 8 shards, and its shard after growing to 9."""
    content = text_or_empty().cast("binary")
    doc_sizes = load(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(content).cast("long") + 1).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    shard_after_resize = sharding.shard_for_key(F.col("doc_id"), SHARD_COUNT + 1)
    return sharding.assign_shards(doc_sizes, SHARD_COUNT).withColumn(
        "grown_shard", shard_after_resize
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded bytes."""
    vocabulary = byte_bpe.Vocabulary.read(spark)
    encoded = byte_bpe.encode(
        load(spark, data_dir, "documents"), vocabulary, round_trip=True
    )
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files with deduplicated payloads, and list the stored records."""
    archive_dir = storage.new_scratch_path(spark, "archives")
    warc.write_archives(
        warc.deduplicate_payloads(load(spark, data_dir, "pages")), archive_dir
    )
    headers = warc.read_archives(spark, archive_dir).selectExpr(
        "page_id",
        "record_type",
        "payload_digest",
        "bigint(length(payload)) AS stored_bytes",
        "sha2(payload, 256) AS stored_digest",
    )
    headers = storage.materialize(headers, "headers")
    return warc.resolve_revisits(
        headers, "page_id", "stored_bytes", "stored_digest"
    ).selectExpr(
        "page_id",
        "original.stored_bytes AS payload_bytes",
        "original.stored_digest AS payload_digest",
        "record_type",
        "if(record_type = 'revisit', original.page_id, NULL) AS refers_to",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using 5-word k-mers and an edit similarity of >= 0.8."""
    return near_duplicates.find_duplicate_clusters(load(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained on 6/7 of the data."""
    docs = load(spark, data_dir, "documents").select("doc_id", _in_fold(7, 2), "text")
    model = kneser_ney.train(
        docs.filter("NOT held_out"), storage.new_scratch_path(spark, "trigrams")
    )
    return kneser_ney.score(docs, model, keep=["doc_id", "held_out"]).selectExpr(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        f"{model.train_tokens}L AS train_tokens",
        "base_score",
        "score",
        "perplexity",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and where each document contains a verbatim or edited benchmark item."""
    docs, benchmark = (
        load(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_leaks(docs, benchmark)


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and the number of lines it shares with neighbouring pages."""
    return page_differencing.extract_main_text(
        load(spark, data_dir, "pages")
    ).selectExpr(
        "page_id",
        "url",
        "text",
        "bigint(length(text)) AS n_chars",
        "n_lines",
        "n_shared_lines",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a text-only model trained on 4/5 of the labels."""
    docs, labels = (load(spark, data_dir, name) for name in ("documents", "labels"))
    model = quality.fit(docs, labels.filter(~_in_fold(5, 0)))
    return quality.classify(docs.select("doc_id", _in_fold(5, 0), "text"), model).drop(
        "text"
    )
