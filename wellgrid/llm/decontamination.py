"""Detect benchmark contamination in training texts, including edited copies, by seed-and-extend.

Seeds are the rare word n-grams of the benchmark items. Training passages are joined to items on
these seeds, and Smith-Waterman alignment scores how much of the item each passage contains.

An n-gram is rare if it has a low probability under the corpus unigram frequencies. Its own
frequency is not used, since the most frequently leaked items would then lose their seeds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wellgrid.llm.alignment import MATCH, smith_waterman
from wellgrid.llm.bloom import BloomFilter
from wellgrid.llm.corpus import text_digest, text_or_empty, with_digest
from wellgrid.llm.words import (
    ngram_starts,
    hash_columns,
    to_list_array,
    split_batches,
    tokenize_normalized,
    take_segments,
)
from wellgrid.operators.lookup import LookupTable
from wellgrid.runtime import ensure_parallelism
from wellgrid.storage import materialize


@dataclass(frozen=True)
class SearchConfig:
    """Settings for leak detection. Matching always ignores case and punctuation.

    A seed is an n-gram of ``seed_words`` words with probability at most ``2 ** -rare_bits``. An
    item of common words still uses its rarest 25% of n-grams if the whole item meets that bound.
    A leak's score is its alignment score relative to an exact copy of at most ``full_words`` words.
    A ``threshold`` of 0.5 matches half an item, or a whole item with a third of its words replaced.
    """

    seed_words: int = 3
    rare_bits: float = 24.0
    full_words: int = 100
    threshold: float = 0.5


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``score`` and ``leaks`` for every row of ``docs``.

    ``leaks`` lists the ``score``, ``item_id``, ``start_word`` and ``end_word`` of each passage that
    meets the threshold, by descending score; ``score`` is the highest of them, or 0. Null and empty
    texts are never flagged, and an empty benchmark flags nothing. Items that are null or shorter
    than a seed never match. Duplicate documents each get a row, duplicate items count once, and ids
    may be null. Other columns are ignored.
    """
    leaks = LookupTable(_find_leaks_by_text(docs, benchmark, config))
    return leaks.join(
        docs.select("doc_id", text_digest()), ["digest"], "left"
    ).selectExpr(
        "doc_id",
        "leaks IS NOT NULL AS contaminated",
        "coalesce(leaks[0].score, 0D) AS score",
        "coalesce(leaks, array()) AS leaks",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Drop the rows that :func:`find_leaks` flags as contaminated, preserving all columns."""
    contaminated_digests = LookupTable(
        _find_leaks_by_text(docs, benchmark, config).select("digest")
    )
    return contaminated_digests.join(with_digest(docs), ["digest"], "left_anti").select(
        "row.*"
    )


def _find_leaks_by_text(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig
) -> DataFrame:
    texts = ensure_parallelism(docs.select(text_or_empty()))
    items = _prepare_benchmark_items(benchmark, config.seed_words)
    seeds = LookupTable(_select_rare_seeds(items, texts, config))
    # An alignment can extend up to twice the item's length on either side of a seed.
    window_radius = (
        2 * items.selectExpr("coalesce(max(size(item_words)), 0)").first()[0]
    )
    passages = _find_candidate_passages(
        texts, BloomFilter(seeds.rows.select("gram")), config.seed_words, window_radius
    )

    seed_hits = passages.selectExpr(
        "passage", "inline(arrays_zip(grams, places)) AS (gram, place)"
    )
    candidates = (
        seeds.join(seed_hits, ["gram"])
        .groupBy("passage", "item")
        .agg(
            F.expr("greatest(min(place - reach), 0) AS low"),
            F.expr("max(place + reach) AS high"),
        )
        .join(passages, "passage")
        .selectExpr(
            "digest",
            "item",
            "start + low AS start",
            "slice(words, low + 1, high - low) AS words",
        )
    )
    candidate_pairs = LookupTable(items.select("item", "item_id", "item_words")).join(
        candidates, ["item"]
    )

    @F.arrow_udf("array<int>")
    def align(queries: pa.Array, targets: pa.Array) -> pa.Array:
        sequence_pairs = zip(queries, targets)
        alignments = [
            smith_waterman(q.values.to_numpy(), t.values.to_numpy())
            for q, t in sequence_pairs
        ]
        return pa.array(alignments, pa.list_(pa.int32()))

    leak_struct = F.struct("score", "item_id", "start_word", "end_word")
    exact_match_score_sql = f"{MATCH} * least(size(item_words), {config.full_words})"
    return (
        candidate_pairs.withColumn(
            "found", align.asNondeterministic()("item_words", "words")
        )
        .selectExpr(
            "digest",
            f"least(found[0] / ({exact_match_score_sql}), 1D) AS score",
            "item_id",
            "start + found[1] AS start_word",
            "start + found[2] AS end_word",
        )
        .filter(F.col("score") >= config.threshold)
        .groupBy("digest")
        .agg(F.sort_array(F.collect_set(leak_struct), asc=False).alias("leaks"))
    )


def _hash_ngrams(
    hashes: np.ndarray, offsets: np.ndarray, n: int
) -> tuple[np.ndarray, ...]:
    starts, ngram_offsets = ngram_starts(offsets, n)
    return (
        hash_columns(hashes[starts + i] for i in range(n)).view(np.int64),
        starts,
        ngram_offsets,
    )


def _prepare_benchmark_items(benchmark: DataFrame, n: int) -> DataFrame:
    """Return a surrogate key, ``item_id``, word hashes and n-gram hashes per distinct item."""

    def tokenize_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = tokenize_normalized(batch["text"])
            word_hashes = words.hashes()
            ngram_hashes, _, ngram_offsets = _hash_ngrams(word_hashes, words.offsets, n)
            yield pa.record_batch(
                {
                    "item_id": batch["item_id"],
                    "item_words": to_list_array(
                        word_hashes.view(np.int64), words.offsets
                    ),
                    "grams": to_list_array(ngram_hashes, ngram_offsets),
                }
            )

    distinct_items = benchmark.select("item_id", text_or_empty()).distinct()
    id_type = distinct_items.schema["item_id"].dataType.simpleString()
    items = distinct_items.mapInArrow(
        tokenize_items, f"item_id {id_type}, item_words array<long>, grams array<long>"
    )
    return materialize(
        items.withColumn("item", F.monotonically_increasing_id()), "items"
    )


def _select_rare_seeds(
    items: DataFrame, texts: DataFrame, config: SearchConfig
) -> DataFrame:
    item_words = items.selectExpr(
        "item",
        "2 * size(item_words) AS reach",
        "posexplode(arrays_zip(item_words, grams)) AS (place, at)",
    ).selectExpr("item", "reach", "place", "at.item_words AS word", "at.grams AS gram")
    word_counts = _build_word_count_lookup(
        texts, BloomFilter(item_words.select("word"))
    )
    total_words = (
        word_counts.rows.filter("word IS NULL")
        .selectExpr("coalesce(sum(count), 0)")
        .first()[0]
    )

    surprisal = F.log2((total_words + 2) / (F.coalesce("count", F.lit(0)) + 1))
    item_window = Window.partitionBy("item")
    ngram_window = item_window.orderBy("place").rowsBetween(0, config.seed_words - 1)
    return (
        word_counts.join(item_words, ["word"], "left")
        .withColumns(
            {
                "bits": F.sum(surprisal).over(ngram_window),
                "item_bits": F.sum(surprisal).over(item_window),
            }
        )
        .filter("gram IS NOT NULL")
        .withColumn(
            "standing", F.percent_rank().over(item_window.orderBy(F.desc("bits")))
        )
        # A small corpus cannot establish high surprisal, so cap the item threshold by corpus size.
        .filter(
            F.col("item_bits") >= min(config.rare_bits, float(np.log2(total_words + 2)))
        )
        .filter((F.col("bits") >= config.rare_bits) | (F.col("standing") <= 0.25))
        .select("gram", "item", "reach")
        .distinct()
    )


def _build_word_count_lookup(texts: DataFrame, word_filter: BloomFilter) -> LookupTable:
    """Count each word that passes the filter. The null ``word`` row holds the corpus total."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = tokenize_normalized(batch["text"])
            hashes = words.vocabulary_hashes().view(np.int64)
            in_filter = word_filter.may_contain(hashes)
            counts = np.bincount(words.codes, minlength=len(hashes))
            yield pa.record_batch(
                {"word": hashes[in_filter], "count": counts[in_filter]}
            )
            yield pa.record_batch(
                {"word": pa.nulls(1, pa.int64()), "count": [len(words.codes)]}
            )

    partial_counts = texts.mapInArrow(count_words, "word long, count long")
    return LookupTable(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )


def _find_candidate_passages(
    texts: DataFrame, seed_filter: BloomFilter, n: int, window_radius: int
) -> DataFrame:
    """Return distinct passages within ``window_radius`` words of filter hits, with those hits."""

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = tokenize_normalized(batch["text"])
            word_hashes = words.hashes()
            offsets = words.offsets
            ngram_hashes, positions, _ = _hash_ngrams(word_hashes, offsets, n)
            hit_indices = np.flatnonzero(seed_filter.may_contain(ngram_hashes))
            if not len(hit_indices):
                continue
            ngram_hashes = ngram_hashes[hit_indices]
            positions = positions[hit_indices]
            text_indices = np.searchsorted(offsets, positions, side="right") - 1
            starts = np.maximum(positions - window_radius, offsets[text_indices])
            ends = np.minimum(positions + window_radius, offsets[text_indices + 1])
            # Merge overlapping windows into a single passage.
            hit_offsets = np.flatnonzero(np.r_[True, starts[1:] >= ends[:-1], True])
            text_indices = text_indices[hit_offsets[:-1]]
            starts = starts[hit_offsets[:-1]]
            ends = ends[hit_offsets[1:] - 1]
            word_indices, passage_offsets = take_segments(
                np.column_stack([starts, ends]).ravel(), 2 * np.arange(len(starts))
            )
            yield pa.record_batch(
                {
                    "digest": batch["digest"].take(text_indices),
                    "start": starts - offsets[text_indices],
                    "words": to_list_array(
                        word_hashes[word_indices].view(np.int64), passage_offsets
                    ),
                    "grams": to_list_array(ngram_hashes, hit_offsets),
                    "places": to_list_array(
                        (positions - np.repeat(starts, np.diff(hit_offsets))).astype(
                            np.int32
                        ),
                        hit_offsets,
                    ),
                }
            )

    schema = "digest binary, start long, words array<long>, grams array<long>, places array<int>"
    passages = texts.select(text_digest(), "text").mapInArrow(extract_passages, schema)
    distinct_passages = passages.dropDuplicates(["digest", "start"])
    return materialize(
        distinct_passages.withColumn("passage", F.monotonically_increasing_id()),
        "passages",
    )
