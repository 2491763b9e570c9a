"""An interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998), trained in Spark.

Texts are tokenized on ASCII whitespace, with A-Z lowercased and one end token appended per text.
Training shuffles once for the vocabulary and once per order; each lower order is derived from the
distinct n-grams of the next higher one. No n-grams are pruned. Counts are stored as sorted hash
arrays that workers memory-map, so scoring needs no shuffle.

Every worker reads the whole model, which is slightly larger than its training text. Choose a
training corpus whose model fits in one machine's page cache. The scored corpus can be any size.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wellgrid import storage
from wellgrid.llm import hash_arrays
from wellgrid.llm.corpus import unpack_struct, text_or_empty
from wellgrid.llm.count_parcels import (
    PACKED_COUNTS_SCHEMA,
    KeyCounts,
    sum_by_key,
    repartition_by_shard,
    map_shards,
    pack_by_shard,
)
from wellgrid.llm.hash_arrays import (
    SHARD_FILE_SCHEMA,
    MemoryMappedTable,
    leading_bits,
    build_shard_file,
)
from wellgrid.llm.words import (
    ngram_starts,
    hash_columns,
    split_batches,
    split_on_whitespace,
    segment_sums,
)
from wellgrid.runtime import ensure_parallelism

_START, _UNKNOWN, _FIRST_WORD = 0, 1, 2
# Words never contain a newline, so the end token cannot be mistaken for a word.
_END_TOKEN_HASH = np.uint64(xxhash.xxh3_64_intdigest(b"\n"))
# Row layout: the n-gram's count; the number of its successors with count 1, 2 and 3+; and the total
# count of the 3+ successors. The highest order stores only the n-gram's count.
_ROW_WIDTH = 5
_CHUNK_BYTES = 2**23
# Standard discounts, used when an order's counts are too sparse or irregular to estimate them.
_FALLBACK_DISCOUNTS = [0.5, 1.0, 1.5]
_SCORES_SCHEMA = "n_tokens long, n_known long, base_score double, score double"


@dataclass(frozen=True)
class LanguageModel:
    """Metadata for a saved model: its table locations and the statistics not stored in them."""

    order: int
    shard_bits: int
    words_folder: str
    grams_folder: str
    train_tokens: int
    vocabulary_size: int
    discounts: list[list[float]]
    empty_context: list[int]

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> LanguageModel:
        return cls(
            **json.loads(
                storage.read_marker(spark, storage.join_path(folder, "model.json"))
            )
        )


def train(
    docs: DataFrame, folder: str, order: int = 3, shard_bytes: int = 2**23
) -> LanguageModel:
    """Train on each row's full ``text`` and save the model to a new folder shared by all executors.

    Null text is treated as empty and yields one end token. Duplicate rows are all counted, and
    other columns are ignored. A model trained on no rows assigns every token probability 1. Each
    shard holds the n-grams of at most ``shard_bytes`` of text, which bounds task memory.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    spark = docs.sparkSession
    texts = ensure_parallelism(docs.select(text_or_empty()))
    total_bytes = texts.selectExpr("coalesce(sum(octet_length(text) + 1), 0)").first()[
        0
    ]
    shard_bits = (total_bytes // shard_bytes).bit_length()
    # Executors identify distributed folders by base name only, so the names must be unique.
    words_folder, grams_folder = (
        storage.qualify_path(
            spark, storage.join_path(folder, f"{name}-{uuid.uuid4().hex}")
        )
        for name in ("words", "grams")
    )

    hash_arrays.write(_build_vocabulary_files(texts, shard_bits), words_folder)
    vocab_path = hash_arrays.share(spark, words_folder)
    hash_arrays.write(
        _build_ngram_files(texts, vocab_path, order, shard_bits), grams_folder
    )
    ngrams_path = hash_arrays.share(spark, grams_folder)

    vocab_stats, *order_stats = _compute_count_stats(
        spark, vocab_path, ngrams_path, order, shard_bits
    )
    n1, n2, _, _, num_distinct, total_count = order_stats[0]
    model = LanguageModel(
        order,
        shard_bits,
        words_folder,
        grams_folder,
        train_tokens=vocab_stats[-1],
        vocabulary_size=vocab_stats[-2],
        discounts=[_discounts(stats[:4]) for stats in order_stats],
        empty_context=[n1, n2, num_distinct - n1 - n2, total_count - n1 - 2 * n2],
    )
    storage.write_marker(
        spark, storage.join_path(folder, "model.json"), json.dumps(asdict(model))
    )
    return model


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct token hashes, each token's index into them, and per-text offsets."""
    words = split_on_whitespace(pc.ascii_lower(texts))
    hashes = np.append(words.vocabulary_hashes(), _END_TOKEN_HASH)
    codes = np.insert(words.codes, words.offsets[1:], len(hashes) - 1)
    return hashes, codes, words.offsets + np.arange(len(words.offsets))


def _encode_token_ids(
    texts: pa.Array, vocabulary: MemoryMappedTable, order: int
) -> tuple[np.ndarray, ...]:
    """Return the token ids, per-text offsets and each token's training count.

    Each text's ids are left-padded with ``order - 1`` start tokens.
    """
    hashes, codes, offsets = _tokenize(texts)
    keys, inverse = hash_arrays.distinct(hash_columns([hashes]))
    counts, ids = vocabulary.look_up(keys)[:, inverse]
    ids = np.where(counts > 0, ids, _UNKNOWN)
    ids = ids.astype(np.min_scalar_type(ids.max()))
    padded_ids = np.insert(ids[codes], np.repeat(offsets[:-1], order - 1), _START)
    return padded_ids, offsets + (order - 1) * np.arange(len(offsets)), counts[codes]


def _build_vocabulary_files(texts: DataFrame, shard_bits: int) -> DataFrame:
    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, 2 * _CHUNK_BYTES):
            hashes, codes, _ = _tokenize(batch["text"])
            counts = np.bincount(codes)
            yield pack_by_shard(
                sum_by_key([hashes[counts > 0]], [counts[counts > 0]]), shard_bits
            )

    def assign_word_ids(words: KeyCounts) -> pa.RecordBatch:
        # Give frequent words small ids so that the packed n-gram counts compress well.
        ranks = np.argsort(np.argsort(-words.counts[0], kind="stable"))
        ids = _FIRST_WORD + (
            ranks << shard_bits | leading_bits(words.hashes, shard_bits)
        )
        return build_shard_file(
            "words", words.hashes, [words.counts[0], ids], shard_bits, kept_bits=64
        )

    sharded_counts = repartition_by_shard(
        texts.mapInArrow(count_words, PACKED_COUNTS_SCHEMA), shard_bits
    )
    return map_shards(sharded_counts, 1, assign_word_ids, SHARD_FILE_SCHEMA)


def _build_ngram_files(
    texts: DataFrame, vocab_path: str, order: int, shard_bits: int
) -> DataFrame:
    """Build shard files for all orders, reusing each order's shuffle to derive the next lower."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = MemoryMappedTable(vocab_path, "words", shard_bits, 2)
        for batch in split_batches(batches, _CHUNK_BYTES):
            ids, offsets, _ = _encode_token_ids(batch["text"], vocabulary, order)
            starts, _ = ngram_starts(offsets, order)
            ngrams = [ids[starts + i] for i in range(order)]
            yield pack_by_shard(
                sum_by_key(ngrams, [np.ones(len(starts), np.uint8)]), shard_bits
            )

    def derive_lower_order(ngrams: KeyCounts) -> pa.RecordBatch:
        # Each observed n-gram adds 1 to its suffix's continuation count and is counted as a
        # successor of its context.
        count = ngrams.counts[0]
        zeros = np.zeros(len(count), bool)
        successor_stats = [count == 1, count == 2, count > 2, count * (count > 2)]
        keys = [
            np.append(suffix_ids, context_ids)
            for context_ids, suffix_ids in zip(ngrams.keys, ngrams.keys[1:])
        ]
        counts = [
            np.append(count > 0, zeros),
            *(np.append(zeros, stat) for stat in successor_stats),
        ]
        return pack_by_shard(sum_by_key(keys, counts), shard_bits)

    def build_ngram_shard(n: int, ngrams: KeyCounts) -> pa.RecordBatch:
        return build_shard_file(str(n), ngrams.hashes, ngrams.counts, shard_bits)

    packed_counts = texts.mapInArrow(count_ngrams, PACKED_COUNTS_SCHEMA)
    shard_files = []
    for n in range(order, 0, -1):
        sharded_counts = repartition_by_shard(packed_counts, shard_bits)
        shard_files.append(
            map_shards(
                sharded_counts, n, partial(build_ngram_shard, n), SHARD_FILE_SCHEMA
            )
        )
        packed_counts = map_shards(
            sharded_counts, n, derive_lower_order, PACKED_COUNTS_SCHEMA
        )
    return reduce(DataFrame.union, shard_files)


def _compute_count_stats(
    spark: SparkSession, vocab_path: str, ngrams_path: str, order: int, shard_bits: int
) -> list[list[int]]:
    """Return count statistics for the vocabulary and each n-gram order.

    Each list holds the counts-of-counts for 1 to 4, the number of entries and their total count.
    """
    tables = [
        (vocab_path, "words"),
        *((ngrams_path, str(n)) for n in range(1, order + 1)),
    ]

    def compute_histograms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            for level, (shared_path, table_name) in enumerate(tables):
                counts, num_entries = MemoryMappedTable(
                    shared_path, table_name, shard_bits, 1
                ).tally(shard)
                levels = np.full(len(counts), level)
                yield pa.record_batch(
                    {"level": levels, "count": counts, "entries": num_entries}
                )

    histograms = spark.range(1 << shard_bits).mapInArrow(
        compute_histograms, "level long, count long, entries long"
    )
    counts_of_counts_sql = ", ".join(
        f"sum(if(count = {k}, entries, 0))" for k in (1, 2, 3, 4)
    )
    stats_expr = F.expr(
        f"array({counts_of_counts_sql}, sum(entries), sum(count * entries))"
    )
    stats_by_level = dict(
        histograms.filter("count > 0").groupBy("level").agg(stats_expr).collect()
    )
    return [stats_by_level.get(level, [0] * 6) for level in range(order + 1)]


def _discounts(n: list[int]) -> list[float]:
    """Estimate the discounts for counts 1, 2 and 3+ from ``n``, the counts-of-counts for 1 to 4."""
    if not all(n):
        return _FALLBACK_DISCOUNTS
    y = n[0] / (n[0] + 2 * n[1])
    discounts = [k - (k + 1) * y * n[k] / n[k - 1] for k in (1, 2, 3)]
    return discounts if min(discounts) > 0 else _FALLBACK_DISCOUNTS


def score(
    docs: DataFrame, model: LanguageModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Score each row's full ``text`` and return the scores with the ``keep`` columns.

    ``score`` is the text's log10 probability, and ``perplexity`` is its per-token perplexity.
    ``base_score`` is the log10 probability under an add-one unigram model. ``n_known`` of the
    ``n_tokens`` are in the vocabulary; the rest map to a single unknown token. Null text is treated
    as empty. Any ``keep`` columns with these names are overwritten.
    """
    spark = docs.sparkSession
    order = model.order
    shard_bits = model.shard_bits
    vocab_path, ngrams_path = (
        hash_arrays.share(spark, folder)
        for folder in (model.words_folder, model.grams_folder)
    )

    def score_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = MemoryMappedTable(vocab_path, "words", shard_bits, 2)
        tables = [
            MemoryMappedTable(
                ngrams_path, str(n), shard_bits, _ROW_WIDTH if n < order else 1
            )
            for n in range(1, order + 1)
        ]
        for batch in split_batches(batches, _CHUNK_BYTES // 2):
            ids, offsets, counts = _encode_token_ids(batch["text"], vocabulary, order)
            starts, ngram_offsets = ngram_starts(offsets, order)
            unigram_probs = (counts + 1) / (
                model.train_tokens + model.vocabulary_size + 1
            )
            ngram_probs = _interpolate_probabilities(ids, tables, model)[
                starts + order - 1
            ]
            yield pa.record_batch(
                {
                    "kept": batch["kept"],
                    "n_tokens": np.diff(ngram_offsets),
                    "n_known": segment_sums(counts > 0, ngram_offsets).astype(np.int64),
                    "base_score": segment_sums(np.log10(unigram_probs), ngram_offsets),
                    "score": segment_sums(np.log10(ngram_probs), ngram_offsets),
                }
            )

    texts = ensure_parallelism(
        docs.select(F.struct(*keep).alias("kept"), text_or_empty())
    )
    scores_schema = StructType.fromDDL(_SCORES_SCHEMA)
    scored_docs = texts.mapInArrow(
        score_texts, StructType([texts.schema["kept"], *scores_schema])
    )
    score_columns = {name: F.col(name) for name in scores_schema.names}
    score_columns["perplexity"] = F.expr("power(10, -score / n_tokens)")
    return unpack_struct(scored_docs, "kept", score_columns)


def _interpolate_probabilities(
    ids: np.ndarray, tables: list[MemoryMappedTable], model: LanguageModel
) -> np.ndarray:
    """Return each token's probability given its context, interpolated from the lowest order up."""
    probs = np.full(len(ids), 1 / (model.vocabulary_size + 1))
    successor_stats = np.array(model.empty_context)[:, None]
    context_indices = np.zeros(len(ids), np.int64)
    for n, (table, discounts) in enumerate(zip(tables, model.discounts), 1):
        ngram_hashes = hash_columns(np.roll(ids, lag) for lag in reversed(range(n)))
        keys, ngram_indices = hash_arrays.distinct(ngram_hashes)
        count, *next_successor_stats = table.look_up(keys)

        n1, n2, n3_plus, n3_plus_total = successor_stats
        context_total = (n1 + 2 * n2 + n3_plus_total)[context_indices]
        backoff_mass = (discounts[0] * n1 + discounts[1] * n2 + discounts[2] * n3_plus)[
            context_indices
        ]
        discounted_count = (count - np.array([0, *discounts])[np.minimum(count, 3)])[
            ngram_indices
        ]
        np.divide(
            discounted_count + backoff_mass * probs,
            context_total,
            out=probs,
            where=context_total > 0,
        )
        successor_stats = next_successor_stats
        context_indices = np.roll(ngram_indices, 1)
    return probs
