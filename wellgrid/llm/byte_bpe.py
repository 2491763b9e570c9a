"""Byte-level BPE that encodes each distinct word in the corpus exactly once.

1. Texts are split into pre-tokens ("words") one block at a time. Each block is dictionary-encoded:
   it lists its distinct words, and stores each text as indices into that list (its ``layout``).
2. The word lists are shuffled by word hash, so all occurrences of a word reach the same task, which
   encodes it once. A word is shuffled once per block, regardless of its frequency.
3. The token ids are joined back to their blocks, and each text is reassembled from its layout. The
   layouts are materialized in a table bucketed by block, so they are never shuffled.

Decoding joins ids to the token-byte table, which is small enough to broadcast.
"""

from __future__ import annotations

import base64
import heapq
import os
import zlib
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wellgrid import storage
from wellgrid.llm.corpus import unpack_struct, text_or_empty
from wellgrid.llm.pre_tokens import split_texts
from wellgrid.llm.words import to_list_array, sizes_to_offsets, split_batches
from wellgrid.runtime import ensure_parallelism, get_task_count

# Pre-tokenization regex for the public 50,000-token byte-level rank files.
PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"

_BLOCK_BYTES = 2**24
_DECODE_BATCH_ROWS = 512
_MAX_RANK_BYTES = 2**26
# Delimiter for packed words. This byte never occurs in UTF-8.
_SEPARATOR = b"\xff"


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from token bytes to rank (also the token id), plus the pre-tokenization regex."""

    ranks: dict[bytes, int]
    pattern: str = PRETOKENIZE_PATTERN

    def __post_init__(self):
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for every single byte"
            )
        if sum(map(len, self.ranks)) > _MAX_RANK_BYTES:
            raise ValueError("The vocabulary is too large to send to every task")

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        path: str | None = None,
        pattern: str = PRETOKENIZE_PATTERN,
    ) -> Vocabulary:
        """Read a ``.tiktoken`` rank file, by default from the local folder ``$TOKENIZER_DIR``."""
        if path is None:
            tokenizer_dir = os.path.abspath(os.environ["TOKENIZER_DIR"])
            path = storage.join_path(f"file://{tokenizer_dir}", DEFAULT_RANK_FILE)
        entries = (
            line.split()
            for line in storage.read_marker(spark, path).splitlines()
            if line
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def token_table(self) -> pa.RecordBatch:
        ids = pa.array(self.ranks.values(), pa.int32())
        return pa.record_batch({"id": ids, "bytes": pa.array(list(self.ranks))})


def merge_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Encode a word as token ids by merging adjacent pairs, lowest rank first, leftmost on ties."""
    if word in ranks:
        return [ranks[word]]
    size, get_rank = len(word), ranks.get
    # ends[i] is the end of the token starting at i, or 0 once it is merged into its predecessor.
    ends = list(range(1, size + 1))
    prev_starts = list(range(-1, size))
    merge_heap = [
        (rank, i, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(word[i : i + 2])) is not None
    ]
    heapq.heapify(merge_heap)
    while merge_heap:
        _, start, stop = heapq.heappop(merge_heap)
        mid = ends[start]
        if not 0 < mid < stop or ends[mid] != stop:
            continue
        ends[start], ends[mid], prev_starts[stop] = stop, 0, start
        if start and (rank := get_rank(word[prev_starts[start] : stop])) is not None:
            heapq.heappush(merge_heap, (rank, prev_starts[start], stop))
        if stop < size and (rank := get_rank(word[start : ends[stop]])) is not None:
            heapq.heappush(merge_heap, (rank, start, ends[stop]))
    return [ranks[word[start:stop]] for start, stop in enumerate(ends) if stop]


def encode(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    keep: Sequence[str] = ("doc_id",),
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each row's full ``text`` and return the ``keep`` columns plus ``token_ids``.

    No special tokens are used. Null or empty text yields no ids. No unique key is required, so
    duplicate rows and null ids are preserved. Other columns are ignored, and empty input returns
    no rows.

    ``round_trip`` adds a ``decoded`` column, equivalent to calling :func:`decoded` on the ids but
    without a second Python worker per task. Output columns overwrite ``keep`` columns of the same
    name.
    """
    spark = docs_df.sparkSession
    num_buckets = get_task_count(spark)
    pattern = vocabulary.pattern
    ranks_bc = spark.sparkContext.broadcast(vocabulary.ranks)
    token_table_bc = spark.sparkContext.broadcast(vocabulary.token_table())
    end_of_word_id = max(vocabulary.ranks.values()) + 1
    id_dtype = np.min_scalar_type(end_of_word_id)

    def pretokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_block_id = TaskContext.get().partitionId() << 32
        for block_id, texts in enumerate(
            split_batches(batches, _BLOCK_BYTES), first_block_id
        ):
            yield from _pretokenize_block(
                block_id, texts, pattern, num_buckets
            ).to_batches(1024)

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = ranks_bc.value

        @cache
        def encode_word(word: bytes) -> bytes:
            return np.array(
                [*merge_word(word, ranks), end_of_word_id], id_dtype
            ).tobytes()

        for batch in batches:
            ids = [
                b"".join(map(encode_word, words.as_py().split(_SEPARATOR)))
                for words in batch["words"]
            ]
            yield batch.drop_columns("words").append_column(
                "ids", pa.array(ids, pa.binary())
            )

    def reassemble_texts(texts: pa.Table, encoded_words: pa.Table) -> pa.Table:
        ids = np.frombuffer(
            b"".join(encoded_words.sort_by("bucket")["ids"].to_pylist()), id_dtype
        )
        word_ends = np.flatnonzero(ids == end_of_word_id)
        word_offsets = np.append(0, word_ends - np.arange(len(word_ends)))
        ids_by_word = to_list_array(
            ids[ids != end_of_word_id].astype(np.int32), word_offsets
        )
        layouts = (
            np.frombuffer(layout.as_py(), np.int32) for layout in texts["layout"]
        )
        ids_by_text = [ids_by_word.take(layout).flatten() for layout in layouts]
        token_ids = to_list_array(
            pa.concat_arrays(ids_by_text),
            sizes_to_offsets([len(ids) for ids in ids_by_text]),
        )
        columns = {"kept": texts["kept"], "token_ids": token_ids}
        if round_trip:
            columns["decoded"] = pa.chunked_array(
                _decode_token_ids(token_ids, token_table_bc.value)
            )
        return pa.table(columns)

    texts_df = ensure_parallelism(
        docs_df.select(F.struct(*keep).alias("kept"), text_or_empty())
    )

    def build_schema(ddl: str) -> StructType:
        return StructType(
            [texts_df.schema["kept"], *StructType.fromDDL(ddl)]
        ).toNullable()

    blocks_df = texts_df.mapInArrow(
        pretokenize, build_schema("layout binary, bucket int, words binary, block long")
    )
    blocks_df = storage.materialize_bucketed(
        blocks_df, "words", "block", num_buckets, compression="zstd"
    )
    words_df = blocks_df.filter("bucket IS NOT NULL").select("block", "bucket", "words")
    encoded_df = words_df.repartitionById(num_buckets, "bucket").mapInArrow(
        encode_words, "block long, bucket int, ids binary"
    )
    layouts_df = blocks_df.filter("bucket IS NULL").select("block", "kept", "layout")
    cogrouped = layouts_df.groupBy("block").cogroup(encoded_df.groupBy("block"))
    schema = build_schema("token_ids array<int>" + ", decoded binary" * round_trip)
    new_columns = {name: F.col(name) for name in schema.names[1:]}
    return unpack_struct(
        cogrouped.applyInArrow(reassemble_texts, schema), "kept", new_columns
    )


def _pretokenize_block(
    block_id: int, texts: pa.RecordBatch, pattern: str, num_buckets: int
) -> pa.Table:
    """Return one layout row per text and one row of packed words per non-empty hash bucket."""
    word_to_index = defaultdict(count().__next__)
    layouts = [
        np.fromiter(
            map(word_to_index.__getitem__, pre_tokens), np.int32, len(pre_tokens)
        )
        for pre_tokens in split_texts(texts["text"], pattern)
    ]
    words = np.array([word.encode() for word in word_to_index], object)
    bucket_ids = np.fromiter(map(zlib.crc32, words), np.int64) % num_buckets
    order = np.argsort(bucket_ids, kind="stable")
    inverse_order = np.argsort(order).astype(np.int32)
    used_buckets, starts = np.unique(bucket_ids[order], return_index=True)
    packed_words = [
        _SEPARATOR.join(group) for group in np.split(words[order], starts)[1:]
    ]

    remapped_layouts = pa.array(
        [inverse_order[layout].tobytes() for layout in layouts], pa.binary()
    )
    text_rows = pa.table({"kept": texts["kept"], "layout": remapped_layouts})
    word_rows = pa.table(
        {
            "bucket": used_buckets.astype(np.int32),
            "words": pa.array(packed_words, pa.binary()),
        }
    )
    rows = pa.concat_tables([text_rows, word_rows], promote_options="default")
    return rows.append_column("block", pa.array(np.full(len(rows), block_id)))


def decoded(
    spark: SparkSession, token_ids: Column | str, vocabulary: Vocabulary
) -> Column:
    """Decode an array of token ids to bytes. Cast the result to string to get the text.

    Returns null if the array is null or contains a null or out-of-vocabulary id.
    """
    token_table_bc = spark.sparkContext.broadcast(vocabulary.token_table())

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from _decode_token_ids(batch, token_table_bc.value)

    return decode(token_ids)


def _decode_token_ids(
    token_ids: pa.ListArray, token_table: pa.RecordBatch
) -> Iterator[pa.Array]:
    """Hash-join ids to the token-byte table in small batches and concatenate each row's bytes."""
    for start in range(0, len(token_ids), _DECODE_BATCH_ROWS):
        batch = token_ids.slice(start, _DECODE_BATCH_ROWS)
        token_bytes = token_table["bytes"].take(
            pc.index_in(batch.flatten(), token_table["id"])
        )
        offsets = sizes_to_offsets(batch.value_lengths().fill_null(0).to_numpy())
        yield pc.if_else(
            batch.is_valid(),
            pc.binary_join(to_list_array(token_bytes, offsets), b""),
            None,
        )
