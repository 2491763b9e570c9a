"""Near-duplicate clustering: Order MinHash finds candidate pairs, banded alignment verifies them.

The result is identical to aligning every pair of texts that share a sketch, but those pairs are
never materialized:

1. Exact duplicates are collapsed into one node before any pairing.
2. Texts that share a sketch form a bucket, and each is aligned with the bucket's shortest text, its
   pivot. This connects a near-duplicate group of any size with a linear number of alignments.
3. If a bucket still spans several clusters, the texts outside the pivot's cluster are compared with
   the others in tiles of bounded size. A pair is considered only in its first shared bucket, and is
   emitted for alignment only if no lower bound on its edit distance rules it out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellgrid.llm.alignment import edit_distance
from wellgrid.llm.corpus import text_digest, text_or_empty, with_digest
from wellgrid.llm.order_minhash import SimilarityConfig, sketch_texts
from wellgrid.llm.words import owners, split_batches, tokenize_normalized
from wellgrid.operators.components import connected_components
from wellgrid.operators.lookup import LookupTable
from wellgrid.storage import materialize

TILE_ROWS = 1024
_HISTOGRAM_BINS = 2048


def find_duplicate_clusters(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size`` and ``is_duplicate`` for every row.

    A cluster is a connected component of near-duplicate documents. Its ``class_id`` is its smallest
    ``doc_id``; rows with any other id are duplicates. Case and punctuation are ignored. Texts
    without words match only identical texts, and null text is treated as empty. Repeated rows each
    count towards the size, null ids sort last, and other columns are ignored. ``tile_rows`` does
    not affect the result.
    """
    return _assign_clusters(docs, config, tile_rows).selectExpr(
        "doc_id",
        "first.doc_id AS class_id",
        "class_size",
        "NOT (doc_id <=> first.doc_id) AS is_duplicate",
    )


def drop_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row, with all its columns, per :func:`find_duplicate_clusters` cluster.

    The row with the smallest ``doc_id`` is kept. Only the representatives of multi-row clusters are
    shuffled, to deduplicate them in case that row is itself repeated.
    """
    clustered = _assign_clusters(docs, config, TILE_ROWS).filter("class_size > 1")
    representative_lookup = LookupTable(clustered.select("digest", "first").distinct())
    rows = representative_lookup.join(with_digest(docs), ["digest"], "left")
    representatives = (
        rows.filter("digest = first.digest AND row.doc_id <=> first.doc_id")
        .groupBy("digest")
        .agg(F.expr("min_by(row, xxhash64(string(row))) AS row"))
    )
    return (
        rows.filter("first IS NULL")
        .select("row")
        .union(representatives.select("row"))
        .select("row.*")
    )


def _assign_clusters(
    docs: DataFrame, config: SimilarityConfig, tile_rows: int
) -> DataFrame:
    """Return each row's ``doc_id``, ``digest``, representative (``first``) and ``class_size``."""
    components = LookupTable(_find_text_components(docs, config, tile_rows))
    rows = components.join(
        docs.select("doc_id", text_digest()), ["digest"], "left"
    ).selectExpr(
        "doc_id", "digest", "coalesce(binary('node ' || component), digest) AS class"
    )
    sort_key = (
        "named_struct('unnumbered', isnull(doc_id), 'doc_id', doc_id, 'digest', digest)"
    )
    rows = materialize(rows, "classes")
    clusters = rows.groupBy("class").agg(
        F.expr(f"min({sort_key}) AS first"), F.expr("count(*) AS size")
    )
    return (
        LookupTable(clusters.filter("size > 1"))
        .join(rows, ["class"], "left")
        .selectExpr(
            "doc_id",
            "digest",
            f"nvl(first, {sort_key}) AS first",
            "nvl(size, 1) AS class_size",
        )
    )


def _find_text_components(
    docs: DataFrame, config: SimilarityConfig, tile_rows: int
) -> DataFrame:
    """Return ``digest`` and ``component`` for each distinct text that has a near-duplicate."""
    nodes = sketch_texts(docs, config).dropDuplicates(["digest"])
    nodes = materialize(
        nodes.withColumn("node", F.monotonically_increasing_id()),
        "sketches",
        compression="zstd",
    )
    members = _build_sketch_buckets(nodes)
    texts = _fetch_node_texts(
        docs, nodes.join(members.select("node").distinct(), "node")
    )

    longer = "greatest(n_words, pivot_words)"
    shorter = "least(n_words, pivot_words)"
    length_filter = f"{longer} - {shorter} <= {config.edits_per_word}D * {longer}"
    pairs = (
        members.filter(length_filter)
        .selectExpr("node AS a", "pivot AS b")
        .filter("a != b")
    )
    pivot_alignments = _align_pairs(pairs.distinct(), texts, config, far=True)
    components = LookupTable(connected_components(pivot_alignments.filter("alike")))

    node_features = _compute_word_histograms(texts).join(
        nodes.select("node", "sketches"), "node"
    )
    tiles = _build_unresolved_tiles(
        members, pivot_alignments, components, node_features, tile_rows
    )
    new_edges = _align_pairs(
        _find_candidate_pairs(tiles, config), texts, config
    ).filter("alike")
    final_components = components.rows
    if not new_edges.isEmpty():
        final_components = connected_components(
            new_edges.union(pivot_alignments.filter("alike"))
        )
    return nodes.join(final_components, "node").select("digest", "component")


def _build_sketch_buckets(nodes: DataFrame) -> DataFrame:
    """Return one row per (sketch, text) with the bucket's pivot, skipping single-text buckets."""
    entries = nodes.selectExpr("node", "n_words", "explode(sketches) AS sketch")
    # Use the shortest text as the pivot: it has the least content beyond what the bucket shares.
    # The node hash breaks ties consistently across buckets.
    pivot = F.expr("min_by(node, n_words + xxhash64(node) / 2e19D) AS pivot")
    pivots = (
        entries.groupBy("sketch")
        .agg(pivot, F.expr("min(n_words) AS pivot_words"), F.expr("count(*) AS size"))
        .filter("size > 1")
        .select("sketch", "pivot", "pivot_words")
    )
    return materialize(LookupTable(pivots).join(entries, ["sketch"]), "members")


def _fetch_node_texts(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    node_lookup = LookupTable(nodes.select("digest", "node"))
    texts = node_lookup.join(docs.select(text_digest(), text_or_empty()), ["digest"])
    return materialize(
        texts.select("node", "text").dropDuplicates(["node"]),
        "texts",
        compression="zstd",
    )


def _compute_word_histograms(texts: DataFrame) -> DataFrame:
    """Return a ``histogram`` of hashed words for each ``node``, one saturating byte per bin."""

    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, 2**20):
            words = tokenize_normalized(batch["text"])
            bins = (words.hashes() % _HISTOGRAM_BINS).astype(np.int64)
            flat_indices, counts = np.unique(
                owners(words.offsets) * _HISTOGRAM_BINS + bins, return_counts=True
            )
            histograms = np.zeros((len(batch), _HISTOGRAM_BINS), np.uint8)
            histograms.flat[flat_indices] = np.minimum(counts, 255)
            yield pa.record_batch(
                {"node": batch["node"], "histogram": list(map(bytes, histograms))}
            )

    return texts.mapInArrow(build_histograms, "node long, histogram binary")


def _align_pairs(
    pairs: DataFrame, texts: DataFrame, config: SimilarityConfig, far: bool = False
) -> DataFrame:
    """Return ``a``, ``b``, their edit ``distance`` up to a limit, and the match flag ``alike``.

    With ``far``, the limit is twice the maximum distance of any near-duplicate of ``b``, so that
    distances to a pivot can also rule out pairs in its bucket by the triangle inequality.
    """
    edits_per_word = config.edits_per_word
    threshold = config.threshold

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            encoded = pa.concat_arrays(
                [batch["text"], batch["other"]]
            ).dictionary_encode()
            words = tokenize_normalized(encoded.dictionary)
            sequences = np.split(words.codes, words.offsets[1:-1])
            distances, is_match = [], []
            for i, j in encoded.indices.to_numpy().reshape(2, -1).T:
                a, b = sequences[i], sequences[j]
                max_edits = int(edits_per_word * max(len(a), len(b)))
                limit = (
                    int(2 * edits_per_word * len(b) / threshold) if far else max_edits
                )
                distances.append(edit_distance(a, b, limit))
                is_match.append(distances[-1] <= min(limit, max_edits))
            yield pa.record_batch(
                {
                    "a": batch["a"],
                    "b": batch["b"],
                    "distance": distances,
                    "alike": is_match,
                }
            )

    # Join the text of `a` first, so that AQE can detect a skewed pivot key by its size in bytes.
    with_texts = pairs.join(texts.toDF("a", "text"), "a").join(
        texts.toDF("b", "other"), "b"
    )
    aligned = with_texts.mapInArrow(
        align_batches, "a long, b long, distance long, alike boolean"
    )
    return materialize(aligned, "alignments")


def _build_unresolved_tiles(
    members: DataFrame,
    pivot_alignments: DataFrame,
    components: LookupTable,
    node_features: DataFrame,
    tile_rows: int,
) -> DataFrame:
    """Split buckets with unresolved pairs into tiles, each holding one or two blocks of ``texts``.

    Texts outside the pivot's cluster fill the first blocks, each of which is paired with every
    block. Blocks of the pivot's own cluster are never paired with each other.
    """

    def with_cluster(df: DataFrame, node_col: str, output_col: str) -> DataFrame:
        keyed = df.withColumnRenamed("node", "own").withColumn("node", F.col(node_col))
        joined = components.join(keyed, ["node"], "left")
        labelled = joined.withColumn(output_col, F.nvl("component", "node"))
        return labelled.drop("component", "node").withColumnRenamed("own", "node")

    rows = with_cluster(
        with_cluster(members.filter("node != pivot"), "own", "class"), "pivot", "home"
    )
    block_counts = (
        rows.groupBy("sketch")
        .agg(
            F.expr("count_if(class != home) AS strays"),
            F.count("*").alias("size"),
            F.expr("min(class) != max(class) AS mixed"),
        )
        .filter("mixed")
        .selectExpr(
            "sketch",
            f"ceil(strays / {tile_rows}) AS stray_blocks",
            f"if(size <= {tile_rows}, 0, ceil((size - strays) / {tile_rows})) AS home_blocks",
        )
    )
    block_expr = """if(class = home AND home_blocks > 0,
        stray_blocks + pmod(xxhash64(node), home_blocks), pmod(xxhash64(node), stray_blocks))"""
    text_struct = F.struct(
        "node", "class", "block", "n_words", "distance", "earlier", "histogram"
    )
    paired_block_expr = "explode(sequence(0, stray_blocks - 1 + if(block < stray_blocks, home_blocks, 0)))"
    return (
        LookupTable(block_counts)
        .join(rows, ["sketch"])
        .join(
            pivot_alignments.selectExpr("a AS node", "b AS pivot", "distance"),
            ["node", "pivot"],
            "left",
        )
        .join(node_features, "node")
        .withColumn(
            "earlier",
            F.expr("slice(sketches, 1, int(array_position(sketches, sketch)) - 1)"),
        )
        .withColumn("block", F.expr(block_expr))
        .withColumn("met", F.expr(paired_block_expr))
        .groupBy(
            "sketch",
            F.least("block", "met"),
            F.greatest("block", "met"),
            F.expr("block = met AS alone"),
        )
        .agg(F.collect_list(text_struct).alias("texts"))
        .select("alone", "texts")
    )


def _find_candidate_pairs(tiles: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return cross-cluster pairs that pass the length, pivot distance and histogram filters."""

    def filter_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for is_single_block, texts in zip(
                batch["alone"].to_pylist(), batch["texts"]
            ):
                if pairs := list(
                    _filter_tile_pairs(
                        texts.values, is_single_block, config.edits_per_word
                    )
                ):
                    yield pa.record_batch(
                        list(np.concatenate(pairs, axis=1)), ["a", "b"]
                    )

    return tiles.mapInArrow(filter_tiles, "a long, b long")


def _filter_tile_pairs(
    texts: pa.StructArray, is_single_block: bool, edits_per_word: float
) -> Iterator[np.ndarray]:
    *numeric_fields, prior_sketches, histograms = texts.flatten()
    node, cluster, block, size, distance = (
        field.to_numpy(zero_copy_only=False) for field in numeric_fields
    )
    # Transpose to one row per sketch or bin, so one-to-many comparisons scan contiguous memory.
    prior_sketches = prior_sketches.flatten().to_numpy().reshape(len(node), -1).T.copy()
    bins = (
        np.frombuffer(b"".join(histograms.to_pylist()), np.uint8)
        .reshape(len(node), -1)
        .T.copy()
    )
    totals = bins.sum(axis=0, dtype=np.int32)
    for i in range(len(node) - 1):
        rest = slice(i + 1, None)
        max_edits = edits_per_word * np.maximum(size[rest], size[i])
        is_candidate = (cluster[rest] != cluster[i]) & (
            is_single_block | (block[rest] != block[i])
        )
        is_candidate &= (
            np.fmax(abs(size[rest] - size[i]), abs(distance[rest] - distance[i]))
            <= max_edits
        )
        is_candidate &= (prior_sketches[:, rest] != prior_sketches[:, i, None]).all(
            axis=0
        )
        if is_candidate.any():
            nonzero = np.flatnonzero(bins[:, i])
            overlap = np.minimum(bins[nonzero, rest], bins[nonzero, i, None]).sum(
                axis=0, dtype=np.int32
            )
            is_candidate &= np.maximum(totals[rest], totals[i]) - overlap <= max_edits
            if len(candidates := node[rest][is_candidate]):
                yield np.stack([candidates, np.full_like(candidates, node[i])])
