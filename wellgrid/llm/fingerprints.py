"""Document fingerprints using consistent weighted sampling (Ioffe, 2010) in native Spark SQL.

Two signatures match at a given sample with probability ``sum(min(a, b)) / sum(max(a, b))`` over
their term weights, which is the generalised Jaccard similarity.

For each sample, a term draws r and c from Gamma(2, 1) and b from Uniform(0, 1). The draws are
hash-based, so they are identical in every document. The term's weight w is quantised to
``t = floor(ln(w) / r + b)``, and the sample is the pair (term, t) that minimises
``ln(c) - r * (t - b + 1)``. That value depends only on the pair, so the minimum identifies it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellgrid.llm.corpus import text_or_empty
from wellgrid.runtime import prevent_pushdown

DEFAULT_NUM_SAMPLES = 64
# With four hex digits, different samples collide with probability 1 in 65,536.
_HEX_DIGITS_PER_SAMPLE = 4
# A document's minimum draw times its total weight is exponential with mean 1. It exceeds this limit
# in only 2 of 10**9 samples, which get a fixed value, so draws known to exceed it are pruned early.
_DRAW_LIMIT = 20


def compute_term_weights(docs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``keys``, ``term``, ``weight`` (term count) and ``total`` per distinct word of a text.

    Words are lowercased alphanumeric sequences, and a term is a word's hash. A text with no words
    is hashed as a single term. Words are counted within each row to avoid a shuffle.
    """
    text = text_or_empty()
    words = F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}\p{M}]+"), 0)
    sorted_hashes_sql = "sort_array(if(size(words) = 0, array(whole), transform(words, word -> xxhash64(word))))"
    run_ends_sql = (
        "filter(sequence(1, size(hashes)), i -> NOT (hashes[i - 1] <=> get(hashes, i)))"
    )
    term_weights_sql = """transform(ends, (last, i) -> named_struct(
        'term', hashes[last - 1], 'weight', double(last - coalesce(get(ends, i - 1), 0))))"""
    return (
        docs.select(
            *keys,
            F.xxhash64(text).alias("whole"),
            prevent_pushdown(words).alias("words"),
        )
        .select(*keys, prevent_pushdown(F.expr(sorted_hashes_sql)).alias("hashes"))
        .select(*keys, "hashes", prevent_pushdown(F.expr(run_ends_sql)).alias("ends"))
        .selectExpr(
            *keys, "double(size(hashes)) AS total", f"inline({term_weights_sql})"
        )
    )


def compute_weighted_signatures(
    terms: DataFrame, keys: Sequence[str], samples: int = DEFAULT_NUM_SAMPLES
) -> DataFrame:
    """Return ``keys`` and a ``fingerprint`` (four hex digits per sample) per weighted term set.

    ``terms`` has one row per set and ``term``, with a positive ``weight`` and the set's ``total``
    weight. No shuffle is needed if it is already partitioned by one of the keys.
    """
    if samples < 1:
        raise ValueError("samples must be at least 1")

    def build_uniform_sql(hash_sql: str, shift: int) -> str:
        return f"((shiftrightunsigned({hash_sql}, {shift}) & 4294967295) + 0.5D) * {2.0**-32}D"

    # The product of two uniform variates is exp(-g), where g follows Gamma(2, 1).
    draws = (
        terms.selectExpr(
            *keys,
            "xxhash64(term) AS term",
            "ln(weight) AS log_weight",
            f"{_DRAW_LIMIT} * weight / total AS reach",
            f"ln({_DRAW_LIMIT} / total) AS log_limit",
        )
        .selectExpr("*", f"explode(sequence(0, {samples - 1})) AS sample")
        .selectExpr(
            "*",
            "xxhash64(term ^ 3 * sample) AS r_bits",
            "xxhash64(term ^ (3 * sample + 1)) AS c_bits",
        )
        .withColumn(
            "exp_r",
            F.expr(
                f"{build_uniform_sql('r_bits', 0)} * {build_uniform_sql('r_bits', 32)}"
            ),
        )
        .withColumn(
            "exp_c",
            F.expr(
                f"{build_uniform_sql('c_bits', 0)} * {build_uniform_sql('c_bits', 32)}"
            ),
        )
    )
    # Prune most draws using lower bounds that need no logarithms. A draw is at least
    # c * exp(-r) / weight. For weight 1 it equals c * exp(-r) ** (1 - b), a geometric mean, which
    # is bounded below by the harmonic mean.
    harmonic_factor_sql = "(1 - b * (1 - sqrt(exp_r)))"
    candidate_draws = (
        draws.filter("(1 - exp_c) * exp_r < reach")
        .withColumn(
            "b", F.expr(build_uniform_sql("xxhash64(term ^ (3 * sample + 2))", 0))
        )
        .filter(
            f"""(8 / (1 + sqrt(exp_c)) - 4) * exp_r
                   < reach * if(log_weight = 0, {harmonic_factor_sql} * {harmonic_factor_sql}, 1)"""
        )
        .withColumn("r", F.expr("-ln(exp_r)"))
    )
    log_draw = F.expr("ln(-ln(exp_c)) - r * (floor(log_weight / r + b) - b + 1)")
    min_draws = (
        candidate_draws.withColumn("log_draw", prevent_pushdown(log_draw))
        .filter("log_draw < log_limit")
        .groupBy(*keys, "sample")
        .agg(F.expr("min(log_draw) AS least"))
    )
    sample_hash_sql = f"xxhash64(least) & {16**_HEX_DIGITS_PER_SAMPLE - 1}"
    sample_hex_sql = f"lpad(hex(coalesce(try_element_at(found, i), 0)), {_HEX_DIGITS_PER_SAMPLE}, '0')"
    signature_sql = f"transform(sequence(0, {samples - 1}), i -> {sample_hex_sql})"
    return (
        min_draws.groupBy(*keys)
        .agg(
            F.expr(
                f"map_from_entries(collect_list(struct(sample, {sample_hash_sql}))) AS found"
            )
        )
        .select(*keys, prevent_pushdown(F.col("found")).alias("found"))
        .selectExpr(*keys, f"lower(array_join({signature_sql}, '')) AS fingerprint")
    )


def fingerprint_texts(
    docs: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    samples: int = DEFAULT_NUM_SAMPLES,
) -> DataFrame:
    """Return ``keys`` and a ``fingerprint`` computed from the word counts of the full ``text``.

    The result has one row per distinct combination of keys and text: duplicate rows are collapsed,
    while different texts with equal or null keys each get a row. Null text is treated as empty, and
    equal texts have equal fingerprints. Other columns are ignored, and empty input returns no rows.
    """
    key_aliases = [f"key_{i}" for i in range(len(keys))]
    keyed_docs = docs.select(
        *(F.col(key).alias(name) for key, name in zip(keys, key_aliases)),
        F.xxhash64(text_or_empty()).alias("variant"),
        text_or_empty(),
    )
    signatures = compute_weighted_signatures(
        compute_term_weights(keyed_docs, [*key_aliases, "variant"]),
        [*key_aliases, "variant"],
        samples,
    )
    return signatures.drop("variant").toDF(*keys, "fingerprint")


def fingerprint_similarity(a: Column, b: Column) -> Column:
    """Return the fraction of matching samples in two equal-length fingerprints.

    The result is null if either fingerprint is null.
    """
    samples = (
        F.regexp_extract_all(fingerprint, F.lit("." * _HEX_DIGITS_PER_SAMPLE), 0)
        for fingerprint in (a, b)
    )
    num_matches = F.array_size(
        F.array_remove(F.zip_with(*samples, lambda x, y: x == y), False)
    )
    return F.try_divide(num_matches * _HEX_DIGITS_PER_SAMPLE, F.length(a))
