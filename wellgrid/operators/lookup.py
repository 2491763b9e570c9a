"""Lookup joins that broadcast small tables and fall back to a salted sort-merge join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from wellgrid.runtime import get_broadcast_threshold, get_rows_per_task, get_task_count
from wellgrid.storage import checkpoint, checkpoint_with_metrics

# Caps the broadcast list of hot keys. Any key past the cap has under 1/10,000 of the rows and is
# joined unsalted.
_MAX_HOT_KEYS = 10_000
# Key counts are not known in advance for a stream, so every key gets this many salt buckets.
_STREAM_SALT_BUCKETS = 16
_ROW_OVERHEAD_BYTES = 32


def _size_terms(value: str, data_type: DataType) -> list[int | str]:
    """Return constants and SQL expressions that sum to an upper bound on a value's byte size."""
    if isinstance(data_type, (StringType, BinaryType)):
        return [16, f"coalesce(octet_length({value}), 0)"]
    if isinstance(data_type, StructType):
        field_terms = (
            _size_terms(f"{value}.`{f.name}`", f.dataType) for f in data_type.fields
        )
        return [8, f"if({value} IS NULL, 0, {_sum_size_terms([8], *field_terms)})"]
    if isinstance(data_type, ArrayType):
        item_size = _sum_size_terms(_size_terms("item", data_type.elementType))
        return [
            8,
            f"coalesce(aggregate({value}, 16L, (sum, item) -> sum + {item_size}), 0)",
        ]
    return [8]


def _sum_size_terms(*term_lists: list[int | str]) -> str:
    terms = [term for term_list in term_lists for term in term_list]
    fixed_bytes = sum(term for term in terms if isinstance(term, int))
    return " + ".join(
        [f"{fixed_bytes}L", *(term for term in terms if isinstance(term, str))]
    )


class LookupTable:
    """A table that is checkpointed and sized once, then reused in joins with larger tables.

    If it fits within ``spark.wellgrid.broadcastBytes``, it is broadcast to avoid shuffling the
    larger table. Otherwise both sides are shuffled, and hot keys are salted across several tasks.
    """

    def __init__(self, rows: DataFrame):
        column_terms = (
            _size_terms(f"`{f.name}`", f.dataType) for f in rows.schema.fields
        )
        size_expr = (
            f"coalesce(sum({_sum_size_terms([_ROW_OVERHEAD_BYTES], *column_terms)}), 0)"
        )
        self.rows, metrics = checkpoint_with_metrics(
            rows, row_count="count(*)", size=size_expr
        )
        self.row_count: int = metrics["row_count"]
        self.is_small: bool = metrics["size"] <= get_broadcast_threshold(
            rows.sparkSession
        )

    def join(
        self,
        facts: DataFrame,
        join_keys: Sequence[str],
        how: str = "inner",
        where: Column | None = None,
    ) -> DataFrame:
        """Join ``facts`` to this table on ``join_keys`` and the optional ``where`` condition.

        ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        """
        lookup = self.rows
        if not self.is_small:
            facts, lookup = _salt(facts, lookup, list(join_keys))
            join_keys = [*join_keys, "_salt"]

        key_aliases = {key: f"_lookup_{key}" for key in join_keys}
        lookup = lookup.withColumnsRenamed(key_aliases)
        condition = F.expr(
            " AND ".join(f"`{key}` = `{alias}`" for key, alias in key_aliases.items())
        )
        if where is not None:
            condition &= where
        joined = facts.join(
            lookup.hint("broadcast" if self.is_small else "merge"), condition, how
        )
        return joined.drop("_salt", *key_aliases.values())


def _salt(
    facts: DataFrame, lookup: DataFrame, join_keys: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Assign each fact row a salt, and replicate each lookup row for every salt of its key.

    The salt is derived from the input partition ID. This distributes even identical rows and,
    unlike a random salt, is deterministic across task retries.
    """
    spark = facts.sparkSession
    facts = facts.withColumn("_salt", F.spark_partition_id())
    if facts.isStreaming:
        facts, lookup = (
            side.withColumn("_ways", F.lit(_STREAM_SALT_BUCKETS))
            for side in (facts, lookup)
        )
    else:
        salt_buckets = f"int(least(ceil(count(*) / {get_rows_per_task(spark)}), {get_task_count(spark)}))"
        skewed_keys = (
            facts.groupBy(*join_keys)
            .agg(F.expr(f"{salt_buckets} AS _ways"))
            .filter("_ways > 1")
        )
        hot_keys = skewed_keys.orderBy(F.desc("_ways")).limit(_MAX_HOT_KEYS)
        hot_keys = checkpoint(
            hot_keys.select(F.struct(*join_keys).alias("_hot_key"), "_ways")
        )
        is_hot_key = F.struct(*join_keys) == F.col("_hot_key")
        facts, lookup = (
            side.join(F.broadcast(hot_keys), is_hot_key, "left")
            for side in (facts, lookup)
        )

    facts = facts.withColumn("_salt", F.expr("pmod(_salt, coalesce(_ways, 1))"))
    lookup = lookup.withColumn(
        "_salt", F.expr("explode(sequence(0, coalesce(_ways, 1) - 1))")
    )
    return facts.drop("_hot_key", "_ways"), lookup.drop("_hot_key", "_ways")
