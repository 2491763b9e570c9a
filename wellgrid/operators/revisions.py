"""Deduplicate corrections and revisions to one current row per key, regardless of arrival order."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellgrid.operators.grouping import aggregate_in_buckets
from wellgrid.operators.lookup import LookupTable


@dataclass(frozen=True)
class RevisionRule:
    """Deduplication rule that keeps the valid row with the highest ``precedence`` for each key.

    Nulls rank lowest. ``keys`` and ``precedence`` together cover every column, so the result does
    not depend on arrival order. ``accepts`` is the SQL predicate that valid rows satisfy.
    """

    keys: tuple[str, ...]
    precedence: tuple[str, ...]
    accepts: str

    def rejected(self, df: DataFrame) -> DataFrame:
        return df.filter(f"({self.accepts}) IS NOT TRUE")

    def winners(self, df: DataFrame, together: Sequence[str] = ()) -> DataFrame:
        """Return the highest-precedence valid row per key, keeping task size bounded.

        ``together`` is an optional subset of the keys to bucket by; rows that share those values
        are produced by the same task.
        """
        max_precedence = F.max(F.struct(*self.precedence)).alias("_best")

        def deduplicate(candidates: DataFrame) -> DataFrame:
            return (
                candidates.groupBy(*self.keys)
                .agg(max_precedence)
                .select(*self.keys, "_best.*")
            )

        deduplicated = aggregate_in_buckets(
            df.filter(self.accepts), together or self.keys, deduplicate
        )
        return deduplicated.select(*df.columns)

    def upsert(self, current: DataFrame, incoming: DataFrame) -> DataFrame:
        """Merge incoming rows into the current rows, keeping the highest-precedence row per key.

        If the incoming keys are small enough to broadcast, only the current rows with matching
        keys are shuffled.
        """
        incoming_keys = LookupTable(incoming.filter(self.accepts).select(*self.keys))
        if not incoming_keys.is_small:
            return self.winners(current.unionByName(incoming))
        candidates = incoming_keys.join(current, self.keys, "left_semi").unionByName(
            incoming
        )
        return incoming_keys.join(current, self.keys, "left_anti").unionByName(
            self.winners(candidates)
        )


CELL_CORRECTIONS = RevisionRule(
    keys=("longitude", "latitude", "well_type"),
    precedence=(
        "mapped_at",
        "delivered_on",
        "lithium_category",
        "county_code",
        "county_name",
    ),
    accepts="longitude != double('nan') AND latitude != double('nan') AND well_type IS NOT NULL",
)
MORTALITY_REVISIONS = RevisionRule(
    keys=("outcome", "county_code"),
    precedence=("released_at", "deaths", "population", "crude_rate", "county"),
    accepts="county_code > 0 AND NOT isnan(county_code)",
)
