"""Incrementally update stored tables as deliveries and releases arrive."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellgrid.functions.classes import dominant_class, mean_class
from wellgrid.operators import profile
from wellgrid.operators.revisions import RevisionRule
from wellgrid.runtime import run_concurrently
from wellgrid.scheme import LITHIUM_SCHEME
from wellgrid.sources.outputs import OutputFolder
from wellgrid.sources.snapshots import MergeOnReadTable, Snapshot
from wellgrid.storage import checkpoint

log = logging.getLogger(__name__)

PROFILE, QUARANTINE = "profile", "quarantine"


def merge_deliveries(output: OutputFolder, cells: DataFrame) -> DataFrame:
    """Merge each ``delivered_on`` batch of cells into the stored profile and return the profile.

    Deliveries are committed one at a time in date order, skipping any that are already merged.
    The profile holds additive counts, so cells from earlier deliveries are never reread.
    """
    snapshot = Snapshot.latest(output)
    count_cols = profile.summary_count_columns()
    input_days = (
        row.delivered_on for row in cells.select("delivered_on").distinct().collect()
    )
    pending_days = sorted(
        day for day in input_days if not snapshot.includes(day.isoformat())
    )
    new_cells = cells.filter(F.col("delivered_on").isin(pending_days))
    counts = profile.count_cells(new_cells, ["delivered_on", *profile.COUNTY_KEYS])
    deliveries = profile.merge_code_variants(counts, ["delivered_on"]).selectExpr(
        *profile.COUNTY_KEYS, *count_cols, "delivered_on AS last_delivery"
    )
    if pending_days:
        deliveries = checkpoint(deliveries)
    for day in pending_days:
        df = deliveries.filter(F.col("last_delivery") == day)
        if snapshot.has(PROFILE):
            df = df.unionByName(snapshot.read(PROFILE).select(*df.columns))
        latest_day = F.expr("max(last_delivery) AS last_delivery")
        merged = df.groupBy(*profile.COUNTY_KEYS).agg(
            *profile.sum_columns(count_cols), latest_day
        )
        snapshot.replace(PROFILE, _build_running_profile(merged))
        snapshot.commit([day.isoformat()])
        log.info("Merged the delivery of %s", day)
    return (
        snapshot.read(PROFILE)
        if snapshot.has(PROFILE)
        else _build_running_profile(deliveries)
    )


def _build_running_profile(counts: DataFrame) -> DataFrame:
    class_cols = LITHIUM_SCHEME.class_columns()
    return counts.select(
        *profile.COUNTY_KEYS,
        *profile.summary_count_columns(),
        dominant_class(class_cols).alias("dominant_category"),
        mean_class(class_cols, "total_grid_cells").alias("avg_category"),
        "last_delivery",
    )


def upsert(
    output: OutputFolder,
    incoming: DataFrame,
    rule: RevisionRule,
    delivery_id: str | None = None,
) -> MergeOnReadTable:
    """Upsert incoming rows into the stored table and return the table.

    Rows rejected by the rule are appended to the quarantine table in the same commit. Reapplying a
    delivery is a no-op. Deliveries are identified by ``delivery_id``, which defaults to a content
    hash of the rows.
    """
    snapshot = Snapshot.latest(output)
    target = MergeOnReadTable(snapshot, rule)
    delivery_id = delivery_id or _compute_content_hash(incoming)
    if snapshot.includes(delivery_id):
        return target
    run_concurrently(
        output.spark,
        lambda: target.apply(incoming),
        lambda: snapshot.append(QUARANTINE, rule.rejected(incoming)),
    )
    snapshot.commit([delivery_id])
    return target


def _compute_content_hash(df: DataFrame) -> str:
    """Return a fingerprint of the DataFrame's contents that is independent of row order."""
    values = (expr for name in df.columns for expr in (F.isnull(name), F.col(name)))
    count, hash_sum = df.agg(
        F.count("*"), F.sum(F.xxhash64(*values).cast("decimal(38, 0)"))
    ).first()
    return f"{count} rows that hash to {hash_sum}"


def backfill(
    output: OutputFolder, history: DataFrame, rule: RevisionRule, arrival_col: str
) -> DataFrame:
    """Backfill history in two upserts: all earlier batches together, then the latest batch.

    The rule makes the result order-independent, so earlier batches do not need separate commits.
    """
    arrival_time = F.col(arrival_col).cast("timestamp").cast("long")
    is_latest = arrival_time.eqNullSafe(history.select(F.max(arrival_time)).first()[0])
    upsert(output, history.filter(~is_latest), rule)
    return upsert(output, history.filter(is_latest), rule).read()
