"""Streaming job for mortality records and their revisions."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wellgrid.operators.lookup import LookupTable
from wellgrid.operators.outcomes import parse_death_rates, left_join_counties
from wellgrid.operators.regression import fit_lines
from wellgrid.operators.revisions import MORTALITY_REVISIONS
from wellgrid.sources.outputs import OutputFolder
from wellgrid.sources.snapshots import MergeOnReadTable, Snapshot
from wellgrid.streaming.runner import AVAILABLE_NOW, Trigger, start_snapshot_stream

MODELS_TABLE = "models"
# Any code that matches a profiled county is a valid observation here, even if zero or negative.
_REVISIONS = replace(MORTALITY_REVISIONS, accepts="county_code IS NOT NULL")


def start_regression_stream(
    mortality: DataFrame,
    counties: LookupTable,
    output: OutputFolder,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Upsert mortality records and maintain their linear regressions in the ``models`` table.

    A revision replaces an earlier row, so running sums would be incorrect. Instead, each batch
    refits the outcomes it contains from their current rows and leaves the other models unchanged.
    """

    def update_snapshot(snapshot: Snapshot, batch_df: DataFrame) -> None:
        mortality_table = MergeOnReadTable(snapshot, _REVISIONS)
        mortality_table.apply(batch_df)

        affected_outcomes = LookupTable(batch_df.select("outcome").distinct())
        records = mortality_table.read(
            lambda df: affected_outcomes.join(df, ["outcome"], "left_semi")
        )
        # A placeholder row ensures that each outcome gets a model, even if all its rows were rejected.
        records = records.unionByName(affected_outcomes.rows, allowMissingColumns=True)
        models = fit_lines(left_join_counties(parse_death_rates(records), counties))
        if snapshot.has(MODELS_TABLE):
            unchanged_models = affected_outcomes.join(
                snapshot.read(MODELS_TABLE), ["outcome"], "left_anti"
            )
            models = models.unionByName(unchanged_models)
        snapshot.replace(MODELS_TABLE, models)

    return start_snapshot_stream(mortality, output, update_snapshot, trigger)
