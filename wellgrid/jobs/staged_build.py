"""Build the county profile in persisted stages so that an interrupted build can resume."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from wellgrid import storage
from wellgrid.operators import profile
from wellgrid.operators.assignment import assign_counties
from wellgrid.operators.cells import locate_cells, join_raster_metadata
from wellgrid.operators.containment import ZoneIndex
from wellgrid.sources.outputs import OutputFolder

log = logging.getLogger(__name__)

STAGES = ("cells", "assigned", "profile")


class StagedProfileBuild:
    """A resumable build tied to one output folder. Use a new folder for different inputs.

    A stage is finished only once its completion marker exists. The marker is written after the data.
    """

    def __init__(
        self,
        output: OutputFolder,
        rasters: DataFrame,
        pixels: DataFrame,
        counties: DataFrame,
    ):
        self.output = output
        self._rasters = rasters
        self._pixels = pixels
        self._counties = counties

    def run(self) -> DataFrame:
        """Run any unfinished stages and return the profile."""
        for stage in STAGES:
            self.run_stage(stage)
        return self.read(STAGES[-1])

    def run_stage(self, stage: str) -> None:
        if self.is_finished(stage):
            log.info("The stage %s is already finished", stage)
            return
        builders = {
            "cells": self._locate,
            "assigned": self._assign,
            "profile": self._aggregate,
        }
        self.output.write_parquet(stage, builders[stage]())
        storage.write_marker(self.output.spark, self._marker(stage))

    def is_finished(self, stage: str) -> bool:
        return storage.exists(self.output.spark, self._marker(stage))

    def read(self, stage: str) -> DataFrame:
        if not self.is_finished(stage):
            raise FileNotFoundError(
                f"The stage {stage} has not finished in {self.output.path}"
            )
        return self.output.read_parquet(stage)

    def _marker(self, stage: str) -> str:
        return self.output.path_of(stage, "_FINISHED")

    def _locate(self) -> DataFrame:
        return locate_cells(join_raster_metadata(self._pixels, self._rasters))

    def _assign(self) -> DataFrame:
        return assign_counties(self.read("cells"), ZoneIndex(self._counties))

    def _aggregate(self) -> DataFrame:
        return profile.county_profile(self.read("assigned"))
