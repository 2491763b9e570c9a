"""Queries on measured well samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wellgrid.jobs.class_model import train_and_predict
from wellgrid.operators import samples
from wellgrid.operators.containment import ZoneIndex
from wellgrid.plans.inputs import load_county_shapes
from wellgrid.sources.outputs import OutputFolder
from wellgrid.sources.tables import load


def classify_concentrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin each measured concentration into one of the four classes."""
    classified_df = samples.classify_samples(load(spark, data_dir, "well_samples"))
    return classified_df.selectExpr(
        "sample_id", "measured_category AS lithium_category"
    )


def measured_county_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each county from its measured samples, as a counterpart to the predicted profile."""
    county_index = ZoneIndex(load_county_shapes(spark, data_dir))
    return samples.build_measured_profile(
        load(spark, data_dir, "well_samples"), county_index
    )


def sample_map_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a confusion matrix of mapped versus measured classes for each well type."""
    input_dfs = (
        load(spark, data_dir, name) for name in ("well_samples", "rasters", "pixels")
    )
    return samples.build_confusion_matrix(*input_dfs)


def well_class_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on well location and attributes; score later and unmeasured samples."""
    output = OutputFolder.scratch(spark, "class-model")
    return train_and_predict(output, load(spark, data_dir, "well_samples"))
