"""Classify measured well samples, aggregate them by county and compare them with the maps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellgrid.functions.classes import classify, count_classes, dominant_class
from wellgrid.functions.numbers import is_finite
from wellgrid.operators.containment import ZoneIndex
from wellgrid.operators.distributions import exact_quantiles, value_counts
from wellgrid.operators.raster_probe import with_mapped_class
from wellgrid.scheme import LITHIUM_SCHEME, ClassificationScheme
from wellgrid.storage import checkpoint


def classify_samples(
    samples: DataFrame, *columns: str, scheme: ClassificationScheme = LITHIUM_SCHEME
) -> DataFrame:
    """Return distinct samples with the given columns, concentration and ``measured_category``."""
    distinct_samples = samples.select("sample_id", "lithium_ug_l", *columns).distinct()
    return distinct_samples.withColumn(
        "measured_category", classify("lithium_ug_l", scheme)
    )


def build_measured_profile(
    samples: DataFrame,
    counties: ZoneIndex,
    scheme: ClassificationScheme = LITHIUM_SCHEME,
) -> DataFrame:
    """Return sample, well and class counts, dominant class and exact median per ``geoid``."""
    valid_samples = samples.filter(is_finite("lithium_ug_l"))
    classified = classify_samples(
        valid_samples, "well_id", "longitude", "latitude", scheme=scheme
    )
    located = counties.locate(classified, "inner")
    located = checkpoint(
        located.select("geoid", "well_id", "lithium_ug_l", "measured_category")
    )

    class_columns = scheme.class_columns(stem="samples")
    counts = located.groupBy("geoid").agg(
        F.expr("count(*) AS sample_count"),
        F.expr("count(DISTINCT well_id) AS well_count"),
        *count_classes(class_columns, "measured_category"),
    )
    concentrations = value_counts(located, ["geoid"], "lithium_ug_l")
    medians = exact_quantiles(concentrations, ["geoid"], {"median_ug_l": 0.5}).drop("n")
    return counts.withColumn("dominant_category", dominant_class(class_columns)).join(
        medians, "geoid"
    )


def build_confusion_matrix(
    samples: DataFrame, rasters: DataFrame, pixels: DataFrame
) -> DataFrame:
    """Count (sample, containing pixel) pairs by well type, measured class and mapped class."""
    location_keys = ["well_type", "longitude", "latitude"]
    classified = classify_samples(
        samples.filter(is_finite("longitude", "latitude")), *location_keys
    )
    # Pre-aggregate to avoid repeating the pixel lookup for frequently sampled wells.
    wells = classified.filter("measured_category IS NOT NULL").groupBy(
        *location_keys, "measured_category"
    )
    pairs = with_mapped_class(checkpoint(wells.count()), rasters, pixels)
    return pairs.groupBy("well_type", "measured_category", "mapped_category").agg(
        F.expr("sum(count) AS pair_count")
    )
