"""Find contiguous same-class patches within each raster.

Connected components are first labelled within square blocks, so a task holds only one raster block
at a time. Only components that touch across a block boundary enter the distributed graph step.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellgrid.operators.components import connected_components, min_component_labels
from wellgrid.operators.lookup import LookupTable
from wellgrid.runtime import repartition_for_fanout
from wellgrid.storage import checkpoint

# A pixel's position (``place``) is packed into one integer that sorts in row-major order.
_ROW_STRIDE = 2**32
_COMPONENT_SCHEMA = (
    "raster_id bigint, lithium_category int, first_place bigint, pixel_count bigint, "
    "seams array<bigint>"
)


def find_class_patches(pixels: DataFrame, block_size: int = 512) -> DataFrame:
    """Return the raster, first pixel, class and size of each patch, using 4-connectivity.

    ``pixels`` must have ``raster_id``, ``pixel_row``, ``pixel_col`` and ``lithium_category``.
    """
    block_keys = ["raster_id", "block"]
    indexed = pixels.selectExpr(
        "raster_id",
        f"(pixel_row DIV {block_size}) * {_ROW_STRIDE} + pixel_col DIV {block_size} AS block",
        f"pixel_row * {_ROW_STRIDE} + pixel_col AS place",
        "lithium_category",
    )
    blocks = repartition_for_fanout(indexed, *block_keys).groupBy(*block_keys)
    components = checkpoint(
        blocks.applyInArrow(
            lambda table: _label_block_components(table, block_size), _COMPONENT_SCHEMA
        )
    )

    boundary_components = components.filter("size(seams) > 0").selectExpr(
        "*", "concat(raster_id, ':', first_place) AS node"
    )
    edges = (
        boundary_components.withColumn("seam", F.explode("seams"))
        .groupBy("raster_id", "lithium_category", "seam")
        .agg(F.expr("min(node) AS a"), F.expr("max(node) AS b"))
    )
    merged = (
        LookupTable(connected_components(edges))
        .join(boundary_components, ["node"], "left")
        .groupBy("raster_id", "lithium_category", F.coalesce("component", "node"))
        .agg(
            F.expr("min(first_place) AS first_place"),
            F.expr("sum(pixel_count) AS pixel_count"),
        )
    )
    patches = components.filter("size(seams) = 0").unionByName(
        merged, allowMissingColumns=True
    )
    return patches.selectExpr(
        "raster_id",
        f"int(first_place DIV {_ROW_STRIDE}) AS first_row",
        f"int(first_place & {_ROW_STRIDE - 1}) AS first_col",
        "lithium_category",
        "pixel_count",
    )


def _label_block_components(block: pa.Table, block_size: int) -> pa.Table:
    """Return a block's connected components and their seams (pixel sides on the block boundary)."""
    positions = block["place"].to_numpy()
    order = np.argsort(positions)
    positions = positions[order]
    classes = block["lithium_category"].to_numpy()[order]

    sources, targets = [], []
    for stride in (1, _ROW_STRIDE):
        neighbours = np.minimum(
            np.searchsorted(positions, positions + stride), len(positions) - 1
        )
        is_connected = (positions[neighbours] == positions + stride) & (
            classes[neighbours] == classes
        )
        sources.append(np.flatnonzero(is_connected))
        targets.append(neighbours[is_connected])
    labels = min_component_labels(
        len(positions), np.concatenate(sources), np.concatenate(targets)
    )
    roots, sizes = np.unique(labels, return_counts=True)

    # A seam's ID is the position of the pixel to its east (positive) or south (negative).
    seam_labels, seams = [], []
    for stride, coords, sign in (
        (1, positions % _ROW_STRIDE, 1),
        (_ROW_STRIDE, positions // _ROW_STRIDE, -1),
    ):
        for shift in (0, 1):
            on_boundary = ((coords + shift) % block_size == 0) & (coords + shift > 0)
            seam_labels.append(labels[on_boundary])
            seams.append(sign * (positions[on_boundary] + shift * stride))
    seam_labels = np.concatenate(seam_labels)
    seams = np.concatenate(seams)
    seam_order = np.argsort(seam_labels)
    offsets = np.append(np.searchsorted(seam_labels[seam_order], roots), len(seams))

    return pa.table(
        {
            "raster_id": block["raster_id"].slice(0, len(roots)),
            "lithium_category": classes[roots],
            "first_place": positions[roots],
            "pixel_count": sizes,
            "seams": pa.ListArray.from_arrays(
                offsets.astype(np.int32), seams[seam_order]
            ),
        }
    )
