"""Task-local slab decomposition that converts the edges of boundary tiles into trapezoids.

Each tile is split into horizontal slabs at every y where an edge ends, exits the tile or intersects
another. Within a slab the edges keep their west-to-east order, and the gaps between them alternate
between inside and outside the zone. The computation is vectorized over all tiles in a batch.

Edges are the columns of an array with the rows x1, y1, x2 and y2. A cut is encoded as
``tile + 1j * y``, because NumPy sorts and searches complex numbers lexicographically. A slab is
identified by the index of its lower cut.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from wellgrid.operators.polygons import TILE_TOLERANCE

EDGE_FIELDS = ["x1", "y1", "x2", "y2"]

# Sentinel edge indices for gaps bounded by a side of the tile.
_WEST_SIDE, _EAST_SIDE = -1, -2


class Tiles(NamedTuple):
    """Each tile's southwest corner, and whether the area east of all its edges is in the zone."""

    south: np.ndarray
    west: np.ndarray
    is_inside: np.ndarray
    size: float


def decompose_into_trapezoids(
    tiles: Tiles, edges: np.ndarray, tile_ids: np.ndarray
) -> pa.Table:
    """Return each trapezoid's ``tile`` and geometry, given upward edges and their tile indices."""
    y_bounds = edges[[1, 3]].clip(
        tiles.south[tile_ids], tiles.south[tile_ids] + tiles.size
    )
    exit_cuts = _tile_exit_cuts(tiles, edges, tile_ids, y_bounds)
    tile_cuts = np.arange(len(tiles.south)) + 1j * np.array(
        [tiles.south, tiles.south + tiles.size]
    )
    spans = tile_ids + 1j * y_bounds
    cuts, slab_ids, edge_ids, x = _build_sorted_slabs(
        edges, spans, np.hstack([*tile_cuts, *spans, exit_cuts])
    )
    slab_ids, left, right = _find_interior_gaps(tiles, cuts, slab_ids, edge_ids, x)
    floor_edges = _slab_floor_edges(edges, np.searchsorted(cuts, spans), cuts)

    # Merge gaps in consecutive slabs if their bounds match and no floor edge or exit splits them.
    is_mergeable = np.asarray(floor_edges.is_null()) & ~np.isin(cuts, exit_cuts)
    deltas = np.diff([slab_ids, left, right], prepend=-9)
    is_run_start = ~((deltas.T == (1, 0, 0)).all(axis=1) & is_mergeable[slab_ids])
    first_slab = slab_ids[is_run_start]
    last_slab = slab_ids[np.roll(is_run_start, -1)]
    edge_structs = pa.StructArray.from_arrays(edges, EDGE_FIELDS)
    return pa.table(
        {
            "tile": cuts.real[first_slab].astype(int),
            "_low": cuts.imag[first_slab],
            "_high": cuts.imag[last_slab + 1],
            "_left": edge_structs.take(np.ma.masked_less(left[is_run_start], 0)),
            "_right": edge_structs.take(np.ma.masked_less(right[is_run_start], 0)),
            "_floor": floor_edges.take(first_slab),
        }
    )


def _x_at(edges: np.ndarray, y: np.ndarray) -> np.ndarray:
    x1, y1, x2, y2 = edges
    return x1 + (x2 - x1) * ((y - y1) / (y2 - y1))


def _tile_exit_cuts(
    tiles: Tiles, edges: np.ndarray, tile_ids: np.ndarray, y_bounds: np.ndarray
) -> np.ndarray:
    """Return the cuts where edges cross the west or east side of their tile."""
    exit_cuts, swapped_xy = [], edges[[1, 0, 3, 2]]
    for side_x in (tiles.west[tile_ids], tiles.west[tile_ids] + tiles.size):
        crosses = (edges[0] < side_x) != (edges[2] < side_x)
        exit_y = _x_at(swapped_xy[:, crosses], side_x[crosses]).clip(
            *y_bounds[:, crosses]
        )
        exit_cuts.append(tile_ids[crosses] + 1j * exit_y)
    return np.hstack(exit_cuts)


def _build_sorted_slabs(
    edges: np.ndarray, spans: np.ndarray, cuts: np.ndarray
) -> tuple:
    """Add cuts until no edges intersect within a slab.

    Returns the sorted cuts and, for each (slab, edge) pair in west-to-east order: the slab index,
    the edge index, and the edge's x at the bottom and top of the slab.
    """
    tolerance = 16 * np.spacing(np.abs(edges).max())
    while True:
        cuts = np.unique(cuts)
        first_cut, last_cut = np.searchsorted(cuts, spans)
        edge_ids = np.repeat(np.arange(len(first_cut)), last_cut - first_cut)
        slab_ids = (
            np.arange(len(edge_ids))
            + (last_cut - np.cumsum(last_cut - first_cut))[edge_ids]
        )
        x = _x_at(edges[:, edge_ids], cuts.imag[np.array([slab_ids, slab_ids + 1])])
        order = np.lexsort((x.sum(axis=0), slab_ids))
        slab_ids = slab_ids[order]
        edge_ids = edge_ids[order]
        x = x[:, order]

        # Adjacent edges that swap order between bottom and top intersect within the slab.
        dx = np.diff(x)
        is_swapped = (np.diff(slab_ids) == 0) & (dx.min(axis=0) < -tolerance)
        (dx_low, dx_high), low, high = (
            dx[:, is_swapped],
            cuts[slab_ids[1:][is_swapped]],
            cuts[slab_ids[1:][is_swapped] + 1],
        )
        intersections = low + (high - low) * (dx_low / (dx_low - dx_high))
        is_new = (intersections != low) & (intersections != high)
        if not is_new.any():
            return cuts, slab_ids, edge_ids, x
        cuts = np.append(cuts, intersections[is_new])


def _find_interior_gaps(
    tiles: Tiles,
    cuts: np.ndarray,
    slab_ids: np.ndarray,
    edge_ids: np.ndarray,
    x: np.ndarray,
) -> np.ndarray:
    """Return (slab, left bound, right bound) for each interior gap, sorted by bounds and slab."""
    cut_tile_ids = cuts.real.astype(int)
    # Treat an edge that lies west or east of the tile as that side of the tile.
    offset = (x - tiles.west[cut_tile_ids[slab_ids]]) / tiles.size
    outside_masks = [
        offset.max(axis=0) < -TILE_TOLERANCE,
        offset.min(axis=0) > 1 + TILE_TOLERANCE,
    ]
    bounds = np.array(
        [slab_ids, np.select(outside_masks, [_WEST_SIDE, _EAST_SIDE], edge_ids)]
    )

    open_east = np.flatnonzero(
        tiles.is_inside[cut_tile_ids[:-1]] & (np.diff(cut_tile_ids) == 0)
    )
    bounds = np.hstack([bounds, [open_east, np.full_like(open_east, _EAST_SIDE)]])
    open_west = np.flatnonzero(np.bincount(bounds[0]) % 2)
    bounds = np.hstack([[open_west, np.full_like(open_west, _WEST_SIDE)], bounds])

    slab_ids, bound_ids = bounds[:, np.argsort(bounds[0], kind="stable")]
    gaps = np.array([slab_ids[::2], bound_ids[::2], bound_ids[1::2]])
    gaps = gaps[:, gaps[1] != gaps[2]]
    return gaps[:, np.lexsort(gaps)]


def _slab_floor_edges(
    edges: np.ndarray, endpoint_cuts: np.ndarray, cuts: np.ndarray
) -> pa.ListArray:
    """Return the horizontal edges and dangling upper endpoints at each slab's bottom, or null."""
    x1, y1, x2, y2 = edges
    lower_cut, upper_cut = endpoint_cuts
    is_horizontal = y1 == y2
    has_successor = np.isin(
        upper_cut + 1j * x2, (lower_cut + 1j * x1)[y1 == cuts.imag[lower_cut]]
    )
    floor_edge_ids = np.flatnonzero(is_horizontal | ~has_successor)
    floor_edge_ids = floor_edge_ids[np.argsort(upper_cut[floor_edge_ids])]
    x_intervals = np.sort([x2, np.where(is_horizontal, x1, x2)], axis=0)[
        :, floor_edge_ids
    ]
    offsets = np.searchsorted(
        upper_cut[floor_edge_ids], np.arange(len(cuts) + 1)
    ).astype(np.int32)
    segments = pa.StructArray.from_arrays(x_intervals, ["west", "east"])
    return pa.ListArray.from_arrays(
        offsets, segments, mask=pa.array(np.diff(offsets) == 0)
    )
