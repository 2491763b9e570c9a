"""Bootstrap confidence intervals for weighted linear regression slopes.

Uses the Poisson bootstrap (Hanley and MacGibbon, 2006): each observation gets an independent
Poisson count in each resample. Tasks resample their own partitions and emit only partial sums, so
no group has to fit in one task. Random draws are seeded by a hash of the observation, making the
intervals independent of row order, partitioning and task retries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellgrid.operators.lookup import LookupTable
from wellgrid.operators.regression import STUDY_SPEC, RegressionSpec, fit_lines
from wellgrid.runtime import repartition_for_fanout

# Sums computed per resample. The unweighted sums give an exact test for zero variance in x.
_SUM_COLUMNS = ("w", "wx", "wy", "wxx", "wxy", "k", "kx", "kxx")
_CASES_PER_SHARD = 20_000
_CASES_PER_MATMUL = 64


def slope_intervals(
    cases: DataFrame,
    spec: RegressionSpec = STUDY_SPEC,
    resamples: int = 1000,
    confidence: float = 0.95,
    fewest_cases: int = 30,
    seed: int = 0,
) -> DataFrame:
    """Return ``n``, ``slope``, ``ci_low`` and ``ci_high`` for each group with non-constant x."""
    group_cols = list(spec.by)
    case_cols = [*group_cols, spec.x, spec.y, spec.w]
    models = LookupTable(
        fit_lines(cases, spec).where(f"n >= {fewest_cases} AND slope IS NOT NULL")
    )
    shifted_df = models.join(cases, group_cols).selectExpr(
        *group_cols,
        f"{spec.x} - x_min AS _x",
        f"{spec.y} - y_min AS _y",
        f"double({spec.w}) AS _w",
        f"xxhash64({seed}, {', '.join(case_cols)}) AS _draw",
        f"pmod(_draw, ceil(n / {_CASES_PER_SHARD})) AS _shard",
    )
    case_counts = repartition_for_fanout(
        shifted_df.groupBy(*shifted_df.columns).count(), *group_cols, "_shard"
    )
    schema = ", ".join(
        [
            cases.select(*group_cols).schema.toDDL(),
            *(f"{name} array<double>" for name in _SUM_COLUMNS),
        ]
    )
    partial_sums = case_counts.sortWithinPartitions(*group_cols).mapInArrow(
        lambda batches: _compute_resample_sums(batches, group_cols, resamples), schema
    )

    sums = (
        partial_sums.selectExpr(
            "*", f"explode(sequence(0, {resamples - 1})) AS resample"
        )
        .groupBy(*group_cols, "resample")
        .agg(*(F.expr(f"sum({name}[resample]) AS {name}") for name in _SUM_COLUMNS))
    )
    slope = (
        "if(k * kxx > kx * kx, try_divide(w * wxy - wx * wy, w * wxx - wx * wx), NULL)"
    )
    tail_prob = (1 - confidence) / 2
    # Each group has only ``resamples`` slopes, so one task can compute exact percentiles.
    ci_bounds = sums.groupBy(*group_cols).agg(
        F.percentile(F.expr(slope), [tail_prob, 1 - tail_prob]).alias("limits")
    )
    return models.rows.join(ci_bounds, group_cols).selectExpr(
        *group_cols, "n", "slope", "limits[0] AS ci_low", "limits[1] AS ci_high"
    )


def _uniform_draws(seeds: np.ndarray, count: int) -> np.ndarray:
    """Generate ``count`` uniform 16-bit integers per seed using SplitMix64."""
    steps = np.arange(1, -(-count // 4) + 1, dtype=np.uint64) * np.uint64(
        0x9E3779B97F4A7C15
    )
    state = seeds.view(np.uint64)[:, None] + steps
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        state ^= state >> np.uint64(shift)
        state *= np.uint64(multiplier)
    state ^= state >> np.uint64(31)
    return state.view("<u2")[:, :count]


def _poisson_quantile_table(mean: int) -> np.ndarray:
    """Build an inverse CDF lookup table mapping each 16-bit draw to a Poisson count."""
    half_width = int(6 * np.sqrt(mean)) + 10
    counts = np.arange(max(0, mean - half_width), mean + half_width, dtype=float)
    unnormalized_cdf = np.cumsum(np.cumprod(np.append(1, mean / counts[1:])))
    thresholds = np.rint(unnormalized_cdf / unnormalized_cdf[-1] * 2**16).astype(int)
    return np.repeat(counts, np.diff(thresholds, prepend=0))


def _compute_resample_sums(
    batches: Iterator[pa.RecordBatch], group_cols: list[str], resamples: int
) -> Iterator[pa.RecordBatch]:
    """Yield per-resample partial sums for each contiguous group of rows in a batch."""
    unit_poisson_table = _poisson_quantile_table(1)
    for batch in batches:
        x, y, w, seeds, counts = (
            batch[c].to_numpy() for c in ("_x", "_y", "_w", "_draw", "count")
        )
        terms = np.stack(
            [w, w * x, w * y, w * x * x, w * x * y, np.ones_like(x), x, x * x]
        )
        group_keys = batch.select(group_cols)
        starts = np.flatnonzero(~group_keys.to_pandas().duplicated())
        sums = np.zeros((len(_SUM_COLUMNS), len(starts), resamples))
        for group_index, (start, stop) in enumerate(
            zip(starts, [*starts[1:], batch.num_rows])
        ):
            for chunk_start in range(start, stop, _CASES_PER_MATMUL):
                chunk = slice(chunk_start, min(stop, chunk_start + _CASES_PER_MATMUL))
                draws = _uniform_draws(seeds[chunk], resamples)
                resample_counts = unit_poisson_table.take(draws)
                for mean in set(counts[chunk].tolist()) - {1}:
                    mask = counts[chunk] == mean
                    resample_counts[mask] = _poisson_quantile_table(mean).take(
                        draws[mask]
                    )
                sums[:, group_index] += terms[:, chunk] @ resample_counts
        offsets = np.arange(len(starts) + 1, dtype=np.int32) * resamples
        sum_arrays = [
            pa.ListArray.from_arrays(offsets, values.ravel()) for values in sums
        ]
        yield pa.record_batch(
            [*group_keys.take(starts).columns, *sum_arrays],
            [*group_cols, *_SUM_COLUMNS],
        )
