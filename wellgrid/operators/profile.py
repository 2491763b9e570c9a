"""County class profiles, with derived summaries and data quality checks.

Counts are additive, so every metric starts from a single pass over the cells with map-side partial
aggregation. A heavily skewed county therefore costs no more to shuffle than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellgrid.functions.classes import dominant_class, mean_class
from wellgrid.functions.numbers import (
    percent,
    replace_infinite,
    extract_state_code,
    to_number,
)
from wellgrid.operators.ordering import top_n_rows
from wellgrid.runtime import prevent_pushdown
from wellgrid.scheme import LITHIUM_SCHEME, ClassificationScheme

COUNTY_KEYS = ("county_code", "county_name")

# Maximum error from rounding a percentage to two decimals.
_ROUNDING_TOLERANCE = 0.005


def summary_count_columns(scheme: ClassificationScheme = LITHIUM_SCHEME) -> list[str]:
    """Return the summary profile's count columns: overall, per well type and per class."""
    return [
        *(scope.total_column for scope in scheme.scopes),
        *scheme.class_columns().values(),
    ]


def _count_conditions(scheme: ClassificationScheme) -> dict[str, str]:
    conditions = {}
    for scope in scheme.scopes:
        in_scope = (
            "true" if scope.well_type is None else f"well_type = '{scope.well_type}'"
        )
        conditions[scope.total_column] = in_scope
        for category, name in scheme.class_columns(scope).items():
            conditions[name] = f"{in_scope} AND lithium_category = {category}"
    return conditions


def sum_columns(columns: Sequence[str]) -> list[Column]:
    """Return a sum aggregate for each column, aliased to its original name."""
    return [F.expr(f"sum({name}) AS {name}") for name in columns]


def count_cells(
    cells: DataFrame,
    keys: Sequence[str] = COUNTY_KEYS,
    scheme: ClassificationScheme = LITHIUM_SCHEME,
) -> DataFrame:
    """Count cells per raw key: overall, by well type, by class and by both.

    Cells with a class or well type outside the scheme still contribute to any counts they match.
    """
    count_exprs = (
        F.expr(f"count_if({condition}) AS {name}")
        for name, condition in _count_conditions(scheme).items()
    )
    return cells.groupBy(*keys).agg(*count_exprs)


def with_numeric_code(counts: DataFrame) -> DataFrame:
    """Parse ``county_code`` in aggregated rows as a number, so ``01001`` equals ``1001.0``.

    Parsing after aggregation runs once per code variant rather than once per cell.
    """
    return counts.withColumn("county_code", prevent_pushdown(to_number("county_code")))


def merge_code_variants(
    counts: DataFrame,
    group_cols: Sequence[str] = (),
    scheme: ClassificationScheme = LITHIUM_SCHEME,
) -> DataFrame:
    """Re-aggregate :func:`count_cells` output per county with a numeric code and non-empty name."""
    valid_counts = with_numeric_code(counts).filter(
        "county_code IS NOT NULL AND county_name != ''"
    )
    return valid_counts.groupBy(*group_cols, *COUNTY_KEYS).agg(
        *sum_columns(_count_conditions(scheme))
    )


def count_by_county(
    cells: DataFrame,
    group_cols: Sequence[str] = (),
    scheme: ClassificationScheme = LITHIUM_SCHEME,
) -> DataFrame:
    """Count assigned cells per county, excluding cells without a county."""
    return merge_code_variants(
        count_cells(cells, [*group_cols, *COUNTY_KEYS], scheme), group_cols, scheme
    )


def count_by_code(
    cells: DataFrame, scheme: ClassificationScheme = LITHIUM_SCHEME
) -> DataFrame:
    """Count cells per numeric county code, ignoring county names."""
    counts = with_numeric_code(count_cells(cells, ["county_code"], scheme))
    valid_counts = counts.filter("county_code IS NOT NULL")
    return valid_counts.groupBy("county_code").agg(
        *sum_columns(_count_conditions(scheme))
    )


def profile_from_counts(
    counts: DataFrame,
    keys: Sequence[str] = COUNTY_KEYS,
    scheme: ClassificationScheme = LITHIUM_SCHEME,
    null_without_class: bool = False,
) -> DataFrame:
    """Add percentages, the mean class and the dominant class to the counts of each scope.

    The dominant class of a scope with no classified cells defaults to the lowest class, or null if
    ``null_without_class`` is set. Counts may be fractional weights; metrics that overflow become 0.
    """
    columns = [*keys, *(scope.total_column for scope in scheme.scopes)]
    for scope in scheme.scopes:
        class_cols, total_col = scheme.class_columns(scope), scope.total_column
        dominant = dominant_class(class_cols)
        if null_without_class:
            dominant = F.when(F.greatest(*class_cols.values()) > 0, dominant)
        columns += class_cols.values()
        columns += (
            percent(class_cols[category], total_col, 2).alias(name)
            for category, name in scheme.class_columns(scope, "pct").items()
        )
        columns.append(
            mean_class(class_cols, total_col).alias(f"{scope.prefix}avg_category")
        )
        columns.append(dominant.alias(f"{scope.prefix}dominant_category"))
    metrics = counts.select(*columns)
    double_cols = (
        name for name, dtype in metrics.dtypes if dtype == "double" and name not in keys
    )
    return metrics.withColumns({name: replace_infinite(name) for name in double_cols})


def county_profile(
    cells: DataFrame, scheme: ClassificationScheme = LITHIUM_SCHEME
) -> DataFrame:
    """Build the full profile of each county: 35 columns for four classes and two well types."""
    return profile_from_counts(count_by_county(cells, scheme=scheme), scheme=scheme)


def build_summary_profile(
    counts: DataFrame, scheme: ClassificationScheme = LITHIUM_SCHEME
) -> DataFrame:
    """Return the summary counts and dominant class of each county."""
    dominant = dominant_class(scheme.class_columns()).alias("dominant_category")
    return counts.select(*COUNTY_KEYS, *summary_count_columns(scheme), dominant)


def dominant_class_by_county(
    cells: DataFrame, scheme: ClassificationScheme = LITHIUM_SCHEME
) -> DataFrame:
    """Return the code, name and dominant class of each county."""
    dominant = dominant_class(scheme.class_columns()).alias("dominant_category")
    return count_by_county(cells, scheme=scheme).select(*COUNTY_KEYS, dominant)


def dominant_class_by_code(
    cells: DataFrame, scheme: ClassificationScheme = LITHIUM_SCHEME
) -> DataFrame:
    """Return the dominant class per numeric code with at least one cell in the scheme's classes."""
    class_cols = scheme.class_columns()
    classified = count_by_code(cells, scheme).filter(
        F.greatest(*class_cols.values()) > 0
    )
    return classified.select(
        "county_code", dominant_class(class_cols).alias("dominant_category")
    )


def build_state_profile(
    counts: DataFrame, scheme: ClassificationScheme = LITHIUM_SCHEME
) -> DataFrame:
    """Roll county counts up to states, with a national total under a null ``state_code``."""
    summary_cols = summary_count_columns(scheme)
    class_cols = scheme.class_columns()
    code_counts = counts.groupBy("county_code").agg(
        F.expr("1L AS county_count"), *sum_columns(summary_cols)
    )
    counts_with_state = code_counts.withColumn(
        "state_code", extract_state_code("county_code")
    )
    return with_total_row(
        counts_with_state, "state_code", ["county_count", *summary_cols]
    ).select(
        "*",
        mean_class(class_cols, "total_grid_cells", decimals=None).alias("avg_category"),
        dominant_class(class_cols).alias("dominant_category"),
    )


def with_total_row(df: DataFrame, key: str, count_cols: Sequence[str]) -> DataFrame:
    """Sum per non-null key and add a null-key grand total, even for empty input (unlike rollup)."""
    zero_row = df.sparkSession.range(0, 1, 1, 1).selectExpr(
        *(f"0L AS {name}" for name in count_cols)
    )
    exploded = df.selectExpr(f"explode(array({key}, NULL)) AS {key}", *count_cols)
    return (
        exploded.unionByName(zero_row, allowMissingColumns=True)
        .groupBy(key)
        .agg(*sum_columns(count_cols))
    )


def audit_removed_cells(counts: DataFrame) -> DataFrame:
    """Count the cells the profile keeps and drops, by reason, from :func:`count_cells` output."""
    filter_status = F.expr("""
        CASE WHEN is_blank THEN 'no_code'
             WHEN county_code IS NULL THEN 'bad_code'
             WHEN coalesce(county_name, '') = '' THEN 'no_name'
             ELSE 'rows_kept' END
    """)
    flagged = counts.withColumn(
        "is_blank", F.expr("coalesce(trim(county_code), '') = ''")
    )
    counts_with_status = with_numeric_code(flagged).withColumn("fate", filter_status)
    return counts_with_status.selectExpr(
        "coalesce(sum(total_grid_cells), 0) AS rows_in",
        *(
            f"coalesce(sum(total_grid_cells) FILTER (WHERE fate = '{status}'), 0) AS {status}"
            for status in ("no_code", "bad_code", "no_name", "rows_kept")
        ),
    )


def summarize_profile(profile: DataFrame) -> DataFrame:
    """Return the county count, total cell count and mean cells per county."""
    return profile.selectExpr(
        "count(*) AS county_count",
        "coalesce(sum(total_grid_cells), 0) AS total_cells",
        "avg(total_grid_cells) AS mean_cells",
    )


def top_counties_by_cells(profile: DataFrame, limit: int = 5) -> DataFrame:
    """Return the counties with the most cells."""
    cell_counts = profile.select(*COUNTY_KEYS, "total_grid_cells")
    return top_n_rows(cell_counts, [F.desc("total_grid_cells"), *COUNTY_KEYS], limit)


def commonest_names(counts: DataFrame, limit: int = 10) -> DataFrame:
    """Sum :func:`count_cells` output by county name and return the names with the most cells."""
    by_name = counts.filter("county_name != ''").groupBy("county_name")
    cell_counts = by_name.agg(F.expr("sum(total_grid_cells) AS cells"))
    return top_n_rows(cell_counts, [F.desc("cells"), "county_name"], limit)


def dominant_class_shares(profile: DataFrame) -> DataFrame:
    """Return the number and percentage of counties per dominant class."""
    class_counts = profile.groupBy("dominant_category").agg(
        F.expr("count(*) AS county_count")
    )
    # The unpartitioned window is safe because there is only one row per class.
    counts_with_total = class_counts.withColumn(
        "counties", F.sum("county_count").over(Window.partitionBy())
    )
    return counts_with_total.withColumn(
        "pct", percent("county_count", "counties", 1)
    ).drop("counties")


def dominance_margins(
    counts: DataFrame, scheme: ClassificationScheme = LITHIUM_SCHEME
) -> DataFrame:
    """Return each county's dominant class, runner-up and margin in cells and percentage points."""
    sort_keys = (
        f"struct(-{name} AS minus, {category} AS k)"
        for category, name in scheme.class_columns().items()
    )
    ranked = counts.selectExpr(
        "*", f"sort_array(array({', '.join(sort_keys)})) AS ranked"
    )
    margin = "ranked[1].minus - ranked[0].minus"
    return ranked.select(
        *COUNTY_KEYS,
        F.expr("ranked[0].k AS dominant_category"),
        F.expr("if(ranked[1].minus < 0, ranked[1].k, NULL) AS runner_up_category"),
        F.expr(f"{margin} AS lead_cells"),
        percent(margin, "total_grid_cells", 2).alias("lead_pct"),
    )


def broken_rules(
    profile: DataFrame, scheme: ClassificationScheme = LITHIUM_SCHEME
) -> DataFrame:
    """Return one row per county and violated validation rule.

    Well type counts must be non-zero and sum to the total cell count. The percentages of each scope
    must sum to 100 within rounding tolerance.
    """
    well_type_sum = " + ".join(scope.total_column for scope in scheme.well_types)
    rules = {"well_type_total": f"{well_type_sum} != total_grid_cells"}
    for scope in scheme.well_types:
        rules[f"{scope.prefix}empty"] = f"{scope.total_column} = 0"
    tolerance = _ROUNDING_TOLERANCE * (len(scheme.classes) + 1)
    for scope in scheme.scopes:
        pct_sum = " + ".join(scheme.class_columns(scope, "pct").values())
        rules[f"{scope.prefix}pct_sum"] = f"abs({pct_sum} - 100) > {tolerance}D"
    violations = ", ".join(
        f"if({is_violated}, '{name}', NULL)" for name, is_violated in rules.items()
    )
    return profile.selectExpr(
        *COUNTY_KEYS, f"explode(array_compact(array({violations}))) AS broken_rule"
    )
