"""Join mortality tables to county profiles.

Counties are passed as a :class:`LookupTable` with a numeric ``county_code``. Cells are always
aggregated by county first, so the mortality table joins to a few thousand rows without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wellgrid.functions.numbers import to_number
from wellgrid.operators.lookup import LookupTable
from wellgrid.operators.revisions import MORTALITY_REVISIONS
from wellgrid.runtime import prevent_pushdown
from wellgrid.scheme import LITHIUM_SCHEME, ClassificationScheme
from wellgrid.storage import checkpoint

RATE_BASE = 100_000

_CODES_PER_BUCKET = 64


def parse_death_rates(mortality: DataFrame) -> DataFrame:
    """Parse ``crude_rate`` as a number, using null for non-numeric values."""
    return mortality.withColumn("crude_rate", prevent_pushdown(to_number("crude_rate")))


def left_join_counties(df: DataFrame, counties: LookupTable) -> DataFrame:
    """Left join ``df`` to ``counties`` on ``county_code``, which may match several counties."""
    return counties.join(df, ["county_code"], "left")


def complete_cases(rates: DataFrame, counties: LookupTable) -> DataFrame:
    """Inner join counties to the mortality rows that have a rate and a positive population."""
    valid_rates = rates.filter("crude_rate IS NOT NULL AND population > 0")
    cases = counties.join(valid_rates, ["county_code"])
    return cases.select("outcome", *counties.rows.columns, "crude_rate", "population")


def find_missing_counties(
    df: DataFrame, outcomes: DataFrame, counties: LookupTable
) -> DataFrame:
    """Return, for each of the ``outcomes``, the counties whose code has no row in ``df``.

    Codes are hashed into small buckets. The codes present per outcome and bucket are compared with
    only that bucket's counties, which avoids shuffling the cross join of outcomes and counties.
    """
    bucket_count = counties.row_count // _CODES_PER_BUCKET + 1
    bucket_expr = f"pmod(xxhash64(county_code), {bucket_count}) AS bucket"
    matched = counties.join(df, ["county_code"], "left_semi")
    outcome_buckets = outcomes.selectExpr(
        "outcome", f"explode(sequence(0L, {bucket_count - 1})) AS bucket"
    )
    codes_by_bucket = (
        matched.selectExpr("outcome", bucket_expr, "county_code")
        .unionByName(outcome_buckets, allowMissingColumns=True)
        .groupBy("outcome", "bucket")
        .agg(
            F.expr("collect_set(county_code) AS present"),
            F.expr("bool_or(county_code IS NULL) AS is_wanted"),
        )
    )
    bucketed_counties = LookupTable(counties.rows.selectExpr("*", bucket_expr))
    is_missing = F.expr("NOT array_contains(present, county_code)")
    missing = bucketed_counties.join(
        codes_by_bucket.filter("is_wanted"), ["bucket"], where=is_missing
    )
    return missing.select("outcome", *counties.rows.columns)


def join_county_outcomes(mortality: DataFrame, counties: LookupTable) -> DataFrame:
    """Return every county-outcome pair, once per matching mortality row or once with nulls."""
    matched = counties.join(parse_death_rates(mortality), ["county_code"])
    missing = find_missing_counties(
        mortality, mortality.select("outcome").distinct(), counties
    )
    matched_rates = matched.select(*missing.columns, "population", "crude_rate")
    return matched_rates.unionByName(missing, allowMissingColumns=True)


def audit_cases(rates: DataFrame, counties: DataFrame) -> DataFrame:
    """Count usable rows, excluded rows by reason, and missing county codes for each outcome."""
    known_codes = LookupTable(
        counties.select("county_code").distinct().withColumn("is_known", F.lit(True))
    )
    with_status = left_join_counties(rates, known_codes).selectExpr(
        "outcome",
        "if(is_known, county_code, NULL) AS code",
        """CASE WHEN is_known IS NULL THEN 'no_county'
                WHEN crude_rate IS NULL THEN 'no_rate'
                WHEN population > 0 THEN 'usable'
                ELSE 'no_population' END AS fate""",
    )
    statuses = ("no_county", "no_rate", "no_population", "usable")
    return with_status.groupBy("outcome").agg(
        F.expr("count(*) AS rows_in"),
        *(F.expr(f"count_if(fate = '{status}') AS {status}") for status in statuses),
        F.expr(f"{known_codes.row_count} - count(DISTINCT code) AS codes_without_row"),
    )


def aggregate_deaths_by_class(mortality: DataFrame, counties: LookupTable) -> DataFrame:
    """Total joined rows, deaths and population per outcome and dominant class, ignoring rates."""
    joined = counties.join(
        mortality.filter("deaths >= 0 AND population > 0"), ["county_code"]
    )
    return joined.groupBy("outcome", "dominant_category").agg(
        F.expr("count(*) AS n"),
        F.expr("sum(deaths) AS deaths"),
        F.expr("sum(population) AS population"),
    )


def compute_pooled_rates(
    class_totals: DataFrame, scheme: ClassificationScheme = LITHIUM_SCHEME
) -> DataFrame:
    """Compute each class's pooled rate and its rate ratio against the lowest class.

    ``class_totals`` is the output of :func:`aggregate_deaths_by_class`.
    """
    pooled = class_totals.selectExpr(
        "*", f"deaths / population * {RATE_BASE} AS pooled_rate"
    )
    baseline = F.expr(
        f"max(if(dominant_category = {scheme.classes[0]}, pooled_rate, NULL))"
    )
    ratio = F.try_divide("pooled_rate", baseline.over(Window.partitionBy("outcome")))
    return pooled.withColumn("rate_ratio", ratio)


def exposed_population(
    mortality: DataFrame,
    code_counts: DataFrame,
    scheme: ClassificationScheme = LITHIUM_SCHEME,
) -> DataFrame:
    """Allocate county populations to classes by share of cells, per outcome and well type."""
    share_exprs, stack_entries = [], []
    for scope in scheme.well_types:
        class_cols = scheme.class_columns(scope)
        for category, column in class_cols.items():
            share_exprs.append(
                f"try_divide({column}, {' + '.join(class_cols.values())}) AS {column}"
            )
            stack_entries.append(
                f"'{scope.well_type}', {category}, sum(population * {column})"
            )
    populations = (
        mortality.filter("population > 0")
        .groupBy("outcome", "county_code")
        .agg(F.expr("max(population) AS population"))
    )
    class_shares = LookupTable(code_counts.selectExpr("county_code", *share_exprs))
    stack_expr = F.expr(f"stack({len(stack_entries)}, {', '.join(stack_entries)})")
    exposed = (
        class_shares.join(populations, ["county_code"])
        .groupBy("outcome")
        .agg(stack_expr.alias("well_type", "lithium_category", "exposed_population"))
    )
    total_population = F.sum("exposed_population").over(
        Window.partitionBy("outcome", "well_type")
    )
    return exposed.filter("exposed_population > 0").withColumn(
        "population_share", F.col("exposed_population") / total_population
    )


def _get_latest_counts(mortality: DataFrame) -> DataFrame:
    """Return the latest row per outcome and county code, if its deaths and population are valid.

    Each outcome's rows (at most one per code) share a partition, so summing them needs no shuffle.
    """
    latest = MORTALITY_REVISIONS.winners(mortality, together=["outcome"])
    valid = latest.filter("deaths >= 0 AND population > 0")
    return valid.select("outcome", "county_code", "deaths", "population")


def reallocate_deaths(mortality: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Reallocate each code's latest deaths and population to the counties now containing its cells.

    ``crosswalk`` has the number of ``cells`` per ``old_code`` and ``new_geoid``. A code with no
    cells in any county is assigned entirely to a null ``geoid``, preserving each outcome's totals.
    """
    total_cells = F.sum("cells").over(Window.partitionBy("old_code"))
    shares = crosswalk.filter("old_code IS NOT NULL AND new_geoid IS NOT NULL").select(
        F.col("old_code").alias("county_code"),
        F.col("new_geoid").alias("geoid"),
        (F.col("cells") / total_cells).alias("share"),
    )
    with_shares = left_join_counties(
        _get_latest_counts(mortality), LookupTable(shares)
    ).fillna({"share": 1.0})
    reallocated = with_shares.groupBy("outcome", "geoid").agg(
        F.expr("count(*) AS source_count"),
        F.expr("sum(deaths * share) AS deaths"),
        F.expr("sum(population * share) AS population"),
    )
    return reallocated.selectExpr("*", f"deaths / population * {RATE_BASE} AS rate")


def smooth_rates(mortality: DataFrame) -> DataFrame:
    """Return the latest rate per county and outcome, and that rate shrunk towards the overall rate.

    Duplicates, superseded revisions and rows without a county are excluded from the output and the
    prior. Uses Marshall's (1991) empirical Bayes estimator. ``reliability`` is the share of a
    rate's variance that is not Poisson noise, so shrinkage is strongest for small counties and
    negligible for large ones.
    """
    latest_counts = checkpoint(_get_latest_counts(mortality))
    priors = latest_counts.groupBy("outcome").agg(
        F.expr("sum(deaths) / sum(population) AS overall"),
        F.expr(
            """greatest(0D, (sum(deaths / population * deaths) - count(*) * overall)
                               / sum(population) - overall * overall) AS true_variance"""
        ),
    )
    joined = LookupTable(priors).join(latest_counts, ["outcome"])
    return joined.selectExpr(
        "outcome",
        "county_code",
        "deaths",
        "population",
        f"deaths / population * {RATE_BASE} AS observed_rate",
        "coalesce(try_divide(true_variance, true_variance + overall / population), 0) reliability",
        f"reliability * observed_rate + (1 - reliability) * overall * {RATE_BASE} AS smoothed_rate",
    )
