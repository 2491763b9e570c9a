"""Jobs that analyse the relationship between county lithium classes and death rates."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fnmatch import fnmatchcase
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellgrid import storage
from wellgrid.functions.numbers import to_number
from wellgrid.jobs.county_profile import profile_rasters
from wellgrid.jobs.ingest import rebuild_catalog
from wellgrid.operators import distributions, outcomes, profile, regression, residuals
from wellgrid.operators.lookup import LookupTable
from wellgrid.runtime import run_concurrently
from wellgrid.scheme import LITHIUM_SCHEME
from wellgrid.sources.catalog import Catalog
from wellgrid.sources.exports import PROFILE_FILE, ExportScan
from wellgrid.sources.geotiff import WELL_TYPE_PATTERNS
from wellgrid.sources.outputs import OutputFolder

# Glob pattern for each disease's export file.
DISEASE_FILES = {
    "ad": "*-AD.xls",
    "non_ad": "*-non AD.xls",
    "parkinsons": "*_Parkinsons.xls",
}
PROFILE_TABLE = PROFILE_FILE.removesuffix(".csv")
RATES_TABLE = "stacked_death_rates"
# Sort order of the cases when measuring serial correlation.
CASE_SORT_COLUMNS = (*profile.COUNTY_KEYS, "crude_rate", "population")

_DEATH_COLUMNS = ("County_Code", "Population", "Crude_Rate")


def analyse(catalog: Catalog, profile_table: str, mortality_table: str) -> DataFrame:
    """Run all analyses on two catalog tables and return a labelled regression line per outcome.

    Reports table sizes, the correlations and distribution of the class measures, and each outcome's
    histogram, density curve, trend line and regression summary.
    """
    rates_df = outcomes.parse_death_rates(catalog.read(mortality_table))
    sizes_df = catalog.summary(profile_table, mortality_table)
    models_df = _write_analysis_reports(
        catalog.output, catalog.read(profile_table), rates_df, sizes_df
    )
    lines_df = models_df.select(
        "outcome", "n", "intercept", "slope", regression.slope_label().alias("label")
    )
    return catalog.output.write_parquet("lines", lines_df)


def analyse_catalog(output: OutputFolder, catalog: str) -> DataFrame:
    """Run all analyses on every mortality table in a catalog written by an earlier job.

    ``catalog`` is that job's output folder. A mortality table is any table with County_Code,
    Population and Crude_Rate columns. Writes and returns the size of every table, plus the
    regression line and slope test for each mortality table.
    """
    source_catalog = Catalog.open(output.spark, catalog)
    counties_df = source_catalog.require(PROFILE_TABLE)
    # A profile loaded from CSV has an inferred schema, so an empty one has only string columns.
    counties_df = counties_df.withColumns(
        {
            name: F.col(name).cast("double")
            for name in ("county_code", *LITHIUM_SCHEME.measures)
        }
    )
    rate_dfs = [_empty_rates_df(output.spark)]
    for table in source_catalog.table_names():
        if set(_DEATH_COLUMNS) <= set((table_df := source_catalog.read(table)).columns):
            rate_dfs.append(_select_rates(table_df, table, _DEATH_COLUMNS))
            # Add a placeholder row so that an empty table still gets a model.
            rate_dfs.append(
                output.spark.range(0, 1, 1, 1).select(F.lit(table), *[F.lit(None)] * 3)
            )
    rates_df, sizes_df = run_concurrently(
        output.spark,
        lambda: storage.materialize(reduce(DataFrame.union, rate_dfs), "rates"),
        lambda: storage.checkpoint(source_catalog.summary()),
    )
    lines_df = _summarize_slope_tests(
        _write_analysis_reports(output, counties_df, rates_df, sizes_df)
    )
    result_df = sizes_df.drop("first_columns").join(
        lines_df.withColumnRenamed("outcome", "table_name"), "table_name", "left"
    )
    return output.write_parquet("analysed_tables", result_df)


def _write_analysis_reports(
    output: OutputFolder,
    counties_df: DataFrame,
    rates_df: DataFrame,
    sizes_df: DataFrame,
) -> DataFrame:
    """Write the reports described in :func:`analyse` and return the fitted models."""
    measures_df = counties_df.select(*profile.COUNTY_KEYS, *LITHIUM_SCHEME.measures)

    def report_county_stats() -> None:
        numeric_columns = distributions.numeric_columns(
            measures_df, without=["county_code"]
        )
        output.report(
            table_sizes=sizes_df,
            measure_correlations=distributions.correlation_matrix(
                measures_df, numeric_columns
            ),
            dominant_classes=profile.dominant_class_shares(measures_df),
        )

    def report_rate_stats() -> None:
        distribution = distributions.Distribution(rates_df, ["outcome"], "crude_rate")
        output.report(
            rate_histograms=distribution.histogram(),
            rate_densities=distribution.density_curve(),
        )

    def fit_and_report() -> DataFrame:
        county_lookup = LookupTable(
            measures_df.select(*profile.COUNTY_KEYS, "dominant_category")
        )
        models_df = storage.checkpoint(
            regression.fit_lines(outcomes.left_join_counties(rates_df, county_lookup))
        )
        cases_df = outcomes.complete_cases(rates_df, county_lookup)
        output.report(
            trend_lines=regression.trend_lines(models_df),
            coefficients=regression.coefficients(models_df),
            fit_quality=regression.fit_quality(models_df),
            residual_diagnostics=residuals.compute_diagnostics(
                cases_df, CASE_SORT_COLUMNS, lines=models_df
            ),
        )
        return models_df

    return run_concurrently(
        output.spark, fit_and_report, report_rate_stats, report_county_stats
    )[0]


def _summarize_slope_tests(models_df: DataFrame) -> DataFrame:
    return regression.with_slope_test(models_df).select(
        "outcome",
        "n",
        "intercept",
        "slope",
        "r_squared",
        "slope_std_error",
        "slope_p_value",
    )


def run_study(
    output: OutputFolder,
    rasters: str,
    boundaries: str,
    exports: str,
    database: str = "wellgrid_study",
    disease_files: Mapping[str, str] = DISEASE_FILES,
    well_types: Mapping[str, str] = WELL_TYPE_PATTERNS,
) -> DataFrame:
    """Run the study end to end from rasters, shapefiles and raw mortality exports.

    Writes the cells, assigned cells and county profile as CSV, and loads the profile and exports
    into ``database``. Fits one regression line per disease from those tables, then writes and
    returns the results.
    """
    spark = output.spark
    storage.require(spark, rasters=rasters, boundaries=boundaries, exports=exports)
    export_scan = ExportScan.read(spark, exports)
    catalog = Catalog(output, database)

    def load_mortality() -> None:
        tables_by_file = rebuild_catalog(catalog, export_scan)
        catalog.replace(
            RATES_TABLE, union_death_rates(catalog, tables_by_file, disease_files)
        )

    def profile_counties() -> DataFrame:
        return profile_rasters(
            output, rasters, boundaries, keep_cells=True, well_types=well_types
        )

    profile_df, _ = run_concurrently(spark, profile_counties, load_mortality)
    catalog.replace(PROFILE_TABLE, profile_df)

    counties_df = catalog.read(PROFILE_TABLE).select("county_code", "dominant_category")
    # Add a placeholder row so that each disease appears in the result even without a readable file.
    diseases_df = spark.range(0, 1, 1, 1).select(
        F.explode(F.lit([*disease_files])).alias("outcome")
    )
    rates_df = catalog.read(RATES_TABLE).unionByName(
        diseases_df, allowMissingColumns=True
    )
    models_df = regression.fit_lines(
        outcomes.left_join_counties(rates_df, LookupTable(counties_df))
    )
    return output.write_parquet("result", _summarize_slope_tests(models_df))


def run_and_analyse(
    output: OutputFolder,
    rasters: str,
    boundaries: str,
    exports: str,
    database: str,
    well_types: Mapping[str, str] = WELL_TYPE_PATTERNS,
) -> DataFrame:
    """Run the study from source files, then write all analysis reports for its tables."""
    result_df = run_study(
        output, rasters, boundaries, exports, database, well_types=well_types
    )
    analyse(Catalog(output, database), PROFILE_TABLE, RATES_TABLE)
    return result_df


def union_death_rates(
    catalog: Catalog,
    tables_by_file: Mapping[str, str],
    disease_files: Mapping[str, str] = DISEASE_FILES,
) -> DataFrame:
    """Union all disease tables into rows of outcome and numeric county code, population and rate.

    ``tables_by_file`` maps file names to table names. Tables missing a required column are skipped.
    """
    rate_dfs = [_empty_rates_df(catalog.spark)]
    for disease, pattern in disease_files.items():
        for table in (
            tables_by_file[name]
            for name in tables_by_file
            if fnmatchcase(name, pattern)
        ):
            table_df = catalog.read(table)
            columns = [name.lower() for name in table_df.columns]
            code_column = next(
                (name for name in columns if "county" in name and "code" in name), None
            )
            if code_column and {"population", "crude_rate"} <= set(columns):
                rate_dfs.append(
                    _select_rates(
                        table_df, disease, (code_column, "population", "crude_rate")
                    )
                )
    return reduce(DataFrame.union, rate_dfs)


def _empty_rates_df(spark: SparkSession) -> DataFrame:
    numeric_exprs = (f"0D AS {name.lower()}" for name in _DEATH_COLUMNS)
    return spark.range(0).selectExpr("'' AS outcome", *numeric_exprs)


def _select_rates(df: DataFrame, outcome: str, columns: Sequence[str]) -> DataFrame:
    return df.select(
        F.lit(outcome), *(to_number(f"string(`{name}`)") for name in columns)
    )


def predict_missing_rates(
    output: OutputFolder, rates_df: DataFrame, county_lookup: LookupTable
) -> DataFrame:
    """Fit and save a model per outcome, then predict rates for counties with no complete case."""
    cases_df = outcomes.complete_cases(rates_df, county_lookup)
    models_df = output.write_parquet(
        "models", regression.fit_lines(cases_df).filter("slope IS NOT NULL")
    )
    missing_df = outcomes.find_missing_counties(cases_df, models_df, county_lookup)
    return regression.predict(missing_df, LookupTable(models_df)).select(
        *missing_df.columns, "predicted_rate"
    )
