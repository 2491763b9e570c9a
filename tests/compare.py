"""Compare results as unordered rows, with a tolerance for floating-point sums."""

import math
from contextlib import contextmanager

import duckdb
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame

from wellgrid.sources.tables import SCHEMAS, table_path


def read_table_rows(data_dir, table):
    return pq.read_table(table_path(data_dir, table)).to_pylist()


def run_sql(data_dir, sql):
    """Run ``sql`` in DuckDB on the tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'")
        result = conn.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def to_tuples(result):
    if isinstance(result, DataFrame):
        return list(zip(*(column.to_pylist() for column in result.toArrow().columns)))
    return [tuple(row) for row in result]


def _sort_key(row):
    """Sort by non-float values first, so that floating-point error cannot change the order."""
    non_floats = [str(value) for value in row if not isinstance(value, float)]
    floats = [
        (math.isnan(v), 0 if math.isnan(v) else v) for v in row if isinstance(v, float)
    ]
    return [value is None for value in row], non_floats, floats


def _values_match(a, b, rel, margin):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=margin) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def assert_same_rows(actual, expected, rel=1e-8, margin=1e-10):
    actual, expected = (
        sorted(to_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        rows_match = all(
            _values_match(a, b, rel, margin)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df, data_dir, sql):
    columns, expected = run_sql(data_dir, sql)
    assert df.columns == columns
    assert_same_rows(df, expected)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def stages_run(spark):
    """Yield a list that is populated on exit with the metrics of each stage run in the block."""
    sc, stages = spark.sparkContext, []

    def next_stage_id():
        return (
            sc.parallelize([0], 1)
            .map(lambda _: TaskContext.get().stageId())
            .collect()[0]
        )

    start_id = next_stage_id()
    yield stages
    end_id = next_stage_id()
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    stages += map(
        sc._jsc.sc().statusStore().lastStageAttempt, range(start_id + 1, end_id)
    )
