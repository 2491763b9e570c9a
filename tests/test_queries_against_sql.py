"""Check that each query with a DuckDB reference statement returns the same rows as that SQL."""

import importlib
import pkgutil

import pytest

from tests.compare import assert_matches_sql
from wellgrid import plans


def discover_queries_with_sql():
    module_names = {module.name for module in pkgutil.iter_modules(plans.__path__)}
    for name in sorted(name for name in module_names if f"{name}_sql" in module_names):
        query_module = importlib.import_module(f"{plans.__name__}.{name}")
        sql_module = importlib.import_module(f"{plans.__name__}.{name}_sql")
        for attr_name, sql in vars(sql_module).items():
            if attr_name.isupper() and callable(
                query := getattr(query_module, attr_name.lower(), None)
            ):
                yield pytest.param(query, sql, id=attr_name.lower())


@pytest.mark.parametrize(("query", "sql"), list(discover_queries_with_sql()))
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    assert_matches_sql(query(spark, data_dir), data_dir, sql)
