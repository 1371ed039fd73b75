"""Check that every query with a reference SQL statement matches DuckDB's result for that statement."""

import importlib

import pytest

from tests.support import assert_matches_sql

QUERY_MODULES = [
    "purchases",
    "clicks",
    "preferences",
    "serving",
    "evaluation",
    "training",
    "upkeep",
]


def iter_queries_with_sql():
    for module_name in QUERY_MODULES:
        query_module = importlib.import_module(f"shelfrank.plans.{module_name}")
        sql_module = importlib.import_module(f"shelfrank.plans.{module_name}_sql")
        for name, query in vars(query_module).items():
            is_query = getattr(query, "__module__", None) == query_module.__name__
            if is_query and hasattr(sql_module, name.upper()):
                yield pytest.param(query, getattr(sql_module, name.upper()), id=name)


@pytest.mark.parametrize(("query", "sql"), list(iter_queries_with_sql()))
def test_query_matches_reference_sql(spark, odd_dir, query, sql):
    assert_matches_sql(query(spark, odd_dir), odd_dir, sql)
