"""Tests that each query with reference SQL matches its result on sample and edge-case tables."""

import importlib
import inspect
import pkgutil

import pytest

from gaugeflow import queries
from tests.comparison import assert_matches_sql


def get_queries_with_sql() -> list:
    """Return a test case for each query with a matching constant in its sibling ``_sql`` module."""
    module_names = {module.name for module in pkgutil.iter_modules(queries.__path__)}
    cases = []
    for module_name in sorted(
        module_name
        for module_name in module_names
        if f"{module_name}_sql" in module_names
    ):
        module = importlib.import_module(f"gaugeflow.queries.{module_name}")
        sql_definitions = vars(
            importlib.import_module(f"gaugeflow.queries.{module_name}_sql")
        )
        cases += [
            pytest.param(query, sql_definitions[name.upper()], id=name)
            for name, query in inspect.getmembers(module, inspect.isfunction)
            if query.__module__ == module.__name__ and name.upper() in sql_definitions
        ]
    return cases


@pytest.mark.parametrize(("query", "sql"), get_queries_with_sql())
def test_query_matches_sql_on_sample_tables(spark, small_data, query, sql):
    assert_matches_sql(query(spark, small_data), sql, small_data)


@pytest.mark.parametrize(("query", "sql"), get_queries_with_sql())
def test_query_matches_sql_on_edge_case_tables(spark, odd_data, query, sql):
    assert assert_matches_sql(query(spark, odd_data), sql, odd_data) > 0
