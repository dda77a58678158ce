"""Tests that every query with a reference SQL statement matches it on the sample tables."""

import importlib

import pytest

from tests.support import assert_results_equal, run_sql

PLAN_MODULES = ("feed", "intake", "history", "ward", "training", "models", "streams")


def _discover_sql_queries():
    for module_name in PLAN_MODULES:
        plan_module = importlib.import_module(f"wardlight.plans.{module_name}")
        sql_module = importlib.import_module(f"wardlight.plans.{module_name}_sql")
        for name, sql in vars(sql_module).items():
            if name.isupper() and hasattr(plan_module, name.lower()):
                yield pytest.param(
                    getattr(plan_module, name.lower()), sql, id=name.lower()
                )


SQL_QUERY_CASES = list(_discover_sql_queries())


@pytest.mark.parametrize("query, sql", SQL_QUERY_CASES)
def test_query_matches_reference_sql(spark, small, query, sql):
    assert_results_equal(query(spark, small), run_sql(small, sql))
