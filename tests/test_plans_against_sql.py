"""Check that every query with a SQL equivalent matches DuckDB's result on the same tables."""

import pkgutil
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from linesift import plans
from tests.helpers import NO_BROADCASTS, assert_same_rows, run_sql


def _pair_queries_with_sql():
    """Yield (query, SQL) pairs, e.g. ``text.tokenize_space`` and ``text_sql.TOKENIZE_SPACE``."""
    module_names = {
        module.name
        for module in pkgutil.iter_modules(plans.__path__, "linesift.plans.")
    }
    for name in sorted(name for name in module_names if f"{name}_sql" in module_names):
        query_module = import_module(name)
        for constant_name, sql in vars(import_module(f"{name}_sql")).items():
            query = getattr(query_module, constant_name.lower(), None)
            if constant_name.isupper() and getattr(query, "__module__", None) == name:
                yield query, sql


def _build_test_cases():
    """Yield test cases, marking empty and no-broadcast ones exhaustive after a module's first query."""
    covered_modules = set()
    for query, sql in _pair_queries_with_sql():
        extra_marks = (
            [pytest.mark.exhaustive] if query.__module__ in covered_modules else []
        )
        covered_modules.add(query.__module__)
        marks_by_scenario = {
            "sample": [],
            "odd": [],
            "odd_without_broadcasts": extra_marks,
            "empty": extra_marks,
        }
        for scenario, marks in marks_by_scenario.items():
            yield pytest.param(
                query, sql, scenario, marks=marks, id=f"{query.__name__}-{scenario}"
            )


@pytest.fixture(scope="module")
def comparisons(request, spark, small_dir, odd_dir, empty_dir):
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""
    no_broadcast_session = spark.newSession()
    for key, value in NO_BROADCASTS.items():
        no_broadcast_session.conf.set(key, value)
    scenarios = {
        "sample": (spark, small_dir),
        "odd": (spark, odd_dir),
        "odd_without_broadcasts": (no_broadcast_session, odd_dir),
        "empty": (spark, empty_dir),
    }

    def compare(query, sql, tables):
        session, data_dir = scenarios[tables]
        assert_same_rows(query(session, data_dir).toArrow(), run_sql(data_dir, sql))

    selected = [item for item in request.session.items if item.module is request.module]
    with ThreadPoolExecutor(4) as pool:
        yield {
            item.nodeid: pool.submit(compare, **item.callspec.params)
            for item in selected
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("query", "sql", "tables"), list(_build_test_cases()))
def test_query_matches_sql(request, comparisons, query, sql, tables):
    comparisons[request.node.nodeid].result()
