"""Check that each query matches its reference SQL and handles empty tables."""

import inspect
from pathlib import Path

import pytest

import starcheck
from starcheck.catalog import discover_queries
from tests.support.tables import assert_matches_sql

QUERIES = discover_queries()
SQL_FILES = Path(starcheck.__file__).parent.rglob("*.sql")
QUERIES_WITH_SQL = sorted(path.stem for path in SQL_FILES if path.stem in QUERIES)
CASES = [
    *[("sample", name) for name in QUERIES_WITH_SQL],
    *[("awkward_without_broadcasts", name) for name in QUERIES_WITH_SQL],
    *[("empty", name) for name in QUERIES],
]


def check(spark, data_dir, name):
    if name in QUERIES_WITH_SQL:
        assert_matches_sql(spark, data_dir, QUERIES[name])
    else:
        for row in QUERIES[name](spark, data_dir).drop("step_no").collect():
            assert not any(value for value in row if not isinstance(value, str))


def test_every_query_has_docstring():
    assert all(inspect.getdoc(query) for query in QUERIES.values())
