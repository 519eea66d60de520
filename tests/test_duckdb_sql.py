"""Every query with DuckDB SQL returns exactly the rows DuckDB returns for it."""

from __future__ import annotations

import pytest

from compare import diff, duckdb_over
from weblens.plans import queries as q
from weblens.plans import duckdb_sql as sql


@pytest.fixture(scope="module")
def duck(sf001):
    return duckdb_over(sf001)


@pytest.fixture(scope="module")
def duck_odd(odd_tables):
    return duckdb_over(odd_tables)


def test_sort_order(spark, duck, sf001):
    got = [(r.t, r.host, r.path) for r in q.sort_hits(spark, sf001).collect()]
    want = [(r[2], r[1], r[3]) for r in duck.execute(sql.SORTED_HITS_SQL).fetchall()]
    assert got == want
