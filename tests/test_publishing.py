"""The anonymised log and the daily report, on the given tables and on made-up lines."""

from __future__ import annotations

import pytest

from weblens.operators import publishing
from weblens.plans import queries
from weblens.sources.tables import read_log_lines

SECRET = b"made up for tests"


def test_visitors_last_as_long_as_the_secret(spark, odd_tables):
    lines = read_log_lines(spark, odd_tables)
    visitors = lambda secret: {r.line_id: r.visitor for r in publishing.anonymised_log(lines, secret).collect()}
    first = visitors(SECRET)
    assert visitors(SECRET) == first
    other = visitors(SECRET + b"!")
    assert all(other[i] != first[i] for i in first)
    with pytest.raises(ValueError):
        publishing.anonymised_log(lines, b"short")


def test_the_secret_is_in_no_plan(spark, odd_tables):
    execution = publishing.anonymised_log(read_log_lines(spark, odd_tables), SECRET)._jdf.queryExecution()
    assert SECRET.decode() not in execution.toString() and SECRET.hex() not in execution.toString().lower()
