"""Parsing log lines: both layouts and the malformed cases, on hand-written lines."""

from __future__ import annotations

import datetime as dt

import pytest

from weblens.functions.parsing import with_request_fields
from weblens.operators import ingest

# Invented log lines, one per case; line 10 is cut short and line 11 is empty.
LINES = [
    'a.example - - [01/Jan/2024:00:00:01 -0400] "GET /x HTTP/1.0" 200 10',
    'a.example - - [01/Jan/2024:00:00:02 -0400] "GET /x HTTP/1.0" 304 0',
    'a.example - - [01/Jan/2024:00:00:03 -0400] "GET /x" 200 10',
    'a.example - - [01/Jan/2024:00:00:04 -0400] "GET /x" 404 200',
    'a.example - - [01/Jan/2024:00:00:05 -0400] "GET /x y HTTP/1.0" 200 10',
    'a.example - - [01/Jan/2024:00:00:06 -0400] "POST /X?q=1 HTTP/1.0" 200 -',
    'a.example  - - [01/Jan/2024:00:00:07 +0900] "GET /x HTTP/1.0" 200 10 "-" "agent"',
    'a.example - - [31/Feb/2024:00:00:08 -0400] "GET /x HTTP/1.0" 200 10',
    'a.example - - [1/jan/2024:00:00:09 -0400] "GET /x HTTP/1.0" 200 10',
    "cut short",
    "",
    ' b.example\t-  - [02/Feb/2024:10:00:00 +0100] "get /café menu HTTP/1.1" 200 5\r',
    'c.example - - [02/Feb/2024:24:00:00 +0100] "GET /late HTTP/1.1" 200 5',
]


@pytest.fixture(scope="module")
def lines(spark):
    rows = [(i + 1, "f", i + 1, v) for i, v in enumerate(LINES)]
    return spark.createDataFrame(rows, "line_id bigint, log_file string, line_no bigint, value string")


def by_id(df):
    return {r["line_id"]: r for r in df.collect()}


def utc(*a):
    return dt.datetime(*a)


def test_standard_and_no_protocol_layouts(lines):
    r = by_id(ingest.parse_access_log(lines))
    assert (r[1].host, r[1].ts, r[1].utc_offset, r[1].method, r[1].path, r[1].protocol, r[1].status, r[1].bytes) == (
        "a.example", utc(2024, 1, 1, 0, 0, 1), "-0400", "GET", "/x", "HTTP/1.0", 200, 10)
    assert (r[3].path, r[3].protocol, r[3].status, r[3].bytes) == ("/x", None, 200, 10)
    assert (r[4].status, r[4].bytes) == (404, 200)


def test_malformed_fields_are_null(lines):
    r = by_id(ingest.parse_access_log(lines))
    assert r[5].status is None and r[5].path == "/x"          # space inside the path
    assert r[6].bytes is None and r[6].path == "/X?q=1"       # '-' for bytes, case kept
    assert r[8].ts is None                                    # 31 February
    assert r[10].host == "cut" and r[10].ts is None and r[10].path is None
    assert r[11].host is None                                 # empty line
    assert r[13].ts is None                                   # hour 24


def test_whitespace_and_unicode(lines):
    r = by_id(ingest.parse_access_log(lines))
    assert r[7].host == "a.example" and r[7].ts == utc(2024, 1, 1, 0, 0, 7) and r[7].utc_offset == "+0900"
    assert r[9].ts == utc(2024, 1, 1, 0, 0, 9)                # one-digit day, lower-case month
    assert r[12].host == "b.example" and r[12].method == "get"
    assert r[12].path == "/café menu" and r[12].bytes == 5   # NBSP stays, CR is white space


def test_drop_malformed_and_hits(lines):
    kept = {r.line_id for r in ingest.drop_malformed(ingest.parse_access_log(lines)).collect()}
    assert kept == {1, 2, 3, 4, 6, 7, 9, 12}
    hits = {r.line_id: (r.host, r.t, r.path) for r in ingest.hits_from_lines(lines).collect()}
    assert hits == {
        1: ("a.example", 1704067201, "/x"),
        3: ("a.example", 1704067203, "/x"),
        6: ("a.example", 1704067206, "/X?q=1"),
        7: ("a.example", 1704067207, "/x"),
        9: ("a.example", 1704067209, "/x"),
        12: ("b.example", 1706868000, "/café menu"),
    }


def test_apply_offset(lines):
    hits = {r.line_id: r.t for r in ingest.hits_from_lines(lines, apply_offset=True).collect()}
    assert hits[1] == 1704067201 + 4 * 3600
    assert hits[7] == 1704067207 - 9 * 3600
    assert hits[12] == 1706868000 - 3600


def test_no_protocol_layout_reads_protocol_lines_as_malformed(lines):
    r = by_id(ingest.parse_access_log_no_protocol(lines))
    assert r[1].status is None and r[1].path == "/x" and r[1].protocol is None
    assert r[3].status == 200 and r[3].path == "/x"


def test_each_line_in_exactly_one_table(lines):
    tagged = ingest.classify_lines(lines)
    kinds = {r.line_id: r.kind for r in tagged.collect()}
    assert len(kinds) == len(LINES)
    assert {i for i, k in kinds.items() if k == "request"} == {1, 2, 3, 4, 6, 7, 9, 12}
    quarantine = {r.line_id for r in ingest.quarantined_lines(lines).collect()}
    assert quarantine == {5, 8, 10, 11, 13}


def test_quality_report(lines):
    (row,) = ingest.ingest_quality_report(lines).collect()
    assert (row.n_lines, row.n_well_formed, row.n_malformed, row.n_hits) == (13, 8, 5, 6)


def test_a_line_end_after_the_clock_spoils_it(spark):
    text = 'a - - [11/Mar/2024:10:00:00\x85 +0100] "GET / HTTP/1.1" 200 5'
    row = spark.createDataFrame([(text,)], "value string").transform(with_request_fields).first()
    assert row.ts is None and row.status == 200
