"""Laws the queries must satisfy, checked on the sf0.01 and odd tables."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from weblens.plans import queries as q


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


def test_session_laws(spark, tables):
    details = q.session_details(spark, tables).collect()
    by_host = defaultdict(list)
    for r in details:
        by_host[r.host].append(r)
        assert r.gap_s is None or r.gap_s >= 3600
    for rows in by_host.values():
        assert sorted(r.session_no for r in rows) == list(range(1, len(rows) + 1))
        assert all(r.n_sessions == len(rows) for r in rows)
    assigned = q.sessionize(spark, tables)
    assert assigned.where((F.col("t") < F.col("session_start"))
                          | (F.col("t") >= F.col("session_start") + 3600)).count() == 0
    assert assigned.count() == q.to_hits(spark, tables).count()


def test_shared_and_transition_sums(spark, tables):
    n_sessions = q.session_pages(spark, tables).count()
    n_hosts = q.session_pages(spark, tables).select("host").distinct().count()
    shared = q.report_shared_behaviours(spark, tables).collect()
    assert sum(r.n_occurrences for r in shared) == n_sessions
    assert all(len(r.hosts) <= r.n_occurrences for r in shared)
    transitions = q.behaviour_transitions(spark, tables).agg(F.sum("n_transitions")).first()[0]
    assert transitions == n_sessions - n_hosts


def test_quality_report_laws(spark, tables):
    for r in q.ingest_quality_report(spark, tables).collect():
        assert r.n_lines == r.n_well_formed + r.n_malformed and r.n_hits <= r.n_well_formed
    feed = spark.read.parquet(f"{tables}/request_feed.parquet")
    report = q.feed_quality_report(spark, tables).collect()
    assert sum(r.n_redelivered for r in report) == feed.count() - feed.select("event_id").distinct().count()
    assert all(max(r.n_invalid, r.n_redelivered, r.n_late) <= r.n_rows for r in report)


def test_cooldown_and_novelty_laws(spark, tables):
    kept = defaultdict(list)
    for r in q.behaviour_cooldown(spark, tables).collect():
        kept[(r.host, tuple(r.pages))].append(r.session_start)
    for starts in kept.values():
        starts.sort()
        assert all(b - a > 385000 for a, b in zip(starts, starts[1:]))
    novel = defaultdict(list)
    for r in q.novel_sessions(spark, tables).collect():
        novel[r.host].append(set(r.pages))
    for sets in novel.values():
        seen = set()
        for pages in sets:
            assert not seen & pages
            seen |= pages


def test_timeline_and_first_sessions(spark, tables):
    hits = q.to_hits(spark, tables)
    timeline = q.host_timeline(spark, tables).collect()
    assert sum(len(r.hits) for r in timeline) == hits.count()
    for r in timeline:
        keys = [(h.t, h.path) for h in r.hits]
        assert keys == sorted(keys)
    assert q.report_first_sessions(spark, tables).count() == hits.select("host").distinct().count()
