"""Approximate queries stay within their stated bounds of the exact answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from weblens.functions.parsing import utc_day
from weblens.operators import behaviours
from weblens.plans import queries


@pytest.fixture(scope="module")
def sessions(spark, sf001):
    cached = queries.log_sessions(spark, sf001).cache()
    yield cached
    cached.unpersist()


def test_distinct_hosts_per_day(spark, sf001):
    exact = {r.day: r.n for r in queries.log_hits(spark, sf001)
             .groupBy(utc_day(F.col("t")).alias("day")).agg(F.count_distinct("host").alias("n")).collect()}
    est = {r.day: r.n_hosts_est for r in queries.approx_distinct_hosts(spark, sf001).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_hosts_per_behaviour(spark, sf001, sessions):
    exact = {tuple(r.pages): (r.n_occurrences, r.n_hosts)
             for r in behaviours.behaviour_host_counts(sessions).collect()}
    got = {tuple(r.pages): (r.n_occurrences, r.n_hosts_est)
           for r in queries.approx_hosts_per_behaviour(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    for k, (n, h) in exact.items():
        assert got[k][0] == n and abs(got[k][1] - h) <= 0.05 * h


def test_gap_quantiles_by_rank(spark, sf001):
    gaps = sorted(r.gap_s for r in queries.session_details(spark, sf001).where("gap_s IS NOT NULL").collect())
    n = len(gaps)
    for r in queries.approx_gap_quantiles(spark, sf001).collect():
        lo = sum(1 for g in gaps if g < r.gap_s)
        hi = sum(1 for g in gaps if g <= r.gap_s)
        target = r.q * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n, (r.q, r.gap_s)


def test_top_behaviours(spark, sf001, sessions):
    counts = sorted(((r.n_occurrences, tuple(r.pages)) for r in behaviours.behaviour_host_counts(sessions).collect()),
                    key=lambda x: (-x[0], x[1]))
    n = sessions.count()
    c20 = counts[min(19, len(counts) - 1)][0]
    exact = {p: c for c, p in counts}
    got = {tuple(r.pages): r.n_est for r in queries.approx_top_behaviours(spark, sf001).collect()}
    assert len(got) == min(20, len(counts))
    assert all(abs(v - exact[p]) <= 0.001 * n and exact[p] >= c20 - 0.002 * n for p, v in got.items())
    assert all(p in got for c, p in counts if c > c20 + 0.002 * n)
    ranked = [(r.rank, tuple(r.pages)) for r in queries.top_behaviours(spark, sf001).orderBy("rank").collect()]
    assert [p for _, p in ranked] == [p for _, p in counts[:20]]
