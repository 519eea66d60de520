"""Properties of anchored sessions against a brute-force walk, on generated hits."""

from __future__ import annotations

from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from weblens.operators import sessions as S


def brute_force_starts(hits, length_s):
    """Walk each host's hits in time order, opening a session at the first hit outside the current one."""
    by_host = defaultdict(list)
    for host, t, _ in hits:
        by_host[host].append(t)
    starts = {}
    for host, ts in by_host.items():
        anchor = None
        for t in sorted(ts):
            if anchor is None or t >= anchor + length_s:
                anchor = t
            starts.setdefault(host, []).append((t, anchor))
    return starts


hit = st.tuples(st.sampled_from(["h1", "h2", "H1", "h3"]), st.integers(0, 30_000),
                st.sampled_from(["/a", "/b", "/c", "/A"]))


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(hit, min_size=1, max_size=60), st.sampled_from([60, 600, 3600]))
def test_anchored_sessions_match_brute_force(spark, hits, length_s):
    rows = [(i, h, t, p) for i, (h, t, p) in enumerate(hits)]
    df = spark.createDataFrame(rows, "line_id bigint, host string, t bigint, path string")
    got = {r.line_id: r.session_start for r in S.sessionize(df, length_s).collect()}
    assert len(got) == len(hits)
    expected = brute_force_starts(hits, length_s)
    for i, (host, t, _) in enumerate(hits):
        anchor = dict(expected[host])[t]
        assert got[i] == anchor
        assert 0 <= t - got[i] < length_s
    pages = {(r.host, r.session_start): r.pages for r in S.session_pages(df, length_s).collect()}
    want = defaultdict(set)
    for i, (host, _, path) in enumerate(hits):
        want[(host, got[i])].add(path)
    assert pages == {k: sorted(v) for k, v in want.items()}


def brute_force_idle(hits, idle_s):
    by_host = defaultdict(set)
    for host, t, _ in hits:
        by_host[host].add(t)
    starts = {}
    for host, ts in by_host.items():
        start, prev = None, None
        for t in sorted(ts):
            if prev is None or t - prev >= idle_s:
                start = t
            starts[(host, t)] = start
            prev = t
    return starts


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(hit, min_size=1, max_size=60), st.sampled_from([60, 600, 3600]))
def test_idle_sessions_match_brute_force(spark, hits, idle_s):
    rows = [(i, h, t, p) for i, (h, t, p) in enumerate(hits)]
    df = spark.createDataFrame(rows, "line_id bigint, host string, t bigint, path string")
    got = {r.line_id: r.session_start for r in S.sessionize_idle(df, idle_s).collect()}
    expected = brute_force_idle(hits, idle_s)
    assert got == {i: expected[(h, t)] for i, (h, t, _) in enumerate(hits)}
