"""Referers, agents, cohorts and concurrent sessions on made-up log lines and hits."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import numpy as np
import pytest

from weblens.operators import visits

SITE = "www.site.example"


def line(host, second, path, tail=""):
    return (f'{host} - - [11/Mar/2024:10:{second // 60:02}:{second % 60:02} +0100] "GET {path} HTTP/1.1" 200 5{tail}',)


def test_referers_of_the_site_only(spark):
    lines = spark.createDataFrame([
        line("a", 1, "/x", f' "http://{SITE}/from?q=\\"1\\"" "agent"'), line("a", 2, "/x", f' "HTTPS://{SITE.upper()}:443/from?q=\\"1\\"" "-"'),
        line("b", 3, "/x", f' "http://{SITE}" "agent"'), line("b", 4, "/x", f' "http://{SITE}.evil.example/from" "agent"'),
        line("b", 5, "/x", ' "-" "agent"'), line("b", 6, "/x"), line("c", 7, "/x", f' "http://{SITE}?a" "agent"'),
    ], "value string")
    assert {tuple(r) for r in visits.referer_transitions(lines, SITE).collect()} == {
        ('/from?q=\\"1\\"', "/x", 2, 1), ("/", "/x", 1, 1), ("?a", "/x", 1, 1)}


def test_agents_behind_a_proxy_are_visitors(spark):
    lines = spark.createDataFrame([
        line("p", 0, "/1", ' "-" "A"'), line("p", 5, "/2", ' "-" "B b "'), line("p", 9, "/3", ' "-" "A"'), line("p", 20, "/4"),
        line("q", 0, "/1", ' "-" "A"')], "value string")
    proxies = spark.createDataFrame([("p",), ("p",), ("r",)], "host string")
    start = int(dt.datetime(2024, 3, 11, 10, tzinfo=dt.timezone.utc).timestamp())
    got = {(r.host, r.agent, r.session_start - start, *r.pages) for r in visits.proxy_agent_sessions(lines, proxies).collect()}
    assert got == {("p", "A", 0, "/1", "/3"), ("p", "B b ", 5, "/2"), ("p", "-", 20, "/4")}


def hits(spark):
    rows = [(f"h{i % 7}", 1_710_000_000 + (i * i * 7919) % 2_000_000, f"/{i % 5}") for i in range(600)]
    return rows, spark.createDataFrame(rows, "host string, t long, path string")


def test_cohorts_by_brute_force(spark):
    rows, table = hits(spark)
    monday = lambda t: (d := dt.datetime.fromtimestamp(t, dt.timezone.utc).date()) - dt.timedelta(d.weekday())
    weeks = defaultdict(set)
    for host, t, _ in rows:
        weeks[host].add(monday(t))
    expected = Counter((min(w), (x - min(w)).days // 7) for w in weeks.values() for x in w)
    got = {(r.cohort_week, r.weeks_since): (r.n_hosts, r.retention) for r in visits.host_retention_cohorts(table).collect()}
    assert got == {k: (n, n / expected[k[0], 0]) for k, n in expected.items()}


def test_peaks_by_brute_force(spark):
    rows, table = hits(spark)
    active = Counter()
    for host in {h for h, _, _ in rows}:
        start = last = None
        for t in [*sorted(t for h, t, _ in rows if h == host), float("inf")]:
            if start is None or t >= start + 3600:
                if start is not None:
                    active.update(range(start, last + 1))
                start = t
            last = t
    best = {}
    for t, n in sorted(active.items()):
        day = dt.date.fromtimestamp(0) + dt.timedelta(t // 86400)
        if n > best.get(day, (0,))[0]:
            best[day] = (n, t)
    got = {r.day: (r.peak_sessions, r.peak_t) for r in visits.peak_concurrent_sessions(table).collect()}
    assert got == best


@pytest.mark.parametrize("dead_ends", [True, False])
def test_link_ranks_solve_their_equations(spark, dead_ends):
    rng = np.random.default_rng(4)
    links = Counter((f"/{a}", f"/{b}") for a, b in zip(rng.integers(0, 30, 300) ** 2 // 30, rng.integers(0, 40, 300)) if a or not dead_ends)
    links |= {("/left", "/image.png"): 3, ("/again", "/again"): 2}  # no page follows; only itself does
    pages = sorted({a for a, _ in links})
    weights = np.array([[links.get((a, b), 0) for b in pages] for a in pages], float)
    out = weights.sum(1, keepdims=True)
    follow = np.where(out > 0, weights / np.where(out > 0, out, 1), 1 / len(pages))
    exact = np.linalg.solve(np.eye(len(pages)) - 0.85 * follow.T, np.full(len(pages), 0.15 / len(pages)))
    rows = spark.createDataFrame([(a, b, n) for (a, b), n in links.items()], "from_path string, to_path string, n_hits long")
    got = {r.path: r["rank"] for r in visits.page_link_rank(rows).collect()}
    assert sorted(got) == pages and sum(got.values()) == pytest.approx(1)
    assert [got[p] for p in pages] == pytest.approx(exact.tolist(), rel=0.01)


def test_no_links_no_ranks(spark):
    nothing = spark.createDataFrame([], "from_path string, to_path string, n_hits long")
    assert visits.page_link_rank(nothing).collect() == []
