"""Sessions and behaviours on a small hand-built hits table with hand-derived answers.

Host a crosses the one-hour boundary on both sides and shows one page set in
different orders; b has hits 2400 s apart (two anchored sessions, one idle
session); c tests the strict cooldown; e has duplicate hits.
"""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from weblens.operators import behaviours as B
from weblens.operators import sessions as S

HITS = [
    ("a", 0, "/x"), ("a", 10, "/y"), ("a", 20, "/x"), ("a", 3599, "/y"), ("a", 3600, "/y"),
    ("a", 3700, "/x"), ("a", 400000, "/x"), ("a", 400001, "/y"),
    ("b", 0, "/x"), ("b", 2400, "/y"), ("b", 4800, "/z"), ("b", 7200, "/z"),
    ("c", 100, "/z"), ("c", 385100, "/z"), ("c", 388700, "/z"),
    ("e", 5, "/w"), ("e", 5, "/w"),
]

SESSIONS = {
    ("a", 0): ["/x", "/y"], ("a", 3600): ["/x", "/y"], ("a", 400000): ["/x", "/y"],
    ("b", 0): ["/x", "/y"], ("b", 4800): ["/z"],
    ("c", 100): ["/z"], ("c", 385100): ["/z"], ("c", 388700): ["/z"],
    ("e", 5): ["/w"],
}


@pytest.fixture(scope="module")
def hits(spark):
    rows = [(i + 1, h, t, p) for i, (h, t, p) in enumerate(HITS)]
    return spark.createDataFrame(rows, "line_id bigint, host string, t bigint, path string")


@pytest.fixture(scope="module")
def sessions(hits):
    cached = S.session_pages(hits, 3600).cache()
    yield cached
    cached.unpersist()


def test_session_pages(sessions):
    got = {(r.host, r.session_start): r.pages for r in sessions.collect()}
    assert got == SESSIONS


def test_sessionize_assigns_each_hit(hits):
    got = {r.line_id: r.session_start for r in S.sessionize(hits, 3600).collect()}
    assert len(got) == len(HITS)
    assert [got[i] for i in range(1, 9)] == [0, 0, 0, 0, 3600, 3600, 400000, 400000]
    assert [got[i] for i in range(9, 13)] == [0, 0, 4800, 4800]


def test_details(sessions):
    d = {(r.host, r.session_start): (r.session_no, r.n_sessions, r.gap_s, r.n_pages)
         for r in S.session_details(sessions).collect()}
    assert d[("a", 0)] == (1, 3, None, 2)
    assert d[("a", 3600)] == (2, 3, 3600, 2)
    assert d[("a", 400000)] == (3, 3, 396400, 2)
    assert d[("b", 4800)] == (2, 2, 4800, 1)
    assert d[("c", 385100)] == (2, 3, 385000, 1)
    assert d[("c", 388700)] == (3, 3, 3600, 1)
    assert d[("e", 5)] == (1, 1, None, 1)


def test_cooldown_is_strict_and_runs_from_last_kept(sessions):
    kept = {(r.host, r.session_start) for r in S.behaviour_cooldown(S.session_details(sessions)).collect()}
    assert kept == set(SESSIONS) - {("a", 3600), ("c", 385100)}


def test_long_gaps(sessions):
    kept = {(r.host, r.session_start) for r in S.long_gap_sessions(S.session_details(sessions), 3600).collect()}
    assert kept == set(SESSIONS) - {("a", 3600), ("c", 388700)}


def test_novel_sessions(sessions):
    kept = {(r.host, r.session_start) for r in S.novel_sessions(sessions).collect()}
    assert kept == {("a", 0), ("b", 0), ("b", 4800), ("c", 100), ("e", 5)}


def test_idle_sessions(hits):
    starts = {(r.host, r.session_start) for r in S.idle_sessions(hits, 3600).collect()}
    assert starts == {("a", 0), ("a", 400000), ("b", 0), ("c", 100), ("c", 385100), ("c", 388700), ("e", 5)}


def test_first_sessions(hits):
    got = {r.host: (r.session_start, r.pages) for r in S.first_sessions(hits, 86400).collect()}
    assert got == {"a": (0, ["/x", "/y"]), "b": (0, ["/x", "/y", "/z"]), "c": (100, ["/z"]), "e": (5, ["/w"])}


def test_host_timeline_keeps_repeats(hits):
    got = {r.host: [(h.t, h.path) for h in r.hits] for r in S.host_timeline(hits).collect()}
    assert got["e"] == [(5, "/w"), (5, "/w")]
    assert got["b"] == [(0, "/x"), (2400, "/y"), (4800, "/z"), (7200, "/z")]


def test_distinct_hosts(hits):
    assert S.distinct_hosts(hits).collect()[0].n_hosts == 4


def test_full_report(sessions):
    got = {(r.host, tuple(r.pages)): (r.n_sessions, r.n_repeats, r.hosts)
           for r in B.host_behaviour_report(sessions).collect()}
    assert got == {
        ("a", ("/x", "/y")): (3, 3, ["a", "b"]),
        ("b", ("/x", "/y")): (2, 1, ["a", "b"]),
        ("b", ("/z",)): (2, 1, ["b", "c"]),
        ("c", ("/z",)): (3, 3, ["b", "c"]),
        ("e", ("/w",)): (1, 1, ["e"]),
    }
    counted = {(r.host, tuple(r.pages)): r.n_hosts
               for r in B.host_behaviour_report(sessions, with_hosts=False).collect()}
    assert counted[("a", ("/x", "/y"))] == 2 and counted[("e", ("/w",))] == 1


def test_popularity(sessions):
    got = {tuple(r.pages): (r.n_occurrences, r.hosts) for r in B.behaviour_popularity(sessions).collect()}
    assert got == {("/x", "/y"): (4, ["a", "b"]), ("/z",): (4, ["b", "c"]), ("/w",): (1, ["e"])}


def test_running_hosts(sessions):
    got = {(r.host, r.session_start): (r.occurrence_no, r.hosts_so_far)
           for r in B.behaviour_running_hosts(sessions).collect()}
    assert got[("a", 400000)] == (2, ["a"])
    assert got[("b", 0)] == (3, ["a", "b"])
    assert got[("b", 4800)] == (0, ["b"])
    assert got[("c", 388700)] == (3, ["b", "c"])


def test_profiles(hits):
    day = S.session_pages(hits, 86400)
    got = {r.host: [(tuple(b.pages), b.n_repeats) for b in r.behaviours]
           for r in B.host_profile(B.host_behaviour_counts(day)).collect()}
    assert got == {"a": [(("/x", "/y"), 2)], "b": [(("/x", "/y", "/z"), 1)], "c": [(("/z",), 2)], "e": [(("/w",), 1)]}


def test_transitions(sessions):
    got = {(tuple(r.from_pages), tuple(r.to_pages)): (r.n_transitions, r.n_hosts)
           for r in B.behaviour_transitions(sessions).collect()}
    assert got == {(("/x", "/y"), ("/x", "/y")): (2, 1), (("/x", "/y"), ("/z",)): (1, 1), (("/z",), ("/z",)): (2, 1)}
    assert sum(n for n, _ in got.values()) == len(SESSIONS) - 4


def test_reordering_and_repeating_hits_change_nothing(spark, hits, sessions):
    doubled = hits.unionByName(hits).repartition(7)
    again = {(r.host, r.session_start): r.pages for r in S.session_pages(doubled, 3600).collect()}
    assert again == SESSIONS


def test_single_window_operators(sessions):
    numbered = {(r.host, r.session_start): r.session_no for r in S.session_number(sessions, base=0).collect()}
    assert numbered[("a", 0)] == 0 and numbered[("a", 400000)] == 2
    counted = {r.host: r.n_sessions for r in S.session_count(sessions).collect()}
    assert counted == {"a": 3, "b": 2, "c": 3, "e": 1}
    gaps = {(r.host, r.session_start): r.gap_s for r in S.session_gaps(sessions, first_gap="epoch").collect()}
    assert gaps[("c", 100)] == 100 and gaps[("a", 3600)] == 3600
    pages = {(r.host, r.session_start): r.n_pages for r in S.session_page_count(sessions).collect()}
    assert pages[("a", 0)] == 2 and pages[("e", 5)] == 1


def greedy_walk(sessions) -> set:
    """``(host, session_start)`` kept by walking each host's sessions in order."""
    by_host = defaultdict(list)
    for r in sessions.collect():
        by_host[r.host].append((r.session_start, r.pages))
    kept = set()
    for host, rows in by_host.items():
        seen = set()
        for start, pages in sorted(rows):
            if not seen.intersection(pages):
                kept.add((host, start))
                seen.update(pages)
    return kept


def test_novel_sessions_match_a_greedy_walk(spark, sf001):
    from weblens.plans import queries

    got = {(r.host, r.session_start) for r in queries.novel_sessions(spark, sf001).collect()}
    assert got == greedy_walk(queries.log_sessions(spark, sf001))


def test_novel_sessions_of_a_busy_host(spark):
    """One made-up host holds a third of all sessions, some of them linked in long chains."""
    n = F.col("id")
    page = [F.concat(F.lit("/"), (F.pmod(F.xxhash64(n, F.lit(i)), F.lit(400))).cast("string")) for i in range(3)]
    sessions = spark.range(3000).select(
        F.when(n % 3 == 0, "busy").otherwise(F.concat(F.lit("h"), n % 97)).alias("host"),
        (n * 3600).alias("session_start"), F.array_sort(F.array_distinct(F.array(*page))).alias("pages"))
    got = [(r.host, r.session_start) for r in S.novel_sessions(sessions).collect()]
    assert len(got) == len(set(got)) and set(got) == greedy_walk(sessions)


def test_novel_sessions_of_no_sessions(spark):
    nothing = spark.createDataFrame([], "host string, session_start long, pages array<string>")
    assert S.novel_sessions(nothing).collect() == []


def test_novel_sessions_in_a_long_chain(spark):
    """Each session shares a page with the next one only, so every second one stays."""
    n = F.col("id")
    page = lambda i: F.concat(F.lit("/"), i.cast("string"))
    sessions = spark.range(1344).select(F.lit("h").alias("host"), (n * 3600).alias("session_start"),
                                        F.array(page(n), page(n + 1)).alias("pages"))
    got = sorted(r.session_start for r in S.novel_sessions(sessions).collect())
    assert got == list(range(0, 1344 * 3600, 7200))
