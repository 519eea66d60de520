"""Mining operators against brute force on small sessions, and the classifier on held-out hosts."""

from __future__ import annotations

from itertools import combinations

import pytest
from pyspark.sql import functions as F

from weblens.operators import mining
from weblens.plans import queries

# Made-up sessions of five hosts.
SESSIONS = [
    ("h1", 1, ["/a", "/b", "/c"]), ("h1", 2, ["/a", "/b"]), ("h2", 1, ["/a", "/b"]),
    ("h2", 2, ["/a"]), ("h3", 1, ["/b", "/c"]), ("h3", 2, ["/c"]), ("h4", 1, ["/d"]),
    ("h5", 1, ["/a", "/b", "/c"]),
]


@pytest.fixture(scope="module")
def sessions(spark):
    return spark.createDataFrame(SESSIONS, "host string, session_start bigint, pages array<string>")


def brute_itemsets(min_count):
    items = sorted({p for _, _, pages in SESSIONS for p in pages})
    out = {}
    for k in range(1, len(items) + 1):
        for combo in combinations(items, k):
            c = sum(1 for _, _, pages in SESSIONS if set(combo) <= set(pages))
            if c >= min_count:
                out[combo] = c
    return out


def test_frequent_page_sets_match_brute_force(sessions):
    got = {tuple(r.items): (r.n_sessions, r.support)
           for r in mining.frequent_page_sets(sessions, min_support=0.25).collect()}
    want = brute_itemsets(2)
    assert {k: v[0] for k, v in got.items()} == want
    assert all(abs(s - n / len(SESSIONS)) < 1e-12 for n, s in got.values())


@pytest.fixture
def counted_sessions(spark, sessions):
    """The sessions with a null and an empty one, and a counter of how many were computed."""
    computed = spark.sparkContext.accumulator(0)

    @F.udf("array<string>")
    def count(pages):
        computed.add(1)
        return pages

    odd = spark.createDataFrame([("h6", 1, None), ("h6", 2, [])], sessions.schema)
    rows = sessions.union(odd)
    return rows.withColumn("pages", count.asNondeterministic()("pages")), computed


def test_sessions_are_computed_once_for_frequent_page_sets(counted_sessions):
    rows, computed = counted_sessions
    got = mining.frequent_page_sets(rows, min_support=0.25).collect()
    assert computed.value == len(SESSIONS) + 2
    # Sessions without pages count towards all sessions.
    assert {tuple(r.items): r.n_sessions for r in got} == brute_itemsets(3)
    assert all(abs(r.support - r.n_sessions / (len(SESSIONS) + 2)) < 1e-12 for r in got)


def test_association_rules_match_brute_force(sessions):
    freq = brute_itemsets(2)
    want = {}
    for items, count in freq.items():
        for consequent in items:
            antecedent = tuple(x for x in items if x != consequent)
            if antecedent and count / freq[antecedent] >= 0.5:
                want[(antecedent, consequent)] = count / freq[antecedent]
    got = {(tuple(r.antecedent), r.consequent): r.confidence
           for r in mining.page_association_rules(sessions, 0.25, 0.5).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-12 for k in want)


def test_sessions_are_computed_once_for_association_rules(counted_sessions):
    rows, computed = counted_sessions
    got = {(tuple(r.antecedent), r.consequent): r for r in mining.page_association_rules(rows, 0.25, 0.5).collect()}
    assert computed.value == len(SESSIONS) + 2
    freq = brute_itemsets(3)
    assert got.keys() == {(tuple(x for x in items if x != c), c) for items in freq for c in items if len(items) > 1}
    # A session without a list of pages does not count here, an empty one does.
    assert all(abs(r.support - freq[tuple(sorted((*a, c)))] / (len(SESSIONS) + 1)) < 1e-12 for (a, c), r in got.items())


def test_components_link_through_shared_multi_page_sets(sessions):
    got = {r.host: r.component for r in mining.behaviour_host_components(sessions).collect()}
    # h1-h2 share (/a /b); h1-h5 share (/a /b /c); h3's only multi-page set (/b /c) is its own.
    assert got == {"h1": "h1", "h2": "h1", "h5": "h1", "h3": "h3", "h4": "h4"}


def test_similar_pairs_are_exact(spark):
    rows = []
    base = [f"/p{i}" for i in range(12)]
    for host, paths in {"a": base, "b": base[:10], "c": base[:6] + ["/q1", "/q2", "/q3", "/q4"],
                        "d": base[:9]}.items():
        rows += [(host, i, p) for i, p in enumerate(paths)]
    hits = spark.createDataFrame(rows, "host string, t bigint, path string")
    got = {(r.host_a, r.host_b): round(r.jaccard, 6) for r in mining.similar_host_pairs(hits).collect()}
    assert got == {("a", "b"): round(10 / 12, 6)}   # d has 9 paths and takes no part


def test_frequent_page_sets_law(spark, sf001):
    got = {tuple(r.items): r.n_sessions for r in queries.frequent_page_sets(spark, sf001).collect()}
    for items, n in got.items():
        for k in range(1, len(items)):
            for sub in combinations(items, k):
                assert got[sub] >= n


def test_clusters_group_hosts_with_the_same_behaviour(spark):
    # Made-up sessions: two families of hosts with disjoint page sets.
    rows = [(f"a{i}", j, ["/news", "/sport", "/img/a.gif"]) for i in range(6) for j in range(3)]
    rows += [(f"b{i}", j, ["/shop", "/cart", "/pay"]) for i in range(6) for j in range(2)]
    sessions = spark.createDataFrame(rows, "host string, session_start bigint, pages array<string>")
    got = {r.host: (r.cluster, r.n_sessions) for r in mining.host_behaviour_clusters(sessions, k=2).collect()}
    assert len(got) == 12
    assert len({got[f"a{i}"][0] for i in range(6)}) == 1 and len({got[f"b{i}"][0] for i in range(6)}) == 1
    assert got["a0"][0] != got["b0"][0] and got["a0"][1] == 3 and got["b0"][1] == 2


def test_frequent_sets_and_rules_match_apriori_on_real_sessions(spark, sf001):
    from math import ceil

    baskets = [frozenset(r.pages) for r in queries.log_sessions(spark, sf001).collect()]
    min_count = ceil(0.01 * len(baskets))
    frequent, level = {}, {frozenset([p]) for b in baskets for p in b}
    while level:
        counts = {c: sum(1 for b in baskets if c <= b) for c in level}
        kept = {c: n for c, n in counts.items() if n >= min_count}
        frequent.update(kept)
        items = sorted({p for c in kept for p in c})
        level = {c | {p} for c in kept for p in items if p not in c}
        level = {c for c in level if all(c - {p} in kept for p in c)}
    got = {frozenset(r.items): r.n_sessions for r in queries.frequent_page_sets(spark, sf001).collect()}
    assert got == frequent
    rules = {}
    for items, n in frequent.items():
        for consequent in items:
            antecedent = items - {consequent}
            if antecedent and n / frequent[antecedent] >= 0.5:
                rules[(antecedent, consequent)] = n / frequent[antecedent]
    got_rules = {(frozenset(r.antecedent), r.consequent): r
                 for r in queries.page_association_rules(spark, sf001).collect()}
    assert got_rules.keys() == rules.keys()
    n = len(baskets)
    for (antecedent, consequent), confidence in rules.items():
        r = got_rules[(antecedent, consequent)]
        assert abs(r.confidence - confidence) < 1e-9
        assert abs(r.lift - confidence / (frequent[frozenset([consequent])] / n)) < 1e-9
        assert abs(r.support - frequent[antecedent | {consequent}] / n) < 1e-9
        assert list(r.antecedent) == sorted(antecedent)


def test_a_path_that_every_host_fetched(spark):
    """Made-up hosts that share one path: sizes far apart, and pairs right at the threshold."""
    from weblens.operators import mining

    sets = {f"h{i:02d}": {"/"} | {f"/{(i // 3) * 100 + j}" for j in range(9 + 4 * (i % 3) + 10 * (i // 12))}
            for i in range(36)}
    hits = spark.createDataFrame([(h, p) for h, paths in sets.items() for p in paths], "host string, path string")
    for threshold in (0.6, 1.0):
        want = {(a, b) for a in sets for b in sets
                if a < b and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])}
        got = [(r.host_a, r.host_b) for r in mining.similar_host_pairs(hits, threshold).collect()]
        assert len(got) == len(set(got)) and set(got) == want


def test_hosts_that_share_only_their_rarest_paths_are_not_compared(spark):
    """Made-up hosts in groups with three rare paths in common: no pair of them is worth counting paths for."""
    sets = {f"h{i:03d}": [f"/rare{i // 10}-{j}" for j in range(3)] + [f"/own{(i * 7 + j * 11) % 40}" for j in range(12)]
            for i in range(200)}
    sets["twin"] = sets["h000"]
    hits = spark.createDataFrame([(h, p) for h, paths in sets.items() for p in paths], "host string, path string")
    pairs = mining.similar_host_pairs(hits)
    want = {(a, b) for a in sets for b in sets if a < b
            and len(set(sets[a]) & set(sets[b])) >= 0.6 * len(set(sets[a]) | set(sets[b]))}
    assert {(r.host_a, r.host_b) for r in pairs.collect()} == want and ("h000", "twin") in want
    plan = pairs._jdf.queryExecution().optimizedPlan().toString()
    assert "bit_count" in next(line for line in plan.splitlines() if "Join Inner" in line and "host#" in line and "<" in line)
