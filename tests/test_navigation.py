"""Sources, click depths and next pages, on made-up log lines and on the given tables."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from weblens.operators import navigation, visits
from weblens.plans import queries
from weblens.sources.tables import read_table

SITE = "www.site.example"


def line(host, second, path, referer="-", agent="A"):
    clock = f"{10 + second // 3600}:{second // 60 % 60:02}:{second % 60:02}"
    return (second, f'{host} - - [11/Mar/2024:{clock} +0100] "GET {path} HTTP/1.1" 200 5 "{referer}" "{agent}"')


def table(spark, lines):
    return spark.createDataFrame(lines, "line_id long, value string")


def test_sessions_take_their_earliest_source(spark):
    lines = table(spark, [
        line("a", 0, "/"), line("a", 5, "/x", "HTTPS://Find.Example:80/?q=a"), line("a", 6, "/y", "http://other.example"),
        line("a", 4000, "/", f"http://{SITE}/x"), line("a", 4001, "/"),
        line("b", 9, "/", "android-app://b.example/"), line("b", 9, "/", "android-app://a.example/"),
        line("c", 1, "/", f"http://{SITE}.evil.example/"), line("c", 2, "/", "no address"), line("d", 1, "/", "http:///x"),
        line("c", 9000, "/", "http://find.example#top")])
    assert {tuple(r) for r in navigation.traffic_sources(lines, SITE).collect()} == {
        ("find.example", 2, 2, 1, 4), ("-", 2, 2, 1, 3), ("a.example", 1, 1, 1, 2), (f"{SITE}.evil.example", 1, 1, 1, 2)}


def test_sources_add_up(spark, odd_tables):
    rows = queries.traffic_sources(spark, odd_tables).collect()
    hits = visits.hits_with_quoted(read_table(spark, odd_tables, "combined_lines"))
    assert sum(r.n_hits for r in rows) == hits.count()
    assert sum(r.n_new_hosts for r in rows) == hits.select("host").distinct().count()
    assert all(r.n_new_hosts <= r.n_hosts <= r.n_sessions <= r.n_hits for r in rows)


def test_depths_along_a_long_chain(spark):
    links = [("/", "/0"), *((f"/{i}", f"/{i + 1}") for i in range(9)), ("/", "/3"), ("/9", "/"), ("/alone", "/island"), ("/island", "/alone")]
    lines = table(spark, [line("a", i, to, f"http://{SITE}{start}") for i, (start, to) in enumerate(links)] + [line("a", 99, "/typed")])
    got = {r.path: r.clicks for r in navigation.page_click_depth(lines, SITE).collect()}
    assert got == {"/": 0, "/0": 1, "/1": 2, "/2": 3, **{f"/{i}": i - 2 for i in range(3, 10)},
                   "/island": None, "/alone": None, "/typed": None}
    assert navigation.page_click_depth(table(spark, []), SITE).collect() == []


def test_depths_by_breadth_first_search(spark, odd_tables):
    links = defaultdict(set)
    for r in queries.referer_transitions(spark, odd_tables).collect():
        links[r.from_path].add(r.to_path)
    depth, last = {"/": 0}, ["/"]
    while last:
        last = [to for to in {to for page in last for to in links[page]} if to not in depth and not depth.update({to: None})]
        depth.update(dict.fromkeys(last, max(d for d in depth.values() if d is not None) + 1))
    paths = {r.path for r in visits.hits_with_quoted(read_table(spark, odd_tables, "combined_lines")).collect()}
    rows = queries.page_click_depth(spark, odd_tables).collect()
    assert len(rows) == len(paths) and {r.path: r.clicks for r in rows} == {p: depth.get(p) for p in paths}


def test_following_pages_cross_spans_but_not_visitors(spark):
    views = spark.createDataFrame([
        ("h", "A", 3599, "/a"), ("h", "A", 3601, "/b"), ("h", "A", 3601, "/c"), ("h", "B", 3600, "/x"),
        ("h", "A", 7201, "/d"), ("h", "A", 10_800, "/e")], "host string, agent string, t long, path string")
    got = {tuple(r) for r in navigation.following_pages(views, 3600).collect()}
    assert got == {("/a", "/b", 1), ("/a", "/c", 1), ("/d", "/e", 1)}


def test_next_pages_beat_the_most_viewed(spark, data_root):
    tables, until = f"{data_root}/sf0.1", queries.LEARN_UNTIL
    lines = read_table(spark, tables, "combined_lines")
    predicted = {r.line_id: r.next_pages for r in queries.next_page_predictor(spark, tables).collect()}
    pages = {r.from_path for r in queries.referer_transitions(spark, tables).select("from_path").distinct().collect()}
    visitors, popular = defaultdict(list), Counter()
    for r in visits.hits_with_quoted(lines, agent=3).where(F.col("path").isin(*pages)).collect():
        if r.t < until:
            popular[r.path] += 1
        else:
            visitors[r.host, r.agent or "-"].append((r.t, r.path, r.line_id))
    assert set(predicted) == {i for views in visitors.values() for _, _, i in views}
    assert all(len(set(p)) == 5 and pages.issuperset(p) for p in predicted.values())
    most_viewed = {p for p, _ in popular.most_common(5)}
    judged = right = plain = 0
    for views in visitors.values():
        for t, _, line_id in views:
            later = min((u for u, _, _ in views if t < u < t + 3600), default=None)
            if later is not None:
                followed = {p for u, p, _ in views if u == later}
                judged, right, plain = judged + 1, right + bool(followed & set(predicted[line_id])), plain + bool(followed & most_viewed)
    print(judged, right, plain)
    assert judged >= 1000 and right >= 1.15 * plain
