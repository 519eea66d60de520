"""A host holding a third of all hits, and the shape of the physical plans."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from weblens.operators import sessions as S
from weblens.plans import queries

SPAN = 8 * 7 * 86_400
BASE = 1_707_000_000


@pytest.fixture(scope="module")
def skewed_hits(spark):
    """300k made-up hits; host 'hot' has every third one, densely packed in time."""
    ids = spark.range(300_000)
    hot = F.col("id") % 3 == 0
    return ids.select(
        F.col("id").alias("line_id"),
        F.when(hot, F.lit("hot")).otherwise(F.concat(F.lit("h"), (F.col("id") % 997).cast("string"))).alias("host"),
        (F.lit(BASE) + F.when(hot, (F.col("id") * 7) % (SPAN // 4))
         .otherwise((F.col("id") * 7919) % SPAN)).alias("t"),
        F.concat(F.lit("/p"), (F.col("id") % 53).cast("string")).alias("path"),
    )


def walk(times, length_s):
    anchor, out = None, {}
    for t in sorted(set(times)):
        if anchor is None or t >= anchor + length_s:
            anchor = t
        out[t] = anchor
    return out


def test_hot_host_sessions_match_a_walk(skewed_hits):
    assigned = S.sessionize(skewed_hits, 3600).select("host", "t", "session_start").collect()
    assert len(assigned) == 300_000
    by_host = defaultdict(list)
    for r in assigned:
        by_host[r.host].append((r.t, r.session_start))
    for host in ["hot", "h1", "h500"]:
        expected = walk([t for t, _ in by_host[host]], 3600)
        assert all(expected[t] == s for t, s in by_host[host])
    pages = S.session_pages(skewed_hits, 3600)
    n_hot = pages.where(F.col("host") == "hot").count()
    assert n_hot == len(set(walk([t for t, _ in by_host["hot"]], 3600).values()))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_raw_hits_never_shuffle_on_host_alone(spark, sf001):
    """A shuffle keyed on the host alone must carry map-side combined rows, not raw hits."""
    lines = _plan(queries.session_pages(spark, sf001)).splitlines()
    host_only = [i for i, line in enumerate(lines)
                 if re.search(r"Exchange hashpartitioning\(host#\d+, \d+\)", line)]
    assert host_only
    for i in host_only:
        assert "partial_" in lines[i + 1], "\n".join(lines[i:i + 3])


@pytest.mark.parametrize("name", ["report_first_sessions", "hourly_traffic_by_class"])
def test_hits_are_reduced_before_they_meet_host_tables(spark, sf001, name):
    """Below each shuffle on the host alone an aggregate comes before any scan or parsing."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        lines = _plan(getattr(queries, name)(spark, sf001)).splitlines()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    shuffles = [i for i, line in enumerate(lines) if re.search(r"Exchange hashpartitioning\(host#\d+, \d+\)", line)]
    assert shuffles
    for i in shuffles:
        below = next(line for line in lines[i + 1:] if re.search("Aggregate|FileScan|Generate", line))
        assert "Aggregate" in below, "\n".join(lines[i:i + 6])


@pytest.mark.parametrize("name", ["sessionize", "session_pages", "report_sessions",
                                  "sessionize_idle", "unified_sessions", "ingest_access_log"])
def test_no_python_in_plans(spark, sf001, name):
    plan = _plan(getattr(queries, name)(spark, sf001))
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_scans_read_only_the_columns_needed(spark, sf001):
    plan = _plan(queries.distinct_hosts(spark, sf001))
    assert re.findall(r"ReadSchema: struct<(.*?)>", plan) == ["value:string"]


@pytest.mark.parametrize("name", ["session_pages"])
def test_hits_are_shuffled_once_for_their_sessions(spark, sf001, name):
    """Paths meet the session starts in one shuffle, not in one by path and another by bucket."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(getattr(queries, name)(spark, sf001))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert len(re.findall(r"Exchange hashpartitioning\(host#\d+, bucket#\d+L?, \d+\)", plan)) == 2, plan
    assert not re.search(r"Exchange hashpartitioning\([^)]*path#\d+", plan), plan
