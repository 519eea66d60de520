"""The request limit against a plain walk over each host's requests, on made-up requests."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from weblens.operators.limits import rate_limit_replay

MIDNIGHT = 1_710_028_800


def walk(rows, burst, refill_s):
    times = defaultdict(list)
    for host, t in rows:
        times[host].append(t)
    result = set()
    for host, ts in times.items():
        credit, last, rejected = burst * refill_s, min(ts), []
        for t in sorted(ts):
            credit, last = min(credit + t - last, burst * refill_s), t
            if credit >= refill_s:
                credit -= refill_s
            else:
                rejected.append(t)
        result.add((host, len(ts), len(rejected), min(rejected, default=None)))
    return result


@pytest.mark.parametrize("burst, refill_s", [(20, 10), (3, 7), (1, 100)])
def test_equals_a_walk(spark, burst, refill_s):
    draw = random.Random(1)
    rows = [("quiet", MIDNIGHT + 5), ("quiet", MIDNIGHT + 5 * 86_400)]
    # Busy for days without a pause, so that credits are carried over each midnight.
    rows += [("busy", MIDNIGHT - 3000 + 9 * i + draw.randrange(9)) for i in range(25_000)]
    rows += [(f"h{i % 9}", MIDNIGHT + int(draw.gauss(0, 40 * (1 + i % 9) ** 2))) for i in range(3000)]
    requests = spark.createDataFrame(rows, "host string, t long").select("host", F.timestamp_seconds("t").alias("ts"))
    got = rate_limit_replay(requests, burst, refill_s)
    assert {tuple(r) for r in got.collect()} == walk(rows, burst, refill_s)


def test_no_requests(spark):
    assert rate_limit_replay(spark.createDataFrame([], "host string, ts timestamp")).collect() == []
