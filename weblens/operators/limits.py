"""Replay the access log against a request limit, to see whom it would turn away."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weblens.functions.parsing import epoch_seconds, time_bucket

DAY_S = 86_400
_OUTCOMES = "host string, day long, n long, outcomes array<struct<upto: long, credit: long, rejected: long, first: long>>"


def replay(seconds: list[tuple[int, int]], before: int, credit: int, full: int, cost: int) -> tuple[int, int, int | None]:
    """The credit left, the rejected requests and the first second with one, after requests ``(second, number)`` in order."""
    rejected, first = 0, None
    for t, n in seconds:
        credit, before = min(credit + t - before, full), t
        served = min(credit // cost, n)
        credit -= served * cost
        if served < n:
            rejected += n - served
            first = t if first is None else first
    return credit, rejected, first


def replay_day(day: int, seconds: list[tuple[int, int]], full: int, cost: int) -> list[dict]:
    """What a day's requests lead to from every credit it may begin with.

    A pause as long as an empty credit takes to fill makes all later requests independent
    of the beginning, so only those before the first such pause are replayed from each
    credit.  Neighbouring credits with the same outcome share an entry, which names the
    greatest of them.
    """
    midnight = day * DAY_S
    times = [midnight, *(t for t, _ in seconds)]
    pause = next((i for i in range(len(seconds)) if times[i + 1] - times[i] >= full), len(seconds))
    head, rest = seconds[:pause], seconds[pause:]
    later = replay(rest, times[pause], full, full, cost)
    outcomes = []
    for start in range(full + 1) if head else [full]:
        credit, rejected, first = replay(head, midnight, start, full, cost)
        if rest:
            credit, rejected, first = later[0], rejected + later[1], later[2] if first is None else first
        credit = min(credit + midnight + DAY_S - times[-1], full)
        outcome = {"upto": start, "credit": credit, "rejected": rejected, "first": first}
        if outcomes and outcomes[-1] | {"upto": start} == outcome:
            outcomes.pop()
        outcomes.append(outcome)
    return outcomes


def rate_limit_replay(requests: DataFrame, burst: int = 20, refill_s: int = 10) -> DataFrame:
    """``(host, n_requests, n_rejected, first_rejected_t)`` under a limit for each host.

    ``requests`` has ``host`` and ``ts``.  The limit lets ``burst`` requests pass at
    once and one more every ``refill_s`` seconds; a rejected request costs nothing.

    Whether a request passes depends on all before it, but only through the host's
    credit, which takes few values.  So each day of a host is replayed on its own from
    every credit it may begin with, and the days are then put together.  The busiest
    host is thereby spread over its days, and no row holds its requests.
    """
    full = burst * refill_s
    t = epoch_seconds(F.col("ts"))
    seconds = requests.select("host", t.alias("t")).groupBy(
        "host", time_bucket(F.col("t"), DAY_S).alias("day"), "t").agg(F.count(F.lit(1)).alias("n"))
    ordered = seconds.repartition("host", "day").sortWithinPartitions("host", "day", "t")

    def replay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held = None, []

        def finished() -> dict:
            return {"host": current[0], "day": current[1], "n": sum(n for _, n in held),
                    "outcomes": replay_day(current[1], held, full, refill_s)}

        for batch in batches:
            done = []
            for host, day, second, n in zip(*(column.to_pylist() for column in batch.columns)):
                if (host, day) != current:
                    if held:
                        done.append(finished())
                    current, held = (host, day), []
                held.append((second, n))
            yield pa.RecordBatch.from_pylist(done, schema)
        if held:
            yield pa.RecordBatch.from_pylist([finished()], schema)

    number = pa.int64()
    outcome = pa.struct([(name, number) for name in ("upto", "credit", "rejected", "first")])
    schema = pa.schema([("host", pa.string()), ("day", number), ("n", number), ("outcomes", pa.list_(outcome))])
    days = ordered.mapInArrow(replay, _OUTCOMES).groupBy("host").agg(
        F.sum("n").alias("n_requests"), F.array_sort(F.collect_list(F.struct("day", "outcomes"))).alias("days"))

    def add_day(so_far, today):
        idle = (today["day"] - so_far["next_day"]) * DAY_S
        credit = F.least(so_far["credit"] + idle, F.lit(full).cast("long"))
        result = F.filter(today["outcomes"], lambda o: o["upto"] >= credit)[0]
        return F.struct((today["day"] + 1).alias("next_day"), result["credit"].alias("credit"),
                        (so_far["rejected"] + result["rejected"]).alias("rejected"),
                        F.coalesce(so_far["first"], result["first"]).alias("first"))

    start = F.struct(F.col("days")[0]["day"].alias("next_day"), F.lit(full).cast("long").alias("credit"),
                     F.lit(0).cast("long").alias("rejected"), F.lit(None).cast("long").alias("first"))
    total = days.select("host", "n_requests", F.aggregate("days", start, add_day).alias("total"))
    return total.select("host", "n_requests", F.col("total.rejected").alias("n_rejected"),
                        F.col("total.first").alias("first_rejected_t"))
