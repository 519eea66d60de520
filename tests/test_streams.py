"""Streams: files in any order, a stop and a restart, and the tables equal the batch results."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from weblens.operators import behaviours, feed, ingest, sessions
from weblens.sources.tables import read_log_lines, read_request_feed
from weblens.streaming import ingest as stream_ingest
from weblens.streaming import sessions as stream_sessions


def rows(df) -> Counter:
    return Counter(spark_rows(df))


def land_unordered(df, landing: str, start) -> None:
    """Four files that each mix all times, two before a restart and two after it; one file a batch."""
    for half in range(2):
        part = df.where(F.pmod(F.xxhash64(*df.columns), F.lit(2)) == half)
        part.repartition(2).write.mode("append").parquet(landing)
        start().awaitTermination()


@pytest.fixture(scope="module")
def small_feed(spark, data_root):
    return read_request_feed(spark, f"{data_root}/sf0.001")


def test_feed_keeps_the_earliest_delivery(spark, small_feed, scratch):
    paths = [f"{scratch}/{name}" for name in ("landing", "requests", "quarantine", "checkpoint")]
    land_unordered(small_feed, paths[0], lambda: stream_ingest.stream_ingest_request_feed(
        spark, *paths, files_per_batch=1))
    assert rows(stream_ingest.read_streamed_feed(spark, paths[1])) == rows(feed.ingest_request_feed(small_feed))
    invalid = feed.validate_feed(small_feed).where("reason is not null")
    assert spark.read.parquet(paths[2]).count() == invalid.count()


@pytest.mark.parametrize("stream, batch", [
    (stream_sessions.stream_anchored_sessions, sessions.session_pages),
    (stream_sessions.stream_idle_sessions, sessions.idle_sessions)])
def test_sessions_move_with_late_hits(spark, small_feed, scratch, stream, batch):
    landing, state = f"{scratch}/landing", f"{scratch}/state"
    land_unordered(small_feed, landing, lambda: stream(spark, landing, state, n_buckets=4, files_per_batch=1))
    want = batch(feed.feed_hits(feed.ingest_request_feed(small_feed)))
    assert rows(stream_sessions.read_sessions(spark, state)) == rows(want)
    assert rows(stream_sessions.read_popularity(spark, state)) == rows(
        behaviours.behaviour_host_counts(want.select("host", "session_start", "pages")))


def test_log_lines(spark, data_root, scratch):
    lines = read_log_lines(spark, f"{data_root}/sf0.001")
    paths = [f"{scratch}/{name}" for name in ("landing", "out", "checkpoint")]
    land_unordered(lines, paths[0], lambda: stream_ingest.stream_ingest_log_lines(spark, *paths))
    want = ingest.classify_lines(lines).where("kind = 'request'").select(*ingest.REQUEST_COLUMNS)
    assert rows(stream_ingest.read_streamed_requests(spark, paths[1])) == rows(want)


def test_log_lines_without_a_request(spark, data_root, scratch):
    lines = read_log_lines(spark, f"{data_root}/sf0.001").limit(5).withColumn("value", F.lit("not a request"))
    paths = [f"{scratch}/{name}" for name in ("landing", "out", "checkpoint")]
    lines.write.parquet(paths[0])
    stream_ingest.stream_ingest_log_lines(spark, *paths).awaitTermination()
    assert stream_ingest.read_streamed_requests(spark, paths[1]).isEmpty()
