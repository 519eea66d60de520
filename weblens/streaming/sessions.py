"""Sessions kept up to date from the request feed as it streams in.

Each micro-batch (in ``foreachBatch``):

1. stores the feed events of the batch and finds those no earlier batch
   delivered (see ``weblens.streaming.ingest.new_feed_events``);
2. for every host with new hits, finds its last stored session starting at
   or before its earliest new hit.  Sessions before that one cannot change -
   anchors and idle boundaries only depend on earlier hits - so only the
   host's hits from that start on are sessionized again, and only the days
   of the events table from there on are read.  Late hits, days late if need
   be, can thus move every later session of their host;
3. rewrites the touched buckets of the sessions table, where ``bucket`` is a
   hash of the host, and of a table of per-bucket page-set counts.  A host
   lives in one bucket, so readers add up distinct-host counts across buckets.

Everything written is derived from the stored events, so replaying a batch
after a failure rewrites the same rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weblens.operators import sessions as session_ops
from weblens.operators.feed import FEED_COLUMNS, feed_hits, first_deliveries
from weblens.sources.tables import REQUEST_FEED_SCHEMA, read_parquet_if_exists
from weblens.sources.workspace import checkpoint_dir
from weblens.streaming.ingest import FILES_PER_BATCH, _start, file_stream, new_feed_events

DEFAULT_BUCKETS = 64


def host_bucket(n_buckets: int) -> F.Column:
    return F.pmod(F.xxhash64("host"), F.lit(n_buckets)).cast("int")


def _read_or_none(spark: SparkSession, path: str, buckets: list[int]) -> DataFrame | None:
    table = read_parquet_if_exists(spark, path)
    return None if table is None else table.where(F.col("bucket").isin(buckets))


def _overwrite_buckets(df: DataFrame, path: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("bucket").parquet(path))


class SessionState:
    """Locations of the tables a session stream maintains under one folder."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.events = f"{self.root}/events"
        self.quarantine = f"{self.root}/quarantine"
        self.sessions = f"{self.root}/sessions"
        self.partials = f"{self.root}/page_set_partials"
        self.checkpoint = f"{self.root}/_checkpoint"


def update_sessions(spark: SparkSession, new_hits: DataFrame, state: SessionState,
                    sessionize: Callable[[DataFrame], DataFrame], n_buckets: int) -> None:
    """Bring the session tables up to date with hits whose events are already stored."""
    touched = (new_hits.groupBy("host").agg(F.min("t").alias("t_new"))
               .withColumn("bucket", host_bucket(n_buckets)).cache())
    # At most n_buckets values, used to prune partitions.
    buckets = [r.bucket for r in touched.select("bucket").distinct().collect()]
    if not buckets:
        touched.unpersist()
        return
    old = _read_or_none(spark, state.sessions, buckets)
    if old is None:
        redo = touched.withColumn("s0", F.lit(None).cast("bigint"))
        kept = None
    else:
        before = (old.join(touched, ["bucket", "host"])
                  .where(F.col("session_start") <= F.col("t_new"))
                  .groupBy("bucket", "host").agg(F.max("session_start").alias("s0")))
        redo = touched.join(before, ["bucket", "host"], "left")
        marked = old.join(redo.select("bucket", "host", "s0", F.lit(True).alias("touched")),
                          ["bucket", "host"], "left")
        kept = (marked.where(F.col("touched").isNull() | (F.col("session_start") < F.col("s0")))
                .drop("s0", "touched"))
    # Hits needed start at the kept session start, or at the earliest new hit when the
    # host has no session before it; older days of the events table are not read.
    redo = redo.select("host", "s0", F.coalesce("s0", "t_new").alias("lb")).cache()
    first_day = redo.agg(F.min(F.floor(F.col("lb") / F.lit(86_400)).cast("int"))).first()[0]
    stored = spark.read.parquet(state.events).where(F.col("day") >= F.date_from_unix_date(F.lit(first_day)))
    deliveries = stored.join(redo.select("host"), "host", "left_semi").select(*FEED_COLUMNS)
    again = (feed_hits(first_deliveries(deliveries)).join(redo.select("host", "lb"), "host")
             .where(F.col("t") >= F.col("lb"))
             .select("host", "t", "path"))
    fresh = sessionize(again).withColumn("bucket", host_bucket(n_buckets))
    content = fresh if kept is None else kept.select(*fresh.columns).unionByName(fresh)
    content = content.checkpoint()
    _overwrite_buckets(content, state.sessions)
    partials = content.groupBy("bucket", "pages").agg(
        F.count(F.lit(1)).alias("n_occurrences"), F.count_distinct("host").alias("n_hosts"))
    _overwrite_buckets(partials, state.partials)
    touched.unpersist()
    redo.unpersist()


def _stream_sessions(spark: SparkSession, source_dir: str, state_dir: str,
                     sessionize: Callable[[DataFrame], DataFrame], n_buckets: int,
                     available_now: bool, processing_time: str | None,
                     files_per_batch: int) -> StreamingQuery:
    checkpoint_dir(spark)
    state = SessionState(state_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        events = new_feed_events(spark, batch, batch_id, state.events, state.quarantine)
        update_sessions(spark, feed_hits(events), state, sessionize, n_buckets)

    return _start(file_stream(spark, REQUEST_FEED_SCHEMA, source_dir, files_per_batch), handle, state.checkpoint,
                  available_now, processing_time)


def stream_anchored_sessions(spark: SparkSession, source_dir: str, state_dir: str,
                             length_s: int = 3600, n_buckets: int = DEFAULT_BUCKETS,
                             available_now: bool = True,
                             processing_time: str | None = None,
                             files_per_batch: int = FILES_PER_BATCH) -> StreamingQuery:
    """Maintain anchored sessions ``(host, session_start, pages)`` of the feed.

    Also keeps the running page-set popularity (``read_popularity``).
    """
    return _stream_sessions(spark, source_dir, state_dir,
                            lambda hits: session_ops.session_pages(hits, length_s),
                            n_buckets, available_now, processing_time, files_per_batch)


def stream_idle_sessions(spark: SparkSession, source_dir: str, state_dir: str,
                         idle_s: int = 3600, n_buckets: int = DEFAULT_BUCKETS,
                         available_now: bool = True,
                         processing_time: str | None = None,
                         files_per_batch: int = FILES_PER_BATCH) -> StreamingQuery:
    """Maintain inactivity sessions ``(host, session_start, last_t, pages, n_hits)`` of the feed."""
    return _stream_sessions(spark, source_dir, state_dir,
                            lambda hits: session_ops.idle_sessions(hits, idle_s),
                            n_buckets, available_now, processing_time, files_per_batch)


def read_sessions(spark: SparkSession, state_dir: str) -> DataFrame:
    """The sessions table a session stream maintains."""
    return spark.read.parquet(SessionState(state_dir).sessions).drop("bucket")


def read_popularity(spark: SparkSession, state_dir: str) -> DataFrame:
    """Running counts ``(pages, n_occurrences, n_hosts)`` over the maintained sessions."""
    return spark.read.parquet(SessionState(state_dir).partials).groupBy("pages").agg(
        F.sum("n_occurrences").alias("n_occurrences"), F.sum("n_hosts").alias("n_hosts"))
