"""The typed request feed: validation, de-duplication, quality and hits.

The feed delivers some events more than once, sometimes days later, and a few
rows are invalid.  De-duplication keeps, per ``event_id``, the valid delivery
with the earliest ``received_at`` using ``min_by``, which Spark aggregates
partially on the map side, so a burst of redeliveries never reaches one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weblens.functions.parsing import epoch_seconds, utc_day

FEED_COLUMNS = ["event_id", "host", "ts", "utc_offset", "method", "path", "protocol",
                "status", "bytes", "received_at"]


def trimmed_host() -> Column:
    """The host without leading and trailing ASCII spaces."""
    return F.trim("host")


def invalid_reason() -> Column:
    """Why a feed row is invalid, or null for a valid row.

    Valid: trimmed host non-empty, ``ts`` and ``path`` present, status in
    100..599 and ``bytes`` null or non-negative.
    """
    host = trimmed_host()
    return (
        F.when(host.isNull() | (host == ""), F.lit("missing host"))
        .when(F.col("ts").isNull(), F.lit("missing ts"))
        .when(F.col("path").isNull(), F.lit("missing path"))
        .when(F.col("status").isNull() | (F.col("status") < 100) | (F.col("status") > 599),
              F.lit("invalid status"))
        .when(F.col("bytes") < 0, F.lit("negative bytes"))
    )


def validate_feed(feed: DataFrame) -> DataFrame:
    """Feed rows with the host trimmed and a nullable ``reason`` column."""
    return feed.select(
        *[trimmed_host().alias("host") if c == "host" else F.col(c) for c in FEED_COLUMNS],
        invalid_reason().alias("reason"),
    )


def quarantined_feed(feed: DataFrame) -> DataFrame:
    """Invalid feed rows with the reason they were rejected."""
    return validate_feed(feed).where(F.col("reason").isNotNull())


def first_deliveries(valid: DataFrame) -> DataFrame:
    """One row per ``event_id``: the delivery with the earliest ``received_at``."""
    rest = [c for c in FEED_COLUMNS if c != "event_id"]
    return (valid.groupBy("event_id")
            .agg(F.min_by(F.struct(*rest), F.col("received_at")).alias("r"))
            .select("event_id", *[F.col("r")[c].alias(c) for c in rest]))


def ingest_request_feed(feed: DataFrame) -> DataFrame:
    """Validated, de-duplicated feed: one row per event with a valid delivery."""
    valid = validate_feed(feed).where(F.col("reason").isNull()).drop("reason")
    return first_deliveries(valid)


def feed_hits(requests: DataFrame, status: int = 200) -> DataFrame:
    """Hits from ingested feed rows: ``(id, host, t, path)``, ``t`` rounded down."""
    return requests.where(F.col("status") == status).select(
        F.col("event_id").alias("id"), "host", epoch_seconds(F.col("ts")).alias("t"), "path")


def unified_hits(log_hits: DataFrame, requests: DataFrame) -> DataFrame:
    """Hits of both sources on true instants: ``(source, id, host, t, path)``.

    ``log_hits`` are hits with offsets applied (see ``to_hits``); ``requests``
    is the ingested feed.  The same request seen by both sources gives two
    rows.
    """
    logs = log_hits.select(F.lit("log").alias("source"), F.col("line_id").alias("id"),
                           "host", "t", "path")
    feed = feed_hits(requests).select(F.lit("feed").alias("source"), "id", "host", "t", "path")
    return logs.unionByName(feed)


def feed_quality_report(feed: DataFrame, late_s: int = 3600) -> DataFrame:
    """Per arrival day (UTC): rows, invalid rows, redeliveries and late rows.

    A redelivery is any row but the first delivery of its ``event_id`` (one
    row with the earliest ``received_at``).  A row is late when it arrived
    more than ``late_s`` seconds after ``ts``.
    """
    first = Window.partitionBy("event_id").orderBy("received_at")
    late = (F.unix_micros("received_at") - F.unix_micros("ts")) > F.lit(late_s * 1_000_000)
    marked = feed.select(
        utc_day(epoch_seconds(F.col("received_at"))).alias("day"),
        invalid_reason().isNotNull().alias("invalid"),
        (F.row_number().over(first) > 1).alias("redelivered"),
        F.coalesce(late, F.lit(False)).alias("late"),
    )
    return marked.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("invalid"), 1)).alias("n_invalid"),
        F.count(F.when(F.col("redelivered"), 1)).alias("n_redelivered"),
        F.count(F.when(F.col("late"), 1)).alias("n_late"),
    )
