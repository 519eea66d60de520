"""Tables that leave the team: the anonymised access log and the daily site report."""

from __future__ import annotations

import hashlib
import hmac
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weblens.functions.parsing import utc_day
from weblens.operators.ingest import drop_malformed, parse_access_log, to_hits
from weblens.operators.sessions import DEFAULT_LENGTH_S, session_starts

PUBLISHED_COLUMNS = ["line_id", "visitor", "ts", "method", "path", "status", "bytes"]


def anonymised_log(lines: DataFrame, secret: bytes) -> DataFrame:
    """Well-formed requests with a lasting pseudonym, ``visitor``, in place of the host.

    The pseudonym is the host's HMAC-SHA-256 under ``secret``: without the secret
    nobody can tell whether a host they think of is in the log.  The secret travels
    to the tasks inside the function that uses it, so it appears in no column,
    query plan or event log.  Paths end before their query string, which holds what
    visitors typed.
    """
    if len(secret) < 16:
        raise ValueError("the secret must have 16 bytes or more")
    requests = drop_malformed(parse_access_log(lines)).withColumn("path", F.substring_index("path", "?", 1))
    named = requests.select(F.col("host").alias("visitor"), *[c for c in PUBLISHED_COLUMNS if c != "visitor"])

    def rename(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hosts = batch.column(0).dictionary_encode()  # each host of a batch is hashed once
            names = pa.array([hmac.new(secret, host.encode(), hashlib.sha256).hexdigest() for host in hosts.dictionary.to_pylist()],
                             pa.string())
            yield pa.record_batch([names.take(hosts.indices), *batch.columns[1:]], batch.schema.names)

    return named.mapInArrow(rename, named.schema).select(*PUBLISHED_COLUMNS)


def requests_once(lines: DataFrame) -> DataFrame:
    """Well-formed requests, where lines equal in file, position and text count once.

    Equal lines have equal fields.  They are told by a hash of their text, so the
    text itself is not shuffled.
    """
    kept = ["host", "ts", "path", "status", "bytes"]
    parsed = drop_malformed(parse_access_log(lines.withColumn("digest", F.xxhash64("value"))))
    return parsed.groupBy("log_file", "line_no", "digest").agg(F.first(F.struct(*kept)).alias("r")).select("r.*")


def daily_site_report(lines: DataFrame, length_s: int = DEFAULT_LENGTH_S) -> DataFrame:
    """Per UTC day with a request: requests, hits, bytes, hosts, hosts never seen before, and sessions begun.

    Hosts are reduced to one row per host and day before they are counted, so no
    day or host gathers its hits in one task.
    """
    requests = requests_once(lines)
    ts_day = F.date_from_unix_date(F.floor(F.unix_seconds("ts") / 86_400).cast("int"))
    totals = requests.groupBy(ts_day.alias("day")).agg(
        F.count(F.lit(1)).alias("n_requests"), F.count(F.when(F.col("status") == 200, 1)).alias("n_hits"),
        F.sum(F.coalesce("bytes", F.lit(0))).alias("n_bytes"))
    # Copies change neither who came on a day nor where sessions begin.
    hits = to_hits(parse_access_log(lines.select("value")))
    host_days = hits.select("host", utc_day(F.col("t")).alias("day")).distinct()
    first = F.min("day").over(Window.partitionBy("host"))
    hosts = host_days.withColumn("new", F.col("day") == first).groupBy("day").agg(
        F.count(F.lit(1)).alias("n_hosts"), F.count(F.when(F.col("new"), 1)).alias("n_new_hosts"))
    begun = session_starts(hits, length_s).groupBy(utc_day(F.col("session_start")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_sessions"))
    return totals.join(hosts, "day", "left").join(begun, "day", "left").na.fill(0)
