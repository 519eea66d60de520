"""Sessions: anchored and idle sessionization and per-session views.

Anchored sessions
-----------------
A host's first hit opens a session ``[a, a + length_s)``; the first hit at or
after ``a + length_s`` opens the next one.  Sessions are *not* cut by idle
time.  The plan has three parts:

1. **Session starts.**  Per host, the sorted distinct hit seconds are
   gathered with ``collect_set`` (de-duplicated on the map side before the
   shuffle, so the row holds at most one entry per second of the logged span
   however many requests a busy proxy makes) and walked with
   ``chain_starts``, a JVM fold that jumps from one start to the next with a
   binary search.
2. **Buckets.**  Time is cut into ``length_s``-wide, epoch-aligned buckets.
   Starts are at least ``length_s`` apart, so at most two sessions overlap any
   bucket.  Each start is listed under the one or two buckets its session
   covers.
3. **Assignment.**  Hits join the starts on ``(host, bucket)`` - an
   equi-join with at most two matches per hit - and keep the start whose
   range holds them.  A busy host's hits spread over all its buckets instead
   of landing in one task.  Page sets are gathered from these rows.

Idle sessions
-------------
A hit ``idle_s`` or more after the host's previous hit opens a new session.
Within an ``idle_s``-wide bucket only the first hit can open a session, so
sessions are decided per ``(host, bucket)`` from the bucket's first and last
hit, with one window per host over its active buckets.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weblens.functions.chains import chain_starts
from weblens.functions.parsing import time_bucket

DEFAULT_LENGTH_S = 3600


def session_starts(hits: DataFrame, length_s: int = DEFAULT_LENGTH_S) -> DataFrame:
    """Anchored session starts ``(host, session_start)`` of ``hits(host, t, ...)``."""
    times = hits.groupBy("host").agg(F.array_sort(F.collect_set("t")).alias("times"))
    return times.select("host", F.explode(chain_starts(F.col("times"), length_s)).alias("session_start"))


def counted_session_starts(hits: DataFrame, length_s: int = DEFAULT_LENGTH_S) -> DataFrame:
    """``session_starts`` with ``n_sessions``, the host's total, known before any page is gathered."""
    chains = hits.groupBy("host").agg(F.array_sort(F.collect_set("t")).alias("times")).select(
        "host", chain_starts(F.col("times"), length_s).alias("starts"))
    return (chains.withColumn("n_sessions", F.size("starts").cast("bigint"))
            .select("host", F.explode("starts").alias("session_start"), "n_sessions"))


def _start_buckets(starts: DataFrame, length_s: int) -> DataFrame:
    """Each start under every bucket its session ``[start, start + length_s)`` covers."""
    first = time_bucket(F.col("session_start"), length_s)
    last = time_bucket(F.col("session_start") + F.lit(length_s - 1), length_s)
    return starts.select("*", F.explode(F.array_distinct(F.array(first, last))).alias("bucket"))


def assign_sessions(rows: DataFrame, starts: DataFrame, length_s: int = DEFAULT_LENGTH_S) -> DataFrame:
    """Rows ``(host, t, ...)`` with the start of the anchored session holding ``t``.

    ``starts`` are session starts of the same hosts (``session_starts``).
    The join key is ``(host, bucket)``, with at most two candidate starts per
    row.
    """
    buckets = _start_buckets(starts, length_s)
    t = F.col("t")
    start = F.col("session_start")
    return (rows.withColumn("bucket", time_bucket(t, length_s))
            .join(buckets, ["host", "bucket"])
            .where((t >= start) & (t < start + F.lit(length_s)))
            .drop("bucket"))


def sessionize(hits: DataFrame, length_s: int = DEFAULT_LENGTH_S) -> DataFrame:
    """Every hit with the start of the anchored session it belongs to."""
    return assign_sessions(hits, session_starts(hits, length_s), length_s)


def sessionize_counted(hits: DataFrame, counts: dict, length_s: int = DEFAULT_LENGTH_S) -> DataFrame:
    """Distinct ``(host, t, path)`` with named hit counts and their session start.

    ``counts`` maps an output name to a condition over hit columns; identical
    hits are counted map-side first, so repeated requests of a busy host reach
    the join as one row per second and path.
    """
    combined = hits.groupBy("host", "t", "path").agg(
        *[F.count(F.when(cond, 1)).alias(name) for name, cond in counts.items()])
    return assign_sessions(combined, session_starts(combined, length_s), length_s)


def pages_of_sessions(hits: DataFrame, starts: DataFrame, length_s: int) -> DataFrame:
    """``(host, session_start, pages)`` for the given ``starts`` of sessions ``length_s`` long.

    ``pages`` holds the distinct paths of the session's hits, sorted by UTF-8
    bytes.  Hits are shuffled once, to meet the starts; to combine those of one
    host, bucket and path first would take a shuffle of its own, nearly as large
    where visitors seldom repeat a page.  Further columns of ``starts`` are kept
    before ``pages``.
    """
    return (assign_sessions(hits.select("host", "t", "path"), starts, length_s)
            .groupBy(*starts.columns)
            .agg(F.array_sort(F.collect_set("path")).alias("pages")))


def session_pages(hits: DataFrame, length_s: int = DEFAULT_LENGTH_S) -> DataFrame:
    """One row per anchored session: ``(host, session_start, pages)``.

    The sorted distinct pages are the session's *behaviour*.
    """
    return pages_of_sessions(hits, session_starts(hits, length_s), length_s)


def idle_bucket_starts(hits: DataFrame, idle_s: int = DEFAULT_LENGTH_S) -> DataFrame:
    """``(host, bucket, session_start)``: the idle session of each active ``idle_s`` bucket.

    In an ``idle_s``-wide, epoch-aligned bucket only the first hit can open a
    session: any later hit follows a hit of the same bucket by less than
    ``idle_s``.  So every hit of a bucket belongs to the same session, and a
    bucket opens one exactly when its first hit comes ``idle_s`` or more after
    the last hit of the host's previous active bucket (or it has none).  Each
    bucket's session start is the latest opening so far.  Hits are reduced to
    ``(first, last)`` per bucket on the map side, and the only window is per
    host over its active buckets.
    """
    buckets = hits.groupBy("host", time_bucket(F.col("t"), idle_s).alias("bucket")).agg(
        F.min("t").alias("first_t"), F.max("t").alias("last_t"))
    w = Window.partitionBy("host").orderBy("bucket")
    prev = F.lag("last_t").over(w)
    opening = F.when(prev.isNull() | (F.col("first_t") - prev >= F.lit(idle_s)), F.col("first_t"))
    marked = buckets.select("host", "bucket", opening.alias("opening"))
    return marked.select("host", "bucket", F.max("opening").over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("session_start"))


def sessionize_idle(hits: DataFrame, idle_s: int = DEFAULT_LENGTH_S) -> DataFrame:
    """Every hit with the start of its inactivity session.

    A hit opens a session when it is the host's first or comes ``idle_s`` or
    more seconds after the host's previous hit; hits at the same second share
    a session.  Hits join their bucket's session (``idle_bucket_starts``) on
    ``(host, bucket)``.
    """
    return (hits.withColumn("bucket", time_bucket(F.col("t"), idle_s))
            .join(idle_bucket_starts(hits, idle_s), ["host", "bucket"])
            .drop("bucket"))


def idle_sessions(hits: DataFrame, idle_s: int = DEFAULT_LENGTH_S) -> DataFrame:
    """One row per inactivity session: start, last hit, sorted pages and hit count.

    Hits are first reduced to ``(host, bucket, path) -> (count, last t)``;
    those rows join their bucket's session and aggregate per session.
    """
    spans = hits.groupBy("host", time_bucket(F.col("t"), idle_s).alias("bucket"), "path").agg(
        F.count(F.lit(1)).alias("n"), F.max("t").alias("last"))
    return (spans.join(idle_bucket_starts(hits, idle_s), ["host", "bucket"])
            .groupBy("host", "session_start")
            .agg(F.max("last").alias("last_t"),
                 F.array_sort(F.collect_set("path")).alias("pages"),
                 F.sum("n").alias("n_hits")))


def session_number(sessions: DataFrame, base: int = 1) -> DataFrame:
    """Add ``session_no``: the session's rank by start within its host, counting from ``base``."""
    w = Window.partitionBy("host").orderBy("session_start")
    return sessions.withColumn("session_no", (F.row_number().over(w) - 1 + base).cast("int"))


def session_count(sessions: DataFrame) -> DataFrame:
    """Add ``n_sessions``: the host's total number of sessions, on every session."""
    return sessions.withColumn("n_sessions", F.count(F.lit(1)).over(Window.partitionBy("host")))


def session_gaps(sessions: DataFrame, first_gap: str = "null") -> DataFrame:
    """Add ``gap_s``: seconds since the host's previous session start.

    The host's first session gets null, or with ``first_gap="epoch"`` its own
    start (the gap from time zero).
    """
    w = Window.partitionBy("host").orderBy("session_start")
    default = 0 if first_gap == "epoch" else None
    prev = F.lag("session_start", 1, default).over(w)
    return sessions.withColumn("gap_s", F.col("session_start") - prev)


def session_page_count(sessions: DataFrame) -> DataFrame:
    """Add ``n_pages``: the number of distinct pages of the session."""
    return sessions.withColumn("n_pages", F.size("pages"))


def session_details(sessions: DataFrame) -> DataFrame:
    """Sessions with ``session_no``, ``n_sessions``, ``gap_s`` and ``n_pages``.

    ``gap_s`` is the time since the host's previous session *start*, null for
    its first session.  The windows are per host and share one shuffle; a host
    has at most one session per ``length_s`` of its logged span.
    """
    detailed = session_page_count(session_gaps(session_count(session_number(sessions))))
    return detailed.select("host", "session_start", "pages", "session_no", "n_sessions", "gap_s", "n_pages")


def first_sessions(hits: DataFrame, length_s: int = 86_400) -> DataFrame:
    """Each host's first anchored session: ``(host, session_start, pages)``.

    It opens at the host's first hit, a map-side minimum.  A busy host's paths
    are spread over its time buckets, and only those of the first session are
    gathered into one row.
    """
    starts = hits.groupBy("host").agg(F.min("t").alias("session_start"))
    return pages_of_sessions(hits, starts, length_s)


def host_timeline(hits: DataFrame) -> DataFrame:
    """Each host's hits as one list of ``(t, path)``, by time then path.

    Identical hits are counted on the map side and expanded again in the
    final row, so repeats cost one shuffled record, not one per request.
    """
    counted = hits.groupBy("host", "t", "path").agg(F.count(F.lit(1)).alias("n"))
    per_host = counted.groupBy("host").agg(
        F.array_sort(F.collect_list(F.struct("t", "path", "n"))).alias("c"))
    return per_host.select(
        "host",
        F.flatten(F.transform("c", lambda x: F.array_repeat(
            F.struct(x["t"].alias("t"), x["path"].alias("path")), x["n"].cast("int")))).alias("hits"))


def sort_hits(hits: DataFrame) -> DataFrame:
    """All hits in ascending order of ``t``, then host, then path (range-partitioned sort)."""
    return hits.orderBy("t", "host", "path")


def distinct_hosts(hits: DataFrame) -> DataFrame:
    """One row: the exact number of distinct host strings with a hit."""
    return hits.select("host").distinct().agg(F.count(F.lit(1)).alias("n_hosts"))


def long_gap_sessions(details: DataFrame, min_gap_s: int = 3600) -> DataFrame:
    """Sessions that are a host's first or start more than ``min_gap_s`` after the previous one."""
    gap = F.col("gap_s")
    return details.where(gap.isNull() | (gap > F.lit(min_gap_s)))


def novel_sessions(sessions: DataFrame) -> DataFrame:
    """Per host, sessions sharing no page with any session kept before them.

    Whether a session stays depends on all decisions before it, so a host's
    sessions stream through one task in order of their start.  There is one per
    ``length_s`` of the logged span at most, however many hits a host makes, and
    the task remembers nothing but the pages that the current host has kept.
    """
    ordered = (sessions.select("host", "session_start", "pages").repartition("host")
               .sortWithinPartitions("host", "session_start"))

    def keep_novel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, seen = None, set()
        for batch in batches:
            novel = []
            for host, pages in zip(batch.column("host").to_pylist(), batch.column("pages").to_pylist()):
                if host != current:
                    current, seen = host, set()
                novel.append(seen.isdisjoint(pages))
                if novel[-1]:
                    seen.update(pages)
            yield batch.filter(pa.array(novel, pa.bool_()))

    return ordered.mapInArrow(keep_novel, ordered.schema)


def behaviour_cooldown(details: DataFrame, cooldown_s: int = 385_000) -> DataFrame:
    """Per host and page set, drop sessions starting within ``cooldown_s`` of the last kept one.

    The first session of each ``(host, pages)`` is kept; a later one is kept
    only when it starts more than ``cooldown_s`` after the last kept one.
    ``n_sessions`` is the host's count before the cooldown.
    """
    groups = details.groupBy("host", "pages").agg(
        F.array_sort(F.collect_list("session_start")).alias("starts"),
        F.max("n_sessions").alias("n_sessions"))
    return groups.select(
        "host", "pages",
        F.explode(chain_starts(F.col("starts"), cooldown_s, strict=True)).alias("session_start"),
        "n_sessions")
