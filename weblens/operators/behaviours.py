"""Behaviours: what hosts do with page sets across their sessions.

A *behaviour* is a session's sorted, distinct page set, used as a grouping
key as is (Spark groups and joins on arrays directly; a hash alone could merge
different sets).  All inputs are session tables
``(host, session_start, pages, ...)`` from ``weblens.operators.sessions``.

Counting distinct hosts per key is done in two steps - first per
``(key, host)``, then per key - so each step is a partial-plus-final
aggregation and a page set shown by every host never gathers its sessions in
one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weblens.functions.parsing import utc_day
from weblens.operators.sessions import session_count


def host_behaviour_counts(sessions: DataFrame) -> DataFrame:
    """Per host and page set: how many of the host's sessions had it (``n_repeats``)."""
    return sessions.groupBy("host", "pages").agg(F.count(F.lit(1)).alias("n_repeats"))


def behaviour_popularity(sessions: DataFrame) -> DataFrame:
    """Per page set: sessions showing it and the sorted distinct hosts that showed it."""
    per_host = host_behaviour_counts(sessions)
    return per_host.groupBy("pages").agg(
        F.sum("n_repeats").alias("n_occurrences"),
        F.array_sort(F.collect_list("host")).alias("hosts"))


def behaviour_host_counts(sessions: DataFrame) -> DataFrame:
    """Per page set: sessions showing it and the exact number of distinct hosts."""
    per_host = host_behaviour_counts(sessions)
    return per_host.groupBy("pages").agg(
        F.sum("n_repeats").alias("n_occurrences"),
        F.count(F.lit(1)).alias("n_hosts"))


def host_behaviour_stats(sessions: DataFrame) -> DataFrame:
    """Per host and page set: the host's session total and its repeats of the set."""
    counts = host_behaviour_counts(sessions)
    w = Window.partitionBy("host")
    return counts.select("host", F.sum("n_repeats").over(w).alias("n_sessions"), "pages", "n_repeats")


def _dealt_by_pages(rows: DataFrame) -> DataFrame:
    """``rows`` partitioned by page set, in the session's number of shuffle partitions.

    The number is fixed because rows with lists of hosts are far larger than
    the rows they are made from, by whose size tasks would else be merged.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), "pages")


def host_behaviour_report(sessions: DataFrame, with_hosts: bool = True) -> DataFrame:
    """The full behaviour report.

    One row per host and page set: ``n_sessions`` (the host's total),
    ``n_repeats`` (its sessions with this set) and either ``hosts`` (every host
    with this set, itself included, sorted) or, with ``with_hosts=False``,
    ``n_hosts``, which keeps the output linear in size.  Sessions that carry
    ``n_sessions`` already are not counted again.
    """
    if with_hosts:
        counted = sessions if "n_sessions" in sessions.columns else session_count(sessions)
        per_host = (_dealt_by_pages(counted.select("host", "n_sessions", "pages"))
                    .groupBy("host", "n_sessions", "pages").agg(F.count(F.lit(1)).alias("n_repeats")))
        whole_set = Window.partitionBy("pages").orderBy("host").rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing)
        return per_host.select("*", F.collect_list("host").over(whole_set).alias("hosts"))
    stats = host_behaviour_stats(sessions)
    counts = stats.groupBy("pages").agg(F.count(F.lit(1)).alias("n_hosts"))
    return stats.join(counts, "pages").select("host", "n_sessions", "pages", "n_repeats", "n_hosts")


def behaviour_repeat_listing(report: DataFrame) -> DataFrame:
    """The report's ``(pages, n_repeats, hosts)``, one row per host and page set."""
    return report.select("pages", "n_repeats", "hosts")


def host_profile(counts: DataFrame) -> DataFrame:
    """Per host: every page set with its repeat count, sorted by page set."""
    return counts.groupBy("host").agg(
        F.array_sort(F.collect_list(F.struct("pages", "n_repeats"))).alias("behaviours"))


def behaviour_running_hosts(sessions: DataFrame) -> DataFrame:
    """Within each page set, number the sessions (by host, then start) and list hosts so far.

    ``occurrence_no`` is the 0-based position; ``hosts_so_far`` the sorted
    distinct hosts at or before it.  Because the order is host first, a host
    joins the list at its first session and the list needs no sorting.
    """
    in_order = Window.partitionBy("pages").orderBy("host", "session_start")
    before = F.lag("host").over(in_order)
    numbered = _dealt_by_pages(sessions.select("host", "session_start", "pages")).select(
        "*", (F.row_number().over(in_order) - 1).cast("bigint").alias("occurrence_no"),
        F.when(before.isNull() | (before != F.col("host")), F.col("host")).alias("new_host"))
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return numbered.select("host", "session_start", "pages", "occurrence_no",
                           F.collect_list("new_host").over(so_far).alias("hosts_so_far"))


def host_gap_stats(details: DataFrame) -> DataFrame:
    """Per host with two or more sessions: count, min, max, mean and median of its gaps."""
    gaps = details.where(F.col("gap_s").isNotNull())
    return gaps.groupBy("host").agg(
        F.count(F.lit(1)).alias("n_gaps"),
        F.min("gap_s").alias("min_gap_s"),
        F.max("gap_s").alias("max_gap_s"),
        F.avg("gap_s").alias("mean_gap_s"),
        F.median("gap_s").cast("double").alias("median_gap_s"))


def behaviour_revisit_gaps(sessions: DataFrame) -> DataFrame:
    """For page sets a host shows two or more times: how far apart the repeats are."""
    w = Window.partitionBy("host", "pages").orderBy("session_start")
    diffs = sessions.select("host", "pages", "session_start",
                            (F.col("session_start") - F.lag("session_start").over(w)).alias("d"))
    agg = diffs.groupBy("host", "pages").agg(
        F.count(F.lit(1)).alias("n_repeats"),
        F.min("session_start").alias("first_start"),
        F.max("session_start").alias("last_start"),
        F.min("d").alias("min_revisit_s"))
    return agg.where(F.col("n_repeats") >= 2).select(
        "host", "pages", "n_repeats", "first_start", "last_start", "min_revisit_s",
        ((F.col("last_start") - F.col("first_start")) / (F.col("n_repeats") - 1)).cast("double")
        .alias("mean_revisit_s"))


def behaviour_popularity_daily(sessions: DataFrame) -> DataFrame:
    """Per UTC day of the session start and page set: sessions and distinct hosts."""
    per_host = (sessions.groupBy(utc_day(F.col("session_start")).alias("day"), "pages", "host")
                .agg(F.count(F.lit(1)).alias("n")))
    return per_host.groupBy("day", "pages").agg(
        F.sum("n").alias("n_occurrences"), F.count(F.lit(1)).alias("n_hosts"))


def page_session_counts(hits: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per path: hits (repeats counted), distinct hosts and sessions including it."""
    per_host = hits.groupBy("path", "host").agg(F.count(F.lit(1)).alias("n"))
    by_path = per_host.groupBy("path").agg(F.sum("n").alias("n_hits"),
                                          F.count(F.lit(1)).alias("n_hosts"))
    in_sessions = (sessions.select(F.explode("pages").alias("path"))
                   .groupBy("path").agg(F.count(F.lit(1)).alias("n_sessions")))
    return (by_path.join(in_sessions, "path", "left")
            .select("path", "n_hits", "n_hosts",
                    F.coalesce(F.col("n_sessions"), F.lit(0)).alias("n_sessions")))


def top_behaviours(sessions: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` page sets shown in the most sessions, with their distinct hosts.

    Ties go to the smaller page set (element-wise UTF-8 order, prefix first).
    The ranking is a top-k over the per-set counts, not a global sort.
    """
    counts = behaviour_host_counts(sessions)
    top = counts.orderBy(F.desc("n_occurrences"), F.asc("pages")).limit(k)
    w = Window.orderBy(F.desc("n_occurrences"), F.asc("pages"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"),
                      "pages", "n_occurrences", "n_hosts")


def host_activity_summary(hits: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per host: hits, first and last hit, sessions, distinct and recurring page sets."""
    activity = hits.groupBy("host").agg(F.count(F.lit(1)).alias("n_hits"),
                                        F.min("t").alias("first_t"), F.max("t").alias("last_t"))
    behaviours = host_behaviour_counts(sessions).groupBy("host").agg(
        F.sum("n_repeats").alias("n_sessions"),
        F.count(F.lit(1)).alias("n_behaviours"),
        F.count(F.when(F.col("n_repeats") >= 2, 1)).alias("n_repeated_behaviours"))
    return activity.join(behaviours, "host", "left").select(
        "host", "n_hits", "first_t", "last_t",
        F.coalesce("n_sessions", F.lit(0)).cast("bigint").alias("n_sessions"),
        F.coalesce("n_behaviours", F.lit(0)).cast("bigint").alias("n_behaviours"),
        F.coalesce("n_repeated_behaviours", F.lit(0)).cast("bigint").alias("n_repeated_behaviours"))


def behaviour_transitions(sessions: DataFrame) -> DataFrame:
    """How often a host's session with one page set is followed by one with another."""
    w = Window.partitionBy("host").orderBy("session_start")
    pairs = sessions.select("host", F.col("pages").alias("from_pages"),
                            F.lead("pages").over(w).alias("to_pages")).where(F.col("to_pages").isNotNull())
    per_host = pairs.groupBy("from_pages", "to_pages", "host").agg(F.count(F.lit(1)).alias("n"))
    return per_host.groupBy("from_pages", "to_pages").agg(
        F.sum("n").alias("n_transitions"), F.count(F.lit(1)).alias("n_hosts"))
