"""Traffic views around sessions: how visitors enter and leave, where errors cluster, and when
robots and people arrive.

All three are partial-plus-final aggregations; distinct hosts are counted in
two steps, first per ``(key, host)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weblens.functions.parsing import epoch_seconds, utc_day
from weblens.operators.robots import latest_labels


def session_entry_exit(assigned: DataFrame) -> DataFrame:
    """Per (entry path, exit path): sessions and distinct hosts.

    ``assigned`` is hits, or distinct hits, with their ``session_start``
    (``sessionize`` or ``sessionize_counted``).  The
    entry path is the path of the session's first hit (the smallest path when
    several share that second); the exit path that of its last hit (the
    largest path on a tie).
    """
    per_session = assigned.groupBy("host", "session_start").agg(
        F.min_by("path", F.struct("t", "path")).alias("entry_path"),
        F.max_by("path", F.struct("t", "path")).alias("exit_path"))
    per_host = per_session.groupBy("entry_path", "exit_path", "host").agg(F.count(F.lit(1)).alias("n"))
    return per_host.groupBy("entry_path", "exit_path").agg(
        F.sum("n").alias("n_sessions"), F.count(F.lit(1)).alias("n_hosts"))


def error_hotspots(requests: DataFrame) -> DataFrame:
    """Per path and UTC day with an error: client errors, server errors and hosts affected.

    ``requests`` are well-formed requests of any status.  Client errors are
    400-499, server errors 500-599.
    """
    status = F.col("status")
    errors = requests.where((status >= 400) & (status <= 599)).select(
        "path", utc_day(epoch_seconds(F.col("ts"))).alias("day"), "host",
        (status < 500).alias("client"))
    per_host = errors.groupBy("path", "day", "host").agg(
        F.count(F.when(F.col("client"), 1)).alias("c4"),
        F.count(F.when(~F.col("client"), 1)).alias("c5"))
    return per_host.groupBy("path", "day").agg(
        F.sum("c4").alias("n_client_errors"), F.sum("c5").alias("n_server_errors"),
        F.count(F.lit(1)).alias("n_hosts"))


def hourly_traffic_by_class(requests: DataFrame, labels: DataFrame) -> DataFrame:
    """Per UTC hour of day and host class: requests, successful hits and distinct hosts.

    A host's class comes from its latest label: ``robot`` (1), ``person``
    (0) or ``unlabelled``.
    """
    latest = latest_labels(labels, "is_robot")
    klass = (F.when(F.col("is_robot") == 1, F.lit("robot"))
             .when(F.col("is_robot") == 0, F.lit("person")).otherwise(F.lit("unlabelled")))
    hour = (F.pmod(epoch_seconds(F.col("ts")), F.lit(86_400)) / F.lit(3600)).cast("int")
    # At most 24 rows a host meet the labels.
    per_host = requests.groupBy("host", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("status") == 200, 1)).alias("h"))
    return per_host.join(latest, "host", "left").groupBy("hour", klass.alias("host_class")).agg(
        F.sum("n").alias("n_requests"), F.sum("h").alias("n_hits"), F.count(F.lit(1)).alias("n_hosts"))


def session_length_stats(assigned: DataFrame) -> DataFrame:
    """Per host: how long its sessions last and how many hits they hold.

    ``assigned`` is distinct hits with a hit count ``n`` and their
    ``session_start`` (``sessionize_counted``).  A session's duration is its
    last hit minus its start (its first hit); an anchored session lasts less
    than its length by construction.  Returns ``n_sessions``,
    ``mean_duration_s``, ``max_duration_s``, ``mean_hits`` and
    ``single_hit_sessions``.
    """
    per_session = assigned.groupBy("host", "session_start").agg(
        (F.max("t") - F.col("session_start")).alias("duration_s"), F.sum("n").alias("hits"))
    return per_session.groupBy("host").agg(
        F.count(F.lit(1)).alias("n_sessions"),
        F.avg("duration_s").alias("mean_duration_s"),
        F.max("duration_s").alias("max_duration_s"),
        F.avg("hits").alias("mean_hits"),
        F.count(F.when(F.col("hits") == 1, 1)).alias("single_hit_sessions"))


def crawler_coverage(hits: DataFrame, labels: DataFrame) -> DataFrame:
    """Per host whose latest label marks it a robot: how much of the site it fetched.

    ``n_paths`` are the distinct paths it fetched successfully, ``coverage``
    their share of all distinct successfully fetched paths, and
    ``n_robots_txt`` its successful fetches of ``/robots.txt``.  The site-wide
    path count is one number computed first, so no cross join is needed.
    """
    robots = latest_labels(labels, "is_robot").where(F.col("is_robot") == 1).select("host")
    site_paths = hits.select("path").distinct().count()
    per_path = hits.groupBy("host", "path").agg(F.count(F.lit(1)).alias("n"))
    return per_path.join(robots, "host").groupBy("host").agg(
        F.count(F.lit(1)).alias("n_paths"),
        (F.count(F.lit(1)) / F.lit(max(site_paths, 1))).alias("coverage"),
        F.sum(F.when(F.col("path") == "/robots.txt", F.col("n")).otherwise(0)).alias("n_robots_txt"))
