"""Every query as a function of ``(spark, tables_dir)``.

``tables_dir`` is a folder holding the access-log tables as Parquet
(``log_lines.parquet``, ``request_feed.parquet``, ...).  Each function reads
what it needs with the declared schemas, chains the operators and returns a
DataFrame with the query's columns.  Most are lazy; the sink queries write
their output when called, and the mining queries run their model fitting or
label propagation then.  Nothing is collected to the driver.  Jobs that write
their results live in ``weblens.plans.jobs``.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weblens.operators import (
    approx, behaviours, feed, ingest, limits, loading, mining, navigation, publishing, sessions, traffic, visits)
from weblens.operators import store as store_ops
from weblens.plans import reports
from weblens.sources.tables import read_log_lines, read_request_feed, read_table
from weblens.sources.workspace import scratch_path

ONE_HOUR = reports.ONE_HOUR
REPORT_COOLDOWN_S = reports.REPORT_COOLDOWN_S
# The site whose own pages count as referers.
SITE = "www.tallowfen.example.org"
# Views before 2024-03-25 teach which pages follow each other.
LEARN_UNTIL = 1_711_324_800


# -- shared inputs -----------------------------------------------------------

def log_hits(spark: SparkSession, tables_dir: str, apply_offset: bool = False) -> DataFrame:
    """Hits ``(line_id, host, t, path)`` of the text logs."""
    return ingest.hits_from_lines(read_log_lines(spark, tables_dir), apply_offset=apply_offset)


def log_sessions(spark: SparkSession, tables_dir: str, length_s: int = ONE_HOUR) -> DataFrame:
    """Anchored sessions ``(host, session_start, pages)`` of the text logs."""
    return sessions.session_pages(log_hits(spark, tables_dir), length_s)


def log_session_details(spark: SparkSession, tables_dir: str, length_s: int = ONE_HOUR) -> DataFrame:
    return sessions.session_details(log_sessions(spark, tables_dir, length_s))


def ingested_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.ingest_request_feed(read_request_feed(spark, tables_dir))


def all_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits of the logs (true instants) and the feed together."""
    return feed.unified_hits(log_hits(spark, tables_dir, apply_offset=True),
                             ingested_feed(spark, tables_dir))


# -- ingest ------------------------------------------------------------------

def parse_access_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.parse_access_log(read_log_lines(spark, tables_dir)).select(*ingest.REQUEST_COLUMNS)


def parse_access_log_no_protocol(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (ingest.parse_access_log_no_protocol(read_log_lines(spark, tables_dir))
            .select(*ingest.REQUEST_COLUMNS))


def drop_malformed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.drop_malformed(parse_access_log(spark, tables_dir))


def successful_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.successful_requests(parse_access_log(spark, tables_dir))


def to_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return log_hits(spark, tables_dir)


def to_hits_apply_offset(spark: SparkSession, tables_dir: str) -> DataFrame:
    return log_hits(spark, tables_dir, apply_offset=True)


def ingest_access_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.ingest_access_log(read_log_lines(spark, tables_dir))


def ingest_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.ingest_quality_report(read_log_lines(spark, tables_dir))


def ingest_request_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingested_feed(spark, tables_dir)


def feed_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.feed_quality_report(read_request_feed(spark, tables_dir))


def unified_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return all_hits(spark, tables_dir)


# -- sessions ----------------------------------------------------------------

def sort_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.sort_hits(log_hits(spark, tables_dir))


def host_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.host_timeline(log_hits(spark, tables_dir))


def sessionize(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (sessions.sessionize(log_hits(spark, tables_dir), ONE_HOUR)
            .select("line_id", "host", "t", "path", "session_start"))


def session_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return log_sessions(spark, tables_dir)


def sessionize_idle(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (sessions.sessionize_idle(log_hits(spark, tables_dir), ONE_HOUR)
            .select("line_id", "host", "t", "path", "session_start"))


def session_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    return log_session_details(spark, tables_dir)


def long_gap_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (sessions.long_gap_sessions(log_session_details(spark, tables_dir), ONE_HOUR)
            .select("host", "session_start", "pages", "gap_s"))


def novel_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.novel_sessions(log_sessions(spark, tables_dir))


def distinct_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.distinct_hosts(log_hits(spark, tables_dir))


def behaviour_cooldown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.behaviour_cooldown(log_session_details(spark, tables_dir), REPORT_COOLDOWN_S)


def unified_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    source = F.col("source")
    assigned = sessions.sessionize_counted(
        all_hits(spark, tables_dir), {"n_log": source == "log", "n_feed": source == "feed"}, ONE_HOUR)
    return assigned.groupBy("host", "session_start").agg(
        F.array_sort(F.collect_set("path")).alias("pages"),
        F.sum("n_log").alias("n_log_hits"),
        F.sum("n_feed").alias("n_feed_hits"))


# -- reports -----------------------------------------------------------------

def report_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.report_sessions(read_log_lines(spark, tables_dir))


def report_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.report_repeats(read_log_lines(spark, tables_dir))


def report_shared_behaviours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.report_shared_behaviours(read_log_lines(spark, tables_dir))


def report_host_behaviours_counted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.report_host_behaviours(read_log_lines(spark, tables_dir), with_hosts=False)


def report_first_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.report_first_sessions(read_log_lines(spark, tables_dir))


def report_host_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.report_host_profiles(read_log_lines(spark, tables_dir))


# -- sinks -------------------------------------------------------------------


def host_gap_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behaviours.host_gap_stats(log_session_details(spark, tables_dir))


def behaviour_revisit_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behaviours.behaviour_revisit_gaps(log_sessions(spark, tables_dir))


def behaviour_popularity_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behaviours.behaviour_popularity_daily(log_sessions(spark, tables_dir))


def page_session_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    hits = log_hits(spark, tables_dir)
    return behaviours.page_session_counts(hits, sessions.session_pages(hits, ONE_HOUR))


def top_behaviours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behaviours.top_behaviours(log_sessions(spark, tables_dir))


def host_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    hits = log_hits(spark, tables_dir)
    return behaviours.host_activity_summary(hits, sessions.session_pages(hits, ONE_HOUR))


def behaviour_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behaviours.behaviour_transitions(log_sessions(spark, tables_dir))


# -- approximate -------------------------------------------------------------

def approx_distinct_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_distinct_hosts(log_hits(spark, tables_dir))


def approx_hosts_per_behaviour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_hosts_per_behaviour(log_sessions(spark, tables_dir))


def approx_gap_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_gap_quantiles(log_session_details(spark, tables_dir))


def approx_top_behaviours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_top_behaviours(log_sessions(spark, tables_dir))


# -- session store and incremental loading -----------------------------------

def compact_session_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_ops.compact_session_store(read_table(spark, tables_dir, "session_store"))


def merge_session_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    hits = log_hits(spark, tables_dir)
    return store_ops.merge_session_store(sessions.session_pages(hits, ONE_HOUR),
                                         read_table(spark, tables_dir, "session_store"), hits)


def incremental_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loading.incremental_requests(read_log_lines(spark, tables_dir),
                                        read_table(spark, tables_dir, "load_manifest"))


# -- mining ------------------------------------------------------------------

def frequent_page_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mining.frequent_page_sets(log_sessions(spark, tables_dir), min_support=0.01)


def page_association_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mining.page_association_rules(log_sessions(spark, tables_dir), 0.01, 0.5)


def similar_host_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mining.similar_host_pairs(log_hits(spark, tables_dir), threshold=0.6, min_paths=10)


def behaviour_host_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mining.behaviour_host_components(log_sessions(spark, tables_dir), min_pages=2)


def host_behaviour_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mining.host_behaviour_clusters(log_sessions(spark, tables_dir))


# -- traffic -----------------------------------------------------------------

def session_entry_exit(spark: SparkSession, tables_dir: str) -> DataFrame:
    assigned = sessions.sessionize_counted(log_hits(spark, tables_dir), {"n": F.lit(True)}, ONE_HOUR)
    return traffic.session_entry_exit(assigned)


def error_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.error_hotspots(ingest.ingest_access_log(read_log_lines(spark, tables_dir)))


def hourly_traffic_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.hourly_traffic_by_class(ingest.ingest_access_log(read_log_lines(spark, tables_dir)),
                                           read_table(spark, tables_dir, "host_labels"))


def session_length_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    assigned = sessions.sessionize_counted(log_hits(spark, tables_dir), {"n": F.lit(True)}, ONE_HOUR)
    return traffic.session_length_stats(assigned)


def crawler_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.crawler_coverage(log_hits(spark, tables_dir), read_table(spark, tables_dir, "host_labels"))


# -- visits ------------------------------------------------------------------

def referer_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visits.referer_transitions(read_table(spark, tables_dir, "combined_lines"), SITE)


def proxy_agent_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visits.proxy_agent_sessions(read_table(spark, tables_dir, "combined_lines"),
                                       read_table(spark, tables_dir, "proxy_hosts"), ONE_HOUR)


def host_retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visits.host_retention_cohorts(log_hits(spark, tables_dir))


def peak_concurrent_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visits.peak_concurrent_sessions(log_hits(spark, tables_dir), ONE_HOUR)


def page_link_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visits.page_link_rank(referer_transitions(spark, tables_dir))


def page_click_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return navigation.page_click_depth(read_table(spark, tables_dir, "combined_lines"), SITE)


def traffic_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    return navigation.traffic_sources(read_table(spark, tables_dir, "combined_lines"), SITE, ONE_HOUR)


def next_page_predictor(spark: SparkSession, tables_dir: str) -> DataFrame:
    return navigation.next_page_predictor(read_table(spark, tables_dir, "combined_lines"), SITE, LEARN_UNTIL)


def rate_limit_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return limits.rate_limit_replay(publishing.requests_once(read_log_lines(spark, tables_dir)))


# -- published tables ----------------------------------------------------------
