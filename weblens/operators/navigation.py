"""How visitors find the site and their way through it: sources, click depths and likely next pages.

All work on lines of application servers, which end in ``"referer" "agent"``.
A *page* is a path of the site that something was requested from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weblens.functions.parsing import time_bucket
from weblens.operators.sessions import DEFAULT_LENGTH_S, assign_sessions, session_starts
from weblens.operators.visits import STEPS_PER_CHECKPOINT, hits_with_quoted, site_address, site_path
from weblens.sources.workspace import checkpoint_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# A scheme, and the name up to its port, path, query or fragment.
FOREIGN_ADDRESS = r"\A[A-Za-z0-9+.\-]+://([^:/?#]+)"
NO_SOURCE = "-"


def traffic_source(referer: Column, site: str) -> Column:
    """The name of the other site that ``referer`` is an address of, else null."""
    name = F.regexp_extract(referer, FOREIGN_ADDRESS, 1)
    return F.when(~referer.rlike(site_address(site)) & (name != ""), F.translate(name, UPPER, LOWER))


def traffic_sources(lines: DataFrame, site: str, length_s: int = DEFAULT_LENGTH_S) -> DataFrame:
    """``(source, n_sessions, n_hosts, n_new_hosts, n_hits)``: who sends visitors, and what comes of it.

    An anchored session takes the source of its earliest hit that has one, or ``-``.
    New hosts are those whose first session came from the source.  Hits are counted
    per second and source before they meet the session starts, and sessions per host
    and source before hosts are compared.
    """
    hits = hits_with_quoted(lines, referer=2).select("host", "t", traffic_source(F.col("referer"), site).alias("source"))
    counted = hits.groupBy("host", "t", "source").agg(F.count(F.lit(1)).alias("n"))
    arrival = F.min(F.when(F.col("source").isNotNull(), F.struct("t", "source")))["source"]
    visits = assign_sessions(counted, session_starts(counted, length_s), length_s).groupBy("host", "session_start").agg(
        F.coalesce(arrival, F.lit(NO_SOURCE)).alias("source"), F.sum("n").alias("n"))
    per_host = visits.groupBy("host", "source").agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("n").alias("hits"), F.min("session_start").alias("first"))
    is_new = F.col("first") == F.min("first").over(Window.partitionBy("host"))
    return per_host.withColumn("new", is_new).groupBy("source").agg(
        F.sum("sessions").alias("n_sessions"), F.count(F.lit(1)).alias("n_hosts"),
        F.count(F.when(F.col("new"), 1)).alias("n_new_hosts"), F.sum("hits").alias("n_hits"))


def page_click_depth(lines: DataFrame, site: str, home: str = "/") -> DataFrame:
    """``(path, clicks)``: the fewest links from ``home`` to every requested path, null where none lead.

    Each step follows the links of the paths found by the step before, so a link is
    followed once.  Runs when called, as the number of steps depends on the site.
    """
    checkpoint_dir(lines.sparkSession)
    moves = hits_with_quoted(lines, referer=2).select(
        site_path(F.col("referer"), site).alias("from_path"), "path").distinct().checkpoint()
    links = moves.where(F.col("from_path").isNotNull())
    found = lines.sparkSession.createDataFrame([(home, 0)], "path string, clicks int")
    clicks, n_before, n_found = 0, 0, 1
    while n_found > n_before:
        for _ in range(STEPS_PER_CHECKPOINT):
            last = found.where(F.col("clicks") == clicks).select(F.col("path").alias("from_path"))
            clicks += 1
            reached = links.join(last, "from_path").select("path", F.lit(clicks).alias("clicks"))
            found = found.unionByName(reached).groupBy("path").agg(F.min("clicks").alias("clicks"))
        found = found.checkpoint()
        n_before, n_found = n_found, found.count()
    return moves.select("path").distinct().join(found, "path", "left")


def following_pages(views: DataFrame, within_s: int) -> DataFrame:
    """``(path, next_path, n)``: how often a visitor's next view after ``path`` was ``next_path``.

    ``views`` has ``host``, ``agent``, ``t`` and ``path``.  The next view is the
    earliest at a later second, less than ``within_s`` on; all pages of that second
    count.  It lies in the same span of ``within_s`` seconds or the one after, so a
    busy visitor's views are spread over its spans and not ordered in one task.
    """
    span = time_bucket(F.col("t"), within_s)
    seconds = views.groupBy("host", "agent", "t").agg(F.collect_set("path").alias("paths"))
    spread = seconds.select("*", span.alias("own"), F.explode(F.array(span, span - 1)).alias("span"))
    following = F.lead(F.struct("t", "paths")).over(Window.partitionBy("host", "agent", "span").orderBy("t"))
    pairs = spread.withColumn("next", following).where(
        (F.col("own") == F.col("span")) & (F.col("next.t") - F.col("t") < within_s))
    return (pairs.select(F.explode("paths").alias("path"), "next.paths")
            .select("path", F.explode("paths").alias("next_path"))
            .groupBy("path", "next_path").agg(F.count(F.lit(1)).alias("n")))


def next_page_predictor(lines: DataFrame, site: str, learn_until: int, n_pages: int = 5,
                        within_s: int = 3600) -> DataFrame:
    """``(line_id, next_pages)``: for each view from ``learn_until`` on, the pages likely to be opened next.

    Learns from earlier views only which pages followed the viewed one most often.
    Where fewer than ``n_pages`` ever did, the most viewed pages fill the list.
    A visitor is a host and user agent.  Runs in part when called.
    """
    checkpoint_dir(lines.sparkSession)
    hits = hits_with_quoted(lines, referer=2, agent=3).select(
        "line_id", "host", F.coalesce("agent", F.lit("-")).alias("agent"), "t", "path",
        site_path(F.col("referer"), site).alias("from_path")).checkpoint()
    pages = hits.where(F.col("from_path").isNotNull()).select(F.col("from_path").alias("path")).distinct()
    views = hits.drop("from_path").join(pages, "path", "left_semi")
    earlier = views.where(F.col("t") < learn_until)
    counts = earlier.groupBy("path").agg(F.count(F.lit(1)).alias("n"))
    most_viewed = [r.path for r in pages.join(counts, "path", "left")
                   .orderBy(F.desc_nulls_last("n"), "path").limit(n_pages).collect()]
    rank = F.row_number().over(Window.partitionBy("path").orderBy(F.desc("n"), "next_path"))
    likely = (following_pages(earlier, within_s).withColumn("rank", rank).where(F.col("rank") <= n_pages)
              .groupBy("path").agg(F.sort_array(F.collect_list(F.struct("rank", "next_path")))["next_path"].alias("likely")))
    fill = F.lit(most_viewed) if most_viewed else F.array().cast("array<string>")
    followed = F.coalesce("likely", F.array().cast("array<string>"))
    return views.where(F.col("t") >= learn_until).join(likely, "path", "left").select(
        "line_id", F.slice(F.array_distinct(F.concat(followed, fill)), 1, n_pages).alias("next_pages"))
