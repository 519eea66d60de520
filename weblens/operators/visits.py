"""How visitors arrive, move and come back: referers, agents, cohorts and load.

Lines of application servers end in ``"referer" "agent"``.  A quote directly
after a backslash belongs to the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weblens.functions.parsing import utc_day, with_request_fields
from weblens.operators.ingest import successful_requests, to_hits
from weblens.operators.sessions import DEFAULT_LENGTH_S, session_pages, sessionize
from weblens.sources.workspace import checkpoint_dir

DAY_S = 86_400
# Steps along the links that run as one job.
STEPS_PER_CHECKPOINT = 4


def quoted(value: Column, n: int) -> Column:
    """The text inside the ``n``-th pair of double quotes, or null if there is none."""
    parts = F.split(value, r'(?<!\\)"')
    return F.when(F.size(parts) > 2 * n, F.get(parts, 2 * n - 1))


def hits_with_quoted(lines: DataFrame, **places: int) -> DataFrame:
    """Hits ``(host, t, path)``, and ``line_id`` if present, with further quoted fields of their lines by name and place."""
    kept = [c for c in ("line_id",) if c in lines.columns]
    requests = with_request_fields(lines.select(*kept, "value"))
    extra = {name: quoted(F.col("value"), n) for name, n in places.items()}
    return to_hits(successful_requests(requests).withColumns(extra), carry=(*kept, *places))


def site_address(site: str) -> str:
    """A pattern for how addresses of exactly ``site`` begin."""
    return rf"(?i)\Ahttps?://\Q{site}\E(:[0-9]+)?(?=[/?#]|\z)"


def site_path(referer: Column, site: str) -> Column:
    """The path of ``site`` that ``referer`` is an address of, else null."""
    rest = F.regexp_replace(referer, site_address(site), "")
    return F.when(referer.rlike(site_address(site)), F.when(rest == "", "/").otherwise(rest))


def referer_transitions(lines: DataFrame, site: str) -> DataFrame:
    """``(from_path, to_path, n_hits, n_hosts)``: how visitors move between pages of ``site``.

    Only hits count whose referer is an address of exactly that site.
    """
    hits = hits_with_quoted(lines, referer=2).where(F.col("referer").rlike(site_address(site)))
    moves = hits.select("host", site_path(F.col("referer"), site).alias("from_path"), F.col("path").alias("to_path"))
    per_host = moves.groupBy("from_path", "to_path", "host").agg(F.count(F.lit(1)).alias("n"))
    return per_host.groupBy("from_path", "to_path").agg(F.sum("n").alias("n_hits"), F.count(F.lit(1)).alias("n_hosts"))


def page_link_rank(transitions: DataFrame, damping: float = 0.85, tolerance: float = 0.002) -> DataFrame:
    """``(path, rank)``: the chance that a visitor who keeps following links is on each page.

    ``transitions`` has ``from_path``, ``to_path`` and ``n_hits``.  Pages are the paths
    that something was requested from.  Visitors take a link in proportion to its
    hits; with the chance ``1 - damping``, or where no link leads on, they go to any
    page.

    Going to any page happens alike everywhere, so what dead ends pass on only
    scales all ranks.  It is left out of the iteration and made up for at the end,
    where the ranks are scaled to sum to 1.  Each rank grows towards its limit.
    Once none grows by more than ``tolerance`` times what every page gets anyway,
    all are within that share of it.  Runs when called.
    """
    checkpoint_dir(transitions.sparkSession)
    transitions = transitions.select("from_path", "to_path", "n_hits").checkpoint()
    pages = transitions.select(F.col("from_path").alias("path")).distinct().checkpoint()
    inside = transitions.join(pages, F.col("to_path") == F.col("path"), "left_semi")
    out = inside.groupBy("from_path").agg(F.sum("n_hits").alias("all_hits"))
    links = inside.join(out, "from_path").select(
        "from_path", "to_path", (damping * F.col("n_hits") / F.col("all_hits")).alias("share")).checkpoint()

    def follow(ranks: DataFrame) -> DataFrame:
        """One more step along the links; ``before`` is what each rank was."""
        moved = links.join(ranks, F.col("from_path") == F.col("path")).select(
            F.col("to_path").alias("path"), (F.col("share") * F.col("rank")).alias("rank"), F.lit(0.0).alias("before"))
        own = ranks.select("path", F.lit(1.0).alias("rank"), F.col("rank").alias("before"))
        return moved.unionByName(own).groupBy("path").agg(F.sum("rank").alias("rank"), F.sum("before").alias("before"))

    ranks, growth = pages.select("path", F.lit(1.0).alias("rank")), tolerance + 1
    while growth > tolerance:
        for _ in range(STEPS_PER_CHECKPOINT):
            ranks = follow(ranks)
        ranks = ranks.checkpoint()
        growth = ranks.agg(F.max(F.col("rank") - F.col("before"))).first()[0] or 0.0
    total = ranks.agg(F.sum("rank")).first()[0]
    return ranks.select("path", (F.col("rank") / F.lit(total)).alias("rank"))


def proxy_agent_sessions(lines: DataFrame, proxies: DataFrame, length_s: int = DEFAULT_LENGTH_S) -> DataFrame:
    """Anchored sessions of the hosts in ``proxies``, with each user agent behind a host as a visitor of its own."""
    hits = hits_with_quoted(lines, agent=3).join(proxies.select("host").distinct(), "host", "left_semi")
    visitor = F.struct("host", F.coalesce("agent", F.lit("-")).alias("agent"))
    visits = session_pages(hits.select(visitor.alias("host"), "t", "path"), length_s)
    return visits.select("host.host", "host.agent", "session_start", "pages")


def host_retention_cohorts(hits: DataFrame) -> DataFrame:
    """Per week of first visit and weeks since: the hosts that came back, and their share of the cohort."""
    weeks = hits.select("host", F.trunc(utc_day(F.col("t")), "week").alias("week")).distinct()
    first = weeks.groupBy("host").agg(F.min("week").alias("cohort_week"))
    since = (F.datediff("week", "cohort_week") / 7).cast("int")
    counts = weeks.join(first, "host").groupBy("cohort_week", since.alias("weeks_since")).agg(
        F.count(F.lit(1)).alias("n_hosts"))
    size = F.max(F.when(F.col("weeks_since") == 0, F.col("n_hosts"))).over(Window.partitionBy("cohort_week"))
    return counts.withColumn("retention", F.col("n_hosts") / size)


def peak_concurrent_sessions(hits: DataFrame, length_s: int = DEFAULT_LENGTH_S) -> DataFrame:
    """Per UTC day: the most sessions active in one second, and the first such second.

    A session is active from its start to its last hit.  Starts and ends are
    summed per second before they are put in order, so a day has at most
    86,400 rows to walk through.
    """
    spans = sessionize(hits, length_s).groupBy("host", "session_start").agg(F.max("t").alias("last"))
    days = F.sequence(F.floor(F.col("session_start") / DAY_S), F.floor(F.col("last") / DAY_S))
    parts = spans.select("session_start", "last", F.explode(days).alias("n"))
    opens = F.greatest("session_start", F.col("n") * DAY_S)
    closes = F.least("last", F.col("n") * DAY_S + DAY_S - 1) + 1
    changes = parts.select("n", F.inline(F.array(
        F.struct(opens.alias("t"), F.lit(1).alias("by")), F.struct(closes.alias("t"), F.lit(-1).alias("by")))))
    net = changes.groupBy("n", "t").agg(F.sum("by").alias("by"))
    active = net.withColumn("active", F.sum("by").over(Window.partitionBy("n").orderBy("t")))
    peak = active.groupBy("n").agg(F.max(F.struct("active", (-F.col("t")).alias("before"))).alias("peak"))
    return peak.select(F.date_from_unix_date(F.col("n").cast("int")).alias("day"),
                       F.col("peak.active").alias("peak_sessions"), (-F.col("peak.before")).alias("peak_t"))
