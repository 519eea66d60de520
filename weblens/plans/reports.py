"""The end-to-end reports, as functions of a table of raw log lines.

Each takes ``lines`` with a ``value`` column (from ``log_lines`` or from
plain-text logs read by ``read_access_log``), parses it, drops malformed
lines, keeps status 200 and builds the report.  ``weblens.plans.queries``
applies them to the stored tables; ``weblens.plans.jobs`` to text logs, and
writes the results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weblens.operators import behaviours, sessions
from weblens.operators.ingest import hits_from_lines

ONE_HOUR = 3600
ONE_DAY = 86_400
THIRTY_DAYS = 30 * ONE_DAY
REPORT_COOLDOWN_S = 385_000

# Label every row of the full behaviour report carries as its key.
HOST_BEHAVIOURS_LABEL = "RESULTS"


def report_sessions(lines: DataFrame, length_s: int = THIRTY_DAYS,
                    cooldown_s: int = REPORT_COOLDOWN_S) -> DataFrame:
    """Each host's sessions with their page sets, after the per-page-set cooldown.

    ``n_sessions`` counts the host's sessions before the cooldown.
    """
    details = sessions.session_details(sessions.session_pages(hits_from_lines(lines), length_s))
    return (sessions.behaviour_cooldown(details, cooldown_s)
            .select("host", "pages", "session_start", "n_sessions"))


def report_repeats(lines: DataFrame, length_s: int = ONE_HOUR) -> DataFrame:
    """How often each host repeats exactly the same page set across its sessions."""
    return behaviours.host_behaviour_counts(sessions.session_pages(hits_from_lines(lines), length_s))


def report_shared_behaviours(lines: DataFrame, length_s: int = ONE_HOUR) -> DataFrame:
    """Per page set: sessions showing it and the hosts that showed it."""
    return behaviours.behaviour_popularity(sessions.session_pages(hits_from_lines(lines), length_s))


def report_host_behaviours(lines: DataFrame, length_s: int = ONE_HOUR,
                           with_hosts: bool = True) -> DataFrame:
    """Per host and page set: session total, repeats, and every host sharing the set."""
    hits = hits_from_lines(lines)
    if not with_hosts:
        return behaviours.host_behaviour_report(sessions.session_pages(hits, length_s), with_hosts=False)
    starts = sessions.counted_session_starts(hits, length_s)
    return behaviours.host_behaviour_report(sessions.pages_of_sessions(hits, starts, length_s))


def report_first_sessions(lines: DataFrame, length_s: int = ONE_DAY) -> DataFrame:
    """Each host's first session: its start and distinct pages; ``session_no`` is 0."""
    first = sessions.first_sessions(hits_from_lines(lines), length_s)
    return first.select("host", "session_start", "pages", F.lit(0).alias("session_no"))


def report_host_profiles(lines: DataFrame, length_s: int = ONE_DAY) -> DataFrame:
    """Each host's profile: every page set of its sessions with its session count."""
    counts = behaviours.host_behaviour_counts(sessions.session_pages(hits_from_lines(lines), length_s))
    return behaviours.host_profile(counts)
