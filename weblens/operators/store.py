"""The session store: sessions written by earlier runs, cleaned and merged.

The store is dirty: retried writes repeat rows, some ``(host, session_start)``
keys were rewritten later with other pages, page lists may be unsorted or hold
a path twice, and ``n_sessions`` can be stale.  ``normalised_store`` keeps the
latest write of each key with a canonical page set; numbering is always
recomputed from the rows that remain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STORE_COLUMNS = ["host", "session_start", "pages", "session_no", "n_sessions"]


def normalised_store(store: DataFrame) -> DataFrame:
    """One row per ``(host, session_start)``: latest write, sorted distinct pages.

    Rows with null or empty pages are dropped first.  ``max_by`` picks the
    latest ``written_at`` with a partial aggregation; rows tied on it are
    copies of each other.
    """
    usable = store.where(F.col("pages").isNotNull() & (F.size("pages") > 0))
    latest = usable.groupBy("host", "session_start").agg(
        F.max_by(F.struct("pages", "written_at"), "written_at").alias("w"))
    return latest.select("host", "session_start",
                         F.array_sort(F.array_distinct("w.pages")).alias("pages"),
                         F.col("w.written_at").alias("written_at"))


def number_sessions(sessions: DataFrame) -> DataFrame:
    """Add ``session_no`` (1-based, by start within the host) and ``n_sessions``."""
    w = Window.partitionBy("host").orderBy("session_start")
    return sessions.select(
        "*",
        F.row_number().over(w).cast("int").alias("session_no"),
        F.count(F.lit(1)).over(Window.partitionBy("host")).alias("n_sessions"))


def compact_session_store(store: DataFrame) -> DataFrame:
    """The cleaned store: one row per host and start with consistent numbering."""
    return number_sessions(normalised_store(store)).select(
        "host", "session_start", "pages", "session_no", "n_sessions", "written_at")


def merge_session_store(new_sessions: DataFrame, store: DataFrame, hits: DataFrame) -> DataFrame:
    """Upsert freshly computed sessions into the stored ones and renumber.

    Per host the result holds all its new sessions plus the stored sessions
    that start before its first hit in ``hits`` (all of them when the host
    has no hit), so the new run owns everything from its first hit on.
    """
    first_hit = hits.groupBy("host").agg(F.min("t").alias("first_t"))
    stored = (normalised_store(store).join(first_hit, "host", "left")
              .where(F.col("first_t").isNull() | (F.col("session_start") < F.col("first_t")))
              .select("host", "session_start", "pages"))
    merged = new_sessions.select("host", "session_start", "pages").unionByName(stored)
    return number_sessions(merged).select(*STORE_COLUMNS)
