"""Incremental loading of log files, driven by a manifest of load attempts.

A log file counts as loaded when the manifest has a ``done`` row for it;
``started`` or ``failed`` rows alone do not count, so a run that stopped part
way leaves its files to be loaded again.  The load job writes each file's rows
into partitions of its own and replaces them on a reload, which is what makes
a rerun after a stop leave no duplicate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weblens.operators.ingest import ingest_access_log


def loaded_files(manifest: DataFrame) -> DataFrame:
    """Distinct ``log_file`` names with a ``done`` row."""
    return manifest.where(F.col("state") == "done").select("log_file").distinct()


def pending_lines(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Lines of files not yet loaded.  Manifest rows for absent files play no part."""
    return lines.join(loaded_files(manifest), "log_file", "left_anti")


def incremental_requests(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """The typed requests of every well-formed line of a file not yet loaded."""
    return ingest_access_log(pending_lines(lines, manifest))


def manifest_rows(files: DataFrame, run_id: str, state: str, n_lines: str | None = None) -> DataFrame:
    """Manifest rows ``(log_file, run_id, state, n_lines, logged_at)`` for ``files``."""
    count = F.col(n_lines).cast("bigint") if n_lines else F.lit(None).cast("bigint")
    return files.select("log_file", F.lit(run_id).alias("run_id"), F.lit(state).alias("state"),
                        count.alias("n_lines"), F.current_timestamp().alias("logged_at"))
