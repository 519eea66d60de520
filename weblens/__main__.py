"""Command line for the weblens jobs.

    python -m weblens report_host_behaviours LOGS OUT     keyed-text report
    python -m weblens first_sessions LOGS [OUT_BASE]      JSON lines in a new timestamped folder
    python -m weblens host_profiles LOGS [OUT]            text into a fixed folder; fails if it exists
    python -m weblens ingest LINES_TABLE OUT              typed requests + quarantine
    python -m weblens ingest_feed FEED REQUESTS QUARANTINE
    python -m weblens compact_store STORE
    python -m weblens merge_store LINES_TABLE STORE
    python -m weblens incremental_ingest LINES_TABLE MANIFEST OUT RUN_ID
    python -m weblens stream_lines SOURCE OUT CHECKPOINT   keep ingesting arriving log-line files
    python -m weblens stream_feed SOURCE REQUESTS QUARANTINE CHECKPOINT
    python -m weblens stream_sessions SOURCE STATE [anchored|idle]

LOGS are plain-text access logs (a file, folder or glob); tables are Parquet.
The Spark session comes from the environment (``spark-submit`` settings or a
local session).
"""

from __future__ import annotations

import sys

from pyspark.sql import SparkSession

from weblens.plans import jobs
from weblens.sources.tables import LOG_LINES_SCHEMA
from weblens.streaming import ingest as stream_ingest
from weblens.streaming import sessions as stream_sessions


def main(argv: list[str]) -> int:
    if len(argv) < 2:
        print(__doc__)
        return 2
    job, args = argv[0], argv[1:]
    spark = SparkSession.builder.appName(f"weblens-{job}").getOrCreate()
    if job in jobs.KEYED_REPORTS:
        jobs.run_keyed_report(spark, job, args[0], args[1])
    elif job == "first_sessions":
        print(jobs.run_first_sessions(spark, args[0], *(args[1:2] or ["."])))
    elif job == "host_profiles":
        print(jobs.run_host_profiles(spark, args[0], *(args[1:2] or [jobs.HOST_PROFILES_FOLDER])))
    elif job == "ingest":
        jobs.run_ingest_access_log(spark.read.schema(LOG_LINES_SCHEMA).parquet(args[0]), args[1])
    elif job == "ingest_feed":
        jobs.run_ingest_request_feed(spark, args[0], args[1], args[2])
    elif job == "compact_store":
        jobs.run_compact_session_store(spark, args[0])
    elif job == "merge_store":
        jobs.run_merge_session_store(spark, spark.read.schema(LOG_LINES_SCHEMA).parquet(args[0]), args[1])
    elif job == "incremental_ingest":
        lines = spark.read.schema(LOG_LINES_SCHEMA).parquet(args[0])
        print(jobs.run_incremental_ingest(spark, lines, args[1], args[2], args[3]))
    elif job == "stream_lines":
        stream_ingest.stream_ingest_log_lines(spark, args[0], args[1], args[2], available_now=False,
                                              processing_time="1 minute").awaitTermination()
    elif job == "stream_feed":
        stream_ingest.stream_ingest_request_feed(spark, args[0], args[1], args[2], args[3], available_now=False,
                                                 processing_time="1 minute").awaitTermination()
    elif job == "stream_sessions":
        kind = args[2] if len(args) > 2 else "anchored"
        start = stream_sessions.stream_idle_sessions if kind == "idle" else stream_sessions.stream_anchored_sessions
        start(spark, args[0], args[1], available_now=False, processing_time="1 minute").awaitTermination()
    else:
        print(__doc__)
        return 2
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
