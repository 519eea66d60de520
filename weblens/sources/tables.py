"""Readers for the access-log tables, each with its declared schema.

Reading with a fixed schema means no inference pass over the files and a
stable column order.  Parquet scans keep Spark's column pruning and filter
pushdown; plain text logs are read with ``spark.read.text``.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("log_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
])

REQUEST_FEED_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("host", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("utc_offset", T.StringType()),
    T.StructField("method", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("protocol", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("bytes", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
])

SESSION_STORE_SCHEMA = T.StructType([
    T.StructField("host", T.StringType()),
    T.StructField("session_start", T.LongType()),
    T.StructField("pages", T.ArrayType(T.StringType())),
    T.StructField("session_no", T.IntegerType()),
    T.StructField("n_sessions", T.LongType()),
    T.StructField("written_at", T.TimestampType()),
])

LOAD_MANIFEST_SCHEMA = T.StructType([
    T.StructField("log_file", T.StringType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("n_lines", T.LongType()),
    T.StructField("logged_at", T.TimestampType()),
])

HOST_LABELS_SCHEMA = T.StructType([
    T.StructField("host", T.StringType()),
    T.StructField("is_robot", T.IntegerType()),
    T.StructField("source", T.StringType()),
    T.StructField("labeled_at", T.TimestampType()),
])

PROXY_HOSTS_SCHEMA = T.StructType([
    T.StructField("host", T.StringType()),
    T.StructField("network", T.StringType()),
    T.StructField("listed_at", T.TimestampType()),
])

SCHEMAS = {
    "combined_lines": LOG_LINES_SCHEMA,
    "proxy_hosts": PROXY_HOSTS_SCHEMA,
    "log_lines": LOG_LINES_SCHEMA,
    "request_feed": REQUEST_FEED_SCHEMA,
    "session_store": SESSION_STORE_SCHEMA,
    "load_manifest": LOAD_MANIFEST_SCHEMA,
    "host_labels": HOST_LABELS_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the access-log tables with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "log_lines")


def read_request_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "request_feed")


def read_session_store(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SESSION_STORE_SCHEMA).parquet(path)


# Error conditions Spark raises when a table folder does not exist yet or holds no files.
MISSING_TABLE_CONDITIONS = {"PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"}


def read_parquet_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing has been written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if err.getCondition() in MISSING_TABLE_CONDITIONS:
            return None
        raise


def read_access_log(spark: SparkSession, path: str) -> DataFrame:
    """Scan plain-text access logs: one row per line, with the file it came from.

    ``path`` may be a file, a folder or a glob.  The result has the columns of
    ``log_lines`` except ``line_id`` and ``line_no``, which text files do not
    carry.
    """
    return spark.read.text(path).select(
        F.input_file_name().alias("log_file"),
        F.col("value"),
    )
