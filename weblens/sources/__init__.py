"""Sources and sinks: table readers, text logs, keyed-text and JSON-lines writers."""
from weblens.sources.tables import (
    HOST_LABELS_SCHEMA,
    LOAD_MANIFEST_SCHEMA,
    LOG_LINES_SCHEMA,
    REQUEST_FEED_SCHEMA,
    SESSION_STORE_SCHEMA,
    read_access_log,
    read_log_lines,
    read_request_feed,
    read_session_store,
    read_table,
    table_path,
)
from weblens.sources.workspace import checkpoint_dir, scratch_path

__all__ = [
    "HOST_LABELS_SCHEMA",
    "LOAD_MANIFEST_SCHEMA",
    "LOG_LINES_SCHEMA",
    "REQUEST_FEED_SCHEMA",
    "SESSION_STORE_SCHEMA",
    "checkpoint_dir",
    "read_access_log",
    "read_log_lines",
    "read_request_feed",
    "read_session_store",
    "read_table",
    "scratch_path",
    "table_path",
]
