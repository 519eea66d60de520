"""Table-to-table operators: ingest, feed, sessions, behaviours, approximations."""
