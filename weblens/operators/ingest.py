"""From raw log lines to typed requests and hits.

Parsing is a few staged projections of column expressions (see
``weblens.functions.parsing``): no Python runs per line, each line is
tokenized once, and the parse fuses with the scan and the filters that follow
it into one code-generated stage.
Lines that cannot be read give nulls rather than errors; ``drop_malformed``
removes them, and the ingest job sets them aside in a quarantine table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weblens.functions.parsing import REQUEST_FIELDS, epoch_seconds, offset_seconds, with_request_fields

REQUEST_COLUMNS = ["line_id", *REQUEST_FIELDS]
QUARANTINE_COLUMNS = ["line_id", "log_file", "line_no", "value"]
REQUIRED_FIELDS = ["host", "ts", "path", "status"]


def _carried(df: DataFrame, exclude: set[str]) -> list[str]:
    return [c for c in df.columns if c not in exclude]


def parse_access_log(lines: DataFrame, layout: str = "auto") -> DataFrame:
    """Parse the ``value`` column of ``lines`` into typed request fields.

    Every input row gives one output row.  Other input columns (``line_id``,
    ``log_file``...) are carried through; ``value`` is replaced by the fields
    ``host, ts, utc_offset, method, path, protocol, status, bytes``.  With
    ``layout="auto"`` each line's layout is detected; ``"no_protocol"`` reads
    every line as the layout without a protocol field.
    """
    carried = _carried(lines, {"value", *REQUEST_FIELDS})
    return with_request_fields(lines.select(*carried, "value"), layout).drop("value")


def parse_access_log_no_protocol(lines: DataFrame) -> DataFrame:
    """``parse_access_log`` for servers that never log a protocol field."""
    return parse_access_log(lines, layout="no_protocol")


def well_formed(prefix: str = "") -> Column:
    """True when host, ts, path and status were all read."""
    cond = None
    for name in REQUIRED_FIELDS:
        c = F.col(prefix + name).isNotNull()
        cond = c if cond is None else cond & c
    return cond


def drop_malformed(requests: DataFrame) -> DataFrame:
    """Keep requests whose host, time, path and status could all be read."""
    return requests.where(well_formed())


def successful_requests(requests: DataFrame, status: int = 200) -> DataFrame:
    """Keep well-formed requests whose status is exactly ``status``.

    Any method and any file type passes; 304, 206 and the rest are dropped.
    """
    return drop_malformed(requests).where(F.col("status") == status)


def to_hits(requests: DataFrame, apply_offset: bool = False, carry: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Project successful requests to hits ``(host, t, path)``.

    ``t`` is the logged wall clock in epoch seconds read as UTC.  With
    ``apply_offset`` it is the true instant instead (wall clock minus the
    logged UTC offset), and requests whose offset is not ``[+-]hhmm`` are
    left out.  Identical hits are all kept.  The columns in ``carry`` are kept
    where present.
    """
    t = epoch_seconds(F.col("ts"))
    ids = [c for c in carry if c in requests.columns]
    if apply_offset:
        shift = offset_seconds(F.col("utc_offset"))
        return (successful_requests(requests)
                .where(shift.isNotNull())
                .select(*ids, "host", (t - shift).alias("t"), "path"))
    return successful_requests(requests).select(*ids, "host", t.alias("t"), "path")


def hits_from_lines(lines: DataFrame, apply_offset: bool = False) -> DataFrame:
    """Parse, validate, keep status 200 and project to hits, in one pass."""
    return to_hits(parse_access_log(lines), apply_offset=apply_offset)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Parse every line and tag it ``kind = 'request'`` or ``'quarantine'``.

    Request rows keep their parsed fields and drop the raw text; quarantine
    rows keep the raw text (``log_file, line_no, value``) and no parsed
    fields.  Written with ``partitionBy('kind')`` this lands every line in
    exactly one of the two tables in a single pass and a single commit.
    """
    parsed = with_request_fields(lines)
    ok = well_formed()
    out = [F.col(c) for c in lines.columns if c not in ("value",)]
    return parsed.select(
        *out,
        F.when(~ok, F.col("value")).alias("value"),
        *[F.when(ok, F.col(n)).alias(n) for n in REQUEST_FIELDS],
        F.when(ok, F.lit("request")).otherwise(F.lit("quarantine")).alias("kind"),
    )


def ingest_access_log(lines: DataFrame) -> DataFrame:
    """The typed requests table: one row per well-formed line, any status."""
    parsed = parse_access_log(lines)
    return drop_malformed(parsed).select(*[c for c in REQUEST_COLUMNS if c in parsed.columns])


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """The lines ``ingest_access_log`` cannot type, with their raw text."""
    parsed = with_request_fields(lines)
    return parsed.where(~well_formed()).select(*lines.columns)


def ingest_quality_report(lines: DataFrame) -> DataFrame:
    """Per log file: lines, well-formed lines, malformed lines and successful hits.

    Re-shipped copies of a line count again.
    """
    parsed = parse_access_log(lines)
    ok = well_formed()
    return parsed.groupBy("log_file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(ok, F.lit(1))).alias("n_well_formed"),
        F.count(F.when(~ok, F.lit(1))).alias("n_malformed"),
        F.count(F.when(ok & (F.col("status") == 200), F.lit(1))).alias("n_hits"),
    )
