"""Reading Common Log Format lines with Spark's own functions.

The helpers return plain ``Column`` expressions, and ``with_request_fields``
stages them into a DataFrame transformation, so a parse runs inside
whole-stage code generation and never leaves the JVM.  Everything is
independent of the session time zone: wall-clock times are read as UTC
explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A field is a run of characters other than ASCII white space (space, tab, CR,
# LF, VT, FF).  Other characters, the non-breaking space included, stay inside
# a field.
WHITE_SPACE = " \t\r\n\x0b\f"
WHITE_SPACE_RUN = r"[ \t\r\n\x0B\f]+"

# English month abbreviations in calendar order; matched in any case.
MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]

# day (1-2 digits) / month abbreviation / 4-digit year : HH : mm : ss
WALL_CLOCK_PATTERN = r"^(\d{1,2})/([A-Za-z]{3})/(\d{4}):(\d{2}):(\d{2}):(\d{2})\z"

# A UTC offset written as a sign and four digits, hhmm.
OFFSET_PATTERN = r"^([+-])(\d{2})(\d{2})\z"

DIGITS_PATTERN = r"^[0-9]+\z"

# The typed fields of a request, in output order.
REQUEST_FIELDS = ["host", "ts", "utc_offset", "method", "path", "protocol", "status", "bytes"]


def tokens(value: Column) -> Column:
    """Split a line into its white-space separated fields.

    The ends are trimmed character-wise and the rest split on white-space
    runs, which is cheaper than extracting every field match; a line of
    nothing but white space has no fields.
    """
    trimmed = F.trim(value, F.lit(WHITE_SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, WHITE_SPACE_RUN))


def token(toks: Column, i: int) -> Column:
    """Field ``i`` (0-based) of a token array, or null when the line is shorter."""
    return F.get(toks, i)


def strip_prefix(col: Column, char: str) -> Column:
    """Remove one leading ``char`` if present."""
    return F.when(col.startswith(char), F.substring(col, 2, 1 << 30)).otherwise(col)


def strip_suffix(col: Column, char: str) -> Column:
    """Remove one trailing ``char`` if present."""
    return F.when(col.endswith(char), F.substring(col, F.lit(1), F.length(col) - F.lit(1))).otherwise(col)


def all_digits(col: Column, type_name: str) -> Column:
    """The integer value of an all-digit field, else null (also on overflow)."""
    return F.when(col.rlike(DIGITS_PATTERN), col.try_cast(type_name))


def clock_text(text: Column) -> Column:
    """``text`` with a one-digit day padded to two, or null unless it has the clock layout.

    After this the parts sit at fixed positions, so reading them takes one
    pattern match per line instead of one per part.
    """
    padded = F.when(F.substring(text, 2, 1) == "/", F.concat(F.lit("0"), text)).otherwise(text)
    return F.when(text.rlike(WALL_CLOCK_PATTERN), padded)


def clock_from_text(clock: Column) -> Column:
    """A UTC timestamp from the output of ``clock_text``; null unless a real date and time."""
    def part(pos: int, n: int) -> Column:
        return F.substring(clock, pos, n).cast("int")

    month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), F.lower(F.substring(clock, 4, 3)))
    hour, minute, second = part(13, 2), part(16, 2), part(19, 2)
    in_range = (hour <= 23) & (minute <= 59) & (second <= 59)
    return F.when(in_range, F.try_make_timestamp(
        part(8, 4), month.cast("int"), part(1, 2), hour, minute, second, F.lit("UTC")))


def wall_clock(text: Column) -> Column:
    """Read ``d/Mon/yyyy:HH:mm:ss`` as a UTC timestamp; null unless a real date and time."""
    return clock_from_text(clock_text(text))


def with_request_fields(df: DataFrame, layout: str = "auto", value: str = "value") -> DataFrame:
    """Add the typed request fields of the log line in column ``value``.

    ``layout`` is ``"auto"`` (decide per line: a path field ending in a quote
    means the protocol is missing) or ``"no_protocol"`` (always read the
    layout without a protocol field).

    The plan is staged so each line is tokenized once: the token array and
    the clock text get projections of their own, and the typed fields are
    produced by a one-row ``inline``.  Filters on the typed fields (such as
    ``drop_malformed``) then stay above that generator instead of being
    pushed down and inlined with the whole parse into the filter condition.
    """
    if layout not in ("auto", "no_protocol"):
        raise ValueError(f"unknown layout {layout!r}")
    keep = [F.col(c) for c in df.columns]
    staged = df.select(*keep, tokens(F.col(value)).alias("_tokens"))
    staged = staged.select(*keep, *[token(F.col("_tokens"), i).alias(f"_t{i}") for i in range(10)])
    staged = staged.select(*keep, *[F.col(f"_t{i}") for i in range(10)],
                           clock_text(strip_prefix(F.col("_t3"), "[")).alias("_clock"))
    t = {i: F.col(f"_t{i}") for i in range(10)}
    fields = {
        "host": t[0],
        "ts": clock_from_text(F.col("_clock")),
        "utc_offset": strip_suffix(t[4], "]"),
        "method": strip_prefix(t[5], '"'),
    }
    if layout == "no_protocol":
        fields["path"] = strip_suffix(t[6], '"')
        fields["protocol"] = F.lit(None).cast("string")
        fields["status"] = all_digits(t[7], "int")
        fields["bytes"] = all_digits(t[8], "bigint")
    else:
        short = t[6].endswith('"')
        fields["path"] = F.when(short, strip_suffix(t[6], '"')).otherwise(t[6])
        fields["protocol"] = F.when(short, F.lit(None).cast("string")).otherwise(strip_suffix(t[7], '"'))
        fields["status"] = all_digits(F.when(short, t[7]).otherwise(t[8]), "int")
        fields["bytes"] = all_digits(F.when(short, t[8]).otherwise(t[9]), "bigint")
    typed = F.struct(*[fields[n].alias(n) for n in REQUEST_FIELDS])
    return staged.select(*keep, F.inline(F.array(typed)))


def offset_seconds(utc_offset: Column) -> Column:
    """Signed seconds of a ``+hhmm`` / ``-hhmm`` offset; null for any other form."""
    sign = F.when(F.regexp_extract(utc_offset, OFFSET_PATTERN, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    hours = F.regexp_extract(utc_offset, OFFSET_PATTERN, 2).try_cast("bigint")
    minutes = F.regexp_extract(utc_offset, OFFSET_PATTERN, 3).try_cast("bigint")
    return F.when(utc_offset.rlike(OFFSET_PATTERN), sign * (hours * 3600 + minutes * 60))


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since the epoch, rounded down."""
    return F.floor(F.unix_micros(ts) / F.lit(1_000_000)).cast("bigint")


def utc_day(epoch_s: Column) -> Column:
    """Calendar date of an epoch-seconds value read as UTC."""
    return F.date_from_unix_date(F.floor(epoch_s / F.lit(86_400)).cast("int"))


def time_bucket(epoch_s: Column, width_s: int) -> Column:
    """Index of the ``width_s``-wide, epoch-aligned interval holding ``epoch_s``."""
    return F.floor(epoch_s / F.lit(width_s)).cast("bigint")
