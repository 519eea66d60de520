"""Column-level building blocks: log-line parsing and anchored chains."""

from weblens.functions.chains import chain_starts, first_index_from
from weblens.functions.parsing import (
    MONTHS,
    REQUEST_FIELDS,
    epoch_seconds,
    offset_seconds,
    with_request_fields,
    time_bucket,
    tokens,
    utc_day,
    wall_clock,
)

__all__ = [
    "MONTHS",
    "REQUEST_FIELDS",
    "chain_starts",
    "epoch_seconds",
    "first_index_from",
    "offset_seconds",
    "with_request_fields",
    "time_bucket",
    "tokens",
    "utc_day",
    "wall_clock",
]
