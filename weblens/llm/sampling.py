"""Draw a bounded sample of documents by a hash of their ids, the same one each time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hashes of ids are compared within this range, fine enough for a sample of any table.
HASH_RANGE = 1 << 62


def threshold(share: float) -> int:
    """Below which of ``HASH_RANGE`` hashes about this share of all ids lies."""
    return int(HASH_RANGE * min(1.0, share))


def drawn(doc_id: str, below: Column) -> Column:
    """Whether the hash of ``doc_id`` lies below a ``threshold``."""
    return F.pmod(F.xxhash64(doc_id), F.lit(HASH_RANGE)) < below
