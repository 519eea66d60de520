"""Embedding vectors as whole numbers, so that sums and products over them are exact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def whole_vectors(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """``(vec_id, x)`` with ``x = floor(scale * embedding)`` as longs.

    Vectors that are null or hold a null, an infinity or no number are left out.
    So are those that are not as long as most (of equally frequent lengths the
    greatest counts), since they can't be compared with the others.
    """
    inside = lambda c: c.isNotNull() & (F.abs(c) < float("inf"))  # NaN is above infinity
    usable = embeddings.select("vec_id", "embedding").where(F.forall("embedding", inside))
    common = usable.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return usable.where(F.size("embedding") == (common.size if common else 0)).select(
        "vec_id", F.transform("embedding", lambda c: F.floor(scale * c.cast("double"))).alias("x"))
