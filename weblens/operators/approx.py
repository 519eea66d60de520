"""Approximate aggregates with stated error bounds.

Sketches keep per-group state small and mergeable: HyperLogLog++ for
distinct counts and Greenwald-Khanna summaries for quantiles, both partial
aggregates in Spark.  Where an exact answer is as cheap (a per-key count after
map-side combining), the exact value is returned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weblens.functions.parsing import utc_day
from weblens.operators.behaviours import behaviour_host_counts

# Relative standard deviation of the HyperLogLog++ estimates; 1 % keeps the
# estimates well inside a 5 % relative error.
DISTINCT_RSD = 0.01

# percentile_approx accuracy: rank error at most N / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_hosts(hits: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per UTC day of the hit time: estimated distinct hosts with a hit."""
    return (hits.groupBy(utc_day(F.col("t")).alias("day"))
            .agg(F.approx_count_distinct("host", rsd).cast("double").alias("n_hosts_est")))


def approx_hosts_per_behaviour(sessions: DataFrame) -> DataFrame:
    """Per page set: its sessions and distinct hosts.

    Most page sets have a few hosts, so counting them takes less than a sketch
    for each set would, and is exact.
    """
    return behaviour_host_counts(sessions).select(
        "pages", "n_occurrences", F.col("n_hosts").cast("double").alias("n_hosts_est"))


def approx_gap_quantiles(details: DataFrame, qs: tuple[float, ...] = (0.5, 0.9, 0.99),
                         accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quantiles of the gaps between consecutive session starts."""
    gaps = details.where(F.col("gap_s").isNotNull())
    summary = gaps.agg(F.percentile_approx("gap_s", list(qs), accuracy).alias("v"))
    return summary.select(F.inline(F.arrays_zip(
        F.array(*[F.lit(float(q)) for q in qs]).alias("q"),
        F.col("v").cast("array<double>").alias("gap_s"))))


def approx_top_behaviours(sessions: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent page sets with their session counts.

    Counts per page set are combined on the map side, so they are exact at the
    cost of one small shuffle; the top-k is taken without a global sort.
    """
    counts = behaviour_host_counts(sessions)
    return (counts.orderBy(F.desc("n_occurrences"), F.asc("pages")).limit(k)
            .select("pages", F.col("n_occurrences").cast("double").alias("n_est")))
