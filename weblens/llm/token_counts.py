"""Answer "how many tokens?" for every context limit from one exact length histogram.

Documents are encoded once and counted by encoded length.  The histogram has a
row per distinct length, however many documents there are, and sums from its
long end answer totals, quantiles and what is left when every document is cut
to a limit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weblens.llm.word_tokens import word_tokens
from weblens.sources.workspace import checkpoint_dir

# Lengths are summed in two steps: within ranges of this many lengths, then over the ranges.
RANGE = 1024


def length_histogram(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``(length, n_docs)``: the number of documents with each encoded length.

    Tasks count their own documents first, so only (length, count) pairs are
    shuffled.  Null and empty texts have length 0, repeated rows count each time,
    and other columns are not read.
    """

    def count_lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokens(tokenizer_file)
        for batch in batches:
            lengths = [len(encoder.encode(text.as_py())) // 4 for text in batch.column(0)]
            found, counts = np.unique(np.array(lengths, "int64"), return_counts=True)
            yield pa.record_batch([pa.array(found), pa.array(counts)], ["length", "n"])

    counted = docs.select("text").mapInArrow(count_lengths, "length long, n long")
    return counted.groupBy("length").agg(F.sum("n").alias("n_docs"))


def context_limits(histogram: DataFrame) -> DataFrame:
    """For each length taken as a context limit, what the limit keeps and cuts.

    Adds to the histogram: ``docs_at_least`` and ``tokens_at_least`` (documents of
    that length or more, and their tokens), ``truncated_tokens`` (all tokens left
    when longer documents are cut to the limit), ``total_tokens`` (uncut) and
    ``quantile`` (the share of documents no longer than the limit).  A limit
    between two lengths keeps the ``truncated_tokens`` of the next greater length
    less ``docs_at_least`` there for each token of the difference.  An empty
    histogram gives no rows.
    """
    checkpoint_dir(histogram.sparkSession)
    # It is read twice, and making it encodes every document.
    ranged = histogram.checkpoint().withColumn("range", F.floor(F.col("length") / RANGE))
    after = Window.orderBy(F.desc("range")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    ranges = ranged.groupBy("range").agg(
        F.sum("n_docs").alias("docs"), F.sum(F.col("n_docs") * F.col("length")).alias("tokens")).select(
        "range", F.coalesce(F.sum("docs").over(after), F.lit(0)).alias("docs_after"),
        F.coalesce(F.sum("tokens").over(after), F.lit(0)).alias("tokens_after"),
        F.sum("docs").over(everything).alias("total_docs"), F.sum("tokens").over(everything).alias("total_tokens"))
    from_here = Window.partitionBy("range").orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, 0)
    summed = ranged.join(ranges, "range").select(
        "length", "n_docs", "total_docs", "total_tokens",
        (F.sum("n_docs").over(from_here) + F.col("docs_after")).alias("docs_at_least"),
        (F.sum(F.col("n_docs") * F.col("length")).over(from_here) + F.col("tokens_after")).alias("tokens_at_least"))
    longer = F.col("docs_at_least") - F.col("n_docs")
    return summed.select(
        "length", "n_docs", "docs_at_least", "tokens_at_least",
        (F.col("total_tokens") - F.col("tokens_at_least") + F.col("docs_at_least") * F.col("length"))
        .alias("truncated_tokens"),
        "total_tokens", (1 - longer / F.col("total_docs")).alias("quantile"))
