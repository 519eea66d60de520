"""Continuous ingest of log lines and of the request feed.

Both jobs read a folder of Parquet files as a stream and write through
``foreachBatch``.  Each micro-batch's writes are idempotent, so when a batch
is replayed after a failure (Structured Streaming re-runs the last batch whose
commit was not recorded in the checkpoint) nothing is lost or written twice:

* log lines go to ``kind=request`` / ``kind=quarantine`` partitions that also
  carry the batch id, and a batch replaces only its own partitions;
* a feed row is kept only when no earlier batch stored a delivery of its event
  received before it, checked against the day partitions the batch touches.
  Redeliveries - even days later - add nothing, and files may arrive in any
  order: readers take each event's earliest delivery.  A batch replaces only its
  own partitions of the events table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from weblens.operators import feed as feed_ops
from weblens.operators import ingest
from weblens.sources.tables import LOG_LINES_SCHEMA, REQUEST_FEED_SCHEMA, read_parquet_if_exists
from weblens.sources.workspace import checkpoint_dir


def _start(stream: DataFrame, handler, checkpoint_path: str, available_now: bool,
           processing_time: str | None) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint_path)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


# New files that one micro-batch reads at most, unless the caller says otherwise.
FILES_PER_BATCH = 1000


def file_stream(spark: SparkSession, schema: StructType, source_dir: str, files_per_batch: int) -> DataFrame:
    """Parquet files arriving in ``source_dir``, read with the declared schema."""
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", files_per_batch).parquet(source_dir))


def write_log_batch(batch: DataFrame, batch_id: int, output_path: str) -> None:
    """Type one batch of lines into ``output_path``, replacing only this batch's partitions."""
    (ingest.classify_lines(batch).withColumn("batch", F.lit(batch_id))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("kind", "batch").parquet(output_path))


def stream_ingest_log_lines(spark: SparkSession, source_dir: str, output_path: str,
                            checkpoint_path: str, available_now: bool = True,
                            processing_time: str | None = None,
                            files_per_batch: int = FILES_PER_BATCH) -> StreamingQuery:
    """Keep the typed requests and quarantine tables at ``output_path`` up to date."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_log_batch(batch, batch_id, output_path)

    return _start(file_stream(spark, LOG_LINES_SCHEMA, source_dir, files_per_batch), handle, checkpoint_path,
                  available_now, processing_time)


def read_streamed_requests(spark: SparkSession, output_path: str) -> DataFrame:
    """Typed requests written by ``stream_ingest_log_lines``."""
    return spark.read.parquet(output_path).where("kind = 'request'").select(*ingest.REQUEST_COLUMNS)


def _day(ts: str) -> F.Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts)) / F.lit(86_400)).cast("int"))


def new_feed_events(spark: SparkSession, batch: DataFrame, batch_id: int, events_path: str,
                    quarantine_path: str) -> DataFrame:
    """Write one feed batch and return its events that no earlier batch delivered.

    Invalid rows go to the quarantine under this batch's partition.  Valid
    rows are reduced to the earliest delivery per ``event_id``.  Those received
    before every stored delivery of their event, or whose event is new, replace
    this batch's partitions of the events table; only the day partitions the
    batch touches are read.  Replaying the batch therefore rewrites the same
    rows.  Deliveries of an event differ in ``received_at`` alone.
    """
    validated = feed_ops.validate_feed(batch).cache()
    (validated.where(F.col("reason").isNotNull()).withColumn("batch", F.lit(batch_id))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch").parquet(quarantine_path))
    events = feed_ops.first_deliveries(validated.where(F.col("reason").isNull()).drop("reason"))
    events = events.withColumn("day", _day("ts")).checkpoint()
    validated.unpersist()
    # One value per calendar day the batch touches: a handful, used to prune partitions.
    days = [r.day for r in events.select("day").distinct().collect()]
    stored = read_parquet_if_exists(spark, events_path)
    if stored is None:
        events = events.withColumn("seen_at", F.lit(None).cast("timestamp"))
    else:
        seen = (stored.where(F.col("day").isin(days) & (F.col("batch") < batch_id))
                .groupBy("event_id", "day").agg(F.min("received_at").alias("seen_at")))
        events = events.join(seen, ["event_id", "day"], "left").checkpoint()
    is_new = F.col("seen_at").isNull()
    (events.where(is_new | (F.col("received_at") < F.col("seen_at"))).drop("seen_at")
     .withColumn("batch", F.lit(batch_id))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day", "batch").parquet(events_path))
    return events.where(is_new).drop("seen_at")


def stream_ingest_request_feed(spark: SparkSession, source_dir: str, requests_path: str,
                               quarantine_path: str, checkpoint_path: str,
                               available_now: bool = True,
                               processing_time: str | None = None,
                               files_per_batch: int = FILES_PER_BATCH) -> StreamingQuery:
    """Validate and de-duplicate the feed continuously into the requests table."""
    checkpoint_dir(spark)

    def handle(batch: DataFrame, batch_id: int) -> None:
        new_feed_events(spark, batch, batch_id, requests_path, quarantine_path)

    return _start(file_stream(spark, REQUEST_FEED_SCHEMA, source_dir, files_per_batch), handle, checkpoint_path,
                  available_now, processing_time)


def read_streamed_feed(spark: SparkSession, requests_path: str) -> DataFrame:
    """Feed events written by ``stream_ingest_request_feed``: the earliest delivery of each."""
    return feed_ops.first_deliveries(spark.read.parquet(requests_path).select(*feed_ops.FEED_COLUMNS))
