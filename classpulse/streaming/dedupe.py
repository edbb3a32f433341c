"""Dropping redelivered topic messages: a message whose exact text appeared at most 48 hours earlier.

Messages are ordered by (kafka_time, kafka_partition, kafka_offset).  A message
is dropped when an earlier one has the same value no more than 48 hours
before it; only the previous occurrence matters, dropped or not.

No per-value window or sort is needed.  Time is cut into 48-hour buckets:

* inside a bucket every later copy is within 48 hours of the first one, so
  only the first copy per (value, bucket) can survive;
* that first copy survives only if the previous bucket's last copy of the
  value is more than 48 hours older.

Both facts are aggregates per (value, bucket) (a ``min`` and a ``max``), which
Spark combines map-side, so a value repeated millions of times costs no more
than any other.  Values are keyed by their SHA-256 so state stays small.

In the stream, every micro-batch writes its aggregates; the result is decided
from all of them, merged by ``min`` and ``max``.  So it doesn't depend on the
order in which messages arrive, nothing is held in memory between batches, and
a replayed batch changes nothing.  A message without a text repeats no other.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classpulse.plans.common import scratch_dir
from classpulse.sources.tables import table_path
from classpulse.streaming.sources import batch_attempt_dir, parquet_file_stream, run_available

WINDOW_SECONDS = 48 * 3600
MESSAGE_COLUMNS = ["topic", "kafka_partition", "kafka_offset", "kafka_time", "value"]
def _bucketed(messages: DataFrame) -> DataFrame:
    micros = F.unix_micros("kafka_time")
    return messages.select(
        *MESSAGE_COLUMNS,
        F.coalesce(F.sha2(F.col("value"), 256), F.concat_ws(" ", F.lit("no text"), "kafka_partition", "kafka_offset")).alias("key"),
        micros.alias("micros"),
        F.floor(micros / F.lit(WINDOW_SECONDS * 1_000_000)).alias("bucket"),
    )


def bucket_summary(messages: DataFrame) -> DataFrame:
    """Per (value key, bucket): the first message in order and the last copy's time."""
    b = _bucketed(messages)
    first = F.min(F.struct("micros", "kafka_partition", "kafka_offset", "topic", "kafka_time", "value"))
    return b.groupBy("key", "bucket").agg(first.alias("first"), F.max("micros").alias("last_micros"))


def merge_summaries(summaries: DataFrame) -> DataFrame:
    """One summary of several sets of messages; a set that is there twice counts once."""
    return summaries.groupBy("key", "bucket").agg(F.min("first").alias("first"), F.max("last_micros").alias("last_micros"))


def keep_first_copies(summary: DataFrame) -> DataFrame:
    """Messages to keep: first copies whose previous bucket has no copy at most 48 hours older."""
    before = summary.select("key", (F.col("bucket") + 1).alias("bucket"), F.col("last_micros").alias("_before"))
    far = F.col("_before").isNull() | (F.col("_before") < F.col("first")["micros"] - WINDOW_SECONDS * 1_000_000)
    return summary.join(before, ["key", "bucket"], "left").where(far).select(*[F.col("first")[c].alias(c) for c in MESSAGE_COLUMNS])


def dedupe_messages(messages: DataFrame) -> DataFrame:
    """Batch form: the kept messages of a complete, static set of messages."""
    return keep_first_copies(bucket_summary(messages))


def write_dedupe_batch(batch: DataFrame, batch_id: int, summary_dir: str) -> None:
    bucket_summary(batch).write.parquet(batch_attempt_dir(summary_dir, batch_id))


def kept_messages(spark: SparkSession, summary_dir: str) -> DataFrame:
    """The messages that stay, from the summaries of all batches so far."""
    return keep_first_copies(merge_summaries(spark.read.parquet(summary_dir).select("key", "bucket", "first", "last_micros")))


def dedupe_replayed_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the de-duplicating stream over the landed topic messages and return the kept ones."""
    work = scratch_dir(spark, "dedupe_replayed_messages")
    summary_dir = os.path.join(work, "summaries")
    messages = parquet_file_stream(spark, table_path(base_dir, "beacon_messages"))
    writer = messages.writeStream.foreachBatch(lambda b, i: write_dedupe_batch(b, i, summary_dir)).option(
        "checkpointLocation", os.path.join(work, "checkpoint")
    )
    run_available(writer)
    return kept_messages(spark, summary_dir)
