"""Live broadcasts that broke off: a publisher falls silent without having sent a stop.

Publish events are folded into time slots no wider than the allowed silence, so
a silence can only lie between slots.  A slot keeps its first and last event
and its last start and stop.  These merge by ``min`` and ``max``: every
micro-batch writes its slots, and repeated lines, replayed batches and the
order of arrival change nothing.  ``interruptions`` reads what is known at any
time while the stream runs; late lines may undo what it reported before.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from classpulse.functions.timefmt import MISSING_TIME_MS
from classpulse.operators.facts import typed_facts
from classpulse.plans.common import scratch_dir
from classpulse.sources.tables import table_path
from classpulse.streaming.sources import batch_attempt_dir, parquet_file_stream, run_available

SILENCE_SECONDS = 1800
KEYS = ["institution_id", "stream_id"]


def publish_slots(lines: DataFrame, silence_seconds: int = SILENCE_SECONDS) -> DataFrame:
    """Publish events of decoded JSON lines, folded per stream and time slot."""
    ms = F.unix_millis("event_time")
    events = typed_facts(lines).where(
        F.col("action").isin("startpublish", "uploadspeed", "stoppublish")
        & (F.col("institution_id") != -1) & (F.col("stream_id") != "-") & (ms > MISSING_TIME_MS)
    )

    def last(action: str) -> Column:
        return F.max(F.when(F.col("action") == action, ms))

    return events.groupBy(*KEYS, F.floor(ms / max(silence_seconds * 1000, 1)).alias("slot")).agg(
        F.min(ms).alias("begin_ms"), F.max(ms).alias("end_ms"),
        last("startpublish").alias("start_ms"), last("stoppublish").alias("stop_ms"),
    )


def find_interruptions(slots: DataFrame, silence_seconds: int = SILENCE_SECONDS) -> DataFrame:
    """Times after which a stream was silent for longer than allowed, not having stopped since its last start."""
    merged = slots.groupBy(*KEYS, "slot").agg(
        F.min("begin_ms").alias("begin_ms"), *[F.max(c).alias(c) for c in ("end_ms", "start_ms", "stop_ms")]
    )
    in_order = Window.partitionBy(*KEYS).orderBy("slot")
    known = merged.select(
        *KEYS, "end_ms", F.lead("begin_ms").over(in_order).alias("next_ms"),
        F.max("start_ms").over(in_order).alias("started"), F.max("stop_ms").over(in_order).alias("stopped"),
    )
    silent = F.col("next_ms").isNull() | (F.col("next_ms") - F.col("end_ms") > silence_seconds * 1000)
    on_air = F.col("stopped").isNull() | F.coalesce(F.col("stopped") < F.col("started"), F.lit(False))
    return known.where(silent & on_air).select(
        *KEYS, F.timestamp_millis("end_ms").alias("last_time"), F.timestamp_millis("next_ms").alias("next_time")
    )


def watch_broadcasts(lines: DataFrame, work_dir: str, silence_seconds: int = SILENCE_SECONDS):
    """Configured writer that folds a stream of decoded lines into ``work_dir``; resumes from its checkpoint."""

    def fold(batch: DataFrame, batch_id: int) -> None:
        publish_slots(batch, silence_seconds).write.parquet(batch_attempt_dir(os.path.join(work_dir, "slots"), batch_id))

    return lines.writeStream.foreachBatch(fold).option("checkpointLocation", os.path.join(work_dir, "checkpoint"))


def interruptions(spark: SparkSession, work_dir: str, silence_seconds: int = SILENCE_SECONDS) -> DataFrame:
    """Interruptions known from all lines that have arrived so far."""
    return find_interruptions(spark.read.parquet(os.path.join(work_dir, "slots")), silence_seconds)


def interrupted_broadcasts(spark: SparkSession, base_dir: str, silence_seconds: int = SILENCE_SECONDS) -> DataFrame:
    """Stream the landed decoded events and return the broadcasts that broke off without a stop."""
    work = scratch_dir(spark, "interrupted-broadcasts")
    run_available(watch_broadcasts(parquet_file_stream(spark, table_path(base_dir, "decoded_events")), work, silence_seconds))
    return interruptions(spark, work, silence_seconds)
