"""Streaming sources and sink helpers shared by the streaming jobs.

Two transports are supported:

* ``kafka``: the production path (needs the Spark Kafka connector on the
  classpath).  Subscribes to a topic from ``latest`` when no checkpoint exists,
  tolerates expired offsets by skipping to the earliest retained ones
  (``failOnDataLoss=false``) and caps each micro-batch with
  ``maxOffsetsPerTrigger``.
* ``files``: a folder of landed Parquet or JSON files, capped per batch with
  ``maxFilesPerTrigger``; used for replays and tests.
"""

from __future__ import annotations

import os
import signal
import threading
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# Micro-batch interval of the long-running streams.
BATCH_INTERVAL = "5 seconds"


@dataclass(frozen=True)
class KafkaTopic:
    servers: str
    topic: str
    max_offsets_per_trigger: int = 12_000_000


@dataclass(frozen=True)
class MessageFolder:
    """A folder (or one file) of landed messages in Parquet."""

    path: str
    max_files_per_trigger: int = 1000


def read_messages(spark: SparkSession, source: KafkaTopic | MessageFolder) -> DataFrame:
    """Stream messages from a topic or from a folder."""
    if isinstance(source, KafkaTopic):
        return kafka_messages(spark, source)
    return parquet_file_stream(spark, source.path, source.max_files_per_trigger)


def message_writer(messages: DataFrame, sink: KafkaTopic | MessageFolder, checkpoint: str) -> DataStreamWriter:
    """Publish a ``value`` column: keyless to a topic (lz4, acknowledged by all replicas), or with all columns to a folder."""
    if isinstance(sink, KafkaTopic):
        options = {"kafka.bootstrap.servers": sink.servers, "topic": sink.topic, "kafka.compression.type": "lz4", "kafka.acks": "all"}
        writer = messages.select("value").writeStream.format("kafka").options(**options)
    else:
        writer = messages.writeStream.format("parquet").option("path", sink.path)
    return writer.option("checkpointLocation", checkpoint)


def kafka_messages(spark: SparkSession, src: KafkaTopic) -> DataFrame:
    """Raw topic messages as (topic, kafka_partition, kafka_offset, kafka_time, value)."""
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", src.servers)
        .option("subscribe", src.topic)
        .option("startingOffsets", "latest")
        .option("failOnDataLoss", "false")
        .option("maxOffsetsPerTrigger", src.max_offsets_per_trigger)
        .load()
    )
    return raw.select(
        "topic",
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("kafka_time"),
        F.col("value").cast("string").alias("value"),
    )


def parquet_file_stream(spark: SparkSession, path: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """Stream the Parquet files at ``path`` (a folder, or one file whose folder is watched)."""
    if os.path.isfile(path):
        folder, name = os.path.split(path)
        schema = spark.read.parquet(path).schema
        reader = spark.readStream.schema(schema).option("pathGlobFilter", name)
        return reader.option("maxFilesPerTrigger", max_files_per_trigger).parquet(folder)
    schema = spark.read.parquet(path).schema
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(path)


def stop_on_signal() -> threading.Event:
    """An event that is set when the process is asked to end (SIGTERM or SIGINT)."""
    stop = threading.Event()
    for number in (signal.SIGTERM, signal.SIGINT):
        signal.signal(number, lambda *_: stop.set())
    return stop


def run_until_stopped(query: StreamingQuery, stop: threading.Event, poll_seconds: float = 0.5) -> None:
    """Keep a stream running until ``stop`` is set, then let its batch finish; a failed stream raises its error."""
    while query.isActive and not stop.wait(poll_seconds):
        pass
    stop_gracefully(query)
    query.awaitTermination()


def stop_gracefully(query: StreamingQuery, poll_seconds: float = 0.01, timeout_seconds: float = 600) -> None:
    """Let the running micro-batch finish, then stop: progress up to it is checkpointed."""
    deadline = time.time() + timeout_seconds
    while query.isActive and query.status.get("isTriggerActive") and time.time() < deadline:
        time.sleep(poll_seconds)
    query.stop()


def batch_attempt_dir(root: str, batch_id: int) -> str:
    """A new folder for one attempt at writing micro-batch ``batch_id``.

    A batch replayed after a failure writes a second attempt next to the
    first instead of replacing it; both hold the same rows, and readers
    collapse them by key.
    """
    return os.path.join(root, f"batch={batch_id}", f"attempt={uuid.uuid4().hex}")


def run_available(writer) -> StreamingQuery:
    """Start a configured ``DataStreamWriter`` that drains what is available and stops."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query
