"""Streaming decoder: raw beacon messages -> normalized events with ISO time -> decoded topic.

Unlike the batch decoder there is no institution allow-list, and ``es_time``
is added.  The code maps are a static side of stream-static joins.  Progress
lives in the checkpoint, so a restart resumes where the last committed batch
ended and every message is decoded at least once; the file sink's commit log
makes the published output exactly-once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from classpulse.operators.events import decode_events, event_json, with_es_time
from classpulse.plans.common import decode_settings, scratch_dir
from classpulse.settings import DecodeSettings
from classpulse.sources.tables import read_table, table_path
from classpulse.streaming.sources import BATCH_INTERVAL, KafkaTopic, MessageFolder, message_writer, read_messages, run_available

KAFKA_COLUMNS = ("kafka_partition", "kafka_offset")
STREAM_EVENT_COLUMNS = [
    "kafka_partition", "kafka_offset", "event_time", "es_time", "ip", "method", "uid", "institution_id",
    "platform", "play_type", "action", "role", "stream_id", "attrs",
]


def decode_messages(spark: SparkSession, messages: DataFrame, code_maps: DataFrame, settings) -> DataFrame:
    """Decode a (streaming or static) DataFrame of topic messages into events with ``es_time``."""
    events = decode_events(messages, code_maps, settings, allow_list=False, keep=KAFKA_COLUMNS)
    return with_es_time(events, spark).select(*STREAM_EVENT_COLUMNS)


def published_value(events: DataFrame) -> DataFrame:
    """The decoded-topic message: the event as flat JSON with ``es_time``."""
    return event_json(events, extra=("es_time",)).withColumn("value", F.col("json")).drop("json")


def start_decoder(
    spark: SparkSession, source: KafkaTopic | MessageFolder, sink: KafkaTopic | MessageFolder, code_maps: DataFrame, checkpoint: str,
    settings: DecodeSettings | None = None, available_now: bool = False,
) -> StreamingQuery:
    """Decode messages from a topic or folder and publish the events to another, every five seconds.

    With ``available_now`` the stream ends when it has caught up.  To run it as
    a service, pass the query to ``run_until_stopped``.
    """
    settings = settings or decode_settings(spark)
    events = published_value(decode_messages(spark, read_messages(spark, source), code_maps, settings))
    writer = message_writer(events, sink, checkpoint)
    return run_available(writer) if available_now else writer.trigger(processingTime=BATCH_INTERVAL).start()


def decode_beacon_stream(spark: SparkSession, base_dir: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """Run the streaming decoder over the landed beacon messages and return the published events."""
    work = scratch_dir(spark, "decode_beacon_stream")
    source = MessageFolder(table_path(base_dir, "beacon_messages"), max_files_per_trigger)
    sink = MessageFolder(os.path.join(work, "events"))
    start_decoder(spark, source, sink, read_table(spark, base_dir, "code_maps"), os.path.join(work, "checkpoint"), available_now=True)
    return spark.read.parquet(sink.path).select(*STREAM_EVENT_COLUMNS)
