"""Streaming indexer: decoded events -> one search-index partition per day, keyed by document id.

Each JSON-object line becomes a document whose id is the SHA-256 of the
line, so exact repeats and replays write the same document again instead of
adding one.  The index day is the processing date (an injected clock, never
the machine's) or, with ``by_event_date``, the UTC date of ``nginx_time``.

Without a search-engine connector the index is a folder of Parquet files,
one folder per micro-batch attempt; readers take one document per
(index_name, doc_id), so a replayed batch or a repeated line changes nothing.
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from classpulse.functions.timefmt import millis_text_to_timestamp, utc_date
from classpulse.operators.facts import bind_json
from classpulse.plans.common import scratch_dir
from classpulse.sources.tables import table_path
from classpulse.streaming.sources import BATCH_INTERVAL, KafkaTopic, MessageFolder, batch_attempt_dir, read_messages, run_available

INDEX_PREFIX = "beacon-"
INDEX_DAY_PATTERN = "yyyy.MM.dd"


def index_documents(lines: DataFrame, index_date: _dt.date | str, by_event_date: bool = False) -> DataFrame:
    """(index_name, doc_id, source, is_object) for decoded lines; non-objects are rejects."""
    bound = bind_json(lines.select("value"), ("nginx_time",))
    if by_event_date:
        day = utc_date(millis_text_to_timestamp(F.col("rec")["nginx_time"]))
    else:
        day = F.lit(str(index_date)).cast("date")
    return bound.select(
        F.concat(F.lit(INDEX_PREFIX), F.date_format(day, INDEX_DAY_PATTERN)).alias("index_name"),
        F.sha2(F.col("value"), 256).alias("doc_id"),
        F.col("value").alias("source"),
        "is_object",
    )


def write_index_batch(batch: DataFrame, batch_id: int, index_dir: str, reject_dir: str, count_dir: str) -> None:
    """Write one micro-batch: documents (one per id) into the index, other lines to rejects, and the numbers of both."""
    batch.persist()
    try:
        docs = batch.where("is_object").drop("is_object").dropDuplicates(["index_name", "doc_id"])
        docs.write.parquet(batch_attempt_dir(index_dir, batch_id))
        rejects = batch.where(~F.col("is_object")).select(F.col("source").alias("value"))
        rejects.write.parquet(batch_attempt_dir(reject_dir, batch_id))
        counts = batch.agg(F.count("*").alias("lines"), F.count_if(~F.col("is_object")).alias("rejected"))
        counts.write.parquet(batch_attempt_dir(count_dir, batch_id))
    finally:
        batch.unpersist()


def line_counts(spark: SparkSession, count_dir: str) -> tuple[int, int]:
    """Lines read and rejected so far; a batch that was written twice counts once."""
    each = spark.read.parquet(count_dir).groupBy("batch").agg(F.max("lines").alias("lines"), F.max("rejected").alias("rejected"))
    return tuple(each.agg(F.sum("lines"), F.sum("rejected")).first())


def read_index(spark: SparkSession, index_dir: str) -> DataFrame:
    """The index as it stands: one document per (index_name, doc_id)."""
    return spark.read.parquet(index_dir).select("index_name", "doc_id", "source").dropDuplicates(["index_name", "doc_id"])


def start_indexer(
    spark: SparkSession, source: KafkaTopic | MessageFolder, work_dir: str, index_date: _dt.date | str, by_event_date: bool = False,
    available_now: bool = False,
) -> StreamingQuery:
    """Index decoded lines from a topic or folder under ``work_dir``: index, rejects, counts and checkpoint."""
    docs = index_documents(read_messages(spark, source), index_date, by_event_date)
    folders = [os.path.join(work_dir, name) for name in ("index", "rejects", "counts")]
    writer = docs.writeStream.foreachBatch(lambda batch, number: write_index_batch(batch, number, *folders))
    writer = writer.option("checkpointLocation", os.path.join(work_dir, "checkpoint"))
    return run_available(writer) if available_now else writer.trigger(processingTime=BATCH_INTERVAL).start()


def index_decoded_events_daily(spark: SparkSession, base_dir: str, index_date: str = "2024-03-17",
                               by_event_date: bool = False) -> DataFrame:
    """Index the landed decoded events as daily documents and return the index."""
    work = scratch_dir(spark, "index_decoded_events_daily")
    start_indexer(spark, MessageFolder(table_path(base_dir, "decoded_events")), work, index_date, by_event_date, available_now=True)
    return read_index(spark, os.path.join(work, "index"))
