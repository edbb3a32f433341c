"""One typed table of decoded events by the date on which they happened.

Landing folders hold late and repeated lines.  The store keeps each distinct
line once, in the partition of its own date, with the first day it landed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classpulse.functions.timefmt import utc_date
from classpulse.operators.facts import malformed_lines, typed_facts
from classpulse.plans.common import decoded_lines, scratch_dir
from classpulse.sources.warehouse import is_published, publish_partitions, read_partitions

COLUMNS = [
    "event_date", "event_time", "institution_id", "platform", "play_type", "action", "role", "uid", "stream_id", "ip",
    "landed", "value",
]


def distinct_events(lines: DataFrame) -> DataFrame:
    """Distinct JSON-object lines of (dt, value) as typed events."""
    once = lines.groupBy("value").agg(F.min("dt").alias("landed")).withColumn("line", F.col("value"))
    events = typed_facts(once, keep=("landed", "line")).withColumnRenamed("line", "value")
    return events.withColumns(
        {"event_date": utc_date(F.col("event_time")), "ip": F.coalesce("nginx_ip", F.lit("-"))}
    ).select(*COLUMNS)


def read_event_store(spark: SparkSession, store_dir: str) -> DataFrame:
    events = read_partitions(spark, os.path.join(store_dir, "events"), "event_date")
    return events.withColumn("event_date", F.col("event_date").cast("date")).select(*COLUMNS)


def add_landed_lines(spark: SparkSession, store_dir: str, lines: DataFrame) -> None:
    """Add landing days (dt, value) to the store, in any order; adding one again changes no event.

    Only the dates on which the new events happened are read and written.
    Lines that aren't JSON objects are set aside in ``rejects``, by landing day.
    """
    events_dir = os.path.join(store_dir, "events")
    new = distinct_events(lines)
    if is_published(spark, events_dir):
        dates = new.select("event_date").distinct()
        old = read_event_store(spark, store_dir).join(F.broadcast(dates), "event_date", "left_semi")
        first = new.select(*COLUMNS).unionByName(old).groupBy("value").agg(
            F.min("landed").alias("landed"), *[F.first(c).alias(c) for c in COLUMNS if c not in ("value", "landed")]
        )
        new = first.select(*COLUMNS)
    publish_partitions(new, events_dir, "event_date")
    publish_partitions(malformed_lines(lines), os.path.join(store_dir, "rejects"))


def build_event_store(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Fold all landing days of decoded events into a store and return its events."""
    store_dir = store_dir or scratch_dir(spark, "event-store")
    add_landed_lines(spark, store_dir, decoded_lines(spark, base_dir).select("dt", "value"))
    return read_event_store(spark, store_dir)
