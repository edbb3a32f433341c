"""Streaming daily institution metrics with approximate distinct counts.

Exact distinct counts would keep every student and stream id in the state
store.  HyperLogLog sketches (``approx_count_distinct``) keep a fixed-size
state per group instead: the groups are (institution, platform, play type,
event day), so the state grows with days, not with users.  Plays and
listening time stay exact.  Late rows update their day whenever they arrive;
no watermark drops them.

Each micro-batch emits the groups it changed (update mode).  The output table
is an append log of group versions written per batch attempt (a replayed
batch writes the same rows again); readers take each group's newest version.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classpulse.functions.timefmt import utc_date
from classpulse.operators.facts import typed_facts
from classpulse.operators.metrics import DAILY_INSTITUTION_COLUMNS, _action, _count_if, is_publisher, is_viewer
from classpulse.plans.common import metric_settings, scratch_dir
from classpulse.sources.tables import read_table, table_path
from classpulse.streaming.sources import batch_attempt_dir, parquet_file_stream, run_available

GROUP_KEYS = ["id", "platform", "play_type", "dt"]
# Relative standard deviation of the distinct-count sketches.
SKETCH_RSD = 0.01


def approx_institution_day(facts: DataFrame, s=None) -> DataFrame:
    """Streaming aggregate per (institution, platform, play type, UTC event day)."""
    s = s or metric_settings()
    viewer = is_viewer(s)
    keyed = facts.withColumn("dt", utc_date(F.col("event_time")))
    return keyed.groupBy(F.col("institution_id").alias("id"), "platform", "play_type", "dt").agg(
        F.approx_count_distinct(F.when(viewer & (F.col("uid") != "-"), F.col("uid")), SKETCH_RSD).alias("student_num"),
        _count_if(viewer & _action("startplay")).alias("lesson_num"),
        F.approx_count_distinct(
            F.when(_action("startpublish") & is_publisher(s), F.col("stream_id")), SKETCH_RSD
        ).alias("lesson_distinct_num"),
        F.sum(F.when(viewer & _action("heartbeat"), F.lit(s.heartbeat_seconds)).otherwise(0)).cast("bigint").alias("listen_time"),
    )


def with_institution(rows: DataFrame, institutions: DataFrame) -> DataFrame:
    dim = institutions.select(F.col("id").alias("_id"), F.col("name").alias("_name"), F.col("type").alias("_type"))
    out = rows.join(dim, F.col("id") == F.col("_id"), "left")
    return out.withColumns(
        {
            "name": F.coalesce("_name", F.lit("-")),
            "type": F.coalesce("_type", F.lit(-1)),
            "lesson_type": F.lit(1),
        }
    ).select(*DAILY_INSTITUTION_COLUMNS)


def write_update_batch(batch: DataFrame, batch_id: int, institutions: DataFrame, out_dir: str) -> None:
    rows = with_institution(batch, institutions).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    rows.write.parquet(batch_attempt_dir(out_dir, batch_id))


def read_latest(spark: SparkSession, out_dir: str) -> DataFrame:
    """Each group's newest version from the update log."""
    log = spark.read.parquet(out_dir).select(*DAILY_INSTITUTION_COLUMNS, "batch_id")
    latest = log.groupBy(*GROUP_KEYS).agg(F.max_by(F.struct(*[c for c in DAILY_INSTITUTION_COLUMNS if c not in GROUP_KEYS]), "batch_id").alias("r"))
    return latest.select(*GROUP_KEYS, "r.*").select(*DAILY_INSTITUTION_COLUMNS)


def stream_institution_day_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the streaming aggregate over the landed decoded events and return the output table."""
    work = scratch_dir(spark, "stream_institution_day_approx")
    out_dir = os.path.join(work, "updates")
    institutions = read_table(spark, base_dir, "institution_dim")
    lines = parquet_file_stream(spark, table_path(base_dir, "decoded_events"))
    agg = approx_institution_day(typed_facts(lines))
    writer = (
        agg.writeStream.outputMode("update")
        .foreachBatch(lambda b, i: write_update_batch(b, i, institutions, out_dir))
        .option("checkpointLocation", os.path.join(work, "checkpoint"))
    )
    run_available(writer)
    return read_latest(spark, out_dir)
