"""When, where and how faithfully students watch: sessions, retention and regions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from classpulse.functions.timefmt import MISSING_TIME_MS, utc_date
from classpulse.operators.geo import geolocate_text
from classpulse.operators.metrics import is_viewer, viewer_facts
from classpulse.settings import MetricSettings


def timed_viewer_facts(facts: DataFrame, s: MetricSettings) -> DataFrame:
    """Viewer events of identified users at a known institution and a real time."""
    real_time = F.unix_millis("event_time") > MISSING_TIME_MS
    return viewer_facts(facts, s).where((F.col("institution_id") != -1) & real_time)


def _plays() -> Column:
    return F.count_if(F.col("action") == "startplay")


def _beats() -> Column:
    return F.count_if(F.col("action") == "heartbeat")


def viewing_sessions(facts: DataFrame, s: MetricSettings, gap_seconds: int = 300) -> DataFrame:
    """Runs of a student's events on one stream, each at most ``gap_seconds`` after the one before.

    ``facts`` has a ``line_digest`` column: events with equal ones count once.
    Events are first folded into time slots no wider than the gap, which never
    split a session wrongly, so the window that finds the gaps sees a few slots
    an hour however many events a shared screen sends.
    """
    keys, gap = ["uid", "institution_id", "stream_id"], gap_seconds * 1000
    events = timed_viewer_facts(facts, s).where(F.col("stream_id") != "-")
    once = events.select(*keys, "action", F.unix_millis("event_time").alias("ms"), "line_digest").distinct()
    slots = once.groupBy(*keys, F.floor(F.col("ms") / max(gap, 1)).alias("slot")).agg(
        F.min("ms").alias("begin_ms"), F.max("ms").alias("end_ms"), _plays().alias("plays"), _beats().alias("beats")
    )
    in_order = Window.partitionBy(*keys).orderBy("slot")
    starts = F.coalesce(F.col("begin_ms") - F.lag("end_ms").over(in_order) > gap, F.lit(True))
    numbered = slots.withColumn("starts", starts.cast("int")).withColumn("session", F.sum("starts").over(in_order))
    return numbered.groupBy(*keys, "session").agg(
        F.timestamp_millis(F.min("begin_ms")).alias("begin_time"),
        F.timestamp_millis(F.max("end_ms")).alias("end_time"),
        F.sum("plays").alias("lesson_num"),
        (F.sum("beats") * s.heartbeat_seconds).alias("listen_time"),
    ).drop("session")


def student_retention(facts: DataFrame, s: MetricSettings) -> DataFrame:
    """Per institution and first viewing date: how many of those students watch on each later day.

    Every student is active on the first day, so that day's count is the cohort's size.
    """
    active = timed_viewer_facts(facts, s).select("institution_id", "uid", utc_date(F.col("event_time")).alias("day")).distinct()
    first = F.min("day").over(Window.partitionBy("institution_id", "uid"))
    counts = active.withColumn("cohort_date", first).groupBy(
        "institution_id", "cohort_date", F.date_diff("day", "cohort_date").alias("day_number")
    ).agg(F.count(F.lit(1)).alias("student_num"))
    size = F.max(F.when(F.col("day_number") == 0, F.col("student_num"))).over(Window.partitionBy("institution_id", "cohort_date"))
    return counts.withColumn("cohort_size", size).select(
        "institution_id", "cohort_date", "day_number", "cohort_size", "student_num",
        (F.col("student_num") / F.col("cohort_size")).alias("retention"),
    )


def audience_by_region(facts: DataFrame, ranges: DataFrame, s: MetricSettings) -> DataFrame:
    """Per day, institution, country and province: students, plays and listening time.

    Events are counted per address and student before addresses are located.
    A place that the directory doesn't know is '-'.
    """
    per_address = facts.where(is_viewer(s)).groupBy("dt", "institution_id", "nginx_ip", "uid").agg(
        _plays().alias("plays"), _beats().alias("beats")
    )
    located = geolocate_text(per_address, ranges, "nginx_ip")

    def place(n: int) -> Column:
        return F.coalesce(F.nullif(F.get("fields", F.lit(n)), F.lit("")), F.lit("-"))

    return located.groupBy("dt", "institution_id", place(0).alias("country"), place(1).alias("province")).agg(
        F.count_distinct(F.when(F.col("uid") != "-", F.col("uid"))).alias("student_num"),
        F.sum("plays").alias("lesson_num"),
        (F.sum("beats") * s.heartbeat_seconds).alias("listen_time"),
    )
