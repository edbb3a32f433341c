"""Daily and cumulative reporting jobs for institutions, lessons, students and teachers.

``day`` (``yyyy-MM-dd``) restricts a daily job to one landing day; unset, the
job covers every landing day at once, one output row set per day, which is
what running it for each day and upserting would leave.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classpulse.functions.net import ipv4_to_long
from classpulse.functions.timefmt import local_date
from classpulse.operators import metrics as m
from classpulse.operators.events import decode_events
from classpulse.operators.geo import geolocate
from classpulse.plans.common import access_lines, decode_settings, facts, last_landing_day, metric_settings
from classpulse.sources.tables import read_table


def institution_detail_day(spark: SparkSession, base_dir: str, day: str | None = None) -> DataFrame:
    """Per institution, platform, play type and landing day: students, plays, lessons, time."""
    return m.institution_day(facts(spark, base_dir, day), read_table(spark, base_dir, "institution_dim"), metric_settings())


def institution_day_from_logs(spark: SparkSession, base_dir: str, day: str | None = None) -> DataFrame:
    """End to end: decode raw access logs, then compute the daily institution metrics."""
    s = decode_settings(spark)
    events = decode_events(access_lines(spark, base_dir, day), read_table(spark, base_dir, "code_maps"), s, keep=("dt",))
    return m.institution_day(events, read_table(spark, base_dir, "institution_dim"), metric_settings())


def institution_day_by_event_date(spark: SparkSession, base_dir: str, zone: str = "UTC") -> DataFrame:
    """Daily institution metrics by the events' own date, so late rows count on their true day."""
    f = facts(spark, base_dir).withColumn("event_dt", local_date(F.col("event_time"), zone))
    return m.institution_day(f, read_table(spark, base_dir, "institution_dim"), metric_settings(), day_col="event_dt")


def lesson_viewers_per_minute(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live audience curve: distinct viewers and heartbeats per lesson stream and minute."""
    return m.viewers_per_minute(facts(spark, base_dir), metric_settings())


def lesson_detail_summary(spark: SparkSession, base_dir: str, until: str | None = None, expire: bool = True) -> DataFrame:
    """The lesson summary after every landing day (up to ``until``), missed lessons expired."""
    last = last_landing_day(spark, base_dir, until) if expire else None
    return m.lesson_summary(
        facts(spark, base_dir, until=until), read_table(spark, base_dir, "lesson_dim"), metric_settings(), last
    )


def student_lesson_days(spark: SparkSession, base_dir: str, since: str | None = None, until: str | None = None,
                        as_one_day: bool = False) -> DataFrame:
    """Per-day student-in-lesson aggregates with the latest address geolocated.

    With ``as_one_day`` the whole range of landing days is aggregated as if it
    were a single day.
    """
    f = facts(spark, base_dir, since=since, until=until)
    if as_one_day:
        f = f.withColumn("dt", F.lit(None).cast("date"))
    daily = m.student_lesson_day(f, metric_settings())
    daily = daily.withColumn("_ip_num", ipv4_to_long("last_ip"))
    located = geolocate(daily, read_table(spark, base_dir, "ip_ranges"), "_ip_num", out="_fields")
    return located.withColumn("location", F.col("_fields")[1]).drop("_ip_num", "_fields", "last_ip")


def student_lesson_days_over_range(spark: SparkSession, base_dir: str, since: str | None = None,
                                   until: str | None = None) -> DataFrame:
    """Student-in-lesson aggregates over a range of landing days taken as one day."""
    return student_lesson_days(spark, base_dir, since, until, as_one_day=True)


STUDENT_LESSON_COLUMNS = [
    "institution_id", "lesson_id", "stream_id", "lesson_name", "lesson_type", "teach_type", "begin_time",
    "end_time", "status", "student_id", "student_name", "teacher_id", "teacher_name", "first_enter_time",
    "last_exit_time", "enter_num", "listen_time", "location", "platform",
]


def student_lesson_detail_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per student, lesson stream and platform: first entry, last exit, entries, time, location."""
    acc = m.accumulate_student_lessons(student_lesson_days(spark, base_dir))
    lessons = m.latest_lessons(read_table(spark, base_dir, "lesson_dim")).select(
        "institution_id", "stream_id", F.col("id").alias("lesson_id"), F.col("name").alias("lesson_name"),
        F.col("type").alias("lesson_type"), "teach_type", "begin_time", "end_time", "teacher_id", "teacher_name",
    )
    profiles = read_table(spark, base_dir, "person_profiles").select(
        F.col("id").alias("student_id"), F.col("name").alias("student_name")
    )
    out = acc.join(lessons, ["institution_id", "stream_id"], "left").join(profiles, "student_id", "left")
    return out.withColumn("status", F.lit(None).cast("int")).select(*STUDENT_LESSON_COLUMNS)


def student_action_day(spark: SparkSession, base_dir: str, day: str | None = None,
                       since: str | None = None, until: str | None = None) -> DataFrame:
    """Per student, institution, play type, platform and day: plays, distinct lessons, time."""
    f = facts(spark, base_dir, day, since=since, until=until)
    return m.student_action_day(f, read_table(spark, base_dir, "person_profiles"), metric_settings())


def student_detail_summary(spark: SparkSession, base_dir: str, until: str | None = None) -> DataFrame:
    """Per student, institution, play type and platform: profile, today's activity, running totals."""
    days = m.student_day(facts(spark, base_dir, until=until), metric_settings())
    return m.student_summary_from_days(
        days, read_table(spark, base_dir, "person_profiles"), read_table(spark, base_dir, "institution_dim")
    )


def teacher_action_day(spark: SparkSession, base_dir: str, day: str | None = None,
                       since: str | None = None, until: str | None = None) -> DataFrame:
    """Per teacher, institution and day: lessons taught, teaching time, live and on-demand audience."""
    f = facts(spark, base_dir, day, since=since, until=until)
    return m.teacher_action_day(
        f, read_table(spark, base_dir, "lesson_dim"), read_table(spark, base_dir, "person_profiles"), metric_settings()
    )


def teacher_detail_summary(spark: SparkSession, base_dir: str, until: str | None = None) -> DataFrame:
    """Per teacher and institution: profile, the last day's eight metrics and their totals."""
    days = m.teacher_day(facts(spark, base_dir, until=until), read_table(spark, base_dir, "lesson_dim"), metric_settings())
    last = last_landing_day(spark, base_dir, until)
    return m.teacher_summary_from_days(
        days, last, read_table(spark, base_dir, "person_profiles"), read_table(spark, base_dir, "institution_dim")
    )
