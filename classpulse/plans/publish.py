"""Publishing daily results into the reporting tables of a warehouse folder.

Daily tables replace the partitions of the days they hold; accumulated
tables merge one landing day at a time as a recorded batch, so replaying a
day changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classpulse.functions.timefmt import SENTINEL_TS
from classpulse.operators import merge as mg
from classpulse.operators import metrics as m
from classpulse.plans import merges
from classpulse.plans import metrics as jobs
from classpulse.plans.common import facts, metric_settings
from classpulse.sources.tables import read_table
from classpulse.sources.warehouse import merge_batch, publish_partitions, read_current


def publish_institution_day(spark: SparkSession, base_dir: str, table_dir: str, day: str | None = None) -> None:
    """Upsert one day (or every day) of institution metrics: re-running a day replaces its rows."""
    publish_partitions(jobs.institution_detail_day(spark, base_dir, day), table_dir, parts=(day,) if day else ())


def publish_student_day(spark: SparkSession, base_dir: str, table_dir: str, day: str | None = None) -> None:
    """Upsert one day (or every day) of student day rows on their key."""
    publish_partitions(jobs.student_action_day(spark, base_dir, day), table_dir, parts=(day,) if day else ())


def publish_teacher_day(spark: SparkSession, base_dir: str, table_dir: str, day: str | None = None) -> None:
    """Upsert one day (or every day) of teacher day rows on their key."""
    publish_partitions(jobs.teacher_action_day(spark, base_dir, day), table_dir, parts=(day,) if day else ())


def accumulate_student_summary_day(spark: SparkSession, base_dir: str, table_dir: str, day: str) -> DataFrame:
    """Merge one landing day into the student summary table, at most once per day."""
    rows = m.student_day(facts(spark, base_dir, day), metric_settings())
    changes = m.student_day_changes(
        rows, read_table(spark, base_dir, "person_profiles"), read_table(spark, base_dir, "institution_dim")
    ).select(*merges.STUDENT_SUMMARY_MERGE_COLUMNS)
    return merge_batch(spark, table_dir, day, changes, m.STUDENT_SUMMARY_KEYS, merges.STUDENT_SUMMARY_POLICIES)


def accumulate_lesson_summary_day(spark: SparkSession, base_dir: str, table_dir: str, day: str) -> DataFrame:
    """Merge one landing day into the lesson summary table, at most once, and mark lessons missed by then."""
    changes = m.lesson_day_rows(facts(spark, base_dir, day), read_table(spark, base_dir, "lesson_dim"), metric_settings())
    totals = {f"total_{x}": mg.ADD for x in ("student_num", "listen_time", "lesson_num")}
    return merge_batch(
        spark, table_dir, day, changes, m.LESSON_KEYS, totals, lambda rows: mg.expire_missed_lessons(rows, day, SENTINEL_TS)
    )


def accumulate_student_lesson_day(spark: SparkSession, base_dir: str, table_dir: str, day: str) -> DataFrame:
    """Merge one landing day into the student-in-lesson table, at most once per day."""
    changes = jobs.student_lesson_days(spark, base_dir, since=day, until=day).select(*merges.STUDENT_LESSON_MERGE_COLUMNS)
    return merge_batch(spark, table_dir, day, changes, m.STUDENT_LESSON_KEYS, merges.STUDENT_LESSON_POLICIES)


def accumulate_teacher_summary_day(spark: SparkSession, base_dir: str, table_dir: str, day: str) -> DataFrame:
    """Merge one landing day into the teachers' metrics, at most once; "today" is 0 for teachers without events."""
    day_rows = m.teacher_day(facts(spark, base_dir, day), read_table(spark, base_dir, "lesson_dim"), metric_settings())
    current = read_current(spark, table_dir)
    if current is None:
        current = day_rows.where("false").withColumns({f"total_{x}": F.col(x) for x in m.TEACHER_METRICS})
    return merge_batch(spark, table_dir, day, merges.teacher_summary_changes(current, day_rows), m.TEACHER_KEYS)
