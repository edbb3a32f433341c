"""Merging new results into the reporting tables.

Each job builds a current table from the landing days up to a cut-off and
the changes from the days after it, then merges them with the keyed merge of
``classpulse.operators.merge``; the result equals computing every day at once.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classpulse.functions.timefmt import SENTINEL_TS
from classpulse.operators import merge as mg
from classpulse.operators import metrics as m
from classpulse.plans import metrics as jobs
from classpulse.plans.common import facts, metric_settings
from classpulse.sources.tables import read_table

INSTITUTION_DAY_KEYS = ["id", "play_type", "platform", "dt"]
STUDENT_DAY_KEYS = ["id", "institution_id", "play_type", "platform", "dt"]
TEACHER_DAY_KEYS = ["id", "institution_id", "dt"]
LESSON_DIM_KEYS = ["institution_id", "stream_id"]


def _utc(day: str) -> _dt.datetime:
    return _dt.datetime.fromisoformat(day).replace(tzinfo=_dt.timezone.utc)


def _prev(day: str) -> str:
    return (_dt.date.fromisoformat(day) - _dt.timedelta(days=1)).isoformat()


def upsert_institution_day(spark: SparkSession, base_dir: str, cut: str = "2024-03-10") -> DataFrame:
    """Daily institution rows up to ``cut`` merged with the rows from ``cut`` on (overwrite)."""
    rows = jobs.institution_detail_day(spark, base_dir)
    current = rows.where(F.col("dt") <= F.lit(cut).cast("date"))
    changes = rows.where(F.col("dt") >= F.lit(cut).cast("date"))
    return mg.keyed_merge(current, changes, INSTITUTION_DAY_KEYS)


def replace_lesson_dim(spark: SparkSession, base_dir: str, current_before: str = "2024-03-11",
                       changes_from: str = "2024-03-09") -> DataFrame:
    """Lesson rows replaced whole by newer versions of the same (institution, stream)."""
    lessons = read_table(spark, base_dir, "lesson_dim")
    reduced = m.latest_lessons(lessons)
    current = reduced.where(F.col("begin_time").isNull() | (F.col("begin_time") < F.lit(_utc(current_before))))
    changes = m.latest_lessons(lessons.where(F.col("begin_time") >= F.lit(_utc(changes_from))))
    return mg.replace_rows(current, changes.select(*current.columns), LESSON_DIM_KEYS)


def upsert_lesson_summary(spark: SparkSession, base_dir: str, day: str = "2024-03-11") -> DataFrame:
    """One day's lesson rows, totals already added to the previous ones, overwrite-merged into the summary."""
    current = jobs.lesson_detail_summary(spark, base_dir, until=_prev(day))
    today = m.lesson_day_rows(facts(spark, base_dir, day), read_table(spark, base_dir, "lesson_dim"), metric_settings())
    prior = current.select(
        *m.LESSON_KEYS,
        *[F.col(f"total_{x}").alias(f"_prior_{x}") for x in ("student_num", "listen_time", "lesson_num")],
    )
    changes = today.join(prior, m.LESSON_KEYS, "left").withColumns(
        {f"total_{x}": F.col(f"today_{x}") + F.coalesce(F.col(f"_prior_{x}"), F.lit(0)) for x in ("student_num", "listen_time", "lesson_num")}
    ).select(*m.LESSON_SUMMARY_COLUMNS)
    return mg.keyed_merge(current, changes, m.LESSON_KEYS)


def expire_missed_lessons(spark: SparkSession, base_dir: str, as_of: str = "2024-03-12") -> DataFrame:
    """Scheduled lessons (status 1) whose begin date is before ``as_of`` marked missed (4)."""
    summary = jobs.lesson_detail_summary(spark, base_dir, expire=False)
    return mg.expire_missed_lessons(summary, as_of, SENTINEL_TS).select(*m.LESSON_KEYS, "begin_time", "status")


STUDENT_LESSON_MERGE_COLUMNS = [
    "institution_id", "stream_id", "student_id", "platform", "first_enter_time", "last_exit_time",
    "enter_num", "listen_time", "location",
]
STUDENT_LESSON_POLICIES = {
    "first_enter_time": mg.KEEP_FIRST,
    "enter_num": mg.ADD,
    "listen_time": mg.ADD,
    "last_exit_time": mg.OVERWRITE,
    "location": mg.OVERWRITE,
}


def _student_lessons_over(spark: SparkSession, base_dir: str, since=None, until=None) -> DataFrame:
    """Student-in-lesson aggregates treating a range of landing days as one day."""
    daily = jobs.student_lesson_days_over_range(spark, base_dir, since, until)
    return daily.select(*STUDENT_LESSON_MERGE_COLUMNS)


def accumulate_student_lesson(spark: SparkSession, base_dir: str, cut: str = "2024-03-10") -> DataFrame:
    """Student-in-lesson aggregates: keep the first entry, add entries and time, overwrite the rest."""
    current = _student_lessons_over(spark, base_dir, until=cut)
    changes = _student_lessons_over(spark, base_dir, since=(_dt.date.fromisoformat(cut) + _dt.timedelta(days=1)).isoformat())
    return mg.keyed_merge(current, changes, m.STUDENT_LESSON_KEYS, STUDENT_LESSON_POLICIES)


def upsert_student_day(spark: SparkSession, base_dir: str, cut: str = "2024-03-10") -> DataFrame:
    """Student day rows up to ``cut`` merged with those from ``cut`` on (overwrite)."""
    current = jobs.student_action_day(spark, base_dir, until=cut)
    changes = jobs.student_action_day(spark, base_dir, since=cut)
    return mg.keyed_merge(current, changes, STUDENT_DAY_KEYS)


STUDENT_SUMMARY_MERGE_COLUMNS = [c for c in m.STUDENT_SUMMARY_COLUMNS if c != "location"]
STUDENT_SUMMARY_POLICIES = {f"total_{x}": mg.ADD for x in ("lesson_num", "lesson_distinct_num", "listen_time")}


def accumulate_student_summary(spark: SparkSession, base_dir: str, day: str = "2024-03-11") -> DataFrame:
    """One day's student metrics merged into the summary: overwrite profile and today, add totals."""
    current = jobs.student_detail_summary(spark, base_dir, until=_prev(day)).select(*STUDENT_SUMMARY_MERGE_COLUMNS)
    day_rows = m.student_day(facts(spark, base_dir, day), metric_settings())
    changes = m.student_day_changes(
        day_rows, read_table(spark, base_dir, "person_profiles"), read_table(spark, base_dir, "institution_dim")
    ).select(*STUDENT_SUMMARY_MERGE_COLUMNS)
    return mg.keyed_merge(current, changes, m.STUDENT_SUMMARY_KEYS, STUDENT_SUMMARY_POLICIES)


def upsert_teacher_day(spark: SparkSession, base_dir: str, cut: str = "2024-03-10") -> DataFrame:
    """Teacher day rows up to ``cut`` merged with those from ``cut`` on (overwrite)."""
    current = jobs.teacher_action_day(spark, base_dir, until=cut)
    changes = jobs.teacher_action_day(spark, base_dir, since=cut)
    return mg.keyed_merge(current, changes, TEACHER_DAY_KEYS)


TEACHER_SUMMARY_MERGE_COLUMNS = [
    "id", "institution_id", "today_lesson_num", "today_lesson_time", "today_student_num",
    "total_lesson_num", "total_lesson_time", "total_student_num",
]


def teacher_summary_changes(current: DataFrame, day_rows: DataFrame) -> DataFrame:
    """Changes for one day: today's metrics (0 when inactive) and totals = previous + today.

    Every teacher active that day or already in ``current`` gets a row.
    """
    prior = current.select(*m.TEACHER_KEYS, *[F.col(f"total_{x}").alias(f"_p_{x}") for x in m.TEACHER_METRICS])
    today = day_rows.select(*m.TEACHER_KEYS, *[F.col(x).alias(f"_t_{x}") for x in m.TEACHER_METRICS])
    both = prior.join(today, m.TEACHER_KEYS, "full")
    cols = {}
    for x in m.TEACHER_METRICS:
        cols[f"today_{x}"] = F.coalesce(F.col(f"_t_{x}"), F.lit(0)).cast("bigint")
        cols[f"total_{x}"] = (F.coalesce(F.col(f"_p_{x}"), F.lit(0)) + F.coalesce(F.col(f"_t_{x}"), F.lit(0))).cast("bigint")
    return both.select(*m.TEACHER_KEYS, *[v.alias(k) for k, v in cols.items()])


def upsert_teacher_summary(spark: SparkSession, base_dir: str, day: str = "2024-03-11") -> DataFrame:
    """Teacher summary rows whose totals the caller computed, overwrite-merged, totals included."""
    current = jobs.teacher_detail_summary(spark, base_dir, until=_prev(day))
    day_rows = m.teacher_day(facts(spark, base_dir, day), read_table(spark, base_dir, "lesson_dim"), metric_settings())
    changes = teacher_summary_changes(current, day_rows)
    cur = current.select(*TEACHER_SUMMARY_MERGE_COLUMNS)
    return mg.keyed_merge(cur, changes.select(*TEACHER_SUMMARY_MERGE_COLUMNS), m.TEACHER_KEYS)

