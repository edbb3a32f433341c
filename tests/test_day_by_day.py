"""The one-pass summaries equal merging landing days one by one, in date order."""

from pyspark.sql import functions as F

from classpulse.functions.timefmt import SENTINEL_TS
from classpulse.operators import merge as mg
from classpulse.operators import metrics as m
from classpulse.plans import merges, metrics
from classpulse.plans.common import facts, metric_settings
from classpulse.sources.tables import read_table
from tests.compare import rows_counter


def landing_days(spark, base):
    return [r[0] for r in read_table(spark, base, "decoded_events").select("dt").distinct().orderBy("dt").collect()]


def test_lesson_summary_equals_daily_merges(spark, tiny_dir):
    lessons = read_table(spark, tiny_dir, "lesson_dim")
    current = None
    for day in landing_days(spark, tiny_dir):
        today = m.lesson_day_rows(facts(spark, tiny_dir, str(day)), lessons, metric_settings())
        if current is None:
            current = today
        else:
            prior = current.select(*m.LESSON_KEYS, *[F.col(f"total_{x}").alias(f"_p_{x}") for x in ("student_num", "listen_time", "lesson_num")])
            today = today.join(prior, m.LESSON_KEYS, "left").withColumns(
                {f"total_{x}": F.col(f"today_{x}") + F.coalesce(F.col(f"_p_{x}"), F.lit(0)) for x in ("student_num", "listen_time", "lesson_num")}
            ).select(*m.LESSON_SUMMARY_COLUMNS)
            current = mg.keyed_merge(current, today, m.LESSON_KEYS)
        current = mg.expire_missed_lessons(current, str(day), SENTINEL_TS).checkpoint()
    one_pass = metrics.lesson_detail_summary(spark, tiny_dir)
    assert rows_counter(one_pass.select(*m.LESSON_SUMMARY_COLUMNS).collect()) == rows_counter(current.collect())


def test_student_summary_equals_daily_merges(spark, tiny_dir):
    profiles = read_table(spark, tiny_dir, "person_profiles")
    institutions = read_table(spark, tiny_dir, "institution_dim")
    current = None
    for day in landing_days(spark, tiny_dir):
        rows = metrics.student_action_day(spark, tiny_dir, str(day))
        changes = m.student_day_changes(rows, profiles, institutions).select(*merges.STUDENT_SUMMARY_MERGE_COLUMNS)
        if current is None:
            current = changes
        else:
            current = mg.keyed_merge(current, changes, m.STUDENT_SUMMARY_KEYS, merges.STUDENT_SUMMARY_POLICIES)
        current = current.checkpoint()
    one_pass = metrics.student_detail_summary(spark, tiny_dir).select(*merges.STUDENT_SUMMARY_MERGE_COLUMNS)
    assert rows_counter(one_pass.collect()) == rows_counter(current.collect())


def test_teacher_summary_equals_daily_merges(spark, tiny_dir):
    current = None
    for day in landing_days(spark, tiny_dir):
        rows = metrics.teacher_action_day(spark, tiny_dir, str(day))
        if current is None:
            current = merges.teacher_summary_changes(rows.limit(0).select(*m.TEACHER_KEYS, *[F.col(x).alias(f"total_{x}") for x in m.TEACHER_METRICS]), rows)
        else:
            current = mg.keyed_merge(current, merges.teacher_summary_changes(current, rows), m.TEACHER_KEYS)
        current = current.checkpoint()
    cols = [c for c in current.columns]
    one_pass = metrics.teacher_detail_summary(spark, tiny_dir).select(*cols)
    assert rows_counter(one_pass.collect()) == rows_counter(current.collect())
