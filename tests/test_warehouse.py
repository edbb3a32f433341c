"""Reporting tables: re-running a day replaces its rows, replaying a batch adds nothing."""

import tempfile

import pytest
from pyspark.sql import functions as F

from classpulse.operators import metrics as m
from classpulse.plans import event_store, metrics, publish
from classpulse.plans.common import decoded_lines
from classpulse.sources.warehouse import publish_partitions, read_partitions
from tests.compare import rows_counter


def test_rerun_day_replaces_partition(spark, tiny_dir):
    table = tempfile.mkdtemp(prefix="inst-day-")
    publish.publish_institution_day(spark, tiny_dir, table)
    publish.publish_institution_day(spark, tiny_dir, table, "2024-03-10")
    publish.publish_institution_day(spark, tiny_dir, table, "2024-03-10")
    stored = read_partitions(spark, table)
    expected = metrics.institution_detail_day(spark, tiny_dir)
    assert rows_counter(stored.select(*expected.columns).collect()) == rows_counter(expected.collect())


def test_replayed_batch_is_not_added_twice(spark, tiny_dir):
    table = tempfile.mkdtemp(prefix="student-summary-") + "/t"
    publish.accumulate_student_summary_day(spark, tiny_dir, table, "2024-03-10")
    once = publish.accumulate_student_summary_day(spark, tiny_dir, table, "2024-03-11")
    totals_once = once.agg(F.sum("total_listen_time")).first()[0]
    again = publish.accumulate_student_summary_day(spark, tiny_dir, table, "2024-03-11")
    assert again.agg(F.sum("total_listen_time")).first()[0] == totals_once
    assert rows_counter(again.collect()) == rows_counter(once.collect())


def test_empty_rerun_clears_the_day(spark):
    table = tempfile.mkdtemp(prefix="empty-day-")
    rows = spark.sql("SELECT * FROM VALUES (1, DATE'2024-03-10'), (2, DATE'2024-03-11') AS t(n, dt)")
    publish_partitions(rows, table)
    publish_partitions(rows.where("n > 2"), table, parts=("2024-03-10",))
    assert [r.n for r in read_partitions(spark, table).collect()] == [2]


def test_event_store_is_the_same_in_any_order_of_landing_days(spark, odd_dir):
    lines = decoded_lines(spark, odd_dir).select("dt", "value").where("dt BETWEEN '2024-03-08' AND '2024-03-10'")
    store = tempfile.mkdtemp(prefix="event-store-")
    for day in ("2024-03-10", "2024-03-08", "2024-03-09", "2024-03-08"):
        event_store.add_landed_lines(spark, store, lines.where(f"dt = '{day}'"))
    expected = event_store.distinct_events(lines).collect()
    assert expected and rows_counter(event_store.read_event_store(spark, store).collect()) == rows_counter(expected)


@pytest.mark.parametrize("accumulate, at_once", [
    (publish.accumulate_lesson_summary_day, metrics.lesson_detail_summary),
    (publish.accumulate_student_lesson_day, lambda *a, until: m.accumulate_student_lessons(metrics.student_lesson_days(*a, until=until))),
    (publish.accumulate_teacher_summary_day, metrics.teacher_detail_summary),
])
def test_summaries_updated_daily_equal_all_days_at_once(spark, tiny_dir, accumulate, at_once):
    table = tempfile.mkdtemp(prefix="summary-") + "/t"
    for day in ("2024-03-04", "2024-03-05", "2024-03-05", "2024-03-06"):
        stored = accumulate(spark, tiny_dir, table, day)
    expected = at_once(spark, tiny_dir, until="2024-03-06").select(*stored.columns).collect()
    assert expected and rows_counter(stored.collect()) == rows_counter(expected)
