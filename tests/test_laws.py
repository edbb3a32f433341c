"""Laws the jobs promise, checked on the sample tables."""

from pyspark.sql import functions as F
from classpulse.plans import decoding
from classpulse.plans.common import decode_settings
from classpulse.sources.tables import read_table
from classpulse.streaming.decode_stream import decode_messages
from tests.compare import rows_counter


def test_kept_plus_rejected_is_input(spark, sf_dir):
    lines = read_table(spark, sf_dir, "access_log").count()
    classified = decoding.filter_valid_requests(spark, sf_dir)
    assert classified.count() == lines
    report = decoding.decode_reject_report(spark, sf_dir).agg(F.sum("lines")).first()[0]
    assert report == lines


def test_lookups_keep_row_counts(spark, sf_dir):
    accepted = decoding.parse_access_log(spark, sf_dir).count()
    for job in (decoding.lookup_institution, decoding.lookup_platform, decoding.resolve_role, decoding.classify_play_type):
        assert job(spark, sf_dir).count() == accepted


def test_stream_decoder_equals_batch_decoder_on_shared_columns(spark, tiny_dir):
    messages = read_table(spark, tiny_dir, "beacon_messages")
    code_maps = read_table(spark, tiny_dir, "code_maps")
    streamed = decode_messages(spark, messages, code_maps, decode_settings(spark))
    from classpulse.operators.events import decode_events

    batch = decode_events(messages, code_maps, decode_settings(spark), allow_list=False, keep=("kafka_partition", "kafka_offset"))
    cols = ["kafka_partition", "kafka_offset", "event_time", "uid", "institution_id", "platform", "play_type", "role", "stream_id", "attrs"]
    assert rows_counter(streamed.select(*cols).collect()) == rows_counter(batch.select(*cols).collect())
    allow_listed = decode_events(messages, code_maps, decode_settings(spark), keep=("kafka_partition", "kafka_offset"))
    assert allow_listed.count() == streamed.where(F.col("institution_id").isin(1, 2, 4)).count()


def test_summary_merges_equal_running_one_more_day(spark, sf_dir):
    from classpulse.plans import merges, metrics

    student = merges.accumulate_student_summary(spark, sf_dir, "2024-03-11")
    want = metrics.student_detail_summary(spark, sf_dir, until="2024-03-11").select(*student.columns)
    assert rows_counter(student.collect()) == rows_counter(want.collect())

    teacher = merges.upsert_teacher_summary(spark, sf_dir, "2024-03-11")
    want = metrics.teacher_detail_summary(spark, sf_dir, until="2024-03-11").select(*teacher.columns)
    assert rows_counter(teacher.collect()) == rows_counter(want.collect())

    day_rows = merges.upsert_student_day(spark, sf_dir)
    assert rows_counter(day_rows.collect()) == rows_counter(metrics.student_action_day(spark, sf_dir).collect())


def test_expiry_and_replacement_laws(spark, sf_dir):
    from classpulse.functions.timefmt import SENTINEL_TS
    from classpulse.operators import merge as mg
    from classpulse.operators import metrics as m
    from classpulse.plans import merges, metrics

    early = merges.expire_missed_lessons(spark, sf_dir, "2024-03-08")
    late = merges.expire_missed_lessons(spark, sf_dir, "2024-03-14")
    assert early.count() == late.count()
    key = m.LESSON_KEYS
    missed_early = {tuple(r[k] for k in key) for r in early.where("status = 4").collect()}
    missed_late = {tuple(r[k] for k in key) for r in late.where("status = 4").collect()}
    assert missed_early <= missed_late
    summary = metrics.lesson_detail_summary(spark, sf_dir, expire=False)
    once = mg.expire_missed_lessons(summary, "2024-03-12", SENTINEL_TS)
    twice = mg.expire_missed_lessons(once, "2024-03-12", SENTINEL_TS)
    assert rows_counter(once.collect()) == rows_counter(twice.collect())

    replaced = merges.replace_lesson_dim(spark, sf_dir)
    lessons = read_table(spark, sf_dir, "lesson_dim")
    changes = m.latest_lessons(lessons.where(F.col("begin_time") >= F.lit("2024-03-09").cast("timestamp")))
    again = mg.replace_rows(replaced, changes.select(*replaced.columns), merges.LESSON_DIM_KEYS)
    assert rows_counter(again.collect()) == rows_counter(replaced.collect())

    merged = merges.upsert_institution_day(spark, sf_dir)
    changes = metrics.institution_detail_day(spark, sf_dir).where(F.col("dt") >= F.lit("2024-03-10").cast("date"))
    again = mg.keyed_merge(merged, changes, merges.INSTITUTION_DAY_KEYS)
    assert rows_counter(again.collect()) == rows_counter(merged.collect())


def test_metrics_from_logs_equal_metrics_from_decoded_json(spark, sf_dir):
    from classpulse.operators import metrics as m
    from classpulse.operators.events import event_json
    from classpulse.operators.facts import typed_facts
    from classpulse.plans import metrics
    from classpulse.plans.common import metric_settings

    day = "2024-03-10"
    decoded = event_json(decoding.decode_access_logs(spark, sf_dir, day)).select(
        F.lit(day).cast("date").alias("dt"), F.col("json").alias("value")
    )
    via_json = m.institution_day(typed_facts(decoded), read_table(spark, sf_dir, "institution_dim"), metric_settings())
    direct = metrics.institution_day_from_logs(spark, sf_dir, day)
    assert rows_counter(direct.collect()) == rows_counter(via_json.select(*direct.columns).collect())
