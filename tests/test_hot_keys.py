"""Metrics when one lecture, address or group holds most of the rows."""

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from classpulse.operators import metrics as m
from classpulse.operators import skew
from classpulse.plans import metrics, relational
from classpulse.plans.common import facts, metric_settings
from classpulse.sources.tables import read_table


def node_names(df):
    return [line.lstrip(" :+-*(0123456789)").split("(")[0] for line in df._jdf.queryExecution().sparkPlan().toString().splitlines()]


def test_hot_lecture_is_spread_over_tasks(spark, monkeypatch):
    viewers = spark.range(20_000).select(
        F.when(F.col("id") % 2 == 0, "open").otherwise(F.concat(F.lit("s"), F.col("id") % 500)).alias("stream_id"), F.col("id").cast("string").alias("uid")
    )
    teachers = spark.createDataFrame([("open", "t1"), ("open", "t2"), ("s1", "t3"), ("none", "t4")], "stream_id string, teacher_id string")
    expected = Counter(viewers.join(teachers, "stream_id").select("stream_id", "uid", "teacher_id").collect())
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 0)
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "8"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        joined = skew.join_hot_keys(viewers, teachers, ["stream_id"], "uid", 4).select("stream_id", "uid", "teacher_id")
        assert Counter(joined.collect()) == expected
        per_task = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
        assert len(per_task) == 8 and max(per_task) < 2.5 * sum(per_task) / 8
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_teacher_day_is_the_same_when_lessons_are_not_broadcast(spark, tiny_dir, monkeypatch):
    expected = Counter(metrics.teacher_action_day(spark, tiny_dir).collect())
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 0)
    assert Counter(metrics.teacher_action_day(spark, tiny_dir).collect()) == expected


def test_attendance_hashes_raw_events(spark, tiny_dir):
    names = node_names(m.student_lesson_day(facts(spark, tiny_dir), metric_settings()))
    aggregates = [n for n in names if n.endswith("Aggregate")]
    assert aggregates[-2:] == ["HashAggregate"] * 2


def test_attendance_takes_the_latest_address(spark):
    rnd = random.Random(1)
    day, start = dt.date(2024, 3, 4), dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)
    events = [
        (day, 1, "s", f"u{rnd.randint(0, 5)}", 2, rnd.choice(["startplay", "heartbeat", "x"]), start + dt.timedelta(seconds=rnd.randint(0, 30)), rnd.choice(["a", "b", "c", None]))
        for _ in range(300)
    ]
    df = spark.createDataFrame(events, "dt date, institution_id int, stream_id string, uid string, platform int, action string, event_time timestamp, nginx_ip string")
    for r in m.student_lesson_day(df, metric_settings()).collect():
        own = [e for e in events if e[3] == r.student_id]
        plays = [e[6] for e in own if e[5] == "startplay"]
        assert r.last_ip == max(own, key=lambda e: (e[6], e[7] or ""))[7]
        assert r.enter_num == len(plays) and r.listen_time == 30 * sum(e[5] == "heartbeat" for e in own)
        assert r.first_enter_time.astimezone(dt.timezone.utc) == min(plays) and r.last_exit_time.astimezone(dt.timezone.utc) == max(e[6] for e in own)


def test_registered_aggregate_gets_one_row_a_split(spark, sf_dir):
    names = node_names(relational.udaf_sum_product(spark, sf_dir))
    python = next(k for k, n in enumerate(names) if "Python" in n)
    assert "HashAggregate" in names[python:]
    found = {r.l_returnflag: r.sumproduct for r in relational.udaf_sum_product(spark, sf_dir).collect()}
    lines = read_table(spark, sf_dir, "lineitem").select("l_returnflag", F.expr("double(l_extendedprice) * double(l_quantity)").alias("x")).toPandas()
    assert found == pytest.approx(lines.groupby("l_returnflag").x.sum().to_dict())
