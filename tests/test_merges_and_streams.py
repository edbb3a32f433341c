"""Merge policies, lesson expiry, replay de-duplication and closed-form accumulation."""

import datetime as dt
import random

from pyspark.sql import functions as F

from classpulse.functions.timefmt import SENTINEL_TS
from classpulse.operators import merge as mg
from classpulse.streaming.dedupe import dedupe_messages

UTC = dt.timezone.utc


def ts(h, m=0, day=1):
    return dt.datetime(2024, 3, day, h, m, tzinfo=UTC)


def test_accumulate_student_lesson_example(spark):
    schema = "k string, first timestamp, last timestamp, n bigint, t bigint"
    cur = spark.createDataFrame([("a", ts(9), ts(10), 2, 60), ("b", None, ts(10), 1, 30)], schema)
    chg = spark.createDataFrame([("a", ts(8), ts(9, 30), 1, 30), ("b", ts(7), None, 1, 0), ("c", ts(6), ts(7), 1, 30)], schema)
    policies = {"first": mg.KEEP_FIRST, "last": mg.OVERWRITE, "n": mg.ADD, "t": mg.ADD}
    out = {r.k: r for r in mg.keyed_merge(cur, chg, ["k"], policies).collect()}
    a = out["a"]
    assert (a.first.astimezone(UTC), a.last.astimezone(UTC), a.n, a.t) == (ts(9), ts(9, 30), 3, 90)
    assert out["b"].first.astimezone(UTC) == ts(7) and out["b"].last is None
    assert out["c"].n == 1


def test_overwrite_merge_is_idempotent_and_keeps_unmatched(spark):
    cur = spark.createDataFrame([(1, "x", 5), (2, "y", 6)], "k int, name string, v bigint")
    chg = spark.createDataFrame([(2, None, 7), (3, "z", 8)], "k int, name string, v bigint")
    once = mg.keyed_merge(cur, chg, ["k"])
    twice = mg.keyed_merge(once, chg, ["k"])
    assert sorted(once.collect()) == sorted(twice.collect())
    assert sorted(tuple(r) for r in once.collect()) == [(1, "x", 5), (2, None, 7), (3, "z", 8)]


def test_expire_missed_lessons(spark):
    rows = [(1, ts(10, day=11)), (1, ts(10, day=12)), (1, SENTINEL_TS), (1, None), (2, ts(1, day=1))]
    df = spark.createDataFrame(rows, "status int, begin_time timestamp")
    out = [r.status for r in mg.expire_missed_lessons(df, "2024-03-12", SENTINEL_TS).collect()]
    assert out == [4, 1, 1, 1, 2]
    again = mg.expire_missed_lessons(mg.expire_missed_lessons(df, "2024-03-12", SENTINEL_TS), "2024-03-12", SENTINEL_TS)
    assert [r.status for r in again.collect()] == out


def brute_force_dedupe(msgs):
    ordered = sorted(msgs, key=lambda m: (m[3], m[1], m[2]))
    last_seen, kept = {}, []
    for m in ordered:
        prev = last_seen.get(m[4])
        if prev is None or (m[3] - prev) > dt.timedelta(hours=48):
            kept.append(m)
        last_seen[m[4]] = m[3]
    return sorted(kept)


def test_dedupe_matches_brute_force(spark):
    rnd = random.Random(7)
    base = dt.datetime(2024, 3, 4, tzinfo=UTC)
    msgs = []
    for off in range(400):
        value = f"line-{rnd.randint(0, 30)}"
        t = base + dt.timedelta(minutes=rnd.randint(0, 60 * 24 * 9))
        msgs.append(("beacon-raw", rnd.randint(0, 3), off, t, value))
    # Copies exactly 48 hours apart are still duplicates; a chain keeps dropping.
    msgs += [("beacon-raw", 0, 1000, base, "edge"), ("beacon-raw", 0, 1001, base + dt.timedelta(hours=48), "edge"),
             ("beacon-raw", 0, 1002, base + dt.timedelta(hours=90), "edge")]
    df = spark.createDataFrame(msgs, "topic string, kafka_partition int, kafka_offset bigint, kafka_time timestamp, value string")
    got = sorted((r.topic, r.kafka_partition, r.kafka_offset, r.kafka_time.astimezone(UTC), r.value)
                 for r in dedupe_messages(df).collect())
    assert got == brute_force_dedupe(msgs)
    assert {m[4] for m in got} == {m[4] for m in msgs}


def test_institution_day_by_event_date_keeps_plays(spark, sf_dir):
    from classpulse.plans import metrics

    by_landing = metrics.institution_detail_day(spark, sf_dir).agg(F.sum("lesson_num")).first()[0]
    by_event = metrics.institution_day_by_event_date(spark, sf_dir).agg(F.sum("lesson_num")).first()[0]
    assert by_landing == by_event


def test_dedupe_stream_in_any_order_of_arrival(spark):
    import os
    import tempfile
    import time

    from classpulse.streaming.dedupe import kept_messages, write_dedupe_batch
    from classpulse.streaming.sources import run_available

    rnd = random.Random(11)
    base = dt.datetime(2024, 3, 4, tzinfo=UTC)
    msgs = []
    for off in range(300):
        t = base + dt.timedelta(minutes=rnd.randint(0, 60 * 24 * 8))
        msgs.append(("beacon-raw", rnd.randint(0, 2), off, t, f"line-{rnd.randint(0, 20)}"))
    schema = "topic string, kafka_partition int, kafka_offset bigint, kafka_time timestamp, value string"
    cut = base + dt.timedelta(days=4)
    work = tempfile.mkdtemp(prefix="dedupe-stream-")
    inbox = os.path.join(work, "inbox")
    early = spark.createDataFrame([m for m in msgs if m[3] < cut], schema)
    late = spark.createDataFrame([m for m in msgs if m[3] >= cut], schema)
    # Two micro-batches, the later messages first.
    late.coalesce(1).write.parquet(os.path.join(inbox, "b"))
    time.sleep(1.1)
    early.coalesce(1).write.parquet(os.path.join(inbox, "a"))
    summaries = os.path.join(work, "summaries")
    stream = spark.readStream.schema(early.schema).option("maxFilesPerTrigger", 1).parquet(os.path.join(inbox, "*"))
    writer = stream.writeStream.foreachBatch(lambda b, i: write_dedupe_batch(b, i, summaries)).option(
        "checkpointLocation", os.path.join(work, "ckpt")
    )
    run_available(writer)
    kept = kept_messages(spark, summaries)
    got = sorted((r.topic, r.kafka_partition, r.kafka_offset, r.kafka_time.astimezone(UTC), r.value)
                 for r in kept.collect())
    assert got == brute_force_dedupe(msgs)


def test_interruptions_merge_in_any_order_and_ties_end_a_broadcast(spark):
    import json

    from classpulse.streaming.broadcasts import find_interruptions, publish_slots

    # Made up for the test: (stream, action, second).
    events = [
        ("broke", "startpublish", 10_000), ("broke", "uploadspeed", 11_800), ("broke", "startpublish", 13_601),
        ("broke", "stoppublish", 13_700), ("tie", "stoppublish", 20_000), ("tie", "startpublish", 20_000),
        ("only", "uploadspeed", 30_000), ("exact", "startpublish", 40_000), ("exact", "stoppublish", 41_800),
        ("after", "stoppublish", 50_000), ("after", "uploadspeed", 50_060),
    ]
    rows = [
        (None, json.dumps({"institution_id": "1", "stream_id": s, "action": a, "nginx_time": str(t * 1000)}))
        for s, a, t in events
    ]
    slots = [publish_slots(spark.createDataFrame(part, "dt date, value string")) for part in (rows[6:], rows[::2], rows[:7])]
    found = find_interruptions(slots[0].unionByName(slots[1]).unionByName(slots[2]))
    got = {(r.stream_id, r.a, r.b) for r in found.selectExpr("stream_id", "unix_seconds(last_time) a", "unix_seconds(next_time) b").collect()}
    assert got == {("broke", 11_800, 13_601), ("only", 30_000, None)}
