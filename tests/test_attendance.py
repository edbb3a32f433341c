"""Attendance, shared accounts, missing users and unmapped codes on made-up rows."""

import datetime as dt
import json

from classpulse.operators.attendance import concurrent_use, fill_missing_users, lesson_attendance
from classpulse.operators.facts import typed_facts
from classpulse.plans.common import metric_settings

DAY = dt.date(2024, 3, 4)
START = 1709510400000  # 2024-03-04 00:00:00 UTC


def lines(spark, events):
    rows = [(DAY, json.dumps({"institution_id": "1", "platform": "2", "action": "heartbeat", "guid": "g", **e, "nginx_time": str(START + int(e["at"] * 1000))})) for e in events]
    return spark.createDataFrame([*rows, (DAY, '{"uid": "cut off')], "dt date, value string")


def test_account_on_two_lessons_at_once_across_a_slot_border(spark):
    # Stream a covers 570 to 630 s, stream b 590 to 620 s; slots end at 600 s.
    beats = [("a", 600), ("a", 630), ("a", 630), ("b", 620)]
    facts = typed_facts(lines(spark, [{"uid": "u", "stream_id": s, "at": at} for s, at in beats]))
    (row,) = concurrent_use(facts, metric_settings()).collect()
    assert row[:5] == ("u", 120, 60_000, 30_000, 2)
    assert row.peak_time.timestamp() * 1000 == START + 590_000


def test_attendance_counts_minutes_from_the_lessons_start(spark):
    def at(seconds):
        return dt.datetime.fromtimestamp(START / 1000 + seconds, dt.timezone.utc)

    lessons = [(1, "s", 1, at(30), at(180)), (1, "later", 1, at(180), at(180)), (1, "video", 2, at(0), at(180))]
    lessons = spark.createDataFrame(lessons, "institution_id int, stream_id string, type int, begin_time timestamp, end_time timestamp")
    seen = [("s", 29), ("s", 30), ("s", 89.999), ("s", 90), ("s", 180), ("later", 180), ("video", 10)]
    facts = typed_facts(lines(spark, [{"uid": "u", "stream_id": s, "at": x} for s, x in seen]))
    (row,) = lesson_attendance(facts, lessons, metric_settings()).collect()
    assert (row.stream_id, row.minutes_present, row.attendance) == ("s", 2, 2 / 3)
    assert row.first_time.timestamp() * 1000 == START + 30_000


def test_missing_users_come_from_the_nearest_line(spark):
    events = [("b", 0), ("a", 20), ("-", 10), ("-", 320), ("-", 320.001), ("c", 5000), ("-", 4700), ("-", 4699)]
    df = fill_missing_users(lines(spark, [{"uid": u, "stream_id": "s", "at": at} for u, at in events]))
    found = {(int(json.loads(r.value)["nginx_time"]) - START) / 1000: (r.uid, r.filled) for r in df.collect()}
    assert found == {
        0: ("b", False), 20: ("a", False), 5000: ("c", False), 10: ("a", True), 320: ("a", True),
        320.001: ("-", False), 4700: ("c", True), 4699: ("-", False),
    }
