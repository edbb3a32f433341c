"""Strict JSON reading, odd times, addresses and teaching time on small made-up rows."""

import datetime as dt

from pyspark.sql import functions as F

from classpulse.functions.maps import json_object_map
from classpulse.functions.net import ipv4_to_long
from classpulse.functions.timefmt import iso_millis_text, millis_text_to_timestamp
from classpulse.operators.facts import bind_json
from classpulse.sources.text import parse_json_arrays
from classpulse.streaming.dedupe import dedupe_messages


def test_json_objects_are_read_strictly(spark):
    rows = ['{"a":"b"}', "{'a':'b'}", '{"a":"x"} junk', '{"a":"1","a":null}', '{"a":null,"a":"2"}', '["a"]']
    df = spark.createDataFrame([(i, r) for i, r in enumerate(rows)], "i int, value string")
    got = [r.m for r in df.select("i", json_object_map("value").alias("m")).orderBy("i").collect()]
    assert got == [{"a": "b"}, None, None, {}, {"a": "2"}, None]


def test_texts_that_only_start_or_end_as_objects_are_malformed(spark):
    rows = ['{"a":1},"x":{"b":2}', '{"a":1}} {"b":2', '{"a":1}}', '{"a":1},{"b":2}', "null", "5", '"x"', "", "{", '{"a":', None, "[{}]"]
    whole = ['{"text":{"a":null}}', ' \t{"a":1}\n', "{}"]
    df = spark.createDataFrame([(i, r) for i, r in enumerate(rows + whole)], "i int, value string")
    got = [r.m for r in df.select("i", json_object_map("value").alias("m")).orderBy("i").collect()]
    assert got == [None] * len(rows) + [{"text": '{"a":null}'}, {"a": "1"}, {}]
    bound = bind_json(df, ("a", "text")).orderBy("i").collect()
    assert [r.is_object for r in bound] == [False] * len(rows) + [True] * 3
    assert [tuple(r.rec) for r in bound[-3:]] == [(None, '{"a":null}'), ("1", None), (None, None)]


def test_json_arrays_are_read_strictly(spark):
    rows = ['["a", 1, null]', '["a"] x', "['a']", '{"a":1}', "[]", None]
    df = spark.createDataFrame([(i, r) for i, r in enumerate(rows)], "i int, arr_text string")
    got = [r["items"] for r in parse_json_arrays(df).orderBy("i").collect()]
    assert got == [["a", "1", None], None, None, None, [], None]


def test_times_out_of_range_are_missing(spark):
    df = spark.createDataFrame([("1710000000000000000",), ("-99999999999999999",), ("x",), ("1710000000123",)], "t string")
    got = [r[0] for r in df.select(F.unix_millis(millis_text_to_timestamp(F.col("t")))).collect()]
    assert got == [1000, 1000, 1000, 1710000000123]


def test_iso_time_does_not_depend_on_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(1730611800000,), (1730615400001,)], "ms long").select(F.timestamp_millis("ms").alias("t"))
        utc = [r[0] for r in df.select(iso_millis_text(F.col("t"), "UTC")).collect()]
        delhi = [r[0] for r in df.select(iso_millis_text(F.col("t"), "Asia/Kolkata")).collect()]
        york = [r[0] for r in df.select(iso_millis_text(F.col("t"), "America/New_York")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert utc == ["2024-11-03T05:30:00.000+0000", "2024-11-03T06:30:00.001+0000"]
    assert delhi == ["2024-11-03T11:00:00.000+0530", "2024-11-03T12:00:00.001+0530"]
    assert york == ["2024-11-03T01:30:00.000-0400", "2024-11-03T01:30:00.001-0500"]


def test_address_with_line_feed_is_no_address(spark):
    df = spark.createDataFrame([(0, "1.2.3.4"), (1, "1.2.3.4\n")], "i int, ip string")
    assert [r[0] for r in df.orderBy("i").select(ipv4_to_long("ip")).collect()] == [16909060, None]


def test_messages_without_text_all_stay(spark):
    at = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)
    rows = [("t", 0, k, at, None) for k in range(3)] + [("t", 0, 9, at, "x"), ("t", 1, 9, at, "x")]
    df = spark.createDataFrame(rows, "topic string, kafka_partition int, kafka_offset bigint, kafka_time timestamp, value string")
    assert sorted((r.kafka_partition, r.kafka_offset) for r in dedupe_messages(df).collect()) == [(0, 0), (0, 1), (0, 2), (0, 9)]
