"""Literal cases for splitting, unescaping, query strings, bodies, cipher and normalization."""

import pytest
from pyspark.sql import functions as F

from classpulse.functions.cipher import base64_lines_sql, decrypt_base64_payload, encrypt_zero_padded_sql
from classpulse.functions.maps import json_object_map, query_string_map
from classpulse.functions.net import ipv4_to_long, stream_id_from_url
from classpulse.functions.text import unescape_hex
from classpulse.operators.access_log import classify_requests, split_access_lines
from classpulse.operators.decode import with_body_attributes
from classpulse.operators.events import decode_events, event_json
from classpulse.settings import DecodeSettings

# Made-up key and IV for the tests, not a deployment secret.
KEY = "0123456789abcdef"
IV = "fedcba9876543210"


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr("v")).collect()]


def test_unescape_examples(spark):
    got = one_col(spark, [r"a\x22b", r"a\xE4\xB8b", r"a\xZZb", r"a\x2", r"\x5Cx22", "plain", None], unescape_hex)
    assert got == ['a"b', "ab", "aZZb", "a", '"', "plain", None]


def test_quotes_restored_first_change_no_other_escape(spark):
    texts = [r"a\x\x22", r"a\x5\x22", r"\x\x22b", r"\x5C\x22", r"\x22\xE7\x22\x", r"\\x22x22"]
    assert one_col(spark, texts, lambda v: unescape_hex(v, passes=1)) == ['a"', 'a5"', '"b', '\\"', '""', '\\"x22']


def test_query_string_rules(spark):
    got = one_col(spark, ["/b?a=1&a=2&c&d=&e=x%20y&f=q==", "=e", "a==b", "/ping", "/b?x=1&", "/b?k=v?w"], query_string_map)
    assert got[0] == {"a": "2", "c": "-", "d": "-", "e": "x%20y", "f": "q=="}
    assert got[1] == {"e": "-"}
    assert got[2] == {"a": "b"}
    assert got[3] == {"/ping": "-"}
    assert got[4] == {"x": "1", "-": "-"}
    assert got[5] == {"k": "v?w"}


def test_json_object_map_text_values(spark):
    got = one_col(spark, ['{"a":"1","b":2,"c":{"x":1},"d":null,"a":"3"}', '{"a":', "[1]", "nope"], json_object_map)
    assert got[0] == {"a": "3", "b": "2", "c": '{"x":1}'}
    assert got[1:] == [None, None, None]


def test_cipher_vector_and_round_trip(spark):
    df = spark.createDataFrame([('{"uid":"u7"}',)], "p string")
    cipher = df.select(F.expr(base64_lines_sql(encrypt_zero_padded_sql("p", KEY, IV))).alias("c")).first()[0]
    assert cipher == "Q8Oe7RmZBPjgB9RnA1bNYg==\n"
    texts = ["x" * n for n in range(0, 70)] + ["名字", '{"a":"b"}']
    df = spark.createDataFrame([(t,) for t in texts], "p string")
    enc = df.select("p", F.expr(base64_lines_sql(encrypt_zero_padded_sql("p", KEY, IV))).alias("c"))
    rows = enc.select("p", "c", decrypt_base64_payload("c", KEY, IV).alias("d")).collect()
    for r in rows:
        assert r["d"] == r["p"]
        assert all(len(line) <= 76 for line in r["c"].split("\n")) and r["c"].endswith("\n")


def test_decrypt_rejects_bad_input(spark):
    # Made-up corrupted payloads: wrong padding, wrong length, not Base64.
    got = one_col(spark, ["Q8Oe7RmZBPjgB9RnA1bNYg=", "QQ==", "Q8Oe7RmZ\nBPjgB9RnA1bNYg", "A===", None],
                  lambda c: decrypt_base64_payload(c, KEY, IV))
    assert got[0] is None
    assert got[1] is None
    assert got[2] == '{"uid":"u7"}'
    assert got[3] is None
    assert got[4] is None


def test_stream_id_from_url(spark):
    got = one_col(
        spark,
        ["rtmp%3A%2F%2Fh%2Flive%2Fs9.hd.flv", "http://h/a/b/", "live/s9.flv", "http://h/%zz", "HTTPS://h/x.m3u8?a=b", None],
        stream_id_from_url,
    )
    assert got == ["s9", "b", "-", "-", "x", "-"]


def test_ipv4_to_long(spark):
    got = one_col(spark, ["0.0.0.255", "0.0.1.0", "255.255.255.255", "256.1.1.1", "1.2.3", " 1.2.3.4", None], ipv4_to_long)
    assert got == [255, 256, 4294967295, None, None, None, None]


def test_split_and_reject_rules(spark):
    # Made-up access lines, one per rule.
    lines = [
        "10.0.0.5 | x",
        "10.0.0.5 | x | GET | 200 | 0 | -",
        "10.0.0.5 | x | HEAD /b HTTP/1.1 | 200 | 0 | -",
        "10.0.0.5 | x | POST /b HTTP/1.1 | 200",
        "10.0.0.5 | x | POST /b HTTP/1.1 | 200 | 0 | -",
        "10.0.0.5 | x | POST /b HTTP/1.1 | 200 | 0 |    ",
        "10.0.0.4 | nonsense | GET /b?project_id=p3 HTTP/1.1",
        "10.0.0.1 |  | 20/Mar/2018:12:30:00 +0800 | GET /b HTTP/1.1",
    ]
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    reasons = [r["reason"] for r in classify_requests(df).collect()]
    assert reasons == [
        "too_few_fields", "short_request", "bad_method_or_url", "post_without_body", "post_empty_body",
        "post_empty_body", None, None,
    ]
    parsed = split_access_lines(df).collect()
    assert parsed[6]["nginx_time"] == 1000 and parsed[6]["nginx_body"] == "-"
    # An empty field shifts the later ones left: the time lands in field 1.
    assert parsed[7]["nginx_time"] == 1521520200000


def test_flatten_envelope_overrides_body(spark):
    df = spark.createDataFrame([("POST", '{"a":"1","data":{"a":"2"}}'), ("POST", '{"a":')], "nginx_http_type string, nginx_body string")
    rows = with_body_attributes(df, KEY, IV).select("flat_attrs").collect()
    assert rows[0][0] == {"a": "2"}
    assert rows[1][0] == {}


CODE_MAPS = [
    ("institution", "p1", "1"), ("institution", "p2", "2"), ("institution", "p3", "3"), ("institution", "p4", "4"),
    ("platform", "101", "1"), ("platform", "102", "2"), ("platform", "103", "3"),
    ("usertype", "p1101", "t"), ("usertype", "p2101", "a"), ("usertype", "p2102", "s"),
]


def test_decode_literal_lines(spark):
    # Made-up beacon lines covering GET, JSON POST and an encrypted form POST.
    lines = [
        "10.0.0.1 | 20/Mar/2018:12:30:00 +0800 | GET /b?uid=u1&project_id=p2&cmd_id=102&videotype=vod HTTP/1.1 | 200 | 0 | -",
        r"10.0.0.2 | 20/Mar/2018:12:30:00 +0800 | POST /b HTTP/1.1 | 200 | 0 | {\x22guid\x22:\x22g 2\x22,\x22project_id\x22:\x22p1\x22}",
        "10.0.0.3 | 20/Mar/2018:12:30:00 +0800 | POST /b HTTP/1.1 | 200 | 0 | uid=old&project_id=p4&data=Q8Oe7RmZBPjgB9RnA1bNYg==",
        "10.0.0.4 | nonsense | GET /b?project_id=p3 HTTP/1.1",
    ]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "n int, value string")
    cm = spark.createDataFrame(CODE_MAPS, "map_name string, code string, value string")
    s = DecodeSettings(KEY, IV)
    batch = {r["n"]: r for r in decode_events(df, cm, s, keep=("n",)).collect()}
    stream = {r["n"]: r for r in decode_events(df, cm, s, allow_list=False, keep=("n",)).collect()}
    assert set(batch) == {0, 1, 2}
    assert set(stream) == {0, 1, 2, 3}
    r0 = batch[0]
    assert (r0.uid, r0.institution_id, r0.platform, r0.play_type, r0.role, r0.stream_id) == ("u1", 2, 2, 2, "s", "-")
    assert int(r0.event_time.timestamp() * 1000) == 1521520200000
    r1 = batch[1]
    assert (r1.uid, r1.institution_id, r1.platform, r1.play_type, r1.role) == ("g2", 1, -1, 1, "-")
    r2 = batch[2]
    assert (r2.uid, r2.institution_id) == ("u7", 4)
    assert "data" not in r2.attrs
    assert stream[3].institution_id == 3 and int(stream[3].event_time.timestamp()) == 1
    docs = [r[0] for r in event_json(decode_events(df, cm, s)).select("json").collect()]
    import json

    for d in docs:
        obj = json.loads(d)
        assert list(obj) == sorted(obj)
        assert all(isinstance(v, str) for v in obj.values())


@pytest.mark.parametrize("videotype,action,inst,expected", [
    ("vod", "uploadspeed", "p2", 1), ("Live", "heartbeat", "p2", -1), ("zhibo", "heartbeat", "p2", 1),
    ("dianbo", "heartbeat", "p2", 2), ("vod", "heartbeat", "p1", 1),
])
def test_play_type_rules(spark, videotype, action, inst, expected):
    line = f"1.1.1.1 | x | GET /b?uid=u&project_id={inst}&action={action}&videotype={videotype} HTTP/1.1"
    df = spark.createDataFrame([(line,)], "value string")
    cm = spark.createDataFrame(CODE_MAPS, "map_name string, code string, value string")
    row = decode_events(df, cm, DecodeSettings(KEY, IV), allow_list=False).first()
    assert row.play_type == expected
