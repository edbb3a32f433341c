"""Lines that mention an erased user go, however the id is written; ids and requests are made up for the test."""

from collections import Counter

from pyspark.sql import functions as F

from classpulse.functions.cipher import base64_lines_sql, encrypt_zero_padded_sql
from classpulse.operators.erasure import erase_from_access_log, mentions
from classpulse.plans.erasure import erase_users
from classpulse.sources.tables import read_table

KEY, IV = "0123456789abcdef", "fedcba9876543210"  # made up for the test


def test_ids_stand_alone_and_are_taken_literally(spark):
    texts = ["uid=7", "uid=71", "x7", "7", "a.c", "abc", "q\\Er", "é7é", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.where(mentions(F.col("t"), ["7", "a.c", "q\\Er"])).collect()] == ["uid=7", "7", "a.c", "q\\Er", "é7é"]


def test_access_lines_are_searched_in_three_forms(spark):
    def cipher(text):
        plain = spark.createDataFrame([(text,)], "p string")
        return plain.select(F.expr(base64_lines_sql(encrypt_zero_padded_sql("p", KEY, IV)))).first()[0].replace("\r", "").replace("\n", "")

    def post(body):
        return f"1.2.3.4 | 04/Mar/2024:08:00:00 +0800 | POST /b.gif HTTP/1.1 | 200 | 0 | {body} | - | -"

    gone = ["broken line of 900", post('{\\x22uid\\x22:\\x22\\x39\\x30\\x30\\x22}'), post('{"data":"%s"}' % cipher('{"uid":"900"}'))]
    kept = ["broken line of 9001", post('{"uid":"901"}'), post('{"data":"%s"}' % cipher('{"uid":"9000"}')), post('{"data":"not base64"}'), post("-"), ""]
    lines = spark.createDataFrame([("h", v) for v in gone + kept + kept[:1]], "host string, value string")
    left = erase_from_access_log(lines, ["900"], KEY, IV)
    assert left.columns == ["host", "value"]
    assert Counter(r.value for r in left.collect()) == Counter(kept + kept[:1])


def test_tables_are_written_without_the_user_and_a_second_run_removes_nothing(spark, tiny_dir, tmp_path):
    first, second = str(tmp_path / "first"), str(tmp_path / "second")
    once = erase_users(spark, tiny_dir, target=first).groupBy("table_name").count().collect()
    assert erase_users(spark, first, target=second).groupBy("table_name").count().collect() == once
    sizes = dict(once)
    for name in sizes:
        before = read_table(spark, tiny_dir, name)
        assert read_table(spark, first, name).schema == before.schema
        assert 0 < sizes[name] <= before.count()
    assert sizes["access_log"] < read_table(spark, tiny_dir, "access_log").count()
