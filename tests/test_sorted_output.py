"""Jobs that write events and rejects: counts add up, and running a day again replaces both."""

import json
from collections import Counter

import pytest

from classpulse.operators.events import event_json
from classpulse.plans import decoding
from classpulse.plans import sorted_output as so
from classpulse.sources.tables import read_table

DAY = "2024-03-10"


def per_day(rows):
    return Counter((str(r.dt), r.value) for r in rows)


def test_decoded_logs_are_replaced_by_day(spark, tiny_dir, tmp_path):
    out = str(tmp_path)
    counts = so.write_decoded_logs(spark, tiny_dir, out)
    of_day = so.write_decoded_logs(spark, tiny_dir, out, DAY)
    assert of_day == so.write_decoded_logs(spark, tiny_dir, out, DAY)
    for found, day in ((counts, None), (of_day, DAY)):
        report = decoding.decode_reject_report(spark, tiny_dir)
        report = report.where(f"dt = '{day}'") if day else report
        expected = Counter()
        for r in report.collect():
            expected[r.reason] += r.lines
        assert {k: n for k, n in found.items() if n and k != "lines"} == expected and found["lines"] == sum(expected.values())

    kept = so.read_output(spark, out, format="text").collect()
    assert Counter(r.value for r in kept) == Counter(r.json for r in decoding.serialize_events(spark, tiny_dir).collect())
    one_day = event_json(decoding.decode_access_logs(spark, tiny_dir, DAY)).select("json").collect()
    assert Counter(r.value for r in kept if str(r.dt) == DAY) == Counter(r.json for r in one_day)

    rejects = so.read_output(spark, out, so.REJECTS, "text").collect()
    assert all(json.loads(r.value).keys() == {"host", "reason", "value"} for r in rejects)
    found = Counter((str(r.dt), *(json.loads(r.value)[k] for k in ("host", "value", "reason"))) for r in rejects)
    assert found == Counter((str(r.dt), r.host, r.value, r.reason) for r in decoding.rejected_access_lines(spark, tiny_dir).collect())


def test_checked_requests(spark, tiny_dir, tmp_path):
    counts = so.write_checked_requests(spark, tiny_dir, str(tmp_path))
    accepted = so.read_output(spark, str(tmp_path)).select("value", "nginx_ip", "nginx_time", "nginx_http_type", "nginx_url", "nginx_body")
    assert Counter(accepted.collect()) == Counter(decoding.parse_access_log(spark, tiny_dir).collect())
    rejects = so.read_output(spark, str(tmp_path), so.REJECTS)
    assert {r.reason: r["count"] for r in rejects.groupBy("reason").count().collect()} == {r: counts[r] for r in so.REASONS if counts[r]}
    assert counts["lines"] == read_table(spark, tiny_dir, "access_log").count() == counts["accepted"] + rejects.count()
