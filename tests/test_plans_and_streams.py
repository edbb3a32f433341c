"""Plan shapes that matter at scale, and streaming restarts on a checkpoint."""

import os
import tempfile

from pyspark.sql import functions as F

from classpulse.plans import decoding, metrics, relational
from classpulse.plans.common import decode_settings
from classpulse.sources.tables import read_table
from classpulse.streaming.decode_stream import STREAM_EVENT_COLUMNS, decode_messages, start_decoder
from classpulse.streaming.index_daily import index_documents
from classpulse.streaming.sources import MessageFolder


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_decoder_stays_in_the_jvm_and_broadcasts_code_maps(spark, tiny_dir):
    plan = plan_text(decoding.decode_access_logs(spark, tiny_dir))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_filters_and_columns_reach_the_scan(spark, tiny_dir):
    df = relational.filter_between(spark, tiny_dir)
    df.collect()
    plan = plan_text(df)
    assert "PushedFilters: [IsNotNull(c_nationkey), GreaterThanOrEqual(c_nationkey,13)" in plan
    assert "ReadSchema: struct<c_custkey:bigint,c_name:string,c_nationkey:int>" in plan


def test_daily_metrics_aggregate_before_the_shuffle(spark, tiny_dir):
    df = metrics.institution_detail_day(spark, tiny_dir)
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "partial_count" in plan or "partial_sum" in plan


def test_decode_stream_resumes_without_loss_or_repeats(spark, tiny_dir):
    work = tempfile.mkdtemp(prefix="decode-restart-")
    inbox, out, ckpt = (os.path.join(work, x) for x in ("inbox", "out", "ckpt"))
    messages = read_table(spark, tiny_dir, "beacon_messages")
    code_maps = read_table(spark, tiny_dir, "code_maps")
    messages.where(F.col("kafka_partition") < 6).write.parquet(inbox)

    def run():
        start_decoder(spark, MessageFolder(inbox, 1), MessageFolder(out), code_maps, ckpt, available_now=True)

    run()
    first = spark.read.parquet(out).count()
    messages.where(F.col("kafka_partition") >= 6).write.mode("append").parquet(inbox)
    run()
    run()
    resumed = spark.read.parquet(out).select(*STREAM_EVENT_COLUMNS)
    once = decode_messages(spark, messages, code_maps, decode_settings(spark))
    keys = ["kafka_partition", "kafka_offset"]
    assert resumed.count() == resumed.select(*keys).distinct().count()
    assert sorted(resumed.select(*keys).collect()) == sorted(once.select(*keys).collect())
    assert 0 < first < resumed.count()


def test_indexing_twice_gives_the_same_documents(spark, tiny_dir):
    lines = read_table(spark, tiny_dir, "decoded_events")
    docs = index_documents(lines, "2024-03-17").where("is_object").drop("is_object").distinct()
    again = index_documents(lines.unionByName(lines), "2024-03-17").where("is_object").drop("is_object").distinct()
    assert sorted(docs.collect()) == sorted(again.collect())
    assert docs.count() == docs.select("index_name", "doc_id").distinct().count()
