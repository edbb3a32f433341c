"""Streams that run as a service: stopped in the middle, they lose nothing and count right."""

import os
import signal
import threading

import pytest
from pyspark.sql import functions as F

from classpulse.operators.facts import malformed_lines
from classpulse.sources.tables import read_table
from classpulse.streaming.decode_stream import start_decoder
from classpulse.streaming.index_daily import index_documents, line_counts, read_index, start_indexer
from classpulse.streaming.sources import MessageFolder, run_until_stopped, stop_on_signal


def stop_after_first_batch(query):
    stop = threading.Event()

    def watch():
        while query.isActive and not query.recentProgress:
            stop.wait(0.1)
        stop.set()

    threading.Thread(target=watch).start()
    run_until_stopped(query, stop, 0.1)
    assert not query.isActive


def test_stopped_decoder_loses_no_message(spark, tiny_dir, tmp_path):
    inbox, out, checkpoint = (str(tmp_path / x) for x in ("inbox", "out", "checkpoint"))
    messages, code_maps = read_table(spark, tiny_dir, "beacon_messages"), read_table(spark, tiny_dir, "code_maps")
    messages.repartition(6).write.parquet(inbox)
    stop_after_first_batch(start_decoder(spark, MessageFolder(inbox, 1), MessageFolder(out), code_maps, checkpoint))
    first = spark.read.parquet(out).count()
    start_decoder(spark, MessageFolder(inbox), MessageFolder(out), code_maps, checkpoint, available_now=True)
    start_decoder(spark, MessageFolder(inbox), MessageFolder(str(tmp_path / "whole")), code_maps, checkpoint + "-whole", available_now=True)
    ids = ["kafka_partition", "kafka_offset", "value"]
    resumed, whole = (sorted(spark.read.parquet(p).select(*ids).collect()) for p in (out, str(tmp_path / "whole")))
    assert resumed == whole and 0 < first < len(whole)


def test_stopped_indexer_counts_every_reject_once(spark, odd_dir, tmp_path):
    inbox, work = str(tmp_path / "inbox"), str(tmp_path / "work")
    lines = read_table(spark, odd_dir, "decoded_events").where(F.col("value").isNotNull())
    lines.repartition(5).write.parquet(inbox)
    stop_after_first_batch(start_indexer(spark, MessageFolder(inbox, 1), work, "2024-03-17"))
    assert line_counts(spark, os.path.join(work, "counts"))[0] < lines.count()
    start_indexer(spark, MessageFolder(inbox), work, "2024-03-17", available_now=True)
    rejected = malformed_lines(lines).count()
    assert rejected and line_counts(spark, os.path.join(work, "counts")) == (lines.count(), rejected)
    expected = index_documents(lines, "2024-03-17").where("is_object").drop("is_object").distinct()
    assert sorted(read_index(spark, os.path.join(work, "index")).collect()) == sorted(expected.collect())


def test_a_failed_stream_raises_its_error(spark, tmp_path):
    spark.range(3).selectExpr("cast(id as string) AS value").write.parquet(str(tmp_path / "inbox"))
    rows = spark.readStream.schema("value string").parquet(str(tmp_path / "inbox")).select(F.raise_error(F.lit("broken")).alias("x"))
    query = rows.writeStream.format("noop").option("checkpointLocation", str(tmp_path / "checkpoint")).start()
    with pytest.raises(Exception, match="broken"):
        run_until_stopped(query, threading.Event(), 0.1)


def test_signal_asks_to_stop():
    before = {n: signal.getsignal(n) for n in (signal.SIGTERM, signal.SIGINT)}
    try:
        stop = stop_on_signal()
        signal.raise_signal(signal.SIGTERM)
        assert stop.wait(1)
    finally:
        for number, handler in before.items():
            signal.signal(number, handler)
