"""Shared plumbing of the jobs: settings, tables and scratch locations."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classpulse.operators.facts import typed_facts
from classpulse.settings import DecodeSettings, MetricSettings
from classpulse.sources.tables import read_table, spread_for_cpu

# Key and IV of the sample beacon tables; deployments set
# classpulse.cipher.key / classpulse.cipher.iv on the session instead.
SAMPLE_CIPHER_KEY = "0123456789abcdef"
SAMPLE_CIPHER_IV = "fedcba9876543210"


def decode_settings(spark: SparkSession, **overrides) -> DecodeSettings:
    key = spark.conf.get("classpulse.cipher.key", None) or SAMPLE_CIPHER_KEY
    iv = spark.conf.get("classpulse.cipher.iv", None) or SAMPLE_CIPHER_IV
    return DecodeSettings(cipher_key=key, cipher_iv=iv, **overrides)


def metric_settings(**overrides) -> MetricSettings:
    return MetricSettings(**overrides)


def access_lines(spark: SparkSession, base_dir: str, day: str | None = None) -> DataFrame:
    """Raw access lines, optionally of one landing day (the filter reaches the Parquet scan)."""
    lines = read_table(spark, base_dir, "access_log")
    lines = lines.where(F.col("dt") == F.lit(day).cast("date")) if day else lines
    return spread_for_cpu(lines)


def decoded_lines(spark: SparkSession, base_dir: str, day: str | None = None, since: str | None = None,
                  until: str | None = None) -> DataFrame:
    """Decoded JSON lines of one landing day, a range of days, or all; filters reach the scan."""
    lines = read_table(spark, base_dir, "decoded_events")
    if day:
        lines = lines.where(F.col("dt") == F.lit(day).cast("date"))
    if since:
        lines = lines.where(F.col("dt") >= F.lit(since).cast("date"))
    if until:
        lines = lines.where(F.col("dt") <= F.lit(until).cast("date"))
    return spread_for_cpu(lines)


def facts(spark: SparkSession, base_dir: str, day: str | None = None, since: str | None = None,
          until: str | None = None) -> DataFrame:
    """Typed facts of decoded events, restricted to landing days when asked."""
    return typed_facts(decoded_lines(spark, base_dir, day, since, until))


def last_landing_day(spark: SparkSession, base_dir: str, until: str | None = None):
    """The latest landing day of decoded events (a single scalar; Parquet statistics answer it)."""
    lines = read_table(spark, base_dir, "decoded_events")
    if until:
        lines = lines.where(F.col("dt") <= F.lit(until).cast("date"))
    return lines.agg(F.max("dt")).first()[0]


def scratch_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for a job's outputs and checkpoints under the cluster's checkpoint folder.

    The folder comes from ``spark.checkpoint.dir`` (or the context's checkpoint
    folder).  Only a local session may fall back to a temporary folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        import tempfile

        base = tempfile.mkdtemp(prefix="classpulse-")
    return os.path.join(base.rstrip("/"), "classpulse", job, uuid.uuid4().hex)
