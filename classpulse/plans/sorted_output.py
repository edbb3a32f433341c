"""Jobs that write what they accept and, beside it, what they reject.

Each job reads its lines once.  Accepted and rejected lines are written
together, as folders ``output=events`` and ``output=rejects`` of their landing
day, and counted on the way.  Running a day again replaces both: readers see
the newest run (``read_output``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from classpulse.functions.maps import json_object_map
from classpulse.operators import access_log as al
from classpulse.operators.barrier import with_columns_once
from classpulse.operators.events import event_json, normalize_requests, to_events
from classpulse.plans.common import access_lines, decode_settings, decoded_lines
from classpulse.sources.tables import read_table
from classpulse.sources.warehouse import publish_partitions, read_partitions

EVENTS, REJECTS = "events", "rejects"
NOT_AN_OBJECT = "not_a_json_object"
REASONS = (al.TOO_FEW_FIELDS, al.SHORT_REQUEST, al.BAD_METHOD_OR_URL, al.POST_WITHOUT_BODY, al.POST_EMPTY_BODY)


def _counted(rows: DataFrame, reasons: tuple[str, ...]) -> tuple[DataFrame, Observation]:
    """Count lines, accepted ones and each reason for rejection while the rows are written."""
    counts = Observation()
    by_reason = [F.count_if(F.col("reason") == r).alias(r) for r in reasons]
    return rows.observe(counts, F.count("*").alias("lines"), F.count_if(F.col("reason").isNull()).alias("accepted"), *by_reason), counts


def _output() -> Column:
    return F.when(F.col("reason").isNull(), EVENTS).otherwise(REJECTS).alias("output")


def write_decoded_logs(spark: SparkSession, base_dir: str, out_dir: str, day: str | None = None) -> dict[str, int]:
    """Decode raw access lines of one landing day, or all, into JSON lines.

    Events are flat JSON objects of allow-listed institutions; rejects are JSON
    objects with host, reason and the line.  Returns the number of lines, of
    accepted ones and of each reason; all but ``lines`` add up to ``lines``.
    """
    settings, code_maps = decode_settings(spark), read_table(spark, base_dir, "code_maps")
    requests, counts = _counted(al.split_access_lines(access_lines(spark, base_dir, day)), REASONS)
    wanted = F.col("reason").isNotNull() | F.col("institution_id").isin(*settings.allowed_institutions)
    events = to_events(normalize_requests(requests, code_maps, settings).where(wanted), keep=("dt", "host", "value", "reason"))
    reject = F.to_json(F.struct("host", "reason", "value"))
    documents = event_json(events).select("dt", _output(), F.when(F.col("reason").isNull(), F.col("json")).otherwise(reject).alias("value"))
    publish_partitions(documents, out_dir, parts=(day,) if day else (), within=("output",), format="text")
    return counts.get


def write_checked_requests(spark: SparkSession, base_dir: str, out_dir: str, day: str | None = None) -> dict[str, int]:
    """Sort raw access lines into accepted requests, parsed, and rejects with their reason; returns the counts."""
    requests, counts = _counted(al.split_access_lines(access_lines(spark, base_dir, day)), REASONS)
    parsed = [F.when(F.col("reason").isNull(), F.col(c)).alias(c) for c in al.PARSED_COLUMNS]
    rows = requests.select("dt", "host", "value", "reason", *parsed, _output())
    publish_partitions(rows, out_dir, parts=(day,) if day else (), within=("output",))
    return counts.get


def write_event_attributes(spark: SparkSession, base_dir: str, out_dir: str, day: str | None = None) -> dict[str, int]:
    """Read decoded JSON lines into attribute maps; lines that aren't JSON objects become rejects with their text."""
    lines = decoded_lines(spark, base_dir, day).select("dt", "value")
    parsed = with_columns_once(lines, {"attrs": json_object_map("value")})
    parsed, counts = _counted(parsed.withColumn("reason", F.when(F.col("attrs").isNull(), NOT_AN_OBJECT)), (NOT_AN_OBJECT,))
    rows = parsed.select("dt", "attrs", "reason", _output(), F.when(F.col("reason").isNotNull(), F.col("value")).alias("value"))
    publish_partitions(rows, out_dir, parts=(day,) if day else (), within=("output",))
    return counts.get


def read_output(spark: SparkSession, out_dir: str, output: str = EVENTS, format: str = "parquet") -> DataFrame:
    """Accepted lines or rejects of the newest run of every day; decoded logs have ``format="text"``."""
    return read_partitions(spark, out_dir, format=format).where(F.col("output") == output).drop("output")
