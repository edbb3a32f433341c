"""Reporting tables on Parquet: daily partitions and versioned snapshots, never rewritten in place.

Plain Parquet has no ``MERGE``, and a job must not delete what it did not
write in the same run, so every write goes to a new folder and a small log
table (appended, never rewritten) says which folders are current:

* **daily tables** (``dt`` partitions): a run writes its rows under
  ``run=<id>/dt=<day>`` and logs (day, run); readers keep, per day, the
  newest run, so re-running a day replaces its rows and never adds to them;
* **accumulated tables**: each merge writes a whole new snapshot folder and
  logs the snapshot with every batch it contains; merging a batch that the
  current snapshot already contains returns it unchanged, so additive merges
  are not applied twice on replay.

Superseded folders stay until an operator's retention job removes them.
"""

from __future__ import annotations

import datetime as _dt
import os
import uuid
from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from classpulse.operators.merge import keyed_merge

RUN_LOG_SCHEMA = T.StructType(
    [
        T.StructField("part", T.StringType(), False),
        T.StructField("run", T.StringType(), False),
        T.StructField("written_at", T.TimestampType(), False),
    ]
)
SNAPSHOT_LOG_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType(), False),
        T.StructField("folder", T.StringType(), False),
        T.StructField("batch_id", T.StringType(), False),
    ]
)


def _read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


# ------------------------------------------------------------------ daily tables


def publish_partitions(
    df: DataFrame, table_dir: str, partition_col: str = "dt", parts: tuple[str, ...] = (), within: tuple[str, ...] = (),
    format: str = "parquet",
) -> str:
    """Write ``df`` as a new run of the ``partition_col`` partitions it holds; returns the run id.

    ``parts`` names partitions that the run replaces even if it has no rows for
    them; ``within`` names columns that split each partition into folders.
    """
    spark = df.sparkSession
    run = "r" + uuid.uuid4().hex
    folder = os.path.join(table_dir, f"run={run}")
    df.write.mode("errorifexists").partitionBy(partition_col, *within).format(format).save(folder)
    written = spark.read.schema(df.schema).format(format).load(folder).select(F.col(partition_col).cast("string")).distinct().collect()
    held = {r[0] if r[0] is not None else "" for r in written} | set(parts)
    now = _dt.datetime.now(_dt.timezone.utc)
    log = spark.createDataFrame([(p, run, now) for p in sorted(held)], RUN_LOG_SCHEMA)
    log.write.mode("append").parquet(os.path.join(table_dir, "_runs"))
    return run


def is_published(spark: SparkSession, table_dir: str) -> bool:
    """Whether any run of a daily table holds a partition."""
    return not _read_or_empty(spark, os.path.join(table_dir, "_runs"), RUN_LOG_SCHEMA).isEmpty()


def read_partitions(spark: SparkSession, table_dir: str, partition_col: str = "dt", format: str = "parquet") -> DataFrame:
    """The table as it stands: for every partition value, the rows of its newest run.

    The log has one row per run and partition.  What it says becomes a filter
    on partition columns, so that superseded folders aren't read.
    """
    log = _read_or_empty(spark, os.path.join(table_dir, "_runs"), RUN_LOG_SCHEMA)
    newest = log.groupBy("part").agg(F.max_by("run", "written_at").alias("run"))
    current = {r.run: r.parts for r in newest.groupBy("run").agg(F.collect_list("part").alias("parts")).collect()}
    rows = spark.read.format(format).option("basePath", table_dir).load([os.path.join(table_dir, f"run={run}") for run in current])
    part = F.coalesce(F.col(partition_col).cast("string"), F.lit(""))
    kept = [(F.col("run") == run) & part.isin(parts) for run, parts in current.items()]
    return rows.where(reduce(or_, kept)).drop("run")


# ----------------------------------------------------------- accumulated tables


def _snapshot_log(spark: SparkSession, table_dir: str) -> DataFrame:
    return _read_or_empty(spark, os.path.join(table_dir, "_snapshots"), SNAPSHOT_LOG_SCHEMA)


def _current(spark: SparkSession, table_dir: str):
    log = _snapshot_log(spark, table_dir)
    version = log.agg(F.max("version")).first()[0]
    if version is None:
        return None, None, set()
    rows = log.where(F.col("version") == version).collect()
    return version, rows[0].folder, {r.batch_id for r in rows}


def read_current(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The current snapshot, or None for a table without one."""
    _, folder, _ = _current(spark, table_dir)
    return None if folder is None else spark.read.parquet(os.path.join(table_dir, folder))


def applied_batches(spark: SparkSession, table_dir: str) -> set[str]:
    """Batches contained in the current snapshot (a small set: one id per merged day)."""
    return _current(spark, table_dir)[2]


def merge_batch(
    spark: SparkSession,
    table_dir: str,
    batch_id: str,
    changes: DataFrame,
    keys: list[str],
    policies: dict[str, str] | None = None,
    settle: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Merge ``changes`` into the table as batch ``batch_id``, once; ``settle`` finishes the merged rows.

    A batch the current snapshot already contains is skipped.  Otherwise the
    merged table is written to a new snapshot folder, then the log gains the
    new version with every batch it contains; readers switch only once the
    log rows exist, so a failure mid-write leaves the previous snapshot current.
    """
    version, folder, done = _current(spark, table_dir)
    if batch_id in done:
        return spark.read.parquet(os.path.join(table_dir, folder))
    current = None if folder is None else spark.read.parquet(os.path.join(table_dir, folder))
    merged = changes if current is None else keyed_merge(current, changes.select(*current.columns), keys, policies)
    merged = settle(merged) if settle else merged
    new_folder = f"snapshot={uuid.uuid4().hex}"
    merged.write.mode("errorifexists").parquet(os.path.join(table_dir, new_folder))
    new_version = 0 if version is None else version + 1
    rows = [(new_version, new_folder, b) for b in sorted(done | {batch_id})]
    spark.createDataFrame(rows, SNAPSHOT_LOG_SCHEMA).write.mode("append").parquet(os.path.join(table_dir, "_snapshots"))
    return spark.read.parquet(os.path.join(table_dir, new_folder))
