"""The warehouse folder: one Parquet table per name."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from a warehouse folder of ``<name>.parquet`` tables."""
    return spark.read.parquet(table_path(base_dir, name))


def spread_for_cpu(df: DataFrame) -> DataFrame:
    """Deal rows out to as many tasks as ``classpulse.scan.tasks`` says; unset, the scan's own splits stay.

    The setting helps where a small file with a single row group would be
    decoded by one task.  It moves every row, so it is not meant for clusters.
    """
    tasks = df.sparkSession.conf.get("classpulse.scan.tasks", None)
    return df.repartition(int(tasks)) if tasks else df
