"""Parquet folders whose partitions have schemas of their own."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def write_keyed_part(df: DataFrame, root: str, key_col: str, key) -> None:
    """Write ``df`` as the ``key_col=key`` partition folder under ``root`` (its own schema); it must be new."""
    df.write.mode("errorifexists").parquet(os.path.join(root, f"{key_col}={key}"))


def read_merged_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Read every partition folder under ``root`` as one table with the union of their schemas.

    Columns missing from a partition are NULL there; the partition key
    becomes a column through partition discovery.
    """
    return spark.read.option("mergeSchema", "true").parquet(root)
