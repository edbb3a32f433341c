"""Erasure requests: the warehouse's tables written anew without given users."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classpulse.operators.erasure import erase_from_access_log, mentions
from classpulse.plans.common import access_lines, decode_settings, decoded_lines, scratch_dir
from classpulse.sources.tables import read_table, table_path


def erase_users(spark: SparkSession, base_dir: str, ids: tuple[str, ...] = ("700000001",), target: str | None = None) -> DataFrame:
    """Write raw logs, decoded events, addresses and profiles without the users or devices ``ids``.

    The tables go to a new folder (``target``), with their names and columns,
    so that it can take the old one's place once it has been checked.  Returns
    the rows that stay: table_name, dt and value (the line, or the user's id).
    """
    s, ids, target = decode_settings(spark), list(ids), target or scratch_dir(spark, "erase_users")
    events, addresses, profiles = decoded_lines(spark, base_dir), read_table(spark, base_dir, "user_ips"), read_table(spark, base_dir, "person_profiles")
    kept = {
        "access_log": erase_from_access_log(access_lines(spark, base_dir), ids, s.cipher_key, s.cipher_iv) if ids else access_lines(spark, base_dir),
        "decoded_events": events.where(~mentions(F.col("value"), ids)) if ids else events,
        "user_ips": addresses.where(~F.coalesce(F.col("user_id").isin(ids), F.lit(False))),
        "person_profiles": profiles.where(~F.coalesce(F.col("id").isin(ids), F.lit(False))),
    }
    for name, rows in kept.items():
        rows.write.parquet(table_path(target, name))
    columns = {"access_log": ("dt", "value"), "decoded_events": ("dt", "value"), "user_ips": (None, "user_id"), "person_profiles": (None, "id")}
    parts = [
        read_table(spark, target, name).select(
            F.lit(name).alias("table_name"), (F.col(day) if day else F.lit(None).cast("date")).alias("dt"), F.col(value).alias("value")
        )
        for name, (day, value) in columns.items()
    ]
    return reduce(DataFrame.unionByName, parts)
