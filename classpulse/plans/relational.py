"""General DataFrame and SQL operations: projections, filters, views, functions, I/O.

These are the building blocks the reporting jobs use, exposed as jobs of their
own over the warehouse tables.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from classpulse.functions.net import ipv4_to_long
from classpulse.functions.text import trim_control
from classpulse.functions.timefmt import wall_clock
from classpulse.operators.geo import geolocate
from classpulse.plans.common import scratch_dir
from classpulse.sources.files import read_merged_partitions, write_keyed_part
from classpulse.sources.tables import read_table


def project_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer key and name with the nation key plus one, squared and cubed (64-bit)."""
    n = F.col("c_nationkey").cast("bigint")
    return read_table(spark, base_dir, "customer").select(
        "c_custkey", "c_name", (n + 1).alias("next_nation"), (n * n).alias("nation_square"),
        (n * n * n).alias("nation_cube"),
    )


def filter_compare(spark: SparkSession, base_dir: str, threshold: int = 21) -> DataFrame:
    """Customers whose nation key exceeds ``threshold``; NULL keys drop out."""
    return read_table(spark, base_dir, "customer").where(F.col("c_nationkey") > threshold).select(
        "c_custkey", "c_name", "c_nationkey"
    )


def filter_between(spark: SparkSession, base_dir: str, lo: int = 13, hi: int = 19) -> DataFrame:
    """Customers whose nation key lies in [lo, hi]."""
    return read_table(spark, base_dir, "customer").where(F.col("c_nationkey").between(lo, hi)).select(
        "c_custkey", "c_name", "c_nationkey"
    )


def sql_temp_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """SQL over a session-scoped view of the profiles: every teacher's id and name."""
    read_table(spark, base_dir, "person_profiles").createOrReplaceTempView("profiles")
    return spark.sql("SELECT id, name FROM profiles WHERE kind = 'teacher'")


def sql_global_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """SQL from a second session over an application-wide view of the institutions."""
    read_table(spark, base_dir, "institution_dim").createOrReplaceGlobalTempView("institutions")
    return spark.newSession().sql("SELECT id, name FROM global_temp.institutions")


def group_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profiles per sex value, NULL as a group of its own."""
    return read_table(spark, base_dir, "person_profiles").groupBy("sex").agg(F.count(F.lit(1)).alias("n"))


def register_celsius_to_fahrenheit(spark: SparkSession) -> None:
    """Register the SQL function CTOF(c) = c * 9.0 / 5.0 + 32.0 (runs in the JVM, inlined by the analyzer)."""
    spark.sql("CREATE OR REPLACE TEMPORARY FUNCTION CTOF(c DOUBLE) RETURNS DOUBLE RETURN c * 9.0 / 5.0 + 32.0")


def udf_celsius_to_fahrenheit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event values read as Celsius, converted by the registered CTOF function in SQL."""
    register_celsius_to_fahrenheit(spark)
    read_table(spark, base_dir, "events").createOrReplaceTempView("events")
    return spark.sql("SELECT event_id, value, CTOF(value) AS fahrenheit FROM events")


@pandas_udf(T.DoubleType())
def _sum_product(price: pd.Series, quantity: pd.Series) -> float:
    return float((price * quantity).sum(skipna=True))


def register_sum_product(spark: SparkSession) -> None:
    """Register the aggregate SUMPRODUCT(price, quantity): sum of products, starting at 0.0."""
    spark.udf.register("SUMPRODUCT", _sum_product)


def udaf_sum_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """Grouped sum of price times quantity through the registered SUMPRODUCT aggregate.

    A vectorized aggregate has no map-side combine of its own, so the SQL gives
    it one: the built-in SUM adds up each input split, and SUMPRODUCT merges
    the splits of a group, one row each.
    """
    register_sum_product(spark)
    read_table(spark, base_dir, "lineitem").createOrReplaceTempView("lineitem")
    return spark.sql(
        """
        SELECT l_returnflag, COALESCE(SUMPRODUCT(part, 1.0D), 0.0) AS sumproduct
        FROM (
            SELECT l_returnflag, SUM(CAST(l_extendedprice AS DOUBLE) * CAST(l_quantity AS DOUBLE)) AS part
            FROM lineitem
            GROUP BY l_returnflag, spark_partition_id()
        )
        GROUP BY l_returnflag
        """
    )


def label_rows(spark: SparkSession, base_dir: str, prefix: str = "Name: ", column: str | int = "name") -> DataFrame:
    """Profiles with ``label`` = prefix + a column chosen by name or by 1-based position."""
    profiles = read_table(spark, base_dir, "person_profiles")
    name = profiles.columns[column - 1] if isinstance(column, int) else column
    return profiles.select("id", F.concat(F.lit(prefix), F.col(name)).alias("label"))


def rows_to_maps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lesson rows packed into a map of id, name, teacher_id and begin_time (UTC text)."""
    lessons = read_table(spark, base_dir, "lesson_dim")
    begin = F.date_format(wall_clock(F.col("begin_time"), "UTC"), "yyyy-MM-dd HH:mm:ss")
    row_map = F.create_map(
        F.lit("id"), F.col("id"), F.lit("name"), F.col("name"), F.lit("teacher_id"), F.col("teacher_id"),
        F.lit("begin_time"), begin,
    )
    return lessons.select("stream_id", row_map.alias("row_map"))


def parquet_round_trip(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Write profile id, name and register date as Parquet (default save mode) and read them back.

    The default save mode refuses to write into an existing folder.
    """
    target = target or scratch_dir(spark, "parquet_round_trip")
    read_table(spark, base_dir, "person_profiles").select("id", "name", "register_date").write.parquet(target)
    return spark.read.parquet(target)


def merge_schema_partitions(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Customer nation keys written as two partitions with different columns, read back as one table.

    Partition ``key=1`` holds the square of the nation key, ``key=2`` its cube;
    reading with schema merging gives both columns, NULL where a partition
    lacks one, plus ``key`` from the folder names.
    """
    root = target or scratch_dir(spark, "merge_schema_partitions")
    c = read_table(spark, base_dir, "customer").select("c_custkey", F.col("c_nationkey").cast("bigint").alias("value"))
    write_keyed_part(c.withColumn("square", F.col("value") * F.col("value")), root, "key", 1)
    write_keyed_part(c.withColumn("cube", F.col("value") * F.col("value") * F.col("value")), root, "key", 2)
    return read_merged_partitions(spark, root).select("c_custkey", "value", "square", "cube", "key")


def find_users_in_region(spark: SparkSession, base_dir: str, text: str = "Karsova") -> DataFrame:
    """Users whose address lies in a directory range whose province contains ``text``."""
    users = read_table(spark, base_dir, "user_ips").select("user_id", trim_control("ip").alias("ip"))
    users = users.withColumn("ip_num", ipv4_to_long("ip")).where(F.col("ip_num").isNotNull())
    located = geolocate(users, read_table(spark, base_dir, "ip_ranges"), "ip_num")
    region = F.col("fields")[1]
    return located.where(F.instr(region, text) > 0).select("user_id", region.alias("region"))
