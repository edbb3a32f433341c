"""IPv4 geolocation as an equi-join on /16 buckets.

The directory stores only range ends: each range starts one past the previous
end, and an address belongs to the range with the smallest end at or above it.
A plain ``between`` join would plan a nested loop, so every range is copied
into each /16 bucket it touches (at most #ranges + 65,536 rows for the whole
IPv4 space) and addresses join on their bucket, then keep the one range whose
bounds hold them.  The directory is bounded by the address space, not by the
data, so the exploded side stays small enough for Spark to broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from classpulse.functions.net import ipv4_to_long

BUCKET_BITS = 16


def range_buckets(ranges: DataFrame) -> DataFrame:
    """(bucket, start_ip, end_ip, fields) with one row per /16 bucket a range touches."""
    # The directory is ordered by end_ip; its start is the previous end + 1.
    # A global window is fine here: the directory size is fixed and small.
    w = Window.orderBy("end_ip")
    with_start = ranges.select(
        (F.coalesce(F.lag("end_ip").over(w), F.lit(-1)) + 1).alias("start_ip"), "end_ip", "fields"
    )
    return with_start.select(
        F.explode(F.sequence(F.shiftright("start_ip", BUCKET_BITS), F.shiftright("end_ip", BUCKET_BITS))).alias("bucket"),
        "start_ip",
        "end_ip",
        "fields",
    )


# Largest bucketed directory (rows) that is broadcast; larger ones are shuffle-joined.
MAX_BROADCAST_BUCKET_ROWS = 2_000_000


def geolocate(df: DataFrame, ranges: DataFrame, ip_num_col: str, out: str = "fields") -> DataFrame:
    """Left-join each row's unsigned IPv4 value to its directory range, adding ``out``.

    Rows with a NULL address keep a NULL ``out``; row count never changes.
    The bucketed directory has at most #ranges + 65,536 rows; it is broadcast
    when that bound, checked by counting the directory, is small enough, so
    a /16 prefix holding a large share of the events cannot skew a shuffle.
    """
    buckets = range_buckets(ranges).select(
        F.col("bucket").alias("_bucket"), F.col("start_ip").alias("_start"), F.col("end_ip").alias("_end"),
        F.col("fields").alias(out),
    )
    if ranges.count() + (1 << BUCKET_BITS) <= MAX_BROADCAST_BUCKET_ROWS:
        buckets = F.broadcast(buckets)
    keyed = df.withColumn("_ip_bucket", F.shiftright(F.col(ip_num_col), BUCKET_BITS))
    cond = (
        (F.col("_ip_bucket") == F.col("_bucket"))
        & (F.col(ip_num_col) >= F.col("_start"))
        & (F.col(ip_num_col) <= F.col("_end"))
    )
    return keyed.join(buckets, cond, "left").drop("_ip_bucket", "_bucket", "_start", "_end")


def geolocate_text(df: DataFrame, ranges: DataFrame, ip_col: str, out: str = "fields") -> DataFrame:
    """Geolocate dotted IPv4 text (invalid text gets NULL), adding ``ip_num`` and ``out``."""
    return geolocate(df.withColumn("ip_num", ipv4_to_long(ip_col)), ranges, "ip_num", out)
