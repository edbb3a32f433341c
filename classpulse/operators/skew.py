"""Joins whose keys may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows up to which the small side is sent to every task; at some 100 bytes each, 20 MB.
BROADCAST_ROWS = 200_000
#: Tasks over which the rows of one key are spread beyond that.
SPREAD = 32


def join_hot_keys(rows: DataFrame, small: DataFrame, keys: list[str], spread_by: str, most_small_rows: int) -> DataFrame:
    """Inner join in which no task gets all ``rows`` of a common key.

    ``most_small_rows`` bounds the size of ``small``.  A small table is
    broadcast; a larger one is copied for each of ``SPREAD`` parts into which
    ``spread_by`` divides the rows of a key.
    """
    if most_small_rows <= BROADCAST_ROWS:
        return rows.join(F.broadcast(small), keys)
    part = F.pmod(F.xxhash64(spread_by), F.lit(SPREAD)).cast("int")
    copies = small.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    return rows.withColumn("_part", part).join(copies, [*keys, "_part"]).drop("_part")
