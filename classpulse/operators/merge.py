"""Keyed merges of reporting tables: upserts, accumulations and replacements.

Every merge takes the current table and a set of changes with unique keys and
returns the next table.  It is one ``union`` plus one ``groupBy`` on the key:
each side is partially aggregated before the shuffle, so a hot key costs no
more than any other, and no join is needed to tell matched from unmatched rows.

Column policies on a key match:

* ``OVERWRITE``  the change value, even when it is NULL;
* ``ADD``        current + change;
* ``KEEP_FIRST`` the current value unless it is NULL, else the change value.

Keys only in the current table keep every value; new keys are inserted as
they come.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classpulse.functions.timefmt import utc_date

OVERWRITE = "overwrite"
ADD = "add"
KEEP_FIRST = "keep_first"

_SRC = "_merge_src"


def keyed_merge(
    current: DataFrame,
    changes: DataFrame,
    keys: list[str],
    policies: dict[str, str] | None = None,
) -> DataFrame:
    """Merge ``changes`` into ``current`` by ``keys``; unlisted columns are overwritten."""
    policies = policies or {}
    columns = current.columns
    values = [c for c in columns if c not in keys]
    both = current.select(*columns, F.lit(0).alias(_SRC)).unionByName(
        changes.select(*columns, F.lit(1).alias(_SRC))
    )
    src = F.col(_SRC)
    aggs = []
    for c in values:
        policy = policies.get(c, OVERWRITE)
        if policy == OVERWRITE:
            # The value of the newest side, NULL included.
            agg = F.max_by(F.struct(F.col(c).alias("v")), src)["v"]
        elif policy == ADD:
            agg = F.when(F.count(F.col(c)) > 0, F.sum(c)).cast(current.schema[c].dataType)
        elif policy == KEEP_FIRST:
            # The oldest non-NULL value.
            agg = F.min_by(F.col(c), F.when(F.col(c).isNotNull(), src))
        else:
            raise ValueError(f"unknown merge policy {policy!r} for column {c}")
        aggs.append(agg.alias(c))
    return both.groupBy(*keys).agg(*aggs).select(*columns)


def replace_rows(current: DataFrame, changes: DataFrame, keys: list[str]) -> DataFrame:
    """Replace whole rows by key; rows without a newer version stay."""
    return keyed_merge(current, changes, keys)


def expire_missed_lessons(summary: DataFrame, as_of, sentinel) -> DataFrame:
    """Status 1 (scheduled) becomes 4 (missed) when the lesson's UTC begin date is before ``as_of``.

    A NULL begin time or the one-second sentinel never expires.  Applying it
    twice equals once; a later ``as_of`` expires a superset.
    """
    begin = F.col("begin_time")
    expired = (
        (F.col("status") == 1)
        & begin.isNotNull()
        & (begin != F.lit(sentinel))
        & (utc_date(begin) < F.lit(str(as_of)).cast("date"))
    )
    return summary.withColumn("status", F.when(expired, F.lit(4)).otherwise(F.col("status")))
