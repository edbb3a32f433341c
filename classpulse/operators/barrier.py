"""Evaluate expensive column expressions exactly once per row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add ``columns`` so that later filters cannot duplicate their expressions.

    Catalyst pushes a filter below a projection by substituting the projected
    expressions into the predicate.  For parsed columns (split lines, JSON,
    decrypted payloads) that means parsing every row twice, once in the filter
    and once in the projection.  The columns are produced by a one-row
    ``inline`` generator instead: predicates on generated columns stay above
    the generator, and the expressions run once.
    """
    packed = F.struct(*[col.alias(name) for name, col in columns.items()])
    return df.select("*", F.inline(F.array(packed)))
