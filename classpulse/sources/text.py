"""Delimited text sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from classpulse.functions.maps import strict_json_sql
from classpulse.functions.text import trim_control_sql


def scan_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files under ``path`` (column ``value``)."""
    return spark.read.text(path)


def scan_tab_pairs(spark: SparkSession, path: str, names: tuple[str, str] = ("user_id", "ip")) -> DataFrame:
    """Tab-separated two-column text: split at the first tab, trim both fields, empty is NULL.

    Tabs after the first one stay inside the second field.
    """
    lines = scan_text_lines(spark, path)
    first = "CASE WHEN instr(value, char(9)) > 0 THEN substring_index(value, char(9), 1) ELSE value END"
    rest = "CASE WHEN instr(value, char(9)) > 0 THEN substr(value, instr(value, char(9)) + 1) END"

    def clean(c: str):
        return F.expr(f"nullif({trim_control_sql(c)}, '')")

    return lines.select(clean(first).alias(names[0]), clean(rest).alias(names[1]))


def runtime_schema(names: str) -> T.StructType:
    """Nullable text columns named by a space-separated list known only at run time."""
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names.split(" ") if n])


def scan_runtime_schema(spark: SparkSession, path: str, names: str = "id grade kind") -> DataFrame:
    """Comma-separated text read into the run-time schema; fields untrimmed, empty is NULL.

    Quoting is switched off, so every comma separates fields.
    """
    return (
        spark.read.schema(runtime_schema(names))
        .option("sep", ",")
        .option("quote", "\u0000")
        .option("escape", "\u0000")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def parse_json_arrays(df: DataFrame, col: str = "arr_text", out: str = "items") -> DataFrame:
    """Parse a JSON array text column into a list of texts; NULL when it is not an array.

    Strings stay as they are, numbers keep their JSON text and JSON null is NULL.
    """
    return df.withColumn(out, F.expr(strict_json_sql(f"`{col}`", "array<string>")))
