"""Reading decoded JSON event lines into typed fact rows.

Decoded events are flat JSON objects with text values.  The metric jobs need
only a handful of keys, so lines are bound to a declared struct: the JSON
parser then skips every other key and no map is built.  Lines that are not
JSON objects are set aside instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classpulse.functions.maps import strict_json_sql
from classpulse.functions.timefmt import millis_text_to_timestamp
from classpulse.operators.barrier import with_columns_once

# Keys read from decoded events by the metric jobs.
FACT_KEYS = (
    "nginx_ip", "nginx_time", "uid", "institution_id", "platform",
    "play_type", "action", "role", "stream_id", "es_time",
)
INT_KEYS = ("institution_id", "platform", "play_type")
TEXT_KEYS = ("action", "role", "uid", "stream_id")


def bind_json(lines: DataFrame, keys: tuple[str, ...], value_col: str = "value") -> DataFrame:
    """Add struct column ``rec`` holding ``keys`` as text, and ``is_object``.

    Values keep their JSON text (numbers as written, objects compact); absent
    keys and JSON nulls are NULL; a repeated key keeps its last value.
    """
    record = f"struct<{','.join(f'{k}:string' for k in keys)}>"
    rec = F.expr(strict_json_sql(value_col, record))
    return with_columns_once(lines, {"rec": rec}).withColumn("is_object", F.col("rec").isNotNull())


def typed_int(col: Column) -> Column:
    """Integer value of a JSON text field; -1 when missing, null or not an integer."""
    return F.coalesce(col.try_cast("int"), F.lit(-1))


def typed_text(col: Column) -> Column:
    """Text value of a JSON field; '-' when missing or null."""
    return F.coalesce(col, F.lit("-"))


def typed_facts(lines: DataFrame, keep: tuple[str, ...] = ("dt",), value_col: str = "value") -> DataFrame:
    """JSON-object lines as typed facts; malformed lines are dropped (see ``malformed_lines``).

    Columns: ``keep``, institution_id, platform, play_type (int, -1 default),
    action, role, uid, stream_id (text, '-' default), nginx_ip (text or NULL)
    and event_time (from epoch-ms ``nginx_time``; 1000 ms when missing or not
    numeric).
    """
    bound = bind_json(lines.select(*keep, value_col), FACT_KEYS, value_col).where("is_object")
    r = F.col("rec")
    return bound.select(
        *keep,
        *[typed_int(r[k]).alias(k) for k in INT_KEYS],
        *[typed_text(r[k]).alias(k) for k in TEXT_KEYS],
        r["nginx_ip"].alias("nginx_ip"),
        millis_text_to_timestamp(r["nginx_time"]).alias("event_time"),
    )


def malformed_lines(lines: DataFrame, keep: tuple[str, ...] = ("dt",), value_col: str = "value") -> DataFrame:
    """Lines that are not JSON objects: the reject output of every JSON reader."""
    return bind_json(lines.select(*keep, value_col), ("uid",), value_col).where(~F.col("is_object")).select(*keep, value_col)


def enrich_institution(facts: DataFrame, institutions: DataFrame, id_col: str = "institution_id") -> DataFrame:
    """Attach ``name`` and ``type`` of the institution; '-' and -1 when unknown or NULL.

    ``institutions`` is unique on ``id``, so the left join never multiplies
    rows.  Spark broadcasts the dimension when its size allows and otherwise
    plans a shuffle join.
    """
    dim = institutions.select(F.col("id").alias("_inst_id"), F.col("name").alias("_name"), F.col("type").alias("_type"))
    joined = facts.join(dim, F.col(id_col) == F.col("_inst_id"), "left")
    return joined.withColumn("name", F.coalesce("_name", F.lit("-"))).withColumn(
        "type", F.coalesce("_type", F.lit(-1))
    ).drop("_inst_id", "_name", "_type")
