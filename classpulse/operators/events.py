"""From raw access lines to canonical beacon events, and back to JSON documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classpulse.functions.maps import drop_keys_sql, overlay_sql
from classpulse.functions.timefmt import iso_millis_text, millis_text_to_timestamp
from classpulse.operators.access_log import accepted_requests
from classpulse.operators.decode import with_request_attributes
from classpulse.operators.normalize import (
    attr,
    classify_play_type,
    clean_attribute_values,
    derive_stream_id,
    filter_institutions,
    lookup_institution,
    lookup_platform,
    resolve_role,
    resolve_uid,
)
from classpulse.settings import DecodeSettings

EVENT_COLUMNS = [
    "event_time", "ip", "method", "uid", "institution_id", "platform",
    "play_type", "action", "role", "stream_id", "attrs",
]
# Attributes that become typed event columns and so leave the ``attrs`` map.
TYPED_KEYS = (
    "nginx_time", "nginx_ip", "nginx_http_type", "uid", "institution_id",
    "platform", "play_type", "action", "role", "stream_id",
)


def normalized_requests(lines: DataFrame, code_maps: DataFrame, settings: DecodeSettings) -> DataFrame:
    """Accepted lines with cleaned ``attrs`` and every normalized field, before any allow-list.

    Columns of ``lines`` other than ``value`` (e.g. ``dt``, ``host``, Kafka
    coordinates) are carried through.
    """
    return normalize_requests(accepted_requests(lines), code_maps, settings)


def normalize_requests(requests: DataFrame, code_maps: DataFrame, settings: DecodeSettings) -> DataFrame:
    """Parsed request columns with cleaned ``attrs`` and every normalized field."""
    decoded = clean_attribute_values(with_request_attributes(requests, settings.cipher_key, settings.cipher_iv))
    decoded = decoded.withColumn("uid", resolve_uid(settings.uid_max_chars))
    decoded = lookup_platform(lookup_institution(decoded, code_maps), code_maps)
    decoded = decoded.withColumns(
        {
            "play_type": classify_play_type(settings.always_live_institutions),
            "stream_id": derive_stream_id(),
        }
    )
    return resolve_role(decoded, code_maps)


def to_events(normalized: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Project normalized requests onto the canonical event schema (plus ``keep`` columns)."""
    attrs = F.expr(drop_keys_sql(overlay_sql("attrs", "map('cmd_id', cmd_id)"), *TYPED_KEYS))
    return normalized.select(
        *keep,
        millis_text_to_timestamp(F.col("attrs")["nginx_time"]).alias("event_time"),
        F.col("nginx_ip").alias("ip"),
        F.col("nginx_http_type").alias("method"),
        "uid",
        "institution_id",
        "platform",
        "play_type",
        attr("action").alias("action"),
        "role",
        "stream_id",
        attrs.alias("attrs"),
    )


def decode_events(
    lines: DataFrame,
    code_maps: DataFrame,
    settings: DecodeSettings,
    allow_list: bool = True,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """The whole decoder: split, reject, decode, decrypt, normalize and allow-list.

    With ``allow_list=False`` (the streaming decoder) every institution is kept.
    The plan is a single narrow stage plus broadcast lookups of the code maps.
    """
    normalized = normalized_requests(lines, code_maps, settings)
    if allow_list:
        normalized = filter_institutions(normalized, settings.allowed_institutions)
    return to_events(normalized, keep)


def with_es_time(events: DataFrame, spark: SparkSession, zone: str = "UTC") -> DataFrame:
    """Add ``es_time``: the event time as ``yyyy-MM-dd'T'HH:mm:ss.SSS+hhmm`` text."""
    return events.withColumn("es_time", iso_millis_text(F.col("event_time"), zone))


def event_json(events: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Serialize each event to one flat JSON object with key-sorted text values.

    The document holds every ``attrs`` entry plus the typed fields (integers as
    decimal text, ``nginx_time`` as epoch milliseconds).  ``extra`` names more
    text columns to add as keys (e.g. ``es_time``).
    """
    typed = [
        ("nginx_time", "cast(unix_millis(event_time) as string)"),
        ("nginx_ip", "ip"),
        ("nginx_http_type", "method"),
        ("uid", "uid"),
        ("institution_id", "cast(institution_id as string)"),
        ("platform", "cast(platform as string)"),
        ("play_type", "cast(play_type as string)"),
        ("action", "action"),
        ("role", "role"),
        ("stream_id", "stream_id"),
        *[(name, f"cast({name} as string)") for name in extra],
    ]
    typed_map = "map(" + ", ".join(f"'{k}', {v}" for k, v in typed) + ")"
    merged = overlay_sql("attrs", typed_map)
    return events.withColumn("json", F.expr(f"to_json(map_from_entries(sort_array(map_entries({merged}))))"))
