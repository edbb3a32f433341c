"""Jobs over raw access lines: parsing, rejecting, decoding and normalizing beacons.

All of them are narrow: one scan of ``access_log``, column expressions, and
broadcast lookups of the small code maps.  Only the reject report and the
distinct payload list shuffle, after a partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classpulse.functions.cipher import base64_lines_sql, encrypt_zero_padded_sql
from classpulse.functions.text import split_keep_trailing, trim_control
from classpulse.functions.timefmt import local_date, parse_log_time
from classpulse.operators import access_log as al
from classpulse.operators.barrier import with_columns_once
from classpulse.operators.decode import (
    body_attributes_sql,
    data_is_object_sql,
    envelope_plaintext_sql,
    query_attributes_sql,
    unescape_request_fields,
    with_body_attributes,
    with_request_attributes,
)
from classpulse.operators.events import decode_events, event_json
from classpulse.operators.normalize import (
    classify_play_type as play_type_expr,
    clean_attribute_values,
    filter_institutions as keep_institutions,
    lookup_institution as institution_lookup,
    lookup_platform as platform_lookup,
    resolve_role as role_lookup,
    resolve_uid,
    derive_stream_id as stream_id_expr,
    unmapped_codes as codes_without_entry,
)
from classpulse.plans.common import access_lines, decode_settings
from classpulse.sources.tables import read_table


def parse_access_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted access lines split into client IP, epoch-ms time, method, URL and body."""
    return al.accepted_requests(access_lines(spark, base_dir)).select("value", *al.PARSED_COLUMNS)


def filter_valid_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every access line as accepted or rejected, with the first rule it breaks."""
    return al.classify_requests(access_lines(spark, base_dir))


def rejected_access_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The reject output: lines that break a rule, with their reason."""
    return al.rejected_requests(access_lines(spark, base_dir)).select("dt", "host", "value", "reason")


def decode_reject_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted and rejected line counts per landing day, host and reason, to watch log quality."""
    return al.reject_report(access_lines(spark, base_dir))


def decode_rejects_by_host(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected lines per collector host and reason with a sample line, to find a faulty collector."""
    rejects = rejected_access_lines(spark, base_dir)
    return rejects.groupBy("host", "reason").agg(F.count("*").alias("lines"), F.min("value").alias("sample_line"))


def _unescaped(spark: SparkSession, base_dir: str) -> DataFrame:
    return unescape_request_fields(al.accepted_requests(access_lines(spark, base_dir)))


def unescape_log_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    r"""Accepted requests with ``\xHH`` escapes restored in URL and body."""
    return _unescaped(spark, base_dir).select("value", "nginx_url", "nginx_body")


def extract_query_params(spark: SparkSession, base_dir: str) -> DataFrame:
    """Query attributes of every accepted GET request."""
    gets = _unescaped(spark, base_dir).where(F.col("nginx_http_type") == "GET")
    return gets.select("value", F.expr(query_attributes_sql("nginx_url")).alias("attrs"))


def decode_post_bodies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Body attributes of every accepted POST request (JSON object or form)."""
    posts = _unescaped(spark, base_dir).where(F.col("nginx_http_type") == "POST")
    return posts.select("value", F.expr(body_attributes_sql("nginx_body")).alias("attrs"))


def decrypt_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Plaintext of encrypted ``data`` payloads of POST bodies; NULL where decryption fails."""
    s = decode_settings(spark)
    posts = _unescaped(spark, base_dir).where(F.col("nginx_http_type") == "POST")
    bodies = with_columns_once(posts, {"data": F.expr(body_attributes_sql("nginx_body"))["data"]}).select("value", "data")
    payloads = bodies.where(F.col("data").isNotNull() & ~F.expr(data_is_object_sql("data")))
    plaintext = F.expr(envelope_plaintext_sql("data", s.cipher_key, s.cipher_iv))
    return payloads.select("value", "data", plaintext.alias("plaintext"))


def encrypt_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct decrypted payload encrypted back into the Base64 form the decoder accepts."""
    s = decode_settings(spark)
    plain = decrypt_payloads(spark, base_dir).where(F.col("plaintext").isNotNull()).select("plaintext").distinct()
    cipher = base64_lines_sql(encrypt_zero_padded_sql("plaintext", s.cipher_key, s.cipher_iv))
    return plain.select("plaintext", F.expr(cipher).alias("cipher"))


def flatten_data_envelope(spark: SparkSession, base_dir: str) -> DataFrame:
    """POST body attributes with the ``data`` envelope (plain or decrypted) lifted to the top level."""
    s = decode_settings(spark)
    posts = _unescaped(spark, base_dir).where(F.col("nginx_http_type") == "POST")
    return with_body_attributes(posts, s.cipher_key, s.cipher_iv).select("value", F.col("flat_attrs").alias("attrs"))


def _merged(spark: SparkSession, base_dir: str) -> DataFrame:
    s = decode_settings(spark)
    return with_request_attributes(al.accepted_requests(access_lines(spark, base_dir)), s.cipher_key, s.cipher_iv)


def merge_request_attrs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each accepted request's full attribute map: request fields < query or body keys < data keys."""
    return _merged(spark, base_dir).select("value", "attrs")


def _cleaned(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_attribute_values(_merged(spark, base_dir))


def clean_attributes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Attribute maps with every value trimmed and empty values set to '-'."""
    return _cleaned(spark, base_dir).select("value", "attrs")


def resolve_user_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each event's user id: uid, else guid, else '-', at most 100 characters."""
    s = decode_settings(spark)
    return _cleaned(spark, base_dir).select("value", resolve_uid(s.uid_max_chars).alias("uid"))


def lookup_institution(spark: SparkSession, base_dir: str) -> DataFrame:
    """project_id mapped to an institution id through the institution code map (-1 unknown)."""
    cm = read_table(spark, base_dir, "code_maps")
    return institution_lookup(_cleaned(spark, base_dir), cm).select("value", "project_id", "institution_id")


def lookup_platform(spark: SparkSession, base_dir: str) -> DataFrame:
    """cmd_id mapped to a platform through the platform code map (-1 unknown)."""
    cm = read_table(spark, base_dir, "code_maps")
    return platform_lookup(_cleaned(spark, base_dir), cm).select("value", "cmd_id", "platform")


def unmapped_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Codes in the raw logs that the code maps lack, whose events drop out of the metrics."""
    return codes_without_entry(_cleaned(spark, base_dir), read_table(spark, base_dir, "code_maps"))


def classify_play_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live (1), on demand (2) or unknown (-1) per event."""
    s = decode_settings(spark)
    cm = read_table(spark, base_dir, "code_maps")
    events = institution_lookup(_cleaned(spark, base_dir), cm)
    return events.select("value", play_type_expr(s.always_live_institutions).alias("play_type"))


def derive_stream_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """Explicit streamid, or the file stem of the percent-encoded media URL."""
    return _cleaned(spark, base_dir).select("value", stream_id_expr().alias("stream_id"))


def resolve_role(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stated role t, a or s, else the usertype code map on project + command code, else '-'."""
    cm = read_table(spark, base_dir, "code_maps")
    return role_lookup(_cleaned(spark, base_dir), cm).select("value", "role")


def filter_institutions(spark: SparkSession, base_dir: str, allowed: tuple[int, ...] | None = None) -> DataFrame:
    """Events of allow-listed institutions only (default 1, 2 and 4)."""
    s = decode_settings(spark)
    cm = read_table(spark, base_dir, "code_maps")
    events = institution_lookup(_cleaned(spark, base_dir), cm)
    allowed = s.allowed_institutions if allowed is None else allowed
    return keep_institutions(events, allowed).select("value", "institution_id")


def decode_access_logs(spark: SparkSession, base_dir: str, day: str | None = None) -> DataFrame:
    """Batch decoder: normalized, allow-listed events of one landing day (all days when unset)."""
    s = decode_settings(spark)
    cm = read_table(spark, base_dir, "code_maps")
    return decode_events(access_lines(spark, base_dir, day), cm, s)


def serialize_events(spark: SparkSession, base_dir: str, day: str | None = None) -> DataFrame:
    """Each decoded event as one flat, key-sorted JSON document with text values."""
    return event_json(decode_access_logs(spark, base_dir, day)).select("json")


def parse_time_columns(spark: SparkSession, base_dir: str, zone: str = "UTC") -> DataFrame:
    """Log time text parsed into a timestamp, epoch milliseconds and a date; NULL where it fails."""
    lines = access_lines(spark, base_dir)
    fields = split_keep_trailing("value", al.FIELD_SEPARATOR)
    staged = lines.select("value", fields.alias("_f")).where(F.size("_f") >= 2)
    staged = staged.select("value", trim_control("_f[1]").alias("time_text"))
    staged = staged.withColumn("event_ts", parse_log_time(F.col("time_text")))
    return staged.select(
        "value", "time_text", "event_ts", F.unix_millis("event_ts").alias("event_ms"),
        local_date(F.col("event_ts"), zone).alias("event_date"),
    )
