"""Decoding accepted requests into attribute maps.

GET requests carry beacon keys in the query string; POST requests carry them
in a form body, a JSON body, or a JSON body whose ``data`` envelope is either
an object or Base64 of an AES-128-CBC encrypted JSON object.  Every step is a
column expression over the request row, so the whole decoder is one narrow
stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classpulse.functions.cipher import decrypt_base64_payload_sql
from classpulse.functions.maps import (
    EMPTY_TEXT_MAP_SQL,
    drop_keys_sql,
    json_object_map_sql,
    overlay_sql,
    query_string_map_sql,
)
from classpulse.functions.text import fresh, let_sql, raw, unescape_hex_sql

DATA_ENTRY = "body_attrs['data']"
LINE_BREAKS = "[\\r\\n]"

def unescape_request_fields(requests: DataFrame) -> DataFrame:
    r"""Restore ``\xHH`` escapes in ``nginx_url`` and ``nginx_body`` (two passes each)."""
    return requests.withColumns(
        {"nginx_url": F.expr(unescape_hex_sql("nginx_url")), "nginx_body": F.expr(unescape_hex_sql("nginx_body"))}
    )


def query_attributes_sql(url: str) -> str:
    """Attributes of a GET request: its query string as a text map."""
    return query_string_map_sql(url)


def body_attributes_sql(body: str) -> str:
    """Attributes of a POST body: a JSON object's top-level keys, or form fields.

    Malformed JSON gives an empty map; the ``data`` entry is kept unchanged.
    """
    return (
        f"CASE WHEN startswith({body}, '{{') THEN coalesce({json_object_map_sql(body)}, {EMPTY_TEXT_MAP_SQL}) "
        f"ELSE {query_string_map_sql(body)} END"
    )


def data_is_object_sql(data: str) -> str:
    """True when a ``data`` entry holds a JSON object (rather than cipher text)."""
    return f"(startswith({data}, '{{') AND {json_object_map_sql(data)} IS NOT NULL)"


def envelope_plaintext_sql(data: str, key: str, iv: str) -> str:
    """Decrypted text of a ``data`` entry that is not a JSON object; NULL on failure."""
    return decrypt_base64_payload_sql(f"regexp_replace({data}, {raw(LINE_BREAKS)}, '')", key, iv)


def envelope_attributes_sql(data: str, key: str, iv: str) -> str:
    """Keys of the ``data`` envelope: the object itself, or the decrypted object."""

    def body(obj: str) -> str:
        decrypted = json_object_map_sql(envelope_plaintext_sql(data, key, iv))
        return (
            f"CASE WHEN {data} IS NULL THEN {EMPTY_TEXT_MAP_SQL} "
            f"WHEN {obj} IS NOT NULL THEN {obj} "
            f"ELSE coalesce({decrypted}, {EMPTY_TEXT_MAP_SQL}) END"
        )

    return let_sql(f"CASE WHEN startswith({data}, '{{') THEN {json_object_map_sql(data)} END", body)


REQUEST_KEYS = ("nginx_ip", "nginx_time", "nginx_http_type", "nginx_url", "nginx_body")


def request_attributes_sql(top: str) -> str:
    """The request fields as a text map, overlaid by ``top``, without the field that ``top`` was read from.

    Few requests have attributes named like a request field; the others need no
    search for keys to replace.
    """
    k, v = fresh("k"), fresh("x")
    read, kept = (f"CASE WHEN nginx_http_type = 'GET' THEN {a} ELSE {b} END" for a, b in (("'nginx_url'", "'nginx_body'"), ("'nginx_body'", "'nginx_url'")))
    base = (
        "map('nginx_ip', nginx_ip, 'nginx_time', cast(nginx_time as string), 'nginx_http_type', nginx_http_type, "
        f"{kept}, CASE WHEN nginx_http_type = 'GET' THEN nginx_body ELSE nginx_url END)"
    )
    keys = ", ".join(f"'{key}'" for key in REQUEST_KEYS)
    return (
        f"CASE WHEN arrays_overlap(map_keys({top}), array({keys})) "
        f"THEN map_filter({overlay_sql(base, top)}, ({k}, {v}) -> {k} != {read}) ELSE map_concat({base}, {top}) END"
    )


def with_body_attributes(requests: DataFrame, key: str, iv: str) -> DataFrame:
    """Add ``body_attrs`` (POST body keys) and ``flat_attrs`` (envelope lifted, ``data`` dropped).

    Each map is computed once in its own projection and then referenced, so the
    JSON parse and the decryption are not repeated for every use.
    """
    staged = requests.withColumn(
        "body_attrs", F.expr(f"CASE WHEN nginx_http_type = 'POST' THEN {body_attributes_sql('nginx_body')} END")
    )
    staged = staged.withColumn(
        "_envelope",
        F.expr(f"CASE WHEN nginx_http_type = 'POST' THEN {envelope_attributes_sql(DATA_ENTRY, key, iv)} END"),
    )
    lifted = drop_keys_sql(overlay_sql("body_attrs", "_envelope"), "data")
    flat = f"CASE WHEN {DATA_ENTRY} IS NULL THEN body_attrs ELSE {lifted} END"
    return staged.withColumn("flat_attrs", F.expr(flat)).drop("_envelope")


def with_request_attributes(requests: DataFrame, key: str, iv: str) -> DataFrame:
    """Unescape an accepted request and add its merged ``attrs`` map.

    Request fields are overlaid by query (GET) or body (POST) keys, then by
    ``data`` keys.  GET drops ``nginx_url``; POST drops ``nginx_body`` and never
    reads its URL parameters; a ``data`` parameter of a GET stays plain text.
    """
    staged = with_body_attributes(unescape_request_fields(requests), key, iv)
    staged = staged.withColumn(
        "_top", F.expr(f"CASE WHEN nginx_http_type = 'GET' THEN {query_attributes_sql('nginx_url')} ELSE flat_attrs END")
    )
    return staged.withColumn("attrs", F.expr(request_attributes_sql("_top"))).drop("_top", "body_attrs", "flat_attrs")
