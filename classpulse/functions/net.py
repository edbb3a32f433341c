"""IPv4 addresses and media URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from classpulse.functions.text import fresh, let_sql, raw

_DOT = r"\."
_IPV4 = r"^[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\z"
# URL schemes whose path names a media stream.
STREAM_URL_SCHEMES = ("http", "https", "rtmp", "rtmps", "ftp", "file")
_STREAM_URL = r"(?i)^(?:%s)://[^/?#]*([^?#]*)" % "|".join(STREAM_URL_SCHEMES)


def ipv4_to_long_sql(text: str) -> str:
    def parts(ps: str) -> str:
        in_range = " AND ".join(f"{ps}[{n}] <= 255" for n in range(4))
        value = f"{ps}[0] * 16777216 + {ps}[1] * 65536 + {ps}[2] * 256 + {ps}[3]"
        return f"CASE WHEN {in_range} THEN {value} END"

    def body(t: str) -> str:
        p = fresh("p")
        numbers = f"transform(split({t}, {raw(_DOT)}), {p} -> cast({p} as bigint))"
        return f"CASE WHEN {t} RLIKE {raw(_IPV4)} THEN {let_sql(numbers, parts)} END"

    return let_sql(text, body)


def ipv4_to_long(text: str) -> Column:
    """Dotted IPv4 text -> unsigned 32-bit value; NULL unless four parts of 0..255."""
    return F.expr(ipv4_to_long_sql(text))


def stream_id_from_url_sql(url: str) -> str:
    def body(d: str) -> str:
        path = f"regexp_extract({d}, {raw(_STREAM_URL)}, 1)"
        stem = f"substring_index(regexp_extract({path}, {raw('([^/]+)/*$')}, 1), '.', 1)"
        return let_sql(stem, lambda s: f"CASE WHEN {d} RLIKE {raw(_STREAM_URL)} AND {s} != '' THEN {s} ELSE '-' END")

    return f"coalesce({let_sql(f'try_url_decode({url})', body)}, '-')"


def stream_id_from_url(url: str) -> Column:
    """File stem of a percent-encoded media URL, or '-'.

    ``rtmp%3A%2F%2Fh%2Flive%2Fs9.hd.flv`` gives ``s9``.  A bad escape, a missing
    or unknown scheme, or a path without a non-empty segment gives '-'.
    """
    return F.expr(stream_id_from_url_sql(url))
