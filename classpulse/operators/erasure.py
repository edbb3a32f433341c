"""Finding the lines that mention given users, also escaped or inside encrypted payloads."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classpulse.functions.text import unescape_hex
from classpulse.operators.access_log import split_access_lines
from classpulse.operators.barrier import with_columns_once
from classpulse.operators.decode import body_attributes_sql, data_is_object_sql, envelope_plaintext_sql, unescape_request_fields


def mentions(text: Column, ids: list[str]) -> Column:
    """Whether one of ``ids`` stands in the text with no ASCII letter or digit beside it; false for NULL.

    A plain search comes first, as most texts hold none of them.
    """
    held = reduce(Column.__or__, [text.contains(i) for i in ids])
    quoted = "|".join("\\Q" + i.replace("\\E", "\\E\\\\E\\Q") + "\\E" for i in ids)
    return F.coalesce(held & text.rlike(f"(?<![0-9A-Za-z])(?:{quoted})(?![0-9A-Za-z])"), F.lit(False))


def erase_from_access_log(lines: DataFrame, ids: list[str], cipher_key: str, cipher_iv: str) -> DataFrame:
    """Access lines that mention none of ``ids``: as stored, unescaped, or in their decrypted payload.

    Only lines without a plain mention are parsed.  Rejected lines are searched
    too; they have no payload.
    """
    plain = mentions(F.col("value"), ids) | mentions(unescape_hex("value"), ids)
    parsed = unescape_request_fields(split_access_lines(lines.where(~plain)))
    posted = F.col("reason").isNull() & (F.col("nginx_http_type") == "POST")
    parsed = with_columns_once(parsed, {"_data": F.when(posted, F.expr(body_attributes_sql("nginx_body"))["data"])})
    payload = F.when(~F.expr(data_is_object_sql("_data")), F.expr(envelope_plaintext_sql("_data", cipher_key, cipher_iv)))
    return parsed.where(~mentions(payload, ids)).select(*lines.columns)
