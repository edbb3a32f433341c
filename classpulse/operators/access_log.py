"""Splitting raw web-server access lines and rejecting malformed requests.

A line holds fields separated by the literal `` | ``: client IP, time, request
(``METHOD URL PROTOCOL``), status, bytes, request body, referer, user agent.
Only IP, time, request and body are read.  Parsing is a chain of column
expressions: no shuffle and no Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classpulse.functions.text import clean_text_sql, split_keep_trailing_sql, trim_control_sql
from classpulse.functions.timefmt import log_time_millis
from classpulse.operators.barrier import with_columns_once

FIELD_SEPARATOR = " | "

# Rejection reasons, in the order the rules are tested.
TOO_FEW_FIELDS = "too_few_fields"
SHORT_REQUEST = "short_request"
BAD_METHOD_OR_URL = "bad_method_or_url"
POST_WITHOUT_BODY = "post_without_body"
POST_EMPTY_BODY = "post_empty_body"
ACCEPTED = "accepted"

PARSED_COLUMNS = ["nginx_ip", "nginx_time", "nginx_http_type", "nginx_url", "nginx_body"]


def split_access_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Add the parsed request columns and the rejection ``reason`` (NULL when accepted).

    Columns added: ``nginx_ip``, ``nginx_time`` (epoch ms, 1000 when the time
    does not parse), ``nginx_http_type``, ``nginx_url``, ``nginx_body`` (all
    spaces deleted, '-' when empty or absent) and ``reason``.
    """
    staged = lines.withColumn("_fields", F.expr(split_keep_trailing_sql(value_col, FIELD_SEPARATOR)))
    request = trim_control_sql("get(_fields, 2)")
    staged = staged.withColumn("_tokens", F.expr(f"filter(split({request}, ' ', -1), x -> x != '')"))
    staged = staged.withColumns(
        {
            "_method": F.expr(clean_text_sql("get(_tokens, 0)")),
            "_url": F.expr(clean_text_sql("get(_tokens, 1)")),
            "_body": F.expr("coalesce(nullif(replace(coalesce(get(_fields, 5), ''), ' ', ''), ''), '-')"),
        }
    )
    reason = F.expr(
        f"""CASE WHEN size(_fields) < 3 THEN '{TOO_FEW_FIELDS}'
                 WHEN size(_tokens) < 2 THEN '{SHORT_REQUEST}'
                 WHEN _method NOT IN ('GET', 'POST') OR _url = '-' THEN '{BAD_METHOD_OR_URL}'
                 WHEN _method = 'POST' AND size(_fields) < 6 THEN '{POST_WITHOUT_BODY}'
                 WHEN _method = 'POST' AND _body = '-' THEN '{POST_EMPTY_BODY}' END"""
    )
    parsed = {
        "nginx_ip": F.expr(clean_text_sql("get(_fields, 0)")),
        "nginx_time": log_time_millis(F.expr(trim_control_sql("get(_fields, 1)"))),
        "nginx_http_type": F.col("_method"),
        "nginx_url": F.col("_url"),
        "nginx_body": F.col("_body"),
        "reason": reason,
    }
    return with_columns_once(staged, parsed).drop("_fields", "_tokens", "_method", "_url", "_body")


def classify_requests(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Every line with ``accepted`` and the first rejection ``reason`` it breaks."""
    parsed = split_access_lines(lines, value_col)
    return parsed.select(
        F.col(value_col).alias("value"),
        F.col("reason").isNull().alias("accepted"),
        F.col("reason"),
    )


def accepted_requests(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Lines that pass every rule, with the parsed request columns."""
    return split_access_lines(lines, value_col).where(F.col("reason").isNull()).drop("reason")


def rejected_requests(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Lines that break a rule, with the reason; the reject output of the decoder."""
    return split_access_lines(lines, value_col).where(F.col("reason").isNotNull())


def reject_report(lines: DataFrame, keys: tuple[str, ...] = ("dt", "host")) -> DataFrame:
    """Accepted and rejected line counts per ``keys`` and reason ('accepted' for kept lines).

    A partial aggregate runs before the shuffle, so the shuffled data is one row
    per (task, key, reason) however skewed the hosts are.
    """
    parsed = split_access_lines(lines.select(*keys, "value"))
    reason = F.coalesce(F.col("reason"), F.lit(ACCEPTED))
    return parsed.groupBy(*keys, reason.alias("reason")).agg(F.count(F.lit(1)).alias("lines"))
