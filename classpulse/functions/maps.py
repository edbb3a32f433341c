"""Map helpers: query strings, JSON objects and right-biased overlays.

Spark's map builders either throw on a repeated key or keep every copy, so
these helpers resolve repeats explicitly with "the last occurrence wins",
independent of the session's ``spark.sql.mapKeyDedupPolicy``.  Like
``functions.text`` they compose SQL text (``*_sql``) and parse it once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

from classpulse.functions.text import fresh, let_sql, raw, split_keep_trailing_sql

TEXT_MAP = "map<string,string>"
EMPTY_TEXT_MAP_SQL = "cast(map() as map<string,string>)"


def last_wins_entries_sql(entries: str) -> str:
    """Keep, for each key, only the last entry of an array of (key, value) structs."""

    def dedupe(es: str) -> str:
        def later_dropped(ks: str) -> str:
            e, i = fresh("e"), fresh("i")
            return f"filter({es}, ({e}, {i}) -> NOT array_contains(slice({ks}, {i} + 2, size({ks}) + 1), {e}.key))"

        return f"CASE WHEN size(array_distinct({es}.key)) = size({es}) THEN {es} ELSE {let_sql(f'{es}.key', later_dropped)} END"

    return let_sql(entries, dedupe)


def last_wins_entries(entries: str) -> Column:
    return F.expr(last_wins_entries_sql(entries))


def map_last_wins_sql(entries: str) -> str:
    return f"map_from_entries({last_wins_entries_sql(entries)})"


def overlay_sql(base: str, top: str) -> str:
    """Right-biased merge: entries of ``top`` replace equal keys of ``base``."""

    def body(t: str) -> str:
        k, v = fresh("k"), fresh("x")
        kept = f"map_filter({base}, ({k}, {v}) -> NOT array_contains(map_keys({t}), {k}))"
        return f"CASE WHEN arrays_overlap(map_keys({base}), map_keys({t})) THEN map_concat({kept}, {t}) ELSE map_concat({base}, {t}) END"

    return let_sql(top, body)


def overlay(base: str, top: str) -> Column:
    return F.expr(overlay_sql(base, top))


def drop_keys_sql(m: str, *keys: str) -> str:
    k, v = fresh("k"), fresh("x")
    listed = ", ".join("'" + key + "'" for key in keys)
    return f"map_filter({m}, ({k}, {v}) -> NOT {k} IN ({listed}))"


def query_string_map_sql(text: str) -> str:
    """Turn ``a=1&b=2`` text (a URL or a form body) into a map of text attributes.

    The text after the first '?' is used, or all of it when there is none.
    Empty pieces are dropped except a trailing one, which yields ``'-' -> '-'``.
    In each piece leading '=' are skipped, the key runs to the next '=', further
    '=' directly after it are skipped and the rest is the value.  Missing or
    empty keys and values become '-'.  There is no percent-decoding, and the
    last occurrence of a repeated key wins.
    """
    pieces = split_keep_trailing_sql(f"substr({text}, instr({text}, '?') + 1)", "&")
    p, s = fresh("p"), fresh("s")
    stripped = f"CASE WHEN {text} RLIKE '(?:^|[?&])=' THEN transform({pieces}, {p} -> ltrim('=', {p})) ELSE {pieces} END"
    value = f"ltrim('=', substr({s}, length(substring_index({s}, '=', 1)) + 1))"
    entry = (
        f"named_struct('key', CASE WHEN {s} = '' THEN '-' ELSE substring_index({s}, '=', 1) END, "
        f"'value', coalesce(nullif({value}, ''), '-'))"
    )
    return map_last_wins_sql(f"transform({stripped}, {s} -> {entry})")


def query_string_map(text: str) -> Column:
    return F.expr(query_string_map_sql(text))


# Key that closes the wrapper object around a JSON text; texts can't know it.
_CLOSING_KEY = uuid.uuid4().hex


def strict_json_sql(text: str, kind: str, body=lambda value: value) -> str:
    """Read JSON text as Spark type ``kind``; NULL unless all of the text is one value of that kind.

    ``body`` turns a reference to the value into the result.

    Spark's JSON readers accept a leading value and ignore what follows it.
    The text is therefore read as the first value of an object that goes on
    with a key unknown to it: the parser reaches that key, as the second one,
    only if the text is exactly one value.
    """
    wrapped = f"""concat('{{"text":', {text}, ',"{_CLOSING_KEY}":null}}')"""
    parsed = f"from_json({wrapped}, 'map<string,{kind}>', map('allowSingleQuotes', 'false'))"
    return let_sql(parsed, lambda w: f"CASE WHEN size({w}) = 2 AND map_keys({w})[1] = '{_CLOSING_KEY}' THEN {body(f"{w}['text']")} END")


def json_object_map_sql(text: str) -> str:
    """Parse a JSON object into a map of text values; NULL unless ``text`` is an object.

    String values are kept as they are, numbers and booleans as their JSON
    text, objects and arrays as compact JSON text.  A repeated key keeps its last
    value; keys whose last value is null are left out.
    """

    def build(m: str) -> str:
        k, v, e = fresh("k"), fresh("x"), fresh("e")
        last = f"map_from_entries(filter({last_wins_entries_sql(f'map_entries({m})')}, {e} -> {e}.value IS NOT NULL))"
        return (
            f"CASE WHEN size(array_distinct(map_keys({m}))) < size({m}) THEN {last} "
            f"WHEN exists(map_values({m}), {v} -> {v} IS NULL) THEN map_filter({m}, ({k}, {v}) -> {v} IS NOT NULL) ELSE {m} END"
        )

    return strict_json_sql(text, TEXT_MAP, build)


def json_object_map(text: str) -> Column:
    return F.expr(json_object_map_sql(text))
