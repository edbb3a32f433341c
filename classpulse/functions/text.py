"""Text helpers: control-character trimming, field splitting and hex unescaping.

Builders come in pairs: ``name_sql(expr) -> str`` composes Spark SQL text
over an input expression (a column name or any SQL expression), and
``name(expr) -> Column`` parses it once with ``F.expr``.  Composing text keeps
plan construction to one call per column however deep the expression is;
building the same trees from Python ``Column`` objects costs thousands of
round trips to the JVM.
"""

from __future__ import annotations

import itertools
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java-style trim removes every character from U+0000 to U+0020 at either end.
CONTROL_SQL = "'" + "".join(f"\\u{code:04x}" for code in range(0x21)) + "'"

# The escape marker backslash-x, as text and as a regular expression.
ESCAPE_MARK = "\\x"
ESCAPE_REGEX = "\\\\x"

_names = itertools.count()
_SIMPLE_REFERENCE = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*(\['[A-Za-z0-9_]+'\])?$")


def fresh(prefix: str) -> str:
    """A lambda variable name not used elsewhere in the expression."""
    return f"_{prefix}{next(_names)}"


def raw(text: str) -> str:
    """A raw SQL string literal (backslashes kept as written)."""
    if "'" in text:
        raise ValueError("raw literals cannot hold a quote")
    return f"r'{text}'"


def let_sql(value: str, body) -> str:
    """Evaluate ``value`` once and pass its lambda variable name to ``body``.

    Expressions that use an input several times would otherwise repeat the
    input's whole expression in each use.
    """
    if _SIMPLE_REFERENCE.match(value):
        # A column or lambda variable costs nothing to read again.
        return body(value)
    v = fresh("v")
    return f"element_at(transform(array({value}), {v} -> {body(v)}), 1)"


def trim_control_sql(x: str) -> str:
    return f"btrim({x}, {CONTROL_SQL})"


def is_trimmed_sql(x: str) -> str:
    """True for text that neither begins nor ends with a character up to U+0020, and isn't empty."""
    return f"({x} >= '!' AND substr({x}, -1) >= '!')"


def trim_control(x: str) -> Column:
    """Remove characters up to U+0020 from both ends (Spark's trim only removes spaces)."""
    return F.expr(trim_control_sql(x))


def clean_text_sql(x: str) -> str:
    return f"coalesce(nullif({trim_control_sql(x)}, ''), '-')"


def clean_text(x: str) -> Column:
    """Trim control characters; NULL or empty becomes '-'."""
    return F.expr(clean_text_sql(x))


def split_keep_trailing_sql(x: str, separator: str) -> str:
    """Split on a literal separator, dropping empty tokens except a trailing one.

    A zero-length field therefore shifts later fields left, while text that
    ends with the separator keeps one empty last field.  Runs of separators are
    collapsed and a leading one removed before a plain split; most texts have
    neither and are split as they are.
    """
    sep = "".join("\\" + c if not c.isalnum() else c for c in separator)

    def body(t: str) -> str:
        collapsed = f"regexp_replace({t}, {raw('(?:' + sep + ')+')}, '{separator}')"
        stripped = f"regexp_replace({collapsed}, {raw('^' + sep)}, '')"
        return (
            f"CASE WHEN contains({t}, '{separator * 2}') OR startswith({t}, '{separator}') THEN split({stripped}, {raw(sep)}, -1) "
            f"ELSE split({t}, {raw(sep)}, -1) END"
        )

    return let_sql(x, body)


def split_keep_trailing(x: str, separator: str) -> Column:
    return F.expr(split_keep_trailing_sql(x, separator))


def _unescape_pass_sql(x: str) -> str:
    r"""One left-to-right pass over ``\xHH`` escapes.

    The text is cut at each literal ``\x``; the piece after a cut starts with
    the escape's two characters.  Hex codes 0x1F..0x7F become that character,
    other hex codes vanish with their escape, two non-hex characters lose only
    the ``\x``, and fewer than two characters at the very end cut the text.

    Quotes, by far the most frequent escape, are restored by a plain replacement
    first.  That changes no other escape, except a bare ``\x`` before a last quote.
    """

    def pieces(parts: str) -> str:
        p, i = fresh("p"), fresh("i")
        code = f"cast(conv(substr({p}, 1, 2), 16, 10) as int)"
        piece = (
            f"CASE WHEN {i} = 0 THEN {p} "
            f"WHEN length({p}) >= 2 AND substr({p}, 1, 2) RLIKE '^[0-9a-fA-F]{{2}}$' THEN "
            f"concat(CASE WHEN {code} BETWEEN 31 AND 127 THEN char({code}) ELSE '' END, substr({p}, 3)) "
            f"WHEN {i} = size({parts}) - 1 AND length({p}) < 2 THEN '' "
            f"ELSE {p} END"
        )
        return f"array_join(transform({parts}, ({p}, {i}) -> {piece}), '')"

    def rest(t: str) -> str:
        parts = f"split({t}, {raw(ESCAPE_REGEX)}, -1)"
        return f"CASE WHEN contains({t}, {raw(ESCAPE_MARK)}) THEN {let_sql(parts, pieces)} ELSE {t} END"

    def body(t: str) -> str:
        quote = ESCAPE_MARK + "22"
        quoted = f"CASE WHEN endswith({t}, {raw(ESCAPE_MARK + quote)}) THEN {t} ELSE replace({t}, {raw(quote)}, '\"') END"
        return f"CASE WHEN contains({t}, {raw(ESCAPE_MARK)}) THEN {let_sql(quoted, rest)} ELSE {t} END"

    return let_sql(x, body)


def unescape_hex_sql(x: str, passes: int = 2) -> str:
    out = x
    for _ in range(passes):
        out = _unescape_pass_sql(out)
    return out


def unescape_hex(x: str, passes: int = 2) -> Column:
    r"""Restore the web server's ``\xHH`` escapes, scanning ``passes`` times.

    Two passes turn a doubly escaped ``\x5Cx22`` into ``"``.
    """
    return F.expr(unescape_hex_sql(x, passes))
