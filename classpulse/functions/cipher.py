"""Zero-padded AES-128-CBC payloads in Base64, with Spark's built-in AES functions.

Beacon clients encrypt the ``data`` payload with AES-128-CBC, no cipher padding,
and plaintext zero-padded to a multiple of 16 bytes.  Spark's ``aes_encrypt`` /
``aes_decrypt`` only offer PKCS padding for CBC, so both directions add or
strip one synthetic PKCS block around the real cipher text:

* encrypt: zero-pad, encrypt with PKCS (which appends one full padding block),
  then drop the 16-byte IV prefix and that final block;
* decrypt: encrypt an empty value with the last cipher block as IV, which
  yields the cipher block that decrypts to a full PKCS padding block; append it,
  decrypt with PKCS, and the padding block is removed again.

Everything stays a JVM expression, so decoding never leaves Spark for Python.
Key and IV appear in the plan as binary literals; configure
``spark.sql.redaction.string.regex`` for plan output.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from classpulse.functions.text import let_sql, raw, trim_control_sql

_NOT_BASE64 = "[^A-Za-z0-9+/=]"
_LINE_BREAKS = "[\\r\\n]"
_WELL_PADDED = "^[A-Za-z0-9+/]*={0,2}$"


def _bytes(value: str | bytes) -> str:
    data = value.encode("utf-8") if isinstance(value, str) else value
    return f"X'{data.hex()}'"


def zero_pad_sql(data: str) -> str:
    """Append zero bytes up to a multiple of 16, at least 16 bytes."""
    return let_sql(data, lambda v: f"rpad({v}, greatest(16, cast(ceil(octet_length({v}) / 16.0) as int) * 16), X'00')")


def encrypt_zero_padded_sql(plaintext: str, key: str, iv: str) -> str:
    encoded = f"encode({plaintext}, 'UTF-8')"
    full = f"aes_encrypt({zero_pad_sql(encoded)}, {_bytes(key)}, 'CBC', 'PKCS', {_bytes(iv)})"
    return let_sql(full, lambda f: f"substr({f}, 17, octet_length({f}) - 32)")


def encrypt_zero_padded(plaintext: str, key: str, iv: str) -> Column:
    """UTF-8 text -> AES-128-CBC cipher bytes of its zero-padded form."""
    return F.expr(encrypt_zero_padded_sql(plaintext, key, iv))


def base64_lines_sql(data: str, width: int = 76) -> str:
    flat = f"regexp_replace(base64({data}), {raw(_LINE_BREAKS)}, '')"
    return f"regexp_replace({flat}, '(.{{1,{width}}})', concat('$1', char(10)))"


def base64_lines(data: str, width: int = 76) -> Column:
    """Standard Base64 broken into lines of ``width`` characters, each ending in '\\n'."""
    return F.expr(base64_lines_sql(data, width))


def lenient_base64_decode_sql(text: str) -> str:
    """Decode Base64 text, skipping characters outside the alphabet.

    Missing padding is accepted; wrong padding ('=' in the middle, three '=',
    or a padded length that is not a multiple of four) gives NULL.
    """

    def with_core(c: str) -> str:
        def with_bare(b: str) -> str:
            valid = (
                f"{c} RLIKE {raw(_WELL_PADDED)} AND length({b}) % 4 != 1 AND length({b}) > 0 "
                f"AND (length({c}) = length({b}) OR length({c}) % 4 = 0)"
            )
            repadded = f"rpad({b}, cast(floor((length({b}) + 3) / 4) as int) * 4, '=')"
            return f"CASE WHEN {valid} THEN try_to_binary({repadded}, 'base64') END"

        return let_sql(f"regexp_replace({c}, '=+$', '')", with_bare)

    return let_sql(f"regexp_replace({text}, {raw(_NOT_BASE64)}, '')", with_core)


def decrypt_zero_padded_sql(cipher: str, key: str, iv: str) -> str:
    """AES-128-CBC bytes without cipher padding -> trimmed UTF-8 text, NULL if unusable.

    The length must be positive and a multiple of 16.  Invalid UTF-8 becomes
    U+FFFD and characters up to U+0020 (the zero padding included) are trimmed
    from both ends.  A wrong key yields garbage text, not NULL.
    """
    k, i = _bytes(key), _bytes(iv)

    def body(c: str) -> str:
        pad_block = f"substr(aes_encrypt(X'', {k}, 'CBC', 'PKCS', substr({c}, octet_length({c}) - 15, 16)), 17, 16)"
        plain = f"try_aes_decrypt(concat({i}, {c}, {pad_block}), {k}, 'CBC', 'PKCS')"
        text = trim_control_sql(f"make_valid_utf8(cast({plain} as string))")
        return f"CASE WHEN {c} IS NOT NULL AND octet_length({c}) > 0 AND octet_length({c}) % 16 = 0 THEN {text} END"

    return let_sql(cipher, body)


def decrypt_base64_payload_sql(text: str, key: str, iv: str) -> str:
    return decrypt_zero_padded_sql(lenient_base64_decode_sql(text), key, iv)


def decrypt_base64_payload(text: str, key: str, iv: str) -> Column:
    """Base64 text of a zero-padded AES-128-CBC payload -> plaintext, NULL on failure."""
    return F.expr(decrypt_base64_payload_sql(text, key, iv))
