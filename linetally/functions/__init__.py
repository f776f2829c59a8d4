"""Column expressions shared by the sources, operators and plans."""

from linetally.functions.crypto import (
    attach_key,
    decrypt_text,
    encrypt_text,
    key_bytes,
    protect_key,
)
from linetally.functions.numbers import decimal, decimal_or_nan, int32, is_missing_reading
from linetally.functions.text import (
    comma_fields,
    corpus_tokens,
    delimited_fields,
    nonempty_comma_fields,
    pairs,
    strip_bom,
    strip_line_end,
    tokens,
    whitespace_fields,
)
from linetally.functions.times import (
    elapsed_seconds,
    parse_utc_datetime,
    truncated_quotient,
    utc_date,
    utc_hour,
    utc_hour_start,
    whole_minutes,
)

__all__ = [
    "attach_key", "comma_fields", "corpus_tokens", "decimal", "decimal_or_nan", "decrypt_text",
    "delimited_fields", "elapsed_seconds", "encrypt_text", "int32", "is_missing_reading",
    "key_bytes", "nonempty_comma_fields", "pairs", "parse_utc_datetime", "protect_key",
    "strip_bom", "strip_line_end", "tokens", "truncated_quotient", "utc_date", "utc_hour",
    "utc_hour_start", "whitespace_fields", "whole_minutes",
]
