"""String column expressions: tokens, fields and line clean-up.

Everything here is a built-in Spark expression, so it runs inside whole-stage
generated code with no Python in the row path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that separate word tokens: space, tab, line feed, carriage return
# and form feed. Vertical tab and no-break space are token characters.
TOKEN_REGEX = r"[^ \t\n\r\f]+"

# Characters that separate weather observation fields: the token separators
# plus vertical tab.
FIELD_SPACE_CLASS = r"[ \t\n\x0B\f\r]"

BOM = "\ufeff"


def as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_bom(line: Column | str) -> Column:
    """Drop one U+FEFF at the very start of the text."""
    return F.regexp_replace(as_col(line), "^" + BOM, "")


def strip_line_end(line: Column | str) -> Column:
    """Drop one trailing carriage return."""
    return F.regexp_replace(as_col(line), "\r\\z", "")


def tokens(text: Column | str) -> Column:
    """Whitespace tokens of ``text``; null text gives an empty array."""
    return F.coalesce(F.regexp_extract_all(as_col(text), F.lit(TOKEN_REGEX), 0),
                      F.array().cast("array<string>"))


def corpus_tokens(line: Column | str) -> Column:
    """Tokens of a corpus line after dropping one leading byte-order mark."""
    return tokens(strip_bom(line))


def pairs(token_array: Column) -> Column:
    """Read an array of tokens two at a time.

    Returns an array of ``struct(first, second)``; the caller decides what an
    odd count means. Built from higher-order functions, so an empty array
    yields an empty array and no index can run out of bounds.
    """
    indexed = F.transform(
        token_array,
        lambda x, i: F.struct(i.alias("i"), x.alias("first"),
                              F.get(token_array, i + 1).alias("second")))
    return F.transform(F.filter(indexed, lambda s: s["i"] % 2 == 0),
                       lambda s: F.struct(s["first"].alias("first"),
                                          s["second"].alias("second")))


def whitespace_fields(line: Column | str) -> Column:
    """Split on runs of whitespace (vertical tab included).

    Leading whitespace yields an empty first field; trailing whitespace yields
    nothing, as with Java's ``String.split``.
    """
    trimmed = F.regexp_replace(as_col(line), FIELD_SPACE_CLASS + "+\\z", "")
    return F.split(trimmed, FIELD_SPACE_CLASS + "+", -1)


def delimited_fields(line: Column | str, sep: str) -> Column:
    """Split on every ``sep`` and drop trailing empty fields."""
    quoted = "\\" + sep if sep in r".$|()[]{}^?*+\\" else sep
    trimmed = F.regexp_replace(as_col(line), "(" + quoted + ")+\\z", "")
    return F.split(trimmed, quoted, -1)


def comma_fields(line: Column | str) -> Column:
    """Split on every comma, keeping empty fields in place (no quoting)."""
    return F.split(as_col(line), ",", -1)


def nonempty_comma_fields(line: Column | str) -> Column:
    """Split on commas and discard empty fields, so later fields shift left."""
    return F.coalesce(F.regexp_extract_all(as_col(line), F.lit("[^,]+"), 0),
                      F.array().cast("array<string>"))
