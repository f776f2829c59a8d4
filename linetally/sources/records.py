"""Generic record readers: turn raw lines into typed fields by position.

Each reader takes a frame with ``line_id`` and ``line`` and returns a
``Parsed`` pair of typed rows and quarantined lines. Fields are described by
position and an optional parser (a function from a text column to a typed
column that gives null when the text does not parse); a field whose parser
gives null, a missing required field, or a failed extra check makes the line
malformed. The split and the typed fields are each computed once per row (see
``bind``), and ``Parsed.valid`` applies the ``on_error`` policy.

- ``pair_records``: whitespace tokens read two at a time, many pairs per line.
- ``whitespace_records``: fields split on runs of whitespace.
- ``delimited_records``: fields split on a one-character separator, trailing
  empty fields dropped, extra fields ignored.
- ``comma_records``: every comma splits, optionally dropping empty fields.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linetally.functions.text import (
    comma_fields,
    delimited_fields,
    nonempty_comma_fields,
    pairs,
    tokens,
    whitespace_fields,
)

Parser = Callable[[Column], Column]
Field = tuple[int, Parser | None]
Check = Callable[[Mapping[str, Column]], tuple[Column, str]]


class MalformedInputError(RuntimeError):
    """Raised under ``on_error="fail"`` when input holds malformed lines."""


@dataclass(frozen=True)
class Parsed:
    """Typed rows and quarantined lines (``line_id``, ``line``, ``reason``).

    Both are taken from ``lines``, one row per line. A job that writes both can
    persist it, so that each line is parsed once.
    """

    rows: DataFrame
    rejects: DataFrame
    lines: DataFrame

    def require_clean(self, table_name: str = "input") -> None:
        """Fail if any line is malformed."""
        first = self.rejects.select("line_id", "reason").limit(1).collect()
        if first:
            raise MalformedInputError(
                f"{table_name}: malformed line {first[0]['line_id']}: {first[0]['reason']}")

    def valid(self, on_error: str = "drop", table_name: str = "input") -> DataFrame:
        """The typed rows under a policy: ``"drop"`` sets bad lines aside,
        ``"fail"`` raises if there is any."""
        if on_error not in ("drop", "fail"):
            raise ValueError("on_error must be 'drop' or 'fail'")
        if on_error == "fail":
            self.require_clean(table_name)
        return self.rows


def bind(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add ``expr`` as column ``name``, evaluated once per row.

    The value passes through a one-element ``explode``; later filters and
    projections read the generated column rather than repeating ``expr``
    (Catalyst would otherwise copy it into every filter it pushes down).
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))


def first_reason(*checks: tuple[Column, str]) -> Column:
    """The message of the first failing check, or null if all pass."""
    expr = None
    for failed, message in checks:
        expr = F.when(failed, F.lit(message)) if expr is None else expr.when(failed, F.lit(message))
    return expr.cast("string") if expr is not None else F.lit(None).cast("string")


def split_parsed(parsed: DataFrame, row_cols: Sequence[Column | str],
                 keep_line: bool = True) -> Parsed:
    """Split a frame carrying a ``_r`` reason column into rows and rejects."""
    rows = parsed.filter(F.col("_r").isNull()).select(*row_cols)
    line = F.col("line") if keep_line else F.lit(None).cast("string")
    rejects = parsed.filter(F.col("_r").isNotNull()).select(
        "line_id", line.alias("line"), F.col("_r").alias("reason"))
    return Parsed(rows, rejects, parsed)


def _positional(lines: DataFrame, split: Column, fields: Mapping[str, Field],
                min_fields: int | None, checks: Sequence[Check], keep: Sequence[str],
                keep_line: bool, optional: Sequence[str]) -> Parsed:
    df = bind(lines, "_f", split)
    f = F.col("_f")
    typed = {name: (parser(F.get(f, pos)) if parser else F.get(f, pos))
             for name, (pos, parser) in fields.items()}
    df = bind(df, "_p", F.struct(*[c.alias(n) for n, c in typed.items()],
                                 F.size(f).alias("_n")))
    p = {n: F.col(f"_p.{n}") for n in fields}
    need = min_fields if min_fields is not None else max(pos for pos, _ in fields.values()) + 1
    reasons = [(F.col("line").isNull(), "null line"),
               (F.col("_p._n") < need, f"fewer than {need} fields")]
    reasons += [check(p) for check in checks]
    reasons += [(p[name].isNull(), f"{name} does not parse")
                for name, (_, parser) in fields.items()
                if parser is not None and name not in optional]
    df = bind(df, "_r", first_reason(*reasons))
    cols = [*keep, *[p[n].alias(n) for n in fields]]
    return split_parsed(df, cols + (["line"] if keep_line and "line" not in keep else []),
                        keep_line=True)


def whitespace_records(lines: DataFrame, fields: Mapping[str, Field],
                       min_fields: int | None = None, checks: Sequence[Check] = (),
                       keep: Sequence[str] = ("line_id",), keep_line: bool = False,
                       optional: Sequence[str] = ()) -> Parsed:
    """Fields by position after splitting on runs of whitespace.

    Leading whitespace makes an empty first field and shifts the rest;
    trailing whitespace adds nothing. ``min_fields`` defaults to one past the
    last position used.
    """
    return _positional(lines, whitespace_fields("line"), fields, min_fields, checks, keep,
                       keep_line, optional)


def delimited_records(lines: DataFrame, sep: str, fields: Mapping[str, Field],
                      min_fields: int | None = None, checks: Sequence[Check] = (),
                      keep: Sequence[str] = ("line_id",), keep_line: bool = False,
                      optional: Sequence[str] = ()) -> Parsed:
    """Fields by position after splitting on every ``sep`` (no quoting).

    Trailing empty fields are dropped before counting; further fields beyond
    those named are ignored. Fields named in ``optional`` may fail to parse
    (they are null then) without making the line malformed.
    """
    return _positional(lines, delimited_fields("line", sep), fields, min_fields, checks, keep,
                       keep_line, optional)


def comma_records(lines: DataFrame, names: Sequence[str] | None = None,
                  drop_empty: bool = False, keep_line: bool = True) -> Parsed | DataFrame:
    """Split on every comma, no quoting.

    With ``names``, a line must have exactly that many fields (empty ones
    included) and gives one text column per name; other widths are
    malformed, and ``keep_line=False`` keeps their content out of the
    quarantine. Without ``names`` every line gives one array column
    ``fields``; ``drop_empty`` discards empty fields so later ones shift left.
    """
    split = nonempty_comma_fields("line") if drop_empty else comma_fields("line")
    if names is None:
        return lines.select("line_id", split.alias("fields"))
    df = bind(lines.select("line_id", "line"), "_f", split)
    f = F.col("_f")
    df = bind(df, "_r", first_reason(
        (F.col("line").isNull(), "null line"),
        (F.size(f) != len(names), f"not {len(names)} comma-separated fields")))
    return split_parsed(df, ["line_id", *[F.get(f, i).alias(n) for i, n in enumerate(names)]],
                        keep_line=keep_line)


def pair_records(lines: DataFrame, first: str, second: str,
                 second_parser: Parser | None = None) -> Parsed:
    """Whitespace tokens read two at a time: one row per pair, with its position.

    A line with an odd number of tokens, or with a second token that does not
    parse, is malformed and gives no pairs; a blank line gives none and is
    not malformed.
    """
    df = bind(lines.select("line_id", "line"), "_t", tokens("line"))
    toks = F.col("_t")
    read = pairs(toks)
    if second_parser is not None:
        read = F.transform(read, lambda p: F.struct(
            p["first"].alias("first"), second_parser(p["second"]).alias("second")))
    df = bind(df, "_p", F.struct(read.alias("pairs")))
    reasons = [(F.size(toks) % 2 == 1, "odd number of tokens")]
    if second_parser is not None:
        reasons.append((F.exists(F.col("_p.pairs"), lambda p: p["second"].isNull()),
                        f"{second} does not parse"))
    df = bind(df, "_r", first_reason(*reasons))
    split = split_parsed(df, ["line_id", F.col("_p.pairs").alias("_pairs")])
    rows = (split.rows.select("line_id", F.posexplode("_pairs").alias("pos", "_q"))
            .select("line_id", F.col("pos").cast("int").alias("pos"),
                    F.col("_q.first").alias(first), F.col("_q.second").alias(second)))
    return replace(split, rows=rows)
