"""One parser per landing, built on the generic record readers.

Every parser returns a ``Parsed`` pair. ``rows`` holds one typed row per
well-formed line (or per pair for the pair landings); ``rejects`` holds one row
per malformed line with its ``line_id``, the raw ``line`` (null where the
content is private) and a short ``reason``. A line is in exactly one of the
two. Both frames are lazy, so column choices downstream still reach the
Parquet reader, and each line is split and typed once.

Landings that can deliver a line twice (listening and calls) promise that
rows sharing a ``line_id`` are identical copies, so they are reduced with a
hash aggregation over the raw lines before parsing. It aggregates map-side,
and parsing then runs after the shuffle, spread over all of its partitions.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.functions.numbers import decimal, decimal_or_nan, int32
from linetally.functions.text import strip_bom, strip_line_end
from linetally.functions.times import parse_utc_datetime
from linetally.sources.records import (
    MalformedInputError,
    Parsed,
    bind,
    comma_records,
    delimited_records,
    pair_records,
    whitespace_records,
)

__all__ = [
    "MalformedInputError", "PATIENT_FIELDS", "Parsed", "bind", "call_records",
    "listen_events", "patent_pairs", "patient_rows", "salary_pairs", "station_readings",
    "text_lines", "year_temperatures",
]

PATIENT_FIELDS = ("patient_id", "name", "dob", "phone", "email", "ssn", "gender",
                  "disease", "weight")


def _once_per_line(landing: DataFrame) -> DataFrame:
    """One row per delivered line: copies sharing a ``line_id`` are identical.

    The arrival time rides along as an aggregate rather than a key, so a job
    that never reads it does not scan or shuffle it.
    """
    return landing.groupBy("line_id", "line").agg(F.max("arrived_at").alias("arrived_at"))


def text_lines(landing: DataFrame) -> DataFrame:
    """Corpus lines with one leading byte-order mark and one trailing CR removed."""
    return landing.select(
        "line_id", "file_name", "line_no",
        strip_line_end(strip_bom("line")).alias("text"))


def station_readings(landing: DataFrame, keep_line: bool = False) -> Parsed:
    """Weather observations by field position.

    Fields split on runs of whitespace; 0 station, 1 date (``yyyyMMdd``),
    6 maximum and 7 minimum temperature. Malformed: fewer than eight fields, a
    date shorter than eight characters, or a temperature that is not a decimal
    number (sign, exponent and NaN allowed). ``keep_line`` adds the raw line
    to the rows.
    """
    return whitespace_records(
        landing.select("line_id", "line"),
        {"station": (0, None), "obs_date": (1, None),
         "t_max": (6, decimal_or_nan), "t_min": (7, decimal_or_nan)},
        min_fields=8,
        checks=[lambda p: (F.length(p["obs_date"]) < 8, "date shorter than eight characters")],
        keep_line=keep_line)


def patent_pairs(landing: DataFrame) -> Parsed:
    """Patent and sub-patent pairs, many per line; an odd token count is malformed."""
    return pair_records(landing, "patent", "sub_patent")


def year_temperatures(landing: DataFrame) -> Parsed:
    """Year and integer temperature pairs; a non-integer reading spoils the line."""
    return pair_records(landing, "year", "temp", int32)


def salary_pairs(landing: DataFrame) -> Parsed:
    """Name and salary pairs; an unreadable amount spoils the line."""
    return pair_records(landing, "name", "salary", decimal)


def patient_rows(landing: DataFrame) -> Parsed:
    """Nine positional comma fields, no quoting; other widths are malformed.

    Rejects never carry the line, whose content is private.
    """
    return comma_records(landing, PATIENT_FIELDS, keep_line=False)


def listen_events(landing: DataFrame) -> Parsed:
    """Typed listening events, one per ``line_id``.

    Fields split on every ``|`` with trailing empty fields dropped: 0 user id,
    1 track id, 2 shared, 3 radio, 4 skipped; further fields are ignored. The
    user id and flags must be 32-bit decimal integers.
    """
    parsed = delimited_records(
        _once_per_line(landing), "|",
        {"user_id": (0, int32), "track_id": (1, None), "shared": (2, int32),
         "radio": (3, int32), "skipped": (4, int32)},
        keep=("line_id", "arrived_at"))
    rows = parsed.rows.select("line_id", "user_id", "track_id", "shared", "radio", "skipped",
                              "arrived_at")
    return replace(parsed, rows=rows)


def call_records(landing: DataFrame, std_only: bool = False) -> Parsed:
    """Typed call detail records, one per ``line_id``.

    Fields split on every ``|`` with trailing empty fields dropped: caller,
    callee, start, end, flag. A long-distance (STD) call, flag exactly ``1``,
    needs real UTC times written ``yyyy-MM-dd HH:mm:ss``; other calls keep
    null times when they do not parse.

    ``std_only`` keeps only lines whose flag field is exactly ``1``, tested on
    the raw line before de-duplication, so jobs about STD calls never shuffle
    the other lines. Rows and rejects then cover STD lines only.
    """
    if std_only:
        # Field 4 alone decides; a split stopped after six parts reads it, and
        # dropping trailing empty fields never changes a field that equals "1".
        landing = landing.where(F.get(F.split("line", r"\|", 6), 4) == F.lit("1"))

    def is_std(p):
        return F.coalesce(p["flag"] == F.lit("1"), F.lit(False))

    parsed = delimited_records(
        _once_per_line(landing), "|",
        {"caller": (0, None), "callee": (1, None), "start_ts": (2, parse_utc_datetime),
         "end_ts": (3, parse_utc_datetime), "flag": (4, None)},
        optional=("start_ts", "end_ts"),
        checks=[lambda p: (is_std(p) & p["start_ts"].isNull(), "STD call start is not a valid time"),
                lambda p: (is_std(p) & p["end_ts"].isNull(), "STD call end is not a valid time")],
        keep=("line_id", "arrived_at"))
    rows = parsed.rows.select(
        "line_id", "caller", "callee", "start_ts", "end_ts", "flag",
        F.coalesce(F.col("flag") == F.lit("1"), F.lit(False)).alias("std"), "arrived_at")
    return replace(parsed, rows=rows)
