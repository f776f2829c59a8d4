"""Property tests: Spark column functions against plain Python models.

Hypothesis draws many texts; each property evaluates all of them in one Spark
job and compares with a small Python model of the rule.
"""

from __future__ import annotations

import re

from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st

from linetally.functions import (
    corpus_tokens,
    decimal,
    delimited_fields,
    int32,
    whitespace_fields,
)

ALPHABET = st.sampled_from(list("ab1 \t\n\r\f\x0b |+-.eE,") + ["\ufeff", "é", "🙂"])
TEXTS = st.lists(st.text(alphabet=ALPHABET, max_size=12), min_size=1, max_size=40)
SETTINGS = settings(max_examples=25, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def evaluate(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r["r"] for r in df.select("i", expr.alias("r")).orderBy("i").collect()]


def model_tokens(text):
    if text.startswith("\ufeff"):
        text = text[1:]
    return re.findall(r"[^ \t\n\r\f]+", text)


def model_java_split(text, pattern):
    parts = re.split(pattern, text)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@SETTINGS
@given(TEXTS)
def test_tokens_match_model(spark, values):
    assert evaluate(spark, values, corpus_tokens("v")) == [model_tokens(v) for v in values]


@SETTINGS
@given(TEXTS)
def test_whitespace_fields_match_split_without_trailing_empties(spark, values):
    got = evaluate(spark, values, whitespace_fields("v"))
    for text, fields in zip(values, got):
        want = model_java_split(text, r"[ \t\n\x0b\f\r]+")
        # An all-blank text gives one empty field here and none in the model;
        # both count as too few fields for every reader.
        assert fields == (want or [""])


@SETTINGS
@given(TEXTS)
def test_pipe_fields_match_split_without_trailing_empties(spark, values):
    got = evaluate(spark, values, delimited_fields("v", "|"))
    for text, fields in zip(values, got):
        assert fields == (model_java_split(text, r"\|") or [""])


@SETTINGS
@given(st.lists(st.one_of(st.integers(min_value=-2**33, max_value=2**33).map(str),
                          st.text(alphabet=st.sampled_from(list("0123456789+-. eE")),
                                  max_size=8)), min_size=1, max_size=40))
def test_number_grammars_match_model(spark, values):
    ints = evaluate(spark, values, int32("v"))
    decs = evaluate(spark, values, decimal("v"))
    for text, i, d in zip(values, ints, decs):
        want_i = None
        if re.fullmatch(r"[+-]?[0-9]+", text) and -2**31 <= int(text) < 2**31:
            want_i = int(text)
        assert i == want_i
        want_d = float(text) if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?",
                                             text) else None
        assert d == want_d


PAIR_LINES = st.lists(st.text(alphabet=st.sampled_from(list("ab12 \t\f\x0b.")), max_size=14),
                      min_size=1, max_size=40)


@SETTINGS
@given(PAIR_LINES)
def test_pair_records_match_model(spark, values):
    from linetally.sources.records import pair_records

    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "line_id long, line string")
    parsed = pair_records(df, "k", "v")
    got_rows = sorted(tuple(r) for r in parsed.rows.collect())
    got_bad = sorted(r["line_id"] for r in parsed.rejects.collect())
    want_rows, want_bad = [], []
    for i, text in enumerate(values):
        toks = re.findall(r"[^ \t\n\r\f]+", text)
        if len(toks) % 2:
            want_bad.append(i)
        else:
            want_rows += [(i, j // 2, toks[j], toks[j + 1]) for j in range(0, len(toks), 2)]
    assert got_rows == sorted(want_rows) and got_bad == want_bad


def date_like():
    digits = st.text(alphabet=st.sampled_from(list("0123456789")), min_size=1, max_size=4)
    return st.builds(lambda y, mo, d, h, mi, s, sep: f"{y}-{mo}{sep}{d} {h}:{mi}:{s}",
                     digits, digits, digits, digits, digits, digits, st.sampled_from(["-", "/"]))


@SETTINGS
@given(st.lists(st.one_of(date_like(), st.text(max_size=20)), min_size=1, max_size=40))
@example(["0000-02-29 00:00:00", "0000-02-30 00:00:00", "2026-02-29 12:00:00",
          "2024-02-29 23:59:59", "2026-03-01 24:00:00"])
def test_strict_datetime_matches_model(spark, values):
    import datetime as dt

    from linetally.functions import parse_utc_datetime

    got = evaluate(spark, values, parse_utc_datetime("v").isNotNull())
    for text, ok in zip(values, got):
        want = False
        if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]", text):
            # Year 0000 exists in the proleptic Gregorian calendar and is a
            # leap year, like 2000, which Python can check.
            checked = "2000" + text[4:] if text.startswith("0000") else text
            try:
                dt.datetime.strptime(checked, "%Y-%m-%d %H:%M:%S")
                want = True
            except ValueError:
                want = False
        assert ok == want, text
