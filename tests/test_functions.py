"""Column functions on hand-built values, including awkward ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from linetally.functions import (
    attach_key,
    corpus_tokens,
    decimal,
    decimal_or_nan,
    decrypt_text,
    delimited_fields,
    encrypt_text,
    int32,
    parse_utc_datetime,
    truncated_quotient,
    utc_date,
    utc_hour,
    utc_hour_start,
    whitespace_fields,
)

# A made-up AES key for the tests; it protects nothing.
KEY = b"0123456789abcdef"


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def keyed(spark, expr, value, key=KEY):
    df = attach_key(spark.createDataFrame([(value,)], "v string"), key)
    return df.select(expr.alias("r")).first()["r"]


def test_tokens_keep_case_punctuation_and_odd_spaces(spark):
    assert one(spark, corpus_tokens("v"), "Go go go,\tgo") == ["Go", "go", "go,", "go"]
    assert one(spark, corpus_tokens("v"), "  \"go\"") == ['"go"']
    assert one(spark, corpus_tokens("v"), "") == []
    assert one(spark, corpus_tokens("v"), None) == []
    # Vertical tab and no-break space belong to tokens; form feed separates.
    assert one(spark, corpus_tokens("v"), "a\x0bb c d\fe") == ["a\x0bb", "c d", "e"]


def test_tokens_drop_one_leading_byte_order_mark(spark):
    assert one(spark, corpus_tokens("v"), "\ufeffHello world\r") == ["Hello", "world"]
    assert one(spark, corpus_tokens("v"), "\ufeff\ufeffx") == ["\ufeffx"]
    assert one(spark, corpus_tokens("v"), "a \ufeffb") == ["a", "\ufeffb"]


def test_whitespace_fields_shift_on_leading_space_only(spark):
    assert one(spark, whitespace_fields("v"), " a b  ") == ["", "a", "b"]
    assert one(spark, whitespace_fields("v"), "a\x0bb\tc") == ["a", "b", "c"]


def test_pipe_fields_drop_trailing_empties(spark):
    assert one(spark, delimited_fields("v", "|"), "1|t|0||") == ["1", "t", "0"]
    assert one(spark, delimited_fields("v", "|"), "1||0|1|0|x") == ["1", "", "0", "1", "0", "x"]
    assert one(spark, delimited_fields("v", "|"), "") == [""]


@pytest.mark.parametrize("text,value", [
    ("007", 7), ("+5", 5), ("-12", -12), ("2147483647", 2147483647),
    ("2147483648", None), ("12.5", None), ("3O", None), ("12C", None), ("", None),
    (" 1", None), ("1\r", None), ("true", None),
])
def test_int32_grammar(spark, text, value):
    assert one(spark, int32("v"), text) == value


@pytest.mark.parametrize("text,value", [
    ("79210", 79210.0), ("79210.25", 79210.25), ("7.9210E4", 79210.0), ("-1e2", -100.0),
    ("n/a", None), ("12,000.00", None), ("NaN", None), ("Infinity", None), ("1.", None),
])
def test_decimal_grammar(spark, text, value):
    assert one(spark, decimal("v"), text) == value


def test_decimal_or_nan_accepts_nan_and_rejects_m(spark):
    assert str(one(spark, decimal_or_nan("v"), "NaN")) == "nan"
    assert one(spark, decimal_or_nan("v"), "M") is None
    assert one(spark, decimal_or_nan("v"), "+-3.7") is None
    assert one(spark, decimal_or_nan("v"), "+22.3") == 22.3


@pytest.mark.parametrize("text,ok", [
    ("2026-03-01 09:08:10", True), ("2026-02-30 12:00:00", False), ("2026-3-1 9:08:10", False),
    ("null", False), ("2026-03-01T09:08:10", False), ("", False), ("2026-03-01 09:08:60", False),
    ("2024-02-29 23:59:59", True), ("2026-03-01 24:00:00", False),
])
def test_strict_utc_datetime(spark, text, ok):
    assert (one(spark, parse_utc_datetime("v"), text) is not None) is ok


def test_datetime_is_utc_whatever_the_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2026-03-08 06:30:00",)], "v string")
        row = df.select(F.unix_seconds(parse_utc_datetime("v")).alias("s"),
                        utc_date(parse_utc_datetime("v")).alias("d"),
                        utc_hour(parse_utc_datetime("v")).alias("h"),
                        F.unix_seconds(utc_hour_start(parse_utc_datetime("v"))).alias("w")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    expected = int(dt.datetime(2026, 3, 8, 6, 30, tzinfo=dt.timezone.utc).timestamp())
    assert row["s"] == expected
    assert row["d"] == dt.date(2026, 3, 8)
    assert row["h"] == 6
    assert row["w"] == expected - 30 * 60


@pytest.mark.parametrize("seconds,minutes", [(3630, 60), (3599, 59), (-90, -1), (-60, -1),
                                             (0, 0), (59, 0), (2_160_000, 36_000)])
def test_truncated_minutes(spark, seconds, minutes):
    assert one(spark, truncated_quotient("v", 60), seconds, "v long") == minutes


@pytest.mark.parametrize("plain,cipher", [
    ("AUTOMOBILE", "+Sy/qMlR2b81WC9bgcDBvQ=="),
    ("BUILDING", "TUsudu/cFi+/66uFAGk8gA=="),
    ("FURNITURE", "Wd3h6NmH9D7sRqxjR5UvvA=="),
    ("HOUSEHOLD", "DntrOhddGRRjSkGc0T/duA=="),
    ("MACHINERY", "N9m6GvUieaqcmjXZQx5Jlg=="),
    ("x" * 48, "qZyPFsZ2BRf4ukWRInb3AqmcjxbGdgUX+LpFkSJ29wKpnI8WxnYFF/i6RZEidvcCN3Ii4GGpJMWRzZwn6hY+1A=="),
])
def test_encryption_known_answers(spark, plain, cipher):
    assert keyed(spark, encrypt_text("v"), plain) == cipher


@pytest.mark.parametrize("plain", ["", "é", "a" * 1000, "Ünïcödé, with comma", "🙂"])
def test_encryption_round_trip_and_length(spark, plain):
    cipher = keyed(spark, encrypt_text("v"), plain)
    n = len(plain.encode("utf-8"))
    assert len(cipher) == 4 * ((16 * (n // 16 + 1) + 2) // 3)
    assert "\n" not in cipher and "\r" not in cipher
    assert keyed(spark, decrypt_text("v"), cipher) == plain


def test_null_stays_null_and_bad_key_is_refused(spark):
    assert keyed(spark, encrypt_text("v"), None) is None
    with pytest.raises(ValueError):
        attach_key(spark.createDataFrame([("x",)], "v string"), b"short")


def test_key_stays_out_of_plans(spark, capsys):
    df = attach_key(spark.createDataFrame([("x",)], "v string"), KEY).select(
        encrypt_text("v").alias("c"))
    df.explain(True)
    printed = capsys.readouterr().out
    assert "aes_encrypt" in printed
    assert KEY.hex().upper() not in printed.upper()
    assert KEY.decode() not in printed
