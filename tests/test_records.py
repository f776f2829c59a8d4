"""Generic record readers and row operators on small hand-built lines."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from linetally.functions import decimal, int32
from linetally.operators.rows import (
    encrypt_columns,
    filter_flag,
    label_rows,
    tokenize,
    with_elapsed_minutes,
)
from linetally.sources.records import (
    MalformedInputError,
    comma_records,
    delimited_records,
    pair_records,
    whitespace_records,
)

# A made-up AES key for the tests; it protects nothing.
KEY = b"0123456789abcdef"


def lines(spark, values):
    return spark.createDataFrame([(i + 1, v) for i, v in enumerate(values)],
                                 "line_id bigint, line string")


def test_pair_records_read_many_pairs_per_line(spark):
    parsed = pair_records(lines(spark, ["a 1 b 2", "c", "", "d x"]), "k", "v", int32)
    assert sorted(tuple(r) for r in parsed.rows.collect()) == [(1, 0, "a", 1), (1, 1, "b", 2)]
    reasons = {r["line_id"]: r["reason"] for r in parsed.rejects.collect()}
    assert set(reasons) == {2, 4} and "odd" in reasons[2]


def test_whitespace_records_with_checks(spark):
    parsed = whitespace_records(
        lines(spark, ["x 12 3.5", "y 7", " z 1 2", "w 5 abc"]),
        {"name": (0, None), "n": (1, int32), "v": (2, decimal)},
        checks=[lambda p: (p["n"] > 10, "n above ten")])
    assert sorted(r["line_id"] for r in parsed.rejects.collect()) == [1, 2, 3, 4]
    parsed = whitespace_records(lines(spark, ["x 2 3.5"]),
                                {"name": (0, None), "n": (1, int32), "v": (2, decimal)})
    assert [tuple(r) for r in parsed.rows.collect()] == [(1, "x", 2, 3.5)]


def test_delimited_records_ignore_extra_fields(spark):
    parsed = delimited_records(lines(spark, ["a|1|x|y", "b|", "c|2"]), "|",
                               {"k": (0, None), "n": (1, int32)})
    assert sorted(tuple(r) for r in parsed.rows.collect()) == [(1, "a", 1), (3, "c", 2)]


def test_comma_records_layouts(spark):
    src = lines(spark, ["1,,b", "1,a,b,c", ""])
    named = comma_records(src, ["x", "y", "z"], keep_line=False)
    assert [tuple(r) for r in named.rows.collect()] == [(1, "1", "", "b")]
    assert all(r["line"] is None for r in named.rejects.collect())
    raw = {r["line_id"]: r["fields"] for r in comma_records(src).collect()}
    assert raw == {1: ["1", "", "b"], 2: ["1", "a", "b", "c"], 3: [""]}
    dropped = {r["line_id"]: r["fields"] for r in comma_records(src, drop_empty=True).collect()}
    assert dropped == {1: ["1", "b"], 2: ["1", "a", "b", "c"], 3: []}


def test_on_error_policy(spark):
    parsed = pair_records(lines(spark, ["a 1", "b"]), "k", "v")
    assert parsed.valid("drop").count() == 1
    with pytest.raises(MalformedInputError):
        parsed.valid("fail")
    with pytest.raises(ValueError):
        parsed.valid("ignore")


def test_row_operators(spark):
    df = spark.createDataFrame(
        [("a b", "1", "2020-01-01 10:00:00", "2020-01-01 10:01:30"),
         ("", "01", "2020-01-01 10:00:00", "2020-01-01 09:58:30")],
        "t string, flag string, s string, e string")
    toks = tokenize(df, "t", keep=["flag"], position="pos").collect()
    assert [(r["flag"], r["pos"], r["token"]) for r in toks] == [("1", 0, "a"), ("1", 1, "b")]
    assert filter_flag(df, "flag").count() == 1
    timed = with_elapsed_minutes(df.select(F.to_timestamp("s").alias("s"),
                                           F.to_timestamp("e").alias("e")), "s", "e")
    assert sorted((r["seconds"], r["minutes"]) for r in timed.collect()) == [(-90, -1), (90, 1)]
    labelled = label_rows(df, [(F.col("flag") == "1", "one"), (F.length("t") > 0, "text")],
                          ["flag"])
    assert sorted(tuple(r) for r in labelled.collect()) == [("1", "one"), ("1", "text")]
    enc = encrypt_columns(spark.createDataFrame([("HOUSEHOLD", "keep")], "a string, b string"),
                          ["a"], KEY).first()
    assert tuple(enc) == ("DntrOhddGRRjSkGc0T/duA==", "keep")


def test_read_lines_handles_line_ends_and_skips_hidden_files(spark, tmp_path):
    from linetally.sources.landing import read_lines

    folder = tmp_path / "landing"
    folder.mkdir()
    (folder / "a.txt").write_bytes(b"one\r\ntwo\rthree\nfour")
    (folder / "_SUCCESS").write_bytes(b"not data\n")
    (folder / ".hidden.txt").write_bytes(b"not data either\n")
    got = read_lines(spark, str(folder)).collect()
    assert sorted(r["line"] for r in got) == ["four", "one", "three", "two"]
    assert len({r["line_id"] for r in got}) == 4
    assert all(r["file_name"].endswith("a.txt") for r in got)


def test_redeliveries_compare_every_column(spark):
    from linetally.operators.dedupe import redeliveries

    df = spark.createDataFrame(
        [(1, "a", None), (1, "a", None), (2, "b", 5), (2, "b", 6), (3, "c", 1), (4, None, 1),
         (4, None, 1), (4, None, 1)], "line_id long, line string, x long")
    got = {r["line_id"]: (r["copies"], r["identical"]) for r in redeliveries(df).collect()}
    assert got == {1: (2, True), 2: (2, False), 4: (3, True)}


def test_line_numbers_follow_file_order(spark, tmp_path):
    from linetally.sources.landing import read_lines, with_line_numbers

    folder = tmp_path / "texts"
    folder.mkdir()
    (folder / "a.txt").write_text("\n".join(f"a{i}" for i in range(50)))
    (folder / "b.txt").write_text("b0\nb1\n")
    got = {(r["file_name"].rsplit("/", 1)[-1], r["line"]): r["line_no"]
           for r in with_line_numbers(read_lines(spark, str(folder))).collect()}
    assert got[("a.txt", "a0")] == 1 and got[("a.txt", "a49")] == 50
    assert got[("b.txt", "b1")] == 2 and len(got) == 52
