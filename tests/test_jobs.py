"""Parsers and jobs on small hand-built landings, odd lines included."""

from __future__ import annotations

import datetime as dt

import pytest

from linetally.plans import calls, listening, patents, patients, salaries, temperatures
from linetally.plans import weather, words
from linetally.sources import parsers

# A made-up AES key for the tests; it protects nothing.
KEY = b"0123456789abcdef"
T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def landing(spark, lines, with_arrival=False):
    rows = [(i + 1, line) for i, line in enumerate(lines)]
    if with_arrival:
        return spark.createDataFrame([(i, line, T0) for i, line in rows],
                                     "line_id bigint, line string, arrived_at timestamp")
    return spark.createDataFrame(rows, "line_id bigint, line string")


def corpus(spark, lines):
    return spark.createDataFrame([(i + 1, "f.txt", i + 1, line) for i, line in enumerate(lines)],
                                 "line_id bigint, file_name string, line_no int, line string")


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_word_count_keeps_case_and_punctuation(spark):
    df = words.word_count(corpus(spark, ["Go go go,\tgo", "", '  "go"', None]))
    assert rows_of(df) == [('"go"', 1), ("Go", 1), ("go", 2), ("go,", 1)]


def test_word_length_counts_utf8_bytes(spark):
    df = words.word_length_histogram(corpus(spark, ["été abc hello hello", "🙂"]))
    assert rows_of(df) == [(3, 1), (4, 1), (5, 3)]


def test_sorted_word_ranks_use_byte_order(spark):
    df = words.sorted_word_ranks(corpus(spark, ["alpha Zeta é z \"go\" Go"]))
    ranked = sorted(df.collect(), key=lambda r: r["rank"])
    assert [r["word"] for r in ranked] == ['"go"', "Go", "Zeta", "alpha", "z", "é"]
    assert [r["rank"] for r in ranked] == [1, 2, 3, 4, 5, 6]


def test_top_words_break_ties_by_bytes(spark):
    df = words.top_words(corpus(spark, ["b a c b a c d"]), k=3)
    assert [tuple(r) for r in df.orderBy("rank").collect()] == [(1, "a", 2), (2, "b", 2), (3, "c", 2)]


def test_folded_word_count_lowers_case_only(spark):
    df = words.folded_word_count(corpus(spark, ["Go GO go go, É é"]))
    assert rows_of(df) == [("go", 3), ("go,", 1), ("é", 2)]


def test_read_text_lines_strips_only_marks(spark):
    df = words.clean_lines(corpus(spark, ["\ufeffa b\r", " x\ry \r\r", None]))
    assert [r["text"] for r in df.orderBy("line_id").collect()] == ["a b", " x\ry \r", None]


STATION = [
    "s 20200701 x x x x 41.0 20.0",
    "s 20200702 x x x x 40.0 10.0",
    "s 20200703 x x x x 45.0 5.0",
    "s 20210101 x x x x -9999.0 -9999.0",
    "s 20200704 x x x x NaN NaN",
    "s 2020070 x x x x 50.0 5.0",
    "s 20200705 x x x x M 5.0",
    "s 20200706 x x x x 41",
    "",
    " s 20200707 x x x x 50.0 5.0",
    "s\t20200708 x x x x +41 1e0  ",
]


def test_hot_cold_days_edge_cases(spark):
    parsed = parsers.station_readings(landing(spark, STATION))
    df = weather.hot_cold_days(parsed.rows)
    assert rows_of(df) == sorted([
        ("01-01-2021", "Cold Day"), ("07-01-2020", "Hot Day"), ("07-03-2020", "Cold Day"),
        ("07-03-2020", "Hot Day"), ("07-08-2020", "Hot Day"), ("07-08-2020", "Cold Day")])
    rejected = {r["line_id"] for r in parsed.rejects.collect()}
    # Short date, 'M', seven fields, blank line; the shifted line reads 'x' as a temperature.
    assert rejected == {6, 7, 8, 9, 10}


def test_station_extremes_ignore_missing(spark):
    parsed = parsers.station_readings(landing(spark, STATION))
    df = weather.station_temperature_extremes(parsed.rows)
    assert rows_of(df) == [("s", 45.0, 1.0, 6)]


def test_hot_streaks_follow_calendar(spark):
    lines = ["s 20240227 x x x x 41 0", "s 20240228 x x x x 41 0", "s 20240229 x x x x 41 0",
             "s 20240301 x x x x 41 0", "s 20240303 x x x x 41 0", "s 20240304 x x x x 41 0",
             "s 20240230 x x x x 41 0", "t 20240101 x x x x 30 0", "s 20240301 x x x x 41 0"]
    df = weather.hot_streaks(parsers.station_readings(landing(spark, lines)).rows)
    assert rows_of(df) == [("s", 6, 4, dt.date(2024, 2, 27))]


def test_sub_patent_count_counts_repeats_and_rejects_dangling(spark):
    parsed = parsers.patent_pairs(landing(spark, ["2 2.1 2 2.1", "10 10.1", "2 2.1 3", "", "\t7.31  7.310 "]))
    assert rows_of(patents.sub_patent_count(parsed.rows)) == [("10", 1), ("2", 2), ("7.31", 1)]
    assert [r["line_id"] for r in parsed.rejects.collect()] == [3]
    assert rows_of(patents.patent_distinct_sub_count(parsed.rows)) == [
        ("10", 1, 1), ("2", 2, 1), ("7.31", 1, 1)]


def test_yearly_max_handles_signs_and_bad_tokens(spark):
    parsed = parsers.year_temperatures(landing(spark, ["1999 -7 1999 -3", "2000 +5", "2000 12.5",
                                                       "2000 3O 2001 1", "2002"]))
    assert rows_of(temperatures.yearly_max_temperature(parsed.rows)) == [("1999", -3), ("2000", 5)]
    assert sorted(r["line_id"] for r in parsed.rejects.collect()) == [3, 4, 5]


def test_average_salary_in_double_precision(spark):
    parsed = parsers.salary_pairs(landing(spark, ["a 16777216", "a 1", "a 1", "A 2.5",
                                                  "b n/a", "c 12,000.00", "d 7.9210E4 d 79210"]))
    got = dict((r["name"], r["avg_salary"]) for r in salaries.average_salary(parsed.rows).collect())
    assert got == {"A": 2.5, "a": 5592406.0, "d": 79210.0}
    medians = dict((r["name"], (r["n"], r["median_salary"]))
                   for r in salaries.median_salary_by_name(parsed.rows).collect())
    assert medians == {"A": (1, 2.5), "a": (3, 1.0), "d": (2, 79210.0)}


def test_exact_median_even_and_odd(spark):
    df = spark.createDataFrame([("k", v) for v in [5.0, 1.0, 3.0, 3.0, 10.0, 8.0]] +
                               [("j", 2.0), ("j", 4.0), ("j", 9.0)], "name string, salary double")
    got = {r["name"]: r["median_salary"] for r in salaries.median_salary_by_name(df).collect()}
    assert got == {"k": 4.0, "j": 4.0}


# Made-up patient records for the test: no real persons, phones or SSNs.
PATIENTS = [
    "1,Ann Lee,01/02/1990,555-0100,ann@example.invalid,900-00-0001,F,HOUSEHOLD,60",
    "2,,05/316/1969,,b@example.invalid,900-00-0002,M,Flu,70",
    '3,"Lee, Ann",01/02/1990,555,a@x.invalid,900,F,Flu,60',
    "",
    "4,Bo,01/01/2000,5.55E+09,b@x.invalid,900-00-0004,U,Gout,80,extra",
]


def test_deidentify_encrypts_positions_and_keeps_empties(spark):
    rows = parsers.patient_rows(landing(spark, PATIENTS))
    out = {r["line_id"]: r["record"].split(",") for r in patients.deidentify(rows.rows, KEY).collect()}
    assert sorted(out) == [1, 2]
    assert out[1][7] == "DntrOhddGRRjSkGc0T/duA=="
    assert out[1][0] == "1" and out[1][6] == "F" and out[1][8] == "60"
    assert len(out[2]) == 9 and out[2][1] != "" and out[2][3] != ""
    assert sorted(r["line_id"] for r in rows.rejects.collect()) == [3, 4, 5]
    assert all(r["line"] is None for r in rows.rejects.collect())


def test_shifted_layout_moves_fields(spark):
    lines = ["1,,HOUSEHOLD,x", ""]
    out = {r["line_id"]: r["record"]
           for r in patients.deidentify_shifted_layout(landing(spark, lines), KEY,
                                                         positions=(2,)).collect()}
    assert out == {1: "1,DntrOhddGRRjSkGc0T/duA==,x", 2: ""}


def test_reidentify_restores_lines(spark):
    land = landing(spark, PATIENTS)
    records = patients.deidentify(parsers.patient_rows(land).rows, KEY)
    restored = {r["line_id"]: r["line"] for r in patients.reidentify(records, KEY).collect()}
    assert restored == {1: PATIENTS[0], 2: PATIENTS[1]}


def test_field_completeness_lists_all_fields(spark):
    rows = parsers.patient_rows(landing(spark, PATIENTS)).rows
    got = {r["field"]: (r["position"], r["records"], r["empty"])
           for r in patients.patient_field_completeness(rows).collect()}
    assert got["name"] == (2, 2, 1) and got["phone"] == (4, 2, 1) and got["weight"] == (9, 2, 0)
    assert len(got) == 9
    empty = patients.patient_field_completeness(rows.where("false")).collect()
    assert len(empty) == 9 and all(r["records"] == 0 and r["empty"] == 0 for r in empty)


def test_listener_activity_keys_on_parsed_user(spark):
    lines = ["007|t1|2|0|1", "7|t1|0|1|0|extra", "10|t2|0|0|0", "user7|t|0|0|0",
             "1|t|0|0|", "1|t|true|0|0", "", "1|t|0|0"]
    parsed = parsers.listen_events(landing(spark, lines, with_arrival=True))
    assert rows_of(listening.listener_activity(parsed.rows)) == [(7, 2, 1, 2, 1), (10, 0, 0, 1, 0)]
    assert sorted(r["line_id"] for r in parsed.rejects.collect()) == [4, 5, 6, 7, 8]


def test_listen_redelivery_counts_once(spark):
    df = spark.createDataFrame([(1, "7|t|0|0|1", T0), (1, "7|t|0|0|1", T0), (2, "7|t|1|0|0", T0)],
                               "line_id bigint, line string, arrived_at timestamp")
    assert rows_of(listening.listener_activity(parsers.listen_events(df).rows)) == [(7, 1, 0, 2, 1)]


CALLS = [
    "a|z|2020-01-01 10:00:00|2020-01-01 11:00:00|1",
    "b|z|2020-01-01 10:00:00|2020-01-01 10:30:30|1",
    "b|z|2020-01-01 11:00:00|2020-01-01 11:29:30|1",
    "c|z|2020-01-01 10:00:00|2020-01-01 12:00:00|01",
    "d|z|2020-01-01 10:00:00|2020-01-01 11:02:00|1",
    "d|z|2020-01-01 10:01:30|2020-01-01 10:00:00|1",
    "e|z|2020-01-01 00:00:00|2020-01-26 00:00:00|1",
    "f|z|bad|bad|0",
    "g|z|2020-02-30 10:00:00|2020-03-01 10:00:00|1",
    "h|z|2020-01-01 10:00:00",
    None,
]


def test_heavy_callers_edge_cases(spark):
    parsed = parsers.call_records(landing(spark, CALLS, with_arrival=True))
    assert rows_of(calls.heavy_callers(parsed.rows)) == [("a", 60), ("d", 61), ("e", 36000)]
    assert sorted(r["line_id"] for r in parsed.rejects.collect()) == [9, 10, 11]
    per_caller = {r["caller"]: (r["minutes"], r["calls"])
                  for r in calls.std_minutes_per_caller(parsed.rows).collect()}
    assert per_caller["b"] == (59, 2) and "c" not in per_caller and "f" not in per_caller


def test_call_anomalies_and_profile(spark):
    rows = parsers.call_records(landing(spark, CALLS, with_arrival=True)).rows
    kinds = {r["line_id"]: r["kind"] for r in calls.call_anomalies(rows).collect()}
    assert kinds == {6: "negative", 7: "over_a_day"}
    profile = {r["hour"]: (r["calls"], r["std_calls"]) for r in calls.call_hour_profile(rows).collect()}
    assert profile[10] == (5, 4) and profile[11] == (1, 1) and profile[0] == (1, 1)


def test_pair_minutes_keep_direction(spark):
    lines = ["a|b|2020-01-01 10:00:00|2020-01-01 10:10:00|1",
             "b|a|2020-01-01 10:00:00|2020-01-01 10:05:00|0", "a|a|x|y|0"]
    rows = parsers.call_records(landing(spark, lines, with_arrival=True)).rows
    assert rows_of(calls.caller_callee_pair_minutes(rows)) == [
        ("a", "a", 1, 0, 0), ("a", "b", 1, 1, 10), ("b", "a", 1, 0, 0)]


@pytest.mark.parametrize("job", [words.word_count, words.word_length_histogram])
def test_empty_corpus_gives_empty_result(spark, job):
    assert job(corpus(spark, [])).count() == 0


def test_dob_validity_states(spark):
    # Made-up patient lines covering each birth-date state.
    lines = ["1,A,01/02/1990,p,e,s,F,D,1", "2,B,,p,e,s,F,D,1", "3,C,05/316/1969,p,e,s,F,D,1",
             "4,D,02/30/1990,p,e,s,F,D,1", "5,E,5.55E+09,p,e,s,F,D,1"]
    rows = parsers.patient_rows(landing(spark, lines)).rows
    got = {r["dob_state"]: r["records"] for r in patients.patient_dob_validity(rows).collect()}
    assert got == {"valid": 1, "empty": 1, "malformed": 2, "impossible": 1}


def test_coverage_gaps_count_missing_days(spark):
    lines = ["s 20240228 x x x x 1 0", "s 20240301 x x x x 1 0", "s 20240301 x x x x 2 0",
             "s 20240230 x x x x 1 0", "t 20240101 x x x x 1 0"]
    rows = parsers.station_readings(landing(spark, lines)).rows
    got = {r["station"]: (r["observed_days"], r["missing_days"])
           for r in weather.station_coverage_gaps(rows).collect()}
    assert got == {"s": (2, 1), "t": (1, 0)}


def test_reciprocity_pairs_meet_their_reverse(spark):
    lines = ["a|b|2020-01-01 10:00:00|2020-01-01 10:10:00|1",
             "b|a|2020-01-01 11:00:00|2020-01-01 11:30:00|1",
             "a|c|2020-01-01 10:00:00|2020-01-01 10:01:00|0", "a|a|x|y|0"]
    rows = parsers.call_records(landing(spark, lines, with_arrival=True)).rows
    got = {(r["caller"], r["callee"]): (r["reverse_calls"], r["reciprocal"], r["minutes_share"])
           for r in calls.caller_callee_reciprocity(rows).collect()}
    assert got == {("a", "b"): (1, True, 0.25), ("b", "a"): (1, True, 0.75),
                   ("a", "c"): (0, False, None)}


@pytest.mark.parametrize("job", [
    lambda land: weather.hot_cold_days(parsers.station_readings(land).rows),
    lambda land: patents.sub_patent_count(parsers.patent_pairs(land).rows),
    lambda land: temperatures.yearly_max_temperature(parsers.year_temperatures(land).rows),
    lambda land: salaries.average_salary(parsers.salary_pairs(land).rows),
    lambda land: salaries.median_salary_by_name(parsers.salary_pairs(land).rows),
    lambda land: patients.deidentify(parsers.patient_rows(land).rows, KEY),
    lambda land: listening.listener_activity(parsers.listen_events(land).rows),
    lambda land: calls.heavy_callers(parsers.call_records(land).rows),
    lambda land: calls.top_std_callers(parsers.call_records(land).rows),
], ids=["hot_cold_days", "sub_patent_count", "yearly_max", "average_salary", "median",
        "deidentify", "listener_activity", "heavy_callers", "top_std_callers"])
def test_empty_landing_gives_empty_result(spark, job):
    assert job(landing(spark, [], with_arrival=True)).count() == 0
