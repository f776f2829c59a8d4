"""Physical plans: no Python in the row path, few exchanges, pruned scans."""

from __future__ import annotations

import contextlib
import inspect
import io
import re

import pytest

from linetally.plans import calls, listening, patents, patients, salaries, temperatures
from linetally.plans import weather, words

from conftest import sf_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF", "MapInArrow")
# A made-up AES key for the tests; it protects nothing.
KEY = b"0123456789abcdef"

QUERIES = [
    words.run_word_count, words.run_word_length_histogram, words.run_token_occurrences,
    words.run_top_words, words.run_word_count_by_file, words.run_word_document_frequency,
    words.run_folded_word_count, words.run_corpus_file_stats, words.run_approx_distinct_words,
    weather.run_hot_cold_days, weather.run_station_temperature_extremes, weather.run_hot_streaks,
    patents.run_sub_patent_count, patents.run_patent_distinct_sub_count,
    temperatures.run_yearly_max_temperature, salaries.run_average_salary,
    salaries.run_median_salary_by_name, patients.run_deidentify_patients,
    patients.run_deidentify_shifted_layout, patients.run_ciphertext_frequency_audit,
    listening.run_listener_activity, listening.run_track_activity,
    listening.run_approx_track_listeners, calls.run_heavy_callers, calls.run_daily_std_minutes,
    calls.run_caller_callee_pair_minutes, calls.run_approx_std_call_quantiles,
    calls.run_top_std_callers, calls.run_late_call_arrivals,
]


def plan_text(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


def built(spark, query):
    """The query over the smallest sample, with the made-up key if it takes one."""
    key = {"key": KEY} if "key" in inspect.signature(query).parameters else {}
    return query(spark, sf_dir("sf0.001"), **key)


def exchanges(text: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", text, flags=re.MULTILINE))


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__[4:] for q in QUERIES])
def test_no_python_in_the_row_path(spark, query):
    text = plan_text(built(spark, query))
    assert not any(node in text for node in PYTHON_NODES)


@pytest.mark.parametrize("query", [weather.run_hot_cold_days, patients.run_deidentify_patients,
                                   patients.run_deidentify_shifted_layout,
                                   words.run_token_occurrences, words.run_read_text_lines])
def test_row_jobs_do_not_shuffle(spark, query):
    assert exchanges(plan_text(built(spark, query))) == 0


@pytest.mark.parametrize("query,count", [
    (words.run_word_count, 1), (words.run_word_length_histogram, 1),
    (patents.run_sub_patent_count, 1), (temperatures.run_yearly_max_temperature, 1),
    (salaries.run_average_salary, 1), (weather.run_station_temperature_extremes, 1),
    (listening.run_listener_activity, 2), (calls.run_heavy_callers, 2),
])
def test_aggregations_shuffle_once_per_key(spark, query, count):
    assert exchanges(plan_text(built(spark, query))) == count


def test_scans_read_only_needed_columns(spark):
    text = plan_text(words.run_word_count(spark, sf_dir("sf0.001")))
    assert "ReadSchema: struct<line:string>" in text
    text = plan_text(calls.run_heavy_callers(spark, sf_dir("sf0.001")))
    assert re.search(r"ReadSchema: struct<line_id:bigint,line:string>", text)


def test_partial_aggregation_before_shuffle(spark):
    text = plan_text(calls.run_std_minutes_per_caller(spark, sf_dir("sf0.001")))
    assert text.count("HashAggregate") >= 2
    assert "partial_sum" in text and "partial_count" in text


def test_arrival_filter_reaches_the_scan(spark):
    from pyspark.sql import functions as F

    from linetally.sources.landing import read_table

    landing = read_table(spark, sf_dir("sf0.001"), "call_lines")
    df = landing.where(F.col("arrived_at") > F.lit("2026-03-10").cast("timestamp"))
    assert re.search(r"PushedFilters: \[.*GreaterThan\(arrived_at", plan_text(df))


def splits_evaluated(df) -> int:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain()
    return sum(line.count("split(") for line in buffer.getvalue().splitlines()
               if "FileScan" not in line)


@pytest.mark.parametrize("query,most", [
    (calls.run_calls_per_caller, 1), (listening.run_listener_activity, 1),
    (weather.run_hot_cold_days, 1), (calls.run_heavy_callers, 2),
])
def test_each_line_is_split_once(spark, query, most):
    # STD-only jobs also read the flag with one bounded split before de-duplication.
    assert splits_evaluated(query(spark, sf_dir("sf0.001"))) <= most
