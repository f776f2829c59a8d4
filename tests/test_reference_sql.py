"""Every query with reference SQL equals DuckDB's answer on the sample landings."""

from __future__ import annotations

import pytest

from linetally.plans import calls, listening, patents, patients, quality, salaries, temperatures
from linetally.plans import weather, words
from linetally.streaming import jobs as streaming

from conftest import assert_same_rows, duck_for, sf_dir

# A made-up AES key for the tests; it protects nothing.
KEY = b"0123456789abcdef"


def run_reidentify_patients(spark, base_dir):
    return patients.run_reidentify_patients(spark, base_dir, KEY)


CASES = [
    (words.run_word_count, words.WORD_COUNT_SQL),
    (words.run_word_length_histogram, words.WORD_LENGTH_HISTOGRAM_SQL),
    (words.run_token_occurrences, words.TOKEN_OCCURRENCES_SQL),
    (words.run_sorted_word_ranks, words.SORTED_WORD_RANKS_SQL),
    (words.run_top_words, words.TOP_WORDS_SQL),
    (words.run_word_count_by_file, words.WORD_COUNT_BY_FILE_SQL),
    (words.run_word_document_frequency, words.WORD_DOCUMENT_FREQUENCY_SQL),
    (words.run_corpus_file_stats, words.CORPUS_FILE_STATS_SQL),
    (words.run_read_text_lines, words.READ_TEXT_LINES_SQL),
    (weather.run_parse_station_readings, weather.PARSE_STATION_READINGS_SQL),
    (weather.run_hot_cold_days, weather.HOT_COLD_DAYS_SQL),
    (weather.run_station_temperature_extremes, weather.STATION_TEMPERATURE_EXTREMES_SQL),
    (weather.run_station_monthly_extremes, weather.STATION_MONTHLY_EXTREMES_SQL),
    (weather.run_hot_cold_day_counts, weather.HOT_COLD_DAY_COUNTS_SQL),
    (weather.run_hot_streaks, weather.HOT_STREAKS_SQL),
    (weather.run_repeated_observations, weather.REPEATED_OBSERVATIONS_SQL),
    (patents.run_parse_patent_pairs, patents.PATENT_PAIRS_SQL),
    (patents.run_sub_patent_count, patents.SUB_PATENT_COUNT_SQL),
    (patents.run_patent_distinct_sub_count, patents.PATENT_DISTINCT_SUB_COUNT_SQL),
    (patents.run_repeated_patent_pairs, patents.REPEATED_PATENT_PAIRS_SQL),
    (temperatures.run_parse_year_temperatures, temperatures.YEAR_TEMPERATURES_SQL),
    (temperatures.run_yearly_max_temperature, temperatures.YEARLY_MAX_TEMPERATURE_SQL),
    (temperatures.run_yearly_temperature_range, temperatures.YEARLY_TEMPERATURE_RANGE_SQL),
    (salaries.run_parse_salary_pairs, salaries.SALARY_PAIRS_SQL),
    (salaries.run_average_salary, salaries.AVERAGE_SALARY_SQL),
    (salaries.run_salary_stats_by_name, salaries.SALARY_STATS_BY_NAME_SQL),
    (salaries.run_median_salary_by_name, salaries.MEDIAN_SALARY_BY_NAME_SQL),
    (patients.run_parse_patient_rows, patients.PATIENT_ROWS_SQL),
    (patients.run_patient_duplicate_records, patients.PATIENT_DUPLICATE_RECORDS_SQL),
    (patients.run_patient_field_completeness, patients.PATIENT_FIELD_COMPLETENESS_SQL),
    (run_reidentify_patients, patients.REIDENTIFY_PATIENTS_SQL),
    (listening.run_parse_listen_events, listening.LISTEN_EVENTS_SQL),
    (listening.run_listener_activity, listening.LISTENER_ACTIVITY_SQL),
    (listening.run_listener_activity_text, listening.LISTENER_ACTIVITY_TEXT_SQL),
    (listening.run_daily_listener_activity, listening.DAILY_LISTENER_ACTIVITY_SQL),
    (listening.run_track_activity, listening.TRACK_ACTIVITY_SQL),
    (listening.run_user_track_plays, listening.USER_TRACK_PLAYS_SQL),
    (listening.run_skip_rate_by_user, listening.SKIP_RATE_BY_USER_SQL),
    (calls.run_parse_call_records, calls.CALL_RECORDS_SQL),
    (calls.run_std_calls, calls.STD_CALLS_SQL),
    (calls.run_call_durations, calls.CALL_DURATIONS_SQL),
    (calls.run_std_minutes_per_caller, calls.STD_MINUTES_PER_CALLER_SQL),
    (calls.run_heavy_callers, calls.HEAVY_CALLERS_SQL),
    (calls.run_calls_per_caller, calls.CALLS_PER_CALLER_SQL),
    (calls.run_daily_std_minutes, calls.DAILY_STD_MINUTES_SQL),
    (calls.run_callee_minutes_received, calls.CALLEE_MINUTES_RECEIVED_SQL),
    (calls.run_caller_callee_pair_minutes, calls.CALLER_CALLEE_PAIR_MINUTES_SQL),
    (calls.run_call_hour_profile, calls.CALL_HOUR_PROFILE_SQL),
    (calls.run_call_anomalies, calls.CALL_ANOMALIES_SQL),
    (calls.run_late_call_arrivals, calls.LATE_CALL_ARRIVALS_SQL),
    (calls.run_distinct_callees_per_caller, calls.DISTINCT_CALLEES_PER_CALLER_SQL),
    (calls.run_top_std_callers, calls.TOP_STD_CALLERS_SQL),
    (quality.run_landing_redeliveries, quality.LANDING_REDELIVERIES_SQL),
    (weather.run_station_coverage_gaps, weather.STATION_COVERAGE_GAPS_SQL),
    (calls.run_caller_callee_reciprocity, calls.CALLER_CALLEE_RECIPROCITY_SQL),
    (patients.run_patient_dob_validity, patients.PATIENT_DOB_VALIDITY_SQL),
    (listening.run_listener_sessions, listening.LISTENER_SESSIONS_SQL),
    (calls.run_caller_weekly_profile, calls.CALLER_WEEKLY_PROFILE_SQL),
    (streaming.run_streaming_hourly_std_minutes, streaming.HOURLY_STD_MINUTES_SQL),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sample(request):
    # "odd" holds a small copy of the tables with nulls, repeated rows and repeated keys.
    base = sf_dir(request.param)
    return base, duck_for(base)


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__[4:] for c in CASES])
def test_query_matches_reference_sql(spark, sample, query, sql):
    base, con = sample
    assert_same_rows(query(spark, base), con, sql)
