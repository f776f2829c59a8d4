"""Every analysis by name, as a function of (spark, folder of landing tables).

The command line uses this catalogue to run any analysis over a folder that
holds the landing tables as ``<table>.parquet``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from linetally.plans import (
    anonymity,
    call_graph,
    calls,
    linkage,
    listening,
    models,
    patents,
    patients,
    quality,
    recommendations,
    salaries,
    temperatures,
    weather,
    words,
)
from linetally.streaming import jobs as streaming, patient_history

ANALYSES: dict[str, Callable[..., DataFrame]] = {
    "word_count": words.run_word_count,
    "word_length_histogram": words.run_word_length_histogram,
    "token_occurrences": words.run_token_occurrences,
    "sorted_word_ranks": words.run_sorted_word_ranks,
    "top_words": words.run_top_words,
    "approx_top_words": words.run_approx_top_words,
    "approx_distinct_words": words.run_approx_distinct_words,
    "word_count_by_file": words.run_word_count_by_file,
    "word_document_frequency": words.run_word_document_frequency,
    "folded_word_count": words.run_folded_word_count,
    "corpus_file_stats": words.run_corpus_file_stats,
    "read_text_lines": words.run_read_text_lines,
    "file_keywords": words.run_file_keywords,
    "word_collocations": words.run_word_collocations,
    "corpus_word_index": words.run_corpus_word_index,
    "parse_station_readings": weather.run_parse_station_readings,
    "hot_cold_days": weather.run_hot_cold_days,
    "station_temperature_extremes": weather.run_station_temperature_extremes,
    "station_monthly_extremes": weather.run_station_monthly_extremes,
    "hot_cold_day_counts": weather.run_hot_cold_day_counts,
    "hot_streaks": weather.run_hot_streaks,
    "repeated_observations": weather.run_repeated_observations,
    "station_coverage_gaps": weather.run_station_coverage_gaps,
    "station_monthly_anomalies": weather.run_station_monthly_anomalies,
    "station_break_points": weather.run_station_break_points,
    "station_daily_series": weather.run_station_daily_series,
    "parse_patent_pairs": patents.run_parse_patent_pairs,
    "sub_patent_count": patents.run_sub_patent_count,
    "patent_distinct_sub_count": patents.run_patent_distinct_sub_count,
    "repeated_patent_pairs": patents.run_repeated_patent_pairs,
    "patent_family_sizes": patents.run_patent_family_sizes,
    "parse_year_temperatures": temperatures.run_parse_year_temperatures,
    "yearly_max_temperature": temperatures.run_yearly_max_temperature,
    "yearly_temperature_range": temperatures.run_yearly_temperature_range,
    "parse_salary_pairs": salaries.run_parse_salary_pairs,
    "average_salary": salaries.run_average_salary,
    "salary_stats_by_name": salaries.run_salary_stats_by_name,
    "median_salary_by_name": salaries.run_median_salary_by_name,
    "parse_patient_rows": patients.run_parse_patient_rows,
    "deidentify_patients": patients.run_deidentify_patients,
    "deidentify_patients_reference_layout": patients.run_deidentify_shifted_layout,
    "reidentify_patients": patients.run_reidentify_patients,
    "ciphertext_frequency_audit": patients.run_ciphertext_frequency_audit,
    "patient_duplicate_records": patients.run_patient_duplicate_records,
    "patient_field_completeness": patients.run_patient_field_completeness,
    "patient_dob_validity": patients.run_patient_dob_validity,
    "patient_record_linkage": linkage.run_patient_record_linkage,
    "patient_k_anonymity": anonymity.run_patient_k_anonymity,
    "patient_record_history": patient_history.run_patient_record_history,
    "parse_listen_events": listening.run_parse_listen_events,
    "listener_activity": listening.run_listener_activity,
    "listener_activity_text": listening.run_listener_activity_text,
    "daily_listener_activity": listening.run_daily_listener_activity,
    "track_activity": listening.run_track_activity,
    "approx_track_listeners": listening.run_approx_track_listeners,
    "user_track_plays": listening.run_user_track_plays,
    "skip_rate_by_user": listening.run_skip_rate_by_user,
    "listener_sessions": listening.run_listener_sessions,
    "weekly_track_chart": listening.run_weekly_track_chart,
    "listener_retention": listening.run_listener_retention,
    "track_recommendations": recommendations.run_track_recommendations,
    "similar_tracks": listening.run_similar_tracks,
    "skip_propensity": models.run_skip_propensity,
    "parse_call_records": calls.run_parse_call_records,
    "std_calls": calls.run_std_calls,
    "call_durations": calls.run_call_durations,
    "std_minutes_per_caller": calls.run_std_minutes_per_caller,
    "heavy_callers": calls.run_heavy_callers,
    "calls_per_caller": calls.run_calls_per_caller,
    "daily_std_minutes": calls.run_daily_std_minutes,
    "callee_minutes_received": calls.run_callee_minutes_received,
    "caller_callee_pair_minutes": calls.run_caller_callee_pair_minutes,
    "caller_callee_reciprocity": calls.run_caller_callee_reciprocity,
    "caller_weekly_profile": calls.run_caller_weekly_profile,
    "call_hour_profile": calls.run_call_hour_profile,
    "call_anomalies": calls.run_call_anomalies,
    "late_call_arrivals": calls.run_late_call_arrivals,
    "distinct_callees_per_caller": calls.run_distinct_callees_per_caller,
    "approx_distinct_callees_per_caller": calls.run_approx_distinct_callees_per_caller,
    "approx_std_call_quantiles": calls.run_approx_std_call_quantiles,
    "top_std_callers": calls.run_top_std_callers,
    "peak_concurrent_calls": calls.run_peak_concurrent_calls,
    "simultaneous_calls": calls.run_simultaneous_calls,
    "call_backs": calls.run_call_backs,
    "call_volume_subtotals": calls.run_call_volume_subtotals,
    "call_graph_components": call_graph.run_call_graph_components,
    "caller_rank": call_graph.run_caller_rank,
    "caller_clustering": call_graph.run_caller_clustering,
    "call_volume_forecast": models.run_call_volume_forecast,
    "malformed_line_report": quality.run_malformed_line_report,
    "landing_redeliveries": quality.run_landing_redeliveries,
    "streaming_word_count": streaming.run_streaming_word_count,
    "streaming_listener_activity": streaming.run_streaming_listener_activity,
    "streaming_heavy_callers": streaming.run_streaming_heavy_callers,
    "streaming_deidentify_patients": streaming.run_streaming_deidentify_patients,
    "streaming_hot_cold_days": streaming.run_streaming_hot_cold_days,
    "streaming_hourly_std_minutes": streaming.run_streaming_hourly_std_minutes,
    "streaming_call_bursts": streaming.run_streaming_call_bursts,
    "incremental_caller_minutes_merge": streaming.run_incremental_caller_minutes_merge,
}

# Analyses that also take the AES key, as ``key``.
KEYED = {"deidentify_patients", "deidentify_patients_reference_layout", "reidentify_patients",
         "ciphertext_frequency_audit", "streaming_deidentify_patients"}

# Analyses that write their malformed lines to a table, in the form that takes its path.
QUARANTINING = {"patent_family_sizes": patents.quarantined_family_sizes,
                "patient_record_linkage": linkage.quarantined_record_linkage,
                "patient_k_anonymity": anonymity.anonymous_release}
