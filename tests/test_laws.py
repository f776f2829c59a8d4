"""Laws that tie the jobs together, checked on the sample landings."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from linetally.plans import calls, listening, patents, patients, salaries, temperatures
from linetally.plans import quality, weather, words
from linetally.sources import parsers
from linetally.sources.landing import read_table

from conftest import sf_dir

# A made-up AES key for the tests; it protects nothing.
KEY = b"0123456789abcdef"


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request):
    return sf_dir(request.param)


def total(df, column):
    return df.agg(F.sum(column)).first()[0] or 0


def test_word_totals_agree(spark, base):
    text = read_table(spark, base, "text_lines")
    n = total(words.word_count(text), "n")
    assert n == total(words.word_length_histogram(text), "n")
    assert n == words.token_occurrences(text).count()
    assert n == total(words.folded_word_count(text), "n")
    assert n == total(words.word_count_by_file(text), "n")
    assert n == total(words.corpus_file_stats(text), "tokens")


def test_sorted_ranks_run_without_gaps(spark, base):
    ranks = words.sorted_word_ranks(read_table(spark, base, "text_lines"))
    stats = ranks.agg(F.min("rank"), F.max("rank"), F.count(F.lit(1)),
                      F.count_distinct("rank")).first()
    assert stats[0] == 1 and stats[1] == stats[2] == stats[3]


def test_listener_totals_equal_valid_lines(spark, base):
    events = listening.events_of(spark, base)
    valid = events.select("line_id").distinct().count()
    assert total(listening.listener_activity(events), "total") == valid
    assert total(listening.track_activity(events), "plays") == valid
    assert total(listening.daily_listener_activity(events), "total") == valid


def test_heavy_callers_are_the_heavy_rows(spark, base):
    rows = calls.calls_of(spark, base)
    per_caller = calls.std_minutes_per_caller(rows)
    heavy = sorted(tuple(r) for r in calls.heavy_callers(rows).collect())
    expected = sorted(tuple(r) for r in per_caller.where("minutes >= 60")
                      .select("caller", "minutes").collect())
    assert heavy == expected
    daily = calls.daily_std_minutes(rows).groupBy("caller").agg(F.sum("minutes").alias("m"))
    assert sorted(tuple(r) for r in daily.collect()) == sorted(
        tuple(r) for r in per_caller.select("caller", "minutes").collect())


def test_parsed_and_quarantined_lines_partition_the_landing(spark, base):
    for name, parse in quality.PARSERS.items():
        landing = read_table(spark, base, name)
        parsed = parse(landing)
        good = parsed.rows.select("line_id").distinct()
        bad = parsed.rejects.select("line_id")
        assert good.join(bad, "line_id").count() == 0, name
        lines = landing.select("line_id").distinct().count()
        # Blank lines of the pair landings hold no pairs and are not malformed.
        blank = 0
        if name in ("patent_lines", "year_temp_lines", "salary_lines"):
            from linetally.functions import tokens

            blank = landing.where(F.size(tokens("line")) == 0).count()
        assert good.count() + bad.count() + blank == lines, name


def test_patient_rejects_hide_content(spark, base):
    report = quality.run_malformed_line_report(spark, base)
    assert report.where("table_name = 'patient_lines' and line is not null").count() == 0
    dupes = report.groupBy("table_name", "line_id").count().where("count > 1").count()
    assert dupes == 0


def test_cipher_frequencies_mirror_plain_frequencies(spark, base):
    rows = parsers.patient_rows(read_table(spark, base, "patient_lines")).rows
    ciphers = sorted(r["n"] for r in patients.ciphertext_frequency_audit(rows, KEY).collect())
    plain = sorted(r["count"] for r in rows.groupBy("disease").count().collect())
    assert ciphers == plain
    records = patients.deidentify(rows, KEY)
    via_records = sorted(r["count"] for r in records.groupBy(
        F.split("record", ",")[7]).count().collect())
    assert via_records == ciphers


def test_stats_agree_with_single_measures(spark, base):
    s = salaries.salaries_of(spark, base)
    joined = salaries.salary_stats_by_name(s).join(
        salaries.average_salary(s).withColumnRenamed("avg_salary", "mean"), "name")
    assert joined.where(F.abs(F.col("avg_salary") - F.col("mean")) > 1e-9).count() == 0
    t = temperatures.readings_of(spark, base)
    both = temperatures.yearly_temperature_range(t).join(
        temperatures.yearly_max_temperature(t).withColumnRenamed("max_temp", "m"), "year")
    assert both.where("max_temp <> m").count() == 0
    p = patents.pairs_of(spark, base)
    counts = patents.patent_distinct_sub_count(p).join(patents.sub_patent_count(p), "patent")
    assert counts.where("pairs <> n or distinct_subs > pairs").count() == 0


def test_hot_cold_counts_match_labels(spark, base):
    readings = parsers.station_readings(read_table(spark, base, "station_lines")).rows
    counts = weather.hot_cold_day_counts(readings).agg(F.sum("hot_days"), F.sum("cold_days")).first()
    labels = {r["label"]: r["count"] for r in weather.hot_cold_days(readings)
              .groupBy("label").count().collect()}
    assert (counts[0] or 0) == labels.get("Hot Day", 0)
    assert (counts[1] or 0) == labels.get("Cold Day", 0)


def test_results_do_not_depend_on_partitioning(spark):
    base = sf_dir("sf0.01")
    text = read_table(spark, base, "text_lines")
    one = sorted(tuple(r) for r in words.word_count(text.coalesce(1)).collect())
    many = sorted(tuple(r) for r in words.word_count(text.repartition(7)).collect())
    assert one == many
    call_lines = read_table(spark, base, "call_lines")
    a = sorted(tuple(r) for r in calls.heavy_callers(parsers.call_records(call_lines.coalesce(1)).rows)
               .collect())
    b = sorted(tuple(r) for r in calls.heavy_callers(parsers.call_records(call_lines.repartition(5))
                                                     .rows).collect())
    assert a == b
