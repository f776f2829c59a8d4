"""Daily series, record histories and the word index, against plain versions."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import Counter, defaultdict
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from linetally.plans import weather, words
from linetally.session import scratch_path
from linetally.streaming.patient_history import patient_history, take_in_records

from conftest import normalized, spark_rows


def test_station_daily_series(spark):
    rng = random.Random(6)
    first = dt.date(2019, 12, 1)
    rows = [(rng.choice("ab"), f"{first + dt.timedelta(rng.randrange(90)):%Y%m%d}",
             *[rng.choice([-9999.0, float("nan"), *[rng.randrange(-20, 40) / 2 for _ in range(4)]]) for _ in "xy"])
            for _ in range(70)]
    rows += [("c", "20200105", float("nan"), 3.0), ("c", "20200101", -9999.0, 0.0), ("c", "20200230", 1.0, 1.0),
             ("c", "202001031", 1.0, 1.0), ("d", "20200101", -9999.0, float("nan"))]
    want = []
    for station in "abc":
        seen = [defaultdict(list), defaultdict(list)]
        for name, day, *values in rows:
            if name == station and len(day) == 8 and day != "20200230":
                for kind, v in zip(seen, values):
                    if v == v and v != -9999.0:
                        kind[dt.datetime.strptime(day, "%Y%m%d").date().toordinal()].append(v)
        every = range(min(min(k) for k in seen if k), max(max(k) for k in seen if k) + 1)
        filled = [np.interp(every, sorted(k), [np.mean(k[d]) for d in sorted(k)]).tolist() if k else [None] * len(every)
                  for k in seen]
        want += [(station, dt.date.fromordinal(d), *[None if f[i] is None else 0.0 if abs(f[i]) <= 1e-9 else f[i] for f in filled],
                  *[d in k for k in seen]) for i, d in enumerate(every)]
    df = spark.createDataFrame(rows, "station string, obs_date string, t_max double, t_min double")
    got = spark_rows(weather.station_daily_series(df))
    assert len(got) == len(want)
    for g, w in zip(got, normalized(want)):
        assert g[:2] + g[4:] == w[:2] + w[4:] and g[2:4] == pytest.approx(w[2:4], abs=1e-8)


def test_patient_history_grows_with_each_run(spark):
    """Made-up records; one patient sends a third of them, and values change back."""
    rng = random.Random(7)
    start = dt.datetime(2026, 3, 1)
    rows = [(i, f"{rng.choice(['', '', 'p1', 'p2', 'P2'])},N,,,,,F,{rng.choice(['Flu', 'Flu', 'Cold'])},60",
             start + dt.timedelta(hours=i * 7 % 40)) for i in range(200)]
    rows += [(200, "p1,too,short", start), (201, None, start), (202, "", start)]
    landing = spark.createDataFrame(rows, "line_id long, line string, arrived_at timestamp").repartition(3)
    want = []
    ordered = sorted((line.split(",")[0], at, i, line.split(",")[1:]) for i, line, at in rows[:200])
    for patient, own in groupby(ordered, key=lambda r: r[0]):
        versions = [list(same) for _, same in groupby(own, key=lambda r: r[3])]
        starts = [v[0][1] for v in versions] + [None]
        want += [(patient, i + 1, *v[0][3], starts[i], starts[i + 1], len(v)) for i, v in enumerate(versions)]
    in_steps, at_once = scratch_path(spark, "steps"), scratch_path(spark, "once")
    for hours in (10, 11, 30, 30, 40):
        take_in_records(spark, landing.where(F.col("arrived_at") <= F.lit(start + dt.timedelta(hours=hours))), in_steps)
    take_in_records(spark, landing, at_once)
    assert spark_rows(patient_history(spark, at_once)) == normalized(want)
    assert spark_rows(patient_history(spark, in_steps)) == normalized(want)
    quarantine = spark.read.parquet(f"{at_once}/quarantine")
    assert set(quarantine.columns) == {"line_id", "reason", "attempt"}
    assert sorted(r["line_id"] for r in quarantine.collect()) == [200, 201, 202]


def test_word_index(spark):
    lines = [("a", 1, "\ufeffLife; \"life\" LIFE. life's -- (2nd)"), ("a", 2, None), ("a", 3, "É ...life… e\u0301!"),
             ("b", 7, "life x 'tis"), ("b", 2, "Life"), ("b", 9, "")]
    df = spark.createDataFrame(lines, "file_name string, line_no int, line string")
    counts, places = Counter(), defaultdict(set)
    signs = re.compile("^[^\\w\u0301]+|[^\\w\u0301]+$")  # one word ends with a combining accent
    for name, number, line in lines:
        for token in re.findall(r"[^ \t\n\r\f]+", (line or "").removeprefix("\ufeff")):
            if word := signs.sub("", token.lower()):
                counts[word, name] += 1
                places[word, name].add(number)
    want = sorted((*key, n, sorted(places[key])) for key, n in counts.items())
    path = scratch_path(spark, "index")
    words.write_word_index(df, path)
    assert sorted(tuple(r) for r in spark.read.parquet(path).collect()) == want
    found = words.find_word(spark, path, "'LIFE'")
    assert sorted(tuple(r) for r in found.collect()) == [("life", "a", 4, [1, 3]), ("life", "b", 1, [2])]
    assert "EqualTo(word,life)" in found._jdf.queryExecution().executedPlan().toString()
