"""Analyses without reference SQL against plain Python versions, on made-up rows."""

from __future__ import annotations

import collections
import datetime as dt
import math
import os
import random
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from linetally import catalog
from linetally.operators.graph import connected_components, pagerank
from linetally.operators.sketch import approx_distinct
from linetally.plans import calls, listening, patents, recommendations, weather, words
from linetally.sources.landing import LANDINGS, read_table
from linetally.streaming import incremental

from conftest import normalized, sf_dir, spark_rows

T0 = dt.datetime(2026, 3, 1)
CALLS = "line_id long, caller string, callee string, start_ts timestamp, end_ts timestamp"


def test_patent_families_with_circles_and_chains(spark):
    rng = random.Random(1)
    pairs = [("7", "7"), ("a", "b"), ("b", "a"), ("b", "c")]
    pairs += [(f"n{i}", f"n{i + 1}") for i in range(37)]
    pairs += [(f"r{rng.randrange(30)}", f"r{rng.randrange(30)}") for _ in range(45)] * 2
    below = collections.defaultdict(set)
    for top, sub in pairs:
        below[top] |= {sub} - {top}
    want = []
    for top in list(below):
        depth, level = {top: 0}, [top]
        while level:
            nearer = {s for n in level for s in below.get(n, ())} - depth.keys()
            depth |= {s: depth[level[0]] + 1 for s in nearer}
            level = list(nearer)
        want.append((top, len(below[top]), sum(bool(below.get(s)) for s in below[top]),
                     len(depth) - 1, max(depth.values())))
    got = patents.patent_family_sizes(spark.createDataFrame(pairs, "patent string, sub_patent string"))
    assert spark_rows(got) == normalized(want)


@pytest.fixture(scope="module")
def some_calls(spark):
    rng = random.Random(2)
    rows = []
    for i in range(300):
        start = T0 + dt.timedelta(minutes=rng.randrange(6000))
        minutes = rng.choice([-5, 0, 1, 30, 60, 400, 3000])
        rows.append((i, rng.choice("aaab"), "z", start, start + dt.timedelta(minutes=minutes)))
    return [*rows, (300, None, "z", None, T0), (301, "a", "z", T0, None)]


def test_simultaneous_calls(spark, some_calls):
    real = [c for c in some_calls if c[1] and c[3] and c[4] and c[4] > c[3]]
    want = []
    for c in real:
        n = sum(o[1] == c[1] and o[3] < c[4] and c[3] < o[4] for o in real) - 1
        want += [(*c, n)] if n else []
    assert spark_rows(calls.simultaneous_calls(spark.createDataFrame(some_calls, CALLS))) == normalized(want)


def test_peak_concurrent_calls(spark, some_calls):
    real = [c for c in some_calls if c[3] and c[4] and c[4] > c[3]]
    want = []
    for day in {dt.datetime.combine(c[3], dt.time()) for c in real}:
        end = day + dt.timedelta(days=1)
        today = [c for c in real if c[3] < end and c[4] > day]
        running = {t: sum(c[3] <= t < c[4] for c in today) for t in {max(c[3], day) for c in today}}
        peak = max(running.values())
        want.append((day.date(), len(today), peak, min(t for t, n in running.items() if n == peak)))
    assert spark_rows(calls.peak_concurrent_calls(spark.createDataFrame(some_calls, CALLS))) == normalized(want)


def test_keywords_and_collocations(spark):
    rng = random.Random(3)
    lines = [(f"f{i % 3}", " ".join(rng.choice("abcdefgh") + str(rng.randrange(i % 3 + 2))
                                    for _ in range(rng.randrange(9)))) for i in range(200)]
    landing = spark.createDataFrame(lines, "file_name string, line string")
    n = collections.Counter((f, w) for f, line in lines for w in line.split())
    files = collections.Counter(w for _, w in n)
    want = []
    for name in ("f0", "f1", "f2"):
        scored = [(-round(c * math.log(3 / files[w]), 9), w, c) for (f, w), c in n.items()
                  if f == name and files[w] < 3]
        want += [(name, i + 1, w, c, -s) for i, (s, w, c) in enumerate(sorted(scored)[:4])]
    got = words.file_keywords(landing, 4).withColumn("score", F.round("score", 9))
    assert want and spark_rows(got) == normalized(want)

    pairs = collections.Counter(p for _, line in lines for p in zip(line.split(), line.split()[1:]))
    first, second = collections.Counter(), collections.Counter()
    for (a, b), c in pairs.items():
        first[a] += c
        second[b] += c
    total = sum(pairs.values())
    want = [(a, b, c, c * total / (first[a] * second[b])) for (a, b), c in pairs.items() if c >= 5]
    assert want and spark_rows(words.word_collocations(landing)) == normalized(want)


def test_weekly_chart_and_retention(spark):
    rng = random.Random(4)
    plays = [(i, rng.randrange(20), rng.choice("abcdef"), T0 + dt.timedelta(hours=rng.randrange(1200)))
             for i in range(300)]
    plays = [p for p in plays if not 14 <= (p[3] - T0).days < 23]
    events = spark.createDataFrame(plays, "line_id long, user_id int, track_id string, arrived_at timestamp")
    week = {p[0]: p[3].date() - dt.timedelta(days=p[3].weekday()) for p in plays}
    charts, seen, want = {}, collections.Counter(), []
    for monday in sorted(set(week.values())):
        n = collections.Counter(p[2] for p in plays if week[p[0]] == monday)
        charts[monday] = [t for t in sorted(n, key=lambda t: (-n[t], t))[:3]]
        before = charts.get(monday - dt.timedelta(days=7), [])
        for i, t in enumerate(charts[monday]):
            seen[t] += 1
            want.append((monday, i + 1, t, n[t], before.index(t) + 1 if t in before else None, seen[t]))
    assert spark_rows(listening.weekly_track_chart(events, 3)) == normalized(want)

    weeks = collections.defaultdict(set)
    for p in plays:
        weeks[p[1]].add(week[p[0]])
    size = collections.Counter(min(w) for w in weeks.values())
    active = collections.Counter((min(w), (x - min(w)).days // 7) for w in weeks.values() for x in w)
    want = [(c, k, size[c], a, a / size[c]) for (c, k), a in active.items()]
    assert spark_rows(listening.listener_retention(events)) == normalized(want)


def test_station_monthly_anomalies(spark):
    rows = [("s", "20240101", 10.0, 0.0), ("s", "20240101", 20.0, 10.0), ("s", "20240102", 2.0, 0.0),
            ("s", "20250131", 8.0, 4.0), ("s", "20250231", 8.0, 4.0), ("s", "20250203", -9999.0, 4.0),
            ("s", "20250204", float("nan"), 4.0), ("t", "20250204", 1.0, -1.0)]
    got = weather.station_monthly_anomalies(
        spark.createDataFrame(rows, "station string, obs_date string, t_max double, t_min double"))
    assert spark_rows(got) == normalized([
        ("s", "2024-01", 2, 5.5, 5.75, 2, -0.25), ("s", "2025-01", 1, 6.0, 5.75, 2, 0.25),
        ("t", "2025-02", 1, 0.0, 0.0, 1, 0.0)])


def test_small_groups_are_counted_within_one(spark):
    groups = spark.range(40_000 * 39).select((F.col("id") % 40_000).alias("g"), F.col("id").alias("v"))
    off = groups.groupBy("g").agg(approx_distinct("v").alias("n")).where(F.abs(F.col("n") - 39) > 1)
    assert off.count() == 0


def test_long_shuffled_chain_is_one_component(spark):
    names = list(range(1000))
    random.Random(6).shuffle(names)
    edges = spark.createDataFrame(list(zip(names, names[1:])), "src long, dst long")
    got = connected_components(spark.range(1000).toDF("node"), edges)
    assert {(r.component, r["size"]) for r in got.collect()} == {(0, 1000)}


def test_split_hub_ranks_like_a_whole_one(spark):
    edges = spark.createDataFrame([(0, i, 1) for i in range(1, 60)] + [(i, 0, 2) for i in range(1, 60, 3)],
                                  "src long, dst long, weight long")
    nodes = spark.range(60).toDF("node")
    assert spark_rows(pagerank(nodes, edges, hub_edges=7)) == spark_rows(pagerank(nodes, edges))
    with pytest.raises(RuntimeError, match="after 2 rounds"):
        pagerank(nodes, edges, max_rounds=2)


def test_merge_repeated_with_an_earlier_cutoff(spark, monkeypatch):
    landing = read_table(spark, sf_dir("sf0.001"), "call_lines")
    early, middle, late = landing.selectExpr(
        "percentile_approx(arrived_at, array(0.2, 0.5, 0.8))").first()[0]
    table = os.path.join(tempfile.mkdtemp(prefix="linetally-merge-"), "minutes")
    # The first run finds no line at all.
    assert incremental.merge_new_calls(spark, landing, table, dt.datetime(1990, 1, 1)).merged_calls == 0
    incremental.merge_new_calls(spark, landing, table, early)
    write = incremental.append_rows

    def failing(df, path, *partitions):
        if path.endswith("/runs"):
            raise RuntimeError("lost the run")
        write(df, path, *partitions)

    with monkeypatch.context() as patch:
        patch.setattr(incremental, "append_rows", failing)
        with pytest.raises(RuntimeError):
            incremental.merge_new_calls(spark, landing, table, late)
    incremental.merge_new_calls(spark, landing, table, middle)
    incremental.merge_new_calls(spark, landing, table)
    want = calls.std_minutes_per_caller(calls.calls_of(spark, sf_dir("sf0.001")))
    assert spark_rows(incremental.current_table(spark, table)) == spark_rows(want)


@pytest.fixture(scope="module")
def empty_dir():
    base = tempfile.mkdtemp(prefix="linetally-empty-")
    for name in LANDINGS:
        table = pq.read_table(f"{sf_dir('sf0.001')}/{name}.parquet")
        pq.write_table(table.slice(0, 0), f"{base}/{name}.parquet")
    return base


@pytest.mark.parametrize("name", sorted(catalog.ANALYSES))
def test_every_analysis_runs_on_empty_landings(spark, empty_dir, name):
    # A made-up AES key for the tests; it protects nothing.
    key = {"key": b"0123456789abcdef"} if name in catalog.KEYED else {}
    catalog.ANALYSES[name](spark, empty_dir, **key).collect()


def test_track_recommendations_follow_taste(spark):
    rng = random.Random(8)
    # Two circles of listeners that play tracks of their own, one listener of very many
    # plays, one who has played nearly all tracks and one who skips everything.
    tracks = {side: [f"{side}{i:02}" for i in range(40)] for side in "ab"}
    plays = [(u, rng.choice(tracks["ab"[u % 2]]), 0) for u in range(60) for _ in range(12)]
    plays += [(0, rng.choice(tracks["a"][:25]), 0) for _ in range(900)]
    plays += [(90, t, 0) for t in tracks["a"] + tracks["b"][:36]] + [(91, "a00", 1)]
    events = spark.createDataFrame(plays, "user_id int, track_id string, skipped int")
    got = collections.defaultdict(list)
    for r in recommendations.track_recommendations(events).orderBy("user_id", "rank").collect():
        got[r["user_id"]].append(r)
    known, mine = {p[1] for p in plays}, collections.defaultdict(set)
    for user, track, _ in plays:
        mine[user].add(track)
    assert set(got) == {u for u in mine if mine[u] != known}
    for user, rows in got.items():
        names = [r["track_id"] for r in rows]
        assert [r["rank"] for r in rows] == list(range(1, 1 + min(10, len(known - mine[user]))))
        assert len(set(names)) == len(names) and set(names) <= known - mine[user]
        assert all(a["score"] >= b["score"] for a, b in zip(rows, rows[1:]))
    # By popularity alone, half of the tracks would come from the other circle.
    own = [r["track_id"][0] == "ab"[u % 2] for u, rows in got.items() if u < 60 for r in rows]
    assert sum(own) / len(own) > 0.9
    assert recommendations.track_recommendations(events.limit(0)).count() == 0
