"""Approximate, iterative and learned queries against brute-force answers."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import datetime as dt
import numpy as np
import pytest
from pyspark.sql import functions as F

from linetally.operators.graph import connected_components, pagerank
from linetally.operators.rank import global_rank
from linetally.plans import calls, listening, models, words
from linetally.sources.landing import read_table

from conftest import sf_dir


@pytest.fixture(scope="module")
def base():
    return sf_dir("sf0.01")


def test_approx_distinct_words_within_five_percent(spark, base):
    text = read_table(spark, base, "text_lines")
    got = words.approx_distinct_words(text).first()
    exact = words.word_count(text)
    assert got["tokens"] == exact.agg(F.sum("n")).first()[0]
    n = exact.count()
    assert abs(got["distinct_words"] - n) <= 0.05 * n
    again = words.approx_distinct_words(text.repartition(5)).first()
    assert again["distinct_words"] == got["distinct_words"]


def test_approx_top_words_within_bounds(spark, base):
    text = read_table(spark, base, "text_lines")
    exact = {r["word"]: r["n"] for r in words.word_count(text).collect()}
    total = sum(exact.values())
    top = words.top_words(text).orderBy("rank").collect()
    floor = top[-1]["n"]
    got = words.approx_top_words(text).orderBy("rank").collect()
    assert len(got) == min(100, len(exact))
    for r in got:
        assert abs(r["n_est"] - exact[r["word"]]) <= 0.001 * total
        assert exact[r["word"]] >= floor - 0.002 * total


def test_approx_distinct_callees_within_bounds(spark, base):
    rows = calls.calls_of(spark, base)
    exact = {r["caller"]: r["callees"] for r in calls.distinct_callees_per_caller(rows).collect()}
    for r in calls.approx_distinct_callees_per_caller(rows).collect():
        e = exact[r["caller"]]
        assert abs(r["callees"] - e) <= max(0.05 * e, 1)


def test_approx_track_listeners_within_bounds(spark, base):
    events = listening.events_of(spark, base)
    exact = {r["track_id"]: (r["plays"], r["listeners"])
             for r in listening.track_activity(events).collect()}
    for r in listening.approx_track_listeners(events).collect():
        plays, e = exact[r["track_id"]]
        assert r["plays"] == plays
        assert abs(r["listeners"] - e) <= max(0.05 * e, 1)


def test_approx_quantiles_rank_condition(spark, base):
    rows = calls.calls_of(spark, base)
    seconds = defaultdict(list)
    for r in calls.call_durations(rows).collect():
        seconds[r["caller"]].append(r["seconds"])
    for r in calls.approx_std_call_quantiles(rows).collect():
        values = sorted(seconds[r["caller"]])
        n = len(values)
        assert r["calls"] == n
        for q, v in ((0.5, r["p50_seconds"]), (0.9, r["p90_seconds"])):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert any(abs(k - q * n) <= 0.01 * n + 1 for k in ranks)


def test_global_rank_matches_sorted_order(spark):
    rng = random.Random(7)
    values = rng.sample(range(100_000), 3_000)
    df = spark.createDataFrame([(v,) for v in values], "v long").repartition(9)
    ranked = {r["v"]: r["rank"] for r in global_rank(df, ["v"]).collect()}
    assert ranked == {v: i + 1 for i, v in enumerate(sorted(values))}


def brute_components(edges, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comp = {n: find(n) for n in nodes}
    return comp, Counter(comp.values())


def test_components_on_made_up_graph(spark):
    # A long chain, a self-loop, an isolated pair, a hub and repeated edges.
    edges = [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(40)]
    edges += [("x", "x"), ("p", "q"), ("q", "p"), ("hub", "a1"), ("hub", "a2"), ("a2", "hub"),
              ("hub", "a3"), ("a3", "b")]
    nodes = sorted({n for e in edges for n in e})
    node_df = spark.createDataFrame([(n,) for n in nodes], "node string")
    edge_df = spark.createDataFrame(edges, "src string, dst string")
    got = {r["node"]: (r["component"], r["size"])
           for r in connected_components(node_df, edge_df).collect()}
    comp, sizes = brute_components(edges, nodes)
    assert got == {n: (comp[n], sizes[comp[n]]) for n in nodes}


def brute_pagerank(edges, nodes, d=0.85):
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for a, b in edges:
        if a != b:
            w[idx[a], idx[b]] += 1
    out = w.sum(1)
    p = np.divide(w, out[:, None], out=np.zeros_like(w), where=out[:, None] > 0)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        new = (1 - d) / n + d * (r @ p + r[out == 0].sum() / n)
        if np.abs(new - r).max() < 1e-15:
            return dict(zip(nodes, new))
        r = new
    return dict(zip(nodes, r))


def test_pagerank_on_made_up_graph(spark):
    edges = [("a", "b"), ("a", "b"), ("b", "c"), ("c", "a"), ("d", "a"), ("e", "e"), ("a", "f")]
    nodes = sorted({n for e in edges for n in e})
    node_df = spark.createDataFrame([(n,) for n in nodes], "node string")
    edge_df = spark.createDataFrame([(a, b, 1) for a, b in edges], "src string, dst string, weight long")
    got = {r["node"]: r["rank"] for r in pagerank(node_df, edge_df).collect()}
    want = brute_pagerank(edges, nodes)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for n in nodes:
        assert abs(got[n] - want[n]) <= 1e-8 * want[n]


def test_skip_propensity_beats_the_overall_rate_on_held_out_plays(spark):
    # Made-up listening events: users and tracks with their own skip tendencies.
    rng = random.Random(11)
    user_bias = {u: rng.uniform(-2.5, 2.5) for u in range(60)}
    track_bias = {t: rng.uniform(-1.5, 1.5) for t in range(40)}
    rows = []
    for i in range(30_000):
        u, t = rng.randrange(60), rng.randrange(40)
        p = 1 / (1 + math.exp(-(user_bias[u] + track_bias[t] - 0.5)))
        rows.append((i, u, f"t{t}", 0, 0, int(rng.random() < p)))
    events = spark.createDataFrame(rows, "line_id long, user_id int, track_id string, "
                                         "shared int, radio int, skipped int")
    train = events.where(F.col("line_id") % 5 != 0)
    test = [r for r in rows if r[0] % 5 == 0]
    scores = {(r["user_id"], r["track_id"]): r["skip_probability"]
              for r in models.skip_propensity(train).collect()}
    base_rate = sum(r[5] for r in rows if r[0] % 5 != 0) / sum(1 for r in rows if r[0] % 5 != 0)

    def log_loss(p, y):
        p = min(max(p, 1e-9), 1 - 1e-9)
        return -(y * math.log(p) + (1 - y) * math.log(1 - p))

    scored = [r for r in test if (r[1], r[2]) in scores]
    model = sum(log_loss(scores[(r[1], r[2])], r[5]) for r in scored) / len(scored)
    baseline = sum(log_loss(base_rate, r[5]) for r in scored) / len(scored)
    assert model < 0.9 * baseline
    assert all(0.0 < p < 1.0 for p in scores.values())


def test_forecast_matches_brute_force_smoothing(spark):
    # Made-up STD calls for two callers over a few days, one with a silent day.
    day0 = dt.datetime(2026, 3, 1, 10, 0, 0)
    plan = {"a": [5, 7, 0, 9], "b": [None, 2, 4, None]}
    rows, line_id = [], 0
    for caller, minutes in plan.items():
        for d, m in enumerate(minutes):
            if m is None:
                continue
            start = day0 + dt.timedelta(days=d)
            line_id += 1
            rows.append((line_id, caller, "z", start, start + dt.timedelta(minutes=m), "1", True,
                         start))
    df = spark.createDataFrame(rows, "line_id long, caller string, callee string, "
                                     "start_ts timestamp, end_ts timestamp, flag string, "
                                     "std boolean, arrived_at timestamp")
    got = {r["caller"]: r for r in models.call_volume_forecast(df).collect()}

    def smooth(series, alpha):
        num = sum(alpha * (1 - alpha) ** (len(series) - 1 - i) * y for i, y in enumerate(series))
        return num / (1 - (1 - alpha) ** len(series))

    series = {"a": [5, 7, 0, 9], "b": [2, 4, 0]}
    best, best_err = None, None
    for alpha in models.ALPHAS:
        err = abs(9 - smooth(series["a"][:-1], alpha)) + abs(0 - smooth(series["b"][:-1], alpha))
        if best_err is None or err < best_err:
            best, best_err = alpha, err
    for caller in ("a", "b"):
        assert got[caller]["alpha"] == best
        assert got[caller]["forecast_day"] == dt.date(2026, 3, 5)
        assert abs(got[caller]["forecast_minutes"] - smooth(series[caller], best)) < 1e-9
    assert got["b"]["history_days"] == 3


def test_running_total_spreads_a_hot_key(spark):
    from linetally.operators.rank import running_total_within

    # One key holds most rows; values are distinct within a key.
    rows = [("hot", v, 1 + v % 3) for v in range(6000)] + [(f"k{i}", v, 2) for i in range(30)
                                                          for v in range(5)]
    df = spark.createDataFrame(rows, "k string, v long, w long").repartition(6)
    got = {(r["k"], r["v"]): (r["running_total"], r["group_total"])
           for r in running_total_within(df, "k", "v", "w").collect()}
    expected, totals = {}, Counter()
    for k, v, w in sorted(rows):
        totals[k] += w
        expected[(k, v)] = totals[k]
    assert got == {kv: (run, totals[kv[0]]) for kv, run in expected.items()}


def test_previous_within_spreads_a_hot_key(spark):
    from linetally.operators.rank import previous_within

    # One key holds most rows, with repeated order values.
    rows = [("hot", v // 2) for v in range(4000)] + [(f"k{i}", v) for i in range(20)
                                                      for v in (3, 1, 2)]
    df = spark.createDataFrame(rows, "k string, v long").repartition(5)
    def order(t):
        return (t[0], t[1], t[2] is not None, t[2] or 0)

    got = sorted(((r["k"], r["v"], r["previous"])
                  for r in previous_within(df, "k", "v").collect()), key=order)
    expected = []
    for key in sorted({k for k, _ in rows}):
        values = sorted(v for k, v in rows if k == key)
        expected += [(key, v, values[i - 1] if i else None) for i, v in enumerate(values)]
    assert got == sorted(expected, key=order)


def test_exact_median_with_a_hot_name(spark):
    import statistics

    # Made-up salaries: one name holds most pairs, with many distinct values.
    rng = random.Random(5)
    rows = [("HOT", float(rng.randint(1, 5000))) for _ in range(6001)]
    rows += [(f"n{i}", float(rng.randint(1, 50))) for i in range(40) for _ in range(i % 4 + 1)]
    df = spark.createDataFrame(rows, "name string, salary double").repartition(7)
    from linetally.plans.salaries import median_salary_by_name

    got = {r["name"]: (r["n"], r["median_salary"]) for r in median_salary_by_name(df).collect()}
    by_name = defaultdict(list)
    for name, salary in rows:
        by_name[name].append(salary)
    assert got == {k: (len(v), float(statistics.median(v))) for k, v in by_name.items()}


def test_global_rank_on_empty_and_single_partition(spark):
    empty = spark.createDataFrame([], "v long")
    assert global_rank(empty, ["v"]).count() == 0
    one = spark.createDataFrame([(3,), (1,), (2,)], "v long").coalesce(1)
    assert sorted((r["v"], r["rank"]) for r in global_rank(one, ["v"]).collect()) == [
        (1, 1), (2, 2), (3, 3)]
