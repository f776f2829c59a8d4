"""Analyses that match rows with each other, against plain versions that compare all pairs."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from linetally.operators import graph
from linetally.operators.rank import latest_within
from linetally.operators.similar import one_edit_groups, one_edit_pairs, similar_sets
from linetally.plans import calls, linkage, weather
from linetally.sources.parsers import PATIENT_FIELDS

from conftest import normalized, spark_rows

T0 = dt.datetime(2026, 3, 1)


def one_edit(a: str, b: str) -> bool:
    """Whether ``a`` becomes ``b`` by one edit; every edit is tried."""
    for i in range(len(a) + 1):
        head, tail = a[:i], a[i:]
        if b in (head + tail[1:], head + tail[1:2] + tail[:1] + tail[2:]):
            return True
        if len(b) > i and b in (head + b[i] + tail, head + b[i] + tail[1:]):
            return True
    return False


def test_one_edit_pairs(spark):
    rng = random.Random(1)
    texts = sorted({"".join(rng.choice("aabé") for _ in range(rng.randrange(7))) for _ in range(160)})
    df = spark.createDataFrame([("g", t) for t in texts] + [("h", "a"), ("h", "zz")], "g string, v string")
    got = {(r["a"], r["b"]) for r in one_edit_pairs(df, "g", "v").where("g = 'g'").collect()}
    assert got == {(a, b) for a, b in combinations(texts, 2) if one_edit(a, b)}


def test_one_edit_groups_stay_few_in_a_dense_domain(spark):
    """Each of 1,000 numbers has 27 others with one digit changed, but three tokens for these."""
    numbers = spark.range(1000).select(F.lit("n").alias("g"), F.format_string("%03d", "id").alias("v"))
    tokens = one_edit_groups(numbers, "g", "v").groupBy("text").agg(F.count(F.lit(1)).alias("n"))
    assert tokens.count() == 1000
    # Two neighbours that differ can be swapped, which adds two tokens.
    assert {r["n"] for r in tokens.select("n").distinct().collect()} == {3, 5, 7}


def expected_persons(rows):
    found = []
    for line_id, patient_id, *fields in rows:
        values = [v.lower().strip(" ") or None for v in fields[:5]]
        found.append((line_id, patient_id, [None if i in (2, 4) and v and "e+" in v else v
                                            for i, v in enumerate(values)]))
    person = {r[0]: r[0] for r in found}
    for a, b in combinations(found, 2):
        alike = sum(x is not None and y is not None and one_edit(x, y) for x, y in zip(a[2], b[2]))
        if alike >= 3 or (a[1] and a[1] == b[1]):
            old, new = sorted((person[a[0]], person[b[0]]), reverse=True)
            person = {k: new if v == old else v for k, v in person.items()}
    sizes = list(person.values())
    return [(i, patient_id, person[i], sizes.count(person[i])) for i, patient_id, _ in found]


@pytest.mark.parametrize("most_compared", [linkage.MOST_COMPARED, 3, 1])
def test_patient_record_linkage(spark, monkeypatch, most_compared):
    """Made-up patients, sent again with typing errors, missing fields and other ids."""
    monkeypatch.setattr(linkage, "MOST_COMPARED", most_compared)
    rng = random.Random(2)
    def word():
        return "".join(rng.choice("abcdeéñ") for _ in range(6))

    people = [(f"{word()} {word()}", f"{rng.randrange(10, 13)}/{rng.randrange(10, 29)}/19{rng.randrange(10, 99)}",
               "555-0100-0100" if i % 3 else f"555-0100-{rng.randrange(1000, 9999)}", f"{word()}@mail.invalid",
               f"9{rng.randrange(10, 99)}-00-{rng.randrange(1000, 9999)}") for i in range(40)]
    rows = []
    for line_id in range(130):
        who = rng.randrange(40)
        fields = list(people[who])
        for i in range(5):
            at, change = rng.randrange(len(fields[i])), rng.random()
            if change < 0.15:
                fields[i] = fields[i][:at] + rng.choice(["", "7", fields[i][at] * 2]) + fields[i][at + 1:]
            elif change < 0.3:
                fields[i] = rng.choice(["", "5.55E+09", fields[i].upper(), fields[i] + " "])
        rows.append((line_id, rng.choice(["", str(line_id), f"clinic-{who}"]), *fields, "F", "Flu", "60"))
    df = spark.createDataFrame(rows, ["line_id", *PATIENT_FIELDS]).repartition(3)
    got = spark_rows(linkage.link_records(df))
    assert got == normalized(expected_persons(rows))
    assert 40 <= len({r[2] for r in got}) < 100
    assert linkage.link_records(df.limit(0)).count() == 0


def test_similar_sets_find_nearly_all_pairs(spark):
    """One member belongs to every set, which brings no pair together."""
    rng = random.Random(3)
    sets = {i: {0} | set(rng.sample(range(1 + 25 * (i % 8), 26 + 25 * (i % 8)), rng.randrange(1, 20)))
            for i in range(300)}
    df = spark.createDataFrame([(i, m) for i, own in sets.items() for m in own], "o long, m long")
    got = {(r["a"], r["b"]): tuple(r)[2:] for r in similar_sets(df, "o", "m", 3, 0.3).collect()}
    want = {(a, b): (len(sets[a]), len(sets[b]), len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
            for a, b in combinations(sets, 2)
            if min(len(sets[a]), len(sets[b])) >= 3 and 10 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b])}
    assert all(want[pair] == numbers for pair, numbers in got.items())
    assert len(got) >= 0.97 * len(want) > 100


def test_sets_are_dealt_out_before_they_are_listed_for_every_band(spark):
    df = spark.range(100).select((F.col("id") % 9).alias("o"), F.col("id").alias("m"))
    plan = similar_sets(df, "o", "m", 3, 0.3)._jdf.queryExecution().executedPlan().toString()
    below = plan.split("Generate explode(")[1]
    assert "REPARTITION_BY_COL" in next(line for line in below.splitlines() if "Exchange" in line)


def test_ranks_deal_and_sort_the_edges_only_once(spark, monkeypatch):
    plans, next_round = [], graph._next_round

    def noted(df, **metrics):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return next_round(df, **metrics)

    monkeypatch.setattr(graph, "_next_round", noted)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        edges = spark.createDataFrame([("a", "b", 1), ("b", "c", 2), ("c", "a", 1)], "src string, dst string, weight long")
        assert graph.pagerank(edges.select(F.col("src").alias("node")), edges).count() == 3
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # Only the ranks' copies are dealt and sorted to meet the edges, which lie there in order.
    assert len(re.findall(r"Exchange hashpartitioning\(node#\d+, part#", plans[-1])) == 1
    assert len(re.findall(r"Sort \[node#\d+ ASC NULLS FIRST, part#", plans[-1])) == 1


@pytest.fixture(scope="module")
def some_calls():
    rng = random.Random(4)
    rows = []
    for i in range(500):
        start = T0 + dt.timedelta(minutes=5 * rng.randrange(900))
        rows.append((i, rng.choice("aabcdefg"), rng.choice("aabcdefgh"), start if i % 17 else None,
                     start + dt.timedelta(minutes=5 * rng.randrange(-1, 9)) if i % 13 else None, i % 3 == 0))
    return rows


CALLS = "line_id long, caller string, callee string, start_ts timestamp, end_ts timestamp, std boolean"


def test_call_backs(spark, some_calls):
    want = []
    for line_id, caller, callee, start, end, _ in some_calls:
        if start and end and end >= start and caller != callee:
            back = min(((s, i) for i, a, b, s, _, _ in some_calls if (a, b) == (callee, caller) and s
                        and end <= s <= end + dt.timedelta(days=1)), default=None)
            if back:
                want.append((line_id, caller, callee, end, back[1], int((back[0] - end).total_seconds())))
    got = calls.call_backs(spark.createDataFrame(some_calls, CALLS).repartition(4))
    assert spark_rows(got) == normalized(want) and len(want) > 50


def test_latest_within_a_key_that_spans_partitions(spark):
    rows = [("k", i, i if i % 900 == 5 else None) for i in range(4000)] + [("l", 3, None)]
    df = spark.createDataFrame(rows, "k string, at long, v long")
    got = {(r["k"], r["at"]): r["latest"] for r in latest_within(df, "k", ["at"], "v").collect()}
    assert got == {(k, at): (at - 5) // 900 * 900 + 5 if k == "k" and at >= 5 else None for k, at, _ in rows}


def test_bursts_of_a_caller_that_spans_partitions(spark):
    """Gaps of at most five minutes join calls, also those to several numbers in one second."""
    rng = random.Random(8)
    starts = [("busy", f"n{rng.randrange(9)}", i * 200 + i // 40 * 1000) for i in range(4000)]
    starts += [("busy", "n1", 0), ("busy", "n2", 0), ("calm", "n1", 5), (None, "n1", 5), ("calm", "n1", None)]
    got = calls.with_bursts(spark.createDataFrame(starts, "caller string, callee string, at long").repartition(5))
    assert spark_rows(got.select("caller", "callee", "at", "burst")) == normalized(
        (caller, callee, at, at if caller == "calm" else at // 9000 * 9000)
        for caller, callee, at in starts if caller and at is not None)


def test_call_volume_subtotals(spark, some_calls):
    groups = defaultdict(list)
    for _, caller, callee, start, _, std in some_calls:
        for parts in range(8 if start else 0):
            groups[start.date() if parts & 1 else None, start.hour if parts & 2 else None,
                   std if parts & 4 else None].append((caller, callee))
    got = calls.call_volume_subtotals(spark.createDataFrame(some_calls, CALLS))
    assert spark_rows(got) == normalized((*key, len(own), *(len(set(x)) for x in zip(*own)))
                                         for key, own in groups.items())
    assert calls.call_volume_subtotals(spark.createDataFrame([], CALLS)).count() == 0


def test_subtotals_do_not_multiply_the_calls(spark, some_calls):
    plan = calls.call_volume_subtotals(spark.createDataFrame(some_calls, CALLS))._jdf.queryExecution()
    assert "Expand" not in plan.executedPlan().toString()


def test_links_without_two_different_ends_make_no_triangle(spark):
    links = [("a", "b"), ("b", "a"), ("b", "c"), ("c", "a"), ("c", "a"), ("", "a"), ("d", "d"), (None, "a"),
             ("b", None), (None, None)]
    found = graph.triangles_by_node(spark.createDataFrame(links, "src string, dst string"))
    assert sorted(map(tuple, found.collect())) == [("", 1, 0), ("a", 3, 1), ("b", 2, 1), ("c", 2, 1)]
    assert graph.triangles_by_node(spark.createDataFrame([], "src string, dst string")).count() == 0


def test_triangles_are_found_with_few_shuffles(spark):
    """Thirty nodes that are all linked; the last step reads no link a second time."""
    some = spark.range(30)
    found = graph.triangles_by_node(some.selectExpr("id as src").join(some.selectExpr("id as dst")).where("src < dst"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") <= 4
    assert {tuple(r)[1:] for r in found.collect()} == {(29, 29 * 28 // 2)}


def plain_breaks(values, start=0):
    n, best = len(values), (25.0, None, None)
    mean = sum(values) / n if n else 0
    spread = sum((v - mean) ** 2 for v in values)
    for k in range(1, n if spread > 1e-12 else 0):
        shift = sum(values[k:]) / (n - k) - sum(values[:k]) / k
        strength = k * (n - k) * shift ** 2 / spread
        if strength > best[0]:
            best = (strength, k, shift)
    if best[1] is None:
        return []
    k = best[1]
    return [(start + k, best[0], best[2]), *plain_breaks(values[:k], start), *plain_breaks(values[k:], start + k)]


def test_level_breaks():
    rng = np.random.default_rng(6)
    values = rng.normal(0, 1, 300) + np.repeat([0, 2, -1], 100)
    found = sorted(weather.level_breaks(values, 25.0))
    assert len(found) >= 2 and np.allclose(found, sorted(plain_breaks(values.tolist())))
    assert weather.level_breaks(np.full(50, 0.1), 25.0) == weather.level_breaks(values[:1], 25.0) == []


def test_station_break_points(spark):
    """Two years are 40 apart, so each day deviates by 20 from its mean; one station never changes."""
    days = spark.range(731).select(F.date_add(F.lit("2014-01-01").cast("date"), F.col("id").cast("int")).alias("d"))
    level = F.when(F.year("d") == 2015, F.lit(40.0)).otherwise(0.0)
    readings = days.crossJoin(spark.createDataFrame([("a",), ("b",)], "station string")).select(
        "station", F.date_format("d", "yyyyMMdd").alias("obs_date"),
        F.when(F.col("station") == "a", level + 1).otherwise(5.0).alias("t_max"),
        F.when(F.col("station") == "a", level - 1).otherwise(5.0).alias("t_min"))
    (found,) = weather.station_break_points(readings.where("obs_date < '20160101'")).collect()
    assert (found["station"], found["break_day"], found["shift"]) == ("a", dt.date(2015, 1, 1), 40.0)
