"""Streaming and incremental jobs: many batches, restarts and redeliveries."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from linetally.plans import calls, listening, patients, weather, words
from linetally.sources import parsers
from linetally.sources.landing import read_table
from linetally.streaming import batch_tables, incremental
from linetally.streaming import jobs as streaming

from conftest import assert_same_rows, duck_for, sf_dir

# A made-up AES key for the tests; it protects nothing.
KEY = b"0123456789abcdef"


def fresh_dir() -> str:
    return tempfile.mkdtemp(prefix="linetally-stream-")


def land_files(folder: str, table: pa.Table, order: str, parts: int, first: int = 0) -> list[str]:
    """Write ``table`` sorted by ``order`` as ``parts`` files with rising modification times."""
    table = table.sort_by(order)
    size = max(1, -(-table.num_rows // parts))
    names = []
    for i in range(parts):
        chunk = table.slice(i * size, size)
        name = os.path.join(folder, f"part-{first + i:05d}.parquet")
        pq.write_table(chunk, name)
        stamp = 1_700_000_000 + first + i
        os.utime(name, (stamp, stamp))
        names.append(name)
    return names


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def run(spark, landing, paths, start):
    lines = streaming.landing_stream(spark, landing, max_files_per_trigger=1)
    streaming.await_all(start(lines, paths))


def test_word_count_survives_restart(spark):
    base = sf_dir("sf0.01")
    table = pq.read_table(os.path.join(base, "text_lines.parquet"))
    landing, out = fresh_dir(), streaming.StreamPaths(fresh_dir())
    half = table.num_rows // 2
    land_files(landing, table.slice(0, half), "line_id", 3)

    def start(s, p):
        return streaming.word_count_stream(s, p, available_now=True)

    run(spark, landing, out, start)
    land_files(landing, table.slice(half), "line_id", 3, first=3)
    run(spark, landing, out, start)
    expected = words.word_count(read_table(spark, base, "text_lines"))
    assert rows(streaming.read_word_count(spark, out)) == rows(expected)


def test_listener_activity_ignores_redeliveries_across_batches(spark):
    base = sf_dir("sf0.01")
    table = pq.read_table(os.path.join(base, "listen_lines.parquet"))
    landing, out = fresh_dir(), streaming.StreamPaths(fresh_dir())
    land_files(landing, table, "arrived_at", 4)
    # A second delivery of some lines, landing in a later batch after a restart.

    def start(s, p):
        return streaming.listener_activity_stream(s, p, available_now=True)

    run(spark, landing, out, start)
    land_files(landing, table.slice(0, 200), "arrived_at", 1, first=4)
    run(spark, landing, out, start)
    expected = listening.listener_activity(listening.events_of(spark, base))
    assert rows(streaming.read_listener_activity(spark, out)) == rows(expected)
    quarantined = streaming.read_quarantine(spark, out).select("line_id").distinct().count()
    landed = parsers.listen_events(read_table(spark, base, "listen_lines")).rejects.count()
    assert quarantined == landed


def test_heavy_callers_leave_when_total_drops(spark):
    t0 = dt.datetime(2026, 3, 1, 10, 0, 0)
    first = pa.table({"line_id": [1, 2], "arrived_at": [t0, t0],
                      "line": ["x|y|2026-03-01 10:00:00|2026-03-01 11:10:00|1",
                               "w|y|2026-03-01 10:00:00|2026-03-01 11:00:00|1"]})
    second = pa.table({"line_id": [3, 1], "arrived_at": [t0, t0],
                       "line": ["x|y|2026-03-01 12:20:00|2026-03-01 12:00:00|1",
                                "x|y|2026-03-01 10:00:00|2026-03-01 11:10:00|1"]})
    landing, out = fresh_dir(), streaming.StreamPaths(fresh_dir())

    def start(s, p):
        return streaming.heavy_callers_stream(s, p, available_now=True)

    land_files(landing, first, "line_id", 1)
    run(spark, landing, out, start)
    assert rows(streaming.read_heavy_callers(spark, out)) == [("w", 60), ("x", 70)]
    land_files(landing, second, "line_id", 1, first=1)
    run(spark, landing, out, start)
    assert rows(streaming.read_heavy_callers(spark, out)) == [("w", 60)]


def test_hourly_minutes_match_reference_sql_in_any_batching(spark):
    base = sf_dir("sf0.01")
    table = pq.read_table(os.path.join(base, "call_lines.parquet"))
    landing, out = fresh_dir(), streaming.StreamPaths(fresh_dir())
    land_files(landing, table, "arrived_at", 5)
    run(spark, landing, out,
        lambda s, p: streaming.hourly_std_minutes_stream(s, p, available_now=True))
    assert_same_rows(streaming.read_hourly_std_minutes(spark, out), duck_for(base),
                     streaming.HOURLY_STD_MINUTES_SQL)
    late = streaming.read_late_calls(spark, out)
    assert late.where("arrived_at < window_start + interval 3 hours").count() == 0
    closed = rows(streaming.closed_hourly_windows(spark, out))
    final = set(rows(streaming.read_hourly_std_minutes(spark, out)))
    assert closed and len(closed) == len(set(closed))
    # Every emitted window already holds its final value.
    assert set(closed) <= final


def test_append_streams_write_each_row_once(spark):
    base = sf_dir("sf0.01")
    landing, out = fresh_dir(), streaming.StreamPaths(fresh_dir())
    table = pq.read_table(os.path.join(base, "patient_lines.parquet"))
    land_files(landing, table.slice(0, 500), "line_id", 2)

    def start(s, p):
        return streaming.deidentify_stream(s, p, KEY, available_now=True)

    run(spark, landing, out, start)
    run(spark, landing, out, start)
    land_files(landing, table.slice(500), "line_id", 2, first=2)
    run(spark, landing, out, start)
    expected = patients.deidentify(parsers.patient_rows(read_table(spark, base, "patient_lines")).rows,
                                   KEY)
    assert rows(streaming.read_deidentified(spark, out)) == rows(expected)
    assert streaming.read_quarantine(spark, out).where("line is not null").count() == 0

    landing2, out2 = fresh_dir(), streaming.StreamPaths(fresh_dir())
    land_files(landing2, pq.read_table(os.path.join(base, "station_lines.parquet")), "line_id", 3)
    run(spark, landing2, out2,
        lambda s, p: streaming.hot_cold_days_stream(s, p, available_now=True))
    expected = weather.hot_cold_days(parsers.station_readings(
        read_table(spark, base, "station_lines")).rows)
    assert rows(streaming.read_hot_cold_days(spark, out2)) == rows(expected)


def test_incremental_merge_over_runs_and_a_failed_run(spark, monkeypatch):
    base = sf_dir("sf0.01")
    landing = read_table(spark, base, "call_lines")
    cuts = list(landing.selectExpr(
        "percentile_approx(arrived_at, array(0.3, 0.6))").first()[0])
    table_dir = os.path.join(fresh_dir(), "caller_minutes")
    first = incremental.merge_new_calls(spark, landing, table_dir, cutoff=cuts[0])
    assert first.run == 1

    # The second run fails after writing some of its parts, then is repeated.
    real_write = incremental.append_rows

    def failing_write(df, path, *partitions):
        if path.endswith("/runs"):
            raise RuntimeError("lost the run")
        real_write(df, path, *partitions)

    monkeypatch.setattr(incremental, "append_rows", failing_write)
    with pytest.raises(RuntimeError):
        incremental.merge_new_calls(spark, landing, table_dir, cutoff=cuts[1])
    monkeypatch.setattr(incremental, "append_rows", real_write)
    assert incremental.merge_new_calls(spark, landing, table_dir, cutoff=cuts[1]).run == 2

    # A late copy of an already merged line lands after the last cut-off.
    t_late = dt.datetime(2030, 1, 1)
    copy = landing.where("line_id <= 50")
    late_copy = copy.selectExpr("line_id", "line", f"timestamp'{t_late}' as arrived_at")
    assert incremental.merge_new_calls(spark, landing.unionByName(late_copy), table_dir).run == 3
    expected = calls.std_minutes_per_caller(calls.calls_of(spark, base))
    assert rows(incremental.current_table(spark, table_dir)) == rows(expected)


SUMS = batch_tables.Sums(("k string",), ("v long",))


def test_snapshots_keep_the_sums(spark, monkeypatch):
    monkeypatch.setattr(batch_tables, "SNAPSHOT_EVERY", 2)
    tables = batch_tables.BatchTables(spark, fresh_dir())
    assert rows(tables.sums(SUMS)) == [] and not tables.has(0)
    added = [[("a", 1), ("b", 2)], [("a", 4)], [("b", -2), ("c", 3)], [], [("b", 7)]]
    want = {}
    for batch_id, changes in enumerate(added):
        tables.add(batch_id, {"changes": spark.createDataFrame(changes, "k string, v long")}, SUMS)
        for k, v in changes:
            want[k] = want.get(k, 0) + v
        assert rows(tables.sums(SUMS)) == sorted(want.items()) and tables.has(batch_id)
    assert tables.rows("snapshots", SUMS.fields).select("batch_id").distinct().count() == 2


def test_failed_and_repeated_batches_change_nothing(spark, monkeypatch):
    """A batch that stops before its commit is repeated; one repeated after it is skipped."""
    base = sf_dir("sf0.01")
    landing, out = fresh_dir(), streaming.StreamPaths(fresh_dir())
    land_files(landing, pq.read_table(os.path.join(base, "call_lines.parquet")), "arrived_at", 3)
    commit, losses = batch_tables.BatchTables._commit, ["before", "after"]

    def failing_commit(self, batch_id, *row):
        if batch_id == 1 and losses[0] == "before":
            raise RuntimeError(losses.pop(0))
        commit(self, batch_id, *row)
        if batch_id == 2:
            raise RuntimeError(losses.pop(0))

    monkeypatch.setattr(batch_tables.BatchTables, "_commit", failing_commit)

    def start(s, p):
        return streaming.hourly_std_minutes_stream(s, p, available_now=True)

    for _ in range(2):
        with pytest.raises(StreamingQueryException):
            run(spark, landing, out, start)
    run(spark, landing, out, start)
    assert losses == []
    assert_same_rows(streaming.read_hourly_std_minutes(spark, out), duck_for(base),
                     streaming.HOURLY_STD_MINUTES_SQL)
    closed = rows(streaming.closed_hourly_windows(spark, out))
    assert closed and len(closed) == len(set(closed))


def test_streams_read_from_their_snapshots(spark, monkeypatch):
    monkeypatch.setattr(batch_tables, "SNAPSHOT_EVERY", 2)
    base = sf_dir("sf0.01")
    table = pq.read_table(os.path.join(base, "call_lines.parquet"))
    landing, out = fresh_dir(), streaming.StreamPaths(fresh_dir())
    land_files(landing, table, "arrived_at", 5)
    run(spark, landing, out,
        lambda s, p: streaming.heavy_callers_stream(s, p, available_now=True))
    assert os.path.isdir(os.path.join(out.root, "snapshots"))
    expected = calls.heavy_callers(calls.calls_of(spark, base))
    assert rows(streaming.read_heavy_callers(spark, out)) == rows(expected)


@pytest.mark.parametrize("parts", [1, 5])
def test_call_bursts_are_written_once_they_are_over(spark, parts):
    """However the landing is cut into batches, with lines delivered again in a later one."""
    table = pq.read_table(os.path.join(sf_dir("sf0.01"), "call_lines.parquet"))
    landing, out = fresh_dir(), streaming.StreamPaths(fresh_dir())
    land_files(landing, table, "arrived_at", parts)
    run(spark, landing, out, lambda s, p: streaming.call_bursts_stream(s, p, available_now=True))
    counted, late = {}, set()
    for r in calls.calls_of(spark, sf_dir("sf0.01")).where("start_ts is not null").collect():
        if r["arrived_at"] < r["start_ts"] + dt.timedelta(hours=2):
            counted.setdefault(r["caller"], []).append((r["start_ts"], r["callee"]))
        else:
            late.add(r["line_id"])
    want = []
    for caller, own in counted.items():
        burst = []
        for start, callee in [*sorted(own), (dt.datetime(9999, 1, 1), "")]:
            if burst and start - burst[-1][0] > dt.timedelta(minutes=5):
                if len(burst) > 1:
                    want.append((caller, burst[0][0], burst[-1][0], len(burst), len({c for _, c in burst})))
                burst = []
            burst.append((start, callee))
    assert rows(streaming.read_call_bursts(spark, out)) == sorted(want)
    assert {r["line_id"] for r in streaming.read_late_burst_calls(spark, out).collect()} == late
    over = streaming.read_call_bursts(spark, out, with_open=False).count()
    assert 0.9 * len(want) < over <= len(want)


def test_calls_are_counted_once_before_bursts_are_sought(spark, monkeypatch):
    """The search reads them more than once, so it gets stored rows. The second burst goes on over two batches."""
    at = dt.datetime(2026, 3, 1, 10)
    minutes = {1: 0, 2: 4, 3: 200, 4: 200, 5: 204, 6: 209, 7: 213}
    arrived = pa.array([at + dt.timedelta(minutes=m + 1) for m in minutes.values()], pa.timestamp("us", tz="UTC"))
    landed = pa.table({"line_id": list(minutes), "arrived_at": arrived,
                       "line": [f"x|{i % 3}|{at + dt.timedelta(minutes=m)}||0" for i, m in minutes.items()]})
    landing, out, plans = fresh_dir(), streaming.StreamPaths(fresh_dir()), []
    land_files(landing, landed, "line_id", 2)

    def watched(starts, *rest):
        plans.append(starts._jdf.queryExecution().executedPlan().toString())
        return calls.with_bursts(starts, *rest)

    monkeypatch.setattr(streaming, "with_bursts", watched)
    run(spark, landing, out, lambda s, p: streaming.call_bursts_stream(s, p, available_now=True))
    assert len(plans) == 2 and not any("Aggregate" in plan for plan in plans)
    first = ("x", at, at + dt.timedelta(minutes=4), 2, 2)
    assert rows(streaming.read_call_bursts(spark, out, with_open=False)) == [first]
    assert rows(streaming.read_call_bursts(spark, out)) == [
        first, ("x", at + dt.timedelta(minutes=200), at + dt.timedelta(minutes=213), 5, 3)]


def test_only_touched_ranges_of_seen_ids_are_read(spark):
    folder = fresh_dir() + "/seen"
    ids = spark.range(0, 100_000_000, 5_000_000).select(F.col("id").alias("line_id"))
    ids.select("line_id", batch_tables.id_range()).write.partitionBy("id_range").parquet(folder)
    seen = spark.read.parquet(folder)
    lines = spark.createDataFrame([(35_000_000, "old"), (42_000_001, "new")], "line_id long, line string")
    fresh = batch_tables.not_seen(lines, seen)
    assert rows(fresh) == [(42_000_001, "new")]
    plan = fresh._jdf.queryExecution().executedPlan().toString()
    assert "(id_range#" in plan.split("PartitionFilters")[1] and ">= 3" in plan and "<= 4" in plan


def test_a_first_batch_is_not_searched_for_seen_lines(spark):
    lines = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "line_id long, line string")
    assert batch_tables.not_seen(lines, spark.createDataFrame([], "line_id long, id_range long")) is lines


def test_hourly_sums_of_a_batch_are_kept_until_it_is_written(spark, monkeypatch):
    """They go to two tables."""
    landing, out, sums = fresh_dir(), streaming.StreamPaths(fresh_dir()), []
    table = pq.read_table(os.path.join(sf_dir("sf0.001"), "call_lines.parquet"))
    land_files(landing, table, "arrived_at", 2)
    add = batch_tables.BatchTables.add

    def watched_add(self, batch_id, tables, *rest):
        sums.append((tables["changes"], tables["changes"].storageLevel.useMemory))
        add(self, batch_id, tables, *rest)

    monkeypatch.setattr(batch_tables.BatchTables, "add", watched_add)
    run(spark, landing, out, lambda s, p: streaming.hourly_std_minutes_stream(s, p, available_now=True))
    assert [(kept, df.storageLevel.useMemory) for df, kept in sums] == [(True, False)] * 2


# Made-up lines for the tests, by table.
LINES = {
    "call_lines": ["1|2|2026-03-01 10:00:00|2026-03-01 11:30:00|1", "1|3|2026-03-01 10:04:00|2026-03-01 10:05:00|0"],
    "patient_lines": ["1,Ann,,,,,F,Flu,60", "2,Bob,,,,,M,Flu,70"],
    "station_lines": ["WS1 20160410 0 0 0 0 41.8 30.0", "WS1 20160411 0 0 0 0 20.0 9.5"],
    "listen_lines": ["7|20|1|0|1", "7|21|0|1|0"],
    "text_lines": ["a b", "b"],
}
AT_TEN = dt.datetime(2026, 3, 1, 10)


@pytest.mark.parametrize("layout", ["file", "folder"])
@pytest.mark.parametrize("table, job, expected", [
    ("call_lines", streaming.run_streaming_call_bursts, [("1", AT_TEN, AT_TEN + dt.timedelta(minutes=4), 2, 2)]),
    ("patient_lines", lambda s, d: streaming.run_streaming_deidentify_patients(s, d, KEY).select("line_id"), [(1,), (2,)]),
    ("call_lines", streaming.run_streaming_heavy_callers, [("1", 90)]),
    ("station_lines", streaming.run_streaming_hot_cold_days, [("04-10-2016", "Hot Day"), ("04-11-2016", "Cold Day")]),
    ("call_lines", streaming.run_streaming_hourly_std_minutes, [("1", AT_TEN, 1, 90)]),
    ("listen_lines", streaming.run_streaming_listener_activity, [(7, 1, 1, 2, 1)]),
    ("text_lines", streaming.run_streaming_word_count, [("a", 1), ("b", 2)]),
])
def test_tables_are_streamed_from_one_file_or_a_folder_of_files(spark, table, job, expected, layout):
    base = fresh_dir()
    landed = pa.table({"line_id": [1, 2], "line": LINES[table],
                       "arrived_at": pa.array([AT_TEN + dt.timedelta(hours=1)] * 2, pa.timestamp("us", tz="UTC"))})
    if layout == "file":
        pq.write_table(landed, f"{base}/{table}.parquet")
    else:
        os.mkdir(f"{base}/{table}.parquet")
        land_files(f"{base}/{table}.parquet", landed, "line_id", 2)
    assert rows(job(spark, base)) == expected
