"""Structured Streaming versions of the jobs.

Every stream reads a landing folder of Parquet files with the file source;
files are taken in arrival (modification time) order, optionally a few per
micro-batch. Progress lives in the query's checkpoint folder, so a stopped or
failed job restarts where it left off, and the file source never hands a file
over twice.

A job is one stream. Each micro-batch is parsed once, with the parsers and
measures of the batch jobs, and everything it gives (results, late rows, malformed
lines) is committed together through ``batch_tables``. Where lines can be
delivered twice, the job also keeps the ids it has taken, exactly and for good,
in a table partitioned by id range; a batch reads only the ranges that its own
lines fall in.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linetally.functions.text import corpus_tokens
from linetally.functions.times import elapsed_seconds, utc_hour_start, whole_minutes
from linetally.operators.joins import join_hubs
from linetally.plans import weather
from linetally.plans.calls import BURST_GAP_SECONDS, CALL_RECORDS_SQL, MIN_MINUTES, with_bursts
from linetally.plans.patients import deidentify
from linetally.session import checkpoint_dir
from linetally.sources import parsers
from linetally.streaming.batch_tables import BatchTables, Sums, id_range, not_seen

WORD_COUNTS = Sums(("word string",), ("n long",))
LISTENER_TOTALS = Sums(("user_id int",), ("shared long", "radio long", "total long", "skipped long"))
CALLER_MINUTES = Sums(("caller string",), ("minutes long",))
# ``day`` counts days since 1970 and lets a reader skip the files of other days.
HOURLY_MINUTES = Sums(("caller string", "window_start timestamp", "day long"),
                      ("calls long", "minutes long"), parts=("day",))
DAY_LABELS = "day string, label string"
PATIENT_RECORDS = "line_id long, record string"
REJECTS = "line_id long, line string, reason string"
LATE_CALLS = ("line_id long, caller string, window_start timestamp, arrived_at timestamp, "
              "minutes long")
LATE_BURST_CALLS = ("line_id long, caller string, callee string, start_ts timestamp, "
                    "arrived_at timestamp")
OPEN_CALLS = "caller string, callee string, at long, n long"
BURSTS = "caller string, burst_start timestamp, burst_end timestamp, calls long, callees long"
CLOSED_WINDOWS = "caller string, window_start timestamp, calls long, minutes long"

# Hourly windows accept a call until the window's end plus this lateness.
WINDOW_SECONDS = 3_600
ALLOWED_LATENESS_SECONDS = 7_200


@dataclass(frozen=True)
class StreamPaths:
    """The folder where a streaming job keeps its tables and its progress."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"


def landing_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of a landing folder, schema taken from the files."""
    schema = spark.read.option("pathGlobFilter", file_glob).parquet(folder).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def table_stream(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Stream a landing table, which is one Parquet file or a folder of them.

    The file source takes a plain path for a folder, so the path is given as a pattern.
    """
    return landing_stream(spark, f"{base_dir.rstrip('/')}/{name}.parque[t]", "*")


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for every query of a job (use with ``available_now=True``)."""
    for q in queries:
        q.awaitTermination()


def _start(lines: DataFrame, paths: StreamPaths, available_now: bool,
           take: Callable[[DataFrame, int, BatchTables], None]) -> list[StreamingQuery]:
    """Hand every batch that is not yet committed to ``take``."""
    def each(batch: DataFrame, batch_id: int) -> None:
        tables = BatchTables(batch.sparkSession, paths.root)
        if not tables.has(batch_id):
            take(batch, batch_id, tables)

    writer = lines.writeStream.foreachBatch(each).option("checkpointLocation", paths.checkpoint)
    return [(writer.trigger(availableNow=True) if available_now else writer).start()]


def _parsed_stream(lines: DataFrame, paths: StreamPaths, available_now: bool,
                   parse: Callable[[DataFrame], parsers.Parsed],
                   results: Callable[[parsers.Parsed, BatchTables], Mapping[str, DataFrame]],
                   sums: Sums | None = None, redelivered: bool = False) -> list[StreamingQuery]:
    """Parse each batch once; write its ``results`` and its malformed lines.

    ``redelivered`` tells that lines can come again: then only those with a new
    ``line_id`` are taken. ``results`` may persist a table that it makes others of.
    """
    def take(batch: DataFrame, batch_id: int, tables: BatchTables) -> None:
        if redelivered:
            seen = tables.rows("seen", "line_id long, id_range long").drop("batch_id")
            batch = not_seen(batch, seen)
        parsed = parse(batch)
        parsed.lines.persist()
        written = {}
        try:
            written = {**results(parsed, tables), "quarantine": parsed.rejects}
            if redelivered:
                written["seen"] = parsed.lines.select("line_id", id_range())
            tables.add(batch_id, written, sums, {"seen": ("id_range",)})
        finally:
            for rows in (*written.values(), parsed.lines):
                rows.unpersist()

    return _start(lines, paths, available_now, take)


def read_quarantine(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The malformed lines that a job has met (``line_id``, ``line``, ``reason``)."""
    return BatchTables(spark, paths.root).rows("quarantine", REJECTS).drop("batch_id")


def word_count_stream(lines: DataFrame, paths: StreamPaths,
                      available_now: bool = False) -> list[StreamingQuery]:
    """Word counts kept current as corpus lines arrive."""
    def take(batch: DataFrame, batch_id: int, tables: BatchTables) -> None:
        counts = (batch.select(F.explode(corpus_tokens("line")).alias("word"))
                  .groupBy("word").agg(F.count(F.lit(1)).alias("n")))
        tables.add(batch_id, {"changes": counts}, WORD_COUNTS)

    return _start(lines, paths, available_now, take)


def read_word_count(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return BatchTables(spark, paths.root).sums(WORD_COUNTS)


def listener_activity_stream(lines: DataFrame, paths: StreamPaths,
                             available_now: bool = False) -> list[StreamingQuery]:
    """Per-user listening totals, each line_id counted once across restarts."""
    def results(parsed: parsers.Parsed, tables: BatchTables) -> dict[str, DataFrame]:
        return {"changes": parsed.rows.groupBy("user_id").agg(
            F.sum(F.col("shared").cast("long")).alias("shared"),
            F.sum(F.col("radio").cast("long")).alias("radio"),
            F.count(F.lit(1)).alias("total"),
            F.sum(F.col("skipped").cast("long")).alias("skipped"))}

    return _parsed_stream(lines, paths, available_now, parsers.listen_events, results,
                          LISTENER_TOTALS, redelivered=True)


def read_listener_activity(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return BatchTables(spark, paths.root).sums(LISTENER_TOTALS)


def heavy_callers_stream(lines: DataFrame, paths: StreamPaths,
                         available_now: bool = False) -> list[StreamingQuery]:
    """STD minutes per caller kept current, for ``read_heavy_callers``."""
    def results(parsed: parsers.Parsed, tables: BatchTables) -> dict[str, DataFrame]:
        return {"changes": parsed.rows.where(F.col("std"))
                .select("caller", whole_minutes(elapsed_seconds("start_ts", "end_ts"))
                        .alias("minutes"))
                .groupBy("caller").agg(F.sum("minutes").alias("minutes"))}

    return _parsed_stream(lines, paths, available_now, parsers.call_records, results,
                          CALLER_MINUTES, redelivered=True)


def read_heavy_callers(spark: SparkSession, paths: StreamPaths,
                       min_minutes: int = MIN_MINUTES) -> DataFrame:
    """The heavy callers; one that falls below the bar is no longer among them."""
    return BatchTables(spark, paths.root).sums(CALLER_MINUTES).where(
        F.col("minutes") >= F.lit(min_minutes))


def deidentify_stream(lines: DataFrame, paths: StreamPaths, key: bytes | str,
                      available_now: bool = False) -> list[StreamingQuery]:
    """Encrypted patient records appended exactly once; rejects without content."""
    return _parsed_stream(lines, paths, available_now, parsers.patient_rows,
                          lambda parsed, _: {"result": deidentify(parsed.rows, key)})


def read_deidentified(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return BatchTables(spark, paths.root).rows("result", PATIENT_RECORDS).drop("batch_id")


def hot_cold_days_stream(lines: DataFrame, paths: StreamPaths,
                         available_now: bool = False) -> list[StreamingQuery]:
    """Hot and cold day labels appended as observation lines arrive."""
    return _parsed_stream(lines, paths, available_now, parsers.station_readings,
                          lambda parsed, _: {"result": weather.hot_cold_days(parsed.rows)})


def read_hot_cold_days(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return BatchTables(spark, paths.root).rows("result", DAY_LABELS).drop("batch_id")


def _deadline() -> Column:
    """Microseconds since 1970 from which on a window takes no more calls."""
    return F.unix_micros("window_start") + F.lit(
        (WINDOW_SECONDS + ALLOWED_LATENESS_SECONDS) * 1_000_000)


def _day(micros: Column) -> Column:
    return F.floor(micros / F.lit(86_400_000_000)).cast("long")


def hourly_std_minutes_stream(lines: DataFrame, paths: StreamPaths,
                              available_now: bool = False) -> list[StreamingQuery]:
    """STD minutes per caller and UTC hour of call start, late calls set aside.

    A call counts only if it arrived before its window's end plus the allowed
    lateness; the rule is per row, so the result does not depend on how the
    stream is cut into batches. Excluded calls go to ``late``.

    Calls land in arrival order, so all later ones arrive no earlier than the
    latest arrival so far (the horizon). A window whose deadline lies at or before
    it can take no more calls. Each batch adds to ``closed`` the windows between the
    previous horizon and its own, so every window is there once, with its final value.
    """
    def results(parsed: parsers.Parsed, tables: BatchTables) -> dict[str, DataFrame]:
        calls = (parsed.rows.where(F.col("std"))
                 .withColumn("window_start", utc_hour_start("start_ts"))
                 .withColumn("minutes", whole_minutes(elapsed_seconds("start_ts", "end_ts"))))
        late = F.unix_micros("arrived_at") >= _deadline()
        changes = (calls.where(~late)
                   .groupBy("caller", "window_start",
                            _day(F.unix_micros("window_start")).alias("day"))
                   .agg(F.count(F.lit(1)).alias("calls"), F.sum("minutes").alias("minutes"))
                   .persist())
        written = {"changes": changes, "late": calls.where(late).select(
            "line_id", "caller", "window_start", "arrived_at", "minutes")}
        before = tables.rows("horizons", "horizon long").agg(F.max("horizon")).first()[0]
        latest = parsed.lines.agg(F.max(F.unix_micros("arrived_at"))).first()[0]
        if latest is not None and (before is None or latest > before):
            lag = (WINDOW_SECONDS + ALLOWED_LATENESS_SECONDS) * 1_000_000
            closing = (_deadline() <= latest) & (F.col("day") <= _day(F.lit(latest - lag)))
            if before is not None:
                closing &= (_deadline() > before) & (F.col("day") >= _day(F.lit(before - lag)))
            written["closed"] = tables.sums(HOURLY_MINUTES, changes).where(closing).drop("day")
            written["horizons"] = tables.spark.range(1).select(F.lit(latest).alias("horizon"))
        return written

    return _parsed_stream(lines, paths, available_now, parsers.call_records, results,
                          HOURLY_MINUTES, redelivered=True)


def read_hourly_std_minutes(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return BatchTables(spark, paths.root).sums(HOURLY_MINUTES).drop("day")


def read_late_calls(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Calls left out because they arrived too late for their window."""
    return BatchTables(spark, paths.root).rows("late", LATE_CALLS).drop("batch_id")


def closed_hourly_windows(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Windows emitted as final: they can no longer change."""
    return BatchTables(spark, paths.root).rows("closed", CLOSED_WINDOWS).drop("batch_id")


def _bursts(marked: DataFrame) -> DataFrame:
    """The bursts of at least two calls, in the columns of ``BURSTS``."""
    return (marked.groupBy("caller", "burst")
            .agg(F.max("at").alias("last"), F.sum("n").alias("calls"), F.count_distinct("callee").alias("callees"))
            .where(F.col("calls") > 1)
            .select("caller", F.timestamp_seconds("burst").alias("burst_start"),
                    F.timestamp_seconds("last").alias("burst_end"), "calls", "callees"))


def call_bursts_stream(lines: DataFrame, paths: StreamPaths, available_now: bool = False,
                       gap_seconds: int = BURST_GAP_SECONDS) -> list[StreamingQuery]:
    """Bursts of calls that a number places in quick succession, each written once it is over.

    A call counts if it arrives less than the allowed lateness after its start; others go to
    ``late``. Calls land in arrival order, so once the latest arrival lies further than the
    lateness and the gap after a burst's end, no call can join it any more. Only calls of
    bursts that are not over are carried from batch to batch.
    """
    def results(parsed: parsers.Parsed, tables: BatchTables) -> dict[str, DataFrame]:
        calls = parsed.rows.where(F.col("start_ts").isNotNull())
        late = F.unix_micros("arrived_at") >= F.unix_micros("start_ts") + ALLOWED_LATENESS_SECONDS * 1_000_000
        new = calls.where(~late).select("caller", "callee", F.unix_seconds("start_ts").alias("at"),
                                        F.lit(1).cast("long").alias("n"))
        # Stored, since bursts are found from the moments of these calls and then joined with them.
        checkpoint_dir(tables.spark)
        held = (tables.newest("open", OPEN_CALLS).unionByName(new)
                .groupBy("caller", "callee", "at").agg(F.sum("n").alias("n")).checkpoint())
        marked = with_bursts(held, gap_seconds).checkpoint()
        before = tables.rows("horizons", "horizon long").agg(F.max("horizon")).first()[0]
        latest = parsed.lines.agg(F.max(F.unix_micros("arrived_at"))).first()[0]
        horizon = max((h for h in (before, latest) if h is not None), default=0)

        def over(last: Column) -> Column:
            return (last + gap_seconds + ALLOWED_LATENESS_SECONDS) * 1_000_000 <= horizon

        # A burst can go on if any of its calls is that recent; the first of these began at ``since``.
        burst = F.struct("caller", "burst").alias("_burst")
        going = marked.where(~over(F.col("at"))).select(burst).distinct()
        since = going.agg(F.min("_burst.burst")).first()[0]
        still_open = join_hubs(marked.where(F.col("burst") >= F.lit(since)).select("*", burst), going, "_burst")
        return {"bursts": _bursts(marked).where(over(F.unix_seconds("burst_end"))),
                "open": still_open.select("caller", "callee", "at", "n"),
                "late": calls.where(late).select("line_id", "caller", "callee", "start_ts", "arrived_at"),
                "horizons": tables.spark.range(1).select(F.lit(horizon).cast("long").alias("horizon"))}

    return _parsed_stream(lines, paths, available_now, parsers.call_records, results, redelivered=True)


def read_call_bursts(spark: SparkSession, paths: StreamPaths, with_open: bool = True,
                     gap_seconds: int = BURST_GAP_SECONDS) -> DataFrame:
    """The bursts that are over and, ``with_open``, what is known of the others."""
    tables = BatchTables(spark, paths.root)
    over = tables.rows("bursts", BURSTS).drop("batch_id")
    return over.unionByName(_bursts(with_bursts(tables.newest("open", OPEN_CALLS), gap_seconds))
                            ) if with_open else over


def read_late_burst_calls(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Calls that arrived too late to count for a burst."""
    return BatchTables(spark, paths.root).rows("late", LATE_BURST_CALLS).drop("batch_id")


# Jobs bound to a folder of landing tables: each streams the named table to
# completion into a fresh folder under the session's checkpoint folder and
# returns the result table.

def _run(spark: SparkSession, base_dir: str, table: str, name: str, start) -> StreamPaths:
    from linetally.session import scratch_path

    paths = StreamPaths(scratch_path(spark, name))
    await_all(start(table_stream(spark, base_dir, table), paths))
    return paths


def run_streaming_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    paths = _run(spark, base_dir, "text_lines", "streaming-word-count",
                 lambda s, p: word_count_stream(s, p, available_now=True))
    return read_word_count(spark, paths)


def run_streaming_listener_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    paths = _run(spark, base_dir, "listen_lines", "streaming-listener-activity",
                 lambda s, p: listener_activity_stream(s, p, available_now=True))
    return read_listener_activity(spark, paths)


def run_streaming_heavy_callers(spark: SparkSession, base_dir: str) -> DataFrame:
    paths = _run(spark, base_dir, "call_lines", "streaming-heavy-callers",
                 lambda s, p: heavy_callers_stream(s, p, available_now=True))
    return read_heavy_callers(spark, paths)


def run_streaming_deidentify_patients(spark: SparkSession, base_dir: str,
                                      key: bytes) -> DataFrame:
    paths = _run(spark, base_dir, "patient_lines", "streaming-deidentify",
                 lambda s, p: deidentify_stream(s, p, key, available_now=True))
    return read_deidentified(spark, paths)


def run_streaming_hot_cold_days(spark: SparkSession, base_dir: str) -> DataFrame:
    paths = _run(spark, base_dir, "station_lines", "streaming-hot-cold-days",
                 lambda s, p: hot_cold_days_stream(s, p, available_now=True))
    return read_hot_cold_days(spark, paths)


def run_streaming_hourly_std_minutes(spark: SparkSession, base_dir: str) -> DataFrame:
    paths = _run(spark, base_dir, "call_lines", "streaming-hourly-std-minutes",
                 lambda s, p: hourly_std_minutes_stream(s, p, available_now=True))
    return read_hourly_std_minutes(spark, paths)


def run_streaming_call_bursts(spark: SparkSession, base_dir: str) -> DataFrame:
    paths = _run(spark, base_dir, "call_lines", "streaming-call-bursts",
                 lambda s, p: call_bursts_stream(s, p, available_now=True))
    return read_call_bursts(spark, paths)


def run_incremental_caller_minutes_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """One merge run of everything landed so far into a fresh table."""
    from linetally.session import scratch_path
    from linetally.sources.landing import read_table
    from linetally.streaming.incremental import current_table, merge_new_calls

    table_dir = scratch_path(spark, "caller-minutes")
    merge_new_calls(spark, read_table(spark, base_dir, "call_lines"), table_dir)
    return current_table(spark, table_dir)


# Reference SQL (DuckDB) over the landing tables, used by the tests.

HOURLY_STD_MINUTES_SQL = f"""
with c as ({CALL_RECORDS_SQL}),
w as (select caller, time_bucket(interval '1 hour', start_ts) as window_start, arrived_at,
             trunc((epoch(end_ts) - epoch(start_ts)) / 60)::bigint as minutes
      from c where std)
select caller, window_start, count(*)::bigint as calls, sum(minutes)::bigint as minutes
from w
where epoch_us(arrived_at) < epoch_us(window_start)
      + ({WINDOW_SECONDS + ALLOWED_LATENESS_SECONDS}::bigint * 1000000)
group by 1, 2
"""
