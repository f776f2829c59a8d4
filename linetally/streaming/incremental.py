"""Incremental batch merge of newly landed calls into per-caller STD minutes.

Each run reads the call lines that arrived after the previous run's cut-off,
drops line_ids an earlier run already merged, and adds what the rest changes.
Parts of the table folder:

- ``changes``: minutes and calls that each run adds per caller;
- ``seen``: line_ids merged by each run, also partitioned by ``line_id``
  range so a run reads only the ranges its new lines fall in;
- ``quarantine``: malformed lines met by each run;
- ``runs``: one row per committed run with its arrival cut-off, written last.

Every attempt at a run writes under an id of its own, which its ``runs`` row
names. Readers take only the attempts named there, so whatever a failed attempt
left behind is never read, also if the run is repeated with another cut-off.
A run writes only rows for callers with new calls, never the whole table.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.functions.times import elapsed_seconds, whole_minutes
from linetally.session import checkpoint_dir
from linetally.sources import parsers
from linetally.sources.landing import read_written
from linetally.streaming.batch_tables import id_range, not_seen


@dataclass(frozen=True)
class RunInfo:
    run: int
    cutoff: dt.datetime | None
    merged_calls: int


RUNS = "run int, attempt string, cutoff timestamp, merged_calls long"
SEEN = "line_id long, id_range long, attempt string"
CHANGES = "caller string, minutes long, calls long, attempt string"


def append_rows(df: DataFrame, path: str, *partitions: str) -> None:
    df.write.mode("append").partitionBy(*partitions).parquet(path)


def committed_rows(spark: SparkSession, table_dir: str, part: str, schema: str) -> DataFrame:
    """Rows of ``part`` that committed runs wrote."""
    runs = read_written(spark, f"{table_dir}/runs", RUNS).select("attempt")
    return read_written(spark, f"{table_dir}/{part}", schema).join(runs, "attempt", "left_semi")


def last_run(spark: SparkSession, table_dir: str) -> tuple[int, dt.datetime | None]:
    """Number and cut-off of the last committed run (0 and None before the first)."""
    row = read_written(spark, f"{table_dir}/runs", RUNS).agg(
        F.max_by("cutoff", "run").alias("cutoff"), F.max("run").alias("run")).first()
    return int(row["run"] or 0), row["cutoff"]


def current_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per-caller STD minutes and calls as of the last committed run."""
    if last_run(spark, table_dir)[0] == 0:
        raise ValueError(f"no committed run in {table_dir}")
    return committed_rows(spark, table_dir, "changes", CHANGES).groupBy("caller").agg(
        F.sum("minutes").alias("minutes"), F.sum("calls").alias("calls"))


def merge_new_calls(spark: SparkSession, landing: DataFrame, table_dir: str,
                    cutoff: dt.datetime | None = None) -> RunInfo:
    """Merge call lines that arrived after the last cut-off (up to ``cutoff``)."""
    previous, lower = last_run(spark, table_dir)
    run, attempt = previous + 1, uuid.uuid4().hex
    window = landing
    if lower is not None:
        window = window.where(F.col("arrived_at") > F.lit(lower))
    if cutoff is not None:
        window = window.where(F.col("arrived_at") <= F.lit(cutoff))
    new_cutoff = cutoff or window.agg(F.max("arrived_at")).first()[0] or lower

    seen = committed_rows(spark, table_dir, "seen", SEEN)
    parsed = parsers.call_records(not_seen(window, seen))
    calls = (parsed.rows.where(F.col("std"))
             .select("line_id", "caller",
                     whole_minutes(elapsed_seconds("start_ts", "end_ts")).alias("minutes")))
    # Stored, since the parts it is made of change below.
    checkpoint_dir(spark)
    fresh = calls.checkpoint()
    changes = fresh.groupBy("caller").agg(F.sum("minutes").cast("long").alias("minutes"),
                                          F.count(F.lit(1)).alias("calls"))
    tag = F.lit(attempt).alias("attempt")
    append_rows(fresh.select("line_id", id_range(), tag), f"{table_dir}/seen", "id_range", "attempt")
    append_rows(parsed.rejects.select("*", tag), f"{table_dir}/quarantine", "attempt")
    append_rows(changes.select("*", tag), f"{table_dir}/changes", "attempt")
    merged_calls = fresh.count()
    row = spark.createDataFrame([(run, attempt, new_cutoff, merged_calls)], RUNS)
    append_rows(row, f"{table_dir}/runs")
    return RunInfo(run, new_cutoff, merged_calls)
