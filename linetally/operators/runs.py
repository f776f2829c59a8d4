"""Runs of consecutive calendar days (gaps and islands)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def longest_day_runs(days: DataFrame, key: str, day: str) -> DataFrame:
    """Per ``key``: distinct days, longest run of consecutive days and its start.

    ``days`` holds (key, day) rows, repeats allowed. Days are reduced to
    distinct dates first, so a key costs at most one row per calendar day
    whatever its share of the input. Within a run, day number minus the day's
    position is constant, which labels the runs; the earliest of the longest
    runs is reported.
    """
    distinct_days = days.select(key, day).where(F.col(day).isNotNull()).distinct()
    w = Window.partitionBy(key).orderBy(day)
    islands = distinct_days.withColumn(
        "_island", F.date_sub(F.col(day), F.row_number().over(w).cast("int")))
    runs = islands.groupBy(key, "_island").agg(
        F.count(F.lit(1)).cast("int").alias("run_length"), F.min(day).alias("run_start"))
    best = runs.groupBy(key).agg(
        F.sum("run_length").cast("long").alias("days"),
        # Longest run first; among equals, the largest negated start is the earliest.
        F.max(F.struct(F.col("run_length"), (-F.unix_date("run_start")).alias("_neg"))
              ).alias("_best"),
    )
    return best.select(key, "days",
                       F.col("_best.run_length").alias("longest_run"),
                       F.date_from_unix_date(-F.col("_best._neg")).alias("run_start"))
