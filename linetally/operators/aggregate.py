"""Keyed aggregates.

All of these are one ``groupBy().agg()``: Spark aggregates each partition
before the shuffle, so a key that holds a large share of the rows costs one
partial row per task, not one row per input row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Keys = str | Sequence[str]


def _keys(keys: Keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def count_by(df: DataFrame, keys: Keys, name: str = "n") -> DataFrame:
    """Rows per key."""
    return df.groupBy(*_keys(keys)).agg(F.count(F.lit(1)).alias(name))


def sum_by(df: DataFrame, keys: Keys, value: str, name: str | None = None) -> DataFrame:
    """64-bit sum of an integral column per key."""
    return df.groupBy(*_keys(keys)).agg(F.sum(F.col(value).cast("long")).alias(name or value))


def maximum_by(df: DataFrame, keys: Keys, value: str, name: str | None = None) -> DataFrame:
    """Largest value per key (nulls ignored)."""
    return df.groupBy(*_keys(keys)).agg(F.max(value).alias(name or value))


def mean_by(df: DataFrame, keys: Keys, value: str, name: str | None = None) -> DataFrame:
    """Arithmetic mean in double precision per key."""
    return df.groupBy(*_keys(keys)).agg(F.avg(F.col(value).cast("double")).alias(name or value))


def totals_by(df: DataFrame, keys: Keys, measures: Mapping[str, Column | str],
              count_name: str | None = None, order: Sequence[str] | None = None) -> DataFrame:
    """Several 64-bit sums and, optionally, a row count in one pass.

    ``order`` fixes the output column order after the keys.
    """
    aggs = {name: F.sum(F.col(c).cast("long") if isinstance(c, str) else c.cast("long")).alias(name)
            for name, c in measures.items()}
    if count_name:
        aggs[count_name] = F.count(F.lit(1)).alias(count_name)
    names = list(order) if order else list(aggs)
    return df.groupBy(*_keys(keys)).agg(*[aggs[n] for n in names])


def having_at_least(df: DataFrame, measure: str, threshold: int | float) -> DataFrame:
    """Keep groups whose measure is at least ``threshold`` (inclusive)."""
    return df.filter(F.col(measure) >= F.lit(threshold))


def exact_median_by(df: DataFrame, key: str, value: str,
                    count_name: str = "n", median_name: str = "median") -> DataFrame:
    """Exact median per key, with the number of values.

    Values are first reduced to (key, value, multiplicity), so repeated values
    cost one row. A running count over each key's sorted distinct values then
    locates the middle one or two values: the median is the middle value for
    an odd count and the mean of the two middle values for an even count.
    The running count is computed without gathering any key into one task
    (see ``running_total_within``). Null values are ignored.
    """
    from linetally.operators.rank import running_total_within

    counted = (df.filter(F.col(value).isNotNull())
               .groupBy(key, value).agg(F.count(F.lit(1)).alias("_m")))
    ranked = (running_total_within(counted, key, value, "_m", "_upto", "_total")
              .withColumn("_from", F.col("_upto") - F.col("_m") + 1))
    lo = F.floor((F.col("_total") + 1) / 2)
    hi = F.floor(F.col("_total") / 2) + 1
    covers_lo = (F.col("_from") <= lo) & (lo <= F.col("_upto"))
    covers_hi = (F.col("_from") <= hi) & (hi <= F.col("_upto"))
    return (ranked.filter(covers_lo | covers_hi)
            .groupBy(key)
            .agg(F.max("_total").alias(count_name),
                 F.max(F.when(covers_lo, F.col(value))).alias("_lo"),
                 F.max(F.when(covers_hi, F.col(value))).alias("_hi"))
            .select(key, F.col(count_name).cast("long").alias(count_name),
                    ((F.col("_lo") + F.col("_hi")) / 2).cast("double").alias(median_name)))
