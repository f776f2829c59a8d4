"""Joins on keys that may hold a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_hubs(edges: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Inner join in which a ``key`` holding many ``edges`` may be split over tasks.

    Adaptive execution splits a skewed join only if both sides are shuffled for
    the join itself. ``lookup`` usually comes out of an aggregation by ``key``
    and would keep that partitioning; a second key, which follows from the
    first, makes it be dealt again. It has one row per key, so this is cheap.
    """
    second = F.pmod(F.xxhash64(key), F.lit(2))
    return (edges.withColumn("_second", second)
            .join(lookup.withColumn("_second", second), [key, "_second"]).drop("_second"))
