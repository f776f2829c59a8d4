"""Approximate aggregates with bounded memory per group.

- Distinct counts per group use HyperLogLog sketches (``hll_sketch_agg``). A sketch
  lists the values of a small group and counts them almost exactly; only a large
  group takes the 2^14 registers that keep the standard error below 1 %. A large
  group's estimate can differ a little with the partitioning.
- The distinct count of a whole table uses HyperLogLog++
  (``approx_count_distinct``), whose estimate is the same for any partitioning. Its
  registers are always all there, which is nothing for one group.
- Quantiles use Spark's Greenwald-Khanna summary (``percentile_approx``),
  whose rank error is at most ``1 / accuracy`` of the group's size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOG2_REGISTERS = 14
DEFAULT_ACCURACY = 1000


def approx_distinct(column: str, log2_registers: int = LOG2_REGISTERS) -> Column:
    """Estimated number of distinct values; nulls do not count."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, F.lit(log2_registers)))


def approx_distinct_overall(column: str, rsd: float = 0.01) -> Column:
    """Estimated number of distinct values of a whole table; nulls do not count."""
    return F.approx_count_distinct(column, rsd=rsd)


def approx_quantiles_by(df: DataFrame, key: str, value: str, quantiles: Sequence[float],
                        names: Sequence[str], count_name: str = "n",
                        accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Exact count and approximate quantiles of ``value`` per ``key``."""
    qs = F.percentile_approx(value, list(quantiles), accuracy)
    out = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name), qs.alias("_q"))
    return out.select(key, F.col(count_name).cast("long"),
                      *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
