"""Ordering operators: global ranks, orders within keys, and top-k.

``global_rank`` numbers every row of a large result in a total order without
moving all rows to one partition. It range-partitions and sorts the rows,
tags each row with its partition and position, materialises that once, counts
rows per partition (a table with one row per partition), turns the counts into
offsets and adds them back with a broadcast of that small table.

``running_total_within`` and ``previous_within`` apply the same idea inside
each key: rows are range-partitioned on (key, order), so a key holding a
large share of the rows spans many tasks, and each task's slice of a key is
stitched to the slices before it through a table with at most one row per
(partition, key). No window ever spans a whole key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linetally.session import checkpoint_dir

_PARTITION_SHIFT = 33  # monotonically_increasing_id keeps the partition above bit 33


def global_rank(df: DataFrame, order: Sequence[Column | str], name: str = "rank") -> DataFrame:
    """Add a 1-based ``name`` column giving each row's position in ``order``.

    ``order`` must be a total order (no ties) for ranks to be unique. The
    result is materialised in the session's checkpoint folder, so it is
    computed once even though it is read twice.
    """
    checkpoint_dir(df.sparkSession)
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    tagged = (df.repartitionByRange(*cols).sortWithinPartitions(*cols)
              .withColumn("_mid", F.monotonically_increasing_id())
              .withColumn("_part", F.shiftright("_mid", _PARTITION_SHIFT))
              .checkpoint(eager=True))
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"),
                                        F.min("_mid").alias("_first"))
    # One row per partition, so a single-partition window here is bounded.
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(F.sum("_size").over(Window.orderBy("_part").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)))
    ranked = tagged.join(F.broadcast(offsets.select("_part", "_offset", "_first")), "_part")
    return ranked.withColumn(
        name, (F.col("_offset") + (F.col("_mid") - F.col("_first")) + 1).cast("long")
    ).drop("_part", "_mid", "_offset", "_first")


def running_total_within(df: DataFrame, key: str, order: str, weight: str,
                         name: str = "running_total", total_name: str = "group_total"
                         ) -> DataFrame:
    """Add each row's running sum of ``weight`` within its ``key``, in ``order``.

    Also adds the key's ``total_name``. No key is ever handled by one task:
    rows are range-partitioned on (key, order), so a key holding a large share
    of the rows spans many partitions. Each partition computes local running
    sums for its slice of a key; a table with one row per (partition, key)
    turns slice sizes into offsets, and a key has at most one such row per
    partition. ``order`` must be unique within a key (pre-aggregate repeats
    into ``weight``).
    """
    checkpoint_dir(df.sparkSession)
    tagged = (df.repartitionByRange(key, order).sortWithinPartitions(key, order)
              .withColumn("_part", F.spark_partition_id())
              .checkpoint(eager=True))
    local = tagged.withColumn("_local", F.sum(weight).over(
        Window.partitionBy("_part", key).orderBy(order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    slices = tagged.groupBy("_part", key).agg(F.sum(weight).alias("_size"))
    offsets = (slices
               .withColumn("_offset", F.coalesce(F.sum("_size").over(
                   Window.partitionBy(key).orderBy("_part")
                   .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
               .withColumn(total_name, F.sum("_size").over(Window.partitionBy(key))))
    return (local.join(offsets.select("_part", key, "_offset", total_name), ["_part", key])
            .withColumn(name, F.col("_offset") + F.col("_local"))
            .drop("_part", "_local", "_offset"))


def previous_within(df: DataFrame, key: str, order: str, name: str = "previous",
                    keep_part: bool = False) -> DataFrame:
    """Add the previous ``order`` value within each ``key`` (null for the first row).

    As in ``running_total_within``, rows are range-partitioned on
    (key, order), so a key holding a large share of the rows is spread over
    many tasks. Each partition takes the previous value inside its own slice
    of a key; the first row of a slice gets the last value of the key's
    preceding slice from a table with one row per (partition, key). Equal
    ``order`` values are fine: their gap is zero whichever comes first. ``keep_part`` keeps
    the column ``_part`` that names a row's slice, for ``latest_within``.
    """
    checkpoint_dir(df.sparkSession)
    tagged = (df.repartitionByRange(key, order).sortWithinPartitions(key, order)
              .withColumn("_part", F.spark_partition_id())
              .checkpoint(eager=True))
    local = tagged.withColumn("_local", F.lag(order).over(
        Window.partitionBy("_part", key).orderBy(order)))
    slices = tagged.groupBy("_part", key).agg(F.max(order).alias("_last"))
    carried = slices.withColumn("_carried", F.lag("_last").over(
        Window.partitionBy(key).orderBy("_part")))
    return (local.join(carried.select("_part", key, "_carried"), ["_part", key])
            .withColumn(name, F.coalesce("_local", "_carried"))
            .drop("_local", "_carried", *([] if keep_part else ["_part"])))


def latest_within(df: DataFrame, key: str, order: Sequence[str], value: str, name: str = "latest",
                  has_part: bool = False) -> DataFrame:
    """Add the last ``value`` that is not null among a ``key``'s rows up to each one, in ``order``.

    Rows are spread like those of ``previous_within``, so a key may span many tasks. With
    ``has_part`` they still are, from a call of it with the same ``key`` and ``order``, and
    don't move again.
    """
    checkpoint_dir(df.sparkSession)
    tagged = df if has_part else (
        df.repartitionByRange(key, *order).sortWithinPartitions(key, *order)
        .withColumn("_part", F.spark_partition_id()).checkpoint(eager=True))
    local = tagged.withColumn("_local", F.last(value, ignorenulls=True).over(
        Window.partitionBy("_part", key).orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    last = F.max(F.when(F.col(value).isNotNull(), F.struct(*order, F.col(value).alias("_value"))))
    slices = tagged.groupBy("_part", key).agg(last["_value"].alias("_last"))
    carried = slices.withColumn("_carried", F.last("_last", ignorenulls=True).over(
        Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
    return (local.join(carried.select("_part", key, "_carried"), ["_part", key])
            .withColumn(name, F.coalesce("_local", "_carried")).drop("_part", "_local", "_carried"))


def top_k(df: DataFrame, k: int, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based rank.

    Spark keeps a k-row heap per partition and merges the heaps, so only
    ``k`` rows per task travel. ``order`` should be total for a unique result.
    """
    head = df.orderBy(*order).limit(k)
    # At most k rows remain, so a single-partition window is bounded here.
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def sort_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Ascending key order; text compares by UTF-8 bytes, numbers by value."""
    return df.orderBy(*keys)
