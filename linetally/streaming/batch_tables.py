"""Tables that a stream's micro-batches add to, each batch wholly or not at all.

Every attempt at a batch writes its rows under an id of its own, and a row in
``_commits``, written last, names the attempt that counts. Readers take only
these. So a batch that fails half-way leaves nothing that is ever read, and one
that Spark repeats after its commit is skipped. Nothing is overwritten or deleted.

A table of sums by key is kept as ``changes``: what each batch adds per key. Writing
costs only the keys a batch touches; reading sums them up. Every
``SNAPSHOT_EVERY`` batches the sums are also written whole, and reads begin there.

Columns are given with their types, as in ``"n long"``, so that a table can be
read before its stream has written a row.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.sources.landing import read_written

COMMITS = "batch_id long, attempt string, whole boolean"
SNAPSHOT_EVERY = 20
# line_ids per part of a table of ids.
ID_RANGE = 10_000_000


@dataclass(frozen=True)
class Sums:
    """Columns of a table of sums by key. ``parts`` names keys that partition its files."""

    keys: tuple[str, ...]
    values: tuple[str, ...]
    parts: tuple[str, ...] = ()

    @property
    def fields(self) -> str:
        return ", ".join(self.keys + self.values)


def _names(columns: tuple[str, ...]) -> list[str]:
    return [c.split()[0] for c in columns]


def id_range() -> Column:
    """The part of a table of ids in which a row's ``line_id`` is kept."""
    return F.floor(F.col("line_id") / F.lit(ID_RANGE)).cast("long").alias("id_range")


def not_seen(lines: DataFrame, seen: DataFrame) -> DataFrame:
    """``lines`` whose ``line_id`` is not in ``seen``, which is partitioned by ``id_range``.

    The smallest and largest id are looked up first, so that only the files of the ranges
    between them are read. While nothing is in ``seen``, as when a job takes in all that has
    landed so far, the lines are neither looked through nor joined.
    """
    if seen.isEmpty():
        return lines
    low, high = lines.agg(F.min(id_range()), F.max(id_range())).first()
    if low is None:
        return lines
    touched = seen.where(F.col("id_range").between(low, high)).select("id_range", "line_id")
    return (lines.withColumn("id_range", id_range())
            .join(touched, ["id_range", "line_id"], "left_anti").drop("id_range"))


class BatchTables:
    """The tables under ``root`` that one stream writes."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root.rstrip("/")

    def _commits(self) -> DataFrame:
        return read_written(self.spark, f"{self.root}/_commits", COMMITS)

    def has(self, batch_id: int) -> bool:
        """Whether the batch is committed."""
        return bool(self._commits().where(F.col("batch_id") == batch_id).take(1))

    def rows(self, table: str, fields: str) -> DataFrame:
        """``fields`` and ``batch_id`` of all rows that committed batches wrote."""
        written = read_written(self.spark, f"{self.root}/{table}", f"{fields}, attempt string")
        return written.join(self._commits().drop("whole"), "attempt").drop("attempt")

    def newest(self, table: str, fields: str) -> DataFrame:
        """``fields`` of the rows that the last committed batch wrote."""
        last = self._commits().agg(F.max("batch_id")).first()[0]
        return self.rows(table, fields).where(F.col("batch_id") == F.lit(last)).drop("batch_id")

    def sums(self, table: Sums, plus: DataFrame | None = None) -> DataFrame:
        """The sums as of the last committed batch, and of the changes in ``plus``."""
        changes = self.rows("changes", table.fields)
        last = self._commits().where("whole").agg(F.max("batch_id")).first()[0]
        if last is not None:
            changes = changes.where(F.col("batch_id") > last).unionByName(
                self.rows("snapshots", table.fields).where(F.col("batch_id") == last))
        changes = changes.drop("batch_id")
        if plus is not None:
            changes = changes.unionByName(plus)
        return changes.groupBy(*_names(table.keys)).agg(
            *[F.sum(v).alias(v) for v in _names(table.values)])

    def add(self, batch_id: int, tables: Mapping[str, DataFrame], sums: Sums | None = None,
            parts: Mapping[str, tuple[str, ...]] | None = None) -> None:
        """Write a batch's rows of each table and commit them.

        ``sums`` describes the table ``changes``, if there is one; ``parts`` names
        columns that partition the files of other tables.
        """
        attempt = uuid.uuid4().hex
        tables, parts = dict(tables), dict(parts or {})
        whole = sums is not None and (batch_id + 1) % SNAPSHOT_EVERY == 0
        if sums is not None:
            parts["changes"] = parts["snapshots"] = sums.parts
        if whole:
            tables["snapshots"] = self.sums(sums, tables["changes"])
        for name, rows in tables.items():
            if name in parts and parts[name]:
                # Few files for each part, while adaptive execution splits large ones.
                rows = rows.hint("rebalance", *parts[name])
            (rows.withColumn("attempt", F.lit(attempt)).write.mode("append")
             .partitionBy(*parts.get(name, ()), "attempt").parquet(f"{self.root}/{name}"))
        self._commit(int(batch_id), attempt, whole)

    def _commit(self, *row) -> None:
        (self.spark.createDataFrame([row], COMMITS).coalesce(1)
         .write.mode("append").parquet(f"{self.root}/_commits"))
