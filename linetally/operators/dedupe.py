"""Operators for lines that a landing delivers more than once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def redeliveries(df: DataFrame, key: str = "line_id",
                 columns: Sequence[str] | None = None) -> DataFrame:
    """Keys that occur in more than one row, with copy count and agreement.

    Returns ``key``, ``copies`` (rows with that key, at least 2) and
    ``identical`` (all those rows equal in every column, nulls equal). Rows are
    compared by a 64-bit hash of their columns and of which of them are null, so
    one aggregation does it and only the key and two hashes travel.
    """
    cols = [c for c in (columns or df.columns) if c != key]
    content = F.xxhash64(*[F.col(c).isNull() for c in cols], *cols)
    return (df.select(key, content.alias("_content")).groupBy(key)
            .agg(F.count(F.lit(1)).alias("copies"),
                 (F.min("_content") == F.max("_content")).alias("identical"))
            .where(F.col("copies") > 1))
