"""Writers for job results.

Text results are written with ``DataFrame.write.text`` in Spark's default
error-if-exists mode, so a run never overwrites an earlier result. Sorted
results rely on the range-partitioned sort: part files in name order hold the
rows in order, and no single task has to write everything.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linetally.operators.rank import sort_by_key


def _text(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.cast("string"), F.lit(""))


def key_value_lines(df: DataFrame, key: str, values: Sequence[Column | str]) -> Column:
    """``key<TAB>v1 v2 ...``: several values joined by single spaces."""
    return F.concat(_text(key), F.lit("\t"), F.concat_ws(" ", *[_text(v) for v in values]))


def write_key_value(df: DataFrame, path: str, key: str, values: Sequence[Column | str],
                    sort: bool = True) -> None:
    """Write ``key<TAB>values`` lines, ascending by the typed key."""
    ordered = sort_by_key(df, key) if sort else df
    ordered.select(key_value_lines(ordered, key, values).alias("value")).write.text(path)


def write_records(df: DataFrame, path: str, column: str = "record") -> None:
    """Write one text line per row from ``column``, with no key."""
    df.select(F.col(column).alias("value")).write.text(path)


def write_table(df: DataFrame, path: str) -> None:
    """Write a Parquet table, failing if ``path`` exists."""
    df.write.parquet(path)
