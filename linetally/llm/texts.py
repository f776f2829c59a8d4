"""Helpers shared by the text operators: bounded slices, words and word hashes.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The separators of words, as a character class for Spark's regular expressions.
SPACE_CLASS = r"[\x20\x09-\x0D]"

# Bytes of text handled at once inside a task, so that numpy's arrays stay in the
# processor's cache; a longer text is handled alone.
SLICE_BYTES = 500_000


def read(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """The table ``<base_dir>/<table>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{table}.parquet")


def text_slices(batches: Iterator[pa.RecordBatch], column: str,
                max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of a slice hold about ``max_bytes`` at most."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        ends = np.cumsum(sizes.to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def as_bytes(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text; null counts as empty."""
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def free_name(df: DataFrame, name: str) -> str:
    """``name``, made longer until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def row_key(df: DataFrame, *columns: str) -> Column:
    """A 64-bit key of ``columns`` (all by default) that also tells which of them are null.

    Columns that hold a map, which Spark cannot hash, count as their text.
    """
    fields = [df.schema[c] for c in columns or df.columns]
    values = [F.col(f.name).cast("string") if "map<" in f.dataType.simpleString() else F.col(f.name)
              for f in fields]
    return F.xxhash64(*values, *[F.col(f.name).isNull() for f in fields])


def word_array(text: Column) -> Column:
    """The words of a text in order; none for null."""
    trimmed = F.btrim(text, F.lit(" \t\n\x0b\f\r"))
    return F.when(trimmed != "", F.split(trimmed, SPACE_CLASS + "+")).otherwise(
        F.array().cast("array<string>"))


def bound(value: Column, use) -> Column:
    """``use(value)``, with ``value`` worked out once however often it is used."""
    return F.transform(F.array(value), use)[0]


# An odd multiplier, so that its powers can be inverted modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_SPACES = np.zeros(256, bool)
_SPACES[[0x20, *range(0x09, 0x0E)]] = True


class WordHashes:
    """64-bit hashes of all words of a slice of texts, without a loop over words.

    ``hashes`` has one value per word, in order, ``lengths`` its bytes and ``begins``
    its place in the joined texts, one byte apart; ``texts`` has the number of the text
    of each word; ``first`` the number of the first word of each text and, at its end,
    the number of words. Equal words get equal hashes anywhere.
    """

    def __init__(self, texts: list[bytes]) -> None:
        data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
        space = _SPACES[data]
        begins = np.flatnonzero(~space & np.concatenate(([True], space[:-1])))
        ends = np.flatnonzero(space & np.concatenate(([False], ~space[:-1])))
        # A prefix of the text is a polynomial in _BASE; a word is the difference
        # of two prefixes, moved back to the word's own start.
        prefix = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(data)),
                  out=prefix[1:])
        back = _powers(_INVERSE, len(data))
        self.hashes = mixed((prefix[ends] - prefix[begins]) * back[begins]
                            + (ends - begins).astype(np.uint64))
        self.begins, self.lengths = begins, ends - begins
        stops = np.cumsum([len(t) + 1 for t in texts])
        self.texts = np.searchsorted(stops, begins, side="right")
        self.first = np.searchsorted(self.texts, np.arange(len(texts) + 1))


def combined(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` neighbours; order matters."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for i in range(width):
        out = out * np.uint64(_BASE) + hashes[i:i + n]
    return mixed(out)
