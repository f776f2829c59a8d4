"""Row-level operators: expand, label, filter, encrypt and time rows.

None of these shuffles: each is a projection, filter or generator that Spark
fuses into the scan stage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linetally.functions.crypto import attach_key, encrypt_text
from linetally.functions.text import tokens
from linetally.functions.times import elapsed_seconds, whole_minutes


def tokenize(df: DataFrame, text: str, keep: Sequence[str] = (), name: str = "token",
             position: str | None = None) -> DataFrame:
    """One row per whitespace token of ``text``, with ``keep`` columns alongside.

    With ``position``, the token's 0-based index within its text is added.
    """
    if position:
        return (df.select(*keep, F.posexplode(tokens(text)).alias(position, name))
                .withColumn(position, F.col(position).cast("int")))
    return df.select(*keep, F.explode(tokens(text)).alias(name))


def label_rows(df: DataFrame, labels: Sequence[tuple[Column, str]], keep: Sequence[str],
               name: str = "label") -> DataFrame:
    """One row per matching label; rows that match none vanish. One pass."""
    options = F.array(*[F.when(cond, F.lit(text)) for cond, text in labels])
    return df.select(*keep, F.explode(F.array_compact(options)).alias(name))


def filter_flag(df: DataFrame, flag: str, equals: str = "1") -> DataFrame:
    """Rows whose ``flag`` is exactly the text ``equals`` (``01`` is not ``1``)."""
    return df.where(F.col(flag) == F.lit(equals))


def with_elapsed_minutes(df: DataFrame, start: str, end: str, seconds: str = "seconds",
                         minutes: str = "minutes") -> DataFrame:
    """Add elapsed whole seconds and whole minutes truncated toward zero."""
    return (df.withColumn(seconds, elapsed_seconds(start, end))
            .withColumn(minutes, whole_minutes(seconds)))


def encrypt_columns(df: DataFrame, columns: Sequence[str], key: bytes | str) -> DataFrame:
    """Replace ``columns`` by Base64 AES-ECB ciphertext; other columns pass through.

    The key reaches the tasks as a broadcast one-row column (``attach_key``),
    never as a literal of the plan.
    """
    chosen = set(columns)
    keyed = attach_key(df, key)
    return keyed.select(*[encrypt_text(c).alias(c) if c in chosen else F.col(c)
                          for c in df.columns])
