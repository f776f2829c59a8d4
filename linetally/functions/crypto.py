"""Deterministic AES pseudonymisation as column expressions.

Fields are encrypted with AES in ECB mode with PKCS#7 padding over their UTF-8
bytes and written as unwrapped standard Base64. ECB is deterministic: equal
plaintexts give equal ciphertexts, which keeps joins and counts possible but
reveals value frequencies. This is reversible pseudonymisation for holders of
the key, not anonymisation.

The key never becomes a literal of a query plan: ``attach_key`` adds it as a
column taken from a one-row table that is broadcast to every task. Plans,
plan descriptions in event logs and generated column names therefore show
only the column, not the key. Joining a one-row table moves no row of the
data and multiplies none. ``protect_key`` additionally tells the session to
redact any binary literal of AES key length from printed plans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linetally.functions.text import as_col

REDACTION_CONF = "spark.sql.redaction.string.regex"
# Binary literals as long as a 128-, 192- or 256-bit AES key.
KEY_LITERAL_PATTERN = r"(?i)0x(?:[0-9a-f]{64}|[0-9a-f]{48}|[0-9a-f]{32})"
KEY_COLUMN = "_aes_key"


def key_bytes(key: bytes | bytearray | str) -> bytes:
    """Validate an AES key: 16, 24 or 32 bytes (text is taken as UTF-8)."""
    raw = key.encode("utf-8") if isinstance(key, str) else bytes(key)
    if len(raw) not in (16, 24, 32):
        raise ValueError("an AES key must be 16, 24 or 32 bytes long")
    return raw


def protect_key(spark: SparkSession) -> None:
    """Make the session redact binary literals of AES key length in printed plans."""
    current = spark.conf.get(REDACTION_CONF, None)
    if current and KEY_LITERAL_PATTERN in current:
        return
    spark.conf.set(REDACTION_CONF,
                   f"{current}|{KEY_LITERAL_PATTERN}" if current else KEY_LITERAL_PATTERN)


def attach_key(df: DataFrame, key: bytes | bytearray | str, name: str = KEY_COLUMN) -> DataFrame:
    """Add the key as binary column ``name`` from a one-row broadcast table."""
    raw = key_bytes(key)
    spark = df.sparkSession
    protect_key(spark)
    schema = T.StructType([T.StructField(name, T.BinaryType(), False)])
    key_table = spark.createDataFrame([(bytearray(raw),)], schema)
    return df.crossJoin(F.broadcast(key_table))


def encrypt_text(text: Column | str, key: Column | str = KEY_COLUMN) -> Column:
    """Base64 of AES-ECB/PKCS#7 over the UTF-8 bytes of ``text``; null stays null.

    ``key`` is the binary key column added by ``attach_key``.
    """
    cipher = F.aes_encrypt(as_col(text).cast("binary"), as_col(key), F.lit("ECB"), F.lit("PKCS"))
    # Spark wraps Base64 at 76 characters with CRLF; a record must stay one line.
    return F.replace(F.base64(cipher), F.lit("\r\n"), F.lit(""))


def decrypt_text(cipher_b64: Column | str, key: Column | str = KEY_COLUMN) -> Column:
    """Inverse of ``encrypt_text``; a value that does not decrypt fails the query."""
    plain = F.aes_decrypt(F.unbase64(as_col(cipher_b64)), as_col(key), F.lit("ECB"),
                          F.lit("PKCS"))
    return plain.cast("string")
