"""Score documents for quality with boosted trees over statistics of their texts.

Every whole text is reduced to ``STATISTICS``, shares and averages that hold for any
language. Trees are fitted on labelled documents, of which one in three is held out to
measure the result. Only the fit takes a sample: at most ``MOST_LABELLED`` labelled
documents, chosen by a hash of their ids. All documents are scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm import boosted_trees
from linetally.llm.texts import WordHashes, as_bytes, combined, read, text_slices
from linetally.session import scratch_path

MOST_LABELLED = 50_000

# Classes of bytes whose share of a text is a statistic.
_BYTES = {"upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "lower": b"abcdefghijklmnopqrstuvwxyz",
          "beyond_ascii": bytes(range(128, 256)), "digits": b"0123456789", "spaces": b" \t\v\f\r",
          "line_ends": b"\n", "stops": b".!?", "pauses": b",;:", "quotes": b"'\"()-",
          "symbols": b"#*$%&|<>[]{}@^~=+_/\\`"}
STATISTICS = (*_BYTES, "log_words", "word_bytes", "word_bytes_spread", "distinct_words",
              "words_repeated_at_once", "distinct_threes", "log_lines", "distinct_lines",
              "words_per_line", "words_per_stop")


def _distinct(hashes: np.ndarray, texts: np.ndarray, n: int) -> np.ndarray:
    """How many different hashes each of ``n`` texts has."""
    order = np.lexsort((hashes, texts))
    hashes, texts = hashes[order], texts[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (texts[1:] != texts[:-1])
    return np.bincount(texts[new], minlength=n)


def statistics(texts: list[bytes]) -> np.ndarray:
    """A row of ``STATISTICS`` for each text; all zero for one without words."""
    n = len(texts)
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    sizes = np.array([len(t) for t in texts])
    starts = np.cumsum(sizes + 1) - sizes - 1
    counts = {}
    for name, members in _BYTES.items():
        wanted = np.zeros(256, np.int32)
        wanted[list(members)] = 1
        counts[name] = np.add.reduceat(wanted[data], starts) - (10 in members)  # less the join
    words = WordHashes(texts)
    per_text = np.bincount(words.texts, minlength=n)
    some = np.maximum(per_text, 1)
    total = np.bincount(words.texts, words.lengths, n)
    squares = np.bincount(words.texts, words.lengths.astype(float) ** 2, n)
    mean = total / some
    same_text = words.texts[1:] == words.texts[:-1]
    again = same_text & (words.hashes[1:] == words.hashes[:-1])
    threes = combined(words.hashes, 3)
    inside = words.texts[2:] == words.texts[:len(threes)]
    # A line's words, added up, tell it from others.
    line = np.cumsum(data == 10)[words.begins]
    begins = np.flatnonzero(np.diff(line, prepend=-1))
    lines = np.add.reduceat(words.hashes, begins) if len(begins) else words.hashes
    line_texts = words.texts[begins]
    n_lines = np.bincount(line_texts, minlength=n)
    columns = [*(counts[name] / np.maximum(sizes, 1) for name in _BYTES),
               np.log1p(per_text), mean, np.sqrt(np.maximum(squares / some - mean ** 2, 0)),
               _distinct(words.hashes, words.texts, n) / some,
               np.bincount(words.texts[1:][again], minlength=n) / some,
               _distinct(threes[inside], words.texts[2:][inside], n) / np.maximum(per_text - 2, 1),
               np.log1p(n_lines), _distinct(lines, line_texts, n) / np.maximum(n_lines, 1),
               per_text / np.maximum(n_lines, 1), per_text / (counts["stops"] + 1)]
    return np.stack(columns, axis=1).astype(np.float32) * (per_text > 0)[:, None]


def with_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and its ``statistics``, a list in the order of ``STATISTICS``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            values = statistics(as_bytes(part.column("text")))
            offsets = np.arange(len(values) + 1, dtype=np.int32) * len(STATISTICS)
            yield pa.record_batch(
                [part.column("doc_id"), pa.ListArray.from_arrays(offsets, values.ravel())],
                names=["doc_id", "statistics"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(run, "doc_id long, statistics array<float>"))


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from the fit; false for a null id."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 3 == 1


def fit_quality(described: DataFrame, labels: DataFrame,
                most_labelled: int = MOST_LABELLED) -> boosted_trees.Model:
    """Fit ``quality`` (0 or 1) on labelled documents that are not held out.

    A document whose labels contradict each other counts as unlabelled, as does one
    whose label is null.
    """
    one = (labels.where(F.col("quality").isin(0, 1)).groupBy(F.col("doc_id").cast("long"))
           .agg(F.min("quality").alias("quality"), F.max("quality").alias("most"))
           .where(F.col("quality") == F.col("most")).drop("most"))
    sample = (described.where(~held_out(F.col("doc_id"))).join(one, "doc_id")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_labelled)
              .select("statistics", "quality").toArrow().combine_chunks())
    x = sample.column("statistics").combine_chunks().flatten().to_numpy()
    return boosted_trees.fit(x.reshape(-1, len(STATISTICS)),
                             sample.column("quality").to_numpy().astype(float))


def quality_scores(docs: DataFrame, labels: DataFrame,
                   most_labelled: int = MOST_LABELLED) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` of each document.

    Scores rest on the texts alone. A null or empty text is scored like any other,
    repeated rows each get their row, and without usable labels every score is 0.5.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "statistics")
    with_statistics(docs).write.parquet(path)
    described = spark.read.parquet(path)
    shared = spark.sparkContext.broadcast(fit_quality(described, labels, most_labelled))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("statistics").flatten().to_numpy().reshape(-1, len(STATISTICS))
            yield pa.record_batch([batch.column("doc_id"), pa.array(shared.value.scores(x))],
                                  names=["doc_id", "score"])

    return described.mapInArrow(run, "doc_id long, score double").select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def run_quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality scores of all ``documents``, learned from ``labels``."""
    return quality_scores(read(spark, base_dir, "documents"), read(spark, base_dir, "labels"))
