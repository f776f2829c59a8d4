"""Remove word passages that occur more than once, found by recompression.

Recompression shortens a sequence in rounds: a run of equal symbols, or a pair of
neighbours of which one is in the "left" half of all symbols and one in the
"right", becomes one new symbol. A new symbol's name is a hash of what it stands
for, so all tasks give equal passages equal names without exchanging a
dictionary. Only the ends of a passage can be cut differently, as neighbours
outside take part there; ``margin`` bounds how far this reaches in.

A window's anchor is the longest symbol in its middle, beyond both margins, so
all occurrences of a window have the same anchor. This needs three steps:

1. Every anchor is named by the words around it that all windows with this
   anchor share. Spark counts the names over the corpus, and compares hashes of
   all words that those windows cover.
2. A name that occurs twice or more, always with the same words, verifies all its
   windows at once. Where the words differ, as at the ends of a shared passage,
   the windows are hashed and counted one by one.
3. The words that repeated windows cover are removed.

So only about every eighth word gives a row to shuffle, and few windows do.
Counts combine before each shuffle, so a passage that very many documents share
stays cheap.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm.texts import WordHashes, as_bytes, combined, mixed, read, text_slices
from linetally.operators.graph import join_hubs
from linetally.session import scratch_path

WINDOW_WORDS = 35


def merge_limits(window: int) -> tuple[list[int], int]:
    """The most words in a symbol after each round, and the margin that results.

    A run of two words can move the first sure cut by two words, a pair of up to
    n words by n - 1. Half the window at least stays between the margins: the wider
    the middle, the more windows share an anchor, and the fewer anchors are counted.
    It always holds a whole symbol, which takes twice its length less one.
    """
    limits, margin = [], 2
    while window - 2 * (margin + len(limits) + 1) >= max(window / 2, 2 * (len(limits) + 2) - 1):
        limits.append(len(limits) + 2)
        margin += limits[-1] - 1
    return limits, margin if limits else 0


class Symbols:
    """The symbols of a slice of texts after all rounds, and the anchors of its windows."""

    def __init__(self, texts: list[bytes], window: int) -> None:
        self.words = WordHashes(texts)
        self.window = window
        limits, self.margin = merge_limits(window)
        self._name, self._text = self.words.hashes, self.words.texts
        self._size = np.ones(len(self._name), np.int64)
        if limits:
            same = self._beside(self._name[1:] == self._name[:-1])
            # Runs of exactly two words.
            self._merge(same & ~np.append(same[1:], False) & ~np.append(False, same[:-1]))
        for limit in limits:
            left = (mixed(self._name + np.uint64(limit)) >> np.uint64(63)).astype(bool)
            self._merge(self._beside(left[:-1] & ~left[1:]
                                     & (self._size[:-1] + self._size[1:] <= limit)))

    def _beside(self, wanted: np.ndarray) -> np.ndarray:
        return wanted & (self._text[1:] == self._text[:-1])

    def _merge(self, first: np.ndarray) -> None:
        """Merge symbol i with the next one where ``first[i]``."""
        at = np.flatnonzero(first)
        self._name, self._size = self._name.copy(), self._size.copy()
        self._name[at] = combined(np.stack((self._name[at], self._name[at + 1]), 1).ravel(), 2)[::2]
        self._size[at] += self._size[at + 1]
        keep = np.ones(len(self._name), bool)
        keep[at + 1] = False
        self._name, self._size, self._text = self._name[keep], self._size[keep], self._text[keep]

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """The first word of every window that lies in one text, and of its anchor."""
        n = len(self.words.hashes) - self.window + 1
        if n <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        # By the word at which it begins: a symbol's length, and its order among symbols.
        begins = np.cumsum(self._size) - self._size
        size = np.full(len(self.words.hashes), self.window, np.int64)
        size[begins] = self._size
        order = np.zeros(len(size), np.uint64)
        order[begins] = (self._size.astype(np.uint64) << np.uint64(48)) + (
            self._name >> np.uint64(16)) + np.uint64(1)
        middle = self.window - 2 * self.margin
        best, anchor = np.zeros(n, np.uint64), np.zeros(n, np.int64)
        for i in range(middle):
            at = slice(self.margin + i, self.margin + i + n)
            better = (size[at] <= middle - i) & (order[at] > best)
            best[better] = order[at][better]
            anchor[better] = i
        starts = np.flatnonzero(self.words.texts[:n] == self.words.texts[self.window - 1:])
        return starts, starts + self.margin + anchor[starts]

    def named_anchors(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The first words of all anchors, their names, and hashes of all their windows' words."""
        starts, anchors = self.anchors()
        order = np.argsort(anchors, kind="stable")
        starts, anchors = starts[order], anchors[order]
        first = np.flatnonzero(np.concatenate(([True], anchors[1:] != anchors[:-1])))[:len(anchors)]
        around = combined(self.words.hashes, 2 * self.margin + 1)
        whole = np.zeros(len(first), np.uint64)
        if len(first):
            # Every window of an anchor, and where it lies, summed up.
            windows = combined(self.words.hashes, self.window)[starts]
            whole = np.add.reduceat(mixed(windows + (anchors - starts).astype(np.uint64)), first)
        return anchors[first], around[anchors[first] - self.margin], whole


def _row_hash() -> list:
    return [F.xxhash64("doc_id", "text").alias("row_hash"), F.col("text").cast("string")]


def _survey(window: int):
    """Word count, hash of all words, and anchors of each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            texts = as_bytes(part.column("text"))
            symbols = Symbols(texts, window)
            first = symbols.words.first
            anchors, names, wholes = symbols.named_anchors()
            cuts = np.searchsorted(anchors, first).astype(np.int32)
            starts = anchors - first[:-1][symbols.words.texts[anchors]]
            yield pa.record_batch(
                [part.column("doc_id"), part.column("row_hash"), pa.array(np.diff(first)),
                 pa.array([hashlib.sha256(b" ".join(t.split())).hexdigest() for t in texts]),
                 pa.ListArray.from_arrays(cuts, names.view(np.int64)),
                 pa.ListArray.from_arrays(cuts, wholes.astype(np.uint32).view(np.int32)),
                 pa.ListArray.from_arrays(cuts, starts.astype(np.int32))],
                names=["doc_id", "row_hash", "n_words", "sha256", "names", "wholes", "starts"])
    return run


def _starts_of(symbols: Symbols, listed: pa.Array) -> np.ndarray:
    """First words of the windows whose anchors are listed for each text."""
    wanted = np.zeros(len(symbols.words.texts) + 1, bool)
    for begin, anchors in zip(symbols.words.first, listed):
        wanted[begin + anchors.values.to_numpy()] = True
    starts, anchors = symbols.anchors()
    return starts[wanted[anchors]]


def _windows(window: int):
    """Hashes of the windows whose anchors are listed in ``open``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            symbols = Symbols(as_bytes(part.column("text")), window)
            first, texts = symbols.words.first, symbols.words.texts
            starts = _starts_of(symbols, part.column("open"))
            yield pa.record_batch(
                [part.column("row_hash").take(pa.array(texts[starts])),
                 pa.array((starts - first[:-1][texts[starts]]).astype(np.int32)),
                 pa.array(combined(symbols.words.hashes, window)[starts].view(np.int64))],
                names=["row_hash", "start", "name"])
    return run


def _removal(window: int):
    """What is left of a text without its repeated windows.

    These are the windows of the anchors in ``sure`` and those that begin at ``starts``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            texts = as_bytes(part.column("text"))
            symbols = Symbols(texts, window)
            first = symbols.words.first
            depth = np.zeros(first[-1] + 1, np.int64)
            at = [_starts_of(symbols, part.column("sure"))]
            at += [a + x.values.to_numpy() for a, x in zip(first, part.column("starts")) if x.is_valid]
            at = np.unique(np.concatenate(at))
            depth[at] += 1
            np.subtract.at(depth, at + window, 1)
            covered = np.cumsum(depth[:-1]) > 0
            removed, kept = [], []
            for text, gone in zip(texts, np.split(covered, first[1:-1])):
                words = text.split()
                removed.append(int(gone.sum()))
                kept.append(b" ".join([words[i] for i in np.flatnonzero(~gone)]))
            yield pa.record_batch([part.column("row_hash"), pa.array(removed, pa.int64()),
                                   pa.array(kept, pa.binary()).cast(pa.string())],
                                  names=["row_hash", "n_removed", "kept_text"])
    return run


def without_repeats(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Find and remove all windows of ``window`` words that also begin elsewhere.

    Returns ``doc_id``, ``n_words``, ``n_removed``, ``kept_sha256`` (of the words
    kept, joined by spaces), ``row_hash`` and ``kept_text``, which is null where
    nothing is removed. Windows are judged on the input. Words are compared as
    they stand. A null text has no words; repeated rows repeat each other's
    windows and so lose them all; texts shorter than a window lose nothing.
    """
    spark = docs.sparkSession
    surveyed, suspects, single = (scratch_path(spark, x) for x in ("survey", "suspects", "windows"))
    (docs.select(F.col("doc_id").cast("long"), *_row_hash())
     .mapInArrow(_survey(window), "doc_id long, row_hash long, n_words long, sha256 string, "
                                  "names array<long>, wholes array<int>, starts array<int>")
     .write.parquet(surveyed))
    survey = spark.read.parquet(surveyed)
    anchors = (survey.select("row_hash", F.explode(F.arrays_zip("names", "wholes", "starts"))
                             .alias("a"))
               .select("row_hash", F.col("a.names").alias("name"), F.col("a.wholes").alias("whole"),
                       F.col("a.starts").alias("start")))
    repeated = (anchors.groupBy("name")
                .agg(F.count(F.lit(1)).alias("n"),
                     (F.min("whole") == F.max("whole")).alias("same")).where("n > 1").drop("n"))
    shared = (join_hubs(anchors.drop("whole"), repeated, "name").groupBy("row_hash")
              .agg(F.collect_set(F.when(F.col("same"), F.col("start"))).alias("sure"),
                   F.collect_set(F.when(~F.col("same"), F.col("start"))).alias("open")))
    docs.select(*_row_hash()).join(shared, "row_hash").write.parquet(suspects)
    suspect = spark.read.parquet(suspects)
    (suspect.where(F.size("open") > 0)
     .mapInArrow(_windows(window), "row_hash long, start int, name long").write.parquet(single))
    windows = spark.read.parquet(single)
    repeated = windows.groupBy("name").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    covered = (join_hubs(windows, repeated, "name").groupBy("row_hash")
               .agg(F.collect_set("start").alias("starts")))
    changed = (suspect.select("row_hash", "text", "sure").dropDuplicates(["row_hash"])
               .join(covered, "row_hash", "left")
               .mapInArrow(_removal(window), "row_hash long, n_removed long, kept_text string")
               .where("n_removed > 0"))
    return (survey.select("doc_id", "row_hash", "n_words", "sha256")
            .join(changed, "row_hash", "left")
            .select("doc_id", "n_words", F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
                    F.coalesce(F.sha2("kept_text", 256), "sha256").alias("kept_sha256"),
                    "row_hash", "kept_text"))


def run_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated passages of all ``documents``; the texts themselves are left out."""
    return without_repeats(read(spark, base_dir, "documents")).drop("row_hash", "kept_text")
