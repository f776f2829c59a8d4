"""Find benchmark items inside documents by SimHash windows.

Documents and items are lower-cased (A-Z) and cut into words, then into runs of
five words (shingles). For every item, all windows of a document with as many
words as the item are candidates. A document shorter than the item is one window:

1. A window that is similar enough shares most of its shingles with the item.
   Windows with fewer shingles of items of their size are passed over.
2. The rest get a 64-bit SimHash. An index of the items' fingerprints finds all
   within ``RADIUS`` bits: of eight blocks of eight bits, one at least differs in
   no more than an eighth of the radius, so it is enough to look there.
3. The weighted Jaccard similarity of the shingles, with their numbers of
   occurrences as weights, decides.

The benchmark is the query set. It is cut into blocks of bounded size, and each
block is sent to all tasks, which pass over the documents without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm.texts import WordHashes, as_bytes, combined, read, text_slices

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
RADIUS = 23
# Items held by a task at once, about.
BLOCK_ITEMS = 20_000
_BLOCKS = 8
_ROWS = 4096  # windows fingerprinted at once


def _simhashes(shingles: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """SimHash of each run of ``size`` shingles: a bit is 1 if it is in over half of them."""
    bits = np.unpackbits(shingles.view(np.uint8).reshape(-1, 8), axis=1)
    sums = np.zeros((len(shingles) + 1, 64), np.int32)
    np.cumsum(bits, axis=0, dtype=np.int32, out=sums[1:])
    ones = sums[starts + size] - sums[starts]
    return np.packbits(2 * ones > size, axis=1).view(np.uint64).ravel()


class ItemIndex:
    """The shingles and fingerprints of some benchmark items."""

    def __init__(self, items: list[tuple[int | None, bytes]], min_similarity: float,
                 radius: int) -> None:
        self.ids, self.min_similarity, self.radius = [], min_similarity, radius
        self.weights: list[tuple[np.ndarray, np.ndarray]] = []
        prints, sizes = [], []
        for item_id, text in items:
            shingles = combined(WordHashes([text.lower()]).hashes, SHINGLE_WORDS)
            if len(shingles):
                self.ids.append(item_id)
                self.weights.append(np.unique(shingles, return_counts=True))
                sizes.append(len(shingles))
                prints.append(_simhashes(shingles, np.array([0]), len(shingles))[0])
        self.sizes, self.prints = np.array(sizes, np.int64), np.array(prints, np.uint64)
        self.shingles = np.unique(np.concatenate([w for w, _ in self.weights]
                                                 or [np.zeros(0, np.uint64)]))
        # For each number of shingles, which shingles its items have.
        self.of_size = {int(n): np.isin(self.shingles, np.concatenate(
            [self.weights[i][0] for i in np.flatnonzero(self.sizes == n)])) for n in set(sizes)}
        # For each block and each value of it, the items that differ there in few bits.
        blocks = self.prints.view(np.uint8).reshape(-1, _BLOCKS)
        values = np.arange(256, dtype=np.uint8)
        self.near = [[np.flatnonzero(np.bitwise_count(blocks[:, b] ^ v) <= radius // _BLOCKS)
                      for v in values] for b in range(_BLOCKS)]

    def within_radius(self, fingerprint: np.uint64) -> np.ndarray:
        """All items whose fingerprints differ from this one in ``radius`` bits at most."""
        found = np.unique(np.concatenate(
            [self.near[b][v] for b, v in enumerate(np.array([fingerprint]).view(np.uint8))]))
        return found[np.bitwise_count(self.prints[found] ^ fingerprint) <= self.radius]

    def similarity(self, item: int, window: np.ndarray) -> float:
        """Weighted Jaccard similarity of an item's shingles with a window's."""
        shingles, counts = np.unique(window, return_counts=True)
        own, own_counts = self.weights[item]
        _, a, b = np.intersect1d(shingles, own, assume_unique=True, return_indices=True)
        shared = np.minimum(counts[a], own_counts[b]).sum()
        return float(shared / (len(window) + own_counts.sum() - shared))

    def matches(self, texts: list[bytes]) -> Iterator[tuple[int, int, int, int, float]]:
        """The best window of each pair: text, item, first word, number of words, similarity."""
        if not len(self.sizes):
            return
        words = WordHashes([t.lower() for t in texts])
        shingles = combined(words.hashes, SHINGLE_WORDS)
        at = np.minimum(np.searchsorted(self.shingles, shingles), len(self.shingles) - 1)
        known = self.shingles[at] == shingles
        known &= words.texts[:len(shingles)] == words.texts[SHINGLE_WORDS - 1:]
        per_text = np.bincount(words.texts[:len(shingles)][known], minlength=len(texts))
        # The shared shingles of a shorter text are bounded by the item's size as well.
        for text in np.flatnonzero(per_text >= self._least(int(self.sizes.min()))):
            first, last = words.first[text], words.first[text + 1] - SHINGLE_WORDS + 1
            yield from self._best(int(text), shingles[first:last], known[first:last],
                                  at[first:last])

    def _least(self, size: int) -> int:
        """The fewest shingles that a similar window shares with an item of this size."""
        return int(np.ceil(self.min_similarity * size - 1e-9))

    def _best(self, text: int, own: np.ndarray, known: np.ndarray,
              at: np.ndarray) -> Iterator[tuple[int, int, int, int, float]]:
        best: dict[int, tuple[float, int, int]] = {}
        for size, has in sorted(self.of_size.items()):
            if self._least(size) > len(own):
                break
            width = min(size, len(own))
            seen = np.concatenate(([0], np.cumsum(known & has[at])))
            enough = seen[width:] - seen[:-width] >= self._least(size)
            starts = np.flatnonzero(enough)
            for part in range(0, len(starts), _ROWS):
                some = starts[part:part + _ROWS]
                low, high = some[0], some[-1] + width
                for start, fingerprint in zip(some, _simhashes(own[low:high], some - low, width)):
                    for item in self.within_radius(fingerprint):
                        if self.sizes[item] != size:
                            continue
                        score = self.similarity(item, own[start:start + width])
                        if score >= self.min_similarity and score > best.get(item, (0.0,))[0]:
                            best[item] = (score, int(start), width + SHINGLE_WORDS - 1)
        for item, (score, start, n_words) in sorted(best.items()):
            yield text, item, start, n_words, score


def _indexes(benchmark: DataFrame, min_similarity: float, radius: int,
             block_items: int) -> Iterator[Broadcast]:
    """An index per block of the benchmark, sent to the tasks."""
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("binary"))
    blocks = max(1, -(-items.count() // block_items))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        index = ItemIndex(sorted(((i, bytes(t or b"")) for i, t in rows), key=str),
                          min_similarity, radius)
        yield benchmark.sparkSession.sparkContext.broadcast(index)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame,
                      min_similarity: float = MIN_SIMILARITY, radius: int = RADIUS,
                      block_items: int = BLOCK_ITEMS) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains.

    Returns ``doc_id``, ``item_id``, ``start_word`` and ``n_words`` of the most
    similar window (the first of equals) and its ``similarity``. Null texts are
    empty. Items of fewer than five words have no shingle and match nothing.
    Repeated documents and items each give their rows; null ids stay null.
    """
    def scan(index: Broadcast):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own = index.value
            for part in text_slices(batches, "text"):
                found = list(own.matches(as_bytes(part.column("text"))))
                texts, items, starts, n_words, scores = zip(*found) if found else ([],) * 5
                yield pa.record_batch(
                    [part.column("doc_id").take(pa.array(texts, pa.int64())),
                     pa.array([own.ids[i] for i in items], pa.int64()),
                     pa.array(starts, pa.int64()),
                     pa.array(n_words, pa.int64()),
                     pa.array(scores, pa.float64())],
                    names=["doc_id", "item_id", "start_word", "n_words", "similarity"])
        return run

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    found = None
    for index in _indexes(benchmark, min_similarity, radius, block_items):
        part = texts.mapInArrow(scan(index), "doc_id long, item_id long, start_word long, "
                                             "n_words long, similarity double")
        found = part if found is None else found.union(part)
    return found


def without_benchmark(docs: DataFrame, benchmark: DataFrame,
                      min_similarity: float = MIN_SIMILARITY, radius: int = RADIUS,
                      block_items: int = BLOCK_ITEMS) -> DataFrame:
    """The rows of ``docs`` that contain no benchmark item, with their own columns."""
    def drop(index: Broadcast):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in text_slices(batches, "text"):
                clean = np.ones(part.num_rows, bool)
                clean[[m[0] for m in index.value.matches(as_bytes(part.column("text")))]] = False
                yield part.filter(pa.array(clean))
        return run

    for index in _indexes(benchmark, min_similarity, radius, block_items):
        docs = docs.mapInArrow(drop(index), docs.schema)
    return docs


def run_benchmark_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items of ``benchmark`` in all ``documents``."""
    return benchmark_matches(read(spark, base_dir, "documents"), read(spark, base_dir, "benchmark"))
