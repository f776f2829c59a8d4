"""Audit how the words of sources differ, by segment trees over term counts.

A term is a run of letters (ASCII letters, and everything beyond ASCII), its A-Z in
lower case. Each language keeps the terms that enough of its documents have. A
source's share of a term is smoothed and held as an integer, so all sums are exact.

A group's counts of all terms form a segment tree: leaves are terms in byte order and
a node covers the two below it. Nodes are numbered by their content, so equal runs of
counts, such as the long runs of absent terms, are one node in the trees of all
groups. To compare two groups, their trees are walked down together, and every pair
of nodes is priced once, however often it comes up. A node's price also holds the
largest difference below it, which leads straight to a group's most typical terms.

Trees are cut into parts of ``CHUNK_TERMS`` terms: Spark deals these parts to the tasks and
adds up their prices. Groups are compared in blocks, so a task never holds more than
two blocks of counts.
"""

from __future__ import annotations

import heapq
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linetally.llm.texts import as_bytes, read, text_slices
from linetally.operators.rank import global_rank
from linetally.session import scratch_path

MIN_DOCUMENTS = 10
TOP_TERMS = 10
# A share of 1 as an integer.
UNIT = 1_000_000_000
CHUNK_TERMS = 1 << 14
BLOCK_GROUPS = 32
# Terms that a task counts before it hands them on.
HELD_TERMS = 500_000

_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32
                 for c in range(256))


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, its occurrences ``n`` and its documents ``docs``.

    Counts are partial, one or more rows for each. An empty term stands for the group
    itself and makes groups without any term appear.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[str, str], tuple[Counter, Counter]] = defaultdict(
            lambda: (Counter(), Counter()))

        def flush() -> Iterator[pa.RecordBatch]:
            for (lang, source), (n, in_docs) in found.items():
                in_docs[b""] += 0
                terms = list(in_docs)
                yield pa.record_batch(
                    [pa.array([lang] * len(terms)), pa.array([source] * len(terms)),
                     pa.array(terms, pa.binary()).cast(pa.string()),
                     pa.array([n[t] for t in terms], pa.int64()),
                     pa.array(list(in_docs.values()), pa.int64())],
                    names=["lang", "source", "term", "n", "docs"])
            found.clear()

        held = 0
        for part in text_slices(batches, "text"):
            for lang, source, text in zip(part.column("lang").to_pylist(),
                                          part.column("source").to_pylist(),
                                          as_bytes(part.column("text"))):
                n, in_docs = found[lang, source]
                terms = text.translate(_LETTERS).split()
                held -= len(in_docs)
                n.update(terms)
                in_docs.update(set(terms))
                held += len(in_docs)
            if held > HELD_TERMS:
                yield from flush()
                held = 0
        yield from flush()

    def filled(name: str) -> Column:
        return F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)

    return (docs.select(filled("lang"), filled("source"), F.col("text").cast("string"))
            .mapInArrow(run, "lang string, source string, term string, n long, docs long"))


def shares(counts: np.ndarray, total: int, terms: int) -> np.ndarray:
    """1 + floor(UNIT * (count + 2) / (total + 2 * terms)), exact in 64 bits.

    The division is done in two steps, as ``UNIT * count`` alone may not fit.
    """
    whole, step = total + 2 * terms, 100_000
    first, rest = np.divmod((counts + 2) * step, whole)
    return 1 + first * (UNIT // step) + rest * (UNIT // step) // whole


class Forest:
    """The segment trees of several groups' counts, with common nodes.

    ``counts`` has a row per group; its width is a power of two. ``levels[0]`` holds the
    distinct counts and ``levels[k]`` the two nodes below each node of that height.
    """

    def __init__(self, counts: np.ndarray) -> None:
        distinct, nodes = np.unique(counts, return_inverse=True)
        self.levels, nodes = [distinct], nodes.reshape(counts.shape)
        while nodes.shape[1] > 1:
            size = nodes.max() + 1
            pairs, above = np.unique(nodes[:, ::2] * size + nodes[:, 1::2], return_inverse=True)
            self.levels.append(np.stack(np.divmod(pairs, size), axis=1))
            nodes = above.reshape(len(counts), -1)
        self.roots = nodes[:, 0]


class Comparison:
    """The node pairs that meet when the trees of groups ``a`` and ``b`` are walked together.

    ``prices[k]`` has the sum of differences below each pair of height k, and ``best[k]``
    the largest one of a term that ``a`` has and uses more than ``b``, or -1.
    """

    def __init__(self, forest: Forest, a: int, b: int, totals: np.ndarray, terms: int) -> None:
        pairs = np.array([[forest.roots[a], forest.roots[b]]])
        self.below: list[np.ndarray] = []
        for level in forest.levels[:0:-1]:
            size = len(level) * 2 + int(level.max()) + 2
            both = level[pairs]  # pair, group, side
            keys = both[:, 0] * size + both[:, 1]
            distinct, at = np.unique(keys, return_inverse=True)
            self.below.append(at.reshape(-1, 2))
            pairs = np.stack(np.divmod(distinct, size), axis=1)
        counts = forest.levels[0][pairs]
        p, q = (shares(counts[:, i], int(totals[g]), terms) for i, g in enumerate((a, b)))
        # Padding beyond the last term has the count -2 and no share in either group.
        value = np.where(counts[:, 0] < 0, 0, (p - q) ** 2 // (p + q))
        self.prices = [value]
        self.best = [np.where((counts[:, 0] > 0) & (p > q), value, -1)]
        for at in reversed(self.below):
            self.prices.append(self.prices[-1][at].sum(axis=1))
            self.best.append(self.best[-1][at].max(axis=1))

    def total(self) -> int:
        return int(self.prices[-1][0])

    def top(self, k: int) -> list[tuple[int, int]]:
        """The ``k`` largest differences among ``best``, as (term, value); ties by term."""
        height, found = len(self.below), []
        heap = [(-int(self.best[height][0]), 0, height, 0)]
        while heap and len(found) < k and heap[0][0] <= 0:
            value, first, level, pair = heapq.heappop(heap)
            if not level:
                found.append((first, -value))
                continue
            for side, node in enumerate(self.below[height - level][pair].tolist()):
                heapq.heappush(heap, (-int(self.best[level - 1][node]),
                                      first + (side << (level - 1)), level - 1, node))
        return found


_PRICES = "lang string, a int, b int, chunk int, term int, value long"


def _compared(part: pa.Table, top_terms: int, chunk_terms: int, block_groups: int) -> pa.Table:
    """Compare the groups of one part of the trees: see ``divergence`` for the rows."""
    group, term, n = (part.column(c).to_numpy() for c in ("group", "term", "n"))
    lang, chunk, left, right, terms = (part.column(c)[0].as_py()
                                       for c in ("lang", "chunk", "left", "right", "terms"))
    head = term < 0  # these rows list the groups, with their totals
    groups, totals = group[head], n[head]
    order = np.argsort(groups)
    groups, totals = groups[order], totals[order]
    width = min(chunk_terms, terms - chunk * chunk_terms)
    counts = np.full((len(groups), 1 << max(width - 1, 0).bit_length()), -2, np.int64)
    counts[:, :width] = 0
    counts[np.searchsorted(groups, group[~head]), term[~head]] = n[~head]
    forest, rows = Forest(counts), []
    block = np.where(groups == 0, -1, (groups - 1) // block_groups)
    for b in range(len(groups)):
        for a in range(b):
            if groups[a] == 0:  # the language as a whole
                found = Comparison(forest, b, a, totals, terms).top(top_terms) if terms else []
                rows += [(int(groups[b]), 0, at, value) for at, value in found]
            elif left == right or block[a] != block[b]:
                value = Comparison(forest, a, b, totals, terms).total() if terms else 0
                rows.append((int(groups[a]), int(groups[b]), -1, value))
    a, b, at, value = zip(*rows) if rows else ((), (), (), ())
    return pa.table([pa.array([lang] * len(rows), pa.string()), pa.array(a, pa.int32()),
                     pa.array(b, pa.int32()), pa.array([chunk] * len(rows), pa.int32()),
                     pa.array(at, pa.int32()), pa.array(value, pa.int64())],
                    names=["lang", "a", "b", "chunk", "term", "value"])


def divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS,
               top_terms: int = TOP_TERMS, chunk_terms: int = CHUNK_TERMS,
               block_groups: int = BLOCK_GROUPS) -> DataFrame:
    """Rank, for each ``lang`` and ``source``, the other sources and its typical terms.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. Rows of the
    part "pair" have another source of the language as their item and the sum of
    (p - q)**2 // (p + q) over all kept terms as value, p and q being the two sources'
    shares. Rows of the part "term" have the terms that the source uses more than its
    language does, with the same measure, up to ``top_terms`` of them. Ties rank by item.

    Null text, language or source counts as empty. Repeated rows are documents of their
    own. A source without terms has its rows too; a language that keeps no term has
    pairs of value 0. An empty table gives no rows.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "term-counts")
    (term_counts(docs).groupBy("lang", "source", "term")
     .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")).write.parquet(path))
    counts = spark.read.parquet(path)
    path = scratch_path(spark, "terms")
    vocabulary = (counts.where(F.col("term") != "").groupBy("lang", "term")
                  .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
                  .where(F.col("docs") >= min_documents).drop("docs"))
    global_rank(vocabulary, ["lang", "term"], "place").write.parquet(path)
    places = spark.read.parquet(path)
    # One row per language, here and in its joins below.
    langs = places.groupBy("lang").agg(F.min("place").alias("first"), F.sum("n").alias("total"),
                                       F.count(F.lit(1)).cast("int").alias("terms"))
    terms = (places.join(langs.select("lang", "first"), "lang")
             .withColumn("at", (F.col("place") - F.col("first")).cast("int"))
             .select("lang", F.col("term").alias("word"), F.col("n").alias("all"),
                     F.floor(F.col("at") / chunk_terms).cast("int").alias("chunk"),
                     (F.col("at") % chunk_terms).alias("term")))
    # Sources are numbered from 1; 0 is the language as a whole.
    by_source = Window.partitionBy("lang").orderBy("source")
    placed = (counts.where(F.col("term") != "").withColumnRenamed("term", "word")
              .join(terms, ["lang", "word"]).select("lang", "source", "chunk", "term", "n"))
    totals = placed.groupBy("lang", "source").agg(F.sum("n").alias("n"))
    sources = (counts.where(F.col("term") == "").select("lang", "source")
               .join(totals, ["lang", "source"], "left")
               .select("lang", "source", F.row_number().over(by_source).alias("group"),
                       F.coalesce("n", F.lit(0)).alias("n")).checkpoint())
    size = (sources.groupBy("lang").agg(F.max("group").alias("groups"))
            .join(langs.drop("first"), "lang", "left").fillna(0, ["total", "terms"])
            .withColumn("chunks", F.greatest(F.lit(1), F.ceil(F.col("terms") / chunk_terms)).cast("int"))
            .withColumn("blocks", F.ceil(F.col("groups") / block_groups).cast("int")))
    heads = (sources.select("lang", "group", "n")
             .union(size.select("lang", F.lit(0), "total"))
             .join(size.select("lang", "chunks"), "lang")
             .select("lang", "group", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("chunk"),
                     F.lit(-1).alias("term"), "n"))
    members = (placed.join(sources.select("lang", "source", "group"), ["lang", "source"])
               .select("lang", "group", "chunk", "term", "n")
               .union(terms.select("lang", F.lit(0), "chunk", "term", "all")))
    block = F.floor((F.col("group") - 1) / block_groups).cast("int")
    # Each block of sources meets itself, where the whole language joins it, and every other.
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    own = F.when(F.col("group") == 0, F.col("other")).otherwise(block)
    parts = (heads.union(members).join(size.select("lang", "blocks", "terms"), "lang")
             .select("*", other)
             .select("lang", "chunk", F.least(own, "other").alias("left"),
                     F.greatest(own, "other").alias("right"), "group", "term", "n", "terms"))
    priced = (parts.groupBy("lang", "chunk", "left", "right")
              .applyInArrow(lambda part: _compared(part, top_terms, chunk_terms, block_groups), _PRICES).checkpoint())
    names = sources.select("lang", F.col("group").alias("a"), "source")
    pairs = (priced.where("term < 0").groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
             .join(names, ["lang", "a"])
             .join(names.select("lang", F.col("a").alias("b"), F.col("source").alias("item")),
                   ["lang", "b"]))
    typical = (priced.where("term >= 0").join(names, ["lang", "a"])
               .join(terms.select("lang", "chunk", "term", "word"), ["lang", "chunk", "term"]))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.col("value").desc(), "item")
    return (pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value")
            .union(pairs.select("lang", "item", F.lit("pair"), "source", "value"))
            .union(typical.select("lang", "source", F.lit("term"), "word", "value"))
            .withColumn("rank", F.row_number().over(order))
            .where((F.col("part") == "pair") | (F.col("rank") <= top_terms)))


def run_source_divergence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Divergence of the sources of all ``documents``."""
    return divergence(read(spark, base_dir, "documents"))
