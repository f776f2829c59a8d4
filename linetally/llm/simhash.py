"""SimHash near-duplicate groups by exact, tiled comparison of fingerprints.

A text is lower-cased (A-Z only) and cut into words; each run of
``shingle_words`` words, repeats included, is hashed with XXH64. A fingerprint
bit is 1 if it is set in over half of the hashes. Two texts are linked if their
fingerprints differ in at most ``radius`` bits, and groups are the connected
components of the links.

Equal fingerprints are merged first. The distinct ones are dealt into tiles by
the number of ones in either half. If two fingerprints differ in r bits, these
numbers differ by r at most in total, so a tile meets only the tiles within
``radius``, and inside such a pair the numbers of ones in the quarters rule out
most blocks again. The rest is compared by exclusive-or and bit count. A pair of
tiles reports a spanning forest of its links, never all pairs, so a group of
many near copies stays linear in its size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm.texts import as_bytes, free_name, read, row_key, text_slices
from linetally.operators.graph import component_links, join_hubs
from linetally.session import checkpoint_dir

SHINGLE_WORDS = 4
RADIUS = 4
HASH_SEED = 42
# Fingerprints in a tile, about; larger classes are spread over several tiles.
TILE_ROWS = 8192


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text; zero if it has no word."""
    words = text.lower().split()  # for bytes, both touch ASCII only
    if not words:
        return 0
    joined = b" ".join(words)
    stops = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    width = min(shingle_words, len(words))
    starts = np.concatenate(([0], stops[:len(words) - width]))
    hashes = np.fromiter(
        [xxhash.xxh64_intdigest(joined[a:b], HASH_SEED)
         for a, b in zip(starts.tolist(), (stops[width - 1:] - 1).tolist())],
        np.uint64, len(starts))
    ones = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 4096):
        bits = np.unpackbits(hashes[part:part + 4096].astype(">u8").view(np.uint8).reshape(-1, 8),
                             axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                      id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, ``row_hash`` (of id and text) and ``fingerprint``, a signed 64-bit integer."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            prints = np.array([fingerprint(t, shingle_words) for t in as_bytes(part.column("text"))],
                              np.uint64)
            yield pa.record_batch([part.column("doc_id"), part.column("row_hash"),
                                   pa.array(prints.view(np.int64))],
                                  names=["doc_id", "row_hash", "fingerprint"])

    return (docs.select(F.col(id_column).cast("long").alias("doc_id"),
                        row_key(docs, id_column, text_column).alias("row_hash"),
                        F.col(text_column).cast("string").alias("text"))
            .mapInArrow(run, "doc_id long, row_hash long, fingerprint long"))


def _merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of a[i] and b[i]; root[x] is the smallest member of x's group."""
    while len(a):
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low != high
        a, b = a[apart], b[apart]
        np.minimum.at(root, high[apart], low[apart])
        while (root[root] != root).any():
            root[:] = root[root]


def tile_links(left: np.ndarray, right: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of the links between two tiles of uint64 fingerprints."""
    both = np.concatenate((left, right))
    quarters = np.bitwise_count(both.view(np.uint16).reshape(-1, 4)).astype(np.int16)
    root = np.arange(len(both))

    def blocks(start: int, stop: int) -> tuple[np.ndarray, list[np.ndarray]]:
        counts, block = np.unique(quarters[start:stop], axis=0, return_inverse=True)
        order = np.argsort(block.ravel(), kind="stable")
        cuts = np.cumsum(np.bincount(block.ravel()))[:-1]
        return counts, [x + start for x in np.split(order, cuts)]

    ours, mine = blocks(0, len(left))
    theirs, other = blocks(len(left), len(both))
    for i, members in enumerate(mine):
        near = np.flatnonzero(np.abs(theirs - ours[i]).sum(axis=1) <= radius)
        if not len(near):
            continue
        against = np.concatenate([other[j] for j in near])
        for part in range(0, len(members), 256):  # bounds the matrix of differences
            rows = members[part:part + 256]
            x, y = np.nonzero(np.bitwise_count(both[rows, None] ^ both[None, against]) <= radius)
            _merge(root, rows[x], against[y])
    moved = np.flatnonzero(root != np.arange(len(both)))
    a, b = both[moved], both[root[moved]]
    return a[a != b], b[a != b]


def fingerprint_links(distinct: DataFrame, radius: int = RADIUS,
                      tile_rows: int = TILE_ROWS) -> DataFrame:
    """Links (src, dst) that connect all fingerprints within ``radius`` bits.

    ``distinct`` has one column, ``fingerprint``, without repeats.
    """
    def ones(half):
        return F.bit_count(half).cast("int")

    classed = distinct.select(
        "fingerprint",
        ones(F.shiftrightunsigned("fingerprint", 32)).alias("high"),
        ones(F.col("fingerprint").bitwiseAND(F.lit(0xFFFFFFFF))).alias("low"))
    # At most 33 x 33 rows, whatever the input.
    sizes = (classed.groupBy("high", "low").count()
             .select("high", "low", F.ceil(F.col("count") / tile_rows).cast("int").alias("tiles")))
    tiles = (classed.join(F.broadcast(sizes), ["high", "low"])
             .withColumn("tile", F.pmod(F.xxhash64("fingerprint"), F.col("tiles")).cast("int"))
             .groupBy("high", "low", "tile")
             .agg(F.collect_list("fingerprint").alias("prints"), F.first("tiles").alias("tiles"))
             .checkpoint(eager=True))
    steps = [(x, y) for x in range(radius + 1) for y in range(-radius, radius + 1)
             if x + abs(y) <= radius and (x, y) >= (0, 0)]
    near = F.array(*[F.struct(F.lit(x).alias("x"), F.lit(y).alias("y")) for x, y in steps])
    other = sizes.select(F.col("high").alias("high2"), F.col("low").alias("low2"),
                         F.col("tiles").alias("tiles2"))
    pairs = (tiles.select("high", "low", "tile", F.explode(near).alias("step"))
             .select("high", "low", "tile", (F.col("high") + F.col("step.x")).alias("high2"),
                     (F.col("low") + F.col("step.y")).alias("low2"))
             .join(F.broadcast(other), ["high2", "low2"])
             .withColumn("tile2", F.explode(F.sequence(F.lit(0), F.col("tiles2") - 1)))
             # Two tiles of one class meet once.
             .where((F.col("high") != F.col("high2")) | (F.col("low") != F.col("low2"))
                    | (F.col("tile") <= F.col("tile2"))))
    partner = tiles.select(F.col("high").alias("high2"), F.col("low").alias("low2"),
                           F.col("tile").alias("tile2"), F.col("prints").alias("prints2"))
    work = (pairs.join(tiles.drop("tiles"), ["high", "low", "tile"])
            .join(partner, ["high2", "low2", "tile2"])
            .select("prints", "prints2"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                left, right = (batch.column(c)[i].values.to_numpy().view(np.uint64)
                               for c in (0, 1))
                a, b = tile_links(left, right, radius)
                yield pa.record_batch([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))],
                                      names=["src", "dst"])

    return work.mapInArrow(compare, "src long, dst long")


def _grouped(docs: DataFrame, shingle_words: int, radius: int, id_column: str,
             text_column: str) -> tuple[DataFrame, DataFrame]:
    """The rows' fingerprints, and each distinct fingerprint's ``root`` fingerprint."""
    checkpoint_dir(docs.sparkSession)
    prints = with_fingerprints(docs, shingle_words, id_column, text_column).checkpoint(eager=True)
    distinct = (prints.groupBy("fingerprint")
                .agg(F.min("doc_id").alias("smallest"),
                     F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_hash")).alias("best"))
                .checkpoint(eager=True))
    roots = component_links(fingerprint_links(distinct.select("fingerprint"), radius))
    return prints, (distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint",
                                  "left")
                    .withColumn("root", F.coalesce("root", "fingerprint")))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                          radius: int = RADIUS, id_column: str = "doc_id",
                          text_column: str = "text") -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of each row.

    ``component_id`` is the smallest id reachable over links, the row's own
    included. A null text counts as empty; texts without words share the
    fingerprint zero and are linked like any others. A row with a null id keeps
    it and takes part; a group of such rows alone has a null component. Repeated
    rows each get their row. An empty table gives an empty result.
    """
    prints, labelled = _grouped(docs, shingle_words, radius, id_column, text_column)
    components = labelled.groupBy("root").agg(F.min("smallest").alias("component_id"))
    by_print = join_hubs(labelled, components, "root").select("fingerprint", "component_id")
    return (join_hubs(prints, by_print, "fingerprint")
            .select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                    "component_id"))


def one_per_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                  radius: int = RADIUS) -> DataFrame:
    """Keep one row of each near-duplicate group: that with the smallest ``doc_id``.

    Rows without an id stay only where no row of their group has one. Of rows
    equal in id and text, one stays. All columns of ``docs`` are returned.
    """
    _, labelled = _grouped(docs, shingle_words, radius, "doc_id", "text")
    best = labelled.groupBy("root").agg(F.min("best").alias("best"))
    name = free_name(docs, "row_hash")
    return (docs.withColumn(name, row_key(docs, "doc_id", "text"))
            .join(best.select(F.col("best.row_hash").alias(name)), name, "left_semi")
            .dropDuplicates([name]).select(*docs.columns))


def run_near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of all ``documents``."""
    return near_duplicate_groups(read(spark, base_dir, "documents"))
