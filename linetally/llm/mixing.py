"""Mix sources to target weights by systematic sampling.

Each source gets a target number of words. The ratio of the target to the
source's size is the number of copies expected of each of its documents. The
expected copies are summed up along the source, one random offset is added, and
a document is emitted once for each whole number that the sum passes at it.
Documents are ordered by size, so every stretch of sizes gives its share and a
source's words come near its target.

Expected copies are whole multiples of 2**-24: their sums are exact, so that
runs agree however the rows are spread over tasks, and a ratio of 2 never
gives a third copy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm.texts import SPACE_CLASS, free_name, read, row_key
from linetally.operators.rank import global_rank, running_total_within
from linetally.session import checkpoint_dir

# Weights of the sources in order of their names, repeating.
WEIGHTS = (5.0, 2.0, 1.0)
TOTAL_SHARE = 1.5
MOST_COPIES = 2.0
SEED = 42
_ONE = 1 << 24


def word_count(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(SPACE_CLASS.replace("[", "[^") + "+")),
                      F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS,
                   total_share: float = TOTAL_SHARE,
                   most_copies: float = MOST_COPIES) -> DataFrame:
    """Add ``place`` (1-based, by name, null last) and ``target`` to each source.

    ``sizes`` has one row per ``source`` with its ``source_size``. The targets
    share ``total_share`` of all sizes by weight. A target over ``most_copies``
    times its source's size stops there and the others share the excess by
    weight, until none is above.
    """
    by_place = F.array(*[F.lit(float(w)) for w in weights])
    placed = (global_rank(sizes, [F.col("source").asc_nulls_last()], "place")
              .withColumn("weight", by_place[F.pmod(F.col("place") - 1, F.lit(len(weights)))
                                             .cast("int")])
              .withColumn("most", F.col("source_size") * F.lit(float(most_copies)))
              .checkpoint(eager=True))
    level, stopped = 0.0, -1
    while True:
        # Sources stop at their limit once the words per unit of weight reach it.
        full = F.col("most") <= F.lit(level) * F.col("weight")
        now = placed.agg(F.sum("source_size").alias("all"), F.count_if(full).alias("stopped"),
                         F.sum(F.when(full, F.col("most"))).alias("used"),
                         F.sum(F.when(~full, F.col("weight"))).alias("open")).first()
        if now["stopped"] == stopped or not now["open"]:
            break
        stopped = now["stopped"]
        level = (total_share * now["all"] - (now["used"] or 0.0)) / now["open"]
    return placed.withColumn("target", F.least("most", F.lit(level) * F.col("weight"))).drop(
        "weight", "most")


def mixture(docs: DataFrame, weights: Sequence[float] = WEIGHTS,
            total_share: float = TOTAL_SHARE, most_copies: float = MOST_COPIES,
            seed: int = SEED) -> DataFrame:
    """How often the mix takes each document.

    Returns ``doc_id``, ``size`` (words), ``source_size``, ``target`` (of the
    source), ``taken`` (words taken, repeats counted), ``copies`` and
    ``row_hash``. A null text has size 0; rows without a source form one of their
    own. Documents without words are taken like the others of their source,
    unless the whole source has no words: then its target and copies are 0.
    Repeated rows are documents of their own.
    """
    checkpoint_dir(docs.sparkSession)
    sized = docs.select("doc_id", "source", row_key(docs).alias("row_hash"),
                        word_count(F.col("text")).alias("size")).checkpoint(eager=True)
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")),
                             weights, total_share, most_copies)
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    expected = (sized.withColumnRenamed("source", "_source")
                .join(targets.withColumn("units", F.floor(ratio * _ONE)),
                      F.col("_source").eqNullSafe(F.col("source")))
                .withColumn("order", F.struct("size", "doc_id", "row_hash")))
    summed = running_total_within(expected, "place", "order", "units", "end", "source_units")
    offset = F.pmod(F.xxhash64(F.lit(seed)), F.lit(_ONE))
    passed = F.floor((F.col("end") + offset) / _ONE) - F.floor(
        (F.col("end") - F.col("units") + offset) / _ONE)
    return (summed.withColumn("copies", passed.cast("long"))
            .select("doc_id", "size", "source_size", "target",
                    (F.col("copies") * F.col("size")).alias("taken"), "copies", "row_hash"))


def mixed_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS,
                    total_share: float = TOTAL_SHARE, most_copies: float = MOST_COPIES,
                    seed: int = SEED) -> DataFrame:
    """The mix itself: each document as often as it is taken, with its own columns."""
    name = free_name(docs, "row_hash")
    copies = (mixture(docs, weights, total_share, most_copies, seed)
              .groupBy(F.col("row_hash").alias(name)).agg(F.sum("copies").alias("copies"))
              .where(F.col("copies") > 0)
              .select(name, F.sequence(F.lit(1).cast("long"), "copies").alias(name + "copies")))
    # Equal rows are counted together, so one of them stands for all.
    return (docs.withColumn(name, row_key(docs)).dropDuplicates([name])
            .join(copies, name).withColumn(name, F.explode(name + "copies"))
            .select(*docs.columns))


def run_source_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """The mix of all ``documents``."""
    return mixture(read(spark, base_dir, "documents"))
