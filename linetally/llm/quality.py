"""Quality rules whose thresholds keep a promised bound on false rejections.

Every text gets a few ratios, such as symbols per word. Labelled documents are
split in two halves:

1. On the first half each ratio gets the cutoff that tells poor documents from
   good ones best. A document's ``excess`` is the largest of its ratios, each
   divided by its cutoff.
2. On the second half, the holdout, each stratum gets its own cutoff for the
   excess. Cutoffs are tried from the strictest on. One holds if an exact binomial
   test shows that it rejects less than ``max_false_rejection`` of the good
   documents; the search ends at the first that does not, which keeps the error
   of the whole sequence at that of one test. The level is divided by the number
   of strata, so with probability ``confidence`` all bounds hold together.

A stratum with too few labels for any proof rejects nothing by these rules.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linetally.llm.texts import bound, read, word_array
from linetally.session import checkpoint_dir

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_FALSE_REJECTION = 0.02
CONFIDENCE = 0.95
# A good document rejected weighs as much as so many poor ones kept.
GOOD_WEIGHT = 5
# Ratios are compared in steps of 1/50, up to 4.
_STEPS, _TOP = 50, 200
RATIOS = ("symbols", "shouting", "exclamations", "repeats", "repeated_lines")
# Strata with thresholds that are broadcast; beyond, the tables are joined by shuffling.
BROADCAST_STRATA = 10_000


def _repeated_words(words: Column) -> Column:
    """Words in a run of three words that occurs again in ``words``."""
    runs = F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.struct(
        F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("h"),
        i.alias("i")))

    def starts(sorted_runs: Column) -> Column:
        same = F.transform(sorted_runs, lambda r, k: F.when(
            (r["h"] == F.get(sorted_runs, k - 1)["h"])
            | (r["h"] == F.get(sorted_runs, k + 1)["h"]), r["i"]))
        return F.sort_array(F.filter(same, lambda i: i.isNotNull()))

    def covered(begins: Column) -> Column:
        # A run covers three words, or as many as lie before the next one.
        return F.aggregate(
            F.transform(begins, lambda i, k: F.least(
                F.lit(3), F.coalesce(F.get(begins, k + 1) - i, F.lit(3)))),
            F.lit(0).cast("long"), lambda a, x: a + x)

    return F.when(F.size(words) > 3, bound(F.sort_array(runs), lambda r: bound(starts(r), covered))
                  ).otherwise(F.lit(0).cast("long"))


def text_measures(text: Column) -> Column:
    """A struct of counts over the whole text; all are 0 for null."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))

    def count(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern)).cast("long")

    return bound(word_array(text), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
        count(r"[#*$%&|<>]").alias("n_symbols"),
        bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")
        .alias("n_dup_lines"),
        _repeated_words(words).alias("n_repeat_words"),
        bound(lines, F.size).cast("long").alias("n_lines"),
        count("!").alias("n_exclamations"),
        F.aggregate(words, F.lit(0).cast("long"),
                    lambda a, w: a + ((F.upper(w) == w) & (F.lower(w) != w)).cast("long"))
        .alias("n_upper_words")))


def _level(ratio: str) -> Column:
    part, whole = {"symbols": ("n_symbols", "n_words"), "shouting": ("n_upper_words", "n_words"),
                   "exclamations": ("n_exclamations", "n_words"),
                   "repeats": ("n_repeat_words", "n_words"),
                   "repeated_lines": ("n_dup_lines", "n_lines")}[ratio]
    return F.when(F.col(whole) > 0, F.least(
        F.lit(_TOP), F.floor(F.col(part) * _STEPS / F.col(whole)))).otherwise(0).cast("int")


EXACT_STEPS = 1000


def binomial_tail(k: Column, n: Column, rate: float) -> Column:
    """P(at most k successes in n trials) for k below n * rate, else 1.

    The last term comes from its logarithm and the earlier ones from their
    ratios to it, so nothing under- or overflows. Terms more than 5 sqrt(n) before
    the last are below its 1e-20th part and are not added.
    """
    def up_to(last: Column) -> Column:
        return F.when(last > 0, F.sequence(F.lit(1).cast("long"), last.cast("long"))).otherwise(
            F.array().cast("array<long>"))

    few = F.aggregate(up_to(F.least(k, F.lit(EXACT_STEPS))), k * F.log(F.lit(rate)) + (n - k) * F.log(F.lit(1 - rate)),
                      lambda a, j: a + F.log((n - j + 1) / j))

    def correction(m: Column) -> Column:
        return 1 / (12 * m) - 1 / (360.0 * m * m * m)

    # Stirling's series, with an error below 1e-15 from here on.
    many = (k * F.log(n * F.lit(rate) / k) + (n - k) * F.log(n * F.lit(1 - rate) / (n - k))
            + F.log(n / (2 * math.pi * k * (n - k))) / 2 + correction(n) - correction(k) - correction(n - k))
    log_last = F.when(k <= EXACT_STEPS, few).otherwise(many)
    start = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("sum"))

    def earlier(a: Column, j: Column) -> Column:
        i = k - j + 1
        term = a["term"] * i / (n - i + 1) * F.lit((1 - rate) / rate)
        return F.struct(term.alias("term"), (a["sum"] + term).alias("sum"))

    steps = up_to(F.least(k, F.ceil(5 * F.sqrt(n)) + 1))
    return F.when(k < n * rate, F.exp(log_last) * F.aggregate(steps, start, earlier)["sum"]
                  ).otherwise(F.lit(1.0))


def _tails(labelled: DataFrame, keys: list[str], level: str) -> DataFrame:
    """For each key and level: good and poor documents at that level or above, and all good."""
    levels = labelled.groupBy(*keys, level).agg(F.count_if("good").alias("good"),
                                                F.count_if(~F.col("good")).alias("poor"))
    above = Window.partitionBy(*keys).orderBy(F.desc(level))  # at most a few hundred rows a key
    return levels.select(*keys, level, F.sum("good").over(above).alias("good_above"),
                         F.sum("poor").over(above).alias("poor_above"),
                         F.sum("good").over(Window.partitionBy(*keys)).alias("n_good"))


def _gain() -> Column:
    return F.col("poor_above") - GOOD_WEIGHT * F.col("good_above")


def quality_verdicts(docs: DataFrame, labels: DataFrame,
                     max_false_rejection: float = MAX_FALSE_REJECTION,
                     confidence: float = CONFIDENCE, stratum: str = "lang") -> DataFrame:
    """Counts, ``base_failed`` and ``kept`` for every row of ``docs``.

    ``docs`` has ``doc_id``, ``text`` and the ``stratum`` column; ``labels`` has
    ``doc_id`` and ``quality`` (1 good, 0 poor, null ignored). A document labelled
    both ways counts as good. Texts of fewer than 50 words, null ones included,
    and texts with over half of their words in repeated three-word runs fail the
    base rule. Rows without a stratum form one of their own. Repeated rows each
    get their row. ``row_hash`` and the ``excess`` follow.
    """
    checkpoint_dir(docs.sparkSession)
    measured = (docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_hash"),
                            F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"),
                            text_measures(F.col("text")).alias("m"))
                .select("doc_id", "row_hash", "stratum", "m.*")
                .withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | (
                    100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))
                .select("*", *[_level(r).alias(r) for r in RATIOS])
                .checkpoint(eager=True))
    known = (labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
             .groupBy("doc_id").agg((F.max("quality") > 0).alias("good")))
    labelled = (measured.where(~F.col("base_failed")).join(known, "doc_id")
                .withColumn("holdout", F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 1))

    each = F.explode(F.array(*[F.struct(F.lit(r).alias("ratio"), F.col(r).alias("level"))
                               for r in RATIOS])).alias("r")
    learned = _tails(labelled.where(~F.col("holdout")).select("good", each)
                     .select("good", "r.*").where(F.col("level") > 0), ["ratio"], "level")
    cutoffs = {row["ratio"]: row["cutoff"] for row in  # a row per ratio
               learned.where(_gain() > 0).groupBy("ratio")
               .agg(F.max_by("level", F.struct(_gain(), "level")).alias("cutoff")).collect()}
    excess = F.greatest(F.lit(0), F.lit(0), *[
        F.least(F.lit(_TOP), F.floor(F.col(r) * _STEPS / F.lit(c))) for r, c in cutoffs.items()]
    ).cast("int")

    tails = _tails(labelled.where("holdout").withColumn("excess", excess),
                   ["stratum"], "excess").checkpoint(eager=True)
    strata = tails.select("stratum").distinct().count()
    level = (1 - confidence) / max(1, strata)
    proven = binomial_tail(F.col("good_above"), F.col("n_good"), max_false_rejection) <= level
    thresholds = (tails.where(proven & (_gain() > 0) & (F.col("excess") > 0)).groupBy("stratum")
                  .agg(F.max_by("excess", F.struct(_gain(), "excess")).alias("threshold")))
    if strata <= BROADCAST_STRATA:
        thresholds = F.broadcast(thresholds)
    kept = ~F.col("base_failed") & F.coalesce(F.col("excess") < F.col("threshold"), F.lit(True))
    return (measured.withColumn("excess", excess).join(thresholds, "stratum", "left")
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                    "n_repeat_words", "base_failed", kept.alias("kept"), "excess", "row_hash"))


def kept_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with their own columns."""
    kept = quality_verdicts(docs, labels).where("kept").select("row_hash")
    return docs.join(kept, F.xxhash64(docs["doc_id"], docs["text"]) == kept["row_hash"],
                     "left_semi")


def run_quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdicts on all ``documents``, learned from all ``labels``."""
    return quality_verdicts(read(spark, base_dir, "documents"), read(spark, base_dir, "labels"))
