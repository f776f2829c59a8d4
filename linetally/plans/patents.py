"""Patent jobs over ``patent_lines``: whitespace tokens read as (patent, sub-patent).

Ids are text compared byte for byte (``7.310`` and ``7.31`` differ, ``10``
sorts before ``2``). A frequent patent is no hazard: counts combine map-side
and distinct counts first reduce to distinct (patent, sub-patent) pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.operators.aggregate import count_by
from linetally.operators.graph import reachable
from linetally.session import scratch_path
from linetally.sinks.text import write_table
from linetally.sources.landing import read_table
from linetally.sources.parsers import patent_pairs


def pairs_of(spark: SparkSession, base_dir: str) -> DataFrame:
    return patent_pairs(read_table(spark, base_dir, "patent_lines")).rows


def sub_patent_count(pairs: DataFrame) -> DataFrame:
    """Pairs per patent, repeated pairs included: ``patent``, ``n``."""
    return count_by(pairs, "patent")


def patent_distinct_sub_count(pairs: DataFrame) -> DataFrame:
    """Per patent: number of pairs and number of distinct sub-patents."""
    return pairs.groupBy("patent").agg(F.count(F.lit(1)).alias("pairs"),
                                       F.count_distinct("sub_patent").alias("distinct_subs"))


def repeated_patent_pairs(pairs: DataFrame) -> DataFrame:
    """(patent, sub-patent) pairs recorded more than once, with their copies."""
    return count_by(pairs, ["patent", "sub_patent"], "copies").where(F.col("copies") > 1)


def patent_family_sizes(pairs: DataFrame) -> DataFrame:
    """Per patent: its sub-patents, those that have some of their own, and its whole family.

    ``family_size`` counts all patents below it at any level and ``depth`` the most
    levels to one of them, each by its shortest way. Circles are allowed; a patent
    is never below itself.
    """
    below = reachable(pairs.select(F.col("patent").alias("src"), F.col("sub_patent").alias("dst")))
    parents = below.select(F.col("top").alias("node")).distinct().withColumn("nests", F.lit(1))
    direct = F.col("depth") == 1
    sizes = below.join(parents, "node", "left").groupBy(F.col("top").alias("patent")).agg(
        F.count_if(direct).alias("sub_patents"),
        F.count_if(direct & F.col("nests").isNotNull()).alias("nested_sub_patents"),
        F.count(F.lit(1)).alias("family_size"), F.max("depth").alias("depth"))
    return (pairs.select("patent").distinct().join(sizes, "patent", "left")
            .na.fill(0, ["sub_patents", "nested_sub_patents", "family_size", "depth"]))


def run_parse_patent_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return pairs_of(spark, base_dir)


def run_sub_patent_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return sub_patent_count(pairs_of(spark, base_dir))


def run_patent_distinct_sub_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return patent_distinct_sub_count(pairs_of(spark, base_dir))


def run_repeated_patent_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return repeated_patent_pairs(pairs_of(spark, base_dir))


def quarantined_family_sizes(spark: SparkSession, base_dir: str, quarantine: str) -> DataFrame:
    """Family sizes of ``patent_family_lines``; malformed lines go to the new table ``quarantine``."""
    parsed = patent_pairs(read_table(spark, base_dir, "patent_family_lines"))
    write_table(parsed.rejects, quarantine)
    return patent_family_sizes(parsed.rows)


def run_patent_family_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantines to ``linetally-malformed-patent-family-lines-...`` in the session's shared folder."""
    return quarantined_family_sizes(spark, base_dir,
                                    scratch_path(spark, "malformed-patent-family-lines"))


# Reference SQL (DuckDB) over the landing tables, used by the tests.

PATENT_PAIRS_SQL = r"""
with t as (select line_id, coalesce(regexp_extract_all(line, '[^ \t\n\r\f]+'), []) as toks
           from patent_lines),
ok as (select * from t where len(toks) % 2 = 0),
e as (select line_id, generate_subscripts(toks, 1) as i, unnest(toks) as tok, toks from ok)
select line_id, ((i - 1) // 2)::int as pos, tok as patent, toks[i + 1] as sub_patent
from e where i % 2 = 1
"""

SUB_PATENT_COUNT_SQL = f"select patent, count(*)::bigint as n from ({PATENT_PAIRS_SQL}) group by 1"

PATENT_DISTINCT_SUB_COUNT_SQL = f"""
select patent, count(*)::bigint as pairs, count(distinct sub_patent)::bigint as distinct_subs
from ({PATENT_PAIRS_SQL}) group by 1
"""

REPEATED_PATENT_PAIRS_SQL = f"""
select patent, sub_patent, count(*)::bigint as copies
from ({PATENT_PAIRS_SQL}) group by 1, 2 having count(*) > 1
"""
