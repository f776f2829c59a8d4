"""Fixity audit of WARC replicas with Merkle trees.

The records of each archive file are hashed. A leaf of the file's tree covers a
range of byte offsets and hashes its records' offsets and hashes in order; a node
above covers ``FANOUT`` neighbouring nodes. Ranges are fixed in bytes, so a lost
record changes its own leaf and none behind it.

Two replicas are compared from the roots down. Each step looks only at children
of nodes that differ, so a sound archive costs the comparison of its roots, and
records are compared only inside damaged ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linetally.llm.texts import row_key
from linetally.operators.rank import global_rank
from linetally.session import checkpoint_dir

RANGE_BYTES = 1 << 20
FANOUT = 16
FILE_RECORDS = 1000


def warc_records(pages: DataFrame, file_records: int = FILE_RECORDS) -> DataFrame:
    """Lay out ``pages`` as records of WARC files: ``file``, ``offset``, ``record``.

    Pages are in order of ``page_id``, ``file_records`` to a file. Null columns
    count as empty.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    record = F.concat(F.lit("WARC/1.0\r\nWARC-Type: resource\r\nWARC-Target-URI: "), url,
                      F.lit("\r\nContent-Type: text/html\r\nContent-Length: "),
                      F.octet_length(html).cast("string"), F.lit("\r\n\r\n"), html,
                      F.lit("\r\n\r\n"))
    keyed = pages.select("page_id", row_key(pages, "page_id", "url", "html").alias("hash"),
                         record.alias("record"))
    # Equal pages share a place in the order; ``copy`` then tells how many there are.
    places = global_rank(
        keyed.groupBy("page_id", "hash").agg(F.count(F.lit(1)).alias("copies"),
                                             F.first(F.octet_length("record")).alias("size")),
        ["page_id", "hash"], "place")
    file = F.floor((F.col("place") - 1) / file_records)
    before = (Window.partitionBy("file").orderBy("place")  # file_records rows at most
              .rowsBetween(Window.unboundedPreceding, -1))
    placed = (places.withColumn("file", file)
              .withColumn("start", F.coalesce(F.sum(F.col("size") * F.col("copies")).over(before),
                                              F.lit(0)))
              .withColumn("copy", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1)))
              .select("hash", F.format_string("pages-%06d.warc", "file").alias("file"),
                      (F.col("start") + F.col("copy") * F.col("size")).alias("offset")))
    return (keyed.dropDuplicates(["hash"]).join(placed, "hash").select("file", "offset", "record"))


def _leaf(range_bytes: int) -> Column:
    return F.floor(F.col("offset") / range_bytes)


def _tree(records: DataFrame, range_bytes: int, fanout: int, height: int) -> list[DataFrame]:
    """The levels of all files' trees, leaves first: ``file``, ``node``, ``hash``."""
    members = records.select("file", _leaf(range_bytes).alias("node"),
                             F.col("offset").alias("place"), "hash")
    levels = []
    for _ in range(height):
        # A leaf has the records of one range, a node above ``fanout`` children at most.
        listed = F.array_sort(F.collect_list(F.struct("place", "hash")))
        text = F.array_join(F.transform(listed, lambda m: F.concat_ws(
            ":", m["place"].cast("string"), m["hash"])), ",")
        level = members.groupBy("file", "node").agg(F.sha2(text, 256).alias("hash"))
        levels.append(level.checkpoint(eager=True))
        members = levels[-1].select("file", F.floor(F.col("node") / fanout).alias("node"),
                                    F.col("node").alias("place"), "hash")
    return levels


def _differing(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Keys whose hashes are not the same list on both sides, with both hashes."""
    return (left.withColumnRenamed("hash", "left_hash")
            .join(right.withColumnRenamed("hash", "right_hash"), keys, "full_outer")
            .where(~F.col("left_hash").eqNullSafe(F.col("right_hash"))))


def fixity_audit(left: DataFrame, right: DataFrame, range_bytes: int = RANGE_BYTES,
                 fanout: int = FANOUT) -> DataFrame:
    """Records that differ between two replicas.

    Both have ``file``, ``offset`` and ``record`` (text or bytes). Returns ``file``,
    ``offset``, ``left_hash``, ``right_hash`` (SHA-256, null where the record is
    missing) and ``state``: "changed", "missing_left" or "missing_right". A null
    record counts as an empty one; rows without a file or offset belong to no
    archive and are left out. Several records at one offset are hashed together.
    Equal replicas, empty ones included, give no rows.
    """
    checkpoint_dir(left.sparkSession)

    def hashed(side: DataFrame) -> DataFrame:
        record = F.coalesce(F.col("record").cast("binary"), F.lit(b""))
        one = (side.where(F.col("file").isNotNull() & F.col("offset").isNotNull())
               .select("file", F.col("offset").cast("long"), F.sha2(record, 256).alias("hash"))
               .groupBy("file", "offset", "hash").agg(F.count(F.lit(1)).alias("n"))
               .groupBy("file", "offset")
               .agg(F.array_sort(F.collect_list(F.struct("hash", "n"))).alias("all")))
        several = F.sha2(F.array_join(F.transform("all", lambda x: F.concat_ws(
            "*", x["hash"], x["n"].cast("string"))), ","), 256)
        single = (F.size("all") == 1) & (F.col("all")[0]["n"] == 1)
        return one.select("file", "offset", F.when(single, F.col("all")[0]["hash"])
                          .otherwise(several).alias("hash")).checkpoint(eager=True)

    left, right = hashed(left), hashed(right)
    last = left.select("offset").union(right.select("offset")).agg(F.max("offset")).first()[0]
    height, nodes = 1, (last or 0) // range_bytes + 1
    while nodes > 1:
        height, nodes = height + 1, -(-nodes // fanout)
    ours, theirs = (_tree(side, range_bytes, fanout, height) for side in (left, right))
    damaged = _differing(ours[-1], theirs[-1], ["file", "node"]).select("file", "node")
    for level in range(height - 2, -1, -1):
        above = damaged.withColumnRenamed("node", "above")

        def below(nodes: DataFrame) -> DataFrame:
            return (nodes.withColumn("above", F.floor(F.col("node") / fanout))
                    .join(above, ["file", "above"], "left_semi").drop("above"))

        damaged = _differing(below(ours[level]), below(theirs[level]),
                             ["file", "node"]).select("file", "node")

    def inside(records: DataFrame) -> DataFrame:
        return (records.withColumn("node", _leaf(range_bytes))
                .join(damaged, ["file", "node"], "left_semi").drop("node"))

    state = (F.when(F.col("left_hash").isNull(), "missing_left")
             .when(F.col("right_hash").isNull(), "missing_right").otherwise("changed"))
    return (_differing(inside(left), inside(right), ["file", "offset"])
            .select("file", "offset", "left_hash", "right_hash", state.alias("state")))
