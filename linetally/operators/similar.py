"""Similar values and similar sets, found without comparing all pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linetally.operators.joins import join_hubs


def one_edit_groups(texts: DataFrame, group: str, text: str) -> DataFrame:
    """Sets of texts of a group, any two of which one edit turns into each other: ``text`` and ``token``.

    An edit inserts, deletes or replaces one character or swaps two neighbours. Any two such
    texts share a token. ``texts`` has no repeats; the result names a text by
    ``xxhash64(group, text)``. A text has four tokens for each character at most, however many
    others are like it: all that differ in the same character, and the text without it, have
    one token, as have two that a swap turns into each other.
    """
    length = F.length(text)
    at = F.explode(F.sequence(F.lit(0), length)).alias("_at")  # 0: nothing is taken
    rest = F.when(F.col("_at") == 0, F.col(text)).otherwise(
        F.concat(F.left(text, F.col("_at") - 1), F.substring(F.col(text), F.col("_at") + 1, length)))
    listed = texts.select(group, text, at).select(
        F.xxhash64(group, text).alias("text"), F.xxhash64(group, rest).alias("_rest"), "_at",
        F.when(F.col("_at") > 0, F.ascii(F.substring(F.col(text), F.col("_at"), F.lit(1)))).alias("_gone"))

    def shared(rows: DataFrame, *keys: str) -> DataFrame:
        same = Window.partitionBy(*keys)
        return (rows.withColumn("_low", F.min("text").over(same)).withColumn("_high", F.max("text").over(same))
                .where("_low != _high").drop("_low", "_high"))

    # Few texts become the same one without a character, so these sets are small.
    places = F.array_remove(F.collect_set("_at").over(Window.partitionBy("_rest")), 0)
    tokens = F.when(F.col("_at") == 0, F.transform("_places", lambda place: F.xxhash64("_rest", place))).otherwise(
        F.array(F.xxhash64("_rest", "_at"), F.xxhash64("_rest", "_at", "_gone"),
                F.xxhash64("_rest", F.col("_at") - 1, "_gone")))
    found = shared(listed, "_rest").withColumn("_places", places).select("text", "_rest", F.explode(tokens).alias("token"))
    return shared(found, "_rest", "token").select("text", "token")


def one_edit_pairs(values: DataFrame, group: str, value: str) -> DataFrame:
    """Pairs of different texts of a group that one edit turns into each other: ``a`` < ``b``.

    ``values`` has no repeats. In a dense domain a text has many such partners; see ``one_edit_groups``.
    """
    named = values.withColumn("text", F.xxhash64(group, value)).join(one_edit_groups(values, group, value), "text")
    one, other = (named.select(group, "token", F.col(value).alias(end)) for end in ("a", "b"))
    return one.join(other, [group, "token"]).where("a < b").select(group, "a", "b").distinct()


def one_edit_apart(a: Column, b: Column) -> Column:
    """Whether two texts are equal or one edit turns one into the other; false if one is null."""
    distance = F.levenshtein(a, b, 2)
    swapped = F.exists(F.sequence(F.lit(1), F.length(a) - 1), lambda i: b == F.concat(
        F.left(a, i - 1), F.substring(a, i + 1, F.lit(1)), F.substring(a, i, F.lit(1)), F.substring(a, i + 2, F.length(a))))
    return F.coalesce(distance.between(0, 1) | ((distance == 2) & (F.length(a) == F.length(b)) & swapped), F.lit(False))


# Members of one set that a task handles together.
SET_PART = 100_000


def similar_sets(members: DataFrame, owner: str, member: str, min_members: int,
                 min_similarity: float, bands: int = 80) -> DataFrame:
    """Pairs of sets that share ``min_similarity`` of the members of either.

    ``members`` has distinct rows of a set's ``owner`` and a ``member``. Sets with fewer than
    ``min_members`` take no part. Returns ``a`` < ``b``, their sizes ``size_a`` and
    ``size_b``, the number ``shared`` and ``similarity``, all exact.

    Candidates come from min-hashing: for each of ``bands`` the members are dealt into two
    halves, and sets with the same first member in both halves, by a random order, meet.
    Both must thus share two members, so one that belongs to very many sets brings none of
    them together. Sets of three or more with a similarity of 0.3 meet in over 98 of 100
    cases, more similar ones nearly always.
    """
    order = F.xxhash64("_band", member)
    first = [F.min(F.when(F.pmod(order, F.lit(2)) == half, order)).alias(f"_{half}") for half in (0, 1)]
    sizes = (members.groupBy(owner).agg(F.count(F.lit(1)).alias("size")).where(F.col("size") >= min_members))
    # Sets are dealt to the tasks whole, or in large parts, before each member is listed for
    # every band. So hardly more than one row for each set and band travels.
    part = F.pmod(F.xxhash64(member), F.ceil(F.col("size") / F.lit(SET_PART)))
    dealt = join_hubs(members, sizes, owner).withColumn("_part", part).repartition(owner, "_part")
    buckets = (dealt.select(owner, "size", member, F.explode(F.sequence(F.lit(1), F.lit(bands))).alias("_band"))
               .groupBy(owner, "size", "_band").agg(*first).where("_0 is not null and _1 is not null")
               .select(owner, "size", F.xxhash64("_band", "_0", "_1").alias("_bucket")))
    smaller, larger = (buckets.select("_bucket", F.col(owner).alias(o), F.col("size").alias(s))
                       for o, s in (("_small", "_small_size"), ("_large", "_large_size")))
    # The smaller set's members are looked up in the larger; sizes too far apart rule a pair out.
    pairs = (smaller.join(larger, "_bucket")
             .where((F.struct("_small_size", "_small") < F.struct("_large_size", "_large"))
                    & (F.col("_small_size") >= F.lit(min_similarity) * F.col("_large_size")))
             .drop("_bucket").distinct())
    listed = members.select(F.col(owner).alias("_small"), F.col(member).alias("_member"))
    held = members.select(F.col(owner).alias("_large"), F.col(member).alias("_member"))
    shared = (pairs.join(listed, "_small").join(held, ["_large", "_member"])
              .groupBy("_small", "_large", "_small_size", "_large_size").agg(F.count(F.lit(1)).alias("shared")))
    ordered = F.col("_small") < F.col("_large")
    similarity = F.col("shared") / (F.col("_small_size") + F.col("_large_size") - F.col("shared"))
    return (shared.select(F.least("_small", "_large").alias("a"), F.greatest("_small", "_large").alias("b"),
                          F.when(ordered, F.col("_small_size")).otherwise(F.col("_large_size")).alias("size_a"),
                          F.when(ordered, F.col("_large_size")).otherwise(F.col("_small_size")).alias("size_b"),
                          "shared", similarity.alias("similarity"))
            .where(F.col("similarity") >= min_similarity))


def group_links(members: DataFrame, node: str, *keys: str) -> DataFrame:
    """Link every node to the smallest node with the same ``keys``: ``src`` and ``dst``.

    This joins a group with as many links as it has members.
    """
    key = F.xxhash64(*keys) if len(keys) > 1 else F.col(keys[0])
    keyed = members.select(F.col(node).alias("src"), key.alias("_key"))
    lowest = keyed.groupBy("_key").agg(F.min("src").alias("dst"))
    return join_hubs(keyed, lowest, "_key").where("src != dst").select("src", "dst")
