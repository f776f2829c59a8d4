"""Graph operators on edge tables: connected components, PageRank, paths and triangles.

The first two iterate joins and aggregations until a fixpoint. PageRank deals its edges to
the tasks once, by source node and, for a hub, by part of its edges; a round then
shuffles node-sized data, never the edges again. Each round's state, which has one row per node, is checkpointed
to the session's checkpoint folder: that cuts the lineage, so a lost executor
recomputes at most one round, and keeps plans from growing with the rounds.

Aggregations combine map-side, so a hub with a large share of the edges costs
one partial row per task; joins keyed by a hub are split by adaptive
skew-join handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from linetally.operators.joins import join_hubs
from linetally.session import checkpoint_dir


def _partitions(df: DataFrame) -> int:
    """The session's shuffle partitions, used for every iterated table.

    Each round's aggregation shuffles into this many partitions, so keeping
    the edges and the state at the same count lets every join of a round
    reuse the existing partitioning instead of shuffling the state again.
    """
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _next_round(df: DataFrame, **metrics) -> tuple[DataFrame, dict]:
    """Materialise a round's state in the checkpoint folder, with its metrics.

    Checkpointing every round truncates the logical plan, which would
    otherwise grow with each round, and keeps the state's partitioning. The
    round's convergence metrics are observed while the state is written, so a
    round costs one job.
    """
    if not metrics:
        return df.checkpoint(eager=True), {}
    observation = Observation()
    observed = df.observe(observation, *[expr.alias(name) for name, expr in metrics.items()])
    state = observed.checkpoint(eager=True)
    return state, observation.get


def _dealt(df: DataFrame, parts: int, *keys: str) -> DataFrame:
    """Store ``df`` dealt to ``parts`` tasks and sorted by ``keys``, so that joins by them move and sort only the other side.

    A plan that adapts while it runs does not tell how its result is dealt, so this one doesn't.
    """
    conf = df.sparkSession.conf
    adaptive = conf.get("spark.sql.adaptive.enabled")
    conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return df.repartition(parts, *keys).sortWithinPartitions(*keys).checkpoint(eager=True)
    finally:
        conf.set("spark.sql.adaptive.enabled", adaptive)


def component_links(edges: DataFrame) -> DataFrame:
    """Link every node to the smallest node of its component.

    ``edges`` has ``src`` and ``dst``, of any ordered type, and is read as
    undirected. Returns ``node`` and ``root`` for all nodes but the roots
    themselves; nodes without an edge to another node do not appear.

    Alternates two steps until nothing changes. First every node links its
    larger neighbours to the smallest node it knows, then every node links its
    smaller neighbours, and itself, to the smallest of them. Both keep
    components whole and never add links, and their number of rounds grows with
    the logarithm of the graph's size, also for long chains.
    """
    checkpoint_dir(edges.sparkSession)
    state, before = {"links": F.count(F.lit(1)), "mark": F.bit_xor(F.xxhash64("node", "root"))}, None
    links, now = _next_round(
        edges.where(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("root"))
        .distinct(), **state)
    while now != before and now["links"]:
        both = links.union(links.select("root", "node")).toDF("node", "near")
        lowest = both.groupBy("node").agg(F.min("near").alias("low"))
        large = (join_hubs(both.where(F.col("near") > F.col("node")), lowest, "node")
                 .select(F.col("near").alias("node"), F.least("low", "node").alias("root"))
                 .distinct())
        lowest = large.groupBy("node").agg(F.min("root").alias("low"))
        small = (join_hubs(large, lowest, "node").where(F.col("root") != F.col("low"))
                 .select(F.col("root").alias("node"), F.col("low").alias("root"))
                 .union(lowest).distinct())
        before = now
        links, now = _next_round(small, **state)
    return links


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its connected component.

    ``nodes`` has one column ``node``; ``edges`` has ``src`` and ``dst`` and is
    read as undirected. Returns ``node``, ``component`` and ``size``.
    """
    labels = (nodes.select("node").distinct().join(component_links(edges), "node", "left")
              .select("node", F.coalesce("root", "node").alias("component")))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return join_hubs(labels, sizes, "component").select("node", "component", "size")


# Edges of one node that a task handles together.
HUB_EDGES = 100_000


def pagerank(nodes: DataFrame, weighted_edges: DataFrame, damping: float = 0.85,
             tolerance: float = 1e-10, max_rounds: int = 500,
             hub_edges: int = HUB_EDGES) -> DataFrame:
    """PageRank with uniform teleport and uniform spreading of dangling mass.

    ``nodes`` has ``node``; ``weighted_edges`` has ``src``, ``dst`` and a
    positive ``weight`` (self-loops are ignored). Returns ``node`` and
    ``rank``, summing to 1. Power iteration stops when no rank moves by more
    than ``tolerance`` relative to its value; it raises ``RuntimeError`` if that
    takes more than ``max_rounds``. The edges of a node with more than
    ``hub_edges`` are split into parts, each of which gets a copy of its rank.
    """
    spark = nodes.sparkSession
    checkpoint_dir(spark)
    parts = _partitions(nodes)
    edges = (weighted_edges.where(F.col("src") != F.col("dst"))
             .groupBy("src", "dst").agg(F.sum("weight").cast("double").alias("w")))
    out = edges.groupBy("src").agg(
        F.sum("w").alias("total"),
        F.ceil(F.count(F.lit(1)) / F.lit(hub_edges)).cast("int").alias("parts"))
    transitions = (join_hubs(edges, out, "src")
                   .select(F.col("src").alias("node"), "dst",
                           F.pmod(F.xxhash64("dst"), "parts").cast("int").alias("part"),
                           (F.col("w") / F.col("total")).alias("p"))
                   .checkpoint(eager=True))
    transitions = _dealt(transitions, parts, "node", "part")
    node_set, counted = _next_round(
        nodes.select("node").distinct()
        .join(out.select(F.col("src").alias("node"), "parts"), "node", "left")
        .select("node", F.coalesce("parts", F.lit(0)).alias("parts"))
        .repartition(parts, "node"),
        nodes=F.count(F.lit(1)), dangling_nodes=F.sum((F.col("parts") == 0).cast("long")))
    n = counted["nodes"] or 0
    if n == 0:
        return node_set.select("node", F.lit(None).cast("double").alias("rank"))
    # Every node starts at 1/n, so the dangling mass is the dangling share.
    ranks = node_set.withColumn("rank", F.lit(1.0 / n))
    dangling = (counted["dangling_nodes"] or 0) / n
    for _ in range(max_rounds):
        copies = (ranks.where(F.col("parts") > 0)
                  .select("node", "rank",
                          F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")))
        flow = (transitions.join(copies, ["node", "part"])
                .groupBy(F.col("dst").alias("node"))
                .agg(F.sum(F.col("rank") * F.col("p")).alias("inflow")))
        base = (1.0 - damping) / n + damping * dangling / n
        new_rank = F.lit(base) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))
        step = (ranks.join(flow, "node", "left")
                .select("node", "parts", new_rank.alias("rank"),
                        (F.abs(F.col("rank") - new_rank) / new_rank).alias("_moved")))
        step, stats = _next_round(
            step, dangling=F.sum(F.when(F.col("parts") == 0, F.col("rank")).otherwise(0.0)),
            moved=F.max("_moved"))
        ranks = step.drop("_moved")
        dangling = stats["dangling"] or 0.0
        if stats["moved"] < tolerance:
            return ranks.select("node", "rank")
    raise RuntimeError(f"PageRank still moves by {stats['moved']:.1e} after {max_rounds} rounds")


def reachable(edges: DataFrame) -> DataFrame:
    """Every pair of nodes joined by a directed path: ``top``, ``node``, ``depth``.

    ``edges`` has ``src`` and ``dst``; ``depth`` is the length of the shortest path.
    A node is not below itself. After each round all paths of up to ``reach`` edges
    are known. Longer ones begin with a shortest path of exactly ``reach`` edges, so
    only those pairs are joined on, and the rounds grow with the logarithm of the
    longest path.
    """
    checkpoint_dir(edges.sparkSession)
    ends = {"longest": F.max("depth")}
    pairs, found = _next_round(
        edges.where(F.col("src") != F.col("dst"))
        .select(F.col("src").alias("top"), F.col("dst").alias("node"), F.lit(1).alias("depth"))
        .distinct(), **ends)
    reach = 1
    while found["longest"] == reach:
        onward = pairs.select(F.col("top").alias("middle"), F.col("node").alias("below"),
                              F.col("depth").alias("more"))
        longer = (pairs.where(F.col("depth") == reach).join(onward, F.col("node") == F.col("middle"))
                  .where(F.col("top") != F.col("below"))
                  .select("top", F.col("below").alias("node"),
                          (F.col("depth") + F.col("more")).alias("depth")))
        pairs, found = _next_round(
            pairs.union(longer).groupBy("top", "node").agg(F.min("depth").alias("depth")), **ends)
        reach *= 2
    return pairs


def triangles_by_node(links: DataFrame) -> DataFrame:
    """Each node's ``neighbours`` and ``links``, the pairs of them that are linked themselves.

    ``links`` has ``src`` and ``dst`` and is read as undirected; repeats and links of a node
    to itself change nothing. Nodes get ids in the order of their number of neighbours, and
    each link is kept at its lower end. Then no node keeps more links than the square root of
    twice their number, however many neighbours it has, and every triangle is found once, at
    its lowest corner: the node sends its list of higher neighbours to each of them, which
    looks for its own among them. So links travel in lists of ids, not as pairs of names.
    """
    checkpoint_dir(links.sparkSession)
    edges = (links.where(F.col("src") != F.col("dst"))
             .select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
             .distinct().checkpoint())
    # Ordered by name as well, so that many nodes with equally many neighbours span many tasks.
    nodes = (edges.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node")
             .agg(F.count(F.lit(1)).alias("neighbours")).orderBy("neighbours", "node")
             .withColumn("id", F.monotonically_increasing_id()).checkpoint())
    for end in ("a", "b"):
        edges = join_hubs(edges, nodes.select(F.col("node").alias(end), F.col("id").alias(f"id_{end}")), end)
    higher = (edges.select(F.least("id_a", "id_b").alias("low"), F.greatest("id_a", "id_b").alias("high"))
              .groupBy("low").agg(F.array_sort(F.collect_list("high")).alias("higher")).checkpoint())
    sent = (higher.select("low", "higher", F.posexplode("higher").alias("place", "middle"))
            .where(F.col("place") + 1 < F.size("higher"))
            .select("low", "middle", F.slice("higher", F.col("place") + 2, F.size("higher")).alias("others")))
    corners = (sent.join(higher.select(F.col("low").alias("middle"), "higher"), "middle")
               .select("low", "middle", F.explode(F.array_intersect("others", "higher")).alias("high")))
    found = (corners.select(F.explode(F.array("low", "middle", "high")).alias("id"))
             .groupBy("id").agg(F.count(F.lit(1)).alias("links")))
    return nodes.join(found, "id", "left").drop("id").fillna(0, ["links"])
