"""Tracks for each listener, learned from what listeners of like taste play and skip.

A listener likes a track if it has played it without skipping. Listeners are divided
into taste groups: at first by the signs of random sums over the tracks they like, then,
in a few rounds, each joins the group in which its liked tracks are most likely. A
track's score in a group is its share of all likes there, drawn to its share
over all listeners where the group has few likes. How often someone plays a track
does not count, so one very active listener cannot sway a group.

Each group's tracks are ranked once. A listener who has played n tracks finds k new
ones among the first n + k of its group, so the work grows with the plays, and no
listener meets every track.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linetally.operators.joins import join_hubs
from linetally.operators.rank import running_total_within
from linetally.plans.listening import events_of
from linetally.session import checkpoint_dir

TRACKS_EACH = 10
TASTE_GROUPS = 16
ROUNDS = 5
# Likes of a group that its tracks' overall shares weigh.
PRIOR_LIKES = 20


def _group_shares(played: DataFrame, tastes: DataFrame, groups: int,
                  prior_likes: float) -> DataFrame:
    """``track_id`` and ``shares``: its share of the likes of each group, one after the other."""
    counts = (join_hubs(played, tastes, "user_id").groupBy("track_id")
              .agg(*[F.count_if(F.col("liked") & (F.col("taste") == g)).alias(f"n{g}")
                     for g in range(groups)]).checkpoint(eager=True))
    sizes = [n or 0 for n in counts.agg(*[F.sum(f"n{g}") for g in range(groups)]).first()]
    prior = F.lit(prior_likes / max(sum(sizes), 1)) * sum(F.col(f"n{g}") for g in range(groups))
    return counts.select("track_id", F.array(*[
        (F.col(f"n{g}") + prior) / F.lit(sizes[g] + prior_likes) for g in range(groups)])
        .alias("shares"))


def _taste_groups(played: DataFrame, groups: int, rounds: int, prior_likes: float) -> DataFrame:
    """``user_id`` and ``taste``, the number of the listener's group; 0 if it likes nothing."""
    def best(fits: list) -> DataFrame:
        fit = F.array(*[F.coalesce(F.sum(F.when(F.col("liked"), x)), F.lit(0)) for x in fits])
        return (rows.groupBy("user_id").agg(fit.alias("fit"))
                .select("user_id", (F.array_position("fit", F.array_max("fit")) - 1).cast("int")
                        .alias("taste")).checkpoint(eager=True))

    rows = played
    tastes = best([F.when(F.getbit(F.xxhash64("track_id"), F.lit(g)) == 1, 1).otherwise(-1)
                   for g in range(groups)])
    for _ in range(rounds):
        rows = join_hubs(played, _group_shares(played, tastes, groups, prior_likes), "track_id")
        tastes = best([F.log(F.col("shares")[g]) for g in range(groups)])
    return tastes


def track_recommendations(events: DataFrame, k: int = TRACKS_EACH, groups: int = TASTE_GROUPS,
                          rounds: int = ROUNDS, prior_likes: float = PRIOR_LIKES) -> DataFrame:
    """``user_id``, ``rank`` from 1, ``track_id`` and ``score`` of ``k`` tracks not yet played.

    Listeners who have played all tracks but a few get those few. Equal scores
    are in order of ``track_id``.
    """
    checkpoint_dir(events.sparkSession)
    played = (events.groupBy("user_id", "track_id")
              .agg((F.count_if(F.col("skipped") == 0) > 0).alias("liked")).checkpoint(eager=True))
    tastes = _taste_groups(played, groups, rounds, prior_likes)
    shares = _group_shares(played, tastes, groups, prior_likes).checkpoint(eager=True)
    scored = (shares.select("track_id", F.posexplode("shares").alias("taste", "score"))
              .withColumn("one", F.lit(1))
              .withColumn("order", F.struct((-F.col("score")).alias("worst"), "track_id")))
    ranked = running_total_within(scored, "taste", "order", "one", "place", "n_tracks")

    n_tracks = shares.count()
    users = (played.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_played"))
             .join(tastes, "user_id"))
    slot = (F.col("taste") * F.lit(n_tracks) + F.col("place")).alias("slot")
    places = F.sequence(F.lit(1).cast("long"), F.least(F.lit(n_tracks), F.col("n_played") + k))
    offered = join_hubs(users.select("user_id", "taste", F.explode(places).alias("place"))
                        .select("user_id", "place", slot),
                        ranked.select(slot, "track_id", "score"), "slot")
    best = Window.partitionBy("user_id").orderBy("place")  # each task passes on k rows at most
    return (offered.join(played.select("user_id", "track_id"), ["user_id", "track_id"], "left_anti")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("user_id", "rank", "track_id", "score"))


def run_track_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    return track_recommendations(events_of(spark, base_dir))
