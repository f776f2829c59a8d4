"""Listening jobs over ``listen_lines``: pipe-delimited events, one per line_id.

Fields: user id, track id, shared, radio and skipped flags (summed as
integers). User ids compare as integers (``007`` is user 7), track ids as
text. Redelivered lines are reduced to one row per ``line_id`` by the parser
before any measure is taken.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linetally.functions.times import utc_date
from linetally.operators.aggregate import totals_by
from linetally.operators.rank import global_rank, previous_within
from linetally.operators.similar import similar_sets
from linetally.operators.sketch import approx_distinct
from linetally.sources.landing import read_table
from linetally.sources.parsers import listen_events


def events_of(spark: SparkSession, base_dir: str) -> DataFrame:
    return listen_events(read_table(spark, base_dir, "listen_lines")).rows


def _activity(events: DataFrame, *keys: str) -> DataFrame:
    return totals_by(events, list(keys), {"shared": "shared", "radio": "radio",
                                          "skipped": "skipped"},
                     count_name="total", order=["shared", "radio", "total", "skipped"])


def listener_activity(events: DataFrame) -> DataFrame:
    """Per user: sums of shared, radio and skipped and the number of events."""
    return _activity(events, "user_id")


def listener_activity_text(events: DataFrame) -> DataFrame:
    """Listener activity as ``user<TAB>shared radio total skipped`` lines with rank."""
    activity = listener_activity(events)
    ranked = global_rank(activity, ["user_id"])
    text = F.concat(F.col("user_id").cast("string"), F.lit("\t"),
                    F.concat_ws(" ", *[F.col(c).cast("string")
                                       for c in ("shared", "radio", "total", "skipped")]))
    return ranked.select("rank", text.alias("text"))


def daily_listener_activity(events: DataFrame) -> DataFrame:
    """Listener activity per user and UTC day of arrival."""
    return _activity(events.withColumn("day", utc_date("arrived_at")), "user_id", "day")


def track_activity(events: DataFrame) -> DataFrame:
    """Per track: plays, distinct listeners and flag sums."""
    return events.groupBy("track_id").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct("user_id").alias("listeners"),
        F.sum(F.col("shared").cast("long")).alias("shared"),
        F.sum(F.col("radio").cast("long")).alias("radio"),
        F.sum(F.col("skipped").cast("long")).alias("skipped"))


def approx_track_listeners(events: DataFrame) -> DataFrame:
    """Per track: exact plays and a HyperLogLog estimate of distinct listeners."""
    return events.groupBy("track_id").agg(
        F.count(F.lit(1)).alias("plays"),
        approx_distinct("user_id").cast("long").alias("listeners"))


def user_track_plays(events: DataFrame) -> DataFrame:
    """Per user and track: plays and the sum of the skipped flag."""
    return events.groupBy("user_id", "track_id").agg(
        F.count(F.lit(1)).alias("plays"),
        F.sum(F.col("skipped").cast("long")).alias("skipped"))


def skip_rate_by_user(events: DataFrame) -> DataFrame:
    """Per user: plays, plays with a non-zero skipped flag, and their share."""
    return (events.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("plays"),
        F.sum(F.when(F.col("skipped") != 0, 1).otherwise(0)).cast("long").alias("skipped_plays"))
        .withColumn("skip_rate", (F.col("skipped_plays") / F.col("plays")).cast("double")))


SESSION_GAP_SECONDS = 1_800


def listener_sessions(events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Per user: plays, listening sessions and plays per session.

    A session is a run of a user's plays (by arrival time) in which no two
    consecutive plays are more than ``gap_seconds`` apart. The previous play
    of every play is found without gathering a user's plays in one task
    (``previous_within``), so a very active user costs no more than others.
    """
    previous = previous_within(events.select("user_id", "line_id", "arrived_at"),
                               "user_id", "arrived_at", "_previous")
    gap = F.unix_micros("arrived_at") - F.unix_micros("_previous")
    starts = F.col("_previous").isNull() | (gap > F.lit(gap_seconds * 1_000_000))
    return (previous.groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("plays"), F.sum(starts.cast("long")).alias("sessions"))
            .withColumn("plays_per_session",
                        (F.col("plays") / F.col("sessions")).cast("double")))


CHART_K = 40


def _week(day) -> Column:
    """The Monday on or before ``day``."""
    return F.date_sub(day, F.weekday(day))


def weekly_track_chart(events: DataFrame, k: int = CHART_K) -> DataFrame:
    """The ``k`` most played tracks of each week, with their place the week before.

    ``previous_rank`` is null for a track that was not in the chart of the week
    before; ``weeks_on_chart`` counts its charts so far, this one included.
    """
    plays = (events.groupBy(_week(utc_date("arrived_at")).alias("week"), "track_id")
             .agg(F.count(F.lit(1)).alias("plays")))
    order = Window.partitionBy("week").orderBy(F.col("plays").desc(), "track_id")
    chart = plays.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    # A track has one row per week at most from here on.
    weeks = Window.partitionBy("track_id").orderBy("week")
    followed = F.lag("week").over(weeks) == F.date_sub("week", 7)
    return chart.select("week", "rank", "track_id", "plays",
                        F.when(followed, F.lag("rank").over(weeks)).alias("previous_rank"),
                        F.row_number().over(weeks).cast("long").alias("weeks_on_chart"))


def listener_retention(events: DataFrame) -> DataFrame:
    """Of the listeners who first appear in a week, how many listen so many weeks later."""
    weeks = events.select("user_id", _week(utc_date("arrived_at")).alias("week")).distinct()
    # One row per user and week, so a user's window is as long as the log has weeks.
    joined = weeks.withColumn("cohort", F.min("week").over(Window.partitionBy("user_id")))
    later = (F.datediff("week", "cohort") / 7).cast("int")
    active = joined.groupBy("cohort", later.alias("weeks_later")).agg(
        F.count(F.lit(1)).alias("active"))
    size = F.max(F.when(F.col("weeks_later") == 0, F.col("active"))).over(
        Window.partitionBy("cohort"))
    return (active.withColumn("cohort_size", size)
            .select("cohort", "weeks_later", "cohort_size", "active",
                    (F.col("active") / F.col("cohort_size")).alias("retention")))


MIN_LISTENERS = 3
MIN_SIMILARITY = 0.3


def similar_tracks(events: DataFrame, min_listeners: int = MIN_LISTENERS,
                   min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """Pairs of tracks that share ``min_similarity`` of the listeners of either.

    A few in a thousand such pairs may be missing (see ``similar_sets``); the numbers
    given are exact.
    """
    listeners = events.select("track_id", "user_id").distinct()
    return similar_sets(listeners, "track_id", "user_id", min_listeners, min_similarity).toDF(
        "track_a", "track_b", "listeners_a", "listeners_b", "shared", "similarity")


def run_similar_tracks(spark: SparkSession, base_dir: str) -> DataFrame:
    return similar_tracks(events_of(spark, base_dir))


def run_listener_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    return listener_sessions(events_of(spark, base_dir))


def run_parse_listen_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return events_of(spark, base_dir)


def run_listener_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    return listener_activity(events_of(spark, base_dir))


def run_listener_activity_text(spark: SparkSession, base_dir: str) -> DataFrame:
    return listener_activity_text(events_of(spark, base_dir))


def run_daily_listener_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_listener_activity(events_of(spark, base_dir))


def run_track_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    return track_activity(events_of(spark, base_dir))


def run_approx_track_listeners(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_track_listeners(events_of(spark, base_dir))


def run_user_track_plays(spark: SparkSession, base_dir: str) -> DataFrame:
    return user_track_plays(events_of(spark, base_dir))


def run_skip_rate_by_user(spark: SparkSession, base_dir: str) -> DataFrame:
    return skip_rate_by_user(events_of(spark, base_dir))


def run_weekly_track_chart(spark: SparkSession, base_dir: str) -> DataFrame:
    return weekly_track_chart(events_of(spark, base_dir))


def run_listener_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    return listener_retention(events_of(spark, base_dir))


# Reference SQL (DuckDB) over the landing tables, used by the tests.

LISTEN_EVENTS_SQL = r"""
with d as (select distinct on (line_id) line_id, line, arrived_at from listen_lines),
f as (select line_id, arrived_at,
             string_split(regexp_replace(line, '\|+$', ''), '|') as f from d
      where line is not null),
g as (select line_id, arrived_at, f[2] as track_id, len(f) as n,
             case when regexp_full_match(f[1], '[+-]?[0-9]+') then try_cast(f[1] as bigint) end as u,
             case when regexp_full_match(f[3], '[+-]?[0-9]+') then try_cast(f[3] as bigint) end as s,
             case when regexp_full_match(f[4], '[+-]?[0-9]+') then try_cast(f[4] as bigint) end as r,
             case when regexp_full_match(f[5], '[+-]?[0-9]+') then try_cast(f[5] as bigint) end as k
      from f)
select line_id, u::int as user_id, track_id, s::int as shared, r::int as radio, k::int as skipped,
       arrived_at
from g
where n >= 5 and u between -2147483648 and 2147483647 and s between -2147483648 and 2147483647
  and r between -2147483648 and 2147483647 and k between -2147483648 and 2147483647
"""

LISTENER_ACTIVITY_SQL = f"""
select user_id, sum(shared)::bigint as shared, sum(radio)::bigint as radio,
       count(*)::bigint as total, sum(skipped)::bigint as skipped
from ({LISTEN_EVENTS_SQL}) group by 1
"""

LISTENER_ACTIVITY_TEXT_SQL = f"""
select row_number() over (order by user_id)::bigint as rank,
       user_id::varchar || chr(9) || shared::varchar || ' ' || radio::varchar || ' ' ||
       total::varchar || ' ' || skipped::varchar as text
from ({LISTENER_ACTIVITY_SQL})
"""

DAILY_LISTENER_ACTIVITY_SQL = f"""
select user_id, (arrived_at at time zone 'UTC')::date as day,
       sum(shared)::bigint as shared, sum(radio)::bigint as radio,
       count(*)::bigint as total, sum(skipped)::bigint as skipped
from ({LISTEN_EVENTS_SQL}) group by 1, 2
"""

TRACK_ACTIVITY_SQL = f"""
select track_id, count(*)::bigint as plays, count(distinct user_id)::bigint as listeners,
       sum(shared)::bigint as shared, sum(radio)::bigint as radio, sum(skipped)::bigint as skipped
from ({LISTEN_EVENTS_SQL}) group by 1
"""

USER_TRACK_PLAYS_SQL = f"""
select user_id, track_id, count(*)::bigint as plays, sum(skipped)::bigint as skipped
from ({LISTEN_EVENTS_SQL}) group by 1, 2
"""

SKIP_RATE_BY_USER_SQL = f"""
select user_id, count(*)::bigint as plays,
       count(*) filter (where skipped <> 0)::bigint as skipped_plays,
       (count(*) filter (where skipped <> 0))::double / count(*) as skip_rate
from ({LISTEN_EVENTS_SQL}) group by 1
"""

LISTENER_SESSIONS_SQL = f"""
with e as ({LISTEN_EVENTS_SQL}),
g as (select user_id,
             lag(arrived_at) over (partition by user_id order by arrived_at) as prev,
             arrived_at from e),
s as (select user_id, count(*)::bigint as plays,
             count(*) filter (where prev is null
                              or epoch_us(arrived_at) - epoch_us(prev) > {SESSION_GAP_SECONDS} * 1000000
                             )::bigint as sessions
      from g group by 1)
select user_id, plays, sessions, plays::double / sessions as plays_per_session from s
"""
