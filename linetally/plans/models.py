"""Learned scores built from aggregations only.

``skip_propensity`` is a hierarchical Beta-Binomial model. Each user's and
each track's skip rate is shrunk toward the overall rate with a strength
estimated from the data by the method of moments; the two shrunk rates are
combined in log-odds into a prior for the (user, track) pair, and the pair's
own plays update that prior. Every quantity is a ``groupBy`` sum, so the
model trains in a fixed number of passes whatever the number of users or
tracks, and nothing per user or track is collected on the driver.

``call_volume_forecast`` forecasts each caller's STD minutes for the day
after the data ends by exponential smoothing of its daily series (days
without calls count as zero). The smoothing factor is chosen from a grid by
backtesting on the last observed day. Days without calls never materialise:
their weight enters through closed-form geometric sums.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.functions.times import utc_date
from linetally.operators.joins import join_hubs
from linetally.plans.calls import calls_of, std_calls, with_durations
from linetally.plans.listening import events_of

# Smoothing factors tried by the forecast backtest.
ALPHAS = (0.1, 0.2, 0.3, 0.5, 0.7, 0.9)


def _logit(p: Column) -> Column:
    return F.log(p / (F.lit(1.0) - p))


def _clip(p: Column, eps: float = 1e-6) -> Column:
    return F.least(F.greatest(p, F.lit(eps)), F.lit(1.0 - eps))


def _spreads(groups: DataFrame, mean: float) -> tuple[float, float]:
    """Spread of single plays and of the groups' true rates, by the method of moments.

    The spread of the observed rates, less the binomial noise expected at each
    group's size, estimates that of the true rates. Their ratio is the number of
    plays that the overall rate weighs.
    """
    stats = groups.agg(
        F.avg((F.col("k") / F.col("n") - F.lit(mean)) ** 2).alias("spread"),
        F.avg(F.lit(1.0) / F.col("n")).alias("inv_n")).first()
    single = mean * (1.0 - mean)
    between = max(stats["spread"] - single * stats["inv_n"], 0.0)
    return max(single - between, 0.0), between


def _shrunk(prior: Column, spreads: tuple[float, float]) -> Column:
    """The rate of ``k`` in ``n`` plays, drawn to ``prior``; without a spread, ``prior`` itself."""
    within, between = (F.lit(x) for x in spreads)
    return (F.col("k") * between + prior * within) / (F.col("n") * between + within)


def skip_propensity(events: DataFrame) -> DataFrame:
    """Per (user, track) pair: plays, skips and the learned skip probability."""
    labelled = events.select("user_id", "track_id",
                             (F.col("skipped") != 0).cast("long").alias("y"))
    pairs = labelled.groupBy("user_id", "track_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("y").alias("k")).cache()
    totals = pairs.agg(F.sum("n").alias("n"), F.sum("k").alias("k")).first()
    if not totals or not totals["n"]:
        pairs.unpersist()
        return pairs.select("user_id", "track_id", F.col("n").alias("plays"),
                            F.col("k").alias("skips"),
                            F.lit(None).cast("double").alias("skip_probability"))
    mean = min(max(totals["k"] / totals["n"], 1e-6), 1.0 - 1e-6)

    users = pairs.groupBy("user_id").agg(F.sum("n").alias("n"), F.sum("k").alias("k"))
    tracks = pairs.groupBy("track_id").agg(F.sum("n").alias("n"), F.sum("k").alias("k"))
    of_users, of_tracks = _spreads(users, mean), _spreads(tracks, mean)
    user_rate = users.select("user_id", _shrunk(F.lit(mean), of_users).alias("p_user"))
    track_rate = tracks.select("track_id", _shrunk(F.lit(mean), of_tracks).alias("p_track"))

    logit_mean = math.log(mean / (1.0 - mean))
    prior = F.lit(1.0) / (F.lit(1.0) + F.exp(-(
        _logit(_clip(F.col("p_user"))) + _logit(_clip(F.col("p_track"))) - F.lit(logit_mean))))
    with_prior = join_hubs(join_hubs(pairs, user_rate, "user_id"), track_rate, "track_id")
    # The prior weighs as many plays as the weaker of the two.
    spreads = min(of_users, of_tracks, key=lambda x: x[0] / x[1] if x[1] else math.inf)
    scored = with_prior.withColumn("skip_probability", _shrunk(prior, spreads))
    return scored.select("user_id", "track_id", F.col("n").alias("plays"),
                         F.col("k").alias("skips"), "skip_probability")


def daily_minutes(calls: DataFrame) -> DataFrame:
    """STD minutes per caller and UTC day of call start."""
    durations = with_durations(std_calls(calls)).withColumn("day", utc_date("start_ts"))
    return durations.groupBy("caller", "day").agg(F.sum("minutes").alias("minutes"))


def _level(num: Column, length: Column, alpha: float) -> Column:
    """Smoothed level from the weighted sum of a zero-filled series of ``length`` days."""
    decay = 1.0 - alpha
    total_weight = (F.lit(1.0) - F.pow(F.lit(decay), length)) / F.lit(alpha)
    return num / total_weight


def call_volume_forecast(calls: DataFrame, alphas: tuple[float, ...] = ALPHAS) -> DataFrame:
    """Per caller with STD calls: forecast STD minutes for the day after the data ends.

    Returns ``caller``, ``forecast_day``, ``forecast_minutes``,
    ``history_days`` and the chosen ``alpha``. One aggregation over the daily
    series computes, for every alpha at once, the weighted sums both for the
    backtest (forecasting the last day from the days before it) and for the
    forecast itself.
    """
    # One row per caller and day: small, and read twice below.
    daily = daily_minutes(calls).cache()
    bounds = daily.agg(F.max("day").alias("end")).first()
    if not bounds or bounds["end"] is None:
        daily.unpersist()
        return daily.select("caller", F.col("day").alias("forecast_day"),
                            F.col("minutes").cast("double").alias("forecast_minutes"),
                            F.lit(0).alias("history_days"), F.lit(0.0).alias("alpha"))
    end = F.lit(bounds["end"])
    before = F.date_sub(end, 1)
    minutes = F.col("minutes").cast("double")
    sums = []
    for i, alpha in enumerate(alphas):
        decay = F.lit(1.0 - alpha)
        sums.append(F.sum(F.when(F.col("day") <= before,
                                 minutes * F.pow(decay, F.datediff(before, F.col("day"))))
                          ).alias(f"_back{i}"))
        sums.append(F.sum(minutes * F.pow(decay, F.datediff(end, F.col("day")))).alias(f"_now{i}"))
    per_caller = daily.groupBy("caller").agg(
        F.min("day").alias("first_day"),
        F.sum(F.when(F.col("day") == end, minutes)).alias("_last"),
        *sums).cache()

    back_length = F.datediff(before, F.col("first_day")) + 1
    errors = per_caller.where(F.col("first_day") <= before).agg(
        *[F.sum(F.abs(F.coalesce("_last", F.lit(0.0)) -
                      _level(F.coalesce(f"_back{i}", F.lit(0.0)), back_length, alpha)))
          for i, alpha in enumerate(alphas)]).first()
    daily.unpersist()
    best = 0
    for i in range(len(alphas)):
        if errors[i] is not None and (errors[best] is None or errors[i] < errors[best]):
            best = i
    length = F.datediff(end, F.col("first_day")) + 1
    return per_caller.select(
        "caller", F.date_add(end, 1).alias("forecast_day"),
        _level(F.col(f"_now{best}"), length, alphas[best]).cast("double").alias("forecast_minutes"),
        length.cast("int").alias("history_days"), F.lit(alphas[best]).alias("alpha"))


def run_skip_propensity(spark: SparkSession, base_dir: str) -> DataFrame:
    return skip_propensity(events_of(spark, base_dir))


def run_call_volume_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    return call_volume_forecast(calls_of(spark, base_dir, std_only=True))
