"""Call detail record jobs over ``call_lines``.

A call is long-distance (STD) when its flag is exactly the text ``1``. A
call's minutes are its elapsed whole seconds divided by 60, truncated toward
zero, and each call is truncated before summing. Times are UTC instants and
all calendar arithmetic is done on epoch values, so results never depend on
the session time zone. Callers and callees compare as text.

The frequent caller is harmless to every aggregate here (map-side partial
aggregation); distinct counts first reduce to distinct (key, value) pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.functions.times import (
    elapsed_seconds,
    truncated_quotient,
    utc_date,
    utc_hour,
    whole_minutes,
)
from linetally.operators.aggregate import having_at_least
from linetally.operators.rank import (
    latest_within,
    previous_within,
    running_total_within,
    top_k,
)
from linetally.operators.rows import filter_flag, with_elapsed_minutes
from linetally.operators.sketch import approx_distinct, approx_quantiles_by
from linetally.sources.landing import read_table
from linetally.sources.parsers import call_records

MIN_MINUTES = 60
TOP_CALLERS_K = 10
LATENESS_SECONDS = 3_600
DAY_SECONDS = 86_400


def calls_of(spark: SparkSession, base_dir: str, std_only: bool = False) -> DataFrame:
    """Valid calls of the landing; ``std_only`` drops other calls before any shuffle."""
    return call_records(read_table(spark, base_dir, "call_lines"), std_only=std_only).rows


def std_calls(calls: DataFrame) -> DataFrame:
    """Valid calls whose flag is exactly ``1``."""
    return filter_flag(calls, "flag", "1").select("line_id", "caller", "callee", "start_ts",
                                                  "end_ts")


def with_durations(calls: DataFrame) -> DataFrame:
    """Add ``seconds`` (end minus start) and truncated ``minutes``."""
    return with_elapsed_minutes(calls, "start_ts", "end_ts")


def call_durations(calls: DataFrame) -> DataFrame:
    """Each STD call's elapsed seconds and truncated minutes."""
    return with_durations(std_calls(calls)).select("line_id", "caller", "seconds", "minutes")


def std_minutes_per_caller(calls: DataFrame) -> DataFrame:
    """Per caller with an STD call: summed truncated minutes and number of calls."""
    return call_durations(calls).groupBy("caller").agg(
        F.sum("minutes").alias("minutes"), F.count(F.lit(1)).alias("calls"))


def heavy_callers(calls: DataFrame, min_minutes: int = MIN_MINUTES) -> DataFrame:
    """Callers whose STD minutes total at least ``min_minutes``."""
    return having_at_least(std_minutes_per_caller(calls), "minutes", min_minutes).select(
        "caller", "minutes")


def calls_per_caller(calls: DataFrame) -> DataFrame:
    """Per caller: valid calls and how many are STD."""
    return calls.groupBy("caller").agg(F.count(F.lit(1)).alias("calls"),
                                       F.sum(F.col("std").cast("long")).alias("std_calls"))


def daily_std_minutes(calls: DataFrame) -> DataFrame:
    """Per caller and UTC day of call start: STD minutes and calls."""
    durations = with_durations(std_calls(calls)).withColumn("day", utc_date("start_ts"))
    return durations.groupBy("caller", "day").agg(F.sum("minutes").alias("minutes"),
                                                  F.count(F.lit(1)).alias("calls"))


def callee_minutes_received(calls: DataFrame) -> DataFrame:
    """Per callee with an STD call: minutes, calls and distinct callers."""
    return with_durations(std_calls(calls)).groupBy("callee").agg(
        F.sum("minutes").alias("minutes"), F.count(F.lit(1)).alias("calls"),
        F.count_distinct("caller").alias("callers"))


def caller_callee_pair_minutes(calls: DataFrame) -> DataFrame:
    """Per ordered (caller, callee): calls, STD calls and STD minutes."""
    minutes = F.when(F.col("std"), whole_minutes(elapsed_seconds("start_ts", "end_ts")))
    return calls.groupBy("caller", "callee").agg(
        F.count(F.lit(1)).alias("calls"),
        F.sum(F.col("std").cast("long")).alias("std_calls"),
        F.coalesce(F.sum(minutes), F.lit(0)).cast("long").alias("std_minutes"))


def caller_callee_reciprocity(calls: DataFrame) -> DataFrame:
    """Per ordered (caller, callee): traffic each way and whether it is two-way.

    Each ordered pair meets its reverse through one join keyed by the pair,
    so a busy number never lands in one task. Returns ``calls``,
    ``reverse_calls``, ``std_minutes``, ``reverse_std_minutes``,
    ``reciprocal`` and ``minutes_share`` (this direction's share of the
    pair's STD minutes, null when both directions are zero).
    """
    pairs = caller_callee_pair_minutes(calls).where(F.col("caller") != F.col("callee"))
    reverse = pairs.select(F.col("callee").alias("caller"), F.col("caller").alias("callee"),
                           F.col("calls").alias("reverse_calls"),
                           F.col("std_minutes").alias("reverse_std_minutes"))
    both = pairs.join(reverse, ["caller", "callee"], "left")
    total = F.col("std_minutes") + F.coalesce("reverse_std_minutes", F.lit(0))
    return both.select(
        "caller", "callee", "calls",
        F.coalesce("reverse_calls", F.lit(0)).cast("long").alias("reverse_calls"),
        "std_minutes",
        F.coalesce("reverse_std_minutes", F.lit(0)).cast("long").alias("reverse_std_minutes"),
        F.col("reverse_calls").isNotNull().alias("reciprocal"),
        F.when(total != 0, F.col("std_minutes") / total).alias("minutes_share"))


def call_hour_profile(calls: DataFrame) -> DataFrame:
    """Per UTC hour of call start: calls, STD calls and STD elapsed seconds."""
    seconds = F.when(F.col("std"), elapsed_seconds("start_ts", "end_ts"))
    return (calls.where(F.col("start_ts").isNotNull())
            .groupBy(utc_hour("start_ts").alias("hour")).agg(
                F.count(F.lit(1)).alias("calls"),
                F.sum(F.col("std").cast("long")).alias("std_calls"),
                F.coalesce(F.sum(seconds), F.lit(0)).cast("long").alias("std_seconds")))


def caller_weekly_profile(calls: DataFrame) -> DataFrame:
    """Per caller and ISO day of week (1 Monday to 7 Sunday) of the UTC call start.

    Counts calls with a start time, the STD ones among them and their
    truncated minutes, to show callers whose long-distance traffic gathers on
    a few days. The day comes from epoch days (1970-01-01 was a Thursday).
    """
    days = F.floor(F.unix_seconds("start_ts") / F.lit(DAY_SECONDS))
    weekday = (F.pmod(days + F.lit(3), F.lit(7)) + F.lit(1)).cast("int")
    minutes = F.when(F.col("std"), whole_minutes(elapsed_seconds("start_ts", "end_ts")))
    return (calls.where(F.col("start_ts").isNotNull())
            .groupBy("caller", weekday.alias("weekday")).agg(
                F.count(F.lit(1)).alias("calls"),
                F.sum(F.col("std").cast("long")).alias("std_calls"),
                F.coalesce(F.sum(minutes), F.lit(0)).cast("long").alias("std_minutes")))


def call_anomalies(calls: DataFrame) -> DataFrame:
    """STD calls that end before they start or last more than a day."""
    kind = (F.when(F.col("seconds") < 0, F.lit("negative"))
            .when(F.col("seconds") > DAY_SECONDS, F.lit("over_a_day")))
    return (call_durations(calls).withColumn("kind", kind)
            .where(F.col("kind").isNotNull())
            .select("line_id", "caller", "seconds", "kind"))


def late_call_arrivals(calls: DataFrame, lateness_seconds: int = LATENESS_SECONDS) -> DataFrame:
    """Calls that reached the landing more than ``lateness_seconds`` after ending."""
    delay_micros = F.unix_micros("arrived_at") - F.unix_micros("end_ts")
    return (calls.where(F.col("end_ts").isNotNull())
            .where(delay_micros > F.lit(lateness_seconds * 1_000_000))
            .select("line_id", "caller", "end_ts", "arrived_at",
                    truncated_quotient(delay_micros, 1_000_000).alias("delay_seconds")))


def distinct_callees_per_caller(calls: DataFrame) -> DataFrame:
    """Per caller: distinct callees and valid calls."""
    return calls.groupBy("caller").agg(F.count_distinct("callee").alias("callees"),
                                       F.count(F.lit(1)).alias("calls"))


def approx_distinct_callees_per_caller(calls: DataFrame) -> DataFrame:
    """Per caller: exact calls and a HyperLogLog estimate of distinct callees."""
    return calls.groupBy("caller").agg(
        F.count(F.lit(1)).alias("calls"),
        approx_distinct("callee").cast("long").alias("callees"))


def approx_std_call_quantiles(calls: DataFrame) -> DataFrame:
    """Per caller: STD calls and approximate median and 90th percentile seconds."""
    return approx_quantiles_by(call_durations(calls), "caller", "seconds", [0.5, 0.9],
                               ["p50_seconds", "p90_seconds"], count_name="calls")


def top_std_callers(calls: DataFrame, k: int = TOP_CALLERS_K) -> DataFrame:
    """The ``k`` callers with the most STD minutes, ties by caller text."""
    ranked = top_k(std_minutes_per_caller(calls), k,
                   [F.col("minutes").desc(), F.col("caller").asc()])
    return ranked.select("rank", "caller", "minutes", "calls")


def _running(calls: DataFrame) -> DataFrame:
    """Calls that take time, with their ends in seconds since 1970."""
    return (calls.withColumn("_from", F.unix_seconds("start_ts"))
            .withColumn("_to", F.unix_seconds("end_ts")).where(F.col("_to") > F.col("_from")))


def peak_concurrent_calls(calls: DataFrame) -> DataFrame:
    """Per UTC day on which a call starts: the most calls running at once, and since when.

    A call counts on every day it touches, up to but not including its end.
    """
    day = F.explode(F.sequence(F.floor(F.col("_from") / DAY_SECONDS),
                               F.floor((F.col("_to") - 1) / DAY_SECONDS)))
    parts = _running(calls).select("_from", "_to", day.alias("_day"))
    midnight = F.col("_day") * DAY_SECONDS
    begins = parts.select("_day", F.greatest("_from", midnight).alias("_at"), F.lit(1).alias("change"),
                          (F.col("_from") >= midnight).alias("starts"))
    stops = parts.where(F.col("_to") < midnight + DAY_SECONDS).select(
        "_day", F.col("_to").alias("_at"), F.lit(-1).alias("change"), F.lit(False).alias("starts"))
    moments = begins.union(stops).groupBy("_day", "_at").agg(
        F.sum("change").alias("change"), F.count_if(F.col("change") > 0).alias("calls"),
        F.max("starts").alias("starts"))
    counted = running_total_within(moments, "_day", "_at", "change", "running")
    return (counted.groupBy("_day")
            .agg(F.sum("calls").alias("calls"), F.max("starts").alias("starts"),
                 F.max(F.struct("running", -F.col("_at"))).alias("top")).where("starts")
            .select(F.date_from_unix_date(F.col("_day").cast("int")).alias("day"), "calls",
                    F.col("top.running").alias("peak"),
                    F.timestamp_seconds(-F.col("top.col2")).alias("peak_at")))


def simultaneous_calls(calls: DataFrame) -> DataFrame:
    """Calls placed while another call of the same number was running, with their number.

    A call overlaps all calls of its caller but those that start at its end or later
    and those that end at its start or earlier. Running totals per caller give both
    numbers, so calls are never compared in pairs and a busy caller spans many tasks.
    """
    running = _running(calls.where(F.col("caller").isNotNull()))
    moments = (running.select("caller", F.col("_from").alias("_at"), F.lit(1).alias("starts"),
                              F.lit(0).alias("ends"))
               .union(running.select("caller", "_to", F.lit(0), F.lit(1)))
               .groupBy("caller", "_at").agg(F.sum("starts").alias("starts"),
                                             F.sum("ends").alias("ends")))
    started = running_total_within(moments, "caller", "_at", "starts", "_started", "_all_starts")
    known = running_total_within(started, "caller", "_at", "ends", "_ended", "_all_ends")
    before_end = known.select("caller", F.col("_at").alias("_to"),
                              (F.col("_started") - F.col("starts")).alias("_begun"))
    before_start = known.select("caller", F.col("_at").alias("_from"), "_ended")
    return (running.join(before_end, ["caller", "_to"]).join(before_start, ["caller", "_from"])
            .withColumn("overlaps", F.col("_begun") - F.col("_ended") - 1).where("overlaps > 0")
            .select("line_id", "caller", "callee", "start_ts", "end_ts", "overlaps"))


CALL_BACK_SECONDS = 86_400


def call_backs(calls: DataFrame, window_seconds: int = CALL_BACK_SECONDS) -> DataFrame:
    """The first call back from the called number within ``window_seconds`` of each call's end.

    The calls of a pair of numbers, in one direction, are put in order of time together
    with the ends of the calls in the other, from the last to the first. The first call
    back is then the latest one met before an end, so no two calls are ever compared and a
    busy pair spans many tasks.
    """
    started = calls.where(F.col("start_ts").isNotNull())

    def moments(rows: DataFrame, one: str, other: str, at: str, ends: int, found) -> DataFrame:
        # Of calls back that start together, that with the smallest line_id comes last.
        return rows.select(F.concat_ws("|", one, other).alias("_pair"), (-F.unix_seconds(at)).alias("_before"),
                           F.lit(ends).alias("_ends"), (-F.col("line_id")).alias("_line"), "line_id",
                           "caller", "callee", "end_ts", found.alias("_call"))

    back = F.struct(F.unix_seconds("start_ts").alias("at"), F.col("line_id").alias("line_id"))
    ended = started.where((F.col("end_ts") >= F.col("start_ts")) & (F.col("caller") != F.col("callee")))
    both = moments(started, "callee", "caller", "start_ts", 0, back).union(
        moments(ended, "caller", "callee", "end_ts", 1, F.lit(None).cast("struct<at:bigint,line_id:bigint>")))
    wait = F.col("_back.at") - F.unix_seconds("end_ts")
    return (latest_within(both, "_pair", ["_before", "_ends", "_line"], "_call", "_back").where("_ends = 1")
            .select("line_id", "caller", "callee", "end_ts", F.col("_back.line_id").alias("return_line_id"),
                    wait.alias("wait_seconds"))
            .where(F.col("wait_seconds") <= window_seconds))


# A call's day, hour and flag as bits of one number. A field with all bits set is left out.
_STD_BITS, _HOUR_BITS, _DAY_BITS = 0b11, 0b11111 << 2, 0x3FFFFF << 7
_FIRST_DAY = 1_000_000  # days before 1970; earlier than year 0
_LEFT_OUT = [day | hour | std for day in (0, _DAY_BITS) for hour in (0, _HOUR_BITS) for std in (0, _STD_BITS)]


def call_volume_subtotals(calls: DataFrame) -> DataFrame:
    """Calls and distinct numbers by UTC day, hour and STD flag, with all subtotals.

    A column that a subtotal leaves out is null. The hours in which a number has calls are
    gathered first, 48 a day at most, so that each number is counted for all eight levels
    where it is and only counts travel from there.
    """
    day = (F.unix_date(utc_date("start_ts")) + _FIRST_DAY) * 128
    hours = (calls.where(F.col("start_ts").isNotNull())
             .select((day + utc_hour("start_ts") * 4 + F.col("std").cast("int")).alias("cell"), "caller", "callee"))
    levels = F.array(*[F.col("cell").bitwiseOR(F.lit(left_out)) for left_out in _LEFT_OUT])
    totals = (hours.groupBy("cell").agg(F.count(F.lit(1)).alias("calls"))
              .select(F.explode(levels).alias("cell"), "calls", F.lit(0).alias("callers"), F.lit(0).alias("callees")))
    sides = F.array(*[F.struct(F.lit(side).alias("side"), F.col(side).alias("number")) for side in ("caller", "callee")])
    numbers = (hours.select("cell", F.inline(sides)).where(F.col("number").isNotNull())
               .groupBy("side", "number").agg(F.collect_set("cell").alias("cells")))
    every = F.flatten(F.transform("cells", lambda cell: F.array(
        *[cell.bitwiseOR(F.lit(left_out)) for left_out in _LEFT_OUT])))
    counted = numbers.select("side", F.explode(F.array_distinct(every)).alias("cell")).select(
        "cell", F.lit(0).alias("calls"), *[(F.col("side") == side).cast("int").alias(f"{side}s")
                                           for side in ("caller", "callee")])

    def field(bits: int, value: Column) -> Column:
        return F.when(F.col("cell").bitwiseAND(F.lit(bits)) != bits, value)

    return (totals.union(counted).groupBy("cell").agg(*[F.sum(c).alias(c) for c in ("calls", "callers", "callees")])
            .select(field(_DAY_BITS, F.date_from_unix_date(F.shiftright("cell", 7) - _FIRST_DAY)).alias("day"),
                    field(_HOUR_BITS, F.shiftright("cell", 2).bitwiseAND(F.lit(31))).alias("hour"),
                    field(_STD_BITS, F.col("cell").bitwiseAND(F.lit(1)) == 1).alias("std"),
                    "calls", "callers", "callees"))


BURST_GAP_SECONDS = 300


def with_bursts(starts: DataFrame, gap_seconds: int = BURST_GAP_SECONDS) -> DataFrame:
    """Add ``burst`` to rows of ``caller`` and ``at`` (seconds): when the row's burst began.

    Neighbours of a caller that are at most ``gap_seconds`` apart belong to the same burst.
    A busy caller spans many tasks.
    """
    moments = previous_within(starts.select("caller", "at").distinct(), "caller", "at", "_previous",
                              keep_part=True)
    begins = F.col("_previous").isNull() | (F.col("at") - F.col("_previous") > gap_seconds)
    begun = latest_within(moments.withColumn("_first", F.when(begins, F.col("at"))), "caller", ["at"],
                          "_first", "burst", has_part=True)
    return starts.join(begun.select("caller", "at", "burst"), ["caller", "at"])


def run_call_backs(spark: SparkSession, base_dir: str) -> DataFrame:
    return call_backs(calls_of(spark, base_dir))


def run_call_volume_subtotals(spark: SparkSession, base_dir: str) -> DataFrame:
    return call_volume_subtotals(calls_of(spark, base_dir))


def run_parse_call_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return calls_of(spark, base_dir)


def run_std_calls(spark: SparkSession, base_dir: str) -> DataFrame:
    return std_calls(calls_of(spark, base_dir, std_only=True))


def run_call_durations(spark: SparkSession, base_dir: str) -> DataFrame:
    return call_durations(calls_of(spark, base_dir, std_only=True))


def run_std_minutes_per_caller(spark: SparkSession, base_dir: str) -> DataFrame:
    return std_minutes_per_caller(calls_of(spark, base_dir, std_only=True))


def run_heavy_callers(spark: SparkSession, base_dir: str) -> DataFrame:
    return heavy_callers(calls_of(spark, base_dir, std_only=True))


def run_calls_per_caller(spark: SparkSession, base_dir: str) -> DataFrame:
    return calls_per_caller(calls_of(spark, base_dir))


def run_daily_std_minutes(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_std_minutes(calls_of(spark, base_dir, std_only=True))


def run_callee_minutes_received(spark: SparkSession, base_dir: str) -> DataFrame:
    return callee_minutes_received(calls_of(spark, base_dir, std_only=True))


def run_caller_callee_pair_minutes(spark: SparkSession, base_dir: str) -> DataFrame:
    return caller_callee_pair_minutes(calls_of(spark, base_dir))


def run_caller_callee_reciprocity(spark: SparkSession, base_dir: str) -> DataFrame:
    return caller_callee_reciprocity(calls_of(spark, base_dir))


def run_call_hour_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return call_hour_profile(calls_of(spark, base_dir))


def run_caller_weekly_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return caller_weekly_profile(calls_of(spark, base_dir))


def run_call_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    return call_anomalies(calls_of(spark, base_dir, std_only=True))


def run_late_call_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    return late_call_arrivals(calls_of(spark, base_dir))


def run_distinct_callees_per_caller(spark: SparkSession, base_dir: str) -> DataFrame:
    return distinct_callees_per_caller(calls_of(spark, base_dir))


def run_approx_distinct_callees_per_caller(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_distinct_callees_per_caller(calls_of(spark, base_dir))


def run_approx_std_call_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_std_call_quantiles(calls_of(spark, base_dir, std_only=True))


def run_top_std_callers(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_std_callers(calls_of(spark, base_dir, std_only=True))


def run_peak_concurrent_calls(spark: SparkSession, base_dir: str) -> DataFrame:
    return peak_concurrent_calls(calls_of(spark, base_dir))


def run_simultaneous_calls(spark: SparkSession, base_dir: str) -> DataFrame:
    return simultaneous_calls(calls_of(spark, base_dir))


# Reference SQL (DuckDB) over the landing tables, used by the tests.

CALL_RECORDS_SQL = r"""
with d as (select distinct on (line_id) line_id, line, arrived_at from call_lines),
f as (select line_id, arrived_at,
             string_split(regexp_replace(line, '\|+$', ''), '|') as f from d
      where line is not null),
g as (select line_id, arrived_at, f[1] as caller, f[2] as callee, f[5] as flag, len(f) as n,
             case when regexp_full_match(f[3], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]')
                  then try_strptime(f[3] || ' +0000', '%Y-%m-%d %H:%M:%S %z') end as start_ts,
             case when regexp_full_match(f[4], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]')
                  then try_strptime(f[4] || ' +0000', '%Y-%m-%d %H:%M:%S %z') end as end_ts
      from f)
select line_id, caller, callee, start_ts, end_ts, flag, flag = '1' as std, arrived_at
from g
where n >= 5 and (flag <> '1' or (start_ts is not null and end_ts is not null))
"""

CALL_DURATIONS_SQL = f"""
select line_id, caller,
       (epoch(end_ts) - epoch(start_ts))::bigint as seconds,
       trunc((epoch(end_ts) - epoch(start_ts)) / 60)::bigint as minutes
from ({CALL_RECORDS_SQL}) where std
"""

STD_CALLS_SQL = (f"select line_id, caller, callee, start_ts, end_ts "
                 f"from ({CALL_RECORDS_SQL}) where std")

STD_MINUTES_PER_CALLER_SQL = f"""
select caller, sum(minutes)::bigint as minutes, count(*)::bigint as calls
from ({CALL_DURATIONS_SQL}) group by 1
"""

HEAVY_CALLERS_SQL = f"""
select caller, minutes from ({STD_MINUTES_PER_CALLER_SQL}) where minutes >= {MIN_MINUTES}
"""

CALLS_PER_CALLER_SQL = f"""
select caller, count(*)::bigint as calls, count(*) filter (where std)::bigint as std_calls
from ({CALL_RECORDS_SQL}) group by 1
"""

DAILY_STD_MINUTES_SQL = f"""
select caller, (start_ts at time zone 'UTC')::date as day,
       sum(trunc((epoch(end_ts) - epoch(start_ts)) / 60))::bigint as minutes,
       count(*)::bigint as calls
from ({CALL_RECORDS_SQL}) where std group by 1, 2
"""

CALLEE_MINUTES_RECEIVED_SQL = f"""
select callee, sum(trunc((epoch(end_ts) - epoch(start_ts)) / 60))::bigint as minutes,
       count(*)::bigint as calls, count(distinct caller)::bigint as callers
from ({CALL_RECORDS_SQL}) where std group by 1
"""

CALLER_CALLEE_PAIR_MINUTES_SQL = f"""
select caller, callee, count(*)::bigint as calls,
       count(*) filter (where std)::bigint as std_calls,
       coalesce(sum(trunc((epoch(end_ts) - epoch(start_ts)) / 60)) filter (where std), 0)::bigint
         as std_minutes
from ({CALL_RECORDS_SQL}) group by 1, 2
"""

CALL_HOUR_PROFILE_SQL = f"""
select hour((start_ts at time zone 'UTC'))::int as hour, count(*)::bigint as calls,
       count(*) filter (where std)::bigint as std_calls,
       coalesce(sum(epoch(end_ts) - epoch(start_ts)) filter (where std), 0)::bigint as std_seconds
from ({CALL_RECORDS_SQL}) where start_ts is not null group by 1
"""

CALL_ANOMALIES_SQL = f"""
select line_id, caller, seconds,
       case when seconds < 0 then 'negative' else 'over_a_day' end as kind
from ({CALL_DURATIONS_SQL}) where seconds < 0 or seconds > {DAY_SECONDS}
"""

LATE_CALL_ARRIVALS_SQL = f"""
select line_id, caller, end_ts, arrived_at,
       trunc((epoch_us(arrived_at) - epoch_us(end_ts)) / 1000000)::bigint as delay_seconds
from ({CALL_RECORDS_SQL})
where end_ts is not null and epoch_us(arrived_at) - epoch_us(end_ts) > {LATENESS_SECONDS}::bigint * 1000000
"""

DISTINCT_CALLEES_PER_CALLER_SQL = f"""
select caller, count(distinct callee)::bigint as callees, count(*)::bigint as calls
from ({CALL_RECORDS_SQL}) group by 1
"""

TOP_STD_CALLERS_SQL = f"""
select rank, caller, minutes, calls from (
  select row_number() over (order by minutes desc, caller)::int as rank, caller, minutes, calls
  from ({STD_MINUTES_PER_CALLER_SQL}))
where rank <= {TOP_CALLERS_K}
"""

CALLER_CALLEE_RECIPROCITY_SQL = f"""
with p as ({CALLER_CALLEE_PAIR_MINUTES_SQL}),
q as (select * from p where caller <> callee)
select a.caller, a.callee, a.calls, coalesce(b.calls, 0)::bigint as reverse_calls,
       a.std_minutes, coalesce(b.std_minutes, 0)::bigint as reverse_std_minutes,
       b.calls is not null as reciprocal,
       case when a.std_minutes + coalesce(b.std_minutes, 0) <> 0
            then a.std_minutes / (a.std_minutes + coalesce(b.std_minutes, 0)) end as minutes_share
from q a left join q b on a.caller = b.callee and a.callee = b.caller
"""

CALLER_WEEKLY_PROFILE_SQL = f"""
select caller, isodow(start_ts at time zone 'UTC')::int as weekday, count(*)::bigint as calls,
       count(*) filter (where std)::bigint as std_calls,
       coalesce(sum(trunc((epoch(end_ts) - epoch(start_ts)) / 60)) filter (where std), 0)::bigint
         as std_minutes
from ({CALL_RECORDS_SQL}) where start_ts is not null group by 1, 2
"""
