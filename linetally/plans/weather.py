"""Weather jobs over the observation landing (``station_lines``).

Readings of NaN or exactly -9999.0 stand for a missing value. Labels follow
strict, independent thresholds: a day is hot when its maximum exceeds 40.0
and cold when its minimum is below 10.0; NaN is neither and the -9999.0
sentinel counts as cold. No job here needs more than one shuffle except
``hot_streaks``, which works on distinct station days.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linetally.functions.numbers import is_missing_reading
from linetally.operators.rows import label_rows
from linetally.operators.runs import longest_day_runs
from linetally.sources.landing import read_table
from linetally.sources.parsers import station_readings

HOT = 40.0
COLD = 10.0


def observations(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "station_lines")


def is_hot(t_max: Column | str = "t_max", hot: float = HOT) -> Column:
    c = F.col(t_max) if isinstance(t_max, str) else t_max
    return (c > F.lit(hot)) & ~F.isnan(c)


def is_cold(t_min: Column | str = "t_min", cold: float = COLD) -> Column:
    c = F.col(t_min) if isinstance(t_min, str) else t_min
    return (c < F.lit(cold)) & ~F.isnan(c)


def us_day(obs_date: Column | str = "obs_date") -> Column:
    """``yyyyMMdd`` text rewritten as ``MM-dd-yyyy`` by position, no calendar check."""
    d = F.col(obs_date) if isinstance(obs_date, str) else obs_date
    return F.concat_ws("-", F.substring(d, 5, 2), F.substring(d, 7, 2), F.substring(d, 1, 4))


def hot_cold_days(readings: DataFrame, hot: float = HOT, cold: float = COLD) -> DataFrame:
    """(``day``, ``label``) rows: zero, one or two per observation."""
    with_day = readings.select(us_day().alias("day"), "t_max", "t_min")
    return label_rows(with_day, [(is_hot("t_max", hot), "Hot Day"),
                                 (is_cold("t_min", cold), "Cold Day")], ["day"])


def _present(value: str) -> Column:
    return F.when(~is_missing_reading(value), F.col(value))


def station_temperature_extremes(readings: DataFrame) -> DataFrame:
    """Per station: highest maximum, lowest minimum, number of readings."""
    return readings.groupBy("station").agg(
        F.max(_present("t_max")).alias("max_t_max"),
        F.min(_present("t_min")).alias("min_t_min"),
        F.count(F.lit(1)).alias("readings"))


def station_monthly_extremes(readings: DataFrame) -> DataFrame:
    """Per station and ``yyyy-MM`` month: extremes and number of readings."""
    month = F.concat(F.substring("obs_date", 1, 4), F.lit("-"), F.substring("obs_date", 5, 2))
    return readings.groupBy("station", month.alias("month")).agg(
        F.max(_present("t_max")).alias("max_t_max"),
        F.min(_present("t_min")).alias("min_t_min"),
        F.count(F.lit(1)).alias("readings"))


def hot_cold_day_counts(readings: DataFrame) -> DataFrame:
    """Per station and year: lines, hot lines and cold lines."""
    return readings.groupBy("station", F.substring("obs_date", 1, 4).alias("year")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(is_hot().cast("long")).alias("hot_days"),
        F.sum(is_cold().cast("long")).alias("cold_days"))


def calendar_date(obs_date: Column | str = "obs_date") -> Column:
    """The date of ``yyyyMMdd`` text when it is a real calendar date, else null."""
    d = F.col(obs_date) if isinstance(obs_date, str) else obs_date
    return F.when(d.rlike(r"^[0-9]{8}\z"), F.try_to_date(d, "yyyyMMdd"))


def hot_streaks(readings: DataFrame) -> DataFrame:
    """Per station with a hot date: distinct hot dates and the longest hot run."""
    hot_dates = (readings.where(is_hot())
                 .select("station", calendar_date().alias("d"))
                 .where(F.col("d").isNotNull()))
    runs = longest_day_runs(hot_dates, "station", "d")
    return runs.select("station", F.col("days").alias("hot_days"), "longest_run", "run_start")


def station_coverage_gaps(readings: DataFrame) -> DataFrame:
    """Per station: first and last observed calendar day and the days missing between.

    Only real ``yyyyMMdd`` dates count. A station whose missing days are many
    has gaps in its files, so short hot streaks there may be artefacts.
    """
    days = readings.select("station", calendar_date().alias("d")).where(F.col("d").isNotNull())
    span = days.groupBy("station").agg(
        F.min("d").alias("first_day"), F.max("d").alias("last_day"),
        F.count_distinct("d").alias("observed_days"))
    return span.withColumn(
        "missing_days",
        (F.datediff("last_day", "first_day") + 1 - F.col("observed_days")).cast("long"))


def repeated_observations(readings_with_line: DataFrame) -> DataFrame:
    """Station days reported by more than one line, with distinct line texts."""
    return (readings_with_line.groupBy("station", "obs_date")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.count_distinct("line").alias("distinct_lines"))
            .where(F.col("copies") > 1))


def tidy(value: Column) -> Column:
    """``value``, or 0 if it is within 1e-9 of it."""
    return F.when(F.abs(value) <= 1e-9, F.lit(0.0)).otherwise(value)


def daily_temperatures(readings: DataFrame) -> DataFrame:
    """Each station's temperature ``t`` on each day ``d`` with a reading of both extremes."""
    middle = (F.col("t_max").cast("double") + F.col("t_min").cast("double")) / 2
    return (readings.where(~is_missing_reading("t_max") & ~is_missing_reading("t_min"))
            .select("station", calendar_date().alias("d"), middle.alias("t"))
            .where(F.col("d").isNotNull()).groupBy("station", "d").agg(F.avg("t").alias("t")))


def station_monthly_anomalies(readings: DataFrame) -> DataFrame:
    """How far each station's month was from its average for that calendar month.

    A day's temperature is the mean over its readings of the middle between maximum
    and minimum; readings without both, or without a real date, are left out. Every
    year weighs the same in ``normal_temp``. Values within 1e-9 of zero are zero.
    """
    months = daily_temperatures(readings).groupBy("station", F.date_format("d", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("days"), F.avg("t").alias("mean"))
    # As many rows as the station has years.
    same_month = Window.partitionBy("station", F.substring("month", 6, 2))
    return (months.withColumn("normal", F.avg("mean").over(same_month))
            .withColumn("years", F.count(F.lit(1)).over(same_month))
            .select("station", "month", "days", tidy(F.col("mean")).alias("mean_temp"),
                    tidy(F.col("normal")).alias("normal_temp"), "years",
                    tidy(F.col("mean") - F.col("normal")).alias("anomaly")))


def station_daily_series(readings: DataFrame) -> DataFrame:
    """Both temperatures of each station on every day from its first to its last reading.

    A day's value is the mean over its readings. Missing values lie on the straight line
    between the nearest days with one, or equal the nearest if only one side has any; they are
    null where a station has none. Rows without a real date are left out, and values within
    1e-9 of zero are zero.
    """
    kinds = {"t_max": "max_observed", "t_min": "min_observed"}
    days = (readings.select("station", calendar_date().alias("day"), *[_present(kind).alias(kind) for kind in kinds])
            .where(F.col("day").isNotNull() & F.coalesce(*kinds).isNotNull())
            .groupBy("station", "day").agg(*[F.avg(kind).alias(kind) for kind in kinds]))
    # A station has at most one row for each day of the calendar.
    forward, back = (Window.partitionBy("station").orderBy(order) for order in (F.asc("day"), F.desc("day")))
    upto = forward.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    later = back.rowsBetween(Window.unboundedPreceding, -1)
    known = {kind: F.when(F.col(kind).isNotNull(), F.struct("day", F.col(kind).alias("value"))) for kind in kinds}
    around = days.select(
        "station", F.col("day").alias("start"), F.lead("day").over(forward).alias("next"),
        *[F.last(seen, ignorenulls=True).over(upto).alias(f"{kind}_before") for kind, seen in known.items()],
        *[F.last(seen, ignorenulls=True).over(later).alias(f"{kind}_after") for kind, seen in known.items()])
    last = F.coalesce(F.date_sub("next", 1), "start")
    series = around.withColumn("day", F.explode(F.sequence("start", last)))

    def value(kind: str) -> Column:
        before, after = F.col(f"{kind}_before"), F.col(f"{kind}_after")
        share = F.datediff("day", before["day"]) / F.datediff(after["day"], before["day"])
        between = before["value"] + (after["value"] - before["value"]) * share
        return (F.when(before["day"] == F.col("day"), before["value"])
                .otherwise(F.coalesce(between, before["value"], after["value"])))

    observed = [F.coalesce(F.col(f"{kind}_before.day") == F.col("day"), F.lit(False)).alias(name)
                for kind, name in kinds.items()]
    return series.select("station", "day", *[tidy(value(kind)).alias(kind) for kind in kinds], *observed)


CRITICAL_STRENGTH = 25.0


def level_breaks(values: np.ndarray, critical: float) -> list[tuple[int, float, float]]:
    """Where the mean of ``values`` shifts: first index after it, strength and shift.

    The cut with the largest strength k(n-k)(b-a)^2/S is taken, a and b being the means of
    the k values before and the n-k after it and S the squared differences from the common
    mean, and both parts are searched in the same way.
    """
    found, open_parts = [], [(0, len(values))]
    while open_parts:
        start, stop = open_parts.pop()
        part, n = values[start:stop], stop - start
        spread = float(((part - part.mean()) ** 2).sum()) if n > 1 else 0.0
        if spread <= 1e-18 * n:  # equal values, but for rounding
            continue
        k = np.arange(1, n)
        sums = part.cumsum()
        shift = (sums[-1] - sums[:-1]) / (n - k) - sums[:-1] / k
        strength = k * (n - k) * shift ** 2 / spread
        best = int(strength.argmax())
        if strength[best] > critical:
            cut = start + best + 1
            found.append((cut, float(strength[best]), float(shift[best])))
            open_parts += [(start, cut), (cut, stop)]
    return found


def station_break_points(readings: DataFrame, critical: float = CRITICAL_STRENGTH) -> DataFrame:
    """Days on which a station's temperatures move to another level, as after a move.

    Temperatures are taken as deviations from the station's mean for the same day of the
    year. A station's series has one value a day, so it always fits in a task.
    """
    same_day = Window.partitionBy("station", F.month("d"), F.dayofmonth("d"))  # one row a year
    deviations = daily_temperatures(readings).select(
        "station", "d", tidy(F.col("t") - F.avg("t").over(same_day)).alias("deviation"))

    def search(series: pa.Table) -> pa.Table:
        series = series.sort_by("d")
        found = np.array(level_breaks(series.column("deviation").to_numpy(), critical)).reshape(-1, 3)
        days = series.select(["station", "d"]).take(pa.array(found[:, 0].astype(int)))
        return pa.table([*days.columns, pa.array(found[:, 1]), pa.array(found[:, 2])],
                        names=["station", "break_day", "strength", "shift"])

    return deviations.groupBy("station").applyInArrow(
        search, "station string, break_day date, strength double, shift double")


# Jobs bound to a folder of landing tables.

def run_station_break_points(spark: SparkSession, base_dir: str) -> DataFrame:
    return station_break_points(station_readings(read_table(spark, base_dir, "network_station_lines")).rows)


def run_station_daily_series(spark: SparkSession, base_dir: str) -> DataFrame:
    return station_daily_series(station_readings(read_table(spark, base_dir, "network_station_lines")).rows)


def run_parse_station_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return station_readings(observations(spark, base_dir)).rows


def run_hot_cold_days(spark: SparkSession, base_dir: str) -> DataFrame:
    return hot_cold_days(station_readings(observations(spark, base_dir)).rows)


def run_station_temperature_extremes(spark: SparkSession, base_dir: str) -> DataFrame:
    return station_temperature_extremes(station_readings(observations(spark, base_dir)).rows)


def run_station_monthly_extremes(spark: SparkSession, base_dir: str) -> DataFrame:
    return station_monthly_extremes(station_readings(observations(spark, base_dir)).rows)


def run_hot_cold_day_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return hot_cold_day_counts(station_readings(observations(spark, base_dir)).rows)


def run_hot_streaks(spark: SparkSession, base_dir: str) -> DataFrame:
    return hot_streaks(station_readings(observations(spark, base_dir)).rows)


def run_station_coverage_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    return station_coverage_gaps(station_readings(observations(spark, base_dir)).rows)


def run_repeated_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = station_readings(observations(spark, base_dir), keep_line=True).rows
    return repeated_observations(rows)


def run_station_monthly_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    return station_monthly_anomalies(station_readings(observations(spark, base_dir)).rows)


# Reference SQL (DuckDB) over the landing tables, used by the tests.

STATION_READINGS_SQL = r"""
with f as (
  select line_id, line,
         string_split_regex(regexp_replace(line, '[ \t\n\x0B\f\r]+$', ''),
                            '[ \t\n\x0B\f\r]+') as f
  from station_lines),
g as (
  select line_id, line, f[1] as station, f[2] as obs_date, f[7] as a, f[8] as b, len(f) as n
  from f),
ok as (
  select *,
    case when regexp_full_match(a, '[+-]?NaN') then 'NaN'::double
         when regexp_full_match(a, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') then a::double end as t_max,
    case when regexp_full_match(b, '[+-]?NaN') then 'NaN'::double
         when regexp_full_match(b, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') then b::double end as t_min
  from g where line is not null and n >= 8 and length(obs_date) >= 8)
select line_id, station, obs_date, t_max, t_min, line from ok
where t_max is not null and t_min is not null
"""

PARSE_STATION_READINGS_SQL = (
    f"select line_id, station, obs_date, t_max, t_min from ({STATION_READINGS_SQL})")

HOT_COLD_DAYS_SQL = f"""
with r as ({STATION_READINGS_SQL}),
d as (select substr(obs_date, 5, 2) || '-' || substr(obs_date, 7, 2) || '-' ||
             substr(obs_date, 1, 4) as day, t_max, t_min from r)
select day, 'Hot Day' as label from d where t_max > 40.0 and not isnan(t_max)
union all
select day, 'Cold Day' as label from d where t_min < 10.0 and not isnan(t_min)
"""

STATION_TEMPERATURE_EXTREMES_SQL = f"""
with r as ({STATION_READINGS_SQL})
select station,
       max(t_max) filter (where not isnan(t_max) and t_max <> -9999.0) as max_t_max,
       min(t_min) filter (where not isnan(t_min) and t_min <> -9999.0) as min_t_min,
       count(*)::bigint as readings
from r group by station
"""

STATION_MONTHLY_EXTREMES_SQL = f"""
with r as ({STATION_READINGS_SQL})
select station, substr(obs_date, 1, 4) || '-' || substr(obs_date, 5, 2) as month,
       max(t_max) filter (where not isnan(t_max) and t_max <> -9999.0) as max_t_max,
       min(t_min) filter (where not isnan(t_min) and t_min <> -9999.0) as min_t_min,
       count(*)::bigint as readings
from r group by 1, 2
"""

HOT_COLD_DAY_COUNTS_SQL = f"""
with r as ({STATION_READINGS_SQL})
select station, substr(obs_date, 1, 4) as year, count(*)::bigint as lines,
       count(*) filter (where t_max > 40.0 and not isnan(t_max))::bigint as hot_days,
       count(*) filter (where t_min < 10.0 and not isnan(t_min))::bigint as cold_days
from r group by 1, 2
"""

REPEATED_OBSERVATIONS_SQL = f"""
with r as ({STATION_READINGS_SQL})
select station, obs_date, count(*)::bigint as copies,
       count(distinct line)::bigint as distinct_lines
from r group by 1, 2 having count(*) > 1
"""

HOT_STREAKS_SQL = f"""
with r as ({STATION_READINGS_SQL}),
h as (select distinct station, try_strptime(obs_date, '%Y%m%d')::date as d from r
      where t_max > 40.0 and not isnan(t_max) and regexp_full_match(obs_date, '[0-9]{{8}}')),
i as (select station, d, d - (row_number() over (partition by station order by d))::int as g
      from h where d is not null),
runs as (select station, g, count(*)::int as len, min(d) as start from i group by 1, 2),
best as (select station, len, start,
                row_number() over (partition by station order by len desc, start) as k from runs)
select b.station, t.hot_days, b.len as longest_run, b.start as run_start
from best b join (select station, count(*)::bigint as hot_days from h where d is not null
                  group by 1) t using (station)
where b.k = 1
"""

STATION_COVERAGE_GAPS_SQL = f"""
with r as ({STATION_READINGS_SQL}),
d as (select station, try_strptime(obs_date, '%Y%m%d')::date as d from r
      where regexp_full_match(obs_date, '[0-9]{{8}}'))
select station, min(d) as first_day, max(d) as last_day,
       count(distinct d)::bigint as observed_days,
       (datediff('day', min(d), max(d)) + 1 - count(distinct d))::bigint as missing_days
from d where d is not null group by 1
"""
