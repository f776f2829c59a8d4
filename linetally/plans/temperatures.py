"""Yearly temperature jobs over ``year_temp_lines``: (year, integer reading) pairs.

Years stay text (byte order); readings are 32-bit integers with an optional
sign. A line with a dangling token or a non-integer reading contributes
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.operators.aggregate import maximum_by
from linetally.sources.landing import read_table
from linetally.sources.parsers import year_temperatures


def readings_of(spark: SparkSession, base_dir: str) -> DataFrame:
    return year_temperatures(read_table(spark, base_dir, "year_temp_lines")).rows


def yearly_max_temperature(readings: DataFrame) -> DataFrame:
    """Largest reading per year: ``year``, ``max_temp``."""
    return maximum_by(readings, "year", "temp", "max_temp")


def yearly_temperature_range(readings: DataFrame) -> DataFrame:
    """Per year: lowest and highest reading and the number of readings."""
    return readings.groupBy("year").agg(F.min("temp").alias("min_temp"),
                                        F.max("temp").alias("max_temp"),
                                        F.count(F.lit(1)).alias("readings"))


def run_parse_year_temperatures(spark: SparkSession, base_dir: str) -> DataFrame:
    return readings_of(spark, base_dir)


def run_yearly_max_temperature(spark: SparkSession, base_dir: str) -> DataFrame:
    return yearly_max_temperature(readings_of(spark, base_dir))


def run_yearly_temperature_range(spark: SparkSession, base_dir: str) -> DataFrame:
    return yearly_temperature_range(readings_of(spark, base_dir))


# Reference SQL (DuckDB) over the landing tables, used by the tests.

YEAR_TEMPERATURES_SQL = r"""
with t as (select line_id, coalesce(regexp_extract_all(line, '[^ \t\n\r\f]+'), []) as toks
           from year_temp_lines),
e as (select line_id, generate_subscripts(toks, 1) as i, unnest(toks) as tok, toks from t),
p as (select line_id, ((i - 1) // 2)::int as pos, tok as year, toks[i + 1] as raw, toks
      from e where i % 2 = 1),
v as (select *, case when regexp_full_match(raw, '[+-]?[0-9]+')
                     then try_cast(raw as bigint) end as big from p),
bad as (select distinct line_id from v
        where big is null or big < -2147483648 or big > 2147483647 or len(toks) % 2 = 1)
select line_id, pos, year, big::int as temp from v where line_id not in (select line_id from bad)
"""

YEARLY_MAX_TEMPERATURE_SQL = (
    f"select year, max(temp)::int as max_temp from ({YEAR_TEMPERATURES_SQL}) group by 1")

YEARLY_TEMPERATURE_RANGE_SQL = f"""
select year, min(temp)::int as min_temp, max(temp)::int as max_temp, count(*)::bigint as readings
from ({YEAR_TEMPERATURES_SQL}) group by 1
"""
