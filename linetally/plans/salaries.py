"""Salary jobs over ``salary_lines``: (name, salary) pairs.

Names are case-sensitive text. Means are computed in double precision; the
written job output prints them as 32-bit floats. The exact median first
reduces each name's salaries to distinct values with multiplicities, so a
frequent name costs one row per distinct salary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.operators.aggregate import exact_median_by, mean_by
from linetally.sources.landing import read_table
from linetally.sources.parsers import salary_pairs


def salaries_of(spark: SparkSession, base_dir: str) -> DataFrame:
    return salary_pairs(read_table(spark, base_dir, "salary_lines")).rows


def average_salary(salaries: DataFrame) -> DataFrame:
    """Mean salary per name: ``name``, ``avg_salary``."""
    return mean_by(salaries, "name", "salary", "avg_salary")


def salary_stats_by_name(salaries: DataFrame) -> DataFrame:
    """Per name: count, minimum, maximum and mean in one pass."""
    return salaries.groupBy("name").agg(
        F.count(F.lit(1)).alias("n"), F.min("salary").alias("min_salary"),
        F.max("salary").alias("max_salary"), F.avg("salary").alias("avg_salary"))


def median_salary_by_name(salaries: DataFrame) -> DataFrame:
    """Exact median per name with the number of salaries."""
    return exact_median_by(salaries, "name", "salary", "n", "median_salary")


def run_parse_salary_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return salaries_of(spark, base_dir)


def run_average_salary(spark: SparkSession, base_dir: str) -> DataFrame:
    return average_salary(salaries_of(spark, base_dir))


def run_salary_stats_by_name(spark: SparkSession, base_dir: str) -> DataFrame:
    return salary_stats_by_name(salaries_of(spark, base_dir))


def run_median_salary_by_name(spark: SparkSession, base_dir: str) -> DataFrame:
    return median_salary_by_name(salaries_of(spark, base_dir))


# Reference SQL (DuckDB) over the landing tables, used by the tests.

SALARY_PAIRS_SQL = r"""
with t as (select line_id, coalesce(regexp_extract_all(line, '[^ \t\n\r\f]+'), []) as toks
           from salary_lines),
e as (select line_id, generate_subscripts(toks, 1) as i, unnest(toks) as tok, toks from t),
p as (select line_id, ((i - 1) // 2)::int as pos, tok as name, toks[i + 1] as raw, toks
      from e where i % 2 = 1),
v as (select *, case when regexp_full_match(raw, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                     then raw::double end as salary from p),
bad as (select distinct line_id from v where salary is null or len(toks) % 2 = 1)
select line_id, pos, name, salary from v where line_id not in (select line_id from bad)
"""

AVERAGE_SALARY_SQL = (
    f"select name, avg(salary)::double as avg_salary from ({SALARY_PAIRS_SQL}) group by 1")

SALARY_STATS_BY_NAME_SQL = f"""
select name, count(*)::bigint as n, min(salary) as min_salary, max(salary) as max_salary,
       avg(salary)::double as avg_salary
from ({SALARY_PAIRS_SQL}) group by 1
"""

MEDIAN_SALARY_BY_NAME_SQL = f"""
select name, count(*)::bigint as n, median(salary)::double as median_salary
from ({SALARY_PAIRS_SQL}) group by 1
"""
