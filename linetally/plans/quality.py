"""Data-quality reports across the landings: quarantine and redeliveries."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.operators.dedupe import redeliveries
from linetally.sources import parsers
from linetally.sources.landing import read_table

# Structured landings and the parser whose rule defines a malformed line.
PARSERS = {
    "station_lines": parsers.station_readings,
    "patent_lines": parsers.patent_pairs,
    "year_temp_lines": parsers.year_temperatures,
    "salary_lines": parsers.salary_pairs,
    "patient_lines": parsers.patient_rows,
    "listen_lines": parsers.listen_events,
    "call_lines": parsers.call_records,
}


def malformed_line_report(landings: dict[str, DataFrame]) -> DataFrame:
    """Every malformed line: ``table_name``, ``line_id``, ``line``, ``reason``.

    Patient lines are reported without their content. A line delivered twice is
    reported once.
    """
    parts = [PARSERS[name](df).rejects.select(F.lit(name).alias("table_name"), "line_id",
                                               "line", "reason")
             for name, df in landings.items()]
    return reduce(DataFrame.unionByName, parts)


def landing_redeliveries(landings: dict[str, DataFrame]) -> DataFrame:
    """Lines delivered more than once per table, with copies and agreement."""
    parts = [redeliveries(df).select(F.lit(name).alias("table_name"), "line_id", "copies",
                                     "identical")
             for name, df in landings.items()]
    return reduce(DataFrame.unionByName, parts)


def run_malformed_line_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return malformed_line_report({name: read_table(spark, base_dir, name) for name in PARSERS})


def run_landing_redeliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    return landing_redeliveries({name: read_table(spark, base_dir, name)
                                 for name in ("call_lines", "listen_lines")})


# Reference SQL (DuckDB) over the landing tables, used by the tests.

LANDING_REDELIVERIES_SQL = """
select 'call_lines' as table_name, line_id, count(*)::bigint as copies,
       count(distinct (line, arrived_at)) = 1 as identical
from call_lines group by line_id having count(*) > 1
union all
select 'listen_lines', line_id, count(*)::bigint, count(distinct (line, arrived_at)) = 1
from listen_lines group by line_id having count(*) > 1
"""
