"""Keep every version of each patient's record, as clinics send new and changed records.

Each run takes in the lines that arrived after the last one and adds the versions found
among them to a table; rows written before are never read or changed by it. Versions that
go on over several runs are joined when the history is read, so it is the same as after one
run over all lines. Lines of one arrival time must land together. Parts of the table folder:

- ``versions``: neighbouring equal records of a run, with the first arrival and their number;
- ``quarantine``: ``line_id`` and reason of malformed lines, whose content is private;
- ``runs``: one row per finished run, written last. What failed runs left is never read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.operators.rank import previous_within, running_total_within
from linetally.session import scratch_path
from linetally.sources.landing import read_table
from linetally.sources.parsers import PATIENT_FIELDS, patient_rows
from linetally.streaming.incremental import append_rows, committed_rows, last_run

RECORD = PATIENT_FIELDS[1:]
VERSIONS = ("patient_id string, " + ", ".join(f"{name} string" for name in RECORD)
            + ", arrived_at timestamp, line_id long, deliveries long, attempt string")


def joined_versions(records: DataFrame) -> DataFrame:
    """Join neighbouring records of a patient that are equal in all fields, and number them.

    ``records`` are ordered by ``arrived_at`` and ``line_id``; ``deliveries`` is the number
    of lines that each stands for. No patient's records have to fit in one task.
    """
    at = F.struct("arrived_at", "line_id", F.struct(*RECORD).alias("record"))
    placed = previous_within(records.select("patient_id", at.alias("at"), "deliveries"), "patient_id", "at")
    same = F.col("previous").isNotNull() & (F.col("previous.record") == F.col("at.record"))
    numbered = running_total_within(placed.withColumn("starts", F.when(same, 0).otherwise(1)),
                                    "patient_id", "at", "starts", "version", "versions")
    return (numbered.groupBy("patient_id", "version")
            .agg(F.min("at").alias("at"), F.sum("deliveries").alias("deliveries"))
            .select("patient_id", F.col("version").cast("int").alias("version"), "at.record.*",
                    "at.arrived_at", "at.line_id", "deliveries"))


def take_in_records(spark: SparkSession, landing: DataFrame, table_dir: str) -> None:
    """Add the lines of ``landing`` that arrived since the last run to the history."""
    run, taken = last_run(spark, table_dir)
    if taken is not None:
        landing = landing.where(F.col("arrived_at") > F.lit(taken))
    newest = landing.agg(F.max("arrived_at")).first()[0]
    if newest is None:
        return
    landing = landing.where(F.col("arrived_at") <= F.lit(newest))
    parsed = patient_rows(landing)
    records = parsed.rows.join(landing.select("line_id", "arrived_at"), "line_id").withColumn(
        "deliveries", F.lit(1).cast("long"))
    attempt = uuid.uuid4().hex
    tag = F.lit(attempt).alias("attempt")
    append_rows(joined_versions(records).drop("version").select("*", tag), f"{table_dir}/versions", "attempt")
    append_rows(parsed.rejects.select("line_id", "reason", tag), f"{table_dir}/quarantine", "attempt")
    append_rows(spark.createDataFrame([(run + 1, attempt, newest)], "run int, attempt string, cutoff timestamp"),
                f"{table_dir}/runs")


def patient_history(spark: SparkSession, table_dir: str) -> DataFrame:
    """All versions with the time each was valid; ``valid_to`` is null for the latest."""
    versions = joined_versions(committed_rows(spark, table_dir, "versions", VERSIONS))
    following = versions.select("patient_id", (F.col("version") - 1).alias("version"),
                                F.col("arrived_at").alias("valid_to"))
    return versions.join(following, ["patient_id", "version"], "left").select(
        "patient_id", "version", *RECORD, F.col("arrived_at").alias("valid_from"), "valid_to", "deliveries")


def run_patient_record_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The history of ``clinic_patient_lines``, kept in ``linetally-patient-history-...`` in the shared folder."""
    table_dir = scratch_path(spark, "patient-history")
    take_in_records(spark, read_table(spark, base_dir, "clinic_patient_lines"), table_dir)
    return patient_history(spark, table_dir)
