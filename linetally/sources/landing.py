"""Readers for the line landings.

A landing is a table of raw source lines, one row per line, keyed by
``line_id``. Landings are normally Parquet tables; ``read_lines`` builds the
same shape from plain text files so the jobs also run on files as they land.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Tables that hold raw source lines, by subject.
LANDINGS = (
    "text_lines",
    "station_lines",
    "patent_lines",
    "patent_family_lines",
    "year_temp_lines",
    "salary_lines",
    "patient_lines",
    "listen_lines",
    "call_lines",
    "clinic_patient_lines",
    "network_station_lines",
)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one Parquet table named ``name`` under ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))


def read_written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A table that a job adds to, with no rows before the job first wrote any.

    Only a missing path counts as "nothing written yet"; any other failure is raised.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as failure:
        if failure.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as a landing: ``line_id``, ``file_name``, ``line``.

    LF, CR LF and CR line ends are all recognised; files whose names start with
    ``_`` or ``.`` are skipped as Spark does. ``line_id`` is unique and stable
    for a given set of input files; it is not consecutive.
    """
    return (spark.read.text(path)
            .select(F.monotonically_increasing_id().alias("line_id"),
                    F.col("_metadata.file_path").alias("file_name"),
                    F.col("value").alias("line")))


def with_line_numbers(lines: DataFrame) -> DataFrame:
    """Add the 1-based ``line_no`` of each line within its file.

    Numbers follow ``line_id`` order inside each file, which is file order for
    ``read_lines``. A file's lines are numbered by a running count that is
    spread over many tasks, so one very large file is not numbered by one task.
    """
    from linetally.operators.rank import running_total_within

    counted = running_total_within(lines.withColumn("_one", F.lit(1)), "file_name", "line_id",
                                   "_one", "line_no", "_lines")
    return counted.withColumn("line_no", F.col("line_no").cast("int")).drop("_one", "_lines")
