"""Release patient records with birth dates and weights too coarse to single anybody out.

Records of one gender are cut in two at a birth date or a weight, and the parts again,
as long as either part keeps at least k patients. Each record then shows the smallest and
largest birth date and weight of its part. The cut is taken across the wider side, at the
value that divides the patients most evenly.

Cuts need only the number of patients at each combination of gender, birth date and weight,
so records are counted first. Only patients with several birth dates or weights, who can
stand on both sides of a cut, are kept one by one. Parts of many combinations are cut by
Spark, all at the same time; smaller ones are finished in one task each.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linetally.functions.numbers import int32
from linetally.operators.joins import join_hubs
from linetally.operators.rank import sort_by_key
from linetally.session import checkpoint_dir, scratch_path
from linetally.sinks.text import write_table
from linetally.sources.landing import read_table
from linetally.sources.parsers import patient_rows

K = 10
DAYS_PER_KILO = 365  # a range of one kilogram counts as wide as one of so many birth dates
POINTS_PER_TASK = 100_000
LIMITS = ("dob_from", "dob_to", "weight_from", "weight_to")


def even_cut(values: np.ndarray, patients: np.ndarray, counts: np.ndarray, k: int) -> int | None:
    """The value after which to cut, or None if no cut leaves ``k`` patients on both sides.

    Each point stands for ``counts`` patients; points equal in ``patients`` are the same ones.
    """
    order = np.argsort(values, kind="stable")
    values, patients, counts = values[order], patients[order], counts[order]
    size = len(values)
    _, first = np.unique(patients, return_index=True)
    _, from_end = np.unique(patients[::-1], return_index=True)
    begun = np.bincount(first, counts[first], size).cumsum()
    ended = np.bincount(size - 1 - from_end, counts[first], size).cumsum()
    ends = np.flatnonzero(values[1:] != values[:-1])
    fewer = np.minimum(begun[ends], ended[-1] - ended[ends])
    if not len(ends) or fewer.max() < k:
        return None
    return int(values[ends[fewer.argmax()]])


def _finish(points: pa.Table, k: int) -> pa.Table:
    """Cut the points of one part as far as possible and add the limits of each part."""
    axes = [points.column(name).to_numpy().astype(np.int64) for name in ("day", "weight")]
    counts = points.column("n").to_numpy()
    names = points.column("patient").combine_chunks()
    # Points without a patient's name stand for patients found nowhere else.
    patients = np.where(names.is_null().to_numpy(zero_copy_only=False), -1 - np.arange(len(names)),
                        names.dictionary_encode().indices.fill_null(0).to_numpy())
    limits = np.empty((4, len(names)), np.int64)
    parts = [np.arange(len(names))]
    while parts:
        part = parts.pop()
        sides = [axis[part] for axis in axes]
        wide = [int(np.ptp(sides[0])), int(np.ptp(sides[1])) * DAYS_PER_KILO]
        for i in (0, 1) if wide[0] >= wide[1] else (1, 0):
            at = even_cut(sides[i], patients[part], counts[part], k)
            if at is not None:
                parts += [part[sides[i] <= at], part[sides[i] > at]]
                break
        else:
            for i, side in enumerate(sides):
                limits[2 * i, part], limits[2 * i + 1, part] = side.min(), side.max()
    columns = [pa.array(limit.astype(np.int32)) for limit in limits]
    return pa.table([*points.select(["gender", "day", "weight"]).columns, *columns],
                    names=["gender", "day", "weight", *LIMITS])


def _cuts(points: DataFrame, k: int) -> DataFrame:
    """Per part its number of points and the cut that ``_finish`` would make first, if any."""
    alone = F.col("patient").isNull()
    patients = points.groupBy("part", "patient", F.when(alone, F.col("day")).alias("_day"),
                              F.when(alone, F.col("weight")).alias("_weight")).agg(
        F.min("day").alias("d0"), F.max("day").alias("d1"), F.min("weight").alias("w0"),
        F.max("weight").alias("w1"), F.max("n").alias("n"), F.count(F.lit(1)).alias("points"))

    def end(axis: int, value: str, begun: str | None, ended: str | None, size: str | None = None):
        amounts = [(F.col(c) if c else F.lit(0)).cast("long").alias(name)
                   for c, name in ((begun, "begun"), (ended, "ended"), (size, "points"))]
        return F.struct(F.lit(axis).alias("axis"), F.col(value).cast("long").alias("value"), *amounts)

    ends = patients.select("part", F.inline(F.array(
        end(0, "d0", "n", None, "points"), end(0, "d1", None, "n"), end(1, "w0", "n", None), end(1, "w1", None, "n"))))
    # One row for each birth date or weight.
    values = ends.groupBy("part", "axis", "value").agg(*[F.sum(c).alias(c) for c in ("begun", "ended", "points")])
    axis = Window.partitionBy("part", "axis")
    upto = axis.orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    fewer = F.least(F.sum("begun").over(upto), F.sum("ended").over(axis) - F.sum("ended").over(upto))
    best = F.max(F.when(F.col("fewer") >= k, F.struct("fewer", (-F.col("value")).alias("minus"))))
    width = (F.max("value") - F.min("value")) * F.when(F.col("axis") == 1, DAYS_PER_KILO).otherwise(1)
    axes = values.withColumn("fewer", fewer).groupBy("part", "axis").agg(
        best.alias("best"), width.alias("width"), F.sum("points").alias("points"))
    choice = F.struct("width", (-F.col("axis")).alias("minus_axis"), (-F.col("best.minus")).alias("at"))
    return axes.groupBy("part").agg(F.sum("points").alias("points"),
                                    F.max(F.when(F.col("best").isNotNull(), choice)).alias("cut"))


def _counted_points(patients: DataFrame, k: int) -> DataFrame:
    """Points (``gender``, ``day``, ``weight``) with their number of patients ``n``.

    Patients at several points have a row with their id for each. Genders of fewer than
    ``k`` patients are left out.
    """
    person = F.struct("gender", "patient_id").alias("person")
    spots = patients.select(person, F.unix_date("dob").alias("day"), "weight").distinct().checkpoint()
    persons = spots.groupBy("person").agg(F.count(F.lit(1)).alias("spots"), F.first("day").alias("day"),
                                          F.first("weight").alias("weight")).checkpoint()
    single = (persons.where("spots = 1").groupBy("person.gender", "day", "weight")
              .agg(F.count(F.lit(1)).alias("n")).withColumn("patient", F.lit(None).cast("string")))
    several = join_hubs(spots, persons.where("spots > 1").select("person"), "person").select(
        "person.gender", "day", "weight", F.lit(1).cast("long").alias("n"), F.col("person.patient_id").alias("patient"))
    frequent = persons.groupBy("person.gender").agg(F.count(F.lit(1)).alias("c")).where(F.col("c") >= k)
    return join_hubs(single.unionByName(several), frequent.select("gender"), "gender")


def coarse_limits(patients: DataFrame, k: int = K, points_per_task: int = POINTS_PER_TASK) -> DataFrame:
    """The limits to show for each ``gender``, ``day`` of birth and ``weight`` among ``patients``.

    ``points_per_task`` changes only where the work is done, not the limits.
    """
    checkpoint_dir(patients.sparkSession)
    points = _counted_points(patients, k).withColumn("part", F.concat(F.lit("/"), "gender")).checkpoint()
    schema = "gender string, day int, weight int, " + ", ".join(f"{name} int" for name in LIMITS)
    found = []
    while True:
        placed = join_hubs(points, _cuts(points, k).withColumnRenamed("points", "size"), "part").checkpoint()
        small = F.col("size") <= points_per_task
        found.append(placed.where(small).select("part", "gender", "day", "weight", "n", "patient")
                     .groupBy("part").applyInArrow(lambda part: _finish(part, k), schema))
        stuck = placed.where(~small & F.col("cut").isNull())
        sides = stuck.groupBy("part").agg(*[f(c).alias(name) for name, f, c in zip(
            LIMITS, (F.min, F.max, F.min, F.max), ("day", "day", "weight", "weight"))])
        found.append(join_hubs(stuck, sides, "part").select("gender", "day", "weight", *LIMITS))
        value = F.when(F.col("cut.minus_axis") == 0, F.col("day")).otherwise(F.col("weight"))
        side = F.when(value <= F.col("cut.at"), "0").otherwise("1")
        points = placed.where(~small & F.col("cut").isNotNull()).select(
            "gender", "day", "weight", "n", "patient", F.concat(side, "part").alias("part"))
        if points.isEmpty():
            # Patients at the same point have a row each.
            return reduce(DataFrame.union, found).distinct()


def anonymous_records(rows: DataFrame, k: int = K, points_per_task: int = POINTS_PER_TASK
                      ) -> tuple[DataFrame, DataFrame]:
    """Coarsened records, and the ``line_id`` and ``reason`` of records left out.

    ``rows`` are well-formed patient records. Those without a real birth date
    (``MM/dd/yyyy``) or a weight in whole numbers are left out, as are genders of fewer than
    ``k`` patients, who could not hide among each other. Rows of one ``patient_id`` are one
    patient.
    """
    checkpoint_dir(rows.sparkSession)
    born = F.when(F.col("dob").rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"), F.try_to_date("dob", "MM/dd/yyyy"))
    typed = rows.select("line_id", "patient_id", "gender", "disease", born.alias("dob"),
                        int32("weight").alias("weight")).checkpoint()
    reason = F.when(F.col("dob").isNull(), "no real birth date").when(
        F.col("weight").isNull(), "weight is not a whole number")
    usable = typed.where(reason.isNull())
    rare = usable.select("gender", "patient_id").distinct().groupBy("gender").agg(
        F.count(F.lit(1)).alias("patients")).where(F.col("patients") < k)
    left_out = typed.where(reason.isNotNull()).select("line_id", reason.alias("reason")).union(
        usable.join(rare, "gender").select("line_id", F.lit(f"gender of fewer than {k} patients")))
    limits = coarse_limits(usable, k, points_per_task).select(
        F.struct("gender", "day", "weight").alias("point"), *LIMITS)
    placed = join_hubs(usable.withColumn("point", F.struct("gender", F.unix_date("dob").alias("day"), "weight")),
                       limits, "point")
    return placed.select("line_id", "gender", F.date_from_unix_date("dob_from").alias("dob_from"),
                         F.date_from_unix_date("dob_to").alias("dob_to"), "weight_from", "weight_to",
                         "disease"), left_out


def _records(spark: SparkSession, base_dir: str, quarantine: str) -> DataFrame:
    parsed = patient_rows(read_table(spark, base_dir, "patient_lines"))
    records, left_out = anonymous_records(parsed.rows)
    write_table(parsed.rejects.select("line_id", "reason").union(left_out), quarantine)
    return records.checkpoint()


def _release(records: DataFrame) -> DataFrame:
    """Records without ``line_id``, in an order that does not give away the order they came in."""
    return sort_by_key(records.drop("line_id"), "gender", *LIMITS, "disease")


def anonymous_release(spark: SparkSession, base_dir: str, quarantine: str) -> DataFrame:
    """The release of ``patient_lines``; the new table ``quarantine`` names the lines left out."""
    return _release(_records(spark, base_dir, quarantine))


def run_patient_k_anonymity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each released record with its ``line_id``, for checks inside the clinic.

    Writes the release and the lines left out to ``linetally-patient-release-...`` and
    ``linetally-patients-left-out-...`` in the session's shared folder.
    """
    records = _records(spark, base_dir, scratch_path(spark, "patients-left-out"))
    write_table(_release(records), scratch_path(spark, "patient-release"))
    return records
