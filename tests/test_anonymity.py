"""Coarsened patient records, against the laws that they have to keep."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from linetally.plans.anonymity import anonymous_records, run_patient_k_anonymity
from linetally.sources.parsers import PATIENT_FIELDS

from conftest import spark_rows


def can_be_cut(points, k):
    """Whether some birth date or weight leaves ``k`` patients on both sides; all are tried."""
    return any(len({p[0] for p in points if p[i] <= at}) >= k and len({p[0] for p in points if p[i] > at}) >= k
               for i in (1, 2) for at in {p[i] for p in points})


def check_laws(rows, released, k):
    """``rows``: line_id to patient, birth date, weight, gender and disease of usable records."""
    groups = defaultdict(list)
    for line_id, gender, *limits, disease in released:
        patient, dob, weight, *kept = rows[line_id]
        assert kept == [gender, disease]
        groups[gender, *limits].append((patient, dob, weight))
    for (_, *limits), points in groups.items():
        days, weights = [p[1] for p in points], [p[2] for p in points]
        assert limits == [min(days), max(days), min(weights), max(weights)]
        assert len({p[0] for p in points}) >= k
        assert not can_be_cut(points, k)
    return groups


def test_groups_are_as_small_as_allowed(spark):
    """Made-up patients: some with several records that differ, many at one point, odd values."""
    rng = random.Random(5)
    lines = []
    for i in range(900):
        patient = "" if i % 9 == 0 else str(rng.randrange(500))
        day = dt.date(1970, 1, 1) if i % 4 == 0 else dt.date(1930, 1, 1) + dt.timedelta(rng.randrange(25000))
        weight = 70 if i % 5 == 0 else rng.randrange(40, 120)
        lines.append((i, patient, "n", f"{day:%m/%d/%Y}", "", "", "", rng.choice(["F", "M", "M", ""]), "Flu", str(weight)))
    odd = [("02/30/1990", "70", "F"), ("1/1/1990", "70", "F"), ("", "70", "F"), ("01/01/1990", "70.5", "F"),
           ("01/01/1990", "", "F"), ("01/01/1990", "99999999999", "F"), ("01/01/1990", "70", "X")]
    lines += [(900 + i, f"odd{i}", "n", dob, "", "", "", gender, "Flu", weight) for i, (dob, weight, gender) in enumerate(odd)]
    df = spark.createDataFrame(lines, ["line_id", *PATIENT_FIELDS])
    usable = {r[0]: (r[1], dt.datetime.strptime(r[3], "%m/%d/%Y").date(), int(r[9]), r[7], r[8]) for r in lines[:900]}
    records, left_out = anonymous_records(df, 10)
    released = [tuple(r) for r in records.collect()]
    assert sorted(r[0] for r in released) == list(range(900))
    assert len(check_laws(usable, released, 10)) > 30
    assert [r[0] for r in spark_rows(left_out)] == list(range(900, 907))
    # Cutting large parts with Spark gives the same groups.
    assert spark_rows(anonymous_records(df, 10, points_per_task=60)[0]) == spark_rows(records)
    assert anonymous_records(df.limit(0), 10)[0].count() == 0


def test_few_patients_with_many_records_stay_together(spark):
    lines = [(i, str(i % 12), "n", f"01/{1 + i % 28:02}/19{10 + i % 80}", "", "", "", "F", "Flu", str(50 + i % 37))
             for i in range(300)]
    df = spark.createDataFrame(lines, ["line_id", *PATIENT_FIELDS])
    usable = {r[0]: (r[1], dt.datetime.strptime(r[3], "%m/%d/%Y").date(), int(r[9]), "F", "Flu") for r in lines}
    whole = spark_rows(anonymous_records(df, 10)[0])
    check_laws(usable, [tuple(r) for r in anonymous_records(df, 10, points_per_task=20)[0].collect()], 10)
    assert spark_rows(anonymous_records(df, 10, points_per_task=20)[0]) == whole


def test_sample_release(spark, small_dir):
    got = run_patient_k_anonymity(spark, small_dir)
    assert got.columns == ["line_id", "gender", "dob_from", "dob_to", "weight_from", "weight_to", "disease"]
    sizes = got.groupBy("gender", "dob_from", "dob_to", "weight_from", "weight_to").count()
    assert sizes.where("count < 10").isEmpty() and sizes.count() > 10
