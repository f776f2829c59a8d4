"""Find the records of one person among those that many clinics send.

Two records match if they have the same patient id or if three of five fields (name,
birth date, phone, email, SSN) are alike, which allows one typing error in each. Texts
alike in a field share a token, and every three fields include the name, the email or the
SSN. So records are gathered by the tokens of these, and the few that share one are compared.
Where many share one, they are gathered by a token of a second field too, and then of a
third. All that share three match each other, so not even then are all pairs compared.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.operators.graph import component_links
from linetally.operators.joins import join_hubs
from linetally.operators.similar import group_links, one_edit_apart, one_edit_groups
from linetally.session import checkpoint_dir, scratch_path
from linetally.sinks.text import write_table
from linetally.sources.landing import read_table
from linetally.sources.parsers import patient_rows

COMPARED = ("name", "dob", "phone", "email", "ssn")
MIN_ALIKE = 3
# Every three fields include one of these, which have few frequent values.
_FIRST = ("name", "email", "ssn")
# Records that share a token are compared with each other up to this number.
MOST_COMPARED = 30


def compared_value(field: str) -> Column:
    """A field in lower case without spaces around it; null if empty or mangled."""
    value = F.trim(F.lower(field))
    missing = value == ""
    if field in ("phone", "ssn"):
        missing |= value.contains("e+")
    return F.when(~missing, value)


def _tokens(records: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    """``node``, ``field`` and ``token``: one for the value itself and those shared with values alike."""
    listed = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in fields])
    values = records.select("node", F.inline(listed)).where(F.col("value").isNotNull())
    alike = one_edit_groups(values.select("field", "value").distinct(), "field", "value")
    own = values.select("node", "field", F.xxhash64("field", "value").alias("text"))
    return own.union(own.join(alike, "text").select("node", "field", "token")).toDF("node", "field", "token")


def _gathered(members: DataFrame) -> DataFrame:
    """``members`` whose ``token`` another one has too, and ``many``: whether too many have it to be compared."""
    sizes = members.groupBy("token").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    return join_hubs(members, sizes.select("token", (F.col("size") > MOST_COMPARED).alias("many")), "token").checkpoint()


def _compared(members: DataFrame, records: DataFrame) -> DataFrame:
    """Links between ``members`` with the same ``token`` that are alike in ``MIN_ALIKE`` fields."""
    full = members.select("node", "token").join(records.select("node", *COMPARED), "node")
    one, other = full.alias("one"), full.alias("other")
    alike = reduce(lambda a, b: a + b, (one_edit_apart(F.col(f"one.{f}"), F.col(f"other.{f}")).cast("int")
                                        for f in COMPARED))
    return (one.join(other, (F.col("one.token") == F.col("other.token")) & (F.col("one.node") < F.col("other.node"))
                     & (alike >= MIN_ALIKE))
            .select(F.col("other.node").alias("src"), F.col("one.node").alias("dst")))


def _alike_links(records: DataFrame) -> DataFrame:
    """Links that join all records alike in ``MIN_ALIKE`` fields."""
    first = _gathered(_tokens(records, _FIRST).withColumnRenamed("field", "fields"))
    frequent = first.where("many")
    tokens = _tokens(records.join(frequent.select("node").distinct(), "node", "left_semi"), COMPARED).checkpoint()

    def narrowed(members: DataFrame, by: DataFrame) -> DataFrame:
        """``members`` gathered by a token of one more field."""
        return (members.join(by.withColumnRenamed("token", "next"), "node").where(~F.contains("fields", "field"))
                .select("node", F.concat_ws(" ", "fields", "field").alias("fields"),
                        F.xxhash64("token", "next").alias("token")))

    # Two more fields are not both the birth date, which has the most frequent values.
    second = _gathered(narrowed(frequent, tokens.where("field != 'dob'")))
    return (_compared(first.where("not many"), records).union(_compared(second.where("not many"), records))
            .union(group_links(narrowed(second.where("many"), tokens), "node", "token")))


def link_records(rows: DataFrame) -> DataFrame:
    """Each row's ``person``, the smallest ``line_id`` of that person's ``records``.

    ``rows`` are well-formed patient records. Records that match, directly or through
    others, are one person. Records equal in all compared fields count once in the search.
    """
    checkpoint_dir(rows.sparkSession)
    compared = rows.select("line_id", "patient_id", *[compared_value(f).alias(f) for f in COMPARED])
    present = reduce(lambda a, b: a + b, (F.col(f).isNotNull().cast("int") for f in COMPARED))
    # Records without enough fields to be alike stand for themselves.
    mark = F.when(present >= MIN_ALIKE, F.md5(F.to_json(F.struct(*COMPARED)))).otherwise(
        F.col("line_id").cast("string"))
    marked = compared.withColumn("mark", mark).checkpoint()
    records = marked.groupBy("mark").agg(F.min("line_id").alias("node"),
                                         *[F.max(f).alias(f) for f in COMPARED]).checkpoint()
    known = join_hubs(marked.select("line_id", "patient_id", "mark"), records.select("mark", "node"), "mark")
    ids = known.where(F.col("patient_id") != "").select("patient_id", "node").distinct()
    persons = component_links(group_links(ids, "node", "patient_id").union(_alike_links(records)))
    placed = known.join(persons, "node", "left").select(
        "line_id", "patient_id", F.coalesce("root", "node").alias("person"))
    sizes = placed.groupBy("person").agg(F.count(F.lit(1)).alias("records"))
    return join_hubs(placed, sizes, "person").select("line_id", "patient_id", "person", "records")


def quarantined_record_linkage(spark: SparkSession, base_dir: str, quarantine: str) -> DataFrame:
    """Persons of ``clinic_patient_lines``; malformed lines go to the new table ``quarantine``.

    Only their ``line_id`` and reason are kept, as their content is private.
    """
    parsed = patient_rows(read_table(spark, base_dir, "clinic_patient_lines"))
    write_table(parsed.rejects.select("line_id", "reason"), quarantine)
    return link_records(parsed.rows)


def run_patient_record_linkage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantines to ``linetally-malformed-clinic-lines-...`` in the session's shared folder."""
    return quarantined_record_linkage(spark, base_dir, scratch_path(spark, "malformed-clinic-lines"))
