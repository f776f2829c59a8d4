"""Patient record jobs over ``patient_lines``: pseudonymisation and data checks.

Records have nine comma fields: patient_id, name, dob, phone, email, ssn,
gender, disease, weight. De-identification encrypts name, birth date, phone,
email, SSN and disease (1-based positions 2-6 and 8) with deterministic
AES-ECB under a caller-supplied key and keeps id, gender and weight. It is a
pure projection: no shuffle, one pass over the landing.

Deterministic encryption is reversible pseudonymisation that reveals value
frequencies (see ``ciphertext_frequency_audit``), not anonymisation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.functions.crypto import KEY_COLUMN, attach_key, decrypt_text, encrypt_text
from linetally.functions.text import comma_fields, nonempty_comma_fields
from linetally.operators.rows import encrypt_columns
from linetally.sources.landing import read_table
from linetally.sources.parsers import PATIENT_FIELDS, patient_rows

# 1-based positions of the sensitive fields: name, dob, phone, email, ssn, disease.
SENSITIVE_POSITIONS = (2, 3, 4, 5, 6, 8)

# Key used when the jobs run against the sample landings (test material only).


def patients_of(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "patient_lines")


def deidentify(rows: DataFrame, key: bytes | str,
               positions: tuple[int, ...] = SENSITIVE_POSITIONS) -> DataFrame:
    """``line_id`` and the comma-joined record with sensitive fields encrypted."""
    sensitive = [name for i, name in enumerate(PATIENT_FIELDS) if i + 1 in positions]
    encrypted = encrypt_columns(rows.select("line_id", *PATIENT_FIELDS), sensitive, key)
    return encrypted.select("line_id", F.concat_ws(",", *PATIENT_FIELDS).alias("record"))


def deidentify_shifted_layout(landing: DataFrame, key: bytes | str,
                                positions: tuple[int, ...] = SENSITIVE_POSITIONS) -> DataFrame:
    """De-identify with empty fields dropped first, so later fields shift left.

    This reproduces the historical layout: with an empty name the disease
    moves to position 7 and stays in clear. Every line gives one record.
    """
    zero_based = [p - 1 for p in positions]
    fields = nonempty_comma_fields("line")
    rewritten = F.transform(fields, lambda x, i: F.when(
        i.isin(zero_based), encrypt_text(x, F.col(KEY_COLUMN))).otherwise(x))
    keyed = attach_key(landing.select("line_id", "line"), key)
    return keyed.select("line_id", F.array_join(rewritten, ",").alias("record"))


def reidentify(records: DataFrame, key: bytes | str,
               positions: tuple[int, ...] = SENSITIVE_POSITIONS) -> DataFrame:
    """Restore records for holders of the key; a field that does not decrypt fails."""
    zero_based = [p - 1 for p in positions]
    fields = comma_fields("record")
    restored = F.transform(fields, lambda x, i: F.when(
        i.isin(zero_based), decrypt_text(x, F.col(KEY_COLUMN))).otherwise(x))
    keyed = attach_key(records.select("line_id", "record"), key)
    return keyed.select("line_id", F.array_join(restored, ",").alias("line"))


def ciphertext_frequency_audit(rows: DataFrame, key: bytes | str) -> DataFrame:
    """How often each encrypted disease occurs.

    Encryption is deterministic, so counting plaintexts and encrypting each
    distinct value once gives the same table as encrypting every record first;
    the plaintext never leaves the aggregation.
    """
    counts = rows.groupBy("disease").agg(F.count(F.lit(1)).alias("n"))
    return attach_key(counts, key).select(encrypt_text("disease").alias("disease_cipher"), "n")


def patient_duplicate_records(rows: DataFrame) -> DataFrame:
    """Patient ids on more than one line, with the number of distinct records."""
    return (rows.groupBy("patient_id")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct(*PATIENT_FIELDS).alias("distinct_records"))
            .where(F.col("rows") > 1))


def patient_field_completeness(rows: DataFrame) -> DataFrame:
    """Per field of the layout: well-formed records and how many leave it empty."""
    sums = rows.agg(F.count(F.lit(1)).alias("records"),
                    *[F.sum(F.when(F.col(f) == "", 1).otherwise(0)).alias(f"_e{i}")
                      for i, f in enumerate(PATIENT_FIELDS)])
    entries = F.array(*[F.struct(F.lit(f).alias("field"), F.lit(i + 1).alias("position"),
                                 F.coalesce(F.col(f"_e{i}"), F.lit(0)).cast("long").alias("empty"))
                        for i, f in enumerate(PATIENT_FIELDS)])
    return (sums.select("records", F.inline(entries))
            .select("field", "position", F.col("records").cast("long"), "empty"))


# Birth-date states, in report order.
DOB_STATES = ("valid", "empty", "malformed", "impossible")


def patient_dob_validity(rows: DataFrame) -> DataFrame:
    """How many well-formed records carry each kind of birth date.

    ``valid``: a real calendar date written ``MM/dd/yyyy``; ``empty``: no
    date; ``malformed``: text of another shape (``05/316/1969``, spreadsheet
    numbers); ``impossible``: the right shape but no such day (``02/30/1990``).
    All four states are always reported.
    """
    dob = F.col("dob")
    shaped = dob.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z")
    state = (F.when(dob == "", "empty").when(~shaped, "malformed")
             .when(F.try_to_date(dob, "MM/dd/yyyy").isNull(), "impossible")
             .otherwise("valid"))
    sums = rows.agg(*[F.sum(F.when(state == s, 1).otherwise(0)).alias(s) for s in DOB_STATES])
    entries = F.array(*[F.struct(F.lit(s).alias("dob_state"),
                                 F.coalesce(F.col(s), F.lit(0)).cast("long").alias("records"))
                        for s in DOB_STATES])
    return sums.select(F.inline(entries))


def run_patient_dob_validity(spark: SparkSession, base_dir: str) -> DataFrame:
    return patient_dob_validity(patient_rows(patients_of(spark, base_dir)).rows)


def run_parse_patient_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return patient_rows(patients_of(spark, base_dir)).rows


def run_deidentify_patients(spark: SparkSession, base_dir: str, key: bytes) -> DataFrame:
    return deidentify(patient_rows(patients_of(spark, base_dir)).rows, key)


def run_deidentify_shifted_layout(spark: SparkSession, base_dir: str, key: bytes) -> DataFrame:
    return deidentify_shifted_layout(patients_of(spark, base_dir), key)


def run_reidentify_patients(spark: SparkSession, base_dir: str, key: bytes) -> DataFrame:
    records = deidentify(patient_rows(patients_of(spark, base_dir)).rows, key)
    return reidentify(records, key)


def run_ciphertext_frequency_audit(spark: SparkSession, base_dir: str, key: bytes) -> DataFrame:
    return ciphertext_frequency_audit(patient_rows(patients_of(spark, base_dir)).rows, key)


def run_patient_duplicate_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return patient_duplicate_records(patient_rows(patients_of(spark, base_dir)).rows)


def run_patient_field_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    return patient_field_completeness(patient_rows(patients_of(spark, base_dir)).rows)


# Reference SQL (DuckDB) over the landing tables, used by the tests.

PATIENT_ROWS_SQL = """
with f as (select line_id, string_split(line, ',') as f from patient_lines where line is not null)
select line_id, f[1] as patient_id, f[2] as name, f[3] as dob, f[4] as phone, f[5] as email,
       f[6] as ssn, f[7] as gender, f[8] as disease, f[9] as weight
from f where len(f) = 9
"""

PATIENT_DUPLICATE_RECORDS_SQL = f"""
select patient_id, count(*)::bigint as rows,
       count(distinct (name, dob, phone, email, ssn, gender, disease, weight))::bigint
         as distinct_records
from ({PATIENT_ROWS_SQL}) group by 1 having count(*) > 1
"""

PATIENT_FIELD_COMPLETENESS_SQL = f"""
with r as ({PATIENT_ROWS_SQL}),
u as (unpivot r on patient_id, name, dob, phone, email, ssn, gender, disease, weight
      into name field value v)
select l.field, l.position, (select count(*) from r)::bigint as records,
       coalesce(sum(case when u.v = '' then 1 else 0 end), 0)::bigint as empty
from (values ('patient_id', 1), ('name', 2), ('dob', 3), ('phone', 4), ('email', 5),
             ('ssn', 6), ('gender', 7), ('disease', 8), ('weight', 9)) l(field, position)
left join u on u.field = l.field
group by l.field, l.position
"""

REIDENTIFY_PATIENTS_SQL = f"""
select r.line_id, p.line from ({PATIENT_ROWS_SQL}) r join patient_lines p using (line_id)
"""

PATIENT_DOB_VALIDITY_SQL = f"""
with r as ({PATIENT_ROWS_SQL}),
s as (select case when dob = '' then 'empty'
                  when not regexp_full_match(dob, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') then 'malformed'
                  when try_strptime(dob, '%m/%d/%Y') is null then 'impossible'
                  else 'valid' end as dob_state from r)
select l.dob_state, count(s.dob_state)::bigint as records
from (values ('valid'), ('empty'), ('malformed'), ('impossible')) l(dob_state)
left join s using (dob_state) group by 1
"""
