"""Conformed inputs shared by the jobs.

Each extract is read and converted exactly as its load job converts it, without
writing a table: the conversion is one projection that Catalyst fuses with the job's
own, so only the columns a job uses are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.operators.conform import conform
from carelake.sources.extract import extract_path, read_extract
from carelake.tables import get_spec


def raw_extract(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return read_extract(spark, extract_path(source_dir, name))


def conformed(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """The extract ``name`` converted as its load job converts it."""
    return conform(raw_extract(spark, source_dir, name), get_spec(name))


def claim_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return conformed(spark, source_dir, "fact_medical_claims")


def current_lines(lines: DataFrame) -> DataFrame:
    """The current version of each claim line.

    Per (client_id, claim_key, line_number) the row with the latest
    target_created_date wins, ties to the larger id; a verbatim repeat is the same
    row and counts once. Lines are distributed by claim, which also satisfies the
    per-line window, so jobs that then aggregate per claim need no second shuffle.
    """
    w = Window.partitionBy("client_id", "claim_key", "line_number").orderBy(
        F.col("target_created_date").desc_nulls_last(), F.col("id").desc_nulls_last()
    )
    by_claim = lines.repartition("client_id", "claim_key")
    return by_claim.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def latest_versions(members: DataFrame) -> DataFrame:
    """Each member's latest version: one row per (client_id, health_record_key).

    The greatest updated_date wins (NULLs oldest), ties to the greatest
    target_created_date, then the greatest hash_bytes_sha.
    """
    w = Window.partitionBy("client_id", "health_record_key").orderBy(
        F.col("updated_date").desc_nulls_last(),
        F.col("target_created_date").desc_nulls_last(),
        F.col("hash_bytes_sha").desc_nulls_last(),
    )
    return members.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def total_of(df: DataFrame, value) -> "F.Column":
    """A scalar subquery: the aggregate ``value`` over all of ``df``, usable in any row."""
    return df.select(value).scalar()


# Reference SQL (DuckDB) for the conformed inputs, used to test the jobs independently.
# Each expression converts the extract text by the load jobs' rules: trimmed text of the
# declared form, else NULL; blank text is NULL.
def _sql_int(col: str, kind: str = "INTEGER") -> str:
    return f"(CASE WHEN regexp_full_match(trim({col}), '[+-]?[0-9]+') THEN TRY_CAST(trim({col}) AS {kind}) END)"


def _sql_dec(col: str) -> str:
    return (f"(CASE WHEN regexp_full_match(trim({col}), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
            f"THEN TRY_CAST(trim({col}) AS DECIMAL(18,4)) END)")


def _sql_date(col: str) -> str:
    return (f"(CASE WHEN regexp_full_match(trim({col}), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}"
            f"([ T][0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}}(\\.[0-9]+)?)?\\s*(Z|[+-][0-9]{{2}}:[0-9]{{2}})?)?') "
            f"THEN TRY_CAST(substr(trim({col}), 1, 10) AS DATE) END)")


def _sql_ts(col: str) -> str:
    return (f"(CASE WHEN regexp_full_match(trim({col}), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T][0-9]{{2}}:[0-9]{{2}}:"
            f"[0-9]{{2}}(\\.[0-9]+)?\\s*(Z|[+-][0-9]{{2}}:[0-9]{{2}})?') "
            f"THEN TRY_CAST(trim({col}) AS TIMESTAMPTZ) END)")


def _sql_bin(col: str) -> str:
    return f"(CASE WHEN regexp_full_match(trim({col}), '0[xX]([0-9a-fA-F]{{2}})+') THEN unhex(substr(trim({col}), 3)) END)"


def _sql_str(col: str) -> str:
    return f"(CASE WHEN trim({col}) <> '' THEN {col} END)"


CLAIM_LINES_SQL = f"""
SELECT TRY_CAST(ID AS INTEGER) AS id, ClaimKey AS claim_key, {_sql_int('LineNumber')} AS line_number,
       {_sql_str('ClaimStatus')} AS claim_status, {_sql_str('ClaimType')} AS claim_type,
       {_sql_bin('HealthTokenID')} AS health_token_id, TRY_CAST(HealthRecordKey AS INTEGER) AS health_record_key,
       {_sql_date('ServiceFromDate')} AS service_from_date, {_sql_date('ServiceToDate')} AS service_to_date,
       {_sql_date('AdmitionDate')} AS admition_date, {_sql_date('DischargeDate')} AS discharge_date,
       {_sql_date('PaidDate')} AS paid_date, {_sql_dec('BillAmount')} AS bill_amount,
       {_sql_dec('PaidAmount')} AS paid_amount, {_sql_str('Diag1')} AS diag1, {_sql_str('DRG_Code')} AS drg_code,
       {_sql_str('ProcedureCode')} AS procedure_code, RenderingProviderID AS rendering_provider_id,
       ReferringProviderID AS referring_provider_id, {_sql_int('ClientID')} AS client_id,
       {_sql_str('ClientName')} AS client_name, {_sql_ts('TargetCreatedDate')} AS target_created_date,
       {_sql_bin('HashBytesSHA')} AS hash_bytes_sha
FROM fact_medical_claims
"""

CURRENT_LINES_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY client_id, claim_key, line_number
                               ORDER BY target_created_date DESC NULLS LAST, id DESC NULLS LAST) AS rn
  FROM ({CLAIM_LINES_SQL})
) WHERE rn = 1
"""

CLAIM_DIAGNOSIS_SQL = f"""
SELECT ClaimKey AS claim_key, {_sql_str('DiagIdentifier')} AS diag_identifier, {_sql_str('DiagCode')} AS diag_code,
       {_sql_str('DiagGroupDesc')} AS diag_group_desc, {_sql_int('HealthRecordKey', 'BIGINT')} AS health_record_key,
       {_sql_bin('HealthTokenID')} AS health_token_id, {_sql_int('ClientID')} AS client_id,
       {_sql_bin('HashBytesSHA')} AS hash_bytes_sha
FROM claim_diagnosis
"""

ENCOUNTERS_SQL = f"""
SELECT TRY_CAST(HOSPITALIZATION_ID AS INTEGER) AS hospitalization_id,
       TRY_CAST(HEALTHRECORDKEY AS INTEGER) AS health_record_key,
       {_sql_str('HOSPITALIZATION_TYPE_CODE')} AS hospitalization_type_code, {_sql_str('HOSPITALNAME')} AS hospital_name,
       {_sql_date('ADMISSION_DATE')} AS admission_date, {_sql_date('DISCHARGE_DATE')} AS discharge_date,
       {_sql_dec('TOTAL_CHARGES')} AS total_charges, {_sql_dec('TOTAL_ADJUSTMENTS')} AS total_adjustments,
       {_sql_dec('TOTAL_PAYMENTS')} AS total_payments, {_sql_str('NOTES')} AS notes,
       {_sql_int('ClientID')} AS client_id
FROM encounter_details
"""

MEMBERS_SQL = f"""
SELECT {_sql_bin('HealthTokenID')} AS health_token_id, TRY_CAST(healthrecordkey AS INTEGER) AS health_record_key,
       {_sql_date('dob')} AS dob, {_sql_str('city')} AS city, {_sql_str('STATE')} AS state, {_sql_str('zip')} AS zip,
       {_sql_str('lastname')} AS last_name, {_sql_str('firstname')} AS first_name, {_sql_str('sex')} AS sex,
       {_sql_date('PATIENT_DEATH_DATE')} AS patient_death_date, {_sql_str('BENEFICIARY_STATUS')} AS beneficiary_status,
       {_sql_ts('UPDATED_DATE')} AS updated_date, {_sql_int('PREVIOUS_HRK')} AS previous_hrk,
       {_sql_int('clientID')} AS client_id, {_sql_str('ClientName')} AS client_name,
       {_sql_ts('TargetCreatedDate')} AS target_created_date, {_sql_bin('HashBytesSHA')} AS hash_bytes_sha
FROM beneficiary_details
"""

LATEST_MEMBERS_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY client_id, health_record_key
      ORDER BY updated_date DESC NULLS LAST, target_created_date DESC NULLS LAST, hash_bytes_sha DESC NULLS LAST) AS rn
  FROM ({MEMBERS_SQL})
) WHERE rn = 1
"""

BP_SQL = f"""
SELECT TRY_CAST(ID AS INTEGER) AS id, TRY_CAST(HEALTHRECORDKEY AS INTEGER) AS health_record_key,
       {_sql_str('SYSTOLIC')} AS systolic, {_sql_str('DIASTOLIC')} AS diastolic, {_sql_date('BPDATE')} AS bp_date,
       {_sql_int('ClientID')} AS client_id, {_sql_bin('HashBytesSHA')} AS hash_bytes_sha
FROM measure_high_bp_code
"""

# Parsed blood pressure: (systolic, diastolic) from trimmed text, or S/D in systolic when
# diastolic is blank.
BP_PARSED_SQL = f"""
SELECT *,
  CASE WHEN coalesce(trim(diastolic), '') = '' AND regexp_full_match(trim(systolic), '[0-9]+(\\.0+)?\\s*/\\s*[0-9]+(\\.0+)?')
       THEN CAST(regexp_extract(trim(systolic), '^([0-9]+)', 1) AS INTEGER)
       WHEN regexp_full_match(trim(systolic), '[0-9]+(\\.0+)?') THEN CAST(regexp_extract(trim(systolic), '^([0-9]+)', 1) AS INTEGER)
  END AS sys,
  CASE WHEN coalesce(trim(diastolic), '') = '' AND regexp_full_match(trim(systolic), '[0-9]+(\\.0+)?\\s*/\\s*[0-9]+(\\.0+)?')
       THEN CAST(regexp_extract(trim(systolic), '/\\s*([0-9]+)', 1) AS INTEGER)
       WHEN regexp_full_match(trim(diastolic), '[0-9]+(\\.0+)?') THEN CAST(regexp_extract(trim(diastolic), '^([0-9]+)', 1) AS INTEGER)
  END AS dia
FROM ({BP_SQL})
"""

HBA1C_SQL = f"""
SELECT TRY_CAST(HEALTHRECORDKEY AS INTEGER) AS health_record_key, {_sql_date('LABTEST_RESULT_DATE')} AS result_date,
       {_sql_int('ClientID')} AS client_id,
       CASE WHEN regexp_full_match(trim(LABTEST_RESULT_VALUE), '>?\\s*([0-9]+([.,][0-9]+)?|[.,][0-9]+)\\s*%?')
            THEN CAST(replace(regexp_extract(trim(LABTEST_RESULT_VALUE), '([0-9]*[.,]?[0-9]+)', 1), ',', '.') AS DOUBLE)
       END AS value
FROM measure_health_tracker_hba1c_code
"""

PROVIDERS_SQL = f"""
SELECT ProviderKey AS provider_key, TargetProviderID AS target_provider_id,
       {_sql_str('NationalProviderID')} AS national_provider_id, {_sql_str('SpecialityDesc')} AS speciality_desc,
       {_sql_str('PrimarySpecialty')} AS primary_specialty, {_sql_int('ClientID')} AS client_id,
       {_sql_ts('TargetCreatedDate')} AS target_created_date
FROM provider
"""

EPISODES_SQL = f"""
SELECT TRY_CAST(HealthRecordKey AS BIGINT) AS health_record_key, EP_ID AS ep_id,
       {_sql_date('EP_BEG')} AS ep_beg, {_sql_date('EP_END')} AS ep_end,
       lower(regexp_replace(trim(CANCER_TYPE), '\\s+', ' ', 'g')) AS cancer_type,
       {_sql_dec('ACTUAL_EXP')} AS actual_exp, {_sql_dec('BASELINE_PRICE')} AS baseline_price,
       {_sql_int('ClientID')} AS client_id, {_sql_str('ClientName')} AS client_name
FROM episodes
"""

# Pharmacy rows: distinct by row hash, with text dates and amounts parsed.
PHARMACY_SQL = """
SELECT DISTINCT ON (HashBytesSHA) *,
  trim(RxClaimID) AS rx_id,
  CASE WHEN regexp_full_match(trim(DispenseDate), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_STRPTIME(trim(DispenseDate), '%Y-%m-%d')::DATE
       WHEN regexp_full_match(trim(DispenseDate), '[0-9]{8}') THEN TRY_STRPTIME(trim(DispenseDate), '%Y%m%d')::DATE
       WHEN regexp_full_match(trim(DispenseDate), '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN TRY_STRPTIME(trim(DispenseDate), '%m/%d/%Y')::DATE
  END AS dispensed,
  CASE WHEN regexp_full_match(trim(PaidAmount), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN TRY_CAST(trim(PaidAmount) AS DECIMAL(18,4)) END AS paid,
  CASE WHEN regexp_full_match(trim(Supply), '[+-]?[0-9]+') THEN TRY_CAST(trim(Supply) AS INTEGER) END AS days_supply,
  coalesce(starts_with(upper(trim(ClaimStatus)), 'R'), false) AS is_reversal,
  lower(trim(DrugName)) AS drug,
  CASE WHEN regexp_full_match(trim(ClientID), '[+-]?[0-9]+') THEN TRY_CAST(trim(ClientID) AS INTEGER) END AS client_id,
  TRY_CAST(HealthRecordKey AS INTEGER) AS health_record_key
FROM fact_pharmacy_claims
"""


def _sql_float(col: str) -> str:
    return (f"(CASE WHEN regexp_full_match(trim({col}), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN TRY_CAST(trim({col}) AS FLOAT) END)")


def spec_select_sql(name: str, feed_headers: dict[str, str | None] | None = None) -> str:
    """DuckDB SELECT of every declared column of ``name``, converted by the load rules from
    an extract (a view named ``name``). Headers are the declared ones unless
    ``feed_headers`` names the header a feed sends for a target (None: not sent)."""
    from carelake.tables import get_spec

    feed_headers = feed_headers or {}
    cols = []
    for c in get_spec(name).columns:
        header = feed_headers.get(c.target, c.source)
        if header is None:
            cols.append(f"CAST(NULL AS {_DUCKDB_TYPES[c.type_name.split('(')[0]]}) AS {c.target}")
            continue
        text = f'CAST("{header}" AS VARCHAR)'
        kind = c.type_name.split("(")[0]
        expr = {
            "string": _sql_str(text),
            "int": _sql_int(text, "INTEGER"),
            "bigint": _sql_int(text, "BIGINT"),
            "smallint": _sql_int(text, "SMALLINT"),
            "float": _sql_float(text),
            "decimal": _sql_dec(text),
            "date": _sql_date(text),
            "timestamp": _sql_ts(text),
            "binary": _sql_bin(text),
        }[kind]
        cols.append(f"{expr} AS {c.target}")
    return "SELECT " + ",\n       ".join(cols) + f"\nFROM {name}"


_DUCKDB_TYPES = {
    "string": "VARCHAR", "int": "INTEGER", "bigint": "BIGINT", "smallint": "SMALLINT", "float": "FLOAT",
    "decimal": "DECIMAL(18,4)", "date": "DATE", "timestamp": "TIMESTAMPTZ", "binary": "BLOB",
}


def sql_conversion(name: str, target: str, header: str | None = None) -> str:
    """DuckDB expression converting the extract column feeding ``target`` of ``name``
    (its declared header unless ``header`` names the one the feed sends)."""
    from carelake.tables import get_spec

    c = get_spec(name).column(target)
    text = f'CAST("{header or c.source}" AS VARCHAR)'
    return {
        "string": _sql_str, "float": _sql_float, "decimal": _sql_dec, "date": _sql_date,
        "timestamp": _sql_ts, "binary": _sql_bin,
        "int": lambda t: _sql_int(t, "INTEGER"), "bigint": lambda t: _sql_int(t, "BIGINT"),
        "smallint": lambda t: _sql_int(t, "SMALLINT"),
    }[c.type_name.split("(")[0]](text)
