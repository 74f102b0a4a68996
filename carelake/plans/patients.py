"""One view of each patient across all feeds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.functions.parse import flexible_date, upper_trim
from carelake.plans.inputs import PHARMACY_SQL, conformed, spec_select_sql

PATIENT = ["client_id", "health_token_id"]


def _blank_to_null(c: Column) -> Column:
    return F.when(c != "", c)


def patient_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct dated events of all patients: ``event_date``, ``event_type`` and ``code``."""
    def undashed(column: str) -> Column:
        return F.replace(F.col(column), F.lit("-"), F.lit(""))

    feeds = (
        ("claim", "fact_medical_claims", F.col("service_from_date"), F.col("procedure_code")),
        ("fill", "fact_pharmacy_claims", flexible_date(F.col("dispense_date")), undashed("ndc_code")),
        ("encounter", "encounter_details", F.col("admission_date"), F.col("hospitalization_type_code")),
        ("prescription", "encounter_medication", F.col("written_date"), undashed("ndc_code")),
        ("lab", "measure_health_tracker_hba1c_code", F.col("labtest_result_date"), F.col("code")),
        ("referral", "referrals", F.col("referral_date"), F.col("npi")),
        ("staging", "cancer_staging", F.col("staging_documented_date"), F.col("stage")),
    )
    return reduce(DataFrame.unionAll, [
        conformed(spark, source_dir, table).select(
            *PATIENT, date.alias("event_date"), F.lit(kind).alias("event_type"), _blank_to_null(upper_trim(code)).alias("code"))
        for kind, table, date, code in feeds
    ]).where(F.col("event_date").isNotNull() & F.col("client_id").isNotNull() & F.col("health_token_id").isNotNull()).distinct()


def patient_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every event of every patient, with the days since the patient's last earlier day with any.

    Gaps are measured between a patient's distinct days, so the ordered pass holds at most a
    row for each day, however many events a patient has. Events then look up their day.
    """
    events = patient_events(spark, source_dir)
    previous = F.lag("event_date").over(Window.partitionBy(*PATIENT).orderBy("event_date"))
    days = events.select(*PATIENT, "event_date").distinct().withColumn(
        "days_since_previous", F.date_diff("event_date", previous))
    return events.join(days, [*PATIENT, "event_date"]).select(
        *PATIENT, "event_date", "event_type", "code", "days_since_previous")


def patient_problem_list(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each patient's diagnoses from all feeds, with their first and last date and number of days.

    Rows are reduced to distinct days of a code before they are counted; each feed has a bit
    of its own, so the feeds that hold a code are counted without another grouping.
    """
    def diagnoses(flag: int, table: str, date: Column, *codes: str) -> DataFrame:
        return conformed(spark, source_dir, table).select(
            *PATIENT, date.alias("date"), F.lit(flag).alias("feed"), F.explode(F.array(*codes)).alias("code"))

    diagnosed_on = F.trim("diagnosis_date")
    day = F.when(diagnosed_on.rlike(r"^\d{4}-\d{2}-\d{2}([ T].*)?$"), F.substring(diagnosed_on, 1, 10).try_cast("date"))
    found = reduce(DataFrame.unionAll, [
        diagnoses(1, "fact_medical_claims", F.col("service_from_date"), "diag1", "diag2", "diag3", "diag4"),
        diagnoses(2, "encounter_medication", F.col("written_date"), "diagnosis_primary", "diagnosis_secondary"),
        diagnoses(4, "referrals", F.col("referral_date"), "primary_diagnosis_code"),
        diagnoses(8, "cancer_staging", day, "diagnosis_code"),
    ]).withColumn("code", F.upper(F.regexp_replace("code", r"[.\s]", "")))
    return (
        found.where((F.col("code") != "") & F.col("client_id").isNotNull() & F.col("health_token_id").isNotNull())
        .groupBy(*PATIENT, "code", "date").agg(F.bit_or("feed").alias("feeds"))
        .groupBy(*PATIENT, "code").agg(
            F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.count("date").alias("days"),
            F.bit_count(F.bit_or("feeds")).alias("feeds"))
    )


# Reference SQL (DuckDB, over the raw extracts registered as views by table name).
_CLAIMS = spec_select_sql("fact_medical_claims", {"ms_drg_title": "MS_DRG", "unit": None})
_TOKEN = "CASE WHEN regexp_full_match(trim(HealthTokenID), '0[xX]([0-9a-fA-F]{2})+') THEN unhex(substr(trim(HealthTokenID), 3)) END"
PATIENT_TIMELINE_SQL = f"""
WITH raw AS (
  SELECT client_id, health_token_id, service_from_date AS event_date, 'claim' AS event_type, procedure_code AS code FROM ({_CLAIMS})
  UNION ALL SELECT client_id, {_TOKEN}, dispensed, 'fill', replace(NDCCode, '-', '') FROM ({PHARMACY_SQL})
  UNION ALL SELECT client_id, health_token_id, admission_date, 'encounter', hospitalization_type_code
            FROM ({spec_select_sql("encounter_details")})
  UNION ALL SELECT client_id, health_token_id, written_date, 'prescription', replace(ndc_code, '-', '')
            FROM ({spec_select_sql("encounter_medication")})
  UNION ALL SELECT client_id, health_token_id, labtest_result_date, 'lab', code
            FROM ({spec_select_sql("measure_health_tracker_hba1c_code")})
  UNION ALL SELECT client_id, health_token_id, referral_date, 'referral', npi FROM ({spec_select_sql("referrals")})
  UNION ALL SELECT client_id, health_token_id, staging_documented_date, 'staging', stage FROM ({spec_select_sql("cancer_staging")})),
e AS (SELECT DISTINCT client_id, health_token_id, event_date, event_type, nullif(upper(trim(code)), '') AS code FROM raw
      WHERE client_id IS NOT NULL AND health_token_id IS NOT NULL AND event_date IS NOT NULL),
d AS (SELECT client_id, health_token_id, event_date, CAST(event_date - lag(event_date) OVER (
        PARTITION BY client_id, health_token_id ORDER BY event_date) AS INTEGER) AS days_since_previous
      FROM (SELECT DISTINCT client_id, health_token_id, event_date FROM e))
SELECT e.*, days_since_previous FROM e JOIN d USING (client_id, health_token_id, event_date)
"""

PATIENT_PROBLEM_LIST_SQL = f"""
WITH raw AS (
  SELECT client_id, health_token_id, service_from_date AS date, 1 AS feed, unnest([diag1, diag2, diag3, diag4]) AS code FROM ({_CLAIMS})
  UNION ALL SELECT client_id, health_token_id, written_date, 2, unnest([diagnosis_primary, diagnosis_secondary])
            FROM ({spec_select_sql("encounter_medication")})
  UNION ALL SELECT client_id, health_token_id, referral_date, 3, primary_diagnosis_code FROM ({spec_select_sql("referrals")})
  UNION ALL SELECT client_id, health_token_id, CASE WHEN regexp_full_match(trim(diagnosis_date), '\\d{{4}}-\\d{{2}}-\\d{{2}}([ T].*)?')
                   THEN TRY_CAST(substr(trim(diagnosis_date), 1, 10) AS DATE) END, 4, diagnosis_code
            FROM ({spec_select_sql("cancer_staging")}))
SELECT client_id, health_token_id, upper(regexp_replace(code, '[.\\s]', '', 'g')) AS code, min(date) AS first_date,
       max(date) AS last_date, count(DISTINCT date) AS days, CAST(count(DISTINCT feed) AS INTEGER) AS feeds
FROM raw WHERE client_id IS NOT NULL AND health_token_id IS NOT NULL AND regexp_replace(code, '[.\\s]', '', 'g') <> '' GROUP BY 1, 2, 3
"""
