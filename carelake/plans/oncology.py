"""The cancer registry and what follows from it: survival by stage, and findings without treatment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.functions.parse import upper_trim
from carelake.plans.inputs import conformed, spec_select_sql

PATIENT = ["client_id", "health_token_id"]

_STAGE = r"^(?:STAGE)?\s*(III|II|IV|I)\s*[ABC]?$"
_ECOG = r"^(?:ECOG)?\s*([0-5])$"


def stage_number(text: Column) -> Column:
    """1 to 4 from a text like ``IIIB`` or ``stage iv``, else NULL."""
    numeral = F.regexp_extract(upper_trim(text), _STAGE, 1)
    return F.when(numeral == "I", 1).when(numeral == "II", 2).when(numeral == "III", 3).when(numeral == "IV", 4)


def ecog_number(text: Column) -> Column:
    """0 to 5 from a text like ``2`` or ``ECOG 2``, else NULL."""
    return F.regexp_extract(upper_trim(text), _ECOG, 1).try_cast("int")


def known_patients(df: DataFrame) -> DataFrame:
    return df.where(F.col("client_id").isNotNull() & F.col("health_token_id").isNotNull())


def _highest_of_latest(value: Column, date: str) -> Column:
    """The highest readable value of the latest day that has one, as (date, value)."""
    return F.max(F.when(value.isNotNull() & F.col(date).isNotNull(), F.struct(F.col(date).alias("date"), value.alias("value"))))


def oncology_registry(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cancer patients with their current stage, performance status and positive biomarkers.

    A text that cannot be read never hides an earlier one that can.
    """
    positive = F.lower(F.trim("test_result")) == "positive"
    marker = upper_trim(F.col("biomarker"))
    staged = known_patients(conformed(spark, source_dir, "cancer_staging")).groupBy(*PATIENT).agg(
        _highest_of_latest(stage_number(F.col("stage")), "staging_documented_date").alias("stage"),
        F.array_sort(F.collect_set(F.when(positive & (marker != ""), marker))).alias("markers"))
    scored = known_patients(conformed(spark, source_dir, "ecog_score")).groupBy(*PATIENT).agg(
        _highest_of_latest(ecog_number(F.col("ecog_score")), "ecog_documented_date").alias("ecog"))
    return staged.join(scored, PATIENT, "left").select(
        *PATIENT, F.col("stage.value").alias("stage"), F.col("stage.date").alias("stage_date"),
        F.col("ecog.value").alias("ecog"), F.col("ecog.date").alias("ecog_date"),
        F.when(F.size("markers") > 0, F.array_join("markers", ",")).alias("positive_biomarkers"))


def survival_by_stage(spark: SparkSession, source_dir: str, until: str = "2024-12-31") -> DataFrame:
    """Kaplan-Meier curves from the first diagnosis to death, by the stage first found.

    Patients alive on ``until`` are censored on that day. The curve is a running product over
    days with deaths, so only one row for each stage and day is ordered, never the patients.
    """
    text = F.trim("diagnosis_date")
    diagnosed = F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}([ T].*)?$"), F.substring(text, 1, 10).try_cast("date"))
    number = stage_number(F.col("stage"))
    patients = known_patients(conformed(spark, source_dir, "cancer_staging")).groupBy(*PATIENT).agg(
        F.min(diagnosed).alias("day0"),
        F.min(F.when(number.isNotNull() & F.col("staging_documented_date").isNotNull(), F.struct(
            F.col("staging_documented_date").alias("date"), (-number).alias("value")))).alias("first"))
    deaths = known_patients(conformed(spark, source_dir, "beneficiary_details")).groupBy(*PATIENT).agg(
        F.min("patient_death_date").alias("died"))
    end = F.lit(until).cast("date")
    lives = patients.join(deaths, PATIENT, "left").where(
        (F.col("day0") <= end) & F.coalesce(F.col("died") >= F.col("day0"), F.lit(True)))
    dead = F.coalesce(F.col("died") <= end, F.lit(False))
    by_day = lives.select((-F.col("first.value")).alias("stage"), dead.alias("dead"), F.date_diff(
        F.when(dead, F.col("died")).otherwise(end), "day0").alias("days")).groupBy("stage", "days").agg(
        F.count_if("dead").alias("deaths"), F.count(F.lit(1)).alias("leaving"))
    onwards = Window.partitionBy("stage").orderBy("days")
    return (
        by_day.withColumn("at_risk", F.sum("leaving").over(onwards.rowsBetween(0, Window.unboundedFollowing)))
        .where("deaths > 0")
        .withColumn("survival", F.product(1 - F.col("deaths") / F.col("at_risk")).over(onwards))
        .select("stage", "days", "at_risk", "deaths", "survival")
    )


#: Biomarkers with an approved drug.
THERAPIES = (
    ("EGFR", "osimertinib"), ("KRAS", "sotorasib"), ("BRAF", "dabrafenib"), ("PIK3CA", "alpelisib"), ("BRCA1", "olaparib"),
    ("BRCA2", "olaparib"), ("ERBB2", "trastuzumab"), ("ALK", "alectinib"), ("MET", "capmatinib"), ("RET", "selpercatinib"),
    ("NTRK1", "larotrectinib"),
)


def untreated_actionable_findings(spark: SparkSession, source_dir: str,
                                  therapies: Sequence[tuple[str, str]] = THERAPIES) -> DataFrame:
    """Patients with a positive biomarker who never received the drug approved for it."""
    listed = spark.createDataFrame([(m.upper(), d.lower()) for m, d in therapies], "marker string, therapy string").distinct()
    findings = known_patients(conformed(spark, source_dir, "cancer_staging")).where(
        F.lower(F.trim("test_result")) == "positive").withColumn("marker", upper_trim(F.col("biomarker")))
    due = findings.join(listed, "marker").groupBy(*PATIENT, "therapy").agg(
        F.array_join(F.array_sort(F.collect_set("marker")), ",").alias("markers"), F.max("result_date").alias("report_date"))

    def drugs(table: str, column: str) -> DataFrame:
        return conformed(spark, source_dir, table).select(*PATIENT, F.lower(F.trim(column)).alias("therapy"))

    received = drugs("fact_pharmacy_claims", "drug_name").unionByName(drugs("encounter_medication", "generic_name")).join(
        listed.select("therapy").distinct(), "therapy", "left_semi").distinct()
    return due.join(received, [*PATIENT, "therapy"], "left_anti").select(*PATIENT, "therapy", "markers", "report_date")


# Reference SQL (DuckDB, over the raw extracts registered as views by table name).
_STAGINGS = f"""
SELECT *, CASE WHEN regexp_full_match(upper(trim(stage)), '(STAGE)?\\s*(I|II|III|IV)\\s*[ABC]?') THEN
              CASE regexp_extract(upper(trim(stage)), '^(?:STAGE)?\\s*(III|II|IV|I)', 1)
                   WHEN 'I' THEN 1 WHEN 'II' THEN 2 WHEN 'III' THEN 3 ELSE 4 END END AS stage_no,
       CASE WHEN regexp_full_match(trim(diagnosis_date), '\\d{{4}}-\\d{{2}}-\\d{{2}}([ T].*)?')
            THEN TRY_CAST(substr(trim(diagnosis_date), 1, 10) AS DATE) END AS diagnosed
FROM ({spec_select_sql("cancer_staging")}) WHERE client_id IS NOT NULL AND health_token_id IS NOT NULL
"""

ONCOLOGY_REGISTRY_SQL = f"""
WITH s AS ({_STAGINGS}),
e AS (SELECT *, TRY_CAST(regexp_extract(upper(trim(ecog_score)), '^(ECOG)?\\s*([0-5])$', 2) AS INTEGER) AS n FROM ({spec_select_sql("ecog_score")})),
ls AS (SELECT DISTINCT ON (client_id, health_token_id) * FROM s WHERE stage_no IS NOT NULL AND staging_documented_date IS NOT NULL
       ORDER BY client_id, health_token_id, staging_documented_date DESC, stage_no DESC),
le AS (SELECT DISTINCT ON (client_id, health_token_id) * FROM e WHERE n IS NOT NULL AND ecog_documented_date IS NOT NULL
       ORDER BY client_id, health_token_id, ecog_documented_date DESC, n DESC),
b AS (SELECT client_id, health_token_id, string_agg(DISTINCT upper(trim(biomarker)), ',' ORDER BY upper(trim(biomarker))) AS markers FROM s
      WHERE lower(trim(test_result)) = 'positive' AND trim(biomarker) <> '' GROUP BY ALL)
SELECT p.client_id, p.health_token_id, ls.stage_no AS stage, ls.staging_documented_date AS stage_date, le.n AS ecog,
       le.ecog_documented_date AS ecog_date, markers AS positive_biomarkers
FROM (SELECT DISTINCT client_id, health_token_id FROM s) p LEFT JOIN ls USING (client_id, health_token_id)
LEFT JOIN le USING (client_id, health_token_id) LEFT JOIN b USING (client_id, health_token_id)
"""

SURVIVAL_BY_STAGE_SQL = f"""
WITH s AS ({_STAGINGS}),
d AS (SELECT client_id, health_token_id, min(patient_death_date) AS died FROM ({spec_select_sql("beneficiary_details")}) GROUP BY ALL),
f AS (SELECT DISTINCT ON (client_id, health_token_id) * FROM s WHERE stage_no IS NOT NULL AND staging_documented_date IS NOT NULL
      ORDER BY client_id, health_token_id, staging_documented_date, stage_no DESC),
l AS (SELECT f.stage_no AS stage, coalesce(died <= DATE '2024-12-31', false) AS dead,
             least(coalesce(died, DATE '2024-12-31'), DATE '2024-12-31') - day0 AS days
      FROM (SELECT client_id, health_token_id, min(diagnosed) AS day0 FROM s GROUP BY ALL) LEFT JOIN f USING (client_id, health_token_id)
      LEFT JOIN d USING (client_id, health_token_id)
      WHERE day0 <= DATE '2024-12-31' AND (died IS NULL OR died >= day0)),
t AS (SELECT stage, days, count(*) AS deaths, (SELECT count(*) FROM l AS o WHERE o.stage IS NOT DISTINCT FROM l.stage AND o.days >= l.days)
             AS at_risk FROM l WHERE dead GROUP BY stage, days)
SELECT stage, CAST(days AS INTEGER) AS days, at_risk, deaths,
       product(1 - deaths / at_risk) OVER (PARTITION BY stage ORDER BY days) AS survival FROM t
"""

UNTREATED_ACTIONABLE_FINDINGS_SQL = f"""
WITH t(marker, therapy) AS (VALUES {", ".join(map(str, THERAPIES))}),
g AS (SELECT client_id, health_token_id, lower(trim(drug_name)) AS therapy FROM ({spec_select_sql("fact_pharmacy_claims")})
      UNION ALL SELECT client_id, health_token_id, lower(trim(generic_name)) FROM ({spec_select_sql("encounter_medication")}))
SELECT client_id, health_token_id, therapy, string_agg(DISTINCT marker, ',' ORDER BY marker) AS markers, max(result_date) AS report_date
FROM ({_STAGINGS}) s JOIN t ON marker = upper(trim(biomarker)) WHERE lower(trim(test_result)) = 'positive'
  AND NOT EXISTS (SELECT 1 FROM g WHERE g.client_id = s.client_id AND g.health_token_id = s.health_token_id AND g.therapy = t.therapy)
GROUP BY ALL
"""
