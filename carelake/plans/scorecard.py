"""Each client's score on yearly preventive checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.plans.follow_up import names_diabetes
from carelake.plans.inputs import claim_lines, current_lines, spec_select_sql
from carelake.plans.measures import BP_CONTROL_MEASURE_SQL, HBA1C_POOR_CONTROL_SQL, MEMBER, bp_control_measure, hba1c_poor_control

#: Checks known from a service on a claim, by patterns of procedure codes.
SERVICES = {
    "office_visit": "^(9920[2-5]|9921[1-5]|9938[1-7]|9939[1-7])$",
    "metabolic_panel": "^(80048|80053)$",
    "blood_count": "^(85025|85027)$",
}
#: Checks known from readings and results; those of HbA1c concern diabetic members only.
READINGS = ("blood_pressure_taken", "blood_pressure_controlled")
RESULTS = ("hba1c_tested", "hba1c_controlled")
CHECKS = (*SERVICES, *READINGS, *RESULTS)


def member_checks(spark: SparkSession, source_dir: str, year: int) -> DataFrame:
    """One row per member seen in the year: ``diabetic`` and a flag for each check, none of them NULL.

    Every feed is first reduced to flags, so one aggregation combines them all and no feed
    is joined with another. Denied and reversed lines are no services.
    """
    in_year = F.year("service_from_date") == year
    done = in_year & ~F.coalesce(F.upper(F.trim("claim_status")).isin("DENIED", "REVERSED"), F.lit(False))
    feeds = [
        current_lines(claim_lines(spark, source_dir)).where(F.year("service_from_date") <= year).select(
            *MEMBER, done.alias("seen"), names_diabetes().alias("diabetic"),
            *[(done & F.trim("procedure_code").rlike(pattern)).alias(check) for check, pattern in SERVICES.items()]),
        bp_control_measure(spark, source_dir, year).select(
            *MEMBER, F.lit(True).alias("seen"), F.lit(True).alias(READINGS[0]), F.col("controlled").alias(READINGS[1])),
        hba1c_poor_control(spark, source_dir, year).select(
            *MEMBER, F.lit(True).alias("seen"), F.col("value").isNotNull().alias(RESULTS[0]), (~F.col("poor_control")).alias(RESULTS[1])),
    ]
    combined = feeds[0].unionByName(feeds[1], allowMissingColumns=True).unionByName(feeds[2], allowMissingColumns=True)
    return (
        combined.where(F.col("client_id").isNotNull() & F.col("health_record_key").isNotNull())
        .groupBy(*MEMBER)
        .agg(*[F.coalesce(F.bool_or(flag), F.lit(False)).alias(flag) for flag in ("seen", "diabetic", *CHECKS)])
        .where("seen").drop("seen")
    )


def quality_scorecard(spark: SparkSession, source_dir: str, year: int = 2024) -> DataFrame:
    """Seven checks per client: members concerned, members who had the check, their share, and the client's score.

    ``score`` is the mean share of a client's checks; a check that concerns nobody has a
    NULL share and does not count.
    """
    concerned = {check: F.col("diabetic") if check in RESULTS else F.lit(True) for check in CHECKS}
    counts = member_checks(spark, source_dir, year).groupBy("client_id").agg(F.array(*[
        F.struct(F.lit(check).alias("check"), F.count_if(who).alias("members"), F.count_if(who & F.col(check)).alias("met"))
        for check, who in concerned.items()]).alias("checks"))
    return (
        counts.select("client_id", F.inline("checks"))
        .withColumn("share", F.try_divide("met", "members"))
        .withColumn("score", F.avg("share").over(Window.partitionBy("client_id")))
    )


# Reference SQL (DuckDB, over the raw extracts registered as views by table name).
QUALITY_SCORECARD_SQL = f"""
WITH l AS (
  SELECT *, year(service_from_date) = 2024 AND coalesce(upper(trim(claim_status)), '') NOT IN ('DENIED', 'REVERSED') AS done
  FROM (SELECT *, row_number() OVER (PARTITION BY client_id, claim_key, line_number
                                     ORDER BY target_created_date DESC NULLS LAST, id DESC NULLS LAST) AS rn
        FROM ({spec_select_sql("fact_medical_claims", {"ms_drg_title": "MS_DRG", "unit": None})}))
  WHERE rn = 1 AND year(service_from_date) <= 2024 AND client_id IS NOT NULL AND health_record_key IS NOT NULL),
b AS ({BP_CONTROL_MEASURE_SQL}),
h AS ({HBA1C_POOR_CONTROL_SQL}),
seen AS (SELECT client_id, health_record_key FROM l WHERE done UNION SELECT client_id, health_record_key FROM b
         UNION SELECT client_id, health_record_key FROM h),
diabetic AS (SELECT DISTINCT client_id, health_record_key FROM l
             WHERE EXISTS (SELECT 1 FROM unnest([diag1, diag2, diag3, diag4]) AS d(code) WHERE upper(trim(code)) SIMILAR TO 'E1[01].*')),
met AS (
  SELECT client_id, health_record_key, 'office_visit' AS "check" FROM l WHERE done AND trim(procedure_code) SIMILAR TO '9920[2-5]|9921[1-5]|9938[1-7]|9939[1-7]'
  UNION SELECT client_id, health_record_key, 'metabolic_panel' FROM l WHERE done AND trim(procedure_code) IN ('80048', '80053')
  UNION SELECT client_id, health_record_key, 'blood_count' FROM l WHERE done AND trim(procedure_code) IN ('85025', '85027')
  UNION SELECT client_id, health_record_key, 'blood_pressure_taken' FROM b
  UNION SELECT client_id, health_record_key, 'blood_pressure_controlled' FROM b WHERE controlled
  UNION SELECT client_id, health_record_key, 'hba1c_tested' FROM h WHERE value IS NOT NULL
  UNION SELECT client_id, health_record_key, 'hba1c_controlled' FROM h WHERE NOT poor_control),
checks AS (SELECT unnest(['office_visit', 'metabolic_panel', 'blood_count', 'blood_pressure_taken', 'blood_pressure_controlled',
                          'hba1c_tested', 'hba1c_controlled']) AS "check"),
counted AS (
  SELECT s.client_id, c."check",
    count(*) FILTER (WHERE c."check" NOT LIKE 'hba1c%' OR d.client_id IS NOT NULL) AS members,
    count(*) FILTER (WHERE m.client_id IS NOT NULL AND (c."check" NOT LIKE 'hba1c%' OR d.client_id IS NOT NULL)) AS met
  FROM seen s CROSS JOIN checks c
  LEFT JOIN diabetic d ON d.client_id = s.client_id AND d.health_record_key = s.health_record_key
  LEFT JOIN met m ON m.client_id = s.client_id AND m.health_record_key = s.health_record_key AND m."check" = c."check"
  GROUP BY ALL)
SELECT *, met / nullif(members, 0) AS share, avg(met / nullif(members, 0)) OVER (PARTITION BY client_id) AS score FROM counted
"""
