"""Provider master analytics and primary care attribution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.functions.parse import folded, npi_is_valid
from carelake.plans.inputs import CLAIM_LINES_SQL, PROVIDERS_SQL, claim_lines, conformed


def providers(spark: SparkSession, source_dir: str) -> DataFrame:
    return conformed(spark, source_dir, "provider")


def provider_npi_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Provider rows whose national provider identifier fails format or check digit."""
    npi = F.trim("national_provider_id")
    reason = (
        F.when(F.col("national_provider_id").isNull() | (npi == ""), "missing")
        .when(~npi.rlike(r"^[0-9]{10}$"), "format")
        .when(~npi_is_valid(F.col("national_provider_id")), "check_digit")
    )
    return providers(spark, source_dir).select(
        "provider_key", "target_provider_id", "client_id", "national_provider_id", reason.alias("reason")
    ).where(F.col("reason").isNotNull())


def provider_master_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per provider: tenants, rows, latest identifier and specialty, and whether
    its rows disagree on the identifier."""
    p = providers(spark, source_dir).where(F.col("target_provider_id").isNotNull())
    latest = F.max_by(
        F.struct("national_provider_id", "primary_specialty"),
        F.struct("target_created_date", "provider_key"),
    )
    return p.groupBy("target_provider_id").agg(
        F.count_distinct("client_id").alias("tenants"),
        F.count(F.lit(1)).alias("rows"),
        latest.alias("_latest"),
        (F.count_distinct(F.trim("national_provider_id")) > 1).alias("npi_conflict"),
    ).select(
        "target_provider_id", "tenants", "rows",
        F.col("_latest.national_provider_id").alias("npi"),
        F.trim("_latest.primary_specialty").alias("specialty"), "npi_conflict",
    )


def provider_specialty_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct providers per client and folded specialty."""
    return providers(spark, source_dir).groupBy(
        "client_id", folded(F.col("speciality_desc")).alias("specialty")
    ).agg(F.count_distinct("target_provider_id").alias("providers"))


def pcp_attribution(spark: SparkSession, source_dir: str,
                    start: str = "2023-01-01", end: str = "2024-12-31") -> DataFrame:
    """Attribute each member to the provider of most of their office visits."""
    code = F.trim("procedure_code")
    visits = (
        claim_lines(spark, source_dir)
        .where(code.rlike(r"^[0-9]{5}$") & code.cast("int").between(99202, 99215)
               & F.col("service_from_date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
               & F.col("client_id").isNotNull() & F.col("health_record_key").isNotNull()
               & F.col("rendering_provider_id").isNotNull())
        .select("client_id", "health_record_key", "rendering_provider_id", "service_from_date")
        .distinct()
    )
    per_provider = visits.groupBy("client_id", "health_record_key", "rendering_provider_id").agg(
        F.count(F.lit(1)).alias("visits"), F.max("service_from_date").alias("last_visit")
    )
    member = Window.partitionBy("client_id", "health_record_key")
    ranked = per_provider.withColumn(
        "_rn", F.row_number().over(member.orderBy(
            F.col("visits").desc(), F.col("last_visit").desc(), F.col("rendering_provider_id").asc()))
    ).withColumn("total_visits", F.sum("visits").over(member))
    return ranked.where("_rn = 1").select(
        "client_id", "health_record_key", "rendering_provider_id", "visits", "total_visits"
    )


# Reference SQL (DuckDB, over the raw extracts registered as views by table name).

PROVIDER_MASTER_DEDUP_SQL = f"""
SELECT target_provider_id, count(DISTINCT client_id) AS tenants, count(*) AS rows,
       arg_max(national_provider_id, (target_created_date, provider_key)) AS npi,
       trim(arg_max(primary_specialty, (target_created_date, provider_key))) AS specialty,
       count(DISTINCT trim(national_provider_id)) > 1 AS npi_conflict
FROM ({PROVIDERS_SQL}) WHERE target_provider_id IS NOT NULL GROUP BY ALL
"""

PROVIDER_SPECIALTY_MIX_SQL = f"""
SELECT client_id, lower(regexp_replace(trim(speciality_desc), '\\s+', ' ', 'g')) AS specialty,
       count(DISTINCT target_provider_id) AS providers
FROM ({PROVIDERS_SQL}) GROUP BY ALL
"""

PCP_ATTRIBUTION_SQL = f"""
WITH visits AS (
  SELECT DISTINCT client_id, health_record_key, rendering_provider_id, service_from_date FROM ({CLAIM_LINES_SQL})
  WHERE regexp_full_match(trim(procedure_code), '[0-9]{{5}}') AND CAST(trim(procedure_code) AS INTEGER) BETWEEN 99202 AND 99215
    AND service_from_date BETWEEN DATE '2023-01-01' AND DATE '2024-12-31'
    AND client_id IS NOT NULL AND health_record_key IS NOT NULL AND rendering_provider_id IS NOT NULL),
per AS (SELECT client_id, health_record_key, rendering_provider_id, count(*) AS visits, max(service_from_date) AS last
        FROM visits GROUP BY ALL)
SELECT client_id, health_record_key, rendering_provider_id, visits, total_visits FROM (
  SELECT *, row_number() OVER (PARTITION BY client_id, health_record_key
                               ORDER BY visits DESC, last DESC, rendering_provider_id) AS rn,
         sum(visits) OVER (PARTITION BY client_id, health_record_key) AS total_visits
  FROM per) WHERE rn = 1
"""

PROVIDER_NPI_VALIDATION_SQL = f"""
SELECT provider_key, target_provider_id, client_id, national_provider_id, reason FROM (
  SELECT *, CASE
    WHEN coalesce(trim(national_provider_id), '') = '' THEN 'missing'
    WHEN NOT regexp_full_match(trim(national_provider_id), '[0-9]{{10}}') THEN 'format'
    WHEN (10 - list_sum(list_transform(range(14), lambda i:
            CASE WHEN i % 2 = 0
                 THEN (2 * CAST(substr('80840' || substr(trim(national_provider_id), 1, 9), 14 - i, 1) AS INTEGER)) % 10
                      + (2 * CAST(substr('80840' || substr(trim(national_provider_id), 1, 9), 14 - i, 1) AS INTEGER)) // 10
                 ELSE CAST(substr('80840' || substr(trim(national_provider_id), 1, 9), 14 - i, 1) AS INTEGER) END)) % 10) % 10
         <> CAST(substr(trim(national_provider_id), 10, 1) AS INTEGER) THEN 'check_digit'
  END AS reason
  FROM ({PROVIDERS_SQL})
) WHERE reason IS NOT NULL
"""
