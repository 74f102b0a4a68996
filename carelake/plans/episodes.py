"""Cancer care episodes: cost against baseline, overlaps, runs and the oncology maps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.functions.parse import folded, upper_trim
from carelake.plans.inputs import (
    CLAIM_DIAGNOSIS_SQL, CURRENT_LINES_SQL, EPISODES_SQL, LATEST_MEMBERS_SQL, PHARMACY_SQL,
    claim_lines, conformed, current_lines, latest_versions, spec_select_sql,
)
from carelake.plans.pharmacy import pharmacy_rows

SUM_MONEY = T.DecimalType(28, 4)
MEMBER = ["client_id", "health_record_key"]


def episodes(spark: SparkSession, source_dir: str) -> DataFrame:
    return conformed(spark, source_dir, "episodes").withColumn(
        "cancer_type", folded(F.col("cancer_type"))
    )


def episode_cost_vs_baseline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Actual spending against baseline price per cancer type and start year."""
    ep = episodes(spark, source_dir)
    both = F.col("actual_exp").isNotNull() & F.col("baseline_price").isNotNull()
    out = ep.groupBy("cancer_type", F.year("ep_beg").alias("start_year")).agg(
        F.count(F.lit(1)).alias("episodes"),
        F.sum(F.when(both, F.col("actual_exp"))).cast(SUM_MONEY).alias("actual"),
        F.sum(F.when(both, F.col("baseline_price"))).cast(SUM_MONEY).alias("baseline"),
        F.count_if(F.col("actual_exp") > F.col("baseline_price")).alias("over_baseline"),
    )
    ratio = F.when(F.col("baseline") != 0, F.col("actual").cast("double") / F.col("baseline").cast("double"))
    return out.select("cancer_type", "start_year", "episodes", "actual", "baseline",
                      ratio.alias("ratio"), "over_baseline")


def _dated(spark: SparkSession, source_dir: str) -> DataFrame:
    return episodes(spark, source_dir).where(F.col("ep_beg").isNotNull() & F.col("ep_end").isNotNull())


def episode_overlaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Episodes that start on or before the end of the member's previous episode."""
    w = Window.partitionBy(*MEMBER).orderBy("ep_beg", "ep_id")
    ep = (_dated(spark, source_dir)
          .withColumn("previous_ep_id", F.lag("ep_id").over(w))
          .withColumn("_prev_end", F.lag("ep_end").over(w)))
    return ep.where(F.col("ep_beg") <= F.col("_prev_end")).select(
        "ep_id", "previous_ep_id", *MEMBER,
        (F.datediff("_prev_end", "ep_beg") + 1).alias("overlap_days"),
    )


def episode_gaps_and_runs(spark: SparkSession, source_dir: str, max_gap_days: int = 1) -> DataFrame:
    """Continuous runs of care per member; a run breaks when an episode starts more than
    ``max_gap_days`` after the latest end so far."""
    order = Window.partitionBy(*MEMBER).orderBy("ep_beg", "ep_id")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    ep = _dated(spark, source_dir).withColumn("_reach", F.max("ep_end").over(before))
    starts = F.col("_reach").isNull() | (F.col("ep_beg") > F.date_add("_reach", max_gap_days))
    ep = ep.withColumn("_run", F.sum(starts.cast("int")).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return ep.groupBy(*MEMBER, "_run").agg(
        F.min("ep_beg").alias("run_start"), F.max("ep_end").alias("run_end"),
        F.count(F.lit(1)).alias("episodes"),
    ).drop("_run")


def _member_places(spark: SparkSession, source_dir: str) -> DataFrame:
    latest = latest_versions(conformed(spark, source_dir, "beneficiary_details"))
    return latest.select(
        *MEMBER, F.trim("zip").alias("zip"), F.trim("city").alias("city"),
        upper_trim(F.col("state")).alias("state"),
    )


def heat_map_by_zip_cancer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Patients with a care episode per client name, ZIP, city, state and cancer type."""
    ep = episodes(spark, source_dir).select("client_name", *MEMBER, "cancer_type")
    places = _member_places(spark, source_dir).withColumn(
        "health_record_key", F.col("health_record_key").cast("bigint")
    )
    return ep.join(places, MEMBER, "left").groupBy("client_name", "zip", "city", "state", "cancer_type").agg(
        F.count_distinct("health_record_key").alias("patients")
    )


def cancer_patient_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Patients per client, cancer diagnosis code, diagnosis group and ZIP code."""
    code = F.regexp_replace(upper_trim(F.col("diag_code")), r"\.", "")
    dx = (
        conformed(spark, source_dir, "claim_diagnosis")
        .select(*MEMBER, "health_token_id", code.alias("diag_code"),
                F.lower(F.trim("diag_group_desc")).alias("diag_group"))
        .where(F.col("diag_code").startswith("C"))
    )
    places = _member_places(spark, source_dir).select(
        "client_id", F.col("health_record_key").cast("bigint").alias("health_record_key"), "zip"
    )
    return dx.join(places, MEMBER, "left").groupBy("client_id", "diag_code", "diag_group", "zip").agg(
        F.count_distinct("health_token_id").alias("patients")
    )


def episode_cost_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inpatient, other medical and pharmacy spending within each care episode, and what stays unexplained.

    Costs are summed for each member and day before they meet the member's episodes, so a
    member with very many claims brings at most one row for each day. A cost counts in every
    episode that holds its date.
    """
    member = ["client_id", "health_record_key"]
    lines = current_lines(claim_lines(spark, source_dir))
    inpatient = F.coalesce(F.lower(F.trim("claim_type")) == "inpatient", F.lit(False))
    nothing = F.lit(0).cast("decimal(18,4)")
    medical = lines.select(
        *member, F.col("service_from_date").alias("day"), F.when(inpatient, F.col("paid_amount")).alias("inpatient_paid"),
        F.when(~inpatient, F.col("paid_amount")).alias("other_medical_paid"), nothing.alias("pharmacy_paid"))
    pharmacy = pharmacy_rows(spark, source_dir).select(
        *member, F.col("dispensed").alias("day"), nothing.alias("inpatient_paid"), nothing.alias("other_medical_paid"),
        F.col("paid").alias("pharmacy_paid"))
    kinds = ("inpatient_paid", "other_medical_paid", "pharmacy_paid")
    costs = medical.unionByName(pharmacy).where(F.col("day").isNotNull()).groupBy(*member, "day").agg(
        *[F.sum(k).alias(k) for k in kinds]).alias("c")
    episodes = conformed(spark, source_dir, "episodes").select("id", *member, "ep_beg", "ep_end", "actual_exp").dropna(
        subset=[*member, "ep_beg", "ep_end"]).alias("e")
    within = [F.col(f"e.{k}") == F.col(f"c.{k}") for k in member] + [F.col("day").between(F.col("ep_beg"), F.col("ep_end"))]
    total = sum(F.col(k) for k in kinds)
    return (
        episodes.join(costs, within, "left").groupBy("id", "e.client_id", "e.health_record_key", "actual_exp")
        .agg(*[F.coalesce(F.sum(k), F.lit(0)).cast("decimal(28,4)").alias(k) for k in kinds])
        .select("id", *member, *kinds, total.cast("decimal(28,4)").alias("total_paid"),
                (F.col("actual_exp") - total).cast("decimal(28,4)").alias("unexplained"))
    )


# Reference SQL (DuckDB, over the raw extracts registered as views by table name).

EPISODE_COST_VS_BASELINE_SQL = f"""
SELECT cancer_type, year(ep_beg) AS start_year, count(*) AS episodes,
       CAST(sum(actual_exp) FILTER (WHERE actual_exp IS NOT NULL AND baseline_price IS NOT NULL) AS DECIMAL(28,4)) AS actual,
       CAST(sum(baseline_price) FILTER (WHERE actual_exp IS NOT NULL AND baseline_price IS NOT NULL) AS DECIMAL(28,4))
         AS baseline,
       CASE WHEN baseline <> 0 THEN CAST(actual AS DOUBLE) / CAST(baseline AS DOUBLE) END AS ratio,
       count(*) FILTER (WHERE actual_exp > baseline_price) AS over_baseline
FROM ({EPISODES_SQL}) GROUP BY ALL
"""

EPISODE_OVERLAPS_SQL = f"""
SELECT ep_id, previous_ep_id, client_id, health_record_key, CAST(prev_end - ep_beg + 1 AS INTEGER) AS overlap_days
FROM (SELECT *, lag(ep_id) OVER w AS previous_ep_id, lag(ep_end) OVER w AS prev_end
      FROM ({EPISODES_SQL}) WHERE ep_beg IS NOT NULL AND ep_end IS NOT NULL
      WINDOW w AS (PARTITION BY client_id, health_record_key ORDER BY ep_beg, ep_id))
WHERE ep_beg <= prev_end
"""

EPISODE_GAPS_AND_RUNS_SQL = f"""
SELECT client_id, health_record_key, min(ep_beg) AS run_start, max(ep_end) AS run_end, count(*) AS episodes
FROM (SELECT *, sum(CASE WHEN reach IS NULL OR ep_beg > reach + 1 THEN 1 ELSE 0 END) OVER
                  (PARTITION BY client_id, health_record_key ORDER BY ep_beg, ep_id ROWS UNBOUNDED PRECEDING) AS run
      FROM (SELECT *, max(ep_end) OVER (PARTITION BY client_id, health_record_key ORDER BY ep_beg, ep_id
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
            FROM ({EPISODES_SQL}) WHERE ep_beg IS NOT NULL AND ep_end IS NOT NULL))
GROUP BY client_id, health_record_key, run
"""

HEAT_MAP_BY_ZIP_CANCER_SQL = f"""
SELECT e.client_name, trim(m.zip) AS zip, trim(m.city) AS city, upper(trim(m.state)) AS state, e.cancer_type,
       count(DISTINCT e.health_record_key) AS patients
FROM ({EPISODES_SQL}) e LEFT JOIN ({LATEST_MEMBERS_SQL}) m
  ON e.client_id = m.client_id AND e.health_record_key = m.health_record_key
GROUP BY ALL
"""

CANCER_PATIENT_COUNT_SQL = f"""
SELECT d.client_id, replace(upper(trim(d.diag_code)), '.', '') AS diag_code, lower(trim(d.diag_group_desc)) AS diag_group,
       trim(m.zip) AS zip, count(DISTINCT d.health_token_id) AS patients
FROM ({CLAIM_DIAGNOSIS_SQL}) d LEFT JOIN ({LATEST_MEMBERS_SQL}) m
  ON d.client_id = m.client_id AND d.health_record_key = m.health_record_key
WHERE starts_with(replace(upper(trim(d.diag_code)), '.', ''), 'C')
GROUP BY ALL
"""

EPISODE_COST_BREAKDOWN_SQL = f"""
WITH c AS (
  SELECT client_id, health_record_key, service_from_date AS day, paid_amount AS paid,
         CASE WHEN lower(trim(claim_type)) = 'inpatient' THEN 'i' ELSE 'o' END AS kind FROM ({CURRENT_LINES_SQL})
  UNION ALL SELECT client_id, health_record_key, dispensed, paid, 'p' FROM ({PHARMACY_SQL})),
t AS (SELECT id, e.client_id, e.health_record_key, actual_exp,
             CAST(coalesce(sum(paid) FILTER (WHERE kind = 'i'), 0) AS DECIMAL(28,4)) AS inpatient_paid,
             CAST(coalesce(sum(paid) FILTER (WHERE kind = 'o'), 0) AS DECIMAL(28,4)) AS other_medical_paid,
             CAST(coalesce(sum(paid) FILTER (WHERE kind = 'p'), 0) AS DECIMAL(28,4)) AS pharmacy_paid
      FROM ({spec_select_sql("episodes")}) e LEFT JOIN c ON c.client_id = e.client_id AND c.health_record_key = e.health_record_key
                                             AND day BETWEEN ep_beg AND ep_end
      WHERE e.client_id IS NOT NULL AND e.health_record_key IS NOT NULL AND ep_beg IS NOT NULL AND ep_end IS NOT NULL GROUP BY 1, 2, 3, 4)
SELECT * EXCLUDE (actual_exp), CAST(inpatient_paid + other_medical_paid + pharmacy_paid AS DECIMAL(28,4)) AS total_paid,
       CAST(actual_exp - (inpatient_paid + other_medical_paid + pharmacy_paid) AS DECIMAL(28,4)) AS unexplained FROM t
"""
