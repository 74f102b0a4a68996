"""Medical claim analytics over current claim lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.functions.parse import upper_trim
from carelake.plans.inputs import (
    CLAIM_DIAGNOSIS_SQL,
    CLAIM_LINES_SQL,
    CURRENT_LINES_SQL,
    claim_lines,
    conformed,
    current_lines,
    total_of,
)
from carelake.session import shared_dir

SUM_MONEY = T.DecimalType(28, 4)


def _sum_money(c) -> "F.Column":
    return F.sum(c).cast(SUM_MONEY)


def paid_by_client_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Paid and billed amounts per client and month of payment; reversals reduce the sums."""
    cur = current_lines(claim_lines(spark, source_dir)).where(F.col("paid_date").isNotNull())
    return (
        cur.groupBy("client_id", F.trunc("paid_date", "month").alias("paid_month"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            _sum_money("paid_amount").alias("paid_amount"),
            _sum_money("bill_amount").alias("bill_amount"),
        )
    )


def claim_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per claim: line count, totals, service span, denied lines and member."""
    cur = current_lines(claim_lines(spark, source_dir))
    return cur.groupBy("client_id", "claim_key").agg(
        F.count(F.lit(1)).alias("lines"),
        _sum_money("bill_amount").alias("bill_amount"),
        _sum_money("paid_amount").alias("paid_amount"),
        F.min("service_from_date").alias("first_service_date"),
        F.max("service_to_date").alias("last_service_date"),
        F.count_if(upper_trim(F.col("claim_status")) == "DENIED").alias("denied_lines"),
        F.max("health_record_key").alias("health_record_key"),
    )


def primary_groups(diagnoses: DataFrame) -> DataFrame:
    """Each claim's primary diagnosis group: the smallest folded group text of its
    Primary rows."""
    return (
        diagnoses.where(F.lower(F.trim("diag_identifier")) == "primary")
        .groupBy("client_id", "claim_key")
        .agg(F.min(F.lower(F.trim("diag_group_desc"))).alias("dx_group"))
    )


def spend_by_diagnosis_group(spark: SparkSession, source_dir: str) -> DataFrame:
    """Paid amount and claims per client and primary diagnosis group, with the group's id."""
    cur = current_lines(claim_lines(spark, source_dir))
    per_claim = cur.groupBy("client_id", "claim_key").agg(F.sum("paid_amount").alias("paid"))
    groups = primary_groups(conformed(spark, source_dir, "claim_diagnosis"))
    lookup = (
        conformed(spark, source_dir, "dim_dx_group")
        .where(F.col("dx_group_desc").isNotNull())
        .groupBy(F.lower(F.trim("dx_group_desc")).alias("dx_group"))
        .agg(F.min("dx_group_id").alias("dx_group_id"))
    )
    by_group = (
        per_claim.join(groups, ["client_id", "claim_key"], "left")
        .groupBy("client_id", "dx_group")
        .agg(F.count("claim_key").alias("claims"), _sum_money("paid").alias("paid_amount"))
    )
    return by_group.join(lookup, "dx_group", "left").select(
        "client_id", "dx_group", "dx_group_id", "claims", "paid_amount"
    )


def top_diagnoses_by_client(spark: SparkSession, source_dir: str, top: int = 10) -> DataFrame:
    """The primary diagnosis codes ranked in the top ``top`` by paid amount per client;
    ties share a rank."""
    cur = current_lines(claim_lines(spark, source_dir))
    code = F.regexp_replace(upper_trim(F.col("diag1")), r"\.", "")
    per_code = (
        cur.where(F.col("diag1").isNotNull() & F.col("client_id").isNotNull())
        .groupBy("client_id", code.alias("diag_code"))
        .agg(
            F.coalesce(F.sum("paid_amount"), F.lit(0)).cast(SUM_MONEY).alias("paid_amount"),
            F.count(F.lit(1)).alias("lines"),
        )
    )
    w = Window.partitionBy("client_id").orderBy(F.col("paid_amount").desc())
    return per_code.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= top)


def claims_without_diagnosis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claims of the claim-line feed with no row in the diagnosis feed."""
    lines = claim_lines(spark, source_dir).where(F.col("claim_key").isNotNull())
    per_claim = lines.groupBy("client_id", "claim_key").agg(F.count(F.lit(1)).alias("lines"))
    diag_keys = conformed(spark, source_dir, "claim_diagnosis").select("client_id", "claim_key").distinct()
    return per_claim.join(diag_keys, ["client_id", "claim_key"], "left_anti")


def orphan_diagnoses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Diagnosis rows whose claim never reached the claim-line feed."""
    diags = conformed(spark, source_dir, "claim_diagnosis")
    claim_keys = claim_lines(spark, source_dir).select("client_id", "claim_key").distinct()
    return diags.join(claim_keys, ["client_id", "claim_key"], "left_anti").select(
        "claim_key", "client_id", "diag_identifier", "diag_code", "hash_bytes_sha"
    )


def provider_claim_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines, claims, members, tenants and paid amount per rendering provider.

    The per-provider rows are checkpointed, so their total needs no second pass over the claims.
    """
    shared_dir(spark)
    volumes = (
        current_lines(claim_lines(spark, source_dir)).groupBy("rendering_provider_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct(F.struct("client_id", "claim_key")).alias("claims"),
            F.count_distinct("health_record_key").alias("members"),
            F.count_distinct("client_id").alias("clients"),
            _sum_money("paid_amount").alias("paid_amount"),
        )
        .checkpoint()
    )
    return volumes.withColumn("share_of_lines", F.col("lines") / total_of(volumes, F.sum("lines")))


def denial_rate_by_provider(spark: SparkSession, source_dir: str, min_decided: int = 20) -> DataFrame:
    """Denied share of decided (PAID or DENIED) lines per provider and claim type."""
    status = upper_trim(F.col("claim_status"))
    cur = current_lines(claim_lines(spark, source_dir)).where(
        F.col("rendering_provider_id").isNotNull() & status.isin("PAID", "DENIED")
    )
    return (
        cur.groupBy("rendering_provider_id", "claim_type")
        .agg(
            F.count(F.lit(1)).alias("decided_lines"),
            F.count_if(status == "DENIED").alias("denied_lines"),
        )
        .where(F.col("decided_lines") >= min_decided)
        .withColumn("denial_rate", F.col("denied_lines") / F.col("decided_lines"))
    )


def member_monthly_cost_running_total(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each member's paid amount per service month, with its running total."""
    cur = current_lines(claim_lines(spark, source_dir)).where(
        F.col("health_record_key").isNotNull() & F.col("service_from_date").isNotNull()
    )
    monthly = cur.groupBy(
        "client_id", "health_record_key", F.trunc("service_from_date", "month").alias("service_month")
    ).agg(F.coalesce(F.sum("paid_amount"), F.lit(0)).cast(SUM_MONEY).alias("paid_amount"))
    w = (Window.partitionBy("client_id", "health_record_key").orderBy("service_month")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return monthly.withColumn("running_paid", F.sum("paid_amount").over(w).cast(SUM_MONEY))


def high_cost_members(spark: SparkSession, source_dir: str, top: int = 100) -> DataFrame:
    """Members ranked in the top ``top`` by paid amount in each client; ties share a rank."""
    cur = current_lines(claim_lines(spark, source_dir)).where(
        F.col("client_id").isNotNull() & F.col("health_record_key").isNotNull()
    )
    per_member = cur.groupBy("client_id", "health_record_key").agg(
        F.coalesce(F.sum("paid_amount"), F.lit(0)).cast(SUM_MONEY).alias("paid_amount"),
        F.count_distinct("claim_key").alias("claims"),
    )
    w = Window.partitionBy("client_id").orderBy(F.col("paid_amount").desc())
    return per_member.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= top)


def payment_lag_by_client(spark: SparkSession, source_dir: str, late_after: int = 180) -> DataFrame:
    """Days from service to payment per client and claim type.

    Lags are whole days, so each group's exact nearest-rank percentiles come from a
    histogram of (group, lag) counts: no group's values are ever gathered in one place.
    """
    cur = current_lines(claim_lines(spark, source_dir)).where(
        F.col("paid_date").isNotNull() & F.col("service_from_date").isNotNull()
    )
    keys = ["client_id", "claim_type"]
    hist = cur.groupBy(*keys, F.datediff("paid_date", "service_from_date").alias("lag")).agg(
        F.count(F.lit(1)).alias("n")
    )
    w = Window.partitionBy(*keys).orderBy("lag").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = hist.withColumn("cum", F.sum("n").over(w)).withColumn(
        "total", F.sum("n").over(Window.partitionBy(*keys))
    )
    return hist.groupBy(*keys).agg(
        F.first("total").alias("lines"),
        (F.sum(F.col("lag") * F.col("n")) / F.first("total")).alias("mean_lag"),
        F.min(F.when(F.col("cum") * 2 >= F.col("total"), F.col("lag"))).alias("median_lag"),
        F.min(F.when(F.col("cum") * 10 >= F.col("total") * 9, F.col("lag"))).alias("p90_lag"),
        F.coalesce(F.sum(F.when(F.col("lag") > late_after, F.col("n"))), F.lit(0)).alias("late_lines"),
    )


def inpatient_stays_by_drg(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inpatient stays from claims per DRG: stays, mean length of stay and paid amount."""
    cur = current_lines(claim_lines(spark, source_dir))
    inpatient_line = (
        (F.lower(F.trim("claim_type")) == "inpatient")
        & F.col("admition_date").isNotNull()
        & F.col("discharge_date").isNotNull()
    )
    stays = (
        cur.groupBy("client_id", "claim_key")
        .agg(
            F.max(inpatient_line).alias("is_stay"),
            F.min("drg_code").alias("drg_code"),
            F.datediff(F.max("discharge_date"), F.min("admition_date")).alias("length"),
            F.sum("paid_amount").alias("paid"),
        )
        .where("is_stay")
    )
    return stays.groupBy("drg_code").agg(
        F.count(F.lit(1)).alias("stays"),
        F.avg("length").cast("double").alias("mean_length_of_stay"),
        _sum_money("paid").alias("total_paid"),
    )


def claim_line_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claims whose line numbers skip values."""
    lines = (
        claim_lines(spark, source_dir)
        .where(F.col("client_id").isNotNull() & F.col("claim_key").isNotNull() & (F.col("line_number") >= 1))
        .select("client_id", "claim_key", "line_number")
    )
    per_claim = lines.groupBy("client_id", "claim_key").agg(
        F.max("line_number").alias("max_line"),
        F.count_distinct("line_number").alias("present_lines"),
    )
    return per_claim.where(F.col("max_line") > F.col("present_lines")).withColumn(
        "missing_lines", (F.col("max_line") - F.col("present_lines")).cast("bigint")
    )


def datalake_running_total(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claim lines loaded per client and month (UTC load time), with the running count."""
    lines = claim_lines(spark, source_dir).where(F.col("client_id").isNotNull())
    loaded = F.to_utc_timestamp("target_created_date", F.current_timezone())
    monthly = lines.where(F.col("target_created_date").isNotNull()).groupBy(
        "client_id", F.year(loaded).alias("yr"), F.month(loaded).alias("mth")
    ).agg(F.min("client_name").alias("client_name"), F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("client_id").orderBy("yr", "mth").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.select(
        "client_id", "client_name", "yr", "mth", F.sum("n").over(w).cast("int").alias("running_total")
    )


def duplicate_billing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Services that were paid under more than one claim, and what was paid beyond the dearest of them.

    Lines are first summed for each claim, so a service's row only compares its claims.
    """
    service = ["client_id", "health_record_key", "rendering_provider_id", "procedure_code", "service_from_date"]
    lines = current_lines(claim_lines(spark, source_dir)).withColumn("procedure_code", F.upper(F.trim("procedure_code")))
    paid = lines.where((F.lower(F.trim("claim_status")) == "paid") & (F.col("paid_amount") > 0)).dropna(
        subset=[*service, "claim_key"])
    return (
        paid.groupBy(*service, "claim_key").agg(F.sum("paid_amount").alias("paid"))
        .groupBy(*service).agg(
            F.count(F.lit(1)).alias("claims"), F.sum("paid").cast("decimal(28,4)").alias("paid_amount"),
            (F.sum("paid") - F.max("paid")).cast("decimal(28,4)").alias("excess_paid"))
        .where("claims > 1")
    )


# Reference SQL (DuckDB, over the raw extracts registered as views by table name).

PAID_BY_CLIENT_MONTH_SQL = f"""
SELECT client_id, CAST(date_trunc('month', paid_date) AS DATE) AS paid_month, count(*) AS lines,
       CAST(sum(paid_amount) AS DECIMAL(28,4)) AS paid_amount, CAST(sum(bill_amount) AS DECIMAL(28,4)) AS bill_amount
FROM ({CURRENT_LINES_SQL}) WHERE paid_date IS NOT NULL
GROUP BY ALL
"""

CLAIM_TOTALS_SQL = f"""
SELECT client_id, claim_key, count(*) AS lines, CAST(sum(bill_amount) AS DECIMAL(28,4)) AS bill_amount,
       CAST(sum(paid_amount) AS DECIMAL(28,4)) AS paid_amount, min(service_from_date) AS first_service_date,
       max(service_to_date) AS last_service_date,
       count(*) FILTER (WHERE upper(trim(claim_status)) = 'DENIED') AS denied_lines,
       max(health_record_key) AS health_record_key
FROM ({CURRENT_LINES_SQL}) GROUP BY client_id, claim_key
"""

SPEND_BY_DIAGNOSIS_GROUP_SQL = f"""
WITH claims AS (SELECT client_id, claim_key, sum(paid_amount) AS paid FROM ({CURRENT_LINES_SQL}) GROUP BY ALL),
prim AS (SELECT client_id, claim_key, min(lower(trim(diag_group_desc))) AS dx_group
         FROM ({CLAIM_DIAGNOSIS_SQL}) WHERE lower(trim(diag_identifier)) = 'primary' GROUP BY ALL),
lookup AS (SELECT lower(trim(Dx_Group_Desc)) AS dx_group, min(CAST(Dx_Group_ID AS INTEGER)) AS dx_group_id
           FROM dim_dx_group WHERE Dx_Group_Desc IS NOT NULL GROUP BY ALL)
SELECT g.client_id, g.dx_group, l.dx_group_id, g.claims, g.paid_amount FROM (
  SELECT c.client_id, p.dx_group, count(*) AS claims, CAST(sum(c.paid) AS DECIMAL(28,4)) AS paid_amount
  FROM claims c LEFT JOIN prim p ON c.client_id = p.client_id AND c.claim_key = p.claim_key GROUP BY ALL
) g LEFT JOIN lookup l ON g.dx_group = l.dx_group
"""

TOP_DIAGNOSES_BY_CLIENT_SQL = f"""
SELECT * FROM (
  SELECT client_id, diag_code, paid_amount, lines,
         CAST(rank() OVER (PARTITION BY client_id ORDER BY paid_amount DESC) AS INTEGER) AS rank
  FROM (SELECT client_id, replace(upper(trim(diag1)), '.', '') AS diag_code,
               CAST(coalesce(sum(paid_amount), 0) AS DECIMAL(28,4)) AS paid_amount, count(*) AS lines
        FROM ({CURRENT_LINES_SQL}) WHERE diag1 IS NOT NULL AND client_id IS NOT NULL GROUP BY ALL)
) WHERE rank <= 10
"""

CLAIMS_WITHOUT_DIAGNOSIS_SQL = f"""
SELECT client_id, claim_key, count(*) AS lines FROM ({CLAIM_LINES_SQL}) l
WHERE claim_key IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM ({CLAIM_DIAGNOSIS_SQL}) d WHERE d.claim_key = l.claim_key AND d.client_id = l.client_id)
GROUP BY ALL
"""

ORPHAN_DIAGNOSES_SQL = f"""
SELECT claim_key, client_id, diag_identifier, diag_code, hash_bytes_sha FROM ({CLAIM_DIAGNOSIS_SQL}) d
WHERE NOT EXISTS (SELECT 1 FROM ({CLAIM_LINES_SQL}) l WHERE d.claim_key = l.claim_key AND d.client_id = l.client_id)
"""

PROVIDER_CLAIM_VOLUME_SQL = f"""
WITH cur AS ({CURRENT_LINES_SQL})
SELECT rendering_provider_id, count(*) AS lines, count(DISTINCT (client_id, claim_key)) AS claims,
       count(DISTINCT health_record_key) AS members, count(DISTINCT client_id) AS clients,
       CAST(sum(paid_amount) AS DECIMAL(28,4)) AS paid_amount,
       count(*) / (SELECT count(*) FROM cur) AS share_of_lines
FROM cur GROUP BY ALL
"""

DENIAL_RATE_BY_PROVIDER_SQL = f"""
SELECT rendering_provider_id, claim_type, count(*) AS decided_lines,
       count(*) FILTER (WHERE upper(trim(claim_status)) = 'DENIED') AS denied_lines,
       denied_lines / decided_lines AS denial_rate
FROM ({CURRENT_LINES_SQL})
WHERE rendering_provider_id IS NOT NULL AND upper(trim(claim_status)) IN ('PAID', 'DENIED')
GROUP BY ALL HAVING count(*) >= 20
"""

MEMBER_MONTHLY_COST_RUNNING_TOTAL_SQL = f"""
SELECT *, CAST(sum(paid_amount) OVER (PARTITION BY client_id, health_record_key ORDER BY service_month)
               AS DECIMAL(28,4)) AS running_paid
FROM (SELECT client_id, health_record_key, CAST(date_trunc('month', service_from_date) AS DATE) AS service_month,
             CAST(coalesce(sum(paid_amount), 0) AS DECIMAL(28,4)) AS paid_amount
      FROM ({CURRENT_LINES_SQL}) WHERE health_record_key IS NOT NULL AND service_from_date IS NOT NULL GROUP BY ALL)
"""

HIGH_COST_MEMBERS_SQL = f"""
SELECT * FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY client_id ORDER BY paid_amount DESC) AS INTEGER) AS rank
  FROM (SELECT client_id, health_record_key, CAST(coalesce(sum(paid_amount), 0) AS DECIMAL(28,4)) AS paid_amount,
               count(DISTINCT claim_key) AS claims
        FROM ({CURRENT_LINES_SQL}) WHERE client_id IS NOT NULL AND health_record_key IS NOT NULL GROUP BY ALL)
) WHERE rank <= 100
"""

PAYMENT_LAG_BY_CLIENT_SQL = f"""
WITH lags AS (SELECT client_id, claim_type, paid_date - service_from_date AS lag
              FROM ({CURRENT_LINES_SQL}) WHERE paid_date IS NOT NULL AND service_from_date IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY client_id, claim_type ORDER BY lag) AS r,
                  count(*) OVER (PARTITION BY client_id, claim_type) AS n FROM lags)
SELECT client_id, claim_type, count(*) AS lines, avg(lag) AS mean_lag,
       CAST(min(lag) FILTER (WHERE r * 2 >= n) AS INTEGER) AS median_lag,
       CAST(min(lag) FILTER (WHERE r * 10 >= n * 9) AS INTEGER) AS p90_lag,
       count(*) FILTER (WHERE lag > 180) AS late_lines
FROM ranked GROUP BY ALL
"""

INPATIENT_STAYS_BY_DRG_SQL = f"""
SELECT drg_code, count(*) AS stays, avg(length) AS mean_length_of_stay, CAST(sum(paid) AS DECIMAL(28,4)) AS total_paid
FROM (SELECT client_id, claim_key, min(drg_code) AS drg_code, max(discharge_date) - min(admition_date) AS length,
             sum(paid_amount) AS paid,
             bool_or(lower(trim(claim_type)) = 'inpatient' AND admition_date IS NOT NULL
                     AND discharge_date IS NOT NULL) AS is_stay
      FROM ({CURRENT_LINES_SQL}) GROUP BY ALL)
WHERE is_stay GROUP BY ALL
"""

CLAIM_LINE_GAPS_SQL = f"""
SELECT client_id, claim_key, max(line_number) AS max_line, count(*) AS present_lines,
       max(line_number) - count(*) AS missing_lines
FROM (SELECT DISTINCT client_id, claim_key, line_number FROM ({CLAIM_LINES_SQL})
      WHERE client_id IS NOT NULL AND claim_key IS NOT NULL AND line_number >= 1)
GROUP BY ALL HAVING max(line_number) > count(*)
"""

DATALAKE_RUNNING_TOTAL_SQL = f"""
SELECT client_id, client_name, yr, mth,
       CAST(sum(n) OVER (PARTITION BY client_id ORDER BY yr, mth) AS INTEGER) AS running_total
FROM (SELECT client_id, min(client_name) AS client_name,
             CAST(year(timezone('UTC', target_created_date)) AS INTEGER) AS yr,
             CAST(month(timezone('UTC', target_created_date)) AS INTEGER) AS mth, count(*) AS n
      FROM ({CLAIM_LINES_SQL}) WHERE client_id IS NOT NULL AND target_created_date IS NOT NULL GROUP BY client_id, yr, mth)
"""

DUPLICATE_BILLING_SQL = f"""
SELECT client_id, health_record_key, rendering_provider_id, procedure_code, service_from_date, count(*) AS claims,
       CAST(sum(paid) AS DECIMAL(28,4)) AS paid_amount, CAST(sum(paid) - max(paid) AS DECIMAL(28,4)) AS excess_paid
FROM (SELECT client_id, health_record_key, rendering_provider_id, upper(trim(procedure_code)) AS procedure_code,
             service_from_date, claim_key, sum(paid_amount) AS paid
      FROM ({CURRENT_LINES_SQL})
      WHERE lower(trim(claim_status)) = 'paid' AND paid_amount > 0 AND client_id IS NOT NULL AND claim_key IS NOT NULL
        AND health_record_key IS NOT NULL AND rendering_provider_id IS NOT NULL AND procedure_code IS NOT NULL
        AND service_from_date IS NOT NULL GROUP BY ALL)
GROUP BY 1, 2, 3, 4, 5 HAVING count(*) > 1
"""
