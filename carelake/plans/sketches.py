"""Approximate and frequency jobs for very large claim volumes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.plans.inputs import CLAIM_LINES_SQL, claim_lines, total_of

MONEY = T.DecimalType(18, 4)


def approx_distinct_members_by_client(spark: SparkSession, source_dir: str,
                                      relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct member tokens per client and service year (HyperLogLog++).

    Each group keeps a fixed-size sketch, merged across tasks, so the cost does not
    grow with the number of members.
    """
    lines = claim_lines(spark, source_dir)
    return lines.groupBy("client_id", F.year("service_from_date").alias("year")).agg(
        F.approx_count_distinct("health_token_id", rsd=relative_error).alias("members")
    )


def approx_paid_quantiles_by_claim_type(spark: SparkSession, source_dir: str,
                                        accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 99th percentile of paid amounts per claim type.

    ``percentile_approx`` keeps a bounded summary per group (rank error at most
    1/accuracy of the group size), merged across tasks.
    """
    lines = claim_lines(spark, source_dir).where(F.col("paid_amount").isNotNull())
    q = F.percentile_approx("paid_amount", [0.25, 0.5, 0.75, 0.99], accuracy)
    out = lines.groupBy("claim_type").agg(F.count(F.lit(1)).alias("lines"), q.alias("q"))
    return out.select(
        "claim_type", "lines",
        *[F.col("q")[i].cast(MONEY).alias(name) for i, name in enumerate(["p25", "p50", "p75", "p99"])],
    )


def heavy_hitter_providers(spark: SparkSession, source_dir: str, min_share: float = 0.01) -> DataFrame:
    """Rendering providers billing at least ``min_share`` of all claim lines.

    Counts per provider are exact: a partial aggregation on each task reduces the
    lines to one row per provider before the shuffle, so even a provider with a third
    of all lines costs one row per task.
    """
    lines = claim_lines(spark, source_dir)
    all_lines = total_of(lines, F.count(F.lit(1)))
    per_provider = lines.where(F.col("rendering_provider_id").isNotNull()).groupBy(
        "rendering_provider_id"
    ).agg(F.count(F.lit(1)).alias("lines"))
    return per_provider.where(F.col("lines") >= F.lit(min_share) * all_lines)


# Reference SQL (DuckDB, over the raw extracts registered as views by table name).

HEAVY_HITTER_PROVIDERS_SQL = f"""
WITH lines AS ({CLAIM_LINES_SQL})
SELECT rendering_provider_id, count(*) AS lines FROM lines WHERE rendering_provider_id IS NOT NULL
GROUP BY ALL HAVING count(*) >= 0.01 * (SELECT count(*) FROM lines)
"""
