"""Referral network ranking with PageRank over weighted provider edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.plans.inputs import claim_lines


def referral_edges(lines: DataFrame) -> DataFrame:
    """Weighted edges referring -> rendering: the number of distinct claims with the pair."""
    pairs = lines.where(
        F.col("referring_provider_id").isNotNull() & F.col("rendering_provider_id").isNotNull()
        & (F.col("referring_provider_id") != F.col("rendering_provider_id"))
    ).select("client_id", "claim_key", F.col("referring_provider_id").alias("src"),
             F.col("rendering_provider_id").alias("dst")).distinct()
    return pairs.groupBy("src", "dst").agg(F.count(F.lit(1)).cast("double").alias("weight"))


def next_ranks(norm: DataFrame, ranks: DataFrame, base: float, damping: float) -> DataFrame:
    """Scores after one more round: ``base``, and what flows in along the edges.

    Both joins are merge joins. A broadcast would pass through the driver, and with one or
    two in every round, that adds up to many times the graph.
    """
    flow = norm.join(ranks.select(F.col("node").alias("src"), "score").hint("merge"), "src").groupBy("dst").agg(
        F.sum(F.col("score") * F.col("p")).alias("inflow")
    )
    return ranks.join(flow.withColumnRenamed("dst", "node").hint("merge"), "node", "left").select(
        "node", "has_out", F.col("score").alias("old"),
        (F.lit(base) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))).alias("score"),
    )


def pagerank(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-12) -> DataFrame:
    """PageRank of a weighted directed graph given as (src, dst, weight).

    A node's score flows along its out-edges in proportion to their weights; dangling
    nodes spread theirs evenly over all nodes; scores sum to one. The change shrinks by
    ``damping`` each round, and rounds go on until it is below ``tolerance``. Each round is
    checkpointed to the shared folder to cut lineage.
    """
    if not 0 <= damping < 1 or tolerance < 1e-14:
        raise ValueError("damping must be in [0, 1) and tolerance at least 1e-14, or scores never settle")
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("out_w"))
    norm = edges.join(out_weight.hint("merge"), "src").select("src", "dst", (F.col("weight") / F.col("out_w")).alias("p")).checkpoint()
    nodes = edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct()
    has_out = out_weight.select(F.col("src").alias("node"), F.lit(True).alias("has_out"))
    nodes = nodes.join(has_out.hint("merge"), "node", "left")
    nodes = nodes.select("node", F.coalesce("has_out", F.lit(False)).alias("has_out")).checkpoint()
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("node").alias("provider_id"), F.lit(0.0).alias("score"))
    ranks = nodes.select("node", "has_out", F.lit(1.0 / n).alias("score")).checkpoint()
    dangling = 1.0 / n * nodes.where(~F.col("has_out")).count()
    change = 1.0
    while change >= tolerance:
        base = (1.0 - damping) / n + damping * dangling / n
        ranks = next_ranks(norm, ranks, base, damping).checkpoint()
        change, dangling = ranks.agg(
            F.sum(F.abs(F.col("score") - F.col("old"))),
            F.coalesce(F.sum(F.when(~F.col("has_out"), F.col("score"))), F.lit(0.0)),
        ).first()
    return ranks.select(F.col("node").alias("provider_id"), "score")


def referral_network_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Providers ranked by PageRank influence in the referral network."""
    return pagerank(referral_edges(claim_lines(spark, source_dir)))
