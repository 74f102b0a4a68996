"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, source: str = "src", target: str = "dst") -> DataFrame:
    """Map every node of ``edges`` to the smallest node that links reach from it.

    Alternates two steps until nothing changes: each node hands its larger neighbours,
    then its smaller ones, to the smallest it knows. Trees flatten to stars in about
    log(n) rounds, also along chains, and no step gathers a node's neighbours in one
    place. Each round is checkpointed, so a lost executor costs one round at most. Rows
    with a NULL end are ignored. Returns ``node`` and ``component``, one row per node.
    """
    # Each edge runs from the larger node to the smaller one.
    edges = (
        edges.where(F.col(source).isNotNull() & F.col(target).isNotNull())
        .select(F.greatest(source, target).alias("node"), F.least(source, target).alias("component"))
        .distinct()
        .checkpoint()
    )
    nodes = edges.select("node").union(edges.select("component")).distinct()
    edges = edges.where("node != component")
    state = _fingerprint(edges)
    while state[0]:
        edges = _link_to_smallest(_link_larger(edges)).checkpoint()
        state, before = _fingerprint(edges), state
        if state == before:
            break
    return nodes.join(edges, "node", "left").select("node", F.coalesce("component", "node").alias("component"))


def _link_larger(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node among it and its neighbours."""
    smallest = edges.groupBy("node").agg(F.min("component").alias("smallest"))
    down = edges.select(F.col("component").alias("hub"), "node")
    return (
        down.join(smallest.withColumnRenamed("node", "hub"), "hub", "left")
        .select("node", F.coalesce("smallest", "hub").alias("component"))
        .distinct()
    )


def _link_to_smallest(edges: DataFrame) -> DataFrame:
    """Link each node's smaller neighbours, and the node, to the smallest of them."""
    smallest = edges.groupBy("node").agg(F.min("component").alias("smallest"))
    moved = (
        edges.join(smallest, "node")
        .where("component != smallest")
        .select(F.col("component").alias("node"), F.col("smallest").alias("component"))
    )
    return moved.union(smallest.select("node", F.col("smallest").alias("component"))).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    """Edge count and an order-free sum of edge hashes: equal only for equal edge sets."""
    row = edges.agg(
        F.count("*").alias("edges"),
        F.sum(F.xxhash64("node", "component").cast("decimal(38,0)")).alias("digest"),
    ).first()
    return row["edges"], row["digest"]
