"""Weighted PageRank by power iteration."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.operators.joins import select_hot_keys, join_salted, salt_count
from cupel.sinks.scratch import Scratch

# Iterations between score checkpoints. With more, the plan takes longer to optimize than to run.
_STEPS_PER_PASS = 6


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Return ``node``, ``weight_out``, ``weight_in`` and ``score`` for distinct edges ``(source, target, weight)``.

    Each node distributes its score over its outgoing edges in proportion to their weights; dangling
    nodes distribute theirs uniformly over all nodes. Scores sum to 1. There is no iteration limit: the
    loop ends when the L1 change in scores between checkpoints is below ``tolerance``.

    Each iteration is a join and a sum, so contributions to a high-degree node are partially aggregated
    before the shuffle. The uniform term (teleportation and dangling mass) is computed at each checkpoint
    and held constant until the next. This changes the convergence path but not the solution, and avoids
    a global aggregate per iteration. A high-degree node's outgoing edges are salted once, and its score
    is replicated per salt.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    scratch = Scratch(edges.sparkSession)
    edges, edge_metrics = scratch.store_measured(
        edges.select("source", "target", "weight"), edges=F.count("*")
    )
    outgoing = edges.selectExpr(
        "source AS node", "weight AS weight_out", "0 AS weight_in", "1 AS count"
    )
    incoming = edges.selectExpr(
        "target AS node", "0 AS weight_out", "weight AS weight_in", "0 AS count"
    )
    node_aggs = [
        F.sum(name).alias(name) for name in ("weight_out", "weight_in", "count")
    ]
    score_aggs = {
        "total": F.sum("score"),
        "stuck": F.sum(F.when(F.col("weight_out") == 0, F.col("score")).otherwise(0)),
    }
    nodes = (
        outgoing.union(incoming)
        .groupBy("node")
        .agg(*node_aggs)
        .withColumn("score", F.lit(1.0))
    )
    nodes, metrics = scratch.store_measured(nodes, nodes=F.count("*"), **score_aggs)
    if not (node_count := metrics["nodes"]):
        return nodes.drop("count")

    transition_weight = (damping * F.col("weight") / F.col("weight_out")).alias("share")
    num_salts = salt_count(edges.sparkSession, edge_metrics["edges"])
    transitions = join_salted(
        edges.withColumnRenamed("source", "node"),
        nodes,
        select_hot_keys(nodes, ["node"], edge_metrics["edges"]),
    )
    transitions = scratch.store(
        transitions.select(
            "node",
            F.pmod(F.xxhash64("target"), num_salts).alias("salt"),
            "target",
            transition_weight,
        )
    )
    scratch.release(edges)
    while True:
        normalized_df = nodes.drop("previous").withColumn(
            "score", F.col("score") / metrics["total"]
        )
        if metrics.get("moved", 1) < tolerance:
            scratch.release(transitions)
            return normalized_df.drop("count")
        uniform_score = (
            1 - damping + damping * metrics["stuck"] / metrics["total"]
        ) / node_count
        scores = normalized_df
        for _ in range(_STEPS_PER_PASS):
            salted_scores = scores.select(
                "node",
                "score",
                F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("salt"),
            )
            incoming_scores = transitions.join(
                salted_scores, ["node", "salt"]
            ).selectExpr("target", "share * score", "0")
            contributions = nodes.select(
                "node", F.lit(uniform_score).alias("score"), "count"
            ).union(incoming_scores)
            scores = contributions.groupBy("node").agg(
                F.sum("score").alias("score"), F.sum("count").alias("count")
            )
        updated_df = normalized_df.withColumnRenamed("score", "previous").join(
            scores.drop("count"), "node"
        )
        updated_df, metrics = scratch.store_measured(
            updated_df, moved=F.expr("sum(abs(score - previous))"), **score_aggs
        )
        scratch.release(nodes)
        nodes = updated_df
