"""Connected components of a graph of any size and diameter."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.operators.joins import (
    find_hot_keys,
    select_hot_keys,
    join_groups,
    join_salted,
)
from cupel.sinks.scratch import Scratch


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for each endpoint of the undirected edges ``(a, b)``, ignoring self-loops.

    Each component is labelled with an arbitrary one of its nodes.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). In each iteration, every node picks
    the node with the lowest hash among itself and its neighbours as its representative, and edges are
    rewritten to connect the representatives, until none remain. Even a long chain loses a constant
    fraction of its nodes per iteration, so each iteration is smaller than the last. The first orders by
    node ID instead, which immediately collapses the stars centred on a minimum node that
    :func:`build_edges_by_shared_key` and similar functions produce.

    Representatives are chosen by aggregation, so a high-degree node's edges are combined before the
    shuffle. The same aggregation computes the node degrees used to salt the joins. Each iteration is
    materialized to survive executor loss, and its files are deleted once they are no longer needed.
    """
    scratch = Scratch(edges.sparkSession)
    edges, metrics = scratch.store_measured(_normalize_edges(edges), edges=F.count("*"))
    iterations = []
    for seed in count():
        if not metrics["edges"]:
            break
        representatives = scratch.store(_choose_representatives(edges, seed))
        hot_keys = select_hot_keys(representatives, ["node"], 2 * metrics["edges"])
        iterations.append((representatives, hot_keys))
        contracted, metrics = scratch.store_measured(
            _contract_edges(edges, representatives, hot_keys), edges=F.count("*")
        )
        scratch.release(edges)
        edges = contracted

    labels = iterations.pop()[0] if iterations else edges.toDF("node", "component")
    for representatives, hot_keys in reversed(iterations):
        # A node can only represent itself and its neighbours, so only high-degree nodes can skew this join.
        members = _join_component_labels(
            representatives.selectExpr("node AS member", "component AS node"),
            labels,
            "node",
            hot_keys,
        )
        expanded = scratch.store(
            members.select(F.col("member").alias("node"), "component")
        )
        scratch.release(representatives, labels)
        labels = expanded
    return labels.select("node", "component")


def label_nodes(df: DataFrame, labels: DataFrame, node_col: str = "node") -> DataFrame:
    """Add the ``component`` of each row's node. An unlabelled node is its own component.

    ``df`` is scanned twice; the first scan finds the hot keys that need salting.
    """
    return _join_component_labels(
        df, labels, node_col, find_hot_keys(df, [node_col], Scratch(df.sparkSession))
    )


def build_edges_by_shared_key(
    memberships: DataFrame, node_col: str, key_col: str
) -> DataFrame:
    """Build edges ``(a, b)`` that connect nodes sharing a value of ``key_col``.

    Each node is linked to the minimum node for its key. This gives the same connectivity as linking
    every pair, with only one edge per membership.
    """
    node_bounds = F.min(node_col).alias("b"), F.max(node_col).alias("greatest")
    groups = (
        memberships.groupBy(key_col)
        .agg(F.count("*").alias("count"), *node_bounds)
        .filter("b != greatest")
        .drop("greatest")
    )
    joined_df = join_groups(
        memberships.select(node_col, key_col).distinct(),
        groups,
        [key_col],
        Scratch(memberships.sparkSession),
    )
    return joined_df.select(F.col(node_col).alias("a"), "b")


def _join_component_labels(
    df: DataFrame, labels: DataFrame, node_col: str, hot_keys: DataFrame
) -> DataFrame:
    labelled_df = join_salted(
        df, labels.select(F.col("node").alias(node_col), "component"), hot_keys, "left"
    )
    return labelled_df.withColumn("component", F.coalesce("component", node_col))


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    def build_sort_key(endpoint: str) -> Column:
        priority = F.xxhash64(F.lit(seed), endpoint) if seed else F.lit(0)
        return F.struct(priority.alias("lot"), F.col(endpoint).alias("node"))

    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.least(build_sort_key("a"), build_sort_key("b")).alias("offer"),
    )
    return candidates.groupBy("node").agg(
        F.min("offer")["node"].alias("component"), F.count("*").alias("count")
    )


def _contract_edges(
    edges: DataFrame, representatives: DataFrame, hot_keys: DataFrame
) -> DataFrame:
    for endpoint in ("a", "b"):
        joined_df = join_salted(
            edges.withColumnRenamed(endpoint, "node"),
            representatives.drop("count"),
            hot_keys,
        )
        edges = joined_df.drop("node").withColumnRenamed("component", endpoint)
    return _normalize_edges(edges)
