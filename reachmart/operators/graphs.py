"""Graph traversal in a logarithmic number of iterations. Each iteration is materialized to shared storage."""

from __future__ import annotations

from functools import partial
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachmart.operators.joins import lookup
from reachmart.scratch import materialize
from reachmart.session import run_concurrently


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected ``edges`` (``a``, ``b``) with the minimum node in its ``component``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration merges every node into the
    neighbour with the lowest hash, which shrinks any graph, including a long chain, by a constant fraction.
    """

    def add_reverse_edges(df: DataFrame) -> DataFrame:
        directed_edges = F.array(
            F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
        )
        return df.select(F.inline(directed_edges))

    def relabel_nodes(
        df: DataFrame, column: str, representatives: DataFrame
    ) -> DataFrame:
        joined = lookup(
            df, representatives.withColumnRenamed("node", column), [column], "left"
        )
        return joined.withColumn(column, F.coalesce("host", column)).drop("host")

    edges = materialize(edges.select("a", "b"), "edges")
    labels = (
        add_reverse_edges(edges)
        .select(F.col("a").alias("node"), F.col("a").alias("root"))
        .distinct()
    )
    for seed in count():
        if edges.isEmpty():
            break
        candidates = add_reverse_edges(edges).select(
            F.col("a").alias("node"), F.explode(F.array("a", "b")).alias("host")
        )
        min_hash_node = F.min_by(
            "host", F.struct(F.xxhash64(F.lit(seed), "host"), "host")
        )
        representatives = materialize(
            candidates.groupBy("node").agg(min_hash_node.alias("host")), "hosts"
        )
        labels = relabel_nodes(labels, "root", representatives)
        contracted = relabel_nodes(
            relabel_nodes(edges, "a", representatives), "b", representatives
        ).filter(F.col("a") != F.col("b"))
        canonical_edges = contracted.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        )
        edges = materialize(canonical_edges.distinct(), "edges")
    labels = materialize(labels, "labels")
    component_ids = labels.groupBy("root").agg(F.min("node").alias("component"))
    return lookup(labels, component_ids, ["root"]).drop("root")


def traverse_chains(start_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the distinct (``chain``, ``node``) pairs reachable from each chain's start node through ``edges``.

    ``start_nodes`` has one (``chain``, ``node``) per chain. ``edges`` has at most one ``target`` per chain and
    node, and may contain cycles. Uses pointer doubling: iteration k jumps 2^k edges ahead of every visited
    node. A chain that yields no new nodes is excluded from later iterations.
    """
    join_keys = ["chain", "node"]
    visited = frontier = start_nodes
    jumps = edges
    while True:
        next_nodes = jumps.join(visited, join_keys, "left_semi").select(
            "chain", F.col("target").alias("node")
        )
        active_jumps = lookup(
            jumps, frontier.select("chain").distinct(), ["chain"], "left_semi"
        )
        next_jumps = jumps.select("chain", F.col("node").alias("via"), "target")
        doubled_jumps = lookup(
            active_jumps.withColumnRenamed("target", "via"),
            next_jumps,
            ["chain", "via"],
        ).drop("via")
        frontier, jumps = run_concurrently(
            edges.sparkSession,
            partial(
                materialize,
                next_nodes.distinct().join(visited, join_keys, "left_anti"),
                "reached",
            ),
            partial(materialize, doubled_jumps, "jumps"),
        )
        visited = visited.unionByName(frontier)
        if jumps.isEmpty():
            return visited
