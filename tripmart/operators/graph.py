"""Iterative graph operators on DataFrames: damped random-walk rank and
connected components.

Each iteration is a join plus an aggregate over edge and node DataFrames, so
the work is distributed by node id. Lineage is cut with ``checkpoint()`` into
the session's shared checkpoint folder every few iterations, so plans stay
small and a lost executor only recomputes from the last checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tripmart.session import shared_root


def _nodes(edges: DataFrame) -> DataFrame:
    return (edges.select(F.col("src").alias("node"))
            .unionByName(edges.select(F.col("dst").alias("node"))).distinct())


def random_walk_rank(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-11,
                     max_iterations: int = 500, checkpoint_every: int = 10) -> DataFrame:
    """Scores ``(node, score)`` solving the damped random-walk (PageRank) equation.

    ``edges`` holds ``(src, dst, weight)``. Each node passes its score along
    its out-edges in proportion to weight; nodes without out-edges spread
    theirs evenly over all nodes; every node also receives ``(1 - damping)/n``.
    Scores sum to 1. Iterates until no score changes by more than
    ``tolerance`` (the remaining error is below ``tolerance * damping / (1 - damping)``),
    and raises an error if that takes more than ``max_iterations`` rounds.

    Each round caches the score vector; the mass of nodes without out-edges is
    one scalar aggregate over it. Lineage is cut with a checkpoint every
    ``checkpoint_every`` rounds.
    """
    shared_root(edges.sparkSession)
    weights = edges.groupBy("src", "dst").agg(F.sum("weight").alias("w"))
    out = weights.groupBy("src").agg(F.sum("w").alias("out_w"))
    links = (weights.join(out, "src")
             .select("src", "dst", (F.col("w") / F.col("out_w")).alias("p"))
             .checkpoint().cache())
    senders = out.select(F.col("src").alias("node"), F.lit(False).alias("dangling"))
    nodes = (_nodes(weights).join(senders, "node", "left")
             .select("node", F.coalesce(F.col("dangling"), F.lit(True)).alias("dangling"))
             .checkpoint().cache())
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(None).cast("double").alias("score"))
    scores = nodes.withColumn("score", F.lit(1.0 / n)).cache()
    spread = scores.where("dangling").agg(F.sum("score")).first()[0] or 0.0
    for i in range(1, max_iterations + 1):
        passed = (links.join(scores.select(F.col("node").alias("src"), "score"), "src")
                  .groupBy("dst").agg(F.sum(F.col("p") * F.col("score")).alias("c")))
        base = (1.0 - damping) / n + damping * spread / n
        fresh = (nodes.join(passed.withColumnRenamed("dst", "node"), "node", "left")
                 .select("node", "dangling",
                         (F.lit(base) + F.lit(damping) * F.coalesce(F.col("c"), F.lit(0.0)))
                         .alias("score")))
        fresh = (fresh.checkpoint() if i % checkpoint_every == 0 else fresh).cache()
        # One job per round: the largest change, and the next round's spread mass.
        change, spread = (fresh.join(scores.select("node", F.col("score").alias("old")), "node")
                          .agg(F.max(F.abs(F.col("score") - F.col("old"))),
                               F.sum(F.when(F.col("dangling"), F.col("score")))).first())
        spread = spread or 0.0
        scores.unpersist()
        scores = fresh
        if change is not None and change <= tolerance:
            return scores.select("node", "score")
    raise RuntimeError(f"scores still change by {change} after {max_iterations} rounds")


def connected_components(nodes: DataFrame, links: DataFrame,
                         max_iterations: int = 1000) -> DataFrame:
    """``(node, component)``: the smallest node id reachable through ``links`` (``a``, ``b``).

    Labels propagate along both directions of every link until no label
    shrinks; the number of rounds is the largest component's diameter. More
    than ``max_iterations`` raise an error.
    """
    shared_root(nodes.sparkSession)
    both = (links.select(F.col("a").alias("src"), F.col("b").alias("dst"))
            .unionByName(links.select(F.col("b").alias("src"), F.col("a").alias("dst")))
            .distinct().checkpoint())
    labels = nodes.select("node", F.col("node").alias("component")).checkpoint()
    for _ in range(max_iterations):
        offered = (both.join(labels.withColumnRenamed("node", "src"), "src")
                   .select(F.col("dst").alias("node"), "component"))
        fresh = (labels.unionByName(offered).groupBy("node")
                 .agg(F.min("component").alias("component"))).checkpoint()
        changed = (fresh.join(labels.withColumnRenamed("component", "old"), "node")
                   .where(F.col("component") < F.col("old")).limit(1).count())
        labels = fresh
        if changed == 0:
            return labels
    raise RuntimeError(f"components are not complete after {max_iterations} rounds")
