"""Connected components of a link table, by alternating star operations.

Each round points every node at the smallest node next to it, first among the
larger neighbours and then among the smaller ones. The number of rounds grows
with the logarithm of the component size, not with its diameter, and no step
needs the neighbours of a node in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tripmart.llm.common import saved


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Point the neighbours on one side of each node at the smallest node around it."""
    around = links if not larger else links.unionByName(
        links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    # Saved, so that the join below can split the rows of a node with many links.
    lowest = saved(around.groupBy("a").agg(F.min("b").alias("low"))
                   .select(F.col("a").alias("node"), F.least("node", "low").alias("low")), "lowest")
    joined = around.join(lowest, F.col("a") == F.col("node"))
    moved = joined.where("b > a") if larger else joined
    moved = moved.select(F.col("b").alias("a"), F.col("low").alias("b"))
    if not larger:
        moved = moved.unionByName(lowest.select(F.col("node").alias("a"), F.col("low").alias("b")))
    return saved(moved.where("a > b").distinct(), "stars")


def _settled(links: DataFrame) -> bool:
    """Whether every node is linked with one smaller node only, which is linked with none itself."""
    ends = links.select(F.explode(F.array(
        F.struct(F.col("a").alias("node"), F.lit(1).alias("below"), F.lit(0).alias("above")),
        F.struct(F.col("b").alias("node"), F.lit(0).alias("below"), F.lit(1).alias("above"))))
        .alias("end")).select("end.*")
    moving = (ends.groupBy("node").agg(F.sum("below").alias("below"), F.max("above").alias("above"))
              .where("below > 1 OR below = 1 AND above = 1"))
    return moving.agg(F.count("*")).first()[0] == 0


def connected(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links (a, b)`` but the smallest of each component.

    The component is the smallest node reachable. Links may repeat, point
    either way or join a node to itself.
    """
    links = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .where("a > b").distinct(), "links")
    while not _settled(links):
        links = _star(_star(links, larger=True), larger=False)
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
