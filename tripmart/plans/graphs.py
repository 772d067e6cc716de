"""The zone flow graph: which zones matter most, and which cluster together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tripmart.operators.graph import connected_components, random_walk_rank
from tripmart.sources.trips import DROPOFF_ZONE, PICKUP_ZONE, raw_trips


def zone_edges(raw: DataFrame) -> DataFrame:
    """``(src, dst, weight)``: trips per (pick-up, drop-off) zone pair, self-loops kept.

    Aggregating first turns the trips into at most zones x zones edges.
    """
    return (raw.where(F.col(PICKUP_ZONE).isNotNull() & F.col(DROPOFF_ZONE).isNotNull())
            .groupBy(F.col(PICKUP_ZONE).alias("src"), F.col(DROPOFF_ZONE).alias("dst"))
            .agg(F.count(F.lit(1)).cast("double").alias("weight")))


def zone_flow_rank(raw: DataFrame, damping: float = 0.85) -> DataFrame:
    """A damped random-walk score per zone of the trip flow graph (scores sum to 1)."""
    scores = random_walk_rank(zone_edges(raw), damping)
    return scores.select(F.col("node").alias("location_id"), "score")


def zone_route_components(raw: DataFrame, min_trips: int = 100) -> DataFrame:
    """Clusters of zones linked by routes driven at least ``min_trips`` times (both ways added).

    ``component_id`` is the smallest zone id of the cluster; unlinked zones are their own.
    """
    edges = zone_edges(raw)
    nodes = (edges.select(F.col("src").alias("node"))
             .unionByName(edges.select(F.col("dst").alias("node"))).distinct())
    pairs = (edges.where(F.col("src") != F.col("dst"))
             .groupBy(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
             .agg(F.sum("weight").alias("trips"))
             .where(F.col("trips") >= F.lit(min_trips)))
    labels = connected_components(nodes, pairs.select("a", "b"))
    return labels.select(F.col("node").alias("location_id"),
                         F.col("component").alias("component_id"))


def run_zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_flow_rank(raw_trips(spark, data_dir))


def run_zone_route_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_route_components(raw_trips(spark, data_dir))
