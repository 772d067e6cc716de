"""Shards of nearly equal bytes for indivisible groups, by Karmarkar-Karp differencing.

A partial partition is a list of shard loads. The two whose loads spread most
are combined, the heaviest shard of one with the lightest of the other, until
one is left. Tasks combine bounded numbers of partitions, and their results are
combined in the same way, level by level.
"""

from __future__ import annotations

import heapq
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tripmart.llm.common import read_documents, saved

SHARDS = 8
# Partial partitions that one task combines.
GROUP_ROWS = 1000
# Rows that are numbered together when places in a shard are dealt.
SLOT_ROWS = 500


def difference(loads: list[list[int]], shards: int) -> tuple[list[int], list[list[int]]]:
    """Combine partial partitions. Returns the loads, and for each input the shard of each part."""
    heap = []
    for i, parts in enumerate(loads):
        order = sorted(range(shards), key=parts.__getitem__)
        state = [(parts[p], [(i, p)]) for p in order]
        heap.append((state[0][0] - state[-1][0], i, state))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, i, first = heapq.heappop(heap)
        _, _, second = heapq.heappop(heap)
        both = []
        for (a, mine), (b, other) in zip(first, reversed(second), strict=True):
            more, less = (mine, other) if len(mine) >= len(other) else (other, mine)
            more.extend(less)
            both.append((a + b, more))
        both.sort(key=lambda part: part[0])
        heapq.heappush(heap, (both[0][0] - both[-1][0], i, both))
    placed = [[0] * shards for _ in loads]
    for shard, (_, members) in enumerate(heap[0][2]):
        for i, part in members:
            placed[i][part] = shard
    return [load for load, _ in heap[0][2]], placed


def balanced_groups(groups: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``(key, shard)`` for ``(key, bytes)`` rows with unique keys: shards of nearly equal bytes."""
    nothing = F.array_repeat(F.lit(0).cast("bigint"), shards - 1)
    items = groups.select("key", F.concat(F.array(F.col("bytes").cast("bigint")), nothing)
                          .alias("loads"))
    count, levels = groups.count(), []
    placed_type = "key binary, parent bigint, places array<int>, loads array<bigint>"

    def combine(table: pa.Table) -> pa.Table:
        table = table.sort_by("key")
        loads, places = difference(table["loads"].to_pylist(), shards)
        return pa.table({
            "key": table["key"], "parent": table["parent"],
            "places": pa.array(places, pa.list_(pa.int32())),
            "loads": pa.array([loads] + [None] * (len(table) - 1), pa.list_(pa.int64()))})

    while count:
        parents = -(-count // GROUP_ROWS)
        level = saved(items.withColumn("parent", F.pmod(F.xxhash64("key"), F.lit(parents)))
                      .groupBy("parent").applyInArrow(combine, placed_type), "partial_shards")
        levels.append(level)
        if parents == 1:
            break
        items = level.where("loads IS NOT NULL").select(
            F.encode(F.col("parent").cast("string"), "UTF-8").alias("key"), "loads")
        count = items.count()
    if not levels:
        return groups.select("key", F.lit(0).alias("shard"))
    leaf = levels[0].select("key", "parent", F.element_at("places", 1).alias("shard"))

    def above(found: DataFrame, level: DataFrame) -> DataFrame:
        upper = level.select(F.col("key").cast("string").cast("bigint").alias("parent"),
                             F.col("parent").alias("next"), "places")
        return found.join(upper, "parent").select(
            "key", F.col("next").alias("parent"),
            F.expr("places[shard]").alias("shard"))

    return reduce(above, levels[1:], leaf).select("key", "shard")


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``(doc_id, size, text_crc32, shard, slot)`` for every row; equal texts share a shard.

    Size is the text's UTF-8 bytes plus one, for the line end. A null text has
    no bytes and counts as equal to an empty one. Slots number each shard's rows from 0.
    """
    text = F.coalesce(F.encode("text", "UTF-8"), F.lit(b""))
    rows = saved(docs.select("doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"),
                             F.crc32(text).alias("text_crc32"),
                             F.unhex(F.sha2(text, 256)).alias("key")), "shard_rows")
    groups = saved(rows.groupBy("key").agg(F.sum("size").alias("bytes")), "shard_groups")
    placed = balanced_groups(groups, shards).withColumnRenamed("key", "of")
    blocks = rows.count() // (SLOT_ROWS * shards) + 1
    dealt = saved(rows.join(placed, F.col("key") == F.col("of")).select(
        "doc_id", "size", "text_crc32", "shard",
        F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(blocks)).alias("block")), "shard_dealt")
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = dealt.groupBy("shard", "block").count().select(
        "shard", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("shard", "block").orderBy("doc_id")) - 1
    return (dealt.withColumn("place", place).join(starts, ["shard", "block"])
            .select("doc_id", "size", "text_crc32", "shard",
                    (F.col("start") + F.col("place")).alias("slot")))


def run_shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return shard_documents(read_documents(spark, data_dir)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
