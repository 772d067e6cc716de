"""Mix sources to target weights with pivotal dependent rounding.

A source that should give 1.3 times its words repeats every document once and
a further 0.3 times in expectation. The fractions are settled in pairs: words
move from one document's expected copies to the other's until one of the two
is a whole number, so the source's total never changes. Groups of documents
are settled in parallel; each leaves at most one fraction, and the rest of
the tree settles these.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tripmart.llm.common import count_words, read_documents, saved

WEIGHTS = (5.0, 2.0, 1.0)
BUDGET = 1.5
MOST_COPIES = 2.0
# Documents, or fractions left by earlier groups, that are settled together.
GROUP_ROWS = 1000


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   budget: float = BUDGET, most: float = MOST_COPIES) -> DataFrame:
    """``(source, n_docs, source_size, target)``: how many words the mix takes of each source.

    ``weights`` are dealt to the sources in code point order, null last, and
    repeat. The sources share ``budget`` times all words by weight. None gives
    more than ``most`` times its own words; what it cannot give goes to the
    others by weight. The level that the others reach follows from the sources
    in the order in which they run out.
    """
    totals = sizes.groupBy("source").agg(F.count("*").alias("n_docs"),
                                         F.sum("size").alias("source_size"))
    rank = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    shares = totals.withColumn("weight", F.element_at(
        F.array(*map(F.lit, weights)), (rank % len(weights) + 1).cast("int")))
    shares = shares.withColumn("cap", most * F.col("source_size"))
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.asc_nulls_last("source"))
    shares = shares.withColumn("turn", F.row_number().over(order))
    before, whole = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    used = F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    left = F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = (budget * F.sum("source_size").over(whole) - used) / left
    shares = shares.withColumn("level", level)
    fits = F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("turn"))
    reached = F.min_by("level", fits).over(whole)
    return shares.select("source", "n_docs", "source_size", F.coalesce(
        F.least("cap", reached * F.col("weight")), "cap").alias("target"))


def _uniform(ids: np.ndarray, seed: int) -> np.ndarray:
    """Numbers from 0 to 1 that depend only on an id and the seed."""
    x = ids.astype(np.uint64) + np.uint64(seed * 0x9E3779B97F4A7C15 % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(11)) * 2.0**-53


def settle(sizes: np.ndarray, extra: np.ndarray, chance: np.ndarray) -> np.ndarray:
    """Round ``extra`` to 0 or 1, but for one entry at most, keeping the sum of sizes * extra.

    Every entry keeps its expectation. Large entries come first, so that the
    fraction that is left belongs to a small one.
    """
    extra, held = extra.copy(), -1
    for i in np.argsort(-sizes, kind="stable"):
        if not 0 < extra[i] < 1:
            continue
        if held < 0:
            held = i
            continue
        a, b = sizes[held], sizes[i]
        up = min(a * (1 - extra[held]), b * extra[i])
        down = min(a * extra[held], b * (1 - extra[i]))
        moved = up if chance[i] * (up + down) < down else -down
        for j, change in ((held, moved / a), (i, -moved / b)):
            x = extra[j] + change
            extra[j] = round(x) if abs(x - round(x)) < 1e-9 else x
        held = next((j for j in (held, i) if 0 < extra[j] < 1), -1)
    return extra


def close_gap(sizes: np.ndarray, extra: np.ndarray, rounded: np.ndarray) -> np.ndarray:
    """Change those roundings, large entries first, that bring the total nearer to its aim.

    A long document with a fraction left would else put a small source far off.
    """
    rounded = rounded.copy()
    gap = float(np.dot(sizes, rounded - extra))
    for i in np.argsort(-sizes, kind="stable"):
        change = sizes[i] * (1 - 2 * rounded[i])
        if 0 < extra[i] < 1 and abs(gap + change) < abs(gap):
            rounded[i] = 1 - rounded[i]
            gap += change
    return rounded


def mix_copies(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, budget: float = BUDGET,
               most: float = MOST_COPIES, seed: int = 7) -> DataFrame:
    """``(doc_id, size, source, source_size, target, copies)``: how often each row enters the mix.

    ``docs`` needs ``doc_id``, ``text`` and ``source``. Size counts words; a
    row without words gets no copies. Reruns give the same copies, however the
    input is split. Repeated rows are drawn one by one.
    """
    rows = docs.select("doc_id", "text", "source", F.monotonically_increasing_id().alias("row"))
    return _row_copies(rows, weights, budget, most, seed).drop("row")


def _row_copies(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, budget: float = BUDGET,
                most: float = MOST_COPIES, seed: int = 7) -> DataFrame:
    """``mix_copies`` with the column ``row`` of ``docs``."""
    # Rows without an id are drawn by their text.
    sizes = saved(docs.select("doc_id", "source", count_words("text").alias("size"), "row",
                              F.coalesce("doc_id", F.xxhash64("text")).alias("draw")), "sizes")
    targets = source_targets(sizes, weights, budget, most).withColumnRenamed("source", "of")
    rate = F.coalesce(F.col("target") / F.nullif("source_size", F.lit(0)), F.lit(0.0))
    rows = (sizes.join(targets, F.col("source").eqNullSafe(F.col("of")), "left").drop("of")
            .withColumn("copies", F.when(F.col("size") > 0, F.floor(rate + 1e-12)).otherwise(0)
                        .cast("bigint"))
            .withColumn("extra", F.when(F.col("size") > 0, F.greatest(
                rate - F.col("copies"), F.lit(0.0))).otherwise(0.0))
            .withColumn("groups", F.ceil(F.col("n_docs") / GROUP_ROWS))
            .withColumn("group", F.pmod(F.xxhash64("draw", "size"), "groups")))
    schema = rows.schema

    def settle_group(last: bool):
        def apply(table: pa.Table) -> pa.Table:
            table = table.sort_by([("size", "descending"), ("draw", "ascending")])
            ids = table["draw"].to_numpy().astype(np.int64)
            chance = _uniform(ids, seed)
            size, start = table["size"].to_numpy().astype(float), table["extra"].to_numpy()
            extra = settle(size, start, chance)
            if last:
                drawn = _uniform(ids, seed + 1) < extra
                extra = close_gap(size, start, np.where((extra > 0) & (extra < 1), drawn, extra))
            done = (extra == 0) | (extra == 1)
            copies = table["copies"].to_numpy() + np.where(done, extra, 0).astype(np.int64)
            table = table.set_column(table.schema.get_field_index("copies"), "copies",
                                     pa.array(copies, pa.int64()))
            return table.set_column(table.schema.get_field_index("extra"), "extra",
                                    pa.array(np.where(done, 0.0, extra), pa.float64()))
        return apply

    finished, most_groups = [], sizes.groupBy("source").count().agg(F.max("count")).first()[0] or 0
    most_groups = -(-most_groups // GROUP_ROWS)
    while True:
        last = most_groups <= 1
        settled = saved(rows.groupBy("source", "group").applyInArrow(settle_group(last), schema),
                        "mixed")
        finished.append(settled.where("extra = 0"))
        if last:
            break
        rows = settled.where("extra > 0").withColumn(
            "group", F.floor(F.col("group") / GROUP_ROWS).cast("bigint"))
        most_groups = -(-most_groups // GROUP_ROWS)
    mixed = finished[0]
    for more in finished[1:]:
        mixed = mixed.unionByName(more)
    return mixed.select("doc_id", "size", "source", "source_size", "target", "copies", "row")


def run_mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    mixed = mix_copies(read_documents(spark, data_dir))
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with every row as often as ``mix_copies`` says, all columns kept.

    Rows are told apart by their place, so they need no ``doc_id`` of their own.
    """
    rows = saved(docs.select(F.struct("*").alias("doc"),
                             F.monotonically_increasing_id().alias("row")), "mix_rows")
    copies = _row_copies(rows.select("doc.doc_id", "doc.text", "doc.source", "row"), **options)
    taken = rows.join(copies.where("copies > 0").select("row", F.col("copies").cast("int").alias("n")),
                      "row")
    return taken.select("doc", F.explode(F.sequence(F.lit(1), "n"))).select("doc.*")
