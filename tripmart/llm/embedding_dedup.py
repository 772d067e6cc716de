"""Near-duplicate embeddings with a navigable small-world graph for each shard.

Vectors that may be compared are dealt to shards of bounded size, and each
shard gets a hierarchy of graphs. Every block of vectors searches every shard
of its label once. Audits compare a sample of the answers with exact ones, and
beams widen until the recall is high enough. Links are verified in double precision.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tripmart.llm.common import saved
from tripmart.llm.components import connected
from tripmart.sources.files import read_dataset

COSINE = 0.98
SHARD_ROWS = 4096
NEIGHBOURS = 16
BEAM = 32
RECALL = 0.99
AUDITED = 64


class SmallWorld:
    """Unit vectors with layers of neighbour tables; each layer holds a sixteenth of the one below.

    A node keeps its nearest neighbours and, for long ways, its oldest ones.
    """

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray] | None = None):
        self.vectors = vectors.astype(np.float32)
        sizes, n = [], len(vectors)
        while n:
            sizes.append(n)
            n //= NEIGHBOURS
        # Vectors come in hash order, so the first ones are a random choice.
        self.sizes = sizes
        self.layers = layers or [np.full((size, 2 * NEIGHBOURS), -1, np.int32) for size in sizes]
        if layers is None:
            for layer in reversed(range(len(sizes))):
                self._build(layer)

    def _build(self, layer: int) -> None:
        size, table = self.sizes[layer], self.layers[layer]
        done = 1
        while done < size:
            new = np.arange(done, min(size, 2 * done, done + 512))
            near, _ = self._beam(self.vectors[new], layer, done, BEAM)
            inside = self.vectors[new] @ self.vectors[new].T
            np.fill_diagonal(inside, -2)
            mates = new[np.argsort(-inside, axis=1)[:, :NEIGHBOURS]]
            pairs = [np.column_stack([np.repeat(new, x.shape[1]), x.ravel()])
                     for x in (near[:, :NEIGHBOURS], mates)]
            fresh = np.concatenate(pairs)
            fresh = fresh[(fresh[:, 1] >= 0) & (fresh[:, 0] != fresh[:, 1])]
            touched = np.unique(fresh)
            old = np.column_stack([np.repeat(touched, table.shape[1]), table[touched].ravel()])
            both = np.unique(np.concatenate([fresh, fresh[:, ::-1], old[old[:, 1] >= 0]]), axis=0)
            table[touched] = -1
            a, b = both.T
            alike = np.einsum("ij,ij->i", self.vectors[a], self.vectors[b])
            taken = np.zeros(len(both), bool)
            for half, order in enumerate((np.lexsort((-alike, a)), np.lexsort((b, a)))):
                order = order[~taken[order]]
                src = a[order]
                place = np.arange(len(src)) - np.searchsorted(src, src)
                keep = place < NEIGHBOURS
                table[src[keep], half * NEIGHBOURS + place[keep]] = b[order[keep]]
                taken[order[keep]] = True
            done = new[-1] + 1

    def _beam(self, queries: np.ndarray, layer: int, size: int,
              width: int) -> tuple[np.ndarray, np.ndarray]:
        """The best ``width`` nodes below ``size`` that a beam search of one layer finds."""
        count, rows = len(queries), np.arange(len(queries))[:, None]
        if layer + 1 < len(self.sizes) and size >= self.sizes[layer + 1]:
            ids, _ = self._beam(queries, layer + 1, self.sizes[layer + 1], min(width, BEAM))
        else:
            ids = np.tile(np.arange(min(size, width)), (count, 1))
        seen = np.zeros((count, size + 1), bool)
        seen[:, size] = True
        seen[rows, ids] = True
        sims = np.where(ids >= 0, np.einsum("qd,qkd->qk", queries, self.vectors[ids]), -2)
        opened = ids < 0
        table = self.layers[layer]
        while not opened.all():
            best = np.argsort(np.where(opened, 3, -sims), axis=1)[:, :4]
            source = np.where(opened[rows, best], -1, ids[rows, best])
            opened[rows, best] = True
            found = np.where(source[:, :, None] >= 0, table[source], -1).reshape(count, -1)
            found = np.sort(np.where((found < 0) | (found >= size), size, found), axis=1)
            found[:, 1:][found[:, 1:] == found[:, :-1]] = size
            found[seen[rows, found]] = size
            seen[rows, found] = True
            fresh = found < size
            most = fresh.sum(axis=1).max()
            if most:
                found = np.take_along_axis(found, np.argsort(~fresh, axis=1, kind="stable")[:, :most], 1)
                fresh = found < size
                found = np.where(fresh, found, -1)
                alike = np.einsum("qd,qkd->qk", queries, self.vectors[found])
                ids = np.concatenate([ids, found], axis=1)
                sims = np.concatenate([sims, np.where(fresh, alike, -2)], axis=1)
                opened = np.concatenate([opened, ~fresh], axis=1)
                top = np.argsort(-sims, axis=1, kind="stable")[:, :width]
                ids, sims, opened = (np.take_along_axis(x, top, 1) for x in (ids, sims, opened))
        order = np.argsort(-sims, axis=1, kind="stable")
        return np.take_along_axis(ids, order, 1), np.take_along_axis(sims, order, 1)

    def within(self, queries: np.ndarray, least: float) -> np.ndarray:
        """``(query, node)`` pairs with a cosine of ``least`` or more.

        The beam doubles for all queries while audits miss links, and for each
        query whose whole beam is within reach. At the shard's size it is exact.
        """
        queries, found = queries.astype(np.float32), []
        waiting, width, n = np.arange(len(queries)), BEAM, len(self.vectors)
        audited = np.linspace(0, len(queries) - 1, min(AUDITED, len(queries))).astype(int)
        truth = (queries[audited] @ self.vectors.T >= least).sum(axis=1)
        while len(waiting):
            ids, hits = [], []
            for start in range(0, len(waiting), 256):
                block = queries[waiting[start:start + 256]]
                if width >= n:
                    sims = block @ self.vectors.T
                    near = np.tile(np.arange(n), (len(block), 1))
                else:
                    near, sims = self._beam(block, 0, n, width)
                hit = sims >= least
                ids.append(np.column_stack([waiting[start + np.nonzero(hit)[0]], near[hit]]))
                hits.append(hit.sum(axis=1))
            pairs, hits = np.concatenate(ids), np.concatenate(hits)
            checked = np.isin(waiting, audited)
            true = truth[np.searchsorted(audited, waiting[checked])]
            full = hits >= min(width, n) if width < n else np.zeros(len(waiting), bool)
            settled = ~full[checked]
            missed = hits[checked][settled].sum() < RECALL * true[settled].sum()
            again = np.ones(len(waiting), bool) if missed and width < n else full
            found.append(pairs[~np.isin(pairs[:, 0], waiting[again])])
            waiting, width = waiting[again], 2 * width
        return np.concatenate(found) if found else np.zeros((0, 2), np.int64)


def _lowest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links from every node to the smallest node it is connected with by ``a - b``."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[:len(a)], ends[len(a):]
    label = np.arange(len(nodes))
    while True:
        fresh = label.copy()
        np.minimum.at(fresh, a, label[b])
        np.minimum.at(fresh, b, label[a])
        fresh = fresh[fresh]
        if (fresh == label).all():
            return nodes, nodes[label]
        label = fresh


def _unit_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        units = []
        for value in batch.column("embedding"):
            values = value.as_py()
            x = np.array(values if values and None not in values else [0.0], float)
            size = np.linalg.norm(x / max(np.abs(x).max(), 1e-300)) * np.abs(x).max()
            units.append((x / size).tobytes() if np.isfinite(size) and size > 0 else None)
        yield pa.record_batch({"row": batch.column("row"), "vec_id": batch.column("vec_id"),
                               "label": batch.column("label"), "unit": pa.array(units, pa.binary())})


def _shard_graph(table: pa.Table) -> pa.Table:
    table = table.sort_by([("place", "ascending"), ("row", "ascending")])
    units = np.stack([np.frombuffer(u.as_buffer()) for u in table["unit"]])
    layers = [layer.tobytes() for layer in SmallWorld(units).layers]
    first = table.slice(0, 1).select(["label", "length", "shards", "shard"])
    return first.append_column("rows", pa.array([table["row"].to_numpy().tobytes()], pa.binary())) \
        .append_column("units", pa.array([units.tobytes()], pa.binary())) \
        .append_column("layers", pa.array([layers], pa.list_(pa.binary())))


def _search(least: float):
    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for task in batch.to_pylist():
                length = task["length"] // 8
                rows, units = np.frombuffer(task["rows"], np.int64), np.frombuffer(task["units"])
                units = units.reshape(len(rows), length)
                others = np.frombuffer(task["query_rows"], np.int64)
                queries = np.frombuffer(task["query_units"]).reshape(len(others), length)
                graph = SmallWorld(units, [np.frombuffer(x, np.int32).reshape(-1, 2 * NEIGHBOURS)
                                           for x in task["layers"]])
                a, b = graph.within(queries, least - 1e-5).T
                if task["shard"] == task["query_shard"]:
                    a, b = np.unique(np.sort(np.column_stack([a, b])[a != b], axis=1), axis=0).T
                good = np.concatenate([np.einsum("ij,ij->i", queries[a[s:s + 50_000]],
                                                 units[b[s:s + 50_000]]) >= least
                                       for s in range(0, len(a), 50_000)] or [np.zeros(0, bool)])
                a, b = others[a[good]], rows[b[good]]
                nodes, lowest = _lowest(a, b)
                counts = np.unique(np.concatenate([a, b]), return_counts=True)[1]
                yield pa.record_batch({"row": pa.array(nodes, pa.int64()),
                                       "lowest": pa.array(lowest, pa.int64()),
                                       "n_links": pa.array(counts, pa.int64())})
    return apply


def similar_embeddings(vectors: DataFrame, least: float = COSINE) -> DataFrame:
    """``(vec_id, n_links, component_id)`` for every row of ``vectors (vec_id, embedding, label)``.

    Vectors of one label and length are linked when their cosine is ``least``
    or more. Those that are null or zero, hold null or non-finite components, or
    have no label are linked with nothing. Repeated rows are vectors of their own.
    """
    rows = saved(vectors.select(F.monotonically_increasing_id().alias("row"),
                                F.col("vec_id").cast("bigint").alias("vec_id"),
                                F.col("label").cast("string").alias("label"), "embedding")
                 .mapInArrow(_unit_rows, "row bigint, vec_id bigint, label string, unit binary"),
                 "units")
    usable = rows.where("label IS NOT NULL AND unit IS NOT NULL").withColumn(
        "length", F.octet_length("unit"))
    sizes = usable.groupBy(F.col("label").alias("of"), F.col("length").alias("long")).agg(
        F.ceil(F.count("*") / SHARD_ROWS).alias("shards"))
    place = F.xxhash64("vec_id", "row")
    placed = (usable.join(sizes, (F.col("label") == F.col("of")) & (F.col("length") == F.col("long")))
              .select("row", "label", "length", "unit", "shards", place.alias("place"),
                      F.pmod(place, "shards").alias("shard")))
    graphs = saved(placed.groupBy("label", "length", "shard").applyInArrow(
        _shard_graph, "label string, length int, shards bigint, shard bigint, rows binary, "
                      "units binary, layers array<binary>"), "graphs")
    queries = graphs.select(
        F.col("label").alias("of"), F.col("length").alias("long"),
        F.explode(F.sequence(F.lit(0).cast("bigint"), "shard")).alias("target"),
        F.col("shard").alias("query_shard"), F.col("rows").alias("query_rows"),
        F.col("units").alias("query_units"))
    found = saved(graphs.join(queries, (F.col("label") == F.col("of"))
                              & (F.col("length") == F.col("long"))
                              & (F.col("shard") == F.col("target")))
                  .select("length", "shard", "rows", "units", "layers", "query_shard", "query_rows",
                          "query_units")
                  .mapInArrow(_search(least), "row bigint, lowest bigint, n_links bigint"), "links")
    counts = found.groupBy(F.col("row").alias("at")).agg(F.sum("n_links").alias("n_links"))
    joined = connected(found.select(F.col("row").alias("a"), F.col("lowest").alias("b")))
    known = saved(rows.select("row", "vec_id").join(counts, F.col("row") == F.col("at"), "left")
                  .join(joined, F.col("row") == F.col("node"), "left")
                  .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                          F.coalesce("component", "row").alias("component")), "linked")
    lowest = saved(known.groupBy(F.col("component").alias("of")).agg(
        F.min("vec_id").alias("component_id")), "lowest_vectors")
    return known.join(lowest, F.col("component") == F.col("of")).select(
        "vec_id", "n_links", "component_id")


def run_similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return similar_embeddings(read_dataset(spark, data_dir, "embeddings")).withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
