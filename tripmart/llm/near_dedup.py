"""Near-duplicate documents by MinHash bands and sequential Bayesian verification.

Documents with the same set of word shingles form one class. Signatures are
cut into bands, and classes that agree in a band are candidates. A candidate's
signatures are compared batch by batch; once the posterior probability that
the sets are similar enough falls below the chosen miss probability, it is
dropped. The full sets of the survivors decide.

Within a band's bucket every class is first compared with one leader only.
Classes that are connected by then need no further comparison, so a bucket with
a million near copies costs a million comparisons, not their square. Where many
classes stay apart from the leader, the bucket is dealt anew by the shingles in
which its classes differ from one text of their group: two that are similar to
each other, though not both to that text, must share some of these.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tripmart.llm.common import read_documents, saved
from tripmart.llm.components import connected

BAND_ROWS = 6
# Chance that a pair right at the threshold shares no band, or is dropped by its signature.
MISS = 1e-4
BATCH = 24
# Classes of a bucket, apart from its leader, that are compared with all others there; where
# there are more, the bucket is dealt anew.
APART = 8
# A shingle that this share of a leader's bucket mates add is common, and no reason to compare them.
COMMON = 1 / 8

PRIME = np.uint64(0x100000001B3)
INVERSE = np.uint64(pow(0x100000001B3, -1, 2**64))


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Powers:
    """Powers of a number modulo 2**64, extended as texts get longer."""

    def __init__(self, base: np.uint64):
        self.base, self.known = base, np.ones(1, np.uint64)

    def upto(self, n: int) -> np.ndarray:
        while len(self.known) < n:
            self.known = np.concatenate([self.known, self.known * self.known[-1] * self.base])
        return self.known[:n]


POWERS, INVERSES = Powers(PRIME), Powers(INVERSE)


def shingles(text: bytes, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's word shingles, A-Z in lower case.

    Words end at spaces and the controls 9 to 13. A text with fewer words than
    ``width`` has one shingle, the whole sequence; one without words has none.
    """
    data = np.frombuffer(text.lower(), np.uint8)
    inside = np.concatenate([[False], (data != 32) & ((data < 9) | (data > 13)), [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(
        (data.astype(np.uint64) + np.uint64(1)) * POWERS.upto(len(data)), dtype=np.uint64)])
    words = _mix((sums[ends] - sums[starts]) * INVERSES.upto(len(data))[starts]
                 + (ends - starts).astype(np.uint64))
    width = min(width, len(words))
    total = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        total = _mix(total * PRIME + words[i:len(words) - width + 1 + i])
    return np.unique(total)


@dataclass(frozen=True)
class Similarity:
    """When two shingle sets are similar: the overlap is ``percent`` of the union or more."""

    width: int = 5
    percent: int = 80

    @property
    def bands(self) -> int:
        return math.ceil(math.log(MISS) / math.log(1 - (self.percent / 100) ** BAND_ROWS))

    def signature(self, found: np.ndarray) -> np.ndarray:
        """The smallest of each hash function's values over a set."""
        size = self.bands * BAND_ROWS
        draws = _mix(np.arange(1, 2 * size + 1, dtype=np.uint64)).astype(np.uint32)
        factors, shifts = draws[:size] | np.uint32(1), draws[size:]
        low = np.full(size, 2**32 - 1, np.uint32)
        values = (found >> np.uint64(32)).astype(np.uint32)
        for start in range(0, len(values), 4096):
            part = values[start:start + 4096, None]
            np.minimum(low, (part * factors + shifts).min(axis=0), out=low)
        return low

    def fewest_matches(self) -> list[tuple[int, int]]:
        """``(hashes compared, matches needed to go on)`` after each batch.

        With ``m`` of ``n`` hashes equal and no other knowledge, the similarity
        is at least t with the probability that at most ``m`` of ``n + 1``
        trials of chance t succeed.
        """
        t, needed, size = self.percent / 100, [], self.bands * BAND_ROWS
        for n in [*range(BATCH, size, BATCH), size]:
            total, m = 0.0, -1
            while total < MISS:
                m += 1
                total += math.comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m)
            needed.append((n, m))
        return needed


def _by_batch(work: Callable[[pa.RecordBatch], pa.RecordBatch]) -> Callable:
    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(work, batches)
    return apply


def shingle_rows(docs: DataFrame, rule: Similarity) -> DataFrame:
    """Saved ``(doc_id, n_shingles, set_key, signature)``; the key is null for an empty set."""
    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = [shingles(t.as_py() or b"", rule.width)
                for t in batch.column("text").cast(pa.binary())]
        return pa.record_batch({
            "doc_id": batch.column("doc_id").cast(pa.int64()),
            "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
            "set_key": pa.array([blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None
                                 for s in sets], pa.binary()),
            "signature": pa.array([rule.signature(s).view(np.int32) if len(s) else None
                                   for s in sets], pa.list_(pa.int32()))})

    return saved(docs.select("doc_id", "text").mapInArrow(
        _by_batch(work), "doc_id bigint, n_shingles bigint, set_key binary, signature array<int>"),
        "shingle_rows")


def likely_pairs(pairs: DataFrame, classes: DataFrame, rule: Similarity) -> DataFrame:
    """The pairs ``(a, b)`` whose signatures leave the needed similarity possible."""
    needed = rule.fewest_matches()

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        one, two = (batch.column(c).flatten().to_numpy().reshape(batch.num_rows, -1)
                    for c in ("one", "two"))
        left, matches, done = np.arange(batch.num_rows), np.zeros(batch.num_rows, np.int64), 0
        for n, least in needed:
            matches[left] += (one[left, done:n] == two[left, done:n]).sum(axis=1)
            left, done = left[matches[left] >= least], n
        return batch.select(["a", "b"]).take(pa.array(left))

    signatures = classes.select("node", "signature")
    for side, name in (("a", "one"), ("b", "two")):
        pairs = pairs.join(signatures.withColumnsRenamed({"node": "of", "signature": name}),
                           F.col(side) == F.col("of")).drop("of")
    return saved(pairs.mapInArrow(_by_batch(work), "a bigint, b bigint"), "likely_pairs")


def with_sets(pairs: DataFrame, classes: DataFrame, docs: DataFrame, rule: Similarity) -> DataFrame:
    """``pairs`` with the sorted shingle sets ``one`` and ``two`` of their sides ``a`` and ``b``."""
    wanted = (pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
              .join(classes.select("node", "first_id", "set_key"), "node"))

    def gather(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = [shingles(t.as_py() or b"", rule.width).tobytes()
                for t in batch.column("text").cast(pa.binary())]
        # Rows with another text may share the id.
        same = [i for i, s in enumerate(sets)
                if blake2b(s, digest_size=16).digest() == batch.column("set_key")[i].as_py()]
        return pa.record_batch({"of": batch.column("node").take(pa.array(same, pa.int64())),
                                "shingles": pa.array([sets[i] for i in same], pa.binary())})

    sets = saved(docs.select("doc_id", "text").join(wanted, F.col("doc_id") == F.col("first_id"))
                 .select("node", "set_key", "text")
                 .mapInArrow(_by_batch(gather), "of bigint, shingles binary")
                 .dropDuplicates(["of"]), "shingle_sets")
    for side, name in (("a", "one"), ("b", "two")):
        pairs = pairs.join(sets.withColumnRenamed("shingles", name),
                           F.col(side) == F.col("of")).drop("of")
    return pairs


def _sets_of(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for pair in zip(batch.column("one"), batch.column("two"), strict=True):
        yield tuple(np.frombuffer(x.as_buffer(), np.uint64) for x in pair)


def similar_pairs(pairs: DataFrame, classes: DataFrame, docs: DataFrame,
                  rule: Similarity) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    def compare(batch: pa.RecordBatch) -> pa.RecordBatch:
        good = []
        for i, (one, two) in enumerate(_sets_of(batch)):
            both = np.sort(np.concatenate([one, two]), kind="stable")
            common = int((both[1:] == both[:-1]).sum())
            if 100 * common >= rule.percent * (len(both) - common):
                good.append(i)
        return batch.select(["a", "b"]).take(pa.array(good, pa.int64()))

    return saved(with_sets(pairs, classes, docs, rule)
                 .mapInArrow(_by_batch(compare), "a bigint, b bigint"), "similar_pairs")


def differences(leader: np.ndarray, other: np.ndarray, percent: int) -> dict:
    """How a set differs from a leader, and what that asks of sets similar to it.

    Let ``h = 100 * missing + percent * added`` for a set that lacks and adds so
    many of the leader's shingles, and ``s = (100 - percent) * size`` for the
    leader's size. Two sets are similar exactly if ``100 + percent`` times the
    number of these differences that they share is ``h1 + h2 - s`` or more; a
    set is similar to the leader if ``h <= s``.

    ``sketch`` has a bit for each difference, by its last eight bits.
    """
    differ = np.setxor1d(leader, other, assume_unique=True)
    lacks = np.isin(differ, leader, assume_unique=True)
    bits = np.zeros(256, bool)
    bits[(differ & np.uint64(255)).astype(np.int64)] = True
    return {"added": differ[~lacks].view(np.int64), "missing": differ[lacks].view(np.int64),
            "h": 100 * int(lacks.sum()) + percent * int((~lacks).sum()),
            "s": (100 - percent) * len(leader), "sketch": np.packbits(bits).view(np.int64)}


def crowded_differences(crowded: DataFrame, classes: DataFrame, docs: DataFrame,
                        rule: Similarity) -> DataFrame:
    """``crowded (a, b, apart)``, leaders with the nodes around them, and how the sets differ."""
    fields = "added array<bigint>, missing array<bigint>, h bigint, s bigint, sketch array<bigint>"

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [differences(one, two, rule.percent) for one, two in _sets_of(batch)]
        columns = {c: batch.column(c) for c in ("a", "b", "apart")}
        for name, kind in (f.split(" ") for f in fields.split(", ")):
            columns[name] = pa.array([f[name] for f in found],
                                     pa.int64() if kind == "bigint" else pa.list_(pa.int64()))
        return pa.record_batch(columns)

    return saved(with_sets(crowded, classes, docs, rule).mapInArrow(
        _by_batch(work), f"a bigint, b bigint, apart boolean, {fields}"), "differences")


def dealt_by_differences(found: DataFrame, rule: Similarity) -> DataFrame:
    """The nodes of ``crowded_differences`` in new and smaller buckets.

    Each bucket is a difference from a leader. All nodes follow one order, with
    common shingles last. The first difference that two similar sets share is
    in neither's rest, if each rest is too small to hold all that they must
    share; so a node needs no buckets for its rest. One of the two is apart
    from the leader and not similar to it, so the other shares differences
    worth more than its ``h``, at ``100 + percent`` each. Those that the former
    shares count in the other's ``h`` too, so they are worth ``h - s`` or more
    at ``percent`` for a missing shingle and 100 for an added one.

    Returns ``node, bucket, n_differ, need, sketch``, without the buckets in
    which no node is apart from the leader; ``need`` is ``2 * h - s``.
    """
    mates = found.groupBy("a").agg(F.count("*").alias("mates")).withColumnRenamed("a", "of")
    common = (found.select("a", F.explode("added").alias("shingle")).groupBy("a", "shingle")
              .agg(F.count("*").alias("n")).join(mates, F.col("a") == F.col("of"))
              .where(F.col("n") > COMMON * F.col("mates"))
              # No more than the mean number of differences over COMMON.
              .groupBy("of").agg(F.collect_list("shingle").alias("common")))
    apart, both = F.col("apart") & (F.col("h") > F.col("s")), 100 + rule.percent
    ordered = found.join(common, F.col("a") == F.col("of"), "left").withColumn(
        "common", F.coalesce("common", F.array().cast("array<bigint>"))).select(
        "a", "b", "sketch", apart.alias("apart"), (2 * F.col("h") - F.col("s")).alias("need"),
        (F.size("added") + F.size("missing")).alias("n_differ"),
        F.array_except("added", "common").alias("rare"), "missing",
        F.array_intersect("added", "common").alias("usual"),
        F.when(apart, F.col("h") - F.col("s") - 1).otherwise(F.col("h")).alias("spare"),
        F.when(apart, 100).otherwise(both).alias("added_worth"),
        F.when(apart, rule.percent).otherwise(both).alias("missing_worth"))
    # The rest is taken from the end, as long as it is worth no more than ``spare``.
    ordered = ordered.withColumn("rest", F.lit(0))
    for part, worth in (("usual", "added_worth"), ("missing", "missing_worth"), ("rare", "added_worth")):
        ordered = ordered.withColumn("left_out", F.least(F.size(part), F.expr(f"spare div {worth}"))).withColumns({
            "rest": F.col("rest") + F.col("left_out"),
            "spare": F.when(F.col("left_out") == F.size(part), F.col("spare") - F.col("left_out") * F.col(worth))
            .otherwise(0)})
    first = F.slice(F.concat("rare", "missing", "usual"), F.lit(1),
                    (F.size("rare") + F.size("missing") + F.size("usual") - F.col("rest")).cast("int"))
    dealt = saved(ordered.select("a", "b", "apart", "n_differ", "need", "sketch",
                                 F.explode(first).alias("shingle"))
                  .select(F.col("b").alias("node"), F.xxhash64("a", "shingle").alias("bucket"),
                          "apart", "n_differ", "need", "sketch"), "dealt_anew")
    still_open = dealt.where("apart").select(F.col("bucket").alias("at")).distinct()
    return saved(dealt.drop("apart").join(still_open, F.col("bucket") == F.col("at"), "left_semi"),
                 "dealt_open")


def near_duplicates(docs: DataFrame, rule: Similarity | None = None) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``docs``.

    Documents are linked when their shingle sets are similar by ``rule``; the
    component is the smallest ``doc_id`` reachable through links. Documents
    without words are linked with nothing. Repeated rows share a component.
    Other columns are ignored.
    """
    rule = rule or Similarity()
    rows = shingle_rows(docs, rule)
    classes = saved(rows.where("set_key IS NOT NULL").groupBy("set_key").agg(
        F.min("doc_id").alias("first_id"), F.first("signature").alias("signature"))
        .withColumn("node", F.monotonically_increasing_id()), "shingle_classes")
    joined = connected_classes(classes, docs, rule)
    firsts = classes.join(joined, "node", "left").select(
        "set_key", "first_id", F.coalesce("component", "node").alias("component"))
    firsts = saved(firsts, "components")
    lowest = firsts.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = saved(firsts.join(lowest, "component")
                  .select(F.col("set_key").alias("of"), "component_id"), "named_components")
    return rows.join(named, F.col("set_key") == F.col("of"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def connected_classes(classes: DataFrame, docs: DataFrame, rule: Similarity) -> DataFrame:
    """``(node, component)`` of the classes that links connect."""
    def links(pairs: DataFrame) -> DataFrame:
        return similar_pairs(likely_pairs(pairs.distinct(), classes, rule), classes, docs, rule)

    bands = F.transform(F.sequence(F.lit(0), F.lit(rule.bands - 1)), lambda i: F.xxhash64(
        i, F.slice("signature", i * BAND_ROWS + 1, BAND_ROWS)))
    shared = _with_leaders(classes.select("node", F.explode(bands).alias("bucket")))
    found = links(shared.where("node <> leader")
                  .select(F.col("leader").alias("a"), F.col("node").alias("b")))
    joined = connected(found)
    known = _with_components(shared, joined)
    pairs = _unconnected_pairs(known.where(F.col("n_apart") <= APART))
    crowded = saved(_around_chiefs(known.where((F.col("n_apart") > APART) & (F.col("node") != F.col("leader"))),
                                   shared, joined), "crowded")
    if crowded.isEmpty():
        return connected(_as_links(joined).unionByName(links(pairs)))
    found = crowded_differences(crowded, classes, docs, rule)
    # The new buckets get leaders too, for near copies of a text that is apart from the old one.
    shared = _with_leaders(dealt_by_differences(found, rule))
    joined = connected(_as_links(joined).unionByName(found.where("apart AND h <= s").select("a", "b")).unionByName(
        links(_with_components(shared, joined).where("own <> main")
              .select(F.col("leader").alias("a"), F.col("node").alias("b")))))
    # Differences that only one of two sketches has are not shared.
    only = [sum((F.bit_count(F.col(one)[i].bitwiseAND(F.bitwise_not(F.col(two)[i])))
                 for i in range(4)), F.lit(0)) for one, two in (("sketch", "sketch_a"),
                                                                ("sketch_a", "sketch"))]
    possible = 2 * (100 + rule.percent) * F.least(
        F.col("n_differ") - only[0], F.col("n_differ_a") - only[1]) >= F.col("need") + F.col("need_a")
    pairs = pairs.unionByName(_unconnected_pairs(_with_components(shared, joined), possible))
    return connected(_as_links(joined).unionByName(links(pairs)))


def _as_links(joined: DataFrame) -> DataFrame:
    return joined.select(F.col("node").alias("a"), F.col("component").alias("b"))


def _with_leaders(banded: DataFrame) -> DataFrame:
    """Saved ``banded (bucket, node, ...)`` with a ``leader`` and its ``company``, where buckets hold several nodes.

    The leader shares most buckets with most nodes. Of a text and its edited
    copies this is the text itself, which is more like each copy than the
    copies are like each other.
    """
    sizes = saved(banded.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
                  .select(F.col("bucket").alias("at"), "n"), "bucket_sizes")
    shared = saved(banded.join(sizes, F.col("bucket") == F.col("at")).drop("at"), "bucket_nodes")
    company = saved(shared.groupBy("node").agg(F.sum("n").alias("company"))
                    .withColumnRenamed("node", "of"), "company")
    leaders = saved(shared.join(company, F.col("node") == F.col("of")).groupBy("bucket").agg(
        F.max(F.struct("company", (-F.col("node")).alias("first"))).alias("top"))
        .select(F.col("bucket").alias("at"), (-F.col("top.first")).alias("leader"), "top.company"), "leaders")
    return saved(shared.join(leaders, F.col("bucket") == F.col("at"))
                 .drop("at", "n"), "shared_buckets")


def _around_chiefs(crowded: DataFrame, shared: DataFrame, joined: DataFrame) -> DataFrame:
    """``(a, b, apart)``: the nodes ``b`` of crowded buckets around the chief ``a`` of their leader.

    A group of near copies has many buckets and leaders. The chief of a leader
    is the first among the leaders of all its buckets, mostly the text that the
    group was copied from; so a node is compared with one text and not with
    every leader. ``apart`` tells that no link connects the two yet.
    """
    leaders = crowded.select(F.col("leader").alias("of")).distinct()
    chiefs = (shared.join(leaders, F.col("node") == F.col("of")).groupBy("of")
              .agg(F.max(F.struct("company", (-F.col("leader")).alias("first"))).alias("top"))
              .select("of", (-F.col("top.first")).alias("a")))
    components = joined.select(F.col("node").alias("chief"), F.col("component").alias("around"))
    return (crowded.join(chiefs, F.col("leader") == F.col("of")).select("a", F.col("node").alias("b"), "own").distinct()
            .join(components, F.col("a") == F.col("chief"), "left")
            .select("a", "b", (F.col("own") != F.coalesce("around", "a")).alias("apart")))


def _with_components(shared: DataFrame, joined: DataFrame) -> DataFrame:
    """The buckets in which some nodes are apart from the leader, and how many: ``n_apart``.

    ``own`` and ``main`` are the components of the node and of its leader.
    """
    def component(column: str, name: str) -> DataFrame:
        return joined.select(F.col("node").alias(column), F.col("component").alias(name))

    known = saved(shared.join(component("node", "own"), "node", "left")
                  .join(component("leader", "main"), "leader", "left")
                  .withColumns({"own": F.coalesce("own", "node"),
                                "main": F.coalesce("main", "leader")}), "bucket_components")
    apart = saved(known.where("own <> main").groupBy("bucket").agg(F.count("*").alias("n_apart"))
                  .withColumnRenamed("bucket", "at"), "apart_counts")
    return saved(known.join(apart, F.col("bucket") == F.col("at")).drop("at"), "open_buckets")


def _unconnected_pairs(known: DataFrame, possible: Column | None = None) -> DataFrame:
    """Pairs in a bucket that no link connects yet, but for those with the leader.

    ``possible`` may rule out pairs by other columns of ``known``; those of the
    second node have the ending ``_a``.
    """
    more = [c for c in known.columns if c in ("n_differ", "need", "sketch")]
    apart = saved(known.where("own <> main").select(
        F.col("bucket").alias("at"), F.col("node").alias("a"), F.col("own").alias("other"),
        *[F.col(c).alias(f"{c}_a") for c in more]), "apart")
    wanted = F.expr("own <> other AND (own = main OR node < a)")
    return (known.where("node <> leader").join(apart, F.col("bucket") == F.col("at"))
            .where(wanted if possible is None else wanted & possible)
            .select("a", F.col("node").alias("b")))


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    found = near_duplicates(read_documents(spark, data_dir), Similarity(width=3, percent=85))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def without_near_copies(docs: DataFrame, rule: Similarity | None = None) -> DataFrame:
    """``docs`` with the smallest ``doc_id`` of each group of near duplicates, all columns kept."""
    gone = saved(near_duplicates(docs, rule).where("doc_id <> component_id").select("doc_id")
                 .distinct(), "near_copies")
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)
