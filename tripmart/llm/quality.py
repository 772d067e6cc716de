"""Quality scores by the votes of similar labelled documents.

A document is a vector of terms: its words, pairs of neighbouring words and
character triples, hashed and weighted by how few documents have them, and how
often one kind of character follows another. A latent-semantic projection,
fitted on labelled documents, keeps the directions in which they differ most.
Every document is compared with all labelled vectors, and the nearest ones vote
with their similarity.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DoubleType

from tripmart.llm.common import read_documents
from tripmart.sources.files import read_dataset

# Labelled documents that vote, at most; a random choice where there are more.
LABELLED = 4000
DIMENSIONS = 32
NEIGHBOURS = 15
# How fast a vote loses weight with the neighbour's distance (1 - cosine).
SHARPNESS = 50.0
THRESHOLD = 0.3
FOLDS = 5

# Chinese and Japanese stand without spaces, so each of their characters counts as a word.
WORD = re.compile(r"[\u3040-\u30ff\u3400-\u9fff]|[^\W\u3040-\u30ff\u3400-\u9fff]+")
UNSPACED = re.compile(r"[\u3040-\u30ff\u3400-\u9fff]")
# What ends a word: marks beyond ASCII, and all of ASCII but letters, digits and "_".
WIDE_MARK = re.compile(r"[^\x00-\x7f\w]")
BLANK_MARKS = bytes(c if c > 127 or chr(c).isalnum() or chr(c) == "_" else 32 for c in range(256))
# Words, pairs of words and character triples have this many slots each.
HASH_BITS = 14
HASHED = 3 << HASH_BITS
KINDS = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t",
         b"\n\r", b".", b",", b"!", b"?", b"|", b"#", b"$", b"%", b"&", b"*", b"@", b"\"'",
         b"-_=+", b"()[]{}<>", b":;", b"/\\"]
KIND_OF = np.zeros(256, np.int64)
for _kind, _members in enumerate(KINDS, start=1):
    KIND_OF[list(_members)] = _kind
KIND_OF[128:] = len(KINDS) + 1
N_KINDS = len(KINDS) + 2
SLOTS = HASHED + N_KINDS**2 + 2


def kind_terms(text: bytes) -> np.ndarray:
    """Shares of neighbouring character kinds and of repeated words, as a unit vector."""
    kinds = KIND_OF[np.frombuffer(text, np.uint8)]
    pairs = np.bincount(kinds[:-1] * N_KINDS + kinds[1:], minlength=N_KINDS**2)
    words = text.split()
    repeats = sum(map(operator.eq, words, words[1:])) / max(len(words) - 1, 1)
    shares = np.append(pairs / (len(kinds) - 1), [repeats, 1 - repeats])
    return np.sqrt(shares / 2)


def split_words(text: str) -> list[bytes]:
    """The matches of ``WORD`` in a text, as UTF-8."""
    if not text.isascii():
        if UNSPACED.search(text):
            return [*map(str.encode, WORD.findall(text))]
        text = WIDE_MARK.sub(" ", text)
    # Where spaces part all words, blanking the marks is several times faster than the pattern.
    return text.encode().translate(BLANK_MARKS).split()


def hashed_terms(text: bytes) -> np.ndarray:
    """The slot of each word, word pair and character triple of a text, repeats included."""
    plain = text.decode("utf-8", "replace").lower()
    found = split_words(plain)
    words = np.fromiter(map(crc32, found), np.uint32, len(found))
    chars = np.frombuffer(plain.encode("utf-32-le"), np.uint32)
    pairs = words[:-1] * np.uint32(0x85EBCA6B) + words[1:]
    triples = ((chars[:-2] * np.uint32(0xC2B2AE35) + chars[1:-1]) * np.uint32(0x27D4EB2F)
               + chars[2:])
    return np.concatenate([
        (part * np.uint32(0x9E3779B1) >> np.uint32(32 - HASH_BITS)) + np.uint32(k << HASH_BITS)
        for k, part in enumerate((words, pairs, triples))])


def terms(text: bytes, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slots and weights of a UTF-8 text's terms; none for fewer than two bytes.

    Words, pairs, triples and character kinds have the same total weight.
    """
    if len(text) < 2:
        return np.zeros(0, np.int32), np.zeros(0, np.float32)
    slots, counts = np.unique(hashed_terms(text), return_counts=True)
    weights, part = (1 + np.log(counts)) * rarity[slots], slots >> HASH_BITS
    weights /= np.sqrt(np.bincount(part, weights**2))[part]
    kinds = kind_terms(text)
    used = np.flatnonzero(kinds)
    return (np.append(slots, used + HASHED).astype(np.int32),
            np.append(weights, kinds[used]).astype(np.float32))


def term_rarity(docs: DataFrame) -> np.ndarray:
    """The weight of each hashed term: higher, the fewer of all documents have it."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last count is that of the documents.
        having = np.zeros(HASHED + 1, np.int64)
        for batch in batches:
            for text in batch.column("text").cast(pa.binary()):
                # Adds one to each slot, however often the text has it.
                having[hashed_terms(text.as_py())] += 1
                having[-1] += 1
        slots = np.flatnonzero(having)
        yield pa.record_batch({"slot": pa.array(slots, pa.int32()), "n": pa.array(having[slots])})

    found = (docs.where("text IS NOT NULL").select("text").mapInArrow(count, "slot int, n bigint")
             .groupBy("slot").agg(F.sum("n").alias("n")).toArrow())
    having = np.zeros(HASHED + 1)
    having[found["slot"].to_numpy()] = found["n"].to_numpy()
    return (1 + np.log((1 + having[-1]) / (1 + having[:-1]))).astype(np.float32)


def main_directions(rows: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The first right singular vectors of sparse rows, by repeated multiplication."""
    start = np.random.default_rng(0).normal(size=(SLOTS, DIMENSIONS + 8)).astype(np.float32)
    for _ in range(6):
        basis, start = np.linalg.qr(start)[0], np.zeros_like(start)
        for slots, weights in rows:
            # take() copies rows faster than indexing does.
            found = np.outer(weights, weights @ basis.take(slots, axis=0))
            start[slots] = start.take(slots, axis=0) + found
    _, turned = np.linalg.eigh(basis.T @ start)
    return basis @ turned[:, -DIMENSIONS:]


@dataclass
class QualityModel:
    """Term weights, their projection, and the projected labelled documents with their labels."""

    rarity: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def project(self, rows: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        found = np.stack([weights @ self.projection.take(slots, axis=0) for slots, weights in rows])
        return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-12)

    def score(self, texts: list[bytes]) -> np.ndarray:
        """The weighted share of votes for label 1: 0 for a text without terms."""
        if not len(self.labels):
            return np.full(len(texts), 0.5)
        rows = [terms(text, self.rarity) for text in texts]
        near = self.project(rows) @ self.vectors.T
        k = min(NEIGHBOURS, len(self.labels))
        chosen = np.argpartition(-near, k - 1, axis=1)[:, :k]
        weights = np.exp(SHARPNESS * (np.take_along_axis(near, chosen, 1).astype(float) - 1))
        share = (weights * self.labels[chosen]).sum(1) / weights.sum(1)
        return np.where([len(slots) > 0 for slots, _ in rows], np.clip(share, 0.0, 1.0), 0.0)


def held_out(doc_id: Column | str) -> Column:
    """Whether a document is kept out of all learning, to measure accuracy on it."""
    text = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    fold = F.crc32(text.cast("string").cast("binary")) % FOLDS
    return F.coalesce(fold == 0, F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame, labelled: int = LABELLED) -> QualityModel:
    """Learn from ``labels.quality`` of the documents that are not held out.

    At most ``labelled`` documents are used, chosen by a hash of their id; only
    their term vectors come to the driver. Terms are weighted by all of ``docs``.
    Rows without a label or text are skipped. Without any labelled document,
    every score is 0.5.
    """
    chosen = (labels.where(F.col("quality").isin(0, 1) & ~held_out("doc_id"))
              .groupBy("doc_id").agg(F.max("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(labelled))
    texts = docs.where("text IS NOT NULL").select(F.col("doc_id").alias("of"), "text")
    rarity = term_rarity(docs)

    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [terms(t.as_py(), rarity) for t in batch.column("text").cast(pa.binary())]
            yield pa.record_batch({
                "quality": batch.column("quality"),
                "slots": pa.array([slots for slots, _ in rows], pa.list_(pa.int32())),
                "weights": pa.array([weights for _, weights in rows], pa.list_(pa.float32()))})

    found = (texts.join(F.broadcast(chosen), F.col("of") == F.col("doc_id"))
             .select(F.col("quality").cast("int").alias("quality"), "text")
             .mapInArrow(weigh, "quality int, slots array<int>, weights array<float>").toArrow())
    if not len(found):
        return QualityModel(rarity, np.zeros((SLOTS, 0)), np.zeros((0, 0)), np.zeros(0))
    rows = [(slots.values.to_numpy(), weights.values.to_numpy())
            for slots, weights in zip(found["slots"], found["weights"], strict=True)]
    model = QualityModel(rarity, main_directions(rows), np.zeros((0, 0)),
                         found["quality"].to_numpy().astype(float))
    model.vectors = model.project(rows)
    return model


def quality_score(text: Column | str, model: QualityModel) -> Column:
    """Scores from 0 to 1 of a text column; a null text scores as an empty one, 0."""
    @arrow_udf(DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        texts, found = texts.cast(pa.binary()), []
        for start in range(0, len(texts), 1000):
            found.append(model.score([t.as_py() or b"" for t in texts[start:start + 1000]]))
        return pa.array(np.concatenate(found) if found else [], pa.float64())

    # Declared so that a filter and an output column share one computation.
    return score.asNondeterministic()(text)


def good_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The rows of ``docs`` whose text scores ``THRESHOLD`` or more, all columns kept."""
    return docs.where(quality_score("text", model) >= THRESHOLD)


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` for every row of ``docs``."""
    scored = docs.select("doc_id", quality_score("text", fit_quality(docs, labels)).alias("score"))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def run_score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_documents(read_documents(spark, data_dir), read_dataset(spark, data_dir, "labels"))
