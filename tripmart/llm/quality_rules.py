"""Quality rules over a ledger of measurements.

Every text is measured once, and every rule is checked once. The ledger keeps
the measurements and one bit for each rule that a text breaks. A policy is a
set of rules, so another policy, or a policy without one of its rules, needs
only the bits.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from string import ascii_letters, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tripmart.llm.common import read_documents

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words",
            "n_letters", "n_capitals")
SYMBOLS = b"#*$%&|<>"
# A rule's bit is its place, so new rules go to the end. A text breaks a rule where this holds.
RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "capitals": "2 * n_capitals > n_letters",
    "short_words": "word_chars < 2 * n_words",
}
# Each version's rules. Versions stay as they are, so that old verdicts can be repeated.
POLICIES = {
    1: ("few_words", "repeated_words"),
    2: ("few_words", "repeated_words", "symbols", "repeated_lines", "capitals", "short_words"),
}
NEWEST = max(POLICIES)


def bits(rules: Iterable[str]) -> int:
    """The bits of some rules."""
    places = list(RULES)
    return sum(1 << places.index(rule) for rule in set(rules))


def words_in_repeats(words: list[bytes], width: int = 3) -> int:
    """How many words stand in runs of ``width`` words that occur more than once."""
    if len(words) <= width:
        return 0
    index: dict[bytes, int] = {}
    ids = np.fromiter((index.setdefault(word, len(index)) for word in words), np.int64, len(words))
    runs = ids
    for at in range(1, width):
        _, runs, counts = np.unique(runs[:-1] * len(index) + ids[at:], return_inverse=True,
                                    return_counts=True)
    repeated, covered = counts[runs] > 1, np.zeros(len(words), bool)
    for at in range(width):
        covered[at:at + len(repeated)] |= repeated
    return int(covered.sum())


def measure(text: str) -> tuple[int, ...]:
    """The ``MEASURES`` of a text; words end at spaces and the ASCII controls 9 to 13."""
    data = text.encode()

    def count(characters: bytes) -> int:
        return len(data) - len(data.translate(None, characters))

    words, seen, n_lines, repeated = data.split(), set(), 0, 0
    for line in data.split(b"\n"):
        if line and not line.isspace():
            n_lines += 1
            repeated += line in seen
            seen.add(line)
    return (len(words), len(text) - count(b" \t\n\x0b\x0c\r"), count(SYMBOLS), n_lines, repeated,
            words_in_repeats(words), count(ascii_letters.encode()), count(ascii_uppercase.encode()))


def rule_ledger(docs: DataFrame) -> DataFrame:
    """``(doc_id, *MEASURES, broken)`` for every row of ``docs``; ``broken`` has the rules' bits.

    A null text counts as empty. Other columns are ignored.
    """
    rows = docs.select("doc_id", "text")

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([measure(text.as_py() or "") for text in batch.column("text")],
                             np.int64).reshape(-1, len(MEASURES))
            yield pa.record_batch([batch.column("doc_id"), *map(pa.array, found.T)],
                                  ["doc_id", *MEASURES])

    kind = rows.schema["doc_id"].dataType.simpleString()
    measured = rows.mapInArrow(apply, f"doc_id {kind}, " + ", ".join(f"{m} bigint" for m in MEASURES))
    broken = " + ".join(f"IF({rule}, {1 << place}L, 0L)" for place, rule in enumerate(RULES.values()))
    return measured.withColumn("broken", F.expr(broken))


def passes(policy: int = NEWEST) -> Column:
    """Whether a ledger's row breaks none of a policy's rules."""
    return F.col("broken").bitwiseAND(F.lit(bits(POLICIES[policy]))) == 0


def ablation(ledger: DataFrame, policy: int = NEWEST) -> DataFrame:
    """``(rule, n_broken, n_alone)``: texts that break each rule of a policy, and no other of its rules.

    Without the rule, the policy would keep ``n_alone`` more texts. Texts are
    first counted by their bits.
    """
    places = list(RULES)
    rules = F.explode(F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(1 << places.index(rule))
                                         .cast("bigint").alias("bit")) for rule in POLICIES[policy]]))
    counts = ledger.groupBy(F.col("broken").bitwiseAND(F.lit(bits(POLICIES[policy]))).alias("broken")
                            ).agg(F.count("*").alias("n"))
    hit = F.col("broken").bitwiseAND(F.col("of.bit")) != 0
    return (counts.select("broken", "n", rules.alias("of")).groupBy("of.rule")
            .agg(F.sum(F.when(hit, F.col("n")).otherwise(0)).alias("n_broken"),
                 F.sum(F.when(F.col("broken") == F.col("of.bit"), F.col("n")).otherwise(0))
                 .alias("n_alone")))


def rule_verdicts(docs: DataFrame, policy: int = NEWEST) -> DataFrame:
    """Measurements and the verdicts of the first and of the given policy, one row per document."""
    return rule_ledger(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes(1)).alias("base_failed"), (passes(1) & passes(policy)).alias("kept"), "broken")


def run_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return rule_verdicts(read_documents(spark, data_dir))
