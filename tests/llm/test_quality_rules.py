"""Quality rules against a plain count of each text."""

from __future__ import annotations

import random
import re
from collections import Counter

from tests.llm.corpora import TEXTS, odd_documents
from tripmart.llm import quality_rules as rules

WORD = re.compile("[^\x20\x09-\x0D]+")


def plain_counts(text: str | None) -> tuple:
    text = text or ""
    words, covered, seen, repeated = WORD.findall(text), set(), set(), 0
    windows = [tuple(words[at:at + 3]) for at in range(len(words) - 2)]
    counts = Counter(windows)
    for at, window in enumerate(windows):
        if counts[window] > 1:
            covered |= {at, at + 1, at + 2}
    for line in filter(WORD.search, text.split("\n")):
        repeated += line in seen
        seen.add(line)
    return (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), repeated, len(covered),
            len(words) < 50 or 100 * len(covered) > 50 * len(words))


def test_measurements_equal_plain_counts(spark):
    draw = random.Random(1)
    parts = ["a", "b", "é", "日", " ", "\n", "\n\n", "\x1c", " ", "\x0b", "#", "a b\n"]
    texts = [*TEXTS, *["".join(draw.choices(parts, k=draw.randint(0, 300))) for _ in range(300)]]
    found = rules.rule_verdicts(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"))
    assert {r["doc_id"]: tuple(r)[1:7] for r in found.collect()} == dict(enumerate(map(plain_counts, texts)))


def test_verdicts_keep_prose_only(spark):
    # Made-up texts: prose, the same shouted, the same with marks, and one line many times.
    draw = random.Random(2)
    prose = " ".join("".join(draw.choices("abcdefghij", k=draw.randint(2, 9))) for _ in range(200)) + "."
    texts = [prose, prose.upper(), prose.replace(" ", "%%% "), "\n".join([prose[:80]] * 20)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    assert [r["kept"] for r in rules.rule_verdicts(frame).orderBy("doc_id").collect()] == [
        True, False, False, False]


def test_ablation_counts_what_each_rule_alone_drops(spark):
    ledger = rules.rule_ledger(odd_documents(spark))
    broken = [r["broken"] for r in ledger.collect()]
    found = {r["rule"]: (r["n_broken"], r["n_alone"]) for r in rules.ablation(ledger).collect()}
    assert found == {rule: (sum(bool(b & rules.bits([rule])) for b in broken),
                            broken.count(rules.bits([rule]))) for rule in rules.RULES}
    assert any(alone for _, alone in found.values())
