"""Licence notices and SPDX expressions in texts.

An Aho-Corasick automaton finds identifier tags and the words of notices in one
pass. What follows a tag is a licence expression; a shunting-yard parser
evaluates its ``and``, ``or`` and ``with``.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tripmart.llm.common import read_documents

# The notices that every scan reports, and their labels.
NOTICES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by",
           "mit license": "mit"}
# Further notices and their labels.
MORE_NOTICES = {"gnu lesser general public license": "lgpl",
                "gnu affero general public license": "agpl", "mozilla public license": "mpl",
                "bsd license": "bsd", "isc license": "isc", "creative commons zero": "cc0",
                "creative commons attribution": "cc-by"}
TAG = "spdx license identifier"
TAGGED = re.compile(r"(?i)spdx-license-identifier:[ \t]*([A-Za-z0-9.+ ()-]+)")
# Families of SPDX identifiers, and whether they allow closed reuse. An identifier is a family's
# name, or that name with parts after hyphens.
FAMILIES = {"agpl": False, "lgpl": False, "gpl": False, "mpl": False, "epl": False, "eupl": False,
            "cc-by-nc": False, "cc-by-sa": False, "cc-by": True, "cc0": True, "apache": True, "mit": True,
            "bsd": True, "0bsd": True, "isc": True, "unlicense": True, "zlib": True, "bsl": True,
            "licenseref": False}
IDENTIFIER = re.compile("(" + "|".join(map(re.escape, FAMILIES)) + r")(?:-[a-z0-9.]+)*\+?")
BINDS = {"or": 1, "and": 2, "with": 3}
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if chr(b).isdigit() and b < 128
                   or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
PLACES = "array<struct<word: bigint, label: string, base: boolean>>"


def evaluate(expression: str) -> tuple[frozenset[str], bool] | None:
    """The licence families an expression names, and whether it allows closed reuse.

    ``or`` leaves the choice to the user, ``and`` demands both, an exception
    after ``with`` changes neither. Only identifiers of known families count.
    The expression ends before the first token that cannot continue it, such as
    further text, and before an operator that leads to one. None where no valid
    expression begins, or where it breaks off within itself.
    """
    values: list[tuple[frozenset[str], bool]] = []
    waiting: list[str] = []

    def apply() -> None:
        operator = waiting.pop()
        if operator != "with":
            right, left = values.pop(), values.pop()
            allows = any if operator == "or" else all
            values.append((left[0] | right[0], allows((left[1], right[1]))))

    want_value = True
    for token in re.findall(r"[()]|[^\s()]+", expression.lower()):
        after = waiting[-1] if waiting else None
        if want_value:
            known = IDENTIFIER.fullmatch(token.rstrip(".-"))
            if after == "with" and "exception" in token:
                want_value = False
            elif after != "with" and known:
                values.append((frozenset([known[1]]), FAMILIES[known[1]]))
                want_value = False
            elif after != "with" and token == "(":
                waiting.append(token)
            else:
                if after in BINDS:
                    waiting.pop()
                    want_value = False
                break
        elif token in BINDS:
            while waiting and waiting[-1] != "(" and BINDS[waiting[-1]] >= BINDS[token]:
                apply()
            waiting.append(token)
            want_value = True
        elif token == ")" and "(" in waiting:
            while waiting[-1] != "(":
                apply()
            waiting.pop()
        else:
            break
    if want_value or "(" in waiting:
        return None
    while waiting:
        apply()
    return values[0]


@lru_cache(maxsize=1)
def _automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for phrases, base in ((MORE_NOTICES, False), (NOTICES, True)):
        for phrase, label in phrases.items():
            automaton.add_word(f" {phrase} ", (len(phrase) + 2, label, base))
    automaton.add_word(f" {TAG} ", (len(TAG) + 2, None, False))
    return automaton.make_automaton() or automaton


def scan(text: str) -> tuple[int, list[tuple[int, str, bool]], set[str], bool | None]:
    """Word count, notices by place, families in tagged expressions, and their reuse."""
    words = text.encode().translate(WORD_BYTES).split()
    joined = f" {b' '.join(words).decode('latin-1')} "
    places, families, reuse, tagged = [], set(), None, False
    word = at = 0
    for end, (length, label, base) in _automaton().iter(joined):
        start = end + 1 - length
        # Notices may begin before the last one found, so the count can go back.
        word += joined.count(" ", at, start) if start >= at else -joined.count(" ", start, at)
        at = start
        if label:
            places.append((word, label, base))
        else:
            tagged = True
    for found in TAGGED.findall(text) if tagged else ():
        value = evaluate(found)
        if value:
            families |= value[0]
            reuse = value[1] if reuse is None else reuse and value[1]
    return len(words), sorted(places), families, reuse


def find_licences(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_words, places, families, reuse)`` for every row of ``docs``.

    ``places`` holds each notice's first word (from 0), its label and whether
    it is one of ``NOTICES``; ``families`` what tagged expressions name;
    ``reuse`` whether all of them allow closed reuse, null without any. A null
    text counts as empty. Other columns are ignored.
    """
    rows = docs.select("doc_id", "text")
    schema = (f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_words bigint, "
              f"places {PLACES}, families array<string>, reuse boolean")
    place = pa.struct([("word", pa.int64()), ("label", pa.string()), ("base", pa.bool_())])

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [scan(t.as_py() or "") for t in batch.column("text")]
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"),
                "n_words": pa.array([f[0] for f in found], pa.int64()),
                "places": pa.array([[dict(zip(("word", "label", "base"), p, strict=True))
                                     for p in f[1]] for f in found], pa.list_(place)),
                "families": pa.array([sorted(f[2]) for f in found], pa.list_(pa.string())),
                "reuse": pa.array([f[3] for f in found], pa.bool_())})

    return rows.mapInArrow(apply, schema)


def licence_summary(docs: DataFrame) -> DataFrame:
    """Counts, places and labels of licence notices, one row per document.

    ``score`` is the confidence that the text states a licence: each notice
    halves the doubt, and a valid tagged expression removes it.
    """
    found = find_licences(docs).withColumn("base", F.expr("filter(places, p -> p.base)"))
    return found.select(
        "doc_id", "n_words", F.size("base").cast("bigint").alias("n_base"),
        F.array_min("base.word").alias("first_word"), F.array_max("base.word").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("base.label")), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("places.label", "families")), ",").alias("labels"),
        F.when(F.size("families") > 0, 1.0).otherwise(
            1 - F.pow(F.lit(0.5), F.size("places"))).alias("score"),
        "reuse")


def run_licence_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return licence_summary(read_documents(spark, data_dir))
