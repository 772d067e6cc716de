"""Small document tables built by the tests, with the awkward rows the operators must handle."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = ("doc_id bigint, text string, lang string, source string, n_chars bigint, "
          "size bigint, mark bigint, row bigint, of string, n_taken int, label string")

# Made-up sentences and personal data.
BASE = " ".join(f"w{i} and" for i in range(60))
TEXTS = [None, "", " ", "a", "One two", "one  two", BASE, BASE, BASE + " end", "x" * 300,
         "Write to jo.e@mail.example.com or +1 (555) 555-0100, from 10.0.0.1; 4111 1111 1111 1111.",
         "Released under the MIT License.\nSPDX-License-Identifier: GPL-2.0 OR (MIT AND ISC)",
         "é日本 <|endoftext|>  \n\tx's", "the " * 200, BASE.replace("w5 ", "v5 ")]


def odd_documents(spark: SparkSession) -> DataFrame:
    """Nulls, empty and long texts, repeated rows, and columns named like internal ones."""
    rows = [(i, text, "en", None if i % 5 == 0 else f"s{i % 3}", 7, 1, 2, 3, "x", 4, "y")
            for i, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[6], rows[6]], SCHEMA)


def random_documents(seed: int, count: int = 60) -> list[tuple[int, str]]:
    """Texts that share passages, so that many pairs are alike to some degree."""
    draw = random.Random(seed)
    pool = [" ".join(draw.choices("abcdefgh", k=draw.randint(5, 60))) for _ in range(8)]
    return [(i, " ".join(draw.choices(pool, k=draw.randint(0, 4)))) for i in range(count)]


def edited_copies(seed: int, count: int = 250) -> list[tuple[int, str]]:
    """Copies of one text with up to nine edits, many of them just too far from it to be similar."""
    draw, found = random.Random(seed), []
    for i in range(count):
        words = [f"w{k}" for k in range(80)]
        for _ in range(draw.randint(0, 9)):
            at = draw.randrange(len(words))
            words[at:at + draw.randint(0, 1)] = draw.choice([[], [f"x{draw.randrange(40)}"]])
        found.append((i, " ".join(words)))
    return found
