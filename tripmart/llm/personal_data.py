"""Personal data in texts: anchors are found first, then expanded and validated.

An Aho-Corasick automaton finds at-signs, plus signs, digits, schemes and cue
words in one pass. A parser for each kind reads the text around its anchor.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tripmart.llm.common import read_documents

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "account", "login", "secret")
LOCAL_PART = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Up to three words may stand between a cue and its account number.
ACCOUNT = re.compile(r"\w{0,12}\W{1,8}(?:\w{1,12}\W{1,8}){0,3}?"
                     r"\b([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){8,31})(?![A-Za-z0-9])")
# Countries by the length of their account numbers.
ACCOUNT_LENGTHS = {country: length for length, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST", 26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}.items()
    for country in countries.split()}
LOGIN = re.compile(r"[^\s/@:]+:[^\s/@]+@[A-Za-z0-9.-]+")
SECRET = re.compile(r"[\"']?\s{0,3}[:=]\s{0,3}[\"']?([A-Za-z0-9_/+-]{20,})")
CUES = {"account": ("iban", "account", "konto", "compte", "cuenta"),
        "secret": ("token", "secret", "password", "api_key", "apikey")}


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def passes_mod_97(account: str) -> bool:
    account = account.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def account_length(found: str) -> int:
    """How many characters of ``found`` are an account number; 0 without a valid one.

    Words in capitals may follow the number. It ends where its country says, or,
    for other countries, at the last space that leaves valid check digits.
    """
    wanted = ACCOUNT_LENGTHS.get(found[:2])
    ends = [len(found), *(at for at in range(len(found) - 1, 0, -1) if found[at] == " ")]
    return next((end for end in ends if len(number := found[:end].replace(" ", "")) >= 12
                 and wanted in (None, len(number)) and passes_mod_97(number)), 0)


@lru_cache(maxsize=1)
def _automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for digit in "0123456789":
        automaton.add_word(digit, "digit")
    automaton.add_word("@", "email")
    automaton.add_word("+", "phone")
    automaton.add_word("://", "login")
    for kind, words in CUES.items():
        for word in words:
            for form in (word, word.upper(), word.capitalize()):
                automaton.add_word(form, kind)
    return automaton.make_automaton() or automaton


def find_spans(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of all personal data, by kind in the order of ``KINDS``, then start.

    Spans of one kind never overlap. A candidate that fails its check is
    skipped as a whole.
    """
    spans: dict[str, list[tuple[str, int, int]]] = {kind: [] for kind in KINDS}
    passed = dict.fromkeys(KINDS, 0)
    last_digit = -2

    def take(kind: str, start: int, end: int, good: bool) -> None:
        passed[kind] = end
        if good:
            spans[kind].append((kind, start, end))

    for at, anchor in _automaton().iter(text):
        if anchor == "digit":
            starts_run, last_digit = at != last_digit + 1, at
            if starts_run and at >= passed["ip"] and (found := IP.match(text, at)):
                parts = [part.lstrip("0") for part in found.groups()]
                take("ip", at, found.end(), all(len(p) < 4 and int(p or 0) < 256 for p in parts))
            if starts_run and at >= passed["card"] and (found := CARD.match(text, at)):
                digits = _digits(found[0])
                take("card", at, found.end(), 13 <= len(digits) <= 19 and passes_luhn(digits))
        elif anchor == "phone":
            if found := PHONE.match(text, at):
                take("phone", at, found.end(), 9 <= len(_digits(found[0])) <= 15)
        elif anchor == "email":
            start = at
            while start > passed["email"] and text[start - 1] in LOCAL_PART:
                start -= 1
            if start < at and (found := DOMAIN.match(text, at + 1)):
                take("email", start, found.end(), True)
        elif at + 1 >= passed[anchor]:
            if anchor == "login" and (found := LOGIN.match(text, at + 1)):
                take("login", found.start(), found.end(), True)
            elif anchor == "account" and (found := ACCOUNT.match(text, at + 1)):
                length = account_length(found[1])
                take("account", found.start(1), found.start(1) + (length or len(found[1])), length > 0)
            elif anchor == "secret" and (found := SECRET.match(text, at + 1)):
                take("secret", *found.span(1), True)
    return [span for kind in KINDS for span in spans[kind]]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``(doc_id, spans)`` for every row of ``docs``; positions count code points, end exclusive.

    A null text counts as empty. Other columns are ignored.
    """
    rows = docs.select("doc_id", "text")
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[{"kind": k, "start": s, "end": e} for k, s, e in find_spans(t.as_py() or "")]
                     for t in batch.column("text")]
            yield pa.record_batch({"doc_id": batch.column("doc_id"),
                                   "spans": pa.array(found, pa.list_(span))})

    return rows.mapInArrow(apply, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, spans "
                                  "array<struct<kind: string, start: bigint, end: bigint>>")


def personal_data_summary(docs: DataFrame) -> DataFrame:
    """Counts by kind and the spans as text, one row per document."""
    found = find_personal_data(docs)
    base = ", ".join(f"'{kind}'" for kind in BASE_KINDS)

    def joined(spans: str) -> Column:
        return F.expr(f"array_join(transform({spans}, "
                      "s -> concat_ws(':', s.kind, s.start, s.end)), ',')")

    counts = [F.expr(f"size(filter(spans, s -> s.kind = '{kind}'))").cast("bigint")
              .alias(f"n_{kind}") for kind in KINDS]
    return found.select(
        "doc_id", *counts[:len(BASE_KINDS)],
        F.sha2(joined(f"filter(spans, s -> s.kind IN ({base}))"), 256).alias("base_sha256"),
        joined("spans").alias("spans"), *counts[len(BASE_KINDS):])


def run_personal_data_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return personal_data_summary(read_documents(spark, data_dir))
