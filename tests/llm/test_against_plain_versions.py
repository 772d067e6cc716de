"""Corpus operators against brute-force versions on small tables."""

from __future__ import annotations

import hashlib
import json
import os
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpora import TEXTS, edited_copies, odd_documents, random_documents
from tripmart.llm import bpe, embedding_dedup, exact_dedup, mixing, near_dedup, quality, sharding
from tripmart.llm.licences import evaluate, licence_summary, scan
from tripmart.llm.near_dedup import Similarity, near_duplicates
from tripmart.llm.personal_data import find_spans
from tripmart.llm.repeats import LENGTH, without_repeats
from tripmart.llm.suffix_array import suffix_array


def smallest_reachable(nodes, links):
    found = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            found[a] = found[b] = min(found[a], found[b])
    return found


def test_ids_match_the_tokenizers_library():
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    spec, draw = json.loads(bpe.read_vocabulary()), random.Random(1)
    encoder, decoder = bpe.BytePairEncoder(spec), bpe.ByteDecoder(spec)
    parts = ["a", "the", "ing", " ", "  ", "\n", "'s", "é", "日", "12", "<|endoftext|>", "aaaa", "!"]
    for text in [t or "" for t in TEXTS] + ["".join(draw.choices(parts, k=20)) for _ in range(500)]:
        ids = plain.encode(text, add_special_tokens=False).ids
        packed = encoder.encode(text)
        assert np.frombuffer(packed, "<u4").tolist() == ids
        assert decoder.decode(packed) == text


def test_stored_ids_decode_to_their_texts(spark):
    vocabulary, docs = bpe.read_vocabulary(), odd_documents(spark)
    found = bpe.encode_documents(docs, vocabulary).select(
        "decoded", bpe.decode_ids("ids", vocabulary).alias("again")).collect()
    assert sorted(r["again"] for r in found) == sorted(r["text"] or "" for r in docs.collect())
    assert all(r["again"] == r["decoded"] for r in found)


def test_cuckoo_index_follows_inserts_and_deletes():
    index, plain, draw = exact_dedup.CuckooIndex(2), {}, random.Random(2)
    for i in range(5000):
        key = draw.randrange(800).to_bytes(2, "big") * 16
        if key in plain and draw.random() < 0.5:
            assert index.delete(key) == plain.pop(key)
        else:
            plain[key] = (i,)
            index.put(key, (i,))
        other = draw.randrange(800).to_bytes(2, "big") * 16
        assert index.get(other) == plain.get(other)
    assert index.count == len(plain)


@pytest.mark.parametrize(("docs", "percent"), [(random_documents(3), 70), (edited_copies(3), 80)])
def test_near_duplicates_are_those_of_all_pairs(spark, docs, percent):
    rule = Similarity(width=2, percent=percent)
    sets = {i: {tuple(t.split()[k:k + 2]) for k in range(max(len(t.split()) - 1, 1))} if t else set()
            for i, t in docs}
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    found = near_duplicates(spark.createDataFrame(docs, "doc_id bigint, text string"), rule).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == smallest_reachable(sets, links)
    assert {r["doc_id"]: r["n_shingles"] for r in found} == {i: len(s) for i, s in sets.items()}


def test_near_copies_are_compared_with_one_text_of_their_group(spark):
    # Made up: node 1 leads one bucket, and nodes 2 to 5, which all meet it there, lead one each.
    buckets = [(0, n, 1, 90) for n in range(1, 6)] + [
        (lead, n, lead, 50) for lead in range(2, 6) for n in (lead, *range(10, 30))]
    shared = spark.createDataFrame(buckets, "bucket bigint, node bigint, leader bigint, company bigint")
    joined = spark.createDataFrame([(n, 1) for n in (2, 3, 10, 11)], "node bigint, component bigint")
    known = near_dedup._with_components(shared, joined).where("node <> leader")
    found = near_dedup._around_chiefs(known, shared, joined).where("b >= 10").collect()
    assert sorted(tuple(r) for r in found) == [(1, n, n > 11) for n in range(10, 30)]


def test_repeated_strings_go_but_for_the_first(spark):
    docs, seen, expected = random_documents(4), set(), {}
    for i, text in docs:
        gone = set()
        for at in range(len(text) - LENGTH + 1):
            part = text[at:at + LENGTH]
            if part in seen:
                gone.update(range(at, at + LENGTH))
            seen.add(part)
        expected[i] = "".join(c for at, c in enumerate(text) if at not in gone)
    found = without_repeats(spark.createDataFrame(docs, "doc_id bigint, text string")).collect()
    assert {r["doc_id"]: bytes(r["kept"]).decode() for r in found} == expected
    assert any(r["n_removed"] for r in found)


def test_suffix_arrays_are_sorted():
    draw = random.Random(5)
    for _ in range(300):
        text = bytes(draw.choices(b"ab\0", k=draw.randint(1, 60)))
        order = suffix_array(np.frombuffer(text, np.uint8), 100).tolist()
        assert order == sorted(range(len(text)), key=lambda i, t=text: t[i:])


def test_embedding_links_are_those_of_all_pairs(spark):
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(20, 8))
    vectors = [(i, [float(x) for x in centres[i % 20] + rng.normal(size=8) * 0.05], i % 2)
               for i in range(300)]
    # Invented bad vectors: null, zero, not finite, without a label.
    bad = [(300, None, 0), (301, [0.0] * 8, 0), (302, [float("nan")] * 8, 0), (303, vectors[0][1], None)]
    links = []
    for (a, x, p), (b, y, q) in combinations(vectors, 2):
        if p == q and np.dot(x, y) / np.linalg.norm(x) / np.linalg.norm(y) >= 0.98:
            links.append((a, b))
    found = embedding_dedup.similar_embeddings(
        spark.createDataFrame(vectors + bad, "vec_id bigint, embedding array<double>, label int")).collect()
    counts = Counter(v for link in links for v in link)
    assert {r["vec_id"]: r["n_links"] for r in found} == {i: counts[i] for i in range(304)}
    assert {r["vec_id"]: r["component_id"] for r in found} == smallest_reachable(range(304), links)


def test_copies_are_the_texts_without_white_space(spark):
    docs = [*enumerate(["a b", "ab", " ab", "A b", None, "", "\n", "\u00a0", "a\x1cb", "b a", "a  b"])]
    groups = {}
    for i, text in docs:
        groups.setdefault(re.sub("[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), i))
    want = {i: (min(group)[1], len(group), min(group)[1] == i, hashlib.sha256(text.encode()).hexdigest())
            for text, group in groups.items() for _, i in group}
    found = exact_dedup.exact_duplicates(spark.createDataFrame(docs, "doc_id bigint, text string"))
    assert {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"], r["digest"].hex())
            for r in found.collect()} == want


def test_mix_meets_its_targets(spark):
    draw = random.Random(7)
    docs = [(i, "w " * draw.randint(0, 50), f"s{i % 4}" if i % 9 else None) for i in range(3000)]
    frame = spark.createDataFrame(docs, "doc_id bigint, text string, source string")
    found = mixing.mix_copies(frame).toPandas()
    by = found.assign(taken=found["size"] * found["copies"]).groupby("source", dropna=False).agg(
        {"size": "sum", "taken": "sum", "target": "first"})
    assert (abs(by["taken"] - by["target"]) <= 50).all() and found["copies"].max() <= 2
    assert by["target"].sum() == pytest.approx(1.5 * by["size"].sum())
    again = mixing.mix_copies(frame.repartition(5)).toPandas()
    assert found.set_index("doc_id")["copies"].sort_index().equals(
        again.set_index("doc_id")["copies"].sort_index())


def test_mixed_documents_need_no_ids(spark):
    # One source comes without ids, another with one id for all its rows.
    docs = [((i, None, 7)[i % 3], f"t{i} " * (i % 20 + 1), f"s{i % 3}") for i in range(600)]
    frame = spark.createDataFrame(docs, "doc_id bigint, text string, source string")
    expected = Counter()
    for row in mixing.mix_copies(frame).collect():
        expected[row["doc_id"], row["source"], row["size"]] += row["copies"]
    found = Counter((r["doc_id"], r["source"], len(r["text"].split()))
                    for r in mixing.mixed_documents(frame).collect())
    assert found == +expected and {source for _, source, _ in found} == {"s0", "s1", "s2"}


def test_shards_are_even_and_keep_groups(spark):
    draw = random.Random(8)
    docs = [(i, "x" * draw.randint(0, 400)) for i in range(3000)]
    found = sharding.shard_documents(spark.createDataFrame(docs, "doc_id bigint, text string")).toPandas()
    sizes = found.groupby("shard")["size"].sum()
    assert len(sizes) == 8 and sizes.max() - sizes.min() <= 0.01 * sizes.mean()
    assert (found.groupby("size")["shard"].nunique() == 1).all()
    for _, slots in found.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))


def test_quality_of_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("quality IS NOT NULL")
    scored = quality.run_score_quality(spark, folder).where("held_out").join(labels, "doc_id").toPandas()
    assert (scored["predicted"] == scored["quality"]).mean() > 0.95


@pytest.mark.parametrize(("prose", "spam"), [
    ("river stone window garden letter summer walked under quiet morning".split(),
     "cheap casino bonus viagra credit offer winner online prices luxury".split()),
    ("река камень окно сад письмо лето дорога утро".split(),
     "казино бонус кредит скидка выигрыш деньги акция купить".split()),
    ("河流石头窗户花园书信夏天早晨", "赌场奖金贷款折扣优惠购买中奖")])
def test_quality_tells_words_apart(spark, prose, spam):
    # Made-up texts: both classes have the same word lengths, letters' kinds and punctuation.
    draw, gap = random.Random(9), "" if isinstance(prose, str) else " "
    docs = [(i, gap.join(draw.choices((spam, prose)[i % 2], k=40)) + ".") for i in range(200)]
    frame = spark.createDataFrame(docs, "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, i % 2) for i, _ in docs], "doc_id bigint, quality int")
    scored = quality.score_documents(frame, labels).where("held_out").toPandas()
    assert len(scored) > 20 and (scored["predicted"] == scored["doc_id"] % 2).all()


def test_words_of_any_script():
    # Made-up texts: each mixes characters of some scripts with marks and spaces of all kinds.
    draw = random.Random(10)
    scripts = ["az09_", "éßñо́й", "河流ひカ・", "😀—’«\u00a0\u2003\x85", " .,-\n\t\x00\x1c'"]
    for text in [t or "" for t in TEXTS] + [
            "".join(draw.choices("".join(draw.sample(scripts, draw.randint(1, 5))), k=30)) for _ in range(2000)]:
        assert quality.split_words(text) == [w.encode() for w in quality.WORD.findall(text)]


def test_rarity_counts_a_term_once_for_each_text(spark):
    texts = ["River river RIVER", "river stone", "river stone", "stone", "", None]
    frame = spark.createDataFrame([(t,) for t in texts], "text string")
    rarity = quality.term_rarity(frame)
    for word, having in (("river", 3), ("stone", 3), ("garden", 0)):
        slot = quality.hashed_terms(word.encode())[0]
        assert rarity[slot] == pytest.approx(1 + np.log(6 / (1 + having)))


def test_projection_keeps_the_main_directions():
    draw = np.random.default_rng(11)
    dense = np.zeros((80, quality.SLOTS), np.float32)
    dense[:, 7::500] = draw.normal(size=(80, 5)) @ draw.normal(size=(5, 100))
    dense[3] = 0
    rows = [(np.flatnonzero(row).astype(np.int32), row[row != 0]) for row in dense]
    found = quality.main_directions(rows)
    assert found.shape == (quality.SLOTS, quality.DIMENSIONS)
    # Five directions make up these rows, so projecting loses nothing.
    assert np.allclose(dense @ found @ found.T, dense, atol=1e-3)


def test_licence_expressions():
    assert evaluate("GPL-2.0 OR (MIT AND ISC)") == (frozenset({"gpl", "mit", "isc"}), True)
    assert evaluate("GPL-2.0 WITH Classpath-exception-2.0 AND MIT") == (frozenset({"gpl", "mit"}), False)
    assert evaluate("MIT OR") is None and evaluate("(MIT") is None and evaluate("") is None


@pytest.mark.parametrize("text", [
    "<!-- SPDX-License-Identifier: MIT -->", "<!--SPDX-License-Identifier: MIT-->",
    "SPDX-License-Identifier: MIT Copyright 2020 by its authors", "(SPDX-License-Identifier: MIT)",
    "SPDX-License-Identifier: (MIT) (see below)"])
def test_text_after_a_licence_expression(text):
    assert scan(text)[2:] == ({"mit"}, True)


@pytest.mark.parametrize(("expression", "families"), [
    ("MIT and this file is free", {"mit"}), ("see LICENSE", None), ("MIT OR -- end", {"mit"}),
    ("MITRE-x", None), ("GPL-2.0-only with the rest", {"gpl"}), ("(MIT OR Apache-2.0) and more", {"mit", "apache"}),
    ("GPL-2.0+ WITH GCC-exception-3.1 OR BSD-3-Clause.", {"gpl", "bsd"}), ("MIT) text", {"mit"}),
    ("(MIT OR this", None), ("cc-by-sa-4.0", {"cc-by-sa"})])
def test_only_known_identifiers_count(expression, families):
    found = evaluate(expression)
    assert (None if found is None else set(found[0])) == families


def test_notices_are_found_at_every_place(spark):
    phrases = {("mit", "license"): "mit", ("cc", "by"): "cc-by", ("apache", "license"): "apache",
               ("gnu", "general", "public", "license"): "gpl"}
    draw = random.Random(11)
    parts = ["MIT", "License", "cc", "BY", "apache", "GNU general", "public", "é", ".", "-", "\n", "x1"]
    texts = [" ".join(draw.choices(parts, k=draw.randint(0, 60))) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    for row in licence_summary(docs).collect():
        text = re.sub("[A-Z]", lambda letter: letter[0].lower(), texts[row["doc_id"]])
        words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        places = [(at, label) for at in range(len(words)) for phrase, label in phrases.items()
                  if tuple(words[at:at + len(phrase)]) == phrase]
        assert (row["n_words"], row["n_base"]) == (len(words), len(places))
        assert row["base_labels"] == ",".join(sorted({label for _, label in places}))
        assert (row["first_word"], row["last_word"]) == (
            (places[0][0], places[-1][0]) if places else (None, None))


def test_personal_data_spans():
    found = [(kind, TEXTS[10][start:end]) for kind, start, end in find_spans(TEXTS[10])]
    assert found == [("email", "jo.e@mail.example.com"), ("ip", "10.0.0.1"),
                     ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 555-0100")]
    # An invented token and account number.
    assert [s[0] for s in find_spans("token = 'abcdefghij0123456789' IBAN: GB82 WEST 1234 5698 7654 32")
            ] == ["account", "secret"]


def test_base_spans_equal_those_of_plain_patterns():
    """All base kinds, by their patterns from left to right, on made-up texts."""
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
                "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([ -]?[0-9])+",
                "phone": r"\+[0-9][ ().0-9-]+[0-9]"}

    def digits(text):
        return [int(c) for c in text if c in "0123456789"]

    def valid(kind, text):
        if kind == "ip":
            return all(int(part) <= 255 for part in text.split("."))
        if kind == "phone":
            return 9 <= len(digits(text)) <= 15
        turned = digits(text)[::-1]
        return kind == "email" or 13 <= len(turned) <= 19 and sum(
            turned[::2] + [sum(divmod(2 * d, 10)) for d in turned[1::2]]) % 10 == 0

    draw, seen = random.Random(12), Counter()
    parts = ["a", "b.c", "@", "@x.de", ".", "-", " ", "+", "1", "25", "255", "4111 1111 1111 1111", "10.0.0.1",
             "(0)", "é", "0", "+49 30 1234567"]
    for _ in range(3000):
        text = "".join(draw.choices(parts, k=draw.randint(1, 14)))
        want = [(kind, *m.span()) for kind, pattern in patterns.items() for m in re.finditer(pattern, text)
                if valid(kind, m[0])]
        assert [span for span in find_spans(text) if span[0] in patterns] == want, text
        seen.update(kind for kind, *_ in want)
    assert min(seen[kind] for kind in patterns) > 50


@pytest.mark.parametrize(("before", "number", "after"), [
    ("Account number: ", "ES91 2100 0418 4502 0005 1332", "."),
    ("IBAN No. ", "GB82 WEST 1234 5698 7654 32", ""),
    ("Kontonummer: ", "DE89370400440532013000", ", BIC"),
    ("IBAN: ", "ES91 2100 0418 4502 0005 1332", " BIC CAIXESBB"),
    ("IBAN: ", "BE68 5390 0754 7034", " EUR 20"),
    ("IBAN: ", "AT61 1904 3002 3457 3201", " A B")])
def test_account_numbers_end_with_their_country(before, number, after):
    # Published sample numbers in made-up sentences.
    found = [s for s in find_spans(before + number + after) if s[0] == "account"]
    assert found == [("account", len(before), len(before + number))]
