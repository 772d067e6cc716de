"""Every corpus operator takes odd rows, clashing column names and an empty table."""

from __future__ import annotations

import pytest

from tests.llm.corpora import odd_documents
from tripmart.llm import (
    bpe, exact_dedup, licences, mixing, near_dedup, personal_data, quality, quality_rules, repeats, sharding,
)


def labels(spark):
    return spark.createDataFrame([(6, 1), (13, 0), (3, None), (None, 1)], "doc_id bigint, quality int")


PER_ROW = {
    "encode": lambda spark, docs: bpe.token_digests(docs, bpe.read_vocabulary()),
    "exact": lambda spark, docs: exact_dedup.exact_duplicates(docs),
    "licences": lambda spark, docs: licences.licence_summary(docs),
    "mixing": lambda spark, docs: mixing.mix_copies(docs),
    "near": lambda spark, docs: near_dedup.near_duplicates(docs),
    "personal": lambda spark, docs: personal_data.personal_data_summary(docs),
    "quality": lambda spark, docs: quality.score_documents(docs, labels(spark)),
    "rules": lambda spark, docs: quality_rules.rule_verdicts(docs),
    "repeats": lambda spark, docs: repeats.without_repeats(docs),
    "sharding": lambda spark, docs: sharding.shard_documents(docs),
}
FILTERS = {
    "exact": exact_dedup.without_copies,
    "near": near_dedup.without_near_copies,
    "mixed": mixing.mixed_documents,
}


@pytest.mark.parametrize("name", PER_ROW)
def test_one_row_per_document(spark, name):
    docs = odd_documents(spark)
    ids = sorted(r["doc_id"] for r in docs.collect())
    assert sorted(r["doc_id"] for r in PER_ROW[name](spark, docs).collect()) == ids
    assert PER_ROW[name](spark, docs.limit(0)).count() == 0


@pytest.mark.parametrize("name", FILTERS)
def test_filters_keep_all_columns(spark, name):
    docs = odd_documents(spark)
    found = FILTERS[name](docs)
    assert found.columns == docs.columns
    ids = [r["doc_id"] for r in found.collect()]
    if name == "exact":
        assert sorted(ids) == [2, 3, 4, 5, 6, 8, 9, 10, 11, 12, 13, 14]
    if name == "near":
        assert 7 not in ids and 8 not in ids and 9 in ids
    assert FILTERS[name](docs.limit(0)).count() == 0
