"""Every operator takes nulls, odd texts, repeated rows, clashing columns and empty tables."""

import pytest

from brokerlens.llm import (decontamination, licenses, line_dedup, mixing, private_data, quality_rules, secret_scan,
                            sharding, similarity_join, token_counts)
from tests.llm.rows import ODD_TEXTS, odd_documents

ITEMS = [(1, "one two three four five six seven eight nine ten"), (None, None), (2, "")]
PIECES = (("▁", -1.0), ("a", -2.0), ("▁word", -1.5), ("b", -2.5))


def _benchmark(docs):
    return docs.sparkSession.createDataFrame(ITEMS, "item_id bigint, text string")


OPERATORS = {
    "decontamination": lambda d: decontamination.mark_leaks(d, _benchmark(d)),
    "licenses": licenses.find_licenses,
    "line_dedup": line_dedup.drop_repeated_lines,
    "private_data": private_data.find_private_data,
    "quality_rules": lambda d: quality_rules.judge(quality_rules.measure(d)),
    "secret_scan": secret_scan.find_secrets,
    "sharding": lambda d: sharding.place(d, ["a", "b", "c"], slots=101),
    "token_counts": lambda d: token_counts.with_token_counts(d, PIECES),
}


@pytest.mark.parametrize("name", sorted(OPERATORS))
def test_one_result_for_each_row(spark, name):
    docs = odd_documents(spark)
    assert len(OPERATORS[name](docs).collect()) == len(ODD_TEXTS) + 2
    assert OPERATORS[name](docs.limit(0)).collect() == []


def test_similarity_join_leaves_out_rows_without_id(spark):
    docs = odd_documents(spark)
    rows = similarity_join.near_duplicates(docs).collect()
    assert len(rows) == len(ODD_TEXTS) + 1
    assert all(r["n_links"] == 0 for r in rows if r["doc_id"] in (0, 1, 2))
    assert similarity_join.near_duplicates(docs.limit(0)).collect() == []


def test_mixing_draws_from_odd_rows(spark):
    docs = odd_documents(spark)
    assert mixing.mix_documents(docs, topics=2).count() <= len(ODD_TEXTS) + 2
    assert mixing.mix_documents(docs.limit(0)).collect() == []
