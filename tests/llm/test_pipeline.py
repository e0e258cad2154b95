"""Stages of the corpus pipeline on rows that the tests build."""

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.rows import documents, odd_documents

PROSE = " ".join(f"word{i} stands here" for i in range(60))


def test_stages_leave_columns_and_values_as_they_were(spark, sf_small):
    docs = odd_documents(spark).unionByName(documents(spark, [PROSE], 50), allowMissingColumns=True)
    known = {tuple(r) for r in docs.collect()}
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, sf_small)
        assert left.columns == docs.columns
        assert {tuple(r) for r in left.collect()} <= known
        assert stage(spark, docs.limit(0), sf_small).collect() == []


def test_one_row_of_each_group_stays(spark, sf_small):
    docs = documents(spark, [PROSE, "another text of its own kind", PROSE, PROSE + " more"])
    left = corpus_pipeline.keep_one_of_each_group(spark, docs.union(docs), sf_small)
    assert sorted(r["doc_id"] for r in left.collect()) == [0, 1]


def test_texts_that_share_an_id_are_judged_apart(spark, sf_small):
    unique = " ".join(f"alone{i} in its kind" for i in range(40))
    docs = documents(spark, [PROSE]).union(documents(spark, [PROSE, unique]).selectExpr("7L AS doc_id", "text", "lang", "source", "extra"))
    left = corpus_pipeline.keep_one_of_each_group(spark, docs, sf_small)
    assert sorted((r["doc_id"], r["text"]) for r in left.collect()) == [(0, PROSE), (7, unique)]


def test_the_same_repeated_row_stays_in_any_order(spark, sf_small):
    docs = documents(spark, [PROSE]).withColumn("lang", F.lit("en")).drop("extra").crossJoin(
        spark.range(9).selectExpr("cast(id AS string) AS extra"))
    left = [corpus_pipeline.keep_one_of_each_group(spark, docs.repartition(n), sf_small).collect() for n in (1, 3)]
    assert left[0] == left[1] and len(left[0]) == 1
