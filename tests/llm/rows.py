"""Small document tables that the tests build."""

DOCS = "doc_id bigint, text string, lang string, source string, extra string"

#: Texts made up for the tests: null, empty, white space only, one word, very long, repeated, not ASCII.
ODD_TEXTS = [None, "", " \n\t ", "word", "a b c d", "long text " * 20_000, "same line here for all of them\n" * 3,
             "Größe über alles, naïve café 日本語 \U0001F600 fin", "\x01 marks \x02 inside", "%%% \\u12 == =="]


def documents(spark, texts, start=0):
    """A row for each text, with ids from ``start``."""
    return spark.createDataFrame([(start + i, t, "en", f"s{i % 3}", "x") for i, t in enumerate(texts)], DOCS)


def odd_documents(spark):
    """Odd texts, a repeated row, nulls in every column, and columns that clash with those the operators add."""
    odd = documents(spark, ODD_TEXTS)
    return (odd.union(odd.limit(1)).union(spark.createDataFrame([(None, None, None, None, None)], DOCS))
            .selectExpr("*", "'x' AS shard", "1 AS n_words", "'x' AS leaks", "0 AS n_tokens", "'x' AS topic",
                        "'x' AS secrets", "'x' AS license", "'x' AS kept_text", "'x' AS probability", "1 AS kept"))
