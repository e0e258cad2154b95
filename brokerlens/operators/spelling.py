"""Likely corrections of misspelt texts, found by edit distance."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _accented_letters() -> list[str]:
    """Each letter that Unicode composes from another and a mark, followed by these two.

    Letters with two marks come after those with one, so composing in this
    order reaches them too.
    """
    out = []
    for code in range(0xC0, 0x2000):
        letter, parts = chr(code), unicodedata.decomposition(chr(code)).split()
        if len(parts) == 2 and not parts[0].startswith("<"):
            pair = "".join(chr(int(p, 16)) for p in parts)
            if unicodedata.normalize("NFC", pair) == letter:
                out.append((len(unicodedata.normalize("NFD", letter)), letter + pair))
    return [text for _, text in sorted(out)]


def compose_accents(text: Column) -> Column:
    """Letters followed by a combining accent as one character each."""
    letters = F.split(F.lit(" ".join(_accented_letters())), " ")
    composed = F.aggregate(letters, text, lambda t, x: F.replace(t, F.substring(x, 2, 2), F.substring(x, 1, 1)))
    return F.when(F.length(text) == F.octet_length(text), text).otherwise(composed)


def _pairs(text: Column, max_distance: int) -> Column:
    """The text's letter pairs, ends included; short texts share one more entry.

    One edit changes two pairs at most, so of two texts within the distance,
    the longer of at least twice that length, one pair is left in common.
    """
    marked = F.concat(F.lit("\x02"), text, F.lit("\x03"))
    pairs = F.transform(F.sequence(F.lit(1), F.length(marked) - 1), lambda i: F.substr(marked, i, F.lit(2)))
    short = F.when(F.length(text) < 2 * max_distance, F.array(F.lit(""))).otherwise(F.array().cast("array<string>"))
    return F.array_distinct(F.concat(pairs, short))


def near_texts(texts: DataFrame, known: DataFrame, max_distance: int) -> DataFrame:
    """(kind, text, suggestion, distance): known texts of the same kind within so many edits.

    Both inputs have the columns ``kind`` and ``text``.  Texts are compared only
    where they share a letter pair, which leaves out none within the distance.
    An accented letter counts as one character, however it is written.
    """
    def prepared(df: DataFrame, name: str) -> DataFrame:
        composed = df.select("kind", F.col("text").alias(name), compose_accents(F.col("text")).alias(f"{name}_composed"))
        return composed.distinct().withColumn("pair", F.explode(_pairs(F.col(f"{name}_composed"), max_distance)))

    met = prepared(texts, "text").join(prepared(known, "suggestion"), ["kind", "pair"]).drop("pair").distinct()
    return (met.withColumn("distance", F.levenshtein("text_composed", "suggestion_composed"))
            .where(F.col("distance") <= max_distance).select("kind", "text", "suggestion", "distance"))
