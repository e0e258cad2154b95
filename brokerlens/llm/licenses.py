"""Licence notices in texts, found through a positional index of rare words.

The index lists the rarest words of every licence template, by the number of
documents that hold them, with their places in the template.  A text's words
are looked up there; where all listed words of a template stand at about their
distances from each other, the whole template is compared.  Its words must
stand near their places, so that a few words more or less do no harm; the
share of them that do, weighted by rarity, is the score.  A notice counts when
the score is high enough and each of the template's key phrases stands there
word for word.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerlens.llm import license_texts
from brokerlens.llm.arrow_text import Words, hash_phrase, words
from brokerlens.llm.native_text import read


@dataclass(frozen=True)
class Phrase:
    """Each of ``keys`` must be part of ``text`` and match whole; by default all of it must."""

    label: str
    text: str
    keys: tuple[str, ...] = ()


#: Phrases that must stand word for word.
EXACT = (
    Phrase("mit", "under the mit license"),
    Phrase("apache-2", "apache license version 2"),
    Phrase("cc-by-nc", "cc by nc"),
)
#: Wording of common public licences, which may differ in a few words.
WORDING = (
    Phrase("gpl-3", "licensed under the gnu general public license version 3",
           ("gnu general public license", "version 3")),
    Phrase("gpl-3", "gnu general public license as published by the free software foundation either version 3",
           ("gnu general public license", "version 3")),
    Phrase("gpl-2", "licensed under the gnu general public license version 2",
           ("gnu general public license", "version 2")),
    Phrase("gpl-2", "gnu general public license as published by the free software foundation either version 2",
           ("gnu general public license", "version 2")),
    Phrase("gpl-2", "gnu general public license version 2 as published by the free software foundation",
           ("gnu general public license", "version 2")),
    Phrase("lgpl", "under the terms of the gnu lesser general public license", ("gnu lesser general public license",)),
    Phrase("mpl-2", "subject to the terms of the mozilla public license v 2 0", ("mozilla public license",)),
    Phrase("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
           ("permission is hereby granted",)),
    Phrase("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
           ("source and binary forms",)),
    Phrase("cc-by", "creative commons attribution 4 0 international license", ("creative commons attribution 4 0",)),
    Phrase("cc-by-sa", "creative commons attribution share alike 4 0 international license",
           ("creative commons attribution share alike",)),
    Phrase("cc-by-sa", "creative commons attribution sharealike 4 0 international license",
           ("creative commons attribution sharealike",)),
    Phrase("mit", license_texts.MIT, ("this permission notice shall be included", "the software is provided as is")),
    Phrase("isc", license_texts.ISC, ("with or without fee is hereby granted", "the author disclaims all warranties")),
    Phrase("bsd-2", license_texts.BSD_2, ("source and binary forms", "redistributions of source code must retain")),
    Phrase("bsd-3", license_texts.BSD_3, ("source and binary forms", "to endorse or promote products derived from")),
    Phrase("zlib", license_texts.ZLIB, ("must not be misrepresented", "altered source versions")),
    Phrase("unlicense", license_texts.UNLICENSE, ("free and unencumbered software",)),
    Phrase("apache-2", license_texts.APACHE_2_HEADER, ("apache license", "in compliance with the license")),
)
#: Places by which a word of the wording may stand off: this many, or one for so many words of a long text.
SLACK = 3
WORDS_PER_PLACE = 20
#: Words of each template that the index lists.
LISTED = 4
_RESULT = ("struct<n_words:bigint,n_base:bigint,first_word:bigint,last_word:bigint,base_labels:array<string>,"
           "labels:array<string>,score:double>")


@dataclass
class Template:
    """A phrase as word hashes with weights, and its keys as ranges of places; ``listed`` are its places in the index."""

    label: str
    exact: bool
    hashes: np.ndarray
    weight: np.ndarray
    keys: list[range]
    listed: list[int]
    slack: int

    @classmethod
    def build(cls, phrase: Phrase, exact: bool, rarity: Callable[[int], float]) -> Template:
        hashes, keys = hash_phrase(phrase.text), []
        weight = np.array([rarity(int(h)) for h in hashes])
        for key in map(hash_phrase, phrase.keys or (phrase.text,)):
            at = next(k for k in range(len(hashes)) if np.array_equal(hashes[k:k + len(key)], key))
            keys.append(range(at, at + len(key)))
        # Key words stand in every notice that can count, so looking up the rarest of them misses none.
        listed = sorted({k for key in keys for k in key}, key=lambda k: -weight[k])[:LISTED]
        slack = 0 if exact else max(SLACK, len(hashes) // WORDS_PER_PLACE)
        return cls(phrase.label, exact, hashes, weight / weight.sum(), keys, listed, slack)


class TemplateIndex:
    """Postings (template, rank of the word in it, place) of the listed words."""

    def __init__(self, templates: list[Template]):
        self.templates = templates
        rows = sorted((int(t.hashes[k]), i, rank, k) for i, t in enumerate(templates) for rank, k in enumerate(t.listed))
        hashes = np.array([h for h, *_ in rows], np.uint64)
        self.template, self.rank, self.place = np.array([r[1:] for r in rows]).T
        self.words, self.first, self.count = np.unique(hashes, return_index=True, return_counts=True)

    def candidates(self, hashes: np.ndarray) -> Iterator[tuple[Template, np.ndarray, np.ndarray]]:
        """Templates whose listed words all stand about right, where they would start, and where their rarest word is."""
        word = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        at = np.flatnonzero(self.words[word] == hashes)
        count = self.count[word[at]]
        skip = np.cumsum(count) - count
        posting = np.repeat(self.first[word[at]] - skip, count) + np.arange(count.sum())
        template, rank = self.template[posting], self.rank[posting]
        start = np.repeat(at, count) - self.place[posting]
        for i in np.unique(template):
            t, mine = self.templates[i], template == i
            found = start[mine & (rank == 0)]
            for other in range(1, len(t.listed)):
                near = np.append(np.sort(start[mine & (rank == other)]), len(hashes) + t.slack + 1)
                found = found[near[np.searchsorted(near, found - t.slack)] <= found + t.slack]
            if len(found):
                yield t, found, found + t.listed[0]

    def notices(self, block: Words, min_score: float) -> Iterator[tuple[Template, np.ndarray, np.ndarray, np.ndarray]]:
        """Template, first words, rows and scores of the notices in a block of texts."""
        for t, start, anchor in self.candidates(block.hashes):
            row = np.searchsorted(block.bounds, anchor, side="right") - 1
            # same[d, k]: word k of the template stands d - slack places after its own.
            same = np.zeros((2 * t.slack + 1, len(t.hashes), len(start)), dtype=bool)
            for d, k in np.ndindex(same.shape[:2]):
                place = start + k + d - t.slack
                inside = (place >= block.bounds[row]) & (place < block.bounds[row + 1])
                same[d, k, inside] = block.hashes[place[inside]] == t.hashes[k]
            score = t.weight @ same.any(axis=0)
            right = np.all([same[:, list(k)].all(axis=1).any(axis=0) for k in t.keys], axis=0) & (score >= min_score)
            yield t, start[right], row[right], score[right]


def document_frequencies(docs: DataFrame, phrases: tuple[Phrase, ...]) -> tuple[int, dict[int, int]]:
    """Number of documents, and for each phrase word (by hash) the number of documents that hold it."""
    vocabulary = np.unique(np.concatenate([hash_phrase(p.text) for p in phrases]))

    @F.arrow_udf("array<bigint>")
    def present(texts: pa.Array) -> pa.Array:
        out: list[np.ndarray] = []
        for block in words(texts):
            place = np.minimum(np.searchsorted(vocabulary, block.hashes), len(vocabulary) - 1)
            hit = np.flatnonzero(vocabulary[place] == block.hashes)
            pairs = np.unique(block.rows()[hit] * len(vocabulary) + place[hit])
            ends = np.searchsorted(pairs, np.arange(1, len(block.bounds)) * len(vocabulary))
            out += np.split(pairs % len(vocabulary), ends[:-1])
        return pa.array(out, pa.list_(pa.int64()))

    counts = docs.select(F.explode(present("text")).alias("w")).groupBy("w").agg(F.count("*").alias("n")).collect()
    return docs.count(), {int(vocabulary[r["w"]]): r["n"] for r in counts}


def find_licenses(docs: DataFrame, exact: tuple[Phrase, ...] = EXACT, wording: tuple[Phrase, ...] = WORDING,
                  min_score: float = 0.8) -> DataFrame:
    """``docs`` with the struct column ``license``; a column of that name is replaced.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` tell of the
    exact phrases, ``labels`` of all; ``score`` is the best share of a phrase
    that matched, 0 without a notice.  Null and empty texts have no words.
    Repeated rows get equal results; an empty table stays empty.  Very long
    texts are read whole.
    """
    n_docs, df = document_frequencies(docs, exact + wording)

    def rarity(word: int) -> float:
        return math.log((n_docs + 1) / (df.get(word, 0) + 0.5)) + 0.01

    index = TemplateIndex([Template.build(p, i < len(exact), rarity) for i, p in enumerate(exact + wording)])

    @F.arrow_udf(_RESULT)
    def scan(texts: pa.Array) -> pa.Array:
        out: list[dict] = []
        for block in words(texts):
            n = np.diff(block.bounds)
            rows = [{"n_words": int(x), "n_base": 0, "first_word": None, "last_word": None, "base_labels": set(),
                     "labels": set(), "score": 0.0} for x in n]
            for template, starts, at_rows, scores in index.notices(block, min_score):
                for s, r, x in zip(starts, at_rows, scores, strict=True):
                    found = rows[r]
                    found["labels"].add(template.label)
                    found["score"] = max(found["score"], min(1.0, float(x)))
                    if template.exact:
                        word = int(s - block.bounds[r])
                        found["n_base"] += 1
                        found["base_labels"].add(template.label)
                        found["first_word"] = word if found["first_word"] is None else min(word, found["first_word"])
                        found["last_word"] = max(word, found["last_word"] or 0)
            out += [r | {"base_labels": sorted(r["base_labels"]), "labels": sorted(r["labels"])} for r in rows]
        return pa.array(out, pa.struct([
            ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()),
            ("base_labels", pa.list_(pa.string())), ("labels", pa.list_(pa.string())), ("score", pa.float64())]))

    return docs.withColumn("license", scan("text"))


def license_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence notices of every document."""
    found = find_licenses(read(spark, base_dir, "documents").select("doc_id", "text"))
    r = F.col("license")
    return found.select("doc_id", r.n_words.alias("n_words"), r.n_base.alias("n_base"), r.first_word.alias("first_word"),
                        r.last_word.alias("last_word"), F.array_join(r.base_labels, ",").alias("base_labels"),
                        F.array_join(r.labels, ",").alias("labels"), r.score.alias("score"))
