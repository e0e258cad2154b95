"""Near duplicates, benchmark passages and repeated lines against brute force."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from brokerlens.llm import decontamination, line_dedup, similarity_join
from tests.llm.rows import documents


def _text(rng, n):
    return " ".join(f"w{rng.randrange(5000)}" for _ in range(n))


def _edited(rng, text, edits):
    words = text.split()
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def _shingles(text):
    w = text.split()
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


@pytest.mark.parametrize("bucket_size", [3, 1000])
def test_links_and_classes_match_brute_force(spark, bucket_size):
    rng = random.Random(5)
    texts = [_text(rng, 60) for _ in range(30)]
    common = _text(rng, 40)
    texts += [f"{common} {_text(rng, 50)}" for _ in range(20)]  # share a passage only
    base = _text(rng, 120)
    texts += [_edited(rng, base, rng.randrange(3)) for _ in range(25)] + [base] * 4
    sets = [_shingles(t) for t in texts]
    links, label = [0] * len(texts), list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                links[i] += 1
                links[j] += 1
                label = [min(label[i], label[j]) if x in (label[i], label[j]) else x for x in label]
    # A split bucket may miss a pair in one run, so the small bucket size asks for more runs.
    got = similarity_join.near_duplicates(documents(spark, texts), recall=1 - 1e-9, bucket_size=bucket_size)
    assert {r["doc_id"]: (r["class_id"], r["n_links"]) for r in got.collect()} == {
        i: (label[i], links[i]) for i in range(len(texts))}


def test_large_groups_that_differ_in_one_word_keep_their_links(spark):
    rng = random.Random(8)
    texts = [f"{base} own{i}" for base in [_text(rng, 80) for _ in range(40)] for i in range(30)]
    got = similarity_join.near_duplicates(documents(spark, texts), bucket_size=20).collect()
    assert {r["doc_id"]: (r["class_id"], r["n_links"]) for r in got} == {
        i: (i // 30 * 30, 29) for i in range(len(texts))}


def test_passages_are_found_and_clean_documents_left_alone(spark):
    rng = random.Random(6)
    items = [_text(rng, rng.randrange(15, 60)) for _ in range(40)]
    texts = [_text(rng, 200) for _ in range(40)]
    for i in range(0, 40, 2):  # whole in every fourth document, one word changed in another fourth
        part = items[i] if i % 4 == 0 else _edited(rng, items[i], 0 if len(items[i].split()) < 35 else 1)
        texts[i] = f"{_text(rng, 30)} {part.upper()}. {_text(rng, 10)}"
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    for at_once in (7, 1000):
        got = decontamination.mark_leaks(documents(spark, texts), benchmark, items_at_once=at_once)
        found = [(r["doc_id"], x["item_id"], x["start_word"]) for r in got.collect() for x in r["leaks"]]
        assert sorted((d, i) for d, i, _ in found) == [(i, i) for i in range(0, 40, 2)]
        assert all(abs(start - 30) <= 4 for *_, start in found)


def test_items_cut_short_are_found_as_documents_of_their_own(spark):
    rng = random.Random(9)
    items = [_text(rng, 40) for _ in range(10)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    texts = [t.rsplit(" ", 1)[0] for t in items] + [" ".join(t.split()[:10]) for t in items]
    got = decontamination.mark_leaks(documents(spark, texts), benchmark).collect()
    assert {r["doc_id"]: [(x["item_id"], x["start_word"], x["n_words"]) for x in r["leaks"]] for r in got} == {
        i: [(i, 0, 39)] if i < 10 else [] for i in range(20)}


def test_short_items_are_found_as_phrases(spark):
    benchmark = spark.createDataFrame([(1, "Who wrote Hamlet?"), (2, "yes"), (3, "to be or not")], "item_id bigint, text string")
    texts = ["They asked who wrote Hamlet, and who wrote hamlet first", "yes", "yes it is", "who wrote", "to be or not to be"]
    got = decontamination.mark_leaks(documents(spark, texts), benchmark).orderBy("doc_id").collect()
    assert [[(x["item_id"], x["start_word"], x["n_words"]) for x in r["leaks"]] for r in got] == [
        [(1, 2, 3)], [(2, 0, 1)], [], [], [(3, 0, 4)]]


def _best_similarity(text, item, df, n_items):
    """Brute force over all windows of the item's length."""
    def runs(t):
        w = t.split()
        return [tuple(w[i:i + 5]) for i in range(len(w) - 4)]

    own, all_runs, best = Counter(runs(item)), runs(text), 0.0
    size = min(sum(own.values()), len(all_runs))
    for at in range(len(all_runs) - size + 1):
        window = Counter(all_runs[at:at + size])
        weight = {s: math.log1p(n_items / df[s] if s in own else n_items) for s in own | window}
        shared = sum(min(own[s], window[s]) * weight[s] for s in own)
        best = max(best, 2 * shared / sum((own[s] + window[s]) * weight[s] for s in weight))
    return best


def test_similarities_match_brute_force_for_any_block_size(spark):
    """Items share an opening, so the weights differ."""
    rng = random.Random(11)
    opening = _text(rng, 9)
    items = [f"{opening if i % 2 else _text(rng, 9)} {_text(rng, 25)}" for i in range(12)]
    texts = [f"{_text(rng, 12)} {_edited(rng, items[i % 12], i // 12)} {_text(rng, 7)}" for i in range(36)]
    df = Counter(s for t in items for s in _shingles(t))
    want = {(d, i): round(x, 9) for d, t in enumerate(texts) for i, item in enumerate(items)
            if (x := _best_similarity(t, item, df, len(items))) >= 0.8}
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    for at_once in (5, 1000):
        got = decontamination.mark_leaks(documents(spark, texts), benchmark, items_at_once=at_once).collect()
        assert {(r["doc_id"], x["item_id"]): round(x["similarity"], 9) for r in got for x in r["leaks"]} == want
    assert len(want) > 12


def test_index_returns_every_fingerprint_within_the_radius(spark):
    rng = random.Random(7)
    items = spark.createDataFrame([(i, _text(rng, 20)) for i in range(60)], "item_id bigint, text string")
    index = decontamination.ItemIndex.build(decontamination.weighted_items(items).collect(), 60)
    prints = index.prints.copy()
    for row in prints:
        for bit in rng.sample(range(64), decontamination.RADIUS):
            row[bit // 8] ^= np.uint8(1 << bit % 8)
    pairs = {tuple(p) for p in index.candidates(0, prints)}
    assert {(i, i) for i in range(60)} <= pairs


def test_lines_match_brute_force(spark):
    """Few different lines, so that they repeat within texts, across texts and among rows that share an id."""
    rng = random.Random(12)
    lines = [f"line number {i} with enough characters" for i in range(30)] + ["short", "", "  "]
    rows = [(rng.randrange(25), "\n".join(rng.choices(lines, k=rng.randrange(12)))) for _ in range(40)]

    def key(line):
        bare = line.strip(" \t\n\x0b\f\r").lower()
        return bare if len(bare) >= 20 else None

    holders = {}
    for doc, text in rows:
        for line in text.split("\n"):
            holders.setdefault(key(line), set()).add(doc)
    want = sorted((doc, "\n".join(x for x in text.split("\n") if key(x) is None or len(holders[key(x)]) < 3
                                  or doc == max(holders[key(x)]))) for doc, text in rows)
    got = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r["doc_id"], r["kept_text"]) for r in got) == want


@pytest.mark.parametrize("batches", [1, 4])
def test_repeated_lines_stay_in_the_last_document_only(spark, batches):
    shared = "this line is shared by many"
    texts = [f"own line number {i} of the text\n  {shared.upper() if i % 2 else shared}\t\nshort" for i in range(9)]
    texts += ["only two documents hold this line"] * 2
    got = {r["doc_id"]: r for r in line_dedup.drop_repeated_lines(documents(spark, texts), batches=batches,
                                                                  fanout=2).collect()}
    assert [got[i]["n_dropped"] for i in range(11)] == [1] * 8 + [0] * 3
    assert got[0]["kept_text"] == "own line number 0 of the text\nshort"
    assert got[8]["kept_text"] == texts[8]
