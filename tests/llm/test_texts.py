"""Operators on single texts against plain Python.  All credentials and personal data are made up for the tests."""

import base64
import gzip
import os
import random
import re
from urllib.parse import quote

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from brokerlens.llm import (license_texts, licenses, mixing, private_data, quality_rules, secret_scan, sharding,
                            token_counts)
from tests.llm.rows import ODD_TEXTS, documents


def test_token_counts_equal_the_tokenizer():
    pieces = token_counts.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    worst = min(score for _, score in pieces)
    vocabulary = [*pieces, *((f"<0x{i:02X}>", worst) for i in range(256)), ("<unk>", worst)]
    tokenizer = Tokenizer(models.Unigram(vocabulary, len(vocabulary) - 1, True))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(replacement="▁", prepend_scheme="always")
    rng = random.Random(1)
    texts = [t or "" for t in ODD_TEXTS] + ["".join(rng.choices("abeint ▁\nß日é.", k=80)) for _ in range(300)]
    count = token_counts.counter(pieces)
    assert [count(t) for t in texts] == [len(tokenizer.encode(t).ids) for t in texts]


def test_equal_scores_follow_the_tokenizer():
    pieces = (("▁", -1.0), ("a", -1.0), ("b", -1.0), ("ab", -2.0), ("▁a", -2.0), ("ba", -2.0), ("aba", -3.0))
    vocabulary = [*pieces, *((f"<0x{i:02X}>", -3.0) for i in range(256)), ("<unk>", -3.0)]
    tokenizer = Tokenizer(models.Unigram(vocabulary, len(vocabulary) - 1, True))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(replacement="▁", prepend_scheme="always")
    rng = random.Random(2)
    for text in ("".join(rng.choices("ab c", k=12)) for _ in range(300)):
        assert token_counts.counter(pieces)(text) == len(tokenizer.encode(text).ids), text


SECRET = "password=hunter2222"


@pytest.mark.parametrize("wrap", [
    lambda s: s,
    lambda s: quote(s, safe=""),
    lambda s: "".join(f"\\u{ord(c):04x}" for c in s),
    lambda s: base64.b64encode(s.encode()).decode(),
    lambda s: base64.b64encode(gzip.compress(s.encode())).decode(),
    lambda s: base64.b64encode(quote(s, safe="").encode()).decode(),
])
def test_secrets_are_found_in_every_layer(wrap):
    inner = wrap(SECRET)
    text = f"é some words {inner} and more"
    assert [(text[a:b], kind) for a, kind, b, _ in secret_scan.scan(text)] == [(inner, 0)]


def test_each_place_of_an_encoded_secret_is_reported():
    inner = base64.b64encode(SECRET.encode()).decode()
    text = f"first {inner} then {inner} end"
    assert [text[a:b] for a, _, b, _ in secret_scan.scan(text)] == [inner, inner]


@pytest.mark.parametrize("text", [
    'api_key = "ab%2Bcd%2Fef"', "token: %61%62%63%64%65%66", "token: \\u0061\\u0062\\u0063\\u0064\\u0065\\u0066"])
def test_key_words_count_before_escaped_values(text):
    assert [(a, text[a:b].rstrip('"')) for a, _, b, _ in secret_scan.scan(text)] == [(0, text.rstrip('"'))]


@pytest.mark.parametrize("pack", [lambda b: b, gzip.compress])
@pytest.mark.parametrize("end", ["", "\nEnd of it", " more"])
def test_base64_is_read_over_line_breaks(pack, end):
    plain = b"some words to fill the first line of it, " + SECRET.encode() + b" and a few more words to follow it"
    code = base64.encodebytes(pack(plain)).decode().strip()
    assert "\n" in code
    text = f"see below\n{code}{end}"
    found = secret_scan.scan(text)
    inside = "".join(text[found[0][0]:max(b for _, _, b, _ in found)].split())
    assert SECRET.encode() in (base64.b64decode(inside) if pack is not gzip.compress else gzip.decompress(base64.b64decode(inside)))


def test_key_words_count_before_wrapped_base64():
    value = "hunter" * 20
    code = base64.encodebytes(value.encode()).decode().strip()
    text = f'password = "{code}" end'
    assert (0, 0, text.index('" end'), 1) in secret_scan.scan(text)


def test_long_lines_take_linear_time():
    text = "C:\\users " + "plain words " * 200_000
    assert secret_scan.scan(text) == []


def test_decoding_ends_on_bombs_and_plain_prose():
    bomb = base64.b64encode(gzip.compress(b"a" * 10**6)).decode()
    assert secret_scan.scan(bomb, max_bytes=10**5) == []
    assert secret_scan.scan("nothing to see here %% 100% sure %zz") == []


def test_personal_data_spans(spark):
    text = "é mail a.b@x.example.com. ip 10.0.0.300 10.0.0.3 card 4111 1111 1111 1111 call +1 (555) 010-9999 or 1-2--3"
    row = private_data.find_private_data(documents(spark, [text])).first()
    assert [(s["kind"], text[s["start"]:s["end"]]) for s in row["fixed"]] == [
        ("email", "a.b@x.example.com"), ("ip", "10.0.0.3"), ("card", "4111 1111 1111 1111"),
        ("phone", "+1 (555) 010-9999")]


def test_contexts_reveal_identifiers_without_a_pattern(spark):
    known = [f"please write to user{i}@mail.example.com today" for i in range(12)]
    docs = documents(spark, [*known, "please write to user77@localhost today", "see page 12 of the book"])
    found = {r["doc_id"]: r["found"] for r in private_data.find_private_data(docs).collect()}
    assert [(s["kind"], s["start"]) for s in found[12]] == [("email", 16)]
    assert found[13] == []


def test_learned_identifiers_are_reported_wherever_they_stand(spark):
    known = [f"please write to user{i}@mail.example.com today" for i in range(12)]
    docs = documents(spark, [*known, "please write to user77@localhost today", "user77@localhost opens a text",
                             "list: 12 user77@localhost"])
    found = {r["doc_id"]: r["found"] for r in private_data.find_private_data(docs).collect()}
    assert [[(s["kind"], s["start"]) for s in found[i]] for i in (12, 13, 14)] == [
        [("email", 16)], [("email", 0)], [("email", 9)]]


def test_official_license_headers_are_known(spark):
    gpl = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
           "Public License as published by the Free Software Foundation, either version {} of the License, or (at your "
           "option) any later version.")
    texts = [gpl.format(3), gpl.format(2), gpl.format(3).replace("GNU General", "GNU Lesser General"),
             "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
             "licensed under a Creative Commons Attribution 4.0 International License",
             "Redistribution and use of it in source and binary forms, with or without any modification, are permitted",
             "the general public has no license for version 3 of the gnu"]
    rows = licenses.find_licenses(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r["license"]["labels"] for r in rows] == [
        ["gpl-3"], ["gpl-2"], ["lgpl"], ["cc-by-sa"], ["cc-by"], ["bsd"], []]


def test_whole_license_texts_are_told_apart(spark):
    """Also with words missing, words added, and a text before and after."""
    whole = {"mit": license_texts.MIT, "isc": license_texts.ISC, "bsd-2": license_texts.BSD_2, "bsd-3": license_texts.BSD_3,
             "zlib": license_texts.ZLIB, "unlicense": license_texts.UNLICENSE, "apache-2": license_texts.APACHE_2_HEADER}
    texts, want = [], []
    for label, text in whole.items():
        words = text.split()
        missing, added = words[:-6] + words[-3:], [*words[:-5], "some", "more", *words[-5:]]
        texts += [text, f"Made by us. {' '.join(missing)} And more.", " ".join(added), " ".join(words[:len(words) // 3])]
        family = {"bsd"} if label.startswith("bsd") else set()
        want += [{label} | family] * 3 + [None]
    rows = licenses.find_licenses(documents(spark, texts)).orderBy("doc_id").collect()
    got = [set(r["license"]["labels"]) for r in rows]
    assert [(g, w) for g, w in zip(got, want, strict=True) if w is not None and g != w] == []


def test_exact_phrases_match_brute_force(spark):
    rng = random.Random(13)
    pool = "under the mit license apache version 2 cc by nc".split()
    texts = [rng.choice([" ", ", ", "\n"]).join(rng.choices([*pool, "under the mit license", "CC-BY-NC"], k=30)) for _ in range(80)]
    phrases = {p.label: p.text.split() for p in licenses.EXACT}
    want = []
    for text in texts:
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
        at = sorted((i, label) for label, p in phrases.items() for i in range(len(w)) if w[i:i + len(p)] == p)
        want.append((len(w), len(at), at[0][0] if at else None, at[-1][0] if at else None, sorted({x for _, x in at})))
    rows = licenses.find_licenses(documents(spark, texts)).orderBy("doc_id").collect()
    assert [tuple(r["license"][c] for c in ("n_words", "n_base", "first_word", "last_word", "base_labels")) for r in rows] == want


def test_license_places_and_labels(spark):
    texts = ["Under the MIT License. Under the mit license!", "Apache License, Version 2.0", "CC BY-NC",
             "licensed under the GNU General Public License, version 3", "the license of mit", "under the mit"]
    rows = [r["license"] for r in licenses.find_licenses(documents(spark, texts)).orderBy("doc_id").collect()]
    assert [(r["n_base"], r["first_word"], r["last_word"], r["labels"]) for r in rows] == [
        (2, 0, 4, ["mit"]), (1, 0, 0, ["apache-2"]), (1, 0, 0, ["cc-by-nc"]), (0, None, None, ["gpl-3"]),
        (0, None, None, []), (0, None, None, [])]


def _repeat_words(text):
    w = re.findall(r"[^ \t-\r]+", text)
    windows = [tuple(w[i:i + 5]) for i in range(len(w) - 4)]
    return len({i + k for i, x in enumerate(windows) if windows.count(x) > 1 for k in range(5)})


def test_quality_counts_match_brute_force(spark):
    rng = random.Random(3)
    texts = ["".join(rng.choices(["a ", "b ", "c\n", " d ", "é", "#"], k=40)) for _ in range(60)]
    rows = quality_rules.measure(documents(spark, texts)).orderBy("doc_id").collect()
    assert [(r["n_words"], r["n_symbols"], r["n_repeat_words"]) for r in rows] == [
        (len(re.findall(r"[^ \t-\r]+", t)), t.count("#"), _repeat_words(t)) for t in texts]


def test_quality_verdicts_agree_with_labels(spark, sf_mid):
    labels = spark.read.parquet(f"{sf_mid}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    judged = quality_rules.quality_verdicts(spark, sf_mid).where("NOT base_failed").join(labels, "doc_id")
    right = judged.agg(F.avg((F.col("kept") == (F.col("label") == 1)).cast("int")))
    assert right.first()[0] > 0.97


def test_votes_are_weighed_and_not_all_must_pass(spark, sf_mid):
    """A crude rule's accusation alone does not cost a document its place; a reliable one's does."""
    docs, labels = (spark.read.parquet(f"{sf_mid}/{t}.parquet") for t in ("documents", "labels"))
    named = quality_rules.votes()
    judged = quality_rules.judge(quality_rules.measure(docs), labels).where("NOT base_failed").withColumns(named)
    bad = sum((F.coalesce(F.col(v), F.lit(1)) == 0).cast("int") for v in named)
    single = judged.where(bad == 1).groupBy("vote_length", "vote_symbols").agg(
        F.count("*").alias("n"), F.count_if("kept").alias("kept")).collect()
    short = [r for r in single if r["vote_length"] == 0]
    symbols = [r for r in single if r["vote_symbols"] == 0]
    assert sum(r["n"] for r in short) > 0 and all(r["kept"] == r["n"] for r in short)
    assert sum(r["n"] for r in symbols) > 0 and all(r["kept"] == 0 for r in symbols)


def test_learned_accuracies_match_those_of_made_up_votes(spark):
    """Votes are drawn with known accuracies, a tenth of the rows keep their label."""
    rng, chances = random.Random(4), {"a": (0.95, 0.3), "b": (0.8, 0.5), "c": (0.99, 0.1)}
    rows = []
    for i in range(20_000):
        good = rng.random() < 0.7
        rows.append((*(int(rng.random() < c[not good]) if rng.random() < 0.9 else None for c in chances.values()),
                     float(good) if i % 10 == 0 else None))
    params = quality_rules.learn(spark.createDataFrame(rows, "a int, b int, c int, label double"), list(chances))
    assert params["share"] == pytest.approx(0.7, abs=0.03)
    for name, (good, bad) in chances.items():
        assert params[f"{name}_good"] == pytest.approx(good, abs=0.04)
        assert params[f"{name}_bad"] == pytest.approx(bad, abs=0.04)


def test_raking_meets_every_target(spark):
    cells = spark.createDataFrame([(s, g, 10 + 7 * i) for i, (s, g) in enumerate(
        (s, g) for s in "abc" for g in ("x", None))], "source string, lang string, tokens bigint")
    source = spark.createDataFrame([("a", 0.2), ("b", 0.3), ("c", 0.5)], "source string, target double")
    lang = spark.createDataFrame([("x", 0.6), (None, 0.4)], "lang string, target double")
    rows = mixing.rake(cells, {"source": source, "lang": lang}, tolerance=1e-6).collect()
    for name, want in (("source", {"a": 0.2, "b": 0.3, "c": 0.5}), ("lang", {"x": 0.6, None: 0.4})):
        for value, share in want.items():
            assert sum(r["weight"] for r in rows if r[name] == value) == pytest.approx(share, rel=1e-4)


def test_raking_takes_no_more_than_a_cell_holds(spark):
    cells = spark.createDataFrame([("a", "x", 80), ("a", "y", 10), ("b", "x", 6), ("b", "y", 4)],
                                  "source string, lang string, tokens bigint")
    source = spark.createDataFrame([("a", 0.5), ("b", 0.5)], "source string, target double")
    lang = spark.createDataFrame([("x", 0.8), ("y", 0.2)], "lang string, target double")
    rows = {(r["source"], r["lang"]): r["weight"] for r in mixing.rake(
        cells, {"source": source, "lang": lang}, keep=0.5, tolerance=1e-6).collect()}
    # Half of the 100 tokens: source b has only 10 of its 25, so a gives the other 40.
    assert rows["b", "x"] == pytest.approx(0.12, abs=1e-3) and rows["b", "y"] == pytest.approx(0.08, abs=1e-3)
    assert rows["a", "x"] == pytest.approx(0.68, abs=1e-3) and rows["a", "y"] == pytest.approx(0.12, abs=1e-3)


def test_slots_are_even_and_few_move_when_a_shard_comes():
    names = sharding.shard_names(20)
    before, after = sharding.slot_owners(names), sharding.slot_owners([*names, "new"])
    counts = [before.count(i) for i in range(20)]
    assert max(counts) - min(counts) <= 1
    moved = sum(a != b for a, b in zip(before, after, strict=True)) / sharding.SLOTS
    assert moved < 0.12
