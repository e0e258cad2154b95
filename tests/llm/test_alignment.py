"""Token alignment, embedding copies and the prefix tree against brute force."""

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from brokerlens.llm import embedding_dedup, prefix_tree, token_alignment
from tests.llm.rows import ODD_TEXTS, documents, odd_documents

#: Texts made up for the tests, with spaces and characters that are easily misread.
TRICKY = ["two  spaces", "  lead and trail \n", "a\n\nb  c\n d", "▁ no piece gives this back", "<|endoftext|> <s> <0x0A>", " ",
          "\n", "日本 語 é à ê ⵣ ꙮ 😀😀", "привет мир как дела", "a   b 　c", "\x1c \x1d a\x85 b\x00 c", "'s 's ' s"]


@pytest.fixture(scope="module")
def vocabularies():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no tokenizer files")
    files = []
    for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"):
        with open(os.path.join(folder, name), "rb") as f:
            files.append(f.read())
    return files


def _spans(ids, token_bytes):
    ends = np.cumsum([len(token_bytes[i]) for i in ids]).tolist()
    return list(zip([0, *ends[:-1]], ends, ids, strict=True))


def _aligned_by_hand(aligner, texts):
    """Whole texts encoded at once, and all token pairs compared."""
    a_bytes, b_bytes = aligner.a_bytes.to_pylist(), aligner.b_bytes.to_pylist()
    rows, total = [], Counter()
    for text in texts:
        a = aligner.a.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = aligner.b.encode(text) if text else []
        if not text or any(b"".join(of[i] for i in ids) != f" {text}".encode() for ids, of in ((a, a_bytes), (b, b_bytes))):
            rows.append(None)
            continue
        a, b = _spans(a, a_bytes), _spans(b, b_bytes)
        cuts, low, groups = sorted({x[1] for x in a} & {x[1] for x in b}), 0, []
        for cut in cuts:
            groups.append("|".join(",".join(str(i) for _, end, i in side if low < end <= cut) for side in (a, b)))
            low = cut
        links = [(i, j) for s, e, i in a for t, f, j in b if s < f and t < e]
        total.update(links)
        rows.append((len(a), len(b), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    top = Counter()
    for (_, j), n in total.items():
        top[j] = max(top[j], n)
    return [(0, 0, 0, 0, 0, 0, "") if r is None else
            (*r[:3], len(r[3]), sum(total[x] == top[x[1]] for x in r[3]), sum(total[x] for x in r[3]), r[4]) for r in rows]


def test_alignment_matches_whole_texts(spark, vocabularies):
    texts = [t for t in ODD_TEXTS if not t or len(t) < 1000] + TRICKY * 2
    got = token_alignment.align_documents(documents(spark, texts).repartition(3), *vocabularies).collect()
    want = _aligned_by_hand(token_alignment.Aligner(*vocabularies), texts)
    assert {r["doc_id"]: tuple(r)[1:] for r in got} == dict(enumerate(want))


def test_alignment_takes_odd_rows(spark, vocabularies):
    docs = odd_documents(spark)
    assert token_alignment.align_documents(docs, *vocabularies).count() == len(ODD_TEXTS) + 2
    assert token_alignment.align_documents(docs.limit(0), *vocabularies).collect() == []


def _vectors():
    """Groups of close vectors, equal and scaled ones, and vectors without a direction."""
    rng = np.random.default_rng(3)
    rows = [rng.normal(size=16) + shift for shift in (0, 0, 4) for _ in range(15)]
    rows += [rows[0] + rng.normal(size=16) * s for s in np.linspace(0.02, 0.4, 40)]
    rows += [rows[1]] * 5 + [rows[1] * 1e-30, rows[1] * 1e30, -rows[1], np.zeros(16), np.full(16, np.nan), rows[1][:8]]
    out = [(i, [float(x) for x in v], i % 2 if i < 60 else 0) for i, v in enumerate(rows)]
    return out + [(900, None, 0), (901, [None] * 16, 0), (902, [], 0), (903, out[0][1], None), (0, out[0][1], 0)]


@pytest.mark.parametrize("tile", [7, 4096])
def test_embedding_links_match_brute_force(spark, tile):
    rows = _vectors()
    unit = [np.array(v) / np.linalg.norm(v) if v and None not in v and np.isfinite(v).all() and any(v) else None
            for _, v, _ in rows]
    links, label = [0] * len(rows), list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (rows[i][2] is not None and rows[i][2] == rows[j][2] and unit[i] is not None and unit[j] is not None
                    and len(unit[i]) == len(unit[j]) and unit[i] @ unit[j] >= 0.98):
                links[i] += 1
                links[j] += 1
                label = [label[j] if x == label[i] else x for x in label]
    first = {x: min(r[0] for r, y in zip(rows, label, strict=True) if y == x) for x in label}
    want = sorted((r[0], n, first[x], r[0] == first[x]) for r, n, x in zip(rows, links, label, strict=True))
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int").selectExpr("*", "1 AS node")
    assert sorted(tuple(r) for r in embedding_dedup.near_duplicate_vectors(table, tile=tile).collect()) == want
    assert sum(links) > 100
    assert embedding_dedup.near_duplicate_vectors(table.limit(0)).collect() == []


def test_quantised_products_never_miss_a_pair():
    rng = np.random.default_rng(4)
    x = rng.normal(size=(300, 24)) * rng.exponential(size=24) ** 3
    y = x + rng.normal(size=x.shape) * rng.exponential(0.2, size=(300, 1))
    x, y = (v / np.linalg.norm(v, axis=1, keepdims=True) for v in (x, y))
    cosine = x @ y.T
    for similarity in (0.5, 0.9, 0.98):
        found = embedding_dedup.possible(embedding_dedup.quantise(x), embedding_dedup.quantise(y), similarity)
        assert found[cosine >= similarity].all()
        assert not found[cosine < similarity - 0.1].any()


def _tree_by_hand(conversations):
    members, children = defaultdict(list), defaultdict(list)
    for c, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(c)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def subtree(node):
        return [node] + [x for child in children[node] for x in subtree(child)]

    out = {}
    for node, inside in members.items():
        below = subtree(node)
        ends = ",".join(str(c) for c in sorted(inside) if len(conversations[c]) == len(node))
        out[min(inside), len(node)] = (
            min(members[node[:-1]]) if node else None, len(inside), len(children[node]), sum(not children[x] for x in below),
            sum((len(members[x]) - 1) * len(x[-1][1].encode()) for x in below if x), hashlib.sha256(ends.encode()).hexdigest())
    return out


@pytest.mark.parametrize("cells", [None, 1 << 16])
def test_prefix_tree_matches_brute_force(spark, monkeypatch, cells):
    rng = np.random.default_rng(5)
    # Made-up chat turns: few different ones, so that many conversations begin alike.
    turns = {c: [("user" if i % 2 else "", f"é{rng.integers(2 if i < 4 else 50)}") for i in range(rng.integers(1, 8))]
             for c in range(-3, 300)}
    if cells:  # a sketch in which every cell is shared proves nothing; all beginnings are then grouped exactly
        monkeypatch.setattr(prefix_tree, "count_digests", lambda digests, n: np.full((2, cells), 2, np.uint8))
    rows = [(c, i or None, r or None, t, "x") for c, ts in turns.items() for i, (r, t) in enumerate(ts)]
    table = spark.createDataFrame(rows + [(None, 1, "user", "no id", "x")],
                                  "conv_id bigint, turn bigint, role string, text string, depth string")
    silent = spark.createDataFrame([(c,) for c in (-1, 5, 1000, 1001, None)], "conv_id bigint")
    got = {(r["conv_id"], r["depth"]): tuple(r)[2:] for r in prefix_tree.prefix_tree(table, silent).collect()}
    assert got == _tree_by_hand(turns | {1000: [], 1001: []})
    assert prefix_tree.prefix_tree(table.limit(0)).collect() == []
