"""Alignment of two tokenizers' tokens over the same texts.

Where a byte-level BPE token and a SentencePiece token end at the same byte,
both token sequences are cut into groups that spell the same bytes.  The
tokenizers' own spans give the byte at which a token ends; tokens that end
inside a character get their end from their decoded bytes.  Overlapping tokens
are linked, and the links counted over the whole corpus tell which ids of the
two vocabularies belong together.

Neither tokenizer joins a word to the space before the next one, so every
distinct word of a block of documents is encoded only once.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from brokerlens.llm.native_text import read
from brokerlens.paths import new_run_dir, work_root

#: Bytes of text whose words are encoded together.
BLOCK_BYTES = 12 << 20
#: Bytes of distinct words given to the tokenizers at once.
PART_BYTES = 256 << 10
#: Stands before each part, so that no word is the first of its text; its tokens are dropped.
LEAD = b" a"
#: First bytes of characters beyond ASCII that may be white space.
MAYBE_SPACE = np.zeros(256, bool)
MAYBE_SPACE[[0xC2, 0xE1, 0xE2, 0xE3]] = True

DOCS = ("array<struct<doc_id:bigint,n_a:bigint,n_b:bigint,n_groups:bigint,n_links:bigint,groups_sha256:string>>")
BLOCK_SCHEMA = (f"block bigint, docs {DOCS}, words binary, word_ends binary, links binary, link_ends binary, "
                "pairs array<struct<a_id:int,b_id:int,n:bigint>>")
RESULT_SCHEMA = ("doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, "
                 "count_sum bigint, groups_sha256 string")


def byte_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves, the other bytes in turn
    for the characters from U+0100.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


def _joined(values: pa.Array) -> tuple[memoryview, np.ndarray]:
    """The bytes of large binary values one after the other, and where each begins."""
    ends = np.frombuffer(values.buffers()[1], np.int64)[values.offset:values.offset + len(values) + 1]
    return memoryview(values.buffers()[2] or b"").cast("B")[ends[0]:ends[-1]], ends - ends[0]


def _token_ends(start: np.ndarray, end: np.ndarray, length: np.ndarray) -> np.ndarray:
    """End byte of each token.

    A span's end holds where the span isn't empty and the next token starts
    after it.  Tokens that share a character are told apart by the lengths of
    their decoded bytes, counted from the last span that holds.
    """
    holds = end > start
    holds[:-1] &= start[1:] >= end[:-1]
    total = np.cumsum(length)
    last = np.maximum.accumulate(np.where(holds, np.arange(len(end)), -1))
    return np.where(last >= 0, end[last] - total[last], 0) + total


@dataclass
class Words:
    """Tokens of distinct words: ids and end bytes in the joined words, whose own ends are ``ends``."""

    ends: np.ndarray
    known: np.ndarray  # false where a tokenizer does not give back the word's bytes
    a_ids: np.ndarray
    a_ends: np.ndarray
    b_ids: np.ndarray
    b_ends: np.ndarray


class Aligner:
    """Both tokenizers and the bytes of all their tokens."""

    def __init__(self, byte_bpe: bytes, pieces: bytes) -> None:
        self.a = Tokenizer.from_buffer(byte_bpe)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        alphabet = byte_alphabet()
        names = [self.a.id_to_token(i) or "" for i in range(self.a.get_vocab_size())]
        self.a_bytes = pa.array([bytes(alphabet[c] for c in t) if set(t) <= alphabet.keys() else t.encode()
                                 for t in names], pa.large_binary())
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if any("▁" in p.lstrip("▁") or "\n" in p for p in names):
            raise ValueError("pieces that span several words can't be aligned word by word")
        self.b_bytes = pa.array([bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                                 for i, p in enumerate(names)], pa.large_binary())
        self.a_length, self.b_length = (pc.binary_length(x).to_numpy() for x in (self.a_bytes, self.b_bytes))
        self.id_texts = pa.array([f"{i}{mark}" for mark in ",|;" for i in range(max(len(self.a_bytes), len(names)))],
                                 pa.large_binary())

    def _encode(self, text: bytes) -> tuple[np.ndarray, ...] | None:
        """(a_ids, a_ends, b_ids, b_ends) of a text after LEAD; None if a tokenizer does not give back its bytes."""
        full = LEAD + text
        try:
            chars = full.decode()
        except UnicodeDecodeError:
            return None
        found = self.a.encode(chars, add_special_tokens=False)
        a_ids, span = np.array(found.ids), np.array(found.offsets)
        pieces = np.array([(p.id, p.begin, p.end) for p in self.b.encode(chars[1:], return_type="proto").pieces])
        b_ids = pieces[:, 0]
        if any(_joined(of.take(pa.array(ids)))[0] != full for of, ids in ((self.a_bytes, a_ids), (self.b_bytes, b_ids))):
            return None
        raw = np.frombuffer(full, np.uint8)
        byte_at = np.append(np.flatnonzero(raw & 0xC0 != 0x80), len(raw))
        a_ends = _token_ends(byte_at[span[:, 0]], byte_at[span[:, 1]], self.a_length[a_ids])
        b_ends = _token_ends(pieces[:, 1] + 1, pieces[:, 2] + 1, self.b_length[b_ids])
        a, b = a_ends > len(LEAD), b_ends > len(LEAD)
        return a_ids[a], a_ends[a] - len(LEAD), b_ids[b], b_ends[b] - len(LEAD)

    def encode_words(self, words: pa.Array) -> tuple[Words, np.ndarray]:
        """The words' tokens, in another order of the words, and each word's place in that order."""
        text, ends = _joined(words)
        raw = np.frombuffer(text, np.uint8)
        second = raw[np.minimum(ends[:-1] + 1, ends[1:] - 1)]
        # Words that begin or end with more white space would run into their neighbours; they are encoded alone.
        joins = (second > 32) & ~MAYBE_SPACE[second] & (raw[ends[1:] - 1] > 32)
        order = np.argsort(~joins, kind="stable")
        text, ends = _joined(words.take(pa.array(order)))
        known, found = np.ones(len(words), bool), []

        def add(low: int, high: int) -> None:
            tokens = self._encode(bytes(text[ends[low]:ends[high]]))
            if tokens is not None:
                found.append([x + ends[low] if i % 2 else x for i, x in enumerate(tokens)])
            elif high - low == 1:
                known[low] = False
            else:
                add(low, (low + high) // 2)
                add((low + high) // 2, high)

        low, joined = 0, int(np.count_nonzero(joins))
        while low < len(words):
            high = int(np.searchsorted(ends, ends[low] + PART_BYTES)) if low < joined else low + 1
            high = min(max(high, low + 1), joined if low < joined else len(words))
            add(low, high)
            low = high
        none = [np.zeros(0, np.int64)] * 4
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        return Words(ends, known, *(np.concatenate(x) for x in zip(none, *found, strict=True))), place


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Words of texts that begin with a space, and the first word of each text.

    A word begins at a single space or line feed between other characters.
    """
    text, offsets = _joined(texts)
    data = np.frombuffer(text, np.uint8)
    begins = np.zeros(len(data), bool)
    at = np.flatnonzero((data == 32) | (data == 10))
    at = at[(at > 0) & (at < len(data) - 1)]
    before, after = data[at - 1], data[at + 1]
    begins[at[(before > 32) & (after > 32) & ((before < 128) | ~MAYBE_SPACE[after])]] = True
    begins[offsets[:-1][np.diff(offsets) > 0]] = True
    starts = np.append(np.flatnonzero(begins), len(data))
    words = pa.Array.from_buffers(pa.large_binary(), len(starts) - 1, [None, pa.py_buffer(starts), pa.py_buffer(data)])
    return words, np.searchsorted(starts, offsets)


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of values[bounds[i]:bounds[i + 1]] for every i."""
    return np.diff(np.concatenate(([0], np.cumsum(values)))[bounds])


def _pack(x: np.ndarray) -> bytes:
    """An array of whole numbers below 2^32, compressed."""
    raw = x.astype(np.uint32).view(np.uint8).reshape(-1, 4).T.tobytes()  # equal bytes of all numbers side by side
    return len(x).to_bytes(8, "little") + pa.Codec("zstd").compress(raw, asbytes=True)


def _unpack(x: bytes) -> np.ndarray:
    n = int.from_bytes(x[:8], "little")
    raw = pa.Codec("zstd").decompress(x[8:], 4 * n, asbytes=True) if n else b""
    return np.frombuffer(raw, np.uint8).reshape(4, -1).T.copy().view(np.uint32).ravel().astype(np.int64)


def _group_texts(w: Words, aligner: Aligner, shared: np.ndarray) -> pa.Array:
    """The groups of each word as text: ids of a group joined by commas, ``|`` between the two sides, ``;`` at the end."""
    a_group, b_group = np.searchsorted(shared, w.a_ends), np.searchsorted(shared, w.b_ends)
    half = len(aligner.id_texts) // 3
    ids = np.empty(len(a_group) + len(b_group), np.int64)
    ids[np.arange(len(a_group)) + np.searchsorted(b_group, a_group)] = w.a_ids + half * (shared[a_group] == w.a_ends)
    ids[np.arange(len(b_group)) + np.searchsorted(a_group, b_group, side="right")] = (
        w.b_ids + 2 * half * (shared[b_group] == w.b_ends))
    text, ends = _joined(aligner.id_texts.take(pa.array(ids)))
    tokens = np.searchsorted(w.a_ends, w.ends, side="right") + np.searchsorted(w.b_ends, w.ends, side="right")
    return pa.Array.from_buffers(pa.large_binary(), len(w.ends) - 1,
                                 [None, pa.py_buffer(ends[tokens]), pa.py_buffer(text)])


def _digest(texts: pa.Array, words: np.ndarray) -> str:
    """SHA-256 of the words' group texts joined, without the last mark."""
    sha = hashlib.sha256()
    for low in range(0, len(words), 1 << 20):
        part = _joined(texts.take(pa.array(words[low:low + (1 << 20)])))[0]
        sha.update(part if low + (1 << 20) < len(words) else part[:-1])
    return sha.hexdigest()


def align_block(aligner: Aligner, block: int, doc_ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
    """One row for a block of documents: their own figures, their words, and how often each pair of ids is linked."""
    plain = texts.cast(pa.large_binary()).fill_null(b"")
    lead = pc.if_else(pc.greater(pc.binary_length(plain), 0), pa.scalar(b" ", pa.large_binary()),
                      pa.scalar(b"", pa.large_binary()))
    words, bounds = split_words(pc.binary_join_element_wise(lead, plain, pa.scalar(b"", pa.large_binary())))
    coded = words.dictionary_encode()
    w, place = aligner.encode_words(coded.dictionary.cast(pa.large_binary()))
    words = place[coded.indices.to_numpy()]
    n = len(w.ends) - 1

    shared = np.intersect1d(w.a_ends, w.b_ends, assume_unique=True)
    first = np.searchsorted(w.b_ends, w.a_ends - aligner.a_length[w.a_ids], side="right")
    count = np.searchsorted(w.b_ends - aligner.b_length[w.b_ids], w.a_ends) - first
    b = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
    pairs, links = np.unique(np.repeat(w.a_ids, count) * len(aligner.b_bytes) + w.b_ids[b], return_inverse=True)

    def of_word(token_ends: np.ndarray) -> np.ndarray:
        return np.searchsorted(token_ends, w.ends, side="right")

    a_bounds = of_word(w.a_ends)
    link_bounds = np.concatenate(([0], np.cumsum(count)))[a_bounds]
    whole = (np.diff(bounds) > 0) & (_sums(~w.known[words], bounds) == 0)
    figures = [np.where(whole, _sums(np.diff(x)[words], bounds), 0)
               for x in (a_bounds, of_word(w.b_ends), of_word(shared), link_bounds)]
    group_texts = _group_texts(w, aligner, shared)
    digests = [_digest(group_texts, words[bounds[i]:bounds[i + 1]]) if whole[i] else "" for i in range(len(whole))]

    words = words[np.repeat(whole, np.diff(bounds))]
    seen = np.bincount(words, minlength=n)
    total = np.bincount(links, np.repeat(seen, np.diff(link_bounds)), minlength=len(pairs)).astype(np.int64)
    docs = pa.StructArray.from_arrays([doc_ids.cast(pa.int64()), *map(pa.array, figures), pa.array(digests, pa.string())],
                                      ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"])
    ids = pa.StructArray.from_arrays([pa.array((pairs // len(aligner.b_bytes)).astype(np.int32)),
                                      pa.array((pairs % len(aligner.b_bytes)).astype(np.int32)), pa.array(total)],
                                     ["a_id", "b_id", "n"])
    packed = (words, np.concatenate(([0], np.cumsum(np.where(whole, np.diff(bounds), 0)))), links, link_bounds)
    return pa.RecordBatch.from_arrays(
        [pa.array([block]), pa.ListArray.from_arrays(pa.array([0, len(docs)], pa.int32()), docs),
         *[pa.array([_pack(x)], pa.binary()) for x in packed],
         pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids)],
        ["block", "docs", "words", "word_ends", "links", "link_ends", "pairs"])


@lru_cache(maxsize=1)
def _aligner(byte_bpe: bytes, pieces: bytes) -> Aligner:
    return Aligner(byte_bpe, pieces)


def align_blocks(docs: DataFrame, byte_bpe: bytes, pieces: bytes) -> DataFrame:
    """The documents in blocks (see ``align_block``), stored in the shared work folder."""
    spark = docs.sparkSession
    work_root(spark)
    files = spark.sparkContext.broadcast((byte_bpe, pieces))  # two vocabularies, not data

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, block = _aligner(*files.value), TaskContext.get().partitionId() << 32
        for batch in batches:
            size = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False))
            low = 0
            while low < batch.num_rows:
                before = size[low - 1] if low else 0
                high = max(low + 1, int(np.searchsorted(size, before + BLOCK_BYTES, side="right")))
                yield align_block(aligner, block, *batch.slice(low, high - low).select(["doc_id", "text"]).columns)
                pa.default_memory_pool().release_unused()  # workers live on, and would keep the most that a block ever took
                block, low = block + 1, high

    path = new_run_dir(spark, "token-alignment")
    docs.select("doc_id", "text").mapInArrow(align, BLOCK_SCHEMA).write.parquet(path)
    return spark.read.parquet(path)


def linked_ids(blocks: DataFrame) -> DataFrame:
    """(a_id, b_id, n, best): links of each pair of ids in the corpus; best where no pair of that b_id has more."""
    counts = (blocks.select(F.inline("pairs")).where("n > 0").groupBy("a_id", "b_id").agg(F.sum("n").alias("n"))
              .checkpoint())
    top = counts.groupBy("b_id").agg(F.max("n").alias("top"))  # at most one row for each piece of the vocabulary
    return counts.join(F.broadcast(top), "b_id").select("a_id", "b_id", "n", (F.col("n") == F.col("top")).alias("best"))


def _score(block: pa.Table, pairs: pa.Table) -> pa.Table:
    """The block's documents with the corpus-wide counts of their links."""
    links, link_ends, words, word_ends = (_unpack(block[c][0].as_py()) for c in
                                          ("links", "link_ends", "words", "word_ends"))
    out = pa.Table.from_struct_array(block["docs"].combine_chunks().flatten())
    sums = []
    for name in ("best", "n"):
        value = np.zeros(int(links.max(initial=-1)) + 1, np.int64)
        value[pairs["place"].to_numpy()] = pairs[name].cast(pa.int64()).to_numpy()
        sums.append(pa.array(_sums(_sums(value[links], link_ends)[words], word_ends)))
    return (out.append_column("n_best", sums[0]).append_column("count_sum", sums[1])
            .select(["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]))


def align_documents(docs: DataFrame, byte_bpe: bytes, pieces: bytes) -> DataFrame:
    """For each row its tokens, groups and links, and how common its links are in the corpus.

    ``byte_bpe`` and ``pieces`` are the contents of a byte-level BPE file and of
    a SentencePiece model.  ``n_best`` counts links to the A id that the
    corpus links most often with their B id, ``count_sum`` adds up the links'
    counts, and ``groups_sha256`` digests the groups as ``a1,a2|b1;a3|b2,b3``.
    Null and empty texts, and texts that a tokenizer does not give back byte
    by byte, have no tokens: zeros and an empty digest.  Repeated rows and
    rows without doc_id each get a row; an empty table gives an empty result.
    A very long text makes a block of its own.
    """
    blocks = align_blocks(docs, byte_bpe, pieces)
    placed = (blocks.select(F.col("block").alias("in_block"), F.posexplode("pairs").alias("place", "pair"))
              .select("in_block", "place", "pair.a_id", "pair.b_id"))
    scored = placed.join(linked_ids(blocks), ["a_id", "b_id"]).select("in_block", "place", "n", "best")
    return (blocks.drop("pairs").groupBy("block").cogroup(scored.groupBy("in_block"))
            .applyInArrow(_score, RESULT_SCHEMA))


def aligned_documents(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Alignment of every document.  ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    files = []
    for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"):
        with open(os.path.join(folder, name), "rb") as f:
            files.append(f.read())
    return align_documents(read(spark, base_dir, "documents"), *files)
