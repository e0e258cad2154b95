"""Benchmark passages inside documents, found by SimHash and verified exactly.

Documents are read in windows as long as the benchmark items; one that is
shorter than an item is a single window for it.  A window and
an item are compared when their 64-bit fingerprints differ in few bits: the
index cuts fingerprints into eight blocks of eight bits, and two fingerprints
within ``RADIUS`` bits must agree up to two bits in one block at least, so it
returns every such pair.  Each candidate is then verified on its five-word
shingles, weighted by their rarity among the items.  A window that can't reach
the required similarity, because too few of its shingles occur in any item,
needs no fingerprint.  Items under five words are looked up as phrases.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from brokerlens.llm.arrow_text import Words, words
from brokerlens.llm.native_text import read
from brokerlens.paths import new_run_dir, work_root

SHINGLE = 5
RADIUS = 23
_FLIPS = np.array([0, *(1 << i for i in range(8)), *((1 << i) | (1 << j) for i, j in combinations(range(8), 2))])
_LEAKS = "array<struct<item_id:bigint,start_word:bigint,n_words:bigint,similarity:double>>"


def _signs(shingles: np.ndarray) -> np.ndarray:
    """-1 or 1 for each of the 64 bits of each shingle hash."""
    return np.unpackbits(shingles.view(np.uint8).reshape(-1, 8), axis=1).astype(np.float32) * 2 - 1


def _fingerprint(sums: np.ndarray) -> np.ndarray:
    """Eight bytes per row of 64 sums."""
    return np.packbits(sums > 0, axis=1)


@dataclass
class ItemIndex:
    """A block of benchmark items: shingles with weights, and fingerprints by size and eight-bit block.

    ``phrases`` holds the items under five words: their number of words, its
    hash and their id.
    """

    ids: list[int | None]
    shingles: list[np.ndarray]
    known: np.ndarray
    weights: np.ndarray
    rare: float
    prints: np.ndarray
    sizes: np.ndarray
    size_of: np.ndarray
    places: np.ndarray
    firsts: np.ndarray
    keys: np.ndarray
    items: np.ndarray
    phrases: list[tuple[int, int, int | None]]

    @classmethod
    def build(cls, rows: list[Row], n_items: int) -> ItemIndex:
        """Index rows of ``weighted_items``, of which there are ``n_items`` in all."""
        long = [r for r in rows if r["n_words"] >= SHINGLE]
        phrases = [(r["n_words"], r["shingles"][0] % (1 << 64), r["item_id"]) for r in rows if r["n_words"] < SHINGLE]
        ids = [r["item_id"] for r in long]
        shingles = [np.array(r["shingles"], np.int64).view(np.uint64) for r in long]
        both = np.concatenate([np.zeros(0, np.uint64), *shingles])
        known, first = np.unique(both, return_index=True)
        df = np.concatenate([np.zeros(0), *(np.array(r["n_items"], np.float64) for r in long)])[first]
        weights = np.log1p(n_items / df)
        prints = np.concatenate([np.zeros((0, 8), np.uint8), *(
            _fingerprint((_signs(s) * weights[np.searchsorted(known, s), None]).sum(0)[None]) for s in shingles)])
        sizes = np.unique([len(s) for s in shingles]).astype(np.int64)
        size = np.searchsorted(sizes, [len(s) for s in shingles])
        near = prints[:, :, None] ^ _FLIPS
        keys = ((size[:, None, None] * 8 + np.arange(8)[None, :, None]) * 256 + near).reshape(-1)
        order = np.argsort(keys, kind="stable")
        items = np.repeat(np.arange(len(ids)), 8 * len(_FLIPS))
        firsts = np.cumsum([0, *map(len, shingles[:-1])])
        return cls(ids, shingles, known, weights, float(np.log1p(n_items)), prints, sizes, size,
                   np.searchsorted(known, both), firsts, keys[order], items[order], phrases)

    def candidates(self, size: int, prints: np.ndarray) -> np.ndarray:
        """Pairs (window, item) of the size with that place in ``sizes`` whose fingerprints lie within the radius, nearest first."""
        keys = (size * 8 + np.arange(8)) * 256 + prints.astype(np.int64)
        first = np.searchsorted(self.keys, keys, side="left")
        count = np.searchsorted(self.keys, keys, side="right") - first
        window = np.repeat(np.repeat(np.arange(len(prints)), 8), count.reshape(-1))
        skip = np.cumsum(count) - count.reshape(-1)
        item = self.items[np.repeat(first.reshape(-1) - skip, count.reshape(-1)) + np.arange(count.sum())]
        pairs = np.unique(np.stack((window, item), axis=1), axis=0)
        apart = np.unpackbits(prints[pairs[:, 0]] ^ self.prints[pairs[:, 1]], axis=1).sum(1)
        return pairs[np.argsort(apart, kind="stable")][:np.count_nonzero(apart <= RADIUS)]

    def similarity(self, window: np.ndarray, item: int) -> float:
        """Weight of the shared shingles, repeats counted, against the mean weight of both.

        Shingles that the item lacks weigh as much as the rarest, so the other
        items of the block make no difference.
        """
        own = self.shingles[item]
        both, inverse = np.unique(np.concatenate((window, own)), return_inverse=True)
        a = np.bincount(inverse[:len(window)], minlength=len(both))
        b = np.bincount(inverse[len(window):], minlength=len(both))
        w = np.where(b > 0, self.weigh(both)[0], self.rare)
        return float(2 * (np.minimum(a, b) * w).sum() / ((a + b) * w).sum())

    def weigh(self, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Weight of each shingle, and whether an item holds it."""
        place = np.minimum(np.searchsorted(self.known, shingles), len(self.known) - 1)
        held = self.known[place] == shingles
        return np.where(held, self.weights[place], self.rare), held

    def possible_sizes(self, present: np.ndarray, need: float) -> np.ndarray:
        """Places in ``sizes`` of the items of which the text holds enough shingles, in any order."""
        weight = self.weights[self.places]
        held = np.add.reduceat(weight * present[self.places], self.firsts)
        enough = held >= need * np.add.reduceat(weight, self.firsts) - 1e-9
        return np.unique(self.size_of[enough])

    def scan(self, shingles: np.ndarray, min_similarity: float) -> list[dict]:
        """The best window for each item that the text holds."""
        weight, held = self.weigh(shingles)
        total = np.concatenate(([0], np.cumsum(weight)))
        present = np.zeros(len(self.known), dtype=bool)
        present[np.searchsorted(self.known, shingles[held])] = True
        shared = np.concatenate(([0], np.cumsum(weight * held)))
        need = min_similarity / (2 - min_similarity)
        best: dict[int, tuple[float, int]] = {}
        for k in self.possible_sizes(present, need):
            m = min(self.sizes[k], len(shingles))
            start = np.flatnonzero(shared[m:] - shared[:-m] >= need * (total[m:] - total[:-m]) - 1e-9)
            for part in np.split(start, np.flatnonzero(np.diff(start) > m) + 1):
                if not len(part):
                    continue
                low, high = part[0], part[-1] + m
                sums = np.zeros((high - low + 1, 64), dtype=np.float64)
                np.cumsum(_signs(shingles[low:high]) * weight[low:high, None], axis=0, out=sums[1:])
                prints = _fingerprint(sums[part - low + m] - sums[part - low])
                for window, item in self.candidates(k, prints):
                    if best.get(item, (0, 0))[0] > 1 - 1e-9:
                        continue
                    at = int(part[window])
                    score = self.similarity(shingles[at:at + m], item)
                    if score >= min_similarity and score > best.get(item, (0, 0))[0]:
                        best[item] = (score, at)
        return [{"item_id": self.ids[i], "start_word": at, "n_words": min(len(self.shingles[i]), len(shingles)) + SHINGLE - 1,
                 "similarity": min(1.0, score)} for i, (score, at) in sorted(best.items())]


def _scanner(index: ItemIndex, min_similarity: float, min_phrase: int):
    by_size: dict[int, dict[int, list[int | None]]] = {}
    for size, phrase, item in index.phrases:
        by_size.setdefault(size, {}).setdefault(phrase, []).append(item)
    phrases = {size: (np.array(sorted(found), np.uint64), found) for size, found in by_size.items()}

    def add_phrases(block: Words, found: list[list[dict]]) -> None:
        """The first place of each short item in each row."""
        n_words = np.diff(block.bounds)
        for size, (hashes, items) in phrases.items():
            runs, bounds = block.shingles(size)
            at = np.flatnonzero(hashes[np.minimum(np.searchsorted(hashes, runs), len(hashes) - 1)] == runs)
            row = np.searchsorted(bounds, at, side="right") - 1
            whole = n_words[row] == size
            right = whole | ((n_words[row] > size) & (size >= min_phrase))
            _, first = np.unique(np.stack((row[right].astype(np.uint64), runs[at[right]])), axis=1, return_index=True)
            for i in first:
                r, place = int(row[right][i]), int(at[right][i])
                found[r] += [{"item_id": item, "start_word": place - int(bounds[r]), "n_words": size, "similarity": 1.0}
                             for item in items[int(runs[place])]]

    @F.arrow_udf(_LEAKS)
    def scan(texts: pa.Array) -> pa.Array:
        # Most shingles fail this table of low bits, which is cheaper than the search.
        low = np.zeros(1 << 22, dtype=bool)
        low[index.known & np.uint64(len(low) - 1)] = True
        out: list[list[dict]] = []
        for block in words(texts):
            found: list[list[dict]] = [[] for _ in range(len(block.bounds) - 1)]
            if index.ids:
                shingles, bounds = block.shingles(SHINGLE)
                maybe = np.flatnonzero(low[shingles & np.uint64(len(low) - 1)])
                maybe = maybe[index.weigh(shingles[maybe])[1]]
                for row in np.unique(np.searchsorted(bounds, maybe, side="right") - 1):
                    found[row] = index.scan(shingles[bounds[row]:bounds[row + 1]], min_similarity)
            add_phrases(block, found)
            out += found
        return pa.array(out, pa.list_(pa.struct([("item_id", pa.int64()), ("start_word", pa.int64()),
                                                 ("n_words", pa.int64()), ("similarity", pa.float64())])))
    return scan


def _item_shingles(texts: pa.Array) -> pa.Array:
    """Number of words and five-word shingles; a shorter text has one hash of all its words."""
    n_words, lists = [], []
    for block in words(texts):
        count = np.diff(block.bounds)
        by_size = {k: block.shingles(k) for k in {SHINGLE, *(int(n) for n in count if 0 < n < SHINGLE)}}
        for row, n in enumerate(count):
            found, bounds = by_size[min(int(n), SHINGLE) or SHINGLE]
            n_words.append(int(n))
            lists.append(found[bounds[row]:bounds[row + 1]].view(np.int64))
    return pa.StructArray.from_arrays([pa.array(n_words, pa.int64()), pa.array(lists, pa.list_(pa.int64()))],
                                      ["n_words", "shingles"])


def weighted_items(benchmark: DataFrame) -> DataFrame:
    """(item_id, n_words, shingles, n_items) of each distinct item with words.

    ``n_items`` tells for each shingle how many items of the whole benchmark
    hold it.
    """
    work_root(benchmark.sparkSession)
    shingles = F.arrow_udf(_item_shingles, "struct<n_words:bigint,shingles:array<bigint>>")
    items = (benchmark.select(F.col("item_id").cast("bigint").alias("item_id"), "text").distinct()
             .select("item_id", shingles("text").alias("s")).where("s.n_words > 0")
             .select(F.monotonically_increasing_id().alias("row"), "item_id", "s.*").checkpoint())
    held = items.select("row", "item_id", "n_words", F.posexplode("shingles").alias("place", "shingle"))
    counts = held.groupBy("shingle").agg(F.count_distinct("row").alias("n"))
    listed = F.array_sort(F.collect_list(F.struct("place", "shingle", "n"))).alias("s")
    return (held.join(counts, "shingle").groupBy("row", "item_id", "n_words").agg(listed)
            .select("item_id", "n_words", F.col("s.shingle").alias("shingles"), F.col("s.n").alias("n_items")))


def _blocks(items: DataFrame, max_items: int, max_shingles: int) -> Iterator[list[Row]]:
    """Rows of the items, as many at once as the bounds allow."""
    block, size = [], 0
    for row in items.toLocalIterator():
        if block and (len(block) == max_items or size + len(row["shingles"]) > max_shingles):
            yield block
            block, size = [], 0
        block.append(row)
        size += len(row["shingles"])
    if block:
        yield block


def mark_leaks(docs: DataFrame, benchmark: DataFrame, min_similarity: float = 0.8, items_at_once: int = 20_000,
               shingles_at_once: int = 2_000_000, min_phrase: int = 3) -> DataFrame:
    """``docs`` with the array column ``leaks``: item, first word, words and similarity of each passage found.

    Each item is reported once per document, at its best place.  Items
    without words match nothing.  Items under five words must stand word for
    word; those under ``min_phrase`` words must be the whole document, since
    any text may hold them by chance.  Null and empty texts hold no passage;
    repeated rows get equal results; empty tables are allowed on either side.
    Very long texts are read whole.  A column named ``leaks`` is replaced.

    A benchmark beyond ``items_at_once`` items or ``shingles_at_once``
    shingles is worked through in blocks.  Only one block's index is in
    memory at a time: before the next one the documents are written out with
    what was found.  Shingle weights are counted over the whole benchmark.
    """
    spark = docs.sparkSession
    items = weighted_items(benchmark).checkpoint()
    n_items, marked = items.count(), None
    for block in _blocks(items, items_at_once, shingles_at_once):
        found = _scanner(ItemIndex.build(block, n_items), min_similarity, min_phrase)("text")
        if marked is None:
            marked = docs.withColumn("leaks", found)
        else:
            path = new_run_dir(spark, "benchmark-leaks")
            marked.write.parquet(f"{path}/marked")
            marked = spark.read.parquet(f"{path}/marked").withColumn("leaks", F.concat("leaks", found))
    return docs.withColumn("leaks", F.array().cast(_LEAKS)) if marked is None else marked


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row for every document and benchmark item that it holds."""
    marked = mark_leaks(read(spark, base_dir, "documents").select("doc_id", "text"), read(spark, base_dir, "benchmark"))
    return marked.select("doc_id", F.inline("leaks"))
