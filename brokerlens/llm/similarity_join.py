"""Near-duplicate documents by a chosen-path join on five-word shingles.

Every run samples a few shingles of each document with a hash that all
documents share; documents that sampled the same shingle meet in a bucket.
Large buckets are split again on further shared shingles, small ones are
compared exactly, and enough runs are made to reach the target recall.
Documents with equal shingle sets are compared once, as one member, and a
bucket that can't be split further is compared block by block, so neither
many copies nor a large group of near copies ends up in one task or as a list
of pairs: a bucket returns one row per member.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerlens.llm.arrow_text import mix, words
from brokerlens.llm.components import smallest_reachable
from brokerlens.llm.native_text import read
from brokerlens.paths import new_run_dir, work_root

SHINGLE = 5


def runs_needed(similarity: float, levels: int, recall: float) -> int:
    """Runs after which a pair at the threshold has met in a bucket with at least this probability.

    Of two sets with that Jaccard similarity, each sample of 1/similarity
    shingles shares ``2 / (1 + similarity)`` on average.
    """
    shared, survive = 2 / (1 + similarity), 1.0
    for _ in range(levels):
        survive = 1 - math.exp(-shared * survive)
    return math.ceil(math.log(1 - recall) / math.log(1 - survive))


def _sample(tokens: np.ndarray, sizes: np.ndarray, paths: np.ndarray, similarity: float) -> tuple:
    """Places of the shingles that the paths sample, and the paths they lead to."""
    h = mix(tokens ^ paths, 3)
    limit = np.minimum(1.0, 1 / (similarity * sizes)) * float(1 << 53)
    at = np.flatnonzero((h >> np.uint64(11)) < limit.astype(np.uint64))
    return at, mix(h[at], 4)


def _lists(rows: np.ndarray, values: pa.Array, n: int) -> pa.Array:
    """The values of each row from 0 to n - 1 as a list."""
    order = np.argsort(rows, kind="stable")
    ends = np.searchsorted(rows[order], np.arange(n + 1))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values.take(pa.array(order)))


def _paths(tokens: np.ndarray, ends: np.ndarray, runs: int, levels: int, similarity: float) -> pa.Array:
    """All path steps (level, parent, path) of each row's shingles; the parents of level 1 are the runs."""
    n, size = len(ends) - 1, np.diff(ends)
    found = []
    for run in range(runs):
        row, path = np.flatnonzero(size), np.repeat(mix(np.array([run], np.uint64), 5), np.count_nonzero(size))
        for level in range(1, levels + 1):
            count = size[row]
            skip = np.cumsum(count) - count
            place = np.repeat(ends[row] - skip, count) + np.arange(count.sum())
            parent, row = np.repeat(path, count), np.repeat(row, count)
            at, path = _sample(tokens[place], size[row], parent, similarity)
            row = row[at]
            found.append((row, np.full(len(at), level, np.int32), parent[at].view(np.int64), path.view(np.int64)))
    rows, level, parent, path = (np.concatenate(x) for x in zip(*found, strict=True))
    return _lists(rows, pa.StructArray.from_arrays([pa.array(level), pa.array(parent), pa.array(path)],
                                                   ["level", "parent", "path"]), n)


def _shingle_sets(runs: int, levels: int, similarity: float):
    """For each text its distinct shingles (sorted 32-bit hashes), a 128-bit key of them, and its paths."""
    steps = pa.list_(pa.struct([("level", pa.int32()), ("parent", pa.int64()), ("path", pa.int64())]))

    @F.arrow_udf("struct<shingles:binary,size:int,a:bigint,b:bigint,"
                 "steps:array<struct<level:int,parent:bigint,path:bigint>>>")
    def build(texts: pa.Array) -> pa.Array:
        out = [pa.array([], pa.struct([("shingles", pa.binary()), ("size", pa.int32()), ("a", pa.int64()),
                                       ("b", pa.int64()), ("steps", steps)]))]
        for block in words(texts):
            found, bounds = block.shingles(SHINGLE)
            found, n = found.astype(np.uint32), len(bounds) - 1
            for i in range(n):
                found[bounds[i]:bounds[i + 1]].sort()
            first = np.ones(len(found), dtype=bool)
            first[1:] = found[1:] != found[:-1]
            first[bounds[:-1][bounds[:-1] < len(found)]] = True
            ends = np.concatenate(([0], np.cumsum(first)))[bounds]
            found = found[first]
            wide, keys = found.astype(np.uint64), []
            for seed in (1, 2):
                total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(wide, seed))))
                keys.append(pa.array((total[ends[1:]] - total[ends[:-1]]).view(np.int64)))
            packed = pa.Array.from_buffers(pa.binary(), n, [
                None, pa.py_buffer((ends * 4).astype(np.int32)), pa.py_buffer(found)])
            out.append(pa.StructArray.from_arrays(
                [packed, pa.array(np.diff(ends), pa.int32()), *keys, _paths(wide, ends, runs, levels, similarity)],
                fields=list(out[0].type)))
        return pa.concat_arrays(out)
    return build


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Number of shared shingles for all pairs of sets."""
    if len(sets) == 2:
        both = len(sets[0]) + len(sets[1]) - len(np.union1d(*sets))
        return np.array([[len(sets[0]), both], [both, len(sets[1])]], dtype=np.float32)
    distinct, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    place = np.cumsum(count > 1) - 1
    column, row = np.where(count[column] > 1, place[column], -1), row
    order = np.argsort(column, kind="stable")
    column, row = column[order], row[order]
    shared = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for low in range(0, int(place[-1]) + 1, 4096):
        a, b = np.searchsorted(column, (low, low + 4096))
        part = np.zeros((len(sets), 4096), dtype=np.float32)
        part[row[a:b], column[a:b] - low] = 1
        shared += part @ part.T
    return shared


def _compare(group: dict[str, np.ndarray | list], similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """For each member of a bucket its links that no smaller common bucket counts, and the smallest node it reaches."""
    nodes, block = group["node"], group["block"]
    size = np.array([len(s) for s in group["shingles"]], dtype=np.float32)
    shared = _overlaps(group["shingles"])
    linked = shared >= similarity * (size[:, None] + size[None, :] - shared) - 1e-3
    np.fill_diagonal(linked, False)
    if group["two_blocks"]:
        linked &= block[:, None] != block[None, :]
    label = np.arange(len(nodes))
    while len(nodes):
        near = np.minimum(label, np.where(linked, label[None, :], len(nodes)).min(axis=1))
        if np.array_equal(near, label):
            break
        label = near
    if linked.any():
        members: dict[int, list[int]] = {}
        for i, paths in enumerate(group["paths"]):
            for p in paths[paths < group["path"]]:
                members.setdefault(int(p), []).append(i)
        for rows in members.values():
            if len(rows) > 1:
                linked[np.ix_(rows, rows)] = False
    return linked @ group["copies"], nodes[label]


def _buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, np.ndarray | list]]:
    """Rows sorted by bucket, gathered bucket by bucket across batches."""
    held: list[pa.RecordBatch] = []

    def gather(parts: list[pa.RecordBatch]) -> dict[str, np.ndarray | list]:
        t = pa.Table.from_batches(parts).sort_by("node")
        return {"path": t["path"][0].as_py(), "two_blocks": t["low"][0].as_py() != t["high"][0].as_py(),
                "node": t["node"].to_numpy(), "copies": t["copies"].to_numpy(),
                "block": t["block"].to_numpy(),
                "shingles": [np.frombuffer(x.as_buffer(), np.uint32) for x in t["shingles"]],
                "paths": [x.values.to_numpy() for x in t["paths"]]}

    for batch in batches:
        keys = np.stack([batch.column(c).to_numpy() for c in ("path", "low", "high")])
        cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1), batch.num_rows]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if b == a:
                continue
            part = batch.slice(a, b - a)
            if held and any(held[0][c][0] != part[c][0] for c in ("path", "low", "high")):
                yield gather(held)
                held = []
            held.append(part)
    if held:
        yield gather(held)


def near_duplicates(docs: DataFrame, similarity: float = 0.8, recall: float = 0.999, levels: int = 2,
                    bucket_size: int = 1000) -> DataFrame:
    """(doc_id, class_id, n_links) for every row of ``docs`` that has a doc_id.

    ``n_links`` counts the other rows whose five-word shingle sets have at
    least this Jaccard similarity; linked rows, also over several links, share
    a class named after its smallest doc_id.  Rows with equal sets are linked,
    repeated rows too.  A text under five words has one shingle of all its
    words.  Null texts and texts without words are linked to nothing.  Rows
    without a doc_id are left out; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    work_root(spark)
    path = new_run_dir(spark, "shingle-sets")
    runs = runs_needed(similarity, levels, recall)
    (docs.where("doc_id IS NOT NULL").select("doc_id", F.monotonically_increasing_id().alias("row"),
                                             _shingle_sets(runs, levels, similarity)("text").alias("s"))
     .select("doc_id", "row", "s.*").write.parquet(path))
    rows = spark.read.parquet(path)
    # Rows with equal shingle sets become one node, named after its first row.
    named = rows.where("size > 0").groupBy("a", "b").agg(F.min("row").alias("node"), F.count("*").alias("copies")).checkpoint()

    def steps(level: int) -> DataFrame:
        """Rows (node, parent, path).  Only this level's steps are shuffled, and copies of a node are left out."""
        own = rows.select("row", F.filter("steps", lambda s: s["level"] == level).alias("s"))
        if level == 1:  # its parents are the runs
            own = own.select("row", F.transform("s", lambda s: s["path"]).alias("s"))
            return own.join(named, F.col("row") == F.col("node")).select("node", F.explode("s").alias("path"))
        return own.join(named, F.col("row") == F.col("node")).select("node", F.inline("s"))

    open_paths, closed = steps(1), None
    for level in range(1, levels + 1):
        open_paths = open_paths.select("node", "path").distinct().checkpoint()
        buckets = (open_paths.groupBy("path").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("node")).alias("who"))
                   .where("n > 1").checkpoint())
        # Compared buckets with the same members are the same work, so one of them is enough.  Large ones are all
        # split, because each draws other shingles: that is what the repeated runs are for.
        done = buckets if level == levels else buckets.where(F.col("n") <= bucket_size)
        done = open_paths.join(done.groupBy("n", "who").agg(F.min("path").alias("path")).select("path", "n"), "path")
        closed = done if closed is None else closed.union(done)
        large = buckets.where(F.col("n") > bucket_size)
        if level == levels or large.isEmpty():
            break
        open_paths = steps(level + 1).join(large.select(F.col("path").alias("parent")), "parent")
    closed = closed.checkpoint()

    blocks = F.ceil(F.col("n") / bucket_size).cast("int")
    block = F.pmod(F.xxhash64("node"), blocks).cast("int")
    mine = closed.groupBy("node").agg(F.collect_list("path").alias("paths"))
    members = (closed.withColumn("block", block)
               .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
               .select("path", "node", "block", F.least("block", "other").alias("low"),
                       F.greatest("block", "other").alias("high"))
               .join(named.select("node", "copies").join(mine, "node")
                     .join(rows.select(F.col("row").alias("node"), "shingles"), "node"), "node")
               .repartition("path", "low", "high").sortWithinPartitions("path", "low", "high"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _buckets(batches):
            if len(group["node"]) > 1:
                links, reached = _compare(group, similarity)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(group["node"]), pa.array(links.astype(np.int64)), pa.array(reached)],
                    ["node", "links", "reached"])

    found = members.mapInArrow(compare, "node bigint, links bigint, reached bigint").checkpoint()
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    classes = smallest_reachable(found.select(F.col("node").alias("a"), F.col("reached").alias("b")))
    whole = (named.join(links, "node", "left").join(classes, "node", "left")
             .select("a", "b", F.coalesce("label", "node").alias("label"),
                     (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    placed = rows.select("doc_id", "a", "b", "size").join(
        whole.withColumn("size_known", F.lit(True)), ["a", "b"], "left").where("size = 0 OR size_known")
    placed = placed.select("doc_id", "label", F.when(F.col("size") > 0, F.col("n_links")).otherwise(0).alias("n_links"))
    first = placed.where("label IS NOT NULL").groupBy("label").agg(F.min("doc_id").alias("class_id"))
    return placed.join(first, "label", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"),
                                                      "n_links")


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Class and number of links of every document."""
    return near_duplicates(read(spark, base_dir, "documents").select("doc_id", "text"))
