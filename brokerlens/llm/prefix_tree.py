"""Tree of the beginnings that conversations share.

A node is a distinct sequence of first turns.  A count-min sketch over the
digests of all beginnings never counts too few, so a count of one proves that
a beginning, and every longer one of its conversation, occurs only once: these
tails become nodes on the spot.  Only beginnings that may be shared are
shuffled and grouped exactly.

Sums over a subtree need no walk down the tree: each node's figures are given
to its smallest member, and that member passes them to all of its beginnings.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brokerlens.paths import new_run_dir, work_root

#: Rows of the sketch; each counts every digest in a cell of its own choice.
HASHES = 2
#: Cells in each row of the sketch per turn, and the most at any size: the sketch takes 64 MB at most.
CELLS_PER_TURN = 4
MOST_CELLS = 1 << 25
#: Cells that travel together when the sketches of partitions are added up.
SLICE = 1 << 16
#: Ids whose text is joined at once for the digest of a node's ends.
ID_RANGE = 1 << 16

NO_ENDS = hashlib.sha256(b"").hexdigest()


def sketch_cells(turns: int) -> int:
    """A power of two that suits the number of turns, within the bound."""
    return min(MOST_CELLS, max(SLICE, 1 << (CELLS_PER_TURN * turns).bit_length()))


def _cells(a: np.ndarray, b: np.ndarray, cells: int) -> list[np.ndarray]:
    """The cell of each digest in every row of the sketch; both halves of a digest are hashes already."""
    return [x.view(np.uint64) & np.uint64(cells - 1) for x in (a, b)]


def count_digests(digests: DataFrame, cells: int) -> np.ndarray:
    """Count-min sketch (HASHES rows of ``cells``) of the digests (a, b), with counts above one as two."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = np.zeros((HASHES, cells), np.uint8)
        for batch in batches:
            for row, cell in zip(count, _cells(batch["a"].to_numpy(), batch["b"].to_numpy(), cells), strict=True):
                found, times = np.unique(cell, return_counts=True)
                row[found] = np.minimum(row[found] + times, 2)
        for i, part in enumerate(count.reshape(-1, SLICE)):
            if part.any():
                yield pa.RecordBatch.from_arrays([pa.array([i]), pa.array([part.tobytes()], pa.binary())], ["i", "counts"])

    def add(parts: pa.Table) -> pa.Table:
        total = np.zeros(SLICE, np.uint8)
        for part in parts["counts"]:
            np.minimum(total + np.frombuffer(part.as_buffer(), np.uint8), 2, out=total)
        return pa.table({"i": parts["i"][:1], "counts": pa.array([total.tobytes()], pa.binary())})

    schema = "i bigint, counts binary"
    total = np.zeros((HASHES * cells // SLICE, SLICE), np.uint8)
    for row in digests.select("a", "b").mapInArrow(partial, schema).groupBy("i").applyInArrow(add, schema).toLocalIterator():
        total[row["i"]] = np.frombuffer(row["counts"], np.uint8)
    return total.reshape(HASHES, cells)


def _begin_once(spark: SparkSession, sketch: np.ndarray):
    """Whether the sketch proves that a digest was counted once."""
    shared = spark.sparkContext.broadcast(sketch)  # bounded by MOST_CELLS

    @F.arrow_udf("boolean")
    def once(a: pa.Array, b: pa.Array) -> pa.Array:
        rows = shared.value
        cells = _cells(a.to_numpy(), b.to_numpy(), rows.shape[1])
        return pa.array(np.min([row[cell] for row, cell in zip(rows, cells, strict=True)], axis=0) == 1)
    return once


def _join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest of each node's ids from rows sorted by node; only the running digest is kept."""
    key, sha = None, None

    def result() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([key[0]]), pa.array([key[1]]), pa.array([sha.hexdigest()])],
                                          ["a", "b", "ends_sha256"])

    for batch in batches:
        for a, b, ids in zip(*(batch[c].to_pylist() for c in ("a", "b", "ids")), strict=True):
            if (a, b) == key:
                sha.update(b",")
            else:
                if key is not None:
                    yield result()
                key, sha = (a, b), hashlib.sha256()
            sha.update(ids.encode())
    if key is not None:
        yield result()


def _ends_digest(ends: DataFrame) -> DataFrame:
    """(a, b, ends_sha256): SHA-256 of the conv_ids that end at each node, ascending and joined by commas.

    Ids are sorted and joined within ranges first, so a node where very many
    conversations end comes to its task as a few long rows.
    """
    part = F.floor(F.col("conv_id") / ID_RANGE)
    joined = ends.groupBy("a", "b", part.alias("part")).agg(
        F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")), ",").alias("ids"))
    return (joined.repartition("a", "b").sortWithinPartitions("a", "b", "part").select("a", "b", "ids")
            .mapInArrow(_join_ids, "a bigint, b bigint, ends_sha256 string"))


def _prefixes(turns: DataFrame) -> DataFrame:
    """(conv_id, depth, a, b, before_a, before_b, bytes, last): the digest of every conversation's first ``depth`` turns.

    A beginning's digest is the XOR of hashes of its turns with their places,
    so the one before it needs no second look; the root's is zero.
    """
    def text(name: str) -> Column:
        return F.coalesce(F.col(name).cast("string"), F.lit(""))

    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "x", "y")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hashed = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.xxhash64(text("role"), text("text")).alias("x"),
        F.xxhash64(F.lit(1), text("text"), text("role")).alias("y"), F.octet_length(text("text")).alias("bytes"))
    return (hashed.withColumn("depth", F.row_number().over(order)).withColumn("last", F.lead("x").over(order).isNull())
            .withColumn("x", F.xxhash64("depth", "x", "y")).withColumn("y", F.xxhash64("y", "x", "depth"))
            .withColumn("a", F.bit_xor("x").over(so_far)).withColumn("b", F.bit_xor("y").over(so_far))
            .select("conv_id", "depth", "a", "b", F.col("a").bitwiseXOR(F.col("x")).alias("before_a"),
                    F.col("b").bitwiseXOR(F.col("y")).alias("before_b"), "bytes", "last"))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    Turns are ordered by ``turn``, null first; turns of one number come in a
    fixed order that follows from their contents.  A null role or text counts
    as empty.  Rows without conv_id are left out; other columns are ignored.
    ``conversations`` (conv_id) may name conversations that have no turns.

    The root has depth 0 and belongs to all conversations.  Columns: conv_id
    (the smallest member), depth, parent_conv_id (null for the root), n_convs,
    n_children, n_leaves (nodes without children in the subtree), saved_tokens
    (over the subtree, UTF-8 bytes of last turns that further members repeat)
    and ends_sha256, a digest of the members that end here.  Without any
    conversation there are no nodes.
    """
    spark = turns.sparkSession
    work_root(spark)
    path = new_run_dir(spark, "prefixes")
    _prefixes(turns).write.parquet(path)
    prefixes = spark.read.parquet(path)
    sketch = count_digests(prefixes, sketch_cells(prefixes.count()))

    # ``tail`` is the depth from which a conversation's beginnings occur once; null if none is proved to.
    once = F.when(_begin_once(spark, sketch)("a", "b"), F.col("depth"))
    path = new_run_dir(spark, "prefix-tails")
    (prefixes.withColumn("once", once).withColumn("tail", F.min("once").over(Window.partitionBy("conv_id"))).drop("once")
     .write.parquet(path))
    marked = spark.read.parquet(path)
    alone = marked.where("depth >= tail")

    # Every conversation has the root as its beginning of depth 0.
    zero, none = F.lit(0).cast("bigint"), F.lit(None).cast("bigint")
    root = [F.lit(0).alias("depth"), zero.alias("a"), zero.alias("b"), none.alias("before_a"), none.alias("before_b"),
            F.lit(0).alias("bytes")]
    begun = marked.where("depth = 1")
    shared = marked.where("tail IS NULL OR depth < tail").unionByName(
        begun.select("conv_id", *root, F.lit(False).alias("last"), "tail"))
    if conversations is not None:
        silent = conversations.where("conv_id IS NOT NULL").select("conv_id").distinct().join(begun, "conv_id", "left_anti")
        shared = shared.unionByName(silent.select("conv_id", *root, F.lit(True).alias("last"), F.lit(None).cast("int").alias("tail")))
    shared = shared.checkpoint()

    nodes = (shared.groupBy("a", "b", "depth")
             .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("bytes").alias("bytes"),
                  F.count_if("last").alias("n_ends"), F.max("before_a").alias("before_a"),
                  F.max("before_b").alias("before_b")).checkpoint())

    # A node's figures, at its smallest member: it is a child of the beginning before it, perhaps a leaf, and saves
    # what its further members repeat.
    weights = nodes.select("conv_id", "depth", F.lit(True).alias("is_node"),
                           (F.col("n_ends") == F.col("n_convs")).cast("int").alias("leaf"),
                           ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved"))
    deepest_first = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    own_tail = F.col("tail").isNotNull()
    passed = (shared.join(weights, ["conv_id", "depth"], "left")
              .withColumn("child", F.lag(F.coalesce("is_node", F.lit(False))).over(deepest_first))
              .withColumn("leaves", F.sum(F.coalesce("leaf", F.lit(0))).over(deepest_first) + own_tail.cast("int"))
              .withColumn("saved", F.sum(F.coalesce("saved", F.lit(0))).over(deepest_first))
              .withColumn("child", F.coalesce("child", own_tail).cast("int")))
    sums = passed.groupBy("a", "b", "depth").agg(
        F.sum("child").alias("n_children"), F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))
    ends = _ends_digest(shared.where("last").select("conv_id", "a", "b"))
    inner = (nodes.join(sums, ["a", "b", "depth"]).join(ends, ["a", "b"], "left")
             .select("conv_id", "depth", "before_a", "before_b", "n_convs", "n_children", "n_leaves", "saved_tokens",
                     F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256")))

    # Of a tail only the first node hangs on a shared one.
    figures = [F.lit(1).cast("bigint").alias("n_convs"), (~F.col("last")).cast("bigint").alias("n_children"),
               F.lit(1).cast("bigint").alias("n_leaves"), F.lit(0).cast("bigint").alias("saved_tokens"),
               F.when(F.col("last"), F.sha2(F.col("conv_id").cast("string"), 256)).otherwise(NO_ENDS).alias("ends_sha256")]
    tails = alone.where("depth > tail").select("conv_id", "depth", F.col("conv_id").alias("parent_conv_id"), *figures)
    heads = alone.where("depth = tail").select("conv_id", "depth", "before_a", "before_b", *figures)
    above = nodes.select(F.col("a").alias("before_a"), F.col("b").alias("before_b"), F.col("conv_id").alias("parent_conv_id"))
    hung = inner.union(heads).join(above, ["before_a", "before_b"], "left").select(tails.columns)
    return hung.union(tails).select(*[F.col(c) if c == "ends_sha256" else F.col(c).cast("bigint") for c in tails.columns])
