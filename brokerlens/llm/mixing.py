"""Mixing documents to target shares of source, language and topic.

Iterative proportional fitting rakes the token weights of the cells (source,
language, topic) until every marginal has its target share.  Documents are
then drawn with their cell's probability, decided by a hash of the id, so
that a rerun draws the same ones.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brokerlens.llm.arrow_text import mix, words
from brokerlens.llm.native_text import read
from brokerlens.paths import work_root

FEATURES = 512
#: Cells up to this number are broadcast to the documents; more are joined by shuffling.
BROADCAST_CELLS = 50_000
#: Rounds of the fitting between two checkpoints.
ROUNDS_AT_ONCE = 4


def _features(block) -> np.ndarray:
    """Word counts by hash, damped, one row per text of length 1."""
    n = len(block.bounds) - 1
    place = block.rows() * FEATURES + (mix(block.hashes, 7) % np.uint64(FEATURES)).astype(np.int64)
    x = np.sqrt(np.bincount(place, minlength=n * FEATURES).reshape(n, FEATURES).astype(np.float32))
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


def fit_topics(docs: DataFrame, topics: int = 8, sample: int = 2000, rounds: int = 20) -> np.ndarray:
    """Topic centres by k-means on about ``sample`` documents, picked by a hash of their text."""
    total = docs.count()
    picked = docs.where("text IS NOT NULL").where(
        F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < min(1.0, sample / max(total, 1)) * 1_000_003)

    @F.arrow_udf("binary")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array([x.tobytes() for block in words(texts) for x in _features(block)], pa.binary())

    # Copies would weigh a topic by how often they were picked, so each text counts once.
    rows = picked.select(F.xxhash64("text").alias("k"), features("text").alias("x")).dropDuplicates(["k"]).orderBy("k")
    x = [np.frombuffer(r["x"], np.float32) for r in rows.limit(4 * sample).collect()]
    if not x:
        return np.zeros((1, FEATURES), dtype=np.float32)
    x = np.stack(x)
    centre = x.mean(axis=0)
    spread, rng = x - centre, np.random.default_rng(0)
    centres = [spread[0]]
    while len(centres) < min(topics, len(x)):
        # The next start is drawn by squared distance: far from the others, yet rarely a lone outlier.
        apart = np.min([((spread - c) ** 2).sum(axis=1) for c in centres], axis=0).astype(np.float64) + 1e-12
        centres.append(spread[rng.choice(len(x), p=apart / apart.sum())])
    c = np.stack(centres)
    for _ in range(rounds):
        nearest = (spread @ c.T - (c ** 2).sum(axis=1) / 2).argmax(axis=1)
        c = np.stack([spread[nearest == k].mean(axis=0) if (nearest == k).any() else c[k] for k in range(len(c))])
    return c + centre


def with_topic(docs: DataFrame, centres: np.ndarray) -> DataFrame:
    """``docs`` with ``topic``, the nearest centre, and ``n_tokens``, the number of words."""
    @F.arrow_udf("struct<topic:int,n_tokens:bigint>")
    def assign(texts: pa.Array) -> pa.Array:
        topic, tokens = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for block in words(texts):
            topic.append((_features(block) @ centres.T - (centres ** 2).sum(axis=1) / 2).argmax(axis=1))
            tokens.append(np.diff(block.bounds))
        return pa.StructArray.from_arrays([pa.array(np.concatenate(topic), pa.int32()),
                                           pa.array(np.concatenate(tokens), pa.int64())], ["topic", "n_tokens"])
    return docs.withColumn("_t", assign("text")).withColumns(
        {"topic": F.col("_t.topic"), "n_tokens": F.col("_t.n_tokens")}).drop("_t")


def tempered(power: float = 0.7) -> Callable[[DataFrame, str], DataFrame]:
    """Targets that raise each value's share of tokens to a power, so large values lose weight to small ones.

    The lower the power, the smaller the share of all tokens that can be drawn before small values run out.
    """
    def targets(cells: DataFrame, dimension: str) -> DataFrame:
        sums = cells.groupBy(dimension).agg(F.pow(F.sum("tokens").cast("double"), F.lit(power)).alias("_w"))
        return sums.select(dimension, (F.col("_w") / F.sum("_w").over(Window.partitionBy(F.lit(1)))).alias("target"))
    return targets


def _scaled(weight: str, most: str, target: str, group: str | None = None) -> Column:
    """``weight`` scaled so that each group sums to its target while no weight exceeds ``most``.

    Where a group falls short, only the weights that have room grow.
    """
    over = Window.partitionBy(F.col(group) if group else F.lit(1))
    w, t = F.col(weight), F.col(target)
    total, full = F.sum(w).over(over), F.sum(F.when(w >= F.col(most), w).otherwise(0.0)).over(over)
    factor = (F.when(total <= 0, 0.0).when(total >= t, t / total)
              .when(total > full, (t - full) / (total - full)).otherwise(1.0))
    return F.least(F.col(most), w * factor)


def rake(cells: DataFrame, targets: dict[str, DataFrame], keep: float = 0.0, rounds: int = 60,
         tolerance: float = 1e-3) -> DataFrame:
    """``cells`` with ``weight``: the fitted share of the tokens to draw.

    ``targets`` has a table (value, target) for each dimension; values
    without a target get none of the tokens.  ``keep`` is the share of all
    tokens that is to be drawn: no cell then gets more than it holds, a value
    with too few tokens is taken whole, and the others share the rest in
    proportion to their targets.  Rounds end when one moves less than
    ``tolerance`` of the weight, or after ``rounds``.
    """
    names, everything = list(targets), F.sum("tokens").over(Window.partitionBy(F.lit(1)))
    most = F.when(F.lit(keep) * everything > 0, F.col("tokens") / F.greatest(F.lit(keep) * everything, F.lit(1e-9)))
    cells = cells.withColumn("_most", F.coalesce(most, F.lit(float("inf")))).coalesce(1).checkpoint()
    for name, target in targets.items():
        held = cells.groupBy(name).agg(F.sum("_most").alias("_most"))
        goal = held.join(target.select(F.col(name).alias("_v"), F.col("target").cast("double").alias("_t")),
                         F.col(name).eqNullSafe(F.col("_v"))).withColumn("_all", F.lit(1.0)).coalesce(1)
        for _ in range(4 if keep else 0):
            goal = goal.withColumn("_t", _scaled("_t", "_most", "_all"))
        cells = cells.join(goal.select("_v", F.col("_t").alias(f"_{name}")), F.col(name).eqNullSafe(F.col("_v")),
                           "left").drop("_v").fillna(0.0, [f"_{name}"])
    cells = cells.withColumn("weight", F.least("_most", F.col("tokens").cast("double") / F.greatest(
        everything, F.lit(1)))).coalesce(1).checkpoint()
    for _ in range(0, rounds, ROUNDS_AT_ONCE):
        for _ in range(ROUNDS_AT_ONCE):
            cells = cells.withColumn("_before", F.col("weight"))
            for name in names:
                cells = cells.withColumn("weight", _scaled("weight", "_most", f"_{name}", name))
        cells = cells.coalesce(1).checkpoint()
        if (cells.agg(F.sum(F.abs(F.col("weight") - F.col("_before")))).first()[0] or 0) < tolerance:
            break
    return cells.drop("_most", "_before", *[f"_{n}" for n in names])


def draw(docs: DataFrame, dimensions: tuple[str, ...] = ("source", "lang", "topic"),
         targets: Callable[[DataFrame, str], DataFrame] | dict[str, DataFrame] | None = None,
         keep: float = 0.7, seed: int = 17) -> DataFrame:
    """Documents drawn to the target shares, with ``probability``.

    ``docs`` needs the dimensions and ``n_tokens``.  ``keep`` is the share of
    all tokens to draw; values and cells that have fewer tokens than their part
    of them are taken whole, and the others make up for it.  Null is a value of a dimension like any other.  Rows with
    equal doc_id and text are drawn together.  An empty table stays empty.
    """
    names = list(dimensions)
    cells = docs.groupBy(*names).agg(F.sum("n_tokens").alias("tokens")).checkpoint()
    if targets is None:
        targets = tempered()
    if callable(targets):
        targets = {n: targets(cells, n) for n in names}
    everything = F.sum("tokens").over(Window.partitionBy(F.lit(1)))
    rates = rake(cells, targets, keep).select(*[F.col(n).alias(f"_{n}") for n in names], F.when(
        F.col("tokens") > 0, F.least(F.lit(1.0), keep * F.col("weight") * everything / F.col("tokens")))
        .otherwise(1.0).alias("probability")).checkpoint()
    if rates.count() <= BROADCAST_CELLS:
        rates = F.broadcast(rates)
    on = reduce(lambda a, b: a & b, [F.col(n).eqNullSafe(F.col(f"_{n}")) for n in names])
    chance = F.pmod(F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), F.col("text")), F.lit(seed)),
                    F.lit(1 << 40)) / float(1 << 40)
    return docs.drop("probability").join(rates, on).drop(*[f"_{n}" for n in names]).where(chance < F.col("probability"))


def mix_documents(docs: DataFrame, topics: int = 8, keep: float = 0.7) -> DataFrame:
    """``docs`` drawn to tempered shares of source, language and learned topic.

    Adds ``topic``, ``n_tokens`` and ``probability``; columns of those names are replaced.
    """
    work_root(docs.sparkSession)
    return draw(with_topic(docs, fit_topics(docs, topics)), keep=keep)


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents drawn, with their cell and probability."""
    docs = read(spark, base_dir, "documents").select("doc_id", "text", "source", "lang")
    return mix_documents(docs).select("doc_id", "source", "lang", "topic", "n_tokens", "probability")
