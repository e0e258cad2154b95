"""Documents made ready for training, stage by stage.

Each stage takes all that its predecessor kept and returns the same columns;
the last adds the shard.  Between stages the rows are written as Parquet, so
a lost executor costs a reread and not the stages before.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerlens.llm import decontamination, mixing, quality_rules, sharding, similarity_join
from brokerlens.llm.native_text import read
from brokerlens.paths import new_run_dir

#: Up to this many ids are broadcast, which spares a shuffle of all texts; more are joined by shuffling.
BROADCAST_IDS = 2_000_000
#: The columns of documents that the operators read.
READ = ("doc_id", "text", "source", "lang")


def kept_rows(docs: DataFrame, stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows that a stage leaves, with the columns of ``docs`` as they were.

    Columns that no operator reads are hidden from it under other names, so
    none of them is mistaken for a column that the operator adds.
    """
    names = {c: c if c in READ else f"_own_{i}" for i, c in enumerate(docs.columns)}
    return stage(docs.withColumnsRenamed(names)).select(*[F.col(n).alias(c) for c, n in names.items()])


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject.

    Null and empty texts are rejected; repeated rows are judged alike.
    """
    labels = read(spark, sf_dir, "labels")
    return kept_rows(docs, lambda d: quality_rules.judge(quality_rules.measure(d), labels).where("kept"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that are near copies of each other keep one: the smallest id, and of its texts the smallest hash.

    A row is known by its id and its text, so different texts that share an id
    are judged apart.  Of rows equal in both one stays, always the same.  Rows
    without an id all stay, and so do null and empty texts of different ids.
    """
    text_hash = F.xxhash64("text")
    name = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", text_hash.alias("_text")))
    classes = similarity_join.near_duplicates(docs.select(name.alias("doc_id"), "text"))
    marked = (classes.groupBy("doc_id").agg(F.max(F.col("class_id") != F.col("doc_id")).alias("copy"), F.count("*").alias("n"))
              .where("copy OR n > 1").select("doc_id.*", "copy").checkpoint())
    few = marked.count() <= BROADCAST_IDS

    def without(rows: DataFrame) -> DataFrame:
        ids = marked.select("doc_id", "_text")
        return rows.withColumn("_text", text_hash).join(F.broadcast(ids) if few else ids, ["doc_id", "_text"], "left_anti")

    def one_of_each(rows: DataFrame) -> DataFrame:
        repeated = rows.withColumn("_text", text_hash).join(marked.where("NOT copy"), ["doc_id", "_text"], "left_semi")
        first = F.min(F.struct(F.xxhash64(*rows.columns).alias("_row"), *rows.columns)).alias("_first")
        return repeated.groupBy("doc_id", "_text").agg(first).select("_first.*")

    single = kept_rows(docs, without)
    if marked.where("NOT copy").isEmpty():
        return single
    return single.unionByName(kept_rows(docs, one_of_each))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a passage of the benchmark."""
    benchmark = read(spark, sf_dir, "benchmark")
    return kept_rows(docs, lambda d: decontamination.mark_leaks(d, benchmark).where("size(leaks) = 0"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw documents to the target shares of source, language and topic."""
    return kept_rows(docs, mixing.mix_documents)


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's shard."""
    return sharding.place(docs, sharding.shard_names())


STAGES = [
    ("quality rules", keep_good_quality),
    ("near duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = read(spark, sf_dir, "documents")
    work = new_run_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{work}/{i}")
        docs = spark.read.parquet(f"{work}/{i}")
    return docs
