"""Streaming upsert of month-end proposal snapshots into a latest-state table.

The table keeps one row per key (system, line, proposal, quote; NULLs equal)
and snapshot, partitioned by snapshot: the one with the greatest supplement
time, then state and supplement (NULLs lowest).  Each micro-batch merges its
proposal documents with the stored rows of its own snapshots by that rule and
rewrites only those partitions.  The rule is a maximum, so the result does not
depend on arrival order or batch sizes and a replayed batch changes nothing.
Readers take each key's newest snapshot.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brokerlens.operators.relational import pick_greatest
from brokerlens.sinks.parquet import path_exists
from brokerlens.sources.tables import SCHEMAS

KEY = ["system_code", "line_code", "proposal_no", "quote_no"]
ORDER = ["snapshot_sk", "supplement_issued_at", "proposal_state_sk", "supplement_sk"]
STATE_SCHEMA = T.StructType([f for f in SCHEMAS["proposal_fact"].fields if f.name in KEY + ORDER])


class ProposalStateStream:
    def __init__(self, spark: SparkSession, root: str, dims: DataFrame):
        self.spark = spark
        root = root.rstrip("/")
        self.path = f"{root}/state"
        self.checkpoint = f"{root}/_checkpoint"
        self.dims = dims

    def stored(self) -> DataFrame:
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], STATE_SCHEMA)
        return self.spark.read.schema(STATE_SCHEMA).option("basePath", self.path).parquet(self.path)

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        docs = F.broadcast(self.dims.where((F.col("dim_name") == "parametro") & (F.col("name") == "PROPUESTA"))
                           .select(F.col("sk").alias("document_sk")))
        rows = batch.join(docs, "document_sk", "left_semi").select(*KEY, *ORDER)
        # A batch holds few snapshots; as literals they prune the stored table to those partitions.
        snapshots = [r.snapshot_sk for r in rows.select("snapshot_sk").distinct().collect()]
        touched = reduce(lambda a, b: a | b, [F.col("snapshot_sk").eqNullSafe(F.lit(s)) for s in snapshots], F.lit(False))
        old = self.stored().where(touched)
        merged = pick_greatest(old.unionByName(rows), [*KEY, "snapshot_sk"], ORDER[1:]).checkpoint(eager=True)
        (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("snapshot_sk").parquet(self.path))

    def start(self, stream: DataFrame):
        return (stream.writeStream.foreachBatch(self.process_batch)
                .option("checkpointLocation", self.checkpoint).trigger(availableNow=True).start())

    def latest(self) -> DataFrame:
        states = F.broadcast(self.dims.where(F.col("dim_name") == "estado").select(
            F.col("sk").alias("proposal_state_sk"), F.col("name").alias("state")))
        return pick_greatest(self.stored(), KEY, ORDER).join(states, "proposal_state_sk", "left").select(
            *KEY, "snapshot_sk", "supplement_issued_at", "state")


def latest_proposal_state(proposal_fact: DataFrame, dims: DataFrame) -> DataFrame:
    """The same rule applied to the whole table at once (the batch equivalent)."""
    docs = F.broadcast(dims.where((F.col("dim_name") == "parametro") & (F.col("name") == "PROPUESTA"))
                       .select(F.col("sk").alias("document_sk")))
    rows = proposal_fact.join(docs, "document_sk", "left_semi").select(*KEY, *ORDER)
    states = F.broadcast(dims.where(F.col("dim_name") == "estado").select(
        F.col("sk").alias("proposal_state_sk"), F.col("name").alias("state")))
    return pick_greatest(rows, KEY, ORDER).join(states, "proposal_state_sk", "left").select(
        *KEY, "snapshot_sk", "supplement_issued_at", "state")


def proposal_source(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    return (spark.readStream.schema(SCHEMAS["proposal_fact"]).option("maxFilesPerTrigger", files_per_batch)
            .parquet(landing_dir))
