"""Streaming intake of daily quotes and the state kept from it.

``DailyQuoteStream`` consumes a stream of daily quote rows (any order, any
batch size) with ``foreachBatch`` and keeps three stores:

* ``rows``: every distinct row exactly once, partitioned by ``ref_date``.  A
  batch is reduced to its distinct rows and EXCEPT-ed against the stored rows
  of the dates it touches, so a row delivered again (or a batch replayed
  after a restart) is never added twice, and a late row simply lands in its
  own date partition: nothing is dropped for lateness.
* ``month_totals``: effort and row count per (tax_root, advisor_code, quote
  month), kept as one subtotal per month of ``ref_date``.  The months a batch
  touches are recomputed from their partitions of ``rows`` and overwritten,
  which is exact and idempotent under replay; readers add the subtotals up.
* ``silence``: per broker, its last day with quotes, last day seen and newest
  reference date, merged with ``max`` (idempotent, order-free) into hash
  buckets, so a batch rewrites only the buckets of the brokers it carries.

Progress lives in the Structured Streaming checkpoint; each store is written
by plain Parquet jobs, so a restart from the checkpoint replays at most the
batch that was in flight, with the same result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brokerlens.sinks.parquet import path_exists
from brokerlens.sources.tables import SCHEMAS

ROW_SCHEMA = SCHEMAS["daily_quotes"]
TOTALS_SCHEMA = T.StructType([
    T.StructField("tax_root", T.StringType()), T.StructField("advisor_code", T.StringType()),
    T.StructField("effort", T.LongType()), T.StructField("row_count", T.LongType()),
    T.StructField("bucket", T.DateType()), T.StructField("ref_month", T.DateType()),
])
SILENCE_SCHEMA = T.StructType([
    T.StructField("broker_id", T.LongType()), T.StructField("last_active_date", T.DateType()),
    T.StructField("last_seen_date", T.DateType()), T.StructField("max_ref_date", T.DateType()),
    T.StructField("broker_bucket", T.IntegerType()),
])
# Hash buckets of the per-broker silence table; a batch rewrites only the buckets it touches.
SILENCE_BUCKETS = 64


class DailyQuoteStream:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        root = root.rstrip("/")
        self.rows_path = f"{root}/rows"
        self.totals_path = f"{root}/month_totals"
        self.silence_path = f"{root}/silence"
        self.checkpoint = f"{root}/_checkpoint"

    # ---------------------------------------------------------------- readers

    def rows(self) -> DataFrame:
        if not path_exists(self.spark, self.rows_path):
            return self.spark.createDataFrame([], ROW_SCHEMA)
        df = self.spark.read.schema(ROW_SCHEMA).option("basePath", self.rows_path).parquet(self.rows_path)
        return df.select(*[f.name for f in ROW_SCHEMA.fields])

    def month_totals(self) -> DataFrame:
        if not path_exists(self.spark, self.totals_path):
            df = self.spark.createDataFrame([], TOTALS_SCHEMA)
        else:
            df = self.spark.read.schema(TOTALS_SCHEMA).option("basePath", self.totals_path).parquet(self.totals_path)
        return df.groupBy("tax_root", "advisor_code", "bucket").agg(
            F.sum("effort").alias("effort"), F.sum("row_count").alias("row_count"))

    def silence_state(self) -> DataFrame:
        if not path_exists(self.spark, self.silence_path):
            return self.spark.createDataFrame([], SILENCE_SCHEMA)
        return self.spark.read.schema(SILENCE_SCHEMA).option("basePath", self.silence_path).parquet(
            self.silence_path)

    def broker_silence(self) -> DataFrame:
        s = self.silence_state()
        newest = s.agg(F.max("max_ref_date").alias("d")).scalar()
        return s.select("broker_id", "last_active_date", "last_seen_date",
                        F.datediff(newest, F.col("last_active_date")).cast("int").alias("days_silent"))

    # ---------------------------------------------------------------- batches

    def _add_rows(self, batch: DataFrame) -> None:
        distinct = batch.select(*[f.name for f in ROW_SCHEMA.fields]).distinct()
        # A batch touches few reference dates; as literals they prune the stored table to those partitions.
        dates = [r.ref_date for r in distinct.select("ref_date").distinct().collect()]
        touched = F.col("ref_date").isin([d for d in dates if d is not None])
        if None in dates:
            touched = touched | F.col("ref_date").isNull()
        new = distinct.subtract(self.rows().where(touched)).checkpoint(eager=True)
        # Clustered by date, each date gets few files; adaptive execution splits a large date.
        (new.hint("rebalance", F.col("ref_date")).write.mode("append").partitionBy("ref_date")
         .parquet(self.rows_path))

    def _update_totals(self, batch: DataFrame) -> None:
        months = [r.m for r in batch.select(F.trunc("ref_date", "month").alias("m")).distinct().collect()]
        touched = reduce(lambda a, b: a | b, [
            F.col("ref_date").isNull() if m is None else F.col("ref_date").between(F.lit(m), F.last_day(F.lit(m)))
            for m in months], F.lit(False))
        totals = self.rows().where(touched).groupBy(
            F.trunc("ref_date", "month").alias("ref_month"), "tax_root", "advisor_code",
            F.trunc("quote_date", "month").alias("bucket")).agg(
            F.coalesce(F.sum("effort_quotes"), F.lit(0)).cast("long").alias("effort"),
            F.count(F.lit(1)).alias("row_count"))
        (totals.select(*[f.name for f in TOTALS_SCHEMA.fields]).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("ref_month").parquet(self.totals_path))

    def _update_silence(self, batch: DataFrame) -> None:
        bucket = F.pmod(F.xxhash64("broker_id"), F.lit(SILENCE_BUCKETS)).cast("int")
        part = batch.groupBy("broker_id").agg(
            F.max(F.when(F.col("effort_quotes") > 0, F.col("quote_date"))).alias("last_active_date"),
            F.max("quote_date").alias("last_seen_date"), F.max("ref_date").alias("max_ref_date")
        ).withColumn("broker_bucket", bucket)
        touched = F.broadcast(part.select("broker_bucket").distinct())
        old = self.silence_state().join(touched, "broker_bucket", "left_semi")
        merged = old.unionByName(part).groupBy("broker_id", "broker_bucket").agg(
            F.max("last_active_date").alias("last_active_date"), F.max("last_seen_date").alias("last_seen_date"),
            F.max("max_ref_date").alias("max_ref_date")).checkpoint(eager=True)
        (merged.select(*[f.name for f in SILENCE_SCHEMA.fields]).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("broker_bucket").parquet(self.silence_path))

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            self._add_rows(batch)
            self._update_totals(batch)
            self._update_silence(batch)
        finally:
            batch.unpersist()

    def start(self, stream: DataFrame, available_now: bool = True):
        """Start consuming ``stream``; with ``available_now`` it stops once caught up."""
        w = stream.writeStream.foreachBatch(self.process_batch).option("checkpointLocation", self.checkpoint)
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
        return w.start()


def daily_quote_source(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """A stream over Parquet files of daily quote rows dropped into ``landing_dir``."""
    return (spark.readStream.schema(ROW_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
            .parquet(landing_dir))
