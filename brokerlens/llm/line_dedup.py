"""Removal of lines that many documents repeat, by levelled sorted runs of line hashes.

Documents arrive in batches, the largest ids first.  A batch reduces its
lines to one row per line key, drops the keys that the stored runs have
already settled (an anti join), and adds the rest as a new sorted run.
When a level holds ``fanout`` runs they are merged into one run of the next
level, so a key is rewritten a logarithmic number of times and later batches
read few runs.  After the last batch the merged runs name every repeated
line and the document that keeps it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerlens.llm.native_text import SPACE, ascii_lower, read
from brokerlens.paths import new_run_dir


def line_hash(line: Column, min_chars: int) -> Column:
    """96-bit hash of the line's key; null when the key has fewer than ``min_chars`` code points.

    The key is the line without white space at its ends and with A-Z in lower case.
    """
    bare = F.btrim(line, F.lit(SPACE))
    key = ascii_lower(bare)
    return F.when(F.length(bare) >= min_chars, F.struct(F.xxhash64(key).alias("a"), F.hash(key).alias("b")))


class LineRuns:
    """Sorted runs of (line hash, number of documents, largest document id), kept by level."""

    def __init__(self, spark: SparkSession, path: str, min_docs: int = 3, fanout: int = 4):
        self.spark, self.path, self.min_docs, self.fanout = spark, path, min_docs, fanout
        self.levels: list[list[str]] = [[]]
        self._written = 0

    def _write(self, rows: DataFrame, level: int) -> None:
        name = f"{self.path}/level={level}-run={self._written}"
        self._written += 1
        rows.repartition("line").sortWithinPartitions("line").write.parquet(name)
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(name)

    def merged(self, names: list[str] | None = None) -> DataFrame:
        """One row per line over the given runs, or over all."""
        names = [n for level in self.levels for n in level] if names is None else names
        rows = self.spark.read.schema("line struct<a:bigint,b:int>, docs bigint, keeper bigint").parquet(*names)
        return rows.groupBy("line").agg(F.sum("docs").alias("docs"), F.max("keeper").alias("keeper"))

    def settled(self) -> DataFrame:
        return self.merged().where(F.col("docs") >= self.min_docs)

    def add(self, lines: DataFrame) -> None:
        """Add a batch of distinct (line, doc_id) rows whose ids lie below those of all earlier batches."""
        batch = lines.groupBy("line").agg(F.count("*").alias("docs"), F.max("doc_id").alias("keeper"))
        if self._written:
            batch = batch.join(self.settled().select("line"), "line", "left_anti")
        self._write(batch, 0)
        level = 0
        while len(self.levels[level]) >= self.fanout:
            names, self.levels[level] = self.levels[level], []
            self._write(self.merged(names), level + 1)
            level += 1


def drop_repeated_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3, batches: int = 4,
                        fanout: int = 3) -> DataFrame:
    """``docs`` with ``kept_text``, ``n_lines`` and ``n_dropped``, repeated lines removed from the text.

    A line whose key has at least ``min_chars`` code points and occurs in at
    least ``min_docs`` documents stays only in the document with the largest
    id that holds it.  Shorter lines always stay.  A null or empty text is
    one empty line.  Rows that share a doc_id count as one document; rows
    without a doc_id neither count nor lose lines.  An empty table gives an
    empty result.  The time for a text grows with its lines, however often
    they repeat.  Columns of the input that bear the names of the new ones
    are replaced.
    """
    spark = docs.sparkSession
    work = new_run_dir(spark, "line-runs")
    lines = F.split(F.coalesce("text", F.lit("")), "\n", -1)
    known = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    (cuts,) = known.agg(F.percentile_approx("doc_id", [i / batches for i in range(1, batches)], 1000)).first()
    batch = F.lit(0)
    for cut in cuts or []:
        batch = batch + (F.col("doc_id") <= cut).cast("int")
    # Different texts may share an id, so a line's place belongs to the id and the text.
    (known.select("doc_id", F.hash("text").alias("version"),
                  F.posexplode(F.transform(lines, lambda x: line_hash(x, min_chars))).alias("place", "line"))
     .where("line IS NOT NULL").withColumn("batch", batch).write.partitionBy("batch").parquet(f"{work}/lines"))
    stored = spark.read.schema("doc_id bigint, version int, place int, line struct<a:bigint,b:int>, batch int").parquet(
        f"{work}/lines")
    runs = LineRuns(spark, f"{work}/runs", min_docs, fanout)
    for i in range(len(cuts or []) + 1):
        runs.add(stored.where(F.col("batch") == i).select("doc_id", "line").distinct())
    dropped = (stored.join(runs.settled(), "line").where(F.col("doc_id") < F.col("keeper"))
               .groupBy(F.col("doc_id").alias("_id"), F.col("version").alias("_version"))
               .agg(F.collect_set("place").alias("_drop")))
    left = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), "_drop")
    return (docs.join(dropped, (F.col("doc_id").cast("bigint") == F.col("_id")) & (F.hash("text") == F.col("_version")), "left")
            .withColumn("_lines", lines)
            .withColumn("_kept", F.when(F.col("_drop").isNull(), F.col("_lines")).otherwise(
                F.transform(left, lambda i: F.get("_lines", i))))
            .withColumns({"n_lines": F.size("_lines").cast("bigint"),
                          "n_dropped": (F.size("_lines") - F.size("_kept")).cast("bigint"),
                          "kept_text": F.array_join("_kept", "\n")})
            .drop("_id", "_version", "_drop", "_lines", "_kept"))


def deduplicated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line counts and a digest of the remaining text for every document."""
    docs = read(spark, base_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped",
                                            F.sha2("kept_text", 256).alias("kept_sha256"))
