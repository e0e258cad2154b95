"""Partitioned Parquet sinks.

* ``ensure_table``: creates an empty partitioned table with a fixed schema.
* ``replace_period``: replaces one partition (a month) and nothing else; an
  empty result clears the month, and a rerun leaves the same rows.
* ``append_rows``: appends rows to a partitioned table (the alert outbox).
* ``replace_by_key``: replaces the rows of some keys inside the partitions
  they live in, staging the result through a checkpoint before it overwrites
  its own input.
* ``LoadAudit``: rows deleted and inserted by a load.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class LoadAudit:
    partition: str
    deleted: int
    inserted: int


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder in order; none if it doesn't exist."""
    fs, p = _fs(spark, path)
    return sorted(f.getPath().getName() for f in fs.listStatus(p)) if fs.exists(p) else []


def _value_text(v) -> str:
    if isinstance(v, dt.date):
        return v.isoformat()
    return str(v)


def partition_path(path: str, part_col: str, value) -> str:
    return f"{path.rstrip('/')}/{part_col}={_value_text(value)}"


def ensure_table(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Create the table folder with its schema if it does not exist yet."""
    if not path_exists(spark, path):
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(path)


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a partitioned table with its declared schema (partition column included)."""
    return spark.read.schema(schema).option("basePath", path).parquet(path)


def _data_columns(schema: T.StructType, part_col: str) -> list[str]:
    return [f.name for f in schema.fields if f.name != part_col]


def replace_period(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    schema: T.StructType,
    part_col: str,
    value,
) -> LoadAudit:
    """Replace partition ``part_col = value`` of the table at ``path`` with ``df``.

    Rows of ``df`` are cast to the table's types.  New files are staged and
    take the place of the old ones when all are written, so a load that stops
    midway leaves the old rows readable.  An empty ``df`` clears the partition;
    others are never touched.  Returns the rows deleted and inserted.
    """
    ensure_table(spark, path, schema)
    target = partition_path(path, part_col, value)
    deleted = 0
    if path_exists(spark, target):
        deleted = spark.read.schema(
            T.StructType([f for f in schema.fields if f.name != part_col])
        ).parquet(target).count()
    cols = _data_columns(schema, part_col)
    types = {f.name: f.dataType for f in schema.fields}
    out = df.select(*[F.col(c).cast(types[c]).alias(c) for c in cols])
    obs = Observation("load")
    (out.observe(obs, F.count(F.lit(1)).alias("rows")).withColumn(part_col, F.lit(value).cast(types[part_col]))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(part_col).parquet(path))
    inserted = int(obs.get.get("rows", 0)) if obs.get else 0
    if deleted and not inserted:
        spark.createDataFrame([], T.StructType([f for f in schema.fields if f.name != part_col])).write.mode(
            "overwrite").parquet(target)
    return LoadAudit(_value_text(value), deleted, inserted)


def append_rows(df: DataFrame, path: str, part_col: str) -> None:
    """Append rows to a table partitioned by ``part_col``."""
    df.write.mode("append").partitionBy(part_col).parquet(path)


def replace_by_key(
    spark: SparkSession,
    new: DataFrame,
    path: str,
    schema: T.StructType,
    keys: list[str],
    part_col: str,
) -> None:
    """Delete the rows whose ``keys`` appear in ``new`` and insert ``new``.

    Only the partitions ``new`` touches are rewritten.  The combined rows are
    checkpointed to the shared folder first, because they are computed from
    the very files they replace.
    """
    ensure_table(spark, path, schema)
    cols = [f.name for f in schema.fields]
    types = {f.name: f.dataType for f in schema.fields}
    new = new.select(*[F.col(c).cast(types[c]).alias(c) for c in cols])
    existing = read_partitioned(spark, path, schema)
    parts = new.select(part_col).distinct()
    kept = (
        existing.join(F.broadcast(parts), part_col, "left_semi")
        .join(new.select(*keys).distinct(), keys, "left_anti")
    )
    staged = kept.unionByName(new).checkpoint(eager=True)
    (
        staged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(part_col)
        .parquet(path)
    )
