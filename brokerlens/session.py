"""Spark settings the jobs are written for, and a session builder that applies them.

The jobs leave join and partition choices to Catalyst and adaptive query
execution; these settings give AQE room to coalesce small shuffles, split
skewed partitions and broadcast only sides it has measured.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Cluster defaults for inputs of many terabytes.  Shuffle partitions are an upper
# bound: AQE coalesces them to the advisory size at run time.
CLUSTER_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Intermediates stored by checkpoint() are deleted once no job refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

# Single-machine runs: few partitions, same behaviour otherwise.
LOCAL_CONF = {**CLUSTER_CONF, "spark.sql.shuffle.partitions": "16",
              "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64m"}


def build_session(app: str = "brokerlens", master: str | None = None,
                  overrides: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings above (local ones when ``master`` starts with ``local``)."""
    b = SparkSession.builder.appName(app)
    conf = LOCAL_CONF if master and master.startswith("local") else CLUSTER_CONF
    if master:
        b = b.master(master)
    for k, v in {**conf, **(overrides or {})}.items():
        b = b.config(k, v)
    return b.getOrCreate()
