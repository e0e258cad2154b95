"""Sketch-based reports that stay cheap over the whole daily history.

* ``approx_quoting_groups``: HyperLogLog++ distinct count of broker groups that
  quoted, per advisor and month (relative standard deviation under 1%).
* ``approx_ticket_quantiles``: median and 90th percentile of the new-policy
  ticket per territory with Spark's percentile sketch (rank error 1/10000).
* ``heavy_quoting_brokers``: brokers whose share of all quote effort is large.
  Per-broker sums combine map-side, so the pass shuffles at most one partial
  row per broker and task; the listing threshold sits halfway between the
  share that must be listed and the share that must not.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerlens import defaults
from brokerlens.sources.tables import Tables

HLL_LOG_SIZE = 14
QUANTILE_ACCURACY = 10000
MUST_LIST_SHARE = 0.01
MUST_NOT_LIST_SHARE = 0.005


def approx_quoting_groups(daily_quotes: DataFrame, log_size: int = HLL_LOG_SIZE) -> DataFrame:
    rows = daily_quotes.where(F.col("effort_quotes") > 0)
    return rows.groupBy("advisor_code", F.trunc("quote_date", "month").alias("bucket")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("tax_root", log_size)).cast("double").alias("groups_estimate"))


def approx_ticket_quantiles(premium_monthly: DataFrame, as_of: dt.date,
                            accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    m = as_of.replace(day=1)
    rows = premium_monthly.where((F.col("ref_month") == F.lit(m)) & (F.col("policies_new_policy") > 0)
                                 & F.col("premium_new_policy").isNotNull())
    v = (F.col("premium_new_policy").cast("double") / F.col("policies_new_policy")).alias("v")
    g = rows.select("territory_code", v).groupBy("territory_code").agg(
        F.count(F.lit(1)).alias("n_values"),
        F.percentile_approx("v", [0.5, 0.9], accuracy).alias("q"))
    return g.select("territory_code", "n_values", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def heavy_quoting_brokers(daily_quotes: DataFrame) -> DataFrame:
    per = daily_quotes.groupBy("broker_id").agg(F.sum("effort_quotes").alias("s"))
    total = per.agg(F.sum("s").alias("t")).scalar()
    share = (F.col("s") / total).alias("share_estimate")
    cut = (MUST_LIST_SHARE + MUST_NOT_LIST_SHARE) / 2
    return per.where(F.col("s").isNotNull()).select("broker_id", share).where(F.col("share_estimate") >= cut)


def approx_quoting_groups_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_quoting_groups(Tables(spark, base_dir).daily_quotes)


def approx_ticket_quantiles_job(spark, base_dir, as_of=defaults.AS_OF):
    return approx_ticket_quantiles(Tables(spark, base_dir).premium_monthly, as_of)


def heavy_quoting_brokers_job(spark, base_dir):
    return heavy_quoting_brokers(Tables(spark, base_dir).daily_quotes)
