"""Fact rows that arrive after the attainment mart was built.

One late row can touch many mart months, because every month of the mart looks
back on others.  ``mart_restatement_plan`` says which months are out of date;
``MonthSums`` keeps the mart's sums per key and month and takes late rows in
without a rebuild, listing each figure they change.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brokerlens import defaults
from brokerlens.functions.calendar import comparison_months, months_between_ends, ntz
from brokerlens.paths import new_run_dir, work_root
from brokerlens.plans.attainment import KEY, keyed
from brokerlens.sinks.parquet import path_exists, read_partitioned, replace_by_key
from brokerlens.sources.tables import MONEY, Tables

#: Rows loaded from this moment on count as late where a run names no other.
LATE_SINCE = dt.datetime(2025, 7, 6)


def _mart_months(rows: DataFrame) -> DataFrame:
    """One ``mart_month`` for every month from the rows' first ``ref_month`` to their last."""
    ends = rows.agg(F.min("ref_month").alias("a"), F.max("ref_month").alias("b")).where("a IS NOT NULL")
    return ends.select(F.explode(months_between_ends("a", "b")).alias("mart_month"))


def mart_restatement_plan(premium_monthly: DataFrame, quotes_monthly: DataFrame,
                          close_days: int = defaults.CLOSE_DAYS) -> DataFrame:
    """For each mart month the rows that it looks at and that arrived after it was built.

    A month counts as built ``close_days`` days after its end.  Rows are summed
    per month and day of loading first; only those few sums meet the calendar.
    """
    money = F.lit(0).cast("decimal(18,2)")
    loads = (premium_monthly.select("ref_month", "loaded_at", F.lit(1).alias("premium"), F.lit(0).alias("quote"),
                                    F.col("premium_total").alias("amount"))
             .unionByName(quotes_monthly.select("ref_month", "loaded_at", F.lit(0).alias("premium"),
                                                F.lit(1).alias("quote"), money.alias("amount")))
             .groupBy("ref_month", F.to_date("loaded_at").alias("loaded"))
             .agg(F.sum("premium").alias("premium"), F.sum("quote").alias("quote"), F.sum("amount").alias("amount")))
    months = _mart_months(loads)
    feeds = comparison_months(months).select("mart_month", "ref_month").distinct()
    late = (loads.join(feeds, "ref_month")
            .where(F.col("loaded") > F.date_add(F.last_day("mart_month"), close_days)).groupBy("mart_month")
            .agg(F.sum("premium").alias("p"), F.sum("quote").alias("q"), F.sum("amount").alias("amount")))
    return months.join(late, "mart_month", "left").select(
        "mart_month", F.coalesce("p", F.lit(0)).cast("bigint").alias("premium_rows"),
        F.coalesce("q", F.lit(0)).cast("bigint").alias("quote_rows"),
        F.coalesce("amount", F.lit(0)).cast("decimal(18,2)").alias("premium_restated"),
        F.col("p").isNotNull().alias("rebuild"))


class MonthSums:
    """Stored sums of premium and quotes per key and month, updated by change.

    ``key`` is the text of a row's broker, line and sector; unlike them it is
    never null, so it can be joined on.
    ``taken_until`` of a row is the moment up to which loads are in its sums.
    An update that stopped halfway is simply repeated: rows that it had already
    renewed are recognised and not added to again.
    """

    SCHEMA = T.StructType([
        T.StructField("key", T.StringType()), T.StructField("broker_id", T.LongType()), T.StructField("line_key", T.StringType()),
        T.StructField("sector_key", T.StringType()), T.StructField("premium", MONEY), T.StructField("quotes", T.LongType()),
        T.StructField("taken_until", T.TimestampNTZType()), T.StructField("ref_month", T.DateType())])

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.sums_path, self.loads_path = spark, f"{path.rstrip('/')}/sums", f"{path.rstrip('/')}/loads"

    def sums(self) -> DataFrame:
        return read_partitioned(self.spark, self.sums_path, self.SCHEMA)

    def taken_until(self) -> dt.datetime | None:
        """Loads before this moment are stored; None before the first build."""
        if not path_exists(self.spark, self.loads_path):
            return None
        return self.spark.read.parquet(self.loads_path).agg(F.max("taken_until")).first()[0]

    def _completed(self, until: dt.datetime) -> None:
        self.spark.range(1).select(ntz(until).alias("taken_until")).write.mode("append").parquet(self.loads_path)

    @staticmethod
    def _rows(t: Tables) -> DataFrame:
        premium = keyed(t.premium_monthly).select(*KEY, "ref_month", "loaded_at", F.col("premium_total").alias("premium"),
                                                  F.lit(0).alias("quotes"))
        quotes = keyed(t.quotes_monthly).select(*KEY, "ref_month", "loaded_at", F.lit(0).cast(MONEY).alias("premium"),
                                                F.col("quotes_net").alias("quotes"))
        return premium.unionByName(quotes).withColumn("key", F.to_json(F.struct(*KEY)))

    @staticmethod
    def _sum(rows: DataFrame) -> DataFrame:
        return rows.groupBy("key", *KEY, "ref_month").agg(
            F.coalesce(F.sum("premium"), F.lit(0)).cast(MONEY).alias("premium"),
            F.coalesce(F.sum("quotes"), F.lit(0)).cast("bigint").alias("quotes"))

    def build(self, t: Tables, before: dt.datetime) -> None:
        """Store the sums of all rows loaded before a moment."""
        rows = self._sum(self._rows(t).where(F.col("loaded_at") < ntz(before)))
        (rows.withColumn("taken_until", ntz(before)).repartition("ref_month").write.mode("overwrite")
         .partitionBy("ref_month").parquet(self.sums_path))
        self._completed(before)

    def take_in(self, t: Tables) -> DataFrame:
        """Add the rows loaded since the last time and return every mart figure they touch, before and after.

        Only months with late rows are rewritten, and in them only the sums of
        keys with late rows change.  Nothing late gives no rows.
        """
        since = self.taken_until()
        late_rows = self._rows(t).where(F.col("loaded_at") >= ntz(since))
        last = late_rows.agg(F.max("loaded_at")).first()[0]
        until = since if last is None else last + dt.timedelta(microseconds=1)
        late = self._sum(late_rows).select("key", *KEY, "ref_month", F.col("premium").alias("more_premium"),
                                           F.col("quotes").alias("more_quotes"), F.lit(True).alias("late")).checkpoint()
        stored = self.sums()
        of_keys = stored.join(late.select("key").distinct(), "key", "left_semi")
        # Stored and late sums of a key and month are one row each, so a grouping pairs them.
        months = (of_keys.withColumns({"more_premium": F.lit(None).cast(MONEY), "more_quotes": F.lit(None).cast("bigint"),
                                       "late": F.lit(False)})
                  .unionByName(late, allowMissingColumns=True).groupBy("key", *KEY, "ref_month")
                  .agg(*[F.coalesce(F.sum(c), F.lit(0)).cast(kind).alias(c) for c, kind in (
                      ("premium", MONEY), ("quotes", "bigint"), ("more_premium", MONEY), ("more_quotes", "bigint"))],
                      F.max("taken_until").alias("taken_until"), F.max("late").alias("late")))
        renewed = F.coalesce(F.col("taken_until") >= ntz(until), F.lit(False)) & F.col("late")
        for c in ("premium", "quotes"):
            months = months.withColumn(f"{c}_before", F.when(renewed, F.col(c) - F.col(f"more_{c}")).otherwise(F.col(c)))
            months = months.withColumn(f"{c}_after", F.col(f"{c}_before") + F.col(f"more_{c}"))
        months = months.checkpoint()

        marts = comparison_months(_mart_months(stored.where(F.col("taken_until") <= ntz(since)))).checkpoint()
        figures = (months.join(F.broadcast(marts), "ref_month").groupBy("mart_month", *KEY, "period")
                   .agg(*[F.sum(f"{c}_{when}").cast(kind).alias(f"{c}_{when}") for c, kind in (("premium", MONEY), ("quotes", "bigint"))
                          for when in ("before", "after")], F.max("late").alias("late"))
                   .where("late").drop("late").checkpoint())
        if last is not None:
            new = months.where("late").select("key", *KEY, F.col("premium_after").alias("premium"), F.col("quotes_after").alias("quotes"),
                                              ntz(until).alias("taken_until"), "ref_month")
            replace_by_key(self.spark, new, self.sums_path, self.SCHEMA, ["key", "ref_month"], "ref_month")
            self._completed(until)
        return figures


def mart_restatement_plan_job(spark: SparkSession, base_dir: str, close_days: int = defaults.CLOSE_DAYS) -> DataFrame:
    t = Tables(spark, base_dir)
    return mart_restatement_plan(t.premium_monthly, t.quotes_monthly, close_days)


def mart_late_refresh_job(spark: SparkSession, base_dir: str, since: dt.datetime = LATE_SINCE,
                          path: str | None = None) -> DataFrame:
    """Figures touched by rows loaded since the stored sums at ``path`` were last updated, or since ``since``."""
    work_root(spark)
    t = Tables(spark, base_dir)
    store = MonthSums(spark, path or new_run_dir(spark, "month-sums"))
    if store.taken_until() is None:
        store.build(t, since)
    return store.take_in(t)
