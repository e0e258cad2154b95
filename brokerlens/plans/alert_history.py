"""What the inactivity alert reported, or would have reported, on past days.

A run on some morning knows only the quotes loaded before that day.  Instead
of one run per day, all days are worked out in one pass: quotes are summed per
broker group, month and the first morning that knew them, and a running total
tells from which morning to which a group stood at zero.  Only groups that
stood at zero are then looked at more closely, so the cost follows what is
reported, not the number of days.

* ``zero_groups_by_day``: the alert's groups without quotes on each run day.
* ``alert_response_report``: how many reported groups quoted again soon.
* ``update_inactivity_history``: the alert's full summary for each business day,
  stored day by day; a later run adds only new days.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brokerlens import defaults
from brokerlens.functions.calendar import MON_FRI
from brokerlens.functions.exprs import month_label, safe_ratio
from brokerlens.paths import new_run_dir, work_root
from brokerlens.plans.alerts import DATA_LAG_DAYS, GROUP, WATCHED_CLASSES
from brokerlens.sinks.parquet import path_exists
from brokerlens.sources.tables import Tables, read_table

#: Days within which a reported group that quotes again counts as a response.
RESPONSE_DAYS = 14

DAY_SCHEMA = T.StructType([
    T.StructField("run_date", T.DateType()), T.StructField("tax_root", T.StringType()),
    T.StructField("broker_id", T.LongType()), T.StructField("broker_name", T.StringType()),
    T.StructField("advisor_code", T.StringType()), T.StructField("quotes_current", T.LongType()),
    T.StructField("avg_quotes", T.LongType()), T.StructField("peak_month", T.DateType()),
    T.StructField("peak_quotes", T.LongType()), T.StructField("prev_month_label", T.StringType()),
    T.StructField("prev_quotes", T.LongType()),
])
COMPLETED_SCHEMA = T.StructType([T.StructField("run_date", T.DateType()), T.StructField("part", T.StringType())])


def _first_morning(loaded_at: str) -> Column:
    """The first day whose midnight lies after the load."""
    return F.date_add(F.to_date(loaded_at), 1)


def with_run_months(days: DataFrame) -> DataFrame:
    """``run_date`` with the month it falls in and the month whose quotes its alert looks at."""
    return days.select("run_date", F.trunc("run_date", "month").alias("run_month"),
                       F.trunc(F.date_sub("run_date", DATA_LAG_DAYS), "month").alias("bucket"))


def eligible_by_month(t: Tables, months: DataFrame) -> DataFrame:
    """(run_month, broker_id): the brokers that an alert in each month watches.

    Each month goes by the newest hierarchy snapshot that is not after it.
    """
    snapshots = t.hierarchy_history.select(F.col("snapshot_month").alias("run_month"), F.lit(False).alias("asked"),
                                           "snapshot_month").distinct()
    calendar = months.select("run_month", F.lit(True).alias("asked"), F.lit(None).cast("date").alias("snapshot_month"))
    newest = calendar.distinct().union(snapshots).withColumn(
        "snapshot_month", F.max("snapshot_month").over(Window.orderBy("run_month")))  # a row or two for each month
    advisors = t.app_users.where("active = 1").select(F.col("tax_id").alias("advisor_code")).distinct()
    watched = t.broker_classes.where(F.col("auto_class").isin(list(WATCHED_CLASSES))).select("broker_id").distinct()
    current = (t.hierarchy_history.select("snapshot_month", "broker_id", "advisor_code")
               .join(F.broadcast(advisors), "advisor_code", "left_semi").select("snapshot_month", "broker_id").distinct()
               .join(watched, "broker_id", "left_semi"))
    return newest.where("asked").join(current, "snapshot_month").select("run_month", "broker_id")


def zero_groups_by_day(t: Tables, days: DataFrame, eligible: DataFrame) -> DataFrame:
    """Broker groups whose quotes of the alert's month add up to zero, for each day of ``days`` (run_date).

    Equal to a separate alert run per day on the rows loaded before that day.
    ``eligible`` comes from ``eligible_by_month``.
    """
    known = t.daily_quotes.groupBy(*GROUP, "broker_id", F.trunc("quote_date", "month").alias("bucket"),
                                   _first_morning("loaded_at").alias("since")).agg(
        F.max("broker_name").alias("broker_name"), F.sum("effort_quotes").alias("effort"),
        F.count("effort_quotes").alias("n"))
    # A month's quotes serve the runs of that month and of the first days of the next.
    month = F.explode(F.array(F.col("bucket"), F.add_months("bucket", 1))).alias("run_month")
    groups = known.select("*", month).join(eligible, ["run_month", "broker_id"], "left_semi").groupBy(
        "run_month", "bucket", *GROUP, "since").agg(
        F.max("broker_id").alias("broker_id"), F.max("broker_name").alias("broker_name"),
        F.sum("effort").alias("effort"), F.sum("n").alias("n"))
    order = Window.partitionBy("run_month", "bucket", *GROUP).orderBy("since")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    zero = groups.select(
        "run_month", "bucket", *GROUP, "since", F.lead("since").over(order).alias("until"),
        F.max("broker_id").over(so_far).alias("broker_id"), F.max("broker_name").over(so_far).alias("broker_name"),
        F.sum("effort").over(so_far).alias("effort"), F.sum("n").over(so_far).alias("n")).where("effort = 0 AND n > 0")
    dates = with_run_months(days).groupBy("run_month", "bucket").agg(F.collect_set("run_date").alias("dates"))
    # At most a month's days for each pair of months, so the calendar is small at any size of the facts.
    return (zero.join(F.broadcast(dates), ["run_month", "bucket"])
            .select("*", F.explode("dates").alias("run_date"))
            .where("run_date >= since AND (until IS NULL OR run_date < until)")
            .select("run_date", *GROUP, "broker_id", "broker_name"))


def alert_response_report(t: Tables, alert_id: int = defaults.ALERT_ID, days: int = RESPONSE_DAYS) -> DataFrame:
    """For each day the alert was sent: recipients, reported groups, and those that quoted again within ``days`` days."""
    sent = t.publications.where(F.col("alert_id") == alert_id).select(
        F.to_date("reference_at").alias("run_date"), "user_id").distinct()
    told = sent.join(F.broadcast(t.app_users.select("user_id", F.col("tax_id").alias("advisor_code"))), "user_id").select(
        "run_date", "advisor_code").distinct()
    dates = sent.select("run_date").distinct()
    flagged = zero_groups_by_day(t, dates, eligible_by_month(t, with_run_months(dates))).join(
        told, ["run_date", "advisor_code"], "left_semi").select("run_date", *GROUP)
    quoted = t.daily_quotes.where("effort_quotes > 0").select(*GROUP, "quote_date").distinct().join(
        flagged.select(*GROUP).distinct(), GROUP, "left_semi").groupBy(*GROUP).agg(
        F.collect_list("quote_date").alias("quote_dates"))  # at most one for each day
    soon = F.exists("quote_dates", lambda q: (q > F.col("run_date")) & (q <= F.date_add("run_date", days)))
    counts = flagged.join(quoted, GROUP, "left").groupBy("run_date").agg(
        F.count("*").alias("flagged"), F.count_if(soon).alias("resumed"))
    flagged, resumed = (F.coalesce(c, F.lit(0)).cast("bigint") for c in ("flagged", "resumed"))
    return sent.groupBy("run_date").agg(F.count("*").alias("recipients")).join(counts, "run_date", "left").select(
        F.col("run_date").alias("alert_date"), "recipients", flagged.alias("flagged"), resumed.alias("resumed"),
        safe_ratio(resumed, flagged, 2, 100).alias("resumed_pct"))


def business_days(daily_quotes: DataFrame, holidays: DataFrame) -> DataFrame:
    """Monday to Friday without ``holiday_date``s, from the first to the last reference day of the quotes."""
    span = daily_quotes.agg(F.min("ref_date").alias("a"), F.max("ref_date").alias("b")).where("a IS NOT NULL")
    return (span.select(F.explode(F.sequence("a", "b")).alias("run_date"))
            .where(F.dayofweek("run_date").isin(list(MON_FRI)))
            .join(F.broadcast(holidays.select(F.col("holiday_date").alias("run_date"))), "run_date", "left_anti"))


def summary_by_day(t: Tables, days: DataFrame) -> DataFrame:
    """The inactivity summary of each day in ``days``, from the rows loaded before that day."""
    days = with_run_months(days)
    eligible = eligible_by_month(t, days).checkpoint()
    zero = zero_groups_by_day(t, days, eligible).checkpoint()

    # Weekdays with data so far in the alert's month, over all watched brokers.
    first_known = t.daily_quotes.where(F.dayofweek("quote_date").isin(list(MON_FRI))).groupBy("broker_id", "quote_date").agg(
        F.min(_first_morning("loaded_at")).alias("since"))
    month = F.explode(F.array(F.trunc("quote_date", "month"), F.add_months(F.trunc("quote_date", "month"), 1)))
    first_known = first_known.select("*", month.alias("run_month")).join(
        eligible, ["run_month", "broker_id"], "left_semi").groupBy("run_month", "quote_date").agg(F.min("since").alias("since"))
    n_days = (days.join(first_known.withColumn("bucket", F.trunc("quote_date", "month")), ["run_month", "bucket"])
              .where("since <= run_date").groupBy("run_date").agg(F.count("*").alias("n_days")))

    # A year of the listed groups' quotes, as each day knew them.
    listed = zero.select("run_date", "tax_root").distinct().join(F.broadcast(days), "run_date")
    year = t.daily_quotes.join(zero.select("tax_root").distinct(), "tax_root", "left_semi").groupBy(
        *GROUP, "broker_id", "quote_date", "ref_date", _first_morning("loaded_at").alias("since")).agg(
        F.sum("effort_quotes").alias("effort"))
    history = (year.join(listed.withColumnRenamed("bucket", "data_month"), "tax_root")
               .where((F.col("since") <= F.col("run_date"))
                      & (F.col("ref_date") > F.add_months(F.date_sub("run_date", DATA_LAG_DAYS), -12)))
               .join(eligible, ["run_month", "broker_id"], "left_semi")
               .groupBy("run_date", "data_month", *GROUP, "quote_date", F.trunc("quote_date", "month").alias("bucket"))
               .agg(F.sum("effort").alias("effort"))).checkpoint()

    group = ["run_date", *GROUP]
    months = history.groupBy(*group, "data_month", "bucket").agg(F.sum("effort").alias("s")).groupBy(*group).agg(
        F.max(F.struct(F.col("s").isNotNull().alias("known"), F.coalesce("s", F.lit(0)).alias("v"), "bucket", "s")).alias("peak"),
        F.max(F.when(F.col("bucket") == F.add_months("data_month", -1), F.struct("bucket", "s"))).alias("prev"))
    first_days = Window.partitionBy("run_date", "tax_root", "bucket").orderBy("quote_date", "advisor_code")
    averages = (history.where(F.dayofweek("quote_date").isin(list(MON_FRI)))
                .withColumn("place", F.row_number().over(first_days))
                .join(F.broadcast(n_days), "run_date").where("place <= n_days").groupBy(*group)
                .agg(F.sum("effort").alias("total"), F.max("n_days").alias("n_days"))
                .select(*group, F.expr("total div n_days").alias("average")))
    rows = zero.join(months, group, "left").join(averages, group, "left")
    return rows.groupBy("run_date", "tax_root").agg(
        F.max("broker_id").alias("broker_id"), F.max("broker_name").alias("broker_name"),
        F.max("advisor_code").alias("advisor_code"), F.lit(0).cast("bigint").alias("quotes_current"),
        F.sum(F.coalesce("average", F.lit(0))).cast("bigint").alias("avg_quotes"),
        F.max("peak.bucket").alias("peak_month"),
        F.sum(F.coalesce("peak.s", F.lit(0))).cast("bigint").alias("peak_quotes"),
        F.max(F.coalesce(month_label("prev.bucket"), F.lit("0"))).alias("prev_month_label"),
        F.sum(F.coalesce("prev.s", F.lit(0))).cast("bigint").alias("prev_quotes"))


class InactivityHistory:
    """Stored summaries of completed run days.

    Each update writes a part of its own and then notes its days as completed;
    rows of a part that was never completed are not read.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _read(self, name: str, schema: T.StructType) -> DataFrame:
        if not path_exists(self.spark, f"{self.path}/{name}"):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", f"{self.path}/{name}").parquet(f"{self.path}/{name}")

    def completed(self) -> DataFrame:
        return self._read("completed", COMPLETED_SCHEMA)

    def update(self, t: Tables, days: DataFrame) -> int:
        """Add those of ``days`` (run_date) that are not completed yet; returns their number."""
        new = days.select("run_date").distinct().join(self.completed(), "run_date", "left_anti").checkpoint()
        n = new.count()
        if n:
            part = uuid.uuid4().hex
            summary_by_day(t, new).write.parquet(f"{self.path}/days/part={part}")
            new.select("run_date", F.lit(part).alias("part")).coalesce(1).write.mode("append").parquet(f"{self.path}/completed")
        return n

    def rows(self) -> DataFrame:
        """All completed days' rows, with the number of run days in a row on which each group was listed."""
        completed = self.completed()
        numbered = completed.select("run_date", "part", F.row_number().over(Window.orderBy("run_date")).alias("day"))
        stored = self._read("days", T.StructType([*DAY_SCHEMA.fields, T.StructField("part", T.StringType())]))
        listed = stored.join(F.broadcast(numbered), ["run_date", "part"])
        by_group = Window.partitionBy("tax_root").orderBy("day")
        streak = listed.withColumn("streak", F.col("day") - F.row_number().over(by_group))
        count = F.row_number().over(Window.partitionBy("tax_root", "streak").orderBy("day"))
        return streak.select(*[f.name for f in DAY_SCHEMA.fields], count.cast("int").alias("days_listed"))


def alert_response_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return alert_response_report(Tables(spark, base_dir))


def inactivity_history_job(spark: SparkSession, base_dir: str, path: str | None = None,
                           until: dt.date | None = None) -> DataFrame:
    """Bring the stored history at ``path`` up to date, or to ``until``, and return it."""
    work_root(spark)
    t = Tables(spark, base_dir)
    history = InactivityHistory(spark, path or new_run_dir(spark, "inactivity-history"))
    days = business_days(t.daily_quotes, read_table(spark, base_dir, "holidays"))
    history.update(t, days if until is None else days.where(F.col("run_date") <= F.lit(until)))
    return history.rows()
