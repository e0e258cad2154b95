"""Learned projections that replace numbers the facts receive from upstream.

* ``renewal_index_projection``: the projected renewal conversion percentage
  per territory and month, used by the net budget gap.  For month M it fits a
  weighted least-squares line through the territory's monthly renewal rates
  before M and reads it at M, clipped to 0..100.
* ``premium_projection_model``: month-end auto premium per broker and sector
  from partial-month history.  A broker's usual month is scaled by how its
  early quotes compare with the usual, as strongly as the sector's history
  says that premium follows early quotes, and blended with what the sector
  earns per early quote.  The blend leans on the sector while a broker has
  little history of its own.

All history counts, older months less: a month's weight halves every
``HALF_LIFE`` months.  Both are aggregates that combine before they shuffle, so
they scale with the number of keys; no data passes through Python.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brokerlens import defaults
from brokerlens.functions.exprs import norm_key
from brokerlens.sources.tables import Tables

#: Months after which a month counts half as much.
HALF_LIFE = 12.0
#: The sector's premium per early quote weighs as much as this many of the broker's latest months.
SECTOR_MONTHS = 0.5
#: Weight of the assumption that premium follows early quotes one to one; it decides where history says nothing.
PROPORTIONAL = 0.01
#: Stands for a null sector in joins; keys are trimmed, so none is a space.
NO_SECTOR = " "
#: A month is tested on quotes up to this day, and only after so many months of history.
TEST_DAY = 15
TEST_HISTORY = 12
#: A group is silent if it has no quotes for so many days; its habit is judged by so many days before.
SILENCE = 14
LOOK_BACK = 90
#: A kind of group leans on its pause as if it held so many more groups of average silence.
SHRINK = 10
#: Last day that the silence forecast knows where a run names no other.
SILENCE_AS_OF = dt.date(2025, 5, 31)


def _month_index(c: str | F.Column) -> F.Column:
    """Months since January 2000."""
    return ((F.year(c) - 2000) * 12 + F.month(c) - 1).cast("double")


def monthly_territory_renewals(renewals_monthly: DataFrame, hierarchy_history: DataFrame) -> DataFrame:
    """Renewal sums per month and territory; a row's territory is its broker's lowest one that month."""
    snap = hierarchy_history.groupBy(F.col("snapshot_month").alias("ref_month"), "broker_id").agg(
        F.min("territory_code").alias("territory_code"))
    rows = renewals_monthly.select("ref_month", "broker_id", "policies_expected", "policies_offered",
                                   "policies_renewed", "premium_portfolio_renewed")
    j = rows.join(snap, ["ref_month", "broker_id"], "left")
    return j.groupBy("ref_month", "territory_code").agg(
        F.sum(F.coalesce("policies_expected", F.lit(0))).cast("bigint").alias("expected"),
        F.sum(F.coalesce("policies_offered", F.lit(0))).cast("bigint").alias("offered"),
        F.sum(F.coalesce("policies_renewed", F.lit(0))).cast("bigint").alias("renewed"),
        F.sum(F.coalesce("premium_portfolio_renewed", F.lit(0))).cast("decimal(18,2)").alias("premium_renewed"),
    )


def renewal_index_projection(renewals_monthly: DataFrame, hierarchy_history: DataFrame,
                             half_life: float = HALF_LIFE) -> DataFrame:
    monthly = monthly_territory_renewals(renewals_monthly, hierarchy_history).where(
        F.col("territory_code").isNotNull())
    m = monthly.select(
        "territory_code", "ref_month", _month_index("ref_month").alias("x"),
        F.when(F.col("expected") > 0, F.col("renewed") / F.col("expected") * 100).alias("y"))
    # Project one month past the last observed month too.
    nxt = m.groupBy("territory_code").agg(F.add_months(F.max("ref_month"), 1).alias("ref_month")).select(
        "territory_code", "ref_month", _month_index("ref_month").alias("x"), F.lit(None).cast("double").alias("y"))
    before = Window.partitionBy("territory_code").orderBy("x").rangeBetween(Window.unboundedPreceding, -1)
    x, y = F.col("x"), F.col("y")
    # Only the ratios of the weights matter, so they may grow with time instead of fading with age.
    weight = F.when(y.isNotNull(), F.pow(F.lit(2.0), x / half_life))
    fit = m.unionByName(nxt).select("territory_code", "ref_month", "x", F.count("y").over(before).alias("n"), *[
        F.sum(weight * v).over(before).alias(name)
        for name, v in (("w", F.lit(1.0)), ("wx", x), ("wy", y), ("wxy", x * y), ("wxx", x * x))]).where("n > 0")
    slope = F.when(F.col("n") >= 2, F.expr("(w * wxy - wx * wy) / (w * wxx - wx * wx)")).otherwise(0.0)
    line = F.col("wy") / F.col("w") + slope * (x - F.col("wx") / F.col("w"))
    return fit.select("territory_code", "ref_month",
                      F.least(F.greatest(line, F.lit(0.0)), F.lit(100.0)).cast("decimal(18,2)").alias("projected_rate"),
                      F.col("n").cast("int").alias("training_months"))


def renewal_index_projection_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return renewal_index_projection(t.renewals_monthly, t.hierarchy_history)


def _total_weight(months: F.Column, half_life: float) -> F.Column:
    """Weight of the last ``months`` months together."""
    step = 2 ** (-1 / half_life)
    return step * (1 - F.pow(F.lit(step), months)) / (1 - step)


def _project(keys: DataFrame, quoted: F.Column, half_life: float, period: tuple[str, ...] = ()) -> DataFrame:
    """Add ``usual_premium``, ``usual_quotes`` and ``projected`` to keys with weighted sums of their history.

    ``quoted`` is the number of months before the projected one for which
    early quotes exist.  With ``period`` columns each value is a projection of
    its own.
    """
    keys = keys.withColumns({
        "w": _total_weight(F.col("age"), half_life),
        "bw": _total_weight(F.least(F.col("age"), quoted), half_life)})
    keys = keys.withColumns({"usual_premium": F.when(F.col("w") > 0, F.col("p") / F.col("w")),
                             "usual_quotes": F.when(F.col("bw") > 0, F.col("bq") / F.col("bw"))})
    # Least squares of the relative change of premium on that of early quotes, pooled over the sector's brokers.
    known = F.col("bq") * F.col("bp") > 0
    scale = F.col("bq") * F.col("bp") / F.col("bw") * PROPORTIONAL
    together = F.col("bpq") - F.col("bp") * F.col("bq") / F.col("bw")
    alone = (F.col("bqq") - F.col("bq") * F.col("bq") / F.col("bw")) * F.col("bp") / F.col("bq")
    sectors = keys.groupBy(*period, F.coalesce("sector_key", F.lit(NO_SECTOR)).alias("_s")).agg(
        (F.sum(F.when(known, together + scale)) / F.sum(F.when(known, alone + scale))).alias("response"),
        F.when(F.sum("bq") > 0, F.sum("bp") / F.sum("bq")).alias("premium_per_quote"))
    response = F.least(F.greatest(F.coalesce("response", F.lit(1.0)), F.lit(0.0)), F.lit(1.0))
    own = F.col("usual_premium") * F.when(
        F.col("usual_quotes") > 0, 1 + response * (F.col("now") / F.col("usual_quotes") - 1)).otherwise(1.0)
    of_sector = F.coalesce(F.col("premium_per_quote") * F.col("now"), own, F.lit(0.0))
    projected = (F.col("w") * F.coalesce(own, F.lit(0.0)) + SECTOR_MONTHS * of_sector) / (F.col("w") + SECTOR_MONTHS)
    return (keys.withColumn("_s", F.coalesce("sector_key", F.lit(NO_SECTOR))).join(sectors, [*period, "_s"], "left")
            .withColumn("projected", projected).drop("_s", "response", "premium_per_quote"))


def premium_projection_model(premium_monthly: DataFrame, daily_quotes: DataFrame, as_of: dt.date,
                             half_life: float = HALF_LIFE) -> DataFrame:
    """Projected month-end premium for ``as_of``'s month.

    One row per broker and sector with premium in an earlier month or quotes
    up to ``as_of``'s day of this or an earlier month.  A month without rows
    counts as zero from the key's first month on.
    """
    m, key = F.lit(as_of.replace(day=1)), ["broker_id", "sector_key"]
    sector = norm_key("sector_name").alias("sector_key")
    early = daily_quotes.where((F.col("quote_date") <= F.lit(as_of)) & (F.dayofmonth("quote_date") <= as_of.day))
    months = premium_monthly.where(F.col("ref_month") < m).select(
        "broker_id", sector, "ref_month", F.col("premium_total").alias("premium"), F.lit(0).alias("quotes")
    ).unionByName(early.select(
        "broker_id", sector, F.trunc("quote_date", "month").alias("ref_month"),
        F.lit(0).cast("decimal(18,2)").alias("premium"), F.col("effort_quotes").alias("quotes"))
    ).groupBy(*key, "ref_month").agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("double").alias(c)
                                       for c in ("premium", "quotes")])
    # Premium may reach further back than the quotes; only months with both tell how one follows the other.
    quoted = F.months_between(m, F.trunc(early.agg(F.min("quote_date")).scalar(), "month"))
    age, p, q = F.months_between(m, "ref_month"), F.col("premium"), F.col("quotes")
    weight = F.when(age > 0, F.pow(F.lit(2.0), -age / half_life)).otherwise(0.0)
    both = F.when(age <= quoted, weight).otherwise(0.0)
    keys = months.groupBy(*key).agg(
        F.max(age).alias("age"), F.sum(F.when(age == 0, q).otherwise(0.0)).alias("now"), F.sum(weight * p).alias("p"),
        F.sum(both * p).alias("bp"), F.sum(both * q).alias("bq"), F.sum(both * p * q).alias("bpq"),
        F.sum(both * q * q).alias("bqq"))
    projected = _project(keys, F.coalesce(quoted, F.lit(0)), half_life)
    return projected.select(
        "broker_id", "sector_key", m.alias("ref_month"), F.col("now").cast("bigint").alias("partial_effort"),
        F.col("usual_quotes").alias("usual_effort"), F.col("usual_premium").cast("decimal(18,2)").alias("usual_premium"),
        F.when(F.col("p") != 0, "broker").otherwise("sector").alias("model_level"),
        F.col("projected").cast("decimal(18,2)").alias("projected_premium"))


def premium_projection_model_job(spark: SparkSession, base_dir: str, as_of: dt.date = defaults.AS_OF) -> DataFrame:
    t = Tables(spark, base_dir)
    return premium_projection_model(t.premium_monthly, t.daily_quotes, as_of)


def premium_projection_backtest(premium_monthly: DataFrame, daily_quotes: DataFrame,
                                half_life: float = HALF_LIFE) -> DataFrame:
    """Errors of the projection model in months that it has not seen, against repeating the month before.

    All months are projected in one pass: a month's weight grows with time
    instead of fading with age, so the sums before any month are running sums
    of one window per broker and sector.  The window ends the month before, and
    quotes count by the day they were reported on, so nothing looks ahead.
    """
    key, x = ["broker_id", "sector_key"], F.col("x")
    sector = norm_key("sector_name").alias("sector_key")
    premium = premium_monthly.select("broker_id", sector, _month_index("ref_month").alias("x"), "ref_month",
                                     F.col("premium_total").alias("premium"))
    first = premium_monthly.agg(F.min("ref_month")).scalar()
    tested = premium_monthly.where(F.col("ref_month") >= F.add_months(first, TEST_HISTORY)).select(
        "ref_month", _month_index("ref_month").alias("x")).distinct()
    early = daily_quotes.where(F.dayofmonth("ref_date") <= TEST_DAY)
    first_quoted = early.agg(_month_index(F.min("ref_date"))).scalar()
    # A key is projected in the months of its premium and the three after.
    asked = premium.select(*key, F.explode(F.array(*[x + i for i in range(4)])).alias("x")).distinct()
    rows = premium.select(*key, "x", "premium", F.lit(0).alias("quotes"), x.alias("known"), F.lit(0).alias("asked")).unionByName(
        early.select("broker_id", sector, _month_index("ref_date").alias("x"), F.lit(0).cast("decimal(18,2)").alias("premium"),
                     F.col("effort_quotes").alias("quotes"), _month_index("ref_date").alias("known"), F.lit(0).alias("asked"))
    ).unionByName(asked.select(*key, "x", F.lit(0).cast("decimal(18,2)").alias("premium"), F.lit(0).alias("quotes"),
                               F.lit(None).cast("double").alias("known"), F.lit(1).alias("asked")))
    months = rows.groupBy(*key, "x").agg(
        F.coalesce(F.sum("premium"), F.lit(0)).cast("decimal(18,2)").alias("actual"),
        F.coalesce(F.sum("quotes"), F.lit(0)).cast("double").alias("now"), F.max("known").alias("known"),
        F.max("asked").alias("asked")).withColumn("premium", F.col("actual").cast("double"))
    by_key = Window.partitionBy(*key).orderBy("x")
    before, p, q = by_key.rangeBetween(Window.unboundedPreceding, -1), F.col("premium"), F.col("now")
    weight, fade = F.pow(F.lit(2.0), x / half_life), F.pow(F.lit(2.0), -x / half_life)
    both = F.when(x >= first_quoted, weight).otherwise(0.0)
    sums = {"p": weight * p, "bp": both * p, "bq": both * q, "bpq": both * p * q, "bqq": both * q * q}
    keys = months.select(
        *key, "x", "actual", "now", "asked", F.coalesce(x - F.min("known").over(before), F.lit(0.0)).alias("age"),
        F.coalesce(F.sum("actual").over(by_key.rangeBetween(-1, -1)), F.lit(0)).cast("decimal(18,2)").alias("naive"),
        *[(F.coalesce(F.sum(v).over(before), F.lit(0.0)) * fade).alias(name) for name, v in sums.items()])
    keys = keys.where("asked = 1").join(F.broadcast(tested), "x")  # one row for each month of the facts
    quoted = F.greatest(F.coalesce(x - first_quoted, F.lit(0.0)), F.lit(0.0))
    money = F.col("projected").cast("decimal(18,2)")
    return _project(keys, quoted, half_life, ("ref_month",)).groupBy("ref_month").agg(
        F.count("*").alias("keys"), *[F.sum(v).cast("decimal(18,2)").alias(name) for name, v in (
            ("actual_premium", F.col("actual")), ("projected_premium", money),
            ("naive_error", F.abs(F.col("actual") - F.col("naive"))), ("projection_error", F.abs(F.col("actual") - money)))])


def premium_projection_backtest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return premium_projection_backtest(t.premium_monthly, t.daily_quotes)


def _activity(days: DataFrame, cuts: list[dt.date]) -> DataFrame:
    """For each group and cut its quoting as seen that evening, and whether the next two weeks stayed silent.

    ``days`` has a row per group and quoting day, so a group's list is as long
    as the calendar at most.  Groups that were silent for the whole look-back
    are left out.
    """
    dates, cut = F.col("dates"), F.col("cut")
    seen = F.filter(dates, lambda d: (d <= cut) & (d > F.date_sub(cut, LOOK_BACK)))
    groups = days.groupBy("tax_root").agg(F.collect_list("quote_date").alias("dates"))
    return groups.select("tax_root", "dates", F.explode(F.array(*[F.lit(c) for c in cuts])).alias("cut")).select(
        "tax_root", "cut", F.size(seen).alias("active_days"), F.array_max(seen).alias("last_quote_date"),
        (~F.exists(dates, lambda d: (d > cut) & (d <= F.date_add(cut, SILENCE)))).cast("double").alias("silent")
    ).where("active_days > 0").withColumns({
        "gap": F.floor(F.log2(F.datediff("cut", "last_quote_date") + 1.0)),
        "habit": F.floor(F.log2(F.col("active_days").cast("double")))})


def quote_silence_forecast(daily_quotes: DataFrame, as_of: dt.date = SILENCE_AS_OF, cuts: int = 12) -> DataFrame:
    """Chance of each broker group to go without quotes for the next two weeks.

    Groups are alike if they quoted about as often in the last 90 days and
    paused for about as long.  The chance is the share of alike groups that
    fell silent after earlier cuts, two weeks apart; kinds seen seldom lean on
    all groups with that pause.  Only rows loaded up to ``as_of`` count.
    """
    known = daily_quotes.where((F.col("loaded_at") < F.lit(as_of + dt.timedelta(days=1)).cast("timestamp_ntz"))
                               & (F.col("effort_quotes") > 0) & (F.col("quote_date") <= F.lit(as_of)))
    days = known.select("tax_root", "quote_date").distinct()
    past = _activity(days, [as_of - dt.timedelta(days=SILENCE * i) for i in range(1, cuts + 1)])
    kinds = past.groupBy("gap", "habit").agg(F.sum("silent").alias("silent"), F.count("*").alias("n"))
    # A few dozen kinds at any number of groups.
    pauses = Window.partitionBy("gap")
    everyone = Window.partitionBy()
    overall = (F.sum("silent").over(everyone) + 1) / (F.sum("n").over(everyone) + 2)
    kinds = kinds.withColumn("pause", (F.sum("silent").over(pauses) + SHRINK * overall) / (F.sum("n").over(pauses) + SHRINK))
    kinds = kinds.withColumn("risk", (F.col("silent") + SHRINK * F.col("pause")) / (F.col("n") + SHRINK)).withColumn("all", overall)
    by_pause = kinds.groupBy("gap").agg(F.max("pause").alias("pause"))
    now = _activity(days, [as_of])
    risk = F.coalesce("risk", "pause", kinds.agg(F.max("all")).scalar(), F.lit(0.5))
    return (now.join(F.broadcast(kinds.select("gap", "habit", "risk")), ["gap", "habit"], "left")
            .join(F.broadcast(by_pause), "gap", "left")
            .select("tax_root", "active_days", "last_quote_date", risk.alias("silence_risk")))


def quote_silence_forecast_job(spark: SparkSession, base_dir: str, as_of: dt.date = SILENCE_AS_OF) -> DataFrame:
    return quote_silence_forecast(Tables(spark, base_dir).daily_quotes, as_of)
