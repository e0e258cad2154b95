"""Reviews of how territories and products develop and of how well projections met what happened."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brokerlens import defaults
from brokerlens.functions.calendar import add_months
from brokerlens.functions.exprs import norm_key, round_ratio, safe_ratio
from brokerlens.operators.relational import merge_as_of
from brokerlens.plans.attainment import AUTO, broker_hierarchy
from brokerlens.plans.reports import hierarchy_levels, renewal_rate_by_territory
from brokerlens.sources.tables import Tables, read_table

_D2 = "decimal(18,2)"


def renewal_index_review(t: Tables, renewal_index: DataFrame) -> DataFrame:
    """Projected against actual renewal percentages per month and territory.

    The two sides are grouped, not joined, so a null territory is one like any
    other and rows of either side alone stay.
    """
    rate = F.col("projected_rate").cast(_D2)
    none = F.lit(None)
    sides = renewal_index.select(
        "ref_month", "territory_code", rate.alias("projected_rate"), none.cast("bigint").alias("expected"),
        none.cast("bigint").alias("renewed"), none.cast(_D2).alias("renewal_rate")
    ).unionByName(renewal_rate_by_territory(t).select(
        "ref_month", "territory_code", none.cast(_D2).alias("projected_rate"), "expected", "renewed", "renewal_rate"))
    both = sides.groupBy("ref_month", "territory_code").agg(
        *[F.max(c).alias(c) for c in ("projected_rate", "expected", "renewed", "renewal_rate")])
    return both.select(
        "*", F.when(F.col("expected") != 0, F.col("projected_rate") - F.col("renewal_rate")).cast(_D2).alias("miss"),
        (F.coalesce(F.col("expected") > 0, F.lit(False)) & F.col("projected_rate").isNull()).alias("missing_index"))


def renewal_index_review_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return renewal_index_review(Tables(spark, base_dir), read_table(spark, base_dir, "renewal_index"))


def territory_quote_trend(daily_quotes: DataFrame, hierarchy_history: DataFrame, weeks: int = 4) -> DataFrame:
    """Quote effort per territory and calendar day, with its change from one run of ``weeks`` weeks to the next.

    A broker's quotes are summed per day first, so even the largest has one
    row a day when they are merged with its hierarchy snapshots.
    """
    effort = F.coalesce("effort_quotes", F.lit(0))
    daily = daily_quotes.groupBy("broker_id", F.col("quote_date").alias("at")).agg(
        F.sum(effort).alias("effort"), F.max((effort > 0).cast("int")).alias("active"))
    territories = hierarchy_history.groupBy("broker_id", F.col("snapshot_month").alias("at")).agg(
        F.min("territory_code").alias("territory_code"))
    placed = merge_as_of(daily, territories, ["broker_id"], "at").groupBy("territory_code", "at").agg(
        F.sum("effort").alias("effort"), F.sum("active").alias("active"))
    span = daily.agg(F.min("at").alias("a"), F.max("at").alias("b"))
    calendar = F.explode(F.sequence(span.select("a").scalar(), span.select("b").scalar())).alias("at")
    quiet = placed.select("territory_code").distinct().select(
        "territory_code", calendar, F.lit(0).alias("effort"), F.lit(0).alias("active"))
    days = placed.unionByName(quiet).groupBy("territory_code", "at").agg(
        F.sum("effort").cast("bigint").alias("effort"), F.sum("active").cast("bigint").alias("active_brokers"))
    by_day, n = Window.partitionBy("territory_code").orderBy("at"), 7 * weeks
    summed = days.select(
        F.col("at").alias("quote_date"), "territory_code", "effort", "active_brokers",
        F.sum("effort").over(by_day.rowsBetween(1 - n, 0)).alias("now"),
        F.coalesce(F.sum("effort").over(by_day.rowsBetween(1 - 2 * n, -n)), F.lit(0)).alias("before"),
        F.row_number().over(by_day).alias("day"))
    return summed.select(
        "quote_date", "territory_code", "effort", "active_brokers", F.col("now").alias(f"effort_{n}d"),
        F.col("before").alias(f"effort_prev_{n}d"),
        F.when(F.col("day") >= 2 * n, round_ratio(F.col("now") - F.col("before"), "before", 1, 100)).alias("change_pct"))


def territory_quote_trend_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return territory_quote_trend(t.daily_quotes, t.hierarchy_history)


def _sum_where(condition: Column, amount: str) -> Column:
    return F.coalesce(F.sum(F.when(condition, F.col(amount))), F.lit(0)).cast(_D2)


def year_end_outlook(t: Tables, as_of: dt.date) -> DataFrame:
    """Auto premium expected by the year's end against the year's budget, per hierarchy level.

    What last year's remaining months brought is carried forward, scaled by how
    this year's finished months compare with the same months of last year.
    """
    m = as_of.replace(day=1)
    year, last_year = dt.date(m.year, 1, 1), dt.date(m.year - 1, 1, 1)
    premium = t.premium_monthly.where((F.col("ref_month") >= F.lit(last_year)) & (F.col("ref_month") < F.lit(m))
                                      & (norm_key("line_name") == AUTO)).select(
        "broker_id", F.col("ref_month").alias("month"), F.col("premium_total").alias("premium"), F.lit(0).cast(_D2).alias("budget"))
    budget = t.budget_monthly.where(F.col("budget_month").between(F.lit(year), F.lit(dt.date(m.year, 12, 1)))
                                    & (norm_key("unit_name") == AUTO)).select(
        "broker_id", F.col("budget_month").alias("month"), F.lit(None).cast(_D2).alias("premium"),
        F.coalesce("budget_amount", F.lit(0)).cast(_D2).alias("budget"))
    month = F.col("month")
    brokers = premium.unionByName(budget).groupBy("broker_id").agg(
        F.sum("budget").cast(_D2).alias("budget_year"), _sum_where(month >= F.lit(year), "premium").alias("premium_done"),
        _sum_where(month < F.lit(add_months(m, -12)), "premium").alias("done_last_year"),
        _sum_where(month.between(F.lit(add_months(m, -12)), F.lit(add_months(year, -1))), "premium").alias("rest_last_year"))
    levels = brokers.join(broker_hierarchy(t, m).select("broker_id", "advisor_code", "branch_code", "territory_code"),
                          "broker_id", "left").withColumn("e", F.explode(hierarchy_levels()))
    sums = levels.groupBy(F.col("e.level").alias("level"), F.col("e.code").alias("level_code")).agg(
        *[F.sum(c).cast(_D2).alias(c) for c in ("budget_year", "premium_done", "done_last_year", "rest_last_year")])
    done, before, rest = F.col("premium_done"), F.col("done_last_year"), F.col("rest_last_year")
    outlook = F.when(before > 0, round_ratio(done * (before + rest), before, 2, in_scale=4)).otherwise(done + rest).cast(_D2)
    return sums.withColumn("outlook", outlook).withColumn("outlook_pct", safe_ratio("outlook", "budget_year", 1, 100))


def year_end_outlook_job(spark: SparkSession, base_dir: str, as_of: dt.date = defaults.AS_OF) -> DataFrame:
    return year_end_outlook(Tables(spark, base_dir), as_of)


def cross_product_review(t: Tables, as_of: dt.date) -> DataFrame:
    """Auto and life premium against budget per broker group, from January to ``as_of``'s month."""
    m = as_of.replace(day=1)
    year = F.lit(m.replace(month=1))
    groups = (t.hierarchy_history.where(F.col("snapshot_month") <= F.lit(m)).groupBy("broker_id", "snapshot_month")
              .agg(F.min("tax_root").alias("tax_root")).groupBy("broker_id")
              .agg(F.max(F.struct("snapshot_month", "tax_root"))["tax_root"].alias("tax_root")))
    sides = {"auto_premium": (t.premium_monthly, "ref_month", "premium_total", "line_name"),
             "auto_budget": (t.budget_monthly, "budget_month", "budget_amount", "unit_name"),
             "life_premium": (t.life_portfolio, "ref_month", "premium_total", None),
             "life_budget": (t.life_portfolio, "ref_month", "budget_amount", None)}
    parts = []
    for name, (rows, month, amount, line) in sides.items():
        rows = rows.where(F.col(month).between(year, F.lit(m)))
        key = "tax_root"
        if line:
            rows, key = rows.where(norm_key(line) == AUTO), "broker_id"
        summed = rows.groupBy(key).agg(F.coalesce(F.sum(amount), F.lit(0)).cast(_D2).alias(name))
        parts.append((summed.join(groups, "broker_id", "left") if line else summed).select("tax_root", name))
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part, allowMissingColumns=True)
    both = union.groupBy("tax_root").agg(*[F.coalesce(F.sum(c), F.lit(0)).cast(_D2).alias(c) for c in sides])
    both = both.withColumns({f"{p}_attainment_pct": safe_ratio(f"{p}_premium", f"{p}_budget", 1, 100) for p in ("auto", "life")})
    auto, life = F.col("auto_attainment_pct") >= 100, F.col("life_attainment_pct") >= 100
    return both.select("tax_root", "auto_premium", "auto_budget", "auto_attainment_pct", "life_premium", "life_budget",
                       "life_attainment_pct", F.when(auto & life, "both").when(auto, "auto").when(life, "life")
                       .otherwise("none").alias("on_target"))


def cross_product_review_job(spark: SparkSession, base_dir: str, as_of: dt.date = defaults.AS_OF) -> DataFrame:
    return cross_product_review(Tables(spark, base_dir), as_of)
