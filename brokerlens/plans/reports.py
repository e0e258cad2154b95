"""Operational reports over the monthly facts.

Each report is a pruned scan, a partial aggregate per broker, and, where a
hierarchy level is needed, a join to one row per broker.  Ratios are exact
quotients rounded once, half away from zero.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brokerlens import defaults
from brokerlens.functions.calendar import add_months, day_counts
from brokerlens.functions.exprs import norm_key, round_ratio, safe_ratio
from brokerlens.functions.sqltext import ratio_sql
from brokerlens.operators.relational import latest_snapshot, top_k_per_group
from brokerlens.plans.attainment import AUTO, broker_hierarchy, keyed
from brokerlens.sources.tables import Tables

_D2 = "decimal(18,2)"


def _zero(scale: int):
    return F.lit(0).cast(f"decimal(18,{scale})")


def broker_territory_at(hierarchy_history: DataFrame) -> DataFrame:
    """(broker_id, month, territory_code): lowest territory of the broker's snapshot that month."""
    return hierarchy_history.groupBy("broker_id", F.col("snapshot_month").alias("ref_month")).agg(
        F.min("territory_code").alias("territory_code"))


def top_brokers_by_premium(t: Tables, as_of: dt.date, k: int = 10) -> DataFrame:
    m = as_of.replace(day=1)
    prem = t.premium_monthly.where(F.col("ref_month") == F.lit(m)).groupBy("broker_id").agg(
        F.sum("premium_total").cast(_D2).alias("premium"))
    terr = latest_snapshot(t.hierarchy_history, "snapshot_month", m).groupBy("broker_id").agg(
        F.min("territory_code").alias("territory_code"))
    j = prem.join(terr, "broker_id", "left")
    ranked = top_k_per_group(j, ["territory_code"], [F.col("premium").desc_nulls_last(), F.col("broker_id")], k,
                             rank_col="rank_in_territory")
    return ranked.select("territory_code", F.col("rank_in_territory").cast("int"), "broker_id", "premium")


def renewal_rate_by_territory(t: Tables) -> DataFrame:
    rows = t.renewals_monthly.join(broker_territory_at(t.hierarchy_history), ["broker_id", "ref_month"], "left")
    g = rows.groupBy("ref_month", "territory_code").agg(
        F.sum(F.coalesce("policies_expected", F.lit(0))).cast("bigint").alias("expected"),
        F.sum(F.coalesce("policies_offered", F.lit(0))).cast("bigint").alias("offered"),
        F.sum(F.coalesce("policies_renewed", F.lit(0))).cast("bigint").alias("renewed"),
        F.sum(F.coalesce("premium_portfolio_renewed", F.lit(0))).cast(_D2).alias("premium_renewed"))
    return g.select("*", safe_ratio("offered", "expected", 2, 100).alias("offer_rate"),
                    safe_ratio("renewed", "expected", 2, 100).alias("renewal_rate"))


def _auto_premium_budget(t: Tables, m: dt.date) -> DataFrame:
    """Per broker: auto premium and auto budget of month ``m`` with presence flags."""
    z = F.lit(0).cast(_D2)
    prem = t.premium_monthly.where((F.col("ref_month") == F.lit(m)) & (norm_key("line_name") == AUTO)).select(
        "broker_id", F.col("premium_total").alias("p"), z.alias("b"), F.lit(1).alias("hp"),
        F.lit(0).alias("hb"), F.lit(1).alias("any"))
    bud = t.budget_monthly.where((F.col("budget_month") == F.lit(m)) & (norm_key("unit_name") == AUTO)).select(
        "broker_id", z.alias("p"), F.col("budget_amount").alias("b"), F.lit(0).alias("hp"),
        F.when(F.col("budget_amount").isNotNull(), 1).otherwise(0).alias("hb"), F.lit(1).alias("any"))
    return prem.unionByName(bud).groupBy("broker_id").agg(
        F.coalesce(F.sum("p"), F.lit(0)).cast(_D2).alias("premium"),
        F.coalesce(F.sum("b"), F.lit(0)).cast(_D2).alias("budget"),
        F.max("hp").alias("has_premium"), F.max("hb").alias("has_budget"))


def budget_coverage(t: Tables, as_of: dt.date) -> DataFrame:
    pb = _auto_premium_budget(t, as_of.replace(day=1))
    z = F.lit(0).cast(_D2)
    only_p = (F.col("has_premium") == 1) & (F.col("has_budget") == 0)
    only_b = (F.col("has_premium") == 0) & (F.col("has_budget") == 1)
    return pb.where(only_p | only_b).select(
        "broker_id", F.when(only_p, F.lit("no_budget")).otherwise(F.lit("no_premium")).alias("status"),
        F.when(only_p, F.col("premium")).otherwise(z).alias("premium"),
        F.when(only_b, F.col("budget")).otherwise(z).alias("budget"))


def premium_ytd_running(premium_monthly: DataFrame) -> DataFrame:
    g = premium_monthly.groupBy("broker_id", "ref_month").agg(
        F.coalesce(F.sum("premium_total"), F.lit(0)).cast(_D2).alias("premium_month"),
        F.coalesce(F.sum("policies_total"), F.lit(0)).cast("bigint").alias("policies_month"))
    w = Window.partitionBy("broker_id", F.year("ref_month")).orderBy("ref_month").rowsBetween(
        Window.unboundedPreceding, 0)
    return g.select("broker_id", "ref_month", "premium_month",
                    F.sum("premium_month").over(w).cast(_D2).alias("premium_ytd"), "policies_month",
                    F.sum("policies_month").over(w).cast("bigint").alias("policies_ytd"))


def _with_premium_or_budget(pb: DataFrame) -> DataFrame:
    """Brokers that wrote auto premium or hold a non-null auto budget."""
    return pb.where((F.col("has_premium") == 1) | (F.col("has_budget") == 1))


def hierarchy_levels() -> Column:
    """The (level, code) pairs that a broker counts towards: its advisor, branch and territory, and all."""
    named = [("advisor", "advisor_code"), ("branch", "branch_code"), ("territory", "territory_code")]
    return F.array(*[F.struct(F.lit(level).alias("level"), F.col(c).cast("string").alias("code")) for level, c in named],
                   F.struct(F.lit("all").alias("level"), F.lit(None).cast("string").alias("code")))


def attainment_by_level(t: Tables, as_of: dt.date) -> DataFrame:
    m = as_of.replace(day=1)
    pb = _with_premium_or_budget(_auto_premium_budget(t, m))
    h = broker_hierarchy(t, m).select(
        "broker_id", "advisor_code", "branch_code", "territory_code")
    j = pb.join(h, "broker_id", "left")
    e = j.select("broker_id", "premium", "budget", F.explode(hierarchy_levels()).alias("e"))
    g = e.groupBy(F.col("e.level").alias("level"), F.col("e.code").alias("level_code")).agg(
        F.sum("premium").cast(_D2).alias("premium"), F.sum("budget").cast(_D2).alias("budget"),
        F.count_distinct("broker_id").alias("brokers"))
    return g.select("level", "level_code", "premium", "budget",
                    F.when(F.col("budget") == 0, _zero(1)).otherwise(round_ratio("premium", "budget", 1, 100))
                    .alias("attainment_pct"), "brokers")


def business_day_pace(t: Tables, as_of: dt.date, holidays: Iterable[dt.date] = ()) -> DataFrame:
    c = day_counts(as_of, holidays)
    el, tot = c["bd_elapsed"], c["bd_total"]
    pb = _with_premium_or_budget(_auto_premium_budget(t, as_of.replace(day=1)))
    paced = (round_ratio(F.col("budget") * F.lit(el), F.lit(tot), 2) if tot else _zero(2))
    s = pb.select("broker_id", "premium", "budget", F.lit(el).alias("bd_elapsed"), F.lit(tot).alias("bd_total"),
                  F.coalesce(paced, _zero(2)).alias("paced_budget"))
    return s.withColumn("pace_pct", F.when(F.col("paced_budget") == 0, _zero(1)).otherwise(
        round_ratio("premium", "paced_budget", 1, 100)))


def period_growth(premium_monthly: DataFrame, as_of: dt.date) -> DataFrame:
    m = as_of.replace(day=1)
    ly, pm = add_months(m, -12), add_months(m, -1)
    rows = keyed(premium_monthly).where(F.col("ref_month").isin(F.lit(m), F.lit(ly), F.lit(pm)))

    def s(month):
        return F.coalesce(F.sum(F.when(F.col("ref_month") == F.lit(month), F.col("premium_total"))),
                          F.lit(0)).cast(_D2)

    g = rows.groupBy("broker_id", "line_key", "sector_key").agg(
        s(m).alias("premium_m"), s(ly).alias("premium_m_ly"), s(pm).alias("premium_pm"))

    def growth(base):
        return F.when(F.col(base) == 0, _zero(1)).otherwise(
            round_ratio(F.col("premium_m") - F.col(base), base, 1, 100))

    return g.select("*", growth("premium_m_ly").alias("growth_ly_pct"), growth("premium_pm").alias("growth_pm_pct"))


def conversion_funnel_monthly(t: Tables) -> DataFrame:
    rows = t.quotes_monthly.join(broker_territory_at(t.hierarchy_history), ["broker_id", "ref_month"], "left")
    sums = ["quotes_net", "quotes_refused", "proposals_total", "proposals_issued", "policies_total"]
    g = rows.groupBy("ref_month", "territory_code").agg(
        *[F.sum(F.coalesce(c, F.lit(0))).cast("bigint").alias(c) for c in sums])
    return g.select("*", safe_ratio("proposals_total", "quotes_net", 2, 100).alias("conversion"),
                    safe_ratio("policies_total", "proposals_total", 2, 100).alias("issue_rate"))


# ------------------------------------------------------------------- job entries


def top_brokers_by_premium_job(spark: SparkSession, base_dir: str, as_of: dt.date = defaults.AS_OF) -> DataFrame:
    return top_brokers_by_premium(Tables(spark, base_dir), as_of)


def renewal_rate_by_territory_job(spark, base_dir):
    return renewal_rate_by_territory(Tables(spark, base_dir))


def budget_coverage_job(spark, base_dir, as_of=defaults.AS_OF):
    return budget_coverage(Tables(spark, base_dir), as_of)


def premium_ytd_running_job(spark, base_dir):
    return premium_ytd_running(Tables(spark, base_dir).premium_monthly)


def attainment_by_level_job(spark, base_dir, as_of=defaults.AS_OF):
    return attainment_by_level(Tables(spark, base_dir), as_of)


def business_day_pace_job(spark, base_dir, as_of=defaults.AS_OF, holidays=defaults.HOLIDAYS):
    return business_day_pace(Tables(spark, base_dir), as_of, holidays)


def period_growth_job(spark, base_dir, as_of=defaults.AS_OF):
    return period_growth(Tables(spark, base_dir).premium_monthly, as_of)


def conversion_funnel_monthly_job(spark, base_dir):
    return conversion_funnel_monthly(Tables(spark, base_dir))


# ---------------------------------------------------------------- reference SQL

_CUR = "(SELECT max(snapshot_month) FROM hierarchy_history WHERE snapshot_month <= DATE '{m}')"

TOP_BROKERS_BY_PREMIUM_SQL = f"""
WITH p AS (SELECT broker_id, CAST(sum(premium_total) AS DECIMAL(18,2)) AS premium FROM premium_monthly
           WHERE ref_month = DATE '{{m}}' GROUP BY 1),
t AS (SELECT broker_id, min(territory_code) AS territory_code FROM hierarchy_history
      WHERE snapshot_month = {_CUR} GROUP BY 1),
r AS (SELECT t.territory_code, p.broker_id, p.premium,
             row_number() OVER (PARTITION BY t.territory_code ORDER BY p.premium DESC NULLS LAST, p.broker_id)
                 AS rank_in_territory
      FROM p LEFT JOIN t ON t.broker_id = p.broker_id)
SELECT territory_code, CAST(rank_in_territory AS INTEGER) AS rank_in_territory, broker_id, premium
FROM r WHERE rank_in_territory <= {{k}}
"""

_TERR_AT = ("(SELECT broker_id, snapshot_month AS ref_month, min(territory_code) AS territory_code "
            "FROM hierarchy_history GROUP BY 1, 2)")

RENEWAL_RATE_BY_TERRITORY_SQL = f"""
WITH g AS (
    SELECT r.ref_month, t.territory_code,
        CAST(sum(coalesce(policies_expected, 0)) AS BIGINT) AS expected,
        CAST(sum(coalesce(policies_offered, 0)) AS BIGINT) AS offered,
        CAST(sum(coalesce(policies_renewed, 0)) AS BIGINT) AS renewed,
        CAST(sum(coalesce(premium_portfolio_renewed, 0)) AS DECIMAL(18,2)) AS premium_renewed
    FROM renewals_monthly r LEFT JOIN {_TERR_AT} t ON t.broker_id = r.broker_id AND t.ref_month = r.ref_month
    GROUP BY 1, 2
)
SELECT *,
    CASE WHEN expected = 0 THEN CAST(0 AS DECIMAL(18,2)) ELSE {ratio_sql('offered', 'expected', 2, 100)} END AS offer_rate,
    CASE WHEN expected = 0 THEN CAST(0 AS DECIMAL(18,2)) ELSE {ratio_sql('renewed', 'expected', 2, 100)} END AS renewal_rate
FROM g
"""

_PB_SQL = """pb AS (
    SELECT broker_id, CAST(coalesce(sum(p), 0) AS DECIMAL(18,2)) AS premium,
        CAST(coalesce(sum(b), 0) AS DECIMAL(18,2)) AS budget, max(hp) AS has_premium, max(hb) AS has_budget
    FROM (
        SELECT broker_id, premium_total AS p, 0 AS b, 1 AS hp, 0 AS hb FROM premium_monthly
        WHERE ref_month = DATE '{m}' AND upper(trim(line_name)) = 'AUTOMOVEL'
        UNION ALL
        SELECT broker_id, 0, budget_amount, 0, CASE WHEN budget_amount IS NOT NULL THEN 1 ELSE 0 END
        FROM budget_monthly WHERE budget_month = DATE '{m}' AND upper(trim(unit_name)) = 'AUTOMOVEL'
    ) GROUP BY broker_id
)"""

BUDGET_COVERAGE_SQL = "WITH " + _PB_SQL + """
SELECT broker_id, CASE WHEN has_premium = 1 THEN 'no_budget' ELSE 'no_premium' END AS status,
    CASE WHEN has_premium = 1 THEN premium ELSE 0 END AS premium,
    CASE WHEN has_premium = 1 THEN 0 ELSE budget END AS budget
FROM pb WHERE has_premium + has_budget = 1
"""

PREMIUM_YTD_RUNNING_SQL = """
WITH g AS (SELECT broker_id, ref_month, CAST(coalesce(sum(premium_total), 0) AS DECIMAL(18,2)) AS premium_month,
                  CAST(coalesce(sum(policies_total), 0) AS BIGINT) AS policies_month
           FROM premium_monthly GROUP BY 1, 2)
SELECT broker_id, ref_month, premium_month,
    CAST(sum(premium_month) OVER w AS DECIMAL(18,2)) AS premium_ytd, policies_month,
    CAST(sum(policies_month) OVER w AS BIGINT) AS policies_ytd
FROM g WINDOW w AS (PARTITION BY broker_id, year(ref_month) ORDER BY ref_month ROWS UNBOUNDED PRECEDING)
"""

ATTAINMENT_BY_LEVEL_SQL = "WITH " + _PB_SQL + """,
curb AS (
    SELECT broker_id, advisor_code, branch_code, territory_code FROM (
        SELECT *, row_number() OVER (PARTITION BY broker_id ORDER BY advisor_code NULLS FIRST,
                                     branch_code NULLS FIRST, territory_code NULLS FIRST) AS rn
        FROM hierarchy_history
        WHERE snapshot_month = (SELECT max(snapshot_month) FROM hierarchy_history WHERE snapshot_month <= DATE '{m}')
    ) WHERE rn = 1
), j AS (SELECT pb.*, c.advisor_code, c.branch_code, c.territory_code FROM pb LEFT JOIN curb c USING (broker_id)
       WHERE pb.has_premium = 1 OR pb.has_budget = 1),
e AS (
    SELECT 'advisor' AS level, advisor_code AS level_code, broker_id, premium, budget FROM j
    UNION ALL SELECT 'branch', CAST(branch_code AS VARCHAR), broker_id, premium, budget FROM j
    UNION ALL SELECT 'territory', CAST(territory_code AS VARCHAR), broker_id, premium, budget FROM j
    UNION ALL SELECT 'all', NULL, broker_id, premium, budget FROM j
), g AS (
    SELECT level, level_code, CAST(sum(premium) AS DECIMAL(18,2)) AS premium,
        CAST(sum(budget) AS DECIMAL(18,2)) AS budget, count(DISTINCT broker_id) AS brokers
    FROM e GROUP BY 1, 2
)
SELECT level, level_code, premium, budget,
    CASE WHEN budget = 0 THEN CAST(0 AS DECIMAL(18,1)) ELSE """ + ratio_sql("premium", "budget", 1, 100) + """ END
        AS attainment_pct, brokers
FROM g
"""

BUSINESS_DAY_PACE_SQL = "WITH " + _PB_SQL + """,
s AS (
    SELECT broker_id, premium, budget, {bd_elapsed} AS bd_elapsed, {bd_total} AS bd_total,
        CASE WHEN {bd_total} = 0 THEN CAST(0 AS DECIMAL(18,2))
             ELSE """ + ratio_sql("budget * {bd_elapsed}", "{bd_total}", 2) + """ END AS paced_budget
    FROM pb WHERE has_premium = 1 OR has_budget = 1
)
SELECT *, CASE WHEN paced_budget = 0 THEN CAST(0 AS DECIMAL(18,1))
               ELSE """ + ratio_sql("premium", "paced_budget", 1, 100) + """ END AS pace_pct
FROM s
"""

PERIOD_GROWTH_SQL = """
WITH g AS (
    SELECT broker_id, upper(trim(line_name)) AS line_key, upper(trim(sector_name)) AS sector_key,
        CAST(coalesce(sum(CASE WHEN ref_month = DATE '{m}' THEN premium_total END), 0) AS DECIMAL(18,2)) AS premium_m,
        CAST(coalesce(sum(CASE WHEN ref_month = DATE '{m_ly}' THEN premium_total END), 0) AS DECIMAL(18,2)) AS premium_m_ly,
        CAST(coalesce(sum(CASE WHEN ref_month = DATE '{pm}' THEN premium_total END), 0) AS DECIMAL(18,2)) AS premium_pm
    FROM premium_monthly WHERE ref_month IN (DATE '{m}', DATE '{m_ly}', DATE '{pm}')
    GROUP BY 1, 2, 3
)
SELECT *,
    CASE WHEN premium_m_ly = 0 THEN CAST(0 AS DECIMAL(18,1))
         ELSE """ + ratio_sql("premium_m - premium_m_ly", "premium_m_ly", 1, 100) + """ END AS growth_ly_pct,
    CASE WHEN premium_pm = 0 THEN CAST(0 AS DECIMAL(18,1))
         ELSE """ + ratio_sql("premium_m - premium_pm", "premium_pm", 1, 100) + """ END AS growth_pm_pct
FROM g
"""

CONVERSION_FUNNEL_MONTHLY_SQL = f"""
WITH g AS (
    SELECT q.ref_month, t.territory_code,
        {", ".join(f"CAST(sum(coalesce({c}, 0)) AS BIGINT) AS {c}" for c in
                   ["quotes_net", "quotes_refused", "proposals_total", "proposals_issued", "policies_total"])}
    FROM quotes_monthly q LEFT JOIN {_TERR_AT} t ON t.broker_id = q.broker_id AND t.ref_month = q.ref_month
    GROUP BY 1, 2
)
SELECT *,
    CASE WHEN quotes_net = 0 THEN CAST(0 AS DECIMAL(18,2)) ELSE {ratio_sql('proposals_total', 'quotes_net', 2, 100)} END
        AS conversion,
    CASE WHEN proposals_total = 0 THEN CAST(0 AS DECIMAL(18,2))
         ELSE {ratio_sql('policies_total', 'proposals_total', 2, 100)} END AS issue_rate
FROM g
"""


def reference_sql(template: str, as_of: dt.date = defaults.AS_OF, holidays: Iterable[dt.date] = defaults.HOLIDAYS,
                  k: int = 10) -> str:
    m = as_of.replace(day=1)
    c = day_counts(as_of, holidays)
    return template.format(m=m.isoformat(), m_ly=add_months(m, -12).isoformat(), pm=add_months(m, -1).isoformat(),
                           bd_elapsed=c["bd_elapsed"], bd_total=c["bd_total"], k=k)
