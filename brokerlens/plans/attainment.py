"""Monthly auto-premium attainment mart per broker, line and sector.

Stages, for run month M:

1. ``missing_premium_keys``: keys known from history, budget, quotes,
   renewals or the current hierarchy that have no premium in M.
2. ``attainment_spine``: M's premium rows with their own attributes plus one
   zero row per missing key with the current hierarchy's attributes.
3. ``backfill_hierarchy``: rows without a territory take all 16 hierarchy
   attributes from this year's latest snapshot, then from the latest of any date.
4. ``fill_service_type``: missing service types from the advisor's type.
5. ``premium_period_measures``, ``quote_period_measures``,
   ``renewal_period_measures``, ``budget_period_measures``: one scan and one
   conditional aggregate per fact, for all comparison periods at once.
6. ``consolidate``: the spine summed over the 23 mart dimensions, with the
   period measures joined on the key (to one row per key, so they never
   multiply); ``plans.targets`` then attaches the sales targets.

Keys are (broker_id, line_key, sector_key), with line and sector trimmed and
upper-cased.  Every fact is aggregated while it is narrow and only the final
projection is 209 columns wide.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brokerlens import defaults
from brokerlens.functions.calendar import add_months, comparison_periods, in_period
from brokerlens.functions.exprs import norm_key, service_type_name
from brokerlens.operators.relational import (
    except_distinct,
    latest_snapshot,
    not_in_subquery,
    pick_greatest,
    pick_least,
    union_distinct,
)
from brokerlens.sources.tables import PREMIUM_KINDS, PROJECTIONS, Tables

KEY = ["broker_id", "line_key", "sector_key"]
AUTO = "AUTOMOVEL"
UNKNOWN_SECTOR = "INDETERMINADO"

HIERARCHY_ATTRS = [
    "broker_name", "tax_root", "advisor_code", "advisor_name", "branch_code", "branch_name",
    "territory_code", "territory_name", "channel1_code", "channel1_name", "channel2_code",
    "channel2_name", "channel3_code", "channel3_name", "agreement_id", "agreement_name",
]
SERVICE = ["service_type_id", "service_type_name"]
MART_DIMENSIONS = (
    ["ref_month", "as_of_date", "broker_id"] + HIERARCHY_ATTRS + SERVICE + ["line_name", "sector_name"]
)

PREMIUM_MEASURES = [f"premium_{k}" for k in PREMIUM_KINDS] + [f"policies_{k}" for k in PREMIUM_KINDS]
# Quote measures: source column -> mart column (two are renamed to keep names unique).
QUOTE_MEASURES = {
    "quote_premium_refused": "quote_premium_refused", "quote_premium_net": "quote_premium_net",
    "quote_premium_total": "quote_premium_total",
    **{f"{m}_{o}": f"{m}_{o}" for m in ("quotes", "effort", "effort_multicalc")
       for o in ("refused", "net", "total")},
    "proposals_issued": "proposals_issued", "proposals_pending": "proposals_pending",
    "proposals_total": "proposals_total", "policies_total": "quote_policies_total",
}
RENEWAL_MEASURES = [
    "policies_expected", "policies_offered", "policies_renewed", "policies_expected_partial",
    "policies_offered_partial", "policies_renewed_partial", "premium_portfolio_expected",
    "premium_guaranteed_expected", "premium_portfolio_renewed",
]
RENEWAL_PREV = ["policies_expected", "policies_offered", "policies_renewed"]
PERIODS = ["m", "m_ly", "pm", "pm_ly", "ytd", "pytd"]


def _is_money(name: str) -> bool:
    return "premium" in name or name.startswith("projection") or name.startswith("budget")


def _sum_type(name: str) -> str:
    return "decimal(18,2)" if _is_money(name) else "bigint"


def keyed(df: DataFrame, line_col: str = "line_name", sector_col: str = "sector_name") -> DataFrame:
    return df.withColumn("line_key", norm_key(line_col)).withColumn("sector_key", norm_key(sector_col))


def current_hierarchy(hierarchy_history: DataFrame, month: dt.date) -> DataFrame:
    """Rows of the newest snapshot on or before ``month``."""
    return latest_snapshot(hierarchy_history, "snapshot_month", month)


def current_broker_hierarchy(hierarchy_history: DataFrame, month: dt.date) -> DataFrame:
    """One current row per broker: the lowest advisor_code, branch_code, territory_code."""
    cur = current_hierarchy(hierarchy_history, month).select("broker_id", *HIERARCHY_ATTRS)
    return pick_least(cur, ["broker_id"], ["advisor_code", "branch_code", "territory_code"])


def broker_hierarchy(t: Tables, month: dt.date) -> DataFrame:
    """``current_broker_hierarchy`` built once per run and shared by every step."""
    return t.shared(("broker_hierarchy", month), lambda: current_broker_hierarchy(t.hierarchy_history, month))


def premium_month(t: Tables, month: dt.date) -> DataFrame:
    """Month ``month`` of the premium fact with its keys and the columns that the mart reads, shared by every step."""
    return t.shared(("premium_month", month), lambda: keyed(t.premium_monthly).where(F.col("ref_month") == F.lit(month)).select(
        "ref_month", "sector_name", *KEY, *HIERARCHY_ATTRS, *SERVICE, *PREMIUM_MEASURES, *PROJECTIONS))


def current_brokers(t: Tables, month: dt.date) -> DataFrame:
    """Distinct broker ids of the current hierarchy, shared by every step."""
    return t.shared(("current_brokers", month),
                    lambda: current_hierarchy(t.hierarchy_history, month).select("broker_id").distinct())


# ----------------------------------------------------------------- key discovery


def missing_premium_keys(t: Tables, as_of: dt.date) -> DataFrame:
    m = as_of.replace(day=1)
    this_month = premium_month(t, m)
    budget = (
        t.budget_monthly.where((F.col("budget_month") == F.lit(m)) & (norm_key("unit_name") == AUTO))
        .select("broker_id", norm_key("unit_name").alias("line_key"), norm_key("sector_name").alias("sector_key"))
    )
    brokers = current_brokers(t, m)
    unknown = not_in_subquery(brokers, this_month.select("broker_id"), "broker_id").select(
        "broker_id", F.lit(AUTO).alias("line_key"), F.lit(UNKNOWN_SECTOR).alias("sector_key"))
    known = union_distinct(
        premium_history(t, as_of).select(*KEY), budget, quote_history(t, as_of).select(*KEY),
        renewal_history(t, as_of).select(*KEY), unknown)
    return except_distinct(known, this_month.select(*KEY))


# ------------------------------------------------------------------------ spine


def attainment_spine(t: Tables, as_of: dt.date) -> DataFrame:
    """This month's premium rows plus zero rows for missing keys (current attributes)."""
    m = as_of.replace(day=1)
    measures = PREMIUM_MEASURES + PROJECTIONS
    prem = premium_month(t, m).select(*KEY, *HIERARCHY_ATTRS, *SERVICE, *measures)
    cur = broker_hierarchy(t, m)
    zeros = missing_premium_keys(t, as_of).join(cur, "broker_id", "left").select(
        *KEY, *HIERARCHY_ATTRS,
        F.lit(None).cast("int").alias("service_type_id"), F.lit(None).cast("string").alias("service_type_name"),
        *[F.lit(0).cast(_sum_type(c)).alias(c) for c in measures],
    )
    typed = prem.select(*KEY, *HIERARCHY_ATTRS, *SERVICE,
                        *[F.col(c).cast(_sum_type(c)).alias(c) for c in measures])
    return typed.unionByName(zeros)


def attainment_spine_rows(t: Tables, as_of: dt.date) -> DataFrame:
    """The month's keys and attribute sets with their premium; ``is_zero_row`` marks those that only fill gaps.

    Attributes are as delivered: what a later step repairs is still missing here.
    """
    m = as_of.replace(day=1)
    rows = premium_month(t, m).groupBy(*KEY, *HIERARCHY_ATTRS, *SERVICE).agg(
        F.sum("premium_total").cast("decimal(18,2)").alias("premium_total"))
    current = pick_greatest(current_hierarchy(t.hierarchy_history, m).select("broker_id", *HIERARCHY_ATTRS), ["broker_id"], [])
    zeros = missing_premium_keys(t, as_of).join(current, "broker_id", "left").select(
        *KEY, *HIERARCHY_ATTRS, F.lit(None).cast("int").alias("service_type_id"),
        F.lit(None).cast("string").alias("service_type_name"), F.lit(0).cast("decimal(18,2)").alias("premium_total"))
    return rows.withColumn("is_zero_row", F.lit(False)).unionByName(zeros.withColumn("is_zero_row", F.lit(True))).select(
        *KEY, *HIERARCHY_ATTRS, *SERVICE, "is_zero_row", "premium_total")


def _attr_struct(prefix: str = "") -> F.Column:
    return F.struct(*[F.col(f"{prefix}{a}").alias(a) for a in HIERARCHY_ATTRS])


def backfill_hierarchy(rows: DataFrame, hierarchy_history: DataFrame, as_of: dt.date) -> DataFrame:
    """Replace the 16 hierarchy attributes of rows whose territory_code is NULL.

    Pass 1 uses the broker's newest snapshot from January of the run year to
    the run month; a broker with none there gets all 16 attributes NULL.
    Pass 2, for rows still without territory, uses the broker's newest
    snapshot of any date.  The per-broker snapshot picks are one row per
    broker, so the joins never multiply rows.
    """
    m = as_of.replace(day=1)
    snaps = hierarchy_history.select("snapshot_month", "broker_id", *HIERARCHY_ATTRS)
    order = ["snapshot_month"]
    pass1 = pick_greatest(
        snaps.where(F.col("snapshot_month").between(F.lit(dt.date(m.year, 1, 1)), F.lit(m))),
        ["broker_id"], order).select("broker_id", _attr_struct().alias("_p1"))
    pass2 = pick_greatest(snaps, ["broker_id"], order).select("broker_id", _attr_struct().alias("_p2"))
    cols = rows.columns
    fixed = rows.join(pass1, "broker_id", "left").join(pass2, "broker_id", "left")
    after1 = F.col("_p1")  # NULL struct when no snapshot this year: every attribute NULL
    snapshot = F.when(after1.getField("territory_code").isNull(), F.col("_p2")).otherwise(after1)
    chosen = F.when(F.col("territory_code").isNull(), snapshot)
    return fixed.select(*[
        F.when(F.col("territory_code").isNull(), chosen.getField(c)).otherwise(F.col(c)).alias(c)
        if c in HIERARCHY_ATTRS else F.col(c) for c in cols])


def advisor_service_type(app_users: DataFrame) -> DataFrame:
    return (
        app_users.where((F.col("active") == 1) & (F.col("role_id") == 2))
        .groupBy(F.col("tax_id").alias("advisor_code"))
        .agg(F.max("service_type_id").alias("service_type_id"))
    )


def fill_service_type(rows: DataFrame, app_users: DataFrame) -> DataFrame:
    """Missing type ids from the advisor's type, then missing names from the id."""
    adv = F.broadcast(advisor_service_type(app_users).select(
        "advisor_code", F.col("service_type_id").alias("_adv_type")))
    j = rows.join(adv, "advisor_code", "left")
    type_id = F.coalesce(F.col("service_type_id"), F.col("_adv_type"))
    return j.select(*[
        type_id.alias(c) if c == "service_type_id"
        else F.coalesce(F.col(c), service_type_name(type_id)).alias(c) if c == "service_type_name"
        else F.col(c)
        for c in rows.columns
    ])


# -------------------------------------------------------------- period measures


def _period_sums(df: DataFrame, measures: dict[str, str], periods: dict, suffix,
                 scan: tuple[dt.date, dt.date] | None = None) -> DataFrame:
    """Per key, conditional sums of ``measures`` for each period, in one scan.

    The scan covers ``scan`` when given (a wider range, so the same aggregate
    also yields every key seen in it) and otherwise just the periods.  Column
    ``_in_periods`` tells keys with a row in some period from the others.
    """
    aggs = []
    for p, rng in periods.items():
        cond = in_period("ref_month", rng)
        for src, dst in measures.items():
            aggs.append(F.coalesce(F.sum(F.when(cond, F.col(src))), F.lit(0)).cast(_sum_type(dst))
                        .alias(dst + suffix(p)))
    in_any = reduce(lambda a, b: a | b, [in_period("ref_month", r) for r in periods.values()])
    scope = in_period("ref_month", scan) if scan else in_any
    return keyed(df).where(scope).groupBy(*KEY).agg(*aggs, F.max(in_any).alias("_in_periods"))


def _sfx(p: str) -> str:
    return "" if p == "m" else f"_{p}"


def _premium_history(premium_monthly: DataFrame, as_of: dt.date) -> DataFrame:
    m = as_of.replace(day=1)
    periods = {p: r for p, r in comparison_periods(as_of).items() if p != "m"}
    # Year to date ends last month, but in January it is January itself.
    scan = (dt.date(m.year - 1, 1, 1), max(last for _, last in periods.values()))
    return _period_sums(premium_monthly, {c: c for c in PREMIUM_MEASURES}, periods, _sfx, scan)


def _quote_history(quotes_monthly: DataFrame, as_of: dt.date) -> DataFrame:
    m = as_of.replace(day=1)
    return _period_sums(quotes_monthly, QUOTE_MEASURES, comparison_periods(as_of), _sfx,
                        (dt.date(m.year - 1, 1, 1), m))


def _renewal_history(renewals_monthly: DataFrame, as_of: dt.date) -> DataFrame:
    m = as_of.replace(day=1)
    pm = add_months(m, -1)
    cur = F.col("ref_month") == F.lit(m)
    prev = F.col("ref_month") == F.lit(pm)
    aggs = [F.coalesce(F.sum(F.when(cur, F.col(c))), F.lit(0)).cast(_sum_type(c)).alias(c) for c in RENEWAL_MEASURES]
    aggs += [F.coalesce(F.sum(F.when(prev, F.col(c))), F.lit(0)).cast("bigint").alias(f"{c}_pm") for c in RENEWAL_PREV]
    scope = F.col("ref_month").between(F.lit(dt.date(m.year - 1, 1, 1)), F.lit(m))
    return keyed(renewals_monthly).where(scope).groupBy(*KEY).agg(*aggs, F.max(cur | prev).alias("_in_periods"))


def premium_history(t: Tables, as_of: dt.date) -> DataFrame:
    """Premium from January of last year to last month, per key: keys seen and period sums."""
    return t.shared(("premium_history", as_of), lambda: _premium_history(t.premium_monthly, as_of))


def quote_history(t: Tables, as_of: dt.date) -> DataFrame:
    return t.shared(("quote_history", as_of), lambda: _quote_history(t.quotes_monthly, as_of))


def renewal_history(t: Tables, as_of: dt.date) -> DataFrame:
    return t.shared(("renewal_history", as_of), lambda: _renewal_history(t.renewals_monthly, as_of))


def share_inputs(t: Tables, as_of: dt.date) -> None:
    """Store the mart's shared inputs, which do not depend on each other, at the same time."""
    month = as_of.replace(day=1)
    t.share_together([
        lambda: quote_history(t, as_of), lambda: premium_history(t, as_of), lambda: premium_month(t, month),
        lambda: renewal_history(t, as_of), lambda: broker_hierarchy(t, month), lambda: current_brokers(t, month)])


def _in_periods(df: DataFrame) -> DataFrame:
    return df.where(F.col("_in_periods")).drop("_in_periods")


def premium_period_measures(premium_monthly: DataFrame, as_of: dt.date) -> DataFrame:
    periods = {p: r for p, r in comparison_periods(as_of).items() if p != "m"}
    return _period_sums(premium_monthly, {m: m for m in PREMIUM_MEASURES}, periods, _sfx).drop("_in_periods")


def quote_period_measures(quotes_monthly: DataFrame, as_of: dt.date) -> DataFrame:
    return _period_sums(quotes_monthly, QUOTE_MEASURES, comparison_periods(as_of), _sfx).drop("_in_periods")


def renewal_period_measures(renewals_monthly: DataFrame, as_of: dt.date) -> DataFrame:
    m = as_of.replace(day=1)
    pm = add_months(m, -1)
    cur = F.col("ref_month") == F.lit(m)
    prev = F.col("ref_month") == F.lit(pm)
    aggs = [F.coalesce(F.sum(F.when(cur, F.col(c))), F.lit(0)).cast(_sum_type(c)).alias(c) for c in RENEWAL_MEASURES]
    aggs += [F.coalesce(F.sum(F.when(prev, F.col(c))), F.lit(0)).cast("bigint").alias(f"{c}_pm") for c in RENEWAL_PREV]
    return keyed(renewals_monthly).where(cur | prev).groupBy(*KEY).agg(*aggs)


def budget_period_measures(budget_monthly: DataFrame, hierarchy_history: DataFrame, as_of: dt.date,
                           brokers: DataFrame | None = None) -> DataFrame:
    m = as_of.replace(day=1)
    jan = dt.date(m.year, 1, 1)
    ytd_end = max(jan, add_months(m, -1))
    if brokers is None:
        brokers = current_hierarchy(hierarchy_history, m).select("broker_id").distinct()
    cur = F.col("budget_month") == F.lit(m)
    ytd = F.col("budget_month").between(F.lit(jan), F.lit(ytd_end))
    rows = (
        budget_monthly.where((cur | ytd) & (norm_key("unit_name") == AUTO))
        .join(brokers, "broker_id", "left_semi")
    )
    return rows.groupBy("broker_id", F.lit(AUTO).alias("line_key"), norm_key("sector_name").alias("sector_key")).agg(
        F.coalesce(F.sum(F.when(cur, F.col("budget_amount"))), F.lit(0)).cast("decimal(18,2)").alias("budget_m"),
        F.coalesce(F.sum(F.when(ytd, F.col("budget_amount"))), F.lit(0)).cast("decimal(18,2)").alias("budget_ytd"),
    )


# ------------------------------------------------------------------ consolidation


def repaired_spine(t: Tables, as_of: dt.date) -> DataFrame:
    spine = attainment_spine(t, as_of)
    return fill_service_type(backfill_hierarchy(spine, t.hierarchy_history, as_of), t.app_users)


def consolidate(t: Tables, as_of: dt.date) -> DataFrame:
    """Spine summed over the mart dimensions, with all period measures joined per key.

    A key that ends up on several dimension rows (a broker that changed
    advisor within the month) gets its joined measures on the row with the
    lowest attributes only, so no measure is counted twice.
    """
    m = as_of.replace(day=1)
    spine = repaired_spine(t, as_of)
    own = PREMIUM_MEASURES + PROJECTIONS
    dims = ["broker_id"] + HIERARCHY_ATTRS + SERVICE + ["line_key", "sector_key"]
    summed = spine.groupBy(*dims).agg(*[F.sum(c).cast(_sum_type(c)).alias(c) for c in own])
    rank = Window.partitionBy(*KEY).orderBy(*[F.col(c).asc_nulls_first() for c in HIERARCHY_ATTRS + SERVICE])
    ranked = summed.withColumn("_primary", F.row_number().over(rank) == 1)
    tables = [
        _in_periods(premium_history(t, as_of)),
        _in_periods(quote_history(t, as_of)),
        budget_period_measures(t.budget_monthly, t.hierarchy_history, as_of, current_brokers(t, m))
        .withColumnRenamed("budget_m", "budget_amount").withColumnRenamed("budget_ytd", "budget_amount_ytd"),
        _in_periods(renewal_history(t, as_of)),
    ]
    # The tables have one row per key each; one grouping brings them together, so the spine is joined once.
    joined_cols = [c for table in tables for c in table.columns if c not in KEY]
    measures = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables).groupBy(
        *[F.col(k).alias(f"_{k}") for k in KEY]).agg(*[F.max(c).alias(c) for c in joined_cols])
    same_key = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in KEY])
    out = ranked.join(measures, same_key & F.col("_primary"), "left").select(
        *ranked.columns, *[F.coalesce(F.col(c), F.lit(0)).cast(_sum_type(c)).alias(c) for c in joined_cols])
    return out.select(
        F.lit(m).alias("ref_month"), F.lit(as_of).alias("as_of_date"), "broker_id", *HIERARCHY_ATTRS, *SERVICE,
        F.col("line_key").alias("line_name"), F.col("sector_key").alias("sector_name"),
        *own, *joined_cols)


# ------------------------------------------------------------------- job entries


def advisor_service_type_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return advisor_service_type(Tables(spark, base_dir).app_users)


def missing_premium_keys_job(spark, base_dir, as_of=defaults.AS_OF):
    # Nothing is stored here, so Spark drops the period sums that only the mart reads.
    return missing_premium_keys(Tables(spark, base_dir), as_of)


def attainment_spine_rows_job(spark: SparkSession, base_dir: str, as_of: dt.date = defaults.AS_OF) -> DataFrame:
    return attainment_spine_rows(Tables(spark, base_dir), as_of)


def attainment_spine_job(spark, base_dir, as_of=defaults.AS_OF):
    return attainment_spine(Tables(spark, base_dir), as_of)


def hierarchy_backfill(premium_monthly: DataFrame, hierarchy_history: DataFrame, as_of: dt.date) -> DataFrame:
    m = as_of.replace(day=1)
    rows = premium_monthly.where(F.col("ref_month") == F.lit(m)).select(
        "broker_id", "line_name", "sector_name", "premium_total", *HIERARCHY_ATTRS)
    return backfill_hierarchy(rows, hierarchy_history, as_of)


def hierarchy_backfill_job(spark, base_dir, as_of=defaults.AS_OF):
    t = Tables(spark, base_dir)
    return hierarchy_backfill(t.premium_monthly, t.hierarchy_history, as_of)


def service_type_fill(premium_monthly: DataFrame, app_users: DataFrame, as_of: dt.date) -> DataFrame:
    m = as_of.replace(day=1)
    rows = premium_monthly.where(F.col("ref_month") == F.lit(m)).select(
        "broker_id", "line_name", "sector_name", "advisor_code", *SERVICE)
    return fill_service_type(rows, app_users)


def service_type_fill_job(spark, base_dir, as_of=defaults.AS_OF):
    t = Tables(spark, base_dir)
    return service_type_fill(t.premium_monthly, t.app_users, as_of)


def premium_period_measures_job(spark, base_dir, as_of=defaults.AS_OF):
    return premium_period_measures(Tables(spark, base_dir).premium_monthly, as_of)


def quote_period_measures_job(spark, base_dir, as_of=defaults.AS_OF):
    return quote_period_measures(Tables(spark, base_dir).quotes_monthly, as_of)


def renewal_period_measures_job(spark, base_dir, as_of=defaults.AS_OF):
    return renewal_period_measures(Tables(spark, base_dir).renewals_monthly, as_of)


def budget_period_measures_job(spark, base_dir, as_of=defaults.AS_OF):
    t = Tables(spark, base_dir)
    return budget_period_measures(t.budget_monthly, t.hierarchy_history, as_of)


def attainment_consolidation_job(spark, base_dir, as_of=defaults.AS_OF):
    return consolidate(Tables(spark, base_dir, persist_shared=True), as_of)


# ---------------------------------------------------------------- reference SQL


def sql_params(as_of: dt.date = defaults.AS_OF) -> dict:
    """Dates that fill the reference SQL templates below for one run date."""
    p = comparison_periods(as_of)
    m = as_of.replace(day=1)
    out = {"m": m.isoformat(), "pm": add_months(m, -1).isoformat(),
           "jan_y": dt.date(m.year, 1, 1).isoformat(), "jan_ly": dt.date(m.year - 1, 1, 1).isoformat(),
           "ytd_budget_end": max(dt.date(m.year, 1, 1), add_months(m, -1)).isoformat()}
    for k, (lo, hi) in p.items():
        out[f"{k}_lo"], out[f"{k}_hi"] = lo.isoformat(), hi.isoformat()
    return out


_NK = "upper(trim({c}))"
_KEY_SQL = "broker_id, upper(trim(line_name)) AS line_key, upper(trim(sector_name)) AS sector_key"
_CUR_SQL = ("(SELECT max(snapshot_month) FROM hierarchy_history WHERE snapshot_month <= DATE '{m}')")

ADVISOR_SERVICE_TYPE_SQL = """
SELECT tax_id AS advisor_code, max(service_type_id) AS service_type_id
FROM app_users WHERE active = 1 AND role_id = 2 GROUP BY tax_id
"""

MISSING_PREMIUM_KEYS_SQL = f"""
WITH known AS (
    SELECT {_KEY_SQL} FROM premium_monthly
    WHERE ref_month BETWEEN DATE '{{jan_ly}}' AND DATE '{{pm}}'
    UNION
    SELECT broker_id, upper(trim(unit_name)), upper(trim(sector_name)) FROM budget_monthly
    WHERE budget_month = DATE '{{m}}' AND upper(trim(unit_name)) = 'AUTOMOVEL'
    UNION
    SELECT {_KEY_SQL} FROM quotes_monthly WHERE ref_month BETWEEN DATE '{{jan_ly}}' AND DATE '{{m}}'
    UNION
    SELECT {_KEY_SQL} FROM renewals_monthly WHERE ref_month BETWEEN DATE '{{jan_ly}}' AND DATE '{{m}}'
    UNION
    SELECT broker_id, 'AUTOMOVEL', 'INDETERMINADO' FROM hierarchy_history
    WHERE snapshot_month = {_CUR_SQL}
      AND broker_id NOT IN (SELECT broker_id FROM premium_monthly WHERE ref_month = DATE '{{m}}')
)
SELECT * FROM known
EXCEPT
SELECT {_KEY_SQL} FROM premium_monthly WHERE ref_month = DATE '{{m}}'
"""

_ATTRS_SQL = ", ".join(HIERARCHY_ATTRS)
_PICK_ORDER = ", ".join(f"{a} DESC NULLS LAST" for a in HIERARCHY_ATTRS)

HIERARCHY_BACKFILL_SQL = f"""
WITH r AS (
    SELECT broker_id, line_name, sector_name, premium_total, {_ATTRS_SQL}
    FROM premium_monthly WHERE ref_month = DATE '{{m}}'
), p1 AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY broker_id ORDER BY snapshot_month DESC, {_PICK_ORDER}) AS rn
        FROM hierarchy_history WHERE snapshot_month BETWEEN DATE '{{jan_y}}' AND DATE '{{m}}'
    ) WHERE rn = 1
), p2 AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY broker_id ORDER BY snapshot_month DESC, {_PICK_ORDER}) AS rn
        FROM hierarchy_history
    ) WHERE rn = 1
)
SELECT r.broker_id, r.line_name, r.sector_name, r.premium_total,
    {", ".join(f"CASE WHEN r.territory_code IS NOT NULL THEN r.{a} WHEN p1.territory_code IS NOT NULL THEN p1.{a} ELSE p2.{a} END AS {a}" for a in HIERARCHY_ATTRS)}
FROM r LEFT JOIN p1 ON p1.broker_id = r.broker_id LEFT JOIN p2 ON p2.broker_id = r.broker_id
"""

SERVICE_TYPE_FILL_SQL = f"""
WITH adv AS ({ADVISOR_SERVICE_TYPE_SQL})
SELECT p.broker_id, p.line_name, p.sector_name, p.advisor_code,
    coalesce(p.service_type_id, adv.service_type_id) AS service_type_id,
    coalesce(p.service_type_name,
             CASE coalesce(p.service_type_id, adv.service_type_id)
                  WHEN 1 THEN 'Consultivo' WHEN 2 THEN 'Transacional' WHEN 3 THEN 'Digital Assistido' END)
        AS service_type_name
FROM premium_monthly p LEFT JOIN adv ON adv.advisor_code = p.advisor_code
WHERE p.ref_month = DATE '{{m}}'
"""


def _period_sql(table: str, measures: list[str] | dict[str, str], periods: list[str]) -> str:
    names = measures if isinstance(measures, dict) else {c: c for c in measures}
    cols = []
    for p in periods:
        cond = f"ref_month BETWEEN DATE '{{{p}_lo}}' AND DATE '{{{p}_hi}}'"
        for c, out in names.items():
            ty = "DECIMAL(18,2)" if _is_money(out) else "BIGINT"
            cols.append(f"CAST(coalesce(sum(CASE WHEN {cond} THEN {c} END), 0) AS {ty}) AS {out}{_sfx(p)}")
    scope = " OR ".join(f"ref_month BETWEEN DATE '{{{p}_lo}}' AND DATE '{{{p}_hi}}'" for p in periods)
    return (f"SELECT {_KEY_SQL},\n    " + ",\n    ".join(cols)
            + f"\nFROM {table} WHERE {scope}\nGROUP BY 1, 2, 3")


PREMIUM_PERIOD_MEASURES_SQL = _period_sql("premium_monthly", PREMIUM_MEASURES, ["m_ly", "pm", "pm_ly", "ytd", "pytd"])

QUOTE_PERIOD_MEASURES_SQL = _period_sql("quotes_monthly", QUOTE_MEASURES, PERIODS)

RENEWAL_PERIOD_MEASURES_SQL = (
    f"SELECT {_KEY_SQL},\n    "
    + ",\n    ".join(
        f"CAST(coalesce(sum(CASE WHEN ref_month = DATE '{{m}}' THEN {c} END), 0) AS "
        f"{'DECIMAL(18,2)' if _is_money(c) else 'BIGINT'}) AS {c}" for c in RENEWAL_MEASURES)
    + ",\n    "
    + ",\n    ".join(
        f"CAST(coalesce(sum(CASE WHEN ref_month = DATE '{{pm}}' THEN {c} END), 0) AS BIGINT) AS {c}_pm"
        for c in RENEWAL_PREV)
    + "\nFROM renewals_monthly WHERE ref_month IN (DATE '{m}', DATE '{pm}')\nGROUP BY 1, 2, 3"
)

BUDGET_PERIOD_MEASURES_SQL = f"""
SELECT broker_id, 'AUTOMOVEL' AS line_key, upper(trim(sector_name)) AS sector_key,
    CAST(coalesce(sum(CASE WHEN budget_month = DATE '{{m}}' THEN budget_amount END), 0) AS DECIMAL(18,2)) AS budget_m,
    CAST(coalesce(sum(CASE WHEN budget_month BETWEEN DATE '{{jan_y}}' AND DATE '{{ytd_budget_end}}'
                           THEN budget_amount END), 0) AS DECIMAL(18,2)) AS budget_ytd
FROM budget_monthly
WHERE upper(trim(unit_name)) = 'AUTOMOVEL'
  AND (budget_month = DATE '{{m}}' OR budget_month BETWEEN DATE '{{jan_y}}' AND DATE '{{ytd_budget_end}}')
  AND broker_id IN (SELECT broker_id FROM hierarchy_history WHERE snapshot_month = {_CUR_SQL})
GROUP BY 1, 2, 3
"""


def reference_sql(template: str, as_of: dt.date = defaults.AS_OF) -> str:
    return template.format(**sql_params(as_of))
