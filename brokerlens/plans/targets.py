"""Sales targets of the attainment mart, for the target sectors of one run month.

* ``budget_gap``: budget still to write, plainly and net of expected renewals.
* ``level_conversion_rates``: ticket and two conversion rates per sector at
  broker, advisor, branch and territory level (one exploded aggregate).
* ``ticket_fallback``: a zero broker rate is replaced by its advisor's, then
  its branch's, then its territory's.
* ``funnel_targets``: proposals and quotes needed to close the net gap.
* ``paced_targets``: targets prorated by business days elapsed.
* ``attach_targets`` / ``budget_attainment_mart``: targets copied onto every
  mart row of the broker and sector, and the month loaded into the mart.

Ratios are exact quotients rounded once, half away from zero.  The net gap
stays a double, as the upstream formula defines it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brokerlens import defaults
from brokerlens.functions.calendar import day_counts, resolve_as_of
from brokerlens.functions.exprs import norm_key, round_ratio
from brokerlens.functions.sqltext import ratio_sql
from brokerlens.paths import new_run_dir
from brokerlens.plans import attainment as at
from brokerlens.sinks.parquet import LoadAudit, read_partitioned, replace_period
from brokerlens.sources.tables import Tables

TARGET_SECTORS = ("CAMINHAO", "INDIVIDUAIS")
LEVELS = ("advisor", "branch", "territory")
_PARENT_COL = {"advisor": "advisor_code", "branch": "branch_code", "territory": "territory_code"}
_D2 = "decimal(18,2)"


def renewal_index_frame(spark: SparkSession, index: Mapping[int, float] | DataFrame | None) -> DataFrame:
    """Projected renewal percentage per territory (``territory_code``, ``rate``)."""
    schema = T.StructType([T.StructField("territory_code", T.LongType()),
                           T.StructField("rate", T.DecimalType(18, 2))])
    if isinstance(index, DataFrame):
        return index.select(F.col("territory_code").cast("long"), F.col("rate").cast(_D2))
    from decimal import Decimal
    rows = [(int(k), Decimal(str(v)).quantize(Decimal("0.01"))) for k, v in (index or {}).items()]
    return spark.createDataFrame(rows, schema)


def _month_rows(df: DataFrame, month_col: str, m: dt.date) -> DataFrame:
    return df.where(F.col(month_col) == F.lit(m)).withColumn("sector_key", norm_key("sector_name")) \
        .where(F.col("sector_key").isin(list(TARGET_SECTORS)))


def _dbl(c: str):
    return F.col(c).cast("double")


def budget_gap(t: Tables, as_of: dt.date, renewal_index: DataFrame) -> DataFrame:
    m = as_of.replace(day=1)
    z = F.lit(0)
    prem = _month_rows(at.premium_month(t, m), "ref_month", m).select(
        "broker_id", "sector_key", F.col("premium_total").alias("p"),
        *[z.alias(c) for c in ("rn", "rp", "ex")], F.lit(None).cast(_D2).alias("b"))
    ren = _month_rows(t.renewals_monthly, "ref_month", m).select(
        "broker_id", "sector_key", z.cast(_D2).alias("p"), F.col("policies_renewed").alias("rn"),
        F.col("premium_portfolio_renewed").alias("rp"), F.col("policies_expected").alias("ex"),
        F.lit(None).cast(_D2).alias("b"))
    brokers = at.current_brokers(t, m)
    bud = _month_rows(t.budget_monthly, "budget_month", m).where(norm_key("unit_name") == at.AUTO) \
        .join(brokers, "broker_id", "left_semi").select(
        "broker_id", "sector_key", z.cast(_D2).alias("p"), *[z.alias(c) for c in ("rn", "rp", "ex")],
        F.col("budget_amount").alias("b"))
    sums = prem.unionByName(ren).unionByName(bud).groupBy("broker_id", "sector_key").agg(
        F.coalesce(F.sum("b"), F.lit(0)).cast(_D2).alias("budget"),
        F.coalesce(F.sum("p"), F.lit(0)).cast(_D2).alias("premium"),
        F.coalesce(F.sum("rn"), F.lit(0)).cast("bigint").alias("renewed"),
        F.coalesce(F.sum("rp"), F.lit(0)).cast(_D2).alias("renewed_premium"),
        F.coalesce(F.sum("ex"), F.lit(0)).cast("bigint").alias("expected"),
    )
    territory = at.broker_hierarchy(t, m).select("broker_id", "territory_code")
    rate_of = renewal_index.groupBy("territory_code").agg(F.max("rate").alias("rate"))
    j = sums.join(territory, "broker_id", "left").join(rate_of, "territory_code", "left")
    rate = F.coalesce(F.col("rate"), F.lit(0).cast(_D2))
    adjust = F.when(F.col("renewed") == 0, F.lit(0.0)).otherwise(
        _dbl("renewed_premium") / _dbl("renewed") * (rate.cast("double") / 100 * _dbl("expected") - _dbl("renewed")))
    return j.select(
        "broker_id", "sector_key", "budget", "premium", "renewed", "renewed_premium", "expected",
        rate.alias("rate"), (F.col("budget") - F.col("premium")).cast(_D2).alias("gap"),
        (_dbl("budget") - _dbl("premium") - adjust).alias("net_gap"),
    )


def level_conversion_rates(t: Tables, as_of: dt.date) -> DataFrame:
    m = as_of.replace(day=1)
    z = F.lit(0)
    prem = _month_rows(at.premium_month(t, m), "ref_month", m).select(
        "broker_id", "sector_key", F.col("premium_new_policy").alias("np"), F.col("policies_new_policy").alias("npol"),
        *[z.alias(c) for c in ("nq", "tp", "rq", "ip")])
    quo = _month_rows(t.quotes_monthly, "ref_month", m).select(
        "broker_id", "sector_key", z.cast(_D2).alias("np"), z.alias("npol"), F.col("quotes_net").alias("nq"),
        F.col("proposals_total").alias("tp"), F.col("quotes_refused").alias("rq"),
        F.col("proposals_issued").alias("ip"))
    sums = ["np", "npol", "nq", "tp", "rq", "ip"]
    per_broker = prem.unionByName(quo).groupBy("broker_id", "sector_key").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in sums])
    h = at.broker_hierarchy(t, m).select(
        "broker_id", "advisor_code", "branch_code", "territory_code", F.lit(True).alias("_in"))
    j = per_broker.join(h, "broker_id", "left")
    entries = [F.struct(F.lit("broker").alias("level"), F.col("broker_id").cast("string").alias("code"),
                        F.lit(True).alias("keep"))]
    entries += [F.struct(F.lit(lv).alias("level"), F.col(_PARENT_COL[lv]).cast("string").alias("code"),
                         F.col("_in").isNotNull().alias("keep")) for lv in LEVELS]
    exploded = j.select("sector_key", *sums, F.explode(F.array(*entries)).alias("e")).where("e.keep")
    agg = exploded.groupBy(F.col("e.level").alias("level"), F.col("e.code").alias("level_code"), "sector_key").agg(
        F.sum("np").cast(_D2).alias("new_premium"), F.sum("npol").cast("bigint").alias("new_policies"),
        F.sum("nq").cast("bigint").alias("net_quotes"), F.sum("tp").cast("bigint").alias("total_proposals"),
        F.sum("rq").cast("bigint").alias("refused_quotes"), F.sum("ip").cast("bigint").alias("issued_proposals"))
    zero2 = F.lit(0).cast(_D2)
    return agg.select(
        "*",
        F.when(F.col("new_policies") <= 0, zero2).otherwise(
            round_ratio("new_premium", "new_policies", 2)).alias("ticket"),
        F.when(F.col("net_quotes") > 0, round_ratio("total_proposals", "net_quotes", 2, 100))
        .otherwise(zero2).alias("conversion"),
        F.when(F.col("refused_quotes") > 0, round_ratio("issued_proposals", "refused_quotes", 2, 100))
        .otherwise(zero2).alias("refusal"),
    )


def ticket_fallback(t: Tables, as_of: dt.date, rates: DataFrame | None = None) -> DataFrame:
    m = as_of.replace(day=1)
    rates = rates if rates is not None else level_conversion_rates(t, as_of)
    metrics = ["ticket", "conversion", "refusal"]
    brokers = rates.where(F.col("level") == "broker").select(
        F.col("level_code").cast("long").alias("broker_id"), "sector_key", *metrics)
    h = at.broker_hierarchy(t, m).select(
        "broker_id", *[F.col(c).cast("string").alias(c) for c in _PARENT_COL.values()])
    out = brokers.join(h, "broker_id", "left")
    for lv in LEVELS:
        parent = rates.where(F.col("level") == lv).select(
            F.col("level_code").alias(_PARENT_COL[lv]), "sector_key",
            *[F.col(c).alias(f"{lv}_{c}") for c in metrics])
        out = out.join(parent, [_PARENT_COL[lv], "sector_key"], "left")
    cols = []
    for c in metrics:
        val, lvl = F.col(c), F.when(F.col(c) != 0, F.lit("broker"))
        for lv in LEVELS:
            p = F.col(f"{lv}_{c}")
            take = (val.isNull() | (val == 0)) & p.isNotNull() & (p != 0)
            lvl = F.when(lvl.isNull() & take, F.lit(lv)).otherwise(lvl)
            val = F.when(take, p).otherwise(val)
        cols += [F.coalesce(F.when(val != 0, val), F.lit(0).cast(_D2)).cast(_D2).alias(c),
                 F.coalesce(lvl, F.lit("none")).alias(f"{c}_level")]
    return out.select("broker_id", "sector_key", *cols)


def funnel_targets(gap: DataFrame, fallback: DataFrame) -> DataFrame:
    j = gap.select("broker_id", "sector_key", "net_gap").join(
        fallback.select("broker_id", "sector_key", "ticket", "conversion", "refusal"),
        ["broker_id", "sector_key"], "left")
    zero2 = F.lit(0).cast(_D2)
    ticket = F.coalesce("ticket", zero2)
    conv = F.coalesce("conversion", zero2)
    ref = F.coalesce("refusal", zero2)
    proposals = F.when(ticket <= 0, F.lit(0)).otherwise(
        F.round(F.col("net_gap") / ticket.cast("double"), 0)).cast("int")
    s = j.select("broker_id", "sector_key", "net_gap", ticket.alias("ticket"), conv.alias("conversion"),
                 ref.alias("refusal"), proposals.alias("proposals_target"))
    base = F.when(F.col("conversion") <= 0, F.lit(0)).otherwise(
        round_ratio(F.col("proposals_target") * 100, "conversion", 0)).cast("int")
    s = s.withColumn("base_quotes", base)
    uplift = round_ratio(F.col("base_quotes").cast(_D2) * F.col("refusal"), F.lit(100), 0, in_scale=4).cast("int")
    s = s.withColumn("uplift", uplift)
    return s.withColumn("quotes_target", (F.col("base_quotes") + F.col("uplift")).cast("int"))


def _paced_columns(as_of: dt.date, holidays: Iterable[dt.date]) -> tuple[int, int, dict]:
    counts = day_counts(as_of, holidays)
    el, tot = counts["bd_elapsed"], counts["bd_total"]

    def pace(c: str):
        if tot == 0:
            return F.lit(0).cast("decimal(18,4)")
        return round_ratio(F.col(c) * F.lit(el), F.lit(tot), 4, in_scale=0)

    return el, tot, {"proposals_paced": pace("proposals_target"), "quotes_paced": pace("quotes_target")}


def paced_targets(funnel: DataFrame, as_of: dt.date, holidays: Iterable[dt.date] = ()) -> DataFrame:
    el, tot, paced = _paced_columns(as_of, holidays)
    return funnel.select(
        "broker_id", "sector_key", "proposals_target", "quotes_target",
        F.lit(el).alias("bd_elapsed"), F.lit(tot).alias("bd_total"),
        paced["proposals_paced"].alias("proposals_paced"), paced["quotes_paced"].alias("quotes_paced"))


TARGET_COLUMNS = ["ticket", "proposals_target", "conversion", "refusal", "base_quotes", "uplift",
                  "quotes_target", "quotes_paced", "proposals_paced"]


def sales_targets(t: Tables, as_of: dt.date, renewal_index: DataFrame,
                  holidays: Iterable[dt.date] = ()) -> DataFrame:
    """All nine target columns per (broker_id, sector_key)."""
    funnel = funnel_targets(budget_gap(t, as_of, renewal_index), ticket_fallback(t, as_of))
    _, _, paced = _paced_columns(as_of, holidays)
    return funnel.withColumns(paced).select("broker_id", "sector_key", *TARGET_COLUMNS)


def attach_targets(mart: DataFrame, targets: DataFrame) -> DataFrame:
    """Copy eight targets onto every mart row of the broker and sector; the uplift stays 0."""
    copied = [c for c in TARGET_COLUMNS if c != "uplift"]
    tg = targets.select(F.col("broker_id").alias("_b"), F.col("sector_key").alias("_s"),
                        *[F.col(c).alias(f"_t_{c}") for c in copied])
    j = mart.join(tg, (mart.broker_id == tg._b) & (mart.sector_name == tg._s), "left")
    types = {"ticket": _D2, "conversion": _D2, "refusal": _D2, "quotes_paced": "decimal(18,4)",
             "proposals_paced": "decimal(18,4)"}
    out = [F.col(c) for c in mart.columns]
    for c in TARGET_COLUMNS:
        ty = types.get(c, "int")
        src = F.lit(0) if c == "uplift" else F.coalesce(F.col(f"_t_{c}"), F.lit(0))
        out.append(src.cast(ty).alias(c))
    return j.select(*out)


def budget_attainment(t: Tables, as_of: dt.date, renewal_index: DataFrame,
                      holidays: Iterable[dt.date] = ()) -> DataFrame:
    """The 209-column mart of ``as_of``'s month.  Its measures and its targets are worked out side by side."""
    def measures() -> DataFrame:
        return t.shared(("consolidated", as_of), lambda: at.consolidate(t, as_of))

    def targets() -> DataFrame:
        return t.shared(("sales_targets", as_of), lambda: sales_targets(t, as_of, renewal_index, holidays))

    t.share_together([measures, targets])
    return attach_targets(measures(), targets())


def load_attainment(spark: SparkSession, mart: DataFrame, path: str, as_of: dt.date) -> LoadAudit:
    schema = mart.schema
    return replace_period(spark, mart, path, schema, "ref_month", as_of.replace(day=1))


# ------------------------------------------------------------------- job entries

_NO_INDEX: dict[int, float] = {}


def budget_gap_job(spark, base_dir, as_of=defaults.AS_OF, renewal_index=_NO_INDEX):
    return budget_gap(Tables(spark, base_dir), as_of, renewal_index_frame(spark, renewal_index))


def level_conversion_rates_job(spark, base_dir, as_of=defaults.AS_OF):
    return level_conversion_rates(Tables(spark, base_dir), as_of)


def ticket_fallback_job(spark, base_dir, as_of=defaults.AS_OF):
    return ticket_fallback(Tables(spark, base_dir), as_of)


def funnel_targets_job(spark, base_dir, as_of=defaults.AS_OF, renewal_index=_NO_INDEX):
    t = Tables(spark, base_dir)
    return funnel_targets(budget_gap(t, as_of, renewal_index_frame(spark, renewal_index)),
                          ticket_fallback(t, as_of))


def paced_targets_job(spark, base_dir, as_of=defaults.AS_OF, renewal_index=_NO_INDEX,
                      holidays=defaults.HOLIDAYS):
    return paced_targets(funnel_targets_job(spark, base_dir, as_of, renewal_index), as_of, holidays)


def target_attachment_job(spark, base_dir, as_of=defaults.AS_OF):
    t = Tables(spark, base_dir, persist_shared=True)
    idx = learned_renewal_index(t, as_of)
    mart = attach_targets(at.consolidate(t, as_of), sales_targets(t, as_of, idx, defaults.HOLIDAYS))
    return mart.select(*at.MART_DIMENSIONS, *TARGET_COLUMNS)


def learned_renewal_index(t: Tables, as_of: dt.date) -> DataFrame:
    from brokerlens.plans.models import renewal_index_projection
    m = as_of.replace(day=1)
    return renewal_index_projection(t.renewals_monthly, t.hierarchy_history).where(
        F.col("ref_month") == F.lit(m)).select("territory_code", F.col("projected_rate").alias("rate"))


def budget_attainment_mart_job(spark: SparkSession, base_dir: str, as_of: dt.date | None = defaults.AS_OF) -> DataFrame:
    """Build the mart with the learned renewal index, load its month and read it back.

    Without a run date the mart is that of yesterday.
    """
    as_of = resolve_as_of(as_of, dt.datetime.now())
    t = Tables(spark, base_dir, persist_shared=True)
    at.share_inputs(t, as_of)
    mart = budget_attainment(t, as_of, learned_renewal_index(t, as_of), defaults.HOLIDAYS)
    path = new_run_dir(spark, "attainment")
    schema = mart.schema
    load_attainment(spark, mart, path, as_of)
    t.release()
    return read_partitioned(spark, path, schema).select(*mart.columns).where(
        F.col("ref_month") == F.lit(as_of.replace(day=1)))


# ---------------------------------------------------------------- reference SQL


_CURB_SQL = """curb AS (
    SELECT broker_id, advisor_code, branch_code, territory_code FROM (
        SELECT *, row_number() OVER (PARTITION BY broker_id ORDER BY advisor_code NULLS FIRST,
                                     branch_code NULLS FIRST, territory_code NULLS FIRST) AS rn
        FROM hierarchy_history
        WHERE snapshot_month = (SELECT max(snapshot_month) FROM hierarchy_history
                                WHERE snapshot_month <= DATE '{m}')
    ) WHERE rn = 1
)"""
_SK = "upper(trim(sector_name))"
_IN_SECTORS = "IN ('CAMINHAO', 'INDIVIDUAIS')"

_GAP_CTES = _CURB_SQL + f""",
u AS (
    SELECT broker_id, {_SK} AS sector_key, premium_total AS p, 0 AS rn, 0 AS rp, 0 AS ex,
           CAST(NULL AS DECIMAL(18,2)) AS b
    FROM premium_monthly WHERE ref_month = DATE '{{m}}'
    UNION ALL
    SELECT broker_id, {_SK}, 0, policies_renewed, premium_portfolio_renewed, policies_expected, NULL
    FROM renewals_monthly WHERE ref_month = DATE '{{m}}'
    UNION ALL
    SELECT broker_id, {_SK}, 0, 0, 0, 0, budget_amount FROM budget_monthly
    WHERE budget_month = DATE '{{m}}' AND upper(trim(unit_name)) = 'AUTOMOVEL'
      AND broker_id IN (SELECT broker_id FROM hierarchy_history WHERE snapshot_month =
          (SELECT max(snapshot_month) FROM hierarchy_history WHERE snapshot_month <= DATE '{{m}}'))
), s AS (
    SELECT broker_id, sector_key,
        CAST(coalesce(sum(b), 0) AS DECIMAL(18,2)) AS budget,
        CAST(coalesce(sum(p), 0) AS DECIMAL(18,2)) AS premium,
        CAST(coalesce(sum(rn), 0) AS BIGINT) AS renewed,
        CAST(coalesce(sum(rp), 0) AS DECIMAL(18,2)) AS renewed_premium,
        CAST(coalesce(sum(ex), 0) AS BIGINT) AS expected
    FROM u WHERE sector_key {_IN_SECTORS} GROUP BY 1, 2
), ri AS (SELECT territory_code, max(rate) AS rate FROM ({{renewal_index}}) GROUP BY 1),
gap AS (
    SELECT s.broker_id, s.sector_key, budget, premium, renewed, renewed_premium, expected,
        CAST(coalesce(ri.rate, 0) AS DECIMAL(18,2)) AS rate,
        CAST(budget - premium AS DECIMAL(18,2)) AS gap,
        CAST(budget AS DOUBLE) - CAST(premium AS DOUBLE)
          - CASE WHEN renewed = 0 THEN 0 ELSE CAST(renewed_premium AS DOUBLE) / renewed
                 * (CAST(coalesce(ri.rate, 0) AS DOUBLE) / 100 * expected - renewed) END AS net_gap
    FROM s LEFT JOIN curb c ON c.broker_id = s.broker_id LEFT JOIN ri ON ri.territory_code = c.territory_code
)"""

BUDGET_GAP_SQL = "WITH " + _GAP_CTES + "\nSELECT * FROM gap"

_RATES_CTES = _CURB_SQL + f""",
ru AS (
    SELECT broker_id, {_SK} AS sector_key, premium_new_policy AS np, policies_new_policy AS npol,
           0 AS nq, 0 AS tp, 0 AS rq, 0 AS ip
    FROM premium_monthly WHERE ref_month = DATE '{{m}}'
    UNION ALL
    SELECT broker_id, {_SK}, 0, 0, quotes_net, proposals_total, quotes_refused, proposals_issued
    FROM quotes_monthly WHERE ref_month = DATE '{{m}}'
), rb AS (
    SELECT broker_id, sector_key, coalesce(sum(np), 0) AS np, coalesce(sum(npol), 0) AS npol,
        coalesce(sum(nq), 0) AS nq, coalesce(sum(tp), 0) AS tp, coalesce(sum(rq), 0) AS rq,
        coalesce(sum(ip), 0) AS ip
    FROM ru WHERE sector_key {_IN_SECTORS} GROUP BY 1, 2
), re AS (
    SELECT 'broker' AS level, CAST(broker_id AS VARCHAR) AS level_code, sector_key, np, npol, nq, tp, rq, ip FROM rb
    UNION ALL SELECT 'advisor', c.advisor_code, sector_key, np, npol, nq, tp, rq, ip FROM rb JOIN curb c USING (broker_id)
    UNION ALL SELECT 'branch', CAST(c.branch_code AS VARCHAR), sector_key, np, npol, nq, tp, rq, ip
        FROM rb JOIN curb c USING (broker_id)
    UNION ALL SELECT 'territory', CAST(c.territory_code AS VARCHAR), sector_key, np, npol, nq, tp, rq, ip
        FROM rb JOIN curb c USING (broker_id)
), rg AS (
    SELECT level, level_code, sector_key, CAST(sum(np) AS DECIMAL(18,2)) AS new_premium,
        CAST(sum(npol) AS BIGINT) AS new_policies, CAST(sum(nq) AS BIGINT) AS net_quotes,
        CAST(sum(tp) AS BIGINT) AS total_proposals, CAST(sum(rq) AS BIGINT) AS refused_quotes,
        CAST(sum(ip) AS BIGINT) AS issued_proposals
    FROM re GROUP BY 1, 2, 3
), rates AS (
    SELECT *,
        CASE WHEN new_policies <= 0 THEN CAST(0 AS DECIMAL(18,2))
             ELSE {ratio_sql('new_premium', 'new_policies', 2)} END AS ticket,
        CASE WHEN net_quotes > 0 THEN {ratio_sql('total_proposals', 'net_quotes', 2, 100)}
             ELSE CAST(0 AS DECIMAL(18,2)) END AS conversion,
        CASE WHEN refused_quotes > 0 THEN {ratio_sql('issued_proposals', 'refused_quotes', 2, 100)}
             ELSE CAST(0 AS DECIMAL(18,2)) END AS refusal
    FROM rg
)"""

LEVEL_CONVERSION_RATES_SQL = "WITH " + _RATES_CTES + "\nSELECT * FROM rates"


def _fallback_col(c: str) -> str:
    v = f"CASE WHEN br.{c} <> 0 THEN br.{c} WHEN a.{c} <> 0 THEN a.{c} WHEN b.{c} <> 0 THEN b.{c} " \
        f"WHEN t.{c} <> 0 THEN t.{c} ELSE CAST(0 AS DECIMAL(18,2)) END AS {c}"
    lv = f"CASE WHEN br.{c} <> 0 THEN 'broker' WHEN a.{c} <> 0 THEN 'advisor' WHEN b.{c} <> 0 THEN 'branch' " \
         f"WHEN t.{c} <> 0 THEN 'territory' ELSE 'none' END AS {c}_level"
    return v + ", " + lv


_FALLBACK_CTES = _RATES_CTES + f""",
br AS (SELECT CAST(level_code AS BIGINT) AS broker_id, sector_key, ticket, conversion, refusal
       FROM rates WHERE level = 'broker'),
fb AS (
    SELECT br.broker_id, br.sector_key, {_fallback_col('ticket')}, {_fallback_col('conversion')},
        {_fallback_col('refusal')}
    FROM br LEFT JOIN curb c ON c.broker_id = br.broker_id
    LEFT JOIN rates a ON a.level = 'advisor' AND a.level_code = c.advisor_code AND a.sector_key = br.sector_key
    LEFT JOIN rates b ON b.level = 'branch' AND b.level_code = CAST(c.branch_code AS VARCHAR)
                     AND b.sector_key = br.sector_key
    LEFT JOIN rates t ON t.level = 'territory' AND t.level_code = CAST(c.territory_code AS VARCHAR)
                     AND t.sector_key = br.sector_key
)"""

TICKET_FALLBACK_SQL = "WITH " + _FALLBACK_CTES + "\nSELECT * FROM fb"

_FUNNEL_CTES = _GAP_CTES + ",\n" + _FALLBACK_CTES.replace(_CURB_SQL + ",", "", 1) + f""",
fj AS (
    SELECT g.broker_id, g.sector_key, g.net_gap, coalesce(f.ticket, 0) AS ticket,
        coalesce(f.conversion, 0) AS conversion, coalesce(f.refusal, 0) AS refusal
    FROM gap g LEFT JOIN fb f ON f.broker_id = g.broker_id AND f.sector_key = g.sector_key
), fp AS (
    SELECT *, CAST(CASE WHEN ticket <= 0 THEN 0 ELSE round(net_gap / CAST(ticket AS DOUBLE)) END AS INTEGER)
        AS proposals_target FROM fj
), fq AS (
    SELECT *, CAST(CASE WHEN conversion <= 0 THEN 0
                        ELSE {ratio_sql('proposals_target * 100', 'conversion', 0)} END AS INTEGER) AS base_quotes
    FROM fp
), fu AS (
    SELECT *, CAST({ratio_sql('base_quotes * refusal', '100', 0, in_scale=4)} AS INTEGER) AS uplift FROM fq
), funnel AS (
    SELECT *, base_quotes + uplift AS quotes_target FROM fu
)"""

FUNNEL_TARGETS_SQL = "WITH " + _FUNNEL_CTES + "\nSELECT * FROM funnel"

PACED_TARGETS_SQL = "WITH " + _FUNNEL_CTES + f"""
SELECT broker_id, sector_key, proposals_target, quotes_target, {{bd_elapsed}} AS bd_elapsed,
    {{bd_total}} AS bd_total,
    CASE WHEN {{bd_total}} = 0 THEN CAST(0 AS DECIMAL(18,4))
         ELSE {ratio_sql('proposals_target * {bd_elapsed}', '{bd_total}', 4, in_scale=0)} END AS proposals_paced,
    CASE WHEN {{bd_total}} = 0 THEN CAST(0 AS DECIMAL(18,4))
         ELSE {ratio_sql('quotes_target * {bd_elapsed}', '{bd_total}', 4, in_scale=0)} END AS quotes_paced
FROM funnel
"""

_EMPTY_INDEX_SQL = "SELECT CAST(NULL AS BIGINT) AS territory_code, CAST(NULL AS DECIMAL(18,2)) AS rate WHERE false"


def reference_sql(template: str, as_of: dt.date = defaults.AS_OF, renewal_index: Mapping[int, float] | None = None,
                  holidays: Iterable[dt.date] = defaults.HOLIDAYS) -> str:
    idx = renewal_index or {}
    idx_sql = " UNION ALL ".join(
        f"SELECT CAST({k} AS BIGINT) AS territory_code, CAST({v} AS DECIMAL(18,2)) AS rate"
        for k, v in idx.items()) or _EMPTY_INDEX_SQL
    counts = day_counts(as_of, holidays)
    return template.format(m=as_of.replace(day=1).isoformat(), renewal_index=idx_sql,
                           bd_elapsed=counts["bd_elapsed"], bd_total=counts["bd_total"])
