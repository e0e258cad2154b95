"""Life-product portfolio scorecard per broker group (monthly mart).

For one run month the job sums the life portfolio over 18 dimension columns
(broker group, hierarchy, channels, agreement, service type), derives the
month and year-to-date KPIs (ticket, cancellation, growth, attainment and
projected attainment) and two flags on the *rounded* KPIs, and replaces that
month in a month-partitioned table.

Plan shape: a pruned scan of one ``ref_month``, partial aggregation, one
shuffle on the dimension columns, final aggregation, projection.  The KPI
ratios are exact quotients rounded once, half away from zero.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brokerlens import defaults
from brokerlens.functions.exprs import growth_pct, safe_ratio
from brokerlens.functions.sqltext import growth_sql, safe_ratio_sql
from brokerlens.paths import new_run_dir
from brokerlens.sinks.parquet import LoadAudit, path_exists, read_partitioned, replace_period
from brokerlens.sources.tables import Tables

DIMENSIONS = [
    "tax_root", "group_name", "territory_code", "territory_name", "branch_code", "branch_name",
    "advisor_code", "advisor_name", "channel1_code", "channel1_name", "channel2_code",
    "channel2_name", "channel3_code", "channel3_name", "agreement_id", "agreement_name",
    "service_type_name", "service_type_id",
]
MONEY_MEASURES = [
    "premium_total", "premium_cancelled", "premium_total_last_year", "budget_amount",
    "projected_premium",
]

_DEC2 = T.DecimalType(18, 2)
_DEC1 = T.DecimalType(18, 1)


def _kpi_fields(sfx: str) -> list[tuple[str, T.DataType]]:
    return [
        (f"policies_total{sfx}", T.IntegerType()), (f"ticket{sfx}", _DEC2),
        (f"premium_total{sfx}", _DEC2), (f"cancellation_pct{sfx}", _DEC1),
        (f"premium_total_last_year{sfx}", _DEC2), (f"growth_pct{sfx}", _DEC1),
        (f"budget_amount{sfx}", _DEC2), (f"attainment_pct{sfx}", _DEC1),
        (f"projected_attainment_pct{sfx}", _DEC1), (f"projected_premium{sfx}", _DEC2),
        (f"premium_cancelled{sfx}", _DEC2),
    ]


_DIM_TYPES = {
    "territory_code": T.LongType(), "branch_code": T.LongType(), "channel1_code": T.IntegerType(),
    "channel2_code": T.IntegerType(), "channel3_code": T.LongType(), "agreement_id": T.IntegerType(),
    "service_type_id": T.IntegerType(),
}

SCORECARD_SCHEMA = T.StructType(
    [T.StructField(c, _DIM_TYPES.get(c, T.StringType())) for c in DIMENSIONS]
    + [T.StructField("sector_name", T.StringType()), T.StructField("ref_month", T.DateType()),
       T.StructField("as_of_date", T.DateType())]
    + [T.StructField(n, t) for n, t in _kpi_fields("") + _kpi_fields("_ytd")]
    + [T.StructField(f, T.IntegerType()) for f in
       ("flag_below_target", "flag_below_target_ytd", "flag_declining", "flag_declining_ytd")]
)
SCORECARD_COLUMNS = [f.name for f in SCORECARD_SCHEMA.fields]


def _kpis(sfx: str) -> list:
    p = f"premium_total{sfx}"
    return [
        F.coalesce(F.col(f"s_policies_total{sfx}"), F.lit(0)).cast("int").alias(f"policies_total{sfx}"),
        safe_ratio(f"s_{p}", f"s_policies_total{sfx}", 2).alias(f"ticket{sfx}"),
        F.coalesce(F.col(f"s_{p}"), F.lit(0)).cast(_DEC2).alias(p),
        F.abs(safe_ratio(f"s_premium_cancelled{sfx}", f"s_{p}", 1, 100)).alias(f"cancellation_pct{sfx}"),
        F.coalesce(F.col(f"s_premium_total_last_year{sfx}"), F.lit(0)).cast(_DEC2)
        .alias(f"premium_total_last_year{sfx}"),
        growth_pct(f"s_{p}", f"s_premium_total_last_year{sfx}").alias(f"growth_pct{sfx}"),
        F.coalesce(F.col(f"s_budget_amount{sfx}"), F.lit(0)).cast(_DEC2).alias(f"budget_amount{sfx}"),
        safe_ratio(f"s_{p}", f"s_budget_amount{sfx}", 1, 100).alias(f"attainment_pct{sfx}"),
        safe_ratio(f"s_projected_premium{sfx}", f"s_budget_amount{sfx}", 1, 100)
        .alias(f"projected_attainment_pct{sfx}"),
        F.coalesce(F.col(f"s_projected_premium{sfx}"), F.lit(0)).cast(_DEC2)
        .alias(f"projected_premium{sfx}"),
        F.coalesce(F.col(f"s_premium_cancelled{sfx}"), F.lit(0)).cast(_DEC2)
        .alias(f"premium_cancelled{sfx}"),
    ]


def portfolio_scorecard(life_portfolio: DataFrame, as_of: dt.date) -> DataFrame:
    """The scorecard rows of ``as_of``'s month (47 columns, one row per dimension set)."""
    month = as_of.replace(day=1)
    sums = []
    for sfx in ("", "_ytd"):
        sums.append(F.sum(f"policies_total{sfx}").alias(f"s_policies_total{sfx}"))
        sums += [F.sum(f"{m}{sfx}").alias(f"s_{m}{sfx}") for m in MONEY_MEASURES]
    agg = (
        life_portfolio.where(F.col("ref_month") == F.lit(month))
        .groupBy(*DIMENSIONS)
        .agg(*sums)
    )
    kpis = agg.select(
        *DIMENSIONS,
        F.lit(None).cast("string").alias("sector_name"),
        F.lit(month).alias("ref_month"),
        F.lit(as_of).alias("as_of_date"),
        *_kpis(""),
        *_kpis("_ytd"),
    )
    return kpis.select(
        *[c for c in SCORECARD_COLUMNS if not c.startswith("flag_")],
        F.when(F.col("attainment_pct") < 100, 1).otherwise(0).alias("flag_below_target"),
        F.when(F.col("attainment_pct_ytd") < 100, 1).otherwise(0).alias("flag_below_target_ytd"),
        F.when(F.col("growth_pct") < 0, 1).otherwise(0).alias("flag_declining"),
        F.when(F.col("growth_pct_ytd") < 0, 1).otherwise(0).alias("flag_declining_ytd"),
    )


AUDIT_SCHEMA = "load_no int, ref_month date, rows_deleted bigint, rows_inserted bigint"


def read_load_audit(spark: SparkSession, path: str) -> DataFrame:
    """One row per load of the scorecard table at ``path``, numbered in load order."""
    audit = f"{path.rstrip('/')}_audit"
    return spark.read.schema(AUDIT_SCHEMA).parquet(audit) if path_exists(spark, audit) else spark.createDataFrame(
        [], AUDIT_SCHEMA)


def load_scorecard(spark: SparkSession, scorecard: DataFrame, path: str, as_of: dt.date) -> LoadAudit:
    """Replace ``as_of``'s month of the scorecard table at ``path`` (created if missing) and record the load."""
    month = as_of.replace(day=1)
    load = replace_period(spark, scorecard, path, SCORECARD_SCHEMA, "ref_month", month)
    number = (read_load_audit(spark, path).agg(F.max("load_no")).first()[0] or 0) + 1
    spark.createDataFrame([(number, month, load.deleted, load.inserted)], AUDIT_SCHEMA).coalesce(1).write.mode(
        "append").parquet(f"{path.rstrip('/')}_audit")
    return load


def scorecard_load_audit_job(spark: SparkSession, base_dir: str, reload: tuple[dt.date, ...] = ()) -> DataFrame:
    """Load every month, then ``reload`` (the newest month by default) again, and read the stored audit."""
    t = Tables(spark, base_dir)
    lo, hi = t.life_portfolio.agg(F.min("ref_month"), F.max("ref_month")).first()
    path = new_run_dir(spark, "scorecard-loads")
    for month in [*_months(lo, hi), *(sorted(reload) or [hi])] if lo else []:
        load_scorecard(spark, portfolio_scorecard(t.life_portfolio, month), path, month)
    return read_load_audit(spark, path)


def read_scorecard(spark: SparkSession, path: str) -> DataFrame:
    return read_partitioned(spark, path, SCORECARD_SCHEMA).select(*SCORECARD_COLUMNS)


def portfolio_scorecard_job(spark: SparkSession, base_dir: str, as_of: dt.date = defaults.AS_OF) -> DataFrame:
    """Compute the run month, load it into a fresh scorecard table and read the month back."""
    t = Tables(spark, base_dir)
    path = new_run_dir(spark, "scorecard")
    load_scorecard(spark, portfolio_scorecard(t.life_portfolio, as_of), path, as_of)
    return read_scorecard(spark, path).where(F.col("ref_month") == F.lit(as_of.replace(day=1)))


def scorecard_flag_counts(scorecard: DataFrame) -> DataFrame:
    """Per territory (and one total row), how many scorecard rows carry each flag."""
    flags = ["flag_below_target", "flag_declining", "flag_below_target_ytd", "flag_declining_ytd"]
    names = ["below_target", "declining", "below_target_ytd", "declining_ytd"]
    aggs = [F.count(F.lit(1)).alias("scorecard_rows")] + [
        F.sum(F.when(F.col(f) == 1, 1).otherwise(0)).cast("long").alias(n) for f, n in zip(flags, names)
    ]
    rolled = scorecard.rollup("territory_code").agg(F.grouping_id().alias("gid"), *aggs)
    return rolled.select(
        "territory_code",
        (F.col("gid") == 1).alias("is_total"),
        "scorecard_rows", *names,
    )


def scorecard_flag_counts_job(spark: SparkSession, base_dir: str, as_of: dt.date = defaults.AS_OF) -> DataFrame:
    t = Tables(spark, base_dir)
    return scorecard_flag_counts(portfolio_scorecard(t.life_portfolio, as_of))


# Progress log of a history rebuild: one row per completed month.
_PROGRESS_SCHEMA = T.StructType([
    T.StructField("ref_month", T.DateType()), T.StructField("rows", T.LongType()),
])


def _months(first: dt.date, last: dt.date) -> list[dt.date]:
    out, m = [], first.replace(day=1)
    while m <= last:
        out.append(m)
        m = (m.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return out


def rebuild_scorecard_history(
    spark: SparkSession,
    life_portfolio: DataFrame,
    path: str,
    first: dt.date,
    last: dt.date,
) -> list[LoadAudit]:
    """Rebuild every month from ``first`` to ``last``, resuming after completed months.

    Each month is one partition replace (so a month is never appended twice)
    followed by a row in ``<path>_progress``; a rebuild that is started again
    skips the months logged there.
    """
    progress = f"{path.rstrip('/')}_progress"
    done: set[dt.date] = set()
    if path_exists(spark, progress):
        done = {r.ref_month for r in spark.read.schema(_PROGRESS_SCHEMA).parquet(progress)
                .select("ref_month").distinct().collect()}
    audits = []
    for month in _months(first, last):
        if month in done:
            continue
        audit = load_scorecard(spark, portfolio_scorecard(life_portfolio, month), path, month)
        spark.createDataFrame([(month, audit.inserted)], _PROGRESS_SCHEMA) \
            .write.mode("append").parquet(progress)
        audits.append(audit)
    return audits


# ---------------------------------------------------------------- reference SQL


def _sql_kpis(sfx: str) -> str:
    p = f"s_premium_total{sfx}"
    return f"""
        CAST(coalesce(s_policies_total{sfx}, 0) AS INTEGER) AS policies_total{sfx},
        {safe_ratio_sql(p, f's_policies_total{sfx}', 2)} AS ticket{sfx},
        CAST(coalesce({p}, 0) AS DECIMAL(18,2)) AS premium_total{sfx},
        abs({safe_ratio_sql(f's_premium_cancelled{sfx}', p, 1, 100)}) AS cancellation_pct{sfx},
        CAST(coalesce(s_premium_total_last_year{sfx}, 0) AS DECIMAL(18,2)) AS premium_total_last_year{sfx},
        {growth_sql(p, f's_premium_total_last_year{sfx}')} AS growth_pct{sfx},
        CAST(coalesce(s_budget_amount{sfx}, 0) AS DECIMAL(18,2)) AS budget_amount{sfx},
        {safe_ratio_sql(p, f's_budget_amount{sfx}', 1, 100)} AS attainment_pct{sfx},
        {safe_ratio_sql(f's_projected_premium{sfx}', f's_budget_amount{sfx}', 1, 100)} AS projected_attainment_pct{sfx},
        CAST(coalesce(s_projected_premium{sfx}, 0) AS DECIMAL(18,2)) AS projected_premium{sfx},
        CAST(coalesce(s_premium_cancelled{sfx}, 0) AS DECIMAL(18,2)) AS premium_cancelled{sfx}"""


_DIMS_SQL = ", ".join(DIMENSIONS)
_SUMS_SQL = ",\n        ".join(
    [f"sum({m}{s}) AS s_{m}{s}" for s in ("", "_ytd") for m in ["policies_total"] + MONEY_MEASURES]
)

# Scorecard of one month straight from the portfolio rows (template: {month}, {as_of}).
PORTFOLIO_SCORECARD_SQL = f"""
WITH agg AS (
    SELECT {_DIMS_SQL},
        {_SUMS_SQL}
    FROM life_portfolio
    WHERE ref_month = DATE '{{month}}'
    GROUP BY ALL
), k AS (
    SELECT {_DIMS_SQL}, CAST(NULL AS VARCHAR) AS sector_name,
        DATE '{{month}}' AS ref_month, DATE '{{as_of}}' AS as_of_date,
        {_sql_kpis('')},
        {_sql_kpis('_ytd')}
    FROM agg
)
SELECT *,
    CASE WHEN attainment_pct < 100 THEN 1 ELSE 0 END AS flag_below_target,
    CASE WHEN attainment_pct_ytd < 100 THEN 1 ELSE 0 END AS flag_below_target_ytd,
    CASE WHEN growth_pct < 0 THEN 1 ELSE 0 END AS flag_declining,
    CASE WHEN growth_pct_ytd < 0 THEN 1 ELSE 0 END AS flag_declining_ytd
FROM k
"""

# Flag counts per territory plus a total row (template: {month}, {as_of}).
SCORECARD_FLAG_COUNTS_SQL = f"""
WITH s AS ({PORTFOLIO_SCORECARD_SQL})
SELECT territory_code, false AS is_total, count(*) AS scorecard_rows,
    sum(flag_below_target) AS below_target, sum(flag_declining) AS declining,
    sum(flag_below_target_ytd) AS below_target_ytd, sum(flag_declining_ytd) AS declining_ytd
FROM s GROUP BY territory_code
UNION ALL
SELECT NULL, true, count(*), sum(flag_below_target), sum(flag_declining),
    sum(flag_below_target_ytd), sum(flag_declining_ytd)
FROM s
"""

# Scorecard of every month at once, each month run as of its own first day.
SCORECARD_HISTORY_SQL = (
    PORTFOLIO_SCORECARD_SQL
    .replace("    WHERE ref_month = DATE '{month}'\n", "")
    .replace(f"SELECT {_DIMS_SQL},\n        {_SUMS_SQL}", f"SELECT ref_month, {_DIMS_SQL},\n        {_SUMS_SQL}")
    .replace("DATE '{month}' AS ref_month, DATE '{as_of}' AS as_of_date", "ref_month, ref_month AS as_of_date")
)
