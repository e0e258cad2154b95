"""Commercial hierarchy dimension jobs over the monthly snapshots.

* ``hierarchy_current``: newest row per broker and agreement, as an upsertable dimension.
* ``hierarchy_asof_lookup``: each premium row with its broker's snapshot as of its month.
* ``hierarchy_change_log``: validity intervals of each assignment (gaps and islands).
* ``hierarchy_snapshot_gaps``: months a broker is missing between first and last snapshot.
* ``advisor_broker_roster``: brokers and groups per advisor in the current hierarchy.

When several different rows share a broker, agreement and month, the row whose
remaining columns are greatest (left to right, NULLs lowest) wins everywhere,
so every job sees the same snapshot row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brokerlens import defaults
from brokerlens.operators.relational import latest_snapshot, pick_greatest
from brokerlens.sinks.parquet import child_names, path_exists
from brokerlens.sources.tables import SCHEMAS, Tables

DIM_KEY = ["broker_id", "agreement_id"]
HH_COLUMNS = [f.name for f in SCHEMAS["hierarchy_history"].fields]


def territory_picks(hierarchy_history: DataFrame) -> DataFrame:
    """The territory a broker counts under each month, in reports and in the hierarchy levels.

    Reports take the lowest territory that is known.  Levels take a whole row,
    the lowest by advisor, branch and territory, in which the territory may be
    missing.
    """
    row = F.struct("advisor_code", "branch_code", "territory_code")
    picks = hierarchy_history.groupBy("snapshot_month", "broker_id").agg(
        F.min("territory_code").alias("report_territory"), F.min(row)["territory_code"].alias("hierarchy_territory"))
    return picks.withColumn("differs", ~F.col("report_territory").eqNullSafe(F.col("hierarchy_territory")))


def territory_picks_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return territory_picks(Tables(spark, base_dir).hierarchy_history)


def hierarchy_current(hierarchy_history: DataFrame, as_of: dt.date) -> DataFrame:
    m = as_of.replace(day=1)
    rows = hierarchy_history.where(F.col("snapshot_month") <= F.lit(m))
    return pick_greatest(rows, DIM_KEY, ["snapshot_month"]).select(*HH_COLUMNS)


def upsert_hierarchy(stored: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Merge new snapshot rows into a stored dimension: the newest row per key wins.

    The winner rule is a maximum, so upserting snapshots one batch at a time
    equals building the dimension from all snapshots at once.
    """
    return pick_greatest(stored.select(*HH_COLUMNS).unionByName(new_rows.select(*HH_COLUMNS)),
                         DIM_KEY, ["snapshot_month"]).select(*HH_COLUMNS)


def stored_dimension(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete version of the dimension stored at ``path``; empty before the first update."""
    complete = [v for v in child_names(spark, path) if path_exists(spark, f"{path}/{v}/_SUCCESS")]
    if not complete:
        return spark.createDataFrame([], SCHEMAS["hierarchy_history"])
    return spark.read.schema(SCHEMAS["hierarchy_history"]).parquet(f"{path}/{complete[-1]}")


def update_dimension(spark: SparkSession, hierarchy_history: DataFrame, path: str, as_of: dt.date) -> DataFrame:
    """Merge the snapshots up to ``as_of`` into the dimension stored at ``path`` and return it.

    Only months from the newest stored one on are read.  Each update writes a
    version of its own, so readers keep the last complete one if it stops midway.
    """
    stored = stored_dimension(spark, path)
    newest = stored.agg(F.max("snapshot_month")).first()[0]
    new = hierarchy_history.where(F.col("snapshot_month") <= F.lit(as_of.replace(day=1)))
    if newest is not None:
        new = new.where(F.col("snapshot_month") >= F.lit(newest))
    versions = child_names(spark, path)
    number = int(versions[-1].split("=")[1]) + 1 if versions else 1
    upsert_hierarchy(stored, new).write.parquet(f"{path}/version={number:08d}")
    return stored_dimension(spark, path)


def monthly_snapshot(hierarchy_history: DataFrame) -> DataFrame:
    """One row per broker and month (the winning row across agreements)."""
    return pick_greatest(hierarchy_history, ["broker_id", "snapshot_month"], []).select(*HH_COLUMNS)


def hierarchy_asof_lookup(premium_monthly: DataFrame, hierarchy_history: DataFrame) -> DataFrame:
    """Attach the newest snapshot not after each premium row's month.

    Each broker's snapshots become month-by-month validity rows (a snapshot
    is valid until the month before the next one, the last one until the
    newest fact month), so the lookup is an equi-join on (broker, month):
    one build row per key, never a pair per snapshot.
    """
    snap = monthly_snapshot(hierarchy_history)
    last_fact = premium_monthly.agg(F.max("ref_month").alias("m")).scalar()
    w = Window.partitionBy("broker_id").orderBy("snapshot_month")
    nxt = F.lead("snapshot_month").over(w)
    valid = snap.select("*", F.coalesce(F.add_months(nxt, -1), F.greatest(last_fact, F.col("snapshot_month")))
                        .alias("_until"))
    months = valid.select(
        "broker_id", "snapshot_month", "advisor_code", "branch_code", "territory_code", "agreement_id",
        F.explode(F.sequence("snapshot_month", "_until", F.expr("INTERVAL 1 MONTH"))).alias("ref_month"))
    rows = premium_monthly.select("broker_id", "ref_month", "line_name", "sector_name", "premium_total")
    return rows.join(months, ["broker_id", "ref_month"], "left").select(
        "broker_id", "ref_month", "line_name", "sector_name", "premium_total", "snapshot_month",
        "advisor_code", "branch_code", "territory_code", "agreement_id")


TRACKED = ["broker_name", "tax_root", "advisor_code", "branch_code", "territory_code"]


def hierarchy_change_log(hierarchy_history: DataFrame) -> DataFrame:
    per_month = pick_greatest(hierarchy_history, DIM_KEY + ["snapshot_month"], [])
    tup = F.struct(*[F.col(c) for c in TRACKED])
    w = Window.partitionBy(*DIM_KEY).orderBy("snapshot_month")
    starts = per_month.select(*DIM_KEY, "snapshot_month", *TRACKED,
                              F.when(F.lag(tup).over(w).eqNullSafe(tup), 0).otherwise(1).alias("_new"))
    runs = starts.withColumn("_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return runs.groupBy(*DIM_KEY, "_run").agg(
        F.min("snapshot_month").alias("valid_from"), F.max("snapshot_month").alias("valid_to"),
        F.count(F.lit(1)).cast("int").alias("months"),
        *[F.first(c).alias(c) for c in TRACKED],
    ).select(*DIM_KEY, "valid_from", "valid_to", "months", *TRACKED)


def hierarchy_snapshot_gaps(hierarchy_history: DataFrame) -> DataFrame:
    present = hierarchy_history.select("broker_id", "snapshot_month").distinct()
    span = present.groupBy("broker_id").agg(F.min("snapshot_month").alias("first_month"),
                                            F.max("snapshot_month").alias("last_month"))
    months = span.select("broker_id", "first_month", "last_month", F.explode(
        F.sequence("first_month", "last_month", F.expr("INTERVAL 1 MONTH"))).alias("missing_month"))
    return months.join(present.withColumnRenamed("snapshot_month", "missing_month"),
                       ["broker_id", "missing_month"], "left_anti").select(
        "broker_id", "missing_month", "first_month", "last_month")


def advisor_broker_roster(hierarchy_history: DataFrame, as_of: dt.date) -> DataFrame:
    cur = latest_snapshot(hierarchy_history, "snapshot_month", as_of.replace(day=1))
    return cur.where(F.col("advisor_code").isNotNull()).groupBy("advisor_code").agg(
        F.count_distinct("broker_id").alias("broker_count"), F.count_distinct("tax_root").alias("group_count"),
        F.array_join(F.transform(F.array_sort(F.collect_set("broker_id")), lambda x: x.cast("string")), ",")
        .alias("broker_ids"))


def hierarchy_asof_lookup_job(spark, base_dir):
    t = Tables(spark, base_dir)
    return hierarchy_asof_lookup(t.premium_monthly, t.hierarchy_history)


def hierarchy_change_log_job(spark, base_dir):
    return hierarchy_change_log(Tables(spark, base_dir).hierarchy_history)


def hierarchy_snapshot_gaps_job(spark, base_dir):
    return hierarchy_snapshot_gaps(Tables(spark, base_dir).hierarchy_history)


def advisor_broker_roster_job(spark, base_dir, as_of=defaults.AS_OF):
    return advisor_broker_roster(Tables(spark, base_dir).hierarchy_history, as_of)


# ---------------------------------------------------------------- reference SQL

_ALL_DESC = ", ".join(f"{c} DESC NULLS LAST" for c in HH_COLUMNS if c not in ("broker_id",))

HIERARCHY_CURRENT_SQL = f"""
SELECT {", ".join(HH_COLUMNS)} FROM (
    SELECT *, row_number() OVER (PARTITION BY broker_id, agreement_id ORDER BY {_ALL_DESC}) AS rn
    FROM hierarchy_history WHERE snapshot_month <= DATE '{{m}}'
) WHERE rn = 1
"""

HIERARCHY_ASOF_LOOKUP_SQL = f"""
WITH s AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY broker_id, snapshot_month
                                     ORDER BY {", ".join(f"{c} DESC NULLS LAST" for c in HH_COLUMNS[2:])}) AS rn
        FROM hierarchy_history
    ) WHERE rn = 1
)
SELECT p.broker_id, p.ref_month, p.line_name, p.sector_name, p.premium_total, s.snapshot_month,
    s.advisor_code, s.branch_code, s.territory_code, s.agreement_id
FROM premium_monthly p ASOF LEFT JOIN s ON s.broker_id = p.broker_id AND s.snapshot_month <= p.ref_month
"""

_TR = ", ".join(TRACKED)
HIERARCHY_CHANGE_LOG_SQL = f"""
WITH pm AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY broker_id, agreement_id, snapshot_month
                                     ORDER BY {", ".join(f"{c} DESC NULLS LAST" for c in HH_COLUMNS[2:])}) AS rn
        FROM hierarchy_history
    ) WHERE rn = 1
), st AS (
    SELECT *, CASE WHEN lag(struct_pack({_TR})) OVER w IS NOT DISTINCT FROM struct_pack({_TR})
                   THEN 0 ELSE 1 END AS new_run
    FROM pm WINDOW w AS (PARTITION BY broker_id, agreement_id ORDER BY snapshot_month)
), r AS (
    SELECT *, sum(new_run) OVER (PARTITION BY broker_id, agreement_id ORDER BY snapshot_month
                                 ROWS UNBOUNDED PRECEDING) AS run FROM st
)
SELECT broker_id, agreement_id, min(snapshot_month) AS valid_from, max(snapshot_month) AS valid_to,
    CAST(count(*) AS INTEGER) AS months, {", ".join(f"first({c}) AS {c}" for c in TRACKED)}
FROM r GROUP BY broker_id, agreement_id, run
"""

HIERARCHY_SNAPSHOT_GAPS_SQL = """
WITH p AS (SELECT DISTINCT broker_id, snapshot_month FROM hierarchy_history),
s AS (SELECT broker_id, min(snapshot_month) AS first_month, max(snapshot_month) AS last_month FROM p GROUP BY 1),
m AS (
    SELECT broker_id, first_month, last_month, CAST(g AS DATE) AS missing_month
    FROM s, generate_series(CAST(first_month AS TIMESTAMP), CAST(last_month AS TIMESTAMP), INTERVAL 1 MONTH) t(g)
)
SELECT broker_id, missing_month, first_month, last_month FROM m
WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.broker_id = m.broker_id AND p.snapshot_month = m.missing_month)
"""

ADVISOR_BROKER_ROSTER_SQL = """
WITH cur AS (
    SELECT * FROM hierarchy_history
    WHERE snapshot_month = (SELECT max(snapshot_month) FROM hierarchy_history WHERE snapshot_month <= DATE '{m}')
      AND advisor_code IS NOT NULL
), ids AS (
    SELECT advisor_code, string_agg(CAST(broker_id AS VARCHAR), ',' ORDER BY broker_id) AS broker_ids
    FROM (SELECT DISTINCT advisor_code, broker_id FROM cur) GROUP BY advisor_code
)
SELECT c.advisor_code, count(DISTINCT c.broker_id) AS broker_count, count(DISTINCT c.tax_root) AS group_count,
    any_value(ids.broker_ids) AS broker_ids
FROM cur c JOIN ids USING (advisor_code)
GROUP BY c.advisor_code
"""
