"""Data-quality audits over the source tables.

* ``duplicate_row_report``: repeated rows per table (rows equal in every column).
* ``orphan_references``: references that point to nothing.
* ``key_spelling_audit``: raw spellings of line, unit and sector names with their key.
* ``key_spelling_suggestions``: known keys that unknown spellings probably meant.
* ``late_row_report``: fact rows that arrived after their period closed.
* ``budget_revision_report``: budget keys with more than one row in a month.

Each audit is one aggregate per table, unioned; nothing is collected.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerlens import defaults
from brokerlens.functions.exprs import norm_key
from brokerlens.operators.spelling import near_texts
from brokerlens.sources.tables import SOURCE_TABLES, Tables


def _union(dfs: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), dfs)


def duplicate_counts(name: str, df: DataFrame) -> DataFrame:
    """All, distinct and repeated rows of one table, in one pass.

    Rows count as equal if two 64-bit hashes of all their columns are, taken
    in opposite order.  Different rows that agree in both are not to be
    expected below some 10^18 rows.
    """
    # The hash skips nulls, so their places are hashed too.
    nulls = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in df.columns])
    per_row = df.groupBy(F.xxhash64(nulls, *df.columns).alias("_a"), F.xxhash64(*reversed(df.columns), nulls).alias("_b")).agg(
        F.count("*").alias("_n"))
    total, distinct = F.coalesce(F.sum("_n"), F.lit(0)), F.count("*")
    return per_row.agg(total.alias("total_rows"), distinct.alias("distinct_rows"),
                       (total - distinct).alias("repeated_rows")).select(F.lit(name).alias("table_name"), "*")


def duplicate_row_report(t: Tables, tables=SOURCE_TABLES) -> DataFrame:
    return _union([duplicate_counts(n, getattr(t, n)) for n in tables])


def _orphans(check: str, refs: DataFrame, col: str, targets: DataFrame) -> DataFrame:
    """Rows and distinct values of ``col`` without a target; rows are counted per value before the join."""
    values = refs.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("_v")).agg(F.count("*").alias("_n"))
    miss = values.join(targets.select(F.col(targets.columns[0]).alias("_v")), "_v", "left_anti")
    return miss.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("orphan_rows"), F.count("*").alias("orphan_values")).select(
        F.lit(check).alias("check_name"), "*")


def orphan_references(t: Tables) -> DataFrame:
    brokers = t.hierarchy_history.select("broker_id")
    dims = t.proposal_dims

    def sks(*names: str) -> DataFrame:
        return F.broadcast(dims.where(F.col("dim_name").isin(list(names))).select("sk"))

    checks = [_orphans(f"{n}.broker_id", getattr(t, n), "broker_id", brokers)
              for n in ("premium_monthly", "quotes_monthly", "renewals_monthly", "budget_monthly",
                        "daily_quotes", "broker_classes")]
    tax = F.broadcast(t.app_users.select("tax_id"))
    checks += [
        _orphans("hierarchy_history.advisor_code", t.hierarchy_history, "advisor_code", tax),
        _orphans("daily_quotes.advisor_code", t.daily_quotes, "advisor_code", tax),
        _orphans("publications.user_id", t.publications, "user_id", F.broadcast(t.app_users.select("user_id"))),
        _orphans("proposal_fact.document_sk", t.proposal_fact, "document_sk", sks("parametro")),
        _orphans("proposal_fact.proposal_state_sk", t.proposal_fact, "proposal_state_sk", sks("estado", "parametro")),
        _orphans("proposal_fact.supplement_sk", t.proposal_fact, "supplement_sk", sks("suplemento")),
    ]
    return _union(checks)


SPELLING_COLUMNS = [
    ("premium_monthly", "line_name"), ("premium_monthly", "sector_name"),
    ("quotes_monthly", "line_name"), ("quotes_monthly", "sector_name"),
    ("renewals_monthly", "line_name"), ("renewals_monthly", "sector_name"),
    ("budget_monthly", "unit_name"), ("budget_monthly", "sector_name"),
    ("daily_quotes", "sector_name"),
]


def key_spelling_audit(t: Tables) -> DataFrame:
    parts = [
        getattr(t, tbl).groupBy(F.col(c).alias("raw_value")).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(tbl).alias("table_name"), F.lit(c).alias("column_name"), "raw_value",
            norm_key("raw_value").alias("normalized"), "row_count")
        for tbl, c in SPELLING_COLUMNS
    ]
    return _union(parts)


#: The keys that budgets and targets know.
KNOWN_KEYS = {"line": ("AUTOMOVEL", "RESIDENCIAL", "VIDA"),
              "sector": ("INDIVIDUAIS", "CAMINHAO", "FROTA", "MOTO", "INDETERMINADO")}


def key_spelling_suggestions(t: Tables, known: dict[str, tuple[str, ...]] = KNOWN_KEYS, max_distance: int = 2) -> DataFrame:
    """For each line or sector spelling that is no known key, the known keys within ``max_distance`` edits.

    Only distinct spellings are compared.  The report suggests; it changes no table.
    """
    kind = F.when(F.col("column_name") == "sector_name", "sector").otherwise("line")
    keys = t.spark.createDataFrame([(k, v) for k, values in known.items() for v in values], "kind string, text string")
    spellings = (key_spelling_audit(t).where("normalized IS NOT NULL").groupBy(kind.alias("kind"), F.col("normalized").alias("text"))
                 .agg(F.sum("row_count").alias("row_count")).join(keys, ["kind", "text"], "left_anti"))
    return spellings.join(near_texts(spellings, keys, max_distance), ["kind", "text"], "left").select(
        "kind", F.col("text").alias("spelling"), "suggestion", "distance", "row_count")


def late_row_report(t: Tables, close_days: int = defaults.CLOSE_DAYS) -> DataFrame:
    def monthly(name: str, df: DataFrame) -> DataFrame:
        late = F.to_date("loaded_at") > F.date_add(F.last_day("ref_month"), close_days)
        return df.groupBy(F.col("ref_month").alias("period_month")).agg(
            F.count(F.lit(1)).alias("total_rows"), F.sum(F.when(late, 1).otherwise(0)).cast("long").alias("late_rows"),
            F.max("loaded_at").alias("last_loaded_at")).select(F.lit(name).alias("table_name"), "*")

    dq = t.daily_quotes
    late = F.to_date("loaded_at") > F.date_add("ref_date", 1)
    daily = dq.groupBy(F.trunc("ref_date", "month").alias("period_month")).agg(
        F.count(F.lit(1)).alias("total_rows"), F.sum(F.when(late, 1).otherwise(0)).cast("long").alias("late_rows"),
        F.max("loaded_at").alias("last_loaded_at")).select(F.lit("daily_quotes").alias("table_name"), "*")
    return _union([monthly("premium_monthly", t.premium_monthly), monthly("quotes_monthly", t.quotes_monthly), daily])


def budget_revision_report(budget_monthly: DataFrame) -> DataFrame:
    g = budget_monthly.groupBy("budget_month", "broker_id", norm_key("unit_name").alias("unit_key"),
                               norm_key("sector_name").alias("sector_key")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.coalesce(F.sum("budget_amount"), F.lit(0)).cast("decimal(18,2)").alias("total"),
        F.min("budget_amount").alias("smallest"), F.max("budget_amount").alias("largest"))
    return g.where(F.col("row_count") >= 2)


def duplicate_row_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return duplicate_row_report(Tables(spark, base_dir))


def key_spelling_suggestions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return key_spelling_suggestions(Tables(spark, base_dir))


def orphan_references_job(spark, base_dir):
    return orphan_references(Tables(spark, base_dir))


def key_spelling_audit_job(spark, base_dir):
    return key_spelling_audit(Tables(spark, base_dir))


def late_row_report_job(spark, base_dir, close_days=defaults.CLOSE_DAYS):
    return late_row_report(Tables(spark, base_dir), close_days)


def budget_revision_report_job(spark, base_dir):
    return budget_revision_report(Tables(spark, base_dir).budget_monthly)


# ---------------------------------------------------------------- reference SQL


def duplicate_row_report_sql(tables=SOURCE_TABLES) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{n}' AS table_name, (SELECT count(*) FROM {n}) AS total_rows, "
        f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {n})) AS distinct_rows, "
        f"(SELECT count(*) FROM {n}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {n})) AS repeated_rows"
        for n in tables)


def _orphan_sql(check: str, table: str, col: str, target: str) -> str:
    return (f"SELECT '{check}' AS check_name, count(*) AS orphan_rows, count(DISTINCT {col}) AS orphan_values "
            f"FROM {table} WHERE {col} IS NOT NULL AND {col} NOT IN ({target})")


_HB = "SELECT broker_id FROM hierarchy_history"
ORPHAN_REFERENCES_SQL = "\nUNION ALL\n".join(
    [_orphan_sql(f"{n}.broker_id", n, "broker_id", _HB)
     for n in ("premium_monthly", "quotes_monthly", "renewals_monthly", "budget_monthly", "daily_quotes",
               "broker_classes")]
    + [_orphan_sql("hierarchy_history.advisor_code", "hierarchy_history", "advisor_code",
                   "SELECT tax_id FROM app_users WHERE tax_id IS NOT NULL"),
       _orphan_sql("daily_quotes.advisor_code", "daily_quotes", "advisor_code",
                   "SELECT tax_id FROM app_users WHERE tax_id IS NOT NULL"),
       _orphan_sql("publications.user_id", "publications", "user_id", "SELECT user_id FROM app_users"),
       _orphan_sql("proposal_fact.document_sk", "proposal_fact", "document_sk",
                   "SELECT sk FROM proposal_dims WHERE dim_name = 'parametro'"),
       _orphan_sql("proposal_fact.proposal_state_sk", "proposal_fact", "proposal_state_sk",
                   "SELECT sk FROM proposal_dims WHERE dim_name IN ('estado', 'parametro')"),
       _orphan_sql("proposal_fact.supplement_sk", "proposal_fact", "supplement_sk",
                   "SELECT sk FROM proposal_dims WHERE dim_name = 'suplemento'")])

KEY_SPELLING_AUDIT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{tbl}' AS table_name, '{c}' AS column_name, {c} AS raw_value, upper(trim({c})) AS normalized, "
    f"count(*) AS row_count FROM {tbl} GROUP BY {c}"
    for tbl, c in SPELLING_COLUMNS)

LATE_ROW_REPORT_SQL = """
SELECT 'premium_monthly' AS table_name, ref_month AS period_month, count(*) AS total_rows,
    sum(CASE WHEN CAST(loaded_at AS DATE) > last_day(ref_month) + {close_days} THEN 1 ELSE 0 END) AS late_rows,
    max(loaded_at) AS last_loaded_at
FROM premium_monthly GROUP BY ref_month
UNION ALL
SELECT 'quotes_monthly', ref_month, count(*),
    sum(CASE WHEN CAST(loaded_at AS DATE) > last_day(ref_month) + {close_days} THEN 1 ELSE 0 END), max(loaded_at)
FROM quotes_monthly GROUP BY ref_month
UNION ALL
SELECT 'daily_quotes', CAST(date_trunc('month', ref_date) AS DATE), count(*),
    sum(CASE WHEN CAST(loaded_at AS DATE) > ref_date + 1 THEN 1 ELSE 0 END), max(loaded_at)
FROM daily_quotes GROUP BY CAST(date_trunc('month', ref_date) AS DATE)
"""

BUDGET_REVISION_REPORT_SQL = """
SELECT budget_month, broker_id, upper(trim(unit_name)) AS unit_key, upper(trim(sector_name)) AS sector_key,
    count(*) AS row_count, CAST(coalesce(sum(budget_amount), 0) AS DECIMAL(18,2)) AS total,
    min(budget_amount) AS smallest, max(budget_amount) AS largest
FROM budget_monthly GROUP BY 1, 2, 3, 4 HAVING count(*) >= 2
"""
