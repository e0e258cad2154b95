"""Checked intake of the four monthly auto facts.

Each fact is read with its declared schema (a mismatching file fails the
job), every row is tested against four rules, and the rows are written in one
pass to ``<out>/<table>/row_status=clean`` and ``row_status=quarantine``, the
quarantined rows carrying the names of the rules they broke.  The per-rule
counts come from an ``Observation`` on that same write, so each fact is
scanned exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brokerlens.sources.tables import SCHEMAS, read_table

RULES = ["null_broker", "bad_month", "null_line", "null_sector"]
# Fact table -> (month column, line column).
FACTS = {
    "premium_monthly": ("ref_month", "line_name"),
    "quotes_monthly": ("ref_month", "line_name"),
    "renewals_monthly": ("ref_month", "line_name"),
    "budget_monthly": ("budget_month", "unit_name"),
}

REPORT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("rule", T.StringType()),
    T.StructField("bad_rows", T.LongType()), T.StructField("total_rows", T.LongType()),
])


def _blank(c: str) -> F.Column:
    return F.col(c).isNull() | (F.trim(F.col(c)) == "")


def rule_flags(table: str) -> dict[str, F.Column]:
    month, line = FACTS[table]
    return {
        "null_broker": F.col("broker_id").isNull(),
        "bad_month": F.col(month).isNull() | (F.dayofmonth(month) != 1),
        "null_line": _blank(line),
        "null_sector": _blank("sector_name"),
    }


def check_rows(df: DataFrame, table: str) -> DataFrame:
    """Add ``failed_rules`` (array of rule names) and ``row_status`` (clean/quarantine)."""
    flags = rule_flags(table)
    failed = F.filter(F.array(*[F.when(c, F.lit(r)) for r, c in flags.items()]), lambda x: x.isNotNull())
    return df.withColumn("failed_rules", failed).withColumn(
        "row_status", F.when(F.size("failed_rules") > 0, F.lit("quarantine")).otherwise(F.lit("clean")))


def intake_table(spark: SparkSession, base_dir: str, table: str, out_dir: str) -> list[tuple]:
    df = read_table(spark, base_dir, table)
    flags = rule_flags(table)
    obs = Observation(f"intake_{table}")
    metrics = [F.count(F.lit(1)).alias("total")] + [
        F.sum(F.when(c, 1).otherwise(0)).alias(r) for r, c in flags.items()]
    checked = check_rows(df, table).observe(obs, *metrics)
    checked.write.mode("overwrite").partitionBy("row_status").parquet(f"{out_dir.rstrip('/')}/{table}")
    m = obs.get
    total = int(m.get("total") or 0)
    return [(table, r, int(m.get(r) or 0), total) for r in RULES]


def monthly_fact_intake(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Run the intake of all four facts into ``out_dir``; returns the bad-row report."""
    rows = []
    for table in FACTS:
        rows += intake_table(spark, base_dir, table, out_dir)
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def read_clean(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table]).parquet(f"{out_dir.rstrip('/')}/{table}/row_status=clean")


def read_quarantine(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    schema = T.StructType(list(SCHEMAS[table].fields)
                          + [T.StructField("failed_rules", T.ArrayType(T.StringType()))])
    return spark.read.schema(schema).parquet(f"{out_dir.rstrip('/')}/{table}/row_status=quarantine")


def monthly_fact_intake_job(spark: SparkSession, base_dir: str) -> DataFrame:
    from brokerlens.paths import new_run_dir
    return monthly_fact_intake(spark, base_dir, new_run_dir(spark, "intake"))


def _rule_sql(table: str) -> list[str]:
    month, line = FACTS[table]
    conds = {
        "null_broker": "broker_id IS NULL",
        "bad_month": f"{month} IS NULL OR dayofmonth({month}) <> 1",
        "null_line": f"{line} IS NULL OR trim({line}) = ''",
        "null_sector": "sector_name IS NULL OR trim(sector_name) = ''",
    }
    return [f"SELECT '{table}' AS table_name, '{r}' AS rule, "
            f"CAST(coalesce(sum(CASE WHEN {conds[r]} THEN 1 ELSE 0 END), 0) AS BIGINT) AS bad_rows, "
            f"count(*) AS total_rows FROM {table}" for r in RULES]


# Bad-row counts per fact table and rule.
MONTHLY_FACT_INTAKE_SQL = "\nUNION ALL\n".join(q for t in FACTS for q in _rule_sql(t))
