"""Reporting calendar: month anchors, date keys and business-day counts per run date.

One row per distinct run date found in the daily quotes.  The monthly jobs
use these values for period bounds and for pacing targets by business days.
"""

from __future__ import annotations

from collections.abc import Iterable
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerlens import defaults
from brokerlens.functions.calendar import business_day_counts, holiday_frame
from brokerlens.sources.tables import Tables


def period_anchors(dates: DataFrame, date_col: str) -> DataFrame:
    d = F.col(date_col)
    ms = F.trunc(d, "month")
    return dates.select(
        d.alias("run_date"), ms.alias("month_start"), F.last_day(d).alias("month_end"),
        F.trunc(d, "year").alias("year_start"), F.add_months(ms, -1).alias("prev_month_start"),
        F.last_day(F.add_months(ms, 1)).alias("next_month_end"),
        F.add_months(ms, -12).alias("month_start_last_year"),
        F.date_format(ms, "yyyyMMdd").alias("month_start_key"),
        F.date_format(F.last_day(d), "yyyyMMdd").alias("month_end_key"),
        F.date_format(F.last_day(F.add_months(ms, 1)), "yyyyMMdd").alias("next_month_end_key"),
        (F.year(d) * 100 + F.month(d)).cast("int").alias("year_month"),
    )


def reporting_calendar(dates: DataFrame, date_col: str, holidays: DataFrame) -> DataFrame:
    distinct = dates.select(date_col).where(F.col(date_col).isNotNull()).distinct()
    counts = business_day_counts(distinct, date_col, holidays).withColumnRenamed(date_col, "run_date")
    return period_anchors(distinct, date_col).join(counts, "run_date")


def reporting_calendar_job(spark: SparkSession, base_dir: str,
                           holidays: Iterable[dt.date] = defaults.HOLIDAYS) -> DataFrame:
    t = Tables(spark, base_dir)
    return reporting_calendar(t.daily_quotes, "ref_date", holiday_frame(spark, holidays))


def _count_sql(lo: str, hi: str, days: str, with_holidays: bool) -> str:
    hol = " AND g NOT IN (SELECT h FROM hol)" if with_holidays else ""
    return (f"(SELECT CAST(count(*) AS INTEGER) FROM generate_series({lo}, {hi}, INTERVAL 1 DAY) s(g) "
            f"WHERE dayofweek(g) IN ({days}){hol})")


# DuckDB numbers Sunday 0 ... Saturday 6.
_MF, _TF, _SSM = "1, 2, 3, 4, 5", "2, 3, 4, 5", "6, 0, 1"
_ELAPSED = ("CAST(date_trunc('month', run_date) AS TIMESTAMP)", "CAST(run_date AS TIMESTAMP)")
_REMAIN = ("CAST(run_date + 1 AS TIMESTAMP)", "CAST(last_day(run_date) AS TIMESTAMP)")

REPORTING_CALENDAR_SQL = f"""
WITH hol AS ({{holidays}}),
d AS (SELECT DISTINCT ref_date AS run_date FROM daily_quotes WHERE ref_date IS NOT NULL),
c AS (
    SELECT run_date,
        CAST(date_trunc('month', run_date) AS DATE) AS month_start, last_day(run_date) AS month_end,
        CAST(date_trunc('year', run_date) AS DATE) AS year_start,
        CAST(date_trunc('month', run_date) - INTERVAL 1 MONTH AS DATE) AS prev_month_start,
        last_day(CAST(date_trunc('month', run_date) + INTERVAL 1 MONTH AS DATE)) AS next_month_end,
        CAST(date_trunc('month', run_date) - INTERVAL 12 MONTH AS DATE) AS month_start_last_year,
        strftime(date_trunc('month', run_date), '%Y%m%d') AS month_start_key,
        strftime(last_day(run_date), '%Y%m%d') AS month_end_key,
        strftime(last_day(CAST(date_trunc('month', run_date) + INTERVAL 1 MONTH AS DATE)), '%Y%m%d')
            AS next_month_end_key,
        CAST(year(run_date) * 100 + month(run_date) AS INTEGER) AS year_month,
        {_count_sql(*_ELAPSED, _MF, True)} AS bd_elapsed,
        {_count_sql(*_REMAIN, _MF, True)} AS bd_remaining,
        {_count_sql(*_ELAPSED, _TF, True)} AS tf_elapsed,
        {_count_sql(*_REMAIN, _TF, True)} AS tf_remaining,
        {_count_sql(*_ELAPSED, _SSM, False)} AS smm_elapsed,
        {_count_sql(*_REMAIN, _SSM, False)} AS smm_remaining
    FROM d
)
SELECT *, bd_elapsed + bd_remaining AS bd_total FROM c
"""


def holidays_sql(holidays: Iterable[dt.date]) -> str:
    hs = sorted(set(holidays))
    if not hs:
        return "SELECT CAST(NULL AS TIMESTAMP) AS h WHERE false"
    return " UNION ALL ".join(f"SELECT TIMESTAMP '{h.isoformat()} 00:00:00' AS h" for h in hs)
