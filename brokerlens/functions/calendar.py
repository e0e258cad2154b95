"""Calendar expressions: period anchors, comparison periods and business-day counts.

Business days are Monday to Friday minus a holiday set.  Counts for a table
of dates are computed in Spark: each distinct month is expanded into its
days (at most 31 rows per month), days are flagged and summed with a running
window per month, and the dates join back on the day.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Spark's dayofweek: 1 = Sunday ... 7 = Saturday.
MON_FRI = (2, 3, 4, 5, 6)
TUE_FRI = (3, 4, 5, 6)
SAT_SUN_MON = (7, 1, 2)


def ntz(moment: dt.datetime):
    """A timestamp literal without time zone, the same in every session zone."""
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def add_months(d: dt.date, n: int) -> dt.date:
    """``d`` plus ``n`` months, clamped to the month's last day (like ``DATEADD``)."""
    y, m = divmod(d.month - 1 + n, 12)
    year, month = d.year + y, m + 1
    nxt = dt.date(year + (month == 12), month % 12 + 1, 1)
    return min(d.replace(year=year, month=month, day=1) + dt.timedelta(days=d.day - 1),
               nxt - dt.timedelta(days=1))


def resolve_as_of(d: dt.date | None, now: dt.datetime, lag_days: int = 1) -> dt.date:
    """The run date: the one given, else ``lag_days`` before ``now`` (yesterday by default)."""
    return d if d is not None else now.date() - dt.timedelta(days=lag_days)


def month_start(d: dt.date) -> dt.date:
    return d.replace(day=1)


def month_end(d: dt.date) -> dt.date:
    return add_months(d.replace(day=1), 1) - dt.timedelta(days=1)


def comparison_periods(as_of: dt.date) -> dict[str, tuple[dt.date, dt.date]]:
    """The six inclusive month ranges of the attainment mart, with their January rules."""
    m = month_start(as_of)
    y = m.year
    jan = m.month == 1
    return {
        "m": (m, m),
        "m_ly": (add_months(m, -12),) * 2,
        "pm": (add_months(m, -1),) * 2,
        "pm_ly": (add_months(m, -1),) * 2 if jan else (add_months(m, -13),) * 2,
        "ytd": (m, m) if jan else (dt.date(y, 1, 1), add_months(m, -1)),
        "pytd": (dt.date(y - 1, 1, 1), dt.date(y - 1, 12, 1)) if jan
        else (dt.date(y - 1, 1, 1), add_months(m, -13)),
    }


def months_between_ends(first: str | Column, last: str | Column) -> Column:
    """All month starts from the first to the last."""
    return F.sequence(first, last, F.expr("interval 1 month"))


def comparison_months(months: DataFrame) -> DataFrame:
    """(mart_month, period, ref_month): every month that each period of a mart month takes in.

    ``months`` has one column ``mart_month``.  Read by ``ref_month``, the result
    tells which mart months a month's rows feed.  It has some thirty rows for
    each mart month, whatever the size of the facts.
    """
    m, year = F.col("mart_month"), F.trunc("mart_month", "year")
    jan = F.month(m) == 1

    def back(n: int) -> Column:
        return F.add_months(m, -n)

    ends = {
        "m": (m, m), "m_ly": (back(12), back(12)), "pm": (back(1), back(1)),
        "pm_ly": (F.when(jan, back(1)).otherwise(back(13)),) * 2,
        "ytd": (F.when(jan, m).otherwise(year), F.when(jan, m).otherwise(back(1))),
        "pytd": (F.add_months(year, -12), F.when(jan, back(1)).otherwise(back(13))),
    }
    periods = F.explode(F.array(*[F.struct(F.lit(name).alias("period"), months_between_ends(a, b).alias("months"))
                                  for name, (a, b) in ends.items()]))
    return months.select("mart_month", periods.alias("p")).select(
        "mart_month", "p.period", F.explode("p.months").alias("ref_month"))


def in_period(c: str | Column, period: tuple[dt.date, dt.date]) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.between(F.lit(period[0]), F.lit(period[1]))


def is_weekday(c: Column, days: Iterable[int]) -> Column:
    return F.dayofweek(c).isin(list(days))


def holiday_frame(spark: SparkSession, holidays: Iterable[dt.date]) -> DataFrame:
    """The holiday set as a one-column DataFrame (``holiday``)."""
    rows = [(h,) for h in sorted(set(holidays))]
    return spark.createDataFrame(rows, T.StructType([T.StructField("holiday", T.DateType())]))


def day_counts(d: dt.date, holidays: Iterable[dt.date] = ()) -> dict[str, int]:
    """Elapsed (month start..d) and remaining (d+1..month end) day counts for one date."""
    hol = set(holidays)
    start, end = month_start(d), month_end(d)
    days = [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]

    def dow(x: dt.date) -> int:  # Sunday = 1
        return (x.isoweekday() % 7) + 1

    def count(span, wd, skip_hol):
        return sum(1 for x in span if dow(x) in wd and not (skip_hol and x in hol))

    el, rem = [x for x in days if x <= d], [x for x in days if x > d]
    out = {
        "bd_elapsed": count(el, MON_FRI, True), "bd_remaining": count(rem, MON_FRI, True),
        "tf_elapsed": count(el, TUE_FRI, True), "tf_remaining": count(rem, TUE_FRI, True),
        "smm_elapsed": count(el, SAT_SUN_MON, False), "smm_remaining": count(rem, SAT_SUN_MON, False),
    }
    out["bd_total"] = out["bd_elapsed"] + out["bd_remaining"]
    return out


def is_business_day(d: dt.date, holidays: Iterable[dt.date] = ()) -> bool:
    return d.isoweekday() <= 5 and d not in set(holidays)


def business_day_counts(dates: DataFrame, date_col: str, holidays: DataFrame) -> DataFrame:
    """Add elapsed/remaining/total day counts to every distinct non-null date of ``dates``.

    ``holidays`` has one column ``holiday``; it is small by construction and
    broadcast.  Returns ``date_col`` plus the seven count columns.
    """
    months = dates.select(F.trunc(date_col, "month").alias("_m")).where(F.col("_m").isNotNull()).distinct()
    days = months.select(
        "_m", F.explode(F.sequence(F.col("_m"), F.last_day("_m"))).alias("_day")
    )
    hol = F.broadcast(holidays.select(F.col("holiday").alias("_day"), F.lit(True).alias("_hol")).distinct())
    flagged = days.join(hol, "_day", "left").select(
        "_m", "_day",
        (is_weekday(F.col("_day"), MON_FRI) & F.col("_hol").isNull()).cast("int").alias("_bd"),
        (is_weekday(F.col("_day"), TUE_FRI) & F.col("_hol").isNull()).cast("int").alias("_tf"),
        is_weekday(F.col("_day"), SAT_SUN_MON).cast("int").alias("_smm"),
    )
    run = Window.partitionBy("_m").orderBy("_day").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("_m")
    counted = flagged.select(
        "_day",
        *[F.sum(f"_{k}").over(run).cast("int").alias(f"{k}_elapsed") for k in ("bd", "tf", "smm")],
        *[(F.sum(f"_{k}").over(whole) - F.sum(f"_{k}").over(run)).cast("int").alias(f"{k}_remaining")
          for k in ("bd", "tf", "smm")],
    )
    d = dates.select(F.col(date_col)).where(F.col(date_col).isNotNull()).distinct()
    return d.join(counted, d[date_col] == counted["_day"]).select(
        date_col, "bd_elapsed", "bd_remaining",
        (F.col("bd_elapsed") + F.col("bd_remaining")).alias("bd_total"),
        "tf_elapsed", "tf_remaining", "smm_elapsed", "smm_remaining",
    )
