import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from brokerlens.functions.calendar import add_months, comparison_periods, resolve_as_of
from brokerlens.functions.exprs import ellipsize, first_name, format_percent, month_label, round_ratio, zero_pad
from brokerlens.operators import relational as op


def test_merge_upsert_branches(spark):
    # Made-up target and source rows: update, guarded skip, NULL key insert, plain insert.
    target = spark.createDataFrame([(1, "a", "EMITIDA"), (2, "b", "EM ANALISE"), (3, "c", None)],
                                   "k int, v string, status string")
    source = spark.createDataFrame([(1, "R"), (2, "R"), (3, "R"), (None, "R"), (9, "R")],
                                   "k int, new_status string")
    out = op.merge_upsert(target, source.withColumnRenamed("new_status", "status"), ["k"],
                          ~F.col("status").isin("EM ANALISE"), {"status": "status"})
    got = sorted((r.k if r.k is not None else -1, r.status) for r in out.collect())
    assert got == [(-1, "R"), (1, "R"), (2, "EM ANALISE"), (3, None), (9, "R")]
    dup = source.unionByName(spark.createDataFrame([(1, "S")], "k int, new_status string")) \
        .withColumnRenamed("new_status", "status")
    with pytest.raises(PySparkException):
        op.merge_upsert(target, dup, ["k"], None, {"status": "status"}).collect()


def test_not_in_subquery_null_rule(spark):
    left = spark.createDataFrame([(1,), (2,), (None,)], "k int")
    right = spark.createDataFrame([(2,)], "k int")
    assert sorted(r.k for r in op.not_in_subquery(left, right, "k").collect()) == [1]
    with_null = spark.createDataFrame([(2,), (None,)], "k int")
    assert op.not_in_subquery(left, with_null, "k").count() == 0


def test_except_and_union_treat_nulls_equal(spark):
    a = spark.createDataFrame([(1, None), (1, None), (2, "x")], "k int, s string")
    b = spark.createDataFrame([(1, None)], "k int, s string")
    assert [tuple(r) for r in op.except_distinct(a, b).collect()] == [(2, "x")]
    assert op.union_distinct(a, b).count() == 2


def test_conditional_update_sees_old_row(spark):
    df = spark.createDataFrame([(1, 10, 20)], "k int, a int, b int")
    out = op.conditional_update(df, F.col("k") == 1, {"a": F.col("b"), "b": F.col("a")}).first()
    assert (out.a, out.b) == (20, 10)


def test_latest_and_pick_greatest_break_ties_by_remaining_columns(spark):
    df = spark.createDataFrame([(1, dt.date(2025, 1, 1), "a"), (1, dt.date(2025, 2, 1), None),
                                (1, dt.date(2025, 2, 1), "b")], "k int, m date, v string")
    r = op.latest_per_key(df, ["k"], "m").first()
    assert (r.m, r.v) == (dt.date(2025, 2, 1), "b")
    r = op.latest_per_key(df, ["k"], "m", hi=dt.date(2025, 1, 15)).first()
    assert r.v == "a"


def test_expressions(spark):
    df = spark.createDataFrame([("Ângelo Silva", dt.date(2025, 4, 3), 5, "X" * 21, "Y" * 20 + "  ")],
                               "n string, d date, i int, long string, pad string")
    r = df.select(first_name("n").alias("f"), month_label("d").alias("m"), zero_pad("i").alias("z"),
                  ellipsize("long").alias("e1"), ellipsize("pad").alias("e2"),
                  format_percent(F.lit(1234.5)).alias("p"),
                  round_ratio(F.lit(0.285), F.lit(1), 2).alias("r1"),
                  round_ratio(F.lit(-2.5), F.lit(1), 0).alias("r2")).first()
    assert (r.f, r.m, r.z, r.e1, r.e2, r.p) == ("ÂNGELO", "abr", "05", "X" * 17 + "...", "Y" * 20 + "  ",
                                                "1,234.50%")
    assert (str(r.r1), str(r.r2)) == ("0.29", "-3")


def test_calendar_helpers():
    assert add_months(dt.date(2024, 3, 31), -1) == dt.date(2024, 2, 29)
    jan = comparison_periods(dt.date(2000, 1, 12))
    assert jan["pm"] == jan["pm_ly"] == (dt.date(1999, 12, 1),) * 2
    assert jan["ytd"] == (dt.date(2000, 1, 1),) * 2 and jan["pytd"] == (dt.date(1999, 1, 1), dt.date(1999, 12, 1))
    assert resolve_as_of(None, dt.datetime(2025, 6, 16, 9)) == dt.date(2025, 6, 15)
