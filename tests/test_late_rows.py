"""Late rows: which mart months they touch, and sums updated by change against full rebuilds."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from brokerlens.functions.calendar import add_months, comparison_months, comparison_periods, month_end
from brokerlens.plans import late_rows
from brokerlens.sources.tables import Tables

MONTHS = [dt.date(2023 + i // 12, i % 12 + 1, 1) for i in range(30)]


def _fed(mart_month):
    """(period, month) pairs that a mart month looks at."""
    out = set()
    for period, (first, last) in comparison_periods(mart_month).items():
        while first <= last:
            out.add((period, first))
            first = add_months(first, 1)
    return out


def test_comparison_months_turn_the_periods_round(spark):
    frame = spark.createDataFrame([(m,) for m in MONTHS], "mart_month date")
    got = defaultdict(set)
    for r in comparison_months(frame).collect():
        got[r["mart_month"]].add((r["period"], r["ref_month"]))
    assert got == {m: _fed(m) for m in MONTHS}


def test_restatement_plan_matches_brute_force(spark, sf_small):
    t = Tables(spark, sf_small)
    rows = {n: t.__getattr__(n).select("ref_month", F.to_date("loaded_at").alias("loaded"), amount.alias("amount")).collect()
            for n, amount in (("premium_monthly", F.col("premium_total")), ("quotes_monthly", F.lit(0)))}
    got = late_rows.mart_restatement_plan(t.premium_monthly, t.quotes_monthly, close_days=3).collect()
    want = {}
    for m in MONTHS:
        months, built = {x for _, x in _fed(m)}, month_end(m) + dt.timedelta(days=3)
        late = {n: [r["amount"] for r in of if r["ref_month"] in months and r["loaded"] > built] for n, of in rows.items()}
        want[m] = (len(late["premium_monthly"]), len(late["quotes_monthly"]), sum(late["premium_monthly"]), any(late.values()))
    assert {r["mart_month"]: tuple(r)[1:] for r in got} == want
    assert any(r["rebuild"] for r in got)


@pytest.fixture(scope="module")
def scattered(spark, sf_small):
    """The tables with made-up late deliveries: two rows in nine were loaded in July."""
    t = Tables(spark, sf_small)
    for name in ("premium_monthly", "quotes_monthly"):
        df = t.__getattr__(name)
        ninth = F.pmod(F.xxhash64(*df.columns), 9)
        late = F.when(ninth == 0, "2025-07-10 06:00:00").when(ninth == 1, "2025-07-20 06:00:00").cast("timestamp_ntz")
        t._cache[name] = df.withColumn("loaded_at", F.coalesce(late, "loaded_at")).cache()
    return t


def _figures(t, before):
    """Every mart figure from all rows loaded before a moment."""
    sums = defaultdict(lambda: [0, 0])
    for i, (name, column) in enumerate((("premium_monthly", "premium_total"), ("quotes_monthly", "quotes_net"))):
        for r in t.__getattr__(name).where(F.col("loaded_at") < F.lit(before)).collect():
            key = (r["broker_id"], *(None if r[c] is None else r[c].strip(" ").upper() for c in ("line_name", "sector_name")))
            sums[key, r["ref_month"]][i] += r[column] or 0
    feeds, out = defaultdict(list), defaultdict(lambda: [0, 0])
    for m in MONTHS:
        for period, month in _fed(m):
            feeds[month].append((m, period))
    for (key, month), (premium, quotes) in sums.items():
        for m, period in feeds[month]:
            out[m, *key, period][0] += premium
            out[m, *key, period][1] += quotes
    return out


def test_updates_by_change_equal_full_rebuilds(spark, scattered, tmp_path):
    t, steps = scattered, ("2025-07-06", "2025-07-15", "2030-01-01")
    store = late_rows.MonthSums(spark, str(tmp_path / "sums"))
    store.build(t, dt.datetime.fromisoformat(steps[0]))
    before = _figures(t, steps[0])
    for moment in steps[1:]:
        known = Tables(spark, t.base_dir)
        for name in ("premium_monthly", "quotes_monthly"):
            known._cache[name] = t.__getattr__(name).where(F.col("loaded_at") < F.lit(moment))
        stored = {r["ref_month"] for r in store.sums().select("ref_month").distinct().collect()}
        changes = {tuple(r)[:5]: tuple(r)[5:] for r in store.take_in(known).collect()}
        after = _figures(t, moment)
        assert changes
        for at, (premium_before, premium_after, quotes_before, quotes_after) in changes.items():
            assert [premium_before, quotes_before] == before[at] and [premium_after, quotes_after] == after[at]
        changed = {at for at, figures in after.items() if figures != before.get(at, [0, 0]) and at[0] <= max(stored)}
        assert changed <= changes.keys()
        before = after
    assert store.take_in(t).collect() == []
    total = store.sums().agg(F.sum("premium"), F.sum("quotes")).first()
    assert tuple(total) == (t.premium_monthly.agg(F.sum("premium_total")).first()[0],
                            t.quotes_monthly.agg(F.sum("quotes_net")).first()[0])


def test_an_update_that_stopped_halfway_can_be_repeated(spark, scattered, tmp_path, monkeypatch):
    t = scattered
    store = late_rows.MonthSums(spark, str(tmp_path / "sums"))
    store.build(t, dt.datetime(2025, 7, 6))
    monkeypatch.setattr(store, "_completed", lambda until: None)  # stops after the sums, before it is noted
    first = {tuple(r) for r in store.take_in(t).collect()}
    assert first and {tuple(r) for r in store.take_in(t).collect()} == first
    assert store.sums().agg(F.sum("premium")).first()[0] == t.premium_monthly.agg(F.sum("premium_total")).first()[0]
