import datetime as dt
from decimal import Decimal as D

import numpy as np
from pyspark.sql import functions as F

from brokerlens.functions.exprs import norm_key
from brokerlens.plans import models as md
from brokerlens.plans import targets as tg
from brokerlens.plans import attainment as at
from brokerlens.sources.tables import SCHEMAS, Tables


def _months(start: dt.date, n: int) -> list[dt.date]:
    out, y, m = [], start.year, start.month
    for _ in range(n):
        out.append(dt.date(y, m, 1))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def test_renewal_projection_matches_brute_force_fit(spark):
    # Made-up renewals: territory 7 renews 40% + 1 point per month plus noise; one broker per territory.
    rng = np.random.default_rng(3)
    months = _months(dt.date(2024, 1, 1), 18)
    rates = [40 + i + rng.normal(0, 2) for i in range(len(months))]
    ren_rows, hh_rows = [], []
    for m, r in zip(months, rates):
        renewed = int(round(r * 10))
        ren_rows.append((m, 1, "AUTO", "X", 1000, 900, renewed, 0, 0, 0, D("1"), D("1"), D("1")))
        hh_rows.append(tuple({"snapshot_month": m, "broker_id": 1, "territory_code": 7}.get(f.name)
                             for f in SCHEMAS["hierarchy_history"].fields))
    ren = spark.createDataFrame(ren_rows, SCHEMAS["renewals_monthly"])
    hh = spark.createDataFrame(hh_rows, SCHEMAS["hierarchy_history"])
    got = {r.ref_month: float(r.projected_rate) for r in md.renewal_index_projection(ren, hh).collect()}
    observed = [round(r * 10) / 10 for r in rates]
    for i, m in enumerate(months[1:] + [dt.date(2025, 7, 1)], start=1):
        age = np.arange(i, 0, -1, dtype=float)
        y = np.array(observed[:i])
        # polyfit squares its weights, and a month's weight halves every twelve months.
        want = y[0] if len(y) == 1 else np.polyval(np.polyfit(-age, y, 1, w=np.sqrt(0.5 ** (age / 12))), 0)
        assert abs(got[m] - min(max(want, 0), 100)) <= 0.006


def test_premium_projection_ratio(spark):
    # Made-up history: broker 1 writes 10 per unit of early-month effort for three months.
    prem_rows, dq_rows = [], []
    pcols = [f.name for f in SCHEMAS["premium_monthly"].fields]
    for m in _months(dt.date(2025, 3, 1), 3):
        prem_rows.append(tuple({"ref_month": m, "broker_id": 1, "line_name": "AUTOMOVEL", "sector_name": "Caminhao",
                                "premium_total": D("1000.00")}.get(c) for c in pcols))
        dq_rows.append((m.replace(day=5), m.replace(day=5), 1, "B", "T", "A", "N", "Caminhao", 100, dt.datetime(2025, 7, 1)))
        dq_rows.append((m.replace(day=20), m.replace(day=20), 1, "B", "T", "A", "N", "Caminhao", 999, dt.datetime(2025, 7, 1)))
    dq_rows.append((dt.date(2025, 6, 3), dt.date(2025, 6, 3), 1, "B", "T", "A", "N", "caminhao ", 30, dt.datetime(2025, 7, 1)))
    prem = spark.createDataFrame(prem_rows, SCHEMAS["premium_monthly"])
    dq = spark.createDataFrame(dq_rows, SCHEMAS["daily_quotes"])
    r = md.premium_projection_model(prem, dq, dt.date(2025, 6, 14)).collect()
    assert len(r) == 1
    assert (r[0].model_level, r[0].projected_premium) == ("broker", D("300.00"))


def test_premium_projection_beats_last_month_on_unseen_months(spark, data_root):
    t = Tables(spark, f"{data_root}/sf0.1")
    key = ["broker_id", "sector_key"]
    premium = t.premium_monthly.groupBy("broker_id", norm_key("sector_name").alias("sector_key"), "ref_month").agg(
        F.sum("premium_total").cast("double").alias("premium"))
    ours = naive = 0.0
    for month, last in ((dt.date(2025, 3, 1), dt.date(2025, 2, 1)), (dt.date(2025, 6, 1), dt.date(2025, 5, 1))):
        projected = md.premium_projection_model(t.premium_monthly, t.daily_quotes, month.replace(day=14)).select(
            *key, F.col("projected_premium").cast("double").alias("premium"))
        assert projected.where("premium IS NULL").isEmpty()
        earlier = premium.where(F.col("ref_month") < F.lit(month)).select(*key).distinct()
        assert earlier.subtract(projected.select(*key)).isEmpty()

        def error(guess):
            actual = premium.where(F.col("ref_month") == F.lit(month)).select(*key, (-F.col("premium")).alias("premium"))
            both = guess.select(*key, "premium").union(actual).groupBy(*key).agg(F.abs(F.sum("premium")).alias("e"))
            return both.agg(F.sum("e")).first()[0]

        ours += error(projected)
        naive += error(premium.where(F.col("ref_month") == F.lit(last)))
    assert ours < 0.9 * naive


def test_target_attachment_repeats_on_every_line(spark, sf_mid):
    t = Tables(spark, sf_mid, persist_shared=True)
    as_of = dt.date(2025, 6, 14)
    idx = tg.renewal_index_frame(spark, {})
    targets = tg.sales_targets(t, as_of, idx)
    mart = tg.attach_targets(at.consolidate(t, as_of), targets)
    assert mart.where(F.col("uplift") != 0).count() == 0
    joined = mart.join(targets.select(F.col("broker_id").alias("b"), F.col("sector_key").alias("s"),
                                      F.col("quotes_target").alias("qt")),
                       (F.col("broker_id") == F.col("b")) & (F.col("sector_name") == F.col("s")))
    assert joined.count() > 0 and joined.where(F.col("quotes_target") != F.col("qt")).count() == 0
    others = mart.where(~F.col("sector_name").isin("CAMINHAO", "INDIVIDUAIS") | F.col("sector_name").isNull())
    assert others.where((F.col("quotes_target") != 0) | (F.col("ticket") != 0)).count() == 0


def test_silence_forecast_ranks_groups_and_knows_nothing_later(spark, sf_mid):
    quotes, as_of = Tables(spark, sf_mid).daily_quotes, md.SILENCE_AS_OF
    got = {r["tax_root"]: r for r in md.quote_silence_forecast(quotes, as_of).collect()}
    rows = quotes.where("effort_quotes > 0").select("tax_root", "quote_date", "loaded_at").collect()
    known, after = {}, set()
    for r in rows:
        age = (as_of - r["quote_date"]).days
        if r["loaded_at"].date() <= as_of and 0 <= age < 90:
            known.setdefault(r["tax_root"], set()).add(r["quote_date"])
        if -14 <= age < 0:
            after.add(r["tax_root"])
    assert {k: (r["active_days"], r["last_quote_date"]) for k, r in got.items()} == {
        k: (len(days), max(days)) for k, days in known.items()}
    silent, quoting = ([r["silence_risk"] for k, r in got.items() if (k in after) == again] for again in (False, True))
    pairs = [(a > b) + (a == b) / 2 for a in silent for b in quoting]
    assert sum(pairs) >= 0.7 * len(pairs) > 0
    share = len(silent) / len(got)
    error = sum((1 - x) ** 2 for x in silent) + sum(x * x for x in quoting)
    assert error <= 0.9 * len(got) * share * (1 - share)
    later = quotes.withColumn("loaded_at", F.lit(as_of + dt.timedelta(days=1)).cast("timestamp_ntz"))  # a made-up late delivery
    assert {r["tax_root"]: r for r in md.quote_silence_forecast(quotes.union(later), as_of).collect()} == got
