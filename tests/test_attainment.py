import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from brokerlens.plans import attainment as at
from brokerlens.plans import targets as tg
from brokerlens.sources.tables import Tables
from tests.oracle import assert_same, duck

RUNS = [dt.date(2025, 6, 14), dt.date(2025, 1, 12)]


@pytest.fixture(scope="module")
def con(sf_mid):
    return duck(sf_mid)


@pytest.mark.parametrize("as_of", RUNS)
def test_attainment_steps_match_reference_sql(spark, sf_mid, con, as_of):
    t = Tables(spark, sf_mid)
    cases = [
        (at.advisor_service_type(t.app_users), at.ADVISOR_SERVICE_TYPE_SQL),
        (at.missing_premium_keys(t, as_of), at.MISSING_PREMIUM_KEYS_SQL),
        (at.hierarchy_backfill(t.premium_monthly, t.hierarchy_history, as_of), at.HIERARCHY_BACKFILL_SQL),
        (at.service_type_fill(t.premium_monthly, t.app_users, as_of), at.SERVICE_TYPE_FILL_SQL),
        (at.premium_period_measures(t.premium_monthly, as_of), at.PREMIUM_PERIOD_MEASURES_SQL),
        (at.quote_period_measures(t.quotes_monthly, as_of), at.QUOTE_PERIOD_MEASURES_SQL),
        (at.renewal_period_measures(t.renewals_monthly, as_of), at.RENEWAL_PERIOD_MEASURES_SQL),
        (at.budget_period_measures(t.budget_monthly, t.hierarchy_history, as_of), at.BUDGET_PERIOD_MEASURES_SQL),
    ]
    for df, sql in cases:
        assert assert_same(df, con, at.reference_sql(sql, as_of)) > 0


@pytest.mark.parametrize("as_of,index", [(RUNS[0], {}), (RUNS[0], {1: 80, 2: 55.5}), (RUNS[1], {})])
def test_targets_match_reference_sql(spark, sf_mid, con, as_of, index):
    t = Tables(spark, sf_mid)
    idx = tg.renewal_index_frame(spark, index)
    gap = tg.budget_gap(t, as_of, idx)
    rates = tg.level_conversion_rates(t, as_of)
    fb = tg.ticket_fallback(t, as_of, rates)
    funnel = tg.funnel_targets(gap, fb)
    cases = [
        (gap, tg.BUDGET_GAP_SQL), (rates, tg.LEVEL_CONVERSION_RATES_SQL), (fb, tg.TICKET_FALLBACK_SQL),
        (funnel, tg.FUNNEL_TARGETS_SQL), (tg.paced_targets(funnel, as_of), tg.PACED_TARGETS_SQL),
    ]
    for df, sql in cases:
        assert assert_same(df, con, tg.reference_sql(sql, as_of, index)) > 0
    levels = {r.ticket_level for r in fb.select("ticket_level").distinct().collect()}
    assert {"broker", "advisor"} <= levels


def test_funnel_hand_case(spark):
    # Made-up gap and rate rows for the worked target example.
    gap = spark.createDataFrame([(1, "CAMINHAO", 3000.0), (2, "CAMINHAO", 7000.0), (3, "CAMINHAO", -3000.0)],
                                "broker_id long, sector_key string, net_gap double")
    fb = spark.createDataFrame([(b, "CAMINHAO", D("400.00"), D("25.00"), D("30.00")) for b in (1, 2, 3)],
                               "broker_id long, sector_key string, ticket decimal(18,2), "
                               "conversion decimal(18,2), refusal decimal(18,2)")
    out = {r.broker_id: r for r in tg.funnel_targets(gap, fb).collect()}
    assert (out[1].proposals_target, out[1].base_quotes, out[1].uplift, out[1].quotes_target) == (8, 32, 10, 42)
    assert (out[2].proposals_target, out[2].quotes_target) == (18, 94)
    assert (out[3].proposals_target, out[3].quotes_target) == (-8, -42)
    paced = {r.broker_id: r for r in tg.paced_targets(tg.funnel_targets(gap, fb), dt.date(2000, 6, 14)).collect()}
    assert (paced[1].bd_elapsed, paced[1].bd_total) == (10, 22)
    assert (paced[1].proposals_paced, paced[1].quotes_paced) == (D("3.6364"), D("19.0909"))


def test_mart_preserves_premium_and_reloads(spark, sf_mid, tmp_path):
    t = Tables(spark, sf_mid)
    as_of = RUNS[0]
    mart = tg.budget_attainment(t, as_of, tg.renewal_index_frame(spark, {}))
    assert len(mart.columns) == 209
    want = t.premium_monthly.where(F.col("ref_month") == F.lit(as_of.replace(day=1))).agg(
        F.sum("premium_total")).first()[0]
    got = mart.agg(F.sum("premium_total")).first()[0]
    assert got == want
    assert mart.where(F.col("territory_code").isNull()).count() < mart.count()
    path = str(tmp_path / "mart")
    a1 = tg.load_attainment(spark, mart, path, as_of)
    a2 = tg.load_attainment(spark, mart, path, as_of)
    assert a1.inserted == mart.count() == a2.inserted == a2.deleted
