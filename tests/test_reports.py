import datetime as dt

import pytest
from pyspark.sql import functions as F

from brokerlens.functions.calendar import day_counts, holiday_frame
from brokerlens.plans import approx as ap
from brokerlens.plans import calendar as ca
from brokerlens.plans import hierarchy as hi
from brokerlens.plans import quality as qa
from brokerlens.plans import reports as rp
from brokerlens.sources.tables import Tables
from tests.oracle import assert_same, duck

AS_OF = dt.date(2025, 6, 14)


@pytest.fixture(scope="module")
def con(sf_mid):
    return duck(sf_mid)


@pytest.fixture(scope="module")
def t(spark, sf_mid):
    return Tables(spark, sf_mid)


def test_calendar_matches_reference_sql(spark, t, con):
    hol = (dt.date(2025, 6, 19), dt.date(2024, 12, 25))
    cal = ca.reporting_calendar(t.daily_quotes, "ref_date", holiday_frame(spark, hol))
    assert assert_same(cal, con, ca.REPORTING_CALENDAR_SQL.format(holidays=ca.holidays_sql(hol))) > 300
    law = cal.groupBy("month_start").agg(F.countDistinct("bd_total").alias("n")).where("n > 1").count()
    assert law == 0
    assert cal.where((F.col("run_date") == F.col("month_end")) & (F.col("bd_remaining") != 0)).count() == 0


def test_day_counts_hand_case():
    c = day_counts(dt.date(2000, 6, 14))
    assert (c["bd_elapsed"], c["bd_remaining"], c["tf_elapsed"], c["tf_remaining"],
            c["smm_elapsed"], c["smm_remaining"]) == (10, 12, 8, 10, 6, 6)


def test_hierarchy_jobs_match_reference_sql(spark, t, con):
    m = AS_OF.replace(day=1).isoformat()
    cases = [
        (hi.hierarchy_current(t.hierarchy_history, AS_OF), hi.HIERARCHY_CURRENT_SQL.format(m=m)),
        (hi.hierarchy_asof_lookup(t.premium_monthly, t.hierarchy_history), hi.HIERARCHY_ASOF_LOOKUP_SQL),
        (hi.hierarchy_change_log(t.hierarchy_history), hi.HIERARCHY_CHANGE_LOG_SQL),
        (hi.hierarchy_snapshot_gaps(t.hierarchy_history), hi.HIERARCHY_SNAPSHOT_GAPS_SQL),
        (hi.advisor_broker_roster(t.hierarchy_history, AS_OF), hi.ADVISOR_BROKER_ROSTER_SQL.format(m=m)),
    ]
    for df, sql in cases:
        assert assert_same(df, con, sql) > 0


def test_hierarchy_upsert_equals_rebuild(spark, t):
    early = hi.hierarchy_current(t.hierarchy_history, dt.date(2025, 2, 1))
    later = t.hierarchy_history.where(F.col("snapshot_month") > F.lit(dt.date(2025, 2, 1)))
    merged = hi.upsert_hierarchy(early, later)
    full = hi.hierarchy_current(t.hierarchy_history, AS_OF)
    assert merged.exceptAll(full).count() == 0 and full.exceptAll(merged).count() == 0


def test_dimension_updates_survive_an_unfinished_version(spark, t, tmp_path):
    path = str(tmp_path / "dimension")
    early = hi.update_dimension(spark, t.hierarchy_history, path, dt.date(2025, 2, 1)).count()
    (tmp_path / "dimension" / "version=00000002").mkdir()
    assert hi.stored_dimension(spark, path).count() == early
    merged, full = hi.update_dimension(spark, t.hierarchy_history, path, AS_OF), hi.hierarchy_current(t.hierarchy_history, AS_OF)
    assert merged.exceptAll(full).count() == 0 and full.exceptAll(merged).count() == 0


def test_quality_matches_reference_sql(t, con):
    cases = [
        (qa.duplicate_row_report(t), qa.duplicate_row_report_sql()),
        (qa.orphan_references(t), qa.ORPHAN_REFERENCES_SQL),
        (qa.key_spelling_audit(t), qa.KEY_SPELLING_AUDIT_SQL),
        (qa.late_row_report(t, 5), qa.LATE_ROW_REPORT_SQL.format(close_days=5)),
        (qa.budget_revision_report(t.budget_monthly), qa.BUDGET_REVISION_REPORT_SQL),
    ]
    for df, sql in cases:
        assert assert_same(df, con, sql) > 0
    rep = {r.table_name: r.repeated_rows for r in qa.duplicate_row_report(t).collect()}
    assert rep["app_users"] == 0 and rep["publications"] == 0 and rep["daily_quotes"] > 0


@pytest.mark.parametrize("as_of", [AS_OF, dt.date(2025, 1, 12)])
def test_reports_match_reference_sql(t, con, as_of):
    cases = [
        (rp.top_brokers_by_premium(t, as_of), rp.TOP_BROKERS_BY_PREMIUM_SQL),
        (rp.renewal_rate_by_territory(t), rp.RENEWAL_RATE_BY_TERRITORY_SQL),
        (rp.budget_coverage(t, as_of), rp.BUDGET_COVERAGE_SQL),
        (rp.premium_ytd_running(t.premium_monthly), rp.PREMIUM_YTD_RUNNING_SQL),
        (rp.attainment_by_level(t, as_of), rp.ATTAINMENT_BY_LEVEL_SQL),
        (rp.business_day_pace(t, as_of), rp.BUSINESS_DAY_PACE_SQL),
        (rp.period_growth(t.premium_monthly, as_of), rp.PERIOD_GROWTH_SQL),
        (rp.conversion_funnel_monthly(t), rp.CONVERSION_FUNNEL_MONTHLY_SQL),
    ]
    for df, sql in cases:
        assert assert_same(df, con, rp.reference_sql(sql, as_of)) > 0


def test_sketches_within_error(t, con):
    approx = {(r.advisor_code, r.bucket): r.groups_estimate for r in ap.approx_quoting_groups(t.daily_quotes).collect()}
    exact = dict(((a, b), n) for a, b, n in con.execute(
        "SELECT advisor_code, CAST(date_trunc('month', quote_date) AS DATE), count(DISTINCT tax_root) "
        "FROM daily_quotes WHERE effort_quotes > 0 GROUP BY 1, 2").fetchall())
    assert set(approx) == set(exact)
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    q = ap.approx_ticket_quantiles(t.premium_monthly, AS_OF).collect()
    vals = con.execute(
        "SELECT territory_code, list(CAST(premium_new_policy AS DOUBLE) / policies_new_policy) FROM premium_monthly "
        "WHERE ref_month = DATE '2025-06-01' AND policies_new_policy > 0 AND premium_new_policy IS NOT NULL "
        "GROUP BY 1").fetchall()
    by_t = {k: sorted(v) for k, v in vals}
    import math
    for r in q:
        v = by_t[r.territory_code]
        assert r.n_values == len(v)
        for qq, est in ((0.5, r.p50), (0.9, r.p90)):
            lo = v[max(0, math.ceil((qq - 0.01) * len(v)) - 1)]
            hi_ = v[min(len(v) - 1, math.ceil((qq + 0.01) * len(v)) - 1)]
            assert lo <= est <= hi_
    heavy = {r.broker_id: r.share_estimate for r in ap.heavy_quoting_brokers(t.daily_quotes).collect()}
    shares = dict(con.execute(
        "SELECT broker_id, sum(effort_quotes) / (SELECT sum(effort_quotes) FROM daily_quotes) FROM daily_quotes "
        "GROUP BY 1").fetchall())
    for b, s in shares.items():
        if s is not None and s >= 0.01:
            assert b in heavy and abs(heavy[b] - s) <= 0.001
        if s is not None and s < 0.005:
            assert b not in heavy
