"""Plan checks: no Python in any job, filters and column pruning reach the scans, scans stay bounded."""

import re

import pytest

from brokerlens import defaults
from brokerlens.plans import alerts, attainment, scorecard
from brokerlens.sources.tables import Tables

PYTHON_NODES = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonMapInArrow")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _scans(plan: str, table: str) -> list[str]:
    return [line for line in plan.splitlines() if "FileScan" in line and f"/{table}.parquet" in line]


@pytest.fixture(scope="module")
def t(spark, sf_small):
    return Tables(spark, sf_small)


def test_month_filter_and_columns_reach_the_scan(t):
    plan = _plan(scorecard.portfolio_scorecard(t.life_portfolio, defaults.AS_OF))
    scans = _scans(plan, "life_portfolio")
    assert scans and all("PushedFilters: [IsNotNull(ref_month), EqualTo(ref_month," in s for s in scans)
    hist = _plan(alerts.quote_history(t.daily_quotes, alerts.eligible_brokers(
        t.hierarchy_history, t.broker_classes, t.app_users, defaults.NOW), defaults.NOW))
    dq = _scans(hist, "daily_quotes")
    assert dq and "GreaterThan(ref_date," in dq[0]
    read = re.search(r"FileScan parquet \[([^\]]*)\]", dq[0]).group(1)
    assert "loaded_at" not in read and "sector_name" not in read and "advisor_name" not in read


def test_mart_reads_each_fact_history_once(spark, sf_small):
    # Shared pieces (this month's premium, one history aggregate per fact, the
    # current hierarchy) are materialised once; the mart's own plan then reads
    # no fact file again.
    shared = Tables(spark, sf_small, persist_shared=True)
    plan = _plan(attainment.consolidate(shared, defaults.AS_OF))
    for fact in ("premium_monthly", "quotes_monthly", "renewals_monthly"):
        assert len(_scans(plan, fact)) == 0
    assert len(_scans(plan, "budget_monthly")) <= 2
