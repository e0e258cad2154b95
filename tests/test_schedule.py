"""Scheduled alerts, stored load audits and January premium."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from brokerlens.paths import new_run_dir
from brokerlens.plans import attainment, schedule, scorecard
from brokerlens.plans.alerts import Outbox
from brokerlens.sources.tables import Tables

NOW = dt.datetime(2025, 6, 13, 7, 0)


@pytest.mark.parametrize("zone", ["UTC", "America/Sao_Paulo", "Asia/Tokyo"])
def test_due_alerts_reach_each_recipient_once(spark, sf_small, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        outbox = Outbox(spark, new_run_dir(spark, "outbox"), base=Tables(spark, sf_small).publications.limit(0))
        schedule.run_due_alerts(spark, sf_small, outbox, NOW)
        sent = outbox.appended_headers().count()
        schedule.run_due_alerts(spark, sf_small, outbox, NOW)
        heads = outbox.appended_headers()
        users = Tables(spark, sf_small).app_users.where("phone IS NOT NULL").count()
        due = {r.alert_id: r.minutes for r in schedule.alerts_due(
            spark.read.parquet(f"{sf_small}/alerts.parquet"), NOW).collect()}
        assert len(due) > 1 and sent == heads.count() == users * len(due)
        times = heads.select("alert_id", F.col("reference_at").cast("string").alias("at")).distinct().collect()
        assert {r.alert_id: r["at"] for r in times} == {
            a: str(dt.datetime(2025, 6, 13) + dt.timedelta(minutes=m)) for a, m in due.items()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_load_audit_records_reloads(spark, sf_small):
    rows = scorecard.scorecard_load_audit_job(spark, sf_small).orderBy("load_no").collect()
    assert [r.load_no for r in rows] == list(range(1, len(rows) + 1))
    assert all(r.rows_deleted == 0 for r in rows[:-1])
    assert rows[-1].rows_deleted == rows[-1].rows_inserted == rows[-2].rows_inserted > 0


@pytest.mark.parametrize("as_of", [dt.date(2025, 1, 12), dt.date(2025, 6, 14)])
def test_mart_holds_the_premium_of_every_period(spark, sf_small, as_of):
    t = Tables(spark, sf_small)
    mart = attainment.consolidate(t, as_of)
    periods = ["premium_total" + s for s in ("", "_m_ly", "_pm", "_pm_ly", "_ytd", "_pytd")]
    got = mart.agg(*[F.sum(c).alias(c) for c in periods if c in mart.columns]).first().asDict()
    january = as_of.month == 1
    year = t.premium_monthly.where(F.col("ref_month").between(
        F.lit(as_of.replace(month=1, day=1)), F.lit(as_of.replace(day=1) if january else dt.date(2025, 5, 1))))
    assert got["premium_total_ytd"] > 0
    assert abs(got["premium_total_ytd"]) <= year.agg(F.sum(F.abs("premium_total"))).first()[0]
    if january:
        assert got["premium_total_ytd"] == got["premium_total"]


def test_rules_make_alerts_due_at_their_earliest_deadline(spark):
    # Made-up alerts: daily, on Mondays, on the 17th, and daily but inactive.
    rule = "array<struct<period_type_id:int,weekday:int,day_of_month:int,deadline_minutes:int>>"
    rows = spark.createDataFrame(
        [(19, 1, "t", "x", [(1, None, None, 600), (1, None, None, 510)], []), (7, 1, "t", "x", [(2, 2, None, 555)], []),
         (2, 1, "t", "x", [(3, None, 17, 420)], []), (18, 0, "t", "x", [(1, None, None, 480)], [])],
        f"alert_id int, active int, title string, template string, schedules {rule}, "
        "images array<struct<url_id:int,image_url:string>>")
    due = {r.alert_id: r.minutes for r in schedule.alerts_due(rows, dt.datetime(2025, 6, 16, 9)).collect()}
    assert due == {19: 510, 7: 555}
