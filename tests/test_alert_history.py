"""Past alert days in one pass against one alert run per day."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from brokerlens.plans import alert_history as ah
from brokerlens.plans import alerts
from brokerlens.sources.tables import Tables, read_table


class _Known(Tables):
    """The tables as they stood before a day: later quotes are not there yet."""

    def __init__(self, t, day):
        super().__init__(t.spark, t.base_dir)
        self._cache["daily_quotes"] = t.daily_quotes.where(F.col("loaded_at") < F.lit(day).cast("timestamp_ntz"))
        self._cache["app_users"] = t.app_users


def _few_quotes(quotes):
    """Made-up lulls: for two brokers in three the last weeks' effort is set to zero, so that many groups stand at zero."""
    return quotes.withColumn("effort_quotes", F.when(
        (F.col("broker_id") % 3 > 0) & (F.col("quote_date") >= F.lit(dt.date(2025, 4, 28))), 0).otherwise(F.col("effort_quotes")))


@pytest.fixture(scope="module")
def quiet(spark, sf_mid):
    t = Tables(spark, sf_mid)
    t._cache["daily_quotes"] = _few_quotes(t.daily_quotes).cache()
    return t


def test_every_day_equals_a_run_of_its_own(spark, quiet):
    days = [dt.date(2025, 5, 2), dt.date(2025, 5, 6), dt.date(2025, 6, 2), dt.date(2025, 6, 16)]
    frame = spark.createDataFrame([(d,) for d in days], "run_date date")
    got = {}
    for r in ah.summary_by_day(quiet, frame).collect():
        got.setdefault(r["run_date"], set()).add(tuple(r)[1:])
    for day in days:
        known = _Known(quiet, day)
        want = alerts.AlertInputs(known, dt.datetime.combine(day, dt.time())).summary()
        columns = [f.name for f in ah.DAY_SCHEMA.fields if f.name != "run_date"]
        assert got.get(day, set()) == {tuple(r) for r in want.select(*columns).collect()}
    assert sum(map(len, got.values())) > 20


def test_response_counts_follow_what_each_morning_knew(spark, quiet):
    got = {r["alert_date"]: r for r in ah.alert_response_report(quiet).collect()}
    quotes = {(r["tax_root"], r["advisor_code"], r["quote_date"]) for r in
              quiet.daily_quotes.where("effort_quotes > 0").select("tax_root", "advisor_code", "quote_date").distinct().collect()}
    users = {r["user_id"]: r["tax_id"] for r in quiet.app_users.collect()}
    sent = {}
    for r in quiet.publications.where("alert_id = 19").collect():
        sent.setdefault(r["reference_at"].date(), set()).add(r["user_id"])
    assert set(got) == set(sent)
    for day in sorted(sent)[::9]:
        known = _Known(quiet, day)
        inputs = alerts.AlertInputs(known, dt.datetime.combine(day, dt.time()))
        told = {users.get(u) for u in sent[day]}
        groups = {(r["tax_root"], r["advisor_code"]) for r in alerts.zero_quote_groups(inputs.history, inputs.now).collect()}
        groups = {g for g in groups if g[1] in told}
        again = [g for g in groups if any((*g, day + dt.timedelta(days=i)) in quotes for i in range(1, 15))]
        assert (got[day]["recipients"], got[day]["flagged"], got[day]["resumed"]) == (len(sent[day]), len(groups), len(again))
    assert sum(r["flagged"] for r in got.values()) > 0


def test_late_rows_and_later_runs_leave_completed_days_alone(spark, quiet, tmp_path):
    days = ah.business_days(quiet.daily_quotes, read_table(spark, quiet.base_dir, "holidays")).where("run_date >= '2025-06-02'")
    first, last = days.where("run_date < '2025-06-12'"), days
    history = ah.InactivityHistory(spark, str(tmp_path / "history"))
    assert history.update(quiet, first) == first.count()
    before = {tuple(r) for r in history.rows().collect()}
    late = Tables(spark, quiet.base_dir)  # a made-up delivery: last month's rows again, loaded weeks later
    late._cache["daily_quotes"] = quiet.daily_quotes.union(quiet.daily_quotes.where("quote_date >= '2025-05-01'").withColumn(
        "effort_quotes", F.lit(5)).withColumn("loaded_at", F.lit("2025-06-25 08:00:00").cast("timestamp_ntz")))
    assert history.update(late, last) == last.count() - first.count()
    assert history.update(late, last) == 0
    after = {tuple(r) for r in history.rows().collect()}
    assert before == {r for r in after if r[0] < dt.date(2025, 6, 12)}
    listed = {(r[1], r[0]) for r in after}
    run_days = sorted(r["run_date"] for r in last.collect())
    for row in after:
        n, at = 0, run_days.index(row[0])
        while at >= n and (row[1], run_days[at - n]) in listed:
            n += 1
        assert row[-1] == n
