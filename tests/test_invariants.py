import datetime as dt

from pyspark.sql import functions as F

from brokerlens import defaults
from brokerlens.plans import alerts as al
from brokerlens.plans import scorecard as sc
from brokerlens.sources.tables import Tables


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _shuffled(df, n):
    return df.repartition(n).orderBy(F.rand(11))


class _Shuffled(Tables):
    """The same tables, re-partitioned and re-ordered at random."""

    def __getattr__(self, name):
        return _shuffled(super().__getattr__(name), 5)


def test_input_order_and_partitioning_do_not_change_results(spark, sf_mid):
    t, s = Tables(spark, sf_mid), _Shuffled(spark, sf_mid)
    as_of = dt.date(2025, 6, 14)
    assert _same(sc.portfolio_scorecard(t.life_portfolio, as_of), sc.portfolio_scorecard(s.life_portfolio, as_of))
    now = dt.datetime(2025, 3, 19, 9)
    a, b = al.AlertInputs(t, now), al.AlertInputs(s, now)
    assert _same(a.summary(), b.summary())
    assert _same(al.advisor_digest(t.app_users, a.summary(), now), al.advisor_digest(s.app_users, b.summary(), now))
    assert _same(al.peak_quote_month(a.history), al.peak_quote_month(b.history))


def test_second_alert_run_emits_nothing_and_weekends_emit_nothing(spark, sf_mid, tmp_path):
    t = Tables(spark, sf_mid)
    outbox = al.Outbox(spark, str(tmp_path / "o"), base=t.publications)
    assert al.run_inactivity_alert(spark, t, outbox, dt.datetime(2025, 6, 14, 9)).count() == 0
    assert al.run_inactivity_alert(spark, t, outbox, defaults.NOW).count() > 0
    assert al.run_inactivity_alert(spark, t, outbox, defaults.NOW).count() == 0
