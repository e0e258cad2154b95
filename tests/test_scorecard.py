import datetime as dt

from pyspark.sql import functions as F

from brokerlens import defaults
from brokerlens.plans import scorecard as sc
from brokerlens.sources.tables import Tables
from tests.oracle import assert_same, duck


def _sql(tmpl, as_of):
    return tmpl.format(month=as_of.replace(day=1).isoformat(), as_of=as_of.isoformat())


def test_scorecard_matches_reference_sql(spark, sf_mid):
    t = Tables(spark, sf_mid)
    for as_of in (defaults.AS_OF, dt.date(2025, 1, 12)):
        df = sc.portfolio_scorecard(t.life_portfolio, as_of)
        assert df.columns == sc.SCORECARD_COLUMNS
        n = assert_same(df, duck(sf_mid), _sql(sc.PORTFOLIO_SCORECARD_SQL, as_of))
        assert n > 0


def test_scorecard_hand_cases(spark):
    # Made-up portfolio rows for the formula cases: regular, flag rounding,
    # growth from nothing, NULL premium and no budget.
    dims = {c: None for c in sc.DIMENSIONS}
    base = dict(ref_month=dt.date(2025, 6, 1), policies_total_ytd=None, premium_total_ytd=None,
                premium_cancelled_ytd=None, premium_total_last_year_ytd=None,
                budget_amount_ytd=None, projected_premium_ytd=None)
    from decimal import Decimal as D
    cases = {
        "a": dict(policies_total=3, premium_total=D("1000"), premium_cancelled=D("-125"),
                  premium_total_last_year=D("800"), budget_amount=D("1250"), projected_premium=D("1300")),
        "b": dict(policies_total=1, premium_total=D("999.50"), premium_cancelled=None,
                  premium_total_last_year=D("1000"), budget_amount=D("1000"), projected_premium=None),
        "c": dict(policies_total=0, premium_total=D("0"), premium_cancelled=None,
                  premium_total_last_year=D("800"), budget_amount=D("0"), projected_premium=None),
        "d": dict(policies_total=None, premium_total=None, premium_cancelled=None,
                  premium_total_last_year=D("800"), budget_amount=None, projected_premium=None),
    }
    from brokerlens.sources.tables import SCHEMAS
    rows = []
    for k, v in cases.items():
        r = {**dims, **base, **v, "tax_root": k}
        rows.append(tuple(r.get(f.name) for f in SCHEMAS["life_portfolio"].fields))
    lp = spark.createDataFrame(rows, SCHEMAS["life_portfolio"])
    out = {r.tax_root: r for r in sc.portfolio_scorecard(lp, dt.date(2025, 6, 14)).collect()}
    a = out["a"]
    assert (a.ticket, a.cancellation_pct, a.growth_pct, a.attainment_pct, a.projected_attainment_pct) == \
        (D("333.33"), D("12.5"), D("25.0"), D("80.0"), D("104.0"))
    assert (a.flag_declining, a.flag_below_target) == (0, 1)
    b = out["b"]
    assert (b.attainment_pct, b.flag_below_target, b.growth_pct, b.flag_declining) == (D("100.0"), 0, D("-0.1"), 1)
    c = out["c"]
    assert (c.growth_pct, c.flag_declining, c.attainment_pct, c.flag_below_target) == (D("-100.0"), 1, D("0.0"), 1)
    d = out["d"]
    assert (d.growth_pct, d.flag_declining, d.premium_total, d.policies_total) == (D("0.0"), 0, D("0.00"), 0)


def test_scorecard_load_is_idempotent_and_clears_empty_month(spark, sf_mid, tmp_path):
    t = Tables(spark, sf_mid)
    path = str(tmp_path / "scorecard")
    june, may = dt.date(2025, 6, 14), dt.date(2025, 5, 14)
    sc.load_scorecard(spark, sc.portfolio_scorecard(t.life_portfolio, may), path, may)
    a1 = sc.load_scorecard(spark, sc.portfolio_scorecard(t.life_portfolio, june), path, june)
    a2 = sc.load_scorecard(spark, sc.portfolio_scorecard(t.life_portfolio, june), path, june)
    assert a1.deleted == 0 and a1.inserted > 0
    assert a2.deleted == a1.inserted and a2.inserted == a1.inserted
    back = sc.read_scorecard(spark, path)
    assert back.where(F.col("ref_month") == F.lit(june.replace(day=1))).count() == a1.inserted
    empty = sc.portfolio_scorecard(t.life_portfolio.limit(0), june)
    a3 = sc.load_scorecard(spark, empty, path, june)
    assert a3.inserted == 0
    back = sc.read_scorecard(spark, path)
    assert back.where(F.col("ref_month") == F.lit(june.replace(day=1))).count() == 0
    assert back.where(F.col("ref_month") == F.lit(may.replace(day=1))).count() > 0


def test_history_rebuild_resumes(spark, sf_mid, tmp_path):
    t = Tables(spark, sf_mid)
    path = str(tmp_path / "hist")
    first, last = dt.date(2025, 1, 1), dt.date(2025, 6, 1)
    a = sc.rebuild_scorecard_history(spark, t.life_portfolio, path, first, dt.date(2025, 2, 1))
    b = sc.rebuild_scorecard_history(spark, t.life_portfolio, path, first, last)
    assert len(a) == 2 and len(b) == 4
    back = sc.read_scorecard(spark, path)
    for m in (dt.date(2025, 2, 1), dt.date(2025, 6, 1)):
        want = sc.portfolio_scorecard(t.life_portfolio, m).count()
        assert back.where(F.col("ref_month") == F.lit(m)).count() == want
