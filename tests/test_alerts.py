import datetime as dt

import pytest

from brokerlens import defaults
from brokerlens.functions.calendar import holiday_frame
from brokerlens.functions.exprs import PT_BR_MONTHS
from brokerlens.plans import alerts as al
from brokerlens.sources.tables import Tables
from tests.oracle import assert_same, duck

NOW = defaults.NOW


@pytest.fixture(scope="module")
def con(sf_mid):
    return duck(sf_mid)


def _summary_by_hand(inputs, now):
    """The measures of all listed groups added up per tax root."""
    found = [{(r["tax_root"], r["advisor_code"]): r for r in measure.collect()} for measure in (
        al.comparable_day_average(inputs.history, now), al.peak_quote_month(inputs.history),
        al.previous_month_quotes(inputs.history, now))]
    out = {}
    for z in al.zero_quote_groups(inputs.history, now).collect():
        average, peak, previous = (f.get((z["tax_root"], z["advisor_code"])) for f in found)
        row = out.setdefault(z["tax_root"], {
            "tax_root": z["tax_root"], "broker_id": 0, "broker_name": "", "advisor_code": "", "quotes_current": 0, "avg_quotes": 0,
            "peak_month": dt.date.min, "peak_quotes": 0, "prev_month_label": "0", "prev_quotes": 0})
        for name in ("broker_id", "broker_name", "advisor_code"):
            row[name] = max(row[name], z[name])
        row["avg_quotes"] += average["adjusted_avg"] if average else 0
        row["peak_month"] = max(row["peak_month"], peak["peak_month"])
        row["peak_quotes"] += peak["peak_quotes"] or 0
        if previous:
            row["prev_month_label"] = max(row["prev_month_label"], previous["month_label"])
            row["prev_quotes"] += previous["quotes_prev"] or 0
    return out


def _digest_by_hand(user, summary, now):
    own = sorted((r["avg_quotes"], r["tax_root"], r) for r in summary if r["advisor_code"] == user["tax_id"] and user["active"] == 1)
    before, lines = PT_BR_MONTHS[(now.month - 2) % 12], []
    for _, _, r in own[:5]:
        name = r["broker_name"]
        name = name[:17] + "..." if len(name.rstrip(" ")) > 20 else name
        lines.append(f"{name} | Pico de Cotações: {PT_BR_MONTHS[r['peak_month'].month - 1]} - {r['peak_quotes']}"
                     f" | Qtd de Cotações mês anterior: {before} - {r['prev_quotes']}\\\\n")
    return "Destacamos 5 corretores: \n\\\\n" + "\n".join(lines) if lines else ""


@pytest.mark.parametrize("now", [NOW, dt.datetime(2025, 3, 19, 9, 0)])
def test_measures_match_reference_sql(spark, sf_mid, con, now):
    inputs = al.AlertInputs(Tables(spark, sf_mid), now).persist()
    h = inputs.history
    cases = [
        (inputs.eligible, al.ELIGIBLE_BROKERS_SQL),
        (al.zero_quote_groups(h, now), al.ZERO_QUOTE_GROUPS_SQL),
        (al.previous_month_quotes(h, now), al.PREVIOUS_MONTH_QUOTES_SQL),
        (al.peak_quote_month(h), al.PEAK_QUOTE_MONTH_SQL),
        (al.comparable_day_average(h, now), al.COMPARABLE_DAY_AVERAGE_SQL),
        (al.recipient_profile(inputs.users), al.RECIPIENT_PROFILE_SQL),
        (al.portfolio_coverage(inputs.users, h, inputs.eligible, now), al.PORTFOLIO_COVERAGE_SQL),
    ]
    for df, sql in cases:
        assert_same(df, con, al.reference_sql(sql, now))
    summary = _summary_by_hand(inputs, now)
    assert {r["tax_root"]: r.asDict() for r in inputs.summary().collect()} == summary
    assert {r["user_id"]: r["digest"] for r in al.advisor_digest(inputs.users, inputs.summary(), now).collect()} == {
        u["user_id"]: _digest_by_hand(u, summary.values(), now) for u in inputs.users.where("phone IS NOT NULL").collect()}
    if now.month == 3:
        assert al.zero_quote_groups(h, now).count() > 0
        assert al.advisor_digest(inputs.users, inputs.summary(), now).where("digest <> ''").count() > 0
    inputs.unpersist()


def test_headers_and_flags_match_reference_sql(spark, sf_mid, con):
    t = Tables(spark, sf_mid)
    hdr = al.alert_publication_headers(t.app_users, t.publications, NOW)
    assert hdr.count() > 0
    assert_same(hdr, con, al.reference_sql(al.ALERT_PUBLICATION_HEADERS_SQL))
    assert_same(al.outbox_daily_counts(t.publications, t.app_users), con, al.OUTBOX_DAILY_COUNTS_SQL)
    hol = (dt.date(2025, 6, 19),)
    flags = al.business_day_flags(t.daily_quotes, holiday_frame(spark, hol))
    assert_same(flags, con, al.reference_sql(al.BUSINESS_DAY_FLAGS_SQL, holidays=hol))
    sat = dt.datetime(2025, 6, 14, 9, 0)
    assert al.alert_publication_headers(t.app_users, t.publications, sat).count() == 0
    assert al.alert_publication_headers(t.app_users, t.publications, NOW, holidays=(NOW.date(),)).count() == 0


def test_comparable_day_example(spark):
    # Made-up daily rows: N = 3 June weekdays with zero effort, May weekdays 5, 4, 2, 9.
    may = [dt.date(2025, 5, d) for d in (5, 6, 7, 8)]
    june = [dt.date(2025, 6, d) for d in (2, 3, 4)]
    rows = [("G1", "A1", 1, "B", d, q, d.replace(day=1)) for d, q in zip(may, (5, 4, 2, 9))]
    rows += [("G1", "A1", 1, "B", d, 0, d.replace(day=1)) for d in june]
    hist = spark.createDataFrame(rows, "tax_root string, advisor_code string, broker_id long, "
                                       "broker_name string, quote_date date, effort_quotes int, bucket date")
    now = dt.datetime(2025, 6, 6, 9)
    r = al.comparable_day_average(hist, now).collect()[0]
    assert (r.monthly_avg, r.adjusted_avg) == (5, 3)
    p = al.peak_quote_month(hist).collect()[0]
    assert (p.peak_month, p.peak_quotes) == (dt.date(2025, 5, 1), 20)


def test_digest_line_rules(spark):
    # Made-up summary rows: a 21-character name, a 20-character name and a NULL name.
    summary = spark.createDataFrame(
        [("T1", 1, "X" * 21, "111", 0, 1, dt.date(2025, 5, 1), 20, "mai", 7),
         ("T2", 2, "Y" * 20, "111", 0, 2, None, 0, "0", 0),
         ("T3", 3, None, "111", 0, 0, None, 0, "0", 0)],
        "tax_root string, broker_id long, broker_name string, advisor_code string, quotes_current long, "
        "avg_quotes long, peak_month date, peak_quotes long, prev_month_label string, prev_quotes long")
    users = spark.createDataFrame([(1, 1, "111", "123"), (2, 0, "111", "456"), (3, 1, "222", None)],
                                  "user_id int, active int, tax_id string, phone string")
    out = {r.user_id: r.digest for r in al.advisor_digest(users, summary, NOW).collect()}
    assert set(out) == {1, 2}
    assert out[2] == ""
    lines = out[1].split("\n")
    assert lines[0] == "Destacamos 5 corretores: "
    assert lines[1].startswith("\\\\n" + "X" * 17 + "... | Pico de Cotações: mai - 20")
    assert lines[2] == "Y" * 20 + " | Pico de Cotações: Não informado - 0 | Qtd de Cotações mês anterior: mai - 0\\\\n"
    assert len(lines) == 3


def test_alert_run_is_idempotent_and_repairs(spark, sf_mid, tmp_path):
    t = Tables(spark, sf_mid)
    outbox = al.Outbox(spark, str(tmp_path / "outbox"), base=t.publications)
    first = al.run_inactivity_alert(spark, t, outbox, NOW).count()
    assert first > 0
    assert al.run_inactivity_alert(spark, t, outbox, NOW).count() == 0
    heads = outbox.appended_headers()
    assert heads.count() == first
    assert heads.select("user_id").distinct().count() == first
    v = outbox.variables()
    assert v.count() == first * len(al.ALERT_BINDINGS)
    assert v.select("publication_id").distinct().count() == first


def test_template_variables_carry_the_recipient_values(spark, sf_mid, tmp_path):
    now = dt.datetime(2025, 3, 19, 9, 0)
    t = Tables(spark, sf_mid)
    outbox = al.Outbox(spark, str(tmp_path / "outbox"), base=t.publications)
    al.run_inactivity_alert(spark, t, outbox, now, image_url="https://example.invalid/a.png")
    values = {}
    for r in outbox.variables().collect():
        values.setdefault(r.user_id, {})[r.variable_id] = r.value
    inputs = al.AlertInputs(t, now)
    digest = {r.user_id: r.digest for r in al.advisor_digest(t.app_users, inputs.summary(), now).collect()}
    cover = {r.user_id: r for r in al.portfolio_coverage(t.app_users, inputs.history, inputs.eligible, now).collect()}
    names = {r.user_id: r.first_name for r in al.recipient_profile(t.app_users).collect()}
    written = {r.user_id for r in outbox.appended_headers().collect()}
    assert values and set(values) == written
    for user, v in values.items():
        assert v[8] == "03/2025" and v[28] == "https://example.invalid/a.png"
        assert v[39] == names.get(user) and v[40] == digest[user]
        assert v[41] == str(cover[user].quoted) and v[42] == cover[user].percent
