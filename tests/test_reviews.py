"""Reviews, backtest, spelling suggestions and territory picks against brute force."""

import datetime as dt
import random
import unicodedata
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from brokerlens import defaults
from brokerlens.operators.spelling import near_texts
from brokerlens.plans import attainment, hierarchy, models, quality, reports, reviews
from brokerlens.sources.tables import Tables, read_table


@pytest.fixture(scope="module")
def t(spark, sf_small):
    return Tables(spark, sf_small)


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize("max_distance", [1, 2, 3])
def test_near_texts_finds_what_brute_force_finds(spark, max_distance):
    rng = random.Random(max_distance)
    known = ["AUTOMOVEL", "MOTO", "VIDA", "A", "CAMINHÃO", "LỚN"]
    typos = {"", "É", "ab"}  # made-up misspellings of known keys
    while len(typos) < 300:
        text = list(rng.choice(known))
        for _ in range(rng.randrange(5)):
            at = rng.randrange(len(text) + 1)
            text[at:at + rng.randrange(2)] = rng.choice(["", "X", "A", "Ã", "É"])
        typos.add(unicodedata.normalize(rng.choice(["NFC", "NFD"]), "".join(text)))
    want = {(a, b, d) for a in typos for b in known
            if (d := _edits(*(unicodedata.normalize("NFC", x) for x in (a, b)))) <= max_distance}
    frames = [spark.createDataFrame([("k", x) for x in sorted(texts)], "kind string, text string") for texts in (typos, known)]
    assert {tuple(r)[1:] for r in near_texts(*frames, max_distance).collect()} == want


def test_suggestions_list_every_unknown_spelling(t):
    got = quality.key_spelling_suggestions(t).collect()
    audit = defaultdict(int)
    for r in quality.key_spelling_audit(t).where("normalized IS NOT NULL").collect():
        audit["sector" if r["column_name"] == "sector_name" else "line", r["normalized"]] += r["row_count"]
    want = set()
    for (kind, text), n in audit.items():
        if text not in quality.KNOWN_KEYS[kind]:
            near = {(k, _edits(unicodedata.normalize("NFC", text), k)) for k in quality.KNOWN_KEYS[kind]}
            want |= {(kind, text, k, d, n) for k, d in near if d <= 2} or {(kind, text, None, None, n)}
    assert {tuple(r) for r in got} == want and want


def test_renewal_review_keeps_both_sides(spark, t):
    index = read_table(spark, t.base_dir, "renewal_index")
    got = {(r["ref_month"], r["territory_code"]): r for r in reviews.renewal_index_review(t, index).collect()}
    rates = {(r["ref_month"], r["territory_code"]): r for r in reports.renewal_rate_by_territory(t).collect()}
    projected = {}
    for r in index.collect():
        key = r["ref_month"], r["territory_code"]
        projected[key] = max((x for x in (projected.get(key), r["projected_rate"]) if x is not None), default=None)
    assert got.keys() == rates.keys() | projected.keys()
    assert any(k[1] is None for k in got) and any(k not in rates for k in got)
    for key, r in got.items():
        actual, p = rates.get(key), projected.get(key)
        assert r["projected_rate"] == p and r["expected"] == (actual and actual["expected"])
        known = actual is not None and actual["expected"] and p is not None
        assert r["miss"] == (p - actual["renewal_rate"] if known else None)
        assert r["missing_index"] == (actual is not None and actual["expected"] > 0 and p is None)


def test_territory_trend_matches_brute_force(t):
    snapshots, quotes = defaultdict(lambda: defaultdict(set)), defaultdict(lambda: [0, set()])
    for r in t.hierarchy_history.collect():
        snapshots[r["broker_id"]][r["snapshot_month"]].add(r["territory_code"])
    rows = t.daily_quotes.collect()
    for r in rows:
        seen = [m for m in snapshots[r["broker_id"]] if m <= r["quote_date"]]
        codes = snapshots[r["broker_id"]][max(seen)] - {None} if seen else None
        cell = quotes[min(codes) if codes else None, r["quote_date"]]
        cell[0] += r["effort_quotes"] or 0
        if (r["effort_quotes"] or 0) > 0:
            cell[1].add(r["broker_id"])
    first, last = min(r["quote_date"] for r in rows), max(r["quote_date"] for r in rows)
    got = reviews.territory_quote_trend(t.daily_quotes, t.hierarchy_history).collect()
    assert len(got) == len({k[0] for k in quotes}) * ((last - first).days + 1)
    effort = {(k[0], k[1]): v[0] for k, v in quotes.items()}
    for r in got:
        code, day = r["territory_code"], r["quote_date"]
        now, before = (sum(effort.get((code, day - dt.timedelta(days=i)), 0) for i in range(a, a + 28)) for a in (0, 28))
        change = None
        if before and (day - first).days >= 55:
            change = (Decimal(now - before) / before * 100).quantize(Decimal("0.1"), ROUND_HALF_UP)
        cell = quotes.get((code, day), (0, ()))
        assert tuple(r) == (day, code, cell[0], len(cell[1]), now, before, change)


def test_backtest_beats_repetition_and_never_looks_ahead(spark, sf_mid):
    t = Tables(spark, sf_mid)
    got = {r["ref_month"]: r for r in models.premium_projection_backtest(t.premium_monthly, t.daily_quotes).collect()}
    premium = defaultdict(int)
    for r in t.premium_monthly.collect():
        premium[r["broker_id"], r["sector_name"] and r["sector_name"].strip(" ").upper(), r["ref_month"]] += r["premium_total"]
    months = sorted({k[2] for k in premium})
    assert sorted(got) == months[12:]
    for i, month in enumerate(months[12:], 12):
        keys = {k[:2] for k in premium if k[2] in months[i - 3:i + 1]}
        pairs = [(premium.get((*k, month), 0), premium.get((*k, months[i - 1]), 0)) for k in keys]
        assert tuple(got[month])[1:3] == (len(keys), sum(a for a, _ in pairs))
        assert got[month]["naive_error"] == sum(abs(a - b) for a, b in pairs)
    assert sum(r["projection_error"] for r in got.values()) <= Decimal("0.9") * sum(r["naive_error"] for r in got.values())
    cut = months[20]  # made-up premium from this month on
    changed = t.premium_monthly.withColumn("premium_total", F.when(
        F.col("ref_month") >= F.lit(cut), F.col("premium_total") * 3 + 7).otherwise(F.col("premium_total")).cast("decimal(18,2)"))
    again = {r["ref_month"]: r for r in models.premium_projection_backtest(changed, t.daily_quotes).collect()}
    assert all(again[m]["projected_premium"] == got[m]["projected_premium"] for m in months[12:21])
    assert again[months[22]]["projected_premium"] != got[months[22]]["projected_premium"]


def test_spine_rows_add_up_and_mark_gaps(t):
    rows = attainment.attainment_spine_rows(t, defaults.AS_OF)
    month = t.premium_monthly.where(F.col("ref_month") == F.lit(defaults.AS_OF.replace(day=1)))
    assert rows.agg(F.sum("premium_total")).first()[0] == month.agg(F.sum("premium_total")).first()[0]
    gaps = {tuple(r) for r in rows.where("is_zero_row").select(*attainment.KEY).collect()}
    assert gaps == {tuple(r) for r in attainment.missing_premium_keys(t, defaults.AS_OF).collect()}
    assert not gaps & {tuple(r) for r in rows.where("NOT is_zero_row").select(*attainment.KEY).collect()}
    keys = [c for c in rows.columns if c not in ("is_zero_row", "premium_total")]
    assert rows.count() == rows.select(*keys).distinct().count()


def test_territory_picks_differ_where_a_row_lacks_its_territory(spark):
    # Made-up snapshot rows of three brokers.
    rows = [(1, "a", 5, None), (1, "a", 5, 12), (2, "b", 1, 9), (2, "a", 2, 10), (3, None, None, None)]
    frame = spark.createDataFrame([(dt.date(2025, 1, 1), *r) for r in rows],
                                  "snapshot_month date, broker_id bigint, advisor_code string, branch_code bigint, territory_code bigint")
    assert {tuple(r)[1:] for r in hierarchy.territory_picks(frame).collect()} == {
        (1, 12, None, True), (2, 9, 10, True), (3, None, None, False)}


def _auto(rows, name):
    return [r for r in rows if r[name] is not None and r[name].strip(" ").upper() == "AUTOMOVEL"]


def _percent(part, whole):
    return (Decimal(part) / whole * 100).quantize(Decimal("0.1"), ROUND_HALF_UP) if whole else 0


@pytest.mark.parametrize("as_of", [defaults.AS_OF, dt.date(2025, 1, 20)])
def test_outlook_matches_brute_force(t, as_of):
    m = as_of.replace(day=1)
    levels = {r["broker_id"]: r for r in attainment.broker_hierarchy(t, m).collect()}
    sums = defaultdict(lambda: [0, 0, 0, 0])

    def add(broker, place, amount):
        row = levels.get(broker)
        for level in ("advisor", "branch", "territory"):
            code = row and row[f"{level}_code"]
            sums[level, None if code is None else str(code)][place] += amount
        sums["all", None][place] += amount

    for r in _auto(t.premium_monthly.collect(), "line_name"):
        if dt.date(m.year - 1, 1, 1) <= r["ref_month"] < m:
            add(r["broker_id"], 1 if r["ref_month"].year == m.year else 2 if r["ref_month"].month < m.month else 3, r["premium_total"])
    for r in _auto(t.budget_monthly.collect(), "unit_name"):
        if r["budget_month"].year == m.year:
            add(r["broker_id"], 0, r["budget_amount"] or 0)
    got = {(r["level"], r["level_code"]): tuple(r)[2:] for r in reviews.year_end_outlook(t, as_of).collect()}
    want = {}
    for key, (budget, done, before, rest) in sums.items():
        outlook = done + (Decimal(rest) * done / before if before > 0 else rest)
        outlook = Decimal(outlook).quantize(Decimal("0.01"), ROUND_HALF_UP)
        want[key] = (budget, done, before, rest, outlook, _percent(outlook, budget))
    assert got == want


def test_products_side_by_side_match_brute_force(t):
    m, newest = defaults.AS_OF.replace(day=1), {}
    for r in t.hierarchy_history.collect():
        if r["snapshot_month"] <= m:
            last = newest.get(r["broker_id"])
            if last is None or (last[0], r["tax_root"]) < (r["snapshot_month"], last[1]):
                newest[r["broker_id"]] = (r["snapshot_month"], r["tax_root"])
    sums = defaultdict(lambda: [0, 0, 0, 0])
    for place, rows, month, amount in ((0, _auto(t.premium_monthly.collect(), "line_name"), "ref_month", "premium_total"),
                                       (1, _auto(t.budget_monthly.collect(), "unit_name"), "budget_month", "budget_amount"),
                                       (2, t.life_portfolio.collect(), "ref_month", "premium_total"),
                                       (3, t.life_portfolio.collect(), "ref_month", "budget_amount")):
        for r in rows:
            if m.replace(month=1) <= r[month] <= m:
                group = r["tax_root"] if place > 1 else newest.get(r["broker_id"], (None, None))[1]
                sums[group][place] += r[amount] or 0
    want = {}
    for group, (a, b, c, d) in sums.items():
        auto, life = _percent(a, b), _percent(c, d)
        want[group] = (a, b, auto, c, d, life, {(1, 1): "both", (1, 0): "auto", (0, 1): "life"}.get((auto >= 100, life >= 100), "none"))
    assert {r["tax_root"]: tuple(r)[1:] for r in reviews.cross_product_review(t, defaults.AS_OF).collect()} == want
