"""Daily inactivity alert: advisors hear about broker groups that stopped quoting.

Flow (one run per business day):

1. ``eligible_brokers``: current-hierarchy brokers of auto class A, AB, B or
   C+ whose advisor is an active user.
2. ``quote_history``: twelve months of their daily quotes, cut at today
   minus two days, bucketed by quote month.  Built once and reused by every
   measure below.
3. Measures per (broker group, advisor): ``zero_quote_groups``,
   ``previous_month_quotes``, ``peak_quote_month``, ``comparable_day_average``;
   ``inactivity_summary`` collapses them to one row per group.
4. Per recipient: ``recipient_profile``, ``advisor_digest`` (the five groups
   with the lowest average) and ``portfolio_coverage``.
5. ``alert_publication_headers`` and ``template_variables`` feed the outbox;
   ``run_inactivity_alert`` writes variables first and headers last, so a
   retry after a stop repairs a partial run and never duplicates a header.

All measures are aggregates over the pruned history; the hot broker that
carries a large share of the rows is combined map-side before any shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brokerlens import defaults
from brokerlens.functions.calendar import MON_FRI, add_months, holiday_frame, is_business_day, ntz
from brokerlens.functions.exprs import (
    first_name,
    format_percent,
    month_label,
    month_year,
    safe_ratio,
    uuid_from,
    ellipsize,
)
from brokerlens.operators.relational import latest_snapshot, top_k_per_group
from brokerlens.paths import new_run_dir
from brokerlens.sinks.parquet import append_rows, path_exists, read_partitioned, replace_by_key
from brokerlens.sources.tables import SCHEMAS, Tables

WATCHED_CLASSES = ("A", "AB", "B", "C+")
GROUP = ["tax_root", "advisor_code"]
DATA_LAG_DAYS = 2

# Variables bound to the inactivity alert's template: id, name, validate-empty flag.
ALERT_BINDINGS = [
    (8, "MM/AA", 0),
    (28, "Imagem_Alerta_", 0),
    (39, "var_nome_do_comercial", 0),
    (40, "var_lista_corretores", 0),
    (41, "var_quantidade_corretores", 0),
    (42, "var_percentual", 0),
]

DIGEST_HEADER = "Destacamos 5 corretores: "
DIGEST_LIMIT = 5
# Each digest line ends with three literal characters: backslash, backslash, n.
LINE_END = "\\\\n"


def data_date(now: dt.datetime) -> dt.date:
    """The alert's data cut: today minus two days."""
    return now.date() - dt.timedelta(days=DATA_LAG_DAYS)


def data_month(now: dt.datetime) -> dt.date:
    return data_date(now).replace(day=1)


# ------------------------------------------------------------------ eligibility


def eligible_brokers(hierarchy_history: DataFrame, broker_classes: DataFrame, app_users: DataFrame,
                     now: dt.datetime) -> DataFrame:
    current = latest_snapshot(hierarchy_history, "snapshot_month", now.date().replace(day=1))
    active_advisors = app_users.where(F.col("active") == 1).select(F.col("tax_id").alias("advisor_code"))
    watched = broker_classes.where(F.col("auto_class").isin(list(WATCHED_CLASSES))).select("broker_id")
    return (
        current.select("broker_id", "advisor_code", "tax_root")
        .join(F.broadcast(active_advisors.distinct()), "advisor_code", "left_semi")
        .join(watched.distinct(), "broker_id", "left_semi")
        .distinct()
    )


def quote_history(daily_quotes: DataFrame, eligible: DataFrame, now: dt.datetime) -> DataFrame:
    """Daily quote rows of eligible brokers with ``ref_date`` after the data cut minus 12 months."""
    lo = add_months(data_date(now), -12)
    return (
        daily_quotes.where(F.col("ref_date") > F.lit(lo))
        .join(eligible.select("broker_id").distinct(), "broker_id", "left_semi")
        .select("tax_root", "advisor_code", "broker_id", "broker_name", "quote_date", "effort_quotes",
                F.trunc("quote_date", "month").alias("bucket"))
    )


def daily_group_quotes(history: DataFrame) -> DataFrame:
    """The history summed per (broker group, advisor, quote day), with the largest broker id and name.

    Every alert measure is a sum, a maximum or a distinct count over this
    grain, so it gives the same results as the row-level history while
    holding one row per group and day; the hot broker's rows combine
    map-side before the shuffle.
    """
    return history.groupBy(*GROUP, "quote_date", "bucket").agg(
        F.max("broker_id").alias("broker_id"), F.max("broker_name").alias("broker_name"),
        F.sum("effort_quotes").alias("effort_quotes"))


# --------------------------------------------------------------------- measures


def zero_quote_groups(history: DataFrame, now: dt.datetime) -> DataFrame:
    c = data_month(now)
    agg = history.where(F.col("bucket") == F.lit(c)).groupBy(*GROUP).agg(
        F.max("broker_id").alias("broker_id"), F.max("broker_name").alias("broker_name"),
        F.sum("effort_quotes").alias("quotes_current"),
    )
    return agg.where(F.col("quotes_current") == 0).select(
        *GROUP, "broker_id", "broker_name", F.col("quotes_current").cast("long"))


def previous_month_quotes(history: DataFrame, now: dt.datetime) -> DataFrame:
    prev = add_months(data_month(now), -1)
    return history.where(F.col("bucket") == F.lit(prev)).groupBy(*GROUP).agg(
        F.max("broker_id").alias("broker_id"),
        F.sum("effort_quotes").cast("long").alias("quotes_prev"),
    ).withColumn("month_label", month_label(F.lit(prev)))


def peak_quote_month(history: DataFrame) -> DataFrame:
    per_month = history.groupBy(*GROUP, "bucket").agg(
        F.sum("effort_quotes").alias("s"), F.max("broker_id").alias("b"))
    best = per_month.groupBy(*GROUP).agg(F.max(F.struct(
        F.col("s").isNotNull().alias("has"), F.coalesce("s", F.lit(0)).alias("v"),
        F.col("bucket").alias("bucket"), F.col("s").alias("s"), F.col("b").alias("b"),
    )).alias("p"))
    return best.select(*GROUP, F.col("p.b").alias("broker_id"), F.col("p.bucket").alias("peak_month"),
                       F.col("p.s").cast("long").alias("peak_quotes"))


def comparable_day_average(history: DataFrame, now: dt.datetime) -> DataFrame:
    c = data_month(now)
    weekdays = history.where(F.dayofweek("quote_date").isin(list(MON_FRI)))
    n_days = weekdays.where(F.col("bucket") == F.lit(c)).agg(
        F.count_distinct("quote_date").alias("n")).select(F.col("n").cast("long"))
    n = n_days.scalar()
    per_day = weekdays.groupBy(*GROUP, "bucket", "quote_date").agg(F.sum("effort_quotes").alias("s"))
    kept = top_k_per_group(per_day, ["tax_root", "bucket"],
                           [F.col("quote_date"), F.col("advisor_code")], n)
    agg = kept.groupBy(*GROUP).agg(F.sum("s").alias("total"),
                                   F.count_distinct("bucket").alias("months"))
    return agg.withColumn("_n", n).where(F.col("_n") > 0).select(
        *GROUP,
        F.expr("total div months").cast("long").alias("monthly_avg"),
        F.expr("total div _n").cast("long").alias("adjusted_avg"),
    )


def inactivity_summary(zero: DataFrame, average: DataFrame, peak: DataFrame, prev: DataFrame) -> DataFrame:
    joined = (
        zero.join(average.select(*GROUP, "adjusted_avg"), GROUP, "left")
        .join(peak.select(*GROUP, "peak_month", "peak_quotes"), GROUP, "left")
        .join(prev.select(*GROUP, "month_label", "quotes_prev"), GROUP, "left")
    )
    return joined.groupBy("tax_root").agg(
        F.max("broker_id").alias("broker_id"), F.max("broker_name").alias("broker_name"),
        F.max("advisor_code").alias("advisor_code"),
        F.lit(0).cast("long").alias("quotes_current"),
        F.sum(F.coalesce("adjusted_avg", F.lit(0))).cast("long").alias("avg_quotes"),
        F.max("peak_month").alias("peak_month"),
        F.sum(F.coalesce("peak_quotes", F.lit(0))).cast("long").alias("peak_quotes"),
        F.max(F.coalesce("month_label", F.lit("0"))).alias("prev_month_label"),
        F.sum(F.coalesce("quotes_prev", F.lit(0))).cast("long").alias("prev_quotes"),
    )


# ------------------------------------------------------------------- recipients


def recipient_profile(app_users: DataFrame) -> DataFrame:
    return app_users.where(F.col("active") == 1).select(
        "user_id", first_name("full_name").alias("first_name"), F.col("tax_id").alias("advisor_code"))


def _recipients(app_users: DataFrame) -> DataFrame:
    return app_users.where(F.col("phone").isNotNull()).select("user_id", "active", "tax_id")


def advisor_digest(app_users: DataFrame, summary: DataFrame, now: dt.datetime) -> DataFrame:
    prev_label = month_label(F.lit(add_months(now.date().replace(day=1), -1)))
    bottom = top_k_per_group(summary, ["advisor_code"],
                             [F.col("avg_quotes"), F.col("tax_root")], DIGEST_LIMIT)
    line = F.concat(
        ellipsize("broker_name"), F.lit(" | Pico de Cotações: "),
        F.coalesce(month_label("peak_month"), F.lit("Não informado")), F.lit(" - "),
        F.col("peak_quotes").cast("string"), F.lit(" | Qtd de Cotações mês anterior: "),
        prev_label, F.lit(" - "), F.col("prev_quotes").cast("string"), F.lit(LINE_END),
    )
    lines = bottom.groupBy("advisor_code").agg(F.sort_array(F.collect_list(
        F.struct("avg_quotes", "tax_root", line.alias("line")))).alias("items"))
    text = lines.select(
        "advisor_code", F.array_join(F.transform("items", lambda x: x["line"]), "\n").alias("body"))
    users = _recipients(app_users)
    j = users.join(text, (users.tax_id == text.advisor_code) & (users.active == 1), "left")
    return j.select(
        "user_id",
        F.when(F.coalesce(F.col("body"), F.lit("")) == "", F.lit(""))
        .otherwise(F.concat(F.lit(DIGEST_HEADER), F.lit("\n"), F.lit(LINE_END), F.col("body")))
        .alias("digest"),
    )


def portfolio_coverage(app_users: DataFrame, history: DataFrame, eligible: DataFrame,
                       now: dt.datetime) -> DataFrame:
    c = data_month(now)
    quoted = history.where(F.col("bucket") == F.lit(c)).groupBy("advisor_code").agg(
        F.count_distinct("tax_root").alias("quoted"))
    elig = eligible.groupBy("advisor_code").agg(F.count_distinct("tax_root").alias("eligible"))
    users = _recipients(app_users)
    active = users.active == 1
    j = (users.join(quoted, (users.tax_id == quoted.advisor_code) & active, "left")
         .drop("advisor_code")
         .join(elig, (users.tax_id == elig.advisor_code) & active, "left"))
    q = F.coalesce("quoted", F.lit(0)).cast("long")
    e = F.coalesce("eligible", F.lit(0)).cast("long")
    return j.select("user_id", q.alias("quoted"), e.alias("eligible"),
                    format_percent(safe_ratio(q, e, 2, 100)).alias("percent"))


# ---------------------------------------------------------------------- outbox

HEADER_SCHEMA = T.StructType(
    list(SCHEMAS["publications"].fields) + [T.StructField("reference_date", T.DateType())]
)
VARIABLE_SCHEMA = T.StructType([
    T.StructField("variable_row_id", T.StringType()),
    T.StructField("publication_id", T.StringType()),
    T.StructField("user_id", T.IntegerType()),
    T.StructField("variable_id", T.IntegerType()),
    T.StructField("variable_name", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("validate_empty", T.IntegerType()),
    T.StructField("reference_date", T.DateType()),
])


class Outbox:
    """The alert outbox: publication headers and their variables.

    ``base`` is the publications table as it stood before this library wrote
    to it (read-only); headers this library appends go to ``<path>/headers``,
    variables to ``<path>/variables``, both partitioned by reference date.
    """

    def __init__(self, spark: SparkSession, path: str, base: DataFrame | None = None):
        self.spark = spark
        self.headers_path = f"{path.rstrip('/')}/headers"
        self.variables_path = f"{path.rstrip('/')}/variables"
        self.base = base

    def appended_headers(self) -> DataFrame:
        if path_exists(self.spark, self.headers_path):
            return read_partitioned(self.spark, self.headers_path, HEADER_SCHEMA)
        return self.spark.createDataFrame([], HEADER_SCHEMA)

    def headers(self) -> DataFrame:
        cols = [f.name for f in SCHEMAS["publications"].fields]
        out = self.appended_headers().select(*cols)
        if self.base is not None:
            out = self.base.select(*cols).unionByName(out)
        return out

    def variables(self) -> DataFrame:
        if path_exists(self.spark, self.variables_path):
            return read_partitioned(self.spark, self.variables_path, VARIABLE_SCHEMA)
        return self.spark.createDataFrame([], VARIABLE_SCHEMA)


# Schedule rule kinds: 1 daily, otherwise a weekday (Sunday = 1) or a day of the month.
DAILY_RULE = 1


def pending_recipients(app_users: DataFrame, headers: DataFrame, now: dt.datetime,
                       alert_id: int = defaults.ALERT_ID) -> DataFrame:
    """Users with a phone and no header of ``alert_id`` dated today or later."""
    today = dt.datetime.combine(now.date(), dt.time())
    sent = headers.where((F.col("alert_id") == alert_id) & (F.col("reference_at") >= ntz(today)))
    return app_users.where(F.col("phone").isNotNull()).select("user_id").join(
        sent.select("user_id"), "user_id", "left_anti")


def publication_headers(recipients: DataFrame, now: dt.datetime, alert_id: int = defaults.ALERT_ID,
                        title: str = defaults.ALERT_TITLE, template: str = defaults.ALERT_TEMPLATE,
                        deadline: str = defaults.ALERT_DEADLINE) -> DataFrame:
    hh, mm, _ = (int(x) for x in deadline.split(":"))
    reference_at = dt.datetime.combine(now.date(), dt.time(hh, mm))
    return recipients.select(
        uuid_from(F.lit(alert_id), "user_id", F.lit(now.date())).alias("publication_id"),
        F.lit(alert_id).cast("int").alias("alert_id"),
        F.col("user_id").cast("int"),
        F.lit(title).alias("title"),
        F.lit(template).alias("template"),
        ntz(now).alias("created_at"),
        ntz(reference_at).alias("reference_at"),
        F.lit(1).alias("active"),
    )


def alert_publication_headers(app_users: DataFrame, headers: DataFrame, now: dt.datetime,
                              holidays: Iterable[dt.date] = defaults.HOLIDAYS, **kw) -> DataFrame:
    """Headers a run at ``now`` appends: none on a weekend or holiday."""
    out = publication_headers(pending_recipients(app_users, headers, now), now, **kw)
    if not is_business_day(now.date(), holidays):
        out = out.limit(0)
    return out


class AlertInputs:
    """The per-run building blocks of the alert, each computed once."""

    def __init__(self, t: Tables, now: dt.datetime):
        self.now = now
        self.eligible = eligible_brokers(t.hierarchy_history, t.broker_classes, t.app_users, now)
        self.history = daily_group_quotes(quote_history(t.daily_quotes, self.eligible, now))
        self.users = t.app_users

    def persist(self) -> AlertInputs:
        self.eligible = self.eligible.persist()
        self.history = self.history.persist()
        return self

    def unpersist(self) -> None:
        self.history.unpersist()
        self.eligible.unpersist()

    def summary(self) -> DataFrame:
        return inactivity_summary(
            zero_quote_groups(self.history, self.now),
            comparable_day_average(self.history, self.now),
            peak_quote_month(self.history),
            previous_month_quotes(self.history, self.now),
        )


def template_variables(targets: DataFrame, inputs: AlertInputs, image_url: str = "",
                       bindings=ALERT_BINDINGS, alert_id: int = defaults.ALERT_ID) -> DataFrame:
    """One name/value row per publication in ``targets`` and bound variable."""
    now = inputs.now
    profile = recipient_profile(inputs.users).select("user_id", "first_name")
    digest = advisor_digest(inputs.users, inputs.summary(), now)
    coverage = portfolio_coverage(inputs.users, inputs.history, inputs.eligible, now)
    per_user = (targets.select("publication_id", "user_id", "reference_at")
                .join(profile, "user_id", "left").join(digest, "user_id", "left")
                .join(coverage, "user_id", "left"))
    month_text = month_year(F.lit(add_months(now.date(), 1) if alert_id in (2, 15) else now.date()))
    binds = F.explode(F.array(*[
        F.struct(F.lit(i).cast("int").alias("variable_id"), F.lit(n).alias("variable_name"),
                 F.lit(e).cast("int").alias("validate_empty"))
        for i, n, e in bindings
    ])).alias("b")
    v = F.col("variable_id")
    value = (
        F.when(v == 8, month_text)
        .when((v == 28) & F.lit(alert_id == 19), F.lit(image_url))
        .when(v == 39, F.col("first_name"))
        .when((v == 40) & F.lit(alert_id in (7, 18, 19)), F.col("digest"))
        .when((v == 41) & F.lit(alert_id in (18, 19)), F.col("quoted").cast("string"))
        .when((v == 42) & F.lit(alert_id in (18, 19)), F.col("percent"))
        .otherwise(F.lit(""))
    )
    return per_user.select("*", binds).select("*", "b.*").select(
        uuid_from("publication_id", "variable_id").alias("variable_row_id"),
        "publication_id", F.col("user_id").cast("int"), "variable_id", "variable_name",
        value.alias("value"), "validate_empty",
        F.to_date("reference_at").alias("reference_date"),
    )


def run_inactivity_alert(spark: SparkSession, t: Tables, outbox: Outbox, now: dt.datetime,
                         holidays: Iterable[dt.date] = defaults.HOLIDAYS, image_url: str = "") -> DataFrame:
    """One alert run: write missing variable sets, then append missing headers.

    Targets are the new headers of ``now`` plus any header already written
    today that lacks some of its variables (left by a stopped run).  Variables go
    first, replaced by publication id; headers last, appended, so a rerun
    finds the same recipients and never writes a header twice.  Returns the
    headers appended by this run.
    """
    if not is_business_day(now.date(), holidays):
        return spark.createDataFrame([], HEADER_SCHEMA)
    new = alert_publication_headers(t.app_users, outbox.headers(), now, holidays).checkpoint(eager=True)
    today = dt.datetime.combine(now.date(), dt.time())
    written_today = outbox.appended_headers().where(
        (F.col("alert_id") == defaults.ALERT_ID) & (F.col("reference_at") >= ntz(today)))
    bound = {i for i, _, _ in ALERT_BINDINGS}
    complete = (outbox.variables().where((F.col("reference_date") >= F.lit(now.date())) & F.col("variable_id").isin(bound))
                .groupBy("publication_id").agg(F.count_distinct("variable_id").alias("n")).where(F.col("n") == len(bound)))
    unfinished = written_today.join(complete, "publication_id", "left_anti")
    targets = new.select("publication_id", "user_id", "reference_at").unionByName(
        unfinished.select("publication_id", "user_id", "reference_at")).distinct().checkpoint(eager=True)
    if targets.isEmpty():
        return spark.createDataFrame([], HEADER_SCHEMA)
    inputs = AlertInputs(t, now).persist()
    try:
        variables = template_variables(targets, inputs, image_url)
        replace_by_key(spark, variables, outbox.variables_path, VARIABLE_SCHEMA,
                       ["publication_id"], "reference_date")
    finally:
        inputs.unpersist()
    headers = new.select(
        "publication_id", "alert_id", "user_id", "title",
        F.col("template").alias("rendered_template"), "created_at", "reference_at", "active",
        F.to_date("reference_at").alias("reference_date"))
    append_rows(headers, outbox.headers_path, "reference_date")
    return headers


# -------------------------------------------------------------- job entry points


def _inputs(spark: SparkSession, base_dir: str, now: dt.datetime) -> AlertInputs:
    return AlertInputs(Tables(spark, base_dir), now)


def eligible_brokers_job(spark, base_dir, now=defaults.NOW):
    return _inputs(spark, base_dir, now).eligible


def zero_quote_groups_job(spark, base_dir, now=defaults.NOW):
    return zero_quote_groups(_inputs(spark, base_dir, now).history, now)


def previous_month_quotes_job(spark, base_dir, now=defaults.NOW):
    return previous_month_quotes(_inputs(spark, base_dir, now).history, now)


def peak_quote_month_job(spark, base_dir, now=defaults.NOW):
    return peak_quote_month(_inputs(spark, base_dir, now).history)


def comparable_day_average_job(spark, base_dir, now=defaults.NOW):
    return comparable_day_average(_inputs(spark, base_dir, now).history, now)


def inactivity_summary_job(spark, base_dir, now=defaults.NOW):
    return _inputs(spark, base_dir, now).summary()


def recipient_profile_job(spark, base_dir):
    return recipient_profile(Tables(spark, base_dir).app_users)


def advisor_digest_job(spark, base_dir, now=defaults.NOW):
    i = _inputs(spark, base_dir, now)
    return advisor_digest(i.users, i.summary(), now)


def portfolio_coverage_job(spark, base_dir, now=defaults.NOW):
    i = _inputs(spark, base_dir, now)
    return portfolio_coverage(i.users, i.history, i.eligible, now)


def alert_publication_headers_job(spark, base_dir, now=defaults.NOW, holidays=defaults.HOLIDAYS):
    t = Tables(spark, base_dir)
    return alert_publication_headers(t.app_users, t.publications, now, holidays)


def _run_once(spark, base_dir, now):
    t = Tables(spark, base_dir)
    outbox = Outbox(spark, new_run_dir(spark, "outbox"), base=t.publications)
    run_inactivity_alert(spark, t, outbox, now)
    return outbox


def template_variables_job(spark, base_dir, now=defaults.NOW):
    """Run the alert into a fresh outbox and return the variable rows it wrote."""
    return _run_once(spark, base_dir, now).variables()


def inactivity_alert_run_job(spark, base_dir, now=defaults.NOW):
    """Run the alert into a fresh outbox; return its headers with their variables."""
    outbox = _run_once(spark, base_dir, now)
    heads = outbox.appended_headers().select("publication_id", "alert_id", "user_id", "reference_at")
    return heads.join(outbox.variables().select("publication_id", "variable_id", "variable_name", "value"),
                      "publication_id", "left")


def outbox_daily_counts(publications: DataFrame, app_users: DataFrame) -> DataFrame:
    known = app_users.select("user_id").distinct().withColumn("_known", F.lit(True))
    p = publications.join(F.broadcast(known), "user_id", "left")
    agg = p.groupBy("alert_id", F.to_date("reference_at").alias("reference_date")).agg(
        F.count(F.lit(1)).alias("publications"),
        F.sum(F.when(F.col("active") == 1, 1).otherwise(0)).cast("long").alias("active_publications"),
        F.count_distinct("user_id").alias("recipients"),
        F.count_distinct(F.when(F.col("_known").isNull(), F.col("user_id"))).alias("unknown_users"),
    )
    return agg.select("alert_id", "reference_date", "publications", "active_publications", "recipients",
                      (F.col("publications") - F.col("recipients")).alias("repeats"), "unknown_users")


def outbox_daily_counts_job(spark, base_dir):
    t = Tables(spark, base_dir)
    return outbox_daily_counts(t.publications, t.app_users)


def business_day_flags(daily_quotes: DataFrame, holidays: DataFrame) -> DataFrame:
    dates = daily_quotes.select("quote_date").where(F.col("quote_date").isNotNull()).distinct()
    hol = F.broadcast(holidays.select(F.col("holiday").alias("quote_date"), F.lit(True).alias("_h")).distinct())
    flagged = dates.join(hol, "quote_date", "left").select(
        "quote_date", F.dayofweek("quote_date").alias("weekday"),
        (F.dayofweek("quote_date").isin(list(MON_FRI)) & F.col("_h").isNull()).alias("is_business_day"))
    w = Window.partitionBy(F.trunc("quote_date", "month"))
    return flagged.withColumn(
        "month_business_days", F.sum(F.col("is_business_day").cast("int")).over(w).cast("int"))


def business_day_flags_job(spark, base_dir, holidays=defaults.HOLIDAYS):
    t = Tables(spark, base_dir)
    return business_day_flags(t.daily_quotes, holiday_frame(spark, holidays))


# ---------------------------------------------------------------- reference SQL


def sql_params(now: dt.datetime = defaults.NOW, holidays: Iterable[dt.date] = defaults.HOLIDAYS) -> dict:
    """Values that fill the reference SQL templates below for one run time."""
    d = data_date(now)
    c = d.replace(day=1)
    prev = add_months(c, -1)
    from brokerlens.functions.exprs import PT_BR_MONTHS
    hol = ", ".join(f"DATE '{h.isoformat()}'" for h in sorted(set(holidays)))
    return {
        "nowm": now.date().replace(day=1).isoformat(), "lo": add_months(d, -12).isoformat(),
        "c": c.isoformat(), "prev": prev.isoformat(), "prev_label": PT_BR_MONTHS[prev.month - 1],
        "today": now.date().isoformat(),
        "now": now.isoformat(sep=" "), "business_day": "true" if is_business_day(now.date(), holidays) else "false",
        "holidays": f"SELECT * FROM (VALUES {', '.join(f'({h})' for h in hol.split(', '))}) v(h)" if hol
        else "SELECT CAST(NULL AS DATE) AS h WHERE false",
        "title": defaults.ALERT_TITLE, "template": defaults.ALERT_TEMPLATE.replace("'", "''"),
    }


# Eligible brokers and their twelve-month quote history.
_HISTORY_SQL = """
cur AS (
    SELECT * FROM hierarchy_history
    WHERE snapshot_month = (SELECT max(snapshot_month) FROM hierarchy_history
                            WHERE snapshot_month <= DATE '{nowm}')
), eligible AS (
    SELECT DISTINCT broker_id, advisor_code, tax_root FROM cur
    WHERE advisor_code IN (SELECT tax_id FROM app_users WHERE active = 1)
      AND broker_id IN (SELECT broker_id FROM broker_classes
                        WHERE auto_class IN ('A', 'AB', 'B', 'C+'))
), hist AS (
    SELECT tax_root, advisor_code, broker_id, broker_name, quote_date, effort_quotes,
           CAST(date_trunc('month', quote_date) AS DATE) AS bucket
    FROM daily_quotes
    WHERE ref_date > DATE '{lo}' AND broker_id IN (SELECT broker_id FROM eligible)
)"""

_ZERO_SQL = """zero AS (
    SELECT tax_root, advisor_code, max(broker_id) AS broker_id, max(broker_name) AS broker_name,
           CAST(sum(effort_quotes) AS BIGINT) AS quotes_current
    FROM hist WHERE bucket = DATE '{c}' GROUP BY tax_root, advisor_code
    HAVING sum(effort_quotes) = 0
)"""

_PREV_SQL = """prev AS (
    SELECT tax_root, advisor_code, max(broker_id) AS broker_id,
           CAST(sum(effort_quotes) AS BIGINT) AS quotes_prev, '{prev_label}' AS month_label
    FROM hist WHERE bucket = DATE '{prev}' GROUP BY tax_root, advisor_code
)"""

_PEAK_SQL = """pm AS (
    SELECT tax_root, advisor_code, bucket, sum(effort_quotes) AS s, max(broker_id) AS b
    FROM hist GROUP BY tax_root, advisor_code, bucket
), pk AS (
    SELECT *, row_number() OVER (PARTITION BY tax_root, advisor_code
                                 ORDER BY (s IS NOT NULL) DESC, s DESC, bucket DESC) AS rn
    FROM pm
), peak AS (
    SELECT tax_root, advisor_code, b AS broker_id, bucket AS peak_month,
           CAST(s AS BIGINT) AS peak_quotes
    FROM pk WHERE rn = 1
)"""

_AVG_SQL = """wk AS (
    SELECT * FROM hist WHERE dayofweek(quote_date) BETWEEN 1 AND 5
), nd AS (
    SELECT count(DISTINCT quote_date) AS n FROM wk WHERE bucket = DATE '{c}'
), pd AS (
    SELECT tax_root, advisor_code, bucket, quote_date, sum(effort_quotes) AS s
    FROM wk GROUP BY tax_root, advisor_code, bucket, quote_date
), rk AS (
    SELECT *, row_number() OVER (PARTITION BY tax_root, bucket ORDER BY quote_date, advisor_code) AS rn
    FROM pd
), average AS (
    SELECT tax_root, advisor_code,
           CAST(sum(s) // count(DISTINCT bucket) AS BIGINT) AS monthly_avg,
           CAST(sum(s) // (SELECT n FROM nd) AS BIGINT) AS adjusted_avg
    FROM rk WHERE rn <= (SELECT n FROM nd) AND (SELECT n FROM nd) > 0
    GROUP BY tax_root, advisor_code
)"""

ELIGIBLE_BROKERS_SQL = "WITH" + _HISTORY_SQL + "\nSELECT * FROM eligible"
ZERO_QUOTE_GROUPS_SQL = "WITH" + _HISTORY_SQL + ",\n" + _ZERO_SQL + "\nSELECT * FROM zero"
PREVIOUS_MONTH_QUOTES_SQL = "WITH" + _HISTORY_SQL + ",\n" + _PREV_SQL + "\nSELECT * FROM prev"
PEAK_QUOTE_MONTH_SQL = "WITH" + _HISTORY_SQL + ",\n" + _PEAK_SQL + "\nSELECT * FROM peak"
COMPARABLE_DAY_AVERAGE_SQL = "WITH" + _HISTORY_SQL + ",\n" + _AVG_SQL + "\nSELECT * FROM average"

RECIPIENT_PROFILE_SQL = """
SELECT user_id, upper(split_part(full_name, ' ', 1)) AS first_name, tax_id AS advisor_code
FROM app_users WHERE active = 1
"""

PORTFOLIO_COVERAGE_SQL = "WITH" + _HISTORY_SQL + """,
q AS (SELECT advisor_code, count(DISTINCT tax_root) AS quoted FROM hist
      WHERE bucket = DATE '{c}' GROUP BY advisor_code),
e AS (SELECT advisor_code, count(DISTINCT tax_root) AS eligible FROM eligible GROUP BY advisor_code),
u AS (
    SELECT u.user_id,
        CASE WHEN u.active = 1 THEN coalesce(q.quoted, 0) ELSE 0 END AS quoted,
        CASE WHEN u.active = 1 THEN coalesce(e.eligible, 0) ELSE 0 END AS eligible
    FROM app_users u LEFT JOIN q ON q.advisor_code = u.tax_id LEFT JOIN e ON e.advisor_code = u.tax_id
    WHERE u.phone IS NOT NULL
)
SELECT user_id, quoted, eligible,
    CASE WHEN eligible = 0 THEN '0.00%'
         ELSE format('{{:,.2f}}', CAST(""" + "{ratio}" + """ AS DOUBLE)) || '%' END AS percent
FROM u
"""

ALERT_PUBLICATION_HEADERS_SQL = """
WITH r AS (
    SELECT user_id FROM app_users
    WHERE phone IS NOT NULL AND {business_day}
      AND user_id NOT IN (SELECT user_id FROM publications
                          WHERE alert_id = 19 AND reference_at >= TIMESTAMP '{today} 00:00:00')
), h AS (SELECT user_id, md5(concat_ws('|', '19', CAST(user_id AS VARCHAR), '{today}')) AS m FROM r)
SELECT substr(m, 1, 8) || '-' || substr(m, 9, 4) || '-' || substr(m, 13, 4) || '-' || substr(m, 17, 4)
       || '-' || substr(m, 21, 12) AS publication_id,
    19 AS alert_id, user_id, '{title}' AS title, '{template}' AS template,
    TIMESTAMP '{now}' AS created_at, TIMESTAMP '{today} 08:30:00' AS reference_at, 1 AS active
FROM h
"""

OUTBOX_DAILY_COUNTS_SQL = """
SELECT alert_id, CAST(reference_at AS DATE) AS reference_date, count(*) AS publications,
    sum(CASE WHEN active = 1 THEN 1 ELSE 0 END) AS active_publications,
    count(DISTINCT user_id) AS recipients, count(*) - count(DISTINCT user_id) AS repeats,
    count(DISTINCT CASE WHEN user_id NOT IN (SELECT user_id FROM app_users) THEN user_id END) AS unknown_users
FROM publications GROUP BY alert_id, CAST(reference_at AS DATE)
"""

BUSINESS_DAY_FLAGS_SQL = """
WITH d AS (SELECT DISTINCT quote_date FROM daily_quotes WHERE quote_date IS NOT NULL),
f AS (
    SELECT quote_date, CAST(dayofweek(quote_date) + 1 AS INTEGER) AS weekday,
        (dayofweek(quote_date) BETWEEN 1 AND 5 AND quote_date NOT IN ({holidays})) AS is_business_day
    FROM d
)
SELECT *, CAST(sum(CASE WHEN is_business_day THEN 1 ELSE 0 END)
               OVER (PARTITION BY date_trunc('month', quote_date)) AS INTEGER) AS month_business_days
FROM f
"""


def reference_sql(template: str, now: dt.datetime = defaults.NOW,
                  holidays: Iterable[dt.date] = defaults.HOLIDAYS) -> str:
    from brokerlens.functions.sqltext import safe_ratio_sql
    return template.format(**sql_params(now, holidays), ratio=safe_ratio_sql("quoted", "eligible", 2, 100))
