"""Every alert that its schedule makes due, sent once to each recipient.

The rules, the variables that an alert's message uses and its images come
from small tables kept by the people who run the alerts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerlens import defaults
from brokerlens.functions.calendar import add_months, is_business_day
from brokerlens.functions.exprs import month_year, uuid_from
from brokerlens.paths import new_run_dir
from brokerlens.plans.alerts import (
    DAILY_RULE, HEADER_SCHEMA, VARIABLE_SCHEMA, AlertInputs, Outbox, advisor_digest, portfolio_coverage,
    recipient_profile,
)
from brokerlens.sinks.parquet import append_rows, replace_by_key
from brokerlens.sources.tables import Tables, read_table


def alerts_due(alerts: DataFrame, now: dt.datetime) -> DataFrame:
    """Active alerts with a matching rule: (alert_id, title, template, minutes, image_url).

    ``minutes`` after midnight is the earliest deadline of the matching rules.
    """
    day = now.date()
    matching = F.filter("schedules", lambda r: F.coalesce(
        (r["period_type_id"] == DAILY_RULE), F.lit(False)) | F.coalesce(
        (r["weekday"] == day.isoweekday() % 7 + 1), F.lit(False)) | F.coalesce(
        (r["day_of_month"] == day.day), F.lit(False)))
    newest = F.array_max(F.transform("images", lambda i: F.struct(i["url_id"], i["image_url"])))["image_url"]
    return (alerts.where("active = 1").withColumn("rules", matching).where("size(rules) > 0")
            .select("alert_id", "title", "template",
                    F.array_min(F.transform("rules", lambda r: r["deadline_minutes"])).alias("minutes"),
                    newest.alias("image_url")))


def due_headers(due: DataFrame, app_users: DataFrame, headers: DataFrame, now: dt.datetime) -> DataFrame:
    """A header for each due alert and each user with a phone who has none of that alert today or later."""
    today = F.lit(now.date())
    # The alerts are a table of rules that doesn't grow with the data, so they travel with the query.
    rows = [F.struct(F.lit(r.alert_id).cast("int").alias("alert_id"), F.lit(r.title).alias("title"),
                     F.lit(r.template).alias("rendered_template"), F.lit(r.minutes).cast("int").alias("minutes"))
            for r in due.collect()]
    if not rows:
        return app_users.sparkSession.createDataFrame([], HEADER_SCHEMA)
    sent = headers.where(F.to_date("reference_at") >= today).select(F.col("alert_id").cast("int"), "user_id").distinct()
    midnight = F.lit(now.date().isoformat()).cast("timestamp_ntz")
    return (app_users.where("phone IS NOT NULL").select(F.col("user_id").cast("int"), F.inline(F.array(*rows)))
            .join(sent, ["alert_id", "user_id"], "left_anti")
            .select(uuid_from("alert_id", "user_id", today).alias("publication_id"), "alert_id", "user_id", "title",
                    "rendered_template", F.lit(now.isoformat(sep=" ")).cast("timestamp_ntz").alias("created_at"),
                    (midnight + F.make_dt_interval(mins=F.col("minutes"))).alias("reference_at"),
                    F.lit(1).alias("active"), today.alias("reference_date")))


def message_variables(headers: DataFrame, due: DataFrame, bindings: DataFrame, inputs: AlertInputs) -> DataFrame:
    """A row for each header and variable that its alert binds."""
    now = inputs.now
    alert, v = F.col("alert_id"), F.col("variable_id")
    months = {n: month_year(F.lit(add_months(now.date(), n))) for n in (0, 1)}
    value = (F.when(v == 8, F.when(alert.isin(2, 15), months[1]).otherwise(months[0]))
             .when((v == 28) & (alert == 19), F.col("image_url"))
             .when(v == 39, F.col("first_name"))
             .when((v == 40) & alert.isin(7, 18, 19), F.col("digest"))
             .when((v == 41) & alert.isin(18, 19), F.col("quoted").cast("string"))
             .when((v == 42) & alert.isin(18, 19), F.col("percent"))
             .otherwise(""))
    return (headers.select("publication_id", "alert_id", "user_id", "reference_date")
            .join(bindings.withColumnRenamed("name", "variable_name"), "alert_id")
            .join(due.select("alert_id", "image_url"), "alert_id")
            .join(recipient_profile(inputs.users).select("user_id", "first_name"), "user_id", "left")
            .join(advisor_digest(inputs.users, inputs.summary(), now), "user_id", "left")
            .join(portfolio_coverage(inputs.users, inputs.history, inputs.eligible, now)
                  .select("user_id", "quoted", "percent"), "user_id", "left")
            .select(uuid_from("publication_id", "variable_id").alias("variable_row_id"), "publication_id", "user_id",
                    v.cast("int").alias("variable_id"), "variable_name", value.alias("value"), "validate_empty",
                    "reference_date"))


def run_due_alerts(spark: SparkSession, base_dir: str, outbox: Outbox, now: dt.datetime) -> None:
    """Write the variables and then the headers of all due alerts; a second run on the day adds nothing."""
    holidays = read_table(spark, base_dir, "holidays").where(F.col("holiday_date") == F.lit(now.date()))
    if not is_business_day(now.date(), ()) or not holidays.isEmpty():
        return
    t = Tables(spark, base_dir)
    due = alerts_due(read_table(spark, base_dir, "alerts"), now)
    new = due_headers(due, t.app_users, outbox.headers(), now).checkpoint()
    if new.isEmpty():
        return
    inputs = AlertInputs(t, now).persist()
    try:
        variables = message_variables(new, due, read_table(spark, base_dir, "alert_variables"), inputs)
        replace_by_key(spark, variables, outbox.variables_path, VARIABLE_SCHEMA, ["publication_id"], "reference_date")
    finally:
        inputs.unpersist()
    append_rows(new, outbox.headers_path, "reference_date")


def scheduled_alert_run_job(spark: SparkSession, base_dir: str, now: dt.datetime = defaults.NOW) -> DataFrame:
    """Send the alerts due at ``now`` into a fresh outbox and read the messages back, one row per variable."""
    outbox = Outbox(spark, new_run_dir(spark, "outbox"), base=Tables(spark, base_dir).publications)
    run_due_alerts(spark, base_dir, outbox, now)
    variables = outbox.variables().select("publication_id", F.col("variable_id").cast("bigint"), "variable_name",
                                          "value", "validate_empty")
    return (outbox.appended_headers().join(variables, "publication_id", "left")
            .select(F.col("alert_id").cast("bigint"), "user_id", "title", "reference_at", "variable_id",
                    "variable_name", "value", "validate_empty"))
