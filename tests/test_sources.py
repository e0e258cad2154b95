import datetime as dt

import pytest
from pyspark.sql import functions as F

from brokerlens.plans import scorecard as sc
from brokerlens.sources import intake
from brokerlens.sources.tables import SCHEMAS, SchemaMismatch, Tables, read_table, write_month_partitioned
from tests.oracle import assert_same, duck


def test_month_partitioned_layout_gives_same_results(spark, sf_small, tmp_path):
    out = str(tmp_path / "tables")
    write_month_partitioned(spark, sf_small, out, ["life_portfolio", "daily_quotes"])
    part = read_table(spark, out, "life_portfolio")
    assert part.columns == [f.name for f in SCHEMAS["life_portfolio"].fields]
    as_of = dt.date(2025, 6, 14)
    a = sc.portfolio_scorecard(Tables(spark, sf_small).life_portfolio, as_of)
    b = sc.portfolio_scorecard(part, as_of)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    plan = b._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(ref_month" in plan


def test_schema_mismatch_fails(spark, tmp_path):
    # A made-up file whose broker_id is text instead of a number.
    bad = str(tmp_path / "premium_monthly.parquet")
    spark.createDataFrame([("x",)], "broker_id string").write.parquet(bad)
    with pytest.raises(SchemaMismatch):
        read_table(spark, str(tmp_path), "premium_monthly")


def test_intake_counts_and_quarantine(spark, sf_mid, tmp_path):
    out = str(tmp_path / "intake")
    report = intake.monthly_fact_intake(spark, sf_mid, out)
    assert assert_same(report, duck(sf_mid), intake.MONTHLY_FACT_INTAKE_SQL) == 16
    for table in intake.FACTS:
        clean = intake.read_clean(spark, out, table)
        quarantine = intake.read_quarantine(spark, out, table)
        total = Tables(spark, sf_mid).__getattr__(table).count()
        assert clean.count() + quarantine.count() == total
        assert quarantine.where(F.size("failed_rules") == 0).count() == 0


def test_session_settings():
    from brokerlens.session import CLUSTER_CONF, LOCAL_CONF
    assert CLUSTER_CONF["spark.sql.adaptive.enabled"] == "true"
    assert CLUSTER_CONF["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert int(LOCAL_CONF["spark.sql.shuffle.partitions"]) < int(CLUSTER_CONF["spark.sql.shuffle.partitions"])
