import datetime as dt

from pyspark.sql import functions as F

from brokerlens.streaming.proposals import ProposalStateStream, latest_proposal_state, proposal_source
from brokerlens.streaming.quotes import DailyQuoteStream, daily_quote_source
from brokerlens.sources.tables import Tables


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_daily_quote_stream_restart(spark, sf_mid, tmp_path):
    dq = Tables(spark, sf_mid).daily_quotes
    landing, root = str(tmp_path / "landing"), str(tmp_path / "store")
    cut = dt.datetime(2025, 1, 1)
    # First delivery, then a restart that receives the rest plus a re-delivery of old rows.
    dq.where(F.col("loaded_at") < F.lit(cut)).repartition(3).write.mode("append").parquet(landing)
    s = DailyQuoteStream(spark, root)
    s.start(daily_quote_source(spark, landing)).awaitTermination()
    dq.where(F.col("loaded_at") >= F.lit(cut)).repartition(3).write.mode("append").parquet(landing)
    dq.where(F.col("loaded_at") < F.lit(dt.datetime(2024, 6, 1))).write.mode("append").parquet(landing)
    s2 = DailyQuoteStream(spark, root)
    s2.start(daily_quote_source(spark, landing, files_per_batch=2)).awaitTermination()
    assert _same(s2.rows(), dq.distinct())
    want = dq.distinct().groupBy("tax_root", "advisor_code", F.trunc("quote_date", "month").alias("bucket")).agg(
        F.coalesce(F.sum("effort_quotes"), F.lit(0)).cast("long").alias("effort"),
        F.count(F.lit(1)).alias("row_count"))
    assert _same(s2.month_totals(), want)
    newest = dq.agg(F.max("ref_date")).first()[0]
    silence = dq.groupBy("broker_id").agg(
        F.max(F.when(F.col("effort_quotes") > 0, F.col("quote_date"))).alias("last_active_date"),
        F.max("quote_date").alias("last_seen_date")).withColumn(
        "days_silent", F.datediff(F.lit(newest), F.col("last_active_date")).cast("int"))
    assert _same(s2.broker_silence(), silence)


def test_proposal_stream_matches_batch_rule(spark, sf_mid, tmp_path):
    t = Tables(spark, sf_mid)
    landing, root = str(tmp_path / "landing"), str(tmp_path / "state")
    snaps = sorted(r.snapshot_sk for r in t.proposal_fact.select("snapshot_sk").distinct().collect())
    order = snaps[::2][::-1] + snaps[1::2]
    for sk in order[: len(order) // 2]:
        t.proposal_fact.where(F.col("snapshot_sk") == sk).write.mode("append").parquet(landing)
    ProposalStateStream(spark, root, t.proposal_dims).start(proposal_source(spark, landing)).awaitTermination()
    for sk in order[len(order) // 2:]:
        t.proposal_fact.where(F.col("snapshot_sk") == sk).write.mode("append").parquet(landing)
    s = ProposalStateStream(spark, root, t.proposal_dims)
    s.start(proposal_source(spark, landing, files_per_batch=3)).awaitTermination()
    assert _same(s.latest(), latest_proposal_state(t.proposal_fact, t.proposal_dims))
