"""Streams, reruns and restarts end equal to the batch results."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from recurwise import jobs
from recurwise.operators import marts
from recurwise.plans import billing_runs, ingest, refresh
from recurwise.plans.incremental import refresh_mrr_daily
from recurwise.sources.tables import SourceTables
from recurwise.sources.warehouse import Warehouse
from recurwise.streaming import ingest as stream_ingest
from recurwise.streaming import marts as stream_marts
from recurwise.operators import star
from tests.helpers import collect, same_rows
from tests.test_plan_shapes import physical_plan


def _land(df, path):
    df.coalesce(1).write.mode("overwrite").parquet(path)


def test_payment_stream_with_late_rows_and_restart(spark, data_root, scratch):
    t = SourceTables(spark, f"{data_root}/sf0.001")
    pays = t.payments
    landing, state = f"{scratch}/landing", f"{scratch}/state"
    # Newest payments arrive first; the oldest arrive last, long after their dates.
    _land(pays.where(F.col("payment_date") >= "2026-06-01"), f"{landing}/part1")
    _land(pays.where(F.col("payment_date") < "2026-06-01").where(F.col("payment_id") % 2 == 0), f"{landing}/part2")
    stream = stream_marts.file_stream(spark, f"{landing}/*", "payments", max_files_per_trigger=1)
    stream_marts.start_mrr_daily(spark, stream, t.subscriptions, state).awaitTermination()
    partial = stream_marts.read_mrr_daily(spark, state).count()
    _land(pays.where(F.col("payment_date") < "2026-06-01").where(F.col("payment_id") % 2 == 1), f"{landing}/part3")
    stream = stream_marts.file_stream(spark, f"{landing}/*", "payments", max_files_per_trigger=1)
    stream_marts.start_mrr_daily(spark, stream, t.subscriptions, state).awaitTermination()
    got = collect(stream_marts.read_mrr_daily(spark, state))
    want = collect(marts.mart_mrr_daily(pays, t.subscriptions))
    assert partial < len(want)
    assert same_rows(got, want)


def _forget_last_batch(checkpoint):
    """Leaves the checkpoint as it is when a stream stops after writing a batch and before noting that it is done."""
    commits = [f for f in os.listdir(f"{checkpoint}/commits") if f.isdigit()]
    last = max(commits, key=int)
    for name in (last, f".{last}.crc"):
        if os.path.exists(f"{checkpoint}/commits/{name}"):
            os.remove(f"{checkpoint}/commits/{name}")


def test_batch_repeated_after_a_stop_counts_once(spark, data_root, scratch):
    t = SourceTables(spark, f"{data_root}/odd")
    landing, state = f"{scratch}/landing", f"{scratch}/state"
    for part in range(3):
        _land(t.payments.where(F.pmod(F.col("payment_id"), F.lit(3)) == part), f"{landing}/{part}")
        refresh_mrr_daily(spark, f"{landing}/*", t.subscriptions, state)
        _forget_last_batch(f"{state}/checkpoint")
    got = collect(refresh_mrr_daily(spark, f"{landing}/*", t.subscriptions, state))
    assert same_rows(got, collect(marts.mart_mrr_daily(t.payments, t.subscriptions)))


def test_lookup_of_many_rows_in_a_small_file_is_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(stream_marts, "DEFAULT_MAX_BROADCAST_ROWS", 10)
    payments = spark.createDataFrame([(5, 0), (99, 1)], "subscription_id long, slice int")
    subscriptions = spark.range(20).select(F.col("id").alias("subscription_id"), F.lit("Pro").alias("plan_type"))
    joined = stream_marts._look_up(payments, subscriptions)
    assert [r.subscription_id for r in joined.collect()] == [5]
    assert "Broadcast" not in physical_plan(joined)


def test_revenue_stream_joins_many_subscriptions_by_shuffle(spark, data_root, scratch, monkeypatch, capsys):
    monkeypatch.setattr(stream_marts, "DEFAULT_MAX_BROADCAST_ROWS", 10)
    t = SourceTables(spark, f"{data_root}/odd")
    # One subscription pays many times a day, some of it in refunds.
    busy = t.payments.where("status = 'success' and subscription_id is not null").limit(1).crossJoin(spark.range(500))
    payments = t.payments.unionByName(busy.withColumn("refund_flag", F.col("id") % 5 == 0).drop("id"))
    _land(payments, f"{scratch}/landing")
    stream = stream_marts.file_stream(spark, f"{scratch}/landing", "payments")
    query = stream_marts.start_mrr_daily(spark, stream, t.subscriptions, f"{scratch}/state")
    query.awaitTermination()
    query.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
    landed = spark.read.parquet(f"{scratch}/landing")
    assert same_rows(collect(stream_marts.read_mrr_daily(spark, f"{scratch}/state")),
                     collect(marts.mart_mrr_daily(landed, t.subscriptions)))


def test_country_stream_with_a_large_lookup(spark, data_root, scratch, monkeypatch):
    monkeypatch.setattr(stream_marts, "DEFAULT_MAX_BROADCAST_ROWS", 10)
    tables = f"{data_root}/odd"
    got = collect(jobs.streaming_revenue_by_country(spark, tables, state_dir=f"{scratch}/s"))
    assert got and same_rows(got, collect(jobs.mart_revenue_by_country(spark, tables)))


def test_activity_from_three_streams(spark, data_root, scratch):
    tables = f"{data_root}/odd"
    got = collect(jobs.streaming_daily_activity(spark, tables, state_dir=f"{scratch}/s"))
    assert same_rows(got, collect(jobs.daily_activity(spark, tables)))


def test_activity_stream_restart_with_redelivered_rows(spark, data_root, scratch):
    from recurwise.operators import billing
    t = SourceTables(spark, f"{data_root}/sf0.001")
    land, state = f"{scratch}/land", f"{scratch}/state"
    tables = {"users": t.users, "subscriptions": t.subscriptions, "payments": t.payments}
    key = {"users": "user_id", "subscriptions": "subscription_id", "payments": "payment_id"}

    def run():
        streams = [stream_marts.file_stream(spark, f"{land}/{n}/*", n) for n in tables]
        stream_marts.start_daily_activity(spark, *streams, state).awaitTermination()

    for name, df in tables.items():
        _land(df.where(F.col(key[name]) % 2 == 0), f"{land}/{name}/a")
    run()
    for name, df in tables.items():
        # The second delivery repeats part of the first one.
        _land(df.where((F.col(key[name]) % 2 == 1) | (F.col(key[name]) % 10 == 0)), f"{land}/{name}/b")
    run()
    got = collect(stream_marts.read_daily_activity(spark, state))
    assert same_rows(got, collect(billing.daily_activity(t.users, t.subscriptions, t.payments)))


def test_outcome_stream_loads_each_charge_once(spark, data_root, scratch):
    t = SourceTables(spark, f"{data_root}/sf0.001")
    feed = t.charge_outcomes
    landing, state = f"{scratch}/landing", f"{scratch}/state"
    _land(feed, f"{landing}/a")
    _land(feed.where(F.col("amount") > 20000), f"{landing}/b")
    stream = stream_marts.file_stream(spark, f"{landing}/*", "charge_outcomes", max_files_per_trigger=1)
    for query in stream_ingest.start_charge_outcome_ingest(spark, stream, t.payments, state,
                                                           now=dt.datetime(2026, 8, 1)):
        query.awaitTermination()
    rows = stream_ingest.read_ingested(spark, state)
    good, _bad = ingest.split_outcomes(feed)
    assert rows.count() == good.count() == rows.select("charge_ref").distinct().count()
    top = t.payments.agg(F.max("payment_id")).first()[0]
    ids = sorted(r[0] for r in rows.select("payment_id").collect())
    assert ids[0] > top and len(set(ids)) == len(ids)
    _good, bad = ingest.split_outcomes(feed)
    quarantined = stream_ingest.read_quarantine(spark, state)
    assert quarantined.count() == quarantined.select("charge_ref").distinct().count() == bad.count()


def test_outcome_stream_restarts_with_fresh_ids(spark, data_root, scratch):
    t = SourceTables(spark, f"{data_root}/odd")
    landing, state = f"{scratch}/landing", f"{scratch}/state"
    half = F.pmod(F.xxhash64("charge_ref"), F.lit(2))
    for part in range(2):
        _land(t.charge_outcomes.where(half <= part), f"{landing}/{part}")
        stream = stream_marts.file_stream(spark, f"{landing}/*", "charge_outcomes")
        # Payments have grown between the runs, so the second starts from a higher id.
        payments = t.payments.withColumn("payment_id", F.col("payment_id") + 5000 * part)
        for query in stream_ingest.start_charge_outcome_ingest(spark, stream, payments, state):
            query.awaitTermination()
        if part == 0:
            _forget_last_batch(f"{state}/checkpoint-ingested")
    rows = stream_ingest.read_ingested(spark, state)
    good, _bad = ingest.split_outcomes(t.charge_outcomes)
    assert rows.count() == rows.select("payment_id").distinct().count() == good.count()
    assert same_rows(collect(rows.drop("payment_id")), collect(ingest.outcome_to_payment(good)))


def test_incremental_refresh_equals_full_rebuild(spark, data_root, scratch):
    t = SourceTables(spark, f"{data_root}/odd")
    landing, state = f"{scratch}/payments", f"{scratch}/inc"
    early = F.coalesce(F.col("created_at") <= "2026-07-01", F.lit(False))
    _land(t.payments.where(early), f"{landing}/1")
    refresh_mrr_daily(spark, f"{landing}/*", t.subscriptions, state)
    _land(t.payments.where(~early), f"{landing}/2")
    refresh_mrr_daily(spark, f"{landing}/*", t.subscriptions, state)
    again = refresh_mrr_daily(spark, f"{landing}/*", t.subscriptions, state)
    assert same_rows(collect(again), collect(marts.mart_mrr_daily(t.payments, t.subscriptions)))


def test_refresh_twice_and_failed_run(spark, data_root, scratch):
    t = SourceTables(spark, f"{data_root}/sf0.001")
    sources = {"users": t.users, "subscriptions": t.subscriptions, "payments": t.payments, "plans": t.plans}
    root = f"{scratch}/wh"
    first = sorted(collect(refresh.refresh_warehouse(spark, sources, root, dt.date(2026, 7, 27))))
    wh = Warehouse(spark, root)
    run1 = wh.latest_run()
    mrr1 = collect(wh.read("mart_mrr_daily"))
    second = sorted(collect(refresh.refresh_warehouse(spark, sources, root, dt.date(2026, 7, 27))))
    assert first == second and wh.latest_run() != run1
    assert same_rows(collect(wh.read("mart_mrr_daily")), mrr1)
    assert dict(first)["raw_payments"] == t.payments.count()
    # A run that stops before publishing leaves the previous run visible.
    latest = wh.latest_run()
    refresh.land_raw(wh, "99999999999999999999-unpublished", sources)
    assert wh.latest_run() == latest
    assert dict(wh.read("raw_payments").dtypes)["payment_date"] == "date"


def test_plan_prices_survive_runs(spark, data_root, scratch):
    t = SourceTables(spark, f"{data_root}/sf0.001")
    sources = {"users": t.users, "subscriptions": t.subscriptions, "payments": t.payments, "plans": t.plans}
    root = f"{scratch}/wh"
    refresh.refresh_warehouse(spark, sources, root, dt.date(2026, 7, 27))
    prices = dict(collect(Warehouse(spark, root).read("dim_plans")))
    stored = dict(collect(t.plans))
    assert all(prices[k] == v for k, v in stored.items())
    assert prices["Free"] == 0 and prices["Basic"] == stored.get("Basic", 29000)


def test_catch_up_restart_equals_uninterrupted(spark, data_root, scratch):
    t = SourceTables(spark, f"{data_root}/sf0.001")
    prices = star.dim_plans(spark, t.plans)
    args = (spark, t.subscriptions, t.cancellations, prices)
    whole = collect(billing_runs.billing_catch_up(*args, dt.date(2026, 7, 27), dt.date(2026, 7, 31),
                                                  f"{scratch}/a"))
    billing_runs.billing_catch_up(*args, dt.date(2026, 7, 27), dt.date(2026, 7, 28), f"{scratch}/b")
    resumed = collect(billing_runs.billing_catch_up(*args, dt.date(2026, 7, 27), dt.date(2026, 7, 31),
                                                    f"{scratch}/b"))
    assert same_rows(resumed, whole)
    keys = [(r[0], r[1]) for r in resumed]
    assert len(keys) == len(set(keys))


def test_ingest_ignores_a_run_that_stopped_before_committing(spark, data_root, scratch):
    t = SourceTables(spark, f"{data_root}/odd")
    state = f"{scratch}/ingest"
    good, _bad = ingest.split_outcomes(t.charge_outcomes)
    # Rows left behind by a run that stopped before its commit.
    stopped = ingest.outcome_to_payment(good).withColumn("payment_id", F.lit(1).cast("long"))
    stopped.write.parquet(f"{state}/ingested/run=stopped")
    loaded = ingest.ingest_charge_outcomes(spark, t.charge_outcomes, t.payments, dt.datetime(2026, 8, 1),
                                           state, "run1")
    assert loaded.count() == good.count()


def test_ingest_rerun_appends_nothing(spark, data_root, scratch):
    t = SourceTables(spark, f"{data_root}/odd")
    state = f"{scratch}/ingest"
    first = ingest.ingest_charge_outcomes(spark, t.charge_outcomes, t.payments, dt.datetime(2026, 8, 1),
                                          state, "run1")
    second = ingest.ingest_charge_outcomes(spark, t.charge_outcomes, t.payments, dt.datetime(2026, 8, 1),
                                           state, "run2")
    assert first.count() > 0 and second.count() == 0
    quarantine = spark.read.parquet(f"{state}/quarantine")
    assert quarantine.count() == quarantine.select("charge_ref").distinct().count() > 0
    reasons = {r[0] for r in quarantine.select("reason").collect()}
    assert reasons <= {"unknown_outcome", "bad_payment_date", "missing_subscription"}
