"""Snapshots, keys, defaults and table replacement."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from recurwise import schemas
from recurwise.operators.maintenance import append_rows, assign_keys, insert_missing
from recurwise.sources.tables import extract_snapshot
from recurwise.sources.warehouse import Warehouse
from tests.helpers import collect


def test_extract_snapshot_keeps_declared_types(spark, data_root):
    df = extract_snapshot(spark, f"{data_root}/odd", "payments")
    assert df.schema == schemas.PAYMENTS
    assert df.count() == spark.read.parquet(f"{data_root}/odd/payments.parquet").count()


def test_insert_missing_keeps_existing_rows(spark):
    existing = spark.createDataFrame([("Basic", 1)], schemas.PLANS)
    incoming = spark.createDataFrame([("Basic", 29000), ("Pro", 79000), ("Pro", 5)], schemas.PLANS)
    rows = dict(collect(insert_missing(existing, incoming, ["plan_type"])))
    assert rows["Basic"] == 1 and rows["Pro"] in (79000, 5) and len(rows) == 2


def test_append_rows_fills_only_omitted_columns(spark):
    existing = spark.createDataFrame([], schemas.PAYMENTS)
    batch = spark.createDataFrame([(7, 9, 100, dt.date(2026, 7, 1), None)],
                                  "payment_id long, subscription_id long, amount long, payment_date date, status string")
    now = dt.datetime(2026, 8, 1)
    row = append_rows(existing, batch, "payments", now).first()
    assert row["status"] is None
    assert row["refund_flag"] is False and row["created_at"] == now


def test_assign_keys_above_existing(spark):
    existing = spark.createDataFrame([(5,), (41,)], "payment_id long")
    rows = spark.range(0, 10).select((9 - F.col("id")).alias("v"))
    out = sorted(collect(assign_keys(rows, existing, "payment_id", [F.col("v")]).select("v", "payment_id")))
    assert out == [(v, 42 + v) for v in range(10)]


def test_replace_table_switches_versions(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    assert wh.read("dim_plans") is None
    wh.replace_table("dim_plans", spark.createDataFrame([("Basic", 1)], schemas.PLANS))
    wh.replace_table("dim_plans", spark.createDataFrame([("Pro", 2)], schemas.PLANS))
    assert collect(wh.read("dim_plans")) == [("Pro", 2)]


def test_insert_times_ignore_the_session_time_zone(spark, data_root):
    from recurwise.plans.ingest import append_outcome_batch
    t_dir = f"{data_root}/sf0.001"
    payments = spark.read.parquet(f"{t_dir}/payments.parquet")
    outcomes = spark.read.parquet(f"{t_dir}/charge_outcomes.parquet")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        now = dt.datetime(2026, 8, 1)
        appended = append_outcome_batch(payments, outcomes, now)
        top = payments.agg(F.max("payment_id")).first()[0]
        stamps = {r[0] for r in appended.where(F.col("payment_id") > top).select("created_at").collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert stamps == {now}
