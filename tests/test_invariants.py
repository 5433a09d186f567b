"""Invariants between marts, on the table copy with nulls, repeated rows and
repeated keys."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from recurwise.operators import marts, quality, reports
from recurwise.sources.tables import SourceTables


def test_mart_invariants(spark, data_root):
    t = SourceTables(spark, f"{data_root}/odd")
    churn = marts.mart_churn_monthly(t.subscriptions)
    assert churn.agg(F.sum("new_subscriptions")).first()[0] == t.subscriptions.count()
    cohort = marts.mart_user_cohort(t.users, dt.date(2026, 7, 27)).collect()
    assert all(r["d30_active"] <= r["d90_active"] <= r["total_users"] for r in cohort)
    recon = {r[0]: r for r in quality.revenue_reconciliation(t.payments, t.subscriptions, t.users).collect()}
    assert recon["mrr_daily"][1] == recon["by_plan"][1]
    orphan_net = (quality.orphan_payments(t.payments, t.subscriptions)
                  .join(t.payments.select("payment_id", "refund_flag").distinct(), "payment_id")
                  .where(F.col("status") == "success")
                  .agg(F.sum(F.when(F.col("refund_flag"), -F.col("amount")).otherwise(F.col("amount"))))
                  .first()[0] or 0)
    assert recon["mrr_daily"][2] == -orphan_net
    plan_total = reports.revenue_by_plan(marts.mart_mrr_daily(t.payments, t.subscriptions)) \
        .agg(F.sum("total_revenue")).first()[0]
    assert plan_total == recon["mrr_daily"][1]


def test_first_vs_renewal_total_is_every_success_with_an_id(spark, data_root):
    t = SourceTables(spark, f"{data_root}/odd")
    split = reports.first_vs_renewal_revenue(t.payments).agg(F.sum("revenue")).first()[0]
    direct = (t.payments.where((F.col("status") == "success") & F.col("subscription_id").isNotNull())
              .agg(F.sum(F.when(F.col("refund_flag"), -F.col("amount")).otherwise(F.col("amount"))))
              .first()[0])
    assert split == direct
