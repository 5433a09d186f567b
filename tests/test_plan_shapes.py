"""Physical plans stay on the JVM and never pair rows wholesale: no
Cartesian products, nested-loop joins or Python evaluation, and payment
scans read only the columns a job needs."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from recurwise import jobs

READ_ONLY_JOBS = [
    jobs.mart_mrr_daily, jobs.mart_churn_monthly, jobs.mart_revenue_by_country, jobs.mart_user_cohort,
    jobs.recent_daily_revenue, jobs.revenue_by_plan, jobs.country_revenue_report, jobs.channel_acquisition,
    jobs.subscription_lifetime, jobs.refund_rate, jobs.first_vs_renewal_revenue, jobs.cohort_revenue_retention,
    jobs.payment_failure_recovery, jobs.dunning_exposure,
    jobs.constraint_violations, jobs.orphan_payments, jobs.orphan_subscriptions, jobs.conflicting_user_versions,
    jobs.status_cancellation_conflicts, jobs.unknown_plan_subscriptions, jobs.price_mismatch_payments,
    jobs.late_arriving_payments, jobs.duplicate_payment_rows, jobs.revenue_reconciliation,
    jobs.pending_cancellation_requests, jobs.observation_end, jobs.at_risk_subscriptions,
    jobs.early_churn_naive, jobs.early_churn_matured, jobs.early_churn_comparison,
    jobs.retention_survival_curve, jobs.cancellation_eligible, jobs.first_charges, jobs.renewals_due,
    jobs.billing_schedule, jobs.normalize_payment_outcome, jobs.daily_activity,
    jobs.approx_paying_subscriptions_daily, jobs.approx_country_active_subscriptions,
    jobs.approx_subscription_days_quantiles,
]

FORBIDDEN = re.compile(r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|ArrowEvalPython")


def physical_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", READ_ONLY_JOBS, ids=[j.__name__ for j in READ_ONLY_JOBS])
def test_plan_shape(spark, data_root, job):
    plan = physical_plan(job(spark, f"{data_root}/sf0.001"))
    assert not FORBIDDEN.search(plan)


def test_mrr_scan_is_pruned_and_filtered(spark, data_root):
    plan = physical_plan(jobs.mart_mrr_daily(spark, f"{data_root}/sf0.001"))
    scan = plan[plan.index("Scan parquet"):]
    scan = scan[:scan.index("ReadSchema")] + scan[scan.index("ReadSchema"):].splitlines()[0]
    assert "payments.parquet" in scan
    assert "EqualTo(status,success)" in scan
    read_schema = scan.splitlines()[-1]
    assert "created_at" not in read_schema and "payment_id" not in read_schema
