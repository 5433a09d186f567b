"""Each job with a SQL statement of its result is compared with that SQL run
in DuckDB over the same tables: the smallest scale and the table copy with
nulls, repeated rows and repeated keys."""

from __future__ import annotations

import re

import pytest

from recurwise import jobs
from recurwise.operators import (billing, charge_review, cohorts, history, maintenance, marts, quality, reports,
                                 star, value)
from recurwise.plans import billing_runs, ingest, refresh
from tests.conftest import duck_for
from tests.helpers import collect, normalise, same_rows, sql_rows

CASES = [
    (jobs.dim_users, star.DIM_USERS_SQL),
    (jobs.dim_plans, star.DIM_PLANS_SQL),
    (jobs.fact_subscriptions, star.FACT_SUBSCRIPTIONS_SQL),
    (jobs.fact_payments, star.FACT_PAYMENTS_SQL),
    (jobs.coerce_temporal_types, star.COERCE_TEMPORAL_TYPES_SQL),
    (jobs.mart_mrr_daily, marts.MART_MRR_DAILY_SQL),
    (jobs.mart_churn_monthly, marts.MART_CHURN_MONTHLY_SQL),
    (jobs.mart_revenue_by_country, marts.MART_REVENUE_BY_COUNTRY_SQL),
    (jobs.mart_user_cohort, marts.MART_USER_COHORT_SQL),
    (jobs.recent_daily_revenue, reports.RECENT_DAILY_REVENUE_SQL),
    (jobs.revenue_by_plan, reports.REVENUE_BY_PLAN_SQL),
    (jobs.monthly_churn_report, reports.MONTHLY_CHURN_REPORT_SQL),
    (jobs.country_revenue_report, reports.COUNTRY_REVENUE_REPORT_SQL),
    (jobs.channel_acquisition, reports.CHANNEL_ACQUISITION_SQL),
    (jobs.subscription_lifetime, reports.SUBSCRIPTION_LIFETIME_SQL),
    (jobs.refund_rate, reports.REFUND_RATE_SQL),
    (jobs.cohort_revenue_retention, reports.COHORT_REVENUE_RETENTION_SQL),
    (jobs.payment_failure_recovery, reports.PAYMENT_FAILURE_RECOVERY_SQL),
    (jobs.dunning_exposure, reports.DUNNING_EXPOSURE_SQL),
    (jobs.constraint_violations, quality.CONSTRAINT_VIOLATIONS_SQL),
    (jobs.source_validation_quarantine, quality.SOURCE_RULE_BREAKS_SQL),
    (jobs.orphan_payments, quality.ORPHAN_PAYMENTS_SQL),
    (jobs.orphan_subscriptions, quality.ORPHAN_SUBSCRIPTIONS_SQL),
    (jobs.conflicting_user_versions, quality.CONFLICTING_USER_VERSIONS_SQL),
    (jobs.status_cancellation_conflicts, quality.STATUS_CANCELLATION_CONFLICTS_SQL),
    (jobs.unknown_plan_subscriptions, quality.UNKNOWN_PLAN_SUBSCRIPTIONS_SQL),
    (jobs.price_mismatch_payments, quality.PRICE_MISMATCH_PAYMENTS_SQL),
    (jobs.late_arriving_payments, quality.LATE_ARRIVING_PAYMENTS_SQL),
    (jobs.duplicate_payment_rows, quality.DUPLICATE_PAYMENT_ROWS_SQL),
    (jobs.revenue_reconciliation, quality.REVENUE_RECONCILIATION_SQL),
    (jobs.row_count_audit, quality.ROW_COUNT_AUDIT_SQL),
    (jobs.pending_cancellation_requests, quality.PENDING_CANCELLATION_REQUESTS_SQL),
    (jobs.observation_end, cohorts.OBSERVATION_END_SQL),
    (jobs.at_risk_subscriptions, cohorts.AT_RISK_SUBSCRIPTIONS_SQL),
    (jobs.early_churn_naive, cohorts.EARLY_CHURN_NAIVE_SQL),
    (jobs.early_churn_matured, cohorts.EARLY_CHURN_MATURED_SQL),
    (jobs.early_churn_comparison, cohorts.EARLY_CHURN_COMPARISON_SQL),
    (jobs.retention_survival_curve, cohorts.RETENTION_SURVIVAL_CURVE_SQL),
    (jobs.cancellation_eligible, billing.CANCELLATION_ELIGIBLE_SQL),
    (jobs.first_charges, billing.FIRST_CHARGES_SQL),
    (jobs.renewals_due, billing.RENEWALS_DUE_SQL),
    (jobs.billing_schedule, billing.BILLING_SCHEDULE_SQL),
    (jobs.normalize_payment_outcome, billing.NORMALIZE_PAYMENT_OUTCOME_SQL),
    (jobs.daily_activity, billing.DAILY_ACTIVITY_SQL),
    (jobs.billing_day, billing_runs.BILLING_DAY_SQL),
    (jobs.billing_catch_up, billing_runs.BILLING_CATCH_UP_SQL),
    (jobs.apply_cancellations, maintenance.APPLY_CANCELLATIONS_SQL),
    (jobs.charge_outcome_ingest, ingest.CHARGE_OUTCOME_INGEST_SQL),
    (jobs.assign_payment_ids, ingest.ASSIGN_PAYMENT_IDS_SQL),
    (jobs.payments_append_with_defaults, ingest.PAYMENTS_APPEND_WITH_DEFAULTS_SQL),
    (jobs.raw_extract_load, refresh.RAW_EXTRACT_LOAD_SQL),
    (jobs.star_schema_build, refresh.STAR_SCHEMA_BUILD_SQL),
    (jobs.marts_build, refresh.MARTS_BUILD_SQL),
    (jobs.warehouse_refresh, refresh.WAREHOUSE_REFRESH_SQL),
    (jobs.subscription_history_build, history.SUBSCRIPTION_HISTORY_SQL),
    (jobs.recurring_revenue_bridge, history.RECURRING_REVENUE_BRIDGE_SQL),
    (jobs.plan_mix_shift, history.PLAN_MIX_SHIFT_SQL),
    (jobs.plan_change_settlement, history.PLAN_CHANGE_SETTLEMENT_SQL),
    (jobs.missed_charges, charge_review.MISSED_CHARGES_SQL),
    (jobs.charges_after_cancellation, charge_review.CHARGES_AFTER_CANCELLATION_SQL),
    (jobs.channel_value_matured, value.CHANNEL_VALUE_MATURED_SQL),
    (jobs.plan_lifetime_value, value.PLAN_LIFETIME_VALUE_SQL),
    (jobs.revenue_recognition, value.REVENUE_RECOGNITION_SQL),
    (jobs.revenue_revision_history, value.REVENUE_REVISION_HISTORY_SQL),
    (jobs.streaming_mrr_daily, marts.MART_MRR_DAILY_SQL),
    (jobs.streaming_revenue_by_country, marts.MART_REVENUE_BY_COUNTRY_SQL),
    (jobs.streaming_daily_activity, billing.DAILY_ACTIVITY_SQL),
]


def _ordered(sql: str) -> bool:
    return re.search(r"ORDER BY[^)]*$", sql.strip(), re.I) is not None


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, scale, job, sql):
    tables_dir = f"{data_root}/{scale}"
    df = job(spark, tables_dir)
    got = collect(df)
    cols, want = sql_rows(duck_for(tables_dir), sql)
    assert df.columns == cols
    assert same_rows(got, want)
    if _ordered(sql):
        assert normalise(got) == normalise(want)
