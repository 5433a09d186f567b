"""Runnable jobs over a folder of source tables.

Each function takes a SparkSession and the folder holding the source tables
(``users.parquet``, ``subscriptions.parquet``, ``payments.parquet``,
``plans.parquet``, ``cancellations.parquet``, ``charge_outcomes.parquet``)
and returns the job's result as a DataFrame. Parameters default to the daily
run that follows an export taken early on ``EXPORT_DAY``: the run date
(``as_of``) is the export day, and billing looks at the day before it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from recurwise.operators import (approx, billing, charge_review, cohorts, forecast, history, maintenance, marts,
                                 people, quality, reports, risk_model, star, value)
from recurwise.plans import billing_runs, incremental, ingest, published, refresh, validation
from recurwise.session import new_work_dir
from recurwise.streaming import ingest as stream_ingest
from recurwise.streaming import marts as stream_marts
from recurwise.sources.warehouse import Warehouse, new_run_id
from recurwise.sources.tables import SourceTables

EXPORT_DAY = dt.date(2026, 7, 27)
#: Far enough back for the export to hold what came of the forecast.
FORECAST_ORIGIN = dt.date(2026, 6, 26)


def _tables(spark: SparkSession, tables_dir: str) -> SourceTables:
    return SourceTables(spark, tables_dir)


# Star schema -------------------------------------------------------------

def dim_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct whole user rows without the insert timestamp."""
    return star.dim_users(_tables(spark, tables_dir).users)


def dim_plans(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The price list, written to the warehouse under ``root`` and kept
    between runs: the stored price list wins, plans found only in the newest
    published dim_plans keep their row, and missing standard plans are
    added; no existing price is ever changed."""
    wh = Warehouse(spark, root or new_work_dir(spark, "warehouse"))
    existing = _tables(spark, tables_dir).plans
    previous = wh.read("dim_plans")
    if previous is not None:
        existing = maintenance.insert_missing(existing, previous, ["plan_type"])
    return wh.replace_table("dim_plans", star.dim_plans(spark, existing))


def fact_subscriptions(spark: SparkSession, tables_dir: str, as_of: dt.date = EXPORT_DAY) -> DataFrame:
    """Subscriptions with churn flag and length in days."""
    return star.fact_subscriptions(_tables(spark, tables_dir).subscriptions, as_of)


def fact_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments with their signed net amount."""
    return star.fact_payments(_tables(spark, tables_dir).payments)


def coerce_temporal_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The processor outcome feed with its text payment dates parsed."""
    return star.coerce_temporal_types(_tables(spark, tables_dir).charge_outcomes)


# Marts -------------------------------------------------------------------

def mart_mrr_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily net cash per plan from successful payments."""
    t = _tables(spark, tables_dir)
    return marts.mart_mrr_daily(t.payments, t.subscriptions)


def mart_churn_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lifetime churn per start-month cohort and plan."""
    return marts.mart_churn_monthly(_tables(spark, tables_dir).subscriptions)


def mart_revenue_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly net revenue and paying subscriptions per owner country."""
    t = _tables(spark, tables_dir)
    return marts.mart_revenue_by_country(t.payments, t.subscriptions, t.users)


def mart_user_cohort(spark: SparkSession, tables_dir: str, as_of: dt.date = EXPORT_DAY) -> DataFrame:
    """Users per signup month and channel with signup-recency counts."""
    return marts.mart_user_cohort(_tables(spark, tables_dir).users, as_of)


# Reports -----------------------------------------------------------------
# With ``root`` given, the mart reports read the newest mart published under that warehouse folder.

def _published(spark: SparkSession, root: str, mart: str) -> DataFrame:
    df = Warehouse(spark, root).read(mart)
    if df is None:
        raise ValueError(f"no {mart} published under {root}")
    return df


def recent_daily_revenue(spark: SparkSession, tables_dir: str, as_of: dt.date = EXPORT_DAY,
                         days: int = 7, root: str | None = None) -> DataFrame:
    """Daily revenue and paying subscriptions of the last week."""
    mart = _published(spark, root, "mart_mrr_daily") if root else mart_mrr_daily(spark, tables_dir)
    return reports.recent_daily_revenue(mart, as_of, days)


def revenue_by_plan(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """All-time revenue per plan with the mean daily ARPU."""
    return reports.revenue_by_plan(_published(spark, root, "mart_mrr_daily") if root else mart_mrr_daily(spark, tables_dir))


def monthly_churn_report(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The start-month churn mart as an ordered report."""
    return reports.monthly_churn_report(_published(spark, root, "mart_churn_monthly") if root else mart_churn_monthly(spark, tables_dir))


def country_revenue_report(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Revenue by country and month as an ordered report."""
    return reports.country_revenue_report(_published(spark, root, "mart_revenue_by_country") if root else mart_revenue_by_country(spark, tables_dir))


def channel_acquisition(spark: SparkSession, tables_dir: str, as_of: dt.date = EXPORT_DAY,
                        root: str | None = None) -> DataFrame:
    """Users per signup month and channel with the 30-day signup share."""
    return reports.channel_acquisition(_published(spark, root, "mart_user_cohort") if root else mart_user_cohort(spark, tables_dir, as_of))


def cohort_revenue_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and paying subscriptions of each start-month cohort by
    months since start."""
    t = _tables(spark, tables_dir)
    return reports.cohort_revenue_retention(t.payments, t.subscriptions)


def payment_failure_recovery(spark: SparkSession, tables_dir: str, retry_days: int = 3) -> DataFrame:
    """Failed charges per plan and month and the share recovered by a
    successful charge within a few days."""
    t = _tables(spark, tables_dir)
    return reports.payment_failure_recovery(t.payments, t.subscriptions, retry_days)


def dunning_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscriptions in dunning and the amount at risk, per day."""
    return reports.dunning_exposure(_tables(spark, tables_dir).payments)


def subscription_lifetime(spark: SparkSession, tables_dir: str, as_of: dt.date = EXPORT_DAY) -> DataFrame:
    """Mean subscription length per plan."""
    return reports.subscription_lifetime(_tables(spark, tables_dir).subscriptions, as_of)


def refund_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refund counts and rate per plan."""
    t = _tables(spark, tables_dir)
    return reports.refund_rate(t.payments, t.subscriptions)


def first_vs_renewal_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net revenue of first payments against renewals."""
    return reports.first_vs_renewal_revenue(_tables(spark, tables_dir).payments)


# Data quality ------------------------------------------------------------

def _core(t: SourceTables) -> dict[str, DataFrame]:
    return {"users": t.users, "subscriptions": t.subscriptions, "payments": t.payments}


def constraint_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows breaking each source table rule."""
    return quality.constraint_violations(_core(_tables(spark, tables_dir)))


def source_validation_quarantine(spark: SparkSession, tables_dir: str,
                                 out_dir: str | None = None) -> DataFrame:
    """Quarantine rule-breaking source rows; list each broken rule per row."""
    out_dir = out_dir or new_work_dir(spark, "source-validation")
    listing, _clean = validation.quarantine_sources(spark, _core(_tables(spark, tables_dir)), out_dir)
    return listing


def orphan_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments without a known subscription."""
    t = _tables(spark, tables_dir)
    return quality.orphan_payments(t.payments, t.subscriptions)


def orphan_subscriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscriptions without a known user."""
    t = _tables(spark, tables_dir)
    return quality.orphan_subscriptions(t.subscriptions, t.users)


def conflicting_user_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User ids with more than one distinct version."""
    return quality.conflicting_user_versions(_tables(spark, tables_dir).users)


def status_cancellation_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscriptions whose status and cancellation date disagree."""
    return quality.status_cancellation_conflicts(_tables(spark, tables_dir).subscriptions)


def unknown_plan_subscriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscriptions on plans without a price."""
    t = _tables(spark, tables_dir)
    return quality.unknown_plan_subscriptions(t.subscriptions, star.dim_plans(spark, t.plans))


def price_mismatch_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments charged off the list price."""
    t = _tables(spark, tables_dir)
    return quality.price_mismatch_payments(t.payments, t.subscriptions, star.dim_plans(spark, t.plans))


def late_arriving_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments recorded more than a day late."""
    return quality.late_arriving_payments(_tables(spark, tables_dir).payments)


def duplicate_payment_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment ids delivered more than once."""
    return quality.duplicate_payment_rows(_tables(spark, tables_dir).payments)


def revenue_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue totals of each mart against the payment total."""
    t = _tables(spark, tables_dir)
    return quality.revenue_reconciliation(t.payments, t.subscriptions, t.users)


def row_count_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of the raw tables and of the daily revenue mart."""
    t = _tables(spark, tables_dir)
    return quality.row_count_audit({
        "raw_users": t.users, "raw_subscriptions": t.subscriptions, "raw_payments": t.payments,
        "mart_mrr_daily": marts.mart_mrr_daily(t.payments, t.subscriptions)})


def pending_cancellation_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cancellation requests not yet in the subscription snapshot."""
    t = _tables(spark, tables_dir)
    return quality.pending_cancellation_requests(t.cancellations, t.subscriptions)


# Cohorts -----------------------------------------------------------------

def observation_end(spark: SparkSession, tables_dir: str, as_of: dt.date = EXPORT_DAY) -> DataFrame:
    """The date the data ends under each candidate policy."""
    return cohorts.observation_end(_tables(spark, tables_dir).subscriptions, as_of)


def at_risk_subscriptions(spark: SparkSession, tables_dir: str, horizon: int = 30) -> DataFrame:
    """Subscriptions old enough to judge early churn."""
    return cohorts.at_risk_subscriptions(_tables(spark, tables_dir).subscriptions, horizon)


def early_churn_naive(spark: SparkSession, tables_dir: str, horizon: int = 30) -> DataFrame:
    """Early churn per start-month cohort over all subscriptions."""
    return cohorts.early_churn_naive(_tables(spark, tables_dir).subscriptions, horizon)


def early_churn_matured(spark: SparkSession, tables_dir: str, horizon: int = 30) -> DataFrame:
    """Early churn per cohort over subscriptions old enough to judge."""
    return cohorts.early_churn_matured(_tables(spark, tables_dir).subscriptions, horizon)


def early_churn_comparison(spark: SparkSession, tables_dir: str, horizon: int = 30) -> DataFrame:
    """Naive and corrected early churn side by side."""
    return cohorts.early_churn_comparison(_tables(spark, tables_dir).subscriptions, horizon)


def retention_survival_curve(spark: SparkSession, tables_dir: str, max_day: int = 90) -> DataFrame:
    """Kaplan-Meier retention per start-month cohort."""
    return cohorts.retention_survival_curve(_tables(spark, tables_dir).subscriptions, max_day)


# Billing -----------------------------------------------------------------

LAST_BUSINESS_DAY = EXPORT_DAY - dt.timedelta(days=1)
INGEST_TIME = dt.datetime(2026, 8, 1)


def cancellation_eligible(spark: SparkSession, tables_dir: str, day: dt.date = LAST_BUSINESS_DAY,
                          min_days: int = 30) -> DataFrame:
    """Subscriptions a cancellation run may draw from."""
    return billing.cancellation_eligible(_tables(spark, tables_dir).subscriptions, day, min_days)


def cancellation_quota_sample(spark: SparkSession, tables_dir: str, day: dt.date = LAST_BUSINESS_DAY,
                              seed: int = 42, rate: float = 0.03) -> DataFrame:
    """An exact-size seeded sample of the cancellation pool."""
    pool = billing.cancellation_eligible(_tables(spark, tables_dir).subscriptions, day)
    return billing.quota_sample(pool, "subscription_id", seed, rate)


def first_charges(spark: SparkSession, tables_dir: str, day: dt.date = dt.date(2026, 7, 20)) -> DataFrame:
    """First charges of subscriptions starting on a day."""
    t = _tables(spark, tables_dir)
    return billing.first_charges(t.subscriptions, star.dim_plans(spark, t.plans), day)


def renewals_due(spark: SparkSession, tables_dir: str, day: dt.date = LAST_BUSINESS_DAY) -> DataFrame:
    """Renewal charges due on a day."""
    t = _tables(spark, tables_dir)
    return billing.renewals_due(t.subscriptions, star.dim_plans(spark, t.plans), day)


def billing_schedule(spark: SparkSession, tables_dir: str,
                     first_day: dt.date = dt.date(2026, 4, 27),
                     last_day: dt.date = LAST_BUSINESS_DAY) -> DataFrame:
    """All first charges and renewals due over a range of days."""
    t = _tables(spark, tables_dir)
    return billing.billing_schedule(t.subscriptions, star.dim_plans(spark, t.plans), first_day, last_day)


def normalize_payment_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Processor outcomes mapped to payment status and refund flag."""
    return billing.normalize_payment_outcome(_tables(spark, tables_dir).charge_outcomes)


def daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-day signups, subscriptions, cancellations and payment attempts."""
    t = _tables(spark, tables_dir)
    return billing.daily_activity(t.users, t.subscriptions, t.payments)


def billing_day(spark: SparkSession, tables_dir: str, day: dt.date = EXPORT_DAY,
                out_dir: str | None = None) -> DataFrame:
    """One billing day: cancellations first, then charges."""
    t = _tables(spark, tables_dir)
    out_dir = out_dir or new_work_dir(spark, "billing-day")
    return billing_runs.billing_day(spark, t.subscriptions, t.cancellations,
                                    star.dim_plans(spark, t.plans), day, out_dir)


def billing_catch_up(spark: SparkSession, tables_dir: str, first_day: dt.date = EXPORT_DAY,
                     last_day: dt.date = dt.date(2026, 7, 31), state_dir: str | None = None) -> DataFrame:
    """Restartable billing of every day in a range."""
    t = _tables(spark, tables_dir)
    state_dir = state_dir or new_work_dir(spark, "billing-catch-up")
    return billing_runs.billing_catch_up(spark, t.subscriptions, t.cancellations,
                                         star.dim_plans(spark, t.plans), first_day, last_day, state_dir)


def apply_cancellations(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The subscription snapshot with every cancellation request applied,
    written to a new location."""
    t = _tables(spark, tables_dir)
    out_dir = out_dir or new_work_dir(spark, "subscriptions-snapshot")
    snapshot = maintenance.apply_cancellations(t.subscriptions, t.cancellations)
    snapshot.write.mode("errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir)


def charge_outcome_ingest(spark: SparkSession, tables_dir: str, now: dt.datetime = INGEST_TIME,
                          state_dir: str | None = None) -> DataFrame:
    """Load the processor outcome feed into payments."""
    t = _tables(spark, tables_dir)
    state_dir = state_dir or new_work_dir(spark, "charge-ingest")
    return ingest.ingest_charge_outcomes(spark, t.charge_outcomes, t.payments, now, state_dir,
                                         new_run_id())


def assign_payment_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fresh sequential payment ids for the outcome feed rows."""
    t = _tables(spark, tables_dir)
    return ingest.assign_payment_ids(t.charge_outcomes, t.payments)


def payments_append_with_defaults(spark: SparkSession, tables_dir: str, now: dt.datetime = INGEST_TIME,
                                  out_dir: str | None = None) -> DataFrame:
    """Payments with the outcome feed appended as default-filled charges,
    written as a new snapshot."""
    t = _tables(spark, tables_dir)
    out_dir = out_dir or new_work_dir(spark, "payments-snapshot")
    snapshot = ingest.append_outcome_batch(t.payments, t.charge_outcomes, now)
    snapshot.write.mode("errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir)


# Warehouse refresh -------------------------------------------------------

def _sources(t: SourceTables) -> dict[str, DataFrame]:
    return {"users": t.users, "subscriptions": t.subscriptions, "payments": t.payments, "plans": t.plans}


def raw_extract_load(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Land raw copies of the source tables; returns their row counts."""
    root = root or new_work_dir(spark, "warehouse")
    return refresh.raw_extract_load(spark, _sources(_tables(spark, tables_dir)), root)


def star_schema_build(spark: SparkSession, tables_dir: str, as_of: dt.date = EXPORT_DAY,
                      root: str | None = None) -> DataFrame:
    """Build and publish the star schema; returns its row counts."""
    root = root or new_work_dir(spark, "warehouse")
    return refresh.star_schema_build(spark, _sources(_tables(spark, tables_dir)), root, as_of)


def marts_build(spark: SparkSession, tables_dir: str, as_of: dt.date = EXPORT_DAY,
                root: str | None = None) -> DataFrame:
    """Build and publish the four marts; returns their row counts."""
    root = root or new_work_dir(spark, "warehouse")
    return refresh.marts_build(spark, _sources(_tables(spark, tables_dir)), root, as_of)


def warehouse_refresh(spark: SparkSession, tables_dir: str, as_of: dt.date = EXPORT_DAY,
                      root: str | None = None) -> DataFrame:
    """The daily full rebuild; returns the row counts of all written tables."""
    root = root or new_work_dir(spark, "warehouse")
    return refresh.refresh_warehouse(spark, _sources(_tables(spark, tables_dir)), root, as_of)


def published_reports(spark: SparkSession, tables_dir: str, as_of: dt.date = EXPORT_DAY,
                      root: str | None = None) -> DataFrame:
    """The eight standard reports as one table of figures, all read from the
    newest run published under ``root``; without ``root``, a run is published first."""
    if root is None:
        root = new_work_dir(spark, "warehouse")
        warehouse_refresh(spark, tables_dir, as_of, root)
    return published.published_reports(Warehouse(spark, root), as_of)


# Plan and status changes -------------------------------------------------

FIRST_MONTH, LAST_MONTH = dt.date(2025, 10, 1), dt.date(2026, 7, 1)


def _history(t: SourceTables) -> DataFrame:
    return history.subscription_history(t.subscriptions, t.subscription_changes)


def subscription_history_build(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The periods in which each subscription's plan and status stayed the
    same, written to the warehouse under ``root``."""
    wh = Warehouse(spark, root or new_work_dir(spark, "warehouse"))
    return wh.replace_table("subscription_history", _history(_tables(spark, tables_dir)))


def recurring_revenue_bridge(spark: SparkSession, tables_dir: str, first_month: dt.date = FIRST_MONTH,
                             last_month: dt.date = LAST_MONTH) -> DataFrame:
    """New, returned, expanded, contracted and lost recurring revenue per month."""
    t = _tables(spark, tables_dir)
    return history.recurring_revenue_bridge(_history(t), t.subscriptions, star.dim_plans(spark, t.plans),
                                            first_month, last_month)


def plan_mix_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly movement of paying subscriptions between plans."""
    t = _tables(spark, tables_dir)
    return history.plan_mix_shift(t.payments, t.subscriptions, t.subscription_changes)


def plan_change_settlement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The yearly invoice for charges at the price of a plan since changed."""
    t = _tables(spark, tables_dir)
    return history.plan_change_settlement(t.payments, t.subscriptions, t.subscription_changes,
                                          star.dim_plans(spark, t.plans))


# Persons -----------------------------------------------------------------

def linked_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The person behind each account, by shared e-mail addresses."""
    return people.linked_accounts(_tables(spark, tables_dir).users)


def customer_periods_build(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The periods in which each person was a customer, written to the
    warehouse under ``root``."""
    t = _tables(spark, tables_dir)
    wh = Warehouse(spark, root or new_work_dir(spark, "warehouse"))
    periods = people.customer_periods(people.linked_accounts(t.users), t.subscriptions, _history(t))
    return wh.replace_table("customer_periods", periods)


# Charge review and customer value ----------------------------------------

def missed_charges(spark: SparkSession, tables_dir: str, last_day: dt.date = EXPORT_DAY - dt.timedelta(days=1)) -> DataFrame:
    """Charges that were due but never attempted."""
    t = _tables(spark, tables_dir)
    return charge_review.missed_charges(t.subscriptions, t.payments, star.dim_plans(spark, t.plans), last_day)


def charges_after_cancellation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collected renewals that fell due after the customer asked to leave."""
    t = _tables(spark, tables_dir)
    return charge_review.charges_after_cancellation(t.payments, t.subscriptions, t.cancellations)


def channel_value_matured(spark: SparkSession, tables_dir: str, days: int = 90) -> DataFrame:
    """Early net revenue per acquired user, by signup month and channel."""
    t = _tables(spark, tables_dir)
    return value.channel_value_matured(t.users, t.subscriptions, t.payments, days)


def plan_lifetime_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected net revenue of a subscription by age, per plan."""
    t = _tables(spark, tables_dir)
    return value.plan_lifetime_value(t.payments, t.subscriptions)


def revenue_recognition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue billed, earned and deferred per month and plan."""
    t = _tables(spark, tables_dir)
    return value.revenue_recognition(t.payments, t.subscriptions)


def revenue_forecast(spark: SparkSession, tables_dir: str, origin: dt.date = FORECAST_ORIGIN) -> DataFrame:
    """Each plan's daily net revenue in the 30 days after ``origin``, forecast from what was known then."""
    t = _tables(spark, tables_dir)
    return forecast.revenue_forecast(t.payments, t.subscriptions, t.cancellations, origin)


def revenue_revision_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every value that the daily refreshes showed for each day's revenue."""
    t = _tables(spark, tables_dir)
    return value.revenue_revision_history(t.payments, t.subscriptions)


# Streams -----------------------------------------------------------------

def _stream_path(tables_dir: str, name: str) -> str:
    # The braces make the path a pattern, which matches a table stored as one file and one stored as a folder.
    return f"{tables_dir}/{{{name}}}.parquet"


def _stream_of(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return stream_marts.file_stream(spark, _stream_path(tables_dir, name), name)


def streaming_mrr_daily(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """The daily revenue mart kept from the payments stream (run until the
    stream has delivered what is available)."""
    t = _tables(spark, tables_dir)
    state_dir = state_dir or new_work_dir(spark, "stream-mrr-daily")
    q = stream_marts.start_mrr_daily(spark, _stream_of(spark, tables_dir, "payments"),
                                     t.subscriptions, state_dir)
    q.awaitTermination()
    return stream_marts.read_mrr_daily(spark, state_dir)


def streaming_revenue_by_country(spark: SparkSession, tables_dir: str,
                                 state_dir: str | None = None) -> DataFrame:
    """The country mart kept from the payments stream."""
    t = _tables(spark, tables_dir)
    state_dir = state_dir or new_work_dir(spark, "stream-country")
    q = stream_marts.start_revenue_by_country(spark, _stream_of(spark, tables_dir, "payments"),
                                              t.subscriptions, t.users, state_dir)
    q.awaitTermination()
    return stream_marts.read_revenue_by_country(spark, state_dir)


def streaming_daily_activity(spark: SparkSession, tables_dir: str,
                             state_dir: str | None = None) -> DataFrame:
    """Daily activity counts kept from the users, subscriptions and
    payments streams."""
    state_dir = state_dir or new_work_dir(spark, "stream-activity")
    q = stream_marts.start_daily_activity(
        spark, _stream_of(spark, tables_dir, "users"), _stream_of(spark, tables_dir, "subscriptions"),
        _stream_of(spark, tables_dir, "payments"), state_dir)
    q.awaitTermination()
    return stream_marts.read_daily_activity(spark, state_dir)


def streaming_charge_outcome_ingest(spark: SparkSession, tables_dir: str, now: dt.datetime = INGEST_TIME,
                                    state_dir: str | None = None) -> DataFrame:
    """Payments appended from the processor outcome stream."""
    t = _tables(spark, tables_dir)
    state_dir = state_dir or new_work_dir(spark, "stream-ingest")
    for query in stream_ingest.start_charge_outcome_ingest(
            spark, _stream_of(spark, tables_dir, "charge_outcomes"), t.payments, state_dir, now):
        query.awaitTermination()
    return stream_ingest.read_ingested(spark, state_dir)


def incremental_mrr_daily(spark: SparkSession, tables_dir: str, state_dir: str) -> DataFrame:
    """The daily revenue mart kept under ``state_dir``, refreshed from the
    payments files that arrived since the last run; run it after every load."""
    return incremental.refresh_mrr_daily(spark, _stream_path(tables_dir, "payments"),
                                         _tables(spark, tables_dir).subscriptions, state_dir)


# Approximate marts -------------------------------------------------------

def approx_paying_subscriptions_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily revenue mart with estimated paying subscriptions."""
    t = _tables(spark, tables_dir)
    return approx.approx_mrr_daily(t.payments, t.subscriptions)


def approx_country_active_subscriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country mart with estimated active subscriptions."""
    t = _tables(spark, tables_dir)
    return approx.approx_revenue_by_country(t.payments, t.subscriptions, t.users)


def approx_subscription_days_quantiles(spark: SparkSession, tables_dir: str,
                                       as_of: dt.date = EXPORT_DAY) -> DataFrame:
    """Approximate lifetime percentiles per plan."""
    return approx.approx_subscription_days_quantiles(_tables(spark, tables_dir).subscriptions, as_of)


def early_churn_risk_model(spark: SparkSession, tables_dir: str, horizon: int = 30) -> DataFrame:
    """Early-churn probability of each subscription too young to judge,
    learned from the matured ones."""
    t = _tables(spark, tables_dir)
    return risk_model.early_churn_risk(t.subscriptions, t.users, t.payments,
                                       star.dim_plans(spark, t.plans), horizon,
                                       cancellations=t.cancellations)
