"""Checks, reports and stored results against rows worked out by hand. All rows are made up for the tests."""

import datetime as dt

import pytest

from recurwise import jobs, schemas
from recurwise.operators import quality, reports
from recurwise.plans import ingest, validation
from recurwise.sources.warehouse import Warehouse
from tests.helpers import collect, same_rows

NOON = dt.datetime(2026, 7, 1, 12)


def day(n: int) -> dt.date:
    return dt.date(2026, 7, n)


@pytest.fixture(scope="module")
def users(spark):
    rows = [(1, "a@example.com", "KR", "Organic", day(1), NOON), (1, "a@example.com", "US", "Organic", day(1), NOON),
            (2, "b@example.com", "US", "Organic", day(1), NOON), (2, "b@example.com", "US", "Organic", day(1), NOON),
            (3, None, "US", "Organic", day(1), NOON)]
    return spark.createDataFrame(rows, schemas.USERS)


@pytest.fixture(scope="module")
def subscriptions(spark):
    rows = [(10, 1, "Basic", day(1), "active", None, NOON), (11, 9, "Gold", day(2), "active", day(5), NOON),
            (12, None, "Basic", day(3), "cancelled", None, NOON), (13, 2, "Basic", day(4), None, day(3), NOON)]
    return spark.createDataFrame(rows, schemas.SUBSCRIPTIONS)


@pytest.fixture(scope="module")
def payments(spark):
    rows = [(100, 10, 5, day(1), "failed", False, NOON), (101, 10, 5, day(1), "success", False, NOON),
            (102, 10, 5, day(8), "failed", False, NOON), (103, 10, 6, day(10), "success", False, NOON),
            (104, 11, 7, day(2), "failed", False, NOON), (104, 11, 7, day(2), "failed", False, NOON),
            (105, 99, 5, day(1), "success", False, dt.datetime(2026, 7, 4)), (106, None, 5, day(1), "success", True, None)]
    return spark.createDataFrame(rows, schemas.PAYMENTS)


@pytest.fixture(scope="module")
def prices(spark):
    return spark.createDataFrame([("Basic", 5)], schemas.PLANS)


def test_orphans(users, subscriptions, payments):
    assert same_rows(collect(quality.orphan_payments(payments, subscriptions).select("payment_id", "reason")),
                     [(105, "unknown_subscription"), (106, "null_subscription")])
    assert same_rows(collect(quality.orphan_subscriptions(subscriptions, users).select("subscription_id", "reason")),
                     [(11, "unknown_user"), (12, "null_user")])


def test_user_versions_and_repeated_payments(users, payments):
    assert collect(quality.conflicting_user_versions(users)) == [(1, 2, 2)]
    assert collect(quality.duplicate_payment_rows(payments)) == [(104, 2, 1, 0)]


def test_status_conflicts(subscriptions):
    got = collect(quality.status_cancellation_conflicts(subscriptions).select("subscription_id", "problem"))
    assert same_rows(got, [(11, "active_with_date"), (12, "cancelled_without_date"), (13, "status_missing"), (13, "cancelled_before_start")])


def test_prices(subscriptions, payments, prices):
    assert collect(quality.unknown_plan_subscriptions(subscriptions, prices)) == [(11, "Gold")]
    assert same_rows(collect(quality.price_mismatch_payments(payments, subscriptions, prices)),
                     [(103, 10, "Basic", 6, 5), (104, 11, "Gold", 7, None), (104, 11, "Gold", 7, None)])


def test_late_payments(payments):
    assert (105, 3) in collect(quality.late_arriving_payments(payments).select("payment_id", "lag_days"))


def test_pending_cancellations(spark, subscriptions):
    requests = [(1, 10, day(9), NOON, None), (2, 10, day(7), NOON, None), (2, 10, day(7), NOON, None), (3, 11, day(5), NOON, None), (4, 98, day(5), NOON, None)]
    got = quality.pending_cancellation_requests(spark.createDataFrame(requests, schemas.CANCELLATIONS), subscriptions)
    assert collect(got) == [(10, "active", None, day(7), 2)]


def test_a_success_on_the_day_of_the_failure_settles_it(payments, subscriptions):
    got = collect(reports.payment_failure_recovery(payments, subscriptions))
    assert same_rows(got, [(day(1), "Basic", 4, 2, 50.0, 2, 2, 100.0), (day(1), "Gold", 2, 2, 100.0, 1, 0, 0.0)])
    exposure = {r[0].day: r[1:] for r in collect(reports.dunning_exposure(payments))}
    assert exposure[1] == (0, 0) and exposure[2] == (1, 7) and exposure[8] == (2, 12) and exposure[10] == (1, 7)


def test_quarantine_sets_broken_rows_aside_and_passes_the_others(spark, users, subscriptions, payments, tmp_path):
    listing, clean = validation.quarantine_sources(spark, {"users": users, "subscriptions": subscriptions, "payments": payments}, str(tmp_path))
    assert ("payments", 104, "payment_id", "primary_key", 2) in collect(listing)
    assert sorted(r[0] for r in clean["payments"].select("payment_id").collect()) == [100, 101, 102, 103, 106]
    assert clean["payments"].columns == payments.columns
    aside = spark.read.parquet(f"{tmp_path}/run=*/payments")
    assert sorted(r[0] for r in aside.select("payment_id").collect()) == [104, 104, 105]


def test_loaded_charges_follow_the_payments_once(spark, payments, tmp_path):
    charges = spark.createDataFrame([("c1", 10, 5, "2026-07-20", "success", NOON), ("c2", 10, 5, "2026-07-20", " ?", NOON)], schemas.CHARGE_OUTCOMES)
    for run in ("1", "2"):
        ingest.ingest_charge_outcomes(spark, charges, payments, NOON, str(tmp_path), run)
    got = [r[0] for r in ingest.payments_with_loads(spark, payments, str(tmp_path)).select("payment_id").collect()]
    assert sorted(got) == [100, 101, 102, 103, 104, 104, 105, 106, 107]


def test_build_steps_and_reports_share_published_tables(spark, data_root, tmp_path):
    tables, root = f"{data_root}/sf0.001", str(tmp_path)
    with pytest.raises(ValueError, match="no mart_mrr_daily"):
        jobs.revenue_by_plan(spark, tables, root=root)
    star_counts = collect(jobs.star_schema_build(spark, tables, root=root))
    assert {name for name, _ in star_counts} == {"dim_users", "dim_plans", "fact_subscriptions", "fact_payments"}
    assert same_rows(collect(jobs.marts_build(spark, tables, root=root)), collect(jobs.marts_build(spark, tables)))
    published = {t for r in Warehouse(spark, root).published_runs().collect() for t in r["tables"]}
    assert not any(t.startswith("raw_") for t in published)
    for report in (jobs.recent_daily_revenue, jobs.revenue_by_plan, jobs.monthly_churn_report, jobs.country_revenue_report, jobs.channel_acquisition):
        assert same_rows(collect(report(spark, "no such folder", root=root)), collect(report(spark, tables)))
