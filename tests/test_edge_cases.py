"""Expected results on the hand-built edge fixture."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from recurwise import schemas
from recurwise.operators import billing, cohorts, maintenance, marts, quality, reports, star
from tests.edge_fixture import AS_OF, d, frames
from tests.helpers import collect, normalise, same_rows


@pytest.fixture(scope="module")
def edge(spark):
    return frames(spark)


@pytest.fixture(scope="module")
def prices(spark):
    return star.dim_plans(spark, None)


def test_subscription_days(edge):
    _, subs, _ = edge
    got = star.fact_subscriptions(subs, AS_OF).orderBy("subscription_id").select("subscription_days")
    assert [r[0] for r in got.collect()] == [30, 31, 56, 30, 8, 8, 7]


def test_mrr_daily(edge):
    _, subs, pays = edge
    want = [(d(4, 27), "Basic", 1, 29000, 29000.0), (d(5, 26), "Pro", 1, 79000, 79000.0),
            (d(5, 31), "Enterprise", 1, -149000, -149000.0), (d(6, 26), "Pro", 1, 79000, 79000.0),
            (d(6, 27), "Pro", 1, 79000, 79000.0), (d(7, 18), "Basic", 1, 29000, 29000.0),
            (d(7, 19), "Basic", 1, 0, 0.0), (d(7, 26), "Pro", 1, 79000, 79000.0)]
    assert same_rows(collect(marts.mart_mrr_daily(pays, subs)), want)


def test_churn_monthly_and_report_order(edge):
    _, subs, _ = edge
    want = [(d(7, 1), "Basic", 2, 0, 0.0), (d(6, 1), "Pro", 2, 1, 50.0),
            (d(5, 1), "Enterprise", 1, 0, 0.0), (d(4, 1), "Basic", 1, 1, 100.0),
            (d(4, 1), "Pro", 1, 1, 100.0)]
    got = collect(reports.monthly_churn_report(marts.mart_churn_monthly(subs)))
    assert normalise(got) == normalise(want)


def test_revenue_by_country_and_report_order(edge):
    users, subs, pays = edge
    want = [(None, d(7, 1), 79000, 1), ("US", d(7, 1), 29000, 1), ("DE", d(6, 1), 79000, 1),
            (None, d(6, 1), 79000, 1), ("US", d(5, 1), 79000, 1), ("KR", d(5, 1), -149000, 1),
            ("KR", d(4, 1), 29000, 1)]
    got = collect(reports.country_revenue_report(marts.mart_revenue_by_country(pays, subs, users)))
    assert same_rows(got, want)
    assert [r[1] for r in got] == [r[1] for r in want]
    assert [r[2] for r in got] == sorted([r[2] for r in got[:2]], reverse=True) + [r[2] for r in got[2:]]


def test_user_cohort_and_channel_acquisition(edge):
    users, _, _ = edge
    cohort = marts.mart_user_cohort(users, AS_OF)
    want = [(d(4, 1), "Organic", 2, 0, 1), (d(5, 1), "Referral", 1, 0, 1),
            (d(6, 1), "Facebook", 3, 2, 3), (d(7, 1), "Organic", 1, 1, 1)]
    assert same_rows(collect(cohort), want)
    acq = collect(reports.channel_acquisition(cohort))
    assert [r[4] for r in acq] == [100.0, 66.7, 0.0, 0.0]


def test_recent_daily_revenue(edge):
    _, subs, pays = edge
    got = collect(reports.recent_daily_revenue(marts.mart_mrr_daily(pays, subs), AS_OF))
    assert normalise(got) == normalise([(d(7, 26), 79000, 1), (d(7, 19), 0, 1)])


def test_revenue_by_plan(edge):
    _, subs, pays = edge
    got = collect(reports.revenue_by_plan(marts.mart_mrr_daily(pays, subs)))
    assert [r[:2] for r in got] == [("Pro", 316000), ("Basic", 58000), ("Enterprise", -149000)]
    assert got[1][2] == pytest.approx(58000 / 3)


def test_lifetime_refund_rate_first_vs_renewal(edge):
    _, subs, pays = edge
    assert same_rows(collect(reports.subscription_lifetime(subs, AS_OF)),
                     [("Basic", 15.0, 3), ("Pro", 23.0, 3), ("Enterprise", 56.0, 1)])
    assert same_rows(collect(reports.refund_rate(pays, subs)),
                     [("Basic", 4, 1, 25.0), ("Pro", 5, 0, 0.0), ("Enterprise", 1, 1, 100.0)])
    assert same_rows(collect(reports.first_vs_renewal_revenue(pays)),
                     [("First Payment", 146000, 8), ("Renewal Payment", 79000, 1)])


def test_early_churn(edge):
    _, subs, _ = edge
    assert same_rows(collect(cohorts.early_churn_naive(subs)),
                     [(d(4, 1), 2, 1, 50.0), (d(5, 1), 1, 0, 0.0), (d(6, 1), 2, 1, 50.0),
                      (d(7, 1), 2, 0, 0.0)])
    assert same_rows(collect(cohorts.early_churn_matured(subs)),
                     [(d(4, 1), 2, 1, 50.0), (d(5, 1), 1, 0, 0.0), (d(6, 1), 1, 0, 0.0)])
    comp = {r[0]: r for r in collect(cohorts.early_churn_comparison(subs))}
    assert comp[d(7, 1)][2] == 0 and comp[d(7, 1)][6] is None
    ends = dict(collect(cohorts.observation_end(subs, AS_OF)))
    assert ends == {"max_created_at": d(7, 26), "max_start_date": d(7, 19), "current_date": AS_OF}
    at_risk = sorted(r[0] for r in collect(cohorts.at_risk_subscriptions(subs)))
    assert at_risk == [10, 11, 12, 13]


def test_survival_curve_steps(edge):
    _, subs, _ = edge
    curve = {(r[0], r[1]): r for r in collect(cohorts.retention_survival_curve(subs))}
    # April cohort: 10 cancels on day 30, 11 on day 31; both at risk on day 30.
    assert curve[(d(4, 1), 30)][2:] == (2, 1, 0.5)
    assert curve[(d(4, 1), 31)][2:] == (1, 1, 0.0)
    assert (d(4, 1), 32) not in curve


def test_billing_operators(spark, edge, prices):
    _, subs, _ = edge
    assert sorted(r[0] for r in collect(billing.cancellation_eligible(subs, d(7, 26)))) == [12, 13]
    assert sorted(r[0] for r in collect(billing.cancellation_eligible(subs, d(7, 25)))) == [12]
    assert collect(billing.first_charges(subs, prices, d(7, 18))) == [(15, 29000, d(7, 18))]
    assert collect(billing.renewals_due(subs, prices, d(7, 26))) == [(13, 79000, d(7, 26))]
    assert collect(billing.renewals_due(subs, prices, d(6, 30))) == []
    assert collect(billing.renewals_due(subs, prices, d(7, 31))) == [(12, 149000, d(7, 31))]
    sched = collect(billing.billing_schedule(subs, prices, d(4, 26), d(7, 26)))
    assert sum(r[2] for r in sched) == 631000
    renewals = sorted((r[0], r[1]) for r in sched if r[3] == "renewal")
    assert renewals == [(11, d(5, 26)), (13, d(7, 26))]
    assert len([r for r in sched if r[3] == "first"]) == 7


def test_cancel_then_renew(spark, edge, prices):
    _, subs, _ = edge
    req = spark.createDataFrame([(1, 13, d(7, 26), dt.datetime(2026, 7, 25), "price")], schemas.CANCELLATIONS)
    after = maintenance.apply_cancellations(subs, req)
    assert collect(billing.renewals_due(after, prices, d(7, 26))) == []
    row = after.where(F.col("subscription_id") == 13).first()
    assert (row["status"], row["cancelled_at"]) == ("cancelled", d(7, 26))


def test_unpriced_plan_fails_the_job(spark, edge):
    _, subs, _ = edge
    partial = spark.createDataFrame([("Basic", 29000)], schemas.PLANS)
    with pytest.raises(Exception, match="no price for plan"):
        billing.first_charges(subs, partial, d(6, 26)).collect()


def test_daily_activity(edge):
    users, subs, pays = edge
    rows = {r[0]: r[1:] for r in collect(billing.daily_activity(users, subs, pays))}
    assert rows[d(5, 27)] == (0, 0, 2, 0)
    assert rows[d(7, 19)] == (0, 1, 0, 2)


def test_constraint_violations(spark, edge):
    users, subs, pays = edge
    clean = {r[:3]: r[3] for r in collect(quality.constraint_violations(
        {"users": users, "subscriptions": subs, "payments": pays}))}
    assert len(clean) == 17 and set(clean.values()) == {0}
    # Made-up broken rows: a repeated key, a null email, an over-long country and an unknown parent.
    bad_users = users.unionByName(spark.createDataFrame(
        [(1, None, "Republic of K", "Organic", d(4, 27), None)], schemas.USERS))
    bad_pays = pays.unionByName(spark.createDataFrame(
        [(111, 99, 1, d(7, 1), "success", False, None)], schemas.PAYMENTS))
    got = {r[:3]: r[3] for r in collect(quality.constraint_violations(
        {"users": bad_users, "subscriptions": subs, "payments": bad_pays}))}
    assert got[("users", "user_id", "primary_key")] == 2
    assert got[("users", "email", "not_null")] == 1
    assert got[("users", "country", "max_length")] == 1
    assert got[("payments", "subscription_id", "foreign_key")] == 1
    assert sum(got.values()) == 5
