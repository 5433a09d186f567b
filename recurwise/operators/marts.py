"""The four marts: daily revenue, start-month churn, revenue by country and
signup cohorts.

The payment marts never shuffle raw payment rows by subscription: payments
are first reduced to one row per (day or month, subscription) with partial
aggregation on the map side, so a partner subscription billed thousands of
times a day becomes one row per day before any exchange. Because each
subscription has one plan and one owner, the distinct count of paying
subscriptions then becomes a plain row count, with no distinct aggregation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recurwise.functions import days_between, month_start, net_amount, pct_half_up
from recurwise.operators.star import dim_users


def successful_payments(payments: DataFrame) -> DataFrame:
    """Payments with status exactly 'success' (refunds included) and a
    subscription id, with their signed ``net_amount``."""
    return (payments
            .where((F.col("status") == "success") & F.col("subscription_id").isNotNull())
            .select("subscription_id", "payment_date", net_amount().alias("net_amount")))


def paid_per_subscription(payments: DataFrame, period: str = "day") -> DataFrame:
    """Successful payments reduced to one row per (period, subscription):
    ``net`` = summed net amount and ``rows`` = payment rows, repeats counted.

    ``period`` is 'day' (column ``date``) or 'month' (column ``month``).
    """
    ok = successful_payments(payments)
    key = (F.col("payment_date").alias("date") if period == "day"
           else month_start("payment_date").alias("month"))
    return (ok.groupBy(key, "subscription_id")
            .agg(F.sum("net_amount").alias("net"), F.count(F.lit(1)).alias("rows")))


def monthly_from_daily(daily: DataFrame) -> DataFrame:
    """(date, subscription) totals rolled up to (month, subscription)."""
    return (daily.groupBy(month_start("date").alias("month"), "subscription_id")
            .agg(F.sum("net").alias("net"), F.sum("rows").alias("rows")))


def mart_mrr_daily(payments: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Daily net cash per plan from successful payments.

    Not a recurring-revenue normalisation: ``daily_revenue`` is the net cash
    of the day (refunds negative), ``paying_subscriptions`` the distinct
    subscriptions paid that day (refunded ones count as paying) and ``arpu``
    the mean net amount per payment row. Null or unknown subscription ids
    drop out at the join; the plan comes from the subscription, never from
    the payment. Days without payments have no row.
    """
    return mrr_from_paid(paid_per_subscription(payments, "day"), subscriptions)


def mrr_from_paid(daily: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """The daily mart from (date, subscription) totals."""
    plans = subscriptions.select("subscription_id", "plan_type")
    return (daily.join(plans, "subscription_id")
            .groupBy("date", "plan_type")
            .agg(F.count(F.lit(1)).alias("paying_subscriptions"),
                 F.sum("net").alias("daily_revenue"),
                 (F.sum("net") / F.sum("rows")).alias("arpu")))


def mart_churn_monthly(subscriptions: DataFrame) -> DataFrame:
    """Lifetime churn of each start-month cohort per plan.

    Not the cancellations that happened in a month: ``churned_subscriptions``
    counts the cohort's subscriptions that have a cancellation date at all,
    whenever it falls; ``status`` is not consulted.
    """
    return (subscriptions
            .groupBy(month_start("start_date").alias("month"), "plan_type")
            .agg(F.count(F.lit(1)).alias("new_subscriptions"),
                 F.count_if(F.col("cancelled_at").isNotNull()).alias("churned_subscriptions"))
            .withColumn("churn_rate_pct",
                        pct_half_up("churned_subscriptions", "new_subscriptions", 2)))


def user_countries(users: DataFrame, users_distinct: bool = False) -> DataFrame:
    """(user_id, country, versions): how many distinct whole user rows carry
    each country, so joins can weight by version without repeating rows."""
    dim = users if users_distinct else dim_users(users)
    return dim.groupBy("user_id", "country").agg(F.count(F.lit(1)).alias("versions"))


def mart_revenue_by_country(payments: DataFrame, subscriptions: DataFrame,
                            users: DataFrame) -> DataFrame:
    """Monthly net revenue and paying subscriptions by the owner's country.

    Payments reach a country through subscription and user joins, so null or
    unknown ids drop out at either join, and a user with two distinct
    versions counts its revenue twice (once per version, as the star schema
    join does). Country text is taken as stored; null is its own group.
    ``active_subscriptions`` means subscriptions with a successful payment
    in the month.
    """
    return country_from_paid(paid_per_subscription(payments, "month"), subscriptions, users)


def country_from_paid(monthly: DataFrame, subscriptions: DataFrame, users: DataFrame,
                      users_distinct: bool = False) -> DataFrame:
    """The country mart from (month, subscription) totals; ``users`` may be
    the user dimension already (``users_distinct``).

    Totals are rolled up per (owner, month) before the user join, so an
    owner of many subscriptions meets the user versions as one row per
    month. A subscription has one owner, so summing the owners' counts of
    paying subscriptions per country is the exact distinct count.
    """
    owners = subscriptions.select("subscription_id", "user_id")
    per_user = (monthly.join(owners, "subscription_id")
                .groupBy("user_id", "month")
                .agg(F.sum("net").alias("net"), F.count(F.lit(1)).alias("subs")))
    return (per_user.join(user_countries(users, users_distinct), "user_id")
            .groupBy("country", "month")
            .agg(F.sum(F.col("net") * F.col("versions")).alias("revenue"),
                 F.sum("subs").alias("active_subscriptions")))


def mart_user_cohort(users: DataFrame, as_of: dt.date, users_distinct: bool = False) -> DataFrame:
    """Users per signup month and channel, with counts of distinct users who
    signed up at most 30 and 90 days before ``as_of``.

    ``d30_active`` and ``d90_active`` measure signup recency, not activity:
    old months always show 0 and signups after ``as_of`` count.
    ``total_users`` counts user rows of the dimension, so a user with two
    versions counts twice. Users are first reduced per (month, channel,
    user), so both distinct counts come from one pass with no Expand.
    """
    age = days_between(F.lit(as_of), "signup_date")
    dim = users if users_distinct else dim_users(users)
    per_user = (dim
                .groupBy(month_start("signup_date").alias("signup_month"),
                         "marketing_channel", "user_id")
                .agg(F.count(F.lit(1)).alias("n"),
                     F.max((age <= 30).cast("int")).alias("r30"),
                     F.max((age <= 90).cast("int")).alias("r90")))
    return (per_user.groupBy("signup_month", "marketing_channel")
            .agg(F.sum("n").cast("long").alias("total_users"),
                 F.sum("r30").cast("long").alias("d30_active"),
                 F.sum("r90").cast("long").alias("d90_active")))


MART_MRR_DAILY_SQL = """
SELECT p.payment_date AS date, s.plan_type,
       COUNT(DISTINCT p.subscription_id) AS paying_subscriptions,
       CAST(SUM(CASE WHEN p.refund_flag THEN -p.amount ELSE p.amount END) AS BIGINT) AS daily_revenue,
       AVG(CASE WHEN p.refund_flag THEN -p.amount ELSE p.amount END) AS arpu
FROM payments p JOIN subscriptions s ON p.subscription_id = s.subscription_id
WHERE p.status = 'success'
GROUP BY p.payment_date, s.plan_type
"""

MART_CHURN_MONTHLY_SQL = """
SELECT CAST(date_trunc('month', start_date) AS DATE) AS month, plan_type,
       COUNT(*) AS new_subscriptions,
       CAST(count_if(cancelled_at IS NOT NULL) AS BIGINT) AS churned_subscriptions,
       ((20000 * count_if(cancelled_at IS NOT NULL) + COUNT(*)) // (2 * COUNT(*))) / 100.0
           AS churn_rate_pct
FROM subscriptions
GROUP BY 1, 2
"""

MART_REVENUE_BY_COUNTRY_SQL = """
WITH dim_users AS (
  SELECT DISTINCT user_id, email, country, marketing_channel, signup_date FROM users)
SELECT u.country, CAST(date_trunc('month', p.payment_date) AS DATE) AS month,
       CAST(SUM(CASE WHEN p.refund_flag THEN -p.amount ELSE p.amount END) AS BIGINT) AS revenue,
       COUNT(DISTINCT p.subscription_id) AS active_subscriptions
FROM payments p
JOIN subscriptions s ON p.subscription_id = s.subscription_id
JOIN dim_users u ON s.user_id = u.user_id
WHERE p.status = 'success'
GROUP BY 1, 2
"""

MART_USER_COHORT_SQL = """
WITH dim_users AS (
  SELECT DISTINCT user_id, email, country, marketing_channel, signup_date FROM users)
SELECT CAST(date_trunc('month', signup_date) AS DATE) AS signup_month, marketing_channel,
       COUNT(*) AS total_users,
       COUNT(DISTINCT CASE WHEN DATE '2026-07-27' - signup_date <= 30 THEN user_id END) AS d30_active,
       COUNT(DISTINCT CASE WHEN DATE '2026-07-27' - signup_date <= 90 THEN user_id END) AS d90_active
FROM dim_users
GROUP BY 1, 2
"""
