"""The standard revenue and churn reports, read from the marts and facts.

Sorted reports put ties in a fixed order and nulls where a SQL warehouse
would (largest), so the row order is reproducible.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recurwise.functions import days_between, month_start, net_amount, pct_half_up, ratio_half_up
from recurwise.operators import marts


def recent_daily_revenue(mrr_daily: DataFrame, as_of: dt.date, days: int = 7) -> DataFrame:
    """Net revenue and paying subscriptions per day from ``as_of - days`` on,
    newest first.

    The window has no upper bound and includes its first day, so "the last
    7 days" spans eight dates. ``total_subs`` sums the per-plan distinct
    counts, which is exact because a subscription has one plan.
    """
    return (mrr_daily.where(F.col("date") >= F.date_sub(F.lit(as_of), days))
            .groupBy("date")
            .agg(F.sum("daily_revenue").alias("total_revenue"),
                 F.sum("paying_subscriptions").alias("total_subs"))
            .orderBy(F.col("date").desc()))


def revenue_by_plan(mrr_daily: DataFrame) -> DataFrame:
    """All-time net revenue per plan, highest first, with ``avg_arpu``: the
    plain mean of the daily means, each day weighted equally whatever its
    number of payments."""
    return (mrr_daily.groupBy("plan_type")
            .agg(F.sum("daily_revenue").alias("total_revenue"),
                 F.avg("arpu").alias("avg_arpu"))
            .orderBy(F.col("total_revenue").desc(), F.col("plan_type").asc_nulls_last()))


def monthly_churn_report(churn_monthly: DataFrame) -> DataFrame:
    """The start-month churn mart, newest month first, plans alphabetical."""
    return (churn_monthly
            .select("month", "plan_type", "new_subscriptions",
                    "churned_subscriptions", "churn_rate_pct")
            .orderBy(F.col("month").desc_nulls_first(), F.col("plan_type").asc_nulls_last()))


def country_revenue_report(revenue_by_country: DataFrame) -> DataFrame:
    """Revenue by country and month, newest month first, then largest
    revenue, then country with null last."""
    return (revenue_by_country
            .select("country", "month", "revenue", "active_subscriptions")
            .orderBy(F.col("month").desc_nulls_first(), F.col("revenue").desc_nulls_first(),
                     F.col("country").asc_nulls_last()))


def channel_acquisition(user_cohort: DataFrame) -> DataFrame:
    """Users per signup month and channel with ``d30_retention_pct``.

    The name is historical: it is the share of the month's users who signed
    up within 30 days of the run date, so it measures recency, and old
    months show 0.
    """
    return (user_cohort
            .select("signup_month", "marketing_channel", "total_users", "d30_active",
                    pct_half_up("d30_active", "total_users", 1).alias("d30_retention_pct"))
            .orderBy(F.col("signup_month").desc_nulls_first(),
                     F.col("total_users").desc_nulls_first(),
                     F.col("marketing_channel").asc_nulls_last()))


def subscription_lifetime(subscriptions: DataFrame, as_of: dt.date) -> DataFrame:
    """Mean subscription length in days per plan, to one decimal.

    Open subscriptions count up to ``as_of`` and closed ones to their
    cancellation, so young plans look short. Negative lengths are kept.
    """
    length = days_between(F.coalesce(F.col("cancelled_at"), F.lit(as_of)), "start_date")
    return (subscriptions.groupBy("plan_type")
            .agg(F.sum(length).alias("__days"), F.count(F.lit(1)).alias("total_subs"))
            .select("plan_type", ratio_half_up("__days", "total_subs", 1).alias("avg_days"),
                    "total_subs"))


def refund_rate(payments: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Payments, refunded payments and refund rate per plan.

    The denominator counts every payment row of any status, failures and
    repeats included. Payments are counted per subscription before the plan
    join, so a heavily billed subscription crosses the shuffle as one row.
    """
    per_sub = (payments.where(F.col("subscription_id").isNotNull())
               .groupBy("subscription_id")
               .agg(F.count(F.lit(1)).alias("n"),
                    F.count_if(F.coalesce(F.col("refund_flag"), F.lit(False))).alias("r")))
    return (per_sub.join(subscriptions.select("subscription_id", "plan_type"), "subscription_id")
            .groupBy("plan_type")
            .agg(F.sum("n").alias("total_payments"), F.sum("r").alias("refunded_count"))
            .withColumn("refund_rate_pct", pct_half_up("refunded_count", "total_payments", 2)))


def first_vs_renewal_revenue(payments: DataFrame) -> DataFrame:
    """Successful net revenue split into first and renewal payments.

    "First" is a date, not a row: a successful payment is first when it
    falls on its subscription's earliest successful payment date, so
    same-day payments are all first, a refunded one can be first, and after
    a failed first charge the next success is first. Payments without a
    subscription id are left out; ids unknown to subscriptions still count.
    Payments are reduced per (subscription, day) before the window, so the
    window sees one row per billing day, never a hot subscription's rows.
    """
    per_day = (payments
               .where((F.col("status") == "success") & F.col("subscription_id").isNotNull())
               .groupBy("subscription_id", "payment_date")
               .agg(F.sum(net_amount()).alias("net"), F.count(F.lit(1)).alias("n")))
    first = F.min("payment_date").over(Window.partitionBy("subscription_id"))
    labelled = per_day.withColumn(
        "payment_type",
        F.when(F.col("payment_date") == first, F.lit("First Payment"))
        .otherwise(F.lit("Renewal Payment")))
    return (labelled.groupBy("payment_type")
            .agg(F.sum("net").alias("revenue"), F.sum("n").alias("payment_count")))


def cohort_revenue_retention(payments: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Net successful revenue of each start-month cohort per month since
    start, with the cohort's size and two retention shares.

    ``months_since_start`` counts calendar months from the cohort month to
    the payment month (negative for a payment dated before its start).
    ``paying_subscriptions`` are distinct subscriptions paid that month;
    ``subscription_retention_pct`` divides them by every subscription that
    started in the cohort month, and ``revenue_retention_pct`` divides the
    month's revenue by the cohort's revenue in month 0 (null when that is
    not positive). Payments are reduced per (month, subscription) before
    the join, and the per-cohort window spans one row per month.
    """
    monthly = marts.paid_per_subscription(payments, "month")
    starts = subscriptions.select("subscription_id", month_start("start_date").alias("cohort_month"))
    since = (F.year("month") * 12 + F.month("month")) - (F.year("cohort_month") * 12 + F.month("cohort_month"))
    per_month = (monthly.join(starts, "subscription_id")
                 .groupBy("cohort_month", since.alias("months_since_start"))
                 .agg(F.sum("net").alias("revenue"), F.count(F.lit(1)).alias("paying_subscriptions")))
    sizes = starts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_subscriptions"))
    month0 = F.max(F.when(F.col("months_since_start") == 0, F.col("revenue"))).over(
        Window.partitionBy("cohort_month"))
    return (per_month.join(sizes, "cohort_month")
            .withColumn("__base", month0)
            .select("cohort_month", F.col("months_since_start").cast("int").alias("months_since_start"),
                    "cohort_subscriptions", "paying_subscriptions", "revenue",
                    pct_half_up("paying_subscriptions", "cohort_subscriptions", 2)
                    .alias("subscription_retention_pct"),
                    F.when(F.col("__base") > 0, pct_half_up("revenue", "__base", 2))
                    .alias("revenue_retention_pct")))


def payment_failure_recovery(payments: DataFrame, subscriptions: DataFrame,
                             retry_days: int = 3) -> DataFrame:
    """Failed charges per plan and month, and how many were recovered.

    ``attempts`` counts payment rows of any non-null status and ``failed``
    those with status 'failed'. A failure day is a (subscription, day) with
    at least one failed charge; it is recovered when the subscription has a
    successful charge on that day or within ``retry_days`` days after it. As
    in ``dunning_exposure``, any success settles earlier failures, since
    payments don't say which charge a retry belongs to. Payments are first reduced per (subscription,
    day) and the look-ahead is a window per subscription ordered by day, so
    it spans one row per billing day and never pairs failures with
    successes.
    """
    per_day = (payments.where(F.col("subscription_id").isNotNull() & F.col("status").isNotNull())
               .groupBy("subscription_id", "payment_date")
               .agg(F.count(F.lit(1)).alias("attempts"),
                    F.count_if(F.col("status") == "failed").alias("failed"),
                    F.max((F.col("status") == "success").cast("int")).alias("paid")))
    day_number = F.datediff("payment_date", F.lit("1970-01-01").cast("date"))
    ahead = (Window.partitionBy("subscription_id").orderBy(day_number)
             .rangeBetween(0, retry_days))
    per_day = per_day.withColumn("recovered", F.coalesce(F.max("paid").over(ahead), F.lit(0)))
    plans = subscriptions.select("subscription_id", "plan_type")
    out = (per_day.join(plans, "subscription_id")
           .groupBy(month_start("payment_date").alias("month"), "plan_type")
           .agg(F.sum("attempts").alias("attempts"), F.sum("failed").alias("failed"),
                F.count_if(F.col("failed") > 0).alias("failure_days"),
                F.count_if((F.col("failed") > 0) & (F.col("recovered") > 0)).alias("recovered_days")))
    return out.select("month", "plan_type", "attempts", "failed",
                      pct_half_up("failed", "attempts", 2).alias("failure_rate_pct"),
                      "failure_days", "recovered_days",
                      pct_half_up("recovered_days", "failure_days", 2).alias("recovery_rate_pct"))


def dunning_exposure(payments: DataFrame) -> DataFrame:
    """Per day, the subscriptions in dunning and the amount at risk.

    A subscription is in dunning at the end of a day when its latest day
    with a failed charge and no successful one is later than its latest
    day with a successful charge. A spell starts on its first such failure
    day and ends on the next success; the amount at risk is the largest
    failed charge of the spell's first day. One row per day from the first
    to the last payment day (days without any spell show zeros).

    Payments are reduced per (subscription, day); spells come from windows
    per subscription over those rows (one per billing day), and the daily
    totals are a running sum of +/- spell events over the calendar, so no
    subscription is ever paired with every day.
    """
    ok = payments.where(F.col("subscription_id").isNotNull() & F.col("status").isin("success", "failed"))
    per_day = (ok.groupBy("subscription_id", "payment_date")
               .agg(F.max((F.col("status") == "success").cast("int")).alias("paid"),
                    F.max(F.when(F.col("status") == "failed", F.col("amount"))).alias("failed_amount")))
    fail_day = F.when((F.col("paid") == 0) & F.col("failed_amount").isNotNull(), F.col("payment_date"))
    success_day = F.when(F.col("paid") == 1, F.col("payment_date"))
    upto = (Window.partitionBy("subscription_id").orderBy("payment_date")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    by_day = Window.partitionBy("subscription_id").orderBy("payment_date")
    state = (per_day
             .withColumn("__last_fail", F.max(fail_day).over(upto))
             .withColumn("__last_paid", F.max(success_day).over(upto)))
    dunning = (F.col("__last_fail").isNotNull()
               & (F.col("__last_paid").isNull() | (F.col("__last_fail") > F.col("__last_paid"))))
    state = state.withColumn("__dunning", dunning)
    state = state.withColumn("__before", F.coalesce(F.lag("__dunning").over(by_day), F.lit(False)))
    starts = state.where(F.col("__dunning") & ~F.col("__before"))
    spell_amount = F.last(F.when(F.col("__dunning") & ~F.col("__before"), F.col("failed_amount")),
                          ignorenulls=True).over(upto)
    ends = (state.withColumn("__amount", spell_amount)
            .where(~F.col("__dunning") & F.col("__before")))
    events = (starts.select("payment_date", F.lit(1).alias("d_subs"), F.col("failed_amount").alias("d_amount"))
              .unionByName(ends.select("payment_date", F.lit(-1).alias("d_subs"),
                                       (-F.col("__amount")).alias("d_amount"))))
    daily = events.groupBy(F.col("payment_date").alias("date")).agg(
        F.sum("d_subs").alias("d_subs"), F.sum("d_amount").alias("d_amount"))
    span = ok.agg(F.min("payment_date").alias("lo"), F.max("payment_date").alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("date"))
    running = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (days.join(daily, "date", "left")
            .select("date",
                    F.coalesce(F.sum("d_subs").over(running), F.lit(0)).cast("long")
                    .alias("subscriptions_in_dunning"),
                    F.coalesce(F.sum("d_amount").over(running), F.lit(0)).cast("long")
                    .alias("amount_at_risk")))


RECENT_DAILY_REVENUE_SQL = """
SELECT date, CAST(SUM(daily_revenue) AS BIGINT) AS total_revenue,
       CAST(SUM(paying_subscriptions) AS BIGINT) AS total_subs
FROM (
  SELECT p.payment_date AS date, s.plan_type,
         COUNT(DISTINCT p.subscription_id) AS paying_subscriptions,
         SUM(CASE WHEN p.refund_flag THEN -p.amount ELSE p.amount END) AS daily_revenue
  FROM payments p JOIN subscriptions s ON p.subscription_id = s.subscription_id
  WHERE p.status = 'success'
  GROUP BY 1, 2) m
WHERE date >= DATE '2026-07-27' - INTERVAL 7 DAY
GROUP BY date
ORDER BY date DESC
"""

REVENUE_BY_PLAN_SQL = """
SELECT plan_type, CAST(SUM(daily_revenue) AS BIGINT) AS total_revenue, AVG(arpu) AS avg_arpu
FROM (
  SELECT p.payment_date AS date, s.plan_type,
         SUM(CASE WHEN p.refund_flag THEN -p.amount ELSE p.amount END) AS daily_revenue,
         AVG(CASE WHEN p.refund_flag THEN -p.amount ELSE p.amount END) AS arpu
  FROM payments p JOIN subscriptions s ON p.subscription_id = s.subscription_id
  WHERE p.status = 'success'
  GROUP BY 1, 2) m
GROUP BY plan_type
ORDER BY total_revenue DESC, plan_type
"""

MONTHLY_CHURN_REPORT_SQL = """
SELECT CAST(date_trunc('month', start_date) AS DATE) AS month, plan_type,
       COUNT(*) AS new_subscriptions,
       CAST(count_if(cancelled_at IS NOT NULL) AS BIGINT) AS churned_subscriptions,
       ((20000 * count_if(cancelled_at IS NOT NULL) + COUNT(*)) // (2 * COUNT(*))) / 100.0
           AS churn_rate_pct
FROM subscriptions
GROUP BY 1, 2
ORDER BY month DESC, plan_type
"""

COUNTRY_REVENUE_REPORT_SQL = """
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
ORDER BY month DESC, revenue DESC, country NULLS LAST
"""

CHANNEL_ACQUISITION_SQL = """
WITH dim_users AS (
  SELECT DISTINCT user_id, email, country, marketing_channel, signup_date FROM users),
cohort AS (
  SELECT CAST(date_trunc('month', signup_date) AS DATE) AS signup_month, marketing_channel,
         COUNT(*) AS total_users,
         COUNT(DISTINCT CASE WHEN DATE '2026-07-27' - signup_date <= 30 THEN user_id END) AS d30_active
  FROM dim_users GROUP BY 1, 2)
SELECT signup_month, marketing_channel, total_users, d30_active,
       ((2000 * d30_active + total_users) // (2 * total_users)) / 10.0 AS d30_retention_pct
FROM cohort
ORDER BY signup_month DESC, total_users DESC, marketing_channel NULLS LAST
"""

SUBSCRIPTION_LIFETIME_SQL = """
SELECT plan_type,
       sign(SUM(d)) * (((20 * abs(SUM(d)) + COUNT(*)) // (2 * COUNT(*))) / 10.0) AS avg_days,
       COUNT(*) AS total_subs
FROM (SELECT plan_type, COALESCE(cancelled_at, DATE '2026-07-27') - start_date AS d
      FROM subscriptions) s
GROUP BY plan_type
"""

REFUND_RATE_SQL = """
SELECT s.plan_type, COUNT(*) AS total_payments,
       CAST(count_if(COALESCE(p.refund_flag, false)) AS BIGINT) AS refunded_count,
       ((20000 * count_if(COALESCE(p.refund_flag, false)) + COUNT(*)) // (2 * COUNT(*))) / 100.0
           AS refund_rate_pct
FROM payments p JOIN subscriptions s ON p.subscription_id = s.subscription_id
GROUP BY s.plan_type
"""

COHORT_REVENUE_RETENTION_SQL = """
WITH m AS (
  SELECT p.subscription_id, CAST(date_trunc('month', p.payment_date) AS DATE) AS month,
         SUM(CASE WHEN p.refund_flag THEN -p.amount ELSE p.amount END) AS net
  FROM payments p WHERE p.status = 'success' AND p.subscription_id IS NOT NULL
  GROUP BY 1, 2),
s AS (SELECT subscription_id, CAST(date_trunc('month', start_date) AS DATE) AS cohort_month FROM subscriptions),
g AS (
  SELECT s.cohort_month,
         CAST((year(m.month) * 12 + month(m.month)) - (year(s.cohort_month) * 12 + month(s.cohort_month)) AS INTEGER)
             AS months_since_start,
         SUM(m.net) AS revenue, COUNT(*) AS paying_subscriptions
  FROM m JOIN s ON m.subscription_id = s.subscription_id GROUP BY 1, 2),
z AS (SELECT cohort_month, COUNT(*) AS cohort_subscriptions FROM s GROUP BY 1),
b AS (SELECT cohort_month, MAX(CASE WHEN months_since_start = 0 THEN revenue END) AS base FROM g GROUP BY 1)
SELECT g.cohort_month, g.months_since_start, z.cohort_subscriptions, g.paying_subscriptions,
       CAST(g.revenue AS BIGINT) AS revenue,
       ((20000 * g.paying_subscriptions + z.cohort_subscriptions) // (2 * z.cohort_subscriptions)) / 100.0
           AS subscription_retention_pct,
       CASE WHEN b.base > 0 THEN
         sign(g.revenue) * (((20000 * abs(g.revenue) + b.base) // (2 * b.base)) / 100.0) END
           AS revenue_retention_pct
FROM g JOIN z USING (cohort_month) JOIN b USING (cohort_month)
"""

PAYMENT_FAILURE_RECOVERY_SQL = """
WITH d AS (
  SELECT subscription_id, payment_date, COUNT(*) AS attempts, count_if(status = 'failed') AS failed,
         MAX(CASE WHEN status = 'success' THEN 1 ELSE 0 END) AS paid
  FROM payments WHERE subscription_id IS NOT NULL AND status IS NOT NULL
  GROUP BY 1, 2),
r AS (
  SELECT d.*, EXISTS (SELECT 1 FROM d d2 WHERE d2.subscription_id = d.subscription_id AND d2.paid = 1
                      AND d2.payment_date >= d.payment_date AND d2.payment_date <= d.payment_date + 3)
              AS recovered
  FROM d),
g AS (
  SELECT CAST(date_trunc('month', r.payment_date) AS DATE) AS month, s.plan_type,
         SUM(attempts) AS attempts, SUM(failed) AS failed,
         count_if(failed > 0) AS failure_days, count_if(failed > 0 AND recovered) AS recovered_days
  FROM r JOIN subscriptions s ON r.subscription_id = s.subscription_id GROUP BY 1, 2)
SELECT month, plan_type, CAST(attempts AS BIGINT) AS attempts, CAST(failed AS BIGINT) AS failed,
       ((20000 * failed + attempts) // (2 * attempts)) / 100.0 AS failure_rate_pct,
       CAST(failure_days AS BIGINT) AS failure_days, CAST(recovered_days AS BIGINT) AS recovered_days,
       CASE WHEN failure_days > 0
            THEN ((20000 * recovered_days + failure_days) // (2 * failure_days)) / 100.0 END AS recovery_rate_pct
FROM g
"""

DUNNING_EXPOSURE_SQL = """
WITH d AS (
  SELECT subscription_id, payment_date,
         MAX(CASE WHEN status = 'success' THEN 1 ELSE 0 END) AS paid,
         MAX(CASE WHEN status = 'failed' THEN amount END) AS failed_amount
  FROM payments WHERE subscription_id IS NOT NULL AND status IN ('success', 'failed')
  GROUP BY 1, 2),
cal AS (
  SELECT CAST(x AS DATE) AS date
  FROM (SELECT MIN(payment_date) AS lo, MAX(payment_date) AS hi FROM d) b,
       generate_series(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP), INTERVAL 1 DAY) t(x)),
s AS (SELECT DISTINCT subscription_id FROM d),
grid AS (
  SELECT c.date, s.subscription_id,
         (SELECT MAX(payment_date) FROM d WHERE d.subscription_id = s.subscription_id
            AND d.payment_date <= c.date AND d.paid = 0 AND d.failed_amount IS NOT NULL) AS last_fail,
         (SELECT MAX(payment_date) FROM d WHERE d.subscription_id = s.subscription_id
            AND d.payment_date <= c.date AND d.paid = 1) AS last_paid
  FROM cal c, s),
open AS (
  SELECT g.date, g.subscription_id,
         (SELECT failed_amount FROM d WHERE d.subscription_id = g.subscription_id
            AND d.paid = 0 AND d.failed_amount IS NOT NULL
            AND d.payment_date > COALESCE(g.last_paid, DATE '0001-01-01')
          ORDER BY d.payment_date LIMIT 1) AS amount
  FROM grid g
  WHERE g.last_fail IS NOT NULL AND (g.last_paid IS NULL OR g.last_fail > g.last_paid))
SELECT c.date, CAST(COUNT(o.subscription_id) AS BIGINT) AS subscriptions_in_dunning,
       CAST(COALESCE(SUM(o.amount), 0) AS BIGINT) AS amount_at_risk
FROM cal c LEFT JOIN open o ON o.date = c.date
GROUP BY c.date
"""
