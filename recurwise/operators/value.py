"""What customers bring in: by age and channel over those old enough to judge, and earned day by day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recurwise.functions import days_between, month_start, net_amount
from recurwise.operators.cohorts import end_of_data


def _paid_per_day(payments: DataFrame) -> DataFrame:
    """(subscription_id, payment_date, net): successful net amounts; a heavily billed subscription has one row a day."""
    paid = payments.where("status = 'success' and subscription_id is not null")
    return paid.groupBy("subscription_id", "payment_date").agg(F.sum(net_amount()).alias("net"))


def channel_value_matured(users: DataFrame, subscriptions: DataFrame, payments: DataFrame, days: int = 90) -> DataFrame:
    """Net revenue per acquired user in the first ``days`` days, by signup month and marketing channel.

    Counts only users who signed up at least ``days`` days before the data
    ends (the newest insert time in subscriptions). A user whose rows name two
    channels counts in both; users without payments count too.
    """
    old_enough = F.col("signup_date") <= F.date_sub(end_of_data(subscriptions), days)
    members = users.select("user_id", "signup_date", "marketing_channel").where(old_enough).distinct()
    owners = subscriptions.where("user_id is not null").select("subscription_id", F.col("user_id").alias("payer"))
    paid = _paid_per_day(payments).join(owners, "subscription_id").groupBy("payer", "payment_date").agg(F.sum("net").alias("net"))
    early = (F.col("user_id") == F.col("payer")) & F.col("payment_date").between(F.col("signup_date"), F.date_add("signup_date", days))
    per_member = members.join(paid, early, "left").groupBy("user_id", "signup_date", "marketing_channel").agg(F.sum("net").alias("net"))
    cohorts = per_member.groupBy(month_start("signup_date").alias("signup_month"), "marketing_channel").agg(
        F.count("*").alias("users"), F.count("net").alias("paying_users"), F.coalesce(F.sum("net"), F.lit(0)).alias("revenue"))
    return cohorts.withColumn("revenue_per_user", F.col("revenue") / F.col("users"))


def plan_lifetime_value(payments: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Expected net revenue of a subscription up to each age in days, per plan.

    At each age only subscriptions that started at least so many days before
    the data ends are counted, whether they paid, stayed or left. Ages without
    payments have no row.
    """
    observed = days_between(end_of_data(subscriptions), "start_date")
    known = subscriptions.select("subscription_id", "plan_type", "start_date", observed.alias("observed"))
    age = days_between("payment_date", "start_date")
    paid = _paid_per_day(payments).join(known, "subscription_id").withColumn("age_days", age).where("age_days between 0 and observed")
    revenue = paid.groupBy("plan_type", "age_days").agg(F.sum("net").alias("revenue"))
    seen = known.groupBy("plan_type", F.col("observed").alias("age_days")).agg(F.count("*").alias("leaving"))
    # Both tables have at most a row for each plan and day; those observed at an age are the ones observed at least as long.
    ages = revenue.join(seen, ["plan_type", "age_days"], "full")
    older = Window.partitionBy("plan_type").orderBy(F.col("age_days").desc())
    ages = ages.withColumn("subscriptions", F.sum("leaving").over(older)).where("revenue is not null")
    value = F.sum(F.col("revenue") / F.col("subscriptions")).over(Window.partitionBy("plan_type").orderBy("age_days"))
    return ages.select("plan_type", "age_days", "subscriptions", "revenue", value.alias("lifetime_value"))


def next_billing_day(day: Column, start: Column) -> Column:
    """The first day after ``day`` with the day of the month of ``start``; months lacking it are passed over."""
    of_month = F.dayofmonth(start)
    months = F.transform(F.array(*map(F.lit, range(4))), lambda n: F.add_months(month_start(day), n))
    days = F.transform(F.filter(months, lambda m: of_month <= F.dayofmonth(F.last_day(m))), lambda m: F.date_add(m, of_month - 1))
    return F.array_min(F.filter(days, lambda d: d > day))


def revenue_recognition(payments: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Revenue billed, earned and still deferred per month and plan.

    A successful payment is earned evenly over the days from its date up to
    the subscription's next billing day, in whole units, rounded down at each
    month's end. Refunded payments count negative. Repeated payment rows count
    each time.
    """
    paid = payments.where("status = 'success' and subscription_id is not null")
    alike = paid.groupBy("subscription_id", "payment_date", "amount", F.coalesce("refund_flag", F.lit(False)).alias("refund_flag")).agg(F.count("*").alias("n"))
    charges = alike.join(subscriptions.select("subscription_id", "plan_type", "start_date"), "subscription_id")
    charges = charges.withColumn("until", next_billing_day(F.col("payment_date"), F.col("start_date")))
    last = F.date_sub("until", 1)
    months = charges.withColumn("month", F.explode(F.sequence(month_start("payment_date"), month_start(last), F.expr("interval 1 month"))))
    total = days_between("until", "payment_date")
    earned_by = lambda day: F.floor(F.col("amount").cast("decimal(38,0)") * F.greatest(days_between(F.least(day, "until"), "payment_date"), F.lit(0)) / total).cast("long")
    earned = earned_by(F.date_add(F.last_day("month"), 1)) - earned_by(F.col("month"))
    billed = F.when(F.col("month") == month_start("payment_date"), F.col("amount")).otherwise(0)
    sign = F.when(F.col("refund_flag"), -F.col("n")).otherwise(F.col("n"))
    closed = months.groupBy("month", "plan_type").agg(F.sum(billed * sign).alias("billed"), F.sum(earned * sign).alias("earned"))
    so_far = Window.partitionBy("plan_type").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return closed.withColumn("deferred", F.sum(F.col("billed") - F.col("earned")).over(so_far))


def _refresh_day(created_at: Column, day: str, hour: int) -> Column:
    """The day of the first refresh that sees a row; without an insert time, rows count from midnight of their date."""
    seen = F.coalesce(created_at, F.col(day).cast("timestamp_ntz"))
    return F.date_add((seen - F.expr(f"interval {hour} hours 0.000001 seconds")).cast("date"), 1)


def revenue_revision_history(payments: DataFrame, subscriptions: DataFrame, refresh_hour: int = 2) -> DataFrame:
    """Every value that daily refreshes showed for a day's revenue per plan, with the change from the one before.

    A refresh runs each day at ``refresh_hour`` and sees the payments and
    subscriptions inserted up to then. Refreshes that changed nothing have no row.
    """
    paid = payments.where("status = 'success' and subscription_id is not null")
    paid = paid.groupBy("subscription_id", "payment_date", _refresh_day(F.col("created_at"), "payment_date", refresh_hour).alias("seen")).agg(F.sum(net_amount()).alias("net"))
    known = subscriptions.select("subscription_id", "plan_type", _refresh_day(F.col("created_at"), "start_date", refresh_hour).alias("known"))
    shown = paid.join(known, "subscription_id").groupBy(F.col("payment_date").alias("date"), "plan_type", F.greatest("seen", "known").alias("refresh_date")).agg(F.sum("net").alias("change"))
    refreshes = Window.partitionBy("date", "plan_type").orderBy("refresh_date")
    shown = shown.withColumns({"revenue": F.sum("change").over(refreshes), "first": F.row_number().over(refreshes) == 1})
    return shown.where("first or change <> 0").select("date", "plan_type", "refresh_date", "revenue", "change")

CHANNEL_VALUE_MATURED_SQL = """
WITH e AS (SELECT CAST(MAX(created_at) AS DATE) AS e FROM subscriptions), m AS (SELECT DISTINCT user_id, signup_date, marketing_channel FROM users, e WHERE signup_date <= e - 90),
x AS (SELECT m.user_id, m.signup_date, m.marketing_channel, COUNT(p.payment_id) AS n, COALESCE(SUM(CASE WHEN p.refund_flag THEN -p.amount ELSE p.amount END),0) AS r FROM m LEFT JOIN (payments p JOIN subscriptions s ON p.subscription_id=s.subscription_id AND p.status='success') ON s.user_id=m.user_id AND p.payment_date BETWEEN m.signup_date AND m.signup_date+90 GROUP BY ALL)
SELECT CAST(date_trunc('month',signup_date) AS DATE) AS signup_month, marketing_channel, COUNT(*) AS users, COUNT(*) FILTER (n>0) AS paying_users, SUM(r)::BIGINT AS revenue, SUM(r)/COUNT(*)::DOUBLE AS revenue_per_user FROM x GROUP BY ALL
"""

PLAN_LIFETIME_VALUE_SQL = """
WITH e AS (SELECT CAST(MAX(created_at) AS DATE) AS e FROM subscriptions),
r AS (SELECT s.plan_type, payment_date-start_date AS age_days, SUM(CASE WHEN refund_flag THEN -amount ELSE amount END)::BIGINT AS revenue FROM payments p JOIN subscriptions s USING(subscription_id), e WHERE p.status='success' AND payment_date>=start_date AND e-start_date>=payment_date-start_date GROUP BY ALL),
n AS (SELECT r.*, (SELECT COUNT(*) FROM subscriptions s, e WHERE s.plan_type=r.plan_type AND e-s.start_date>=r.age_days) AS subscriptions FROM r)
SELECT plan_type, age_days, subscriptions, revenue, SUM(revenue/subscriptions::DOUBLE) OVER (PARTITION BY plan_type ORDER BY age_days) AS lifetime_value FROM n
"""

REVENUE_RECOGNITION_SQL = """
WITH p AS (SELECT row_number() OVER () AS k, s.plan_type, s.start_date, payment_date, amount, CASE WHEN refund_flag THEN -1 ELSE 1 END AS sg FROM payments p JOIN subscriptions s USING(subscription_id) WHERE p.status='success'),
n AS (SELECT p.*, (SELECT MIN(CAST(d AS DATE)) FROM generate_series(payment_date+1, payment_date+70, INTERVAL 1 DAY) g(d) WHERE day(d)=day(start_date)) AS nx FROM p),
d AS (SELECT n.*, CAST(m AS DATE) AS month FROM n, generate_series(date_trunc('month',payment_date), nx-1, INTERVAL 1 MONTH) g(m)),
f AS (SELECT *, (amount*(LEAST(last_day(month)+1, nx)-payment_date))//(nx-payment_date) AS upto FROM d),
g AS (SELECT *, upto-COALESCE(lag(upto) OVER (PARTITION BY k ORDER BY month),0) AS e FROM f),
a AS (SELECT month, plan_type, SUM(CASE WHEN month=date_trunc('month',payment_date) THEN sg*amount ELSE 0 END)::BIGINT AS billed, SUM(sg*e)::BIGINT AS earned FROM g GROUP BY ALL)
SELECT month, plan_type, billed, earned, SUM(billed-earned) OVER (PARTITION BY plan_type ORDER BY month)::BIGINT AS deferred FROM a
"""

REVENUE_REVISION_HISTORY_SQL = """
WITH x AS (SELECT p.payment_date AS date, s.plan_type, CASE WHEN refund_flag THEN -amount ELSE amount END AS net, GREATEST(COALESCE(p.created_at,p.payment_date), COALESCE(s.created_at,s.start_date)) AS seen FROM payments p JOIN subscriptions s USING(subscription_id) WHERE p.status='success'),
r AS (SELECT *, CASE WHEN seen <= date_trunc('day',seen)+INTERVAL 2 HOUR THEN CAST(seen AS DATE) ELSE CAST(seen AS DATE)+1 END AS refresh_date FROM x),
g AS (SELECT date, plan_type, refresh_date, SUM(net)::BIGINT AS change FROM r GROUP BY ALL), h AS (SELECT *, SUM(change) OVER w AS revenue, row_number() OVER w AS k FROM g WINDOW w AS (PARTITION BY date, plan_type ORDER BY refresh_date))
SELECT date, plan_type, refresh_date, revenue::BIGINT AS revenue, change FROM h WHERE k=1 OR change<>0
"""
