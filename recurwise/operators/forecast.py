"""Forecasting each plan's daily net revenue from the charges that will fall due."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recurwise.functions import ntz_literal
from recurwise.operators.marts import mart_mrr_daily, paid_per_subscription

HORIZON_DAYS = 30
#: Subscriptions paid on more days than this within the horizon are billed by use, not by the month.
MOST_MONTHLY_CHARGES = 5


def _days_after(day: dt.date) -> Column:
    """Each day of the horizon that follows ``day``, as rows."""
    return F.explode(F.sequence(F.date_add(F.lit(day), 1), F.date_add(F.lit(day), HORIZON_DAYS)))


def _due(members: DataFrame, days: DataFrame) -> DataFrame:
    """(date, plan_type, due): subscriptions whose monthly billing day each date is."""
    by_day = members.groupBy("plan_type", F.dayofmonth("start_date").alias("billing_day")).agg(F.count("*").alias("due"))
    return days.join(by_day, F.dayofmonth("date") == F.col("billing_day")).select("date", "plan_type", "due")


def _weekend(date: str) -> Column:
    return F.dayofweek(date).isin(1, 7)


def revenue_forecast(payments: DataFrame, subscriptions: DataFrame, cancellations: DataFrame,
                     origin: dt.date) -> DataFrame:
    """Forecast and actual net revenue of each plan on each of the 30 days after ``origin``.

    Renewals: the subscriptions running on ``origin`` whose billing day a date
    is, times what a renewal due in the 30 days before brought in on average,
    which includes failures, refunds and customers who had left by then. All
    other revenue (first charges, retries, accounts billed by use) goes on at
    its mean of those 30 days, apart for weekends and weekdays.

    Only rows dated and recorded by the end of ``origin`` count; rows without
    a recording time count by their date. Whether a subscription has ended is
    taken from cancellation requests, because the subscription row is
    overwritten later.
    """
    before = origin - dt.timedelta(days=HORIZON_DAYS)
    midnight = ntz_literal(dt.datetime.combine(origin + dt.timedelta(days=1), dt.time()))
    recorded = F.col("created_at").isNull() | (F.col("created_at") < midnight)

    started = (subscriptions.where(recorded & (F.col("start_date") <= F.lit(origin)))
               .select("subscription_id", "plan_type", "start_date"))
    ends = (cancellations.where((F.col("requested_at") < midnight) & (F.col("cancel_date") <= F.lit(origin)))
            .groupBy("subscription_id").agg(F.min("cancel_date").alias("ended")))
    known = started.join(ends, "subscription_id", "left")
    running = known.where("ended is null")
    ran_before = known.where((F.col("start_date") <= F.lit(before)) & (F.col("ended").isNull() | (F.col("ended") > F.lit(before))))

    recent = payments.where(recorded & (F.col("payment_date") > F.lit(before)) & (F.col("payment_date") <= F.lit(origin)))
    per_account = Window.partitionBy("subscription_id")  # at most one row a day of the horizon
    paid = paid_per_subscription(recent).withColumn("days_paid", F.count("*").over(per_account))
    renewal = ((F.col("start_date") <= F.lit(before)) & (F.dayofmonth("date") == F.dayofmonth("start_date"))
               & (F.col("days_paid") <= MOST_MONTHLY_CHARGES))
    earned = (paid.join(started, "subscription_id").groupBy("plan_type", _weekend("date").alias("weekend"))
              .agg(F.sum(F.when(renewal, F.col("net"))).alias("renewals"), F.sum(F.when(~renewal, F.col("net"))).alias("other")))

    one_row = payments.sparkSession.range(1)
    past_days, days = (one_row.select(_days_after(day).alias("date")) for day in (before, origin))
    past_due = _due(ran_before, past_days).groupBy("plan_type").agg(F.sum("due").alias("past_due"))
    per_renewal = (earned.groupBy("plan_type").agg(F.sum("renewals").alias("renewals")).join(past_due, "plan_type")
                   .select("plan_type", (F.col("renewals") / F.col("past_due")).alias("per_renewal")))
    day_counts = past_days.groupBy(_weekend("date").alias("weekend")).agg(F.count("*").alias("n_days"))
    other = (earned.join(day_counts, "weekend")
             .select("plan_type", "weekend", (F.col("other") / F.col("n_days")).alias("other_per_day")))

    actual = (mart_mrr_daily(payments.where(F.col("payment_date").between(*map(F.lit, (
        origin + dt.timedelta(days=1), origin + dt.timedelta(days=HORIZON_DAYS))))), subscriptions)
              .select("date", "plan_type", F.col("daily_revenue").alias("actual")))
    or_zero = lambda name: F.coalesce(F.col(name), F.lit(0))
    return (started.select("plan_type").distinct().withColumn("date", _days_after(origin)).withColumn("weekend", _weekend("date"))
            .join(_due(running, days), ["date", "plan_type"], "left").join(per_renewal, "plan_type", "left")
            .join(other, ["plan_type", "weekend"], "left").join(actual, ["date", "plan_type"], "left")
            .select("date", "plan_type",
                    (or_zero("due") * or_zero("per_renewal") + or_zero("other_per_day")).cast("double").alias("forecast_revenue"),
                    or_zero("actual").cast("long").alias("actual_revenue")))
