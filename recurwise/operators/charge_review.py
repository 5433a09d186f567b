"""Charges compared with the billing rules: those never attempted, and those collected after the customer left.

A subscription is billed on its start date and on every later day with the
same day of the month; months without that day have no charge.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recurwise.operators.history import PRICES_SQL, collected
from recurwise.operators.joins import broadcast_if_small, join_splitting_hot_keys


def _months_apart(start: Column, day: Column) -> Column:
    return (F.year(day) - F.year(start)) * 12 + F.month(day) - F.month(start)


def _billing_days(start: Column, months: Column) -> Column:
    """The days that lie the given numbers of months after ``start``, without those that a month lacks."""
    days = F.transform(months, lambda n: F.add_months(start, n))
    return F.filter(days, lambda day: F.dayofmonth(day) == F.dayofmonth(start))


def missed_charges(subscriptions: DataFrame, payments: DataFrame, price_list: DataFrame,
                   last_day: dt.date) -> DataFrame:
    """Charges due up to ``last_day`` that were never attempted, with the list price not collected.

    Renewals fall due while ``cancelled_at`` is null or later; status is not
    consulted. Any payment row on the due day is an attempt, also a failed
    one; one on another day is not. A plan without a price has a null amount.
    """
    start, until = F.col("start_date"), F.lit(last_day)
    started = subscriptions.where(start <= until)
    due = F.explode(_billing_days(start, F.sequence(F.lit(0), _months_apart(start, until))))
    due = started.select("subscription_id", "plan_type", "start_date", "cancelled_at", due.alias("due_date"))
    first = F.col("due_date") == start
    due = due.where((F.col("due_date") <= until) & (first | F.col("cancelled_at").isNull() | (F.col("cancelled_at") > F.col("due_date"))))
    # A subscription billed many times a day comes down to one row a day.
    attempted = payments.where("subscription_id is not null").select("subscription_id", F.col("payment_date").alias("due_date")).distinct()
    missed = due.withColumn("charge_type", F.when(first, "first").otherwise("renewal")).join(attempted, ["subscription_id", "due_date"], "left_anti")
    prices = broadcast_if_small(price_list.select("plan_type", F.col("monthly_price").cast("long").alias("amount")))
    return missed.join(prices, "plan_type", "left").select("subscription_id", "due_date", "charge_type", "plan_type", "amount")


def charges_after_cancellation(payments: DataFrame, subscriptions: DataFrame, cancellations: DataFrame) -> DataFrame:
    """Collected renewals that fell due on or after the day the customer asked to leave.

    The earliest requested day counts. A payment belongs to the latest due day
    up to its date, so a retry belongs to the charge that failed. The first
    charge is always owed. Payment rows with the same id are one payment.
    """
    asked = cancellations.groupBy("subscription_id").agg(F.min("cancel_date").alias("cancel_date"))
    ended = subscriptions.select("subscription_id", "start_date").join(asked, "subscription_id")
    charges = payments.where(collected()).select("payment_id", "subscription_id", "payment_date", "amount").distinct()
    paid = join_splitting_hot_keys(charges, ended, "subscription_id").where("payment_date >= start_date")
    # At most one month in a row lacks a day, so the due day is at most two months back.
    back = _months_apart(F.col("start_date"), F.col("payment_date"))
    days = _billing_days(F.col("start_date"), F.sequence(F.greatest(back - 2, F.lit(0)), back))
    due = F.array_max(F.filter(days, lambda day: day <= F.col("payment_date")))
    late = paid.withColumn("due_date", due).where("due_date > start_date and due_date >= cancel_date")
    return late.select("payment_id", "subscription_id", "payment_date", "due_date", "cancel_date", "amount")

MISSED_CHARGES_SQL = f"""
WITH d AS (SELECT s.*, CAST(d AS DATE) AS due_date FROM subscriptions s, generate_series(s.start_date, DATE '2026-07-26', INTERVAL 1 DAY) g(d) WHERE day(d)=day(s.start_date))
SELECT subscription_id, due_date, CASE WHEN due_date=start_date THEN 'first' ELSE 'renewal' END AS charge_type, d.plan_type, monthly_price AS amount FROM d LEFT JOIN {PRICES_SQL} p ON d.plan_type=p.plan_type
WHERE (due_date=start_date OR cancelled_at IS NULL OR cancelled_at>due_date) AND NOT EXISTS (SELECT 1 FROM payments p WHERE p.subscription_id=d.subscription_id AND p.payment_date=d.due_date)
"""

CHARGES_AFTER_CANCELLATION_SQL = """
WITH c AS (SELECT subscription_id, MIN(cancel_date) AS cancel_date FROM cancellations GROUP BY 1),
p AS (SELECT DISTINCT payment_id, subscription_id, payment_date, amount FROM payments WHERE status='success' AND refund_flag IS NOT TRUE),
x AS (SELECT p.*, c.cancel_date, s.start_date, (SELECT MAX(CAST(d AS DATE)) FROM generate_series(s.start_date, p.payment_date, INTERVAL 1 DAY) g(d) WHERE day(d)=day(s.start_date)) AS due_date FROM p JOIN subscriptions s USING(subscription_id) JOIN c USING(subscription_id) WHERE p.payment_date>=s.start_date)
SELECT payment_id, subscription_id, payment_date, due_date, cancel_date, amount FROM x WHERE due_date>start_date AND due_date>=cancel_date
"""
