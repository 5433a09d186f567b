"""Billing runs: one billing day, and a restartable catch-up over many days.

A billing day first applies the day's cancellation requests, then charges
first payments and renewals at list price, so nothing renews on the day it
is cancelled. Snapshots are written to new folders; the input snapshot is
never overwritten.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recurwise.operators.billing import CHARGE_COLUMNS, _same_day_of_month, price_charges
from recurwise.sources.tables import read_if_present
from recurwise.sources.warehouse import new_run_id


def apply_requests_in_range(subscriptions: DataFrame, cancellations: DataFrame,
                            first_day: dt.date, last_day: dt.date) -> DataFrame:
    """The snapshot after running the cancellation step of every billing
    day from ``first_day`` to ``last_day`` in order: a subscription with a
    request dated in the range becomes 'cancelled' on the latest such date
    (a later day's run overwrites an earlier one). Unknown ids are ignored
    and repeated requests act once."""
    hits = (cancellations
            .where(F.col("cancel_date").between(F.lit(first_day), F.lit(last_day)))
            .groupBy("subscription_id").agg(F.max("cancel_date").alias("__day")))
    joined = subscriptions.join(hits, "subscription_id", "left")
    hit = F.col("__day").isNotNull()
    return joined.select(*[
        F.when(hit, F.lit("cancelled")).otherwise(F.col(c)).alias(c) if c == "status" else
        F.when(hit, F.col("__day")).otherwise(F.col(c)).alias(c) if c == "cancelled_at" else
        F.col(c) for c in subscriptions.columns])


def charges_for_day(snapshot: DataFrame, price_list: DataFrame, day: dt.date) -> DataFrame:
    """First charges (start on ``day``, any status) and renewals (status
    exactly 'active', started before ``day`` on the same day of month) of
    one day, priced at list price."""
    d = F.lit(day)
    first = F.col("start_date") == d
    renewal = ((F.col("status") == "active") & (F.col("start_date") < d)
               & _same_day_of_month("start_date", d))
    due = (snapshot.where(first | renewal)
           .select("subscription_id", "plan_type",
                   d.alias("payment_date"),
                   F.when(first, F.lit("first")).otherwise(F.lit("renewal")).alias("charge_type")))
    return price_charges(due, price_list).select(*CHARGE_COLUMNS)


def billing_day(spark: SparkSession, subscriptions: DataFrame, cancellations: DataFrame,
                price_list: DataFrame, day: dt.date, out_dir: str) -> DataFrame:
    """Run one billing day.

    Writes the day's charges to ``<out_dir>/run=<id>/charges`` and the
    updated subscription snapshot to ``<out_dir>/run=<id>/subscriptions``,
    in a new run folder; returns the charges. If any due charge has an
    unpriced plan the job fails before the charges are written.
    """
    run_dir = f"{out_dir}/run={new_run_id()}"
    snapshot = apply_requests_in_range(subscriptions, cancellations, day, day)
    charges = charges_for_day(snapshot, price_list, day)
    charges.write.mode("errorifexists").parquet(f"{run_dir}/charges")
    snapshot.write.mode("errorifexists").parquet(f"{run_dir}/subscriptions")
    return spark.read.parquet(f"{run_dir}/charges")


#: Days of a backlog that are billed and recorded together.
DAYS_PER_COMMIT = 7


def _completed(spark: SparkSession, state_dir: str) -> dict[dt.date, str]:
    """Completed day -> the attempt whose charges are the day's record."""
    rows = read_if_present(spark, f"{state_dir}/completed", "day date, attempt string")
    done: dict[dt.date, str] = {}
    for day, attempt in rows.select("day", "attempt").collect() if rows is not None else []:
        if day not in done or attempt > done[day]:
            done[day] = attempt
    return done


def charges_for_days(subscriptions: DataFrame, cancellations: DataFrame, price_list: DataFrame,
                     first_day: dt.date, days: list[dt.date]) -> DataFrame:
    """The charges of running billing days ``days`` (all on or after
    ``first_day``) in order from ``first_day``, computed in one job.

    A subscription is cancelled on the first requested date in the range,
    so it renews on day d only if its original status is exactly 'active',
    it started before d on the same day of the month, and its first
    in-range request is dated after d. The calendar of the days is bounded
    by the range, so it is broadcast.
    """
    spark = subscriptions.sparkSession
    last = max(days)
    first_cancel = (cancellations
                    .where(F.col("cancel_date").between(F.lit(first_day), F.lit(last)))
                    .groupBy("subscription_id").agg(F.min("cancel_date").alias("__first_cancel")))
    cal = (spark.createDataFrame([(d,) for d in days], "payment_date date")
           .withColumn("__dom", F.dayofmonth("payment_date")))
    firsts = (subscriptions.where(F.col("start_date").isin(days))
              .select("subscription_id", "plan_type", F.col("start_date").alias("payment_date"),
                      F.lit("first").alias("charge_type")))
    candidates = (subscriptions
                  .where((F.col("status") == "active") & (F.col("start_date") < F.lit(last)))
                  .select("subscription_id", "plan_type", "start_date",
                          F.dayofmonth("start_date").alias("__dom"))
                  .join(first_cancel, "subscription_id", "left"))
    renewals = (candidates.join(F.broadcast(cal), "__dom")
                .where((F.col("payment_date") > F.col("start_date"))
                       & (F.col("__first_cancel").isNull()
                          | (F.col("__first_cancel") > F.col("payment_date"))))
                .select("subscription_id", "plan_type", "payment_date",
                        F.lit("renewal").alias("charge_type")))
    return price_charges(firsts.unionByName(renewals), price_list).select(*CHARGE_COLUMNS)


def billing_catch_up(spark: SparkSession, subscriptions: DataFrame, cancellations: DataFrame,
                     price_list: DataFrame, first_day: dt.date, last_day: dt.date,
                     state_dir: str) -> DataFrame:
    """Bill every day from ``first_day`` to ``last_day`` as if each ran in
    order on the snapshot the previous day left, restartably.

    The days not yet recorded under ``<state_dir>/completed`` are billed in
    groups of ``DAYS_PER_COMMIT``, each in one job (one scan of the
    subscriptions, not one per day)
    into a new attempt folder ``<state_dir>/charges/attempt=<a>``, and only
    then recorded as completed by that attempt. A stopped run leaves an
    attempt nothing refers to; the restart bills its days again in a new
    attempt, so no day is billed twice and nothing is overwritten. The
    final snapshot, with every request dated in the range applied, goes to
    ``<state_dir>/subscriptions/attempt=<a>``.
    """
    done = _completed(spark, state_dir)
    todo = [first_day + dt.timedelta(days=i) for i in range((last_day - first_day).days + 1)]
    todo = [d for d in todo if d not in done]
    for start in range(0, len(todo), DAYS_PER_COMMIT):
        group, attempt = todo[start:start + DAYS_PER_COMMIT], new_run_id()
        charges = charges_for_days(subscriptions, cancellations, price_list, first_day, group)
        (charges.write.mode("errorifexists").partitionBy("payment_date")
         .parquet(f"{state_dir}/charges/attempt={attempt}"))
        (spark.createDataFrame([(d, attempt) for d in group], "day date, attempt string").coalesce(1)
         .write.mode("errorifexists").parquet(f"{state_dir}/completed/attempt={attempt}"))
        done.update({d: attempt for d in group})
    final = apply_requests_in_range(subscriptions, cancellations, first_day, last_day)
    final.write.mode("errorifexists").parquet(f"{state_dir}/subscriptions/attempt={new_run_id()}")
    out = None
    for att in sorted(set(done.values())):
        days = [d for d, a in done.items() if a == att]
        part = (spark.read.schema("subscription_id long, amount long, charge_type string, payment_date date")
                .parquet(f"{state_dir}/charges/attempt={att}")
                .where(F.col("payment_date").isin(days)))
        out = part if out is None else out.unionByName(part)
    return out.select("subscription_id", "payment_date", "amount", "charge_type")


_PRICE_LIST_SQL = """(
  SELECT plan_type, monthly_price FROM plans
  UNION ALL
  SELECT * FROM (VALUES ('Free', 0), ('Basic', 29000), ('Pro', 79000), ('Enterprise', 149000))
         AS std(plan_type, monthly_price)
  WHERE plan_type NOT IN (SELECT plan_type FROM plans))"""

BILLING_DAY_SQL = f"""
WITH req AS (SELECT DISTINCT subscription_id FROM cancellations WHERE cancel_date = DATE '2026-07-27'),
snap AS (
  SELECT s.subscription_id, s.plan_type, s.start_date,
         CASE WHEN r.subscription_id IS NOT NULL THEN 'cancelled' ELSE s.status END AS status
  FROM subscriptions s LEFT JOIN req r ON s.subscription_id = r.subscription_id)
SELECT n.subscription_id, DATE '2026-07-27' AS payment_date, CAST(d.monthly_price AS BIGINT) AS amount,
       CASE WHEN n.start_date = DATE '2026-07-27' THEN 'first' ELSE 'renewal' END AS charge_type
FROM snap n LEFT JOIN {_PRICE_LIST_SQL} d ON n.plan_type = d.plan_type
WHERE n.start_date = DATE '2026-07-27'
   OR (n.status = 'active' AND n.start_date < DATE '2026-07-27' AND day(n.start_date) = 27)
"""

BILLING_CATCH_UP_SQL = f"""
WITH days AS (
  SELECT CAST(d AS DATE) AS day
  FROM generate_series(TIMESTAMP '2026-07-27', TIMESTAMP '2026-07-31', INTERVAL 1 DAY) t(d)),
charges AS (
  SELECT s.subscription_id, x.day AS payment_date, s.plan_type,
         CASE WHEN s.start_date = x.day THEN 'first' ELSE 'renewal' END AS charge_type
  FROM subscriptions s JOIN days x ON day(s.start_date) = day(x.day) AND s.start_date <= x.day
  WHERE s.start_date = x.day
     OR (s.status = 'active' AND s.start_date < x.day
         AND NOT EXISTS (SELECT 1 FROM cancellations c WHERE c.subscription_id = s.subscription_id
                         AND c.cancel_date BETWEEN DATE '2026-07-27' AND x.day)))
SELECT c.subscription_id, c.payment_date, CAST(d.monthly_price AS BIGINT) AS amount, c.charge_type
FROM charges c LEFT JOIN {_PRICE_LIST_SQL} d ON c.plan_type = d.plan_type
"""
