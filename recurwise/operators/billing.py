"""Billing: who can be cancelled, which charges fall due, how processor
outcomes map to payment rows, and what happened on each day.

Charges are priced from the plan price list with an exact, case-sensitive
name match; a due charge on an unpriced plan fails the whole job instead of
billing zero or skipping the customer.
"""

from __future__ import annotations

import datetime as dt
import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recurwise.functions import trimmed_lower
from recurwise.operators.joins import broadcast_if_small
from recurwise.operators.maintenance import number_rows

CHARGE_COLUMNS = ["subscription_id", "payment_date", "amount", "charge_type"]

#: Kinds of daily activity: signups of users, starts of subscriptions, cancellations and payment attempts.
KINDS = "uscp"


def cancellation_eligible(subscriptions: DataFrame, day: dt.date, min_days: int = 30) -> DataFrame:
    """Subscriptions a cancellation run on ``day`` may draw from: status
    exactly 'active', no cancellation date, started at least ``min_days``
    days before ``day``."""
    return (subscriptions
            .where((F.col("status") == "active") & F.col("cancelled_at").isNull()
                   & (F.col("start_date") <= F.date_sub(F.lit(day), min_days)))
            .select("subscription_id", "plan_type", "start_date"))


def quota_size(n: int, rate: float) -> int:
    """min(n, max(1, floor(n * rate))) for a non-empty pool, else 0."""
    if n <= 0:
        return 0
    return min(n, max(1, int(n * rate)))


def quota_sample(pool: DataFrame, key: str, seed: int, rate: float = 0.03) -> DataFrame:
    """Exactly ``quota_size(n, rate)`` distinct rows of the pool, seeded.

    Rows are ranked by a 60-bit prefix of md5 of ``seed:key`` (then the key)
    and the first k are kept, so the same seed and pool give the same rows
    whatever the partitioning; ``DataFrame.sample`` cannot promise an exact
    size. The rank is uniform, so only rows under a threshold a few standard
    deviations above the expected k-th rank are ranked (the threshold
    widens in the rare case too few pass): a 3% sample sorts about 3% of
    the pool, through range partitions (see ``number_rows``).
    """
    n = pool.count()
    k = quota_size(n, rate)
    rank_key = F.conv(F.substring(F.md5(F.concat_ws(":", F.lit(str(seed)), F.col(key).cast("string"))),
                                  1, 15), 16, 10).cast("long")
    ranked = pool.withColumn("__rank_key", rank_key)
    share = min(1.0, (k + 8 * math.sqrt(k) + 16) / n) if n else 1.0
    while True:
        limit = int(share * 2 ** 60)
        candidates = ranked if share >= 1.0 else ranked.where(F.col("__rank_key") < F.lit(limit))
        if share >= 1.0 or candidates.count() >= k:
            break
        share = min(1.0, share * 2)
    numbered = number_rows(candidates, [F.col("__rank_key"), F.col(key)], start=1, name="__rank",
                           break_ties=False)
    return numbered.where(F.col("__rank") <= k).drop("__rank_key", "__rank")


def price_charges(charges: DataFrame, price_list: DataFrame) -> DataFrame:
    """Attach ``amount`` = the plan's monthly price to each charge, failing
    the job when a charge's plan has no price. The price list is broadcast
    after a size check: joined by plan name, a shuffle would send each plan
    to one task."""
    prices = broadcast_if_small(price_list.select("plan_type", F.col("monthly_price").alias("__price")))
    joined = charges.join(prices, "plan_type", "left")
    unpriced = F.raise_error(F.concat(F.lit("no price for plan: "), F.coalesce(F.col("plan_type"), F.lit("<null>"))))
    # The check is a filter, so it runs even when nobody reads the amount.
    priced = joined.where(F.when(F.col("__price").isNull(), unpriced.cast("boolean")).otherwise(True))
    return priced.withColumn("amount", F.col("__price").cast("long")).drop("__price")


def first_charges(subscriptions: DataFrame, price_list: DataFrame, day: dt.date) -> DataFrame:
    """One list-price charge for each subscription starting on ``day``,
    whatever its status."""
    due = (subscriptions.where(F.col("start_date") == F.lit(day))
           .select("subscription_id", "plan_type"))
    return (price_charges(due, price_list)
            .select("subscription_id", "amount", F.lit(day).alias("payment_date")))


def _same_day_of_month(start: str, day) -> F.Column:
    return F.dayofmonth(F.col(start)) == F.dayofmonth(day)


def renewals_due(subscriptions: DataFrame, price_list: DataFrame, day: dt.date) -> DataFrame:
    """One list-price renewal for each subscription with status exactly
    'active' that started before ``day`` on the same day of the month.

    The day of the month must match exactly: a subscription started on the
    31st is not billed in a 30-day month (no clamping to month end).
    """
    due = (subscriptions
           .where((F.col("status") == "active") & (F.col("start_date") < F.lit(day))
                  & _same_day_of_month("start_date", F.lit(day)))
           .select("subscription_id", "plan_type"))
    return (price_charges(due, price_list)
            .select("subscription_id", "amount", F.lit(day).alias("payment_date")))


def calendar(spark, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """One row per day from ``first_day`` to ``last_day`` with its day of month."""
    n = (last_day - first_day).days
    return (spark.range(0, max(n + 1, 0))
            .select(F.date_add(F.lit(first_day), F.col("id").cast("int")).alias("payment_date"))
            .withColumn("__dom", F.dayofmonth("payment_date")))


def billing_schedule(subscriptions: DataFrame, price_list: DataFrame,
                     first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Every first charge and monthly renewal due from ``first_day`` to
    ``last_day``, in one job instead of one run per day.

    A renewal falls on each later day with the start's day of month while
    ``cancelled_at`` is null or later than that day; status is not
    consulted. Subscriptions join the calendar on the day of month; the
    calendar has one row per day of the range, a bound set by the caller,
    so it is broadcast.
    """
    spark = subscriptions.sparkSession
    firsts = (subscriptions
              .where(F.col("start_date").between(F.lit(first_day), F.lit(last_day)))
              .select("subscription_id", "plan_type", F.col("start_date").alias("payment_date"),
                      F.lit("first").alias("charge_type")))
    candidates = (subscriptions
                  .where((F.col("start_date") < F.lit(last_day))
                         & (F.col("cancelled_at").isNull() | (F.col("cancelled_at") > F.lit(first_day))))
                  .select("subscription_id", "plan_type", "start_date", "cancelled_at",
                          F.dayofmonth("start_date").alias("__dom")))
    renewals = (candidates.join(F.broadcast(calendar(spark, first_day, last_day)), "__dom")
                .where((F.col("payment_date") > F.col("start_date"))
                       & (F.col("cancelled_at").isNull() | (F.col("cancelled_at") > F.col("payment_date"))))
                .select("subscription_id", "plan_type", "payment_date",
                        F.lit("renewal").alias("charge_type")))
    return price_charges(firsts.unionByName(renewals), price_list).select(*CHARGE_COLUMNS)


def normalize_payment_outcome(outcomes: DataFrame) -> DataFrame:
    """Map processor outcomes to payment status and refund flag.

    The outcome is trimmed and lower-cased. 'refunded' becomes a 'success'
    with the refund flag set (a refund is stored as the charge itself,
    negated in revenue); any other outcome becomes the status with the flag
    false; a null outcome gives a null status. Other columns are copied.
    """
    o = trimmed_lower("outcome")
    status = F.when(o == "refunded", F.lit("success")).otherwise(o)
    flag = F.coalesce(o == "refunded", F.lit(False))
    cols = []
    for c in outcomes.columns:
        if c == "outcome":
            cols += [status.alias("status"), flag.alias("refund_flag")]
        else:
            cols.append(F.col(c))
    return outcomes.select(*cols)


def daily_activity(users: DataFrame, subscriptions: DataFrame, payments: DataFrame,
                   cancellations_from: DataFrame | None = None) -> DataFrame:
    """Per day: new users, new subscriptions, cancellations and payment
    attempts (failures included), each a distinct count of ids, so repeated
    rows never inflate it. Days with no activity have no row.

    The sources are tagged and unioned, reduced to distinct ids per day and
    kind with map-side partial aggregation, then counted per day.
    """
    ids = ids_by_day(activity_events(users, subscriptions, payments, cancellations_from))
    count = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == KINDS.index(kind), F.bit_count("ids"))), F.lit(0).cast("long"))
    return (ids.groupBy("date")
            .agg(count("u").alias("new_users"), count("s").alias("new_subscriptions"),
                 count("c").alias("cancellations"), count("p").alias("payment_attempts")))


def ids_by_day(events: DataFrame) -> DataFrame:
    """The distinct ids of each day and kind, as (date, kind, ids) rows of up
    to 64 neighbouring ids, one for each bit of ``ids``; ``kind`` is a
    position in ``KINDS``.

    Ids handed out in order share rows, so that the hash tables of the
    aggregation stay small. Ids in no order need a row each, as many as
    ``distinct`` does and no larger: block and kind share a column for that.
    """
    kind = F.instr(F.lit(KINDS), F.col("kind")) - 1
    block = (F.shiftright("id", 6) * len(KINDS) + kind).alias("block")
    return (events.groupBy("date", block).agg(F.bit_or(F.expr("shiftleft(1L, cast(id & 63 as int))")).alias("ids"))
            .select("date", F.pmod("block", F.lit(len(KINDS))).alias("kind"), "ids"))


def activity_events(users: DataFrame, subscriptions: DataFrame, payments: DataFrame,
                    cancellations_from: DataFrame | None = None) -> DataFrame:
    """Signups, starts, cancellations and payment attempts as (date, kind, id)
    rows; rows without a date or id are left out."""
    sources = [(users, "signup_date", "u", "user_id"),
               (subscriptions, "start_date", "s", "subscription_id"),
               (cancellations_from if cancellations_from is not None else subscriptions,
                "cancelled_at", "c", "subscription_id"),
               (payments, "payment_date", "p", "payment_id")]
    tagged = [rows.select(F.col(date).alias("date"), F.lit(kind).alias("kind"), F.col(key).alias("id"))
              for rows, date, kind, key in sources]
    return reduce(DataFrame.unionByName, tagged).where(F.col("date").isNotNull() & F.col("id").isNotNull())


def activity_counts(distinct_events: DataFrame) -> DataFrame:
    """Per-day counts from distinct (date, kind, id) rows."""
    kind = F.col("kind")
    return (distinct_events.groupBy("date")
            .agg(F.count_if(kind == "u").alias("new_users"),
                 F.count_if(kind == "s").alias("new_subscriptions"),
                 F.count_if(kind == "c").alias("cancellations"),
                 F.count_if(kind == "p").alias("payment_attempts")))


_PRICE_LIST_SQL = """(
  SELECT plan_type, monthly_price FROM plans
  UNION ALL
  SELECT * FROM (VALUES ('Free', 0), ('Basic', 29000), ('Pro', 79000), ('Enterprise', 149000))
         AS std(plan_type, monthly_price)
  WHERE plan_type NOT IN (SELECT plan_type FROM plans))"""

CANCELLATION_ELIGIBLE_SQL = """
SELECT subscription_id, plan_type, start_date FROM subscriptions
WHERE status = 'active' AND cancelled_at IS NULL AND start_date <= DATE '2026-07-26' - INTERVAL 30 DAY
"""

FIRST_CHARGES_SQL = f"""
SELECT s.subscription_id, CAST(d.monthly_price AS BIGINT) AS amount, s.start_date AS payment_date
FROM subscriptions s LEFT JOIN {_PRICE_LIST_SQL} d ON s.plan_type = d.plan_type
WHERE s.start_date = DATE '2026-07-20'
"""

RENEWALS_DUE_SQL = f"""
SELECT s.subscription_id, CAST(d.monthly_price AS BIGINT) AS amount, DATE '2026-07-26' AS payment_date
FROM subscriptions s LEFT JOIN {_PRICE_LIST_SQL} d ON s.plan_type = d.plan_type
WHERE s.status = 'active' AND s.start_date < DATE '2026-07-26'
  AND day(s.start_date) = day(DATE '2026-07-26')
"""

BILLING_SCHEDULE_SQL = f"""
WITH cal AS (
  SELECT CAST(d AS DATE) AS payment_date
  FROM generate_series(TIMESTAMP '2026-04-27', TIMESTAMP '2026-07-26', INTERVAL 1 DAY) t(d)),
charges AS (
  SELECT subscription_id, plan_type, start_date AS payment_date, 'first' AS charge_type
  FROM subscriptions WHERE start_date BETWEEN DATE '2026-04-27' AND DATE '2026-07-26'
  UNION ALL
  SELECT s.subscription_id, s.plan_type, c.payment_date, 'renewal'
  FROM subscriptions s JOIN cal c ON day(s.start_date) = day(c.payment_date)
  WHERE c.payment_date > s.start_date AND (s.cancelled_at IS NULL OR s.cancelled_at > c.payment_date))
SELECT c.subscription_id, c.payment_date, CAST(d.monthly_price AS BIGINT) AS amount, c.charge_type
FROM charges c LEFT JOIN {_PRICE_LIST_SQL} d ON c.plan_type = d.plan_type
"""

NORMALIZE_PAYMENT_OUTCOME_SQL = """
SELECT charge_ref, subscription_id, amount, payment_date,
       CASE WHEN lower(trim(outcome)) = 'refunded' THEN 'success' ELSE lower(trim(outcome)) END AS status,
       COALESCE(lower(trim(outcome)) = 'refunded', false) AS refund_flag,
       received_at
FROM charge_outcomes
"""

DAILY_ACTIVITY_SQL = """
WITH e AS (
  SELECT DISTINCT signup_date AS date, 'u' AS kind, user_id AS id FROM users
  UNION SELECT start_date, 's', subscription_id FROM subscriptions
  UNION SELECT cancelled_at, 'c', subscription_id FROM subscriptions
  UNION SELECT payment_date, 'p', payment_id FROM payments)
SELECT date, count_if(kind = 'u') AS new_users, count_if(kind = 's') AS new_subscriptions,
       count_if(kind = 'c') AS cancellations, count_if(kind = 'p') AS payment_attempts
FROM e WHERE date IS NOT NULL AND id IS NOT NULL
GROUP BY date
"""
