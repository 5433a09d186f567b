"""A billing day applies that day's cancellation requests before renewals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from recurwise import schemas
from recurwise.operators import billing, star
from recurwise.plans.billing_runs import (apply_requests_in_range, billing_day, charges_for_day,
                                          charges_for_days)

DAY = dt.date(2026, 7, 27)
AT = dt.datetime(2026, 7, 20, 9)


def _subs(spark):
    # Made-up subscriptions for the test.
    rows = [
        (1, 1, "Pro", dt.date(2026, 6, 27), "active", None, AT),         # renews today
        (2, 2, "Pro", dt.date(2026, 6, 27), "active", None, AT),         # cancelled today: no renewal
        (3, 3, "Basic", DAY, "active", None, AT),                        # starts today
        (4, 4, "Basic", DAY, "active", None, AT),                        # starts and is cancelled today
        (5, 5, "Pro", dt.date(2026, 5, 27), "cancelled", dt.date(2026, 6, 1), AT),  # already cancelled
        (6, 6, "Pro", dt.date(2026, 6, 28), "active", None, AT),         # other day of month
    ]
    return spark.createDataFrame(rows, schemas.SUBSCRIPTIONS)


def _requests(spark):
    # Made-up cancellation requests: a repeated one, an unknown id and one for another day.
    rows = [
        (10, 2, DAY, AT, "price"), (10, 2, DAY, AT, "price"), (11, 2, DAY, AT, "again"),
        (12, 4, DAY, AT, None), (13, 999, DAY, AT, None), (14, 1, dt.date(2026, 7, 29), AT, None),
    ]
    return spark.createDataFrame(rows, schemas.CANCELLATIONS)


def test_billing_day(spark, scratch):
    prices = star.dim_plans(spark, None)
    charges = billing_day(spark, _subs(spark), _requests(spark), prices, DAY, scratch)
    got = sorted((r["subscription_id"], r["charge_type"], r["amount"]) for r in charges.collect())
    assert got == [(1, "renewal", 79000), (3, "first", 29000), (4, "first", 29000)]
    snapshot = spark.read.parquet(f"{scratch}/*/subscriptions")
    state = {r["subscription_id"]: (r["status"], r["cancelled_at"]) for r in snapshot.collect()}
    assert state[2] == ("cancelled", DAY) and state[4] == ("cancelled", DAY)
    assert state[1] == ("active", None) and state[5] == ("cancelled", dt.date(2026, 6, 1))


def test_range_matches_day_by_day(spark, scratch):
    prices = star.dim_plans(spark, None)
    days = [DAY + dt.timedelta(days=i) for i in range(5)]
    together = sorted(tuple(r) for r in charges_for_days(_subs(spark), _requests(spark), prices, DAY, days)
                      .collect())
    # Day by day: each day cancels on the snapshot the previous day left, then charges.
    snapshot, one_by_one = _subs(spark), []
    for day in days:
        snapshot = apply_requests_in_range(snapshot, _requests(spark), day, day)
        one_by_one += [tuple(r) for r in charges_for_day(snapshot, prices, day).collect()]
    assert together == sorted(one_by_one)
    assert (1, DAY, 79000, "renewal") in together and (6, dt.date(2026, 7, 28), 79000, "renewal") in together


def test_activity_keeps_ids_handed_out_in_order_in_few_rows(spark):
    day = dt.date(2026, 7, 1)
    ids = spark.range(-640, 640).union(spark.range(100))
    events = ids.select(F.lit(day).alias("date"), F.explode(F.array(*map(F.lit, "uscp"))).alias("kind"), "id")
    assert billing.ids_by_day(events).count() == 4 * 20
    users = ids.select(F.lit(day).alias("signup_date"), F.col("id").alias("user_id"))
    subscriptions = ids.where("id < 3").select(F.lit(day).alias("start_date"), F.when(F.col("id") == 2, F.lit(day)).alias("cancelled_at"), F.col("id").alias("subscription_id"))
    payments = ids.where("id = 63").select(F.lit(day).alias("payment_date"), F.col("id").alias("payment_id"))
    assert [tuple(r) for r in billing.daily_activity(users, subscriptions, payments).collect()] == [(day, 1280, 643, 1, 1)]
