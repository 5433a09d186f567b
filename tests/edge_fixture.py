"""A small hand-built business, made up for the tests, exercising the tricky cases: a cancellation
exactly on day 30, a renewal that a failed first charge makes "first", a
refund as negative revenue, a null refund flag, a same-day tie, a user with
a null country, a subscription without an owner and a payment without a
subscription. All dates are in 2026; the run date is 07-26."""

from __future__ import annotations

import datetime as dt

from recurwise import schemas

AS_OF = dt.date(2026, 7, 26)
NOON = dt.datetime(2026, 7, 26, 12, 0)


def d(month: int, day: int) -> dt.date:
    return dt.date(2026, month, day)


USERS = [
    (1, "u1@example.com", "KR", "Organic", d(4, 27), NOON),
    (2, "u2@example.com", "US", "Organic", d(4, 26), NOON),
    (3, "u3@example.com", "KR", "Referral", d(5, 31), NOON),
    (4, "u4@example.com", None, "Facebook", d(6, 26), NOON),
    (5, "u5@example.com", "JP", "Facebook", d(6, 25), NOON),
    (6, "u6@example.com", "US", "Organic", d(7, 18), NOON),
    (7, "u7@example.com", "DE", "Facebook", d(6, 27), NOON),
]


def _sub(sid, uid, plan, start, cancelled):
    return (sid, uid, plan, start, "cancelled" if cancelled else "active", cancelled, NOON)


SUBSCRIPTIONS = [
    _sub(10, 1, "Basic", d(4, 27), d(5, 27)),
    _sub(11, 2, "Pro", d(4, 26), d(5, 27)),
    _sub(12, 3, "Enterprise", d(5, 31), None),
    _sub(13, 4, "Pro", d(6, 26), None),
    _sub(14, 7, "Pro", d(6, 27), d(7, 5)),
    _sub(15, 6, "Basic", d(7, 18), None),
    _sub(16, None, "Basic", d(7, 19), None),
]

PAYMENTS = [
    (100, 10, 29000, d(4, 27), "success", False, NOON),
    (101, 11, 79000, d(4, 26), "failed", False, NOON),
    (102, 11, 79000, d(5, 26), "success", False, NOON),
    (103, 12, 149000, d(5, 31), "success", True, NOON),
    (104, 13, 79000, d(6, 26), "success", False, NOON),
    (105, 13, 79000, d(7, 26), "success", None, NOON),
    (106, 14, 79000, d(6, 27), "success", False, NOON),
    (107, 15, 29000, d(7, 18), "success", False, NOON),
    (108, 16, 29000, d(7, 19), "success", False, NOON),
    (109, 16, 29000, d(7, 19), "success", True, NOON),
    (110, None, 29000, d(7, 20), "success", False, NOON),
]


def frames(spark):
    return (spark.createDataFrame(USERS, schemas.USERS),
            spark.createDataFrame(SUBSCRIPTIONS, schemas.SUBSCRIPTIONS),
            spark.createDataFrame(PAYMENTS, schemas.PAYMENTS))
