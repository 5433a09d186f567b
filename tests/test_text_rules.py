"""Strict date parsing, outcome normalisation and ingest quarantine reasons."""

from __future__ import annotations

import datetime as dt

from recurwise import schemas
from recurwise.functions import parse_iso_date
from recurwise.operators.billing import normalize_payment_outcome
from recurwise.operators.star import coerce_temporal_types
from recurwise.plans.ingest import split_outcomes


def test_parse_iso_date_accepts_only_real_iso_days(spark):
    texts = ["2026-07-28", "2026-02-29", "2024-02-29", "2026-13-01", "2026-7-28", " 2026-07-28",
             "2026/07/28", "28.07.2026", "", None, "2026-07-28T10:00"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_iso_date("t")).collect()]
    assert got == [dt.date(2026, 7, 28), None, dt.date(2024, 2, 29)] + [None] * 8


def test_coerce_keeps_other_columns_and_order(spark):
    df = spark.createDataFrame([("x", "2026-07-01", "2026-07-01 10:00:00")],
                               "k string, payment_date string, created_at string")
    out = coerce_temporal_types(df)
    assert out.columns == ["k", "payment_date", "created_at"]
    assert dict(out.dtypes) == {"k": "string", "payment_date": "date", "created_at": "timestamp_ntz"}


def _feed(spark, rows):
    # Made-up processor rows for the test.
    return spark.createDataFrame(rows, schemas.CHARGE_OUTCOMES)


def test_outcome_normalisation(spark):
    at = dt.datetime(2026, 7, 28, 9)
    feed = _feed(spark, [("a", 1, 10, "2026-07-28", " Refunded ", at), ("b", 1, 10, "2026-07-28", "FAILED", at),
                         ("c", 1, 10, "2026-07-28", None, at), ("d", 1, 10, "2026-07-28", "pending", at)])
    got = {r["charge_ref"]: (r["status"], r["refund_flag"]) for r in normalize_payment_outcome(feed).collect()}
    assert got == {"a": ("success", True), "b": ("failed", False), "c": (None, False), "d": ("pending", False)}


def test_quarantine_reasons(spark):
    at = dt.datetime(2026, 7, 28, 9)
    feed = _feed(spark, [("ok", 1, 10, "2026-07-28", "success", at), ("ok", 1, 10, "2026-07-28", "success", at),
                         ("o", 1, 10, "2026-07-28", "chargeback", at), ("d", 1, 10, "28.07.2026", "success", at),
                         ("s", None, 10, "2026-07-28", "failed", at), ("n", 1, 10, None, None, at)])
    good, bad = split_outcomes(feed)
    assert [r[0] for r in good.select("charge_ref").collect()] == ["ok"]
    reasons = {r["charge_ref"]: r["reason"] for r in bad.collect()}
    assert reasons == {"o": "unknown_outcome", "d": "bad_payment_date", "s": "missing_subscription",
                       "n": "unknown_outcome"}
