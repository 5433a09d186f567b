"""The revenue forecast: hand-worked values, no look into the future, and better than repeating last month."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from recurwise import schemas
from recurwise.operators.forecast import revenue_forecast
from recurwise.operators.marts import mart_mrr_daily
from recurwise.sources.tables import SourceTables
from tests.helpers import collect, same_rows

ORIGIN = dt.date(2026, 6, 26)


def d(month, day):
    return dt.date(2026, month, day)


def test_renewals_and_other_revenue_by_hand(spark):
    noon = dt.datetime(2026, 1, 1, 12)
    # Made up for the test: two subscriptions renew on the 10th, a third ended before the forecast.
    subs = [(n, n, "Pro", d(3, 10), "active", None, noon) for n in (1, 2, 3)]
    subs.append((4, 4, "Free", d(6, 1), None, None, None))
    pays = [(10 + n, n, 90, d(6, 10), "success", False, noon) for n in (1, 2)]
    pays += [(13, 3, 90, d(6, 10), "failed", False, noon), (14, 3, 44, d(6, 12), "success", None, None),
             (15, 1, 90, d(7, 10), "success", False, dt.datetime(2026, 7, 10, 12)), (16, None, 5, d(6, 12), "success", None, None)]
    ended = [(1, 3, d(6, 20), dt.datetime(2026, 6, 19, 12), None), (2, 1, d(6, 25), dt.datetime(2026, 6, 27, 0), None)]
    got = {(r[0], r[1]): (r[2], r[3]) for r in collect(revenue_forecast(
        spark.createDataFrame(pays, schemas.PAYMENTS), spark.createDataFrame(subs, schemas.SUBSCRIPTIONS),
        spark.createDataFrame(ended, schemas.SOURCE_SCHEMAS["cancellations"]), ORIGIN))}
    assert len(got) == 60
    # Three renewals were due on 10 June and brought in 180; two are due on 10 July. 28 May to 26 June has 22 weekdays.
    assert got[d(7, 10), "Pro"] == (2 * 60.0 + 44 / 22, 90)
    assert got[d(7, 9), "Pro"] == (44 / 22, 0)
    assert got[d(7, 11), "Pro"] == (0.0, 0) == got[d(7, 1), "Free"]


def test_later_facts_change_no_forecast(spark, data_root):
    t = SourceTables(spark, f"{data_root}/odd")
    whole = revenue_forecast(t.payments, t.subscriptions, t.cancellations, ORIGIN).drop("actual_revenue")
    midnight = "2026-06-27"
    recorded = F.col("created_at").isNull() | (F.col("created_at") < midnight)
    pays = t.payments.where(recorded & (F.col("payment_date") < midnight))
    subs = (t.subscriptions.where(recorded & (F.col("start_date") < midnight))
            .withColumn("status", F.lit("active")).withColumn("cancelled_at", F.lit(None).cast("date")))
    cancels = t.cancellations.where((F.col("requested_at") < midnight) & (F.col("cancel_date") < midnight))
    then = revenue_forecast(pays, subs, cancels, ORIGIN).drop("actual_revenue")
    assert same_rows(collect(whole), collect(then))


def test_beats_repeating_last_month(spark, data_root):
    t = SourceTables(spark, f"{data_root}/sf0.01")
    mart = mart_mrr_daily(t.payments, t.subscriptions).select("date", "plan_type", "daily_revenue")
    before = mart.withColumnRenamed("date", "earlier")
    rows = (revenue_forecast(t.payments, t.subscriptions, t.cancellations, ORIGIN)
            .withColumn("earlier", F.add_months("date", -1)).join(before, ["earlier", "plan_type"], "left"))
    off = lambda c: F.sum(F.abs(F.coalesce(F.col(c), F.lit(0)) - F.col("actual_revenue")))
    ours, repeated = rows.agg(off("forecast_revenue"), off("daily_revenue")).first()
    assert ours <= 0.9 * repeated
