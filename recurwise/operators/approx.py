"""Approximate variants of the payment marts and lifetime percentiles, for
payment tables too large for exact distinct counts or exact quantiles.

Distinct counts use mergeable HyperLogLog sketches (Apache DataSketches,
built into Spark): each task sketches its rows, only sketches cross the
shuffle, and the sketch counts small sets exactly (its list and set modes),
so counts below 20 are exact and larger ones stay within about 5% at
``lg_k`` 14 (relative standard error near 0.8%). Quantiles use Spark's
Greenwald-Khanna summary with a bounded rank error.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recurwise.functions import days_between
from recurwise.operators import marts

DEFAULT_LG_K = 14


def _approx_distinct(col: str, lg_k: int) -> F.Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), lg_k))


def approx_mrr_daily(payments: DataFrame, subscriptions: DataFrame, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """The daily revenue mart with ``paying_subscriptions`` estimated;
    revenue and the mean per payment row stay exact. Payments are reduced
    per (day, subscription) first, so a subscription billed thousands of
    times a day joins its plan as one row."""
    plans = subscriptions.select("subscription_id", "plan_type")
    return (marts.paid_per_subscription(payments, "day").join(plans, "subscription_id")
            .groupBy("date", "plan_type")
            .agg(_approx_distinct("subscription_id", lg_k).alias("paying_subscriptions"),
                 F.sum("net").alias("daily_revenue"),
                 (F.sum("net") / F.sum("rows")).alias("arpu")))


def approx_revenue_by_country(payments: DataFrame, subscriptions: DataFrame, users: DataFrame,
                              lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """The country mart with ``active_subscriptions`` estimated; revenue
    stays exact (a two-version user counts twice, as in the exact mart).
    Payments are reduced per (month, subscription) before the joins."""
    owners = subscriptions.select("subscription_id", "user_id")
    return (marts.paid_per_subscription(payments, "month").join(owners, "subscription_id")
            .join(marts.user_countries(users), "user_id")
            .groupBy("country", "month")
            .agg(F.sum(F.col("net") * F.col("versions")).alias("revenue"),
                 _approx_distinct("subscription_id", lg_k).alias("active_subscriptions")))


def approx_subscription_days_quantiles(subscriptions: DataFrame, as_of: dt.date,
                                       accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of subscription length per plan.

    Each is a value of the plan's lengths whose rank is within
    ``1 / accuracy`` of the total (0.01% by default, well inside 1%);
    ``total_subs`` is exact.
    """
    days = days_between(F.coalesce(F.col("cancelled_at"), F.lit(as_of)), "start_date")
    q = F.percentile_approx(days, [0.5, 0.9, 0.99], accuracy)
    return (subscriptions.groupBy("plan_type")
            .agg(F.count(F.lit(1)).alias("total_subs"), q.alias("__q"))
            .select("plan_type", "total_subs",
                    F.col("__q")[0].cast("int").alias("p50_days"),
                    F.col("__q")[1].cast("int").alias("p90_days"),
                    F.col("__q")[2].cast("int").alias("p99_days")))
