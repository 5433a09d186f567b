"""The standard reports, answered from one published warehouse run."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recurwise.operators import reports
from recurwise.sources.warehouse import Warehouse

TABLES = ("raw_subscriptions", "raw_payments", "mart_mrr_daily", "mart_churn_monthly", "mart_revenue_by_country", "mart_user_cohort")
#: Columns that say which period and item a report's row is about.
PERIODS = ("date", "month", "signup_month")
ITEMS = ("plan_type", "country", "marketing_channel", "payment_type")


def _values(report: str, rows: DataFrame) -> DataFrame:
    """(report, period, item, measure, value): one row for each figure of a report."""
    named = lambda names, kind: next((F.col(c) for c in rows.columns if c in names), F.lit(None)).cast(kind)
    measures = [c for c in rows.columns if c not in PERIODS + ITEMS]
    wide = rows.select(F.lit(report).alias("report"), named(PERIODS, "date").alias("period"), named(ITEMS, "string").alias("item"), *(F.col(c).cast("double") for c in measures))
    return wide.unpivot(["report", "period", "item"], measures, "measure", "value")


def published_reports(warehouse: Warehouse, as_of: dt.date) -> DataFrame:
    """All eight standard reports as one table of figures, for dashboards.

    Every report reads the stored tables of the same run, the newest that
    published them all. What changes in the sources later shows only once the
    next run is published.
    """
    run = warehouse.read_together(TABLES)
    if run is None:
        raise ValueError(f"no complete run published under {warehouse.root}")
    subscriptions, payments, daily = run["raw_subscriptions"], run["raw_payments"], run["mart_mrr_daily"]
    answers = {
        "recent_daily_revenue": reports.recent_daily_revenue(daily, as_of),
        "revenue_by_plan": reports.revenue_by_plan(daily),
        "monthly_churn_report": reports.monthly_churn_report(run["mart_churn_monthly"]),
        "country_revenue_report": reports.country_revenue_report(run["mart_revenue_by_country"]),
        "channel_acquisition": reports.channel_acquisition(run["mart_user_cohort"]),
        "subscription_lifetime": reports.subscription_lifetime(subscriptions, as_of),
        "refund_rate": reports.refund_rate(payments, subscriptions),
        "first_vs_renewal_revenue": reports.first_vs_renewal_revenue(payments),
    }
    return reduce(DataFrame.unionByName, (_values(name, rows) for name, rows in answers.items()))
