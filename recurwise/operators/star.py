"""Star schema: the user and plan dimensions and the two fact tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recurwise import schemas
from recurwise.functions import days_between, net_amount, parse_iso_date
from recurwise.operators.maintenance import insert_missing

USER_COLUMNS = ["user_id", "email", "country", "marketing_channel", "signup_date"]


def coerce_temporal_types(df: DataFrame) -> DataFrame:
    """Force the known date columns to dates and ``created_at`` to a
    timestamp without time zone, for whichever of them are present.

    Other columns keep their values and their order. Text dates must have the
    exact form YYYY-MM-DD; any other text becomes null rather than failing,
    so one malformed feed row cannot stop a load.
    """
    out = {}
    for name, dtype in df.dtypes:
        if name in schemas.DATE_COLUMNS and dtype != "date":
            out[name] = (parse_iso_date(F.col(name)) if dtype == "string"
                         else F.col(name).cast("date"))
        elif name in schemas.TIMESTAMP_COLUMNS and dtype != "timestamp_ntz":
            out[name] = (F.try_to_timestamp(F.col(name)).cast("timestamp_ntz")
                         if dtype == "string" else F.col(name).cast("timestamp_ntz"))
    return df.withColumns(out) if out else df


def dim_users(users: DataFrame) -> DataFrame:
    """One row per distinct whole user row, without the insert timestamp.

    Distinctness is on the whole row with exact text, so exact repeats
    collapse but two versions of one user_id (say a changed email) both stay;
    joins on user_id then count such a user twice. That is the warehouse's
    documented behaviour; ``conflicting_user_versions`` lists the cases.
    """
    return users.select(*USER_COLUMNS).distinct()


def standard_plans(spark: SparkSession) -> DataFrame:
    """The standard price list as a DataFrame."""
    return spark.createDataFrame(schemas.STANDARD_PLANS, schemas.PLANS)


def dim_plans(spark: SparkSession, existing: DataFrame | None = None) -> DataFrame:
    """The price list: every existing row unchanged, plus each standard plan
    whose name (exact, case-sensitive) is absent. Existing prices are never
    overwritten; a missing existing table counts as empty."""
    if existing is None:
        existing = spark.createDataFrame([], schemas.PLANS)
    existing = existing.select("plan_type", "monthly_price")
    return insert_missing(existing, standard_plans(spark), ["plan_type"])


def fact_subscriptions(subscriptions: DataFrame, as_of: dt.date) -> DataFrame:
    """Every subscription with ``is_churned`` and ``subscription_days``.

    ``is_churned`` comes from ``cancelled_at`` alone; ``status`` is not
    consulted. ``subscription_days`` runs from ``start_date`` to the
    cancellation, or to ``as_of`` when open; it is not clamped, so a
    cancellation dated before the start gives a negative length.
    """
    cancelled = F.col("cancelled_at").isNotNull()
    return subscriptions.withColumns({
        "is_churned": cancelled.cast("int"),
        "subscription_days": days_between(
            F.coalesce(F.col("cancelled_at"), F.lit(as_of)), "start_date").cast("int"),
    })


def fact_payments(payments: DataFrame) -> DataFrame:
    """Every payment row, repeats and failures kept, with ``net_amount``
    (negative for a refund, which has no separate positive row)."""
    return payments.withColumn("net_amount", net_amount())


DIM_USERS_SQL = """
SELECT DISTINCT user_id, email, country, marketing_channel, signup_date FROM users
"""

DIM_PLANS_SQL = """
SELECT plan_type, monthly_price FROM plans
UNION ALL
SELECT * FROM (VALUES ('Free', 0), ('Basic', 29000), ('Pro', 79000), ('Enterprise', 149000))
       AS std(plan_type, monthly_price)
WHERE plan_type NOT IN (SELECT plan_type FROM plans)
"""

FACT_SUBSCRIPTIONS_SQL = """
SELECT *, CAST(CASE WHEN cancelled_at IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS is_churned,
       CAST(COALESCE(cancelled_at, DATE '2026-07-27') - start_date AS INTEGER) AS subscription_days
FROM subscriptions
"""

FACT_PAYMENTS_SQL = """
SELECT *, CASE WHEN refund_flag THEN -amount ELSE amount END AS net_amount FROM payments
"""

COERCE_TEMPORAL_TYPES_SQL = """
SELECT charge_ref, subscription_id, amount,
       CASE WHEN regexp_full_match(payment_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN TRY_CAST(payment_date AS DATE) END AS payment_date,
       outcome, received_at
FROM charge_outcomes
"""
