"""Declared schemas of the source tables, the standard price list and the
source table rules (keys, not-null columns, text lengths, parent keys)."""

from __future__ import annotations

from pyspark.sql import types as T

USERS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("email", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("marketing_channel", T.StringType()),
    T.StructField("signup_date", T.DateType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

SUBSCRIPTIONS = T.StructType([
    T.StructField("subscription_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("plan_type", T.StringType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("status", T.StringType()),
    T.StructField("cancelled_at", T.DateType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

PAYMENTS = T.StructType([
    T.StructField("payment_id", T.LongType()),
    T.StructField("subscription_id", T.LongType()),
    T.StructField("amount", T.LongType()),
    T.StructField("payment_date", T.DateType()),
    T.StructField("status", T.StringType()),
    T.StructField("refund_flag", T.BooleanType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

PLANS = T.StructType([
    T.StructField("plan_type", T.StringType()),
    T.StructField("monthly_price", T.LongType()),
])

CANCELLATIONS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("subscription_id", T.LongType()),
    T.StructField("cancel_date", T.DateType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("reason", T.StringType()),
])

CHARGE_OUTCOMES = T.StructType([
    T.StructField("charge_ref", T.StringType()),
    T.StructField("subscription_id", T.LongType()),
    T.StructField("amount", T.LongType()),
    T.StructField("payment_date", T.StringType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

SUBSCRIPTION_CHANGES = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("subscription_id", T.LongType()),
    T.StructField("effective_date", T.DateType()),
    T.StructField("plan_type", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("recorded_at", T.TimestampNTZType()),
])

SOURCE_SCHEMAS = {
    "users": USERS,
    "subscriptions": SUBSCRIPTIONS,
    "payments": PAYMENTS,
    "plans": PLANS,
    "cancellations": CANCELLATIONS,
    "charge_outcomes": CHARGE_OUTCOMES,
    "subscription_changes": SUBSCRIPTION_CHANGES,
}

# The standard price list the warehouse seeds into dim_plans: plan name and
# monthly price in whole currency units.
STANDARD_PLANS = [
    ("Free", 0),
    ("Basic", 29000),
    ("Pro", 79000),
    ("Enterprise", 149000),
]

# Column defaults applied when a batch omits them.
PAYMENT_DEFAULTS = {"status": "success", "refund_flag": False}
SUBSCRIPTION_DEFAULTS = {"status": "active"}
TABLE_DEFAULTS = {"payments": PAYMENT_DEFAULTS, "subscriptions": SUBSCRIPTION_DEFAULTS}

# Source table rules: (table, column, rule, argument). The argument is the
# maximum length for max_length and the parent (table, column) for foreign_key.
SOURCE_RULES = [
    ("users", "user_id", "primary_key", None),
    ("users", "email", "not_null", None),
    ("users", "email", "max_length", 255),
    ("users", "country", "max_length", 10),
    ("users", "marketing_channel", "max_length", 50),
    ("users", "signup_date", "not_null", None),
    ("subscriptions", "subscription_id", "primary_key", None),
    ("subscriptions", "user_id", "foreign_key", ("users", "user_id")),
    ("subscriptions", "plan_type", "not_null", None),
    ("subscriptions", "plan_type", "max_length", 50),
    ("subscriptions", "start_date", "not_null", None),
    ("subscriptions", "status", "max_length", 20),
    ("payments", "payment_id", "primary_key", None),
    ("payments", "subscription_id", "foreign_key", ("subscriptions", "subscription_id")),
    ("payments", "amount", "not_null", None),
    ("payments", "payment_date", "not_null", None),
    ("payments", "status", "max_length", 20),
]

# The date columns forced to DateType and the insert-time column forced to a
# timestamp without time zone when tables are landed.
DATE_COLUMNS = ("signup_date", "start_date", "cancelled_at", "payment_date")
TIMESTAMP_COLUMNS = ("created_at",)
