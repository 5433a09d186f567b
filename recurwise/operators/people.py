"""Persons behind accounts: people sign up more than once, with the same e-mail address or a chain of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recurwise.functions import trimmed_lower
from recurwise.operators.components import connected_components

_NEVER = "9999-12-31"


def linked_accounts(users: DataFrame) -> DataFrame:
    """One row per account with the person it belongs to and the person's number of accounts.

    Accounts are linked if any of their addresses are equal apart from case
    and outer white space; ``person_id`` is the smallest account of a chain of
    links. Every account is linked to the lowest account of each of its
    addresses, never to all others, so an address that thousands share adds
    one link for each.
    """
    addresses = users.select("user_id", trimmed_lower("email").alias("address")).where("user_id is not null").distinct()
    named = addresses.where("address <> ''")
    lowest = named.groupBy("address").agg(F.min("user_id").alias("lowest"), F.count("*").alias("accounts")).where("accounts > 1")
    links = named.join(lowest, "address").select(F.col("user_id").alias("a"), F.col("lowest").alias("b"))
    persons = addresses.select("user_id").distinct().join(connected_components(links).withColumnRenamed("node", "user_id"), "user_id", "left")
    persons = persons.select("user_id", F.coalesce("component", "user_id").alias("person_id"))
    return persons.join(persons.groupBy("person_id").agg(F.count("*").alias("accounts")), "person_id").select("user_id", "person_id", "accounts")


def customer_periods(accounts: DataFrame, subscriptions: DataFrame, history: DataFrame) -> DataFrame:
    """The periods in which each person held at least one subscription, across all their accounts.

    A subscription is held while its status is anything but 'cancelled'. One
    that ends on the day another starts leaves no gap. ``customer_until`` is
    the first day after the period, null if it has no end; ``subscriptions``
    counts those held in it.
    """
    owners = subscriptions.select("subscription_id", "user_id").join(accounts.select("user_id", "person_id"), "user_id")
    held = history.where(~F.col("status").eqNullSafe("cancelled")).join(owners, "subscription_id")
    held = held.select("person_id", "subscription_id", "valid_from", F.coalesce("valid_to", F.lit(_NEVER).cast("date")).alias("until"))
    by_start = Window.partitionBy("person_id").orderBy("valid_from", "subscription_id")
    reached = F.max("until").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    opens = held.withColumn("opens", F.coalesce(F.col("valid_from") > reached, F.lit(True)).cast("int"))
    periods = opens.withColumn("period", F.sum("opens").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
    merged = periods.groupBy("person_id", "period").agg(F.min("valid_from").alias("customer_from"), F.max("until").alias("until"), F.count_distinct("subscription_id").alias("subscriptions"))
    until = F.when(F.col("until") < F.lit(_NEVER).cast("date"), F.col("until"))
    return merged.select("person_id", "customer_from", until.alias("customer_until"), "subscriptions")
