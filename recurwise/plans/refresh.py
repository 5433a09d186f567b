"""The daily full rebuild of the warehouse.

Raw copies of the source tables are landed with their declared types, the
star schema is built from them, the four marts from the star schema, and a
row-count audit closes the run. Every table of a run goes to a new run
folder; the run is published (made visible to readers) only once all its
tables are written, so readers never see a mix of two runs, and a failed or
interrupted run leaves the previous one readable. A rerun writes a new
folder, so nothing is ever appended twice.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from recurwise import schemas
from recurwise.operators import marts, star
from recurwise.operators.maintenance import insert_missing
from recurwise.operators.quality import row_count_audit
from recurwise.sources.tables import conform
from recurwise.sources.warehouse import Warehouse, new_run_id

RAW_TABLES = ("users", "subscriptions", "payments")
STAR_TABLES = ("dim_users", "dim_plans", "fact_subscriptions", "fact_payments")
MART_TABLES = ("mart_mrr_daily", "mart_churn_monthly", "mart_revenue_by_country", "mart_user_cohort")


def raw_tables(sources: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The source tables with their declared types: dates stay dates and
    insert times timestamps; values are as they are (no trimming,
    deduplication or filtering)."""
    return {name: star.coerce_temporal_types(conform(sources[name], schemas.SOURCE_SCHEMAS[name])) for name in RAW_TABLES}


def land_raw(warehouse: Warehouse, run_id: str, sources: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Write ``raw_<table>`` for each source table."""
    written = warehouse.write_many(run_id, {f"raw_{name}": df for name, df in raw_tables(sources).items()})
    return {name: written[f"raw_{name}"] for name in RAW_TABLES}


def star_tables(spark: SparkSession, warehouse: Warehouse, raw: Mapping[str, DataFrame],
                plans: DataFrame | None, as_of: dt.date) -> dict[str, DataFrame]:
    """The star schema derived from raw tables; nothing is written.

    ``dim_plans`` keeps its rows between runs: the stored price list wins,
    then the previous published run's rows, then the standard plans, each
    only where the plan name is new; an existing price is never changed.
    """
    existing = plans.select("plan_type", "monthly_price") if plans is not None else None
    previous = warehouse.read("dim_plans")
    if previous is not None:
        previous = previous.select("plan_type", "monthly_price")
        existing = previous if existing is None else insert_missing(existing, previous, ["plan_type"])
    return {
        "dim_users": star.dim_users(raw["users"]),
        "dim_plans": star.dim_plans(spark, existing),
        "fact_subscriptions": star.fact_subscriptions(raw["subscriptions"], as_of),
        "fact_payments": star.fact_payments(raw["payments"]),
    }


def build_star(spark: SparkSession, warehouse: Warehouse, run_id: str, raw: Mapping[str, DataFrame],
               plans: DataFrame | None, as_of: dt.date) -> dict[str, DataFrame]:
    """Write the star schema of a run from its raw tables."""
    return warehouse.write_many(run_id, star_tables(spark, warehouse, raw, plans, as_of))


def build_marts(warehouse: Warehouse, run_id: str, star_tables: Mapping[str, DataFrame],
                as_of: dt.date) -> dict[str, DataFrame]:
    """Write the four marts of a run from its star schema.

    Successful payments are reduced once to (day, subscription) totals,
    kept for the run (computed before the marts start, so the concurrent
    mart jobs share them), and feed both the daily mart and, rolled up to
    months, the country mart, so payments are scanned once for both.
    """
    payments, subs = star_tables["fact_payments"], star_tables["fact_subscriptions"]
    users = star_tables["dim_users"]
    daily = marts.paid_per_subscription(payments, "day").persist(StorageLevel.MEMORY_AND_DISK)
    daily.count()
    monthly = marts.monthly_from_daily(daily)
    tables = {
        "mart_mrr_daily": marts.mrr_from_paid(daily, subs),
        "mart_churn_monthly": marts.mart_churn_monthly(subs),
        "mart_revenue_by_country": marts.country_from_paid(monthly, subs, users, users_distinct=True),
        "mart_user_cohort": marts.mart_user_cohort(users, as_of, users_distinct=True),
    }
    try:
        return warehouse.write_many(run_id, tables)
    finally:
        daily.unpersist()


def audit(written: Mapping[str, DataFrame]) -> DataFrame:
    """Row counts of the written tables (Parquet footers make these cheap)."""
    return row_count_audit(dict(written))


def raw_extract_load(spark: SparkSession, sources: Mapping[str, DataFrame], root: str) -> DataFrame:
    """Land the raw tables as a published run; returns their row counts."""
    wh, run_id = Warehouse(spark, root), new_run_id()
    raw = land_raw(wh, run_id, sources)
    wh.publish(run_id, [f"raw_{n}" for n in RAW_TABLES])
    return audit({f"raw_{n}": df for n, df in raw.items()})


def star_schema_build(spark: SparkSession, sources: Mapping[str, DataFrame], root: str,
                      as_of: dt.date) -> DataFrame:
    """Build the star schema and publish its four tables together; returns
    their row counts. Reads the newest raw tables published under ``root``,
    or the source tables where there are none."""
    wh, run_id = Warehouse(spark, root), new_run_id()
    landed = wh.read_together([f"raw_{n}" for n in RAW_TABLES])
    raw = {n: landed[f"raw_{n}"] for n in RAW_TABLES} if landed else raw_tables(sources)
    st = build_star(spark, wh, run_id, raw, sources.get("plans"), as_of)
    wh.publish(run_id, list(STAR_TABLES))
    return audit(st)


def marts_build(spark: SparkSession, sources: Mapping[str, DataFrame], root: str,
                as_of: dt.date) -> DataFrame:
    """Build the four marts and publish them together; returns their row
    counts. Reads the newest star schema published under ``root``; where
    there is none, it is derived from the source tables without being stored."""
    wh, run_id = Warehouse(spark, root), new_run_id()
    st = wh.read_together(STAR_TABLES) or star_tables(spark, wh, raw_tables(sources), sources.get("plans"), as_of)
    mt = build_marts(wh, run_id, st, as_of)
    wh.publish(run_id, list(MART_TABLES))
    return audit(mt)


def refresh_warehouse(spark: SparkSession, sources: Mapping[str, DataFrame], root: str,
                      as_of: dt.date) -> DataFrame:
    """The daily full rebuild: raw, star, marts, then the audit of all 11
    written tables. ``as_of`` replaces the clock everywhere, so two runs on
    the same input give the same tables."""
    wh, run_id = Warehouse(spark, root), new_run_id()
    raw = land_raw(wh, run_id, sources)
    st = build_star(spark, wh, run_id, raw, sources.get("plans"), as_of)
    mt = build_marts(wh, run_id, st, as_of)
    written = {**{f"raw_{n}": df for n, df in raw.items()}, **st, **mt}
    result = audit(written)
    wh.publish(run_id, list(written))
    return result


_DIM_PLANS_COUNT_SQL = """(SELECT COUNT(*) FROM (
  SELECT plan_type FROM plans
  UNION ALL
  SELECT * FROM (VALUES ('Free'), ('Basic'), ('Pro'), ('Enterprise')) AS std(plan_type)
  WHERE plan_type NOT IN (SELECT plan_type FROM plans)))"""

_RAW_COUNTS_SQL = """
SELECT 'raw_users' AS table_name, COUNT(*) AS row_count FROM users
UNION ALL SELECT 'raw_subscriptions', COUNT(*) FROM subscriptions
UNION ALL SELECT 'raw_payments', COUNT(*) FROM payments"""

_STAR_COUNTS_SQL = f"""
SELECT 'dim_users' AS table_name, COUNT(*) AS row_count FROM (
  SELECT DISTINCT user_id, email, country, marketing_channel, signup_date FROM users)
UNION ALL SELECT 'dim_plans', {_DIM_PLANS_COUNT_SQL}
UNION ALL SELECT 'fact_subscriptions', COUNT(*) FROM subscriptions
UNION ALL SELECT 'fact_payments', COUNT(*) FROM payments"""

_MART_COUNTS_SQL = """
SELECT 'mart_mrr_daily' AS table_name, COUNT(*) AS row_count FROM (
  SELECT DISTINCT p.payment_date, s.plan_type FROM payments p
  JOIN subscriptions s ON p.subscription_id = s.subscription_id WHERE p.status = 'success')
UNION ALL SELECT 'mart_churn_monthly', COUNT(*) FROM (
  SELECT DISTINCT date_trunc('month', start_date), plan_type FROM subscriptions)
UNION ALL SELECT 'mart_revenue_by_country', COUNT(*) FROM (
  SELECT DISTINCT u.country, date_trunc('month', p.payment_date) FROM payments p
  JOIN subscriptions s ON p.subscription_id = s.subscription_id
  JOIN users u ON s.user_id = u.user_id WHERE p.status = 'success')
UNION ALL SELECT 'mart_user_cohort', COUNT(*) FROM (
  SELECT DISTINCT date_trunc('month', signup_date), marketing_channel FROM users)"""

RAW_EXTRACT_LOAD_SQL = _RAW_COUNTS_SQL
STAR_SCHEMA_BUILD_SQL = _STAR_COUNTS_SQL
MARTS_BUILD_SQL = _MART_COUNTS_SQL
WAREHOUSE_REFRESH_SQL = f"{_RAW_COUNTS_SQL}\nUNION ALL{_STAR_COUNTS_SQL}\nUNION ALL{_MART_COUNTS_SQL}\n"
