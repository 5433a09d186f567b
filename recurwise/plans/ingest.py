"""Turning the card processor's outcome feed into payment rows.

Each charge (one ``charge_ref``, however often re-delivered) becomes at most
one payment. Charges with an unknown outcome, an unreadable payment date or
no subscription are quarantined with a reason instead of being loaded.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recurwise import schemas
from recurwise.functions import ntz_literal, parse_iso_date, trimmed_lower
from recurwise.operators.maintenance import append_with_defaults, number_rows
from recurwise.sources.tables import read_if_present

VALID_OUTCOMES = ("success", "failed", "refunded")
INGESTED_COLUMNS = ["payment_id", "charge_ref", "subscription_id", "amount", "payment_date",
                    "status", "refund_flag", "created_at"]


def quarantine_reason() -> Column:
    """Why a charge cannot be loaded, or null when it can."""
    o = trimmed_lower("outcome")
    return (F.when(o.isNull() | ~o.isin(*VALID_OUTCOMES), F.lit("unknown_outcome"))
            .when(parse_iso_date("payment_date").isNull(), F.lit("bad_payment_date"))
            .when(F.col("subscription_id").isNull(), F.lit("missing_subscription")))


def outcome_to_payment(charges: DataFrame) -> DataFrame:
    """Loadable charges as payment columns (without id or insert time)."""
    o = trimmed_lower("outcome")
    return charges.select(
        "charge_ref", "subscription_id", "amount",
        parse_iso_date("payment_date").alias("payment_date"),
        F.when(o == "failed", F.lit("failed")).otherwise(F.lit("success")).alias("status"),
        (o == "refunded").alias("refund_flag"))


def split_outcomes(outcomes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(loadable charges, quarantined charges with ``reason``), one row per
    charge_ref."""
    charges = outcomes.dropDuplicates(["charge_ref"]).withColumn("reason", quarantine_reason())
    good = charges.where(F.col("reason").isNull()).drop("reason")
    bad = charges.where(F.col("reason").isNotNull())
    return good, bad


def _committed_rows(spark: SparkSession, state_dir: str, name: str) -> DataFrame | None:
    """Rows that every committed run wrote to ``name`` (None before the first commit)."""
    runs = read_if_present(spark, f"{state_dir}/commits", "run_id string")
    if runs is None:
        return None
    rows = spark.read.option("basePath", f"{state_dir}/{name}").parquet(f"{state_dir}/{name}")
    return rows.withColumnRenamed("run", "run_id").join(runs, "run_id", "left_semi").drop("run_id")


def ingest_charge_outcomes(spark: SparkSession, outcomes: DataFrame, payments: DataFrame,
                           now: dt.datetime, state_dir: str, run_id: str) -> DataFrame:
    """Load the outcome feed into payments; returns this run's new rows.

    Charges loaded or quarantined by an earlier committed run are skipped, so
    a rerun writes nothing twice. New rows get consecutive ids from one above the
    largest id in payments and in earlier runs, in (payment_date,
    charge_ref) order. The run writes its rows to ``ingested/run=<run_id>``
    and its quarantined charges to ``quarantine/run=<run_id>``, then commits
    with ``commits/run=<run_id>``, written last; a run that stopped before
    its commit is ignored. ``payments_with_loads`` reads the payments table
    with the committed rows appended.
    ``run_id`` must be new: nothing is ever overwritten.
    """
    good, bad = split_outcomes(outcomes)
    start = payments.agg(F.max("payment_id")).first()[0] or 0
    loaded = _committed_rows(spark, state_dir, "ingested")
    if loaded is not None:
        good = good.join(loaded.select("charge_ref"), "charge_ref", "left_anti")
        seen = loaded.select("charge_ref").union(_committed_rows(spark, state_dir, "quarantine").select("charge_ref"))
        bad = bad.join(seen, "charge_ref", "left_anti")
        start = max(start, loaded.agg(F.max("payment_id")).first()[0] or 0)
    rows = outcome_to_payment(good)
    numbered = number_rows(rows, [F.col("payment_date"), F.col("charge_ref")], start=start + 1,
                           name="payment_id")
    new = numbered.withColumn("created_at", ntz_literal(now)).select(*INGESTED_COLUMNS)
    new.write.mode("errorifexists").parquet(f"{state_dir}/ingested/run={run_id}")
    bad.write.mode("errorifexists").parquet(f"{state_dir}/quarantine/run={run_id}")
    (spark.createDataFrame([(run_id,)], "run_id string").coalesce(1)
     .write.mode("errorifexists").parquet(f"{state_dir}/commits/run={run_id}"))
    return spark.read.parquet(f"{state_dir}/ingested/run={run_id}")


def payments_with_loads(spark: SparkSession, payments: DataFrame, state_dir: str) -> DataFrame:
    """The payments table followed by the rows of every committed load."""
    columns = schemas.PAYMENTS.fieldNames()
    loaded = _committed_rows(spark, state_dir, "ingested")
    payments = payments.select(*columns)
    return payments if loaded is None else payments.unionByName(loaded.select(*columns))


def assign_payment_ids(outcomes: DataFrame, payments: DataFrame) -> DataFrame:
    """Number every outcome row (repeats included) from one above the
    largest payment id, in (received_at, charge_ref, other columns) order;
    ids have no gaps or repeats whatever the partitioning."""
    start = (payments.agg(F.max("payment_id")).first()[0] or 0) + 1
    order = [F.col("received_at"), F.col("charge_ref")] + [
        F.col(c).asc_nulls_first() for c in outcomes.columns if c not in ("received_at", "charge_ref")]
    numbered = number_rows(outcomes, order, start=start, name="payment_id")
    return numbered.select("payment_id", *outcomes.columns)


def append_outcome_batch(payments: DataFrame, outcomes: DataFrame, now: dt.datetime) -> DataFrame:
    """Payments plus the outcome feed as a batch of charges that only carry
    subscription, amount and date: ids as in ``assign_payment_ids``, other
    columns from the table defaults (status 'success', no refund, inserted
    ``now``)."""
    ided = assign_payment_ids(outcomes, payments)
    batch = ided.select("payment_id", "subscription_id", "amount",
                        parse_iso_date("payment_date").alias("payment_date"))
    return append_with_defaults(payments, batch, schemas.PAYMENTS, schemas.PAYMENT_DEFAULTS, now)


CHARGE_OUTCOME_INGEST_SQL = """
WITH c AS (SELECT DISTINCT * FROM charge_outcomes),
ok AS (
  SELECT charge_ref, subscription_id, amount, lower(trim(outcome)) AS o,
         CASE WHEN regexp_full_match(payment_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(payment_date AS DATE) END AS d
  FROM c)
SELECT CAST((SELECT MAX(payment_id) FROM payments) + ROW_NUMBER() OVER (ORDER BY d, charge_ref) AS BIGINT)
           AS payment_id,
       charge_ref, subscription_id, amount, d AS payment_date,
       CASE WHEN o = 'failed' THEN 'failed' ELSE 'success' END AS status,
       o = 'refunded' AS refund_flag,
       TIMESTAMP '2026-08-01 00:00:00' AS created_at
FROM ok
WHERE o IN ('success', 'failed', 'refunded') AND d IS NOT NULL AND subscription_id IS NOT NULL
"""

ASSIGN_PAYMENT_IDS_SQL = """
SELECT CAST((SELECT MAX(payment_id) FROM payments) + ROW_NUMBER() OVER (
           ORDER BY received_at, charge_ref, subscription_id NULLS FIRST, amount NULLS FIRST,
                    payment_date NULLS FIRST, outcome NULLS FIRST) AS BIGINT) AS payment_id,
       charge_ref, subscription_id, amount, payment_date, outcome, received_at
FROM charge_outcomes
"""

PAYMENTS_APPEND_WITH_DEFAULTS_SQL = """
SELECT payment_id, subscription_id, amount, payment_date, status, refund_flag, created_at FROM payments
UNION ALL
SELECT CAST((SELECT MAX(payment_id) FROM payments) + ROW_NUMBER() OVER (
           ORDER BY received_at, charge_ref, subscription_id NULLS FIRST, amount NULLS FIRST,
                    payment_date NULLS FIRST, outcome NULLS FIRST) AS BIGINT),
       subscription_id, amount,
       CASE WHEN regexp_full_match(payment_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN TRY_CAST(payment_date AS DATE) END,
       'success', false, TIMESTAMP '2026-08-01 00:00:00'
FROM charge_outcomes
"""
