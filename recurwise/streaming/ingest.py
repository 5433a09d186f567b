"""Streaming ingest of the processor's outcome feed into payments.

Two streams read the feed, one for the charges that can be loaded and one for
those that can't. Both drop re-delivered charges by streaming deduplication
and append to Parquet folders through Spark's file sink, which shows every
batch exactly once, also after a restart.

Payment ids come from counters in the streaming state. Charges are dealt into
``ID_LANES`` lanes by their reference, and a lane hands out only ids with its
own remainder, so lanes never clash and need not wait for each other.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from recurwise.functions import ntz_literal
from recurwise.plans.ingest import INGESTED_COLUMNS, outcome_to_payment, quarantine_reason
from recurwise.sources.tables import read_if_present

ID_LANES = 1024
STREAM_COLUMNS = [c for c in INGESTED_COLUMNS if c != "created_at"]
INGESTED_SCHEMA = ("payment_id long, charge_ref string, subscription_id long, amount long, payment_date date, "
                   "status string, refund_flag boolean, created_at timestamp_ntz")
QUARANTINE_SCHEMA = ("charge_ref string, subscription_id long, amount long, payment_date string, outcome string, "
                     "received_at timestamp_ntz, reason string")


def with_payment_ids(charges: DataFrame, above: int) -> DataFrame:
    """A stream of charges with a ``payment_id`` each: unique, larger than
    ``above``, and not given out before by the same stream."""
    first = (above // ID_LANES + 1) * ID_LANES
    columns = charges.columns

    def number(lane: tuple, parts: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        free = max(first + lane[0], state.get[0] if state.exists else 0)
        for part in parts:
            ids = range(free, free + len(part) * ID_LANES, ID_LANES)
            free += len(part) * ID_LANES
            yield part[columns].assign(payment_id=list(ids))
        state.update((free,))

    lane = F.pmod(F.xxhash64("charge_ref"), F.lit(ID_LANES)).alias("lane")
    fields = ", ".join(f"`{name}` {kind}" for name, kind in charges.dtypes)
    return (charges.select("*", lane).groupBy("lane")
            .applyInPandasWithState(number, f"{fields}, payment_id long", "free long", "append", "NoTimeout"))


def _append(rows: DataFrame, state_dir: str, name: str, trigger: dict | None) -> StreamingQuery:
    return (rows.writeStream.format("parquet").outputMode("append")
            .option("path", f"{state_dir}/{name}").option("checkpointLocation", f"{state_dir}/checkpoint-{name}")
            .trigger(**(trigger or {"availableNow": True})).start())


def start_charge_outcome_ingest(spark: SparkSession, outcomes: DataFrame, payments: DataFrame,
                                state_dir: str, now: dt.datetime | None = None,
                                trigger: dict | None = None) -> list[StreamingQuery]:
    """Start appending the outcome stream to payments under ``state_dir``:
    new payments in ``ingested``, rejected charges with their reason in
    ``quarantine``. Returns both streams."""
    charges = outcomes.withColumn("reason", quarantine_reason()).dropDuplicates(["charge_ref"])
    good = outcome_to_payment(charges.where(F.col("reason").isNull()))
    top = payments.agg(F.max("payment_id")).first()[0] or 0
    rows = (with_payment_ids(good, top)
            .withColumn("created_at", ntz_literal(now or dt.datetime.now())).select(*INGESTED_COLUMNS))
    return [_append(rows, state_dir, "ingested", trigger),
            _append(charges.where(F.col("reason").isNotNull()), state_dir, "quarantine", trigger)]


def read_ingested(spark: SparkSession, state_dir: str) -> DataFrame:
    """Every payment row that the stream has appended."""
    rows = read_if_present(spark, f"{state_dir}/ingested", INGESTED_SCHEMA)
    return (spark.createDataFrame([], INGESTED_SCHEMA) if rows is None else rows).select(*STREAM_COLUMNS)


def read_quarantine(spark: SparkSession, state_dir: str) -> DataFrame:
    """Every charge that the stream has quarantined, with its reason."""
    rows = read_if_present(spark, f"{state_dir}/quarantine", QUARANTINE_SCHEMA)
    return spark.createDataFrame([], QUARANTINE_SCHEMA) if rows is None else rows
