"""Revenue, country and activity marts kept current from append-only streams.

Payments (and for activity also users and subscriptions) arrive as file
streams in any order and any batch split; subscriptions and users are fixed
lookups. Progress, seen pairs and running totals live in the checkpoint and
state store of the stream, so a restart resumes where it stopped, and a row is
never too late to count.

A running aggregation can add amounts but not count distinct subscriptions.
Payments therefore enter twice: once with their amounts, and once as payers
that streaming deduplication lets through only the first time its period
shows it. Both meet in one aggregation, which emits just the mart rows that a
batch changed. These are appended with their batch number, and readers take
the newest version of each row. A batch repeated after a stop appends the same
values again, which changes nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from recurwise import schemas
from recurwise.functions import month_start
from recurwise.operators import billing, marts
from recurwise.operators.joins import DEFAULT_MAX_BROADCAST_ROWS
from recurwise.sources.tables import read_if_present

MRR_SCHEMA = "date date, plan_type string, paying_subscriptions long, daily_revenue long, arpu double"
COUNTRY_SCHEMA = "country string, month date, revenue long, active_subscriptions long"
ACTIVITY_SCHEMA = ("date date, new_users long, new_subscriptions long, cancellations long, "
                   "payment_attempts long")


def file_stream(spark: SparkSession, source_dir: str, name: str, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files of source table ``name`` arriving in
    ``source_dir`` (optionally only files matching ``file_glob``), read
    with the table's declared schema."""
    reader = spark.readStream.schema(schemas.SOURCE_SCHEMAS[name])
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def _look_up(rows: DataFrame, lookup: DataFrame) -> DataFrame:
    """``rows`` joined to ``lookup`` on subscription_id: by broadcast if the
    lookup has few rows, else by a shuffle. Spark's own choice goes by file
    size, and compressed files of a few megabytes can hold millions of rows,
    too many to gather on the driver for every batch."""
    few = lookup.limit(DEFAULT_MAX_BROADCAST_ROWS + 1).count() <= DEFAULT_MAX_BROADCAST_ROWS
    return rows.join(lookup.hint("broadcast" if few else "merge"), "subscription_id")


def _added_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        period = batch.schema.names[0]
        sums = pa.Table.from_batches([batch]).group_by([period, "subscription_id"]).aggregate(
            [("net_amount", "sum"), ([], "count_all")])
        yield from (sums.select([period, "subscription_id", "net_amount_sum", "count_all"])
                    .rename_columns([period, "subscription_id", "net_amount", "paid_rows"]).to_batches())


def _amounts_and_payers(payments: DataFrame, period: str) -> DataFrame:
    """Successful payments as rows to add up: their ``net_amount`` and number
    (``paid_rows``), and each (period, subscription) once with ``payers`` 1.

    Payments of one subscription are first added up within each piece of the
    input, so that a busy subscription doesn't fill one task of the join."""
    date = F.col("payment_date")
    paid = (marts.successful_payments(payments)
            .select((date if period == "date" else month_start("payment_date")).alias(period), "subscription_id",
                    F.col("net_amount").cast("long"))
            .mapInArrow(_added_up, f"{period} date, subscription_id long, net_amount long, paid_rows long"))
    none = F.lit(0).cast("long")
    first = paid.dropDuplicates([period, "subscription_id"]).withColumns({"net_amount": none, "paid_rows": none})
    return paid.withColumn("payers", F.lit(0)).unionByName(first.withColumn("payers", F.lit(1)))


def _keep(totals: DataFrame, state_dir: str, trigger: dict | None) -> StreamingQuery:
    """Append the rows that each batch changes to ``<state_dir>/mart``, in one
    file, so that a batch appears as a whole. ``trigger`` defaults to
    processing what is available and stopping."""
    def append(changed: DataFrame, batch_id: int) -> None:
        (changed.withColumn("batch", F.lit(batch_id).cast("long")).repartition(1)
         .write.mode("append").parquet(f"{state_dir}/mart"))

    return (totals.writeStream.outputMode("update").foreachBatch(append)
            .option("checkpointLocation", f"{state_dir}/checkpoint")
            .trigger(**(trigger or {"availableNow": True})).start())


def _read(spark: SparkSession, state_dir: str, schema: str, keys: list[str]) -> DataFrame:
    """The newest version of every mart row."""
    rows = read_if_present(spark, f"{state_dir}/mart", f"{schema}, batch long")
    if rows is None:
        raise ValueError(f"no mart under {state_dir}: the stream has finished no batch")
    columns = [c for c in rows.columns if c != "batch"]
    values = F.struct(*(c for c in columns if c not in keys))
    return (rows.groupBy(*keys).agg(F.max_by(values, "batch").alias("newest"))
            .select(*keys, "newest.*").select(*columns))


def start_mrr_daily(spark: SparkSession, payments: DataFrame, subscriptions: DataFrame,
                    state_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Start keeping the daily revenue mart of every payment that the stream
    has delivered; ``read_mrr_daily`` reads it. A payment whose subscription
    isn't in ``subscriptions`` when it arrives never counts."""
    plans = subscriptions.select("subscription_id", "plan_type")
    totals = (_look_up(_amounts_and_payers(payments, "date"), plans)
              .groupBy("date", "plan_type")
              .agg(F.sum("payers").alias("paying_subscriptions"), F.sum("net_amount").alias("daily_revenue"),
                   (F.sum("net_amount") / F.sum("paid_rows")).alias("arpu")))
    return _keep(totals, state_dir, trigger)


def start_revenue_by_country(spark: SparkSession, payments: DataFrame, subscriptions: DataFrame,
                             users: DataFrame, state_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Start keeping the country mart; ``read_revenue_by_country`` reads it.
    A user with two versions counts its revenue twice, as in the full build."""
    countries = (subscriptions.select("subscription_id", "user_id").join(marts.user_countries(users), "user_id")
                 .select("subscription_id", "country", "versions"))
    totals = (_look_up(_amounts_and_payers(payments, "month"), countries)
              .groupBy("country", "month")
              .agg(F.sum(F.col("net_amount") * F.col("versions")).alias("revenue"),
                   F.sum("payers").alias("active_subscriptions")))
    return _keep(totals, state_dir, trigger)


def start_daily_activity(spark: SparkSession, users: DataFrame, subscriptions: DataFrame,
                         payments: DataFrame, state_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Start keeping the daily activity counts of the three streams;
    ``read_daily_activity`` reads them. A repeated row never counts twice,
    however late it comes."""
    events = billing.activity_events(users, subscriptions, payments)
    return _keep(billing.activity_counts(events.dropDuplicates(["date", "kind", "id"])), state_dir, trigger)


def read_mrr_daily(spark: SparkSession, state_dir: str) -> DataFrame:
    return _read(spark, state_dir, MRR_SCHEMA, ["date", "plan_type"])


def read_revenue_by_country(spark: SparkSession, state_dir: str) -> DataFrame:
    return _read(spark, state_dir, COUNTRY_SCHEMA, ["country", "month"])


def read_daily_activity(spark: SparkSession, state_dir: str) -> DataFrame:
    return _read(spark, state_dir, ACTIVITY_SCHEMA, ["date"])
