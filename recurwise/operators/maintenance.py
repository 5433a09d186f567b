"""Table maintenance: insert-if-absent, appends with defaults, sequential
ids and applying cancellation requests to a snapshot.

Parquet tables are immutable, so every operator returns a new snapshot that
the caller writes to a new location.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recurwise import schemas
from recurwise.functions import ntz_literal
from recurwise.session import shared_dir


def insert_missing(existing: DataFrame, incoming: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rows of ``existing`` plus the rows of ``incoming`` whose key is absent
    from it; existing rows win, and repeated incoming keys insert once."""
    key = list(key)
    new = incoming.dropDuplicates(key).join(existing.select(*key), key, "left_anti")
    return existing.unionByName(new.select(*existing.columns))


def with_defaults(rows: DataFrame, schema: T.StructType, defaults: dict) -> DataFrame:
    """Shape a batch to ``schema``: columns the batch omits get their default
    (or null when there is none); columns it carries, nulls included, are
    kept as given."""
    cols = []
    for f in schema.fields:
        if f.name in rows.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            value = defaults.get(f.name)
            lit = (ntz_literal(value) if isinstance(value, dt.datetime) and f.dataType == T.TimestampNTZType()
                   else F.lit(value).cast(f.dataType))
            cols.append(lit.alias(f.name))
    return rows.select(*cols)


def append_with_defaults(existing: DataFrame, rows: DataFrame, schema: T.StructType,
                         defaults: dict, now: dt.datetime | None = None) -> DataFrame:
    """Append a batch to a table snapshot, filling omitted columns with the
    table defaults; ``created_at`` defaults to ``now``."""
    full = dict(defaults)
    if now is not None and "created_at" in schema.fieldNames():
        full.setdefault("created_at", now)
    batch = with_defaults(rows, schema, full)
    return existing.select(*schema.fieldNames()).unionByName(batch)


def append_rows(existing: DataFrame, rows: DataFrame, table: str, now: dt.datetime) -> DataFrame:
    """Append a batch to source table ``table`` with that table's defaults:
    status 'active' for subscriptions, status 'success' and no refund for
    payments, and ``created_at`` = ``now``. An explicit null stays null."""
    return append_with_defaults(existing, rows, schemas.SOURCE_SCHEMAS[table],
                                schemas.TABLE_DEFAULTS.get(table, {}), now)


def assign_keys(rows: DataFrame, existing: DataFrame, key: str,
                order_by: Sequence[Column]) -> DataFrame:
    """Give new rows unique, increasing ``key`` values above the largest key
    in ``existing``, in ``order_by`` order, so child rows can refer to
    them; equal to what an auto-increment column would hand out."""
    top = existing.agg(F.max(key)).first()[0] or 0
    return number_rows(rows.drop(key) if key in rows.columns else rows, order_by,
                       start=top + 1, name=key)


def number_rows(df: DataFrame, order_by: Sequence[Column], start: int = 1,
                name: str = "row_number", break_ties: bool = True) -> DataFrame:
    """Number the rows 0-gap in ``order_by`` order, beginning at ``start``.

    A global window would pull every row into one task, so the rows are
    range-partitioned and sorted by the order (Spark samples the range
    bounds, which balances even a skewed order key), each row gets its
    position inside its partition, and per-partition counts (one small row
    per partition) become offsets. The sorted rows are checkpointed to the
    shared folder first, so the count and the numbering see the same
    partitions and a lost executor cannot reshuffle them in between.

    With ``break_ties`` rows equal in the order get a final tiebreaker (their
    position in the input), so even a large group of identical rows is
    split across range partitions instead of landing in one task; callers
    use it where equal rows are interchangeable.
    """
    spark = df.sparkSession
    shared_dir(spark)
    pid, pos, tie = "__part", "__pos", "__tie"
    if break_ties:
        df = df.withColumn(tie, F.monotonically_increasing_id())
        order_by = [*order_by, F.col(tie)]
    ordered = (df.orderBy(*order_by)
               .withColumn(pid, F.spark_partition_id())
               .withColumn(pos, F.monotonically_increasing_id()))
    ordered = ordered.withColumn(pos, F.col(pos) - F.shiftleft(F.col(pid).cast("long"), 33))
    ordered = ordered.checkpoint(eager=True)
    counts = sorted(ordered.groupBy(pid).count().collect())
    offsets, running = [], 0
    for row in counts:
        offsets.append((row[0], running))
        running += row[1]
    offset_df = spark.createDataFrame(offsets, T.StructType([
        T.StructField(pid, T.IntegerType()), T.StructField("__offset", T.LongType())]))
    numbered = ordered.join(F.broadcast(offset_df), pid)
    numbered = numbered.withColumn(
        name, F.lit(start).cast("long") + F.col("__offset") + F.col(pos))
    return numbered.drop(pid, pos, tie, "__offset")


def apply_cancellations(subscriptions: DataFrame, cancellations: DataFrame) -> DataFrame:
    """A new subscription snapshot with the cancellation requests applied.

    Each subscription with at least one request becomes 'cancelled' with
    ``cancelled_at`` the earliest requested date; every other column and
    every other subscription stays as it was (``created_at`` included).
    Requests for unknown ids are ignored and repeated requests act once.
    """
    effective = (cancellations.groupBy("subscription_id")
                 .agg(F.min("cancel_date").alias("__effective")))
    joined = subscriptions.join(effective, "subscription_id", "left")
    hit = F.col("__effective").isNotNull()
    return joined.select(
        *[F.when(hit, F.lit("cancelled")).otherwise(F.col("status")).alias("status")
          if c == "status" else
          F.when(hit, F.col("__effective")).otherwise(F.col("cancelled_at")).alias("cancelled_at")
          if c == "cancelled_at" else F.col(c)
          for c in subscriptions.columns])


APPLY_CANCELLATIONS_SQL = """
WITH e AS (SELECT subscription_id, MIN(cancel_date) AS d FROM cancellations GROUP BY subscription_id)
SELECT s.subscription_id, s.user_id, s.plan_type, s.start_date,
       CASE WHEN e.d IS NOT NULL THEN 'cancelled' ELSE s.status END AS status,
       CASE WHEN e.d IS NOT NULL THEN e.d ELSE s.cancelled_at END AS cancelled_at,
       s.created_at
FROM subscriptions s LEFT JOIN e ON s.subscription_id = e.subscription_id
"""
