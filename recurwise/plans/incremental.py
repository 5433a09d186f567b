"""Refreshing the daily revenue mart from newly loaded payments only.

Every load of payments arrives as new files in one folder. A refresh runs the
stream of the daily revenue mart until it has read the files that no earlier
refresh has read, and then stops. The stream's checkpoint records which files
were processed, whatever the insert time of their rows, and only the mart rows
that the new payments change are written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recurwise.streaming.marts import file_stream, read_mrr_daily, start_mrr_daily


def refresh_mrr_daily(spark: SparkSession, payments_dir: str, subscriptions: DataFrame,
                      state_dir: str) -> DataFrame:
    """Fold every new payments file in ``payments_dir`` into the daily revenue
    mart kept under ``state_dir``; returns the mart. Files must not be changed
    after they have arrived."""
    payments = file_stream(spark, payments_dir, "payments")
    start_mrr_daily(spark, payments, subscriptions, state_dir).awaitTermination()
    return read_mrr_daily(spark, state_dir)
