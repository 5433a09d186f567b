"""Joining a large fact table to a dimension when a few keys are hot.

A shuffle join sends every row of a key to one task, so a key holding a
third of the fact rows makes one task do a third of the work. Here the
keys are first counted with map-side partial aggregation; keys with at
least ``hot_rows`` rows are hot. The ``max_hot_keys`` largest of them are
fetched, their dimension rows (one per key, the dimension being keyed) are
broadcast, and the hot fact rows are joined where they lie, with no shuffle.
All other rows, which spread evenly, take the ordinary shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recurwise.session import shared_dir

DEFAULT_HOT_ROWS = 1_000_000
DEFAULT_MAX_HOT_KEYS = 10_000
DEFAULT_MAX_BROADCAST_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows
    (counted, reading at most ``max_rows + 1``), else unchanged so the
    planner picks a shuffle join. For lookup tables such as the price list,
    whose few keys would otherwise gather a fact table into a few tasks."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def store_and_broadcast_if_small(df: DataFrame) -> DataFrame:
    """``broadcast_if_small`` for the result of a costly query, which is
    stored in the shared folder first, so that counting doesn't repeat it."""
    shared_dir(df.sparkSession)
    return broadcast_if_small(df.checkpoint())


def hot_keys(fact: DataFrame, key: str, hot_rows: int = DEFAULT_HOT_ROWS,
             max_keys: int = DEFAULT_MAX_HOT_KEYS) -> list:
    """The largest keys of ``fact``, at most ``max_keys``, that hold at
    least ``hot_rows`` rows each."""
    rows = (fact.where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.count(F.lit(1)).alias("__rows"))
            .where(F.col("__rows") >= hot_rows)
            .orderBy(F.col("__rows").desc(), key).limit(max_keys).collect())
    return [r[0] for r in rows]


def join_splitting_hot_keys(fact: DataFrame, dim: DataFrame, key: str, how: str = "inner",
                            hot_rows: int = DEFAULT_HOT_ROWS,
                            max_hot_keys: int = DEFAULT_MAX_HOT_KEYS) -> DataFrame:
    """``fact.join(dim, key, how)`` for a ``dim`` with one row per key
    (``how`` is 'inner' or 'left'), with hot keys joined by broadcast."""
    keys = hot_keys(fact, key, hot_rows, max_hot_keys)
    if not keys:
        return fact.join(dim, key, how)
    is_hot = F.col(key).isin(keys)
    hot_fact = fact.where(is_hot)
    cold_fact = fact.where(~is_hot | F.col(key).isNull())
    hot_dim = F.broadcast(dim.where(is_hot))
    return (hot_fact.join(hot_dim, key, how)
            .unionByName(cold_fact.join(dim, key, how)))
