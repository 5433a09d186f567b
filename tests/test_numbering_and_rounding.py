"""Exact rounding, gap-free numbering and the exact-size seeded sample."""

from __future__ import annotations

from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from recurwise.functions import pct_half_up, ratio_half_up
from recurwise.operators.billing import quota_sample, quota_size
from recurwise.operators.maintenance import number_rows


def _half_up(n: int, d: int, places: int, factor: int) -> float:
    q = Fraction(n * factor, d) * 10 ** places
    mag = int(abs(q) + Fraction(1, 2))
    return (mag if q >= 0 else -mag) / 10 ** places


def test_percent_rounding_is_exact_on_halves(spark):
    pairs = [(23, 160), (1, 8), (1, 3), (2, 3), (0, 7), (7, 7), (1, 200), (3, 400), (-1, 8)]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r[0] for r in df.select(pct_half_up("n", "d", 2)).collect()]
    assert got == [_half_up(n, d, 2, 100) for n, d in pairs]
    assert got[0] == 14.38


def test_zero_denominator_gives_null(spark):
    df = spark.createDataFrame([(1, 0), (None, 3)], "n long, d long")
    assert [r[0] for r in df.select(ratio_half_up("n", "d", 1)).collect()] == [None, None]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**9, 10**9), st.integers(1, 10**7)), min_size=1, max_size=30))
def test_mean_rounding_matches_exact_fractions(spark, pairs):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r[0] for r in df.select(ratio_half_up("n", "d", 1)).collect()]
    assert got == [_half_up(n, d, 1, 1) for n, d in pairs]


def test_number_rows_gap_free_and_partition_independent(spark):
    base = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k"),
                                       (F.col("id") % 3).alias("g"))
    a = number_rows(base.repartition(3), [F.col("k")], start=101).orderBy("k").collect()
    b = number_rows(base.repartition(17), [F.col("k")], start=101).orderBy("k").collect()
    assert [r["row_number"] for r in a] == list(range(101, 5101))
    assert [tuple(r) for r in a] == [tuple(r) for r in b]


def test_number_rows_of_empty_input(spark):
    empty = spark.range(0).select(F.col("id").alias("k"))
    assert number_rows(empty, [F.col("k")]).count() == 0


@pytest.mark.parametrize("n,k", [(0, 0), (2, 1), (66, 1), (67, 2), (100, 3)])
def test_quota_size_and_sample(spark, n, k):
    assert quota_size(n, 0.03) == k
    pool = spark.range(0, n).select(F.col("id").alias("subscription_id"))
    first = quota_sample(pool.repartition(4), "subscription_id", seed=42)
    second = quota_sample(pool.repartition(9), "subscription_id", seed=42)
    ids = sorted(r[0] for r in first.collect())
    assert len(ids) == k and len(set(ids)) == k
    assert ids == sorted(r[0] for r in second.collect())


def test_quota_sample_depends_on_seed(spark):
    pool = spark.range(0, 1000).select(F.col("id").alias("subscription_id"))
    a = {r[0] for r in quota_sample(pool, "subscription_id", seed=1).collect()}
    b = {r[0] for r in quota_sample(pool, "subscription_id", seed=2).collect()}
    assert len(a) == len(b) == 30 and a != b


def test_number_rows_splits_a_large_group_of_equal_rows(spark):
    # A third of the rows are identical copies: they still get distinct, gap-free numbers.
    df = spark.range(0, 3000).select(F.when(F.col("id") % 3 == 0, F.lit(-1)).otherwise(F.col("id")).alias("v"))
    out = number_rows(df.repartition(6), [F.col("v")], start=1)
    nums = sorted(r[0] for r in out.select("row_number").collect())
    assert nums == list(range(1, 3001))
    copies = sorted(r[0] for r in out.where(F.col("v") == -1).select("row_number").collect())
    assert copies == list(range(1, 1001))


def test_quota_sample_equals_brute_force(spark):
    import hashlib
    ids = list(range(5, 4005, 3))
    pool = spark.createDataFrame([(i,) for i in ids], "subscription_id long")
    got = sorted(r[0] for r in quota_sample(pool.repartition(5), "subscription_id", seed=42).collect())

    def rank(i):
        return (int(hashlib.md5(f"42:{i}".encode()).hexdigest()[:15], 16), i)

    want = sorted(sorted(ids, key=rank)[:quota_size(len(ids), 0.03)])
    assert got == want
