"""Estimated marts stay within their error bounds; the churn model beats
chance on held-out subscriptions."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from recurwise import jobs, schemas
from recurwise.operators import approx, risk_model
from recurwise.operators.cohorts import end_of_data
from recurwise.sources.tables import SourceTables
from tests.helpers import collect, same_rows


def test_approx_distinct_within_bounds(spark, data_root):
    tables = f"{data_root}/odd"
    est = {(r[0], r[1]): r for r in jobs.approx_paying_subscriptions_daily(spark, tables).collect()}
    exact = {(r[0], r[1]): r for r in jobs.mart_mrr_daily(spark, tables).collect()}
    assert est.keys() == exact.keys()
    for k, e in exact.items():
        a = est[k]
        assert a[3] == e[3] and abs(a[4] - e[4]) < 1e-6
        if e[2] < 20:
            assert a[2] == e[2]
        assert abs(a[2] - e[2]) <= 0.05 * e[2]
    est = {(r[0], r[1]): r for r in jobs.approx_country_active_subscriptions(spark, tables).collect()}
    exact = {(r[0], r[1]): r for r in jobs.mart_revenue_by_country(spark, tables).collect()}
    assert est.keys() == exact.keys()
    for k, e in exact.items():
        assert est[k][2] == e[2]
        assert abs(est[k][3] - e[3]) <= 0.05 * e[3]


def test_approx_quantiles_rank_error(spark, data_root):
    t = SourceTables(spark, f"{data_root}/sf0.001")
    as_of = dt.date(2026, 7, 27)
    est = approx.approx_subscription_days_quantiles(t.subscriptions, as_of).collect()
    days = (t.subscriptions.select("plan_type", F.datediff(
        F.coalesce("cancelled_at", F.lit(as_of)), "start_date").alias("d")).collect())
    by_plan: dict[str, list[int]] = {}
    for plan, d in days:
        by_plan.setdefault(plan, []).append(d)
    for plan, total, *qs in est:
        values = sorted(by_plan[plan])
        assert total == len(values)
        for q, v in zip((0.5, 0.9, 0.99), qs):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            target = q * total
            assert lo - 0.01 * total - 1 <= target <= hi + 0.01 * total + 1


def _planted_business(spark, n=3000, seed=7):
    """Made-up subscriptions where a failed first charge makes an early
    cancellation likely; includes owners missing, null countries, null
    refund flags and a repeated payment row."""
    rng = random.Random(seed)
    start0 = dt.date(2026, 3, 1)
    users, subs, pays = [], [], []
    for i in range(1, n + 1):
        start = start0 + dt.timedelta(days=rng.randrange(0, 140))
        failed = rng.random() < 0.3
        churn_early = rng.random() < (0.8 if failed else 0.05)
        cancelled = start + dt.timedelta(days=rng.randrange(1, 25)) if churn_early else None
        if cancelled and cancelled > dt.date(2026, 7, 26):
            cancelled = None
        uid = None if i % 97 == 0 else i
        users.append((i, f"user{i}@example.test", None if i % 11 == 0 else "kr",
                      ["Organic", "Referral", " ads "][i % 3], start, dt.datetime(2026, 7, 26, 9)))
        subs.append((i, uid, ["Basic", "Pro"][i % 2], start, "cancelled" if cancelled else "active",
                     cancelled, dt.datetime(2026, 7, 26, 9)))
        pays.append((i, i, 29000, start, "failed" if failed else "success",
                     None if i % 13 == 0 else False, dt.datetime(2026, 7, 26, 9)))
    pays.append(pays[0])
    return (spark.createDataFrame(users, schemas.USERS), spark.createDataFrame(subs, schemas.SUBSCRIPTIONS),
            spark.createDataFrame(pays, schemas.PAYMENTS))


def test_churn_model_held_out_auc(spark):
    users, subs, pays = _planted_business(spark)
    feats = risk_model.subscription_features(subs, users, pays)
    labelled, young = risk_model.label_and_split(feats, end_of_data(subs), 30)
    train = labelled.where(F.col("subscription_id") % 5 != 0)
    held_out = labelled.where(F.col("subscription_id") % 5 == 0)
    model = risk_model.fit_churn_model(train)
    scored = model.transform(held_out)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(scored)
    assert auc > 0.8
    out = risk_model.early_churn_risk(subs, users, pays)
    assert out.count() == young.count() > 0
    probs = [r[0] for r in out.select("churn_probability").collect()]
    assert all(0.0 <= p <= 1.0 for p in probs)


def test_hot_key_split_join_equals_plain_join(spark):
    from recurwise.operators.joins import join_splitting_hot_keys
    # One key holds a third of the fact rows; a null key and an unknown key are included.
    fact = spark.range(0, 3000).select(
        F.when(F.col("id") % 3 == 0, F.lit(1)).when(F.col("id") == 7, F.lit(None))
        .when(F.col("id") == 8, F.lit(999)).otherwise(F.col("id") % 50).cast("long").alias("k"),
        F.col("id").alias("v"))
    dim = spark.range(0, 50).select(F.col("id").alias("k"), (F.col("id") * 10).alias("d"))
    for how in ("inner", "left"):
        plain = collect(fact.join(dim, "k", how))
        split = collect(join_splitting_hot_keys(fact, dim, "k", how, hot_rows=500))
        assert same_rows(split, plain) and len(plain) >= 2900
        # More hot keys than the bound: only the largest are split.
        largest = collect(join_splitting_hot_keys(fact, dim, "k", how, hot_rows=1, max_hot_keys=3))
        assert same_rows(largest, plain)
