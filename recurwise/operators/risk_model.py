"""Early-churn risk: learn from matured subscriptions who cancels within the
horizon, and score the subscriptions still too young to judge.

Training rows are the subscriptions started at least ``horizon`` days
before the data ends (their 30-day outcome is known); the label is a
cancellation within ``horizon`` days. Features are what is known in the
first days of a subscription: its plan, the owner's channel and country
(text normalised), the weekday it started, how many subscriptions the owner
holds, how its first billing day went (a failed charge, a refund, a charge
below list price) and, when requests are given, how many cancellation
requests were filed in its first week. Every feature is built with joins and
aggregations (payments are reduced per subscription and day before they
meet the subscriptions), and the model is Spark MLlib's logistic
regression, trained in parallel over the partitions.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recurwise.functions import days_between, trimmed_lower
from recurwise.operators.cohorts import end_of_data
from recurwise.operators.joins import broadcast_if_small, join_splitting_hot_keys

CATEGORICAL = ["plan_type", "channel", "country_code", "start_weekday"]
NUMERIC = ["owner_subscriptions", "first_day_failed", "first_day_refunded", "first_day_discounted",
           "first_day_charges", "first_week_requests"]
FIRST_WEEK = 7


def subscription_features(subscriptions: DataFrame, users: DataFrame, payments: DataFrame,
                          price_list: DataFrame | None = None,
                          cancellations: DataFrame | None = None) -> DataFrame:
    """One feature row per subscription (plus its dates for labelling).

    With ``cancellations``, ``first_week_requests`` counts the distinct
    cancellation requests filed within a week of the start: known a week
    in, for matured and young subscriptions alike.
    """
    owner = (users.groupBy("user_id")
             .agg(F.min(trimmed_lower("marketing_channel")).alias("channel"),
                  F.min(F.upper(F.trim("country"))).alias("country_code")))
    owner_subs = (subscriptions.where(F.col("user_id").isNotNull())
                  .groupBy("user_id").agg(F.count(F.lit(1)).alias("owner_subscriptions")))
    per_day = (payments.where(F.col("subscription_id").isNotNull())
               .groupBy("subscription_id", "payment_date")
               .agg(F.count_if(F.col("status") == "failed").alias("failed"),
                    F.count_if(F.coalesce(F.col("refund_flag"), F.lit(False))).alias("refunded"),
                    F.min("amount").alias("min_amount"),
                    F.count(F.lit(1)).alias("charges")))
    subs = subscriptions.select("subscription_id", "user_id", "plan_type", "start_date", "cancelled_at")
    first_day = (per_day.join(subs.select("subscription_id", "start_date"), "subscription_id")
                 .where(F.col("payment_date") == F.col("start_date"))
                 .select("subscription_id", "failed", "refunded", "min_amount", "charges"))
    owners = owner.join(owner_subs, "user_id", "full")
    feats = (join_splitting_hot_keys(subs, owners, "user_id", "left")
             .join(first_day, "subscription_id", "left"))
    if cancellations is not None:
        requests = (cancellations.join(subs.select("subscription_id", "start_date"), "subscription_id")
                    .where(days_between(F.to_date("requested_at"), "start_date") <= FIRST_WEEK)
                    .groupBy("subscription_id")
                    .agg(F.count_distinct("request_id").alias("first_week_requests")))
        feats = feats.join(requests, "subscription_id", "left")
    else:
        feats = feats.withColumn("first_week_requests", F.lit(None).cast("long"))
    if price_list is not None:
        feats = feats.join(broadcast_if_small(
            price_list.select("plan_type", F.col("monthly_price").alias("list_price"))), "plan_type", "left")
    else:
        feats = feats.withColumn("list_price", F.lit(None).cast("long"))
    return feats.select(
        "subscription_id", "plan_type", "start_date", "cancelled_at",
        F.coalesce("channel", F.lit("unknown")).alias("channel"),
        F.coalesce("country_code", F.lit("unknown")).alias("country_code"),
        F.dayofweek("start_date").cast("string").alias("start_weekday"),
        F.coalesce("owner_subscriptions", F.lit(0)).cast("double").alias("owner_subscriptions"),
        (F.coalesce("failed", F.lit(0)) > 0).cast("double").alias("first_day_failed"),
        (F.coalesce("refunded", F.lit(0)) > 0).cast("double").alias("first_day_refunded"),
        F.coalesce(F.col("min_amount") < F.col("list_price"), F.lit(False)).cast("double")
        .alias("first_day_discounted"),
        F.coalesce("charges", F.lit(0)).cast("double").alias("first_day_charges"),
        F.coalesce("first_week_requests", F.lit(0)).cast("double").alias("first_week_requests"),
    )


def label_and_split(features: DataFrame, end: F.Column, horizon: int) -> tuple[DataFrame, DataFrame]:
    """(matured rows with ``label``, immature rows not cancelled yet) relative to ``end``."""
    matured = days_between(end, "start_date") >= horizon
    early = (F.col("cancelled_at").isNotNull()
             & (days_between("cancelled_at", "start_date") <= horizon)).cast("double")
    return (features.where(matured).withColumn("label", early),
            features.where(~matured & F.col("cancelled_at").isNull()))


def churn_pipeline(reg_param: float = 0.01, max_iter: int = 30) -> Pipeline:
    """Index and one-hot the categorical features, assemble, and fit a
    class-weighted logistic regression (early churn is rare)."""
    indexer = StringIndexer(inputCols=CATEGORICAL, outputCols=[f"{c}_idx" for c in CATEGORICAL],
                            handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL],
                            outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORICAL] + NUMERIC,
                                outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight",
                            regParam=reg_param, maxIter=max_iter, tol=1e-5)
    return Pipeline(stages=[indexer, encoder, assembler, lr])


def with_class_weights(labelled: DataFrame) -> DataFrame:
    """Weight each class by the other's share so both count equally."""
    rate = labelled.agg(F.avg("label")).first()[0] or 0.0
    rate = min(max(rate, 1e-6), 1 - 1e-6)
    return labelled.withColumn("weight", F.when(F.col("label") > 0, F.lit(1 - rate)).otherwise(F.lit(rate)))


def fit_churn_model(labelled: DataFrame, reg_param: float = 0.01) -> PipelineModel:
    return churn_pipeline(reg_param).fit(with_class_weights(labelled))


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Churn probability per subscription."""
    scored = model.transform(rows)
    return scored.select("subscription_id", "plan_type", "start_date",
                         vector_to_array("probability")[1].alias("churn_probability"))


def early_churn_risk(subscriptions: DataFrame, users: DataFrame, payments: DataFrame,
                     price_list: DataFrame | None = None, horizon: int = 30,
                     policy: str = "max_created_at", as_of: dt.date | None = None,
                     threshold: float = 0.5, cancellations: DataFrame | None = None) -> DataFrame:
    """Score every subscription still too young to judge: its probability
    of cancelling within ``horizon`` days and whether it crosses
    ``threshold`` (probabilities are calibrated to balanced classes, so 0.5
    means "more likely than a typical subscription").

    The feature table is kept (memory, spilling to disk) while the pipeline
    fits its indexers and the regression's iterations; a lost block is
    recomputed from its lineage.
    """
    feats = subscription_features(subscriptions, users, payments, price_list, cancellations)
    feats = feats.persist(StorageLevel.MEMORY_AND_DISK)
    train, young = label_and_split(feats, end_of_data(subscriptions, policy, as_of), horizon)
    model = fit_churn_model(train)
    return (score(model, young)
            .withColumn("high_risk", F.col("churn_probability") >= threshold))
