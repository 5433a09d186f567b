"""Early churn by start-month cohort, corrected for cohorts too young to judge.

A naive 30-day churn rate divides early cancellations by every subscription
of the cohort, so a cohort that started last week shows almost no churn
simply because nobody has had 30 days to cancel. The corrected rate counts
only subscriptions started at least ``horizon`` days before the data ends.
The end of the data is the load time (largest ``created_at``); the largest
start date would cut off the last month, and the clock overstates how far
the data reaches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recurwise.functions import days_between, month_start, pct_half_up

POLICIES = ("max_created_at", "max_start_date", "current_date")


def end_of_data(subscriptions: DataFrame, policy: str = "max_created_at",
                as_of: dt.date | None = None) -> Column:
    """The date the data ends, as a scalar column (an uncorrelated scalar
    subquery, evaluated once)."""
    if policy == "max_created_at":
        return subscriptions.agg(F.max("created_at").cast("date")).scalar()
    if policy == "max_start_date":
        return subscriptions.agg(F.max("start_date")).scalar()
    if policy == "current_date":
        if as_of is None:
            raise ValueError("the current_date policy needs as_of")
        return F.lit(as_of)
    raise ValueError(f"unknown policy {policy!r}")


def observation_end(subscriptions: DataFrame, as_of: dt.date) -> DataFrame:
    """One row per candidate policy with the date the data ends under it;
    'max_created_at' (the load time) is the one the corrected rates use."""
    ends = subscriptions.agg(F.max("created_at").cast("date").alias("max_created_at"),
                             F.max("start_date").alias("max_start_date"))
    return ends.select(F.explode(F.array(
        F.struct(F.lit("max_created_at").alias("policy"), F.col("max_created_at").alias("observation_end")),
        F.struct(F.lit("max_start_date").alias("policy"), F.col("max_start_date").alias("observation_end")),
        F.struct(F.lit("current_date").alias("policy"), F.lit(as_of).alias("observation_end")),
    )).alias("e")).select("e.policy", "e.observation_end")


def _early_cancel(horizon: int) -> Column:
    return (F.col("cancelled_at").isNotNull()
            & (days_between("cancelled_at", "start_date") <= horizon))


def _at_risk(end: Column, horizon: int) -> Column:
    return days_between(end, "start_date") >= horizon


def at_risk_subscriptions(subscriptions: DataFrame, horizon: int = 30,
                          policy: str = "max_created_at", as_of: dt.date | None = None) -> DataFrame:
    """Subscriptions started at least ``horizon`` days before the data ends;
    rows are filtered one by one, not whole cohorts."""
    end = end_of_data(subscriptions, policy, as_of)
    return (subscriptions.where(_at_risk(end, horizon))
            .select("subscription_id", "user_id", "plan_type", "start_date", "cancelled_at"))


def early_churn_naive(subscriptions: DataFrame, horizon: int = 30) -> DataFrame:
    """Share of each start-month cohort cancelled within ``horizon`` days
    (day ``horizon`` included), over all of its subscriptions. Biased low
    for cohorts younger than the horizon."""
    return (subscriptions.groupBy(month_start("start_date").alias("cohort_month"))
            .agg(F.count(F.lit(1)).alias("population"),
                 F.count_if(_early_cancel(horizon)).alias("cancelled_within"))
            .withColumn("churn_rate_pct", pct_half_up("cancelled_within", "population", 2)))


def early_churn_matured(subscriptions: DataFrame, horizon: int = 30,
                        policy: str = "max_created_at", as_of: dt.date | None = None) -> DataFrame:
    """Early churn over only the subscriptions old enough to judge; a cohort
    with none of them has no row."""
    end = end_of_data(subscriptions, policy, as_of)
    return early_churn_naive(subscriptions.where(_at_risk(end, horizon)), horizon)


def early_churn_comparison(subscriptions: DataFrame, horizon: int = 30,
                           policy: str = "max_created_at", as_of: dt.date | None = None) -> DataFrame:
    """Naive and corrected early churn side by side, in one aggregation.

    ``corrected_rate_pct`` is null, never 0, for a cohort with nobody at
    risk yet: its churn is unknown, not zero.
    """
    end = end_of_data(subscriptions, policy, as_of)
    early, risk = _early_cancel(horizon), _at_risk(end, horizon)
    return (subscriptions.groupBy(month_start("start_date").alias("cohort_month"))
            .agg(F.count(F.lit(1)).alias("population"),
                 F.count_if(risk).alias("at_risk"),
                 F.count_if(early).alias("cancelled_naive"),
                 F.count_if(early & risk).alias("cancelled_at_risk"))
            .withColumns({
                "naive_rate_pct": pct_half_up("cancelled_naive", "population", 2),
                "corrected_rate_pct": pct_half_up("cancelled_at_risk", "at_risk", 2),
            }))


def retention_survival_curve(subscriptions: DataFrame, max_day: int = 90,
                             policy: str = "max_created_at", as_of: dt.date | None = None) -> DataFrame:
    """Kaplan-Meier survival of each start-month cohort for days 0..max_day.

    A subscription cancelled on or before the end of the data is an event
    at its length in days; any other is censored at its observed length, so
    unfinished subscriptions count only while observed. Negative lengths
    are left out. Subscriptions are first counted per (cohort, length),
    lengths past ``max_day`` folded into one bucket, so the per-cohort
    window runs over at most ``max_day + 2`` rows whatever the data size.
    """
    end = end_of_data(subscriptions, policy, as_of)
    event = F.col("cancelled_at").isNotNull() & (F.col("cancelled_at") <= end)
    length = F.when(event, days_between("cancelled_at", "start_date")).otherwise(
        days_between(end, "start_date"))
    subs = (subscriptions.select(month_start("start_date").alias("cohort_month"),
                                 length.alias("duration"), event.alias("event"))
            .where(F.col("duration") >= 0))
    per_length = (subs.groupBy("cohort_month",
                               F.least(F.col("duration"), F.lit(max_day + 1)).alias("day"))
                  .agg(F.count(F.lit(1)).alias("n"), F.count_if("event").alias("e")))
    totals = per_length.groupBy("cohort_month").agg(F.sum("n").alias("total"))
    grid = totals.select("cohort_month", "total",
                         F.explode(F.sequence(F.lit(0), F.lit(max_day))).alias("day"))
    curve = grid.join(per_length, ["cohort_month", "day"], "left").fillna(0, ["n", "e"])
    before = Window.partitionBy("cohort_month").orderBy("day").rowsBetween(
        Window.unboundedPreceding, -1)
    upto = Window.partitionBy("cohort_month").orderBy("day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    curve = curve.withColumn(
        "at_risk", (F.col("total") - F.coalesce(F.sum("n").over(before), F.lit(0))).cast("long"))
    factor = F.when(F.col("at_risk") > 0, 1.0 - F.col("e") / F.col("at_risk")).otherwise(1.0)
    curve = curve.withColumn("survival", F.product(factor).over(upto))
    return (curve.where(F.col("at_risk") > 0)
            .select("cohort_month", F.col("day").cast("int").alias("day"), "at_risk",
                    F.col("e").cast("long").alias("cancelled"), "survival"))


_END_SQL = "(SELECT CAST(MAX(created_at) AS DATE) FROM subscriptions)"

OBSERVATION_END_SQL = """
SELECT 'max_created_at' AS policy, CAST(MAX(created_at) AS DATE) AS observation_end FROM subscriptions
UNION ALL SELECT 'max_start_date', MAX(start_date) FROM subscriptions
UNION ALL SELECT 'current_date', DATE '2026-07-27'
"""

AT_RISK_SUBSCRIPTIONS_SQL = f"""
SELECT subscription_id, user_id, plan_type, start_date, cancelled_at FROM subscriptions
WHERE {_END_SQL} - start_date >= 30
"""

EARLY_CHURN_NAIVE_SQL = """
SELECT CAST(date_trunc('month', start_date) AS DATE) AS cohort_month, COUNT(*) AS population,
       CAST(count_if(cancelled_at IS NOT NULL AND cancelled_at - start_date <= 30) AS BIGINT) AS cancelled_within,
       ((20000 * count_if(cancelled_at IS NOT NULL AND cancelled_at - start_date <= 30) + COUNT(*))
        // (2 * COUNT(*))) / 100.0 AS churn_rate_pct
FROM subscriptions GROUP BY 1
"""

EARLY_CHURN_MATURED_SQL = f"""
SELECT CAST(date_trunc('month', start_date) AS DATE) AS cohort_month, COUNT(*) AS population,
       CAST(count_if(cancelled_at IS NOT NULL AND cancelled_at - start_date <= 30) AS BIGINT) AS cancelled_within,
       ((20000 * count_if(cancelled_at IS NOT NULL AND cancelled_at - start_date <= 30) + COUNT(*))
        // (2 * COUNT(*))) / 100.0 AS churn_rate_pct
FROM subscriptions WHERE {_END_SQL} - start_date >= 30 GROUP BY 1
"""

EARLY_CHURN_COMPARISON_SQL = f"""
WITH s AS (
  SELECT CAST(date_trunc('month', start_date) AS DATE) AS cohort_month,
         cancelled_at IS NOT NULL AND cancelled_at - start_date <= 30 AS early,
         {_END_SQL} - start_date >= 30 AS risk
  FROM subscriptions),
g AS (
  SELECT cohort_month, COUNT(*) AS population, count_if(risk) AS at_risk,
         count_if(early) AS cancelled_naive, count_if(early AND risk) AS cancelled_at_risk
  FROM s GROUP BY 1)
SELECT cohort_month, population, CAST(at_risk AS BIGINT) AS at_risk,
       CAST(cancelled_naive AS BIGINT) AS cancelled_naive,
       CAST(cancelled_at_risk AS BIGINT) AS cancelled_at_risk,
       ((20000 * cancelled_naive + population) // (2 * population)) / 100.0 AS naive_rate_pct,
       CASE WHEN at_risk > 0
            THEN ((20000 * cancelled_at_risk + at_risk) // (2 * at_risk)) / 100.0 END AS corrected_rate_pct
FROM g
"""

RETENTION_SURVIVAL_CURVE_SQL = f"""
WITH e AS (SELECT {_END_SQL} AS d),
s AS (
  SELECT CAST(date_trunc('month', start_date) AS DATE) AS cohort_month,
         (cancelled_at IS NOT NULL AND cancelled_at <= e.d) AS event,
         CASE WHEN cancelled_at IS NOT NULL AND cancelled_at <= e.d THEN cancelled_at - start_date
              ELSE e.d - start_date END AS duration
  FROM subscriptions, e),
ok AS (SELECT * FROM s WHERE duration >= 0),
grid AS (SELECT DISTINCT cohort_month, t.day FROM ok, range(0, 91) t(day)),
c AS (
  SELECT g.cohort_month, g.day,
         (SELECT COUNT(*) FROM ok WHERE ok.cohort_month = g.cohort_month AND ok.duration >= g.day) AS at_risk,
         (SELECT COUNT(*) FROM ok WHERE ok.cohort_month = g.cohort_month AND ok.duration = g.day AND ok.event)
             AS cancelled
  FROM grid g)
SELECT cohort_month, CAST(day AS INTEGER) AS day, at_risk, cancelled,
       product(CASE WHEN at_risk > 0 THEN 1.0 - cancelled / at_risk ELSE 1.0 END)
         OVER (PARTITION BY cohort_month ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         AS survival
FROM c
QUALIFY at_risk > 0
"""
