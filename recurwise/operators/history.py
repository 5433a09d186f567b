"""What a subscription's plan and status were on any day, and what follows from it.

The application logs plan and status changes; a later entry for the same day
corrects an earlier one. Until its first change a subscription is active on
the plan it was sold with.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recurwise.functions import month_start
from recurwise.operators.joins import broadcast_if_small


def final_changes(changes: DataFrame) -> DataFrame:
    """One row per subscription and effective date: the entry recorded last, which corrects the others."""
    last = F.max(F.struct("change_id", "plan_type", "status")).alias("last")
    return changes.groupBy("subscription_id", "effective_date").agg(last).select("subscription_id", "effective_date", "last.plan_type", "last.status")


def subscription_history(subscriptions: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per subscription and period in which its plan and status stayed the same.

    ``valid_from`` is the period's first day and ``valid_to`` the next
    period's, null for the last. Periods begin at ``start_date`` and leave no
    gap. Of the changes dated before the start, the latest gives the state on
    the first day. Changes of unknown subscriptions are ignored.
    """
    sold = subscriptions.select("subscription_id", "start_date", F.lit(None).cast("date").alias("effective_date"), "plan_type", F.lit("active").alias("status"))
    changed = final_changes(changes).join(subscriptions.select("subscription_id", "start_date"), "subscription_id")
    # A null effective date sorts first, so any change of the first day outranks the state as sold.
    state = F.max(F.struct("effective_date", "plan_type", "status")).alias("s")
    states = (sold.unionByName(changed)
              .groupBy("subscription_id", F.greatest("start_date", "effective_date").alias("valid_from")).agg(state)
              .select("subscription_id", "valid_from", F.struct("s.plan_type", "s.status").alias("state")))
    days = Window.partitionBy("subscription_id").orderBy("valid_from")
    new = states.withColumn("before", F.lag("state").over(days)).where(~F.col("state").eqNullSafe(F.col("before")))
    return new.select("subscription_id", "valid_from", F.lead("valid_from").over(days).alias("valid_to"), "state.plan_type", "state.status")


def plan_on_day(days: DataFrame, day: str, subscriptions: DataFrame, changes: DataFrame) -> DataFrame:
    """``days`` with ``sold_plan`` and ``current_plan``, the subscription's plan on the date in column ``day``.

    ``days`` has few rows per subscription (one per day or month at most).
    Rows of unknown subscriptions drop out. Each subscription's days and
    changes are read once, in order.
    """
    known = days.join(subscriptions.select("subscription_id", F.col("plan_type").alias("sold_plan")), "subscription_id")
    asked = known.withColumns({"__on": F.col(day), "__asked": F.lit(True)})
    logged = final_changes(changes).select("subscription_id", F.col("effective_date").alias("__on"), F.struct("plan_type").alias("__change"), F.lit(False).alias("__asked"))
    rows = asked.unionByName(logged, allowMissingColumns=True)
    so_far = Window.partitionBy("subscription_id").orderBy("__on", "__asked").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("__last", F.last("__change", ignorenulls=True).over(so_far)).where("__asked")
    current = F.when(F.col("__last").isNull(), F.col("sold_plan")).otherwise(F.col("__last.plan_type"))
    return rows.select(*known.columns, current.alias("current_plan"))


def month_ends(first_month: dt.date, last_month: dt.date) -> list[dt.date]:
    """The last day before ``first_month`` and of each month up to ``last_month``."""
    ends, day = [first_month.replace(day=1) - dt.timedelta(days=1)], first_month
    while day <= last_month:
        ends.append(day.replace(day=calendar.monthrange(day.year, day.month)[1]))
        day = ends[-1] + dt.timedelta(days=1)
    return ends


def _worth_at(ends: list[dt.date], history: DataFrame, price_list: DataFrame) -> DataFrame:
    """(subscription_id, day, worth, unpriced) of the subscriptions that are active on each of the days."""
    within = lambda day: (day >= F.col("valid_from")) & (F.col("valid_to").isNull() | (day < F.col("valid_to")))
    live = history.where("status = 'active'").select("subscription_id", "plan_type", F.explode(F.filter(F.array(*map(F.lit, ends)), within)).alias("day"))
    prices = broadcast_if_small(price_list.select("plan_type", "monthly_price"))
    priced = live.join(prices, "plan_type", "left")
    return priced.select("subscription_id", "day", F.coalesce("monthly_price", F.lit(0)).cast("long").alias("worth"), F.col("monthly_price").isNull().alias("unpriced"))


def recurring_revenue_bridge(history: DataFrame, subscriptions: DataFrame, price_list: DataFrame,
                             first_month: dt.date, last_month: dt.date) -> DataFrame:
    """Why each month's recurring revenue differs from the month before, at list price.

    Compares the last days of both months. A subscription is worth its plan's
    price while active, else nothing; plans without a price are worth 0 and
    counted in ``unpriced_subscriptions``. Opening revenue and the five
    movements add up to closing revenue, the next month's opening.
    """
    ends = month_ends(first_month, last_month)
    spark = history.sparkSession
    states = _worth_at(ends, history, price_list)
    later = states.where(F.col("day") > F.lit(ends[0])).select("subscription_id", month_start("day").alias("month"), F.struct("worth", "unpriced").alias("after"))
    earlier = states.where(F.col("day") < F.lit(ends[-1])).select("subscription_id", month_start(F.date_add("day", 1)).alias("month"), F.struct("worth", "unpriced").alias("before"))
    both = later.unionByName(earlier, allowMissingColumns=True).groupBy("subscription_id", "month").agg(F.max("after").alias("after"), F.max("before").alias("before"))
    both = both.join(subscriptions.select("subscription_id", month_start("start_date").alias("start_month")), "subscription_id")

    now, then = F.coalesce("after.worth", F.lit(0)), F.coalesce("before.worth", F.lit(0))
    came, stayed, left = F.col("before").isNull(), F.col("before").isNotNull() & F.col("after").isNotNull(), F.col("after").isNull()
    started = F.col("start_month") == F.col("month")
    total = lambda condition, value, name: F.sum(F.when(condition, value).otherwise(0)).alias(name)
    movements = both.groupBy("month").agg(
        F.sum(then).alias("opening_revenue"),
        total(came & started, now, "new_revenue"),
        total(came & ~started, now, "returned_revenue"),
        total(stayed & (now > then), now - then, "expansion_revenue"),
        total(stayed & (now < then), now - then, "contraction_revenue"),
        total(left, -then, "lost_revenue"),
        F.sum(now).alias("closing_revenue"),
        F.count_if("after.unpriced").alias("unpriced_subscriptions"))
    months = spark.createDataFrame([(e.replace(day=1),) for e in ends[1:]], "month date")
    return months.join(movements, "month", "left").fillna(0)


def plan_mix_shift(payments: DataFrame, subscriptions: DataFrame, changes: DataFrame) -> DataFrame:
    """How many paying subscriptions moved from which plan to which, per month.

    A subscription pays in a month with a successful payment, refunded or not.
    Its plan in the month (``to_plan``) is that of the month's last day;
    ``from_plan`` is its plan in the latest earlier month in which it paid,
    null in its first. Unchanged plans have rows too.
    """
    paid = payments.where("status = 'success' and subscription_id is not null").select("subscription_id", month_start("payment_date").alias("month")).distinct()
    plans = plan_on_day(paid.withColumn("month_end", F.last_day("month")), "month_end", subscriptions, changes)
    months = Window.partitionBy("subscription_id").orderBy("month")
    moves = plans.select("month", F.lag("current_plan").over(months).alias("from_plan"), F.col("current_plan").alias("to_plan"))
    return moves.groupBy("month", "from_plan", "to_plan").agg(F.count("*").alias("subscriptions"))


def collected(status: str = "status", refund_flag: str = "refund_flag") -> Column:
    """Whether a payment was collected and not refunded; a null flag counts as not refunded."""
    return (F.col(status) == "success") & ~F.coalesce(F.col(refund_flag), F.lit(False))


def plan_change_settlement(payments: DataFrame, subscriptions: DataFrame, changes: DataFrame,
                           price_list: DataFrame) -> DataFrame:
    """What each customer owes (or is owed, if negative) per year for charges at the price of the plan first sold.

    Counts the year's collected charges made while another plan was in force,
    and adds up the list price of that plan less that of the sold one. Where
    either has no price, the charge is counted in ``unpriced_charges`` and
    adds nothing. Payment rows with the same id are one charge.
    """
    charges = payments.where(collected() & F.col("subscription_id").isNotNull()).select("payment_id", "subscription_id", "payment_date").distinct()
    per_day = charges.groupBy("subscription_id", "payment_date").agg(F.count("*").alias("charges"))
    moved = plan_on_day(per_day, "payment_date", subscriptions, changes).where("current_plan <> sold_plan")
    prices = broadcast_if_small(price_list.select("plan_type", "monthly_price"))
    of = lambda plan: prices.select(F.col("plan_type").alias(plan), F.col("monthly_price").alias(f"{plan}_price"))
    priced = moved.join(of("current_plan"), "current_plan", "left").join(of("sold_plan"), "sold_plan", "left")
    difference = F.col("current_plan_price") - F.col("sold_plan_price")
    return priced.groupBy("subscription_id", F.year("payment_date").alias("year")).agg(
        F.sum("charges").alias("charges"),
        F.coalesce(F.sum(F.col("charges") * difference), F.lit(0)).cast("long").alias("settlement"),
        F.sum(F.when(difference.isNull(), F.col("charges")).otherwise(0)).alias("unpriced_charges"))

# What the jobs compute, in SQL that goes through every single day.
PRICES_SQL = """(SELECT plan_type, monthly_price FROM plans
  UNION ALL SELECT * FROM (VALUES ('Free', 0), ('Basic', 29000), ('Pro', 79000), ('Enterprise', 149000)) AS std(plan_type, monthly_price)
  WHERE plan_type NOT IN (SELECT plan_type FROM plans))"""

_STATES_SQL = """days AS (SELECT s.subscription_id, s.start_date, s.plan_type AS sold, CAST(d AS DATE) AS day FROM subscriptions s, generate_series(s.start_date, DATE '2026-09-30', INTERVAL 1 DAY) g(d)),
chg AS (SELECT subscription_id, effective_date, arg_max(plan_type, change_id) AS p, arg_max(status, change_id) AS st FROM subscription_changes GROUP BY ALL),
state AS (SELECT d.subscription_id, d.start_date, d.day, COALESCE(c.p, d.sold) AS plan_type, COALESCE(c.st, 'active') AS status
  FROM days d ASOF LEFT JOIN chg c ON d.subscription_id=c.subscription_id AND d.day >= c.effective_date)"""

SUBSCRIPTION_HISTORY_SQL = f"""
WITH {_STATES_SQL}, x AS (SELECT *, lag(plan_type) OVER w AS lp, lag(status) OVER w AS ls, row_number() OVER w AS rn FROM state WINDOW w AS (PARTITION BY subscription_id ORDER BY day)),
y AS (SELECT * FROM x WHERE rn=1 OR lp<>plan_type OR ls<>status)
SELECT subscription_id, day AS valid_from, lead(day) OVER (PARTITION BY subscription_id ORDER BY day) AS valid_to, plan_type, status FROM y
"""

RECURRING_REVENUE_BRIDGE_SQL = f"""
WITH {_STATES_SQL}, m AS (SELECT CAST(d AS DATE) AS month FROM generate_series(DATE '2025-10-01', DATE '2026-07-01', INTERVAL 1 MONTH) g(d)),
w AS (SELECT s.*, COALESCE(pr.monthly_price,0) AS worth, pr.monthly_price IS NULL AS unp FROM state s LEFT JOIN {PRICES_SQL} pr USING(plan_type) WHERE status='active'),
a AS (SELECT m.month, w.* FROM m JOIN w ON w.day = last_day(m.month)), b AS (SELECT m.month, w.* FROM m JOIN w ON w.day = m.month - INTERVAL 1 DAY),
j AS (SELECT COALESCE(a.month,b.month) AS month, COALESCE(a.start_date,b.start_date) AS sd, a.subscription_id IS NOT NULL AS la, b.subscription_id IS NOT NULL AS lb, COALESCE(a.worth,0) AS wa, COALESCE(b.worth,0) AS wb, COALESCE(a.unp,false) AS unp
 FROM a FULL JOIN b ON a.month=b.month AND a.subscription_id=b.subscription_id)
SELECT m.month, COALESCE(SUM(wb),0) AS opening_revenue, COALESCE(SUM(CASE WHEN la AND NOT lb AND date_trunc('month',sd)=m.month THEN wa END),0) AS new_revenue,
 COALESCE(SUM(CASE WHEN la AND NOT lb AND date_trunc('month',sd)<>m.month THEN wa END),0) AS returned_revenue,
 COALESCE(SUM(CASE WHEN la AND lb AND wa>wb THEN wa-wb END),0) AS expansion_revenue, COALESCE(SUM(CASE WHEN la AND lb AND wa<wb THEN wa-wb END),0) AS contraction_revenue,
 COALESCE(SUM(CASE WHEN lb AND NOT la THEN -wb END),0) AS lost_revenue, COALESCE(SUM(wa),0) AS closing_revenue, COALESCE(SUM(unp::INT),0) AS unpriced_subscriptions
FROM m LEFT JOIN j ON m.month=j.month GROUP BY m.month
"""

PLAN_MIX_SHIFT_SQL = """
WITH chg AS (SELECT subscription_id, effective_date, arg_max(plan_type, change_id) AS p FROM subscription_changes GROUP BY ALL),
pay AS (SELECT DISTINCT p.subscription_id, CAST(date_trunc('month',payment_date) AS DATE) AS month, s.plan_type AS sold FROM payments p JOIN subscriptions s USING(subscription_id) WHERE p.status='success'),
x AS (SELECT pay.*, COALESCE(c.p, sold) AS plan FROM pay ASOF LEFT JOIN chg c ON pay.subscription_id=c.subscription_id AND last_day(pay.month)>=c.effective_date),
y AS (SELECT month, lag(plan) OVER (PARTITION BY subscription_id ORDER BY month) AS from_plan, plan AS to_plan FROM x)
SELECT month, from_plan, to_plan, COUNT(*) AS subscriptions FROM y GROUP BY ALL
"""

PLAN_CHANGE_SETTLEMENT_SQL = f"""
WITH chg AS (SELECT subscription_id, effective_date, arg_max(plan_type, change_id) AS p FROM subscription_changes GROUP BY ALL),
pay AS (SELECT DISTINCT payment_id, p.subscription_id, payment_date, s.plan_type AS sold FROM payments p JOIN subscriptions s USING(subscription_id) WHERE p.status='success' AND refund_flag IS NOT TRUE),
x AS (SELECT pay.*, COALESCE(c.p, sold) AS plan FROM pay ASOF LEFT JOIN chg c ON pay.subscription_id=c.subscription_id AND pay.payment_date>=c.effective_date)
SELECT subscription_id, year(payment_date)::INT AS year, COUNT(*) AS charges, COALESCE(SUM(a.monthly_price-b.monthly_price),0)::BIGINT AS settlement, COUNT(*) FILTER (a.monthly_price IS NULL OR b.monthly_price IS NULL) AS unpriced_charges
FROM x LEFT JOIN {PRICES_SQL} a ON x.plan=a.plan_type LEFT JOIN {PRICES_SQL} b ON x.sold=b.plan_type WHERE plan<>sold GROUP BY ALL
"""
