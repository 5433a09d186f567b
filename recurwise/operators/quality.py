"""Data-quality checks over the source tables and the marts.

The warehouse loads dirty exports as they are; these checks say where the
dirt is: broken table rules, rows every revenue join drops, users with two
versions, contradictory subscription rows, unpriced plans, off-list charges,
late or repeated payment rows, and revenue totals that disagree between
marts.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recurwise import schemas
from recurwise.functions import days_between, net_amount
from recurwise.operators import marts, reports
from recurwise.operators.joins import broadcast_if_small, store_and_broadcast_if_small
from recurwise.operators.star import USER_COLUMNS

_RULE_COLS = ["table_name", "column_name", "rule"]


def _row_condition(column: str, rule: str, arg) -> Column:
    if rule == "not_null":
        return F.col(column).isNull()
    if rule == "max_length":
        return F.length(F.col(column)) > F.lit(arg)
    raise ValueError(rule)


def missing_references(child: DataFrame, column: str, parent: DataFrame,
                       parent_column: str) -> DataFrame:
    """Non-null values of ``child.column`` absent from ``parent.parent_column``,
    with ``__refs`` = the number of child rows holding each.

    References are counted per value first (map-side partial aggregation),
    so a value held by a third of the child rows crosses the shuffle as a
    handful of partial counts; only distinct values meet the parent keys.
    """
    refs = (child.where(F.col(column).isNotNull())
            .groupBy(column).agg(F.count(F.lit(1)).alias("__refs")))
    parents = parent.select(F.col(parent_column).alias("__parent")).distinct()
    # The count test is always true; it ties the join to the aggregate so the
    # optimizer keeps the reduction below the join instead of anti-joining raw rows.
    matched = (F.col(column) == F.col("__parent")) & (F.col("__refs") > 0)
    return refs.join(parents, matched, "left_anti")


def constraint_violations(tables: Mapping[str, DataFrame],
                          rules=schemas.SOURCE_RULES) -> DataFrame:
    """Rows breaking each source table rule, one row per rule, zeros kept.

    primary_key: rows whose key is null or shared with another row (every
    such row counts); not_null: null value; max_length: more characters
    than allowed; foreign_key: a non-null value absent from the parent key
    (a null reference is legal). Row rules of a table are counted in one
    scan; each key rule costs one aggregation.
    """
    parts = []
    for table in dict.fromkeys(r[0] for r in rules):
        df = tables[table]
        row_rules = [r for r in rules if r[0] == table and r[2] in ("not_null", "max_length")]
        if row_rules:
            counts = df.agg(*[
                F.count_if(_row_condition(c, rule, arg)).alias(f"{i}")
                for i, (_, c, rule, arg) in enumerate(row_rules)])
            mapping = F.create_map(*[
                x for i, (_, c, rule, _a) in enumerate(row_rules)
                for x in (F.lit(str(i)), F.array(F.lit(c), F.lit(rule)))])
            long = counts.unpivot([], [str(i) for i in range(len(row_rules))], "i", "violations")
            parts.append(long.select(
                F.lit(table).alias("table_name"),
                mapping[F.col("i")][0].alias("column_name"),
                mapping[F.col("i")][1].alias("rule"),
                F.col("violations").cast("long").alias("violations")))
        for _, c, rule, arg in rules:
            if _ != table:
                continue
            if rule == "primary_key":
                per_key = df.groupBy(c).agg(F.count(F.lit(1)).alias("n"))
                bad = per_key.agg(F.coalesce(F.sum(
                    F.when(F.col(c).isNull() | (F.col("n") > 1), F.col("n")).otherwise(0)),
                    F.lit(0)).cast("long").alias("violations"))
            elif rule == "foreign_key":
                missing = missing_references(df, c, tables[arg[0]], arg[1])
                bad = missing.agg(F.coalesce(F.sum("__refs"), F.lit(0)).cast("long").alias("violations"))
            else:
                continue
            parts.append(bad.select(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                                    F.lit(rule).alias("rule"), "violations"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rule_breaks(tables: Mapping[str, DataFrame], rules=schemas.SOURCE_RULES) -> dict[str, DataFrame]:
    """Each source row with the list of rules it breaks, per table.

    Returns, for every table named by the rules, the table's rows with an
    extra ``broken_rules`` array of (column_name, rule) structs, empty for a
    clean row. The key rule joins the rows with the keys that occur more
    than once (an aggregation, so a hot key is counted map-side, never
    gathered in one task); the parent rule is a left join to the parent's
    distinct keys.
    """
    out = {}
    for table in dict.fromkeys(r[0] for r in rules):
        df = tables[table]
        checks: list[Column] = []
        extra_cols = []
        for i, (_, c, rule, arg) in enumerate(r for r in rules if r[0] == table):
            tag = F.struct(F.lit(c).alias("column_name"), F.lit(rule).alias("rule"))
            if rule in ("not_null", "max_length"):
                checks.append(F.when(_row_condition(c, rule, arg), tag))
            elif rule == "primary_key":
                dups = (df.groupBy(c).agg(F.count(F.lit(1)).alias("__n"))
                        .where(F.col("__n") > 1)
                        .select(F.col(c).alias(f"__key{i}"), F.lit(True).alias(f"__flag{i}")))
                df = df.join(dups, F.col(c) == F.col(f"__key{i}"), "left")
                extra_cols += [f"__key{i}", f"__flag{i}"]
                checks.append(F.when(F.col(c).isNull() | F.col(f"__flag{i}").isNotNull(), tag))
            elif rule == "foreign_key":
                missing = (missing_references(tables[table], c, tables[arg[0]], arg[1])
                           .select(F.col(c).alias(f"__key{i}"), F.lit(True).alias(f"__flag{i}")))
                df = df.join(missing, F.col(c) == F.col(f"__key{i}"), "left")
                extra_cols += [f"__key{i}", f"__flag{i}"]
                checks.append(F.when(F.col(f"__flag{i}").isNotNull(), tag))
        broken = F.filter(F.array(*checks), lambda x: x.isNotNull())
        out[table] = df.withColumn("broken_rules", broken).drop(*extra_cols)
    return out


def rule_break_listing(flagged: Mapping[str, DataFrame]) -> DataFrame:
    """One row per distinct (table, row key, column, rule) broken, with the
    number of rows that break it; the row key is the table's first column."""
    parts = []
    for table, df in flagged.items():
        key = df.columns[0]
        parts.append(df.select(F.lit(table).alias("table_name"),
                               F.col(key).cast("long").alias("row_key"),
                               F.explode("broken_rules").alias("b")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return (out.groupBy("table_name", "row_key", F.col("b.column_name").alias("column_name"),
                        F.col("b.rule").alias("rule"))
            .agg(F.count(F.lit(1)).alias("violating_rows")))


def orphan_payments(payments: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Payment rows every revenue join drops: a null subscription id
    ('null_subscription') or one absent from subscriptions
    ('unknown_subscription'). Repeated rows are kept. Unknown ids are found
    on distinct ids first; payments then meet only that set, where they lie if it is small."""
    cols = ["payment_id", "subscription_id", "amount", "payment_date", "status"]
    nulls = (payments.where(F.col("subscription_id").isNull()).select(*cols)
             .withColumn("reason", F.lit("null_subscription")))
    missing = missing_references(payments, "subscription_id", subscriptions, "subscription_id")
    unknown_ids = store_and_broadcast_if_small(missing.select("subscription_id"))
    unknown = (payments.join(unknown_ids, "subscription_id", "left_semi")
               .select(*cols).withColumn("reason", F.lit("unknown_subscription")))
    return nulls.unionByName(unknown)


def orphan_subscriptions(subscriptions: DataFrame, users: DataFrame) -> DataFrame:
    """Subscriptions with no known owner: null user id ('null_user') or an
    id absent from users ('unknown_user'); country and cohort reports drop
    them silently."""
    cols = ["subscription_id", "user_id", "plan_type", "start_date"]
    nulls = (subscriptions.where(F.col("user_id").isNull()).select(*cols)
             .withColumn("reason", F.lit("null_user")))
    missing = missing_references(subscriptions, "user_id", users, "user_id")
    unknown = (subscriptions.join(missing.select("user_id"), "user_id", "left_semi").select(*cols)
               .withColumn("reason", F.lit("unknown_user")))
    return nulls.unionByName(unknown)


def conflicting_user_versions(users: DataFrame) -> DataFrame:
    """User ids carrying two or more distinct whole rows (versions), with the
    number of versions and of rows; such users count twice in country
    revenue.

    Only ids with more than one row can have two versions, so ids are
    counted first (key-only, with map-side partial aggregation) and whole
    rows are compared for the repeated ids alone."""
    repeated = (users.groupBy("user_id").agg(F.count(F.lit(1)).alias("__n"))
                .where(F.col("__n") > 1).select("user_id"))
    candidates = users.join(repeated, "user_id", "left_semi")
    per_version = candidates.groupBy(*USER_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return (per_version.groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("versions"), F.sum("n").alias("total_rows"))
            .where(F.col("versions") >= 2))


def status_cancellation_conflicts(subscriptions: DataFrame) -> DataFrame:
    """One row per subscription and problem: 'cancelled_without_date',
    'active_with_date', 'status_missing' or 'cancelled_before_start'."""
    status, cancelled = F.col("status"), F.col("cancelled_at")
    problems = F.filter(F.array(
        F.when((status == "cancelled") & cancelled.isNull(), F.lit("cancelled_without_date")),
        F.when((status == "active") & cancelled.isNotNull(), F.lit("active_with_date")),
        F.when(status.isNull(), F.lit("status_missing")),
        F.when(cancelled < F.col("start_date"), F.lit("cancelled_before_start")),
    ), lambda x: x.isNotNull())
    return subscriptions.select("subscription_id", F.explode(problems).alias("problem"),
                                "status", "cancelled_at")


def unknown_plan_subscriptions(subscriptions: DataFrame, price_list: DataFrame) -> DataFrame:
    """Subscriptions whose plan has no price (exact name match); billing
    would stop on them."""
    return (subscriptions.select("subscription_id", "plan_type")
            .join(broadcast_if_small(price_list.select("plan_type")), "plan_type", "left_anti")
            .select("subscription_id", "plan_type"))


def price_mismatch_payments(payments: DataFrame, subscriptions: DataFrame,
                            price_list: DataFrame) -> DataFrame:
    """Payment rows charged at an amount other than their plan's list price,
    or whose plan has no price (``list_price`` null).

    Payments are first reduced to distinct (subscription, amount) pairs and
    checked against the price attached to each subscription; only the
    payments of off-list pairs are then fetched, so the bulk of a heavily
    billed subscription's rows never meets a join."""
    priced = (subscriptions.select("subscription_id", "plan_type")
              .join(broadcast_if_small(
                  price_list.select("plan_type", F.col("monthly_price").alias("list_price"))),
                    "plan_type", "left"))
    charged = (payments.where(F.col("subscription_id").isNotNull())
               .select("subscription_id", "amount").distinct())
    off_list = (charged.join(priced, "subscription_id")
                .where(F.col("list_price").isNull() | (F.col("amount") != F.col("list_price"))))
    return (payments.select("payment_id", "subscription_id", "amount")
            .join(store_and_broadcast_if_small(off_list), ["subscription_id", "amount"])
            .select("payment_id", "subscription_id", "plan_type", "amount", "list_price"))


def late_arriving_payments(payments: DataFrame, max_lag_days: int = 1) -> DataFrame:
    """Payment rows recorded more than ``max_lag_days`` after their payment
    date; a load keyed on insert time would miss them."""
    lag = days_between(F.to_date("created_at"), "payment_date")
    return (payments.where(F.col("created_at").isNotNull())
            .select("payment_id", "subscription_id", "payment_date", "created_at",
                    lag.cast("int").alias("lag_days"))
            .where(F.col("lag_days") > max_lag_days))


def duplicate_payment_rows(payments: DataFrame) -> DataFrame:
    """Payment ids delivered more than once, with the number of copies, of
    distinct whole rows among them, and the successful net revenue they
    carry (every copy counts, as it does in the revenue marts).

    Ids are counted first (key-only, with map-side partial aggregation), so
    whole rows cross the shuffle only for the few repeated ids."""
    cols = payments.columns
    repeated = (payments.groupBy("payment_id").agg(F.count(F.lit(1)).alias("__n"))
                .where(F.col("__n") > 1).select("payment_id"))
    per_version = (payments.join(repeated, "payment_id", "left_semi").groupBy(*cols)
                   .agg(F.count(F.lit(1)).alias("n")))
    success_net = F.when(F.col("status") == "success", net_amount() * F.col("n")).otherwise(0)
    return (per_version.groupBy("payment_id")
            .agg(F.sum("n").alias("copies"), F.count(F.lit(1)).alias("distinct_versions"),
                 F.sum(success_net).cast("long").alias("success_net_total"))
            .where(F.col("copies") > 1))


def revenue_reconciliation(payments: DataFrame, subscriptions: DataFrame,
                           users: DataFrame) -> DataFrame:
    """Total successful net revenue as each mart and report sees it, with its
    difference from the plain payment total: rows lost to orphan keys or
    doubled by two-version users show up as non-zero differences. The marts
    share one reduction of the payments."""
    ok = payments.where(F.col("status") == "success")
    daily = marts.paid_per_subscription(payments, "day")
    mrr = marts.mrr_from_paid(daily, subscriptions)
    by_country = marts.country_from_paid(marts.monthly_from_daily(daily), subscriptions, users)
    totals = [
        ("all_payments", ok.agg(F.sum(net_amount()).alias("total"))),
        ("mrr_daily", mrr.agg(F.sum("daily_revenue").alias("total"))),
        ("by_country", by_country.agg(F.sum("revenue").alias("total"))),
        ("by_plan", reports.revenue_by_plan(mrr).agg(F.sum("total_revenue").alias("total"))),
        ("first_vs_renewal", reports.first_vs_renewal_revenue(payments)
         .agg(F.sum("revenue").alias("total"))),
    ]
    out = None
    for name, df in totals:
        part = df.select(F.lit(name).alias("measure"),
                         F.coalesce(F.col("total"), F.lit(0)).cast("long").alias("total"))
        out = part if out is None else out.unionByName(part)
    base = ok.agg(F.coalesce(F.sum(net_amount()), F.lit(0)).cast("long")).scalar()
    return out.select("measure", "total", (F.col("total") - base).alias("difference"))


def row_count_audit(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, row_count) for each named table; zero counts are
    reported, never treated as an error."""
    out = None
    for name, df in tables.items():
        part = df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count")
        out = part if out is None else out.unionByName(part)
    return out


def pending_cancellation_requests(cancellations: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Cancellation requests the subscription snapshot does not reflect yet.

    Per subscription with requests: the effective date is the earliest
    requested date (re-delivered copies act once) and ``requests`` the
    number of distinct requests. Kept when the subscription exists and its
    ``cancelled_at`` is null or differs from the effective date.
    """
    per_request = (cancellations.groupBy("subscription_id", "request_id")
                   .agg(F.min("cancel_date").alias("d")))
    per_sub = (per_request.groupBy("subscription_id")
               .agg(F.min("d").alias("effective_date"), F.count(F.lit(1)).alias("requests")))
    joined = per_sub.join(subscriptions.select("subscription_id", "status", "cancelled_at"),
                          "subscription_id")
    return (joined.where(F.col("cancelled_at").isNull()
                         | (F.col("cancelled_at") != F.col("effective_date")))
            .select("subscription_id", "status", "cancelled_at", "effective_date", "requests"))


CONSTRAINT_VIOLATIONS_SQL = """
SELECT 'users' AS table_name, 'user_id' AS column_name, 'primary_key' AS rule,
       CAST(COALESCE(SUM(CASE WHEN user_id IS NULL OR n > 1 THEN n ELSE 0 END), 0) AS BIGINT) AS violations
FROM (SELECT user_id, COUNT(*) AS n FROM users GROUP BY user_id) k
UNION ALL SELECT 'users', 'email', 'not_null', count_if(email IS NULL) FROM users
UNION ALL SELECT 'users', 'email', 'max_length', count_if(length(email) > 255) FROM users
UNION ALL SELECT 'users', 'country', 'max_length', count_if(length(country) > 10) FROM users
UNION ALL SELECT 'users', 'marketing_channel', 'max_length', count_if(length(marketing_channel) > 50) FROM users
UNION ALL SELECT 'users', 'signup_date', 'not_null', count_if(signup_date IS NULL) FROM users
UNION ALL SELECT 'subscriptions', 'subscription_id', 'primary_key',
       CAST(COALESCE(SUM(CASE WHEN subscription_id IS NULL OR n > 1 THEN n ELSE 0 END), 0) AS BIGINT)
FROM (SELECT subscription_id, COUNT(*) AS n FROM subscriptions GROUP BY subscription_id) k
UNION ALL SELECT 'subscriptions', 'user_id', 'foreign_key', COUNT(*) FROM subscriptions s
  WHERE s.user_id IS NOT NULL AND s.user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)
UNION ALL SELECT 'subscriptions', 'plan_type', 'not_null', count_if(plan_type IS NULL) FROM subscriptions
UNION ALL SELECT 'subscriptions', 'plan_type', 'max_length', count_if(length(plan_type) > 50) FROM subscriptions
UNION ALL SELECT 'subscriptions', 'start_date', 'not_null', count_if(start_date IS NULL) FROM subscriptions
UNION ALL SELECT 'subscriptions', 'status', 'max_length', count_if(length(status) > 20) FROM subscriptions
UNION ALL SELECT 'payments', 'payment_id', 'primary_key',
       CAST(COALESCE(SUM(CASE WHEN payment_id IS NULL OR n > 1 THEN n ELSE 0 END), 0) AS BIGINT)
FROM (SELECT payment_id, COUNT(*) AS n FROM payments GROUP BY payment_id) k
UNION ALL SELECT 'payments', 'subscription_id', 'foreign_key', COUNT(*) FROM payments p
  WHERE p.subscription_id IS NOT NULL
    AND p.subscription_id NOT IN (SELECT subscription_id FROM subscriptions WHERE subscription_id IS NOT NULL)
UNION ALL SELECT 'payments', 'amount', 'not_null', count_if(amount IS NULL) FROM payments
UNION ALL SELECT 'payments', 'payment_date', 'not_null', count_if(payment_date IS NULL) FROM payments
UNION ALL SELECT 'payments', 'status', 'max_length', count_if(length(status) > 20) FROM payments
"""

SOURCE_RULE_BREAKS_SQL = """
WITH breaks AS (
  SELECT 'users' AS table_name, u.user_id AS row_key, 'user_id' AS column_name, 'primary_key' AS rule
  FROM users u WHERE u.user_id IS NULL
     OR u.user_id IN (SELECT user_id FROM users GROUP BY user_id HAVING COUNT(*) > 1)
  UNION ALL SELECT 'users', user_id, 'email', 'not_null' FROM users WHERE email IS NULL
  UNION ALL SELECT 'users', user_id, 'email', 'max_length' FROM users WHERE length(email) > 255
  UNION ALL SELECT 'users', user_id, 'country', 'max_length' FROM users WHERE length(country) > 10
  UNION ALL SELECT 'users', user_id, 'marketing_channel', 'max_length' FROM users
            WHERE length(marketing_channel) > 50
  UNION ALL SELECT 'users', user_id, 'signup_date', 'not_null' FROM users WHERE signup_date IS NULL
  UNION ALL SELECT 'subscriptions', s.subscription_id, 'subscription_id', 'primary_key'
  FROM subscriptions s WHERE s.subscription_id IS NULL OR s.subscription_id IN
      (SELECT subscription_id FROM subscriptions GROUP BY subscription_id HAVING COUNT(*) > 1)
  UNION ALL SELECT 'subscriptions', subscription_id, 'user_id', 'foreign_key' FROM subscriptions
            WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)
  UNION ALL SELECT 'subscriptions', subscription_id, 'plan_type', 'not_null' FROM subscriptions WHERE plan_type IS NULL
  UNION ALL SELECT 'subscriptions', subscription_id, 'plan_type', 'max_length' FROM subscriptions
            WHERE length(plan_type) > 50
  UNION ALL SELECT 'subscriptions', subscription_id, 'start_date', 'not_null' FROM subscriptions WHERE start_date IS NULL
  UNION ALL SELECT 'subscriptions', subscription_id, 'status', 'max_length' FROM subscriptions
            WHERE length(status) > 20
  UNION ALL SELECT 'payments', p.payment_id, 'payment_id', 'primary_key'
  FROM payments p WHERE p.payment_id IS NULL OR p.payment_id IN
      (SELECT payment_id FROM payments GROUP BY payment_id HAVING COUNT(*) > 1)
  UNION ALL SELECT 'payments', payment_id, 'subscription_id', 'foreign_key' FROM payments
            WHERE subscription_id IS NOT NULL AND subscription_id NOT IN
                  (SELECT subscription_id FROM subscriptions WHERE subscription_id IS NOT NULL)
  UNION ALL SELECT 'payments', payment_id, 'amount', 'not_null' FROM payments WHERE amount IS NULL
  UNION ALL SELECT 'payments', payment_id, 'payment_date', 'not_null' FROM payments WHERE payment_date IS NULL
  UNION ALL SELECT 'payments', payment_id, 'status', 'max_length' FROM payments WHERE length(status) > 20)
SELECT table_name, row_key, column_name, rule, COUNT(*) AS violating_rows
FROM breaks GROUP BY 1, 2, 3, 4
"""

ORPHAN_PAYMENTS_SQL = """
SELECT payment_id, subscription_id, amount, payment_date, status, 'null_subscription' AS reason
FROM payments WHERE subscription_id IS NULL
UNION ALL
SELECT payment_id, subscription_id, amount, payment_date, status, 'unknown_subscription'
FROM payments p WHERE subscription_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM subscriptions s WHERE s.subscription_id = p.subscription_id)
"""

ORPHAN_SUBSCRIPTIONS_SQL = """
SELECT subscription_id, user_id, plan_type, start_date, 'null_user' AS reason
FROM subscriptions WHERE user_id IS NULL
UNION ALL
SELECT subscription_id, user_id, plan_type, start_date, 'unknown_user'
FROM subscriptions s WHERE user_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM users u WHERE u.user_id = s.user_id)
"""

CONFLICTING_USER_VERSIONS_SQL = """
SELECT user_id, COUNT(*) AS versions, CAST(SUM(n) AS BIGINT) AS total_rows
FROM (SELECT user_id, email, country, marketing_channel, signup_date, COUNT(*) AS n
      FROM users GROUP BY ALL) v
GROUP BY user_id HAVING COUNT(*) >= 2
"""

STATUS_CANCELLATION_CONFLICTS_SQL = """
SELECT subscription_id, 'cancelled_without_date' AS problem, status, cancelled_at
FROM subscriptions WHERE status = 'cancelled' AND cancelled_at IS NULL
UNION ALL SELECT subscription_id, 'active_with_date', status, cancelled_at
FROM subscriptions WHERE status = 'active' AND cancelled_at IS NOT NULL
UNION ALL SELECT subscription_id, 'status_missing', status, cancelled_at
FROM subscriptions WHERE status IS NULL
UNION ALL SELECT subscription_id, 'cancelled_before_start', status, cancelled_at
FROM subscriptions WHERE cancelled_at < start_date
"""

_PRICE_LIST_SQL = """(
  SELECT plan_type, monthly_price FROM plans
  UNION ALL
  SELECT * FROM (VALUES ('Free', 0), ('Basic', 29000), ('Pro', 79000), ('Enterprise', 149000))
         AS std(plan_type, monthly_price)
  WHERE plan_type NOT IN (SELECT plan_type FROM plans))"""

UNKNOWN_PLAN_SUBSCRIPTIONS_SQL = f"""
SELECT subscription_id, plan_type FROM subscriptions
WHERE plan_type NOT IN (SELECT plan_type FROM {_PRICE_LIST_SQL} d)
"""

PRICE_MISMATCH_PAYMENTS_SQL = f"""
SELECT p.payment_id, p.subscription_id, s.plan_type, p.amount,
       CAST(d.monthly_price AS BIGINT) AS list_price
FROM payments p JOIN subscriptions s ON p.subscription_id = s.subscription_id
LEFT JOIN {_PRICE_LIST_SQL} d ON s.plan_type = d.plan_type
WHERE d.monthly_price IS NULL OR p.amount <> d.monthly_price
"""

LATE_ARRIVING_PAYMENTS_SQL = """
SELECT payment_id, subscription_id, payment_date, created_at,
       CAST(CAST(created_at AS DATE) - payment_date AS INTEGER) AS lag_days
FROM payments
WHERE created_at IS NOT NULL AND CAST(created_at AS DATE) - payment_date > 1
"""

DUPLICATE_PAYMENT_ROWS_SQL = """
SELECT payment_id, COUNT(*) AS copies,
       COUNT(DISTINCT (payment_id, subscription_id, amount, payment_date, status, refund_flag, created_at))
           AS distinct_versions,
       CAST(COALESCE(SUM(CASE WHEN status = 'success'
                              THEN CASE WHEN refund_flag THEN -amount ELSE amount END
                              ELSE 0 END), 0) AS BIGINT) AS success_net_total
FROM payments GROUP BY payment_id HAVING COUNT(*) > 1
"""

PENDING_CANCELLATION_REQUESTS_SQL = """
WITH per_sub AS (
  SELECT subscription_id, MIN(cancel_date) AS effective_date,
         COUNT(DISTINCT request_id) AS requests
  FROM cancellations GROUP BY subscription_id)
SELECT s.subscription_id, s.status, s.cancelled_at, c.effective_date, c.requests
FROM per_sub c JOIN subscriptions s ON s.subscription_id = c.subscription_id
WHERE s.cancelled_at IS NULL OR s.cancelled_at <> c.effective_date
"""

REVENUE_RECONCILIATION_SQL = """
WITH ok AS (
  SELECT subscription_id, payment_date,
         CASE WHEN refund_flag THEN -amount ELSE amount END AS net
  FROM payments WHERE status = 'success'),
dim_users AS (SELECT DISTINCT user_id, email, country, marketing_channel, signup_date FROM users),
totals AS (
  SELECT 'all_payments' AS measure, COALESCE(SUM(net), 0) AS total FROM ok
  UNION ALL
  SELECT 'mrr_daily', COALESCE(SUM(net), 0) FROM ok JOIN subscriptions s USING (subscription_id)
  UNION ALL
  SELECT 'by_country', COALESCE(SUM(net), 0) FROM ok JOIN subscriptions s USING (subscription_id)
         JOIN dim_users u ON s.user_id = u.user_id
  UNION ALL
  SELECT 'by_plan', COALESCE(SUM(net), 0) FROM ok JOIN subscriptions s USING (subscription_id)
  UNION ALL
  SELECT 'first_vs_renewal', COALESCE(SUM(net), 0) FROM ok WHERE subscription_id IS NOT NULL)
SELECT measure, CAST(total AS BIGINT) AS total,
       CAST(total - (SELECT total FROM totals WHERE measure = 'all_payments') AS BIGINT) AS difference
FROM totals
"""

ROW_COUNT_AUDIT_SQL = """
SELECT 'raw_users' AS table_name, COUNT(*) AS row_count FROM users
UNION ALL SELECT 'raw_subscriptions', COUNT(*) FROM subscriptions
UNION ALL SELECT 'raw_payments', COUNT(*) FROM payments
UNION ALL SELECT 'mart_mrr_daily', COUNT(*) FROM (
  SELECT DISTINCT p.payment_date, s.plan_type
  FROM payments p JOIN subscriptions s ON p.subscription_id = s.subscription_id
  WHERE p.status = 'success')
"""
