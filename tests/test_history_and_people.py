"""Plan history, revenue movements, persons and charge review on small made-up rows, worked by hand."""

from __future__ import annotations

import datetime as dt

from recurwise import jobs, schemas
from recurwise.operators import charge_review, history, people, value
from tests.helpers import collect, same_rows

D = dt.date
NOW = dt.datetime(2026, 7, 1)
PRICES = [("Basic", 10), ("Pro", 30)]


def subscriptions(spark, *rows):
    """Rows of (subscription_id, user_id, plan_type, start_date, cancelled_at)."""
    return spark.createDataFrame([(i, u, p, s, "active", c, NOW) for i, u, p, s, c in rows], schemas.SUBSCRIPTIONS)


def changes(spark, *rows):
    """Rows of (change_id, subscription_id, effective_date, plan_type, status)."""
    return spark.createDataFrame([(*r, NOW) for r in rows], schemas.SUBSCRIPTION_CHANGES)


def payments(spark, *rows):
    """Rows of (payment_id, subscription_id, amount, payment_date, status, refund_flag)."""
    return spark.createDataFrame([(*r, NOW) for r in rows], schemas.PAYMENTS)


def test_history_merges_equal_days_and_takes_corrections(spark):
    subs = subscriptions(spark, (1, 1, "Basic", D(2026, 1, 10), None), (2, 1, "Pro", D(2026, 1, 1), D(2026, 2, 1)))
    log = changes(
        spark,
        (1, 1, D(2026, 1, 2), "Pro", "paused"), (2, 1, D(2026, 1, 5), "Pro", "active"),  # before the start: the latest counts
        (3, 1, D(2026, 2, 1), "Pro", "active"),  # changes nothing
        (5, 1, D(2026, 3, 1), "Basic", "active"), (4, 1, D(2026, 3, 1), "Basic", "cancelled"),  # corrected on the same day
        (5, 1, D(2026, 3, 1), "Basic", "active"), (9, 77, D(2026, 3, 1), "Basic", "active"))  # delivered again; unknown
    want = [(1, D(2026, 1, 10), D(2026, 3, 1), "Pro", "active"), (1, D(2026, 3, 1), None, "Basic", "active"), (2, D(2026, 1, 1), None, "Pro", "active")]
    assert same_rows(collect(history.subscription_history(subs, log)), want)


def test_bridge_explains_each_month(spark):
    subs = subscriptions(spark, *((i, 1, "Basic", D(2026, 1, 10), None) for i in range(1, 5)), (5, 1, "Basic", D(2026, 2, 3), None), (6, 1, "Old", D(2026, 2, 3), None))
    log = changes(spark, (1, 1, D(2026, 2, 28), "Pro", "active"), (2, 2, D(2026, 2, 5), "Basic", "paused"), (3, 2, D(2026, 3, 31), "Basic", "active"),
                  (4, 3, D(2026, 2, 9), "Basic", "cancelled"), (5, 1, D(2026, 3, 2), "Basic", "active"))
    got = collect(history.recurring_revenue_bridge(history.subscription_history(subs, log), subs, spark.createDataFrame(PRICES, schemas.PLANS), D(2025, 12, 1), D(2026, 3, 1)).orderBy("month"))
    assert got == [
        (D(2025, 12, 1), 0, 0, 0, 0, 0, 0, 0, 0),
        (D(2026, 1, 1), 0, 40, 0, 0, 0, 0, 40, 0),
        (D(2026, 2, 1), 40, 10, 0, 20, 0, -20, 50, 1),
        (D(2026, 3, 1), 50, 0, 10, 0, -20, 0, 40, 1),
    ]


def test_bridge_adds_up_on_the_tables(spark, data_root):
    rows = collect(jobs.recurring_revenue_bridge(spark, f"{data_root}/sf0.01").orderBy("month"))
    assert all(sum(r[1:7]) == r[7] for r in rows) and all(a[7] == b[1] for a, b in zip(rows, rows[1:], strict=False))


def test_chains_and_shared_addresses_make_one_person(spark):
    chain = [(i, f"a{i}@x.org") for i in range(1, 41)] + [(i, f" A{i + 1}@X.org ") for i in range(1, 40)]
    shared = [(i, "office@y.org") for i in range(5000, 1000, -1)]
    rows = [*chain, *shared, (9000, ""), (9001, " "), (9002, "Ü@z.org"), (9003, "ü@z.org\t"), (9004, "u@z.org"), (9002, "Ü@z.org")]
    users = spark.createDataFrame([(i, e, None, None, D(2026, 1, 1), NOW) for i, e in rows], schemas.USERS)
    got = {r[0]: r[1:] for r in collect(people.linked_accounts(users))}
    assert len(got) == 40 + 4000 + 5
    assert {got[i] for i in range(1, 41)} == {(1, 40)} and {got[i] for i in range(1001, 5001)} == {(1001, 4000)}
    assert [got[i] for i in range(9000, 9005)] == [(9000, 1), (9001, 1), (9002, 2), (9002, 2), (9004, 1)]


def test_customer_periods_close_gaps_between_subscriptions(spark):
    accounts = spark.createDataFrame([(1, 1, 2), (2, 1, 2), (3, 3, 1)], "user_id long, person_id long, accounts long")
    subs = subscriptions(spark, (1, 1, "Basic", D(2026, 1, 1), None), (2, 2, "Basic", D(2026, 2, 1), None), (3, 1, "Basic", D(2026, 6, 1), None), (4, 9, "Basic", D(2026, 1, 1), None), (5, None, "Basic", D(2026, 1, 1), None), (6, 3, "Basic", D(2026, 5, 1), None))
    log = changes(spark, (1, 1, D(2026, 2, 1), "Basic", "cancelled"), (2, 2, D(2026, 3, 1), "Basic", "paused"), (3, 2, D(2026, 4, 1), "Basic", "cancelled"), (4, 6, D(2026, 5, 1), "Basic", "cancelled"))
    got = people.customer_periods(accounts, subs, history.subscription_history(subs, log))
    assert same_rows(collect(got), [(1, D(2026, 1, 1), D(2026, 4, 1), 2), (1, D(2026, 6, 1), None, 1)])


def test_customer_periods_equal_a_walk_through_the_days(spark, data_root):
    tables_dir, read = f"{data_root}/sf0.001", lambda name: spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet")
    person = {r[0]: r[1] for r in collect(jobs.linked_accounts(spark, tables_dir))}
    owner = {r["subscription_id"]: person.get(r["user_id"]) for r in read("subscriptions").collect()}
    end, held = D(2026, 12, 31), {}
    for sub, first, until, _, status in collect(jobs.subscription_history_build(spark, tables_dir)):
        if owner[sub] is not None and status != "cancelled":
            for day in range(first.toordinal(), (until or end).toordinal()):
                held.setdefault(owner[sub], {}).setdefault(day, set()).add(sub)
    want = []
    for who, days in held.items():
        for day in sorted(days):
            if day - 1 not in days:
                want.append([who, D.fromordinal(day), None, set()])
            want[-1][2], want[-1][3] = D.fromordinal(day + 1), want[-1][3] | days[day]
    want = [(p, a, None if b == end else b, len(s)) for p, a, b, s in want]
    assert same_rows(collect(jobs.customer_periods_build(spark, tables_dir)), want)


def test_missed_charges_at_month_ends(spark):
    subs = subscriptions(spark, (1, 1, "Basic", D(2026, 1, 31), None), (2, 1, "Old", D(2026, 4, 5), D(2026, 5, 5)), (3, 1, "Basic", D(2026, 9, 1), None))
    paid = payments(spark, (1, 1, 10, D(2026, 1, 31), "failed", None), (2, 1, 10, D(2026, 2, 28), "success", None), (3, 1, 10, D(2026, 6, 1), "success", False))
    got = charge_review.missed_charges(subs, paid, spark.createDataFrame(PRICES, schemas.PLANS), D(2026, 7, 1))
    assert same_rows(collect(got), [(1, D(2026, 3, 31), "renewal", "Basic", 10), (1, D(2026, 5, 31), "renewal", "Basic", 10), (2, D(2026, 4, 5), "first", "Old", None)])


def test_users_of_two_channels_count_in_both(spark):
    users = spark.createDataFrame([(1, "a", None, c, D(2026, 1, 5), NOW) for c in ("ads", "ads", None)] + [(2, "b", None, "ads", D(2026, 6, 1), NOW), (3, "c", None, "ads", D(2026, 1, 9), NOW)], schemas.USERS)
    subs = subscriptions(spark, (1, 1, "Basic", D(2026, 1, 5), None))
    paid = payments(spark, (1, 1, 10, D(2026, 1, 5), "success", None), (2, 1, 4, D(2026, 4, 5), "success", True), (3, 1, 10, D(2026, 4, 6), "success", None))
    got = value.channel_value_matured(users, subs, paid)
    assert same_rows(collect(got), [(D(2026, 1, 1), "ads", 2, 1, 6, 3.0), (D(2026, 1, 1), None, 1, 1, 6, 6.0)])


def test_published_reports_keep_to_one_run(spark, data_root, scratch):
    tables_dir, changed, root = f"{data_root}/sf0.001", f"{scratch}/tables", f"{scratch}/warehouse"
    jobs.warehouse_refresh(spark, tables_dir, root=root)
    before = collect(jobs.published_reports(spark, tables_dir, root=root))
    for name in ("users", "subscriptions", "payments", "plans"):  # the sources lose half of their rows
        spark.read.parquet(f"{tables_dir}/{name}.parquet").sample(0.5, seed=1).write.parquet(f"{changed}/{name}.parquet")
    assert same_rows(collect(jobs.published_reports(spark, changed, root=root)), before)
    figures = {tuple(r[:4]): r[4] for r in before}
    assert len(figures) == len(before) and len({r[0] for r in before}) == 8
    for r in jobs.revenue_by_plan(spark, tables_dir).collect():
        assert figures["revenue_by_plan", None, r["plan_type"], "total_revenue"] == r["total_revenue"]
    for r in jobs.country_revenue_report(spark, tables_dir).collect():
        assert figures["country_revenue_report", r["month"], r["country"], "active_subscriptions"] == r["active_subscriptions"]
    jobs.warehouse_refresh(spark, changed, root=root)
    assert not same_rows(collect(jobs.published_reports(spark, changed, root=root)), before)
