"""Results stay exact when one subscription holds a third of the payments."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F

from recurwise.operators import approx, marts, quality, reports
from recurwise.sources.tables import SourceTables
from tests.helpers import collect, same_rows


@pytest.fixture(scope="module")
def skewed(spark, data_root, tmp_path_factory):
    t = SourceTables(spark, f"{data_root}/sf0.001")
    pays = t.payments
    hot = pays.where(F.col("subscription_id") == 1)
    n_hot, n_all = hot.count(), pays.count()
    copies = max(1, (n_all // 2) // max(n_hot, 1))
    # Made-up repeats of the partner subscription's rows, so it holds about a third of all rows.
    repeats = hot.withColumn("__c", F.explode(F.sequence(F.lit(1), F.lit(copies)))).drop("__c")
    boosted = pays.unionByName(repeats) if n_hot else pays
    out = str(tmp_path_factory.mktemp("skewed"))
    boosted.write.parquet(f"{out}/payments.parquet")
    payments = spark.read.parquet(f"{out}/payments.parquet")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW payments AS SELECT * FROM read_parquet('{out}/payments.parquet/*.parquet')")
    for name in ("subscriptions", "users"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_root}/sf0.001/{name}.parquet')")
    return payments, t.subscriptions, t.users, con


def test_the_hot_subscription_holds_a_third(skewed):
    payments, *_ = skewed
    share = payments.where(F.col("subscription_id") == 1).count() / payments.count()
    assert share > 0.3


@pytest.mark.parametrize("name,build,sql", [
    ("mrr", lambda p, s, u: marts.mart_mrr_daily(p, s), marts.MART_MRR_DAILY_SQL),
    ("country", lambda p, s, u: marts.mart_revenue_by_country(p, s, u), marts.MART_REVENUE_BY_COUNTRY_SQL),
    ("refunds", lambda p, s, u: reports.refund_rate(p, s), reports.REFUND_RATE_SQL),
    ("orphans", lambda p, s, u: quality.orphan_payments(p, s), quality.ORPHAN_PAYMENTS_SQL),
])
def test_exact_under_skew(skewed, name, build, sql):
    payments, subs, users, con = skewed
    got = collect(build(payments, subs, users))
    assert same_rows(got, [tuple(r) for r in con.execute(sql).fetchall()])


def test_sketch_mart_with_a_hot_subscription(skewed):
    payments, subs, _, _ = skewed
    est = {(r[0], r[1]): r[2:] for r in approx.approx_mrr_daily(payments, subs).collect()}
    exact = {(r[0], r[1]): r[2:] for r in marts.mart_mrr_daily(payments, subs).collect()}
    assert est.keys() == exact.keys()
    for k, (n, rev, arpu) in exact.items():
        assert est[k][0] == n and est[k][1] == rev and abs(est[k][2] - arpu) < 1e-6
