"""The early-churn correction reproduces the published cohort table:
naive rates 2.47, 2.60, 2.52 and 0.00; corrected 2.47, 2.60, 2.85 and
unknown for the cohort nobody has been in for 30 days."""

from __future__ import annotations

import datetime as dt

import pytest

from recurwise import schemas
from recurwise.operators import cohorts

LOADED = dt.datetime(2026, 7, 26, 23, 0)

# Made-up subscriptions for the test that reproduce the published counts:
# (start_date, rows, of which cancelled exactly 30 days after the start)
STARTS = [
    (dt.date(2026, 4, 27), 162, 4),
    (dt.date(2026, 5, 15), 1192, 31),
    (dt.date(2026, 6, 26), 1089, 31),
    (dt.date(2026, 6, 27), 141, 0),
    (dt.date(2026, 7, 1), 1018, 0),
]


@pytest.fixture(scope="module")
def subs(spark):
    rows, sid = [], 0
    for start, n, early in STARTS:
        for i in range(n):
            sid += 1
            cancelled = start + dt.timedelta(days=30) if i < early else None
            rows.append((sid, sid, "Pro", start, "cancelled" if cancelled else "active", cancelled, LOADED))
    return spark.createDataFrame(rows, schemas.SUBSCRIPTIONS)


def _by_month(df):
    return {r[0].month: tuple(r)[1:] for r in df.collect()}


def test_naive_and_corrected_rates(subs):
    comp = _by_month(cohorts.early_churn_comparison(subs))
    assert comp[4] == (162, 162, 4, 4, 2.47, 2.47)
    assert comp[5] == (1192, 1192, 31, 31, 2.6, 2.6)
    assert comp[6] == (1230, 1089, 31, 31, 2.52, 2.85)
    assert comp[7] == (1018, 0, 0, 0, 0.0, None)
    matured = _by_month(cohorts.early_churn_matured(subs))
    assert sorted(matured) == [4, 5, 6] and matured[6] == (1089, 31, 2.85)
    assert _by_month(cohorts.early_churn_naive(subs))[6] == (1230, 31, 2.52)


def test_rejected_end_policies(subs):
    by_start = _by_month(cohorts.early_churn_comparison(subs, policy="max_start_date"))
    assert by_start[6][1] == 0 and by_start[6][5] is None
    late_clock = _by_month(cohorts.early_churn_comparison(
        subs, policy="current_date", as_of=dt.date(2026, 8, 31)))
    assert late_clock[6][5] == 2.52 and late_clock[7][5] == 0.0
