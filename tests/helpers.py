"""Comparison helpers for DataFrames against expected rows."""

from __future__ import annotations

import math


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if hasattr(v, "item"):
        return v.item()
    return v


def normalise(rows) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in rows]


def _key(r):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in r)


def same_rows(got, want) -> bool:
    return sorted(normalise(got), key=_key) == sorted(normalise(want), key=_key)


def collect(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def sql_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    res = con.execute(sql)
    return [d[0] for d in res.description], [tuple(r) for r in res.fetchall()]
