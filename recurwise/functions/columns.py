"""Column expressions used throughout the jobs.

All are built from ``pyspark.sql.functions`` so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def net_amount(amount: Column | str = "amount",
               refund_flag: Column | str = "refund_flag") -> Column:
    """Signed cash of a payment: ``-amount`` when refunded, else ``amount``.

    A refund is stored as a single 'success' row with the flag set and no
    positive twin, so revenue counts it as money paid back. A null flag
    counts as not refunded.
    """
    amount, refund_flag = _col(amount), _col(refund_flag)
    return F.when(refund_flag, -amount).otherwise(amount)


def month_start(d: Column | str) -> Column:
    """First day of the month of a date, as a date (not a timestamp)."""
    return F.trunc(_col(d), "month")


def days_between(later: Column | str, earlier: Column | str) -> Column:
    """Whole days from ``earlier`` to ``later``; negative when reversed."""
    return F.datediff(_col(later), _col(earlier))


def _div(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def ratio_half_up(num: Column | str, den: Column | str, places: int,
                  factor: int = 1) -> Column:
    """``num * factor / den`` rounded half away from zero to ``places``
    decimals, exactly, for integer ``num`` and ``den``; null when ``den`` is
    0 or null.

    Floating-point division followed by ``round`` can land one unit off on
    exact halves (23/160 as a percentage gives 14.37 instead of 14.38), so
    the rounding is done in whole decimals (wide enough for any revenue): q = (2*|n|*s + d) div (2*d)
    with s = factor * 10**places, then q / 10**places carries the sign.
    """
    num, den = _col(num).cast("long"), _col(den).cast("long")
    wide = lambda c: c.cast("decimal(20,0)")
    scale = F.lit(2 * factor * 10 ** places).cast("decimal(12,0)")
    mag = _div(F.abs(wide(num)) * scale + wide(den), wide(den) * F.lit(2).cast("decimal(1,0)"))
    signed = F.when(num < 0, -mag).otherwise(mag)
    return F.when(den > 0, signed / F.lit(float(10 ** places))).cast("double")


def pct_half_up(num: Column | str, den: Column | str, places: int) -> Column:
    """Percentage ``num * 100 / den`` rounded half up to ``places``."""
    return ratio_half_up(num, den, places, factor=100)


def trimmed_lower(c: Column | str) -> Column:
    """Text with surrounding white space removed and lower-cased."""
    return F.lower(F.regexp_replace(_col(c), r"^\s+|\s+$", ""))


def parse_iso_date(text: Column | str) -> Column:
    """A date from text of the exact form YYYY-MM-DD naming a real day.

    Any other layout (2026/07/28, 28.07.2026, empty, null) or an impossible
    day gives null instead of failing the job.
    """
    text = _col(text)
    return F.when(
        text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
        F.try_to_date(text, "yyyy-MM-dd"),
    )


def ntz_literal(value: dt.datetime) -> Column:
    """A timestamp-without-time-zone literal with exactly this wall-clock
    time, whatever the session time zone (a Python datetime literal would
    be converted through it)."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
