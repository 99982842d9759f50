"""Calendar period keys.

A period is left-closed and right-open and is named by its exclusive end: with
quarters an order on 2021-03-31 belongs to period 2021-04-01 and one on
2021-04-01 to period 2021-07-01.  Periods with no orders have no row.

Supported lengths: ``<k>mo`` (calendar months; ``3mo`` are quarters starting in
January, April, July and October), ``<k>q``, ``<k>y``, ``<k>w`` (weeks starting
on Monday) and ``<k>d`` (days counted from 1970-01-01).
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPEC = re.compile(r"^\s*(\d+)\s*(mo|q|y|w|d)\s*$")


def parse_period(spec: str) -> tuple[str, int]:
    """Split ``"3mo"`` into ``("months", 3)``, ``"1w"`` into ``("days", 7)`` and so on."""
    match = _SPEC.match(spec)
    if not match or int(match.group(1)) < 1:
        raise ValueError(f"unsupported period length: {spec!r}")
    k, unit = int(match.group(1)), match.group(2)
    if unit == "mo":
        return "months", k
    if unit == "q":
        return "months", 3 * k
    if unit == "y":
        return "months", 12 * k
    if unit == "w":
        return "weeks", k
    return "days", k


def period_end(day: str | Column, spec: str = "3mo") -> Column:
    """Exclusive end date of the calendar period holding ``day``."""
    d = F.col(day) if isinstance(day, str) else day
    unit, k = parse_period(spec)
    if unit == "months":
        if k == 1:
            return F.add_months(F.trunc(d, "month"), 1)
        if k == 3:
            return F.add_months(F.trunc(d, "quarter"), 3)
        if k == 12:
            return F.add_months(F.trunc(d, "year"), 12)
        month_no = F.year(d) * 12 + F.month(d) - 1
        end_month = month_no - F.pmod(month_no, F.lit(k)) + k
        return F.make_date(
            F.floor(end_month / 12).cast("int"), (F.pmod(end_month, F.lit(12)) + 1).cast("int"), F.lit(1)
        )
    if unit == "weeks" and k == 1:
        # next_day gives the first Monday strictly after the day: the end of its Monday-Sunday week.
        return F.next_day(d, "Mon")
    days = k * 7 if unit == "weeks" else k
    n = F.unix_date(d)
    # 1970-01-01 was a Thursday; shifting by 4 aligns multi-week periods to Mondays.
    shift = 4 if unit == "weeks" else 0
    return F.date_from_unix_date(n - F.pmod(n - shift, F.lit(days)) + days)
