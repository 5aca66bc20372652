"""Date helpers; timestamps are read in the session time zone, pinned to UTC."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, functions as F


def as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def month_starts(first: str | dt.date, last: str | dt.date) -> list[dt.date]:
    """Every first day of a month from ``first`` to ``last`` inclusive."""
    a, b = as_date(first), as_date(last)
    out, cur = [], dt.date(a.year, a.month, 1)
    if cur < a:
        cur = dt.date(cur.year + (cur.month // 12), cur.month % 12 + 1, 1)
    while cur <= b:
        out.append(cur)
        cur = dt.date(cur.year + (cur.month // 12), cur.month % 12 + 1, 1)
    return out


def date_array(dates: Sequence[dt.date]) -> Column:
    """A literal, sorted ``array<date>`` column."""
    return F.array(*[F.lit(d) for d in sorted(dates)]).cast("array<date>")


def month_start(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.trunc(c, "month")


def utc_date(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.to_date(c)


def week_start(col: Column | str) -> Column:
    """Monday on or before a date."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_trunc("week", c).cast("date")
