"""Calendar helpers for zone-less (timestamp_ntz) order times.

Year filters are written as half-open ranges on the raw column, never as
``year(col) = y``: a range reaches the Parquet scan as a pushed filter (and
prunes row groups and partitions), while a computed year does not.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def year_start(year: int | str) -> dt.datetime:
    return dt.datetime(int(year), 1, 1)


def period_of_year(year: int | str) -> tuple[dt.datetime, dt.datetime]:
    """``[year-01-01 00:00, (year+1)-01-01 00:00)``."""
    return year_start(year), year_start(int(year) + 1)


def _ntz(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = parse_moment(value)
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return F.lit(value).cast("timestamp_ntz")


def parse_moment(text: str) -> dt.datetime:
    """Accept ``yyyyMMdd`` as well as ISO dates and date-times."""
    text = text.strip()
    if len(text) == 8 and text.isdigit():
        return dt.datetime.strptime(text, "%Y%m%d")
    return dt.datetime.fromisoformat(text)


def in_period(col: Column | str, start=None, end=None) -> Column:
    """``start <= col < end``; either bound may be None (open)."""
    c = _col(col)
    cond = F.lit(True)
    if start is not None:
        cond = cond & (c >= _ntz(start))
    if end is not None:
        cond = cond & (c < _ntz(end))
    return cond


def order_year(col: Column | str = "order_date") -> Column:
    """Calendar year as int."""
    return F.year(_col(col)).cast("int")


def month_start(col: Column | str) -> Column:
    """The date of the first day of the column's calendar month."""
    return F.trunc(F.to_date(_col(col)), "month")


def whole_days_between(start: Column | str, end: Column | str) -> Column:
    """Whole days from ``start`` to ``end``, rounded down, as int."""
    micros = F.timestamp_diff("MICROSECOND", _col(start), _col(end))
    return F.floor(micros / F.lit(86_400_000_000)).cast("int")
