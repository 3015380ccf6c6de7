"""Scalar column expressions.

They are plain Catalyst expressions, so they stay inside whole-stage code
generation and comparisons against literals reach the Parquet scan as pushed
filters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_of(date: str | Column = "date") -> Column:
    """Month of the year, 1 to 12; the year is ignored and NULL stays NULL."""
    return F.month(_col(date))


def is_home(to: str | Column = "to", home: str = "uk") -> Column:
    """True when ``to`` lower-cased equals ``home`` exactly; NULL is never home.

    No trimming: ' uk' is not 'uk'.  ``home`` is lower-cased too.
    """
    return F.lower(_col(to)).eqNullSafe(F.lit(home.lower()))


def country_code(c: str | Column) -> Column:
    """A country code with surrounding spaces trimmed and lower-cased."""
    return F.lower(F.trim(_col(c)))


def strictly_between(c: str | Column, low: dt.date | str, high: dt.date | str) -> Column:
    """``low < c < high``; both bounds excluded and NULL never inside.

    Written as two comparisons rather than ``between`` (which includes the
    bounds); both reach the scan as pushed filters.
    """
    return (_col(c) > F.lit(_as_date(low))) & (_col(c) < F.lit(_as_date(high)))


def _as_date(value: dt.date | str) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)
