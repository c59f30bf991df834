"""Effective-dated rows: the as-of rule, day counts and completed years.

A period row is valid over the closed interval [from_date, to_date]. It is current at a
date when that date lies between both ends, both included. A null to_date or a reversed
period (from_date after to_date) is never current, which the plain comparison gives for
free: null compares as unknown, and no date is both at least from_date and at most a
smaller to_date.

The predicate is written as two plain comparisons against a literal, so Catalyst pushes
both into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from epochal.functions.exact import exact_ratio, ratio_units, rescale_units, units_to_double

OPEN_END = dt.date(9999, 1, 1)

DateLike = dt.date | str | Column | None


def as_of_date(as_of: DateLike) -> Column:
    """The as-of date as a column; None means the run date."""
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, Column):
        return as_of
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return F.lit(as_of)


def is_current(as_of: DateLike, from_col: str = "from_date", to_col: str = "to_date") -> Column:
    """True when the row's closed validity interval contains ``as_of``."""
    d = as_of_date(as_of)
    return (F.col(from_col) <= d) & (F.col(to_col) >= d)


def days_between(start: Column, end: Column) -> Column:
    """Whole days from start to end."""
    return F.datediff(end, start)


def years_of_days(days: Column, scale: int = 4) -> Column:
    """Days divided by 365, rounded half away from zero to ``scale`` places."""
    return exact_ratio(days, F.lit(365), scale, wide=False)


def years_of_days_units(days: Column, scale: int = 4) -> Column:
    """Days divided by 365 as a count of 10**-scale units, half away from zero."""
    return ratio_units(days, F.lit(365), scale, wide=False)


def years_of_days_twice(days: Column) -> Column:
    """Days / 365 taken to 4 places and then to 2, each time half away from zero."""
    return units_to_double(rescale_units(years_of_days_units(days, 4), 4, 2), 2)


def completed_years(start: Column, end: Column) -> Column:
    """Whole anniversaries from start to end.

    A 29 February start reaches its anniversary on 1 March in common years, because the
    month-day of 28 February sorts before that of 29 February.
    """
    start_md = F.month(start) * 100 + F.dayofmonth(start)
    end_md = F.month(end) * 100 + F.dayofmonth(end)
    return (
        F.year(end) - F.year(start) - F.when(end_md < start_md, 1).otherwise(0)
    ).cast("long")


def year_start(year: int) -> dt.date:
    return dt.date(year, 1, 1)


def year_end(year: int) -> dt.date:
    return dt.date(year, 12, 31)
