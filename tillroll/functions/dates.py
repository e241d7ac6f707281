"""Calendar helpers for TIMESTAMP_NTZ columns.

Differences are taken between wall-clock fields, so the session's time zone and its clock changes
don't matter.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _micros_of_day(t: Column) -> Column:
    second = F.extract(F.lit("SECOND"), t) * 1_000_000  # with its fraction
    return (F.hour(t) * 3600 + F.minute(t) * 60).cast("bigint") * 1_000_000 + second.cast("bigint")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Microseconds from ``start`` to ``end``."""
    start, end = _col(start), _col(end)
    days = F.date_diff(F.to_date(end), F.to_date(start)).cast("bigint")
    return days * 86_400_000_000 + _micros_of_day(end) - _micros_of_day(start)


def whole_days(start: Column | str, end: Column | str) -> Column:
    """Whole days of 24 hours from ``start`` to ``end``."""
    return (micros_between(start, end) / 86_400_000_000).cast("bigint")


def whole_months(start: Column | str, end: Column | str) -> Column:
    """Whole calendar months from ``start`` to ``end``.

    The calendar month difference, minus one when the later timestamp's day of
    month and time of day fall before the earlier one's (31 Jan to 28 Feb is 0).
    """
    start, end = _col(start), _col(end)
    months = (12 * (F.year(end) - F.year(start)) + F.month(end) - F.month(start)).cast("bigint")

    def rest(t: Column) -> Column:
        return F.dayofmonth(t).cast("bigint") * 86_400_000_000 + _micros_of_day(t)

    return (
        F.when((months > 0) & (rest(end) < rest(start)), months - 1)
        .when((months < 0) & (rest(end) > rest(start)), months + 1)
        .otherwise(months)
    )


def months_before(ts: Column | str, months: int) -> Column:
    """``ts`` shifted back by whole calendar months, time kept, day clamped to month end."""
    return _col(ts) - F.make_ym_interval(F.lit(0), F.lit(months))


def month_start(ts: Column | str) -> Column:
    """First day (DATE) of the calendar month of ``ts``."""
    return F.trunc(F.to_date(_col(ts)), "month")


def ts_literal(value: str | datetime | None) -> Column:
    """A TIMESTAMP_NTZ literal from ISO text or a naive datetime; None gives NULL."""
    if isinstance(value, datetime):
        value = value.isoformat(sep=" ")
    return F.lit(value).cast("timestamp_ntz")


def in_window(ts: Column | str, window: tuple[str, str]) -> Column:
    """``ts`` between the two bounds of ``window``, both inclusive."""
    return _col(ts).between(ts_literal(window[0]), ts_literal(window[1]))


def hour_start(ts: Column | str) -> Column:
    """``ts`` truncated to the hour, computed on the wall-clock fields so no time zone is involved."""
    t = _col(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))
