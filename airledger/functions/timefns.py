"""Calendar functions: month labels, month-end request windows, 7-day pages, ISO weeks.

All work on UTC timestamps; the session zone must be UTC (see ``session.ensure_utc``).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, functions as F

from .. import config


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def month_key(ts) -> Column:
    """``YYYY-MM`` of a timestamp."""
    return F.date_format(_c(ts), "yyyy-MM")


def month_label(ts) -> Column:
    """Timeframe label of a month, such as ``2025-07 (July)``; sorts before ``All Time``."""
    return F.date_format(_c(ts), "yyyy-MM (MMMM)")


def end_of_day(day) -> Column:
    """23:59:59 UTC of a date."""
    return F.to_timestamp(F.concat(F.date_format(_c(day), "yyyy-MM-dd"), F.lit(" 23:59:59")))


def start_of_day(day) -> Column:
    return F.to_timestamp(_c(day))


def window_end(as_of, month_offset=0) -> Column:
    """End of the weekly request window: last day of the month of ``as_of`` moved back
    ``month_offset`` months, at 23:59:59 UTC."""
    offset = month_offset if isinstance(month_offset, Column) else F.lit(month_offset)
    return end_of_day(F.last_day(F.add_months(F.to_date(_c(as_of)), -offset)))


def window_start(end, days: int = config.WINDOW_DAYS) -> Column:
    """Start of a window of ``days`` days that ends at ``end`` (both ends inclusive)."""
    return _c(end) - F.make_dt_interval(F.lit(days - 1))


def iso_week(ts) -> Column:
    """ISO-8601 week number of a UTC timestamp (29 Dec 2025 is week 1)."""
    return F.weekofyear(F.to_date(_c(ts)))


def parse_month(text) -> Column:
    """First day of a ``YYYY-MM`` month, or null for any other text ('2025-7', '2025-13')."""
    t = _c(text)
    valid = t.rlike(r"^[0-9]{4}-(0[1-9]|1[0-2])$")
    return F.when(valid, F.to_date(F.concat(t, F.lit("-01"))))


def month_first_days(first: str, last: str) -> Column:
    """Array of the first days of the months ``first`` to ``last`` (``YYYY-MM``), inclusive."""
    return F.sequence(F.to_date(F.lit(first + "-01")), F.to_date(F.lit(last + "-01")), F.expr("interval 1 month"))


def page_starts(first_day) -> Column:
    """Array of the first days of the 7-day pages of a month, starting on the 1st."""
    d = _c(first_day)
    return F.sequence(d, F.last_day(d), F.expr(f"interval {config.PAGE_DAYS} days"))


def page_end(page_first_day) -> Column:
    """End of a page: 23:59:59 on its 7th day, clipped to the month's last day."""
    d = _c(page_first_day)
    return end_of_day(F.least(F.date_add(d, config.PAGE_DAYS - 1), F.last_day(d)))


def page_of(ts) -> Column:
    """0-based page of the month a timestamp falls in."""
    return F.floor((F.dayofmonth(_c(ts)) - 1) / config.PAGE_DAYS).cast("int")


def within_page(ts) -> Column:
    """True unless a timestamp lies after 23:59:59 on the last day of its page.

    Every other instant of a month belongs to the page of its day.
    """
    t = _c(ts)
    last_day = (F.dayofmonth(t) % config.PAGE_DAYS == 0) | (F.to_date(t) == F.last_day(t))
    return ~last_day | (F.pmod(F.unix_micros(t), F.lit(86_400_000_000)) <= F.lit(86_399_000_000))


def utc(moment: _dt.datetime) -> _dt.datetime:
    """A time without zone is UTC, whatever zone the driver's machine is in."""
    return moment.replace(tzinfo=_dt.timezone.utc) if moment.tzinfo is None else moment


def folder_stamp(ts) -> Column:
    """Archive folder form of an instant: ``2025-07-25T23-59-59Z``."""
    return F.date_format(_c(ts), "yyyy-MM-dd'T'HH-mm-ss'Z'")


def request_stamp(ts) -> Column:
    """Request form of an instant: ``2025-07-25T23:59:59Z``."""
    return F.date_format(_c(ts), "yyyy-MM-dd'T'HH:mm:ss'Z'")
