"""Calendar helpers for zone-less timestamps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_index(ts: Column | str) -> Column:
    """12 * year + month, so that two timestamps' difference counts month boundaries."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.year(t) * 12 + F.month(t)


def moment(value: dt.datetime) -> Column:
    """A zone-less point in time; the time zones of the driver and the session do not shift it."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def in_window(ts: Column | str, window: tuple[dt.date, dt.date]) -> Column:
    """start <= ts < end for a half-open window of dates."""
    t = F.col(ts) if isinstance(ts, str) else ts
    start, end = window
    return (t >= moment(dt.datetime.combine(start, dt.time()))) & (t < moment(dt.datetime.combine(end, dt.time())))


def week_start(ts: Column | str) -> Column:
    """Monday of the calendar week of ts, as a DATE."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.date_trunc("week", t).cast("date")
