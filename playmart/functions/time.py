"""Derive UTC calendar fields from epoch milliseconds.

Only integer arithmetic, dates and ``TIMESTAMP_NTZ`` values are used, so results are independent of
the session time zone. Functions take the name of the epoch milliseconds column.

Values outside the timestamp range, such as nanoseconds sent by mistake, have no date or time.
Date-based jobs treat them as null, and ``value_rule_check`` counts the affected rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
WEEK_MS = 7 * DAY_MS
MAX_ABS_EPOCH_MS = 9 * 10**15


def midnight_ms(day: dt.date) -> int:
    """Return midnight UTC on ``day`` as epoch milliseconds."""
    return (day - dt.date(1970, 1, 1)).days * DAY_MS


def period_index(period_ms: int, ts: str = "ts") -> Column:
    """Return the epoch-based index of the period containing ``ts``; negative before 1970."""
    return F.expr(f"({ts} - pmod({ts}, {period_ms:d})) div {period_ms:d}")


def is_valid_timestamp(ts: str = "ts") -> Column:
    return F.expr(f"{ts} > {-MAX_ABS_EPOCH_MS} AND {ts} < {MAX_ABS_EPOCH_MS}")


def utc_date(ts: str = "ts") -> Column:
    return F.when(
        is_valid_timestamp(ts), F.date_from_unix_date(period_index(DAY_MS, ts))
    )


def utc_hour(ts: str = "ts") -> Column:
    return F.pmod(period_index(HOUR_MS, ts), 24).cast("int")


def week_start(ts: str = "ts") -> Column:
    """Return the Monday on or before the date of ``ts``."""
    return F.trunc(utc_date(ts), "week")


def event_time(ts: str = "ts") -> Column:
    """Return the star schema's event timestamp: ``ts`` truncated toward zero to whole seconds.

    Unlike ``utc_date``, this maps the last 999 milliseconds before the epoch to 1970.
    """
    timestamp = F.expr(
        f"TIMESTAMP_NTZ '1970-01-01 00:00:00' + ({ts} div 1000) * INTERVAL '1' SECOND"
    )
    return F.when(is_valid_timestamp(ts), timestamp)


def weekday_from_sunday(timestamp: Column | str) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return F.dayofweek(timestamp) - 1
