"""Exchange clock: wall time, trading hours and the weekday calendar.

All helpers assume the session time zone is UTC (see
:func:`bourse.session.use_utc`); instants are ``timestamp`` values and exchange
wall-clock times are ``timestamp_ntz`` values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bourse.session import EXCHANGE_TZ

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_MINUTE = 60_000_000

# Regular trading hours of the exchange, both ends inclusive.
SESSION_OPEN = "09:30"
SESSION_CLOSE = "16:00"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hhmm_micros(text: str) -> int:
    """Micros since midnight of an ``HH:MM`` or ``HH:MM:SS`` clock text."""
    parts = [int(p) for p in text.split(":")]
    while len(parts) < 3:
        parts.append(0)
    h, m, s = parts
    return ((h * 60 + m) * 60 + s) * 1_000_000


def exchange_wall(ts, tz: str = EXCHANGE_TZ) -> Column:
    """Instant -> exchange wall-clock ``timestamp_ntz`` (daylight saving by date).

    ``from_utc_timestamp`` shifts by the zone's offset with cached zone rules;
    it is an order of magnitude cheaper per row than ``convert_timezone``.
    """
    return F.from_utc_timestamp(_col(ts), tz).cast("timestamp_ntz")


def wall_to_instant(wall, tz: str = EXCHANGE_TZ) -> Column:
    """Exchange wall-clock ``timestamp_ntz`` -> instant."""
    return F.to_utc_timestamp(_col(wall).cast("timestamp"), tz)


def wall_micros(wall) -> Column:
    """Micros since 1970-01-01 of a wall-clock value, read as if it were UTC."""
    return F.unix_micros(_col(wall).cast("timestamp"))


def time_of_day_micros(wall) -> Column:
    """Micros since midnight of a wall-clock ``timestamp_ntz``."""
    return F.pmod(wall_micros(wall), F.lit(MICROS_PER_DAY))


def in_session(ts, open_: str = SESSION_OPEN, close: str = SESSION_CLOSE,
               tz: str = EXCHANGE_TZ) -> Column:
    """True when the exchange clock time of instant ``ts`` lies in [open, close].

    No weekday or holiday test applies, as in the live job.
    """
    tod = time_of_day_micros(exchange_wall(ts, tz))
    return tod.between(F.lit(hhmm_micros(open_)), F.lit(hhmm_micros(close)))


def exchange_date(ts, tz: str = EXCHANGE_TZ) -> Column:
    """Exchange calendar date of instant ``ts``."""
    return F.to_date(exchange_wall(ts, tz))


def is_weekend(day) -> Column:
    """Saturday or Sunday (``dayofweek``: 1 = Sunday, 7 = Saturday)."""
    return F.dayofweek(_col(day)).isin(1, 7)


def next_business_day(day) -> Column:
    """Friday -> Monday, otherwise the next calendar day. No holiday calendar."""
    d = _col(day)
    return F.when(F.dayofweek(d) == 6, F.date_add(d, 3)).otherwise(F.date_add(d, 1))


def prev_business_day(day) -> Column:
    """Monday -> Friday, otherwise the previous calendar day. No holiday calendar."""
    d = _col(day)
    return F.when(F.dayofweek(d) == 2, F.date_sub(d, 3)).otherwise(F.date_sub(d, 1))


def minute_floor(ts) -> Column:
    """The whole minute an instant falls in."""
    return F.date_trunc("minute", _col(ts))


def minute_end(ts) -> Column:
    """End of the one-minute bucket holding ``ts``: the first whole minute after it
    or, for a whole-minute ``ts``, the minute after that; a tick at ``ts`` belongs
    to every window ``[T - length, T)`` with ``T >= minute_end(ts)``."""
    return F.timestamp_micros(
        (F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_MINUTE)) + 1) * F.lit(MICROS_PER_MINUTE)
    )
