"""Row-level tick operators: stand-in ticks, dedupe, union, freshness and clocks."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.functions.clock import (
    SESSION_CLOSE, SESSION_OPEN, exchange_wall, in_session, minute_floor,
)
from bourse.session import EXCHANGE_TZ

TICK_COLUMNS = ["symbol", "price", "ts", "seq"]


def events_as_ticks(events: DataFrame) -> DataFrame:
    """Stand-in ticks from a generic event log: ``symbol = upper(event_type)``,
    ``price = value``, ``ts`` read as UTC, ``seq = event_id``; only positive
    values with a time and a type. Repeated events stay separate ticks."""
    return events.where(
        (F.col("value") > 0) & F.col("ts").isNotNull() & F.col("event_type").isNotNull()
    ).select(
        F.upper("event_type").alias("symbol"),
        F.col("value").cast("double").alias("price"),
        F.col("ts").cast("timestamp").alias("ts"),
        F.col("event_id").cast("long").alias("seq"),
    )


def priced(ticks: DataFrame) -> DataFrame:
    """Ticks with a price."""
    return ticks.where(F.col("price").isNotNull())


def dedupe_ticks(ticks: DataFrame, key: str = "seq") -> DataFrame:
    """One row per delivery offset. Rows sharing the offset are redelivered copies,
    so any one of them is the tick."""
    return ticks.dropDuplicates([key])


def dedupe_within(ticks: DataFrame, *groups: str, key: str = "seq") -> DataFrame:
    """As :func:`dedupe_ticks`, before an aggregation by ``groups``, which copies share.

    Rows are spread by group and key, so a group with most of the ticks fills no single task;
    the aggregation then shuffles only what each task has folded."""
    return ticks.dropDuplicates([*groups, key])


def merge_ticks(held: DataFrame, new: DataFrame) -> DataFrame:
    """Bag union of held and newly arrived ticks; duplicates stay."""
    return held.select(*TICK_COLUMNS).unionByName(new.select(*TICK_COLUMNS))


def fresh_ticks(ticks: DataFrame, as_of: datetime | str, max_age: int = 1200,
                open_: str = SESSION_OPEN, close: str = SESSION_CLOSE,
                tz: str = EXCHANGE_TZ) -> DataFrame:
    """Ticks still held at instant ``as_of``: at most ``max_age`` seconds old
    while ``as_of`` is in trading hours, any age outside them; never later than
    ``as_of``. Age is the exact elapsed time, whole days included."""
    at = F.lit(as_of).cast("timestamp")
    age_us = F.unix_micros(at) - F.unix_micros(F.col("ts"))
    limit = F.when(in_session(at, open_, close, tz), F.lit(max_age * 1_000_000))
    keep = (age_us >= 0) & (limit.isNull() | (age_us <= limit))
    # Plain bounds on ts, which Parquet can use to skip row groups; the exact
    # rule above still decides.
    bounds = F.col("ts") <= at
    if _literal_in_session(as_of, open_, close, tz):
        bounds = bounds & (F.col("ts") >= at - F.expr(f"INTERVAL {int(max_age)} SECONDS"))
    return ticks.where(bounds & keep).select(*TICK_COLUMNS)


def _literal_in_session(as_of, open_: str, close: str, tz: str) -> bool:
    """Whether an instant given as a value (naive values are UTC) falls in
    trading hours; ``None`` for unknown types, which adds no lower bound."""
    from zoneinfo import ZoneInfo

    from bourse.functions.clock import hhmm_micros

    if isinstance(as_of, str):
        as_of = datetime.fromisoformat(as_of)
    if not isinstance(as_of, datetime):
        return False
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=ZoneInfo("UTC"))
    w = as_of.astimezone(ZoneInfo(tz))
    tod = ((w.hour * 60 + w.minute) * 60 + w.second) * 1_000_000 + w.microsecond
    return hhmm_micros(open_) <= tod <= hhmm_micros(close)


def flag_market_session(ticks: DataFrame, open_: str = SESSION_OPEN,
                        close: str = SESSION_CLOSE, tz: str = EXCHANGE_TZ) -> DataFrame:
    """Add ``in_session``: the exchange clock time of ``ts`` lies in [open, close]."""
    return ticks.select("symbol", "ts", "seq",
                        in_session("ts", open_, close, tz).alias("in_session"))


def with_exchange_time(ticks: DataFrame, tz: str = EXCHANGE_TZ) -> DataFrame:
    """Add exchange wall time, its hour and an unpadded ``H:m`` clock label."""
    local = exchange_wall("ts", tz)
    return ticks.select(
        "symbol", "ts", "seq",
        local.alias("local_ts"),
        F.hour(local).cast("int").alias("local_hour"),
        F.concat_ws(":", F.hour(local).cast("string"), F.minute(local).cast("string")).alias("clock"),
    )


def with_time_keys(ticks: DataFrame) -> DataFrame:
    """Add the minute each tick falls in and its whole epoch seconds."""
    return ticks.select(
        "symbol", "ts", "seq",
        minute_floor("ts").alias("minute"),
        F.floor(F.unix_micros("ts") / F.lit(1_000_000)).cast("long").alias("epoch_s"),
    )


def price_series(bars: DataFrame, field: str = "close", time_col: str = "time") -> DataFrame:
    """Narrow bars to ``symbol, time, price`` with ``price`` the chosen column."""
    if field not in ("open", "high", "low", "close"):
        raise ValueError(f"field must be open, high, low or close, not {field!r}")
    return bars.select("symbol", time_col, F.col(field).cast("double").alias("price"))


DEDUPE_TICKS_SQL = """
SELECT DISTINCT ON (seq) seq, symbol, price, ts, received_at FROM tick_archive
"""

MERGE_TICKS_SQL = "SELECT symbol, price, ts, seq FROM tick_archive"

FLAG_MARKET_SESSION_SQL = """
SELECT symbol, ts, seq,
       CAST(timezone('America/New_York', ts) AS TIME) BETWEEN TIME '09:30:00' AND TIME '16:00:00' AS in_session
FROM tick_archive
"""

# 2026-03-18 10:15 New York is 14:15 UTC.
FRESH_TICKS_SQL = """
SELECT symbol, price, ts, seq FROM tick_archive
WHERE ts <= TIMESTAMPTZ '2026-03-18 14:15:00+00'
  AND epoch(TIMESTAMPTZ '2026-03-18 14:15:00+00') - epoch(ts) <= 1200
"""

# 2026-03-18 18:00 New York is 22:00 UTC, after the close: no age limit.
FRESH_TICKS_AFTER_CLOSE_SQL = """
SELECT symbol, price, ts, seq FROM tick_archive WHERE ts <= TIMESTAMPTZ '2026-03-18 22:00:00+00'
"""

WITH_EXCHANGE_TIME_SQL = """
SELECT symbol, ts, seq, timezone('America/New_York', ts) AS local_ts,
       CAST(hour(timezone('America/New_York', ts)) AS INTEGER) AS local_hour,
       hour(timezone('America/New_York', ts)) || ':' || minute(timezone('America/New_York', ts)) AS clock
FROM tick_archive
"""

WITH_TIME_KEYS_SQL = """
SELECT symbol, ts, seq, date_trunc('minute', ts) AS minute, CAST(floor(epoch_us(ts) / 1000000) AS BIGINT) AS epoch_s
FROM tick_archive
"""
