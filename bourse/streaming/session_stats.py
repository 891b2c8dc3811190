"""Streaming trading-hours and sliding statistics with bounded per-symbol state.

For each symbol and minute boundary ``T`` the row covers ticks with
``lower(T) <= ts < T``: ``T - length`` while ``T`` is in trading hours,
otherwise ``length`` before the latest close strictly before ``T``, so the set
keeps growing through the night. A row is due once the watermark passes ``T``,
also in minutes without new ticks; event-time timers see to that.

Ticks fold into one-minute partials first, in a streaming aggregation that
combines them before the shuffle. What reaches the task of a symbol is a row a
minute, however many ticks it had. That task keeps the partials of the last
``length`` minutes and one for the night before them. It gives one row for each
run of minutes with the same set, most of all in quiet nights, and Spark repeats
that for every minute. The state store must be RocksDB, which :func:`use_rocksdb` sets.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from datetime import datetime, timezone
from zoneinfo import ZoneInfo

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from bourse.functions.clock import MICROS_PER_DAY, SESSION_CLOSE, SESSION_OPEN, hhmm_micros
from bourse.functions.ticks import PARTIAL_COLUMNS, SUM_SCALE, partial_aggs
from bourse.session import EXCHANGE_TZ, ship_package

MINUTE_US = 60_000_000
HOUR_US = 3_600_000_000
OUT_COLUMNS = ["symbol", "time_us", "open", "min", "max", "close", "mean", "per"]
OUTPUT_SCHEMA = ("symbol string, time_us bigint, open double, min double, max double, "
                 "close double, mean double, per double")
RUN_COLUMNS = ["time_us", "last_us", *OUT_COLUMNS[2:]]
RUN_SCHEMA = OUTPUT_SCHEMA.replace("time_us bigint", "time_us bigint, last_us bigint")


def use_rocksdb(spark: SparkSession) -> None:
    """Keep the state of streaming queries in RocksDB, with changelog checkpoints."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass",
                   "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")


def merge_partials(a, b):
    """Merge two partials ``[open_key, open, close_key, close, min, max, total, n]``; either may be None."""
    if a is None or b is None:
        return list(a or b)
    o = a if a[0] <= b[0] else b
    c = a if a[2] >= b[2] else b
    return [o[0], o[1], c[2], c[3], min(a[4], b[4]), max(a[5], b[5]), a[6] + b[6], a[7] + b[7]]


class ExchangeClock:
    """Trading hours of instants, with the zone's UTC offset cached per hour."""

    def __init__(self, open_: str, close: str, tz: str):
        self.zone = ZoneInfo(tz)
        self.open_us, self.close_us = hhmm_micros(open_), hhmm_micros(close)
        self._offsets: dict[int, int] = {}

    def offset(self, hour: int) -> int:
        """Micros to add to an instant of the given hour since 1970 for the wall clock."""
        if hour not in self._offsets:
            local = datetime.fromtimestamp(hour * 3600, tz=timezone.utc).astimezone(self.zone)
            self._offsets[hour] = int(local.utcoffset().total_seconds() * 1_000_000)
        return self._offsets[hour]

    def offsets(self, instants: np.ndarray) -> np.ndarray:
        hours = instants // HOUR_US
        first = int(hours.min())
        return np.array([self.offset(h) for h in range(first, int(hours.max()) + 1)], np.int64)[hours - first]

    def in_session(self, t_us: int) -> bool:
        return self.open_us <= (t_us + self.offset(t_us // HOUR_US)) % MICROS_PER_DAY <= self.close_us

    def lower(self, ends: np.ndarray, span: int) -> np.ndarray:
        """Where the set of each window end begins."""
        offsets = self.offsets(ends)
        clock = (ends + offsets) % MICROS_PER_DAY
        close = ends + offsets - clock + self.close_us - np.where(clock <= self.close_us, MICROS_PER_DAY, 0)
        anchor = close - self.offsets(close - offsets)
        return np.where((self.open_us <= clock) & (clock <= self.close_us), ends, anchor) - span


def extreme_between(values: np.ndarray, first: np.ndarray, last: np.ndarray, smaller) -> np.ndarray:
    """The extreme of ``values[first:last + 1]`` for each pair, from extremes over powers of two."""
    size = np.frexp(last - first + 1)[1] - 1
    out = np.empty(len(first), values.dtype)
    for k in range(int(size.max(initial=0)) + 1):
        now = size == k
        out[now] = smaller(values[first[now]], values[last[now] - 2 ** k + 1])
        values = smaller(values[:-2 ** k], values[2 ** k:])
    return out


def exact_means(total: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Means rounded half up to cents, from exact sums of prices in units of ``SUM_SCALE`` decimals."""
    n = n.astype(object) * 10 ** SUM_SCALE
    cents = (2 * np.abs(total) * 100 + n) // (2 * n)
    return np.where(total < 0, -cents, cents).astype(float) / 100


def window_rows(parts: dict[int, list], ends: np.ndarray, lower: np.ndarray) -> pd.DataFrame:
    """Statistics of the window ends whose set holds a tick.

    ``parts`` maps the end of a minute to its partial, and ``ends`` are successive
    minutes. Those with the same set share a row, from ``time_us`` to ``last_us``.
    Every set is a run of partials, so its sums are differences of running sums.
    """
    minutes = sorted(m for m in parts if m <= ends[-1])
    if not minutes:
        return pd.DataFrame(columns=RUN_COLUMNS)
    at = np.array(minutes) // MINUTE_US
    begin, end = np.searchsorted(at, lower // MINUTE_US + 1), np.searchsorted(at, ends // MINUTE_US, side="right")
    new = np.flatnonzero((np.diff(begin, prepend=-1) != 0) | (np.diff(end, prepend=-1) != 0))
    last = np.append(new[1:], len(ends)) - 1
    held = begin[new] < end[new]
    new, last = new[held], last[held]
    begin, end = begin[new], end[new]
    _, open_, _, close, low, high, total, n = zip(*[parts[m] for m in minutes], strict=True)
    sums = [np.concatenate([np.zeros(1, d), np.cumsum(np.array(v, d))]) for v, d in ((total, object), (n, np.int64))]
    sums = [s[end] - s[begin] for s in sums]
    opened, closed = np.array(open_, float)[begin], np.array(close, float)[end - 1]
    with np.errstate(divide="ignore", invalid="ignore"):
        per = np.where(opened != 0, (closed / opened - 1.0) * 100.0, None)
    return pd.DataFrame({
        "time_us": ends[new], "last_us": ends[last], "open": opened,
        "min": extreme_between(np.array(low, float), begin, end - 1, np.minimum),
        "max": extreme_between(np.array(high, float), begin, end - 1, np.maximum), "close": closed,
        "mean": exact_means(*sums), "per": per})


class SessionStatistics(StatefulProcessor):
    """State and output of one symbol's statistics.

    With ``start``, rows begin after it, and until trading hours first begin
    their sets have no lower end: a seed counts however old it is.
    """

    def __init__(self, length: int, open_: str, close: str, tz: str, start_us: int | None = None):
        self.span, self.hours, self.start = length * MINUTE_US, (open_, close, tz), start_us

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle, self.state = handle, handle.getValueState("minutes", "held string")
        self.clock = ExchangeClock(*self.hours)
        self.opening, self.first, self.oldest = None, 0, 0
        if self.start is not None:
            self.first = self.opening = (self.start // MINUTE_US + 1) * MINUTE_US
            while not self.clock.in_session(self.opening):
                self.opening += MINUTE_US
            # What is out of all windows at the opening needn't keep its time.
            self.oldest = min(self.first, self.opening - self.span)

    def handleInitialState(self, key, initialState, timerValues) -> None:
        self.update({}, None, None, [initialState], timerValues)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        yield from self.report(key, rows, timerValues)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        yield from self.report(key, [], timerValues)

    def close(self) -> None:
        pass

    def lower(self, ends: np.ndarray) -> np.ndarray:
        lower = self.clock.lower(ends, self.span)
        return lower if self.opening is None else np.where(ends < self.opening, 0, lower)

    def report(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        held = self.state.get() if self.state.exists() else None
        parts, last, timer = json.loads(held[0]) if held else ({}, None, None)
        out = self.update({int(m): p for m, p in parts.items()}, last, timer, rows, timerValues)
        if out is not None and len(out):
            out.insert(0, "symbol", key[0])
            yield out

    def update(self, parts: dict[int, list], last: int | None, timer: int | None, rows, timerValues) -> pd.DataFrame | None:
        """Add new partials, compute the rows that are due, and keep what later rows need."""
        for frame in rows:
            for m, *part in zip(frame["m"].tolist(), *[frame[c].tolist() for c in PARTIAL_COLUMNS], strict=True):
                part[0], part[2], part[6] = int(part[0]), int(part[2]), int(part[6])
                m = max(m, self.oldest)
                parts[m] = merge_partials(parts.get(m), part)
        out, due = None, max(timerValues.getCurrentWatermarkInMs(), 0) * 1000 // MINUTE_US * MINUTE_US
        first = last + MINUTE_US if last is not None else max(min(parts, default=0), self.first)
        if parts and first <= due:
            ends = np.arange(first, due + 1, MINUTE_US)
            lower = self.lower(ends)
            out, last = window_rows(parts, ends, lower), due
            kept = {}
            for m, part in parts.items():
                # The night before the last minutes becomes one partial, which all its other rows hold.
                at = m if m > due - self.span else max(int(lower[-1]) + MINUTE_US, self.oldest)
                if m > lower[-1] or m > due - self.span:
                    kept[at] = merge_partials(kept.get(at), part)
            parts = kept
        if timer is not None:
            self.handle.deleteTimer(timer)
        if not parts:
            self.state.clear()
            return out
        timer = max((last + MINUTE_US if last is not None else first) // 1000 - 1, due // 1000 + 1)
        self.handle.registerTimer(timer)
        self.state.update((json.dumps([parts, last, timer]),))
        return out


def tick_partials(ticks: DataFrame, *keys) -> DataFrame:
    """``symbol, m`` and the partial's columns per minute; ``m`` is the minute's end in micros."""
    parts = ticks.groupBy("symbol", F.window("ts", "1 minute").alias("w"), *keys).agg(*partial_aggs())
    units = (F.col("total") * F.lit(10 ** SUM_SCALE)).cast("decimal(38,0)")
    return parts.select("symbol", F.window_time("w").alias("ts"), F.unix_micros("w.end").alias("m"),
                        *[units.alias(c) if c == "total" else F.col(c) for c in PARTIAL_COLUMNS])


def session_stats_stream(ticks: DataFrame, length: int = 20, lateness: str | None = "1 minute",
                         open_: str = SESSION_OPEN, close: str = SESSION_CLOSE,
                         tz: str = EXCHANGE_TZ, dedupe: bool = False, seeds: DataFrame | None = None,
                         start: datetime | None = None) -> DataFrame:
    """Trading-hours statistics of a tick stream (``symbol, price, ts, seq``),
    one row per symbol and minute once the watermark passes it. With ``dedupe``
    each ``seq`` counts once (bounded by the same event-time watermark). Pass
    ``lateness=None`` when the input already carries its watermark, for
    example one set on all messages before a filter.

    ``seeds`` are stored ticks that the first batch starts from. With ``start``, an aware
    datetime, rows begin after it and hold all seeds until trading hours first begin.
    """
    t = ticks.where(F.col("price").isNotNull()).select("symbol", "price", "ts", "seq")
    if lateness is not None:
        t = t.withWatermark("ts", lateness)
    if dedupe:
        t = t.dropDuplicatesWithinWatermark(["seq"])
    use_rocksdb(ticks.sparkSession)
    ship_package(ticks.sparkSession)
    start_us = None if start is None else int(start.timestamp()) * 1_000_000
    rows = tick_partials(t).groupBy("symbol").transformWithStateInPandas(
        SessionStatistics(length, open_, close, tz, start_us), RUN_SCHEMA, "append", "eventTime",
        None if seeds is None else tick_partials(seeds.where(F.col("price").isNotNull())).groupBy("symbol"))
    every_minute = F.explode(F.sequence("time_us", "last_us", F.lit(MINUTE_US)))
    return (rows.withColumn("time_us", every_minute)
            .select("symbol", F.timestamp_micros("time_us").alias("time"), "open", "min", "max", "close", "mean", "per"))
