"""Rolling quote statistics: sliding windows and trading-hours windows.

Both forms first fold ticks into one-minute partials labelled by the minute's
end (one row per symbol and active minute, combined map-side), so raw ticks
are read once and never multiplied by the window length.

* Sliding windows (:func:`rolling_stats`): a symbol's partials are dealt into
  blocks of an hour that also hold the minutes just before, and a window
  function merges them per window end. A symbol with a huge share of the ticks
  still spreads over all its hours.
* Trading-hours windows (:func:`rolling_stats_session`): in session a window
  ending at ``T`` covers ``[T - length, T)``; outside it, it covers everything
  since ``length`` before the last close, so the set grows through the night.
  In-session ends use the sliding form. Off-session ends are grouped by the
  close they follow (the anchor); each group holds one night of one symbol, a
  bounded number of minutes however many ticks arrived, and a running
  aggregate over a per-minute grid gives a row for every minute, including
  minutes without new ticks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from bourse.functions.clock import (
    MICROS_PER_MINUTE, SESSION_CLOSE, SESSION_OPEN, exchange_wall, hhmm_micros, in_session,
    minute_end, time_of_day_micros, wall_to_instant,
)
from bourse.functions.ticks import SUM_SCALE, finish_summary, mean_sql, partial_aggs
from bourse.operators.ticks import priced
from bourse.session import EXCHANGE_TZ, fresh_dir


def whole_minutes(text) -> int:
    if isinstance(text, int):
        return text
    parts = str(text).split()
    n = int(parts[0])
    unit = parts[1] if len(parts) > 1 else "minutes"
    if unit.startswith("hour"):
        return n * 60
    if unit.startswith("minute"):
        return n
    raise ValueError(f"window sizes are whole minutes or hours, not {text!r}")


def minute_partials(ticks: DataFrame, price_ties: bool = False) -> DataFrame:
    """``symbol, m`` plus partial columns: priced ticks folded per minute, ``m``
    the end of the minute (a tick at ``ts`` has ``m - 1 min <= ts < m``)."""
    t = priced(ticks)
    return t.groupBy("symbol", minute_end("ts").alias("m")).agg(*partial_aggs(price_ties=price_ties))


def unix_minutes(ts) -> Column:
    """Whole minutes since 1970 of a minute boundary."""
    return F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_MINUTE)).cast("long")


def minutes_to_instant(minutes) -> Column:
    return F.timestamp_micros(F.col(minutes) * F.lit(MICROS_PER_MINUTE))


def sliding_from_partials(partials: DataFrame, length: int = 20, step: int = 1, keep=None) -> DataFrame:
    """Merge minute partials into windows ``[T - length, T)`` for every window end
    ``T`` (a multiple of ``step`` minutes) that holds at least one partial.

    A symbol's minutes are dealt into blocks of time. A block also gets the
    last ``length - 1`` minutes before it, so each of its windows finds all its
    partials there: about a third of them is copied once, whatever the length.
    ``keep`` is a condition on the window end.
    """
    block = max(60, 3 * length)
    parts = partials.select("symbol", unix_minutes("m").alias("m"), "open", "close", "min", "max", "total", "n")
    parts = parts.withColumn("block", F.explode(F.sequence(F.floor(F.col("m") / block), F.floor((F.col("m") + length - 1) / block))))
    of_block = Window.partitionBy("symbol", "block")
    # Each minute up to the next partial ends a window too, as long as this partial lies in it.
    following = F.coalesce(F.lead("m").over(of_block.orderBy("m")) - 1, F.col("m") + length - 1)
    parts = parts.withColumn("next_open", F.lead("open").over(of_block.orderBy("m")))
    ends = parts.withColumn("following", F.least(following, F.col("m") + length - 1)).select(
        "*", F.explode(F.sequence("m", "following")).alias("T"))
    first = F.col("T") == F.col("m")
    ends = ends.select("symbol", "block", "T", *[F.when(first, F.col(c)).alias(c) for c in ("open", "next_open", "close", "min", "max", "total", "n")])
    # A sliding frame is read anew for each row, and only the extremes need one. The rest
    # follows from running values up to the window's end and up to its beginning.
    by_end = of_block.orderBy("T")
    held = by_end.rangeBetween(-(length - 1), 0)
    so_far = by_end.rangeBetween(Window.unboundedPreceding, 0)
    before = by_end.rangeBetween(Window.unboundedPreceding, -length)

    def within(c, kind):
        return F.sum(c).over(so_far).cast(kind) - F.coalesce(F.sum(c).over(before), F.lit(0)).cast(kind)

    # Partials follow each other in time, so the first open and the last close count.
    merged = ends.select(
        "symbol", "block", "T",
        F.coalesce(F.last("next_open", ignorenulls=True).over(before), F.first("open", ignorenulls=True).over(so_far)).alias("open"),
        F.last("close", ignorenulls=True).over(so_far).alias("close"), F.min("min").over(held).alias("min"),
        F.max("max").over(held).alias("max"), within("total", f"decimal(37,{SUM_SCALE})").alias("total"), within("n", "long").alias("n"))
    merged = merged.where((F.floor(F.col("T") / block) == F.col("block")) & (F.col("T") % step == 0)).withColumn("time", minutes_to_instant("T"))
    if keep is not None:
        merged = merged.where(keep(F.col("time")))
    return merged.select("symbol", "time", *finish_summary())


def rolling_stats(ticks: DataFrame, length="20 minutes", step="1 minute",
                  price_ties: bool = False) -> DataFrame:
    """Quote summary per symbol over each window ``[T - length, T)`` sliding by
    ``step``, stamped with the window end ``T``; windows without ticks give no row."""
    parts = minute_partials(ticks, price_ties)
    return sliding_from_partials(parts, whole_minutes(length), whole_minutes(step))


def rolling_stats_session(ticks: DataFrame, length="20 minutes", until=None,
                          open_: str = SESSION_OPEN, close: str = SESSION_CLOSE,
                          tz: str = EXCHANGE_TZ, price_ties: bool = False) -> DataFrame:
    """Trading-hours statistics at every minute boundary ``T <= until``.

    The row for ``T`` covers ticks with ``lower(T) <= ts < T``, where
    ``lower(T) = T - length`` when ``T``'s exchange clock time lies in
    [open, close] (any day of the week) and otherwise the latest close strictly
    before ``T`` minus ``length``. The gate tests ``T``, not the tick, so
    after-hours ticks count. ``until`` defaults to the first minute boundary
    after the greatest tick time.
    """
    # The partials feed three branches (in-session windows, the night groups and
    # their running state). They are written once as a Parquet table in the
    # shared folder, so the ticks are scanned once and a lost executor does
    # not recompute them; the default ``until`` is read off the partials too.
    spark = ticks.sparkSession
    table = fresh_dir(spark, "minute-partials")
    minute_partials(ticks, price_ties).write.mode("overwrite").parquet(table)
    return session_stats_from_partials(spark.read.parquet(table), whole_minutes(length), until, open_, close, tz, price_ties)


def at_clock(day, clock: str, tz: str = EXCHANGE_TZ) -> Column:
    """The instant at which the exchange's clock shows ``HH:MM`` on a date."""
    date = F.col(day) if isinstance(day, str) else day
    return wall_to_instant(F.to_timestamp_ntz(F.concat(date.cast("string"), F.lit(f" {clock}:00"[:9]))), tz)


def session_stats_from_partials(parts: DataFrame, L: int = 20, until=None, open_: str = SESSION_OPEN,
                                close: str = SESSION_CLOSE, tz: str = EXCHANGE_TZ, price_ties: bool = False) -> DataFrame:
    """As :func:`rolling_stats_session`, from a stored table of minute partials."""
    if until is None:
        until = parts.agg(F.max("m").alias("u")).first()["u"]
        if until is None:
            return sliding_from_partials(parts, L, 1)
    until_col = F.lit(until).cast("timestamp")
    parts = parts.where(F.col("m") <= until_col)

    def in_hours(T):
        return in_session(T, open_, close, tz) & (T <= until_col)

    inside = sliding_from_partials(parts, L, 1, keep=in_hours)

    # Off-session: group partials by the close they follow.
    open_us, close_us = hhmm_micros(open_), hhmm_micros(close)
    wall = exchange_wall("m", tz)
    tod = time_of_day_micros(wall)
    local_day = F.to_date(wall)
    anchor_day = (F.when(tod > F.lit(close_us - L * MICROS_PER_MINUTE), local_day)
                  .when(tod < F.lit(open_us), F.date_sub(local_day, 1)))
    tagged = parts.withColumn("anchor_day", anchor_day).where(F.col("anchor_day").isNotNull())
    # Running aggregate over the night's partials only (few rows per group)...
    of_night = Window.partitionBy("symbol", "anchor_day").orderBy("m")
    w = of_night.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    if price_ties:
        o = F.min(F.struct(F.col("open_key").alias("k"), F.col("open").alias("p"))).over(w)
        c = F.max(F.struct(F.col("close_key").alias("k"), F.col("close").alias("p"))).over(w)
        ends = [o["p"].alias("open"), c["p"].alias("close")]
    else:
        ends = [F.min_by("open", "open_key").over(w).alias("open"),
                F.max_by("close", "close_key").over(w).alias("close")]
    running = tagged.select(
        "symbol", "anchor_day", unix_minutes("m").alias("m"), F.lead(unix_minutes("m")).over(of_night).alias("next_m"), *ends,
        F.min("min").over(w).alias("min"), F.max("max").over(w).alias("max"),
        F.sum("total").over(w).alias("total"), F.sum("n").over(w).alias("n"))
    # ...whose summary then holds for every minute of the night until the next partial.
    anchor = unix_minutes(at_clock("anchor_day", close, tz))
    reopen = unix_minutes(at_clock(F.date_add("anchor_day", 1), open_, tz))
    start = F.greatest(F.col("m"), anchor + 1)
    stop = F.least(F.col("next_m") - 1, reopen - 1, unix_minutes(until_col))  # the last partial has no next one
    spans = running.select("symbol", start.alias("start"), stop.alias("stop"), *finish_summary()).where(F.col("start") <= F.col("stop"))
    outside = spans.withColumn("T", F.explode(F.sequence("start", "stop"))).select(
        "symbol", minutes_to_instant("T").alias("time"), "open", "min", "max", "close", "mean", "per")
    return inside.unionByName(outside)


def _tick_view_sql(source: str) -> str:
    return f"(SELECT symbol, price, ts, seq FROM {source} WHERE price IS NOT NULL)"



# DuckDB reference for rolling_stats: every tick is copied to the 20 window ends
# whose window holds it, then grouped.
ROLLING_STATS_SQL = f"""
WITH t AS {_tick_view_sql('tick_archive')},
w AS (SELECT t.*, date_trunc('minute', t.ts) + to_minutes(r.i) AS T
      FROM t, range(1, 21) r(i))
SELECT symbol, T AS time,
       first(price ORDER BY ts, seq) AS open, min(price) AS min, max(price) AS max,
       last(price ORDER BY ts, seq) AS close,
       {mean_sql('price')} AS mean,
       (last(price ORDER BY ts, seq) / NULLIF(first(price ORDER BY ts, seq), 0) - 1) * 100 AS per
FROM w GROUP BY symbol, T
"""

EVENTS_ROLLING_STATS_SQL = f"""
WITH t AS (SELECT upper(event_type) AS symbol, value AS price, ts, event_id AS seq FROM events
           WHERE value > 0 AND ts IS NOT NULL AND event_type IS NOT NULL),
w AS (SELECT t.*, date_trunc('minute', t.ts) + to_minutes(r.i) AS T FROM t, range(1, 21) r(i))
SELECT symbol, T AS time,
       first(price ORDER BY ts, seq, price) AS open, min(price) AS min, max(price) AS max,
       last(price ORDER BY ts, seq, price) AS close,
       {mean_sql('price')} AS mean,
       (last(price ORDER BY ts, seq, price) / NULLIF(first(price ORDER BY ts, seq, price), 0) - 1) * 100 AS per
FROM w GROUP BY symbol, T
"""

# DuckDB reference for rolling_stats_session: a per-symbol minute grid joined to
# ticks on the range [lower(T), T).
ROLLING_STATS_SESSION_SQL = f"""
WITH t AS {_tick_view_sql('tick_archive')},
b AS (SELECT date_trunc('minute', max(ts)) + INTERVAL 1 MINUTE AS until FROM t),
s AS (SELECT symbol, date_trunc('minute', min(ts)) + INTERVAL 1 MINUTE AS first_T FROM t GROUP BY symbol),
g AS (SELECT s.symbol, x.T FROM s, b, LATERAL (SELECT unnest(generate_series(s.first_T, b.until, INTERVAL 1 MINUTE)) AS T) x),
l AS (SELECT symbol, T, timezone('America/New_York', T) AS w FROM g),
lo AS (SELECT symbol, T,
         CASE WHEN CAST(w AS TIME) BETWEEN TIME '09:30:00' AND TIME '16:00:00' THEN T - INTERVAL 20 MINUTE
              ELSE timezone('America/New_York',
                     (CASE WHEN CAST(w AS TIME) > TIME '16:00:00' THEN CAST(w AS DATE)
                           ELSE CAST(w AS DATE) - 1 END) + TIME '16:00:00') - INTERVAL 20 MINUTE
         END AS lower
       FROM l)
SELECT lo.symbol, lo.T AS time,
       first(t.price ORDER BY t.ts, t.seq) AS open, min(t.price) AS min, max(t.price) AS max,
       last(t.price ORDER BY t.ts, t.seq) AS close,
       {mean_sql('t.price')} AS mean,
       (last(t.price ORDER BY t.ts, t.seq) / NULLIF(first(t.price ORDER BY t.ts, t.seq), 0) - 1) * 100 AS per
FROM lo JOIN t ON t.symbol = lo.symbol AND t.ts >= lo.lower AND t.ts < lo.T
GROUP BY lo.symbol, lo.T
"""
