"""Per-symbol quote summaries and tick audits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.functions.clock import exchange_date, in_session
from bourse.functions.ticks import finish_summary, mean_sql, order_key, partial_aggs
from bourse.operators.ticks import dedupe_within, priced
from bourse.session import EXCHANGE_TZ


def price_stats(ticks: DataFrame) -> DataFrame:
    """Lowest, highest and unweighted mean price per symbol; repeats count."""
    t = priced(ticks)
    return t.groupBy("symbol").agg(
        F.min("price").alias("min"), F.max("price").alias("max"),
        (F.sum("price") / F.count("price")).alias("mean"))


def open_close(ticks: DataFrame, close_tie: str = "last") -> DataFrame:
    """Price of the earliest and of the latest tick per symbol by ``(ts, seq)``.
    ``close_tie='first'`` takes the close from the smallest ``seq`` among the
    ticks at the latest time."""
    if close_tie not in ("last", "first"):
        raise ValueError("close_tie must be 'last' or 'first'")
    t = priced(ticks)
    okey = order_key("ts", "seq")
    ckey = order_key("ts", "seq", -1 if close_tie == "first" else 1)
    return t.groupBy("symbol").agg(
        F.min_by("price", okey).alias("open"), F.max_by("price", ckey).alias("close"))


def quote_summary(ticks: DataFrame, group=("symbol",), price_ties: bool = False,
                  close_tie: str = "last") -> DataFrame:
    """Open, min, max, close, cent-rounded mean and percent change per group."""
    t = priced(ticks)
    part = t.groupBy(*group).agg(*partial_aggs(price_ties=price_ties, close_tie=close_tie))
    return part.select(*group, *finish_summary())


def watchlist_stats(ticks: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Quote summaries of watchlist symbols only (exact match). The watchlist is
    semi-joined after aggregation, where both sides have one row per symbol."""
    summary = quote_summary(ticks)
    wl = watchlist.select("symbol").distinct()
    return summary.join(wl, "symbol", "left_semi")


def session_summary_daily(ticks: DataFrame, tz: str = EXCHANGE_TZ) -> DataFrame:
    """Per symbol and exchange date, the summary of deduplicated in-session ticks."""
    t = priced(ticks).where(in_session("ts", tz=tz)).withColumn("day", exchange_date("ts", tz))
    t = dedupe_within(t, "symbol", "day")
    part = t.groupBy("symbol", "day").agg(*partial_aggs())
    return part.select("symbol", "day", *finish_summary(), F.col("n").alias("ticks"))


def watchlist_coverage(watchlist: DataFrame, ticks: DataFrame) -> DataFrame:
    """Per watchlist symbol: distinct priced ticks and the first and last time.
    The semi-join with the watchlist comes first, so only its ticks are shuffled."""
    t = priced(ticks).select("symbol", "seq", "ts").join(
        watchlist.select("symbol").distinct(), "symbol", "left_semi")
    per_seq = t.groupBy("symbol", "seq").agg(F.min("ts").alias("ts"))
    per_sym = per_seq.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("ticks"), F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"))
    wl = watchlist.select("symbol").distinct()
    out = wl.join(per_sym, "symbol", "left")
    return out.select("symbol", F.coalesce("ticks", F.lit(0)).cast("long").alias("ticks"),
                      "first_ts", "last_ts")


def late_tick_report(ticks: DataFrame, threshold: float = 60.0, tz: str = EXCHANGE_TZ) -> DataFrame:
    """Per symbol and exchange date: ticks, late ticks (delay over ``threshold``
    seconds) and the longest delay; one row per delivery offset."""
    t = dedupe_within(ticks.withColumn("day", exchange_date("ts", tz)), "symbol", "day")
    delay = (F.unix_micros("received_at") - F.unix_micros("ts")) / F.lit(1e6)
    t = t.select("symbol", "day", delay.alias("delay"))
    return t.groupBy("symbol", "day").agg(
        F.count(F.lit(1)).alias("ticks"),
        F.count(F.when(F.col("delay") > threshold, True)).alias("late"),
        F.max("delay").alias("max_delay_s"))


PRICE_STATS_SQL = """
SELECT symbol, min(price) AS min, max(price) AS max, sum(price) / count(price) AS mean
FROM tick_archive WHERE price IS NOT NULL GROUP BY symbol
"""

OPEN_CLOSE_SQL = """
SELECT symbol, arg_min(price, (epoch_us(ts), seq)) AS open, arg_max(price, (epoch_us(ts), seq)) AS close
FROM tick_archive WHERE price IS NOT NULL GROUP BY symbol
"""


QUOTE_SUMMARY_SQL = f"""
SELECT symbol,
       first(price ORDER BY ts, seq) AS open, min(price) AS min, max(price) AS max,
       last(price ORDER BY ts, seq) AS close,
       {mean_sql('price')} AS mean,
       (last(price ORDER BY ts, seq) / NULLIF(first(price ORDER BY ts, seq), 0) - 1) * 100 AS per
FROM tick_archive WHERE price IS NOT NULL GROUP BY symbol
"""

WATCHLIST_STATS_SQL = f"""
SELECT * FROM ({QUOTE_SUMMARY_SQL}) s WHERE symbol IN (SELECT symbol FROM watchlist)
"""

SESSION_SUMMARY_DAILY_SQL = f"""
WITH t AS (
  SELECT DISTINCT ON (seq) * FROM tick_archive WHERE price IS NOT NULL
), s AS (
  SELECT *, timezone('America/New_York', ts) AS wall FROM t
)
SELECT symbol, CAST(wall AS DATE) AS day,
       first(price ORDER BY ts, seq) AS open, min(price) AS min, max(price) AS max,
       last(price ORDER BY ts, seq) AS close,
       {mean_sql('price')} AS mean,
       (last(price ORDER BY ts, seq) / NULLIF(first(price ORDER BY ts, seq), 0) - 1) * 100 AS per,
       count(*) AS ticks
FROM s WHERE CAST(wall AS TIME) BETWEEN TIME '09:30:00' AND TIME '16:00:00'
GROUP BY symbol, CAST(wall AS DATE)
"""

WATCHLIST_COVERAGE_SQL = """
WITH t AS (SELECT DISTINCT seq, symbol, ts FROM tick_archive WHERE price IS NOT NULL)
SELECT w.symbol, count(t.seq) AS ticks, min(t.ts) AS first_ts, max(t.ts) AS last_ts
FROM watchlist w LEFT JOIN t ON t.symbol = w.symbol GROUP BY w.symbol
"""

LATE_TICK_REPORT_SQL = """
WITH t AS (SELECT DISTINCT ON (seq) * FROM tick_archive),
d AS (SELECT symbol, CAST(timezone('America/New_York', ts) AS DATE) AS day,
             (epoch_us(received_at) - epoch_us(ts)) / 1e6 AS delay FROM t)
SELECT symbol, day, count(*) AS ticks, count(*) FILTER (WHERE delay > 60) AS late,
       max(delay) AS max_delay_s
FROM d GROUP BY symbol, day
"""
