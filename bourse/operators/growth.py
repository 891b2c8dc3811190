"""Daily growth: each close against the previous business day's close.

The previous business day is the Friday before a Monday and the day before
otherwise; no holiday calendar applies, so the day after a holiday has no base
and its growth is null. Saturday and Sunday rows never have a base and are
never one. Each bar and its base meet in one aggregation by ``(symbol, day)``,
so a symbol with a huge history never lands in one task, and missing days
give null growth.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bourse.functions.clock import is_weekend, next_business_day, prev_business_day

# Chart colors of the growth bars: up, and down or unchanged.
GREEN = "rgba(23,170,23,0.7)"
RED = "rgba(170,23,23,0.7)"

BAR_VALUE_COLUMNS = ["open", "high", "low", "close", "volume"]


def up_down_color(value) -> Column:
    """GREEN when ``value > 0``; zero, null and NaN are RED."""
    v = F.col(value) if isinstance(value, str) else value
    return F.when(v.isNotNull() & ~F.isnan(v) & (v > 0), F.lit(GREEN)).otherwise(F.lit(RED))


def with_business_days(bars: DataFrame) -> DataFrame:
    """Add ``day``, ``next_bday`` and ``prev_bday`` to each bar by the weekday rule."""
    return bars.select(
        "symbol", "time", "close",
        F.col("time").alias("day"),
        next_business_day("time").alias("next_bday"),
        prev_business_day("time").alias("prev_bday"),
    )


def bar_key_profile(bars: DataFrame, key=("symbol", "time"),
                    values=BAR_VALUE_COLUMNS) -> DataFrame:
    """One row per key with ``rows`` and ``consistent``: whether every row of the
    key is identical (nulls equal). A column holds one value across the key's rows
    exactly when its min equals its max and it is null in all or none of them, and
    all rows are identical exactly when every column does; plain min/max/count
    aggregates keep this a hash aggregation with map-side combining."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in values:
        aggs += [F.min(c).alias(f"{c}__lo"), F.max(c).alias(f"{c}__hi"),
                 F.count(c).alias(f"{c}__n")]
    prof = bars.groupBy(*key).agg(*aggs)
    ok = F.lit(True)
    for c in values:
        same = F.col(f"{c}__lo").eqNullSafe(F.col(f"{c}__hi"))
        full = (F.col(f"{c}__n") == 0) | (F.col(f"{c}__n") == F.col("rows"))
        ok = ok & same & full
    return prof.select(*key, "rows", ok.alias("consistent"),
                       *[F.col(f"{c}__lo").alias(c) for c in values])


def clean_daily_bars(bars: DataFrame) -> DataFrame:
    """Exact repeated rows count once; a ``(symbol, time)`` with differing rows is
    dropped (see :func:`conflicting_bar_keys` for the quarantine side)."""
    prof = bar_key_profile(bars)
    return prof.where("consistent").select("symbol", "time", *BAR_VALUE_COLUMNS)


def conflicting_bar_keys(bars: DataFrame) -> DataFrame:
    """Keys whose rows differ, with the number of rows."""
    prof = bar_key_profile(bars)
    return prof.where(~F.col("consistent")).select("symbol", "time", "rows")


def conflicting_bars(bars: DataFrame) -> DataFrame:
    """All rows of keys whose rows differ; the growth job quarantines them."""
    return bars.join(conflicting_bar_keys(bars).select("symbol", "time"), ["symbol", "time"], "left_semi")


def pair_with_previous_day(bars: DataFrame) -> DataFrame:
    """``symbol, time, close, base_close`` where ``base_close`` is the close on the
    previous business day, if that weekday row exists. ``bars`` must have unique
    ``(symbol, time)``.

    Instead of a self-join, each weekday bar is emitted twice: as itself at its
    own day, and as a base at its next business day. One aggregation per
    ``(symbol, day)`` then meets every bar with its base. That is one scan and
    one shuffle, keyed by day so no symbol lands in a single task. A weekend
    bar emits no base and, since no business day follows into a weekend, gets
    none.
    """
    weekday = ~is_weekend("time")
    entries = F.array(
        F.struct(F.col("time").alias("day"), F.lit(True).alias("own"), F.col("close").alias("close")),
        F.when(weekday, F.struct(next_business_day("time").alias("day"), F.lit(False).alias("own"),
                                 F.col("close").alias("close"))),
    )
    e = bars.select("symbol", F.explode(entries).alias("e")).where(F.col("e").isNotNull())
    own = F.col("e.own")
    paired = e.groupBy("symbol", F.col("e.day").alias("time")).agg(
        F.max(own.cast("int")).alias("has_own"),
        F.max(F.when(own, F.col("e.close"))).alias("close"),
        F.max(F.when(~own, F.col("e.close"))).alias("base_close"))
    return paired.where(F.col("has_own") == 1).select("symbol", "time", "close", "base_close")


def growth_ratio(close, base_close) -> Column:
    """``close / base - 1``, null when either is null or the base is 0."""
    return F.try_divide(F.col(close), F.col(base_close)) - F.lit(1.0)


def daily_growth(bars: DataFrame, clean: bool = True) -> DataFrame:
    """``symbol, time, close, growth``: one row per distinct (symbol, time) left
    after cleaning, uncapped growth against the previous business day."""
    if clean:
        bars = clean_daily_bars(bars)
    paired = pair_with_previous_day(bars)
    return paired.select("symbol", "time", "close",
                         growth_ratio("close", "base_close").alias("growth"))


def cap_growth(growth: DataFrame, max_abs: float | None = 1.0) -> DataFrame:
    """Keep growth only while ``abs(growth) < max_abs`` and add the chart color."""
    g = F.col("growth")
    if max_abs is not None:
        g = F.when(F.abs(g) < F.lit(float(max_abs)), g)
    return growth.select("symbol", "time", g.alias("growth"), "close",
                         up_down_color(g).alias("color"))


def growth_report(bars: DataFrame, max_abs: float | None = 1.0, clean: bool = True) -> DataFrame:
    """``symbol, time, growth, close, color``: the flagship daily growth report."""
    return cap_growth(daily_growth(bars, clean=clean), max_abs)


def top_movers_daily(report: DataFrame, k: int = 5) -> DataFrame:
    """Per day the ``k`` largest rises ('up') and falls ('down') of capped growth;
    ties go to the symbol earlier in byte order. A day's rows are few (one per
    symbol), and ``row_number`` with a ``<= k`` filter lets Spark keep only the
    top ``k`` per day before the final sort."""
    from pyspark.sql.window import Window

    ranked = report.where(F.col("growth").isNotNull() & (F.col("growth") != 0)).select(
        "time", "symbol", "growth",
        F.when(F.col("growth") > 0, F.lit("up")).otherwise(F.lit("down")).alias("direction"))
    order = F.when(F.col("direction") == "up", -F.col("growth")).otherwise(F.col("growth"))
    w = Window.partitionBy("time", "direction").orderBy(order, F.col("symbol").cast("binary"))
    return (ranked.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("time", "direction", F.col("rank").cast("int").alias("rank"), "symbol", "growth"))


def history_reconcile(bars: DataFrame, history: DataFrame, threshold: float = 0.005) -> DataFrame:
    """Days where a bar close and an imported history close disagree by more than
    ``threshold`` (relative), or the bar close is 0 while the history's is not."""
    clean = clean_daily_bars(bars).where(F.col("close").isNotNull()).select(
        "symbol", "time", F.col("close").alias("bar_close"))
    hist = history.where(F.col("close").isNotNull()).select(
        "symbol", "time", F.col("close").alias("doc_close"), "doc_id")
    j = clean.join(hist, ["symbol", "time"], "inner")
    rel = F.try_divide(F.col("doc_close"), F.col("bar_close")) - F.lit(1.0)
    j = j.withColumn("rel_diff", F.when(F.col("bar_close") != 0, rel))
    cond = (F.abs(F.col("rel_diff")) > F.lit(threshold)) | (
        (F.col("bar_close") == 0) & (F.col("doc_close") != 0))
    return j.where(cond).select("symbol", "time", "bar_close", "doc_close", "rel_diff", "doc_id")


# DuckDB reference for growth_report over the daily_bars table: a self-join on
# the previous business day, written independently of the Spark plan.
GROWTH_REPORT_SQL = """
WITH rows AS (SELECT DISTINCT * FROM daily_bars),
keys AS (SELECT symbol, time FROM rows GROUP BY symbol, time HAVING count(*) = 1),
bars AS (SELECT r.* FROM rows r JOIN keys k USING (symbol, time)),
g AS (
  SELECT c.symbol, c.time, c.close,
         CASE WHEN isodow(c.time) < 6 THEN c.close / NULLIF(p.close, 0) - 1 END AS g
  FROM bars c
  LEFT JOIN bars p
    ON p.symbol = c.symbol AND isodow(p.time) < 6
   AND p.time = CASE WHEN isodow(c.time) = 1 THEN c.time - 3 ELSE c.time - 1 END
)
SELECT symbol, time,
       CASE WHEN abs(g) < 1 THEN g END AS growth,
       close,
       CASE WHEN abs(g) < 1 AND g > 0 THEN 'rgba(23,170,23,0.7)' ELSE 'rgba(170,23,23,0.7)' END AS color
FROM g
"""

DAILY_GROWTH_SQL = """
WITH rows AS (SELECT DISTINCT * FROM daily_bars),
keys AS (SELECT symbol, time FROM rows GROUP BY symbol, time HAVING count(*) = 1),
bars AS (SELECT r.* FROM rows r JOIN keys k USING (symbol, time))
SELECT c.symbol, c.time, c.close,
       CASE WHEN isodow(c.time) < 6 THEN c.close / NULLIF(p.close, 0) - 1 END AS growth
FROM bars c
LEFT JOIN bars p
  ON p.symbol = c.symbol AND isodow(p.time) < 6
 AND p.time = CASE WHEN isodow(c.time) = 1 THEN c.time - 3 ELSE c.time - 1 END
"""

WITH_BUSINESS_DAYS_SQL = """
SELECT symbol, time, close, time AS day,
       CAST(CASE WHEN isodow(time) = 5 THEN time + 3 ELSE time + 1 END AS DATE) AS next_bday,
       CAST(CASE WHEN isodow(time) = 1 THEN time - 3 ELSE time - 1 END AS DATE) AS prev_bday
FROM daily_bars
"""

TOP_MOVERS_DAILY_SQL = """
WITH report AS (""" + GROWTH_REPORT_SQL + """),
r AS (
  SELECT time, CASE WHEN growth > 0 THEN 'up' ELSE 'down' END AS direction, symbol, growth
  FROM report WHERE growth IS NOT NULL AND growth <> 0
),
ranked AS (
  SELECT time, direction,
         row_number() OVER (PARTITION BY time, direction
                            ORDER BY CASE WHEN direction = 'up' THEN -growth ELSE growth END,
                                     CAST(symbol AS BLOB)) AS rank,
         symbol, growth
  FROM r
)
SELECT time, direction, CAST(rank AS INTEGER) AS rank, symbol, growth FROM ranked WHERE rank <= 5
"""

# DuckDB reference for the growth report over stand-in event ticks.
EVENTS_GROWTH_REPORT_SQL = """
WITH t AS (SELECT upper(event_type) AS symbol, value AS price, ts, event_id AS seq FROM events
           WHERE value > 0 AND ts IS NOT NULL AND event_type IS NOT NULL),
b AS (SELECT symbol, CAST(ts AS DATE) AS time, last(price ORDER BY ts, seq, price) AS close
      FROM t WHERE isodow(CAST(ts AS DATE)) < 6 AND CAST(ts AS DATE) <> DATE '2024-01-15'
      GROUP BY symbol, CAST(ts AS DATE)),
g AS (SELECT c.symbol, c.time, c.close, c.close / NULLIF(p.close, 0) - 1 AS g
      FROM b c LEFT JOIN b p ON p.symbol = c.symbol
       AND p.time = CASE WHEN isodow(c.time) = 1 THEN c.time - 3 ELSE c.time - 1 END)
SELECT symbol, time, CASE WHEN abs(g) < 1 THEN g END AS growth, close,
       CASE WHEN abs(g) < 1 AND g > 0 THEN 'rgba(23,170,23,0.7)' ELSE 'rgba(170,23,23,0.7)' END AS color
FROM g
"""

PRICE_SERIES_SQL = "SELECT symbol, time, close AS price FROM daily_bars"
