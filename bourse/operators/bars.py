"""Price bars: building them from ticks, rolling them up, ranking and checking."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from bourse.functions.clock import exchange_date, is_weekend, minute_floor
from bourse.functions.ticks import partial_aggs
from bourse.operators.ticks import dedupe_within, priced
from bourse.session import EXCHANGE_TZ

BAR_COLUMNS = ["open", "high", "low", "close", "volume"]


def _ohlc_from_partial(part: DataFrame, keys: list[str]) -> DataFrame:
    return part.select(*keys, "open", F.col("max").alias("high"), F.col("min").alias("low"),
                       "close", F.col("n").cast("long").alias("volume"))


def daily_bars_from_ticks(ticks: DataFrame, tz: str = EXCHANGE_TZ) -> DataFrame:
    """Daily OHLC and tick count per symbol and exchange date (Monday to Friday),
    from priced ticks, one per delivery offset; all hours of the date count."""
    t = priced(ticks).withColumn("time", exchange_date("ts", tz)).where(~is_weekend("time"))
    t = dedupe_within(t, "symbol", "time")
    part = t.groupBy("symbol", "time").agg(*partial_aggs())
    return _ohlc_from_partial(part, ["symbol", "time"])


def events_daily_bars(ticks: DataFrame, holidays=("2024-01-15",)) -> DataFrame:
    """Weekday daily bars of stand-in ticks by UTC date, skipping ``holidays``.
    Ticks sharing ``(ts, seq)`` may differ in price, so ties break by price."""
    t = ticks.withColumn("time", F.to_date("ts"))
    t = t.where(~is_weekend("time") & ~F.col("time").isin([F.lit(h).cast("date") for h in holidays]))
    part = t.groupBy("symbol", "time").agg(*partial_aggs(price_ties=True))
    return _ohlc_from_partial(part, ["symbol", "time"])


def minute_bars_from_ticks(ticks: DataFrame) -> DataFrame:
    """One-minute OHLC and tick count per symbol from priced, deduplicated ticks."""
    t = dedupe_within(priced(ticks).withColumn("minute", minute_floor("ts")), "symbol", "minute")
    part = t.groupBy("symbol", "minute").agg(*partial_aggs())
    return _ohlc_from_partial(part, ["symbol", "minute"])


def hour_label(ts) -> F.Column:
    """The smallest whole hour at or after a bar label (bars are labelled by
    their end, so 19:24 and 20:00 both belong to the 20:00 bar)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    trunc = F.date_trunc("hour", c)
    return F.when(trunc == c, c).otherwise(trunc + F.expr("INTERVAL 1 HOUR"))


def hourly_bars_from_minutes(bars: DataFrame) -> DataFrame:
    """Roll one-minute vendor bars into hourly bars labelled by their end.

    Exact repeats count once. Three hash aggregations (distinct rows, one row
    per label, one per hour) each combine map-side before their shuffle, so
    even a label repeated a huge number of times never lands whole in one task.
    Where distinct rows share a label, the smallest open and close are used.
    """
    m = bars.where(F.col("bar_minutes") == 1).select(
        "symbol", "ts", *BAR_COLUMNS).withColumn("hour", hour_label("ts"))
    rows = m.distinct()
    per_ts = rows.groupBy("symbol", "hour", "ts").agg(
        F.min("open").alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.min("close").alias("close"), F.sum("volume").alias("volume"))
    hourly = per_ts.groupBy("symbol", "hour").agg(
        F.min_by("open", "ts").alias("open"), F.max("high").alias("high"),
        F.min("low").alias("low"), F.max_by("close", "ts").alias("close"),
        F.sum("volume").cast("long").alias("volume"))
    return hourly.select("symbol", F.col("hour").alias("ts"), *BAR_COLUMNS)


def latest_bars(bars: DataFrame, n: int = 9) -> DataFrame:
    """Each symbol's ``n`` latest distinct dates with the smallest open of each.
    ``row_number() <= n`` lets Spark keep a per-partition top ``n`` before the
    window's shuffle."""
    per_day = bars.groupBy("symbol", "time").agg(F.min("open").alias("open"))
    w = Window.partitionBy("symbol").orderBy(F.col("time").desc())
    ranked = per_day.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select("symbol", "time", F.col("rank").cast("int").alias("rank"), "open")


def latest_intraday_bars(bars: DataFrame, n: int = 9) -> DataFrame:
    """Each symbol's and bar length's ``n`` latest distinct labels with their
    smallest open."""
    per_ts = bars.groupBy("symbol", "bar_minutes", "ts").agg(F.min("open").alias("open"))
    w = Window.partitionBy("symbol", "bar_minutes").orderBy(F.col("ts").desc())
    ranked = per_ts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select("symbol", F.col("bar_minutes").cast("int").alias("bar_minutes"), "ts",
                         F.col("rank").cast("int").alias("rank"), "open")


BAR_PROBLEMS = ["repeated_row", "conflicting_key", "weekend", "null_close", "zero_close",
                "bad_range"]


def validate_daily_bars(bars: DataFrame) -> DataFrame:
    """``symbol, time, problem, rows`` for bars the growth job cannot trust.

    Identical rows are counted first with a hash aggregation that combines
    map-side, so a key made of many repeats shrinks before any shuffle; each
    key is then summarised from its distinct rows.
    """
    b = bars.select("symbol", "time", *BAR_COLUMNS)
    bad_range = (
        (F.col("low") > F.col("high"))
        | ~F.col("open").between(F.col("low"), F.col("high"))
        | (F.col("close").isNotNull() & ~F.col("close").between(F.col("low"), F.col("high")))
    )
    distinct_rows = b.groupBy("symbol", "time", *BAR_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    per_key = distinct_rows.groupBy("symbol", "time").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.max("copies").alias("max_copies"),
        F.sum(F.when(F.col("close").isNull(), F.col("copies"))).alias("null_close"),
        F.sum(F.when(F.col("close") == 0, F.col("copies"))).alias("zero_close"),
        F.sum(F.when(bad_range, F.col("copies"))).alias("bad_range"),
    )
    rows = F.col("rows")
    problems = F.array(
        F.struct(F.lit("repeated_row").alias("problem"),
                 F.when(F.col("max_copies") > 1, rows).alias("rows")),
        F.struct(F.lit("conflicting_key").alias("problem"),
                 F.when(F.col("distinct_rows") > 1, rows).alias("rows")),
        F.struct(F.lit("weekend").alias("problem"), F.when(is_weekend("time"), rows).alias("rows")),
        F.struct(F.lit("null_close").alias("problem"), F.col("null_close").alias("rows")),
        F.struct(F.lit("zero_close").alias("problem"), F.col("zero_close").alias("rows")),
        F.struct(F.lit("bad_range").alias("problem"), F.col("bad_range").alias("rows")),
    )
    out = per_key.select("symbol", "time", F.explode(problems).alias("p"))
    return out.where(F.col("p.rows") > 0).select(
        "symbol", "time", F.col("p.problem").alias("problem"), F.col("p.rows").cast("long").alias("rows"))


DAILY_BARS_FROM_TICKS_SQL = """
WITH t AS (SELECT DISTINCT ON (seq) * FROM tick_archive WHERE price IS NOT NULL),
d AS (SELECT *, CAST(timezone('America/New_York', ts) AS DATE) AS time FROM t)
SELECT symbol, time, first(price ORDER BY ts, seq) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY ts, seq) AS close, count(*) AS volume
FROM d WHERE isodow(time) < 6 GROUP BY symbol, time
"""

MINUTE_BARS_FROM_TICKS_SQL = """
WITH t AS (SELECT DISTINCT ON (seq) * FROM tick_archive WHERE price IS NOT NULL)
SELECT symbol, date_trunc('minute', ts) AS minute, first(price ORDER BY ts, seq) AS open,
       max(price) AS high, min(price) AS low, last(price ORDER BY ts, seq) AS close,
       count(*) AS volume
FROM t GROUP BY symbol, date_trunc('minute', ts)
"""

HOURLY_BARS_FROM_MINUTES_SQL = """
WITH m AS (SELECT DISTINCT symbol, ts, open, high, low, close, volume FROM intraday_bars
           WHERE bar_minutes = 1),
h AS (SELECT *, CASE WHEN date_trunc('hour', ts) = ts THEN ts
                     ELSE date_trunc('hour', ts) + INTERVAL 1 HOUR END AS hour FROM m)
SELECT symbol, hour AS ts,
       min(open) FILTER (WHERE ts = first_ts) AS open, max(high) AS high, min(low) AS low,
       min(close) FILTER (WHERE ts = last_ts) AS close, sum(volume)::BIGINT AS volume
FROM (SELECT *, min(ts) OVER (PARTITION BY symbol, hour) AS first_ts,
                max(ts) OVER (PARTITION BY symbol, hour) AS last_ts FROM h)
GROUP BY symbol, hour
"""

LATEST_BARS_SQL = """
WITH d AS (SELECT symbol, time, min(open) AS open FROM daily_bars GROUP BY symbol, time)
SELECT symbol, time, CAST(rank AS INTEGER) AS rank, open FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY time DESC) AS rank FROM d)
WHERE rank <= 9
"""

LATEST_INTRADAY_BARS_SQL = """
WITH d AS (SELECT symbol, bar_minutes, ts, min(open) AS open FROM intraday_bars
           GROUP BY symbol, bar_minutes, ts)
SELECT symbol, bar_minutes, ts, CAST(rank AS INTEGER) AS rank, open FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, bar_minutes ORDER BY ts DESC) AS rank FROM d)
WHERE rank <= 9
"""

VALIDATE_DAILY_BARS_SQL = """
WITH r AS (SELECT symbol, time, open, high, low, close, volume, count(*) AS copies
           FROM daily_bars GROUP BY ALL),
k AS (SELECT symbol, time, sum(copies) AS rows, count(*) AS distinct_rows, max(copies) AS max_copies,
             sum(copies) FILTER (WHERE close IS NULL) AS null_close,
             sum(copies) FILTER (WHERE close = 0) AS zero_close,
             sum(copies) FILTER (WHERE low > high OR open < low OR open > high
                                 OR (close IS NOT NULL AND (close < low OR close > high))) AS bad_range
      FROM r GROUP BY symbol, time)
SELECT symbol, time, problem, CAST(rows AS BIGINT) AS rows FROM (
  SELECT symbol, time, 'repeated_row' AS problem, CASE WHEN max_copies > 1 THEN rows END AS rows FROM k
  UNION ALL SELECT symbol, time, 'conflicting_key', CASE WHEN distinct_rows > 1 THEN rows END FROM k
  UNION ALL SELECT symbol, time, 'weekend', CASE WHEN isodow(time) >= 6 THEN rows END FROM k
  UNION ALL SELECT symbol, time, 'null_close', null_close FROM k
  UNION ALL SELECT symbol, time, 'zero_close', zero_close FROM k
  UNION ALL SELECT symbol, time, 'bad_range', bad_range FROM k)
WHERE rows > 0
"""
