"""The keyed quote statistics table and the reads the charts and board make.

The table holds one row per ``(symbol, time)``: open, min, max, close, mean
and per (percent change), where the last write of a key wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from bourse.functions.clock import SESSION_CLOSE, SESSION_OPEN, exchange_wall, hhmm_micros, time_of_day_micros
from bourse.functions.numeric import percent_change, round_half_away
from bourse.operators.growth import up_down_color
from bourse.session import EXCHANGE_TZ

STAT_VALUES = ["open", "min", "max", "close", "mean", "per"]
STAT_COLUMNS = ["symbol", "time", *STAT_VALUES]


def latest_writes(writes: DataFrame, order: str = "write_id") -> DataFrame:
    """Last write per ``(symbol, time)`` by ``order``; keeps ``write_id`` so later
    merges can compare against it. Each value is a ``max_by`` on the write id,
    a fixed-width hash aggregation that combines map-side."""
    aggs = [F.max_by(c, order).alias(c) for c in STAT_VALUES]
    return writes.groupBy("symbol", "time").agg(*aggs, F.max(order).alias("write_id"))


def price_trace(stats: DataFrame, symbol: str, digits: int = 4) -> DataFrame:
    """One symbol's close, mean, min and max rounded to ``digits``, in time order."""
    s = stats.where(F.col("symbol") == F.lit(symbol))
    return s.select("time", *[round_half_away(c, digits).alias(c)
                              for c in ("close", "mean", "min", "max")]).orderBy("time")


def change_trace(stats: DataFrame, symbol: str, digits: int = 4) -> DataFrame:
    """One symbol's percent change with its color, chosen before rounding."""
    s = stats.where(F.col("symbol") == F.lit(symbol))
    return s.select("time", round_half_away("per", digits).alias("per"),
                    up_down_color("per").alias("color")).orderBy("time")


def _two_decimals(c: Column) -> Column:
    return F.when(c.isNotNull(), F.format_string("%.2f", F.round(c, 2)))


def _cell(text: Column, width: int = 10) -> Column:
    """Left-justified and padded with spaces to ``width``; longer text is kept whole."""
    t = F.coalesce(text, F.lit(""))
    return F.concat(t, F.repeat(F.lit(" "), F.greatest(F.lit(0), F.lit(width) - F.length(t))))


def change_label(per) -> Column:
    """``1.23% ↑`` for ``per >= 0``, ``-1.23% ↓`` otherwise; null for null."""
    p = F.col(per) if isinstance(per, str) else per
    arrow = F.when(p >= 0, F.lit("% ↑")).otherwise(F.lit("% ↓"))
    return F.when(p.isNotNull() & ~F.isnan(p), F.concat(_two_decimals(p), arrow))


def quote_board(stats: DataFrame, width: int = 10) -> DataFrame:
    """``symbol, time, label, line``: the live job's printed board, one line per
    stored row (SYMBOL, OPEN, LOW, HIGH, CLOSE, AVERAGE, PER columns)."""
    label = change_label("per")
    cells = [_cell(F.col("symbol"), width)]
    cells += [_cell(_two_decimals(F.col(c)), width) for c in ("open", "min", "max", "close", "mean")]
    cells += [_cell(label, width)]
    return stats.select("symbol", "time", label.alias("label"), F.concat(*cells).alias("line"))


def latest_quote_per_symbol(stats: DataFrame) -> DataFrame:
    """Each symbol's stored row with the greatest time."""
    cols = ["time", *STAT_VALUES]
    out = stats.groupBy("symbol").agg(*[F.max_by(c, "time").alias(c) for c in cols])
    return out.select(*STAT_COLUMNS)


def validate_stat_writes(writes: DataFrame, tolerance: float = 0.01,
                         open_: str = SESSION_OPEN, close: str = SESSION_CLOSE,
                         tz: str = EXCHANGE_TZ) -> DataFrame:
    """``write_id, problem`` for writes breaking the statistics' laws:
    'range', 'null_per', 'per_mismatch', 'off_session' and 'superseded'."""
    w = Window.partitionBy("symbol", "time")
    writes = writes.withColumn("_latest", F.max("write_id").over(w))
    latest = F.col("_latest")
    tod = time_of_day_micros(exchange_wall("time", tz))
    o, lo, hi, c, per = (F.col(x) for x in ("open", "min", "max", "close", "per"))
    checks = [
        ("range", (lo > hi) | ~o.between(lo, hi) | ~c.between(lo, hi)),
        ("null_per", per.isNull()),
        ("per_mismatch", (o != 0) & per.isNotNull()
         & (F.abs(per - percent_change(c, o)) > F.lit(tolerance))),
        ("off_session", (tod < F.lit(hhmm_micros(open_))) | (tod > F.lit(hhmm_micros(close)))),
        ("superseded", F.col("write_id") < latest),
    ]
    problems = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])
    x = writes.select("write_id", F.explode(problems).alias("problem"))
    return x.where(F.col("problem").isNotNull())


LATEST_WRITES_SQL = """
SELECT symbol, time, open, min, max, close, mean, per FROM stat_writes
QUALIFY row_number() OVER (PARTITION BY symbol, time ORDER BY write_id DESC) = 1
"""

LATEST_QUOTE_PER_SYMBOL_SQL = f"""
SELECT * FROM ({LATEST_WRITES_SQL}) s
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY time DESC) = 1
"""

PRICE_TRACE_SQL = f"""
SELECT time, round(close, 4) AS close, round(mean, 4) AS mean, round(min, 4) AS min, round(max, 4) AS max
FROM ({LATEST_WRITES_SQL}) s WHERE symbol = 'ZQX'
"""

CHANGE_TRACE_SQL = f"""
SELECT time, round(per, 4) AS per,
       CASE WHEN per > 0 AND NOT isnan(per) THEN 'rgba(23,170,23,0.7)' ELSE 'rgba(170,23,23,0.7)' END AS color
FROM ({LATEST_WRITES_SQL}) s WHERE symbol = 'ZQX'
"""

VALIDATE_STAT_WRITES_SQL = """
WITH w AS (SELECT *, max(write_id) OVER (PARTITION BY symbol, time) AS latest,
                  CAST(timezone('America/New_York', time) AS TIME) AS clock FROM stat_writes)
SELECT write_id, 'range' AS problem FROM w WHERE min > max OR open < min OR open > max OR close < min OR close > max
UNION ALL SELECT write_id, 'null_per' FROM w WHERE per IS NULL
UNION ALL SELECT write_id, 'per_mismatch' FROM w
  WHERE open <> 0 AND per IS NOT NULL AND abs(per - (close / open - 1) * 100) > 0.01
UNION ALL SELECT write_id, 'off_session' FROM w WHERE clock < TIME '09:30:00' OR clock > TIME '16:00:00'
UNION ALL SELECT write_id, 'superseded' FROM w WHERE write_id < latest
"""
