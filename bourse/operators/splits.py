"""Stock splits: finding them in daily closes and taking them out of the bars.

The vendor stores prices as they were traded, so a 4-for-1 split looks like a
crash to a quarter. A split shows as a close near a half, a third or a quarter
of the one before. Bars dated before it are divided by its ratio, which leaves
the latest bar as it is and makes all others comparable with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from bourse.operators.growth import clean_daily_bars


def usable_close(close="close") -> Column:
    """Whether a close is a finite number above 0; false for null."""
    c = F.col(close)
    return F.coalesce((c > 0) & (c < F.lit(float("inf"))), F.lit(False))


def split_ratio(before: Column, close: Column, ratios=(2, 3, 4), tolerance: float = 0.1) -> Column:
    """The first of ``ratios`` that ``before / close`` meets within ``tolerance``, else null."""
    ratio = before / close
    return F.coalesce(*[F.when(F.abs(ratio / k - 1) <= tolerance, F.lit(k)) for k in ratios])


def split_adjusted_bars(bars: DataFrame, ratios=(2, 3, 4), tolerance: float = 0.1) -> DataFrame:
    """Daily bars with ``factor``, the product of all later splits of the symbol.

    Prices are divided by the factor and the volume is multiplied by it, so
    their product stays. Exact repeated rows count once, and a
    ``(symbol, time)`` with differing rows is left out. Closes that are null,
    zero or not finite neither make a split nor hide one: the usable closes
    around them are compared. A symbol's bars meet in one task; they are at
    most one a day, after the repeated rows are gone.
    """
    by_day = Window.partitionBy("symbol").orderBy("time")
    before = F.last(F.when(usable_close(), F.col("close")), ignorenulls=True).over(
        by_day.rowsBetween(Window.unboundedPreceding, -1))
    later = Window.partitionBy("symbol").orderBy(F.col("time").desc()).rowsBetween(Window.unboundedPreceding, -1)
    found = clean_daily_bars(bars).withColumn(
        "split", F.when(usable_close(), split_ratio(before, F.col("close"), ratios, tolerance)))
    factor = F.coalesce(F.product("split").over(later), F.lit(1)).cast("long")
    return found.withColumn("factor", factor).select(
        "symbol", "time", *[(F.col(c) / F.col("factor")).alias(c) for c in ("open", "high", "low", "close")],
        (F.col("volume") * F.col("factor")).alias("volume"), "factor")


# DuckDB reference for split_adjusted_bars over the daily_bars table.
SPLIT_ADJUSTED_BARS_SQL = """
WITH rows AS (SELECT DISTINCT symbol, time, open, high, low, close, volume FROM daily_bars),
bars AS (SELECT * FROM rows QUALIFY count(*) OVER (PARTITION BY symbol, time) = 1),
usable AS (SELECT symbol, time, close, lag(close) OVER (PARTITION BY symbol ORDER BY time) AS before
           FROM bars WHERE close > 0 AND isfinite(close)),
splits AS (SELECT symbol, time, k FROM usable, (VALUES (2), (3), (4)) v(k) WHERE abs(before / close / k - 1) <= 0.1),
f AS (SELECT b.symbol, b.time, CAST(coalesce(product(s.k), 1) AS BIGINT) AS factor
      FROM bars b LEFT JOIN splits s ON s.symbol = b.symbol AND s.time > b.time GROUP BY b.symbol, b.time)
SELECT symbol, time, open / factor AS open, high / factor AS high, low / factor AS low, close / factor AS close,
       volume * factor AS volume, factor
FROM bars JOIN f USING (symbol, time)
"""
