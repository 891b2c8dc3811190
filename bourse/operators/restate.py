"""Statistics by two clocks: when a tick was quoted, and when it arrived.

The live job writes the row of minute ``T`` at ``T``, from the ticks it has by
then. A tick that arrives later belongs to rows already written: to all minutes
from its own to the last one whose window still holds it, up to its arrival.
Such a range is a single row here, whatever its length, so a tick that comes a
day late costs no more than one that comes a second late.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from bourse.functions.clock import (
    MICROS_PER_MINUTE, SESSION_CLOSE, SESSION_OPEN, exchange_wall, hhmm_micros, minute_end, minute_floor, time_of_day_micros,
)
from bourse.functions.ticks import mean_sql, merge_aggs, partial_aggs
from bourse.operators.rolling import at_clock, minutes_to_instant, session_stats_from_partials, unix_minutes
from bourse.operators.ticks import dedupe_ticks, priced
from bourse.session import EXCHANGE_TZ, fresh_dir

DAY = 1440  # minutes


def last_window_end(m: str, length: int = 20, open_: str = SESSION_OPEN, close: str = SESSION_CLOSE,
                    tz: str = EXCHANGE_TZ) -> Column:
    """The last minute whose trading-hours window holds the minute that ends at ``m``.

    A minute in trading hours stays for ``length`` minutes. One of the night, which starts
    ``length`` before the close, stays at least until the last minute before the next opening.
    """
    wall = exchange_wall(m, tz)
    clock, day = time_of_day_micros(wall), F.to_date(wall)
    opening = (F.when(clock < hhmm_micros(open_), at_clock(day, open_, tz))
               .when(clock > hhmm_micros(close) - length * MICROS_PER_MINUTE, at_clock(F.date_add(day, 1), open_, tz)))
    return F.greatest(F.col(m) + F.expr(f"INTERVAL {length - 1} MINUTES"), opening - F.expr("INTERVAL 1 MINUTE"))


def missed_by_minute(partials: DataFrame) -> DataFrame:
    """``symbol, time, missed``: how many ticks each written minute lacked.

    ``partials`` holds ``symbol, m, missed_until, n``: ``n`` ticks of the minute that ends at ``m``
    lack in all rows from ``m`` to ``missed_until``. The ranges' ends are added up along each
    day of a symbol, which has at most 1,440 minutes however many ticks were late.
    """
    ranges = partials.select("symbol", "n", unix_minutes("m").alias("first"), unix_minutes("missed_until").alias("last"))
    ranges = ranges.withColumn("day", F.explode(F.sequence(F.floor(F.col("first") / DAY), F.floor(F.col("last") / DAY))))
    begin, end = F.greatest("first", F.col("day") * DAY), F.least("last", F.col("day") * DAY + DAY - 1)
    steps = ranges.select("symbol", "day", F.explode(F.array(
        F.struct(begin.alias("minute"), F.col("n").alias("n")), F.struct((end + 1).alias("minute"), (-F.col("n")).alias("n")))).alias("s"))
    steps = steps.groupBy("symbol", "day", F.col("s.minute").alias("minute")).agg(F.sum("s.n").alias("n"))
    along = Window.partitionBy("symbol", "day").orderBy("minute")
    level = steps.select("symbol", "minute", F.sum("n").over(along).alias("missed"), F.lead("minute").over(along).alias("next"))
    return level.where("missed > 0").select(
        "symbol", "missed", F.explode(F.sequence("minute", F.col("next") - 1)).alias("minute")).select(
        "symbol", minutes_to_instant("minute").alias("time"), F.col("missed").cast("long").alias("missed"))


def late_session_stats(ticks: DataFrame, length: int = 20, open_: str = SESSION_OPEN, close: str = SESSION_CLOSE,
                       tz: str = EXCHANGE_TZ) -> DataFrame:
    """Trading-hours statistics of the minutes that were written before all their ticks had arrived.

    ``ticks`` are stored ticks with ``received_at``; copies with the same ``seq`` count once. A row
    has the statistics over all its ticks, as ``rolling_stats_session`` computes them, and ``missed``,
    the number of ticks that arrived at ``time`` or later.
    """
    spark = ticks.sparkSession
    written = minute_floor("received_at")
    late = F.when(written >= F.col("m"), F.least(written, last_window_end("m", length, open_, close, tz)))
    once = dedupe_ticks(priced(ticks).select("symbol", "price", "ts", "seq", "received_at"))
    folded = once.withColumn("m", minute_end("ts")).groupBy("symbol", "m", late.alias("missed_until")).agg(*partial_aggs())
    table = fresh_dir(spark, "minutes-by-arrival")
    folded.write.mode("overwrite").parquet(table)
    folded = spark.read.parquet(table)
    minutes = fresh_dir(spark, "minute-partials")
    folded.groupBy("symbol", "m").agg(*merge_aggs()).write.mode("overwrite").parquet(minutes)
    stats = session_stats_from_partials(spark.read.parquet(minutes), length, None, open_, close, tz)
    return stats.join(missed_by_minute(folded.where(F.col("missed_until").isNotNull())), ["symbol", "time"])


# DuckDB reference for restate_late_stats_job: ticks are joined to every minute whose
# trading-hours window holds them, and those that arrived at that minute or later are counted.
RESTATE_LATE_STATS_SQL = f"""
WITH t AS (SELECT DISTINCT ON (seq) * FROM tick_archive
           WHERE price IS NOT NULL AND symbol IN (SELECT symbol FROM watchlist)),
b AS (SELECT date_trunc('minute', max(ts)) + INTERVAL 1 MINUTE AS until FROM t),
late AS (SELECT DISTINCT symbol, date_trunc('minute', ts) + INTERVAL 1 MINUTE AS a,
                least(date_trunc('minute', received_at), until, ts + INTERVAL 1 DAY) AS z FROM t, b),
g AS (SELECT DISTINCT symbol, x.T FROM late, LATERAL (SELECT unnest(generate_series(a, z, INTERVAL 1 MINUTE)) AS T) x),
l AS (SELECT symbol, T, timezone('America/New_York', T) AS w FROM g),
lo AS (SELECT symbol, T,
         CASE WHEN CAST(w AS TIME) BETWEEN TIME '09:30:00' AND TIME '16:00:00' THEN T - INTERVAL 20 MINUTE
              ELSE timezone('America/New_York',
                     (CASE WHEN CAST(w AS TIME) > TIME '16:00:00' THEN CAST(w AS DATE)
                           ELSE CAST(w AS DATE) - 1 END) + TIME '16:00:00') - INTERVAL 20 MINUTE
         END AS lower FROM l)
SELECT lo.symbol, lo.T AS time, first(t.price ORDER BY t.ts, t.seq) AS open, min(t.price) AS min, max(t.price) AS max,
       last(t.price ORDER BY t.ts, t.seq) AS close, {mean_sql('t.price')} AS mean,
       (last(t.price ORDER BY t.ts, t.seq) / NULLIF(first(t.price ORDER BY t.ts, t.seq), 0) - 1) * 100 AS per,
       count(*) FILTER (WHERE t.received_at >= lo.T) AS missed
FROM lo JOIN t ON t.symbol = lo.symbol AND t.ts >= lo.lower AND t.ts < lo.T
GROUP BY lo.symbol, lo.T HAVING missed > 0
"""
