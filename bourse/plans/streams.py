"""Named streaming queries over stored tables.

Each reads a stored table as a file stream (in production the source is a
topic or a landing folder), runs the streaming job to completion with an
``availableNow`` trigger through a checkpoint in the shared folder, and
returns what the job's sink holds. Running the same job again on the same
checkpoint adds nothing.
"""

from __future__ import annotations

from datetime import datetime
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.functions.ticks import SUMMARY_COLUMNS
from bourse.operators.quotes import latest_vendor_quotes
from bourse.operators.ticks import TICK_COLUMNS
from bourse.session import EXCHANGE_TZ, fresh_dir, use_utc
from bourse.sources.tables import table_path
from bourse.streaming import jobs
from bourse.streaming.session_stats import session_stats_stream
from bourse.streaming.sources import read_file_stream, read_tick_stream

#: 13:26:30 and 18:00 New York, inside and outside trading hours.
FIXED_CLOCKS = ("2026-03-20 17:26:30", "2026-03-20 22:00:00")
SNAPSHOT_TIME = datetime(2026, 3, 4, tzinfo=ZoneInfo(EXCHANGE_TZ))
YEAR = 2026  # year of the vendor quote times in these tables


def _messages(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return read_tick_stream(spark, table_path(base, "tick_feed"))


def _ticks(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return read_file_stream(spark, table_path(base, "tick_archive")).select(*TICK_COLUMNS)


def read_tick_stream_query(spark: SparkSession, base: str) -> DataFrame:
    """Each message row once, its text exactly as stored."""
    sink, ckpt = fresh_dir(spark, "messages"), fresh_dir(spark, "ckpt")
    jobs.copy_message_stream(_messages(spark, base), sink, ckpt)
    return spark.read.parquet(sink)


def stream_decode_ticks(spark: SparkSession, base: str) -> DataFrame:
    """Decoded ticks, one per message offset; bad messages go to quarantine."""
    ticks, quarantine, ckpt = (fresh_dir(spark, p) for p in ("ticks", "quarantine", "ckpt"))
    jobs.stream_decode_ticks(_messages(spark, base), ticks, quarantine, ckpt)
    return spark.read.parquet(ticks).select(*TICK_COLUMNS)


def tick_archive_job(spark: SparkSession, base: str) -> DataFrame:
    """The date-partitioned tick archive after the stream is consumed."""
    table, ckpt = fresh_dir(spark, "archive"), fresh_dir(spark, "ckpt")
    jobs.tick_archive_job(_messages(spark, base), table, ckpt)
    return spark.read.parquet(table).select(*TICK_COLUMNS, "date")


def stream_minute_bars(spark: SparkSession, base: str) -> DataFrame:
    sink, ckpt = fresh_dir(spark, "minute-bars"), fresh_dir(spark, "ckpt")
    jobs.stream_minute_bars(_messages(spark, base), sink, ckpt)
    return spark.read.parquet(sink)


def stream_rolling_stats(spark: SparkSession, base: str) -> DataFrame:
    sink, ckpt = fresh_dir(spark, "rolling"), fresh_dir(spark, "ckpt")
    jobs.stream_rolling_stats(_ticks(spark, base), sink, ckpt)
    return spark.read.parquet(sink).select("symbol", "time", *SUMMARY_COLUMNS)


def stream_session_stats(spark: SparkSession, base: str) -> DataFrame:
    sink, ckpt = fresh_dir(spark, "session"), fresh_dir(spark, "ckpt")
    out = session_stats_stream(_ticks(spark, base))
    w = (out.writeStream.format("parquet").option("checkpointLocation", ckpt)
         .option("path", sink).outputMode("append"))
    jobs.run(w)
    return spark.read.parquet(sink).select("symbol", "time", *SUMMARY_COLUMNS)


def stream_stats_upsert(spark: SparkSession, base: str) -> DataFrame:
    from bourse.sources.stats_table import read_stats
    use_utc(spark)
    writes = read_file_stream(spark, table_path(base, "stat_writes"))
    table, ckpt = fresh_dir(spark, "stats"), fresh_dir(spark, "ckpt")
    jobs.stream_stats_upsert(spark, writes, table, ckpt)
    return read_stats(spark, table)


def snapshot_ticks(payloads: DataFrame, watchlist: DataFrame, year: int = YEAR) -> DataFrame:
    """One tick (``seq = -1``) per watchlist symbol from its latest decodable vendor quote."""
    latest = latest_vendor_quotes(payloads, year)
    seeds = latest.join(watchlist.select("symbol").distinct(), "symbol", "left_semi")
    return seeds.select("symbol", "price", "ts", F.lit(-1).cast("long").alias("seq"))


def write_seed_snapshot(spark: SparkSession, payloads: DataFrame, watchlist: DataFrame,
                        path: str, year: int = YEAR) -> None:
    """One seed tick (``seq = -1``) per watchlist symbol from its latest
    decodable vendor quote, stored as files for a second stream."""
    snapshot_ticks(payloads, watchlist, year).write.mode("overwrite").parquet(path)


def seed_stream(spark: SparkSession, base: str) -> DataFrame:
    """Seed ticks and decoded live ticks, both read as streams."""
    use_utc(spark)
    snap = fresh_dir(spark, "snapshot")
    write_seed_snapshot(spark, spark.read.parquet(table_path(base, "quote_payloads")),
                        spark.read.parquet(table_path(base, "watchlist")), snap)
    seeds = read_file_stream(spark, snap)
    live = jobs.decode_stream(_messages(spark, base)).where(F.col("reason").isNull())
    sink, ckpt = fresh_dir(spark, "seeded"), fresh_dir(spark, "ckpt")
    w = (jobs.seeded_ticks(seeds, live).writeStream.format("parquet")
         .option("checkpointLocation", ckpt).option("path", sink).outputMode("append"))
    jobs.run(w)
    return spark.read.parquet(sink).select(*TICK_COLUMNS)


def live_quote_stats_job(spark: SparkSession, base: str) -> DataFrame:
    """Run the live statistics job over the stored message feed and return the
    statistics table it leaves."""
    from bourse.sources.stats_table import read_stats
    from bourse.streaming.live import live_quote_stats
    use_utc(spark)
    table, quarantine = fresh_dir(spark, "live-stats"), fresh_dir(spark, "live-quarantine")
    ckpt = fresh_dir(spark, "ckpt")
    live_quote_stats(spark, _messages(spark, base), spark.read.parquet(table_path(base, "watchlist")),
                     table, quarantine, ckpt)
    return read_stats(spark, table)


def live_quote_stats_from_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """The live job from midnight on 4 March, New York. It begins with the latest vendor quote
    of each watchlist symbol, so that all of them report from the first minute."""
    from bourse.sources.stats_table import read_stats
    from bourse.streaming.live import live_quote_stats
    use_utc(spark)
    watchlist = spark.read.parquet(table_path(base, "watchlist"))
    payloads = spark.read.parquet(table_path(base, "quote_payloads")).where(F.col("fetched_at") < F.lit(SNAPSHOT_TIME))
    messages = _messages(spark, base).where(F.col("received_at") >= F.lit(SNAPSHOT_TIME))
    table = fresh_dir(spark, "live-stats")
    live_quote_stats(spark, messages, watchlist, table, fresh_dir(spark, "live-quarantine"), fresh_dir(spark, "ckpt"),
                     seeds=snapshot_ticks(payloads, watchlist), start=SNAPSHOT_TIME)
    return read_stats(spark, table)


def wallclock_quote_stats(spark: SparkSession, base: str) -> DataFrame:
    """Host-clock statistics of the decoded message feed, one row per symbol per trigger, stamped with the
    minute the trigger ran. The feed is first archived, which leaves each message once, however late it comes."""
    from bourse.streaming.wallclock import wallclock_stats_stream
    use_utc(spark)
    archive = fresh_dir(spark, "archive")
    jobs.tick_archive_job(_messages(spark, base), archive, fresh_dir(spark, "ckpt"))
    good = read_file_stream(spark, archive).select(*TICK_COLUMNS)
    sink, ckpt = fresh_dir(spark, "wallclock"), fresh_dir(spark, "ckpt")
    w = (wallclock_stats_stream(good).writeStream.format("parquet")
         .option("checkpointLocation", ckpt).option("path", sink).outputMode("append"))
    # Processing-time timeouts keep scheduling batches, so ``availableNow``
    # would never finish; one batch over everything available is the run here,
    # and a deployment passes ``trigger={"processingTime": "60 seconds"}``.
    q = w.trigger(once=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return spark.read.parquet(sink).select("symbol", "time", *SUMMARY_COLUMNS)


def wallclock_quote_stats_at(spark: SparkSession, base: str) -> DataFrame:
    """Host-clock statistics of watchlist symbols for two fixed clocks. The message feed is
    first archived, which leaves each message once, and the archive is read as a stream."""
    from bourse.streaming.wallclock import wallclock_stats_at
    use_utc(spark)
    archive = fresh_dir(spark, "archive")
    jobs.tick_archive_job(_messages(spark, base), archive, fresh_dir(spark, "ckpt"))
    listed = spark.read.parquet(table_path(base, "watchlist")).select("symbol").distinct()
    sinks = []
    for now in FIXED_CLOCKS:
        ticks = read_file_stream(spark, archive).select(*TICK_COLUMNS).join(listed, "symbol", "left_semi")
        sinks.append(fresh_dir(spark, "wallclock"))
        wallclock_stats_at(ticks, now, sinks[-1], fresh_dir(spark, "ckpt"))
    return spark.read.parquet(*sinks)
