"""Streaming jobs. Every job writes through a checkpoint to an exactly-once
sink (file sink, or ``foreachBatch`` writing one folder per batch id, so a
replayed batch overwrites its own output) and can be stopped and restarted
at any point without losing or repeating rows.

A message is identified by its partition and offset. Jobs that store messages
keep with the table which offsets it has taken, so neither a late partition nor
a late copy is lost or stored twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.functions.clock import exchange_date
from bourse.functions.ticks import partial_aggs
from bourse.operators.decode import decoded_fields
from bourse.operators.rolling import whole_minutes
from bourse.operators.ticks import TICK_COLUMNS
from bourse.session import EXCHANGE_TZ
from bourse.streaming.session_stats import session_stats_stream
from bourse.streaming.sinks import MESSAGE_KEY, append_once


def run(writer, trigger: dict | None = None, timeout: float | None = None):
    """Start a stream writer. With the default trigger it processes everything
    available and stops (``availableNow``); pass
    ``{"processingTime": "60 seconds"}`` for a continuous job."""
    q = writer.trigger(**(trigger or {"availableNow": True})).start()
    if trigger is None or "availableNow" in trigger:
        q.awaitTermination(timeout)
        if q.exception() is not None:
            raise q.exception()
    return q


def decode_stream(messages: DataFrame, tz: str = EXCHANGE_TZ) -> DataFrame:
    """``seq, symbol, price, ts, reason`` and the message itself, for each message."""
    d = decoded_fields("value", tz)
    return messages.select(F.col("msg_offset").alias("seq"), d["symbol"].alias("symbol"),
                           d["price"].alias("price"), d["ts"].alias("ts"),
                           d["reason"].alias("reason"), "msg_partition", "msg_offset", "value", "received_at")


def _store_messages(decoded: DataFrame, ticks_dir: str | None, quarantine_dir: str | None,
                    checkpoint: str, trigger, tz: str):
    """Store ticks by their exchange date and undecodable messages by the date of receipt."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            if ticks_dir:
                append_once(batch, F.col("reason").isNull(), [*TICK_COLUMNS, *MESSAGE_KEY], exchange_date("ts", tz), ticks_dir, batch_id)
            if quarantine_dir:
                append_once(batch, F.col("reason").isNotNull(), [*MESSAGE_KEY, "value", "reason", "received_at"],
                            exchange_date("received_at", tz), quarantine_dir, batch_id)
        finally:
            batch.unpersist()

    return run(decoded.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint), trigger)


def copy_message_stream(messages: DataFrame, sink: str, checkpoint: str, trigger=None):
    """Keep each message's offset, partition and text exactly as stored."""
    w = (messages.select("msg_offset", "msg_partition", "value").writeStream
         .format("parquet").option("checkpointLocation", checkpoint).option("path", sink)
         .outputMode("append"))
    return run(w, trigger)


def stream_decode_ticks(messages: DataFrame, ticks_dir: str, quarantine_dir: str,
                        checkpoint: str, trigger=None, tz: str = EXCHANGE_TZ):
    """Decode each message once: ticks ``symbol, price, ts, seq`` to ``ticks_dir``,
    undecodable messages with their text and ``reason`` to ``quarantine_dir``."""
    return _store_messages(decode_stream(messages, tz), ticks_dir, quarantine_dir, checkpoint, trigger, tz)


def quarantine_stream(messages: DataFrame, quarantine_dir: str, checkpoint: str, trigger=None,
                      tz: str = EXCHANGE_TZ):
    """Store each undecodable message once."""
    return _store_messages(decode_stream(messages, tz), None, quarantine_dir, checkpoint, trigger, tz)


def tick_archive_job(messages: DataFrame, table_dir: str, checkpoint: str, trigger=None,
                     tz: str = EXCHANGE_TZ):
    """Append each decodable message once to a tick table partitioned by exchange date."""
    return _store_messages(decode_stream(messages, tz), table_dir, None, checkpoint, trigger, tz)


def minute_bars_stream(ticks: DataFrame, lateness: str = "1 minute",
                       dedupe: tuple[str, ...] = ()) -> DataFrame:
    """One-minute OHLC bars with tick counts from a tick stream, appended once
    the watermark passes the minute. Rows equal in the ``dedupe`` columns count once;
    this shares the event-time watermark (a stream has one), and copies of
    a message carry the same ``ts``, so its state is bounded as well."""
    t = ticks.where(F.col("price").isNotNull()).withWatermark("ts", lateness)
    if dedupe:
        t = t.dropDuplicatesWithinWatermark(list(dedupe))
    part = t.groupBy("symbol", F.window("ts", "1 minute").alias("w")).agg(*partial_aggs())
    return part.select("symbol", F.col("w.start").alias("minute"), "open",
                       F.col("max").alias("high"), F.col("min").alias("low"), "close",
                       F.col("n").cast("long").alias("volume"))


def stream_minute_bars(messages: DataFrame, sink: str, checkpoint: str, lateness: str = "1 minute",
                       trigger=None, tz: str = EXCHANGE_TZ):
    """Minute bars from the message stream, each message used once."""
    d = decode_stream(messages, tz).where(F.col("reason").isNull())
    bars = minute_bars_stream(d, lateness, dedupe=tuple(MESSAGE_KEY))
    w = (bars.writeStream.format("parquet").option("checkpointLocation", checkpoint)
         .option("path", sink).outputMode("append"))
    return run(w, trigger)


def rolling_stats_stream(ticks: DataFrame, length: str = "20 minutes", step: str = "1 minute",
                         lateness: str = "1 minute") -> DataFrame:
    """Quote summaries over windows ``[T - length, T)`` sliding by ``step``,
    appended once the watermark passes ``T``.

    These are trading-hours statistics of an exchange that never closes.
    """
    every = whole_minutes(step)
    rows = session_stats_stream(ticks, whole_minutes(length), lateness, open_="00:00", close="24:00")
    return rows.where(F.unix_seconds("time") % (60 * every) == 0) if every > 1 else rows


def stream_rolling_stats(ticks: DataFrame, sink: str, checkpoint: str, length: str = "20 minutes",
                         step: str = "1 minute", lateness: str = "1 minute", trigger=None):
    out = rolling_stats_stream(ticks, length, step, lateness)
    w = (out.writeStream.format("parquet").option("checkpointLocation", checkpoint)
         .option("path", sink).outputMode("append"))
    return run(w, trigger)


def stream_stats_upsert(spark: SparkSession, writes: DataFrame, table_dir: str, checkpoint: str,
                        trigger=None):
    """Merge each micro-batch of statistics writes into the keyed table; the
    largest ``write_id`` per ``(symbol, time)`` wins, so replays change nothing."""
    from bourse.sources.stats_table import upsert_stats

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert_stats(batch.sparkSession, batch, table_dir)

    w = writes.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return run(w, trigger)


def seeded_ticks(seed: DataFrame, live: DataFrame) -> DataFrame:
    """Bag union of snapshot seed ticks and live ticks, both streams."""
    return seed.select(*TICK_COLUMNS).unionByName(live.select(*TICK_COLUMNS))
