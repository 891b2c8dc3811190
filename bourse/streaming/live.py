"""The continuous quote statistics job.

tick messages -> decode (bad ones quarantined) -> each offset once ->
watchlist symbols -> trading-hours rolling statistics per minute, from
optional snapshot quotes on -> keyed upsert into the statistics table.

Two streaming queries share the source: one quarantines undecodable
messages, the other maintains the statistics. Both checkpoint, so a restart
loses and repeats nothing; the upsert is keyed, so a replayed batch leaves
the table unchanged.
"""

from __future__ import annotations

import time
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.operators.ticks import TICK_COLUMNS
from bourse.session import EXCHANGE_TZ
from bourse.streaming import jobs
from bourse.streaming.session_stats import session_stats_stream


def live_quote_stats(spark: SparkSession, messages: DataFrame, watchlist: DataFrame,
                     table_dir: str, quarantine_dir: str, checkpoint: str,
                     seeds: DataFrame | None = None, start: datetime | None = None,
                     trigger: dict | None = None, lateness: str = "1 minute", tz: str = EXCHANGE_TZ):
    """Start (or, with the default trigger, run to the end) the live job.
    For a continuous deployment pass ``trigger={"processingTime": "60 seconds"}``.

    ``seeds`` are stored ticks, one per symbol, that the statistics begin with. They become state
    in the first batch, so a restart neither loses nor repeats them. With ``start``, an aware
    datetime, rows begin after it, and seeds count however old they are until trading hours first
    begin: every symbol with a seed reports from the first minute."""
    from bourse.sources.stats_table import upsert_stats

    q1 = jobs.quarantine_stream(messages, quarantine_dir, f"{checkpoint}/quarantine", trigger, tz)

    columns = [*TICK_COLUMNS, "msg_partition"]
    ticks = jobs.decode_stream(messages, tz).where(F.col("reason").isNull()).select(*columns)
    # Event time is tracked over every decoded message, then the watchlist applies.
    good = ticks.withWatermark("ts", lateness).dropDuplicatesWithinWatermark(["msg_partition", "seq"])
    listed = good.join(watchlist.select("symbol").distinct(), "symbol", "left_semi")
    if seeds is not None:
        seeds = seeds.join(watchlist.select("symbol").distinct(), "symbol", "left_semi")
    stats = session_stats_stream(listed, lateness=None, tz=tz, seeds=seeds, start=start)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        # The clock rises across restarts and new checkpoints, unlike the batch's number.
        upsert_stats(batch.sparkSession, batch.withColumn("write_id", F.lit(time.time_ns() // 1000)), table_dir)

    sw = stats.writeStream.foreachBatch(upsert).option("checkpointLocation", f"{checkpoint}/stats")
    q2 = jobs.run(sw, trigger)
    return q1, q2
