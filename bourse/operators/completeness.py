"""Reconciling a message topic with the tables it was stored in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.functions.clock import exchange_date
from bourse.session import EXCHANGE_TZ

KEY = ["msg_partition", "msg_offset"]


def feed_completeness(messages: DataFrame, archive: DataFrame, quarantine: DataFrame, tz: str = EXCHANGE_TZ) -> DataFrame:
    """Per partition and exchange date of receipt, how many messages were sent, sent again, stored and lost.

    A message is found by its partition and offset; it is ``missing`` if neither table has it. All three
    tables are folded by message in one aggregation, so a partition with most of the messages is spread over
    all tasks, and then by partition and day. Rows without a partition, offset or time of receipt don't count.
    """
    sent = messages.select(*KEY, exchange_date("received_at", tz).alias("day"), F.lit("sent").alias("found"))
    stored = [t.select(*KEY, F.lit(None).cast("date").alias("day"), F.lit(name).alias("found"))
              for t, name in ((archive, "archive"), (quarantine, "quarantine"))]
    found = sent.unionByName(stored[0]).unionByName(stored[1]).groupBy(*KEY).agg(
        F.max("day").alias("day"), F.count_if(F.col("found") == "sent").alias("copies"),
        F.coalesce(F.bool_or(F.col("found") == "archive"), F.lit(False)).alias("archived"),
        F.coalesce(F.bool_or(F.col("found") == "quarantine"), F.lit(False)).alias("quarantined"))
    return found.where((F.col("copies") > 0) & F.col("day").isNotNull() & F.col("msg_partition").isNotNull()
                       & F.col("msg_offset").isNotNull()).groupBy("msg_partition", "day").agg(
        F.count("*").alias("messages"), F.sum(F.col("copies") - 1).alias("redelivered"),
        F.count_if("archived").alias("archived"), F.count_if("quarantined").alias("quarantined"),
        F.count_if(~F.col("archived") & ~F.col("quarantined")).alias("missing"))
