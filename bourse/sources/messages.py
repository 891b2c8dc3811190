"""Tick messages: encoding stored ticks and writing keyed message sinks.

A message is ``key`` (the symbol) and ``value`` (tab-separated text). With the
Kafka connector on the classpath, ``format="kafka"`` publishes to a topic;
otherwise messages go to files, which a file stream can read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.functions.numeric import shortest_text
from bourse.operators.quotes import message_time
from bourse.session import EXCHANGE_TZ


def encode_ticks(ticks: DataFrame, tz: str = EXCHANGE_TZ):
    """``(messages, rejected)``: ``seq, key, value`` with ``value = symbol TAB
    price TAB wall time`` for complete ticks, and the rows with a null field,
    price included, which are never sent with a field missing (``concat_ws``
    would silently skip a null)."""
    complete = (F.col("symbol").isNotNull() & F.col("price").isNotNull() & F.col("ts").isNotNull()
                & F.col("seq").isNotNull())
    messages = ticks.where(complete).select(
        "seq", F.col("symbol").alias("key"),
        F.concat_ws("\t", "symbol", shortest_text("price"), message_time("ts", tz)).alias("value"))
    return messages, ticks.where(~complete)


def write_messages(messages: DataFrame, path: str | None = None, format: str = "parquet",
                   **options) -> None:
    """Write keyed messages: to a Kafka topic (``format="kafka"`` with
    ``kafka.bootstrap.servers`` and ``topic`` options) or to files at ``path``,
    where they replace those of an earlier run."""
    out = messages.select(F.col("key").cast("string"), F.col("value").cast("string"),
                          *[c for c in messages.columns if c not in ("key", "value")])
    if format == "kafka":
        out.select("key", "value").write.format("kafka").options(**options).save()
        return
    out.write.mode("overwrite").format(format).options(**options).save(path)


# DuckDB reference for the encoded stored ticks (prices of ordinary magnitude,
# where DuckDB's shortest text has no exponent).
PUBLISH_TICKS_SQL = """
SELECT seq, symbol AS key,
       symbol || chr(9) || CAST(price AS VARCHAR) || chr(9)
         || strftime(timezone('America/New_York', ts), '%Y-%-m-%-d %-H:%M:%S') AS value
FROM tick_archive WHERE price IS NOT NULL
"""
