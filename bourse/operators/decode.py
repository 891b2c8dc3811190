"""Tick message decoding: ``SYMBOL<TAB>PRICE<TAB>Y-M-D H:MM:SS`` to typed ticks.

A malformed message never fails a job: it keeps its row with null fields and a
reason, the first failure among 'format', 'symbol', 'price' and 'time', so
callers can route it to quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bourse.functions.numeric import PLAIN_DECIMAL
from bourse.session import EXCHANGE_TZ

# Patterns end in \z, because Java's $ also matches before a final line end.
# A symbol: 1 to 10 ASCII letters, digits or dots.
SYMBOL_PATTERN = r"^[A-Za-z0-9.]{1,10}\z"
# Exchange wall time: year-month-day hour:minute:second; month, day, hour may be unpadded.
TIME_PATTERN = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{2}):([0-5][0-9])\z"

DECODED_FIELDS = ["symbol", "price", "ts", "reason"]


def parse_wall_time(text: Column, tz: str = EXCHANGE_TZ) -> Column:
    """Exchange wall-clock text -> instant; null unless it is a real date and time."""
    parts = [F.regexp_extract(text, TIME_PATTERN, i).try_cast("int") for i in range(1, 7)]
    ok = text.rlike(TIME_PATTERN)
    return F.when(ok, F.try_make_timestamp(*parts[:5], parts[5].cast("decimal(8,6)"), F.lit(tz)))


def decoded_fields(value, tz: str = EXCHANGE_TZ) -> Column:
    """A struct of ``symbol, price, ts, reason`` decoded from message text."""
    v = F.col(value) if isinstance(value, str) else value
    fields = F.split(v, "\t", -1)
    f0 = F.trim(F.get(fields, 0))
    f1 = F.trim(F.get(fields, 1))
    f2 = F.trim(F.get(fields, 2))
    ts = parse_wall_time(f2, tz)
    reason = (
        F.when(v.isNull() | (v == "") | (F.size(fields) != 3), F.lit("format"))
        .when(~f0.rlike(SYMBOL_PATTERN), F.lit("symbol"))
        .when(~f1.rlike(PLAIN_DECIMAL), F.lit("price"))
        .when(ts.isNull(), F.lit("time"))
    )
    good = reason.isNull()
    return F.struct(
        F.when(good, F.upper(f0)).alias("symbol"),
        F.when(good, f1.try_cast("double")).alias("price"),
        F.when(good, ts).alias("ts"),
        reason.alias("reason"),
    )


def decode_ticks(messages: DataFrame, tz: str = EXCHANGE_TZ) -> DataFrame:
    """``seq, symbol, price, ts, reason`` for every message row, redeliveries
    included; ``seq`` is the message offset."""
    d = messages.select(F.col("msg_offset").alias("seq"), decoded_fields("value", tz).alias("d"))
    return d.select("seq", "d.symbol", "d.price", "d.ts", "d.reason")


def quarantine_tick_messages(messages: DataFrame, tz: str = EXCHANGE_TZ) -> DataFrame:
    """Undecodable messages, once per partition and offset, with their stored text and
    reason. They are few, so copies are removed after decoding."""
    d = messages.select("msg_offset", "msg_partition", "value",
                        decoded_fields("value", tz)["reason"].alias("reason"))
    return d.where(F.col("reason").isNotNull()).dropDuplicates(["msg_partition", "msg_offset"])


def good_ticks(messages: DataFrame, tz: str = EXCHANGE_TZ) -> DataFrame:
    """Decodable messages as ticks ``symbol, price, ts, seq`` (redeliveries kept)."""
    d = decode_ticks(messages, tz)
    return d.where(F.col("reason").isNull()).select("symbol", "price", "ts", "seq")


# DuckDB reference for decode_ticks.
DECODE_TICKS_SQL = r"""
WITH f AS (
  SELECT msg_offset AS seq, value, string_split(value, chr(9)) AS a FROM tick_feed
), g AS (
  SELECT seq, value, a, trim(a[1], ' ') AS f0, trim(a[2], ' ') AS f1, trim(a[3], ' ') AS f2 FROM f
), h AS (
  SELECT *, CASE WHEN regexp_matches(f2, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{2}:[0-9]{2}$')
            THEN try_strptime(f2, '%Y-%m-%d %H:%M:%S') END AS wall FROM g
), r AS (
  SELECT *, CASE WHEN value IS NULL OR value = '' OR len(a) <> 3 THEN 'format'
                 WHEN NOT regexp_matches(f0, '^[A-Za-z0-9.]{1,10}$') THEN 'symbol'
                 WHEN NOT regexp_matches(f1, '^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN 'price'
                 WHEN wall IS NULL THEN 'time' END AS reason FROM h
)
SELECT seq,
       CASE WHEN reason IS NULL THEN upper(f0) END AS symbol,
       CASE WHEN reason IS NULL THEN CAST(f1 AS DOUBLE) END AS price,
       CASE WHEN reason IS NULL THEN timezone('America/New_York', wall) END AS ts,
       reason
FROM r
"""

QUARANTINE_TICK_MESSAGES_SQL = """
WITH d AS (""" + DECODE_TICKS_SQL + """),
m AS (SELECT DISTINCT msg_offset, msg_partition, value FROM tick_feed)
SELECT DISTINCT m.msg_offset, m.msg_partition, m.value, d.reason
FROM m JOIN d ON d.seq = m.msg_offset WHERE d.reason IS NOT NULL
"""
