"""Vendor quote responses: field extraction, quote times and producer messages.

A single-symbol response is comma-separated: field 0 the company name, field 1
the last price, and the ninth field from the end the quote time such as
``Mar 09 04:00PM EDT``. A multi-symbol response holds one line per requested
symbol, ``q_gb_<symbol>="<name>,<price>,...";``, line ``i`` answering symbol
``i``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bourse.functions.clock import exchange_date, exchange_wall
from bourse.functions.numeric import plain_decimal
from bourse.functions.ticks import order_key
from bourse.session import EXCHANGE_TZ

# English month abbreviations in calendar order, as the vendor writes them.
MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]
# First three words of a vendor quote time: month, day, hh:mmAM or hh:mmPM.
VENDOR_TIME_PATTERN = r"^([A-Za-z]{3}) +([0-9]{1,2}) +([0-9]{1,2}):([0-9]{2})(AM|PM)( |\z)"
# Exchange wall-clock text of a message: month, day and hour unpadded.
MESSAGE_TIME_FORMAT = "y-M-d H:mm:ss"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def payload_fields(payload) -> Column:
    return F.split(_col(payload), ",", -1)


def quote_price(payload) -> Column:
    """Field 1 of a response, trimmed, as a double if it is a plain decimal."""
    return plain_decimal(F.trim(F.get(payload_fields(payload), 1)))


def quote_raw_time(payload) -> Column:
    """The ninth field from the end, trimmed; null with fewer than nine fields."""
    f = payload_fields(payload)
    return F.when(F.size(f) >= 9, F.trim(F.get(f, F.size(f) - 9)))


def vendor_time(raw_time, year: int, tz: str = EXCHANGE_TZ) -> Column:
    """``Mar 09 04:00PM EDT`` -> instant: that wall time in ``year`` in ``tz``.
    12 AM is hour 0 and 12 PM hour 12; the zone word is ignored; text that is
    short, invalid or names an impossible date gives null."""
    r = _col(raw_time)
    month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]),
                             F.lower(F.regexp_extract(r, VENDOR_TIME_PATTERN, 1))).cast("int")
    day = F.regexp_extract(r, VENDOR_TIME_PATTERN, 2).try_cast("int")
    h12 = F.regexp_extract(r, VENDOR_TIME_PATTERN, 3).try_cast("int")
    minute = F.regexp_extract(r, VENDOR_TIME_PATTERN, 4).try_cast("int")
    pm = F.regexp_extract(r, VENDOR_TIME_PATTERN, 5) == "PM"
    hour = F.pmod(h12, F.lit(12)) + F.when(pm, 12).otherwise(0)
    ok = r.rlike(VENDOR_TIME_PATTERN) & (month > 0) & h12.between(1, 12) & day.between(1, 31)
    ts = F.try_make_timestamp(F.lit(year), month, day, hour, minute,
                              F.lit(0).cast("decimal(8,6)"), F.lit(tz))
    return F.when(ok, ts)


def extract_quotes(payloads: DataFrame) -> DataFrame:
    """``fetch_id, symbol, price, raw_time`` for every stored response."""
    return payloads.select("fetch_id", "symbol", quote_price("payload").alias("price"),
                           quote_raw_time("payload").alias("raw_time"))


def normalize_quote_times(payloads: DataFrame, year: int = 2026, tz: str = EXCHANGE_TZ) -> DataFrame:
    """``fetch_id, raw_time, ts``: vendor quote times as instants."""
    q = extract_quotes(payloads)
    return q.select("fetch_id", "raw_time", vendor_time("raw_time", year, tz).alias("ts"))


def decoded_quotes(payloads: DataFrame, year: int = 2026, tz: str = EXCHANGE_TZ) -> DataFrame:
    """Responses with price, raw time, quote instant and a decode outcome."""
    p = F.col("payload")
    price = quote_price(p)
    raw = quote_raw_time(p)
    ts = vendor_time(raw, year, tz)
    outcome = (F.when(p.isNull() | (p == ""), F.lit("empty"))
               .when(F.size(payload_fields(p)) < 9, F.lit("short"))
               .when(price.isNull(), F.lit("bad_price"))
               .when(ts.isNull(), F.lit("bad_time"))
               .otherwise(F.lit("ok")))
    return payloads.select("fetch_id", "symbol", "fetched_at", "payload",
                           price.alias("price"), raw.alias("raw_time"), ts.alias("ts"),
                           outcome.alias("outcome"))


def latest_vendor_quotes(payloads: DataFrame, year: int = 2026, tz: str = EXCHANGE_TZ) -> DataFrame:
    """Latest decodable quote per requested symbol (greatest ``fetched_at``, then
    ``fetch_id``). Picking the latest is a hash aggregation keyed by symbol with
    map-side combining, so a symbol with most of the fetches stays cheap."""
    q = decoded_quotes(payloads, year, tz).where(F.col("price").isNotNull() & F.col("ts").isNotNull())
    key = order_key("fetched_at", "fetch_id")
    return q.groupBy("symbol").agg(
        F.max_by("price", key).alias("price"), F.max_by("ts", key).alias("ts"),
        F.max_by("fetched_at", key).alias("fetched_at"), F.max_by("fetch_id", key).alias("fetch_id"))


def payload_quality_report(payloads: DataFrame, year: int = 2026, tz: str = EXCHANGE_TZ) -> DataFrame:
    """Responses per exchange date of fetch and decode outcome."""
    q = decoded_quotes(payloads, year, tz)
    return q.groupBy(exchange_date("fetched_at", tz).alias("day"), "outcome").agg(
        F.count(F.lit(1)).alias("payloads"))


def message_time(ts, tz: str = EXCHANGE_TZ) -> Column:
    """Instant -> exchange wall time text ``y-M-d H:mm:ss`` (month, day and hour
    unpadded), the producer's message format."""
    return F.date_format(exchange_wall(ts, tz), MESSAGE_TIME_FORMAT)


def quote_messages(payloads: DataFrame, year: int = 2026, tz: str = EXCHANGE_TZ):
    """Producer messages from single-symbol responses.

    Returns ``(messages, quarantine)``: messages ``fetch_id, key, value`` with
    ``value = symbol TAB price-as-written TAB wall time``; quarantine
    ``fetch_id, symbol, reason`` for responses without a price or quote time.
    """
    q = decoded_quotes(payloads, year, tz)
    ok = F.col("price").isNotNull() & F.col("ts").isNotNull()
    price_text = F.trim(F.get(payload_fields("payload"), 1))
    messages = q.where(ok).select(
        "fetch_id", F.col("symbol").alias("key"),
        F.concat_ws("\t", "symbol", price_text, message_time("ts", tz)).alias("value"))
    quarantine = q.where(~ok).select("fetch_id", "symbol", "outcome").withColumnRenamed(
        "outcome", "reason")
    return messages, quarantine


def explode_quote_batches(batches: DataFrame) -> DataFrame:
    """``batch_id, pos, symbol, code, price, line``: one row per requested symbol,
    paired with response line ``pos`` (a trailing empty line counts)."""
    e = batches.select("batch_id", "payload", F.posexplode("symbols").alias("pos", "symbol"))
    line = F.get(F.split("payload", "\n", -1), F.col("pos"))
    between = r"^[^,]*,([^,]*),"
    price_text = F.when(line.rlike(between), F.trim(F.regexp_extract(line, between, 1)))
    return e.select(
        "batch_id", F.col("pos").cast("int").alias("pos"), "symbol",
        F.when(F.col("symbol").isNotNull(), F.concat(F.lit("gb_"), F.lower("symbol"))).alias("code"),
        plain_decimal(price_text).alias("price"),
        price_text.alias("price_text"),
        line.alias("line"))


def batch_quote_messages(batches: DataFrame):
    """Two-field producer messages ``symbol TAB price`` from multi-symbol responses.

    Returns ``(messages, quarantine)``: messages ``batch_id, pos, key, value``;
    quarantine ``batch_id, pos, symbol, reason`` for entries without a line, a
    symbol or a price.
    """
    e = explode_quote_batches(batches)
    reason = (F.when(F.col("line").isNull(), F.lit("no_line"))
              .when(F.col("symbol").isNull(), F.lit("no_symbol"))
              .when(F.col("price").isNull(), F.lit("no_price")))
    e = e.withColumn("reason", reason)
    messages = e.where(F.col("reason").isNull()).select(
        "batch_id", "pos", F.col("symbol").alias("key"),
        F.concat_ws("\t", "symbol", "price_text").alias("value"))
    quarantine = e.where(F.col("reason").isNotNull()).select("batch_id", "pos", "symbol", "reason")
    return messages, quarantine


EXTRACT_QUOTES_SQL = r"""
WITH f AS (SELECT fetch_id, symbol, payload, string_split(payload, ',') AS a FROM quote_payloads)
SELECT fetch_id, symbol,
       CASE WHEN regexp_matches(trim(a[2], ' '), '^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
            THEN CAST(trim(a[2], ' ') AS DOUBLE) END AS price,
       CASE WHEN len(a) >= 9 THEN trim(a[len(a) - 8], ' ') END AS raw_time
FROM f
"""

EXPLODE_QUOTE_BATCHES_SQL = r"""
WITH e AS (
  SELECT batch_id, payload, CAST(g.i - 1 AS INTEGER) AS pos, symbols[g.i] AS symbol
  FROM quote_batches, LATERAL (SELECT unnest(range(1, len(symbols) + 1)) AS i) g
), l AS (
  SELECT *, string_split(payload, chr(10))[pos + 1] AS line,
         len(string_split(payload, chr(10))) AS nlines FROM e
), p AS (
  SELECT *, CASE WHEN pos < nlines AND regexp_matches(line, '^[^,]*,[^,]*,')
                 THEN trim(regexp_extract(line, '^[^,]*,([^,]*),', 1), ' ') END AS price_text FROM l
)
SELECT batch_id, pos, symbol, CASE WHEN symbol IS NOT NULL THEN 'gb_' || lower(symbol) END AS code,
       CASE WHEN regexp_matches(price_text, '^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
            THEN CAST(price_text AS DOUBLE) END AS price
FROM p
"""

NORMALIZE_QUOTE_TIMES_SQL = r"""
WITH f AS (SELECT fetch_id, string_split(payload, ',') AS a FROM quote_payloads),
r AS (SELECT fetch_id, CASE WHEN len(a) >= 9 THEN trim(a[len(a) - 8], ' ') END AS raw_time FROM f),
m AS (SELECT fetch_id, raw_time,
             regexp_extract(raw_time, '^([A-Za-z]{3}) +([0-9]{1,2}) +([0-9]{1,2}):([0-9]{2})(AM|PM)( |$)',
                            ['mon', 'd', 'h', 'mi', 'ap', 'z']) AS p FROM r),
n AS (SELECT fetch_id, raw_time,
             list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'],
                           lower(p.mon)) AS mo,
             TRY_CAST(p.d AS INTEGER) AS d, TRY_CAST(p.h AS INTEGER) AS h,
             TRY_CAST(p.mi AS INTEGER) AS mi, p.ap AS ap FROM m)
SELECT fetch_id, raw_time,
       CASE WHEN mo IS NOT NULL AND h BETWEEN 1 AND 12 AND d BETWEEN 1 AND 31 THEN
         timezone('America/New_York',
           try_strptime(printf('2026-%d-%d %d:%d', mo, d, h % 12 + CASE WHEN ap = 'PM' THEN 12 ELSE 0 END, mi),
                        '%Y-%m-%d %H:%M')) END AS ts
FROM n
"""

LATEST_VENDOR_QUOTES_SQL = """
WITH n AS (""" + NORMALIZE_QUOTE_TIMES_SQL + """),
e AS (""" + EXTRACT_QUOTES_SQL + """),
q AS (SELECT p.fetch_id, p.symbol, p.fetched_at, e.price, n.ts
      FROM quote_payloads p JOIN e USING (fetch_id) JOIN n USING (fetch_id)
      WHERE e.price IS NOT NULL AND n.ts IS NOT NULL)
SELECT symbol, arg_max(price, (fetched_at, fetch_id)) AS price, arg_max(ts, (fetched_at, fetch_id)) AS ts,
       max(fetched_at) AS fetched_at, arg_max(fetch_id, (fetched_at, fetch_id)) AS fetch_id
FROM q GROUP BY symbol
"""

PAYLOAD_QUALITY_REPORT_SQL = """
WITH n AS (""" + NORMALIZE_QUOTE_TIMES_SQL + """),
e AS (""" + EXTRACT_QUOTES_SQL + """),
q AS (SELECT CAST(timezone('America/New_York', p.fetched_at) AS DATE) AS day,
             CASE WHEN p.payload IS NULL OR p.payload = '' THEN 'empty'
                  WHEN len(string_split(p.payload, ',')) < 9 THEN 'short'
                  WHEN e.price IS NULL THEN 'bad_price'
                  WHEN n.ts IS NULL THEN 'bad_time' ELSE 'ok' END AS outcome
      FROM quote_payloads p JOIN e USING (fetch_id) JOIN n USING (fetch_id))
SELECT day, outcome, count(*) AS payloads FROM q GROUP BY day, outcome
"""


TICK_PRODUCER_MESSAGES_SQL = """
WITH n AS (""" + NORMALIZE_QUOTE_TIMES_SQL + """),
e AS (""" + EXTRACT_QUOTES_SQL + """)
SELECT p.fetch_id, p.symbol AS key,
       p.symbol || chr(9) || trim(string_split(p.payload, ',')[2], ' ') || chr(9)
         || strftime(timezone('America/New_York', n.ts), '%Y-%-m-%-d %-H:%M:%S') AS value
FROM quote_payloads p JOIN e USING (fetch_id) JOIN n USING (fetch_id)
WHERE e.price IS NOT NULL AND n.ts IS NOT NULL
"""

BATCH_PRODUCER_MESSAGES_SQL = r"""
WITH e AS (
  SELECT batch_id, payload, CAST(g.i - 1 AS INTEGER) AS pos, symbols[g.i] AS symbol
  FROM quote_batches, LATERAL (SELECT unnest(range(1, len(symbols) + 1)) AS i) g
), l AS (
  SELECT *, string_split(payload, chr(10))[pos + 1] AS line,
         len(string_split(payload, chr(10))) AS nlines FROM e
), p AS (
  SELECT *, CASE WHEN pos < nlines AND regexp_matches(line, '^[^,]*,[^,]*,')
                 THEN trim(regexp_extract(line, '^[^,]*,([^,]*),', 1), ' ') END AS price_text FROM l
)
SELECT batch_id, pos, symbol AS key, symbol || chr(9) || price_text AS value
FROM p
WHERE symbol IS NOT NULL AND regexp_matches(price_text, '^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
"""
