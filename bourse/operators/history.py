"""Daily history documents (JSON) flattened into daily bars.

A usable document is a JSON object whose ``"Meta Data"`` object holds a string
``"2. Symbol"`` and which has a ``"Time Series (Daily)"`` object. Each series
member named by a valid ``yyyy-MM-dd`` date is a bar; values are numbers written
as strings. Parsing uses Spark's VARIANT type, so documents are read once in the
JVM without a fixed schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bourse.functions.ticks import order_key

# Member names of the vendor's daily-series document.
META_KEY = "Meta Data"
SYMBOL_KEY = "2. Symbol"
SERIES_KEY = "Time Series (Daily)"
FIELD_KEYS = {"open": "1. open", "high": "2. high", "low": "3. low", "close": "4. close",
              "volume": "5. volume"}

DATE_NAME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _path(*keys: str) -> str:
    return "$" + "".join('["' + k.replace('"', '\\"') + '"]' for k in keys)


def _kind(v: Column) -> Column:
    """Variant type name (OBJECT, STRING, ...) or null."""
    return F.regexp_extract(F.schema_of_variant(v), r"^([A-Z]+)", 1)


def parse_documents(docs: DataFrame, meta_key: str = META_KEY, symbol_key: str = SYMBOL_KEY,
                    series_key: str = SERIES_KEY) -> DataFrame:
    """Docs with ``symbol`` (as written), ``series`` (variant) and ``reason``
    (null when usable; else 'unparseable', 'no_meta_symbol' or 'no_series')."""
    v = F.try_parse_json("body")
    d = docs.withColumn("_v", v)
    meta = F.try_variant_get(F.col("_v"), _path(meta_key), "variant")
    sym = F.try_variant_get(F.col("_v"), _path(meta_key, symbol_key), "variant")
    series = F.try_variant_get(F.col("_v"), _path(series_key), "variant")
    reason = (F.when(F.col("_v").isNull() | (_kind(F.col("_v")) != "OBJECT"), F.lit("unparseable"))
              .when(meta.isNull() | (_kind(meta) != "OBJECT") | sym.isNull()
                    | (_kind(sym) != "STRING"), F.lit("no_meta_symbol"))
              .when(series.isNull() | (_kind(series) != "OBJECT"), F.lit("no_series")))
    return d.select("doc_id", "fetched_at",
                    F.try_variant_get(F.col("_v"), _path(meta_key, symbol_key), "string").alias("symbol"),
                    series.alias("series"), reason.alias("reason"))


def flatten_daily_json(docs: DataFrame, meta_key: str = META_KEY, symbol_key: str = SYMBOL_KEY,
                       series_key: str = SERIES_KEY, field_keys: dict | None = None,
                       keep_fetched_at: bool = False) -> DataFrame:
    """One row per usable document and dated series member:
    ``doc_id, symbol, time, open, high, low, close, volume``."""
    keys = dict(FIELD_KEYS, **(field_keys or {}))
    p = parse_documents(docs, meta_key, symbol_key, series_key).where(F.col("reason").isNull())
    members = F.explode(F.try_variant_get(F.col("series"), "$", "map<string,variant>"))
    e = p.select("doc_id", "fetched_at", "symbol", members.alias("name", "day"))
    e = e.where(F.col("name").rlike(DATE_NAME)).withColumn("time", F.try_to_date("name", "yyyy-MM-dd"))
    e = e.where(F.col("time").isNotNull())
    vals = [F.try_variant_get(F.col("day"), _path(keys[c]), "double").alias(c)
            for c in ("open", "high", "low", "close")]
    vol = F.try_variant_get(F.col("day"), _path(keys["volume"]), "bigint").alias("volume")
    extra = ["fetched_at"] if keep_fetched_at else []
    return e.select("doc_id", "symbol", "time", *vals, vol, *extra)


def import_daily_history(docs: DataFrame, **keys) -> DataFrame:
    """Daily bars ``symbol, time, open, high, low, close, volume, doc_id``: one
    row per upper-cased symbol and day, from the document fetched last (ties to
    the larger ``doc_id``). The choice is a hash aggregation over a packed
    ``(fetched_at, doc_id)`` key."""
    flat = flatten_daily_json(docs, keep_fetched_at=True, **keys).withColumn(
        "symbol", F.upper(F.trim("symbol")))
    k = order_key("fetched_at", "doc_id")
    cols = ["open", "high", "low", "close", "volume", "doc_id"]
    out = flat.groupBy("symbol", "time").agg(*[F.max_by(c, k).alias(c) for c in cols])
    return out.select("symbol", "time", "open", "high", "low", "close", "volume", "doc_id")


def unusable_documents(docs: DataFrame, **keys) -> DataFrame:
    """``doc_id, reason`` of documents the import cannot use."""
    return parse_documents(docs, **keys).where(F.col("reason").isNotNull()).select("doc_id", "reason")


# DuckDB reference for flatten_daily_json, using DuckDB's JSON functions.
_FLAT_SQL = r"""
WITH d AS (SELECT doc_id, fetched_at, body FROM daily_series_docs WHERE json_valid(body)),
u AS (SELECT doc_id, fetched_at, body->>'$."Meta Data"."2. Symbol"' AS symbol, body->'$."Time Series (Daily)"' AS series
      FROM d
      WHERE json_type(body) = 'OBJECT' AND json_type(body, '$."Meta Data"') = 'OBJECT'
        AND json_type(body, '$."Meta Data"."2. Symbol"') = 'VARCHAR'
        AND json_type(body, '$."Time Series (Daily)"') = 'OBJECT'),
k AS (SELECT doc_id, fetched_at, symbol, series, unnest(json_keys(series)) AS name FROM u)
SELECT doc_id, fetched_at, symbol, TRY_CAST(name AS DATE) AS time,
       TRY_CAST(json_extract_string(series, '$."' || name || '"."1. open"') AS DOUBLE) AS open,
       TRY_CAST(json_extract_string(series, '$."' || name || '"."2. high"') AS DOUBLE) AS high,
       TRY_CAST(json_extract_string(series, '$."' || name || '"."3. low"') AS DOUBLE) AS low,
       TRY_CAST(json_extract_string(series, '$."' || name || '"."4. close"') AS DOUBLE) AS close,
       TRY_CAST(json_extract_string(series, '$."' || name || '"."5. volume"') AS BIGINT) AS volume
FROM k WHERE regexp_matches(name, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AND TRY_CAST(name AS DATE) IS NOT NULL
"""

FLATTEN_DAILY_JSON_SQL = f"""
SELECT doc_id, symbol, time, open, high, low, close, volume FROM ({_FLAT_SQL})
"""

# The newest document (then the larger doc_id) wins per upper-cased symbol and day.
IMPORT_DAILY_HISTORY_SQL = f"""
SELECT upper(trim(symbol)) AS symbol, time, open, high, low, close, volume, doc_id FROM ({_FLAT_SQL})
QUALIFY row_number() OVER (PARTITION BY upper(trim(symbol)), time ORDER BY fetched_at DESC, doc_id DESC) = 1
"""

HISTORY_GROWTH_REPORT_SQL = f"""
WITH bars AS ({IMPORT_DAILY_HISTORY_SQL}),
g AS (
  SELECT c.symbol, c.time, c.close,
         CASE WHEN isodow(c.time) < 6 THEN c.close / NULLIF(p.close, 0) - 1 END AS g
  FROM bars c
  LEFT JOIN bars p
    ON p.symbol = c.symbol AND isodow(p.time) < 6
   AND p.time = CASE WHEN isodow(c.time) = 1 THEN c.time - 3 ELSE c.time - 1 END
)
SELECT symbol, time, CASE WHEN abs(g) < 1 THEN g END AS growth, close,
       CASE WHEN abs(g) < 1 AND g > 0 THEN 'rgba(23,170,23,0.7)' ELSE 'rgba(170,23,23,0.7)' END AS color
FROM g
"""

HISTORY_RECONCILE_SQL = f"""
WITH rows AS (SELECT DISTINCT * FROM daily_bars),
keys AS (SELECT symbol, time FROM rows GROUP BY symbol, time HAVING count(*) = 1),
b AS (SELECT r.symbol, r.time, r.close AS bar_close FROM rows r JOIN keys USING (symbol, time)
      WHERE r.close IS NOT NULL),
h AS (SELECT symbol, time, close AS doc_close, doc_id FROM ({IMPORT_DAILY_HISTORY_SQL}) WHERE close IS NOT NULL)
SELECT symbol, time, bar_close, doc_close,
       CASE WHEN bar_close <> 0 THEN doc_close / bar_close - 1 END AS rel_diff, doc_id
FROM b JOIN h USING (symbol, time)
WHERE (bar_close <> 0 AND abs(doc_close / bar_close - 1) > 0.005) OR (bar_close = 0 AND doc_close <> 0)
"""
