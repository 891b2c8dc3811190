"""Each query over the stored tables equals its DuckDB reference SQL."""

import datetime as dt
import decimal
import math
import os

import duckdb
import pytest

from bourse.operators import bars, decode, growth, history, quotes, restate, rolling, splits, statistics, summary, ticks
from bourse.plans import catalog
from bourse.sources import messages

TABLES = ["tick_archive", "tick_feed", "quote_payloads", "quote_batches", "daily_series_docs",
          "daily_bars", "intraday_bars", "stat_writes", "watchlist", "events"]

CASES = {
    "decode_ticks": decode.DECODE_TICKS_SQL,
    "quarantine_tick_messages": decode.QUARANTINE_TICK_MESSAGES_SQL,
    "extract_quotes": quotes.EXTRACT_QUOTES_SQL,
    "normalize_quote_times": quotes.NORMALIZE_QUOTE_TIMES_SQL,
    "explode_quote_batches": quotes.EXPLODE_QUOTE_BATCHES_SQL,
    "latest_vendor_quotes": quotes.LATEST_VENDOR_QUOTES_SQL,
    "payload_quality_report": quotes.PAYLOAD_QUALITY_REPORT_SQL,
    "flatten_daily_json": history.FLATTEN_DAILY_JSON_SQL,
    "with_business_days": growth.WITH_BUSINESS_DAYS_SQL,
    "daily_growth": growth.DAILY_GROWTH_SQL,
    "growth_report": growth.GROWTH_REPORT_SQL,
    "top_movers_daily": growth.TOP_MOVERS_DAILY_SQL,
    "events_growth_report": growth.EVENTS_GROWTH_REPORT_SQL,
    "price_series": growth.PRICE_SERIES_SQL,
    "split_adjusted_bars": splits.SPLIT_ADJUSTED_BARS_SQL,
    "validate_daily_bars": bars.VALIDATE_DAILY_BARS_SQL,
    "latest_bars": bars.LATEST_BARS_SQL,
    "latest_intraday_bars": bars.LATEST_INTRADAY_BARS_SQL,
    "hourly_bars_from_minutes": bars.HOURLY_BARS_FROM_MINUTES_SQL,
    "daily_bars_from_ticks": bars.DAILY_BARS_FROM_TICKS_SQL,
    "minute_bars_from_ticks": bars.MINUTE_BARS_FROM_TICKS_SQL,
    "price_stats": summary.PRICE_STATS_SQL,
    "open_close": summary.OPEN_CLOSE_SQL,
    "quote_summary": summary.QUOTE_SUMMARY_SQL,
    "watchlist_stats": summary.WATCHLIST_STATS_SQL,
    "session_summary_daily": summary.SESSION_SUMMARY_DAILY_SQL,
    "watchlist_coverage": summary.WATCHLIST_COVERAGE_SQL,
    "late_tick_report": summary.LATE_TICK_REPORT_SQL,
    "dedupe_ticks": ticks.DEDUPE_TICKS_SQL,
    "fresh_ticks": ticks.FRESH_TICKS_SQL,
    "fresh_ticks_after_close": ticks.FRESH_TICKS_AFTER_CLOSE_SQL,
    "flag_market_session": ticks.FLAG_MARKET_SESSION_SQL,
    "with_exchange_time": ticks.WITH_EXCHANGE_TIME_SQL,
    "with_time_keys": ticks.WITH_TIME_KEYS_SQL,
    "rolling_stats": rolling.ROLLING_STATS_SQL,
    "rolling_stats_session": rolling.ROLLING_STATS_SESSION_SQL,
    "events_rolling_stats": rolling.EVENTS_ROLLING_STATS_SQL,
    "restate_late_stats_job": restate.RESTATE_LATE_STATS_SQL,
    "stats_upsert_job": statistics.LATEST_WRITES_SQL,
    "price_trace": statistics.PRICE_TRACE_SQL,
    "change_trace": statistics.CHANGE_TRACE_SQL,
    "latest_quote_per_symbol": statistics.LATEST_QUOTE_PER_SYMBOL_SQL,
    "validate_stat_writes": statistics.VALIDATE_STAT_WRITES_SQL,
    "daily_history_import_job": history.IMPORT_DAILY_HISTORY_SQL,
    "history_growth_report": history.HISTORY_GROWTH_REPORT_SQL,
    "history_reconcile": history.HISTORY_RECONCILE_SQL,
    "tick_producer_job": quotes.TICK_PRODUCER_MESSAGES_SQL,
    "batch_tick_producer_job": quotes.BATCH_PRODUCER_MESSAGES_SQL,
    "publish_ticks": messages.PUBLISH_TICKS_SQL,
}


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    return v


def folders(root):
    return [os.path.join(root, d) for d in ("sf0.001", "odd") if os.path.isdir(os.path.join(root, d))]


@pytest.fixture(scope="module")
def duck(data_dir):
    cons = {}
    for base in folders(data_dir):
        con = duckdb.connect()
        con.execute("SET TimeZone='UTC'")
        for t in TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{base}/{t}.parquet'")
        cons[base] = con
    return cons


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, duck, name):
    for base, con in duck.items():
        df = getattr(catalog, name)(spark, base)
        cols = df.columns
        got = sorted((tuple(norm(r[c]) for c in cols) for r in df.collect()), key=repr)
        res = con.execute(CASES[name])
        names = [d[0] for d in res.description]
        want = sorted((tuple(norm(r[names.index(c)]) for c in cols) for r in res.fetchall()), key=repr)
        assert got == want, (name, base)
