"""Named queries over the stored tables under a base folder.

Each function takes ``(spark, base)``, reads the tables it needs from
``<base>/<table>.parquet`` and returns a DataFrame; nothing is collected.
The session time zone is pinned to UTC first (see :mod:`bourse.session`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.operators import bars as bars_ops
from bourse.operators import growth as growth_ops
from bourse.operators import rolling as rolling_ops
from bourse.operators import splits as split_ops
from bourse.operators import summary as summary_ops
from bourse.operators import ticks as tick_ops
from bourse.session import use_utc
from bourse.sources.tables import read_table

# Instants the freshness check is asked about: 10:15 and 18:00 in New York on
# 2026-03-18 (daylight time, UTC-4).
FRESH_AS_OF_IN_SESSION = "2026-03-18 14:15:00"
FRESH_AS_OF_OFF_SESSION = "2026-03-18 22:00:00"


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base, name)


def _ticks(spark, base):
    return _t(spark, base, "tick_archive").select("symbol", "price", "ts", "seq")


# ---- events stand-ins -----------------------------------------------------

def events_growth_report(spark: SparkSession, base: str) -> DataFrame:
    """Growth report over weekday daily bars built from stand-in event ticks."""
    ticks = tick_ops.events_as_ticks(_t(spark, base, "events"))
    daily = bars_ops.events_daily_bars(ticks)
    return growth_ops.growth_report(daily, clean=False)


def events_rolling_stats(spark: SparkSession, base: str) -> DataFrame:
    """20-minute sliding quote summaries over stand-in event ticks."""
    ticks = tick_ops.events_as_ticks(_t(spark, base, "events"))
    out = rolling_ops.rolling_stats(ticks, price_ties=True)
    return out.withColumn("time", F.col("time").cast("timestamp_ntz"))


# ---- daily bars -------------------------------------------------------------

def with_business_days(spark, base):
    """Each bar with its day and the next and previous business day (weekday rule, no holidays)."""
    return growth_ops.with_business_days(_t(spark, base, "daily_bars"))


def daily_growth(spark, base):
    """Uncapped growth of each close against the previous business day's close."""
    return growth_ops.daily_growth(_t(spark, base, "daily_bars"))


def growth_report(spark, base):
    """The daily growth report: growth capped below 100%, the close, and the chart color."""
    return growth_ops.growth_report(_t(spark, base, "daily_bars"))


def top_movers_daily(spark, base):
    """Per trading day, the five largest capped rises and the five largest falls."""
    return growth_ops.top_movers_daily(growth_ops.growth_report(_t(spark, base, "daily_bars")))


def validate_daily_bars(spark, base):
    """Bars the growth job cannot trust, one row per key and problem with the rows showing
    it, as written to a quarantine table."""
    from bourse.plans.jobs import quarantine_daily_bars_job
    from bourse.session import fresh_dir
    return quarantine_daily_bars_job(spark, _t(spark, base, "daily_bars"), fresh_dir(spark, "bar-problems"))


def latest_bars(spark, base):
    """Each symbol's nine latest trading days with their open."""
    return bars_ops.latest_bars(_t(spark, base, "daily_bars"))


def price_series(spark, base):
    """Bars narrowed to symbol, date and the close."""
    return tick_ops.price_series(_t(spark, base, "daily_bars"), "close")


def split_adjusted_bars(spark, base):
    """Daily bars with stock splits taken out of prices and volumes."""
    return split_ops.split_adjusted_bars(_t(spark, base, "daily_bars"))


# ---- intraday bars ----------------------------------------------------------

def latest_intraday_bars(spark, base):
    """Each symbol's nine latest bars per bar length with their open."""
    return bars_ops.latest_intraday_bars(_t(spark, base, "intraday_bars"))


def hourly_bars_from_minutes(spark, base):
    """One-minute vendor bars rolled up into hourly bars labelled by their end."""
    return bars_ops.hourly_bars_from_minutes(_t(spark, base, "intraday_bars"))


# ---- stored ticks -------------------------------------------------------------

def daily_bars_from_ticks(spark, base):
    """Daily OHLC and tick-count bars per symbol and exchange weekday from stored ticks."""
    return bars_ops.daily_bars_from_ticks(_ticks(spark, base))


def minute_bars_from_ticks(spark, base):
    """One-minute OHLC and tick-count bars per symbol from stored ticks."""
    return bars_ops.minute_bars_from_ticks(_ticks(spark, base))


def price_stats(spark, base):
    """Lowest, highest and mean tick price per symbol; repeated ticks count."""
    return summary_ops.price_stats(_ticks(spark, base))


def open_close(spark, base):
    """First and last tick price per symbol by time and delivery offset."""
    return summary_ops.open_close(_ticks(spark, base))


def quote_summary(spark, base):
    """Open, low, high, close, cent-rounded mean and percent change per symbol."""
    return summary_ops.quote_summary(_ticks(spark, base))


def watchlist_stats(spark, base):
    """Quote summaries of the watchlist symbols only."""
    return summary_ops.watchlist_stats(_ticks(spark, base), _t(spark, base, "watchlist"))


def session_summary_daily(spark, base):
    """Per symbol and exchange date, the quote summary of ticks inside trading hours."""
    return summary_ops.session_summary_daily(_ticks(spark, base))


def watchlist_coverage(spark, base):
    """Per watchlist symbol, the number of priced ticks and the first and last tick time."""
    return summary_ops.watchlist_coverage(_t(spark, base, "watchlist"), _ticks(spark, base))


def late_tick_report(spark, base):
    """Per symbol and exchange date, ticks, late ticks and the longest delivery delay."""
    return summary_ops.late_tick_report(_t(spark, base, "tick_archive"))


def dedupe_ticks(spark, base):
    """Stored ticks with redelivered copies removed, one row per delivery offset, as
    written to a new table."""
    from bourse.plans.jobs import dedupe_ticks_job
    from bourse.session import fresh_dir
    return dedupe_ticks_job(spark, _t(spark, base, "tick_archive"), fresh_dir(spark, "ticks"))


def fresh_ticks(spark, base):
    """Ticks still held at 10:15 New York on 2026-03-18: at most 20 minutes old."""
    ticks = _ticks(spark, base)
    return tick_ops.fresh_ticks(ticks, FRESH_AS_OF_IN_SESSION)


def fresh_ticks_after_close(spark, base):
    """Ticks still held at 18:00 New York on 2026-03-18: every tick up to then."""
    return tick_ops.fresh_ticks(_ticks(spark, base), FRESH_AS_OF_OFF_SESSION)


def flag_market_session(spark, base):
    """Each tick flagged as inside or outside trading hours."""
    return tick_ops.flag_market_session(_ticks(spark, base))


def with_exchange_time(spark, base):
    """Each tick with exchange wall time, its hour and an unpadded clock label."""
    return tick_ops.with_exchange_time(_ticks(spark, base))


def with_time_keys(spark, base):
    """Each tick with its minute and whole epoch seconds."""
    return tick_ops.with_time_keys(_ticks(spark, base))


def rolling_stats(spark, base):
    """Quote summaries over 20-minute windows sliding by one minute."""
    return rolling_ops.rolling_stats(_ticks(spark, base))


def rolling_stats_session(spark, base):
    """Trading-hours statistics every minute: 20-minute windows in session, accumulating from the last close outside it."""
    return rolling_ops.rolling_stats_session(_ticks(spark, base))


def restate_late_stats_job(spark, base):
    """Statistics of the minutes that lacked ticks when the live job wrote them, corrected in a statistics table."""
    from bourse.plans.jobs import restate_late_stats_job as job
    from bourse.session import fresh_dir
    return job(spark, _t(spark, base, "tick_archive"), _t(spark, base, "watchlist"), fresh_dir(spark, "quote-stats"),
               fresh_dir(spark, "restated"))


# ---- tick messages ------------------------------------------------------------

def decode_ticks(spark, base):
    """Raw tick messages decoded into typed ticks, with a reason for each undecodable message."""
    from bourse.operators.decode import decode_ticks as op
    return op(_t(spark, base, "tick_feed"))


def quarantine_tick_messages(spark, base):
    """Undecodable tick messages, once per offset, with their text and reason."""
    from bourse.operators.decode import quarantine_tick_messages as op
    return op(_t(spark, base, "tick_feed"))


def publish_ticks(spark, base):
    """Encode stored ticks as keyed messages, write them to a message sink in the
    shared folder and return what was written."""
    from bourse.plans.jobs import publish_ticks_job
    from bourse.session import fresh_dir
    sink = fresh_dir(spark, "tick-messages")
    publish_ticks_job(spark, _t(spark, base, "tick_archive"), sink, fresh_dir(spark, "rejected-ticks"))
    return spark.read.parquet(sink).select("seq", "key", "value")


# ---- vendor quotes ------------------------------------------------------------

YEAR = 2026  # year of the vendor quote times in these tables


def extract_quotes(spark, base):
    """Last price and raw quote time taken from stored single-symbol vendor responses."""
    from bourse.operators.quotes import extract_quotes as op
    return op(_t(spark, base, "quote_payloads"))


def normalize_quote_times(spark, base):
    """Vendor quote times turned into instants."""
    from bourse.operators.quotes import normalize_quote_times as op
    return op(_t(spark, base, "quote_payloads"), YEAR)


def explode_quote_batches(spark, base):
    """Multi-symbol vendor responses paired line by line with the requested symbols."""
    from bourse.operators.quotes import explode_quote_batches as op
    return op(_t(spark, base, "quote_batches")).select("batch_id", "pos", "symbol", "code", "price")


def latest_vendor_quotes(spark, base):
    """Latest decodable vendor quote per requested symbol."""
    from bourse.operators.quotes import latest_vendor_quotes as op
    return op(_t(spark, base, "quote_payloads"), YEAR)


def payload_quality_report(spark, base):
    """Vendor responses per exchange date and decoding outcome."""
    from bourse.operators.quotes import payload_quality_report as op
    return op(_t(spark, base, "quote_payloads"), YEAR)


def tick_producer_job(spark, base):
    """Keyed tick messages from single-symbol vendor responses, undecodable ones quarantined."""
    from bourse.plans.jobs import tick_producer_job as job
    from bourse.session import fresh_dir
    sink, quarantine = fresh_dir(spark, "quote-messages"), fresh_dir(spark, "quote-quarantine")
    job(spark, _t(spark, base, "quote_payloads"), sink, quarantine, YEAR)
    return spark.read.parquet(sink).select("fetch_id", "key", "value")


def batch_tick_producer_job(spark, base):
    """Keyed price messages from multi-symbol vendor responses, unpaired entries quarantined."""
    from bourse.plans.jobs import batch_tick_producer_job as job
    from bourse.session import fresh_dir
    sink, quarantine = fresh_dir(spark, "batch-messages"), fresh_dir(spark, "batch-quarantine")
    job(spark, _t(spark, base, "quote_batches"), sink, quarantine)
    return spark.read.parquet(sink).select("batch_id", "pos", "key", "value")


# ---- daily history documents -------------------------------------------------

def flatten_daily_json(spark, base):
    """Daily history documents flattened to one row per document and day."""
    from bourse.operators.history import flatten_daily_json as op
    return op(_t(spark, base, "daily_series_docs"))


def daily_history_import_job(spark, base):
    """The daily bar table imported from history documents, unusable documents quarantined."""
    from bourse.plans.jobs import daily_history_import_job as job
    from bourse.session import fresh_dir
    bars, quarantine = fresh_dir(spark, "history-bars"), fresh_dir(spark, "history-quarantine")
    return job(spark, _t(spark, base, "daily_series_docs"), bars, quarantine)


def history_growth_report(spark, base):
    """The growth report over daily history imported from documents."""
    from bourse.operators.history import import_daily_history
    bars = import_daily_history(_t(spark, base, "daily_series_docs"))
    return growth_ops.growth_report(bars, clean=False)


def history_reconcile(spark, base):
    """Days where a bar's close and the imported history close disagree."""
    from bourse.operators.history import import_daily_history
    hist = import_daily_history(_t(spark, base, "daily_series_docs"))
    return growth_ops.history_reconcile(_t(spark, base, "daily_bars"), hist)


# ---- quote statistics table -----------------------------------------------------

CHART_SYMBOL = "ZQX"  # the symbol the chart queries show for these tables


def _writes(spark, base):
    return _t(spark, base, "stat_writes")


def _stats(spark, base):
    from bourse.operators.statistics import latest_writes
    return latest_writes(_writes(spark, base))


def stats_upsert_job(spark, base):
    """The keyed statistics table after applying the whole write log."""
    from bourse.plans.jobs import stats_upsert_job as job
    from bourse.session import fresh_dir
    return job(spark, _writes(spark, base), fresh_dir(spark, "quote-stats"), reset=True)


def price_trace(spark, base):
    """The chart symbol's stored statistics, rounded, in time order."""
    from bourse.operators.statistics import price_trace as op
    return op(_stats(spark, base), CHART_SYMBOL)


def change_trace(spark, base):
    """The chart symbol's percent change per stored minute with its color."""
    from bourse.operators.statistics import change_trace as op
    return op(_stats(spark, base), CHART_SYMBOL)


def quote_board(spark, base):
    """The fixed-width text board of the stored statistics, one line per symbol and minute."""
    from bourse.operators.statistics import quote_board as op
    return op(_stats(spark, base))


def latest_quote_per_symbol(spark, base):
    """Each symbol's latest stored statistics row."""
    from bourse.operators.statistics import latest_quote_per_symbol as op
    return op(_stats(spark, base))


def validate_stat_writes(spark, base):
    """Statistics writes breaking the statistics' laws, superseded or outside trading hours."""
    from bourse.operators.statistics import validate_stat_writes as op
    return op(_writes(spark, base))
