"""Quote statistics on the host clock: every trigger, per symbol, the summary
of all held ticks, stamped with the current minute.

This is the simplest live mode, with no event time and no watermark. While the
exchange clock of *now* is inside trading hours, ticks older than ``max_age``
(by processing time) are evicted; outside trading hours nothing is evicted.
State per symbol is minute partials, so it stays bounded by the minutes held,
not by the ticks, and eviction works at whole minutes: a minute is dropped
once its end is ``max_age`` or more before now. Quiet symbols keep reporting
through processing-time timeouts. Results depend on when the job runs.
"""

from __future__ import annotations

import json
import time
import warnings
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from bourse.functions.clock import SESSION_CLOSE, SESSION_OPEN
from bourse.functions.ticks import SUM_SCALE, SUMMARY_COLUMNS
from bourse.operators.summary import quote_summary
from bourse.operators.ticks import fresh_ticks
from bourse.session import EXCHANGE_TZ, ship_package
from bourse.streaming.jobs import run
from bourse.streaming.session_stats import MINUTE_US, OUT_COLUMNS, OUTPUT_SCHEMA, ExchangeClock, merge_partials

STATE_SCHEMA = "blob string"
_QUANT = Decimal(1).scaleb(-SUM_SCALE)

# Arrow batches of groups that emit nothing are empty frames; pandas warns when
# they are concatenated, which is expected here.
warnings.filterwarnings("ignore", message="The behavior of DataFrame concatenation with empty",
                        category=FutureWarning)


def _unscaled(price: float) -> int:
    return int(Decimal(repr(float(price))).quantize(_QUANT, rounding=ROUND_HALF_UP).scaleb(SUM_SCALE))


def _units(prices: np.ndarray) -> list:
    """Exact price units at ``SUM_SCALE`` decimals. ``rint(p * 10^scale)`` is
    exact while the scaled value is well inside the double's integer range and
    the price has at most ``SUM_SCALE`` decimals; other prices take the decimal
    path."""
    scaled = prices * float(10 ** SUM_SCALE)
    rounded = np.rint(scaled)
    fast = (np.abs(scaled) < 1e14) & (np.abs(scaled - rounded) < 1e-6)
    out = rounded.astype(np.int64).tolist()
    for i in np.flatnonzero(~fast).tolist():
        out[i] = _unscaled(prices[i])
    return out


def fold_ticks(parts: dict, pdf: pd.DataFrame) -> None:
    """Fold a batch of ticks (``ts_us, seq, price``) into minute partials, one
    vectorised group-by per batch, so a symbol with a very high tick rate costs
    pandas work per tick and Python work per minute."""
    if pdf.empty:
        return
    d = pd.DataFrame({"ts": pdf["ts_us"].to_numpy(np.int64), "seq": pdf["seq"].to_numpy(np.int64),
                      "p": pdf["price"].to_numpy(np.float64)})
    d = d.sort_values(["ts", "seq"], kind="mergesort")
    d["m"] = (d["ts"] // MINUTE_US + 1) * MINUTE_US
    d["u"] = pd.Series(_units(d["p"].to_numpy()), index=d.index, dtype=object)
    g = d.groupby("m", sort=False).agg(
        ots=("ts", "first"), oseq=("seq", "first"), open=("p", "first"),
        cts=("ts", "last"), cseq=("seq", "last"), close=("p", "last"),
        lo=("p", "min"), hi=("p", "max"), tot=("u", "sum"), n=("p", "size"))
    for m, r in zip(g.index.tolist(), g.itertuples(index=False)):
        part = [[int(r.ots), int(r.oseq)], float(r.open), [int(r.cts), int(r.cseq)], float(r.close),
                float(r.lo), float(r.hi), int(r.tot), int(r.n)]
        parts[int(m)] = merge_partials(parts.get(int(m)), part)


def _wallclock_fn(max_age_s: int, every_s: int, open_: str, close: str, tz: str):
    cal = ExchangeClock(open_, close, tz)
    scale = 10 ** SUM_SCALE

    def fn(key, pdfs, state):
        symbol = key[0]
        parts = {int(k): v for k, v in json.loads(state.get[0]).items()} if state.exists else {}
        for pdf in pdfs:
            fold_ticks(parts, pdf)
        now_ms = state.getCurrentProcessingTimeMs() or int(time.time() * 1000)
        now_us = now_ms * 1000
        inside = cal.in_session(now_us)
        if inside:
            cutoff = now_us - max_age_s * 1_000_000
            parts = {m: v for m, v in parts.items() if m > cutoff}
        state.update((json.dumps({str(m): v for m, v in parts.items()}),))
        state.setTimeoutDuration(every_s * 1000)
        if not parts:
            return
        p = None
        for v in parts.values():
            p = merge_partials(p, v)
        _, open_p, _, close_p, lo_p, hi_p, total, n = p
        units = (2 * abs(total) * 100 + n * scale) // (2 * n * scale)
        yield pd.DataFrame([{
            "symbol": symbol, "time_us": (now_us // MINUTE_US) * MINUTE_US, "open": open_p,
            "min": lo_p, "max": hi_p, "close": close_p,
            "mean": (units if total >= 0 else -units) / 100,
            "per": (close_p / open_p - 1.0) * 100.0 if open_p != 0 else None,
        }], columns=OUT_COLUMNS)

    return fn


def wallclock_stats_stream(ticks: DataFrame, max_age_s: int = 1200, every_s: int = 60,
                           open_: str = SESSION_OPEN, close: str = SESSION_CLOSE,
                           tz: str = EXCHANGE_TZ) -> DataFrame:
    """Per trigger and symbol, statistics of the held ticks stamped with the
    current minute (append mode: one row per symbol per trigger)."""
    t = (ticks.where(F.col("price").isNotNull())
         .select("symbol", "price", "seq", F.unix_micros("ts").alias("ts_us")))
    ship_package(ticks.sparkSession)
    rows = t.groupBy("symbol").applyInPandasWithState(
        _wallclock_fn(max_age_s, every_s, open_, close, tz), OUTPUT_SCHEMA, STATE_SCHEMA,
        "append", GroupStateTimeout.ProcessingTimeTimeout)
    return rows.select("symbol", F.timestamp_micros("time_us").alias("time"),
                       "open", "min", "max", "close", "mean", "per")


def wallclock_stats_at(ticks: DataFrame, now: datetime | str, sink: str, checkpoint: str,
                       max_age_s: int = 1200, trigger: dict | None = None, tz: str = EXCHANGE_TZ):
    """The same statistics for a clock that stands at ``now``, kept up to date in ``sink``.

    ``ticks`` is a stream in which each tick occurs once. As the clock is fixed, so is which
    ticks are held, to the microsecond, and batch boundaries make no difference.
    """
    held = fresh_ticks(ticks, now, max_age_s, tz=tz)
    minute = F.date_trunc("minute", F.lit(now).cast("timestamp"))
    stats = quote_summary(held).withColumn("time", minute).select("symbol", "time", *SUMMARY_COLUMNS)

    def replace(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(sink)

    return run(stats.writeStream.outputMode("complete").foreachBatch(replace).option("checkpointLocation", checkpoint), trigger)
