"""Aggregate expressions over ticks: ordering keys and quote summaries.

A quote summary (open, min, max, close, mean, per) is built in two levels so
that batch and streaming jobs share one definition and so that sliding windows
never re-read raw ticks:

1. ``partial_aggs`` folds ticks into a partial (one row per group), and
2. ``merge_aggs`` folds partials into a coarser partial, and
3. ``finish_summary`` turns a partial into the published columns.

Open and close are chosen by the tick order ``(ts, seq)``. The order is packed
into one ``decimal(38,0)`` (``unix_micros(ts) * 10^20 + seq``) so that
``min_by`` / ``max_by`` keep a fixed-width aggregation buffer and Spark can use
hash aggregation. Packing preserves the order because ``|seq| < 10^20 / 2``.
Where rows sharing ``(ts, seq)`` may carry different prices, pass
``price_ties=True`` to break ties by price as well (ascending for open,
descending for close); that needs a struct key and sort-based aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bourse.functions.numeric import exact_mean, percent_change

SEQ_SPAN = 10 ** 20
# Scale of the exact decimal price sum behind the mean.
SUM_SCALE = 8

PARTIAL_COLUMNS = ["open_key", "open", "close_key", "close", "min", "max", "total", "n"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def order_key(ts, seq, seq_sign: int = 1) -> Column:
    """``(ts, seq)`` packed into one decimal; ``seq_sign=-1`` orders by
    ``(ts, -seq)`` instead, which picks the first-seen tick among equal times
    as the largest."""
    micros = F.unix_micros(_col(ts)).cast("decimal(38,0)")
    s = _col(seq).cast("decimal(38,0)")
    if seq_sign < 0:
        s = -s
    return micros * F.lit(str(SEQ_SPAN)).cast("decimal(38,0)") + s


def decimal_price(price) -> Column:
    return _col(price).cast(f"decimal(38,{SUM_SCALE})")


def partial_aggs(price="price", ts="ts", seq="seq", price_ties: bool = False,
                 close_tie: str = "last") -> list[Column]:
    """Aggregates that fold ticks into one partial row."""
    p = _col(price)
    open_key = order_key(ts, seq)
    close_key = order_key(ts, seq, -1 if close_tie == "first" else 1)
    if price_ties:
        okey = F.struct(open_key.alias("k"), p.alias("p"))
        ckey = F.struct(close_key.alias("k"), p.alias("p"))
        o = F.min(okey)
        c = F.max(ckey)
        return [
            o["k"].alias("open_key"), o["p"].alias("open"),
            c["k"].alias("close_key"), c["p"].alias("close"),
            F.min(p).alias("min"), F.max(p).alias("max"),
            F.sum(decimal_price(p)).alias("total"), F.count(p).alias("n"),
        ]
    return [
        F.min(open_key).alias("open_key"), F.min_by(p, open_key).alias("open"),
        F.max(close_key).alias("close_key"), F.max_by(p, close_key).alias("close"),
        F.min(p).alias("min"), F.max(p).alias("max"),
        F.sum(decimal_price(p)).alias("total"), F.count(p).alias("n"),
    ]


def merge_aggs(price_ties: bool = False) -> list[Column]:
    """Aggregates that fold partial rows into one coarser partial row."""
    if price_ties:
        o = F.min(F.struct(F.col("open_key").alias("k"), F.col("open").alias("p")))
        c = F.max(F.struct(F.col("close_key").alias("k"), F.col("close").alias("p")))
        ends = [o["k"].alias("open_key"), o["p"].alias("open"),
                c["k"].alias("close_key"), c["p"].alias("close")]
    else:
        ends = [
            F.min("open_key").alias("open_key"), F.min_by("open", "open_key").alias("open"),
            F.max("close_key").alias("close_key"), F.max_by("close", "close_key").alias("close"),
        ]
    return ends + [
        F.min("min").alias("min"), F.max("max").alias("max"),
        F.sum("total").alias("total"), F.sum("n").alias("n"),
    ]


def finish_summary(mean_digits: int = 2) -> list[Column]:
    """Published quote-summary columns from a partial row."""
    return [
        F.col("open"), F.col("min"), F.col("max"), F.col("close"),
        exact_mean("total", "n", mean_digits, SUM_SCALE).alias("mean"),
        percent_change("close", "open").alias("per"),
    ]


SUMMARY_COLUMNS = ["open", "min", "max", "close", "mean", "per"]


def mean_sql(price: str = "price", digits: int = 2) -> str:
    """DuckDB text of the exact rounded mean, for reference queries: integer
    arithmetic on the price sum scaled to ``SUM_SCALE`` decimals."""
    step = 10 ** SUM_SCALE
    unscaled = f"CAST(sum(CAST({price} AS DECIMAL(38,{SUM_SCALE}))) * {step} AS HUGEINT)"
    return (f"CAST(sign({unscaled}) * ((2 * {10 ** digits} * abs({unscaled}) + count({price}) * {step})"
            f" // (2 * count({price}) * {step})) AS DOUBLE) / {10 ** digits}")
