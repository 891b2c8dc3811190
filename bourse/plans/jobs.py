"""Batch jobs: read, transform, write, quarantine; safe to rerun.

Every job takes its input and output locations as arguments. Outputs are
replaced partition by partition (dynamic overwrite), so a rerun over the same
input leaves the same result.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.operators import growth as growth_ops
from bourse.operators import history as history_ops
from bourse.operators import quotes as quote_ops
from bourse.operators.bars import validate_daily_bars
from bourse.operators.restate import late_session_stats
from bourse.operators.statistics import STAT_COLUMNS
from bourse.session import fresh_dir, use_utc
from bourse.sources import bar_files
from bourse.sources.messages import encode_ticks, write_messages
from bourse.sources.stats_table import create_stats_table, read_stats, upsert_stats

BAR_SCHEMA = "symbol string, time date, open double, high double, low double, close double, volume bigint"
BAR_COLUMNS = ["symbol", "time", "open", "high", "low", "close", "volume"]
BAR_FILES_PER_MONTH = 8


def _overwrite(df: DataFrame, path: str, partition_by=None, fmt: str = "parquet") -> None:
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
    w.format(fmt).save(path)


def daily_growth_job(spark: SparkSession, bar_dir: str, report_dir: str, quarantine_dir: str,
                     max_abs: float | None = 1.0) -> DataFrame:
    """Read every ``daily_<SYMBOL>.csv`` under ``bar_dir`` in one scan, quarantine
    the rows of conflicting keys, and write the growth report partitioned by
    symbol as CSV (``time,growth,close,color``, null as an empty field),
    replacing earlier reports of the same symbols. Returns the report as read
    back from ``report_dir``."""
    use_utc(spark)
    # Opening many small files is slow, so they are read once for the report and the quarantine.
    table = fresh_dir(spark, "daily-bars")
    found = bar_files.read_daily_bars(spark, bar_dir)
    found.write.mode("overwrite").parquet(table)
    bars = spark.read.schema(found.schema).parquet(table)
    conflicts = growth_ops.conflicting_bars(bars)
    _overwrite(conflicts.withColumn("reason", F.lit("conflicting_key")), quarantine_dir)
    report = growth_ops.growth_report(bars, max_abs)
    bar_files.write_growth_report(report, report_dir)
    return bar_files.read_growth_report(spark, report_dir)


def daily_history_import_job(spark: SparkSession, docs: DataFrame, bars_dir: str,
                             quarantine_dir: str) -> DataFrame:
    """Flatten history documents into a bar table keyed by ``(symbol, time)``,
    the newest document winning; write unusable documents to quarantine. The
    table is rewritten whole from the documents, so a rerun changes nothing."""
    use_utc(spark)
    _overwrite(history_ops.unusable_documents(docs), quarantine_dir)
    bars = history_ops.import_daily_history(docs)
    _overwrite(bars.repartition("symbol"), bars_dir)
    return spark.read.parquet(bars_dir)


def stats_upsert_job(spark: SparkSession, writes: DataFrame, table_dir: str,
                     reset: bool = False) -> DataFrame:
    """Apply a log of statistics writes to the keyed table (last write wins)."""
    use_utc(spark)
    upsert_stats(spark, writes, table_dir, reset=reset)
    return read_stats(spark, table_dir)


def restate_late_stats_job(spark: SparkSession, ticks: DataFrame, watchlist: DataFrame, table_dir: str,
                           report_dir: str, length: int = 20) -> DataFrame:
    """Correct the stored statistics of watchlist symbols for ticks that arrived after their minute was written.

    The corrected rows go to ``report_dir`` with ``missed``, the number of ticks each lacked. Those that the
    statistics table doesn't hold yet with the same values are written there; it keeps all other rows. A rerun
    finds nothing to write.
    """
    use_utc(spark)
    listed = ticks.join(watchlist.select("symbol").distinct(), "symbol", "left_semi")
    _overwrite(late_session_stats(listed, length).select(*STAT_COLUMNS, "missed"), report_dir)
    report = spark.read.parquet(report_dir)
    create_stats_table(spark, table_dir)
    stored = read_stats(spark, table_dir).alias("stored")
    same = [F.col(f"new.{c}").eqNullSafe(F.col(f"stored.{c}")) for c in STAT_COLUMNS]
    changed = report.drop("missed").alias("new").join(stored, same, "left_anti")
    # The clock is ahead of what the live job has written.
    upsert_stats(spark, changed.withColumn("write_id", F.lit(time.time_ns() // 1000)), table_dir)
    return report


def _store_bars(bars: DataFrame, path: str) -> None:
    """Replace the months of a bar store that ``bars`` hold; a month is dealt over several files."""
    part = F.pmod(F.xxhash64("symbol"), F.lit(BAR_FILES_PER_MONTH))
    _overwrite(bars.repartition("month", part), path, ["month"])


def _with_month(bars: DataFrame) -> DataFrame:
    return bars.select(*BAR_COLUMNS, F.coalesce(F.date_format("time", "yyyy-MM"), F.lit("none")).alias("month"))


def merge_growth_report(spark: SparkSession, new_bars: DataFrame, report_dir: str,
                        bars_dir: str, max_abs: float | None = 1.0) -> DataFrame:
    """Merge newly arrived daily bars into a saved report.

    ``bars_dir`` keeps the distinct bar rows each report was built from,
    partitioned by month, so later days find their base. Only months with new
    bars are rewritten there, and only the reports of symbols with new bars are
    recomputed; the result equals a full rebuild, and a rerun with the same bars
    changes nothing (exact repeats count once).
    """
    use_utc(spark)
    new = _with_month(new_bars)
    months = [r["month"] for r in new.select("month").distinct().collect()]
    # The schema is stated: read from folder names, a month could become a date.
    store = spark.read.schema(f"{BAR_SCHEMA}, month string")
    stage = fresh_dir(spark, "bars-stage")
    held = store.parquet(bars_dir).where(F.col("month").isin(months))
    held.unionByName(new).distinct().write.mode("overwrite").parquet(stage)
    _store_bars(store.parquet(stage), bars_dir)
    touched = new.select("symbol").distinct()
    bars = store.parquet(bars_dir).select(*BAR_COLUMNS).join(touched, "symbol", "left_semi")
    report = growth_ops.growth_report(bars, max_abs)
    bar_files.write_growth_report(report, report_dir)
    return bar_files.read_growth_report(spark, report_dir)


def build_growth_report(spark: SparkSession, bars: DataFrame, report_dir: str, bars_dir: str,
                        max_abs: float | None = 1.0) -> DataFrame:
    """First build of a report that :func:`merge_growth_report` can extend."""
    use_utc(spark)
    rows = _with_month(bars).distinct()
    _store_bars(rows, bars_dir)
    report = growth_ops.growth_report(rows, max_abs)
    bar_files.write_growth_report(report, report_dir)
    return bar_files.read_growth_report(spark, report_dir)


def tick_producer_job(spark: SparkSession, payloads: DataFrame, sink_dir: str,
                      quarantine_dir: str, year: int = 2026, **sink_options) -> DataFrame:
    """Turn single-symbol vendor responses into keyed tick messages; quarantine
    responses without a price or quote time. Returns the messages."""
    use_utc(spark)
    messages, quarantine = quote_ops.quote_messages(payloads, year)
    _overwrite(quarantine, quarantine_dir)
    write_messages(messages, sink_dir, **sink_options)
    return messages


def batch_tick_producer_job(spark: SparkSession, batches: DataFrame, sink_dir: str,
                            quarantine_dir: str, **sink_options) -> DataFrame:
    """Turn multi-symbol vendor responses into two-field price messages; quarantine
    entries without a line, a symbol or a price."""
    use_utc(spark)
    messages, quarantine = quote_ops.batch_quote_messages(batches)
    _overwrite(quarantine, quarantine_dir)
    write_messages(messages, sink_dir, **sink_options)
    return messages


def publish_ticks_job(spark: SparkSession, ticks: DataFrame, sink_dir: str, rejected_dir: str,
                      **sink_options) -> tuple[DataFrame, int]:
    """Encode stored ticks as keyed messages and write them, and the rejected incomplete
    ticks to ``rejected_dir``; returns the messages and the number of rejected ticks."""
    use_utc(spark)
    messages, rejected = encode_ticks(ticks)
    write_messages(messages, sink_dir, **sink_options)
    _overwrite(rejected, rejected_dir)
    return messages, spark.read.schema(rejected.schema).parquet(rejected_dir).count()


def quarantine_daily_bars_job(spark: SparkSession, bars: DataFrame, quarantine_dir: str) -> DataFrame:
    """Write the bar problems the growth job cannot trust to a quarantine table."""
    use_utc(spark)
    problems = validate_daily_bars(bars)
    _overwrite(problems, quarantine_dir)
    return spark.read.parquet(quarantine_dir)


def dedupe_ticks_job(spark: SparkSession, ticks: DataFrame, out_dir: str) -> DataFrame:
    """Write stored ticks with redelivered copies removed."""
    use_utc(spark)
    from bourse.operators.ticks import dedupe_ticks
    _overwrite(dedupe_ticks(ticks).select("seq", "symbol", "price", "ts", "received_at"), out_dir)
    return spark.read.parquet(out_dir)
