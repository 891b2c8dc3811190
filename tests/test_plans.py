"""Physical-plan properties the jobs rely on at scale."""

import datetime as dt
import re

import pytest

from bourse.operators.bars import daily_bars_from_ticks, latest_bars
from bourse.operators.growth import growth_report, top_movers_daily
from bourse.operators.rolling import minute_partials, rolling_stats, rolling_stats_session, sliding_from_partials
from bourse.operators.summary import quote_summary
from bourse.operators.ticks import fresh_ticks

TICK_SCHEMA = "symbol string, price double, ts timestamp, seq bigint"
BAR_SCHEMA = "symbol string, time date, open double, high double, low double, close double, volume bigint"


@pytest.fixture
def stored(spark, scratch):
    """Small ticks and bars written as Parquet, so plans contain real scans."""
    t0 = dt.datetime(2026, 3, 10, 14, 0)
    ticks = [("AA", 10.0 + i % 7, t0 + dt.timedelta(minutes=i * 7), i) for i in range(400)]
    bars = [("AA", dt.date(2026, 1, 1) + dt.timedelta(days=i), 1.0, 2.0, 0.5, 1.0 + i % 5, 1) for i in range(60)]
    spark.createDataFrame(ticks, TICK_SCHEMA).write.parquet(scratch + "/ticks")
    spark.createDataFrame(bars, BAR_SCHEMA).write.parquet(scratch + "/bars")
    return spark.read.parquet(scratch + "/ticks"), spark.read.parquet(scratch + "/bars")


def executed(df) -> str:
    df.write.mode("overwrite").format("noop").save()
    return df._jdf.queryExecution().executedPlan().toString()


def scans(plan: str) -> int:
    return len(re.findall(r"FileScan parquet", plan))


def test_batch_plans_stay_in_the_jvm(stored):
    ticks, bars = stored
    for df in (growth_report(bars), quote_summary(ticks), rolling_stats(ticks), rolling_stats_session(ticks)):
        plan = executed(df)
        assert "Python" not in plan and "ArrowEval" not in plan


def test_growth_scans_bars_once_without_a_join(stored):
    _, bars = stored
    plan = executed(growth_report(bars))
    assert scans(plan) == 1 and "Join" not in plan


def test_trading_hours_statistics_scan_ticks_once(stored):
    ticks, _ = stored
    # The ticks are read once, when the minute partials are written; every
    # branch of the final plan reads those partials.
    plan = executed(rolling_stats_session(ticks))
    assert "ticks" not in " ".join(re.findall(r"Location: [^\]]*\]", plan))
    assert "minute-partials" in plan


def test_top_k_queries_limit_before_the_shuffle(stored):
    _, bars = stored
    for df in (latest_bars(bars), top_movers_daily(growth_report(bars))):
        assert "WindowGroupLimit" in executed(df)


def test_quote_summary_uses_hash_aggregation(stored):
    ticks, _ = stored
    plan = executed(quote_summary(ticks))
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_freshness_bounds_reach_the_scan(stored):
    ticks, _ = stored
    df = fresh_ticks(ticks, "2026-03-10 15:00:00")
    pushed = df._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PushedFilters: \[[^\]]*LessThanOrEqual\(ts", pushed)
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(ts", pushed)


def test_a_hot_symbol_fills_no_single_task(stored):
    ticks, _ = stored
    plan = executed(daily_bars_from_ticks(ticks))
    assert re.search(r"hashpartitioning\(symbol#\d+, time#\d+, seq#\d+", plan)


def test_sliding_windows_copy_minutes_to_two_blocks_at_most(stored):
    ticks, _ = stored
    blocks = sliding_from_partials(minute_partials(ticks))
    exploded = re.findall(r"explode\(sequence\(FLOOR\([^\n]*", blocks._jdf.queryExecution().optimizedPlan().toString())
    assert len(exploded) == 1 and "60" in exploded[0]
    assert executed(blocks).count("Exchange hashpartitioning") == 2
