"""Rolling statistics against a plain-Python statement of the rules."""

import datetime as dt
import random

import pytest

from bourse.operators.rolling import rolling_stats, rolling_stats_session

from .brute import rolling

TICK_SCHEMA = "symbol string, price double, ts timestamp, seq bigint"


def random_ticks(seed, start, hours, n):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        sym = rnd.choice(["AAA", "BB", "CCCC"])
        ts = start + dt.timedelta(seconds=rnd.randrange(hours * 3600))
        if rnd.random() < 0.5:
            ts = ts.replace(second=0)  # whole minutes: ties are normal
        rows.append((sym, round(rnd.uniform(0.5, 200), rnd.choice([2, 4])), ts, i))
    rows.append(rows[3])  # a redelivered copy counts again
    rows.append(("AAA", 0.0, rows[0][2], n + 1))  # a zero price
    return rows


def check(out, expected):
    got = {(r["symbol"], r["time"].replace(tzinfo=None)): tuple(r[c] for c in
           ("open", "min", "max", "close", "mean", "per")) for r in out.collect()}
    assert set(got) == set(expected)
    for k, v in expected.items():
        g = got[k]
        assert g[:5] == v[:5], k
        assert (g[5] is None and v[5] is None) or g[5] == pytest.approx(v[5], rel=1e-12), k


def test_sliding_windows_match_brute_force(spark):
    rows = random_ticks(1, dt.datetime(2026, 3, 10, 14, 0), 3, 300)
    out = rolling_stats(spark.createDataFrame(rows, TICK_SCHEMA))
    check(out, rolling(rows))


def test_trading_hours_windows_match_brute_force(spark):
    # 19:00 UTC to 05:00 UTC the next day: the close, a night and a weekend edge.
    rows = random_ticks(2, dt.datetime(2026, 3, 6, 19, 0), 10, 250)
    rows = [r for r in rows if r[1] is not None]
    out = rolling_stats_session(spark.createDataFrame(rows, TICK_SCHEMA))
    check(out, rolling(rows, session=True))


def test_trading_hours_over_dst_change(spark):
    rows = random_ticks(3, dt.datetime(2026, 3, 7, 12, 0), 36, 200)
    out = rolling_stats_session(spark.createDataFrame(rows, TICK_SCHEMA))
    check(out, rolling(rows, session=True))


def test_only_extremes_read_their_window_anew(spark):
    ticks = spark.createDataFrame([("A", 1.5, dt.datetime(2026, 3, 9, 15, 0), 1)], "symbol string, price double, ts timestamp, seq long")
    plan = rolling_stats(ticks)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RangeFrame, -19") == 2


def test_minutes_of_a_night_are_not_sorted_again(spark):
    ticks = spark.createDataFrame([("A", 1.5, dt.datetime(2026, 3, 9, 22, 0), 1)], "symbol string, price double, ts timestamp, seq long")
    plan = rolling_stats_session(ticks)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Union") == 1
