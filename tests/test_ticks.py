"""Quote summaries, open/close ties, freshness and trading-hours flags."""

import datetime as dt

import pytest

from bourse.operators.summary import open_close, price_stats, quote_summary
from bourse.operators.ticks import flag_market_session, fresh_ticks, with_exchange_time, with_time_keys

TICK_SCHEMA = "symbol string, price double, ts timestamp, seq bigint"

# Made-up ticks in two minutes, four per symbol: ties within each minute and one exact
# repeat; seq is the list position.
PRICES = {
    "UPP": ([10.5, 10.4], [10.6, 10.9]),
    "DWN": ([40.0], [40.2, 41.0, 39.5]),
    "REP": ([7.25, 7.25, 7.5], [7.0]),
    "FLT": ([3.0], [3.1, 3.4, 3.2]),
}


def tied_ticks(spark):
    rows, seq = [], 0
    for sym, (first, second) in PRICES.items():
        for minute, prices in ((10, first), (11, second)):
            for p in prices:
                rows.append((sym, p, dt.datetime(2026, 3, 9, 15, minute), seq))
                seq += 1
    return spark.createDataFrame(rows, TICK_SCHEMA)


def test_quote_summary_of_tied_ticks(spark):
    got = {r["symbol"]: r for r in quote_summary(tied_ticks(spark)).collect()}
    assert got["UPP"]["open"] == 10.5 and got["UPP"]["close"] == 10.9
    assert got["UPP"]["mean"] == 10.6 and got["UPP"]["per"] == pytest.approx(3.809524, abs=1e-6)
    assert got["DWN"]["close"] == 39.5 and got["DWN"]["per"] == pytest.approx(-1.25)
    assert got["DWN"]["mean"] == 40.18  # 40.175 exactly
    assert got["REP"]["open"] == 7.25 and got["REP"]["min"] == 7.0
    for r in got.values():
        assert r["min"] <= r["open"] <= r["max"] and r["min"] <= r["close"] <= r["max"]


def test_close_tie_rule_flips_sign(spark):
    first = {r["symbol"]: r for r in open_close(tied_ticks(spark), close_tie="first").collect()}
    assert first["DWN"]["close"] == 40.2
    assert first["UPP"]["close"] == 10.6
    last = {r["symbol"]: r for r in open_close(tied_ticks(spark)).collect()}
    assert last["DWN"]["close"] == 39.5


def test_price_stats_counts_repeats(spark):
    got = {r["symbol"]: r for r in price_stats(tied_ticks(spark)).collect()}
    assert got["REP"]["mean"] == pytest.approx((7.25 * 2 + 7.5 + 7.0) / 4)
    assert got["FLT"]["min"] == 3.0 and got["FLT"]["max"] == 3.4


def test_mean_rounds_half_up_exactly(spark):
    rows = [("X", 0.005, dt.datetime(2021, 1, 5, 15), 1), ("X", 0.01, dt.datetime(2021, 1, 5, 15), 2),
            ("Y", -0.005, dt.datetime(2021, 1, 5, 15), 3), ("Y", -0.01, dt.datetime(2021, 1, 5, 15), 4),
            ("Z", 1.115, dt.datetime(2021, 1, 5, 15), 5), ("Z", 0.0, dt.datetime(2021, 1, 5, 15, 1), 6)]
    got = {r["symbol"]: r for r in quote_summary(spark.createDataFrame(rows, TICK_SCHEMA)).collect()}
    assert got["X"]["mean"] == 0.01          # 0.0075
    assert got["Y"]["mean"] == -0.01         # -0.0075, half away from zero
    assert got["Z"]["mean"] == 0.56          # 0.5575
    assert got["Z"]["per"] == -100.0


def test_zero_open_gives_null_change(spark):
    rows = [("X", 0.0, dt.datetime(2021, 1, 5, 15), 1), ("X", 2.0, dt.datetime(2021, 1, 5, 15, 1), 2)]
    got = quote_summary(spark.createDataFrame(rows, TICK_SCHEMA)).collect()[0]
    assert got["per"] is None


def test_fresh_ticks_in_and_out_of_session(spark):
    as_of = dt.datetime(2026, 3, 18, 14, 15)  # 10:15 New York
    rows = [("A", 1.0, as_of - dt.timedelta(seconds=1200), 1),
            ("A", 1.0, as_of - dt.timedelta(seconds=1201), 2),
            ("A", 1.0, as_of - dt.timedelta(days=1, seconds=60), 3),
            ("A", 1.0, as_of, 4),
            ("A", 1.0, as_of + dt.timedelta(seconds=1), 5)]
    df = spark.createDataFrame(rows, TICK_SCHEMA)
    assert sorted(r["seq"] for r in fresh_ticks(df, as_of).collect()) == [1, 4]
    after_close = dt.datetime(2026, 3, 18, 22, 0)  # 18:00 New York
    assert sorted(r["seq"] for r in fresh_ticks(df, after_close).collect()) == [1, 2, 3, 4, 5]


def test_session_flag_boundaries_and_daylight_saving(spark):
    # Winter (UTC-5) and summer (UTC-4) dates.
    rows = [("A", 1.0, dt.datetime(2026, 3, 6, 14, 29, 59), 1),
            ("A", 1.0, dt.datetime(2026, 3, 6, 14, 30, 0), 2),
            ("A", 1.0, dt.datetime(2026, 3, 6, 21, 0, 0), 3),
            ("A", 1.0, dt.datetime(2026, 3, 6, 21, 0, 1), 4),
            ("A", 1.0, dt.datetime(2026, 3, 9, 13, 30, 0), 5),
            ("A", 1.0, dt.datetime(2026, 3, 9, 20, 0, 1), 6)]
    got = {r["seq"]: r["in_session"] for r in flag_market_session(spark.createDataFrame(rows, TICK_SCHEMA)).collect()}
    assert got == {1: False, 2: True, 3: True, 4: False, 5: True, 6: False}


def test_exchange_clock_and_time_keys(spark):
    rows = [("A", 1.0, dt.datetime(2026, 3, 9, 13, 5, 30, 500000), 1),
            ("A", 1.0, dt.datetime(2026, 3, 6, 21, 0), 2)]
    df = spark.createDataFrame(rows, TICK_SCHEMA)
    clock = {r["seq"]: (r["local_hour"], r["clock"]) for r in with_exchange_time(df).collect()}
    assert clock == {1: (9, "9:5"), 2: (16, "16:0")}
    keys = {r["seq"]: r for r in with_time_keys(df).collect()}
    assert keys[1]["minute"] == dt.datetime(2026, 3, 9, 13, 5)
    assert keys[1]["epoch_s"] == int(dt.datetime(2026, 3, 9, 13, 5, 30, tzinfo=dt.timezone.utc).timestamp())


def test_watchlist_stats_and_coverage_for_quiet_and_cased_symbols(spark):
    from bourse.operators.summary import watchlist_coverage, watchlist_stats

    ticks = tied_ticks(spark)
    wl = spark.createDataFrame([("UPP",), ("upp",), ("NONE",)], "symbol string")
    stats = watchlist_stats(ticks, wl).collect()
    assert [r["symbol"] for r in stats] == ["UPP"]
    cov = {r["symbol"]: r for r in watchlist_coverage(wl, ticks).collect()}
    assert cov["UPP"]["ticks"] == 4 and cov["upp"]["ticks"] == 0 and cov["NONE"]["first_ts"] is None
