"""Correction of stored statistics for ticks that arrived late."""

import datetime as dt
import os
import random

from bourse.plans.jobs import restate_late_stats_job
from bourse.sources.stats_table import read_stats, upsert_stats
from tests import brute

TICK_SCHEMA = "symbol string, price double, ts timestamp, seq bigint, received_at timestamp"
STAT_SCHEMA = "symbol string, time timestamp, open double, min double, max double, close double, mean double, per double"


def written_live(ticks, times):
    """What a live job writes at each minute, from the ticks that have arrived by then."""
    rows = {}
    for symbol, time in times:
        low = time - 20 * brute.MINUTE if brute.in_session(time) else brute.last_close_before(time) - 20 * brute.MINUTE
        held = [(p, ts, seq) for s, p, ts, seq, received in ticks if s == symbol and low <= ts < time and received < time]
        if held:
            rows[symbol, time] = brute.summary(held)
    return rows


def test_restated_table_equals_statistics_over_all_ticks(spark, scratch):
    rnd = random.Random(3)
    start = dt.datetime(2026, 3, 6, 19, 50)  # Friday before the clocks change, close to the end of trading
    ticks = []
    for seq in range(120):
        ts = start + dt.timedelta(seconds=rnd.randrange(26 * 3600))
        delay = rnd.choice([1, 5, 90, 1200, 40000, 90000])
        ticks.append((rnd.choice(["AA", "BB"]), round(rnd.uniform(10, 20), 2), ts, seq, ts + dt.timedelta(seconds=delay)))
    want = brute.rolling([t[:4] for t in ticks], session=True)
    live = written_live(ticks, want)
    table, report = os.path.join(scratch, "t"), os.path.join(scratch, "r")
    upsert_stats(spark, spark.createDataFrame([(*k, *v, 1) for k, v in live.items()], STAT_SCHEMA + ", write_id bigint"), table)
    stored = spark.createDataFrame([*ticks, *ticks[:30], ("CC", 1.0, start, 999, start + dt.timedelta(hours=1))], TICK_SCHEMA)
    listed = spark.createDataFrame([("AA",), ("BB",)], "symbol string")
    restated = restate_late_stats_job(spark, stored, listed, table, report).collect()
    assert {(r["symbol"], r["time"]): tuple(r)[2:8] for r in read_stats(spark, table).collect()} == want
    assert {(r["symbol"], r["time"]) for r in restated} >= {k for k in want if live.get(k) != want[k]}
    for r in restated:
        low = r["time"] - 20 * brute.MINUTE if brute.in_session(r["time"]) else brute.last_close_before(r["time"]) - 20 * brute.MINUTE
        assert r["missed"] == sum(s == r["symbol"] and low <= ts < r["time"] <= received for s, _, ts, _, received in ticks)
    files = {f for _, _, names in os.walk(table) for f in names}
    restate_late_stats_job(spark, stored, listed, table, report)
    assert {f for _, _, names in os.walk(table) for f in names} == files  # a rerun writes nothing


def test_no_ticks_nothing_to_restate(spark, scratch):
    listed = spark.createDataFrame([("AA",)], "symbol string")
    out = restate_late_stats_job(spark, spark.createDataFrame([], TICK_SCHEMA), listed, scratch + "/t", scratch + "/r")
    assert out.count() == 0 and read_stats(spark, scratch + "/t").count() == 0
