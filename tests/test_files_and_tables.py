"""Bar files, growth report files, messages and the keyed statistics table."""

import datetime as dt
import os

from pyspark.sql import functions as F

from bourse.operators.statistics import change_trace, latest_quote_per_symbol, price_trace, quote_board
from bourse.plans.jobs import build_growth_report, daily_growth_job, merge_growth_report
from bourse.operators.growth import GREEN, RED, growth_report
from bourse.sources import bar_files
from bourse.sources.bar_files import (
    read_daily_bars, read_growth_report, read_intraday_bars, read_tokens,
)
from bourse.sources.messages import encode_ticks
from bourse.sources.stats_table import read_stats, upsert_stats

# Made-up vendor bar files for the tests.
DAILY_A = """time,open,high,low,close,volume
2021-01-06,1.0,2.0,0.5,1.5,10
2021-01-05,1.0,2.0,0.5,,
2021-01-04,1.0,2.0,0.5,1.2,30
"""
DAILY_B = """timestamp,open,high,low,close,volume
2021-01-05,3.0,3.0,3.0,3.3,5
2021-01-05,3.0,3.0,3.0,3.3,5
2021-01-04,3.0,3.0,3.0,3.0,5
"""
INTRADAY = """timestamp,open,high,low,close,volume
2021-01-04 10:01:00,1.0,1.1,0.9,1.05,7
2021-01-04 10:00:00,1.0,1.0,1.0,1.0,3
"""


def write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as f:
        f.write(text)


def test_read_bar_files_both_headers(spark, scratch):
    write(scratch, "daily_AAA.csv", DAILY_A)
    write(scratch, "daily_B.B.csv", DAILY_B)
    write(scratch, "intraday_1min_CC.csv", INTRADAY)
    bars = read_daily_bars(spark, scratch)
    rows = sorted((r["symbol"], r["time"].isoformat(), r["close"], r["volume"]) for r in bars.collect())
    assert rows == [("AAA", "2021-01-04", 1.2, 30), ("AAA", "2021-01-05", None, None),
                    ("AAA", "2021-01-06", 1.5, 10), ("B.B", "2021-01-04", 3.0, 5),
                    ("B.B", "2021-01-05", 3.3, 5), ("B.B", "2021-01-05", 3.3, 5)]
    intra = read_intraday_bars(spark, scratch).collect()
    assert {(r["symbol"], r["bar_minutes"], r["ts"]) for r in intra} == {
        ("CC", 1, dt.datetime(2021, 1, 4, 10, 1)), ("CC", 1, dt.datetime(2021, 1, 4, 10, 0))}
    tokens = read_tokens(spark, os.path.join(scratch, "daily_AAA.csv")).collect()
    assert len(tokens) == 4 * 6 and tokens[0]["token"] == "time"
    assert sum(1 for t in tokens if t["token"] == "") == 2


def test_growth_job_writes_and_replaces_reports(spark, scratch):
    bars_dir, report, quarantine = (os.path.join(scratch, d) for d in ("in", "report", "q"))
    write(bars_dir, "daily_AAA.csv", DAILY_A)
    write(bars_dir, "daily_BB.csv", DAILY_B.replace("3.0,3.0,3.0,3.3,5\n2021-01-04", "3.0,3.0,3.0,3.4,5\n2021-01-04", 1))
    first = daily_growth_job(spark, bars_dir, report, quarantine).collect()
    got = {(r["symbol"], r["time"].isoformat()): r for r in first}
    assert ("BB", "2021-01-05") not in got            # conflicting rows are quarantined
    assert spark.read.parquet(quarantine).count() == 2  # both rows of the key
    assert got[("AAA", "2021-01-06")]["growth"] is None  # base close is null
    assert got[("AAA", "2021-01-05")]["color"] == RED
    text = open([os.path.join(report, "symbol=AAA", f) for f in os.listdir(os.path.join(report, "symbol=AAA"))
                 if f.endswith(".csv")][0]).read()
    assert text.splitlines()[0] == "time,growth,close,color" and "2021-01-05,,," in text
    # rerun: same result; other symbols' reports stay
    again = daily_growth_job(spark, bars_dir, report, quarantine)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, first))
    chart = read_growth_report(spark, report, "AAA").collect()
    assert [r["time"].isoformat() for r in chart] == ["2021-01-04", "2021-01-05", "2021-01-06"]
    assert read_growth_report(spark, report, "NOPE").count() == 0


def test_chart_reads_only_the_reports_of_its_symbol(spark, scratch):
    odd = "C=D/E [%] F"
    rows = [(s, dt.date(2021, 1, day), 0.5, float(day), GREEN) for s in ("AAA", odd, "ZZ") for day in (5, 4)]
    bar_files.write_growth_report(
        spark.createDataFrame(rows, "symbol string, time date, growth double, close double, color string"), scratch + "/report")
    for symbol in ("AAA", odd):
        chart = read_growth_report(spark, scratch + "/report", symbol)
        assert [tuple(r) for r in chart.collect()] == [(dt.date(2021, 1, day), 0.5, float(day), GREEN) for day in (4, 5)]
        assert len(chart.inputFiles()) == 1


def test_incremental_report_equals_rebuild(spark, scratch):
    schema = "symbol string, time date, open double, high double, low double, close double, volume bigint"
    days = [dt.date(2021, 1, 4) + dt.timedelta(days=i) for i in range(12)]
    rows = [(s, d, 1.0, 1.0, 1.0, 10.0 + i * (1 if s == "A" else -0.5), 1) for s in "AB" for i, d in enumerate(days)]
    rows.append(("A", days[9], 1.0, 1.0, 1.0, 99.0, 1))  # conflicting key in the new part
    bars = spark.createDataFrame(rows, schema)
    cut = F.lit(days[8])
    report, store = os.path.join(scratch, "r"), os.path.join(scratch, "s")
    build_growth_report(spark, bars.where(F.col("time") < cut), report, store)
    key = lambda df: sorted(tuple(r) for r in df.select("symbol", "time", "growth", "close", "color").collect())
    merged = key(merge_growth_report(spark, bars.where(F.col("time") >= cut), report, store))
    again = key(merge_growth_report(spark, bars.where(F.col("time") >= cut), report, store))
    assert merged == key(growth_report(bars)) == again


def test_growth_job_reads_each_bar_file_once(spark, scratch, monkeypatch):
    write(os.path.join(scratch, "in"), "daily_AAA.csv", DAILY_A)
    read = spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def counted(symbol):
        read.add(1)
        return True

    monkeypatch.setattr(bar_files, "read_daily_bars", lambda *a: read_daily_bars(*a).where(counted.asNondeterministic()("symbol")))
    report = daily_growth_job(spark, *[os.path.join(scratch, d) for d in ("in", "report", "q")])
    assert report.count() == 3 == read.value


def test_merge_rewrites_only_months_with_new_bars(spark, scratch):
    schema = "symbol string, time date, open double, high double, low double, close double, volume bigint"
    rows = [(f"S{i}", dt.date(2021, month, 1), 1.0, 1.0, 1.0, 1.0 + i, 1) for i in range(30) for month in (1, 2, 3)]
    bars = spark.createDataFrame(rows, schema)
    report, store = os.path.join(scratch, "r"), os.path.join(scratch, "s")
    build_growth_report(spark, bars.where("time < '2021-03-01'"), report, store)
    months = {"month=2021-01", "month=2021-02"}
    assert {d for d in os.listdir(store) if "=" in d} == months
    held = {m: set(os.listdir(os.path.join(store, m))) for m in months}
    merge_growth_report(spark, bars.where("time >= '2021-03-01'"), report, store)
    assert {m: set(os.listdir(os.path.join(store, m))) for m in months} == held
    assert spark.read.parquet(store).count() == 90


def test_encode_ticks_rejects_incomplete(spark):
    rows = [("AAPL", 191.83, dt.datetime(2026, 3, 9, 13, 35), 1), ("AAPL", 5.0, dt.datetime(2026, 3, 9, 13, 35, 7), 2),
            ("AAPL", 0.8612, dt.datetime(2026, 1, 9, 14, 0), 3), ("AAPL", 1e-05, dt.datetime(2026, 1, 9, 14, 0), 4),
            (None, 1.0, dt.datetime(2026, 1, 9, 14, 0), 5), ("AAPL", None, dt.datetime(2026, 1, 9, 14, 0), 6)]
    df = spark.createDataFrame(rows, "symbol string, price double, ts timestamp, seq bigint")
    messages, rejected = encode_ticks(df)
    got = {r["seq"]: r["value"] for r in messages.collect()}
    assert got == {1: "AAPL\t191.83\t2026-3-9 9:35:00", 2: "AAPL\t5.0\t2026-3-9 9:35:07",
                   3: "AAPL\t0.8612\t2026-1-9 9:00:00", 4: "AAPL\t0.00001\t2026-1-9 9:00:00"}
    assert sorted(r["seq"] for r in rejected.collect()) == [5, 6]


STAT_SCHEMA = ("write_id bigint, symbol string, time timestamp, open double, min double, max double, "
               "close double, mean double, per double")


def test_upsert_last_write_wins_and_is_idempotent(spark, scratch):
    t = dt.datetime(2026, 3, 9, 14, 0)
    first = spark.createDataFrame([(1, "A", t, 1.0, 1.0, 2.0, 2.0, 1.5, 100.0),
                                   (2, "B", t, 1.0, 1.0, 1.0, 1.0, 1.0, 0.0)], STAT_SCHEMA)
    second = spark.createDataFrame([(3, "A", t, 2.0, 2.0, 2.0, 2.0, 2.0, None)], STAT_SCHEMA)
    table = os.path.join(scratch, "stats")
    upsert_stats(spark, first, table)
    upsert_stats(spark, second, table)
    upsert_stats(spark, first, table)  # a replayed older write changes nothing
    got = {r["symbol"]: r for r in read_stats(spark, table).collect()}
    assert got["A"]["open"] == 2.0 and got["A"]["per"] is None and got["B"]["per"] == 0.0
    upsert_stats(spark, second, table, reset=True)
    assert read_stats(spark, table).count() == 1


def test_serving_reads(spark):
    t = dt.datetime(2026, 3, 9, 14, 0)
    rows = [(1, "ZQX", t, 10.0, 9.5, 10.123456, 10.0, 9.87654, 0.0),
            (2, "ZQX", t + dt.timedelta(minutes=1), 10.0, 9.5, 10.5, 10.0, 10.0, 0.00001),
            (3, "ZQX", t + dt.timedelta(minutes=2), 0.0, 0.0, 1.0, 1.0, 0.5, None),
            (4, "A_LONG_SYMBOL", t, 12345678.125, 1.0, 2.0, 3.0, 4.0, -1.005)]
    stats = spark.createDataFrame(rows, STAT_SCHEMA).drop("write_id")
    ct = change_trace(stats, "ZQX").collect()
    assert [r["color"] for r in ct] == [RED, GREEN, RED] and ct[1]["per"] == 0.0 and ct[2]["per"] is None
    pt = price_trace(stats, "ZQX").collect()
    assert pt[0]["max"] == 10.1235 and pt[0]["mean"] == 9.8765
    board = {r["symbol"] + str(r["time"]): r for r in quote_board(stats).collect()}
    zero = board["ZQX" + str(t)]
    assert zero["label"] == "0.00% ↑"
    assert zero["line"] == "ZQX       10.00     9.50      10.12     10.00     9.88      0.00% ↑   "
    long = board["A_LONG_SYMBOL" + str(t)]
    assert long["line"].startswith("A_LONG_SYMBOL12345678.13") and long["label"] == "-1.01% ↓"
    assert board["ZQX" + str(t + dt.timedelta(minutes=2))]["label"] is None
    latest = latest_quote_per_symbol(stats).collect()
    assert {r["symbol"]: r["time"] for r in latest}["ZQX"] == t + dt.timedelta(minutes=2)
