"""Streams equal batch, over several micro-batches and a restart."""

import datetime as dt
import os
import random
import re
import shutil
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from bourse.operators.decode import good_ticks
from bourse.operators.rolling import rolling_stats, rolling_stats_session
from bourse.streaming import jobs
from bourse.streaming.session_stats import MINUTE_US, ExchangeClock, session_stats_stream, window_rows
from bourse.streaming.sources import read_file_stream, read_tick_stream
from tests import brute

TICK_SCHEMA = "symbol string, price double, ts timestamp, seq bigint"


def ordered_ticks(start, hours, n, seed):
    rnd = random.Random(seed)
    times = sorted(start + dt.timedelta(seconds=rnd.randrange(hours * 3600)) for _ in range(n))
    return [(rnd.choice(["AA", "BB"]), round(rnd.uniform(10, 20), 2), t, i) for i, t in enumerate(times)]


def land(spark, rows, folder, parts, schema=TICK_SCHEMA):
    """Write rows to ``folder`` as ``parts`` files, one write each."""
    size = (len(rows) + parts - 1) // parts
    for i in range(parts):
        chunk = rows[i * size:(i + 1) * size]
        spark.createDataFrame(chunk, schema).coalesce(1).write.mode("append").parquet(folder)


def final_rows(df, max_ts, lateness=dt.timedelta(minutes=1)):
    limit = max_ts - lateness
    return Counter(tuple(r) for r in df.collect() if r["time"] <= limit)


def run_twice(spark, rows, folder, build):
    """Land the first third, run; land the rest, run again on the same checkpoint."""
    sink, ckpt = folder + "/out", folder + "/ckpt"
    first, rest = rows[: len(rows) // 3], rows[len(rows) // 3:]
    land(spark, first, folder + "/in", 1)
    build(read_file_stream(spark, folder + "/in", max_files_per_trigger=1), sink, ckpt)
    land(spark, rest, folder + "/in", 2)
    build(read_file_stream(spark, folder + "/in", max_files_per_trigger=1), sink, ckpt)
    return spark.read.parquet(sink)


def test_stream_rolling_equals_batch_after_restart(spark, scratch):
    rows = ordered_ticks(dt.datetime(2026, 3, 10, 14, 0), 2, 240, 7)
    out = run_twice(spark, rows, scratch, lambda s, sink, ck: jobs.stream_rolling_stats(s, sink, ck))
    cols = ["symbol", "time", "open", "min", "max", "close", "mean", "per"]
    batch = rolling_stats(spark.createDataFrame(rows, TICK_SCHEMA)).select(*cols)
    max_ts = max(r[2] for r in rows)
    got, want = final_rows(out.select(*cols), max_ts), final_rows(batch, max_ts)
    assert got == want and max(got.values()) == 1


def test_stream_session_equals_batch_after_restart(spark, scratch):
    rows = ordered_ticks(dt.datetime(2026, 3, 10, 19, 30), 3, 120, 8)

    def build(stream, sink, ckpt):
        w = (session_stats_stream(stream).writeStream.format("parquet")
             .option("checkpointLocation", ckpt).option("path", sink).outputMode("append"))
        jobs.run(w)

    out = run_twice(spark, rows, scratch, build)
    cols = ["symbol", "time", "open", "min", "max", "close", "mean", "per"]
    batch = rolling_stats_session(spark.createDataFrame(rows, TICK_SCHEMA)).select(*cols)
    max_ts = max(r[2] for r in rows)
    got, want = final_rows(out.select(*cols), max_ts), final_rows(batch, max_ts)
    assert got == want and max(got.values()) == 1
    # quiet symbols keep reporting every minute after the close
    after_close = [k for k in got if k[1] > dt.datetime(2026, 3, 10, 20, 30)]
    assert len(after_close) > 100


def test_minutes_with_the_same_ticks_share_a_row():
    close = int(dt.datetime(2026, 3, 10, 20, 0, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000  # 16:00 New York
    parts = {close + k * MINUTE_US: [k, price, k, price, price, price, int(price * 10 ** 8), 1] for k, price in ((-5, 10.0), (30, 12.0))}
    ends = close + np.arange(-10, 600) * MINUTE_US
    rows = window_rows(parts, ends, ExchangeClock("09:30", "16:00", "America/New_York").lower(ends, 20 * MINUTE_US))
    spans = [((first - close) // MINUTE_US, (last - close) // MINUTE_US) for first, last in zip(rows["time_us"], rows["last_us"], strict=True)]
    assert spans == [(-5, 29), (30, 599)]
    assert rows["mean"].tolist() == [10.0, 11.0] and rows["max"].tolist() == [10.0, 12.0]


def test_decode_stream_once_per_offset_after_restart(spark, scratch):
    schema = "msg_offset bigint, msg_partition int, msg_key string, value string, received_at timestamp"
    base = dt.datetime(2026, 3, 10, 14, 0)
    msgs = []
    for i in range(60):
        v = f"AA\t{10 + i / 100}\t2026-3-10 10:{i:02d}:00" if i % 7 else "bad message"
        msgs.append((i, i % 3, "AA", v, base + dt.timedelta(seconds=i)))
        if i % 5 == 0:
            msgs.append(msgs[-1])  # a redelivered copy, same offset and row
    ticks, quarantine, ckpt = (os.path.join(scratch, d) for d in ("t", "q", "c"))
    land_dir = os.path.join(scratch, "in")
    land(spark, msgs[:30], land_dir, 1, schema)
    jobs.stream_decode_ticks(read_tick_stream(spark, land_dir, max_files_per_trigger=1), ticks, quarantine, ckpt)
    land(spark, msgs[30:], land_dir, 2, schema)
    jobs.stream_decode_ticks(read_tick_stream(spark, land_dir, max_files_per_trigger=1), ticks, quarantine, ckpt)
    got = Counter(r["seq"] for r in spark.read.parquet(ticks).collect())
    want = good_ticks(spark.createDataFrame(msgs, schema)).select("seq").distinct().collect()
    assert set(got) == {r["seq"] for r in want} and max(got.values()) == 1
    assert spark.read.parquet(quarantine).select("msg_offset").distinct().count() == 9


def test_wallclock_stats_outside_hours_summarise_all_held_ticks(spark, scratch):
    from bourse.operators.summary import quote_summary
    from bourse.streaming.wallclock import wallclock_stats_stream

    rows = ordered_ticks(dt.datetime(2026, 3, 10, 14, 0), 5, 80, 9)
    land(spark, rows, scratch + "/in", 2)
    stream = read_file_stream(spark, scratch + "/in")
    # A two-second trading day at midnight: the run is outside trading hours.
    out = wallclock_stats_stream(stream, open_="00:00:00", close="00:00:02")
    q = (out.writeStream.format("parquet").option("path", scratch + "/out")
         .option("checkpointLocation", scratch + "/ck").trigger(once=True).start())
    q.awaitTermination()
    got = {r["symbol"]: tuple(r[c] for c in ("open", "min", "max", "close", "mean", "per"))
           for r in spark.read.parquet(scratch + "/out").collect()}
    want = {r["symbol"]: tuple(r[c] for c in ("open", "min", "max", "close", "mean", "per"))
            for r in quote_summary(spark.createDataFrame(rows, TICK_SCHEMA)).collect()}
    assert got == want


def test_stream_minute_bars_equal_batch_after_restart(spark, scratch):
    from bourse.operators.bars import minute_bars_from_ticks

    schema = "msg_offset bigint, msg_partition int, msg_key string, value string, received_at timestamp"
    base = dt.datetime(2026, 3, 10, 14, 0)
    rnd = random.Random(11)
    msgs = []
    for i in range(150):
        ts = base + dt.timedelta(seconds=20 * i + rnd.randrange(20))
        wall = ts - dt.timedelta(hours=4)  # New York daylight time
        v = f"{rnd.choice(['AA', 'BB'])}\t{rnd.uniform(10, 11):.2f}\t2026-3-10 {wall.hour}:{wall:%M:%S}"
        msgs.append((i, 0, None, v, ts + dt.timedelta(seconds=1)))
        if i % 9 == 0:
            msgs.append(msgs[-1])  # a redelivered copy
    land_dir, sink, ckpt = (os.path.join(scratch, d) for d in ("in", "out", "ck"))
    land(spark, msgs[:60], land_dir, 1, schema)
    jobs.stream_minute_bars(read_tick_stream(spark, land_dir, max_files_per_trigger=1), sink, ckpt)
    land(spark, msgs[60:], land_dir, 2, schema)
    jobs.stream_minute_bars(read_tick_stream(spark, land_dir, max_files_per_trigger=1), sink, ckpt)
    good = good_ticks(spark.createDataFrame(msgs, schema)).dropDuplicates(["seq"])
    cols = ["symbol", "minute", "open", "high", "low", "close", "volume"]
    limit = max(m[4] for m in msgs) - dt.timedelta(minutes=2)
    got = Counter(tuple(r) for r in spark.read.parquet(sink).select(*cols).collect() if r["minute"] <= limit)
    want = Counter(tuple(r) for r in minute_bars_from_ticks(good).select(*cols).collect() if r["minute"] <= limit)
    assert got == want and max(got.values()) == 1


def test_stream_upsert_replay_leaves_table_unchanged(spark, scratch):
    from bourse.operators.statistics import latest_writes
    from bourse.sources.stats_table import read_stats

    schema = ("write_id bigint, symbol string, time timestamp, open double, min double, max double, "
              "close double, mean double, per double, written_at timestamp")
    t0 = dt.datetime(2026, 3, 10, 14, 0)
    writes = []
    for i in range(90):
        t = t0 + dt.timedelta(minutes=i % 30)
        writes.append((i, "AB"[i % 2], t, 1.0, 1.0, 2.0, 1.0 + i, 1.5, None if i % 11 == 0 else float(i),
                       t + dt.timedelta(seconds=i)))
    land_dir, table = os.path.join(scratch, "in"), os.path.join(scratch, "table")
    land(spark, writes[:40], land_dir, 1, schema)
    jobs.stream_stats_upsert(spark, read_file_stream(spark, land_dir, max_files_per_trigger=1), table, scratch + "/ck")
    land(spark, writes[40:], land_dir, 2, schema)
    jobs.stream_stats_upsert(spark, read_file_stream(spark, land_dir, max_files_per_trigger=1), table, scratch + "/ck")
    first = sorted(tuple(r) for r in read_stats(spark, table).collect())
    want = sorted(tuple(r) for r in latest_writes(spark.createDataFrame(writes, schema))
                  .select("symbol", "time", "open", "min", "max", "close", "mean", "per").collect())
    assert first == want
    # replay every write from a new checkpoint: nothing changes
    jobs.stream_stats_upsert(spark, read_file_stream(spark, land_dir), table, scratch + "/ck2")
    assert sorted(tuple(r) for r in read_stats(spark, table).collect()) == first


def test_seed_stream_starts_with_one_snapshot_quote_per_listed_symbol(spark, scratch):
    from bourse.plans.streams import write_seed_snapshot

    def payload(price, when):
        # A made-up vendor response: name, price, then the quote time ninth from the end.
        return ",".join(["Co", price, "x", when, "a", "b", "c", "d", "e", "f", "g", "h"])
    p_schema = "fetch_id bigint, symbol string, fetched_at timestamp, payload string"
    payloads = spark.createDataFrame([
        (1, "AA", dt.datetime(2026, 3, 9, 14, 0), payload("10.0", "Mar 09 10:00AM EDT")),
        (2, "AA", dt.datetime(2026, 3, 9, 15, 0), payload("11.0", "Mar 09 11:00AM EDT")),
        (3, "AA", dt.datetime(2026, 3, 9, 16, 0), payload("--", "Mar 09 12:00PM EDT")),  # no price
        (4, "CC", dt.datetime(2026, 3, 9, 16, 0), payload("5.0", "Mar 09 12:00PM EDT")),  # not listed
    ], p_schema)
    watchlist = spark.createDataFrame([("AA", dt.datetime(2026, 1, 1)), ("BB", dt.datetime(2026, 1, 1))],
                                      "symbol string, added_at timestamp")
    snap = os.path.join(scratch, "snap")
    write_seed_snapshot(spark, payloads, watchlist, snap, year=2026)
    m_schema = "msg_offset bigint, msg_partition int, msg_key string, value string, received_at timestamp"
    land(spark, [(0, 0, "AA", "AA\t12.0\t2026-3-9 12:30:00", dt.datetime(2026, 3, 9, 16, 30)),
                 (1, 0, None, "broken", dt.datetime(2026, 3, 9, 16, 31))], scratch + "/feed", 1, m_schema)
    live = jobs.decode_stream(read_tick_stream(spark, scratch + "/feed")).where(F.col("reason").isNull())
    out = jobs.seeded_ticks(read_file_stream(spark, snap), live)
    q = (out.writeStream.format("parquet").option("path", scratch + "/out")
         .option("checkpointLocation", scratch + "/ck").trigger(availableNow=True).start())
    q.awaitTermination()
    got = sorted((r["symbol"], r["price"], r["seq"]) for r in spark.read.parquet(scratch + "/out").collect())
    assert got == [("AA", 11.0, -1), ("AA", 12.0, 0)]


MESSAGE_SCHEMA = "msg_offset bigint, msg_partition int, msg_key string, value string, received_at timestamp"


def in_files(spark, rows, folder, schema, runs, files=3):
    """Land ``files`` files before each of the ``runs``, which process one file per trigger."""
    size = -(-len(rows) // (files * len(runs)))
    for k, run in enumerate(runs):
        for i in range(k * files, (k + 1) * files):
            if rows[i * size:(i + 1) * size]:
                spark.createDataFrame(rows[i * size:(i + 1) * size], schema).coalesce(1).write.mode("append").parquet(folder)
        run()


def test_archive_keeps_every_message_of_a_lagging_partition(spark, scratch):
    # Made-up messages: both partitions count offsets from 0, and the second is read an hour late.
    base = dt.datetime(2026, 3, 10, 14, 0)
    rows = [(i, p, None, f"AA\t{10 + p}.{i:02d}\t2026-3-10 10:{i:02d}:00" if i % 10 else "bad", base + dt.timedelta(minutes=i))
            for p in (0, 1) for i in range(60)]
    rows += rows[:20]  # redelivered copies of the first messages
    archive, quarantine, ckpt, feed = (os.path.join(scratch, d) for d in ("a", "q", "c", "in"))

    def run():
        stream = read_tick_stream(spark, feed, max_files_per_trigger=1)
        jobs.stream_decode_ticks(stream, archive, quarantine, ckpt)

    in_files(spark, rows, feed, MESSAGE_SCHEMA, [run, run])
    stored = Counter((r["msg_partition"], r["seq"]) for r in spark.read.parquet(archive).collect())
    bad = Counter((r["msg_partition"], r["msg_offset"]) for r in spark.read.parquet(quarantine).collect())
    assert stored == Counter((p, i) for p in (0, 1) for i in range(60) if i % 10)
    assert bad == Counter((p, i) for p in (0, 1) for i in range(0, 60, 10))


def test_archive_remembers_offsets_as_ranges(spark, scratch):
    from bourse.streaming.sinks import TAKEN

    base = dt.datetime(2026, 3, 10, 14, 0)
    rows = [(i, i % 2, None, "AA\t1.5\t2026-3-10 10:00:00" if i % 5 else "bad", base) for i in range(200) if i not in (50, 51)]
    gap = [(i, i % 2, None, "AA\t1.5\t2026-3-10 10:00:00", base) for i in (50, 51, 52)]  # the last one is a copy
    archive, ckpt, feed = (os.path.join(scratch, d) for d in ("a", "c", "in"))
    for part in (rows, gap):
        # Made-up messages; halving the offsets makes them gapless in each partition.
        land(spark, [(i // 2, *rest) for i, *rest in part], feed, 1, MESSAGE_SCHEMA)
        jobs.tick_archive_job(read_tick_stream(spark, feed), archive, ckpt)
    taken = sorted((r["msg_partition"], r["first"], r["last"]) for r in spark.read.parquet(f"{archive}/{TAKEN}").collect())
    assert taken == [(0, 0, 24), (0, 25, 25), (0, 26, 99), (1, 0, 24), (1, 25, 25), (1, 26, 99)]
    assert spark.read.parquet(archive).count() == sum(i % 5 > 0 for i, *_ in rows) + 2


def test_archive_keeps_its_rows_when_the_job_starts_anew(spark, scratch):
    # Made-up messages, ten for each of two checkpoints at the same path.
    base = dt.datetime(2026, 3, 10, 14, 0)
    rows = [(i, 0, None, f"AA\t1.{i:02d}\t2026-3-10 10:{i:02d}:00", base + dt.timedelta(minutes=i)) for i in range(20)]
    archive, ckpt, feed = (os.path.join(scratch, d) for d in ("a", "c", "in"))
    for part in (rows[:10], rows[10:]):
        land(spark, part, feed, 1, MESSAGE_SCHEMA)
        jobs.tick_archive_job(read_tick_stream(spark, feed), archive, ckpt)
        shutil.rmtree(ckpt)
    assert sorted(r["seq"] for r in spark.read.parquet(archive).collect()) == list(range(20))


def test_quiet_symbol_keeps_reporting_after_the_close(spark, scratch):
    close = dt.datetime(2026, 3, 10, 20, 0)
    rows = [("QQ", 5.0, close + dt.timedelta(minutes=5), 0)]
    rows += [("AA", 10.0 + i, close + dt.timedelta(minutes=6 + 5 * i), i + 1) for i in range(30)]
    out, ckpt, feed = (os.path.join(scratch, d) for d in ("out", "c", "in"))

    def run():
        stream = session_stats_stream(read_file_stream(spark, feed, max_files_per_trigger=1))
        jobs.run(stream.writeStream.format("parquet").option("checkpointLocation", ckpt).option("path", out).outputMode("append"))

    in_files(spark, rows, feed, TICK_SCHEMA, [run, run])
    cols = ["symbol", "time", "open", "min", "max", "close", "mean", "per"]
    batch = rolling_stats_session(spark.createDataFrame(rows, TICK_SCHEMA)).select(*cols)
    last = rows[-1][2]
    got, want = final_rows(spark.read.parquet(out).select(*cols), last), final_rows(batch, last)
    assert got == want
    assert sum(k[0] == "QQ" for k in got) > 140


def test_symbol_that_first_trades_in_a_later_file(spark, scratch):
    start = dt.datetime(2026, 3, 10, 14, 0)
    # Six files of ten minutes; NN first appears in the third, when the watermark is set.
    rows = [("NN" if i >= 20 and i % 2 else "AA", 10.0 + i, start + dt.timedelta(minutes=i), i) for i in range(60)]
    out, ckpt, feed = (os.path.join(scratch, d) for d in ("out", "c", "in"))

    def run():
        stream = session_stats_stream(read_file_stream(spark, feed, max_files_per_trigger=1))
        jobs.run(stream.writeStream.format("parquet").option("checkpointLocation", ckpt).option("path", out).outputMode("append"))

    in_files(spark, rows, feed, TICK_SCHEMA, [run, run])
    cols = ["symbol", "time", "open", "min", "max", "close", "mean", "per"]
    batch = rolling_stats_session(spark.createDataFrame(rows, TICK_SCHEMA)).select(*cols)
    last = rows[-1][2]
    got, want = final_rows(spark.read.parquet(out).select(*cols), last), final_rows(batch, last)
    assert got == want and {k[0] for k in got} == {"AA", "NN"}


def test_live_job_starts_from_a_snapshot_and_survives_a_restart(spark, scratch):
    from bourse.sources.stats_table import read_stats
    from bourse.streaming.live import live_quote_stats

    start = dt.datetime(2026, 3, 10, 21, 0)  # after the close, where seeds stay
    seeds = [("AA", 10.0, start, -1), ("BB", 20.0, start, -1)]
    rows = [(i, i % 2, None, f"AA\t{11 + i}.0\t2026-3-10 17:{5 + i:02d}:00", start + dt.timedelta(minutes=5 + i)) for i in range(30)]
    listed = spark.createDataFrame([("AA",), ("BB",)], "symbol string")
    table, quarantine, ckpt, feed = (os.path.join(scratch, d) for d in ("t", "q", "c", "in"))

    def run():
        live_quote_stats(spark, read_tick_stream(spark, feed, max_files_per_trigger=1), listed, table, quarantine, ckpt,
                         seeds=spark.createDataFrame(seeds, TICK_SCHEMA))

    in_files(spark, rows, feed, MESSAGE_SCHEMA, [run, run])
    ticks = [*seeds, *[("AA", 11.0 + i, start + dt.timedelta(minutes=5 + i), i) for i in range(30)]]
    want = final_rows(rolling_stats_session(spark.createDataFrame(ticks, TICK_SCHEMA)).select(
        "symbol", "time", "open", "min", "max", "close", "mean", "per"), rows[-1][4])
    got = final_rows(read_stats(spark, table), rows[-1][4])
    assert got == want and {k[0] for k in got} == {"AA", "BB"}


def test_seeds_count_until_trading_hours_first_begin(spark, scratch):
    from bourse.sources.stats_table import read_stats
    from bourse.streaming.live import live_quote_stats

    start = dt.datetime(2026, 3, 10, 12, 0)  # 08:00 in New York
    seeds = [("AA", 10.0, start - dt.timedelta(days=9), -1), ("BB", 20.0, start - dt.timedelta(minutes=1), -1),
             ("CC", 30.0, start, -1)]
    # Made-up messages every other minute for three hours; the first was quoted before the start.
    rows = [(i, 0, None, f"AA\t{11 + i}.0\t2026-3-10 {(479 + 2 * i) // 60}:{(479 + 2 * i) % 60:02d}:30",
             start + dt.timedelta(minutes=2 * i)) for i in range(90)]
    listed = spark.createDataFrame([("AA",), ("BB",)], "symbol string")
    table, quarantine, ckpt, feed = (os.path.join(scratch, d) for d in ("t", "q", "c", "in"))

    def run():
        live_quote_stats(spark, read_tick_stream(spark, feed, max_files_per_trigger=1), listed, table, quarantine, ckpt,
                         seeds=spark.createDataFrame(seeds, TICK_SCHEMA), start=start.replace(tzinfo=dt.timezone.utc))

    in_files(spark, rows, feed, MESSAGE_SCHEMA, [run, run])
    ticks = [*seeds[:2], *[("AA", 11.0 + i, start + dt.timedelta(minutes=2 * i, seconds=-30), i) for i in range(90)]]
    want, time = {}, start + brute.MINUTE
    while time <= ticks[-1][2] - brute.MINUTE:
        low = time - 20 * brute.MINUTE if brute.in_session(time) else dt.datetime.min
        for symbol in ("AA", "BB"):
            held = [t[1:] for t in ticks if t[0] == symbol and low <= t[2] < time]
            if held:
                want[symbol, time] = brute.summary(held)
        time += brute.MINUTE
    assert {(r["symbol"], r["time"]): tuple(r)[2:] for r in read_stats(spark, table).collect()} == want
    assert ("BB", start + brute.MINUTE) in want


def test_upsert_writes_its_own_rows_and_compacts_full_dates(spark, scratch):
    from bourse.sources.stats_table import TABLE_SCHEMA, read_stats, upsert_stats

    day = dt.datetime(2026, 3, 10, 14, 0)
    schema = "write_id bigint, symbol string, time timestamp, open double, min double, max double, close double, mean double, per double"

    def write(k, time, close, **options):
        row = (k, "AA", time, 1.0, 1.0, 1.0, close, 1.0, 0.0)
        upsert_stats(spark, spark.createDataFrame([row], schema), scratch + "/t", **options)

    def files(date):
        return {f for f in os.listdir(f"{scratch}/t/date={date}") if f.endswith(".parquet")}

    for k in range(3):
        write(k, day + dt.timedelta(days=k), 1.0)
    before = files("2026-03-10"), files("2026-03-11")
    write(9, day, 2.0)
    write(5, day, 3.0)  # an older write that comes late
    assert files("2026-03-11") == before[1] and files("2026-03-10") > before[0] and len(files("2026-03-10")) == 3
    assert [r["close"] for r in read_stats(spark, scratch + "/t").orderBy("time").collect()] == [2.0, 1.0, 1.0]
    write(10, day + dt.timedelta(minutes=1), 4.0, most_files=3)
    assert len(files("2026-03-10")) == 1 and files("2026-03-11") == before[1]
    assert [r["close"] for r in read_stats(spark, scratch + "/t").orderBy("time").collect()] == [2.0, 4.0, 1.0, 1.0]
    plan = spark.read.schema(TABLE_SCHEMA).parquet(scratch + "/t").where(F.col("date").isin([day.date()]))
    assert re.search(r"PartitionFilters: \[[^\]]*date", plan._jdf.queryExecution().toString())


def test_wallclock_stats_at_a_fixed_clock(spark, data_dir):
    from bourse.operators.summary import quote_summary
    from bourse.operators.ticks import fresh_ticks
    from bourse.plans import streams

    base = os.path.join(data_dir, "sf0.001")
    cols = ["open", "min", "max", "close", "mean", "per"]
    got = {(r["symbol"], r["time"]): tuple(r[c] for c in cols) for r in streams.wallclock_quote_stats_at(spark, base).collect()}
    ticks = good_ticks(spark.read.parquet(base + "/tick_feed.parquet")).dropDuplicates(["seq"])
    listed = spark.read.parquet(base + "/watchlist.parquet").select("symbol").distinct()
    want = {}
    for now in streams.FIXED_CLOCKS:
        minute = dt.datetime.fromisoformat(now).replace(second=0)
        for r in quote_summary(fresh_ticks(ticks, now)).join(listed, "symbol", "left_semi").collect():
            want[r["symbol"], minute] = tuple(r[c] for c in cols)
    assert got == want and len(got) > 1
