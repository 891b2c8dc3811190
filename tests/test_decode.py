"""Tick message, vendor response and history document decoding."""

import datetime as dt

from bourse.operators.decode import decode_ticks, quarantine_tick_messages
from bourse.operators.history import flatten_daily_json, import_daily_history, unusable_documents
from bourse.operators.quotes import (
    batch_quote_messages, explode_quote_batches, extract_quotes, normalize_quote_times,
)

MSG_SCHEMA = "msg_offset bigint, msg_partition int, value string"


def test_decode_ticks_reasons(spark):
    # Made-up messages for the test; most are deliberately malformed.
    values = [
        "AAPL\t125.505\t2020-12-15 10:43:00",
        "aapl\t1.5\t2026-3-9 9:05:00",        # lower case is upper-cased
        "  IBM \t 12.5 \t2026-3-9 9:05:00 ",  # padding spaces
        "AAPL\t125.5",                        # two fields
        "AAPL\t1\t2026-3-9 9:05:00\tx",       # four fields
        "ＡＡＰＬ\t1.0\t2026-3-9 9:05:00",     # full-width letters
        "AAPL\tN/A\t2026-3-9 9:05:00",
        "AAPL\t1,5\t2026-3-9 9:05:00",
        "AAPL\t1.5\t2026-3-9 24:05:00",       # hour 24
        "AAPL\t1.5\t2026-2-30 9:05:00",       # no such date
        "", None,
    ]
    df = spark.createDataFrame([(i, 0, v) for i, v in enumerate(values)], MSG_SCHEMA)
    got = {r["seq"]: r for r in decode_ticks(df).collect()}
    assert got[0]["symbol"] == "AAPL" and got[0]["price"] == 125.505
    assert got[0]["ts"] == dt.datetime(2020, 12, 15, 15, 43)  # EST
    assert got[1]["symbol"] == "AAPL" and got[1]["ts"] == dt.datetime(2026, 3, 9, 13, 5)  # EDT
    assert got[2]["symbol"] == "IBM" and got[2]["price"] == 12.5
    assert [got[i]["reason"] for i in range(3, 12)] == [
        "format", "format", "symbol", "price", "price", "time", "time", "format", "format"]
    assert all(got[i]["symbol"] is None and got[i]["ts"] is None for i in range(3, 12))
    q = quarantine_tick_messages(df.unionByName(df))
    assert q.count() == 9


def test_vendor_fields_and_times(spark):
    # Made-up vendor responses for the test, some deliberately broken.
    def payload(time_text, price="122.41"):
        return ",".join(["Co", price, "x", time_text, "a", "b", "c", "d", "e", "f", "g", "h"])
    rows = [(1, "A", payload("Dec 11 04:00PM EST")), (2, "A", payload("Mar 09 12:05PM EDT")),
            (3, "A", payload("Mar 09 12:05AM EDT")), (4, "A", payload("feb 30 01:00PM EST")),
            (5, "A", payload("Jul 4 09:30AM EDT")), (6, "A", "Co,1.0"), (7, "A", None),
            (8, "A", payload("Mar 09 04:00PM EDT", "--")), (9, "A", payload("Mar 09 13:00PM EDT"))]
    df = spark.createDataFrame(rows, "fetch_id bigint, symbol string, payload string")
    q = {r["fetch_id"]: r for r in extract_quotes(df).collect()}
    assert q[1]["price"] == 122.41 and q[1]["raw_time"] == "Dec 11 04:00PM EST"
    assert q[6]["price"] == 1.0 and q[6]["raw_time"] is None
    assert q[7]["price"] is None and q[8]["price"] is None
    t = {r["fetch_id"]: r["ts"] for r in normalize_quote_times(df, 2020).collect()}
    assert t[1] == dt.datetime(2020, 12, 11, 21, 0)
    assert t[2] == dt.datetime(2020, 3, 9, 16, 5)    # noon is hour 12 (EDT from 2020-03-08)
    assert t[3] == dt.datetime(2020, 3, 9, 4, 5)     # midnight is hour 0
    assert t[4] is None and t[9] is None
    assert t[5] == dt.datetime(2020, 7, 4, 13, 30)


def test_batch_responses_pair_lines_with_symbols(spark):
    # A made-up multi-symbol response with fewer usable lines than symbols.
    payload = 'q_gb_aa="A Co,10.5,1";\nq_gb_bb="B Co,,2";\nq_gb_cc="C Co,7,3";\n'
    rows = [(1, ["AA", "BB", None, "dd", "EE"], payload)]
    df = spark.createDataFrame(rows, "batch_id bigint, symbols array<string>, payload string")
    got = {r["pos"]: r for r in explode_quote_batches(df).collect()}
    assert got[0]["code"] == "gb_aa" and got[0]["price"] == 10.5
    assert got[1]["price"] is None
    assert got[2]["symbol"] is None and got[2]["code"] is None and got[2]["price"] == 7.0
    assert got[3]["code"] == "gb_dd" and got[3]["price"] is None   # trailing empty line
    assert got[4]["price"] is None                                  # no line at all
    messages, quarantine = batch_quote_messages(df)
    assert [(r["pos"], r["key"], r["value"]) for r in messages.collect()] == [(0, "AA", "AA\t10.5")]
    assert quarantine.count() == 4


def test_history_documents(spark):
    # Made-up history documents, including an error body and truncated JSON.
    good = ('{"Meta Data": {"2. Symbol": " abc "}, "Time Series (Daily)": {'
            '"2020-12-11": {"1. open": "1.5", "2. high": "2", "3. low": "1", "4. close": "1.75", "5. volume": "100"},'
            '"2020-12-10": {"1. open": "x", "4. close": "1.25"}, "latest": {"4. close": "9"}}}')
    newer = ('{"Meta Data": {"2. Symbol": "ABC"}, "Time Series (Daily)": '
             '{"2020-12-11": {"4. close": "1.8", "5. volume": "7"}}}')
    rows = [(1, "ABC", dt.datetime(2020, 12, 12), good), (2, "ABC", dt.datetime(2020, 12, 13), newer),
            (3, "ABC", dt.datetime(2020, 12, 14), '{"Note": "limit reached"}'),
            (4, "ABC", dt.datetime(2020, 12, 14), '{"Meta Data": {"2. Symbol": "ABC"}, "Time'),
            (5, "ABC", dt.datetime(2020, 12, 14), '{"Meta Data": {"2. Symbol": 5}, "Time Series (Daily)": {}}'),
            (6, "ABC", dt.datetime(2020, 12, 14), '{"Meta Data": {"2. Symbol": "ABC"}, "Time Series (Daily)": {}}')]
    df = spark.createDataFrame(rows, "doc_id bigint, requested_symbol string, fetched_at timestamp, body string")
    flat = {(r["doc_id"], r["time"].isoformat()): r for r in flatten_daily_json(df).collect()}
    assert set(flat) == {(1, "2020-12-11"), (1, "2020-12-10"), (2, "2020-12-11")}
    assert flat[(1, "2020-12-11")]["symbol"] == " abc " and flat[(1, "2020-12-11")]["volume"] == 100
    assert flat[(1, "2020-12-10")]["open"] is None and flat[(1, "2020-12-10")]["close"] == 1.25
    bars = {r["time"].isoformat(): r for r in import_daily_history(df).collect()}
    assert bars["2020-12-11"]["close"] == 1.8 and bars["2020-12-11"]["doc_id"] == 2
    assert bars["2020-12-10"]["symbol"] == "ABC"
    assert sorted(r["doc_id"] for r in unusable_documents(df).collect()) == [3, 4, 5]


def test_decoding_rejects_line_ends_and_second_sixty(spark):
    # Made-up messages that are almost valid.
    values = ["AA\n\t1.0\t2026-3-9 9:05:00", "AA\t1.0\t2026-3-9 9:05:60", "AA\t1.0\n\t2026-3-9 9:05:00", "AA\t1.0\t2026-3-9 9:05:59"]
    df = spark.createDataFrame([(i, 0, None, v, None) for i, v in enumerate(values)],
                               "msg_offset bigint, msg_partition int, msg_key string, value string, received_at timestamp")
    reasons = {r["seq"]: r["reason"] for r in decode_ticks(df).collect()}
    assert reasons == {0: "symbol", 1: "time", 2: "price", 3: None}


def test_board_leaves_cells_of_missing_values_blank(spark):
    from bourse.operators.statistics import quote_board

    row = spark.createDataFrame([("AA", None, None, 1.0, 2.0, 1.5, 1.25, None)],
                                "symbol string, time timestamp, open double, min double, max double, close double, mean double, per double")
    assert quote_board(row).first()["line"] == "AA".ljust(20) + "".join(v.ljust(10) for v in ("1.00", "2.00", "1.50", "1.25", ""))
