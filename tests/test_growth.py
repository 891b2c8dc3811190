"""Daily growth against the previous business day, capping and colors."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bourse.operators.growth import GREEN, RED, growth_report, top_movers_daily, with_business_days

BAR_SCHEMA = "symbol string, time date, open double, high double, low double, close double, volume bigint"


def bars(spark, rows):
    return spark.createDataFrame(
        [(s, dt.date.fromisoformat(d), 1.0, 1.0, 1.0, c, 1) for s, d, c in rows], BAR_SCHEMA)


def by_time(df):
    return {r["time"].isoformat(): r for r in df.collect()}


def test_growth_follows_business_days_and_splits(spark):
    rows = [("AAPL", "2020-08-28", 499.23), ("AAPL", "2020-08-31", 129.04), ("AAPL", "2020-09-01", 134.18),
            ("AAPL", "2020-09-02", 131.4), ("AAPL", "2020-09-03", 120.88), ("AAPL", "2020-09-04", 120.96),
            ("AAPL", "2020-09-08", 112.82), ("AAPL", "2020-09-09", 117.32)]
    out = by_time(growth_report(bars(spark, rows)))
    assert out["2020-08-28"]["growth"] is None and out["2020-08-28"]["color"] == RED
    assert out["2020-08-31"]["growth"] == pytest.approx(-0.7415219437934419, abs=1e-15)
    assert out["2020-09-01"]["growth"] == pytest.approx(0.03983261004339744, abs=1e-15)
    assert out["2020-09-01"]["color"] == GREEN
    assert out["2020-09-04"]["growth"] == pytest.approx(0.0006618133686300265, abs=1e-15)
    # the day after a holiday has no base
    assert out["2020-09-08"]["growth"] is None
    assert out["2020-09-09"]["growth"] == pytest.approx(0.039886544938840585, abs=1e-15)
    assert len(out) == len(rows)


def test_growth_edge_cases(spark):
    rows = [("X", "2021-01-04", 0.5),   # first close under 1: unpaired, null
            ("X", "2021-01-05", 0.5),   # unchanged: 0, red
            ("X", "2021-01-06", 1.0),   # exact doubling: capped to null
            ("X", "2021-01-07", 0.0),   # zero close
            ("X", "2021-01-08", 2.0),   # base is zero: null
            ("X", "2021-01-09", 3.0),   # Saturday: never paired
            ("X", "2021-01-11", 2.2),   # Monday pairs with Friday
            ("Y", "2021-01-05", 10.0), ("Y", "2021-01-05", 10.0),  # exact repeat counts once
            ("Z", "2021-01-05", 10.0), ("Z", "2021-01-05", 11.0),  # conflicting key dropped
            ("Z", "2021-01-06", 12.0)]
    out = growth_report(bars(spark, rows))
    got = {(r["symbol"], r["time"].isoformat()): r for r in out.collect()}
    assert got[("X", "2021-01-04")]["growth"] is None
    assert got[("X", "2021-01-05")]["growth"] == 0.0 and got[("X", "2021-01-05")]["color"] == RED
    assert got[("X", "2021-01-06")]["growth"] is None
    assert got[("X", "2021-01-07")]["growth"] is None  # -100% is capped
    assert got[("X", "2021-01-08")]["growth"] is None
    assert got[("X", "2021-01-09")]["growth"] is None
    assert got[("X", "2021-01-11")]["growth"] == pytest.approx(0.1)
    assert ("Y", "2021-01-05") in got
    assert ("Z", "2021-01-05") not in got
    assert got[("Z", "2021-01-06")]["growth"] is None
    assert out.count() == len(got) == 9


def test_uncapped_growth_keeps_large_moves(spark):
    out = growth_report(bars(spark, [("X", "2021-01-05", 1.0), ("X", "2021-01-06", 3.0)]), max_abs=None)
    assert by_time(out)["2021-01-06"]["growth"] == pytest.approx(2.0)


def test_business_days(spark):
    rows = [("X", d, 1.0) for d in ("2021-01-08", "2021-01-09", "2021-01-10", "2021-01-11", "2021-01-12")]
    out = by_time(with_business_days(bars(spark, rows)))
    assert out["2021-01-08"]["next_bday"].isoformat() == "2021-01-11"
    assert out["2021-01-09"]["next_bday"].isoformat() == "2021-01-10"
    assert out["2021-01-10"]["prev_bday"].isoformat() == "2021-01-09"
    assert out["2021-01-11"]["prev_bday"].isoformat() == "2021-01-08"
    assert out["2021-01-12"]["prev_bday"].isoformat() == "2021-01-11"


def test_top_movers_rank_ties_by_symbol(spark):
    rows = [(s, "2021-01-04", 10.0) for s in "ABCDEFG"]
    rows += [("A", "2021-01-05", 11.0), ("B", "2021-01-05", 11.0), ("C", "2021-01-05", 12.0),
             ("D", "2021-01-05", 9.0), ("E", "2021-01-05", 10.0), ("F", "2021-01-05", 8.0)]
    out = top_movers_daily(growth_report(bars(spark, rows)))
    got = [(r["direction"], r["rank"], r["symbol"]) for r in out.orderBy("direction", "rank").collect()]
    assert got == [("down", 1, "F"), ("down", 2, "D"), ("up", 1, "C"), ("up", 2, "A"), ("up", 3, "B")]


def test_growth_plan_has_no_python(spark):
    plan = growth_report(bars(spark, [("X", "2021-01-05", 1.0)]))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
