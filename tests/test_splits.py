"""Split adjustment of daily bars."""

import datetime as dt

import pytest

from bourse.operators.splits import split_adjusted_bars

BAR_SCHEMA = "symbol string, time date, open double, high double, low double, close double, volume bigint"


def bars(spark, closes, symbol="AA"):
    start = dt.date(2024, 1, 1)
    return spark.createDataFrame([(symbol, start + dt.timedelta(days=k), c, c, c, c, 120) for k, c in enumerate(closes)], BAR_SCHEMA)


def test_factor_is_the_product_of_later_splits(spark):
    # 4-for-1, later 2-for-1; a null, a zero and a NaN close stand between the closes of the second.
    out = split_adjusted_bars(bars(spark, [400.0, 100.0, 104.0, None, 0.0, float("nan"), 51.0, 50.0])).orderBy("time").collect()
    assert [r["factor"] for r in out] == [8, 2, 2, 2, 2, 2, 1, 1]
    assert [r["close"] for r in out[:5]] == [50.0, 50.0, 52.0, None, 0.0]
    assert [r["volume"] for r in out] == [960, 240, 240, 240, 240, 240, 120, 120]


def test_a_second_run_finds_no_split(spark):
    once = split_adjusted_bars(bars(spark, [300.0, 290.0, 98.0, 99.0, 48.0, 13.0, 12.0]))
    assert once.agg({"factor": "max"}).first()[0] == 24
    twice = split_adjusted_bars(once.drop("factor"))
    assert twice.where("factor > 1").count() == 0


@pytest.mark.parametrize("before,after,factor", [(2.19, 1.0, 2), (2.3, 1.0, 1), (1.0, 2.0, 1), (2.7001, 1.0, 3), (5.0, 1.0, 1)])
def test_only_ratios_near_a_whole_number_are_splits(spark, before, after, factor):
    first = split_adjusted_bars(bars(spark, [before, after])).orderBy("time").first()
    assert first["factor"] == factor


def test_repeated_and_conflicting_rows(spark):
    twice = bars(spark, [100.0, 50.0]).unionByName(bars(spark, [100.0, 50.0]))
    assert split_adjusted_bars(twice).count() == 2
    assert split_adjusted_bars(twice.unionByName(bars(spark, [101.0]))).count() == 1
    assert split_adjusted_bars(bars(spark, [])).count() == 0
