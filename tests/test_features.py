"""Check daily and weekly features against worked examples, brute-force results and invariants."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import assert_same_rows, column
from weekahead.functions.windows import DAILY_WINDOW
from weekahead.operators import technical
from weekahead.operators.asof import asof_join, asof_join_by_key
from weekahead.operators.frames import apply_recipes
from weekahead.operators.gaps import align_features, zero_fill
from weekahead.sources.tables import create_small_dataframe

BARS_SCHEMA = "ticker string, trade_date date, close_price double, volume bigint"
INDICATOR_COLUMNS = (
    "rsi",
    "ma_20",
    "ma_50",
    "vol_20",
    "vol_50",
    "volatility_30d",
    "return_skew",
    "return_kurt",
    "bb_position",
)


def nth_day(offset: int) -> date:
    return date(2023, 12, 31) + timedelta(offset)


def compute_indicators(spark, **closes):
    rows = [
        (ticker, nth_day(n), float(close), 1)
        for ticker, series in closes.items()
        for n, close in enumerate(series)
    ]
    recipes = (
        technical.relative_strength(),
        technical.moving_averages(),
        technical.volatility(),
        technical.return_shape(),
        technical.bollinger_bands(),
    )
    return apply_recipes(
        create_small_dataframe(spark, rows, BARS_SCHEMA), *recipes
    ).select("ticker", "trade_date", *INDICATOR_COLUMNS)


def test_rsi_matches_worked_example(spark):
    rsi = column(compute_indicators(spark, A=[10, 12, 11, 15]), "rsi", "trade_date")
    assert rsi == pytest.approx([0, 99.9999, 66.6666, 85.714237], abs=1e-6)


def test_skewness_and_kurtosis_match_worked_example(spark):
    closes = 100 * np.cumprod([1, 1.01, 0.98, 1.03, 1.015, 0.995, 1.04])
    last = compute_indicators(spark, A=closes).orderBy("trade_date").tail(1)[0]
    assert (last.return_skew, last.return_kurt) == pytest.approx(
        (-0.208021, -0.811011), abs=1e-6
    )


def test_constant_price_gives_exact_zeros_regardless_of_earlier_values(spark):
    last = (
        compute_indicators(spark, A=[3, 1e15, 7, *[123.1] * 60])
        .orderBy("trade_date")
        .tail(1)[0]
    )
    assert (last.vol_20, last.vol_50, last.rsi, last.bb_position, last.return_skew) == (
        0,
        0,
        0,
        0,
        0,
    )
    assert last.return_kurt == -3


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.sampled_from([0, -2, 0.01, 9.99, 10, 10, 10.5, 1e6]),
        min_size=55,
        max_size=90,
    )
)
def test_rolling_moments_match_brute_force(spark, closes):
    actual = compute_indicators(spark, A=closes).toPandas().sort_values("trade_date")
    prices = pd.Series(closes, dtype=float)
    returns = prices / prices.shift().replace(0, np.nan) - 1
    for name, window_size, min_periods, statistic in [
        ("vol_20", 20, 5, pd.Series.std),
        ("volatility_30d", 30, 5, pd.Series.std),
        ("vol_50", 50, 10, pd.Series.std),
        ("return_skew", 20, 5, pd.Series.skew),
        (
            "return_kurt",
            20,
            5,
            lambda values: values.kurt() if values.nunique() > 1 else -3,
        ),
    ]:
        windows = [
            returns[max(0, end - window_size) : end].dropna()
            for end in range(1, len(closes) + 1)
        ]
        expected = [
            statistic(window) if len(window) >= min_periods else np.nan
            for window in windows
        ]
        np.testing.assert_allclose(
            actual[name].astype(float), expected, rtol=1e-9, atol=1e-9, err_msg=name
        )


def test_future_bars_and_other_tickers_do_not_affect_indicators(spark):
    closes = np.random.default_rng(0).uniform(10, 20, 90)
    expected_df = compute_indicators(spark, A=closes[:60])
    actual_df = compute_indicators(spark, A=closes, B=closes[::-1]).where(
        f"ticker = 'A' AND trade_date < '{nth_day(60)}'"
    )
    assert_same_rows(actual_df, expected_df, tolerance=0)


def test_indicators_depend_only_on_lookback_window(spark):
    closes = np.random.default_rng(0).uniform(10, 20, 90)
    full_history_row = (
        compute_indicators(spark, A=closes).orderBy("trade_date").tail(1)[0]
    )
    lookback_only_row = (
        compute_indicators(spark, A=closes[-technical.LOOKBACK_BARS - 1 :])
        .orderBy("trade_date")
        .tail(1)[0]
    )
    assert lookback_only_row[2:] == full_history_row[2:]


@pytest.mark.parametrize(
    "first_date",
    [nth_day(2), date(1200, 1, 1)],
    ids=["broadcast", "too long to broadcast"],
)
def test_asof_joins_use_latest_row_including_nulls(spark, first_date):
    left_df = create_small_dataframe(
        spark,
        [("A", nth_day(n)) for n in (1, 2, 3, 5, 400)],
        "ticker string, trade_date date",
    )
    right_df = create_small_dataframe(
        spark,
        [("A", first_date, 1.0), ("A", nth_day(5), None)],
        "ticker string, since date, level double",
    )
    expected = [None if first_date == nth_day(2) else 1, 1, 1, None, None]
    assert (
        column(
            asof_join(left_df, right_df.drop("ticker"), "trade_date", "since"),
            "level",
            "trade_date",
        )
        == expected
    )
    assert (
        column(
            asof_join_by_key(left_df, right_df, DAILY_WINDOW, "since"),
            "level",
            "trade_date",
        )
        == expected
    )


def test_invalid_or_missing_features_are_zero_filled(spark):
    rows = [(1, "2.5", 9), (2, "n/a", 9), (3, None, 9), (4, "inf", 9)]
    df = create_small_dataframe(spark, rows, "id int, a string, extra int")
    aligned_df = align_features(zero_fill(df, ["a"]), ["b", "a"], keep=["id"])
    assert sorted(aligned_df.collect()) == [
        (1, 0, 2.5),
        (2, 0, 0),
        (3, 0, 0),
        (4, 0, 0),
    ]
