"""Check strategies and tail risk against worked examples, and test inline and join-based scoring of stored models."""

import pytest

from tests.support import assert_same_rows, column, nth_friday, run_sql
from weekahead.operators.scoring import LinearTermScorer
from weekahead.operators.strategy import (
    compute_equity_curve,
    backtest_long_cash,
    backtest_long_short,
    compute_performance,
)
from weekahead.plans.forecasts_sql import STORED_MODEL_SCORES
from weekahead.sources.tables import InputReader, create_small_dataframe


def make_weekly_df(spark, **columns):
    rows = [
        ("model", "A", nth_friday(week), *map(float, values))
        for week, values in enumerate(zip(*columns.values()))
    ]
    value_schema = ", ".join(f"{name} double" for name in columns)
    return create_small_dataframe(
        spark, rows, f"model_name string, ticker string, week_end date, {value_schema}"
    )


@pytest.fixture
def pairs(spark):
    return make_weekly_df(
        spark, actual=[0.02, -0.01, 0.03, -0.02], prediction=[0.5, -0.5, 0, 0.5]
    )


def test_long_short_charges_cost_once_on_entry_and_twice_on_reversal(pairs):
    assert column(
        backtest_long_short(pairs), "net_return", "week_end"
    ) == pytest.approx([0.019, 0.008, -0.001, -0.021])


def test_long_cash_treats_zero_prediction_as_cash(pairs):
    assert column(backtest_long_cash(pairs), "net_return", "week_end") == pytest.approx(
        [0.019, -0.001, 0, -0.021]
    )
    assert (
        column(backtest_long_cash(pairs, threshold_bps=5000), "net_return") == [0] * 4
    )


def test_equity_curve_and_performance_metrics(pairs):
    equity = column(
        compute_equity_curve(backtest_long_short(pairs)), "equity", "week_end"
    )
    assert equity == pytest.approx([1.019, 1.027152, 1.026125, 1.004576], abs=1e-6)
    assert compute_performance(backtest_long_short(pairs)).first()[2:] == pytest.approx(
        (4, 0.457623, -4.990763, -2.1979), abs=1e-6
    )
    sharpe = (
        compute_performance(backtest_long_short(pairs), periods_per_year=52)
        .first()
        .sharpe
    )
    assert sharpe == pytest.approx(-4.990763 * (52 / 252) ** 0.5)


def test_join_based_scoring_above_inline_limit_matches_reference_sql(
    spark, awkward_dir
):
    reader = InputReader(spark, awkward_dir)
    scores_df = LinearTermScorer(reader.read("model_terms"), inline_limit=3).score(
        reader.read("feature_rows")
    )
    assert_same_rows(scores_df, run_sql(STORED_MODEL_SCORES, awkward_dir))
