"""Compare bootstrap and sketch-based estimates with exact results."""

from itertools import product

import numpy as np
import pandas as pd
import pytest

from tests.support import (
    assert_same_rows,
    column,
    nth_friday,
    run_sql,
    get_test_data_dir,
)
from weekahead.operators.accuracy import RESIDUAL_QUANTILES
from weekahead.operators.profiles import estimate_monthly_coverage
from weekahead.plans import audits, audits_sql, common_sql, forecasts
from weekahead.sources.tables import create_small_dataframe

NET_RETURNS = {
    "short": [0.1, -0.07, 0.031, 0.0, 0.047],
    "twin": [0.01, 0.02, 0.03, 0.04, 0.05],
    "long": np.random.default_rng(0).normal(0, 0.02, 150).tolist(),
    "ruin": [-1.0, -2.5, 0.5],
    "single": [0.02],
    "idle": [0.0, 0.0],
}


@pytest.fixture(scope="module")
def nets(spark):
    rows = [
        ("model", ticker, nth_friday(week), net)
        for ticker, returns in NET_RETURNS.items()
        for week, net in enumerate(returns)
    ]
    return create_small_dataframe(
        spark,
        rows[::-1],
        "model_name string, ticker string, week_end date, net_return double",
    )


def assert_approx_quantile(
    values: pd.Series, estimate: float, probability: float
) -> None:
    assert (values < estimate).sum() <= (probability + 0.001) * len(values) + 1
    assert (values <= estimate).sum() >= (probability - 0.001) * len(values) - 1


@pytest.fixture(params=["awkward", "shared"])
def data_dir(request, awkward_dir):
    return awkward_dir if request.param == "awkward" else get_test_data_dir("sf0.1")


def test_residual_quantiles(spark, data_dir):
    pairs = run_sql(common_sql.FORECAST_PAIRS, data_dir).to_pandas()
    grouped_residuals = (pairs.actual - pairs.prediction).groupby(
        [pairs.model_name, pairs.week_end.map(lambda week: week.year)]
    )
    estimates = forecasts.approx_residual_quantiles(spark, data_dir).collect()
    assert len(estimates) == grouped_residuals.ngroups
    for row in estimates:
        residuals = grouped_residuals.get_group((row.model_name, row.week_year))
        assert row.pair_count == len(residuals)
        for name, probability in RESIDUAL_QUANTILES.items():
            assert_approx_quantile(residuals, row[name], probability)


def test_monthly_coverage_is_exact_for_small_months(spark, data_dir):
    expected = run_sql(audits_sql.EXACT_MONTHLY_COVERAGE, data_dir)
    assert_same_rows(audits.approx_monthly_coverage(spark, data_dir), expected)


def test_large_month_coverage_is_unaffected_by_duplicates_and_partitioning(spark):
    bars_df = spark.range(0, 300_000, 1, 1).selectExpr(
        "string(id DIV 3) AS ticker", "make_date(2020, 1, 1 + id % 3) AS trade_date"
    )
    baseline = estimate_monthly_coverage(bars_df).first()
    with_duplicates = estimate_monthly_coverage(
        bars_df.union(bars_df).repartition(7)
    ).first()
    assert (
        baseline[2:]
        == with_duplicates[2:]
        == pytest.approx((100_000, 300_000), rel=0.03)
    )
