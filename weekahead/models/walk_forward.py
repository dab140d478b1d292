"""Walk-forward validation: refit the linear model each year on all prior years, in two passes for any number of years.

Each fit imputes missing values with its own training means. An imputed feature is ``observed + mean * missing``,
where ``observed`` is the value or 0 and ``missing`` is a missing-value indicator. The first pass therefore computes
one triangular factor per year over both kinds of column, and each fit is derived from the factors of prior years.
The second pass scores each row with its year's model.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from weekahead.functions.aggregates import mean_squared_error
from weekahead.models.linear import least_squares
from weekahead.operators.frames import aggregate, with_columns
from weekahead.operators.matrices import compress, map_rows, summarize, vector_expr
from weekahead.operators.splits import WeekCounts
from weekahead.sources.shared import materialize
from weekahead.sources.tables import create_small_dataframe
from weekahead.study import FEATURES, LABEL_COLUMN

MIN_TRAIN_WEEKS = 52


class _FitResult(NamedTuple):
    row_count: int
    label_mean: float
    feature_means: np.ndarray
    intercept: float
    weights: np.ndarray


class _SufficientStats(NamedTuple):
    """Sufficient statistics for fitting the linear model to a set of rows."""

    row_count: int
    known_counts: np.ndarray
    sums: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    factor: np.ndarray


def walk_forward(
    labelled_df: DataFrame,
    features: Sequence[str] = FEATURES,
    min_train_weeks: int = MIN_TRAIN_WEEKS,
) -> DataFrame:
    """Return error metrics for the refitted model and a mean-label baseline, per year with enough prior weeks."""
    df = with_columns(materialize(labelled_df), test_year="year(week_end)")
    weeks_per_year = Counter(week.year for week in WeekCounts.of(df).weeks)
    row_vector = vector_expr(
        [
            "test_year",
            *(f"coalesce({name}, double('nan'))" for name in features),
            LABEL_COLUMN,
        ]
    )
    yearly_stats = (
        summarize(df, row_vector, _compute_yearly_stats, _merge_yearly_stats) or {}
    )

    fits, train_stats, train_weeks = {}, None, 0
    for year in sorted(yearly_stats):
        if train_stats and train_weeks >= min_train_weeks:
            fits[year] = _fit(train_stats)
        train_stats = (
            _merge_stats(train_stats, yearly_stats[year])
            if train_stats
            else yearly_stats[year]
        )
        train_weeks += weeks_per_year[year]

    folds_df = create_small_dataframe(
        df.sparkSession,
        [(year, fit.row_count, fit.label_mean) for year, fit in fits.items()],
        "test_year int, train_count bigint, label_mean double",
    )
    test_df = df.join(broadcast(folds_df), "test_year")
    return aggregate(
        test_df.withColumn("prediction", map_rows(partial(_predict, fits), row_vector)),
        ["test_year", "train_count"],
        test_count="count(*)",
        rmse=f"sqrt({mean_squared_error(LABEL_COLUMN)})",
        mae=f"avg(abs({LABEL_COLUMN} - prediction))",
        baseline_rmse=f"sqrt({mean_squared_error(LABEL_COLUMN, 'label_mean')})",
    )


def _compute_yearly_stats(
    blocks: Iterator[np.ndarray],
) -> Iterator[dict[int, _SufficientStats]]:
    for block in blocks:
        yield {
            int(year): _compute_stats(block[block[:, 0] == year, 1:])
            for year in np.unique(block[:, 0])
        }


def _compute_stats(rows: np.ndarray) -> _SufficientStats:
    """Compute sufficient statistics for ``(features..., label)`` rows, where NaN marks a missing value."""
    missing = np.isnan(rows)
    observed = np.where(missing, 0.0, rows)
    factor = compress(np.column_stack([np.ones(len(rows)), observed, missing]))
    return _SufficientStats(
        len(rows),
        (~missing).sum(0),
        observed.sum(0),
        np.fmin.reduce(rows),
        np.fmax.reduce(rows),
        factor,
    )


def _merge_stats(a: _SufficientStats, b: _SufficientStats) -> _SufficientStats:
    return _SufficientStats(
        a.row_count + b.row_count,
        a.known_counts + b.known_counts,
        a.sums + b.sums,
        np.fmin(a.lows, b.lows),
        np.fmax(a.highs, b.highs),
        compress(a.factor, b.factor),
    )


def _merge_yearly_stats(
    a: dict[int, _SufficientStats], b: dict[int, _SufficientStats]
) -> dict[int, _SufficientStats]:
    return {
        **a,
        **b,
        **{year: _merge_stats(a[year], b[year]) for year in a.keys() & b.keys()},
    }


def _fit(stats: _SufficientStats) -> _FitResult:
    means = np.nan_to_num(
        np.clip(stats.sums / np.maximum(stats.known_counts, 1), stats.lows, stats.highs)
    )
    ones, observed, missing = np.split(stats.factor, [1, 1 + len(means)], axis=1)
    intercept, weights = least_squares(
        np.hstack([ones, observed + missing * means]), (stats.lows < stats.highs)[:-1]
    )
    return _FitResult(stats.row_count, float(means[-1]), means[:-1], intercept, weights)


def _predict(fits: dict[int, _FitResult], block: np.ndarray) -> np.ndarray:
    predictions = np.full(len(block), np.nan)
    for year, fit in fits.items():
        year_mask = block[:, 0] == year
        values = block[year_mask, 1:-1]
        predictions[year_mask] = (
            fit.intercept
            + np.where(np.isnan(values), fit.feature_means, values) @ fit.weights
        )
    return predictions
