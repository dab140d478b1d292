"""Ordinary least squares: pooled over all tickers, or one fit per ticker.

Some features are exact differences of others, so the system is singular. MLlib falls back to an iterative
solver and returns an arbitrary optimal solution. This module reduces the rows to their triangular factor in one
pass and selects the unique solution whose standardized coefficients have the minimum norm.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from weekahead.functions.numeric import double, total
from weekahead.models.fitting import require_train_samples
from weekahead.operators.frames import with_columns
from weekahead.operators.matrices import (
    as_matrix,
    compress,
    triangular_factor,
    vector_expr,
)
from weekahead.operators.samples import Samples
from weekahead.study import LABEL_COLUMN

# Singular values of the standardized features below this fraction of the largest are treated as rounding noise.
RANK_TOLERANCE = 1e-9

MIN_TICKER_SAMPLES = 52


@dataclass(frozen=True)
class LinearModel:
    features: Sequence[str]
    intercept: float
    weights: Sequence[float]

    def predict(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        terms = [
            f"{double(weight)} * {name}"
            for name, weight in zip(self.features, self.weights)
            if weight
        ]
        return with_columns(df, **{output_col: total([double(self.intercept), *terms])})

    def save(self, path: str) -> dict:
        return asdict(self)

    @classmethod
    def load(cls, path: str, parameters: dict) -> Self:
        return cls(**parameters)


def fit_linear(samples: Samples) -> LinearModel:
    """Fit unregularized least squares with an intercept on all training samples."""
    require_train_samples(samples)
    factor = triangular_factor(
        samples.subset("train"), ["1D", *samples.features, LABEL_COLUMN]
    )
    intercept, weights = least_squares(factor, np.array(samples.scale.deviations) > 0)
    return LinearModel(samples.features, intercept, weights.tolist())


def score_ticker_models(
    samples: Samples, min_samples: int = MIN_TICKER_SAMPLES
) -> DataFrame:
    """Fit a separate model for each ticker with enough training samples, and return its train and holdout RMSE.

    Each ticker has one row per week, so groups are small and spread across all tasks.
    """
    schema = pa.schema(
        {
            "ticker": pa.string(),
            "train_count": pa.int64(),
            "holdout_count": pa.int64(),
            "train_rmse": pa.float64(),
            "holdout_rmse": pa.float64(),
        }
    )

    def fit_and_score(ticker_table: pa.Table) -> pa.Table:
        ticker_table = ticker_table.sort_by("week_end")
        rows = as_matrix(ticker_table["row"].combine_chunks())
        is_train = ticker_table["is_train"].to_numpy()
        train_rows = rows[is_train]
        if len(train_rows) < min_samples:
            return schema.empty_table()
        intercept, weights = least_squares(
            train_rows, np.ptp(train_rows[:, 1:-1], axis=0) > 0
        )
        squared_errors = (rows[:, -1] - intercept - rows[:, 1:-1] @ weights) ** 2
        split_errors = squared_errors[is_train], squared_errors[~is_train]
        scores = [
            ticker_table["ticker"][0],
            *map(len, split_errors),
            *(errors.mean() ** 0.5 if len(errors) else None for errors in split_errors),
        ]
        return pa.table([[score] for score in scores], schema=schema)

    row_expr = f"{vector_expr(['1D', *samples.features, LABEL_COLUMN])} AS row"
    return (
        samples.rows.selectExpr(
            "ticker", "week_end", "split_name = 'train' AS is_train", row_expr
        )
        .groupBy("ticker")
        .applyInArrow(fit_and_score, from_arrow_schema(schema))
    )


def least_squares(
    rows: np.ndarray, nonconstant_mask: np.ndarray
) -> tuple[float, np.ndarray]:
    """Solve for the intercept and weights, given ``(1, features..., label)`` rows or their triangular factor.

    Features excluded by ``nonconstant_mask`` get a weight of 0.
    """
    factor = compress(rows)
    means = factor[0, 1:] / factor[0, 0]
    centred = factor[1:, 1:]
    weights = np.zeros(len(nonconstant_mask))
    if nonconstant_mask.any():
        columns = centred[:, :-1][:, nonconstant_mask]
        norms = np.linalg.norm(columns, axis=0)
        weights[nonconstant_mask] = (
            np.linalg.lstsq(columns / norms, centred[:, -1], rcond=RANK_TOLERANCE)[0]
            / norms
        )
    return float(means[-1] - means[:-1] @ weights), weights
