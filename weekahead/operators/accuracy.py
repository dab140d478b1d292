"""Forecast evaluation. A pair is one model's ``prediction`` for a ticker and week, joined to the ``actual``."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from weekahead.functions.aggregates import (
    mean_squared_error,
    r_squared,
    has_multiple_values,
)
from weekahead.functions.numeric import double_array_literal, is_finite
from weekahead.operators.frames import (
    aggregate,
    join_summary,
    latest_per_key,
    add_row_number,
    with_columns,
)
from weekahead.operators.samples import get_valid_labels
from weekahead.operators.selection import exact_quantiles
from weekahead.sources.shared import materialize
from weekahead.study import LABEL_COLUMN, PAIR_KEY, SERIES_KEY, WEEK_KEY

# Deduplication order: per model, ticker and week, keep the forecast that sorts highest by these columns.
FORECAST_VERSION = ("issued_at", "forecast_id")

RESIDUAL = "actual - prediction"
RESIDUAL_QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def get_latest_forecasts(forecasts_df: DataFrame) -> DataFrame:
    """Return each model's latest finite forecast per ticker and week."""
    return latest_per_key(
        forecasts_df.filter(is_finite("prediction")), PAIR_KEY, FORECAST_VERSION
    )


def build_forecast_pairs(forecasts_df: DataFrame, outcomes_df: DataFrame) -> DataFrame:
    """Pair the latest forecasts with their outcomes, dropping those without a valid label."""
    return join_forecasts_to_labels(
        get_latest_forecasts(forecasts_df), get_valid_labels(outcomes_df)
    )


def join_forecasts_to_labels(
    forecasts_df: DataFrame, labels_df: DataFrame
) -> DataFrame:
    """Join forecasts to labels. Both inputs must already be deduplicated."""
    return forecasts_df.join(labels_df, list(WEEK_KEY)).selectExpr(
        *PAIR_KEY, f"{LABEL_COLUMN} AS actual", "prediction"
    )


def compute_error_metrics(
    pairs_df: DataFrame, group_cols: Sequence[str] = ("model_name",)
) -> DataFrame:
    """Compute the pair count, MSE, MAE, RMSE and R-squared per group."""
    return aggregate(
        pairs_df,
        group_cols,
        pair_count="count(actual)",
        mse=mean_squared_error(),
        mae=f"avg(abs({RESIDUAL}))",
        rmse=f"sqrt({mean_squared_error()})",
        r2=r_squared(),
    )


def rank_models(metrics_df: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Add ``model_rank`` by descending R-squared, rounded so that near ties are broken by model name."""
    return add_row_number(
        metrics_df, "model_rank", ["round(r2, 9) DESC", "model_name"], within
    )


def select_best_models(pairs_df: DataFrame) -> DataFrame:
    """Return the model with the highest R-squared and the runner-up for each ticker."""

    def value_at_rank(rank: int, column: str) -> str:
        return f"max(IF(model_rank = {rank}, {column}, NULL))"

    return aggregate(
        rank_models(compute_error_metrics(pairs_df, SERIES_KEY), within=["ticker"]),
        ["ticker"],
        model_count="count(*)",
        best_model=value_at_rank(1, "model_name"),
        pair_count=value_at_rank(1, "pair_count"),
        best_r2=value_at_rank(1, "r2"),
        runner_up=value_at_rank(2, "model_name"),
        runner_up_r2=value_at_rank(2, "r2"),
    )


def add_residual_diagnostics(pairs_df: DataFrame) -> DataFrame:
    """Add each pair's residual, plus its model's R-squared and combined range of actuals and predictions."""
    pairs_df = materialize(pairs_df)
    model_stats_df = aggregate(
        pairs_df,
        ["model_name"],
        range_low="min(least(actual, prediction))",
        range_high="max(greatest(actual, prediction))",
        r2=r_squared(),
    )
    return join_summary(
        with_columns(pairs_df, residual=RESIDUAL), model_stats_df, ["model_name"]
    )


def compute_residual_histogram(pairs_df: DataFrame, num_bins: int = 50) -> DataFrame:
    """Count each model's residuals in equal-width bins from minimum to maximum, including empty bins.

    If all residuals are equal, the range is padded by 0.5 on each side.
    """
    residuals_df = materialize(
        pairs_df.selectExpr("model_name", f"{RESIDUAL} AS residual")
    )
    margin = f"IF({has_multiple_values('residual')}, 0D, 0.5D)"
    ranges_df = aggregate(
        residuals_df,
        ["model_name"],
        low=f"min(residual) - {margin}",
        high=f"max(residual) + {margin}",
    )
    binned_df = with_columns(
        join_summary(residuals_df, ranges_df, ["model_name"]),
        bin_number=f"int(least(floor(try_divide(residual - low, high - low) * {num_bins}), {num_bins - 1}))",
    )
    counts_df = aggregate(
        binned_df, ["model_name", "low", "high", "bin_number"], pair_count="count(*)"
    )
    histograms_df = aggregate(
        counts_df,
        ["model_name", "low", "high"],
        counts="map_from_entries(collect_list(struct(bin_number, pair_count)))",
    )
    return histograms_df.selectExpr(
        "*", f"explode(sequence(0, {num_bins - 1})) AS bin_number"
    ).selectExpr(
        "model_name",
        "bin_number",
        f"low + bin_number * (high - low) / {num_bins} AS bin_low",
        f"low + (bin_number + 1) * (high - low) / {num_bins} AS bin_high",
        "coalesce(try_element_at(counts, bin_number), 0) AS pair_count",
    )


def estimate_residual_quantiles(
    pairs_df: DataFrame,
    group_cols: Sequence[str],
    quantiles: Mapping[str, float] = RESIDUAL_QUANTILES,
) -> DataFrame:
    """Estimate residual quantiles per group with a mergeable sketch, which scales to groups of any size."""
    quantiles_expr = f"percentile_approx({RESIDUAL}, {double_array_literal(quantiles.values())}, {QUANTILE_ACCURACY})"
    return aggregate(
        pairs_df, group_cols, pair_count="count(*)", estimates=quantiles_expr
    ).selectExpr(
        *group_cols,
        "pair_count",
        *(f"estimates[{index}] AS {name}" for index, name in enumerate(quantiles)),
    )


def compute_exact_residual_quantiles(
    pairs_df: DataFrame,
    group_cols: Sequence[str],
    quantiles: Mapping[str, float] = RESIDUAL_QUANTILES,
) -> DataFrame:
    """Compute exact, interpolated residual quantiles for groups of any size, at the cost of a few extra passes."""
    residuals_df = materialize(
        pairs_df.selectExpr(*group_cols, f"{RESIDUAL} AS residual")
    )
    quantiles_df = exact_quantiles(residuals_df, group_cols, "residual", quantiles)
    return quantiles_df.selectExpr(*group_cols, "value_count AS pair_count", *quantiles)
