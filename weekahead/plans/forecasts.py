"""Batch scoring with stored models and evaluation of issued forecasts against actuals."""

from pyspark.sql import DataFrame, SparkSession

from weekahead.operators import accuracy
from weekahead.operators.frames import with_columns
from weekahead.operators.scoring import LinearTermScorer
from weekahead.sources.tables import InputReader


def score_stored_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every feature row with every stored linear model, treating missing features as 0."""
    inputs = InputReader(spark, data_dir)
    return LinearTermScorer(inputs.read("model_terms")).score(
        inputs.read("feature_rows")
    )


def forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's forecast error metrics and rank the models by R-squared."""
    return accuracy.rank_models(
        accuracy.compute_error_metrics(
            read_forecast_pairs(InputReader(spark, data_dir))
        )
    )


def best_model_per_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best and runner-up models for each ticker."""
    return accuracy.select_best_models(
        read_forecast_pairs(InputReader(spark, data_dir))
    )


def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of each model's residuals with 50 equal-width bins."""
    return accuracy.compute_residual_histogram(
        read_forecast_pairs(InputReader(spark, data_dir))
    )


def prediction_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """List actual and predicted returns with each model's value range and R-squared, for a scatter plot."""
    return accuracy.add_residual_diagnostics(
        read_forecast_pairs(InputReader(spark, data_dir))
    )


def approx_residual_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate residual quantiles per model and year."""
    forecast_pairs = with_columns(
        read_forecast_pairs(InputReader(spark, data_dir)), week_year="year(week_end)"
    )
    return accuracy.estimate_residual_quantiles(
        forecast_pairs, ["model_name", "week_year"]
    )


def exact_residual_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact 1%, 5%, 50%, 95% and 99% quantiles of each model's residuals over all its forecast pairs."""
    return accuracy.compute_exact_residual_quantiles(
        read_forecast_pairs(InputReader(spark, data_dir)), ["model_name"]
    )


def read_forecast_pairs(inputs: InputReader) -> DataFrame:
    """Return the latest valid forecast per model, ticker and week, joined to its actual outcome."""
    return accuracy.build_forecast_pairs(
        inputs.read("forecasts"), inputs.read("outcomes")
    )
