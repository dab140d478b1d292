"""Correlations of features with returns and with each other."""

from pyspark.sql import DataFrame, SparkSession

from weekahead.operators.comoments import correlate_pairwise
from weekahead.operators.correlations import (
    correlate_with_target,
    select_extreme_correlations,
    rank_correlations,
    strongest_correlation_matrix,
    infer_target_and_features,
)
from weekahead.operators.market import MarketData
from weekahead.operators.panel import weekly_panel
from weekahead.operators.samples import deduplicate_weeks, get_valid_labels
from weekahead.plans.samples import attach_labels, read_samples
from weekahead.sources.outputs import Outputs
from weekahead.sources.tables import InputReader
from weekahead.study import FEATURES, LABEL_COLUMN, WEEK_KEY


def target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all features by correlation with next week's return, pooled across tickers and without imputation."""
    return rank_correlations(
        correlate_with_target(attach_labels(spark, data_dir), LABEL_COLUMN, FEATURES)
    )


def extreme_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's top ten and bottom ten features by correlation with the label."""
    group_keys = ["ticker"]
    return select_extreme_correlations(
        correlate_with_target(
            attach_labels(spark, data_dir), LABEL_COLUMN, FEATURES, group_keys
        ),
        group_keys,
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the label and its 20 most correlated features on the imputed training set."""
    return strongest_correlation_matrix(read_samples(InputReader(spark, data_dir)))


def pairwise_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of all features and the label using pairwise-complete observations.

    Values are not imputed. A row with a missing label or feature still counts for every pair where it has both values.
    """
    inputs = InputReader(spark, data_dir)
    labels = get_valid_labels(inputs.read("outcomes"))
    features_with_labels = deduplicate_weeks(inputs.read("feature_rows")).join(
        labels, list(WEEK_KEY), "left"
    )
    return correlate_pairwise(features_with_labels, [*FEATURES, LABEL_COLUMN])


def same_week_correlations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Correlate every column of the unlabelled weekly panel with the same week's mean daily return.

    These correlations are descriptive only; they do not measure predictive power for the following week.
    """
    market_data = MarketData.read(InputReader(spark, data_dir))
    panel = weekly_panel(market_data.bars(), market_data.filings(), market_data.macro())
    correlations = rank_correlations(
        correlate_with_target(panel, *infer_target_and_features(panel))
    )
    return Outputs(spark, out_dir).report("same_week_correlations", correlations)
