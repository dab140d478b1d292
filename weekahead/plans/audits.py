"""Data quality checks on the input tables: completeness, coverage and row-level reconciliation."""

from pyspark.sql import DataFrame, SparkSession

from weekahead.functions.dates import Period
from weekahead.operators import profiles
from weekahead.operators.bars import get_trading_days, filter_valid_bars
from weekahead.operators.macro import get_latest_quotes
from weekahead.operators.samples import deduplicate_weeks
from weekahead.sources.tables import InputReader
from weekahead.study import FEATURES, STUDY_PERIOD


def audit_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the presence and date coverage of each watchlist ticker and macro indicator."""
    inputs = InputReader(spark, data_dir)
    return audit_received_series(inputs, filter_valid_bars(inputs.read("daily_bars")))


def audit_received_series(
    inputs: InputReader, bars: DataFrame, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Check the period's valid bars and macro quotes against the expected series."""
    symbols = inputs.read_optional("macro_symbols")
    price_key_exprs = ("'price' AS kind", "ticker AS series_name")
    macro_key_exprs = ("'macro' AS kind", "indicator_name AS series_name")
    expected = (
        inputs.read("watchlist")
        .selectExpr(*price_key_exprs)
        .unionByName(symbols.selectExpr(*macro_key_exprs))
    )
    price_days = bars.filter(period.contains("trade_date")).selectExpr(
        *price_key_exprs, "trade_date AS day"
    )
    quotes = get_latest_quotes(inputs.read_optional("macro_quotes"), symbols, period)
    macro_days = quotes.selectExpr(*macro_key_exprs, "quote_date AS day")
    return profiles.audit_expected_series(expected, price_days.unionByName(macro_days))


def coverage_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile price history coverage per ticker and for the whole feed."""
    return profiles.compute_coverage(
        get_trading_days(InputReader(spark, data_dir).read("daily_bars"))
    )


def approx_monthly_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly distinct ticker and bar counts in the raw feed without shuffling its rows."""
    return profiles.estimate_monthly_coverage(
        filter_valid_bars(InputReader(spark, data_dir).read("daily_bars"))
    )


def bar_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each ticker's raw price rows by status: duplicate, invalid, superseded or retained."""
    return profiles.profile_bar_quality(InputReader(spark, data_dir).read("daily_bars"))


def feature_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the finite, missing and infinite values of every model feature before imputation."""
    return profiles.profile_nulls(
        deduplicate_weeks(InputReader(spark, data_dir).read("feature_rows")), FEATURES
    )
