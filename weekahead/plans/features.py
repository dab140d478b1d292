"""Plans that compute each feature group independently for every ticker in the feed."""

from pyspark.sql import DataFrame, SparkSession

from weekahead.functions.windows import DAILY_WINDOW
from weekahead.operators import fundamentals, macro, technical
from weekahead.operators.bars import get_latest_bars, rebase, get_trading_days
from weekahead.operators.frames import Recipe, apply_recipes, repartition_by_key
from weekahead.operators.weekly import label_weeks, resample_weekly
from weekahead.sources.tables import InputReader
from weekahead.study import (
    BAR_KEY,
    FINANCIAL_METRICS,
    MACRO_INDICATORS,
    INFLATION_FEATURES,
    LABEL_COLUMN,
    MARKET_FEATURES,
    RATE_FEATURES,
    WEEK_KEY,
)


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's daily close-to-close return."""
    return _compute_features(
        _read_latest_bars(spark, data_dir),
        technical.daily_return(),
        "close_price",
        "daily_return",
    )


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's rolling volatility over 20, 30 and 50 bars, and the 20-bar to 50-bar ratio."""
    columns = ("volatility_30d", "vol_20", "vol_50", "vol_ratio")
    return _compute_features(
        _read_latest_bars(spark, data_dir), technical.volatility(), *columns
    )


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's 20- and 50-bar moving averages, and the close's relative deviation from each."""
    columns = ("ma_20", "ma_50", "price_to_ma20", "price_to_ma50")
    return _compute_features(
        _read_latest_bars(spark, data_dir), technical.moving_averages(), *columns
    )


def relative_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's relative strength index (RSI) over 14 bars."""
    return _compute_features(
        _read_latest_bars(spark, data_dir), technical.relative_strength(), "rsi"
    )


def bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's Bollinger Bands (20 bars, two standard deviations) and the close's position in them."""
    return _compute_features(
        _read_latest_bars(spark, data_dir),
        technical.bollinger_bands(),
        "bb_upper",
        "bb_lower",
        "bb_position",
    )


def rolling_return_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling skewness and kurtosis of each ticker's daily returns over 20 bars."""
    return _compute_features(
        _read_latest_bars(spark, data_dir),
        technical.return_shape(),
        "return_skew",
        "return_kurt",
    )


def volume_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's 20-bar average volume and the ratio of daily volume to that average."""
    return _compute_features(
        _read_latest_bars(spark, data_dir),
        technical.volume_activity(),
        "volume",
        "volume_ma",
        "volume_ratio",
    )


def rebased_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebase each price series so that its base-year mean is 100."""
    rebased = rebase(_read_latest_bars(spark, data_dir), DAILY_WINDOW, "close_price")
    return rebased.selectExpr(
        *BAR_KEY, "base_value AS base_close", "is_rebased", "index_value"
    )


def weekly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample daily prices to weeks ending on Friday, with close, volume and returns."""
    weekly_df = resample_weekly(_read_latest_bars(spark, data_dir))
    return weekly_df.selectExpr(
        *WEEK_KEY, "bar_count", "close_price", "volume", "mean_return", "weekly_return"
    )


def next_week_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each ticker-week with the return of the ticker's next traded week."""
    return label_weeks(resample_weekly(_read_latest_bars(spark, data_dir))).selectExpr(
        *WEEK_KEY, "label_week", LABEL_COLUMN
    )


def join_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join annual financials to bars on ticker and year, then forward-fill and backfill missing values."""
    return _read_bars_with_financials(spark, data_dir).selectExpr(
        *BAR_KEY, *FINANCIAL_METRICS
    )


def fundamental_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily valuation, margin and growth ratios from prices and annual financials."""
    columns = (
        "pe_ratio",
        "profit_margin",
        "revenue_growth_yoy",
        "revenue_momentum",
        "eps_growth",
    )
    return _compute_features(
        _read_bars_with_financials(spark, data_dir),
        fundamentals.figure_ratios(),
        *columns,
    )


def point_in_time_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each bar to the financials published before its trade date, avoiding look-ahead bias."""
    financials = InputReader(spark, data_dir).read("financials")
    bars = fundamentals.attach_published_figures(
        _read_latest_bars(spark, data_dir), financials
    )
    return bars.selectExpr(
        *BAR_KEY,
        "filing_id",
        "fiscal_year",
        *FINANCIAL_METRICS,
        f"{fundamentals.PE_RATIO} AS pe_ratio",
    )


def macro_asof_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each bar to the latest macro indicator levels as of its trade date."""
    return _read_bars_with_macro(spark, data_dir).selectExpr(
        *BAR_KEY, "macro_date", *MACRO_INDICATORS
    )


def rate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute changes, moving averages and spreads of three interest rates on each ticker's trading days."""
    return _compute_features(
        _read_bars_with_macro(spark, data_dir), macro.rate_moves(), *RATE_FEATURES
    )


def inflation_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the inflation index and its growth rates on each ticker's trading days."""
    bars = _read_bars_with_macro(spark, data_dir)
    return _compute_features(
        bars, macro.inflation(), macro.INFLATION_INDEX, *INFLATION_FEATURES
    )


def market_factor_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute returns, moving averages and volatility of the USD index, oil and gold on each ticker's trading days."""
    return _compute_features(
        _read_bars_with_macro(spark, data_dir), macro.market_factors(), *MARKET_FEATURES
    )


def _read_latest_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_latest_bars(InputReader(spark, data_dir).read("daily_bars"))


def _read_bars_with_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    filings = fundamentals.current_filings(
        InputReader(spark, data_dir).read("financials")
    )
    return fundamentals.attach_figures(_read_latest_bars(spark, data_dir), filings)


def _read_bars_with_macro(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = InputReader(spark, data_dir)
    daily_macro = macro.build_daily_macro(
        inputs.read("macro_quotes"), inputs.read("macro_symbols")
    )
    return macro.attach_macro(get_trading_days(inputs.read("daily_bars")), daily_macro)


def _compute_features(bars: DataFrame, recipe: Recipe, *columns: str) -> DataFrame:
    return apply_recipes(
        repartition_by_key(bars, DAILY_WINDOW.keys), recipe
    ).selectExpr(*BAR_KEY, *columns)
